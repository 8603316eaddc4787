"""Scoring texts with a bigram language model in a log-frequency Bloom filter.

Counts of all words and word pairs are gathered from all training texts. The filter does not
store them: an n-gram's count is rounded down to a level on a logarithmic scale, and the pairs
(n-gram, 1), (n-gram, 2), ... up to that level are put into a Bloom filter. A lookup asks for
one level after another until one is missing.

The filter grows with the texts, so no task holds all of it. It is cut into segments by the
n-grams' hashes, each sized by what it holds. Texts are scored in groups: the distinct n-grams
of a group go to their segments, and the answers come back to the group's texts.

Next to the model's score, each text gets an exact unigram score with add-one smoothing, from
the word counts that are kept beside each segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import stored
from claimsight.llm.words import Words, chunks, mix

#: Training text for each segment of the filter, and text that is counted or scored as one group.
SEGMENT_BYTES, GROUP_BYTES = 8 << 20, 8 << 20
#: Ratio of one level's count to the one below; bits and probes for each (n-gram, level).
STEP, BITS, PROBES = 1.5, 20, 14
#: Share of the word pair's own frequency in a word's probability.
PAIR_SHARE = 0.5
#: Share of missing n-grams that the filter takes for ones seen once.
FALSE_SHARE = (1 - math.exp(-PROBES / BITS)) ** PROBES
#: Low bits by which a segment of the filter tells its n-grams apart, a whole number of bytes.
KEY_BITS = 40

_END = np.uint64(0x5D1F0A7C3B2E4896)


def pair_codes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xA0761D6478BD642F) + tokens)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, an end after each text; codes of each with the token before it; first token by text."""
    words = Words([(text or b"").lower() for text in texts])
    tokens = np.full(len(words) + len(texts), _END)
    tokens[np.arange(len(words)) + words.document_of_words()] = words.hashes()
    return tokens, pair_codes(np.concatenate(([_END], tokens[:-1])), tokens), words.first + np.arange(len(words.first))


def _packed(values: np.ndarray, bounds: np.ndarray, size: int = 0) -> pa.Array:
    """The values between each two bounds as the bytes of one row, ``size`` low bytes of each (by default all)."""
    size = size or values.itemsize
    data = values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].tobytes()
    offsets = pa.py_buffer((bounds * size).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _keys(column: pa.Array) -> np.ndarray:
    packed = _unpacked(column, np.uint8).reshape(-1, KEY_BITS // 8)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :KEY_BITS // 8] = packed
    return keys.reshape(-1).view(np.uint64)


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of a sorted column with its rows, which may lie in several batches."""

    def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for begin, end in zip(bounds, bounds[1:]):
                if begin < end:
                    yield int(keys[begin]), batch.slice(begin, end - begin)

    for value, found in groupby(parts(), itemgetter(0)):
        yield value, (part for _, part in found)


def _segment(ngrams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each n-gram; it does not fall as the code grows."""
    return ((ngrams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _key(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & np.uint64((1 << KEY_BITS) - 1)


def _located(ngrams: np.ndarray, segments: int) -> np.ndarray:
    """Each n-gram's key with its segment in the bits above."""
    return (_segment(ngrams, segments) << np.uint64(KEY_BITS)) | _key(ngrams)


def _bounds(numbers: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment begins among sorted segment numbers, and the end."""
    return np.searchsorted(numbers, np.arange(segments + 1, dtype=np.uint64))


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number groups of consecutive texts of about ``GROUP_BYTES``."""
    first, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends = held + np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
        held = int(ends[-1]) if len(ends) else held
        yield pa.record_batch([pa.array(first + ends // GROUP_BYTES), *batch.columns], ["group", *batch.schema.names])


def _grouped(rows: DataFrame) -> DataFrame:
    """The rows ``(row, text)`` with their ``group``."""
    return rows.mapInArrow(_group, f"group long, row {rows.schema['row'].dataType.simpleString()}, text binary")


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """Codes of the distinct words and keys of the distinct pairs in each group, by segment, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, parts in _runs(batches, "group"):
            words, pairs = [], []
            for part in parts:
                texts = part["text"].to_pylist()
                for some in chunks(texts):
                    tokens, both, _ = _tokens(texts[some])
                    words.append(tokens)
                    pairs.append(_located(both, segments))
            words, word_counts = np.unique(np.concatenate(words), return_counts=True)
            pairs, pair_counts = np.unique(np.concatenate(pairs), return_counts=True)
            at, pairs_at = _bounds(_segment(words, segments), segments), _bounds(pairs >> np.uint64(KEY_BITS), segments)
            yield pa.record_batch(
                [pa.array(np.arange(segments)), pa.array(np.full(segments, group)), _packed(words, at),
                 _packed(word_counts, at), _packed(pairs, pairs_at, KEY_BITS // 8), _packed(pair_counts, pairs_at)],
                ["segment", "group", "words", "word_counts", "pairs", "pair_counts"])

    return texts.mapInArrow(run, "segment long, group long, words binary, word_counts binary, pairs binary, "
                                 "pair_counts binary")


def _probe_codes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    code = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    return code, (code << np.uint64(32)) | np.uint64(1)


def _position(code: np.ndarray, spread: np.ndarray, probe: int, size: int) -> np.ndarray:
    """Position of a probe for (n-gram, level) among the ``size`` bits of a segment."""
    return (((code + np.uint64(probe) * spread) >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits and word counts of each segment, from counts sorted by segment."""
    for segment, found in _runs(batches, "segment"):
        parts, sums = list(found), []
        for kind, unpack in (("word", _unpacked), ("pair", _keys)):
            codes, at = np.unique(np.concatenate([unpack(part[kind + "s"]) for part in parts]), return_inverse=True)
            counts = np.concatenate([_unpacked(part[kind + "_counts"], np.int64) for part in parts])
            total = np.zeros(len(codes), np.int64)
            np.add.at(total, at, counts)
            sums.append((codes, total))
        if not any(len(codes) for codes, _ in sums):
            continue
        keys, counts = (np.concatenate(both) for both in zip(*sums))
        keys = _key(keys)
        levels = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64) + 1
        bits = np.zeros(-(-int(levels.sum()) * BITS // 8) * 8, bool)
        for level in range(1, int(levels.max()) + 1):
            code, spread = _probe_codes(keys[levels >= level], level)
            for k in range(PROBES):
                bits[_position(code, spread, k, len(bits))] = True
        words, counts = sums[0]
        yield pa.record_batch([pa.array([segment]), pa.array([np.packbits(bits, bitorder="little").tobytes()]),
                               pa.array([words.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary()),
                               pa.array([int(counts.sum())]), pa.array([len(words)])],
                              ["segment", "bits", "words", "counts", "n_tokens", "n_words"])


def _levels(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The highest level of each n-gram in a segment, 0 if it is missing."""
    level, alive, step = np.zeros(len(keys), np.uint8), np.arange(len(keys) if len(bits) else 0), 1
    while len(alive):
        code, spread = _probe_codes(keys[alive], step)
        for k in range(PROBES):  # each probe asks only for those that all before it found
            position = _position(code, spread, k, 8 * len(bits))
            found = ((bits[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8)) & 1) > 0
            alive, code, spread = alive[found], code[found], spread[found]
        level[alive] = step
        step += 1
    return level


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers to the groups' n-grams; in each segment its bits and word counts come first."""
    for _, parts in _runs(batches, "segment"):
        bits, words, counts = np.zeros(0, np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in parts:
            own = part.filter(pc.is_null(part["group"]))
            for row in own.to_pylist():
                if row["bits"] is not None:
                    bits = np.frombuffer(row["bits"], np.uint8)
                else:
                    words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)
            part = part.filter(pc.is_valid(part["group"]))
            asked, keys = _unpacked(part["words"]), _keys(part["pairs"])
            exact = np.zeros(len(asked), np.int64)
            if len(words):
                at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
                exact = np.where(words[at] == asked, counts[at], 0)
            bounds, pair_bounds = (
                np.concatenate(([0], np.cumsum(pc.binary_length(part[name]).to_numpy(zero_copy_only=False)))) // size
                for name, size in (("words", 8), ("pairs", KEY_BITS // 8)))
            yield pa.record_batch([part["segment"], part["group"], _packed(exact, bounds),
                                   _packed(_levels(_key(asked), bits), bounds), _packed(_levels(keys, bits), pair_bounds)],
                                  ["segment", "group", "counts", "word_levels", "pair_levels"])


def _answers(asked: DataFrame, *model: DataFrame) -> DataFrame:
    """Levels and word counts of the n-grams that groups ask for, from tables with the segments' contents."""
    rows = asked.select("segment", "group", "words", "pairs")
    for table in model:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return (rows.repartition("segment").sortWithinPartitions("segment", F.col("group").isNotNull())
            .mapInArrow(_look_up, "segment long, group long, counts binary, word_levels binary, pair_levels binary"))


@dataclass
class LanguageModel:
    """The filter (``segment, bits``) and the size of the training texts."""

    filter: DataFrame
    segments: int
    tokens: int
    words: int

    def frequency(self, ngrams: np.ndarray) -> np.ndarray:
        """Counts of a few n-grams as the filter knows them: the middle of their level, 0 if missing."""
        levels = self.levels(ngrams)
        return np.where(levels > 0, STEP ** (levels - 0.5), 0.0)

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of a few n-grams' counts, 0 if missing."""
        keys, at = np.unique(_located(ngrams, self.segments), return_inverse=True)
        packed = _packed(keys, _bounds(keys >> np.uint64(KEY_BITS), self.segments), KEY_BITS // 8)
        asked = self.filter.sparkSession.createDataFrame(
            [(k, 0, b"", row) for k, row in enumerate(packed.to_pylist())],
            "segment long, group long, words binary, pairs binary")
        found = _answers(asked, self.filter).select("segment", "pair_levels").toArrow().sort_by("segment")
        return _unpacked(found["pair_levels"], np.uint8)[at]


def train(docs: DataFrame, text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """The model and the word counts by segment, from all texts; null texts count as empty ones."""
    texts = docs.select(F.struct(F.lit(0).alias("none")).alias("row"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    segments = int(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // SEGMENT_BYTES + 1
    table = stored(count_ngrams(_grouped(texts), segments).drop("group").repartition("segment").sortWithinPartitions("segment")
                   .mapInArrow(_fill, "segment long, bits binary, words binary, counts binary, n_tokens long, n_words long"),
                   "language-model")
    sizes = table.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in ("n_tokens", "n_words"))).first()
    return LanguageModel(table.select("segment", "bits"), segments, *sizes), table.select("segment", "words", "counts")


def next_word_chance(word_levels: np.ndarray, pair_levels: np.ndarray, before: np.ndarray, size: int, words: int) -> np.ndarray:
    """Probability of words after others, which occur ``before`` times in the training texts.

    Levels count as their lower end, so the probabilities of all words after one add up to 1
    at most if the filter errs nowhere. Some pairs only seem to have been seen. They are
    expected to follow each word equally often, and pairs count less by that number, so the
    sum is 1 at most on average; after a rare word with such a pair it can be higher.
    """
    least = lambda levels: np.where(levels > 0, STEP ** (levels - 1.0), 0.0)
    pair = np.minimum(least(pair_levels) / (before + words * FALSE_SHARE + 1e-9), 1)
    return (1 - PAIR_SHARE) * (least(word_levels) + 1) / size + PAIR_SHARE * pair


def _score(size: int, words: int, segments: int):
    """Function that scores a group's texts by the answers to its n-grams."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        counts = _unpacked(answers["counts"], np.int64)
        seen, together = (_unpacked(answers[name], np.uint8) for name in ("word_levels", "pair_levels"))
        held = texts["text"].to_pylist()
        tokens, pairs, sizes = [], [], []
        for part in chunks(held):
            codes, both, first = _tokens(held[part])
            tokens.append(codes)
            pairs.append(_located(both, segments))
            sizes.append(np.diff(first))
        # The answers are in the order of the distinct n-grams.
        _, word = np.unique(np.concatenate(tokens), return_inverse=True)
        _, pair = np.unique(np.concatenate(pairs), return_inverse=True)
        n_tokens = np.concatenate(sizes)
        first = np.cumsum(n_tokens) - n_tokens
        end = word[-1]  # the last token is an end, too
        before = counts[np.concatenate(([end], word[:-1]))]
        score = np.log10(next_word_chance(seen[word], together[pair], before, size, words))
        base = np.log10((counts + 1.0) / size)[word]
        known = (counts > 0).astype(np.int64)[word]
        return pa.table([texts["row"], pa.array(n_tokens), *(pa.array(np.add.reduceat(x, first)) for x in (known, score, base))],
                        ["row", "n_tokens", "n_known", "score", "base_score"])

    return run


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text",
                keep: list[str | Column] | None = None) -> DataFrame:
    """Log10 probabilities of texts, with what :func:`train` returned. One row per input row:

    - ``row``: a struct of the ``keep`` columns (by default all);
    - ``n_tokens``: words and one end; ``n_known``: those that occur in the training texts;
    - ``score``: by the model; ``base_score``: by exact word counts with add-one smoothing.

    Null and empty texts are an end alone. Equal texts have equal scores; when learning, a
    repeated row counts as often as it occurs.
    """
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    # Both uses read one shuffle, in which each group lies in one piece.
    texts = _grouped(rows).repartition("group").sortWithinPartitions("group")
    answers = _answers(count_ngrams(texts, model.segments), model.filter, counts)
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _score(model.tokens + model.words + 1, model.words, model.segments),
        f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, score double, base_score double")
