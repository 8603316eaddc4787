"""Removal of passages that occur more than once anywhere in a corpus.

The method is block hashing with window lookup. The corpus is cut into overlapping blocks: every run of word windows that share the same anchor (the phrase with
the smallest hash in the window) is a block, so equal passages are cut alike wherever they
stand. All blocks are indexed by hash, and those that occur elsewhere are taken out. Where a
repeated passage ends, the block at its boundary shares only its anchor with other blocks; there the single windows
are looked up, so a repeated passage is found to the exact word.

Copies cost little: of many equal blocks, one stands for all, and only blocks that differ
around a shared anchor are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import stored
from claimsight.llm.words import RollingHash, Words, chunks

#: Words in an anchor phrase.
ANCHOR_WORDS = 5


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and block hash of each block."""
    empty = np.zeros(0, np.int64)
    if len(words) < window:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    rolling = RollingHash(words.hashes())
    size = min(ANCHOR_WORDS, window)
    at = np.arange(len(words) - size + 1)
    phrase = rolling.ranges(at, at + size)
    # The position in the low bits makes the leftmost of equal phrases the anchor.
    low_half = np.uint64(0xFFFFFFFF)
    ranked = (phrase & ~low_half) | at.astype(np.uint64)
    anchor = (_sliding_minimum(ranked, window - size + 1) & low_half).astype(np.int64)
    document = words.document_of_words()[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + window <= words.first[1:][document])
    if not len(start):
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    anchor = anchor[start]
    opens = np.flatnonzero(np.concatenate(
        ([True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))))
    count = np.diff(np.append(opens, len(start)))
    first = start[opens]
    return (document[first], first, count, phrase[anchor[opens]],
            rolling.ranges(first, first + count + window - 1))


def _index_entries(window: int):
    """Task function: the blocks of each text, as (key, place, anchor, block)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch["key"].to_numpy(), batch["text"].to_pylist()
            for part in chunks(texts):
                words = Words(texts[part])
                document, first, count, anchor, block = _blocks(words, window)
                place = (first - words.first[document]) * window + count
                yield pa.record_batch(
                    [pa.array(keys[part][document]), pa.array(place), _signed(anchor), _signed(block)],
                    ["key", "place", "anchor", "block"])

    return run


def _texts(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    """The text column inside ``row``, as UTF-8 bytes."""
    return batch["row"].field(text).cast(pa.binary()).to_pylist()


def _boundary_windows(window: int, text: str):
    """Task function: every window of the blocks named beside a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, places, texts = batch["key"].to_pylist(), batch["places"].to_pylist(), _texts(batch, text)
            for part in chunks(texts):
                rows = []
                for k in range(part.start, part.stop):
                    if keys[k] not in seen:  # equal texts have equal windows
                        seen.add(keys[k])
                        rows.append(k)
                if not rows:
                    continue
                words = Words([texts[k] for k in rows])
                rolling = RollingHash(words.hashes())
                sizes = [len(places[k]) for k in rows]
                place = np.concatenate([np.array(places[k], np.int64) for k in rows])
                single, place = place > 0, np.abs(place)
                count = place % window
                count[count == 0] = window
                first = (place - count) // window
                document = np.repeat(np.arange(len(rows)), sizes)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(first, count) + step
                owner = np.repeat(document, count)
                absolute = start + words.first[owner]
                yield pa.record_batch(
                    [_signed(rolling.ranges(absolute, absolute + window)),
                     pa.array(np.array([keys[k] for k in rows], np.int64)[owner]),
                     pa.array(start * window + 1),
                     pa.array(np.where(np.repeat(single, count), 1, 2).astype(np.int32))],
                    ["window", "key", "place", "copies"])

    return run


def _cut(window: int, text_name: str):
    """Task function: take the marked words out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = _texts(batch, text_name), batch["places"]
            kept, n_words, n_removed, spans = [], [], [], []
            for part in chunks(texts):
                words = Words(texts[part])
                for k, text in enumerate(texts[part]):
                    begin, stop = words.first[k], words.first[k + 1]
                    n_words.append(stop - begin)
                    marks = places[part.start + k]
                    if not marks.is_valid:
                        kept.append(text)
                        n_removed.append(0)
                        spans.append([])
                        continue
                    found = factors(marks.values.to_numpy(), window)
                    base = words.offset[k]
                    pieces, last = [], 0
                    for low, high in found:
                        pieces.append(text[last:words.start[begin + low] - base])
                        last = (words.start[begin + high] - base if begin + high < stop
                                else words.end[stop - 1] - base)
                    kept.append(b"".join([*pieces, text[last:]]))
                    n_removed.append(int(sum(high - low for low, high in found)))
                    spans.append([{"first_word": int(a), "end_word": int(b)} for a, b in found])
            yield pa.record_batch(
                [batch["row"], pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])))],
                ["row", "kept", "n_words", "n_removed", "spans"])

    return run


def factors(places: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Word ranges covered by matched blocks, adjoining and overlapping ones joined."""
    places = np.sort(places)
    count = places % window
    count[count == 0] = window
    first = (places - count) // window
    end = np.maximum.accumulate(first + count + window - 1)
    opens = np.concatenate(([True], first[1:] > end[:-1]))
    return list(zip(first[opens], end[np.append(np.flatnonzero(opens)[1:] - 1, len(end) - 1)]))


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Take out every word that lies in a repeated window of ``window`` words.

    A window is repeated if its word sequence also starts anywhere else, in the same text or
    another; all occurrences go. One row per input row:

    - ``row``: the input row as a struct, so extra columns keep their names;
    - ``kept_text``: the text without the removed words, other white space unchanged;
    - ``n_words``, ``n_removed``: words of the text and words removed;
    - ``spans``: the removed ranges (``first_word``, ``end_word``), in words of the text.

    A null text stays null, with no words; texts shorter than a window are unchanged;
    repeated rows count as occurrences of each other. Hashes have 64 bits: the chance that
    a block is taken for another is the number of blocks in the corpus over 2**64.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(text).cast("binary")).alias("key"))
    blocks = (rows.select("key", F.col("row")[text].cast("binary").alias("text"))
              .mapInArrow(_index_entries(window), "key long, place long, anchor long, block long"))

    # The index: one entry for each different block, with a place where it stands.
    index = stored(blocks.groupBy("block").agg(
        F.count("*").alias("copies"), F.first("anchor").alias("anchor"),
        F.first("key").alias("key"), F.first("place").alias("place")), "passage-index")
    repeated = index.where("copies > 1").select("block")
    inside = blocks.select("block", "key", "place").join(repeated, "block", "left_semi")

    # Boundaries: blocks that meet others at their anchor but differ further out.
    anchors = (index.groupBy("anchor")
               .agg(F.count("*").alias("blocks"), F.min("copies").alias("fewest"))
               .where("blocks > 1 and fewest = 1").select("anchor"))
    boundary = (index.join(anchors, "anchor", "left_semi")
                .groupBy("key")
                .agg(F.collect_list(F.expr("if(copies = 1, place, -place)")).alias("places")))
    # Both joins take whole rows by the same probe, so Spark shuffles the texts once for all.
    # The probe is no grouping key of the other side, which lets Spark split a text that very
    # many rows share.
    probe = F.xxhash64("key").alias("probe")
    rows = rows.select("row", "key", probe)
    windows = (rows.join(boundary.select(probe, "places"), "probe").select("row", "key", "places")
               .mapInArrow(_boundary_windows(window, text), "window long, key long, place long, copies int"))
    again = (windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1")
             .select(F.xxhash64("window").alias("probe")))
    edges = (windows.where("copies = 1").select("key", "place", F.xxhash64("window").alias("probe"))
             .join(again, "probe", "left_semi"))

    marks = (inside.select("key", "place").union(edges.select("key", "place"))
             .groupBy("key").agg(F.collect_set("place").alias("places")))
    row_type = rows.schema["row"].dataType.simpleString()
    return (rows.join(marks.select(probe, "places"), "probe", "left").select("row", "key", "places")
            .mapInArrow(_cut(window, text), f"row {row_type}, kept binary, n_words long, n_removed long, "
                                      "spans array<struct<first_word:long,end_word:long>>")
            .select("row", F.col("kept").cast("string").alias("kept_text"),
                    "n_words", "n_removed", "spans"))
