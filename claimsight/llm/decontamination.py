"""Finding benchmark passages in training texts by greedy string tiling.

A text and a benchmark item are compared if they share a seed, a run of ``least`` words.
Tiling then marks the longest run of words that both still have unmarked, again and again
until only shorter runs than a seed are left. The share of the item's words under tiles is
its coverage, which does not depend on the order of the passages in the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import stored
from claimsight.llm.words import RollingHash, Words, chunks

#: Benchmark text that is sent to the tasks at once.
BLOCK_BYTES = 8 << 20

#: Letter case and ASCII punctuation do not count.
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                         string.ascii_lowercase.encode() + b" " * len(string.punctuation))
#: In UTF-8: punctuation of East Asian scripts, and signs of scripts without blanks between words
#: (Chinese, Japanese, Thai, Lao), each of which counts as a word.
_WIDE_MARKS = re.compile(rb"\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")
_UNSPACED = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|\xe0[\xb8-\xbb][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf]{2}")


def _plain(text: bytes | None) -> bytes:
    return _UNSPACED.sub(rb" \g<0> ", _WIDE_MARKS.sub(b" ", (text or b"").translate(_PLAIN)))


def _free_windows(rolling: RollingHash, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the windows without a marked word."""
    taken = np.concatenate(([0], np.cumsum(~free)))
    start = np.flatnonzero(taken[size:] == taken[:-size])
    return start, rolling.ranges(start, start + size)


def tile_coverage(text: np.ndarray, item: np.ndarray, least: int) -> float:
    """Share of the item's words that greedy tiles of at least ``least`` words cover."""
    sides = [(RollingHash(words), np.ones(len(words), bool)) for words in (text, item)]

    def common(size: int) -> tuple[np.ndarray, ...]:
        (a, left), (b, right) = (_free_windows(rolling, free, size) for rolling, free in sides)
        shared = np.isin(right, left)
        return a, left, b[shared], right[shared]

    longest = min(len(text), len(item))
    while longest >= least:
        low, high = least - 1, longest  # a common run of a length holds one of each shorter length
        while low < high:
            size = (low + high + 1) // 2
            if len(common(size)[2]):
                low = size
            else:
                high = size - 1
        if low < least:
            break
        a, left, b, right = common(low)
        order = np.argsort(left, kind="stable")
        for start, code in zip(b, right):
            if not sides[1][1][start:start + low].all():
                continue
            k = np.searchsorted(left, code, sorter=order)
            while k < len(order) and left[order[k]] == code:
                at = a[order[k]]
                if sides[0][1][at:at + low].all():
                    sides[0][1][at:at + low] = False
                    sides[1][1][start:start + low] = False
                    break
                k += 1
        longest = low
        if low == least and not len(common(low)[2]):
            break
    return float(1 - sides[1][1].mean()) if len(item) else 0.0


class _Seeds:
    """Windows of one size of the items of a block, sorted by hash."""

    def __init__(self, items: Words, rolling: RollingHash, wanted: np.ndarray, size: int):
        owner = items.document_of_words()
        start = np.flatnonzero(wanted[owner] & (np.arange(len(items)) + size <= items.first[1:][owner]))
        codes = rolling.ranges(start, start + size)
        order = np.argsort(codes, kind="stable")
        self.size, self.codes, self.start, self.owner = size, codes[order], start[order], owner[start[order]]
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.codes & np.uint64((1 << 22) - 1)] = True

    def shared(self, words: Words, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, item and place in the item of every window that both have, in that order."""
        at = np.arange(max(0, len(words) - self.size + 1))
        codes = rolling.ranges(at, at + self.size)
        at = at[self.likely[codes & np.uint64((1 << 22) - 1)]]
        document = np.searchsorted(words.first, at, "right") - 1
        inside = at + self.size <= words.first[document + 1]
        document, codes = document[inside], codes[at[inside]]
        order = np.lexsort((codes, document))
        document, codes = document[order], codes[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (document[1:] != document[:-1]))[:len(codes)]
        document, codes = document[new], codes[new]
        first, last = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
        count = last - first
        found = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        document, owner, start = np.repeat(document, count), self.owner[found], self.start[found]
        order = np.lexsort((start, owner, document))
        return document[order], owner[order], start[order]


def likely_pairs(document: np.ndarray, owner: np.ndarray, start: np.ndarray, size: int,
                 needed: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of document and item whose common windows hold as many of the item's words as it needs.

    Tiles lie inside these windows, so no other pair can reach the coverage.
    """
    if not len(document):
        return []
    same = (document[1:] == document[:-1]) & (owner[1:] == owner[:-1])
    held = np.append(np.where(same, np.minimum(np.diff(start), size), size), size)
    first = np.flatnonzero(np.append(True, ~same))
    enough = np.add.reduceat(held, first) >= needed[owner[first]]
    return list(zip(document[first[enough]].tolist(), owner[first[enough]].tolist()))


def _match(items: list[tuple[int, bytes]], least: int, coverage: float, text: str):
    """Task function: add the items of one block that a text covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Words([_plain(item) for _, item in items])
        hashes = block.hashes()
        rolling, length = RollingHash(hashes), block.counts
        # An item shorter than a tile is one window of its own size.
        short = [_Seeds(block, rolling, length == size, size) for size in range(1, least) if (length == size).any()]
        seeds = _Seeds(block, rolling, length >= least, least)
        needed = np.ceil(length * coverage - 1e-9)
        for batch in batches:
            texts = batch["row"].field(text).cast(pa.binary()).to_pylist()
            found = batch["items"].to_pylist()
            for part in chunks(texts):
                words = Words([_plain(x) for x in texts[part]])
                codes = words.hashes()
                runs = RollingHash(codes)
                pairs = [(d, o, 1.0) for own in short for d, o, _ in zip(*own.shared(words, runs))]
                for d, o in likely_pairs(*seeds.shared(words, runs), least, needed):
                    pairs.append((d, o, tile_coverage(codes[words.first[d]:words.first[d + 1]],
                                                      hashes[block.first[o]:block.first[o + 1]], least)))
                for d, o, share in pairs:
                    if share >= coverage:
                        found[part.start + d].append({"item_id": items[o][0], "coverage": share})
            yield pa.record_batch([batch["row"], pa.array(found, batch.schema.field("items").type)], ["row", "items"])

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``row`` (the input row as a struct) and ``items``, the benchmark items that its text holds.

    ``items`` has ``item_id`` and ``coverage`` of every item with at least ``coverage`` of
    its words under tiles of ``least`` or more words; it is empty for clean, null and empty
    texts. An item with fewer words is found where it occurs as a whole; one without words
    never is. In scripts without blanks each sign is a word. Repeated items are reported as
    often as they occur in the benchmark, repeated texts alike. The benchmark is sent to the
    tasks in blocks of ``BLOCK_BYTES``; each block is one more pass over the texts.
    """
    kind = "array<struct<item_id:bigint,coverage:double>>"
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text")
                             ).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // (BLOCK_BYTES // 2)) + 1
    rows = docs.select(F.struct("*").alias("row"), F.array().cast(kind).alias("items"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, items {kind}"
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        rows = rows.mapInArrow(_match([(r.id, bytes(r.text)) for r in block], least, coverage, text), schema)
        if k < blocks - 1:
            rows = stored(rows, "benchmark-items")
    return rows
