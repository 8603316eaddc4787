"""Fingerprints of texts that ignore the order of paragraphs and can be updated.

A paragraph (a line with a word) is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. So the fingerprint of a text with a
paragraph added or removed is the old one plus or minus that paragraph's, and texts with the
same paragraphs in any order have equal fingerprints.

The vector has two parts. ``STRONG`` lanes modulo 2**64 come from a hash of the whole
paragraph and tell different texts apart. ``ALIKE`` lanes modulo 2**32 each take signed
votes of the paragraph's three-word shingles; their differences estimate how many shingles
two texts do not share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from claimsight.llm.words import RollingHash, Words, chunks, mix

STRONG, ALIKE, SHINGLE = 8, 128, 3
_SALTS = mix(np.arange(1, STRONG + 1, dtype=np.uint64))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups modulo the type's range."""
    total = np.concatenate((np.zeros((1, values.shape[1]), values.dtype), np.cumsum(values, axis=0, dtype=values.dtype)))
    return total[first[1:]] - total[first[:-1]]


def fingerprint_texts(texts: list[bytes | None]) -> list[bytes]:
    """The fingerprint of each text, ``8 * STRONG + 4 * ALIKE`` bytes; zero without a word."""
    words = Words(texts)
    if not len(words):
        return [bytes(8 * STRONG + 4 * ALIKE)] * len(texts)
    rolling = RollingHash(words.hashes())
    document = words.document_of_words()
    feeds = np.concatenate(([0], np.cumsum(np.frombuffer(words.data, np.uint8) == 0x0A)))
    line = feeds[words.start]
    opens = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (document[1:] != document[:-1]))))
    ends = np.append(opens[1:], len(words))

    whole = rolling.ranges(opens, ends)
    strong = _sums(mix(whole[:, None] + _SALTS), np.searchsorted(opens, words.first))

    end = np.repeat(ends, ends - opens)
    at = np.arange(len(words))
    counted = (at + SHINGLE <= end) | (at == np.repeat(opens, ends - opens))
    at = at[counted]
    votes = rolling.ranges(at, np.minimum(at + SHINGLE, end[counted]))
    lane = document[at] * ALIKE + (votes % np.uint64(ALIKE)).astype(np.int64)
    sign = np.where(votes >> np.uint64(63), 1.0, -1.0)
    alike = np.bincount(lane, sign, len(texts) * ALIKE).astype(np.int64).astype(np.uint32).reshape(-1, ALIKE)
    return [a.tobytes() + b.tobytes() for a, b in zip(strong.astype("<u8"), alike.astype("<u4"))]


def _parts(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(value, "<u8", STRONG), np.frombuffer(value, "<u4", ALIKE, 8 * STRONG)


def add(fingerprint: bytes, other: bytes) -> bytes:
    """The fingerprint of both texts' paragraphs together."""
    return b"".join((a + b).tobytes() for a, b in zip(_parts(fingerprint), _parts(other)))


def remove(fingerprint: bytes, other: bytes) -> bytes:
    """The fingerprint without the other's paragraphs."""
    return b"".join((a - b).tobytes() for a, b in zip(_parts(fingerprint), _parts(other)))


def likeness_of(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1; 1 for equal fingerprints."""
    a, b = (np.array([_parts(x)[1] for x in side]).reshape(-1, ALIKE) for side in (left, right))
    apart = np.square((a - b).view(np.int32).astype(float)).sum(axis=1)
    size = sum(np.square(x.view(np.int32).astype(float)).sum(axis=1) for x in (a, b))
    found = np.clip(1 - apart / np.maximum(size, 1), 0, 1)
    return np.where([x == y for x, y in zip(left, right)], 1.0, np.where(size > 0, found, 0.0))


def likeness(left: str, right: str) -> Column:
    """:func:`likeness_of` for two fingerprint columns."""

    @F.pandas_udf(DoubleType())
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness_of(list(a), list(b)))

    return compare(left, right)


def with_fingerprints(docs: DataFrame, texts: list[str], keep: list[str]) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``fingerprints``, one for each of the text columns.

    Null and empty texts, and texts without a word, have the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time: each holds several texts.
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
            columns = []
            for k in range(len(texts)):
                values = batch[f"text{k}"].to_pylist()
                columns.append([x for part in chunks(values) for x in fingerprint_texts(values[part])])
            found = pa.array([list(row) for row in zip(*columns)], pa.list_(pa.binary()))
            yield pa.record_batch([batch["row"], found], ["row", "fingerprints"])

    rows = docs.select(F.struct(*keep).alias("row"),
                       *[F.col(name).cast("binary").alias(f"text{k}") for k, name in enumerate(texts)])
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, fingerprints array<binary>")
