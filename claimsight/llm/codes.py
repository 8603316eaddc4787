"""Vector codes of a few bytes, by product quantisation in whole numbers.

Vectors are cut into parts, and each part is replaced by the nearest entry of the codebook of
its position. Codebooks are learned with Lloyd's rounds over members that stay where they
are: the parts assigned to an entry live in the partitions that own (position, entry, salt).
Owners sum their resident members, and in the next round only the parts whose entry changes
move to another owner. Salts spread an entry with very many members over several owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.words import mix

#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LIMIT = 1 << 26
#: Below this, distances are exact in floating point.
_EXACT = 1 << 20
BLOCK_ROWS = 1 << 15


def _integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors as whole numbers, ``floor(scale * component)``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry for each part; the first of equally near ones."""
    kind = np.float64 if max(abs(parts).max(initial=0), abs(book).max()) < _EXACT else np.int64
    parts, book = parts.astype(kind), book.astype(kind)
    apart = (book * book).sum(axis=1) - 2 * (parts @ book.T)
    entry = apart.argmin(axis=1)
    return entry, (apart[np.arange(len(parts)), entry] + (parts * parts).sum(axis=1)).astype(np.int64)


def _owner(key: int) -> int:
    return key


def _dealt(members: np.ndarray, owners: int, salts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The members by the partition that owns their position, entry and salt."""
    keys = (members["position"].astype(np.uint64) << np.uint64(48)) | (members["entry"].astype(np.uint64) << np.uint64(32))
    owner = (mix(mix(keys) + members["salt"] % np.uint64(salts)) % np.uint64(owners)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(owner[rows[0]]), members[rows]


def _sums(blocks: Iterator[tuple[int, np.ndarray]], shape: tuple[int, int, int]) -> Iterator[np.ndarray]:
    """Component sums and, last, the number of members of every entry."""
    total = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
    for _, members in blocks:
        at = members["position"], members["entry"]
        np.add.at(total[..., :-1], at, members["part"].astype(np.int64))
        np.add.at(total[..., -1], at, 1)
    yield total


def _moves(books: np.ndarray, owners: int, salts: int) -> Callable:
    """Members with their new entry; those that change it leave for the partition that owns it."""

    def run(blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, tuple[bool, np.ndarray]]]:
        for owner, members in blocks:
            members = members.copy()
            before = members["entry"].copy()
            for position, book in enumerate(books):
                own = np.flatnonzero(members["position"] == position)
                members["entry"][own] = nearest_entries(members["part"][own], book)[0]
            moved = members["entry"] != before
            yield owner, (False, members[~moved])
            for other, arriving in _dealt(members[moved], owners, salts):
                yield other, (True, arriving)

    return run


def learn_codebooks(vectors: DataFrame, vector: str, first: np.ndarray, scale: int, rounds: int = 4) -> np.ndarray:
    """Codebooks of shape (parts, entries, part length) after the rounds, from the first ones.

    A round assigns every part to the nearest entry and moves each entry to the floored mean
    of its members; entries without members stay. ``vectors`` must all have the length of the
    codebooks and finite components.
    """
    books = first
    parts, entries, size = shape = books.shape
    owners = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = max(16, owners // 16)
    kind = np.dtype([("position", "u2"), ("entry", "u2"), ("salt", "u4"), ("part", "i4", (size,))])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in (whole.slice(k, BLOCK_ROWS) for whole in batches for k in range(0, whole.num_rows, BLOCK_ROWS)):
            values = _integers(batch["vector"], parts * size, scale)
            members = np.zeros((parts, len(values)), kind)
            for position, book in enumerate(first):
                own = values[:, position * size:(position + 1) * size]
                members[position]["position"], members[position]["part"] = position, own
                members[position]["entry"] = nearest_entries(own, book)[0]
                members[position]["salt"] = seen + np.arange(len(values))
            seen += len(values)
            dealt = list(_dealt(members.reshape(-1), owners, salts))
            yield pa.record_batch([pa.array([owner for owner, _ in dealt], pa.int32()),
                                   pa.array([block.tobytes() for _, block in dealt], pa.binary())], ["owner", "members"])

    residents: RDD = (vectors.select(F.col(vector).alias("vector")).mapInArrow(settle, "owner int, members binary").rdd
                      .map(lambda row: (row.owner, np.frombuffer(row.members, kind))).partitionBy(owners, _owner))
    held = [residents.persist(StorageLevel.MEMORY_AND_DISK)]
    for turn in range(rounds):
        total = residents.mapPartitions(lambda blocks: _sums(blocks, shape)).treeReduce(np.add)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
        if turn + 1 < rounds:
            settled = residents.mapPartitions(_moves(books, owners, salts), preservesPartitioning=True)
            held.append(settled.persist(StorageLevel.MEMORY_AND_DISK))
            # Both sides have the same partitioner, so the union leaves residents where they are.
            staying = settled.filter(lambda block: not block[1][0]).mapValues(lambda block: block[1])
            arriving = settled.mapPartitions(lambda blocks: ((k, block) for k, (moved, block) in blocks if moved))
            residents = staying.union(arriving.partitionBy(owners, _owner)).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(residents)
    for rdd in held:
        rdd.unpersist()
    return books


def compress_vectors(rows: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024,
                     keep: list[str | Column] | None = None) -> tuple[DataFrame, np.ndarray]:
    """``row`` (a struct of the ``keep`` columns, by default all), ``code`` and ``error``; and the codebooks.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the vectors that
    come first by ``order`` (nulls last, ties by vector), with fewer entries if there are fewer
    vectors. ``code`` is a binary value with one byte for each part, ``error`` the squared
    distance between the vector and its entries.

    Rows are left out if their vector is null, empty, holds a null or non-finite component, or
    differs in length from the first one. Repeated rows count as often as they occur. Without
    any vector the result and the codebooks are empty. Components beyond 65,536 (at the default
    scale) count as that.
    """
    if entries > 256:
        raise ValueError("an entry's number has to fit one byte")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size(vector) > 0) & finite)
    by_order = (F.col(order).asc_nulls_last(), vector)
    head = usable.orderBy(*by_order).select(vector).first()
    width = len(head[0]) if head else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components do not split into {parts} equal parts")
    usable = usable.where(F.size(vector) == width)
    books = np.zeros((parts, 0, 0), np.int64)
    if head:
        first = pa.array([r[0] for r in usable.orderBy(*by_order).select(vector).limit(entries).collect()], pa.list_(pa.float64()))
        books = _integers(first, width, scale).reshape(-1, parts, width // parts).swapaxes(0, 1)
        books = learn_codebooks(usable, vector, books, scale, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, BLOCK_ROWS) for whole in batches for k in range(0, whole.num_rows, BLOCK_ROWS)):
            cut = np.split(_integers(batch["vector"], width, scale), parts, axis=1)
            entry, apart = zip(*(nearest_entries(own, book) for own, book in zip(cut, books)))
            codes = np.stack(entry, axis=1).astype(np.uint8)
            yield pa.record_batch([batch["row"], pa.array([code.tobytes() for code in codes], pa.binary()),
                                   pa.array(np.sum(apart, axis=0))], ["row", "code", "error"])

    picked = usable.select(F.struct(*(keep or ["*"])).alias("row"), F.col(vector).alias("vector"))
    return picked.mapInArrow(encode, f"row {picked.schema['row'].dataType.simpleString()}, code binary, error long"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
