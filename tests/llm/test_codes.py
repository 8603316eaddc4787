"""Vector codes against plain Lloyd's rounds on made-up vectors, with unusable rows among them."""

from __future__ import annotations

import math
import random

import pytest

from claimsight.llm import codes

VECTORS = "vec_id long, embedding array<float>, code string"


def plain_lloyd(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    size = len(vectors[0]) // parts
    cut = [[tuple(v[k * size:(k + 1) * size]) for v in vectors] for k in range(parts)]
    books = [own[:entries] for own in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for k, own in enumerate(cut):
            chosen = [nearest(part, books[k])[1] for part in own]
            for entry in range(len(books[k])):
                members = [part for part, at in zip(own, chosen) if at == entry]
                if members:
                    books[k] = [*books[k]]
                    books[k][entry] = tuple(sum(column) // len(members) for column in zip(*members))
    found = [[nearest(own[row], book) for own, book in zip(cut, books)] for row in range(len(vectors))]
    return [(bytes(at for _, at in row), sum(apart for apart, _ in row)) for row in found], books


@pytest.mark.parametrize("large", [1.0, 5000.0])
def test_codes_equal_plain_rounds(spark, large):
    draw = random.Random(2)
    centres = [[draw.uniform(-large, large) for _ in range(8)] for _ in range(5)]
    rows = [(k, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)]) for k in range(300)]
    rows += [(k, centres[0]) for k in range(300, 450)]  # a third of all rows are copies
    odd = [(-5, None), (-4, []), (-3, [None] * 8), (-2, [math.nan] * 8), (-1, [math.inf] * 8), (900, [1.0] * 4)]
    frame = spark.createDataFrame([(*row, "own") for row in [*rows, *odd]], VECTORS)
    stored = {r.vec_id: r.embedding for r in frame.collect()}
    whole = [[math.floor(1024 * x) for x in stored[k]] for k, _ in rows]
    want, books = plain_lloyd(whole, 4, 6, 3)
    coded, learned = codes.compress_vectors(frame.repartition(5), entries=6, rounds=3)
    got = {r.row.vec_id: (bytes(r.code), r.error) for r in coded.collect()}
    assert got == {k: found for (k, _), found in zip(rows, want)}
    assert learned.tolist() == [[list(entry) for entry in book] for book in books]


def test_few_repeated_and_no_vectors(spark):
    rows = [(None, [1.0, 2.0], "a"), (1, [0.0, 0.0], "b"), (1, [0.0, 0.0], "b")]
    coded, books = codes.compress_vectors(spark.createDataFrame(rows, VECTORS), parts=2)
    assert sorted((str(r.row.vec_id), bytes(r.code), r.error) for r in coded.collect()) == [
        ("1", b"\0\0", 0), ("1", b"\0\0", 0), ("None", b"\2\2", 0)]
    assert books.shape == (2, 3, 1)
    none, books = codes.compress_vectors(spark.createDataFrame([(1, None, None)], VECTORS))
    assert none.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        codes.compress_vectors(spark.createDataFrame(rows, VECTORS), parts=4)


def test_residents_stay_in_their_partitions(spark):
    """A union of members that stay and members that arrive has the same partitions, so it needs no shuffle."""
    one = spark.sparkContext.parallelize([(k, k) for k in range(20)]).partitionBy(4, codes._owner)
    other = spark.sparkContext.parallelize([(k, -k) for k in range(20)]).partitionBy(4, codes._owner)
    both = one.mapPartitions(lambda rows: rows, preservesPartitioning=True).union(other)
    assert both.getNumPartitions() == 4
    assert all(k % 4 == at for at, part in enumerate(both.glom().collect()) for k, _ in part)
