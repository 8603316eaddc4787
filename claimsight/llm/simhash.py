"""SimHash fingerprints and classes of near-duplicate texts.

Fingerprints within a few bits of each other are found exactly. The distinct fingerprints
are dealt out by bands: of ``BANDS`` bands of bits, two fingerprints that differ in at most
``distance`` bits agree in the rest of the bands. Fingerprints that agree in some choice of
bands are sorted by population count and compared tile by tile with exclusive-or and bit
counts; a pair of tiles whose population counts differ by more than the distance cannot
hold a link and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import checkpointed, connected_components, local_components

BITS = 64
SEED = 42
#: Fingerprints in a tile, and in a share of a group that is too large for one task.
TILE = 512
SHARE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority vote over the bits of the XXH64 hashes of the text's word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [digest(line, SEED)], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns to keep) and ``fingerprint`` (a signed 64-bit number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64)
            yield pa.record_batch([batch["row"], pa.array(values.view(np.int64))], ["row", "fingerprint"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint long")


def tile_links(group: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Class (smallest index) of each fingerprint; rows are sorted by group and population count.

    Tiles may hold several groups. A link between groups is a true link too, so it counts.
    """
    ones = np.bitwise_count(values).astype(np.int64)
    labels = np.arange(len(values))
    tiles = [slice(k, min(k + TILE, len(values))) for k in range(0, len(values), TILE)]
    for k, tile in enumerate(tiles):
        last = tile.stop - 1
        for other in tiles[k:]:
            if other is not tile and (group[other.start] != group[last]
                                      or ones[other.start] - ones[last] > distance):
                break
            near = np.bitwise_count(values[tile, None] ^ values[None, other]) <= distance
            left, right = np.nonzero(near)
            left, right = left + tile.start, right + other.start
            if (new := left < right).any():
                labels = local_components(labels, left[new], right[new])
    return labels


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            group = np.concatenate([g for g, _ in held])
            values = np.concatenate([v for _, v in held]).view(np.uint64)
            alone = np.ones(len(group), bool)
            same = group[1:] == group[:-1]
            alone[1:] &= ~same
            alone[:-1] &= ~same
            group, values = group[~alone], values[~alone]
            label = tile_links(group, values, distance)
            linked = values[label] != values
            return pa.record_batch([pa.array(values[linked].view(np.int64)),
                                    pa.array(values[label[linked]].view(np.int64))], ["a", "b"])

        for batch in batches:
            group, values = batch["group"].to_numpy(), batch["fingerprint"].to_numpy()
            if not len(group):
                continue
            # A group that goes on in the next batch waits for its end.
            cut = int(np.searchsorted(group, group[-1]))
            if cut or (held and held[-1][0][-1] != group[0]):
                held.append((group[:cut], values[:cut]))
                yield links()
                held.clear()
            held.append((group[cut:], values[cut:]))
        if held:
            yield links()

    return run


def fingerprint_links(values: DataFrame, distance: int, bands: int | None = None) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    They connect each class found in a task as a star, not as all of its pairs. A group of
    more than ``SHARE`` fingerprints is cut into shares, and each pair of shares is compared
    in a place of its own.
    """
    bands = bands or distance + 2
    edges = [round(k * BITS / bands) for k in range(bands + 1)]
    masks = []
    for chosen in combinations(range(bands), bands - distance):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for k, mask in enumerate(masks)])
    rows = values.select("fingerprint", F.explode(keys).alias("key"))
    large = (rows.groupBy("key").count().where(F.col("count") > SHARE)
             .select("key", F.ceil(F.col("count") / SHARE).cast("int").alias("shares")))
    share = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    dealt = (rows.join(large, "key", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
             .select("fingerprint", "key", share.alias("share"), other.alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("share", "other"),
                                               F.greatest("share", "other")).alias("group")))
    return (dealt.repartition("group")
            .sortWithinPartitions("group", F.bit_count("fingerprint"))
            .select("group", "fingerprint")
            .mapInArrow(_compare(distance), "a long, b long"))


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                           distance: int = 3, keep: list[str] | None = None) -> DataFrame:
    """The class of near-duplicate texts that each row belongs to.

    Texts are lower-cased (A-Z), cut into words, and hashed by shingles of ``shingle`` words,
    repeats included; a shorter text is one shingle. Fingerprints that differ in at most
    ``distance`` bits are linked, and a class is all that links reach. One row per input row:

    - ``row``: a struct of the ``keep`` columns (by default the id);
    - ``fingerprint``: 64 bits as a signed number; 0 for null texts and texts without words;
    - ``class_fingerprint``: names the class; ``component_id``: the smallest id in the class,
      null if it has none.
    """
    hashed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.struct(*(keep or [id])).alias("kept"))
    rows = checkpointed(with_fingerprint(hashed, "text", shingle, ["id", "kept"]))
    known = rows.groupBy("fingerprint").agg(F.min("row.id").alias("id"))
    classes = connected_components(fingerprint_links(known.select("fingerprint"), distance))
    named = (known.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("class_fingerprint")))
    lowest = named.groupBy("class_fingerprint").agg(F.min("id").alias("component_id"))
    members = named.drop("id").join(lowest, "class_fingerprint")
    return (rows.join(members, "fingerprint")
            .select(F.col("row.kept").alias("row"), "fingerprint", "class_fingerprint", "component_id"))
