"""Periodic runs: stretches of a text in which the same few words come again and again.

Words are read in order. Each earlier occurrence of the words read last lies on a diagonal,
named by its lag (the distance in words). A diagonal stays active while the text goes on as
it did one lag before; when it ends, its length is known and a long enough one is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.words import RollingHash, Words, chunks, mix

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _earlier(words: Words, size: int) -> np.ndarray:
    """For each word the last earlier place in its document where the same ``size`` words begin, or -1."""
    found = np.full(len(words), -1)
    end = np.repeat(words.first[1:], words.counts)
    start = np.flatnonzero(np.arange(len(words)) + size <= end)
    document = mix(words.document_of_words()[start].astype(np.uint64) + np.uint64(1))
    keys = RollingHash(words.hashes()).ranges(start, start + size) ^ document
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found[start[order[same + 1]]] = start[order[same]]
    return found


def find_runs(words: Words, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, counted over the words of all documents.

    A run of period q has ``max(least, 2 * q)`` words or more, so on its diagonal at least
    half of ``least`` words in a row match. Only places where that many words occurred
    before are visited, and diagonals open there.
    """
    size = (least + 1) // 2
    earlier = _earlier(words, size)
    places = np.flatnonzero(earlier >= 0).tolist()
    earlier = earlier.tolist()
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}  # lag: first place of the match
    last = -1

    def close(lags: set[int]) -> None:
        periods: dict[int, int] = {}
        for lag in lags:
            start = active[lag] - lag
            periods[start] = min(lag, periods.get(start, lag))  # the same stretch also has multiples of its period
        runs.extend((start, last + size - start, period) for start, period in periods.items()
                    if last + size - start >= max(least, 2 * period))

    for place in places:
        if place != last + 1:
            close(active.keys())
            active = {}
        lag = place - earlier[place]
        now = {lag: active.get(lag, place)}
        # All occurrences inside the nearest one's stretch are multiples of its lag and end with it.
        inside = (place - now[lag] + lag) // lag * lag
        before = earlier[place - inside]
        while before >= 0:
            lag = place - before
            now[lag] = active.get(lag, place)
            before = earlier[before]
        if ended := active.keys() - now.keys():
            close(ended)
        active, last = now, place
    close(active.keys())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, least: int = 12, text: str = "text",
                  keep: list[str | Column] | None = None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, by default all), ``n_words``, ``runs`` and ``kept_text``.

    A run is a stretch of ``max(least, 2 * period)`` words or more in which words one period
    apart are equal; it is as long as it can be and ``period`` is the smallest that fits.
    ``runs`` are ordered by start (word number from 0), then period. ``kept_text`` has one
    period of each run: a word goes if any run holds it after its first period. The other
    words are joined by one blank. A text without a word has no runs and an empty
    ``kept_text``; that of a null text is null. Rows are independent, repeated rows included.
    """
    if least < 4:
        raise ValueError("a run needs at least 4 words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in chunks(texts):
                words = Words(texts[part])
                found: list[list[tuple[int, int, int]]] = [[] for _ in texts[part]]
                runs = find_runs(words, least)
                owners = np.searchsorted(words.first, [start for start, _, _ in runs], "right") - 1
                for owner, (start, length, period) in zip(owners.tolist(), runs):
                    found[owner].append((start - int(words.first[owner]), length, period))
                kept = []
                for value, own in zip(texts[part], found):
                    parts = (value or b"").split()
                    if own:
                        change = np.zeros(len(parts) + 1, np.int64)
                        for start, length, period in own:
                            change[start + period] += 1
                            change[start + length] -= 1
                        parts = [parts[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    kept.append(None if value is None else b" ".join(parts).decode())
                rows = [[dict(zip(("start", "length", "period"), one)) for one in own] for own in found]
                yield pa.record_batch([batch["row"].slice(part.start, part.stop - part.start),
                                       pa.array(words.counts, pa.int64()), pa.array(rows, _RUN_TYPE),
                                       pa.array(kept, pa.string())], ["row", "n_words", "runs", "kept_text"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, n_words long, runs {RUNS}, kept_text string")
