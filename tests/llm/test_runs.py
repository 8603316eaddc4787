"""Periodic runs against a search over all periods, on made-up texts."""

from __future__ import annotations

import random

import pytest

from claimsight.llm import runs
from claimsight.llm.words import Words


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words)):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            if end > at and len(stretch) >= max(least, 2 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(5)
    total = 0
    for _ in range(1500):
        least = draw.choice([4, 5, 7, 12])
        docs = []
        for _ in range(draw.randrange(1, 4)):
            letters, words = draw.choice([1, 2, 2, 3, 4]), []
            for _ in range(draw.randrange(6)):
                words += [str(draw.randrange(letters)) for _ in range(draw.randrange(1, 9))] * draw.randrange(1, 7)
            docs.append(words * draw.choice([1, 1, 2]))
        joined = Words([" ".join(words).encode() for words in docs])
        want = [(start + int(joined.first[k]), length, period) for k, words in enumerate(docs)
                for start, length, period in all_runs(words, least)]
        assert runs.find_runs(joined, least) == want
        total += len(want)
    assert total > 1000


def test_one_word_repeated_very_often():
    assert runs.find_runs(Words([b"na " * 300_000]), 12) == [(0, 300_000, 1)]


def test_collapsed_texts(spark):
    line = "one two\tthree  four "
    rows = [(1, "start " + line * 5 + "end", 7), (2, None, None), (3, "", 1), (4, " \n", 1), (5, "no run here", 1),
            (5, "no run here", 1), (None, "x " * 30, 1), (6, "é " * 12 + "ß " * 20_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = runs.collapse_runs(docs, least=12).collect()
    got = sorted(((str(r.row.doc_id), r.n_words, [tuple(run) for run in r.runs], r.kept_text) for r in found), key=str)
    assert got == sorted([
        ("1", 22, [(1, 20, 4)], "start one two three four end"), ("2", 0, [], None), ("3", 0, [], ""), ("4", 0, [], ""),
        ("5", 3, [], "no run here"), ("5", 3, [], "no run here"), ("None", 30, [(0, 30, 1)], "x"),
        ("6", 20_012, [(0, 12, 1), (12, 20_000, 1)], "é ß")], key=str)
    assert {r.row.runs for r in found} == {7, None, 1}
    assert runs.collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        runs.collapse_runs(docs, least=3)
