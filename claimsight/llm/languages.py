"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A trigram's vector binds its
letters' vectors: they are rotated by their place in the trigram and multiplied. A text's
vector is the sum (bundle) of its trigrams' vectors, a language's prototype the bundle of
its texts, and a text gets the language with the nearest prototype by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.words import chunks

WIDTH = 2048
#: Codes of letters: 0 is anything else, a to z have their own, other letters share the rest.
LETTERS = 64
UNKNOWN = "und"

_VECTORS = np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.int8), (LETTERS, WIDTH))
_PLACED = [np.roll(_VECTORS, shift, axis=1) for shift in (2, 1, 0)]
_CODES = np.zeros(0x110000, np.uint8)


def _codes(text: str) -> np.ndarray:
    if not _CODES[ord("a")]:
        known = np.fromiter((chr(k).isalpha() for k in range(len(_CODES))), bool, len(_CODES))
        at = np.flatnonzero(known)
        _CODES[at] = 27 + at % (LETTERS - 27)
        _CODES[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return _CODES[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


#: Texts that are bundled as one matrix: it has a column for each kind of trigram in them.
TEXTS_AT_ONCE = 256


def text_slices(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive slices of the texts, small in bytes and in number."""
    for part in chunks(texts):
        for begin in range(part.start, part.stop, TEXTS_AT_ONCE):
            yield slice(begin, min(begin + TEXTS_AT_ONCE, part.stop))


def bundles(texts: list[str | None]) -> np.ndarray:
    """One vector for each text, all zero if it has no letter.

    Trigrams lie inside words, with a blank before the first and after the last letter.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = _codes(" " + " ".join(lowered) + " ")
    owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
    keep = np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))
    owner, codes = np.append(0, owner)[:len(codes)][keep], codes[keep].astype(np.int64)
    middle = np.flatnonzero(codes[1:-1] > 0) + 1
    trigram = (codes[middle - 1] * LETTERS + codes[middle]) * LETTERS + codes[middle + 1]
    kinds, kind = np.unique(trigram, return_inverse=True)
    bound = (_PLACED[0][kinds // LETTERS**2] * _PLACED[1][kinds // LETTERS % LETTERS]
             * _PLACED[2][kinds % LETTERS]).astype(np.float32)
    counts = np.bincount(owner[middle] * max(1, len(kinds)) + kind, minlength=len(texts) * len(kinds))
    return counts.reshape(len(texts), len(kinds)).astype(np.float32) @ bound


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language, learned from all rows with a text and a language.

    Tasks bundle their own rows; the sums by language and vector element are all that
    reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for part in text_slices(texts):
                vectors = bundles(texts[part])
                for name in set(langs[part]):
                    totals[name] = totals.get(name, 0) + vectors[langs[part] == name].sum(axis=0, dtype=np.float64)
        for name, total in totals.items():
            yield pa.record_batch([pa.array([name] * WIDTH), pa.array(range(WIDTH), pa.int32()),
                                   pa.array(total.astype(np.int64))], ["lang", "element", "total"])

    sums = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
            .mapInArrow(run, "lang string, element int, total long")
            .groupBy("lang", "element").agg(F.sum("total").alias("total")))
    found: dict[str, np.ndarray] = {}
    for name, element, total in sums.collect():
        found.setdefault(name, np.zeros(WIDTH))[element] = total
    return {name: found[name] for name in sorted(found) if found[name].any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                       keep: list[str | Column] | None = None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, by default all), ``lang_pred`` and ``score``.

    ``score`` is the cosine with the nearest prototype, 0 to 1; of equally near languages
    the first by name wins. A null text, one without letters, or any text where nothing
    was learned is ``und`` with score 0.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([vector / np.linalg.norm(vector) for vector in prototypes.values()],
                      np.float32).reshape(len(prototypes), WIDTH).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for part in text_slices(texts) if len(names) > 1 else ():
                vectors = bundles(texts[part])
                length = np.linalg.norm(vectors, axis=1)
                cosine = (vectors @ matrix) / np.maximum(length, 1)[:, None]
                best[part] = np.where(length > 0, cosine.argmax(axis=1), len(names) - 1)
                score[part] = np.where(length > 0, np.clip(cosine.max(axis=1), 0, 1), 0)
            yield pa.record_batch([batch["row"], pa.array(names[best], pa.string()), pa.array(score)],
                                  ["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
