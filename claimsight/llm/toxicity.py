"""Toxicity of texts: boosted trees over a few dense features, with calibrated scores.

The features are densities of telling words, how often these stand near a second-person word,
and the rates of capitals, punctuation and letters disguised as digits or signs. The telling
words are learned: a word tells if it begins with letters that occur in far more toxic texts
than clean ones. Trees and calibration are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import stored
from claimsight.llm.words import RollingHash, chunks, mix

#: Letters of a word's beginning that are counted; whole words are counted too.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
FOLDS = 4
NEAR = 5  # words between a telling word and a second-person word
#: A beginning is telling if a likelihood-ratio test rates its excess in toxic texts at this or more.
EVIDENCE = 16.0
LEAST_TEXTS = 4

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself du dich dir dein deine deinen ihr euch euer "
                 "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes").split()
#: Digits and signs that stand for letters, and the letters.
DISGUISES = dict(zip("013457@$", "oieastas"))

FEATURES = ["telling_density", "telling_weight", "telling_words", "telling_kinds", "near_second_person",
            "second_person", "capitals", "shouted", "exclamations", "punctuation", "disguised", "words"]

Lexicon = tuple[np.ndarray, np.ndarray]  # sorted hashes of beginnings, their weights


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """By code point below 65,536: lower-case letter or 0, is capital, disguised letter or 0, is punctuation."""
    signs = [chr(k) for k in range(1 << 16)]
    lowered = [sign.lower() if sign.isalpha() else "\0" for sign in signs]
    return (np.array([ord(low) if len(low) == 1 else ord(sign) for sign, low in zip(signs, lowered)], np.uint64),
            np.array([sign.isupper() for sign in signs]),
            np.array([ord(DISGUISES.get(sign, "\0")) for sign in signs], np.uint64),
            np.array([not (sign.isalnum() or sign.isspace()) for sign in signs]))


class _Letters:
    """Words of a few texts as runs of letters, in lower case and without disguises."""

    def __init__(self, texts: list[str | None]):
        lower, capital, disguise, sign = _tables()
        sizes = np.fromiter((len(text or "") + 1 for text in texts), np.int64, len(texts))
        joined = " " + "".join((text or "") + " " for text in texts)
        codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
        letters = lower[codes]
        hidden = disguise[codes]
        plain, either = letters > 0, (letters > 0) | (hidden > 0)
        inside = np.flatnonzero((hidden[1:-1] > 0) & either[:-2] & either[2:] & (plain[:-2] | plain[2:])) + 1
        letters[inside] = hidden[inside]
        known = letters > 0
        self.start = np.flatnonzero(known[1:] & ~known[:-1]) + 1
        self.end = np.flatnonzero(known[:-1] & ~known[1:]) + 1
        bounds = np.concatenate(([1], 1 + np.cumsum(sizes)))
        self.first = np.searchsorted(self.start, bounds)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.rolling = RollingHash(mix(letters + np.uint64(1)))
        self.capital = capital[codes]
        self.rates = {name: np.add.reduceat(flags, bounds[:-1] - 1, dtype=np.int64) if len(texts) else np.zeros(0)
                      for name, flags in (("letters", plain), ("capitals", self.capital), ("punctuation", sign[codes]),
                                          ("exclamations", codes == ord("!")))}
        self.disguised = np.bincount(np.searchsorted(bounds, inside, "right") - 1, minlength=len(texts))

    def beginnings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word indexes and hashes: whole words (with the gap behind them), then beginnings of each size."""
        yield np.arange(len(self.start)), self.rolling.ranges(self.start, self.end + 1)
        for size in BEGINNINGS:
            long = np.flatnonzero(self.end - self.start >= size)
            yield long, self.rolling.ranges(self.start[long], self.start[long] + size)


def _weights(keys: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    known, weights = lexicon
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, weights[at], 0.0)


def text_features(texts: list[str | None], lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero without a word."""
    letters, n = _Letters(texts), len(texts)
    weight = np.zeros(len(letters.start))
    whole = np.zeros(0, np.uint64)
    for at, keys in letters.beginnings():
        whole = whole if len(whole) else keys
        if len(lexicon[0]) and len(at):
            weight[at] = np.maximum(weight[at], _weights(keys, lexicon))
    second = _Letters([" ".join(SECOND_PERSON)])
    second = np.isin(whole, next(second.beginnings())[1])
    telling = np.flatnonzero(weight > 0)
    owner = letters.owner[telling]
    seen = np.concatenate(([0], np.cumsum(second)))
    near = (seen[np.minimum(telling + NEAR + 1, letters.first[owner + 1])]
            > seen[np.maximum(telling - NEAR, letters.first[owner])])
    kinds = np.unique(mix(whole[telling]) + owner.astype(np.uint64), return_index=True)[1]
    length = letters.end - letters.start
    capitals = np.concatenate(([0], np.cumsum(letters.capital)))
    shouted = (length > 2) & (capitals[letters.end] - capitals[letters.start] == length)
    count = lambda owners, values=None: np.bincount(owners, values, n)
    words = count(letters.owner)
    hits, per, sign = count(owner), np.maximum(words, 1), letters.rates
    return np.stack([hits / per, count(owner, weight[telling]) / per, np.log1p(hits), np.log1p(count(owner[kinds])),
                     count(owner, near) / np.maximum(hits, 1), count(letters.owner, second) / per,
                     sign["capitals"] / np.maximum(sign["letters"], 1), count(letters.owner, shouted) / per,
                     sign["exclamations"] / per, sign["punctuation"] / per, letters.disguised / per,
                     np.log1p(words)], axis=1) * (words > 0)[:, None]


def _counted(known: np.ndarray | None) -> Callable:
    """``(key, fold, texts)``: in how many texts of each fold a beginning occurs; of the known ones, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, folds = batch["text"].to_pylist(), batch["fold"].to_numpy()
            for part in chunks(texts):
                letters = _Letters(texts[part])
                pairs = []
                for at, keys in letters.beginnings():
                    kept = np.arange(len(at)) if known is None else np.flatnonzero(np.isin(keys, known))
                    pairs.append(np.stack((letters.owner[at[kept]].astype(np.uint64), keys[kept])))
                owner, keys = np.concatenate(pairs, axis=1)
                once = np.unique(mix(keys) + owner, return_index=True)[1]
                fold = folds[part][owner[once].astype(np.int64)].astype(np.uint64)
                _, at, number = np.unique(mix(keys[once]) + fold, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(keys[once][at].view(np.int64)), pa.array(fold[at].astype(np.int32)),
                                       pa.array(number)], ["key", "fold", "texts"])

    return run


def _by_fold(rows: DataFrame, known: np.ndarray | None = None, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their texts by fold; the sample bounds how many there are."""
    folds = [F.sum(F.when(F.col("fold") == k, F.col("texts")).otherwise(0)).alias(f"n{k}") for k in range(FOLDS)]
    found = (rows.select("text", "fold").mapInArrow(_counted(known), "key long, fold int, texts long").groupBy("key")
             .agg(*folds).where(sum(F.col(f"n{k}") for k in range(FOLDS)) >= least).toArrow())
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.stack([found[f"n{k}"].to_numpy()[order] for k in range(FOLDS)], axis=1)


def _lexicon(keys: np.ndarray, toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> Lexicon:
    """Beginnings with enough evidence for toxic texts, weighted by how much likelier a text with them is toxic."""
    share = all_toxic / max(all_toxic + all_clean, 1)
    found = np.maximum(toxic + clean, 1)
    ratio = lambda part, expected: part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9))
    evidence = 2 * (ratio(toxic, found * share) + ratio(clean, found * (1 - share)))
    telling = (toxic >= LEAST_TEXTS - 1) & (toxic > found * share) & (evidence >= EVIDENCE)
    weight = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    return keys[telling], weight[telling]


def _with_features(rows: DataFrame, lexicons: list[Lexicon], keep: list[str | Column]) -> DataFrame:
    """``row`` and ``features``, with the lexicon numbered by the column ``fold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, folds = batch["text"].to_pylist(), batch["fold"].to_numpy()
            for part in chunks(texts):
                values = np.zeros((part.stop - part.start, len(FEATURES)))
                for fold in np.unique(folds[part]):
                    own = np.flatnonzero(folds[part] == fold)
                    values[own] = text_features([texts[part.start + k] for k in own], lexicons[fold])
                yield pa.record_batch([batch["row"].slice(part.start, len(values)),
                                       pa.array(list(values), pa.list_(pa.float64()))], ["row", "features"])

    rows = rows.select(F.struct(*keep).alias("row"), "text", "fold")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, features array<double>")


@dataclass
class ToxicityModel:
    """``trees`` and ``calibration`` are missing where the labels had one class only; ``share`` is then the score."""

    lexicon: Lexicon
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def learn_toxicity(labelled: DataFrame, sample: int = 20_000, text: str = "text", label: str = "toxic",
                   key: str = "doc_id", texts: DataFrame | None = None, rounds: int = 30) -> ToxicityModel:
    """Fit on at most ``sample`` of the rows of ``labelled`` whose label is 0 or 1, drawn by a hash of the key.

    ``texts`` has the texts by the same key; by default they are in ``labelled``. A fourth
    of the sample calibrates the scores and the rest grows the trees; the telling words that
    a row is described with are learned from the other rows.
    """
    drawn = (labelled.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("toxic"))
             .orderBy(F.xxhash64(key), key, "toxic").limit(sample))
    texts = labelled if texts is None else texts
    picked = labelled.sparkSession.createDataFrame(drawn.toArrow())
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(FOLDS)).cast("int")
    rows = stored(texts.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)
                  .select("text", "toxic", fold.alias("fold")).repartition(8), "toxicity-sample")
    sizes = np.zeros((2, FOLDS), np.int64)
    for r in rows.groupBy("toxic", "fold").count().collect():
        sizes[r.toxic, r.fold] = r["count"]
    share = float(sizes[1].sum() / max(sizes.sum(), 1))
    if not sizes.sum(axis=1).all():
        return ToxicityModel((np.zeros(0, np.uint64), np.zeros(0)), share)

    keys, toxic = _by_fold(rows.where("toxic = 1"), least=LEAST_TEXTS)
    clean = np.zeros_like(toxic)
    found, counts = _by_fold(rows.where("toxic = 0"), keys)
    clean[np.searchsorted(keys, found)] = counts
    without = [_lexicon(keys, toxic.sum(axis=1) - toxic[:, k], clean.sum(axis=1) - clean[:, k],
                        *(sizes[::-1].sum(axis=1) - sizes[::-1, k])) for k in range(FOLDS)]
    model = ToxicityModel(_lexicon(keys, toxic.sum(axis=1), clean.sum(axis=1), *sizes[::-1].sum(axis=1)), share)

    described = _with_features(rows, without, ["toxic", "fold"])
    table = stored(described.select("row.*", "features"), "toxicity-features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=rounds, maxDepth=3, stepSize=0.2, minInstancesPerNode=4, seed=1)
    model.trees = trees.fit(table.where(F.col("fold") > 0))
    judged = model.trees.transform(table.where("fold = 0")).withColumn("chance", vector_to_array("probability")[1])
    model.calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="calibrated").fit(judged)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str | Column] | None = None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, by default all) and ``score``, the chance from 0 to 1 of being toxic.

    Null and empty texts are scored like a text without telling words. Equal texts have
    equal scores. The calibrated chance has steps; a hundredth of the score is the trees' own
    chance, which orders texts within a step.
    """
    if model.trees is None:
        return docs.select(F.struct(*(keep or ["*"])).alias("row"), F.lit(model.share).alias("score"))
    rows = docs.select(F.struct(*(keep or ["*"])).alias("kept"), F.col(text).alias("text"), F.lit(0).alias("fold"))
    described = _with_features(rows, [model.lexicon], ["kept"]).withColumn("features", array_to_vector("features"))
    judged = model.trees.transform(described).withColumn("chance", vector_to_array("probability")[1])
    return (model.calibration.transform(judged)
            .select(F.col("row.kept").alias("row"), (0.99 * F.col("calibrated") + 0.01 * F.col("chance")).alias("score")))
