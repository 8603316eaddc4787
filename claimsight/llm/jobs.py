"""Jobs over a folder of tables, one for each text operator.

Each takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``
and ``benchmark.parquet``, works on the whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import (codes, decontamination, language_model, languages, mixing, simhash, substrings, tokens,
                            toxicity, urls, webpages)
from claimsight.llm.graph import stored

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, words lost to passages of 35 words that occur elsewhere, and a digest of the rest."""
    found = substrings.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                                window=35)
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), SPACE, " "))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicate_classes(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document."""
    docs = _table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs, F.regexp_count("text", F.lit(WORD)), weights=(5, 2, 1), limit=3)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the benchmark items it holds, and whether it holds any."""
    found = decontamination.find_benchmark_items(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                                 _table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", (F.size("items") > 0).alias("contaminated"),
                        F.col("items.item_id").alias("item_ids"),
                        F.coalesce(F.array_max("items.coverage"), F.lit(0.0)).alias("coverage"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    prototypes = languages.learn_prototypes(docs.where(~held_out))
    found = languages.identify_languages(docs, prototypes, keep=["doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out")])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


#: Verdicts for parts of the web that need no evidence from links.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by rule, or by the trust of its host in the link graph."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES, keep=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    found = webpages.extract_main_text(_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document under the vocabulary of a SentencePiece model file."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = tokens.count_tokens(_table(spark, tables_dir, "documents"), tokens.read_vocabulary(path), keep=["doc_id"])
    return counted.select("row.doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a model learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model, counts = language_model.train(docs.where(~held_out))
    scored = language_model.score_texts(docs, model, counts, keep=["doc_id", held_out.alias("held_out")])
    return scored.select("row.*", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of each vector, what it loses, and the loss of all vectors with the same label."""
    coded, books = codes.compress_vectors(_table(spark, tables_dir, "embeddings"), keep=["vec_id", "label"])
    coded = stored(coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(codes.codebook_digest(books)).alias("codebooks_sha256")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each document to be toxic, learned from the labels of four fifths of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.learn_toxicity(labels.where(~held_out), texts=docs)
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scored.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
