"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before kept, with the columns of the documents
table, and its decisions take effect at once. Stages are written as Parquet in the session's
shared folder and read again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import decontamination, languages, mixing, simhash, substrings
from claimsight.llm.graph import stored
from claimsight.llm.jobs import WORD


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without a letter go.

    Without labelled documents nothing is known of any language, and all stay.
    """
    prototypes = languages.learn_prototypes(docs)
    if not prototypes:
        return docs
    found = languages.identify_languages(docs, prototypes)
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Of rows that repeat the id and the text one stays, and where rows share the smallest id
    but not the text, the one with the smallest text hash.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    classes = simhash.near_duplicate_classes(keyed, shingle=3, distance=3, keep=["doc_id", "__text_key"])
    kept = (classes.groupBy("class_fingerprint")
            .agg(F.min(F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "row.__text_key"))
                 .alias("first"))
            .select(F.xxhash64("first.doc_id", "first.__text_key").alias("__kept")))
    row_key = F.xxhash64("doc_id", "__text_key")
    return (keyed.withColumn("__kept", row_key).join(kept, "__kept", "left_semi")
            .dropDuplicates(["__kept"]).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere.

    Those of which nothing is left go.
    """
    found = (substrings.remove_repeated_passages(docs, window=35)
             .where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))))
    changed = {"text": F.col("kept_text"), "n_chars": F.coalesce(F.length("kept_text").cast("long"), F.lit(0))}
    return found.select(*[F.when(F.col("n_removed") > 0, changed[name]).otherwise(F.col(f"row.{name}")).alias(name)
                          if name in changed else F.col(f"row.{name}") for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("items") == 0).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, numbered by ``copy``.

    Where a source's budget ends inside a document, its last copy has only the first words.
    """
    mixed = mixing.mix_sources(docs, F.regexp_count("text", F.lit(WORD)), weights=(5, 2, 1), limit=3,
                               keep=docs.columns)
    times = (F.col("copies") + (F.col("part") > 0).cast("long")).cast("int")
    taken = mixed.where("copies > 0 or part > 0").select(
        "row", "copies", "part", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    start = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), 1, F.col("part").cast("int")), " ")
    text = F.when(F.col("copy") > F.col("copies"), start).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("copy") > F.col("copies"), F.length(start).cast("long"))
               .otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return taken.select(*[changed.get(name, F.col(f"row.{name}")).alias(name) for name in docs.columns if name != "copy"], "copy")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
