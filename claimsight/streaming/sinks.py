"""Restartable stream sinks.

Every stream job keeps its checkpoint beside its output, under the shared
checkpoint folder, and runs with ``availableNow``: it processes whatever has
arrived since the last run and stops. A stopped or failed run resumes at the
first unprocessed input; nothing is counted twice.

Three sink shapes cover the jobs:

- **append**: Spark's file sink, exactly-once through its own commit log.
- **batches**: each micro-batch writes its rows to ``batch_id=N``; readers take all
  batches, or those that a manifest names.
- **upsert log**: update-mode aggregates write the keys a batch changed to
  ``batch_id=N``; readers keep, per key, the row from the newest batch. Every tenth
  batch holds all keys, so readers never go further back than that.

Writing a batch replaces its own folder, so replaying a batch after a crash
gives the same files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.session import checkpointed

# Every how many batches an upsert log writes all of its keys.
FULL_BATCH_EVERY = 10


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def stored_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Size of all files below the folders."""
    return sum(fs.getContentSummary(p).getLength() for p, fs in (_fs(spark, path) for path in paths))


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Committed batch folders ``batch_id=N`` under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def run_available_now(stream_df: DataFrame, checkpoint: str,
                      batch_fn: Callable[[DataFrame, int], None] | None = None,
                      output_mode: str = "append", sink_path: str | None = None,
                      query_name: str | None = None) -> None:
    """Run a stream over everything available now, then return.

    With ``batch_fn`` the batches go to ``foreachBatch``; otherwise to the
    Parquet file sink at ``sink_path``.
    """
    writer = (stream_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all committed batches."""
    paths = [f"{path}/batch_id={i}" for i in batch_ids(spark, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_upserts(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Write the keys a batch changed or, in every tenth batch, all keys."""
    if batch_id and batch_id % FULL_BATCH_EVERY == 0:
        earlier = read_upsert_log(df.sparkSession, path, df.schema, keys, before=batch_id)
        df = checkpointed(df)
        unchanged = earlier.alias("old").join(
            df.select(*keys).alias("new"),
            reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]), "left_anti")
        df = df.unionByName(unchanged)
    write_batch(df, path, batch_id)


def read_upsert_log(spark: SparkSession, path: str, schema, keys: list[str],
                    before: int | None = None) -> DataFrame:
    """Per key, the row written by the newest batch (``before`` a given one) that changed it."""
    ids = [i for i in batch_ids(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    full = max([i for i in ids if i % FULL_BATCH_EVERY == 0], default=0)
    paths = [f"{path}/batch_id={i}" for i in ids if i >= full]
    rows = spark.read.schema(schema).parquet(*paths).withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1)
        .cast("long"))
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n", "_batch"))
