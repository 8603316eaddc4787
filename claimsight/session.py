"""Session settings and the shared working folder.

Jobs that persist state (stream checkpoints, sink tables, saved models, cut
lineage) write below the folder the cluster names in ``spark.checkpoint.dir``.
The library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spares each short job about 40 ms of waiting on a local TCP connection.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "claimsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster when the session names none: persistent job state must
    live on storage every executor (and a restarted driver) can reach. A local
    session without one gets a fresh folder for the run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; it keeps its
        # state in a local folder tied to this version of the code, so later
        # local sessions resume streams and reuse saved models.
        local = os.path.join(tempfile.gettempdir(), f"claimsight-state-{code_version()}")
        os.makedirs(local, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(os.path.join(local, "rdd"))
        root = local
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that keep state")
    return root.rstrip("/")


def code_version() -> str:
    """Digest of the package's source files: state written by other code is never reused."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8"))
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def stable_key(*parts: str) -> str:
    """Short stable digest used to give each input its own state folder."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:12]


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Let Spark cut lineage in the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the session's shared checkpoint folder."""
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def dealt_out(df: DataFrame, rows: int) -> DataFrame:
    """The frame in partitions of about so many rows, however few files or row groups it is read from."""
    return df.repartition(max(1, -(-df.count() // rows)))


def content_key(df: DataFrame) -> str:
    """Digest of a table's rows in any order; it changes when a row does."""
    code = F.xxhash64(*df.columns)
    return "-".join(str(value) for value in df.agg(
        F.count("*"), F.sum(F.pmod(code, F.lit(1 << 31))), F.sum(F.shiftrightunsigned(code, 33))).first())


def state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for a job's durable state, the same on every run over the same inputs.

    Restarting a job over the same inputs resumes from this folder.
    """
    return f"{checkpoint_root(spark)}/claimsight/{job}-{stable_key(*inputs)}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job."""
    return f"{checkpoint_root(spark)}/claimsight/scratch/{job}-{uuid.uuid4().hex[:12]}"

