"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or an object store), never under a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: UTC clocks, adaptive execution (runtime broadcast choice,
# partition coalescing, skew splitting) and ANSI SQL.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after adaptive coalescing; keeps tasks large enough to
    # be efficient and small enough to avoid spilling on big tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Small shuffled inputs still spread over all cores (feed bodies are CPU-heavy per row).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "seriesbay", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows that a Python worker is handed at once, for jobs whose rows hold whole texts.
TEXT_BATCH_ROWS = 1000


def limit_text_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of ``TEXT_BATCH_ROWS`` at most.

    Spark's default of 10,000 rows is meant for narrow ones; with texts, each batch takes tens of
    megabytes several times over in the executor and in its workers. A smaller setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_BATCH_ROWS:
        spark.conf.set(name, str(TEXT_BATCH_ROWS))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
        )
    return configured.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/seriesbay/{job}/{run_id or uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` computed once and saved under the shared checkpoint folder (lineage cut).

    Uses a reliable checkpoint, which survives the loss of executors. When the session names
    the folder only in its settings, the context is pointed at that same folder first.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
