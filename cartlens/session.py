"""Spark session settings and the shared work folder.

Jobs that materialise intermediate results (global ranks, versioned warehouse
tables, streaming checkpoints) write under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is a shared file system. The
setting is read from the session; ``ensure_work_dir`` creates a private folder
only for a local session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution with skew-join splitting,
# UTC session time and ANSI SQL (the try_ functions keep parsing lenient).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "cartlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings and a private checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cartlens jobs")
    return path.rstrip("/")


def ensure_work_dir(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one gets a fresh private folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cartlens jobs")
        path = tempfile.mkdtemp(prefix="cartlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder in the work folder and read back.

    For rows that several steps read. Unlike a checkpoint, the files hold columns, so each step reads only those it needs.
    """
    spark = rows.sparkSession
    path = f"{ensure_work_dir(spark)}/cartlens/saved-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
