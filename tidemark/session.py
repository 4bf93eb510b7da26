"""Session helpers: where jobs may write, and how tables are read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BRONZE_TABLES = ("shipments", "tracking_scans", "accounts", "depots")


def read_table(spark: SparkSession, data_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """Open one Parquet table ``<data_dir>/<name>.parquet``.

    With ``spread_out``, a table stored as a few row groups is spread over the
    cluster's cores for heavy per-row work (see ``spread``).
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_out else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it yields fewer input tasks.

    Checks do heavy per-row work (regular expressions, parsing, text
    conversion).  A large table already scans in many tasks and is returned
    unchanged; a small one stored as a single row group would otherwise run
    on one core.  Filters and column pruning still reach the scan below the
    exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    try:
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if parts < cores else df


def read_tables(spark: SparkSession, data_dir: str, names=BRONZE_TABLES, spread_out: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n, spread_out) for n in names}


# Jobs on single files and small tables submitted at once: each keeps a core busy for a fraction of its time.
SMALL_JOBS = 16


def run_concurrently(jobs, workers: int = 4) -> list:
    """Run independent driver-side job functions at once and return their results in order.

    Each function submits its own Spark jobs; Spark interleaves their tasks,
    so small per-table jobs fill the cores instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda job: job(), jobs))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate output.

    It is the folder named by ``spark.checkpoint.dir``.  Only when the session
    has none (a local test session) is a fresh private folder created and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", None) or os.environ.get("TZ", "UTC")
