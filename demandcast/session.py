"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Local-mode sessions started without the setting share one folder per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "demandcast", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for tests and benchmarks, with the settings the library expects.

    ``spark.checkpoint.dir`` is set to ``checkpoint_dir``, or to a fresh
    temporary folder when none is given.
    """
    folder = checkpoint_dir or tempfile.mkdtemp(prefix="demandcast-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "12g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(CHECKPOINT_CONF, folder)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write stage outputs use it, so on a cluster it
    must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = _LOCAL_FALLBACK.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="demandcast-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(configured, "lineage"))
    return configured.rstrip("/")


def stored(table: DataFrame) -> DataFrame:
    """``table``, written to the shared work folder and read back, so that later steps don't repeat its work."""
    path = f"{work_dir(table.sparkSession)}/tables/{uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def stored_by(table: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """Like :func:`stored`, with rows of equal ``key`` in one bucket, so that joins, groups and windows by it need no shuffle.

    Only tables of the catalog have buckets, so the files are named there until
    the returned table is set up. They are plain Parquet files in ``path``.
    """
    spark, name = table.sparkSession, f"stored_{uuid4().hex}"
    path = path or f"{work_dir(spark)}/tables/{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    return bucketed
