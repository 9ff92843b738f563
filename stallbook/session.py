"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; the jobs also run without them.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed CSV or JSON takes seconds to parse, so allow small partitions to use idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark regenerates the full plan description after every stage, which is slow in the default explain mode.
    "spark.sql.ui.explainMode": "simple",
    # The JVM does not JIT-compile larger methods, and codegen for the wide listings schema easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single streaming micro-batch needs more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. The master and resource sizing come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("stallbook")
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stallbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the given module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
