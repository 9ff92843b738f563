"""Run log jobs and reports over a data directory. Tables and logs are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.runs import health, log, pushes, rollups
from stallbook.schemas import PUSH_RESULTS, RUN_EVENTS, SYNC_RUNS
from stallbook.session import new_scratch_path
from stallbook.sources.datasets import load, create_scratch_store


def record_sync_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the begin and end events to the run log, and return the updated log."""
    store = create_scratch_store(spark, data_dir, SYNC_RUNS)
    log.record_events(store, load(spark, data_dir, RUN_EVENTS))
    return store.read(SYNC_RUNS)


def push_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw connector responses into the five sync actions."""
    return pushes.classify_outcomes(load(spark, data_dir, PUSH_RESULTS))


def push_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose latest push failed, with the time they started failing."""
    return pushes.build_retry_queue(load(spark, data_dir, PUSH_RESULTS))


def run_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every run's actions and log line, and return the action counts per run."""
    runs = load(spark, data_dir, SYNC_RUNS)
    results = load(spark, data_dir, PUSH_RESULTS)
    return rollups.publish_rollups(runs, results, new_scratch_path(spark, "logs"))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, open and failed run counts and run durations by day and source."""
    runs = log.get_current_runs(
        load(spark, data_dir, SYNC_RUNS), load(spark, data_dir, RUN_EVENTS)
    )
    return health.compute_daily_health(runs, load(spark, data_dir, PUSH_RESULTS))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged runs that started while another run from the same source was in progress."""
    return health.find_overlapping_runs(load(spark, data_dir, SYNC_RUNS))
