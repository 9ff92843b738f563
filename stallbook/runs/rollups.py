"""Per-run summary metrics, rolling log lines and JSON action logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, shiftright, when

from stallbook.functions.conditions import not_null
from stallbook.functions.times import item_time, seconds_between, format_utc_compact
from stallbook.runs.pushes import classify_outcomes
from stallbook.schemas import LONG, TEXT, record
from stallbook.session import checkpointed
from stallbook.sources.files import HadoopFileSystem
from stallbook.sync.artifacts import LOG_LINE_FORMAT, ROLLING_LOG
from stallbook.sync.outcomes import ACTIONS, action_counts

# Each partition holds the actions of 2**8 consecutive runs, keeping lookups cheap without small files per run.
_RUN_PARTITION_BITS = 8
_RUN_ACTIONS_DIR = "run-actions"
_RUN_ACTION_SCHEMA = record(
    result_id=LONG,
    run_id=LONG,
    item_key=TEXT,
    action=TEXT,
    reason=TEXT,
    error=TEXT,
    runs=LONG,
)


def rollups(runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each run's action counts, failure flag, duration and log line.

    The duration and log line are null unless both the start and end timestamps can be parsed.
    """
    parsed_runs = runs.select(
        col("id").alias("run_id"),
        item_time("started_at").alias("start"),
        item_time("ended_at").alias("end"),
    )
    with_counts = parsed_runs.join(
        actions.groupBy("run_id").agg(*action_counts()), "run_id", "left"
    ).fillna(0, ACTIONS)
    duration = seconds_between("start", "end").cast("bigint")
    log_line = format_string(
        LOG_LINE_FORMAT,
        format_utc_compact("end"),
        *ACTIONS,
        concat(duration.cast("string"), lit(".0")),
    )
    return with_counts.select(
        "run_id",
        *ACTIONS,
        (col("errors") > 0).alias("failed"),
        duration.alias("duration_sec"),
        when(duration.isNotNull(), log_line).alias("log_line"),
    )


def publish_rollups(runs: DataFrame, results: DataFrame, log_dir: str) -> DataFrame:
    """Append the actions and log lines not already in `log_dir`, and return the rollups."""
    spark = runs.sparkSession
    fs = HadoopFileSystem(spark)
    actions_path = f"{log_dir}/{_RUN_ACTIONS_DIR}"
    log_path = f"{log_dir}/{ROLLING_LOG}"
    new_actions = actions = checkpointed(classify_outcomes(results))
    if fs.exists(actions_path):
        new_actions = actions.join(
            spark.read.json(actions_path, _RUN_ACTION_SCHEMA), "result_id", "left_anti"
        )
    with_partition_key = new_actions.withColumn(
        "runs", shiftright("run_id", _RUN_PARTITION_BITS)
    )
    # Range partitioning writes few files per directory while still splitting a very large run across tasks.
    with_partition_key.repartitionByRange("run_id", "result_id").write.partitionBy(
        "runs"
    ).json(actions_path, mode="append")

    summary = checkpointed(rollups(runs, actions))
    new_lines = summary.select("log_line").filter(not_null("log_line"))
    if fs.exists(log_path):
        new_lines = new_lines.exceptAll(spark.read.text(log_path))
    new_lines.sortWithinPartitions("log_line").write.mode("append").text(log_path)
    return summary


def read_run_actions(spark: SparkSession, log_dir: str, run_id: int) -> DataFrame:
    """Read one run's published actions, scanning only its partition."""
    actions = spark.read.json(f"{log_dir}/{_RUN_ACTIONS_DIR}", _RUN_ACTION_SCHEMA)
    return actions.filter(
        (col("runs") == run_id >> _RUN_PARTITION_BITS) & (col("run_id") == run_id)
    ).drop("runs")
