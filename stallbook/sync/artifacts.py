"""Artifacts that a sync run writes to its log directory.

    sync-<UTC timestamp>-<suffix>/actions/       all action rows, as JSON Lines
    sync-<UTC timestamp>-<suffix>/summary.json   timings, counts and adapter names
    sync.log/                                    the rolling log, one line per run

The rolling log is a directory of text files because object stores do not support appends; `spark.read.text`
reads it as a single log.
"""

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from stallbook.schemas import DOUBLE, LONG, TEXT, record
from stallbook.sources.files import HadoopFileSystem
from stallbook.sync.outcomes import ACTION_SCHEMA, ACTIONS, action_counts

SUMMARY_SCHEMA = record(
    started_at=TEXT, ended_at=TEXT, duration_sec=DOUBLE, **dict.fromkeys(ACTIONS, LONG)
)

ROLLING_LOG = "sync.log"
# Takes a timestamp, the count of each action and the duration. Formats identically in Python and Spark.
LOG_LINE_FORMAT = (
    "%s | " + " ".join(f"{action}=%d" for action in ACTIONS) + " duration_sec=%s"
)
_TIMESTAMP_FORMAT = "%Y%m%d-%H%M%S"


@dataclass(frozen=True)
class Summary:
    """Summary of a sync run. `local_rows` and `local_rows_kept` are row counts before and after the `since` filter."""

    started_at: datetime
    ended_at: datetime
    counts: dict[str, int]
    adapters: dict[str, str | None]
    local_rows: int | None = None
    local_rows_kept: int | None = None

    @property
    def duration_sec(self) -> float:
        """The run duration in seconds, rounded to the millisecond."""
        return round((self.ended_at - self.started_at).total_seconds(), 3)

    @property
    def failed(self) -> bool:
        """Whether any action resulted in an error."""
        return self.counts["errors"] > 0

    def log_line(self) -> str:
        """Format the run's entry in the rolling log."""
        counts = (self.counts[action] for action in ACTIONS)
        return LOG_LINE_FORMAT % (
            self.ended_at.strftime(_TIMESTAMP_FORMAT),
            *counts,
            self.duration_sec,
        )

    def as_json(self) -> str:
        """The content of `summary.json`."""
        return json.dumps(asdict(self) | self._times(), indent=2)

    def as_csv(self) -> str:
        """Serialize the summary as CSV with a header and a single row."""
        values = self._times() | self.counts
        header = ",".join(SUMMARY_SCHEMA.names)
        row = ",".join(str(values[name]) for name in SUMMARY_SCHEMA.names)
        return f"{header}\n{row}\n"

    def _times(self) -> dict:
        return {
            "started_at": self.started_at.isoformat(),
            "ended_at": self.ended_at.isoformat(),
            "duration_sec": self.duration_sec,
        }


class RunFolder:
    """A run's artifact directory. A random suffix prevents collisions between runs started in the same second."""

    def __init__(self, spark: SparkSession, log_dir: str, started_at: datetime):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        run_name = (
            f"sync-{started_at.strftime(_TIMESTAMP_FORMAT)}-{uuid.uuid4().hex[:8]}"
        )
        self.path = f"{log_dir}/{run_name}"
        self._log_entry = f"{log_dir}/{ROLLING_LOG}/{run_name}.txt"
        self.counts = dict.fromkeys(ACTIONS, 0)

    def add_actions(self, actions: DataFrame) -> None:
        """Append action rows and update `counts` in the same pass."""
        observation = Observation()
        actions.observe(observation, *action_counts()).write.json(
            f"{self.path}/actions", mode="append"
        )
        for action, count in observation.get.items():
            self.counts[action] += count

    def read_actions(self) -> DataFrame:
        """Read all action rows written for this run."""
        return self._spark.read.json(f"{self.path}/actions", ACTION_SCHEMA)

    def write_summary(self, summary: Summary, csv_path: str | None = None) -> None:
        """Write the JSON summary and log entry, and overwrite the CSV summary if `csv_path` is given."""
        self._files.publish_text(f"{self.path}/summary.json", summary.as_json())
        self._files.publish_text(self._log_entry, summary.log_line() + "\n")
        if csv_path:
            self._files.write_text(csv_path, summary.as_csv())
