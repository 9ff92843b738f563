"""Process text blocks in waves, so that only one wave's messages are on disk at a time."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, length, lit, size
from pyspark.sql.types import StructType

from stallbook.llm.messages import MESSAGE_SCHEMA, delivered
from stallbook.session import new_scratch_path
from stallbook.sources.buckets import read_buckets, write_buckets_in_parts
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.staging import freeing_shuffles

# Minimum compressed bytes per core needed to justify the Spark job overhead of a wave.
WAVE_BYTES_PER_CORE = 1 << 19

# Give each large message its own row group, so that readers can skip it and buffer only a few at a time.
_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 19,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class MessageTable:
    """Messages stored in the shared scratch directory. Each write cleans up its upstream shuffle files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "messages")
        self.rows = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)

    def replace(self, messages: DataFrame) -> None:
        """Overwrite the table with `messages`, which may be derived from its current rows."""
        path = new_scratch_path(self._spark, "messages")
        with freeing_shuffles(self._spark):
            messages.write.options(**_PARQUET_OPTIONS).parquet(path)
        self.close()
        self._folder, self.rows = path, self._spark.read.schema(MESSAGE_SCHEMA).parquet(
            path
        )

    def close(self) -> None:
        """Delete the table's files."""
        HadoopFileSystem(self._spark).remove_tree(self._folder)


def write_bucketed_messages(
    spark: SparkSession, parts: Iterable[DataFrame], num_buckets: int
) -> DataFrame:
    """Write messages bucketed by `target` for shuffle-free joins. Each part is written before the next is requested."""
    path = new_scratch_path(spark, "bucketed")
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    with freeing_shuffles(spark):
        write_buckets_in_parts(
            spark, parts, path, schema, ["target"], num_buckets, **_PARQUET_OPTIONS
        )
    return read_buckets(spark, path, schema, ["target"], num_buckets)


@dataclass(frozen=True)
class Wave:
    """Target ids for one run of blocks per lane, and for the `upcoming` blocks that start the next wave's runs."""

    runs: list[list[int]]
    upcoming: list[int]

    @property
    def targets(self) -> list[int]:
        """The target ids of the blocks in all runs."""
        return [block for run in self.runs for block in run]

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Repartition messages into one partition per run, sorted by target and source."""
        run_starts = lit([run[0] for run in self.runs[1:]]).cast("array<bigint>")
        partition_id = size(F.filter(run_starts, lambda start: start <= col("target")))
        return delivered(messages, len(self.runs), partition_id)

    def spread(self, messages: DataFrame) -> DataFrame:
        """Repartition messages into one partition per block, sorted by source."""
        partition_id = (
            array_position(lit(self.targets).cast("array<bigint>"), col("target")) - 1
        )
        return delivered(messages, len(self.targets), partition_id)


def in_waves(blocks: DataFrame, num_waves: int, split_partitions: bool) -> list[Wave]:
    """Assign blocks to one lane per core, then split the lanes into waves of at most 1 / `num_waves` of the blocks.

    Small inputs produce fewer waves, since a wave takes at least one block from every lane. There is always one or more.

    Blocks in the same partition have consecutive target ids. Unless `split_partitions` is set, each partition becomes
    a lane, provided there are enough cores.
    """
    sizes = blocks.select("target", length("payload").alias("size")).toArrow()
    targets = np.sort(sizes["target"].to_numpy())
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    lanes = np.split(targets, np.flatnonzero(np.diff(targets) > 1) + 1)
    if split_partitions or len(lanes) > num_cores:
        lanes = np.array_split(targets, num_cores)
    max_waves_by_size = math.ceil(
        sizes["size"].to_numpy().sum() / (num_cores * WAVE_BYTES_PER_CORE)
    )
    blocks_per_wave = len(targets) // max(min(num_waves, max_waves_by_size), 1)
    waves = []
    while lanes := [lane for lane in lanes if len(lane)]:
        step = (
            blocks_per_wave
            if sum(map(len, lanes)) <= blocks_per_wave
            else max(blocks_per_wave // len(lanes), 1)
        )
        runs, lanes = [lane[:step].tolist() for lane in lanes], [
            lane[step:] for lane in lanes
        ]
        waves.append(Wave(runs, [int(lane[0]) for lane in lanes if len(lane)]))
    return waves or [Wave([], [])]
