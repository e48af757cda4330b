"""Size limits read from the Spark session config. They control how work is partitioned and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.shelfatlas.broadcastBytes", 128 * 1024 * 1024)

# Spark's built-in shuffle partition count.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Number of consecutive lines of a boundary file read as one block.
BLOCK_LINES = Setting("spark.shelfatlas.blockLines", 16_384)

# Number of graph edges or ring vertices per NumPy task.
TASK_ROWS = Setting("spark.shelfatlas.taskRows", 200_000)

# Target number of rows sorted per task when grouping a full table by key.
SORT_ROWS = Setting("spark.shelfatlas.sortRows", 1_000_000)
