"""Read text files with line numbers, so that quarantined lines can be traced back to their source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.operators.joins import join_side_table
from rentatlas.storage.scratch import materialize

_BLOCK_KEY = ("file_name", "_block_start")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``(file_name, line_no, modified_at, line)``, numbered from 1 in each file.

    ``modified_at`` is the file's modification time in UTC. Spark splits large files into blocks, and each task
    numbers the lines it reads. Offsets come from a running total of block line counts per file, so no single
    task has to process an entire file.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    modified_at = F.timestamp_add(
        "MICROSECOND", F.unix_micros("_metadata.file_modification_time"), epoch
    )
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_row"),
        modified_at.alias("modified_at"),
        F.col("value").alias("line"),
    )
    # Row ids are consecutive within a block but non-deterministic, so materialize to keep them stable across reads.
    lines = materialize(lines, "lines")

    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("_lines"), F.max("_row").alias("_last_row")
    )
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block_start")
    )
    offsets = block_stats.select(
        *_BLOCK_KEY, (last_line_no - F.col("_last_row")).alias("_offset")
    )
    line_no = (F.col("_row") + F.col("_offset")).alias("line_no")
    return join_side_table(lines, offsets, _BLOCK_KEY).select(
        "file_name", line_no, "modified_at", "line"
    )
