"""Store a job's intermediate tables in shared storage so that they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rentatlas.concurrency import session_setting
from rentatlas.storage.scratch import ScratchFolder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under ``spark.checkpoint.dir``.

    Used in a ``with`` block it is removed at the end of the block, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = ScratchFolder(spark, purpose)
        self._numbers = count()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage. Shuffle files are released right after the write."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with session_setting(self.spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()
