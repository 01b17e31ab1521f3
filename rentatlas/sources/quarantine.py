"""Store line parser output: valid rows as typed columns, and invalid lines verbatim with the rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentatlas.schemas import TEXT, record
from rentatlas.storage.table import StoredTable


class ParsedLines:
    """A table of parser output, partitioned into ``part=typed`` and ``part=quarantine``.

    Both partitions come from a single write, so each line is parsed once and neither is committed without the
    other. ``source`` is the schema of the lineage columns, and ``values`` is the schema of the parsed columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, source: StructType, values: StructType
    ):
        self._values: Sequence[str] = values.fieldNames()
        schema = record(record(source, outcome=TEXT), values, line=TEXT, part=TEXT)
        self._table = StoredTable(spark, path, schema, partition_by=("part",))

    def write(
        self, parsed: DataFrame, is_invalid: Column, *, overwrite: bool = False
    ) -> "ParsedLines":
        columns = {name: F.when(~is_invalid, F.col(name)) for name in self._values}
        columns |= {
            "line": F.when(is_invalid, F.col("line")),
            "part": F.when(is_invalid, "quarantine").otherwise("typed"),
        }
        self._table.write(parsed.withColumns(columns), overwrite=overwrite)
        return self

    def typed(self) -> DataFrame:
        return self._table.read().where(F.col("part") == "typed").drop("line", "part")

    def quarantined(self) -> DataFrame:
        """Return quarantined rows with the raw ``line`` and the rejection reason in ``outcome``."""
        return (
            self._table.read()
            .where(F.col("part") == "quarantine")
            .drop(*self._values, "part")
        )

    def outcomes(self) -> DataFrame:
        """Return both valid and quarantined rows. Parsed columns are null for quarantined rows."""
        return self._table.read().drop("line", "part")
