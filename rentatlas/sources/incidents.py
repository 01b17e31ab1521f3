"""Read incident CSV files with a header row. Columns are read by position as strings and cast afterwards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rentatlas import schemas
from rentatlas.functions.stats import sum_or_zero
from rentatlas.functions.text import empty_to_null, truncated_decimal
from rentatlas.sources import LATE_FILE_OPTIONS

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "recursiveFileLookup": "true",
}

# The decimal parser accepts at most nine digits.
_MAX_INCIDENT_COUNT = 999_999_999


def read_incident_files(
    spark: SparkSession, path: str | list[str], **options
) -> DataFrame:
    """Read the reports under ``path`` as ten string columns. ``options`` are passed to Spark's CSV reader."""
    return (
        spark.read.schema(schemas.INCIDENT_TEXT)
        .options(**_CSV_OPTIONS | options)
        .csv(path)
    )


def stream_incident_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream new incident files with the same schema as :func:`read_incident_files`."""
    options = _CSV_OPTIONS | LATE_FILE_OPTIONS | options
    return spark.readStream.schema(schemas.INCIDENT_TEXT).options(**options).csv(path)


def cast_reports(incidents: DataFrame) -> DataFrame:
    """Cast string columns to their declared types. Empty strings and unparseable numbers become null."""
    present_fields = [
        field for field in schemas.INCIDENT_REPORT if field.name in incidents.columns
    ]
    return incidents.withColumns(
        {field.name: _cast_field(field) for field in present_fields}
    )


def compute_incident_totals(
    incidents: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum the parseable counts as ``incidents``, grouped by the typed ``group_keys`` and defaulting to 0.

    Reports are pre-aggregated by the raw key strings, so each month value is parsed once per group
    instead of once per report. A second, small aggregation merges equivalent values such as 8 and 08.
    """
    partial_totals = incidents.groupBy(*group_keys).agg(
        sum_or_zero(_cast_field(schemas.INCIDENT_REPORT["n_incidents"])).alias(
            "incidents"
        )
    )
    return (
        cast_reports(partial_totals)
        .groupBy(*group_keys)
        .agg(F.sum("incidents").alias("incidents"))
    )


def preaggregate_reports(incidents: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate reports by the raw ``group_keys``, preserving the result of :func:`compute_incident_totals`.

    A total above the maximum parseable count is split across as many rows as needed.
    """
    totals = incidents.groupBy(*group_keys).agg(
        sum_or_zero(_cast_field(schemas.INCIDENT_REPORT["n_incidents"])).alias(
            "incidents"
        )
    )
    chunks = totals.withColumn(
        "part",
        F.explode(F.sequence(F.lit(0), F.expr(f"incidents DIV {_MAX_INCIDENT_COUNT}"))),
    )
    remainder = F.col("incidents") % _MAX_INCIDENT_COUNT
    incident_count = (
        F.when(F.col("part") > 0, _MAX_INCIDENT_COUNT)
        .when(F.col("part") < 0, -_MAX_INCIDENT_COUNT)
        .otherwise(remainder)
    )
    return chunks.select(
        *group_keys, incident_count.cast("string").alias("n_incidents")
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    return (
        empty_to_null(raw_value)
        if field.dataType == schemas.TEXT
        else truncated_decimal(raw_value).cast(field.dataType)
    )
