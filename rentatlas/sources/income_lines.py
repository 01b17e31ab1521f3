"""Strictly parse JSON Lines exports of income document revisions and flatten them by year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rentatlas.schemas import (
    INCOME_ENTRY,
    INCOME_EXPORT,
    INCOME_NAME_KEY,
    INT,
    LOCAL_TIME,
    LONG,
    TEXT,
    record,
)
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.quarantine import ParsedLines
from rentatlas.sources.text_files import read_numbered_lines
from rentatlas.storage.scratch import scratch_folder

_ENVELOPE_SCHEMA = record(
    items=ArrayType(record(INCOME_EXPORT, _line_hash=TEXT)),
    _corrupt=TEXT,
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_income_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports under ``path`` as numbered lines, using the file modification time as ``exported_at``."""
    return read_numbered_lines(spark, path).withColumnRenamed(
        "modified_at", "exported_at"
    )


def _parse_document(line: Column) -> Column:
    """Parse a line as an income document. Return null unless it is exactly one object matching the schema.

    ``from_json`` ignores anything after the first value. Wrapping the line in an array between two
    sentinels turns extra content into a syntax error or an extra element. Each sentinel contains the
    line's hash, so the input cannot forge one.
    """
    sentinel = F.concat(F.lit('{"_line_hash":"'), F.md5(line), F.lit('"}'))
    envelope_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        line,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)

    def extract_document(envelope: Column) -> Column:
        items = envelope["items"]
        start_hash, end_hash = (F.get(items, index)["_line_hash"] for index in (0, 2))
        is_well_formed = (
            envelope["_corrupt"].isNull()
            & (F.size(items) == 3)
            & (start_hash == end_hash)
        )
        return F.when(is_well_formed & (start_hash == F.md5(line)), F.get(items, 1))

    return F.transform(F.array(parsed), extract_document)[0]


def parse_income_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into one ``ok`` row per yearly entry, or a single ``no_entries`` or ``malformed`` row.

    ``entry_no`` starts at 1 for entries and is 0 for other rows. Empty lines are skipped.
    """
    # Exploding a one-element array keeps the optimizer from parsing a line again for every later use.
    documents = lines.where(F.col("line") != "").withColumn(
        "document", F.explode(F.array(_parse_document(F.col("line"))))
    )
    document = F.col("document")
    entry = F.col("entry")
    outcome = (
        F.when(document.isNull(), "malformed")
        .when(F.col("position").isNull(), "no_entries")
        .otherwise("ok")
    )
    return documents.select(
        "*", F.posexplode_outer(document["info"]).alias("position", "entry")
    ).select(
        "file_name",
        "line_no",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("entry_no"),
        outcome.alias("outcome"),
        document[INCOME_NAME_KEY].alias("neigh_name"),
        document["district_name"].alias("district_name"),
        entry["year"].alias("year"),
        entry["pop"].alias("population"),
        entry["RFD"].alias("rfd"),
        "exported_at",
        "line",
    )


def ingest_income_lines(
    lines: DataFrame, output_path: str, *, overwrite: bool = False
) -> ParsedLines:
    """Write typed entries and quarantine malformed lines under ``output_path``."""
    lineage_schema = record(
        file_name=TEXT, line_no=LONG, entry_no=INT, exported_at=LOCAL_TIME
    )
    store = ParsedLines(lines.sparkSession, output_path, lineage_schema, INCOME_ENTRY)
    return store.write(
        parse_income_lines(lines), F.col("outcome") == "malformed", overwrite=overwrite
    )


def income_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported income documents, flatten their yearly entries and quarantine malformed lines."""
    lines = LandingTables(spark, data_dir).income_lines
    return (
        ingest_income_lines(lines, scratch_folder(spark, "income-exports"))
        .outcomes()
        .drop("exported_at")
    )
