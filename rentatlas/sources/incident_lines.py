"""Parse raw CSV lines from the annex offices independently, so a malformed line cannot affect other records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.functions.stats import sum_or_zero
from rentatlas.schemas import INCIDENT_REPORT, INCIDENT_TEXT, LONG, TEXT, record
from rentatlas.sources.incidents import cast_reports
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.quarantine import ParsedLines
from rentatlas.sources.text_files import read_numbered_lines
from rentatlas.storage.scratch import scratch_folder

# All fields are read as strings, so a record is only corrupt if it has the wrong number of fields.
_LINE_SCHEMA = record(INCIDENT_TEXT, _miscounted=TEXT).simpleString()
_LINE_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}

# Possessive quantifiers avoid backtracking and deep recursion on very long lines.
_QUOTED_TEXT = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)'
_ENDS_INSIDE_QUOTES = rf"\A{_FIELD_AND_COMMA}*+{_QUOTED_TEXT}\z"
_HAS_EXTRA_FIELDS = rf"\A{_FIELD_AND_COMMA}{{{len(INCIDENT_TEXT)}}}"

# Spark's CSV parser fails the whole task, not just the record, if a line has more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def read_incident_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the annex files under ``path`` as numbered lines."""
    return read_numbered_lines(spark, path).drop("modified_at")


def _sanitize_line(line: Column) -> Column:
    """Close an unterminated quote and guard against the parser's field limit.

    A line that could exceed the limit is replaced by one with too few fields, so it is still marked corrupt.
    """
    may_exceed_field_limit = (F.octet_length(line) >= _PARSER_FIELD_LIMIT) & line.rlike(
        _HAS_EXTRA_FIELDS
    )
    has_unclosed_quote = line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    return (
        F.when(may_exceed_field_limit, ",")
        .when(has_unclosed_quote, F.concat(line, F.lit('"')))
        .otherwise(line)
    )


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns with an ``outcome``: ``ok``, ``field_count`` or ``no_period``.

    Headers (line 1) and empty lines are skipped. A header repeated mid-file is marked ``no_period``.
    An unterminated quoted field ends at the end of its line.
    """
    line = F.col("line")
    # Use a generator so the optimizer cannot inline from_csv into later filters and parse each line again.
    fields = F.inline(
        F.array(F.from_csv(_sanitize_line(line), _LINE_SCHEMA, _LINE_OPTIONS))
    )
    reports = cast_reports(
        lines.where((F.col("line_no") > 1) & (line != "")).select("*", fields)
    )
    outcome = (
        F.when(F.col("_miscounted").isNotNull(), "field_count")
        .when(F.col("year").isNull() | F.col("month").isNull(), "no_period")
        .otherwise("ok")
    )
    return reports.select(
        "file_name",
        "line_no",
        outcome.alias("outcome"),
        *INCIDENT_REPORT.fieldNames(),
        line,
    )


def ingest_incident_lines(
    lines: DataFrame, output_path: str, *, overwrite: bool = False
) -> ParsedLines:
    """Write valid reports and quarantine invalid lines under ``output_path``."""
    store = ParsedLines(
        lines.sparkSession,
        output_path,
        record(file_name=TEXT, line_no=LONG),
        INCIDENT_REPORT,
    )
    return store.write(
        parse_incident_lines(lines), F.col("outcome") != "ok", overwrite=overwrite
    )


def compute_combined_monthly_totals(
    incidents: DataFrame, annex_lines: DataFrame
) -> DataFrame:
    """Aggregate reports and incidents from both sources by raw neighbourhood name and month, including duplicates."""
    columns = ["neighborhood", "year", "month", "n_incidents"]
    main_reports = cast_reports(incidents).dropna(subset=["year", "month"])
    annex_reports = parse_incident_lines(annex_lines).where(F.col("outcome") == "ok")
    return (
        main_reports.select(*columns, F.lit(False).alias("from_annex"))
        .unionByName(annex_reports.select(*columns, F.lit(True).alias("from_annex")))
        .groupBy("neighborhood", "year", "month")
        .agg(
            F.count("*").alias("reports"),
            F.count_if("from_annex").alias("annex_reports"),
            sum_or_zero(F.col("n_incidents")).alias("incidents"),
        )
    )


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the annex CSV lines into typed reports and quarantine invalid lines."""
    lines = LandingTables(spark, data_dir).incident_lines
    return ingest_incident_lines(lines, scratch_folder(spark, "annex")).outcomes()


def incident_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per raw neighbourhood name across the main and annex files."""
    landing = LandingTables(spark, data_dir)
    return compute_combined_monthly_totals(landing.incidents, landing.incident_lines)
