"""Date expressions for parsing landing folder names and building the star schema's time keys and labels."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month labels of the time dimension, January first.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_DATED_FOLDER_PATTERN = r"\A[0-9]{4}_[0-9]{1,2}_"
_SNAPSHOT_FOLDER_PATTERN = _DATED_FOLDER_PATTERN + r"[0-9]{1,2}_"


def is_dated(folder: Column) -> Column:
    """Whether a folder name starts with a year and a month, as ``2020_08_06_portal`` does."""
    return folder.rlike(_DATED_FOLDER_PATTERN)


def folder_year(folder: Column) -> Column:
    """Extract the year from a folder name. Only meaningful where :func:`is_dated` is true."""
    return F.substring(folder, 1, 4).try_cast("int")


def folder_month(folder: Column) -> Column:
    """Extract the month from a folder name, even if out of range. Only meaningful where :func:`is_dated` is true."""
    return F.substring_index(F.substring(folder, 6, 2), "_", 1).try_cast("int")


def snapshot_date(folder: Column) -> Column:
    """Parse the date prefix of a folder name, returning null if it is missing or not a valid date."""
    date_str = F.replace(F.substring_index(folder, "_", 3), F.lit("_"), F.lit("-"))
    return F.when(folder.rlike(_SNAPSHOT_FOLDER_PATTERN), date_str.try_cast("date"))


def is_calendar_month(month: Column) -> Column:
    return month.between(1, 12)


def month_ordinal(year: Column, month: Column) -> Column:
    """Return a sequential month index, so December and the following January differ by 1."""
    return year * 12 + month


def month_number(year: Column, month: Column) -> Column:
    """Return ``yyyymm`` for years 0-9999 and months 0-99, as in folder names (at most a million values); else null."""
    return F.when(year.between(0, 9999) & month.between(0, 99), year * 100 + month)


def yearmonth(year: Column, month: Column) -> Column:
    """Build the time dimension key from the year and unpadded month, e.g. ``20208`` for August 2020."""
    return F.concat(year.cast("string"), month.cast("string"))


def month_name(month: Column) -> Column:
    """Return the month label (``jan`` to ``dec``), or null for a number outside 1-12."""
    return F.when(
        is_calendar_month(month), F.element_at(F.lit(list(MONTH_NAMES)), month)
    )


def landed_between(start: str | None, end: str | None) -> Column:
    """Check whether ``landed_at`` is in ``[start, end)``. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("landed_at") >= F.lit(start).cast("timestamp_ntz")
    if end is not None:
        condition &= F.col("landed_at") < F.lit(end).cast("timestamp_ntz")
    return condition


def build_arrival_filters(df: DataFrame, unit: str) -> list[Column]:
    """Build one Parquet pushdown filter per ``year`` or ``quarter`` in ``landed_at``. Always returns at least one."""
    starts = sorted(
        df.select(F.trunc(F.col("landed_at").cast("date"), unit)).distinct().collect()
    )
    return [
        landed_between(*period)
        for period in pairwise([None, *(str(row[0]) for row in starts[1:]), None])
    ]
