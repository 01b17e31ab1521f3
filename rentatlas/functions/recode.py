"""Expressions that map source codes to values for models and dashboards."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentatlas.functions.text import plain_decimal

# Income data is published years late, so the latest complete years serve as proxies for the listing years.
INCOME_YEAR_SHIFT = {2016: 2020, 2017: 2021}

# Numeric levels for the floor codes below the first numbered floor.
FLOOR_CODE_LEVELS = {"bj": 0, "en": 1, "st": 2}
NUMBERED_FLOOR_OFFSET = 2


def remap(
    column: Column, replacements: Mapping, default: Column | None = None
) -> Column:
    """Map values using ``replacements``. Unmatched values become ``default`` if given, or are left unchanged."""
    return reduce(
        lambda acc, pair: F.when(column == pair[0], pair[1]).otherwise(acc),
        replacements.items(),
        column if default is None else default,
    )


def listing_year_of_income(
    year: Column, shift: Mapping[int, int] = INCOME_YEAR_SHIFT
) -> Column:
    """Map an income year to the listing year it is compared with."""
    return remap(year, shift)


def floor_level(floor: Column) -> Column:
    """Convert a floor string to an ordinal level: basements, then named floors, then numbered floors.

    Unknown codes become null, so they are imputed like missing values.
    """
    floor_number = plain_decimal(floor)
    numeric_level = F.when(
        floor_number > 0, floor_number + NUMBERED_FLOOR_OFFSET
    ).otherwise(floor_number)
    return remap(floor, FLOOR_CODE_LEVELS, default=numeric_level)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
