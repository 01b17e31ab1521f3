"""ANSI-safe expressions for parsing numbers and cleaning names in dirty text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "1e3", "NaN" and "2d". In these feeds such values are typos.
_PLAIN_DECIMAL = r"\A *[+-]?[0-9]{1,9}(\.[0-9]+)? *\z"


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is an optional sign, 1-9 digits and an optional fraction, ignoring surrounding spaces."""
    return F.coalesce(text.rlike(_PLAIN_DECIMAL), F.lit(False))


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double, returning null for any other text."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def truncated_decimal(text: Column) -> Column:
    """Parse a plain decimal as an int truncated toward zero, returning null for any other text."""
    return F.when(
        is_plain_decimal(text), F.substring_index(text, ".", 1).try_cast("int")
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is preserved and does not count as empty."""
    return F.when(text != "", text)


def without_apostrophes(text: Column) -> Column:
    """Remove ASCII apostrophes so that names differing only by apostrophes match."""
    return F.replace(text, F.lit("'"), F.lit(""))
