"""Relational constraint validation for DataFrames. Invalid rows are rejected instead of failing the job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentatlas.operators.winners import min_row_per_key, nulls_last


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must be null or match the same-named column in ``parent``. Violations are tagged with ``reason``."""

    column: str
    parent: "TableSpec"
    reason: str


@dataclass(frozen=True)
class TableSpec:
    """Table schema and constraints, enforced by :class:`ConstraintCheckResult` and used for the database sink's DDL."""

    name: str
    schema: StructType
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


ParentRows = Callable[[TableSpec], DataFrame]


class ConstraintCheckResult:
    """Rows validated against ``spec``. Each input row ends up in exactly one of ``accepted`` and ``rejected``.

    The first violated constraint sets the ``reason``: ``too_long``, ``null_key``, ``duplicate_key``, then
    each foreign key's reason. Primary key deduplication keeps the row that sorts first by the non-key
    columns (nulls last), so the result does not depend on input order. ``get_parent_rows`` returns
    the accepted rows of a parent table.
    """

    def __init__(
        self, df: DataFrame, spec: TableSpec, get_parent_rows: ParentRows | None = None
    ):
        is_too_long = _any(
            F.length(column) > limit for column, limit in spec.max_lengths.items()
        )
        has_null_key = _any(map(F.isnull, spec.primary_key))
        reject_reason = F.when(is_too_long, "too_long").when(has_null_key, "null_key")
        self._valued = df.to(spec.schema).withColumn("reason", reject_reason)
        self._spec = spec

        self._unique = _filter_valid_rows(self._valued)
        if spec.primary_key:
            non_key_columns = [
                F.col(name)
                for name in spec.schema.fieldNames()
                if name not in spec.primary_key
            ]
            self._unique = min_row_per_key(
                self._unique, spec.primary_key, nulls_last(*non_key_columns)
            )

        self._linked = _with_foreign_key_violation(
            self._unique, spec.foreign_keys, get_parent_rows
        )
        self.accepted = _filter_valid_rows(self._linked)

    @property
    def rejected(self) -> DataFrame:
        rejected_df = _filter_rejected_rows(self._valued).unionByName(
            _filter_rejected_rows(self._linked)
        )
        if not self._spec.primary_key:
            return rejected_df
        duplicates_df = _filter_valid_rows(self._valued).exceptAll(self._unique)
        return rejected_df.unionByName(
            duplicates_df.withColumn("reason", F.lit("duplicate_key"))
        )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.isnull("reason")).drop("reason")


def _filter_rejected_rows(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("reason"))


def _with_foreign_key_violation(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    get_parent_rows: ParentRows | None,
) -> DataFrame:
    columns, reasons = df.columns, []
    for key in foreign_keys:
        parent_column = f"_parent_{key.column}"
        parent_keys_df = get_parent_rows(key.parent).select(
            F.col(key.column).alias(parent_column)
        )
        df = df.join(parent_keys_df, F.col(key.column) == F.col(parent_column), "left")
        reasons.append(
            F.when(F.isnotnull(key.column) & F.isnull(parent_column), key.reason)
        )
    return df.select(
        *columns, F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason")
    )
