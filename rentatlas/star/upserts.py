"""Upsert new periods and late-arriving listings into the dimension and fact tables without a full rebuild."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.summary import FACT_MEANS, PLACE_COLUMNS, summarise_landed
from rentatlas.formatted.zone import FormattedView
from rentatlas.functions.periods import landed_between
from rentatlas.operators.constraints import ConstraintCheckResult
from rentatlas.schemas import LONG, TEXT, record
from rentatlas.sources.landing import LandingTables
from rentatlas.star.build import (
    FACT_KEY,
    fact_key_columns,
    month_candidates,
    build_place_dimension,
    year_candidates,
)
from rentatlas.star.tables import (
    MERGEABLE_PRICES,
    PLACE,
    PRICE_INCIDENTS,
    TABLETIME,
    YEARS,
)
from rentatlas.star.zone import StarZone
from rentatlas.storage.scratch import checkpointed, scratch_folder
from rentatlas.storage.table import StoredTable


class PlaceDimension:
    """A stored place dimension. The ``outcome`` column records how the latest merge affected each row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, record(PLACE.schema, outcome=TEXT))

    def merge(self, places_df: DataFrame) -> None:
        """Upsert places, overwriting all attributes on a match (SCD Type 1). ``places_df`` must have one row per id."""
        (key,) = PLACE.primary_key
        attributes = F.struct(
            *(name for name in PLACE.schema.fieldNames() if name != key)
        )
        old, new = F.col("old"), F.col("new")
        matched_outcome = F.when(old == new, "unchanged").otherwise("updated")
        outcome = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .otherwise(matched_outcome)
        )
        existing_df = (
            replace(self.table, schema=PLACE.schema)
            .read_or_empty()
            .select(key, attributes.alias("old"))
        )
        joined_df = existing_df.join(
            places_df.select(key, attributes.alias("new")), key, "full"
        )
        merged_df = joined_df.select(
            key, F.coalesce(new, old).alias("place"), outcome.alias("outcome")
        )
        self.table.write(merged_df.select(key, "place.*", "outcome"), overwrite=True)

    def read(self) -> DataFrame:
        return self.table.read()


class PriceFact:
    """A stored price fact table that keeps sums and counts, so its means stay exact across incremental loads."""

    _PUBLISHED = record(PRICE_INCIDENTS.schema, listings=LONG, outcome=TEXT)

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, record(self._PUBLISHED, FACT_MEANS.schema)
        )

    def merge(self, summary_df: DataFrame, label: str) -> None:
        """Merge a batch's listing summary into the monthly facts. Skipped if ``label`` is already committed."""
        new_df = summary_df.select(
            *fact_key_columns(), "listings", *FACT_MEANS.schema.fieldNames()
        )
        existing_df = (
            replace(self.table, schema=MERGEABLE_PRICES.schema)
            .read_or_empty()
            .select(*new_df.columns)
        )
        union_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.withColumn("is_new", F.lit(True))
        )
        outcome = (
            F.when(F.every("is_new"), "inserted")
            .when(F.some("is_new"), "updated")
            .otherwise("kept")
        )
        merged_df = union_df.groupBy(*FACT_KEY).agg(
            *FACT_MEANS.merge(),
            F.sum("listings").alias("listings"),
            outcome.alias("outcome")
        )
        self.table.write(
            merged_df.withColumns(FACT_MEANS.means()), overwrite=True, label=label
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self._PUBLISHED.fieldNames())


def merge_periods(zone: StarZone, summary_df: DataFrame) -> None:
    """Add a batch's years and months to the stored time dimensions, so its facts satisfy their foreign keys."""
    for spec, new_df in (
        (YEARS, year_candidates(summary_df)),
        (TABLETIME, month_candidates(summary_df)),
    ):
        merged_df = ConstraintCheckResult(
            zone.table(spec).unionByName(new_df), spec, zone.table
        ).accepted
        zone.tables[spec.name].write(merged_df, overwrite=True)


def dim_place_upsert(
    spark: SparkSession, data_dir: str, last_stored_year: int = 2020
) -> DataFrame:
    """Load the places seen through ``last_stored_year``, upsert those from later years and return the dimension."""
    summary_df = FormattedView.of_tables(spark, data_dir).summary
    places_df = checkpointed(
        summary_df.select(
            *PLACE_COLUMNS, (F.col("year") <= last_stored_year).alias("is_stored")
        )
    )
    dimension = PlaceDimension(spark, scratch_folder(spark, "place"))
    dimension.merge(build_place_dimension(places_df.where(F.col("is_stored"))))
    dimension.merge(build_place_dimension(places_df.where(~F.col("is_stored"))))
    return dimension.read()


def fact_price_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01"
) -> DataFrame:
    """Build the fact table from listings landed before ``cutoff``, upsert the rest and return the table."""
    landing = LandingTables(spark, data_dir)
    formatter = ListingFormatter.of(landing).reusable()
    fact = PriceFact(spark, scratch_folder(spark, "price-fact"))
    for label, period in {"load-1": (None, cutoff), "load-2": (cutoff, None)}.items():
        fact.merge(
            summarise_landed(
                landing.listings.where(landed_between(*period)), formatter
            ),
            label,
        )
    return fact.read()
