"""Reconcile listings, incidents and income to canonical neighbourhood ids.

All reconciliation joins are inner joins: unmatched rows are dropped, and rows with multiple matches fan out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas import schemas
from rentatlas.formatted.names import (
    get_income_name_mapping,
    get_rent_name_mapping,
    with_canonical_name,
)
from rentatlas.operators.joins import SideTable, null_safe_join
from rentatlas.sources.incidents import compute_incident_totals
from rentatlas.sources.landing import Landing, LandingTables
from rentatlas.sources.listings import get_dated_listings
from rentatlas.storage.scratch import checkpointed

# All place and month columns of a report; grouping by them aggregates across incident types.
INCIDENT_GROUP_KEY = (
    "district_code",
    "district",
    "neighborhood_code",
    "neighborhood",
    "year",
    "month",
    "month_name",
)

# Join key between listings and incident totals.
NAME_MONTH_KEY = ("neighborhood", "year", "month")


def reconcile_listings(listings: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Map dated listings to their canonical neighbourhood. The portal's district value is left unchanged."""
    name_mapping = SideTable(get_rent_name_mapping(rent_lookup), is_stored=True)
    joined_df = name_mapping.join_to(get_dated_listings(listings), ["neighborhood"])
    return with_canonical_place(joined_df).select(
        *schemas.RECONCILED_LISTINGS.fieldNames()
    )


def with_canonical_place(joined_df: DataFrame) -> DataFrame:
    """Apply the canonical name and rename ``municipality`` to ``city`` in listings joined to the rent lookup."""
    return with_canonical_name(joined_df).withColumnRenamed("municipality", "city")


def reconcile_incidents(incidents: DataFrame, income_lookup: DataFrame) -> DataFrame:
    """Aggregate incidents by reported place and month, then map them to canonical neighbourhoods.

    Different spellings of the same place keep separate totals.
    """
    joined_df = null_safe_join(
        compute_incident_totals(incidents, INCIDENT_GROUP_KEY),
        get_income_name_mapping(income_lookup),
        ["neighborhood"],
    )
    other_keys = [name for name in INCIDENT_GROUP_KEY if name != "neighborhood"]
    return with_canonical_name(joined_df).select(
        "neighborhood", "id_neighborhood", *other_keys, "incidents"
    )


def reconcile_income(
    income_docs: DataFrame, income_lookup: DataFrame, revisions: DataFrame | None = None
) -> DataFrame:
    """Explode income documents into one row per yearly entry and map them to canonical neighbourhoods.

    Each row in ``revisions`` replaces all entries with the same name, district and year, or is inserted if none match.
    """
    entries = income_docs.select(
        "neigh_name", "district_name", F.inline("info")
    ).withColumnRenamed("pop", "population")
    if revisions is not None:
        unrevised_df = null_safe_join(
            entries, revisions, ["neigh_name", "district_name", "year"], "left_anti"
        )
        entries = unrevised_df.unionByName(revisions.select(*entries.columns))
    entries = entries.withColumnsRenamed(
        {"neigh_name": "neighborhood", "district_name": "district"}
    )
    joined_df = null_safe_join(
        entries, get_income_name_mapping(income_lookup), ["neighborhood"]
    )
    return with_canonical_name(joined_df).select(*schemas.FORMATTED_INCOME.fieldNames())


def place_months(
    incidents: DataFrame, income_lookup: DataFrame, rent_lookup: DataFrame
) -> DataFrame:
    """Join monthly incident totals to the rent lookup, giving one row per total and portal spelling of its place."""
    totals = reconcile_incidents(incidents, income_lookup).select(
        "id_neighborhood", "year", "month", "incidents"
    )
    return totals.dropna().join(get_rent_name_mapping(rent_lookup), "id_neighborhood")


@dataclass(frozen=True)
class ListingFormatter:
    """Enriches listings with their canonical neighbourhood and its monthly incident total.

    :func:`place_months` pre-joins the lookups and totals so that listings, by far the largest input,
    need only one join and are not shuffled. A formatter can be reused across multiple loads
    or in a stream.
    """

    place_months: DataFrame

    @classmethod
    def of(
        cls, landing: Landing, incidents: DataFrame | None = None
    ) -> "ListingFormatter":
        """Create a formatter from the landing zone's lookups and ``incidents`` (default: all landed reports)."""
        reports = landing.incidents if incidents is None else incidents
        return cls(place_months(reports, landing.income_lookup, landing.rent_lookup))

    def reusable(self) -> "ListingFormatter":
        """Return a formatter with eagerly checkpointed incident totals, for jobs that use them more than once."""
        return ListingFormatter(checkpointed(self.place_months))

    @cached_property
    def totals(self) -> SideTable:
        """The lookup side of the listings join, computed and sized on first use."""
        return SideTable(self.place_months)

    def format(self, listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return listings in the formatted schema, followed by the ``keep`` columns from either side of the join."""
        joined_df = self.totals.join_to(get_dated_listings(listings), NAME_MONTH_KEY)
        return with_canonical_place(joined_df).select(
            *schemas.FORMATTED_LISTINGS.fieldNames(), *keep
        )


def reconciled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated listings in ``data_dir`` with their canonical neighbourhood id and name."""
    landing = LandingTables(spark, data_dir)
    return reconcile_listings(landing.listings, landing.rent_lookup)


def reconciled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident totals by place and month from ``data_dir``, with canonical neighbourhood ids."""
    landing = LandingTables(spark, data_dir)
    return reconcile_incidents(landing.incidents, landing.income_lookup)
