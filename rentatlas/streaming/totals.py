"""Streaming aggregates for incident totals, the rent KPI and listing feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentatlas.formatted.names import (
    deduplicate_name_ids,
    get_income_name_mapping,
    get_known_spellings,
    get_rent_name_mapping,
)
from rentatlas.formatted.reconcile import INCIDENT_GROUP_KEY
from rentatlas.functions.periods import snapshot_date
from rentatlas.functions.stats import sum_or_zero
from rentatlas.operators.joins import SideTable
from rentatlas.schemas import DATE, INT, LONG, TEXT, record
from rentatlas.sources.incidents import cast_reports
from rentatlas.sources.listings import get_dated_listings
from rentatlas.star.build import fact_key_columns
from rentatlas.star.tables import PRICE_INCIDENTS
from rentatlas.storage.table import StoredTable
from rentatlas.streaming.sinks import StreamConfig, write_streaming_aggregate


def _get_dated_reports(incidents: DataFrame) -> DataFrame:
    return cast_reports(incidents).dropna(subset=["year", "month"])


class IncidentTotals:
    """Maintains report and incident counts per neighbourhood ID and month, aggregated across spelling variants."""

    _SCHEMA = record(
        id_neighborhood=TEXT, year=INT, month=INT, reports=LONG, incidents=LONG
    )

    def __init__(self, spark: SparkSession, path: str, income_lookup: DataFrame):
        self.table = StoredTable(spark, path, self._SCHEMA)
        self._names = SideTable(
            deduplicate_name_ids(get_income_name_mapping(income_lookup))
        )

    def start(self, incidents: DataFrame, config: StreamConfig) -> StreamingQuery:
        totals_df = (
            self._names.join_to(_get_dated_reports(incidents), ["neighborhood"])
            .groupBy("id_neighborhood", "year", "month")
            .agg(
                F.count("*").alias("reports"),
                sum_or_zero(F.col("n_incidents")).alias("incidents"),
            )
        )
        return write_streaming_aggregate(totals_df, self.table, config)


class PriceIncidentKpis:
    """Maintains the price fact table from both feeds. A month appears once it has both a listing and a report.

    A stream-stream join would keep every listing in state until its reports arrive, months later.
    Instead, the feeds are unioned into one aggregation, with one row per neighbourhood and month for listings
    and one row per incident total. This small result is rolled up after each micro-batch.
    """

    _LISTING_MEANS = ("latitude", "longitude", "price")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        income_lookup: DataFrame,
        rent_lookup: DataFrame,
    ):
        self.table = StoredTable(spark, path, PRICE_INCIDENTS.schema)
        self._listing_names = SideTable(get_rent_name_mapping(rent_lookup))
        grouped_names = get_income_name_mapping(income_lookup).groupBy(
            "neighborhood", "id_neighborhood"
        )
        self._report_names = SideTable(
            grouped_names.agg(F.count("*").alias("lookup_rows"))
        )

    def start(
        self, listings: DataFrame, incidents: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        matched_listings = self._listing_names.join_to(
            get_dated_listings(listings), ["neighborhood"]
        )
        matched_reports = self._report_names.join_to(
            _get_dated_reports(incidents), ["neighborhood"]
        )
        union_df = matched_listings.select(
            "id_neighborhood", "year", "month", *self._LISTING_MEANS
        ).unionByName(
            matched_reports.select(
                "id_neighborhood", *INCIDENT_GROUP_KEY, "lookup_rows", "n_incidents"
            ),
            allowMissingColumns=True,
        )
        agg_df = union_df.groupBy(
            "id_neighborhood", *INCIDENT_GROUP_KEY, "lookup_rows"
        ).agg(
            *(F.avg(name).alias(name) for name in self._LISTING_MEANS),
            sum_or_zero(F.col("n_incidents")).alias("total"),
        )
        return write_streaming_aggregate(agg_df, self.table, config, self._combine)

    def _combine(self, agg_df: DataFrame) -> DataFrame:
        """Roll up the listing and incident aggregates into fact rows.

        ``lookup_rows`` is null for listing rows. For incident totals, it is the fan-out of the batch job's lookup join.
        """
        weight = F.col("lookup_rows")
        facts_df = agg_df.groupBy(*fact_key_columns()).agg(
            *(F.max(name).alias(name) for name in self._LISTING_MEANS),
            (F.sum(F.col("total") * weight) / F.sum(weight)).alias("incidents"),
            F.some(weight.isNull()).alias("has_listings"),
        )
        return facts_df.where(F.col("has_listings") & F.col("incidents").isNotNull())


class LandingMonitor:
    """Tracks listing counts per arrival date: total, late, undated and unmatched in the neighbourhood lookup."""

    _SCHEMA = record(
        landed_on=DATE,
        listings=LONG,
        no_date=LONG,
        late=LONG,
        max_delay_days=INT,
        unmatched=LONG,
    )

    def __init__(self, spark: SparkSession, path: str, rent_lookup: DataFrame):
        self.table = StoredTable(spark, path, self._SCHEMA)
        self._names = SideTable(get_known_spellings(get_rent_name_mapping(rent_lookup)))

    def start(self, listings: DataFrame, config: StreamConfig) -> StreamingQuery:
        landed_on = F.col("landed_at").cast("date")
        taken_on = snapshot_date(F.col("folder"))
        arrivals_df = self._names.join_to(listings, ["neighborhood"], "left").select(
            landed_on.alias("landed_on"), taken_on.alias("taken_on"), "is_known"
        )
        delay_days = F.datediff("landed_on", "taken_on")
        daily_metrics_df = arrivals_df.groupBy("landed_on").agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("taken_on").isNull()).alias("no_date"),
            F.count_if(delay_days > 0).alias("late"),
            F.max(delay_days).alias("max_delay_days"),
            F.count_if(F.col("is_known").isNull()).alias("unmatched"),
        )
        return write_streaming_aggregate(daily_metrics_df, self.table, config)
