"""Streaming jobs that format, deduplicate or score incoming listings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentatlas.concurrency import run_concurrently, session_setting
from rentatlas.formatted.incremental import add_listings
from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.zone import MONTH_PARTITIONS
from rentatlas.models.dataset import INCOME_VALUE_COLUMNS, recode_features, with_income
from rentatlas.models.regressors import RentModel
from rentatlas.schemas import (
    DOUBLE,
    INT,
    LISTING_VALUES,
    LONG,
    MODEL_DATASET,
    TEXT,
    record,
)
from rentatlas.sources.listings import get_dated_listings
from rentatlas.storage.table import StoredTable
from rentatlas.streaming.sinks import StreamConfig, for_each_labelled_batch

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_formatting_stream(
    listings: DataFrame,
    formatter: ListingFormatter,
    table: StoredTable,
    config: StreamConfig,
    renew: Callable[[], ListingFormatter] | None = None,
) -> StreamingQuery:
    """Append incoming listings to the formatted table that the batch jobs read.

    Late-arriving reports are applied by :func:`~rentatlas.formatted.incremental.restate_months`. If another job
    writes to the table between micro-batches, ``renew`` is called to get a formatter with the current totals.
    """
    last_version = table.history().last_number

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        nonlocal formatter, last_version
        if renew and table.history().last_number != last_version:
            formatter = renew()
        add_listings(table, formatter, batch_df, batch_label)
        last_version = table.history().last_number

    return for_each_labelled_batch(
        listings.select("folder", *LISTING_VALUES.fieldNames()), append_batch, config
    )


class DistinctListings:
    """Maintains a table of listings, deduplicated within each month.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state is kept on disk in RocksDB.
    Each micro-batch costs one state lookup per listing, regardless of history size. Unlike ``dropDuplicates``, the
    aggregation removes duplicates before the shuffle, so heavily duplicated listings do not cause skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, record(LISTING_VALUES, year=INT, month=INT), MONTH_PARTITIONS
        )

    def start(self, listings: DataFrame, config: StreamConfig) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        timestamped_df = get_dated_listings(listings).withColumn(
            "batch_time", F.current_timestamp()
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        new_df = (
            timestamped_df.groupBy(*self.table.schema.fieldNames())
            .agg(is_new.alias("is_new"))
            .where("is_new")
        )
        with (
            session_setting(
                listings.sparkSession,
                f"{_STATE_STORE_PREFIX}.providerClass",
                _ROCKSDB_PROVIDER,
            ),
            session_setting(
                listings.sparkSession,
                f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
        ):
            return for_each_labelled_batch(new_df, self._append, config, "update")

    def _append(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.table.has(batch_label):
            # The rows are already written, but the state store only advances if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.table.append(batch_df, batch_label)


class ListingScores:
    """Scores incoming listings with a saved model and writes the rent predictions to ``<root>/scores``.

    Listings with a missing numeric feature go to ``<root>/quarantine`` instead. Price is not required for scoring.
    """

    _SIGHTING = record(property_code=LONG, folder=TEXT)
    _SCORE = record(
        id_neighborhood=TEXT,
        price=DOUBLE,
        incidents=LONG,
        population=LONG,
        rfd=DOUBLE,
        prediction=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        formatter: ListingFormatter,
        income: DataFrame,
    ):
        self.table = StoredTable(
            spark, f"{root}/scores", record(self._SIGHTING, self._SCORE)
        )
        self.quarantine = StoredTable(
            spark, f"{root}/quarantine", record(self._SIGHTING, MODEL_DATASET)
        )
        self._formatter = with_income(formatter, income)
        self._model = RentModel.load(spark, model_path)

    def score(self, listings: DataFrame) -> DataFrame:
        """Enrich and score a streaming or batch DataFrame of listings, without deduplicating."""
        enriched_df = self._formatter.format(
            listings, keep=[*INCOME_VALUE_COLUMNS, *self._SIGHTING.fieldNames()]
        )
        return self._model.score(recode_features(enriched_df))

    def start(self, listings: DataFrame, config: StreamConfig) -> StreamingQuery:
        return for_each_labelled_batch(self.score(listings), self._append, config)

    def _append(self, batch_df: DataFrame, batch_label: str) -> None:
        is_scored = F.col("prediction").isNotNull()
        # Only quarantined rows need their features, which would otherwise make up most of the cache.
        features = F.when(~is_scored, F.struct(*MODEL_DATASET.fieldNames())).alias(
            "features"
        )
        batch_df = batch_df.select(*self.table.schema.fieldNames(), features).persist()
        quarantine_df = batch_df.where(~is_scored).select(
            *self._SIGHTING.fieldNames(), "features.*"
        )
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.table.append(batch_df.where(is_scored), batch_label),
                lambda: self.quarantine.append(quarantine_df, batch_label),
            )
        finally:
            batch_df.unpersist()
