"""The modelling dataset: deduplicated formatted listings enriched with neighbourhood population and income."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.reconcile import ListingFormatter, reconcile_income
from rentatlas.formatted.zone import FormattedTables
from rentatlas.functions.recode import flag, floor_level, listing_year_of_income
from rentatlas.operators.joins import join_side_table
from rentatlas.sources.landing import Landing, LandingTables
from rentatlas.storage.scratch import materialize

LABEL = "price"
INCOME_JOIN_KEY = ["id_neighborhood", "year"]
INCOME_VALUE_COLUMNS = ("population", "rfd")

# Inclusive training cutoff for reports that use a time-based train/test split.
LAST_TRAINING_YEAR = 2020


def align_income_to_listing_years(income: DataFrame) -> DataFrame:
    """Return formatted income as ``(id_neighborhood, year, population, rfd)``, with years mapped to listing years."""
    return income.select(
        "id_neighborhood",
        listing_year_of_income(F.col("year")).alias("year"),
        *INCOME_VALUE_COLUMNS
    )


def with_income(formatter: ListingFormatter, income: DataFrame) -> ListingFormatter:
    """Return a formatter that also enriches listings with income for their year, still in a single join."""
    return ListingFormatter(
        formatter.place_months.join(
            align_income_to_listing_years(income), INCOME_JOIN_KEY
        )
    )


def recode_features(df: DataFrame) -> DataFrame:
    """Recode ``floor`` as a numeric level and ``exterior`` as 0 or 1."""
    return df.withColumns(
        {"floor": floor_level(F.col("floor")), "exterior": flag(F.col("exterior"))}
    )


def build_dataset(formatted: FormattedTables) -> DataFrame:
    """Build the modelling dataset, dropping listings without income data for their year.

    A listing in several snapshots of the same month counts once. Deduplication runs before recoding,
    so two listings with different unrecognised floor codes are both retained.
    """
    income = align_income_to_listing_years(formatted.income).distinct()
    return recode_features(
        join_side_table(formatted.listings, income, INCOME_JOIN_KEY).distinct()
    )


def build_dataset_from_landing(
    landing: Landing, formatter: ListingFormatter | None = None
) -> DataFrame:
    """Build the same dataset as :func:`build_dataset` from a landing zone, joining listings once instead of twice."""
    income = reconcile_income(landing.income_docs, landing.income_lookup)
    # Deduplicate the lookup table first to avoid join fan-out into rows that would be dropped anyway.
    lookup_df = with_income(
        formatter or ListingFormatter.of(landing), income
    ).place_months.distinct()
    return recode_features(
        ListingFormatter(lookup_df)
        .format(landing.listings, keep=INCOME_VALUE_COLUMNS)
        .distinct()
    )


def split_by_year(
    dataset: DataFrame, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows up to and including ``last_training_year`` and test rows after it."""
    is_train = F.col("year") <= last_training_year
    return dataset.where(is_train), dataset.where(~is_train)


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated formatted listings with population, income, and numeric ``floor`` and ``exterior``."""
    return build_dataset_from_landing(LandingTables(spark, data_dir))


def materialise_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise :func:`model_dataset` for jobs that read it several times."""
    return materialize(model_dataset(spark, data_dir), "dataset")
