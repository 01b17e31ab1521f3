"""Impute missing floors with neighbourhood medians from the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.functions.stats import sum_or_zero
from rentatlas.models.dataset import LAST_TRAINING_YEAR, model_dataset, split_by_year
from rentatlas.operators.joins import SideTable, null_safe_join
from rentatlas.operators.medians import compute_exact_medians
from rentatlas.schemas import INT, LONG, TEXT, record
from rentatlas.storage.scratch import checkpointed, scratch_folder
from rentatlas.storage.table import StoredTable, write_and_read_table

_MEDIAN_SCHEMA = record(
    id_neighborhood=TEXT, known_floors=LONG, missing_floors=LONG, floor_median=INT
)


def count_by_floor(train: DataFrame) -> DataFrame:
    """Count training ``rows`` per neighbourhood and floor, and eagerly checkpoint the result."""
    return checkpointed(
        train.groupBy("id_neighborhood", "floor").agg(F.count("*").alias("rows"))
    )


def compute_median_floors(counts: DataFrame) -> DataFrame:
    """Compute each neighbourhood's exact median floor, rounded to an integer with ties away from zero.

    ``counts`` is the output of :func:`count_by_floor` or the same counts at a finer grain. An additional row with
    a null id holds the global median.
    """
    counts = counts.withColumn(
        "id_neighborhood", F.explode(F.array("id_neighborhood", F.lit(None)))
    )
    has_floor = F.col("floor").isNotNull()
    neighborhood_counts = counts.groupBy("id_neighborhood").agg(
        sum_or_zero(F.when(has_floor, F.col("rows"))).alias("known_floors"),
        sum_or_zero(F.when(~has_floor, F.col("rows"))).alias("missing_floors"),
    )
    medians = compute_exact_medians(
        counts, ["id_neighborhood"], {"floor_median": "floor"}, weight="rows"
    )
    rounded_medians = medians.withColumn(
        "floor_median", F.round("floor_median").cast("int")
    )
    return null_safe_join(
        neighborhood_counts, rounded_medians, ["id_neighborhood"], "left"
    )


class FloorImputer:
    """Imputes missing floors in batch or streaming DataFrames using medians fitted on the training data."""

    def __init__(self, medians: DataFrame, *, is_stored: bool = False):
        self._medians = SideTable(medians, is_stored=is_stored)
        global_median_rows = (
            self._medians.frame.where(F.col("id_neighborhood").isNull())
            .select("floor_median")
            .collect()
        )
        self._overall = global_median_rows[0][0] if global_median_rows else None

    @classmethod
    def fit(cls, train: DataFrame) -> "FloorImputer":
        return cls(compute_median_floors(count_by_floor(train)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FloorImputer":
        return cls(StoredTable(spark, path, _MEDIAN_SCHEMA).read(), is_stored=True)

    def save(self, path: str) -> None:
        medians = self._medians.frame
        StoredTable(medians.sparkSession, path, _MEDIAN_SCHEMA).write(medians)

    def fill(self, df: DataFrame) -> DataFrame:
        """Add an integer ``filled_floor`` and its ``floor_source``: ``given``, ``neighborhood`` or ``overall``."""
        joined_df = self._medians.join_to(df, ["id_neighborhood"], "left")
        original_floor = F.col("floor").cast("int")
        neighborhood_median = F.col("floor_median")
        floor_source = (
            F.when(original_floor.isNotNull(), "given")
            .when(neighborhood_median.isNotNull(), "neighborhood")
            .otherwise("overall")
        )
        imputed_floor = F.coalesce(
            original_floor, neighborhood_median, F.lit(self._overall).cast("int")
        )
        new_cols = {"filled_floor": imputed_floor, "floor_source": floor_source}
        return joined_df.withColumns(new_cols).drop(
            "known_floors", "missing_floors", "floor_median"
        )


def floor_medians(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Write the median floors for the training years and return the per-neighbourhood rows."""
    train, _ = split_by_year(model_dataset(spark, data_dir), last_training_year)
    medians = write_and_read_table(
        compute_median_floors(count_by_floor(train)),
        scratch_folder(spark, "floor-medians"),
    )
    return medians.where(F.col("id_neighborhood").isNotNull())
