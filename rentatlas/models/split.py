"""Deterministic train/test splits, by row or by property code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.models.dataset import model_dataset
from rentatlas.operators.sampling import percent_bucket, hash_uniform
from rentatlas.schemas import MODEL_DATASET, TEXT, record
from rentatlas.sources.landing import LandingTables
from rentatlas.storage.scratch import scratch_folder
from rentatlas.storage.table import StoredTable, validate_label

TRAIN_PERCENT = 70
DEFAULT_SEED = 42


def row_random_uniform(seed: int, salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each row of the modelling dataset."""
    return hash_uniform(MODEL_DATASET.fieldNames(), seed, salt)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def with_split(dataset: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column: ``train`` for a random 70% of the rows, otherwise ``test``."""
    return dataset.withColumn(
        "split", _split_label(row_random_uniform(seed, "split") < TRAIN_PERCENT / 100)
    )


def get_train_test_sets(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    return dataset.where(F.col("split") == "train"), dataset.where(
        F.col("split") == "test"
    )


def get_split_table(
    spark: SparkSession, runs_folder: str, run_name: str
) -> StoredTable:
    """Return the table at ``<runs_folder>/<run_name>/dataset``, partitioned into the run's train and test sets."""
    path = f"{runs_folder}/{validate_label(run_name)}/dataset"
    return StoredTable(
        spark, path, record(MODEL_DATASET, split=TEXT), partition_by=("split",)
    )


def store_split(
    dataset: DataFrame, runs_folder: str, run_name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the dataset, write both sets in one pass, and return the stored rows. Idempotent per run name."""
    table = get_split_table(dataset.sparkSession, runs_folder, run_name)
    table.write(with_split(dataset, seed), label=run_name)
    return table.read()


def split_by_property_code(listings: DataFrame) -> DataFrame:
    """Assign each ``property_code`` to a split based only on the code, so new data never changes the assignment."""
    bucket = percent_bucket(F.col("property_code"))
    counts = listings.groupBy("property_code").agg(F.count("*").alias("sightings"))
    split_label = _split_label(bucket < TRAIN_PERCENT)
    return counts.select(
        "property_code", bucket.alias("bucket"), split_label.alias("split"), "sightings"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the modelling dataset as a reproducible random 70/30 split and return both sets."""
    return store_split(
        model_dataset(spark, data_dir),
        scratch_folder(spark, "split"),
        f"seed-{seed}",
        seed,
    )


def stable_property_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by property code, so that observations of one listing never appear in both train and test."""
    return split_by_property_code(LandingTables(spark, data_dir).listings)
