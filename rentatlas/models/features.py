"""Encode the modelling dataset as feature vectors for the regressors."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import run_concurrently
from rentatlas.frames import create_small_dataframe
from rentatlas.functions.text import truncated_decimal
from rentatlas.models.dataset import (
    LABEL,
    LAST_TRAINING_YEAR,
    model_dataset,
    split_by_year,
    materialise_dataset,
)
from rentatlas.models.floors import FloorImputer, compute_median_floors
from rentatlas.operators.joins import SideTable
from rentatlas.operators.ranks import with_row_index
from rentatlas.schemas import INT, LONG, MODEL_DATASET, TEXT, record
from rentatlas.storage.scratch import checkpointed
from rentatlas.storage.table import StoredTable

# Model inputs in vector order: a one-hot block per categorical feature, followed by the numeric features.
CATEGORICAL_FEATURES = ("district", "neighborhood", "property_type", "status")
NUMERIC_FEATURES = (
    "bathrooms",
    "distance",
    "floor",
    "price_by_area",
    "rooms",
    "size",
    "year",
    "month",
    "incidents",
    "population",
    "rfd",
    "exterior",
)

# Derived features use separate columns to preserve the dataset's original values.
_DERIVED_COLUMNS = {"distance": "whole_distance", "floor": "filled_floor"}

_CATEGORY_INDEX_SCHEMA = record(feature=TEXT, category_index=INT, category=TEXT)

# Features in vector order with their one-hot block widths; the width is null for numeric features.
_LAYOUT_SCHEMA = record(position=INT, feature=TEXT, width=INT)


def _get_column_name(feature: str) -> str:
    return _DERIVED_COLUMNS.get(feature, feature)


def _with_truncated_distance(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _get_column_name("distance"), truncated_decimal(F.col("distance"))
    )


def with_numeric_features(df: DataFrame, floor_imputer: FloorImputer) -> DataFrame:
    """Add the two derived integer features: imputed floor and truncated distance."""
    return _with_truncated_distance(floor_imputer.fill(df))


def imputed_columns() -> list[Column]:
    """Return the dataset's columns, using the derived floor and distance from :func:`with_numeric_features`."""
    return [
        F.col(_get_column_name(name)).alias(name) for name in MODEL_DATASET.fieldNames()
    ]


def has_values(features: Sequence[str]) -> Column:
    """Return a predicate checking that all ``features`` are non-null in a row from :func:`with_numeric_features`."""
    return F.expr(
        " AND ".join(f"{_get_column_name(feature)} IS NOT NULL" for feature in features)
    )


def is_complete_row() -> Column:
    """Return a predicate for rows usable in training or testing: the label and all numeric features are non-null."""
    return has_values((LABEL, *NUMERIC_FEATURES))


def find_incomplete_rows(df: DataFrame, floor_imputer: FloorImputer) -> DataFrame:
    """Return rows that lack the label or a numeric feature after imputation, listing those columns in ``missing``."""
    missing_cols = F.array_compact(
        F.array(
            *(F.when(~has_values([name]), name) for name in (LABEL, *NUMERIC_FEATURES))
        )
    )
    return (
        with_numeric_features(df, floor_imputer)
        .where(~is_complete_row())
        .select(*df.columns, missing_cols.alias("missing"))
    )


def count_training_rows(train: DataFrame) -> DataFrame:
    """Count training ``rows`` by neighbourhood, floor and categorical features, which is enough to fit an encoder.

    ``complete_rows`` counts those that have the label and every numeric feature other than the floor.
    """
    is_complete = has_values(
        [name for name in (LABEL, *NUMERIC_FEATURES) if name != "floor"]
    )
    groups = _with_truncated_distance(train).groupBy(
        "id_neighborhood", "floor", *CATEGORICAL_FEATURES
    )
    return checkpointed(
        groups.agg(
            F.count("*").alias("rows"), F.count_if(is_complete).alias("complete_rows")
        )
    )


def index_categories(train_counts: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency in usable rows, breaking ties by code point.

    ``train_counts`` comes from :func:`count_training_rows`. Each feature's last index has a null category and is
    reserved for null and unseen values.
    """
    # One non-null floor is enough to impute all the others; without any, no row is usable.
    non_null_floor_count, group_count = train_counts.agg(
        F.count("floor"), F.count("*")
    ).collect()[0]
    usable_groups = train_counts.where(
        F.lit(non_null_floor_count > 0) & (F.col("complete_rows") > 0)
    )
    category_structs = (
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("category"))
        for name in CATEGORICAL_FEATURES
    )
    observed_df = usable_groups.select(
        F.inline(F.array(*category_structs)), F.col("complete_rows").alias("rows")
    )
    null_category_rows = [(name, None, 0) for name in CATEGORICAL_FEATURES]
    frequencies = (
        observed_df.unionByName(
            create_small_dataframe(
                train_counts.sparkSession,
                null_category_rows,
                record(feature=TEXT, category=TEXT, rows=LONG),
            )
        )
        .groupBy("feature", "category")
        .agg(F.sum("rows").alias("frequency"))
    )
    sort_order = [F.col("category").isNull(), F.desc("frequency"), F.col("category")]
    indexed_df = with_row_index(
        frequencies, "category_index", ["feature"], sort_order, at_most=group_count + 1
    )
    return indexed_df.select("feature", "category_index", "category", "frequency")


class FeatureEncoder:
    """Encodes features using floor medians and category indexes fitted on the training data.

    The indexes stay in a lookup table and are applied by join. Only ``widths``, the size of each one-hot block,
    is held on the driver.
    """

    def __init__(
        self,
        floor_imputer: FloorImputer,
        indexes: SideTable,
        widths: Mapping[str, int],
        numeric: Sequence[str],
    ):
        self.spark = indexes.frame.sparkSession
        self.floors = floor_imputer
        self.indexes = indexes
        self.numeric_features = list(numeric)
        self.widths = {
            name: widths[name] for name in CATEGORICAL_FEATURES if widths.get(name)
        }

    @classmethod
    def fit(
        cls, train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES
    ) -> tuple["FeatureEncoder", int]:
        """Fit floor medians on all training rows and category indexes on the usable ones.

        Return the encoder and the number of usable rows.
        """
        spark = train.sparkSession
        train_counts = count_training_rows(train)

        def fit_category_indexes() -> list:
            indexes = checkpointed(index_categories(train_counts))
            feature_stats = indexes.groupBy("feature").agg(
                F.count("category"), F.sum("frequency")
            )
            non_null_indexes = indexes.dropna().select(
                *_CATEGORY_INDEX_SCHEMA.fieldNames()
            )
            return run_concurrently(
                spark,
                lambda: SideTable(non_null_indexes, is_stored=True),
                feature_stats.collect,
            )

        floor_imputer, (indexes, feature_stats) = run_concurrently(
            spark,
            lambda: FloorImputer(compute_median_floors(train_counts)),
            fit_category_indexes,
        )
        return (
            cls(
                floor_imputer,
                indexes,
                {feature: width for feature, width, _ in feature_stats},
                numeric,
            ),
            feature_stats[0][2],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        layout = sorted(
            StoredTable(spark, f"{path}/layout", _LAYOUT_SCHEMA).read().collect()
        )
        indexes = SideTable(
            StoredTable(spark, f"{path}/categories", _CATEGORY_INDEX_SCHEMA).read(),
            is_stored=True,
        )
        widths = {row.feature: row.width for row in layout}
        numeric = [row.feature for row in layout if not row.width]
        return cls(
            FloorImputer.load(spark, f"{path}/floor_medians"), indexes, widths, numeric
        )

    def save(self, path: str) -> None:
        feature_widths = self.widths | dict.fromkeys(self.numeric_features)
        layout = create_small_dataframe(
            self.spark,
            [(position, *item) for position, item in enumerate(feature_widths.items())],
            _LAYOUT_SCHEMA,
        )
        run_concurrently(
            self.spark,
            lambda: StoredTable(self.spark, f"{path}/layout", _LAYOUT_SCHEMA).write(
                layout.coalesce(1)
            ),
            lambda: StoredTable(
                self.spark, f"{path}/categories", _CATEGORY_INDEX_SCHEMA
            ).write(self.indexes.frame),
            lambda: self.floors.save(f"{path}/floor_medians"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to rows of the modelling dataset. Missing numeric values become NaN."""
        return self.vector_stages.transform(self.prepare(df))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Run the joins for :meth:`encode`: apply :func:`with_numeric_features` and add each ``<feature>_index``."""
        df = with_numeric_features(df, self.floors)
        for name, indexes in self._indexes_by_feature.items():
            df = indexes.join_to(df, [name], "left")
        return (
            df.fillna({f"{name}_index": width for name, width in self.widths.items()})
            if self.widths
            else df
        )

    @property
    def number_columns(self) -> list[str]:
        """The numeric feature column names in the output of :meth:`prepare`."""
        return [_get_column_name(name) for name in self.numeric_features]

    @cached_property
    def _indexes_by_feature(self) -> dict[str, SideTable]:
        category = F.col("category")
        index = F.col("category_index")
        return {
            name: self.indexes.part(
                F.col("feature") == name,
                category.alias(name),
                index.alias(f"{name}_index"),
            )
            for name in self.widths
        }

    @cached_property
    def vector_stages(self) -> PipelineModel:
        """The assembly pipeline for :meth:`encode`. Preserves partitioning and row order; fitting reads no data."""
        return fit_assembly_pipeline(self.spark, self.widths, self.number_columns)

    def non_zero_entries(
        self, prepared_df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Return the :meth:`encode` vector in sparse form: its ``width`` and non-zero ``slots`` and ``entries``."""
        *offsets, numeric_offset = accumulate(self.widths.values(), initial=0)
        slot_values = [
            (offset + F.col(f"{name}_index"), F.col(f"{name}_index") < width)
            for (name, width), offset in zip(self.widths.items(), offsets)
        ]
        numeric_slots = enumerate(
            map(_get_column_name, self.numeric_features), start=numeric_offset
        )
        slot_values += [(F.lit(slot), F.col(name)) for slot, name in numeric_slots]
        entries = F.array(
            *(
                F.struct(slot.alias("slot"), value.cast("double").alias("entry"))
                for slot, value in slot_values
            )
        )
        sparse_df = prepared_df.select(
            *passthrough_cols,
            F.filter(entries, lambda pair: pair.entry != 0).alias("pairs"),
        )
        width = F.lit(numeric_offset + len(self.numeric_features)).alias("width")
        return sparse_df.select(
            *passthrough_cols,
            width,
            F.col("pairs.slot").alias("slots"),
            F.col("pairs.entry").alias("entries"),
        )


def build_assembly_stages(
    categorical: Sequence[str], numeric_cols: Sequence[str]
) -> list:
    """Build the Spark ML stages that one-hot encode each ``<feature>_index`` and assemble ``features``."""
    index_cols = [f"{name}_index" for name in categorical]
    one_hot_cols = [f"{name}_block" for name in categorical]
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *numeric_cols],
        outputCol="features",
        handleInvalid="keep",
    )
    # The last slot is reserved for null and unseen values, so dropping it encodes them as all zeros.
    return (
        [
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            assembler,
        ]
        if one_hot_cols
        else [assembler]
    )


def fit_assembly_pipeline(
    spark: SparkSession, widths: Mapping[str, int], numeric_cols: Sequence[str]
) -> PipelineModel:
    """Fit the stages from :func:`build_assembly_stages` for the given one-hot block ``widths``."""
    annotated_index_cols = (
        F.lit(0).alias(
            f"{name}_index",
            metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
        )
        for name, width in widths.items()
    )
    return Pipeline(stages=build_assembly_stages(list(widths), numeric_cols)).fit(
        spark.range(0).select(*annotated_index_cols)
    )


def floor_imputation(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the modelling dataset with floors imputed from the training years and a ``usable`` flag."""
    dataset = materialise_dataset(spark, data_dir)
    train, _ = split_by_year(dataset, last_training_year)
    imputed_df = with_numeric_features(dataset, FloorImputer.fit(train))
    return imputed_df.select(
        *imputed_columns(), "floor_source", is_complete_row().alias("usable")
    )


def category_indexes(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the index and frequency of every category in the usable training rows."""
    train, _ = split_by_year(model_dataset(spark, data_dir), last_training_year)
    return index_categories(count_training_rows(train))


def feature_vectors(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return each usable row's feature vector in sparse form, using an encoder fitted on the training years."""
    dataset = materialise_dataset(spark, data_dir)
    encoder, _ = FeatureEncoder.fit(split_by_year(dataset, last_training_year)[0])
    complete_df = encoder.prepare(dataset).where(is_complete_row())
    return encoder.non_zero_entries(
        complete_df, "id_neighborhood", "year", "month", LABEL
    )
