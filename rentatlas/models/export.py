"""Export the four rent models as standard Spark ML pipelines that can be loaded without this library."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import parallel_map
from rentatlas.models.dataset import materialise_dataset
from rentatlas.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_assembly_stages,
    imputed_columns,
    is_complete_row,
    with_numeric_features,
)
from rentatlas.models.floors import FloorImputer
from rentatlas.models.regressors import (
    BOOSTED_TREES,
    DECISION_TREE,
    LINEAR,
    RANDOM_FOREST,
    learner,
    get_default_regressors,
    get_utc_timestamp,
)
from rentatlas.models.split import DEFAULT_SEED, get_train_test_sets, with_split
from rentatlas.storage.scratch import scratch_folder

_PREDICTION_COLUMNS = {
    LINEAR: "linear_prediction",
    DECISION_TREE: "tree_prediction",
    RANDOM_FOREST: "forest_prediction",
    BOOSTED_TREES: "boosted_prediction",
}


@dataclass(frozen=True)
class ExportResult:
    """The saved imputed train and test sets, identified by ``split``, and the output path of each model."""

    sets: DataFrame
    model_paths: dict[str, str]


def export_models(
    dataset: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> ExportResult:
    """Save ``sets_<time>/split=train``, ``split=test`` and one ``<model type>_<time>`` per model under ``folder``.

    Models loaded with ``PipelineModel.load`` can score the saved sets without preprocessing. Unlike the library's
    own models, they must hold all categories in memory. No models are saved if there are no usable training rows.
    """
    spark = dataset.sparkSession
    timestamp = get_utc_timestamp()
    split_df = with_split(dataset, seed)
    complete_df = with_numeric_features(
        split_df, FloorImputer.fit(get_train_test_sets(split_df)[0])
    ).where(is_complete_row())
    imputed_df = complete_df.select(*imputed_columns(), "split")
    imputed_df.write.partitionBy("split").parquet(f"{folder}/sets_{timestamp}")
    saved_df = spark.read.schema(imputed_df.schema).parquet(
        f"{folder}/sets_{timestamp}"
    )

    train = get_train_test_sets(saved_df)[0]
    regressors = get_default_regressors(seed)
    row_count, *non_null_counts = train.agg(
        *map(F.count, ["*", *CATEGORICAL_FEATURES])
    ).first()
    if not row_count:
        return ExportResult(saved_df, {})
    categorical = [
        name for name, count in zip(CATEGORICAL_FEATURES, non_null_counts) if count
    ]
    encoder = _build_encoding_pipeline(categorical).fit(train)
    widths = (
        dict(zip(categorical, map(len, encoder.stages[1].labelsArray)))
        if categorical
        else {}
    )
    model_paths = {name: f"{folder}/{name}_{timestamp}" for name in regressors}
    with learner(train, row_count, encoder, widths, NUMERIC_FEATURES) as trainer:

        def fit_and_save(name: str) -> None:
            PipelineModel([*encoder.stages, trainer.fit(regressors[name])]).save(
                model_paths[name]
            )

        parallel_map(spark, fit_and_save, regressors)
    return ExportResult(saved_df, model_paths)


def _build_encoding_pipeline(categorical: list[str]) -> Pipeline:
    # Prefix labels: Spark uses them as one-hot slot names and rejects empty names, but "" is a valid category.
    label_sql = "".join(
        f", concat('=', {name}) AS {name}_label" for name in categorical
    )
    label_cols, index_cols = (
        [f"{name}_{suffix}" for name in categorical] for suffix in ("label", "index")
    )
    indexing_stages = [
        SQLTransformer(statement=f"SELECT *{label_sql} FROM __THIS__"),
        StringIndexer(
            inputCols=label_cols, outputCols=index_cols, handleInvalid="keep"
        ),
    ]
    return Pipeline(
        stages=[
            *(indexing_stages if categorical else []),
            *build_assembly_stages(categorical, NUMERIC_FEATURES),
        ]
    )


def standalone_models_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the models and return the saved train and test sets with predictions from the reloaded pipelines."""
    export = export_models(
        materialise_dataset(spark, data_dir), scratch_folder(spark, "export")
    )
    if not export.model_paths:
        return export.sets.withColumns(
            dict.fromkeys(_PREDICTION_COLUMNS.values(), F.lit(None).cast("double"))
        ).limit(0)
    scored = export.sets
    models = parallel_map(
        spark, PipelineModel.load, map(export.model_paths.get, _PREDICTION_COLUMNS)
    )
    for column, model in zip(_PREDICTION_COLUMNS.values(), models):
        scored = model.transform(scored).select(
            *scored.columns, F.col("prediction").alias(column)
        )
    return scored
