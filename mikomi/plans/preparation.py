"""Jobs that publish model inputs and the state needed to preprocess new rows consistently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.functions.numbers import zero_below
from mikomi.operators import features, training
from mikomi.operators.series import monthly_series
from mikomi.operators.training import TrainingConfig
from mikomi.session import materialize, run_concurrently
from mikomi.sources.output import Output

# Standardised values smaller than this are published as 0.
_ZERO_TOLERANCE = 1e-6


def publish_prepared_features(
    df: DataFrame, output: Output, sparse: bool = False
) -> DataFrame:
    """Preprocess shop rows, write them to ``prepared`` and return them with sparse indicators.

    By default the table has one 0/1 column per indicator, with no limit on the column count. With
    ``sparse`` it is written in the returned format, which holds the same data in two columns.
    """
    prepared_df = output_df = features.prepare_features(df)
    if not sparse:
        indicators = sorted(features.distinct_indicators(prepared_df).collect())
        output_df = features.expand_indicators(prepared_df, indicators)
    output.write("prepared", output_df)
    return prepared_df


def fit_preprocessing_state(df: DataFrame, output: Output) -> None:
    """Fit the preprocessing state on ``df`` and write it to ``median_age`` and ``value_places``."""
    run_concurrently(
        output.spark,
        [
            lambda: output.write("median_age", df.agg(features.median_age())),
            lambda: output.write("value_places", features.build_category_index(df)),
        ],
    )


def apply_preprocessing_state(df: DataFrame, output: Output) -> DataFrame:
    """Transform ``df`` with the state from :func:`fit_preprocessing_state`, without refitting."""
    median_age = output.read("median_age").scalar()
    return features.encode_with_state(df, median_age, output.read("value_places"))


def build_training_rows(
    df: DataFrame, key: str, output: Output, config: TrainingConfig
) -> DataFrame:
    """Build the train/test dataset; series that are too short are reported in ``skipped``."""
    series = materialize(monthly_series(df, key, config.features))
    output.write_csv("skipped", training.get_skipped_series(series, key, config))
    split = F.when(F.col("is_train"), "train").otherwise("test").alias("split")
    dataset = training.split_train_test(series, key, config)
    return dataset.select(key, "ds", "y", *config.inputs, split, "fold")


def standardize_features(
    df: DataFrame, key: str, output: Output, config: TrainingConfig
) -> DataFrame:
    """Return the standardised model inputs and write each series' scaler to ``scalers``."""
    dataset = training.split_train_test(
        monthly_series(df, key, config.features), key, config
    )
    dataset = materialize(dataset.drop("y", "fold"))
    scalers = dataset.groupBy(key).agg(*training.scaler_aggregates(config.inputs))
    saved_scalers = output.write(
        "scalers", scalers.withColumn("features", F.lit(config.inputs))
    )
    z_scores = training.standardized(F.array(*config.inputs))
    values = F.transform(z_scores, lambda value: zero_below(value, _ZERO_TOLERANCE))
    feature_cols = (
        F.col("values")[index].alias(name) for index, name in enumerate(config.inputs)
    )
    scaled_df = dataset.join(saved_scalers, key).withColumn("values", values)
    return scaled_df.select(key, "ds", "is_train", *feature_cols)
