"""Output layout for the human-readable reports that the forecast jobs publish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from mikomi.functions.numbers import array_to_columns
from mikomi.schema import CUISINE, SHOP
from mikomi.sources.output import Output

# Japanese headers of the published CSV files: date, forecast, its lower and upper bound; feature,
# importance, and importance as absolute correlation.
FORECAST_HEADERS = {
    "ds": "日付",
    "yhat": "予測売上",
    "yhat_lower": "予測下限",
    "yhat_upper": "予測上限",
}
IMPORTANCE_HEADERS = {"feature": "特徴量", "importance": "重要度"}
CORRELATION_HEADERS = {"feature": "特徴量", "importance": "重要度（相関係数絶対値）"}


@dataclass(frozen=True)
class Grain:
    """The granularity of a series: its ``key`` column and the ``name`` that prefixes its outputs.

    Coarse grains write one file per series. Fine grains would create too many small files, so their
    series share files, with extra columns for the key and each row's position in its series.
    """

    key: str
    name: str
    file_per_series: bool

    def publish(
        self,
        output: Output,
        table: str,
        df: DataFrame,
        order_col: str,
        headers: dict[str, str],
    ) -> None:
        """Write each series as CSV, sorted by ``order_col``, with the columns in ``headers``."""
        output_cols = [column for column in headers if column in df.columns]
        renamed_df = df.select(self.key, *output_cols, order_col).withColumnsRenamed(
            headers
        )
        if self.file_per_series:
            output.write_csv_per_key(table, renamed_df, self.key, order_col)
        else:
            output.write_csv(
                table, renamed_df.sortWithinPartitions(self.key, order_col)
            )


BY_CUISINE = Grain(CUISINE, "cat", file_per_series=True)
BY_SHOP = Grain(SHOP, "shop", file_per_series=False)


def pivot_forecasts(results: DataFrame, horizon: int) -> DataFrame:
    """Expand the ``forecasts`` array into one column per month, from ``forecast_month_1``."""
    month_cols = array_to_columns("forecasts", "forecast_month", horizon)
    return results.select("*", *month_cols).drop("forecasts")


def publish_performance(
    output: Output, prefix: str, results: DataFrame, horizon: int
) -> None:
    """Write ``<prefix>_performance``: one CSV row per series with its accuracy and forecasts."""
    wide_df = pivot_forecasts(results, horizon)
    scalar_cols = [
        field.name
        for field in wide_df.schema
        if not isinstance(field.dataType, ArrayType)
    ]
    output.write_csv(f"{prefix}_performance", wide_df.select(*scalar_cols))
