"""Unoptimized reference implementations of the library's logic, using pandas and the csv module."""

import csv
import io
import math
import re
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from mikomi.schema import (
    AMOUNT,
    CATEGORY_SCHEMA,
    SHOP_FEATURES,
    SHOP_SCHEMA,
    header_name,
)

UNPARSEABLE = object()
INPUT_COLUMNS = [*(f"lag_{lag}" for lag in range(1, 7)), *SHOP_FEATURES]


def parse_csv(text):
    """Parse CSV text into a header and records, with None for missing values."""
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = [fields for fields in reader if fields] or [[]]
    null_markers = ("", "NA", "N/A", "NULL", "NaN")
    return header, [
        [None if field in null_markers else field for field in fields]
        for fields in records
    ]


def parse_field(text, data_type):
    """Parse a field as ``data_type``, returning UNPARSEABLE if it is invalid."""
    if text is None or isinstance(data_type, StringType):
        return text
    try:
        if isinstance(data_type, DoubleType) and set(text) <= set("0123456789+-.eE"):
            return float(text) if math.isfinite(float(text)) else UNPARSEABLE
        if isinstance(data_type, IntegerType) and set(text) <= set("0123456789+-"):
            return int(text) if -(2**31) <= int(text) < 2**31 else UNPARSEABLE
        if (
            isinstance(data_type, DateType)
            and (parsed_date := date.fromisoformat(text)).isoformat() == text
        ):
            return parsed_date if 1678 <= parsed_date.year <= 2261 else UNPARSEABLE
    except ValueError:
        pass
    return UNPARSEABLE


def read_archive(data_dir, name):
    """Read a raw file archive as a mapping of file_id to CSV text, sorted by file_id."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return dict(sorted((row["file_id"], row["csv_text"]) for row in rows))


def find_missing_headers(header, schema):
    return sorted(set(map(header_name, schema.names)) - set(header))


def parse_row(header, fields, schema):
    raw_row = dict(zip(header, fields))
    return {
        f.name: parse_field(raw_row[header_name(f.name)], f.dataType) for f in schema
    }


def get_shop_record_error(header, fields):
    if len(fields) != len(header):
        return "bad_width"
    for name, low, high in (("YEAR", 1678, 2261), ("MONTH", 1, 12)):
        text = fields[header.index(name)] or ""
        if not (re.fullmatch("[0-9]+", text) and low <= int(text) <= high):
            return "bad_month"
    return (
        "bad_number"
        if UNPARSEABLE in parse_row(header, fields, SHOP_SCHEMA).values()
        else None
    )


def expected_shop_rows(csv_by_file_id):
    rows = []
    for file_id, text in csv_by_file_id.items():
        header, records = parse_csv(text)
        if not find_missing_headers(header, SHOP_SCHEMA):
            valid_records = [
                fields
                for fields in records
                if not get_shop_record_error(header, fields)
            ]
            rows += [
                {"file_id": file_id} | parse_row(header, fields, SHOP_SCHEMA)
                for fields in valid_records
            ]
    return rows


def expected_category_rows(csv_by_file_id):
    rows = []
    for file_id, text in csv_by_file_id.items():
        header, records = parse_csv(text)
        if find_missing_headers(header, CATEGORY_SCHEMA) or any(
            len(fields) != len(header) for fields in records
        ):
            continue
        parsed_rows = [
            {"file_id": file_id} | parse_row(header, fields, CATEGORY_SCHEMA)
            for fields in records
        ]
        if not any(UNPARSEABLE in row.values() for row in parsed_rows):
            rows += parsed_rows
    return rows


@cache
def table(data_dir, name="shop_months"):
    """Read a table into pandas, adding the start of the sales month as ``ds``."""
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return df.assign(ds=[date(y, m, 1) for y, m in zip(df.sales_year, df.sales_month)])


@cache
def series(data_dir, key):
    """Return each key's monthly time series of total ``y`` and feature means, sorted by month."""
    mean_aggs = {feature: (feature, "mean") for feature in SHOP_FEATURES}
    monthly_df = (
        table(data_dir)
        .groupby([key, "ds"])
        .agg(y=(AMOUNT, "sum"), **mean_aggs)
        .reset_index()
    )
    return {
        name: group.reset_index(drop=True) for name, group in monthly_df.groupby(key)
    }


@cache
def splits(data_dir, key, n_lags=6):
    """Return a chronological 80/20 train/test split per key with at least ten usable months."""
    splits_by_key = {}
    for name, monthly_df in series(data_dir, key).items():
        lags = {f"lag_{lag}": monthly_df.y.shift(lag) for lag in range(1, n_lags + 1)}
        usable_df = monthly_df.assign(**lags).dropna()
        if len(usable_df) >= 10:
            splits_by_key[name] = (
                usable_df[: len(usable_df) * 4 // 5],
                usable_df[len(usable_df) * 4 // 5 :],
            )
    return splits_by_key


def month_starts(after, count):
    return list(pd.date_range(after, periods=count + 1, freq="MS").date[1:])


def month_ends(first_month, count):
    return list(pd.date_range(first_month, periods=count, freq="ME").date)


def mae(actual, predicted):
    return np.abs(np.asarray(actual) - predicted).mean()


def assert_accuracy(row, actual, predicted, metrics=("mae", "rmse", "r2", "mape")):
    """Assert that the row's metrics match those computed from ``actual`` and ``predicted``."""
    actual = np.asarray(actual)
    error = actual - predicted
    if np.ptp(actual):
        r2 = 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum()
    else:
        r2 = float(not error.any())
    relative_error = np.abs(error[actual != 0] / actual[actual != 0])
    expected = {
        "mae": np.abs(error).mean(),
        "rmse": np.sqrt((error**2).mean()),
        "r2": r2,
        "mape": 100 * relative_error.mean() if len(relative_error) else None,
    }
    for metric in metrics:
        if expected[metric] is None:
            assert row[metric] is None
        else:
            assert row[metric] == pytest.approx(
                expected[metric], rel=1e-7, abs=1e-7
            ), metric


def is_majority(outcomes):
    """Return whether more than half of the outcomes are true."""
    return np.mean(list(outcomes)) > 0.5


def is_mean_close(forecasts, actuals, rel_tol):
    """Return whether the mean forecast is within a relative tolerance of the mean actual."""
    return abs(np.mean(forecasts) - np.mean(actuals)) <= rel_tol * abs(np.mean(actuals))


def get_forecast_values(row):
    return [row[f"forecast_month_{step}"] for step in range(1, 13)]
