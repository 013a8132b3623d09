"""Feature engineering for raw shop rows, including the fitted imputation and encoding state."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.functions.listing import FLAG_SOURCES, listing_flags, max_party, shop_age
from mikomi.functions.months import sales_month_start
from mikomi.functions.numbers import clip, rounded, truncated
from mikomi.operators.lookup import Lookup
from mikomi.operators.ranking import with_row_number
from mikomi.operators.series import with_month_columns
from mikomi.schema import (
    AMOUNT,
    CITY,
    CUISINE,
    SHOP,
    SHOP_FEATURES,
    header_name,
    numeric_columns,
    require_columns,
)

# Maps each one-hot encoded column to the prefix of its derived columns.
ENCODED_COLUMNS = {CITY: "city", CUISINE: "cuisine"}
INDICATOR_SUFFIX = "_indicator"

_PASSTHROUGH_FEATURES = (
    "avg_monthly_population",
    "rating_cnt",
    "rating_score",
    "num_seats",
)
MEASURED_REGRESSORS = (*_PASSTHROUGH_FEATURES, "max_party")
NUMERIC_REGRESSORS = (*MEASURED_REGRESSORS, "age_years", *FLAG_SOURCES)

# Valid (min, max) range of each bounded column in the category table.
VALID_RANGES = {
    "rating_score": (1.0, 5.0),
    "rating_cnt": (1, None),
    AMOUNT: (0.0, None),
}


def median_age() -> Column:
    """Return the exact median shop age. Ages are whole years, so the aggregation buffer is small."""
    return F.median(shop_age()).alias("median_age")


def prepare_features(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return the shop, ``ds``, amount, ``NUMERIC_REGRESSORS`` and indicators for each raw row.

    Missing ages are imputed with the overall median. One-hot encoding is sparse: ``city_indicator``
    and ``cuisine_indicator`` name the column that is 1. They are null for missing values and for
    the baseline category (the first in code point order). ``passthrough_cols`` are copied unchanged.
    """
    df = with_month_columns(df)
    required_cols = [
        "sales_year",
        "sales_month",
        "opening_date",
        *FLAG_SOURCES.values(),
        *SHOP_FEATURES,
    ]
    require_columns(df, [SHOP, AMOUNT, *ENCODED_COLUMNS, *required_cols])
    fitted_state = df.agg(
        median_age(), *(F.min(column).alias(column) for column in ENCODED_COLUMNS)
    ).first()

    def build_indicator(column: str) -> Column:
        name = F.concat(F.lit(f"{header_name(column)}_"), column)
        return F.when(F.col(column) != F.lit(fitted_state[column]), name)

    return df.select(
        SHOP,
        sales_month_start().alias("ds"),
        AMOUNT,
        *dict.fromkeys([*_PASSTHROUGH_FEATURES, *passthrough_cols]),
        max_party().alias("max_party"),
        F.coalesce(shop_age(), F.lit(fitted_state["median_age"])).alias("age_years"),
        *(flag.cast("int").alias(name) for name, flag in listing_flags().items()),
        *(
            build_indicator(column).alias(prefix + INDICATOR_SUFFIX)
            for column, prefix in ENCODED_COLUMNS.items()
        ),
    )


def prepare_regressors(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Like :func:`prepare_features`, but select the regressors in ``names`` in order (all if None).

    Each name can be a numeric column of ``df``, a prepared feature, or one of ``ENCODED_COLUMNS``,
    which selects its indicator column. The amount column and any other names are ignored.
    """
    if names is None:
        return prepare_features(df)
    requested_cols = [
        ENCODED_COLUMNS[n] + INDICATOR_SUFFIX if n in ENCODED_COLUMNS else n
        for n in names
        if n != AMOUNT
    ]
    raw_cols = [name for name in requested_cols if name in numeric_columns(df.schema)]
    derived_cols = {
        *NUMERIC_REGRESSORS,
        *(prefix + INDICATOR_SUFFIX for prefix in ENCODED_COLUMNS.values()),
    }
    derived_cols = derived_cols.intersection(requested_cols).difference(
        raw_cols, _PASSTHROUGH_FEATURES
    )
    features_df = (
        prepare_features(df, raw_cols) if derived_cols else with_month_columns(df)
    )
    selected_cols = dict.fromkeys(
        name for name in requested_cols if name in raw_cols or name in derived_cols
    )
    return features_df.select(
        SHOP,
        "ds" if derived_cols else sales_month_start().alias("ds"),
        AMOUNT,
        *selected_cols,
    )


def numeric_regressors(features_df: DataFrame) -> list[str]:
    """Return the names of the numeric regressor columns in a feature table."""
    return [
        column for column in numeric_columns(features_df.schema) if column != AMOUNT
    ]


def indicator_columns(features_df: DataFrame) -> list[str]:
    """Return the names of the sparse one-hot encoded columns in a feature table."""
    return [
        column for column in features_df.columns if column.endswith(INDICATOR_SUFFIX)
    ]


def distinct_indicators(features_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``column``, ``indicator``) pairs in a feature table."""
    long_df = features_df.unpivot(
        [], indicator_columns(features_df), "column", "indicator"
    )
    return long_df.dropna().distinct()


def expand_indicators(
    features_df: DataFrame, indicators: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace the sparse encoding with one 0/1 column per pair from :func:`distinct_indicators`.

    Spark resolves column names case-insensitively, so a name that collides with an earlier one
    is prefixed with its occurrence number: ``CITY_OSAKA``, then ``2_CITY_Osaka``.
    """
    occurrences: Counter[str] = Counter()
    dense_cols = []
    for column, indicator in indicators:
        normalized = indicator.upper().lower()
        occurrences[normalized] += 1
        name = (
            indicator
            if occurrences[normalized] == 1
            else f"{occurrences[normalized]}_{indicator}"
        )
        dense_cols.append(
            F.col(column).eqNullSafe(indicator).cast("tinyint").alias(name)
        )
    sparse_cols = indicator_columns(features_df)
    return features_df.select(
        *(c for c in features_df.columns if c not in sparse_cols), *dense_cols
    )


def build_category_index(df: DataFrame) -> DataFrame:
    """Return each distinct ``source_value`` of the encoded columns with its ``n_rows`` and index.

    The index, ``place``, is zero-based and follows code point order within each ``source_column``.
    """
    renamed_df = df.select(
        *(F.col(column).alias(header_name(column)) for column in ENCODED_COLUMNS)
    )
    counts = (
        renamed_df.unpivot([], renamed_df.columns, "source_column", "source_value")
        .dropna()
        .groupBy("source_column", "source_value")
        .agg(F.count("*").alias("n_rows"))
    )
    indexed_df = with_row_number(
        counts, ["source_value"], "place", within="source_column"
    )
    return indexed_df.withColumn("place", F.col("place") - 1)


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Build the one-hot vocabulary with column ordinals, flagging the dropped baseline values."""
    category_index = build_category_index(df)
    is_city = F.col("source_column") == header_name(CITY)
    n_cities = category_index.agg(
        F.count_if(is_city & (F.col("place") > 0)).cast("int")
    ).scalar()
    is_encoded = F.col("place") > 0
    return category_index.select(
        "source_column",
        "source_value",
        (~is_encoded).alias("is_dropped"),
        F.when(is_encoded, F.concat_ws("_", "source_column", "source_value")).alias(
            "indicator"
        ),
        F.when(
            is_encoded, F.col("place") + F.when(is_city, 0).otherwise(n_cities)
        ).alias("ordinal"),
        "n_rows",
    )


def encode_with_state(
    df: DataFrame, age_fill: Column, category_index: DataFrame
) -> DataFrame:
    """Encode ``df`` with a previously fitted median age and :func:`build_category_index` result.

    ``city_index`` and ``cuisine_index`` hold the category index, -1 for unseen values and null for
    missing values. They are resolved once per distinct pair and then joined back to the rows.
    """
    pairs = df.groupBy(*ENCODED_COLUMNS).agg(F.count("*").alias("n_rows"))
    index_cols = [f"{prefix}_index" for prefix in ENCODED_COLUMNS.values()]
    for column, index_col in zip(ENCODED_COLUMNS, index_cols):
        mapping_df = category_index.filter(
            F.col("source_column") == header_name(column)
        ).select(F.col("source_value").alias(column), F.col("place").alias(index_col))
        unseen_index = F.when(F.col(column).isNotNull(), -1)
        pairs = pairs.join(mapping_df, column, "left").withColumn(
            index_col, F.coalesce(index_col, unseen_index)
        )
    encoded_df = Lookup(pairs, list(ENCODED_COLUMNS), "n_rows").attach_to(df)
    return encoded_df.select(
        SHOP,
        sales_month_start().alias("ds"),
        F.coalesce(shop_age(), age_fill).alias("age_years"),
        shop_age().isNull().alias("age_filled"),
        *index_cols,
    )


def clip_values(df: DataFrame) -> DataFrame:
    """Clip columns to ``VALID_RANGES``, count clipped values per row and add whole-yen amounts."""
    clipped = {
        column: clip(F.col(column), *bounds) for column, bounds in VALID_RANGES.items()
    }
    clipped_flags = (
        (~value.eqNullSafe(F.col(column))).cast("int")
        for column, value in clipped.items()
    )
    return df.withColumns(
        clipped
        | {
            "amount_rounded": rounded(clipped[AMOUNT]),
            "amount_truncated": truncated(clipped[AMOUNT]),
            "n_clipped": sum(clipped_flags),
        }
    )
