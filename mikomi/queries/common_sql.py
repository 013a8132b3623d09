"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

from pyspark.sql.types import DoubleType, StructType

from mikomi.schema import CATEGORY_SCHEMA, SHOP_FEATURES, SHOP_SCHEMA


def _nan_as_null(schema: StructType) -> str:
    double_cols = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    return ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in double_cols
    )


SHOPS_CTE = f"""
shops AS (
    SELECT * REPLACE ({_nan_as_null(SHOP_SCHEMA)}), make_date(sales_year, sales_month, 1) AS ds
    FROM shop_months
)"""

OUTLETS_CTE = f"outlets AS (SELECT * REPLACE ({_nan_as_null(CATEGORY_SCHEMA)}) FROM category_months)"

SHOP_TOTALS_CTES = f"""{SHOPS_CTE},
totals AS (
    SELECT sakaya_dealer_cd, ds, coalesce(sum(target_amount), 0) AS y
    FROM shops WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL
)"""

# Six lags over a window named w.
LAG_COLUMNS = ", ".join(f"lag(y, {lag}) OVER w AS lag_{lag}" for lag in range(1, 7))
SHOP_WINDOW = "WINDOW w AS (PARTITION BY sakaya_dealer_cd ORDER BY ds)"

FEATURE_COLUMNS = ", ".join(SHOP_FEATURES)

# Pearson correlation of the columns x and y, null if either is constant.
CORRELATION_EXPR = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

FLAG_COLUMNS = """
    coalesce(starts_with(dinner_info, '営業'), false)::INTEGER AS has_dinner,
    coalesce(starts_with(lunch_info, '営業'), false)::INTEGER AS has_lunch,
    coalesce(home_page_url <> '', false)::INTEGER AS has_home_page,
    coalesce(contains(phone_num, '-'), false)::INTEGER AS has_phone,
    coalesce(contains(reservation_possibility_info, '可'), false)::INTEGER AS reservable"""
