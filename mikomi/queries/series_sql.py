"""DuckDB SQL equivalents of the queries in :mod:`mikomi.queries.series`."""

from mikomi.queries.common_sql import (
    FEATURE_COLUMNS,
    LAG_COLUMNS,
    SHOP_TOTALS_CTES,
    SHOP_WINDOW,
    SHOPS_CTE,
)
from mikomi.schema import SHOP_FEATURES

_MONTHLY_AGGREGATES = (
    "count(*) AS n_rows, coalesce(sum(target_amount), 0) AS y, "
    + ", ".join(f"avg({feature}) AS {feature}" for feature in SHOP_FEATURES)
)
_INPUT_COLUMNS = [*(f"lag_{lag}" for lag in range(1, 7)), *SHOP_FEATURES]
_IS_USABLE = " AND ".join(f"{column} IS NOT NULL" for column in _INPUT_COLUMNS)

_USABLE_MONTHS_CTES = f"""{SHOPS_CTE},
months AS (
    SELECT sakaya_dealer_cd, ds, {_MONTHLY_AGGREGATES}
    FROM shops WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL
),
usable AS (
    SELECT * FROM (SELECT sakaya_dealer_cd, ds, y, {LAG_COLUMNS}, {FEATURE_COLUMNS} FROM months {SHOP_WINDOW})
    WHERE {_IS_USABLE}
)"""

_TRAIN_TEST_SPLIT_CTES = f"""{_USABLE_MONTHS_CTES},
split AS (
    SELECT *, row_number() OVER (w ORDER BY ds) <= (4 * count(*) OVER w) // 5 AS is_train
    FROM usable WINDOW w AS (PARTITION BY sakaya_dealer_cd) QUALIFY count(*) OVER w >= 10
)"""

CATEGORY_MONTHLY_SERIES = f"""
WITH {SHOPS_CTE}
SELECT cuisine_cat_1, ds, {_MONTHLY_AGGREGATES} FROM shops WHERE cuisine_cat_1 IS NOT NULL GROUP BY ALL
"""

SHOP_MONTHLY_SERIES = f"WITH {_USABLE_MONTHS_CTES} SELECT * FROM months"

SHOP_LAG_FEATURES = (
    f"WITH {SHOP_TOTALS_CTES} SELECT *, {LAG_COLUMNS} FROM totals {SHOP_WINDOW}"
)

SHOP_CALENDAR_LAGS = f"""
WITH {SHOP_TOTALS_CTES},
spine AS (
    SELECT sakaya_dealer_cd, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM totals GROUP BY sakaya_dealer_cd
)
SELECT sakaya_dealer_cd, ds, y IS NOT NULL AS is_present, y, {LAG_COLUMNS}
FROM spine LEFT JOIN totals USING (sakaya_dealer_cd, ds) {SHOP_WINDOW}
"""

SERIES_ELIGIBILITY = f"""
WITH {SHOPS_CTE},
months AS (
    SELECT 'shop' AS grain, sakaya_dealer_cd AS series_key, ds, {_MONTHLY_AGGREGATES}
    FROM shops GROUP BY ALL
    UNION ALL
    SELECT 'category', cuisine_cat_1, ds, {_MONTHLY_AGGREGATES} FROM shops GROUP BY ALL
),
lagged AS (SELECT *, {LAG_COLUMNS} FROM months WINDOW w AS (PARTITION BY grain, series_key ORDER BY ds))
SELECT grain, series_key, count(*)::INTEGER AS n_months,
       (count(*) FILTER ({_IS_USABLE}))::INTEGER AS n_usable,
       CASE WHEN n_usable >= 10 THEN 'ok' WHEN n_months < 16 THEN 'too_short'
            ELSE 'missing_features' END AS status
FROM lagged WHERE series_key IS NOT NULL GROUP BY grain, series_key
"""

SHOP_TRAINING_ROWS = f"""
WITH {_TRAIN_TEST_SPLIT_CTES}
SELECT * EXCLUDE (is_train), CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
       CASE WHEN is_train THEN ntile(5) OVER w - 1 END::INTEGER AS fold
FROM split WINDOW w AS (PARTITION BY sakaya_dealer_cd, is_train ORDER BY ds)
"""

_Z_SCORE_COLUMNS = ", ".join(
    f"""({column} - avg({column}) FILTER (is_train) OVER w) / CASE
        WHEN stddev_pop({column}) FILTER (is_train) OVER w
             > 1e-9 * abs(avg({column}) FILTER (is_train) OVER w)
        THEN stddev_pop({column}) FILTER (is_train) OVER w ELSE 1 END AS {column}"""
    for column in _INPUT_COLUMNS
)
_THRESHOLDED_COLUMNS = ", ".join(
    f"if(abs({column}) < 1e-6, 0, {column}) AS {column}" for column in _INPUT_COLUMNS
)

SHOP_STANDARDIZED_FEATURES = f"""
WITH {_TRAIN_TEST_SPLIT_CTES},
scores AS (
    SELECT sakaya_dealer_cd, ds, is_train, {_Z_SCORE_COLUMNS}
    FROM split WINDOW w AS (PARTITION BY sakaya_dealer_cd)
)
SELECT sakaya_dealer_cd, ds, is_train, {_THRESHOLDED_COLUMNS} FROM scores
"""

SHOP_FORECAST_SEEDS = f"""
WITH {_USABLE_MONTHS_CTES}
SELECT sakaya_dealer_cd, ds AS last_ds, (ds + INTERVAL 1 MONTH)::DATE AS next_ds,
       date_diff('month', ds, (SELECT max(ds) FROM shops))::INTEGER AS months_behind,
       u.y AS lag_1, u.lag_1 AS lag_2, u.lag_2 AS lag_3, u.lag_3 AS lag_4, u.lag_4 AS lag_5,
       u.lag_5 AS lag_6, {FEATURE_COLUMNS}
FROM usable u QUALIFY ds = max(ds) OVER (PARTITION BY sakaya_dealer_cd)
"""

SHOP_FUTURE_FRAME = f"""
WITH {SHOPS_CTE},
means AS (
    SELECT sakaya_dealer_cd, unnest(generate_series(1, 12))::INTEGER AS step, max(ds) AS last_ds,
           avg(avg_monthly_population) AS avg_monthly_population, avg(rating_cnt) AS rating_cnt,
           avg(rating_score) AS rating_score, avg(num_seats) AS num_seats,
           avg(coalesce(max_num_people_for_reservation, num_seats)) AS max_party
    FROM shops WHERE sakaya_dealer_cd IS NOT NULL GROUP BY sakaya_dealer_cd
)
SELECT sakaya_dealer_cd, step, (last_ds + to_months(step))::DATE AS month_start,
       month_start - 1 AS month_end, * EXCLUDE (sakaya_dealer_cd, step, last_ds)
FROM means
"""

_RECENT_MONTH_COLUMNS = ", ".join(
    f"max(y) FILTER (age = {age}) AS recent_{age}" for age in range(1, 13)
)

SHOP_RECENT_MONTHS = f"""
WITH {SHOP_TOTALS_CTES},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY sakaya_dealer_cd ORDER BY ds DESC) AS age FROM totals
)
SELECT sakaya_dealer_cd, count(*)::INTEGER AS n_months, min(ds) AS first_ds, max(ds) AS last_ds,
       {_RECENT_MONTH_COLUMNS}, avg(y) AS recent_mean
FROM aged WHERE age <= 12 GROUP BY sakaya_dealer_cd
"""
