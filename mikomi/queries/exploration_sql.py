"""DuckDB reference queries for :mod:`mikomi.queries.exploration`."""

from mikomi.queries.common_sql import (
    CORRELATION_EXPR,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    OUTLETS_CTE,
    SHOPS_CTE,
)
from mikomi.schema import AMOUNT, CATEGORY_FEATURES

_PAIRWISE_CORRELATIONS = "UNION ALL".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs, {CORRELATION_EXPR} AS correlation
FROM (SELECT {a} AS x, {b} AS y FROM outlets) WHERE x IS NOT NULL AND y IS NOT NULL
""" for a in (AMOUNT, *CATEGORY_FEATURES) for b in (AMOUNT, *CATEGORY_FEATURES))

CORRELATION_MATRIX = f"WITH {OUTLETS_CTE} {_PAIRWISE_CORRELATIONS}"

EXPLORATION_REPORT = f"""
WITH {OUTLETS_CTE},
labelled AS (
    SELECT unnest(['category', 'month', 'year', 'station']) AS topic, target_amount,
           unnest([category, sales_month::VARCHAR, sales_year::VARCHAR, nearest_station_info])
               AS label
    FROM outlets
),
figures AS (
    SELECT topic, label, count(target_amount) AS n, avg(target_amount) AS figure
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'correlation', column_b, n_pairs, correlation
    FROM ({_PAIRWISE_CORRELATIONS}) WHERE column_a = 'target_amount' AND column_b <> column_a
)
SELECT *, (row_number() OVER w)::INTEGER AS rank
FROM figures WINDOW w AS (PARTITION BY topic ORDER BY figure DESC NULLS LAST, label)
"""

CATEGORY_TABLE_OVERVIEW = """
WITH counts AS (
    SELECT category, count(*) AS n FROM category_months WHERE category IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE category_months))::INTEGER AS n_columns,
       min(sales_date) AS first_date, max(sales_date) AS last_date,
       count(DISTINCT category) AS n_categories,
       (SELECT coalesce(list(category ORDER BY n DESC, category), []) FROM counts) AS categories,
       (SELECT coalesce(list(n ORDER BY n DESC), []) FROM counts) AS category_rows,
       count(*) - count(category) AS n_without_category
FROM category_months
"""

CATEGORY_TREND_LINES = f"""
WITH {OUTLETS_CTE}
SELECT category, sales_date, count(*) AS n_rows, count(target_amount) AS n_amounts,
       coalesce(sum(target_amount), 0) AS total, avg(target_amount) AS mean_amount,
       min(target_amount) AS min_amount, max(target_amount) AS max_amount
FROM outlets WHERE category IS NOT NULL GROUP BY ALL
"""

CATEGORY_YEAR_COMPARISON = f"""
WITH {OUTLETS_CTE},
years AS (
    SELECT category, sales_year, count(target_amount) AS n, avg(target_amount) AS mean_amount
    FROM outlets WHERE category IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.mean_amount AS previous_mean, a.mean_amount / nullif(b.mean_amount, 0) AS growth
FROM years a LEFT JOIN years b ON a.category = b.category AND a.sales_year = b.sales_year + 1
"""

_MONTH_MEANS = ", ".join(
    f"avg(target_amount) FILTER (sales_month = {month}) AS month_{month}"
    for month in range(1, 13)
)

MONTH_CATEGORY_PIVOT = f"""
WITH {OUTLETS_CTE}
SELECT category, {_MONTH_MEANS}
FROM outlets WHERE category IS NOT NULL AND target_amount IS NOT NULL GROUP BY category
"""

SEASONAL_STRENGTH = f"""
WITH {OUTLETS_CTE},
months AS (
    SELECT category, sales_month,
           stddev_samp(target_amount) / nullif(avg(target_amount), 0) AS ratio
    FROM outlets WHERE category IS NOT NULL GROUP BY ALL
)
SELECT category, count(ratio)::INTEGER AS n_months, avg(ratio) AS strength,
       (row_number() OVER (ORDER BY avg(ratio) DESC NULLS LAST, category))::INTEGER AS rank
FROM months GROUP BY category
"""

TOP_STATIONS_PER_CATEGORY = f"""
WITH {OUTLETS_CTE},
used AS (
    SELECT *, avg(target_amount) OVER (PARTITION BY category) AS overall FROM outlets
    WHERE category IS NOT NULL AND nearest_station_info IS NOT NULL AND target_amount IS NOT NULL
)
SELECT category, (row_number() OVER w)::INTEGER AS rank, nearest_station_info, count(*) AS n,
       avg(target_amount) AS mean_amount, mean_amount / nullif(max(overall), 0) AS ratio
FROM used GROUP BY category, nearest_station_info
WINDOW w AS (PARTITION BY category ORDER BY avg(target_amount) DESC, nearest_station_info)
QUALIFY rank <= 10
"""

TOP_AND_BOTTOM_SHOPS = f"""
WITH {SHOPS_CTE},
totals AS (
    SELECT cuisine_cat_1, unnest(['top', 'bottom']) AS side, sakaya_dealer_cd,
           sum(target_amount) AS total, count(DISTINCT ds)::INTEGER AS n_months
    FROM shops
    WHERE cuisine_cat_1 IS NOT NULL AND sakaya_dealer_cd IS NOT NULL AND target_amount IS NOT NULL
    GROUP BY cuisine_cat_1, sakaya_dealer_cd
)
SELECT cuisine_cat_1, side, (row_number() OVER w)::INTEGER AS rank, sakaya_dealer_cd, total,
       n_months
FROM totals
WINDOW w AS (
    PARTITION BY cuisine_cat_1, side ORDER BY if(side = 'top', -total, total), sakaya_dealer_cd
)
QUALIFY rank <= 5
"""

_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""

NUMERIC_SUMMARY = f"""
WITH {OUTLETS_CTE},
numbers AS (
    SELECT COLUMNS(* EXCLUDE (category, nearest_station_info, sales_date))::DOUBLE FROM outlets
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY column_name
"""

_FENCE_CTES = f"""{OUTLETS_CTE},
stacked AS (
    SELECT category, sales_date, nearest_station_info,
           unnest(['avg_monthly_population', 'rating_score', 'num_seats']) AS feature,
           unnest([avg_monthly_population, rating_score, num_seats]) AS value
    FROM outlets
),
boxes AS (SELECT category, feature, {_QUARTILES} FROM stacked GROUP BY ALL),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM stacked JOIN boxes USING (category, feature) WHERE value IS NOT NULL
)"""

BOX_STATISTICS = f"""
WITH {_FENCE_CTES}
SELECT category, feature, count(*) AS n, q1, median, q3,
       least(q1, min(value) FILTER (value >= low)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS n_outliers
FROM fenced GROUP BY category, feature, q1, median, q3
"""

BOX_OUTLIERS = f"""
WITH {_FENCE_CTES}
SELECT category, feature, sales_date, nearest_station_info, if(value < low, 'low', 'high') AS side,
       value AS feature_value, if(value < low, low, high) AS fence
FROM fenced WHERE value < low OR value > high
"""

CATEGORY_CORRELATION_IMPORTANCE = f"""
WITH {SHOPS_CTE},
pairs AS (
    SELECT cuisine_cat_1, feature, if(target_amount IS NULL, NULL, value) AS x,
           if(value IS NULL, NULL, target_amount) AS y
    FROM shops UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS}))
    WHERE cuisine_cat_1 IS NOT NULL
),
figures AS (
    SELECT cuisine_cat_1, feature, count(x) AS n_pairs, abs({CORRELATION_EXPR}) AS importance
    FROM pairs GROUP BY ALL
)
SELECT *, (row_number() OVER w)::INTEGER AS rank FROM figures
WINDOW w AS (PARTITION BY cuisine_cat_1 ORDER BY round(importance, 6) DESC NULLS LAST, feature)
"""

LISTING_FLAG_EFFECTS = f"""
WITH {SHOPS_CTE},
flagged AS (
    SELECT cuisine_cat_1, target_amount AS y, {FLAG_COLUMNS},
           if(contains(reservation_possibility_info, '不可'), 0, reservable) AS reservable_strict
    FROM shops WHERE cuisine_cat_1 IS NOT NULL
)
SELECT cuisine_cat_1, flag,
       count(y) FILTER (state = 1) AS n_on, count(y) FILTER (state = 0) AS n_off,
       avg(y) FILTER (state = 1) AS mean_on, avg(y) FILTER (state = 0) AS mean_off,
       mean_on / nullif(mean_off, 0) AS ratio
FROM flagged UNPIVOT (state FOR flag IN (COLUMNS(* EXCLUDE (cuisine_cat_1, y))))
GROUP BY cuisine_cat_1, flag
"""

FEATURE_SCATTER_DENSITY = f"""
WITH {OUTLETS_CTE},
points AS (
    SELECT unnest(['avg_monthly_population', 'rating_score', 'num_seats', 'rating_cnt']) AS feature,
           unnest([category, category, category, 'all']) AS series,
           unnest([avg_monthly_population, rating_score, num_seats, rating_cnt])
               / unnest([5000, 0.25, 10, 10])::DOUBLE AS x,
           target_amount / 100000 AS y
    FROM outlets
)
SELECT feature, series, floor(x)::BIGINT AS x_cell, floor(y)::BIGINT AS y_cell, count(*) AS n_points
FROM points WHERE series IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""
