"""DuckDB SQL equivalents of the queries in :mod:`mikomi.queries.updates`."""

from mikomi.queries.common_sql import (
    CORRELATION_EXPR,
    LAG_COLUMNS,
    OUTLETS_CTE,
    SHOP_TOTALS_CTES,
    SHOP_WINDOW,
    SHOPS_CTE,
)

_REPORT_CTES = """
reports AS (SELECT DISTINCT *, make_date(sales_year, sales_month, 1) AS ds FROM shop_reports),
winners AS (
    SELECT sakaya_dealer_cd, ds, last(report_id ORDER BY received_at, report_id) AS report_id,
           last(target_amount ORDER BY received_at, report_id) AS y,
           first(target_amount ORDER BY received_at, report_id) AS first_y, count(*) AS n_reports
    FROM reports WHERE sakaya_dealer_cd IS NOT NULL AND isfinite(target_amount) GROUP BY ALL
)"""

_MERGED_SERIES_CTES = f"""{SHOP_TOTALS_CTES}, {_REPORT_CTES},
merged AS (
    SELECT sakaya_dealer_cd, ds, coalesce(winners.y, totals.y) AS y, report_id,
           CASE WHEN report_id IS NULL THEN 'kept' WHEN totals.y IS NULL THEN 'inserted'
                WHEN abs(winners.y - totals.y) < 0.005 THEN 'confirmed' ELSE 'updated' END AS action
    FROM totals FULL JOIN winners USING (sakaya_dealer_cd, ds)
)"""

MERGE_SHOP_REPORTS = f"WITH {_MERGED_SERIES_CTES} SELECT * FROM merged"

_ANY_VALUE_CHANGED = " OR ".join(
    f"coalesce(abs(new.{column} - old.{column}) >= 0.005, new.{column} IS NOT NULL)"
    for column in ("y", *(f"lag_{lag}" for lag in range(1, 7)))
)

REFRESH_LAG_FEATURES = f"""
WITH {_MERGED_SERIES_CTES},
old AS (SELECT *, {LAG_COLUMNS} FROM totals {SHOP_WINDOW}),
new AS (SELECT sakaya_dealer_cd, ds, y, {LAG_COLUMNS} FROM merged {SHOP_WINDOW})
SELECT sakaya_dealer_cd, ds, if(old.y IS NULL, 'inserted', 'updated') AS action,
       new.* EXCLUDE (sakaya_dealer_cd, ds)
FROM new LEFT JOIN old USING (sakaya_dealer_cd, ds) WHERE {_ANY_VALUE_CHANGED}
"""

STREAM_CATEGORY_MONTHLY_TOTALS = f"""
WITH {SHOPS_CTE}
SELECT cuisine_cat_1, ds, count(*) AS n_rows, count(target_amount) AS n_amounts,
       coalesce(sum(target_amount), 0) AS y
FROM shops WHERE cuisine_cat_1 IS NOT NULL GROUP BY ALL
"""

STREAM_CATEGORY_PROFILE = f"""
WITH {OUTLETS_CTE},
paired AS (
    SELECT *, if(target_amount IS NULL, NULL, avg_monthly_population) AS x,
           if(avg_monthly_population IS NULL, NULL, target_amount) AS y
    FROM outlets
)
SELECT category, count(*) AS n_rows, max(sales_date) AS last_date,
       count(target_amount) AS n_amounts,
       avg(target_amount) AS mean_amount, stddev_samp(target_amount) AS std_amount,
       min(target_amount) AS min_amount, max(target_amount) AS max_amount,
       {CORRELATION_EXPR} AS population_correlation
FROM paired WHERE category IS NOT NULL GROUP BY category
"""

STREAM_LATEST_SHOP_REPORTS = f"WITH {_REPORT_CTES} SELECT * FROM winners"

STREAM_REPORT_ARRIVALS = f"""
WITH {_REPORT_CTES}
SELECT sakaya_cd, received_at::DATE AS received_on, count(*) AS n_reports,
       count(*) FILTER (date_diff('month', ds, received_at::DATE) >= 2) AS n_late,
       max(received_at::DATE - last_day(ds))::INTEGER AS max_delay_days
FROM reports WHERE sakaya_cd IS NOT NULL GROUP BY ALL
"""

STREAM_NEXT_MONTH_FORECAST = f"""
WITH {_MERGED_SERIES_CTES},
lagged AS (SELECT *, {LAG_COLUMNS} FROM merged {SHOP_WINDOW} QUALIFY lead(ds) OVER w IS NULL)
SELECT sakaya_dealer_cd, (ds + INTERVAL 1 MONTH)::DATE AS next_ds, l.y AS lag_1, l.lag_1 AS lag_2,
       l.lag_2 AS lag_3, l.lag_3 AS lag_4, l.lag_4 AS lag_5, l.lag_5 AS lag_6,
       (l.y + l.lag_1 + l.lag_2 + l.lag_3 + l.lag_4 + l.lag_5) / 6 AS yhat
FROM lagged l
"""

STREAM_FORECAST_ACCURACY = f"""
WITH {SHOP_TOTALS_CTES}, {_REPORT_CTES}
SELECT a.ds, count(f.y) AS n_scored, count(*) - count(f.y) AS n_unforecast,
       avg(abs(a.y - f.y)) AS mae, sqrt(avg((a.y - f.y) ** 2)) AS rmse,
       100 * avg(abs((a.y - f.y) / nullif(a.y, 0))) AS mape
FROM winners a LEFT JOIN totals f
ON a.sakaya_dealer_cd = f.sakaya_dealer_cd AND a.ds = f.ds + INTERVAL 12 MONTH
GROUP BY a.ds
"""
