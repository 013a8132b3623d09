"""DuckDB reference queries for :mod:`mikomi.queries.baselines`."""

from mikomi.queries.common_sql import LAG_COLUMNS, SHOP_TOTALS_CTES, SHOP_WINDOW

_ERROR_METRICS = "avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ** 2)) AS rmse"
_MAPE = "100 * avg(abs((y - yhat) / nullif(y, 0))) AS mape"

# Recursive forecast from the mean of six lags, twelve steps ahead of every origin month.
_RECURSIVE_FORECAST_CTES = f"""RECURSIVE {SHOP_TOTALS_CTES},
lagged AS (SELECT *, {LAG_COLUMNS} FROM totals {SHOP_WINDOW}),
paths(sakaya_dealer_cd, origin_ds, step, yhat, b, c, d, e, f) AS (
    SELECT sakaya_dealer_cd, ds, 0, y, lag_1, lag_2, lag_3, lag_4, lag_5
    FROM lagged WHERE lag_5 IS NOT NULL
    UNION ALL
    SELECT sakaya_dealer_cd, origin_ds, step + 1, (yhat + b + c + d + e + f) / 6, yhat, b, c, d, e
    FROM paths WHERE step < 12
),
forecasts AS (SELECT *, (origin_ds + to_months(step))::DATE AS ds FROM paths WHERE step > 0)"""

SHOP_RECURSIVE_BASELINE = f"""
WITH {_RECURSIVE_FORECAST_CTES}
SELECT sakaya_dealer_cd, step, ds, yhat
FROM forecasts QUALIFY origin_ds = max(origin_ds) OVER (PARTITION BY sakaya_dealer_cd)
"""

BASELINE_ROLLING_BACKTEST = f"""
WITH {_RECURSIVE_FORECAST_CTES}
SELECT origin_ds, step, count(*) AS n_shops, {_ERROR_METRICS}, {_MAPE}
FROM forecasts JOIN totals USING (sakaya_dealer_cd, ds) GROUP BY origin_ds, step
"""

SHOP_BASELINE_ACCURACY = f"""
WITH {SHOP_TOTALS_CTES},
lagged AS (SELECT *, {LAG_COLUMNS} FROM totals {SHOP_WINDOW}),
pairs AS (
    SELECT sakaya_dealer_cd, 'last_value' AS baseline, y, lag_1 AS yhat FROM lagged
    UNION ALL
    SELECT sakaya_dealer_cd, 'lag_mean', y, (lag_1 + lag_2 + lag_3 + lag_4 + lag_5 + lag_6) / 6
    FROM lagged
    UNION ALL
    SELECT a.sakaya_dealer_cd, 'last_year', a.y, b.y FROM totals a JOIN totals b
    ON a.sakaya_dealer_cd = b.sakaya_dealer_cd AND a.ds = b.ds + INTERVAL 12 MONTH
)
SELECT sakaya_dealer_cd, baseline, count(*)::INTEGER AS n_scored,
       (count(*) FILTER (y = 0))::INTEGER AS n_zero_actual, {_ERROR_METRICS},
       if(min(y) < max(y), 1 - rmse ** 2 / var_pop(y), (mae < 1e-6)::DOUBLE) AS r2,
       {_MAPE}
FROM pairs WHERE yhat IS NOT NULL GROUP BY sakaya_dealer_cd, baseline
"""

_FORECAST_MONTHS = ", ".join(f"""try_cast(round_even(coalesce(
        arg_max(y, ds) FILTER (month(ds) = month(last_month + INTERVAL {step} MONTH)),
        arg_max(y, ds)
    ), 0) AS BIGINT) AS forecast_month_{step}""" for step in range(1, 13))

SHOP_SEASONAL_BASELINE_TABLE = f"""
WITH {SHOP_TOTALS_CTES},
replayed AS (
    SELECT *, max(ds) OVER (PARTITION BY sakaya_dealer_cd) AS last_month,
           coalesce(lag(y) OVER (PARTITION BY sakaya_dealer_cd, month(ds) ORDER BY ds),
                    lag(y) OVER (PARTITION BY sakaya_dealer_cd ORDER BY ds)) AS yhat
    FROM totals
)
SELECT sakaya_dealer_cd, max(ds) AS last_ds, count(yhat)::INTEGER AS n_scored, {_ERROR_METRICS},
       {_FORECAST_MONTHS}
FROM replayed GROUP BY sakaya_dealer_cd
"""

SHOP_COMPOUND_GROWTH = f"""
WITH {SHOP_TOTALS_CTES},
points AS (
    SELECT *, date_diff('month', min(ds) OVER (PARTITION BY sakaya_dealer_cd), ds) / 12 AS t
    FROM totals WHERE y > 0
)
SELECT sakaya_dealer_cd, count(*)::INTEGER AS n_months, min(ds) AS first_ds, max(ds) AS last_ds,
       exp(regr_intercept(ln(y), t)) AS base, exp(regr_slope(ln(y), t)) AS growth,
       base * growth ** (max(t) + 1) AS projected
FROM points GROUP BY sakaya_dealer_cd HAVING count(*) >= 12
"""
