"""DuckDB SQL equivalents of the queries in :mod:`mikomi.queries.preparation`."""

from mikomi.queries.common_sql import FLAG_COLUMNS, OUTLETS_CTE, SHOPS_CTE
from mikomi.schema import SHOP_SCHEMA

_OPENING_DATE_CTES = f"""{SHOPS_CTE},
spelt AS (
    SELECT *, CASE WHEN regexp_full_match(opening_date, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
                     OR regexp_full_match(opening_date, '[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]?')
                   THEN try_strptime(opening_date, ['%Y-%m-%d', '%Y/%m/%d'])::DATE END AS day
    FROM shops
),
opened AS (
    SELECT *, CASE WHEN year(day) BETWEEN 1678 AND 2261 THEN day END AS opened_on,
           (sales_year - year(opened_on))::DOUBLE AS age
    FROM spelt
)"""

SHOP_COLUMN_COMPLETENESS = f"WITH {SHOPS_CTE}" + "UNION ALL".join(f"""
SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
       count(*) FILTER ({column}::VARCHAR = '') AS n_empty, count(DISTINCT {column}) AS n_distinct,
       n_missing / nullif(n_rows, 0) AS missing_share
FROM shops
""" for column in SHOP_SCHEMA.names)

SHOP_SERIES_QUALITY = f"""
WITH {SHOPS_CTE},
months AS (
    SELECT sakaya_dealer_cd, ds, count(*) AS n, count(target_amount) AS n_amounts,
           count(*) FILTER (target_amount = 0) AS n_zero,
           count(*) FILTER (target_amount < 0) AS n_negative,
           date_diff('month', lag(ds) OVER (PARTITION BY sakaya_dealer_cd ORDER BY ds), ds) AS jump
    FROM shops GROUP BY sakaya_dealer_cd, ds
),
different AS (
    SELECT sakaya_dealer_cd, count(*) AS n_different
    FROM (SELECT DISTINCT * FROM shops) GROUP BY ALL
)
SELECT sakaya_dealer_cd, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INTEGER AS n_months,
       coalesce(sum(jump - 1), 0)::INTEGER AS n_absent,
       coalesce(max(jump - 1), 0)::INTEGER AS longest_gap,
       sum(n)::BIGINT AS n_rows, (sum(n) - max(n_different))::BIGINT AS n_repeated_rows,
       (count(*) FILTER (n > 1))::INTEGER AS n_multi_row_months,
       (count(*) FILTER (n_amounts = 0))::INTEGER AS n_no_amount_months,
       sum(n_zero)::BIGINT AS n_zero_rows, sum(n_negative)::BIGINT AS n_negative_rows
FROM months JOIN different USING (sakaya_dealer_cd) GROUP BY sakaya_dealer_cd
"""

OPENING_DATE_AUDIT = f"""
WITH {_OPENING_DATE_CTES}
SELECT opening_date, opened_on,
       CASE WHEN opened_on IS NOT NULL THEN 'parsed' WHEN opening_date = '' THEN 'empty'
            ELSE 'unparsed' END AS status,
       count(*) AS n_rows, count(DISTINCT sakaya_dealer_cd) AS n_shops,
       count(*) FILTER (last_day(ds) < opened_on) AS n_before_opening
FROM opened WHERE opening_date IS NOT NULL GROUP BY opening_date, opened_on
"""

PREPARE_SHOP_FEATURES = f"""
WITH {_OPENING_DATE_CTES}
SELECT sakaya_dealer_cd, ds, target_amount, avg_monthly_population, rating_cnt, rating_score,
       num_seats, coalesce(max_num_people_for_reservation, num_seats) AS max_party,
       coalesce(age, (SELECT median(age) FROM opened)) AS age_years, {FLAG_COLUMNS},
       'CITY_' || nullif(city, (SELECT min(city) FROM shops)) AS city_indicator,
       'CUISINE_CAT_1_' || nullif(cuisine_cat_1, (SELECT min(cuisine_cat_1) FROM shops))
           AS cuisine_indicator
FROM opened
"""

ONE_HOT_VOCABULARY = """
WITH counts AS (
    SELECT 'CITY' AS source_column, city AS source_value, count(*) AS n_rows
    FROM shop_months WHERE city IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'CUISINE_CAT_1', cuisine_cat_1, count(*)
    FROM shop_months WHERE cuisine_cat_1 IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, source_value = min(source_value) OVER (PARTITION BY source_column) AS is_dropped
    FROM counts
)
SELECT source_column, source_value, is_dropped,
       CASE WHEN NOT is_dropped THEN source_column || '_' || source_value END AS indicator,
       CASE WHEN NOT is_dropped THEN row_number() OVER w END::INTEGER AS ordinal, n_rows
FROM marked WINDOW w AS (PARTITION BY is_dropped ORDER BY source_column, source_value)
"""

PREPARE_WITH_SAVED_STATE = f"""
WITH {_OPENING_DATE_CTES},
aged AS (SELECT *, date_diff('month', ds, max(ds) OVER ()) < 12 AS is_new FROM opened),
cities AS (
    SELECT city, row_number() OVER (ORDER BY city) - 1 AS place
    FROM aged WHERE NOT is_new AND city IS NOT NULL GROUP BY city
),
cuisines AS (
    SELECT cuisine_cat_1, row_number() OVER (ORDER BY cuisine_cat_1) - 1 AS place
    FROM aged WHERE NOT is_new AND cuisine_cat_1 IS NOT NULL GROUP BY cuisine_cat_1
)
SELECT sakaya_dealer_cd, ds,
       coalesce(age, (SELECT median(age) FROM aged WHERE NOT is_new)) AS age_years,
       age IS NULL AS age_filled,
       CASE WHEN city IS NOT NULL THEN coalesce(cities.place, -1) END::INTEGER AS city_index,
       CASE WHEN cuisine_cat_1 IS NOT NULL THEN coalesce(cuisines.place, -1) END::INTEGER
           AS cuisine_index
FROM aged LEFT JOIN cities USING (city) LEFT JOIN cuisines USING (cuisine_cat_1)
WHERE is_new
"""

CLIP_CATEGORY_VALUES = f"""
WITH {OUTLETS_CTE},
limited AS (
    SELECT *, CASE WHEN rating_score < 1 THEN 1 WHEN rating_score > 5 THEN 5
                   ELSE rating_score END AS score,
           CASE WHEN rating_cnt < 1 THEN 1 ELSE rating_cnt END AS reviews,
           CASE WHEN target_amount < 0 THEN 0 ELSE target_amount END AS amount
    FROM outlets
)
SELECT category, sales_date, score AS rating_score, reviews AS rating_cnt, amount AS target_amount,
       try_cast(round_even(amount, 0) AS BIGINT) AS amount_rounded,
       try_cast(trunc(amount) AS BIGINT) AS amount_truncated,
       (score IS DISTINCT FROM limited.rating_score)::INTEGER
       + (reviews IS DISTINCT FROM limited.rating_cnt)::INTEGER
       + (amount IS DISTINCT FROM limited.target_amount)::INTEGER AS n_clipped
FROM limited
"""
