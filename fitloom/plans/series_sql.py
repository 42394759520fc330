"""DuckDB reference SQL for the ranking list jobs."""

_ROWS_CTE = """
WITH dated AS (
    SELECT DISTINCT list_id, row_no,
           CASE WHEN regexp_full_match(trim(edition, ' '), '(0?[1-9]|1[0-2])/[0-9]{4}')
                THEN (split_part(edition, '/', 2)::INT - 1993) * 12 + split_part(edition, '/', 1)::INT
           END AS month_index,
           if(isfinite(first_gflops) AND first_gflops > 0, first_gflops, NULL) AS first_gflops,
           if(isfinite(last_gflops) AND last_gflops > 0, last_gflops, NULL) AS last_gflops,
           if(isfinite(total_gflops) AND total_gflops > 0, total_gflops, NULL) AS total_gflops
    FROM perf_series),
checked AS (
    SELECT list_id, row_no, month_index,
           CASE WHEN month_index IS NULL THEN 'bad_edition'
                WHEN row_no < max(row_no) OVER (PARTITION BY list_id, month_index) THEN 'replaced'
                ELSE 'ok' END AS status,
           first_gflops, last_gflops, total_gflops
    FROM dated),
series AS (
    FROM (SELECT list_id, unnest(['first', 'last', 'total']) AS measure, month_index,
                 unnest([first_gflops, last_gflops, total_gflops]) AS actual
          FROM checked WHERE status = 'ok')
    WHERE actual IS NOT NULL),
lines AS (
    SELECT list_id, measure, regr_slope(ln(actual), month_index) AS slope,
           regr_intercept(ln(actual), month_index) AS intercept
    FROM series WHERE measure != 'total' GROUP BY ALL HAVING count(*) >= 2),
horizon AS (SELECT unnest(range(336, 391, 6))::INT AS month_index),
forecasts AS (
    SELECT list_id, measure, month_index, exp(intercept + slope * month_index) AS forecast FROM lines, horizon)"""

VALIDATED_ROWS = f"{_ROWS_CTE} FROM checked"

FORECASTS = f"""{_ROWS_CTE}
SELECT list_id, month_index, 1993 + month_index / 12 AS year_point,
       max(forecast) FILTER (measure = 'first') AS first_forecast,
       max(forecast) FILTER (measure = 'last') AS last_forecast
FROM (SELECT DISTINCT list_id, horizon.month_index FROM checked, horizon WHERE status = 'ok')
LEFT JOIN forecasts USING (list_id, month_index) GROUP BY list_id, month_index"""

STANDARDIZED = f"""{_ROWS_CTE}
SELECT list_id, measure, month_index, ln(actual) AS log_value, avg(log_value) OVER w AS log_mean,
       if(min(actual) OVER w = max(actual) OVER w, 1, stddev_pop(log_value) OVER w) AS log_std,
       (log_value - log_mean) / log_std AS z_value,
       (month_index - avg(month_index) OVER w) / if(count(*) OVER w = 1, 1, stddev_pop(month_index) OVER w) AS z_month
FROM series WINDOW w AS (PARTITION BY list_id, measure)"""

FITTED_HISTORY = f"""{_ROWS_CTE}
SELECT list_id, measure, month_index, actual, exp(intercept + slope * month_index) AS fitted,
       avg((ln(actual) - intercept - slope * month_index) ** 2) OVER (PARTITION BY list_id, measure) AS log_mse
FROM series JOIN lines USING (list_id, measure)"""

MILESTONES = f"""{_ROWS_CTE}
SELECT list_id, measure, min(month_index) FILTER (forecast >= if(measure = 'first', 1e9, 1e7)) AS reached_month,
       1993 + reached_month / 12 AS reached_year, max(forecast) FILTER (month_index = 390) AS final_forecast
FROM forecasts GROUP BY list_id, measure"""

LATEST_ROWS = """
SELECT list_id, row_no, (row_number() OVER (PARTITION BY list_id ORDER BY row_no DESC))::INT AS from_end,
       edition, first_gflops, last_gflops, total_gflops
FROM (SELECT DISTINCT * FROM perf_series) QUALIFY from_end <= 5"""
