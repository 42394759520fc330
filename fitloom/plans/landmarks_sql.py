"""DuckDB SQL reference queries for the deterministic landmark jobs."""

_INPUTS_CTE = r"""
WITH lines AS (
    SELECT source_file, line_no,
           string_split(nullif(trim(line_text, ' ' || chr(9) || chr(10) || chr(13)), ''), chr(9)) AS fields,
           fields[1] AS file_name,
           if(source_file = 'landmarks.csv', 'faces/train/images/', 'faces/test/images/') || file_name AS file_path
    FROM landmark_lines WHERE line_no > 0 AND source_file IN ('landmarks.csv', 'test_points.csv')),
annotations AS (
    SELECT line_no, file_name, file_path,
           list_transform(fields[2:], lambda f: if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS SMALLINT), NULL))
               AS numbers,
           CASE WHEN fields IS NULL THEN 'blank' WHEN len(fields) != 1943 THEN 'bad_count'
                WHEN list_count(numbers) < 1942 THEN 'bad_number' ELSE 'ok' END AS status
    FROM lines WHERE source_file = 'landmarks.csv'),
annotated_points AS (
    SELECT line_no, (i // 2)::INT AS point_no, max(v) FILTER (i % 2 = 0)::INT AS x, max(v) FILTER (i % 2 = 1)::INT AS y
    FROM (SELECT line_no, unnest(range(1942)) AS i, unnest(numbers) AS v FROM annotations WHERE status = 'ok')
    GROUP BY ALL),
requests AS (
    SELECT line_no, file_name, file_path, regexp_extract_all(fields[2], '-?[0-9]+')::DOUBLE[] AS wanted,
           CASE WHEN fields IS NULL THEN 'blank'
                WHEN len(fields) != 2 OR NOT regexp_full_match(
                    fields[2], '\s*\[\s*(-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*)?\]') THEN 'bad_list'
                WHEN len(wanted) != 30 THEN 'bad_count'
                WHEN list_min(wanted) < 0 OR list_max(wanted) > 970 THEN 'bad_index' ELSE 'ok' END AS status
    FROM lines WHERE source_file = 'test_points.csv'),
photos AS (
    SELECT file_path, pixels, least(width, height)::DOUBLE AS s,
           floor((round_even(width::DOUBLE * 128 / s, 0) - 128) / 2) AS margin_x,
           floor((round_even(height::DOUBLE * 128 / s, 0) - 128) / 2) AS margin_y
    FROM image_files WHERE width > 0 AND height > 0),
true_points AS (
    SELECT line_no, point_no, file_name, file_path, 128 / s AS scale_coef, margin_x, margin_y,
           x * 128 / s - margin_x AS x, y * 128 / s - margin_y AS y
    FROM annotated_points JOIN annotations USING (line_no) JOIN photos USING (file_path)),
predicted_points AS (
    SELECT file_path, model_name, point_no::INT AS point_no, p.x::DOUBLE AS x, p.y::DOUBLE AS y
    FROM (SELECT file_path, model_name, unnest(range(971)) AS point_no, unnest(points) AS p
          FROM (FROM landmark_preds
                WHERE len(points) = 971 AND len(list_filter(points, lambda p: isfinite(p.x) AND isfinite(p.y))) = 971
                QUALIFY row_number() OVER (PARTITION BY file_path, model_name ORDER BY pred_id DESC) = 1))),
requested_points AS (
    SELECT line_no, file_name, slot, model_name, (x + margin_x) * s / 128 AS x, (y + margin_y) * s / 128 AS y
    FROM (SELECT line_no, file_name, file_path, unnest(range(30)) AS slot, unnest(wanted) AS point_no
          FROM requests WHERE status = 'ok')
    JOIN photos USING (file_path) JOIN predicted_points USING (file_path, point_no))"""

ANNOTATION_STATUSES = f"""{_INPUTS_CTE}
SELECT line_no, file_name,
       if(status = 'ok' AND file_path NOT IN (SELECT file_path FROM image_files), 'no_image', status) AS status,
       x_min, y_min, x_max, y_max
FROM annotations LEFT JOIN (
    SELECT line_no, min(x) AS x_min, min(y) AS y_min, max(x) AS x_max, max(y) AS y_max
    FROM annotated_points GROUP BY ALL
) USING (line_no)"""

REQUEST_STATUSES = f"""{_INPUTS_CTE}
SELECT line_no, file_name, status, if(status = 'ok', wanted, NULL)::INT[] AS point_nos FROM requests"""

CROPPED_POINTS = f"""{_INPUTS_CTE},
splits AS (
    SELECT line_no, if(row_number() OVER (ORDER BY line_no) < count(*) OVER () * 4 // 5, 'train', 'val') AS split_name
    FROM annotations)
SELECT line_no, point_no, file_name, split_name, scale_coef, margin_x::INT AS margin_x, margin_y::INT AS margin_y, x, y
FROM true_points JOIN splits USING (line_no)"""

FIRST_LINES = f"""{_INPUTS_CTE}
SELECT source_file, line_no, file_name, coalesce(file_path IN (SELECT file_path FROM image_files), false) AS image_found
FROM lines QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) <= 16"""

SUBMISSIONS = f"""{_INPUTS_CTE}
SELECT model_name, line_no, file_name, flatten(list([trunc(x)::INT, trunc(y)::INT] ORDER BY slot)) AS coords
FROM requested_points GROUP BY ALL"""

BLENDED_SUBMISSION = f"""{_INPUTS_CTE}
SELECT line_no, file_name, n_models, flatten(list([trunc(x)::INT, trunc(y)::INT] ORDER BY slot)) AS coords
FROM (SELECT line_no, file_name, slot, count(*)::INT AS n_models, sum(x) / count(*) AS x, sum(y) / count(*) AS y
      FROM requested_points GROUP BY ALL)
GROUP BY ALL"""

POINT_ERRORS = f"""{_INPUTS_CTE}
SELECT model_name, line_no, point_no, p.x - t.x AS dx, p.y - t.y AS dy
FROM true_points t JOIN predicted_points p USING (file_path, point_no)"""

VALIDATION_LOSSES = f"""
WITH samples AS (
    SELECT model_name, sum(dx * dx + dy * dy) / 1942 AS mse, sum(abs(dx) + abs(dy)) / 1942 AS mae,
           (row_number() OVER (PARTITION BY model_name ORDER BY line_no) - 1) // 256 AS batch_no
    FROM ({POINT_ERRORS}) GROUP BY model_name, line_no),
batches AS (SELECT model_name, batch_no, avg(mse) AS mse FROM samples GROUP BY ALL)
SELECT model_name, count(*) AS n_samples, avg(mse) AS mse, avg(mae) AS mae,
       (SELECT avg(b.mse) FROM batches b WHERE b.model_name = s.model_name) AS batch_mse
FROM samples s GROUP BY model_name"""

PROBE_PREDICTIONS = f"""{_INPUTS_CTE},
weights AS (
    SELECT o, list_transform(range(192), lambda j: ((31 * o + 17 * j) % 41 - 20) / 100) AS w FROM range(1942) t(o)),
inputs AS MATERIALIZED (
    SELECT *, list_transform(pixels, lambda entry: (entry / 255 - 0.5) / 0.5) AS input
    FROM photos WHERE len(pixels) = 192 AND list_count(pixels) = 192)
SELECT file_path, (wx.o // 2)::INT AS point_no, (64 + list_dot_product(input, wx.w) + margin_x) * s / 128 AS x,
       (64 + list_dot_product(input, wy.w) + margin_y) * s / 128 AS y
FROM weights wx JOIN weights wy ON wy.o = wx.o + 1 AND wx.o % 2 = 0, inputs"""

BLEND_ERRORS = f"""
SELECT n_models, count(DISTINCT line_no) AS n_samples, avg(single) / 2 AS single_mse,
       avg(dx * dx + dy * dy) / 2 AS blend_mse
FROM (
    SELECT line_no, count(*)::INT AS n_models, avg(e.dx * e.dx + e.dy * e.dy) AS single,
           avg(e.dx) AS dx, avg(e.dy) AS dy
    FROM ({POINT_ERRORS}) e GROUP BY line_no, point_no)
GROUP BY n_models"""
