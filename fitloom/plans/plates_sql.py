"""DuckDB SQL reference queries for the license plate jobs."""

_ALPHABET = "'0123456789ABCEHKMOPTXY'"


def _valid_logits_sql(logits: str) -> str:
    is_complete = (
        "len(step) = 23 AND len(list_filter(step, lambda v: isfinite(v))) = 23"
    )
    return f"if(len({logits}) = 20 AND len(list_filter({logits}, lambda step: {is_complete})) = 20, {logits}, NULL)"


def _decode_logits_sql(logits: str) -> str:
    """Build SQL that CTC-decodes a logits column, using a one-element list to bind the argmax classes to a name."""
    classes = f"list_transform({logits}, lambda step: list_position(step, list_max(step)) - 1)"
    chars = f"list_transform(cs, lambda c, i: if(c = 0 OR (i > 1 AND c = cs[i - 1]), '', {_ALPHABET}[c]))"
    return f"list_transform([{classes}], lambda cs: list_aggregate({chars}, 'string_agg', ''))[1]"


_INPUTS_CTE = f"""
WITH documents AS (
    SELECT mark_id, CASE WHEN json_valid(record_json) THEN record_json::JSON END AS doc FROM plate_marks),
records AS (
    SELECT mark_id,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(doc, '$.file') IS DISTINCT FROM 'VARCHAR' THEN 'no_file'
                WHEN json_type(doc, '$.nums') IS DISTINCT FROM 'ARRAY' THEN 'no_nums' ELSE 'ok' END AS status,
           if(status IN ('no_nums', 'ok'), json_extract_string(doc, '$.file'), NULL) AS file_path,
           if(status = 'ok', json_extract(doc, '$.nums[*]'), NULL) AS entries
    FROM documents),
plates AS (
    SELECT mark_id, plate_no::INT AS plate_no, file_path, try_cast(json_extract(entry, '$.box') AS INT[][]) AS box,
           list_transform(box, lambda p: p[1]) AS xs, list_transform(box, lambda p: p[2]) AS ys,
           list_transform(box, lambda p: [greatest(p[1], 0), greatest(p[2], 0)]) AS clipped,
           if(json_type(entry, '$.text') = 'VARCHAR', json_extract_string(entry, '$.text'), NULL) AS plate_text
    FROM (SELECT mark_id, file_path, unnest(range(len(entries))) AS plate_no, unnest(entries) AS entry FROM records)
    WHERE regexp_full_match(json_extract(entry, '$.box')::VARCHAR, '\\[(\\[-?\\d+,-?\\d+\\],?){{4}}\\]')),
edges AS (
    SELECT mark_id, plate_no, file_path, xs[i]::HUGEINT AS x1, ys[i]::HUGEINT AS y1,
           xs[i % 4 + 1]::HUGEINT AS x2, ys[i % 4 + 1]::HUGEINT AS y2
    FROM plates, range(1, 5) t(i)),
detections AS (
    SELECT *, isfinite(x_min) AND isfinite(y_min) AND isfinite(x_max) AND isfinite(y_max) AS finite_box,
           if(isfinite(score), score, NULL) AS finite_score
    FROM plate_detections QUALIFY row_number() OVER (PARTITION BY det_id) = 1),
logits AS (
    SELECT det_id, {_valid_logits_sql("logits_box")} AS of_box, {_valid_logits_sql("logits_quad")} AS of_quad,
           if(of_quad IS NULL, NULL,
              list_transform(of_box, lambda step, t:
                  list_transform(step, lambda v, c: v::DOUBLE + of_quad[t][c]))) AS of_sum
    FROM detections),
texts AS (
    SELECT det_id, {_decode_logits_sql("of_box")} AS box_text, {_decode_logits_sql("of_quad")} AS quad_text,
           {_decode_logits_sql("of_sum")} AS sum_text
    FROM logits),
readings AS (
    SELECT file_path, string_agg(coalesce(sum_text, box_text, quad_text), ' ' ORDER BY trunc(x_min), det_id) AS plates,
           count(*)::INT AS n_plates
    FROM detections JOIN texts USING (det_id)
    WHERE isfinite(x_min) AND finite_score > 0.95 AND coalesce(box_text, quad_text) IS NOT NULL GROUP BY file_path),
test_photos AS (SELECT file_path FROM image_files WHERE starts_with(file_path, 'plates/test/') AND width > 0)"""


def _rectify_sql(keys: str, quads_sql: str) -> str:
    """Build SQL for the ordered corners and crop size of each row of ``quads_sql``, grouped by the ``keys`` columns.

    The ``points`` list of each row must be in tie-breaking order.
    """

    def dist(a: str, b: str) -> str:
        return f"trunc(sqrt(({a}[1]::DOUBLE - {b}[1]) ** 2 + ({a}[2]::DOUBLE - {b}[2]) ** 2))"

    return f"""
SELECT {keys}, tl[1] AS tl_x, tl[2] AS tl_y, tr[1] AS tr_x, tr[2] AS tr_y, br[1] AS br_x, br[2] AS br_y,
       bl[1] AS bl_x, bl[2] AS bl_y, try_cast(greatest({dist("tl", "tr")}, {dist("bl", "br")}) AS INT) AS crop_width,
       try_cast(greatest({dist("tl", "bl")}, {dist("tr", "br")}) AS INT) AS crop_height
FROM (SELECT {keys}, first(p ORDER BY p[1]::BIGINT + p[2], i) AS tl, first(p ORDER BY p[2]::BIGINT - p[1], i) AS tr,
             first(p ORDER BY p[1]::BIGINT + p[2] DESC, i) AS br, first(p ORDER BY p[2]::BIGINT - p[1] DESC, i) AS bl
      FROM (SELECT {keys}, unnest(range(4)) AS i, unnest(points) AS p FROM ({quads_sql})) GROUP BY {keys})"""


RECORD_STATUSES = f"""{_INPUTS_CTE}
SELECT mark_id, status, file_path, len(entries)::INT AS n_plates,
       if(status = 'ok', (SELECT count(*) FROM plates p WHERE p.mark_id = r.mark_id), NULL)::INT AS n_usable
FROM records r"""

TEXT_SAMPLES = f"""{_INPUTS_CTE}
SELECT mark_id, plate_no, boxed, file_path,
       if(boxed, list_transform([list_min(xs), list_min(ys), list_max(xs), list_max(ys)], lambda v: greatest(v, 0)),
          flatten(clipped)) AS coords,
       plate_text,
       list_transform(range(length(plate_text)), lambda i: instr({_ALPHABET}, plate_text[i + 1])::INT) AS seq,
       length(plate_text)::INT AS seq_len
FROM plates, (VALUES (false), (true)) t(boxed) WHERE plate_text IS NOT NULL"""

DETECTOR_TARGETS = f"""{_INPUTS_CTE},
boxes AS (
    SELECT mark_id, plate_no, file_path, list_min(xs) AS x_min, list_min(ys) AS y_min, list_max(xs) AS x_max,
           list_max(ys) AS y_max, width, height
    FROM plates JOIN image_files USING (file_path) WHERE width > 0 AND height > 0),
pixels AS (
    SELECT mark_id, plate_no, y, unnest(range(greatest(x_min, 0), least(x_max, width))) AS x
    FROM (SELECT *, unnest(range(greatest(y_min, 0), least(y_max, height))) AS y FROM boxes)),
inside AS (
    SELECT mark_id, plate_no FROM pixels JOIN edges USING (mark_id, plate_no)
    WHERE (y1 > y) != (y2 > y) AND ((y - y1) * (x2 - x1) - (x - x1) * (y2 - y1)) * sign(y2 - y1) > 0
    GROUP BY mark_id, plate_no, x, y HAVING count(*) % 2 = 1)
SELECT boxes.* EXCLUDE (width, height), 1 AS label_no, coalesce(n, 0) AS mask_pixels
FROM boxes LEFT JOIN (SELECT mark_id, plate_no, count(*) AS n FROM inside GROUP BY ALL) USING (mark_id, plate_no)"""

RECTIFIED_PLATES = _INPUTS_CTE + _rectify_sql(
    "mark_id, plate_no", "SELECT *, clipped AS points FROM plates"
)

CROP_GEOMETRY = _INPUTS_CTE + _rectify_sql(
    "det_id, label_name, from_box",
    """SELECT det_id, if(label_no = 1, 'plate', NULL) AS label_name,
              NOT coalesce(len(corners) = 4
                           AND len(list_filter(corners, lambda p: len(p) = 2 AND list_count(p) = 2)) = 4,
                           false) AS from_box,
              list_select(
                  if(from_box, [[trunc(x_min), trunc(y_min)], [trunc(x_max), trunc(y_min)],
                                [trunc(x_min), trunc(y_max)], [trunc(x_max), trunc(y_max)]]::INT[][], corners),
                  [1, 3, 2, 4]) AS points
       FROM detections WHERE finite_box AND finite_score > 0.95""",
)

FILTERED_DETECTIONS = f"""{_INPUTS_CTE}
SELECT det_id, file_path, score,
       CASE WHEN score > 0.95 THEN 'confident'
            WHEN max(score) OVER (PARTITION BY file_path) > 0.95 THEN if(score > 0.9, 'near', NULL)
            WHEN score > 0.5 THEN 'fallback' END AS reason
FROM detections WHERE isfinite(score) QUALIFY reason IS NOT NULL"""

THRESHOLD_SWEEP = f"""{_INPUTS_CTE},
thresholds AS (SELECT unnest([50, 70, 80, 90, 95, 99]) AS threshold_pct),
counts AS (
    SELECT threshold_pct, file_path, count(*) FILTER (finite_score > threshold_pct / 100) AS n
    FROM test_photos LEFT JOIN detections USING (file_path), thresholds GROUP BY ALL)
SELECT threshold_pct, coalesce(sum(n), 0)::BIGINT AS n_boxes, count(*) FILTER (n = 0) AS photos_none,
       count(*) FILTER (n = 1) AS photos_one, count(*) FILTER (n > 1) AS photos_many
FROM thresholds LEFT JOIN counts USING (threshold_pct) GROUP BY ALL"""

CENTRES_IN_PLATES = f"""{_INPUTS_CTE},
centres AS (
    SELECT det_id, file_path, (x_min::DOUBLE + x_max) / 2 AS x, (y_min::DOUBLE + y_max) / 2 AS y
    FROM detections WHERE finite_box)
SELECT det_id, mark_id, plate_no, file_path FROM centres JOIN edges USING (file_path)
WHERE (y1 > y) != (y2 > y) AND ((y - y1) * (x2 - x1) - (x - x1) * (y2 - y1)) * sign(y2 - y1) > 0
GROUP BY ALL HAVING count(*) % 2 = 1"""

DECODED_TEXTS = f"{_INPUTS_CTE} FROM texts"

DECODED_PHOTOS = f"{_INPUTS_CTE} FROM readings"

PHOTO_READINGS = f"""{_INPUTS_CTE}
SELECT file_path, if(contains(file_path, 'test/'), file_path[instr(file_path, 'test/'):], file_path) AS file_name,
       coalesce(plates, '') AS plates, coalesce(n_plates, 0) AS n_plates
FROM (SELECT file_path FROM detections UNION FROM test_photos) LEFT JOIN readings USING (file_path)"""

RECOGNITION_ERRORS = f"""{_INPUTS_CTE},
truths AS (
    SELECT r.file_path, coalesce(string_agg(plate_text, ' ' ORDER BY list_min(xs), plate_no), '') AS truth,
           count(plate_text)::INT AS n_true
    FROM (SELECT file_path, max(mark_id) AS mark_id FROM records WHERE status = 'ok' GROUP BY ALL) r
    LEFT JOIN plates USING (mark_id) WHERE r.file_path IN (SELECT file_path FROM detections) GROUP BY ALL)
SELECT truths.*, coalesce(plates, '') AS reading, coalesce(n_plates, 0) AS n_read,
       CASE WHEN n_true != n_read THEN 'detector' WHEN truth = reading THEN 'correct' ELSE 'reader' END AS verdict,
       levenshtein(regexp_replace(truth, '[^ 0-9A-Z]', '?', 'g'), reading)::INT AS edits
FROM truths LEFT JOIN readings USING (file_path)"""

FORMAT_CHECKS = f"""{_INPUTS_CTE}
SELECT *, coalesce(list_aggregate(list_transform(range(length(plate_text)), lambda i:
           CASE WHEN plate_text[i + 1] BETWEEN 'A' AND 'Z' THEN 'L'
                WHEN plate_text[i + 1] BETWEEN '0' AND '9' THEN 'D' ELSE '?' END), 'string_agg', ''), '') AS shape,
       shape IN ('LDDDLLDD', 'LDDDLLDDD') AS format_ok
FROM (SELECT 'mark' AS origin, mark_id AS item_id, plate_no, plate_text FROM plates
      UNION ALL SELECT 'read', det_id, 0, sum_text FROM texts)
WHERE plate_text IS NOT NULL"""

CHARACTER_CONFUSIONS = f"""
SELECT text[place] AS true_char, sum_text[place] AS read_char, count(*) AS n_times,
       count(*) / sum(count(*)) OVER (PARTITION BY text[place]) AS share
FROM (
    SELECT plate_text AS text, sum_text, unnest(range(1, length(sum_text) + 1)) AS place
    FROM ({CENTRES_IN_PLATES})
    JOIN (SELECT mark_id, plate_no, plate_text FROM ({TEXT_SAMPLES}) WHERE boxed) USING (mark_id, plate_no)
    JOIN ({DECODED_TEXTS}) USING (det_id)
    SEMI JOIN (FROM plate_detections WHERE isfinite(score) AND score > 0.95) USING (det_id)
    WHERE length(plate_text) = length(sum_text))
GROUP BY text[place], sum_text[place]"""

RECORDS_PER_PHOTO = f"""
SELECT file_path, count(*) AS n_records, sum(n_plates)::BIGINT AS n_plates, sum(n_usable)::BIGINT AS n_usable
FROM ({RECORD_STATUSES}) WHERE status = 'ok' GROUP BY file_path"""
