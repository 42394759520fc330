"""DuckDB SQL reference queries for the photo listing jobs."""

NORMALIZED_PIXELS = """
SELECT file_path, (i // 8)::INT AS row_i, (i % 8)::INT AS col_j, (pixels[3 * i + 3] / 255 - 0.5) / 0.5 AS red,
       (pixels[3 * i + 2] / 255 - 0.5) / 0.5 AS green, (pixels[3 * i + 1] / 255 - 0.5) / 0.5 AS blue
FROM image_files, range(64) t(i) WHERE len(pixels) = 192 AND list_count(pixels) = 192"""

FOLDER_COUNTS = """
SELECT coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder, count(*) AS n_files,
       sum(byte_size)::BIGINT AS total_bytes, count(*) FILTER (width > 0 AND height > 0) AS n_readable
FROM image_files GROUP BY folder"""

PREFIX_MATCHES = """
WITH prefixes AS (
    SELECT DISTINCT left(file_path, length(file_path) - length(split_part(file_path, '.', -1))) AS prefix
    FROM plate_detections WHERE contains(file_path, '.'))
SELECT prefix, count(file_path) AS n_matches, min(file_path) AS first_path
FROM prefixes LEFT JOIN image_files ON starts_with(file_path, prefix) GROUP BY prefix"""
