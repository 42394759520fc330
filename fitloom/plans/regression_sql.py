"""DuckDB reference queries for the regression jobs."""

VALID_FEATURES_PREDICATE = "coalesce(len(features) = 32 AND len(list_filter(features, lambda v: isfinite(v))) = 32, false)"


def _gradient_descent_cte(examples_sql: str, weights_expr: str = "w") -> str:
    """Build the CTEs that derive ``path(grp, updates, w)`` from ``examples(grp, vec_id, x, y)``.

    ``x`` ends with the constant 1. ``weights_expr`` is a SQL expression over ``w`` for the effective weights, whose
    dot product with ``x`` is the prediction.
    """
    return f"""
WITH RECURSIVE {examples_sql},
entries AS (SELECT grp, vec_id, unnest(range(34)) AS i, unnest(x || [y]) AS v FROM examples),
products AS (
    SELECT grp, a.i, b.i AS j, avg(a.v * b.v) AS m
    FROM entries a JOIN entries b USING (grp, vec_id) GROUP BY ALL),
moment_rows AS (SELECT grp, i, list(m ORDER BY j) AS m FROM products GROUP BY ALL),
moments AS (SELECT grp, list(m ORDER BY i) AS m FROM moment_rows GROUP BY ALL),
path(grp, updates, w) AS (
    SELECT grp, 0, list_transform(range(33), lambda i: 0::DOUBLE) FROM moments
    UNION ALL
    SELECT grp, updates + 1,
           list_transform(w, lambda v, i: v - 0.01 * list_dot_product(m[i], {weights_expr} || [-1::DOUBLE]))
    FROM path JOIN moments USING (grp) WHERE updates < 101
),
model AS (SELECT grp, w FROM path WHERE updates = 101)"""


def _examples_cte(group_expr: str) -> str:
    return f"""examples AS (
    SELECT {group_expr} AS grp, vec_id, features || [1::DOUBLE] AS x, response AS y
    FROM feature_vectors WHERE {VALID_FEATURES_PREDICATE} AND isfinite(response))"""


PREDICTIONS = f"""{_gradient_descent_cte(_examples_cte("0"))}
SELECT vec_id,
       CASE WHEN {VALID_FEATURES_PREDICATE}
            THEN list_dot_product(features || [1::DOUBLE], (SELECT w FROM model)) END AS prediction
FROM feature_vectors WHERE response IS NULL"""

WEIGHTS = f"""{_gradient_descent_cte(_examples_cte("0"))}
SELECT unnest(range(33))::INT AS slot, unnest(w) AS weight, (SELECT count(*) FROM examples) AS n_rows FROM model"""

LOSS_CURVE = f"""{_gradient_descent_cte(_examples_cte("0"))}
SELECT updates, avg((list_dot_product(x, w) - y) ** 2) AS mse, avg(abs(list_dot_product(x, w) - y)) AS mae
FROM path JOIN examples USING (grp) GROUP BY updates"""

_BROADCAST_INTERCEPT_WEIGHTS = (
    "list_append(list_transform(w[:32], lambda weight: weight + w[33]), 0)"
)

LOSS_CURVES_BY_FORM = f"""{_gradient_descent_cte(_examples_cte("0"), _BROADCAST_INTERCEPT_WEIGHTS)},
effective AS MATERIALIZED (SELECT grp, updates, {_BROADCAST_INTERCEPT_WEIGHTS} AS u FROM path)
SELECT 'broadcast' AS form, updates, avg((list_dot_product(x, u) - y) ** 2) AS mse,
       avg(abs(list_dot_product(x, u) - y)) AS mae
FROM effective JOIN examples USING (grp) GROUP BY updates
UNION ALL SELECT 'additive', * FROM ({LOSS_CURVE})"""

WEIGHTS_PER_DATASET = f"""{_gradient_descent_cte(_examples_cte("dataset_id"))},
fits AS (
    SELECT grp, w, count(*) AS n_rows, avg((list_dot_product(x, w) - y) ** 2) AS mse
    FROM model JOIN examples USING (grp) GROUP BY grp, w)
SELECT grp AS dataset_id, unnest(range(33))::INT AS slot, unnest(w) AS weight, n_rows, mse FROM fits"""

_STANDARDIZED_EXAMPLES_CTE = f"""
split AS (
    SELECT vec_id, features || [response] AS entries,
           if(row_number() OVER (ORDER BY vec_id) < count(*) OVER () * 4 // 5, 'train', 'val') AS split_name
    FROM feature_vectors WHERE {VALID_FEATURES_PREDICATE} AND isfinite(response)),
cells AS (SELECT vec_id, split_name, unnest(range(33)) AS i, unnest(entries) AS v FROM split),
scales AS (
    SELECT i, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS std
    FROM cells WHERE split_name = 'train' GROUP BY i),
scaled AS (
    SELECT 0 AS grp, vec_id, split_name, list((v - mean) / std ORDER BY i) FILTER (i < 32) || [1::DOUBLE] AS x,
           max((v - mean) / std) FILTER (i = 32) AS y, max(std) FILTER (i = 32) AS unit
    FROM cells JOIN scales USING (i) GROUP BY vec_id, split_name),
examples AS (SELECT * FROM scaled WHERE split_name = 'train')"""

HOLDOUT_ERRORS = f"""{_gradient_descent_cte(_STANDARDIZED_EXAMPLES_CTE)},
errors AS (SELECT split_name, (list_dot_product(x, w) - y) * unit AS miss FROM scaled JOIN model USING (grp))
SELECT split_name, count(*) AS n_rows, avg(miss * miss) AS mse, avg(abs(miss)) AS mae FROM errors GROUP BY split_name"""
