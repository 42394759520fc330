"""DuckDB SQL for the expected results of the similarity search jobs, using fixed LSH hyperplanes."""

from fitloom.plans.regression_sql import VALID_FEATURES_PREDICATE


def _hashed_cte(vectors_sql: str, n_planes: int, dim: int) -> str:
    """Build the ``hashed`` CTE: the rows of ``vectors_sql`` plus ``signs``, the sign of v dotted with each plane."""
    return f"""
WITH RECURSIVE draws(i, s) AS (
    SELECT -1, 25214903917::HUGEINT
    UNION ALL
    SELECT i + 1, (25214903917 * s + 11) % 281474976710656 FROM draws WHERE i + 1 < {2 * n_planes * dim}),
uniforms AS (
    SELECT i // 2 AS k, sum(if(i % 2 = 0, (s >> 22) << 27, s >> 21))::DOUBLE / 2 ** 53 AS u
    FROM draws WHERE i >= 0 GROUP BY k),
planes AS (SELECT k // {dim} AS plane_no, list(2 * u - 1 ORDER BY k) AS plane FROM uniforms GROUP BY plane_no),
vectors AS MATERIALIZED ({vectors_sql}),
hashed AS MATERIALIZED (
    SELECT vectors.*, list_transform(all_planes, lambda plane: sign(list_dot_product(v, plane))::INT) AS signs
    FROM vectors, (SELECT list(plane ORDER BY plane_no) AS all_planes FROM planes))"""


def _cosine_distance_sql(a: str, b: str) -> str:
    norms = f"sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))"
    return f"if({norms} = 0, 1, round(1 - list_dot_product({a}, {b}) / ({norms}), 9))"


def _same_bucket_sql(a: str, b: str, bits: str) -> str:
    slices = (f"[{table} * {bits} + 1 : {table + 1} * {bits}]" for table in range(3))
    return (
        "("
        + " OR ".join(
            f"{a}.signs{bit_slice} = {b}.signs{bit_slice}" for bit_slice in slices
        )
        + ")"
    )


_HASHED_FEATURES_CTE = _hashed_cte(
    f"SELECT vec_id, dataset_id, features AS v FROM feature_vectors WHERE {VALID_FEATURES_PREDICATE}",
    48,
    32,
)
_KEYS_CTE = "keys AS (FROM hashed QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY vec_id) = 1)"
_HASH_LENGTHS_CTE = "lengths AS (SELECT unnest([1, 4, 8, 16]) AS bits)"

HASHES = f"{_HASHED_FEATURES_CTE} SELECT vec_id, signs[1:3] AS hashes FROM feature_vectors LEFT JOIN hashed USING (vec_id)"

NEAREST_TO_KEY = f"""{_HASHED_FEATURES_CTE},
keys AS (FROM hashed WHERE list_max(v) > 0 OR list_min(v) < 0 ORDER BY vec_id LIMIT 1),
candidates AS (
    SELECT h.vec_id, {_cosine_distance_sql("h.v", "k.v")} AS distance FROM hashed h, keys k WHERE {_same_bucket_sql("h", "k", "1")})
SELECT (row_number() OVER (ORDER BY distance, vec_id))::INT AS rank_no, * FROM candidates QUALIFY rank_no <= 10"""

KEY_DISTANCES = f"""{_HASHED_FEATURES_CTE}, {_KEYS_CTE}
SELECT h.vec_id, k.vec_id AS key_id, {_cosine_distance_sql("h.v", "k.v")} AS distance,
       if({_same_bucket_sql("h", "k", "1")}, 0, 1) AS hash_distance
FROM hashed h JOIN keys k USING (dataset_id)"""

BUCKET_PROFILE = f"""{_HASHED_FEATURES_CTE}, {_HASH_LENGTHS_CTE},
buckets AS (
    SELECT bits, table_no::INT AS table_no, signs[table_no * bits + 1 : (table_no + 1) * bits] AS bucket, count(*) AS n
    FROM hashed, lengths, range(3) t(table_no) GROUP BY ALL)
SELECT bits, table_no, count(*) AS n_buckets, max(n) AS largest, sum(n * (n - 1) // 2)::BIGINT AS n_pairs
FROM buckets GROUP BY ALL"""

RECALL = f"""{_HASHED_FEATURES_CTE}, {_KEYS_CTE}, {_HASH_LENGTHS_CTE},
compared AS (
    SELECT bits, {_same_bucket_sql("h", "k", "bits")} AS is_candidate,
           row_number() OVER (PARTITION BY bits, dataset_id ORDER BY {_cosine_distance_sql("h.v", "k.v")}, h.vec_id) <= 10
               AS is_true
    FROM hashed h JOIN keys k USING (dataset_id), lengths WHERE h.vec_id != k.vec_id)
SELECT bits, count(*) FILTER (is_candidate) AS n_candidates, count(*) FILTER (is_true) AS n_true,
       count(*) FILTER (is_candidate AND is_true) AS n_found
FROM lengths LEFT JOIN compared USING (bits) GROUP BY bits"""

_EMBEDDINGS = """
SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda e: isfinite(e))) = 64"""

EMBEDDING_NEIGHBOURS = f"""{_hashed_cte(_EMBEDDINGS, 60, 64)},
lengths AS (SELECT greatest(1, floor(log2(greatest(count(*), 1)))::INT - 4) AS bits FROM vectors),
members AS (
    SELECT vec_id, table_no, signs[table_no * bits + 1 : (table_no + 1) * bits] AS bucket
    FROM hashed, lengths, range(3) t(table_no)),
candidates AS (
    SELECT DISTINCT a.vec_id, b.vec_id AS neighbour_id
    FROM members a JOIN members b USING (table_no, bucket) WHERE a.vec_id != b.vec_id),
compared AS (
    SELECT c.*, {_cosine_distance_sql("a.v", "b.v")} AS distance
    FROM candidates c JOIN vectors a ON a.vec_id = c.vec_id JOIN vectors b ON b.vec_id = c.neighbour_id)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id))::INT AS rank_no,
       neighbour_id, distance
FROM compared QUALIFY rank_no <= 5"""

# Skip the linear congruential generator ahead to each hyperplane weight a basket needs, using binary exponentiation.
BASKET_HASHES = """
WITH RECURSIVE entries AS (
    SELECT l_orderkey, (l_partkey % 262144 + 262144) % 262144 AS i, sum(l_quantity) AS quantity FROM lineitem
    WHERE l_partkey IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL HAVING quantity != 0),
jumps(plane_no, i, steps, s, a, c) AS (
    SELECT plane_no, i, 2 * (plane_no * 262144 + i) + 1, 25214903917::HUGEINT, 25214903917::HUGEINT, 11::HUGEINT
    FROM (SELECT DISTINCT i FROM entries), range(3) t(plane_no)
    UNION ALL
    SELECT plane_no, i, steps // 2, if(steps % 2 = 1, (a * s + c) % 281474976710656, s),
           a * a % 281474976710656, (a * c + c) % 281474976710656
    FROM jumps WHERE steps > 0),
planes AS (
    SELECT plane_no, i,
           (((s >> 22) << 27) + (((25214903917 * s + 11) % 281474976710656) >> 21))::DOUBLE / 2 ** 52 - 1 AS weight
    FROM jumps WHERE steps = 0),
products AS (
    SELECT l_orderkey, plane_no, count(*) AS n, sign(sum(quantity * weight))::INT AS side
    FROM entries JOIN planes USING (i) GROUP BY ALL),
hashed AS (SELECT l_orderkey, max(n) AS n, list(side ORDER BY plane_no) AS sides FROM products GROUP BY ALL)
SELECT l_orderkey, coalesce(n, 0)::INT AS n_entries, coalesce(sides, [0, 0, 0]) AS hashes
FROM (SELECT DISTINCT l_orderkey FROM lineitem) LEFT JOIN hashed USING (l_orderkey)"""
