"""DuckDB reference queries for the tree search jobs."""

_NODES_CTE = """
WITH used AS (SELECT DISTINCT * FROM search_rollouts WHERE outcome IS NOT NULL AND list_count(cells) = len(cells)),
nodes AS (
    SELECT search_id, cells[1:depth] AS path, coalesce(array_to_string(path, '/'), '') AS node_path,
           depth::INT AS depth,
           count(*) AS visits, sum(outcome * (-1) ** (len(cells) - depth))::BIGINT AS q
    FROM (SELECT *, unnest(range(len(cells) + 1)) AS depth FROM used) GROUP BY ALL)"""

NODE_STATISTICS = f"{_NODES_CTE} SELECT * EXCLUDE (path) FROM nodes"

CHILD_RANKING = f"""{_NODES_CTE}
SELECT c.search_id, p.node_path AS parent_path, c.path[-1] AS cell, c.visits,
       -c.q / c.visits + sqrt(2 * ln(p.visits) / c.visits) AS ucb,
       (row_number() OVER (PARTITION BY c.search_id, p.path ORDER BY ucb DESC, cell))::INT AS rank_no
FROM nodes c JOIN nodes p ON p.search_id = c.search_id AND p.path = c.path[1:c.depth - 1] WHERE c.depth > 0"""

MOVE_CHOICES = f"""{_NODES_CTE}
SELECT search_id, coalesce(max(visits), 0) AS n_rollouts, (count(*) FILTER (depth = 1))::INT AS n_children,
       first(path[1] ORDER BY q / visits, path[1]) FILTER (depth = 1) AS best_cell,
       max(-q / visits) FILTER (depth = 1) AS best_mean
FROM (SELECT DISTINCT search_id FROM search_rollouts) LEFT JOIN nodes USING (search_id) GROUP BY search_id"""
