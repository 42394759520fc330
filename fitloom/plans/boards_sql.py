"""DuckDB SQL reference queries for the board game jobs that involve no sequential updates or random sampling."""

_GAMES_CTE = """
WITH RECURSIVE moves AS (
    SELECT *,
           if(row_i BETWEEN 0 AND n_rows - 1 AND col_j BETWEEN 0 AND n_cols - 1, row_i * n_cols + col_j, NULL) AS cell,
           if(len(net_scores) = n_rows * n_cols
              AND len(list_filter(net_scores, lambda v: isfinite(v))) = len(net_scores),
              net_scores::DOUBLE[], NULL) AS scores,
           list_transform(scores, lambda v: v + if(isfinite(net_value), net_value - list_avg(scores), 0))
               AS action_values
    FROM board_moves QUALIFY row_number() OVER (PARTITION BY game_id, move_no) = 1),
checked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY move_no) AS turn,
           cell IS NULL OR row_number() OVER (PARTITION BY game_id, cell ORDER BY move_no) > 1 AS illegal
    FROM moves),
lines AS (
    SELECT a.game_id, max(b.turn) AS turn
    FROM (SELECT *, unnest(range(n_win)) AS k FROM checked, (VALUES (0, 1), (1, 0), (1, 1), (1, -1)) d(di, dj)
          WHERE NOT illegal) a
    JOIN checked b ON b.game_id = a.game_id AND b.player = a.player AND NOT b.illegal
                  AND b.row_i = a.row_i + k * di AND b.col_j = a.col_j + k * dj
    GROUP BY a.game_id, a.turn, a.n_win, di, dj HAVING count(*) = a.n_win),
events AS (
    SELECT *, CASE WHEN illegal THEN 'illegal' WHEN (game_id, turn) IN (SELECT (game_id, turn) FROM lines) THEN 'win'
                   WHEN turn = n_rows * n_cols THEN 'draw' END AS event,
           count(*) OVER (PARTITION BY game_id) AS n_logged,
           list(cell) OVER w AS cells, list(player) OVER w AS players
    FROM checked WINDOW w AS (PARTITION BY game_id ORDER BY turn)),
counted AS (
    SELECT *, list_aggregate(list_transform(range(n_rows * n_cols), lambda c:
                  (coalesce(players[list_position(cells, c)], 0) + 1)::VARCHAR), 'string_agg', '') AS key_after
    FROM events QUALIFY turn <= coalesce(min(turn) FILTER (event IS NOT NULL) OVER (PARTITION BY game_id), turn)),
played AS (
    SELECT *, coalesce(lag(key_after) OVER (PARTITION BY game_id ORDER BY turn),
           repeat('1', n_rows * n_cols)) AS state_key
    FROM counted),
games AS (
    SELECT *, coalesce(event, 'unfinished') AS ending, if(event = 'win', player, NULL) AS winner
    FROM played QUALIFY turn = max(turn) OVER (PARTITION BY game_id)),
transitions AS (
    SELECT p.*, lead(p.turn) OVER w IS NULL AS done, coalesce(lead(p.state_key) OVER w, g.key_after) AS next_state_key,
           lead(p.action_values) OVER w AS next_values,
           CASE WHEN NOT done OR ending = 'draw' THEN 0 WHEN p.illegal THEN -10 ELSE winner * p.player END AS reward
    FROM played p JOIN games g USING (game_id) WINDOW w AS (PARTITION BY game_id, p.player ORDER BY p.turn)
    QUALIFY reward IS NOT NULL)"""

OUTCOMES = f"""{_GAMES_CTE}
SELECT game_id, ending, if(event IS NULL, NULL, move_no) AS end_move,
       CASE ending WHEN 'draw' THEN 0 WHEN 'illegal' THEN -10 ELSE winner END AS reward,
       (n_logged - turn)::INT AS n_ignored, key_after AS final_key
FROM games"""

POSITIONS = f"""{_GAMES_CTE}
SELECT game_id, move_no, state_key,
       list_filter(range(n_rows * n_cols), lambda c: state_key[c + 1] = '1')::INT[] AS free_cells,
       cell AS action_no, if(illegal, NULL, len(list_filter(free_cells, lambda c: c < cell)))::INT AS free_index
FROM played"""

PLANES = f"""{_GAMES_CTE}
SELECT n_rows, n_cols, state_key, count(*) AS n_visits,
       list_transform(string_split(state_key, ''), lambda mark: (mark = '2')::INT) AS x_plane,
       list_transform(string_split(state_key, ''), lambda mark: (mark = '0')::INT) AS o_plane,
       list_transform(string_split(state_key, ''), lambda mark: (mark = '1')::INT) AS free_plane
FROM played GROUP BY n_rows, n_cols, state_key"""

PLAYER_TRANSITIONS = f"""{_GAMES_CTE}
SELECT game_id, move_no, player, state_key, cell AS action_no, next_state_key, reward, done FROM transitions"""

EXACT_STATE_COVERAGE = f"""{_GAMES_CTE}
SELECT run_id, count(DISTINCT game_id) AS n_games, count(*) AS n_moves, count(DISTINCT state_key) AS n_positions
FROM played GROUP BY run_id"""

WIN_RATES = f"""{_GAMES_CTE}
SELECT n_rows, n_cols, n_win, agent_side, strategy, count(*) AS n_games, count(*) FILTER (winner = agent_side) AS wins,
       wins / n_games AS win_share,
       (rank() OVER (PARTITION BY n_rows, n_cols, n_win, agent_side ORDER BY win_share DESC))::INT AS rank_no
FROM games WHERE agent_side != 0 AND ending != 'unfinished' GROUP BY n_rows, n_cols, n_win, agent_side, strategy"""

SIGNED_RATES = f"""{_GAMES_CTE}
SELECT run_id, episode_no, count(*) FILTER (agent_side = 1) AS x_games, avg(score) FILTER (agent_side = 1) AS x_rate,
       count(*) FILTER (agent_side = -1) AS o_games, avg(score) FILTER (agent_side = -1) AS o_rate
FROM (SELECT *, CASE WHEN ending = 'draw' THEN 0 WHEN winner = agent_side THEN 1 ELSE -1 END AS score
      FROM games WHERE agent_side != 0 AND ending IN ('win', 'draw'))
GROUP BY ALL"""

CONVERGED_Q_VALUES = f"""{_GAMES_CTE},
pooled AS (
    SELECT [n_rows, n_cols, n_win, player] AS pool, state_key, cell, reward, if(done, NULL, next_state_key) AS successor
    FROM transitions WHERE reward != -10),
swept(sweep, pool, state_key, cell, n_steps, q) AS (
    SELECT 1, pool, state_key, cell, count(*), avg(reward) FROM pooled GROUP BY pool, state_key, cell
    UNION ALL
    SELECT sweep + 1, t.pool, t.state_key, cell, count(*), avg(reward + coalesce(best, 0))
    FROM pooled t
    LEFT JOIN (SELECT pool, state_key, max(q) AS best FROM swept GROUP BY ALL) v
        ON v.pool = t.pool AND v.state_key = t.successor,
        (SELECT DISTINCT sweep FROM swept WHERE sweep < (SELECT max(turn) FROM played))
    GROUP BY sweep, t.pool, t.state_key, cell)
SELECT pool[1] AS n_rows, pool[2] AS n_cols, pool[3] AS n_win, pool[4] AS player,
       state_key, cell AS action_no, n_steps, q
FROM swept WHERE sweep = (SELECT max(turn) FROM played)"""

DUELING_VALUES = f"""{_GAMES_CTE}
SELECT game_id, move_no, c::INT AS cell, q,
       row_number() OVER (PARTITION BY game_id, move_no ORDER BY score DESC, c) = 1 AS is_best
FROM (SELECT game_id, move_no, unnest(range(len(scores))) AS c, unnest(scores) AS score, unnest(action_values) AS q
      FROM moves WHERE isfinite(net_value))"""

TD_TARGETS = f"""{_GAMES_CTE}
SELECT game_id, move_no, action_values[cell + 1] AS q, reward / 11 + if(done, 0, list_max(next_values)) AS td_target,
       abs(q - td_target) AS abs_error
FROM transitions WHERE cell IS NOT NULL AND action_values IS NOT NULL AND (done OR next_values IS NOT NULL)"""

WINNING_CELLS = f"""
SELECT n_rows, n_cols, n_win, (cell // n_cols)::INT AS row_i, (cell % n_cols)::INT AS col_j, count(*) AS n_games,
       count(*) FILTER (final_key[cell + 1] = if(reward = 1, '2', '0')) AS winner_held,
       count(*) FILTER (final_key[cell + 1] = if(reward = 1, '0', '2')) AS loser_held
FROM (
    SELECT *, unnest(range(n_rows * n_cols)) AS cell
    FROM ({OUTCOMES}) JOIN (SELECT DISTINCT game_id, n_rows, n_cols, n_win FROM board_moves) USING (game_id)
    WHERE ending = 'win')
GROUP BY ALL"""
