"""DuckDB reference queries for the agent jobs that involve neither sequential updates nor randomness."""

_STEPS_CTE = """
WITH RECURSIVE steps AS (SELECT DISTINCT * FROM agent_steps),
episodes AS (FROM steps WHERE done AND isfinite(reward))"""

THRESHOLD_AGREEMENT = rf"""{_STEPS_CTE}
SELECT agent_id, phase, count(*) AS n_steps, count(*) FILTER (total > 18) AS rule_stands,
       count(*) FILTER (action_no = if(total > 18, 0, 1)) AS n_agree, n_agree / n_steps AS agree_share
FROM (SELECT *, try_cast(split_part(state_key, '|', 1) AS INT) AS total
      FROM steps WHERE regexp_matches(state_key, '^\d\d?\|'))
GROUP BY agent_id, phase"""

MEAN_REWARDS = f"""{_STEPS_CTE}
SELECT agent_id, phase, count(*) AS n_episodes, avg(reward) AS mean_reward FROM episodes GROUP BY ALL"""

REWARD_CURVES = f"""{_STEPS_CTE}
SELECT agent_id, phase, row_number() OVER w - 1 AS episode_index, avg(reward) OVER w AS mean_reward,
       lead(step_id) OVER w IS NULL AS is_last
FROM episodes WINDOW w AS (PARTITION BY agent_id, phase ORDER BY acted_at, step_id)
QUALIFY is_last OR (episode_index > 0 AND episode_index % 500 = 0)"""

GRID_RESULTS = f"""{_STEPS_CTE},
grid AS (
    SELECT (row_number() OVER (ORDER BY gamma, alpha, epsilon) - 1)::INT AS config_no, *
    FROM unnest([0.1, 0.3, 0.5, 0.7, 0.9, 1]::DOUBLE[]) g(gamma),
         unnest([1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1]) a(alpha),
         unnest([0, 0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 1]::DOUBLE[]) e(epsilon)),
results AS (
    SELECT rule_set, config_no, gamma, alpha, epsilon, count(reward) AS n_episodes, avg(reward) AS mean_reward
    FROM (FROM grid, (SELECT DISTINCT rule_set FROM steps))
    LEFT JOIN (FROM episodes WHERE phase = 'test') USING (rule_set, gamma, alpha, epsilon) GROUP BY ALL)
SELECT *, n_episodes > 0
          AND row_number() OVER (PARTITION BY rule_set ORDER BY mean_reward DESC, config_no) = 1 AS is_best
FROM results"""

REPLAY_BUFFERS = f"""{_STEPS_CTE}
SELECT step_id, agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY acted_at, step_id) - 1 AS push_no,
       (push_no % 10000)::INT AS slot, state_key, action_no, reward, next_state_key
FROM steps WHERE phase = 'train' QUALIFY push_no >= count(*) OVER (PARTITION BY agent_id) - 10000"""

SWEPT_VALUES = f"""{_STEPS_CTE},
training AS (FROM steps WHERE phase = 'train' AND isfinite(reward)),
swept(sweep, agent_id, state_key, action_no, q, n_steps) AS (
    SELECT 1, agent_id, state_key, action_no, avg(reward), count(*)
    FROM training GROUP BY agent_id, state_key, action_no
    UNION ALL
    SELECT sweep + 1, t.agent_id, t.state_key, action_no,
           avg(reward + 0.9 * CASE WHEN done OR best IS NULL THEN 0
                                   WHEN tried < n_actions THEN greatest(best, 0) ELSE best END),
           count(*)
    FROM training t
    LEFT JOIN (SELECT agent_id, state_key, max(q) AS best, count(*) AS tried FROM swept GROUP BY ALL) v
        ON v.agent_id = t.agent_id AND v.state_key = t.next_state_key,
        (SELECT DISTINCT sweep FROM swept WHERE sweep < 12)
    GROUP BY sweep, t.agent_id, t.state_key, action_no)
SELECT * EXCLUDE (sweep) FROM swept WHERE sweep = 12"""

GREEDY_POLICIES = f"""{_STEPS_CTE},
visits AS (
    SELECT *, sum(if(isfinite(reward), reward, 0)) OVER (PARTITION BY agent_id, episode_id) AS episode_return
    FROM steps QUALIFY phase = 'train'),
action_values AS (
    SELECT agent_id, state_key, action::INT AS best_action,
           coalesce(sum(episode_return) FILTER (action_no = action) / count(*) FILTER (action_no = action), 0)
               AS best_value,
           count(*) AS n_visits
    FROM visits JOIN range(3) t(action) ON action < n_actions GROUP BY ALL)
FROM action_values
QUALIFY row_number() OVER (PARTITION BY agent_id, state_key ORDER BY best_value DESC, best_action) = 1"""
