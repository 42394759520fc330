"""DuckDB reference queries for the blackjack jobs."""

_HANDS_CTE = """
WITH cards AS (
    SELECT DISTINCT *, coalesce([-1, 0.5, 1, 1, 1.5, 1, 0.5, 0, -0.5, -1][card], 0)::DOUBLE AS weight FROM card_draws),
sides AS (
    SELECT table_id, hand_no, holder, count(*) AS n, count(*) >= 2 AND count(card) = count(*) AS complete,
           bool_or(card = 1) AND sum(card) + 10 <= 21 AS soft, (sum(card) + if(soft, 10, 0))::INT AS total,
           bool_or(cause = 'double') AS doubled, first(card ORDER BY seq) AS first_card,
           first(weight ORDER BY seq) AS first_weight
    FROM cards GROUP BY table_id, hand_no, holder),
settled AS (
    SELECT table_id, hand_no, p.total AS player_total, d.total AS dealer_total, p.soft AS usable_ace,
           p.total > 21 AS is_bust, p.n = 2 AND p.total = 21 AS is_natural, p.doubled OR d.doubled AS doubled,
           CASE WHEN is_bust THEN -1 WHEN d.total > 21 OR d.total < p.total THEN if(is_natural, 1.5, 1)
                WHEN d.total = p.total THEN 0 ELSE -1 END::DOUBLE * if(p.doubled OR d.doubled, 2, 1) AS reward,
           d.first_card AS dealer_card, d.first_weight AS dealer_weight
    FROM sides p JOIN sides d USING (table_id, hand_no)
    WHERE p.holder = 'player' AND d.holder = 'dealer' AND p.complete AND d.complete),
hands AS (
    SELECT table_id, hand_no, count(*) AS n_cards, coalesce(first(strategy ORDER BY seq), 'unknown') AS strategy,
           bool_or(left_before < 15) OR row_number() OVER (PARTITION BY table_id ORDER BY hand_no) = 1 AS starts_shoe,
           if(sum(card) FILTER (holder = 'player') > 21, sum(weight * face_up::INT), sum(weight)) AS counted
    FROM cards GROUP BY table_id, hand_no),
counts AS (
    SELECT *, sum(counted) OVER (PARTITION BY table_id, shoe_no ORDER BY hand_no) AS count_after,
           count_after - counted AS count_before
    FROM (SELECT *, (sum(starts_shoe::INT) OVER (PARTITION BY table_id ORDER BY hand_no))::BIGINT AS shoe_no
          FROM hands))"""

SETTLEMENTS = f"{_HANDS_CTE} SELECT * EXCLUDE (dealer_card, dealer_weight) FROM settled"

STRATEGY_VALUES = f"""{_HANDS_CTE}
SELECT strategy, count(*) AS n_hands, count(*) FILTER (reward > 0) AS wins, count(*) FILTER (reward = 0) AS draws,
       count(*) FILTER (reward < 0) AS losses, avg(reward) AS mean_reward
FROM settled JOIN hands USING (table_id, hand_no) GROUP BY strategy"""

RUNNING_COUNTS = f"{_HANDS_CTE} SELECT table_id, hand_no, shoe_no, count_before, count_after FROM counts"

LATEST_SHOES = f"""{_HANDS_CTE}
SELECT table_id, min(hand_no) AS first_hand, max(hand_no) AS last_hand, sum(n_cards)::BIGINT AS n_cards,
       sum(counted) AS card_count
FROM (FROM counts QUALIFY shoe_no = max(shoe_no) OVER (PARTITION BY table_id)) GROUP BY table_id"""

COUNT_EDGES = f"""{_HANDS_CTE}
SELECT strategy, floor(count_before)::INT AS count_level, count(*) AS n_hands, avg(reward) AS mean_reward
FROM settled JOIN counts USING (table_id, hand_no) GROUP BY ALL"""

DECISIONS = f"""{_HANDS_CTE},
held AS (
    SELECT table_id, hand_no, list(card) OVER w AS held_cards, sum(weight) OVER w AS held_weight,
           lead(cause) OVER w AS next_cause
    FROM cards WHERE holder = 'player' WINDOW w AS (PARTITION BY table_id, hand_no ORDER BY seq)),
decisions AS (
    SELECT *, list_contains(held_cards, 1) AND list_sum(held_cards) <= 11 AS soft,
           len(held_cards) = max(len(held_cards)) OVER (PARTITION BY table_id, hand_no) AS done
    FROM held JOIN settled USING (table_id, hand_no) JOIN counts USING (table_id, hand_no)
    WHERE len(held_cards) >= 2 AND (next_cause IS NOT NULL OR NOT (is_bust OR doubled)))
SELECT table_id, hand_no, (len(held_cards) - 2)::INT AS decision_no,
       (list_sum(held_cards) + if(soft, 10, 0))::INT AS player_total, soft AS usable_ace, dealer_card,
       count_before + dealer_weight + held_weight AS card_count,
       CASE WHEN next_cause IS NULL THEN 0 WHEN next_cause = 'double' THEN 2 ELSE 1 END AS action_no,
       if(done, reward, 0) AS reward, done
FROM decisions"""

COUNTING_STRATEGY = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT [dealer_card, player_total, usable_ace::INT] AS state, floor(card_count)::INT AS count_level, action_no,
           reward, lead(state) OVER (PARTITION BY table_id, hand_no ORDER BY decision_no) AS successor,
           count(*) OVER (PARTITION BY state, action_no) AS pooled_n
    FROM ({DECISIONS})),
trusted AS MATERIALIZED (FROM steps QUALIFY pooled_n >= least(10, max(pooled_n) OVER (PARTITION BY state))),
swept(sweep, state, action_no, q) AS (
    SELECT 1, state, action_no, avg(reward) FROM trusted GROUP BY state, action_no
    UNION ALL
    SELECT sweep + 1, t.state, action_no, avg(reward + coalesce(best, 0))
    FROM trusted t LEFT JOIN (SELECT state, max(q) AS best FROM swept GROUP BY ALL) v ON v.state = t.successor,
         (SELECT DISTINCT sweep FROM swept WHERE sweep < 21)
    GROUP BY sweep, t.state, action_no),
gains AS (
    SELECT t.state, count_level, action_no, reward + coalesce(best, 0) AS gain, if(action_no = 2, 4, 2) AS spread
    FROM steps t LEFT JOIN (SELECT state, max(q) AS best FROM swept WHERE sweep = 21 GROUP BY ALL) v
        ON v.state = t.successor),
usual AS (
    SELECT state, first(action_no ORDER BY round(low, 9) DESC, action_no) AS usual_action
    FROM (SELECT state, action_no, avg(gain) - max(spread) / sqrt(count(*)) AS low FROM gains
          GROUP BY state, action_no HAVING count(*) >= 10)
    GROUP BY state),
bounded AS (
    SELECT *, max(value + doubt) FILTER (action_no = usual_action) OVER (PARTITION BY state, count_level) AS to_beat
    FROM (SELECT state, count_level, action_no, count(*) AS n, avg(gain) AS value, max(spread) / sqrt(n) AS doubt
          FROM gains GROUP BY state, count_level, action_no) LEFT JOIN usual USING (state)),
judged AS (SELECT *, coalesce(n >= 10 AND value - doubt > to_beat, false) AS wins FROM bounded)
SELECT state[1] AS dealer_card, state[2] AS player_total, state[3] = 1 AS usable_ace, count_level,
       coalesce(first(action_no ORDER BY round(value - doubt, 9) DESC, action_no) FILTER (wins), max(usual_action))
           AS best_action,
       CASE WHEN bool_or(wins) THEN 'count' WHEN max(usual_action) IS NULL THEN 'thin' ELSE 'pooled' END AS basis,
       sum(if(action_no = 0, n, 0))::BIGINT AS n_stand, max(value) FILTER (action_no = 0) AS stand_value,
       sum(if(action_no = 1, n, 0))::BIGINT AS n_hit, max(value) FILTER (action_no = 1) AS hit_value,
       sum(if(action_no = 2, n, 0))::BIGINT AS n_double, max(value) FILTER (action_no = 2) AS double_value
FROM judged GROUP BY state, count_level"""
