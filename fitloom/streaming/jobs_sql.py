"""DuckDB reference SQL for the streaming jobs, whose final results match the batch queries over the full table."""

from fitloom.plans import (
    agents_sql,
    blackjack_sql,
    plates_sql,
    regression_sql,
    searches_sql,
    training_sql,
)

MEAN_REWARDS = agents_sql.MEAN_REWARDS
LAST_SHOES = blackjack_sql.LATEST_SHOES
DECODED_PHOTOS = plates_sql.DECODED_PHOTOS
PREDICTIONS = regression_sql.PREDICTIONS

NODE_STATISTICS = f"SELECT * EXCLUDE (depth) FROM ({searches_sql.NODE_STATISTICS})"

BEST_EPOCHS = f"SELECT * EXCLUDE (n_epochs) FROM ({training_sql.BEST_EPOCHS}) WHERE best_epoch IS NOT NULL"

BUFFERED_STEPS = f"""
SELECT step_id, agent_id, (max(push_no) OVER (PARTITION BY agent_id) - push_no)::INT AS age,
       state_key, action_no, reward, next_state_key
FROM ({agents_sql.REPLAY_BUFFERS})"""
