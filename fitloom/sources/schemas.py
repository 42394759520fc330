"""Input table schemas. The data directory contains one Parquet file or directory, ``NAME.parquet``, per table.

Jobs pass these schemas on read, which avoids schema inference and is required for streaming sources.
"""

# Feature vectors grouped into datasets; ``response`` is null for vectors yet to be scored. ``vec_id`` is unique.
FEATURE_VECTORS = "vec_id bigint, dataset_id bigint, features array<double>, response double, created_at timestamp"

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

# Order line items; only these columns are read. A part may appear in several lines of the same order.
LINEITEM = "l_orderkey bigint, l_partkey bigint, l_quantity double"

# Half-yearly editions (MM/YYYY) of computer ranking lists. A later row supersedes an earlier one of the same edition.
PERF_SERIES = "list_id bigint, row_no int, edition string, first_gflops double, last_gflops double, total_gflops double"

# Per-batch losses of training runs. A restarted run logs batches again with a higher ``entry_id``.
LOSS_LOG = """
    entry_id bigint, training_id bigint, epoch_no int, phase string, batch_no int, batch_size int, loss float,
    logged_at timestamp"""

# File listing of the photo directories. For face images, ``pixels`` holds the square center crop as 8x8 BGR values.
IMAGE_FILES = "file_path string, byte_size bigint, width int, height int, pixels array<smallint>, modified_at timestamp"

# Photo contents, PNG-encoded regardless of the file extension. ``file_path`` is unique.
PHOTO_FILES = "photo_id bigint, file_path string, content binary"

# Checkpoints of the 'detector' and 'text' networks, with matrices in row-major order. A higher ``model_id`` is newer.
PLATE_WEIGHTS = """
    model_id bigint, network string, hidden_weights array<float>, hidden_bias array<float>,
    output_weights array<float>, output_bias array<float>"""

# Raw lines of the TSV files of face annotations and requested landmarks; line 0 is the header.
LANDMARK_LINES = "line_no bigint, source_file string, line_text string"

# Predicted facial landmarks, in crop coordinates. A higher ``pred_id`` is newer.
LANDMARK_PREDS = """
    pred_id bigint, file_path string, model_name string, points array<struct<x: float, y: float>>,
    predicted_at timestamp"""

# JSON annotations of car photos. A higher ``mark_id`` is newer.
PLATE_MARKS = "mark_id bigint, record_json string"

# Bounding boxes from the plate detector, with the text network's logits for the box crop and the rectified crop.
PLATE_DETECTIONS = """
    det_id bigint, file_path string, x_min float, y_min float, x_max float, y_max float, label_no int,
    score double, corners array<array<int>>, logits_box array<array<float>>, logits_quad array<array<float>>,
    detected_at timestamp"""

# Every card dealt at blackjack tables. Rows with the same ``table_id, hand_no, seq`` are duplicates.
CARD_DRAWS = """
    table_id bigint, hand_no bigint, seq int, strategy string, holder string, cause string, face_up boolean,
    card int, left_before int, dealt_at timestamp"""

# Transitions logged by blackjack reinforcement learning agents. Rows with the same ``step_id`` are duplicates.
AGENT_STEPS = """
    step_id bigint, agent_id bigint, episode_id bigint, rule_set string, n_actions int, alpha double,
    gamma double, epsilon double, phase string, state_key string, action_no int, reward double,
    next_state_key string, done boolean, acted_at timestamp, received_at timestamp"""

# Moves of k-in-a-row games. Rows with the same ``game_id, move_no`` are duplicates.
BOARD_MOVES = """
    game_id bigint, move_no int, run_id bigint, strategy string, episode_no bigint, agent_side int, n_rows int,
    n_cols int, n_win int, player int, row_i int, col_j int, net_value float, net_scores array<float>"""

# Tree search rollouts. Rows with the same ``rollout_id`` are duplicates.
SEARCH_ROLLOUTS = """
    rollout_id bigint, search_id bigint, root_board string, cells array<int>, outcome int, finished_at timestamp"""
