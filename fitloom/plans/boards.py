"""Jobs over ``board_moves``, the log of k-in-a-row games: outcomes, reports, Q-tables and TD errors.

A board is encoded as a string key in row-major order: 2 for player 1 (X), 0 for player -1 (O) and 1 for a free cell.
A single shuffle collects each game's moves into one row, where the game is replayed with native expressions.
``agent_side`` is constant within a game (0 for self-play), so filters on it are pushed down to the scan.
"""

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite
from fitloom.operators.action_values import (
    EDGE_COLUMNS,
    MAX_TASK_EDGES,
    SLICE_ROWS,
    QLearning,
    solve_by_backward_induction,
)
from fitloom.sources.schemas import BOARD_MOVES
from fitloom.storage import ensure_checkpoint_dir, next_version_path

X_MARK, FREE_MARK, O_MARK = "2", "1", "0"
ILLEGAL_REWARD = -10
# Rewards range from -10 to 1; dividing by that range keeps the targets close to the networks' output range.
REWARD_SCALE = 11
REPLAY_CAPACITY = 10_000
BATCH_SIZE = 256
SEED = 0
BOARD_KEYS = ["n_rows", "n_cols", "n_win"]

_GAME_CONFIG_COLUMNS = ["run_id", "strategy", "episode_no", "agent_side", *BOARD_KEYS]
_PAGE_BITS = 16
# The theta sketch is exact up to 2^14 distinct positions and has a standard error under 1% above that.
_SKETCH_BITS = 14
_SALT_MERGE_FAN_IN = 100


def _cell_index(row: Column, col: Column) -> Column:
    """Return the zero-based, row-major index of a cell, or null if it is out of bounds."""
    n_rows, n_cols = F.col("n_rows"), F.col("n_cols")
    return F.when(
        (F.least(row, col) >= 0) & (row < n_rows) & (col < n_cols), row * n_cols + col
    )


def _free_cells(key: str) -> Column:
    """Return the indices of the free cells of the board in column ``key``, in ascending order."""
    cells = F.sequence(F.lit(0), F.octet_length(key) - 1)
    return F.filter(cells, lambda cell: F.substr(key, cell + 1, F.lit(1)) == FREE_MARK)


def _group_moves_by_game(moves: DataFrame, extra_cols: tuple[str, ...]) -> DataFrame:
    """Aggregate the move log into one row per game.

    Each row has the config columns of the game's first move, the distinct move count ``n_logged``, and the sorted
    ``moves`` array, truncated to the number of cells on the board.

    A game cannot have more moves than cells, but a corrupt log can. To bound the size of the collected array, move
    numbers are bucketed into pages of 65,536, and every page except the first is truncated to the cell count before
    aggregation. The dropped moves cannot affect the game and only contribute to ``n_logged``. For valid logs, Parquet
    statistics show that all moves are on the first page, so this branch reads no data.
    """
    move_cols = ["move_no", "player", "row_i", "col_j", *extra_cols]
    moves = moves.select("game_id", *_GAME_CONFIG_COLUMNS, *move_cols)
    n_cells = F.col("n_rows") * F.col("n_cols")
    on_first_page = F.col("move_no").between(0, (1 << _PAGE_BITS) - 1)
    page_window = Window.partitionBy("game_id", F.shiftright("move_no", _PAGE_BITS))
    n_excess = F.greatest(F.count("*").over(page_window) - n_cells, F.lit(0))
    overflow_moves = (
        moves.filter(~on_first_page)
        .dropDuplicates(["game_id", "move_no"])
        .withColumn("place", F.row_number().over(page_window.orderBy("move_no")))
        .withColumn("n_cut", F.when(F.col("place") == 1, n_excess).otherwise(0))
        .filter(F.col("place") <= n_cells)
        .drop("place")
    )
    return (
        moves.filter(on_first_page)
        .withColumn("n_cut", F.lit(0))
        .unionByName(overflow_moves)
        .groupBy("game_id")
        .agg(
            *(F.min_by(name, "move_no").alias(name) for name in _GAME_CONFIG_COLUMNS),
            F.collect_set(F.struct(*move_cols)).alias("logged"),
            F.sum("n_cut").alias("n_cut"),
        )
        .select(
            "game_id",
            *_GAME_CONFIG_COLUMNS,
            (F.array_size("logged") + F.col("n_cut")).alias("n_logged"),
            F.slice(F.sort_array("logged"), 1, n_cells).alias("moves"),
        )
    )


def replay_games(moves: DataFrame, *extra_cols: str) -> DataFrame:
    """Replay every game from an empty board. ``extra_cols`` lists additional columns to keep with each move.

    A game ends on a line of ``n_win`` marks, a full board, or an illegal move (a null, out-of-bounds or occupied cell).
    Returns one row per game with its ``ending`` (win, draw, illegal or unfinished), the ``winner``, the number of moves
    up to the end of the game (``n_played``), and the arrays ``moves``, ``cells`` and ``boards``. The first element of
    ``boards`` is the empty board.

    Each string in ``boards`` has a '/' after every row so that a line cannot wrap around an edge. A winning line can
    then be matched by a regex as one mark repeated at a fixed stride: along a row, a column or either diagonal.
    """
    n_rows, n_cols, n_win = map(F.col, BOARD_KEYS)
    cells = F.transform("moves", lambda move: _cell_index(move["row_i"], move["col_j"]))
    is_illegal = F.transform(
        "cells",
        lambda cell, turn: cell.isNull() | (F.array_position("cells", cell) <= turn),
    )
    n_legal = F.array_position(F.array_append(is_illegal, True), True).cast("int") - 1

    def apply_move(history: Column, move: Column) -> Column:
        pos = move["row_i"] * (n_cols + 1) + move["col_j"] + 1
        return F.array_append(
            history,
            F.overlay(
                F.element_at(history, -1), (move["player"] + 1).cast("string"), pos
            ),
        )

    empty_board = F.repeat(
        F.concat(F.repeat(F.lit(FREE_MARK), n_cols), F.lit("/")), n_rows
    )
    boards = F.aggregate(F.slice("moves", 1, n_legal), F.array(empty_board), apply_move)

    quantifier = F.concat(F.lit("{"), (n_win - 1).cast("string"), F.lit("}"))
    gaps = n_cols, n_cols + 1, n_cols - 1
    gap_patterns = [
        F.concat(F.lit("(?:.{"), gap.cast("string"), F.lit(r"}\1)"), quantifier)
        for gap in gaps
    ]
    win_regex = F.concat(
        F.lit(rf"([{O_MARK}{X_MARK}])(?:\1"),
        F.concat_ws("|", quantifier, *gap_patterns),
        F.lit(")"),
    )

    def has_no_winner(board: Column) -> Column:
        return F.regexp_count(board, F.col("line")) == 0

    # A winning line persists once formed and is nearly always completed by the last move, so checking the last two
    # boards resolves most games.
    n_boards = F.array_size("boards")
    n_moves = F.array_size("moves")
    won_after = (
        F.when(has_no_winner(F.element_at("boards", -1)), None)
        .when(has_no_winner(F.element_at("boards", -2)), n_boards - 1)
        .otherwise(F.array_size(F.filter("boards", has_no_winner)))
    )
    ending = (
        F.when(F.col("won_after").isNotNull(), "win")
        .when(n_boards > n_rows * n_cols, "draw")
        .when(n_boards <= n_moves, "illegal")
        .otherwise("unfinished")
    )
    # Exploding a single-element array stops the optimiser from inlining an expensive expression at every reference.
    return (
        _group_moves_by_game(moves, extra_cols)
        .withColumn("cells", F.explode(F.array(cells)))
        .select(
            "*",
            F.inline(
                F.array(F.struct(boards.alias("boards"), win_regex.alias("line")))
            ),
        )
        .withColumn("won_after", F.explode(F.array(won_after)))
        .withColumns(
            {
                "ending": ending,
                "winner": F.get("moves", F.col("won_after") - 1)["player"],
                "n_played": F.coalesce("won_after", F.least(n_boards, n_moves)),
                "final_key": F.replace(
                    F.get("boards", F.coalesce("won_after", n_boards - 1)), F.lit("/")
                ),
            }
        )
        .drop("line", "won_after")
    )


def explode_moves(games: DataFrame) -> DataFrame:
    """Explode games into one row per played move, with its zero-based ``turn`` and the prior board as ``state_key``."""
    return games.select(
        "*", F.posexplode(F.slice("moves", 1, F.col("n_played"))).alias("turn", "move")
    ).withColumns(
        {
            "move_no": F.col("move.move_no"),
            "player": F.col("move.player"),
            "state_key": F.replace(F.get("boards", F.col("turn")), F.lit("/")),
            "action_no": F.get("cells", F.col("turn")),
        }
    )


def build_player_transitions(games: DataFrame) -> DataFrame:
    """Pair each move with the board at the same player's ``next_move``, or with the final board and terminal reward.

    A player's last move is included only if its outcome is known: the game was won or drawn, or the move was illegal.
    """
    turn = F.col("turn")
    next_turn = F.col("next_turn")
    ending = F.col("ending")
    player = F.col("player")
    later_players = F.slice("moves.player", turn + 2, F.col("n_played") - turn - 1)
    turns_to_next = F.nullif(F.array_position(later_players, player), F.lit(0)).cast(
        "int"
    )
    reward = (
        F.when(next_turn.isNotNull() | (ending == "draw"), 0)
        .when(ending == "win", F.col("winner") * player)
        .when((ending == "illegal") & (turn == F.col("n_played") - 1), ILLEGAL_REWARD)
    )
    return (
        explode_moves(games)
        .withColumn("next_turn", F.explode(F.array(turn + turns_to_next)))
        .withColumns(
            {
                "next_state_key": F.coalesce(
                    F.replace(F.get("boards", next_turn), F.lit("/")), "final_key"
                ),
                "reward": reward,
                "done": next_turn.isNull(),
                "next_move": F.get("moves", next_turn),
            }
        )
        .filter(F.col("reward").isNotNull())
    )


def board_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how and when each game ended, its reward from player 1's perspective, and its final board."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    ending, winner = F.col("ending"), F.col("winner")
    reward = (
        F.when(ending == "win", winner)
        .when(ending == "draw", 0)
        .when(ending == "illegal", ILLEGAL_REWARD)
    )
    return games.select(
        "game_id",
        "ending",
        F.when(
            ending != "unfinished", F.get("moves", F.col("n_played") - 1)["move_no"]
        ).alias("end_move"),
        reward.alias("reward"),
        (F.col("n_logged") - F.col("n_played")).cast("int").alias("n_ignored"),
        "final_key",
    )


def board_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position before each move, its free cells, and the move's index among them (null if illegal)."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    free_index = (
        F.nullif(F.array_position("free_cells", F.col("action_no")), F.lit(0)).cast(
            "int"
        )
        - 1
    )
    return (
        explode_moves(games)
        .withColumn("free_cells", F.explode(F.array(_free_cells("state_key"))))
        .select(
            "game_id",
            "move_no",
            "state_key",
            "free_cells",
            "action_no",
            free_index.alias("free_index"),
        )
    )


def board_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct position with its visit count, encoded as three one-hot planes for network input."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    planes = {
        name: F.split(
            F.translate("state_key", X_MARK + O_MARK + FREE_MARK, bits), ""
        ).cast("array<int>")
        for name, bits in (
            ("x_plane", "100"),
            ("o_plane", "010"),
            ("free_plane", "001"),
        )
    }
    positions = (
        explode_moves(games)
        .groupBy("n_rows", "n_cols", "state_key")
        .agg(F.count("*").alias("n_visits"))
    )
    return positions.withColumns(planes)


def board_own_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between each player's consecutive turns, with rewards from that player's perspective."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    return build_player_transitions(games).select(
        "game_id",
        "move_no",
        "player",
        "state_key",
        "action_no",
        "next_state_key",
        "reward",
        "done",
    )


def board_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct positions visited per run, which determines the size of its Q-table.

    Game and move counts are exact. The position count uses a theta sketch and is independent of row order.
    """
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    moves_by_run = explode_moves(games).groupBy("run_id")
    return moves_by_run.agg(
        F.count_if(F.col("turn") == 0).alias("n_games"),
        F.count("*").alias("n_moves"),
        F.theta_sketch_estimate(F.theta_sketch_agg("state_key", _SKETCH_BITS)).alias(
            "n_positions"
        ),
    )


def board_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank strategies by win rate in finished games against a random player, per board configuration and side."""
    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    rank_window = Window.partitionBy(*BOARD_KEYS, "agent_side").orderBy(
        F.desc("win_share")
    )
    return (
        replay_games(moves.filter(F.col("agent_side") != 0))
        .filter(F.col("ending") != "unfinished")
        .groupBy(*BOARD_KEYS, "agent_side", "strategy")
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(F.col("winner") == F.col("agent_side")).alias("wins"),
        )
        .withColumn("win_share", F.col("wins") / F.col("n_games"))
        .withColumn("rank_no", F.rank().over(rank_window))
    )


def board_signed_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve: wins minus losses per won or drawn test game, by training checkpoint and side."""
    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    side = F.col("agent_side")
    score = F.coalesce("winner", F.lit(0)) * side
    return (
        replay_games(moves.filter(side != 0))
        .filter(F.col("ending").isin("win", "draw"))
        .groupBy("run_id", "episode_no")
        .agg(
            F.count_if(side == 1).alias("x_games"),
            F.avg(F.when(side == 1, score)).alias("x_rate"),
            F.count_if(side == -1).alias("o_games"),
            F.avg(F.when(side == -1, score)).alias("o_rate"),
        )
    )


def board_winning_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the winner and the loser occupied each cell at the end of a won game, per board configuration."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    cell = F.col("cell")
    n_cols = F.col("n_cols")
    owner = F.col("mark").cast("int") - 1
    return (
        games.filter(F.col("ending") == "win")
        .select(
            *BOARD_KEYS,
            "winner",
            F.posexplode(F.split("final_key", "")).alias("cell", "mark"),
        )
        .groupBy(
            *BOARD_KEYS,
            (cell / n_cols).cast("int").alias("row_i"),
            (cell % n_cols).alias("col_j"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(owner == F.col("winner")).alias("winner_held"),
            F.count_if(owner == -F.col("winner")).alias("loser_held"),
        )
    )


def board_q_learning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = 0.01,
    gamma: float = 1.0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Learn and write both players' Q-tables from each run's self-play games.

    The Q-value of a winning move is set directly to 1, regardless of the learning rate.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/self-play-{uuid4().hex}"
    )
    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    group_keys = ["run_id", "player"]
    sort_keys = ["game_id", "move_no"]
    n_free_next = F.length("next_state_key") - F.length(
        F.replace("next_state_key", F.lit(FREE_MARK))
    )
    steps = (
        build_player_transitions(replay_games(moves.filter(F.col("agent_side") == 0)))
        .filter(F.col("reward") != ILLEGAL_REWARD)
        .withColumn("next_state_key", F.when(~F.col("done"), F.col("next_state_key")))
        .withColumn("next_actions", n_free_next)
        .select(*group_keys, *sort_keys, *EDGE_COLUMNS, F.col("reward").cast("double"))
        .withColumn("overwrite", F.col("reward") == 1)
        .checkpoint()
    )
    q_tables = (
        QLearning(group_keys, sort_keys, [alpha], [gamma], slice_rows)
        .replay(steps)
        .withColumn("q", F.col("q")[0])
    )
    q_tables.write.parquet(f"{run_dir}/q_tables")
    return spark.read.schema(q_tables.schema).parquet(f"{run_dir}/q_tables")


def board_policy_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Look up the greedy action of the self-play Q-tables for each of the agent's moves in the test games.

    Untried free cells default to a Q-value of 0, and ties go to the lowest cell index. For an unseen position, a free
    cell is selected by hashing the seed, game ID and move number, so the choice is deterministic.
    """
    join_keys = ["run_id", "player", "state_key"]

    def cell_cost(cell: Column) -> Column:
        return F.struct(
            (0.0 - F.coalesce(F.try_element_at("q", cell), F.lit(0.0))).alias("cost"),
            cell.alias("cell"),
        )

    policy = (
        board_q_learning(spark, data_dir, out_dir)
        .groupBy(*join_keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("action_no", "q"))).alias("q"))
        .select(
            *join_keys,
            F.array_min(F.transform(_free_cells("state_key"), cell_cost))["cell"].alias(
                "greedy_cell"
            ),
        )
    )

    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    test_moves = explode_moves(replay_games(moves.filter(F.col("agent_side") != 0)))
    n_free = F.length("state_key") - F.length(F.replace("state_key", F.lit(FREE_MARK)))
    random_index = F.pmod(
        F.xxhash64(F.lit(f"cell:{seed}"), "game_id", "move_no"), n_free
    ).cast("int")
    # Repartition the policy because Spark cannot split a skewed join if one side is already partitioned by the join key.
    return (
        test_moves.filter(F.col("player") == F.col("agent_side"))
        .join(policy.repartition(F.xxhash64(*join_keys)), join_keys, "left")
        .select(
            "game_id",
            "move_no",
            F.col("action_no").alias("played_cell"),
            F.col("greedy_cell").isNotNull().alias("seen"),
            "greedy_cell",
            F.coalesce(
                "greedy_cell", F.get(_free_cells("state_key"), random_index)
            ).alias("chosen_cell"),
        )
    )


def board_value_iteration(
    spark: SparkSession, data_dir: str, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each player's converged Q-values by backward induction over all games of a board configuration."""
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    group_keys = [*BOARD_KEYS, "player"]
    edges = (
        build_player_transitions(games)
        .filter(F.col("reward") != ILLEGAL_REWARD)
        .withColumns(
            {
                "next_state_key": F.when(~F.col("done"), F.col("next_state_key")),
                "next_actions": F.lit(0),
            }
        )
        .groupBy(*group_keys, *EDGE_COLUMNS)
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("reward").cast("double").alias("reward_sum"),
        )
    )
    # Each transition adds exactly one of the player's marks, so the mark count is the depth of a position.
    player_mark = (F.col("player") + 1).cast("string")
    depth = F.length("state_key") - F.length(F.replace("state_key", player_mark))
    q_values = solve_by_backward_induction(
        edges, group_keys, 1.0, depth, max_task_edges
    )
    return q_values.select(*group_keys, "state_key", "action_no", "n_steps", "q")


def dueling_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine a dueling network's outputs into Q-values and flag the greedy action.

    A cell's Q-value is the state value plus the cell's advantage minus the mean advantage (Wang et al., ICML 2016).
    """
    n_cells = F.col("n_rows") * F.col("n_cols")
    mean_score = F.aggregate(
        "net_scores", F.lit(0.0), lambda acc, score: acc + score
    ) / F.array_size("net_scores")
    return (
        spark.read.schema(BOARD_MOVES)
        .parquet(f"{data_dir}/board_moves.parquet")
        .filter(
            (F.abs("net_value") < math.inf) & all_finite(F.col("net_scores"), n_cells)
        )
        .select("game_id", "move_no", "net_value", "net_scores")
        .dropDuplicates(["game_id", "move_no"])
        .withColumn("offset", F.col("net_value") - mean_score)
        .withColumn(
            "best_cell", F.array_position("net_scores", F.array_max("net_scores")) - 1
        )
        .select("*", F.posexplode_outer("net_scores").alias("cell", "advantage"))
        .select(
            "game_id",
            "move_no",
            "cell",
            (F.col("advantage") + F.col("offset")).alias("q"),
            (F.col("cell") == F.col("best_cell")).alias("is_best"),
        )
    )


def _compute_td_errors(
    moves: DataFrame, gamma: float, reward_scale: float
) -> DataFrame:
    """Compute ``q``, ``td_target`` and ``abs_error`` for each transition played by a network.

    Each move's scores are reduced to the chosen action's Q-value and the maximum Q-value before grouping by game.
    """
    n_cells = F.col("n_rows") * F.col("n_cols")
    mean_score = (
        F.aggregate("net_scores", F.lit(0.0), lambda acc, score: acc + score) / n_cells
    )
    dueling_offset = F.when(
        F.abs("net_value") < math.inf, F.col("net_value") - mean_score
    ).otherwise(0.0)
    scored = moves.withColumn(
        "offset", F.when(all_finite(F.col("net_scores"), n_cells), dueling_offset)
    ).withColumns(
        {
            "own_value": F.get(
                "net_scores", _cell_index(F.col("row_i"), F.col("col_j"))
            )
            + F.col("offset"),
            "best_value": F.array_max("net_scores") + F.col("offset"),
        }
    )
    discounted_next_q = F.when(F.col("done"), 0.0).otherwise(
        gamma * F.col("next_move.best_value")
    )
    return (
        build_player_transitions(replay_games(scored, "own_value", "best_value"))
        .withColumns(
            {
                "q": F.col("move.own_value"),
                "td_target": F.col("reward") / reward_scale + discounted_next_q,
            }
        )
        .withColumn("abs_error", F.abs(F.col("q") - F.col("td_target")))
        .filter(F.col("abs_error").isNotNull())
        .select("run_id", "player", "game_id", "move_no", "q", "td_target", "abs_error")
    )


def td_targets(
    spark: SparkSession,
    data_dir: str,
    gamma: float = 1.0,
    reward_scale: float = REWARD_SCALE,
) -> DataFrame:
    """Return the temporal-difference target and error for each transition played by a network."""
    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    return _compute_td_errors(moves, gamma, reward_scale).drop("run_id", "player")


def td_minibatch_loss(
    spark: SparkSession,
    data_dir: str,
    capacity: int = REPLAY_CAPACITY,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    gamma: float = 1.0,
    reward_scale: float = REWARD_SCALE,
) -> DataFrame:
    """Build each network player's replay buffer from self-play, sample a minibatch and compute the mean absolute error.

    The buffer holds a player's latest ``capacity`` transitions. These are also among the latest within their salt
    bucket, so long histories are first trimmed per bucket, in stages with progressively fewer buckets. The batch is
    null if the buffer has fewer than ``batch_size`` transitions.
    """
    moves = spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    td_errors = _compute_td_errors(
        moves.filter(F.col("agent_side") == 0), gamma, reward_scale
    )
    buffer = td_errors.withColumn(
        "draw", F.xxhash64(F.lit(f"minibatch:{seed}"), "game_id", "move_no")
    )

    salts = []
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while n_salts > 1:
        salts.append([F.pmod("draw", n_salts)])
        n_salts //= _SALT_MERGE_FAN_IN
    for salt in [*salts, []]:
        recency_window = Window.partitionBy("run_id", "player", *salt).orderBy(
            F.desc("game_id"), F.desc("move_no")
        )
        buffer = buffer.withColumn(
            "recency", F.row_number().over(recency_window)
        ).filter(F.col("recency") <= capacity)

    shuffled = F.sort_array(
        F.collect_list(
            F.struct("draw", F.struct("game_id", "move_no").alias("move"), "abs_error")
        )
    )
    batch_error_sum = F.aggregate(
        "drawn.abs_error", F.lit(0.0), lambda acc, error: acc + error
    )
    return (
        buffer.groupBy("run_id", "player")
        .agg(
            F.count("*").cast("int").alias("memory_size"),
            F.avg("abs_error").alias("memory_mae"),
            F.when(F.count("*") >= batch_size, F.slice(shuffled, 1, batch_size)).alias(
                "drawn"
            ),
        )
        .withColumns(
            {
                "batch": F.sort_array("drawn.move"),
                "batch_mae": batch_error_sum / batch_size,
            }
        )
        .drop("drawn")
    )
