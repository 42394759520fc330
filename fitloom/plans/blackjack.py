"""Blackjack jobs over ``card_draws``, the log of every card dealt: settled hands, card counts and decisions.

Card values range from 1 (ace) to 10. Tables are independent, so all steps of a job share one shuffle by ``table_id``.
Only hot tables, which are too large for a single task, are partitioned by hand and counted in blocks.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.operators.action_values import EDGE_COLUMNS, run_value_iteration
from fitloom.operators.ordering import with_segmented_sum, with_running_sums
from fitloom.operators.skew import apply_per_key
from fitloom.sources.schemas import CARD_DRAWS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

STAND, HIT, DOUBLE = 0, 1, 2
BEST_TOTAL = 21
NATURAL_PAYOUT = 1.5
# A hand that would begin with fewer cards left than this is dealt from a fresh deck.
RESHUFFLE_BELOW = 15
# Counting weights of the cards 1 to 10 (the "halves" system).
CARD_WEIGHTS = [-1.0, 0.5, 1.0, 1.0, 1.5, 1.0, 0.5, 0.0, -0.5, -1.0]

# Minimum sample size for recommending an action, and the standard errors subtracted for its lower confidence bound.
MIN_DECISIONS, STANDARD_ERRORS = 10, 2.0

HAND_KEYS = ["table_id", "hand_no"]


def card_count_weight(card: str) -> Column:
    """Return the counting weight of the card in the named column, or 0 if the card is null."""
    return F.coalesce(F.try_element_at(F.lit(CARD_WEIGHTS), card), F.lit(0.0))


def _hand_total_and_usable_ace(
    card_sum: Column, has_ace: Column
) -> tuple[Column, Column]:
    """Return the hand total and whether it has a usable ace, one that counts as 11 without busting."""
    usable_ace = has_ace & (card_sum + 10 <= BEST_TOTAL)
    return F.when(usable_ace, card_sum + 10).otherwise(card_sum).cast("int"), usable_ace


def _hand_window() -> WindowSpec:
    """Return a window over each hand's cards in deal order. The deck bounds its size, even for hot tables."""
    return Window.partitionBy(*HAND_KEYS).orderBy("seq")


def _apply_per_table(
    draws: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Run ``transform`` via ``apply_per_key``, first encoding holder and cause as booleans to reduce shuffle size."""
    flagged = draws.withColumns(
        {
            "is_player": F.col("holder") == "player",
            "is_double": F.col("cause") == "double",
        }
    )
    cards = flagged.select(
        *HAND_KEYS,
        "seq",
        "strategy",
        "face_up",
        "card",
        "left_before",
        "is_player",
        "is_double",
    )
    return apply_per_key(cards, "table_id", transform)


def _deduplicate_cards(draws: DataFrame, by_sorting: bool = False) -> DataFrame:
    """Deduplicate dealt cards and add their counting ``weight``.

    By default, an aggregation drops duplicates before any shuffle. For rows that are already shuffled and need sorting
    anyway, ``by_sorting`` uses a window instead, which avoids the aggregation's hash tables.
    """
    if by_sorting:
        is_duplicate = F.row_number().over(_hand_window()) > F.rank().over(
            _hand_window()
        )
        cards = (
            draws.withColumn("is_copy", is_duplicate)
            .filter(~F.col("is_copy"))
            .drop("is_copy")
        )
    else:
        cards = draws.dropDuplicates([*HAND_KEYS, "seq"])
    return cards.withColumn("weight", card_count_weight("card"))


def _settle_hands(cards: DataFrame, per_card: bool = False) -> DataFrame:
    """Aggregate deduplicated cards into one row per hand, with both totals, the reward and the change in count.

    A hand is complete (``is_whole``) if both sides hold at least two cards and none is null; otherwise its reward is
    null. A player bust loses even if the dealer busts too. Face-down cards are counted when revealed, which never
    happens after a player bust. With ``per_card``, return one row per card with the hand-level columns added.
    """
    card = F.col("card")
    is_player = F.col("is_player")
    aggregates = {
        "strategy": F.min_by("strategy", "seq"),
        "dealer_card": F.min_by(card, F.when(~is_player, F.col("seq"))),
        "all_read": F.bool_and(card.isNotNull()),
        "doubled": F.bool_or("is_double"),
        "fresh_deck": F.bool_or(F.col("left_before") < RESHUFFLE_BELOW),
        "face_up_weight": F.sum(
            F.when(F.col("face_up"), F.col("weight")).otherwise(0.0)
        ),
        "full_weight": F.sum("weight"),
    }
    for side, is_side in (("player", is_player), ("dealer", ~is_player)):
        aggregates |= {
            f"{side}_cards": F.count_if(is_side),
            f"{side}_sum": F.sum(F.when(is_side & card.isNotNull(), card).otherwise(0)),
            f"{side}_ace": F.bool_or(is_side & card.eqNullSafe(1)),
        }
    if per_card:
        full_window = _hand_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        hands = cards.withColumns(
            {
                name: aggregate.over(full_window)
                for name, aggregate in aggregates.items()
            }
        )
    else:
        hands = cards.groupBy(*HAND_KEYS).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    player_total, usable_ace = _hand_total_and_usable_ace(
        F.col("player_sum"), F.col("player_ace")
    )
    dealer_total, _ = _hand_total_and_usable_ace(
        F.col("dealer_sum"), F.col("dealer_ace")
    )
    scored = hands.withColumns(
        {
            "strategy": F.coalesce("strategy", F.lit("unknown")),
            "player_total": player_total,
            "dealer_total": dealer_total,
            "usable_ace": usable_ace,
            "is_bust": F.col("player_sum") > BEST_TOTAL,
            "is_natural": (F.col("player_cards") == 2) & (player_total == BEST_TOTAL),
            "is_whole": F.col("all_read")
            & (F.least("player_cards", "dealer_cards") >= 2),
        }
    )

    player = F.col("player_total")
    dealer = F.col("dealer_total")
    is_bust = F.col("is_bust")
    payout = (
        F.when(is_bust, -1.0)
        .when(
            (dealer > BEST_TOTAL) | (dealer < player),
            F.when(F.col("is_natural"), NATURAL_PAYOUT).otherwise(1.0),
        )
        .when(dealer == player, 0.0)
        .otherwise(-1.0)
    )
    stake = F.when(F.col("doubled"), 2).otherwise(1)
    return scored.withColumns(
        {
            "reward": F.when(F.col("is_whole"), payout * stake),
            "counted_weight": F.when(is_bust, F.col("face_up_weight")).otherwise(
                F.col("full_weight")
            ),
        }
    )


def _with_running_count(
    hands: DataFrame, kept: list[str], hot: bool, within: Sequence[str] = ()
) -> DataFrame:
    """Return each hand's ``shoe_no`` and the running count before and after it, passing through the ``kept`` columns.

    A hand may span several rows ordered by ``within``, provided only the first carries ``fresh_deck`` and only the
    last carries ``counted_weight``. All of its rows then share the same ``count_before``.
    """
    order_by = ["hand_no", *within]
    projected = hands.select(
        "table_id", *order_by, "counted_weight", "fresh_deck", *kept
    )
    return with_segmented_sum(
        projected, ["table_id"], order_by, "counted_weight", F.col("fresh_deck"), hot
    ).select(
        *HAND_KEYS,
        F.col("segment_no").alias("shoe_no"),
        (F.col("segment_sum") - F.col("counted_weight")).alias("count_before"),
        F.col("segment_sum").alias("count_after"),
        *kept,
    )


def _extract_player_decisions(draws: DataFrame, hot: bool) -> DataFrame:
    """Return one row per player decision in complete hands, with the hand state, card count, action and reward.

    Each card after the player's second implies a decision to hit or double on the preceding cards. The last card also
    implies a decision to stand, unless the hand ended in a bust or a double. The ``next_`` columns hold the hand state
    and card count after the action.

    Hands are settled and counted on card-level rows, so the cards are read and shuffled once, without a join.
    """
    cards = (
        _deduplicate_cards(draws).repartition(*HAND_KEYS)
        if hot
        else _deduplicate_cards(draws, by_sorting=True)
    )
    # An incomplete hand has no decisions, but keep one row for it because it still affects the running count.
    is_needed = F.when(F.col("is_whole"), F.col("is_player")).otherwise(
        F.row_number().over(_hand_window()) == 1
    )
    needed_cards = (
        _settle_hands(cards, per_card=True)
        .withColumn("is_needed", is_needed)
        .filter("is_needed")
    )

    card = F.col("card")
    weight = card_count_weight("card")
    is_ace = (F.col("card") == 1).cast("int")
    increments = {
        "n_cards": F.lit(1),
        "card_sum": card,
        "n_aces": is_ace,
        "weight_sum": weight,
    }
    n_cards, card_sum, n_aces, weight_sum = map(F.col, increments)
    is_last = n_cards == F.col("n_cards_total")
    hand_states = (
        with_running_sums(needed_cards, HAND_KEYS, ["seq"], increments, hot=False)
        .filter((n_cards >= 2) | is_last)
        .withColumns(
            {
                "is_last": is_last,
                "n_decisions": F.col("player_cards")
                - F.when(F.col("is_bust") | F.col("doubled"), 2).otherwise(1),
                "fresh_deck": F.col("fresh_deck") & (n_cards <= 2),
                "counted_weight": F.when(is_last, F.col("counted_weight")).otherwise(
                    0.0
                ),
            }
        )
    )
    extra_cols = [
        "card",
        "is_double",
        "is_last",
        *increments,
        "reward",
        "dealer_card",
        "n_decisions",
    ]
    counted = _with_running_count(hand_states, extra_cols, hot, within=["seq"]).dropna(
        subset=[*HAND_KEYS, "reward"]
    )

    draw_decision = F.struct(
        (n_cards - 3).alias("decision_no"),
        (card_sum - card).alias("held_sum"),
        (n_aces > is_ace).alias("held_ace"),
        (weight_sum - weight).alias("held_weight"),
        F.when(F.col("is_double"), DOUBLE).otherwise(HIT).alias("action_no"),
    )
    stand_decision = F.struct(
        F.when(F.col("is_last"), n_cards - 2).alias("decision_no"),
        card_sum.alias("held_sum"),
        (n_aces > 0).alias("held_ace"),
        weight_sum.alias("held_weight"),
        F.lit(STAND).alias("action_no"),
    )

    total, usable_ace = _hand_total_and_usable_ace(F.col("held_sum"), F.col("held_ace"))
    next_total, next_usable_ace = _hand_total_and_usable_ace(card_sum, n_aces > 0)
    count_before_player = F.col("count_before") + card_count_weight("dealer_card")
    done = F.col("decision_no") == F.col("n_decisions") - 1
    return (
        counted.select("*", F.inline(F.array(draw_decision, stand_decision)))
        .filter(F.col("decision_no").between(0, F.col("n_decisions") - 1))
        .select(
            *HAND_KEYS,
            F.col("decision_no").cast("int"),
            total.alias("player_total"),
            usable_ace.alias("usable_ace"),
            "dealer_card",
            (count_before_player + F.col("held_weight")).alias("card_count"),
            "action_no",
            F.when(done, F.col("reward")).otherwise(0.0).alias("reward"),
            done.alias("done"),
            next_total.alias("next_total"),
            next_usable_ace.alias("next_usable_ace"),
            (count_before_player + weight_sum).alias("next_count"),
        )
    )


def blackjack_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both sides of every complete hand and settle it, accounting for naturals and doubling."""
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")
    hands = _apply_per_table(
        draws, lambda df, hot: _settle_hands(_deduplicate_cards(df))
    )
    score_cols = [
        "player_total",
        "dealer_total",
        "usable_ace",
        "is_bust",
        "is_natural",
        "doubled",
    ]
    return hands.filter(F.col("is_whole")).select(*HAND_KEYS, *score_cols, "reward")


def blackjack_strategy_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each strategy's wins, draws, losses and mean reward over its complete hands.

    Each incomplete hand gets its own row, identified in ``left_out``, so one pass produces both the metrics and a
    report of excluded hands. They are written to ``strategies/is_whole=true`` and ``strategies/is_whole=false``.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/blackjack-{uuid4().hex}"
    )
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")
    hands = _apply_per_table(
        draws, lambda df, hot: _settle_hands(_deduplicate_cards(df))
    )

    reward = F.col("reward")
    excluded_hand = F.when(
        ~F.col("is_whole"),
        F.struct(*HAND_KEYS, "player_cards", "dealer_cards", "all_read"),
    )
    metrics = hands.groupBy(
        "strategy", "is_whole", excluded_hand.alias("left_out")
    ).agg(
        F.count("*").alias("n_hands"),
        F.count_if(reward > 0).alias("wins"),
        F.count_if(reward == 0).alias("draws"),
        F.count_if(reward < 0).alias("losses"),
        F.avg(reward).alias("mean_reward"),
    )
    metrics.write.partitionBy("is_whole").parquet(f"{run_dir}/strategies")
    saved = spark.read.schema(metrics.schema).parquet(f"{run_dir}/strategies")
    return saved.filter(F.col("is_whole")).drop("is_whole", "left_out")


def blackjack_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each table's hands into shoes and compute the running card count within each shoe."""
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")

    def count_cards(df: DataFrame, hot: bool) -> DataFrame:
        return _with_running_count(_settle_hands(_deduplicate_cards(df)), [], hot)

    return _apply_per_table(draws, count_cards)


def blackjack_count_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the card-counting edge: each strategy's mean reward by the floored count at the start of the hand."""
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")

    def count_cards(df: DataFrame, hot: bool) -> DataFrame:
        return _with_running_count(
            _settle_hands(_deduplicate_cards(df)), ["strategy", "reward"], hot
        )

    return (
        _apply_per_table(draws, count_cards)
        .filter(F.col("reward").isNotNull())
        .groupBy("strategy", F.floor("count_before").cast("int").alias("count_level"))
        .agg(F.count("*").alias("n_hands"), F.avg("reward").alias("mean_reward"))
    )


def blackjack_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every player decision from the card log, with its state (including the count), action and reward."""
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")
    return _apply_per_table(draws, _extract_player_decisions).drop(
        "next_total", "next_usable_ace", "next_count"
    )


def blackjack_counting_strategy(
    spark: SparkSession, data_dir: str, min_decisions: int = MIN_DECISIONS
) -> DataFrame:
    """Learn from all dealt hands whether to stand, hit or double for each total, dealer card and floored count.

    Each action is reported with its sample size at that count and its value, assuming greedy play afterwards. The
    default recommendation is the action with the highest lower confidence bound pooled over all counts (``basis``
    'pooled'). It is overridden at a given count only by an action that is significantly better there ('count'). If no
    action was observed at least ``min_decisions`` times over all counts, there is no recommendation ('thin').

    The dealer's card never changes within a hand, so each dealer card has an independent transition graph.
    """
    draws = spark.read.schema(CARD_DRAWS).parquet(f"{data_dir}/card_draws.parquet")
    state_key = F.concat_ws("|", "player_total", "usable_ace")
    next_state_key = F.when(
        ~F.col("done"), F.concat_ws("|", "next_total", "next_usable_ace")
    )
    state_cols = ["dealer_card", "player_total", "usable_ace"]
    action = F.col("action_no")
    n = F.col("n")
    pooled_n = F.col("pooled_n")
    by_state = Window.partitionBy(*state_cols)
    ensure_checkpoint_dir(spark)
    edges = (
        _apply_per_table(draws, _extract_player_decisions)
        .withColumns(
            {
                "state_key": state_key,
                "next_state_key": next_state_key,
                "next_actions": F.lit(0),
            }
        )
        .groupBy(
            *state_cols,
            F.floor("card_count").cast("int").alias("count_level"),
            *EDGE_COLUMNS,
        )
        .agg(F.count("*").alias("n_steps"), F.sum("reward").alias("reward_sum"))
        .withColumn(
            "pooled_n", F.sum("n_steps").over(Window.partitionBy(*state_cols, action))
        )
        .checkpoint()
    )

    # Exclude rarely observed actions from value iteration, as their noisy estimates would inflate next-state values.
    supported_edges = (
        edges.withColumn("most_n", F.max(pooled_n).over(by_state))
        .filter(pooled_n >= F.least("most_n", F.lit(min_decisions)))
        .groupBy("dealer_card", *EDGE_COLUMNS)
        .agg(F.sum("n_steps").alias("n_steps"), F.sum("reward_sum").alias("reward_sum"))
    )
    next_state_values = (
        run_value_iteration(
            supported_edges, ["dealer_card"], gamma=1.0, n_sweeps=BEST_TOTAL
        )
        .groupBy("dealer_card", F.col("state_key").alias("next_state_key"))
        .agg(F.max("q").alias("future"))
    )

    def margin_of_error(n_decisions: Column) -> Column:
        """Return the margin of error, approximating the standard deviation of a hand's reward by its stake."""
        return (
            STANDARD_ERRORS
            * F.when(action == DOUBLE, 2).otherwise(1)
            / F.sqrt(n_decisions)
        )

    def select_action(value: Column, n_decisions: Column, eligible: Column) -> Column:
        lower_bound = F.struct(
            F.round(value - margin_of_error(n_decisions), 9), -action
        )
        return F.max_by(
            action, F.when(eligible & (n_decisions >= min_decisions), lower_bound)
        )

    value = F.col("total") / n
    by_count = Window.partitionBy(*state_cols, "count_level")
    default_upper_bound = F.max(
        F.when(action == F.col("usual_action"), value + margin_of_error(n))
    ).over(by_count)
    action_aggregates = [
        column
        for name, action_no in (("stand", STAND), ("hit", HIT), ("double", DOUBLE))
        for column in (
            F.sum(F.when(action == action_no, n).otherwise(0)).alias(f"n_{name}"),
            F.max(F.when(action == action_no, value)).alias(f"{name}_value"),
        )
    ]
    override = select_action(
        value, n, value - margin_of_error(n) > F.col("usual_at_best")
    )
    default = F.max("usual_action")
    return (
        edges.join(next_state_values, ["dealer_card", "next_state_key"], "left")
        .withColumn(
            "gain",
            F.col("reward_sum") + F.col("n_steps") * F.coalesce("future", F.lit(0.0)),
        )
        .groupBy(*state_cols, "count_level", action, pooled_n)
        .agg(F.sum("n_steps").alias("n"), F.sum("gain").alias("total"))
        .withColumn(
            "pooled_value",
            F.sum("total").over(Window.partitionBy(*state_cols, action)) / pooled_n,
        )
        .withColumn(
            "usual_action",
            select_action(F.col("pooled_value"), pooled_n, F.lit(True)).over(by_state),
        )
        .withColumn("usual_at_best", default_upper_bound)
        .groupBy(*state_cols, "count_level")
        .agg(
            F.coalesce(override, default).alias("best_action"),
            F.when(override.isNotNull(), "count")
            .when(default.isNotNull(), "pooled")
            .otherwise("thin")
            .alias("basis"),
            *action_aggregates,
        )
    )
