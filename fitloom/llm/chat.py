"""Build chat training samples from each participant's perspective.

Each conversation is rendered in ChatML once per participant. That participant's turns get the assistant role and are
included in the loss mask. Other participants become named users, and system and tool turns keep their roles.
Only built-in DataFrame functions are used.

Normal-sized conversations are shuffled once. For hot keys (conversations too large for one task), turns are numbered
in blocks. Each sample holds a full conversation in one row, so set ``part_chars`` to split conversations that could
exceed the row size limit or the model's context window.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.ordering import with_running_sums
from fitloom.operators.skew import apply_per_key

SYSTEM_ROLE = "system"
NON_PARTICIPANT_ROLES = (SYSTEM_ROLE, "tool")
DEFAULT_SPEAKER = "unknown"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _sanitize_speaker_name() -> Column:
    return F.regexp_replace(
        F.coalesce("speaker", F.lit(DEFAULT_SPEAKER)), r"[\s<|>]", "_"
    )


def _get_participants(
    rows: DataFrame, non_participant_roles: Collection[str]
) -> DataFrame:
    """Return one row per conversation and participant (``perspective``).

    ``namesakes`` maps each speaker whose sanitized name is already taken to a numeric suffix, starting at 2.
    """
    speaker = F.col("speaker")
    conv_window = Window.partitionBy("conv_id")
    name_window = Window.partitionBy("conv_id", _sanitize_speaker_name()).orderBy(
        speaker != _sanitize_speaker_name(), speaker
    )
    name_suffixes = F.collect_list(
        F.when(F.col("number") > 1, F.struct(speaker, "number"))
    ).over(conv_window)
    return (
        rows.filter(speaker.isNull() | ~speaker.isin(*non_participant_roles))
        .select("conv_id", speaker)
        .distinct()
        .withColumn("number", F.row_number().over(name_window))
        .select(
            "conv_id",
            speaker.alias("perspective"),
            F.map_from_entries(name_suffixes).alias("namesakes"),
        )
        .filter(F.col("perspective").isNotNull())
    )


def _repeat_system_prompt(turns: DataFrame) -> DataFrame:
    """Copy each conversation's first system turn into all subsequent parts."""
    first_prompt = F.min_by(F.struct(*turns.columns), "position").alias("prompt")
    prompts = (
        turns.filter(F.col("speaker") == SYSTEM_ROLE)
        .groupBy("conv_id")
        .agg(first_prompt)
    )
    parts = turns.select("conv_id", "part").distinct()
    later_parts = parts.join(prompts, "conv_id").filter(
        F.col("part") > F.col("prompt.part")
    )
    return turns.union(
        later_parts.select(
            F.inline(F.array(F.col("prompt").withField("part", F.col("part"))))
        )
    )


def rotate_perspectives(
    turns: DataFrame,
    part_chars: int = 0,
    non_participant_roles: Collection[str] = NON_PARTICIPANT_ROLES,
) -> DataFrame:
    """Render turns as ChatML, returning one row per conversation, ``perspective`` and ``part``.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every role is a participant
    except the ``non_participant_roles``, whose turns keep their role and are excluded from the loss.

    In the output, ``text`` is the rendered sample and ``messages`` holds the offsets of each turn's content within it.
    ``loss_spans`` is the loss mask, covering assistant content and its end marker. Spans are zero-based, end-exclusive
    code point offsets. They are computed from lengths, so markers inside a turn's content cannot shift them.

    By default, each conversation is emitted in full as part 0. If ``part_chars`` is set, a new part starts at the first
    turn after each multiple of that many characters and repeats the first system turn. Turns are never split or
    dropped, so part numbers can have gaps after a very long turn. A part with no turns from the participant has no
    loss spans.

    Duplicate rows are removed. Turns with the same number are all kept, ordered by role and then by the MD5 of their
    text, and null turn numbers sort last. Null text is treated as empty. A null role becomes a user named 'unknown',
    who gets no perspective. Whitespace and marker characters in names are replaced with '_', and any resulting
    collisions are suffixed with '|2', '|3' and so on. Turns with a null ``conv_id`` and conversations with no
    participants are dropped.
    """

    def render_samples(rows: DataFrame, hot: bool) -> DataFrame:
        speaker = F.col("speaker")
        content = F.col("content")
        participants = _get_participants(rows, non_participant_roles)
        order_by = [F.asc_nulls_last("turn"), F.asc_nulls_last("speaker"), "digest"]
        turn_chars = F.length(content) + len(TURN_START + TURN_END)
        deduped = rows.distinct().withColumn("digest", F.md5(content))
        numbered = with_running_sums(
            deduped,
            ["conv_id"],
            order_by,
            {"position": F.lit(1), "chars": turn_chars},
            hot,
        )
        if part_chars:
            numbered = numbered.withColumn(
                "part", F.floor((F.col("chars") - turn_chars) / part_chars)
            )
            numbered = _repeat_system_prompt(numbered)
        else:
            numbered = numbered.withColumn("part", F.lit(0).cast("bigint"))

        is_assistant = speaker.eqNullSafe(F.col("perspective"))
        role = (
            F.when(is_assistant, "assistant")
            .when(speaker.isin(*non_participant_roles), speaker)
            .otherwise("user")
        )
        name = F.when(
            role == "user",
            F.concat_ws(
                "|", _sanitize_speaker_name(), F.try_element_at("namesakes", speaker)
            ),
        )
        header = F.concat(
            F.lit(TURN_START), F.concat_ws(" name=", role, name), F.lit("\n")
        )
        sample_keys = ["conv_id", "perspective", "part"]
        running_window = (
            Window.partitionBy(*sample_keys)
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end_offset = (
            F.sum(F.length("segment")).over(running_window) - len(f"{TURN_END}\n")
        ).cast("int")
        message = F.struct(
            "turn",
            role.alias("role"),
            name.alias("name"),
            (F.col("end") - F.length(content)).alias("start"),
            "end",
        )
        samples = (
            numbered.join(participants, "conv_id")
            .withColumn("segment", F.concat(header, content, F.lit(f"{TURN_END}\n")))
            .withColumn("end", end_offset)
            .groupBy(*sample_keys)
            .agg(
                F.sort_array(
                    F.collect_list(
                        F.struct("position", "segment", message.alias("message"))
                    )
                ).alias("turns")
            )
        )
        loss_spans = F.transform(
            F.filter("turns.message", lambda turn: turn["role"] == "assistant"),
            lambda turn: F.struct(
                turn["start"].alias("start"), (turn["end"] + len(TURN_END)).alias("end")
            ),
        )
        return samples.select(
            *sample_keys,
            F.array_join("turns.segment", "").alias("text"),
            F.col("turns.message").alias("messages"),
            loss_spans.alias("loss_spans"),
        )

    normalized_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.col("role").cast("string").alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"),
    )
    return apply_per_key(normalized_turns, "conv_id", render_samples)


def conversation_perspectives(
    spark: SparkSession, data_dir: str, part_chars: int = 0
) -> DataFrame:
    """Render every stored conversation once per participant, with the loss mask on that participant's turns."""
    return rotate_perspectives(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), part_chars
    )
