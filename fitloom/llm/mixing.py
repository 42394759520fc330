"""Mix sources to target weights using systematic sampling.

A word budget is allocated to sources by weight. Each source is capped at a maximum number of repeats, and any excess is
redistributed to the others by weight. All documents in a source have the same expected number of copies. A running sum
of these values is shifted by one random offset per source, and a document is emitted once for each integer its interval
crosses. Its copy count is therefore the expected value rounded up or down. Because documents are sorted by size, a
source's sampled word count differs from its target by less than its largest document, plus a rounding error of 3e-8
times the source size.

Running sums are computed over range-partitioned narrow rows, which spreads skewed sources across tasks and supports any
number of sources. Random values are seeded hashes and the sums are integers, so results are deterministic across reruns
and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.ordering import with_running_sums
from fitloom.operators.skew import broadcast_if_small
from fitloom.storage import ensure_checkpoint_dir

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2.0
SEED = 1234
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for expected copy counts. Allows up to 5e11 copies per source without overflowing a bigint.
_COPY_SCALE = 1 << 24
_COPIES_PER_CHUNK = 1024

SOURCE_SIZES_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    budget: float,
    max_repeats: float,
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each source from rows with ``source`` and ``size`` columns.

    Uses water-filling: each target is min(cap, level * weight), with the level chosen so that the targets sum to the
    budget. Any candidate set of capped sources gives a lower bound on the level, and the correct set is a prefix of the
    sources sorted by cap / weight. The level is therefore the maximum over all such prefixes.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        sources = sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
        )
    else:
        indexed_sources = with_running_sums(
            sources, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        sources = indexed_sources.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )

    size = F.col("source_size")
    weight = F.col("weight")
    cap_order = [F.try_divide(size, weight).asc_nulls_last(), "source"]
    ranked_sources = with_running_sums(
        sources, [], cap_order, {"words": size, "share": weight}
    )
    remaining_budget = budget * F.col("words_total") - max_repeats * (
        F.col("words") - size
    )
    remaining_weight = F.col("share_total") - F.col("share") + weight
    level = (
        ranked_sources.filter(weight > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
    )
    return sources.select(
        "source",
        size,
        F.least(size * float(max_repeats), weight * (level or 0.0)).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float] = SOURCE_WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
    variant: Column | None = None,
) -> DataFrame:
    """Compute the number of copies to sample for each input row.

    Returns ``doc_id``, ``content_hash``, ``size`` (in words), ``source_size``, ``target`` and ``copies``.

    ``weights`` is either a mapping by source name, where unlisted sources get zero weight, or a sequence that is cycled
    over the sources in code point order. A null source is treated as a regular source and sorts last. ``budget`` is a
    multiple of the total word count, and ``max_repeats`` is a multiple of each source's word count.

    Null and empty texts have size 0 and are sampled like any other, but a source with no words yields no copies.
    Duplicate rows are counted separately, and documents of equal size are ordered randomly. Columns other than
    ``doc_id``, ``source`` and ``text`` are ignored. If given, ``variant`` breaks ties between rows that match on those
    three columns and is returned as a ``variant`` column.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(budget, max_repeats, *weight_values) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or limit may be negative"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    tie_breakers = [] if variant is None else ["variant"]
    doc_sizes = docs.select(
        "doc_id",
        *(variant.alias(name) for name in tie_breakers),
        F.xxhash64("source", "text").alias("content_hash"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
    ).checkpoint()

    # Wrap the join key in a struct to make it null-safe, so that the null source matches its target.
    source_key = F.struct("source").alias("source_key")
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets, _ = broadcast_if_small(
        compute_source_targets(doc_sizes, weights, budget, max_repeats).select(
            source_key,
            "source_size",
            "target",
            F.round(sampling_rate * _COPY_SCALE).cast("bigint").alias("expected"),
        )
    )
    keyed_docs = doc_sizes.select(
        "*", source_key, F.xxhash64(F.lit(seed), "doc_id", "content_hash").alias("draw")
    )
    keyed_docs = keyed_docs.join(targets, "source_key")
    cumulative_df = with_running_sums(
        keyed_docs,
        ["source"],
        ["size", "draw", *tie_breakers],
        {"sum": F.col("expected")},
    )

    end = F.col("sum") + F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_COPY_SCALE))
    start = end - F.col("expected")
    scale_bits = _COPY_SCALE.bit_length() - 1
    copies = F.shiftright(end, scale_bits) - F.shiftright(start, scale_bits)
    return cumulative_df.select(
        "doc_id",
        "content_hash",
        *tie_breakers,
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float] = SOURCE_WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, preserving all columns and the original ID.

    Documents are joined to the plan before being exploded. Rows that share an ID, source and text but differ in another
    column are sampled separately. Exact duplicates are deduplicated, and their combined copies are generated in chunks
    distributed across tasks, so a row can be repeated any number of times.
    """
    copies = F.col("copies")
    is_duplicate = F.col("n_rows") > 1
    # Maps cannot be hashed directly, so serialise the row. The string cast preserves microseconds, and JSON
    # distinguishes null from "null".
    metadata = F.struct("*").dropFields("text")
    variant = F.xxhash64(metadata.cast("string"), F.to_json(metadata))
    copy_counts = (
        plan_mix(docs, weights, budget, max_repeats, seed, variant)
        .groupBy(F.struct("doc_id", "content_hash", "variant").alias("key"))
        .agg(F.sum(copies).alias("copies"), F.count("*").alias("n_rows"))
        .filter(copies > 0)
        .checkpoint()
    )
    join_key = F.struct(
        "doc_id",
        F.xxhash64("source", "text").alias("content_hash"),
        variant.alias("variant"),
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("document"))
    unique_docs = keyed_docs.join(copy_counts.filter(~is_duplicate), "key").select(
        "document", copies
    )

    duplicate_keys, _ = broadcast_if_small(copy_counts.filter(is_duplicate))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_chunks = (
        keyed_docs.join(duplicate_keys, "key")
        .dropDuplicates(["key"])
        .withColumn(
            "copies_before",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(n_partitions, "key", "copies_before")
        .select(
            "document",
            F.least(copies - F.col("copies_before"), F.lit(_COPIES_PER_CHUNK)).alias(
                "copies"
            ),
        )
    )
    return (
        unique_docs.union(duplicate_chunks)
        .select("document", F.explode(F.sequence(F.lit(1), copies)))
        .select("document.*")
    )


def document_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the number of copies and words that each document contributes to the mix."""
    plan = plan_mix(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        SOURCE_WEIGHTS,
        budget,
        max_repeats,
        seed,
    )
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )
