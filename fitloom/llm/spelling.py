"""Group spelling variants at edit distance 1 using reduced-alphabet neighborhood generation (Boytsov, 2011).

Letters are hashed to a small alphabet. This never increases edit distance, and it makes a word's one-edit neighborhood
small enough to enumerate and join with the reduced vocabulary. Candidate pairs are then verified on the original
words. A word's preferred spelling (``form``) is its most frequent neighbor, provided that neighbor is sufficiently
more frequent. Following ``form`` links leads to the ``root`` of the group.

Occurrences are aggregated to word counts first. Each generated string is shuffled as a 64-bit key computed in constant
time, so the cost per letter does not grow with word length. Skewed keys are salted to spread their words across tasks,
and edit distance is checked in the join condition, so only matching pairs are materialized.
"""

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.components import checkpoint_iteration
from fitloom.operators.skew import broadcast_if_small, repartition_small_scan

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 5, 3
# Minimum frequency ratio of a preferred spelling to its variant.
DOMINANCE_RATIO = 2
ALPHABET_SIZES = (5, 7, 11, 13)
SLICE_WORDS = 64
_SYMBOLS_PER_BATCH = 1 << 16
# Estimated cost of shuffling, sorting and joining one generated string, measured in word comparisons.
_COMPARISONS_PER_STRING = 8
# Words this long almost never collide in the reduced alphabet, so the cost model caps lengths at this value.
_LONG_WORD_LENGTH = 32


def variant_groups_sql(occurrences: str) -> str:
    """Build DuckDB SQL that groups the variants in a query's ``word`` column by matching single-character deletions."""
    return f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS i FROM words)
), pairs AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (i, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps UNION SELECT rest, word FROM gaps
), ranked AS (
    SELECT own.word, own.n, count(other.word) AS n_near, max(other.n) >= 2 * own.n AS has_form,
        if(has_form, first(other.word ORDER BY other.n DESC NULLS LAST, other.word), NULL) AS form,
        if(has_form, max(other.n), NULL) AS form_n
    FROM words own LEFT JOIN pairs USING (word) LEFT JOIN words other ON other.word = near GROUP BY own.word, own.n
), roots AS (
    SELECT word, word AS root FROM ranked WHERE form IS NULL
    UNION ALL SELECT ranked.word, root FROM ranked JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM ranked JOIN roots USING (word)
"""


WORD_OCCURRENCES_SQL = f"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[{LETTERS}]+')) AS word FROM documents
"""
VARIANT_GROUPS_SQL = variant_groups_sql(WORD_OCCURRENCES_SQL)


def extract_words(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Tokenize ``text`` into ``doc_id, word`` rows for words of at least ``min_length`` letters, lowercasing A-Z."""
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    word = F.col("word")
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select("doc_id", F.explode(tokens).alias("word"))
    return words.withColumn(
        "word", F.when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def _key_base(n_symbols: int) -> int:
    """Return the polynomial hash base for symbols numbered from 1. It is odd, so it is invertible modulo 2**64."""
    return (n_symbols + 1) | 1


def _compute_prefix_keys(
    reduced_words: pa.Array, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Return the flattened symbols with each one's word index, power of the base and exclusive prefix key.

    Each word is terminated by a 0, whose prefix key is the key of the whole word.
    """
    symbols = np.frombuffer(
        b"".join(word + b"\0" for word in reduced_words.to_pylist()), np.uint8
    ).astype(np.uint64)
    starts = np.r_[0, np.flatnonzero(symbols == 0) + 1]
    word_idx = np.repeat(np.arange(len(reduced_words)), np.diff(starts))
    powers = np.uint64(_key_base(n_symbols)) ** (
        np.arange(len(symbols)) - starts[word_idx]
    ).astype(np.uint64)
    prefix_sums = np.cumsum(symbols * powers) - symbols * powers
    return symbols, word_idx, powers, prefix_sums - prefix_sums[starts[word_idx]]


def neighbour_keys(
    reduced_words: pa.Array, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each reduced word's key with the key of every distinct string within one edit, including the word itself."""
    symbols, word_idx, powers, prefix = _compute_prefix_keys(reduced_words, n_symbols)
    is_end = symbols == 0
    previous = np.roll(symbols, 1)
    base = _key_base(n_symbols)
    keys = prefix[is_end][word_idx]
    suffix = keys - prefix
    next_suffix = keys - prefix - symbols * powers
    # Deleting or inserting a symbol anywhere in a run of that symbol gives the same string, so emit only the first.
    edits = [
        (is_end, keys),
        (
            ~is_end & (symbols != previous),
            prefix + next_suffix * np.uint64(pow(base, -1, 1 << 64)),
        ),
    ]
    for symbol in np.arange(1, n_symbols + 1, dtype=np.uint64):
        edits.append(
            (~is_end & (symbols != symbol), prefix + symbol * powers + next_suffix)
        )
        edits.append(
            (previous != symbol, prefix + symbol * powers + suffix * np.uint64(base))
        )
    source_keys, edited_keys = zip(
        *((keys[mask], results[mask]) for mask, results in edits)
    )
    return np.concatenate(source_keys).view(np.int64), np.concatenate(edited_keys).view(
        np.int64
    )


def choose_alphabet_size(length_counts: Mapping[int, int]) -> int:
    """Return the alphabet size with the lowest estimated cost, given the number of words of each length.

    For a fixed alphabet, false positives grow quadratically with vocabulary size. A larger alphabet reduces them, at
    the cost of more distinct reduced words and a larger neighborhood for each.
    """

    def estimate_cost(n_symbols: int, length: int) -> float:
        n = length_counts[length]
        n_possible = float(n_symbols) ** length
        n_replacements, n_insertions = (
            n_positions * (n_symbols - 1) + 1 for n_positions in (length, length + 1)
        )
        n_generated = (
            -n_possible
            * math.expm1(-n / n_possible)
            * (n_replacements + n_insertions + length)
        )
        n_candidates = (
            n * n_replacements
            + 2 * length_counts.get(length + 1, 0) * n_insertions / n_symbols
        ) / n_possible
        return _COMPARISONS_PER_STRING * n_generated + n * n_candidates

    return min(
        ALPHABET_SIZES,
        key=lambda n_symbols: sum(
            estimate_cost(n_symbols, length) for length in length_counts
        ),
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, n_symbols: int | None = None, slice_words: int = SLICE_WORDS
) -> DataFrame:
    """Return ``word, near, near_n`` for pairs at edit distance 1, given distinct ``word`` rows with counts ``n``.

    Each pair appears in both directions. A larger ``n_symbols`` generates more strings but needs fewer comparisons,
    and by default it is chosen from the vocabulary size. Neither it nor hash collisions affect the result.
    """
    if n_symbols is None:
        length_counts = vocabulary.groupBy(
            F.least(F.length("word"), F.lit(_LONG_WORD_LENGTH))
        ).count()
        n_symbols = choose_alphabet_size(dict(length_counts.collect()))

    @F.arrow_udf("reduced binary, key bigint")
    def reduce_words(words: pa.Array) -> pa.Array:
        reduced = pa.array(
            [
                bytes(ord(letter) % n_symbols + 1 for letter in word)
                for word in words.to_pylist()
            ]
        )
        symbols, _, _, prefix_keys = _compute_prefix_keys(reduced, n_symbols)
        return pa.StructArray.from_arrays(
            [reduced, prefix_keys[symbols == 0].view(np.int64)], ["reduced", "key"]
        )

    def generate_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(len(batch) * _SYMBOLS_PER_BATCH // batch.nbytes, 1)
            for start in range(0, len(batch), chunk_size):
                keys = neighbour_keys(
                    batch["reduced"].slice(start, chunk_size), n_symbols
                )
                yield pa.record_batch(list(keys), ["key", "near_key"])

    words = vocabulary.withColumn("reduction", reduce_words("word")).select(
        "word", "n", "reduction.*"
    )
    words = checkpoint_iteration(words)
    n_partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Set the partition count explicitly, or AQE would coalesce these partitions, which are small but have high fan-out.
    reduced = (
        words.select("reduced")
        .distinct()
        .repartition(n_partitions, F.xxhash64("reduced"))
    )
    skewed_keys, _ = broadcast_if_small(
        words.groupBy("key")
        .agg(F.ceil(F.count("*") / slice_words).alias("n_slices"))
        .filter(F.col("n_slices") > 1)
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    candidates = (
        reduced.mapInArrow(generate_neighbors, "key bigint, near_key bigint")
        .join(
            words.select("key", "word", "n").toDF("near_key", "near", "near_n"),
            "near_key",
        )
        .join(skewed_keys, "key", "left")
        .select(
            "key",
            F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
            "near",
            "near_n",
        )
    )
    salted = words.join(skewed_keys, "key", "left").withColumn(
        "slice", F.pmod(F.xxhash64("word"), n_slices)
    )
    verified = salted.join(candidates, ["key", "slice"]).filter(
        F.levenshtein("word", "near", 1) == 1
    )
    return verified.select("word", "near", "near_n").repartition("word").distinct()


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, the end of each ``form`` chain, using pointer jumping to double the hops on every iteration."""
    chains = words.select(
        "word",
        F.coalesce("form", "word").alias("root"),
        F.col("form").isNull().alias("is_final"),
    )
    while not (unresolved := chains.filter(~F.col("is_final"))).isEmpty():
        next_hops = (
            unresolved.select("word", "root").toDF("start", "word").join(chains, "word")
        )
        chains = checkpoint_iteration(
            chains.filter("is_final").union(
                next_hops.select("start", "root", "is_final")
            )
        )
    return words.join(chains.select("word", "root").toDF("word", "root"), "word")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    n_symbols: int | None = None,
) -> DataFrame:
    """Group spelling variants, given one row per ``word`` occurrence. Returns ``word, form, root, n, n_near, form_n``.

    The vocabulary consists of words with at least ``min_length`` code points and a count ``n`` of at least
    ``min_count``. ``n_near`` is a word's number of neighbors: vocabulary words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbor, with ties broken by code point order, provided its
    count ``form_n`` is at least ``dominance`` times ``n``. Otherwise both are null and the word is its own ``root``.

    Null words are skipped, duplicate rows count as separate occurrences, and long words are never truncated. Other
    columns are ignored. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more common than its variant, or two words could be each other's form"
        )
    vocabulary = checkpoint_iteration(
        occurrences.groupBy(F.col("word").cast("string").alias("word")).agg(
            F.count("*").alias("n")
        )
        # Use a single predicate, or the optimizer would push down the length filter and evaluate every word twice.
        .filter(F.when(F.col("n") >= min_count, F.length("word")) >= min_length)
    )
    top_neighbor = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias(
        "commonest"
    )
    neighbor_stats = (
        find_one_edit_pairs(vocabulary, n_symbols)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbor)
    )
    form = F.when(
        F.col("commonest.near_n") >= dominance * F.col("n"), F.col("commonest")
    )
    words = vocabulary.join(neighbor_stats, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    return _with_roots(checkpoint_iteration(words)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def document_spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Group the words in all documents with their more frequent spellings at edit distance 1."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return group_variants(
        extract_words(repartition_small_scan(documents, "doc_id"), min_length),
        min_length,
        min_count,
    )
