"""Near-duplicate detection with SimHash, using the general pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m groups, each with a threshold of at least -1, such that the thresholds sum to d - m + 1.
For any such allocation, two fingerprints within Hamming distance d are within the threshold in at least one group.
Correlated bits are grouped together, and dynamic programming picks the thresholds that minimize each fingerprint's
estimated candidate count: groups where its value is common are skipped, and groups where it is rare get a larger
radius. All values within the thresholds are probed, and candidates are verified on all 64 bits, so the estimates
affect performance but not correctness.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, skewed buckets are split into
tiles, and each task emits a spanning forest of its matches instead of all pairs.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, islice, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import sum_batches
from fitloom.operators.components import (
    LINK_SCHEMA,
    connected_components,
    find_local_components,
)
from fitloom.operators.skew import (
    broadcast_if_small,
    repartition_small_scan,
    with_tiles,
)
from fitloom.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 4096
N_BITS = 64
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_HISTOGRAM_BITS = 13
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, N_BITS)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed integer, by bitwise majority vote over its shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Text shorter than one shingle is treated as a
    single shingle, and text with no words hashes to 0. Long text is tokenized in chunks to bound memory use.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    prefix = list(islice(words, shingle_words))
    shifted = [
        islice(stream, start, None)
        for start, stream in enumerate(tee(chain(prefix, words), len(prefix)))
    ]
    hashes = (
        xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
        for shingle in zip(*shifted)
    )
    votes = np.zeros(N_BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        votes += 2 * _unpack_bits(hash_batch).sum(axis=0, dtype=np.int32) - len(
            hash_batch
        )
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little"), "little", signed=True
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def group_widths(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the lowest-cost bit group widths for uniform fingerprints. Larger inputs get fewer, wider groups."""

    def split_evenly(total: int, n_parts: int) -> list[int]:
        return [(total + part) // n_parts for part in range(n_parts)]

    def estimate_cost(n_groups: int) -> float:
        parts = zip(
            split_evenly(N_BITS, n_groups), split_evenly(max_distance + 1, n_groups)
        )
        return sum(
            _hamming_ball_size(width, budget - 1)
            * (_PROBE_COST + n_fingerprints / 2**width)
            for width, budget in parts
        )

    return split_evenly(N_BITS, min(range(1, max_distance + 2), key=estimate_cost))


def group_correlated_bits(
    fingerprints: DataFrame, max_distance: int
) -> list[list[int]]:
    """Greedily group bit positions by correlation, seeding each group with the most correlated unassigned bit."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.c_[
            _unpack_bits(batch["fingerprint"].to_numpy()), np.ones(batch.num_rows)
        ]
        return rows.T @ rows

    sums = sum_batches(fingerprints, count_cooccurrences).reshape(
        N_BITS + 1, N_BITS + 1
    )
    count = sums[-1, -1]
    covariance = (
        sums[:-1, :-1] / count - np.outer(sums[-1, :-1], sums[-1, :-1]) / count**2
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)

    unassigned, groups = list(range(N_BITS)), []
    for width in group_widths(int(count), max_distance):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(group, unassigned)].sum(axis=0).argmax())
            )
        groups.append(group)
    return groups


class CandidateCountEstimator:
    """Estimate how many fingerprints are within each Hamming distance of a query fingerprint, per bit group.

    Groups are split into parts of at most 13 bits, each with an exact histogram over all fingerprints. The parts of a
    group are assumed to be independent. The tables hold under 41,000 values per distance, regardless of corpus size.
    """

    def __init__(
        self, fingerprints: DataFrame, groups: list[list[int]], max_distance: int
    ):
        self.groups = groups
        self.max_distance = max_distance
        self.parts = [
            (group_idx, part)
            for group_idx, group in enumerate(groups)
            for part in np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        ]
        sizes = [1 << len(part) for _, part in self.parts]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            values = self._part_values(batch["fingerprint"].to_numpy())
            return (
                np.concatenate(
                    [
                        np.bincount(part, minlength=size)
                        for part, size in zip(values, sizes)
                    ]
                )
                * 1.0
            )

        self.rings = []
        for counts in np.split(
            sum_batches(fingerprints, compute_histograms), np.cumsum(sizes)[:-1]
        ):
            self.count = counts.sum()
            # distance_pmf[e, v] is the fraction of fingerprints whose part differs from v in exactly e bits.
            distance_pmf = np.vstack(
                [counts / self.count, np.zeros((max_distance, len(counts)))]
            )
            for bit in range(len(counts).bit_length() - 1):
                distance_pmf[1:] += distance_pmf[
                    :-1, np.arange(len(counts)) ^ (1 << bit)
                ]
            self.rings.append(distance_pmf)

    def _part_values(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        bits = _unpack_bits(fingerprints)
        return [bits[:, part] @ (1 << np.arange(len(part))) for _, part in self.parts]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the estimated candidate count plus probe cost, indexed by [group, threshold + 1, fingerprint]."""
        distances = range(self.max_distance + 1)
        counts = np.zeros((len(self.groups), len(distances), len(fingerprints)))
        counts[:, 0] = self.count
        for (group, _), distance_pmf, values in zip(
            self.parts, self.rings, self._part_values(fingerprints)
        ):
            fractions = distance_pmf[:, values]
            counts[group] = [
                (counts[group, : total + 1] * fractions[total::-1]).sum(axis=0)
                for total in distances
            ]
        n_probes = np.array(
            [
                [_hamming_ball_size(len(group), radius) for radius in distances]
                for group in self.groups
            ],
            float,
        )
        return np.pad(
            counts.cumsum(axis=1) + _PROBE_COST * n_probes[:, :, None],
            ((0, 0), (1, 0), (0, 0)),
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds by [group, fingerprint], given costs by [group, threshold + 1, fingerprint].

    A threshold t uses t + 1 of a total budget of d + 1. ``min_costs[b]`` is the minimum cost of allocating budget b
    across the groups processed so far.
    """
    n_groups, n_budgets, n_rows = costs.shape
    min_costs, allocations = costs[0], np.zeros(costs.shape, np.int64)
    allocations[0] = np.arange(n_budgets)[:, None]
    for group in range(1, n_groups):
        options = [
            costs[group, : budget + 1] + min_costs[budget::-1]
            for budget in range(n_budgets)
        ]
        allocations[group] = [option.argmin(axis=0) for option in options]
        min_costs = np.stack([option.min(axis=0) for option in options])
    thresholds, budget = np.zeros((n_groups, n_rows), np.int64), np.full(
        n_rows, n_budgets - 1
    )
    for group in reversed(range(n_groups)):
        allocated = allocations[group, budget, np.arange(n_rows)]
        thresholds[group], budget = allocated - 1, budget - allocated
    return thresholds


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``parent``) between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    if fingerprints.isEmpty():
        return fingerprints.select(
            F.col("fingerprint").alias("node"), F.col("fingerprint").alias("parent")
        )
    groups = group_correlated_bits(fingerprints, max_distance)
    estimator = CandidateCountEstimator(fingerprints, groups, max_distance)

    def to_bitmasks(bit_sets: list) -> np.ndarray:
        return np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        ).view(np.int64)

    def emit_signatures(
        group: int, values: np.ndarray, radius: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = to_bitmasks(list(combinations(groups[group], radius)))
        for chunk in np.array_split(
            values, 1 + len(values) * len(flip_masks) // _PAIRS_PER_BATCH
        ):
            signatures = (
                (chunk & to_bitmasks([groups[group]]))[:, None] ^ flip_masks
            ).ravel()
            yield pa.record_batch(
                {
                    "bit_group": np.full(len(signatures), group, np.int8),
                    "signature": signatures,
                    "fingerprint": np.repeat(chunk, len(flip_masks)),
                    "is_probe": np.full(len(signatures), is_probe),
                }
            )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for group, thresholds in enumerate(
                allocate_thresholds(estimator.costs(values))
            ):
                yield from emit_signatures(group, values, 0, is_probe=False)
                for radius in range(thresholds.max() + 1):
                    yield from emit_signatures(
                        group, values[thresholds >= radius], radius, is_probe=True
                    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            probes = tiles["probes"].flatten().to_numpy()
            members = tiles["members"].flatten().to_numpy()
            tile_idx = tiles["probes"].value_parent_indices().to_numpy()
            sizes = tiles["members"].value_lengths()
            n_candidates = sizes.to_numpy()[tile_idx]
            end_offsets = np.cumsum(sizes.to_numpy())[tile_idx]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(n_candidates) // _PAIRS_PER_BATCH)) + 1
            )
            for probe_idx in np.split(np.arange(len(probes)), split_points):
                counts = n_candidates[probe_idx]
                left = np.repeat(probes[probe_idx], counts)
                right = members[
                    np.repeat(end_offsets[probe_idx] - np.cumsum(counts), counts)
                    + np.arange(len(left))
                ]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                ) & (left > right)
                yield pa.record_batch(
                    list(find_local_components(left[is_match], right[is_match])),
                    ["node", "parent"],
                )

    bucket_cols = ["bit_group", "signature"]
    is_probe = F.col("is_probe")
    schema = "bit_group tinyint, signature bigint, fingerprint bigint, is_probe boolean"
    # A fingerprint's probes cover all its neighbors, so each pair only needs to be matched from its larger value.
    return (
        with_tiles(
            fingerprints.mapInArrow(index_and_probe, schema),
            bucket_cols,
            "fingerprint",
            tile_rows,
        )
        .repartition(*bucket_cols, "probe_slice", "member_slice")
        .groupBy(*bucket_cols, "probe_slice", "member_slice")
        .agg(
            F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
            F.collect_list(F.when(~is_probe, F.col("fingerprint"))).alias("members"),
        )
        .filter(F.array_max("probes") > F.array_min("members"))
        .select("probes", "members")
        .mapInArrow(verify_candidates, LINK_SCHEMA)
    )


def _compute_fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(utf8.as_py() or b"", shingle_words) for utf8 in texts], pa.int64()
        )

    return simhash_udf(text.cast("string").cast("binary"))


def _find_components(
    hashed: DataFrame, member_key: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``root`` of each linked ``fingerprint``, and the minimum ``member_key`` per root as ``first``."""
    deduplicated = (
        hashed.groupBy("fingerprint").agg(F.min(member_key).alias("first")).checkpoint()
    )
    roots = connected_components(
        find_near_duplicate_links(deduplicated.select("fingerprint"), max_distance)
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    representatives = (
        deduplicated.join(roots, "fingerprint", "left")
        .groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("first").alias("first"))
    )
    return roots, representatives


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null id are linked too, but
    are ignored when choosing the component id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        "doc_id",
        _compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    roots, representatives = _find_components(hashed, F.col("doc_id"), max_distance)
    # Repartition the representatives so AQE can split the skewed join when one component holds much of the corpus.
    return (
        hashed.join(roots, "fingerprint", "left")
        .select(
            "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
        )
        .join(representatives.repartition(F.xxhash64("root")), "root")
        .select("doc_id", "fingerprint", F.col("first").alias("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Rows are keyed by both id and text, so ids need not be unique. Null ids sort last, and ties are broken by text
    hash. Null, empty and blank texts form one component. Empty input returns an empty result.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        row_key, _compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    _, representatives = _find_components(
        hashed.groupBy("key", "fingerprint").count(),
        F.struct("key", "count"),
        max_distance,
    )
    retained_keys = representatives.select("first.*").checkpoint()

    # Only rows with duplicate keys need deduplication, which runs map-side before the shuffle.
    keyed_docs = docs.select(row_key, F.struct("*").alias("document"))
    duplicate_keys, _ = broadcast_if_small(retained_keys.filter(F.col("count") > 1))
    unique_docs = keyed_docs.join(retained_keys.filter(F.col("count") == 1), "key")
    return unique_docs.union(
        keyed_docs.join(duplicate_keys, "key").dropDuplicates(["key"])
    ).select("document.*")


def document_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    docs = repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        "doc_id",
    )
    components = simhash_components(docs, shingle_words, max_distance)
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
