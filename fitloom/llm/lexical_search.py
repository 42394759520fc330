"""Top-k lexical search: integer BM25 with MaxScore pruning (Turtle and Flood, 1995) and term-pair upper bounds.

MaxScore treats a query's most frequent terms as non-essential as long as they cannot bring a document up to the k-th
best score on their own. Their posting lists are never scanned, only probed for the candidates from the other terms. The
standard upper bound sums each term's maximum score, as if one document could attain them all. Here the posting lists of
term pairs are intersected ahead of time to get each pair's true joint maximum, and a query combines those pairs into
the tightest bound available. Bounds affect only performance: the ranking is exact.

The index is a Parquet table partitioned by document into segments of bounded size, so texts are never shuffled and a
term that occurs in every document has a posting list in every segment. Queries are joined to the posting lists on the
term. Segments are searched in waves of increasing size, and each query's results so far raise its score threshold for
the next wave.
"""

import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.operators.components import checkpoint_iteration
from fitloom.operators.skew import broadcast_if_small, repartition_small_scan
from fitloom.storage import (
    MARK_SUCCESS,
    SUCCESS_MARKER,
    ensure_checkpoint_dir,
    glob_paths,
    next_version_path,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# BM25 parameters: k1 in tenths and b in percent.
SATURATION, LENGTH_PERCENT = 20, 50
SEGMENT_BYTES = 16 << 20
BLOCK_TERMS = 100_000
# Each query term is paired with this many subsequent terms, ordered by weight.
PARTNERS_PER_TERM = 2
# Number of top documents stored per pair as initial candidates. The rest remain in the single-term posting lists.
PAIR_LIST_DEPTH = 32
WAVE_GROWTH_FACTOR = 16

_BYTES_PER_DOCUMENT = 64
_CANDIDATES_PER_RESULT = 3
# monotonically_increasing_id() stores the partition id above the lower 33 bits.
_ROWS_PER_TASK = 1 << 33
# Lowercases A-Z and replaces every non-term byte with a space.
_NORMALIZE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TERM_MASK_TABLE = bytes(
    byte if byte == 0x20 else ord("x") for byte in _NORMALIZE_TABLE
)
_INT_LIST_TYPE = pa.list_(pa.int32())
_SEGMENT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n_documents": pa.int32(),
        "max_impact": pa.int32(),
        "places": _INT_LIST_TYPE,
        "impacts": _INT_LIST_TYPE,
        "doc_ids": pa.list_(pa.int64()),
    }
)
_PAIR_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "partner": pa.string(),
        "joint_max": pa.int64(),
        "places": _INT_LIST_TYPE,
    }
)
_HIT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "item_id": pa.int64(),
        "place": _INT_LIST_TYPE,
        "score": pa.list_(pa.int64()),
    }
)

EXHAUSTIVE_RANKING_SQL = f"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}') AS terms
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), totals AS (
    SELECT count(*) AS n_documents, sum(len(terms)) AS n_terms FROM texts WHERE NOT is_item AND len(terms) > 0
), counts AS (
    SELECT is_item, id, n, term, count(*) AS tf
    FROM (SELECT is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY ALL
), parts AS (
    SELECT id AS doc_id, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))) AS part
    FROM counts, totals WHERE NOT is_item
), scored AS (
    SELECT id AS item_id, doc_id, sum(part)::BIGINT AS score
    FROM counts JOIN parts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index.

    ``rosters`` holds the sorted document ids of each segment, and a document's ``place`` is its offset in that array.
    ``postings`` has one row per segment and term, with the ``places`` that contain the term and their ``impacts``
    (scores before IDF weighting). ``pair_lists`` has one row per segment and precomputed term pair.
    """

    path: str
    postings: DataFrame
    rosters: DataFrame
    pair_lists: DataFrame
    n_documents: int
    last_segment: int


class PostingList(NamedTuple):
    """The in-memory posting list of one term in one segment."""

    weight: int
    term: str
    max_score: int
    places: np.ndarray
    impacts: np.ndarray

    def scores_at(self, places: np.ndarray) -> np.ndarray:
        """Look up the term's score in the given documents by binary search, returning 0 where it does not occur."""
        idx = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(
            self.places[idx] == places, self.impacts[idx] * np.int64(self.weight), 0
        )


class PairList(NamedTuple):
    """The maximum combined score of two terms in any document of a segment, and the top documents containing both."""

    joint_max: int
    places: np.ndarray


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms in each text by counting term starts in the bytes, which is much faster than regex matching."""
    return pa.array(
        [
            (b" " + text.as_py()).translate(_TERM_MASK_TABLE).count(b" x")
            for text in texts
        ],
        pa.int64(),
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[tuple]]:
    """Yield segments of about ``segment_bytes`` as (row id, doc id, normalised text), skipping texts without terms."""
    buffer, n_bytes = [], 0
    for batch in batches:
        for row_id, doc_id, text in zip(
            batch["row_id"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]
        ):
            if normalized := text.as_py().translate(_NORMALIZE_TABLE).strip():
                buffer.append((row_id, doc_id, normalized))
                n_bytes += len(normalized) + _BYTES_PER_DOCUMENT
            if n_bytes >= segment_bytes:
                yield buffer
                buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def write_index(
    documents: DataFrame,
    path: str,
    saturation: int = SATURATION,
    length_percent: int = LENGTH_PERCENT,
    segment_bytes: int = SEGMENT_BYTES,
) -> LexicalIndex:
    """Index the full ``text`` of each row by ``doc_id`` and write the index to the new directory ``path``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Rows whose text is
    null, empty or has no terms are skipped. Every other row is a separate document, so a duplicate or null id can be
    ranked more than once. A text larger than a segment closes its segment and is never split. Other columns are
    ignored, and an empty table produces an index that returns no results.
    """
    texts = (
        documents.where(F.col("text").isNotNull())
        .select(
            F.monotonically_increasing_id(),
            F.col("doc_id").cast("bigint"),
            _valid_text().cast("binary"),
        )
        .toDF("row_id", "doc_id", "text")
    )
    lengths = texts.select(F.arrow_udf(_count_terms, "bigint")("text").alias("length"))
    n_documents, n_terms = lengths.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _iter_segments(batches, segment_bytes):
            row_ids, doc_ids, normalized = zip(
                *sorted(docs, key=lambda row: (row[1] is None, row[1] or 0))
            )
            tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
            terms = tokens.flatten().dictionary_encode()
            segment = min(row_ids)
            keys = (
                terms.indices.to_numpy().astype(np.int64) * len(docs)
                + tokens.value_parent_indices().to_numpy()
            )
            keys, tf = np.unique(keys, return_counts=True)
            term_ids, places = np.divmod(keys, len(docs))
            # Use Python integers, because document length times document count can overflow 64 bits.
            norms = np.array(
                [
                    length_percent * n * n_documents // n_terms
                    for n in tokens.value_lengths().tolist()
                ]
            )
            impacts = (
                10**9
                * tf
                // (1000 * tf + saturation * (100 - length_percent + norms[places]))
            )
            offsets = np.searchsorted(
                term_ids, np.arange(len(terms.dictionary) + 1)
            ).astype(np.int32)
            postings = [
                np.full(len(terms.dictionary), segment),
                terms.dictionary,
                np.diff(offsets),
                np.maximum.reduceat(impacts, offsets[:-1]),
                *(
                    pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                    for values in (places, impacts)
                ),
                pa.nulls(len(terms.dictionary)),
            ]
            yield pa.record_batch(postings, _SEGMENT_SCHEMA)
            yield pa.RecordBatch.from_pylist(
                [{"segment": segment, "doc_ids": doc_ids}], _SEGMENT_SCHEMA
            )

    texts.mapInArrow(build_segments, from_arrow_schema(_SEGMENT_SCHEMA)).write.parquet(
        f"{path}/segments"
    )
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load a persisted index with the latest version of its pair lists, if any."""
    segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )
    segment_doc_ids = segments.select("segment", "doc_ids").dropna()
    n_documents, last_segment = segment_doc_ids.agg(
        F.sum(F.array_size("doc_ids")), F.max("segment")
    ).first()
    latest_paths = [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{path}/pairs/*/{SUCCESS_MARKER}")[-1:]
    ]
    pair_lists = spark.read.schema(from_arrow_schema(_PAIR_SCHEMA)).parquet(
        *latest_paths
    )
    postings = segments.drop("doc_ids").dropna(subset="term")
    return LexicalIndex(
        path, postings, segment_doc_ids, pair_lists, n_documents or 0, last_segment or 0
    )


def _get_query_term_weights(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return ``item_id, term, weight`` for each query's distinct indexed terms that have a positive IDF weight."""
    lowercased = F.translate(
        _valid_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.array_distinct(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0))
    query_terms = queries.select(
        F.col("item_id").cast("bigint"), F.explode(terms).alias("term")
    ).distinct()
    distinct_terms, _ = broadcast_if_small(query_terms.select("term").distinct())
    idf_ratio = (2 * index.n_documents + 2) / (2 * F.sum("n_documents") + 1)
    weights = (
        index.postings.join(distinct_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))
        .where(F.col("weight") > 0)
    )
    # Repartition so that AQE can split the skewed join when a term occurs in most queries.
    return checkpoint_iteration(
        query_terms.join(weights.repartition(F.xxhash64("term")), "term")
    )


def _to_posting_lists(rows: pa.Table) -> list[PostingList]:
    scalars = zip(
        *(rows[name].to_pylist() for name in ("weight", "term", "max_impact"))
    )
    return [
        PostingList(
            weight,
            term,
            weight * max_impact,
            places.values.to_numpy(),
            impacts.values.to_numpy(),
        )
        for (weight, term, max_impact), places, impacts in zip(
            scalars, rows["places"], rows["impacts"]
        )
    ]


def intersect_postings(first: PostingList, second: PostingList) -> PairList:
    """Build the pair list of two terms. The maximum score may come from a document that contains only one of them."""
    places = np.intersect1d(first.places, second.places, assume_unique=True)
    joint_scores = first.scores_at(places) + second.scores_at(places)
    joint_max = max(int(joint_scores.max(initial=0)), first.max_score, second.max_score)
    return PairList(
        joint_max, places[np.argsort(-joint_scores, kind="stable")[:PAIR_LIST_DEPTH]]
    )


def write_pair_lists(
    index: LexicalIndex, query_log: DataFrame, block_terms: int = BLOCK_TERMS
) -> LexicalIndex:
    """Precompute and write the term-pair intersections for a query log, superseding any previous version.

    The number of pairs is linear in query length, not quadratic. Queries that were not in the log use whichever of
    their pairs are available, and fall back to single-term maximum scores for the rest.
    """

    def intersect_lists(key: tuple, rows: pa.Table) -> pa.Table:
        postings_by_term = {
            postings.term: postings for postings in _to_posting_lists(rows)
        }
        pairs = [
            {"segment": key[0].as_py(), "term": term, "partner": partner}
            | intersect_postings(
                postings_by_term[term], postings_by_term[partner]
            )._asdict()
            for term, partners in zip(postings_by_term, rows["partners"].to_pylist())
            for partner in partners
            if partner in postings_by_term
        ]
        return pa.Table.from_pylist(pairs, _PAIR_SCHEMA)

    partner_window = (
        Window.partitionBy("item_id")
        .orderBy("weight", "term")
        .rowsBetween(1, PARTNERS_PER_TERM)
    )
    pairs = checkpoint_iteration(
        _get_query_term_weights(index, query_log)
        .withColumn(
            "partner", F.collect_list(F.struct("term", "weight")).over(partner_window)
        )
        .select("term", "weight", F.explode("partner").alias("partner"))
        .distinct()
    )
    block = F.pmod(
        F.xxhash64("term", "partner"), F.lit(1 + pairs.count() // block_terms)
    ).alias("block")
    required_terms, _ = broadcast_if_small(
        pairs.select(block, "term", "weight", F.col("partner.term").alias("partner"))
        .unionByName(pairs.select(block, "partner.*"), allowMissingColumns=True)
        .groupBy("block", "term", "weight")
        .agg(F.collect_list("partner").alias("partners"))
    )
    grouped = index.postings.join(required_terms, "term").groupBy("segment", "block")
    writer = grouped.applyInArrow(
        intersect_lists, from_arrow_schema(_PAIR_SCHEMA)
    ).write.options(**MARK_SUCCESS)
    writer.parquet(next_version_path(query_log.sparkSession, f"{index.path}/pairs"))
    return read_index(query_log.sparkSession, index.path)


def prefix_upper_bounds(
    lists: Sequence[PostingList], pairs: Mapping[tuple[str, str], PairList]
) -> list[int]:
    """Return, for each n from 0, an upper bound on the score that the first n terms contribute to any document.

    The n-th term is added to the bound for the preceding terms either alone or paired with an earlier term, whichever
    gives the tighter bound.
    """
    bounds = [0]
    for last, postings in enumerate(lists):
        bound = bounds[last] + postings.max_score
        intermediate_sum = 0
        for first in reversed(range(max(last - PARTNERS_PER_TERM, 0), last)):
            if pair := pairs.get((lists[first].term, postings.term)):
                bound = min(bound, bounds[first] + intermediate_sum + pair.joint_max)
            intermediate_sum += lists[first].max_score
        bounds.append(bound)
    return bounds


def _kth_best_score(scores: np.ndarray, k: int) -> int:
    """Return the k-th highest score as the top-k threshold, or 1 if there are fewer than k scores."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 1


def estimate_initial_threshold(
    lists: Sequence[PostingList], pairs: Mapping[tuple[str, str], PairList], k: int
) -> int:
    """Return the k-th best score among a few candidates, taken from the rarest pairs and then the rarest terms."""
    adjacent_pairs = (
        pairs.get((first.term, second.term))
        for first, second in zip(lists[-2::-1], lists[::-1])
    )
    n_candidates = _CANDIDATES_PER_RESULT * k
    sources = [*filter(None, adjacent_pairs), *lists[::-1]]
    candidates = np.unique(
        np.concatenate([source.places[:n_candidates] for source in sources])[
            :n_candidates
        ]
    )
    return _kth_best_score(sum(postings.scores_at(candidates) for postings in lists), k)


def max_score(
    lists: Sequence[PostingList], bounds: Sequence[int], k: int, threshold: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run MaxScore on one segment and return the top-k document offsets, their scores and the number of postings read.

    Documents below the threshold are pruned. Those equal to it are kept, since they may win the tie-break on id.
    """
    n_non_essential = bisect_left(bounds, threshold) - 1
    accumulators = np.zeros(
        max(postings.places[-1] for postings in lists) + 1, np.int64
    )
    for postings in lists[n_non_essential:]:
        accumulators[postings.places] += postings.impacts * np.int64(postings.weight)
    places = np.flatnonzero(accumulators).astype(np.int32)
    scores = accumulators[places]
    n_read = sum(len(postings.places) for postings in lists[n_non_essential:])
    for n_remaining in range(n_non_essential, 0, -1):
        threshold = max(threshold, _kth_best_score(scores, k))
        is_candidate = scores + bounds[n_remaining] >= threshold
        places = places[is_candidate]
        scores = scores[is_candidate] + lists[n_remaining - 1].scores_at(places)
        n_read = n_read + len(places)
        if not len(places):
            break
    top_k = np.argsort(-scores, kind="stable")[
        : min(k, np.count_nonzero(scores >= threshold))
    ]
    return places[top_k], scores[top_k], n_read


def search(
    index: LexicalIndex, queries: DataFrame, k: int, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return the top k documents per query (``item_id``, ``text``) as ``item_id, rank, doc_id, score``, ranked from 1.

    A score is the sum, over the query's distinct terms, of the impact times floor(1000 ln((2N + 2) / (2 df + 1))).
    Only positive scores are ranked, so a query that is null, empty or has no indexed terms returns no rows. Ties are
    broken by ascending id, nulls last. Rows with the same ``item_id``, including null, are merged into one query.
    Other columns are ignored. Each task holds one segment's posting lists for a block of queries with about
    ``block_terms`` terms in total.
    """

    def search_segment(key: tuple, rows: pa.Table, pair_rows: pa.Table) -> pa.Table:
        pair_keys = zip(pair_rows["term"].to_pylist(), pair_rows["partner"].to_pylist())
        top_places = (places.values.to_numpy() for places in pair_rows["places"])
        pairs = dict(
            zip(
                pair_keys, map(PairList, pair_rows["joint_max"].to_pylist(), top_places)
            )
        )
        rows = rows.sort_by([("weight", "ascending"), ("term", "ascending")])
        lists_by_query = defaultdict(list)
        for postings, term_queries in zip(
            _to_posting_lists(rows), rows["askers"].to_pylist()
        ):
            for query in term_queries:
                lists_by_query[query["item_id"], query["threshold"]].append(postings)
        hits = []
        for (item_id, threshold), lists in lists_by_query.items():
            threshold = threshold or estimate_initial_threshold(lists, pairs, k)
            places, scores, _ = max_score(
                lists, prefix_upper_bounds(lists, pairs), k, threshold
            )
            hits.append(
                {
                    "segment": key[0].as_py(),
                    "item_id": item_id,
                    "place": places,
                    "score": scores,
                }
            )
        return pa.Table.from_pylist(hits, _HIT_SCHEMA)

    spark = queries.sparkSession
    query_terms = _get_query_term_weights(index, queries)
    block = F.pmod(
        F.xxhash64("item_id"), F.lit(1 + query_terms.count() // block_terms)
    ).alias("block")
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    ranking = spark.createDataFrame(
        [], "item_id bigint, rank int, doc_id bigint, score bigint"
    ).limit(0)
    start = 0
    stop = spark.sparkContext.defaultParallelism * _ROWS_PER_TASK
    while start <= index.last_segment:
        in_wave = F.col("segment").between(start, stop - 1)
        thresholds = ranking.where(F.col("rank") == k).select(
            "item_id", F.col("score").alias("threshold")
        )
        queries_by_term, _ = broadcast_if_small(
            query_terms.join(thresholds, "item_id", "left")
            .groupBy(block, "term", "weight")
            .agg(F.collect_list(F.struct("item_id", "threshold")).alias("askers"))
        )
        pair_lists = (
            index.pair_lists.where(in_wave)
            .join(queries_by_term.select("block", "term").toDF("block", "term"), "term")
            .join(
                queries_by_term.select("block", "term").toDF("block", "partner"),
                ["block", "partner"],
                "left_semi",
            )
        )
        hits = (
            index.postings.where(in_wave)
            .join(queries_by_term, "term")
            .groupBy("segment", "block")
            .cogroup(pair_lists.groupBy("segment", "block"))
            .applyInArrow(search_segment, from_arrow_schema(_HIT_SCHEMA))
            .join(index.rosters.where(in_wave), "segment")
            .withColumn(
                "doc_id", F.transform("place", lambda offset: F.get("doc_ids", offset))
            )
            .select("item_id", F.inline(F.arrays_zip("doc_id", "score")))
        )
        top_k = (
            hits.unionByName(ranking.drop("rank"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
        )
        ranking = checkpoint_iteration(top_k.select(*ranking.columns))
        start = stop
        stop = stop * WAVE_GROWTH_FACTOR
    return ranking


def benchmark_document_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Index all documents and return the top k per benchmark item, to show where its text appears in the corpus."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    path = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/lexical-index-{uuid4().hex}"
    )
    index = write_index(repartition_small_scan(documents, "doc_id"), path)
    return search(write_pair_lists(index, items), items, k)
