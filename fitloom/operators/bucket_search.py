"""Search the hash buckets that vectors probe, to find close pairs or nearest neighbours.

Candidate pairs are never materialized as rows. The vectors of a cell are grouped into one task, each bucket is compared
by matrix multiplication, and only qualifying pairs are emitted. A cell member is a query (``seeks``) with a remaining
probe ``budget``, a candidate (``offers``), or both. An oversized cell is split into tiles. Every pair falls in exactly
one tile, so task size stays bounded and no candidate is lost. A pair that collides in several tables is emitted only by
the first, which avoids a shuffle to deduplicate. Shuffled rows carry just the vector; its hashes for the other tables
are recomputed if it has a match.

The number of cells that a vector probes grows with the table. Close sparse vectors can be grouped more cheaply by
prefix filtering: the first entry that they share must be in the prefix of both (Bayardo et al., WWW 2007). The hash
tables still determine which pairs qualify, so the result is the same.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import Rows, SparseRows, normalize_rows
from fitloom.operators.hyperplanes import HashTables, Sides, bucket_codes
from fitloom.operators.skew import broadcast_if_small

CELL_KEYS = ["table_no", "code"]
DISTANCE_DECIMALS = 9
# Probing sends a cell more queries than it has candidates, so a tile holds this many times more queries.
QUERIES_PER_CANDIDATE = 4
# Minimum bucket size at which pivot-based pruning pays off in a nearest-neighbour search.
LARGE_BUCKET_ROWS = 2048
# Cosines per matrix product, small enough to fit in the CPU cache.
_COSINES_PER_PRODUCT = 1 << 16
_PAIRS_PER_BATCH = 1 << 16
_HASH_BATCH_ROWS = 1 << 12
_PIVOT_DISTANCES_PER_BATCH = 1 << 22
# Exceeds the combined rounding error of a few distances derived from cosines near 1.
_CHORD_TOLERANCE = 5e-7
# Prefix filtering is used only if it replicates the sparse vectors by at most this factor.
_MAX_ENTRY_COPIES = 8

# Query indices and candidate indices within a tile, and the distances between them.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def rounded_cosine_distances(cosines: np.ndarray) -> np.ndarray:
    """Return one minus the cosines, rounded so that parallel vectors tie at exactly 0."""
    return np.abs(np.round(1 - cosines, DISTANCE_DECIMALS))


def _assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each query across one row of its cell's tile grid and each candidate across one column."""
    large_cells, no_large_cells = broadcast_if_small(
        members.groupBy(*CELL_KEYS)
        .agg(
            F.ceil(F.count_if("seeks") / (QUERIES_PER_CANDIDATE * tile_rows))
            .cast("int")
            .alias("n_tile_rows"),
            F.ceil(F.count_if("offers") / tile_rows).cast("int").alias("n_tile_cols"),
        )
        .filter(F.greatest("n_tile_rows", "n_tile_cols") > 1)
    )
    if no_large_cells:
        return members.withColumns({"tile_row": F.lit(0), "tile_col": F.lit(0)})

    n_rows = F.greatest("n_tile_rows", F.lit(1))
    n_cols = F.greatest("n_tile_cols", F.lit(1))
    own_row = F.pmod(F.hash("id"), n_rows)
    own_col = F.pmod(F.hash("id"), n_cols)
    is_query = F.col("seeks")
    is_candidate = F.col("offers")
    step = F.col("step")
    in_own_row = F.col("tile_row") == own_row
    in_own_col = F.col("tile_col") == own_col
    # Non-negative steps enumerate the member's row as a query; negative steps enumerate its column as a candidate.
    steps = F.sequence(
        F.when(is_candidate, -n_rows).otherwise(0),
        F.when(is_query, n_cols).otherwise(0) - 1,
    )
    return (
        members.join(large_cells, CELL_KEYS, "left")
        .withColumn("step", F.explode(steps))
        .withColumn("tile_row", F.when(step < 0, -1 - step).otherwise(own_row))
        .withColumn("tile_col", F.when(step < 0, own_col).otherwise(step))
        .filter(~(is_query & (step < 0) & in_own_row))
        .withColumns(
            {"seeks": is_query & in_own_row, "offers": is_candidate & in_own_col}
        )
        .select(*members.columns, "tile_row", "tile_col")
    )


def _group_by_label(items: np.ndarray, labels: np.ndarray) -> dict[int, np.ndarray]:
    """Group items by label, preserving their order within each group."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(items[order], starts[1:])))


def _iter_cosine_batches(
    unit_vectors: Rows, queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of queries with their cosine similarities to all candidates."""
    candidate_vectors = unit_vectors[candidates]
    batch_size = max(_COSINES_PER_PRODUCT // len(candidates), 16)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        yield batch, unit_vectors[batch].products(candidate_vectors)


def _iter_close_pairs(
    unit_vectors: Rows,
    buckets: Iterable[tuple[np.ndarray, np.ndarray]],
    threshold: float,
) -> Iterator[_Pairs]:
    """Yield batches of each bucket's query-candidate pairs within ``threshold``, allowing for rounding error."""
    min_cosine = 1 - threshold - 10.0**-DISTANCE_DECIMALS
    buffer = []
    n_buffered = 0
    for queries, candidates in buckets:
        for batch, cosines in _iter_cosine_batches(unit_vectors, queries, candidates):
            if len(matches := np.flatnonzero(cosines >= min_cosine)):
                rows, columns = np.divmod(matches, len(candidates))
                buffer.append(
                    (
                        batch[rows],
                        candidates[columns],
                        rounded_cosine_distances(cosines[rows, columns]),
                    )
                )
                n_buffered += len(matches)
            if n_buffered >= _PAIRS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _load_sorted_by_id(
    batches: Iterator[pa.RecordBatch], rows_cls: type[Rows]
) -> tuple[pa.Table, Rows]:
    """Load members and vectors sorted by id. Batches are released as read, so no vector is held more than twice."""
    member_batches, vector_batches = [], []
    for batch in batches:
        vector_batches.append(rows_cls.unpack(batch["packed"].to_numpy(False)))
        # Copy the other columns, because they share memory with the packed vectors.
        member_batches.append(batch.drop_columns("packed").take(np.arange(len(batch))))
    members = pa.Table.from_batches(member_batches)
    rows = rows_cls.stacked(vector_batches)
    vector_batches.clear()
    order = np.argsort(members["id"].to_numpy(), kind="stable")
    return members.take(order), rows[order]


class _Tile:
    """The members of one tile as arrays sorted by id, so that comparing indices is equivalent to comparing ids."""

    def __init__(self, batches: Iterator[pa.RecordBatch], tables: HashTables) -> None:
        self.members, self.rows = _load_sorted_by_id(batches, tables.kind)
        self.tables, self.table_no = tables, self.members["table_no"][0].as_py()
        self.ids = self.members["id"].to_numpy()
        self.seekers, self.offers = (
            np.flatnonzero(self.members[role].to_numpy())
            for role in ("seeks", "offers")
        )
        self.units = normalize_rows(self.rows)

    @cached_property
    def sides(self) -> Sides:
        batches = np.array_split(
            np.arange(len(self.rows)), 1 + len(self.rows) // _HASH_BATCH_ROWS
        )
        return Sides(
            *map(
                np.concatenate,
                zip(
                    *(
                        self.tables.sides(self.rows[batch], self.table_no)
                        for batch in batches
                    )
                ),
            )
        )

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bucket, yield the queries that probe it and the candidates it contains."""
        planes = slice(self.tables.cell_bits, None)
        budgets = self.members["budget"].to_numpy()
        query_groups = _group_by_label(
            *self.sides.probes(self.seekers, budgets[self.seekers], planes)[:2]
        )
        candidate_groups = _group_by_label(
            self.offers, bucket_codes(self.sides.signs[self.offers, planes])
        )
        return (
            (query_groups[code], candidates)
            for code, candidates in candidate_groups.items()
            if code in query_groups
        )

    def entries(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each prefix entry, return the queries and candidates indexed under it."""
        entries = self.members["entry"].to_numpy()
        query_groups, candidate_groups = (
            _group_by_label(side, entries[side]) for side in (self.seekers, self.offers)
        )
        return [
            (query_groups[entry], candidates)
            for entry, candidates in candidate_groups.items()
            if entry in query_groups
        ]

    def is_probed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each query probes its paired candidate's bucket in any table. Identical vectors always do."""
        packed = self.rows.pack().dictionary_encode()
        vector_ids = packed.indices.to_numpy()[np.stack([left, right])]
        is_probed = vector_ids[0] == vector_ids[1]
        if len(unequal := np.flatnonzero(~is_probed)):
            unique_ids, inverse = np.unique(vector_ids[:, unequal], return_inverse=True)
            rows = self.tables.kind.unpack(
                packed.dictionary.take(unique_ids).to_pylist()
            )
            for table_no in range(len(self.tables)):
                is_probed[unequal] |= self.tables.sides(rows, table_no).reach(*inverse)
                if is_probed.all():
                    break
        return is_probed

    def first_meetings(
        self,
        left: np.ndarray,
        right: np.ndarray,
        distances: np.ndarray,
        symmetric: bool = False,
    ) -> _Pairs:
        """Drop pairs that collide in an earlier table. If ``symmetric``, keep each pair once, lower id first."""
        is_new = (
            (left < right) | ~self.sides.reach(right, left)
            if symmetric
            else np.ones(len(left), bool)
        )
        if self.table_no:
            unique_indices, inverse = np.unique(
                np.stack([left, right]), return_inverse=True
            )
            for sides in (
                self.tables.sides(self.rows[unique_indices], table_no)
                for table_no in range(self.table_no)
            ):
                is_new &= ~(
                    sides.reach(*inverse) | (symmetric and sides.reach(*inverse[::-1]))
                )
        left, right = (
            (np.minimum(left, right), np.maximum(left, right))
            if symmetric
            else (left, right)
        )
        return left[is_new], right[is_new], distances[is_new]


def _search_tiles(
    members: DataFrame,
    tables: HashTables,
    tile_rows: int,
    search_fn: Callable[[_Tile], Iterator[_Pairs]],
) -> DataFrame:
    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = _Tile(batches, tables)
        for left, right, distances in search_fn(tile):
            yield pa.record_batch(
                {
                    "seeker_id": tile.ids[left],
                    "offer_id": tile.ids[right],
                    "distance": distances,
                }
            )

    by_tile = _assign_tiles(members, tile_rows).groupBy(
        "code", "table_no", "tile_row", "tile_col"
    )
    return by_tile.applyInArrow(
        search_tile, "seeker_id bigint, offer_id bigint, distance double"
    )


def find_close_pairs(
    members: DataFrame,
    tables: HashTables,
    tile_rows: int,
    threshold: float,
    symmetric: bool,
) -> DataFrame:
    """Return ``seeker_id, offer_id, distance`` for each distinct probed pair strictly closer than ``threshold``."""

    def find_close_in_tile(tile: _Tile) -> Iterator[_Pairs]:
        return (
            tile.first_meetings(*pairs, symmetric)
            for pairs in _iter_close_pairs(tile.units, tile.buckets(), threshold)
        )

    return _search_tiles(members, tables, tile_rows, find_close_in_tile).filter(
        F.col("distance") < threshold
    )


class TopKCandidates:
    """Track the k nearest candidates seen for each unit vector, and the number of cosines computed.

    Each pair is encoded as one exact sort key, ordered by rounded distance and then by index, so breaking ties costs
    nothing extra.
    """

    def __init__(self, unit_vectors: Rows, k: int) -> None:
        self.units = unit_vectors
        self.k = k
        self.ranks = np.full((len(unit_vectors), k), np.inf)
        self.n_compared = 0

    def search(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Update each query's top k from ``candidates``, which must be ascending. Pruning never changes the result."""
        use_pivots = len(candidates) >= LARGE_BUCKET_ROWS and len(
            queries
        ) >= 4 * math.isqrt(len(candidates))
        (self.compare_by_pivots if use_pivots else self.compare_all)(
            queries, candidates
        )

    def compare_all(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        self.n_compared += len(queries) * len(candidates)
        for batch, cosines in _iter_cosine_batches(self.units, queries, candidates):
            can_improve = (
                self._rank(cosines.max(axis=1), candidates[0]) < self.ranks[batch, -1]
            )
            merged = np.hstack(
                [
                    self.ranks[batch[can_improve]],
                    self._rank(cosines[can_improve], candidates),
                ]
            )
            self.ranks[batch[can_improve]] = np.partition(merged, self.k - 1)[
                :, : self.k
            ]

    def compare_by_pivots(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Group the candidates by nearest pivot, and prune groups using the triangle inequality.

        The distance to a candidate has two lower bounds: the distance to its pivot minus the group's radius, and half
        the difference between the distances to that pivot and to the query's nearest pivot. Each query searches its
        nearest pivot's group first to get a tight bound early.
        """
        stride = math.isqrt(len(candidates))
        pivots = candidates[::stride]
        batch_size = _PIVOT_DISTANCES_PER_BATCH // stride
        nearest = [
            (chords.argmin(axis=1), chords.min(axis=1))
            for chords in self._chords(candidates, pivots)
        ]
        assignments, radii = map(np.concatenate, zip(*nearest))
        # Split groups into chunks ordered by lowest id, so that the first chunk resolves a large set of ties.
        chunks = sorted(
            (chunk[0], pivot_no, radii[chunk].max(), candidates[chunk])
            for pivot_no, group in _group_by_label(
                np.arange(len(candidates)), assignments
            ).items()
            for chunk in np.array_split(group, math.ceil(len(group) / (2 * stride)))
        )
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            chords = np.vstack(list(self._chords(batch, pivots))).T.copy()
            nearest_pivots = chords.argmin(axis=0)
            min_chords = chords.min(axis=0)
            for is_nearest_pivot in (True, False):
                for _, pivot_no, radius, chunk in chunks:
                    active = np.flatnonzero(
                        (nearest_pivots == pivot_no) == is_nearest_pivot
                    )
                    lower_bounds = np.maximum(
                        chords[pivot_no, active] - radius,
                        (chords[pivot_no, active] - min_chords[active]) / 2,
                    )
                    max_cosines = (
                        1 - np.maximum(lower_bounds - _CHORD_TOLERANCE, 0) ** 2 / 2
                    )
                    self.compare_all(
                        batch[active][
                            self._rank(max_cosines, chunk[0])
                            < self.ranks[batch[active], -1]
                        ],
                        chunk,
                    )

    def pairs(self) -> _Pairs:
        queries, slots = np.isfinite(self.ranks).nonzero()
        scaled_distances, candidates = np.divmod(
            self.ranks[queries, slots].astype(np.int64), len(self.units)
        )
        return queries, candidates, scaled_distances / 10.0**DISTANCE_DECIMALS

    def _rank(self, cosines: np.ndarray, candidates: np.ndarray | int) -> np.ndarray:
        return (
            np.rint((1 - cosines) * 10.0**DISTANCE_DECIMALS) * len(self.units)
            + candidates
        )

    def _chords(self, rows: np.ndarray, pivots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield Euclidean distances to the pivots. Unlike cosine distances, these satisfy the triangle inequality."""
        self.n_compared += len(rows) * len(pivots)
        return (
            np.sqrt(np.maximum(2 - 2 * cosines, 0))
            for _, cosines in _iter_cosine_batches(self.units, rows, pivots)
        )


def find_nearest_pairs(
    members: DataFrame, tables: HashTables, tile_rows: int, k: int
) -> DataFrame:
    """Return ``seeker_id, offer_id, distance`` for distinct probed pairs that include each query's k nearest."""

    def find_nearest_in_tile(tile: _Tile) -> Iterator[_Pairs]:
        top_k = TopKCandidates(tile.units, k)
        for queries, candidates in tile.buckets():
            top_k.search(queries, candidates)
        yield tile.first_meetings(*top_k.pairs())

    return _search_tiles(members, tables, tile_rows, find_nearest_in_tile)


def find_nearest_by_inverted_index(
    vectors: DataFrame, tables: HashTables, tile_rows: int, k: int, threshold: float
) -> DataFrame | None:
    """Return probed pairs of sparse ``vectors`` that include each query's k nearest below ``threshold``.

    The result may contain duplicates, and the threshold must be below 1. Returns None if the vectors have too many
    entries, or their entries are too common, for this to be cheaper than shuffling them to their cells.
    """

    @F.arrow_udf("array<int>")
    def get_prefix_indices(packed: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(SparseRows.unpack(packed.to_numpy(False)))
        return unit_vectors.leading_indices((1 - threshold) ** 2 - _CHORD_TOLERANCE)

    def find_nearest_in_tile(tile: _Tile) -> Iterator[_Pairs]:
        top_k = TopKCandidates(tile.units, k)
        entries = tile.entries()
        for queries, candidates in entries:
            top_k.search(queries, candidates)
        pairs = top_k.pairs()
        left, right, distances = (array[pairs[2] < threshold] for array in pairs)
        # The few queries with an unprobed neighbour in their top k fall back to scanning all their close candidates.
        needs_rescan = (
            np.bincount(left[~tile.is_probed(left, right)], minlength=len(tile.ids)) > 0
        )
        yield tuple(array[~needs_rescan[left]] for array in (left, right, distances))
        rescan_groups = (
            (queries[needs_rescan[queries]], candidates)
            for queries, candidates in entries
            if needs_rescan[queries].any()
        )
        for left, right, distances in _iter_close_pairs(
            tile.units, rescan_groups, threshold
        ):
            is_probed = tile.is_probed(left, right)
            yield left[is_probed], right[is_probed], distances[is_probed]

    members = vectors.select(
        "*", F.posexplode(get_prefix_indices("packed")).alias("copy_no", "entry")
    )
    packed_bytes = F.length("packed")
    entry_stats = members.groupBy("entry").agg(
        F.count("*").alias("n_members"),
        (F.count_if("seeks").cast("double") * F.count_if("offers")).alias("n_pairs"),
        F.sum(packed_bytes).alias("sent_bytes"),
        F.sum(F.when(F.col("copy_no") == 0, packed_bytes)).alias("own_bytes"),
    )
    n_members, n_pairs, shuffle_bytes, input_bytes = entry_stats.agg(
        *(F.zeroifnull(F.sum(c)) for c in entry_stats.columns[1:])
    ).first()
    if (
        shuffle_bytes > _MAX_ENTRY_COPIES * input_bytes
        or n_pairs > LARGE_BUCKET_ROWS * n_members
    ):
        return None
    cell_columns = {
        "table_no": F.lit(0),
        "code": F.pmod(F.xxhash64("entry"), F.lit(1 + n_members // tile_rows)),
    }
    return _search_tiles(
        members.drop("copy_no").withColumns(cell_columns),
        tables,
        tile_rows,
        find_nearest_in_tile,
    )
