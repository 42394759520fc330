"""Cosine similarity search with random hyperplane LSH, over ``feature_vectors``, ``embeddings`` and order baskets.

A vector's hash is the sign of its projection onto each plane's normal. Two vectors form a candidate pair when one
probes the other's bucket in at least one table, so more bits per table give smaller buckets, and more probes or tables
recover the lost recall. ``operators.hyperplanes`` implements the tables and ``operators.bucket_search`` the search.

The module defines distance functions, then the Spark ML estimator and model, then the jobs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector, Vector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType

from fitloom.functions.arrays import all_finite, to_list_array, to_matrix
from fitloom.functions.vectors import (
    DenseRows,
    Rows,
    SparseRows,
    pack_rows,
    rescale_rows,
    sparse_vector,
    normalize_rows,
)
from fitloom.operators.bucket_search import (
    CELL_KEYS,
    find_close_pairs,
    find_nearest_by_inverted_index,
    find_nearest_pairs,
    rounded_cosine_distances,
)
from fitloom.operators.components import checkpoint_and_release
from fitloom.operators.estimators import STAGE_METADATA_GLOB, VECTOR_COL, VectorStage
from fitloom.operators.hyperplanes import (
    BUDGET,
    MAX_BITS_PER_TABLE,
    HashTables,
    Hyperplanes,
    bucket_codes,
    generate_hyperplanes,
    plan_probes,
)
from fitloom.operators.skew import broadcast_if_small
from fitloom.sources.schemas import EMBEDDINGS, FEATURE_VECTORS, LINEITEM
from fitloom.storage import (
    MARK_SUCCESS,
    ensure_checkpoint_dir,
    latest_version_path,
    next_version_path,
)

N_FEATURES = 32
N_TABLES = 3
HASH_LENGTHS = (1, 4, 8, 16)
MATCH_DISTANCE = 0.05
NEIGHBOUR_DISTANCE = 0.1
# Probability of finding a pair at exactly the requested distance. Recall is higher for closer pairs.
TARGET_RECALL = 0.99
EMBEDDING_WIDTH = 64
EMBEDDING_BUCKET_ROWS = 16
BASKET_WIDTH = 1 << 18

INDEX_SCHEMA = "id bigint, visits array<struct<table_no: int, code: bigint, budget: smallint>>, packed binary"
SAVED_INDEX_SCHEMA = "table_no int, code bigint, id bigint, packed binary, shard int"
INDEX_SHARDS = 16
TARGET_BUCKET_ROWS = 512
# A cell groups up to 2^5 buckets, but a table has at least 2^3 cells so that small tables keep some parallelism.
MAX_BITS_WITHIN_CELL, MIN_CELL_BITS = 5, 3
# Approximate number of values in a tile's candidate vectors. A sparse vector is estimated at 256 values.
TILE_NUMBERS, SPARSE_VECTOR_NUMBERS = 1 << 21, 256
# Random plane matrices with more entries than this are regenerated from the seed instead of being stored.
MAX_STORED_ENTRIES = 1 << 17

_DIRECTION_BITS = 44


def _bits_for_bucket_size(n_rows: int, bucket_rows: int) -> int:
    """Return the hash length that gives an average bucket size of one to two times ``bucket_rows``."""
    return min(max(1, (n_rows // bucket_rows).bit_length() - 1), MAX_BITS_PER_TABLE)


def _cell_bits(bits: int) -> int:
    return max(bits - MAX_BITS_WITHIN_CELL, min(bits, MIN_CELL_BITS))


def cosine_distance(a: Column | str, b: Column | str, width: int) -> Column:
    """Return the cosine distance rounded to nine decimals: 1 if either vector is zero, null if either is invalid.

    Matrix products on Arrow batches are over ten times faster here than ``zip_with`` and ``aggregate``.
    """

    @F.arrow_udf("double")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_rows, left_invalid), (right_rows, right_invalid) = DenseRows.checked(
            left, width
        ), DenseRows.checked(right, width)
        cosines = np.einsum(
            "ij,ij->i",
            normalize_rows(rescale_rows(left_rows)).values,
            normalize_rows(rescale_rows(right_rows)).values,
        )
        return pa.array(
            rounded_cosine_distances(cosines), mask=left_invalid | right_invalid
        )

    return distance(a, b)


def hash_distance(
    a: Column | str, b: Column | str, n_tables: int, bits_per_table: int = 1
) -> Column:
    """Return the minimum Hamming distance of two hashes across tables; 0 means that the vectors share a bucket."""
    mismatches = [
        (F.get(a, plane) != F.get(b, plane)).cast("int")
        for plane in range(n_tables * bits_per_table)
    ]
    per_table = [
        sum(mismatches[start : start + bits_per_table])
        for start in range(0, len(mismatches), bits_per_table)
    ]
    return F.array_min(F.array(*per_table))


def _explode_bucket_members(indexed: DataFrame) -> DataFrame:
    """Explode ``visits`` to one row per vector and probe. A vector is a candidate only in its own cell or bucket."""
    probes = indexed.select("id", "seeks", "offers", "packed", F.inline("visits"))
    return probes.withColumn("offers", F.col("offers") & (F.col("budget") == BUDGET))


class _LshParams(VectorStage):
    numHashTables = Param(
        Params._dummy(), "numHashTables", "number of hash tables", TypeConverters.toInt
    )
    bitsPerTable = Param(
        Params._dummy(), "bitsPerTable", "planes per hash table", TypeConverters.toInt
    )
    probeMargin = Param(
        Params._dummy(),
        "probeMargin",
        "searches also cross planes whose margins sum to this",
        TypeConverters.toFloat,
    )
    seed = Param(
        Params._dummy(), "seed", "seed of the drawn planes", TypeConverters.toInt
    )
    planes = Param(
        Params._dummy(),
        "planes",
        "the planes, table after table; drawn unless given",
        TypeConverters.toListListFloat,
    )
    sparse = Param(
        Params._dummy(),
        "sparse",
        "search by non-zero entries; by default if those are few",
        TypeConverters.toBoolean,
    )
    tileRows = Param(
        Params._dummy(),
        "tileRows",
        "larger cells are spread over several tasks",
        TypeConverters.toInt,
    )
    indexShards = Param(
        Params._dummy(),
        "indexShards",
        "number of folders of a saved index",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            outputCol="hashes", numHashTables=1, bitsPerTable=1, probeMargin=0.0, seed=0
        )
        self._setDefault(sparse=False, indexShards=INDEX_SHARDS)

    def getBitsPerTable(self) -> int:
        return self.getOrDefault(self.bitsPerTable)

    def getNumHashTables(self) -> int:
        if self.isDefined(self.planes):
            return len(self.getOrDefault(self.planes)) // self.getBitsPerTable()
        return self.getOrDefault(self.numHashTables)

    def getProbeMargin(self) -> float:
        return self.getOrDefault(self.probeMargin)

    def _holds_ml_vectors(self, df: DataFrame) -> bool:
        return self.getInputCol() in df.columns and isinstance(
            df.schema[self.getInputCol()].dataType, VectorUDT
        )

    def _with_rows(self, df: DataFrame, kind: type[Rows]) -> DataFrame:
        """Add the input column as ``VECTOR_COL``, converted to the dense or sparse layout that ``kind`` expects."""
        if kind is DenseRows:
            return self._with_vector(df)
        if self._holds_ml_vectors(df):
            return df.withColumn(VECTOR_COL, F.unwrap_udt(df[self.getInputCol()]))
        unwrapped = F.struct(F.lit(1), F.lit(None), F.lit(None), VECTOR_COL)
        vector_schema = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
        return self._with_vector(df).withColumn(
            VECTOR_COL, unwrapped.cast(vector_schema)
        )


class HyperplaneLsh(Estimator, _LshParams):
    """Generates random hyperplanes. The data is read only to infer the dimension and whether ML vectors are sparse."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def setNumHashTables(self, value: int) -> Self:
        return self._set(numHashTables=value)

    def setBitsPerTable(self, value: int) -> Self:
        return self._set(bitsPerTable=value)

    def setProbeMargin(self, value: float) -> Self:
        return self._set(probeMargin=value)

    def tuneFor(
        self,
        numRows: int,
        distance: float,
        recall: float = TARGET_RECALL,
        seekerShare: float = 0.25,
    ) -> Self:
        """Size the buckets for ``numRows``, and choose tables and probes that achieve ``recall`` at ``distance``.

        ``seekerShare`` is the fraction of rows that are queries. Pass 1 for ``approxSelfJoin`` only.
        """
        bits = _bits_for_bucket_size(numRows, TARGET_BUCKET_ROWS)
        n_tables, probe_margin = plan_probes(
            bits, _cell_bits(bits), distance, recall, seekerShare
        )
        return self._set(
            bitsPerTable=bits, numHashTables=n_tables, probeMargin=probe_margin
        )

    def _fit(self, dataset: DataFrame) -> "HyperplaneLshModel":
        self._check_output(dataset, "array<int>")
        model = self._copyValues(HyperplaneLshModel())
        bits = self.getBitsPerTable()
        if self.isDefined(self.planes):
            model.setParams(numFeatures=np.shape(self.getOrDefault(self.planes))[-1])
        if not self._holds_ml_vectors(dataset):
            model.setParams(numFeatures=model._width(self._with_vector(dataset)))
        elif not (model.isSet("numFeatures") and model.isSet("sparse")):
            n_stored = F.array_size(f"{VECTOR_COL}.values")
            width = F.mode(
                F.coalesce(f"{VECTOR_COL}.size", F.nullifzero(n_stored)),
                deterministic=True,
            )
            width, avg_stored = (
                self._with_rows(dataset, SparseRows)
                .agg(F.zeroifnull(width), F.avg(n_stored))
                .first()
            )
            inferred = {"numFeatures": width, "sparse": 8 * (avg_stored or 0) < width}
            model.setParams(
                **{
                    name: value
                    for name, value in inferred.items()
                    if not model.isSet(name)
                }
            )

        planes = model.getHashTables().planes
        if planes.n_planes * planes.width == 0 or planes.n_planes % bits:
            raise ValueError(
                f"need whole tables of {bits} planes; got {planes.n_planes} over {planes.width} features"
            )
        if planes.n_planes * planes.width <= MAX_STORED_ENTRIES:
            model.setParams(planes=model.getPlanes().tolist())
        return model


class HyperplaneLshModel(Model, _LshParams):
    """Hashes vectors and runs approximate similarity searches over them.

    Vectors without exactly one finite entry per feature hash to null and are excluded from searches. The joins identify
    vectors by a unique integer column and return ids; the similarity join can also accept and return arbitrary rows.

    ML vectors are hashed by their non-zero entries, and searched that way if ``sparse`` is set. The cost is then
    independent of the dimension: planes too large to store are generated from the seed only at the indices in use.
    """

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def getHashTables(self) -> HashTables:
        bits = self.getBitsPerTable()
        kind = SparseRows if self.getOrDefault(self.sparse) else DenseRows
        matrix = (
            np.array(self.getOrDefault(self.planes))
            if self.isDefined(self.planes)
            else None
        )
        n_planes = self.getNumHashTables() * bits if matrix is None else len(matrix)
        planes = Hyperplanes(
            n_planes, self.getNumFeatures(), self.getOrDefault(self.seed), matrix
        )
        return HashTables(planes, bits, _cell_bits(bits), self.getProbeMargin(), kind)

    def getPlanes(self) -> np.ndarray:
        planes = self.getHashTables().planes
        return planes.columns(np.arange(planes.n_planes), np.arange(planes.width))

    def getNumFeatures(self) -> int:
        if self.isDefined(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        return len(self.getOrDefault(self.planes)[0])

    def getTileRows(self) -> int:
        if self.isDefined(self.tileRows):
            return self.getOrDefault(self.tileRows)
        values_per_row = (
            SPARSE_VECTOR_NUMBERS
            if self.getOrDefault(self.sparse)
            else self.getNumFeatures()
        )
        return max(TILE_NUMBERS // max(values_per_row, N_FEATURES), 1)

    def signs(self, vector: Column | str, kind: type[Rows] = DenseRows) -> Column:
        """Return the side of each plane that an ``array<double>`` lies on: -1, 1, or 0 if it lies on the plane."""
        planes = self.getHashTables().planes

        @F.arrow_udf("array<int>")
        def plane_signs(vectors: pa.Array) -> pa.Array:
            rows, invalid = kind.checked(vectors, planes.width)
            return to_list_array(
                np.sign(planes.products(rescale_rows(rows))).astype(np.int32), invalid
            )

        return plane_signs(vector)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_output(dataset, "array<int>")
        kind = SparseRows if self._holds_ml_vectors(dataset) else DenseRows
        return (
            self._with_rows(dataset, kind)
            .withColumn(self.getOutputCol(), self.signs(VECTOR_COL, kind))
            .drop(VECTOR_COL)
        )

    def _identified(
        self, dataset: DataFrame, idCol: str, kind: type[Rows]
    ) -> DataFrame:
        if not isinstance(dataset.schema[idCol].dataType, IntegralType):
            raise TypeError(f"id column {idCol!r} must hold integers")
        return self._with_rows(dataset, kind).select(
            dataset[idCol].cast("bigint").alias("id"), VECTOR_COL
        )

    def _packed_sparse(self, dataset: DataFrame, idCol: str) -> DataFrame:
        """Return ``id, packed`` for each valid vector, serialized in sparse form."""
        width = self.getNumFeatures()

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, invalid = SparseRows.checked(batch[VECTOR_COL], width)
                yield pa.record_batch(
                    {"id": batch["id"], "packed": rescale_rows(rows).pack()}
                ).filter(~invalid)

        return self._identified(dataset, idCol, SparseRows).mapInArrow(
            pack_batches, "id bigint, packed binary"
        )

    def _index(
        self,
        dataset: DataFrame,
        idCol: str,
        seeks: bool,
        offers: bool,
        by_bucket: bool = False,
    ) -> DataFrame:
        """Hash the valid vectors and list in ``visits`` their own cell in each table and, for queries, all they probe.

        ``seeks`` marks the rows as queries and ``offers`` marks them as candidates.
        """
        tables = self.getHashTables()
        plane_slice = slice(tables.bits if by_bucket else tables.cell_bits)

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, invalid = tables.kind.checked(
                    batch[VECTOR_COL], tables.planes.width
                )
                rows = rescale_rows(rows[np.flatnonzero(~invalid)])
                initial_state = np.arange(len(rows)), np.full(
                    len(rows), BUDGET if seeks else 0, np.int16
                )
                probes = [
                    tables.sides(rows, table_no).probes(*initial_state, plane_slice)
                    for table_no in range(len(tables))
                ]
                table_nos = np.repeat(
                    np.arange(len(tables), dtype=np.int32),
                    [len(row_idx) for row_idx, _, _ in probes],
                )
                row_idx, codes, budgets = map(np.concatenate, zip(*probes))
                fields = {
                    "table_no": table_nos,
                    "code": codes,
                    "budget": budgets if seeks else budgets + BUDGET,
                }
                sorted_probes = (
                    pa.record_batch(fields)
                    .to_struct_array()
                    .take(np.argsort(row_idx, kind="stable"))
                )
                probe_lists = pa.ListArray.from_arrays(
                    np.r_[0, np.bincount(row_idx).cumsum()].astype(np.int32),
                    sorted_probes,
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].filter(~invalid),
                        "visits": probe_lists,
                        "packed": rows.pack(),
                    }
                )

        return (
            self._identified(dataset, idCol, tables.kind)
            .mapInArrow(hash_batches, INDEX_SCHEMA)
            .withColumns({"seeks": F.lit(seeks), "offers": F.lit(offers)})
        )

    def approxNearestNeighbors(
        self,
        dataset: DataFrame,
        key: Vector | Sequence[float],
        k: int,
        idCol: str,
        distCol: str = "distance",
    ) -> DataFrame:
        """Return the ``k`` rows nearest to ``key`` in the buckets it probes, with ``rank_no``. Requires no shuffle."""
        tables = self.getHashTables()
        key = key if isinstance(key, Vector) else DenseVector(key)
        unwrapped = pa.array(
            [VectorUDT().serialize(key)], to_arrow_type(VectorUDT.sqlType())
        )
        key_array = (
            unwrapped if tables.kind is SparseRows else pa.array([key.toArray()])
        )
        key_row, (is_invalid,) = tables.kind.checked(key_array, tables.planes.width)
        if is_invalid:
            raise ValueError(f"the key must have {tables.planes.width} finite entries")
        packed_key = key_row.pack()[0].as_py()

        @F.arrow_udf("double")
        def distance_if_probed(vectors: pa.Array) -> pa.Array:
            rows, invalid = tables.kind.checked(vectors, tables.planes.width)
            rows = rescale_rows(
                tables.kind.unpack([packed_key, *rows.pack().to_pylist()])
            )
            key_idx = np.zeros(len(vectors), int)
            candidate_idx = np.arange(1, len(rows))
            unit_rows = normalize_rows(rows)
            is_probed = np.any(
                [
                    tables.sides(rows, table_no).reach(key_idx, candidate_idx)
                    for table_no in range(len(tables))
                ],
                axis=0,
            )
            return pa.array(
                rounded_cosine_distances(
                    unit_rows.products(unit_rows[key_idx[:1]])[1:, 0]
                ),
                mask=invalid | ~is_probed,
            )

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
        return (
            self._with_rows(dataset, tables.kind)
            .withColumn(distCol, distance_if_probed.asNondeterministic()(VECTOR_COL))
            .where(F.col(distCol).isNotNull())
            .drop(VECTOR_COL)
            .orderBy(distCol, idCol)
            .limit(k)
            .withColumn("rank_no", F.row_number().over(Window.orderBy(distCol, idCol)))
        )

    def approxSimilarityJoin(
        self,
        left: DataFrame,
        right: DataFrame,
        threshold: float,
        idCol: str | None = None,
        distCol: str = "distance",
    ) -> DataFrame:
        """Return pairs closer than ``threshold`` whose left vector probes the right one's bucket, with their distance.

        Pairs are identified by ``left_id`` and ``right_id``. Without ``idCol``, the full rows are returned as
        ``datasetA`` and ``datasetB``. They are joined back after the search to avoid shuffling them for every table.
        """
        ensure_checkpoint_dir(left.sparkSession)
        if idCol is None:
            row_id = F.monotonically_increasing_id().alias("_id")
            vector = self.getInputCol()
            left_with_id = left.select(
                row_id, vector, F.struct("*").alias("datasetA")
            ).checkpoint()
            right_with_id = right.select(
                row_id, vector, F.struct("*").alias("datasetB")
            ).checkpoint()
            return (
                self.approxSimilarityJoin(
                    left_with_id, right_with_id, threshold, "_id", distCol
                )
                .join(
                    left_with_id.select(F.col("_id").alias("left_id"), "datasetA"),
                    "left_id",
                )
                .join(
                    right_with_id.select(F.col("_id").alias("right_id"), "datasetB"),
                    "right_id",
                )
                .select("datasetA", "datasetB", distCol)
            )
        queries = self._index(left, idCol, seeks=True, offers=False)
        indexed = queries.unionByName(
            self._index(right, idCol, seeks=False, offers=True)
        ).checkpoint()
        return self._close_pairs(_explode_bucket_members(indexed), threshold).toDF(
            "left_id", "right_id", distCol
        )

    def approxSelfJoin(
        self, dataset: DataFrame, threshold: float, idCol: str
    ) -> DataFrame:
        """Return ``id_a, id_b, distance`` for close pairs in which either vector probes the other, lower id first."""
        ensure_checkpoint_dir(dataset.sparkSession)
        members = _explode_bucket_members(
            self._index(dataset, idCol, seeks=True, offers=True).checkpoint()
        )
        return self._close_pairs(members, threshold, mutual=True).toDF(
            "id_a", "id_b", "distance"
        )

    def saveIndex(self, dataset: DataFrame, idCol: str, path: str) -> None:
        """Write an index for ``matchIndex``, partitioned into ``indexShards`` shards and sorted by bucket."""
        members = _explode_bucket_members(
            self._index(dataset, idCol, seeks=False, offers=True, by_bucket=True)
        )
        sharded = members.select(
            *CELL_KEYS, "id", "packed", self._shard().alias("shard")
        ).hint("rebalance", "shard")
        sorted_index = sharded.sortWithinPartitions("shard", *CELL_KEYS)
        sorted_index.write.options(**MARK_SUCCESS).partitionBy("shard").parquet(path)

    def _cell_of_bucket(self) -> Column:
        return F.col("code") % 3 ** _cell_bits(self.getBitsPerTable())

    def _shard(self) -> Column:
        return F.pmod(
            F.hash("table_no", self._cell_of_bucket()),
            F.lit(self.getOrDefault(self.indexShards)),
        )

    def matchIndex(
        self, dataset: DataFrame, index: DataFrame, threshold: float, idCol: str
    ) -> DataFrame:
        """Similarity-join a small batch of vectors to a large saved ``index``, giving ``new_id, stored_id, distance``.

        Only the probed shards are read, and within them only the probed buckets are shuffled.
        """
        ensure_checkpoint_dir(dataset.sparkSession)
        new_vectors = dataset.select(idCol, self.getInputCol()).checkpoint()
        probes = _explode_bucket_members(
            self._index(new_vectors, idCol, seeks=True, offers=False, by_bucket=True)
        )
        probed_buckets, _ = broadcast_if_small(probes.select(*CELL_KEYS).distinct())
        shards = [
            shard
            for (shard,) in probed_buckets.select(self._shard()).distinct().collect()
        ]
        candidate_cols = {
            "seeks": F.lit(False),
            "offers": F.lit(True),
            "budget": F.lit(BUDGET).cast("smallint"),
        }
        candidates = (
            index.where(F.col("shard").isin(shards))
            .drop("shard")
            .join(probed_buckets, CELL_KEYS, "left_semi")
        )
        queries = _explode_bucket_members(
            self._index(new_vectors, idCol, seeks=True, offers=False)
        )
        members = queries.unionByName(
            candidates.withColumns({"code": self._cell_of_bucket(), **candidate_cols})
        )
        return self._close_pairs(members, threshold).toDF(
            "new_id", "stored_id", "distance"
        )

    def approxNeighborJoin(
        self,
        keys: DataFrame,
        neighbors: DataFrame,
        k: int,
        idCol: str,
        skipSelf: bool = False,
        threshold: float = math.inf,
    ) -> DataFrame:
        """Return each key's ``k`` nearest probed vectors as ``key_id, neighbour_id, distance, rank_no``.

        Ties go to the lower id. Among neighbours with the same direction only the lowest ids can reach the top ``k``,
        so the rest are skipped, and dense clusters are pruned by distance to pivots. Neither changes the result.

        Only neighbours closer than ``threshold`` are returned. A threshold below 1 allows sparse vectors with few
        entries to be matched through an inverted index instead of being shuffled to every cell that they probe.
        """
        tables = self.getHashTables()
        n_neighbours = k + skipSelf

        # Scaled copies of a vector differ only in the last bits once normalized, far below the precision of a distance.
        @F.arrow_udf("binary")
        def direction_key(packed: pa.Array) -> pa.Array:
            rows = tables.kind.unpack(packed.to_pylist())
            codes = np.stack(
                [
                    bucket_codes(tables.sides(rows, table_no).signs)
                    for table_no in range(len(tables))
                ],
                axis=1,
            )
            rounded = replace(
                rows,
                values=np.rint(np.ldexp(normalize_rows(rows).values, _DIRECTION_BITS)),
            )
            return pc.binary_join_element_wise(rounded.pack(), pack_rows(codes), b"")

        direction_col = {"direction": F.unhex(F.md5(direction_key("packed")))}
        copy_no_col = {
            "copy_no": F.row_number().over(
                Window.partitionBy("direction").orderBy("id")
            )
        }

        def build_sparse_vectors() -> DataFrame:
            """Return the packed vectors flagged as queries or candidates. In a self-join one row can be both."""
            stored = checkpoint_and_release(
                self._packed_sparse(neighbors, idCol).withColumns(direction_col)
            )
            cutoffs = stored.withColumns(copy_no_col).where(
                F.col("copy_no") == n_neighbours + 1
            )
            cutoffs, _ = broadcast_if_small(
                cutoffs.select("direction", F.col("id").alias("first_surplus"))
            )
            is_candidate = F.coalesce(
                F.col("id") < F.col("first_surplus"), F.lit(True)
            ).alias("offers")
            vectors = stored.join(cutoffs, "direction", "left").select(
                "id", "packed", is_candidate
            )
            if keys is neighbors:
                return vectors.withColumn("seeks", F.lit(True))
            queries = checkpoint_and_release(
                self._packed_sparse(keys, idCol)
            ).withColumn("offers", F.lit(False))
            return (
                vectors.where("offers")
                .union(queries)
                .withColumn("seeks", ~F.col("offers"))
            )

        ensure_checkpoint_dir(keys.sparkSession)
        pairs = None
        is_match = F.col("distance") < threshold
        if skipSelf:
            is_match &= F.col("seeker_id") != F.col("offer_id")
        if tables.kind is SparseRows and threshold < 1:
            pairs = find_nearest_by_inverted_index(
                build_sparse_vectors(),
                tables,
                self.getTileRows(),
                n_neighbours,
                threshold,
            )
        if pairs is None:
            candidates = self._index(
                neighbors, idCol, seeks=False, offers=True
            ).withColumns(direction_col)
            candidates = (
                candidates.withColumns(copy_no_col)
                .where(F.col("copy_no") <= n_neighbours)
                .drop(*direction_col, *copy_no_col)
            )
            members = _explode_bucket_members(
                self._index(keys, idCol, seeks=True, offers=False)
                .unionByName(candidates)
                .checkpoint()
            )
            pairs = find_nearest_pairs(
                members, tables, self.getTileRows(), n_neighbours
            ).where(is_match)
        else:
            pairs = pairs.where(is_match).repartition("seeker_id").distinct()
        nearest_first = Window.partitionBy("seeker_id").orderBy("distance", "offer_id")
        ranked = pairs.withColumn("rank_no", F.row_number().over(nearest_first)).where(
            F.col("rank_no") <= k
        )
        return ranked.toDF("key_id", "neighbour_id", "distance", "rank_no")

    def _close_pairs(
        self, members: DataFrame, threshold: float, mutual: bool = False
    ) -> DataFrame:
        if threshold <= 1:
            # Drop zero vectors: they share one bucket in every table, but are at distance 1 even from each other.
            n_zeros = 0 if self.getOrDefault(self.sparse) else self.getNumFeatures()
            members = members.where(F.col("packed") != F.lit(bytes(8 * n_zeros)))
        return find_close_pairs(
            members, self.getHashTables(), self.getTileRows(), threshold, mutual
        )


def lsh_fit_and_hash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a model with three planes, save and reload it, and hash every vector to its three signs."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/hashing-{uuid4().hex}"
    vectors = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )

    fitted = HyperplaneLsh(numFeatures=N_FEATURES, numHashTables=N_TABLES).fit(vectors)
    fitted.save(next_version_path(spark, f"{out_dir}/model"))

    model = HyperplaneLshModel.load(
        latest_version_path(spark, f"{out_dir}/model", STAGE_METADATA_GLOB)
    )
    return model.transform(vectors).select("vec_id", "hashes")


def build_order_baskets(line_items: DataFrame, width: int = BASKET_WIDTH) -> DataFrame:
    """Build a sparse ``basket`` vector per order, with ``n_entries``, summing quantities by part key modulo ``width``.

    Line items without a part key or a finite quantity are ignored. Quantities are aggregated before an order's entries
    are collected, so even a heavily skewed order produces a row of at most ``width`` entries.
    """
    index = F.pmod("l_partkey", F.lit(width)).cast("int").alias("index")
    quantity = F.col("l_quantity")
    entry = F.when(
        F.col("index").isNotNull() & (F.col("value") != 0), F.struct("index", "value")
    )
    basket = sparse_vector(width, F.col("entries.index"), F.col("entries.value"))
    return (
        line_items.groupBy("l_orderkey", index)
        .agg(F.sum(F.when(F.abs(quantity) < math.inf, quantity)).alias("value"))
        .groupBy("l_orderkey")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "l_orderkey",
            F.array_size("entries").alias("n_entries"),
            basket.alias("basket"),
        )
    )


def lsh_sparse_hash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hash every order's basket of parts, a sparse vector in 262,144 dimensions, with a saved and reloaded model."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/sparse-hashing-{uuid4().hex}"
    baskets = build_order_baskets(
        spark.read.schema(LINEITEM).parquet(f"{data_dir}/lineitem.parquet")
    ).checkpoint()

    lsh = HyperplaneLsh(inputCol="basket", numHashTables=N_TABLES)
    if baskets.isEmpty():
        lsh.setParams(numFeatures=BASKET_WIDTH)
    lsh.fit(baskets).save(next_version_path(spark, f"{out_dir}/model"))

    model = HyperplaneLshModel.load(
        latest_version_path(spark, f"{out_dir}/model", STAGE_METADATA_GLOB)
    )
    return model.transform(baskets).drop("basket")


def nearest_baskets(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_DISTANCE
) -> DataFrame:
    """Match each order to the order with the nearest basket by cosine distance, if any is within ``threshold``."""
    line_items = spark.read.schema(LINEITEM).parquet(f"{data_dir}/lineitem.parquet")
    baskets = build_order_baskets(line_items).where(F.col("n_entries") > 0)
    (n_baskets,) = checkpoint_and_release(baskets.groupBy().count()).first()
    lsh = HyperplaneLsh(inputCol="basket", numFeatures=BASKET_WIDTH, sparse=True)
    model = lsh.tuneFor(n_baskets, threshold, seekerShare=0.5).fit(baskets)
    nearest = model.approxNeighborJoin(
        baskets, baskets, 1, "l_orderkey", skipSelf=True, threshold=threshold
    )
    return nearest.drop("rank_no").toDF("l_orderkey", "nearest_order", "distance")


def lsh_similarity_join(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MATCH_DISTANCE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Match unlabelled vectors (null ``response``) to labelled vectors within a cosine distance of ``threshold``."""
    vectors = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    model = (
        HyperplaneLsh(numFeatures=N_FEATURES)
        .tuneFor(vectors.count(), threshold, recall)
        .fit(vectors)
    )
    is_labelled = F.col("response").isNotNull()
    return model.approxSimilarityJoin(
        vectors.where(~is_labelled), vectors.where(is_labelled), threshold, "vec_id"
    )


def lsh_self_join(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MATCH_DISTANCE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find pairs of vectors within a cosine distance of ``threshold`` across the whole table."""
    vectors = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    lsh = HyperplaneLsh(numFeatures=N_FEATURES).tuneFor(
        vectors.count(), threshold, recall, seekerShare=1
    )
    return lsh.fit(vectors).approxSelfJoin(vectors, threshold, "vec_id")


def lsh_batch_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = TARGET_RECALL
) -> DataFrame:
    """Find each unlabelled vector's ``k`` nearest labelled neighbours. Those within 0.1 are almost always found."""
    vectors = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    model = (
        HyperplaneLsh(numFeatures=N_FEATURES)
        .tuneFor(vectors.count(), NEIGHBOUR_DISTANCE, recall)
        .fit(vectors)
    )
    is_labelled = F.col("response").isNotNull()
    nearest = model.approxNeighborJoin(
        vectors.where(~is_labelled), vectors.where(is_labelled), k, "vec_id"
    )
    return nearest.select("key_id", "neighbour_id", "rank_no", "distance")


def embedding_bucket_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each embedding's ``k`` nearest neighbours in its own buckets, sized to about 16 to 32 embeddings each."""
    embeddings = spark.read.schema(EMBEDDINGS).parquet(f"{data_dir}/embeddings.parquet")
    n_valid = embeddings.where(all_finite(F.col("embedding"), EMBEDDING_WIDTH)).count()
    bits = _bits_for_bucket_size(n_valid, EMBEDDING_BUCKET_ROWS)
    lsh = HyperplaneLsh(
        inputCol="embedding",
        numFeatures=EMBEDDING_WIDTH,
        numHashTables=N_TABLES,
        bitsPerTable=bits,
    )
    nearest = lsh.fit(embeddings).approxNeighborJoin(
        embeddings, embeddings, k, "vec_id", skipSelf=True
    )
    return nearest.select(
        F.col("key_id").alias("vec_id"), "rank_no", "neighbour_id", "distance"
    )


def lsh_nearest_to_key(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest vectors that share a bucket with the key, the non-zero vector with the lowest id."""
    vectors = (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .where(all_finite(F.col("features"), N_FEATURES))
        .select("vec_id", "features")
    )
    key_row = (
        vectors.where((F.array_max("features") > 0) | (F.array_min("features") < 0))
        .orderBy("vec_id")
        .first()
    )
    candidates, key = (
        (vectors, key_row.features)
        if key_row
        else (vectors.limit(0), [0.0] * N_FEATURES)
    )
    model = HyperplaneLsh(numFeatures=N_FEATURES, numHashTables=N_TABLES).fit(vectors)
    return model.approxNearestNeighbors(candidates, key, k, "vec_id").select(
        "rank_no", "vec_id", "distance"
    )


def vector_key_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's exact and hash distances to its key, the vector with the lowest id in its dataset."""
    vectors = (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .where(all_finite(F.col("features"), N_FEATURES))
    )
    keys = vectors.groupBy("dataset_id").agg(
        F.min("vec_id").alias("key_id"),
        F.min_by("features", "vec_id").alias("key_features"),
    )
    model = HyperplaneLsh(numFeatures=N_FEATURES, numHashTables=N_TABLES).fit(vectors)
    # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
    return vectors.join(
        keys.repartition(F.xxhash64("dataset_id")), "dataset_id"
    ).select(
        "vec_id",
        "key_id",
        cosine_distance("features", "key_features", N_FEATURES).alias("distance"),
        hash_distance(
            model.signs("features"), model.signs("key_features"), N_TABLES
        ).alias("hash_distance"),
    )


def _bucket_codes_by_length(vector: str) -> Column:
    """Return a finite vector's bucket codes for three tables per hash length, ordered by hash length, then table."""
    planes = generate_hyperplanes(N_TABLES * max(HASH_LENGTHS), N_FEATURES)

    @F.arrow_udf("array<bigint>")
    def codes(vectors: pa.Array) -> pa.Array:
        signs = np.sign(to_matrix(vectors, N_FEATURES) @ planes.T)
        by_table = (
            signs[:, : N_TABLES * bits].reshape(-1, N_TABLES, bits)
            for bits in HASH_LENGTHS
        )
        return to_list_array(np.hstack(list(map(bucket_codes, by_table))))

    return codes(vector)


def lsh_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bucket counts and sizes at several hash lengths, to estimate the cost and skew of a search.

    Candidate pairs are counted from bucket sizes and never materialized. A count that overflows 64 bits is an error.
    """
    buckets = (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .where(all_finite(F.col("features"), N_FEATURES))
        .select(F.posexplode(_bucket_codes_by_length("features")).alias("slot", "code"))
        .groupBy("slot", "code")
        .agg(F.count("*").alias("size"))
    )
    size = F.col("size")
    n_pairs = (F.sum(size.cast("decimal(18, 0)") * (size - 1)) / 2).try_cast("bigint")
    table_stats = buckets.groupBy("slot").agg(
        F.count("*").alias("n_buckets"),
        F.max(size).alias("largest"),
        F.coalesce(
            n_pairs, F.raise_error("more pairs share a bucket than 64 bits can count")
        ).alias("n_pairs"),
    )
    bits = F.get(F.lit(list(HASH_LENGTHS)), (F.col("slot") / N_TABLES).cast("int"))
    table_no = F.col("slot") % N_TABLES
    return table_stats.select(
        bits.alias("bits"),
        table_no.alias("table_no"),
        "n_buckets",
        "largest",
        "n_pairs",
    )


def lsh_recall_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the number of candidates and of true neighbours found at several hash lengths, summed over all keys.

    Each dataset's key is its lowest-id vector and is compared only within that dataset, so the exact search is linear.
    """
    ensure_checkpoint_dir(spark)
    vectors = (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .where(all_finite(F.col("features"), N_FEATURES))
    )
    keys = vectors.groupBy("dataset_id").agg(
        F.min("vec_id").alias("key_id"),
        F.min_by("features", "vec_id").alias("key_features"),
    )
    hashed_keys = keys.withColumn("key_codes", _bucket_codes_by_length("key_features"))
    same_code = F.zip_with(
        "codes", "key_codes", lambda code, key_code: code == key_code
    )
    # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
    compared = (
        vectors.join(hashed_keys.repartition(F.xxhash64("dataset_id")), "dataset_id")
        .where(F.col("vec_id") != F.col("key_id"))
        .withColumn("codes", _bucket_codes_by_length("features"))
        .withColumn("distance", cosine_distance("features", "key_features", N_FEATURES))
        .select("dataset_id", "vec_id", "distance", same_code.alias("same_code"))
        .checkpoint()
    )
    nearest_first = Window.partitionBy("dataset_id").orderBy("distance", "vec_id")
    true_neighbours = compared.withColumn(
        "rank_no", F.row_number().over(nearest_first)
    ).where(F.col("rank_no") <= k)

    is_true_neighbour = F.col("rank_no").isNotNull()
    metrics = []
    for i, bits in enumerate(HASH_LENGTHS):
        is_candidate = F.array_contains(
            F.slice("same_code", i * N_TABLES + 1, N_TABLES), True
        )
        metrics.append(
            F.struct(
                F.lit(bits).alias("bits"),
                F.count_if(is_candidate & ~is_true_neighbour).alias("n_candidates"),
                F.count_if(is_true_neighbour).alias("n_true"),
                F.count_if(is_candidate & is_true_neighbour).alias("n_found"),
            )
        )
    totals = compared.unionByName(true_neighbours, allowMissingColumns=True).agg(
        F.array(*metrics).alias("tallies")
    )
    return totals.select(F.inline("tallies"))
