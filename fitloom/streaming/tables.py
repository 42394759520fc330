"""A Parquet table with exactly-once updates from streaming micro-batches."""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.storage import get_file_system, glob_paths, rename, write_small_file

COMPACTION_INTERVAL = 8


class _Segment(NamedTuple):
    """Metadata for one write: its directory, compaction level and live buckets."""

    folder: str
    level: int
    buckets: list[int]


class MicroBatchTable:
    """A Parquet table with exactly-once micro-batch commits, whose cost scales with batch size rather than history.

    Rows are hash-bucketed on ``bucket_by``, with the bucket count fixed at the first run's shuffle partition count.
    A batch reads and writes only the buckets it affects. Each commit writes a new segment directory, followed by a
    small manifest listing the table's segments. A batch retried after a failure starts from the preceding manifest,
    so nothing is lost or applied twice. Whenever ``merge_every`` segments accumulate at one level they are compacted,
    which keeps the segment count logarithmic. Rows with equal ``keys`` are merged using the aggregates in ``combine``,
    so a batch can write only its delta; other columns take the latest value. Without keys, the table keeps all rows.

    Obsolete data written by this run is deleted. Data left by earlier runs is only listed, by ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
        combine: Mapping[str, Column] | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.bucket_by = bucket_by
        self.combine = combine or {}
        self.merge_every = merge_every
        self.schema = schema if isinstance(schema, str) else schema.toDDL()
        self.n_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) if bucket_by else 1
        )
        self._written: set[str] = set()

        # Manifest names sort by batch ID, then attempt. A stream never replays more than the last two batches.
        latest_manifests = {
            int(name.split("-")[-2]): name
            for name in glob_paths(spark, f"{path}/batch-*.json")
        }
        self._layers_after: dict[int, list[_Segment]] = {}
        for batch_id in sorted(latest_manifests)[-3:]:
            fs, manifest_path = get_file_system(spark, latest_manifests[batch_id])
            input_stream = fs.open(manifest_path)
            self.n_buckets, segments = json.loads(input_stream.readAllBytes())
            input_stream.close()
            self._layers_after[batch_id] = [_Segment(*segment) for segment in segments]

    def bucket(self) -> Column:
        """Return the column expression for a row's bucket ID."""
        return (
            F.pmod(F.hash(self.bucket_by), F.lit(self.n_buckets))
            if self.bucket_by
            else F.lit(0)
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return max(self._layers_after, default=-1) + 1

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, optionally limited to ``buckets``."""
        return self._rows(self._layers(before), buckets)

    def commit(
        self, df: DataFrame, batch_id: int, replacing: Collection[int] = ()
    ) -> None:
        """Append ``df``, overwriting the buckets in ``replacing``. Can be passed directly to ``foreachBatch``."""
        pruned = (
            old._replace(buckets=sorted(set(old.buckets) - set(replacing)))
            for old in self._layers(batch_id)
        )
        segments = [
            segment
            for segment in (*pruned, self._write(df, batch_id, level=0))
            if segment.buckets
        ]
        while (
            len(segments) >= self.merge_every
            and segments[-self.merge_every].level == segments[-1].level
        ):
            compacted_df = self._rows(segments[-self.merge_every :], None)
            segments[-self.merge_every :] = [
                self._write(compacted_df, batch_id, segments[-1].level + 1)
            ]

        prefix = f"{self.path}/batch-{batch_id:012d}"
        temp_path = f"{self.path}/draft-{uuid4().hex}"
        write_small_file(self.spark, temp_path, json.dumps([self.n_buckets, segments]))
        rename(
            self.spark,
            temp_path,
            f"{prefix}-{len(glob_paths(self.spark, f'{prefix}-*')):04d}.json",
        )
        self._layers_after = {batch_id - 1: self._layers(batch_id), batch_id: segments}
        self._delete_own_but(self._layers(batch_id) + segments)

    def finish(self) -> DataFrame:
        """Return the table after its stream succeeds. No batch will be replayed, so only the last snapshot is kept."""
        self._delete_own_but(self._layers(None))
        return self.read()

    def superseded(self) -> list[str]:
        """List directories a retention job can delete: those not needed to read the table or replay its last batch."""
        live_dirs = {
            segment.folder
            for segment in self._layers(None) + self._layers(self.next_batch() - 1)
        }
        segment_paths = glob_paths(self.spark, f"{self.path}/rows-*")
        return [
            segment_path
            for segment_path in segment_paths
            if segment_path.rpartition("/")[2] not in live_dirs
        ]

    def _layers(self, before: int | None) -> list[_Segment]:
        batch_ids = [
            batch_id
            for batch_id in self._layers_after
            if before is None or batch_id < before
        ]
        return self._layers_after[max(batch_ids)] if batch_ids else []

    def _folders(
        self, segments: list[_Segment], buckets: Collection[int] | None = None
    ) -> list[str]:
        selected_buckets = range(self.n_buckets) if buckets is None else set(buckets)
        return [
            f"{self.path}/{segment.folder}/_bucket={bucket}"
            for segment in segments
            for bucket in segment.buckets
            if bucket in selected_buckets
        ]

    def _rows(
        self, segments: list[_Segment], buckets: Collection[int] | None
    ) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, _batch bigint").parquet(
            *self._folders(segments, buckets)
        )
        columns = df.columns[:-1]
        if self.keys and (self.combine or len(segments) > 1):
            agg_exprs = {
                name: F.max_by(name, "_batch")
                for name in columns
                if name not in self.keys
            } | self.combine
            df = df.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
        return df.select(*columns)

    def _write(self, df: DataFrame, batch_id: int, level: int) -> _Segment:
        segment_dir = f"rows-{batch_id:012d}-{uuid4().hex}"
        bucketed_df = df.withColumns(
            {"_batch": F.lit(batch_id).cast("bigint"), "_bucket": self.bucket()}
        )
        # Rebalance to keep the file count per bucket low while still splitting buckets skewed by a hot key.
        bucketed_df = (
            bucketed_df.hint("rebalance", "_bucket") if self.bucket_by else bucketed_df
        )
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.path}/{segment_dir}")
        bucket_paths = glob_paths(self.spark, f"{self.path}/{segment_dir}/_bucket=*")
        segment = _Segment(
            segment_dir, level, [int(path.rpartition("=")[2]) for path in bucket_paths]
        )
        self._written.update([f"{self.path}/{segment_dir}", *self._folders([segment])])
        return segment

    def _delete_own_but(self, live_segments: list[_Segment]) -> None:
        obsolete_paths = self._written - {
            *self._folders(live_segments),
            *(f"{self.path}/{segment.folder}" for segment in live_segments),
        }
        for obsolete_path in obsolete_paths:
            fs, hadoop_path = get_file_system(self.spark, obsolete_path)
            fs.delete(hadoop_path, True)
        self._written -= obsolete_paths
