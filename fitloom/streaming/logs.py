"""Append-only streaming state whose old rows expire through a per-key cutoff instead of being rewritten."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.streaming.tables import MicroBatchTable

MAX_EXPIRED_FRACTION = 0.25


class ExpiringLog:
    """A bucketed table in which rows expire once they sort before their key's cutoff (``mark``) by ``order_by``.

    Each micro-batch appends its rows and any updated cutoffs. Reads always filter out expired rows. Compaction removes
    them from the files one bucket at a time, once expired and new rows reach ``max_expired_share`` of the existing live
    rows. This caps the storage overhead of expired rows at that fraction and keeps rewrite cost proportional to the
    input. A value of 0 removes rows in the micro-batch in which they expire.
    """

    def __init__(
        self,
        rows: MicroBatchTable,
        order_by: Sequence[str],
        max_expired_share: float = MAX_EXPIRED_FRACTION,
    ) -> None:
        self.rows = rows
        self.key = rows.bucket_by
        self.position = F.struct(*order_by)
        self.max_expired_share = max_expired_share
        schema = self._as_marks(rows.read()).schema
        self.marks = MicroBatchTable(
            rows.spark,
            f"{rows.path}_marks",
            schema,
            [self.key],
            self.key,
            {"mark": F.max("mark")},
        )

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the live rows, optionally as of just before batch ``before`` and limited to ``buckets``."""
        return self._live(
            self.rows.read(before, buckets), self.marks.read(before, buckets)
        )

    def append(
        self,
        rows: DataFrame,
        oldest_retained: DataFrame,
        batch_id: int,
        buckets: Collection[int],
    ) -> None:
        """Append rows in the affected ``buckets`` and advance cutoffs to ``oldest_retained``. Cutoffs never decrease."""
        self.marks.commit(self._as_marks(oldest_retained), batch_id)
        cutoffs = self.marks.read(buckets=buckets)
        is_live = F.col("is_live")
        new_rows = self._live(rows, cutoffs)
        n_live = F.count_if(is_live)
        n_expired = F.count_if(~is_live)
        needs_compaction = (n_expired > 0) & (
            F.count("*") - n_live >= self.max_expired_share * n_live
        )
        existing = self._judged(self.rows.read(batch_id, buckets), cutoffs)
        bucket_flags = (
            existing.unionByName(new_rows, allowMissingColumns=True)
            .groupBy(self.rows.bucket())
            .agg(needs_compaction)
        )
        to_compact = (
            [
                bucket
                for bucket, should_compact in bucket_flags.collect()
                if should_compact
            ]
            if batch_id
            else []
        )
        self.rows.commit(
            new_rows.unionByName(
                self._live(self.rows.read(batch_id, to_compact), cutoffs)
            ),
            batch_id,
            replacing=to_compact,
        )

    def finish(self) -> DataFrame:
        """Return the live rows after the stream has completed successfully."""
        return self._live(self.rows.finish(), self.marks.finish())

    def _as_marks(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.max(self.position).alias("mark"))

    def _judged(self, rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
        # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
        joined = rows.join(cutoffs.repartition(F.xxhash64(self.key)), self.key, "left")
        return joined.select(
            *rows.columns,
            F.coalesce(self.position >= F.col("mark"), F.lit(True)).alias("is_live"),
        )

    def _live(self, rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
        return self._judged(rows, cutoffs).filter("is_live").drop("is_live")
