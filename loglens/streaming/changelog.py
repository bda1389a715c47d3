"""An idempotent change log for update-mode streaming aggregations.

In update mode every micro-batch emits the current value of each key that
changed.  ``ChangeLog`` appends those rows to a Parquet table partitioned by
micro-batch id; a batch that is delivered again after a failure finds its
partition already committed and writes nothing.  The current table is the
newest row of each key, read with ``max_by`` so no key is gathered in one
place.

So that reading does not slow down as a long-running stream accumulates
micro-batches, the current table is also kept as snapshots
(``<path>_snapshots/upto=<id>``): a read takes the newest committed snapshot
plus only the micro-batches after it (partition pruning on batch_id), and
writes a new snapshot once ``compact_after`` newer batches have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.streaming.fs import child_names, committed


class ChangeLog:
    """foreachBatch target writing each micro-batch under ``batch_id=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}"
        if committed(batch.sparkSession, target):
            return
        # A folder without the commit marker is this log's own partial write
        # of the same batch from a failed attempt; it is replaced.
        batch.write.mode("overwrite").parquet(target)

    def create(self, rows: DataFrame) -> None:
        """Make the log readable before the first micro-batch, with the columns of ``rows``."""
        if not child_names(rows.sparkSession, self.path):
            self(rows.sparkSession.createDataFrame([], rows.schema), -1)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        names = child_names(spark, self.path)
        ids = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]
        return sorted(i for i in ids if committed(spark, f"{self.path}/batch_id={i}"))

    def _snapshot(self, spark: SparkSession) -> int | None:
        root = f"{self.path}_snapshots"
        ids = [int(n.split("=", 1)[1]) for n in child_names(spark, root) if n.startswith("upto=")]
        done = [i for i in ids if committed(spark, f"{root}/upto={i}")]
        return max(done) if done else None

    def latest(self, spark: SparkSession, keys: Sequence[str], values: Sequence[str],
               compact_after: int = 50) -> DataFrame:
        """The newest value of every key across all committed micro-batches."""
        upto = self._snapshot(spark)
        batches = self._batch_ids(spark)
        newer = [b for b in batches if upto is None or b > upto]
        log = self.read(spark)
        if upto is not None:
            snapshot = spark.read.parquet(f"{self.path}_snapshots/upto={upto}")
            log = log.where(F.col("batch_id") > upto).unionByName(snapshot)
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        current = newest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])
        if len(newer) >= compact_after:
            last = newer[-1]
            (current.withColumn("batch_id", F.lit(last).cast("int"))
             .write.mode("overwrite").parquet(f"{self.path}_snapshots/upto={last}"))
            return self.latest(spark, keys, values, compact_after)
        return current
