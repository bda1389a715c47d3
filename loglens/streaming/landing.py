"""Landing-directory sources and helpers to run streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loglens.operators.windows import interval_seconds
from loglens.sources.tables import SCHEMAS


def read_landing(spark: SparkSession, path: str, table: str | StructType = "access_lines",
                 max_files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    """A stream of the files landing in ``path``, read with a declared schema.

    ``max_files_per_trigger`` caps the input of one micro-batch.
    """
    schema = SCHEMAS[table] if isinstance(table, str) else table
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def read_feeds(spark: SparkSession, feed_dirs: dict[str, str], table: str = "feed_events",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream per feed directory, each row tagged with its feed name, merged into one."""
    streams = []
    for feed, path in feed_dirs.items():
        s = read_landing(spark, path, table, max_files_per_trigger)
        streams.append(s.withColumn("feed", F.lit(feed)))
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return merged


@dataclass(frozen=True)
class Schedule:
    """When a streaming job runs.

    Without ``interval`` it processes what has landed, then stops.  With one, such as
    '10 seconds', it looks for new files that often until its query is stopped, and
    calls ``on_report`` with the report so far once per interval.
    """

    interval: str | None = None
    on_report: Callable[[DataFrame], None] | None = None


ONCE = Schedule()


def run(writer: DataStreamWriter, checkpoint: str, report: Callable[[], DataFrame],
        schedule: Schedule = ONCE) -> DataFrame:
    """Run a query from its checkpoint until it ends, and return the report; a failed query raises."""
    writer = writer.option("checkpointLocation", checkpoint)
    if schedule.interval is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return report()
    query = writer.trigger(processingTime=schedule.interval).start()
    try:
        while not query.awaitTermination(interval_seconds(schedule.interval)):
            if schedule.on_report:
                schedule.on_report(report())
    finally:
        query.stop()
    return report()
