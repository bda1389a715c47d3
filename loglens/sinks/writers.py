"""Writers that hand rows to external systems over one connection per partition.

A :class:`Writer` runs on the executors.  For every partition of a micro-batch it is
opened once, gets the rows in blocks and is closed once, also when storing fails.
:func:`write_rows` returns what was stored as rows, so that a job can commit a
micro-batch after all of its partitions and skip one that is delivered again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.streaming.fs import exists


class Writer:
    """The hook for an external store; override what the store needs.

    A task that fails after storing rows runs again with the same batch and
    partition, so stores should replace rows by key or by these two numbers.
    """

    def open(self, batch_id: int, partition: int) -> Any:
        """Open a connection for one partition; what it returns is passed to the other methods."""

    def write(self, connection: Any, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Store some rows and return those to report, by default all of them."""
        return rows

    def close(self, connection: Any, error: BaseException | None) -> None:
        """Close the connection; ``error`` is what ended the partition early, if anything did."""


class RowWriter(Writer):
    """Calls a function of key and value for every pair and reports what it returns as ``message``."""

    def __init__(self, write_pair: Callable[[str, str], str]):
        self.write_pair = write_pair

    def write(self, connection: Any, rows: pa.RecordBatch) -> pa.RecordBatch:
        messages = [self.write_pair(k, v) for k, v in zip(rows["key"].to_pylist(), rows["value"].to_pylist())]
        return pa.RecordBatch.from_arrays([rows["batch_ms"], pa.array(messages, pa.string())], ["batch_ms", "message"])


class FileStore(Writer):
    """A store of records in Parquet files that all writers and readers share.

    Each connection fills one file below its micro-batch, which appears only once it is
    complete.  A repeated task leaves a second file with the same rows: :meth:`table`
    returns one row of each key, from the newest micro-batch that has it.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def open(self, batch_id: int, partition: int) -> dict:
        files, root = FileSystem.from_uri(self.path if ":/" in self.path else f"file://{self.path}")
        return {"files": files, "folder": f"{root}/batch_id={batch_id}", "out": None,
                "name": f"part-{partition:05d}-{TaskContext.get().taskAttemptId()}.parquet"}

    def write(self, connection: dict, rows: pa.RecordBatch) -> pa.RecordBatch:
        if connection["out"] is None:
            connection["files"].create_dir(connection["folder"], recursive=True)
            connection["out"] = connection["files"].open_output_stream(f"{connection['folder']}/_{connection['name']}")
            connection["writer"] = pq.ParquetWriter(connection["out"], rows.schema)
        connection["writer"].write_batch(rows)
        return rows.slice(0, 0)

    def close(self, connection: dict, error: BaseException | None) -> None:
        if connection["out"] is None:
            return
        connection["writer"].close()
        connection["out"].close()
        if error is None:
            connection["files"].move(f"{connection['folder']}/_{connection['name']}", f"{connection['folder']}/{connection['name']}")

    def table(self, schema: StructType, key: str, batches: DataFrame) -> DataFrame:
        """The stored row of each key from the micro-batches in column ``batch_id`` of ``batches``."""
        spark = batches.sparkSession
        names = [f"{self.path}/batch_id={r.batch_id}" for r in batches.distinct().collect()]
        names = [n for n in names if exists(spark, n)]
        if not names:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", self.path).parquet(*names)
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*schema.names), "batch_id").alias("row"))
        return newest.select("row.*")


def write_rows(rows: DataFrame, writer: Writer, batch_id: int, reported: str) -> DataFrame:
    """Pass ``rows`` to ``writer``, partition by partition, and return what it reports.

    ``reported`` names the reported columns and their types.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection, error = writer.open(batch_id, TaskContext.get().partitionId()), None
        try:
            for part in parts:
                yield writer.write(connection, part)
        except BaseException as reason:
            error = reason
            raise
        finally:
            writer.close(connection, error)

    return rows.mapInArrow(run, reported)
