"""Writers see every partition of every micro-batch once, with one connection each."""

import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from loglens.plans.logs import parse_access_log
from loglens.sinks.writers import Writer
from loglens.sources.tables import read_table
from loglens.streaming import jobs

# Executors can't import test modules, so the class travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recorder(Writer):
    """Leaves a file for every call in ``folder``; with ``fail`` it can't store anything."""

    def __init__(self, folder, fail=False):
        self.folder, self.fail = str(folder), fail

    def note(self, *words):
        open(os.path.join(self.folder, "-".join(map(str, [*words, os.urandom(4).hex()]))), "w").close()

    def open(self, batch_id, partition):
        self.note("open", batch_id, partition)
        return batch_id, partition

    def write(self, connection, rows):
        if self.fail:
            raise RuntimeError("no room")
        self.note("write", *connection, rows.num_rows)
        return rows

    def close(self, connection, error):
        self.note("close", *connection, "failed" if error else "done")

    def calls(self, kind):
        return [n.split("-")[1:-1] for n in os.listdir(self.folder) if n.startswith(kind)]


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    for part in (0, 1):
        lines.where(f"line_id % 2 = {part}").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    os.makedirs(tmp_path / "calls")
    return str(tmp_path / "in")


def test_records_are_stored_once_per_id(spark, small_dir, landing, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stored = jobs.record_store(spark, landing, out, ckpt, max_files_per_trigger=1)
    wanted = {tuple(r) for r in parse_access_log(spark, small_dir).select(*stored.columns).collect()}
    found = [tuple(r) for r in stored.collect()]
    assert set(found) == wanted and len(found) == len(wanted)
    # The last micro-batch comes again after a stop.
    os.remove(f"{out}/stored/batch_id=1/_SUCCESS")
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    assert Counter(tuple(r) for r in jobs.record_store(spark, landing, out, ckpt).collect()) == Counter(found)


def test_writer_sees_each_batch_once(spark, small_dir, landing, tmp_path):
    out, ckpt, store = str(tmp_path / "out"), str(tmp_path / "ckpt"), Recorder(tmp_path / "calls")
    batches = jobs.record_store(spark, landing, out, ckpt, store, max_files_per_trigger=1)
    assert sorted(r.batch_id for r in batches.collect()) == [0, 1]
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    jobs.record_store(spark, landing, out, ckpt, store, max_files_per_trigger=1)
    opened = [tuple(c) for c in store.calls("open")]
    assert len(opened) == len(set(opened)) and {b for b, _ in opened} == {"0", "1"}
    assert sorted(store.calls("close")) == sorted([*c, "done"] for c in opened)
    assert sum(int(c[2]) for c in store.calls("write")) == parse_access_log(spark, small_dir).count()


def test_connection_is_closed_when_storing_fails(spark, landing, tmp_path):
    store = Recorder(tmp_path / "calls", fail=True)
    with pytest.raises(Exception, match="no room"):
        jobs.record_store(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), store)
    assert store.calls("open") and sorted(store.calls("close")) == sorted([*c, "failed"] for c in store.calls("open"))
