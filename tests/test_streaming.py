"""Streaming jobs: feed files in order, stop half way, restart from the checkpoint, compare with batch."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from ledgerlake.sources.batches import append_batch, read_batches, stored_batches

CHUNKS = 6


def _split(source: str, folder, name: str):
    """Write the table as CHUNKS files in arrival order (line position or operation id), oldest first."""
    key = "row_pos" if name == "txn_feed" else "id"
    table = pq.read_table(source).sort_by(key)
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def _staged(tmp_path, source: str, name: str):
    """All chunks written into a hidden folder; the first half moved into the stream folder."""
    staging = tmp_path / f"_staging_{name}"
    paths = _split(source, staging, name)
    live = tmp_path / "lake" / name
    live.mkdir(parents=True)

    def release(upto):
        for p in paths[:upto]:
            target = live / p.name
            if not target.exists():
                os.link(p, target)
                os.utime(target, (os.stat(p).st_mtime, os.stat(p).st_mtime))
    return str(tmp_path / "lake"), release


def _two_runs(release, start):
    release(CHUNKS // 2)
    start().awaitTermination()
    release(CHUNKS)
    start().awaitTermination()


@pytest.fixture(params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def test_batches_appear_whole(spark, tmp_path):
    table, rows = str(tmp_path / "operation"), spark.range(3).toDF("id")
    assert read_batches(spark, table, "id long").count() == 0
    rows.write.parquet(f"{table}/batch=1/attempt=stopped")  # as a run leaves it that stops before its marker
    assert stored_batches(spark, table) == {}
    for _ in range(2):
        append_batch(rows, table, "1")
    append_batch(rows.where("id > 5"), table, "a/b =2")
    assert list(stored_batches(spark, table)) == ["a/b =2", "1"] and read_batches(spark, table, "id long").count() == 3
