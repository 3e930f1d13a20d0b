"""Streaming jobs: results equal the batch jobs, across batches and a restart."""

from __future__ import annotations

import os

import pytest

from grocerlens.plans import sales
from grocerlens.streaming import owner_monthly
from grocerlens.workspace import read_table


def _write_parts(df, folder, prefix, parts, column):
    """Write ``df`` as ``parts`` Parquet files under ``folder/staged``, split by ``column`` modulo parts."""
    import glob
    import os
    import shutil

    os.makedirs(f"{folder}/staged", exist_ok=True)
    names = []
    for i in range(parts):
        staging = f"{folder}/staging_{prefix}_{i}"
        df.where(f"pmod({column}, {parts}) = {i}").coalesce(1).write.parquet(staging)
        part = glob.glob(f"{staging}/part-*.parquet")[0]
        name = f"{prefix}_{i:03d}.parquet"
        shutil.copy(part, f"{folder}/staged/{name}")
        names.append(name)
    return names


def _arrive(folder, names):
    """Make staged files visible to the stream, as if they had just been written."""
    import os
    import shutil

    os.makedirs(f"{folder}/src", exist_ok=True)
    for name in names:
        shutil.copy(f"{folder}/staged/{name}", f"{folder}/src/{name}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Four batches: no snapshot, a snapshot after the last batch, and a snapshot
# with one batch of updates after it.
@pytest.mark.parametrize("compact_every", [100, 2, 3])
def test_monthly_stream_with_late_lines_and_restart(spark, sf001, scratch, compact_every):
    lines = read_table(spark, sf001, "pos_lines")
    # Lines split by receipt number across files, so each file holds lines
    # from all years: every file after the first brings late lines.
    names = _write_parts(lines, scratch, "pos_lines", 4, "trans_no")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(scratch, names[:2])
    owner_monthly.start_owner_monthly_stream(
        spark, f"{scratch}/src", out, ckpt, files_per_batch=1, compact_every=compact_every
    ).awaitTermination()
    # More files arrive while the job is stopped; the restart resumes from the
    # checkpoint and must neither lose nor repeat lines.
    _arrive(scratch, names[2:])
    owner_monthly.start_owner_monthly_stream(
        spark, f"{scratch}/src", out, ckpt, files_per_batch=1, compact_every=compact_every
    ).awaitTermination()
    expected = {100: [], 2: [1, 3], 3: [2]}[compact_every]
    assert owner_monthly.finished_snapshots(spark, out) == expected
    _same(owner_monthly.current_owner_monthly(spark, out), sales.owner_monthly_sales(sales.prepare_transactions(lines)))


def test_unfinished_snapshot_is_ignored(spark, sf001, scratch):
    lines = read_table(spark, sf001, "pos_lines")
    names = _write_parts(lines, scratch, "pos_lines", 3, "trans_no")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(scratch, names)
    owner_monthly.start_owner_monthly_stream(
        spark, f"{scratch}/src", out, ckpt, files_per_batch=1, compact_every=2
    ).awaitTermination()
    assert owner_monthly.finished_snapshots(spark, out) == [1]
    # A snapshot folder left without its completion marker, as a failed write
    # would leave it, holds made-up wrong totals and must not be used.
    broken = f"{out}/snapshots/batch_id=2"
    spark.createDataFrame([(1, 2016, 1, 0)], "card_no bigint, y int, m int, sales int").write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert owner_monthly.finished_snapshots(spark, out) == [1]
    _same(owner_monthly.current_owner_monthly(spark, out), sales.owner_monthly_sales(sales.prepare_transactions(lines)))
