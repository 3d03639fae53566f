"""Streams count every record once, whatever the order of arrival and after a crash."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from keyedflow.plans import accounts, colors
from keyedflow.streaming import jobs


def test_records_landed_out_of_time_order(spark, small_dir, tmp_path):
    """Three files in partition order, so that most records are far behind the
    newest one seen, and copies of some in a fourth."""
    picks = spark.read.parquet(f"{small_dir}/color_picks.parquet")
    target = f"{tmp_path}/color_picks.parquet"
    for part in (2, 1, 0):
        picks.where(F.col("partition") % 3 == part).coalesce(1).write.mode("append").parquet(target)
        counted = jobs.count_by_value_stream(spark, str(tmp_path), run_dir=f"{tmp_path}/run")
    picks.where("partition = 0").coalesce(1).write.mode("append").parquet(target)
    counted = jobs.count_by_value_stream(spark, str(tmp_path), run_dir=f"{tmp_path}/run")
    expected = rows_of(colors.count_by_value_final(spark, small_dir))
    assert expected
    assert_same(rows_of(counted), expected)


@pytest.mark.parametrize("name", ["color-counts", "account-state", "user-events-with-accountstate"])
def test_restart_after_a_crash(spark, small_dir, tmp_path, name):
    """The last batch's commit record and half of its output are missing."""
    job, final = {
        "color-counts": (jobs.count_by_value_stream, colors.count_by_value_final),
        "account-state": (jobs.account_state_upsert, accounts.latest_per_key),
        "user-events-with-accountstate": (jobs.enrich_with_state_stream, accounts.enrich_with_state),
    }[name]
    run = str(tmp_path / "run")
    job(spark, small_dir, run_dir=run)
    last = max(glob.glob(f"{run}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    output = glob.glob(f"{run}/{name}/batch_id={os.path.basename(last)}/part-*")[0]
    for path in [last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc", output]:
        if os.path.exists(path):
            os.remove(path)
    expected = final(spark, small_dir)
    table = job(spark, small_dir, run_dir=run)
    assert_same(rows_of(table.select(expected.columns)), rows_of(expected))
