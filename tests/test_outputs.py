"""Every job's output can be written under its name and read back, and leaves nothing else."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same, rows_of

from keyedflow.__main__ import main, typed
from keyedflow.outputs import OUTPUTS, as_records, publish
from keyedflow.plans import clicks
from keyedflow.sources.sinks import read_kept


def _staged(spark) -> list[str]:
    root = spark.sparkContext.getCheckpointDir()
    folder = root.removeprefix("file:") if root else ""
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


@pytest.mark.parametrize("job", OUTPUTS)
def test_output_holds_the_jobs_rows(spark, small_dir, tmp_path, job):
    output, before = OUTPUTS[job], _staged(spark)
    publish(spark, job, small_dir, str(tmp_path))
    assert _staged(spark) == before
    expected = output.job(spark, small_dir)
    assert_same(rows_of(spark.read.parquet(f"{tmp_path}/{output.name}").select(*expected.columns)), rows_of(expected))
    names = {output.name, f"{output.name}-quarantine"} if output.quarantine else {output.name}
    assert set(os.listdir(tmp_path)) == names


def test_records_to_publish(spark, small_dir):
    pages = as_records(clicks.urls_visited(spark, small_dir)).selectExpr("cast(value as string) v").first()["v"]
    assert pages.startswith('{"url":"')
    routed = as_records(clicks.route_by_content(spark, small_dir), "target")
    assert {r["topic"] for r in routed.select("topic").distinct().collect()} == {"articles", "classified-ads", "other-events"}


def test_parameters_take_the_type_of_their_default(spark, small_dir, tmp_path):
    found = typed(clicks.clicks_per_hour_lookup, {"site": "7", "start": "2026-04-08T00:00:00+00:00"})
    assert found["site"] == "7" and found["start"].day == 8
    main(["publish", "clicks_per_site", small_dir, str(tmp_path), "--param", "bucket_seconds=3600"])
    assert os.listdir(tmp_path) == ["clicks-per-site"]


@pytest.mark.parametrize("lookup,table", [(clicks.clicks_per_hour_lookup, "hourly-clicks")])
def test_kept_table_is_found_again(spark, small_dir, lookup, table):
    first = rows_of(lookup(spark, small_dir, table=table))
    other = spark.newSession()
    again = lookup(other, small_dir, table=table)
    assert_same(rows_of(again), first)
    builds = os.listdir(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + f"/{table}")
    assert len(builds) == 1
    assert read_kept(other, table).count() >= len(first) > 0
