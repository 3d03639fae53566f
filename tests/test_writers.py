"""Writers: each output holds what its job returns, and existing outputs are
never replaced."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from helpers import assert_same, rows_of

from keyedflow.plans import clicks, colors
from keyedflow.sources.sinks import keep_table, read_kept


def test_rekeyed_writer_groups_sites(spark, small_dir, tmp_path):
    path = str(tmp_path / "by-site")
    rekeyed = clicks.rekey_by_site(spark, small_dir)
    clicks.write_rekeyed(rekeyed, path)
    from pyspark.sql import functions as F

    written = spark.read.parquet(path)
    assert_same(rows_of(written.select(*rekeyed.columns)), rows_of(rekeyed))
    files = written.select("key", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("key").count().where("count > 3").count() == 0
    assert all("key=" in name for name in os.listdir(path) if not name.startswith(("_", ".")))


def test_kept_color_counts(spark, small_dir, tmp_path):
    colors.count_by_value_job(spark, small_dir, str(tmp_path / "changelog"))
    assert_same(rows_of(read_kept(spark, "color-counts")), rows_of(colors.count_by_value_final(spark, small_dir)))


def test_kept_tables_are_clustered_for_lookups(spark, tmp_path):
    """Every file of a day is sorted by site, so one site's rows lie together."""
    rows = spark.range(0, 60_000, numPartitions=7).selectExpr(
        "concat('site-', pmod(id * 7919, 500)) AS site", "id AS count", "pmod(id, 3) AS window_day"
    )
    table = keep_table(rows, "clustered", ["window_day"], root=str(tmp_path), cluster_by="site")
    assert_same(rows_of(table.select("site", "count", "window_day")), rows_of(rows))
    files = [os.path.join(folder, f) for folder, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    assert len(files) == 3
    for path in files:
        sites = pq.read_table(path, columns=["site"], partitioning=None)["site"].to_pylist()
        assert len(set(sites)) > 100 and sites == sorted(sites)
