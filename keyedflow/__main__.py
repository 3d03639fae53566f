"""Run one job from the command line and write its result as parquet.

    python -m keyedflow list
    python -m keyedflow run clicks_per_site /data/topics /out/clicks-per-site
    python -m keyedflow run site_articles /data/topics /out/quarvel --param site=quarvel
    python -m keyedflow publish urls_visited /data/topics /out

Jobs are looked up by name in the batch job modules and the stream jobs.
``publish`` writes to the job's own output name, below a folder or in Kafka.
Parameters are ``name=value`` and take the type of their default.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from keyedflow.operators.running import staged_rows_removed
from keyedflow.outputs import publish
from keyedflow.plans import accounts, articles, audience, clicks, colors, lateness, names, prices, text
from keyedflow.streaming import jobs as stream_jobs

MODULES = [text, names, colors, prices, clicks, accounts, articles, audience, lateness, stream_jobs]


def available() -> dict:
    """Jobs taking ``(spark, data_dir, ...)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not any(p.endswith("_path") or p == "out_dir" for p in params):
                found[name] = fn
    return found


def typed(job, params: dict[str, str]) -> dict:
    """Parameters given as text, in the types of the job's defaults."""
    readers = {int: int, float: float, dt.datetime: dt.datetime.fromisoformat}
    defaults = inspect.signature(job).parameters
    return {name: readers.get(type(defaults[name].default), str)(value) for name, value in params.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyedflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for command in ("run", "publish"):
        job = sub.add_parser(command)
        job.add_argument("job")
        job.add_argument("data_dir")
        job.add_argument("output")
        job.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    jobs = available()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    params = typed(jobs[args.job], dict(p.split("=", 1) for p in args.param))
    spark = SparkSession.builder.appName(f"keyedflow-{args.job}").getOrCreate()
    if args.command == "publish":
        publish(spark, args.job, args.data_dir, args.output, **params)
        return
    with staged_rows_removed(spark):
        jobs[args.job](spark, args.data_dir, **params).write.parquet(args.output)


if __name__ == "__main__":
    main()
