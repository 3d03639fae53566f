"""Running aggregates: one output row per input record (a changelog).

A running count, sum or other reduction per key is a prefix scan in a per-key order. A window
partitioned by the key alone would put every record of a hot key into one task,
so the order is cut into buckets (ranges of the first order column) and the
window is partitioned by (key, bucket):

1. rows are shuffled once by (key, bucket) and sorted by the order; the values inside
   the bucket are reduced up to each row there, and the result is checkpointed;
2. the buckets' results (one row per key and bucket) are reduced up to each bucket
   of the key, which is a small table;
3. each row joins its own result with that of all earlier buckets of its key, from
   that table.

Without a key there is one order for all rows, cut into buckets all the same.

Copies of a record (equal in the copy columns) sort next to each other, so they
are recognised in the same window and counted once, without a separate shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.config import ensure_checkpoint_dir

BUCKET = "_bucket"


def repeats_previous(window, copy_cols: list[str]) -> Column:
    """True when the previous row of ``window`` is equal in ``copy_cols``: the
    row is a copy of a record already seen."""
    same = [F.lag(F.col(c)).over(window) == F.col(c) for c in copy_cols]
    return F.coalesce(reduce(lambda a, b: a & b, same), F.lit(False))


def join_per_bucket(rows: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Join a table of one row per (key, bucket) back onto the rows. Spark
    broadcasts the table if its size allows."""
    return rows.join(per_bucket, on=[*keys, BUCKET], how="inner")


def stage(data: DataFrame) -> DataFrame:
    """Checkpoint the windowed rows into the cluster's checkpoint folder.

    Both the per-row side and the per-bucket totals read them, so the input is
    scanned, parsed and shuffled once (Spark does not reliably reuse the shared
    shuffle of two branches of one plan), and the written rows survive the
    loss of executors. Inside ``staged_rows_removed`` they go once the result is written.
    """
    ensure_checkpoint_dir(data.sparkSession)
    staged = data.checkpoint(eager=True)
    note_staged(staged._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return staged


def note_staged(folder: str) -> None:
    """Let the innermost ``staged_rows_removed`` block remove ``folder``, which a job has made."""
    if _STAGED.get() is not None:
        _STAGED.get().append(folder)


# Folders staged by the jobs of the innermost ``staged_rows_removed`` block.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staged_rows_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the rows that jobs staged inside it. Write the
    jobs' results within the block."""
    token = _STAGED.set([])
    try:
        yield
    finally:
        for folder in _STAGED.get():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _STAGED.reset(token)


def with_bucket(rows: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Add the bucket column and drop rows with a null key or bucket, which have
    no running value."""
    data = rows.withColumn(BUCKET, bucket)
    return data.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, BUCKET]]))


def _same(result: Column) -> Column:
    return result


@dataclass(frozen=True)
class Reducer:
    """A way to reduce values that can be done in parts.

    ``within`` aggregates values and ``across`` the results of parts, in their order; ``finish`` and
    ``finish_across`` turn what these give into results. ``join`` puts two results
    together, the earlier one first. Null results are those of no values and are never
    joined. Set ``ordered`` if the order of values matters."""

    within: Callable[[Column], Column]
    across: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    ordered: bool = False
    finish: Callable[[Column], Column] = _same
    finish_across: Callable[[Column], Column] = _same


def _first(values: Column) -> Column:
    return F.first(values, ignorenulls=True)


TOTAL = Reducer(F.sum, F.sum, lambda a, b: a + b)
GREATEST = Reducer(F.max, F.max, F.greatest)
LEAST = Reducer(F.min, F.min, F.least)
FIRST = Reducer(_first, _first, lambda a, b: a, ordered=True)
LIST = Reducer(F.collect_list, F.collect_list, F.concat, ordered=True, finish_across=F.flatten)


def reducing(join: Callable[[Column, Column], Column]) -> Reducer:
    """A reducer from an associative function of two values, for reductions that Spark has
    no aggregate for. Every row reduces the values of its bucket anew, so keep buckets small."""

    def folded(values: Column) -> Column:
        return F.aggregate(F.slice(values, F.lit(2), F.size(values)), F.get(values, 0), join)

    return Reducer(F.collect_list, F.collect_list, join, ordered=True, finish=folded, finish_across=folded)


def running(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    results: dict[str, tuple[Reducer, Column]],
    copy_cols: list[str] | None = None,
    before: bool = False,
    many_keys: bool = False,
) -> DataFrame:
    """Add a column for each of ``results``: its values over the rows of the same key up to
    and including this row, in ``order``, reduced. With ``before`` this row is left out, which
    reducers that depend on the order do not support.

    ``bucket`` must not decrease along ``order`` within a key (for example the
    minute of a timestamp that leads the order, or a range of offsets).
    ``copy_cols`` name the columns equal for copies of a record; copies are
    dropped. ``order`` must end with those columns so that it is total. ``keys`` may be empty.
    Set ``many_keys`` where keys grow in number with the rows, such as words: the table of the
    buckets' results then grows like the rows, so it is shuffled with them, never broadcast.
    """
    if before and any(reducer.ordered for reducer, _ in results.values()):
        raise ValueError("before=True needs reducers that do not depend on the order")
    data = with_bucket(rows, keys, bucket).withColumns({f"_value_{out}": value for out, (_, value) in results.items()})
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    if copy_cols:
        data = data.withColumn("_copy", repeats_previous(within, copy_cols)).where(~F.col("_copy")).drop("_copy")
    so_far = within.rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    data = stage(data.withColumns({f"_local_{out}": r.finish(r.within(F.col(f"_value_{out}")).over(so_far)) for out, (r, _) in results.items()}))

    def of_bucket(out: str, reducer: Reducer) -> Column:
        if reducer.ordered:  # the result at the bucket's last row
            return F.max_by(f"_local_{out}", F.struct(*order))
        return reducer.finish(reducer.within(F.col(f"_value_{out}")))

    parts = data.groupBy(*keys, BUCKET).agg(*[of_bucket(out, r).alias(f"_part_{out}") for out, (r, _) in results.items()])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # Aggregates that give a value for no rows, such as lists, must not do so for the first bucket.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(BUCKET)) == 1
    carried = {out: r.finish_across(r.across(F.col(f"_part_{out}")).over(earlier)) for out, (r, _) in results.items()}
    carry = parts.select(*keys, BUCKET, *[F.when(~first, found).alias(f"_carry_{out}") for out, found in carried.items()])
    joined = join_per_bucket(data, carry.hint("merge") if many_keys else carry, keys)
    for out, (reducer, _) in results.items():
        carried, own = F.col(f"_carry_{out}"), F.col(f"_local_{out}")
        joined = joined.withColumn(out, F.when(carried.isNull(), own).when(own.isNull(), carried).otherwise(reducer.join(carried, own)))
    return joined.drop(BUCKET, *[f"_{part}_{out}" for out in results for part in ("value", "local", "carry")])


def running_total(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    amount: Column | None = None,
    out: str = "count",
    copy_cols: list[str] | None = None,
    many_keys: bool = False,
) -> DataFrame:
    """Add ``out``: the running sum of ``amount`` (1 when None), as BIGINT. See ``running``."""
    amount = F.lit(1) if amount is None else amount
    return running(rows, keys, order, bucket, {out: (TOTAL, amount.cast("bigint"))}, copy_cols, many_keys=many_keys)


def with_previous(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    columns: list[str],
    out: str = "previous",
    copy_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the ``order`` and other ``columns`` of the row before this one of the same
    key, as a struct; null for a key's first row. See ``running``."""
    return running(rows, keys, order, bucket, {out: (GREATEST, F.struct(*order, *columns))}, copy_cols, before=True)
