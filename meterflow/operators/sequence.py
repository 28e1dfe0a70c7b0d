"""Ordered per-series operations that stay balanced when one series is huge.

A plain ``Window.partitionBy(series)`` puts every row of a series into one
task.  When one meter holds a large share of all rows, that task sorts and
buffers all of it.  The helpers here avoid that:

* :func:`index_rows` numbers the rows of each series (``pos`` from 0 in time
  order).  Rows are numbered inside their day and the numbers are shifted by
  the counts of earlier days (a small table of one row per series and day), so
  a long series is numbered by many tasks, whatever dates stray into it.
* :func:`over_rows` evaluates row-frame window expressions (lags, trailing
  means, differences) inside fixed-size blocks of ``pos``.  Each block also
  receives a copy of the last ``lookback`` rows of the block before it (a
  halo), so frames that reach back at most ``lookback`` rows are exact.
* :func:`fill_forward`, :func:`suffix_min` and :func:`first_at_least` handle
  frames of unbounded length in two levels: inside each block, then across
  blocks through a per-block summary that has one row per (series, block).

All results are exact and independent of the block size, which tests check
by running with tiny blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per block for blocked windows.  One block is one window task, so this
# bounds the rows a single task sorts and buffers.
BLOCK_ROWS = 1 << 17
# Rows per block for searches, which compare a query with every row of a block.
SEARCH_ROWS = 1 << 8

_BLK = "_blk"
_HALO = "_halo"


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DAY = 86_400_000_000


def _is_time(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("timestamp_ntz", "timestamp")


def _order_number(df: DataFrame, col: str) -> Column:
    """The ordering column as a long (microseconds for timestamps), zone-free."""
    if _is_time(df, col):
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(col).cast("timestamp_ntz"))
    return F.col(col).cast("long")


def index_rows(df: DataFrame, key: str, order: str, pos: str = "pos",
               count: str | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``pos``: the 0-based position of each row within its ``key`` in ``order``.

    ``order`` (a timestamp or integer column) must be unique within a key;
    rows where it is null are left out.  Rows are numbered inside their slice,
    a day or ``block_rows`` integers, and the numbers are shifted by the row
    counts of the earlier slices.  The join with these counts and the numbering
    share one shuffle of the rows.  The result depends only on the data, so a
    recomputed partition always gets the same numbers.  With ``count`` set, the
    series length is added under that name.
    """
    width = _DAY if _is_time(df, order) else block_rows
    d = df.withColumn("_u", _order_number(df, order)).withColumn(
        "_slice", F.floor(F.col("_u") / F.lit(width)).cast("long"))
    series = Window.partitionBy(key)
    before = series.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_cnt")).select(
        key, "_slice", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *([F.sum("_cnt").over(series).alias(count)] if count else []))
    local = F.row_number().over(Window.partitionBy(key, "_slice").orderBy("_u")) - 1
    return (d.join(offsets, [key, "_slice"])
            .withColumn(pos, (local + F.col("_off")).cast("long"))
            .drop("_u", "_slice", "_off"))


def series_length(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Row count per key, computed with a partial (map-side) aggregate."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def over_rows(df: DataFrame, key: str, pos: str, lookback: int,
              columns: Callable[[WindowSpec], dict[str, Column]],
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Evaluate window expressions whose frames reach at most ``lookback`` rows back.

    ``columns(w)`` receives the window ``partitionBy(key, block).orderBy(pos)``
    and returns new columns by name.  Rows must carry a dense ``pos`` from
    :func:`index_rows`.
    """
    if lookback < 0 or lookback > block_rows:
        raise ValueError(f"lookback {lookback} must lie between 0 and block_rows {block_rows}")
    blk = F.floor(F.col(pos) / F.lit(block_rows)).cast("long")
    if lookback > 0:
        in_tail = F.pmod(F.col(pos), F.lit(block_rows)) >= F.lit(block_rows - lookback)
        copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    else:
        copies = F.array(F.lit(0))
    parts = (df.withColumn("_copy", F.explode(copies))
             .withColumn(_BLK, blk + F.col("_copy"))
             .withColumn(_HALO, F.col("_copy") == F.lit(1))
             .drop("_copy"))
    w = Window.partitionBy(key, _BLK).orderBy(pos)
    new = columns(w)
    out = parts.select("*", *[c.alias(name) for name, c in new.items()])
    return out.where(~F.col(_HALO)).drop(_BLK, _HALO)


def lag_rows(df: DataFrame, key: str, pos: str, lags: dict[str, tuple[str, int]],
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name = value of column n rows earlier`` for each ``name: (column, n)``."""
    lookback = max((n for _, n in lags.values()), default=0)
    return over_rows(df, key, pos, lookback,
                     lambda w: {name: F.lag(c, n).over(w) for name, (c, n) in lags.items()},
                     block_rows)


def trailing_mean(value: str, size: int, w: WindowSpec, include_current: bool = True) -> Column:
    """Mean of the last ``size`` rows, null until the frame holds ``size`` values."""
    frame = w.rowsBetween(1 - size, 0) if include_current else w.rowsBetween(-size, -1)
    return F.when(F.count(value).over(frame) == F.lit(size), F.avg(value).over(frame))


def rolling_means(df: DataFrame, key: str, pos: str, value: str, sizes: dict[str, int],
                  include_current: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add trailing means of ``value`` over row frames, one column per ``name: size``."""
    lookback = max(sizes.values()) - (1 if include_current else 0)
    return over_rows(df, key, pos, max(lookback, 0),
                     lambda w: {name: trailing_mean(value, n, w, include_current)
                                for name, n in sizes.items()},
                     block_rows)


def _with_block(df: DataFrame, pos: str, block_rows: int) -> DataFrame:
    return df.withColumn(_BLK, F.floor(F.col(pos) / F.lit(block_rows)).cast("long"))


def fill_forward(df: DataFrame, key: str, pos: str, cols: Sequence[str],
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace nulls in ``cols`` by the latest earlier non-null value of the same key."""
    d = _with_block(df, pos, block_rows)
    upto = Window.partitionBy(key, _BLK).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_in_{c}") for c in cols])
    tails = d.groupBy(key, _BLK).agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v"))))["v"]
        .alias(f"_tail_{c}") for c in cols])
    earlier = Window.partitionBy(key).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(key, _BLK, *[
        F.last(f"_tail_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols])
    out = d.join(carry, [key, _BLK], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return out.drop(_BLK, *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def suffix_min(df: DataFrame, key: str, pos: str, value: str, name: str = "suffix_min",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the minimum of ``value`` over this row and every later row of the key."""
    d = _with_block(df, pos, block_rows)
    rest = Window.partitionBy(key, _BLK).orderBy(F.col(pos).desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.min(value).over(rest))
    mins = d.groupBy(key, _BLK).agg(F.min(value).alias("_bmin"))
    later = Window.partitionBy(key).orderBy(F.col(_BLK).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = mins.select(key, _BLK, F.min("_bmin").over(later).alias("_carry"))
    out = d.join(carry, [key, _BLK], "left")
    return out.withColumn(name, F.least(F.col("_in"), F.col("_carry"))) \
        .drop(_BLK, "_in", "_carry")


def first_at_least(rows: DataFrame, queries: DataFrame, key: str, pos: str, value: str,
                   carry: Sequence[str] = (), block_rows: int = SEARCH_ROWS,
                   levels: int = 2) -> DataFrame:
    """For each query ``(key, qpos, threshold)``, the first row at or after ``qpos``
    whose ``value`` is at least ``threshold``.

    Returns the queries with ``hit_pos`` and ``hit_<c>`` for ``value`` and each
    ``carry`` column of ``rows``; all null when no row qualifies.  The search
    runs inside the query's block first.  Queries left open look for the first
    later block whose maximum reaches the threshold; that search is the same
    problem on the table of block maxima (one row per block), solved the same
    way for ``levels`` levels.  A query is compared with at most one block of
    rows or summaries per level and, at the top, with one summary for every
    ``block_rows ** levels`` rows, never with its whole series.
    """
    fields = [value, *carry]
    ident = [key, "qpos", "threshold"]
    r = _with_block(rows.select(key, pos, *fields), pos, block_rows)
    q = queries.select(*ident).distinct() \
        .withColumn(_BLK, F.floor(F.col("qpos") / F.lit(block_rows)).cast("long"))

    def search(qs: DataFrame, block_col: str, from_pos: bool) -> DataFrame:
        a, b = qs.alias("q"), r.alias("r")
        cond = ((F.col(f"q.{key}") == F.col(f"r.{key}"))
                & (F.col(f"q.{block_col}") == F.col(f"r.{_BLK}"))
                & (F.col(f"r.{value}") >= F.col("q.threshold")))
        if from_pos:
            cond = cond & (F.col(f"r.{pos}") >= F.col("q.qpos"))
        hit = F.struct(F.col(f"r.{pos}").alias("p"), *[F.col(f"r.{c}").alias(c) for c in fields])
        return (a.join(b, cond, "inner")
                .groupBy(*[F.col(f"q.{c}").alias(c) for c in ident])
                .agg(F.min(hit).alias("_hit")))

    own = search(q, _BLK, True)
    open_q = q.join(own.select(*ident), ident, "left_anti")
    bmax = r.groupBy(key, _BLK).agg(F.max(value).alias("_bmax"))
    if levels > 1:
        upper = open_q.select(key, (F.col(_BLK) + 1).alias("qpos"), "threshold").distinct()
        found = first_at_least(bmax.withColumnRenamed(_BLK, "_bpos"), upper, key, "_bpos",
                               "_bmax", (), block_rows, levels - 1)
        targets = found.select(key, (F.col("qpos") - 1).alias(_BLK), "threshold",
                               F.col("hit_pos").alias("_target"))
        later = open_q.join(targets, [key, _BLK, "threshold"], "inner") \
            .where(F.col("_target").isNotNull()).select(*ident, "_target")
    else:
        later = (open_q.alias("q").join(
            bmax.alias("b"),
            (F.col(f"q.{key}") == F.col(f"b.{key}")) & (F.col(f"b.{_BLK}") > F.col(f"q.{_BLK}"))
            & (F.col("b._bmax") >= F.col("q.threshold")), "inner")
            .groupBy(*[F.col(f"q.{c}").alias(c) for c in ident])
            .agg(F.min(F.col(f"b.{_BLK}")).alias("_target")))
    far = search(later, "_target", False)
    hits = own.unionByName(far)
    out = queries.join(hits, ident, "left")
    out = out.withColumn("hit_pos", F.col("_hit.p"))
    for c in fields:
        out = out.withColumn(f"hit_{c}", F.col(f"_hit.{c}"))
    return out.drop("_hit")


def latest_before(rows: DataFrame, queries: DataFrame, key: str, pos: str = "pos",
                  ts: str = "ts", at: str = "at", strict: bool = True) -> DataFrame:
    """For each query ``(key, at)``, the ``pos`` of the latest row with ``ts`` before ``at``.

    Rows and queries are put in one order and each query takes over the last
    ``pos`` before it, filled forward day by day, so no query is paired with
    rows.  Adds ``before_pos`` (null when no row precedes ``at``).  Without
    ``strict`` a row at ``at`` itself counts too.
    """
    # twice the time leaves room to put queries before or after rows of the same time
    row_turn, query_turn = (1, 0) if strict else (0, 1)
    asked = queries.withColumn("_at", 2 * _order_number(queries, at) + query_turn)
    known = rows.select(key, (2 * _order_number(rows, ts) + row_turn).alias("_at"), F.col(pos).alias("before_pos"))
    both = known.unionByName(asked.select(key, "_at").distinct().withColumn("before_pos", F.lit(None).cast("long")))
    filled = fill_forward(both, key, "_at", ["before_pos"], block_rows=2 * _DAY)
    return asked.join(filled.where(F.pmod("_at", F.lit(2)) == query_turn), [key, "_at"], "left").drop("_at")
