"""Load events: drops, recoveries, sustained drop-offs, peaks and alert episodes.

Inputs are ordered series ``(series_id, pos, ts, v)`` with a dense ``pos``
from :func:`meterflow.operators.sequence.index_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import sequence as seq
from meterflow.session import checkpointed


def first_difference(series: DataFrame, value: str = "v", block_rows: int = seq.BLOCK_ROWS,
                     key: str = "series_id") -> DataFrame:
    """Add ``diff`` (value minus the previous row's) and ``prev_ts``; null on the first row."""
    return seq.over_rows(series, key, "pos", 1, lambda w: {
        "prev_v": F.lag(value, 1).over(w),
        "prev_ts": F.lag("ts", 1).over(w),
    }, block_rows).withColumn("diff", F.col(value) - F.col("prev_v"))


def largest_drop(diffs: DataFrame, key: str = "series_id") -> DataFrame:
    """Per series the row with the smallest ``diff``, earliest ``ts`` on ties."""
    best = F.min(F.struct(F.col("diff"), F.col("ts"), F.col("prev_ts")))
    return (diffs.where(F.col("diff").isNotNull()).groupBy(key).agg(best.alias("b"))
            .select(key, "b.ts", "b.prev_ts", "b.diff"))


def drop_candidates(series: DataFrame, min_drop: float = 15.0,
                    block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Rows ``i > 0`` where ``v[i] - v[i-1] < -min_drop`` (strict)."""
    d = first_difference(series, "v", block_rows)
    return (d.where(F.col("diff") < F.lit(-min_drop))
            .select("series_id", "pos", "prev_ts", "ts", "prev_v", "v",
                    (F.col("prev_v") - F.col("v")).alias("drop_mw")))


def first_recovery(series: DataFrame, min_drop: float = 15.0, min_recovery: float = 15.0,
                   block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """For every drop candidate, its lowest later value and first recovery row.

    ``lowest`` is the minimum of ``v`` from the candidate to the end of the
    series; the recovery is the first row at or after the candidate with
    ``v >= lowest + min_recovery``.  Recovery columns are null when none
    exists; ``duration_points`` may be 0.

    The series feeds three blocked passes (differences, suffix minimum and
    the recovery search), each of which reads its input several times, so it
    is checkpointed once; so are the drop queries before the search.
    """
    series = checkpointed(series.select("series_id", "pos", "ts", "v"))
    lows = seq.suffix_min(series, "series_id", "pos", "v", "lowest", block_rows)
    cands = drop_candidates(series, min_drop, block_rows).alias("c").join(
        lows.select("series_id", "pos", "lowest").alias("l"), ["series_id", "pos"])
    queries = cands.select("series_id", F.col("pos").alias("qpos"), "lowest", "prev_ts", "ts",
                           "prev_v", "v", "drop_mw",
                           (F.col("lowest") + F.lit(min_recovery)).alias("threshold"))
    queries = checkpointed(queries)
    found = seq.first_at_least(series, queries, "series_id", "pos", "v", carry=["ts"],
                               block_rows=min(block_rows, seq.SEARCH_ROWS))
    return found.select(
        "series_id", F.col("qpos").alias("pos"), "prev_ts", "ts", "prev_v", "v", "drop_mw",
        "lowest", F.col("hit_pos").alias("recovery_pos"), F.col("hit_ts").alias("recovery_ts"),
        F.col("hit_v").alias("value_after"),
        (F.col("hit_pos") - F.col("qpos")).alias("duration_points"))


def sustained_drops(series: DataFrame, min_drop: float = 15.0, min_recovery: float = 15.0,
                    min_points: int = 7, points_per_day: float = 2.0, first_only: bool = True,
                    block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Drop-off episodes whose recovery takes at least ``min_points`` rows.

    With ``first_only`` one row per series (the earliest such drop), else one
    row per qualifying drop; overlapping episodes are not merged.
    """
    rec = first_recovery(series, min_drop, min_recovery, block_rows)
    ok = rec.where(F.col("recovery_pos").isNotNull() & (F.col("duration_points") >= min_points))
    episode = ok.select(
        "series_id", "pos",
        F.col("prev_ts").alias("start_ts"), F.col("recovery_ts").alias("end_ts"),
        F.col("duration_points").cast("long").alias("duration_points"),
        (F.col("duration_points") / F.lit(points_per_day)).cast("double").alias("duration_days"),
        F.col("prev_v").alias("value_before"), "lowest", "value_after")
    cols = ["start_ts", "end_ts", "duration_points", "duration_days", "value_before",
            "lowest", "value_after"]
    if first_only:
        first = F.min(F.struct("pos", *cols))
        episode = episode.groupBy("series_id").agg(first.alias("e")).select(
            "series_id", *[f"e.{c}" for c in cols])
    else:
        episode = episode.select("series_id", *cols)
    return episode


def drop_states(series: DataFrame, min_drop: float = 15.0, min_recovery: float = 15.0,
                min_points: int = 7, points_per_day: float = 2.0,
                block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Sustained drop-offs as ``sustained_drops`` has them, and those that are still going on.

    ``status`` is recovered or open.  An open one has lasted ``min_points`` rows up
    to the series' last row, and no ``end_ts`` or ``value_after`` yet.
    """
    rec = first_recovery(series, min_drop, min_recovery, block_rows)
    last = series.groupBy("series_id").agg(F.max("pos").alias("last_pos"))
    points = F.coalesce("duration_points", F.col("last_pos") - F.col("pos")).cast("long")
    return rec.join(last, "series_id").withColumn("points", points).where(F.col("points") >= min_points).select(
        "series_id", F.col("prev_ts").alias("start_ts"),
        F.when(F.col("recovery_pos").isNull(), "open").otherwise("recovered").alias("status"),
        F.col("recovery_ts").alias("end_ts"), F.col("points").alias("duration_points"),
        (F.col("points") / F.lit(points_per_day)).alias("duration_days"), F.col("prev_v").alias("value_before"), "lowest", "value_after")


def rows_at_series_max(rows: DataFrame, value: str, key: str = "series_id") -> DataFrame:
    """Every row whose ``value`` equals the greatest non-null ``value`` of its series.

    The per-series maximum is a partial aggregate; rows are matched on
    ``(key, value)``, so the join spreads a long series over many partitions.
    """
    tops = rows.groupBy(key).agg(F.max(value).alias(value)).where(F.col(value).isNotNull())
    return rows.join(tops, [key, value], "left_semi")


def runs_above(rows: DataFrame, flag: str, key: str = "series_id",
               block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Group maximal runs of consecutive flagged rows; adds ``run_id`` to flagged rows.

    Rows carry a dense ``pos``; flagged rows are renumbered among themselves
    and ``pos - flagged_pos`` is constant exactly within a run.
    """
    flagged = rows.where(F.col(flag))
    renum = seq.index_rows(flagged, key, "pos", pos="_fpos")
    return renum.withColumn("run_id", F.col("pos") - F.col("_fpos")).drop("_fpos")
