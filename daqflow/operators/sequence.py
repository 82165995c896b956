"""Ordered operations over long per-channel sequences, without one task per channel.

A channel of one long recording can hold a large share of all packets, so a
window partitioned by (recording, system, channel) alone would put that whole
channel in one task.  Both helpers here work in two levels instead: rows are
cut into buckets of ``bucket`` consecutive order values; a window runs inside
each bucket (bounded size), and a second, much smaller window runs over one
summary row per bucket to carry values across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bytes import floor_div
DEFAULT_BUCKET = 4096


def running_sum(
    df: DataFrame, part: list[str], order: str, value: str, out: str, bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all earlier rows (by ``order``) of the same ``part``.

    ``order`` must be unique within ``part`` (a packet counter is).
    """
    b = "__bucket"
    d = df.withColumn(b, floor_div(F.col(order), bucket))
    totals = d.groupBy(*part, b).agg(F.sum(value).alias("__btotal"))
    wb = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, b, F.coalesce(F.sum("__btotal").over(wb), F.lit(0)).alias("__boff"))
    wi = Window.partitionBy(*part, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("__inner", F.coalesce(F.sum(value).over(wi), F.lit(0)))
    j = inner.join(offsets, [*part, b], "left")
    return j.withColumn(out, (F.col("__boff") + F.col("__inner")).cast("bigint")).drop(b, "__inner", "__boff")


def previous_values(
    df: DataFrame,
    part: list[str],
    order: str | list[str],
    values: list[str],
    prefix: str = "prev_",
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value in the previous row by
    ``order`` within ``part`` (null for the first row), plus ``prefix`` + each
    order column.

    ``order`` (one column or several, compared in turn) must be unique within
    ``part``; buckets are cut on the first order column, which must not be null.
    """
    b = "__bucket"
    order = [order] if isinstance(order, str) else list(order)
    cols = [*order, *[v for v in values if v not in order]]
    d = df.withColumn(b, floor_div(F.col(order[0]), bucket))
    last = d.groupBy(*part, b).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last"))
    wb = Window.partitionBy(*part).orderBy(b)
    carry = last.select(*part, b, F.lag("__last").over(wb).alias("__carry"))
    wi = Window.partitionBy(*part, b).orderBy(*order)
    inner = d.withColumn("__prev", F.lag(F.struct(*cols)).over(wi))
    j = inner.join(carry, [*part, b], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return j.withColumns({prefix + c: prev.getField(c) for c in cols}).drop(b, "__prev", "__carry")


def asof_last(
    left: DataFrame,
    right: DataFrame,
    part: list[str],
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    right_values: list[str],
    out: str = "match",
    width: int = 60_000_000_000,
) -> DataFrame:
    """As-of join: for each ``left`` row, the ``right`` row of the same ``part``
    with the largest ``right_time <= left_time`` (ties: largest ``right_tiebreak``).

    Adds struct column ``out`` (fields: right_time, right_tiebreak, right_values),
    null when nothing qualifies or ``left_time`` is null.  Both sides are merged
    into one time-ordered sequence cut into buckets of ``width`` time units;
    a window inside each bucket finds the latest right row so far, and a window
    over one row per bucket carries the latest right row across bucket edges.
    """
    b = "__bucket"
    fields = [right_time, right_tiebreak, *[v for v in right_values if v not in (right_time, right_tiebreak)]]
    lcols = [c for c in left.columns if c not in part]
    left_type = left.select(F.struct(*lcols).alias("s")).schema["s"].dataType
    right_type = right.select(F.struct(*fields).alias("s")).schema["s"].dataType
    r = right.filter(F.col(right_time).isNotNull()).select(
        *part,
        F.col(right_time).alias("__t"),
        F.lit(0).alias("__kind"),
        F.col(right_tiebreak).alias("__tb"),
        F.struct(*fields).alias("__r"),
        F.lit(None).cast(left_type).alias("__l"),
    )
    lrows = left.filter(F.col(left_time).isNotNull()).select(
        *part,
        F.col(left_time).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("bigint").alias("__tb"),
        F.lit(None).cast(right_type).alias("__r"),
        F.struct(*lcols).alias("__l"),
    )
    u = r.unionByName(lrows).withColumn(b, floor_div(F.col("__t"), width))
    wi = Window.partitionBy(*part, b).orderBy("__t", "__kind", "__tb").rowsBetween(Window.unboundedPreceding, 0)
    inner = u.withColumn("__in", F.last("__r", ignorenulls=True).over(wi))
    per_bucket = u.groupBy(*part, b).agg(
        F.max_by(F.col("__r"), F.when(F.col("__kind") == 0, F.struct("__t", "__tb"))).alias("__blast")
    )
    wb = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part, b, F.last("__blast", ignorenulls=True).over(wb).alias("__carry"))
    j = inner.filter(F.col("__kind") == 1).join(carry, [*part, b], "left")
    matched = j.select(*part, "__l", F.coalesce(F.col("__in"), F.col("__carry")).alias(out))
    nulls = left.filter(F.col(left_time).isNull()).select(
        *part, F.struct(*lcols).alias("__l"), F.lit(None).cast(matched.schema[out].dataType).alias(out)
    )
    both = matched.unionByName(nulls)
    return both.select(*part, *[F.col("__l").getField(c).alias(c) for c in lcols], out)


def previous_two(
    df: DataFrame,
    part: list[str],
    order: str,
    values: list[str],
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prev_<c>`` and ``prev2_<c>`` for ``order`` and each of ``values``: the
    values one and two rows earlier by ``order`` within ``part`` (null where no
    such row exists).

    Two levels as in ``previous_values``, in one pass: a window inside each
    bucket gives both lags and marks the bucket's last two rows; those rows,
    taken from the windowed rows without another shuffle, carry the lags
    across bucket edges through a small window over one row per bucket.
    ``order`` must be unique within ``part`` and not null.
    """
    b = "__bucket"
    cols = [order, *[v for v in values if v != order]]
    row = F.struct(*cols)
    d = df.withColumn(b, floor_div(F.col(order), bucket))
    wi = Window.partitionBy(*part, b).orderBy(order)
    inner = d.withColumns(
        {
            "__p1": F.lag(row, 1).over(wi),
            "__p2": F.lag(row, 2).over(wi),
            "__n1": F.lead(F.col(order), 1).over(wi),
            "__n2": F.lead(F.col(order), 2).over(wi),
        }
    )
    ends = inner.groupBy(*part, b).agg(
        F.max_by(row, F.when(F.col("__n1").isNull(), F.col(order))).alias("__last"),
        F.max_by(row, F.when(F.col("__n1").isNotNull() & F.col("__n2").isNull(), F.col(order))).alias("__second"),
    )
    wb = Window.partitionBy(*part).orderBy(b)
    before_second = F.lag("__second", 1).over(wb)
    carry = ends.select(
        *part,
        b,
        F.lag("__last", 1).over(wb).alias("__c1"),
        F.when(before_second.isNotNull(), before_second).otherwise(F.lag("__last", 2).over(wb)).alias("__c2"),
    )
    j = inner.join(carry, [*part, b], "left")
    p1 = F.coalesce(F.col("__p1"), F.col("__c1"))
    p2 = (
        F.when(F.col("__p1").isNull(), F.col("__c2"))
        .when(F.col("__p2").isNull(), F.col("__c1"))
        .otherwise(F.col("__p2"))
    )
    out = {}
    for c in cols:
        out["prev_" + c] = p1.getField(c)
        out["prev2_" + c] = p2.getField(c)
    return j.withColumns(out).drop(b, "__p1", "__p2", "__n1", "__n2", "__c1", "__c2")


def least_before(df: DataFrame, part: list[str], order: str, value: str, out: str, backwards: bool = False, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out`` = least ``value`` over all earlier rows (by ``order``) of the same ``part``, or all later ones if ``backwards``."""
    b = "__bucket"
    along = (lambda c: F.col(c).desc()) if backwards else F.col
    d = df.withColumn(b, floor_div(F.col(order), bucket))
    wb = Window.partitionBy(*part).orderBy(along(b)).rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*part, b).agg(F.min(value).alias("__least")).select(*part, b, F.min("__least").over(wb).alias("__carry"))
    wi = Window.partitionBy(*part, b).orderBy(along(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("__inner", F.min(value).over(wi))
    return inner.join(carry, [*part, b], "left").withColumn(out, F.least("__carry", "__inner")).drop(b, "__carry", "__inner")
