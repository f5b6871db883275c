"""Ordered scans over keyed sequences that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task. When one
listing holds a tenth of a change log, that task holds a tenth of the data. Keys with more
rows than one task should hold are therefore cut into parts of even size along the order
column. The operators here scan inside these parts and stitch them together through a
small table with one row per part; all other keys stay whole and need no stitching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.sources.sinks import materialize

_B = "_bucket"
_CUTS = "_cuts"
#: Most parts of one key. Parts of a still larger key outgrow the limit, and their tasks sort by spilling.
MOST_PARTS = 512


def large_key_cuts(df: DataFrame, keys: Sequence[str], order: str, rows: int) -> DataFrame | None:
    """(keys, ``_cuts``): where ``order`` is cut for each key with more than ``rows`` rows.

    The cuts are quantiles, so the parts are even however the values are spread. One
    partial count finds the large keys; without any the result is None. Keys must be
    non-null.
    """
    rows_of = df.select(*keys, F.col(order).alias("_at"))
    large = rows_of.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows)
    most = large.agg(F.max("_n")).first()[0]
    if most is None:
        return None
    parts = min(MOST_PARTS, -(-most // rows))
    shares = [i / parts for i in range(1, parts)]
    cuts = rows_of.join(large.select(*keys), list(keys), "left_semi").groupBy(*keys).agg(
        F.percentile_approx("_at", shares, 10 * parts).alias(_CUTS)
    )
    return materialize(df.sparkSession, cuts, "large_keys")


def in_parts(df: DataFrame, order: Column, cuts: DataFrame | None) -> DataFrame:
    """``df`` with ``_bucket``: the part of its large key that a row lies in, NULL for other keys.

    ``cuts`` may be keyed by fewer columns than the scan that follows.
    """
    if cuts is None:
        return df.withColumn(_B, F.lit(None).cast("int"))
    part = F.when(F.col(_CUTS).isNotNull(), F.size(F.filter(_CUTS, lambda c: c <= order)))
    return df.join(cuts, [c for c in cuts.columns if c != _CUTS], "left").withColumn(_B, part).drop(_CUTS)


def _equal_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}") == F.col(f"{right}.{c}")
        cond = term if cond is None else cond & term
    return cond


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    cuts: DataFrame | None = None,
    drop_repeats: bool = False,
    tasks: int | None = None,
    large: DataFrame | None = None,
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value on the next row of the key.

    Keys and ``order`` must be non-null, so joins stay plain equi-joins that reuse the
    window's partitioning. Rows are ordered by ``order``. With ``drop_repeats``, rows repeating an
    ``order`` value within a key are kept once; repeats must be identical copies. ``tasks``
    sets the number of tasks, so that what each one sorts doesn't grow with the table. ``large``
    holds the rows of all keys with cuts; where it is cheap to read, it saves scanning ``df`` twice.
    """
    keys = list(keys)
    d = in_parts(df, F.col(order), cuts)
    part = keys if cuts is None else keys + [_B]
    if tasks:
        d = d.repartition(tasks, *part)
    w = Window.partitionBy(*part).orderBy(order)
    if drop_repeats:
        d = d.withColumn("_prev_order", F.lag(order).over(w)).filter(
            F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order))
        ).drop("_prev_order")
    d = d.withColumns(
        {"_last_in_bucket": F.lead(order).over(w).isNull(), **{f"_in_{c}": F.lead(c).over(w) for c in carry}}
    )
    if cuts is None:
        return d.withColumnsRenamed({f"_in_{c}": f"next_{c}" for c in carry}).drop(_B, "_last_in_bucket")

    of_parts = d if large is None else in_parts(large, F.col(order), cuts)
    heads = of_parts.filter(F.col(_B).isNotNull()).groupBy(*part).agg(
        *[F.min_by(c, order).alias(f"_head_{c}") for c in carry]
    )
    wb = Window.partitionBy(*keys).orderBy(_B)
    heads = heads.select(*part, *[F.lead(f"_head_{c}").over(wb).alias(f"_next_head_{c}") for c in carry])
    h = (heads if large is None else F.broadcast(heads)).alias("_h")
    joined = d.alias("_d").join(h, _equal_on("_d", "_h", part), "left")
    out_cols = [F.col(f"_d.{c}") for c in d.columns if not c.startswith("_in_")]
    nexts = [
        F.when(F.col("_d._last_in_bucket"), F.col(f"_h._next_head_{c}"))
        .otherwise(F.col(f"_d._in_{c}"))
        .alias(f"next_{c}")
        for c in carry
    ]
    return joined.select(*out_cols, *nexts).drop(_B, "_last_in_bucket")


def asof_sums(
    events: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    values: Sequence[str],
    cuts: DataFrame | None = None,
    origin: Column | None = None,
) -> DataFrame:
    """For each point row, sum ``values`` over events of the same key with ``at`` <= its own.

    ``events`` has ``keys``, ``at`` and the value columns; ``points`` has ``keys``, ``at``
    and any payload. Returns ``points`` with one ``sum_<v>`` column per value. Event and
    point times that tie count the event in. Keys must be non-null. ``origin`` is what to
    add to ``at`` to compare it with the ``cuts``.
    """
    keys = list(keys)
    ev = events.select(*keys, at, *values).withColumn("_is_point", F.lit(0))
    payload = [c for c in points.columns if c not in keys and c != at]
    pt = points.withColumns(
        {"_is_point": F.lit(1), **{v: F.lit(0).cast(events.schema[v].dataType) for v in values}}
    )
    place = F.col(at) if origin is None else F.col(at) + origin
    u = in_parts(ev.unionByName(pt, allowMissingColumns=True), place, cuts)
    part = keys if cuts is None else keys + [_B]
    w = (
        Window.partitionBy(*part)
        .orderBy(at, "_is_point")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = u.withColumns({f"sum_{v}": F.sum(v).over(w) for v in values})
    scanned = u.filter(F.col("_is_point") == 1).select(
        *keys, at, *payload, _B, *[f"sum_{v}" for v in values]
    )
    if cuts is None:
        return scanned.drop(_B)

    totals = u.filter(F.col(_B).isNotNull()).groupBy(*part).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    s = scanned.alias("_s")
    o = offsets.alias("_o")
    joined = s.join(o, _equal_on("_s", "_o", part), "left")
    return joined.select(
        *[F.col(f"_s.{c}") for c in keys + [at] + payload],
        *[(F.col(f"_s.sum_{v}") + F.coalesce(F.col(f"_o._off_{v}"), F.lit(0))).alias(f"sum_{v}") for v in values],
    )


def global_row_number(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Number rows from 1 within each group in ``order``, without a one-task window.

    Rows are range-partitioned on (groups, order), numbered inside each partition, and
    shifted by the count of the group's rows in earlier partitions. The offset table has
    one row per (partition, group), so its size is bounded by the partition count.
    """
    groups, order = list(groups), list(order)
    ranged = df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part", *groups).orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), ["_part", *groups])
    return out.withColumn(name, (F.col("_rn") + F.col("_off")).cast("int")).drop("_part", "_rn", "_off")


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, cuts: DataFrame | None = None
) -> DataFrame:
    """Add ``max_before_<value>``: the largest ``value`` over earlier rows of the key.

    Earlier means smaller ``order`` (ties broken arbitrarily but consistently). Each
    part of a large key adds the maximum of all earlier parts.
    """
    keys = list(keys)
    d = in_parts(df, F.col(order), cuts)
    part = keys if cuts is None else keys + [_B]
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn(f"max_before_{value}", F.max(value).over(w))
    if cuts is None:
        return d.drop(_B)
    tops = d.filter(F.col(_B).isNotNull()).groupBy(*part).agg(F.max(value).alias("_top"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*part, F.max("_top").over(wb).alias("_carry"))
    joined = d.alias("_d").join(carry.alias("_c"), _equal_on("_d", "_c", part), "left")
    cols = [F.col(f"_d.{c}") for c in d.columns if c != f"max_before_{value}"]
    best = F.greatest(F.col(f"_d.max_before_{value}"), F.col("_c._carry")).alias(f"max_before_{value}")
    return joined.select(*cols, best).drop(_B)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    cuts: DataFrame | None = None,
    origin: Column | None = None,
) -> DataFrame:
    """Scan each key's rows in ``order`` and add what the rows around them say.

    ``sum_<c>`` totals ``c`` up to and with the row, ``before_<c>`` is the last non-null ``c`` on
    earlier rows, and ``after_<c>`` is ``c`` on the next row. Large keys are cut by the first
    column of ``order``, plus ``origin`` where the ``cuts`` count from elsewhere; each part then
    takes what it lacks from one row per part. Keys and order must be non-null.
    """
    keys, order = list(keys), list(order)
    place = F.col(order[0]) if origin is None else F.col(order[0]) + origin
    d = in_parts(df, place, cuts)
    part = keys if cuts is None else [*keys, _B]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns(
        {f"sum_{c}": F.sum(c).over(upto) for c in sums}
        | {f"before_{c}": F.last(c, ignorenulls=True).over(earlier) for c in before}
        | {f"after_{c}": F.lead(c).over(w) for c in after}
        | {"_ends_part": F.lead(F.lit(1)).over(w).isNull()}
    )
    if cuts is None:
        return d.drop(_B, "_ends_part")

    spot = F.struct(*order)
    parts = d.filter(F.col(_B).isNotNull()).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_total_{c}") for c in sums],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), spot)).alias(f"_end_{c}") for c in before],
        *[F.min_by(F.struct(F.col(c).alias("v")), spot).alias(f"_head_{c}") for c in after],
    )
    across = Window.partitionBy(*keys).orderBy(_B)
    past = across.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *part,
        *[F.sum(f"_total_{c}").over(past).alias(f"_total_{c}") for c in sums],
        *[F.last(f"_end_{c}", ignorenulls=True).over(past).alias(f"_end_{c}") for c in before],
        *[F.lead(f"_head_{c}").over(across).alias(f"_head_{c}") for c in after],
    )
    return d.join(parts, part, "left").withColumns(
        {f"sum_{c}": F.coalesce(F.col(f"sum_{c}") + F.col(f"_total_{c}"), F.col(f"sum_{c}"), F.col(f"_total_{c}")) for c in sums}
        | {f"before_{c}": F.coalesce(f"before_{c}", f"_end_{c}") for c in before}
        | {f"after_{c}": F.when(F.col("_ends_part"), F.col(f"_head_{c}.v")).otherwise(F.col(f"after_{c}")) for c in after}
    ).select(*df.columns, *[f"sum_{c}" for c in sums], *[f"before_{c}" for c in before], *[f"after_{c}" for c in after])
