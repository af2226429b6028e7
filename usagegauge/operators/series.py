"""Series statistics as DataFrame operators.

Each operator takes a value column, an explicit order column where order
matters, and optional ``keys`` so one job covers every user, model or tool.
Windows are partitioned by the keys; without keys a window runs in a single
task, so apply these to aggregated series (one row per day, week, ...), whose
size is bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from usagegauge.config import DEFAULT_PERCENTILES


def _clean(col: Column) -> Column:
    # NaN compares above every number in Spark; treat it as a missing value.
    return F.when(~F.isnan(col), col)


def percentile_name(q: float) -> str:
    return f"p{round(q * 100):d}"


def percentiles(df: DataFrame, value: str, qs=DEFAULT_PERCENTILES, keys=(),
                count_name: str | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles (position q*(n-1)); NULLs dropped.

    One row per key group (one row without keys), columns ``p50`` ... and,
    when ``count_name`` is given, the number of values.  A group without
    values gives 0.  Spark's ``percentile`` merges per-partition value counts,
    so memory grows with the distinct values of a group, not with its rows.
    """
    v = _clean(F.col(value).cast("double"))
    aggs = [F.percentile(v, F.array(*[F.lit(float(q)) for q in qs])).alias("_p")]
    if count_name:
        aggs.insert(0, F.count(v).cast("bigint").alias(count_name))
    g = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col(count_name))
    out += [F.coalesce(F.col("_p")[i], F.lit(0.0)).alias(percentile_name(q))
            for i, q in enumerate(qs)]
    return g.select(*out)


def ranked_percentiles(df: DataFrame, value: str, qs=DEFAULT_PERCENTILES, keys=(),
                       count_name: str | None = None, ranges: int = 256,
                       accuracy: int = 100_000) -> DataFrame:
    """Exact percentiles as :func:`percentiles`, by distributed selection.

    For values with as many distinct values as rows (durations in
    fractional minutes), where one task could not hold a group's value
    counts.  Steps, each parallel and none holding a whole group:

    1. distinct values with their multiplicity (repeats collapse map-side);
    2. per key, ``ranges`` - 1 cut points from a fixed-size quantile sketch
       of the distinct values, so each range holds a small share of them;
    3. rows per range and the number of rows before it (at most ``ranges``
       rows per key);
    4. the ranges holding the ranks floor(q*(n-1)) and ceil(q*(n-1)); only
       their values are ranked, by a window per (key, range);
    5. linear interpolation between the two ranked values.

    Same output as :func:`percentiles`: keys, optional count, ``p50`` ...;
    0 for a group without values.
    """
    keys = list(keys)
    # One never-NULL join key: a struct of the keys compares NULL fields as
    # equal, so the NULL group joins like any other.
    link = ["_key"]
    base = df.withColumn("_key", F.struct(*[F.col(k) for k in keys]) if keys
                         else F.struct(F.lit(0).alias("_all")))
    v = _clean(F.col(value).cast("double"))
    vals = base.select(*link, v.alias("_v"))
    groups = vals.groupBy(*link).agg(F.count("_v").cast("bigint").alias("_n"))
    counts = (vals.filter(F.col("_v").isNotNull())
              .groupBy(*link, "_v").agg(F.count(F.lit(1)).alias("_c")))
    cuts = [F.lit(i / ranges) for i in range(1, ranges)]
    bounds = counts.groupBy(*link).agg(
        F.percentile_approx("_v", F.array(*cuts), accuracy).alias("_cuts"))
    ranged = (counts.join(bounds, link)
              .select(*link, "_v", "_c",
                      F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_r")))
    per_range = ranged.groupBy(*link, "_r").agg(F.sum("_c").alias("_rc"))
    w_keys = Window.partitionBy(*link).orderBy("_r")
    per_range = per_range.withColumn("_start", F.sum("_rc").over(w_keys) - F.col("_rc"))
    targets = (groups.filter(F.col("_n") > 0)
               .select(*link, "_n", F.posexplode(F.array(*[F.lit(float(q)) for q in qs]))
                       .alias("_qi", "_q"))
               .withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("bigint"))
               .withColumn("_hi", F.ceil("_pos").cast("bigint")))
    ranks = (targets.select(*link, F.explode(F.array("_lo", "_hi")).alias("_rank"))
             .distinct())
    rank_range = ranks.join(per_range, link).filter(
        (F.col("_start") <= F.col("_rank")) & (F.col("_rank") < F.col("_start") + F.col("_rc")))
    needed = rank_range.select(*link, "_r", "_start").distinct()
    w_range = (Window.partitionBy(*link, "_r").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = (ranged.join(needed, link + ["_r"])
               .withColumn("_end", F.col("_start") + F.sum("_c").over(w_range)))
    at_rank = (located.join(rank_range.select(*link, "_r", "_rank"), link + ["_r"])
               .filter((F.col("_end") - F.col("_c") <= F.col("_rank"))
                       & (F.col("_rank") < F.col("_end")))
               .select(*link, "_rank", "_v"))
    lo = at_rank.select(*link, F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at_rank.select(*link, F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    valued = (targets.join(lo, link + ["_lo"]).join(hi, link + ["_hi"])
              .withColumn("_p", F.col("_vlo") + (F.col("_pos") - F.col("_lo"))
                          * (F.col("_vhi") - F.col("_vlo"))))
    per_key = valued.groupBy(*link).agg(
        F.sort_array(F.collect_list(F.struct("_qi", "_p"))).alias("_ps"))
    out = groups.join(per_key, link, "left")
    cols = [F.col("_key")[k].alias(k) for k in keys]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols += [F.coalesce(F.col("_ps")[i]["_p"], F.lit(0.0)).alias(percentile_name(q))
             for i, q in enumerate(qs)]
    return out.select(*cols)


def approx_percentiles(df: DataFrame, value: str, qs=(0.5, 0.9, 0.99), keys=(),
                       accuracy: int = 10000, count_name: str = "request_count") -> DataFrame:
    """Approximate percentiles: each is one of the group's values, rank error
    at most ``n / accuracy``.  Fixed memory per group (a quantile sketch)."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.percentile_approx(F.col(value), F.array(*[F.lit(float(q)) for q in qs]),
                            accuracy).alias("_p"))
    return g.select(*keys, count_name,
                    *[F.col("_p")[i].alias(percentile_name(q)) for i, q in enumerate(qs)])


def growth_rate(df: DataFrame, value: str, order: str, keys=(),
                name: str = "growth") -> DataFrame:
    """(value - previous) / previous, previous being the preceding row by
    ``order`` within the keys; NULL on the first row and when previous is 0."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(F.col(value)).over(w).cast("double")
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") - prev,
                                            F.nullif(prev, F.lit(0.0))))


def moving_average(df: DataFrame, value: str, order: str, window: int = 7, keys=(),
                   name: str = "moving_avg") -> DataFrame:
    """Trailing mean over this row and up to ``window - 1`` preceding rows
    (rows, not days); partial windows at the start; NULLs skipped."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - int(window), 0)
    return df.withColumn(name, F.avg(_clean(F.col(value).cast("double"))).over(w))


def detect_anomalies(df: DataFrame, value: str, threshold: float = 2.5, keys=(),
                     z_name: str = "z_score", flag_name: str = "is_anomaly") -> DataFrame:
    """z-score against the mean and sample deviation of the key group; the
    flag is true when |z| is strictly above ``threshold``.

    The statistics are aggregated separately and joined back: per key with a
    shuffle join, or, without keys, as a single row broadcast to every task.
    A single row, a constant series or a NULL value gives NULL z and false.
    """
    v = _clean(F.col(value).cast("double"))
    if keys:
        stats = df.groupBy(*keys).agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
        joined = df.join(stats, list(keys), "left")
    else:
        stats = df.agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
        one = F.lit(1)
        joined = (df.withColumn("_one", one)
                  .join(F.broadcast(stats.withColumn("_one", one)), "_one", "left")
                  .drop("_one"))
    z = F.try_divide(v - F.col("_mean"), F.nullif(F.col("_sd"), F.lit(0.0)))
    return (joined.withColumn(z_name, z)
            .withColumn(flag_name, F.coalesce(F.abs(F.col(z_name)) > F.lit(float(threshold)),
                                              F.lit(False)))
            .drop("_mean", "_sd"))


def running_sum(df: DataFrame, value: str, order: str, keys: tuple, step: int, into: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows of the same keys up to and including ``order``.

    ``order`` is an integer; keys are never NULL.  Rows are summed within steps of
    ``order``, and each step starts from the total of those before it, so the rows
    of one key spread over many tasks.
    """
    stepped = df.withColumn("_step", F.expr(f"`{order}` div {int(step)}"))
    within = Window.partitionBy(*keys, "_step").orderBy(order)
    earlier = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stepped.groupBy(*keys, "_step").agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    return (stepped.join(starts, [*keys, "_step"])
            .withColumn(into, F.col("_before") + F.sum(value).over(within)).drop("_step", "_before"))
