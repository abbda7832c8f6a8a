"""Distributed running totals, row numbers and exact quantiles.

A window partitioned only by a model or class key sends every row of that key
to one task.  The helpers here avoid that: rows are range-partitioned on the
full sort key (so a heavy group is spread over many tasks), totals per range
partition are offset by a running sum over the small table of partition
totals, and each partition finishes its own running sum.  The same pattern
gives exact order statistics without holding a column in one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import checkpoint_root, shuffle_partitions

_PART = "_range_part"


def _sort_cols(order):
    return [o if isinstance(o, Column) else F.col(o) for o in order]


def range_parted(df: DataFrame, group_cols, order, num_partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned by group and order, with their partition's number.

    A reliable checkpoint in the shared checkpoint folder pins the partitions, so
    that everything computed from them sees the same ones; a lost executor loses
    nothing, and no cache is left behind.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    return (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *_sort_cols(order))
            .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))


def _beside(rows: DataFrame, per_part: DataFrame, group_cols, columns) -> DataFrame:
    """Add columns of a table with one row per partition and group.  The partition is part of
    the key, so a group that holds most rows is still spread over all tasks."""
    left, right = rows.alias("_l"), per_part.alias("_o")
    cond = [F.col(f"_l.{_PART}") == F.col(f"_o.{_PART}")]
    cond += [F.col(f"_l.{g}").eqNullSafe(F.col(f"_o.{g}")) for g in group_cols]
    return left.join(right, on=cond, how="inner").select("_l.*", *[F.col(f"_o.{c}") for c in columns])


def running_totals(df: DataFrame, group_cols, order, value_cols, prefix: str = "cum_",
                   num_partitions: int | None = None, total_prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><v>``: the running sum of each value column within a group,
    in the given total order, including the current row; with ``total_prefix``
    also the sum over the whole group.

    ``order`` must make rows unique within a group (add a key as the last sort
    column) so that the result is deterministic.  Rows of :func:`range_parted`
    keep their partitions.
    """
    group_cols, order_cols = list(group_cols), _sort_cols(order)
    columns = [c for c in df.columns if c != _PART]
    ranged = df if _PART in df.columns else range_parted(df, group_cols, order_cols, num_partitions)
    local_w = (Window.partitionBy(_PART, *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_loc_{v}") for v in value_cols])
    sums = ranged.groupBy(_PART, *group_cols).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    whole_w = Window.partitionBy(*group_cols)
    before_w = whole_w.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        _PART, *group_cols, *[F.coalesce(F.sum(f"_tot_{v}").over(before_w), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_tot_{v}").over(whole_w).alias(f"_all_{v}") for v in value_cols if total_prefix])
    added = [c for c in offsets.columns if c.startswith(("_off_", "_all_"))]
    return _beside(local, offsets, group_cols, added).select(
        *columns, *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{prefix}{v}") for v in value_cols],
        *[F.col(f"_all_{v}").alias(f"{total_prefix}{v}") for v in value_cols if total_prefix])


def with_next(ranged: DataFrame, group_cols, order, columns, prefix: str = "next_") -> DataFrame:
    """Add the columns of the next row of the group, NULL at its end, to rows of :func:`range_parted`.

    Neighbours are found within each partition; only its first row is handed to the partition before.
    """
    group_cols, order_cols = list(group_cols), _sort_cols(order)
    local_w = Window.partitionBy(_PART, *group_cols).orderBy(*order_cols)
    row = F.struct(*columns)
    local = ranged.select("*", F.lead(row).over(local_w).alias("_next"), F.row_number().over(local_w).alias("_nth"))
    firsts = local.where("_nth = 1").select(_PART, *group_cols, F.lead(row).over(
        Window.partitionBy(*group_cols).orderBy(_PART)).alias("_after"))
    found = _beside(local, firsts, group_cols, ["_after"]).withColumn("_next", F.coalesce("_next", "_after"))
    return found.select(*ranged.columns, *[F.col(f"_next.{c}").alias(f"{prefix}{c}") for c in columns])


def global_row_number(df: DataFrame, group_cols, order, name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Row number from 1 within each group in the given total order."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, group_cols, order, ["_one"], prefix="_rn",
                            num_partitions=num_partitions)
    return ranked.withColumnRenamed("_rn_one", name).drop("_one")


def exact_quantiles(long_df: DataFrame, group_cols, value_col: str, probs) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at
    position ``q * (n - 1)`` (the common default of NumPy and pandas).

    ``long_df`` has the group columns and one numeric value column; NULL
    values are ignored.  Returns ``group_cols + [quantile, value]``; a group
    without values gets NULL.  Equal values are counted once per distinct
    value before any shuffle, so heavy ties cost nothing extra.  Every range
    partition knows how many values lie before it, so it picks the wanted order
    statistics itself and only those rows move on.
    """
    group_cols, probs = list(group_cols), [float(q) for q in probs]
    hist = (long_df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
            .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    # NULL sorts first and counts nothing, so it also stands for a group without values
    counted = hist.withColumn("_cnt", F.when(F.col("_v").isNotNull(), F.col("_cnt")).otherwise(0))
    cum = running_totals(counted, group_cols, [F.col("_v").asc_nulls_first()], ["_cnt"], prefix="_c", total_prefix="_n")
    places = F.array(*[F.lit(q) * (F.col("_n_cnt") - 1) for q in probs])
    ranks = F.array_distinct(F.concat(F.transform(places, lambda x: F.floor(x)), F.transform(places, lambda x: F.ceil(x))))
    # each distinct value occupies the 0-based ranks from _c_cnt - _cnt up to _c_cnt
    inside = F.filter(ranks, lambda r: (r >= F.col("_c_cnt") - F.col("_cnt")) & (r < F.col("_c_cnt")))
    picked = cum.select(*group_cols, "_v", "_n_cnt", inside.alias("_ranks")).where(
        (F.size("_ranks") > 0) | (F.col("_n_cnt") == 0)).select(*group_cols, "_v", "_n_cnt", F.explode_outer("_ranks").alias("_rank"))
    by_group = picked.groupBy(*group_cols).agg(
        F.max("_n_cnt").alias("_n_cnt"),
        F.map_from_entries(F.collect_list(F.when(F.col("_rank").isNotNull(), F.struct("_rank", "_v")))).alias("_at"))
    at = by_group.select(*group_cols, "_at", "_n_cnt", F.explode(F.array(*map(F.lit, probs))).alias("quantile")).withColumn(
        "_place", F.col("quantile") * (F.col("_n_cnt") - 1))
    low, high = (F.try_element_at("_at", side("_place")) for side in (F.floor, F.ceil))
    return at.select(*group_cols, "quantile", (low + (high - low) * (F.col("_place") - F.floor("_place"))).alias("value"))
