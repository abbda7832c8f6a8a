"""Profiling and data-quality checks of a wide table.

Per-column statistics are computed in one wide aggregate where possible (one
scan, map-side partial aggregation) and turned into one row per column with
``inline``.  Distinct counts, category frequencies and exact quartiles go
through a long (column, value) form whose repeated values are combined
before the shuffle, so a value shared by a third of all rows costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions import clinical
from riskspark.functions.core import clean_value, is_missing
from riskspark.operators.ordering import exact_quantiles


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType,
                              T.ShortType, T.ByteType, T.DecimalType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType)]


def _long_values(df: DataFrame, columns, as_text: bool) -> DataFrame:
    """(variable_name, value) per row and column, missing values as NULL."""
    items = []
    for name in columns:
        v = clean_value(df, name)
        if as_text and isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            v = v + F.lit(0.0).cast(df.schema[name].dataType)  # -0.0 and 0.0 are one value
        v = v.cast("string") if as_text else v.cast("double")
        items.append(F.struct(F.lit(name).alias("variable_name"), v.alias("value")))
    return df.select(F.inline(F.array(*items)))


def missing_summary(df: DataFrame) -> DataFrame:
    """Missing and present counts, missing rate and rank of every column."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.lit(i).alias("_pos"),
                               F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(cols)])
    rows = agg.select("_n", F.inline(items))
    rate = F.when(F.col("_n") > 0, F.col("missing_count") / F.col("_n")).otherwise(F.lit(0.0))
    rows = rows.select("variable_name", "_pos", "missing_count",
                       (F.col("_n") - F.col("missing_count")).alias("non_missing_count"),
                       rate.alias("missing_rate"))
    w = Window.orderBy(F.col("missing_rate").desc(), F.col("missing_count").desc(), F.col("_pos"))
    return rows.select("variable_name", "missing_count", "non_missing_count", "missing_rate",
                       F.row_number().over(w).cast("int").alias("rank"))


def variable_types(df: DataFrame) -> DataFrame:
    """Spark type name, exact distinct non-missing count and inferred kind."""
    spark = df.sparkSession
    long = _long_values(df, df.columns, as_text=True).where(F.col("value").isNotNull())
    counts = long.select("variable_name", "value").distinct().groupBy("variable_name") \
        .agg(F.count(F.lit(1)).alias("unique_count"))
    schema = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), _is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType), i)
         for i, f in enumerate(df.schema.fields)],
        "variable_name string, storage_type string, _numeric boolean, _pos int")
    out = schema.join(counts, on="variable_name", how="left").withColumn(
        "unique_count", F.coalesce(F.col("unique_count"), F.lit(0)).cast("bigint"))
    inferred = (F.when(F.col("_numeric") & (F.col("unique_count") == 2), F.lit("binary_numeric"))
                .when(F.col("_numeric"), F.lit("numeric"))
                .otherwise(F.lit("categorical_or_text")))
    return out.select("variable_name", "storage_type", "unique_count", inferred.alias("inferred_type"))


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    spark = df.sparkSession
    cols = numeric_columns(df)
    stats = []
    for i, c in enumerate(cols):
        v = clean_value(df, c).cast("double")
        stats += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_a{i}"),
                  F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                  F.max(v).alias(f"_hi{i}")]
    wide = df.agg(*stats)
    items = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.col(f"_c{i}").alias("count"),
                               F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                               F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
                      for i, c in enumerate(cols)])
    basic = wide.select(F.inline(items))
    q = exact_quantiles(_long_values(df, cols, as_text=False), ["variable_name"], "value",
                        [0.25, 0.5, 0.75])
    quart = q.groupBy("variable_name").pivot("quantile", [0.25, 0.5, 0.75]).agg(F.first("value"))
    quart = quart.toDF("variable_name", "q1", "median", "q3")
    return basic.join(quart, on="variable_name", how="left").select(
        "variable_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def categorical_columns(df: DataFrame, types: DataFrame | None = None, max_distinct: int = 20) -> list[str]:
    """String columns, and any column with at most ``max_distinct`` distinct
    non-missing values.  Needs one small collect of per-column counts."""
    types = types if types is not None else variable_types(df)
    small = {r["variable_name"] for r in types.where(F.col("unique_count") <= max_distinct)
             .select("variable_name").collect()}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) or f.name in small]


def categorical_summary(df: DataFrame, columns=None, exclude=()) -> DataFrame:
    """Frequency and share (of all rows) of each category, missing as MISSING."""
    columns = [c for c in (columns if columns is not None else categorical_columns(df))
               if c not in set(exclude)]
    total = df.agg(F.count(F.lit(1))).scalar()
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable_name"),
                 F.when(is_missing(df, c), F.lit("MISSING")).otherwise(F.col(c).cast("string"))
                 .alias("category")) for c in columns])))
    counts = long.groupBy("variable_name", "category").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "variable_name", "category", "count", (F.col("count") / total).alias("proportion"))


def outcome_summary(df: DataFrame, target: str = clinical.TARGET) -> DataFrame:
    """Class counts and shares of the target, NULL as its own class."""
    spark = df.sparkSession
    schema = "target_column string, status string, class_label int, count bigint, proportion double"
    if target not in df.columns:
        return spark.createDataFrame([(target, "missing_target_column", None, None, None)], schema)
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col(target).cast("int").alias("class_label")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.lit(target).alias("target_column"), F.lit("ok").alias("status"), "class_label", "count",
        (F.col("count") / total).alias("proportion"))


def missing_alerts(summary: DataFrame, threshold: float = clinical.HIGH_MISSING_RATE) -> DataFrame:
    """WARNING per column whose missing rate, rounded to 4 places, exceeds the threshold."""
    high = summary.where(F.round("missing_rate", 4) > F.lit(threshold))
    return high.select(
        "variable_name", F.lit("WARNING").alias("alert_level"), "missing_rate",
        F.format_string("%s is missing in %.2f%% of rows (more than %.0f%%)",
                        F.col("variable_name"), F.col("missing_rate") * 100,
                        F.lit(threshold * 100)).alias("message"))


def _outcome_facts(df: DataFrame, target: str) -> DataFrame:
    y = F.col(target).cast("int")
    per_class = df.where(F.col(target).isNotNull()).groupBy(y.alias("_y")).agg(F.count(F.lit(1)).alias("_k"))
    stats = per_class.agg(F.count(F.lit(1)).alias("_classes"), F.min("_k").alias("_min"),
                          F.sum("_k").alias("_labelled"))
    return stats.select(df.agg(F.count(F.lit(1))).scalar().alias("_n"), "*")


def outcome_alerts(df: DataFrame, target: str = clinical.TARGET,
                   rare_share: float = clinical.RARE_CLASS_SHARE) -> DataFrame:
    """ERROR rows for an empty table, an absent target or fewer than two
    classes; otherwise a WARNING when the smallest class is rare."""
    spark = df.sparkSession
    schema = "check_name string, alert_level string, min_class_share double"
    if target not in df.columns:
        n = df.agg(F.count(F.lit(1)).alias("_n"))
        rows = [F.when(F.col("_n") == 0, F.struct(F.lit("empty_dataset").alias("check_name"),
                                                  F.lit("ERROR").alias("alert_level"),
                                                  F.lit(None).cast("double").alias("min_class_share"))),
                F.struct(F.lit("missing_target").alias("check_name"), F.lit("ERROR").alias("alert_level"),
                         F.lit(None).cast("double").alias("min_class_share"))]
        return n.select(F.inline(F.array_compact(F.array(*rows))))
    facts = _outcome_facts(df, target)
    share = F.when(F.col("_labelled") > 0, F.col("_min") / F.col("_labelled"))
    checks = [
        (F.col("_n") == 0, "empty_dataset", "ERROR"),
        (F.coalesce(F.col("_classes"), F.lit(0)) < 2, "single_class", "ERROR"),
        ((F.coalesce(F.col("_classes"), F.lit(0)) >= 2) & (share < rare_share), "rare_class", "WARNING"),
    ]
    items = [F.when(cond, F.struct(F.lit(name).alias("check_name"), F.lit(level).alias("alert_level"),
                                   share.alias("min_class_share")))
             for cond, name, level in checks]
    out = facts.select(F.inline(F.array_compact(F.array(*items))))
    return out.select(*[F.col(c.split()[0]) for c in schema.split(", ")])


def range_alerts(df: DataFrame, ranges=None) -> DataFrame:
    """Count of present values outside each inclusive range; one WARNING row
    per column with at least one."""
    ranges = {c: r for c, r in (ranges or clinical.PLAUSIBLE_RANGES).items() if c in df.columns}
    spark = df.sparkSession
    if not ranges:
        return spark.createDataFrame([], "variable_name string, out_of_range_count bigint, "
                                         "lower_bound double, upper_bound double, alert_level string")
    aggs = []
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        v = clean_value(df, c).cast("double")
        aggs.append(F.count_if(v.isNotNull() & ((v < lo) | (v > hi))).alias(f"_o{i}"))
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.col(f"_o{i}").alias("out_of_range_count"),
                               F.lit(float(lo)).alias("lower_bound"), F.lit(float(hi)).alias("upper_bound"))
                      for i, (c, (lo, hi)) in enumerate(ranges.items())])
    return (wide.select(F.inline(items)).where(F.col("out_of_range_count") > 0)
            .withColumn("alert_level", F.lit("WARNING")))


def leakage_columns(columns) -> list[str]:
    return [c for c in columns if any(p in c.lower() for p in clinical.LEAKAGE_NAME_PATTERNS)]


def quality_alerts(df: DataFrame, target: str = clinical.TARGET,
                   summary: DataFrame | None = None) -> DataFrame:
    """All alerts in one table: missing, outcome, range and leakage, or one
    INFO row when none fires."""
    spark = df.sparkSession
    summary = summary if summary is not None else missing_summary(df)
    miss = missing_alerts(summary).select(
        F.lit("missing").alias("alert_type"), "alert_level", "variable_name", "message")
    outcome = outcome_alerts(df, target).agg(  # one alert, whatever failed; ERROR sorts before WARNING
        F.min("alert_level").alias("alert_level"), F.array_sort(F.collect_set("check_name")).alias("_checks"),
        F.min("min_class_share").alias("_share")).where("size(_checks) > 0").select(
        F.lit("outcome").alias("alert_type"), "alert_level", F.lit(target).alias("variable_name"),
        F.concat(F.lit("outcome check failed: "), F.array_join("_checks", ", "),
                 F.coalesce(F.format_string(" (smallest class share %.4f)", F.col("_share")),
                            F.lit(""))).alias("message"))
    ranges = range_alerts(df).select(
        F.lit("range").alias("alert_type"), "alert_level", "variable_name",
        F.format_string("%d values outside the plausible range [%s, %s]", F.col("out_of_range_count"),
                        F.col("lower_bound").cast("string"), F.col("upper_bound").cast("string"))
        .alias("message"))
    leak = spark.createDataFrame(
        [("leakage", "WARNING", c, f"{c} looks like a model output or outcome-derived value; "
          "keep it out of the features") for c in leakage_columns(df.columns)],
        "alert_type string, alert_level string, variable_name string, message string")
    fired = miss.unionByName(outcome).unionByName(ranges).unionByName(leak)
    none_row = spark.createDataFrame([("none", "INFO", None, "no data-quality problem found")],
                                     "alert_type string, alert_level string, variable_name string, message string")
    # the INFO row survives only when nothing fired
    info = none_row.where(~fired.exists())
    return fired.unionByName(info)


def alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count_if(F.col("alert_level") == "WARNING").alias("n_warnings"),
                      F.count_if(F.col("alert_level") == "ERROR").alias("n_errors"))


def cohort_summary(df: DataFrame, target: str = clinical.TARGET) -> DataFrame:
    """Headline facts: rows, columns, outcome rate, worst missing rate and the
    mean age, lactate and shock index."""
    cols = df.columns
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows"),
            F.avg(clean_value(df, target).cast("double")).alias("outcome_rate") if target in cols
            else F.lit(None).cast("double").alias("outcome_rate")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    for name in ("age", "lactate", "shock_index"):
        aggs.append(F.avg(clean_value(df, name)).alias(f"mean_{name}") if name in cols
                    else F.lit(None).cast("double").alias(f"mean_{name}"))
    wide = df.agg(*aggs)
    worst = F.greatest(*[F.col(f"_m{i}") for i in range(len(cols))]) if len(cols) > 1 else F.col("_m0")
    wide = wide.withColumn("max_missing_rate",
                           F.when(F.col("n_rows") > 0, worst / F.col("n_rows")).otherwise(F.lit(0.0)))
    items = [("n_rows", F.col("n_rows").cast("double")), ("n_columns", F.lit(float(len(cols)))),
             ("outcome_rate", F.col("outcome_rate")), ("max_missing_rate", F.col("max_missing_rate")),
             ("mean_age", F.col("mean_age")), ("mean_lactate", F.col("mean_lactate")),
             ("mean_shock_index", F.col("mean_shock_index"))]
    return wide.select(F.inline(F.array(*[F.struct(F.lit(k).alias("item"), v.cast("double").alias("value"))
                                          for k, v in items])))


def approx_quantiles(df: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every numeric column from mergeable sketches:
    one aggregate, rank error at most 1/accuracy of the count."""
    cols = numeric_columns(df)
    probs = [float(p) for p in probs]
    wide = df.agg(*[F.percentile_approx(clean_value(df, c).cast("double"), probs, accuracy).alias(f"_q{i}")
                    for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.col(f"_q{i}").alias("_vals"))
                      for i, c in enumerate(cols)])
    long = wide.select(F.inline(items))
    probs_col = F.array(*[F.lit(p) for p in probs])
    nulls = F.array(*[F.lit(None).cast("double") for _ in probs])
    pairs = F.transform(F.coalesce(F.col("_vals"), nulls),
                        lambda v, i: F.struct(F.element_at(probs_col, i + 1).alias("quantile"),
                                              v.alias("value")))
    return long.select("variable_name", F.inline(pairs))


def table_row_counts(tables: dict) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    out = None
    for name, frame in tables.items():
        one = frame.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out
