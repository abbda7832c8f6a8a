"""Leakage-safe splitting, class balancing and fitted preprocessing.

The split is stratified with exact sizes: the number of rows each class gives
to each cut is fixed first from the class counts (largest remainder), then
rows are ordered within their class by a seeded hash of their key and the
first ones go to test, the next to validation.  Order and membership depend
only on the seed and the keys, never on partitioning.  The place where each cut
falls is found from histograms of the hash, so that the rows themselves are
neither sorted nor moved.

Imputation, scaling and one-hot vocabularies are fitted on training rows
only and expressed as :class:`riskspark.operators.features.FeatureSpec`
rows, the same form stored models use, so fitted and stored transforms are
applied by one code path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions import clinical
from riskspark.functions.categories import canonical_for
from riskspark.functions.core import nan_to_null, seeded_uniform_for
from riskspark.operators.features import FeatureSpec
from riskspark.operators.ordering import exact_quantiles, global_row_number
from riskspark.sources.tables import collect_model_table

# Most (column, category) pairs a one-hot vocabulary may hold.
MAX_VOCABULARY = 10_000

SPLITS = ("train", "validation", "test")


def labelled_encounters(cohort: DataFrame, key: str = "encounter_id", label: str = clinical.TARGET) -> DataFrame:
    """Distinct encounters with a known outcome."""
    return cohort.dropDuplicates([key]).where(F.col(label).isNotNull())


def allocate(total: int, class_counts: dict) -> dict:
    """Share ``total`` rows among classes in proportion to their counts,
    rounding by largest remainder (ties to the smaller class label)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    floors = {c: (total * k) // n for c, k in class_counts.items()}
    rema = {c: (total * k) % n for c, k in class_counts.items()}
    left = total - sum(floors.values())
    for c in sorted(class_counts, key=lambda c: (-rema[c], c))[:left]:
        floors[c] += 1
    return floors


def split_quotas(class_counts: dict, test_size: float = 0.2, val_size: float = 0.2) -> dict:
    """Rows of each class for test and validation: test is cut first, then
    validation takes ``val_size / (1 - test_size)`` of the rest."""
    if not (test_size > 0 and val_size > 0 and test_size + val_size < 1):
        raise ValueError("split sizes must be positive and sum to less than 1")
    n = sum(class_counts.values())
    test_n = math.ceil(round(test_size * n, 9))
    test = allocate(test_n, class_counts)
    rest = {c: class_counts[c] - test[c] for c in class_counts}
    val_n = math.ceil(round(val_size / (1 - test_size) * sum(rest.values()), 9))
    val = allocate(val_n, rest)
    return {c: (test[c], val[c]) for c in class_counts}


def stratified_split(labelled: DataFrame, test_size: float = 0.2, val_size: float = 0.2, seed: int = 42,
                     key: str = "encounter_id", label: str = clinical.TARGET) -> DataFrame:
    """Add ``split`` to every labelled row: exact stratified sizes, seeded order."""
    rows = labelled.select(F.col(label).alias("group"), F.col(key).alias("key"), _place(seed, key).alias("place"))
    counts = {int(r[0]): int(r[1]) for r in rows.groupBy("group").count().collect()}
    quotas = split_quotas(counts, test_size, val_size)
    ends = last_of_first(rows, {(c, name): n for c, (t, v) in quotas.items() for name, n in (("test", t), ("validation", t + v))})
    split = F.lit("train")
    for name in ("validation", "test"):
        for c in quotas:
            if (c, name) in ends:
                place, last = ends[c, name]
                before = (_place(seed, key) < place) | ((_place(seed, key) == place) & (F.col(key) <= F.lit(last)))
                split = F.when((F.col(label) == c) & before, name).otherwise(split)
    return labelled.withColumn("split", split)


def _place(seed: int, key: str) -> Column:
    """The row's place in the seeded order, from 0 to 2^32 - 1."""
    return F.floor(seeded_uniform_for(seed, "split", F.col(key)) * float(1 << 32)).cast("long")


def last_of_first(rows: DataFrame, wanted: dict) -> dict:
    """For each (group, name) in ``wanted``: place and key of the n-th row of the group, by place and key.

    Histograms of the places narrow each answer down, 65,536 cells at a time; only
    counts and the keys at the very place sought reach the driver.  ``rows`` has
    ``group``, ``key`` and ``place``.  A count of 0 has no answer.
    """
    cells = {name: (0, n) for name, n in wanted.items() if n > 0}  # cell and rank within it
    for shift in (16, 0):
        inside = F.lit(False)
        for (group, _), (cell, _) in cells.items():
            inside = inside | ((F.col("group") == group) & (F.shiftright("place", shift + 16) == cell))
        counts = rows.where(inside).groupBy("group", F.shiftright("place", shift).alias("cell")).count().toPandas()
        for (group, name), (cell, rank) in cells.items():
            within = counts[(counts["group"] == group) & (counts["cell"] // 65_536 == cell)].sort_values("cell")
            total = within["count"].cumsum()
            at = int((total < rank).sum())
            cells[group, name] = int(within["cell"].iloc[at]), rank - int(total.iloc[at] - within["count"].iloc[at])
    same = F.lit(False)
    for (group, _), (place, _) in cells.items():
        same = same | ((F.col("group") == group) & (F.col("place") == place))
    keys: dict = {}
    for r in rows.where(same).collect():
        keys.setdefault((int(r["group"]), r["place"]), []).append(r["key"])
    return {(group, name): (place, sorted(keys[group, place])[rank - 1]) for (group, name), (place, rank) in cells.items()}


def split_summary(split: DataFrame, label: str = clinical.TARGET) -> DataFrame:
    y = F.col(label)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(y == 1).alias("positive_count"),
        F.count_if(y == 0).alias("negative_count")).withColumn(
        "positive_rate", F.col("positive_count") / F.col("n_rows"))


def class_weights(train: DataFrame, label: str = clinical.TARGET) -> DataFrame:
    """Balanced weight n / (2 n_class) per class and the positive-class weight."""
    counts = train.groupBy(F.col(label).cast("int").alias("class_label")).agg(
        F.count(F.lit(1)).alias("n_class"))
    # one struct of the class totals, evaluated once as a scalar subquery
    totals = counts.select(F.struct(
        F.sum("n_class").alias("n"),
        F.sum(F.when(F.col("class_label") == 1, F.col("n_class"))).alias("pos"),
        F.sum(F.when(F.col("class_label") == 0, F.col("n_class"))).alias("neg"))).scalar()
    pos_weight = F.when(F.coalesce(totals["pos"], F.lit(0)) == 0, F.lit(1.0)) \
        .otherwise(F.coalesce(totals["neg"], F.lit(0)) / totals["pos"])
    return counts.select(
        "class_label", "n_class", (totals["n"] / (2.0 * F.col("n_class"))).alias("weight"),
        pos_weight.alias("pos_weight"))


def balanced_resample(train: DataFrame, seed: int = 42, key: str = "encounter_id",
                      label: str = clinical.TARGET) -> DataFrame:
    """As many draws as training rows, with replacement: each draw picks a
    class with probability 1/2, then a uniform row of that class.  Draws are
    seeded by their index, and rows are found through an equi-join on
    (class, position), so nothing is collected."""
    spark = train.sparkSession
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    classes = sorted(c for c, k in counts.items() if k > 0)
    ranked = global_row_number(train.select(key, label), [label],
                               [seeded_uniform_for(seed, "resample", F.col(key)), F.col(key)], "_pos")
    ranked = ranked.select(key, label, (F.col("_pos") - 1).alias("_pos"))
    draws = spark.range(0, n).withColumnRenamed("id", "draw_index")
    u_class = seeded_uniform_for(seed, "class", F.col("draw_index"))
    u_row = seeded_uniform_for(seed, "row", F.col("draw_index"))
    if len(classes) == 2:
        pick = F.when(u_class < 0.5, F.lit(classes[0])).otherwise(F.lit(classes[1]))
    else:
        pick = F.lit(classes[0] if classes else None)
    size = F.lit(None).cast("bigint")
    for c in classes:
        size = F.when(pick == c, F.lit(counts[c])).otherwise(size)
    draws = draws.select("draw_index", pick.alias(label), F.floor(u_row * size).cast("bigint").alias("_pos"))
    return draws.join(ranked, on=[label, "_pos"], how="inner").select(
        "draw_index", key, F.col(label).cast("int").alias(label))


def explain_sample(rows: DataFrame, n: int = 200, seed: int = 42, key: str = "encounter_id") -> DataFrame:
    """All rows when there are at most n, else exactly n chosen by a seeded
    hash of the key (a top-n, so only n rows per task are kept)."""
    return (rows.select(key).withColumn("_u", seeded_uniform_for(seed, "sample", F.col(key)))
            .orderBy("_u", key).limit(n).select(key))


# ------------------------------------------------------------------ fitting

def numeric_frame(df: DataFrame, columns) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c)).alias(c) for c in columns])


def fit_numeric(train: DataFrame, columns=clinical.NUMERIC_FEATURES) -> list[tuple]:
    """(feature, fill, center, scale) per numeric feature with training
    values: median fill, then mean and population std of the filled values."""
    vals = numeric_frame(train, columns)
    long = vals.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                          for c in columns])))
    med = {r["feature"]: r["value"] for r in
           exact_quantiles(long, ["feature"], "value", [0.5]).collect()}
    kept = [c for c in columns if med.get(c) is not None]
    if not kept:
        return []
    aggs = []
    for i, c in enumerate(kept):
        filled = F.coalesce(F.col(c), F.lit(float(med[c])))
        aggs += [F.avg(filled).alias(f"_m{i}"), F.stddev_pop(filled).alias(f"_s{i}")]
    row = vals.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(kept):
        std = row[f"_s{i}"]
        out.append((c, float(med[c]), float(row[f"_m{i}"]), float(std) if std else 1.0))
    return out


def canonical_categories(df: DataFrame, columns=clinical.CATEGORICAL_FEATURES) -> DataFrame:
    return df.select(*[canonical_for(c, F.col(c)).alias(c) for c in columns])


def fit_categories(train: DataFrame, columns=clinical.CATEGORICAL_FEATURES) -> list[tuple]:
    """(column, fill, sorted categories after filling) per categorical feature."""
    cats = canonical_categories(train, columns)
    long = cats.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                          for c in columns])))
    # each category becomes a model column, so the vocabulary must be small;
    # the collect refuses a table that is not, instead of truncating it
    counts = collect_model_table(long.groupBy("column", "value").count(), MAX_VOCABULARY)
    out = []
    for c in columns:
        present = [(r["value"], r["count"]) for r in counts if r["column"] == c and r["value"] is not None]
        missing = any(r["value"] is None for r in counts if r["column"] == c)
        if not present:
            continue
        fill = sorted(present, key=lambda vc: (-vc[1], vc[0]))[0][0]
        seen = sorted({v for v, _ in present} | ({fill} if missing else set()))
        out.append((c, fill, seen))
    return out


def fitted_specs(numeric: list[tuple], categorical: list[tuple]) -> list[FeatureSpec]:
    specs = []
    for c, fill, center, scale in numeric:
        specs.append(FeatureSpec(len(specs), f"num__{c}", c, "numeric", None, fill, None, center,
                                 scale if scale != 0 else 1.0))
    for c, fill, cats in categorical:
        for v in cats:
            specs.append(FeatureSpec(len(specs), f"cat__{c}_{v}", c, "categorical", v, None, fill, 0.0, 1.0))
    return specs


def specs_frame(spark, specs: list[FeatureSpec]) -> DataFrame:
    schema = T.StructType([
        T.StructField("feature_index", T.IntegerType()), T.StructField("feature_name", T.StringType()),
        T.StructField("source_column", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("fill_number", T.DoubleType()),
        T.StructField("fill_category", T.StringType()), T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType())])
    return spark.createDataFrame([(s.index, s.name, s.source, s.kind, s.category, s.fill_number,
                                   s.fill_category, s.center, s.scale) for s in specs], schema)


def excluded_columns(columns) -> list[tuple[str, str]]:
    """Columns kept out of the model, with the first reason that applies."""
    rules = [("target", (clinical.TARGET,)), ("id", clinical.ID_COLUMNS),
             ("leakage", clinical.LEAKAGE_COLUMNS), ("treatment", clinical.TREATMENT_COLUMNS),
             ("timestamp", clinical.TIMESTAMP_COLUMNS)]
    out = []
    for c in columns:
        for reason, names in rules:
            if c in names:
                out.append((c, reason))
                break
    return out
