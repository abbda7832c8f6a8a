"""Processed model features from a fitted transform table.

A transform table has one row per processed feature, in model order:
``feature_index, feature_name, source_column, kind, category, fill_number,
fill_category, center, scale``.  It is a model parameter (tens of rows), so
it is read once into the driver and becomes literals inside one ``select``;
applying it to any number of rows is a narrow, codegen-friendly projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.categories import canonical_for
from riskspark.functions.core import nan_to_null
from riskspark.sources.tables import collect_model_table


@dataclass(frozen=True)
class FeatureSpec:
    index: int
    name: str
    source: str
    kind: str
    category: str | None
    fill_number: float | None
    fill_category: str | None
    center: float
    scale: float


def load_feature_specs(transforms: DataFrame) -> list[FeatureSpec]:
    rows = collect_model_table(transforms.orderBy("feature_index"))
    return [FeatureSpec(int(r["feature_index"]), r["feature_name"], r["source_column"], r["kind"],
                        r["category"], r["fill_number"], r["fill_category"],
                        float(r["center"]), float(r["scale"])) for r in rows]


def processed_feature(spec: FeatureSpec, raw: Column) -> Column:
    """One processed value: scaled numeric, or a 0/1 one-hot indicator."""
    if spec.kind == "numeric":
        filled = nan_to_null(raw)
        if spec.fill_number is not None:
            filled = F.coalesce(filled, F.lit(float(spec.fill_number)))
        return (filled - F.lit(spec.center)) / F.lit(spec.scale)
    value = canonical_for(spec.source, raw) if spec.source in ("sex", "admission_type") else raw.cast("string")
    if spec.fill_category is not None:
        value = F.coalesce(value, F.lit(spec.fill_category))
    return F.when(value == F.lit(spec.category), F.lit(1.0)).otherwise(F.lit(0.0))


def feature_columns(specs: list[FeatureSpec], source=None) -> list[Column]:
    """Processed feature columns named by feature name, in model order."""
    source = source or (lambda name: F.col(name))
    return [processed_feature(s, source(s.source)).alias(s.name) for s in specs]


def add_features(df: DataFrame, specs: list[FeatureSpec], keep=None) -> DataFrame:
    """Keep the chosen columns (all by default) and append processed features."""
    keep = df.columns if keep is None else list(keep)
    return df.select(*keep, *feature_columns(specs))


def feature_array(specs: list[FeatureSpec]) -> Column:
    """The processed features of a row as one array in model order."""
    return F.array(*[F.col(s.name) for s in specs])


def conform(df: DataFrame, columns, fill=None, dtype: str = "double") -> DataFrame:
    """Project onto an ordered column list: extra columns are dropped and
    absent ones are added with ``fill`` (NULL by default, 0.0 for model
    features)."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).cast(dtype).alias(c) for c in columns])
