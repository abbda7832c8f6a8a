"""Column helpers shared by every operator: missing values, seeded uniforms,
rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
           T.ByteType, T.DecimalType)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(dtype_of(df, name), FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so that aggregates and comparisons skip it."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (floating columns only)."""
    if isinstance(dtype_of(df, name), FLOATING):
        return nan_to_null(F.col(name))
    return F.col(name)


def seeded_uniform(text: Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of md5(text).

    It depends only on the text, so it is the same on every partitioning and
    every engine that has md5; use it instead of ``rand()`` wherever a rerun
    or a lost executor must reproduce the same rows.
    """
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint").cast("double")
            / F.lit(4294967296.0))


def seeded_uniform_for(seed, tag: str | None, key: Column) -> Column:
    """``seeded_uniform('<seed>:<tag>:<key>')`` (tag omitted when None)."""
    parts = [F.lit(str(seed))]
    if tag is not None:
        parts.append(F.lit(tag))
    parts.append(key.cast("string"))
    return seeded_uniform(F.concat_ws(":", *parts))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or NULL."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(value, F.lit(default).cast("double")) if default is not None else value


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, as SQL ``round`` does."""
    return F.round(c, places)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^[\s 　]+|[\s 　]+$", "")


#: Cell types from the narrowest to the widest, with the texts that fit each.
CELL_TYPES = {"boolean": r"^(?i:true|false)$", "bigint": r"^[+-]?[0-9]+$",
              "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"}


def cell_number(text: Column) -> Column:
    """The number that a cell's text spells, white space around it ignored, or NULL."""
    plain = strip_text(text)
    return F.when(plain.rlike(CELL_TYPES["double"]), plain.try_cast("double"))


def narrowest_type(text: Column) -> Column:
    """Aggregate: the first type that all present cells fit - 'empty' without any, else one of CELL_TYPES or 'string'."""
    plain, found = strip_text(text), F.when(F.count(text) == 0, "empty")
    for name, pattern in CELL_TYPES.items():
        fits = plain.rlike(pattern) & (plain.try_cast(name).isNotNull() if name == "bigint" else F.lit(True))
        found = found.when(F.bool_and(F.when(text.isNotNull(), fits)), name)
    return found.otherwise("string")


def distinct_on(df: DataFrame, keys) -> DataFrame:
    """One row per key; used where rows equal in the key are copies."""
    return df.dropDuplicates(list(keys))


def _split(a: Column):
    c = F.lit(134217729.0) * a
    hi = c - (c - a)
    return hi, a - hi


def nearest_units(x: Column, scale: Column) -> Column:
    """The whole number nearest to ``x * scale``, ties to even, for positive numbers.

    The product is formed without error as ``p + e`` (Dekker's exact product), so a
    value just below a half rounds down even when its shortest decimal spelling ends
    in 5.
    """
    p = x * scale
    xh, xl = _split(x)
    sh, sl = _split(scale)
    e = xl * sl - (((p - xh * sh) - xl * sh) - xh * sl)
    q = F.floor(p)
    r = p - q
    up = (r > 0.5) | ((r == 0.5) & ((e > 0) | ((e == 0) & (F.pmod(q, F.lit(2)) == 1))))
    return q + F.when(up, F.lit(1)).otherwise(F.lit(0))


def round_exact(c: Column, places: int) -> Column:
    """Round to ``places`` decimals from the exact binary value, ties to even:
    the same result as Python's ``round``."""
    scale = F.lit(float(10 ** places))
    k = nearest_units(F.abs(c.cast("double")), scale)
    return F.when(c.isNull() | F.isnan(c), c).otherwise(F.signum(c) * (k / scale))


def round_exact_sql(expr: str, places: int) -> str:
    """The same rounding spelled in SQL, for statements that check it."""
    s = float(10 ** places)
    x = f"abs(({expr})::DOUBLE)"
    p = f"({x} * {s})"

    def split(a):
        c = f"(134217729.0 * {a})"
        hi = f"({c} - ({c} - {a}))"
        return hi, f"({a} - {hi})"
    xh, xl = split(x)
    sh, sl = split(str(s))
    e = f"({xl} * {sl} - ((({p} - {xh} * {sh}) - {xl} * {sh}) - {xh} * {sl}))"
    q = f"floor({p})"
    r = f"({p} - {q})"
    up = f"({r} > 0.5 OR ({r} = 0.5 AND ({e} > 0 OR ({e} = 0 AND {q} % 2 = 1))))"
    return f"(sign({expr}) * (({q} + CASE WHEN {up} THEN 1 ELSE 0 END) / {s}))"


def safe_divide(num: Column, den: Column) -> tuple[Column, Column]:
    """Quotient and error code: a zero or missing denominator gives 0 and code 1."""
    bad = den.isNull() | (den == 0)
    return (F.when(bad, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double")),
            F.when(bad, F.lit(1)).otherwise(F.lit(0)))


def array_mean(values: Column) -> Column:
    """Mean of an array column; 0 for a NULL or empty array."""
    total = F.aggregate(F.coalesce(values, F.array().cast("array<double>")), F.lit(0.0),
                        lambda acc, x: acc + x.cast("double"))
    n = F.size(F.coalesce(values, F.array().cast("array<double>")))
    return F.when(n == 0, F.lit(0.0)).otherwise(total / n)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
