"""Uploaded CSV files stored as binary cells: decode, split and parse.

Each upload is one row (``file_id, file_name, content``).  Bytes that are
valid UTF-8 are decoded as UTF-8 (a leading byte-order mark is dropped),
others as GBK.  Lines are split on LF or CRLF, blank lines are skipped, the
first line is the header and CSV quoting applies within a line.

Parsing yields one row per data line holding a ``cells`` map from canonical
column name to raw cell text (NULL for empty and missing-value tokens).  The
long form (one row per cell) and the typed model inputs are both cheap
projections of that map.  After the lines of a file are exploded they are
hash-partitioned by (file, line), so one very large upload is parsed by many
tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskspark.functions.categories import binary_flag, canonical_for, plain_number
from riskspark.functions.clinical import FLAGS, MEASUREMENTS, PLAUSIBLE_RANGES
from riskspark.functions.core import cell_number, narrowest_type
from riskspark.session import ship_package, shuffle_partitions

# Header aliases (exact match) and the canonical column each one names.
HEADER_ALIASES = {
    "年龄": "age", "性别": "sex", "体重指数": "bmi", "BMI": "bmi", "入院类型": "admission_type",
    "高血压": "hypertension", "糖尿病": "diabetes", "冠心病": "coronary_disease",
    "慢性肾病": "chronic_kidney_disease", "疑似感染": "infection_suspected", "疑似创伤": "trauma_suspected",
    "心率": "heart_rate", "收缩压": "systolic_bp", "舒张压": "diastolic_bp", "呼吸频率": "respiratory_rate",
    "血氧饱和度": "oxygen_saturation", "体温": "temperature_c", "血红蛋白": "hemoglobin",
    "白细胞": "white_blood_cell", "血小板": "platelet", "肌酐": "creatinine", "乳酸": "lactate",
    "C反应蛋白": "c_reactive_protein", "c反应蛋白": "c_reactive_protein", "休克指数": "shock_index",
}

# Cell texts read as missing values.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None", "<NA>", "#N/A")

# Split a line on commas that are outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


@F.pandas_udf(StringType())
def _from_gbk(contents: pd.Series) -> pd.Series:
    return contents.map(lambda data: None if data is None else bytes(data).decode("gbk", "replace"))


def decode_uploads(files: DataFrame) -> DataFrame:
    """Add ``encoding`` ('utf-8' or 'gbk') and the decoded ``text``; bytes that neither fits are replaced."""
    ship_package(files.sparkSession)
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    text = F.when(valid, F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")) \
        .otherwise(_from_gbk(F.when(~valid, F.col("content"))))
    return files.select("*", F.when(valid, F.lit("utf-8")).otherwise(F.lit("gbk")).alias("encoding"),
                        text.alias("text"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1)
    quoted = field.rlike(r'^\s*".*"\s*$')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, _FIELD_SPLIT), _unquote)


def canonical_header(names: Column) -> Column:
    """Alias renaming, then from the left the first of ``_2``, ``_3`` ... that makes a repeated name new."""
    mapping = F.create_map(*[F.lit(x) for kv in HEADER_ALIASES.items() for x in kv])
    renamed = F.transform(names, lambda n: F.coalesce(F.try_element_at(mapping, n), n))
    nothing = F.slice(renamed, 1, 0)

    def add(given: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(renamed) + 2),
                               lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.element_at(F.array_except(numbered, given), 1)
        return F.concat(given, F.array(F.when(F.array_contains(given, name), free).otherwise(name)))

    return F.aggregate(renamed, nothing, add)


def _headers(files: DataFrame) -> DataFrame:
    """Per file: canonical header (``_header``) and non-empty data lines (``_data``)."""
    lines = F.filter(F.split(F.col("text"), "\r?\n"), lambda s: s != "")
    return decode_uploads(files).select("file_id", lines.alias("_lines")).select(
        "file_id", canonical_header(_fields(F.try_element_at("_lines", F.lit(1)))).alias("_header"),
        F.slice("_lines", F.lit(2), F.size("_lines")).alias("_data"))


def parse_uploads(files: DataFrame) -> DataFrame:
    """One row per data line: file_id, line_number (from 1), cells map."""
    per_file = _headers(files)
    # The outer explode keeps Spark from inferring a non-empty filter that it
    # would push below the projection, decoding every file again; header-only
    # files give a NULL position and are dropped, as a plain explode would.
    exploded = per_file.select("file_id", "_header", F.posexplode_outer("_data").alias("_pos", "_line")) \
        .where(F.col("_pos").isNotNull())
    n = shuffle_partitions(files.sparkSession)
    exploded = exploded.repartition(n, "file_id", "_pos")
    split = exploded.select("file_id", "_header", "_pos", _fields(F.col("_line")).alias("_f"))
    # one value per header column: missing trailing fields are NULL, extra fields are dropped
    values = F.transform(F.sequence(F.lit(1), F.size("_header")), lambda i: F.try_element_at(F.col("_f"), i))
    cleaned = F.transform(values, lambda v: F.when((v == "") | v.isin(*MISSING_TOKENS), F.lit(None)).otherwise(v))
    return split.select("file_id", (F.col("_pos") + 1).cast("int").alias("line_number"),
                        F.map_from_arrays("_header", cleaned).alias("cells"))


def file_report(files: DataFrame) -> DataFrame:
    """Per file: the encoding used, the number of data lines, whether there are none,
    and whether all bytes could be decoded."""
    decoded = decode_uploads(files)
    lines = F.filter(F.split(F.col("text"), "\r?\n"), lambda s: s != "")
    marked = F.hex(F.substring("content", 1, 3)) == "EFBBBF"
    n = F.greatest(F.size(lines) - 1, F.lit(0)).cast("long")
    return decoded.select(
        "file_id", "file_name",
        F.when((F.col("encoding") == "utf-8") & marked, "utf-8-sig").otherwise(F.col("encoding")).alias("encoding"),
        n.alias("n_data_lines"), (n == 0).alias("is_empty"),
        ((F.col("encoding") == "utf-8") | ~F.col("text").contains("\ufffd")).alias("decoded_cleanly"))


def column_quality(files: DataFrame) -> DataFrame:
    """Per file and header column: missing and distinct cells, the narrowest type that fits
    them, and the range of their numbers against the plausible one."""
    per_file = _headers(files)
    columns = per_file.select("file_id", F.size("_data").cast("long").alias("n_rows"),
                              F.posexplode("_header").alias("_pos", "column_name"))
    number = cell_number(F.col("value"))
    bounds = F.create_map(*[x for c, (low, high) in PLAUSIBLE_RANGES.items()
                            for x in (F.lit(c), F.array(F.lit(float(low)), F.lit(float(high))))])
    limits = F.try_element_at(bounds, F.col("column_name"))
    found = cells_long(parse_uploads(files)).groupBy("file_id", "column_name").agg(
        F.count("value").alias("present"), F.count_distinct("value").alias("unique_count"),
        narrowest_type(F.col("value")).alias("inferred_type"), F.count(number).alias("number_count"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.avg(number).alias("mean_value"),
        F.count_if((number < limits[0]) | (number > limits[1])).alias("outside"))
    none = F.lit(0).cast("long")
    return columns.join(found, ["file_id", "column_name"], "left").select(
        "file_id", (F.col("_pos") + 1).cast("long").alias("column_position"), "column_name", "n_rows",
        (F.col("n_rows") - F.coalesce("present", none)).alias("missing_count"), F.coalesce("unique_count", none).alias("unique_count"),
        F.coalesce("inferred_type", F.lit("empty")).alias("inferred_type"), F.coalesce("number_count", none).alias("number_count"),
        "min_value", "max_value", "mean_value",
        F.when(limits.isNotNull(), F.coalesce("outside", none)).alias("out_of_range_count"))


def conformed_rows(parsed: DataFrame, columns) -> DataFrame:
    """Every data line with just these columns, as unchanged text; NULL where a file has no such column."""
    return parsed.select("file_id", "line_number", *[F.try_element_at("cells", F.lit(c)).alias(c) for c in columns])


def cells_long(parsed: DataFrame) -> DataFrame:
    """One row per cell: file_id, line_number, column_name, value."""
    # outer explode, as in parse_uploads: no inferred filter re-parses each
    # line before the shuffle; map keys are never NULL, so the filter only
    # drops the row an empty map would give
    return parsed.select("file_id", "line_number", F.explode_outer("cells").alias("column_name", "value")) \
        .where(F.col("column_name").isNotNull())


def _cell(name: str) -> Column:
    return F.element_at(F.col("cells"), F.lit(name))


def _present(name: str) -> Column:
    return F.map_contains_key(F.col("cells"), F.lit(name))


def normalized_inputs(parsed: DataFrame, keep=("file_id", "line_number")) -> DataFrame:
    """Typed canonical model inputs per data line: recoded categories, 0/1
    flags (NULL when the column is absent), plain numbers, and the shock
    index (the column's number, else heart rate / systolic pressure, 0 when
    that is not computable)."""
    cols = [*keep]
    out = [F.col(c) for c in cols]
    out.append(_cell("study_patient_code").alias("study_patient_code"))
    for c in ("sex", "admission_type"):
        out.append(canonical_for(c, _cell(c)).alias(c))
    out.append(plain_number(_cell("age")).alias("age"))
    out.append(plain_number(_cell("bmi")).alias("bmi"))
    for f in FLAGS:
        out.append(F.when(_present(f), binary_flag(_cell(f))).cast("int").alias(f))
    for m in MEASUREMENTS:
        out.append(plain_number(_cell(m)).alias(m))
    hr, sbp = plain_number(_cell("heart_rate")), plain_number(_cell("systolic_bp"))
    derived = F.when(hr.isNull() | sbp.isNull() | (sbp <= 0), F.lit(0.0)).otherwise(hr / sbp)
    out.append(F.coalesce(plain_number(_cell("shock_index")), derived).alias("shock_index"))
    return parsed.select(*out)
