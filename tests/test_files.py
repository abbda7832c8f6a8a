"""File sources and sinks, checked by exact round trips on rows built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskspark.functions.core import array_mean, safe_divide
from riskspark.operators.features import conform
from riskspark.operators.ranking import model_comparison
from riskspark.sources import files


def test_csv_round_trip_with_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,N/A,x\nNaN,2.5,\n-,null,y\n")
    df = files.read_csv(spark, path, schema=spark.createDataFrame([], "a double, b double, c string, d int").schema)
    assert [tuple(r) for r in df.orderBy("c").collect()] == [(None, 2.5, None, None), (1.0, None, "x", None),
                                                              (None, None, "y", None)]
    out = os.path.join(folder, "out")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    empty = files.read_csv(spark, os.path.join(folder, "absent.csv"), schema=df.schema, missing_ok=True)
    assert empty.count() == 0


def test_mixed_encodings(spark):
    folder = tempfile.mkdtemp(prefix="enc-")
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write("﻿年龄,性别\n60,男\n".encode("utf-8"))
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write("年龄,性别\n61,女\n".encode("gbk"))
    rows = {os.path.basename(r.path): r for r in files.read_csv_mixed_encoding(spark, folder).collect()}
    assert rows["a.csv"].encoding == "utf-8" and rows["a.csv"].text.startswith("年龄")
    assert rows["b.csv"].encoding == "gbk" and "女" in rows["b.csv"].text


def test_csv_types_are_inferred_after_missing_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,x,flag,text,none,big\n1,N/A,true,a,,1\nNaN, 2.5,FALSE,1,-nan,99999999999999999999\n-7,1e3,null,,NA,2\n")
    found = files.read_csv(spark, str(tmp_path / "t.csv"))
    assert dict(found.dtypes) == {"n": "bigint", "x": "double", "flag": "boolean", "text": "string", "none": "string", "big": "double"}
    assert [tuple(r)[:4] for r in found.collect()] == [(1, None, True, "a"), (None, 2.5, False, "1"), (-7, 1000.0, None, None)]


PREDICTIONS = "model_key string, split string, row_id long, true_label int, predicted_probability double, predicted_label int"


def test_prediction_files_round_trip(spark, tmp_path):
    names = ["01", "1", "Model A ", "模型", "a=b/c%41", "true", "2024-01-01"]
    rows = [(m, s, k, k % 2, 0.1 + k / 3, 1) for k, (m, s) in enumerate((m, s) for m in names for s in ("test", "Tést"))]
    stored = spark.createDataFrame(rows + rows[:2], PREDICTIONS)
    files.write_predictions(stored, str(tmp_path / "all"))
    assert sorted(map(tuple, files.scan_predictions(spark, str(tmp_path / "all")).collect())) == sorted(rows + rows[:2])


def test_every_prediction_file_needs_its_columns(spark, tmp_path):
    folder = tmp_path / "model_key=m" / "split=test"
    folder.mkdir(parents=True)
    with pytest.raises(ValueError, match="no prediction files"):
        files.scan_predictions(spark, str(tmp_path))
    (folder / "a.csv").write_text("row_id,true_label,predicted_probability,predicted_label\n1,0,0.25,0\n")
    (folder / "b.csv").write_text("predicted_label,note,true_label,predicted_probability\n1,x,1,0.75\n")
    found = {(r.row_id, r.true_label, r.predicted_probability, r.note) for r in files.scan_predictions(spark, str(tmp_path)).collect()}
    assert found == {(1, 0, 0.25, None), (None, 1, 0.75, "x")}
    (folder / "c.csv").write_text("row_id,true_label,predicted_probability\n1,0,0.25\n")
    with pytest.raises(ValueError, match="predicted_label"):
        files.scan_predictions(spark, str(tmp_path))


def test_split_folders_are_read_alone(spark, tmp_path):
    spark.createDataFrame([(1, "test"), (2, "train")], "x int, split string").write.partitionBy("split").parquet(f"{tmp_path}/f")
    assert [r.x for r in files.read_split(spark, f"{tmp_path}/f", "test").collect()] == [1]


def test_safe_arithmetic_and_conform(spark):
    df = spark.createDataFrame([(10.0, 2.0, [1.0, 2.0, 3.0, 4.0, 5.0]), (1.0, 0.0, None)],
                               "a double, b double, v array<double>")
    q, code = safe_divide(F.col("a"), F.col("b"))
    got = [tuple(r) for r in df.select(q, code, array_mean(F.col("v"))).collect()]
    assert got == [(5.0, 0, 3.0), (0.0, 1, 0.0)]
    assert conform(df, ["b", "z"], fill=0.0).columns == ["b", "z"]
    m = model_comparison({"x": spark.createDataFrame([("test", 0.7)], "split string, auc double"),
                          "y": spark.createDataFrame([("test", 0.8, 3)], "split string, auc double, n long")})
    assert [r.model_group for r in m.collect()] == ["y", "x"]


def test_preprocessor_estimator_round_trip(spark):
    from riskspark.operators.pipeline import ClinicalPreprocessor, ClinicalPreprocessorModel
    rows = [(1.0, "male"), (2.0, " F "), (3.0, None), (4.0, "male"), (None, "女")]
    df = spark.createDataFrame(rows, "age double, sex string")
    model = ClinicalPreprocessor(numericCols=["age"], categoricalCols=["sex"]).fit(df)
    folder = tempfile.mkdtemp(prefix="prep-")
    model.write().overwrite().save(folder)
    again = ClinicalPreprocessorModel.load(folder)
    a = [tuple(r) for r in model.transform(df).select("num__age", "cat__sex_female", "cat__sex_male").collect()]
    b = [tuple(r) for r in again.transform(df).select("num__age", "cat__sex_female", "cat__sex_male").collect()]
    assert a == b
    # male and female tie 2-2, so the missing sex is filled with the smaller value, female
    assert a[4][0] == pytest.approx(0.0) and a[2][1:] == (1.0, 0.0)
