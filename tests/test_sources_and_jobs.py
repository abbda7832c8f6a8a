"""Upload parsing, request validation, store rules, streams and training,
checked against brute-force Python, exact round trips or fixed properties."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskspark.plans import requests as rq_jobs
from riskspark.session import run_folder
from riskspark.sources import requests as rq
from riskspark.sources import uploads as up
from riskspark.sources.growing import GrowingTable
from riskspark.streaming import jobs as stream_jobs


def _files(spark, contents):
    rows = [(i + 1, f"f{i}.csv", dt.datetime(2025, 1, 1), None, bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp, "
                                       "encoding_hint string, content binary")


def test_upload_cells_match_python_csv(spark):
    # made-up uploads: BOM, CRLF, GBK bytes, quoted commas, repeated header, short and blank lines
    texts = [
        "﻿年龄,性别,notes,age\r\n61,男,\"cough, fever\",62\r\n\r\n70,Female\r\n",
        "heart_rate,收缩压,C反应蛋白\n88,N/A,3.5\n90,120,-\n",
        "study_patient_code,sex\n",
    ]
    contents = [texts[0].encode("utf-8"), texts[1].encode("gbk"), texts[2].encode("utf-8")]
    got = sorted(tuple(r) for r in up.cells_long(up.parse_uploads(_files(spark, contents))).collect())
    expected = []
    for fid, raw in enumerate(contents, 1):
        try:
            text = raw.decode("utf-8").lstrip("﻿")
        except UnicodeDecodeError:
            text = raw.decode("gbk")
        lines = [line for line in text.replace("\r\n", "\n").split("\n") if line]
        names, seen = [], {}
        for h in next(csv.reader([lines[0]])):
            n = up.HEADER_ALIASES.get(h, h)
            seen[n] = seen.get(n, 0) + 1
            names.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
        for i, line in enumerate(lines[1:], 1):
            fields = next(csv.reader([line]))
            for j, n in enumerate(names):
                v = fields[j] if j < len(fields) else None
                expected.append((fid, i, n, None if v in ("", *up.MISSING_TOKENS) else v))
    assert got == sorted(expected)
    report = {r.file_id: r for r in up.file_report(_files(spark, contents)).collect()}
    assert report[2].encoding == "gbk" and report[3].is_empty and report[1].n_data_lines == 2


def test_upload_normalisation(spark):
    # made-up upload rows
    text = "sex,admission_type,diabetes,heart_rate,systolic_bp,lactate\n男,急诊入院,是,100,0,1d\n F ,择期, 0.6 ,80,100,2\n"
    rows = up.normalized_inputs(up.parse_uploads(_files(spark, [text.encode()]))).orderBy("line_number").collect()
    assert (rows[0].sex, rows[0].admission_type, rows[0].diabetes, rows[0].lactate, rows[0].shock_index) == \
        ("male", "emergency", 1, None, 0.0)
    assert (rows[1].sex, rows[1].admission_type, rows[1].diabetes, rows[1].shock_index) == \
        ("female", "elective", 1, 0.8)
    assert rows[0].hypertension is None


def _request(rid, payload, model=None):
    return (rid, dt.datetime(2025, 1, 1), "/predict/single", model, payload)


REQUEST_FIELDS = ["age", "sex", "bmi", "admission_type", "hypertension", "diabetes", "coronary_disease",
                  "chronic_kidney_disease", "infection_suspected", "trauma_suspected", "heart_rate",
                  "systolic_bp", "diastolic_bp", "respiratory_rate", "oxygen_saturation", "temperature_c",
                  "hemoglobin", "white_blood_cell", "platelet", "creatinine", "lactate", "c_reactive_protein"]
# two made-up patients that satisfy every request rule
RECORD_A = [65, "Male", 24.0, "Emergency", 1, 0, 0, 0, 1, 0, 105, 105, 65, 24, 93, 38.0, 11.0, 13.0, 180, 120, 3.0, 80]
RECORD_B = [52, "Female", 22.5, "Elective", 0, 0, 0, 0, 0, 0, 82, 128, 78, 18, 98, 36.7, 13.2, 7.2, 230, 70, 1.2, 5]


def test_request_records_validation(spark):
    a, b = dict(zip(REQUEST_FIELDS, RECORD_A)), dict(zip(REQUEST_FIELDS, RECORD_B))
    bad = dict(a, age="65", diabetes=2)
    reqs = [_request(1, json.dumps(a)), _request(2, "  " + json.dumps({"patients": [b, bad]}) + " "),
            _request(3, json.dumps(a)[:-5]), _request(4, json.dumps(a), "xgboost"),
            _request(5, json.dumps(dict(a, model_key="deep_mlp")))]
    df = spark.createDataFrame(reqs, "request_id long, received_at timestamp, endpoint string, "
                                     "model_key string, payload string")
    out = {(r.request_id, r.record_index): r for r in rq.validated(rq.request_records(df)).collect()}
    assert out[(1, 0)].status == "ok" and out[(2, 0)].status == "ok"
    assert out[(2, 1)].status == "invalid" and out[(2, 1)].violations == ["age", "diabetes"]
    assert out[(3, 0)].status == "invalid_json"
    assert out[(4, 0)].status == "unknown_model"
    assert out[(5, 0)].status == "model_unavailable"
    inputs = {r.request_id: r for r in rq.model_inputs(rq.validated(rq.request_records(df)),
                                                       ["request_id", "record_index"]).collect()}
    assert inputs[1].shock_index == pytest.approx(1.0)
    assert inputs[1].hemoglobin == pytest.approx(110.0)


def test_request_batches_expand_to_every_record(spark):
    a, b = dict(zip(REQUEST_FIELDS, RECORD_A)), dict(zip(REQUEST_FIELDS, RECORD_B))
    # made-up batches: a large one, an empty one, one holding a JSON null, and a single record
    big = [dict(a, age=20 + i % 70) if i % 2 else b for i in range(2500)]
    reqs = [_request(1, json.dumps({"patients": big})), _request(2, json.dumps({"patients": []})),
            _request(3, json.dumps({"patients": [None, a]})), _request(4, json.dumps(b))]
    df = spark.createDataFrame(reqs, "request_id long, received_at timestamp, endpoint string, "
                                     "model_key string, payload string")
    out = rq.validated(rq.request_records(df)).collect()
    got = sorted((r.request_id, r.record_index) for r in out)
    assert got == [(1, i) for i in range(2500)] + [(3, 0), (3, 1), (4, 0)]
    status = {(r.request_id, r.record_index): r.status for r in out}
    assert all(status[(1, i)] == "ok" for i in range(2500))
    assert status[(3, 0)] == "invalid" and status[(3, 1)] == "ok" and status[(4, 0)] == "ok"


def test_request_stream_equals_batch_and_survives_restart(spark, sf_small):
    folder = run_folder(spark, "stream-test")
    first = {(r.model_key, r.risk_level): r.n_records
             for r in stream_jobs.request_stream_scoring(spark, sf_small, folder).collect()}
    batch = rq_jobs.request_scoring_job(spark, sf_small).where("status = 'ok'")
    expected = {(r.model_key, r.risk_level): r[2] for r in batch.groupBy("model_key", "risk_level").count().collect()}
    assert {k: v for k, v in first.items() if v} == expected
    again = {(r.model_key, r.risk_level): r.n_records
             for r in stream_jobs.request_stream_scoring(spark, sf_small, folder).collect()}
    assert again == first


@pytest.mark.parametrize("query, table", [
    (stream_jobs.prediction_log_stream_counts, "prediction_log"),
    (stream_jobs.network_stream_scoring, "cohort"),
    (stream_jobs.request_stream_scoring, "score_requests"),
])
def test_small_files_share_a_micro_batch(spark, sf_small, tmp_path, query, table):
    data = tmp_path / "data"
    data.mkdir()
    for name in os.listdir(sf_small):
        if name != f"{table}.parquet":
            (data / name).symlink_to(os.path.join(sf_small, name))
    spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(4).write.parquet(f"{data}/{table}.parquet")

    def rounded(found):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in found.collect())

    assert rounded(query(spark, str(data), f"{tmp_path}/run")) == rounded(query(spark, sf_small))
    stages = list(tmp_path.glob("run/checkpoints/*/commits"))
    assert stages and all(len(list(stage.glob("[0-9]*"))) == 1 for stage in stages)


def test_log_stream_equals_batch(spark, sf_small):
    streamed = sorted(tuple(r) for r in stream_jobs.prediction_log_stream_counts(spark, sf_small).collect())
    log = spark.read.parquet(os.path.join(sf_small, "prediction_log.parquet"))
    batch = sorted(tuple(r) for r in stream_jobs.daily_log_counts(log).collect())
    assert len(streamed) == len(batch)
    for s, b in zip(streamed, batch):
        assert s[:4] == b[:4] and (s[4] == pytest.approx(b[4]) if b[4] is not None else s[4] is None)


def test_only_committed_batches_are_read(spark, tmp_path):
    table = GrowingTable(spark, f"{tmp_path}/t", "id bigint, x string", "id")
    table.start()
    assert table.read().count() == table.last_id() == 0
    table.append(spark.createDataFrame([(1, "a"), (7, "b")], table.schema), "one")
    spark.createDataFrame([(9, "lost")], table.schema).write.parquet(f"{tmp_path}/t/batches/interrupted")
    assert (table.read().count(), table.last_id()) == (2, 7)
    assert table.append(spark.createDataFrame([(8, "c")], table.schema), "one").count() == 2
    assert table.append(spark.createDataFrame([(8, "c")], table.schema), "two").collect() == [(8, "c")]
    assert (table.read().count(), table.last_id(), table.n_rows()) == (3, 8, 3)


def test_payloads_and_files_are_parsed_once(spark):
    a = dict(zip(REQUEST_FIELDS, RECORD_A))
    df = spark.createDataFrame([_request(1, json.dumps({"patients": [a, a]}))],
                               "request_id long, received_at timestamp, endpoint string, "
                               "model_key string, payload string")
    plan = rq.request_records(df)._jdf.queryExecution().executedPlan().toString()
    # one parse per payload, below the explode, and no filter that parses again
    assert plan.count("parseJson(") == 1
    files = _files(spark, ["age,sex\n61,male\n".encode("utf-8")])
    plan = up.parse_uploads(files)._jdf.queryExecution().executedPlan().toString()
    # the UTF-8 and GBK branches of one decoding projection, nothing more
    assert plan.count("StringDecode.decode(") == 1 and plan.count("ArrowEvalPython") == 1
    # lines are split into cells once, after the shuffle that spreads them
    plan = up.cells_long(up.parse_uploads(files))._jdf.queryExecution().executedPlan().toString()
    assert "size(map_from_arrays" not in plan


def test_responses_explain_every_scored_record(spark, sf_small):
    found = {r.request_id: r for r in rq_jobs.request_responses(spark, sf_small).collect()}
    expected = {}
    for r in rq_jobs.request_scoring_job(spark, sf_small).collect():
        expected.setdefault(r.request_id, []).append(r)
    requests = {r.request_id for r in spark.read.parquet(f"{sf_small}/score_requests.parquet").collect()}
    assert set(found) == requests
    for request_id, response in found.items():
        records = json.loads(response.response)["records"]
        results = sorted(expected.get(request_id, []), key=lambda r: r.record_index)
        assert response.n_records == len(results) == len(records)
        for band in ("high", "medium", "low"):
            assert response[f"{band}_risk_count"] == sum(r.risk_level == band for r in results)
        for record, result in zip(records, results):
            assert (record["record_index"], record["status"], record.get("model_key")) == (result.record_index, result.status, result.model_key)
            assert record.get("probability") == pytest.approx(result.predicted_probability)
            sizes = [abs(x["contribution"]) for x in record["explanation"]]
            assert len(sizes) == (10 if result.status == "ok" else 0) and sizes == sorted(sizes, reverse=True)
            assert all(x["direction"] == ("increase_risk" if x["contribution"] > 0 else "decrease_risk") for x in record["explanation"])


def test_upload_quality_and_conformed_rows(spark):
    contents = {1: b"age,BMI,note\r\n 60 ,NA,true\n200,1e1,FALSE\n\n61,30,true\n", 2: "\ufeff年龄,age\n".encode(), 3: b"", 4: "年龄\n男\n".encode("gbk"),
                5: b"age\n\xff\xff\n"}
    uploads = spark.createDataFrame([(k, f"{k}.csv", None, bytearray(c)) for k, c in contents.items()],
                                    "file_id long, file_name string, encoding_hint string, content binary")
    report = {r.file_id: tuple(r)[2:] for r in up.file_report(uploads).collect()}
    assert report == {1: ("utf-8", 3, False, True), 2: ("utf-8-sig", 0, True, True), 3: ("utf-8", 0, True, True),
                      4: ("gbk", 1, False, True), 5: ("gbk", 1, False, False)}
    quality = {(r.file_id, r.column_name): tuple(r)[3:] for r in up.column_quality(uploads).collect()}
    assert quality[1, "age"] == (3, 0, 3, "bigint", 3, 60.0, 200.0, 107.0, 1)
    assert quality[1, "bmi"] == (3, 1, 2, "double", 2, 10.0, 30.0, 20.0, 0)
    assert quality[1, "note"] == (3, 0, 2, "boolean", 0, None, None, None, None)
    assert quality[2, "age_2"] == (0, 0, 0, "empty", 0, None, None, None, None)
    rows = up.conformed_rows(up.parse_uploads(uploads), ["lactate", "bmi", "age"]).where("file_id = 1").orderBy("line_number").collect()
    assert [tuple(r) for r in rows] == [(1, 1, None, None, " 60 "), (1, 2, None, "1e1", "200"), (1, 3, None, "30", "61")]
