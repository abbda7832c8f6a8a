"""Quality classifier: a factorisation machine over whole texts.

Features are hashed words, buckets of structure statistics (share of capitals,
symbols, repeated words and so on) and the text's size.  A factorisation machine
adds to the linear part one low-rank weight for each pair of features; the sum over
all pairs takes linear time, since it is half of (sum of factors) squared minus
the sum of squared factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.language import held_out
from riskspark.llm.words import hash_words, slices
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

WORD_BITS = 15
RANK = 8
#: The model is fitted on at most this many labelled rows, chosen by a hash of their id.
SAMPLE_ROWS = 8000
#: Passes over the sample; a small one is passed over until the model has had LEAST_STEPS updates.
EPOCHS = 12
LEAST_STEPS = 600
BATCH = 64
THRESHOLD = 0.3

_CLASSES = {name: np.array([test(chr(b)) if b < 128 else name == "letter" for b in range(256)])
            for name, test in {"upper": str.isupper, "letter": str.isalpha, "digit": str.isdigit,
                               "space": str.isspace, "mark": lambda c: c in ".,;:'\"!?-()",
                               "symbol": lambda c: c.isprintable() and not c.isalnum()
                               and c not in " .,;:'\"!?-()"}.items()}
STATISTICS = [*_CLASSES, "bang", "word_length", "distinct", "commonest", "stutter", "size"]
BINS = 24
N_FEATURES = (1 << WORD_BITS) + len(STATISTICS) * BINS


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of all non-zero features, by text."""
    words, counts = hash_words(texts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    keys = (text_of.astype(np.uint64) << np.uint64(WORD_BITS)) | (words >> np.uint64(64 - WORD_BITS))
    keys, times = np.unique(keys, return_counts=True)
    row, feature = (keys >> np.uint64(WORD_BITS)).astype(np.int64), (keys & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(row, value**2, len(texts)))
    value = value / norm[row]

    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(p) for p in parts])
    seen = np.array([np.bincount(np.frombuffer(p, np.uint8), minlength=256) for p in parts])
    shares = {name: seen @ of / np.maximum(sizes, 1) for name, of in _CLASSES.items()}
    distinct = np.bincount(row, minlength=len(texts))
    top = np.zeros(len(texts))
    np.maximum.at(top, row, times)
    n = np.maximum(counts, 1)
    again = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    stutters = np.bincount(text_of[1:][again], minlength=len(texts))
    shares |= {"bang": seen[:, ord("!")] / n, "word_length": sizes / n / 20, "distinct": distinct / n,
               "commonest": top / n, "stutter": stutters / n, "size": np.log1p(sizes) / 14}
    levels = np.stack([np.minimum(np.sqrt(np.minimum(shares[s], 1)) * BINS, BINS - 1).astype(int) for s in STATISTICS], 1)
    extra = (1 << WORD_BITS) + np.arange(len(STATISTICS)) * BINS + levels
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), len(STATISTICS))])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([feature, extra.ravel()])[order],
            np.concatenate([value, np.full(extra.size, 0.5)])[order])


def machine_scores(weights: np.ndarray, bias: float, rows: np.ndarray, features: np.ndarray, values: np.ndarray,
                   n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of n texts, and the factor sums that the gradient needs.

    ``weights`` holds the linear weight and the factors of each feature.  Every
    text has features, so each row number occurs.
    """
    scaled = weights[features] * values[:, None]
    starts = np.searchsorted(rows, np.arange(n))
    sums = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat(scaled[:, 1:] ** 2, starts, axis=0)
    return bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums


def fit_machine(texts: list[str], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias by logistic loss, with Adagrad over shuffled batches."""
    rng = np.random.default_rng(seed)
    data = [text_features(texts[part]) for part in slices([len(t) for t in texts])]
    bounds = [p.start for p in slices([len(t) for t in texts])]
    rows = np.concatenate([r + b for (r, _, _), b in zip(data, bounds)])
    features, values = (np.concatenate([d[k] for d in data]) for k in (1, 2))
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    weights = np.concatenate([np.zeros((N_FEATURES, 1)), rng.normal(0, 0.02, (N_FEATURES, RANK))], axis=1)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias, past = float(np.log(rate / (1 - rate))), np.full_like(weights, 1e-2)
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(texts))):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin:begin + BATCH]
            at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), starts[chosen + 1] - starts[chosen])
            x, f = values[at], features[at]
            odds, sums = machine_scores(weights, bias, row, f, x, len(chosen))
            error = (1 / (1 + np.exp(-odds)) - labels[chosen])[row] * x
            pull = np.concatenate([error[:, None], error[:, None] * (sums[row, 1:] - weights[f, 1:] * x[:, None])], axis=1)
            used, where = np.unique(f, return_inverse=True)
            gradient = np.stack([np.bincount(where, pull[:, k], len(used)) for k in range(1 + RANK)], axis=1) / len(chosen)
            gradient += 1e-5 * weights[used]
            past[used] += gradient**2
            weights[used] -= 0.1 * gradient / np.sqrt(past[used])
    return weights.astype(np.float32), bias


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).to_pandas() if (batches := list(batches)) else pd.DataFrame()
    if len(table):
        table = table.sort_values(["doc_id", "text"])  # the same model, however the rows arrive
        weights, bias = fit_machine(table["text"].tolist(), table["label"].to_numpy(float))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, label_col: str = "quality",
                      sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Fit on up to ``sample_rows`` labelled documents (``doc_id``, ``label_col``).

    The sample is drawn from the labels by a hash of the id, so it is small enough
    to broadcast, and only its documents leave the scan.  NULL labels and texts
    don't count; without any row left, the model scores everything 0.5.
    """
    ship_package(documents.sparkSession)
    known = labels.select("doc_id", F.col(label_col).cast("double").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    sample = documents.select("doc_id", "text").dropna().join(F.broadcast(known), "doc_id")
    found = sample.repartition(1).mapInArrow(_fit, "weights binary, bias double").collect()
    if not found:
        return np.zeros((N_FEATURES, 1 + RANK), np.float32), 0.0
    return np.frombuffer(found[0]["weights"], np.float32).reshape(N_FEATURES, -1), found[0]["bias"]


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text",
                  score_out: str = "score") -> DataFrame:
    """Add the probability that a text has label 1; NULL counts as an empty text."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for batch in batches:
            texts = batch.fillna("").tolist()
            odds = [machine_scores(weights, bias, *text_features(texts[part]), part.stop - part.start)[0]
                    for part in slices([len(t) for t in texts])]
            yield pd.Series(1 / (1 + np.exp(-np.concatenate(odds or [np.zeros(0)]))))

    return documents.withColumn(score_out, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
