"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over every training row; each task sums
its own counts before anything moves.  The matrix of log probabilities has a
fixed number of rows and one column per language; it is broadcast, and whole
texts are scored in NumPy by gathering and summing its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.vectors import PART_LENGTH, SCHEMA, sum_vectors, vector_parts
from riskspark.llm.words import slices
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

BUCKET_BITS = 16
SIZES = (1, 2, 3)
MAX_LANGUAGES = 500
CHUNK_CHARS = 1 << 18
UNDETERMINED = "und"
_FACTORS = (2654435761, 2246822519, 3266489917)


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n: buckets of the n-grams at every character, and where each text starts and ends."""
    gap = "\0" * (max(SIZES) - 1)  # n-grams at the end of a text don't reach into the next
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(gap.join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in lowered])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        shifted = codes[n - 1:] if n > 1 else codes
        value = value[:len(shifted)] + shifted * np.uint32(_FACTORS[n - 1])
        if n in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(n)
            yield mixed >> np.uint32(32 - BUCKET_BITS), starts, starts + lengths


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of n-gram counts per language over one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = totals.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            for part in slices([len(t) for t in texts], CHUNK_CHARS):
                for buckets, starts, ends in ngram_buckets(texts[part]):
                    inside = np.zeros(len(buckets) + 1, np.int8)
                    np.add.at(inside, np.minimum(starts, len(buckets)), 1)
                    np.add.at(inside, np.minimum(ends, len(buckets)), -1)
                    total += np.bincount(buckets[np.cumsum(inside[:-1], dtype=np.int8) > 0],
                                         minlength=1 << BUCKET_BITS)
    for language, total in totals.items():
        yield vector_parts(language, total)


def fit_language_model(rows: DataFrame, text_col: str = "text", lang_col: str = "lang"
                       ) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix log P(n-gram bucket | language), from all rows with both columns.

    Without such rows there are no languages.  At most MAX_LANGUAGES are learned;
    more are refused, since the matrix is broadcast.
    """
    ship_package(rows.sparkSession)
    kept = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = sum_vectors(kept.mapInArrow(count_ngrams, SCHEMA), MAX_LANGUAGES * (1 << BUCKET_BITS) // PART_LENGTH)
    languages = sorted(sums)
    if not languages:
        return [], np.zeros((1 << BUCKET_BITS, 0), np.float32)
    smoothed = np.stack([sums[language] for language in languages]) + 0.5
    matrix = np.log(smoothed) - np.log(smoothed.sum(axis=1, keepdims=True))
    return languages, np.ascontiguousarray(matrix.T.astype(np.float32))


def log_likelihoods(texts: list[str], matrix: np.ndarray) -> np.ndarray:
    """Sum of the log probabilities of each text's n-grams, per language."""
    out = np.zeros((len(texts), matrix.shape[1]))
    for part in slices([len(t) for t in texts], CHUNK_CHARS):
        for buckets, starts, ends in ngram_buckets(texts[part]):
            bounds = np.minimum(np.stack([starts, ends], axis=1).ravel(), len(buckets))
            filled = ends > starts
            for k in range(matrix.shape[1]):
                logs = np.append(matrix[:, k][buckets], np.float32(0))
                sums = np.add.reduceat(logs, bounds, dtype=np.float64)[::2]
                out[part, k] += np.where(filled, sums, 0)
    return out


def predict_language(rows: DataFrame, languages: list[str], matrix: np.ndarray, text_col: str = "text",
                     lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the most likely language and its posterior probability.

    Texts that are NULL or hold no letter, and all texts when no language was
    learned, are ``und`` with score 0.  Equal likelihoods give the first language
    in alphabetical order.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(np.asfortranarray(matrix))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            logs = log_likelihoods(texts.fillna("").tolist(), shared.value)
            best = logs.argmax(axis=1)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            yield pd.DataFrame({"lang": np.array(languages, object)[best], "score": 1 / odds.sum(axis=1)})

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    found = predict(F.col(text_col)) if languages else F.lit(None).cast("struct<lang:string,score:double>")
    marked = rows.withColumn("__language", found)
    return marked.withColumns({
        lang_out: F.when(has_letter, F.col("__language.lang")).otherwise(UNDETERMINED),
        score_out: F.when(has_letter, F.col("__language.score")).otherwise(0.0)}).drop("__language")


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the rows outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages, matrix = fit_language_model(documents.where(~held_out()))
    return predict_language(documents.select("doc_id", "text", held_out().alias("held_out")), languages, matrix
                            ).select("doc_id", "held_out", "lang_pred", "score")
