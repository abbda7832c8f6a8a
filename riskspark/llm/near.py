"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a document arrives in a Poisson process whose rate is the
shingle's count; an arrival takes a random register if it is the earliest there.  A
shingle stops once it comes later than all registers hold.  Two documents agree in
a register with the probability Jaccard similarity of their counts.  Bands of
registers make buckets.  In a bucket each document is compared with one centre, and
then only with documents that are still in another component.  Comparison computes
the similarity exactly from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.words import hash_words, mix, shingles, slices
from riskspark.session import run_folder, ship_package
from riskspark.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 7
REGISTERS = BANDS * BAND_ROWS
#: Parsed texts that a task keeps while it compares pairs.
REMEMBERED_BYTES = 32 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of the distinct shingles of each text, by text."""
    found, counts = shingles(*hash_words(texts), SHINGLE_WORDS)
    text_of = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((found, text_of))
    found, text_of = found[order], text_of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.flatnonzero(new)
    return text_of[at], found[at], np.diff(at, append=len(found))


def digests(text_of: np.ndarray, found: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """128 bits per text that name its weighted shingles; 0 for a text without words."""
    out = np.zeros((n, 2), np.uint64)
    if len(found):
        starts = np.flatnonzero(np.diff(text_of, prepend=-1))
        for k in range(2):
            out[text_of[starts], k] = np.add.reduceat(mix(found + np.uint64(k)) * weights.astype(np.uint64), starts)
    return out


def signatures(text_of: np.ndarray, found: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The shingle in each register of each text.

    Times are sums in fixed point, so they don't depend on what else is in the batch.
    """
    first = np.full(n * REGISTERS, np.inf)
    holder = np.zeros(n * REGISTERS, np.uint64)
    burst = np.clip(2 * REGISTERS // np.maximum(np.bincount(text_of, minlength=n), 1), 1, 256)
    active, clock, step = np.arange(len(found)), np.zeros(len(found), np.uint64), np.zeros(len(found), np.int64)
    while len(active):
        times = burst[text_of[active]]
        last = np.cumsum(times) - 1
        rep = np.repeat(np.arange(len(active)), times)
        k = np.arange(len(rep)) - (last - times + 1)[rep]
        element = found[active][rep]
        random = mix(element + (step[active][rep] + k + 1).astype(np.uint64) * _STEP)
        waits = (-np.log(((random >> np.uint64(12)) + 0.5) / (1 << 52)) * (1 << 32)).astype(np.uint64)
        total = np.cumsum(waits)
        base = total[last - times + 1] - waits[last - times + 1] - clock[active]
        arrival = total - base[rep]
        when = arrival.astype(float) / weights[active][rep]
        cell = text_of[active][rep] * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        early = np.flatnonzero(when < first[cell])
        np.minimum.at(first, cell[early], when[early])
        won = early[when[early] == first[cell[early]]]
        holder[cell[won]] = element[won]
        clock[active], step[active] = arrival[last], step[active] + times
        latest = first.reshape(n, REGISTERS).max(axis=1)
        active = active[when[last] < latest[text_of[active]]]
    return holder.reshape(n, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(signature), axis=0)
    for k in range(BAND_ROWS):
        keys = mix(keys * _STEP + signature[:, k::BAND_ROWS])
    return keys


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        for part in slices([len(t) for t in texts]):
            n = part.stop - part.start
            weighted = weighted_shingles(texts[part])
            named, keys = digests(*weighted, n), band_keys(signatures(*weighted, n))
            has_words = np.isin(np.arange(n), weighted[0])
            offsets = pa.array(np.concatenate([[0], np.cumsum(has_words * BANDS)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids[part.start:part.stop], pa.array(named[:, 0].view(np.int64)), pa.array(named[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys[has_words].ravel().view(np.int64)))],
                ["doc_id", "d1", "d2", "bands"])


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two weight vectors over the same elements, in n log n steps."""
    ratio = np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0)
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    first = np.searchsorted(ratio, ratio)  # below it, y counts; from it on, x does
    above = np.cumsum(x[::-1])[::-1]
    below = np.concatenate([[0.0], np.cumsum(y)])
    both = np.flatnonzero((x > 0) & (y > 0))
    return float((1 / (above[first[both]] / x[both] + below[first[both]] / y[both])).sum())


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    if a[1].max() == b[1].max() == 1:  # without repeated shingles it is the plain Jaccard similarity
        both = np.concatenate([a[0], b[0]])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return common / (len(both) - common)
    elements, where = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[where[:len(a[0])]], y[where[len(a[0]):]] = a[1], b[1]
    return probability_jaccard(x, y)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of each pair of texts; rows of another text under the same id are left out."""
    known: dict[tuple[int, int], tuple] = {}
    size = 0

    def parsed(doc_id: int, digest: int, text: pa.StringScalar) -> tuple | None:
        nonlocal size
        if (doc_id, digest) not in known:
            text_of, found, weights = weighted_shingles([text.as_py()])
            same = int(digests(text_of, found, weights, 1)[0, 0].view(np.int64)) == digest
            if size > REMEMBERED_BYTES:
                known.clear()
                size = 0
            size += found.nbytes + weights.nbytes
            known[doc_id, digest] = (found, weights) if same else None
        return known[doc_id, digest]

    for batch in batches:
        out = []
        left_ids, right_ids, left_digests, right_digests = (batch.column(k).to_pylist() for k in range(4))
        for row, (a, b) in enumerate(zip(left_ids, right_ids)):
            left = parsed(a, left_digests[row], batch.column(4)[row])
            right = parsed(b, right_digests[row], batch.column(5)[row])
            if left and right:
                out.append((a, b, similarity(left, right)))
        columns = list(zip(*out)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.float64())], ["a", "b", "similarity"])


def compare_pairs(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """``a, b, similarity`` of distinct pairs of documents, written to ``folder``."""
    spark = pairs.sparkSession
    pairs.distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().join(nodes, F.col("id") == F.col("node"))
    documents.join(wanted.select(F.col("id").alias("doc_id"), "d1"), "doc_id").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("d1").alias("a_digest"), F.col("text").alias("a_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("d1").alias("b_digest"), F.col("text").alias("b_text"))
    pairs.join(left, "a").join(right, "b").select("a", "b", "a_digest", "b_digest", "a_text", "b_text").mapInArrow(
        compare, "a long, b long, similarity double").write.parquet(f"{folder}/compared")
    return spark.read.parquet(f"{folder}/compared")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, kept``.

    Documents whose weighted shingles are at least 0.8 similar are linked; a class
    is a connected component, named by its smallest id, whose row is kept.
    ``n_links`` counts compared links to different texts.  Copies share a class
    without being compared with each other.  A text without words, NULL included,
    is a class of its own, as is a row without an id (``class_id`` NULL).  Rows that
    repeat an id are each returned; of equal ids in a class all are kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(sketch, "doc_id long, d1 long, d2 long, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    worded = sketches.where("doc_id IS NOT NULL AND size(bands) > 0")
    worded.groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "bands")).alias("least")).select(
        F.col("least.doc_id").alias("node"), "d1", "d2", F.col("least.bands").alias("bands")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    centres = entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    entries.join(centres.select("bucket", "centre"), "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    stars = buckets.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    compared = compare_pairs(stars, rows, nodes, f"{folder}/stars")
    links = compared.where(F.col("similarity") >= SIMILARITY)

    # What a star can't show: links between members of a bucket that are still apart.
    # 1 - similarity is a metric, so distances to the centre rule most pairs out.
    labels = connected_components(links)
    placed = buckets.join(labels, "node", "left").select(
        "bucket", "node", "centre", F.coalesce("component", "node").alias("component")
    ).join(compared.select(F.col("a").alias("node"), F.col("b").alias("centre"), "similarity"), ["node", "centre"], "left"
           ).withColumn("similarity", F.coalesce("similarity", F.lit(1.0)))
    ranges = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(ranges.where("low != high").select("bucket"), "bucket").where("node != centre").select(
        "bucket", "node", "component", "similarity")
    near = F.abs(F.col("x.similarity") - F.col("y.similarity")) <= 1 - SIMILARITY + 1e-9
    rest = apart.alias("x").join(apart.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & near
                                 & (F.col("x.node") > F.col("y.node")) & (F.col("x.component") != F.col("y.component")))
    more = compare_pairs(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), rows, nodes, f"{folder}/rest")
    links = links.unionByName(more.where(F.col("similarity") >= SIMILARITY))

    labels = connected_components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = nodes.select("node", "d1", "d2").join(labels, "node", "left").join(degrees, "node", "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    alone = F.col("doc_id").isNull() | (F.size("bands") == 0)
    return sketches.select("doc_id", "d1", "d2", alone.alias("alone")).join(classes, ["d1", "d2"], "left").select(
        "doc_id", F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("alone"), 0).otherwise(F.col("n_links")).alias("n_links"),
        (F.col("alone") | (F.col("class_id") == F.col("doc_id"))).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
