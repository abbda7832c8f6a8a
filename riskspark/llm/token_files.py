"""Token ids on disk, compressed by a grammar with random access.

Documents are written in ascending order of their id.  Each shard holds the ids of
some documents; frequent pairs of ids are replaced by new symbols, again and again
(Re-Pair), and the shard stores its rules with the length that each symbol expands
to.  No symbol crosses the end of a document, so a document is decoded alone from
its own range of symbols.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.tokens import encoder, tokenizer_path
from riskspark.llm.words import slices
from riskspark.session import run_folder, ship_package
from riskspark.sources.tables import read_table

SHARD_IDS = 1 << 20
ROUNDS = 4
RULES_PER_ROUND = 4096
LEAST_USES = 16
SLOT_BITS = 18
SCHEMA = ("partition int, shard int, start long, n_ids long, doc_ids array<long>, doc_symbols array<int>, "
          "doc_tokens array<int>, first_rule int, rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, ends of documents among them, rules, expansion lengths, first rule's symbol.

    ``ends`` marks the last id of each document.  A round replaces many pairs at
    once: those whose uses a hashed count puts on top.  Where chosen pairs overlap,
    every second one of the run is replaced.
    """
    symbols, ends = ids.astype(np.uint32), ends.copy()
    first = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
        uses = np.bincount(slots, minlength=1 << SLOT_BITS)
        chosen = np.argpartition(uses, -RULES_PER_ROUND)[-RULES_PER_ROUND:]
        chosen = chosen[uses[chosen] >= LEAST_USES]
        holder = np.zeros(1 << SLOT_BITS, np.uint64)
        holder[slots] = pairs
        is_chosen = np.zeros(1 << SLOT_BITS, bool)
        is_chosen[chosen] = True
        at = np.flatnonzero(is_chosen[slots] & ~ends[:-1])
        at = at[holder[slots[at]] == pairs[at]]
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - run) % 2 == 0]
        if not len(at):
            break
        used = np.flatnonzero(np.bincount(slots[at], minlength=1 << SLOT_BITS))
        number = np.zeros(1 << SLOT_BITS, np.uint32)
        number[used] = first + len(lengths) + np.arange(len(used))
        new = np.stack([holder[used] >> np.uint64(32), holder[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        sizes = np.ones(new.shape, np.uint32)
        nested = new >= first
        sizes[nested] = lengths[new[nested] - first]
        rules.append(new)
        lengths = np.concatenate([lengths, sizes.sum(axis=1, dtype=np.uint32)])
        symbols[at] = number[slots[at]]
        ends[at] = ends[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends[keep]
    return symbols, ends, np.concatenate(rules), lengths, first


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while len(symbols) and (nested := symbols >= first).any():
        wide = np.repeat(symbols, 1 + nested)
        at = (np.cumsum(1 + nested) - 2)[nested]
        wide[at], wide[at + 1] = rules[symbols[nested] - first].T
        symbols = wide
    return symbols


def planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones; high bytes compress to nothing."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def shard_row(partition: int, shard: int, start: int, docs: list[tuple[int | None, bytes]]) -> dict:
    ids = np.frombuffer(b"".join(d for _, d in docs), "<u4")
    tokens = np.array([len(d) // 4 for _, d in docs])
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum(tokens) - 1] = True
    symbols, ends, rules, lengths, first = compress(ids, ends)
    return {"partition": partition, "shard": shard, "start": start, "n_ids": len(ids), "doc_ids": [i for i, _ in docs],
            "doc_symbols": (np.flatnonzero(ends) + 1).tolist(), "doc_tokens": tokens.tolist(), "first_rule": first,
            "rules": planes(rules.ravel()), "lengths": planes(lengths), "symbols": planes(symbols)}


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the shards to ``folder``.

    NULL counts as an empty text; a NULL id comes before all others and repeated
    ids stay next to each other.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        partition, shard, start, size = TaskContext.get().partitionId(), 0, 0, 0
        docs: list[tuple[int | None, bytes]] = []
        schema = pa.schema([("partition", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())),
                            ("doc_tokens", pa.list_(pa.int32())), ("first_rule", pa.int32()), ("rules", pa.binary()),
                            ("lengths", pa.binary()), ("symbols", pa.binary())])
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for part in slices([len(t) for t in texts]):
                for key, ids in zip(keys[part], words.encode(texts[part])):
                    docs.append((key, ids + end))
                    size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([shard_row(partition, shard, start, docs)], schema)
                    shard, start, size, docs = shard + 1, start + size, 0, []
        if docs:
            yield pa.RecordBatch.from_pylist([shard_row(partition, shard, start, docs)], schema)

    ordered = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
                               ).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.parquet(folder)


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's place and ids, from the symbols of its own range."""
    for batch in batches:
        for row in batch.to_pylist():
            rules, symbols = from_planes(row["rules"]).reshape(-1, 2), from_planes(row["symbols"])
            out, begin, start = [], 0, row["start"]
            for doc_id, upto, tokens in zip(row["doc_ids"], row["doc_symbols"], row["doc_tokens"]):
                ids = expand(symbols[begin:upto], rules, row["first_rule"]).astype("<u4").tobytes()
                out.append((row["partition"], doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
                begin, start = upto, start + tokens
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["partition", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of each document in the files.

    ``start`` counts the ids of all documents before it.  The files hold starts
    within their partition; sums over the partitions, one row each, give the rest.
    """
    ship_package(spark)
    shards = spark.read.parquet(folder)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.groupBy("partition").agg(F.sum("n_ids").alias("ids")).select(
        "partition", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    rows = shards.mapInArrow(decode, "partition int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(F.broadcast(offsets), "partition").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read each one's place and checksum back."""
    folder = run_folder(spark, "token-files") + "/shards"
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder).drop("ids")
