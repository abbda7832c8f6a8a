"""Exact deduplication by complete content, in the manner of a Grace hash join.

Each task first folds its own rows in hash tables of bounded size, so a text that a
third of all rows share leaves a task once, not once per row.  The distinct texts
then go to buckets by hash.  A bucket that doesn't fit its table is split again by
further bits of the hash through spill files; a table compares complete texts.
Rows find their class over the number of the table entry that took them in, which
also splits large groups evenly.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import run_folder, ship_package
from riskspark.sources.tables import read_table

TABLE_BYTES = 48 << 20
FANOUT = 16


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes with each run of ASCII white space as one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return data
    words = data.split()  # bytes split at exactly space, tab, LF, VT, FF and CR
    if not words:
        return b" "
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


class ContentTable:
    """Open addressing with linear probing; entries hold complete contents."""

    def __init__(self, slots: int = 1 << 10) -> None:
        self.slots: list[int] = [-1] * slots
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0

    def add(self, content: bytes, code: int) -> int:
        """The entry of this content, a new one if no equal content was seen."""
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == code and self.contents[entry] == content:
                return entry
            at = (at + 1) & mask
        self.slots[at] = len(self.contents)
        self.hashes.append(code)
        self.contents.append(content)
        self.bytes += len(content) + 100
        if 2 * len(self.contents) > len(self.slots):
            self.grow()
        return len(self.contents) - 1

    def grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, code in enumerate(self.hashes):
            at = code & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


FOLDED = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("entry", pa.int64()), ("hash", pa.int64()),
                    ("content", pa.binary()), ("members", pa.int64()), ("least_id", pa.int64()), ("least_row", pa.int64())])


def _order(doc_id: int | None, row: int) -> tuple:
    return doc_id is None, doc_id or 0, row


def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its table entry; the first of an entry carries the content."""
    row = TaskContext.get().partitionId() << 33
    table, rows = ContentTable(), []

    def flush() -> Iterator[pa.RecordBatch]:
        first: dict[int, dict] = {}
        for doc_id, number, entry in rows:
            if (lead := first.get(entry)) is None:
                lead = first[entry] = {"row": number, "members": 0, "least": (True, 0, 1 << 62)}
            lead["members"] += 1
            lead["least"] = min(lead["least"], _order(doc_id, number))
        out: list[dict] = []
        size = 0
        for doc_id, number, entry in rows:
            lead = first[entry]
            out.append({"doc_id": doc_id, "row": number, "entry": lead["row"]})
            if lead["row"] == number:
                code, (absent, least, least_row) = table.hashes[entry], lead["least"]
                out[-1] |= {"hash": code - (1 << 63), "content": table.contents[entry], "members": lead["members"],
                            "least_id": None if absent else least, "least_row": least_row}
                size += len(table.contents[entry])
            if size > 4 << 20 or len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, FOLDED)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, FOLDED)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            content = normalise(text.as_py())
            rows.append((doc_id, row, table.add(content, xxhash.xxh3_64_intdigest(content))))
            row += 1
            if table.bytes > TABLE_BYTES or len(rows) >= 500_000:
                yield from flush()
                table, rows = ContentTable(), []
    yield from flush()


CLASSES = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64()),
                     ("text_sha256", pa.string())])


def match_bucket(records: Iterator[tuple], depth: int = 0) -> Iterator[pa.RecordBatch]:
    """Classes of equal contents among (entry, hash, content, members, least_id, least_row).

    Once the table is full, records of contents that it doesn't hold go to spill
    files by the next bits of their hash, and each file is a bucket of its own.
    """
    table, groups, spills = ContentTable(), [], []
    held: frozenset | None = None  # hashes in the table, once it is full
    for record in records:
        entry, code, content, members, least_id, least_row = record
        code += 1 << 63
        if held is not None and code not in held:
            spills = spills or [tempfile.TemporaryFile() for _ in range(FANOUT)]
            pickle.dump(record, spills[(code >> (4 * depth)) % FANOUT], protocol=5)
            continue
        at = table.add(content, code)
        if at == len(groups):
            groups.append([[], 0, (True, 0, 1 << 62)])
            if held is None and table.bytes > TABLE_BYTES and depth < 15:
                held = frozenset(table.hashes)
        group = groups[at]
        group[0].append(entry)
        group[1] += members
        group[2] = min(group[2], _order(least_id, least_row))
    for content, (entries, members, (absent, least, least_row)) in zip(table.contents, groups):
        n = len(entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.int64()), pa.array([None if absent else least] * n, pa.int64()),
             pa.array([least_row] * n, pa.int64()), pa.array([members] * n, pa.int64()),
             pa.array([hashlib.sha256(content).hexdigest()] * n)], schema=CLASSES)
    del table, groups
    for spill in spills:
        spill.seek(0)
        yield from match_bucket(_unpickled(spill), depth + 1)
        spill.close()


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def match_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (tuple(v.as_py() for v in row) for b in batches for row in zip(*b.columns))
    waiting: list[pa.RecordBatch] = []
    for batch in match_bucket(records):
        waiting.append(batch)
        if len(waiting) >= 2000:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are, after each run of ASCII white space
    became one space; NULL is an empty text.  The smallest id of a group stays, a
    NULL id after all others; of repeated ids one row stays.  Other columns play no part.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "exact-duplicates")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(fold_rows, "doc_id long, row long, entry long, hash long, content binary, members long, "
                               "least_id long, least_row long").write.parquet(f"{folder}/rows")
    folded = spark.read.parquet(f"{folder}/rows")
    distinct = folded.where("hash IS NOT NULL").select("entry", "hash", "content", "members", "least_id", "least_row")
    classes = distinct.repartition("hash").mapInArrow(
        match_contents, "entry long, keep_id long, keep_row long, group_size long, text_sha256 string")
    return folded.select("doc_id", "row", "entry").join(classes, "entry").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one, and which row of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
