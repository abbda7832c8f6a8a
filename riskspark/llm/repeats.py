"""Passages that repeat across documents, to the byte.

A passage is found where it has an anchor: of the short grams inside each 50-byte
window, the one with the smallest hash.  Equal windows have equal anchors, and as a
window reaches at least 17 bytes beyond its anchor on one side, they also agree in the
anchor's surroundings there.  So windows are compared only under anchors that several
documents hold with equal surroundings.  There, the strings
around an anchor are sorted column by column from the right: each round puts one more
symbol in front of every string, merges the order by that symbol and updates the
common prefixes between neighbours, as a collection's Burrows-Wheeler transform is
built.  Neighbours that share 50 symbols hold the same window.

Documents lie in blocks.  A block hands on each distinct string once, so a passage
that a third of all documents hold makes one entry per block.  Of equal texts only the
first takes part; the others are known to repeat it whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.words import _BYTE_CODES, mix, powers
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

WINDOW = 50
GRAM = 16
BEFORE = WINDOW - GRAM  # an anchor lies at most so far behind the start of its window
WIDTH = BEFORE + WINDOW
REACH = BEFORE // 2  # each window holds so many bytes before or after its anchor
SEGMENT = 1 << 18
NO_ID = (1 << 63) - 1  # a missing id is larger than all others
_PLACE = np.uint64((1 << 24) - 1)


def anchors(parts: list[tuple[int, int, bytes]]) -> dict[str, np.ndarray]:
    """Anchors of the segments (document, offset, bytes), each with the window starts
    it serves (``low`` to ``high``), a hash of the bytes under those windows, and hashes of
    the anchor with the bytes before (``left``) and after it (``right``).  Where no window
    holds all bytes of one side, the other side's hash stands for both."""
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    sizes = np.array([len(p[2]) for p in parts])
    begins = np.cumsum(sizes) - sizes
    up, down = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=prefix[1:])
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * down[:len(prefix) - GRAM])
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= BEFORE + 1:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = BEFORE + 1 - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begins] += 1
    edge[begins + sizes - WINDOW + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edge[:len(least)], dtype=np.int8))
    least = least[starts]
    new = np.flatnonzero((np.diff(least, prepend=least[:1] + np.uint64(1)) != 0) | (np.diff(starts, prepend=-2) != 1))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    at = (least[new] & _PLACE).astype(np.int64)
    part = np.searchsorted(begins, low, side="right") - 1
    shift = np.array([p[1] for p in parts]) - begins
    wide = GRAM + REACH
    begin, end = np.maximum(at - REACH, 0), np.minimum(at + wide, len(data))
    left = mix((prefix[at + GRAM] - prefix[begin]) * down[begin])
    right = ~mix((prefix[end] - prefix[at]) * down[at])
    on_left, on_right = at - low >= REACH, high + WINDOW - at >= wide
    # Anchors have small hashes; mixed again, they spread over all buckets.
    return {"hash": mix(grams[at]), "doc": np.array([p[0] for p in parts])[part], "at": at + shift[part],
            "low": low + shift[part], "high": high + shift[part],
            "left": np.where(on_left, left, right), "right": np.where(on_right, right, left),
            "content": mix((prefix[high + WINDOW] - prefix[low]) * down[low])}


def block_anchors(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Anchors of all texts; long ones go through in overlapping segments."""
    found, parts, size = [], [], 0
    for doc, text in enumerate(texts):
        for offset in range(0, len(text) - WINDOW + 1, SEGMENT):
            parts.append((doc, offset, text[offset:offset + SEGMENT + WINDOW - 1]))
            size += len(parts[-1][2])
            if size >= SEGMENT:
                found.append(anchors(parts))
                parts, size = [], 0
    if parts:
        found.append(anchors(parts))
    hashes, numbers = ("hash", "content", "left", "right"), ("doc", "at", "low", "high")
    return {k: np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.uint64 if k in hashes else np.int64)
            for k in hashes + numbers}


def short(hashes: np.ndarray) -> np.ndarray:
    """The half of each hash that doesn't choose its bucket: enough to tell which strings may go on."""
    return hashes.astype(np.uint32)


def held_twice(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For distinct strings: whether another one has an equal hash on the same side."""
    keys, string = np.concatenate([left, right]), np.tile(np.arange(len(left)), 2)
    order = np.lexsort((string, keys))
    keys, string = keys[order], string[order]
    same = (keys[1:] == keys[:-1]) & (string[1:] != string[:-1])
    out = np.zeros(len(left), bool)
    out[string[:-1][same]] = out[string[1:][same]] = True
    return out


def block_rows(table: pa.Table, copies: pa.Table | None = None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Ids and texts of a block, in an order that doesn't depend on how the rows arrived,
    and which of them are copies of a document with a smaller id."""
    known = set(zip(copies["copy_id"].to_pylist(), copies["copy_digest"].to_pylist())) if copies is not None else set()
    rows = sorted((NO_ID if i is None else i, t or b"", (i, digest) in known) for i, t, digest in zip(
        *(table[name].to_pylist() for name in ("doc_id", "text", "digest"))))
    return np.array([r[0] for r in rows], np.int64), [r[1] for r in rows], np.array([r[2] for r in rows], bool)


def without_copies(texts: list[bytes], copied: np.ndarray) -> list[bytes]:
    """The texts with copies emptied, so that numbers of documents stay as they are."""
    return [b"" if copy else text for text, copy in zip(texts, copied)]


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted hashes per bucket."""
    bucket = (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for begin, end in zip(starts, np.append(starts[1:], len(bucket))):
        yield int(bucket[begin]), slice(begin, end)


def packed_table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)


HASHES = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary())])
HASH_COLUMNS = "bucket int, block int, hashes binary"
ENTRIES = pa.schema([("bucket", pa.int32()), ("block", pa.int32())] + [
    (name, pa.binary()) for name in ("hashes", "ids", "spans", "strings", "counts", "places", "marks")])
MARKS = pa.schema([("block", pa.int32()), ("marks", pa.binary())])
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def shared_hashes(table: pa.Table) -> pa.Table:
    """For each block, the hashes of this bucket that another block holds too."""
    lists = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
    hashes = np.concatenate(lists)
    block = np.repeat(np.array(table["block"].to_pylist()), [len(x) for x in lists])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    held = order[np.append(same, False) | np.insert(same, 0, False)]
    held = held[np.argsort(block[held], kind="stable")]
    starts = np.flatnonzero(np.diff(block[held], prepend=-1))
    return packed_table([{"bucket": 0, "block": int(block[held[b]]), "hashes": hashes[held[b:e]].tobytes()}
                         for b, e in zip(starts, np.append(starts[1:], len(held)))], HASHES)


def block_entries(docs: pa.Table, shared: pa.Table, block: int, buckets: int) -> pa.Table:
    """The distinct strings under shared anchors, and marks that the block alone can tell."""
    ids, texts, copied = block_rows(docs, shared)
    whole = [(k, 0, len(texts[k]) - WINDOW + 1) for k in np.flatnonzero(copied).tolist() if len(texts[k]) >= WINDOW]
    whole = np.array(whole, np.int64).reshape(-1, 3)
    found = block_anchors(without_copies(texts, copied))
    elsewhere = np.sort(unpacked(shared, "hashes", np.uint32))
    order = np.lexsort((ids[found["doc"]], found["content"], found["low"] - found["at"], found["hash"]))
    found = {k: v[order] for k, v in found.items()}
    if not len(order):
        return packed_table([{"bucket": block % buckets, "block": block, "marks": whole.tobytes()}], ENTRIES)
    owner = ids[found["doc"]]
    before, after = found["at"] - found["low"], found["high"] - found["low"]
    first = np.ones(len(order), bool)  # of a string: same hash, same place of the anchor, same content
    for name, values in (("hash", found["hash"]), ("content", found["content"]), ("before", before), ("after", after)):
        change = np.append(True, values[1:] != values[:-1])
        first = change if name == "hash" else first | change
    string = np.cumsum(first) - 1
    least = owner[np.flatnonzero(first)][string]
    later = owner > least
    marks = np.stack([found["doc"], found["low"], found["high"] + 1], axis=1)[later]
    marks = np.concatenate([whole, marks.astype(np.int64)])

    # A string goes on if another block, or another string here, has its anchor with equal surroundings.
    heads = np.flatnonzero(first)
    left, right = found["left"][heads], found["right"][heads]
    goes = held_twice(left, right)
    if len(elsewhere):
        for keys in map(short, (left, right)):
            goes |= elsewhere[np.minimum(np.searchsorted(elsewhere, keys), len(elsewhere) - 1)] == keys
    places = np.flatnonzero(goes[string] & ~later)
    chosen = np.flatnonzero(goes)
    counts = np.bincount(string[places], minlength=len(heads))[chosen].astype(np.int32)
    heads = heads[chosen]
    upto = np.cumsum(counts)
    rows = [{"bucket": block % buckets, "block": block, "marks": marks.tobytes()}]
    for bucket, part in by_bucket(found["hash"][heads], buckets):
        strings = np.zeros((part.stop - part.start, WIDTH), np.uint8)
        for k, at in enumerate(heads[part].tolist()):
            low, end = found["low"][at], found["high"][at] + WINDOW
            begin = BEFORE - before[at]
            strings[k, begin:begin + end - low] = np.frombuffer(texts[found["doc"][at]], np.uint8, end - low, low)
        held = places[upto[part.start] - counts[part.start]:upto[part.stop - 1]]
        rows.append({"bucket": bucket, "block": block, "hashes": found["hash"][heads[part]].tobytes(),
                     "ids": owner[heads[part]].tobytes(),
                     "spans": np.stack([BEFORE - before, BEFORE - before + after], 1)[heads[part]].astype(np.int8).tobytes(),
                     "strings": pa.compress(strings.tobytes(), "zstd", asbytes=True), "counts": counts[part].tobytes(),
                     "places": np.stack([found["doc"], found["at"]], axis=1)[held].astype(np.int64).tobytes()})
    return packed_table(rows, ENTRIES)


def repeated_windows(group: np.ndarray, ids: np.ndarray, spans: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """For each string and window start: whether a smaller id has the same window.

    ``group`` numbers the anchors in ascending order, below 65536.  ``spans`` are the
    first and last window start that a string holds; symbols beyond them are absent.
    """
    n = len(group)
    repeated = np.zeros((n, BEFORE + 1), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    columns = np.ascontiguousarray(strings.T)
    group = group.astype(np.uint16)
    for column in range(WIDTH - 1, -1, -1):
        symbols = columns[column][order]
        by_symbol = np.argsort(symbols, kind="stable")
        merged = by_symbol[np.argsort(group[order[by_symbol]], kind="stable")]
        present = (spans[:, 0] <= column) & (column < spans[:, 1] + WINDOW)
        below, here = merged[:-1], merged[1:]
        alike = np.flatnonzero((symbols[below] == symbols[here]) & (group[order[below]] == group[order[here]])
                               & present[order[below]] & present[order[here]])
        longer = np.zeros(n + 1, np.uint8)
        if len(alike):
            ranges = np.stack([below[alike] + 1, here[alike] + 1], axis=1).ravel()
            longer[alike + 1] = np.minimum(np.minimum.reduceat(common, ranges)[::2], WINDOW - 1) + 1
        order, common = order[merged], longer
        if column <= BEFORE:
            runs = np.flatnonzero(common[:n] < WINDOW)
            least = np.repeat(np.minimum.reduceat(ids[order], runs), np.diff(runs, append=n))
            repeated[order, column] = least < ids[order]
    return repeated


def bucket_marks(table: pa.Table) -> pa.Table:
    """Window starts that repeat an earlier document's, for each block."""
    rows = [r for r in table.to_pylist() if r["hashes"]]
    out: dict[int, list[np.ndarray]] = {}
    for block, marks in zip(table["block"].to_pylist(), table["marks"].to_pylist()):
        if marks:
            out.setdefault(block, []).append(np.frombuffer(marks, np.int64).reshape(-1, 3))
    if rows:
        join = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        hashes, ids, counts = join("hashes", np.uint64), join("ids", np.int64), join("counts", np.int32)
        spans = join("spans", np.int8).reshape(-1, 2).astype(np.int64)
        strings = np.concatenate([np.frombuffer(pa.decompress(r["strings"], len(r["hashes"]) // 8 * WIDTH, "zstd"), np.uint8)
                                  for r in rows]).reshape(-1, WIDTH)
        places = join("places", np.int64).reshape(-1, 2)
        block = np.repeat([r["block"] for r in rows], [len(r["hashes"]) // 8 for r in rows])
        del rows, table
        order = np.argsort(hashes, kind="stable")
        group = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
        upto = np.cumsum(counts)
        begin = 0
        while begin < len(order):  # whole anchors at a time, about 40,000 strings
            end = np.searchsorted(group, group[min(begin + 40_000, len(order) - 1)], side="right")
            end = min(end, np.searchsorted(group, group[begin] + 65_000))
            part = order[begin:end]
            repeated = repeated_windows(group[begin:end] - group[begin], ids[part], spans[part], strings[part])
            change = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            entry, low = np.nonzero(change == 1)
            _, high = np.nonzero(change == -1)
            each = part[entry]
            times = counts[each]
            at = np.repeat(upto[each] - times, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            place = places[at]
            marks = np.stack([place[:, 0], place[:, 1] - BEFORE + np.repeat(low, times),
                              place[:, 1] - BEFORE + np.repeat(high, times)], axis=1)
            home = np.repeat(block[each], times)
            by_home = np.argsort(home, kind="stable")
            starts = np.flatnonzero(np.diff(home[by_home], prepend=-1))
            for b, e in zip(starts, np.append(starts[1:], len(home))):
                out.setdefault(int(home[by_home[b]]), []).append(marks[by_home[b:e]])
            begin = end
    return packed_table([{"block": b, "marks": np.concatenate(m).tobytes()} for b, m in out.items()], MARKS)


def without_repeats(docs: pa.Table, marks: pa.Table) -> pa.Table:
    """What is left of each text once every marked window is gone."""
    ids, texts, _ = block_rows(docs)
    marks = unpacked(marks, "marks", np.int64).reshape(-1, 3)
    marks = marks[np.argsort(marks[:, 0], kind="stable")]
    upto = np.searchsorted(marks[:, 0], np.arange(len(texts) + 1))
    rows = []
    for k, text in enumerate(texts):
        removed, spans, kept = 0, 0, text
        if upto[k] < upto[k + 1]:
            edge = np.zeros(len(text) + 1, np.int64)
            np.add.at(edge, marks[upto[k]:upto[k + 1], 1], 1)
            np.add.at(edge, marks[upto[k]:upto[k + 1], 2] + WINDOW - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        rows.append((None if ids[k] == NO_ID else int(ids[k]), len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=list(names))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if wanted, the ``kept`` bytes.

    Every byte goes that lies in a 50-byte string which also starts in a document with
    a smaller id.  NULL is an empty text; a row without an id comes after all others.
    Rows that repeat an id don't count as earlier than each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    buckets = 2 * max(8, documents.rdd.getNumPartitions())
    blocks = 2 * buckets
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text",
        F.xxhash64("text").alias("digest"))

    named = texts.select("block", "doc_id", "digest", F.hash("text").alias("more"), F.length("text").alias("size"))
    equal = ["digest", "more", "size"]
    first = named.groupBy(*equal).agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = named.join(first, equal).where("doc_id > first").select(
        F.col("block").alias("home"), F.col("doc_id").alias("copy_id"), F.col("digest").alias("copy_digest"))

    def hashes(key: tuple, docs: pa.Table, copies: pa.Table) -> pa.Table:
        _, texts, copied = block_rows(docs, copies)
        found = block_anchors(without_copies(texts, copied))
        found = np.unique(np.concatenate([found["left"], found["right"]]))
        return packed_table([{"bucket": b, "block": key[0].as_py(), "hashes": np.unique(short(found[part])).tobytes()}
                             for b, part in by_bucket(found, buckets)], HASHES)

    def entries(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        return block_entries(docs, shared, key[0].as_py(), buckets)

    def cleaned(docs: pa.Table, marks: pa.Table) -> pa.Table:
        table = without_repeats(docs, marks)
        return table if with_text else table.drop_columns("kept")

    grouped = texts.groupBy("block")
    shared = grouped.cogroup(copies.groupBy("home")).applyInArrow(hashes, HASH_COLUMNS).groupBy("bucket").applyInArrow(
        shared_hashes, HASH_COLUMNS).select("block", "hashes")
    shared = shared.unionByName(copies.withColumnRenamed("home", "block"), allowMissingColumns=True)
    strings = grouped.cogroup(shared.groupBy("block")).applyInArrow(entries, ", ".join(
        f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in ENTRIES))
    marks = strings.groupBy("bucket").applyInArrow(bucket_marks, "block int, marks binary")
    return grouped.cogroup(marks.groupBy("block")).applyInArrow(cleaned, RESULT + ", kept binary" * with_text)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=False)
