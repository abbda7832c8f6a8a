"""Benchmark items in documents, verbatim or paraphrased.

A match holds a least number of an item's words, so at most the rest can be
missing.  Of any set of the item's words that is larger than this rest, some
therefore stand in every match.  The search looks for the rarest such set, and
wherever enough of it stands close together, the longest common subsequence of
words decides, along with whether the item's answer, its last words, is present.
No match is lost to the search, whatever the item's length and words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.vectors import PART_LENGTH, SCHEMA, sum_vectors, vector_parts
from riskspark.llm.words import hash_words, slices
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

VERBATIM = 0.8
PARAPHRASE = 0.6
ANSWER_SHARE = 0.25
#: Words of the items searched for at once, which bounds a task's memory; a larger
#: benchmark is searched in several blocks.
BLOCK_WORDS = 100_000
Batches = Iterator[pa.RecordBatch]


def known_words(texts: list[str], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All word hashes, the number of each in the vocabulary (-1 if absent), words per text."""
    words, counts = hash_words(texts)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return words, np.where(vocabulary[at] == words, at, -1), counts


def text_chunks(batches: Batches) -> Iterator[tuple[list, list[str]]]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for part in slices([len(t) for t in texts]):
            yield ids[part], texts[part]


def document_frequencies(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Batches) -> Batches:
        total = np.zeros(len(shared.value))
        for _, texts in text_chunks(batches):
            _, known, counts = known_words(texts, shared.value)
            keys = np.repeat(np.arange(len(texts)), counts) * len(total) + known
            total += np.bincount(np.unique(keys[known >= 0]) % len(total), minlength=len(total))
        yield vector_parts("documents", total)

    total = sum_vectors(documents.mapInArrow(count, SCHEMA), len(vocabulary) // PART_LENGTH + 1)
    return total.get("documents", np.zeros(len(vocabulary)))


def common_subsequence(masks: dict[int, int], n: int, words: list[int]) -> int:
    """Bits of the item's words that lie on a longest common subsequence with ``words``."""
    row = full = (1 << n) - 1
    for word in words:
        if mask := masks.get(word):
            hits = row & mask
            row = ((row + hits) | (row - hits)) & full
    return full & ~row


class Item:
    """An item's words as bit masks for the subsequence."""

    def __init__(self, item_id: int, words: np.ndarray) -> None:
        self.item_id, self.n, self.masks = item_id, len(words), {}
        for k, word in enumerate(words.tolist()):
            self.masks[word] = self.masks.get(word, 0) | 1 << k
        tail = words[-max(1, round(ANSWER_SHARE * self.n)):].tolist()
        self.answer, self.answer_n = {}, len(tail)
        for k, word in enumerate(tail):
            self.answer[word] = self.answer.get(word, 0) | 1 << k
        self.least = next(k for k in range(self.n + 1) if k / self.n >= PARAPHRASE)  # words in any match
        self.reach = self.n + self.n // 4  # a match lies within so many words
        self.sure = 1 + self.n // 8  # words of the rare set that any match holds

    def rare_set(self, known: np.ndarray, frequency: np.ndarray) -> np.ndarray:
        """The rarest words of which any match holds ``sure``, as numbers in the vocabulary."""
        rarest = np.argsort(frequency[known], kind="stable")
        return np.unique(known[rarest[:self.n - self.least + self.sure]])

    def shares(self, words: list[int]) -> tuple[float, float]:
        """Shares of the item and of its answer that ``words`` hold in order."""
        share = common_subsequence(self.masks, self.n, words).bit_count() / self.n
        if share < PARAPHRASE:
            return share, 0.0
        return share, common_subsequence(self.answer, self.answer_n, words).bit_count() / self.answer_n

    def best_match(self, words: list[int]) -> tuple[float, float] | None:
        """The shares of the best match among all stretches of ``words``, if there is one."""
        if len(self.masks.keys() & set(words)) < len(self.masks) - (self.n - self.least):
            return None  # too many words are missing for any match
        if common_subsequence(self.masks, self.n, words).bit_count() < self.least:
            return None
        best, step = None, max(1, self.n // 16)
        # Each stretch of ``reach`` words lies within one of these, which are a step longer.
        for begin in range(0, max(1, len(words) - self.reach + 1), step):
            share, answer = self.shares(words[begin:begin + self.reach + step - 1])
            if share >= VERBATIM or share >= PARAPHRASE and answer >= VERBATIM:
                best = max(best or (0.0, 0.0), (share, answer))
                if best == (1, 1):
                    break
        return best


def candidates(known: np.ndarray, counts: np.ndarray, lists: tuple[np.ndarray, np.ndarray], sure: np.ndarray,
               reach: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``document, item, begin, end`` of the stretches that hold enough of an item's rare set.

    ``lists`` has the items of each word's rare sets, one after another, and where each word's begin.
    """
    items, starts = lists
    length = np.append(np.diff(starts), 0)[known]  # the last entry is for words outside the vocabulary
    use = np.flatnonzero(length)
    length = length[use]
    place = np.repeat(use, length)
    within = np.arange(len(place)) - np.repeat(np.cumsum(length) - length, length)
    item = items[np.repeat(starts[known[use]], length) + within]
    order = np.argsort(item, kind="stable")
    item, place = item[order], place[order]
    last = np.arange(len(item)) + sure[item] - 1
    first = np.flatnonzero(last < len(item))
    last = last[first]
    ends = np.cumsum(counts)
    doc = np.searchsorted(ends, place, side="right")
    near = (item[last] == item[first]) & (doc[last] == doc[first]) & (place[last] - place[first] < reach[item[first]])
    first, last = first[near], last[near]
    item, doc = item[first], doc[first]
    begin = np.maximum(place[last] - reach[item] + 1, ends[doc] - counts[doc])
    end = np.minimum(place[first] + reach[item], ends[doc])
    if not len(first):
        return
    # Stretches whose first words are close are one, so that no words are compared twice.
    new = np.ones(len(first), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] > place[first[:-1]])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(first)) - 1
    yield from zip(doc[heads].tolist(), item[heads].tolist(), np.minimum.reduceat(begin, heads).tolist(), end[tails].tolist())


def search(documents: DataFrame, items: list[Item], sets: list[np.ndarray], vocabulary: np.ndarray) -> DataFrame:
    """Pairs of document and item that match."""
    word = np.concatenate(sets)
    order = np.argsort(word, kind="stable")
    lists = (np.repeat(np.arange(len(items)), [len(s) for s in sets])[order],
             np.searchsorted(word[order], np.arange(len(vocabulary) + 1)))
    shared = documents.sparkSession.sparkContext.broadcast((items, lists, vocabulary))

    def find(batches: Batches) -> Batches:
        items, lists, vocabulary = shared.value
        sure, reach = np.array([i.sure for i in items]), np.array([i.reach for i in items])
        for ids, texts in text_chunks(batches):
            words, known, counts = known_words(texts, vocabulary)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for doc, number, begin, end in candidates(known, counts, lists, sure, reach):
                if found.get((doc, number)) != (1, 1) and (match := items[number].best_match(words[begin:end].tolist())):
                    found[doc, number] = max(found.get((doc, number), match), match)
            rows = [(ids[d], items[i].item_id, *s) for (d, i), s in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    ["doc_id", "item_id", "matched", "answer_matched"])

    return documents.mapInArrow(find, "doc_id long, item_id long, matched double, answer_matched double")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, matched, answer_matched`` for each item that a document holds.

    A match holds at least 80 % of the item's words in order, or 60 % and the
    answer, within a stretch a quarter longer than the item.  Texts that are NULL or
    without words, on either side, match nothing.  Repeated rows give repeated pairs.
    Benchmarks of any size are searched in blocks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    result = spark.createDataFrame([], "doc_id long, item_id long, matched double, answer_matched double")
    wanted = benchmark.select("item_id", "text").dropna().dropDuplicates().orderBy("item_id", "text")
    block: list[Item] = []
    split: list[np.ndarray] = []
    size = 0
    for row in wanted.toLocalIterator():
        words, _ = hash_words([row["text"]])
        if len(words):
            block.append(Item(row["item_id"], words))
            split.append(words)
            size += len(words)
        if size >= BLOCK_WORDS:
            result, block, split, size = result.unionByName(_block_leaks(rows, block, split)), [], [], 0
    return result.unionByName(_block_leaks(rows, block, split)) if block else result


def _block_leaks(documents: DataFrame, items: list[Item], split: list[np.ndarray]) -> DataFrame:
    vocabulary = np.unique(np.concatenate(split))
    frequency = document_frequencies(documents, vocabulary)
    sets = [item.rare_set(np.searchsorted(vocabulary, words), frequency) for item, words in zip(items, split)]
    return search(documents, items, sets, vocabulary)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
