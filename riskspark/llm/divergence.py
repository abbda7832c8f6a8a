"""How far the sources of a language differ from each other in their use of words.

Every task counts the terms of its documents before anything moves.  Terms that
enough documents of a language hold are kept and numbered, and each source's
counts become sorted arrays of term number and count.  Two sources' arrays meet
in one task per unordered pair, where a galloping intersection finds the shared
terms; terms that only one or neither source uses are priced without being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.selection import written
from riskspark.llm.words import slices
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
#: A share is a whole number of billionths, plus one.
SCALE = 1_000_000_000
#: A task merges about so many terms of two sources at a time; larger vocabularies are dealt to several tasks.
TERMS_PER_TASK = 1 << 20
#: Tables of up to so many groups are broadcast (some 100 bytes each).
BROADCAST_GROUPS = 100_000
#: Texts are split so many bytes at a time.
CHUNK_BYTES = 1 << 24
#: Terms that one step of the intersection looks up together.
RUN = 256

#: Bytes of UTF-8: ASCII letters in lower case, bytes above 0x7F as they are, all others blank.
_TERM_BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
_PRICED = "lang string, left string, right string, value long, listed long, absent long, terms long"
_PAIR = ["lang", "left", "right", "part", "terms", "left_total", "right_total"]


def blank_out(texts: pa.StringArray) -> pa.StringArray:
    """The texts in lower case, with a blank for every byte that is in no term."""
    validity, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)) if data else data
    return pa.StringArray.from_buffers(len(texts), offsets, data, validity, -1, texts.offset)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(place, v, len(distinct)).astype(np.int64) for v in values)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by group, some megabytes of text at a time; an empty term stands for the group itself."""
    for batch in batches:
        texts = blank_out(batch.column(2))
        for part in slices(pc.binary_length(batch.column(2)).to_pylist(), CHUNK_BYTES):
            rows = batch.slice(part.start, part.stop - part.start)
            pairs = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
            numbers = {pair: k for k, pair in enumerate(dict.fromkeys(pairs))}
            group = np.array([numbers[pair] for pair in pairs])
            split = pc.ascii_split_whitespace(texts[part])
            coded = pc.list_flatten(split).dictionary_encode()
            by_text, uses = np.unique(pc.list_parent_indices(split).to_numpy().astype(np.int64) << 32 | coded.indices.to_numpy(),
                                      return_counts=True)
            by_group, uses, documents = _sums(group[by_text >> 32] << 32 | by_text & 0xFFFFFFFF, uses, np.ones(len(uses)))
            filled = by_group & 0xFFFFFFFF != coded.dictionary.index("").as_py()  # blanks at either end split off an empty string
            by_group, uses, documents = by_group[filled], uses[filled], documents[filled]
            term = pa.concat_arrays([coded.dictionary.take(pa.array(by_group & 0xFFFFFFFF)), pa.array([""] * len(numbers))])
            group = pa.array(np.append(by_group >> 32, np.arange(len(numbers))))
            lang, source = (pa.array(names, pa.string()).take(group) for names in zip(*numbers))
            none = np.zeros(len(numbers), np.int64)
            yield pa.RecordBatch.from_arrays([lang, source, term, pa.array(np.append(uses, none)), pa.array(np.append(documents, none))],
                                             ["lang", "source", "term", "uses", "documents"])


def shares(uses: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * uses / total), three digits at a time so that nothing overflows; 0 without a total."""
    if not total:
        return np.zeros(len(uses), np.int64)
    quotient, rest = np.divmod(uses.astype(np.int64), total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def shared_terms(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two sorted arrays hold the same numbers: steps through the longer double until they pass a run of the shorter."""
    at, places = 0, [np.zeros(0, np.int64)]
    for start in range(0, len(short), RUN):
        run, step = short[start:start + RUN], RUN
        while at + step < len(long) and long[at + step] < run[-1]:
            step *= 2
        places.append(at + np.searchsorted(long[at:at + step + 1], run))
        at = int(places[-1][-1])
    place = np.concatenate(places)
    inside = np.flatnonzero(place < len(long))
    both = inside[long[place[inside]] == short[inside]]
    return both, place[both]


def price_pair(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Sum of share differences over the terms that either source of a pair uses, and what each other term adds."""
    lang, first, second, _, terms, left_total, right_total = (value.as_py() for value in key)
    sides = []
    for rows, total in ((left, left_total), (right, right_total)):
        ids, uses = (pc.list_flatten(rows[name]).to_numpy() for name in ("ids", "uses"))
        smoothing = np.array([SMOOTHING])
        sides.append((ids, shares(uses + SMOOTHING, total), int(shares(smoothing, total)[0])))
    sides.sort(key=lambda side: len(side[0]))
    (short, p, p_absent), (long, q, q_absent) = sides
    in_short, in_long = shared_terms(short, long)
    value = np.abs(p[in_short] - q[in_long]).sum()
    value += np.abs(np.delete(p, in_short) - q_absent).sum() + np.abs(np.delete(q, in_long) - p_absent).sum()
    return pa.table({"lang": [lang], "left": [first], "right": [second], "value": [int(value)],
                     "listed": [len(short) + len(long) - len(in_short)], "absent": [abs(p_absent - q_absent)], "terms": [terms]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Uses of every kept term by source and in the whole language, with a number for the term, and a row
    with an empty term for every group of language and source."""
    ship_package(documents.sparkSession)
    filled = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(count_terms, "lang string, source string, term string, uses long, documents long")
    # One shuffle by term serves the sums by source and those over the language.
    summed = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")).withColumn("row", F.monotonically_increasing_id())
    one_term = Window.partitionBy("lang", "term")
    return summed.select(
        "lang", "source", "term", "uses", F.sum("uses").over(one_term).alias("lang_uses"), F.min("row").over(one_term).alias("id"),
        "row", F.sum("documents").over(one_term).alias("within"),
    ).where((F.col("term") == "") | (F.col("within") >= min_documents))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    A term is a run of letters and characters beyond ASCII, with A to Z in lower
    case; those in ``min_documents`` documents of a language or more are kept.  A
    kept term's share of a source is its smoothed frequency there, in billionths.
    Part ``pair`` gives for every other source of the language the sum of the
    differences of all shares; part ``term`` the ``top_terms`` terms that the
    source uses most above the language as a whole.  Ranks go by falling value,
    then by item.

    NULL texts, languages and sources count as empty strings.  Repeated rows count
    each.  Sources without kept terms have pairs but no terms; a language without
    kept terms has pairs of value 0.  An empty table gives no rows.
    """
    kept = written(kept_terms(documents, min_documents), "kept-terms")
    langs = kept.groupBy("lang").agg(
        F.count_if((F.col("term") != "") & (F.col("row") == F.col("id"))).alias("terms"), F.sum("uses").alias("lang_total"))
    groups = written(kept.groupBy("lang", "source").agg(F.sum("uses").alias("total")).join(langs, "lang").select(
        "lang", "source", "terms", *((F.col(c) + SMOOTHING * F.col("terms")).alias(c) for c in ("total", "lang_total"))), "term-totals")
    sized = F.broadcast if groups.count() <= BROADCAST_GROUPS else (lambda frame: frame)
    counts = kept.join(sized(groups), ["lang", "source"])

    share = f"({SCALE}BD * ({{}} + {SMOOTHING})) div {{}}"
    above = F.expr(share.format("uses", "total") + " - " + share.format("lang_uses", "lang_total"))
    terms = counts.where("term != ''").select("lang", "source", F.col("term").alias("item"), above.alias("value"))

    part = F.when(F.col("term") == "", 0).otherwise(F.expr(f"pmod(xxhash64(id), terms div {TERMS_PER_TASK} + 1)"))
    listed = F.array_sort(F.collect_list(F.when(F.col("term") != "", F.struct("id", "uses"))))
    arrays = written(counts.groupBy("lang", "source", "total", "terms", part.alias("part")).agg(listed.alias("listed")).select(
        "lang", "source", "total", "terms", "part", F.col("listed.id").alias("ids"), F.col("listed.uses").alias("uses")), "term-arrays")
    others = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    facing = arrays.join(sized(others), "lang")
    names = ["lang", "part", "terms", "ids", "uses"]
    left = facing.where("source < other").select(*names, "source", "other", "total", "other_total").toDF(
        *names, "left", "right", "left_total", "right_total")
    right = facing.where("source > other").select(*names, "other", "source", "other_total", "total").toDF(
        *names, "left", "right", "left_total", "right_total")
    priced = left.groupBy(*_PAIR).cogroup(right.groupBy(*_PAIR)).applyInArrow(price_pair, _PRICED)
    pairs = priced.groupBy("lang", "left", "right").agg(
        (F.sum("value") + (F.max("terms") - F.sum("listed")) * F.max("absent")).alias("value"))
    both_ways = pairs.select("lang", "value", F.explode(F.array(
        F.struct(F.col("left").alias("source"), F.col("right").alias("item")),
        F.struct(F.col("right").alias("source"), F.col("left").alias("item")))).alias("pair")).select("lang", "pair.*", "value")
    return _ranked(both_ways, "pair").unionByName(
        _ranked(terms.where("value > 0"), "term").where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
