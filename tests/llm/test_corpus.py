"""Corpus operators against plain Python on small rows, odd ones included.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskspark.llm import chat, exact, language, leaks, main_text, near, packing, quality, repeats, token_files
from riskspark.llm.tokens import encoder, tokenizer_path

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu za".split() for b in "ben dor fil gam hux jip kol".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 200)
    texts = [base, base, base.replace(" ", "  ", 3), base + " one more", prose(2, 40) + "\n" + base[:300], None, "", " ", "\t\n", "é",
             "!!! ???", "ab " * 900, prose(3, 9000), prose(4, 3), "<|endoftext|> x", base]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (4, "another text", "x"), (None, base, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, kept string")


def rows_of(frame):
    return [(r["doc_id"], r["text"] or "") for r in frame.collect()]


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_duplicates(documents, nothing, monkeypatch):
    plain = [(i, re.sub(r"[ \t-\r]+", " ", t)) for i, t in rows_of(documents)]
    size = Counter(t for _, t in plain)
    least = {t: min((i for i, u in plain if u == t), key=order) for t in size}
    expected = sorted((str(i), str(least[t]), size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in plain)
    found = exact.exact_duplicates(documents).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(size)
    assert exact.exact_duplicates(nothing).count() == 0


def test_full_tables_spill(monkeypatch):
    monkeypatch.setattr(exact, "TABLE_BYTES", 2000)
    contents = [bytes([k % 50]) * 90 for k in range(400)]
    records = [(k, hash(c) % 997 - (1 << 63), c, 1, k, k) for k, c in enumerate(contents)]
    groups = Counter()
    for batch in exact.match_bucket(iter(records)):
        groups[len(batch), batch["group_size"][0].as_py()] += 1
    assert groups == {(8, 8): 50}


def test_repeats_match_brute_force(documents, nothing):
    texts = sorted(((i, t.encode()) for i, t in rows_of(documents)), key=lambda r: order(r[0]))
    first, expected = {}, []
    for i, t in texts:
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            gone[k:k + 50] |= order(first[t[k:k + 50]]) < order(i)
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        expected.append((str(i), len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(documents).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == sorted(expected)
    assert repeats.remove_repeats(nothing).count() == 0


def test_only_strings_that_may_share_a_window_are_compared():
    rng = np.random.default_rng(5)
    phrase, passage = rng.bytes(30), rng.bytes(50)

    def entries(common):
        texts = [rng.bytes(60) + common + rng.bytes(60) for _ in range(40)]
        docs = pa.table({"doc_id": range(40), "text": texts, "digest": range(40)})
        known = pa.table({"copy_id": pa.array([], pa.int64()), "copy_digest": pa.array([], pa.int64()), "hashes": pa.array([], pa.binary())})
        table = repeats.block_entries(docs, known, 0, 4)
        return sum(len(ids) // 8 for ids in table["ids"].to_pylist() if ids)

    assert entries(phrase) == 0  # too short for a window, though it holds whole anchors
    assert entries(passage) >= 40


def test_near_duplicates_match_brute_force(spark, nothing):
    base = prose(7, 150).split()
    texts = [base, base[:-2], base[2:], [*base[:70], "new", *base[71:]], base[:60], prose(8, 150).split(), ["a"], [], ["a"]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near.near_duplicates(frame).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 6}
    assert near.near_duplicates(nothing).count() == 0


def test_probability_jaccard_matches_its_definition():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 4, 30).astype(float), rng.integers(0, 4, 30).astype(float)
    used = (x + y) > 0
    x, y = x[used], y[used]
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(len(x)) if x[i] and y[i])
    assert near.probability_jaccard(x, y) == pytest.approx(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    pick = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'s", "é", "1", "!", "<|endoftext|>", "\x1c", "́", "Σ", "."]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 20))) for _ in range(2000)]
    whole = Tokenizer.from_file(tokenizer_path(name))
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder(tokenizer_path(name)).encode(texts) == expected


def test_token_files_round_trip(spark, documents, nothing, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(documents, f"{tmp_path}/files", path)
    words, start = encoder(path), 0
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [order(r.doc_id) for r in found if r.doc_id is not None] == sorted(order(i) for i, _ in rows_of(documents) if i is not None)
    expected = Counter((i, words.encode([t])[0] + bytes(4)) for i, t in rows_of(documents))
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == expected
    for r in found:
        assert (r.start, r.ids_crc32) == (start, zlib.crc32(r.ids))
        start += r.n_tokens
    token_files.write_token_files(nothing, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_sequences_keep_every_limit_and_id(documents):
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=48)
    found = packing.pack_documents(documents, tokenizer_path("word_bpe_49k.json"), limits=limits, prompt_col="kept").collect()
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        assert sum(p.length for p in pieces) <= 64 and len(pieces) <= 3 and sum(p.loss_tokens for p in pieces) <= 48
    assert sum(r.length for r in found) == sum(r.doc_tokens for r in found if r.start == 0)


def test_every_packed_id_is_in_one_place(spark, documents):
    short = spark.createDataFrame([(1000 + k, prose(k, k % 9), "") for k in range(6000)], "doc_id long, text string, kept string")
    path = tokenizer_path("word_bpe_49k.json")
    frame = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(short).coalesce(2)
    found = packing.pack_documents(frame, path, limits=packing.Limits(segments=2048)).collect()
    whole = Tokenizer.from_file(path)
    ids = {i: np.array([*whole.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in rows_of(frame)}
    pieces, sequences = {}, {}
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts, size in [(pieces[i], len(x)) for i, x in ids.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end <= 2048 if size is None else end == size
    lengths = [sum(n for _, n in s) for s in sequences.values()]
    padded = sum(n if n & (n - 1) == 0 else 2048 for n in lengths)
    assert sum(lengths) > 0.95 * padded


def test_chats_come_back_whole(spark):
    texts = ["</s>[INST] ok [/INST]", "<<end>>\n<user>", "\\l\\b<", "", None]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, None, "x"), (3, 0, "user", "a"), (3, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for _, _, r, t in rows[:5]]
    assert [found[k].valid for k in (1, 2, 3)] == [False, False, True]
    assert "".join(s.text for s in found[3].segments) == found[3].formatted


def test_article_text():
    page = ("<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One<b> two\n three</b><p>Four"
            "<div class='comments'>Nice</div></article><footer>Foot</footer><script>var p='</p>'</script>")
    assert main_text.extract(page) == "A & B\nOne two three\nFour"
    assert [main_text.extract(p) for p in (None, "", "<p>", "<script>x")] == [""] * 4


def test_names_around_an_article_do_not_drop_it():
    text = prose(51, 60)
    article = f"<article><div class='entry-header'><h1>Title</h1></div><p>{text}</p><div class='comments'>Nice</div></article>"
    for name in ("layout has-sidebar", "no-sidebar", "page-with-comments", "widget"):
        assert main_text.extract(f"<div class='{name}'>{article}</div><div class='site-footer'>Foot</div>") == f"Title\n{text}"
    assert main_text.extract(f"<div class='post-share-page'><p>{text}</p></div><div class='menu'>Menu</div>") == text


def test_all_parts_of_an_article_stay():
    first, second = prose(52, 80), prose(53, 80)
    parted = f"<div><a>Home</a></div><div><h1>Title</h1><p>A short lead.</p><div><p>{first}</p><p>{second}</p></div></div>"
    assert main_text.extract(parted) == f"Title\nA short lead.\n{first}\n{second}"
    several = f"<div><a>Home</a></div><article><p>{first}</p></article><article><p>{second}</p></article>"
    assert main_text.extract(several) == f"{first}\n{second}"


def test_longer_names_forms_and_short_articles_stay():
    text = prose(54, 80)
    named = f"<article><p class='market-share'>Sales rose.</p><p>{text}</p><p id='notice-period'>Three months.</p></article>"
    assert main_text.extract(f"<div class='menu'>Menu</div>{named}") == f"Sales rose.\n{text}\nThree months."
    several = f"<article><p>{text}</p></article><article><p>Short.</p></article><article><p>{prose(55, 80)}</p></article>"
    assert main_text.extract(several) == f"{text}\nShort.\n{prose(55, 80)}"
    for inner in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
        page = f"<form id='aspnet'><div class='nav'><a>Home</a></div>{inner}<div class='footer'>Foot</div></form>"
        assert main_text.extract(page) == text
    assert main_text.extract(f"<article><p>{text}</p><form><label>Name</label><input></form></article>") == text


def test_pages_with_many_open_tags_take_linear_time():
    assert main_text.extract("<article>" + "<b>x " * 60_000 + "</i>" * 60_000).split() == ["x"] * 60_000


def test_main_text_of_a_table(spark):
    frame = spark.createDataFrame([(1, "<p>Hello there", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()} == {1: "Hello there", 2: ""}
    assert main_text.extract_main_text(frame.limit(0)).count() == 0


def test_benchmark_items_are_found(spark, nothing):
    item = prose(21, 40)
    changed = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(item.split()))
    texts = [prose(22, 300), prose(23, 100) + " " + item + " " + prose(24, 90), prose(25, 50) + " " + changed, None, "", prose(26, 5)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, prose(30, 30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(frame, benchmark).collect()}
    assert found == {(1, 5), (2, 5)}
    assert leaks.benchmark_leaks(nothing, benchmark).count() == 0


def test_long_benchmark_items_are_found(spark):
    item = " ".join(f"w{k}" for k in range(400))
    frame = spark.createDataFrame([(1, f"{prose(41, 90)} {item} {prose(42, 90)}"), (2, prose(43, 600))], "doc_id long, text string")
    found = leaks.benchmark_leaks(frame, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 5, 1.0, 1.0)]


def test_benchmark_items_without_their_rare_words_match_brute_force(spark):
    pick = random.Random(44)
    items = [[f"rare{k}x{j}" if j % 2 and j < 12 else pick.choice(WORDS) for j in range(pick.randint(16, 40))] for k in range(30)]
    texts = [prose(100 + k, 60) for k in range(60)]
    for k, item in enumerate(items):  # made-up paraphrases: the rare words and some others are changed
        copy = ["other" if w.startswith("rare") or pick.random() < 0.05 else w for w in item]
        texts.append(f"{prose(200 + k, k)} {' '.join(copy)} {prose(300 + k, 50)}")

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(accumulate(range(len(b)), lambda left, j: max(left, row[j + 1], (row[j] + 1) * (x == b[j])), initial=0))
        return row[-1] / len(a)

    expected = set()
    for k, item in enumerate(items):
        words, reach, answer = texts[60 + k].split(), len(item) * 5 // 4, item[-round(len(item) / 4):]
        for stretch in (words[s:s + reach] for s in range(len(words) - reach + 1)):
            if (share := common(item, stretch)) >= 0.8 or share >= 0.6 and common(answer, stretch) >= 0.8:
                expected.add((60 + k, k))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert len(expected) > 5
    assert {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(frame, benchmark).collect()} == expected


def test_documents_without_an_id_of_their_own_are_cleaned(spark, tmp_path):
    item, near_text = prose(61, 40), prose(62, 150)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(7, prose(63, 90)), (None, prose(64, 90)), (None, None)]
    leaked = [(7, f"{prose(65, 50)} {item}"), (None, f"{prose(66, 50)} {item}")]
    frame = spark.createDataFrame(clean + leaked, "doc_id long, text string")
    assert Counter(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, frame, str(tmp_path)).collect())) == Counter(clean)
    copies = [(None, near_text), (9, near_text + " more"), (7, near_text + " again"), (7, near_text + " anew")]
    frame = spark.createDataFrame(copies + clean, "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, frame, str(tmp_path)).collect()
    assert len(found) == 4 and set(clean) < set(map(tuple, found))
    assert [r.doc_id for r in found if (r.text or "").startswith(near_text)] == [7]


def test_models_on_held_out_rows(spark, sf_mid, nothing):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    truth = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    found = [r for r in language.document_languages(spark, sf_mid).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    scored = [(r.score, labels[r.doc_id]) for r in quality.document_quality(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q in scored if q == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.95
    assert language.predict_language(nothing, [], np.zeros((1 << 16, 0), np.float32)).count() == 0
