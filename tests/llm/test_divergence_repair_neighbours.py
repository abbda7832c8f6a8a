"""Source divergence, conversation repair and nearest neighbours against plain Python.  All rows are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from riskspark.llm import divergence, neighbours, repair


def plain_divergence(rows, min_documents, top):
    uses, within, found = {}, {}, []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses.setdefault((lang or "", source or ""), Counter()).update(terms)
        within.setdefault(lang or "", Counter()).update(set(terms))
    for lang, documents in within.items():
        kept = [t for t, n in documents.items() if n >= min_documents]
        sources = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            parts = {"pair": [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in own.items() if o != s],
                     "term": [(t, p[t] - whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found += [(lang, s, part, *item, k + 1) for k, item in enumerate(items) if part == "pair" or k < top]
    return sorted(found)


def test_source_divergence(spark, monkeypatch):
    pick = random.Random(3)
    words = ["Ab", "ab", "é", "Éa", "x1y", "don't", "ZZ", "long" * 300, "ñ o", "𝒳", "c", "d"]
    rows = [(pick.choice(["en", "fr", None]), pick.choice(["s1", "s1", "s2", "", None, "s3"]),
             "".join(pick.choice(words) + pick.choice(" \n.-") for _ in range(pick.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "quiet", None), ("en", "blank", " \t "), ("de", "a", "rare"), ("de", "b", ""), ("it", "alone", "x")]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, source string, text string, term string").repartition(3)
    expected = plain_divergence(rows, 9, 4)
    assert sorted(map(tuple, divergence.source_divergence(frame, 9, 4).collect())) == expected
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", 3)  # several tasks for each pair
    assert sorted(map(tuple, divergence.source_divergence(frame, 9, 4).collect())) == expected
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_galloping_finds_all_shared_terms():
    rng = np.random.default_rng(2)
    for short, long in ((0, 50), (40, 9000), (3000, 3000), (700, 100_000)):
        a, b = (np.unique(rng.integers(0, 120_000, n)) for n in (short, long))
        in_a, in_b = divergence.shared_terms(a, b)
        assert np.array_equal(a[in_a], np.intersect1d(a, b)) and np.array_equal(a[in_a], b[in_b])


def test_shares_are_exact_for_huge_counts():
    total = 9 * 10 ** 15
    uses = [5, 10 ** 12 + 7, total // 3, total]
    assert divergence.shares(np.array(uses), total).tolist() == [1 + 10 ** 9 * n // total for n in uses]


def cheapest(turns):
    """Cost, initials and text of the best of all edit strings with an insert or none in every gap."""
    best = None
    for inserts in product(*[(0, 1, 2)] * (len(turns) + 1)):
        for edits in product("DKR", repeat=len(turns)):
            cost, initials, lines, roles = 5 * sum(inserts), "", [], ""

            def put(role, text):
                nonlocal roles
                roles += role[0]
                lines.append(f"{role}:{text}")

            def due():
                return "assistant" if roles[-1:] == "u" else "user"

            for k, n in enumerate(inserts):
                for _ in range(n):
                    initials += "I"
                    put(due(), "")
                if k < len(turns):
                    (role, text, fault), edit = turns[k], edits[k]
                    initials += edit
                    cost += {"D": 2, "K": 0, "R": 1}[edit] + 5 * (edit != "D" and fault == "truncated")
                    if edit != "D":
                        cost += 99 * (fault in ("blank", "duplicate"))
                        put(role if edit == "K" else due(), text)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, initials) < best[:2]):
                best = cost, initials, "\n".join(lines)
    return best


def test_repairs_are_the_cheapest_of_all():
    pick = random.Random(5)
    for _ in range(150):
        turns = [(pick.choice(["system", "user", "assistant", "tool", "user"]), f"t{k}",
                  pick.choice([None, None, None, "truncated", "blank"])) for k in range(pick.randint(0, 4))]
        search = repair.Repair()
        edits = [e for role, text, fault in turns for e in search.add((0, 0, role, text, fault), role, fault)]
        edits += search.finish()
        lines = [f"{role}:{text}" for role, text in map(repair._repaired, edits) if role]
        assert (search.cost, "".join(e.initial for e in edits), "\n".join(lines)) == cheapest(turns)


def test_settled_edits_leave_the_tree():
    search = repair.Repair()
    for k in range(5000):
        role = ("user", "assistant")[k % 2]
        settled = list(search.add((0, k, role, "Yes.", None), role, None))
        assert k < 3 or settled


def test_conversation_audit(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "\t "), (1, None, "user", "First!"),
            (2, None, None, None), (3, 0, "assistant", "no end"), (4, 7, "system", "S."), (4, 8, "user", "Q?  "), (4, 9, "assistant", "A.")]
    turns = spark.createDataFrame([(*r, "kept") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    listed = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 9, 9)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in repair.audit_conversations(turns, listed).collect()}
    assert found == {1: (3, 1, 1, 0, 2, 6, "DKKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 0, 2, "D"),
                     4: (0, 0, 0, 0, 0, 0, "KKK"), 9: (0, 0, 0, 0, 0, 0, "")}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.audit_conversations(turns).collect()}
    edits = sorted(repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.position))
    for conv_id, digest in digests.items():
        text = "\n".join(f"{r.role}:{r.text}" for r in edits if r.conv_id == conv_id and r.role)
        assert hashlib.sha256(text.encode()).hexdigest() == digest
    assert repair.audit_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (0.5, 0.9)])
def test_neighbours_match_brute_force(spark, monkeypatch, factor, least):
    monkeypatch.setattr(neighbours, "SHARD_UNIT", 150)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = np.vstack([centres[k % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.2 for k in range(1200)]).astype("f4")
    vectors[300:700] = vectors[0]  # a vector that a third of the rows share
    rows = [(k, v.tolist(), "kept") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(2000 + k * 10, v, "kept") for k, v in enumerate(odd)] + [rows[5], (None, [1.0] * 8, "kept")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), factor=factor).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    wide, hits = vectors.astype(float), 0
    assert set(found) == set(range(0, 1200, 10))
    for query, ranks in found.items():
        scores = (wide * wide[query]).sum(axis=1)
        nearest = [k for k in np.lexsort((np.arange(1200), -scores)) if k != query][:20]
        assert sorted(ranks) == list(range(1, 21)) and all(score == pytest.approx(scores[k], abs=1e-12) for k, score in ranks.values())
        hits += len({k for k, _ in ranks.values()} & set(nearest))
        if factor == 1:
            assert [ranks[k + 1][0] for k in range(20)] == nearest
    assert hits >= least * 20 * len(found)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [3.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, neighbours.nearest_neighbours(frame, frame).collect())) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame).count() == neighbours.nearest_neighbours(frame, frame.limit(0)).count() == 0
