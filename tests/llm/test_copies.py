"""Exact and near copies against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from posttrends.llm.components import components
from posttrends.llm.exact_copies import Fingerprinter, combine, drop_copies, exact_copies
from posttrends.llm.near_copies import drop_near_copies, near_copies, sketch
from tests.llm.conftest import ODD, make_docs


def test_fingerprints_of_parts_combine():
    make = Fingerprinter()
    data = random.Random(1).randbytes(3_000_000)
    for at in (0, 1, 4096, 1_234_567, len(data)):
        assert (combine(make(data[:at]), make(data[at:]), len(data) - at) == make(data)).all()


@pytest.mark.parametrize("prints", [None, b"all alike"], ids=["fingerprints", "forced collisions"])
def test_exact_copies_of_odd_rows(odd, prints):
    found = exact_copies(odd, prints=prints and F.lit(prints), carry=["component"]).collect()
    texts = Counter(text or "" for _, text in ODD)
    largest = {}
    for i, text in ODD:
        largest[text or ""] = max(-1 if i is None else i, largest.get(text or "", -1))
    expected = Counter((i, None if (k := largest[t or ""]) < 0 else k, texts[t or ""], (-1 if i is None else i) == k) for i, t in ODD)
    assert Counter((r.id, r.keep_id, r.copies, r.kept) for r in found) == expected
    assert {r.component for r in found} == {"x"}


def test_one_row_of_each_text_stays(odd, empty):
    left = drop_copies(odd)
    assert left.columns == odd.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({text or "" for _, text in ODD})
    assert drop_copies(empty).count() == exact_copies(empty).count() == 0


def test_texts_of_rows_with_unique_ids_are_joined_once(spark, capsys):
    left = drop_copies(make_docs(spark, [(i, f"text {i % 7}") for i in range(20)]))
    assert sorted(r.doc_id for r in left.collect()) == list(range(13, 20))
    left.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "LeftSemi" not in plan


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(201, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 600, dtype=np.uint64)
    a, b = sketch([np.sort(pool[:500]), np.sort(pool[100:])], 240)
    assert abs((a == b).mean() - 400 / 600) < 0.12
    one = sketch([pool[:1]], 240)
    assert (one != np.uint64(2**64 - 1)).all()


def variants(rng):
    """Random texts, each with copies in which some words differ."""
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 8, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("n", [4, 5])
def test_near_copies_equal_brute_force(spark, n):
    rows = variants(random.Random(n)) + [(1000, None), (1001, ""), (1002, "ONE Two"), (1003, "one\ntwo"), (1003, "one\ntwo")]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        size = min(n, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    expected = Counter((rows[i][0], len(sets[i]), least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))
    docs = make_docs(spark, rows)
    assert Counter(map(tuple, near_copies(docs, n=n).collect())) == expected
    if n == 5:
        assert {r.doc_id for r in drop_near_copies(docs).collect()} == {i for i, _, _, kept in expected if kept}


def test_a_near_copy_without_an_id_takes_no_other_row_along(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs(spark, [(1, text), (None, f"{text} more"), (None, "a clean text of its own")])
    assert {r.text for r in drop_near_copies(docs).collect()} == {text, "a clean text of its own"}


def test_near_copies_of_odd_rows(odd, empty):
    assert near_copies(odd).count() == len(ODD)
    assert drop_near_copies(odd).columns == odd.columns
    assert near_copies(empty).count() == 0
