"""Quality rules, resampling and lexical search against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from posttrends.llm import resampling
from posttrends.llm.lexical_search import search
from posttrends.llm.quality import Rule, quality
from posttrends.llm.resampling import resampled
from tests.llm.conftest import ODD, make_docs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def random_texts(seed, count):
    """Texts over few words, so that runs, lines and documents have much in common."""
    rng = random.Random(seed)
    pool = ["the", "The", "an", "été", "漢字", "x1", "long" * 12, "B2B", "end."] + [f"word{i}" for i in range(40)]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(1, 90))) for _ in range(count)]
    lines = [re.sub(" ", lambda _: rng.choice([" ", " ", "\n", "  ", "\t"]), text) for text in texts]
    return lines + [f"{lines[0]}\n{lines[0]}\n{lines[1]}", "a b c d e " * 9, "# | $ a b c d e f g h i"]


# -- quality -----------------------------------------------------------------

def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i:i + 5])].append(i)
    repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(spark):
    rows = list(enumerate(random_texts(1, 150))) + ODD
    found = quality(make_docs(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.id, *(r[n] for n in names)) for r in found) == Counter((i, *measured(text)) for i, text in rows)


def test_rules_bound_a_measure_from_a_length_on(spark):
    docs = make_docs(spark, [(1, "one two three"), (2, "one # two"), (3, "#"), (4, None), (5, "one # " * 3)])
    rules = [Rule("few", "n_words", least=2), Rule("signs", "symbol_share", most=0.4, from_words=4)]
    assert {r.id: (r.failed, r.kept) for r in quality(docs, rules).collect()} == {
        1: ([], True), 2: ([], True), 3: (["few"], False), 4: (["few"], False), 5: (["signs"], False)}
    assert all(r.kept for r in quality(docs, []).collect())


def test_ordinary_prose_passes_and_tables_of_symbols_fail(spark):
    prose = "The committee met on the first day of the month and agreed that the road to the harbour is to be closed for repairs."
    docs = make_docs(spark, [(1, prose), (2, prose.replace(" ", " | ")), (3, "short text")])
    assert {r.id: r.kept for r in quality(docs).collect()} == {1: True, 2: False, 3: False}


# -- resampling --------------------------------------------------------------

def drawn(docs, target, percent, shortest, buckets=10_000):
    def features(text):
        words = words_of(text)
        return len(words), [crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    rows = [(i, *features(text)) for i, text in docs]
    source, wanted = Counter(f for r in rows for f in r[2]), Counter(f for t in target for f in features(t)[1])
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in source}
    out = []
    for i, n, found in rows:
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), n))
    pool = sorted((r for r in out if r[4] >= shortest), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(pool[:len(pool) * percent // 100])}
    return Counter((*r[:4], ranks.get(r[0]) if r[4] >= shortest else None) for r in out)


@pytest.mark.parametrize("sizes", [(1 << 21, 1 << 18), (300, 7)], ids=["one block", "many blocks"])
def test_resampling(spark, monkeypatch, sizes):
    monkeypatch.setattr(resampling, "GROUP", sizes[0])
    monkeypatch.setattr(resampling, "BLOCK", sizes[1])
    texts = random_texts(2, 200)
    rows = list(enumerate(texts[20:])) + [(1000 + i, text) for i, (_, text) in enumerate(ODD)] + [(None, "a text without an id")]
    target = make_docs(spark, [(i, text) for i, text in enumerate(texts[:20] + [None, ""])])
    found = resampled(make_docs(spark, rows), target, percent=40, shortest=20).collect()
    assert Counter(tuple(r) for r in found) == drawn(rows, texts[:20], 40, 20)


def test_resampling_of_empty_tables(spark, empty):
    docs = make_docs(spark, [(1, "one two"), (2, None)])
    assert resampled(empty, docs).count() == 0
    assert {(r.id, r.n_features, r["rank"]) for r in resampled(docs, empty, shortest=1, percent=100).collect()} == {(1, 3, 1), (2, 0, None)}


def test_interning_keeps_ngrams_with_equal_keys_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64", lambda data, eights, starts, sizes: np.zeros(len(starts), np.uint64))
    text = "one two three one two " + "x" * 100 + "a " + "x" * 100 + "b " + "x" * 100 + "a"
    (table, _), = resampling.features([text])
    words = words_of(text)
    ngrams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    assert len(set(zip(ngrams, table.slots.tolist()))) == len(set(ngrams)) == len(set(table.slots.tolist()))


def test_hashes_of_slices():
    data = np.frombuffer(random.Random(3).randbytes(3000), np.uint8)
    starts, sizes = np.arange(0, 2900, 7), np.arange(415) % 90
    eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)).copy()
    slices = [data[a:a + n].tobytes() for a, n in zip(starts, sizes)]
    assert resampling.xxh64(data, eights, starts, sizes).tolist() == [xxh64_intdigest(s) for s in slices]
    assert resampling.checksums(data, starts, sizes).tolist() == [crc32(s) for s in slices]


# -- search ------------------------------------------------------------------

def ranked(docs, queries, k):
    held = [(i, Counter(words_of(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms, holders = sum(n > 0 for n in sizes), sum(sizes), Counter(w for _, c in held for w in c)
    out = set()
    for name, text in queries:
        scores = []
        for (i, counts), n in zip(held, sizes):
            factor = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (1_000_000_000 * counts[w] // (1000 * counts[w] + 8 * factor)) for w in set(words_of(text)) if w in counts)
            if score:
                scores.append((-score, i))
        out |= {(name, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("vocabulary", [20_000, 60])
def test_search(spark, vocabulary):
    texts = random_texts(4, 900)
    rows = list(enumerate(texts)) + [(5000 + i, text) for i, (_, text) in enumerate(ODD)] + [(9000 + i, texts[7]) for i in range(300)]
    queries = [(i, text) for i, text in enumerate(texts[:12])] + [(50, "the"), (51, "nowhere"), (52, None), (53, "!"), (54, "the word7 x1")]
    found = search(make_docs(spark, rows).repartition(3), make_docs(spark, queries), query_col="doc_id", vocabulary=vocabulary)
    assert {tuple(r) for r in found.collect()} == ranked(rows, queries, 10)


def test_search_without_documents_or_queries(spark, odd, empty):
    assert search(empty, odd, query_col="doc_id").count() == search(odd, empty, query_col="doc_id").count() == 0
    nameless = search(odd, make_docs(spark, [(None, "word"), (None, "text")]), query_col="doc_id").collect()
    assert Counter(r["rank"] for r in nameless) == {1: 2, 2: 1}
