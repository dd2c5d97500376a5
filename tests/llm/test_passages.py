"""Benchmark passages, repeated lines and personal data against brute force."""

import os
import random
import re
from collections import Counter

from posttrends.llm.decontamination import contamination, drop_contaminated, find_passages
from posttrends.llm.personal_data import personal_data
from posttrends.llm.repeated_lines import deduplicated_lines, repeated_lines, without_repeated_lines
from tests.llm.conftest import ODD, make_docs

ITEM = "item_id string, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(30)}" for _ in range(n)]
    items = [("a", " ".join(some(25))), ("b", " ".join(some(12))), ("b2", None), ("c", "Only four words here"), ("d", ""), ("e", "...")]
    items.append(("a copy", items[0][1]))
    texts = [None, "", "only FOUR, words-here!", "only four words"]
    for _ in range(40):
        item = words(rng.choice(items[:2])[1])
        at, size = rng.randrange(5), rng.choice([6, 9, 10, 11, 20])
        texts.append(" ".join(some(rng.randrange(20)) + item[at:at + size] + some(rng.randrange(20)) + item[:10] * rng.randrange(2)))
    expected = []
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(10, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == item[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(name)
        expected.append((i, len(own), len(hit), sorted(found)))
    docs, bench = make_docs(spark, enumerate(texts)), spark.createDataFrame(items, ITEM)
    assert sorted(map(tuple, contamination(docs, bench).collect())) == expected
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {i for i, _, hit, _ in expected if not hit}


def test_contamination_of_a_text_with_very_many_matches(spark):
    docs = make_docs(spark, [(1, "word " * 100_000)])
    assert [tuple(r) for r in contamination(docs, spark.createDataFrame([("a", "word")], ITEM)).collect()] == [(1, 100_000, 100_000, ["a"])]


def test_proximity_matches_allow_words_to_stand_off(spark):
    items = spark.createDataFrame([("a", "red green blue black white")], ITEM)
    docs = make_docs(spark, [(1, "red green blue black white"), (2, "red green very blue black white"), (3, "white red green blue"),
                             (4, "red green a b c blue black white")])
    found = lambda slack: {r.id for r in (lambda rows, hits: rows.join(hits, "row"))(*find_passages(docs, items, slack=slack)).collect()}
    assert found(0) == {1}
    assert found(1) == {1, 2}


def test_a_contaminated_row_without_an_id_takes_no_other_along(spark):
    docs = make_docs(spark, [(None, "it says one two here"), (None, "a clean text")])
    assert [r.text for r in drop_contaminated(docs, spark.createDataFrame([("a", "one two")], ITEM)).collect()] == ["a clean text"]


def test_contamination_of_odd_and_empty_tables(spark, odd, empty):
    bench = spark.createDataFrame([("a", "one two")], ITEM)
    assert contamination(odd, bench).where("n_hit > 0").count() == 2
    assert contamination(odd, bench.limit(0)).where("n_hit = 0").count() == len(ODD)
    assert contamination(empty, bench).count() == 0
    assert drop_contaminated(odd, bench).columns == odd.columns


def test_later_copies_of_line_runs_go(spark):
    docs = make_docs(spark, [(1, "a\nb\nc\nx"), (2, "y\na\nb\n\nc\nz"), (3, "a\nq\nb"), (4, "r\nr\nr\nr\nr"), (5, None), (6, ""), (7, "b\nc")])
    found = {r.doc_id: (r.text, r.n_deleted) for r in without_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc\nx", 0), 2: ("y\n\nz", 3), 3: ("a\nq\nb", 0), 4: ("r\nr", 3), 5: (None, 0), 6: ("", 0), 7: ("", 2)}
    assert {(r.id, r.line) for r in repeated_lines(docs, n=3).collect()} == {(2, 1), (2, 2), (2, 4)}  # in the fourth text a second run of three has no room


def test_one_long_line_shared_by_unique_documents_goes(spark, scratch):
    shared = " ".join(f"w{i}" for i in range(150))
    make_docs(spark, [(1, f"a\n{shared}\nb"), (2, f"c\n{shared}\nd")]).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {r.doc_id: (r.text, r.n_deleted) for r in deduplicated_lines(spark, scratch).collect()}
    assert found == {1: (f"a\n{shared}\nb", 0), 2: ("c\nd", 1)}


def test_lines_of_odd_and_empty_tables(odd, empty):
    found = without_repeated_lines(odd)
    assert Counter(r.text for r in found.collect()) == Counter(text for _, text in ODD)
    assert without_repeated_lines(empty).count() == 0


def test_longest_repeated_runs_equal_brute_force(spark):
    rng = random.Random(5)
    passage = [f"shared {i}" for i in range(11)]  # longer than any power of two that it holds
    texts = [passage, ["own", *passage[2:], "end"], *([rng.choice("abcd") for _ in range(9)] for _ in range(6))]
    places = [(d, i) for d, lines in enumerate(texts) for i in range(len(lines))]

    def longest(d, i):
        return max(n for n in range(len(texts[d]) - i + 1)
                   if n == 0 or any((e, j) != (d, i) and texts[e][j:j + n] == texts[d][i:i + n] for e, j in places))

    seen, expected = set(), Counter()
    for d, i in places:
        if texts[d][i] in seen:
            expected[d] = max(expected[d], longest(d, i))
        seen.add(texts[d][i])
    found = without_repeated_lines(make_docs(spark, [(d, "\n".join(lines)) for d, lines in enumerate(texts)]), n=1)
    assert {r.doc_id: r.longest_run for r in found.collect()} == {d: expected[d] for d in range(len(texts))}
    assert expected[1] == 9


# All addresses and numbers below are made up for the test.
PERSONAL = ["mail a.b+c@mail.example.com, a@b.c_d@e.fg or x@y", "10.0.0.1 and 1.2.3.4.5.6.7.8 but not 256.1.1.1",
            "card 4111 1111-1111 1111 or 4111111111111112", "call +1 (555) 010-9999 or +49 30 1234", "", None, "漢字🎉 a@b.cd"]


def test_personal_data_by_form(spark):
    found = {r.id: [tuple(s) for s in r.base] for r in personal_data(make_docs(spark, enumerate(PERSONAL))).collect()}
    part = lambda i: [(kind, PERSONAL[i][a:b]) for kind, a, b in found[i]]
    assert part(0) == [(0, "a.b+c@mail.example.com"), (0, "a@b.c"), (0, "_d@e.fg")]
    assert part(1) == [(1, "10.0.0.1"), (1, "1.2.3.4"), (1, "5.6.7.8")]
    assert part(2) == [(2, "4111 1111-1111 1111")]
    assert part(3) == [(3, "+1 (555) 010-9999"), (3, "+49 30 1234")]
    assert part(4) == part(6)[1:] == [] and found[5] == []
    assert part(6) == [(0, "a@b.cd")]


def plain_spans(text):
    """The spans of every kind by plain regular expressions."""
    digits = lambda value: re.sub("[^0-9]", "", value)

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    return [(i, *m.span()) for i, (pattern, check) in enumerate(kinds) for m in re.finditer(pattern, text) if check(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", " ", "  ", "+", "1", "25", "255", "300", "(", ")", "_", "é", "🎉", "\n", "4111 1111 1111 1111",
             "4111-1111", "10.0.0.1", "x@y.zz", "+49 30 1234"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(600)]
    texts += ["a1@b.cd +49 30 1234567 " * 1500, "4111 1111 1111 1111, 10.0.0.1 " * 700]  # more matches than a block holds
    found = {r.id: [tuple(s) for s in r.base] for r in personal_data(make_docs(spark, enumerate(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == [plain_spans(text) for text in texts]


def test_personal_data_by_context(spark):
    """Invented numbers without a plus sign follow the words that phone numbers follow."""
    rows = [(i, f"please call me +49 30 10{i:04d}") for i in range(60)] + [(99, "please call me 030-555-0199"), (100, "version of 030-555-0200")]
    found = {r.id: [tuple(s) for s in r.spans] for r in personal_data(make_docs(spark, rows)).collect()}
    assert found[99] == [(3, 15, 27)]
    assert found[100] == []


def test_personal_data_of_odd_and_empty_tables(odd, empty):
    assert personal_data(odd).count() == len(ODD)
    assert personal_data(empty).count() == 0
