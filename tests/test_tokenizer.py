"""Tokenizer patterns against worked cases and a brute-force scanner."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from posttrends.functions.text import hashtags_of, tokens_of

CASES = [
    ("RT @Some_One: #Music #music", "#music #music", "rt some_one #music #music"),
    ("#top10 #a_b #2018", "", "top10 a_b 2018"),
    ("#one#two x#no ##yes", "#one #yes", "#one two x no #yes"),
    ("#skip; #keep!", "#keep", "skip #keep"),
    ("it's don’t", "", "it's don t"),
    ("'quoted' dogs'", "", "quoted dogs"),
    ("#band's song", "#band", "#band 's song"),
    ("#band's song isn't", "#band", "#band s song isn't"),
    ("https://ex.co/AbC, next", "", "https://ex.co/abc, next"),
    ("http://ex.co/x#frag", "", "http://ex.co/x frag"),
    ("http://ex.co/#top", "#top", "http://ex.co/ #top"),
    ("https…", "", "https"),
    ("niño #café 日本語 ok", "", "ok"),
    ("l'été", "", "l'"),
    ("❤️#love", "#love", "#love"),
    ("", "", ""),
]


def _word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"


def _boundary(s: str, i: int) -> bool:
    before = i > 0 and _word(s[i - 1])
    after = i < len(s) and _word(s[i])
    return before != after


LINE_BREAKS = "\n\r\u0085\u2028\u2029"
URL_CHARS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!") | {chr(c) for c in range(ord("$"), ord("_") + 1)}
WORD_CHARS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_'")


def _tag_at(s, i):
    if s[i] != "#" or (i > 0 and _word(s[i - 1])):
        return None
    j = i + 1
    while j < len(s) and "a" <= s[j] <= "z":
        j += 1
    if j == i + 1 or (j < len(s) and (_word(s[j]) or s[j] == ";")):
        return None
    return s[i:j]


def _url_at(s, i):
    for prefix in ("https://", "http://"):
        if s.startswith(prefix, i):
            j = i + len(prefix)
            while j < len(s) and s[j] in URL_CHARS:
                j += 1
            if j > i + len(prefix):
                return s[i:j]
    return None


def _word_at(s, i):
    if s[i] == "'":
        rest = s[i + 1:]
        line_end = min([rest.find(c) for c in LINE_BREAKS if c in rest] or [len(rest)])
        if "'" in rest[:line_end]:
            return None
    if not _boundary(s, i):
        return None
    j = i
    while j < len(s) and s[j] in WORD_CHARS:
        j += 1
    while j > i and not _boundary(s, j):
        j -= 1
    return s[i:j] if j > i else None


def brute_tokens(text):
    """Left-to-right scan: URL, then hashtag, then word; else advance one."""
    s, i, out = text.lower(), 0, []
    while i < len(s):
        for finder in (_url_at, _tag_at, _word_at):
            hit = finder(s, i)
            if hit:
                out.append(hit)
                i += len(hit)
                break
        else:
            i += 1
    return out


def brute_hashtags(text):
    s, i, out = text.lower(), 0, []
    while i < len(s):
        hit = _tag_at(s, i)
        if hit:
            out.append(hit)
            i += len(hit)
        else:
            i += 1
    return out


def _spark_tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", hashtags_of(F.col("t")).alias("h"), tokens_of(F.col("t")).alias("k")).collect()
    return {r.i: (r.h, r.k) for r in rows}


def test_worked_cases(spark):
    got = _spark_tokens(spark, [c[0] for c in CASES])
    for i, (text, tags, toks) in enumerate(CASES):
        assert got[i][0] == (tags.split() if tags else []), text
        assert got[i][1] == (toks.split() if toks else []), text


def test_brute_force_agrees_on_worked_cases():
    for text, tags, toks in CASES:
        assert brute_tokens(text) == (toks.split() if toks else []), text
        assert brute_hashtags(text) == (tags.split() if tags else []), text


ALPHABET = list("aZ#@_'; ,.:/!$~éñ日’❤️1") + ["http://", "https://", "\n", "\t"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1, max_size=20))
def test_patterns_match_brute_force(spark, texts):
    got = _spark_tokens(spark, texts)
    for i, text in enumerate(texts):
        assert got[i][1] == brute_tokens(text), repr(text)
        assert got[i][0] == brute_hashtags(text), repr(text)


def test_real_post_texts_match_brute_force(spark, sf001):
    from posttrends.sources import feed as raw
    from posttrends.sources.tables import read_table

    posts = raw.parse_posts(read_table(spark, sf001, "feed_lines").select("line_id", "value"))
    rows = posts.select("text", hashtags_of(F.col("text")).alias("h"), tokens_of(F.col("text")).alias("k")) \
        .where(F.col("text").isNotNull()).collect()
    assert rows
    for r in rows:
        assert r.k == brute_tokens(r.text), r.text
        assert r.h == brute_hashtags(r.text), r.text


def test_mentions(spark):
    """Made-up texts: word characters beside a name, a URL with '@', and a word before a URL."""
    from pyspark.sql import functions as F

    from posttrends.functions.text import mentions_of

    cases = {"RT @Ana: hi @bo_1 @bo_1": ["ana", "bo_1", "bo_1"], "@ANA's": ["ana"], "x@ana": [], "@ni\u00f1o": [],
             "http://ex.co/@ana @cy": ["cy"], "@ @@dee": ["dee"], None: None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r.m for r in df.select(mentions_of(F.col("t")).alias("m")).collect()] == list(cases.values())
