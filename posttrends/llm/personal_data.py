"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They seed a bootstrapping step for identifiers of other forms: the
words before a seed make a pattern, a pattern's score for a kind is the share
of that kind among everything that it introduces, and a value's score grows
with the scores of the different patterns that introduce it. Scores of patterns
and values follow from each other over a few rounds; values that reach
``CONFIDENT`` are reported as further spans of that kind. A pattern needs
``SUPPORT`` different seeds, so chance neighbours decide nothing.

Positions count characters from 0; the end is exclusive. Null texts count as
empty. Each row is searched by itself, also where ids repeat or are null.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.store import read, stored

# The forms of each kind. Possessive quantifiers and the conditions on what
# stands before a match keep the time linear in the text; they change no match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Anything of six characters or more with a digit, as found between spaces.
VALUE = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}+"
KINDS = ("email", "ip", "card", "phone")

ROUNDS = 3
SUPPORT = 5
CONFIDENT = 0.9
BEFORE = 80  # characters in which the two words before a value are looked for
BLOCK = 256
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """``items`` in arrays of ``BLOCK``, so that no step copies a long array."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK)))


def spans(text: Column, pattern: str) -> Column:
    """``(start, end, value, before)`` of all matches of ``pattern``; ``before``
    is the end of the text before the match."""
    state = f"struct<at:int,last:string,out:{SPANS}>"

    def add(state_: Column, match: Column) -> Column:
        start = state_["at"] + F.length(match["gap"])
        before = F.right(F.concat(state_["last"], match["gap"]), F.lit(BEFORE))
        one = F.struct(start.alias("start"), (start + F.length(match["value"])).alias("end"), match["value"].alias("value"), before.alias("before"))
        return _with(one, lambda x: F.struct(
            x["end"].alias("at"), F.right(F.concat(x["before"], x["value"]), F.lit(BEFORE)).alias("last"),
            F.concat(state_["out"], F.array(x)).alias("out")).cast(state))

    def add_block(done: Column, block: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        start = F.struct(F.coalesce(last["at"], F.lit(0)).alias("at"), F.coalesce(last["last"], F.lit("")).alias("last"),
                         F.array().alias("out")).cast(state)
        return F.concat(done, F.array(F.aggregate(block, start, add)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = _with(found, lambda values: F.arrays_zip(values.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)).alias("gap")))
    return F.flatten(F.transform(F.aggregate(_with(matches, _blocks), F.array().cast(f"array<{state}>"), add_block), lambda x: x["out"]))


def _found(text: Column, pattern: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), spans(text, pattern)).otherwise(F.array().cast(SPANS))


def _apart(some: Column, others: Column) -> Column:
    """The spans of ``some`` that overlap none of ``others``; each block is
    compared with the blocks that it overlaps."""
    def bounds(block: Column) -> Column:
        return F.struct(F.array_min(F.transform(block, lambda x: x["start"])).alias("start"),
                        F.array_max(F.transform(block, lambda x: x["end"])).alias("end"), block.alias("spans"))

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def rest(block: Column, known: Column) -> Column:
        near = F.flatten(F.transform(F.filter(known, lambda b: overlap(b, block)), lambda b: b["spans"]))
        return _with(near, lambda spans_: F.filter(block["spans"], lambda x: ~F.exists(spans_, lambda k: overlap(k, x))))

    blocks = lambda items: F.transform(_with(items, _blocks), bounds)
    return _with(blocks(others), lambda known: F.flatten(F.transform(blocks(some), lambda block: rest(block, known))))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def by_form(text: Column) -> dict[str, Column]:
    """The matches of each kind that pass its check."""
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    checks = {
        "email": (EMAIL, lambda x: F.lit(True)),
        "ip": (IP, lambda x: F.regexp_like(x["value"], F.lit(rf"^{part}(?:\.{part}){{3}}$"))),
        "card": (CARD, lambda x: _digits(x["value"]).between(16, 19) & _luhn(x["value"])),
        "phone": (PHONE, lambda x: _digits(x["value"]).between(8, 15)),
    }
    return {kind: F.filter(_found(text, pattern), check) for kind, (pattern, check) in checks.items()}



def _confident(places: DataFrame) -> DataFrame:
    """``(value, kind)`` of the values that patterns introduce reliably."""
    links = stored(places.where("context != ''").groupBy("context", "value", "seed").agg(F.count("*").alias("n")), "links")
    kinds = F.explode(F.array(*map(F.lit, KINDS))).alias("kind")
    known = links.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    seeds = (links.where("seed is not null").groupBy("context", F.col("seed").alias("kind"))
             .agg(F.count_distinct("value").alias("seeds")).where(F.col("seeds") >= SUPPORT).drop("seeds"))
    everything = links.groupBy("context").agg(F.count_distinct("value").alias("all"))
    values, found = known, None
    for _ in range(ROUNDS):
        patterns = (links.select("context", "value").distinct().join(values, "value").groupBy("context", "kind")
                    .agg(F.sum("score").alias("total")).join(seeds, ["context", "kind"]).join(everything, "context")
                    .select("context", "kind", (F.col("total") / F.col("all")).alias("pattern")))
        found = stored(links.where("seed is null").select("context", "value").distinct().join(patterns, "context")
                       .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.least("pattern", F.lit(0.999)))))).alias("score")), "values")
        values = known.union(found)
    return found.where(F.col("score") >= CONFIDENT).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, ``base`` (spans found by their form)
    and ``spans`` (those and the ones found by their context), each a sorted
    list of ``(place of the kind in KINDS, start, end)``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", *[found.alias(kind) for kind, found in by_form(F.col("text")).items()],
                       _found(F.col("text"), VALUE).alias("other"))

    def places(spans_: str | Column, seed: Column) -> Column:
        return F.transform(spans_, lambda x: F.struct(
            seed.alias("seed"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
            F.lower(F.regexp_extract(x["before"], r"(\S+\s+\S+)\s*$", 1)).alias("context")))

    ends = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))
    known = F.array_sort(F.concat(*[F.transform(kind, ends) for kind in KINDS]))
    rows = rows.select("id", F.concat(*[places(kind, F.lit(kind)) for kind in KINDS],
                                      places(_apart(F.col("other"), known), F.lit(None).cast("string"))).alias("places"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "places")
    places = rows.select("row", F.inline("places"))
    more = (places.where("seed is null").join(_confident(places), "value")
            .groupBy("row").agg(F.collect_list(_span(F.col("kind"), F.col("start"), F.col("end"))).alias("more")))
    base = F.array_sort(F.transform(F.filter("places", lambda x: x["seed"].isNotNull()), lambda x: _span(x["seed"], x["start"], x["end"])))
    return (rows.select("row", "id", base.alias("base")).join(more, "row", "left")
            .select("id", "base", F.when(F.col("more").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def _span(kind: Column, start: Column, end: Column) -> Column:
    number = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    return F.struct(number.alias("kind"), start.alias("start"), end.alias("end"))


def _written(spans_: str) -> Column:
    name = lambda x: F.get(F.array(*map(F.lit, KINDS)), x["kind"])
    return F.array_join(F.transform(spans_, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the
    spans found by their form, and all spans."""
    found = personal_data(read(spark, data_dir, "documents"))

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[count(i, kind) for i, kind in enumerate(KINDS)], F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
