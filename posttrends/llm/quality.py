"""Quality rules for texts: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, the share of symbols, of
stop words, of repeated lines or of repeated word runs. All measures and rules
become columns of a single projection of built-in expressions; no function of
one's own sees a row, and nothing is shuffled.

Words are whatever stands between ASCII white space. A null text has no words
and fails the rule on length. Each row is judged by itself, also where ids
repeat or are null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.store import read

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 5  # words in a run that counts as repeated when it is found again


class Rule(NamedTuple):
    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0  # shorter texts pass: their shares mean little


RULES = (
    Rule("short", "n_words", least=10),
    Rule("repeated words", "repeated_share", most=0.2),
    Rule("repeated lines", "line_share", most=0.5),
    Rule("symbols", "symbol_share", most=0.1),
    Rule("word length", "word_length", least=2, most=14),
    Rule("stop words", "stop_share", least=0.02, from_words=50),
)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with", "as", "was", "by", "this", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "est", "dans", "pour", "qui", "sur",
    "der", "die", "das", "und", "zu", "den", "dem", "mit", "von", "ist", "im", "nicht", "ein", "eine", "auf",
    "el", "los", "las", "y", "se", "por", "con", "para", "del", "una", "no", "su", "al",
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeats(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def repeated_words(words: Column, n: int = RUN) -> Column:
    """The number of words in runs of ``n`` words that the text holds twice or
    more, the first occurrence included."""

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - at, F.lit(n))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def repeated(runs: Column) -> Column:
        """Starts of the runs that stand beside an equal one when sorted."""
        return F.array_sort(F.transform(
            F.filter(runs, lambda run, i: (run["run"] == F.get(runs, i + 1)["run"]).eqNullSafe(True)
                     | F.when(i > 0, run["run"] == F.get(runs, i - 1)["run"]).eqNullSafe(True)),
            lambda run: run["at"]))

    def counted(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(_repeats(runs) == 0, 0).otherwise(_with(_with(placed, repeated), covered))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when(F.size(words) <= n, 0).otherwise(_with(runs, counted))


def _measures(text: Column, words: Column, lines: Column, stop_words: Sequence[str]) -> dict[str, Column]:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": _removed(text, SYMBOLS),
        "n_lines": F.size(lines),
        "n_dup_lines": _repeats(lines),
        "n_repeat_words": repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*stop_words))),
    }
    return {name: value.cast("bigint") for name, value in counts.items()}


SHARES = {
    "repeated_share": ("n_repeat_words", "n_words"),
    "line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "stop_share": ("n_stop_words", "n_words"),
}


def _broken(rule: Rule) -> Column:
    """Whether a text breaks a rule; measures that do not exist break none."""
    part = SHARES.get(rule.measure)
    value = F.try_divide(*map(F.col, part)) if part else F.col(rule.measure)
    low = F.lit(False) if rule.least is None else value < rule.least
    high = F.lit(False) if rule.most is None else value > rule.most
    return F.coalesce((F.col("n_words") >= rule.from_words) & (low | high), F.lit(False))


def quality(docs: DataFrame, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, the counts behind the measures, ``failed``
    (the names of the rules that the text breaks) and ``kept`` (whether none is)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.filter(F.split(text, SPACE), lambda word: word != "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"))
    measured = rows.select("id", *[value.alias(name) for name, value in
                                   _measures(F.col("text"), F.col("words"), F.col("lines"), stop_words).items()])
    failed = F.array_compact(F.array(*[F.when(_broken(rule), F.lit(rule.name)) for rule in rules]))
    return measured.withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it passes all rules.
    ``base_failed`` tells of the rules on length and on repeated words alone."""
    found = quality(read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", F.array(F.lit("short"), F.lit("repeated words"))).alias("base_failed"), "kept", "failed")
