"""Repeated runs of lines, by prefix doubling over line numbers.

The corpus is one sequence of line ids, with a border after each document. Its
suffixes get ranks by distributed prefix doubling: the rank of the next 2m
lines comes from the ranks of two neighbouring runs of m. Suffixes with equal
rank at length ``n`` are the intervals of the suffix array whose longest common
prefix has at least ``n`` lines; overlapping intervals join into the maximal
repeated runs. The earliest copy of a run stays, in the order of document ids
and lines, and the lines of later copies are deleted.

Only ranks' equality matters here, so they are 64-bit hashes and no global sort
is needed. Lines that occur once cannot belong to a repeated run and are left
out before the first doubling. Blank lines are neither counted nor deleted.
With ``n`` at 1 a single line is a run: each line stays where it stands first.

How long the repeated runs are follows from the same ranks: lengths double until
no rank repeats, and each place then adds up the longest steps that still repeat.

Null texts have no lines and stay null. Rows that repeat both id and text are
one document. A null id comes first. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.store import read, stored


def repeated_lines(docs: DataFrame, n: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, mark, line, run)`` of every line that belongs to a later copy of a run
    of ``n`` lines or more; ``mark`` is a hash of the document's text and ``run``
    the length of the longest repeated run that such a copy begins."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.split(text_col, "\n").alias("lines"))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("line"), F.xxhash64(line).alias("rank"),
                                                             (F.trim(line) != "").alias("full")))
    lines = texts.select("id", "mark", F.posexplode(F.filter(numbered, lambda x: x["full"])).alias("at", "x"))
    lines = stored(lines.select("id", "mark", "at", "x.line", "x.rank"), "lines")
    often = lines.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    ranks = stored(lines.join(often, "rank").distinct(), "ranks")

    runs = _run_lengths(ranks)
    length = 1
    while length < n:
        step = min(length, n - length)  # the last doubling may overlap
        ranks, length = _longer(ranks, step), length + step
    place = F.struct("id", "mark", "at")
    first = ranks.groupBy("rank").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = ranks.join(first, "rank").where(
        ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark")) & (F.col("at") < F.col("first.at") + n)))
    copies = copies.select("id", "mark", "at").alias("a").join(runs.alias("b"), _same_place()).select("a.*", "b.length")
    covered = (copies.select("id", "mark", "length", F.explode(F.sequence("at", F.col("at") + n - 1)).alias("at"))
               .groupBy("id", "mark", "at").agg(F.max("length").alias("run")))
    return lines.alias("a").join(covered.alias("b"), _same_place()).select("a.id", "a.mark", "a.line", "b.run").distinct()


def _same_place() -> list[Column]:
    return [F.col("a.id").eqNullSafe(F.col("b.id")), F.col("a.mark") == F.col("b.mark"), F.col("a.at") == F.col("b.at")]


def _repeated(ranks: DataFrame, *same: str) -> DataFrame:
    """The places whose rank another place has too."""
    often = ranks.groupBy("rank", *same).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return ranks.join(often, ["rank", *same], "left_semi")


def _run_lengths(ranks: DataFrame) -> DataFrame:
    """``(id, mark, at, length)``: the longest repeated run of lines from each place
    on, given the ranks of all lines that repeat."""
    place = ["id", "mark", "at"]
    levels = [ranks.select(*place, "line", "rank")]
    while not levels[-1].isEmpty():
        levels.append(stored(_repeated(_longer(levels[-1], 2 ** (len(levels) - 1))), "ranks"))
    found = levels.pop().withColumn("length", F.lit(0))
    for k in reversed(range(len(levels))):
        # A length is a sum of ever smaller steps in one way only, so equal runs get equal ranks.
        later = levels[k].select(F.col("id").alias("id2"), F.col("mark").alias("mark2"), F.col("at").alias("at2"), F.col("rank").alias("rank2"))
        more = (found.join(later, F.col("id").eqNullSafe(F.col("id2")) & (F.col("mark") == F.col("mark2"))
                           & (F.col("at") + F.col("length") == F.col("at2")))
                .select(*place, F.xxhash64("rank", "rank2").alias("rank"), (F.col("length") + 2 ** k).alias("length")))
        known = levels[k].withColumn("length", F.lit(2 ** k)).unionByName(found, allowMissingColumns=True)
        longest = (known.select(*place, "length", "rank").unionByName(_repeated(more, "length").select(*place, "length", "rank"))
                   .groupBy(*place).agg(F.max(F.struct("length", "rank")).alias("x")))
        found = stored(longest.select(*place, "x.length", "x.rank"), "runs")
    return found.select(*place, "length")


def _longer(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks of runs that are ``step`` lines longer."""
    later = ranks.select(F.col("id").alias("id2"), F.col("mark").alias("mark2"), (F.col("at") - step).alias("at2"),
                         F.col("rank").alias("rank2"))
    return (ranks.join(later, F.col("id").eqNullSafe(F.col("id2")) & (F.col("mark") == F.col("mark2")) & (F.col("at") == F.col("at2")))
            .select("id", "mark", "at", "line", F.xxhash64("rank", "rank2").alias("rank")))


def without_repeated_lines(docs: DataFrame, n: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the later copies deleted from the texts, and the number of
    deleted lines in ``n_deleted``; ``longest_run`` is the length of the longest repeated run
    among them, 0 if there is none."""
    lost = (repeated_lines(docs, n, id_col, text_col).groupBy(F.col("id").alias("__id"), F.col("mark").alias("__mark"))
            .agg(F.collect_list("line").alias("__lines"), F.max("run").alias("__run")))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__mark"))
    numbered = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    rest = F.array_join(F.transform(F.filter(numbered, lambda x: ~F.array_contains("__lines", x["i"])), lambda x: x["line"]), "\n")
    return (docs.drop("n_deleted", "longest_run").join(lost, same, "left")
            .withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(rest))
            .withColumn("n_deleted", F.coalesce(F.size("__lines"), F.lit(0)))
            .withColumn("longest_run", F.coalesce("__run", F.lit(0))).drop("__id", "__mark", "__lines", "__run"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated lines, also of lines that
    repeat alone: a long passage is often one line between unique ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, n=1).select("doc_id", "n_deleted", "longest_run", "text")
