"""Quality rules as a short-circuit cascade of DataFrame expressions.

Every rule names documents to reject. On a small sample, each rule's cost (time) and selectivity
(share rejected) are measured; the rules then run in order of rejections per cost, and a document
that one rule rejects is not shown to the rest. The order changes the speed and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS, SAMPLE_FILES = 1000, 4


class Rule(NamedTuple):
    name: str
    rejects: Column


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it for every element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text.

    Sorting the windows by hash brings equal ones together; each repeated window then adds the words
    that the one before it, in text order, didn't cover.
    """
    def windows(w: Column) -> Column:
        ahead = F.transform(F.slice(w, 1, F.greatest(F.size(w) - width + 1, F.lit(0))),
                            lambda first, i: F.struct(F.xxhash64(first, *(w[i + k] for k in range(1, width))).alias("h"), i.alias("i")))
        return F.sort_array(ahead)

    def repeats(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["total"] + F.least(F.lit(width), p - a["last"])).alias("total")))["total"]

    return covered(bound(bound(words, windows), repeats))


def measure_text(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Whole texts are read. A null or empty text counts 0 throughout. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(words_of(), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    return docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.r").cast("long"),
    }).drop("_counts")


def default_rules() -> list[Rule]:
    """Rules over the counts of :func:`measure_text` and over the text itself."""
    text = F.coalesce("text", F.lit(""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words") * 3),
        Rule("repeated_lines", F.col("n_dup_lines") * 10 > F.size(F.split(text, "\n")) * 4),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("few_letters", F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) * 2 < F.col("word_chars")),
    ]


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def sample_texts(docs: DataFrame) -> DataFrame:
    """Up to SAMPLE_ROWS texts from SAMPLE_FILES files, evenly spaced over the input's files.

    If the files name the texts otherwise than ``docs`` does, the rows of ``docs`` are taken as they come.
    """
    files = sorted(docs.inputFiles())
    few = files[::max(1, len(files) // SAMPLE_FILES)][:SAMPLE_FILES]
    source = docs.sparkSession.read.parquet(*few) if few and all(f.endswith(".parquet") for f in few) else docs
    return (source if "text" in source.columns else docs).select("text").limit(SAMPLE_ROWS)


def order_rules(docs: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second of work, as measured on a sample of ``docs``."""
    sample = materialize(measure_text(sample_texts(docs)), "quality-sample")

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rejects, 1))).first()[0]
        return time.perf_counter() - began, rejected

    idle, _ = timed(F.length("text") < 0)
    worth = {}
    for rule in rules:
        took, rejected = timed(rule.rejects)
        worth[rule.name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rule`` (null if none) and ``kept`` to every document."""
    chain = F.when(F.col("base_failed"), "base")
    for rule in order_rules(docs, default_rules() if rules is None else rules):
        chain = chain.when(rule.rejects, rule.name)
    measured = measure_text(docs).withColumn("base_failed", base_failed())
    return measured.withColumn("failed_rule", chain).withColumn("kept", F.col("failed_rule").isNull())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
