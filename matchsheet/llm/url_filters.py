"""Allow or block pages by rules on their urls and by a list of blocked urls.

A listed url, such as ``example.com/shop/``, stands for its host and all subdomains, from that path on.
Lists may hold many millions of entries. A page only meets them in a join if a blocked Bloom filter,
which every task holds, doesn't rule out all beginnings of its url that an entry could equal.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import materialize

# A block of the filter has 8 words of 64 bits, and an entry sets one bit in each of them.
WORDS = 8
ENTRIES_PER_BLOCK = 32
# 8 MB. With more than 4 million entries, more pages pass the filter and the join sorts them out.
MOST_BLOCKS = 2**17

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
# Invented names of sites with advertising, gambling and the like.
UNWANTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
JUDGED = ["host", "path", "rule", "verdict"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def listed_urls(rules: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """One row per distinct entry: ``entry, labels, chars`` (of host and path) and what it decides.

    ``rules`` has ``rule`` and ``action`` (allow or block), ``blocked`` has ``url``. Hosts are put in lower
    case. An entry without a host is left out; if a rule is there with both actions, it blocks.
    """
    rows = rules.select(F.col("rule").alias("text"), "action", F.lit(True).alias("ruled"))
    if blocked is not None:
        rows = rows.union(blocked.select("url", F.lit("block"), F.lit(False)))
    host = F.translate(F.substring_index("text", "/", 1), ascii_uppercase, ascii_lowercase)
    path = F.substring("text", F.length(host) + 1, F.length("text"))
    rows = rows.where("text <> '' and text not like '/%'").select(
        F.concat(host, path).alias("entry"), F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("chars"), "action", "ruled")
    ruled = F.col("ruled")
    return rows.groupBy("entry", "labels", "chars").agg(
        F.max(F.when(ruled, F.struct("action", F.col("entry").alias("rule")))).alias("by_rule"), F.bool_or(~ruled).alias("blocked"))


def _place_and_bits(entry: Column) -> tuple[Column, list[Column]]:
    """Hash that picks the block of an entry, and the number of its bit in each word of the block."""
    second = F.xxhash64(entry, F.lit(1))
    return F.xxhash64(entry), [F.shiftrightunsigned(second, 6 * k).bitwiseAND(63).cast("int") for k in range(WORDS)]


def bloom_filter(entries: DataFrame) -> tuple[DataFrame, int]:
    """The filter as one row with an array of its blocks, and the number of blocks."""
    n = max(1, min(MOST_BLOCKS, -(-entries.count() // ENTRIES_PER_BLOCK)))
    place, bits = _place_and_bits(F.col("entry"))
    words = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(f"w{k}") for k, bit in enumerate(bits)]
    built = entries.groupBy(F.pmod(place, F.lit(n)).alias("id")).agg(*words)
    filled = entries.sparkSession.range(n).join(built, "id", "left").select(
        "id", F.array(*(F.coalesce(f"w{k}", F.lit(0)) for k in range(WORDS))).alias("words"))
    in_order = F.array_sort(F.collect_list(F.struct("id", "words")))
    return filled.agg(F.transform(in_order, lambda b: b["words"])), n


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages, in place of columns with these names.

    ``rules`` (``rule, action``) and ``blocked`` (``url``) are as in :func:`listed_urls`. Of the rules that
    fit a url, the longest decides, of equally long ones that with the longer host. Where none fits,
    ``rule`` is null and the verdict is block if a blocked url fits, else allow. A null url, or one without
    ``://``, has an empty host and path, which nothing fits. Repeated rows are kept; an empty table gives an
    empty one, and an empty list allows everything.

    Every page looks up the beginnings of its url that have as many host labels and path characters as some
    entry. The distinct sets of possible entries, far fewer than pages, are resolved by an exact join.
    """
    entries = materialize(listed_urls(rules, blocked), "listed-urls")
    blocks, n = bloom_filter(entries)
    host, path = url_parts(F.col(url))
    others = [c for c in pages.columns if c not in JUDGED]
    # Both are single values, read from the plan where they are used; each is used once, so that Spark doesn't
    # copy them into every row first.
    shapes = entries.agg(F.array_sort(F.collect_set(F.struct("labels", "chars"))))
    pages = pages.withColumns({"host": host, "path": path}).select(
        *others, "host", "path", shapes.scalar().alias("_shapes"), blocks.scalar().alias("_blocks"))
    labels, chars = F.size(F.split("host", r"\.")), F.length("path")
    fitting = F.filter("_shapes", lambda s: (s["labels"] <= labels) & (s["chars"] <= chars))
    start = lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring("path", 1, s["chars"]))

    def possible(entry: Column) -> Column:
        place, bits = _place_and_bits(entry)
        block = F.array(F.get("_blocks", F.pmod(place, F.lit(n)).cast("int")))
        return F.exists(block, lambda words: reduce(and_, (F.getbit(words[k], bit) == 1 for k, bit in enumerate(bits))))

    pages = pages.select(*others, "host", "path", F.filter(F.transform(fitting, start), possible).alias("_entries"))
    sets = pages.select("_entries").distinct()
    ruled = F.col("by_rule").isNotNull()
    # Written first, so that Spark knows its size, and may otherwise split a set that very many pages share.
    resolved = materialize(
        sets.select("_entries", F.explode("_entries").alias("entry")).join(entries, "entry").groupBy("_entries").agg(
            F.max_by("by_rule", F.when(ruled, F.struct(F.length("entry"), -F.col("chars")))).alias("_rule"),
            F.bool_or("blocked").alias("_blocked")), "resolved-urls")
    verdict = F.coalesce("_rule.action", F.when(F.col("_blocked"), "block"), F.lit("allow"))
    return pages.join(resolved, "_entries", "left").select(*others, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def _literal_rows(spark: SparkSession, rows: list[tuple[str, ...]], *names: str) -> DataFrame:
    structs = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's url by the rules and sites named above."""
    sites = [(f"{name}.example.{top}/",) for name in UNWANTED_SITES for top in ("com", "net", "org")]
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    verdicts = judge_urls(pages, _literal_rows(spark, RULES, "rule", "action"), _literal_rows(spark, sites, "url"))
    return verdicts.select("page_id", *JUDGED)
