"""Find secrets in text: fixed patterns, and random-looking strings by two Markov models.

One character model is trained on random strings and one on ordinary identifiers. A candidate is
reported if its log-likelihood ratio per character pair says that it is random. All of it, training
included, is made of DataFrame functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm.quality import bound, sample_texts
from matchsheet.session import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}"
# Letters that stand alone between other kinds of characters: rare in identifiers, common in random strings.
LONE = r"(?<![a-z])[a-z](?![a-z])|(?<![A-Z])[A-Z](?![A-Za-z])"
PHRASE = r"\b[a-z]{2,}(?: [a-z]{2,}){2}\b"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
TRAINING_ROWS = 20_000


def pattern_spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches with their places, counted in code points.

    What lies between the matches gives the places: Spark has no function for them.
    """
    step = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    none = F.array().cast(SPAN)

    def add(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["out"], F.array(span)).alias("out"))

    found = F.aggregate(F.filter(step, lambda x: x["hit"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), none.alias("out")), add)["out"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans' characters, so that all other places stay the same."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        gap = text.substr(a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        spaces = F.repeat(F.lit(" "), s["end"] - F.greatest(a["at"], s["start"]))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], gap, spaces).alias("out"))

    blanked = bound(F.aggregate(F.sort_array(spans), start, add),
                    lambda a: F.concat(a["out"], text.substr(a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_base`` (spans of the fixed patterns) and ``_candidates`` (from what lies outside them) to the documents."""
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(pattern_spans(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)
    based = docs.withColumn("_base", F.concat(assign, pattern_spans(text, ACCESS, 1), pattern_spans(text, HEX, 2)))
    return based.withColumn("_candidates", bound(blank(text, F.col("_base")), lambda rest: pattern_spans(rest, CANDIDATE, 3)))


def labelled_strings(docs: DataFrame, found: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` strings or more each of label 1 (random) and 0 (ordinary).

    Random ones are values of found secrets and made-up base64 strings, so that letters and signs count
    as random too where all found secrets are numbers or digests. Ordinary ones are long identifiers,
    with digits or without, outside the found secrets; identifiers made of the texts' own words and a
    number, as most texts hold few, with a drawn line behind; and runs of one character.
    """
    value = F.regexp_replace("s.value", r"""(?i)^(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "")
    # The smallest hashes, so that every run takes the same ones; of the document too, as one secret may be in very many.
    named_by = [c for c, kind in found.dtypes if kind in ("bigint", "int", "string")]
    secrets = (found.select(*named_by, F.explode("_base").alias("s")).orderBy(F.xxhash64(*named_by, "s")).limit(rows)
               .select(value.alias("value"), F.lit(1).alias("label")))
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    made = docs.sparkSession.range(0, rows, 1, 1).select(
        F.when(F.col("id") % 2 == 0, digest).otherwise(F.translate(digest, "+/", "-_")).alias("value"), F.lit(1).alias("label"))
    rest = F.regexp_replace("text", f"{HEX}|{ACCESS}|{ASSIGN}", " ")
    sample = sample_texts(docs)
    plain = sample.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("value"),
                          F.lit(0).alias("label")).where(~F.col("value").rlike(LONE))
    phrase, number = F.col("phrase"), F.pmod(F.xxhash64("phrase"), F.lit(10_000))
    styles = F.array(*(F.translate(phrase, " ", sign) for sign in "_-/"), F.translate(F.initcap(phrase), " ", ""),
                     F.upper(F.translate(phrase, " ", "_")))
    sign = F.regexp_extract("name", "[_/-]", 0)
    named = (sample.select(F.explode(F.regexp_extract_all("text", F.lit(PHRASE), F.lit(0))).alias("phrase")).limit(rows)
             .select(F.get(styles, (number % 5).cast("int")).alias("name"), number.cast("string").alias("number"))
             .select(F.concat("name", sign, "number", F.repeat(sign, 4)).alias("value"), F.lit(0).alias("label")))
    runs = docs.sparkSession.createDataFrame([(c * 16, 0) for c in ALPHABET], "value string, label int")
    return secrets.union(made).union(plain.limit(rows)).union(named).union(runs)


def train(labelled: DataFrame, backing: float = 5.0) -> list[float]:
    """Log-likelihood ratio of each pair of ALPHABET's characters (random over ordinary), row by row.

    Each model's chance of a character after another one leans on how common the character is, with
    the weight of ``backing`` pairs; so a character that ordinary strings never hold still counts.
    Spark counts the pairs of the rows of ``value, label``; only those counts, one per pair at most,
    come to the driver. With no rows all ratios are 0.
    """
    place = lambda c: F.instr(F.lit(ALPHABET), c) - 1
    pairs = labelled.where(F.length("value") > 1).select("label", F.explode(
        F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.col("value").substr(i, F.lit(2)))).alias("pair"))
    counts = (pairs.select("label", place(F.substring("pair", 1, 1)).alias("a"), place(F.substring("pair", 2, 1)).alias("b"))
              .where("a >= 0 and b >= 0").groupBy("label", "a", "b").count().collect())
    n = len(ALPHABET)
    chances = []
    for label in (1, 0):
        seen, after, first = [0] * (n * n), [0] * n, [0] * n
        for row in counts:
            if row["label"] == label:
                seen[row["a"] * n + row["b"]] = row["count"]
                first[row["a"]] += row["count"]
                after[row["b"]] += row["count"]
        common = [(c + 1) / (sum(after) + n) for c in after]
        chances.append([(seen[a * n + b] + backing * common[b]) / (first[a] + backing) for a in range(n) for b in range(n)])
    return [log(yes / no) for yes, no in zip(*chances)]


def randomness(value: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a string."""
    ratios = F.split(F.lit(",".join(f"{x:.5f}" for x in table)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), value.substr(i, F.lit(1))) - 1
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1),
                        lambda i: F.get(ratios, place(i) * len(ALPHABET) + place(i + 1)))
    return F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, keep_text: bool = False, threshold: float = 0.5) -> DataFrame:
    """Add ``secrets`` to every document: spans of ``start, kind, end, value``, by start and kind.

    ``kind`` is a place in KINDS; places count code points and ends are exclusive. What a fixed
    pattern covers isn't reported twice; the rest of a string around it is judged alone. Null and empty texts have no spans. Without
    ``keep_text`` the texts are read once and dropped; with it they are read again after training,
    which costs less than storing or joining them.
    """
    found = materialize(with_candidates(docs).drop("text"), "candidates")
    table = train(labelled_strings(docs, found))
    added = F.filter("_candidates", lambda s: randomness(s["value"], table) > threshold)
    source = with_candidates(docs) if keep_text else found
    return source.withColumn("secrets", F.sort_array(F.concat("_base", added))).drop("_base", "_candidates")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= a["at"], F.concat(text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], gap).alias("out"))

    return bound(F.aggregate(spans, start, add), lambda a: F.concat(a["out"], text.substr(a["at"] + 1, F.length(text))))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))
