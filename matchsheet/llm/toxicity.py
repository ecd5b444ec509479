"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram is a feature that is present or not, scaled by its naive Bayes log-count ratio: how much
more often toxic training texts hold it than others do. A logistic regression on the scaled features
gives the weights. The model is one number per hashed n-gram, so scoring is a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import materialize

SIZES = (3, 4, 5, 6)
SLOTS = 1 << 20
TRAINING_ROWS = 8000
FEATURES = 4000
# A text counts as toxic from this score on.
TOXIC = 0.3


def ngram_slots(text: str | None) -> np.ndarray:
    """Hashed slots of a whole text's n-grams of lower-case UTF-8 bytes, repeats included.

    White space runs count as one space, and one is put at either end.
    """
    raw = " ".join(["", *(text or "").lower().split(), ""]).encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32) + 1
    rolled, found = data, []
    for n in range(2, SIZES[-1] + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
        if n in SIZES:
            found.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(12))
    return np.concatenate(found)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled texts, half of each class where there are enough, chosen by a hash of the id."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        part = int(min(1.0, rows / 2 / n) * 1_000_000)
        keep |= (F.col("_label") == value) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    return docs.select("doc_id", "text").join(F.broadcast(known.where(keep)), "doc_id").select("text", "_label")


def fit(sample: DataFrame, features: int = FEATURES) -> np.ndarray:
    """Weights per n-gram slot, with the intercept last, from a bounded sample of ``text, _label``.

    The log-count ratios come from document counts over the sample; the ``features`` slots with the
    strongest ratio for their count enter the regression. Without texts of both classes all weights
    are 0, and every score is a half.
    """
    sample = materialize(sample, "labelled")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("_label")):
                seen[label.as_py(), np.unique(ngram_slots(text.as_py()))] += 1
        used = np.flatnonzero(seen.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], ["slot", "no", "yes"])

    n = {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()}
    weights = np.zeros(SLOTS + 1)
    if len(n) < 2:
        return weights
    share = lambda c, k: (F.col(c) + 1) / F.lit(float(n[k] + 2))
    spread = F.sqrt(F.greatest(share("yes", 1), share("no", 0)))
    ratio = F.log(share("yes", 1) / share("no", 0))
    chosen = (sample.mapInArrow(counts, "slot long, no long, yes long").groupBy("slot")
              .agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")).where("no + yes >= 3")
              .select("slot", ratio.alias("ratio")).orderBy((F.abs(ratio) * spread).desc(), "slot").limit(features).collect())
    slots = np.array([r["slot"] for r in chosen], np.int64)
    ratios = np.array([r["ratio"] for r in chosen])
    position = np.full(SLOTS, -1, np.int32)
    position[slots] = np.arange(len(slots))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.packbits(np.isin(np.arange(len(slots)), position[ngram_slots(t.as_py())])).tobytes()
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("_label").cast(pa.int32())], ["present", "label"])

    table = sample.mapInArrow(rows, "present binary, label int").orderBy("present", "label").collect()
    x = np.unpackbits(np.array([np.frombuffer(r["present"], np.uint8) for r in table]), axis=1, count=len(slots)) * ratios.astype(np.float32)
    y = np.array([r["label"] for r in table], np.float32)
    weights[slots], weights[-1] = _regress(x, y)
    weights[slots] *= ratios
    return weights


def _regress(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty, by accelerated gradient steps; classes weigh the same."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    cost = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        vector = x.T @ (cost * (x @ vector))
        size = np.linalg.norm(vector) or 1.0
        vector /= size
    step = 1 / (0.25 * (size + 1) + penalty)
    ahead_w, ahead_b = w, b
    for k in range(rounds):
        error = cost * (1 / (1 + np.exp(-np.clip(x @ ahead_w + ahead_b, -30, 30))) - y)
        new_w, new_b = ahead_w - step * (x.T @ error + penalty * ahead_w), ahead_b - step * float(error.sum())
        pull = k / (k + 3)
        ahead_w, ahead_b, w, b = new_w + pull * (new_w - w), new_b + pull * (new_b - b), new_w, new_b
    return w, b


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; null and empty texts have no n-grams but get a score.

    Whole texts are read, 100 rows at a time; other columns pass through, but for an old ``score``.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                sums = []
                for value in batch.column(text):
                    slots = ngram_slots(value.as_py())
                    slots = np.unique(slots[table[slots] != 0])
                    sums.append(float(table[slots].sum(dtype=np.float64)) + float(table[-1]))
                scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id's digits leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(training_sample(docs, labels.where(~held_out()), "toxic"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= TOXIC).cast("int").alias("predicted"))
