"""Near-duplicate documents by HyperMinHash.

Every document gets registers of its 5-word shingles: the smallest hash in each bucket, kept as a
leading-zero count and some mantissa bits. Equal runs of registers (bands) bring candidates together,
the registers estimate the similarity of each pair, and pairs that may reach the threshold are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm.groups import connected_components, map_blocks, pair_blocks
from matchsheet.session import materialize

WIDTH = 5
REGISTERS = 400
# Highest share of pairs of just the asked similarity that may have no band in common.
MISSED = 2e-4
MANTISSA = 10
# Short documents spread their shingles anew for each band, longer ones for every ten bands. Sizes in
# between have both sets of registers, so any two documents that can be similar enough share one.
SHORT, LONG = 160, 128
BLOCK_ROWS = 1000
# Hashes that are sorted into buckets at once.
DEALT = 8192

_random = np.random.default_rng(20240229)
BYTES = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
SEEDS = _random.integers(1, 1 << 63, REGISTERS, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


UP, DOWN = _powers(BASE, 1 << 16), _powers(INVERSE, 1 << 16)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word runs, A to Z lower-cased.

    A shorter text is one shingle, and a text without words has none. Runs are hashed from one running sum
    over the text's bytes, so the cost doesn't grow with their width.
    """
    global UP, DOWN
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    if len(data) > len(UP):
        UP, DOWN = _powers(BASE, 2 * len(data)), _powers(INVERSE, 2 * len(data))
    sums = np.concatenate([[np.uint64(0)], (BYTES[data] * UP[:len(data)]).cumsum(dtype=np.uint64)])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    if len(words) >= WIDTH:
        starts, ends = starts[:len(words) - WIDTH + 1], ends[WIDTH - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    spans = (sums[ends] - sums[starts]) * DOWN[starts] + (ends - starts).astype(np.uint64)
    return np.unique(_mix(spans))


def banding(least: int) -> tuple[int, int]:
    """Number of bands, and registers in each, for pairs of a similarity of ``least`` percent or more.

    Bands are as wide as MISSED allows, so that few other pairs meet, and come in tens.
    """
    for rows in range(REGISTERS // 10, 1, -1):
        bands = REGISTERS // rows // 10 * 10
        if (1 - (least / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    return REGISTERS, 1


def registers(hashes: np.ndarray, spreads: int, buckets: int) -> np.ndarray:
    """Registers of ``spreads`` ways to deal the shingles into ``buckets`` buckets.

    A register is 0 for an empty bucket, else the leading zeros of its smallest hash (6 bits) above
    the MANTISSA bits that follow the first one. A short text's spreads are dealt together, as a call
    of NumPy costs more than the work on its few shingles.
    """
    out = np.zeros((spreads, buckets), np.uint16)
    edges = (np.arange(buckets, dtype=np.float64) * 2.0**32 / buckets).astype(np.uint64)
    together = max(1, DEALT // max(1, len(hashes)))
    for k in range(0, spreads, together):
        dealt = np.sort(_mix(hashes * SEEDS[k:min(k + together, spreads), None]))
        bucket = np.searchsorted(edges, dealt >> np.uint64(32), "right") - 1
        smallest = np.diff(bucket, axis=1, prepend=-1) > 0
        spread, bucket, low = np.nonzero(smallest)[0], bucket[smallest], dealt[smallest]
        part, power = np.frexp((low - (edges[bucket] << np.uint64(32))).astype(np.float64) + 1)
        zeros = np.clip(64 - power, 0, 62).astype(np.uint16)
        mantissa = np.minimum((part - 0.5) * 2 ** (MANTISSA + 1), 2**MANTISSA - 1).astype(np.uint16)
        out[k + spread, bucket] = (zeros << MANTISSA | mantissa) + 1
    return out.ravel()


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key per band of ``rows`` registers; 0 where all its buckets are empty."""
    bands = found.reshape(-1, rows).astype(np.uint64)
    keys = np.zeros(len(bands), np.uint64)
    for column in bands.T:
        keys = _mix(keys * np.uint64(BASE) + column)
    return np.where(bands.any(1), keys | np.uint64(1), np.uint64(0))


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one document's registers with each row of others'.

    Buckets that are empty in both say nothing. Different smallest hashes agree in a register by
    chance about once in 3 * 2 ** MANTISSA times, which is taken out of the share that agrees.
    """
    used = ((one | others) > 0).sum(1)
    share = ((one == others) & (one > 0)).sum(1) / np.maximum(used, 1)
    chance = 1 / (3 * 2**MANTISSA)
    return (share - chance) / (1 - chance)


def named_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))


def signatures(docs: DataFrame, doc_id: str, text: str, least: int) -> DataFrame:
    """Per document: ``id, text_hash, n_shingles, set_hash, short, long`` (registers, null where the size needs none)."""
    bands, width = banding(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for value in batch.column("text"):
                    found = shingles(value.as_py())
                    n = len(found)
                    digest = np.array([np.bitwise_xor.reduce(found, initial=0), found.sum(dtype=np.uint64)], np.uint64).tobytes()
                    rows.append((n, digest, registers(found, bands, width).tobytes() if 0 < n < SHORT else None,
                                 registers(found, bands // 10, 10 * width).tobytes() if n >= LONG else None))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_hash"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary())))],
                    ["id", "text_hash", "n_shingles", "set_hash", "short", "long"])

    return named_texts(docs, doc_id, text).mapInArrow(
        run, "id long, text_hash long, n_shingles long, set_hash binary, short binary, long binary")


def candidate_links(distinct: DataFrame, least: int) -> DataFrame:
    """Links from each document to the smallest id of every band it shares with another.

    They only gather documents to compare: any two that share a band end up in one component.
    """
    bands_each, width = banding(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                for kind in ("short", "long"):
                    batch = whole.slice(at, 250).select(["id", kind]).drop_null()
                    if batch.num_rows:
                        found = np.frombuffer(b"".join(batch.column(kind).to_pylist()), np.uint16)
                        keys = band_keys(found, width).reshape(-1, bands_each)
                        named = (keys * np.uint64(2 * bands_each) + np.arange(bands_each, dtype=np.uint64) * np.uint64(2)
                                 + np.uint64(kind == "long"))
                        doc, band = np.nonzero(keys)
                        ids, named = batch.column("id").take(pa.array(doc)), pa.array(named[doc, band].view(np.int64))
                        yield pa.RecordBatch.from_arrays([ids, named], ["id", "band"])

    bands = materialize(distinct.select("id", "short", "long").mapInArrow(run, "id long, band long"), "bands")
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return bands.join(shared.select("band", "first"), "band").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()


def confirmed_links(members: DataFrame, least: int) -> DataFrame:
    """Links of similarity ``least`` percent or more inside each block of documents with text and registers.

    Only documents not joined yet, directly or through others, are compared: first those whose estimate
    reaches ``least``, then those that may reach it within the estimate's error, always on their full sets.
    So every class stays connected, a group of near copies is settled by comparing each with the first of
    them, and at most one link per member is returned for a block, never all pairs.
    """
    margin = 4 * (least / 100 * (1 - least / 100) / 300) ** 0.5  # four standard deviations of the estimate
    bands, width = banding(least)

    def compare(block: pa.Table) -> pa.RecordBatch:
        ids, side = block["id"].to_numpy(), block["block"].to_numpy()
        sets = [shingles(t.as_py()) for t in block["text"]]
        sizes = np.array([len(s) for s in sets])
        marks = []
        for kind in ("short", "long"):
            rows = [r.as_py() for r in block[kind]]
            marks.append((np.array([r is not None for r in rows]),
                          np.array([np.frombuffer(r or bytes(2 * bands * width), np.uint16) for r in rows])))
        apart = block["lo"][0].as_py() != block["hi"][0].as_py()
        joined, links = np.arange(len(ids)), []
        for floor in (least / 100, least / 100 - margin):
            for i in range(len(ids) - 1):
                rest = slice(i + 1, None)
                close = (joined[rest] != joined[i]) & (100 * np.minimum(sizes[i], sizes[rest]) >= least * np.maximum(sizes[i], sizes[rest]))
                if apart:
                    close &= side[rest] != side[i]
                if not close.any():
                    continue
                near = np.zeros(len(close), np.float32)
                for has, found in marks:
                    if has[i]:
                        both = np.flatnonzero(close & has[rest])
                        near[both] = np.maximum(near[both], estimate(found[i], found[i + 1 + both]))
                good = np.flatnonzero(near >= floor)
                for j in i + 1 + good[np.argsort(-near[good], kind="stable")]:
                    if joined[j] != joined[i]:
                        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * common >= least * (sizes[i] + sizes[j] - common):
                            joined[joined == joined[j]] = joined[i]
                            links.append((ids[i], ids[j]))
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return map_blocks(members, "component_id", compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``least`` percent.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``. The class is named by
    its smallest id. Documents with equal shingle sets count as one until the end, so copies cost
    nothing however many there are. Texts without words are linked with nothing. Of rows with one
    id, all share a class if any does; rows with a null id are compared with nothing and kept.
    """
    signed = materialize(signatures(docs, doc_id, text, least), "signatures")
    usable = signed.where("id is not null and n_shingles > 0")
    distinct = usable.groupBy("set_hash", "n_shingles").agg(
        F.min_by(F.struct("id", "text_hash", "short", "long"), "id").alias("d")).select("set_hash", "n_shingles", "d.*")
    distinct = materialize(distinct, "distinct-sets")
    groups = materialize(connected_components(candidate_links(distinct, least)), "candidates")
    dealt = pair_blocks(groups, "component_id", "id", BLOCK_ROWS).join(distinct.drop("set_hash", "n_shingles"), "id")
    members = named_texts(docs, doc_id, text).join(dealt, ["id", "text_hash"])
    links = confirmed_links(members, least)
    first = distinct.select("set_hash", "n_shingles", F.col("id").alias("b"))
    copies = usable.join(first, ["set_hash", "n_shingles"]).where("id <> b").select(F.col("id").alias("a"), "b")
    classes = connected_components(links.union(copies))
    return signed.join(classes, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept")).withColumn("kept", F.coalesce("kept", F.lit(True)))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document, at a similarity of 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), least=85)
