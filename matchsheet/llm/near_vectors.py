"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors again and again along a random direction, and vectors close to a split go
to both sides. Vectors that share a leaf in any tree are compared, confirmed by cosine and united.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm.groups import Forest, connected_components, map_blocks, pair_blocks
from matchsheet.session import materialize

SAMPLE_ROWS = 20_000
TREES, LEAF_ROWS, SPILL = 6, 1000, 0.015
BLOCK_ROWS = 2000


class Split(NamedTuple):
    direction: np.ndarray
    at: float
    below: "Split | int"
    above: "Split | int"


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of components: rows that can be compared, and their vectors scaled to length 1.

    Null and zero vectors, and those with null or non-finite components, can't. The scaled vectors
    are in double precision.
    """
    values = column.to_pylist()
    of_width: dict[int, list[int]] = {}
    for i, v in enumerate(values):
        if v and None not in v:
            of_width.setdefault(len(v), []).append(i)
    for rows in of_width.values():
        found = np.array([values[i] for i in rows], np.float64)
        peak = np.abs(found).max(1)
        good = np.isfinite(peak) & (peak > 0)
        found = found[good] / peak[good, None]
        yield np.array(rows, np.int64)[good], found / np.linalg.norm(found, axis=1, keepdims=True)


def plant(sample: np.ndarray, leaf: int, seed: int) -> Split | int:
    """One tree over a sample, down to ``leaf`` rows; leaves are numbered from 0.

    A split leaves a node whole if it would send over a third of it to both sides: such a node is
    a dense cluster that no direction cuts well, and its rows are compared in blocks.
    """
    random, leaves = np.random.default_rng(seed), iter(range(1 << 62))

    def grow(rows: np.ndarray) -> Split | int:
        if len(rows) <= leaf:
            return next(leaves)
        for _ in range(5):
            direction = random.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            place = rows @ direction
            at = float(np.quantile(place, random.uniform(0.4, 0.6)))
            below, above = place < at + SPILL, place >= at - SPILL
            if (below & above).mean() < 1 / 3:
                return Split(direction, at, grow(rows[below]), grow(rows[above]))
        return next(leaves)

    return grow(sample)


def leaves_of(tree: Split | int, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the positions of the vectors that reach it."""
    open_nodes = [(tree, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        if isinstance(node, Split):
            place = vectors[rows] @ node.direction
            open_nodes += [(node.below, rows[place < node.at + SPILL]), (node.above, rows[place >= node.at - SPILL])]
        elif len(rows):
            yield node, rows


def similar_vectors(rows: DataFrame, vec_id: str, vector: str, least: float = 0.95, leaf_rows: int = LEAF_ROWS,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Classes of vectors linked by a cosine of at least ``least``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable) and ``kept``. Vectors that can't be compared, and rows with a null id, have
    no links, and vectors with different numbers of components aren't compared with each other. Rows that
    repeat an id count as separate vectors, but share its class.

    The trees, a forest for each number of components, are fitted on about ``sample_rows`` vectors in all
    and index every row. Links are counted in a second
    pass inside each class, where every pair is compared once, in blocks of bounded size.
    """
    spark = rows.sparkSession
    source = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for good, units in unit_vectors(batch.column("v")):
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(good)), pa.array([u.tobytes() for u in units], pa.binary())], ["id", "v"])

    units = materialize(source.mapInArrow(clean, "id long, v binary").withColumn("row", F.monotonically_increasing_id()), "units")
    total = units.count()
    part = int(min(1.0, sample_rows / max(total, 1)) * 1_000_000)
    picked = units.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < part).orderBy("row").select("v").collect()
    samples: dict[int, list[np.ndarray]] = {}
    for r in picked:
        samples.setdefault(len(r["v"]) // 8, []).append(np.frombuffer(r["v"]))
    leaf = max(16, leaf_rows * len(picked) // max(total, 1))
    forests = spark.sparkContext.broadcast(
        {width: [plant(np.array(sample), leaf, seed) for seed in range(TREES)] for width, sample in samples.items()})

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(v.as_py()) for v in batch.column("v")]
            widths = np.array([len(v) for v in found])
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                vectors = np.array([found[i] for i in rows])
                # A width too rare for the sample is one leaf.
                for number, tree in enumerate(forests.value.get(width, [0])):
                    for leaf, reached in leaves_of(tree, vectors):
                        at = pa.array(rows[reached])
                        name = (leaf * TREES + number) << 32 | width
                        yield pa.RecordBatch.from_arrays([batch.column("row").take(at), batch.column("id").take(at), pa.array(np.full(len(at), name)),
                                                          batch.column("v").take(at)], ["row", "id", "leaf", "v"])

    def blocks(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
        vectors = np.array([np.frombuffer(v.as_py()) for v in block["v"]])
        return block["id"].to_numpy(), vectors, block["block"].to_numpy(), block["lo"][0].as_py() != block["hi"][0].as_py()

    def unite(block: pa.Table) -> pa.RecordBatch:
        ids, vectors, side, apart = blocks(block)
        sets, links = Forest(len(ids)), []
        for start in range(0, len(ids), 500):
            near = vectors[start:start + 500] @ vectors.T >= least
            if apart:
                near &= side[start:start + 500, None] != side
            for i, j in np.argwhere(np.triu(near, start + 1)):
                if sets.join(start + int(i), int(j)):
                    links.append((ids[start + i], ids[j]))
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def count(block: pa.Table) -> pa.RecordBatch:
        ids, vectors, side, apart = blocks(block)
        found = np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 500):
            near = vectors[start:start + 500] @ vectors.T >= least
            if apart:
                near &= side[start:start + 500, None] != side
            else:
                near[np.arange(len(near)), start + np.arange(len(near))] = False
            found[start:start + 500] = near.sum(1)
        return pa.RecordBatch.from_arrays([block["row"].combine_chunks(), pa.array(found)], ["row", "n"])

    routed = materialize(units.mapInArrow(route, "row long, id long, leaf long, v binary"), "leaves")
    links = map_blocks(pair_blocks(routed, "leaf", "row", BLOCK_ROWS), "leaf", unite, "a long, b long")
    classes = materialize(connected_components(links), "vector-classes")
    # Rows that repeat an id can bring vectors of several widths into one class.
    members = materialize(units.join(classes, "id").withColumn("alike", F.concat_ws(":", "component_id", F.length("v"))), "members")
    counts = (map_blocks(pair_blocks(members, "alike", "row", BLOCK_ROWS), "alike", count, "row long, n long")
              .groupBy("row").agg(F.sum("n").alias("n_links")))
    known = units.select("row", "id").join(counts, "row").groupBy("id").agg(F.max("n_links").alias("n_links")).join(classes, "id")
    own = F.col(vec_id).cast("long")
    joined = rows.select(own.alias("id")).join(known, "id", "left")
    first = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         first.alias("component_id"), F.coalesce(F.col("id") == first, F.lit(True)).alias("kept"))


def vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate class of every stored embedding, at a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
