"""Prefix tree of conversations, including those that branch off from another conversation.

A conversation's first turns get a fingerprint: the value, modulo a prime, of a polynomial whose
coefficients are the digests of its turns. Such fingerprints compose, so one of "the head of that
conversation, then the rest of this one" follows from the fingerprints of both without building
the text. A conversation of any length is scanned in parts, whose products are combined after.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchsheet.session import materialize

PRIME = 2**89 - 1
WIDTH = 12  # bytes of a fingerprint
EMPTY = bytes(WIDTH)
# Each is tried only if two different prefixes shared a fingerprint under the one before it.
BASES = (0x9E3779B97F4A7C15F39CC1, 0xC2B2AE3D27D4EB4F165667, 0xD6E8FEB86659FD93A5A5C3)
WORD = r"[^\x20\x09-\x0D]+"
IDS_HELD = 500

NODE = ["depth", "mark"]
TURNS = "part int, conv_id long, k long, mark binary, said binary, words long, upto long"
PATH = ["conv_id", *NODE, "said", "words", "upto"]


def turn_products(turns: DataFrame, base: int) -> DataFrame:
    """Number the turns of each conversation from 1 and give the fingerprint and words up to each.

    The rows are dealt out in order of conversation and turn, so a long one may fall into several
    parts. Each part is scanned on its own; of a conversation that goes on in the next part, the
    products so far (two rows a part at most) are then put before it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now, k, mark, upto = TaskContext.get().partitionId(), None, 0, 0, 0
        for batch in batches:
            ids, said, words = (batch.column(c).to_pylist() for c in ("conv_id", "said", "words"))
            numbers, marks, sums = [], [], []
            for conv, digest, count in zip(ids, said, words):
                if conv != now:
                    now, k, mark, upto = conv, 0, 0, 0
                k, mark, upto = k + 1, (mark * base + int.from_bytes(digest)) % PRIME, upto + count
                numbers.append(k)
                marks.append(mark.to_bytes(WIDTH))
                sums.append(upto)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), batch.column("conv_id"), pa.array(numbers, pa.int64()),
                 pa.array(marks, pa.binary()), batch.column("said"), batch.column("words"), pa.array(sums, pa.int64())],
                ["part", "conv_id", "k", "mark", "said", "words", "upto"])

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["conv_id", "turn", "said"]
    scanned = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, TURNS), "turns")
    ends = sorted(scanned.groupBy("part").agg(F.min("conv_id"), F.max("conv_id")).collect())
    cut = {a[2] for a, b in zip(ends, ends[1:]) if a[2] == b[1]}
    if not cut:
        return scanned
    last = F.max(F.struct("k", "mark", "upto")).alias("end")
    halves = scanned.where(F.col("conv_id").isin(*cut)).groupBy("conv_id", "part").agg(last).collect()
    before, carried = {}, []
    for conv, part, end in sorted(halves, key=lambda r: r[:2]):
        n, mark, upto = before.get(conv, (0, 0, 0))
        if n:
            carried.append((part, conv, n, mark.to_bytes(WIDTH), upto))
        mark = (mark * pow(base, end.k, PRIME) + int.from_bytes(end.mark)) % PRIME
        before[conv] = n + end.k, mark, upto + end.upto
    more = F.broadcast(scanned.sparkSession.createDataFrame(carried, "part int, conv_id long, _n long, _mark binary, _upto long"))
    moved = scanned.join(more, ["part", "conv_id"]).select(
        "part", "conv_id", (F.col("k") + F.col("_n")).alias("k"),
        composed(base)("mark", "_mark", F.lit(None).cast("binary"), "k").alias("mark"), "said", "words",
        (F.col("upto") + F.col("_upto")).alias("upto"))
    return scanned.join(more, ["part", "conv_id"], "left_anti").union(moved)


def composed(base: int):
    """Column function: a fingerprint whose head ``old`` is replaced by ``new``, ``after`` turns before its end."""

    @F.pandas_udf("binary")
    def replace_head(mark: pd.Series, new: pd.Series, old: pd.Series, after: pd.Series) -> pd.Series:
        value = lambda b: int.from_bytes(b or EMPTY)
        return pd.Series([m if n == o else ((value(m) + (value(n) - value(o)) * pow(base, int(a), PRIME)) % PRIME).to_bytes(WIDTH)
                          for m, n, o, a in zip(mark, new, old, after)], dtype=object)

    return replace_head


def branched_paths(own: DataFrame, branches: DataFrame, base: int) -> DataFrame:
    """A row per conversation and depth, from 0 (nothing said) on, after the branches were applied."""
    ids = own.where("k = 1").select("conv_id").join(branches.where("kept > 0"), "conv_id", "left")
    ids = ids.withColumn("kept", F.coalesce("kept", F.lit(0)))
    said = own.select(F.col("conv_id").alias("base_id"), "k", "mark", "said", "words", "upto")
    heads = ids.where("kept > 0").join(said, "base_id").where("k <= kept")
    rest = own.join(ids, "conv_id").where("k >= kept")
    joint = (heads.select("conv_id", F.struct("k", "mark", "upto").alias("new"), F.lit(None).alias("old"))
             .unionByName(rest.where("k = kept").select("conv_id", F.lit(None).alias("new"), F.struct("k", "mark", "upto").alias("old")))
             .groupBy("conv_id").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    after = F.col("k") - F.col("kept")
    upto = F.col("upto") + F.coalesce("new.upto", F.lit(0)) - F.coalesce("old.upto", F.lit(0))
    tails = rest.where("k > kept").join(joint, "conv_id", "left").select(
        "conv_id", (F.coalesce("new.k", F.lit(0)) + after).alias("depth"),
        composed(base)("mark", "new.mark", "old.mark", after).alias("mark"), "said", "words", upto.alias("upto"))
    nothing = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("mark"),
                         F.lit(None).cast("binary").alias("said"), *(F.lit(0).cast("long").alias(c) for c in ("words", "upto")))
    return heads.withColumn("depth", F.col("k")).select(*PATH).unionByName(tails).unionByName(nothing)


def parents(base: int):
    """Column function: the fingerprint of a prefix without its last turn."""
    undo = pow(base, -1, PRIME)

    @F.pandas_udf("binary")
    def shorten(mark: pd.Series, said: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else ((int.from_bytes(m) - int.from_bytes(s)) * undo % PRIME).to_bytes(WIDTH)
                          for m, s in zip(mark, said)], dtype=object)

    return shorten


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids are first joined to texts of some hundred, in tasks of near equal size, so that the task
    which digests a very common conversation reads few rows and holds one of them at a time.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        flat = lambda: pa.RecordBatch.from_pylist([{"depth": now[0], "mark": now[1], "first": held[0], "ids": ",".join(map(str, held))}])
        for batch in batches:
            out = []
            for depth, mark, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if (depth, mark) != now or len(held) == IDS_HELD:
                    if held:
                        out.append(flat())
                    now, held = (depth, mark), []
                held.append(conv)
            if out:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
        if held:
            yield flat()

    def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        flat = lambda done: pa.RecordBatch.from_pylist([{"depth": d, "mark": m, "ends_sha256": h} for (d, m), h in done])
        for batch in batches:
            done = []
            for depth, mark, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (depth, mark) == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((now, digest.hexdigest()))
                now, digest = (depth, mark), sha256(ids.encode())
            if done:
                yield flat(done)
        if now:
            yield flat([(now, digest.hexdigest())])

    order = [*NODE, "conv_id"]
    joined = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join_ids, "depth long, mark binary, first long, ids string"))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest_ids, "depth long, mark binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The tree of all beginnings that conversations share, one row per distinct beginning.

    ``turns`` holds ``conv_id, turn, role, text``. A conversation's turns follow ``turn``, null first;
    equal ones follow the digest of role and text. Null roles and texts count as empty, rows without a
    ``conv_id`` are left out, repeated rows are turns of their own, other columns are ignored.
    ``branches`` (``conv_id, base_id, kept``, one row per branching conversation) replaces the first
    ``kept`` turns of ``conv_id`` by those of ``base_id``: by all of them if it has fewer, by none if
    it has none. An empty table gives no row.

    Returns ``conv_id`` (the smallest conversation with this beginning), ``depth`` (its turns; the root
    has 0), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (below it or itself),
    ``saved_tokens`` (words that needn't be processed again below it, itself included, if every
    beginning is processed once) and ``ends_sha256`` (digest of the ids that end here).

    No beginning is compared as text: equal fingerprints form a node, whose last turns must all have the
    same SHA-256 digest. As a fingerprint without its last turn is that of the parent, this holds for
    all turns before as well.
    """
    for base in BASES:
        paths = materialize(branched_paths(turn_products(turns, base), branches, base), "paths")
        nodes = paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("said").alias("said"),
            F.max("said").alias("_said"), F.max("words").alias("words"), F.max("upto").alias("upto"))
        nodes = materialize(nodes.withColumn("parent", parents(base)("mark", "said")), "nodes")
        if nodes.where("said <> _said").isEmpty():
            return _with_subtrees(paths, nodes)
    raise RuntimeError("different beginnings share a fingerprint under every base")


def _with_subtrees(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add children, leaves, saved words and ends to the nodes.

    A node belongs to its smallest conversation. So each leaf counts once for every node that its
    conversation passes, and what is saved below a node follows from the words that each of its
    conversations shares with smaller ones: sums over the paths, however deep the tree is.
    """
    above = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("mark"))
    nodes = nodes.join(above.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    ends = materialize(paths.groupBy("conv_id").agg(F.max(F.struct(*NODE, "upto")).alias("e")).select("conv_id", "e.*"), "ends")
    owned = nodes.groupBy("conv_id").agg(F.sum("words").alias("own"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shared = ends.join(owned, "conv_id", "left").select(
        "conv_id", (F.col("upto") - F.coalesce("own", F.lit(0))).alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = (paths.select("conv_id", *NODE).join(shared, "conv_id").groupBy(*NODE)
            .agg(F.sum("shared").alias("shared"), F.sum("leaf").alias("n_leaves"), F.min(F.struct("conv_id", "shared")).alias("first")))
    up = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    before = (F.col("n_convs") - 1) * (F.col("upto") - F.col("words"))
    return (nodes.join(up, ["depth", "parent"], "left").join(sums, NODE).join(id_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - F.col("first.shared") - before).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
