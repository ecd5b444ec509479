"""Byte-level BPE encoding and decoding by DuckDB queries inside Spark tasks.

A task cuts its texts by the vocabulary's split pattern and encodes each distinct piece once: rows of
(piece, position, token) join the merge table, each piece's leftmost pair of lowest rank is contracted,
and the recursive query repeats that until no pair is left. Decoding joins ids to their bytes and
aggregates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm.vocabulary import tokenizer_file

# The split pattern published with the vocabulary. White space is spelt out, as Python's \s has more.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
PIECES_HELD = 300_000
# Longer pieces are encoded in overlapping windows. The overlap holds the longest tokens, of 128 bytes, and
# starts at a multiple of their length, so that windows over a run of one character agree.
WINDOW, STEP = 256, 128
CHARS_AT_ONCE = 2_000_000

# Rows carry the token after them and its place, so a round needs no sorting: the best pair of each
# piece takes in the row after it, and the rows around it are relinked. Ranks are token ids.
ENCODE = """
with recursive parts(piece, pos, token, after, after_pos, done) as (
    select piece, pos, token, lead(token) over near, lead(pos) over near, false
    from bytes window near as (partition by piece order by pos)
    union all
    select p.piece, p.pos, if(p.pos = b.pos, b.merged, p.token),
           case when p.pos = b.pos then b.after when p.after_pos = b.pos then b.merged else p.after end,
           if(p.pos = b.pos, b.after_pos, p.after_pos), b.piece is null
    from parts p left join (
        select best.piece, pair // 4294967296 as merged, pair % 4294967296 as pos, taken, t.after, t.after_pos
        from (select piece, min(m.merged * 4294967296 + pos) as pair,
                     arg_min(after_pos, m.merged * 4294967296 + pos) as taken
              from parts join merges m on m.a = token and m.b = after where not done group by piece) best
        join parts t on t.piece = best.piece and t.pos = taken) b on b.piece = p.piece
    where not p.done and (b.piece is null or p.pos <> b.taken)
)
select piece, token from parts where done order by piece, pos
"""
DECODE = """
select doc, string_agg(spelled, '' order by pos) as spelled
from ids join vocabulary using (token) group by doc
"""

_loaded: dict[int, "Vocabulary"] = {}


class Vocabulary:
    """A rank file's tokens and merges as DuckDB tables, with the pieces encoded so far."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self._table("merges", a=[m[0] for m in merges], b=[m[1] for m in merges], merged=[m[2] for m in merges])
        # Bytes are spelt as the characters from U+0100 on, as DuckDB's text must be valid Unicode.
        self._table("vocabulary", token=list(self.ranks.values()), spelled=["".join(chr(256 + b) for b in t) for t in self.ranks])

    def _table(self, name: str, **columns: list) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as from given")
        self.db.unregister("given")

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that aren't known yet."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        longer, longest = [], []
        for piece, data in zip(pieces, raw):
            rank = self.ranks.get(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) <= WINDOW:
                longer.append((piece, data))
            else:
                longest.append((piece, data))
        for at in range(0, len(longer), 20_000):
            part = longer[at:at + 20_000]
            for (piece, _), ids in zip(part, self._contract([d for _, d in part])):
                self.known[piece] = ids
        for piece, data in longest:
            self.known[piece] = self._joined(data)

    def _contract(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Ids of each piece, found by the recursive query."""
        sizes = np.array([len(d) for d in pieces])
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        self.db.register("bytes", pa.table({"piece": piece, "pos": np.arange(len(data)) - starts[piece], "token": self.single[data]}))
        found = self.db.execute(ENCODE).fetchnumpy()
        self.db.unregister("bytes")
        ids, ends = found["token"].astype("<u4"), np.searchsorted(found["piece"], np.arange(len(pieces)), "right") * 4
        packed, start = ids.tobytes(), 0
        for end in ends.tolist():
            yield packed[start:end]
            start = end

    def _joined(self, data: bytes) -> bytes:
        """Ids of a long piece, from windows that overlap.

        Tokens are right for a text if each two neighbours are right for their own bytes: the first pair
        contracted across a border would be the first one there without the rest of the text, too. So two
        windows may be joined at any token that both have in the same place. Windows without one are
        encoded again as one window.
        """
        spans = [(at, min(at + WINDOW, len(data))) for at in range(0, len(data) - WINDOW + STEP, STEP)]
        known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        while True:
            new = [s for s in spans if s not in known]
            for at in range(0, len(new), 2000):
                part = new[at:at + 2000]
                for span, ids in zip(part, self._contract([data[a:b] for a, b in part])):
                    ids = np.frombuffer(ids, "<u4")
                    known[span] = ids, span[0] + np.concatenate([[0], self.sizes[ids].cumsum()])
            joined, out, first = [spans[0]], [], 0
            for span in spans[1:]:
                if joined[-1] not in known:
                    joined.append(span)
                    continue
                (ids, edges), (_, others) = known[joined[-1]], known[span]
                shared = np.intersect1d(edges[:-1] << 16 | np.diff(edges), others[:-1] << 16 | np.diff(others))
                if len(shared):
                    place = shared[0] >> 16
                    out.append(ids[first:np.searchsorted(edges, place)])
                    first = int(np.searchsorted(others, place))
                    joined.append(span)
                else:
                    joined[-1] = joined[-1][0], span[1]
            if len(joined) == len(spans):
                return b"".join(part.tobytes() for part in (*out, known[spans[-1]][0][first:]))
            spans = joined

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split.findall(t) for t in texts]
        new = {p for pieces in cut for p in pieces if p not in self.known}
        if len(self.known) + len(new) > PIECES_HELD:
            self.known = {p: self.known[p] for pieces in cut for p in pieces if p in self.known}
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(i) // 4 for i in ids])
        self.db.register("ids", pa.table({"doc": doc, "pos": np.arange(len(token)), "token": token}))
        found = self.db.execute(DECODE).fetchall()
        self.db.unregister("ids")
        out = [b""] * len(ids)
        for row, spelled in found:
            out[row] = spelled.encode("utf-16-le")[::2]
        return out


def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once in each Python worker."""
    key = hash(ranks)
    if key not in _loaded:
        _loaded[key] = Vocabulary(ranks)
    return _loaded[key]


def _portions(column: pa.Array, most: int) -> Iterator[tuple[int, list]]:
    """Runs of a column's values of about ``most`` characters or bytes, with each run's start."""
    start, held, size = 0, [], 0
    empty = b"" if pa.types.is_binary(column.type) else ""
    for i, value in enumerate(column):
        held.append(value.as_py() or empty)
        size += len(held[-1])
        if size >= most:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _add_column(rows: DataFrame, source: str, target: str, ranks_path: str, work: str) -> DataFrame:
    rows = rows.drop(target) if target != source else rows
    ranks = rows.sparkSession.sparkContext.broadcast(open(ranks_path, "rb").read())
    kept = [f for f in rows.schema if f.name != source]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{target}` binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        act = getattr(vocabulary(ranks.value), work)
        for batch in batches:
            others = batch.select([f.name for f in kept])
            for start, values in _portions(batch.column(source), CHARS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([*others.slice(start, len(values)).columns, pa.array(act(values), pa.binary())],
                                                 [*others.schema.names, target])

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the texts by their token ids (little-endian unsigned 32-bit), other columns kept.

    Whole texts are encoded, as ordinary text throughout: there are no special tokens. A null or empty
    text has no ids.
    """
    return _add_column(docs, text, ids, ranks_path, "encode")


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace token ids by the UTF-8 bytes of their text, other columns kept."""
    return _add_column(encoded, ids, text, ranks_path, "decode")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ids = encode(docs, ranks).select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                     F.sha2("ids", 256).alias("ids_sha256"))
    return decode(ids, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
