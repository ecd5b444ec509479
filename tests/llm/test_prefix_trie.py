"""The prefix tree against a plain one over rebuilt texts, on made-up conversations."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from matchsheet.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(rows, branches):
    """The same tree from the texts themselves."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv, turns in said.items():
        base, kept = branches.get(conv, (conv, 0))
        turns = said.get(base, [])[:kept] + turns[kept:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in members}
    words = {n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n in members}
    return {(min(c), len(n), min(members[n[:-1]]) if n else None, len(c), len(children[n]),
             sum(not children[m] for m in below[n]), sum((len(members[m]) - 1) * words[m] for m in below[n]),
             sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, c in members.items()}


def test_nodes_equal_a_plain_tree(spark):
    pick = random.Random(3)
    texts = ["", None, "a b", "a  b", "a b\n", "long " * 3000, "é x y"]
    rows = [(c, t, pick.choice(["user", "user", None]), pick.choice(texts), "extra")
            for c in range(-5, 60) for t in [None, *range(pick.randrange(6))][pick.randrange(2):]]
    # A third of all rows are copies of one conversation, and one conversation is much longer than the others.
    rows += [(c, t, "user", "same words", "extra") for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "user", f"turn {t % 3}", "extra") for t in range(400)] + [(None, 0, "user", "no id", "extra")]
    branches = {c: (pick.choice([c, 0, 7, 200, 999]), pick.randrange(5)) for c in range(-5, 130, 2)}
    table = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, kept int")
    got = [tuple(r[c] for c in NODE) for r in trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows, branches)


def test_shared_fingerprints_are_noticed_and_empty_tables_work(spark, monkeypatch):
    rows = [(1, 0, "user", "one", ""), (2, 0, "user", "two", ""), (2, 1, "user", "three", "")]
    table = spark.createDataFrame(rows, TURNS)
    none = spark.createDataFrame([], "conv_id long, base_id long, kept int")
    assert trie.prefix_trie(table.limit(0), none).count() == 0
    # Modulo two, some of these turns have equal fingerprints whatever the base.
    monkeypatch.setattr(trie, "PRIME", 2)
    monkeypatch.setattr(trie, "BASES", (1, 3))
    many = spark.createDataFrame([(c, 0, "user", f"text {c}", "") for c in range(9)], TURNS)
    try:
        trie.prefix_trie(many, none).count()
    except RuntimeError as error:
        assert "fingerprint" in str(error)
    else:
        raise AssertionError("equal fingerprints of different turns went unnoticed")
