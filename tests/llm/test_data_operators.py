"""Vectors, conversations, archives and shards against brute force and exact round trips, on made-up rows."""

from __future__ import annotations

import random
import tempfile

import numpy as np

from matchsheet.llm import chat, groups, near_vectors, sharding, warc


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (None, 3), (7, 7)]
    got = groups.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component_id"] for r in got.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_vector_classes_equal_brute_force(spark):
    random_state = np.random.default_rng(4)
    base = random_state.standard_normal((60, 16))
    found = np.concatenate([base, base[:20] + 0.05 * random_state.standard_normal((20, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    low = np.arange(len(found))
    for _ in found:
        low = np.minimum(low, np.where(near, low, len(found)).min(1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.similar_vectors(table, "vec_id", "embedding", leaf_rows=40).collect()}
    assert got == {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(1), low))} | {i: (0, i) for i in range(200, 205)}


def test_vectors_of_every_length_are_compared(spark):
    random_state = np.random.default_rng(5)
    base = {n: random_state.standard_normal((40, n)).tolist() for n in (8, 16, 24)}
    rows = [v for n, times in ((8, 2), (16, 3), (24, 2)) for v in base[n] * times]
    # Id 0 has a second vector, of another length, that is a copy of the last row's.
    table = spark.createDataFrame([*enumerate(rows), (0, rows[-1])], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.similar_vectors(table, "vec_id", "embedding", leaf_rows=40).collect()}
    first = {}
    want = {i: (rows.count(v) - 1, first.setdefault(tuple(v), i)) for i, v in enumerate(rows)}
    want |= {0: (2, 0), 239: (2, 0), 279: (2, 0)}
    assert got == want


def test_chat_round_trip_and_rewriting_templates():
    pick = random.Random(2)
    # Made-up turns full of the template's own control characters.
    turns = [(pick.choice(["user", "assistant", "a:b", ""]), "".join(pick.choices(" #<\\/turn>\n:a", k=pick.randrange(40)))) for _ in range(30)]
    text, spans = chat.turn_spans(turns, chat.marked_turns)
    assert chat.parse_marked_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]
    last_only = lambda said: "".join(f"<{r}>{t if k == len(said) - 1 else t[:1]}" for k, (r, t) in enumerate(said))
    assert chat.turn_spans([("user", "one"), ("assistant", "two")], last_only)[1] is None


def test_archive_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_bundles(warc.mark_revisits(pages), tempfile.mkdtemp(prefix="run-", dir="/tmp"), frame_bytes=2000)
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {0: 5, 1: 5, 2: 3, 3: None, 4: None, 5: None}
    assert all(r["payload_bytes"] == len((html[i] or "").encode()) for i, r in got.items())
    assert bytes(got[4]["payload"]).decode() == html[4]
    assert warc.read_records(index.where("page_id = 4")).count() == 1


def test_shards_are_near_equal_and_keep_groups(spark):
    pick = random.Random(6)
    rows = [(i, pick.randrange(400), 0) for i in range(3000)]
    table = spark.createDataFrame([(i, g, 1 + g * 7 % 90) for i, g, _ in rows], "row_id long, text_group long, size long")
    got = sharding.shard_rows(table, ["text_group"], "size", 8).collect()
    sizes, slots, homes = {}, {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["text_group"], set()).add(r["shard"])
    assert len(got) == 3000 and len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard_rows(table.limit(0), ["text_group"], "size", 8).count() == 0


def test_only_groups_larger_than_a_shard_are_cut(spark):
    # Of 8000 bytes for 8 shards, group 0 has 900, group 1 has 600 and group 2 has 1500.
    rows = [(g, 10) for g, n in ((0, 90), (1, 60), (2, 150)) for _ in range(n)] + [(g, 10) for g in range(3, 503)]
    got = sharding.shard_rows(spark.createDataFrame(rows, "text_group long, size long"), ["text_group"], "size", 8).collect()
    sizes, homes = {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        homes.setdefault(r["text_group"], set()).add(r["shard"])
    assert len(got) == 800 and len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert [g for g, h in homes.items() if len(h) > 1] == [2]
