"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchsheet.llm import byte_pairs, near_text, packing, quality, secrets, toxicity
from matchsheet.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, id string, label string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilmnorstu", k=pick.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-Latin texts, all made up."""
    return [None, "", " \t\n", "one", words(60, 1), words(60, 1), words(9000, 2), "a b c a b c a b c d",
            "l1\nl1\n\n \nl1\r\nx", "é中文 \U0001f600 \x0bok#*$%&|<>", "x" * 400, "don't  I'll 12ab. a\x1cb"]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(None if i == 7 else i, t, "other", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts_equal_a_plain_count(docs, odd_texts):
    def plain(text):
        found, seen = re.findall(r"[^\x20\x09-\x0D]+", text or ""), Counter()
        for i in range(len(found) - 2):
            seen[tuple(found[i:i + 3])] += 1
        covered = {i + k for i in range(len(found) - 2) if seen[tuple(found[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))

    got = quality.judge(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[n] for n in names) for r in got) == Counter(map(plain, odd_texts))
    assert all(r["id"] == "other" for r in got)


def test_cascade_verdict_does_not_depend_on_rule_order(docs):
    rules = quality.default_rules()
    verdicts = [sorted((r["doc_id"] or -1, r["kept"]) for r in quality.judge(docs, order).collect()) for order in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]


def test_byte_pairs_equal_the_reference_tokenizer_and_decode_back(docs, odd_texts):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
                              mergeable_ranks=ranks, special_tokens={})
    ids = byte_pairs.encode(docs, path)
    want = Counter(np.array(known.encode_ordinary(t or ""), "<u4").tobytes() for t in odd_texts)
    assert Counter(bytes(r["ids"]) for r in ids.collect()) == want
    assert Counter(bytes(r["text"]) for r in byte_pairs.decode(ids, path).collect()) == Counter((t or "").encode() for t in odd_texts)


def test_long_pieces_joined_from_windows_equal_those_encoded_whole():
    """Unbroken runs of letters and signs, all made up; some repeat, so that windows may disagree on where tokens start."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        known = byte_pairs.Vocabulary(lines.read())
    pick = random.Random(5)
    runs = ["".join(pick.choices("etaoinshrdlu", k=1500)), "a" * 1001, "-" * 900, "xaaaaaa" * 150, "\u00c3\u00c2" * 300, "q" * (byte_pairs.WINDOW + 1)]
    whole = list(known._contract([r.encode() for r in runs]))
    assert [known._joined(r.encode()) for r in runs] == whole


def test_packing_places_every_piece_once_without_gaps(docs, odd_texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    placed = packing.pack(packing.tokenize(docs, path, capacity=64), capacity=64, merge_rows=20).collect()
    encoded = Tokenizer.from_file(path)
    want = sum(len(encoded.encode(t or "", add_special_tokens=False).ids) + 1 for t in odd_texts)
    assert sum(r["length"] for r in placed) == want
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spots in sequences.values():
        spots.sort()
        assert [s for s, _ in spots] == [sum(n for _, n in spots[:k]) for k in range(len(spots))]
        assert sum(n for _, n in spots) <= 64
    assert len(sequences) <= want / 64 * 1.05 + 1


def test_packing_joins_long_and_short_pieces_of_different_files(spark):
    files = spark.range(0, 4000, 1, 2).selectExpr("if(id < 2000, 60L, 40L) as length")
    placed = packing.pack(files, capacity=100, merge_rows=1000)
    # 2000 full sequences are the fewest; each task has a few pieces without a partner.
    assert placed.select("sequence_id").distinct().count() <= 2060


def test_secrets_found_at_their_places_and_masked(spark):
    # All credentials here are made up.
    key = "AKIA" + "Q7" * 8
    texts = [f"é {key} end", "Password = 'abcdefghijkl123'", "secret: short", "password: secret: abcdefghijklmnop",
             "0123456789abcdef0 x", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.find_secrets(rows, keep_text=True).withColumn(
        "masked", secrets.redact(F.col("text"), F.col("secrets"))).collect()}
    spans = {i: [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in r["secrets"]] for i, r in found.items()}
    assert spans == {0: [("access", 2, 22)], 1: [("assign", 0, 27)], 2: [], 3: [], 4: [("hex", 0, 17)], 5: [], 6: []}
    assert found[0]["masked"] == "é [SECRET] end" and found[4]["masked"] == "[SECRET] x"


def test_random_strings_beside_pattern_matches_are_found(spark):
    pick = random.Random(8)
    # All credentials here are made up.
    token = lambda n: "".join(pick.choices(secrets.ALPHABET[:62], k=n - 1)) + "7"
    digest = "".join(pick.choices("0123456789abcdef", k=40))
    texts = [f"é AKIA{'Q7' * 8}/{token(40)} end", f"{digest}/{token(24)}", f"{token(24)}={digest}-{token(20)}", f"{digest}/short1"]
    known = [f"token = {token(40)}" for _ in range(200)] + ["_".join(words(3, i).split()) for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts + known)), "doc_id long, text string")
    found = {r["doc_id"]: [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in r["secrets"]]
             for r in secrets.find_secrets(rows).where("doc_id < 4").collect()}
    assert found == {0: [("access", 2, 22), ("random", 22, 63)], 1: [("hex", 0, 40), ("random", 40, 65)],
                     2: [("random", 0, 25), ("hex", 25, 65), ("random", 65, 86)], 3: [("hex", 0, 40)]}


def test_random_strings_without_digits_are_found_and_long_words_are_not(spark):
    pick = random.Random(9)
    # All credentials here are made up.
    keys = ["".join(pick.choices(secrets.ALPHABET[:52], k=n)) for n in (16, 20, 32, 40)]
    plain = ["_".join(words(3, 900 + i).split()) + f"_{i}_{i}" for i in range(5)] + ["=" * 30, "-" * 30, "".join(words(5, 950).split())]
    prose = [words(200, i) + f" {''.join(words(4, 300 + i).split())} token = {i:040x}" for i in range(100)]
    rows = spark.createDataFrame(list(enumerate(keys + plain + prose)), "doc_id long, text string")
    found = secrets.find_secrets(rows).select("doc_id", F.explode("secrets").alias("s")).where("s.kind = 3").collect()
    assert sorted((r["doc_id"], r["s"]["value"]) for r in found) == list(enumerate(keys))


def test_markov_models_tell_random_strings_from_identifiers(spark):
    pick = random.Random(3)
    noise = ["".join(pick.choices(secrets.ALPHABET[:62], k=24)) for _ in range(300)]
    names = ["_".join(words(3, i).split()) + "1" for i in range(300)]
    rows = spark.createDataFrame([(v, 1) for v in noise[:200]] + [(v, 0) for v in names[:200]], "value string, label int")
    table = secrets.train(rows)
    held = spark.createDataFrame([(v, 1) for v in noise[200:]] + [(v, 0) for v in names[200:]], "value string, label int")
    right = held.withColumn("r", secrets.randomness(held["value"], table)).where("(r > 0.5) = (label = 1)").count()
    assert right >= 190


def test_toxicity_on_held_out_texts(spark):
    # Mild made-up insults mark the toxic texts.
    texts = [(i, words(80, i) + (" you utter blockhead and dimwit" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_sample(docs, labels, "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert 0 <= scores[900] == scores[901] <= 1
    assert toxicity.score(docs, toxicity.fit(toxicity.training_sample(docs, labels.limit(0), "toxic"))).first()["score"] == 0.5


def test_isolated_pairs_of_just_the_asked_similarity_are_found(spark):
    # Two of 94 words differ, so 80 of the pair's 100 shingles agree.
    texts = []
    for k in range(1500):
        copy = [f"{k}w{i}" for i in range(94)]
        texts.append(" ".join(copy))
        copy[30], copy[60] = "changed", "too"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = near_text.near_duplicates(rows, least=80).where("component_id <> doc_id - doc_id % 2").count()
    assert apart <= 1


@pytest.mark.parametrize("n, rounds", [(1, 1), (150, 1), (5000, 20)])
def test_registers_hold_the_smallest_hash_of_each_bucket(monkeypatch, n, rounds):
    hashes = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, np.uint64))
    expected = []
    for seed in near_text.SEEDS[:20]:
        dealt = [int(h) for h in near_text._mix(hashes * seed)]
        for k in range(30):
            low, high = (int(i * 2**32 / 30) << 32 for i in (k, k + 1))
            offset = min((h - low for h in dealt if low <= h < high), default=None)
            part, power = np.frexp(float(offset or 0) + 1)
            expected.append(0 if offset is None else ((64 - power) << 10 | min(int((part - 0.5) * 2**11), 1023)) + 1)
    mixed, mix = [], near_text._mix
    monkeypatch.setattr(near_text, "_mix", lambda h: mixed.append(h.size) or mix(h))
    assert near_text.registers(hashes, 20, 30).tolist() == expected
    assert len(mixed) == rounds and max(mixed) <= max(n, near_text.DEALT)


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    texts: list[str | None] = [None, "", "a b", "A  b", "a b c"]
    for k in range(12):
        base = words(pick.choice([12, 60, 140, 170, 400]), 100 + k).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(0, 1 + len(copy) // 40)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_text.near_duplicates(rows, least=85).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert near_text.near_duplicates(rows.limit(0)).count() == 0
