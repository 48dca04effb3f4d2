"""Prefix tries, list ranking, fingerprints and infilling against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, infilling, list_ranking, prefix_trie

TEXTS = [None, "", " ", "a", "<P> is taken", "né à Zürich " * 40, "日本語の文章" * 500 + "tail", "word " * 30_000, "mixed 🎈 text\n" * 300]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_rank_index_is_exact_and_small():
    rng = np.random.default_rng(1)
    offsets = np.cumsum(np.concatenate([np.ones(5000, int), rng.integers(1, 5, 5000), np.full(5000, 3), [10_000], np.ones(50, int)]))
    index = infilling.RankIndex()
    for part in np.array_split(offsets, 7):
        index.extend(part)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(index.ranks) < 60 and index.residuals.dtype == np.int8


def test_cuts_and_texts_rebuilt_from_them(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", i) for i in range(180)] + [(None, "no id", "x", 1), (3, "a", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    made = infilling.fill_in_middle(docs).withColumn("again", infilling.restored(F.col("output"), F.col("form")))
    got = made.collect()
    assert Counter((r.doc_id, r.again) for r in got) == Counter((i, t or "") for i, t, *_ in rows)
    forms = Counter()
    for r in got:
        text, cut = r.again, r.form != "plain"
        forms[r.form] += 1
        assert r.n == len(text) and (r.prefix_chars is not None) == cut
        if cut:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert r.output == text
    assert min(forms.values()) > 10 and len(forms) == 3
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_likeness_is_near_the_weighted_similarity(spark):
    rng, pairs = random.Random(2), []
    for i in range(200):
        words = [f"w{i}-{int(rng.paretovariate(0.7)) % 500}" for _ in range(200)]
        pairs.append((i, " ".join(words), " ".join(words[: i] + [f"v{rng.randrange(300)}" for _ in range(200 - i)])))
    pairs += [(200, None, ""), (201, "A b", "a\tB "), (202, "", "a")]
    docs = spark.createDataFrame(pairs, "id long, one string, other string")
    drawn = docs.select("*", fingerprints.fingerprints(256)(F.array("one", "other")).alias("f"))
    got = drawn.select("id", fingerprints.likeness(F.col("f")[0], F.col("f")[1])).collect()
    near = dict(map(tuple, got))
    assert (near[200], near[201], near[202]) == (1.0, 1.0, 0.0)
    errors = []
    for i, one, other in pairs[:200]:
        a, b = Counter(one.split()), Counter(other.split())
        errors.append(near[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_long_texts_are_sampled_in_blocks():
    texts = [" ".join(f"w{i % 701}" for i in range(5000)), "w1 w2", None]
    whole, parts = fingerprints.WeightedSampler(64), fingerprints.WeightedSampler(64, block=100)
    assert (whole.fingerprints(texts) == parts.fingerprints(texts)).all()


@pytest.mark.parametrize("block_rows,most", [(3, 5), (7, 40), (1000, 1000)])
def test_sums_along_lists(spark, block_rows, most):
    rng = random.Random(most)
    ids, rows, want = rng.sample(range(10**6), 400), [], {}
    for start, end in [(0, 1), (1, 3), (3, 150), (150, 400)]:
        part = [(i, rng.randrange(9)) for i in ids[start:end]]
        for at, (i, value) in enumerate(part):
            rows.append((i, part[at + 1][0] if at + 1 < len(part) else -1, 1, value))
            want[i] = (len(part) - at, sum(v for _, v in part[at:]))
    links = spark.createDataFrame(rows, "item long, after long, n long, value long")
    got = list_ranking.sums_to_end(links, ["n", "value"], block_rows, most).collect()
    assert {r.item: (r.n, r.value) for r in got} == want and len(got) == len(want)


def plain_trie(turns):
    """Every node of the trie of ``{conv_id: [(role, text), ...]}``, from a dictionary of all prefixes."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, seq in turns.items():
        for depth in range(len(seq) + 1):
            members[tuple(seq[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node],
                   saved[node], sha(",".join(map(str, sorted(c for c in m if len(turns[c]) == len(node))))))
                  for node, m in members.items())


@pytest.mark.parametrize("turns_per_range", [2, 4096])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_RANGE", turns_per_range)
    rng, rows = random.Random(4), []
    for conv in range(80):  # chat turns made up for this test
        for turn in range(rng.choice([1, 2, 3, 9])):
            rows.append((conv, turn or None, rng.choice(["user", None]), rng.choice(["hi", "hi there", None, "bye\nnow"]), "x"))
    rows += [(90, t, "user", "hi", "x") for t in range(300)] + [(91, 5, "user", "hi", "x")] * 3 + [(None, 1, "user", "hi", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    turns = prefix_trie.numbered(table)
    seqs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            seqs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    seqs = {c: [(r, t) for _, r, t in sorted(s)] for c, s in seqs.items()} | {95: []}
    silent = spark.createDataFrame([(95, None, "", "")], turns.schema)
    got = prefix_trie.prefix_trie(turns.union(silent)).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == plain_trie(seqs)


def test_no_conversations_have_no_trie(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.numbered(none)).count() == 0
