"""The text operators against plain versions of the same task, on small rows made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (archives, components, decontamination, language, mixing, neighbours, quality,
                          similar_documents, text_likelihood, token_files, toxicity)

DOCS = "doc_id long, text string, lang string, source string, found string, size string"
WORDS = [f"w{i}" for i in range(300)]


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), "x", "y") for r in rows], DOCS)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, near copies, null, empty, blank and very long texts, and a repeated row."""
    rng = random.Random(3)
    base = prose(rng, 120).split()
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, prose(rng, 30_000)), (6, "é ß 日本 語")]
    for i in range(10, 60):
        words = list(base)
        for at in rng.sample(range(120), i % 7):
            words[at] = rng.choice(WORDS)
        rows.append((i, " ".join(words), "en", f"s{i % 3}"))
    return rows + [rows[-1]] + [(100 + i, prose(rng, 40), "en", None) for i in range(20)]


def shingle_sets(rows, n):
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(len(w) - n, 0) + 1)} if w else set()
    return sets


def test_similar_groups_equal_all_pairs(spark, odd_rows):
    sets = shingle_sets(odd_rows, 4)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_documents.similar_groups(documents(spark, odd_rows), words=4, per_cent=85).collect()
    assert sorted(got) == sorted((i, len(sets[i]), group[i]) for i, *_ in odd_rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90)], "a long, b long")
    assert {tuple(r) for r in components.connect(links).collect()} == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


@pytest.mark.parametrize("most_buckets", [1 << 24, 8])
def test_passages_equal_a_plain_search(spark, odd_rows, most_buckets):
    items = [(8, " ".join(odd_rows[5][1].split()[-7:])), (9, " ".join(odd_rows[5][1].split()[90:102])), (1, " ".join(odd_rows[20][1].split()[5:40])), (2, "ONE!"), (3, None), (4, "..."), (1, "日本 語")]
    windows = [(i, w[k : k + 10]) for i, t in items for w in [(t or "").lower().strip("!.").split()] if w
               for k in range(max(len(w) - 10, 0) + 1)]
    found = decontamination.find_passages(documents(spark, odd_rows), spark.createDataFrame(items, "item_id long, text string"),
                                          most_buckets=most_buckets)
    got = sorted((r.document.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
    want = []
    for doc_id, text, *_ in odd_rows:
        w, hit, names = (text or "").lower().split(), set(), set()
        for i, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(str(i))
        want.append((doc_id, len(w), len(hit), sorted(names)))
    assert got == sorted(want)


def test_mix_meets_its_targets(spark, odd_rows):
    rows = [r.asDict() for r in mixing.mix(documents(spark, odd_rows)).join(
        documents(spark, odd_rows).select("doc_id", "source").distinct(), "doc_id").collect()]
    total = sum(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert math.isclose(sum(target.values()), 1.5 * total)
    # The repeated row shares its place with its copy; each of the two is cut to whole words.
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)


def test_shares_are_capped_and_passed_on():
    assert mixing.share_out({"a": 10, "b": 100, "c": 0}, {"a": 5, "b": 1, "c": 9}, 110, 2) == {"a": 20, "b": 90, "c": 0}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)).astype("float32")
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (400, None), (450, [0.0] * 8), (500, [float("nan")] * 8), (550, [None] * 8), (600, []), (650, [1.0, 2.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, block=64)
    x = x.astype(float)
    norm = np.linalg.norm(x, axis=1)
    found = {}
    for r in got.collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == [0, 50, 100, 150, 200, 250]
    for q, best in found.items():
        score = (x @ x[q]) / (norm * norm[q])
        order = [i for i in np.lexsort((np.arange(300), -np.round(score, 12))) if i != q][:5]
        assert [b[1] for b in sorted(best)] == order
        assert np.allclose([b[2] for b in sorted(best)], score[order], atol=1e-12)


def test_archives_round_trip(spark, tmp_path):
    same = "<p>ä</p>" * 30
    rows = [(5, "http://x/a b", same), (3, None, same), (9, "u", same), (1, "v", None), (2, "w", "short"), (4, "w", "short"),
            (7, "z", "\r\n\r\nWARC/1.1\r\n" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(archives.with_revisits(pages), f"{tmp_path}/whole")
    index = archives.normalise(spark, f"{tmp_path}/whole", f"{tmp_path}/members")
    got = {r.record_id[10:-1]: r for r in archives.read_records(index).collect()}
    assert {k: r.record_type for k, r in got.items()} == {
        "5": "revisit", "3": "response", "9": "revisit", "1": "response", "2": "response", "4": "response", "7": "response"}
    assert got["9"].refers_to == "<urn:page:3>"
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert got[str(page_id)].digest == f"sha256:{hashlib.sha256(data).hexdigest()}"
        assert got[str(page_id)].record_type == "revisit" or bytes(got[str(page_id)].payload) == data


def test_an_archive_cut_at_any_byte_is_refused(tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    whole = gzip.compress(b"".join(record % i for i in range(9)), 1)
    path = tmp_path / "a.warc.gz"
    path.write_bytes(whole)
    assert len(list(archives._rewrite(str(path), f"{tmp_path}/out"))) == 9
    for cut in range(1, len(whole)):
        path.write_bytes(whole[:cut])
        with pytest.raises(ValueError, match="ends within"):
            list(archives._rewrite(str(path), f"{tmp_path}/out"))


def test_token_files_are_scanned_across_blocks(spark, odd_rows, tmp_path):
    ranks = {bytes([b]): b for b in range(256)}
    rows = [(doc_id if doc_id != 3 else -3, text) for doc_id, text, *_ in odd_rows] + [(None, "null id")]
    token_files.write_token_files(documents(spark, rows), f"{tmp_path}/files", ranks)
    want = sorted(((i, len((t or "").encode())) for i, t in rows), key=str)
    for block in (1 << 23, 4999):
        found = token_files.scan_documents(spark, f"{tmp_path}/files", header=token_files.DIGITS, block=block)
        got = found.select(token_files.header_key(F.col("header")), "n_tokens", "closed").collect()
        assert all(r.closed for r in got)
        assert sorted(((r[0], r[1]) for r in got), key=str) == want


def test_likelihood_counts_and_probabilities(spark, odd_rows):
    docs = documents(spark, odd_rows)
    for most_common in (500_000, 30):
        got = text_likelihood.likelihood(docs, F.col("doc_id") % 5 != 0, most_common=most_common).collect()
        tokens = [(i, (t or "").lower().split() + [""]) for i, t, *_ in odd_rows]
        seen = Counter(w for i, words in tokens if i % 5 for w in words)
        n, distinct = sum(seen.values()), len(seen)
        want = sorted((i, len(w), sum(x in seen for x in w), n, round(sum(math.log10((seen[x] + 1) / (n + distinct + 1)) for x in w), 6))
                      for i, w in tokens)
        assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
        assert all(r.score < 0 for r in got)


def test_likelihood_tells_words_of_one_class_by_their_context(spark):
    """Both nouns end alike and are equally common; only the colour before them differs."""
    docs = documents(spark, [(i, ("red old kastone", "blue old mistone")[i % 2]) for i in range(400)] + [(900, "red old kastone"), (901, "red old mistone")])
    score = {r.doc_id: r.score for r in text_likelihood.likelihood(docs, F.col("doc_id") < 900).collect()}
    assert score[900] > score[901] + 0.1


def test_toxic_sentences_are_found_from_document_labels():
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        sentences = [prose(rng, 8) for _ in range(6)]
        if i % 2:
            sentences[i % 6] += " grumbleword"  # stands for an insult
        texts.append(". ".join(sentences))
        labels.append(i % 2)
    model = toxicity.fit(texts[:300], labels[:300])
    words = model.word_weights()
    for text, label in zip(texts[300:], labels[300:]):
        scores = toxicity.sentence_scores(text, words, model.bias)
        assert (toxicity.noisy_or(scores) >= 0.5) == bool(label)
        assert not label or "grumbleword" in text.split(".")[int(scores.argmax())]
    assert toxicity.noisy_or(toxicity.sentence_scores(None, words, model.bias)) == 0


def test_quality_prefers_prose_to_junk():
    rng = random.Random(6)
    good = [prose(rng, 80) for _ in range(200)]
    junk = [(prose(rng, 1) + " ") * 80 for _ in range(50)] + [prose(rng, 80).upper().replace(" ", "!! ") for _ in range(50)]
    x, label = np.array([quality.measures(t) for t in good + junk]), np.array([1] * 200 + [0] * 100, bool)
    model = quality.fit(x[::2], label[::2], 1 / 3)
    assert ((model.score(x[1::2], 0.3) >= 0.3) == label[1::2]).mean() > 0.97
    assert np.isfinite(model.score(np.array([quality.measures(None)]), 0.3)).all()


def test_quality_learns_from_every_labelled_document(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(WORDS + ["##"] * (i % 40 == 0) * 40) for _ in range(rng.randint(3, 12)))) for i in range(5000)]
    good = np.array([i % 40 != 0 or i % 400 == 0 for i in range(5000)])  # some poor-looking texts are good
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = quality.fit_model(documents(spark, rows), labels)
    x = np.array([quality.measures(text) for _, text in rows])
    z, utility = np.clip((x - model.centre) / model.scale, -8, 8), model.utility(x)
    upset = 1 / (1 + np.exp(utility[good][:, None] - utility[~good]))  # all pairs, one by one
    slope = (upset.sum(axis=0) @ z[~good] - upset.sum(axis=1) @ z[good]) / upset.size + 1e-4 * model.weights
    assert np.abs(slope).max() < 1e-4
    assert model.cut == np.sort(utility)[(~good).sum() - 1 :][:2].mean()


def test_value_at_a_rank(spark):
    values = [0.1, 0.1, 0.1, -5.0, 7e9, 7e9 + 1, 0.1 + 1e-16, 0.1 + 1e-15, 3.0]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    assert [quality.value_at(table, i) for i in range(len(values))] == sorted(values)


def test_language_backs_off_to_character_n_grams():
    model = language.fit(["the thing then this thick", "der die das dass dann"] * 5, ["en", "de"] * 5)
    votes = language.WordVotes(model)
    thin, dich, none = votes.of(["thinner thaw", "dasselbe", "123 ... ²"])
    assert model.languages[thin.argmax()] == "en" and model.languages[dich.argmax()] == "de"
    assert not none.any()


def test_empty_tables(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert similar_documents.similar_groups(docs).count() == 0
    assert decontamination.find_passages(docs, items).count() == 0
    assert mixing.mix(docs).count() == 0
    assert text_likelihood.likelihood(docs, F.lit(True)).count() == 0
    some = documents(spark, [(1, "a text"), (2, None)])
    assert {r[0] for r in some.select(toxicity.toxicity(toxicity.fit_model(some, labels))("text")).collect()} == {0.0}
    assert some.select(quality.quality(quality.fit_model(some, labels))("text").alias("q")).where("q between 0 and 1").count() == 2
    assert {r[0].lang for r in some.select(language.language(language.fit_model(some, some))("text")).collect()} == {"und"}
    assert decontamination.find_passages(some, items).where("n_hit = 0").count() == 2
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, F.col("vec_id") % 50 == 0).count() == 0
