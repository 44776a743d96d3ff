"""Suffix arrays, repeated passages, web archives, URL rules and models against plain Python."""

from __future__ import annotations

import hashlib
import io
import math
import random
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplake.llm import language_model, quality_model, substring_dedup, suffixes, url_rules, warc
from triplake.session import fresh_dir


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for k in range(300):
        parts = [bytes(rng.choice([1, 2, 5] if k % 2 else [1, 2]) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(0, 4))]
        text = b"\0".join(parts) + b"\0" if parts else b"\0"
        order = suffixes.suffix_array(text, len(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        want = [False] * len(text)
        for a, b in zip(order, order[1:]):
            want[b] = len(text) - max(a, b) >= 9 and text[a : a + 9] == text[b : b + 9]
        assert suffixes.common_prefixes(text, np.array(order), 9).tolist() == want


def repeats(rows, length=50):
    first = {}
    key = lambda i: math.inf if i is None else i
    texts = [(key(i), (t or "").encode()) for i, t in rows]
    for i, raw in texts:
        for at in range(len(raw) - length + 1):
            piece = raw[at : at + length]
            first[piece] = min(i, first.get(piece, math.inf))
    for i, raw in texts:
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first[raw[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        yield len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest(), kept


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words = "the of rivière stone amber ñandú quiet lantern".split()
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    pool = [prose(12) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 300), (4, "y" + "x" * 51), (5, "ab" * 90), (6, "ab" * 60 + "\0é"), (None, "x" * 80), (None, pool[0])]
    for i in range(7, 120):
        parts = [prose(rng.randint(0, 20)), rng.choice(pool)[rng.randint(0, 30) :], prose(rng.randint(0, 9)), rng.choice(pool)]
        rows.append((rng.choice([i, i, i, 7]), "".join(parts[: rng.randint(1, 4)])))
    rows += rows[20:40]
    monkeypatch.setattr(substring_dedup, "PASSAGE_SHARD_BYTES", 1 << 12)
    monkeypatch.setattr(substring_dedup, "ANCHOR_SHARD_BYTES", 1 << 13)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = Counter((r[0], r[1], r[2], r[3], r[4], bytes(r[5])) for r in substring_dedup.without_repeats(docs).collect())
    assert got == Counter((i, *found) for (i, _), found in zip(rows, repeats(rows)))
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0


def test_archives_give_back_what_was_written(spark):
    long = "é<p>" * 900_000
    rows = [(1, "http://a/", "short"), (2, None, None), (3, "http://b/\n", long), (4, "http://c/", "short"), (5, "u", "z" * 1500), (9, "u", "z" * 1500), (None, "u", "z" * 1500)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string")
    name = lambda c: F.concat(F.lit("urn:"), F.col(c).cast("string"))
    records = warc.with_references(pages).withColumn("record_id", F.coalesce(name("id"), F.lit("urn:none"))).withColumn("target_uri", F.col("url")).withColumn("refers_to", name("original"))
    files = warc.write_archives(records.repartition(3), fresh_dir(spark, "archive"))
    chunks = sorted(warc.read_archives(files).collect(), key=lambda r: (r["record_id"], r["chunk"]))
    for i, _, payload in rows:
        raw = (payload or "").encode()
        own = [r for r in chunks if r["record_id"] == f"urn:{'none' if i is None else i}"]
        revisit = i in (5, None)
        assert b"".join(bytes(r["data"]) for r in own) == (b"" if revisit else raw)
        assert [r["last"] for r in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1]["payload_bytes"], own[-1]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (own[-1]["record_type"], own[-1]["refers_to"]) == (("revisit", "urn:9") if revisit else ("response", None))
        if payload is long:
            assert len(own) == 5 and own[1]["payload_digest"] == hashlib.sha1(raw[: 2 * warc.CHUNK]).hexdigest()
    assert warc.read_archives(warc.write_archives(records.limit(0), fresh_dir(spark, "archive"))).count() == 0


def test_cut_archive_is_an_error():
    out = io.BytesIO()
    warc.write_record(out, "urn:1", "response", "http://a/", b"x" * 100, hashlib.sha1(b"x" * 100).hexdigest(), None)
    import gzip

    whole = gzip.decompress(out.getvalue())
    assert len(list(warc.read_chunks(io.BytesIO(whole), 30))) == 4
    with pytest.raises(EOFError):
        list(warc.read_chunks(io.BytesIO(whole[:-60]), 30))


def test_rules_and_aliases(spark):
    urls = {
        "http://x.net/a": ("net/", "block"),
        "https://www.example.net/en/1#t": ("example.net/en/", "allow"),
        "http://EXAMPLE.com/de/?q": ("example.com/de/", "block"),
        "http://badexample.com/de/": (None, "allow"),
        "http://net": (None, "allow"),
        "http://mirror.com/1": (None, "block"),
        "https://mirror.com/1/": (None, "block"),
        "http://far.com/2": (None, "block"),
        "http://saved.com/3": (None, "allow"),
        "http://example.com/de": (None, "block"),
        "http://example.com/d": (None, "allow"),
        "nonsense": (None, "allow"),
        None: (None, "allow"),
    }
    links = [("http://mirror.com/1", "http://x.net/a"), ("http://far.com/2", "http://mirror.com/1"), ("http://saved.com/3", "http://y.net/"), ("http://saved.com/3", "http://b.org/fr/"), (None, "http://x.net/a"), ("http://example.com/de", "http://example.com/de/")]
    rules = spark.createDataFrame(url_rules.RULES, "rule_host string, rule_path string, action string")
    table = spark.createDataFrame(list(enumerate(urls)) * 2, "id long, url string")
    got = url_rules.judge(table, spark.createDataFrame(links, "url string, target string"), rules).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r["rule"], r["verdict"]) == urls[r["url"]], r
    assert {r["url"]: (r["host"], r["path"]) for r in got}["http://EXAMPLE.com/de/?q"] == ("example.com", "/de/")
    assert url_rules.judge(table.limit(0), spark.createDataFrame([], "url string, target string"), rules).count() == 0


def test_links_in_html(spark):
    html = '<head><LINK href="/b" rel=canonical><link rel="icon" href="/i"><meta http-equiv="refresh" content="0; url=https://t.org/x"></head>'
    pages = spark.createDataFrame([("http://a.org/q?1", html), ("http://a.org/", None)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).collect()} == {("http://a.org/q?1", "http://a.org/b"), ("http://a.org/q?1", "https://t.org/x")}


def test_relative_links_are_resolved(spark):
    cases = [("http://a.org/x/y?q=1", t) for t in ("b.html", "./b?c=../d", "../b/", "../../../b", "..", "/m/../n", "?id=1", "#top", "//t.org/z", "https://t.org/z", "mailto:a", "b:c/d")]
    cases += [("https://a.org", "b"), ("https://a.org?q=/r/", "b"), ("https://a.org/x/", "b"), ("ftp://a.org/x/", "//b")]
    rows = spark.createDataFrame(cases, "url string, target string").select("url", "target", url_rules.absolute(F.col("url"), F.col("target")).alias("whole"))
    for url, target, whole in rows.collect():
        assert whole == urljoin(url, target), (url, target)


def test_quality_is_learnt(spark):
    """Made-up labels: shouted and symbol-ridden texts are bad."""
    rng = random.Random(6)
    rows = [(None, None, None), (-1, "", None)]
    for i in range(1500):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
        kind = rng.randrange(4)
        text = " ".join(w.upper() if kind == 0 else w + "#" if kind == 1 else w for w in words)
        rows.append((i, text, int(kind > 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality_model.features(docs)
    model = quality_model.train(measured, docs.where("doc_id % 3 > 0").select("doc_id", F.col("quality").alias("label")))
    got = {r["doc_id"]: r["score"] for r in quality_model.scores(measured, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held = [(got[i], y) for i, _, y in rows[2:] if i % 3 == 0]
    assert sum((s >= 0.5) == y for s, y in held) > 0.97 * len(held)
    empty = quality_model.train(measured, docs.limit(0).select("doc_id", F.col("quality").alias("label")))
    assert {r["score"] for r in quality_model.scores(measured, empty).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(2)
    x = rng.random((4000, len(quality_model.FEATURES)))
    y = ((x[:, 1] > 0.5) ^ (x[:, 4] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert (1, 4) in model.pairs
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def kneser_ney(texts):
    """Plain interpolated modified Kneser-Ney: probability of a word after another."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *t], [*t, "</s>"]))
    types, total, ones = Counter(b for _, b in pairs), Counter(), {}
    for (a, _), n in pairs.items():
        total[a] += n
        ones.setdefault(a, [0, 0, 0])[min(n, 3) - 1] += 1
    taken = lambda values: language_model.discounts(np.array([sum(v == k for v in values) for k in (1, 2, 3, 4)]))
    d, e = taken(list(pairs.values())), taken(list(types.values()))
    spare = sum(e[min(n, 3)] for n in types.values()) / len(pairs)

    def probability(a, b):
        low = (types[b] - e[min(types[b], 3)]) / len(pairs) + spare / (len(types) + 1)
        if not total[a]:
            return low
        return (pairs[a, b] - d[min(pairs[a, b], 3)] + sum(x * n for x, n in zip(d[1:], ones[a])) * low) / total[a]

    return probability, types


def test_language_model_matches_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    names = [f"w{k}" for k in range(60)]
    texts = [" ".join(names[min(int(rng.expovariate(0.15)), 59)] for _ in range(rng.randint(0, 60))) for _ in range(200)]
    rows = [*enumerate(texts), (900, None), (901, "Never SEEN w1"), (None, "w2 w3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 500)
    model = language_model.train(docs.where("doc_id < 150"), shard_bytes=4000)
    assert model.shards > 3 and len(model.common) > 0
    probability, types = kneser_ney([t.split() for t in texts[:150]])
    assert math.isclose(sum(probability("w1", b) for b in types) + probability("w1", "?"), 1)
    got = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = (text or "").lower().split()
        want = sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *words], [*words, "</s>"]))
        assert math.isclose(got[i]["score"], want, rel_tol=1e-9) and got[i]["n_tokens"] == len(words) + 1
    assert got[901]["n_known"] == 2
    nothing = language_model.train(docs.limit(0))
    assert language_model.score(docs, nothing).where("score IS NULL OR isnan(score)").count() == 0
