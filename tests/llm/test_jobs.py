"""The corpus jobs over whole tables, each against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from test_corpus_free import repeats
from triplake.llm import boilerplate, decontamination, host_rules, language_model, mixing, quality_model, simhash, substring_dedup, url_rules, warc


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(df, key="doc_id"):
    found = df.collect()
    by_key = {r[key]: r for r in found}
    assert len(by_key) == len(found)
    return by_key


def test_repeated_passages(spark, folder, documents):
    got = rows(substring_dedup.document_repeats(spark, folder))
    want = dict(zip(documents, repeats([(i, r.text) for i, r in documents.items()])))
    assert {i: tuple(r)[1:5] for i, r in got.items()} == {i: w[:4] for i, w in want.items()}


def test_source_mix(spark, folder, documents):
    got = rows(mixing.document_mix(spark, folder))
    assert {i: r.size for i, r in got.items()} == {i: len(words(r.text)) for i, r in documents.items()}
    sizes, taken, targets = Counter(), Counter(), {}
    for i, r in got.items():
        source = documents[i].source
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert {i: r.source_size for i, r in got.items()} == {i: sizes[r.source] for i, r in documents.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    largest = max(r.size for r in got.values())
    assert all(abs(taken[s] - targets[s]) <= 2 * largest for s in targets)


def test_url_verdicts(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = rows(url_rules.page_verdicts(spark, folder), "page_id")
    for page in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        row = got[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") if rule is None else row.verdict == rules[rule]


def test_quality_scores(spark, folder, documents):
    got = rows(quality_model.document_quality(spark, folder))
    assert got.keys() == documents.keys()
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_archived_pages(spark, folder):
    got = rows(warc.archived_pages(spark, folder), "page_id")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    for i, payload in pages.items():
        original = i if len(payload) < 1000 else last[payload]
        want = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if original == i else "revisit", None if original == i else original)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want


def test_language_model_scores(spark, folder, documents):
    got = rows(language_model.document_scores(spark, folder))
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in documents}
    tokens = {i: [*words(lower(r.text)), None] for i, r in documents.items()}
    counts = Counter(t for i in documents if not held[i] for t in tokens[i])
    total = sum(counts.values())
    for i, r in got.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
    assert sum(r.score for i, r in got.items() if not held[i]) > sum(r.base_score for i, r in got.items() if not held[i])


def test_quality_rules(spark, folder, documents):
    got = rows(host_rules.document_rules(spark, folder))
    for i, r in got.items():
        tokens = words(documents[i].text)
        windows = Counter(zip(tokens, tokens[1:], tokens[2:]))
        repeated = {at + k for at in range(len(tokens) - 2) if windows[tuple(tokens[at : at + 3])] > 1 for k in range(3)}
        failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
        assert (r.n_words, r.n_repeat_words, r.base_failed) == (len(tokens), len(repeated), failed)
        assert not (failed and r.kept)


def test_boilerplate_lines(spark, folder, documents):
    for i, r in rows(boilerplate.document_lines(spark, folder)).items():
        before, after = (documents[i].text or "").split("\n"), (r.text or "").split("\n")
        assert r.lines_cut == len(before) - len(after) or (r.lines_cut == len(before) and r.text == "")
        assert not Counter(after) - Counter(before) - Counter([""])


def test_benchmark_passages(spark, folder, documents):
    got = {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, folder).collect()}
    plain = lambda text: " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    whole = {(i, n) for i, r in documents.items() for n, item in items.items() if item.strip() and item in plain(r.text)}
    assert whole and whole <= got


def test_near_duplicate_groups(spark, folder, documents):
    got = rows(simhash.document_groups(spark, folder))
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert prints == {i: simhash.fingerprint(r.text) % (1 << 64) for i, r in documents.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            lowest = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
            if lowest < group[i]:
                group[i], changed = lowest, True
    assert {i: r.component_id for i, r in got.items()} == group


def test_pipeline(spark, folder, documents):
    left = rows(corpus_pipeline.run(spark, folder))
    assert 0 < len(left) < len(documents) and left.keys() <= documents.keys()
    leaks = {r.doc_id for r in decontamination.document_leaks(spark, folder).collect()}
    rejected = {r.doc_id for r in host_rules.document_rules(spark, folder).where("NOT kept").collect()}
    assert not left.keys() & (leaks | rejected)
