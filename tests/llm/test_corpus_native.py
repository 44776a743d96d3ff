"""Rules, line removal, mixing, near-duplicates and decontamination against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from triplake.llm import boilerplate, components, decontamination, host_rules, mixing, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of river stone amber quiet lantern and bridge copper meadow is willow harbor".split()


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t"]) for _ in range(n))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"])[i % len(sources or ["a"])], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    plain = [prose(rng, rng.choice([1, 3, 40, 60, 200])) for _ in range(40)]
    return [None, "", " \n\t", "One", "a b c a b c", "x\x0by\x1fz é ñ#|\n\n#\n#", "w " * 3000, *plain, plain[0], plain[0]]


def ascii_words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_rule_counts(spark, odd_texts):
    got = {r["doc_id"]: r for r in host_rules.judge(table(spark, odd_texts)).select("doc_id", "rule_measures.*").collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words = ascii_words(text)
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if ascii_words(x)]
        counts = got[i]["counts"]
        assert counts["n_words"] == len(words)
        assert counts["word_chars"] == sum(map(len, words))
        assert counts["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert counts["n_dup_lines"] == len(lines) - len(set(lines))
        assert counts["n_repeat_words"] == len(repeated)
        assert got[i]["failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_host_rate_is_shrunk(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("tiny", True)] + [(None, False)] * 300
    rows += [(f"h{k}", k % 10 == 0 and j % 4 == 0) for k in range(30) for j in range(20)]
    hosts = host_rules.rejected_hosts(spark.createDataFrame(rows, "host string, failed boolean"))
    assert [r["host"] for r in hosts.collect()] == ["bad"]


def test_a_bad_host_is_rejected_with_its_passing_pages(spark):
    plain = lambda k: " ".join(f"w{k}x{j}" for j in range(60))
    marked = lambda k: plain(k) + " ###### $$$$$$"
    rows = [(k, marked(k) if k < 190 else plain(k), "noisy") for k in range(200)]
    rows += [(1000 + k, "too short" if k % 3 else plain(k), "half") for k in range(12)]
    rows += [(2000 + k, marked(k) if k % 9 == 0 else plain(k), f"s{k % 7}") for k in range(500)]
    rows += [(3000, marked(1), "single"), (3001, plain(2), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r["doc_id"] for r in host_rules.keep_good(docs).collect()}
    assert left == {i for i, text, source in rows if source != "noisy" and text != "too short"}


def test_rules_keep_columns_and_empty_tables(spark):
    rows = [(1, " ".join(map(str, range(80))), "s", 5), (1, "short", "s", 6), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
    left = host_rules.keep_good(docs)
    assert left.columns == docs.columns and left.collect() == docs.limit(1).collect()
    assert host_rules.keep_good(docs.limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_host(spark):
    texts, sources = [], []
    for i in range(60):
        host = ["x", "y", None][i % 3]
        texts.append("\n".join(["Menu home"] * (host == "x") + [f"text {i}", ""] + ["Menu home"] * (i in (1, 4))))
        sources.append(host)
    rows = [(i, t, s, 1, 2) for i, (t, s) in enumerate(zip(texts, sources))] + [(99, None, "x", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, page_host long")
    got = {r["doc_id"]: r for r in boilerplate.cut(docs).collect()}
    assert len(got) == 61 and got[99]["text"] is None
    for i in range(60):
        want = texts[i] if sources[i] != "x" else f"text {i}\n"
        assert got[i]["text"] == want and got[i]["lines_cut"] == (sources[i] == "x")
    clean = boilerplate.without_boilerplate(docs)
    assert clean.columns == docs.columns
    assert clean.where("n_chars != length(text)").count() == 0
    assert boilerplate.cut(docs.limit(0)).count() == 0


def test_copied_documents_keep_their_text(spark):
    rng = random.Random(6)
    fresh = lambda: "\n".join(" ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(8)) + "." for _ in range(12))
    exact, near = fresh(), fresh()
    texts = [fresh() for _ in range(100)] + [exact] * 50
    for _ in range(50):
        words = near.split(" ")
        words[rng.randrange(len(words))] = f"changed{rng.randrange(999)}"
        texts.append(" ".join(words))
    docs = table(spark, [f"Menu home\n{t}" for t in texts])
    got = {r["doc_id"]: r["text"] for r in boilerplate.cut(docs).collect()}
    assert got == dict(enumerate(texts))


def test_boilerplate_stands_out_from_ordinary_lines(spark):
    lines = {host: [[f"text {i}", f"more {i}"] for i in range(300)] for host in "ab"}
    for host in "ab":
        for i in range(0, 300, 25):
            lines[host][i].append("Imprint")
    # On this host many lines are in two or three texts, so twelve texts say little.
    for i in range(298):
        for k in range(3):
            lines["b"][i + k % (2 + i % 2)].append(f"common {i}")
    rows = [(host, "\n".join(x)) for host in "ab" for x in lines[host]]
    got = boilerplate.cut(spark.createDataFrame(rows, "source string, text string")).groupBy("source").agg(F.sum("lines_cut")).collect()
    assert dict(map(tuple, got)) == {"a": 12, "b": 0}


def test_small_hosts_lose_boilerplate(spark):
    rows = [("tiny", f"Imprint\ntext {i}") for i in range(4)]
    rows += [("small", f"text {i}" + "\nImprint" * (i < 4) + "\nSummary" * (i > 7)) for i in range(10)]
    got = boilerplate.cut(spark.createDataFrame(rows, "source string, text string")).collect()
    assert sorted((r["source"], r["text"]) for r in got) == sorted((h, t.replace("Imprint\n", "").replace("\nImprint", "")) for h, t in rows)


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    rng = random.Random(5)
    names = ["b", None, "a", "c", "é"]
    texts = [prose(rng, rng.choice([0, 5, 20, 50])) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t or None, names[min(int(rng.expovariate(0.7)), 4)]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = mixing.mix(docs, (3, 1, 2)).collect()
    assert len(got) == 2000
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len(ascii_words(texts[r["doc_id"]])) and r["taken"] in (0, r["size"], 2 * r["size"])
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    order = sorted((s for s in size if s is not None), key=str.encode) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    want, open_, rest = {}, set(order), 1.5 * sum(size.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * size[s]}
        for s in full or open_:
            want[s] = 2 * size[s] if full else level * weight[s]
            rest -= want[s] if full else 0
        open_ -= full or open_
    for s in order:
        assert math.isclose(want[s], target[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 100
    again = mixing.mix(docs.repartition(7), (3, 1, 2)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in got}
    assert mixing.mix(docs.limit(0), (3, 1, 2)).count() == 0


def test_mixed_is_in_order(spark):
    docs = table(spark, ["a b c"] * 30 + [None], ["p", "q"])
    out = mixing.mixed(docs.withColumn("mix_id", F.lit(0)), (1, 1))
    assert out.columns == [*docs.columns, "mix_id", "copies", "mix_time"]
    times = [r["mix_time"] for r in out.collect()]
    assert times == sorted(times)
    # Both sources would send their 23rd document at the same time, and only one more fits.
    assert sum(r["copies"] for r in out.collect()) == 44


def plain_print(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, near):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    rng = random.Random(9)
    long = [prose(rng, 400) for _ in range(6)]
    texts = odd_texts + [" ".join(w if rng.random() > 0.01 else "odd" for w in t.split()).upper() for t in long for _ in range(8)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [plain_print(t) for t in texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    want = plain_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = simhash.one_of_each(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.one_of_each(table(spark, texts).limit(0)).count() == 0


def test_links_find_every_pair(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(5)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    got = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    assert {tuple(r) for r in got} == want


def test_components_of_paths_stars_and_cliques(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(2000 + i, 2100) for i in range(50)]
    edges += [(3000 + rng.randrange(60), 3000 + rng.randrange(60)) for _ in range(70)] + [(5, 5), (7, None)]
    groups = defaultdict(set)
    for r in components.components(spark.createDataFrame(edges, "x long, y long")).collect():
        groups[r["root"]].add(r["node"])
    scrambled = {r["i"]: r["s"] for r in spark.range(4000).select(F.col("id").alias("i"), components.scramble(F.col("id")).alias("s")).collect()}
    assert len(set(scrambled.values())) == 4000
    nodes = sorted({n for e in edges if None not in e and e[0] != e[1] for n in e})
    pairs = {tuple(sorted(e)) for e in edges if None not in e}
    want = defaultdict(set)
    for n, r in plain_groups(nodes, lambda a, b: (a, b) in pairs).items():
        want[r].add(scrambled[n])
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))
    assert components.components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(60)}" for _ in range(n)]
    items = [fresh(n) for n in (12, 30, 40, 25)]
    texts, want = [None, "", "a b"], set()
    for k in range(40):
        item = items[k % 4]
        body = fresh(rng.choice([0, 30, 200]))
        copied = [w if rng.random() > 0.08 else "changed" for w in item]
        if k % 5:
            body[len(body) // 2 : len(body) // 2] = [w.upper() + "," for w in copied]
            if sum(a == b for a, b in zip(item, copied)) >= 0.9 * len(item):
                want.add((len(texts), k % 4))
        texts.append(" ".join(body))
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (7, None), (8, "")], "item_id long, text string")
    docs = table(spark, texts)
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.overlaps(docs, bench).collect()}
    planted = {(3 + k, k % 4) for k in range(40) if k % 5}
    assert want <= got <= planted
    left = {r["doc_id"] for r in decontamination.without_benchmark(docs, bench).collect()}
    assert left == set(range(len(texts))) - {d for d, _ in got}
    assert decontamination.overlaps(docs, bench.limit(0)).count() == 0
    assert decontamination.overlaps(docs.limit(0), bench).count() == 0


def test_short_items_match_brute_force(spark):
    rng = random.Random(11)
    some = lambda n: [rng.choice("abcdefg") * 2 for _ in range(n)]
    items = {n: some(n) for n in range(1, 9)}
    texts = [some(rng.randint(0, 40)) for _ in range(120)]
    for k, text in enumerate(texts):
        part = list(items[k % 8 + 1])
        if len(part) > 4:
            part[rng.randrange(len(part))] = "new"
        text[len(text) // 2 : len(text) // 2] = part
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.overlaps(table(spark, [" ".join(t) for t in texts]), bench).collect()}
    agreeing = lambda text, item, at: sum(0 <= at + i < len(text) and text[at + i] == w for i, w in enumerate(item))
    want = {(k, n) for k, text in enumerate(texts) for n, item in items.items() if any(agreeing(text, item, at) >= 0.8 * n for at in range(-n, len(text)))}
    # A word that is replaced by the text's end or beginning may be missed.
    inside = {(k, n) for k, text in enumerate(texts) for n, item in items.items() if any(agreeing(text, item, at) >= 0.8 * n for at in range(len(text) - n + 1))}
    assert inside <= got <= want and len(inside) > 120


@pytest.mark.parametrize("size", range(15, 21))
def test_some_seed_survives_replaced_words(size):
    seeds = [{at + i for i in mask} for mask in decontamination.MASKS for at in range(size - max(mask))]
    replaced = size - math.ceil(decontamination.AGREE * size)
    assert all(any(seed.isdisjoint(gone) for seed in seeds) for gone in combinations(range(size), replaced))
