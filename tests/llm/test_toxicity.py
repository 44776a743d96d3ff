"""The toxicity lexicon: folding, exceptions, and accuracy on labels it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from triplake.llm import toxicity
from triplake.llm.toxicity import Lexicon, folded


def test_disguised_words_read_like_the_word():
    for text in ("IDIOT", "1d10t", "іdіоt", "ïdïöt", "ｉｄｉｏｔ", "id́iot"):
        assert folded(text) == " idiot ", text
    assert folded(None) == folded("") == folded(" ... ") == "  "


def test_terms_match_word_starts_and_exceptions_do_not_count():
    lexicon = Lexicon({" trash": 2.0, " ass ": 3.0}, (" trash can ",))
    found = lambda text: sum(weight for *_, weight in lexicon.hits(folded(text)))
    assert found("you trash, trashy ass!") == 7.0
    assert found("a trash can, an assistant, potrash") == 0.0
    assert found("trash trash can") == 2.0
    assert lexicon.density("trash") > lexicon.density("trash " + "word " * 50) > 0


def corpus(seed: int, n: int):
    """Made-up texts: label 1 uses made-up insults often, label 0 at most one of them, in a harmless phrase."""
    rng = random.Random(seed)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ra", "te", "vu") for b in ("nar", "pel", "sti", "gom", "dur", "fen")]
    for k in range(n):
        text = [rng.choice(plain) for _ in range(rng.randint(5, 200))]
        toxic = k % 5 == 0
        if toxic:
            for _ in range(1 + len(text) // 20):
                text.insert(rng.randrange(len(text)), rng.choice(["grobnik", "gr0bnika", "zlurpo", "ZLURP"]))
        elif k % 3 == 0:
            text.insert(rng.randrange(len(text)), "zlurpfest")
        yield k, " ".join(text), int(toxic)


def test_learnt_lexicon_separates_unseen_texts(spark):
    rows = list(corpus(1, 600))
    odd = [(9001, None, None), (9002, "", 0), (9003, None, 0), (None, "zlurp", 1), (9004, "grobnik " * 30_000, 1)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows + odd], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows + odd] + [(5, 1), (5, 1)], "doc_id long, label int")
    lexicon = toxicity.learnt(toxicity.labelled_sample(docs, labels))
    assert any(" zlurp".startswith(t.rstrip()) or t.startswith(" zlurp") for t in lexicon.terms)
    unseen = list(corpus(2, 400))
    chance = lexicon.score(np.array([lexicon.density(t) for _, t, _ in unseen]))
    right = [(p >= 0.5) == bool(y) for p, (_, _, y) in zip(chance, unseen)]
    assert np.mean(right) > 0.98
    scored = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs, lexicon).collect()}
    assert len(scored) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scored.values())
    assert scored[9001] == scored[9002] < 0.5 < scored[9004]


@pytest.mark.parametrize("rows", [[], [(1, "a b", 0)], [(1, "a b", 1)]])
def test_one_class_alone_gives_a_constant_score(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    lexicon = toxicity.learnt(toxicity.labelled_sample(docs, labels))
    assert len({r["score"] for r in toxicity.toxicity(docs, lexicon).collect()}) == 1


def test_registered_scores_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).toPandas()
    known = got.merge(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").toPandas(), on="doc_id")
    known = known[known["held_out"]]
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert known[known["toxic"] == 1]["predicted"].mean() > 0.9
    assert known[known["toxic"] == 0]["predicted"].mean() < 0.01
