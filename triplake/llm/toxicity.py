"""A toxicity score from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, accents and digits
that stand for letters all become plain letters, so that a disguised word reads like
the word.  One Aho-Corasick automaton then finds all terms of the lexicon at the
starts of words.  A term inside an exception phrase does not count.  The weights
found, divided by the length of the text, give the score.

The lexicon is learnt from labelled texts: a term is the start of a word that takes a
far larger share of toxic texts than of others.  An exception is a word, or a term's word
with a neighbour, that clean texts use no less than toxic ones.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, stored
from triplake.llm.quality_model import held_out
from triplake.session import ship_package

#: Labelled texts the lexicon is learnt from at most; of more, an even sample by a hash of their id.
MAX_LABELLED = 20_000
#: Different toxic texts that a term must explain (fewer if there are under 250), and times its share there must exceed that in other texts.
MIN_TEXTS = 5
MIN_LIFT = 8.0
#: Terms that explain one toxic text: those of largest gain among all that it has.
EXPLAINING = 2
TERM_LETTERS = range(3, 11)
MAX_TERMS = 2_000
#: Words added to every length, so that one hit in a very short text does not decide.
EXTRA_WORDS = 30
ACCEPT = 0.5
SUMS = ("toxic_texts", "toxic_share", "clean_texts", "clean_share")
#: Phrases that a worker adds up before it passes them on; bounds its memory.
PHRASES_AT_ONCE = 100_000

#: Digits and signs that stand for letters.
LEET = dict(zip("0134578@$", "oieastbas"))
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авеікмнорстухѕјԁαβεικνορτυχ", "abeikmhopctyxsjdabeikvoptux"))


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        letters = []
        for char in unicodedata.normalize("NFKD", chr(code).casefold()):
            char = LEET.get(char, HOMOGLYPHS.get(char, char))
            if char.isalpha():
                letters.append(char)
            elif not unicodedata.combining(char):
                letters.append(" ")
        self[code] = "".join(letters)
        return self[code]


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The words of a text in plain lower-case letters, each with a space before and after it."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights of terms, exception phrases, and how weight per word becomes a probability.

    Terms and exceptions are folded texts.  One that starts with a space matches at the start of
    a word only, and one that ends with a space only at the end of one.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    base: float = 0.0
    extra_words: int = EXTRA_WORDS

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.terms, *self.exceptions}:
            found.add_word(term, (len(term), self.terms.get(term, 0.0), term in self.exceptions))
        if len(found):
            found.make_automaton()
        return found

    @cached_property
    def place(self) -> dict[str, int]:
        return {term: k for k, term in enumerate(self.terms)}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def hits(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of every term in a folded text that no exception covers."""
        if not self.terms:
            return
        met, excepted = [], []
        for last, (length, weight, exception) in self.automaton.iter(text):
            (excepted if exception else met).append((last + 1 - length, last + 1, weight))
        longest = max(map(len, self.exceptions), default=0)
        ends = [end for _, end, _ in excepted]
        for start, end, weight in met:
            # Matches come by their ends, so only those that end soon after the term can cover it.
            near = excepted[bisect_left(ends, end) : bisect_right(ends, start + longest)]
            if not any(a <= start for a, *_ in near):
                yield start, end, weight

    def density(self, text: str | None) -> float:
        """Weight of the terms found, per word."""
        plain = folded(text)
        return sum(weight for *_, weight in self.hits(plain)) / (plain.count(" ") - 1 + self.extra_words)

    def score(self, density: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * np.asarray(density, float), -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``(text, label)``, each different text once per label, of the rows of ``labels`` (``doc_id, label``).

    Null labels are left out.  Stored, as it is read several times.
    """
    labels = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "label").distinct()
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = stored(labels.where((F.xxhash64("labelled") / 2.0**64 + 0.5) < share))
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).join(broadcast_if_small(chosen), F.col("doc_id") == F.col("labelled"))
    return stored(rows.select("text", F.col("label").cast("int").alias("label")).dropDuplicates())


def _shares(sample: DataFrame, phrases_of: Callable[[str], Counter]) -> DataFrame:
    """Per phrase: toxic and clean texts that have it, and the sums of its shares of their words.

    ``phrases_of`` gives how often each phrase is in a folded text.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[float]] = {}
        taken = lambda: pd.DataFrame([(phrase, *sums) for phrase, sums in found.items()], columns=["phrase", *SUMS])
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                plain = folded(text)
                length, at = plain.count(" ") - 1 + EXTRA_WORDS, 0 if label == 1 else 2
                for phrase, n in phrases_of(plain).items():
                    sums = found.setdefault(phrase, [0.0] * len(SUMS))
                    sums[at] += 1
                    sums[at + 1] += n / length
                if len(found) > PHRASES_AT_ONCE:
                    yield taken()
                    found.clear()
        yield taken()

    columns = ", ".join(f"{name} double" for name in SUMS)
    return sample.mapInPandas(batches, f"phrase string, {columns}").groupBy("phrase").agg(*(F.sum(name).alias(name) for name in SUMS))


def word_starts(plain: str) -> Counter:
    """How often a folded text has each start of a word, and each short word whole."""
    found: Counter = Counter()
    for word, n in Counter(plain.split()).items():
        found[f" {word} "[: TERM_LETTERS.stop + 1]] += n
        for letters in TERM_LETTERS:
            if letters <= len(word):
                found[f" {word[:letters]}"] += n
    return found


def chosen_terms(found: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms and their weights out of the shares of all word starts.

    Terms that explain most come first; one that begins another, or is begun by it, adds
    nothing and is left out.
    """
    smooth = 0.02 / EXTRA_WORDS
    lift = ((found["toxic_share"] / toxic) + smooth / toxic) / ((found["clean_share"] / clean) + smooth / clean)
    found = found.assign(weight=np.log(lift), gain=found["toxic_share"] * np.log(lift), letters=found["phrase"].str.len())
    terms: dict[str, float] = {}
    begun: set[str] = set()
    for row in found[lift >= MIN_LIFT].sort_values(["gain", "letters", "phrase"], ascending=[False, False, True]).itertuples():
        starts = {row.phrase[:n] for n in range(2, len(row.phrase) + 1)}
        if row.phrase not in begun and not starts & terms.keys() and len(terms) < MAX_TERMS:
            terms[row.phrase] = float(row.weight)
            begun |= starts
    return terms


def explaining(lexicon: Lexicon, plain: str) -> Counter:
    """The terms in a folded text that come first in the lexicon.

    Words that near copies of a toxic text share by chance follow after its real terms.
    """
    met = {plain[start:end] for start, end, _ in lexicon.hits(plain)}
    return Counter(sorted(met, key=lexicon.place.__getitem__)[:EXPLAINING])


def phrases_around(lexicon: Lexicon, plain: str) -> Counter:
    """Words in which terms are found in a folded text, alone and with the word before and after."""
    found: Counter = Counter()
    for start, end, _ in lexicon.hits(plain):
        left = plain.rfind(" ", 0, start + 1)
        right = plain.find(" ", end - 1)
        before, after = plain.rfind(" ", 0, max(left, 0)), plain.find(" ", right + 1)
        found[plain[left : right + 1]] += 1
        if before >= 0:
            found[plain[before : right + 1]] += 1
        if after >= 0:
            found[plain[left : after + 1]] += 1
    return found


def calibrated(lexicon: Lexicon, density: np.ndarray, label: np.ndarray) -> Lexicon:
    """The lexicon with the logistic curve that fits the labels best, by Newton's method with a slight pull to 0."""
    x = np.stack([np.ones(len(density)), density / 0.01], axis=1)
    beta, pull = np.zeros(2), np.array([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, x.T @ (label - p) - pull * beta)
        beta += np.clip(step, -3, 3)
    return Lexicon(lexicon.terms, lexicon.exceptions, float(max(0.0, beta[1]) / 0.01), float(beta[0]), lexicon.extra_words)


def densities(docs: DataFrame, lexicon: Lexicon, key: str, kind: str = "long") -> DataFrame:
    """``(key, density)`` of every row of ``docs``, which has the columns ``key`` and ``text``."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({key: frame[key].astype("Int64"), "density": np.array([lexicon.density(t) for t in frame["text"]], float)})

    ship_package(docs.sparkSession)
    return docs.select(F.col(key).cast(kind).alias(key), "text").mapInPandas(batches, f"{key} {kind}, density double")


def learnt(sample: DataFrame) -> Lexicon:
    """The lexicon of a :func:`labelled_sample`; without toxic or without clean texts it is empty."""
    ship_package(sample.sparkSession)
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = texts.get(1, 0), sum(n for label, n in texts.items() if label != 1)
    if not toxic or not clean:
        return Lexicon({}, base=float(np.log((toxic + 1) / (clean + 1))))
    likely = F.col("toxic_share") * clean >= F.col("clean_share") * (toxic * MIN_LIFT)
    needed = F.col("toxic_texts") >= min(MIN_TEXTS, max(2, toxic // 50))
    first = Lexicon(chosen_terms(_shares(sample, word_starts).where(needed & likely).toPandas(), toxic, clean))
    used = set(_shares(sample, lambda plain: explaining(first, plain)).where(needed).toPandas()["phrase"])
    lexicon = Lexicon({term: weight for term, weight in first.terms.items() if term in used})
    clean_use = (F.col("clean_texts") >= MIN_TEXTS) & (F.col("clean_share") * toxic >= F.col("toxic_share") * clean)
    exceptions = _shares(sample, lambda plain: phrases_around(lexicon, plain)).where(clean_use).select("phrase").toPandas()
    lexicon = Lexicon(lexicon.terms, tuple(sorted(set(exceptions["phrase"]) - lexicon.terms.keys())))
    rows = densities(sample.select(F.col("label"), "text"), lexicon, "label", "int").toPandas()
    return calibrated(lexicon, rows["density"].to_numpy(float), (rows["label"] == 1).to_numpy(float))


def toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row; null and empty texts have the score of a text without terms."""
    found = densities(docs.select("doc_id", F.col(text).alias("text")), lexicon, "doc_id")
    chance = 1 / (1 + F.exp(-(F.lit(lexicon.base) + F.lit(lexicon.slope) * F.col("density"))))
    return found.select("doc_id", chance.alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity(docs, learnt(labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
