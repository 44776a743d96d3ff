"""Quality rules judged per document and per host.

A document fails by itself when it is too short or repeats itself.  Failures of these
and two further rules (many symbols, repeated lines) are also counted per host, each rule
for itself.  A host's failure rate is shrunk towards the rate of all hosts with an empirical
beta prior, so that a host of few pages is not condemned by one bad page.  A host is
rejected, with all of its documents, when it is all but certain that it fails a rule far
more often than hosts usually do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import WHITE, broadcast_if_small, free_name, let, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINES_PERCENT = 30
#: What each rule objects to, given a document's counts.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < MIN_WORDS,
    "repeats_itself": lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
    "many_symbols": lambda m: 100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > MAX_DUPLICATE_LINES_PERCENT * m["n_lines"],
}
#: Rules that reject a document by themselves; the others only count for its host.
OWN_RULES = ("too_short", "repeats_itself")
#: Standard deviations by which a host's rate must lie above the limit.
CERTAINTY = 3.0


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text has twice or more."""

    def covered(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
            let(ordered, lambda s: let(repeated_places(s), spread))
        )

    def repeated_places(s: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(s, at)["g"] == x["g"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def spread(places: Column) -> Column:
        new = F.transform(places, lambda p, j: F.coalesce(F.least(p - F.get(places, j - 1), F.lit(width)), F.lit(width)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    def grams(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))

    return let(tokens, lambda w: let(grams(w), covered))


def line_counts(text: Column) -> Column:
    """``n_lines``, the lines with a word, and ``n_dup_lines``, those that equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE, "")) > 0)
    count = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return let(lines, count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``rule_measures``: ``counts``, ``failures`` per rule, and ``failed``.

    A null or empty text has no words and fails as too short.  A column of ``docs`` with that name is replaced.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() == "rule_measures"))
    whole = F.coalesce(docs[text], F.lit(""))
    counted = lambda tokens, lines: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.translate(whole, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines["n_dup_lines"].alias("n_dup_lines"),
        repeated_window_words(tokens).alias("n_repeat_words"),
        lines["n_lines"].alias("n_lines"),
    )
    counts = let(line_counts(whole), lambda lines: let(words(whole), lambda tokens: counted(tokens, lines)))
    failures = lambda m: F.struct(*(rule(m).alias(name) for name, rule in RULES.items()))
    failed = lambda m: F.greatest(*(RULES[name](m) for name in OWN_RULES))
    return docs.withColumn("rule_measures", let(counts, lambda m: F.struct(m.alias("counts"), failures(m).alias("failures"), failed(m).alias("failed"))))


def rejected_hosts(judged: DataFrame) -> DataFrame:
    """Hosts that fail some rule too often, from ``host`` and one boolean column per rule.

    The beta prior of a rule is fitted to the hosts' rates by moments: its mean is the
    failure rate of all documents, its weight follows from how much more the hosts' rates
    vary than chance alone would make them.  The limit lies half-way between that mean and
    1, and a host's shrunken rate must exceed it by ``CERTAINTY`` of its standard deviations.
    A null host is a host like any other.
    """
    rules = [c for c in judged.columns if c != "host"]
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("n"), *(F.sum(F.col(c).cast("long")).alias(c) for c in rules)))
    total = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *(F.sum(c).alias(c) for c in rules)).first()
    pages = total["n"] or 1
    means = {c: (total[c] or 0) / pages for c in rules}
    spreads = hosts.agg(*(F.sum(F.col("n") * F.pow(F.col(c) / F.col("n") - means[c], 2)).alias(c) for c in rules)).first()
    too_often = F.lit(False)
    for c in rules:
        chance = means[c] * (1 - means[c])
        between = ((spreads[c] or 0.0) - (total["hosts"] - 1) * chance) / pages
        weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rate = (F.col(c) + means[c] * weight) / (F.col("n") + weight)
        deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
        too_often = too_often | (rate - CERTAINTY * deviation > (1 + means[c]) / 2)
    return hosts.where(too_often).select("host")


def with_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """The stored result of :func:`measure` with ``kept`` added to ``rule_measures``."""
    bad = rejected_hosts(measured.select(F.col(host).alias("host"), "rule_measures.failures.*"))
    name = free_name(measured, "rejected_host")
    bad = stored(bad.select(F.struct("host").alias(name)))
    # The host is wrapped in a struct so that a rejected null host differs from no match.
    joined = measured.join(broadcast_if_small(bad), F.struct(measured[host].alias("host")) == bad[name], "left")
    kept = ~F.col("rule_measures.failed") & F.col(name).isNull()
    return joined.withColumn("rule_measures", F.col("rule_measures").withField("kept", kept)).drop(name)


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with a struct ``rule_measures`` (``counts``, ``failures``, ``failed``, ``kept``).

    Every row is judged and returned, repeated rows each for themselves.  The rules are
    worked out once and stored with the rows, for the hosts' rates and for the result.
    """
    return with_verdicts(stored(measure(docs, text)), host)


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass their own rules and whose host passes, columns unchanged."""
    own = free_name(docs, "judged_row")
    rows = docs.select(F.struct(*docs.columns).alias(own), F.col(text).alias("text"), F.col(host).alias("host"))
    return judge(rows, "text", "host").where("rule_measures.kept").select(f"{own}.*")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as the host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    judged = with_verdicts(stored(measure(docs).drop("text")))
    counts = [f"rule_measures.counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, F.col("rule_measures.failed").alias("base_failed"), "rule_measures.kept", "rule_measures.failures")
