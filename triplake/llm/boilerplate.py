"""Removal of lines that a site repeats on many of its pages.

For each host the different texts holding a line are counted.  Lines in more texts than
the host's ordinary lines ever reach are navigation, footers and notices, and are cut from
every page of that host; the same line stays on hosts where it is rare.  Copies and near copies of a page count as one text, since otherwise the
lines of a page that is copied often would all look like boilerplate.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import WHITE, broadcast_if_small, free_name, let, stored

#: Lines in a larger part of a host's different texts are boilerplate however often others repeat.
MAX_RATIO = 0.1
#: A line must be in this many different texts of a host to be boilerplate.
MIN_PAGES = 3
#: Near copies agree in one of ``SAMPLES`` random choices of ``PIECES`` sentence pieces.
SAMPLES, PIECES = 12, 4
#: What one text counts, so that parts of it are whole numbers and sums do not depend on their order.
WHOLE = 1 << 20


def line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def samples(text: Column, host: Column) -> Column:
    """``SAMPLES`` hashes, of which near copies on one host share at least one.

    Each stands for the ``PIECES`` pieces between punctuation marks whose hashes lie
    nearest to fixed random numbers, so it changes only if one of these pieces does.
    """
    rng = random.Random(1)
    pieces = F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\p{P}\n]+"), lambda x: F.trim(x)), "")
    nearest = lambda hashes, to: F.array_min(F.transform(hashes, lambda x: x.bitwiseXOR(F.lit(to))))
    chosen = lambda hashes: F.array(*(F.xxhash64(F.lit(k), host, *(nearest(hashes, rng.getrandbits(64) - (1 << 63)) for _ in range(PIECES))) for k in range(SAMPLES)))
    return let(F.transform(pieces, lambda x: F.xxhash64(x)), chosen)


def counted_once(pages: DataFrame) -> DataFrame:
    """``pages``, which has ``samples``, with ``part``: ``WHOLE`` divided by the number of the page's copies."""
    pages = pages.withColumn("page", F.xxhash64("samples"))
    each = pages.groupBy("page").agg(F.first("samples").alias("samples"), F.count("*").alias("n")).select("page", "n", F.explode("samples").alias("sample"))
    each = stored(each)
    shared = stored(each.groupBy(F.col("sample").alias("shared")).agg(F.sum("n").alias("copies")).where("copies > 1"))
    copied = each.join(broadcast_if_small(shared), F.col("sample") == F.col("shared")).groupBy(F.col("page").alias("copied")).agg(F.max("copies").alias("copies"))
    joined = pages.join(broadcast_if_small(stored(copied)), F.col("page") == F.col("copied"), "left")
    return joined.withColumn("part", F.round(WHOLE / F.coalesce("copies", F.lit(1))).cast("long")).drop("page", "copied", "copies")


def boilerplate_lines(docs: DataFrame, text: str, host: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per host with the keys of its boilerplate lines, dealt to buckets.

    Lines without a word are never counted.
    """
    lines = F.filter(F.array_distinct(F.split(F.col(text), "\n")), lambda x: F.length(F.translate(x, WHITE, "")) > 0)
    pages = docs.select(F.col(host).alias("host"), samples(F.col(text), F.col(host)).alias("samples"), F.transform(lines, line_key).alias("keys"))
    pages = counted_once(stored(pages)).select("host", "part", "keys")
    texts = F.round(F.sum("part") / WHOLE)
    totals = pages.groupBy(F.col("host").alias("page_host")).agg(texts.alias("pages"))
    counted = pages.select("host", "part", F.explode("keys").alias("key")).groupBy("host", "key").agg(texts.alias("found"))
    # Rarer lines are only needed by number.
    table = stored(counted.groupBy("host", "found", F.when(F.col("found") >= min_pages, F.col("key")).alias("key")).agg(F.count("*").alias("lines")))
    number = lambda which: F.sum(F.when(which, F.col("lines")).otherwise(0))
    usual = table.groupBy(F.col("host").alias("line_host")).agg(ordinary_limit(number(F.col("found") < 2), number(F.col("found").between(2, 3)), F.sum("lines")).alias("usual"))
    limits = totals.join(usual, F.col("page_host").eqNullSafe(F.col("line_host"))).select("page_host", F.least("usual", max_ratio * F.col("pages")).alias("limit"))
    common = table.where("key IS NOT NULL").join(limits, F.col("host").eqNullSafe(F.col("page_host"))).where("found > limit")
    return common.groupBy("host").agg(F.collect_list("key").alias("keys")).select("host", in_buckets(F.col("keys")).alias("keys"))


def ordinary_limit(once: Column, twice: Column, lines: Column) -> Column:
    """The number of texts that less than one ordinary line of a host exceeds.

    ``twice`` lines are in two or three texts and ``once`` in one.  If each doubling of the
    texts leaves the same part of the lines, ``lines * (twice / once) ** n`` are in 2**n texts.
    Null if lines repeat too often to tell.
    """
    twice = F.greatest(twice, F.lit(1))
    return F.when(once > twice, F.pow(F.lit(2.0), F.ln(lines) / F.ln(once / twice)))


def in_buckets(keys: Column) -> Column:
    """Line keys as an array of short arrays, so that looking one up takes the same time on every host."""
    last = F.floor(F.size(keys) / 8).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.filter(keys, lambda k: F.pmod(k["a"], last + 1) == b))


def in_keys(line: Column, buckets: Column) -> Column:
    return let(line_key(line), lambda k: F.array_contains(F.get(buckets, F.pmod(k["a"], F.size(buckets)).cast("int")), k))


def cut(docs: DataFrame, text: str = "text", host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text`` and a column ``lines_cut``.

    Every row stays, also those left without text; null texts stay null.  A null
    host is a host like any other.  A column of ``docs`` named ``lines_cut`` is replaced.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() == "lines_cut"))
    at, keys, kept = (free_name(docs, n) for n in ("boilerplate_host", "boilerplate_keys", "lines_left"))
    found = stored(boilerplate_lines(docs, text, host, max_ratio, min_pages).toDF(at, keys))
    joined = docs.join(broadcast_if_small(found), docs[host].eqNullSafe(found[at]), "left")
    all_lines = F.split(docs[text], "\n")
    left = F.filter(all_lines, lambda x: ~in_keys(x, found[keys]))
    joined = joined.withColumn(kept, F.when(found[keys].isNotNull(), left))
    new = F.when(F.col(kept).isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    gone = F.coalesce(F.size(all_lines) - F.size(F.col(kept)), F.lit(0)).cast("long")
    gone = F.when(F.col(kept).isNull(), F.lit(0).cast("long")).otherwise(gone)
    return joined.select(*(new.alias(c) if c == text else docs[c] for c in docs.columns), gone.alias("lines_cut"))


def without_boilerplate(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with boilerplate cut and ``n_chars``, if there, counted anew; columns unchanged."""
    clean = cut(docs, text, host)
    size = F.length(clean[text]).cast("long")
    return clean.select(*(size.alias(c) if c == "n_chars" else clean[c] for c in docs.columns))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after the cut and the number of lines it lost."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return cut(docs).select("doc_id", "source", "lines_cut", "text")
