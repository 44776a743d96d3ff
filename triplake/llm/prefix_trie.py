"""Shared beginnings of conversations, as a trie.

Serving many conversations that start alike can reuse the work done on their common
turns.  Each node of the trie is a sequence of first turns that at least one
conversation has.

Conversations are rebuilt first: a conversation may take its head from another and keep
its own turns after that.  No rebuilt text is written.  Every turn is hashed to an
invertible affine map, and the fingerprint of a sequence is the product of its maps.
Products can be put together from parts, so the fingerprint of a rebuilt beginning is

    head of the other conversation * inverse of the own head * own beginning

and a conversation that spans many tasks is multiplied piece by piece.  Sequences with the
same fingerprint are then compared turn by turn through references to the stored turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, stored
from triplake.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Products are taken modulo this prime, so that two factors fit into 64 bits.
PRIME = (1 << 31) - 1
#: A fingerprint has two maps ``x -> a * x + b``, 124 bits in all.
LANES = ("a1", "b1", "a2", "b2")
IDENTITY = (1, 0, 1, 0)
#: Longest head that is taken from another conversation.
MOST_HEAD = 3
#: Range of conversation ids that are joined to one text at once.
IDS_AT_ONCE = 1 << 14


def product(first: tuple, then: tuple) -> tuple:
    """The product of two fingerprints, as numbers or columns."""
    out = []
    for k in (0, 2):
        out += [first[k] * then[k] % PRIME, (first[k + 1] * then[k] % PRIME + then[k + 1]) % PRIME]
    return tuple(out)


def inverse(of: tuple) -> tuple:
    """The fingerprint whose product with ``of`` is the identity."""
    out = []
    for k in (0, 2):
        back = pow(int(of[k]), -1, PRIME)
        out += [back, -int(of[k + 1]) * back % PRIME]
    return tuple(out)


def lanes(of: str) -> tuple[Column, ...]:
    return tuple(F.col(f"{of}.{name}" if of else name) for name in LANES)


def fingerprint(values: tuple) -> Column:
    return F.struct(*((v if isinstance(v, Column) else F.lit(v)).cast("long").alias(name) for v, name in zip(values, LANES)))


def turn_maps(role: Column, text: Column, seed: int) -> list[Column]:
    """The map of a single turn."""
    maps = []
    for lane in range(2):
        code = F.xxhash64(F.lit(seed), F.lit(lane), F.octet_length(role), role, text)
        maps += [F.shiftrightunsigned(code, 33) % (PRIME - 1) + 1, code.bitwiseAND(F.lit(PRIME)) % PRIME]
    return [m.cast("long").alias(name) for m, name in zip(maps, LANES)]


def numbered_turns(turns: DataFrame, seed: int = 0) -> DataFrame:
    """Every turn with its place in its conversation and what the turns up to it add up to.

    Returns ``conv_id, place`` (from 1), ``said`` (the turn's words), ``words`` and ``print`` (of all turns
    so far), ``role`` and ``text``.
    Turns are sorted over the cluster, so that a conversation may span tasks: each task
    multiplies its own stretch, and what lies before it is put in front afterwards.
    Equal turn numbers are ordered by what the turns say.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("said"), *turn_maps(role, text, seed),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "a1", "b1", "a2", "b2"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("stretch", F.spark_partition_id())

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, place, words, sofar = None, 0, 0, IDENTITY
        for frame in frames:
            found = []
            for c, w, *turn in zip(*(frame[name].tolist() for name in ("conv_id", "said", *LANES))):
                if c != conversation:
                    conversation, place, words, sofar = c, 0, 0, IDENTITY
                place, words, sofar = place + 1, words + w, product(sofar, turn)
                found.append((place, words, *sofar))
            frame[["place", "words", *LANES]] = pd.DataFrame(found, columns=["place", "words", *LANES], dtype="int64", index=frame.index)
            yield frame[["stretch", "conv_id", "place", "said", "words", *LANES, "role", "text"]]

    ship_package(turns.sparkSession)
    schema = f"stretch int, conv_id long, place long, said long, words long, {', '.join(f'{name} long' for name in LANES)}, role string, text string"
    local = stored(ordered.mapInPandas(batches, schema))

    # One row per task: what its last conversation adds up to there.
    ends = local.groupBy("stretch").agg(F.max(F.struct("conv_id", "place", "words", *LANES)).alias("end"), F.min("conv_id").alias("first_id"))
    before, carried, last = [], None, None
    for r in ends.orderBy("stretch").collect():
        if last == r["first_id"]:
            before.append((r["stretch"], last, *carried))
        here = r["end"]
        if last == here["conv_id"]:
            carried = (carried[0] + here["place"], carried[1] + here["words"], *product(carried[2:], tuple(here[3:])))
        else:
            carried = tuple(here[1:])
        last = here["conv_id"]
    earlier = turns.sparkSession.createDataFrame(before, "at int, of long, places long, count long, x1 long, y1 long, x2 long, y2 long")
    joined = local.join(F.broadcast(earlier), (F.col("stretch") == F.col("at")) & (F.col("conv_id") == F.col("of")), "left")
    front = tuple(F.coalesce(F.col(c), F.lit(v)) for c, v in zip(("x1", "y1", "x2", "y2"), IDENTITY))
    more = lambda name, by: (F.col(name) + F.coalesce(F.col(by), F.lit(0))).alias(name)
    return joined.select("conv_id", more("place", "places"), "said", more("words", "count"), fingerprint(product(front, lanes(""))).alias("print"), "role", "text")


def heads(numbered: DataFrame, base: Column, head: Column) -> DataFrame:
    """How each conversation is rebuilt, one row for each.

    ``taken`` are the turns of its new head (as in :func:`numbered_turns`, without text), ``own_head``
    the number of own turns left out, ``own_words`` their words, ``new_words`` those of the new head,
    ``shift`` the factor that turns the fingerprint of an own beginning into that of the rebuilt one,
    and ``full`` the number of turns afterwards.
    """
    early = F.when(F.col("place") <= MOST_HEAD, F.struct("place", "said", "words", "print"))
    own = stored(numbered.groupBy("conv_id").agg(F.max("place").alias("length"), F.sort_array(F.collect_list(early)).alias("early")))
    others = own.select(F.col("conv_id").alias("other"), F.col("early").alias("theirs"))
    head = F.least(head, F.lit(MOST_HEAD)).cast("int")
    found = own.join(broadcast_if_small(others), base == F.col("other"), "left").select(
        "conv_id", "length", F.least(head.cast("long"), F.col("length")).alias("own_head"), "early",
        F.slice(F.coalesce("theirs", F.array().cast(own.schema["early"].dataType)), 1, head).alias("taken"),
    ).withColumn("left_out", F.get("early", F.col("own_head").cast("int") - 1))

    def inverses(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            undone = [inverse(v) for v in zip(*(frame[name].tolist() for name in LANES))]
            yield pd.DataFrame(undone, columns=list(LANES), dtype="int64").assign(undone_id=frame["conv_id"].to_numpy())

    undone = found.where("left_out IS NOT NULL").select("conv_id", "left_out.print.*")
    undone = undone.mapInPandas(inverses, f"{', '.join(f'{name} long' for name in LANES)}, undone_id long")
    found = found.join(undone, F.col("conv_id") == F.col("undone_id"), "left")
    new = F.get("taken", F.size("taken") - 1)
    of_head = tuple(F.coalesce(new["print"][name], F.lit(v)) for name, v in zip(LANES, IDENTITY))
    undo = tuple(F.coalesce(F.col(name), F.lit(v)) for name, v in zip(LANES, IDENTITY))
    return stored(found.select(
        "conv_id", "taken", "own_head", F.coalesce("left_out.words", F.lit(0)).alias("own_words"), F.coalesce(new["words"], F.lit(0)).alias("new_words"),
        fingerprint(product(of_head, undo)).alias("shift"), (F.size("taken") + F.col("length") - F.col("own_head")).alias("full"),
    ))


def beginnings(numbered: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every beginning of every rebuilt conversation, but for the empty one, stored.

    ``said`` are the words of its last turn and ``words`` those of all; ``last`` tells whether the
    conversation ends there.  ``place`` refers to the stored own turn that comes last, and is
    null if that turn belongs to the head taken over.
    """
    ways = stored(rebuilt.select(
        F.col("conv_id").alias("id"), "own_head", (F.size("taken") - F.col("own_head")).alias("moved"), (F.col("new_words") - F.col("own_words")).alias("more"), "shift", "full"
    ))
    own = numbered.join(broadcast_if_small(ways), F.col("conv_id") == F.col("id")).where("place > own_head").select(
        "conv_id", (F.col("place") + F.col("moved")).alias("depth"), "said", (F.col("words") + F.col("more")).alias("words"),
        fingerprint(product(lanes("shift"), lanes("print"))).alias("print"), "full", "place",
    )
    taken = rebuilt.select("conv_id", "full", F.explode("taken").alias("t")).select(
        "conv_id", F.col("t.place").alias("depth"), "t.said", "t.words", "t.print", "full", F.lit(None).cast("long").alias("place")
    )
    return stored(own.unionByName(taken).withColumn("last", F.col("depth") == F.col("full")).drop("full"))


def check_equal(numbered: DataFrame, members: DataFrame) -> None:
    """Raise an error if beginnings of one fingerprint end in different turns.

    As turns can be divided off a fingerprint, two different sequences with the same fingerprint
    would show at the last place where they differ.
    """
    refs = stored(members.where("place IS NOT NULL").select(F.col("conv_id").alias("at_id"), F.col("place").alias("at_place"), "depth", "owner"))
    here = (F.col("at_id") == F.col("conv_id")) & (F.col("at_place") == F.col("place"))
    turn = F.struct("role", "text")
    ends = numbered.join(broadcast_if_small(refs), here).groupBy("depth", "owner").agg(F.min(turn).alias("low"), F.max(turn).alias("high"))
    if not ends.where("low != high").isEmpty():
        raise ValueError("two different sequences of turns have one fingerprint; build the trie with another seed")


def id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of ``(owner, depth, conv_id)`` at each node, in order and joined by commas.

    Ids are joined in blocks by many tasks; only the blocks of a node pass one after another through the hash.
    """
    joined = ends.groupBy("owner", "depth", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = joined.select("owner", "depth", "block", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            found = []
            for *at, ids in zip(frame["owner"].tolist(), frame["depth"].tolist(), frame["ids"]):
                if at != node:
                    found += [(*node, digest.hexdigest())] if node else []
                    node, digest = at, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pd.DataFrame(found, columns=["ended", "ended_depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["ended", "ended_depth", "ends_sha256"])

    ordered = blocks.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "block").select("owner", "depth", "ids")
    return ordered.mapInPandas(batches, "ended long, ended_depth long, ends_sha256 string")


def trie(turns: DataFrame, base: Column, head: Column, seed: int = 0) -> DataFrame:
    """The trie of the rebuilt conversations of ``turns`` (``conv_id, turn, role, text``).

    Conversation ``conv_id`` takes the first ``head`` turns (3 at most) of conversation ``base`` in place of
    its own first ``head`` turns; both are expressions over ``conv_id``.  Turns are ordered by
    ``turn``, null first, equal ones by a hash of role and text; a null role or text is empty.
    Rows without ``conv_id`` are left out, and without any other rows there are no nodes.

    Returns one row per node: ``conv_id``, the smallest of its conversations; ``depth``, its number of
    turns; ``parent_conv_id``; ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree; ``saved_tokens``, the words in the subtree that need not be read again; and
    ``ends_sha256``, a hash of the ids of the conversations that end there.

    Sums over subtrees need no walk from level to level.  Each node belongs to its smallest
    conversation, so a conversation's nodes are first others' and then, from some depth on, its own.
    What a subtree holds is what its conversations add to it.
    """
    numbered = numbered_turns(turns, seed)
    rebuilt = heads(numbered, base, head)
    every = beginnings(numbered, rebuilt)
    nodes = stored(every.groupBy("depth", "print").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.first("said").alias("said")
    ))
    common = stored(nodes.where("n_convs > 1").select(F.col("depth").alias("d"), F.col("print").alias("p"), "owner", "n_convs", "n_ends"))
    members = stored(every.join(broadcast_if_small(common), (F.col("depth") == F.col("d")) & (F.col("print") == F.col("p"))).drop("d", "p", "print"))
    check_equal(numbered, members)

    # Where each conversation leaves the nodes of others: at which depth, whose node it is, and the words up to there.
    others = F.when(F.col("owner") != F.col("conv_id"), F.struct("depth", "owner", "words"))
    left = members.groupBy(F.col("conv_id").alias("left_id")).agg(
        F.max(others).alias("left"), F.max(F.when(F.col("last"), F.col("n_convs") > F.col("n_ends"))).alias("continued")
    )
    smallest = rebuilt.agg(F.min("conv_id")).first()[0]
    first = F.when(F.col("conv_id") == smallest, -1).otherwise(0)
    convs = rebuilt.join(left, F.col("conv_id") == F.col("left_id"), "left").select(
        F.col("conv_id").alias("of"), "full", F.coalesce("left.depth", first).alias("branch"), F.coalesce("left.owner", F.lit(smallest)).alias("branch_owner"),
        F.coalesce("left.words", F.lit(0)).alias("branch_words"), F.coalesce("continued", F.lit(False)).alias("continued"),
    )
    leaf = (F.col("full") > F.greatest("branch", F.lit(0))) & ~F.col("continued")
    convs = stored(convs.withColumn("leaf", leaf.cast("long")).drop("continued"))

    mine = F.col("owner") == F.col("conv_id")
    child = F.when(mine, F.col("full") > F.col("depth")).otherwise((F.col("branch") == F.col("depth")) & (F.col("full") > F.col("branch")))
    again = F.when(mine, 0).otherwise(F.col("branch_words") - F.col("words") + F.col("said"))
    sums = members.join(broadcast_if_small(convs), F.col("conv_id") == F.col("of")).groupBy(F.col("owner").alias("shared"), F.col("depth").alias("shared_depth")).agg(
        F.count_if(child).alias("children"), F.sum("leaf").alias("leaves"), F.sum(again).alias("saved")
    )
    turnless = rebuilt.where("full = 0").select(F.lit(smallest).alias("owner"), F.lit(0).cast("long").alias("depth"), "conv_id")
    hashes = stored(id_hashes(members.where("last").select("owner", "depth", "conv_id").unionByName(turnless)))
    hashed = F.coalesce("ends_sha256", F.sha2(F.when((F.col("n_convs") == 1) & (F.col("n_ends") == 1), F.col("owner").cast("string")).otherwise(""), 256))

    found = nodes.join(broadcast_if_small(convs.select("of", "full", "branch", "branch_owner")), F.col("owner") == F.col("of"))
    found = found.join(broadcast_if_small(stored(sums)), (F.col("owner") == F.col("shared")) & (F.col("depth") == F.col("shared_depth")), "left")
    found = found.select(
        "owner", "depth", F.when(F.col("depth") - 1 > F.col("branch"), F.col("owner")).otherwise(F.col("branch_owner")).alias("parent"), "n_convs", "n_ends",
        F.coalesce("children", (F.col("full") > F.col("depth")).cast("long")).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved"),
    )
    root = convs.agg(
        F.min("of").alias("owner"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"), F.count("*").alias("n_convs"), F.count_if(F.col("full") == 0).alias("n_ends"),
        F.count_if((F.col("branch") <= 0) & (F.col("full") > 0)).alias("n_children"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"), F.sum("branch_words").alias("saved"),
    ).where("n_convs > 0")
    both = found.unionByName(root).join(broadcast_if_small(hashes), (F.col("owner") == F.col("ended")) & (F.col("depth") == F.col("ended_depth")), "left")
    return both.select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), hashed.alias("ends_sha256")
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations, each with up to 3 turns taken from the first of its twenty."""
    conv = F.col("conv_id")
    return trie(spark.read.parquet(f"{sf_dir}/conversations.parquet"), conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4)
