"""A prefix tree of conversations: which opening turns are shared, and by how many.

A burst trie, built by Spark. Conversations start in one container at the root. A
container with too many different conversations bursts along one of them: its turns
become nodes, and the other conversations move on to containers of their own for the
next turn after they leave it. The remaining containers are dealt over the tasks,
sorted, and swept into nodes, with only the open path in memory. The few nodes above
the containers follow from their sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinse.session import scratch_path

#: Different conversations that one container may hold.
CONTAINER = 10_000
#: Bytes that stand for one turn in a path.
_TURN = 16

_SUMS = "first long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODES = f"above binary, key binary, depth int, parent long, {_SUMS}"


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line breaks."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turns): a digest and the word count of every turn, in order.

    Missing turn numbers come first; turns with equal numbers go by role and then by digest.
    Missing roles and texts count as empty. Rows without conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, _TURN)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), digest.alias("id"), word_count(text).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * _TURN] == b[: middle * _TURN] else (low, middle - 1)
    return low


class _Node:
    """An open node: the sums of what lies below it so far, and its finished children.

    Children are written when their parent closes, as its smallest member is only known then.
    """

    def __init__(self, depth: int, words: int):
        self.depth, self.words, self.key, self.children = depth, words, None, []
        self.first, self.convs, self.below, self.leaves, self.saved = None, 0, 0, 0, 0

    def add(self, first: int, convs: int, children: int, leaves: int, saved: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs, self.below, self.leaves, self.saved = self.convs + convs, self.below + children, self.leaves + leaves, self.saved + saved

    def sums(self) -> tuple:
        return self.first, self.convs, self.below, self.leaves or 1, self.saved + (self.convs - 1) * self.words


def _swept(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers whose paths come in order, one container after another."""
    rows, nodes = [], []
    current, path = None, b""

    def close(keep: int) -> None:
        while len(nodes) > keep:
            node = nodes.pop()
            rows.extend((None, key, depth, node.first, *sums) for key, depth, sums in node.children)
            if nodes:
                nodes[-1].children.append((node.key, node.depth, node.sums()))
                first, convs, _, leaves, saved = node.sums()
                nodes[-1].add(first, convs, 1, leaves, saved)
            else:
                rows.append((current[1], node.key, node.depth, None, *node.sums()))

    def taken() -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in _NODES.split(", ")], dtype=object)
        rows.clear()
        return found

    for batch in batches:
        for container, above, top, turns, words, key, *sums in batch.itertuples(index=False):
            same = current is not None and current[0] == container
            close(_shared_turns(path, turns) - top + 1 if same else 0)
            current, path = (container, above), turns
            nodes.extend(_Node(d, int(words[d - 1]) if d else 0) for d in range(top + len(nodes), len(turns) // _TURN + 1))
            nodes[-1].key = key
            nodes[-1].add(*sums)
        yield taken()
    close(0)
    yield taken()


def _start(turns: Column) -> Column:
    return F.substring("path", F.lit(1), turns * _TURN)


def _key(path: Column) -> Column:
    return F.unhex(F.sha2(path, 256))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder once and read from there."""
    path = scratch_path(rows.sparkSession, "trie")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Burst containers until none holds more than ``limit`` paths.

    A container bursts along one of its paths, chosen by digest: every other path moves to
    a container below the node where it leaves that path. So few rounds are needed, also where
    conversations go on for long where others ended. Returns the paths in their last containers, and the
    path of each node with containers below it. Paths that end at a node on the way have no container.
    """
    shared = F.udf(lambda a, b: None if b is None else _shared_turns(a, b), "int")
    waiting, done, nodes = paths, paths.limit(0), paths.select("path", "words", "key").limit(0)
    while True:
        sizes = waiting.groupBy("container").agg(F.count("*").alias("held"), F.min(F.struct("key", "path")).alias("way"))
        full = _stored(sizes.where(F.col("held") > limit).select("container", F.col("way.path").alias("way")))
        if full.isEmpty():
            return done.unionByName(waiting), nodes
        left = F.col("left")
        moved = waiting.join(full, "container", "left").withColumn("left", shared("path", "way"))
        ends = F.length("path") == left * _TURN
        changed = {"container": F.when(~ends, _key(_start(left + 1))), "above": _key(_start(left)), "top": left + 1}
        kept = [F.when(left.isNull(), F.col(c)).otherwise(changed[c]).alias(c) if c in changed else F.col(c) for c in paths.columns]
        moved = _stored(moved.select(*kept, F.when(left.isNull(), "stays").when(ends, "ends").otherwise("moves").alias("fate")))
        done = done.unionByName(moved.where("fate != 'moves'").drop("fate"))
        waiting = moved.where("fate = 'moves'").drop("fate")
        start = F.struct(_start(F.col("top") - 1).alias("path"), F.slice("words", F.lit(1), F.col("top") - 1).alias("words"))
        nodes = nodes.unionByName(waiting.groupBy(F.col("above").alias("key")).agg(F.first(start).alias("start")).select("start.*", "key"))


def conversation_trie(sequences: DataFrame, limit: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of ``sequences`` (conv_id, turns as from :func:`turn_sequences`), and where conversations end.

    A node stands for the first ``depth`` turns of its members, the conversations that
    start with them; the root has all of them. ``conv_id`` is the smallest member and
    ``parent_conv_id`` the parent's. ``n_convs`` counts members, ``n_children`` the child nodes, and ``n_leaves``
    the childless nodes below (1 for a childless node). ``saved_tokens`` counts the words that need not be
    processed again if shared turns are kept: for this node and all below, those of its last turn
    for every member but one.

    The second table has one row per conversation: conv_id and ``ends``, a digest of all its turns that the
    node where it ends has as ``key``.

    Equal conversations are added up first, so a large group of copies costs one row. One task sweeps
    containers of up to ``limit`` different conversations. A conversation takes 20 bytes a turn and must fit
    into a row. A conversation without turns ends at the root, and without conversations there are no
    nodes. Repeated conv_ids count each for itself, and other columns are ignored.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    digested = sequences.select("conv_id", path.alias("path"), F.col("turns.words").alias("words")).withColumn("ends", _key(F.col("path")))
    distinct = digested.groupBy("ends").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.min("conv_id").alias("first"), F.count("*").alias("n_convs"))
    none = F.lit(0).cast("long")
    sums = ["first", "n_convs", *[none.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]]
    root = [F.lit(b"").alias("container"), F.lit(None).cast("binary").alias("above"), F.lit(0).alias("top")]
    dealt, burst = _burst(_stored(distinct.select(*root, "path", "words", F.col("ends").alias("key"), *sums)), limit)
    held = dealt.where("container IS NOT NULL")
    swept = _stored(held.repartition("container").sortWithinPartitions("container", "path").mapInPandas(_swept, _NODES))

    # The few nodes above: where containers burst, with the sums of their first nodes, and the paths that end there.
    tops = swept.where("above IS NOT NULL").groupBy(F.col("above").alias("key"))
    added = tops.agg(*[f(c).alias(c) for c, f in (("first", F.min), ("n_convs", F.sum))], F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    joints = burst.join(added, "key").select(*root, "path", "words", "key", *added.columns[1:])
    upper = joints.unionByName(dealt.where("container IS NULL").select(*root, *dealt.columns[3:]))
    upper = _stored(upper.repartition(1).sortWithinPartitions("path").mapInPandas(_swept, _NODES))

    parents = upper.where("key IS NOT NULL").select(F.col("key").alias("above"), F.col("first").alias("joint"))
    nodes = swept.join(parents, "above", "left").withColumn("parent", F.coalesce("parent", "joint")).drop("joint").unionByName(upper)
    names = {"first": "conv_id", "parent": "parent_conv_id"}
    return nodes.drop("above").withColumnsRenamed(names), digested.select("conv_id", "ends")


def _joined(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Comma-joined ids of one ``ends`` after another, in pieces of at most a batch."""
    for batch in batches:
        rows = [(ends, ids[0], ",".join(map(str, ids))) for ends, ids in ((e, [i for _, i in g]) for e, g in groupby(zip(batch["ends"], batch["conv_id"]), key=lambda r: r[0]))]
        yield pd.DataFrame(rows, columns=["ends", "first", "ids"], dtype=object)


def _hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        rows = []
        for ends, ids in zip(batch["ends"], batch["ids"]):
            if ends == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                rows.append((current, digest.hexdigest()))
            current, digest = ends, hashlib.sha256(ids.encode())
        yield pd.DataFrame(rows, columns=["ends", "sha256"], dtype=object)
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["ends", "sha256"], dtype=object)


def member_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each ``ends``, so that two builds of a tree can be compared.

    Ids are sorted over all tasks and joined in pieces; the hash then reads the pieces of a group one by one, so
    that no task holds a large group.
    """
    pieces = ended.repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id").mapInPandas(_joined, "ends binary, first long, ids string")
    return pieces.repartition("ends").sortWithinPartitions("ends", "first").mapInPandas(_hashed, "ends binary, sha256 string")
