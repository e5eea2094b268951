"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Groups of more than half a shard are few and are packed first, each into as few
shards as have room. The other documents start in a shard by hash. In each round,
groups of linked documents move to the shard where most of their members are, as far as that shard's quota
has room; unlinked documents then fill the shards evenly. Only DataFrame
expressions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinse.session import materialize

#: Rows that are numbered together.
CHUNK_ROWS = 100_000


def pack(groups: dict[str, int], quotas: list[int]) -> list[tuple[str, int, int]]:
    """(link, shard, members): the largest group left goes where it fits most tightly, or fills the emptiest shard."""
    left, room, parts = dict(groups), list(quotas), []
    while left:
        link = max(left, key=lambda x: (left[x], x))
        members = left.pop(link)
        fitting = [s for s, free in enumerate(room) if free >= members]
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        taken = min(members, room[shard])
        parts.append((link, shard, taken))
        room[shard] -= taken
        if members > taken:
            left[link] = members - taken
    return parts


def _stretch(position: Column, lengths: list[int]) -> Column:
    """Which of the stretches, laid end to end, a position lies in."""
    return reduce(Column.__add__, [(position >= end).cast("int") for end in accumulate(lengths)])


def _with_chunks(items: DataFrame, sizes: DataFrame, quota: int) -> DataFrame:
    """Add ``linked`` and ``chunk``: long groups are numbered in chunks."""
    rows = min(CHUNK_ROWS, max(quota // 2, 1))
    # Links with one member have no row here, and hot links have a single one.
    joined = items.join(sizes, "link", "left").withColumn("linked", F.col("members").isNotNull())
    return joined.select("row", "link", "linked", F.pmod(F.xxhash64("row", F.lit(1)), F.ceil(F.coalesce("members", F.lit(1)) / rows)).cast("int").alias("chunk"))


def propagate(cells: DataFrame, quotas: list[int], rounds: int = 8) -> DataFrame:
    """Move the members of each group towards one shard.

    ``cells`` holds (link, start, members): how many members of a group
    started in a shard. Returns (link, start, shard). Each round, groups go
    to the shard that holds most of them among those with room; if more want to
    enter than fit, a share of the groups, chosen by hash, does. Rounds end when
    no group is divided or none can move.
    """
    cells = materialize(cells.withColumn("shard", F.col("start")))
    shards, cut_before = len(quotas), None
    for turn in range(rounds):
        load = {r["shard"]: r["members"] for r in cells.groupBy("shard").agg(F.sum("members").alias("members")).collect()}
        open_ = F.array(*[F.lit(load.get(s, 0) < quotas[s]) for s in range(shards)])
        here = cells.groupBy("link", "shard").agg(F.sum("members").alias("members"))
        wish = F.max_by("shard", F.struct(F.element_at(open_, F.col("shard") + 1), "members", F.xxhash64("link", "shard")))
        groups = materialize(here.groupBy("link").agg(wish.alias("wish"), F.count("*").alias("shards")).where("shards > 1"))
        moving = cells.join(groups, "link").where("shard != wish")
        entering = {r["wish"]: r["members"] for r in moving.groupBy("wish").agg(F.sum("members").alias("members")).collect()}
        cut = sum(entering.values())
        if not cut or cut == cut_before:
            break
        cut_before = cut
        leaving = {r["shard"]: r["members"] for r in moving.groupBy("shard").agg(F.sum("members").alias("members")).collect()}
        room = [(quotas[s] - load.get(s, 0) + leaving.get(s, 0)) / max(entering.get(s, 0), 1) for s in range(shards)]
        share = F.element_at(F.array(*[F.lit(float(x)) for x in room]), F.col("wish") + 1)
        enters = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1 << 20)) < share * (1 << 20)
        moved = F.when(F.col("wish").isNotNull() & enters, F.col("wish")).otherwise(F.col("shard"))
        cells = materialize(cells.join(groups, "link", "left").select("link", "start", "members", moved.alias("shard")))
    return cells.select("link", "start", "shard")


def _numbered(placed: DataFrame) -> DataFrame:
    """Add ``place``, gapless from 0 in each shard: in the order of ``tier``, each group in one stretch."""
    keys = ["shard", "tier", "chunk"]
    sizes = placed.groupBy(*keys).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("tier", "chunk")) - F.col("rows")
    first = sizes.select(*keys, before.alias("first"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("link", "row"))
    return placed.withColumn("own", own).join(first, keys).withColumn("place", F.col("first") + F.col("own") - 1)


def balanced_shards(items: DataFrame, shards: int) -> DataFrame:
    """(row, shard, slot) for ``items`` with a unique ``row`` number and a ``link``; rows with an equal link belong together.

    Row counts of shards differ by one at most, and slots run from 0 without
    gaps. Only groups that no shard has room for are divided. An empty table gives no
    rows; a NULL link links nothing.
    """
    items = items.select("row", F.coalesce(F.col("link").cast("string"), F.concat(F.lit("row "), "row")).alias("link"))
    rows = items.count()
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]
    sizes = items.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    large = {r["link"]: r["members"] for r in sizes.where(F.col("members") > quotas[-1] // 2).collect()}
    parts = pack(large, quotas)
    room = [quota - sum(m for _, s, m in parts if s == shard) for shard, quota in enumerate(quotas)]
    start = _stretch(F.pmod(F.xxhash64("row", F.lit("start")), F.lit(max(sum(room), 1))), room)
    split = materialize(_with_chunks(items, sizes, quotas[-1]).withColumn("start", start))
    packed = F.col("link").isin(list(large))
    linked = split.where(F.col("linked") & ~packed)
    moved = propagate(linked.groupBy("link", "start").agg(F.count("*").alias("members")), room)
    chunks = rows // CHUNK_ROWS + 1
    of_link = F.pmod(F.xxhash64("link"), F.lit(chunks)) * (1 << 20) + F.col("chunk")
    placed = (
        linked.join(moved, ["link", "start"])
        .select("row", "link", "shard", F.lit(1).alias("tier"), of_link.alias("chunk"))
        .unionByName(split.where("not linked").select("row", "link", F.col("start").alias("shard"), F.lit(2).alias("tier"), F.pmod(F.xxhash64("row"), F.lit(chunks)).alias("chunk")))
    )
    if large:
        # The rows of all large groups, numbered group after group, are cut into the packed parts.
        links = sorted(large)
        parts.sort(key=lambda part: links.index(part[0]))
        group = F.array_position(F.array(*map(F.lit, links)), F.col("link")).cast("int")
        numbered = _numbered(split.where(packed).select("row", "link", group.alias("shard"), F.lit(0).alias("tier"), "chunk"))
        before = F.array(*[F.lit(n).cast("bigint") for n in accumulate((large[x] for x in links), initial=0)])
        part = _stretch(F.element_at(before, F.col("shard")) + F.col("place"), [members for _, _, members in parts])
        shard = F.element_at(F.array(*[F.lit(s) for _, s, _ in parts]), part + 1)
        placed = placed.unionByName(numbered.select("row", "link", shard.alias("shard"), "tier", of_link.alias("chunk")))
    placed = materialize(_numbered(placed).select("row", "shard", "place"))

    # Rows beyond a shard's quota, counted through, take the free places of the others in turn.
    have = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    over = [0, *accumulate(max(have.get(s, 0) - quotas[s], 0) for s in range(shards))]
    free = [0, *accumulate(max(quotas[s] - have.get(s, 0), 0) for s in range(shards))]

    def by_shard(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), shard.cast("int") + 1)

    extra = F.col("place") - by_shard(quotas, F.col("shard"))
    turn = by_shard(over[:-1], F.col("shard")) + extra
    to = F.size(F.filter(F.array(*[F.lit(v).cast("bigint") for v in free[1:]]), lambda end: end <= F.col("turn")))
    rows_over = placed.withColumn("turn", F.when(extra >= 0, turn)).withColumn("to", F.when(F.col("turn").isNotNull(), to))
    slot = by_shard([have.get(s, 0) for s in range(shards)], F.col("to")) + F.col("turn") - by_shard(free[:-1], F.col("to"))
    return rows_over.select("row", F.coalesce("to", "shard").cast("int").alias("shard"), F.coalesce(slot, "place").alias("slot"))
