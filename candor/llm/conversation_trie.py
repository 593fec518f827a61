"""The trie of all conversation prefixes: which beginnings conversations share, and what sharing them saves.

A node is a distinct run of first turns. Its members are the conversations that start with it.

Turns are replaced by their number in a dictionary of distinct turns, and the conversations, as lists of numbers,
are dealt in order to range shards. Each shard keeps its lists in a ternary search tree, whose siblings are balanced
by inserting the middle list first. One pass over the tree from the newest node to the oldest adds up members,
leaves and savings. A shard is told the last conversation before it and the first one after it, so each child, leaf
and first copy is counted by one shard only, and the nodes on the border of two shards just add up.

A conversation of any number of copies spreads over as many shards as it needs, since equal lists are ordered by
conversation ID. Null roles and texts count as empty. Rows without an ID are left out; rows that repeat an ID count
as conversations of their own. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.llm.stored import stored

SHARD_TURNS = 1 << 20
#: Member IDs that one row carries towards a shared node's digest.
IDS_IN_A_ROW = 1 << 16


def in_order(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of (role, text) by turn number, nulls first.

    Rows of equal turn number are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lists = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _encoded(conversations: DataFrame) -> DataFrame:
    """Per conversation ``conv_id``, ``codes`` (its turns' dictionary numbers) and ``sizes`` (code points in their texts)."""
    turns = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    # 128 bits tell turns apart, and keep texts out of the shuffles.
    digest = F.transform(turns, lambda t: F.struct(F.xxhash64(t["role"], t["text"]).alias("h"), F.xxhash64(F.lit(1), t["text"], t["role"]).alias("g"),
                                                   F.length(t["text"]).alias("size")))
    lists = stored(conversations.filter("conv_id is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("long").alias("conv_id"), digest.alias("turns")), "turns")
    each = lists.select("row", F.posexplode("turns").alias("at", "turn")).select("row", "at", "turn.*")
    dictionary = stored(each.select("h", "g").distinct().withColumn("code", F.monotonically_increasing_id()), "dictionary")
    coded = each.join(dictionary, ["h", "g"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "code", "size"))).alias("turns"))
    none = F.array().cast("array<long>")
    return lists.select("row", "conv_id").join(coded, "row", "left").select(
        "conv_id", F.coalesce("turns.code", none).alias("codes"), F.coalesce(F.col("turns.size").cast("array<long>"), none).alias("sizes"))


def _shards(encoded: DataFrame, shard_turns: int) -> DataFrame:
    """The lists in range shards. Each shard also gets its neighbours' nearest lists, with ``side`` -1 and 1 (its own have 0)."""
    spark = encoded.sparkSession
    encoded = stored(encoded, "encoded")
    n_turns = encoded.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // shard_turns))
    dealt = stored(encoded.repartitionByRange(n_shards, "codes", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    ends = dealt.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    order = Window.orderBy("shard")  # one row per shard
    near = ends.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    near = near.select("shard", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("codes")),
                                                  F.struct(F.lit(1).alias("side"), F.col("after").alias("codes")))).alias("n"))
    near = near.select("shard", "n.*").filter("codes is not null")
    none = F.lit(None)
    whole = dealt.withColumn("side", F.lit(0)).unionByName(near.withColumns({"conv_id": none.cast("long"), "sizes": none.cast("array<long>")}))
    return whole.repartition(n_shards, "shard")


def common_length(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """How many first elements two lists share."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


class TernaryTree:
    """A trie of number lists as a ternary search tree in flat lists; node 0 is the root.

    A node's ``below`` is the top of the search tree of its children, which ``less`` and ``more`` connect.
    """

    def __init__(self) -> None:
        self.code, self.up, self.depth, self.size = [0], [0], [0], [0]
        self.less, self.below, self.more = [0], [0], [0]

    def _add(self, code: int, up: int, size: int) -> int:
        for column, value in ((self.code, code), (self.up, up), (self.depth, self.depth[up] + 1), (self.size, size),
                              (self.less, 0), (self.below, 0), (self.more, 0)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: tuple[int, ...], sizes: list[int]) -> list[int]:
        """Add a list and return its nodes, the root first."""
        path = [0]
        for code, size in zip(codes, sizes, strict=True):
            up = path[-1]
            links, at = self.below, up
            while links[at] and self.code[links[at]] != code:
                at = links[at]
                links = self.less if code < self.code[at] else self.more
            links[at] = links[at] or self._add(code, up, size)
            path.append(links[at])
        return path


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of every range before its halves."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


SHARD_SCHEMA = ("shared binary, shard int, part int, conv_id long, depth long, parent_shared binary, parent_conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, ends string")


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard. Those that a neighbour has too are named by ``shared``, a digest of their turns."""
    before, after, members = None, None, {}
    for codes, sizes, conv_id, side in sorted(zip(map(tuple, rows["codes"].to_pylist()), rows["sizes"].to_pylist(), rows["conv_id"].to_pylist(),
                                                  rows["side"].to_pylist(), strict=True), key=lambda r: (r[3], r[0], r[2])):
        if side:
            before, after = (codes, after) if side < 0 else (before, codes)
        else:
            members.setdefault(codes, (sizes, []))[1].append(conv_id)
    lists = list(members)
    tree, ends, first_path, last_path = TernaryTree(), {}, [], []
    for i in middle_first(len(lists)):
        path = tree.insert(lists[i], members[lists[i]][0])
        ends[path[-1]] = members[lists[i]][1]
        first_path, last_path = path if i == 0 else first_path, path if i == len(lists) - 1 else last_path
    # Nodes that the shard before, or the one after, has as well.
    earlier = set(first_path[:common_length(before, lists[0]) + 1]) if before is not None else set()
    later = set(last_path[:common_length(lists[-1], after) + 1]) if after is not None else set()
    shared = {}
    for path, nodes in ((first_path, earlier), (last_path, later)):
        digest = b""
        for node in path[:len(nodes)]:
            digest = hashlib.blake2b(digest + tree.code[node].to_bytes(8, "little"), digest_size=16).digest()
            shared[node] = digest

    n = len(tree.code)
    least, n_convs, n_children, n_leaves, saved = [None] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # children are newer than their parent
        own = ends.get(node, ())
        if own:
            n_convs[node] += len(own)
            least[node] = own[0] if least[node] is None else min(own[0], least[node])
        if not tree.below[node] and node not in later:
            n_leaves[node] = 1
        # Each member after the first saves the node's last text; the first is the earliest shard's.
        saved[node] += (n_convs[node] - (node not in earlier)) * tree.size[node]
        if node:
            up = tree.up[node]
            n_convs[up] += n_convs[node]
            n_leaves[up] += n_leaves[node]
            saved[up] += saved[node]
            n_children[up] += node not in earlier
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    shard, out = rows["shard"][0].as_py(), []
    for node in range(n):
        up = tree.up[node] if node else None
        own = ends.get(node, [])
        numbers = (n_convs[node], n_children[node], n_leaves[node], saved[node])
        name = (shared.get(node), least[node], tree.depth[node], shared.get(up), None if up is None or up in shared else least[up])
        if node in shared:
            for part in range(max(1, -(-len(own) // IDS_IN_A_ROW))):
                some = ",".join(map(str, own[part * IDS_IN_A_ROW:(part + 1) * IDS_IN_A_ROW]))
                out.append((name[0], shard, part, *name[1:], *(numbers if part == 0 else (0, 0, 0, 0)), some))
        else:
            out.append((None, shard, 0, *name[1:], *numbers, hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()))
    return out


def _merged(parts: DataFrame) -> DataFrame:
    """The rows of each shared node added up, and the digest of all its IDs in order; ``parts`` come sorted."""
    names = [f.strip().split(" ")[0] for f in SHARD_SCHEMA.split(",")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, empty = None, None, True
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if node is None or row["shared"] != node["shared"]:
                    if node is not None:
                        done.append(node | {"ends": digest.hexdigest()})
                    node, digest, empty = row, hashlib.sha256(), True
                else:
                    node["conv_id"] = min(node["conv_id"], row["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        node[name] += row[name]
                if row["ends"]:
                    digest.update((row["ends"] if empty else "," + row["ends"]).encode())
                    empty = False
            yield pa.RecordBatch.from_pylist(done, batch.schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], batch.schema)

    return parts.select(*names).repartition("shared").sortWithinPartitions("shared", "shard", "part").mapInArrow(fold, SHARD_SCHEMA)


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct run of first turns of ``conversations`` (``conv_id``, ``turns``: array of (role, text)).

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's; with ``depth`` they name the node and its
    parent. ``n_leaves`` and ``saved_tokens`` count the whole subtree: nodes without children, and for each node the
    code points of its last text once for each member but one. ``ends_sha256`` digests the IDs of the members that
    end here. Needs ``spark.checkpoint.dir``.
    """
    schema = pa.schema([(name, {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind])
                        for name, kind in (f.strip().split(" ") for f in SHARD_SCHEMA.split(","))])

    def nodes(rows: pa.Table) -> pa.Table:
        columns = list(zip(*_shard_nodes(rows), strict=True))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    found = stored(_shards(_encoded(conversations), shard_turns).groupBy("shard").applyInArrow(nodes, SHARD_SCHEMA), "nodes")
    shared = stored(_merged(found.filter("shared is not null")), "shared")
    every = found.filter("shared is null").unionByName(shared)
    parents = shared.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("shared_parent"))
    return every.join(parents, "parent_shared", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.col("ends").alias("ends_sha256"))
