"""The prefix trie of conversations, from grouped prefixes.

Conversations that begin with the same turns share a path from the root. Every turn gets an
id, and a conversation becomes rows of `BLOCK` positional turn-id columns. One ROLLUP over
those columns groups all prefixes at once; grouping_id tells their length. A longer
conversation goes on in further rows, told apart by the node that its row before ends in.
That node's key is worked out within the conversation, so no pass waits for another.

Sums over subtrees need no walk either. Every node belongs to its smallest conversation. So
what a subtree holds is what its conversations own, without the nodes above it that its own
smallest conversation owns. A second ROLLUP adds up the former.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlight.llm.components import dealt_anew
from ledgerlight.llm.storage import stored

#: Turns of a conversation in one row.
BLOCK = 8
_TURNS = [f"t{k}" for k in range(1, BLOCK + 1)]
#: Characters of joined ids that are hashed at a time, about.
CHUNK = 1_000_000


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: `id_col` and `path`, an id for each turn in order.

    Turns are equal if role and text are; null ones are empty. Turns without a number come first;
    those of equal number are ordered by their ids. Only ids and lengths of texts are shuffled,
    20 bytes a turn, and a conversation's must fit in one row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.concat(digest, F.unhex(F.lpad(F.hex(F.length(text)), 8, "0")))
    return (turns.select(F.col(id_col).cast("long").alias(id_col), F.struct(F.col(turn_col).alias("place"), turn.alias("turn")).alias("turn"))
            .groupBy(id_col).agg(F.sort_array(F.collect_list("turn"))["turn"].alias("path")))


def prefix_trie(paths: DataFrame, id_col: str = "conv_id", path_col: str = "path") -> DataFrame:
    """One row per distinct beginning of the conversations in `paths`, the empty one included.

    `paths` has one row per conversation, as `conversation_paths` makes them; an empty or null path is a
    conversation without turns. Ids must not be null or repeated. Columns of a node:

    - `id_col`: its smallest conversation; `depth`: its number of turns; `parent_<id_col>`: the smallest
      conversation of the beginning one turn shorter, null for the root
    - `n_convs`: conversations that begin so; `n_children`: beginnings one turn longer; `n_leaves`: those of its
      subtree, itself included, that nothing continues
    - `saved_tokens`: characters of texts that sharing saves in its subtree: for each node those of its last text, for
      every conversation but one
    - `ends_sha256`: SHA-256 of the ids of conversations that end here, ascending, joined by commas

    An empty table gives no row."""
    blocks = stored(_blocks(paths.select(F.col(id_col).cast("long").alias("id"), F.col(path_col).alias("path"))), "conversation-blocks")
    grouped = stored(_prefixes(blocks, "count(*) AS n_convs, min(id) AS id"), "conversation-prefixes")
    children = grouped.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children"))
    size = F.conv(F.hex(F.substring(F.element_at("turns", -1), 17, 4)), 16, 10).cast("long")
    nodes = (grouped.join(children.withColumnRenamed("parent", "node"), "node", "left")
             .select("node", "parent", "depth", "id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * size).otherwise(0).alias("saved")))
    above = Window.partitionBy("id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(nodes.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0))), "conversation-nodes")

    owned = nodes.groupBy("id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _prefixes(blocks.join(owned, "id"), "sum(saved) AS saved_owned, sum(leaves) AS n_leaves").select("node", "saved_owned", "n_leaves")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("own"), F.col("id").alias("parent_id"))
    with_parents = nodes.join(parents, (_dealt("parent") == _dealt("own")) & (F.col("depth") > 0), "left")
    return (with_parents.join(sums, "node").join(_ends(blocks.where("last").select("end.*", "id")), "node", "left")
            .select(F.col("id").alias(id_col), "depth", F.col("parent_id").alias(f"parent_{id_col}"), "n_convs", "n_children", "n_leaves",
                    (F.col("saved_owned") - F.col("saved_above")).alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _node(before: Column, turns: Column) -> Column:
    """The 128-bit key of the node that `turns` lead to from the node `before`."""
    key = F.struct(*(F.xxhash64(F.lit(k), before["a"], before["b"], turns).alias(name) for k, name in enumerate("ab")))
    return F.when(F.size(turns) > 0, key).otherwise(before)


def _dealt(node: str) -> Column:
    return F.struct(dealt_anew(F.col(f"{node}.a")), dealt_anew(F.col(f"{node}.b")))


def _blocks(paths: DataFrame) -> DataFrame:
    """Rows of up to BLOCK turns, with the node `before` them. The last one of each conversation is
    marked and has the node that it ends in."""
    path = F.coalesce("path", F.array().cast("array<binary>"))
    last = F.floor((F.greatest(F.size(path), F.lit(1)) - 1) / BLOCK)
    parts = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.slice(path, (k * BLOCK + 1).cast("int"), F.lit(BLOCK)))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    befores = F.aggregate(F.slice("parts", F.lit(1), F.size("parts") - 1), F.array(root),
                          lambda done, part: F.array_append(done, _node(F.element_at(done, -1), part)))
    rows = (paths.select("id", parts.alias("parts")).withColumn("befores", befores)
            .select("id", F.size("parts").alias("n"), F.posexplode(F.arrays_zip("parts", "befores")).alias("k", "row"))
            .select("id", (F.col("k") * BLOCK).cast("long").alias("done"), (F.col("k") == F.col("n") - 1).alias("last"),
                    F.col("row.befores").alias("before"), F.col("row.parts").alias("turns")))
    end = F.when(F.col("last"), _node(F.col("before"), F.col("turns")))
    return rows.select("id", "done", "last", "before", end.alias("end"),
                       *(F.get("turns", F.lit(k)).alias(name) for k, name in enumerate(_TURNS)))


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """All beginnings of the rows' turns, grouped: `node`, `parent`, `depth`, `turns` and the aggregates."""
    turns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT done, before, {turns}, {BLOCK} - bit_count(grouping_id()) AS length, {aggregates} "
        f"FROM {{blocks}} GROUP BY done, before, ROLLUP ({turns})", blocks=blocks)
    own = F.array_compact(F.array(*_TURNS))
    rest = [c for c in grouped.columns if c not in ("done", "before", "length", *_TURNS)]
    # beyond the end of a conversation a longer prefix has no further turn; an empty one is the row before's node
    return (grouped.withColumn("turns", own).where((F.size("turns") == F.col("length")) & ((F.col("length") > 0) | (F.col("done") == 0)))
            .select(_node(F.col("before"), F.col("turns")).alias("node"),
                    _node(F.col("before"), F.slice("turns", F.lit(1), F.greatest(F.size("turns") - 1, F.lit(0)))).alias("parent"),
                    (F.col("done") + F.col("length")).alias("depth"), "turns", *rest))


def _ends(members: DataFrame) -> DataFrame:
    """For each node a digest of the ids that end there.

    Ids are sorted over all tasks first and joined to long pieces there. So the task that
    hashes a node with very many copies of one conversation only reads pieces, one by one."""
    pieces = members.repartitionByRange("a", "b", "id").sortWithinPartitions("a", "b", "id").mapInArrow(
        _joined_ids, "a long, b long, first long, ids string")
    digests = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _digests, "a long, b long, digest string")
    return digests.select(F.struct("a", "b").alias("node"), "digest")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[list] = []
        size = 0
        for a, b, own in zip(*(batch[c].to_pylist() for c in ("a", "b", "id")), strict=True):
            if not rows or rows[-1][:2] != [a, b] or size > CHUNK:
                rows.append([a, b, own, []])
                size = 0
            rows[-1][3].append(str(own))
            size += len(rows[-1][3][-1]) + 1
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.record_batch([*(pa.array(c, type=pa.int64()) for c in columns[:3]), pa.array([",".join(ids) for ids in columns[3]], type=pa.string())],
                              names=["a", "b", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, hashlib.sha256()

    def told(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 3
        return pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                               names=["a", "b", "digest"])

    for batch in batches:
        rows = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if now == (a, b):
                digest.update(b",")
            else:
                if now:
                    rows.append((*now, digest.hexdigest()))
                now, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield told(rows)
    if now:
        yield told([(*now, digest.hexdigest())])
