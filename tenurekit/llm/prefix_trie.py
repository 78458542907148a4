"""Build a trie of conversation prefixes to measure how much text prefix caching or prefix sharing would save.

Conversations are range-partitioned and sorted by their turns, so those sharing a prefix are contiguous, then split into
shards of bounded size. Ties are broken by id, so any number of identical conversations can be spread across shards.
Each shard dictionary-encodes its turns and builds a ternary search tree. A prefix can span shards only if it belongs to
the shard's first or last conversation, so only these *boundary nodes* are merged afterwards.

Turns are identified by 128 bits of the SHA-256 of their role and text. The texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenurekit.llm.arrays import from_list_array
from tenurekit.llm.columns import WORD_PATTERN, digest, text_or_empty
from tenurekit.llm.ternary_tree import TernaryTree
from tenurekit.operators.joins import fits_broadcast, lookup_joins
from tenurekit.runtime import ship_package, stage

# A shard is flushed once its combined count of turns and conversations reaches this size.
SHARD_SIZE = 200_000
DIGESTS_PER_BATCH = 10_000

METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *METRIC_COLUMNS, "n_words")

_DIGEST_BYTES = 16

# `prefix` (the digest of a node's turns) is set only on boundary nodes, and `parent_prefix` only on their children.
_SHARD_NODE_SCHEMA = pa.schema(
    {name: pa.int64() for name in (*NODE_COLUMNS, "shard")}
    | {
        "members": pa.list_(pa.int64()),
        "prefix": pa.binary(),
        "parent_prefix": pa.binary(),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie whose nodes are keyed by their minimum member `conv_id` and their `depth`.

    `nodes` also holds the parent's conv_id (null for the root), the counts of members, children and subtree leaves,
    the `n_words` of the node's last turn, and `saved_tokens`: the sum of (members - 1) * n_words over the subtree.
    `endings` lists in `members` the conversations that end at each node, in ascending order. Long lists are split
    across several rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows. `conversations` may add conv_ids that have no turns.

    Null turn numbers sort first, and ties are broken by content digest. A null role or text is treated as empty, text
    is never truncated, and a duplicate row counts as another turn. Rows with a null conv_id are dropped, and other
    columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    ship_package(turns.sparkSession)
    shards = (
        _build_paths(turns, conversations)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("position", monotonically_increasing_id())
        .mapInArrow(
            partial(_build_shard_tries, SHARD_SIZE),
            from_arrow_schema(_SHARD_NODE_SCHEMA),
        )
    )
    shard_nodes = stage(shards, "trie-shards")
    interior = shard_nodes.where(col("prefix").isNull())
    boundary = shard_nodes.where(col("prefix").isNotNull())

    prefix_lookup = boundary.groupBy("prefix").agg(
        F.min("conv_id").alias("smallest"), F.max("shard").alias("last_shard")
    )
    prefix_lookup = stage(prefix_lookup, "trie-boundary")
    can_broadcast = fits_broadcast(prefix_lookup)
    boundary = lookup_joins(
        boundary, [(prefix_lookup, ["prefix"])], can_broadcast
    ).withColumn("conv_id", col("smallest"))
    nodes = _merged(boundary).unionByName(
        interior.select(*NODE_COLUMNS, "parent_prefix")
    )

    parents = prefix_lookup.select(col("prefix").alias("parent_prefix"), "smallest")
    nodes = lookup_joins(nodes, [(parents, ["parent_prefix"])], can_broadcast)
    endings = interior.unionByName(boundary, allowMissingColumns=True).where(
        col("members").isNotNull()
    )
    return PrefixTrie(
        nodes.withColumn(
            "parent_conv_id", coalesce("smallest", "parent_conv_id")
        ).select(*NODE_COLUMNS),
        endings.select("conv_id", "depth", "members"),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`: the hash of the ascending, comma-separated conv_ids that end at each node.

    SHA-256 is sequential, so a node's id lists are serialized in parallel and then streamed through a single hasher.
    """
    serialized_ids = array_join(col("members").cast("array<string>"), ",").cast(
        "binary"
    )
    id_lists = trie.endings.select(
        "conv_id",
        "depth",
        serialized_ids.alias("spelt"),
        get("members", 0).alias("first"),
    )
    digests = (
        id_lists.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "first")
        .mapInArrow(_hash_id_lists, "conv_id bigint, depth bigint, ends_sha256 string")
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn digests as `path` and its per-turn word counts as `words`."""
    role = coalesce(col("role"), lit(""))
    content_digest = digest(concat_ws(":", length(role), role, text_or_empty()))
    step = struct(
        "turn",
        content_digest.alias("content"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).alias("words"),
    )
    steps = turns.select(col("conv_id").cast("bigint"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("bigint")),
            allowMissingColumns=True,
        )
    sorted_steps = sort_array(collect_list("step"))
    grouped = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sorted_steps.alias("steps"))
    )
    path = unhex(
        array_join(transform("steps.content", lambda content: F.hex(content)), "")
    )
    return grouped.select(
        "conv_id", path.alias("path"), col("steps.words").alias("words")
    )


def _merged(boundary: DataFrame) -> DataFrame:
    """Aggregate the per-shard metrics of each boundary node.

    A shard's nodes that continue into a later shard form a chain from the root. To avoid double counting, only the
    later shard counts them as children and leaves and subtracts the one copy of their text that is not saved.
    """
    in_later_shard = col("shard") < col("last_shard")
    bottom_up = (
        Window.partitionBy("shard", in_later_shard)
        .orderBy(desc("depth"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def overlap_correction(value: Column) -> Column:
        return when(in_later_shard, value.cast("bigint")).otherwise(0)

    corrected = boundary.withColumns(
        {
            "n_children": col("n_children")
            - overlap_correction(count("*").over(bottom_up) > 1),
            "n_leaves": col("n_leaves")
            - overlap_correction(count_if(col("n_children") == 0).over(bottom_up)),
            "saved_tokens": col("saved_tokens")
            + overlap_correction(F.sum("n_words").over(bottom_up)),
        }
    )
    return corrected.groupBy("conv_id", "depth", "n_words", "parent_prefix").agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS],
    )


def _build_shard_tries(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, remaining_capacity = [], size
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(
                pc.list_value_length(batch["words"]).to_numpy() + 1
            )
            n_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining_capacity)) + 1,
                batch.num_rows,
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_capacity = remaining_capacity - cumulative_sizes[n_rows - 1]
            if remaining_capacity <= 0:
                yield _build_shard_nodes(pa.Table.from_batches(pending))
                pending, remaining_capacity = [], size
    if pending:
        yield _build_shard_nodes(pa.Table.from_batches(pending))


def _dictionary_encode(shard: pa.Table) -> tuple[list[list[int]], list[int]]:
    """Encode the shard's turns with a sorted dictionary. Return each conversation's ids and each id's word count."""
    word_counts, lengths = from_list_array(shard["words"])
    digests = np.frombuffer(b"".join(shard["path"].to_pylist()), f"S{_DIGEST_BYTES}")
    _, first_indices, turn_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    flat_ids = turn_ids.tolist()
    return [
        flat_ids[start:stop]
        for start, stop in pairwise([0, *lengths.cumsum().tolist()])
    ], word_counts[first_indices].tolist()


def _build_shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """Build the trie nodes of one shard, with metrics local to that shard."""
    paths, turn_word_counts = _dictionary_encode(shard)
    tree = TernaryTree()
    terminal_nodes = tree.insert_sorted(paths)
    n_nodes = len(tree.turn)
    n_words = [0, *(turn_word_counts[turn] for turn in tree.turn[1:])]
    depths, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * n_nodes for _ in range(5)
    )
    parents, min_conv_ids, members, prefixes = ([None] * n_nodes for _ in range(4))
    for node, group in groupby(
        zip(terminal_nodes, shard["conv_id"].to_pylist()), itemgetter(0)
    ):
        members[node] = [conv_id for _, conv_id in group]
        min_conv_ids[node], n_convs[node] = members[node][0], len(members[node])

    for node, parent, depth in reversed(list(tree.walk())):
        parents[node], depths[node] = parent, depth
        n_leaves[node] = n_leaves[node] or 1
        saved_tokens[node] += (n_convs[node] - 1) * n_words[node]
        min_conv_ids[parent] = (
            min(min_conv_ids[parent], min_conv_ids[node])
            if n_convs[parent]
            else min_conv_ids[node]
        )
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    n_leaves[0] = n_leaves[0] or 1

    for boundary_index in (0, -1):
        hasher = hashlib.sha256()
        path = shard["path"][boundary_index].as_py()
        for depth, node in enumerate(tree.insert(paths[boundary_index])):
            prefixes[node] = hasher.digest()[:_DIGEST_BYTES]
            hasher.update(path[depth * _DIGEST_BYTES : (depth + 1) * _DIGEST_BYTES])

    def get_parent_values(values: list) -> list:
        return [None, *(values[parent] for parent in parents[1:])]

    node_columns = (
        min_conv_ids,
        depths,
        get_parent_values(min_conv_ids),
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
        n_words,
    )
    shard_ids = [shard["position"][0].as_py()] * n_nodes
    return pa.record_batch(
        [*node_columns, shard_ids, members, prefixes, get_parent_values(prefixes)],
        schema=_SHARD_NODE_SCHEMA,
    )


def _hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        batch_columns = (
            [batch[name].to_pylist() for name in ("conv_id", "depth", "spelt")]
            for batch in batches
        )
        for node_key, group in groupby(
            (row for columns in batch_columns for row in zip(*columns)),
            itemgetter(0, 1),
        ):
            hasher = hashlib.sha256(next(group)[2])
            for _, _, serialized_ids in group:
                hasher.update(b"," + serialized_ids)
            yield *node_key, hasher.hexdigest()

    rows = iter_digests()
    while chunk := list(islice(rows, DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=["conv_id", "depth", "ends_sha256"]
        )
