"""Helpers for synthetic test conversations, and a brute-force reference trie."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa

from tests.llm.corpus import words

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )


def brute_force_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return the trie nodes as sorted rows, computed by listing the conversations that share each prefix."""
    ids_by_prefix = defaultdict(list)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    words_saved = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix:
        n_children[prefix[:-1]] += bool(prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            words_saved[prefix[:depth]] += (len(ids) - 1) * len(
                words(prefix[-1][1] if prefix and ids[1:] else "")
            )

    def build_node_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            words_saved[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        return (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            *stats,
        )

    return sorted(build_node_row(*entry) for entry in ids_by_prefix.items())
