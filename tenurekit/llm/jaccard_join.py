"""Near-duplicate detection using an exact Jaccard similarity join with adaptive multi-match prefix filtering.

Identical texts are deduplicated first. `shingle_sets` then assigns each text a prefix and the number of prefix shingles
a candidate must share; only those candidate pairs are verified. No step enumerates all pairs within a group:

1. Each set is compared with its pivot, the best-connected set that shares a prefix shingle with it. If they match, the
   set is labelled with the pivot's id. This resolves a group of near-identical texts of any size in linear time.
2. Sets with the same pivot are partitioned into bounded cells. Each set probes every cell where sets with higher labels
   share enough of its prefix, and is verified against those it is not yet connected to. This finds all remaining edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tenurekit.llm.arrays import from_list_array, segment_sums, concat_ranges
from tenurekit.llm.columns import digest, text_or_empty
from tenurekit.llm.components import connected_components
from tenurekit.llm.shingle_sets import SimilarityConfig, build_ordered_sets
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import stage

CELL_SHINGLES = 1_000_000
PARTY_SHINGLES = 250_000

_SET_COLUMNS = ("size", "prefix", "matches", "shingles")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the component's smallest doc_id) for each (doc_id, text) row.

    Texts are compared in full after ASCII lowercasing. A text that is null or has no words has no shingles and forms a
    singleton component. The similarity threshold is inclusive. Each row is a separate document: duplicate ids do not
    connect different texts, and `component_id` is null only if every id in the component is null.
    """
    doc_keys, groups = _group_texts(docs, similarity)
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return lookup_join(
        doc_keys, groups.select("text_key", "size", "first"), ["text_key"]
    ).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of `docs` per `find_near_duplicate_groups` component, choosing the smallest doc_id."""
    groups = (
        _group_texts(docs, similarity)[1]
        .filter("size > 0 AND n_docs > 1")
        .select("text_key", "first")
    )
    keyed_docs = docs.select(
        "doc_id", digest(text_or_empty()).alias("text_key"), struct("*").alias("row")
    )
    keyed_docs = lookup_join(keyed_docs, groups, ["text_key"])
    is_canonical = (col("text_key") == col("first.text_key")) & col(
        "doc_id"
    ).eqNullSafe(col("first.doc_id"))
    canonical_docs = keyed_docs.filter(is_canonical).dropDuplicates(["text_key"])
    return (
        keyed_docs.filter(col("first").isNull())
        .unionByName(canonical_docs)
        .select("row.*")
    )


def _group_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text key and, per key, the set size and its component's `first` member and `n_docs`."""
    texts = docs.select(
        "doc_id",
        digest(text_or_empty()).alias("text_key"),
        text_or_empty().alias("text"),
    )
    doc_keys = stage(
        texts.select("doc_id", "text_key", octet_length("text").alias("bytes")),
        "text-keys",
    )
    row_count, text_bytes = doc_keys.agg(count("*"), F.sum("bytes")).first()
    sets = stage(
        build_ordered_sets(texts, row_count, text_bytes or 0, similarity),
        "shingle-sets",
    )
    labelled = stage(
        _label_by_pivots(sets.filter("prefix > 0"), similarity), "labelled-sets"
    )
    pivot_edges = labelled.select(
        col("set_id").alias("node"), col("label").alias("other")
    )
    components = connected_components(
        pivot_edges.union(_find_cross_label_edges(labelled, similarity))
    )

    text_counts = doc_keys.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    joined = sets.join(components, col("set_id") == col("node"), "left").join(
        text_counts, "text_key"
    )
    member = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"
    ).alias("member")
    joined = joined.select(
        "text_key",
        "size",
        "copies",
        member,
        coalesce("component", "set_id").alias("component"),
    )
    joined = stage(joined, "text-components")
    totals = joined.groupBy("component").agg(
        F.min("member").alias("first"), F.sum("copies").alias("n_docs")
    )
    groups = lookup_join(joined, totals.filter("n_docs > 1"), ["component"]).select(
        "text_key",
        "size",
        coalesce("first", "member").alias("first"),
        coalesce("n_docs", "copies").alias("n_docs"),
    )
    return doc_keys, stage(groups, "text-groups")


def _prefix_shingles(min_matches: Column | int, qualifier: str = "") -> Column:
    return F.slice(
        f"{qualifier}shingles", 1, col(f"{qualifier}prefix") + min_matches - 1
    )


def _label_by_pivots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set a `cell` and a `label`: its pivot's id if the two match, otherwise its own id."""
    postings = sets.select(
        "set_id", "size", explode(_prefix_shingles(1)).alias("shingle")
    )
    shingle_pivots = postings.groupBy("shingle").agg(F.max("set_id").alias("pivot_id"))
    pivot_candidates = lookup_join(postings, shingle_pivots, ["shingle"], "inner")
    assignments = stage(
        pivot_candidates.groupBy("set_id", "size").agg(
            F.max("pivot_id").alias("pivot_id")
        ),
        "pivots",
    )

    cell_counts = assignments.groupBy("pivot_id").agg(
        ceil(F.sum("size") / CELL_SHINGLES).alias("cells")
    )
    pivots = sets.select(
        col("set_id").alias("pivot_id"), struct(*_SET_COLUMNS).alias("pivot")
    )
    pivots = _replicate_across_salts(pivots.join(cell_counts, "pivot_id"), "cells")
    salted = _add_salt(
        lookup_join(assignments.drop("size"), cell_counts, ["pivot_id"]), "cells"
    ).join(sets, "set_id")

    matches = col("matches")
    is_candidate = (
        F.size(
            array_intersect(
                _prefix_shingles(matches), _prefix_shingles(matches, "pivot.")
            )
        )
        >= matches
    )
    overlap = F.size(array_intersect("shingles", "pivot.shingles")).cast("long")
    is_similar = is_candidate & similarity.links(
        overlap, col("size"), col("pivot.size")
    )
    return salted.join(pivots, ["pivot_id", "part"]).select(
        "set_id",
        when(is_similar, col("pivot_id")).otherwise(col("set_id")).alias("label"),
        xxhash64("pivot_id", "part").alias("cell"),
        *_SET_COLUMNS,
    )


def _add_salt(sets: DataFrame, count_col: str) -> DataFrame:
    return sets.withColumn(
        "part", pmod(xxhash64("set_id", lit(count_col)), col(count_col))
    ).drop(count_col)


def _replicate_across_salts(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn("part", explode(sequence(lit(0), col(count_col) - 1))).drop(
        count_col
    )


def _visits(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (set_id, size, cell) for each cell whose higher-labelled sets may share enough of the set's prefix."""
    longest_prefix = posexplode(_prefix_shingles(similarity.max_matches)).alias(
        "place", "shingle"
    )
    postings = sets.select(
        "set_id", "label", "cell", "size", "prefix", "matches", longest_prefix
    )
    postings = postings.withColumn("from_matches", col("place") - col("prefix") + 2)
    label_ranges = postings.groupBy("shingle").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    cross_label_shingles = stage(
        label_ranges.filter("lowest < highest").drop("lowest"), "contested-shingles"
    )
    postings = stage(
        lookup_join(postings, cross_label_shingles, ["shingle"], "inner"),
        "contested-postings",
    )

    index = postings.groupBy("shingle", "cell").agg(
        F.max("label").alias("top_label"),
        F.min("from_matches").alias("earliest"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    probes = postings.filter("label < highest AND from_matches <= matches").drop("cell")
    size = col("size")
    nearest_size = greatest("smallest", least("size", "largest"))
    hits = lookup_join(probes, index, ["shingle"], "inner").filter(
        "label < top_label AND earliest <= matches"
    )
    hits = hits.filter(similarity.links(least(size, nearest_size), size, nearest_size))
    hit_counts = hits.groupBy("set_id", "size", "matches", "cell").count()
    return hit_counts.filter(col("count") >= col("matches")).select(
        "set_id", "size", "cell"
    )


def _find_cross_label_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough (node, other) edges to connect all labels with matching sets, probing cells in bounded batches."""
    probes = stage(_visits(sets, similarity), "visits")
    batch_counts = probes.groupBy("cell").agg(
        ceil(F.sum("size") / PARTY_SHINGLES).alias("parties")
    )
    build_side = _replicate_across_salts(
        lookup_join(sets, batch_counts, ["cell"], "inner"), "parties"
    )
    salted_probes = _add_salt(
        lookup_join(probes.drop("size"), batch_counts, ["cell"]), "parties"
    )
    probe_side = lookup_join(sets.drop("cell"), salted_probes, ["set_id"], "inner")
    combined = build_side.withColumn("visits", lit(False)).unionByName(
        probe_side.withColumn("visits", lit(True))
    )
    return combined.groupBy("cell", "part").applyInArrow(
        lambda group: _verify_candidates(group, similarity), "node bigint, other bigint"
    )


class _CellIndex:
    """Inverted index over the longest prefixes of the sets in one cell."""

    def __init__(self, sets: pa.Table, similarity: SimilarityConfig) -> None:
        self.labels = sets["label"].to_numpy()
        self.sizes = sets["size"].to_numpy()
        shingles, self._lengths = from_list_array(sets["shingles"])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._vocabulary, self._entries = np.unique(shingles, return_inverse=True)

        prefix_lengths = sets["prefix"].to_numpy()
        n_indexed = np.minimum(
            prefix_lengths + similarity.max_matches - 1, self._lengths
        )
        positions = concat_ranges(self._starts, n_indexed)
        set_indices = np.repeat(np.arange(len(sets)), n_indexed)
        sort_order = np.argsort(shingles[positions])
        positions = positions[sort_order]
        self._owners = set_indices[sort_order]
        self._postings = shingles[positions]
        self._from_matches = (
            positions - (self._starts + prefix_lengths)[self._owners] + 2
        )

    def candidates(self, prefix: np.ndarray, min_matches: int) -> np.ndarray:
        """Return a mask of sets whose prefix for `min_matches` shares at least that many shingles with `prefix`."""
        starts = np.searchsorted(self._postings, prefix)
        ends = np.searchsorted(self._postings, prefix, "right")
        hits = concat_ranges(starts, ends - starts)
        hits = hits[self._from_matches[hits] <= min_matches]
        return (
            np.bincount(self._owners[hits], minlength=len(self.labels)) >= min_matches
        )

    def overlaps(self, shingles: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of `shingles` with each selected set."""
        vocab_indices = np.searchsorted(self._vocabulary[:-1], shingles)
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[vocab_indices[self._vocabulary[vocab_indices] == shingles]] = True
        lengths = self._lengths[set_indices]
        return segment_sums(
            in_probe[self._entries[concat_ranges(self._starts[set_indices], lengths)]],
            lengths,
        )


def _verify_candidates(group: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify each probe set's candidates, skipping those already in the same connected component."""
    is_probe = group["visits"].to_numpy()
    cell = _CellIndex(group.filter(~is_probe), similarity)
    probes = group.filter(is_probe)
    labels, label_codes = np.unique(group["label"].to_numpy(), return_inverse=True)
    build_codes = label_codes[~is_probe]
    roots = labels.copy()
    probe_metadata = zip(
        label_codes[is_probe],
        *[probes[name].to_pylist() for name in ("size", "prefix", "matches")],
    )
    for (label_code, size, prefix, min_matches), shingle_list in zip(
        probe_metadata, probes["shingles"]
    ):
        is_eligible = (cell.labels > labels[label_code]) & (
            roots[build_codes] != roots[label_code]
        )
        if not is_eligible.any():
            continue
        shingles = shingle_list.values.to_numpy()
        candidates = np.flatnonzero(
            is_eligible
            & cell.candidates(shingles[: prefix + min_matches - 1], min_matches)
        )
        matched = candidates[
            similarity.links(
                cell.overlaps(shingles, candidates), size, cell.sizes[candidates]
            )
        ]
        roots[np.isin(roots, roots[build_codes[matched]])] = roots[label_code]
    return pa.table({"node": labels, "other": roots}).filter(labels != roots)
