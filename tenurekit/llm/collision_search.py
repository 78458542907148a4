"""Approximate nearest neighbour search using collision counting with query-centred windows (query-aware LSH).

Each vector shard is indexed with one sorted array per random projection. A vector collides with a query in a projection
if it falls in the window around the query's projected value. Widening all windows (virtual rehashing) is equivalent to
rehashing at a larger radius. Vectors that reach the collision threshold are verified by exact distance, and the search
stops once k verified candidates are within the radius. Every query block is searched against every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenurekit.llm.arrays import from_list_array
from tenurekit.runtime import ship_package

SHARD_NUMBERS = 3_000_000
VALUES_PER_BLOCK = 500_000

# The initial windows cover about this fraction of a shard. Verifying that many vectors costs at most one widening step.
_INITIAL_FRACTION = 1 / 8
_MIN_GROWTH, _MAX_GROWTH = 1.25, 8.0
_ROUNDING_TOLERANCE = 1e-12

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_key": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Parameters for the collision counting search.

    Each of the `projections` arrays is searched in a window extending `half_width` times the radius on each side.
    `miss_rate` approximately bounds the probability that a vector within the radius misses the collision threshold.
    """

    k: int = 10
    projections: int = 128
    half_width: float = 1.4
    miss_rate: float = 0.03
    seed: int = 0

    def threshold(self) -> int:
        """Return the minimum collision count for a vector to be verified."""
        prob = 2 * NormalDist().cdf(self.half_width) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))

    def directions(self, dimension: int) -> np.ndarray:
        """Sample Gaussian directions, orthogonalized in groups to reduce the variance of the collision counts."""
        rng = np.random.default_rng(self.seed)
        group_size = min(dimension, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, group_size)))[0].T
            for _ in range(0, self.projections, group_size)
        ]
        norms = np.sqrt(rng.chisquare(dimension, (self.projections, 1)))
        return np.concatenate(bases)[: self.projections] * norms


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the approximate k nearest neighbours of each query.

    Both inputs have the columns (vec_id, embedding); other columns are not read. The score is the exact Euclidean
    distance in double precision, with ties broken by the smaller id. A query is matched against vectors of the same
    dimension, excluding its own row, and returns all of them if there are fewer than k.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Duplicate rows count once, but distinct vectors that share an id are separate queries and candidates. The
    result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    n_shards = math.ceil(_count_values(vectors, config.projections) / SHARD_NUMBERS)
    n_blocks = math.ceil(
        max(
            _count_values(queries, config.k) / VALUES_PER_BLOCK,
            spark.sparkContext.defaultParallelism / n_shards,
        )
    )
    index_df = _prepare_vectors(vectors).withColumns(
        {
            "shard": _hash_bucket(n_shards),
            "block": _explode_buckets(n_blocks),
            "asks": lit(False),
        }
    )
    query_df = _prepare_vectors(queries).withColumns(
        {
            "shard": _explode_buckets(n_shards),
            "block": _hash_bucket(n_blocks),
            "asks": lit(True),
        }
    )
    grouped = index_df.unionByName(query_df).groupBy("dimension", "shard", "block")
    candidates = grouped.applyInArrow(
        lambda table: _search(table, config), from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= config.k
    )


class ProjectionIndex:
    """Index over one shard, storing the sorted values of each projection and every vector's rank within it."""

    def __init__(self, vectors: np.ndarray, config: CollisionSearchConfig) -> None:
        self._vectors = vectors
        self._search = config
        self._threshold = config.threshold()
        self._directions = config.directions(vectors.shape[1])
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)
        self._firsts = np.arange(len(order)) * len(vectors)
        self._keys = _keys(np.take_along_axis(projected, order, axis=1)).ravel()

    def verified(
        self, query: np.ndarray, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the eligible rows and return the indices and exact distances of the verified candidates."""
        k = self._search.k
        centres = self._directions @ query
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        unverified = eligible.copy()
        radius = self._first_radius(centres)
        while unverified.any():
            collisions = self.collisions(centres, self._search.half_width * radius)
            candidates = np.flatnonzero(
                unverified
                & ((collisions >= self._threshold) | (not math.isfinite(radius)))
            )
            unverified[candidates] = False
            indices = np.concatenate([indices, candidates])
            diffs = self._vectors.take(candidates, axis=0) - query
            distances = np.concatenate(
                [distances, np.sqrt(np.einsum("ij,ij->i", diffs, diffs))]
            )
            kth_distance = (
                np.partition(distances, k - 1)[k - 1] if len(indices) >= k else math.inf
            )
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the radius, so this does not overshoot the next vector's threshold.
            growth = self._threshold / collisions[unverified].max(initial=1)
            radius = min(
                radius * min(max(growth, _MIN_GROWTH), _MAX_GROWTH), kth_distance
            )
        return indices, distances

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the projections in which it is within `half_width` of the centre."""
        left = np.searchsorted(self._keys, _keys(centres - half_width))
        right = np.searchsorted(self._keys, _keys(centres + half_width), "right")
        starts, widths = np.array(
            [left - self._firsts, right - left], self._places.dtype
        )[:, :, None]
        # Ranks are unsigned, so a rank before the window start wraps around and exceeds the window width.
        in_window = self._places - starts < widths
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )

    def _first_radius(self, centres: np.ndarray) -> float:
        """Return the median radius covering `_INITIAL_FRACTION` of a projection, floored just above rounding error."""
        positions = np.searchsorted(self._keys, _keys(centres))
        step = math.ceil(len(self._vectors) * _INITIAL_FRACTION / 2)
        bounds = np.clip(
            [positions - step, positions + step],
            self._firsts,
            self._firsts + len(self._vectors) - 1,
        )
        median_gap = np.median(np.abs(self._keys[bounds].imag - centres).min(axis=0))
        return float(
            max(
                median_gap,
                _ROUNDING_TOLERANCE * np.abs(centres).max(),
                np.finfo(float).tiny,
            )
        )


def _keys(values: np.ndarray) -> np.ndarray:
    """Encode (projection, value) pairs as complex sort keys.

    Complex numbers sort by real part first, so one `searchsorted` call covers all projections.
    """
    keys = np.empty(values.shape, complex)
    keys.T.real, keys.imag = np.arange(len(values)), values
    return keys


def _count_values(df: DataFrame, overhead_per_row: int) -> int:
    return df.agg(F.sum(array_size("embedding") + overhead_per_row)).first()[0] or 1


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(F.hash("row_key"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.distinct().withColumns(
        {"dimension": size("embedding"), "row_key": xxhash64(*typed_df.columns)}
    )


def _search(table: pa.Table, config: CollisionSearchConfig) -> pa.Table:
    """Return each query's k nearest verified candidates within one shard."""
    ids, keys, is_query = (
        table[name].to_numpy() for name in ("vec_id", "row_key", "asks")
    )
    vectors = from_list_array(table["embedding"])[0].reshape(len(ids), -1)
    if is_query.all() or not is_query.any():
        return _NEIGHBOURS_SCHEMA.empty_table()
    index = ProjectionIndex(vectors[~is_query], config)
    indexed_ids = ids[~is_query]
    indexed_keys = keys[~is_query]
    results = []
    for query_id, key, query in zip(ids[is_query], keys[is_query], vectors[is_query]):
        indices, distances = index.verified(
            query, (indexed_ids != query_id) | (indexed_keys != key)
        )
        top_k = np.lexsort((indexed_ids[indices], distances))[: config.k]
        results.append(
            (
                np.full(len(top_k), query_id),
                np.full(len(top_k), key),
                indexed_ids[indices[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOURS_SCHEMA
    )
