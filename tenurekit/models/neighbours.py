"""Exact k-nearest-neighbour search, as a partitioned join with distance bounds (after Lu et al., 2012).

Spark sorts the training records and splits them into fixed-size *tiles*. Each tile's bounds are indexed on a directory
*page*, and both pages and tiles are rows of the model table. Only the root of the index, with one entry per page, is
shipped to every task. Query profiles are routed in serialized packets from the root to pages to tiles, in two passes:
the first probes the few most promising tiles to get an upper bound on the k-th neighbour's distance, and the second
searches every tile that could hold a record within that bound. Each tile yields at most k candidates per query, and a
window function keeps the top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tenurekit.models import batches, timing
from tenurekit.models.base import (
    FIT_COLUMN,
    PARQUET_OPTIONS,
    Classifier,
    Model,
    compute_per_distinct_profile,
)
from tenurekit.models.histograms import find_runs
from tenurekit.models.tiles import (
    ANYWHERE,
    DISTANCE_PLACES,
    PAIRS_PER_STEP,
    TILE_SCHEMA,
    Directory,
    Space,
)
from tenurekit.models.training_set import NO_FOLD, TrainingSet
from tenurekit.operators.joins import load_balanced_join
from tenurekit.runtime import ship_package, stage, compute_num_tasks

# The page size grows beyond PAGE_TILES when needed to keep the root directory within DIRECTORY_BYTES.
TILE_RECORDS = 512
PAGE_TILES = 256
DIRECTORY_BYTES = 32 << 20

# To limit skew, a tile or page with more queries than this is replicated, and they are spread across the replicas.
QUERIES_PER_REPLICA = 200_000

PROFILES_PER_TASK = 500_000
PROFILES_PER_STEP = 200
ROWS_PER_FLUSH = 300_000

# Each packet is joined to its tile or page, so an Arrow batch with the default row count would be very large.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKET_SCHEMA = "tile bigint, visitors bigint, packet binary"
_CANDIDATE_SCHEMA = "profile_id bigint, squared double, record_no bigint, target int"

Batches = Iterable[pa.RecordBatch]

# Routes query profiles through one directory level, returning (profile index, entry).
Route = Callable[[Directory, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """Classifies by unweighted vote of the `k` nearest records; distance ties go to the lower record number."""

    name = "knn"
    search_space = {"k": (3, 5, 7)}

    k: int = 5

    def train(self, training: TrainingSet) -> Model:
        features = training.features
        spec = training.spec
        space = Space(training.features)
        has_row_id = spec.row_id in training.records.columns
        record_no = (
            col(spec.row_id) if has_row_id else xxhash64(spec.entity, spec.period)
        )
        dedup_keys = [*features.encoded_columns, "fold"]
        records_df = features.encode(training.records).select(
            *dedup_keys, "target", record_no.alias("id")
        )
        # Only the first k duplicates of a record can be neighbours. Spark applies this limit before the shuffle.
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64(*dedup_keys), *dedup_keys).orderBy("id")
        )
        n_records = min(training.class_counts().sum(), self.k * training.n_cells)
        tile_size = max(TILE_RECORDS, 8 * self.k)
        page_size = max(
            PAGE_TILES,
            math.ceil(
                n_records / tile_size * space.directory_entry_bytes / DIRECTORY_BYTES
            ),
        )
        tiles_df = (
            records_df.withColumn("copy_no", duplicate_rank)
            .filter(col("copy_no") <= self.k)
            .repartitionByRange(*space.order())
            .sortWithinPartitions(*space.order(), "id")
            .withColumn("position", monotonically_increasing_id())
            .mapInArrow(
                partial(
                    _build_tiles,
                    space,
                    tile_size,
                    page_size,
                    timing.TaskMeter.current(),
                ),
                TILE_SCHEMA,
            )
        )
        with timing.waiting():
            return Model(
                self,
                features,
                [{} for _ in training.held_out],
                stage(tiles_df, "tiles", PARQUET_OPTIONS),
            )

    def score(self, model: Model, encoded_df: DataFrame) -> DataFrame:
        return _aggregate_neighbours(model, encoded_df, avg("target").alias("score"))


def with_neighbours(model: Model, df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add a `neighbours` column listing the nearest records as (distance, record_no, target), nearest first.

    With `tolerance`, a tile is pruned unless it could reduce the k-th neighbour's distance by more than that fraction.
    No returned distance then exceeds the true k-th distance by more than that fraction.
    """
    ship_package(df.sparkSession)
    entry = struct(sqrt("squared").alias("distance"), "record_no", "target")
    neighbours = sort_array(collect_list(struct("rank_no", entry.alias("entry"))))[
        "entry"
    ]
    encoded_df = model.features.encode(df).withColumn(FIT_COLUMN, lit(0))
    result_df = _aggregate_neighbours(
        model, encoded_df, neighbours.alias("neighbours"), tolerance
    )
    return result_df.select(*df.columns, "neighbours")


def _aggregate_neighbours(
    model: Model, encoded_df: DataFrame, agg_expr: Column, tolerance: float = 0.0
) -> DataFrame:
    """Add an aggregate over each row's k nearest records.

    As a side effect, limits the session's Arrow batches to `BATCH_BYTES` unless a limit is already configured.
    """
    conf = encoded_df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    k = model.classifier.k
    space = Space(model.features)
    is_page = col("is_page")
    root = Directory(
        space,
        model.table.filter(is_page)
        .drop("content")
        .toArrow()
        .sort_by("tile")
        .to_pylist(),
    )
    distance_window = Window.partitionBy("profile_id").orderBy(
        rint(col("squared") * 10.0**DISTANCE_PLACES), "record_no"
    )

    def search(profiles_df: DataFrame, n_profiles: int) -> DataFrame:
        n_tasks = compute_num_tasks(
            encoded_df.sparkSession,
            math.ceil(n_profiles / TILE_RECORDS),
            PROFILES_PER_TASK // TILE_RECORDS,
        )

        def join_contents(packets_df: DataFrame, level_filter: Column) -> DataFrame:
            """Join packets to their tiles or pages.

            A profile queries each at most once, so small inputs cannot create a hot key and need no skew handling.
            """
            contents_df = (
                model.table.filter(level_filter).select("tile", "content").hint("merge")
            )
            if n_profiles <= QUERIES_PER_REPLICA:
                return packets_df.repartition(n_tasks, "tile").join(contents_df, "tile")
            load = col("visitors") / QUERIES_PER_REPLICA
            return load_balanced_join(
                stage(packets_df, "packets", PARQUET_OPTIONS),
                contents_df,
                ["tile"],
                load,
                xxhash64("packet"),
            )

        def find_candidates(sorted_df: DataFrame, route: Route) -> DataFrame:
            pages_df = join_contents(
                sorted_df.mapInArrow(
                    partial(_route_from_root, root, route), _PACKET_SCHEMA
                ),
                is_page,
            )
            tiles_df = join_contents(
                pages_df.mapInArrow(
                    partial(_route_from_pages, space, route), _PACKET_SCHEMA
                ),
                ~is_page,
            )
            return tiles_df.mapInArrow(
                partial(_candidates, space, k), _CANDIDATE_SCHEMA
            )

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            """Co-locate equal categories to share directory lookups, salting by numeric values to split large groups."""
            salt = pmod(
                xxhash64(*model.features.number_columns),
                lit(math.ceil(n_profiles / PROFILES_PER_TASK)),
            )
            return df.repartition(n_tasks, space.order()[0], salt).sortWithinPartitions(
                *space.order()
            )

        profiles_df = profiles_df.withColumns(
            {"id": col("profile_id"), "fold": col(FIT_COLUMN) + NO_FOLD}
        )
        kth_sq_distance = get(sort_array(collect_list("squared")), k - 1)
        # Any k records give a valid upper bound, so the number of tiles probed does not affect exact search results.
        probe_route = partial(Directory.most_promising, sparing=not tolerance)
        bounds_df = (
            find_candidates(repartition_and_sort(profiles_df), probe_route)
            .groupBy("profile_id")
            .agg(kth_sq_distance.alias("reach"))
        )
        bounded_df = profiles_df.join(bounds_df, "profile_id", "left").fillna(
            ANYWHERE, "reach"
        )
        candidates_df = find_candidates(
            repartition_and_sort(bounded_df),
            partial(Directory.within_reach, tolerance=tolerance),
        )
        nearest_df = candidates_df.withColumn(
            "rank_no", row_number().over(distance_window)
        ).filter(col("rank_no") <= k)
        return nearest_df.groupBy("profile_id").agg(agg_expr)

    return compute_per_distinct_profile(encoded_df, model.features, search)


def _build_tiles(
    space: Space, size: int, page_size: int, meter: timing.TaskMeter, records: Batches
) -> Batches:
    tiles = (
        space.tile(chunk["position"][0].as_py(), space.points(chunk))
        for chunk in batches.chunks(records, size)
    )
    with meter.measuring():
        while True:
            entries = []
            for tile in islice(tiles, page_size):
                yield pa.RecordBatch.from_pylist([tile])
                entries.append(tile | {"content": None})
            if not entries:
                break
            yield pa.RecordBatch.from_pylist([Directory.page(space, entries)])


def _build_packets(profiles: np.ndarray, tiles: np.ndarray) -> pa.RecordBatch:
    """Group profiles into one serialized packet per destination tile or page."""
    order = np.argsort(tiles, kind="stable")
    starts, query_counts = find_runs(tiles[order])
    packets = [group.tobytes() for group in np.split(profiles.take(order), starts[1:])]
    return pa.record_batch(
        {"tile": tiles[order[starts]], "visitors": query_counts, "packet": packets}
    )


def _dispatch(
    directory_queries: Iterable[tuple[Directory, np.ndarray]], route: Route
) -> Batches:
    def route_queries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for directory, profiles in directory_queries:
            for start in range(0, len(profiles), PROFILES_PER_STEP):
                query_idx, entries = route(
                    directory, profiles[start : start + PROFILES_PER_STEP]
                )
                yield profiles.take(start + query_idx), entries

    return starmap(_build_packets, batches.rebatch(route_queries(), ROWS_PER_FLUSH))


def _route_from_root(top: Directory, route: Route, profiles: Batches) -> Batches:
    return _dispatch(((top, top.space.points(batch)) for batch in profiles), route)


def _route_from_pages(space: Space, route: Route, packets: Batches) -> Batches:
    pairs = batches.rows(packets, "content", "packet")
    return _dispatch(
        (
            (Directory.of_page(page), np.frombuffer(packet, space.point))
            for page, packet in pairs
        ),
        route,
    )


def _candidates(space: Space, k: int, packets: Batches) -> Batches:
    """Yield each query's k nearest records in a tile, limited to those within its distance bound."""

    def search_tiles() -> Iterator[tuple[np.ndarray, ...]]:
        for packet, content in batches.rows(packets, "packet", "content"):
            queries = np.frombuffer(packet, space.point)
            records = np.frombuffer(content, space.point)
            batch_size = 1 + PAIRS_PER_STEP // len(records)
            for start in range(0, len(queries), batch_size):
                query_idx, record_idx, sq_distances, _ = space.nearest(
                    queries[start : start + batch_size], records, k
                )
                neighbours = records.take(record_idx)
                yield queries["id"][start + query_idx], sq_distances, neighbours[
                    "id"
                ], neighbours["target"].astype(np.int32)

    for columns in batches.rebatch(search_tiles(), ROWS_PER_FLUSH):
        yield pa.record_batch(
            columns, names=["profile_id", "squared", "record_no", "target"]
        )
