"""Extract each page's article text using a wrapper inferred from all pages of the same host.

Each page is reduced to a per-page wrapper that stores digests instead of text, and Spark counts each host's landmarks
over these wrappers. They are then hashed into buckets of bounded size and aligned in sorted order, and the per-bucket
wrappers are merged by a tree reduction with bounded fan-in. A very large host is therefore never processed by a single
task, and the alignment order depends only on the data, so the result is independent of the input partitioning.
`article_reader` then applies the host's wrapper to each page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tenurekit.llm import wrappers
from tenurekit.llm.article_reader import read_article
from tenurekit.llm.columns import url_host
from tenurekit.llm.html_tokens import parse_html
from tenurekit.llm.wrappers import WITNESSES, Term
from tenurekit.operators.joins import fits_broadcast, lookup_join
from tenurekit.runtime import ship_package, stage

PAGES_PER_PART = 1_000
FAN_IN = 64
PAGES_PER_BATCH = 500
CACHED_WRAPPERS = 500

# A landmark must appear on at least this fraction of the distinct pages that contain its parent.
MIN_LANDMARK_SHARE = 0.1

Batches = Iterable[pa.RecordBatch]

_OUTLINE_SCHEMA = "host string, witness bigint, wrapper string, parents array<bigint>, marks array<bigint>"
_WRAPPER_SCHEMA = "host string, part bigint, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one (host, wrapper) row per host from (url, html) rows.

    Use `wrappers.from_json(wrapper).expression()` to inspect a wrapper.
    """
    ship_package(pages.sparkSession)
    pages_with_host = pages.select(url_host(col("url")).alias("host"), "html")
    outlines = stage(
        pages_with_host.mapInArrow(_extract_outlines, _OUTLINE_SCHEMA).distinct(),
        "page-outlines",
        {"compression": "zstd"},
    )
    salted_df = _salt_by_host(
        outlines.select("host", "wrapper"),
        xxhash64("wrapper"),
        _find_landmarks(outlines),
    )
    partial_wrappers = stage(
        salted_df.groupBy("host", "part").applyInArrow(
            _infer_partial_wrapper, _WRAPPER_SCHEMA
        ),
        "partial-wrappers",
    )
    max_bucket = partial_wrappers.agg(F.max("part")).first()[0] or 1
    while max_bucket:
        merge_groups = partial_wrappers.withColumn(
            "part", floor(col("part") / FAN_IN)
        ).groupBy("host", "part")
        max_bucket //= FAN_IN
        partial_wrappers = merge_groups.applyInArrow(
            _merger(is_last=not max_bucket), _WRAPPER_SCHEMA
        )
    return stage(partial_wrappers.drop("part"), "wrappers")


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each (page_id, url, html) row as `text`, one block per line, with its length `n_chars`.

    Wrappers are inferred from `pages` unless provided, and are sent once per task rather than once per page. Null HTML
    yields an empty string, and long or deeply nested pages are not truncated. Pages without a host share one wrapper.
    Page sections that the wrapper does not cover are classified by their own markup and text.

    Each input row produces one output row, even if its id is null or duplicated, and empty input gives an empty result.
    Other columns are not read.
    """
    ship_package(pages.sparkSession)
    pages_with_host = pages.select(
        "page_id", "url", "html", url_host(col("url")).alias("host")
    )
    host_wrappers = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    if fits_broadcast(host_wrappers):
        broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
            dict(host_wrappers.collect())
        )
        texts = pages_with_host.mapInArrow(
            lambda batches: _extract_by_lookup(broadcast_wrappers.value, batches),
            schema,
        )
    else:
        salted_df = _salt_by_host(
            pages_with_host, xxhash64("page_id", "url"), host_wrappers
        ).repartition("host", "part")
        sorted_df = salted_df.sortWithinPartitions(
            "host", "part", col("wrapper").isNull()
        )
        texts = sorted_df.mapInArrow(_extract_from_sorted, schema)
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str | None, wrapper: Term | None) -> str:
    """Extract the article text from a single page."""
    return "\n".join(read_article(parse_html(html or ""), wrapper))


def _find_landmarks(outlines: DataFrame) -> DataFrame:
    """Find the frequent landmark candidates for each host, after deduplicating pages by their longest text block."""
    distinct_pages = outlines.groupBy("host", "witness").agg(
        F.min(struct("parents", "marks")).alias("page")
    )
    distinct_pages = distinct_pages.select("host", "page.*")
    has_min_support = col("count") >= WITNESSES
    candidates = distinct_pages.select(
        "host", inline(arrays_zip("parents", "marks")).alias("parent", "mark")
    )
    parents = distinct_pages.select(
        "host", explode(array_distinct("parents")).alias("parent")
    )
    candidates, parents = (
        df.groupBy(*df.columns).count().filter(has_min_support)
        for df in (candidates, parents)
    )
    with_parent_counts = lookup_join(
        candidates,
        stage(parents.withColumnRenamed("count", "pages"), "parents"),
        ["host", "parent"],
    )
    landmarks = with_parent_counts.filter(
        col("count") >= MIN_LANDMARK_SHARE * col("pages")
    )
    return landmarks.groupBy("host").agg(collect_set("mark").alias("landmarks"))


def _salt_by_host(
    pages: DataFrame, salt_hash: Column, host_lookup: DataFrame
) -> DataFrame:
    """Salt each host's pages into buckets of about `PAGES_PER_PART`, replicating its `host_lookup` row to each."""
    bucket_counts = stage(
        pages.groupBy("host").agg(ceil(count("*") / PAGES_PER_PART).alias("n_parts")),
        "host-sizes",
    )
    salted_df = lookup_join(pages, bucket_counts, ["host"]).withColumn(
        "part", pmod(salt_hash, "n_parts")
    )
    all_buckets = explode(sequence(lit(0), col("n_parts") - 1))
    replicated_df = host_lookup.join(bucket_counts, "host").withColumn(
        "part", all_buckets
    )
    return salted_df.unionByName(replicated_df, allowMissingColumns=True).drop(
        "n_parts"
    )


def _extract_outlines(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_BATCH):
            chunk = batch[start : start + PAGES_PER_BATCH]
            rows = []
            for html in chunk["html"]:
                page_wrapper = wrappers.build_page_wrapper(
                    parse_html(html.as_py() or "")
                )
                candidates = sorted(wrappers.landmark_candidates(page_wrapper))
                rows.append(
                    (
                        *page_wrapper.witnesses,
                        wrappers.to_json(page_wrapper),
                        *(zip(*candidates) if candidates else ((), ())),
                    )
                )
            column_types = (
                pa.int64(),
                pa.string(),
                pa.list_(pa.int64()),
                pa.list_(pa.int64()),
            )
            columns = [chunk["host"], *map(pa.array, zip(*rows), column_types)]
            yield pa.record_batch(
                columns, names=["host", "witness", "wrapper", "parents", "marks"]
            )


def _generalise_wrappers(
    rows: pa.Table,
    preprocess: Callable[[Term], Term],
    postprocess: Callable[[Term], Term],
) -> pa.Table:
    inducer = wrappers.WrapperInducer()
    for wrapper_json in sorted(rows["wrapper"].drop_null().to_pylist()):
        inducer.add(preprocess(wrappers.from_json(wrapper_json)))
    wrapper_json = wrappers.to_json(postprocess(inducer.finish()))
    return (
        rows.select(["host", "part"])
        .slice(0, 1)
        .append_column("wrapper", pa.array([wrapper_json]))
    )


def _identity(wrapper: Term) -> Term:
    return wrapper


def _infer_partial_wrapper(rows: pa.Table) -> pa.Table:
    landmarks = set().union(*rows["landmarks"].drop_null().to_pylist())
    return _generalise_wrappers(
        rows,
        lambda page_wrapper: wrappers.anchor_landmarks(page_wrapper, landmarks),
        _identity,
    )


def _merger(is_last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _generalise_wrappers(
        rows, _identity, wrappers.without_one_offs if is_last else _identity
    )


def _extract_by_lookup(wrappers_by_host: dict[str, str], batches: Batches) -> Batches:
    get_wrapper = lru_cache(CACHED_WRAPPERS)(
        lambda host: (
            wrappers.from_json(wrappers_by_host[host])
            if host in wrappers_by_host
            else None
        )
    )
    for batch in batches:
        texts = [
            extract_page_text(html.as_py(), get_wrapper(host.as_py()))
            for html, host in zip(batch["html"], batch["host"])
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_from_sorted(batches: Batches) -> Batches:
    """Extract article text from batches sorted so that each host's wrapper row precedes its pages."""
    current_wrapper: dict[str, Term] = {}
    for batch in batches:
        texts = []
        for host, html, wrapper_json in zip(
            batch["host"].to_pylist(), batch["html"], batch["wrapper"]
        ):
            if wrapper_json.is_valid:
                current_wrapper = {host: wrappers.from_json(wrapper_json.as_py())}
            else:
                texts.append(extract_page_text(html.as_py(), current_wrapper.get(host)))
        page_rows = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield page_rows.append_column("text", pa.array(texts, pa.string()))
