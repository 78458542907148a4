"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenurekit.queries import (
    assessment,
    attrition,
    exchange,
    live,
    panel,
    preparation,
    sql_definitions,
    staff_risk,
)
from tenurekit.sources.tables import SCHEMAS
from tests.support import assert_same_rows, run_sql, sample_dir, write_tables

MODULES = (assessment, attrition, exchange, live, panel, preparation, staff_risk)
DEFINITIONS = sql_definitions()

# Queries whose plan changes when a table spans many partitions or a lookup is too large to broadcast.
SIZE_DEPENDENT = (
    "average_precision",
    "critical_staff_histories",
    "display_labels",
    "ingest_panel_exports",
    "parse_uploads",
    "pr_curve",
    "priority_list",
    "roc_auc",
    "roc_curve",
    "validate_profiles",
)

# These SQL definitions list only observed values, whereas the queries emit their fixed variables even on empty input.
FIXED_ROW_COUNTS = {"correlation_matrix": 36, "feature_dictionary": 3}


def run(spark, name, data_dir):
    query = next(getattr(module, name) for module in MODULES if hasattr(module, name))
    return query(spark, data_dir).toArrow()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def started(request, spark, awkward, tmp_path_factory):
    """Run all queries concurrently on one dataset, which is much faster than running them sequentially."""
    data_dirs = {"sample": sample_dir("sf0.001"), "awkward": awkward}
    data_dirs["empty"] = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )
    data_dir = data_dirs[request.param]
    with ThreadPoolExecutor(6) as pool:
        yield request.param, data_dir, {
            name: pool.submit(run, spark, name, data_dir) for name in DEFINITIONS
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(started, name):
    dataset, data_dir, futures = started
    if dataset == "empty" and name in FIXED_ROW_COUNTS:
        assert futures[name].result().num_rows == FIXED_ROW_COUNTS[name]
    else:
        assert_same_rows(futures[name].result(), run_sql(DEFINITIONS[name], data_dir))
