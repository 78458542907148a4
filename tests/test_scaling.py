"""Cluster scalability tests: scan pruning, skew handling, broadcast size checks and shared storage."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lead,
    lit,
    nullifzero,
    repeat,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from tenurekit.models.boosting import GradientBoosting
from tenurekit.models.forests import DecisionTree, RandomForest
from tenurekit.models.neighbours import NearestNeighbours
from tenurekit.models.profiles import Profiles
from tenurekit.models.training_set import Blocks, TrainingSet, training_records
from tenurekit.models.trunks import TRUNK_NODE_DTYPE, Routes
from tenurekit.operators.intake import parse_exports
from tenurekit.operators.joins import fits_broadcast, lookup_join, load_balanced_join
from tenurekit.operators.ordering import running_totals, with_rank
from tenurekit.queries import (
    assessment,
    attrition,
    exchange,
    panel,
    preparation,
    staff_risk,
)
from tenurekit.runtime import get_shared_dir
from tenurekit.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows, create_df, collect_sorted, write_tables


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark):
    key = when(col("id") % 4 == 0, nullifzero(col("id") % 7)).otherwise(1)
    return spark.range(0, 9000, 1, 60).withColumn("key", key)


def test_scans_prune_columns_and_push_down_filters(spark, awkward, plan):
    assert "struct<department_name:string,status:string>" in plan(
        attrition.rate_by_department(spark, awkward)
    )
    assert "EqualTo(employeeid,1338)" in plan(panel.employee_history(spark, awkward))
    assert "EqualTo(split,test)" in plan(assessment.threshold_sweep(spark, awkward))


@pytest.mark.parametrize(
    "query",
    [
        panel.table_profile,
        panel.inspect_panel,
        attrition.box_stats,
        attrition.correlation_matrix,
        assessment.best_threshold,
    ],
)
def test_plan_has_single_parquet_scan(spark, awkward, plan, query):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet", plan(query(spark, awkward)), re.MULTILINE
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        exchange.parse_uploads,
        assessment.summary_lookup,
        attrition.hotspot_matrix,
        staff_risk.priority_list,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward, plan, query):
    assert not re.search(
        "Python|CartesianProduct|NestedLoop", plan(query(spark, awkward))
    )


def test_running_totals_distribute_skewed_group(spark, as_if_large):
    df = create_skewed_df(spark).withColumn("n", col("id") % 5)
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = df.select(
        "*",
        F.sum("n").over(window).alias("n_running"),
        lead("n").over(window).alias("n_next"),
        F.sum("n").over(Window.partitionBy("key")).alias("n_total"),
    )
    totals_df = running_totals(df, ["key"], [desc("id")], ["n"])
    assert_same_rows(totals_df, expected_df)
    assert max_partition_fraction(totals_df.filter("n_running >= 0")) < 0.55


def test_large_lookup_join_distributes_hot_key(spark, as_if_large):
    facts_df = create_skewed_df(spark).select("key")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS found")
    joined_df = lookup_join(facts_df, lookup_df, ["key"])
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert max_partition_fraction(joined_df) < 0.35


def test_lookup_join_distributes_hot_keys_sharing_salt_slot(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tenurekit.operators.joins.SALT_SLOTS", 2)
    facts_df = spark.range(0, 9000, 1, 30).select((col("id") % 9).alias("key"))
    joined_df = lookup_join(
        facts_df, spark.range(9).toDF("key"), ["key"], "inner"
    ).withColumn("task", spark_partition_id())
    key_stats = collect_sorted(
        joined_df.groupBy("key").agg(count("*"), count_distinct("task") > 4)
    )
    assert key_stats == [(key, 1000, True) for key in range(9)]


def test_block_routing_skips_unreached_branches():
    def count_split_evaluations(depth):
        """Count splits evaluated when routing only the min and max of 2 ** depth values in a complete binary tree."""
        nodes = np.zeros(2 ** (depth + 1) - 1, TRUNK_NODE_DTYPE)
        nodes["number"] = np.arange(len(nodes))
        nodes["parent"] = (nodes["number"] - 1) // 2
        parent_no = nodes["parent"][1:] + 1
        parent_height = depth - np.log2(parent_no).astype(int)
        nodes["step"]["value"][1:] = (
            (2 * parent_no + 1) * 2 ** (parent_height - 1) - 2**depth - 1
        )
        nodes["step"]["fails"][1:] = (nodes["number"][1:] + 1) % 2
        evaluated_splits = []

        class SpyProfiles(Profiles):
            def fails(self, split):
                evaluated_splits.append(split)
                return super().fails(split)

        profiles = SpyProfiles(np.array([[0, 2**depth - 1] * 100]), np.empty((0, 200)))
        reached_leaves = Routes(nodes, nodes[2**depth - 1 :]).follow(profiles)
        assert [(leaf_index, len(rows)) for leaf_index, rows in reached_leaves] == [
            (0, 100),
            (2**depth - 1, 100),
        ]
        return len(evaluated_splits)

    assert count_split_evaluations(4) <= 4 * 4 and count_split_evaluations(16) <= 4 * 16


def test_high_cardinality_column_gets_one_feature_per_category(spark, tmp_path):
    profile = {"age": 40, "length_of_service": 3, "status_year": 2020}
    rows = [
        profile | {"record_no": n, "employeeid": n, "job_title": f"{n:05}"}
        for n in range(70_000)
    ]
    rows[-1]["status"] = "TERMINATED"
    requests = [
        profile | {"request_id": n, "job_title": f"{n:05}"}
        for n in (69_999 - 65_536, 69_999)
    ]
    data_dir = write_tables(
        tmp_path, {"employee_years": rows, "profile_requests": requests}
    )
    assert preparation.feature_dictionary(spark, data_dir).count() == 70_003
    assert (69_999, 70_002, "job_title_69999", 1.0) in collect_sorted(
        preparation.feature_vectors(spark, data_dir)
    )
    assert preparation.standard_scale(spark, data_dir).count() == 2
    with TrainingSet(
        training_records(read_table(spark, data_dir, "employee_years"))
    ) as training_set:
        for classifier in (DecisionTree(), NearestNeighbours(k=1)):
            scored_df = classifier.fit(training_set).transform(
                create_df(spark, "profile_requests", requests)
            )
            assert collect_sorted(scored_df, "request_id", "prediction") == [
                (4_463, 0),
                (69_999, 1),
            ]


def test_broadcast_check_accounts_for_value_size(spark):
    assert fits_broadcast(spark.range(100).withColumn("text", lit("short")))
    assert not fits_broadcast(
        spark.range(100).withColumn("text", repeat(lit("x"), 1 << 20))
    )


def test_single_large_file_is_parsed_in_parallel(spark, as_if_large):
    text = (
        when(col("id") == 0, made_up.RECORD_HEADER)
        .otherwise(made_up.RECORD_LINE)
        .alias("line_text")
    )
    lines_df = spark.range(100_000).select(
        floor(col("id") / 1e9).alias("file_id"), col("id").alias("line_no"), text
    )
    assert max_partition_fraction(parse_exports(lines_df)) < 0.4


def test_training_cost_does_not_grow_with_duplicate_profiles(spark):
    records_df = training_records(
        create_df(spark, "employee_years", made_up.make_panel())
    )
    duplicated_df = records_df.withColumn("copy", explode(sequence(lit(1), lit(100))))
    with TrainingSet(records_df) as original_set, TrainingSet(
        duplicated_df
    ) as duplicated_set:
        assert (
            duplicated_set.n_cells == original_set.n_cells
            and duplicated_set.features == original_set.features
        )
        assert (
            duplicated_set.class_counts() == 100 * original_set.class_counts()
        ).all()


@pytest.mark.parametrize(
    "classifier",
    [GradientBoosting(n_trees=9, subsample=0.8), RandomForest(n_trees=3)],
    ids=str,
)
def test_cache_eviction_during_training_does_not_change_predictions(
    spark, monkeypatch, classifier
):
    monkeypatch.setattr("tenurekit.models.boosting.TREES_PER_REFRESH", 2)
    monkeypatch.setattr("tenurekit.models.boosting.TREES_PER_CHECKPOINT", 6)
    monkeypatch.setattr("tenurekit.models.forests.MIN_BRANCH_CELLS", 1)
    original_total = Blocks.total

    def total_then_unpersist(blocks, summarise):
        result = original_total(blocks, summarise)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return result

    with TrainingSet(
        training_records(create_df(spark, "employee_years", made_up.make_panel()))
    ) as training_set:
        baseline_model = classifier.fit(training_set)
        monkeypatch.setattr(Blocks, "total", total_then_unpersist)
        model = classifier.fit(training_set)
    assert_same_rows(
        model.transform(training_set.records),
        baseline_model.transform(training_set.records),
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_are_consecutive_across_partitions(spark, as_if_large, by):
    df = create_skewed_df(spark)
    order_by = [desc(col("id") % 10), "id"]
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("long")
    assert_same_rows(with_rank(df, by, order_by), df.withColumn("rank_no", rank))


def test_run_cleans_up_only_its_own_staging_tables(tmp_path):
    other_table = tmp_path / "tenurekit-other-run" / "part-0.parquet"
    other_table.parent.mkdir()
    other_table.touch()
    script = (
        "import sys; from tenurekit.runtime import build_session, stage;"
        "spark = build_session('local[1]', {'spark.checkpoint.dir': sys.argv[1]});"
        "print(*stage(spark.range(3), 'numbers').inputFiles())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, tmp_path],
        cwd=Path(__file__).parents[1],
        text=True,
    )
    assert str(tmp_path) in stdout
    assert list(tmp_path.rglob("*.parquet")) == [other_table]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_load_balanced_join_distributes_key_with_few_expensive_rows(spark, as_if_large):
    facts_df = spark.range(60).select("id", (col("id") >= 50).cast("long").alias("key"))
    joined_df = load_balanced_join(
        facts_df, spark.range(2).toDF("key"), ["key"], 1 - col("key") * 0.99, col("id")
    )
    with_task_df = joined_df.withColumn("task", spark_partition_id())
    key_stats_df = with_task_df.groupBy("key").agg(count("*"), count_distinct("task"))
    assert [
        (key, n, min(n_tasks, 5)) for key, n, n_tasks in collect_sorted(key_stats_df)
    ] == [(0, 50, 5), (1, 10, 1)]
