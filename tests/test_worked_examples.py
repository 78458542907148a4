"""Query tests on a small synthetic dataset, using hand-computed expected results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tenurekit.queries import (
    assessment,
    attrition,
    exchange,
    live,
    panel,
    preparation,
    staff_risk,
)
from tests import made_up
from tests.support import timestamp_at, collect_sorted, write_tables


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def numbered_lines(id_col, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines, 1)
    ]
    return table(f"{id_col} line_no line_text", *rows, uploaded_at=timestamp_at(0))


STAYS, LEFT = "ACTIVE", "TERMINATED"
PROFILE_COLS = "status_year age length_of_service city_name department_name job_title store_name gender_full business_unit"
TABLES = {
    "employee_years": table(
        f"record_no employeeid {PROFILE_COLS} status",
        (1, 1338, 2020, 20, 2, "A", "Bakery", "Cook", 10, "Female", "STORES", STAYS),
        (2, 1338, 2021, 22, 3, "A", "Bakery", "Baker", 10, "Female", "STORES", LEFT),
        (3, 2, 2020, 24, 25, "B", "Bakery", "Baker", 9, "Male", "STORES", STAYS),
        (4, 2, 2020, 26, -1, "B", "Tools", "Clerk", 9, "Male", "STORES", STAYS),
        (5, 3, 2021, 58, 21, "B", None, None, 9, None, "HEADOFFICE", LEFT),
        (6, 4, 2021, None, None, None, "Tools", "Clerk", None, "Male", "STORES", None),
    ),
    "panel_updates": table(
        "update_id changed_at employeeid status_year age department_name status",
        (1, timestamp_at(9), 3, 2021, 59, "Tools", LEFT),
        (2, timestamp_at(1), 3, 2021, 61, "Bakery", STAYS),
        (3, timestamp_at(1), 5, 2021, 30, "Tools", STAYS),
    ),
    "profile_requests": table(
        f"request_id {PROFILE_COLS}",
        (1, 2021, 30, 10, "A", "Bakery", "Cook", 9, "Male", "STORES"),
        (2, 2021, 71, None, "Z", "Tools", "Cook", 9, "Male", "STORES"),
    ),
    "scored_staff": table(
        "row_id batch_id employeeid status_year age department_name job_title store_name prediction probability",
        (1, 1, 1338, 2021, 30, "Bakery", "Baker", 10, 1, 0.9),
        (2, 1, 2, 2020, 40, "Bakery", "Cook", 10, 1, 0.8),
        (3, 1, None, 2020, 50, "Tools", "Cook", 9, 0, 0.22),
        (4, 1, 3, 2021, None, "Garden", None, 9, 1, math.nan),
        (5, 2, 9, 2021, 20, "Tools", "Clerk", 9, 0, 0.49996),
        scored_at=timestamp_at(0),
    ),
    "model_scores": table(
        "record_no status prediction score",
        *[
            (2, LEFT, 1, 0.9),
            (1, STAYS, 1, 0.6),
            (5, LEFT, 0, 0.4),
            (3, STAYS, 0, 0.15),
            (4, None, 0, 0.1),
        ],
        model_name="knn",
        model_order=1,
        split="test",
    ),
    "value_labels": table(
        "raw_value display_label",
        ("Cook", "Kok"),
        ("Tools", "-"),
        field_name="job_title",
    ),
    "run_reports": table(
        "run_id summary_json comparison_csv",
        (
            1,
            '{"best_model_name":"a","x":1,"x":2,"net_savings":4,"net_savings":5}',
            "Model\n",
        ),
        (2, '{"confusion_matrix":{"tn":12.0,"fp":1e2,"fn":1.5,"tp":"7"}}', "Model\n"),
        (
            3,
            "{",
            "Model,Train Accuracy,Test Accuracy\nhuge,1e16,0\nplain,0.3,0.2\nblank,,0.2\n",
        ),
    ),
    "upload_lines": numbered_lines(
        "upload_id",
        [made_up.PROFILE_HEADER, made_up.PROFILE_LINE, "", '"open'],
        [made_up.PROFILE_HEADER.lower()],
    ),
    "export_lines": numbered_lines(
        "file_id", ["age,EmployeeID", "41,7", "41.0,8", "NA,9"]
    ),
}

RATE_COLS = "n n_exits rate_pct"
EXPECTED_RESULTS = {
    panel.inspect_panel: (
        "period n_rows n_employees",
        [("2020", 3, 2), ("2021", 3, 3), ("all", 6, 4)],
    ),
    panel.table_profile: ("n_rows total_nulls", [(6, 7 * 6 + 8)] * 19),
    panel.class_balance: (
        "status n pct rank_no",
        [(STAYS, 3, 60, 1), (LEFT, 2, 40, 2)],
    ),
    panel.category_domains: (
        "sort_no category",
        [(1, name) for name in ("9", "A", "Baker", "Bakery", "HEADOFFICE")]
        + [(2, name) for name in ("10", "B", "Clerk", "STORES", "Tools")]
        + [(3, "Cook")],
    ),
    panel.jobs_by_department: (
        "job_titles[0] first_three[0] n_jobs",
        [("Baker", "Cook", 2), ("Clerk", "Clerk", 1)],
    ),
    panel.preview_rows: (
        "side record_no",
        [("head", n) for n in range(1, 6)] + [("tail", n) for n in range(2, 7)],
    ),
    panel.employee_history: ("record_no status", [(1, STAYS), (2, LEFT)]),
    panel.model_frame: (
        "record_no is_retirement_eligible is_critical_year target",
        [
            (1, 0, 0, 0),
            (2, 0, 0, 1),
            (3, 0, 1, 0),
            (4, 0, 0, 0),
            (5, 1, 0, 1),
            (6, 0, 0, 0),
        ],
    ),
    panel.tenure_cohorts: (
        "record_no cohort",
        [(1, "0-2"), (2, "3-5"), (3, "25+"), (4, None), (5, "16-24"), (6, None)],
    ),
    attrition.rate_by_department: (
        f"rank_no {RATE_COLS}",
        [(1, 3, 1, 100 / 3), (2, 2, 0, 0)],
    ),
    attrition.rate_by_tenure: (
        "length_of_service rate_pct",
        [(-1, 0), (2, 0), (3, 100), (21, 100), (25, 0)],
    ),
    attrition.rate_by_business_unit: (
        f"business_unit {RATE_COLS}",
        [("HEADOFFICE", 1, 1, 100), ("STORES", 5, 1, 20)],
    ),
    attrition.rate_by_gender: (
        f"gender_full {RATE_COLS}",
        [("Female", 2, 1, 50), ("Male", 3, 0, 0)],
    ),
    attrition.rate_by_cohort: (
        "cohort_order rate_pct",
        [(0, 0), (1, 100), (2, None), (3, 100), (4, 0)],
    ),
    attrition.explore_panel: (
        "rate_pct",
        [(r,) for r in [0] * 7 + [20] + [100 / 3] * 2 + [50] * 3 + [100] * 3],
    ),
    attrition.top_cities: ("city_name", []),
    attrition.top_job_titles: (
        "rank_no job_title",
        [(1, "Baker"), (2, "Clerk"), (3, "Cook")],
    ),
    attrition.rows_in_top_cities: ("record_no", [(1,), (2,), (3,), (4,), (5,)]),
    attrition.hotspot_matrix: (
        "department_name city_name n rate_pct",
        [
            ("Bakery", "A", 2, 50),
            ("Bakery", "B", 1, 0),
            ("Tools", "A", 0, None),
            ("Tools", "B", 1, 0),
        ],
    ),
    attrition.means_by_status: (
        "status mean_age mean_service",
        [(STAYS, 70 / 3, 26 / 3), (LEFT, 40, 12)],
    ),
    attrition.contingency_tables: (
        "category status n",
        [
            ("Female", STAYS, 1),
            ("Female", LEFT, 1),
            ("HEADOFFICE", STAYS, 0),
            ("HEADOFFICE", LEFT, 1),
        ]
        + [
            ("Male", STAYS, 2),
            ("Male", LEFT, 0),
            ("STORES", STAYS, 3),
            ("STORES", LEFT, 1),
        ],
    ),
    attrition.box_stats: (
        "column_name n q1 median q3 whisker_low whisker_high n_outliers",
        [
            ("age", 2, 31, 40, 49, 22, 58, 0),
            ("age", 3, 22, 24, 25, 20, 26, 0),
            ("age", 5, 22, 24, 26, 20, 26, 1),
        ]
        + [
            ("length_of_service", 2, 7.5, 12, 16.5, 3, 21, 0),
            ("length_of_service", 3, 0.5, 2, 13.5, -1, 25, 0),
        ]
        + [("length_of_service", 5, 2, 3, 21, -1, 25, 0)],
    ),
    attrition.histogram_by_status: (
        "status bin_lo n",
        [(STAYS, -5, 1), (STAYS, 0, 1), (STAYS, 20, 2), (STAYS, 25, 1), (STAYS, 25, 1)]
        + [(LEFT, 0, 1), (LEFT, 20, 1), (LEFT, 20, 1), (LEFT, 55, 1)],
    ),
    attrition.age_tenure_grid: (
        "age length_of_service",
        [(20, 2), (22, 3), (24, 25), (26, -1), (58, 21)],
    ),
    exchange.merge_panel_updates: (
        "employeeid age merge_action",
        [(2, 26, "kept"), (3, 59, "updated"), (4, None, "kept"), (5, 30, "inserted")]
        + [(1338, 20, "kept"), (1338, 22, "kept")],
    ),
    exchange.check_upload_columns: (
        "missing_columns n_lines",
        [("", 2), ("STATUS_YEAR,BUSINESS_UNIT", 0)],
    ),
    exchange.preview_uploads: (
        "upload_id row_no line_no",
        [(1, 0, 1), (1, 1, 2), (1, 2, 4), (2, 0, 1)],
    ),
    exchange.parse_uploads: ("line_no accepted age", [(2, True, 40), (4, False, None)]),
    exchange.ingest_panel_exports: (
        "accepted employeeid age",
        [(False, None, None), (True, 7, 41), (True, 9, None)],
    ),
    exchange.clean_export: (
        "record_no target",
        [(1, 0), (2, 1), (3, 0), (4, 0), (5, 1), (6, 0)],
    ),
    exchange.scored_export: (
        "row_id risk_pct",
        [(1, 90), (2, 80), (3, 22), (4, None), (5, 50)],
    ),
    preparation.balanced_weights: ("target weight", [(0, 0.75)] * 4 + [(1, 1.5)] * 2),
    preparation.feature_dictionary: (
        "feature_index center",
        list(enumerate([30, 10, 2020.4] + [None] * 11)),
    ),
    preparation.feature_vectors: (
        "feature_index",
        [(index,) for index in (0, 1, 2, 3, 5, 9, 11, 12)],
    ),
    preparation.standard_scale: (
        "z_age z_service z_critical_year",
        [(0, 0, -0.5), (41 / math.sqrt(200), None, -0.5)],
    ),
    preparation.validate_profiles: (
        "violations",
        [("",), ("age,length_of_service,city_name,job_title",)],
    ),
    assessment.classification_metrics: (
        "tn fp fn tp accuracy f1",
        [(2, 1, 1, 1, 0.6, 0.5)],
    ),
    assessment.roc_curve: (
        "tp fp threshold",
        [(0, 0, None), (1, 0, 0.9), (1, 1, 0.6), (2, 1, 0.4), (2, 3, 0.1)],
    ),
    assessment.pr_curve: (
        "recall precision",
        [(0, 1), (0.5, 0.5), (0.5, 1), (1, 0.4), (1, 0.5), (1, 2 / 3)],
    ),
    assessment.roc_auc: ("auc", [(5 / 6,)]),
    assessment.average_precision: ("average_precision", [(5 / 6,)]),
    assessment.retention_cost: ("cost_without_model net_savings", [(30_000, 6_000)]),
    assessment.threshold_sweep: (
        "tp fp",
        [(1, 0)] * 6 + [(1, 1)] * 4 + [(2, 1)] * 5 + [(2, 2)] + [(2, 3)] * 2,
    ),
    assessment.best_threshold: ("best_threshold best_savings", [(0.2, 15_000)]),
    assessment.run_summary: (
        "best_model_name net_savings optimal_threshold",
        [("knn", 6_000, 0.2)],
    ),
    assessment.leaderboard_export: (
        "model_name test_accuracy roc_auc",
        [("knn", 0.6, 5 / 6)],
    ),
    assessment.savings_by_department: (
        "department_name fp tp net_savings",
        [("Bakery", 2, 1, 3000), ("Tools", 0, 0, 0)],
    ),
    assessment.summary_lookup: (
        "run_id readable net_savings",
        [(1, True, 5), (2, True, None), (3, False, None)],
    ),
    assessment.executive_report: (
        "run_id optimal_net_savings tn fp fn tp",
        [(1, 5, 0, 0, 0, 0), (2, 0, 12, 100, 0, 0)],
    ),
    assessment.model_dashboard: (
        "overfit_rank overfit_gap",
        [(1, 0.1), (2, 1e16), (3, None)],
    ),
    staff_risk.batch_risk_report: (
        "n_rows high_pct mean_risk_pct exposure",
        [(1, 0, 50, 0), (4, 75, 64, 45_000)],
    ),
    staff_risk.risk_band_counts: (
        "risk_band pct",
        [("critical", 50), ("high", 100), ("medium", 25), ("unknown", 25)],
    ),
    staff_risk.risk_group_profile: (
        "batch_id risk_class n mean_age",
        [(1, "high", 3, 35), (1, "low", 1, 50)],
    ),
    staff_risk.top_risk_segments: (
        "batch_id rank_no segment mean_risk_pct",
        [
            (1, 1, "Baker", 90),
            (1, 1, "Bakery", 85),
            (1, 2, "Cook", 51),
            (1, 2, "Tools", 22),
            (1, 3, "Garden", None),
        ]
        + [(2, 1, "Clerk", 50), (2, 1, "Tools", 50)],
    ),
    staff_risk.priority_list: (
        "rank_no row_id risk_band",
        [(1, 1, "critical"), (2, 2, "critical"), (3, 4, "unknown")],
    ),
    staff_risk.recommend_actions: (
        "row_id budget",
        [(1, 3000), (2, 3000), (3, 3000), (4, 0), (5, 3000)],
    ),
    staff_risk.display_labels: (
        "department_label job_label",
        [
            ("Bakery", "Baker"),
            ("Bakery", "Kok"),
            ("Garden", None),
            ("Tools", "Clerk"),
            ("Tools", "Kok"),
        ],
    ),
    staff_risk.risk_against_history: (
        "store_name department_name rate_pct mean_risk_pct",
        [
            (9, "Bakery", 0, None),
            (9, "Garden", None, None),
            (9, "Tools", 0, 36),
            (10, "Bakery", 50, 85),
        ],
    ),
    staff_risk.band_outcomes: (
        "status_year risk_band exit_pct",
        [(2020, "critical", 0), (2020, "medium", None)]
        + [(2021, "critical", 100), (2021, "high", None), (2021, "unknown", 100)],
    ),
    staff_risk.critical_staff_histories: (
        "record_no top_probability",
        [(1, 0.9), (2, 0.9)],
    ),
    live.stream_attrition_rates: (
        f"department_name {RATE_COLS}",
        [("Tools", 2, 1, 50)],
    ),
    live.stream_panel_upsert: (
        "employeeid age",
        [(2, 26), (3, 59), (4, None), (5, 30), (1338, 20), (1338, 22)],
    ),
    live.stream_risk_alerts: (
        "employeeid top_probability",
        [(2, 0.8), (9, 0.49996), (1338, 0.9)],
    ),
    live.stream_daily_risk: (
        "risk_band n_high",
        [("critical", 2), ("high", 0), ("medium", 0), ("unknown", 1)],
    ),
    live.stream_upload_intake: (
        "complete n_accepted n_rejected",
        [(False, 0, 0), (True, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def started(spark, data_dir):
    """Run all queries concurrently, which is much faster than running them sequentially."""

    def run_query(query):
        return collect_sorted(
            query(spark, data_dir).selectExpr(*EXPECTED_RESULTS[query][0].split())
        )

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED_RESULTS}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_expected_result(started, query):
    assert started[query].result() == [
        pytest.approx(row) for row in EXPECTED_RESULTS[query][1]
    ]


def test_correlation_between_age_and_length_of_service(spark, data_dir):
    pair_df = attrition.correlation_matrix(spark, data_dir).filter(
        "col_a = 'age' AND col_b = 'length_of_service'"
    )
    assert collect_sorted(pair_df, "n", "r") == [
        (5, pytest.approx(398 / math.sqrt(1000 * 580)))
    ]
