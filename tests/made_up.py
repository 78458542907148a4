"""Small input tables for tests. All people, notes and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from math import inf, nan

from tenurekit.sources.tables import PROFILE_FIELDS, RECORD_FIELDS, header_name
from tests.support import timestamp_at

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "Zo\u00eb",
    "Zoe\u0308",
    "NA",
    "😀",
    "Ａ",
]
CITIES = ["Hub"] * 9 + ["hub", "Dale", "Fell", "Moor", *EDGE_CASE_STRINGS]
DEPARTMENTS = ["Tills"] * 5 + ["tills", "Yard", "Paint, Decor", *"ABCDEFGHI"]
TITLES = ["Clerk"] * 5 + ["Lead", "Porter", "x" * 1700, *EDGE_CASE_STRINGS]
PROBABILITIES = [
    0.0,
    0.00005,
    0.14999,
    0.15,
    0.19995,
    0.2,
    0.49994,
    0.5,
    0.6,
    0.79995,
    0.8,
    0.81,
    1.0,
    nan,
    inf,
    None,
]

PROFILE_HEADER = ",".join(map(header_name, PROFILE_FIELDS))
RECORD_HEADER = ",".join(map(header_name, RECORD_FIELDS))
PROFILE_LINE = "40,5,Hub,Tills,Clerk,9,Female,2020,STORES"
RECORD_LINE = "7,2020-12-31,1980-01-01,2015-01-01,,40,5,Hub,Tills,Clerk,9,F,Female,,,2020,ACTIVE,STORES"


def random_profile(rng: random.Random) -> dict:
    """Generate a random profile in which each field has a 4% chance of being null."""
    fields = {
        "age": rng.choice([0, 17, 18, 70, 71, 118, 65, 65, 65, *range(30, 62, 2)]),
        "length_of_service": rng.choice(
            [-1, 0, 1, 2, 3, 5, 16, 20, 24, 25, 30, 31, 100, 101]
        ),
        "city_name": rng.choice(CITIES),
        "department_name": rng.choice(DEPARTMENTS),
        "job_title": rng.choice(TITLES),
        "store_name": rng.choice([9, 9, 10, 101, -3, 5_000_000_000]),
        "gender_full": rng.choice(["Female", "Male"] * 8 + ["female"]),
        "status_year": rng.choice([2005, 2006, 2020, 2021, 2022, 2026, 2027]),
        "business_unit": rng.choice(["STORES"] * 4 + ["HEADOFFICE"]),
    }
    return {
        name: None if rng.random() < 0.04 else value for name, value in fields.items()
    }


def random_record(rng: random.Random) -> dict:
    """Generate a random yearly record. About a third share one employee ID, and most aged 65+ are terminated."""
    fields = random_profile(rng)
    is_terminated = rng.random() < (0.9 if (fields["age"] or 0) >= 65 else 0.06)
    return fields | {
        "employeeid": 1338 if rng.random() < 1 / 3 else rng.randrange(-5, 140),
        "status_year": rng.randrange(2020, 2023),
        "status": (
            "TERMINATED"
            if is_terminated
            else rng.choice(["ACTIVE"] * 20 + ["terminated ", "", None])
        ),
        "recorddate_key": rng.choice(["2020-12-31", "31.12.2020", None]),
        "termreason_desc": "Retirement" if is_terminated else None,
    }


def make_panel(size: int = 600, seed: int = 1) -> list[dict]:
    """Generate shuffled yearly records, including eight extra copies of each of the first eight generated."""
    rng = random.Random(seed)
    rows = [random_record(rng) for _ in range(size)]
    rows += rows[:8] * 8
    rng.shuffle(rows)
    return [row | {"record_no": 3 * i - 30} for i, row in enumerate(rows)]


def make_upload_files() -> dict[int, list[str]]:
    """Build staff CSV uploads covering each type of malformed input."""
    quoted_header = ",".join(
        f'"{name}"' for name in reversed(PROFILE_HEADER.split(","))
    )
    return {
        1: [
            f"\ufeffEmployeeID,{PROFILE_HEADER},note",
            f'1,{PROFILE_LINE},"said ""later"", twice"',
            f"2,{PROFILE_LINE}",
            f"2,{PROFILE_LINE}",
            "",
            f"3,{PROFILE_LINE},one,too many",
            f'4,{PROFILE_LINE},"left open',
            f'5,{PROFILE_LINE},stray"quote',
            f'6,{PROFILE_LINE},"closed" early',
            f'7,{PROFILE_LINE},"' + 'long ""note"", ' * 1500 + '"',
            '8,+65,-0,"NA",N/A, Clerk ,007,null,"2021",back\\',
            "9,forty,5,Hub,Tills,Clerk,9,Male,2020,STORES",
            "10,2147483648,5,Hub,Tills,Clerk,9,Male,2020,STORES",
            "11, 40,5,Hub,Tills,Clerk,9,Male,2020,STORES",
            "12,٤٠,5,Hub,Tills,Clerk,9,Male,2020,STORES",
            "13,40.0,5,Hub,Tills,Clerk,9,Male,2020,STORES",
            "14,NaN,5,Nowhere,Tills,Clerk,2147483648,Male,2020,STORES",
            ",",
            f"EmployeeID,{PROFILE_HEADER},note",
        ],
        2: [
            quoted_header,
            '"STORES","2020","Male","9","Clerk","Tills","Hub","5","40"',
            '"","","","","","","","",""',
        ],
        3: [
            PROFILE_HEADER.replace("age", "Age").replace("BUSINESS", " BUSINESS"),
            PROFILE_LINE,
        ],
        4: [PROFILE_HEADER],
        5: [
            f"{PROFILE_HEADER},age,,Age,risk_pct",
            f"{PROFILE_LINE},second,unnamed,third,fourth",
        ],
        6: ["", PROFILE_HEADER, PROFILE_LINE],
    }


def make_export_files() -> dict[int, list[str]]:
    """Build panel CSV exports with inconsistent headers and malformed lines."""
    return {
        1: [
            f"\ufeff{RECORD_HEADER}",
            RECORD_LINE,
            RECORD_LINE,
            "",
            f"{RECORD_LINE},",
            RECORD_HEADER,
            "8",
            '9,"x',
        ],
        2: [
            '"STATUS",unknown,age,status_year,age,city_name',
            'TERMINATED,?,61,2020,old,"Dale, ""Upper"""',
            "NULL,,NA",
        ],
        3: [RECORD_HEADER],
    }


def to_line_rows(files: dict[int, list[str]], id_col: str) -> list[dict]:
    """Convert files to one row per line, in reverse order. Line numbers have gaps and do not start at 1."""
    rows = [
        {
            id_col: file_id,
            "line_no": 3 + 2000 * i,
            "line_text": line,
            "uploaded_at": timestamp_at(file_id - i),
        }
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows[::-1]


def run_reports() -> list[dict]:
    """Build archived run reports with valid, truncated, wrongly typed and missing content."""
    metrics = [
        {"Model": "knn", "Test Accuracy": 0.5},
        7,
        {"Model": "knn", "Test Accuracy": 0.9761},
        {"Model": "x"},
    ]
    summary = {
        "best_model_name": "knn",
        "net_savings": 1503000.0,
        "cost_with_model": 3087000,
        "metrics": metrics,
        "confusion_matrix": {"tn": 9610, "fp": 9, "fn": "136", "TP": 170},
    }
    tuned = summary | {
        "optimal_threshold": 0.1,
        "optimal_net_savings": 1.872e6,
        "optimal_confusion_matrix": [1],
    }
    wrong_types = {
        "best_model_name": 5,
        "net_savings": "12",
        "metrics": {"Model": 5},
        "Optimal_Threshold": 0.3,
    }
    valid_json = json.dumps(summary)
    documents = [
        valid_json,
        json.dumps(tuned, indent=4),
        json.dumps(wrong_types),
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
    ]
    documents += [
        f"{valid_json},1",
        f"{valid_json}]",
        f"[{valid_json}]",
        "{'net_savings': 1}",
        " {} ",
        "",
        "null",
        None,
        valid_json,
    ]
    csv_text = "Recall,Model,F1-Score,Test Accuracy,Train Accuracy\n0.5,a,0.7,0.2,0.3\n\n,b,0.7,0.1,0.2\nx,,,0.9,0.8\nc\n"
    comparisons = [csv_text, "Model\nonly\n", "", "Model,F1-Score\n"] * 3 + [
        csv_text,
        None,
        None,
    ]
    return [
        {
            "run_id": run_id,
            "finished_at": timestamp_at(run_id),
            "summary_json": document,
            "comparison_csv": comparison,
        }
        for run_id, (document, comparison) in enumerate(
            zip(documents, comparisons, strict=True)
        )
    ]


def tables() -> dict[str, list[dict]]:
    """Build all input tables, keyed by table name."""
    rng = random.Random(2)
    records = make_panel()
    updates = [
        random_record(rng)
        | {
            "update_id": i,
            "changed_at": timestamp_at(rng.randrange(6)),
            "received_at": timestamp_at(i),
        }
        | {"status_year": rng.randrange(2021, 2025)}
        for i in range(200)
    ]
    requests = [random_profile(rng) for _ in range(90)]
    requests += [{name: row[name] for name in PROFILE_FIELDS} for row in records[:40]]
    requests += [
        random_profile(rng) | {"city_name": "Nowhere", "department_name": "Unheard of"}
        for _ in range(10)
    ]
    requests = [
        row | {"request_id": i, "requested_at": timestamp_at(i)}
        for i, row in enumerate(requests)
    ]
    staff = [
        random_profile(rng)
        | {"row_id": 1000 - i, "batch_id": rng.choice([1, 1, 2, 3 + i // 20])}
        | {
            "scored_at": timestamp_at(rng.uniform(-30, 60)),
            "employeeid": rng.choice([None, 1338, rng.randrange(200)]),
        }
        | {
            "prediction": rng.choice([0, 0, 1, 2]),
            "probability": rng.choice(PROBABILITIES),
        }
        for i in range(400)
    ]
    score_generators = {
        "smooth": rng.random,
        "margin": lambda: rng.choice([rng.gauss(0, 1), -inf, 0.0, -0.0]),
        "tied": lambda: rng.choice(PROBABILITIES),
        "": lambda: 0.6,
        "unscored": lambda: None,
    }
    predictions = [
        {
            "record_no": row["record_no"] + rng.choice([0, 0, 0, 1]),
            "model_name": model,
            "model_order": order,
        }
        | {
            "split": rng.choice(["test", "test", "train", "cv", "Test"]),
            "fold": rng.choice([0, 1, 2, None]),
        }
        | {
            "status": row["status"],
            "prediction": rng.choice([0, 0, 1]),
            "score": generate_score(),
        }
        for order, (model, generate_score) in enumerate(score_generators.items())
        for row in records[:250]
    ]
    base_prediction = {
        "record_no": 0,
        "model_order": 9,
        "split": "test",
        "prediction": 0,
        "score": 0.3,
    }
    predictions += [
        base_prediction | {"model_name": "no leavers"},
        base_prediction | {"model_name": "no stayers", "status": "TERMINATED"},
        base_prediction | {"model_name": "untested", "split": "train"},
    ]
    labels = [
        ("gender_full", "Female", "Fema"),
        ("job_title", "", "Blank"),
        ("job_title", "Tills", "Wrong field"),
    ]
    return {
        "employee_years": records,
        "panel_updates": updates + updates[:20],
        "export_lines": to_line_rows(make_export_files(), "file_id"),
        "upload_lines": to_line_rows(make_upload_files(), "upload_id"),
        "profile_requests": requests + requests[:15],
        "scored_staff": staff,
        "model_scores": predictions + predictions[:30],
        "run_reports": run_reports(),
        "value_labels": [
            dict(zip(("field_name", "raw_value", "display_label"), label))
            for label in labels
        ],
    }
