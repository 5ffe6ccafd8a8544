"""Tests for report queries on tiny projects with hand-computed expected results."""

import math
from datetime import datetime

import pytest

from mienframe.queries import runs, scores
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows

NOW = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def tiny(tmp_path_factory, sample_project):
    project_dir = str(tmp_path_factory.mktemp("tiny"))
    accuracies = {
        1: [0, 40, 40, 55, 50, 70],
        2: [80, math.nan, 85, 90],
        3: [70],
        4: [0, 0],
        5: None,
    }
    batches = [
        ("train", 0, 32, 2.0, 8),
        ("train", 0, 32, 2.0, 8),
        ("train", 1, 32, math.inf, 32),
        ("train", 7, 32, 1.0, 16),
        ("train", 50, 16, 0.25, 16),
        ("train", 51, 20, 1.0, 20),
        ("val", 0, 10, 0.5, None),
    ]
    score_rows = [
        (1, 0, 2, [math.log(61.26), math.log(30), math.log(8.74)]),
        (1, 1, 1, [0, 9, 0]),
    ]
    tables = {
        "run_histories": [
            (run_id, "out", NOW, [], [], [], acc) for run_id, acc in accuracies.items()
        ],
        "batch_logs": [(1, 1, *batch, NOW) for batch in batches],
        "sample_scores": [
            (*row, NOW) for row in [*score_rows, score_rows[1], (6, 0, None, [1, 1])]
        ],
        "class_names": [(0, "anger"), (2, "sad")],
    }
    for table_name, rows in tables.items():
        write_table(project_dir, table_name, rows, sample_project)
    return project_dir


EXPECTED = {
    runs.running_metrics: [(1, 1, 0, 32, 2.0, 25.0), (1, 1, 50, 80, 1.25, 50.0)],
    runs.epoch_metrics: [(1, 1, 100, 1.2, 60.0, 0, 0.0, 0.0, 2)],
    runs.best_epochs: [
        (1, 2, 40.0, 0.0, False),
        (1, 4, 55.0, 40.0, False),
        (1, 6, 70.0, 55.0, True),
        (2, 1, 80.0, 0.0, False),
        (2, 3, 85.0, 80.0, False),
        (2, 4, 90.0, 85.0, True),
        (3, 1, 70.0, 0.0, True),
    ],
    runs.early_stop: [
        (1, 6, None, 6, 70.0, 70.0),
        (2, 4, 3, 3, 85.0, 90.0),
        (3, 1, None, 1, 70.0, 70.0),
        (4, 2, None, 2, 0.0, 0.0),
        (5, 0, None, 0, 0.0, 0.0),
    ],
    runs.run_leaderboard: [
        (1, 2, 6, 70.0, 2, 50.0),
        (2, 1, 4, 90.0, 0, None),
        (3, 2, 1, 70.0, 0, None),
        *[(run_id, None, None, None, 0, None) for run_id in (4, 5, 6)],
    ],
    scores.caption: [
        (1, 0, "anger (61%)", "True: sad | Pred: anger (61%)", "0 (anger) conf=61.3%"),
        (1, 1, "1 (100%)", "True: 1 | Pred: 1 (100%)", "1 (1) conf=100.0%"),
        (6, 0, "anger (50%)", None, "0 (anger) conf=50.0%"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tiny, query):
    assert_same_rows(query(spark, tiny).collect(), EXPECTED[query])
