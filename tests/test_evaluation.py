"""Tests for evaluation metrics against hand-computed values, and for sketch-based thresholds."""

import math

import numpy as np
import pytest

from lapsewatch.evaluation import queries
from lapsewatch.evaluation.classification import compute_score_metrics
from lapsewatch.evaluation.drift import drift_report
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import collect_sorted_rows

METRICS_SCHEMA = (
    "model_name string, window_name string, customers bigint, auc_roc double, pr_auc double, "
    "brier_score double, f1 double"
)


def test_score_metrics_match_hand_computed_values(spark):
    val_rows = [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.2)]
    test_rows = [(1, 1.5), (1, 0.5), (1, None), (1, math.nan)]
    rows = [("m", "val", *row) for row in val_rows] + [
        ("m", "test", *row) for row in test_rows
    ]
    schema = "model_name string, window_name string, churn int, p_churn double"
    test_metrics, val_metrics = collect_sorted_rows(
        compute_score_metrics(create_dataframe(spark, rows, schema))
    )
    assert val_metrics[2:] == pytest.approx(
        (4, 0.875, 5 / 6, 0.1425, 0.6, 2 / 3, 1, 0.8, 0.75, 0.5)
    )
    assert test_metrics[2:] == pytest.approx(
        (2, None, 1, 0.125, 0.6, 1, 0.5, 2 / 3, 0.5, 1)
    )


@pytest.mark.usefixtures("many_partitions")
def test_drift_distances_match_hand_computed_values(spark):
    schema = "shifted double, steady int, flag int, gone double, place string"
    reference_df = create_dataframe(
        spark, [(1e9 + n, n, 0, 1.0, "A") for n in range(10)], schema
    )
    current_df = create_dataframe(
        spark, [(1e9 + n + 2, n, 0, None, "B") for n in range(10)], schema
    )
    report = {
        row[0]: row[3:]
        for row in collect_sorted_rows(drift_report(reference_df, current_df))
    }
    normalized_shift = 2 / np.std(range(10))
    assert report["shifted"] == pytest.approx(
        ("wasserstein", normalized_shift, 0.2, True, False)
    )
    assert report["steady"] == ("wasserstein", 0, 0, False, False)
    assert report["flag"] == ("jensen_shannon", 0, 0, False, False)
    assert report["gone"] == ("jensen_shannon", None, None, False, False)
    max_js_distance = math.log(2) ** 0.5
    assert report["place"] == pytest.approx(
        ("jensen_shannon", max_js_distance, None, True, False)
    )
