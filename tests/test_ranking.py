"""Tests for the ranker, the factor model and negative sampling."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from lapsewatch.operators.joins import lookup
from lapsewatch.plans import names
from lapsewatch.plans.ledger import store_clean_lines
from lapsewatch.ranking import queries
from lapsewatch.ranking.factors import sample_negatives
from lapsewatch.serving.queries import high_risk_customers
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import collect_sorted_rows, make_table


@pytest.mark.usefixtures("many_partitions")
def test_negatives_are_sampled_uniformly_from_unpurchased_items(spark):
    catalog = [f"{n:02d}" for n in range(12)]
    purchases = {
        1: catalog,
        2: catalog[:5] + catalog[6:],
        3: [catalog[n] for n in (0, 1, 5, 6, 11)],
    }
    rows = [
        (customer_id, code)
        for customer_id, codes in purchases.items()
        for code in codes
    ]
    positives_df = create_dataframe(
        spark, rows, "customer_id bigint, stock_code string"
    )
    samples = collect_sorted_rows(sample_negatives(positives_df, draws=700))

    assert [row[:3] for row in samples] == [
        (*r, n) for r in rows[12:] for n in range(1, 701)
    ]
    sample_counts = defaultdict(Counter)
    for customer_id, _, _, code in samples:
        sample_counts[customer_id][code] += 1
    assert set(sample_counts[2]) == {catalog[5]}
    assert sample_counts[3] == pytest.approx(
        dict.fromkeys(set(catalog) - set(purchases[3]), 500), rel=0.15
    )
    assert samples == collect_sorted_rows(
        sample_negatives(positives_df.repartition(5), draws=700, hot_rows=6)
    )
