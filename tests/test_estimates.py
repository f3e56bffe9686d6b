"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from aislerank import reports
from aislerank.functions.labels import METRICS
from tests.support import assert_same_rows, run_sql

PERCENTILES_BY_METRIC = {
    "recency": (2, 13, 25, 50),
    "frequency": (50, 75, 87, 98),
    "monetary": (50, 75, 87, 98),
}


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def sorted_values(records, category):
    values = defaultdict(list)
    for record in records:
        for metric, column in METRICS.items():
            values[category(record), metric] += [record[column]] * (
                record[column] is not None
            )
    return {key: sorted(group) for key, group in values.items()}


def get_percentile_bounds(values, percentile, accuracy):
    rank = -(-percentile * len(values) // 100)
    rank_error = math.ceil(len(values) / accuracy)
    return (
        values[max(rank - rank_error, 1) - 1],
        values[min(rank + rank_error, len(values)) - 1],
    )


def test_approx_cuts_are_input_values_within_rank_error(spark, shop):
    exact = run_sql(shop, "${rfm_values_l1}").to_pylist()
    values = sorted_values(exact, lambda record: record["category_level1"])
    cuts = reports.rfm_cuts_approx(spark, shop).collect()
    assert len(cuts) == 4 * len(values)
    for category, metric, cut_number, count, cut in cuts:
        group = values[category, metric]
        assert count == len(group)
        if group:
            low, high = get_percentile_bounds(
                group, PERCENTILES_BY_METRIC[metric][cut_number - 1], 1000
            )
            assert low <= cut <= high
        assert cut in (group or [None])


def test_approx_labels_differ_from_exact_only_near_cuts(spark, shop):
    scored = reports.rfm_labels_approx(spark, shop).toArrow()
    exact_columns = scored.column_names[:7]
    exact = run_sql(shop, "${rfm_snapshot_hier}").select(exact_columns).to_pylist()
    assert_same_rows(scored.select(exact_columns).to_pylist(), exact)

    def get_category_key(record):
        return record["type_id"], record["details_id"]

    cut_bounds = {
        key: [
            get_percentile_bounds(group, percentile, 200)
            for percentile in PERCENTILES_BY_METRIC[key[1]]
        ]
        for key, group in sorted_values(exact, get_category_key).items()
        if group
    }
    for record in scored.to_pylist():
        for metric in ("frequency", "monetary"):
            value, cuts_exceeded = (
                record[METRICS[metric]],
                record[f"{metric}_id"] // 10 - 1,
            )
            if value is None:
                assert cuts_exceeded == 4
                continue
            lows, highs = zip(*cut_bounds[get_category_key(record), metric])
            assert (
                sum(value > high for high in highs)
                <= cuts_exceeded
                <= sum(value > low for low in lows)
            )


def test_approx_reach_is_close_to_exact_buyer_count(spark, shop):
    exact = [
        tuple(row.values())
        for row in run_sql(shop, "${exact_category_reach}").to_pylist()
    ]
    reach_rows = reports.category_reach_approx(spark, shop).collect()
    estimates = {row[:-1]: row.buyers for row in reach_rows}
    assert estimates.keys() == {row[:-1] for row in exact}
    assert min(estimates.values()) >= 1
    assert all(
        abs(estimates[row[:-1]] - row[-1]) <= max(0.05 * row[-1], 2) for row in exact
    )
