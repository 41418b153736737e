"""Compare approximate aggregations with exact results."""

import itertools
from collections import Counter, defaultdict

import pytest

from funnelhouse.plans.estimates import sketches
from funnelhouse.plans.expected_sql import DEALS, LEAD_ROWS, label
from tests.comparing import as_tuples, run_sql


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {LEAD_ROWS}
        SELECT coalesce(origin_label, 'all'), coalesce(period, 'all'), count(*), count(DISTINCT (nome, email_label))
        FROM (SELECT *, strftime(created_on, '%Y-%m') AS period FROM lead_rows) WHERE period IS NOT NULL
        GROUP BY CUBE (origin_label, period) HAVING count(*) > 0"""
    estimates = sorted(sketches.approx_distinct_customers(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(as_tuples(run_sql(data_dir, sql))), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.customers == pytest.approx(exact[3], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {DEALS} SELECT origin_label, state, list(amount ORDER BY amount) FROM deals
        WHERE amount IS NOT NULL AND state IN ('ABERTO', 'GANHO', 'PERDIDO') GROUP BY ALL"""
    estimates = sorted(sketches.approx_value_quantiles(spark, data_dir).collect())
    for row, (*group_keys, amounts) in zip(
        estimates, sorted(as_tuples(run_sql(data_dir, sql))), strict=True
    ):
        assert (*row[:4], row.max_value) == (
            *group_keys,
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            rank = amounts.index(estimate)
            assert (
                rank / len(amounts) - 0.005
                <= quantile
                <= (rank + amounts.count(estimate)) / len(amounts) + 0.005
            )


def test_approx_hot_keys_match_exact_counts(spark, data_dir):
    labels = run_sql(
        data_dir,
        f"SELECT {', '.join(map(label, sketches.HOT_KEY_COLUMNS))} FROM lead_export",
    )
    assert sorted(sketches.approx_hot_keys(spark, data_dir).collect()) == sorted(
        (name, value, count, len(labels))
        for name, column in zip(sketches.HOT_KEY_COLUMNS, labels.columns, strict=True)
        for value, count in Counter(column.to_pylist()).items()
        if 100 * count >= len(labels)
    )


def test_approx_overlap_is_within_tolerance_for_all_origin_pairs(spark, data_dir):
    audiences = defaultdict(set)
    sql = f"WITH {LEAD_ROWS} SELECT origin_label, address FROM lead_rows WHERE address IS NOT NULL"
    for origin, address in as_tuples(run_sql(data_dir, sql)):
        audiences[origin].add(address)
    estimates = sorted(sketches.approx_origin_overlap(spark, data_dir).collect())
    for row, (a, b) in zip(
        estimates, itertools.combinations(sorted(audiences), 2), strict=True
    ):
        union_size = len(audiences[a] | audiences[b])
        assert row[:2] == (a, b)
        assert row.in_either == pytest.approx(union_size, rel=0.03, abs=2)
        assert row.in_both == pytest.approx(
            len(audiences[a] & audiences[b]), abs=max(2, 0.01 * union_size)
        )
