import random

import numpy as np
import pytest

from funnelhouse.operators.asof import asof_join
from funnelhouse.operators.groups import (
    SLICE_ROWS_SETTING,
    SplitGroups,
    following,
    following_min,
    previous,
    remaining_sum,
    row_number,
    running_sum,
)
from funnelhouse.operators.ranking import assign_surrogate_keys, compute_exact_summary
from tests.comparing import assert_same_rows
from tests.sample_tables import create_dataframe


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(session):
    rng = random.Random(1)
    return create_dataframe(
        session,
        key=[rng.choice(["hot", None, str(rng.randrange(40))]) for _ in range(400)],
        time=[rng.randrange(12) for _ in range(400)],
        id=rng.sample(range(-1000, 1000), 400),
        value=[rng.choice([None] * 8 + [rng.randrange(-9, 99)]) for _ in range(400)],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_windows_match_native_windows(rows, keys):
    actual_df = SplitGroups.fit(rows, keys, ["time", "id"]).window(
        rows.where("id % 5 != 0"),
        place=row_number(),
        so_far=running_sum("value"),
        to_come=remaining_sum("value"),
        lowest=following_min("value"),
        before=previous("value"),
        after=following("value"),
    )
    window_spec = f"{'PARTITION BY key' if keys else ''} ORDER BY time, id"
    expected_df = rows.where("id % 5 != 0").selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"sum(coalesce(value, 0)) OVER ({window_spec})",
        f"sum(coalesce(value, 0)) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)",
        f"min(value) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"last(value, true) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(value, true) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(session, rows, how):
    lookup_df = create_dataframe(
        session, key=["hot", "hot", "3", None, "unused"], detail=range(5)
    )
    salted_df = SplitGroups.fit(rows, ["key"], ["id"]).join(rows, lookup_df, how)
    assert_same_rows(salted_df.collect(), rows.join(lookup_df, ["key"], how).collect())


def test_fit_each_detects_skewed_groups_per_grouping(strained_spark):
    df = strained_spark.range(90).selectExpr(
        "id", "if(id < 30, NULL, id DIV 60) AS hot", "id AS even"
    )
    batch_fits = SplitGroups.fit_each(
        df, {"hot": ["hot"], "even": ["even"]}, ["id"], 90
    )
    single_fit = SplitGroups.fit(df, ["hot"], ["id"])
    assert batch_fits["hot"].cuts_per_group == single_fit.cuts_per_group
    assert len(single_fit.cuts_per_group) == 3 and not batch_fits["even"].cuts
    assert_same_rows(
        *(
            groups.window(df, place=row_number()).collect()
            for groups in (batch_fits["hot"], single_fit)
        )
    )


def test_skewed_group_is_distributed_across_tasks(spark):
    session = spark.newSession()
    settings = {
        SLICE_ROWS_SETTING: 200,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in (
        settings | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ).items():
        session.conf.set(name, value)
    df = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    groups = SplitGroups.fit(df, ["key"], ["id"])
    sizes_df = df.groupBy("key").count().toDF("key", "n")
    for result_df in (groups.window(df, n=row_number()), groups.join(df, sizes_df)):
        task_sizes_df = (
            result_df.selectExpr("spark_partition_id() AS task", "n")
            .where("n > 0")
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in task_sizes_df.collect()) < 60_000 / 12


def test_surrogate_keys_are_consecutive_in_first_occurrence_order(rows):
    first_rows = {}
    for row in sorted(rows.collect(), key=lambda row: row.id):
        first_rows.setdefault(row.key, row)
    keyed_df = assign_surrogate_keys(rows, ["key"], ["id"], "pk")
    assert_same_rows(
        keyed_df.collect(),
        [(*row, pk) for pk, row in enumerate(first_rows.values(), 1)],
    )


def test_percentiles_match_numpy(rows):
    expected = []
    for key, group in rows.toPandas().groupby("time"):
        values = group["value"].dropna()
        summary = (
            [values.mean(), *np.quantile(values, [0, 0.5, 0.9, 1])]
            if len(values)
            else [None] * 5
        )
        expected.append((key, len(values), len(group) - len(values), *summary))
    percentiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    assert_same_rows(
        compute_exact_summary(rows, ["time"], "value", percentiles).collect(), expected
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_brute_force(rows, direction):
    left_df = rows.where("id % 2 = 0")
    right_df = rows.where("id % 3 = 0")
    sign = 1 if direction == "backward" else -1
    candidates = right_df.collect()
    expected = []
    for row in left_df.collect():
        matches = [
            c
            for c in candidates
            if row.key and c.key == row.key and sign * c.time <= sign * row.time
        ]
        nearest = max(matches, key=lambda c: (sign * c.time, sign * c.id), default=None)
        expected.append((row.id, nearest and nearest.id, len(matches)))
    joined_df = asof_join(left_df, right_df, ["key"], "time", ["id"], direction)
    assert_same_rows(
        joined_df.select("id", "match.id", "n_candidates").collect(), expected
    )
