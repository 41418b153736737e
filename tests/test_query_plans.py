"""Test physical plan properties that query results on small tables cannot reveal."""

import re

import pytest

from funnelhouse.jobs import JOBS
from funnelhouse.plans.bronze.cards import read_blocks_by_page, select_card_blocks
from funnelhouse.plans.silver.exports import leads_to_silver
from funnelhouse.sources.tables import read_table, repartition_small_scan
from tests.sample_tables import create_dataframe


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "latest_token_rows",
        "month_end_funnel",
        "closer_handoff",
        "approx_origin_overlap",
        "customer_name_variants",
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(
    strained_spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        plan_of(JOBS[job](strained_spark, awkward_dir)),
    )


def test_report_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    (schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(JOBS["cohort_conversion"](spark, sample_dir)),
    )
    assert set(re.findall(r"(\w+):", schema)) == {
        "row_no",
        "id",
        "created_at",
        "status",
        "origin",
        "won_at",
    }


def test_page_blocks_are_filtered_before_first_shuffle(spark, sample_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    selected_df = select_card_blocks(
        read_blocks_by_page(session, sample_dir),
        create_dataframe(session, capture_id=[1]),
    )
    plan_after_scan = plan_of(selected_df).partition("Scan parquet")[0]
    assert re.findall("Exchange|Join", plan_after_scan)[-1] == "Join"


def test_silver_avoids_shuffle_when_input_has_enough_files(
    spark, sample_dir, tmp_path, plan_of
):
    n_files = 2 * spark.sparkContext.defaultParallelism
    read_table(spark, sample_dir, "lead_export").repartition(n_files).write.parquet(
        f"{tmp_path}/lead_export.parquet"
    )
    assert "Exchange" not in plan_of(
        leads_to_silver(
            repartition_small_scan(
                read_table(spark, str(tmp_path), "lead_export"), "row_no"
            )
        )
    )
