"""Test tables partitioned by source, where the task count must not grow with each additional source."""

import uuid

from pyspark.sql import DataFrameReader

from funnelhouse.plans.gold.from_silver import build_gold
from funnelhouse.plans.gold.runs import etl_all_sources_run, silver_from_bronze
from funnelhouse.sources.partitions import copy_partitions, replace_partitions
from tests.sample_tables import create_dataframe
from tests.test_single_layers import write_board_downloads


def get_max_stage_task_count(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def track_read_paths(monkeypatch) -> list[str]:
    paths = []

    def wrap_with_tracking(read):
        return lambda reader, path: paths.append(path) or read(reader, path)

    for method in ("parquet", "load"):
        monkeypatch.setattr(
            DataFrameReader,
            method,
            wrap_with_tracking(getattr(DataFrameReader, method)),
        )
    return paths


def write_many_board_sources(spark, output_dir) -> tuple[str, int]:
    n_sources = 8 * spark.sparkContext.defaultParallelism + 40
    return (
        write_board_downloads(
            output_dir, dict.fromkeys(range(10, 10 + n_sources), "id\n1")
        ),
        n_sources,
    )


def test_partitions_are_overwritten_or_cleared_regardless_of_writer(spark, tmp_path):
    path = str(tmp_path)
    create_dataframe(spark, key=[1, 2, 3], no=[0] * 3).write.parquet(
        path, mode="overwrite", partitionBy="key"
    )
    replace_partitions(
        create_dataframe(spark, key=[4, 5, 6], no=[0] * 3),
        create_dataframe(spark, key=[7]),
        "no",
        path,
    )
    df = create_dataframe(spark, key=[1] + [4] * 25_000, no=range(25_001))
    replace_partitions(df, create_dataframe(spark, key=[2, 5]), "no", path)
    expected = sorted([*df.collect(), (3, 0), (6, 0)])
    assert sorted(spark.read.parquet(path).select("key", "no").collect()) == expected
    copied_df = copy_partitions(spark, path, "key", df.drop("key").schema)
    assert sorted(copied_df.select("key", "no").collect()) == expected


def test_silver_does_not_launch_one_task_per_source(spark, tmp_path):
    data_dir, n_sources = write_many_board_sources(spark, tmp_path)
    assert (
        get_max_stage_task_count(
            spark, lambda: silver_from_bronze(spark, data_dir).collect()
        )
        < n_sources / 2
    )


def test_gold_reads_each_silver_table_once(spark, tmp_path, monkeypatch):
    silver_from_bronze(
        spark,
        write_board_downloads(tmp_path / "raw", {1: "id\n1", 9: "id\n2"}),
        str(tmp_path),
    )
    silver_dir = f"{tmp_path}/silver"
    paths = track_read_paths(monkeypatch)
    assert build_gold(spark, silver_dir, f"{tmp_path}/gold").fact_rows == 2
    assert [path for path in paths if path.startswith(silver_dir)] == [
        f"{silver_dir}/leads",
        f"{silver_dir}/closer",
    ]


def test_full_etl_overwrites_silver_without_reading_it_back(
    spark, tmp_path, monkeypatch
):
    leads_dir = tmp_path / "silver" / "leads"
    create_dataframe(spark, source_id=[1, 5], id=[0, 0]).write.parquet(
        str(leads_dir), partitionBy="source_id"
    )
    paths = track_read_paths(monkeypatch)
    assert (
        etl_all_sources_run(
            spark,
            write_board_downloads(tmp_path / "raw", {1: "id\n7", 2: "id\n8"}),
            str(tmp_path),
        ).count()
        == 2
    )
    assert str(leads_dir) not in paths and (leads_dir / "_SUCCESS").exists()
    assert sorted(
        spark.read.parquet(str(leads_dir)).select("source_id", "id").collect()
    ) == [(1, 7), (2, 8)]
