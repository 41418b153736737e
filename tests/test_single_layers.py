"""Tests for standalone silver and gold runs, date format parsing, and incremental star schema loads."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from funnelhouse.__main__ import main
from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.operators.columns import MissingColumnsError
from funnelhouse.plans.bronze.collection import bronze_refresh
from funnelhouse.plans.gold.dimensions import CUSTOMER, DIMENSIONS, STAGE
from funnelhouse.plans.gold.from_silver import build_dimension, build_gold
from funnelhouse.plans.gold.incremental import IncrementalStarSchema
from funnelhouse.plans.gold.runs import etl_all_sources_run, silver_from_bronze
from funnelhouse.plans.silver.dates import parse_export_dates
from funnelhouse.plans.silver.exports import silver_leads
from funnelhouse.plans.silver.from_bronze import read_silver
from funnelhouse.sources.batch_tables import UpsertTable
from funnelhouse.sources.tables import read_table
from tests.sample_tables import make_export_rows, write_tables


def write_board_downloads(
    data_dir, content_by_source: dict[int, str | None], day: int = 1
) -> str:
    """Write one export file record per source. Source 9 uses the closer layout."""
    return write_tables(
        data_dir,
        export_sources=[
            {"source_id": n, "layout": "closer" if n == 9 else "leads"}
            for n in content_by_source
        ],
        export_files=[
            {
                "file_id": 10 * day + n,
                "source_id": n,
                "file_name": "a.csv",
                "modified_at": datetime(2024, 1, day),
                "content": content,
            }
            for n, content in content_by_source.items()
        ],
    )


def test_running_layers_separately_matches_full_pipeline(spark, sample_dir, tmp_path):
    bronze_refresh(spark, sample_dir, f"{tmp_path}/bronze")
    main(
        [
            "silver",
            "--data",
            sample_dir,
            "--bronze",
            f"{tmp_path}/bronze",
            "--out",
            f"{tmp_path}/silver",
        ]
    )
    main(["gold", "--silver", f"{tmp_path}/silver", "--out", f"{tmp_path}/gold"])
    etl_all_sources_run(spark, sample_dir, f"{tmp_path}/whole")
    for table in ("fact_leads", *(dimension.table for dimension in DIMENSIONS)):
        expected_df = spark.read.parquet(f"{tmp_path}/whole/gold/{table}")
        actual_df = spark.read.parquet(f"{tmp_path}/gold/{table}").select(
            expected_df.columns
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_silver_overwrites_only_listed_sources_and_reports_errors(spark, tmp_path):
    contents = {
        1: "id,Novo campo\n1, a\n2,b,c",
        2: "id\n2",
        3: "id\n3",
        4: "id\n4",
        9: "id,userId,origin\n9,u, x",
    }
    silver_from_bronze(
        spark, write_board_downloads(tmp_path / "first", contents), str(tmp_path)
    )
    assert read_silver(spark, f"{tmp_path}/silver", LEADS).filter(
        "id = 1"
    ).first().unmapped == {"Novo campo": "a"}
    assert read_silver(spark, f"{tmp_path}/silver", CLOSER).first().unmapped == {
        "origin": " x"
    }
    report = (
        spark.read.parquet(f"{tmp_path}/silver/source_report")
        .filter("source_id = 1")
        .first()
    )
    assert (report.n_records, report.n_bad, report.absent_columns) == (
        1,
        1,
        list(LEADS.columns)[1:],
    )

    second_dir = write_board_downloads(
        tmp_path / "second", {1: "id\n7", 2: "<html>", 3: "id\n", 5: None}
    )
    silver_df = silver_from_bronze(spark, second_dir, str(tmp_path))
    assert sorted(silver_df.select("source_id", "id").collect()) == [
        (1, 7),
        (4, 4),
        (9, 9),
    ]
    outcomes_df = spark.read.parquet(f"{tmp_path}/silver/source_report").select(
        "source_id", "outcome"
    )
    assert dict(outcomes_df.collect()) == {
        1: "stored",
        2: "no_extract",
        3: "stored",
        5: "no_extract",
    }


@pytest.mark.parametrize(
    ("source", "column"), [("leads/source_id=2", "nome"), ("closer/source_id=9", "ddi")]
)
def test_gold_reports_missing_source_column_and_writes_nothing(
    spark, tmp_path, source, column
):
    silver_from_bronze(
        spark,
        write_board_downloads(tmp_path / "raw", dict.fromkeys((1, 2, 3, 9), "id\n1")),
        str(tmp_path),
    )
    (part_file,) = (tmp_path / "silver" / source).glob("*.parquet")
    pq.write_table(
        pq.ParquetFile(part_file).read().drop_columns(column),
        part_file.with_name("narrow.parquet"),
    )
    silver_dir = f"{tmp_path}/silver"
    gold_dir = f"{tmp_path}/gold"
    with pytest.raises(
        MissingColumnsError, match=rf"columns: {column} \(source {source[-1]}\)$"
    ):
        build_gold(spark, silver_dir, gold_dir)
    with pytest.raises(MissingColumnsError, match=column):
        build_dimension(spark, silver_dir, gold_dir, CUSTOMER)
    assert not (tmp_path / "gold").exists()
    assert build_dimension(spark, silver_dir, gold_dir, STAGE).collect() == [
        (1, "DESCONHECIDO_ESTAGIO")
    ]


def test_dates_are_parsed_with_first_matching_format(spark, tmp_path):
    raw_dates = [
        "03/04/2024",
        " 2024-04-05 7:00",
        "4/25/2024",
        "2024-4-5",
        "31/02/2024",
        " ",
        "NA",
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        lead_export=make_export_rows(*({"won_at": value} for value in raw_dates)),
    )
    parsed_df = (
        parse_export_dates(spark, data_dir, str(tmp_path))
        .orderBy("row_no")
        .select("dt_ganho", "won_format")
    )
    assert parsed_df.collect() == [
        (date(2024, 4, 3), "day_first"),
        (date(2024, 4, 5), "iso"),
        (date(2024, 4, 25), "month_first"),
        *[(None, "unreadable")] * 3,
        (None, None),
    ]
    report_df = spark.read.parquet(f"{tmp_path}/date_format_report").select(
        "date_format", "n_fields"
    )
    assert dict(report_df.collect()) == {
        "day_first": 1,
        "iso": 1,
        "month_first": 1,
        "unreadable": 3,
    }
    silver_df = silver_leads(
        spark, data_dir, date_formats=("month_first", "iso")
    ).orderBy("row_no")
    assert [row.dt_ganho for row in silver_df.collect()] == [
        "2024-03-04",
        "2024-04-05",
        "2024-04-25",
        *["nan"] * 4,
    ]


def test_incremental_load_preserves_keys_recovers_from_failure_and_skips_unchanged_sources(
    spark, tmp_path, monkeypatch
):
    star = IncrementalStarSchema(spark, str(tmp_path / "star"))

    def load(data_dir: str) -> list[tuple]:
        star.load(
            read_table(spark, data_dir, "export_sources"),
            read_table(spark, data_dir, "export_files"),
        )
        return collect_facts()

    def collect_facts() -> list[tuple]:
        joined_df = star.fact().join(star.dimension(CUSTOMER), "pk_cliente", "left")
        return sorted(
            joined_df.select("source_id", "load_no", "pk_cliente", "nome").collect()
        )

    initial_facts = load(
        write_board_downloads(
            tmp_path / "1",
            {1: "id,name\n1,Rui", 2: "id,name\n2,Ana", 3: "id,name\n3,Eva"},
        )
    )
    assert initial_facts == [(1, 1, 1, "RUI"), (2, 1, 2, "ANA"), (3, 1, 3, "EVA")]
    second_dir = write_board_downloads(
        tmp_path / "2", {1: "id,name\n1,Bia\n1,ana", 2: "<html>", 3: "id"}, day=2
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
        load(second_dir)
    assert collect_facts() == initial_facts
    assert (
        load(second_dir)
        == load(second_dir)
        == [(1, 2, 2, "ANA"), (1, 2, 4, "BIA"), (2, 1, 2, "ANA")]
    )
    assert [
        row.outcome
        for row in star.report()
        .filter("load_no > 1")
        .orderBy("load_no", "source_id")
        .collect()
    ] == [
        "loaded",
        "unreadable",
        "loaded",
        "unchanged",
        "unreadable",
        "unchanged",
    ]
