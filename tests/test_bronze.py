from datetime import datetime

from funnelhouse.plans.bronze.access import latest_token_rows
from funnelhouse.plans.bronze.cards import (
    CARD_COLUMNS,
    read_blocks_by_page,
    select_card_blocks,
    keyword_blocks,
)
from funnelhouse.plans.bronze.collection import (
    bronze_collect_with_fallback,
    bronze_refresh,
)
from funnelhouse.plans.bronze.exports import (
    union_exports,
    overwrite_source_partition,
    multi_source_union,
)
from funnelhouse.plans.bronze.files import csv_export_scan
from funnelhouse.sources import whole_files
from tests.sample_tables import make_export_rows, create_dataframe, write_tables

NOON = datetime(2024, 1, 1, 12)


def sources(*source_ids):
    return [
        {"source_id": n, "source_name": "quadro", "layout": "leads", "url": "u"}
        for n in source_ids
    ]


def make_download_rows(content_by_source):
    return [
        {
            "file_id": n,
            "source_id": n,
            "file_name": "a.csv",
            "modified_at": NOON,
            "content": content,
        }
        for n, content in content_by_source.items()
    ]


def extracts(out_dir):
    return {
        path.parent.name: path.read_bytes().decode()
        for path in out_dir.glob("exports/*/*")
    }


def read_card_extracts(out_dir):
    return sorted(
        (path.parent.name, path.read_text().splitlines())
        for path in out_dir.glob("cards/*/*.csv")
    )


def test_refresh_writes_files_unchanged_and_overwrites_only_listed_sources(
    spark, tmp_path
):
    out_dir = tmp_path / "saída bronze"
    initial_contents = {1: '\ufeffid,a\r\n1,"é\n"', 2: "id\n2\n", 3: "id\n3\n\n"}
    data_dir = write_tables(
        tmp_path / "first",
        export_sources=sources(1, 2, 3),
        export_files=make_download_rows(initial_contents),
    )
    for _ in range(2):
        bronze_refresh(spark, data_dir, str(out_dir))
        assert extracts(out_dir) == {
            f"source_id={n}": content for n, content in initial_contents.items()
        }

    updated_files = make_download_rows({1: "id\n9", 2: "<html>"})
    data_dir = write_tables(
        tmp_path / "second", export_sources=sources(1, 2, 4), export_files=updated_files
    )
    bronze_refresh(spark, data_dir, str(out_dir))
    assert extracts(out_dir) == {
        "source_id=1": "id\n9",
        "source_id=2": "",
        "source_id=3": initial_contents[3],
    }


def test_s3_filesystem_uses_spark_endpoint_and_credentials(spark, monkeypatch):
    monkeypatch.setattr(whole_files, "S3FileSystem", dict)
    session = spark.newSession()
    # Dummy endpoints and credentials for this test.
    settings = {
        "endpoint": "a.example",
        "bucket.lake.endpoint": "b.example",
        "access.key": "id",
        "secret.key": "word",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    options, root = whole_files.make_filesystem_factory(
        session, "s3a://lake/my%20bronze"
    )()
    assert (
        options["endpoint_override"],
        options["access_key"],
        options["secret_key"],
    ) == ("b.example", "id", "word")
    assert root == "lake/my bronze"


def test_source_without_export_falls_back_to_cards(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        export_sources=sources(1, 2, 3, 4),
        export_files=make_download_rows({1: "id\n1\n"}),
        page_captures=[
            {"capture_id": n, "source_id": n, "captured_at": NOON, "current_url": "u"}
            for n in range(1, 5)
        ],
        page_blocks=[
            {"capture_id": n, "block_no": 5, "css_class": "card", "text": text}
            for n, text in {
                1: "Ana Lima",
                2: 'Sá, "Rui"\nganho\nR$ 9,50 ',
                3: "curto",
            }.items()
        ],
    )
    report_df = bronze_collect_with_fallback(spark, data_dir, str(tmp_path))
    assert sorted(report_df.select("source_id", "method", "n_rows").collect()) == [
        (1, "export", 1),
        (2, "cards", 1),
        (3, "cards", 0),
        (4, "failed", None),
    ]
    header = ",".join(CARD_COLUMNS)
    card = '1,"Sá, ""Rui""","sá,""rui""@email.com",Ganho,"R$ 9,50",Forms,2024-01-27,u'
    assert read_card_extracts(tmp_path) == [
        ("source_id=2", [header, card]),
        ("source_id=3", [header]),
    ]
    assert list(extracts(tmp_path)) == ["source_id=1"]

    bronze_collect_with_fallback(
        spark,
        write_tables(tmp_path / "other", export_sources=sources(4)),
        str(tmp_path),
    )
    assert read_card_extracts(tmp_path) == [
        ("source_id=2", [header, card]),
        ("source_id=3", [header]),
    ]
    bronze_collect_with_fallback(
        spark,
        write_tables(tmp_path / "failing", export_sources=sources(2)),
        str(tmp_path),
    )
    assert read_card_extracts(tmp_path) == [
        ("source_id=2", [header]),
        ("source_id=3", [header]),
    ]


def test_large_card_extract_has_one_header_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("funnelhouse.sources.csv_files._RECORDS_PER_FILE", 3)
    data_dir = write_tables(
        tmp_path / "raw",
        export_sources=sources(1),
        page_captures=[{"capture_id": 1, "source_id": 1, "captured_at": NOON}],
        page_blocks=[
            {"capture_id": 1, "block_no": n, "css_class": "card", "text": "Ana Lima"}
            for n in range(200)
        ],
    )
    bronze_collect_with_fallback(spark, data_dir, str(tmp_path))
    part_files = [lines for _, lines in read_card_extracts(tmp_path)]
    assert {lines[0] for lines in part_files} == {",".join(CARD_COLUMNS)}
    assert sorted(
        int(line.split(",")[0]) for lines in part_files for line in lines[1:]
    ) == list(range(1, 201))


def test_card_block_filter_ignores_null_and_duplicate_capture_ids(
    strained_spark, awkward_dir
):
    blocks_by_page = read_blocks_by_page(strained_spark, awkward_dir)
    all_blocks = select_card_blocks(blocks_by_page).collect()
    capture_ids = sorted({row.capture_id for row in all_blocks})[:-1]
    filtered_blocks = select_card_blocks(
        blocks_by_page,
        create_dataframe(strained_spark, capture_id=[None, *capture_ids, *capture_ids]),
    ).collect()
    assert filtered_blocks and sorted(filtered_blocks) == sorted(
        row for row in all_blocks if row.capture_id in capture_ids
    )


def test_keyword_search_is_limited_to_first_200_blocks(spark, tmp_path):
    blocks = [
        {
            "capture_id": 1,
            "block_no": 3 * n,
            "text": "novo cliente" if n >= 199 else None,
        }
        for n in range(1, 210)
    ]
    hits_df = keyword_blocks(spark, write_tables(tmp_path, page_blocks=blocks * 2))
    assert sorted(hits_df.select("block_no", "hit_no").collect()) == [
        (597, 1),
        (600, 2),
    ]


def test_bad_records_and_unreadable_files_are_quarantined(spark, tmp_path):
    files = make_download_rows({1: 'id\n1\n2,"x"\n', 2: "<html>", 3: None})
    csv_export_scan(
        spark, write_tables(tmp_path / "raw", export_files=files), str(tmp_path)
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [
        (1, 2, "bad_record", '2,"x"'),
        (2, None, "unreadable_file", "<html>"),
        (3, None, "unreadable_file", None),
    ]


def test_overwriting_source_partition_preserves_other_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        lead_export=make_export_rows({}, {}),
        closer_export=make_export_rows({}),
    )
    multi_source_union(spark, data_dir, str(tmp_path))
    overwrite_source_partition(
        union_exports(spark, data_dir, lambda df: df.limit(0)),
        "closer",
        f"{tmp_path}/all_exports",
    )
    assert spark.read.parquet(f"{tmp_path}/all_exports").groupBy(
        "source"
    ).count().collect() == [("leads", 2)]


def test_latest_token_rows_runs_custom_sql_and_preserves_temp_views(spark, tmp_path):
    spark = spark.newSession()
    spark.range(5).createTempView("access_tokens")
    data_dir = write_tables(
        tmp_path, access_tokens=[{"account_id": 1}, {"account_id": 2}]
    )
    assert latest_token_rows(
        spark, data_dir, "SELECT 1 FROM access_tokens LIMIT 1"
    ).collect() == [(1,)]
    count_query = "WITH logged AS (SELECT * FROM access_tokens) SELECT '{n}', count(*) FROM logged;"
    assert latest_token_rows(spark, data_dir, count_query).collect() == [("{n}", 2)]
    assert spark.table("access_tokens").count() == 5
