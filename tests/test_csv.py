import csv
import io
import os
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from funnelhouse.functions.csv_text import record_from_field
from funnelhouse.functions.text import NULL_MARKERS
from funnelhouse.plans.bronze.exports import csv_export_write
from funnelhouse.sources.csv_files import read_csv, replace_csv_partitions, write_csv
from funnelhouse.sources.downloads import (
    current_file_ids,
    read_download_folder,
    read_records,
    readable_files,
    with_header,
    with_record_counts,
)
from tests.sample_tables import create_dataframe


def generate_malformed_fields(count):
    """Generate synthetic, deliberately malformed CSV field values."""
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🙂",
        "\ufeff",
        "\u2028",
        "\x00",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(count)]


def parse_csv_rows(spark, content, columns):
    files_df = readable_files(
        create_dataframe(spark, file_name=["x.csv"], content=[content])
    )
    return [
        tuple(row)
        for row in read_records(files_df, columns, keep=[]).drop("bad_record").collect()
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_records_parses_python_csv_writer_output(spark, line_end):
    fields = generate_malformed_fields(1500)
    records = list(zip(fields[0::3], fields[1::3], fields[2::3], strict=True))
    output = io.StringIO()
    csv.writer(output, lineterminator=line_end).writerows([("a", "id", "b"), *records])
    assert parse_csv_rows(spark, "\ufeff" + output.getvalue(), ["a", "id", "b"]) == [
        (
            record_no,
            False,
            *(None if field in NULL_MARKERS else field for field in record),
        )
        for record_no, record in enumerate(records, 1)
    ]


def test_read_records_handles_short_long_and_unterminated_records(spark):
    assert parse_csv_rows(
        spark,
        'id,a,a\n\n1\n2,x,y,z\n3,5" disk,y\n4,"open ""\n5,x',
        ["id", "a", "absent"],
    ) == [
        (1, False, "1", None, None),
        (2, True, None, None, None),
        (3, False, "3", '5" disk', None),
        (4, True, None, None, None),
    ]


def test_record_from_field_stops_skipping_at_last_or_unterminated_field(spark):
    expected = {
        "a,b,c,d": "c,d",
        "a,b": "b",
        ",,": "",
        '"a,""b",5" c,d': "d",
        'a,"b,c,d': '"b,c,d',
        None: None,
    }
    expected['"' + 'a"",' * 250_000 + '",b,c'] = "c"
    actual_df = create_dataframe(spark, record=list(expected)).selectExpr(
        "record", record_from_field("record", "3")
    )
    assert dict(actual_df.collect()) == expected


def test_record_counts_match_full_parse(spark):
    # Synthetic, deliberately malformed downloads.
    rng = random.Random(0)
    bodies = [
        "".join(rng.choices('a,,""\r\n', k=rng.randrange(25))) for _ in range(500)
    ]
    contents = [
        None,
        "",
        "<html>",
        *(header + body for header in ("id\n", '"a,\n",id,\r\n') for body in bodies),
    ]
    files_df = create_dataframe(
        spark,
        no=range(len(contents)),
        file_name=["x.csv"] * len(contents),
        content=contents,
    )
    parsed_counts = Counter(
        map(
            tuple,
            read_records(readable_files(files_df), ["id"], ["no"])
            .select("no", "is_bad")
            .collect(),
        )
    )
    actual = sorted(
        with_record_counts(with_header(files_df))
        .select("no", "n_records", "n_bad")
        .collect()
    )
    assert actual[:3] == [(i, None, None) for i in range(3)]
    assert actual[3:] == [
        (i, parsed_counts[i, False], parsed_counts[i, True])
        for i in range(3, len(contents))
    ]


def test_megabyte_field_does_not_overflow_stack(spark):
    note = 'a"\n,' * 250_000
    assert parse_csv_rows(
        spark, 'id,note\n1,"' + note.replace('"', '""') + '"', ["note"]
    ) == [(1, False, note)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    fields = [None, "", "nan", *generate_malformed_fields(1500)]
    df = create_dataframe(
        spark, row_no=range(len(fields)), first=fields, last=fields[::-1]
    )
    write_csv(df, str(tmp_path))
    assert sorted(read_csv(spark, str(tmp_path), df.schema).collect()) == df.collect()


def read_partition_files(path):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in path.glob("*/*.csv")
    )


def test_single_column_null_row_writes_no_line(spark, tmp_path):
    replace_csv_partitions(
        create_dataframe(spark, key=[1, 1], text=[None, "a"]),
        create_dataframe(spark, key=[1]),
        "1",
        str(tmp_path),
    )
    assert read_partition_files(tmp_path) == [("key=1", b"text\na\n")]


def test_small_partitions_written_by_tasks_match_spark_writer(
    spark, tmp_path, monkeypatch
):
    fields = [None, "", "nan", *generate_malformed_fields(297)]
    df = create_dataframe(
        spark,
        key=[1, -2, None] * 100,
        no=range(300, 0, -1),
        first=fields,
        **{"a,b": fields[::-1]},
    )
    df = df.union(df)
    keys_df = create_dataframe(spark, key=[1, 3, 3])
    replace_csv_partitions(df, keys_df, "no", str(tmp_path / "by tasks"))
    monkeypatch.setattr("funnelhouse.sources.csv_files.TASK_SCHEMES", ())
    replace_csv_partitions(df, keys_df, "no", str(tmp_path / "by spark"))
    assert read_partition_files(tmp_path / "by tasks") == read_partition_files(
        tmp_path / "by spark"
    )
    assert sorted(file.parent.name for file in tmp_path.glob("*/*/rows.csv")) == [
        "key=-2",
        "key=1",
        "key=3",
    ]


def test_overwrite_leaves_no_stale_rows_as_partition_size_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("funnelhouse.sources.csv_files._RECORDS_PER_FILE", 3)
    for n_rows in (2, 0, 1, 8, 2):
        df = spark.range(n_rows).selectExpr("7L AS key", "id")
        replace_csv_partitions(
            df, create_dataframe(spark, key=[7]), "id", str(tmp_path)
        )
        assert sorted(read_csv(spark, f"{tmp_path}/key=7", "id BIGINT").collect()) == [
            (n,) for n in range(n_rows)
        ]


def test_read_csv_fails_on_header_mismatch(spark, tmp_path):
    write_csv(create_dataframe(spark, a=["1"], b=["2"]), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), "b STRING, a STRING").collect()


def test_export_files_match_returned_records(spark, awkward_dir, tmp_path):
    records = [
        row.csv_record
        for row in csv_export_write(spark, awkward_dir, str(tmp_path)).collect()
    ]
    bodies = [
        path.read_bytes().decode().partition("\n")[2]
        for path in tmp_path.glob("lead_export/*.csv")
    ]
    assert sum(map(len, bodies)) == sum(len(record) + 1 for record in records)
    assert all(f"{record}\n" in "".join(bodies) for record in records)


def test_current_file_ids_selects_latest_csv(spark, tmp_path):
    for name, modified_at in {
        "old.csv": 100,
        "new (1).csv": 200,
        "newer.csv.tmp": 300,
    }.items():
        path = tmp_path / "source_id=7" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"id\n{modified_at}\n")
        os.utime(path, (modified_at, modified_at))
    files_df = read_download_folder(spark, str(tmp_path))
    current_df = files_df.join(
        current_file_ids(files_df), ["source_id", "file_id"]
    ).select("source_id", "content")
    assert current_df.collect() == [(7, "id\n200\n")]
