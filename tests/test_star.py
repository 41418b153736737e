from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from funnelhouse.jobs import JOBS
from funnelhouse.operators.columns import MissingColumnsError
from funnelhouse.plans.gold.dimensions import (
    CUSTOMER,
    ORIGIN,
    SELLER,
    STAGE,
    classic_dimension,
    conformed_dimension,
)
from funnelhouse.plans.gold.runs import (
    LayerFailedError,
    LayerPaths,
    audit_outputs,
    etl_all_sources_run,
    run_layers,
)
from funnelhouse.plans.gold.star import publish_conformed_star, publish_star
from funnelhouse.plans.quality.raw_tables import lead_validation
from funnelhouse.plans.silver.exports import (
    closer_to_silver,
    silver_closer,
    silver_leads,
    typed_export,
)
from funnelhouse.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.sample_tables import make_export_rows, create_dataframe, write_tables


@pytest.fixture(scope="module")
def silver(spark):
    """Return six synthetic leads whose expected star schema outputs were computed by hand."""
    return create_dataframe(
        spark,
        row_no=[1, 2, 3, 4, 5, 6],
        nome=["Ana", " ana ", "Ana", "nan", "Caio", "None"],
        email=["ana@x", "ANA@x", "ana@x", "bia@x", "caio@x", "nan"],
        ddi=[55, 55, 55, 55, None, None],
        fone=[1] * 6,
        fone_completo=[551] * 6,
        usuario_email=["v1@x", "v1@x", "nan", "nan", "v1@x", "v2@x"],
        usuario_nome=["Vera", "Vera", "nan", "Vera", "Vera", "Rui"],
        usuario_fone=["10", "10", "nan", "10", "11", "12"],
        usuario_link=["u/1", "u/1", "nan", "u/1", "u/1", "u/2"],
        de_origem=["Forms", "Forms", "nan", "Forms", "Insta", "Insta"],
        estagio=["Novo", "novo", "Novo", "nan", "Ganho", "Ganho"],
    )


def get_dimension_members(star, dimension, n_columns):
    return [
        tuple(row[:n_columns]) for row in sorted(star.dimensions[dimension].collect())
    ]


@pytest.mark.parametrize(
    "many_sellers", [1_000, 0], ids=["joined in turn", "keys first"]
)
def test_classic_star_produces_duplicate_and_unmatched_facts(
    silver, tmp_path, caplog, monkeypatch, many_sellers
):
    monkeypatch.setattr("funnelhouse.plans.gold.star.MANY_SELLERS", many_sellers)
    star = publish_star(silver, str(tmp_path))
    assert get_dimension_members(star, CUSTOMER, 4) == [
        (1, "ANA", "ANA@X", "55"),
        (2, "ANA", "ANA@X", "55"),
        (3, None, "BIA@X", "55"),
        (4, "CAIO", "CAIO@X", "DESCONHECIDO_DDI"),
        (5, None, None, "DESCONHECIDO_DDI"),
    ]
    assert get_dimension_members(star, SELLER, 2) == [
        (1, "V1@X"),
        (2, None),
        (3, "V1@X"),
        (4, "V2@X"),
        (5, "DESCONHECIDO_USUARIO_EMAIL"),
    ]
    assert get_dimension_members(star, ORIGIN, 2) == [
        (1, "FORMS"),
        (2, None),
        (3, "INSTA"),
    ]
    assert get_dimension_members(star, STAGE, 2) == [
        (1, "NOVO"),
        (2, "NOVO"),
        (3, None),
        (4, "GANHO"),
    ]
    assert dict(star.fact.groupBy("row_no").count().collect()) == {
        1: 8,
        2: 8,
        3: 4,
        4: 1,
        5: 2,
        6: 1,
    }
    assert star.unmatched == {"customer": 2, "seller": 1, "origin": 4, "stage": 1}
    assert "4 fact rows have no origin" in caplog.text


def test_conformed_star_has_one_fact_row_per_lead(silver, tmp_path):
    star = publish_conformed_star(silver.repartition(5), str(tmp_path))
    assert sorted(star.fact.collect()) == [
        (1, 1, 1, 1, 1),
        (2, 1, 1, 1, 1),
        (3, 1, 2, 2, 1),
        (4, 2, 3, 1, 2),
        (5, 3, 1, 3, 3),
        (6, 4, 4, 3, 3),
    ]


def test_star_with_skewed_keys_scans_silver_at_most_five_times(
    strained_spark, silver, tmp_path
):
    leads = [(row_no, *lead[1:]) for row_no, lead in enumerate(silver.collect() * 10)]
    rows_read = strained_spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    instrumented_df = strained_spark.createDataFrame(leads, silver.schema).filter(
        count_row.asNondeterministic()()
    )
    star = publish_star(instrumented_df, str(tmp_path))
    assert (star.silver_rows, star.fact_rows) == (60, 240)
    assert rows_read.value <= 5 * len(leads)


@pytest.mark.parametrize("build", [classic_dimension, conformed_dimension])
@pytest.mark.parametrize("copies", [0, 2])
def test_star_dimensions_match_standalone_builds(
    strained_spark, silver, tmp_path, build, copies
):
    null_row = dict.fromkeys(silver.columns)
    leads = [lead.asDict() for lead in silver.collect()] + [null_row | {"row_no": 0}]
    leads += [
        null_row
        | {"row_no": -n, "usuario_nome": " " * n, "de_origem": "", "estagio": "Novo"}
        for n in range(1, 40)
    ]
    leads_df = strained_spark.createDataFrame(leads * copies, silver.schema)
    star = publish_star(leads_df, str(tmp_path), build)
    assert star.silver_rows == len(leads) * copies
    for dimension, dimension_df in star.dimensions.items():
        assert_same_rows(dimension_df.collect(), build(leads_df, dimension).collect())


def test_missing_columns_fail_before_anything_is_written(silver, tmp_path):
    with pytest.raises(MissingColumnsError, match="email, estagio"):
        publish_star(silver.drop("email", "estagio"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_pipeline_stops_at_failed_layer_and_recovers_on_rerun(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        lead_export=make_export_rows({"deal_notes": "a\nb"}, {"name": "Ana"}),
    )
    export_df = read_table(spark, data_dir, "lead_export")
    layer_paths = LayerPaths.under(str(tmp_path))
    with pytest.raises(LayerFailedError) as exc_info:
        run_layers(export_df.drop("stage"), layer_paths)
    assert exc_info.value.layer == "gold"

    # Simulate corrupt outputs: one partial write, and one marked complete but unreadable.
    for relative_path in (
        "fact_leads/part-0.parquet",
        "dim_stage/part-0.parquet",
        "dim_stage/_SUCCESS",
    ):
        path = tmp_path / "gold" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("cut off")
    present_df = (
        audit_outputs(spark, layer_paths).filter("present").select("layer", "n_rows")
    )
    assert sorted(present_df.collect()) == [("bronze", 2), ("silver", 2)]

    assert {
        row.output_name: row.n_rows
        for row in run_layers(export_df, layer_paths).collect()
    } == {
        "lead_export": 2,
        "silver_leads": 2,
        "dim_customer": 2,
        "dim_seller": 1,
        "dim_origin": 1,
        "dim_stage": 1,
        "fact_leads": 2,
    }


def test_pipeline_audit_skips_silver_and_counts_gold_in_one_query(
    spark, tmp_path, monkeypatch
):
    tables_read = []
    read_parquet = DataFrameReader.parquet

    def record_and_read(reader, path):
        tables_read.append(path.rpartition("/")[2])
        return read_parquet(reader, path)

    def run_instrumented_audit(*args, **kwargs):
        monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "audit")
        try:
            return audit_outputs(*args, **kwargs)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(
        "funnelhouse.plans.gold.runs.audit_outputs", run_instrumented_audit
    )
    data_dir = write_tables(
        tmp_path / "raw", lead_export=make_export_rows({"name": "Ana"})
    )
    run_layers(
        read_table(spark, data_dir, "lead_export"), LayerPaths.under(str(tmp_path))
    )
    assert sorted(tables_read) == [
        "dim_customer",
        "dim_origin",
        "dim_seller",
        "dim_stage",
        "fact_leads",
    ]
    # Allow one schema inference job per table, plus two jobs for the combined row count.
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("audit"))
        <= len(tables_read) + 2
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_audit_counts_blank_and_duplicate_leads_despite_corrupt_table(
    spark, tmp_path, copies
):
    key_fields = dict.fromkeys(["name", "email", "origin", "stage"], "x")
    data_dir = write_tables(
        tmp_path / "raw", lead_export=make_export_rows(key_fields, {}) * copies
    )
    layer_paths = LayerPaths.under(str(tmp_path))
    audit_df = run_layers(read_table(spark, data_dir, "lead_export"), layer_paths)
    baseline = {row.output_name: row[2:] for row in audit_df.collect()}
    assert (
        baseline["lead_export"] == baseline["silver_leads"] == (True, 2 * copies, None)
    )
    assert baseline["fact_leads"] == (True, 2 * copies, copies)

    # Add a deliberately corrupt part file. It sorts last, so schema inference still succeeds.
    (tmp_path / "gold" / "dim_stage" / "part-99999.parquet").write_text("cut off")
    after_corruption = {
        row.output_name: row[2:] for row in audit_outputs(spark, layer_paths).collect()
    }
    assert after_corruption == baseline | {"dim_stage": (False, None, None)}


def test_silver_writes_one_partition_per_source_for_300_sources(spark, tmp_path):
    file_record = {
        "file_name": "a.csv",
        "modified_at": datetime(2024, 1, 1),
        "content": "id\n1",
    }
    data_dir = write_tables(
        tmp_path / "raw",
        export_sources=[{"source_id": n, "layout": "leads"} for n in range(300)],
        export_files=[file_record | {"file_id": n, "source_id": n} for n in range(300)],
    )
    assert etl_all_sources_run(spark, data_dir, str(tmp_path)).count() == 300
    assert len(list(tmp_path.glob("silver/leads/source_id=*"))) == 300


@pytest.mark.parametrize("kind", ["", "_conformed"])
def test_dimension_requires_only_its_own_columns(spark, tmp_path, kind):
    pq.write_table(
        pa.table({"row_no": [1], "origin": ["Site"], "name": ["Ana"]}),
        tmp_path / "lead_export.parquet",
    )
    for dimension, column in {
        "customer": "email",
        "seller": "user_name",
        "stage": "stage",
    }.items():
        with pytest.raises(MissingColumnsError, match=column):
            JOBS[f"dim_{dimension}{kind}"](spark, str(tmp_path), f"{tmp_path}/gold")
    assert not (tmp_path / "gold").exists()
    assert JOBS[f"dim_origin{kind}"](spark, str(tmp_path)).collect() == [(1, "SITE")]


def test_silver_uses_column_names_from_each_source_layout(spark, awkward_dir, tmp_path):
    fact_df = etl_all_sources_run(spark, awkward_dir, str(tmp_path))
    leads_df, closer_df = (
        spark.read.parquet(f"{tmp_path}/silver/{layout}")
        for layout in ("leads", "closer")
    )
    assert {"source_id", "de_origem"} <= set(leads_df.columns)
    assert {"source_id", "cidade", "campanha_id"} <= set(closer_df.columns)
    assert leads_df.count() + closer_df.count() == fact_df.count()
    outcomes_df = (
        spark.read.parquet(f"{tmp_path}/bronze/source_report")
        .select("outcome")
        .distinct()
    )
    assert {row.outcome for row in outcomes_df.collect()} == {
        "stored",
        "unreadable",
        "no_file",
    }


def test_silver_tolerates_missing_columns_and_keeps_unmapped_ones(spark, tmp_path):
    export = pa.table(
        {
            "row_no": [1],
            "id": [7],
            "ddi": ["+55"],
            "novo.campo": [" a\nb "],
            "stage": ["N/A"],
        }
    )
    pq.write_table(export, tmp_path / "lead_export.parquet")
    (row,) = silver_leads(spark, str(tmp_path)).collect()
    assert row.asDict() == {
        "row_no": 1,
        "id": 7,
        "ddi": 55,
        "novo.campo": "a b",
        "estagio": "nan",
    }


def test_silver_reads_raw_crm_csv_exports(spark, tmp_path):
    content = '\ufeff"id",userId,userid\r\n7,,"a\r\n""b"""\r\n\r\n8,c\r\n'
    (tmp_path / "closer_export.csv").write_bytes(content.encode())
    silver_df = silver_closer(spark, str(tmp_path)).select("row_no", "id", "userid")
    assert sorted(silver_df.collect()) == [(1, 7, 'a\r\n"b"'), (2, 8, "c")]

    (tmp_path / "lead_export.csv").mkdir()
    for file_name, ids in {
        "b (1).csv": [3, 4, 5],
        "a.csv": [1, 2],
        "c.csv": [6],
    }.items():
        (tmp_path / "lead_export.csv" / file_name).write_text(
            "id,name\n" + "".join(f"{n},x\n" for n in ids)
        )
    assert [
        row.id for row in silver_leads(spark, str(tmp_path)).orderBy("row_no").collect()
    ] == [1, 2, 3, 4, 5, 6]


def test_closer_silver_coalesces_ids_and_adds_only_missing_columns(spark):
    silver_df = closer_to_silver(
        create_dataframe(
            spark, userid_alt=["a", "NULL"], userid=["b", " c"], documento=["1", ""]
        )
    )
    assert silver_df.columns.count("documento") == 1
    assert silver_df.select("userid", "documento", "aplicativo").collect() == [
        ("a", "1", None),
        (" c", None, None),
    ]


def test_type_inference_casts_column_only_if_all_values_parse(spark, tmp_path):
    rows = make_export_rows(
        {"ddi": " 55", "value": "1", "valid_phone": "TRUE", "phone": "011"},
        {"ddi": "NA", "value": "2.5", "valid_phone": " false", "phone": "x"},
    )
    typed_df = typed_export(spark, write_tables(tmp_path, closer_export=rows)).orderBy(
        "row_no"
    )
    assert typed_df.select(
        "ddi", "value", "valid_phone", "phone", "city"
    ).collect() == [
        (55, 1.0, True, "011", None),
        (None, 2.5, False, "x", None),
    ]


def test_phones_and_long_ids_remain_strings(spark, tmp_path):
    fields = {
        "ddi": "+55",
        "phone": "011987654321",
        "userid": "1" * 23,
        "value": "0.1234567890123456789",
    }
    typed_df = typed_export(
        spark,
        write_tables(
            tmp_path, closer_export=make_export_rows(fields | {"user_id": "9" * 18})
        ),
    )
    assert typed_df.select(*fields, "user_id").collect() == [
        (*fields.values(), 10**18 - 1)
    ]


def test_validation_passes_or_quarantines_each_row_exactly_once(
    spark, sample_dir, tmp_path
):
    invalid_row_nos = {
        row.row_no
        for row in lead_validation(spark, sample_dir, str(tmp_path)).collect()
    }
    verdicts = (
        spark.read.parquet(f"{tmp_path}/validated_leads")
        .select("row_no", "verdict")
        .collect()
    )
    input_rows = read_table(spark, sample_dir, "lead_export").select("row_no").collect()
    assert sorted(verdicts) == sorted(
        (n, "quarantined" if n in invalid_row_nos else "passed") for (n,) in input_rows
    )
