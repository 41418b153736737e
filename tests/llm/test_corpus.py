"""Test corpus queries against their reference SQL, and the document-to-sequence pipeline end to end."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from funnelhouse.llm import expected_sql, queries
from funnelhouse.llm.shipping import BATCH_BYTES_SETTING
from funnelhouse.llm.tables import read_documents, read_labels, select_texts
from tests.comparing import assert_same_table
from tests.llm.corpora import documents, edge_case_rows, collect_sorted, split_words


def n_words(docs) -> int:
    return sum(len(split_words(row.text)) for row in docs.collect())


def run_sql(table: pa.Table, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        return pa.table(connection.register("documents", table).sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, expected_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, expected_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_passage_removal, expected_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["exact", "near", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_table(
        query(spark, sample_dir).toArrow(),
        run_sql(read_documents(spark, sample_dir).toArrow(), sql),
    )


@pytest.mark.parametrize(("setting", "most_rows"), [(None, 40), (200_000, 3)])
def test_arrow_batch_size_is_bounded(spark, setting, most_rows):
    session = spark.newSession()
    if setting:
        session.conf.set(BATCH_BYTES_SETTING, setting)
    texts = select_texts(
        session.range(0, 200, 1, 1).selectExpr(
            "id AS doc_id", "rpad(string(id), 100000) AS text"
        )
    )
    map_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n BIGINT",
    )
    udf_sizes = texts.select(
        arrow_udf(lambda column: pa.array([len(column)] * len(column)), "bigint")(
            "text"
        )
    )
    assert 1 < max(map_sizes.union(udf_sizes).collect())[0] <= most_rows


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    docs = read_documents(spark, sample_dir)
    tables = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == tables["input"].dtypes
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    ids = {
        name: Counter(row.doc_id for row in table.select("doc_id").collect())
        for name, table in tables.items()
    }

    labels = read_labels(spark, sample_dir).collect()
    assert sum(
        (label.doc_id in ids["toxicity"]) == (label.toxic == 0) for label in labels
    ) > 0.97 * len(labels)
    groups = run_sql(tables["toxicity"].toArrow(), expected_sql.EXACT_DUPLICATE_GROUPS)
    assert ids["exact_dedup"] == Counter(set(groups["keep_id"].to_pylist()))
    components = run_sql(
        tables["exact_dedup"].toArrow(), expected_sql.NEAR_DUPLICATE_COMPONENTS
    )
    assert (
        ids["near_dedup"]
        == Counter(set(components["component_id"].to_pylist()))
        != ids["exact_dedup"]
    )
    assert n_words(tables["mixing"]) == pytest.approx(
        1.5 * n_words(tables["near_dedup"]), rel=1e-3
    )
    assert max(ids["mixing"].values()) == 2
    assert (
        Counter(row.doc_id for row in docs.filter("piece = 0").collect())
        == ids["mixing"]
    )
    assert collect_sorted(corpus_pipeline.run(spark, sample_dir)) == collect_sorted(
        docs
    )


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    conflicting_columns = (
        "score",
        "predicted",
        "row",
        "digest",
        "node",
        "size",
        "copies",
        "document",
        "length",
        "a.b",
    )
    docs = documents(spark, edge_case_rows(), *conflicting_columns).selectExpr(
        "*", "string(NULL) AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.sql("SELECT -1L AS doc_id, int(NULL) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    id_counts = Counter(row.doc_id for row in packed.collect())
    # Document -2 (empty text) is a duplicate of -1 (null text), and -7 appears twice in the input.
    assert id_counts.keys() == {doc_id for doc_id, _ in edge_case_rows()} - {-2}
    assert id_counts[-7] <= 2 and id_counts[-1] == id_counts[-3] == 1


def test_pipeline_resumes_from_last_persisted_stage(spark, tmp_path, capsys):
    out_dir = f"{tmp_path}/out"
    missing_dir = f"{tmp_path}/absent"
    with pytest.raises(FileNotFoundError, match="near_dedup"):
        corpus_pipeline.run(spark, missing_dir, out_dir, first_stage="mixing")

    deduplicated = documents(spark, [(n, f"text {n}") for n in range(10)]).selectExpr(
        "*", "'web' AS source"
    )
    deduplicated.write.parquet(f"{out_dir}/near_dedup")
    corpus_pipeline.main(
        ["--data", missing_dir, "--out", out_dir, "--first-stage", "mixing"]
    )
    assert capsys.readouterr().out.split() == [
        "mixing",
        "15",
        "rows",
        "packing",
        "15",
        "rows",
    ]
    packed = collect_sorted(spark.read.parquet(f"{out_dir}/packing"))
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, missing_dir, out_dir, first_stage="packing")
        )
        == packed
    )


def test_empty_corpus_returns_no_sequences(spark, sample_dir, tmp_path):
    read_documents(spark, sample_dir).filter("false").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_labels(spark, sample_dir).filter("false").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
