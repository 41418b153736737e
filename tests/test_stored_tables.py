from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelhouse.plans.history import merges
from funnelhouse.plans.history.expected_sql import DEAL_UPSERT
from funnelhouse.sources.batch_tables import AppendTable, LowerBound, UpsertTable
from funnelhouse.sources.storage import materialize, scratch_scope, shared_folder
from funnelhouse.sources.tables import read_table
from tests.comparing import assert_same_table, run_sql
from tests.sample_tables import make_export_rows, create_dataframe, write_tables


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_retained_result_is_readable_after_scope_exits(spark):
    with scratch_scope() as retain:
        result_df = retain(materialize(spark.range(3)))
    assert result_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_upserts_deletes_and_replays_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"], compact_every=2
    )
    batches = [
        {1: 10, 2: 20, 3: 30},
        {1: None, 2: -1},
        {2: 22, 3: -1},
        {4: 40},
        {1: -1, 9: -1},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_dataframe(spark, key=list(batch), value=list(batch.values())),
                batch_id,
                delete_where="value < 0",
            )
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert dict(table.read().collect()) == expected
    assert all("batch=4" in path for path in table.read().inputFiles())


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key BIGINT")
    for batch_id in range(2):
        table.append(
            table.unseen(
                create_dataframe(spark, key=[0, batch_id, batch_id]), batch_id, ["key"]
            ),
            batch_id,
        )
    assert sorted(table.read().collect()) == [(0,), (1,)]
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(0,)]


def test_compaction_limits_directories_read_after_hundreds_of_batches(spark, tmp_path):
    def get_input_dirs(df):
        return {Path(file).parent.name for file in df.inputFiles()}

    table = AppendTable(spark, str(tmp_path), "key BIGINT")
    for batch_id in range(275):
        if batch_id % 16:
            # Only every 16th batch triggers compaction, so write the others without Spark for speed.
            (tmp_path / f"batch={batch_id}").mkdir()
            pq.write_table(
                pa.table({"key": [batch_id]}),
                tmp_path / f"batch={batch_id}" / "rows.parquet",
            )
            (tmp_path / f"batch={batch_id}" / "_SUCCESS").touch()
        else:
            table.append(create_dataframe(spark, key=[batch_id]), batch_id)
    assert sorted(table.read().collect()) == [(key,) for key in range(275)]
    assert get_input_dirs(table.read(before=275)) == {
        "0-255",
        "256-271",
        "batch=272",
        "batch=273",
        "batch=274",
    }
    assert get_input_dirs(table.read(273, LowerBound("key", 271))) == {
        "256-271",
        "batch=272",
    }
    assert table.unseen(
        create_dataframe(spark, key=[255, 274, 275]), 275, ["key"]
    ).collect() == [(275,)]
    assert (table.read(before=250).count(), table.greatest("key", before=272)) == (
        250,
        271,
    )


def test_deal_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    table = merges.current_deals_table(spark, str(tmp_path))
    first_df, second_df = merges.split_by_arrival_time(
        read_table(spark, awkward_dir, "deal_snapshots"), 2
    )
    for batch_df in (second_df, first_df, second_df):
        merges.merge_snapshots(table, batch_df)
    assert_same_table(table.read().toArrow(), run_sql(awkward_dir, DEAL_UPSERT))
    assert spark.read.parquet(f"{tmp_path}/current_deals/batch=2").isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.full_refresh_merge, "known_deals"),
        (merges.dim_customer_incremental, "dim_customer"),
    ],
)
def test_merging_the_same_input_again_writes_nothing(
    spark, awkward_dir, tmp_path, job, table
):
    for _ in range(2):
        job(spark, awkward_dir, str(tmp_path))
    assert not spark.read.parquet(f"{tmp_path}/{table}/batch=1").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/{table}/batch=2").isEmpty()


def test_missing_deals_are_soft_deleted_until_they_reappear(spark, tmp_path):
    table = merges.known_deals_table(spark, str(tmp_path))
    for batch_id, (ids, deleted_ids) in enumerate(
        [([1, 2], []), ([2], [1]), ([1], [2])]
    ):
        data_dir = write_tables(
            tmp_path / f"raw{batch_id}",
            lead_export=make_export_rows(*({"id": n} for n in ids)),
        )
        merges.merge_full_export(
            table,
            read_table(spark, data_dir, "lead_export"),
            batch_id,
            f"{tmp_path}/report",
        )
        assert dict(table.read().select("id", "is_deleted").collect()) == {
            n: n in deleted_ids for n in (1, 2)
        }


def test_customer_merge_preserves_surrogate_keys_and_ignores_stale_phones(
    spark, tmp_path
):
    def merge(*snapshots):
        rows = [
            {
                "snapshot_id": n,
                "id": 1,
                "exported_at": datetime(2024, 1, n),
                "name": name,
                "complete_phone": str(n),
            }
            for name, n in snapshots
        ]
        data_dir = write_tables(
            tmp_path / f"raw{table.next_batch_id()}", deal_snapshots=rows
        )
        merges.merge_customers(table, read_table(spark, data_dir, "deal_snapshots"))
        return sorted(
            table.read().select("pk_cliente", "nome", "fone_completo").collect()
        )

    table = merges.customer_table(spark, str(tmp_path))
    assert merge(("Rui", 5), ("Ana", 6)) == [(1, "RUI", "5"), (2, "ANA", "6")]
    assert merge(("Bia", 1), ("Rui", 2), ("Ana", 9)) == [
        (1, "RUI", "5"),
        (2, "ANA", "9"),
        (3, "BIA", "1"),
    ]
