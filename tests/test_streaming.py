"""Test that streaming jobs produce the same tables regardless of arrival order, batching or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partialmethod

import pytest

from funnelhouse.jobs import JOBS, JOBS_BY_AREA
from funnelhouse.sources.batch_tables import AppendTable
from funnelhouse.streaming.contact_events import stream_submission_bursts
from funnelhouse.streaming.deal_events import (
    stream_stalled_deals,
    stream_status_changes,
)
from funnelhouse.streaming.ingest import stream_silver_ingest
from funnelhouse.streaming.totals import stream_daily_activity, stream_open_funnel
from tests.comparing import assert_same_table, expected_sql, run_sql
from tests.sample_tables import generate_edge_case_tables, write_rows


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    """Run each selected job on one file, then two, simulate a crash before its last commit, and resume on four."""
    tables = generate_edge_case_tables(seed=1)

    def run_with_restart(job, data_dir):
        def write_chunks(*chunk_ids):
            for table, rows in tables.items():
                for chunk_id in (
                    range(4)
                    if (job, table) == ("stream_fact_load", "lead_export")
                    else chunk_ids
                ):
                    write_rows(
                        data_dir / f"{table}.parquet" / f"{chunk_id}.parquet",
                        table,
                        rows[chunk_id::4],
                    )

        for chunk_id in (0, 1):
            write_chunks(chunk_id)
            JOBS[job](spark, str(data_dir), str(data_dir / "out"))
        commit_files = list(data_dir.glob("out/*/checkpoint/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        write_chunks(2, 3)
        return JOBS[job](
            spark, str(data_dir), str(data_dir / "out")
        ).toArrow(), run_sql(str(data_dir), expected_sql(job))

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        # Lower the fan-in so that every job resumes across a compaction.
        patch.setattr(
            AppendTable, "__init__", partialmethod(AppendTable.__init__, fan_in=2)
        )
        pool = ThreadPoolExecutor(5)
        yield {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp(job))
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job.__name__ for job in JOBS_BY_AREA["streaming"]])
def test_stream_resumes_without_data_loss_or_duplicates(resumed, job):
    assert_same_table(*resumed[job].result())


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one file per row, runs the job on all available input, and collects its output."""

    def write_and_run(job, table, *rows):
        table_dir = tmp_path / f"{table}.parquet"
        for row in rows:
            write_rows(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, [row]
            )
        return job(spark, str(tmp_path), str(tmp_path / "out")).collect()

    return write_and_run


def make_snapshot(day, status="Aberto", deal=1, **fields):
    timestamp = datetime(2024, 1, day)
    return {
        "snapshot_id": day,
        "id": deal,
        "exported_at": timestamp,
        "received_at": timestamp,
        "status": status,
    } | fields


def test_late_snapshot_replaces_status_change_event(feed):
    events = feed(
        stream_status_changes,
        "deal_snapshots",
        make_snapshot(1),
        make_snapshot(9, "Ganho"),
        make_snapshot(12),
    )
    assert sorted((event.snapshot_id, event.event) for event in events) == [
        (9, "won"),
        (12, "reopened"),
    ]
    events = feed(stream_status_changes, "deal_snapshots", make_snapshot(5, "Ganho"))
    assert sorted((event.snapshot_id, event.event) for event in events) == [
        (5, "won"),
        (12, "reopened"),
    ]


def test_other_deal_advances_event_time_and_late_snapshot_retracts_alert(feed):
    alerts = feed(
        stream_stalled_deals,
        "deal_snapshots",
        make_snapshot(1),
        make_snapshot(15, deal=2),
        make_snapshot(16, deal=2),
    )
    assert [
        (alert.snapshot_id, alert.alert_at.day, alert.resumed_at) for alert in alerts
    ] == [(1, 15, None)]
    assert feed(stream_stalled_deals, "deal_snapshots", make_snapshot(8)) == []


def test_late_submission_merges_two_sessions(feed):
    def make_submission(deal, time_of_day):
        return {
            "row_no": deal,
            "id": deal,
            "email": "a@x",
            "created_at": f"1/1/2024 {time_of_day}",
        }

    initial_submissions = [
        make_submission(5, "9:00"),
        make_submission(6, "10:00"),
        make_submission(7, "10:30:01"),
    ]
    assert feed(stream_submission_bursts, "lead_export", *initial_submissions) == []
    assert feed(
        stream_submission_bursts, "lead_export", make_submission(4, "9:30")
    ) == [("A@X", datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10), 3, 4)]


def test_funnel_total_preserves_precision_after_correcting_large_value(feed):
    snapshots = [
        make_snapshot(1, value="0.25"),
        make_snapshot(2, deal=2, value="9" * 18),
        make_snapshot(3, deal=2, value="9" * 40),
    ]
    (group,) = feed(stream_open_funnel, "deal_snapshots", *snapshots)
    assert (group.open_deals, group.open_value) == (2, 1e40)
    (group,) = feed(
        stream_open_funnel, "deal_snapshots", make_snapshot(4, deal=2, value="1")
    )
    assert (group.open_deals, group.open_value) == (2, 1.25)


def test_funnel_total_preserves_precision_after_correcting_two_large_values(feed):
    values = ["5", "1" + "0" * 40, "1" + "0" * 20]
    feed(
        stream_open_funnel,
        "deal_snapshots",
        *(make_snapshot(n, deal=n, value=value) for n, value in enumerate(values, 1)),
    )
    corrections = [
        make_snapshot(4, deal=2, value="1"),
        make_snapshot(5, deal=3, value="1"),
    ]
    assert [
        group.open_value
        for group in feed(stream_open_funnel, "deal_snapshots", *corrections)
    ] == [7]


def test_single_file_source_is_split_into_batches_and_can_be_replaced_by_file_or_directory(
    spark, tmp_path
):
    def ingest(data_dir, relative_path, days):
        write_rows(
            tmp_path / data_dir / relative_path,
            "deal_snapshots",
            [make_snapshot(day) for day in days],
        )
        silver_df = stream_silver_ingest(
            spark, str(tmp_path / data_dir), str(tmp_path / "out")
        )
        return sorted(row.snapshot_id for row in silver_df.collect())

    assert ingest("raw", "deal_snapshots.parquet", [1, 2, 3]) == [1, 2, 3]
    assert len(list(tmp_path.glob("out/*/silver_snapshots/batch=*"))) == 3
    assert ingest("raw", "deal_snapshots.parquet", [3, 4]) == [1, 2, 3, 4]
    assert ingest("grown", "deal_snapshots.parquet/a.parquet", [4, 5]) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_late_snapshots_are_written_to_side_output_once_with_all_columns(
    spark, feed, tmp_path
):
    late_row = make_snapshot(1, name="Ana", received_at=datetime(2024, 1, 2, 0, 0, 1))
    feed(
        stream_daily_activity,
        "deal_snapshots",
        late_row,
        make_snapshot(2, received_at=datetime(2024, 1, 3)),
        late_row,
    )
    side_output_df = spark.read.parquet(f"{tmp_path}/out/daily_activity/late_snapshots")
    assert side_output_df.select("snapshot_id", "name").collect() == [(1, "Ana")]
