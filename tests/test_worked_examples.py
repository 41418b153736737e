"""Test each job on a small synthetic dataset against hand-computed results, covering ties, nulls and boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from funnelhouse.jobs import JOBS
from funnelhouse.layouts import LEADS
from tests.comparing import as_tuples, assert_same_rows
from tests.sample_tables import make_export_rows, write_tables

NO_ORIGIN = "DESCONHECIDO_DE_ORIGEM"
NO_STAGE = "DESCONHECIDO_ESTAGIO"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def leads(columns: str, *values: tuple) -> dict:
    return {"lead_export": make_export_rows(*rows(columns, *values))}


def make_closer_tables(columns: str, *values: tuple) -> dict:
    return {"closer_export": make_export_rows(*rows(columns, *values))}


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def snapshots(columns: str, *values: tuple) -> dict:
    """Build deal snapshots with IDs from 1 and duplicate the first row. `received_at` defaults to `exported_at`."""
    snapshot_rows = [
        {"snapshot_id": snapshot_id, "received_at": row["exported_at"]} | row
        for snapshot_id, row in enumerate(rows(f"id exported_at {columns}", *values), 1)
    ]
    return {"deal_snapshots": snapshot_rows + snapshot_rows[:1]}


def files(*values: tuple) -> dict:
    file_rows = rows("source_id modified_at file_name content", *values)
    return {
        "export_files": [
            {"file_id": file_id} | row for file_id, row in enumerate(file_rows, 1)
        ]
    }


# Rows 1 and 2 have the same customer and origin with different casing; row 3 has no name, phone or seller.
SPLIT_MEMBERS = leads(
    "name email ddi phone complete_phone user_email user_name origin stage value",
    ("Ana", "a@x", "55", "1", "551", "v@x", "Vera", "Site", "Novo", "10"),
    ("ana", "a@x", "55", "1", "551", "v@x", "Vera", "site", "Novo", None),
    (None, "b@x", "55", None, "552", None, "nan", "Loja", "Novo", "7"),
)

EXAMPLES = {
    "funnel_summary": Example(
        leads(
            "id name origin stage status value",
            (1, "Ana", "a", "x", "Perdido", "99"),
            (1, "Ana", "a", "x", "Ganho", "10"),
            (2, "ana", "A", "y", "Aberto", "5"),
            (3, "Rui", "a", "x", "perdido", "7"),
            (4, "Rui", "a", "x", "Pausado", "1"),
        ),
        "*",
        [
            (origin, *row)
            for origin in ("A", "all")
            for row in [
                ("X", 3, 0, 1, 1, 2, 10.0, 0.5),
                ("Y", 1, 1, 0, 0, 1, 0.0, None),
                ("all", 4, 1, 1, 1, 2, 10.0, 0.5),
            ]
        ],
    ),
    "loss_reasons": Example(
        leads(
            "status lost_status value",
            *[
                ("Perdido", reason, value)
                for reason, value in [("z", "1"), ("Z", "2"), ("e", "4"), (None, "8")]
            ],
            ("Perdido", "a", None),
            ("Ganho", "a", "9"),
        ),
        "reason_rank reason n_lost lost_value share",
        [
            (1, "Z", 2, 3.0, 0.4),
            (2, "A", 1, 0.0, 0.2),
            (3, "DESCONHECIDO_STATUS_PERDA", 1, 8.0, 0.2),
        ],
    ),
    "tag_performance": Example(
        leads(
            "tags status value",
            ("a, A,,b", "Ganho", "6"),
            ("b", "Perdido", "1"),
            ("c", "Aberto", "1"),
            (None, "Perdido", "1"),
            (",", "Perdido", "1"),
        ),
        "*",
        [
            ("A", 1, 1, 1, 6.0, 1.0, 4.0),
            ("B", 2, 2, 1, 6.0, 0.5, 2.0),
            ("C", 1, 0, 0, 0.0, None, None),
        ],
    ),
    "form_answer_conversion": Example(
        leads(
            "area_de_atuacao status value",
            ("ti", "Ganho", "8"),
            (" TI", "Ganho", None),
            ("Ti", "Perdido", "2"),
            (" ", "Aberto", "1"),
        ),
        "answer n_deals n_closed n_won share win_rate mean_won_value",
        [("TI", 3, 3, 2, 0.75, 2 / 3, 8.0), ("unanswered", 1, 0, 0, 0.25, None, None)],
        where="question = 'area_de_atuacao'",
    ),
    "cohort_conversion": Example(
        leads(
            "created_at status won_at",
            *[
                ("1/1/2024 23:59", "Ganho", day)
                for day in ("8/1/2024", "9/1/2024", "31/3/2024", "1/4/2024")
            ],
            ("2/1/2024", "Ganho", "1/1/2024"),
            ("2/1/2024", "Ganho", None),
            ("31/1/2024", "Aberto", "31/1/2024"),
            ("31/1/2024", None, None),
            ("2024-01-05", "Ganho", "5/1/2024"),
        ),
        "*",
        [(date(2024, 1, 1), NO_ORIGIN, 8, 6, 1, 2, 3, 0.25)],
    ),
    "sales_cycle": Example(
        leads(
            "created_at status won_at lost_at",
            *[("10/1/2024", "Ganho", f"{day}/1/2024", None) for day in (9, 10, 12, 20)],
            ("10/1/2024", "Perdido", "11/1/2024", None),
        ),
        "status n_deals n_unusable mean_days median_days p90_days",
        [("GANHO", 3, 1, 4.0, 2.0, 8.4), ("PERDIDO", 0, 1, None, None, None)],
    ),
    "daily_open_deals": Example(
        leads(
            "created_at status won_at",
            ("1/1/2024", "Aberto", "2/1/2024"),
            ("2/1/2024", "Ganho", "8/1/2024"),
            ("2/1/2024", "Ganho", "2/1/2024"),
            ("3/1/2024", "Ganho", "2/1/2024"),
        ),
        "day n_opened n_closed backlog opened_7d",
        [
            (date(2024, 1, 1), 1, 0, 1, 1),
            (date(2024, 1, 2), 2, 1, 2, 3),
            *[(date(2024, 1, day), 0, 0, 2, 3) for day in range(3, 8)],
            (date(2024, 1, 8), 0, 1, 1, 2),
        ],
    ),
    "time_to_close_curve": Example(
        leads(
            "created_at status won_at lost_at",
            ("1/1/2024", "Ganho", "3/1/2024", None),
            ("1/1/2024", "Perdido", None, "6/1/2024"),
            ("8/1/2024", "Aberto", None, None),
            ("9/1/2024", "Aberto", None, None),
            ("10/1/2024", "Pausado", None, None),
        ),
        "days at_risk n_won n_lost still_open",
        [(2, 3, 1, 0, 2 / 3), (5, 1, 0, 1, 0.0)],
    ),
    "seller_monthly_ranking": Example(
        leads(
            "user_name status won_at value",
            ("a", "Ganho", "31/12/2023", "1"),
            ("a", "Ganho", "1/1/2024", "2"),
            ("b", "Ganho", "1/1/2024", "2.001"),
            ("c", "Ganho", "1/1/2024", None),
            ("a", "Ganho", "1/3/2024", "4"),
        ),
        "month seller_name won_value value_rank previous_value year_to_date",
        [
            (date(2023, 12, 1), "A", 1.0, 1, 0.0, 1.0),
            (date(2024, 1, 1), "A", 2.0, 1, 1.0, 2.0),
            (date(2024, 1, 1), "B", 2.001, 1, 0.0, 2.001),
            (date(2024, 1, 1), "C", 0.0, 3, 0.0, 0.0),
            (date(2024, 3, 1), "A", 4.0, 1, 0.0, 6.0),
        ],
    ),
    "customer_lifetime_value": Example(
        leads(
            "name status value created_at",
            ("a", "Ganho", "1", "5/1/2024"),
            ("b", "Ganho", "3", None),
            ("c", "Aberto", "9", None),
        )
        | make_closer_tables(
            "name status value created_at", ("A", "Ganho", "2", "2/1/2024")
        ),
        "nome n_lead_deals n_closer_deals n_won won_value first_date last_date value_rank",
        [
            ("A", 1, 1, 2, 3.0, date(2024, 1, 2), date(2024, 1, 5), 1),
            ("B", 1, 0, 1, 3.0, None, None, 1),
            ("C", 1, 0, 0, 0.0, None, None, 3),
        ],
    ),
    "closer_handoff": Example(
        leads(
            "email created_at origin",
            ("a@x", "1/1/2024", "p"),
            ("A@x", "1/1/2024", "q"),
            ("a@x", "1/1/2024 0:02", "r"),
            ("b", "1/1/2024", "s"),
        )
        | make_closer_tables(
            "email created_at",
            ("a@x", "1/1/2024 0:01"),
            ("a@x", "1/1/2024 0:02"),
            ("a@x", None),
            ("b", "2/1/2024"),
        ),
        "*",
        [
            (1, 2, "Q", 60, 2),
            (2, 3, "R", 0, 3),
            (3, None, None, None, 0),
            (4, None, None, None, 0),
        ],
    ),
    "origin_attribution": Example(
        leads(
            "email created_at origin status value",
            ("a@x", "1/1/2024", "p", "Perdido", "5"),
            ("a@x", "1/1/2024", "q", "Ganho", "10"),
            ("a@x", "2/1/2024", "q", "Ganho", "30"),
            ("a@x", "3/1/2024", "r", "Ganho", None),
            (None, "1/1/2024", "s", "Ganho", "7"),
        ),
        "*",
        [("P", 40.0, 0.0, 15.0), ("Q", 0.0, 40.0, 25.0), ("R", 0.0, 0.0, 0.0)],
    ),
    "deal_upsert": Example(
        snapshots(
            "received_at value",
            (1, timestamp_at_hour(5), timestamp_at_hour(6), "1"),
            (1, timestamp_at_hour(5), timestamp_at_hour(5), None),
            (1, timestamp_at_hour(4), timestamp_at_hour(9), "3"),
            (2, timestamp_at_hour(1), timestamp_at_hour(1), "4"),
        ),
        "id snapshot_id valor estagio",
        [(1, 2, None, NO_STAGE), (2, 4, 4.0, NO_STAGE)],
    ),
    "deal_history_versions": Example(
        snapshots(
            "stage",
            (1, timestamp_at_hour(0), "a"),
            (1, timestamp_at_hour(1), "A "),
            (1, timestamp_at_hour(2), "b"),
            (1, timestamp_at_hour(2), "a"),
        ),
        "version_no stage valid_from valid_to is_current n_snapshots",
        [
            (1, "A", timestamp_at_hour(0), timestamp_at_hour(2), False, 2),
            (2, "B", timestamp_at_hour(2), timestamp_at_hour(2), False, 1),
            (3, "A", timestamp_at_hour(2), None, True, 1),
        ],
    ),
    "month_end_funnel": Example(
        snapshots(
            "status value",
            (1, timestamp_at_hour(0), "Aberto", "5"),
            (1, datetime(2024, 3, 1), "Ganho", "5"),
            (2, datetime(2024, 3, 1), "Aberto", None),
        ),
        "month open_deals open_value carried_over",
        [
            (date(2024, 1, 1), 1, 5.0, 0),
            (date(2024, 2, 1), 1, 5.0, 1),
            (date(2024, 3, 1), 1, 0.0, 0),
        ],
    ),
    "stage_transitions": Example(
        snapshots(
            "stage status origin",
            *[(1, timestamp_at_hour(0), stage, None, "p") for stage in "aabab"],
            (1, timestamp_at_hour(1), "b", "Ganho", "q"),
            (1, timestamp_at_hour(2), "a", "Aberto", "p"),
        ),
        "*",
        [
            ("P", "A", "B", 2, 1, 1.0),
            ("P", "B", "A", 1, 1, 0.5),
            ("P", "B", "won", 1, 1, 0.5),
            ("Q", "won", "A", 1, 1, 1.0),
        ],
    ),
    "time_in_stage": Example(
        snapshots(
            "stage status",
            (1, timestamp_at_hour(0), "a", "Aberto"),
            (1, timestamp_at_hour(1), "a", "Aberto"),
            (1, timestamp_at_hour(2.5), "a", "Perdido"),
            (1, timestamp_at_hour(3), "a", "Aberto"),
            (1, timestamp_at_hour(3), "b", "Aberto"),
        ),
        "*",
        [("A", 2, 0, 1.25, 1.25, 2.25), ("B", 0, 1, None, None, None)],
    ),
    "null_profile": Example(
        leads("name", (None,), ("nan",), ("None",), (" null",), ("NA",), ("",)),
        "table_name n_rows nulls_before n_tokens nulls_after",
        [("lead_export", 6, 1, 2, 3), ("closer_export", 0, 0, 0, 0)],
        where="column_name = 'name'",
    ),
    "column_type_inference": Example(
        leads(
            "ddi value doc tags",
            ("+55", "1", " TRUE", "1"),
            ("NA", "9" * 19, "false", " "),
        ),
        "column_name n_values n_integer n_amount n_boolean inferred_type",
        [
            ("ddi", 1, 1, 1, 0, "bigint"),
            ("value", 2, 1, 2, 0, "double"),
            ("doc", 2, 0, 0, 2, "boolean"),
            ("tags", 2, 1, 1, 0, "string"),
        ],
        where="n_values > 0 OR inferred_type != 'string'",
    ),
    "snapshot_arrival_delay": Example(
        snapshots(
            "received_at",
            (1, timestamp_at_hour(22), timestamp_at_hour(26)),
            (1, timestamp_at_hour(23), timestamp_at_hour(24)),
            (1, timestamp_at_hour(25), timestamp_at_hour(24)),
        ),
        "*",
        [
            (date(2024, 1, 1), 3, 2, 9000.0, 14_400.0, 1, 1),
            (date(2024, 1, 2), 1, 1, -3600.0, -3600.0, 0, 0),
        ],
    ),
    "dim_step_counts": Example(
        SPLIT_MEMBERS,
        "*",
        [
            ("customer", "valid", 2, 2),
            ("customer", "incomplete", 1, 1),
            ("seller", "valid", 2, 1),
            ("seller", "incomplete", 1, 1),
        ],
    ),
    "orphan_rows": Example(
        SPLIT_MEMBERS,
        "*",
        [(3, 3, "customer", "DESCONHECIDO_NOME", "B@X")],
    ),
    "dim_key_duplicates": Example(
        SPLIT_MEMBERS,
        "*",
        [("customer", "ANA", "A@X", 2, 1, 2, 2), ("origin", "SITE", "", 2, 1, 2, 2)],
    ),
    "fanout_overstatement": Example(
        SPLIT_MEMBERS,
        "*",
        [("SITE", 2, 8, 10.0, 40.0, 2, 4), ("LOJA", 1, 1, 7.0, 7.0, 0, 1)],
    ),
    "page_pattern_choice": Example(
        {
            "page_blocks": rows(
                "capture_id block_no data_cy css_class",
                (1, 1, "mislead", "card"),
                (1, 2, None, "a item"),
                (1, 2, None, "a item"),
                (1, 3, "Deal", None),
                (2, 1, None, "card-header"),
            )
        },
        "*",
        [(1, 3, 2, 1, 1), (2, 1, None, 0, 0)],
    ),
    "capture_completeness": Example(
        {
            "export_sources": rows("source_id url", (1, "q/1")),
            "page_captures": rows(
                "capture_id source_id current_url total_text",
                (1, 1, "x/q/1?a", "1.204 em 8"),
                (2, 1, "Q/1", "1.20 leads"),
                (3, 9, "q/1", "vazio"),
            ),
            "page_blocks": rows(
                "capture_id block_no css_class text",
                (1, 1, "card", "Ana Lima"),
                (1, 2, "card", "-"),
            ),
        },
        "*",
        [
            (1, 1, True, 1204, 1, 1203),
            (2, 1, False, 1, 0, 1),
            (3, 9, False, None, 0, None),
        ],
    ),
    "csv_header_drift": Example(
        {"export_sources": rows("source_id layout", (1, "Closer"))}
        | files(
            (1, timestamp_at_hour(0), "a.csv", ",".join(reversed(LEADS.columns))),
            (
                1,
                timestamp_at_hour(0),
                "b.csv",
                ",".join(LEADS.columns).replace(",stage,", ',"Tags",'),
            ),
            (2, timestamp_at_hour(0), "c.csv", "id"),
        ),
        "file_id column_name problem is_join_key",
        [
            (2, "stage", "missing", True),
            (2, "Tags", "unmapped", False),
            (2, "Tags", "collision", False),
            (2, "tags", "collision", False),
        ],
    ),
    "export_diff": Example(
        files(
            (1, timestamp_at_hour(0), "a.csv", "id\n9"),
            (1, timestamp_at_hour(1), "b.csv", "id,value\n1,5\n2,5\n3,5\nx,5"),
            (
                1,
                timestamp_at_hour(1),
                "c.csv",
                "value,id,name\n5.0,1,Ana\n5,2\n6,2\n,4",
            ),
            (1, timestamp_at_hour(2), "d.csv", "<html>"),
            (2, timestamp_at_hour(0), "e.csv", "id\n1"),
        ),
        "source_id id change_type old_value new_value",
        [
            (1, 2, "changed", 5.0, 6.0),
            (1, 3, "removed", 5.0, None),
            (1, 4, "added", None, None),
        ],
    ),
    "status_filter": Example(
        leads("status value", (" ganho\t", "NA"), ("Pausado", "1"), (None, "1"))
        | make_closer_tables("status", ("ABERTO",)),
        "source row_no status value",
        [("leads", 1, "Ganho", "NA"), ("closer", 1, "Aberto", None)],
    ),
    "export_preview": Example(
        leads(
            "row_no id name", *[(row_no, 1, " NA") for row_no in (9, -1, 4, 7, 8, 2)]
        ),
        "source row_no name",
        [("leads", row_no, " NA") for row_no in (-1, 2, 4, 7, 8)],
    ),
    # The access codes and emails are synthetic test data.
    "latest_access_code": Example(
        {
            "access_tokens": rows(
                "token data_token account_id",
                (None, timestamp_at_hour(1), 1),
                ("z", timestamp_at_hour(1), 1),
                ("0", None, 1),
                (" código 12-34５67", timestamp_at_hour(1), 2),
                (" ", timestamp_at_hour(0), 1),
            )
        },
        "*",
        [(" código 12-34５67", timestamp_at_hour(1), 3, " código 12", True, "1234５6")],
    ),
    "latest_token_per_account": Example(
        {
            "access_tokens": rows(
                "token data_token account_id",
                ("111-111", timestamp_at_hour(0), 1),
                ("111-111", timestamp_at_hour(0), 1),
                ("12", timestamp_at_hour(1), 1),
                (None, timestamp_at_hour(1), 1),
                ("222-2223", timestamp_at_hour(0), 2),
                ("333-333", None, 3),
            )
        },
        "*",
        [
            (1, "12", timestamp_at_hour(1), None, 3, 2),
            (2, "222-2223", timestamp_at_hour(0), "222222", 1, 0),
        ],
    ),
    "inbox_access_code": Example(
        {
            "inbox_messages": rows(
                "message_id account_id received_at sender_text bold_text body",
                (1, 1, timestamp_at_hour(0), "acesso@crm.example", "111-111", None),
                (
                    2,
                    1,
                    timestamp_at_hour(0),
                    "<acesso@crm.example>",
                    None,
                    "a222-222 333-3334 (444-444)",
                ),
                (3, 1, timestamp_at_hour(1), "ACESSO@crm.example", "555-555", None),
                (4, 2, timestamp_at_hour(0), "acesso@crm.example", "\xa0", "666-666"),
                (5, 3, timestamp_at_hour(0), "acesso@crm.example", " Olá ", "777-777"),
            )
        },
        "account_id message_id code found_in",
        [(1, 2, "444-444", "body"), (2, 4, None, None), (3, 5, "Olá", "bold")],
    ),
    "shared_phones": Example(
        leads(
            "complete_phone email user_name duplicate_phone",
            ("+1 2", "b@x", "v", " true"),
            ("12", "a@x", "V", "no"),
            ("(12)", None, None, None),
            ("012", "c@x", None, None),
            ("012", "C@x", None, None),
        ),
        "*",
        [("12", 2, "A@X", 3, 2, 1)],
    ),
    "golden_customer": Example(
        leads(
            "name email complete_phone doc status value",
            ("Rui", "a@x", "1", None, "Ganho", "5"),
            ("Ana", "b@x", "+1", "9", "Perdido", "7"),
            (" ", None, "2", "9.", "Ganho", "1"),
            (None, None, None, None, None, None),
        ),
        "*",
        [(1, "ANA", "B@X", "2", 3, 3, 6.0), (4, None, None, None, 1, 1, 0.0)],
    ),
    "stream_bronze_files": Example(
        files(
            (1, timestamp_at_hour(1), "a.csv", "id,value\n1,2,3\nx,4"),
            (1, timestamp_at_hour(0), "b.csv", "id\n5"),
            (1, timestamp_at_hour(2), "c.csv", None),
            (1, timestamp_at_hour(3), "d.csv.tmp", "id\n6"),
            (2, timestamp_at_hour(0), "e.csv", "id\n7"),
            (2, timestamp_at_hour(0), "f.csv", "id"),
        ),
        "*",
        [(1, 2, 1, None, None, None, 4.0)],
    ),
    "stream_silver_ingest": Example(
        snapshots(
            "created_at name complete_phone value",
            (1, timestamp_at_hour(9), "2/1/2024", " Ana\nSá", "+055", "R$ 1"),
            (1, timestamp_at_hour(-900), "2024-01-02", "NA", "5 5", "1.5"),
        ),
        "snapshot_id dt_criacao nome fone_completo valor",
        [(1, date(2024, 1, 2), "Ana Sá", 55, None), (2, None, None, None, 1.5)],
    ),
    "stream_fact_load": Example(
        leads("name origin", ("Ana", "a"), ("Rui", None))
        | snapshots(
            "name origin",
            (1, timestamp_at_hour(0), " rui", "A"),
            (2, timestamp_at_hour(0), "Bia", None),
        ),
        "snapshot_id pk_cliente pk_vendedor pk_pipeline pk_estagio",
        [(1, 2, 1, 1, 1), (2, None, 1, 2, 1)],
    ),
    "stream_handoff_deadline": Example(
        leads(
            "email created_at",
            ("a@x", "1/1/2024"),
            ("a@x", "31/12/2023 23:59:59"),
            ("a@x", "8/1/2024"),
            ("a@x", "8/1/2024 0:00:01"),
            ("a", "8/1/2024"),
        )
        | make_closer_tables(
            "id email created_at", (7, "A@x", "8/1/2024"), (6, "a@x", "8/1/2024")
        ),
        "lead_id closer_id handed_over",
        [(1, 6, True), (2, None, False), (3, 6, True), (4, None, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently because each is too small to use all cores."""

    def run_example(job: str, data_dir) -> list[tuple]:
        example = EXAMPLES[job]
        result_df = JOBS[job](spark, write_tables(data_dir, **example.tables))
        return as_tuples(
            result_df.filter(example.where).select(example.columns.split()).toArrow()
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_example, job, tmp_path_factory.mktemp(job))
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job].expected)
