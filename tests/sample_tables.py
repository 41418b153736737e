"""Small raw tables for tests. All names, addresses, codes and emails are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.sources.tables import SCHEMAS


def create_dataframe(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the raw table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables and return the directory path. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_export_rows(*rows: dict) -> list[dict]:
    """Build export rows numbered from 1, with the deal ID defaulting to the row number."""
    return [
        {"row_no": row_no, "id": row_no} | row for row_no, row in enumerate(rows, 1)
    ]


# Synthetic test values, intentionally malformed.
NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "nan",
    " nan ",
    "Null",
    " null",
    "NULL\n",
    "none",
    "None",
    "<NA>",
    "1.#IND",
]
EDGE_CASE_TEXTS = [
    'diz "sim", talvez',
    "a\r\nb   c",
    "c:\\pasta\\",
    '\\"',
    "só\rcr",
    "#1",
    "🙂\u3000",
    "\x1fé\x85",
    '"',
    ",",
]
_TIMESTAMPS = [
    f"{day}{time_suffix}"
    for day in (
        "10/03/2024",
        "3/3/2024",
        "17/03/2024",
        "31/12/2023",
        "1/01/2024",
        "29/02/2024",
        "3/11/2024",
    )
    for time_suffix in ("", " 2:30", " 02:00:00", " 3:00", " 03:30:01")
] + [
    "31/02/2024",
    "2024-03-10",
    "03/25/2024",
    "10/03/24",
    "10/03/2024 24:00",
    "1/1/1899",
    "\t10/03/2024\xa0",
]
_PHONES = [
    "+55 11 9999",
    "55119999",
    "055119999",
    "+55119999",
    "-0",
    "9" * 19,
    *map(str, range(7000, 7150)),
]
_MALFORMED_DOWNLOADS = [
    None,
    "",
    "\n",
    "<html>entrar</html>",
    "ID,name\n1,x",
    "id",
    '\ufeff\r\n"id"\r\n\r\n""\n',
]
_VALUES_BY_COLUMN = {
    "name": [
        "Ana",
        "ana ",
        "ANA",
        "Anna",
        "Ána",
        "A\u0301na",
        "Rui  Sá",
        "Rui   Sá",
        "Rui\nSá",
        "DESCONHECIDO_NOME",
    ],
    "email": ["sem.email@formulario.example"] * 20
    + ["sem arroba", " A@x\n", *(f"{n}@x.example" for n in range(30))],
    "status": ["Aberto"] * 4
    + ["Ganho", "Perdido", " ganho\t", "PERDIDO\xa0", "Pausado"],
    "stage": ["Novo", "novo", "Proposta", "Negociação", "won", "all"],
    "origin": ["Site", "site ", "Indicação", "Feira, loja", "start", "🙂"],
    "value": [
        "100",
        "+0.10",
        "-7",
        "0",
        "-0.0",
        " 2500.555 ",
        "R$ 90,50",
        "1e3",
        "1.",
        "Infinity",
        "１２",
    ],
    "user_email": ["v1@x.example", "V1@x.example", "v2@x.example", "nan"],
    "user_name": ["Vera", "Rui", "nan", None],
    "tags": ["vip, VIP ,,quente", "frio\xa0,\tvip", "null, nan", ","],
    "lost_status": ["Preço", "preço", "Prazo", "Outro", "Sumiu"],
    "duplicate_phone": ["true", " TRUE ", "false"],
    "doc": [None] * 100 + _PHONES[:20],
    **dict.fromkeys(("created_at", "won_at", "lost_at"), _TIMESTAMPS),
    **dict.fromkeys(("ddi", "phone"), ["55", "+55", "5 5"]),
    "complete_phone": _PHONES,
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate raw tables with ties, duplicates, null-like values, large ID gaps and hot keys (a third of the rows)."""
    rng = random.Random(seed)

    def random_value(column: str) -> str | None:
        return rng.choice(
            NULL_LIKE_VALUES
            if rng.random() < 0.15
            else _VALUES_BY_COLUMN.get(column, EDGE_CASE_TEXTS)
        )

    def random_string_fields(table: str) -> dict:
        return {
            column.name: random_value(column.name)
            for column in SCHEMAS[table]
            if column.dataType.typeName() == "string"
        }

    def random_skewed_key(n_keys: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(-3, n_keys)

    def random_timestamp() -> datetime:
        days = rng.choice([-70, -14, 0, 0, 14, 22, 29, 100])
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            days=days, microseconds=rng.choice([0, 0, 1])
        )

    def sample_unique_ids(count: int) -> list[int]:
        return rng.sample([-(2**62), 2**62, *range(-5, 2 * count)], 2 * count)[:count]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_download_content() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(_MALFORMED_DOWNLOADS)
        header = [
            name
            for name in rng.choice([LEADS, CLOSER]).columns
            if name == "id" or rng.random() < 0.9
        ]
        header = rng.sample(header, len(header)) + rng.choice(
            [[], [], ["name"], ["Status", ""], ['ex"tra,']]
        )
        output = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            output, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(rng.randrange(8)):
            record = [
                (
                    rng.choice(["1", "+1", " 2", "3", "4", "x"])
                    if name == "id"
                    else random_value(name)
                )
                for name in header
            ]
            writer.writerow(
                rng.choice([record] * 5 + [record[:5], [*record, "demais"], []])
            )
        suffix = rng.choice(["", "", "", "9", '9,"aberta\n""'])
        return rng.choice(["", "\ufeff"]) + output.getvalue() + suffix

    def make_block(capture_id: int, block_no: int) -> dict:
        lines = [
            'Ana, "a" Cliente ' + "x" * 50,
            "NEGÓCIO ganho",
            "lost, WON",
            "Perdido R$ 5",
            " r$ 10\xa0",
            "",
            "ab\r",
        ]
        card_text = "\n".join(rng.choices(lines, k=3))
        include_card_markers = capture_id % 3 != 0
        return {
            "capture_id": capture_id,
            "block_no": block_no,
            "data_cy": rng.choice(
                [None] * 20
                + [
                    "Deal",
                    *(["ideal", "lead-deal", "lead"] if include_card_markers else []),
                ]
            ),
            "css_class": rng.choice(
                [
                    None,
                    "card-header",
                    "menu-item",
                    *(["a\tcard item", "item"] if include_card_markers else []),
                ]
            ),
            "text": rng.choice(
                [None, " \n", "abcde", "abcdef", "menu principal", card_text, card_text]
            ),
        }

    def make_snapshot(snapshot_id: int) -> dict:
        exported_at = random_timestamp()
        delay = timedelta(
            seconds=rng.choice(
                [-1.5, 60, 3600, 3600.5, 86400, 86400.000001, 30 * 86400]
            )
        )
        timestamps = {"exported_at": exported_at, "received_at": exported_at + delay}
        return (
            {"snapshot_id": snapshot_id, "id": random_skewed_key(40)}
            | timestamps
            | random_string_fields("deal_snapshots")
        )

    codes = [
        None,
        "",
        "12-34",
        "123-456",
        "１２３４５６７",
        "código: 654 321",
        "a123-456 987-654_ (111-222)",
        " \xa0",
    ]
    senders = [
        None,
        "acesso@crm.example",
        "Equipe <acesso@crm.example>",
        "ACESSO@CRM.EXAMPLE",
    ]
    return {
        "lead_export": [
            {"row_no": n, "id": random_skewed_key(400) if rng.random() < 0.5 else n}
            | random_string_fields("lead_export")
            for n in sample_unique_ids(300)
        ],
        "closer_export": [
            {"row_no": n, "id": random_skewed_key(200)}
            | random_string_fields("closer_export")
            for n in sample_unique_ids(90)
        ],
        "deal_snapshots": add_duplicates(
            [make_snapshot(n) for n in sample_unique_ids(300)]
        ),
        "export_sources": [
            {
                "source_id": n,
                "source_name": "..",
                "layout": rng.choice(["leads", "closer", "Closer"]),
                "url": f"q/{n}",
            }
            for n in range(-3, 20)
        ],
        "export_files": [
            {
                "file_id": n,
                "source_id": random_skewed_key(24),
                "file_name": rng.choice(["a.csv"] * 6 + [".csv", "a.CSV", "a.csv.tmp"]),
                "modified_at": random_timestamp(),
                "content": make_download_content(),
            }
            for n in sample_unique_ids(70)
        ],
        "page_captures": [
            {
                "capture_id": n,
                "source_id": random_skewed_key(24),
                "captured_at": random_timestamp(),
                "current_url": rng.choice(
                    [None, "", 'q/0?a="b",c', f"https://x.example/q/{n}"]
                ),
                "total_text": rng.choice(
                    [
                        None,
                        "sem leads",
                        "1.204 leads em 8",
                        "007",
                        "1.20 ou 1.2045",
                        "9" * 19,
                    ]
                ),
            }
            for n in range(45)
        ],
        "page_blocks": add_duplicates(
            [make_block(random_skewed_key(45), n) for n in sample_unique_ids(900)]
        ),
        "access_tokens": add_duplicates(
            [
                {
                    "token": rng.choice(codes),
                    "data_token": rng.choice([None, random_timestamp()]),
                    "account_id": random_skewed_key(9),
                }
                for _ in range(90)
            ]
        ),
        "inbox_messages": add_duplicates(
            [
                {
                    "message_id": n,
                    "account_id": random_skewed_key(40),
                    "received_at": random_timestamp(),
                    "sender_title": rng.choice(senders),
                    "sender_text": rng.choice(senders),
                    "bold_text": rng.choice([None, rng.choice(codes)]),
                    "body": rng.choice(codes),
                }
                for n in sample_unique_ids(120)
            ]
        ),
    }
