"""DuckDB reference queries for the expected output of the gold jobs."""

from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.plans.bronze.expected_sql import CSV_FILES_CTE, field
from funnelhouse.plans.expected_sql import (
    amount,
    cleaned,
    count_where,
    date,
    filled,
    integer,
    label,
    upper_or_null,
)
from funnelhouse.plans.silver.expected_sql import SILVER_LEADS, silver_column

_PHONE_COLUMNS = {"ddi": "ddi", "phone": "fone", "complete_phone": "fone_completo"}
_SELLER_DETAILS = ("email", "nome", "fone", "link")
_JOIN_COLUMNS = (
    "nome",
    "email",
    "usuario_email",
    "usuario_nome",
    "de_origem",
    "estagio",
)
_FACT_EXCLUDED_COLUMNS = (
    *_JOIN_COLUMNS,
    *_PHONE_COLUMNS.values(),
    "usuario_fone",
    "usuario_link",
)
KEYS = "pk_cliente, pk_vendedor, pk_pipeline, pk_estagio"


def _number_text(number_expr: str, name: str) -> str:
    return f"coalesce({number_expr}::VARCHAR, 'DESCONHECIDO_{name.upper()}') AS {name}"


def _distinct_dimension_sql(key: str, source_column: str, alias: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY min(row_no)) AS {key}, {upper_or_null(source_column)} AS {alias}
    FROM silver GROUP BY {source_column}"""


CLASSIC_STAR = f"""silver AS ({SILVER_LEADS}),
customers AS (
    SELECT row_number() OVER (ORDER BY s.ddi IS NULL OR s.fone IS NULL OR s.fone_completo IS NULL, first) AS pk_cliente,
        {upper_or_null("nome")} AS nome, {upper_or_null("email")} AS email,
        {", ".join(_number_text(name, name) for name in _PHONE_COLUMNS.values())}
    FROM (SELECT nome, email, ddi, fone, fone_completo, min(row_no) AS first FROM silver GROUP BY ALL) s),
known_sellers AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS pk_vendedor,
        {", ".join(f"{upper_or_null(f'usuario_{suffix}')} AS vendedor_{suffix}" for suffix in _SELLER_DETAILS)}
    FROM silver WHERE usuario_email != 'nan' OR usuario_nome != 'nan'
    GROUP BY usuario_email, usuario_nome, usuario_fone, usuario_link),
sellers AS (
    FROM known_sellers UNION ALL
    SELECT (SELECT count(*) + 1 FROM known_sellers),
        {", ".join(f"'DESCONHECIDO_USUARIO_{suffix.upper()}'" for suffix in _SELLER_DETAILS)}
    WHERE EXISTS (FROM silver WHERE usuario_email = 'nan' AND usuario_nome = 'nan')),
origins AS ({_distinct_dimension_sql("pk_pipeline", "de_origem", "de_pipeline")}),
stages AS ({_distinct_dimension_sql("pk_estagio", "estagio", "de_estagio")}),
lookups AS (
    SELECT row_no, id, valor,
        {", ".join(f"coalesce({upper_or_null(name)}, 'DESCONHECIDO_{name.upper()}') AS {name}" for name in _JOIN_COLUMNS)}
    FROM silver),
matched AS (
    SELECT l.*, {KEYS} FROM lookups l
    LEFT JOIN customers c ON c.nome = l.nome AND c.email = l.email
    LEFT JOIN sellers ON vendedor_email = usuario_email AND vendedor_nome = usuario_nome
    LEFT JOIN origins ON de_pipeline = de_origem
    LEFT JOIN stages ON de_estagio = estagio)"""

DIM_CUSTOMER = f"WITH {CLASSIC_STAR} FROM customers"
DIM_SELLER = f"WITH {CLASSIC_STAR} FROM sellers"
DIM_ORIGIN = f"WITH {CLASSIC_STAR} FROM origins"
DIM_STAGE = f"WITH {CLASSIC_STAR} FROM stages"

FACT_LEADS = f"""WITH {CLASSIC_STAR}
SELECT s.* EXCLUDE ({", ".join(_FACT_EXCLUDED_COLUMNS)})
    REPLACE ({", ".join(f"try_cast({name} AS DATE) AS {name}" for name in ("dt_criacao", "dt_ganho", "dt_perda"))}),
    {KEYS}
FROM silver s JOIN matched m ON m.row_no = s.row_no"""

GOLD_STAR_BUILD = f"""WITH {CLASSIC_STAR}
SELECT (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM customers) AS customer_rows,
    (SELECT count(*) FROM sellers) AS seller_rows, (SELECT count(*) FROM origins) AS origin_rows,
    (SELECT count(*) FROM stages) AS stage_rows, count(*) AS fact_rows,
    count(*) - count(pk_cliente) AS unmatched_customer, count(*) - count(pk_vendedor) AS unmatched_seller,
    count(*) - count(pk_pipeline) AS unmatched_origin, count(*) - count(pk_estagio) AS unmatched_stage
FROM matched"""

ETL_FULL_RUN = f"""WITH {CLASSIC_STAR}
SELECT 'gold' AS layer, 'fact_leads' AS output_name, true AS present, count(*) AS n_rows,
    {count_where("pk_cliente + pk_vendedor + pk_pipeline + pk_estagio IS NULL")} AS n_null_keys FROM matched
UNION ALL SELECT 'bronze', 'lead_export', true, count(*), NULL FROM lead_export
UNION ALL SELECT 'silver', 'silver_leads', true, count(*), NULL FROM silver
UNION ALL SELECT 'gold', 'dim_customer', true, count(*), NULL FROM customers
UNION ALL SELECT 'gold', 'dim_seller', true, count(*), NULL FROM sellers
UNION ALL SELECT 'gold', 'dim_origin', true, count(*), NULL FROM origins
UNION ALL SELECT 'gold', 'dim_stage', true, count(*), NULL FROM stages"""

NATURAL_KEYS = {
    "pk_cliente": f"[{label('name')}, {label('email')}]",
    "pk_vendedor": f"[{label('user_email')}, {label('user_name')}]",
    "pk_pipeline": label("origin"),
    "pk_estagio": label("stage"),
}


def with_surrogate_keys(relation: str, order: str = "row_no") -> str:
    """Add the four conformed surrogate keys to export rows; ``first_<key>`` is the position of a member's first row."""
    first_seen_exprs = ", ".join(
        f"min({order}) OVER (PARTITION BY {natural_key}) AS first_{key}"
        for key, natural_key in NATURAL_KEYS.items()
    )
    rank_exprs = ", ".join(
        f"dense_rank() OVER (ORDER BY first_{key}) AS {key}" for key in NATURAL_KEYS
    )
    return (
        f"(SELECT *, {rank_exprs} FROM (SELECT *, {first_seen_exprs} FROM {relation}))"
    )


def _conformed(key: str, columns: str) -> str:
    return f"SELECT {key}, {columns} FROM {with_surrogate_keys('lead_export')} WHERE row_no = first_{key}"


DIM_CUSTOMER_CONFORMED = _conformed(
    "pk_cliente",
    f"""{label("name")} AS nome, {label("email")} AS email,
    {", ".join(_number_text(integer(source_column), name) for source_column, name in _PHONE_COLUMNS.items())}""",
)
DIM_SELLER_CONFORMED = _conformed(
    "pk_vendedor",
    f"""{label("user_email")} AS vendedor_email, {label("user_name")} AS vendedor_nome,
    {label("user_phone")} AS vendedor_fone, {label("user_link")} AS vendedor_link""",
)
DIM_ORIGIN_CONFORMED = _conformed("pk_pipeline", f"{label('origin')} AS de_pipeline")
DIM_STAGE_CONFORMED = _conformed("pk_estagio", f"{label('stage')} AS de_estagio")

_COLUMN_PARSERS = {
    "id": str,
    "value": amount,
    "created_at": date,
    "won_at": date,
    "lost_at": date,
}
_FACT_COLUMNS = ", ".join(
    _COLUMN_PARSERS.get(source_column, cleaned)(f'"{source_column}"') + f' AS "{name}"'
    for source_column, name in (
        LEADS.columns | {"utm_campaign": "utm_campaign"}
    ).items()
    if name not in _FACT_EXCLUDED_COLUMNS
)
GOLD_STAR_CONFORMED = (
    f"SELECT row_no, {_FACT_COLUMNS}, {KEYS} FROM {with_surrogate_keys('lead_export')}"
)

_COMMON_FIELDS = (
    "id",
    "created_at",
    "status",
    "value",
    "name",
    "email",
    "user_email",
    "user_name",
    "origin",
    "stage",
)
ETL_ALL_SOURCES_RUN = f"""WITH {CSV_FILES_CTE}, collected AS (
    SELECT source_id, record_no, {", ".join(f"{field(name)} AS {name}" for name in _COMMON_FIELDS)}
    FROM records
    WHERE NOT is_bad AND file_id IN (SELECT file_id FROM current_files JOIN export_sources USING (source_id)))
SELECT source_id, record_no, {integer("id")} AS id, {date("created_at")} AS dt_criacao,
    {cleaned("status")} AS status_atual, {amount("value")} AS valor, {KEYS}
FROM {with_surrogate_keys("collected", "[source_id, record_no]")}"""

_SHARED_FIELDS = [
    source_column
    for source_column, name in LEADS.columns.items()
    if CLOSER.columns.get(source_column) == name
]
_EXTRACTS = f"""{CSV_FILES_CTE}, extracts AS (
    SELECT source_id, record_no, layout = 'closer' AS is_closer,
        {", ".join(f"{field(name)} AS {name}" for name in (*_SHARED_FIELDS, "userid", "utm_campaign"))},
        {field("userId")} AS userid_alt, CASE WHEN NOT is_closer THEN {field("origin")} END AS origin,
        list_contains(header, 'utm_campaign') AS has_campaign
    FROM records JOIN export_sources USING (source_id)
    WHERE NOT is_bad AND file_id IN (SELECT file_id FROM current_files))"""


def _shared_silver(clean_text, missing_literal: str) -> str:
    columns = (
        f"{silver_column(source_column, clean_text, missing_literal)} AS {LEADS.columns[source_column]}"
        for source_column in _SHARED_FIELDS[1:]
    )
    return f"source_id, record_no, {integer('id')} AS id, {', '.join(columns)}"


SILVER_FROM_BRONZE = f"""WITH {_EXTRACTS}
SELECT {_shared_silver(cleaned, "'nan'")}, coalesce({cleaned("origin")}, 'nan') AS de_origem,
    NULL::VARCHAR AS closer_userid,
    CASE WHEN has_campaign THEN coalesce({cleaned("utm_campaign")}, 'nan') END AS utm_campaign
FROM extracts WHERE NOT is_closer
UNION ALL
SELECT {_shared_silver(filled, "NULL")}, NULL, coalesce(userid_alt, userid), utm_campaign
FROM extracts WHERE is_closer"""

GOLD_FROM_SILVER = f"""WITH {_EXTRACTS}
SELECT source_id, record_no, {integer("id")} AS id, {date("created_at")} AS dt_criacao, {date("won_at")} AS dt_ganho,
    {date("lost_at")} AS dt_perda, {amount("value")} AS valor,
    pk_cliente, {label("name")} AS nome, {label("email")} AS email,
    {_number_text(f"(first_value({integer('complete_phone')}) OVER customer)", "fone_completo")},
    pk_vendedor, {label("user_email")} AS vendedor_email, {label("user_name")} AS vendedor_nome,
    pk_pipeline, {label("origin")} AS de_pipeline, pk_estagio, {label("stage")} AS de_estagio
FROM {with_surrogate_keys("extracts", "[source_id, record_no]")}
WINDOW customer AS (PARTITION BY pk_cliente ORDER BY source_id, record_no)"""

ETL_INCREMENTAL_RUN = f"""WITH {CSV_FILES_CTE},
seen AS (
    SELECT load_no, source_id, file_id
    FROM headed JOIN export_sources USING (source_id)
    JOIN (VALUES (1, '2024-11-01'), (2, '2024-12-01'), (3, 'infinity')) loads (load_no, cutoff)
        ON modified_at < cutoff::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY load_no, source_id ORDER BY modified_at DESC, file_id DESC) = 1),
taken AS (
    SELECT file_id, min(load_no)::BIGINT AS load_no,
        min(load_no) = max(min(load_no)) OVER (PARTITION BY source_id) AS is_final
    FROM seen SEMI JOIN readable USING (file_id) GROUP BY source_id, file_id),
loaded AS (
    SELECT source_id, record_no, file_id, load_no, is_final,
        {", ".join(f"{field(name)} AS {name}" for name in _COMMON_FIELDS)}
    FROM records JOIN taken USING (file_id) WHERE NOT is_bad)
SELECT source_id, record_no, file_id, load_no, {integer("id")} AS id, {date("created_at")} AS dt_criacao,
    {cleaned("status")} AS status_atual, {amount("value")} AS valor, {KEYS}
FROM {with_surrogate_keys("loaded", "[load_no, source_id, record_no]")} WHERE is_final"""
