"""DuckDB reference queries for the data quality jobs."""

from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.plans.expected_sql import (
    amount,
    count_where,
    filled,
    integer,
    standardised,
    sum_where,
    time,
    trimmed,
)
from funnelhouse.plans.gold.expected_sql import CLASSIC_STAR

_NULL_MARKERS = "('None', 'nan', 'NaN', 'null', 'NULL')"
_TEXT_COLUMNS = {
    "lead_export": [*list(LEADS.table_columns)[1:], "utm_campaign"],
    "closer_export": list(CLOSER.table_columns)[1:],
}


def _column_profile_sql(agg_exprs: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {agg_exprs}
        FROM (SELECT "{column}" AS v FROM {table})"""
        for table, columns in _TEXT_COLUMNS.items()
        for column in columns
    )


NULL_PROFILE = _column_profile_sql(
    f"""count(*) AS n_rows, {count_where("v IS NULL")} AS nulls_before, {count_where(f"v IN {_NULL_MARKERS}")} AS n_tokens,
    {count_where(f"v IS NULL OR v IN {_NULL_MARKERS}")} AS nulls_after"""
)

_TYPE_COUNTS = f"""count({filled("v")}) AS n_values, count({integer("v")}) AS n_integer,
    count({amount("v")}) AS n_amount, {count_where(f"lower({trimmed('v')}) IN ('true', 'false')")} AS n_boolean"""
COLUMN_TYPE_INFERENCE = f"""
SELECT *, CASE WHEN n_values = 0 THEN 'string' WHEN n_integer = n_values THEN 'bigint'
    WHEN n_amount = n_values THEN 'double' WHEN n_boolean = n_values THEN 'boolean' ELSE 'string' END AS inferred_type
FROM ({_column_profile_sql(_TYPE_COUNTS)})"""


def _normalised(column: str) -> str:
    upper_expr = f"upper({trimmed(column)})"
    return f"CASE WHEN {column} NOT IN {_NULL_MARKERS} AND {upper_expr} NOT IN ('NAN', 'NONE') THEN {upper_expr} END AS {column}"


NORMALIZE_TEXT_COLUMNS = f"""
SELECT row_no, id, {", ".join(_normalised(f'"{column}"') for column in _TEXT_COLUMNS["closer_export"])}
FROM closer_export"""


def _parse_errors_sql(error_type: str, parser, *columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT row_no, id, '{column}', '{error_type}', {column} FROM lead_export
        WHERE {filled(column)} IS NOT NULL AND {parser(column)} IS NULL"""
        for column in columns
    )


LEAD_VALIDATION = f"""
SELECT row_no, id, 'id' AS column_name, 'superseded' AS problem, id::VARCHAR AS raw_value
FROM lead_export QUALIFY row_no < max(row_no) OVER (PARTITION BY id)
UNION ALL SELECT row_no, id, 'status', 'bad_status', status FROM lead_export
WHERE coalesce({standardised("status")}, '') NOT IN ('ABERTO', 'GANHO', 'PERDIDO')
UNION ALL {_parse_errors_sql("bad_date", time, "created_at", "won_at", "lost_at")}
UNION ALL {_parse_errors_sql("bad_integer", integer, "ddi", "phone", "complete_phone")}
UNION ALL {_parse_errors_sql("bad_amount", amount, "value")}"""

SNAPSHOT_ARRIVAL_DELAY = f"""WITH seen AS (
    SELECT snapshot_id, id, exported_at, received_at, count(*) AS copies FROM deal_snapshots GROUP BY ALL),
timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(exported_at)) / 1e6 AS delay,
        EXISTS (FROM seen o WHERE o.id = s.id AND o.exported_at > s.exported_at AND o.received_at < s.received_at)
            AS passed
    FROM seen s)
SELECT exported_at::DATE AS export_date, sum(copies)::BIGINT AS n_rows, count(*) AS n_snapshots,
    avg(delay) AS mean_delay, max(delay) AS max_delay, {count_where("delay > 3600")} AS n_late,
    {count_where("passed")} AS n_overtaken
FROM timed GROUP BY ALL"""

_MISSING_PHONE = "(ddi IS NULL OR fone IS NULL OR fone_completo IS NULL)"
_MISSING_SELLER = "(usuario_email = 'nan' AND usuario_nome = 'nan')"
DIM_STEP_COUNTS = f"""WITH {CLASSIC_STAR}
SELECT 'customer' AS dimension, 'valid' AS row_group, count(*) AS n_rows,
    count(DISTINCT (nome, email, ddi, fone, fone_completo)) AS n_members FROM silver WHERE NOT {_MISSING_PHONE}
UNION ALL SELECT 'customer', 'incomplete', count(*), count(DISTINCT (nome, email, ddi, fone, fone_completo))
FROM silver WHERE {_MISSING_PHONE}
UNION ALL SELECT 'seller', 'valid', count(*), (SELECT count(*) FROM known_sellers) FROM silver WHERE NOT {_MISSING_SELLER}
UNION ALL SELECT 'seller', 'incomplete', count(*), least(count(*), 1) FROM silver WHERE {_MISSING_SELLER}"""

ORPHAN_ROWS = f"""WITH {CLASSIC_STAR}
SELECT row_no, id, 'customer' AS dimension, nome AS key_1, email AS key_2 FROM matched WHERE pk_cliente IS NULL
UNION SELECT row_no, id, 'seller', usuario_email, usuario_nome FROM matched WHERE pk_vendedor IS NULL
UNION SELECT row_no, id, 'origin', de_origem, '' FROM matched WHERE pk_pipeline IS NULL
UNION SELECT row_no, id, 'stage', estagio, '' FROM matched WHERE pk_estagio IS NULL"""

DIM_KEY_DUPLICATES = f"""WITH {CLASSIC_STAR}, members(dimension, key_1, key_2, pk) AS (
    SELECT 'customer', nome, email, pk_cliente FROM customers
    UNION ALL SELECT 'seller', vendedor_email, vendedor_nome, pk_vendedor FROM sellers
    UNION ALL SELECT 'origin', de_pipeline, '', pk_pipeline FROM origins
    UNION ALL SELECT 'stage', de_estagio, '', pk_estagio FROM stages),
leads(dimension, key_1, key_2, n_leads) AS (
    SELECT 'customer', nome, email, count(*) FROM lookups GROUP BY ALL
    UNION ALL SELECT 'seller', usuario_email, usuario_nome, count(*) FROM lookups GROUP BY ALL
    UNION ALL SELECT 'origin', de_origem, '', count(*) FROM lookups GROUP BY ALL
    UNION ALL SELECT 'stage', estagio, '', count(*) FROM lookups GROUP BY ALL)
SELECT dimension, key_1, key_2, count(*) AS n_members, min(pk) AS first_pk, n_leads,
    n_leads * (count(*) - 1) AS extra_rows
FROM members JOIN leads USING (dimension, key_1, key_2) GROUP BY dimension, key_1, key_2, n_leads HAVING count(*) > 1"""

FANOUT_OVERSTATEMENT = f"""WITH {CLASSIC_STAR}
SELECT de_origem AS origin, count(*) AS silver_rows, sum(copies)::BIGINT AS fact_rows,
    {sum_where("valor")} AS silver_value, {sum_where("repeated")} AS fact_value,
    {count_where("copies > 1")} AS multiplied_rows, max(copies) AS max_copies
FROM (SELECT row_no, de_origem, valor, count(*) AS copies, sum(valor) AS repeated FROM matched GROUP BY ALL)
GROUP BY ALL"""
