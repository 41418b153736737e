"""Expected output of each streaming job after it has processed all input, as DuckDB SQL over the full tables."""

from funnelhouse.plans.bronze.expected_sql import CSV_FILES_CTE, field
from funnelhouse.plans.expected_sql import (
    DEAL_WINDOW,
    CLOSER_ROWS,
    LEAD_ROWS,
    SNAPSHOTS,
    amount,
    cleaned,
    count_where,
    integer,
    sum_where,
)
from funnelhouse.plans.gold.expected_sql import KEYS, NATURAL_KEYS, with_surrogate_keys

STREAM_BRONZE_FILES = f"""WITH {CSV_FILES_CTE}, newest AS (
    FROM readable QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT source_id, record_no, file_id, {integer(field("id"))} AS id, {cleaned(field("status"))} AS status,
    {cleaned(field("stage"))} AS stage, {amount(field("value"))} AS value
FROM records WHERE NOT is_bad AND file_id IN (SELECT file_id FROM newest)"""

STREAM_SILVER_INGEST = f"""WITH {SNAPSHOTS}
SELECT snapshot_id, id, exported_at, created_on AS dt_criacao, {cleaned("name")} AS nome, {cleaned("email")} AS email,
    {integer("complete_phone")} AS fone_completo, {cleaned("status")} AS status_atual, {cleaned("stage")} AS estagio,
    amount AS valor, {cleaned("user_email")} AS usuario_email, {cleaned("user_name")} AS usuario_nome,
    {cleaned("origin")} AS de_origem
FROM snapshots"""

_LOOKUPS = " ".join(
    f"LEFT JOIN (SELECT DISTINCT {key}, {natural_key} AS member_{key} FROM leads) ON member_{key} = {natural_key}"
    for key, natural_key in NATURAL_KEYS.items()
)
STREAM_FACT_LOAD = f"""WITH {SNAPSHOTS}, leads AS {with_surrogate_keys("lead_export")}
SELECT snapshot_id, id, exported_at, {cleaned("status")} AS status_atual, amount AS valor, {KEYS}
FROM snapshots {_LOOKUPS}"""

STREAM_OPEN_FUNNEL = f"""WITH {SNAPSHOTS}
SELECT origin_label AS origin, stage_label AS stage, count(*) AS open_deals, {sum_where("amount")} AS open_value
FROM latest_snapshots WHERE state = 'ABERTO' GROUP BY origin_label, stage_label"""

STREAM_DAILY_ACTIVITY = f"""WITH {SNAPSHOTS}
SELECT exported_at::DATE AS export_date, origin_label AS origin, {count_where("on_time")} AS n_snapshots,
    count(DISTINCT id) FILTER (on_time) AS n_deals, {count_where("on_time AND state = 'GANHO'")} AS n_won,
    {sum_where("amount", "on_time AND state = 'GANHO'")} AS won_value, {count_where("NOT on_time")} AS n_late
FROM (SELECT *, received_at <= exported_at + INTERVAL 24 HOUR AS on_time FROM snapshots)
GROUP BY export_date, origin_label"""

STREAM_STATUS_CHANGES = f"""WITH {SNAPSHOTS}
SELECT snapshot_id, id, exported_at,
    CASE state WHEN 'GANHO' THEN 'won' WHEN 'PERDIDO' THEN 'lost' ELSE 'reopened' END AS event,
    lag(state, 1, 'ABERTO') OVER {DEAL_WINDOW} AS previous_status, seller_email, amount AS value
FROM snapshots WHERE state IN ('ABERTO', 'GANHO', 'PERDIDO') QUALIFY state != previous_status"""

STREAM_STALLED_DEALS = f"""WITH {SNAPSHOTS}
SELECT snapshot_id, id, stage_label AS stage, seller_email, exported_at + INTERVAL 14 DAY AS alert_at,
    lead(exported_at) OVER {DEAL_WINDOW} AS resumed_at
FROM snapshots QUALIFY state = 'ABERTO' AND coalesce(resumed_at, max(exported_at) OVER ()) > alert_at"""

STREAM_SUBMISSION_BURSTS = f"""WITH {LEAD_ROWS},
submissions AS (SELECT DISTINCT id, address, created FROM lead_rows WHERE address IS NOT NULL AND created IS NOT NULL),
gaps AS (
    SELECT *, created > lag(created) OVER (PARTITION BY address ORDER BY created, id) + INTERVAL 30 MINUTE AS breaks
    FROM submissions),
sessions AS (SELECT *, {count_where("breaks")} OVER (PARTITION BY address ORDER BY created, id) AS session_no FROM gaps)
SELECT address, min(created) AS first_at, max(created) AS last_at, count(*) AS n_submissions, min(id) AS min_id
FROM sessions GROUP BY address, session_no HAVING count(*) > 1"""

STREAM_HANDOFF_DEADLINE = f"""WITH {LEAD_ROWS}, {CLOSER_ROWS}
SELECT l.row_no, l.id AS lead_id, l.created AS lead_at, c.id AS closer_id, c.created AS closer_at,
    c.id IS NOT NULL AS handed_over
FROM lead_rows l LEFT JOIN closer_rows c
    ON c.address = l.address AND c.created BETWEEN l.created AND l.created + INTERVAL 7 DAY
WHERE l.address IS NOT NULL AND l.created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.row_no ORDER BY c.created, c.id) = 1"""
