"""DuckDB reference queries for the expected output of the history jobs."""

from funnelhouse.plans.expected_sql import (
    DEAL_WINDOW,
    DEALS,
    SNAPSHOTS,
    count_where,
    integer,
    sum_where,
)
from funnelhouse.plans.gold.expected_sql import DIM_CUSTOMER_CONFORMED

_TRACKED = "{'status': state, 'stage': stage_label, 'seller_email': seller_email, 'value': amount}"

DEAL_UPSERT = f"""WITH {SNAPSHOTS}
SELECT id, snapshot_id, exported_at, created_on AS dt_criacao, nome, email_label AS email, state AS status_atual,
    stage_label AS estagio, amount AS valor, seller_email AS usuario_email, origin_label AS de_origem
FROM latest_snapshots"""

FULL_REFRESH_MERGE = f"""WITH {SNAPSHOTS}, {DEALS}
SELECT id,
    CASE WHEN known IS NULL THEN 'insert' WHEN incoming IS NULL THEN 'delete'
        WHEN known IS DISTINCT FROM incoming THEN 'update' ELSE 'keep' END AS action,
    unnest(coalesce(incoming, known)), known.status AS previous_status, known.stage AS previous_stage
FROM (SELECT id, {_TRACKED} AS known FROM latest_snapshots)
FULL JOIN (SELECT id, {_TRACKED} AS incoming FROM deals) USING (id)"""

DIM_CUSTOMER_INCREMENTAL = f"""WITH {SNAPSHOTS}, known AS ({DIM_CUSTOMER_CONFORMED}),
seen AS (
    SELECT nome, email_label AS email, min(snapshot_id) AS first_snapshot,
        last(phone ORDER BY exported_at, snapshot_id) FILTER (phone IS NOT NULL) AS phone
    FROM (SELECT *, {integer("complete_phone")} AS phone FROM snapshots) GROUP BY nome, email_label)
SELECT coalesce(
        k.pk_cliente,
        (SELECT count(*) FROM known) + row_number() OVER (PARTITION BY k.pk_cliente IS NULL ORDER BY first_snapshot)
    ) AS pk_cliente,
    nome, email, coalesce(phone::VARCHAR, k.fone_completo, 'DESCONHECIDO_FONE_COMPLETO') AS fone_completo,
    k.pk_cliente IS NULL AS is_new
FROM known k FULL JOIN seen USING (nome, email)"""

DEAL_HISTORY_VERSIONS = f"""WITH {SNAPSHOTS},
flagged AS (SELECT *, {_TRACKED} IS DISTINCT FROM lag({_TRACKED}) OVER {DEAL_WINDOW} AS starts FROM snapshots),
numbered AS (SELECT *, {count_where("starts")} OVER {DEAL_WINDOW} AS version_no FROM flagged)
SELECT id, version_no, state AS status, stage_label AS stage, seller_email, amount AS value,
    min(exported_at) AS valid_from, lead(min(exported_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    version_no = max(version_no) OVER (PARTITION BY id) AS is_current, count(*) AS n_snapshots
FROM numbered GROUP BY id, version_no, state, stage_label, seller_email, amount"""

TIME_IN_STAGE = f"""WITH {SNAPSHOTS}, flagged AS (
    SELECT *, (state, stage_label) IS DISTINCT FROM lag((state, stage_label)) OVER {DEAL_WINDOW} AS starts,
        lead(exported_at) OVER {DEAL_WINDOW} AS next_at
    FROM snapshots),
numbered AS (SELECT *, {count_where("starts")} OVER {DEAL_WINDOW} AS stay FROM flagged),
stays AS (
    SELECT stage_label, CASE WHEN count(next_at) = count(*)
        THEN (epoch_us(max(next_at)) - epoch_us(min(exported_at))) / 3.6e9 END AS hours
    FROM numbered WHERE state = 'ABERTO' GROUP BY id, stay, stage_label)
SELECT stage_label AS stage, count(hours) AS n_finished, {count_where("hours IS NULL")} AS n_ongoing,
    avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM stays GROUP BY ALL"""

STAGE_TRANSITIONS = f"""WITH {SNAPSHOTS}, steps AS (
    SELECT id, origin_label, CASE state WHEN 'GANHO' THEN 'won' WHEN 'PERDIDO' THEN 'lost' ELSE stage_label END AS here,
        lead(here) OVER {DEAL_WINDOW} AS there
    FROM snapshots)
SELECT origin_label AS origin, here AS from_state, there AS to_state, count(*) AS n_moves,
    count(DISTINCT id) AS n_deals, count(*) / sum(count(*)) OVER (PARTITION BY origin_label, here) AS share
FROM steps WHERE here != there GROUP BY origin_label, here, there"""

MONTH_END_FUNNEL = f"""WITH {SNAPSHOTS}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(exported_at)), max(exported_at), INTERVAL 1 MONTH))
        AS first_day
    FROM snapshots),
states AS (
    SELECT first_day, state, stage_label, amount, exported_at
    FROM months JOIN snapshots ON exported_at < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY first_day, id ORDER BY exported_at DESC, snapshot_id DESC) = 1)
SELECT first_day::DATE AS month, stage_label AS stage, count(*) AS open_deals, {sum_where("amount")} AS open_value,
    {count_where("exported_at < first_day")} AS carried_over
FROM states WHERE state = 'ABERTO' GROUP BY first_day, stage_label"""
