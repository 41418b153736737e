"""DuckDB reference queries for the reports."""

from funnelhouse.layouts import CHOICE_QUESTIONS
from funnelhouse.plans.expected_sql import (
    CLOSER_DEALS,
    DEALS,
    count_where,
    label,
    standardised,
    sum_where,
    sql_string_list,
    trimmed,
)

_WON = "state = 'GANHO'"
_LOST = "state = 'PERDIDO'"
_CLOSED = "state IN ('GANHO', 'PERDIDO')"
_OUTCOMES = f"count(*) AS n_deals, {count_where(_CLOSED)} AS n_closed, {count_where(_WON)} AS n_won"

FUNNEL_SUMMARY = f"""WITH {DEALS}
SELECT coalesce(origin_label, 'all') AS origin, coalesce(stage_label, 'all') AS stage, count(*) AS n_deals,
    {count_where("state = 'ABERTO'")} AS n_open, {count_where(_WON)} AS n_won, {count_where(_LOST)} AS n_lost,
    count(DISTINCT (nome, email_label)) AS n_customers, {sum_where("amount", _WON)} AS won_value,
    n_won / nullif(n_won + n_lost, 0) AS win_rate
FROM deals GROUP BY CUBE (origin_label, stage_label) HAVING count(*) > 0"""

LOSS_REASONS = f"""WITH {DEALS}, counted AS (
    SELECT origin_label, stage_label, {label("lost_status")} AS reason, count(*) AS n_lost,
        {sum_where("amount")} AS lost_value
    FROM deals WHERE {_LOST} GROUP BY ALL)
SELECT origin_label AS origin, stage_label AS stage,
    row_number() OVER (place ORDER BY n_lost DESC, reason) AS reason_rank,
    reason, n_lost, lost_value, n_lost / sum(n_lost) OVER place AS share
FROM counted WINDOW place AS (PARTITION BY origin_label, stage_label) QUALIFY reason_rank <= 3"""

TAG_PERFORMANCE = f"""WITH {DEALS},
pieces AS (SELECT id, state, amount, unnest(string_split({standardised("tags")}, ',')) AS piece FROM deals),
tagged AS (SELECT DISTINCT id, state, amount, {trimmed("piece")} AS tag FROM pieces),
rates AS (
    SELECT tag, {_OUTCOMES}, {sum_where("amount", _WON)} AS won_value, n_won / nullif(n_closed, 0) AS win_rate
    FROM tagged WHERE tag != '' GROUP BY tag)
SELECT *, win_rate / (SELECT nullif(avg(({_WON})::INT), 0) FROM deals WHERE {_CLOSED}) AS lift FROM rates"""

FORM_ANSWER_CONVERSION = f"""WITH {DEALS}, given AS (
    SELECT state, amount, unnest([{sql_string_list(CHOICE_QUESTIONS)}]) AS question,
        unnest([{", ".join(CHOICE_QUESTIONS)}]) AS written
    FROM deals)
SELECT question, coalesce(nullif({standardised("written")}, ''), 'unanswered') AS answer, {_OUTCOMES},
    count(*) / (SELECT count(*) FROM deals) AS share, n_won / nullif(n_closed, 0) AS win_rate,
    avg(amount) FILTER ({_WON}) AS mean_won_value
FROM given GROUP BY question, answer"""

COHORT_CONVERSION = f"""WITH {DEALS}
SELECT date_trunc('month', created_on)::DATE AS cohort_month, origin_label AS origin, count(*) AS n_deals,
    {count_where(_WON)} AS n_won,
    {", ".join(f"{count_where(f'{_WON} AND won_on - created_on BETWEEN 0 AND {n}')} AS won_{n}" for n in (7, 30, 90))},
    won_30 / n_deals AS rate_30
FROM deals WHERE created_on IS NOT NULL GROUP BY cohort_month, origin_label"""

SALES_CYCLE = f"""WITH {DEALS}
SELECT seller_email, seller_name, state AS status, count(taken) AS n_deals,
    {count_where("taken IS NULL")} AS n_unusable,
    avg(taken) AS mean_days, quantile_cont(taken, 0.5) AS median_days, quantile_cont(taken, 0.9) AS p90_days
FROM (SELECT *, CASE WHEN closed_on >= created_on THEN (closed_on - created_on)::DOUBLE END AS taken FROM deals)
WHERE {_CLOSED} GROUP BY seller_email, seller_name, state"""

DAILY_OPEN_DEALS = f"""WITH {DEALS}, used AS (
    SELECT origin_label AS origin, created_on, closed_on FROM deals
    WHERE created_on IS NOT NULL AND (state = 'ABERTO' OR closed_on >= created_on)),
calendar AS (
    SELECT origin,
        unnest(generate_series(min(created_on), max(coalesce(closed_on, created_on)), INTERVAL 1 DAY))::DATE AS day
    FROM used GROUP BY origin)
SELECT origin, day, {count_where("created_on = day")} AS n_opened, {count_where("closed_on = day")} AS n_closed,
    {count_where("created_on <= day AND (closed_on IS NULL OR closed_on > day)")} AS backlog,
    {count_where("day - created_on BETWEEN 0 AND 6")} AS opened_7d
FROM calendar JOIN used USING (origin) GROUP BY origin, day"""

TIME_TO_CLOSE_CURVE = f"""WITH {DEALS}, durations AS (
    SELECT origin_label AS origin, state,
        CASE WHEN state = 'ABERTO' THEN max(created_on) OVER () ELSE closed_on END - created_on AS days
    FROM deals),
closings AS (
    SELECT origin, days, (SELECT count(*) FROM durations r WHERE r.origin = d.origin AND r.days >= d.days) AS at_risk,
        {count_where(_WON)} AS n_won, {count_where(_LOST)} AS n_lost
    FROM durations d WHERE {_CLOSED} AND days >= 0 GROUP BY origin, days)
SELECT *, product(1 - (n_won + n_lost) / at_risk) OVER (PARTITION BY origin ORDER BY days) AS still_open
FROM closings"""

SELLER_MONTHLY_RANKING = f"""WITH {DEALS}, monthly AS (
    SELECT date_trunc('month', won_on)::DATE AS month, seller_email, seller_name, count(*) AS n_won,
        {sum_where("amount")} AS won_value
    FROM deals WHERE {_WON} AND won_on IS NOT NULL GROUP BY ALL)
SELECT m.*, rank() OVER (PARTITION BY m.month ORDER BY round(m.won_value, 2) DESC) AS value_rank,
    {sum_where("o.won_value", "o.month + INTERVAL 1 MONTH = m.month")} AS previous_value,
    {sum_where("o.won_value", "year(o.month) = year(m.month) AND o.month <= m.month")} AS year_to_date
FROM monthly m JOIN monthly o USING (seller_email, seller_name)
GROUP BY m.month, m.seller_email, m.seller_name, m.n_won, m.won_value"""

CUSTOMER_LIFETIME_VALUE = f"""WITH {DEALS}, {CLOSER_DEALS}, summed AS (
    SELECT nome, email_label AS email, {count_where("is_lead")} AS n_lead_deals,
        {count_where("NOT is_lead")} AS n_closer_deals, {count_where(_WON)} AS n_won,
        {sum_where("amount", _WON)} AS won_value, min(created_on) AS first_date, max(created_on) AS last_date
    FROM (SELECT *, true AS is_lead FROM deals UNION ALL BY NAME SELECT *, false AS is_lead FROM closer_deals)
    GROUP BY nome, email_label)
SELECT *, rank() OVER (ORDER BY round(won_value, 2) DESC) AS value_rank FROM summed"""

CLOSER_HANDOFF = f"""WITH {DEALS}, {CLOSER_DEALS}
SELECT c.id AS closer_id, l.id AS lead_id, l.origin_label AS origin,
    date_diff('second', l.created, c.created) AS handoff_seconds,
    count(l.id) OVER (PARTITION BY c.id) AS n_earlier_leads
FROM closer_deals c LEFT JOIN deals l ON l.address = c.address AND l.created <= c.created
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY l.created DESC, l.id DESC) = 1"""

ORIGIN_ATTRIBUTION = f"""WITH {DEALS},
used AS (FROM deals WHERE address IS NOT NULL AND created IS NOT NULL),
touches AS (
    SELECT t.origin_label, s.amount, t.id = s.id AS is_last, count(*) OVER (PARTITION BY s.id) AS n_touches,
        row_number() OVER (PARTITION BY s.id ORDER BY t.created, t.id) = 1 AS is_first
    FROM used s JOIN used t ON t.address = s.address AND (t.created, t.id) <= (s.created, s.id)
    WHERE s.state = 'GANHO' AND s.amount IS NOT NULL)
SELECT origin_label AS origin, {sum_where("amount", "is_first")} AS first_touch,
    {sum_where("amount", "is_last")} AS last_touch, {sum_where("amount / n_touches")} AS linear
FROM (SELECT DISTINCT origin_label FROM used) LEFT JOIN touches USING (origin_label) GROUP BY origin_label"""
