"""DuckDB reference queries for the identity jobs whose results can be expressed in SQL."""

from funnelhouse.plans.expected_sql import (
    DEALS,
    count_where,
    digits,
    standardised,
    sum_where,
)

SHARED_PHONES = f"""WITH {DEALS}
SELECT number AS phone, count(DISTINCT address) AS n_addresses, min(address) AS first_address, count(*) AS n_deals,
    count(DISTINCT (seller_email, seller_name)) AS n_sellers,
    {count_where(f"{standardised('duplicate_phone')} = 'TRUE'")} AS n_flagged
FROM (SELECT *, {digits("complete_phone")} AS number FROM deals)
WHERE number IS NOT NULL GROUP BY number HAVING n_addresses > 1"""

_CLUSTERS = f"""RECURSIVE {DEALS}, holds AS MATERIALIZED (
    SELECT id, unnest(['mail ' || address, 'phone ' || {digits("complete_phone")}, 'doc ' || {digits("doc")}]) AS item
    FROM deals),
together AS MATERIALIZED (
    SELECT DISTINCT a.item, b.item AS other FROM holds a JOIN holds b USING (id)
    WHERE a.item IS NOT NULL AND b.item IS NOT NULL),
reach(item, other) AS (
    FROM together UNION SELECT r.item, t.other FROM reach r JOIN together t ON t.item = r.other),
smallest AS (SELECT r.item, min(h.id) AS first_id FROM reach r JOIN holds h ON h.item = r.other GROUP BY ALL),
clusters AS (
    SELECT id, coalesce(min(first_id), id) AS cluster_id FROM holds LEFT JOIN smallest USING (item) GROUP BY id)"""

CUSTOMER_IDENTITY_CLUSTERS = f"""WITH {_CLUSTERS}
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters"""

GOLDEN_CUSTOMER = f"""WITH {_CLUSTERS}, members AS (
    SELECT *, nullif({standardised("name")}, '') AS spelling, {digits("complete_phone")} AS number,
        count(*) OVER (PARTITION BY cluster_id, spelling) AS votes
    FROM deals JOIN clusters USING (id))
SELECT cluster_id, first(spelling ORDER BY votes DESC, spelling) FILTER (spelling IS NOT NULL) AS nome,
    last(address ORDER BY row_no) FILTER (address IS NOT NULL) AS email,
    last(number ORDER BY row_no) FILTER (number IS NOT NULL) AS phone, count(*) AS n_deals,
    count(DISTINCT (m.nome, email_label)) AS n_customers, {sum_where("amount", "state = 'GANHO'")} AS won_value
FROM members m GROUP BY cluster_id"""
