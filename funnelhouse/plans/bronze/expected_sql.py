"""DuckDB reference queries that define the expected output of the bronze jobs."""

from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.plans.expected_sql import (
    amount,
    count_where,
    filled,
    integer,
    standardised,
    sql_string_list,
    trimmed,
)


def _fields(record: str) -> str:
    raw_fields = (
        f"""regexp_extract_all(',' || {record}, ',((?:"[^"]*(?:"|$)|[^",])*)', 1)"""
    )
    return f"""list_transform({raw_fields}, lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def field(name: str) -> str:
    """Return a SQL expression that looks up a field in a ``records`` row by header name."""
    return filled(f"fields[list_position(header, '{name}')]")


CSV_FILES_CTE = rf"""csv_files AS (
    SELECT *, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(content, '^\x{{feff}}', ''), '(?:"[^"]*(?:"|$)|[^"\n])+'),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line != '') AS lines
    FROM export_files WHERE file_name LIKE '%.csv'),
headed AS (SELECT *, {_fields("lines[1]")} AS header FROM csv_files),
readable AS (FROM headed WHERE list_contains(header, 'id')),
current_files AS (
    FROM headed QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY modified_at DESC, file_id DESC) = 1),
record_lines AS (
    SELECT file_id, source_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM readable),
split_lines AS (SELECT *, {_fields("line")} AS fields FROM record_lines WHERE record_no > 0),
records AS (
    SELECT *, len(fields) > len(header) OR len(regexp_extract_all(line, '"')) % 2 = 1 AS is_bad FROM split_lines)"""

_REFRESHED_CTE = f"""{CSV_FILES_CTE}, refreshed AS (
    SELECT s.source_id, s.source_name,
        CASE WHEN c.file_id IS NULL THEN 'no_file' WHEN r.file_id IS NULL THEN 'unreadable'
            ELSE 'stored' END AS outcome,
        c.file_id, len(r.header) AS n_columns,
        CASE WHEN r.file_id IS NOT NULL THEN coalesce(n.good, 0) END AS n_records,
        CASE WHEN r.file_id IS NOT NULL THEN coalesce(n.bad, 0) END AS n_bad,
        strlen(r.content) AS n_bytes
    FROM export_sources s
    LEFT JOIN current_files c ON c.source_id = s.source_id
    LEFT JOIN readable r ON r.file_id = c.file_id
    LEFT JOIN (
        SELECT file_id, {count_where("NOT is_bad")} AS good, {count_where("is_bad")} AS bad FROM records GROUP BY ALL
    ) n ON n.file_id = c.file_id)"""

_CSS_CLASSES = (
    "lead-item",
    "deal-item",
    "business-item",
    "opportunity-item",
    "card",
    "item",
)
_CSS_CLASS_CONDITIONS = ", ".join(
    rf"regexp_matches(css_class, '(^|\s){name}(\s|$)')" for name in _CSS_CLASSES
)
_CARDS_CTE = rf"""blocks AS (
    SELECT capture_id, block_no, {trimmed("text")} AS body,
        [data_cy LIKE '%deal%', data_cy LIKE '%lead%', {_CSS_CLASS_CONDITIONS}] AS matches
    FROM (SELECT DISTINCT * FROM page_blocks)),
paged AS (
    SELECT *, min(list_position(matches, true)) OVER (PARTITION BY capture_id)::BIGINT AS pattern_no,
        row_number() OVER (PARTITION BY capture_id ORDER BY block_no) AS place
    FROM blocks),
hits AS (
    SELECT capture_id, block_no, row_number() OVER (PARTITION BY capture_id ORDER BY block_no) AS hit_no, body
    FROM paged
    WHERE pattern_no IS NULL AND place <= 200 AND length(body) > 10
        AND regexp_matches(lower(body), 'lead|negócio|oportunidade|cliente|forms')
    QUALIFY hit_no <= 20),
chosen AS (
    SELECT capture_id, hit_no AS id, body FROM hits
    UNION ALL
    SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY block_no), body
    FROM paged WHERE matches[pattern_no]),
card_lines AS (
    SELECT capture_id, id, left(split_part(body, chr(10), 1), 50) AS nome,
        list_filter(string_split(body, chr(10)),
            lambda l: regexp_matches(lower(l), 'ganho|won|perdido|lost'))[-1] AS said,
        list_filter(string_split(body, chr(10)),
            lambda l: contains(lower(l), 'r$') AND NOT regexp_matches(lower(l), 'ganho|won|perdido|lost'))[-1] AS price
    FROM chosen WHERE length(body) > 5),
cards AS (
    SELECT capture_id, id, nome, replace(lower(nome), ' ', '') || '@email.com' AS email,
        CASE WHEN said IS NULL THEN 'Aberto' WHEN regexp_matches(lower(said), 'ganho|won') THEN 'Ganho'
            ELSE 'Perdido' END AS status,
        coalesce({trimmed("price")}, 'R$0') AS valor, 'Forms' AS origem, '2024-01-27' AS data_captura,
        current_url AS url_origem
    FROM card_lines LEFT JOIN page_captures USING (capture_id))"""

BRONZE_REFRESH = f"WITH {_REFRESHED_CTE} FROM refreshed"

BRONZE_COLLECT_WITH_FALLBACK = f"""WITH {_REFRESHED_CTE}, {_CARDS_CTE},
last_captures AS (
    FROM page_captures
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY captured_at DESC, capture_id DESC) = 1),
fallbacks AS (
    SELECT source_id, capture_id, (SELECT count(*) FROM cards WHERE cards.capture_id = l.capture_id) AS n_cards
    FROM last_captures l WHERE capture_id IN (SELECT capture_id FROM chosen))
SELECT r.source_id,
    CASE WHEN outcome = 'stored' THEN 'export' WHEN capture_id IS NULL THEN 'failed' ELSE 'cards' END AS method,
    CASE WHEN outcome = 'stored' THEN file_id END AS file_id, capture_id, coalesce(n_records, n_cards) AS n_rows
FROM refreshed r LEFT JOIN fallbacks f ON f.source_id = r.source_id AND outcome != 'stored'"""

BRONZE_LEAD_CARDS = f"WITH {_CARDS_CTE} FROM cards"

KEYWORD_BLOCKS = (
    f"WITH {_CARDS_CTE} SELECT capture_id, block_no, hit_no, body AS text FROM hits"
)

PAGE_PATTERN_CHOICE = f"""WITH {_CARDS_CTE}
SELECT capture_id, count(*) AS n_blocks, pattern_no, {count_where("matches[pattern_no]")} AS n_matched,
    {count_where("list_contains(matches, true) AND matches[pattern_no] IS NOT TRUE")} AS n_passed_over
FROM paged GROUP BY capture_id, pattern_no"""

CAPTURE_COMPLETENESS = rf"""WITH {_CARDS_CTE}, counted AS (SELECT capture_id, count(*) AS n FROM cards GROUP BY ALL)
SELECT capture_id, source_id, coalesce(contains(current_url, url), false) AS url_ok,
    try_cast(replace(regexp_extract(total_text, '\d+(\.\d\d\d)*'), '.', '') AS BIGINT) AS stated_total,
    coalesce(n, 0) AS n_cards, stated_total - n_cards AS shortfall
FROM page_captures LEFT JOIN export_sources USING (source_id) LEFT JOIN counted USING (capture_id)"""

_SCAN_COLUMNS = (
    "id",
    "created_at",
    "name",
    "email",
    "ddi",
    "phone",
    "status",
    "stage",
    "origin",
    "value",
    "deal_notes",
)
CSV_EXPORT_SCAN = f"""WITH {CSV_FILES_CTE}
SELECT file_id, record_no, is_bad, {", ".join(f"CASE WHEN NOT is_bad THEN {field(n)} END AS {n}" for n in _SCAN_COLUMNS)}
FROM records"""

CSV_HEADER_DRIFT = f"""WITH {CSV_FILES_CTE}, checked AS (
    SELECT file_id, source_id, header,
        CASE WHEN layout = 'closer' THEN [{sql_string_list(CLOSER.columns)}] ELSE [{sql_string_list(LEADS.columns)}] END AS expected
    FROM readable JOIN export_sources USING (source_id)),
names AS (SELECT *, unnest(list_distinct(header || expected)) AS column_name FROM checked),
problems AS (
    SELECT *, 'missing' AS problem FROM names WHERE NOT list_contains(header, column_name)
    UNION ALL SELECT *, 'unmapped' FROM names WHERE NOT list_contains(expected, column_name)
    UNION ALL SELECT *, 'collision' FROM names
    WHERE len(list_filter(header, lambda h: lower(h) = lower(column_name))) > 1)
SELECT file_id, source_id, column_name, problem,
    column_name IN ('name', 'email', 'user_email', 'user_name', 'origin', 'stage') AS is_join_key
FROM problems"""

EXPORT_DIFF = f"""WITH {CSV_FILES_CTE}, aged AS (
    SELECT file_id, row_number() OVER (PARTITION BY source_id ORDER BY modified_at DESC, file_id DESC) AS age
    FROM readable QUALIFY count(*) OVER (PARTITION BY source_id) > 1),
states AS (
    SELECT source_id, age, {integer(field("id"))} AS id, {standardised(field("status"))} AS status,
        {standardised(field("stage"))} AS stage, {amount(field("value"))} AS value
    FROM records JOIN aged USING (file_id) WHERE NOT is_bad AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, id))
SELECT source_id, id,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.status AS old_status, n.status AS new_status, o.stage AS old_stage, n.stage AS new_stage,
    o.value AS old_value, n.value AS new_value
FROM (FROM states WHERE age = 2) o FULL JOIN (FROM states WHERE age = 1) n USING (source_id, id)
WHERE o.age IS NULL OR n.age IS NULL OR (o.status, o.stage, o.value) IS DISTINCT FROM (n.status, n.stage, n.value)"""

_OVERVIEW_COLUMNS = "row_no, id, created_at, name, email, status, stage, value"
_EXPORTS_UNION = """(
    SELECT 'leads' AS source, * FROM lead_export UNION ALL BY NAME SELECT 'closer' AS source, * FROM closer_export)"""

MULTI_SOURCE_UNION = f"""
SELECT source, {_OVERVIEW_COLUMNS}, user_email, origin, utm_campaign, segment, city, state FROM {_EXPORTS_UNION}"""

EXPORT_PREVIEW = f"""
SELECT source, {_OVERVIEW_COLUMNS} FROM {_EXPORTS_UNION} QUALIFY row_number() OVER (PARTITION BY source ORDER BY row_no) <= 5"""

STATUS_FILTER = f"""
SELECT source, row_no, id, spelling AS status, stage, value
FROM {_EXPORTS_UNION} e JOIN (VALUES ('Aberto'), ('Ganho'), ('Perdido')) known(spelling)
    ON upper(spelling) = {standardised("e.status")}"""

_OUTPUT_FIELDS = ", ".join(
    filled(f'"{column}"')
    for column in [*LEADS.columns, "utm_campaign"]
    if column != "id"
)
CSV_EXPORT_WRITE = rf"""
SELECT row_no, csv_record, length(csv_record) AS n_chars, strlen(csv_record) AS n_bytes FROM (
    SELECT row_no, array_to_string(list_transform([id::VARCHAR, {_OUTPUT_FIELDS}], lambda v:
        CASE WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"' ELSE coalesce(v, '') END
    ), ',') AS csv_record
    FROM lead_export)"""

_TOKEN_DIGITS = r"array_to_string(regexp_extract_all(token, '\p{Nd}'), '')"
_HAS_ENOUGH_DIGITS = f"coalesce(length({_TOKEN_DIGITS}) >= 6, false)"
_CODE = f"CASE WHEN {_HAS_ENOUGH_DIGITS} THEN left({_TOKEN_DIGITS}, 6) END"

LATEST_TOKEN_ROWS = "FROM access_tokens QUALIFY data_token = max(data_token) OVER ()"

LATEST_ACCESS_CODE = f"""
SELECT token, data_token, count(*) OVER () AS n_tied, left(token, 10) AS preview, {_HAS_ENOUGH_DIGITS} AS is_valid, {_CODE} AS code
FROM ({LATEST_TOKEN_ROWS}) ORDER BY token NULLS LAST LIMIT 1"""

LATEST_TOKEN_PER_ACCOUNT = f"""
SELECT account_id, token, data_token, {_CODE} AS code, count(*) OVER account AS n_tokens,
    {count_where(f"NOT {_HAS_ENOUGH_DIGITS}")} OVER account AS n_unusable
FROM (SELECT DISTINCT * FROM access_tokens WHERE data_token IS NOT NULL)
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY data_token DESC, token NULLS LAST) = 1"""

INBOX_ACCESS_CODE = rf"""
SELECT account_id, message_id, received_at,
    nullif(CASE WHEN bold_text IS NULL THEN regexp_extract(body, '\b\d\d\d-\d\d\d\b')
        ELSE {trimmed("bold_text")} END, '') AS code,
    CASE WHEN code IS NULL THEN NULL WHEN bold_text IS NULL THEN 'body' ELSE 'bold' END AS found_in
FROM inbox_messages
WHERE sender_title LIKE '%acesso@crm.example%' OR sender_text LIKE '%acesso@crm.example%'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY received_at DESC, message_id DESC) = 1"""
