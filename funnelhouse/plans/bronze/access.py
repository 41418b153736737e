"""Extract sign-in codes for the collector's own accounts from the token log or their mailboxes."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.functions.text import null_if_empty, trimmed
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.sources.tables import query_tables, read_table

CRM_SENDER = "acesso@crm.example"
CODE_LENGTH = 6
PREVIEW_LENGTH = 10

LATEST_TOKEN_QUERY = """
    SELECT token, data_token, account_id
    FROM access_tokens
    WHERE data_token = (SELECT max(data_token) FROM access_tokens)
"""

# The code is a token's first six Unicode decimal digits, or null if it has fewer.
_TOKEN_DIGITS = r"regexp_replace(token, '\\P{Nd}+', '')"
_TOKEN_CODE = f"if(length({_TOKEN_DIGITS}) >= {CODE_LENGTH}, left({_TOKEN_DIGITS}, {CODE_LENGTH}), NULL)"
# Matches a code such as 123-456 that is not part of a longer word or number.
_EMAIL_CODE_PATTERN = literal(r"(?<!\w)[0-9]{3}-[0-9]{3}(?!\w)")


def latest_token_rows(
    spark: SparkSession, data_dir: str, sql: str = LATEST_TOKEN_QUERY
) -> DataFrame:
    """Run ``sql`` against ``access_tokens``. The default query returns all rows with the latest timestamp."""
    return query_tables(spark, data_dir, sql, ["access_tokens"])


def latest_access_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently logged token and its six-digit code, if any.

    Timestamp ties are broken by taking the smallest token, and ``n_tied`` counts the tied rows. Returns no rows if
    the log is empty.
    """
    return (
        latest_token_rows(spark, data_dir)
        .groupBy("data_token")
        .agg(*named_columns(token="min(token)", n_tied="count(*)"))
        .select(
            "token",
            "data_token",
            "n_tied",
            *named_columns(
                preview=f"left(token, {PREVIEW_LENGTH})",
                is_valid=f"{_TOKEN_CODE} IS NOT NULL",
                code=_TOKEN_CODE,
            ),
        )
    )


def latest_token_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest token and code, with counts of all its tokens and of those without a code."""
    return (
        read_table(spark, data_dir, "access_tokens")
        .filter("data_token IS NOT NULL")
        .distinct()
        .groupBy("account_id", "data_token")
        .agg(
            *named_columns(
                token="min(token)",
                n_tokens="count(*)",
                n_unusable=f"count_if({_TOKEN_CODE} IS NULL)",
            )
        )
        .groupBy("account_id")
        .agg(
            *named_columns(
                token="max_by(token, data_token)",
                data_token="max(data_token)",
                n_tokens="sum(n_tokens)",
                n_unusable="sum(n_unusable)",
            )
        )
        .select(
            "account_id",
            "token",
            "data_token",
            *named_columns(code=_TOKEN_CODE),
            "n_tokens",
            "n_unusable",
        )
    )


def inbox_access_code(
    spark: SparkSession, data_dir: str, sender: str = CRM_SENDER
) -> DataFrame:
    """Extract the code from each mailbox's latest CRM email: the bold text if present, else the first body match."""
    body_code_expr = f"regexp_extract(body, {_EMAIL_CODE_PATTERN}, 0)"
    messages = (
        read_table(spark, data_dir, "inbox_messages")
        .filter(
            f"contains(sender_title, {literal(sender)}) OR contains(sender_text, {literal(sender)})"
        )
        .select(
            "account_id",
            "message_id",
            "received_at",
            *named_columns(
                code=null_if_empty(
                    f"coalesce({trimmed('bold_text')}, {body_code_expr})"
                ),
                looked_in="if(bold_text IS NULL, 'body', 'bold')",
            ),
        )
    )
    return get_latest_records(
        messages, ["account_id"], ["received_at", "message_id"]
    ).selectExpr(
        "account_id",
        "message_id",
        "received_at",
        "code",
        "if(code IS NULL, NULL, looked_in) AS found_in",
    )
