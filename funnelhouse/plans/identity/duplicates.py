"""Detect potential duplicate contacts."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.text import standardised
from funnelhouse.operators.edit_distance import near_spellings
from funnelhouse.operators.similarity import find_similar_pairs
from funnelhouse.plans.deals import read_lead_deals, lead_rows, select_derived_columns


def _count_name_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_rows`` and ``first_row`` for each distinct pair of standardized ``name`` and email ``address``."""
    return (
        select_derived_columns(
            lead_rows(spark, data_dir), "row_no", "address", name=standardised("name")
        )
        .groupBy("address", "name")
        .agg(*named_columns(n_rows="count(*)", first_row="min(row_no)"))
        .filter("address IS NOT NULL AND name IS NOT NULL")
    )


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by multiple email addresses, and count their deals flagged as duplicates by the CRM."""
    duplicate_flag_expr = standardised("duplicate_phone")
    return (
        read_lead_deals(
            spark,
            data_dir,
            "phone",
            "address",
            "seller_email",
            "seller_name",
            flag=duplicate_flag_expr,
        )
        .filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(
            *named_columns(
                n_addresses="count(DISTINCT address)",
                first_address="min(address)",
                n_deals="count(*)",
                n_sellers="count(DISTINCT seller_email, seller_name)",
                n_flagged="count_if(flag = 'TRUE')",
            )
        )
        .filter("n_addresses > 1")
    )


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs with the same email and an edit distance of 1 or 2. Such typos create duplicate customers."""
    names_df = (
        _count_name_address_pairs(spark, data_dir)
        .filter("name != ''")
        .drop("first_row")
    )
    return near_spellings(names_df, group="address", text="name").selectExpr(
        "address",
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.n_rows AS rows_a",
        "b.n_rows AS rows_b",
    )


def similar_customers(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match customers on their concatenated name and email, identifying each by its first row number."""
    customer_texts_df = _count_name_address_pairs(spark, data_dir).selectExpr(
        "first_row AS id", "concat(name, ' ', address) AS text"
    )
    return find_similar_pairs(customer_texts_df, threshold).toDF(
        "row_a", "row_b", "similarity"
    )
