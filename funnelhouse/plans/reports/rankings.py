"""Seller and customer rankings by won value."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import month_start, total
from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.operators.columns import union_tagged
from funnelhouse.operators.ranking import rank_descending
from funnelhouse.plans.deals import WON, deduplicate_deals, read_lead_deals
from funnelhouse.sources.tables import read_table

# Floating-point sums vary slightly with summation order, so round to cents before ranking.
_ROUNDED_WON_VALUE = "round(won_value, 2)"


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by won value within each month, including previous-month and year-to-date totals."""
    seller_window = "PARTITION BY seller_email, seller_name ORDER BY month"
    seller_year_window = (
        "PARTITION BY seller_email, seller_name, year(month) ORDER BY month"
    )
    monthly = (
        read_lead_deals(
            spark, data_dir, "seller_email", "seller_name", "status", "value", "won_on"
        )
        .filter(f"{WON} AND won_on IS NOT NULL")
        .groupBy(
            *named_columns(month=month_start("won_on")), "seller_email", "seller_name"
        )
        .agg(*named_columns(n_won="count(*)", won_value=total("value")))
        .select(
            "*",
            *named_columns(
                previous_value=f"if(lag(month) OVER ({seller_window}) = add_months(month, -1),"
                f" lag(won_value) OVER ({seller_window}), 0)",
                year_to_date=f"sum(won_value) OVER ({seller_year_window})",
            ),
        )
    )
    return rank_descending(
        monthly,
        ["month"],
        _ROUNDED_WON_VALUE,
        ["seller_email", "seller_name"],
        "value_rank",
    ).select(
        "month",
        "seller_email",
        "seller_name",
        "n_won",
        "won_value",
        "value_rank",
        "previous_value",
        "year_to_date",
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by won value across both exports, with deal and win counts and first and last contact dates."""
    columns = ("nome", "email", "status", "value", "created_on")
    deals_by_source = {
        LEADS.name: read_lead_deals(spark, data_dir, *columns),
        CLOSER.name: deduplicate_deals(
            read_table(spark, data_dir, "closer_export"), *columns
        ),
    }
    customers = (
        union_tagged(deals_by_source, "source")
        .groupBy("nome", "email")
        .agg(
            *named_columns(
                n_lead_deals=f"count_if(source = '{LEADS.name}')",
                n_closer_deals=f"count_if(source = '{CLOSER.name}')",
                n_won=f"count_if({WON})",
                won_value=total("value", WON),
                first_date="min(created_on)",
                last_date="max(created_on)",
            )
        )
    )
    return rank_descending(
        customers, [], _ROUNDED_WON_VALUE, ["nome", "email"], "value_rank"
    )
