"""Time-to-close reports. Deals are pre-aggregated by day, so window partition sizes are bounded by the date range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import month_start
from funnelhouse.plans.deals import CLOSED, CLOSED_ON, LOST, OPEN, WON, read_lead_deals
from funnelhouse.sources.storage import materialize

CONVERSION_WINDOWS = (7, 30, 90)


def _read_deal_durations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deals with ``created_on`` and ``days`` to close, which is null unless closed on or after creation."""
    days_expr = f"datediff({CLOSED_ON}, created_on)"
    deals = read_lead_deals(
        spark, data_dir, "status", "created_on", "won_on", "lost_on", *columns
    )
    return deals.selectExpr(
        *columns,
        "status",
        "created_on",
        f"if({days_expr} >= 0, {days_expr}, NULL) AS days",
    )


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals won within 7, 30 and 90 days of creation, by monthly cohort and origin."""
    conversion_aggs = {
        f"won_{days}": f"count_if({WON} AND days BETWEEN 0 AND {days})"
        for days in CONVERSION_WINDOWS
    }
    return (
        read_lead_deals(spark, data_dir, "origin", "status", "created_on", "won_on")
        .filter("created_on IS NOT NULL")
        .selectExpr("*", "datediff(won_on, created_on) AS days")
        .groupBy(*named_columns(cohort_month=month_start("created_on")), "origin")
        .agg(
            *named_columns(
                n_deals="count(*)", n_won=f"count_if({WON})", **conversion_aggs
            )
        )
        .selectExpr("*", "won_30 / n_deals AS rate_30")
    )


def sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to win or lose per seller. Exact percentiles need only one counter per distinct duration."""
    return (
        _read_deal_durations(spark, data_dir, "seller_email", "seller_name")
        .filter(CLOSED)
        .groupBy("seller_email", "seller_name", "status")
        .agg(
            *named_columns(
                n_deals="count(days)",
                n_unusable="count_if(days IS NULL)",
                mean_days="avg(days)",
                median_days="percentile(days, array(0.5, 0.9))[0]",
                p90_days="percentile(days, array(0.5, 0.9))[1]",
            )
        )
    )


def daily_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per origin: deals opened, deals closed, backlog and rolling 7-day openings."""
    origin_window = "PARTITION BY origin ORDER BY day"
    return (
        _read_deal_durations(spark, data_dir, "origin")
        .filter(f"{OPEN} OR days IS NOT NULL")
        .selectExpr(
            "origin",
            "stack(2, created_on, 1, 0, date_add(created_on, days), 0, 1) AS (day, opened, closed)",
        )
        .filter("day IS NOT NULL")
        .groupBy("origin", "day")
        .agg(*named_columns(n_opened="sum(opened)", n_closed="sum(closed)"))
        .selectExpr(
            "*",
            f"coalesce(datediff(lead(day) OVER ({origin_window}), day), 1) AS n_days",
        )
        .selectExpr("*", "explode(sequence(0, n_days - 1)) AS quiet")
        .selectExpr(
            "origin",
            "date_add(day, quiet) AS day",
            "if(quiet = 0, n_opened, 0) AS n_opened",
            "if(quiet = 0, n_closed, 0) AS n_closed",
        )
        .selectExpr(
            "*",
            f"sum(n_opened - n_closed) OVER ({origin_window}) AS backlog",
            f"sum(n_opened) OVER ({origin_window} ROWS 6 PRECEDING) AS opened_7d",
        )
    )


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per origin: the share of deals still open by days since creation.

    Open deals are right-censored at the latest deal creation date.
    """
    counts = materialize(
        _read_deal_durations(spark, data_dir, "origin")
        .groupBy(
            "origin",
            "status",
            "days",
            *named_columns(created_on="if(days IS NULL, created_on, NULL)"),
        )
        .agg(*named_columns(n="count(*)", newest="max(created_on)"))
    )
    origin_window = Window.partitionBy("origin")
    return (
        counts.withColumn("horizon", counts.selectExpr("max(newest)").scalar())
        .selectExpr(
            "origin",
            "status",
            "n",
            f"bigint(if({OPEN}, datediff(horizon, created_on), days)) AS days",
        )
        .filter("days IS NOT NULL")
        .groupBy("origin", "days")
        .agg(
            *named_columns(
                n_ending="sum(n)",
                n_won=f"sum(if({WON}, n, 0))",
                n_lost=f"sum(if({LOST}, n, 0))",
            )
        )
        .withColumn(
            "at_risk", F.sum("n_ending").over(origin_window.orderBy(desc("days")))
        )
        .filter("n_won + n_lost > 0")
        .withColumn(
            "still_open",
            product(expr("1 - (n_won + n_lost) / at_risk")).over(
                origin_window.orderBy("days")
            ),
        )
        .select("origin", "days", "at_risk", "n_won", "n_lost", "still_open")
    )
