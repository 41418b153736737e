"""Short-term lead volume forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.plans.deals import read_lead_deals
from funnelhouse.sources.storage import materialize

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Prior strength, in deals, for shrinking each origin's weekday distribution towards that of all origins pooled.
POOLED_PATTERN_WEIGHT = 500


def lead_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    n_days: int = 28,
) -> DataFrame:
    """Forecast daily new deals per origin from ``first_day``, alongside actuals and a seasonal naive baseline.

    The forecast is the origin's exponentially smoothed weekly volume multiplied by its weekday share. It uses only
    deals created before ``first_day``. The baseline repeats the daily counts of the week before ``first_day``.
    """
    daily_counts = materialize(
        read_lead_deals(spark, data_dir, "origin", "created_on")
        .groupBy(
            "origin", *named_columns(offset=f"datediff(created_on, DATE '{first_day}')")
        )
        .agg(*named_columns(n="count(*)"))
        .selectExpr("*", "pmod(offset, 7) AS weekday")
    )
    history_df = daily_counts.filter("offset < 0").selectExpr(
        "*", "(-offset - 1) DIV 7 AS weeks_back"
    )

    def sum_by_weekday(count_expr: str) -> str:
        return f"array({', '.join(f'sum(if(weekday = {weekday}, {count_expr}, 0))' for weekday in range(7))})"

    pooled_stats = history_df.selectExpr(
        f"struct({sum_by_weekday('n')} AS pattern, sum(n) AS n_deals)"
    ).scalar()
    total_weight = (
        f"(1 - pow({WEEKLY_DECAY}, max(weeks_back) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    pooled_share = "pooled.pattern[offset % 7] / pooled.n_deals"
    weekday_share = f"(pattern[offset % 7] + {POOLED_PATTERN_WEIGHT} * {pooled_share}) / (n_deals + {POOLED_PATTERN_WEIGHT})"
    return (
        history_df.groupBy("origin")
        .agg(
            *named_columns(
                weekly=f"sum(n * pow({WEEKLY_DECAY}, weeks_back)) / ({total_weight})",
                pattern=sum_by_weekday("n"),
                n_deals="sum(n)",
                last_week=sum_by_weekday("if(weeks_back = 0, n, 0)"),
            )
        )
        .withColumn("pooled", pooled_stats)
        .selectExpr("*", f"explode(sequence(0, {n_days - 1})) AS offset")
        .join(daily_counts, ["origin", "offset"], "left")
        .select(
            "origin",
            *named_columns(
                day=f"date_add(DATE '{first_day}', offset)",
                actual="coalesce(n, 0)",
                baseline="last_week[offset % 7]",
                forecast=f"weekly * {weekday_share}",
            ),
        )
    )
