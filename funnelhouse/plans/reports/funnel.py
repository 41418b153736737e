"""Deal conversion reports by origin, stage, tag and form answer."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literals, named_columns
from funnelhouse.functions.measures import safe_divide, total
from funnelhouse.functions.text import null_if_empty, standardised, trimmed
from funnelhouse.layouts import CHOICE_QUESTIONS
from funnelhouse.plans.deals import CLOSED, LOST, OPEN, WON, label_expr, read_lead_deals
from funnelhouse.sources.storage import materialize

_OUTCOME_COUNTS = {
    "n_deals": "count(*)",
    "n_closed": f"count_if({CLOSED})",
    "n_won": f"count_if({WON})",
}


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals, distinct customers, wins and won value by origin and stage, with subtotals labelled ``all``."""
    return (
        read_lead_deals(
            spark, data_dir, "origin", "stage", "nome", "email", "status", "value"
        )
        .cube("origin", "stage")
        .agg(
            *named_columns(
                n_deals="count(*)",
                n_open=f"count_if({OPEN})",
                n_won=f"count_if({WON})",
                n_lost=f"count_if({LOST})",
                n_customers="count(DISTINCT nome, email)",
                won_value=total("value", WON),
            )
        )
        .fillna({"origin": "all", "stage": "all"})
        .select("*", *named_columns(win_rate=safe_divide("n_won", "n_won + n_lost")))
    )


def loss_reasons(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the most common loss reasons per origin and stage, with each reason's share of the group's losses."""
    reason_stats = materialize(
        read_lead_deals(
            spark,
            data_dir,
            "origin",
            "stage",
            "status",
            "value",
            reason=label_expr("lost_status"),
        )
        .filter(LOST)
        .groupBy("origin", "stage", "reason")
        .agg(*named_columns(n_lost="count(*)", lost_value=total("value")))
    )
    return (
        reason_stats.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY origin, stage ORDER BY n_lost DESC, reason) AS place",
        )
        .filter(f"place <= {top}")
        .join(
            reason_stats.groupBy("origin", "stage").agg(
                *named_columns(all_lost="sum(n_lost)")
            ),
            ["origin", "stage"],
        )
        .selectExpr("*", "bigint(place) AS reason_rank", "n_lost / all_lost AS share")
        .select(
            "origin", "stage", "reason_rank", "reason", "n_lost", "lost_value", "share"
        )
    )


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's win rate and its lift over the win rate of all closed deals."""
    tags_expr = f"array_remove(transform(split(coalesce(tags, ''), ','), _tag -> {trimmed('_tag')}), '')"
    # Add a null tag to every deal to compute the overall win rate in the same pass.
    tag_stats = materialize(
        read_lead_deals(spark, data_dir, "status", "value", tags=standardised("tags"))
        .selectExpr(
            "status", "value", f"explode(array_union({tags_expr}, array(NULL))) AS tag"
        )
        .groupBy("tag")
        .agg(*named_columns(**_OUTCOME_COUNTS, won_value=total("value", WON)))
        .select("*", *named_columns(win_rate=safe_divide("n_won", "n_closed")))
    )
    return (
        tag_stats.filter("tag IS NOT NULL")
        .withColumn(
            "overall", tag_stats.filter("tag IS NULL").select("win_rate").scalar()
        )
        .select(
            *tag_stats.columns, *named_columns(lift=safe_divide("win_rate", "overall"))
        )
    )


def form_answer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deals and the win rate for each answer to the form's choice questions.

    Raw answers are aggregated first, so only distinct values need to be standardised.
    """
    unpivot_expr = (
        f"posexplode(array({', '.join(CHOICE_QUESTIONS)})) AS (place, spelling)"
    )
    answer_stats = materialize(
        read_lead_deals(spark, data_dir, "status", "value", *CHOICE_QUESTIONS)
        .selectExpr("status", f"if({WON}, value, NULL) AS won_value", unpivot_expr)
        .groupBy("place", "spelling")
        .agg(
            *named_columns(
                **_OUTCOME_COUNTS,
                won_value="sum(won_value)",
                n_valued="count(won_value)",
            )
        )
        .groupBy(
            "place",
            *named_columns(
                answer=f"coalesce({null_if_empty(standardised('spelling'))}, 'unanswered')"
            ),
        )
        .agg(
            *named_columns(
                **{
                    name: f"sum({name})"
                    for name in (*_OUTCOME_COUNTS, "won_value", "n_valued")
                }
            )
        )
    )
    return answer_stats.withColumn(
        "all_deals",
        answer_stats.filter("place = 0").selectExpr("sum(n_deals)").scalar(),
    ).select(
        *named_columns(question=f"array({literals(CHOICE_QUESTIONS)})[place]"),
        "answer",
        *_OUTCOME_COUNTS,
        *named_columns(
            share="n_deals / all_deals",
            win_rate=safe_divide("n_won", "n_closed"),
            mean_won_value=safe_divide("won_value", "n_valued"),
        ),
    )
