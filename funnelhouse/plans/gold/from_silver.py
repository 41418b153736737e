"""Standalone gold build: create the conformed star schema from all sources' silver tables without modifying them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal
from funnelhouse.functions.text import MISSING_TEXT, cleaned
from funnelhouse.layouts import CLOSER, DATE_COLUMNS, LEADS, Layout
from funnelhouse.operators.columns import map_text_columns, union_all
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.plans.gold.dimensions import (
    CUSTOMER,
    RECORD_ORDER,
    Dimension,
    conformed_dimension,
)
from funnelhouse.plans.gold.facts import DIMENSION_COLUMNS
from funnelhouse.plans.gold.star import (
    StarSchema,
    publish_conformed_star,
    publish_dimension,
)
from funnelhouse.plans.silver.from_bronze import copy_silver_columns
from funnelhouse.sources.storage import materialize, scratch_scope

_MEASURES = ("id", *DATE_COLUMNS, "valor")


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> StarSchema:
    """Overwrite the four dimensions and the fact table. Nothing is written if a silver table lacks a required column."""
    with scratch_scope():
        # The build reads these columns several times, so materialize them to clean them only once.
        silver = materialize(
            _read_all_sources(
                spark, silver_dir, (*_MEASURES, "status_atual", *DIMENSION_COLUMNS)
            )
        )
        return publish_conformed_star(silver, gold_dir, RECORD_ORDER)


@scratch_scope()
def build_dimension(
    spark: SparkSession, silver_dir: str, gold_dir: str, dimension: Dimension
) -> DataFrame:
    """Overwrite one dimension of :func:`build_gold`. Only that dimension's columns are required in silver."""
    silver = _read_all_sources(spark, silver_dir, dimension.columns)
    return publish_dimension(
        silver, gold_dir, conformed_dimension, dimension, RECORD_ORDER
    )


def denormalize_fact(star: StarSchema) -> DataFrame:
    """Join the fact table to its dimensions, returning the measures and each surrogate key followed by its attributes."""
    joined_df = star.fact
    output_columns = [*RECORD_ORDER, *_MEASURES]
    for dimension, dimension_df in star.dimensions.items():
        dimension_columns = [
            dimension.key,
            *dimension.join_columns.values(),
            *(["fone_completo"] if dimension is CUSTOMER else []),
        ]
        if dimension.grows_with_leads:
            by_member = SplitGroups.fit(
                star.fact, [dimension.key], RECORD_ORDER, star.fact_rows
            )
            joined_df = by_member.join(
                joined_df, dimension_df.select(*dimension_columns)
            )
        else:
            joined_df = joined_df.join(
                dimension_df.select(*dimension_columns), dimension.key, "left"
            )
        output_columns += dimension_columns
    return joined_df.select(*output_columns)


def _read_all_sources(
    spark: SparkSession, silver_dir: str, columns: Collection[str]
) -> DataFrame:
    """Union both silver layouts, with text cleaned once and missing values as nulls. The closer layout has no origin."""

    def read_layout(layout: Layout) -> DataFrame:
        layout_columns = [
            "record_no",
            *(column for column in columns if column in layout.columns.values()),
        ]
        silver = copy_silver_columns(
            spark, silver_dir, layout, layout_columns, required=True
        ).select("source_id", *layout_columns)
        if layout is CLOSER:
            return map_text_columns(silver, cleaned)
        return map_text_columns(
            silver, lambda expr: f"nullif({expr}, {literal(MISSING_TEXT)})"
        )

    return union_all(map(read_layout, [LEADS, CLOSER]))
