"""Gold jobs that publish individual dimensions or the full star schema."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.functions.measures import total
from funnelhouse.layouts import LEADS
from funnelhouse.operators.columns import require_columns, union_all
from funnelhouse.plans.gold.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EXPORT_ORDER,
    ORIGIN,
    SELLER,
    STAGE,
    Dimension,
    classic_dimension,
    conformed_dimension,
    deduplicate_dimension_values,
)
from funnelhouse.plans.gold.facts import DIMENSION_COLUMNS, UNMATCHED_COUNTS, build_fact
from funnelhouse.plans.silver.exports import leads_to_silver, silver_leads, to_silver
from funnelhouse.session import run_concurrently
from funnelhouse.sources.storage import (
    materialize,
    observe_metrics,
    output_folder,
    scratch_scope,
    write_parquet,
)
from funnelhouse.sources.tables import read_export

log = logging.getLogger(__name__)

FACT_TABLE = "fact_leads"
# Approximate row count at which the seller dimension, like the customer dimension, becomes too large to broadcast.
MANY_SELLERS = 200_000

_KEY_COLUMNS = ("id", "valor", *DIMENSION_COLUMNS)
# Low-cardinality dimensions. Customers are nearly unique per lead, so pre-aggregation would not reduce their rows.
_PREAGGREGATED_DIMENSIONS = (SELLER, ORIGIN, STAGE)

DimensionBuilder = Callable[
    [DataFrame, Dimension, Sequence[str], int | None], DataFrame
]
# Maps a dimension to its pre-aggregated input and row count. The input yields the same members and keys as full silver.
PreaggregatedDimensions = Mapping[Dimension, tuple[DataFrame, int]]


class StarIntegrityError(RuntimeError):
    """Raised when a conformed fact table differs from silver in row count or has an unmatched foreign key."""


@dataclass(frozen=True)
class StarSchema:
    """The published dimension and fact tables, with the row counts collected while building them."""

    dimensions: Mapping[Dimension, DataFrame]
    fact: DataFrame
    silver_rows: int
    fact_rows: int
    unmatched: Mapping[str, int]


def publish_dimension(
    silver_df: DataFrame,
    gold_dir: str,
    builder: DimensionBuilder,
    dimension: Dimension,
    order_by: Sequence[str] = EXPORT_ORDER,
    n_rows: int | None = None,
) -> DataFrame:
    """Overwrite one dimension table and return it, reading only that dimension's columns from silver."""
    with scratch_scope():
        return write_parquet(
            builder(silver_df, dimension, order_by, n_rows),
            f"{gold_dir}/{dimension.table}",
        )


def publish_dimensions(
    silver_df: DataFrame,
    gold_dir: str,
    builder: DimensionBuilder,
    order_by: Sequence[str],
    n_rows: int,
    preaggregated: PreaggregatedDimensions | None = None,
) -> dict[Dimension, DataFrame]:
    """Overwrite the four dimension tables concurrently. Only those missing from ``preaggregated`` read silver."""

    def publish(dimension: Dimension) -> DataFrame:
        input_df, n_input_rows = (preaggregated or {}).get(
            dimension, (silver_df, n_rows)
        )
        return publish_dimension(
            input_df, gold_dir, builder, dimension, order_by, n_input_rows
        )

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(silver_df.sparkSession, publish, DIMENSIONS),
            strict=True,
        )
    )


def _preaggregate_and_count(
    silver_df: DataFrame, order_by: Sequence[str]
) -> tuple[PreaggregatedDimensions, int]:
    """Return the first row per raw seller, origin and stage value, and the silver row count, in a single pass."""
    if len(order_by) > 1:
        # Skip pre-aggregation: a multi-column minimum needs a sort, which would buffer all three dimensions' rows.
        return {}, silver_df.count()
    predicates = {
        dimension: f"dimension = {literal(dimension.name)}"
        for dimension in _PREAGGREGATED_DIMENSIONS
    }
    distinct_values_df, metrics = observe_metrics(
        deduplicate_dimension_values(silver_df, _PREAGGREGATED_DIMENSIONS, order_by[0]),
        silver_rows=total(f"if({predicates[STAGE]}, n_leads, 0)"),
        **{
            dimension.name: f"count_if({predicate})"
            for dimension, predicate in predicates.items()
        },
    )
    materialized_df = materialize(distinct_values_df)
    preaggregated = {
        dimension: (materialized_df.filter(predicate), metrics.get[dimension.name])
        for dimension, predicate in predicates.items()
    }
    return preaggregated, metrics.get["silver_rows"]


def log_unmatched_counts(counts: Mapping[str, int]) -> dict[str, int]:
    """Return the number of unmatched fact rows per dimension, logging a warning for each nonzero count."""
    unmatched_counts = {
        dimension.name: counts[f"unmatched_{dimension.name}"]
        for dimension in DIMENSIONS
    }
    for name, n_rows in unmatched_counts.items():
        if n_rows:
            log.warning("%d fact rows have no %s", n_rows, name)
    return unmatched_counts


def publish_star(
    silver_df: DataFrame,
    gold_dir: str,
    builder: DimensionBuilder = classic_dimension,
    order_by: Sequence[str] = EXPORT_ORDER,
) -> StarSchema:
    """Overwrite the four dimensions, then the fact table, looking up its foreign keys in the stored dimensions.

    Keys depend only on the input and all five tables are overwritten, so rerunning recovers an interrupted run.
    """
    require_columns(silver_df, [*order_by, *DIMENSION_COLUMNS], "The silver table")
    with scratch_scope():
        preaggregated, silver_rows = _preaggregate_and_count(silver_df, order_by)
        dimensions = publish_dimensions(
            silver_df, gold_dir, builder, order_by, silver_rows, preaggregated
        )
    _, max_seller_count = preaggregated.get(SELLER, (silver_df, silver_rows))
    is_seller_dim_large = (
        max_seller_count > MANY_SELLERS and dimensions[SELLER].count() > MANY_SELLERS
    )
    fact_df = build_fact(
        silver_df, dimensions, order_by, silver_rows, keys_first=is_seller_dim_large
    )
    fact_df, metrics = observe_metrics(fact_df, n_rows="count(*)", **UNMATCHED_COUNTS)
    published_fact_df = write_parquet(fact_df, f"{gold_dir}/{FACT_TABLE}")
    log.info(
        "Published %d fact rows from %d silver rows to %s",
        metrics.get["n_rows"],
        silver_rows,
        gold_dir,
    )
    return StarSchema(
        dimensions,
        published_fact_df,
        silver_rows,
        metrics.get["n_rows"],
        log_unmatched_counts(metrics.get),
    )


def publish_conformed_star(
    silver_df: DataFrame, gold_dir: str, order_by: Sequence[str] = EXPORT_ORDER
) -> StarSchema:
    """Run :func:`publish_star` with conformed dimensions, then raise on a row count mismatch or unmatched key."""
    star = publish_star(silver_df, gold_dir, conformed_dimension, order_by)
    if star.fact_rows != star.silver_rows or any(star.unmatched.values()):
        raise StarIntegrityError(
            f"{star.silver_rows} silver rows gave {star.fact_rows} fact rows; unmatched: {star.unmatched}"
        )
    return star


def build_classic_silver(
    spark: SparkSession, data_dir: str, columns: Collection[str] = _KEY_COLUMNS
) -> DataFrame:
    """Build silver leads with only ``row_no`` and ``columns``. The export must contain their source columns."""
    return leads_to_silver(_read_export_columns(spark, data_dir, columns))


def build_conformed_silver(
    spark: SparkSession, data_dir: str, columns: Collection[str] = _KEY_COLUMNS
) -> DataFrame:
    """Build the same columns as :func:`build_classic_silver`, keeping missing values as nulls."""
    return to_silver(_read_export_columns(spark, data_dir, columns), LEADS)


def _read_export_columns(
    spark: SparkSession, data_dir: str, silver_columns: Collection[str]
) -> DataFrame:
    export_df = read_export(spark, data_dir, "lead_export", light_work=True)
    source_columns = [
        *EXPORT_ORDER,
        *(column for column, name in LEADS.columns.items() if name in silver_columns),
    ]
    require_columns(export_df, source_columns, "The lead export")
    return export_df.selectExpr(*source_columns)


def _publish_classic(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: Dimension
) -> DataFrame:
    silver_df = build_classic_silver(spark, data_dir, dimension.columns)
    return publish_dimension(
        silver_df, output_folder(spark, out_dir), classic_dimension, dimension
    )


def _publish_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: Dimension
) -> DataFrame:
    silver_df = build_conformed_silver(spark, data_dir, dimension.columns)
    return publish_dimension(
        silver_df, output_folder(spark, out_dir), conformed_dimension, dimension
    )


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic customer dimension: distinct contact details, with missing numbers sorted last."""
    return _publish_classic(spark, data_dir, out_dir, CUSTOMER)


def dim_seller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic seller dimension: distinct seller details, plus an unknown member if a lead has no seller."""
    return _publish_classic(spark, data_dir, out_dir, SELLER)


def dim_origin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic origin dimension: one member per distinct raw value."""
    return _publish_classic(spark, data_dir, out_dir, ORIGIN)


def dim_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic stage dimension: one member per distinct raw value."""
    return _publish_classic(spark, data_dir, out_dir, STAGE)


def dim_customer_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the conformed customer dimension: one member per normalized name and email."""
    return _publish_conformed(spark, data_dir, out_dir, CUSTOMER)


def dim_seller_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the conformed seller dimension: one member per normalized email and name."""
    return _publish_conformed(spark, data_dir, out_dir, SELLER)


def dim_origin_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the conformed origin dimension: one member per normalized origin."""
    return _publish_conformed(spark, data_dir, out_dir, ORIGIN)


def dim_stage_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the conformed stage dimension: one member per normalized stage."""
    return _publish_conformed(spark, data_dir, out_dir, STAGE)


def fact_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic star schema and return its fact table.

    Joins can fan out: a lead appears once per combination of matching dimension members.
    """
    base_dir = output_folder(spark, out_dir)
    return publish_star(
        silver_leads(spark, data_dir, f"{base_dir}/silver"), f"{base_dir}/gold"
    ).fact


def gold_star_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the classic star schema from stored silver and return a one-row summary of row and unmatched counts."""
    base_dir = output_folder(spark, out_dir)
    silver_df = silver_leads(spark, data_dir, f"{base_dir}/silver")
    star = publish_star(silver_df, f"{base_dir}/gold")
    counts_df = union_all(
        [
            silver_df.agg(*named_columns(silver_rows="count(*)")),
            *(
                dim_df.selectExpr(f"count(*) AS {dimension.name}_rows")
                for dimension, dim_df in star.dimensions.items()
            ),
            star.fact.agg(*named_columns(fact_rows="count(*)", **UNMATCHED_COUNTS)),
        ]
    )
    return counts_df.selectExpr(
        *(f"max({column}) AS {column}" for column in counts_df.columns)
    )


def gold_star_conformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the conformed star schema and return its fact table.

    The fact table has one row per exported row and no null foreign keys. Other missing values stay null.
    """
    base_dir = output_folder(spark, out_dir)
    silver_df = to_silver(read_export(spark, data_dir, "lead_export"), LEADS)
    return publish_conformed_star(
        write_parquet(silver_df, f"{base_dir}/silver/conformed_leads"),
        f"{base_dir}/gold",
    ).fact
