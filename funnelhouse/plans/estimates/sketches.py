"""Approximate distinct counts, quantiles, heavy hitters and overlaps. Scan all rows; shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.groups import SplitGroups, row_number
from funnelhouse.operators.profiling import find_frequent_values
from funnelhouse.plans.deals import (
    OPEN_OR_CLOSED,
    label_expr,
    read_lead_deals,
    lead_rows,
    select_derived_columns,
)
from funnelhouse.sources.storage import (
    materialize_with_count,
    output_folder,
    write_parquet,
)

# Standard error is 0.8% for HyperLogLog and 0.2% for theta sketches; quantile rank error is at most 0.01%.
HLL_PRECISION = 14
THETA_PRECISION = 18
QUANTILE_ACCURACY = 10_000

HOT_KEY_COLUMNS = ("name", "email", "complete_phone", "user_email")


def customer_sketches(export_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customers per origin and month."""
    return (
        select_derived_columns(export_df, "origin", "created_on", "nome", "email")
        .groupBy("origin", *named_columns(period="left(string(created_on), 7)"))
        .agg(
            *named_columns(
                n_rows="count(created_on)",
                sketch=f"hll_sketch_agg(xxhash64(nome, email), {HLL_PRECISION})",
            )
        )
        .filter("n_rows > 0")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per origin and month, with totals (``all``), using only :func:`customer_sketches`."""
    return (
        sketches.cube("origin", "period")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                customers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .fillna({"origin": "all", "period": "all"})
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per origin and month, then use them to estimate distinct customer counts and totals."""
    sketches = customer_sketches(lead_rows(spark, data_dir))
    return estimate_distinct_customers(
        write_parquet(sketches, f"{output_folder(spark, out_dir)}/customer_sketches")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of deal value per origin and status."""
    quantiles_expr = (
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        read_lead_deals(spark, data_dir, "origin", "status", "value")
        .filter(f"{OPEN_OR_CLOSED} AND value IS NOT NULL")
        .groupBy("origin", "status")
        .agg(
            *named_columns(
                n_deals="count(*)",
                min_value="min(value)",
                p50=f"{quantiles_expr}[0]",
                p90=f"{quantiles_expr}[1]",
                p99=f"{quantiles_expr}[2]",
                max_value="max(value)",
            )
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find contacts, phones and sellers that occur in a large share of rows, such as placeholders and shared queues."""
    keys_df = select_derived_columns(
        lead_rows(spark, data_dir),
        **{name: label_expr(name) for name in HOT_KEY_COLUMNS},
    )
    return find_frequent_values(keys_df, HOT_KEY_COLUMNS, min_share)


def approx_origin_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the email address union and intersection sizes for each origin pair, using one theta sketch per origin."""
    origin_sketches, n_origins = materialize_with_count(
        select_derived_columns(
            lead_rows(spark, data_dir).filter("contains(email, '@')"),
            "origin",
            "address",
        )
        .groupBy("origin")
        .agg(*named_columns(sketch=f"theta_sketch_agg(address, {THETA_PRECISION})"))
    )
    ranked_sketches = SplitGroups.fit(
        origin_sketches, [], ["origin"], n_origins
    ).window(origin_sketches, place=row_number())
    return (
        ranked_sketches.filter("place > 1")
        .repartition(spark.sparkContext.defaultParallelism, "place")
        .selectExpr(
            "origin AS origin_b",
            "sketch AS sketch_b",
            "explode(sequence(1L, place - 1)) AS place",
        )
        .join(ranked_sketches, "place", "left")
        .select(
            *named_columns(
                origin_a="origin",
                origin_b="origin_b",
                in_either=f"theta_sketch_estimate(theta_union(sketch, sketch_b, {THETA_PRECISION}))",
                in_both="theta_sketch_estimate(theta_intersection(sketch, sketch_b))",
            )
        )
        .selectExpr(
            "origin_a", "origin_b", "in_either", "least(in_both, in_either) AS in_both"
        )
    )
