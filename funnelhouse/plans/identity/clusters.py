"""Cluster deals transitively by shared identifiers and build one golden record per contact."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import total
from funnelhouse.functions.text import digits, standardised, unknown_placeholder
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.plans.deals import WON, read_lead_deals
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    output_folder,
    write_parquet,
)

IDENTIFIERS = ("address", "phone", "doc")


def _get_min_ids_per_identifier(deals_df: DataFrame, n_deals: int) -> DataFrame:
    """Return a ``holders`` array per ``id``: for each identifier type, the minimum id sharing its value, or null."""
    identifiers_df = deals_df.selectExpr(
        "id", f"posexplode(array({', '.join(IDENTIFIERS)})) AS (kind, identifier)"
    )
    min_ids_df = (
        identifiers_df.filter("identifier IS NOT NULL")
        .groupBy("kind", "identifier")
        .agg(*named_columns(holder="min(id)"))
    )
    # Keep one row per deal even if null, so that a deal with no identifiers forms a singleton cluster.
    identifiers_df = identifiers_df.filter("identifier IS NOT NULL OR kind = 0")
    min_id_exprs = ", ".join(
        f"min(if(kind = {kind}, holder, NULL))" for kind in range(len(IDENTIFIERS))
    )
    return (
        SplitGroups.fit(
            identifiers_df, ["kind", "identifier"], ["id"], n_deals * len(IDENTIFIERS)
        )
        .join(identifiers_df, min_ids_df)
        .groupBy("id")
        .agg(*named_columns(holders=f"array({min_id_exprs})"))
    )


def cluster_deals(deals_df: DataFrame, n_deals: int) -> DataFrame:
    """Cluster deals on :data:`IDENTIFIERS` and return ``id``, ``cluster_id`` (the minimum id) and ``cluster_size``.

    A deal links only to the minimum id sharing each of its identifiers, so even the placeholder email address adds
    just one edge per deal. Most deals link to a single id and never enter the connected components search.
    """
    deal_nodes_df = materialize(
        _get_min_ids_per_identifier(deals_df, n_deals).selectExpr(
            "*", "coalesce(array_min(holders), id) AS node"
        )
    )
    components_df = connected_components(
        deal_nodes_df.selectExpr("node AS a", "explode(holders) AS b")
    )
    members_df = materialize(
        SplitGroups.fit(deal_nodes_df, ["node"], ["id"], n_deals)
        .join(deal_nodes_df, components_df)
        .selectExpr("id", "coalesce(root, node) AS root")
    )
    clusters_df = members_df.groupBy("root").agg(
        *named_columns(cluster_id="min(id)", cluster_size="count(*)")
    )
    return (
        SplitGroups.fit(members_df, ["root"], ["id"], n_deals)
        .join(members_df, clusters_df)
        .drop("root")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deals that share an email address, phone number or tax ID, directly or transitively."""
    return cluster_deals(
        *materialize_with_count(
            read_lead_deals(spark, data_dir, "address", "phone", doc=digits("doc"))
        )
    )


def golden_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one golden record per contact, along with the deal-to-cluster mapping.

    Each record takes the most frequent name among the contact's deals and the most recently exported email and phone.
    """
    base_dir = output_folder(spark, out_dir)
    columns = ("address", "phone", "email", "status", "value")
    deals_df, n_deals = materialize_with_count(
        read_lead_deals(
            spark, data_dir, *columns, doc=digits("doc"), name=standardised("name")
        )
    )
    clusters_df = write_parquet(
        cluster_deals(deals_df, n_deals).drop("cluster_size"),
        f"{base_dir}/deal_clusters",
    )
    name_stats_df = (
        deals_df.join(clusters_df, "id")
        .groupBy(
            "cluster_id",
            *named_columns(nome=f"coalesce(name, {unknown_placeholder('nome')})"),
        )
        .agg(
            *named_columns(
                n_votes="count_if(name != '')",
                last_address="max(struct(row_no, address)) FILTER (WHERE address IS NOT NULL)",
                last_phone="max(struct(row_no, phone)) FILTER (WHERE phone IS NOT NULL)",
                n_deals="count(*)",
                n_customers="count(DISTINCT email)",
                won_value=total("value", WON),
            )
        )
    )
    golden_records_df = name_stats_df.groupBy("cluster_id").agg(
        *named_columns(
            nome="min_by(nome, struct(-n_votes, nome)) FILTER (WHERE n_votes > 0)",
            email="max(last_address).address",
            phone="max(last_phone).phone",
            n_deals="sum(n_deals)",
            n_customers="sum(n_customers)",
            won_value="sum(won_value)",
        )
    )
    return write_parquet(golden_records_df, f"{base_dir}/golden_customers")
