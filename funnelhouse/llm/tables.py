"""Readers for the corpus tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.shipping import limit_arrow_batch_size
from funnelhouse.sources.tables import repartition_small_scan, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for processing in Python workers, replacing null text with an empty string."""
    return limit_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
