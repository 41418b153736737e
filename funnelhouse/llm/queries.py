"""Queries that take ``(spark, data_dir)`` and run each operator on the full corpus with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from funnelhouse.llm.chat import to_reply_chains, format_reply_trees
from funnelhouse.llm.chat_template import extract_masked_text, parse_turns
from funnelhouse.llm.exact_dedup import flag_exact_duplicates
from funnelhouse.llm.jaccard_join import find_similar_components
from funnelhouse.llm.mixing import assign_cyclic_weights, mix_sources, with_word_counts
from funnelhouse.llm.packing import chunk_documents, pack_pieces
from funnelhouse.llm.quality import score_quality, train_quality
from funnelhouse.llm.substring_dedup import remove_repeated_passages
from funnelhouse.llm.tables import read_documents, read_labels
from funnelhouse.llm.token_counts import count_tokens
from funnelhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from funnelhouse.llm.training import HELD_OUT
from funnelhouse.sources.storage import materialize

TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_PASSES = 2
# Combine the two labels into an ordinal grade: 0 = low quality, 1 = good quality but toxic, 2 = good quality and non-toxic.
GRADE = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END"
N_GRADES = 3


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts, then compute digests of the turns and loss text parsed from the formatted output."""
    parsed = format_reply_trees(to_reply_chains(turns)).selectExpr(
        "conv_id",
        f"{parse_turns('formatted')} AS turns",
        f"{extract_masked_text('formatted', 'loss_spans')} AS learnt",
        "formatted",
    )
    serialized_turns = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences, with a checksum in place of its token IDs."""
    chunks = chunk_documents(read_documents(spark, data_dir), tokenizer_path)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    return flag_exact_duplicates(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return find_similar_components(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, returning each document's removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging documents that exceed ``TOKEN_LIMIT`` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix 1.5 times the corpus size, with at most two copies per document."""
    sized_docs = materialize(
        with_word_counts(read_documents(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mix = mix_sources(
        sized_docs,
        assign_cyclic_weights(sized_docs, SOURCE_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_PASSES,
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, ``P(grade >= 1)``, and whether that probability is at least 0.5."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    ratings = (
        read_labels(spark, data_dir)
        .filter(f"NOT {HELD_OUT}")
        .selectExpr("doc_id", f"{GRADE} AS grade")
    )
    scored = score_quality(docs, train_quality(docs, ratings, N_GRADES))
    return scored.selectExpr(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
        f"{HELD_OUT} AS held_out",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    return train_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(f"NOT {HELD_OUT}"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label, if any, was held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir).select("doc_id", "text"),
        toxicity_model(spark, data_dir),
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")
