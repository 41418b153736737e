"""Five-stage pipeline from raw documents to packed training sequences. Each stage persists its output for the next.

Part of :mod:`funnelhouse.llm`. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables, and all but the last pass the columns of ``docs`` through unchanged, regardless of their names.
Null ids are treated like any other id, texts are never truncated, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.exact_dedup import drop_exact_duplicates
from funnelhouse.llm.jaccard_join import drop_near_duplicates
from funnelhouse.llm.mixing import assign_cyclic_weights, mix_documents
from funnelhouse.llm.packing import pack_documents
from funnelhouse.llm.queries import (
    MIX_MAX_PASSES,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    toxicity_model,
)
from funnelhouse.llm.tables import read_documents
from funnelhouse.llm.toxicity import drop_toxic
from funnelhouse.session import build_session
from funnelhouse.sources.storage import (
    is_complete,
    prompt_shuffle_cleanup,
    scratch_scope,
    write_parquet,
)

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster (80% similarity on five-word shingles). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight. Repeated documents keep their ids."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MIX_MAX_PASSES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Each copy of a repeated document is packed. Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    first_stage: str | None = None,
) -> DataFrame:
    """Run the pipeline on all documents and return the output of the last stage.

    Each stage overwrites its Parquet table at ``<out_dir>/<name>``. Pass ``first_stage`` to resume an interrupted run
    from the previous stage's saved output. Without ``out_dir``, tables are stored in the session's shared directory
    until the application ends.
    """
    stage_names = [name for name, _ in STAGES]
    start = stage_names.index(first_stage) if first_stage else 0
    docs = (
        _read_stage_output(spark, out_dir, stage_names[start - 1])
        if start
        else read_documents(spark, sf_dir)
    )
    for name, stage in STAGES[start:]:
        with prompt_shuffle_cleanup(spark), scratch_scope() as persist_result:
            result = stage(spark, docs, sf_dir)
            docs = (
                write_parquet(result, f"{out_dir}/{name}")
                if out_dir
                else persist_result(result)
            )
        log.info("Stored the stage %s", name)
    return docs


def _read_stage_output(
    spark: SparkSession, out_dir: str | None, stage_name: str
) -> DataFrame:
    if not (out_dir and is_complete(spark, f"{out_dir}/{stage_name}")):
        raise FileNotFoundError(
            f"The stage {stage_name} has no finished table to go on from."
        )
    return spark.read.parquet(f"{out_dir}/{stage_name}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    stage_names = [name for name, _ in STAGES]
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences, on Spark."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the table of each stage"
    )
    parser.add_argument(
        "--first-stage",
        choices=stage_names,
        help="go on from the stored table of the stage before this one",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    run(spark, args.data, args.out, args.first_stage)
    for name in stage_names[stage_names.index(args.first_stage or stage_names[0]) :]:
        print(f"{name:15}{_read_stage_output(spark, args.out, name).count():>15,} rows")


if __name__ == "__main__":
    main()
