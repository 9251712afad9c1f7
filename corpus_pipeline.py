"""Build packed training sequences from raw documents: two filters, exact and near deduplication, and packing.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return a subset of the
input rows with the columns unchanged. Rows with a duplicate or null id are each evaluated on their own text, and
deduplication collapses repeated rows to one. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.exact_dedup import find_exact_duplicates
from fleetlake.llm.groups import filter_kept_documents
from fleetlake.llm.jobs import (
    plan_sequences,
    read_corpus_table,
    build_training_sequences,
)
from fleetlake.llm.language import identify_languages, is_recognized, fit_language_model
from fleetlake.llm.near_dedup import find_near_duplicates
from fleetlake.llm.quality import evaluate_quality
from fleetlake.session import cluster_session, create_local_session
from fleetlake.workspace import materialize


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers in their language and source."""
    return filter_kept_documents(docs, evaluate_quality(docs))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages. A missing or wrong `lang` alone does not drop a row.

    If no document has a language label, there is nothing to match against, so only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_kept_documents(
        docs, identify_languages(docs, model).withColumn("kept", is_recognized())
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return filter_kept_documents(docs, find_exact_duplicates(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return filter_kept_documents(docs, find_near_duplicates(docs), once=True)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("best_fit_packing", pack_documents),
]


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a data folder's documents, and write the packed sequences with their token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="a new Parquet folder for the sequences"
    )
    parser.add_argument(
        "--tokenizers",
        help="the folder with the vocabulary files; by default TOKENIZER_DIR",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(arguments)
    spark = (
        create_local_session(args.local, "corpus pipeline")
        if args.local
        else cluster_session("corpus pipeline")
    )
    build_training_sequences(
        _apply_stages(STAGES[:-1], spark, args.data), args.tokenizers
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
