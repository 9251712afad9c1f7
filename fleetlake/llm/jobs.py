"""Predefined jobs over the `documents`, `labels` and `pages` tables of a data directory.

Jobs that tokenize load their vocabulary from `tokenizer_dir`, which defaults to the directory set by `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import licenses, prefix_counts
from fleetlake.llm.exact_dedup import find_exact_duplicates
from fleetlake.llm.extraction import extract_main_text, fit_extractor
from fleetlake.llm.groups import join_by_id
from fleetlake.llm.language import identify_languages, fit_language_model
from fleetlake.llm.near_dedup import find_near_duplicates
from fleetlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from fleetlake.llm.piece_coding import encode_pieces
from fleetlake.llm.quality import evaluate_quality
from fleetlake.llm.resampling import resample, compute_importance_weights
from fleetlake.llm.words import resolve_tokenizer_path
from fleetlake.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, checking parity with the library and round-trip decoding."""
    docs = read_corpus_table(spark, data_dir)
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), threads=2, verify=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("text_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_key")


def _tokenize_for_packing(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of `docs` a position in a training sequence, replacing its token ids with a checksum."""
    checksums = (
        _tokenize_for_packing(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(checksums, PackingConfig(tokens=CONTEXT_TOKENS))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences described by `plan_sequences`, one per row, with their token ids."""
    return assemble_sequences(
        pack_pieces(
            _tokenize_for_packing(docs, tokenizer_dir),
            PackingConfig(tokens=CONTEXT_TOKENS),
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, returning one row per piece."""
    return plan_sequences(read_corpus_table(spark, data_dir), tokenizer_dir)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The `base` columns only cover matches on a license family name."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    matches = F.col("matches")
    name_matches = F.col("names")
    return scanned.withColumn(
        "names", F.filter(matches, lambda match: match["kind"] == licenses.NAME)
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["start_word"]).alias("first_word"),
        F.array_max(name_matches["start_word"]).alias("last_word"),
        licenses.format_match_labels(name_matches).alias("base_labels"),
        licenses.format_match_labels(matches).alias("labels"),
        licenses.match_confidence(matches).alias("score"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in 2048 tokens."""
    docs = read_corpus_table(spark, data_dir)
    prefix_tokens = F.col("prefix_tokens")
    return prefix_counts.count_prefix_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        prefix_counts.prefix_token_count(prefix_tokens).alias("n_tokens"),
        (prefix_counts.prefix_token_count(prefix_tokens) > CONTEXT_TOKENS).alias(
            "over_limit"
        ),
        prefix_counts.longest_prefix_within(prefix_tokens, CONTEXT_TOKENS).alias(
            "fitting_chars"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a model trained on the pages that mark up their article."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_extractor(
        pages.select("page_id", "html", F.lit(None).alias("main_text"))
    )
    return extract_main_text(pages, model).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling decision, targeting those labelled good and non-toxic.

    The sampling fraction is the fraction of labelled documents that are good, or 1 if none are labelled.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_good = F.col("quality") == 1
    target_ids = labels.filter(is_good & ~F.col("toxic").eqNullSafe(1)).select("doc_id")
    (fraction,) = labels.agg(F.coalesce(F.avg(is_good.cast("int")), F.lit(1.0))).first()
    return resample(
        compute_importance_weights(
            docs, target=join_by_id(docs, target_ids, "left_semi")
        ),
        fraction,
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )
