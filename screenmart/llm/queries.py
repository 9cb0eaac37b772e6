"""Queries that run the corpus operators with production settings on a data directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.execution import new_scratch_path
from screenmart.llm import (
    language,
    mixing,
    packing,
    quality_ranking,
    repetition,
    simhash,
    token_files,
    wordpiece,
)
from screenmart.llm.exact_dedup import DigestIndex
from screenmart.llm.substring_dedup import remove_repeated_passages
from screenmart.llm.tokenizing import (
    DocumentTokenizer,
    load_tokenizer,
    get_tokenizer_path,
)
from screenmart.sources.inputs import read_input

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_LENGTH = 4096

EXACT_DEDUP_SQL = """
WITH digests AS (
    SELECT
        doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    digest AS text_sha256
FROM digests
WINDOW copies AS (PARTITION BY digest)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag rows assigned to ``fold`` by the CRC-32 of their id cast to a string. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    """Load the tokenizer used to build training sequences."""
    return load_tokenizer(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2, uncased_words=True
    )


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Sample 1.5 times the corpus with round-robin source weights 3, 1 and 2, using each document at most twice."""
    return mixing.mix_sources(
        docs,
        mixing.assign_weights_round_robin(docs, (3, 1, 2)),
        budget_share=1.5,
        max_passes=2,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = _read_documents(spark, data_dir)
    return DigestIndex.for_one_corpus(docs).add(docs).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for the training mix."""
    return build_training_mix(_read_documents(spark, data_dir)).report()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return repetition.apply_repetition_rules(_read_documents(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.cluster_by_simhash(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).drop("key", "root")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    filters = language.train_language_filters(docs.filter(~held_out))
    return language.identify_languages(docs, filters).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    features = quality_ranking.extract_text_features(_read_documents(spark, data_dir))
    held_out = _is_held_out(folds=5, fold=0)
    ranker = quality_ranking.train_ranker(
        features, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    scores = quality_ranking.score_quality(features, ranker, pass_score=0.3)
    return scores.select("doc_id", held_out, "score", "predicted")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), load_training_tokenizer(spark), output_dir
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the location of each document piece."""
    sequences = packing.pack_documents(
        _read_documents(spark, data_dir),
        load_training_tokenizer(spark),
        SEQUENCE_LENGTH,
    )
    return packing.explode_packed_pieces(sequences).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy WordPiece matching with a 32,000-token vocabulary."""
    vocabulary = wordpiece.read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    return wordpiece.count_tokens(_read_documents(spark, data_dir), vocabulary)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 400 bytes and summarize the result for each document."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
