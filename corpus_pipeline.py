"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is checkpointed to shared storage, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the input schema, including extra columns.
Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from screenmart.llm import exact_dedup, language, packing, queries, simhash
from screenmart.llm.corpus import checkpoint_to_parquet
from screenmart.session import build_session, tune_shuffle_partitions
from screenmart.sources.folders import Folder
from screenmart.sources.inputs import input_path, read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language.

    Texts without letters are also dropped. Every row is classified by its text, including duplicate rows and rows
    with a null ``lang``. If no document has a language label, the result is empty.
    """
    return language.filter_known_languages(docs, language.train_language_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep a single row with the largest id per group."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex.for_one_corpus(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping a single row with the smallest id per connected SimHash cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A document appears zero, one or two times."""
    return queries.build_training_mix(docs).documents(ordered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the pieces with their positions."""
    sequences = packing.pack_documents(
        docs, queries.load_training_tokenizer(spark), queries.SEQUENCE_LENGTH
    )
    return packing.explode_packed_pieces(sequences)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the configured cluster, with shuffle partitions tuned to the corpus size."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(
        spark, Folder(spark, input_path(args.data, "documents")).size()
    )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
