"""Corpus preprocessing: language and toxicity filtering, deduplication, decontamination and BPE.

Each stage is fitted on and applied to the previous stage's output only. Results are checkpointed
as Parquet to shared storage, so losing an executor reruns at most some tasks of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, jaccard, language, toxicity
from riskloom.llm.frames import (
    filter_by_annotation,
    checkpoint_to_parquet,
    sanitize_text,
)
from riskloom.llm.queries import TOXICITY_THRESHOLD, read_corpus_table
from riskloom.llm.vocabulary import parse_vocabulary, read_tokenizer
from riskloom.runtime import build_session, resolve_output_folder

# Minimum fraction of n-grams in the main language; low enough for text mixing known languages.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no recognised language.

    The language model is fitted on documents with a non-null ``lang``. If there are none,
    the result is empty. Duplicate rows and all columns are preserved.
    """
    model = language.fit_language_filter(docs)
    is_known = (F.col("lang_pred") != language.UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return filter_by_annotation(
        docs, lambda texts: language.identify_languages(texts, model), is_known
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags.

    Null text is scored as an empty string. Nothing is dropped if there are no toxic training
    examples. Duplicate rows and all columns are preserved.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(toxicity.sample_labelled_texts(docs, labels))
    is_non_toxic = F.col("score") < TOXICITY_THRESHOLD
    return filter_by_annotation(
        docs, lambda texts: toxicity.score_toxicity(texts, model), is_non_toxic
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Each cluster keeps one row with its lowest id. Rows with no words or a null id are not clustered.
    """
    return jaccard.deduplicate_by_group(docs, jaccard.cluster_by_jaccard(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 80% of a benchmark item. Rows with a null text or id are kept."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text) and whether the text round-trips."""
    vocabulary = parse_vocabulary(read_tokenizer())
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == sanitize_text("text")).alias("round_trips"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a subfolder named after the stage."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(
            stage(spark, docs, sf_dir), f"{output_root}/{name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    folders = parser.parse_args()
    run(build_session(), folders.data_dir, folders.output_dir)
