"""Run each corpus operator on its full input table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm import (
    bpe,
    decontamination,
    embeddings,
    html_text,
    jaccard,
    language,
    language_model,
    token_store,
    toxicity,
    urls,
)
from riskloom.llm.vocabulary import parse_vocabulary, read_tokenizer
from riskloom.runtime import resolve_output_folder
from riskloom.sources.tables import table_path

__all__ = [
    "benchmark_leaks",
    "bpe_round_trip",
    "document_languages",
    "embedding_duplicates",
    "language_model_scores",
    "near_duplicate_groups",
    "page_texts",
    "token_files",
    "toxicity_scores",
    "url_verdicts",
]

EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``folds`` hash-based folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and a digest of both results."""
    vocabulary = parse_vocabulary(read_tokenizer(tokenizer_file))
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the token ids, then read them back and return each document's offset and checksum."""
    output_path = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, output_path, read_tokenizer(tokenizer_file), EOS_TOKEN_ID
    )
    return token_store.read_tokens(spark, output_path, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels, and score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(
        toxicity.sample_labelled_texts(docs, labels.where(~is_held_out(4)))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    groups = jaccard.cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the HMM language model on six sevenths of the documents, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    corpus = language_model.encode_corpus(docs, ~is_held_out(7))
    scored = language_model.score_corpus(corpus, language_model.train_hmm(corpus))
    return scored.selectExpr(
        "doc_id", "NOT is_training AS held_out", "* EXCEPT (doc_id, is_training)"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents, and classify every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_filter(docs.where(~is_held_out(4)))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, and report the item with the highest containment."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leak_stats = aggregate(
        decontamination.find_leaks(docs, items),
        ["doc_id"],
        "count(DISTINCT item_id) AS n_items",
        "min_by(item_id, struct(-containment, item_id)) AS item_id",
        "max(containment) AS containment",
    )
    return docs.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        leak_stats.n_items.isNotNull().alias("contaminated"),
        F.coalesce(leak_stats.n_items, F.lit(0)).alias("n_items"),
        leak_stats.item_id,
        leak_stats.containment,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    pages = html_text.extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "text", "bigint(length(text)) AS n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.93, and keep one per cluster."""
    return embeddings.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained on the rule labels."""
    verdicts = urls.judge_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )
