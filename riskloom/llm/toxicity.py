"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is a binary indicator for a hashed n-gram, scaled by its log-count ratio between toxic
and clean texts (Wang and Manning, 2012), so discriminative n-grams are regularised the least. The
penalty includes an L1 term, so the many incidental n-grams in a long text contribute nothing and
do not dilute a few insults.

Feature selection over all hash buckets relies only on regularisation. Since most weights are zero,
the solver runs on an active set, which grows until no other bucket could lower the penalised loss.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from riskloom.functions.sql import aggregate
from riskloom.functions.trees import sigmoid
from riskloom.llm.frames import (
    annotate,
    chunks,
    merge_partial_counts,
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    sanitize_text,
)
from riskloom.llm.hashing import char_ngram_hashes, fold, letter_table, sorted_distinct
from riskloom.llm.ragged import Ragged
from riskloom.runtime import cached, materialize

NGRAM_ORDERS = (3, 4, 5)
BUCKET_BITS = 22

# Digits and symbols treated as word characters because they can substitute for letters (leetspeak).
LETTER_LIKE = "0123456789@$*!"

MAX_EXAMPLES = 100_000

# Maximum number of buckets added to the active set in the first round. Doubles after each fit.
INITIAL_ACTIVE_SET_SIZE = 2_048


class ToxicityModel(NamedTuple):
    """The selected n-gram buckets, with their log-count ratios and coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


class _FeatureExtractor:
    """Extracts hashed n-gram features from texts, optionally restricted to the given buckets."""

    def __init__(self, letters: np.ndarray, buckets: np.ndarray | None = None):
        self._letters, self._buckets = letters, buckets
        self._is_wanted = np.full(1 << BUCKET_BITS, buckets is None)
        if buckets is not None:
            self._is_wanted[buckets] = True

    def present(self, texts: pa.Array) -> Ragged:
        """Return the features present in each text as sorted indices into the bucket list."""
        keys_by_order = []
        for ngrams in char_ngram_hashes(fold(texts, self._letters), NGRAM_ORDERS):
            buckets = (ngrams.values >> (64 - BUCKET_BITS)).view(np.int64)
            selected = Ragged(buckets, ngrams.offsets).where(
                self._is_wanted.take(buckets)
            )
            keys_by_order.append(selected.owners << BUCKET_BITS | selected.values)
        keys = sorted_distinct(np.concatenate(keys_by_order))
        indices = keys & ((1 << BUCKET_BITS) - 1)
        if self._buckets is not None:
            indices = np.searchsorted(self._buckets, indices)
        return Ragged(
            indices, np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts by id hash, returning ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. Texts are deduplicated, keeping the minimum id and the
    maximum label. Deduplication uses a content hash, so only the sampled texts are shuffled.
    """
    numeric_labels = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    doc_labels = aggregate(
        numeric_labels.where("label IN (0, 1)"), ["doc_id"], "int(max(label)) AS label"
    )
    texts = docs.select(
        "doc_id", "text", F.xxhash64(sanitize_text("text")).alias("digest")
    )
    doc_labels = texts.drop("text").join(doc_labels, "doc_id")
    deduplicated = aggregate(
        doc_labels, ["digest"], "min(doc_id) AS doc_id", "max(label) AS label"
    )
    sampled = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id", "digest").limit(
        max_examples
    )
    examples = texts.join(F.broadcast(sampled), ["doc_id", "digest"])
    return examples.dropDuplicates(["digest"]).select("text", "label")


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets observed in the examples and their log-count ratios."""
    letters = letter_table(LETTER_LIKE)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(letters)
        for chunk in chunks(batches, budget=1 << 19):
            features = extractor.present(chunk["text"])
            keys = 2 * features.values + np.repeat(
                chunk["label"].to_numpy(), features.sizes
            )
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "n"]
            )

    partial_counts = examples.mapInArrow(
        lambda batches: merge_partial_counts(count_buckets(batches), ["key"]),
        "key long, n long",
    )
    smoothed = "1 + sum(n * (key % 2)) AS toxic", "1 + sum(n * (1 - key % 2)) AS clean"
    counts = materialize(aggregate(partial_counts, ["key DIV 2 AS bucket"], *smoothed))
    toxic_total, clean_total = counts.selectExpr(
        "coalesce(sum(toxic), 1)", "coalesce(sum(clean), 1)"
    ).first()
    ratios = counts.selectExpr(
        "bucket", f"ln(toxic / {toxic_total}) - ln(clean / {clean_total}) AS ratio"
    )
    table = ratios.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _residual_sums(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Sum the residuals (probability minus label) over the examples containing each bucket."""
    letters = letter_table(LETTER_LIKE)

    def sum_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor, (weights, sums) = _FeatureExtractor(letters), np.zeros(
            (2, 1 << BUCKET_BITS)
        )
        weights[model.buckets] = model.ratios * model.coefficients
        for chunk in chunks(batches):
            features = extractor.present(chunk["text"])
            scores = sigmoid(model.intercept + features.sums(weights[features.values]))
            residuals = scores - chunk["label"].to_numpy()
            np.add.at(sums, features.values, np.repeat(residuals, features.sizes))
        buckets = np.flatnonzero(sums)
        yield pa.record_batch([buckets, sums[buckets]], ["bucket", "residual"])

    partial_sums = examples.mapInArrow(sum_residuals, "bucket long, residual double")
    table = aggregate(partial_sums, ["bucket"], "sum(residual) AS residual").toArrow()
    return np.bincount(
        table["bucket"].to_numpy(), table["residual"].to_numpy(), 1 << BUCKET_BITS
    )


def _vectorise_examples(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    letters = letter_table(LETTER_LIKE)
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(letters, buckets)
        for chunk in chunks(batches):
            indices, offsets = extractor.present(chunk["text"])
            sparse_parts = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), len(buckets), np.int32),
                Ragged(indices.astype(np.int32), offsets).to_lists(),
                Ragged(ratios[indices], offsets).to_lists(),
            ]
            arrays = [
                pa.array(part).cast(field.type)
                for part, field in zip(sparse_parts, fields)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=fields)
            yield pa.record_batch({"label": chunk["label"], "features": vectors})

    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    return examples.mapInArrow(vectorise, schema)


def _fit_buckets(
    examples: DataFrame,
    buckets: np.ndarray,
    ratios: np.ndarray,
    solver: LogisticRegression,
) -> ToxicityModel:
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    with cached(_vectorise_examples(examples, buckets, ratios)) as vectors:
        fitted = solver.fit(vectors.coalesce(n_partitions))
    coefficients = fitted.coefficients.toArray()
    nonzero = coefficients != 0
    return ToxicityModel(
        buckets[nonzero], ratios[nonzero], coefficients[nonzero], fitted.intercept
    )


def fit_toxicity(
    examples: DataFrame,
    penalty: float = 4.0,
    l1_ratio: float = 0.5,
    max_iter: int = 60,
) -> ToxicityModel:
    """Train the classifier on ``text`` and ``label``, ignoring labels other than 0 and 1.

    ``penalty`` is the regularisation strength relative to the summed log loss. If either class is
    missing or there are no n-grams, the result is an intercept-only model that predicts the
    fraction of toxic rows, or 0 if there are none.
    """
    valid_examples = limit_arrow_batch_size(examples.where("label IN (0, 1)"))
    examples = checkpoint_to_parquet(
        valid_examples.select(
            F.col("label").cast("int"), sanitize_text("text").alias("text")
        )
    )
    n_rows, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    buckets, ratios = _log_count_ratios(examples)
    prior = np.clip(n_toxic / max(n_rows, 1), 1e-12, 1 - 1e-12)
    model = ToxicityModel(
        buckets[:0], ratios[:0], ratios[:0], np.log(prior / (1 - prior))
    )
    if not (0 < n_toxic < n_rows and len(buckets)):
        return model
    solver = LogisticRegression(
        regParam=penalty / n_rows,
        elasticNetParam=l1_ratio,
        standardization=False,
        maxIter=max_iter,
    )
    is_active = np.zeros(len(buckets), bool)
    max_new_buckets = INITIAL_ACTIVE_SET_SIZE
    while True:
        # KKT condition: a zero weight is optimal iff the absolute gradient is <= the L1 penalty.
        abs_gradients = np.where(
            is_active, 0, np.abs(ratios * _residual_sums(examples, model)[buckets])
        )
        if abs_gradients.max() <= penalty * l1_ratio:
            return model
        # Also activate buckets close to the threshold, to reduce the number of refits.
        candidates = np.flatnonzero(abs_gradients > penalty * l1_ratio / 2)
        is_active[
            candidates[
                np.argsort(-abs_gradients[candidates], kind="stable")[:max_new_buckets]
            ]
        ] = True
        model = _fit_buckets(examples, buckets[is_active], ratios[is_active], solver)
        max_new_buckets *= 2


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is toxic.

    Null or empty texts have no n-grams and are scored from the intercept alone. Each row is scored
    independently, including duplicates. Empty input produces empty output.
    """
    letters = letter_table(LETTER_LIKE)
    weights = model.ratios * model.coefficients

    def score(texts: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        for features in map(_FeatureExtractor(letters, model.buckets).present, texts):
            yield [sigmoid(model.intercept + features.sums(weights[features.values]))]

    return annotate(docs, sanitize_text(text), score, "score double")
