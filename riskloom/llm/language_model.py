"""Score texts with a hidden Markov language model trained on the corpus itself.

A state emits a word class, and the class emits a word in proportion to its smoothed count. Frequent
words are hashed into enough classes that most get their own; rare words are grouped by suffix. This
bounds the number of parameters per state, while the vocabulary stays in a distributed table.

Texts are dictionary-encoded in blocks. Only the dictionaries are shuffled to count words, so even
the most frequent word has just one row per block.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, number
from riskloom.llm.frames import (
    BLOCK_BYTES,
    annotate,
    chunks,
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    sanitize_text,
)
from riskloom.llm.hashing import WHITE_SPACE, word_bounds
from riskloom.llm.hmm import WINDOW, HiddenMarkovModel
from riskloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from riskloom.model import SEED

N_STATES = 8

# Convergence threshold on a pass's log-likelihood gain per token, equal to 0.1% of the perplexity.
TOLERANCE = 1e-3

# Full-corpus training is warm-started from a model fitted on this many windows.
SEED_WINDOWS = 1_000
SEED_ITERATIONS = 25
# Baum-Welch learns word order from a low self-transition bias, languages and topics from a high one.
SEED_SELF_TRANSITION_BIASES = (0, 2)

# Class 0 is the end-of-text token, followed by the suffix classes, then the frequent-word classes.
SUFFIX_CLASSES = 1 << 10
WORD_CLASSES = 1 << 15
N_CLASSES = 1 + SUFFIX_CLASSES + WORD_CLASSES
FREQUENT_COUNT, FREQUENT_SHARE = 5, 1e-5

# Dictionary slots and classes are skewed but have few repeated runs, so they need an entropy coder.
_CODEC = "zstd"

_BLOCK_SCHEMA = (
    "doc_id array<long>, is_training array<boolean>, n_tokens array<long>, slots binary, "
    "word array<string>, n array<long>"
)
_SEQUENCE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, count_score double, "
    "within_class_score double, classes binary"
)


class Corpus(NamedTuple):
    """Texts encoded as class sequences, with training token counts per class and vocabulary size."""

    sequences: DataFrame
    class_tokens: np.ndarray
    n_words: int


def _to_byte_planes(slots: np.ndarray) -> np.ndarray:
    """Group the bytes of 32-bit integers by byte position, so that zeros form compressible runs."""
    return slots.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its tokens as dictionary slots and each word's training count."""
    for block in chunks(batches, budget=BLOCK_BYTES):
        lowercased = Ragged.of_bytes(pc.ascii_lower(block["text"]))
        starts, ends = word_bounds(lowercased)
        offsets = np.searchsorted(starts, lowercased.offsets)
        word_bytes = np.frombuffer(
            lowercased.values.tobytes().translate(None, WHITE_SPACE), np.uint8
        )
        # Use the empty string as the end-of-text token, since it cannot collide with a real word.
        words = Ragged(
            word_bytes, sizes_to_offsets(np.insert(ends - starts, offsets[1:], 0))
        )
        encoded, n_tokens = words.to_binary().dictionary_encode(), np.diff(offsets) + 1
        codes, is_training = encoded.indices.to_numpy(), np.array(block["is_training"])
        # Give the most frequent words the lowest slots, whose zero high bytes compress well.
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        slots, dictionary = np.argsort(frequency_order)[codes], encoded.dictionary.take(
            frequency_order
        )
        counts = np.bincount(
            slots[np.repeat(is_training, n_tokens)], minlength=len(dictionary)
        )
        columns = [
            *(
                Ragged.of_one(x).to_lists()
                for x in (block["doc_id"], is_training, n_tokens)
            ),
            Ragged.of_one(_to_byte_planes(slots)).to_binary(),
            *(
                Ragged.of_one(x).to_lists()
                for x in (dictionary.cast(pa.string()), counts)
            ),
        ]
        yield pa.record_batch(columns, _BLOCK_SCHEMA.split()[::2])


def _count_words(blocks: DataFrame) -> DataFrame:
    """Return each dictionary slot with its word's class and ``total`` count in the training set."""
    training_lengths = blocks.selectExpr(
        "inline(arrays_zip(is_training, n_tokens))"
    ).where("is_training")
    n_tokens = training_lengths.agg(F.sum("n_tokens")).first()[0] or 0
    min_count = max(FREQUENT_COUNT, math.ceil(FREQUENT_SHARE * n_tokens))
    slots = blocks.selectExpr(
        "block", "posexplode(arrays_zip(word, n)) AS (slot, entry)"
    )
    return (
        slots.select("block", "slot", "entry.*")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY word) AS total",
            "block = min(block) OVER (PARTITION BY word) AS is_first",
        )
        .selectExpr(
            "* EXCEPT (word)",
            f"""int(CASE WHEN word = '' THEN 0
                WHEN total < {min_count} THEN 1 + pmod(xxhash64(right(word, 3)), {SUFFIX_CLASSES})
                ELSE {1 + SUFFIX_CLASSES} + pmod(xxhash64(word), {WORD_CLASSES}) END) AS class""",
        )
    )


def _build_class_sequences(
    class_mass: np.ndarray, block: pa.Table, entries: pa.Table
) -> pa.Table:
    """Convert a block's texts to class sequences, with known-token counts and count-based scores."""
    entries = entries.sort_by("slot")
    word_count, word_class = (entries[name].to_numpy() for name in ("total", "class"))
    slots = _from_byte_planes(block["slots"][0].as_buffer())
    tokens = Ragged(slots, sizes_to_offsets(block["n_tokens"][0].values.to_numpy()))
    slot_metrics = (
        word_count > 0,
        np.log10(word_count + 1),
        np.log10((word_count + 1) / class_mass[word_class]),
    )
    columns = [
        *(block[name][0].values for name in ("doc_id", "is_training", "n_tokens")),
        *(tokens.sums(metric[slots]) for metric in slot_metrics),
        tokens._replace(values=word_class.astype("<u2")[slots]).to_binary(),
    ]
    return pa.table(columns, _SEQUENCE_SCHEMA.split()[::2])


def encode_corpus(docs: DataFrame, is_training: Column) -> Corpus:
    """Count words in the training texts, and encode every text in full as a class sequence.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
    null or empty text has only that token. A null ``is_training`` is treated as false. Every row is
    counted and scored, including duplicates and rows with a null id. Other columns are ignored.
    """
    rows = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        sanitize_text("text").alias("text"),
    )
    blocks_with_ids = rows.mapInArrow(
        _dictionary_encode_blocks, _BLOCK_SCHEMA
    ).withColumn("block", F.monotonically_increasing_id())
    blocks = checkpoint_to_parquet(blocks_with_ids, codec=_CODEC)
    slots = checkpoint_to_parquet(_count_words(blocks), codec=_CODEC)
    agg_exprs = "sum(n) AS n_tokens", "count_if(is_first AND total > 0) AS n_words"
    class_stats = (
        aggregate(slots, ["class"], *agg_exprs).toArrow().to_pandas().set_index("class")
    )
    n_tokens, n_words = (
        class_stats.reindex(range(N_CLASSES), fill_value=0).to_numpy(int).T
    )
    # Apply add-one smoothing, reserving one unknown word per suffix class.
    has_unknown = np.isin(np.arange(N_CLASSES), np.arange(1, 1 + SUFFIX_CLASSES))
    class_mass = np.maximum(n_tokens + n_words + has_unknown, 1)

    entries = slots.select("block", "slot", "total", "class").groupBy("block")
    cogrouped = blocks.drop("word", "n").groupBy("block").cogroup(entries)
    sequences = cogrouped.applyInArrow(
        lambda left, right: _build_class_sequences(class_mass, left, right),
        _SEQUENCE_SCHEMA,
    )
    return Corpus(
        checkpoint_to_parquet(sequences, codec=_CODEC), n_tokens, int(n_words.sum())
    )


def _decode_classes(column: pa.Array) -> Ragged:
    data, offsets = Ragged.of_bytes(column)
    return Ragged(data.view("<u2"), offsets // 2)


def _split_into_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each sequence into windows, with one output row per window."""
    for chunk in chunks(batches, "classes"):
        sequences = _decode_classes(chunk["classes"])
        n_windows = -(-sequences.sizes // WINDOW)
        starts = np.repeat(sequences.offsets[:-1], n_windows) + WINDOW * concat_ranges(
            0, n_windows
        )
        windows = Ragged(sequences.values, np.append(starts, len(sequences.values)))
        yield pa.record_batch([windows.to_binary()], ["classes"])


def _run_em_step(
    sequences: DataFrame, model: HiddenMarkovModel
) -> tuple[HiddenMarkovModel, float]:
    """Return the updated model and the log-likelihood of the windows under the input model."""
    state_cols = [f"state_{state}" for state in range(len(model.transition))]
    # An extra row after the expected counts holds the log-likelihood.
    shape = 2 + len(state_cols) + N_CLASSES + 1, len(state_cols)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in chunks(batches, "classes", budget=1 << 18):
            expected_counts, log_likelihood = model.expectation(
                _decode_classes(chunk["classes"])
            )
            counts[:-1] += expected_counts
            counts[-1, 0] += log_likelihood
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_cols]
        )

    schema = ", ".join(["line long", *(f"{state} double" for state in state_cols)])
    totals_df = (
        sequences.select("classes")
        .mapInArrow(accumulate_counts, schema)
        .groupBy("line")
        .sum(*state_cols)
    )
    totals_pdf = (
        totals_df.toArrow()
        .to_pandas()
        .set_index("line")
        .reindex(range(shape[0]), fill_value=0)
    )
    totals = totals_pdf.to_numpy(float)
    return HiddenMarkovModel.from_counts(totals[:-1]), totals[-1, 0]


def baum_welch_pass(
    sequences: DataFrame, model: HiddenMarkovModel
) -> HiddenMarkovModel:
    """Run one expectation-maximisation step, aggregating counts across all partitions."""
    return _run_em_step(sequences, model)[0]


def train_hmm(
    corpus: Corpus,
    n_states: int = N_STATES,
    passes: int | None = None,
    seed: int = SEED,
) -> HiddenMarkovModel:
    """Train the HMM on every token of the training texts until the log-likelihood converges.

    If ``passes`` is given, run exactly that many passes instead. Early Baum-Welch iterations only
    break the symmetry between states, so training warm-starts from the better of two models fitted
    on windows sampled from all positions. Without training texts, all classes are equally likely.
    """
    training = corpus.sequences.where("is_training")
    init_model = partial(
        HiddenMarkovModel.at_random, corpus.class_tokens, n_states, seed
    )
    model = init_model()
    windows = training.select("classes").mapInArrow(
        _split_into_windows, "classes binary"
    )
    sample = (
        windows.orderBy(F.xxhash64("classes", F.lit(seed)))
        .limit(SEED_WINDOWS)
        .toArrow()
    )
    if len(sample):
        sampled_windows = _decode_classes(sample["classes"].unique())
        candidates = (
            init_model(bias).fitted(sampled_windows, SEED_ITERATIONS)
            for bias in SEED_SELF_TRANSITION_BIASES
        )
        model = max(
            candidates,
            key=lambda candidate: candidate.log10_likelihoods(sampled_windows).sum(),
        )
    if passes is not None:
        for _ in range(passes):
            model = baum_welch_pass(training, model)
        return model
    prev_log_likelihood = -math.inf
    min_gain = TOLERANCE * corpus.class_tokens.sum()
    while True:
        model, log_likelihood = _run_em_step(training, model)
        if log_likelihood - prev_log_likelihood <= min_gain:
            return model
        prev_log_likelihood = log_likelihood


def score_corpus(corpus: Corpus, model: HiddenMarkovModel) -> DataFrame:
    """Return each text's exact log10 probability ``score`` and add-one unigram ``base_score``.

    ``n_known`` counts the text's tokens that were seen in training, and ``train_tokens`` is the
    total number of training tokens.
    """

    def score_sequences(columns: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        return (
            [model.log10_likelihoods(_decode_classes(column))] for column in columns
        )

    n_tokens = int(corpus.class_tokens.sum())
    log_denominator = number(math.log10(n_tokens + corpus.n_words + 1))
    scored = annotate(
        corpus.sequences,
        F.col("classes"),
        score_sequences,
        "class_score double",
        BLOCK_BYTES,
    )
    return scored.selectExpr(
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        f"{n_tokens}L AS train_tokens",
        f"count_score - n_tokens * {log_denominator} AS base_score",
        "class_score + within_class_score AS score",
    )
