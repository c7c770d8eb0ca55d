"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each filter cell is a bitmask with one bit per language, so three lookups and an AND return all
languages that contain an n-gram. A text's hits are counted per language, then corrected for the
false positives expected from that language's fill ratio.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm.frames import (
    annotate,
    chunks,
    merge_partial_counts,
    limit_arrow_batch_size,
    sanitize_text,
)
from riskloom.llm.hashing import char_ngram_hashes, fold, letter_table
from riskloom.llm.ragged import Ragged
from riskloom.runtime import collect_bounded, materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)

# The language index is packed into the low byte of the n-gram hash during counting.
MAX_LANGUAGES = 256

# Quotations and boilerplate put every common n-gram into every language. An n-gram is therefore
# added to a language only if its rate is at least this fraction of its highest rate in any language.
MIN_RELATIVE_RATE = 0.2
# Caps each language at 1 / MIN_RATE n-grams, so the filter never saturates.
MIN_RATE = 1e-6

_CELL_BITS = 22
_CELLS = 1 << _CELL_BITS
_PROBES = 3
_FIRST_SHIFT = 64 - _CELL_BITS
_STRIDE_SHIFT = 64 - 2 * _CELL_BITS

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class LanguageFilter(NamedTuple):
    """Languages (most frequent first), one mask row per eight languages, and false positive rates."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def _hits(self, ngrams: Ragged) -> np.ndarray:
        cell = (ngrams.values >> _FIRST_SHIFT).view(np.int64)
        stride = (ngrams.values >> _STRIDE_SHIFT).view(np.int64) | 1
        hit_masks = self.masks.take(cell, axis=1)
        for _ in range(1, _PROBES):
            cell = (cell + stride) & (_CELLS - 1)
            hit_masks &= self.masks.take(cell, axis=1)
        bin_offsets = ngrams.owners << 8
        n_bins = len(ngrams.sizes) << 8
        mask_counts = (
            np.bincount(bin_offsets + mask_row, minlength=n_bins)
            for mask_row in hit_masks
        )
        return np.hstack(
            [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in mask_counts]
        )

    def shares(self, normalized: Ragged) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        hits = sum(map(self._hits, char_ngram_hashes(normalized, NGRAM_ORDERS)))[
            :, : len(self.languages)
        ]
        ngram_counts = sum(
            np.maximum(normalized.sizes - order + 1, 0) for order in NGRAM_ORDERS
        )
        fp_rates = self.false_positive_rates
        return (
            (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (1 - fp_rates)
        ).clip(0, 1)


def _count_ngrams(examples: DataFrame) -> DataFrame:
    letters = letter_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, budget=1 << 19):
            language_idx = chunk["language"].to_numpy().astype(np.uint8)
            for ngrams in char_ngram_hashes(fold(chunk["text"], letters), NGRAM_ORDERS):
                keys = ngrams.values >> 8 << 8 | np.repeat(language_idx, ngrams.sizes)
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    partial_counts = examples.mapInArrow(
        lambda batches: merge_partial_counts(count_partition(batches), ["key"]),
        "key long, n long",
    )
    return aggregate(
        partial_counts,
        ["key & -256 AS gram", "int(key & 255) AS language"],
        "sum(n) AS n",
    )


def _build_filter_masks(counts: DataFrame) -> pa.Table:
    """Collect the non-zero mask bytes. The result is bounded by the filter size."""
    totals = F.broadcast(aggregate(counts, ["language"], "sum(n) AS total"))
    # Each window partition holds at most one row per language.
    rates = counts.join(totals, "language").selectExpr(
        "gram",
        "language",
        "n / total AS rate",
        "max(n / total) OVER (PARTITION BY gram) AS top",
    )
    frequent_ngrams = rates.where(
        f"rate >= greatest({MIN_RATE}, {MIN_RELATIVE_RATE} * top)"
    )
    first_cell, stride = (
        f"shiftrightunsigned(gram, {n})" for n in (_FIRST_SHIFT, _STRIDE_SHIFT)
    )
    cells = ", ".join(
        f"({first_cell} + {n} * ({stride} | 1)) % {_CELLS}" for n in range(_PROBES)
    )
    return aggregate(
        frequent_ngrams.selectExpr("language", f"explode(array({cells})) AS cell"),
        ["tinyint(language DIV 8) AS line", "int(cell) AS place"],
        "smallint(bit_or(1 << (language % 8))) AS mask",
    ).toArrow()


def fit_language_filter(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text"
) -> LanguageFilter:
    """Learn each language's n-grams from all labelled rows. Duplicate rows count each time."""
    columns = F.col(label_col).cast("string").alias("name"), sanitize_text(
        text_col
    ).alias("text")
    labelled = limit_arrow_batch_size(docs.select(*columns).where("name IS NOT NULL"))
    label_counts = collect_bounded(
        labelled.groupBy("name").count(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(
        name for name, _ in sorted(label_counts, key=lambda row: (-row[1], row[0]))
    )
    masks = np.zeros((-(-len(languages) // 8), _CELLS), np.uint8)
    if languages:
        language_idx = F.array_position(F.lit(list(languages)), F.col("name")) - 1
        counts = _count_ngrams(labelled.select(language_idx.alias("language"), "text"))
        entries = _build_filter_masks(materialize(counts))
        masks[entries["line"].to_numpy(), entries["place"].to_numpy()] = entries[
            "mask"
        ].to_numpy()
    fill_ratios = np.ravel(
        [
            np.bincount(mask_row, minlength=256) @ _BITS_OF_BYTE / _CELLS
            for mask_row in masks
        ]
    )
    return LanguageFilter(languages, masks, fill_ratios[: len(languages)] ** _PROBES)


def identify_languages(
    docs: DataFrame, model: LanguageFilter, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the language with more training rows, then to the first by name. Each row is
    scored independently, including duplicates. Existing columns with either name are overwritten.
    """
    letters = letter_table()
    labels = np.array([*model.languages, UNDETERMINED])

    def predict(texts: Iterator[pa.Array]) -> Iterator[tuple]:
        for normalized in (fold(chunk, letters) for chunk in texts):
            scores = (
                model.shares(normalized)
                if model.languages
                else np.zeros((len(normalized.sizes), 1))
            )
            best_idx = np.where(normalized.sizes > 1, scores.argmax(axis=1), -1)
            yield labels[best_idx], scores.max(axis=1)

    return annotate(
        docs, sanitize_text(text_col), predict, "lang_pred string, score double"
    )
