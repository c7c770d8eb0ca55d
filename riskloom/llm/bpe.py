"""Byte-level BPE encoding and decoding with a tokenization automaton. Requires no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bpe_automaton import arc_labels, compile_merges
from riskloom.llm.frames import annotate, sanitize_text
from riskloom.llm.presplit import ENCODING_BYTES, TextEncoder, WordSplitter
from riskloom.llm.ragged import Ragged
from riskloom.llm.vocabulary import Vocabulary


def _decode_paths(token_bytes: Ragged, token_ids: Ragged) -> list[str]:
    byte_strings = (
        token_bytes.take(token_ids.values.astype(int))
        .regroup(token_ids.offsets)
        .to_binary()
    )
    return [data.decode(errors="replace") for data in byte_strings.to_pylist()]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, replacing any existing column of that name.

    Null or empty text yields no tokens. Added tokens are matched in the text but never inserted.
    Rows are encoded independently, including duplicates. Empty input gives an empty result.
    """
    automaton = compile_merges(vocabulary)
    splitter = WordSplitter(vocabulary.added)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        encoder = TextEncoder(splitter, automaton.encode)
        return ([encoder.encode(texts).to_lists()] for texts in batches)

    return annotate(
        docs, sanitize_text(text_col), encode_batches, "ids array<int>", ENCODING_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    A null array decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8,
    such as at the end of a truncated sequence, is replaced with U+FFFD.
    """
    token_bytes = arc_labels(vocabulary)
    vocab_size = len(vocabulary.spellings)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list[list[str]]]:
        for ids in map(Ragged.of_lists, batches):
            yield [
                _decode_paths(
                    token_bytes,
                    ids.where((ids.values >= 0) & (ids.values < vocab_size)),
                )
            ]

    return annotate(df, F.col(ids_col), decode_batches, "decoded string")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    automaton = compile_merges(vocabulary)
    splitter = WordSplitter(vocabulary.added)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for ids in map(TextEncoder(splitter, automaton.encode).encode, batches):
            yield ids.to_lists(), _decode_paths(automaton.labels, ids)

    schema = "ids array<int>, decoded string"
    return annotate(
        docs, sanitize_text(text_col), round_trip_batches, schema, ENCODING_BYTES
    )
