"""Store a tokenized corpus as directly addressable code (DAC) files, ordered by document id.

Tasks write uniquely named files. Spark then commits a manifest that lists the valid files and
their offsets in the global token sequence, so orphaned files from failed or retried tasks are
never read. The folder may be on any file system that both Spark and PyArrow can open.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from riskloom.llm.dac import CHUNK_WIDTHS, DacReader, validate_widths, encode_file
from riskloom.llm.frames import chunks, select_id_and_text
from riskloom.llm.presplit import ENCODING_BYTES, TextEncoder, WordSplitter
from riskloom.llm.ragged import Ragged, sizes_to_offsets
from riskloom.llm.vocabulary import bytes_to_unicode, parse_vocabulary
from riskloom.operators.ordered import running_totals
from riskloom.sources import files

TOKENS_PER_FILE = 1 << 21

_WRITTEN_FILES_SCHEMA = (
    "place bigint, file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
)


def _resolve_token_path(folder: str, name: str = "") -> tuple[FileSystem, str]:
    # Spark formats local paths as "file:/path", without URI escaping.
    filesystem, path = FileSystem.from_uri(folder.removeprefix("file:"))
    return filesystem, f"{path}/tokens/{name}"


def _open(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_token_path(folder, name)
    return filesystem.open_input_file(path)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Ragged:
    byte_to_char = bytes_to_unicode()
    tokenize = tokenizer.model.tokenize
    ids = []
    offsets = [0]
    for word in words.to_numpy(zero_copy_only=False):
        ids += [
            token.id
            for token in tokenize(word.decode("latin-1").translate(byte_to_char))
        ]
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.int32), np.array(offsets))


def _group_into_files(
    parts: Iterable[tuple[np.ndarray, Ragged]], n_tokens: int
) -> Iterator[list]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(tokens.values) for _, tokens in buffer) >= n_tokens:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    widths: Sequence[int] = CHUNK_WIDTHS,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty texts produce only ``end_id``, and long texts are never truncated. Rows with a
    duplicate ``doc_id`` are all written, ordered by text; rows with a null ``doc_id`` are dropped.
    Other columns are ignored. Empty input produces an empty store. Raises ``FileExistsError`` if
    ``folder`` already contains a store.
    """
    validate_widths(widths)
    folder = files.qualify_path(docs.sparkSession, folder)
    if files.exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"There is a token store in {folder} already.")
    splitter = WordSplitter(parse_vocabulary(tokenizer_json).added)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        encoder = TextEncoder(
            splitter, partial(_encode_words, Tokenizer.from_str(tokenizer_json))
        )
        for chunk in chunks(batches, budget=min(ENCODING_BYTES, tokens_per_file)):
            ids = encoder.encode(chunk["text"])
            terminated = np.insert(ids.values, ids.offsets[1:], end_id)
            yield chunk["doc_id"].to_numpy().copy(), Ragged(
                terminated, sizes_to_offsets(ids.sizes + 1)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_token_path(folder)
        filesystem.create_dir(path)
        file_groups = _group_into_files(tokenize_batches(batches), tokens_per_file)
        for sort_key, parts in enumerate(
            file_groups, TaskContext.get().partitionId() << 24
        ):
            doc_ids = np.concatenate([ids for ids, _ in parts])
            tokens = Ragged.joined([tokens for _, tokens in parts])
            name = f"{sort_key:014x}-{uuid.uuid4().hex}.dac"
            with filesystem.open_output_stream(path + name) as file:
                file.writelines(encode_file(doc_ids, tokens, widths))
            entry = sort_key, name, doc_ids[0], len(doc_ids), len(tokens.values)
            yield pa.record_batch(
                [[value] for value in entry], _WRITTEN_FILES_SCHEMA.split()[::2]
            )

    partitioned = select_id_and_text(docs).repartitionByRange("doc_id")
    written_files = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _WRITTEN_FILES_SCHEMA
    )
    manifest = running_totals(written_files, [], "place", ["n_tokens"]).selectExpr(
        "file", "first_doc_id", "n_docs", "n_tokens_before AS start", "n_tokens"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each file's name, first document id, counts and ``start`` offset."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian unsigned 32-bit integers as binary if ``packed`` is set.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with _open(folder, entry["file"]) as file:
                doc_ids, tokens = DacReader(file).documents()
            signed = tokens._replace(values=tokens.values.view("<i4"))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + tokens.offsets[:-1],
                    "n_tokens": tokens.sizes,
                    "ids": tokens.to_binary() if packed else signed.to_lists(),
                }
            )

    # The manifest is tiny relative to the files it lists, so its size must not set the parallelism.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = (
        read_manifest(spark, folder).select("file", "start").repartition(n_partitions)
    )
    ids_type = "binary" if packed else "array<int>"
    return manifest.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each distinct global ``position`` using random access.

    Null and out-of-range positions are dropped.
    """
    folder = files.qualify_path(positions.sparkSession, folder)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with _open(folder, name) as file:
                    reader = DacReader(file)
                    tokens += [
                        reader.token(row["position"] - row["start"]) for row in rows
                    ]
            yield batch.select(["position"]).append_column(
                "token", pa.array(tokens, pa.int32())
            )

    # Range join positions to files, using fixed-width bins of the token sequence as the join key.
    first_bin = f"start DIV {TOKENS_PER_FILE}"
    last_bin = f"(start + n_tokens - 1) DIV {TOKENS_PER_FILE}"
    file_bins = read_manifest(positions.sparkSession, folder).selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin})) AS stretch"
    )
    distinct_positions = positions.selectExpr("bigint(position) AS position").distinct()
    return (
        distinct_positions.selectExpr(
            "position", f"position DIV {TOKENS_PER_FILE} AS stretch"
        )
        .join(file_bins, "stretch")
        .where("position >= start AND position < start + n_tokens")
        .select("position", "file", "start")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position bigint, token int")
    )
