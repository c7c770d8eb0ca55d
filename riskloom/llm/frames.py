"""Spark helpers for the corpus operators: Arrow batching, partial counts, checkpoints and joins."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.ragged import Ragged, slices_by_budget
from riskloom.runtime import resolve_output_folder

# Spark's default Arrow batch limit is 64 MB, and a task holds several off-heap copies of a batch.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# For operators that work best on a whole batch, which may slightly exceed BATCH_BYTES.
BLOCK_BYTES = 9 << 20

# Bytes of text processed at a time, so that arrays stay in cache. A longer text is its own chunk.
CHUNK_BYTES = 1 << 17

# Number of partial counts a task buffers for pre-aggregation before the shuffle.
COUNTS_IN_MEMORY = 1 << 20

MAX_BROADCAST_IDS = 2_000_000

# Maps each chunk of an input column to one array per output column.
Annotator = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def sanitize_text(column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit if it is unset, and return ``df`` unchanged."""
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def select_id_and_text(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id and the full sanitized ``text``, dropping rows with a null id."""
    text_df = df.select(
        F.col(key).cast("bigint").alias(key), sanitize_text("text").alias("text")
    )
    return limit_arrow_batch_size(text_df.where(F.col(key).isNotNull()))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _chunk_slices(column: pa.Array, budget: int) -> Iterator[slice]:
    if len(column):
        to_ragged = (
            Ragged.of_lists if pa.types.is_list(column.type) else Ragged.of_bytes
        )
        yield from slices_by_budget(to_ragged(column).offsets, budget)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``budget`` bytes of ``column``."""
    return (
        batch[span]
        for batch in batches
        for span in _chunk_slices(batch[column], budget)
    )


def annotate(
    df: DataFrame,
    source: Column,
    annotator: Annotator,
    schema: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``source``, replacing any with the same name.

    Only ``source`` is serialized to Python, and no shuffle is needed.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in annotator(
            batch[s] for batch in batches for s in _chunk_slices(batch, budget)
        ):
            typed = [
                pa.array(array).cast(field.type) for array, field in zip(arrays, fields)
            ]
            yield pa.StructArray.from_arrays(typed, fields=fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    result_col = F.arrow_udf(compute, result_schema).asNondeterministic()(source)
    tmp_name = "_" * (1 + max(map(len, df.columns)))
    new_cols = {name: F.col(tmp_name)[name] for name in result_schema.names}
    return (
        limit_arrow_batch_size(df)
        .withColumn(tmp_name, result_col)
        .withColumns(new_cols)
        .drop(tmp_name)
    )


def filter_by_annotation(
    docs: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that ``annotate_fn`` derives from ``text``, avoiding name collisions."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return annotate_fn(wrapped_df).where(condition).select("row.*")


def merge_partial_counts(
    counts: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum column ``n`` of a task's partial counts by ``keys``, in bounded memory."""

    def sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(keys, use_threads=False)
        return (
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    buffer, n_buffered = [], 0
    for batch in counts:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered > COUNTS_IN_MEMORY:
            buffer = sum_by_key(buffer)
            n_buffered = sum(map(len, buffer))
            if n_buffered > COUNTS_IN_MEMORY // 2:
                yield from buffer
                buffer, n_buffered = [], 0
    if buffer:
        yield from sum_by_key(buffer)


def checkpoint_to_parquet(
    df: DataFrame, path: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, by default in the shared folder, and read it back."""
    path = resolve_output_folder(df.sparkSession, path)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, allowing AQE to split skewed partitions.

    AQE requires both sides to come directly from a shuffle, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint_to_parquet(agg_df), keys, how)


def join_skewed(df: DataFrame, other: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Inner join using a broadcast join for the hot keys and a shuffle join for the rest.

    The caller must keep ``hot_keys`` and the matching rows of ``other`` small, as both are broadcast.
    """
    join_keys = hot_keys.columns
    hot_keys = F.broadcast(hot_keys)
    hot_df = df.join(
        F.broadcast(other.join(hot_keys, join_keys, "left_semi")), join_keys
    )
    return hot_df.union(
        df.join(hot_keys, join_keys, "left_anti").join(other, join_keys)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join a wide DataFrame to single-column ``ids``, broadcasting them if small."""
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    (key,), lookup_df = ids.columns, ids.toDF("wanted")
    return df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df,
        df[key] == lookup_df.wanted,
        how,
    )
