"""Spark session setup and helpers for checkpointing, caching, collecting and parallel actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Unix domain sockets speed up Python task startup. Enabled only in local mode, since cluster
# directories can exceed the socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


class TooManyRows(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session in UTC. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within the block and unpersist it on exit.

    The cache is populated eagerly so concurrent actions do not each rerun a stateful streaming
    operator.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, bound: int, what: str) -> list[Row]:
    """Collect all rows, or raise without fetching the rest if there are more than ``bound``."""
    rows = frame.take(bound + 1)
    if len(rows) > bound:
        raise TooManyRows(f"More than {bound} {what}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so that scanning it does not start Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def local_copy(frame: DataFrame, bound: int, what: str) -> DataFrame:
    """Collect a table of at most ``bound`` rows into a local DataFrame to avoid recomputation."""
    return create_small_dataframe(
        frame.sparkSession, collect_bounded(frame, bound, what), frame.schema
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
