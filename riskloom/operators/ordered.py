"""Exact running totals and row numbers that stay parallel under data skew."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, array, number
from riskloom.runtime import local_copy, materialize

# Target size of a window task, in rows times columns.
CELLS_PER_RANGE = 1_000_000
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 64
# Ties that inflate a table, or one of its ranges, by this factor are aggregated before the shuffle.
MAX_EXPANSION_FACTOR = 2

_ROWS_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_RANGE_THROUGH_CURRENT = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _over_clause(keys: Sequence[str], order_col: str, frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {order_col} {frame})"


def _sum_before(measure: str, keys: Sequence[str], order_col: str) -> str:
    return f"coalesce(sum({measure}) {_over_clause(keys, order_col, _ROWS_BEFORE)}, 0)"


def _running_total_exprs(
    keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> list[str]:
    return [
        *(
            f"{_sum_before(name, keys, order_col)} AS {name}_before"
            for name in measures
        ),
        *(
            f"sum({name}) {_over_clause(keys, order_col, _ALL_ROWS)} AS {name}_total"
            for name in measures
        ),
        f"lag({order_col}) {_over_clause(keys, order_col)} AS previous",
    ]


def with_range_id(df: DataFrame, edges: str, max_edges: int, value: str) -> DataFrame:
    """Add ``_range``, the number of sorted ``edges`` at or below ``value``, using binary search."""
    ranged_df = df.selectExpr("*", "0 AS _range")
    for stride in (1 << bit for bit in reversed(range(max_edges.bit_length()))):
        edge = f"get({edges}, _range + {stride - 1})"
        ranged_df = ranged_df.withColumn(
            "_range", F.expr(f"_range + IF({edge} <= {value}, {stride}, 0)")
        )
    return ranged_df


def _split_large_groups(
    counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n_rows: int,
    n_ranges: int,
    max_group_rows: float,
) -> DataFrame | None:
    """Add ``_range`` to split groups larger than ``max_group_rows``; return None if there are none.

    Group sizes and range boundaries are estimated from a bounded sample. They only affect load
    balancing, not results.
    """
    group_hash = f"xxhash64({', '.join(keys) or 0})"
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows)
    sample_df = counts.sample(fraction, seed=0).selectExpr(
        f"{group_hash} AS owner", f"{order_col} AS x"
    )
    sample_pdf = sample_df.toArrow().to_pandas()
    group_sizes = sample_pdf.owner.value_counts()
    large_groups = group_sizes.index[
        group_sizes > max(max_group_rows * fraction, SAMPLES_PER_RANGE)
    ].tolist()
    if not large_groups:
        return None
    edges = (
        sample_pdf.x[sample_pdf.owner.isin(large_groups)]
        .sort_values()
        .iloc[::SAMPLES_PER_RANGE]
        .unique()
    )
    ranged_df = with_range_id(counts, array(map(number, edges)), len(edges), order_col)
    is_large = f"{group_hash} IN ({', '.join(map(str, large_groups))})"
    return ranged_df.withColumn("_range", F.expr(f"IF({is_large}, _range, 0)"))


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    derived_exprs: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before``, ``<measure>_total`` and ``previous`` (the lag of ``order_col``).

    ``counts`` must have non-null keys and one row per group and value of the numeric ``order_col``,
    so ties are already aggregated. A plain window would process each group in a single task.
    Instead, large groups are split by value into equal-sized ranges, and each range is summed
    independently and offset by the totals of the preceding ranges.

    The aliased ``derived_exprs`` are added after the shuffle and may be used as measures.
    """
    observation = Observation()
    counts = materialize(counts.observe(observation, F.count("*").alias("rows")))
    n_rows = observation.get["rows"]
    rows_per_task = CELLS_PER_RANGE / (len(measures) + 2)
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_tasks, ranged_df = parallelism, None
    if n_rows > rows_per_task:
        n_tasks = min(
            max(math.ceil(n_rows / rows_per_task), 2 * parallelism), MAX_RANGES
        )
        ranged_df = _split_large_groups(
            counts, keys, order_col, n_rows, n_tasks, rows_per_task
        )
    if ranged_df is None:
        grouped_df = counts.repartition(n_tasks, *keys) if keys else counts
        return grouped_df.selectExpr("*", *derived_exprs).selectExpr(
            "*", *_running_total_exprs(keys, order_col, measures)
        )

    range_keys = [*keys, "_range"]
    agg_exprs = [
        f"max({order_col}) AS {order_col}",
        *(f"sum({name}) AS {name}" for name in measures),
    ]
    range_totals_df = aggregate(
        ranged_df.selectExpr("*", *derived_exprs), range_keys, *agg_exprs
    )
    offsets_df = range_totals_df.selectExpr(
        *range_keys, *_running_total_exprs(keys, order_col, measures)
    )
    partitioned_df = ranged_df.repartition(n_tasks, *range_keys).selectExpr(
        "*", *derived_exprs
    )
    local_totals_df = partitioned_df.selectExpr(
        "*",
        *(
            f"{_sum_before(name, range_keys, order_col)} AS _{name}_within"
            for name in measures
        ),
        f"lag({order_col}) {_over_clause(range_keys, order_col)} AS _lag",
    )
    return local_totals_df.join(offsets_df, range_keys).selectExpr(
        *partitioned_df.drop("_range").columns,
        *(f"{name}_before + _{name}_within AS {name}_before" for name in measures),
        *(f"{name}_total" for name in measures),
        "coalesce(_lag, previous) AS previous",
    )


class RangePartitions(NamedTuple):
    """Rows split into ranges, keyed by the ``within`` columns, for ``n_tasks`` tasks.

    ``copies`` is an expression for the number of identical input rows each row represents.
    ``carried`` holds the offsets: the :func:`running_totals` at the start of each range.
    """

    rows: DataFrame
    copies: str
    carried: DataFrame
    within: list[str]
    n_tasks: int


def partition_into_ranges(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Mapping[str, str]
) -> RangePartitions | None:
    """Prepare ranges for running totals of the ``measures`` expressions without pre-aggregating ties.

    When most values are distinct, pre-aggregation costs an extra full shuffle, and ties end up in
    the same range anyway. Otherwise it is worth the cost, and this function returns None. ``df`` is
    read several times, so it should be materialized. Requires at least one key and no null keys.
    """
    distinct_expr = f"approx_count_distinct(xxhash64({', '.join([*keys, order_col])}))"
    n_rows, n_distinct = df.selectExpr("count(*)", distinct_expr).first()
    if n_rows >= MAX_EXPANSION_FACTOR * n_distinct:
        return None
    rows_per_task = CELLS_PER_RANGE / (len(measures) + 2)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks, ranged_df = parallelism, None
    if n_rows > rows_per_task:
        n_tasks = min(
            max(math.ceil(n_rows / rows_per_task), 2 * parallelism), MAX_RANGES
        )
        ranged_df = _split_large_groups(
            df, keys, order_col, n_rows, n_tasks, rows_per_task
        )
    ranged_df, range_keys = (
        (df, [*keys]) if ranged_df is None else (ranged_df, [*keys, "_range"])
    )
    sum_exprs = (f"sum({expr}) AS {name}" for name, expr in measures.items())
    range_totals_df = aggregate(
        ranged_df,
        range_keys,
        f"max({order_col}) AS _last",
        "count(*) AS _size",
        *sum_exprs,
    )
    offsets_df = running_totals(range_totals_df, keys, "_last", list(measures)).drop(
        *measures
    )

    # A skewed range holds more than one task's share of the rows, so there are fewer than n_tasks.
    max_range_rows = MAX_EXPANSION_FACTOR * max(rows_per_task, n_rows / n_tasks)
    skewed_keys_df = offsets_df.where(f"_size > {number(max_range_rows)}").select(
        *range_keys
    )
    skewed_keys_df = local_copy(skewed_keys_df, n_tasks, "crowded ranges")
    if skewed_keys_df.isEmpty():
        return RangePartitions(ranged_df, "1", offsets_df, range_keys, n_tasks)
    skewed_df, unskewed_df = (
        ranged_df.join(F.broadcast(skewed_keys_df), range_keys, how)
        for how in ("semi", "anti")
    )
    aggregated_df = aggregate(skewed_df, ranged_df.columns, "count(*) AS _copies")
    weighted_df = unskewed_df.selectExpr("*", "1L AS _copies").unionByName(
        aggregated_df
    )
    return RangePartitions(weighted_df, "_copies", offsets_df, range_keys, n_tasks)


def running_totals_by_range(
    ranges: RangePartitions, order_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Sum the integer ``measures`` per group and value, and add their :func:`running_totals`.

    Tie aggregation and the running totals share a single shuffle and sort.
    """
    range_keys = ranges.within
    # Sort before adding the measure columns to reduce memory use.
    sorted_df = ranges.rows.repartition(
        ranges.n_tasks, *range_keys
    ).sortWithinPartitions(*range_keys, order_col)
    measure_exprs = (
        f"({expr}) * {ranges.copies} AS {name}" for name, expr in measures.items()
    )
    rank_window = _over_clause(range_keys, order_col)
    sum_window = _over_clause(range_keys, order_col, _RANGE_THROUGH_CURRENT)
    cumulative_df = sorted_df.selectExpr(
        *range_keys, order_col, *measure_exprs
    ).selectExpr(
        "*",
        *_running_total_exprs(range_keys, order_col, list(measures)),
        *(f"sum({name}) {sum_window} AS _{name}_through" for name in measures),
        f"rank() {rank_window} = row_number() {rank_window} AS _leads_tie",
    )
    local_totals_df = (
        cumulative_df.where("_leads_tie")
        .withColumns(
            {name: F.expr(f"_{name}_through - {name}_before") for name in measures}
        )
        .drop("_leads_tie", *(f"_{name}_through" for name in measures))
    )
    if "_range" not in range_keys:
        return local_totals_df
    joined_df = local_totals_df.alias("own").join(
        ranges.carried.alias("carried"), range_keys
    )
    return joined_df.selectExpr(
        *(key for key in range_keys if key != "_range"),
        order_col,
        *measures,
        *(
            f"carried.{name}_before + own.{name}_before AS {name}_before"
            for name in measures
        ),
        *(f"carried.{name}_total" for name in measures),
        "coalesce(own.previous, carried.previous) AS previous",
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number per group, ordered by the ``order_by`` expressions.

    Rows are sorted globally and numbered within each partition; only the partition sizes go
    through a window. The checkpoint ensures both reads see the same sampled partition boundaries.
    """
    sort_cols = [F.expr(expr) for expr in (*keys, *order_by)]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _seat",
        )
    )
    partition_keys = [*keys, "_slice"]
    offsets_df = aggregate(
        sorted_df, partition_keys, "count(*) AS _size", "min(_seat) AS _first"
    ).selectExpr(
        *partition_keys, f"{_sum_before('_size', keys, '_slice')} - _first AS _shift"
    )
    return sorted_df.join(offsets_df, partition_keys).selectExpr(
        *df.columns, f"_seat + _shift AS {output_col}"
    )
