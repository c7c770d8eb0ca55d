"""Deterministic splits, folds and samples that depend only on row ids and a seed.

Randomness comes from hashing, so results are stable across file layouts and task retries.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from riskloom.functions.sql import aggregate, number
from riskloom.model import SEED
from riskloom.operators.ordered import with_row_number

TEST_FRACTION = 0.2
FOLDS = 5

# Number of hash bits that each radix selection scan resolves for a split boundary.
BITS_PER_SCAN = 10


class _SplitBoundary(NamedTuple):
    """The row at ``rank`` among the ``size`` rows of a class whose hash starts with ``prefix``."""

    target: int
    rank: int
    prefix: int | None = None
    size: int | None = None


def shuffle_key(row_id: str, seed: int, purpose: str) -> str:
    """Return SQL for a uniform 64-bit hash of the row id. Distinct bigint ids never collide."""
    return f"xxhash64('{purpose}', {seed:d}L, {row_id})"


def uniform_draw(row_id: str, seed: int, purpose: str) -> str:
    """Return SQL for a uniform sample from the open interval (0, 1)."""
    bits = f"shiftrightunsigned({shuffle_key(row_id, seed, purpose)}, 12)"
    return f"(({bits} + 0.5D) / {number(2.0**52)})"


def normal_draw(row_id: str, seed: int, purpose: str) -> str:
    """Return SQL for a standard normal sample, using the Box-Muller transform."""
    radius, angle = (
        uniform_draw(row_id, seed, f"{purpose} {salt}") for salt in ("radius", "angle")
    )
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def _hash_prefix_histogram(keyed_df: DataFrame, shift: int) -> list[Row]:
    return sorted(
        aggregate(
            keyed_df, ["target", f"shiftright(key, {shift})"], "count(*)"
        ).collect()
    )


def _refine_boundary(
    boundary: _SplitBoundary, histogram: Sequence[Row], new_bits: int
) -> _SplitBoundary:
    rank = boundary.rank
    for target, prefix, size in histogram:
        if target == boundary.target and boundary.prefix in (None, prefix >> new_bits):
            if rank < size:
                return _SplitBoundary(target, rank, prefix, size)
            rank -= size
    raise RuntimeError("The table changed while it was being split.")


def _find_split_boundaries(
    keyed_df: DataFrame, get_split_sizes: Callable[[Counter], Mapping]
) -> list[_SplitBoundary]:
    shift = 64 - BITS_PER_SCAN
    histogram = _hash_prefix_histogram(keyed_df, shift)
    class_sizes = Counter()
    for target, _, size in histogram:
        class_sizes[target] += size
    boundaries = [
        _refine_boundary(_SplitBoundary(target, rank), histogram, 0)
        for target, sizes in get_split_sizes(class_sizes).items()
        for rank in accumulate(sizes)
        if rank < class_sizes[target]
    ]
    while boundaries and shift:
        has_few_candidates = (
            max(boundary.size for boundary in boundaries) <= 1 << BITS_PER_SCAN
        )
        new_bits = shift if has_few_candidates else min(shift, BITS_PER_SCAN)
        prefix_filter = " OR ".join(
            f"target = {boundary.target} AND shiftright(key, {shift}) = {boundary.prefix}"
            for boundary in boundaries
        )
        shift -= new_bits
        histogram = _hash_prefix_histogram(keyed_df.where(prefix_filter), shift)
        boundaries = [
            _refine_boundary(boundary, histogram, new_bits) for boundary in boundaries
        ]
    return boundaries


def _stratified_split_expr(
    rows: DataFrame, key: str, get_split_sizes: Callable[[Counter], Mapping]
) -> str:
    """Return SQL that assigns each class's rows, in ``key`` order, to splits of exact sizes.

    Boundary keys are found by radix selection on small histograms, which avoids a sort.
    The input rows are read once and never shuffled.
    """
    keyed_df = rows.selectExpr("tinyint(target) AS target", f"{key} AS key").persist()
    try:
        boundaries = _find_split_boundaries(keyed_df, get_split_sizes)
    finally:
        keyed_df.unpersist()
    indicators = [
        f"int(target = {boundary.target} AND {key} >= {boundary.prefix})"
        for boundary in boundaries
    ]
    return " + ".join(indicators) or "0"


def with_split(
    rows: DataFrame,
    row_id: str = "app_id",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(n * test_share) rows, otherwise 'train'.

    The split is stratified by class. ``rows`` must have unique ids and a target of 0 or 1.
    """
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1.")

    def get_test_sizes(class_sizes: Counter) -> dict:
        n_test = math.ceil(class_sizes.total() * Fraction(str(test_share)))
        n_bad = round(Fraction(n_test * class_sizes[1], class_sizes.total() or 1))
        return {0: [n_test - n_bad], 1: [n_bad]}

    split_expr = _stratified_split_expr(
        rows, shuffle_key(row_id, seed, "split"), get_test_sizes
    )
    return rows.selectExpr("*", f"IF({split_expr} = 0, 'test', 'train') AS split")


def split_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from :func:`with_split` with its default settings."""
    split_df = with_split(rows)
    return split_df.where("split = 'train'"), split_df.where("split = 'test'")


def with_folds(
    rows: DataFrame, row_id: str = "app_id", folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold``. Fold sizes differ by at most one, per class and overall."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def get_fold_sizes(class_sizes: Counter) -> dict:
        good_sizes, bad_sizes = (
            [(class_sizes[t] + fold) // folds for fold in range(folds)] for t in (0, 1)
        )
        # Assign the two classes' remainders from opposite ends to keep the folds balanced.
        return {0: good_sizes[::-1], 1: bad_sizes}

    fold_expr = _stratified_split_expr(
        rows, shuffle_key(row_id, seed, "fold"), get_fold_sizes
    )
    return rows.selectExpr("*", f"{fold_expr} AS fold")


def draw_with_replacement(
    rows: DataFrame, size: int | None = None, row_id: str = "app_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` numbered rows with replacement; defaults to the input row count."""
    n_rows = rows.count()
    n_draws = n_rows if size is None or not n_rows else size
    draws_df = rows.sparkSession.range(n_draws).selectExpr(
        "id AS draw",
        f"pmod({shuffle_key('id', seed, 'draw')}, {max(n_rows, 1)}L) AS _place",
    )
    return draws_df.join(with_row_number(rows, [], [row_id], "_place"), "_place").drop(
        "_place"
    )
