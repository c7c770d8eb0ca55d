import random

import pytest

from riskloom.operators import ordered
from riskloom.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def counts(spark):
    """Build skewed data: one hot key with tightly clustered values, plus many small groups."""
    rng = random.Random(1)
    rows = [("hot", 1e6 + i * 1e-6, rng.randrange(9)) for i in range(3000)]
    rows += [
        (f"g{i % 40}", rng.uniform(-1e9, 1e9), rng.randrange(9)) for i in range(100)
    ]
    rng.shuffle(rows)
    return create_small_dataframe(spark, rows, "key string, x double, n bigint")


@pytest.mark.parametrize("cells_per_range", [500, 1_000_000])
def test_running_totals_match_sequential_sums(counts, monkeypatch, cells_per_range):
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", cells_per_range)
    rows = sorted(ordered.running_totals(counts, ["key"], "x", ["n"]).collect())
    assert len(rows) == counts.count()
    totals, previous = {}, {}
    for row in rows:
        assert (row.n_before, row.previous) == (
            totals.get(row.key, 0),
            previous.get(row.key),
        )
        totals[row.key], previous[row.key] = row.n_before + row.n, row.x
    assert all(row.n_total == totals[row.key] for row in rows)


def test_hot_key_is_split_across_partitions(counts, monkeypatch):
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", 300)
    totals_df = ordered.running_totals(counts, ["key"], "x", ["n"])
    partition_ids = [
        row.task
        for row in totals_df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 5


def test_row_numbers_are_consecutive_within_each_group(counts):
    next_row_number = {}
    for row in sorted(
        ordered.with_row_number(counts, ["key"], ["x"], "place").collect()
    ):
        assert row.place == next_row_number.get(row.key, 0)
        next_row_number[row.key] = row.place + 1
    assert sum(next_row_number.values()) == counts.count()
