import math
from collections import Counter

import numpy as np
import pytest

from riskloom.operators import sampling
from riskloom.plans import preparation
from tests.support import collect_by_key, read_rows

CLASS_SIZES = [(0, 1), (1, 1), (4, 3), (7, 8), (10, 0), (2803, 1102)]


def make_labelled_df(spark, n_good, n_bad, n_partitions=3):
    df = spark.range(0, n_good + n_bad, 1, n_partitions)
    return df.selectExpr("id * 7 - 20 AS app_id", f"int(id < {n_bad}) AS target")


@pytest.mark.parametrize(("good", "bad"), CLASS_SIZES)
def test_stratified_split_has_exact_sizes(spark, good, bad):
    test_df = sampling.split_train_test(make_labelled_df(spark, good, bad))[1]
    class_counts = Counter(row.target for row in test_df.collect())
    assert class_counts.total() == math.ceil((good + bad) / 5)
    assert abs(class_counts[1] - class_counts.total() * bad / (good + bad)) < 1


@pytest.mark.parametrize(("good", "bad"), CLASS_SIZES)
def test_fold_sizes_differ_by_at_most_one_row(spark, good, bad):
    rows = sampling.with_folds(make_labelled_df(spark, good, bad)).collect()
    assert {row.fold for row in rows} <= set(range(5))
    for targets in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(row.fold for row in rows if row.target in targets)
        assert np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1


@pytest.mark.parametrize(
    "deal", [sampling.with_split, sampling.with_folds, sampling.draw_with_replacement]
)
def test_sampling_depends_only_on_ids_and_seed(spark, monkeypatch, deal):
    df = make_labelled_df(spark, 700, 300)
    sampled_rows = sorted(deal(df).collect())
    assert sampled_rows != sorted(deal(df, seed=1).collect())
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 3)
    assert sampled_rows == sorted(deal(df.repartition(5)).collect())


def test_split_and_folds_are_uncorrelated_with_id_order(spark, medium):
    split_rows = sorted(preparation.stratified_split(spark, medium).collect())
    is_test = [row.split == "test" for row in split_rows]
    folds = [
        row.fold
        for row in sorted(preparation.stratified_folds(spark, medium).collect())
    ]
    series = [
        is_test,
        folds,
        range(len(is_test)),
        np.roll(is_test, 1),
        np.roll(folds, 1),
    ]
    assert np.corrcoef(series) == pytest.approx(
        np.eye(5), abs=4 / math.sqrt(len(is_test))
    )


def test_bootstrap_samples_uniformly_with_replacement(spark, medium):
    history = read_rows(medium, "applications")
    targets = {
        row["app_id"]: row["target"] for row in history if row["target"] in (0, 1)
    }
    sample = collect_by_key(preparation.bootstrap_sample(spark, medium), "draw")
    n = len(targets)
    assert sample.keys() == set(range(n))
    assert all(row["target"] == targets[row["app_id"]] for row in sample.values())
    n_distinct = len({row["app_id"] for row in sample.values()})
    assert n_distinct == pytest.approx(n * (1 - 1 / math.e), abs=2 * math.sqrt(n))
    assert preparation.bootstrap_sample(spark, medium, size=200).count() == 200
