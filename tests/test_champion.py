"""Tests for model comparison: scores are shuffled once and categories encoded before the join."""

import math
import random

import pytest

from riskloom.model import InputFeature, Model
from riskloom.operators import metrics, ordered, scoring
from riskloom.runtime import create_small_dataframe
from riskloom.sources import tables
from riskloom.sources.registry import load_all_models
from tests.support import make_data_folder, read_rows


@pytest.mark.parametrize(
    ("cells_per_range", "n_tied"), [(1_000_000, 0), (200, 0), (200, 400), (200, 3_000)]
)
def test_few_ties_hint_does_not_change_ranks(
    spark, monkeypatch, cells_per_range, n_tied
):
    rng = random.Random(5)
    scores = [round(rng.random(), 3) for _ in range(900)] + [
        None,
        math.nan,
        0.0,
        1.0,
    ] * 6
    rows = [(i % 3, score, rng.randrange(2)) for i, score in enumerate(scores)]
    rows += [(0, 0.5, rng.randrange(2)) for _ in range(n_tied)]
    scored_df = create_small_dataframe(
        spark, rows, "model int, probability double, target int"
    )
    expected = metrics.rank_scores(scored_df, ["model"]).collect()
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", cells_per_range)
    actual = metrics.rank_scores(scored_df, ["model"], few_ties=True).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize(
    ("n_levels", "keeps_codes"), [(0, False), (100, False), (900, True)]
)
def test_pre_encoding_categories_does_not_change_probabilities(
    spark, small, n_levels, keeps_codes
):
    features = (
        InputFeature(f"job_{i}", "job", f"A{100 + i}", weight=i / 100)
        for i in range(n_levels)
    )
    models = [*load_all_models(spark, small)[:2], Model("wide", 0.1, tuple(features))]
    arrivals_df = tables.read_valid_arrivals(spark, small)
    encoded_df = scoring.encode_for_models(arrivals_df, models, ["app_id"])
    assert ("string" in dict(encoded_df.dtypes).values()) == keeps_codes
    actual_df, expected_df = (
        scoring.score_with_models(df, models, ["app_id"])
        for df in (encoded_df, arrivals_df)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
