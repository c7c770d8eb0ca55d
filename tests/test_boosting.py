import pickle
from dataclasses import replace

import numpy as np
import pytest
from riskloom.model import BoostingSettings
from riskloom.operators import blocks
from riskloom.operators.encoding import fit_layout
from riskloom.operators.sampling import split_train_test
from riskloom.operators.scoring import with_selected_model_probability, with_probability
from riskloom.sources.tables import read_training_history
from tests import support

SHALLOW_SETTINGS = BoostingSettings(n_estimators=14, max_depth=3)
DEEP_SETTINGS = BoostingSettings(
    n_estimators=3, max_depth=12, min_child_weight=0.2, subsample=1
)


@pytest.fixture(scope="module")
def rows(spark, awkward):
    return read_training_history(spark, awkward)


@pytest.fixture(scope="module")
def layout(rows):
    return fit_layout(rows)


def replay_boosting_rounds(model, folder):
    """Yield each tree with the feature matrix and the gradients and Hessians it was fitted to."""
    rows = support.load_training_rows(folder)
    features = np.array([support.input_values(model.inputs, row) for row in rows])
    target = np.array([row["target"] for row in rows])
    weight = np.where(target, (1 - target).sum() / target.sum(), 1)
    margin = np.zeros(len(rows))
    for tree in model.trees:
        probability = 1 / (1 + np.exp(-margin))
        hessian = weight * probability * (1 - probability)
        yield tree, features, weight * (probability - target), hessian
        margin += [tree.leaf[support.find_leaf(tree, row)] for row in features]


@pytest.mark.parametrize(
    "faulty",
    [{"n_estimators": 0}, {"subsample": 0}, {"colsample": 1.5}, {"max_bins": 1}],
)
def test_rejects_invalid_settings(faulty):
    with pytest.raises(ValueError):
        BoostingSettings(**faulty)


def test_cached_blocks_packs_rows_into_two_columns_and_preserves_types(
    spark, monkeypatch
):
    input_df = spark.range(0, 5, 1, 1).selectExpr(
        "id % 2 = 0 AS flag",
        "id / 3 AS share",
        "tinyint(-id) AS tiny",
        f"{2**63 - 9} + id AS huge",
    )
    expected = input_df.toArrow()
    column_counts = []
    map_in_arrow = type(input_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        column_counts.append(len(df.columns))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(input_df), "mapInArrow", spy_map_in_arrow)
    with blocks.cached_blocks(input_df, 5) as cached:
        (block,) = cached.collect()
    assert column_counts == [2] and list(block) == input_df.columns
    for name, column in block.items():
        sorted_column = column[block["huge"].argsort()]
        np.testing.assert_array_equal(
            sorted_column, expected[name].to_numpy(), strict=True
        )
