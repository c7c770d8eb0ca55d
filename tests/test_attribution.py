import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import strategies as st
from riskloom.model import Tree
from riskloom.plans import explanation
from riskloom.sources.registry import load_model
from tests import support
from tests.support import assert_same_rows, collect_by_key, collect_rows


def expected_tree_value(tree, values, coalition, node=0):
    if tree.leaf[node] is not None:
        return tree.leaf[node]
    yes = tree.yes_node[node]
    no = tree.no_node[node]
    feature = tree.feature[node]
    if feature in coalition:
        return expected_tree_value(
            tree,
            values,
            coalition,
            yes if values[feature] < tree.threshold[node] else no,
        )
    return (
        sum(
            tree.cover[c] * expected_tree_value(tree, values, coalition, c)
            for c in (yes, no)
        )
        / tree.cover[node]
    )


def brute_force_shapley_values(trees, values):
    shapley_values = np.zeros(len(values))
    for tree in trees:
        features = set(tree.feature) - {None}
        subsets = (
            frozenset(s)
            for size in range(len(features) + 1)
            for s in combinations(features, size)
        )
        subset_values = {
            subset: expected_tree_value(tree, values, subset) for subset in subsets
        }
        for subset, subset_value in subset_values.items():
            for feature in features - subset:
                normalizer = len(features) * math.comb(len(features) - 1, len(subset))
                shapley_values[feature] += (
                    subset_values[subset | {feature}] - subset_value
                ) / normalizer
    return shapley_values


def flatten(shape, nodes):
    """Append a nested tree to ``nodes`` and return the index and cover of its root."""
    index = len(nodes)
    nodes.append((None, None, None, None, *shape[:2], None))
    if len(shape) == 4:
        (yes, yes_cover), (no, no_cover) = flatten(shape[2], nodes), flatten(
            shape[3], nodes
        )
        nodes[index] = (*shape[:2], yes, no, None, yes_cover + no_cover, 1.0)
    return index, nodes[index][5]


def to_tree(shape):
    flatten(shape, nodes := [])
    return Tree(1, *map(list, zip(*nodes)))


TREE_STRATEGY = st.recursive(
    st.tuples(st.floats(-1, 1), st.floats(0.01, 100)),
    lambda subtree: st.tuples(st.integers(0, 4), st.integers(0, 3), subtree, subtree),
    max_leaves=40,
).map(to_tree)


@pytest.fixture(scope="module")
def model(spark, awkward):
    return load_model(spark, awkward, "boosted")


@pytest.fixture(scope="module")
def explained(spark, awkward, model):
    """Return each applicant's attribution rows in model input order."""
    rows = collect_by_key(
        explanation.tree_attributions(spark, awkward), "app_id", "feature"
    )
    arrivals = support.load_valid_arrivals(awkward)
    assert len(rows) == len(arrivals) * len(model.inputs)
    return {
        app_id: [rows[app_id, item.feature] for item in model.inputs]
        for app_id in arrivals
    }


@pytest.fixture(scope="module")
def ranking(explained):
    means = Counter()
    for rows in explained.values():
        means.update(
            {row["feature"]: abs(row["attribution"]) / len(explained) for row in rows}
        )
    ranked = enumerate(sorted(means, key=lambda name: (-means[name], name)), 1)
    return [
        {"feature": name, "rank": rank, "importance": means[name]}
        for rank, name in ranked
    ]


def margin(rows):
    return rows[0]["base_value"] + sum(row["attribution"] for row in rows)


def test_attributions_match_shapley_values_and_sum_to_margin(awkward, model, explained):
    for index, (app_id, applicant) in enumerate(
        sorted(support.load_valid_arrivals(awkward).items())
    ):
        rows, values = explained[app_id], support.input_values(model.inputs, applicant)
        assert [row["input_value"] for row in rows] == values
        assert margin(rows) == pytest.approx(
            support.reference_margin(model, values), abs=1e-10
        )
        if index < 2:
            expected = brute_force_shapley_values(model.trees, values)
            assert [row["attribution"] for row in rows] == pytest.approx(
                expected, abs=1e-10
            )


def test_importance_is_mean_absolute_attribution(spark, awkward, ranking):
    assert_same_rows(
        collect_rows(explanation.attribution_importance(spark, awkward)), ranking[:15]
    )


def test_approx_importance_is_within_tolerance_and_deterministic(spark):
    folder = support.sample_folder("sf0.1")
    exact = collect_by_key(
        explanation.attribution_importance(spark, folder, top=100), "feature"
    )
    estimated = collect_rows(explanation.approx_attribution_importance(spark, folder))
    assert len(estimated) == len(exact)
    for row in estimated:
        importance = exact[row["feature"]]["importance"]
        assert abs(row["importance"] - importance) <= 0.002 + 0.05 * importance
    assert_same_rows(
        collect_rows(explanation.approx_attribution_importance(spark, folder)),
        estimated,
    )


def test_summary_min_max_scales_top_feature_values(spark, awkward, explained, ranking):
    expected = []
    ranks = {row["feature"]: row["rank"] for row in ranking[:20]}
    for rows in zip(*explained.values()):
        values = [row["input_value"] for row in rows]
        min_value, value_range = min(values), max(values) - min(values)
        expected += [
            {
                "app_id": row["app_id"],
                "feature": row["feature"],
                "rank": ranks[row["feature"]],
                "attribution": row["attribution"],
                "relative_value": (row["input_value"] - min_value) / value_range,
            }
            for row in rows
            if row["feature"] in ranks
        ]
    assert_same_rows(
        collect_rows(explanation.attribution_summary(spark, awkward)), expected
    )


def test_waterfalls_accumulate_to_highest_and_lowest_margins(spark, awkward, explained):
    steps = collect_by_key(
        explanation.attribution_waterfall(spark, awkward), "example", "step"
    )
    assert len(steps) == 30
    for example, sign in (("high_risk", -1), ("low_risk", 1)):
        _, app_id = min(
            (sign * margin(rows), app_id) for app_id, rows in explained.items()
        )
        rows = sorted(
            explained[app_id],
            key=lambda row: (-abs(row["attribution"]), row["feature"]),
        )
        example_steps = [steps[example, step] for step in range(1, 16)]
        assert {step["app_id"] for step in example_steps} == {app_id}
        top_features = [row["feature"] for row in rows[:14]]
        assert [step["feature"] for step in example_steps] == [*top_features, "other"]
        expected = [margin(rows[:count]) for count in (*range(1, 15), len(rows))]
        assert [step["running_margin"] for step in example_steps] == pytest.approx(
            expected
        )


def test_decline_reasons_are_top_contributing_fields(spark, awkward, model, explained):
    expected = []
    for app_id, rows in explained.items():
        contributions = Counter()
        for item, row in zip(model.inputs, rows):
            contributions[item.field] += row["attribution"]
        top_fields = sorted(
            contributions.items(), key=lambda pair: (-pair[1], pair[0])
        )[:5]
        expected += [
            {
                "app_id": app_id,
                "rank": rank,
                "field": field,
                "contribution": contribution,
            }
            for rank, (field, contribution) in enumerate(top_fields, 1)
            if margin(rows) >= 0 and contribution > 1e-9
        ]
    assert_same_rows(
        collect_rows(explanation.decline_reasons(spark, awkward)), expected
    )


def test_python_and_sql_attributions_match_for_linear_model(spark, small):
    python_df = explanation.tree_attributions(spark, small, model_name="logistic")
    sql_df = explanation.linear_attributions(spark, small).drop("probability")
    assert_same_rows(collect_rows(python_df), collect_rows(sql_df))


def test_monthly_field_shifts_sum_to_mean_margin_shift(spark, small, tmp_path):
    history = [
        row for row in support.read_rows(small, "applications") if support.is_valid(row)
    ]
    baseline_folder = support.make_data_folder(tmp_path, small, arrivals=history)
    model = load_model(spark, small, "boosted")
    arrivals = support.load_valid_arrivals(small)
    field_by_feature = {item.feature: item.field for item in model.inputs}
    month_by_app_id = {
        i: row["applied_at"].date().replace(day=1) for i, row in arrivals.items()
    }

    def compute_contributions(folder):
        pdf = explanation.tree_attributions(spark, folder).toArrow().to_pandas()
        return (
            pdf.groupby(["app_id", pdf.feature.map(field_by_feature)])
            .attribution.sum()
            .unstack()
        )

    def compute_mean_margin(rows):
        return np.mean(
            [
                support.reference_margin(model, support.input_values(model.inputs, r))
                for r in rows
            ]
        )

    expected = (
        compute_contributions(small).groupby(month_by_app_id).mean()
        - compute_contributions(baseline_folder).mean()
    )
    causes = explanation.score_shift_causes(spark, small).collect()
    baseline = compute_mean_margin(history)
    assert len(causes) == expected.size
    for month, shifts in expected.iterrows():
        month_causes = sorted(
            (row for row in causes if row.month == month), key=lambda row: row.rank
        )
        rows = [row for i, row in arrivals.items() if month_by_app_id[i] == month]
        assert {row.field: row.shift for row in month_causes} == pytest.approx(
            dict(shifts), abs=1e-9
        )
        assert month_causes == sorted(
            month_causes, key=lambda row: (-abs(row.shift), row.field)
        )
        assert month_causes[0].n_current == len(rows)
        assert month_causes[0].margin_shift == pytest.approx(
            compute_mean_margin(rows) - baseline, abs=1e-9
        )
