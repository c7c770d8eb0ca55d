import math

import numpy as np
import pytest

from riskloom.functions.applicant import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from riskloom.operators import encoding
from riskloom.plans import preparation
from riskloom.runtime import TooManyRows
from riskloom.sources.editions import get_latest_snapshot
from tests import support
from tests.support import APPLICANT, collect_by_key, make_data_folder, make_table_df


def make_applications(*overrides):
    return [
        APPLICANT | {"app_id": i, "target": i % 2} | override
        for i, override in enumerate(overrides)
    ]


def test_derived_features_at_boundary_values(spark, tmp_path):
    age_groups = {
        0: None,
        1: "young",
        25: "young",
        26: "adult",
        35: "adult",
        36: "middle",
    }
    age_groups |= {50: "middle", 51: "senior", 100: "senior", 101: None, None: None}
    monthly_credit = {4: 25.0, 1: 100.0, 0: 100.0, -2: 100.0, None: None}
    rows = make_applications(
        *({"age": age} for age in age_groups),
        *(
            {"duration": duration, "credit_amount": 100.0}
            for duration in monthly_credit
        ),
    )
    derived = preparation.engineer_features(
        spark, make_data_folder(tmp_path, applications=rows)
    )
    derived = sorted(derived.collect())
    assert [row.age_group for row in derived[: len(age_groups)]] == list(
        age_groups.values()
    )
    assert [row.credit_per_month for row in derived[len(age_groups) :]] == list(
        monthly_credit.values()
    )


def test_levels_sort_by_code_point_and_constant_features_have_unit_scale(spark):
    purposes = ["A42", "A410", "A40", "A41"]
    rows = make_applications(
        *({"purpose": level, "credit_amount": 0.1} for level in purposes)
    )
    rows = make_table_df(spark, "applications", rows)
    inputs = encoding.fit_layout(rows).inputs
    assert [i.level for i in inputs[8:]] == [
        "A41",
        "A410",
        "A42",
        "adult",
        "middle",
        "senior",
    ]
    assert {item.scale for item in inputs[:8]} == {1.0}
    assert (
        encoding.build_model_inputs(
            encoding.fit_scaler(rows), encoding.fit_encoder(rows)
        )
        == inputs
    )


@pytest.mark.parametrize(
    "job", [preparation.encoder_fit, preparation.encode_new_applicants]
)
def test_encoding_handles_levels_exceeding_inline_limits(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(encoding, "INLINE_LEVELS", 20)
    monkeypatch.setattr(encoding, "INLINE_LEVEL_BYTES", 3)
    support.assert_matches_definition(job(spark, awkward), job.__name__, awkward)


def test_encodes_all_levels_of_high_cardinality_fields(spark, tmp_path):
    applications = make_applications(
        *({"purpose": f"note {i % 3000}", "job": f"j{i % 700}"} for i in range(5000))
    )
    arrivals = [row | {"purpose": f"note {row['app_id']}"} for row in applications]
    data_dir = make_data_folder(tmp_path, applications=applications, arrivals=arrivals)
    encoded_df = preparation.encode_new_applicants(spark, data_dir)
    support.assert_matches_definition(encoded_df, "encode_new_applicants", data_dir)


def test_fit_raises_on_too_many_levels_unless_rare_levels_are_dropped(spark):
    overrides = (
        {"purpose": f"note {i}"} for i in range(encoding.LevelRules().max_levels)
    )
    df = make_table_df(
        spark,
        "applications",
        make_applications(*overrides, *[{}, {"purpose": "A42"}] * 2),
    )
    with pytest.raises(TooManyRows, match="min_level_rows"):
        encoding.fit_layout(df)
    level_rules = encoding.LevelRules(min_level_rows=2)
    assert encoding.fit_layout(df, level_rules).inputs[8].feature == "purpose_A42"


def test_scaler_and_encoder_are_fitted_on_training_split_only(spark, awkward):
    prepared = collect_by_key(preparation.prepare_features(spark, awkward), "app_id")
    labelled = [
        r for r in support.read_rows(awkward, "applications") if r["target"] in (0, 1)
    ]
    assert prepared.keys() == {row["app_id"] for row in labelled}
    train = [row for row in labelled if prepared[row["app_id"]]["split"] == "train"]
    assert len(labelled) - len(train) == math.ceil(len(labelled) / 5)
    for field in NUMERIC_FIELDS:
        train_values, values = (
            np.array([r[field] for r in rows], float) for rows in (train, labelled)
        )
        train_values = train_values[np.isfinite(train_values)]
        expected = np.where(
            np.isfinite(values),
            (values - train_values.mean()) / train_values.std(),
            np.nan,
        )
        actual = np.array([prepared[row["app_id"]][field] for row in labelled], float)
        assert actual == pytest.approx(expected, nan_ok=True)
    encoded_levels = {
        f: sorted({row[f] for row in train} - {None})[1:] for f in CATEGORICAL_FIELDS
    }
    age_ranges = {
        "adult": range(26, 36),
        "middle": range(36, 51),
        "senior": range(51, 101),
    }
    for row in labelled:
        expected = [
            f"{field}_{row[field]}"
            for field in encoded_levels
            if row[field] in encoded_levels[field]
        ]
        expected += [
            f"age_group_{group}"
            for group in age_ranges
            if row["age"] in age_ranges[group]
        ]
        assert prepared[row["app_id"]]["indicators"] == sorted(expected)


def test_loaded_splits_match_latest_feature_list(spark, small, tmp_path):
    output_dir = str(tmp_path)
    preparation.prepare_features(spark, small, output_dir=output_dir)
    rerun_df = preparation.prepare_features(spark, small, output_dir=output_dir, seed=7)
    prepared = collect_by_key(rerun_df, "app_id")
    snapshot = get_latest_snapshot(spark, output_dir)
    assert snapshot.read_by("sets").columns == rerun_df.columns
    feature_names = [
        row.feature for row in sorted(snapshot.read("feature_list").collect())
    ]
    loaded = collect_by_key(
        preparation.load_split(spark, small, output_dir=output_dir), "app_id"
    )
    assert loaded.keys() == prepared.keys()
    for app_id, row in prepared.items():
        expected = [
            row.get(name, float(name in row["indicators"])) for name in feature_names
        ]
        assert (loaded[app_id]["split"], loaded[app_id]["features"]) == (
            row["split"],
            expected,
        )


def test_load_split_preserves_all_high_cardinality_levels(spark, tmp_path):
    data_dir = make_data_folder(
        tmp_path,
        applications=make_applications(*({"job": f"j{i}"} for i in range(6000))),
    )
    loaded_df = preparation.load_split(spark, data_dir).selectExpr(
        "split",
        "size(features) AS width",
        "array_position(slice(features, 9, 4799), 1D) AS job",
    )
    rows = loaded_df.collect()
    assert {row.width for row in rows} == {8 + 4799 + 3}
    assert sorted(row.job for row in rows if row.split == "train") == list(range(4800))
    assert {row.job for row in rows if row.split == "test"} == {0}


def test_merge_outcomes_is_idempotent(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    preparation.merge_outcomes(spark, awkward, output_dir=output_dir)
    first_snapshot = get_latest_snapshot(spark, output_dir)
    rerun_df = preparation.merge_outcomes(
        spark, awkward, output_dir=output_dir, history_dir=first_snapshot.path
    )
    assert {row.action for row in rerun_df.collect()} == {"kept"}
    before_df = first_snapshot.read("applications")
    after_df = get_latest_snapshot(spark, output_dir).read("applications")
    assert set(APPLICANT) < set(after_df.columns)
    assert (
        before_df.count() == after_df.count()
        and before_df.exceptAll(after_df).isEmpty()
    )


def test_merge_outcomes_does_not_shuffle_history_when_labels_exceed_broadcast_threshold(
    spark, small, monkeypatch, capsys
):
    original_publish = preparation.publish

    def explain_and_publish(*args, **tables):
        tables["applications"].explain()
        return original_publish(*args, **tables)

    monkeypatch.setattr(preparation, "publish", explain_and_publish)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        preparation.merge_outcomes(spark, small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    (label_join,) = (line for line in plan.splitlines() if "LeftOuter" in line)
    assert "BroadcastHashJoin" in label_join and "SortMergeJoin" not in plan
