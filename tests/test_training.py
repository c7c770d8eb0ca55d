import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from riskloom.operators.encoding import LevelRules
from riskloom.plans import study, tracking
from riskloom.runtime import TooManyRows
from riskloom.sources import registry as model_registry
from riskloom.sources.editions import get_latest_snapshot
from riskloom.sources.registry import ModelNotFoundError, load_model, register_models
from tests.support import FAST_BOOSTING_SETTINGS, collect_by_key, read_rows


def test_interrupted_registration_creates_no_version(
    spark, small, tmp_path, monkeypatch
):
    registry_dir = str(tmp_path)
    model = load_model(spark, small, "boosted", version=1)
    original_append = model_registry.append_rows

    def append_and_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_registry, "append_rows", append_and_interrupt)
        register_models(spark, registry_dir, [(1, model)])
    with pytest.raises(ModelNotFoundError):
        load_model(spark, registry_dir, "boosted")
    assert [
        m.version
        for m in register_models(spark, registry_dir, [(1, model), (2, model)])
    ] == [1, 2]
    assert load_model(spark, registry_dir, "boosted", version=1) == model._replace(
        run_id=1
    )


def test_corrupt_registry_raises_model_not_found(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "model_versions.parquet").write_text("not a Parquet file at all")
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path), "boosted")


def test_register_versions_is_idempotent(spark, small, tmp_path):
    first, second = (
        collect_by_key(
            tracking.register_versions(spark, small, output_dir=str(tmp_path)), "run_id"
        )
        for _ in range(2)
    )
    assert any(row["is_new"] for row in first.values())
    assert second == {run_id: row | {"is_new": False} for run_id, row in first.items()}


def test_study_report_is_complete_and_matches_tracked_runs(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "study")
    tracking_dir = str(tmp_path / "runs")
    report_df = study.explore_and_compare(
        spark,
        awkward,
        output_dir=output_dir,
        tracking_dir=tracking_dir,
        settings=FAST_BOOSTING_SETTINGS,
    )
    metrics = collect_by_key(report_df, "section", "series", "item", "figure")
    section_counts = Counter(section for section, *_ in metrics)
    assert section_counts.pop("roc_curves") > 100
    assert section_counts == {
        "class_balance": 4,
        "histograms": 360,
        "split_sizes": 8,
        "model_metrics": 10,
        "importance": 30,
        "class_reports": 40,
    }
    curves_df = get_latest_snapshot(spark, output_dir).read("roc_curves")
    for run in tracking.run_leaderboard(spark, tracking_dir).collect():
        assert (
            metrics["model_metrics", run.run_name, "test", "roc_auc"]["value"]
            == run.roc_auc
        )
        auc = curves_df.where(curves_df.model_name == run.run_name).first().roc_auc
        assert 0.6 < auc == pytest.approx(run.roc_auc, abs=0.002)
