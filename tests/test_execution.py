"""Tests for job execution: query plans, shared folder usage and the CLI."""

import re
import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from riskloom import cli, runtime
from riskloom.functions.trees import margins
from riskloom.plans import explanation, preparation, serving
from riskloom.sources.registry import load_model


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_stratified_split_avoids_sort_and_shuffle(spark, small, capsys):
    plan = get_query_plan(preparation.stratified_split(spark, small), capsys)
    assert "Exchange" not in plan and "Sort" not in plan
    assert "ReadSchema: struct<app_id:bigint,target:int>" in plan


def test_ensemble_udf_is_evaluated_once_per_row(spark, small, capsys):
    plan = get_query_plan(
        serving.stress_scores(spark, small).where("probability > 0.5"), capsys
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "job", [explanation.linear_attributions, serving.parse_requests]
)
def test_linear_attributions_and_request_parsing_avoid_python_udfs(
    spark, small, capsys, job
):
    assert not re.search("Python|Arrow", get_query_plan(job(spark, small), capsys))


def test_pickled_task_runs_without_package_installed(spark, small):
    model = load_model(spark, small, "boosted")
    task = partial(margins, model, np.ones((len(model.inputs), 1)))
    script = (
        "import pickle, sys; sys.modules['riskloom'] = None; "
        "print(pickle.load(sys.stdin.buffer)()[0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task)
    )
    assert float(stdout) == task()[0]


def test_outputs_default_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or runtime.shared_folder(
        spark
    )
    assert (
        shared_dir
        in runtime.resolve_output_folder(spark, None)
        != runtime.resolve_output_folder(spark, None)
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(runtime.TooManyRows, match="More than 4 numbers"):
        runtime.collect_bounded(spark.range(5), 4, "numbers")


def test_cli_passes_options_and_saves_result(spark, small, tmp_path, capsys):
    output_path = str(tmp_path / "sample")
    cli.main(["bootstrap_sample", small, "--size", "7", "--save", output_path])
    assert spark.read.parquet(output_path).count() == 7
    assert "app_id" in capsys.readouterr().out


def test_cli_help_lists_all_jobs():
    assert set(cli.find_jobs()) < set(cli.build_parser().format_help().split())
