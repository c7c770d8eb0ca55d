"""End-to-end pipeline from raw files to drift detection, resumable between stages.

Each stage reads upstream outputs and writes one snapshot to its own directory under
``output_dir``. Completed stages are skipped, so a restart never registers a model twice.
Requesting a stage first runs any incomplete upstream stages.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS, IS_LABELLED, is_valid
from riskloom.functions.decisions import RISK_THRESHOLD
from riskloom.model import BOOSTED, LOGISTIC, BoostingSettings
from riskloom.operators.alerts import ALERT_THRESHOLD
from riskloom.operators.encoding import Layout, LevelRules, build_model_inputs
from riskloom.plans.evaluation import evaluate
from riskloom.plans.ingestion import read_accepted_rows, ingest
from riskloom.plans.monitoring import monitor
from riskloom.plans.preparation import prepare
from riskloom.plans.training import hold_contest
from riskloom.runtime import resolve_output_folder, create_small_dataframe
from riskloom.sources import tables
from riskloom.sources.editions import Snapshot, get_or_build_snapshot, new_edition
from riskloom.sources.raw_files import read_application_lines
from riskloom.sources.registry import load_model
from riskloom.sources.tracking import Experiment

__all__ = [
    "evaluate_stage",
    "ingest_stage",
    "monitor_stage",
    "prepare_stage",
    "run_all_stages",
    "train_stage",
]


class StagedPipeline:
    """Pipeline for one output directory. Each method runs a stage if needed and returns its output."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: BoostingSettings = BoostingSettings(),
        levels: LevelRules = LevelRules(),
    ):
        self._settings, self._levels = settings, levels
        self._spark, self._data_dir = spark, data_dir
        self._folder = resolve_output_folder(spark, output_dir)
        self._finished: dict[str, Snapshot] = {}

    def _stage(self, name: str, build: Callable[[str], Snapshot]) -> Snapshot:
        if name not in self._finished:
            self._finished[name] = get_or_build_snapshot(
                self._spark, f"{self._folder}/{name}", build
            )
        return self._finished[name]

    def _applicants(self, split: str) -> DataFrame:
        split_df = self.prepared().read_by("sets").where(f"split = '{split}'")
        return split_df.select("app_id", "target", "applicant.*")

    def ingested(self) -> DataFrame:
        """Return the typed rows parsed from the raw lines."""

        def build(stage_dir: str) -> Snapshot:
            return ingest(
                read_application_lines(self._spark, self._data_dir), stage_dir
            )

        return read_accepted_rows(self._stage("ingest", build))

    def prepared(self) -> Snapshot:
        """Return the train and test sets of valid, labelled rows, with the scaler and encoder."""

        def build(stage_dir: str) -> Snapshot:
            valid_df = self.ingested().where(f"{IS_LABELLED} AND {is_valid()}")
            applicant_expr = f"struct({', '.join(FIELDS)}) AS applicant"
            return prepare(
                valid_df.withColumnRenamed("line_id", "app_id"),
                stage_dir,
                keep=[applicant_expr],
            )

        return self._stage("prepare", build)

    def trained(self) -> Snapshot:
        """Return the registry, run log and test set ``results`` for both models."""

        def build(stage_dir: str) -> Snapshot:
            prepared = self.prepared()
            train_sizes_df = prepared.read("set_sizes").where("split = 'train'")
            n_good, n_bad = train_sizes_df.select("n_good", "n_bad").first() or (0, 0)
            inputs = build_model_inputs(
                prepared.read("scaler"), prepared.read("encoder"), self._levels
            )
            with new_edition(self._spark, stage_dir) as snapshot:
                comparison = hold_contest(
                    Experiment.start(self._spark, snapshot.path),
                    self._applicants("train"),
                    self._applicants("test"),
                    Layout(inputs, n_good, n_bad),
                    self._settings,
                )
                results = [
                    (model.name, model.version, auc, index == comparison.winner)
                    for index, (model, auc) in enumerate(
                        zip(comparison.models, comparison.areas)
                    )
                ]
                schema = (
                    "model_name string, version int, roc_auc double, is_winner boolean"
                )
                snapshot.write(
                    results=create_small_dataframe(self._spark, results, schema)
                )
            return snapshot

        return self._stage("train", build)

    def evaluated(self) -> Snapshot:
        """Return the test set evaluation of the boosted model, reloaded from the registry."""

        def build(stage_dir: str) -> Snapshot:
            model = load_model(self._spark, self.trained().path, BOOSTED)
            return evaluate(self._applicants("test"), model, RISK_THRESHOLD, stage_dir)

        return self._stage("evaluate", build)

    def monitored(self) -> Snapshot:
        """Return the drift report comparing production with the train set."""

        def build(stage_dir: str) -> Snapshot:
            arrivals_df = tables.read_unique_arrivals(
                self._spark, self._data_dir, FIELDS
            )
            return monitor(
                (self._applicants("train"), arrivals_df),
                None,
                ALERT_THRESHOLD,
                stage_dir,
            )

        return self._stage("monitor", build)


def ingest_stage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage 1: store the raw lines as a typed CSV table."""
    return StagedPipeline(spark, data_dir, output_dir).ingested()


def prepare_stage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage 2: split and encode the valid, labelled rows; return the train and test set sizes."""
    return StagedPipeline(spark, data_dir, output_dir).prepared().read("set_sizes")


def train_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Stage 3: train, log and register both models; return their test results."""
    return (
        StagedPipeline(spark, data_dir, output_dir, settings, levels)
        .trained()
        .read("results")
    )


def evaluate_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Stage 4: evaluate and explain the registered boosted model; return the classification report."""
    return (
        StagedPipeline(spark, data_dir, output_dir, settings, levels)
        .evaluated()
        .read("report")
    )


def monitor_stage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage 5: compare production with the train set; return the drift summary."""
    return StagedPipeline(spark, data_dir, output_dir).monitored().read("summary")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Ingest, prepare, train, evaluate and monitor in order; return a one-row summary."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings, levels)
    n_ingested = pipeline.ingested().count()
    split_sizes = {
        row.split: row.n_rows for row in pipeline.prepared().read("set_sizes").collect()
    }
    results = {
        row.model_name: row for row in pipeline.trained().read("results").collect()
    }
    report = pipeline.evaluated().read("report").first()
    drift_summary = pipeline.monitored().read("summary").first()
    metrics = {
        "ingested_rows bigint": n_ingested,
        "usable_rows bigint": sum(split_sizes.values()),
        "train_rows bigint": split_sizes["train"],
        "test_rows bigint": split_sizes["test"],
        "logistic_auc double": results[LOGISTIC].roc_auc,
        "boosted_auc double": results[BOOSTED].roc_auc,
        "winner string": BOOSTED if results[BOOSTED].is_winner else LOGISTIC,
        "evaluated_auc double": report.roc_auc,
        "drifted_fields int": drift_summary.drifted_features,
        "alert boolean": drift_summary.alert,
    }
    return create_small_dataframe(spark, [list(metrics.values())], ", ".join(metrics))
