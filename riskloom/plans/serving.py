"""Model serving: JSON request scoring, nightly batch scoring and portfolio reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.decisions import (
    DECISION_COLUMNS,
    RISK_THRESHOLD,
    decision_columns,
    is_declined,
)
from riskloom.functions.sql import aggregate, array, text, int_literal
from riskloom.model import BOOSTED, SEED, BoostingSettings, Model
from riskloom.operators import requests, scoring
from riskloom.operators.attribution import extremes
from riskloom.operators.boosting import fit_boosted
from riskloom.operators.encoding import LevelRules, fit_layout
from riskloom.operators.labels import with_labels
from riskloom.operators.validation import quarantine
from riskloom.runtime import materialize
from riskloom.sources import tables
from riskloom.sources.editions import publish
from riskloom.sources.registry import (
    ModelNotFoundError,
    load_version_history,
    load_model,
)

__all__ = [
    "decision_audit",
    "extreme_applicants",
    "parse_requests",
    "request_errors",
    "request_outcomes",
    "score_bands",
    "score_batch_requests",
    "score_portfolio",
    "score_single_requests",
    "stress_scores",
]

log = logging.getLogger(__name__)


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    registry_dir: str | None,
    settings: BoostingSettings,
    levels: LevelRules,
) -> Model:
    """Load the latest registered model, or train a boosted model on the history if none exists."""
    try:
        return load_model(spark, registry_dir or data_dir, model_name)
    except ModelNotFoundError as exc:
        log.warning(
            "%s Scoring with a freshly trained model, which has no version.", exc
        )
        history_df = tables.read_training_history(spark, data_dir)
        return fit_boosted(history_df, fit_layout(history_df, levels), settings)


def _read_validated_requests(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    """Read and validate requests. Deduplicate first, since parsing costs more than a shuffle."""
    raw_df = tables.read_repartitioned(spark, data_dir, "score_requests").drop(
        "branch_id"
    )
    if endpoint:
        raw_df = raw_df.where(f"endpoint = {text(endpoint)}")
    return requests.with_request_validation(
        aggregate(raw_df, raw_df.columns, "count(*) AS n_attempts")
    )


def _write_responses(
    validated_df: DataFrame,
    model: Model,
    threshold: float,
    output_dir: str | None,
    response_exprs: Sequence[str],
) -> DataFrame:
    responses_df = materialize(requests.build_responses(validated_df, model, threshold))
    snapshot = publish(
        validated_df.sparkSession,
        output_dir,
        responses=responses_df.selectExpr("request_id", "status", *response_exprs),
        rejected=requests.rejected_requests(responses_df),
    )
    return snapshot.read("responses")


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Score single-applicant requests, returning a risk label, probability and 0-1000 score.

    Writes the ``responses``, and the ``rejected`` requests with their validation errors.
    """
    model = load_or_train_model(
        spark, data_dir, model_name, registry_dir, settings, levels
    )
    response_exprs = [f"predictions[0].{name} AS {name}" for name in DECISION_COLUMNS]
    validated_df = _read_validated_requests(spark, data_dir, requests.SINGLE_ENDPOINT)
    return _write_responses(validated_df, model, threshold, output_dir, response_exprs)


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Score each batch request, preserving applicant order, or reject the entire batch.

    Writes the ``responses``, and the ``rejected`` requests with their validation errors.
    """
    model = load_or_train_model(
        spark, data_dir, model_name, registry_dir, settings, levels
    )
    validated_df = _read_validated_requests(spark, data_dir, requests.BATCH_ENDPOINT)
    return _write_responses(
        validated_df, model, threshold, output_dir, ["total", "predictions"]
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted requests into typed applicant rows for monitoring and retraining."""
    return requests.accepted_applicants(_read_validated_requests(spark, data_dir))


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of rejected requests, with the applicant, field and reason."""
    return _read_validated_requests(spark, data_dir).selectExpr(
        "request_id", "inline(faults)"
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, invalid and oversized requests and retries per day and endpoint."""
    return aggregate(
        _read_validated_requests(spark, data_dir),
        ["date(received_at) AS day", "endpoint"],
        "count(*) AS n_requests",
        "sum(n_attempts - 1) AS n_retries",
        f"count_if(status = {requests.STATUS_ACCEPTED}) AS n_accepted",
        f"count_if(status = {requests.STATUS_INVALID}) AS n_invalid",
        f"count_if(status = {requests.STATUS_TOO_LARGE}) AS n_too_large",
        "coalesce(sum(array_size(applicants)), 0) AS n_applicants",
    )


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    settings: BoostingSettings = BoostingSettings(),
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Score valid, deduplicated production applications with the latest model (nightly job).

    Writes ``scores`` with the model version, and invalid rows to ``quarantine``.
    """
    model = load_or_train_model(
        spark, data_dir, model_name, registry_dir, settings, levels
    )
    scored_df = scoring.score_unique_applications(
        tables.read_valid_deliveries(spark, data_dir), model, ["branch_id"]
    )
    decisions_df = scored_df.selectExpr(
        "app_id",
        "branch_id",
        f"{int_literal(model.version)} AS version",
        *decision_columns(threshold),
    )
    invalid_df = quarantine(tables.read_table(spark, data_dir, "arrivals").distinct())
    return publish(spark, output_dir, scores=decisions_df, quarantine=invalid_df).read(
        "scores"
    )


def score_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Aggregate volume, exposure, and expected and observed default rates per 100-point band."""
    model = load_model(spark, registry_dir or data_dir, model_name)
    deliveries_df = tables.read_valid_deliveries(spark, data_dir)
    scored_df = scoring.score_unique_applications(
        deliveries_df, model, ["credit_amount"]
    )
    labelled_df = with_labels(
        scored_df, tables.read_table(spark, data_dir, "outcomes"), "left"
    )
    return aggregate(
        labelled_df.selectExpr("*", *decision_columns()),
        ["least(risk_score - risk_score % 100, 900) AS band"],
        "count(*) AS n_applications",
        "sum(credit_amount) AS total_amount",
        "avg(probability) AS mean_probability",
        "count(target) AS n_labelled",
        "count_if(target = 1) AS n_bad",
        "avg(target) AS bad_rate",
    )


def extreme_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Return each branch's highest- and lowest-risk production applicants for manual review."""
    model = load_model(spark, registry_dir or data_dir, model_name)
    scored_df = scoring.with_probability(
        tables.read_valid_deliveries(spark, data_dir), model
    )
    return extremes(scored_df, ["branch_id"], "probability")


def stress_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    mean: float = scoring.STRESS_MEAN,
    deviation: float = scoring.STRESS_STDDEV,
    seed: int = SEED,
) -> DataFrame:
    """Stress-test the portfolio: randomly shift five numeric features upward and rescore."""
    model = load_model(spark, registry_dir or data_dir, model_name)
    stressed_df = scoring.with_stress(
        tables.read_valid_arrivals(spark, data_dir), model, mean, deviation, seed
    )
    return stressed_df.select("app_id", "probability", "shifts", "stressed_probability")


def decision_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Compare point-in-time decisions on past applications with the latest model's decisions.

    Each application is rescored with the highest model version registered as of ``applied_at``.
    The result is written to ``audit``.
    """
    timestamps, models = zip(
        *load_version_history(spark, registry_dir or data_dir, model_name)
    )
    when_clauses = " ".join(
        f"WHEN applied_at >= TIMESTAMP_NTZ'{registered_at}' THEN {index}"
        for index, registered_at in reversed(list(enumerate(timestamps)))
    )
    history_df = tables.read_valid_history(spark, data_dir).selectExpr(
        "*", f"CASE {when_clauses} ELSE -1 END AS in_force"
    )
    scored_df = scoring.with_probability(history_df, models[-1]).withColumnRenamed(
        "probability", "latest"
    )
    was_bad = is_declined("probability", threshold)
    is_bad = is_declined("latest", threshold)
    audit_df = scoring.with_selected_model_probability(
        scored_df, models, "in_force"
    ).selectExpr(
        "app_id",
        f"get({array(int_literal(model.version) for model in models)}, in_force) AS version",
        f"get({array(f'{model.run_id}L' for model in models)}, in_force) AS run_id",
        "probability",
        decision_columns(threshold)[0],
        "latest AS latest_probability",
        f"CASE WHEN in_force < 0 THEN 'no_model' WHEN {was_bad} = {is_bad} THEN 'same' "
        f"WHEN {is_bad} THEN 'now_bad' ELSE 'now_good' END AS change",
    )
    return publish(spark, output_dir, audit=audit_df).read("audit")
