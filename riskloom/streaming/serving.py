"""Streaming scoring of requests and applications, using the latest model version at startup."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS, validation_errors, is_valid
from riskloom.functions.decisions import (
    DECISION_COLUMNS,
    RISK_THRESHOLD,
    decision_columns,
)
from riskloom.functions.sql import int_literal
from riskloom.model import BOOSTED
from riskloom.operators import requests
from riskloom.operators.scoring import with_decision, with_probability
from riskloom.runtime import cached
from riskloom.sources.editions import Snapshot
from riskloom.sources.registry import load_model
from riskloom.sources.tables import stream_table
from riskloom.streaming.batches import FILES_PER_BATCH, deduplicate_stream, run_stream
from riskloom.streaming.outputs import Outputs

__all__ = ["stream_score_arrivals", "stream_score_requests"]

_DECISION_SCHEMA = "risk_label string, probability_bad double, risk_score int"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score single and batch requests as they arrive, deduplicating retries.

    Writes one row per applicant to ``responses``, and one per rejected request to ``quarantine``.
    """
    model = load_model(spark, registry_dir or data_dir, model_name)

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        with cached(requests.with_request_validation(batch)) as validated:
            decisions = with_decision(
                requests.accepted_applicants(validated), model, threshold
            )
            version = f"{int_literal(model.version)} AS version"
            snapshot.write(
                responses=decisions.selectExpr(
                    "request_id", "position", version, *DECISION_COLUMNS
                ),
                quarantine=requests.rejected_requests(validated),
            )

    raw_requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    unique_requests = deduplicate_stream(raw_requests, "request_id")
    append_tables = dict.fromkeys(["responses", "quarantine"])
    outputs = run_stream(unique_requests, write_batch, output_dir, every, append_tables)
    return outputs.appended(
        "responses", f"request_id bigint, position int, {_DECISION_SCHEMA}"
    )


def stream_score_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score and deduplicate applications as they arrive, appending the results to ``scores``.

    Invalid applications go to ``quarantine`` with their validation errors and their fields as JSON.
    """
    model = load_model(spark, registry_dir or data_dir, model_name)

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        with cached(batch):
            version = f"{int_literal(model.version)} AS version"
            snapshot.write(
                scores=batch.where("reasons IS NULL").selectExpr(
                    "app_id", "branch_id", version, *decision_columns(threshold)
                ),
                quarantine=batch.where("reasons IS NOT NULL").drop("probability"),
            )

    deliveries = stream_table(spark, data_dir, "arrivals", files_per_batch)
    results = with_probability(deliveries, model, only_if=is_valid()).selectExpr(
        "app_id",
        "branch_id",
        "probability",
        f"IF(probability IS NULL, {validation_errors()}, NULL) AS reasons",
        f"IF(probability IS NULL, to_json(struct({', '.join(FIELDS)})), NULL) AS applicant",
    )
    append_tables = dict.fromkeys(["scores", "quarantine"])
    outputs = run_stream(
        deduplicate_stream(results, "app_id"),
        write_batch,
        output_dir,
        every,
        append_tables,
    )
    scored = outputs.appended("scores", f"app_id bigint, {_DECISION_SCHEMA}")
    invalid = outputs.appended("quarantine", "app_id bigint")
    return scored.selectExpr(
        "app_id", "'scored' AS status", *DECISION_COLUMNS
    ).unionByName(
        invalid.selectExpr("app_id", "'quarantined' AS status"),
        allowMissingColumns=True,
    )
