"""Training data preparation: labels, train/test splits, encoding and scaling."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.applicant import DERIVED_FIELDS, FIELDS, IS_LABELLED
from riskloom.functions.inputs import input_value
from riskloom.functions.sql import array
from riskloom.model import BOOSTED, SEED
from riskloom.operators import encoding, sampling
from riskloom.operators.labels import match_labels, standing_verdicts, upsert_labels
from riskloom.runtime import run_in_parallel, create_small_dataframe
from riskloom.sources import tables
from riskloom.sources.editions import (
    Snapshot,
    get_or_build_snapshot,
    new_edition,
    publish,
)
from riskloom.sources.registry import load_model

__all__ = [
    "bootstrap_sample",
    "encode_new_applicants",
    "encoder_fit",
    "engineer_features",
    "load_split",
    "merge_outcomes",
    "prepare_features",
    "scaler_fit",
    "serving_features",
    "stratified_folds",
    "stratified_split",
]

log = logging.getLogger(__name__)

SPLITS = ("train", "test")


def _compute_split_sizes(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(split, counts[f"{split}_0"], counts[f"{split}_1"]) for split in SPLITS]
    sizes_df = create_small_dataframe(
        spark, rows, "split string, n_good bigint, n_bad bigint"
    )
    return sizes_df.where("n_good + n_bad > 0").selectExpr(
        "split",
        "n_good + n_bad AS n_rows",
        "n_good",
        "n_bad",
        "n_good / (n_good + n_bad) AS good_share",
        "n_bad / (n_good + n_bad) AS bad_share",
    )


def prepare(
    labelled: DataFrame,
    output_dir: str | None,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = SEED,
    keep: Sequence[str] = (),
) -> Snapshot:
    """Split and encode labelled rows, then write them to ``sets``, partitioned by ``split``.

    The scaler and encoder are fitted on the training split. Both splits have the same schema,
    including the passthrough columns in ``keep``. The snapshot also contains ``scaler``,
    ``encoder``, ``feature_list`` and ``set_sizes``.
    """
    spark = labelled.sparkSession
    df = sampling.with_split(labelled, test_share=test_share, seed=seed)
    scaler, encoder = encoding.fit_scaler_and_encoder(df.where("split = 'train'"))
    encoded_df = encoding.encode(df, scaler, encoder, ["split", "target", *keep]).drop(
        "unseen"
    )
    observation = Observation()
    strata = [(split, target) for split in SPLITS for target in (0, 1)]
    counters = (
        F.expr(f"count_if(split = '{s}' AND target = {t}) AS {s}_{t}")
        for s, t in strata
    )
    artifacts = {
        "scaler": scaler,
        "encoder": encoder,
        "feature_list": encoding.feature_list(encoder),
    }
    with new_edition(spark, output_dir) as snapshot:
        write_splits = partial(
            snapshot.write_by, "split", sets=encoded_df.observe(observation, *counters)
        )
        run_in_parallel(spark, [write_splits, partial(snapshot.write, **artifacts)])
        snapshot.write(set_sizes=_compute_split_sizes(spark, observation.get))
    for row in snapshot.read("set_sizes").collect():
        log.info(
            "The %s set has %d rows: %d good and %d bad, shares %.3f and %.3f", *row
        )
    return snapshot


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled history, fit the encoder and scaler, and write both encoded splits.

    Fitting uses only the training split to avoid leakage. A rerun supersedes the previous output.
    """
    snapshot = prepare(
        tables.read_labelled_history(spark, data_dir), output_dir, test_share, seed
    )
    return snapshot.read_by("sets")


def load_split(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the train and test splits as dense ``features`` vectors in feature list order.

    The splits are read from ``output_dir``, and prepared first if they do not exist.
    """
    snapshot = get_or_build_snapshot(
        spark,
        output_dir,
        partial(prepare, tables.read_labelled_history(spark, data_dir)),
    )
    splits_df = snapshot.read_by("sets")
    feature_list_df = snapshot.read("feature_list")
    return encoding.feature_matrix(
        splits_df, feature_list_df, ["app_id", "split", "target"]
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the monthly burden and age group features for each application."""
    derived_exprs = (f"{expr} AS {name}" for name, expr in DERIVED_FIELDS.items())
    return tables.read_table(spark, data_dir, "applications").selectExpr(
        "app_id", *derived_exprs
    )


def encoder_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot encoder: category levels, dropped levels and feature positions."""
    encoder = encoding.fit_encoder(tables.read_labelled_history(spark, data_dir))
    return publish(spark, output_dir, encoder=encoder).read("encoder")


def scaler_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler: the mean and scale of each numeric feature."""
    scaler = encoding.fit_scaler(tables.read_labelled_history(spark, data_dir))
    return publish(spark, output_dir, scaler=scaler).read("scaler")


def encode_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode production rows with a scaler and encoder fitted on the history, to match training."""
    scaler, encoder = encoding.fit_scaler_and_encoder(
        tables.read_labelled_history(spark, data_dir)
    )
    return encoding.encode(
        tables.read_unique_arrivals(spark, data_dir, FIELDS), scaler, encoder
    )


def serving_features(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Return the exact feature vector passed to the registered model for each valid applicant."""
    model = load_model(spark, registry_dir or data_dir, model_name)
    vector = array(map(input_value, model.inputs))
    return tables.read_valid_arrivals(spark, data_dir).selectExpr(
        "app_id", f"{vector} AS features"
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = tables.read_table(spark, data_dir, "applications")
    return history_df.where(IS_LABELLED).select("app_id", "target")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign labelled applications to a deterministic, exactly stratified train/test split."""
    return sampling.with_split(
        _read_labels(spark, data_dir), test_share=test_share, seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = sampling.FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign labelled applications to shuffled, stratified folds of equal size."""
    return sampling.with_folds(_read_labels(spark, data_dir), folds=folds, seed=seed)


def bootstrap_sample(
    spark: SparkSession, data_dir: str, *, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample labelled applications with replacement. ``size`` defaults to their row count."""
    return sampling.draw_with_replacement(
        _read_labels(spark, data_dir), size, seed=seed
    )


def merge_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Upsert late-arriving and corrected outcomes into the history for the next retraining.

    The merged ``applications`` table is written with all fields, so the snapshot can serve as
    ``history_dir`` for the next merge. The upsert is idempotent.
    Returns ``actions``, the saved audit log of the action taken for each application.
    """
    outcomes_df = standing_verdicts(tables.read_table(spark, data_dir, "outcomes"))
    history_df = tables.read_table(spark, history_dir or data_dir, "applications")
    upsert = partial(
        upsert_labels,
        history_df,
        tables.read_table(spark, data_dir, "arrivals"),
        match_labels(history_df, outcomes_df.select("app_id", "target")),
    )
    id_cols = ["app_id", "branch_id", "applied_at"]
    merged_df = upsert([*id_cols, *FIELDS]).drop("action")
    return publish(
        spark, output_dir, applications=merged_df, actions=upsert(id_cols)
    ).read("actions")
