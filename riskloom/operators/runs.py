"""Reports on experiment runs and the model registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, finite_or_null, number, string_literals
from riskloom.model import LOGISTIC, MODEL_NAMES
from riskloom.operators.metrics import TRACKED_METRICS
from riskloom.operators.ordered import with_row_number, running_totals
from riskloom.operators.sampling import FOLDS
from riskloom.runtime import materialize

TRIAL = "trial"
TRIAL_METRIC = "cv_auc"
TRACKED_PARAMS = ("learning_rate", "n_estimators", "max_depth", "scale_pos_weight")

_TIE_SALTS = 256
_IS_FINISHED = "status = 'FINISHED'"
_IS_FINISHED_MODEL = f"{_IS_FINISHED} AND run_name IN ({string_literals(MODEL_NAMES)})"
_IS_FINITE = f"{finite_or_null('value')} IS NOT NULL"


def _param_expr(key: str) -> str:
    return f"try_element_at(filter(params, entry -> entry.key = '{key}'), -1).value AS {key}"


def _latest_value_expr(condition: str = "true") -> str:
    """Build an aggregate for the latest logged value, breaking timestamp ties by the greatest value."""
    return f"max(IF({condition}, struct(logged_at, value), NULL)).value"


def final_metrics(run_metrics_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return one row per run with the latest finite value of each given metric at step 0."""
    filtered_df = run_metrics_df.where(
        f"{_IS_FINITE} AND step = 0 AND metric IN ({string_literals(metric_names)})"
    )
    metric_exprs = (
        _latest_value_expr(f"metric = '{name}'") + f" AS {name}"
        for name in metric_names
    )
    return aggregate(filtered_df, ["run_id"], *metric_exprs)


def build_long_format_log(runs_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Return each run's last value per parameter and latest finite value per metric and step."""
    entries_df = runs_df.selectExpr("run_id", "posexplode(params) AS (place, entry)")
    params_df = aggregate(
        entries_df.where("entry.key IS NOT NULL"),
        ["run_id", "entry.key AS name"],
        "max_by(entry.value, place) AS text_value",
    ).selectExpr("run_id", "'param' AS kind", "name", "0 AS step", "text_value")
    metrics_df = aggregate(
        run_metrics_df.where(_IS_FINITE),
        ["run_id", "metric AS name", "step"],
        f"{_latest_value_expr()} AS number_value",
    ).join(runs_df, "run_id", "left_semi")
    return params_df.unionByName(
        metrics_df.selectExpr("*", "'metric' AS kind"), allowMissingColumns=True
    )


def leaderboard(runs_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Return model runs with parameters and metrics, ranked by ROC AUC within each experiment."""
    run_cols = ["run_id", "experiment_id", "run_name", "status"]
    model_runs_df = materialize(
        runs_df.where(f"run_name != '{TRIAL}'")
        .selectExpr(*run_cols, *map(_param_expr, TRACKED_PARAMS))
        .join(final_metrics(run_metrics_df, TRACKED_METRICS), "run_id", "left")
    )
    is_ranked = f"{_IS_FINISHED} AND roc_auc IS NOT NULL"
    rank_keys = ["experiment_id", "roc_auc"]
    # To avoid skew, exclude unranked runs from the join and salt the key to spread out tied runs.
    salted_df = model_runs_df.where(is_ranked).selectExpr(
        "*", f"pmod(hash(run_id), {_TIE_SALTS}) AS salt"
    )
    auc_counts_df = aggregate(
        salted_df, rank_keys, "count(*) AS n", "collect_set(salt) AS salts"
    )
    ranks_df = running_totals(auc_counts_df, ["experiment_id"], "roc_auc", ["n"])
    salted_ranks_df = ranks_df.selectExpr("*", "explode(salts) AS salt")
    ranked_df = salted_df.join(salted_ranks_df, [*rank_keys, "salt"]).selectExpr(
        *model_runs_df.columns, "int(1 + n_total - n_before - n) AS rank"
    )
    return ranked_df.unionByName(
        model_runs_df.where(f"NOT ({is_ranked})"), allowMissingColumns=True
    )


def select_best_runs(runs_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Select each experiment's top two models, breaking ties in favour of the interpretable one.

    Spark applies the top-two filter before the shuffle, so a large experiment is not a bottleneck.
    """
    order_by = f"roc_auc DESC, run_name = '{LOGISTIC}' DESC, run_id"
    rank_expr = (
        f"row_number() OVER (PARTITION BY experiment_id ORDER BY {order_by}) AS place"
    )
    top_two_df = (
        runs_df.where(_IS_FINISHED_MODEL)
        .join(final_metrics(run_metrics_df, ["roc_auc"]), "run_id")
        .selectExpr("*", rank_expr)
        .where("place <= 2")
    )
    return aggregate(
        top_two_df,
        ["experiment_id"],
        *(
            f"min_by({name}, place) AS {name}"
            for name in ("run_id", "run_name", "roc_auc")
        ),
        "max(IF(place = 2, run_id, NULL)) AS runner_up_id",
        "max(IF(place = 2, roc_auc, NULL)) AS runner_up_auc",
    )


def select_best_trials(
    runs_df: DataFrame, run_metrics_df: DataFrame, n_folds: int = FOLDS
) -> DataFrame:
    """Select each experiment's best trial by mean ROC AUC, among trials that logged every fold."""
    fold_metrics_df = run_metrics_df.where(
        f"{_IS_FINITE} AND metric = '{TRIAL_METRIC}'"
    )
    fold_aucs = ", ".join(
        _latest_value_expr(f"step = {fold}") for fold in range(n_folds)
    )
    # Sum in sorted order so that trials with the same fold AUCs get bit-identical means.
    sum_expr = (
        f"aggregate(sort_array(array({fold_aucs})), 0D, (total, area) -> total + area)"
    )
    mean_auc_df = aggregate(
        fold_metrics_df, ["run_id"], f"{sum_expr} / {n_folds} AS mean_auc"
    )
    trials_df = runs_df.where(f"{_IS_FINISHED} AND run_name = '{TRIAL}'").join(
        mean_auc_df.where("mean_auc IS NOT NULL"), "run_id"
    )
    output_fields = ", ".join(
        ["run_id", "mean_auc", *map(_param_expr, TRACKED_PARAMS[:3])]
    )
    return aggregate(
        trials_df,
        ["experiment_id"],
        "count(*) AS n_trials",
        f"min_by(struct({output_fields}), struct(-mean_auc, started_at, run_id)) AS best",
    ).selectExpr("experiment_id", "n_trials", "best.*")


def merge_versions(registry_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the registry plus a new version for each unregistered, finished model run."""
    registered_df = registry_df.selectExpr(
        "model_name", "version", "run_id", "false AS is_new"
    )
    unregistered_df = (
        runs_df.where(_IS_FINISHED_MODEL)
        .join(registered_df, "run_id", "left_anti")
        .selectExpr("run_name AS model_name", "run_id", "ended_at")
    )
    order_by = ["ended_at IS NULL", "ended_at", "run_id"]
    numbered_df = with_row_number(unregistered_df, ["model_name"], order_by, "place")
    # The max versions are safe to broadcast: at most one row for each of the few model names.
    known_models_df = registered_df.where(
        f"model_name IN ({string_literals(MODEL_NAMES)})"
    )
    max_versions_df = aggregate(
        known_models_df, ["model_name"], "max(version) AS highest"
    )
    new_versions_df = numbered_df.join(
        F.broadcast(max_versions_df), "model_name", "left"
    ).selectExpr(
        "model_name",
        "int(coalesce(highest, 0) + 1 + place) AS version",
        "run_id",
        "true AS is_new",
    )
    return registered_df.unionByName(new_versions_df)


def describe_latest_versions(
    versions_df: DataFrame,
    trees_df: DataFrame,
    run_metrics_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the latest version of each model with its input count, tree count and logged ROC AUC."""
    version_struct = (
        "struct(version, model_id, run_id, registered_at, size(inputs) AS n_inputs)"
    )
    latest_df = aggregate(
        versions_df, ["model_name"], f"max({version_struct}) AS latest"
    )
    latest_df = latest_df.selectExpr("model_name", "latest.*")
    return (
        latest_df.join(
            aggregate(trees_df, ["model_id"], "count(*) AS n_trees"), "model_id", "left"
        )
        .join(final_metrics(run_metrics_df, ["roc_auc"]), "run_id", "left")
        .selectExpr(
            *latest_df.columns,
            "int(coalesce(n_trees, 0)) AS n_trees",
            "roc_auc",
            f"{number(threshold)} AS threshold",
        )
    )
