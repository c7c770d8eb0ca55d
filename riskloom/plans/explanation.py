"""Explanations of production scores, for credit analysts and regulators."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS
from riskloom.functions.decisions import RISK_THRESHOLD
from riskloom.functions.sql import number
from riskloom.model import BOOSTED, LOGISTIC, SEED
from riskloom.operators import attribution
from riskloom.operators.sampling import uniform_draw
from riskloom.operators.scoring import with_margin
from riskloom.sources import tables
from riskloom.sources.registry import load_model

__all__ = [
    "approx_attribution_importance",
    "attribution_importance",
    "attribution_summary",
    "attribution_waterfall",
    "decline_reasons",
    "linear_attributions",
    "score_shift_causes",
    "tree_attributions",
]

# The mean m of n absolute attributions below 2 has a standard error under sqrt(2 * m / n). At this
# n, a tolerance of 0.002 plus 5% of m covers at least three standard errors, and far more for all
# but the rarest features.
ESTIMATE_SAMPLE_SIZE = 50_000


def _build_explainer(
    spark: SparkSession, data_dir: str, model_name: str, registry_dir: str | None
) -> attribution.Explainer:
    model = load_model(spark, registry_dir or data_dir, model_name)
    return attribution.Explainer.of(model, tables.read_valid_history(spark, data_dir))


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Compute exact per-feature Shapley values for the boosted model's production scores."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    return attribution.explain(tables.read_valid_arrivals(spark, data_dir), explainer)


def linear_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = LOGISTIC,
) -> DataFrame:
    """Compute feature attributions for each logistic score, relative to the historical mean."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    return attribution.explain_linear(
        tables.read_valid_arrivals(spark, data_dir), explainer
    )


def attribution_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    top: int = attribution.RANKED_FEATURES,
) -> DataFrame:
    """Return the top features by mean absolute attribution on production data."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    ranking_df = attribution.rank_features(
        tables.read_valid_arrivals(spark, data_dir), explainer
    )
    return attribution.leading_features(ranking_df, top)


def approx_attribution_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    applicants: int = ESTIMATE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate every feature's importance from a seeded sample of about ``applicants`` rows."""
    deliveries_df = tables.read_valid_deliveries(spark, data_dir)
    population_size = deliveries_df.selectExpr("approx_count_distinct(app_id)").first()[
        0
    ]
    fraction = number(applicants / max(population_size, 1))
    sample_filter = f"{uniform_draw('app_id', seed, 'importance')} < {fraction}"
    sample_df = tables.read_valid_arrivals(spark, data_dir).where(sample_filter)
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    ranking_df = attribution.rank_features(sample_df, explainer)
    return ranking_df.select("feature", "importance", "rank")


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    top: int = attribution.SUMMARY_FEATURES,
) -> DataFrame:
    """Return each applicant's attribution and relative feature value for the top features."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    arrivals_df = tables.read_valid_arrivals(spark, data_dir)
    ranking_df = attribution.rank_features(arrivals_df, explainer)
    return attribution.summary_points(arrivals_df, explainer, ranking_df, top)


def attribution_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    steps: int = attribution.WATERFALL_STEPS,
) -> DataFrame:
    """Build waterfalls from base value to score for the highest- and lowest-risk applicants."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    df = tables.read_valid_deliveries(spark, data_dir)
    return attribution.waterfalls(
        df, with_margin(df, explainer.model), explainer, steps
    )


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    top: int = attribution.DECLINE_REASONS,
) -> DataFrame:
    """Return the fields that most increased each declined applicant's predicted risk."""
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    arrivals_df = tables.read_valid_arrivals(spark, data_dir)
    return attribution.reasons_for_decline(arrivals_df, explainer, threshold, top)


def score_shift_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Break down each production month's mean margin shift from the historical baseline by field.

    A field can drift without affecting the score. ``shift`` measures its effect on the margin;
    positive values mean higher risk.
    """
    explainer = _build_explainer(spark, data_dir, model_name, registry_dir)
    history_df = tables.read_valid_history(spark, data_dir).selectExpr(
        *FIELDS, "date(NULL) AS month"
    )
    current_df = tables.read_valid_arrivals(spark, data_dir, [tables.MONTH]).drop(
        "app_id"
    )
    means_df = attribution.mean_contributions(
        history_df.unionByName(current_df), explainer, "month"
    )
    # Window partitions are small: one row per month or per field.
    baseline_expr = (
        "max(IF(month IS NULL, contribution, NULL)) OVER (PARTITION BY field)"
    )
    shifts_df = means_df.selectExpr(
        "month", "field", "n AS n_current", f"contribution - {baseline_expr} AS shift"
    )
    return shifts_df.where("month IS NOT NULL AND shift IS NOT NULL").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY month ORDER BY abs(shift) DESC, field) AS rank",
        "sum(shift) OVER (PARTITION BY month) AS margin_shift",
    )
