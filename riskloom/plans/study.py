"""Exploratory analysis of historical data: class balance, distributions and model comparison."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import stack, text, string_literals
from riskloom.model import BoostingSettings
from riskloom.operators import metrics, profile
from riskloom.operators.encoding import LevelRules, fit_layout
from riskloom.operators.sampling import split_train_test
from riskloom.plans.training import WITHOUT_SAMPLING, hold_contest, importance_table
from riskloom.sources import tables
from riskloom.sources.editions import publish
from riskloom.sources.tracking import Experiment

__all__ = ["class_balance", "class_histograms", "explore_and_compare"]

HISTOGRAM_FIELDS = ("credit_amount", "age")

_CLASS = "IF(target = 1, 'bad', 'good')"

# Maps each output table to (series expression, item expression, value columns to unpivot).
_SECTIONS = {
    "class_balance": ("'history'", _CLASS, ["n_rows", "share"]),
    "histograms": (
        f"field || ' of ' || {_CLASS}",
        "bin",
        ["bin_low", "bin_high", "n_rows"],
    ),
    "split_sizes": ("split", _CLASS, ["n_rows", "share"]),
    "model_metrics": ("model_name", "'test'", metrics.TRACKED_METRICS),
    "roc_curves": ("model_name", "point", ["fpr", "tpr"]),
    "importance": ("'boosted'", "feature", ["rank", "importance"]),
    "class_reports": ("model_name", "label", ["precision", "recall", "f1", "support"]),
}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical class counts and proportions, and the class weights both models use."""
    return profile.compute_class_balance(
        tables.read_table(spark, data_dir, "applications")
    )


def class_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = profile.HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of credit amount and age for the good and bad classes."""
    history_df = tables.read_labelled_history(spark, data_dir)
    return profile.histograms_by_class(history_df, HISTOGRAM_FIELDS, bins)


def _to_long_format(section: str, df: DataFrame) -> DataFrame:
    series_expr, item_expr, value_cols = _SECTIONS[section]
    return df.selectExpr(
        f"{text(section)} AS section",
        f"{series_expr} AS series",
        f"string({item_expr}) AS item",
        stack(
            ((text(name), f"double({name})") for name in value_cols),
            ["figure", "value"],
        ),
    )


def explore_and_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tracking_dir: str | None = None,
    settings: BoostingSettings = WITHOUT_SAMPLING,
    levels: LevelRules = LevelRules(),
) -> DataFrame:
    """Profile the history, then train and compare both models in a tracked experiment.

    Writes each report section as a separate table and returns all their metrics in long format.
    """
    experiment = Experiment.start(spark, tracking_dir)
    train_df, test_df = split_train_test(tables.read_training_history(spark, data_dir))
    comparison = hold_contest(
        experiment, train_df, test_df, fit_layout(train_df, levels), settings
    )
    name_expr = f"array({string_literals(model.name for model in comparison.models)})[position] AS model_name"
    split_size_dfs = (
        profile.compute_class_balance(df).selectExpr(f"'{split}' AS split", "*")
        for split, df in (("train", train_df), ("test", test_df))
    )
    snapshot = publish(
        spark,
        output_dir,
        class_balance=class_balance(spark, data_dir),
        histograms=class_histograms(spark, data_dir),
        split_sizes=reduce(DataFrame.union, split_size_dfs),
        model_metrics=comparison.summary.selectExpr(
            name_expr, *metrics.TRACKED_METRICS
        ),
        roc_curves=metrics.downsample_roc(
            comparison.ranked.selectExpr("*", name_expr), ["model_name"]
        ),
        importance=importance_table(spark, comparison.models[1]),
        class_reports=metrics.build_classification_report(
            comparison.summary, [name_expr]
        ),
    )
    return reduce(
        DataFrame.union,
        (_to_long_format(section, snapshot.read(section)) for section in _SECTIONS),
    )
