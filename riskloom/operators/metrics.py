"""Classification metrics per group, computed from ``probability`` and a binary ``target``."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import RISK_THRESHOLD, is_declined, log_loss_expr
from riskloom.functions.sql import aggregate, array, number, ratio_or_zero, stack
from riskloom.model import SEED
from riskloom.operators.ordered import (
    partition_into_ranges,
    running_totals,
    running_totals_by_range,
    with_range_id,
)
from riskloom.runtime import materialize

TRACKED_METRICS = ("roc_auc", "f1", "precision", "recall", "log_loss")

# A downsampled curve keeps two points in each of 2 * 240 + 1 segments of fpr + tpr. Interpolating
# a segment changes its area by at most (1 / 240)^2 / 8, so the total AUC error is at most 0.0011.
CURVE_SEGMENTS = 240

# At most 1 / 1,023 + 2 / 5,000 of either class lies between adjacent bin edges, so treating the
# scores in a bin as ties changes the AUC by at most 0.0007.
CURVE_QUANTILES = 1_023
QUANTILE_ACCURACY = 5_000
MAX_BROADCAST_CURVES = 2_000

BOOTSTRAP_RESAMPLES = 1_000
BOOTSTRAP_SEGMENTS = 1_024

_CLASSES = {"good": "1 - target", "bad": "target"}
_CLASS_COUNTS = tuple(f"sum({expr}) AS {name}" for name, expr in _CLASSES.items())

# Twice the number of concordant good-bad pairs, counting ties as half. Decimals keep it exact.
_AUC_NUMERATOR = (
    "sum(CAST(bad AS decimal(18)) * CAST(2 * good_before + good AS decimal(18)))"
)
_AUC_DENOMINATOR = "CAST(2 * sum(good) AS decimal(18)) * CAST(sum(bad) AS decimal(18))"


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_BAD_CLASS_METRICS = [
    f"{expr} AS {name}" for name, expr in _class_metric_exprs("tp", "fp", "fn").items()
]


def _confusion_count_exprs(declined_expr: str) -> list[str]:
    """Build confusion count aggregates over the ``good`` and ``bad`` count columns."""
    return [
        f"coalesce(sum(IF({declined_expr}, bad, 0)), 0) AS tp",
        f"coalesce(sum(IF({declined_expr}, good, 0)), 0) AS fp",
        f"coalesce(sum(IF({declined_expr}, 0, bad)), 0) AS fn",
        f"coalesce(sum(IF({declined_expr}, 0, good)), 0) AS tn",
    ]


def rank_scores(
    scored_df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    *,
    few_ties: bool = False,
) -> DataFrame:
    """Count ``good`` and ``bad`` rows per group and distinct probability, with running totals.

    The summary and all curves are derived from this result. Columns in ``sum_cols`` are also
    summed. ``few_ties`` saves a shuffle for grouped, materialized, unrounded scores when
    ``sum_cols`` is empty. It does not affect the result.
    """
    if few_ties and keys and not sum_cols:
        projected_df = scored_df.select(*keys, "probability", "target")
        if ranges := partition_into_ranges(projected_df, keys, "probability", _CLASSES):
            return running_totals_by_range(ranges, "probability", _CLASSES)
    sum_exprs = (f"sum({name}) AS {name}" for name in sum_cols)
    counts_df = aggregate(scored_df, [*keys, "probability"], *_CLASS_COUNTS, *sum_exprs)
    return running_totals(counts_df, keys, "probability", ["good", "bad"])


def rank_score_bins(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate :func:`rank_scores` using score bins instead of distinct scores.

    Bin edges are per-class quantiles. A score equal to an edge, which includes every heavily tied
    score, gets its own bin. Only sketches and a few thousand counts per group and task are shuffled.
    """
    quantiles = array(number(i / CURVE_QUANTILES) for i in range(1, CURVE_QUANTILES))
    sketch_expr = (
        f"approx_percentile(probability, {quantiles}, {QUANTILE_ACCURACY}) AS borders"
    )
    merge_expr = "sort_array(array_distinct(flatten(collect_list(borders)))) AS borders"
    edges_df = materialize(
        aggregate(
            aggregate(scored_df, [*keys, "target"], sketch_expr), keys, merge_expr
        )
    )
    if edges_df.count() <= MAX_BROADCAST_CURVES:
        edges_df = F.broadcast(edges_df)
    ranged_df = with_range_id(
        scored_df.join(edges_df, keys), "borders", 2 * CURVE_QUANTILES, "probability"
    )
    bin_expr = "2 * _range - int(get(borders, _range - 1) <=> probability) AS cell"
    counts_df = aggregate(
        ranged_df, [*keys, bin_expr], "min(probability) AS probability", *_CLASS_COUNTS
    )
    return running_totals(counts_df.drop("cell"), keys, "probability", ["good", "bad"])


def summarise_ranked_scores(
    ranked_df: DataFrame,
    keys: Sequence[str],
    threshold: float = RISK_THRESHOLD,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the tracked metrics, confusion counts, default rate and mean probability per group."""
    loss_expr = f"bad * {log_loss_expr('probability')} + good * {log_loss_expr('1 - probability')}"
    return aggregate(
        ranked_df,
        keys,
        "sum(good + bad) AS n_rows",
        "sum(bad) / sum(good + bad) AS bad_rate",
        "sum(probability * (good + bad)) / sum(good + bad) AS mean_probability",
        f"try_divide(double({_AUC_NUMERATOR}), double({_AUC_DENOMINATOR})) AS roc_auc",
        f"sum({loss_expr}) / sum(good + bad) AS log_loss",
        *_confusion_count_exprs(is_declined(threshold=threshold)),
        *(f"sum({name}) AS {name}" for name in sum_cols),
    ).selectExpr("*", *_BAD_CLASS_METRICS)


def compute_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    threshold: float = RISK_THRESHOLD,
    *,
    few_ties: bool = False,
) -> DataFrame:
    """Rank scored rows and compute their metrics with :func:`summarise_ranked_scores`."""
    return summarise_ranked_scores(
        rank_scores(scored_df, keys, few_ties=few_ties), keys, threshold
    )


def confusion_counts(
    scored_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group without ranking the scores."""
    classes_df = scored_df.selectExpr(
        *keys, "probability", "1 - target AS good", "target AS bad"
    )
    return aggregate(
        classes_df, keys, *_confusion_count_exprs(is_declined(threshold=threshold))
    )


def confusion_table(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    cells = [("0", "0", "tn"), ("0", "1", "fp"), ("1", "0", "fn"), ("1", "1", "tp")]
    return counts_df.selectExpr(*keys, stack(cells, ["actual", "predicted", "n_rows"]))


def build_classification_report(
    counts_df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class and average precision, recall and F1, plus accuracy, from confusion counts."""
    good = _class_metric_exprs("tn", "fn", "fp")
    bad = _class_metric_exprs("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    macro_avg = (f"({good[name]} + {bad[name]}) / 2" for name in good)
    weighted_avg = (
        ratio_or_zero(f"{good[name]} * (tn + fp) + {bad[name]} * (tp + fn)", total)
        for name in good
    )
    report_rows = [
        ("'Good Credit'", *good.values(), "tn + fp"),
        ("'Bad Credit'", *bad.values(), "tp + fn"),
        (
            "'accuracy'",
            "double(NULL)",
            "double(NULL)",
            ratio_or_zero("tp + tn", total),
            total,
        ),
        ("'macro avg'", *macro_avg, total),
        ("'weighted avg'", *weighted_avg, total),
    ]
    return counts_df.selectExpr(
        *keys, stack(report_rows, ["label", *good, "support"]), *extra_cols
    )


def _count_predicted_positives(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each threshold, adding a (0, 0) point per group."""
    point_expr = (
        "struct(probability AS threshold, bad_total - bad_before AS tp, "
        "good_total - good_before AS fp)"
    )
    origin_expr = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points_expr = (
        f"IF(previous IS NULL, array({point_expr}, {origin_expr}), array({point_expr}))"
    )
    return ranked_df.selectExpr(
        *keys, "good_total", "bad_total", f"inline({points_expr})"
    )


def roc_points(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve."""
    return _count_predicted_positives(ranked_df, keys).selectExpr(
        *keys,
        "tp + fp AS n_flagged",
        "threshold",
        "try_divide(fp, good_total) AS fpr",
        "try_divide(tp, bad_total) AS tpr",
    )


def precision_recall_points(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every point of each group's precision-recall curve."""
    return _count_predicted_positives(ranked_df, keys).selectExpr(
        *keys,
        "tp + fp AS n_flagged",
        "threshold",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "try_divide(tp, bad_total) AS recall",
    )


def downsample_roc(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Downsample each exact ROC curve to fewer than 1,000 points and compute the resulting AUC."""
    points_df = roc_points(ranked_df, keys).where("fpr IS NOT NULL AND tpr IS NOT NULL")
    endpoints = "struct(min(fpr) AS fpr, min(tpr) AS tpr), struct(max(fpr) AS fpr, max(tpr) AS tpr)"
    segments_df = aggregate(
        points_df,
        [*keys, f"floor((fpr + tpr) * {CURVE_SEGMENTS}) AS stretch"],
        f"array_distinct(array({endpoints})) AS ends",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    window = f"OVER ({partition_clause} ORDER BY fpr, tpr)"
    return (
        segments_df.selectExpr(*keys, "inline(ends)")
        .selectExpr(
            "*",
            f"row_number() {window} - 1 AS point",
            f"(fpr - lag(fpr) {window}) * (tpr + lag(tpr) {window}) / 2 AS strip",
        )
        .selectExpr(
            *keys,
            "point",
            "fpr",
            "tpr",
            f"sum(strip) OVER ({partition_clause}) AS roc_auc",
        )
    )


def _resample_aucs(bins: pa.Table, n_resamples: int, rng: np.random.Generator):
    good, bad, concordant = (
        bins[name].to_numpy().astype(float) for name in ("good", "bad", "wins")
    )
    # Assume each bin keeps the within-bin concordance rate of the original sample.
    bin_concordant = concordant - bad * (np.cumsum(good) - good)
    concordance_rate = (bin_concordant / np.maximum(good * bad, 1)).clip(0, 1)
    counts = np.concatenate([good, bad])
    samples = rng.multinomial(
        int(counts.sum()), counts / counts.sum(), n_resamples
    ).astype(float)
    sampled_good, sampled_bad = np.split(samples, 2, axis=1)
    good_below = np.cumsum(sampled_good, axis=1) - sampled_good * (1 - concordance_rate)
    n_pairs = sampled_good.sum(axis=1) * sampled_bad.sum(axis=1)
    return (sampled_bad * good_below).sum(axis=1)[n_pairs > 0] / n_pairs[n_pairs > 0]


def bootstrap_auc(
    ranked_df: DataFrame,
    key: str,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's exact ROC AUC and 95% bootstrap confidence interval (``low``, ``high``).

    Sampling n rows with replacement is a single multinomial draw over score bins, so resampling
    operates on about two thousand counts per group instead of on copies of the rows.
    """
    classes = ("good", "bad")
    cumulative_fraction = " + ".join(
        ratio_or_zero(f"{name}_before", f"{name}_total") for name in classes
    )
    score_fraction = " + ".join(
        ratio_or_zero(name, f"{name}_total") for name in classes
    )
    # A heavily tied score, which can only be last in its segment, gets its own bin.
    bin_expr = (
        f"2 * floor(({cumulative_fraction}) * {BOOTSTRAP_SEGMENTS}) "
        f"+ int(({score_fraction}) * {BOOTSTRAP_SEGMENTS} > 1)"
    )
    bins_df = aggregate(
        ranked_df,
        [key, f"{bin_expr} AS stretch"],
        "sum(good) AS good",
        "sum(bad) AS bad",
        f"double({_AUC_NUMERATOR}) / 2 AS wins",
    )

    def compute_interval(bins: pa.Table) -> pa.Table:
        good, bad, concordant = (
            bins[name].to_numpy().sum() for name in ("good", "bad", "wins")
        )
        stats = dict.fromkeys(["roc_auc", "low", "high"])
        if good and bad:
            rng = np.random.default_rng([seed, zlib.crc32(str(bins[key][0]).encode())])
            aucs = _resample_aucs(bins.sort_by("stretch"), n_resamples, rng)
            low, high = np.quantile(aucs, [0.025, 0.975])
            stats = {
                "roc_auc": concordant / (float(good) * bad),
                "low": low,
                "high": high,
            }
        columns = {
            name: pa.array([value], pa.float64()) for name, value in stats.items()
        }
        return pa.table({key: bins[key][:1], "n_rows": [good + bad], **columns})

    key_type = bins_df.schema[key].dataType.simpleString()
    return bins_df.groupBy(key).applyInArrow(
        compute_interval,
        f"{key} {key_type}, n_rows bigint, roc_auc double, low double, high double",
    )


def sweep_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute approval and bad-class metrics at each whole-percent threshold from 0 to 100."""
    nearest_percent = "int(rint(probability * 100))"
    bin_expr = f"{nearest_percent} - int(probability < {nearest_percent} / 100D) AS last_declining"
    bins_df = aggregate(scored_df, [*keys, bin_expr], *_CLASS_COUNTS)
    exploded_df = bins_df.selectExpr("*", "explode(sequence(0, 100)) AS percent")
    return aggregate(
        exploded_df,
        [*keys, "percent"],
        *_confusion_count_exprs("percent <= last_declining"),
    ).selectExpr(
        *keys,
        "percent",
        "fn + tn AS n_approved",
        "(fn + tn) / (tp + fp + fn + tn) AS approval_rate",
        "try_divide(fn, fn + tn) AS approved_bad_rate",
        *_BAD_CLASS_METRICS,
    )


def compare_models(
    scores_df: DataFrame, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Compute ROC AUCs and disagreement counts for each model pair on the cases both scored.

    Scores are first deduplicated to the latest per case and model, so a case counts at most once
    per model pair, however often it was scored.
    """
    latest_df = aggregate(
        scores_df,
        ["case_id", "model_name"],
        "max(struct(scored_at, score_id, probability, target)) AS latest",
    )
    prediction_expr = (
        "struct(model_name, latest.probability AS probability, latest.target AS target)"
    )
    cases_df = aggregate(
        latest_df,
        ["case_id"],
        f"sort_array(collect_list({prediction_expr})) AS verdicts",
    )
    decisions_differ = " != ".join(
        is_declined(f"{side}.probability", threshold) for side in ("a", "b")
    )
    sides = [("'a'", "a.probability", "a.target"), ("'b'", "b.probability", "b.target")]
    paired_df = (
        cases_df.selectExpr("verdicts", "posexplode(verdicts) AS (place, a)")
        .selectExpr("a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
        .selectExpr(
            "a.model_name AS model_a",
            "b.model_name AS model_b",
            f"int({decisions_differ}) AS n_disagree",
            stack(sides, ["side", "probability", "target"]),
        )
    )
    keys = ["model_a", "model_b", "side"]
    sum_cols = ["n_disagree"]
    return aggregate(
        summarise_ranked_scores(
            rank_scores(paired_df, keys, sum_cols), keys, threshold, sum_cols
        ),
        ["model_a", "model_b"],
        "max(n_rows) AS n_cases",
        "max(IF(side = 'a', roc_auc, NULL)) AS auc_a",
        "max(IF(side = 'b', roc_auc, NULL)) AS auc_b",
        "max(n_disagree) AS n_disagree",
    ).selectExpr(
        "* EXCEPT (n_disagree)",
        "CASE WHEN auc_a > auc_b THEN model_a WHEN auc_b > auc_a THEN model_b END AS better",
        "n_disagree",
    )
