"""Standard scaler and one-hot encoder, fitted once on training rows and then applied to any rows.

Rows are transformed independently, so an applicant is encoded the same way alone or in a batch.
"""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.applicant import (
    AGE_GROUPS,
    CATEGORICAL_FEATURES,
    CATEGORICAL_FIELDS,
    NUMERIC_FEATURES,
    field_expr,
)
from riskloom.functions.sql import (
    aggregate,
    array,
    finite_or_null,
    number,
    text,
    string_literals,
)
from riskloom.model import InputFeature
from riskloom.operators.ordered import with_row_number
from riskloom.operators.values import merge_counts, melt
from riskloom.runtime import (
    collect_bounded,
    run_in_parallel,
    local_copy,
    materialize,
    create_small_dataframe,
)

# Levels within these count and size limits are matched by an inline expression; the rest by a join.
INLINE_LEVELS = 1_024
INLINE_LEVEL_BYTES = 4_096

_ENCODER_SCHEMA = "field string, level string, n_rows bigint, dropped boolean, feature string, position int"


@dataclass(frozen=True)
class LevelRules:
    """Rules for which categorical levels get an indicator in a model. By default all do.

    The model is sent to every task, and a logistic fit needs memory quadratic in the feature count.
    Training therefore fails, rather than dropping levels, if more than ``max_levels`` levels have
    at least ``min_level_rows`` rows. If free text in a categorical field causes this, increase
    either setting.
    """

    min_level_rows: int = 1
    max_levels: int = 4_096

    def collect(self, statistics: DataFrame, n_layouts: int = 1) -> list[Row]:
        """Collect the :func:`layout_statistics` rows for numeric features and selected levels."""
        selected_df = statistics.where(f"level IS NULL OR n >= {self.min_level_rows:d}")
        max_rows = n_layouts * (self.max_levels + len(NUMERIC_FEATURES) + 1)
        return collect_bounded(
            selected_df, max_rows, "features; raise max_levels or min_level_rows"
        )


class Layout(NamedTuple):
    """The fitted model inputs and class counts of a training set."""

    inputs: tuple[InputFeature, ...]
    good: int
    bad: int

    @property
    def can_train(self) -> bool:
        """Whether both classes are present."""
        return self.good > 0 and self.bad > 0

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.good + self.bad

    def require_both_classes(self) -> "Layout":
        """Return this layout, or raise ``ValueError`` if either class is missing."""
        if not self.can_train:
            raise ValueError("Training needs both good and bad applications.")
        return self


def _moments(
    rows: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, sum, variance, min and max of the finite values per group and numeric field."""
    finite_df = rows.selectExpr(
        *keys, *(f"{finite_or_null(field_expr(f))} AS {f}" for f in fields)
    )
    stats_expr = array(
        f"struct('{f}' AS field, count({f}) AS n, sum({f}) AS total, var_pop({f}) AS variance, "
        f"min({f}) AS low, max({f}) AS high)"
        for f in fields
    )
    return aggregate(finite_df, keys, f"{stats_expr} AS by_field").selectExpr(
        *keys, "inline(by_field)"
    )


def _level_counts(
    rows: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    melted_df = melt(rows, keys, fields).where("level IS NOT NULL")
    return aggregate(melted_df, [*keys, "field", "level"], "count(*) AS n")


def _pool_statistics(statistics: DataFrame, key: str) -> DataFrame:
    """Combine the :func:`layout_statistics` of a few disjoint cohorts per value of ``key``."""
    window = f"OVER (PARTITION BY {key}, field, level)"
    centred_df = statistics.selectExpr(
        "*", f"total / n - sum(total) {window} / sum(n) {window} AS gap"
    )
    return aggregate(
        centred_df,
        [key, "field", "level"],
        "sum(n) AS n",
        "sum(total) AS total",
        "sum(n * (variance + gap * gap)) / sum(n) AS variance",
        "min(low) AS low",
        "max(high) AS high",
    )


def fit_scaler(rows: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean and population stddev. Constant features get scale 1."""
    return _moments(rows, NUMERIC_FEATURES).selectExpr(
        "field AS feature",
        "n AS n_values",
        "IF(low = high, low, try_divide(total, n)) AS mean",
        "IF(low = high OR variance = 0, 1D, sqrt(variance)) AS scale",
    )


def _sorted_levels_by_field(counts: Sequence[Row]) -> dict[str, list[str]]:
    levels = {
        f: sorted(row.level for row in counts if row.field == f)
        for f in CATEGORICAL_FIELDS
    }
    return levels | {"age_group": list(AGE_GROUPS)}


def _index_levels_on_driver(counts: Sequence[Row]) -> Iterator[tuple]:
    row_counts = Counter({(row.field, row.level): row.n for row in counts})
    positions = itertools.count(len(NUMERIC_FEATURES))
    for field, levels in _sorted_levels_by_field(counts).items():
        for level in levels[:1]:
            yield field, level, row_counts[field, level], True, None, None
        for level in levels[1:]:
            yield field, level, row_counts[
                field, level
            ], False, f"{field}_{level}", next(positions)


def _index_levels_distributed(counts: DataFrame) -> DataFrame:
    age_group_rows = [("age_group", group, 0) for group in AGE_GROUPS]
    age_groups_df = create_small_dataframe(
        counts.sparkSession, age_group_rows, counts.schema
    )
    levels_df = materialize(merge_counts([counts, age_groups_df], ["field", "level"]))
    first_level_expr = f"IF(field = 'age_group', {text(next(iter(AGE_GROUPS)))}, min(level)) AS first_level"
    # Safe to broadcast: the aggregate has only one row per field.
    flagged_df = levels_df.join(
        F.broadcast(aggregate(levels_df, ["field"], first_level_expr)), "field"
    ).selectExpr("field", "level", "n AS n_rows", "level = first_level AS dropped")
    sort_keys = [
        "dropped",
        f"array_position(array({string_literals(CATEGORICAL_FEATURES)}), field)",
        f"IF(field = 'age_group', array_position(array({string_literals(AGE_GROUPS)}), level), 0)",
        "level",
    ]
    return with_row_number(flagged_df, [], sort_keys, "place").selectExpr(
        "* EXCEPT (place)",
        "IF(dropped, NULL, concat(field, '_', level)) AS feature",
        f"IF(dropped, NULL, int({len(NUMERIC_FEATURES)} + place)) AS position",
    )


def fit_encoder(rows: DataFrame) -> DataFrame:
    """Return every level with its indicator name and position. Each field's first level has none.

    Levels are usually few enough to index on the driver. At high cardinality, such as free text in
    a categorical field, indexing is distributed.
    """
    counts = _level_counts(rows, CATEGORICAL_FEATURES)
    collected = counts.take(INLINE_LEVELS + 1)
    if len(collected) > INLINE_LEVELS:
        return _index_levels_distributed(counts)
    return create_small_dataframe(
        rows.sparkSession, _index_levels_on_driver(collected), _ENCODER_SCHEMA
    )


def fit_scaler_and_encoder(rows: DataFrame) -> list[DataFrame]:
    """Fit the scaler and encoder in parallel. They read different columns."""
    scaler_job = partial(
        local_copy, fit_scaler(rows), len(NUMERIC_FEATURES), "features"
    )
    return run_in_parallel(rows.sparkSession, [scaler_job, partial(fit_encoder, rows)])


def feature_list(encoder: DataFrame) -> DataFrame:
    """Return all model features with their positions: numeric features, then indicators."""
    schema = "position int, feature string"
    numeric_df = create_small_dataframe(
        encoder.sparkSession, enumerate(NUMERIC_FEATURES), schema
    )
    return numeric_df.unionByName(
        encoder.where("NOT dropped").selectExpr("position", "feature")
    )


def _in_levels_expr(field: str, levels: Sequence[str]) -> str:
    return f"{field_expr(field)} IN ({string_literals(levels)})" if levels else "false"


def _with_rare_matches(
    rows: DataFrame, encoder: DataFrame, frequent_levels: dict, row_id: str
) -> DataFrame:
    """Add ``_matched``, the fields whose level is in the encoder but not in ``frequent_levels``."""
    rare_df = rows.selectExpr(
        row_id,
        *(
            f"IF({_in_levels_expr(f, frequent_levels[f])}, NULL, {f}) AS {f}"
            for f in CATEGORICAL_FIELDS
        ),
    )
    matched_df = melt(rare_df, [row_id], CATEGORICAL_FIELDS).join(
        encoder, ["field", "level"], "left_semi"
    )
    return rows.join(
        aggregate(matched_df, [row_id], "collect_set(field) AS _matched"),
        row_id,
        "left",
    )


def _frequent_levels(encoder: DataFrame) -> tuple[dict, dict, bool]:
    """Return the inlined and the dropped levels by field, and whether all levels are inlined."""
    limit = INLINE_LEVELS + len(CATEGORICAL_FEATURES)
    inline_level_expr = f"IF(dropped OR octet_length(level) <= {INLINE_LEVEL_BYTES}, level, NULL) AS level"
    ranked_df = encoder.orderBy("dropped", "n_rows", ascending=False)
    top_rows = ranked_df.selectExpr("field", inline_level_expr, "dropped").take(limit)
    frequent_levels = defaultdict(list)
    dropped_levels = defaultdict(list)
    for field, level, is_dropped in top_rows:
        if level is not None:
            frequent_levels[field].append(level)
        if is_dropped:
            dropped_levels[field].append(level)
    return (
        frequent_levels,
        dropped_levels,
        sum(map(len, frequent_levels.values())) == len(top_rows) < limit,
    )


def encode(
    rows: DataFrame,
    scaler: DataFrame,
    encoder: DataFrame,
    keep: Sequence[str] = (),
    row_id: str = "app_id",
) -> DataFrame:
    """Return scaled numeric features, active ``indicators`` and fields with ``unseen`` levels.

    The most frequent levels are matched inline. The remaining values are joined to the encoder only
    if it has more levels. Keeping frequent levels out of the join avoids data skew.
    """
    frequent_levels, dropped_levels, all_inlined = _frequent_levels(encoder)
    is_fitted = {
        field: _in_levels_expr(field, frequent_levels[field])
        for field in CATEGORICAL_FIELDS
    }
    if not all_inlined:
        rows = _with_rare_matches(rows, encoder, frequent_levels, row_id)
        for field in CATEGORICAL_FIELDS:
            is_fitted[
                field
            ] += f" OR coalesce(array_contains(_matched, '{field}'), false)"

    moments = {row.feature: row for row in scaler.take(len(NUMERIC_FEATURES))}
    scaled = (
        f"({finite_or_null(field_expr(name))} - {number(moments[name].mean)}) "
        f"/ {number(moments[name].scale)} AS {name}"
        for name in NUMERIC_FEATURES
    )
    indicators = array(
        f"IF(({is_fitted.get(field, 'true')}) AND NOT {_in_levels_expr(field, dropped_levels[field])}, "
        f"concat('{field}_', {field_expr(field)}), NULL)"
        for field in sorted(CATEGORICAL_FEATURES)
    )
    unseen = array(
        f"IF({field} IS NULL OR {is_fitted[field]}, NULL, '{field}')"
        for field in sorted(CATEGORICAL_FIELDS)
    )
    return rows.selectExpr(
        row_id,
        *keep,
        *scaled,
        f"array_compact({indicators}) AS indicators",
        f"array_compact({unseen}) AS unseen",
    )


def layout_statistics(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the moments and level counts from which :func:`to_layout` builds a layout."""
    moments = _moments(rows, [*NUMERIC_FEATURES, "target"], keys).where("n > 0")
    return moments.unionByName(
        _level_counts(rows, CATEGORICAL_FIELDS, keys), allowMissingColumns=True
    )


def _build_indicator_inputs(counts: Sequence[Row]) -> Iterator[InputFeature]:
    for field, levels in _sorted_levels_by_field(counts).items():
        yield from (
            InputFeature(f"{field}_{level}", field, level) for level in levels[1:]
        )


def to_layout(statistics: Sequence[Row]) -> Layout:
    """Build the layout of valid, labelled rows from their collected statistics."""
    if not statistics:
        return Layout((), 0, 0)
    moments = {row.field: row for row in statistics if row.level is None}
    inputs = []
    for name in NUMERIC_FEATURES:
        row = moments[name]
        mean, variance = (
            (row.low, 0) if row.low == row.high else (row.total / row.n, row.variance)
        )
        inputs.append(
            InputFeature(name, name, mean=mean, scale=math.sqrt(variance) or 1.0)
        )
    n_bad = round(moments["target"].total)
    return Layout(
        (*inputs, *_build_indicator_inputs(statistics)),
        moments["target"].n - n_bad,
        n_bad,
    )


def fit_layout(rows: DataFrame, level_rules: LevelRules = LevelRules()) -> Layout:
    """Fit the scaler and encoder on valid, labelled rows and return the training layout."""
    return to_layout(level_rules.collect(layout_statistics(rows)))


def build_pooled_layouts(
    statistics: DataFrame,
    key: str,
    n_layouts: int,
    level_rules: LevelRules = LevelRules(),
) -> list[Layout]:
    """Build one layout per zero-based ``key`` by pooling the statistics of its disjoint cohorts."""
    stats_by_key = defaultdict(list)
    for row in level_rules.collect(_pool_statistics(statistics, key), n_layouts):
        stats_by_key[row[key]].append(row)
    return [to_layout(stats_by_key[index]) for index in range(n_layouts)]


def build_model_inputs(
    scaler: DataFrame, encoder: DataFrame, level_rules: LevelRules = LevelRules()
) -> tuple[InputFeature, ...]:
    """Build the model's input features from a stored scaler and encoder."""
    moments = {row.feature: row for row in scaler.take(len(NUMERIC_FEATURES))}
    counts = encoder.where("field != 'age_group'").selectExpr(
        "field", "level", "n_rows AS n"
    )
    return (
        *(
            InputFeature(f, f, mean=moments[f].mean, scale=moments[f].scale)
            for f in NUMERIC_FEATURES
        ),
        *_build_indicator_inputs(level_rules.collect(counts)),
    )


def feature_matrix(
    encoded_df: DataFrame, features: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Assemble dense ``features`` arrays aligned with a :func:`feature_list` of any length.

    Indicators missing from a row become 0, and those missing from the list are dropped. The list
    of names sent to the tasks is no longer than a single output row.
    """
    sorted_names_expr = "sort_array(collect_list(struct(position, feature))).feature"
    names = (
        features.where(f"position >= {len(NUMERIC_FEATURES)}")
        .selectExpr(sorted_names_expr)
        .scalar()
    )
    indicators = "transform(_names, name -> double(array_contains(indicators, name)))"
    dense_expr = f"concat({array(NUMERIC_FEATURES)}, {indicators}) AS features"
    return encoded_df.withColumn("_names", names).selectExpr(*keep, dense_expr)
