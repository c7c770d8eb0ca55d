"""Model scoring for valid applicants. Adding a score needs no shuffle and supports streaming.

Linear models are plain SQL expressions. Tree ensembles have thousands of comparisons, too many
for one codegen method, so they are evaluated on Arrow batches instead.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from riskloom.functions.applicant import (
    CATEGORICAL_FIELDS,
    FIELDS,
    NUMERIC_FEATURES,
    NUMERIC_FIELDS,
)
from riskloom.functions.decisions import (
    PROBABILITY_CLIP,
    RISK_THRESHOLD,
    decision_columns,
    margin_to_probability,
)
from riskloom.functions.inputs import (
    Block,
    FeaturePacker,
    NumericColumnPacker,
    filter_block,
    linear_margin,
    to_block,
)
from riskloom.functions.sql import aggregate, array, with_column_computed_once, number
from riskloom.functions.trees import (
    predict_leaf_values,
    margins,
    sigmoid,
    make_split_evaluator,
)
from riskloom.model import SEED, Model
from riskloom.operators.sampling import normal_draw

# Stress scenario: shift these inputs up by a normally distributed amount, in standardized units.
STRESSED_FIELDS = NUMERIC_FIELDS[:5]
STRESS_MEAN = 1.5
STRESS_STDDEV = 0.5


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix with one column per applicant to one Arrow list per applicant."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * matrix.shape[0]
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _batch_udf_column(
    batch_fn: Callable[[Block], pa.Array],
    return_type: DataType,
    packer: FeaturePacker,
    **extra: str,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to the packed features and ``extra`` expressions."""
    expressions = packer.expressions | extra

    @F.arrow_udf(return_type)
    def apply_model(*columns: pa.Array) -> pa.Array:
        return batch_fn(to_block(pa.record_batch(dict(zip(expressions, columns)))))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return apply_model.asNondeterministic()(*map(F.expr, expressions.values()))


def with_margin(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``margin``, the log odds of default."""
    if not model.trees:
        return df.selectExpr("*", f"{linear_margin(model)} AS margin")
    packer = FeaturePacker(model.inputs)

    def predict_margin(block: Block) -> pa.Array:
        return pa.array(margins(model, packer.matrix(model.inputs, block)))

    return df.withColumn(
        "margin", _batch_udf_column(predict_margin, DoubleType(), packer)
    )


def with_probability(df: DataFrame, model: Model, only_if: str = "true") -> DataFrame:
    """Add the unrounded ``probability`` of default; null where ``only_if`` does not hold."""
    return with_margin(df, model).selectExpr(
        "* EXCEPT (margin)",
        f"IF({only_if}, {margin_to_probability('margin')}, NULL) AS probability",
    )


def with_decision(
    df: DataFrame,
    model: Model,
    threshold: float = RISK_THRESHOLD,
    only_if: str = "true",
) -> DataFrame:
    """Add ``probability``, ``risk_label``, ``probability_bad`` and ``risk_score``."""
    return with_probability(df, model, only_if).selectExpr(
        "*", *decision_columns(threshold)
    )


def score_unique_applications(
    deliveries_df: DataFrame, model: Model, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Score, then deduplicate by id, shuffling only the id, ``keep_cols`` and ``probability``."""
    scored_df = with_probability(deliveries_df, model).selectExpr(
        "app_id", *keep_cols, "probability"
    )
    return scored_df.dropDuplicates(["app_id"])


def _indicator_columns(packer: FeaturePacker) -> list[str]:
    return [name for name in packer.expressions if name not in NUMERIC_FEATURES]


def encode_for_models(
    df: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and the inputs of :func:`score_with_models` ahead of a shuffle.

    Categorical fields are replaced by the models' indicator columns, unless those take more space.
    """
    packer = FeaturePacker(feature for model in models for feature in model.inputs)
    indicators = [
        f"{packer.expressions[name]} AS {name}" for name in _indicator_columns(packer)
    ]
    if len(indicators) > len(CATEGORICAL_FIELDS):
        return df.select(*keep_cols, *FIELDS)
    return df.selectExpr(*keep_cols, *NUMERIC_FIELDS, *indicators)


def score_with_models(
    df: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a ``probabilities`` array with one entry per model, in order.

    ``df`` holds either applicants or the output of :func:`encode_for_models` for the same models.
    """
    packer = FeaturePacker(feature for model in models for feature in model.inputs)
    encoded_cols = {
        name: name for name in _indicator_columns(packer) if name in df.columns
    }

    def predict_all_models(block: Block) -> pa.Array:
        model_margins = [
            margins(model, packer.matrix(model.inputs, block)) for model in models
        ]
        return to_lists(sigmoid(np.array(model_margins)))

    probabilities = _batch_udf_column(
        predict_all_models, ArrayType(DoubleType()), packer, **encoded_cols
    )
    return df.select(*keep_cols, probabilities.alias("probabilities"))


def with_selected_model_probability(
    df: DataFrame, models: Sequence[Model], index_expr: str
) -> DataFrame:
    """Add the ``probability`` from the model at ``index_expr``; null if there is no such model."""
    packer = FeaturePacker(feature for model in models for feature in model.inputs)

    def predict_selected_model(block: Block) -> pa.Array:
        probabilities = np.full(len(block["choice"]), np.nan)
        for index, model in enumerate(models):
            mask = block["choice"] == index
            values = packer.matrix(model.inputs, filter_block(block, mask))
            probabilities[mask] = sigmoid(margins(model, values))
        return pa.array(probabilities, from_pandas=True)

    probability = _batch_udf_column(
        predict_selected_model, DoubleType(), packer, choice=index_expr
    )
    return df.withColumn("probability", probability)


def stress_shift(
    row_id: str,
    field: str,
    mean: float = STRESS_MEAN,
    stddev: float = STRESS_STDDEV,
    seed: int = SEED,
) -> str:
    """Return SQL for a row's normally distributed shift of one field."""
    return f"{number(mean)} + {number(stddev)} * {normal_draw(row_id, seed, field)}"


def with_stress(
    df: DataFrame,
    model: Model,
    mean: float = STRESS_MEAN,
    stddev: float = STRESS_STDDEV,
    seed: int = SEED,
) -> DataFrame:
    """Add ``probability``, random upward ``shifts`` and the resulting ``stressed_probability``."""
    packer = FeaturePacker(model.inputs)
    shifts_expr = array(
        stress_shift("app_id", field, mean, stddev, seed) for field in STRESSED_FIELDS
    )
    shift_cols = {
        f"{field}_shift": f"shifts[{index}]"
        for index, field in enumerate(STRESSED_FIELDS)
    }

    def predict_base_and_stressed(block: Block) -> pa.Array:
        values = packer.matrix(model.inputs, block)
        base_margins = margins(model, values)
        for feature_values, feature in zip(values, model.inputs):
            if feature.level is None and feature.field in STRESSED_FIELDS:
                feature_values += block[f"{feature.field}_shift"]
        return to_lists(np.array([base_margins, margins(model, values)]))

    margins_col = _batch_udf_column(
        predict_base_and_stressed, ArrayType(DoubleType()), packer, **shift_cols
    )
    shifted_df = with_column_computed_once(df, "shifts", shifts_expr)
    return shifted_df.withColumn("_margins", margins_col).selectExpr(
        "* EXCEPT (_margins)",
        f"{margin_to_probability('_margins[0]')} AS probability",
        f"{margin_to_probability('_margins[1]')} AS stressed_probability",
    )


def loss_by_tree(df: DataFrame, model: Model) -> DataFrame:
    """Compute the mean log loss of labelled rows after each tree. Tasks emit one sum per tree."""
    packer = FeaturePacker(model.inputs)
    input_df = df.selectExpr("target", *packer.columns)
    column_packer = NumericColumnPacker(input_df.dtypes)

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, n_rows = np.zeros(len(model.trees)), 0
        for batch in batches:
            block = column_packer.to_block(batch)
            values = packer.matrix(model.inputs, block)
            sign = 2.0 * block["target"] - 1
            margin = margins(model._replace(trees=()), values)
            for index, leaf_values in enumerate(
                predict_leaf_values(model.trees, make_split_evaluator(values))
            ):
                margin += leaf_values
                likelihood = sigmoid(sign * margin).clip(
                    PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
                )
                losses[index] -= np.log(likelihood).sum()
            n_rows += batch.num_rows
        if n_rows:
            tree_numbers = np.array([tree.number for tree in model.trees], np.int32)
            row_counts = np.full(len(tree_numbers), n_rows)
            yield pa.record_batch(
                {"tree_no": tree_numbers, "loss": losses, "n": row_counts}
            )

    partial_losses_df = input_df.selectExpr(*column_packer.columns).mapInArrow(
        compute_partial_losses, "tree_no int, loss double, n bigint"
    )
    return aggregate(partial_losses_df, ["tree_no"], "sum(loss) / sum(n) AS log_loss")


def mark_best_tree(losses_df: DataFrame) -> DataFrame:
    """Add ``is_best`` for the tree with the lowest loss. Ties go to the earliest tree."""
    # The unpartitioned window holds only one row per tree.
    return losses_df.selectExpr(
        "*", "row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best"
    )
