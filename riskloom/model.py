"""Model definitions shared by training, the registry, scoring and explanation."""

from dataclasses import dataclass
from typing import NamedTuple

SEED = 42
MAX_BINS = 64

LOGISTIC = "logistic"
BOOSTED = "boosted"
BOOSTED_TUNED = "boosted_tuned"
MODEL_NAMES = (LOGISTIC, BOOSTED, BOOSTED_TUNED)


class InputFeature(NamedTuple):
    """A model input: ``(field - mean) / scale``, or a one-hot indicator if ``level`` is set."""

    feature: str
    field: str
    level: str | None = None
    mean: float | None = None
    scale: float | None = None
    weight: float = 0.0


INPUT_SCHEMA = "feature string, field string, level string, mean double, scale double, weight double"


class Tree(NamedTuple):
    """A decision tree stored as parallel lists with one entry per node, root first.

    A split sends a row to ``yes_node`` if the input at index ``feature`` is below
    ``threshold``, otherwise to ``no_node``. Leaf nodes set only ``leaf`` and ``cover``.
    """

    number: int
    feature: list[int | None]
    threshold: list[float | None]
    yes_node: list[int | None]
    no_node: list[int | None]
    leaf: list[float | None]
    cover: list[float]
    gain: list[float | None]


class Model(NamedTuple):
    """A model with its encoder and scaler. Only registered models have a version and a run id.

    The margin is the sum of the intercept, the weighted inputs and one leaf value per tree.
    """

    name: str
    intercept: float
    inputs: tuple[InputFeature, ...]
    trees: tuple[Tree, ...] = ()
    version: int | None = None
    run_id: int | None = None


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    ``min_child_weight`` is the minimum sum of Hessians in a leaf. ``subsample`` and ``colsample``
    are the fractions of rows and features sampled for each tree. Split candidates for a numeric
    feature are the edges of up to ``max_bins`` bins.
    """

    n_estimators: int = 200
    learning_rate: float = 0.05
    max_depth: int = 4
    min_child_weight: float = 3
    subsample: float = 0.8
    colsample: float = 0.8
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    max_bins: int = MAX_BINS
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.n_estimators,
                self.learning_rate,
                self.max_depth,
                self.min_child_weight,
            )
            <= 0
        ):
            raise ValueError(
                "Tree count, learning rate, depth and child weight must be positive."
            )
        if not (0 < self.subsample <= 1 and 0 < self.colsample <= 1):
            raise ValueError(
                "The shares of rows and inputs must be above 0 and at most 1."
            )
        if self.max_bins < 2:
            raise ValueError("A numeric feature needs at least two bins.")
