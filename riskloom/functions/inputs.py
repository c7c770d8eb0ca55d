"""Model features as SQL expressions and as NumPy matrices built from Arrow batches."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from riskloom.functions.applicant import field_expr
from riskloom.functions.sql import array, number, text
from riskloom.model import InputFeature, Model

# A columnar batch of rows, keyed by column name.
Block = dict[str, np.ndarray]

BITS_PER_WORD = 63

# Fields with up to this many levels use a CASE expression, which is faster than a map lookup.
MAX_COMPARISON_LEVELS = 16

_INTEGRAL_DTYPES = {
    "boolean": "?",
    "tinyint": "i1",
    "smallint": "i2",
    "int": "i4",
    "bigint": "i8",
}


def input_value(item: InputFeature) -> str:
    """Build the SQL expression for a standardised numeric feature or a one-hot indicator."""
    value = field_expr(item.field)
    if item.level is None:
        return f"(({value} - {number(item.mean)}) / {number(item.scale)})"
    return f"double({value} <=> {text(item.level)})"


def _level_lookup_expr(field: str, value_by_level: Mapping[str, str]) -> str:
    """Map a field's level to a value (default 0). Codegen size is independent of cardinality."""
    entries = ", ".join(
        f"{text(level)}, {value}" for level, value in value_by_level.items()
    )
    return f"coalesce(map({entries})[{field_expr(field)}], 0)"


def _level_match_expr(field: str, value_by_level: Mapping[str, str]) -> str:
    """Map levels with CASE for low-cardinality fields, else with :func:`_level_lookup_expr`."""
    if len(value_by_level) > MAX_COMPARISON_LEVELS:
        return _level_lookup_expr(field, value_by_level)
    cases = " ".join(
        f"WHEN {text(level)} THEN {value}" for level, value in value_by_level.items()
    )
    return f"(CASE {field_expr(field)} {cases} ELSE 0 END)"


def linear_margin(model: Model) -> str:
    """Build SQL for the intercept plus weighted features, with one lookup per categorical field."""
    terms = [number(model.intercept)]
    level_weights = defaultdict(Counter)
    for item in model.inputs:
        if item.level is None:
            terms.append(f"{number(item.weight)} * {input_value(item)}")
        else:
            level_weights[item.field][item.level] += item.weight
    for field, weights in level_weights.items():
        terms.append(
            _level_lookup_expr(
                field, {level: number(weight) for level, weight in weights.items()}
            )
        )
    return " + ".join(terms)


def to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """Convert an Arrow batch to NumPy columns."""
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }


class NumericColumnPacker:
    """Packs non-null numeric columns into a bigint array and a double array for Arrow transfer.

    Spark checks the size of every Arrow column after each row, so fewer columns are much faster.
    """

    def __init__(self, dtypes: Sequence[tuple[str, str]]):
        self._types = {
            name: _INTEGRAL_DTYPES.get(sql_type, "f8") for name, sql_type in dtypes
        }
        self._lists: dict[str, list[str]] = defaultdict(list)
        for name, sql_type in dtypes:
            self._lists["bigint" if sql_type in _INTEGRAL_DTYPES else "double"].append(
                name
            )

    @property
    def columns(self) -> list[str]:
        """Select expressions that build the packed arrays."""
        return [
            f"{array(f'{sql_type}(`{name}`)' for name in names)} AS {sql_type}s"
            for sql_type, names in self._lists.items()
        ]

    def to_block(self, batch: pa.RecordBatch) -> Block:
        """Unpack a batch into NumPy columns, restoring their original types."""
        unpacked = {}
        for sql_type, names in self._lists.items():
            unpacked |= zip(
                names,
                batch[f"{sql_type}s"].flatten().to_numpy().reshape(-1, len(names)).T,
            )
        return {
            name: unpacked[name].astype(dtype) for name, dtype in self._types.items()
        }


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate the rows of blocks that have the same columns."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def filter_block(block: Block, mask: np.ndarray) -> Block:
    """Return the rows of a block where ``mask`` is true."""
    return (
        block if mask.all() else {name: column[mask] for name, column in block.items()}
    )


class FeaturePacker:
    """Packs features for Python workers: numeric fields unchanged, one-hot indicators as bitmasks.

    Categorical levels are matched in the SQL projection, so no strings are serialised to Python.
    """

    def __init__(self, inputs: Iterable[InputFeature]):
        # SQL expression for each packed column.
        self.expressions: dict[str, str] = {}
        self._bits: dict[tuple[str, str], tuple[str, int]] = {}
        masks_by_word = defaultdict(lambda: defaultdict(dict))
        for field, level in dict.fromkeys((item.field, item.level) for item in inputs):
            if level is None:
                self.expressions[field] = field_expr(field)
                continue
            word, bit = divmod(len(self._bits), BITS_PER_WORD)
            self._bits[field, level] = f"indicators_{word}", 1 << bit
            masks_by_word[word][field][level] = f"{1 << bit}L"
        for word, masks_by_field in masks_by_word.items():
            terms = (
                _level_match_expr(field, masks)
                for field, masks in masks_by_field.items()
            )
            self.expressions[f"indicators_{word}"] = " | ".join(terms)

    @property
    def columns(self) -> list[str]:
        """Select expressions that pack an applicant's features."""
        return [
            f"{expression} AS {name}" for name, expression in self.expressions.items()
        ]

    def value(self, item: InputFeature, block: Block) -> np.ndarray:
        """Compute one feature for every row of a packed block."""
        if item.level is None:
            return (block[item.field] - item.mean) / item.scale
        column, mask = self._bits[item.field, item.level]
        return block[column] & mask != 0

    def matrix(self, inputs: Sequence[InputFeature], block: Block) -> np.ndarray:
        """Build a feature matrix of shape ``(n_features, n_rows)`` from a packed block."""
        values = np.empty((len(inputs), len(next(iter(block.values())))))
        for feature_values, item in zip(values, inputs):
            feature_values[:] = self.value(item, block)
        return values
