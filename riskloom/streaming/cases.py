"""Join decisions with repayment outcomes in keyed state, emitting confusion matrix deltas.

Each key is a small range of application ids, so its state is bounded and a batch reads only the
ranges it touches. When an outcome changes, the old cell is decremented and the new one incremented.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

IDS_PER_KEY = 1_024

# (declined, target): whether the application was declined, and whether its outcome was bad.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

_UNKNOWN = -1
_DECISION_DTYPES = {"month": "int32", "declined": "int8"}
_OUTCOME_DTYPES = {"reported_at": "int64", "outcome_id": "int64", "target": "int8"}
_CASE_DTYPE = np.dtype(
    [("app_id", "int64"), *_DECISION_DTYPES.items(), *_OUTCOME_DTYPES.items()]
)
_EVENT_SCHEMA = "app_id long, month int, declined byte, reported_at long, outcome_id long, target byte"
_DELTA_SCHEMA = "month int, n_scored long, " + ", ".join(
    f"{cell} long" for cell in CONFUSION_CELLS
)


def _events_to_cases(news: pd.DataFrame) -> np.ndarray:
    return np.rec.fromarrays(
        [news[name] for name in _CASE_DTYPE.names], _CASE_DTYPE
    ).view(_CASE_DTYPE, np.ndarray)


def _merged(cases: np.ndarray) -> np.ndarray:
    """Return one record per application, with its decision and latest outcome where known."""

    def last_by(*sort_keys: np.ndarray) -> np.ndarray:
        ranked = cases[np.lexsort([*reversed(sort_keys), cases["app_id"]])]
        return ranked[np.append(ranked["app_id"][1:] != ranked["app_id"][:-1], True)]

    merged = last_by(
        cases["target"] != _UNKNOWN, cases["reported_at"], cases["outcome_id"]
    )
    merged[list(_DECISION_DTYPES)] = last_by(cases["declined"])[list(_DECISION_DTYPES)]
    return merged


def _compute_deltas(before: np.ndarray, after: np.ndarray) -> pd.DataFrame:
    cases, sign = np.concatenate([before, after]), np.repeat(
        [-1, 1], [len(before), len(after)]
    )
    is_scored = cases["declined"] != _UNKNOWN
    cases, sign = cases[is_scored], sign[is_scored]
    months, month_index = np.unique(cases["month"], return_inverse=True)
    deltas = {"n_scored": sign} | {
        cell: sign * (cases["declined"] == declined) * (cases["target"] == target)
        for cell, (declined, target) in CONFUSION_CELLS.items()
    }
    sums = {
        name: np.bincount(month_index, delta).astype(int)
        for name, delta in deltas.items()
    }
    return pd.DataFrame({"month": months} | sums)


def _update_state(
    key: tuple, news: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    after = before = np.frombuffer(state.get[0] if state.exists else b"", _CASE_DTYPE)
    for events in news:
        after = _merged(np.concatenate([after, _events_to_cases(events)]))
    state.update((after.tobytes(),))
    yield _compute_deltas(before, after)


def _preaggregate_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge events before the shuffle, so a hot application id cannot overload a single task."""
    return (
        pd.DataFrame(_merged(_events_to_cases(batch)))
        for batch in batches
        if len(batch)
    )


def stream_confusion_deltas(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a stream of deltas to each ``month``'s ``n_scored`` and confusion matrix counts.

    ``decisions`` has ``app_id``, ``month`` and ``declined``; ``outcomes`` has ``app_id``,
    ``reported_at``, ``outcome_id`` and ``target``. Both may have out-of-order and duplicate rows.
    """
    epoch_micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', reported_at) AS reported_at"
    events = decisions.selectExpr(
        "app_id", "unix_date(month) AS month", "int(declined) AS declined"
    )
    events = events.unionByName(
        outcomes.selectExpr("app_id", epoch_micros, "outcome_id", "target"),
        allowMissingColumns=True,
    )
    return (
        events.fillna(_UNKNOWN)
        .mapInPandas(_preaggregate_events, _EVENT_SCHEMA)
        .selectExpr("*", f"app_id DIV {IDS_PER_KEY} AS key")
        .groupBy("key")
        .applyInPandasWithState(
            _update_state,
            _DELTA_SCHEMA,
            "cases binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("date_from_unix_date(month) AS month", "* EXCEPT (month)")
    )
