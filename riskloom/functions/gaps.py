"""Differences between monthly and baseline empirical CDFs over one range of values."""

from collections.abc import Mapping
from datetime import date

import numpy as np
import pyarrow as pa

PARTIAL_STATS_SCHEMA = pa.schema(
    {
        "month": pa.date32(),
        "field": pa.string(),
        "is_numeric": pa.bool_(),
        "n_reference_total": pa.int64(),
        "n_current_total": pa.int64(),
        "n_reference": pa.int64(),
        "n_current": pa.int64(),
        "n_values": pa.int64(),
        "gap": pa.float64(),
        "area": pa.float64(),
        "variance": pa.float64(),
    }
)


def compute_monthly_partial_stats(
    rows: pa.Table, range_stats: Mapping, months: Mapping[str, date]
) -> pa.Table:
    """Compute one range's partial statistics for each month with baseline and current data.

    ``rows`` holds a count ``n`` per ``place`` and ``month`` (null for the baseline). ``range_stats``
    holds the field's running totals at the start of the range, prefixed by the keys of ``months``.

    Values with the same baseline and current counts contribute equally to every test, so they are
    grouped into one row. An extra row with ``n_values = 0`` holds the range's maximum CDF gap, the
    area between the CDFs and the range's contribution to the baseline variance.
    """
    values, value_index = np.unique(rows["place"].to_numpy(), return_inverse=True)
    row_month = rows["month"].to_numpy()
    n = rows["n"].to_numpy()

    def compute_counts_and_cdf(
        prefix: str, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(values), np.int64)
        np.add.at(counts, value_index[mask], n[mask])
        counts_below = range_stats[f"{prefix}_before"] + np.cumsum(counts) - counts
        return counts, counts_below / range_stats[f"{prefix}_total"]

    n_reference_total = range_stats["n_reference_total"]
    if not n_reference_total:
        return PARTIAL_STATS_SCHEMA.empty_table()
    n_reference, reference_cdf = compute_counts_and_cdf(
        "n_reference", np.isnat(row_month)
    )
    unique_counts, count_index = np.unique(n_reference, return_inverse=True)
    is_numeric = range_stats["mass_total"] is not None
    width = variance = np.zeros(len(values))
    if is_numeric:
        previous = (
            values[0] if range_stats["previous"] is None else range_stats["previous"]
        )
        width = np.diff(values, prepend=previous)
        centred = values - range_stats["mass_total"] / n_reference_total
        variance = n_reference / n_reference_total * centred * centred
    records = []
    for prefix, month in months.items():
        if not range_stats[f"{prefix}_total"]:
            continue
        n_current, current_cdf = compute_counts_and_cdf(
            prefix, row_month == np.datetime64(month)
        )
        gap = np.abs(reference_cdf - current_cdf)
        base_record = {
            "month": month,
            "field": range_stats["field"],
            "is_numeric": is_numeric,
            "n_reference_total": n_reference_total,
            "n_current_total": range_stats[f"{prefix}_total"],
        }
        pair_keys, pair_counts = np.unique(
            n_current * len(unique_counts) + count_index, return_counts=True
        )
        records += (
            base_record
            | {
                "n_reference": unique_counts[index],
                "n_current": count,
                "n_values": n_values,
            }
            for count, index, n_values in zip(
                *np.divmod(pair_keys, len(unique_counts)), pair_counts
            )
        )
        aggregates = {
            "gap": gap.max(),
            "area": (gap * width).sum(),
            "variance": variance.sum(),
        }
        records.append(
            base_record | {"n_reference": 0, "n_current": 0, "n_values": 0} | aggregates
        )
    return pa.Table.from_pylist(records, PARTIAL_STATS_SCHEMA)
