"""Median polish and binary segmentation of monthly time series, as Arrow UDFs over an array column.

This module is pickled by value with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def median_polish(units: Column, first_fiscal_month: Column, sweeps: int) -> Column:
    """Compute ``year_level`` and ``month_effect`` for each month of a series using Tukey's median polish.

    ``first_fiscal_month`` (1 to 12) is the fiscal month in which the series starts.
    """

    @F.arrow_udf("array<struct<year_level: double, month_effect: double>>")
    def median_polish_udf(series: pa.Array, start_months: pa.Array) -> pa.Array:
        return median_polish_batch(series, start_months.to_numpy() - 1, sweeps)

    return median_polish_udf(units, first_fiscal_month)


def median_polish_batch(
    series: pa.Array, month_offsets: np.ndarray, sweeps: int
) -> pa.Array:
    """Run median polish on a batch. Series spanning the same number of years share a series x year x month grid."""
    lengths = series.value_lengths().to_numpy()
    units = series.flatten().to_numpy()
    year_counts = (month_offsets + lengths + 11) // 12
    effects = np.zeros((2, len(units)))
    for num_years in np.unique(year_counts):
        series_mask = year_counts == num_years
        month_indices = (
            np.arange(num_years * 12).reshape(num_years, 12)
            - month_offsets[series_mask, None, None]
        )
        observed_mask = (month_indices >= 0) & (
            month_indices < lengths[series_mask, None, None]
        )
        value_mask = np.repeat(series_mask, lengths)
        effects[:, value_mask] = _median_polish_grid(
            units[value_mask], observed_mask, sweeps
        )
    offsets = np.concatenate([[0], lengths.cumsum()])
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(list(effects), ["year_level", "month_effect"]),
    )


def _median_polish_grid(
    units: np.ndarray, observed_mask: np.ndarray, sweeps: int
) -> list[np.ndarray]:
    residuals = np.full(observed_mask.shape, np.nan)
    residuals[observed_mask] = units
    year_level = np.zeros_like(residuals[:, :, :1])
    month_effect = np.zeros_like(residuals[:, :1, :])
    for _ in range(sweeps):
        for effect, axis in ((year_level, 2), (month_effect, 1)):
            median = _median(residuals, observed_mask.sum(axis, keepdims=True), axis)
            effect += median
            residuals -= median
    return [
        np.broadcast_to(effect, observed_mask.shape)[observed_mask]
        for effect in (year_level, month_effect)
    ]


def _median(values: np.ndarray, counts: np.ndarray, axis: int) -> np.ndarray:
    ordered = np.sort(values, axis)
    return (
        np.take_along_axis(ordered, (counts - 1) // 2, axis)
        + np.take_along_axis(ordered, counts // 2, axis)
    ) / 2


def segment_by_level_shifts(
    units: Column, min_months: int, max_error_pct: int
) -> Column:
    """Split a series at level shifts and return each segment's ``start`` (zero-based), ``months`` and ``units``."""
    segment_type = pa.struct(
        [("start", pa.int32()), ("months", pa.int32()), ("units", pa.int64())]
    )

    @F.arrow_udf("array<struct<start: int, months: int, units: bigint>>")
    def segment_udf(series: pa.Array) -> pa.Array:
        rows = series.to_numpy(zero_copy_only=False)
        lengths = series.value_lengths().to_numpy()
        segments = [None] * len(rows)
        for length in np.unique(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            batch = np.stack(rows[row_indices])
            for row_index, total_units in zip(
                row_indices, batch.sum(axis=1).tolist(), strict=True
            ):
                segments[row_index] = [(0, length, total_units)]
            for row_index in row_indices[_may_split(batch, min_months, max_error_pct)]:
                segments[row_index] = binary_segmentation(
                    rows[row_index].tolist(), min_months, max_error_pct
                )
        return pa.array(segments, pa.list_(segment_type))

    return segment_udf(units)


def _may_split(series: np.ndarray, min_months: int, max_error_pct: int) -> np.ndarray:
    """Prefilter equal-length series with a vectorized check of the first split, in doubles. Borderline cases pass."""
    n = series.shape[1]
    shifted = series - series[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    k = np.arange(min_months, n - min_months + 1)
    gain = (centred.cumsum(axis=1)[:, k - 1] ** 2 * n / (k * (n - k))).max(
        axis=1, initial=0
    )
    return 100 * gain > (100 - max_error_pct - 1e-6) * (centred**2).sum(axis=1)


def binary_segmentation(
    units: list[int], min_months: int, max_error_pct: int
) -> list[tuple[int, int, int]]:
    """Run binary segmentation on squared error, using integers so that ties and threshold checks are exact.

    Splitting n months after the k-th reduces the error by (n * left sum - k * sum)^2 / (n * k * (n - k)).
    """
    prefix_sums = [0, *accumulate(units)]
    prefix_square_sums = [0, *accumulate(value * value for value in units)]
    segments, stack = [], [(0, len(units))]
    while stack:
        start, stop = stack.pop()
        n = stop - start
        total_units = prefix_sums[stop] - prefix_sums[start]
        best_split, best_gain, best_divisor = start, 0, 1
        for k in range(min_months, n - min_months + 1):
            gain = (
                n * (prefix_sums[start + k] - prefix_sums[start]) - k * total_units
            ) ** 2
            divisor = k * (n - k)
            if gain * best_divisor > best_gain * divisor:
                best_split = start + k
                best_gain = gain
                best_divisor = divisor
        error = (
            n * (prefix_square_sums[stop] - prefix_square_sums[start])
            - total_units * total_units
        )
        if 100 * best_gain > (100 - max_error_pct) * error * best_divisor:
            stack += [(best_split, stop), (start, best_split)]
        else:
            segments.append((start, n, total_units))
    return segments
