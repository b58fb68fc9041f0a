"""Gradient-boosted trees on binned features, calibrated by isotonic regression on out-of-fold margins."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to the positive-class log-odds.

    Node ``n`` routes a sample to ``2n + 2`` if its feature is above the threshold, and otherwise to ``2n + 1``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.25,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, adding one tree per step."""
        bin_edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )
        base_margin = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
        margins = np.full(len(samples), base_margin)
        fitted_trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            split_features, split_bins, leaf_ids = _grow_tree(
                bins, residuals, hessians, depth
            )
            leaf_values = (
                learning_rate
                * np.bincount(leaf_ids, residuals, 2**depth)
                / (np.bincount(leaf_ids, hessians, 2**depth) + _RIDGE)
            )
            margins += leaf_values[leaf_ids]
            fitted_trees.append(
                (split_features, bin_edges[split_features, split_bins], leaf_values)
            )
        return cls(base_margin, *map(np.array, zip(*fitted_trees, strict=True)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))
        node_ids = np.zeros((len(samples), len(tree_ids)), int)
        for _ in range(self.features.shape[1].bit_length()):
            node_ids = (
                2 * node_ids
                + 1
                + (
                    np.take_along_axis(samples, self.features[tree_ids, node_ids], 1)
                    > self.thresholds[tree_ids, node_ids]
                )
            )
        return self.base + self.leaves[tree_ids, node_ids - self.features.shape[1]].sum(
            axis=1
        )


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing least-squares fit, linearly interpolated between its knots and constant outside them."""

    inputs: np.ndarray
    outputs: np.ndarray

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit with the pool adjacent violators algorithm (PAVA). Tied inputs are pooled first."""
        unique_inputs, inverse, counts = np.unique(
            inputs, return_inverse=True, return_counts=True
        )
        blocks = []
        for last, (total, count) in enumerate(
            zip(np.bincount(inverse, labels), counts, strict=True)
        ):
            first = last
            while blocks and blocks[-1][2] * count >= total * blocks[-1][3]:
                first, _, prev_total, prev_count = blocks.pop()
                total, count = total + prev_total, count + prev_count
            blocks.append((first, last, total, count))
        knots = {
            index: total / count
            for first, last, total, count in blocks
            for index in (first, last)
        }
        return cls(unique_inputs[list(knots)], np.array(list(knots.values())))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(inputs, self.inputs, self.outputs)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees whose margins are calibrated to positive-class probabilities on held-out samples."""

    trees: BoostedTrees
    calibration: IsotonicCurve

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        n_trees: int,
        depth: int,
    ) -> "CalibratedTrees":
        """Fit on all samples and calibrate on out-of-fold margins. Requires at least one sample."""
        final_model = BoostedTrees.fit(samples, labels, n_trees, depth)
        margins = final_model.margins(samples)
        for holdout_mask in (folds == fold for fold in np.unique(folds)):
            if not holdout_mask.all():
                margins[holdout_mask] = BoostedTrees.fit(
                    samples[~holdout_mask], labels[~holdout_mask], n_trees, depth
                ).margins(samples[holdout_mask])
        return cls(final_model, IsotonicCurve.fit(margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return self.calibration(self.trees.margins(samples))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints between values, at evenly spaced quantiles of all and of distinct values."""
    distinct = np.unique(values)
    quantile_levels = np.linspace(0, 1, _BINS // 2, endpoint=False)
    quantiles = np.concatenate(
        [
            np.quantile(array, quantile_levels, method="lower")
            for array in (values, distinct)
        ]
    )
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return np.pad(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        (0, _BINS - len(lower_idx)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return each node's split feature and last left bin, and each sample's leaf index."""
    n_samples, n_features = bins.shape
    offset_bins = bins + _BINS * np.arange(n_features)
    hist_weights = [np.repeat(stat, n_features) for stat in (residuals, hessians)]
    node_ids = np.zeros(n_samples, int)
    split_features, split_bins = [], []
    for n_nodes in (2**level for level in range(depth)):
        hist_idx = (offset_bins + (node_ids * n_features * _BINS)[:, None]).ravel()
        cum_residual, cum_hessian = (
            np.bincount(hist_idx, weights, n_nodes * n_features * _BINS)
            .reshape(n_nodes, n_features, _BINS)
            .cumsum(axis=2)
            for weights in hist_weights
        )
        gain = cum_residual**2 / (cum_hessian + _RIDGE) + (
            cum_residual[..., -1:] - cum_residual
        ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _RIDGE)
        best_feature, best_bin = np.divmod(
            gain.reshape(n_nodes, -1).round(9).argmax(axis=1), _BINS
        )
        node_ids = 2 * node_ids + (
            bins[np.arange(n_samples), best_feature[node_ids]] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids
