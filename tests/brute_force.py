"""Brute-force reference implementations used to validate the distributed algorithms."""

import math

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((right - row) ** 2).sum(axis=1)) for row in left])


def nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest neighbours and their distances, breaking ties by lowest index."""
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    indices = distances.round(9).argsort(axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def dbscan(
    points: np.ndarray, radius: float, min_points: int, norm: float = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the DBSCAN cluster labels and a mask of core points."""
    adjacency = (
        np.array([np.linalg.norm(points - row, norm, axis=1) for row in points])
        <= radius
    )
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for seed_point in np.flatnonzero(is_core):
        if labels[seed_point] < 0:
            cluster_id, stack = labels.max() + 1, [seed_point]
            while stack:
                new_members = adjacency[stack.pop()] & (labels < 0)
                labels[new_members] = cluster_id
                stack += list(np.flatnonzero(new_members & is_core))
    return labels, is_core


def local_outlier_factors(points: np.ndarray, k: int) -> np.ndarray:
    neighbours, distances = nearest(points, k)
    density = 1 / (
        np.maximum(distances, distances[neighbours, -1]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(pairwise_distances(points, points), labels):
        n_peers = np.count_nonzero(labels == label) - 1
        intra_dist = distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_peers else 0
        )
    return float(np.mean(scores))


def kmeans_cost(points: np.ndarray, n_clusters: int, n_init: int) -> float:
    """Return the lowest sum of squared distances across ``n_init`` k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            weights = pairwise_distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(50):
            labels = pairwise_distances(centroids, points).argmin(axis=0)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append((pairwise_distances(centroids, points).min(axis=0) ** 2).sum())
    return min(costs)


def one_class_svm_scores(
    points: np.ndarray, outlier_fraction: float = 0.05
) -> np.ndarray:
    """Return exact one-class SVM scores, fitted with sequential minimal optimisation (SMO)."""
    kernel = np.exp(
        -pairwise_distances(points, points) ** 2
        / np.count_nonzero(np.ptp(points, axis=0))
    )
    max_weight = 1 / (outlier_fraction * len(points))
    weights = np.full(len(points), 1 / len(points))
    scores = kernel @ weights
    while True:
        up = np.where(weights < max_weight - 1e-15, scores, np.inf).argmin()
        down = np.where(weights > 1e-15, scores, -np.inf).argmax()
        gap = scores[down] - scores[up]
        if gap < 1e-7:
            return scores
        step = min(
            gap / (2 - 2 * kernel[up, down]), max_weight - weights[up], weights[down]
        )
        weights[[up, down]] += [step, -step]
        scores += step * (kernel[up] - kernel[down])


def mahalanobis(points: np.ndarray, support: np.ndarray) -> np.ndarray:
    covariance = np.cov(points[support].T, bias=True) + 1e-6 * np.eye(points.shape[1])
    centred = points - points[support].mean(axis=0)
    return (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)


def isolation_scores(points: np.ndarray, n_trees: int = 200) -> np.ndarray:
    """Return anomaly scores from a recursively built, independently seeded isolation forest."""
    rng = np.random.default_rng(7)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def expected_path_length(n: int) -> float:
        return (
            n - 1
            if n <= 2
            else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        )

    def grow_tree(sample: np.ndarray, rows: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-12)
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[rows] += depth + expected_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        grow_tree(
            sample[sample[:, feature] <= split],
            rows[points[rows, feature] <= split],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, feature] > split],
            rows[points[rows, feature] > split],
            depth + 1,
        )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / expected_path_length(sample_size))


def tree_predictions(
    features: np.ndarray,
    target: np.ndarray,
    max_depth: int,
    min_rows: int,
    max_leaves: int,
    l2_penalty: float,
) -> np.ndarray:
    """Return the fitted values of a regression tree grown leaf-wise with exhaustive split search."""

    def score_leaf(rows: np.ndarray) -> float:
        return target[rows].sum() ** 2 / (len(rows) + l2_penalty)

    leaves = [(np.arange(len(target)), 0)]
    while len(leaves) < max_leaves:
        candidate_splits = [
            (
                score_leaf(rows[left]) + score_leaf(rows[~left]) - score_leaf(rows),
                leaf,
                left,
            )
            for leaf, (rows, depth) in enumerate(leaves)
            for values in features[rows].T
            for left in (values <= threshold for threshold in values)
            if depth < max_depth and min(left.sum(), (~left).sum()) >= min_rows
        ]
        gain, leaf, left = max(
            candidate_splits, key=lambda split: split[0], default=(0, None, None)
        )
        if gain <= 0:
            break
        rows, depth = leaves.pop(leaf)
        leaves += [(rows[left], depth + 1), (rows[~left], depth + 1)]
    predictions = np.zeros(len(target))
    for rows, _ in leaves:
        predictions[rows] = target[rows].sum() / (len(rows) + l2_penalty)
    return predictions
