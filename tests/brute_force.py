"""Brute-force NumPy reference implementations of the clustering calculations."""

import numpy as np
import pandas as pd

FEATURES = ["avg_co2", "avg_co2_per_capita", "avg_population"]


def scale_divisors(points: np.ndarray) -> np.ndarray:
    """Return each feature's sample standard deviation, or infinity for a constant feature so it scales to 0."""
    return np.where(np.ptp(points, axis=0) > 0, points.std(axis=0, ddof=1), np.inf)


def scaled(df: pd.DataFrame, features: list[str] = FEATURES) -> np.ndarray:
    points = df[features].to_numpy(float)
    return points / scale_divisors(points)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2))


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    squared_distances = pairwise_distances(points, points) ** 2
    scores = []
    for distance_row, label in zip(squared_distances, labels):
        in_cluster = labels == label
        intra = distance_row[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter = min(
            distance_row[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            0
            if in_cluster.sum() == 1 or max(intra, inter) == 0
            else (inter - intra) / max(intra, inter)
        )
    return float(np.mean(scores))


def assert_tiers_converged(points: np.ndarray, labels, levels, k: int = 3) -> None:
    """Assert k clusters numbered by ascending mean level, with at least 99% of points nearest their own centre."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    assert (np.diff(cluster_means(np.asarray(levels, float), labels)) >= 0).all()
    assert (
        pairwise_distances(points, cluster_means(points, labels)).argmin(axis=1)
        == labels
    ).mean() >= 0.99
