"""Brute-force reference implementations shared by several tests."""

import numpy as np
import pandas as pd


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the probability that a positive outscores a negative; ties count half."""
    positives = scores[labels].to_numpy(float)
    negatives = scores[~labels].to_numpy(float)
    return (
        float(np.mean([np.mean(np.sign(score - negatives)) for score in positives]) + 1)
        / 2
    )
