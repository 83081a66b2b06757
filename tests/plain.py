"""Brute-force reference implementations for checking the library on small inputs."""

import math
import re
import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from solvara.schema import RATIOS

_DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_ratio(raw_value: str | None) -> float | None:
    """Parse a ratio string, returning None if it is missing, malformed, zero or non-finite."""
    text = (raw_value or "").strip(string.whitespace)
    value = float(text) if _DECIMAL_PATTERN.fullmatch(text) else 0.0
    return value if value and math.isfinite(value) else None


@dataclass(frozen=True)
class Table:
    """Raw rows and their parsed ratio matrix, with NaN for missing values."""

    rows: list[dict]
    ratios: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return np.array([row[column] for row in self.rows])

    @property
    def keys(self) -> list[tuple[int, int]]:
        return [(row["year_no"], row["id"]) for row in self.rows]


def _build_table(rows: list[dict]) -> Table:
    return Table(
        rows,
        np.array(
            [[parse_ratio(row[name]) for name in RATIOS] for row in rows], dtype=float
        ),
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def all_rows(data_dir: str) -> Table:
    return _build_table(read_rows(data_dir, "yearly_ratios"))


@cache
def statements(data_dir: str) -> Table:
    """Return statements with class 0 or 1, deduplicated and sorted by (year_no, id)."""
    by_key = {
        (row["year_no"], row["id"]): row
        for row in all_rows(data_dir).rows
        if row["class"] in (0, 1)
    }
    return _build_table([by_key[key] for key in sorted(by_key)])


@cache
def filings(data_dir: str) -> Table:
    """Return filings, deduplicated and sorted by filing_id."""
    by_id = {row["filing_id"]: row for row in read_rows(data_dir, "filings")}
    return _build_table([by_id[key] for key in sorted(by_id)])


def read_scores_by_model(data_dir: str) -> dict[str, np.ndarray]:
    """Return a 2 x N array of valid scores and their labels for each model in the score log."""
    pairs_by_model: dict[str, list] = {}
    for row in read_rows(data_dir, "score_log"):
        if (
            None not in (row["model_name"], row["score"])
            and 0 <= row["score"] <= 1
            and row["label"] in (0, 1)
        ):
            pairs_by_model.setdefault(row["model_name"], []).append(
                (row["score"], row["label"])
            )
    return {name: np.array(pairs).T for name, pairs in pairs_by_model.items()}


def filled(ratios: np.ndarray, train_ratios: np.ndarray | None = None) -> np.ndarray:
    means = (
        np.ma.masked_invalid(ratios if train_ratios is None else train_ratios)
        .mean(axis=0)
        .filled(0)
    )
    return np.where(np.isnan(ratios), means, ratios)


def scaled(ratios: np.ndarray, train_ratios: np.ndarray | None = None) -> np.ndarray:
    train_ratios = ratios if train_ratios is None else train_ratios
    stddevs = filled(train_ratios).std(axis=0, ddof=1)
    return np.divide(
        filled(ratios, train_ratios),
        stddevs,
        out=np.zeros(ratios.shape),
        where=stddevs > 1e-9,
    )


def principal_axes(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute PCA variances and axes by SVD, orienting each axis so its largest-magnitude entry is positive."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes])
    return singular_values**2 / (len(features) - 1), axes.T * signs


def distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    matrix = np.array(
        [np.sqrt(np.square(points - point).sum(axis=1)) for point in points]
    )
    np.fill_diagonal(matrix, np.inf)
    return matrix


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.01
) -> np.ndarray:
    """Fit logistic regression to convergence with damped Newton steps and return the intercept and weights."""
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(labels)), features - means])
    penalties = np.r_[0, np.full(len(means), l2_penalty)]
    weights = np.zeros(len(penalties))
    for _ in range(80):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (probabilities - labels) @ design / len(labels) + penalties * weights
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-10
    return np.r_[weights[0] - means @ weights[1:], weights[1:]]


def auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked bankrupt/surviving pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    if not (len(negatives) and len(positives)):
        return None
    n_lower, n_lower_or_equal = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return float((n_lower + n_lower_or_equal).mean() / 2 / len(negatives))
