"""Brute-force reference implementations of the model and its metrics, sharing no code with the library's."""

import numpy as np

from tests.support import query
from tidefit.passengers import sql

FEATURES = "pclass age sibsp parch fare family_size alone sex_index embarked_index title_index".split()


def load_examples(folder, examples=None):
    """Load the training examples as a pandas DataFrame, with their split (``role``) and cross-validation fold."""
    statement = f"""
    SELECT passenger_id, survived, embarked, {sql.FEATURES}, {sql.bucket("fold")} % 3 AS fold,
           CASE WHEN {sql.bucket("outer")} >= 8000 THEN 'test' WHEN {sql.bucket("inner")} < 8000 THEN 'fit'
                ELSE 'validation' END AS role
    FROM {examples or sql.examples()}"""
    return query(folder, statement).df()


def load_encoded_features(folder):
    """Load the labelled and unlabelled passengers, encoded with the fitted preprocessing steps."""
    labelled_sql = f"SELECT * FROM {sql.encoded('passengers', 'passengers')} WHERE survived IN (0, 1)"
    unlabelled_sql = (
        f"SELECT *, 0 AS survived FROM {sql.encoded('new_passengers', 'passengers')}"
    )
    return query(folder, labelled_sql).df(), query(folder, unlabelled_sql).df()


def get_coefficients(row):
    return np.array([row["intercept"], *(row[f"w_{name}"] for name in FEATURES)])


class LogisticRegressionProblem:
    """Elastic-net logistic regression on a pandas DataFrame."""

    def __init__(
        self, df, strength=0.01, l1_share=0.25, features=FEATURES, label="survived"
    ):
        self.x = df[features].to_numpy(float)
        self.y = df[label].to_numpy(float)
        self.l1 = strength * l1_share
        self.l2 = strength * (1 - l1_share)

    def margins(self, coefficients):
        return coefficients[0] + (self.x * coefficients[1:]).sum(axis=1)

    def probabilities(self, coefficients):
        return 1 / (1 + np.exp(-self.margins(coefficients)))

    def log_loss(self, coefficients):
        margins = self.margins(coefficients)
        return np.mean(np.logaddexp(0, margins) - self.y * margins)

    def objective(self, coefficients):
        scaled = coefficients[1:] * self.x.std(axis=0, ddof=1)
        return (
            self.log_loss(coefficients)
            + self.l1 * np.abs(scaled).sum()
            + self.l2 * (scaled**2).sum() / 2
        )

    def intercept_only(self):
        return np.array(
            [np.log(self.y.mean() / (1 - self.y.mean())), *np.zeros(self.x.shape[1])]
        )

    def minimiser(self):
        """Return the optimal coefficients by running accelerated proximal gradient descent to convergence."""
        non_constant = np.ptp(self.x, axis=0) > 0
        mean = self.x.mean(axis=0)
        scale = np.where(non_constant, self.x.std(axis=0, ddof=1), np.inf)
        design = np.column_stack([np.ones(len(self.y)), (self.x - mean) / scale])
        penalty_mask = np.arange(design.shape[1]) > 0
        step_size = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(self.y)) + self.l2)
        coefficients = lookahead = np.zeros(design.shape[1])
        for _ in range(50_000):
            gradient = (
                design.T
                @ (1 / (1 + np.exp(-design @ lookahead)) - self.y)
                / len(self.y)
            )
            updated = lookahead - step_size * (
                gradient + self.l2 * penalty_mask * lookahead
            )
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self.l1 * penalty_mask, 0
            )
            converged = np.abs(updated - lookahead).max() < 1e-10
            coefficients, lookahead = updated, updated + 0.85 * (updated - coefficients)
            if converged:
                break
        weights = coefficients[1:] / scale
        return np.array([coefficients[0] - weights @ mean, *weights])


def weighted_metric(labels, predictions, f1=True):
    """Return the weighted F1 score, or the weighted precision if ``f1`` is False."""
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for k in (0, 1):
        support = (labels == k).sum()
        n_predicted = (predictions == k).sum()
        true_positives = ((labels == k) & (predictions == k)).sum()
        if true_positives:
            total += support * (
                2 * true_positives / (support + n_predicted)
                if f1
                else true_positives / n_predicted
            )
    return total / len(labels)


def pairwise_concordance(labels, scores):
    """Return a matrix over positive-negative pairs: 1 if the positive scores higher, 0.5 if tied, otherwise 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1
    ) / 2
