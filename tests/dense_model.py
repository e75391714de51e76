"""Reference implementation of the income model using a dense in-memory design matrix."""

import numpy as np
import pandas as pd

from tallymill.plans.census.schema import (
    CATEGORICAL_FIELDS,
    LABEL,
    NUMERIC_FIELDS,
    RULES,
)


class DenseModel:
    def __init__(self, clean: pd.DataFrame):
        self.clean = clean
        design = self._design(clean)
        labels = clean[LABEL].to_numpy()
        x = design.to_numpy()
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        ridge = np.diag((design.columns != "intercept").astype(float))
        beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            gradient = x.T @ (weights * (p - labels)) + ridge @ beta
            beta -= np.linalg.solve(
                (x.T * (weights * p * (1 - p))) @ x + ridge, gradient
            )
        assert np.abs(gradient).max() < 1e-8
        self.coefficients = pd.Series(beta, design.columns)

    def probabilities(self, df: pd.DataFrame) -> pd.Series:
        margins = self._design(df.fillna(RULES.fills)) @ self.coefficients
        return 1 / (1 + np.exp(-margins))

    def _design(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": 1.0}
        for name in NUMERIC_FIELDS:
            train_values = self.clean[name]
            centred = df[name].fillna(train_values.median()) - train_values.mean()
            columns[f"numeric__{name}"] = centred / (train_values.std(ddof=0) or 1)
        for name in CATEGORICAL_FIELDS:
            imputed = df[name].fillna(self.clean[name].mode().min())
            for level in self.clean[name].unique():
                columns[f"categorical__{name}_{level}"] = (imputed == level).astype(
                    float
                )
        return pd.DataFrame(columns)
