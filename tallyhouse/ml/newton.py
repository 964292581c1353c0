"""Newton's method for L2-regularized logistic regression on few features and very many rows.

Scanning the data dominates the cost, so the aim is to minimize passes. With 17 features the Hessian is tiny, and
Newton's method needs about six passes where Spark ML's L-BFGS needs about sixty. Fits for different
cutoffs share each pass, so a backtest reads the data no more often than a single fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 1000
# The penalty makes the objective strongly convex, so half the squared gradient norm bounds the optimality
# gap. The search has converged when that bound is at most this fraction of the objective.
TOLERANCE = 1e-8
_SUMMATION_TOLERANCE = 1e-12


class Problem(NamedTuple):
    """A fit on the rows up to and including `last_day`, with per-feature preprocessing and class weights."""

    last_day: int
    fillers: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    class_weights: np.ndarray


@dataclass
class _SearchState:
    """The best coefficients so far and the step to try on the next pass. The intercept is the last element."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False

    def advance(self, sums: np.ndarray) -> None:
        candidate = self.point + self.step
        num_params = len(self.point)
        penalty_mask = np.append(np.ones(num_params - 1), 0.0)
        objective = sums[0] + penalty_mask @ candidate**2 / 2
        if not objective <= self.objective * (1 + _SUMMATION_TOLERANCE):
            self.step = self.step / 2
            return
        gradient = sums[1 : num_params + 1] + penalty_mask * candidate
        hessian = sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            penalty_mask
        )
        self.point, self.objective, self.step = (
            candidate,
            objective,
            -np.linalg.solve(hessian, gradient),
        )
        self.converged = gradient @ gradient / 2 <= TOLERANCE * objective


def minimize(df: DataFrame, problems: Sequence[Problem]) -> list[np.ndarray]:
    """Return the coefficients and intercept that minimize each problem's weighted log loss plus the L2 penalty.

    `df` must have double columns in this order: a day number, a label of 0 or 1, and then the features.
    """
    num_params = len(df.columns) - 1
    states = [
        _SearchState(np.zeros(num_params), np.zeros(num_params)) for _ in problems
    ]
    for _ in range(MAX_PASSES):
        active = [
            (problem, state)
            for problem, state in zip(problems, states)
            if not state.converged
        ]
        if not active:
            return [state.point for state in states]
        candidates = [(*problem, state.point + state.step) for problem, state in active]
        for (_, state), sums in zip(
            active, _aggregate_loss_and_derivatives(df, candidates, num_params)
        ):
            state.advance(sums)
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_PASSES} passes.")


def _aggregate_loss_and_derivatives(
    df: DataFrame, candidates: Sequence[tuple], num_params: int
) -> np.ndarray:
    """Compute one vector of loss, gradient and flattened Hessian per candidate, in a single pass."""
    shape = (len(candidates), 1 + num_params + num_params * num_params)

    # This closure references nothing in tallyhouse, so executors do not need the package installed.
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            values = values[np.argsort(values[:, 0], kind="stable")]
            for acc, (
                last_day,
                fill_values,
                means,
                scales,
                class_weights,
                coefficients,
            ) in zip(sums, candidates):
                train_rows = values[
                    : np.searchsorted(values[:, 0], last_day, side="right")
                ]
                labels = train_rows[:, 1]
                features = train_rows[:, 2:]
                design_matrix = np.ones((len(train_rows), num_params))
                design_matrix[:, :-1] = (
                    np.where(np.isnan(features), fill_values, features) - means
                ) / scales
                weights = class_weights[labels.astype(int)]
                margins = design_matrix @ coefficients
                softplus = np.logaddexp(0.0, margins)
                positive_prob = np.exp(margins - softplus)
                negative_prob = np.exp(-softplus)
                acc[0] += weights @ (softplus - labels * margins)
                acc[1 : num_params + 1] += (
                    weights * (positive_prob - labels)
                ) @ design_matrix
                acc[num_params + 1 :] += (
                    (design_matrix.T * (weights * positive_prob * negative_prob))
                    @ design_matrix
                ).ravel()
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value double")
    totals = dict(partial_sums.groupBy("place").agg(F.sum("value")).collect())
    return np.array([totals[index] for index in range(len(totals))]).reshape(shape)
