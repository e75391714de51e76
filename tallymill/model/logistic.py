"""Weighted logistic regression with an L2 (ridge) penalty, solved by preconditioned Newton-CG.

The objective is the weighted sum of log losses plus half the sum of squared coefficients,
excluding the intercept. Training cost is dominated by the number of passes over the data. One-hot
columns are collinear, so gradient methods need hundreds of passes; Newton's method needs about
eight steps.

Each step is solved by conjugate gradients, so the full Hessian is never formed and memory is linear
in the number of slots. The preconditioner uses a dense Hessian block for the slots with the largest
diagonal entries and the diagonal elsewhere. Only multiplying by the remaining entries requires an
extra pass.

Serialising individual values to Python costs more than the aggregation itself, so rows are packed
once into small chunks of binary records that every pass reads directly. Rows with identical levels
are stored contiguously, so a pass updates the per-level sums once per group.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tallymill.model.features import FeatureSpace
from tallymill.sources.scratch import materialize

logger = logging.getLogger(__name__)

SOLVER = "newton-cg"
MAX_ITERATIONS = 1000
# Dimension of the preconditioner's dense block. Each task holds one copy of the block.
BLOCK_SLOTS = 512
# Convergence threshold for the gradient norm. The penalty adds unit curvature to the objective, so
# this also roughly bounds the distance from the coefficients to the optimum.
GRADIENT_TOLERANCE = 1e-3
# Bound on floating-point summation error in the objective and gradient, relative to the objective.
_NUMERICAL_TOLERANCE = 1e-13
# CG stops at this residual norm relative to the gradient norm, or at the iteration limit.
_CG_RESIDUAL_TOLERANCE = 0.01
_MAX_CG_ITERATIONS = 100
# Sizes of a stored chunk of records and of a chunk aggregated at once, respectively.
_RECORD_CHUNK_BYTES = 2 << 10
_CHUNK_BYTES = 1 << 20
# Size of the buffer in which each task sorts rows by their levels.
_SORTED_BYTES = 32 << 20


@dataclass(frozen=True)
class FitReport:
    """Solver outcome: whether the fit converged or reached the iteration limit."""

    solver: str
    iterations: int
    converged: bool


class _RowBatch(NamedTuple):
    """Features, losses and loss derivatives for a batch of samples.

    ``numbers`` has one column per sample and a final row of ones for the intercept;
    ``number_slots`` gives the slot of each of its rows. ``slope`` and ``curvature`` are the first
    and second derivatives of each sample's ``loss`` with respect to the margin. ``slots`` has one
    row per categorical field and one column per contiguous group of samples with identical levels.
    ``bounds`` holds each group's start offset, followed by the last group's end offset.
    """

    numbers: np.ndarray
    number_slots: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray
    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    design_df: DataFrame, space: FeatureSpace, max_iterations: int = MAX_ITERATIONS
) -> tuple[np.ndarray, FitReport]:
    """Fit the model and return its coefficients (in slot order, intercept last) and a report.

    ``design_df`` must have the columns ``label`` (0 or 1) and ``weight``, plus those added by
    ``space.encode``. It is scanned once.
    """
    packed_df = materialize(_pack_record_chunks(design_df, space))
    best_coefs = np.zeros(space.size + 1)
    best_objective = math.inf
    step = np.zeros_like(best_coefs)
    slot_priority = np.append(np.zeros(space.size), 1.0)
    for iteration in range(1, max_iterations + 1):
        expansion = _TaylorExpansion(packed_df, space, best_coefs + step, slot_priority)
        if expansion.objective > best_objective * (1 + _NUMERICAL_TOLERANCE):
            step /= 2
            continue
        best_coefs = best_coefs + step
        best_objective = expansion.objective
        slot_priority = expansion.diagonal
        step = expansion.newton_step()
        if np.linalg.norm(expansion.gradient) <= max(
            GRADIENT_TOLERANCE, _NUMERICAL_TOLERANCE * expansion.objective
        ):
            logger.info("%s converged after %d iterations", SOLVER, iteration)
            return best_coefs + step, FitReport(SOLVER, iteration, converged=True)
    logger.warning("%s stopped unconverged at %d iterations", SOLVER, max_iterations)
    return best_coefs, FitReport(SOLVER, max_iterations, converged=False)


class _TaylorExpansion:
    """The objective value, gradient and preconditioner at ``coefs``, computed in one pass."""

    def __init__(
        self,
        packed_df: DataFrame,
        space: FeatureSpace,
        coefs: np.ndarray,
        slot_priority: np.ndarray,
    ) -> None:
        self._runs = packed_df
        self._space = space
        self._point = coefs
        self._busy = np.sort(np.argsort(-slot_priority, kind="stable")[:BLOCK_SLOTS])
        num_coefs = len(coefs)
        block_size = len(self._busy)
        # Slots outside the block all map to one extra row and column, which are dropped later.
        slot_to_block = np.full(num_coefs, block_size)
        slot_to_block[self._busy] = np.arange(block_size)

        def accumulate(batch: _RowBatch, sums: np.ndarray) -> None:
            loss, gradient, diagonal, upper = np.split(
                sums, [1, 1 + num_coefs, 1 + 2 * num_coefs]
            )
            loss += batch.loss.sum()
            scaled = batch.numbers * batch.curvature
            numeric_indices = slot_to_block[batch.number_slots]
            numeric_hessian = scaled @ batch.numbers.T
            block = upper.reshape(block_size + 1, block_size + 1)
            gradient[batch.number_slots] += batch.numbers @ batch.slope
            diagonal[batch.number_slots] += numeric_hessian.diagonal()
            np.add.at(
                block,
                np.ix_(numeric_indices, numeric_indices),
                np.triu(numeric_hessian, 1),
            )
            slope = np.add.reduceat(batch.slope, batch.bounds[:-1])
            group_sums = np.add.reduceat(scaled, batch.bounds[:-1], axis=1)
            level_indices = slot_to_block[batch.slots]
            curvature = group_sums[-1]
            for i, slots in enumerate(batch.slots):
                np.add.at(gradient, slots, slope)
                np.add.at(diagonal, slots, curvature)
                for numeric_index, values in zip(
                    numeric_indices, group_sums, strict=True
                ):
                    block[numeric_index] += np.bincount(
                        level_indices[i], values, block_size + 1
                    )
                row_offsets = level_indices[i] * (block_size + 1)
                for column_indices in level_indices[i + 1 :]:
                    np.add.at(upper, row_offsets + column_indices, curvature)

        sums = self._sum_over_rows(
            accumulate, 1 + 2 * num_coefs + (block_size + 1) ** 2
        )
        (loss,), gradient, diagonal, upper = np.split(
            sums, [1, 1 + num_coefs, 1 + 2 * num_coefs]
        )
        penalty_mask = np.append(np.ones(space.size), 0.0)
        self.objective = loss + 0.5 * penalty_mask @ coefs**2
        self.gradient = gradient + penalty_mask * coefs
        self.diagonal = diagonal + penalty_mask
        upper = upper.reshape(block_size + 1, block_size + 1)[:block_size, :block_size]
        self._block = upper + upper.T + np.diag(self.diagonal[self._busy])
        self._is_outside = slot_to_block == block_size

    def newton_step(self) -> np.ndarray:
        """Solve for the step that minimises the quadratic expansion, using conjugate gradients."""
        step = np.zeros_like(self.gradient)
        residual = -self.gradient
        direction, rho = np.zeros_like(step), 1.0
        for _ in range(_MAX_CG_ITERATIONS):
            if np.linalg.norm(residual) <= _CG_RESIDUAL_TOLERANCE * np.linalg.norm(
                self.gradient
            ):
                break
            precond_residual = residual / self.diagonal
            precond_residual[self._busy] = np.linalg.solve(
                self._block, residual[self._busy]
            )
            direction = (
                precond_residual + (residual @ precond_residual) / rho * direction
            )
            rho = residual @ precond_residual
            product = self._times_hessian(direction)
            step_size = rho / (direction @ product)
            step = step + step_size * direction
            residual = residual - step_size * product
        return step

    def _times_hessian(self, vector: np.ndarray) -> np.ndarray:
        is_off_block = self._is_outside
        off_block_vector = vector * is_off_block

        def accumulate_off_block(batch: _RowBatch, sums: np.ndarray) -> None:
            numeric_features = zip(batch.number_slots, batch.numbers, strict=True)
            entries = [
                (np.full(len(values), slot), values)
                for slot, values in numeric_features
            ]
            entries += [
                (slots.repeat(np.diff(batch.bounds)), 1.0) for slots in batch.slots
            ]
            full_dot = sum(vector[slots] * values for slots, values in entries)
            off_block_dot = sum(
                off_block_vector[slots] * values for slots, values in entries
            )
            for slots, values in entries:
                cross_terms = np.where(
                    is_off_block[slots],
                    full_dot - vector[slots] * values,
                    off_block_dot,
                )
                np.add.at(sums, slots, batch.curvature * values * cross_terms)

        product = self.diagonal * vector
        product[self._busy] = self._block @ vector[self._busy]
        if is_off_block.any():
            product += self._sum_over_rows(accumulate_off_block, len(vector))
        return product

    def _sum_over_rows(
        self, accumulate: Callable[[_RowBatch, np.ndarray], None], buffer_size: int
    ) -> np.ndarray:
        """Run ``accumulate`` over each partition, then add the non-zero partial sums in Spark."""
        coefs = self._point
        dimensions = _get_feature_dimensions(self._space)

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Build the dtype in the task: ``np.add.at`` is many times slower on a pickled dtype.
            sums = np.zeros(buffer_size)
            record_dtype = _build_record_dtype(*dimensions)
            for batch in batches:
                records = np.frombuffer(
                    b"".join(batch["run"].to_pylist()), record_dtype
                )
                for chunk in np.array_split(
                    records, records.nbytes // _CHUNK_BYTES + 1
                ):
                    accumulate(_evaluate_batch(coefs, chunk), sums)
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "part": sums[nonzero_indices]}
            )

        partial_sums = self._runs.mapInArrow(sum_batches, "cell bigint, part double")
        indices, totals = partial_sums.groupBy("cell").sum("part").toArrow().columns
        return np.bincount(indices.to_numpy(), totals.to_numpy(), buffer_size)


def _get_feature_dimensions(space: FeatureSpace) -> tuple[int, int, int]:
    return len(space.z_columns), len(space.slot_columns), space.size


def _build_record_dtype(numeric: int, categorical: int, size: int) -> np.dtype:
    features = [
        ("numbers", "f8", (numeric,)),
        ("slots", np.min_scalar_type(size), (categorical,)),
    ]
    return np.dtype([("label", "u1"), ("weight", "f8"), *features])


def _pack_record_chunks(design_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Pack all rows into binary records, with one chunk of records per ``run`` value."""
    record_dtype = _build_record_dtype(*_get_feature_dimensions(space))
    slots_offset = 2 + len(space.z_columns)
    chunk_bytes = (
        max(_RECORD_CHUNK_BYTES // record_dtype.itemsize, 1) * record_dtype.itemsize
    )
    sort_buffer_bytes = _SORTED_BYTES

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_matrices(batches, sort_buffer_bytes):
            records = np.empty(len(values), record_dtype)
            records["label"], records["weight"] = values[:, 0], values[:, 1]
            records["numbers"], records["slots"] = (
                values[:, 2:slots_offset],
                values[:, slots_offset:],
            )
            packed = records.take(
                np.lexsort([records["label"], *records["slots"].T])
            ).tobytes()
            chunks = [
                packed[i : i + chunk_bytes] for i in range(0, len(packed), chunk_bytes)
            ]
            yield pa.record_batch({"run": pa.array(chunks, pa.binary())})

    # A single array column transfers to Python much faster than separate columns.
    values = array("label", "weight", *space.z_columns, *space.slot_columns)
    return design_df.select(values.cast("array<double>")).mapInArrow(
        pack_batches, "run binary"
    )


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[np.ndarray]:
    """Yield matrices of about ``target_bytes`` each from a column of equal-length arrays."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch.column(0).flatten().to_numpy().reshape(len(batch), -1))
        if sum(matrix.nbytes for matrix in buffer) >= target_bytes:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _evaluate_batch(coefs: np.ndarray, records: np.ndarray) -> _RowBatch:
    label = records["label"].astype(float)
    weight = records["weight"].copy()
    num_numeric = records["numbers"].shape[1]
    numeric_features = np.ones((num_numeric + 1, len(records)))
    numeric_features[:-1] = records["numbers"].T
    numeric_slots = np.append(np.arange(num_numeric), len(coefs) - 1)
    levels = records["slots"].T.copy()
    bounds = np.flatnonzero(
        np.r_[True, (levels[:, 1:] != levels[:, :-1]).any(axis=0), True]
    )
    slots = levels.take(bounds[:-1], axis=1).astype(np.int64)
    margin = coefs[numeric_slots] @ numeric_features + coefs[slots].sum(axis=0).repeat(
        np.diff(bounds)
    )
    softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
    return _RowBatch(
        numeric_features,
        numeric_slots,
        slots,
        bounds,
        loss=weight * (softplus - label * margin),
        slope=weight * (np.exp(margin - softplus) - label),
        curvature=weight * np.exp(margin - 2 * softplus),
    )
