"""Fit linear heads on dense features by minimizing L2-regularized cross-entropy.

The objective is the mean loss plus ``weight_decay / 2`` times the sum of squared weights; biases
are not regularized. Every step costs a full pass over the examples, so the optimizer is chosen to
converge in few passes: about ten, versus a hundred or more for MLlib's logistic regression on this
objective. Heads with different penalties or training subsets share each pass.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from labelmill.models.heads import Head
from labelmill.operators.labels import with_label_index
from labelmill.settings import WEIGHT_DECAY
from labelmill.training.blocks import ExampleBlock, ExampleBlocks
from labelmill.training.descent import LbfgsOptimizer

logger = logging.getLogger(__name__)

TOLERANCE = 1e-6
MAX_PASSES = 300


@dataclass(frozen=True)
class HeadSpec:
    """A head's weight decay and the ``group`` values to train it on (None for all examples)."""

    weight_decay: float = WEIGHT_DECAY
    groups: Collection[int] | None = None


@dataclass(frozen=True)
class FittedHead:
    """A fitted head with its objective value and per-class example counts."""

    head: Head
    objective: float
    class_sizes: tuple[int, ...]


def fit_classifier(
    examples_df: DataFrame,
    class_names: Sequence[str],
    dimension: int,
    weight_decay: float = WEIGHT_DECAY,
) -> FittedHead:
    """Fit a head on rows of ``features`` and ``label``. All labels must be in ``class_names``."""
    return fit_heads(examples_df, class_names, dimension, [HeadSpec(weight_decay)])[0]


def fit_heads(
    examples_df: DataFrame,
    class_names: Sequence[str],
    dimension: int,
    specs: Sequence[HeadSpec],
    tolerance: float = TOLERANCE,
) -> list[FittedHead]:
    """Fit one head per spec, each until its objective converges within a relative ``tolerance``.

    Each head includes only the ``class_names`` that occur in its own training examples.
    """
    with _build_example_blocks(examples_df, class_names, specs) as blocks:
        covariance, counts = _compute_example_stats(
            blocks, len(class_names), dimension, specs
        )
        fits = [
            _FitState(spec, sizes, covariance) for spec, sizes in zip(specs, counts)
        ]
        while unconverged := [
            fit for fit in fits if not fit.descent.has_converged(tolerance)
        ]:
            _step_optimizers(blocks, unconverged)
    results = [fit.result(class_names) for fit in fits]
    param_counts = [result.head.trainable_parameters for result in results]
    num_passes = max(fit.passes for fit in fits)
    logger.info(
        "Fitted heads of %s trainable parameters in %d passes", param_counts, num_passes
    )
    return results


def improve_head(
    examples_df: DataFrame, head: Head, num_steps: int
) -> list[FittedHead]:
    """Fine-tune ``head`` on unregularized cross-entropy for ``num_steps`` optimizer steps.

    Return the initial head followed by the head after each step. The head's adapter is frozen and
    must already have been applied to ``features``. Every step lowers the loss unless the head is
    already optimal.
    """
    spec = HeadSpec(weight_decay=0.0)
    with _build_example_blocks(examples_df, head.class_names, [spec]) as blocks:
        covariance, (sizes,) = _compute_example_stats(
            blocks, len(head.class_names), head.dimension, [spec]
        )
        fit = _FitState(
            spec, sizes, covariance, np.column_stack([head.weight, head.bias])
        )
        history = []
        for step in range(num_steps + 1):
            while fit.descent.steps < step and not fit.descent.has_converged(
                TOLERANCE**2
            ):
                _step_optimizers(blocks, [fit])
            result = fit.result(head.class_names)
            history.append(
                replace(result, head=replace(result.head, adapter=head.adapter))
            )
    return history


class _FitState:
    """Optimization state for one head. Each parameter row holds a class's weights and bias."""

    def __init__(
        self,
        spec: HeadSpec,
        class_sizes: np.ndarray,
        covariance: np.ndarray,
        start: np.ndarray | None = None,
    ) -> None:
        self.groups = spec.groups
        self.row_count = class_sizes.sum()
        if self.row_count == 0:
            raise ValueError("There are no examples to fit a head on")
        self.has_class = (class_sizes > 0) | (start is not None)
        self.class_sizes = class_sizes[self.has_class]
        if start is None:
            start = np.zeros((len(self.class_sizes), len(covariance) + 1))
            start[:, -1] = np.log(self.class_sizes / self.row_count)
        self.descent = LbfgsOptimizer(start, spec.weight_decay, covariance)
        self.passes = 0

    def observe(
        self, loss: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
    ) -> None:
        """Convert the sums from one pass to means and update the optimizer."""
        self.passes, row_count = self.passes + 1, self.row_count
        if self.passes > MAX_PASSES:
            raise RuntimeError(
                f"No optimum after {MAX_PASSES} passes; raise the weight decay"
            )
        self.descent.observe(
            float(loss / row_count), gradient / row_count, curvature / row_count
        )

    def result(self, class_names: Sequence[str]) -> FittedHead:
        names = tuple(
            name for name, is_present in zip(class_names, self.has_class) if is_present
        )
        head = Head(names, self.descent.point[:, :-1], self.descent.point[:, -1])
        return FittedHead(
            head, self.descent.objective, tuple(map(int, self.class_sizes))
        )


def _build_example_blocks(
    examples_df: DataFrame, class_names: Sequence[str], specs: Sequence[HeadSpec]
) -> ExampleBlocks:
    columns = ["features", "label_index"]
    if any(spec.groups is not None for spec in specs):
        columns.append("group")
    return ExampleBlocks.in_place(
        with_label_index(examples_df, class_names).select(*columns)
    )


def _compute_example_stats(
    blocks: ExampleBlocks, num_classes: int, dimension: int, specs: Sequence[HeadSpec]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature covariance matrix and the per-class example counts for each spec."""
    groups_per_spec = [spec.groups for spec in specs]

    def compute_moments(block: ExampleBlock) -> list[np.ndarray]:
        features = block.features.astype(np.float64, copy=False)
        counts = [
            np.bincount(
                block.classes[_group_row_selector(block, groups)], minlength=num_classes
            )
            for groups in groups_per_spec
        ]
        return [len(features), features.sum(axis=0), features.T @ features, counts]

    shapes = [(), (dimension,), (dimension, dimension), (len(specs), num_classes)]
    row_count, sums, gram_matrix, counts = blocks.total(compute_moments, shapes)
    row_count = max(row_count, 1)
    return gram_matrix / row_count - np.outer(sums, sums) / row_count**2, counts


def _step_optimizers(blocks: ExampleBlocks, fits: Sequence[_FitState]) -> None:
    """Evaluate every fit's trial point in a single pass, then update each optimizer."""
    trials = [
        (fit.descent.trial, fit.groups, np.cumsum(fit.has_class) - 1) for fit in fits
    ]

    def evaluate_trials(block: ExampleBlock) -> list[np.ndarray]:
        return [
            term
            for trial in trials
            for term in _compute_block_loss_terms(block, *trial)
        ]

    shapes = [
        shape for params, *_ in trials for shape in ((), params.shape, params.shape)
    ]
    totals = blocks.total(evaluate_trials, shapes)
    for index, fit in enumerate(fits):
        fit.observe(*totals[3 * index : 3 * index + 3])


def _compute_block_loss_terms(
    block: ExampleBlock,
    params: np.ndarray,
    groups: Collection[int] | None,
    class_index_map: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's partial sums of the loss, gradient and curvature at ``params``."""
    selector = _group_row_selector(block, groups)
    features = block.features[selector]
    classes = class_index_map[block.classes[selector]]
    residuals, loss = _softmax_loss(
        features @ params[:, :-1].T + params[:, -1], classes
    )
    # ``residuals`` holds the class probabilities until the one-hot targets are subtracted below.
    variances = residuals * (1 - residuals)
    residuals[np.arange(len(classes)), classes] -= 1
    gradient, curvature = (
        np.column_stack([weights.T @ features, weights.sum(axis=0)])
        for weights in (residuals, variances)
    )
    return loss, gradient, curvature


def _softmax_loss(logits: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the per-row class probabilities and the cross-entropy summed over all rows."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(shifted)
    exp_sums = exp_logits.sum(axis=1, keepdims=True)
    loss = np.log(exp_sums).sum() - shifted[np.arange(len(classes)), classes].sum()
    return exp_logits / exp_sums, loss


def _group_row_selector(
    block: ExampleBlock, groups: Collection[int] | None
) -> np.ndarray | slice:
    return (
        slice(None)
        if groups is None
        else np.isin(block.rows["group"].to_numpy(), list(groups))
    )
