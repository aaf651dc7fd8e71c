"""One epoch of data-parallel mini-batch training.

Each shard of the train split runs AdamW from the same initial weights, and the results are
averaged, weighted by row count (iterative parameter mixing; McDonald et al., 2010). Each averaging
round is one Spark job with no synchronization between tasks, so a failed task is simply retried.
An epoch's result depends only on its initial weights, the epoch number and the seed, so an
interrupted run can be resumed with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from labelmill.settings import TrainingSettings
from labelmill.training.blocks import ExampleBlock, ExampleBlocks, flatten, unflatten

# Inverted dropout: zeroes a random fraction of an array and scales up the rest.
DropoutFn = Callable[[np.ndarray], np.ndarray]

# Maps (weights, mini-batch, dropout function) to (mean loss, gradients).
GradientFn = Callable[
    [Sequence[np.ndarray], ExampleBlock, DropoutFn], tuple[float, Sequence[np.ndarray]]
]

# Standard AdamW hyperparameters (Loshchilov and Hutter, 2019).
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8


def run_epoch(
    shards: ExampleBlocks,
    weights: Sequence[np.ndarray],
    gradient_fn: GradientFn,
    settings: TrainingSettings,
    epoch: int,
) -> tuple[Sequence[np.ndarray], float]:
    """Train for one epoch and return the updated weights and the mean training loss."""
    shapes = [(), (), *[param.shape for param in weights]]
    epoch_rows = 0.0
    epoch_loss = 0.0
    for round_index in range(settings.averagings_per_epoch):
        train_shard = partial(
            _run_adamw_pass, weights, gradient_fn, settings, epoch, round_index
        )
        row_count, loss_sum, *weighted_sums = shards.total(train_shard, shapes)
        if not np.isfinite(flatten(weighted_sums)).all():
            raise FloatingPointError(
                f"Training diverged in epoch {epoch}; lower the learning rate"
            )
        weights = (
            [total / row_count for total in weighted_sums] if row_count else weights
        )
        epoch_rows = epoch_rows + row_count
        epoch_loss = epoch_loss + loss_sum
    return weights, float(epoch_loss / epoch_rows)


def _run_adamw_pass(
    start: Sequence[np.ndarray],
    gradient_fn: GradientFn,
    settings: TrainingSettings,
    epoch: int,
    round_index: int,
    shard: ExampleBlock,
) -> list[np.ndarray | float]:
    """Run AdamW on the rows of a shard that are assigned to one averaging round.

    Return the row count, the summed loss and the updated weights multiplied by the row count.
    Rows are reshuffled across rounds every epoch. Weight decay applies to matrices, not biases.
    """
    order = np.random.default_rng([settings.seed, epoch, shard.number]).permutation(
        len(shard)
    )
    rows = shard.rows.take(order[round_index :: settings.averagings_per_epoch])
    rng = np.random.default_rng([settings.seed, epoch, shard.number, round_index + 1])
    keep_prob = 1 - settings.adapter_dropout

    def dropout(values: np.ndarray) -> np.ndarray:
        return values * (rng.random(values.shape, np.float32) < keep_prob) / keep_prob

    flat_weights, loss_sum = flatten(start), 0.0
    weights = unflatten(flat_weights, [param.shape for param in start])
    decay = settings.weight_decay * flatten(
        [np.full(param.size, param.ndim > 1) for param in start]
    )
    exp_avg = np.zeros_like(flat_weights)
    exp_avg_sq = np.zeros_like(flat_weights)
    for step, offset in enumerate(range(0, len(rows), settings.batch_size), 1):
        batch = ExampleBlock(shard.number, rows.slice(offset, settings.batch_size))
        loss, param_grads = gradient_fn(weights, batch, dropout)
        gradient = flatten(param_grads)
        loss_sum = loss_sum + len(batch) * loss
        exp_avg += (1 - _BETA1) * (gradient - exp_avg)
        exp_avg_sq += (1 - _BETA2) * (gradient**2 - exp_avg_sq)
        update = (
            exp_avg
            / (1 - _BETA1**step)
            / (np.sqrt(exp_avg_sq / (1 - _BETA2**step)) + _EPSILON)
        )
        epochs_done = (
            epoch
            - 1
            + (round_index + offset / len(rows)) / settings.averagings_per_epoch
        )
        flat_weights -= (
            settings.learning_rate
            * (1 - epochs_done / settings.epochs)
            * (update + decay * flat_weights)
        )
    return [len(rows), loss_sum, *[len(rows) * param for param in weights]]
