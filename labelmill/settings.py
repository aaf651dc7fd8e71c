"""Defaults shared by all jobs, and training hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42
MAX_LENGTH = 512
INFERENCE_BATCH_SIZE = 16
WEIGHT_DECAY = 0.01
DEBUG_ROWS_PER_CLASS = 20
DEBUG_DEV_ROWS = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training an adapter and a head on top of the frozen encoder.

    ``learning_rate`` applies to standardized features and decays linearly to zero over the run.
    Regardless of dataset size, the train split is partitioned into shards of at most roughly
    ``rows_per_shard`` rows. Each shard trains on mini-batches of ``batch_size`` rows, and the
    shard weights are averaged ``averagings_per_epoch`` times per epoch.
    """

    epochs: int = 3
    batch_size: int = 8
    rows_per_shard: int = 1500
    averagings_per_epoch: int = 2
    learning_rate: float = 0.01
    weight_decay: float = WEIGHT_DECAY
    adapter_rank: int = 16
    adapter_alpha: int = 32
    adapter_dropout: float = 0.1
    seed: int = SEED

    def __post_init__(self) -> None:
        size_fields = ("epochs", "batch_size", "rows_per_shard", "averagings_per_epoch")
        for name in (*size_fields, "learning_rate", "adapter_rank"):
            if (value := getattr(self, name)) <= 0:
                raise ValueError(f"{name} must be positive, not {value}")
        for name in ("weight_decay", "seed"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if not 0 <= self.adapter_dropout < 1:
            raise ValueError(
                f"adapter_dropout must be in [0, 1), not {self.adapter_dropout}"
            )


@dataclass(frozen=True)
class HashedSettings:
    """Hyperparameters for training a classifier on hashed token counts.

    ``penalty`` is an L2 penalty on the weights of standardized features. Training converges when
    the objective changes by less than ``tolerance``; reaching ``max_passes`` is an error.
    """

    buckets: int = 2**13
    penalty: float = 0.1
    tolerance: float = 1e-4
    max_passes: int = 1000
    max_length: int = MAX_LENGTH


FULL_PROFILE = TrainingSettings()
DEBUG_PROFILE = TrainingSettings(epochs=1, batch_size=2)
