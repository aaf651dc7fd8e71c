"""Per-epoch checkpointing with dev metrics, and best-model selection for a training run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, Self

from pyspark.sql import SparkSession

from labelmill.cluster import create_local_dataframe
from labelmill.models.classifier import Backbone
from labelmill.models.heads import Head
from labelmill.operators.evaluation import EvaluationResult, argmin_loss
from labelmill.settings import TrainingSettings
from labelmill.sources import model_store
from labelmill.sources.stored_tables import SnapshotTable
from labelmill.training.adapter import AdapterTrainer

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "epoch int, num_labels int, train_rows bigint, trainable_parameters bigint, dev_rows bigint, "
    "train_loss double, eval_loss double, accuracy double, f1_weighted double, is_best boolean"
)


@dataclass(frozen=True)
class RunFolders:
    """Output paths for a run's models, epoch history and report of dev labels not in train."""

    checkpoints: str
    best_model: str
    history: str
    unknown_dev_labels: str

    @classmethod
    def under(cls, folder: str, suffix: str = "") -> Self:
        """Build the default layout. Use ``suffix`` to separate runs that share a folder."""
        return cls(*(f"{folder}/{field.name}{suffix}" for field in fields(cls)))

    def checkpoint(self, epoch: int) -> str:
        """Return the checkpoint path for an epoch."""
        return f"{self.checkpoints}/epoch-{epoch}"


@dataclass(frozen=True)
class Checkpoint:
    """The weights, training loss and dev metrics of one epoch. Epochs are numbered from 1."""

    epoch: int
    weights: Head
    train_loss: float
    evaluation: EvaluationResult


class CheckpointManager:
    """Saves a checkpoint and updates the run's history table as soon as each epoch completes.

    ``split_digests`` identify the input data. A run can only resume from checkpoints with the same
    digests, tokenizer, encoder and settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: RunFolders,
        backbone: Backbone,
        settings: TrainingSettings,
        class_sizes: Mapping[str, int],
        split_digests: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._folders = paths
        self._epochs = settings.epochs
        self._backbone = backbone
        self._class_sizes = class_sizes
        self._run_id = uuid.uuid4().hex
        self._setup = {
            "settings": asdict(settings),
            "max_length": backbone.max_length,
            "tokenizer": model_store.component_checksum(backbone.tokenizer),
            "encoder": model_store.component_checksum(backbone.featurizer),
            **split_digests,
        }
        self.checkpoints: list[Checkpoint] = []
        self.history = SnapshotTable(spark, paths.history)

    @property
    def best(self) -> Checkpoint:
        """The checkpoint with the lowest dev loss. Ties go to the earliest epoch."""
        return self.checkpoints[
            argmin_loss([ckpt.evaluation for ckpt in self.checkpoints])
        ]

    def records(self) -> list[dict[str, Any]]:
        """Return one history record per completed epoch."""
        return [
            {
                "epoch": checkpoint.epoch,
                "num_labels": len(self._class_sizes),
                "train_rows": sum(self._class_sizes.values()),
                "trainable_parameters": checkpoint.weights.trainable_parameters,
                "train_loss": checkpoint.train_loss,
                "is_best": checkpoint is self.best,
                **checkpoint.evaluation.to_record(),
            }
            for checkpoint in self.checkpoints
        ]

    def restore(self) -> None:
        """Load checkpoints, stopping at the first missing, incomplete or from another run."""
        for epoch in self.pending_epochs():
            try:
                head, metadata = model_store.load_weights(
                    self._spark, self._folders.checkpoint(epoch)
                )
            except (FileNotFoundError, model_store.IncompleteModelError):
                break
            if epoch > 1 and metadata.get("run_id") != self._run_id:
                break
            saved_config = metadata.get("setup", {})
            if changed_keys := [
                key
                for key, value in self._setup.items()
                if saved_config.get(key) != value
            ]:
                folder = self._folders.checkpoints
                raise ValueError(
                    f"{folder} has other data or settings: {', '.join(changed_keys)}"
                )
            self._run_id, evaluation = metadata["run_id"], EvaluationResult(
                **metadata["dev"]
            )
            self.checkpoints.append(
                Checkpoint(epoch, head, metadata["train_loss"], evaluation)
            )
        if self.checkpoints:
            self._publish_history()
        logger.info(
            "Found %d epochs in %s", len(self.checkpoints), self._folders.checkpoints
        )

    def pending_epochs(self, stop_after: int | None = None) -> range:
        """Return the remaining epochs, optionally ending at epoch ``stop_after``."""
        return range(
            len(self.checkpoints) + 1, min(self._epochs, stop_after or self._epochs) + 1
        )

    def fit(
        self,
        trainer: AdapterTrainer,
        evaluate: Callable[[Head], EvaluationResult],
        epochs: range,
    ) -> None:
        """Train, evaluate and save each of ``epochs``, resuming from the last checkpoint."""
        weights = (
            self.checkpoints[-1].weights if self.checkpoints else trainer.initial()
        )
        logger.info("Trainable parameters: %d", weights.trainable_parameters)
        for epoch in epochs:
            weights, train_loss = trainer.run_epoch(weights, epoch)
            checkpoint = Checkpoint(epoch, weights, train_loss, evaluate(weights))
            self._save(checkpoint, self._folders.checkpoint(epoch), with_encoder=False)
            self.checkpoints.append(checkpoint)
            self._publish_history()
            logger.info(
                "Epoch %d: train loss %.4f, %s",
                epoch,
                train_loss,
                checkpoint.evaluation,
            )

    def finish(self, with_encoder: bool) -> None:
        """Save the best checkpoint as the best model if all epochs have completed."""
        best = self.best
        if best.evaluation.eval_loss is None:
            logger.warning(
                "No dev row has a label of train, so the first epoch counts as best"
            )
        if not self.pending_epochs():
            self._save(best, self._folders.best_model, with_encoder)
            logger.info(
                "Saved epoch %d as the best in %s", best.epoch, self._folders.best_model
            )

    def _publish_history(self) -> None:
        self.history.publish(
            create_local_dataframe(
                self._spark, self.records(), HISTORY_SCHEMA
            ).coalesce(1)
        )

    def _save(self, checkpoint: Checkpoint, folder: str, with_encoder: bool) -> None:
        model_store.save_weights(
            self._spark,
            checkpoint.weights,
            folder,
            tokenizer=self._backbone.tokenizer,
            max_length=self._backbone.max_length,
            featurizer=self._backbone.featurizer if with_encoder else None,
            notes={
                "epoch": checkpoint.epoch,
                "train_loss": checkpoint.train_loss,
                "dev": asdict(checkpoint.evaluation),
                "run_id": self._run_id,
                "setup": self._setup,
            },
        )
