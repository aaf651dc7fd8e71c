"""Interface and batch inference for neural networks over padded token ids, such as transformers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.cluster import broadcast_model_data
from labelmill.models.arrays import matrix_to_list_array, iter_padded_batches
from labelmill.models.tokenizers import Tokenizer
from labelmill.settings import INFERENCE_BATCH_SIZE, MAX_LENGTH

# Maps input ids and an attention mask, both (batch, seq_len), to (batch, num_classes) logits.
Network = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NeuralClassifier:
    """Runs padded batches through a network that is loaded once per task by ``load_network``.

    A class without an entry in ``class_names`` is labelled with its index.
    """

    tokenizer: Tokenizer
    load_network: Callable[[], Network]
    class_names: Sequence[str] = ()
    max_length: int = MAX_LENGTH
    batch_size: int = INFERENCE_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be positive, not {self.batch_size}")

    def logits(self, text: Column) -> Column:
        """Return one logit per class for each text."""
        load_network = self.load_network
        batch_size = self.batch_size
        pad_id = self.tokenizer.markers.pad

        @F.arrow_udf("array<double>")
        def run_network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = load_network()
            for id_lists in batches:
                padded_batches = iter_padded_batches(id_lists, batch_size, pad_id)
                results = [
                    (indices, network(ids, mask))
                    for indices, ids, mask in padded_batches
                ]
                row_indices, logits = map(np.concatenate, zip(*results))
                yield matrix_to_list_array(
                    logits[np.argsort(row_indices)].astype(np.float64)
                )

        return run_network(self.tokenizer.input_ids(text, self.max_length))


def make_onnx_loader(
    model_bytes: bytes, providers: Sequence[str] = ("CPUExecutionProvider",)
) -> Callable[[], Network]:
    """Return a loader for an ONNX model that maps ``input_ids`` and ``attention_mask`` to logits."""
    broadcast_model = broadcast_model_data(model_bytes, len(model_bytes))

    def load_network() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=list(providers)
        )
        return lambda ids, mask: session.run(
            None, {"input_ids": ids, "attention_mask": mask}
        )[0]

    return load_network
