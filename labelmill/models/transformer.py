"""Forward pass of a project's pretrained transformer, with saved LoRA adapters, on a padded batch."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np

from labelmill.models.arrays import softmax

ATTENTION_HEADS = 4

_NORM_EPSILON = 1e-5
_LORA_TARGET_MODULES = ("query", "value")


@dataclass(frozen=True)
class Transformer:
    """A post-norm encoder with a two-layer classification head, as a weight and bias per block."""

    blocks: dict[str, tuple[np.ndarray, np.ndarray]]
    layers: list[str]
    heads: int = ATTENTION_HEADS

    @classmethod
    def from_rows(
        cls, weights: Sequence[Mapping[str, Any]], checkpoint: Mapping[str, Any]
    ) -> Self:
        """Build a model from pretrained weights and a classifier checkpoint, merging its adapters."""
        blocks = {
            row["block_name"]: (
                np.reshape(row["weight"], row["shape"]),
                np.array(row["bias"]),
            )
            for row in weights
        }
        layers = [
            f"layer{n}" for n in range(1, len(blocks)) if f"layer{n}.query" in blocks
        ]
        rank = checkpoint["adapter_rank"]
        hidden_size = len(checkpoint["dense_bias"])
        a = np.reshape(checkpoint["adapter_a"], (-1, rank, hidden_size))
        b = np.reshape(checkpoint["adapter_b"], (-1, hidden_size, rank))
        target_blocks = [
            f"{layer}.{name}" for layer in layers for name in _LORA_TARGET_MODULES
        ]
        for name, delta in zip(
            target_blocks, checkpoint["adapter_alpha"] / rank * b @ a, strict=True
        ):
            blocks[name] = blocks[name][0] + delta, blocks[name][1]
        for name in ("dense", "head"):
            weight = checkpoint[f"{name}_weight"]
            bias = checkpoint[f"{name}_bias"]
            blocks[name] = np.reshape(weight, (-1, hidden_size)), np.array(bias)
        return cls(blocks, layers)

    @property
    def max_length(self) -> int:
        """The maximum sequence length, given by the number of position embeddings."""
        return len(self.blocks["input.position"][0])

    def logits(self, embeddings: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Compute class logits from token embeddings of shape (batch, seq_len, hidden_size).

        The head reads only the first token, so the last layer skips all other positions.
        """
        position_embeddings = self.blocks["input.position"][0][: mask.shape[1]]
        hidden_states = self._norm("input.norm", embeddings + position_embeddings)
        for layer in self.layers:
            residual = (
                hidden_states[:, :1] if layer == self.layers[-1] else hidden_states
            )
            attn_output = self._linear(
                f"{layer}.mix", self._attend(layer, residual, hidden_states, mask)
            )
            residual = self._norm(f"{layer}.mix_norm", residual + attn_output)
            ffn_output = self._linear(
                f"{layer}.down", _gelu(self._linear(f"{layer}.up", residual))
            )
            hidden_states = self._norm(f"{layer}.down_norm", residual + ffn_output)
        return self._linear("head", np.tanh(self._linear("dense", hidden_states[:, 0])))

    def _attend(
        self,
        layer: str,
        query_states: np.ndarray,
        kv_states: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        def project_heads(name: str, vectors: np.ndarray) -> np.ndarray:
            projected = self._linear(f"{layer}.{name}", vectors)
            return projected.reshape(*vectors.shape[:2], self.heads, -1).swapaxes(1, 2)

        query = project_heads("query", query_states)
        key = project_heads("key", kv_states)
        value = project_heads("value", kv_states)
        scores = query / math.sqrt(query.shape[-1]) @ key.swapaxes(2, 3)
        scores += np.where(mask, 0, -np.inf)[:, None, None, :]
        return (softmax(scores) @ value).swapaxes(1, 2).reshape(query_states.shape)

    def _linear(self, name: str, vectors: np.ndarray) -> np.ndarray:
        weight, bias = self.blocks[name]
        return vectors @ weight.T + bias

    def _norm(self, name: str, vectors: np.ndarray) -> np.ndarray:
        weight, bias = self.blocks[name]
        std = np.sqrt(vectors.var(axis=-1, keepdims=True) + _NORM_EPSILON)
        return weight * (vectors - vectors.mean(axis=-1, keepdims=True)) / std + bias


def _gelu(values: np.ndarray) -> np.ndarray:
    """Apply the tanh approximation of GELU (Hendrycks and Gimpel, 2016)."""
    inner = math.sqrt(2 / math.pi) * values * (1 + 0.044715 * values * values)
    return values / 2 * (1 + np.tanh(inner))
