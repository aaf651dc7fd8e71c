"""Tests for neural network scoring on padded batches."""

from __future__ import annotations

import numpy as np

from labelmill.cluster import create_local_dataframe
from labelmill.models.neural import NeuralClassifier
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.scoring import score
from labelmill.queries.predictions import predict_with_transformer
from labelmill.sources.tables import Tables
from tests.brute_force import ProjectTables, class_name
from tests.comparing import assert_same_rows


def test_scoring_batches_by_length_and_preserves_row_order(spark):
    def describe_batch(ids, mask):
        assert not ids[mask == 0].any()
        return np.array([[length, *mask.shape] for length in mask.sum(axis=1)])

    texts_df = create_local_dataframe(
        spark, [("a " * num_words,) for num_words in (9, 0, 7, 1, 20)], "text string"
    )
    model = NeuralClassifier(
        WordHashTokenizer(), lambda: describe_batch, ["full"], 12, 2
    )
    assert score(texts_df.coalesce(1), model).select("logits", "label").collect() == [
        ([11, 2, 11], "full"),
        ([2, 2, 3], "2"),
        ([9, 2, 11], "2"),
        ([3, 2, 3], "full"),
        ([12, 1, 12], "full"),
    ]


def compute_reference_logits(
    blocks: dict, adapter: dict, embeddings: np.ndarray
) -> list[float]:
    """Compute logits for one unpadded text, one attention head at a time, with unmerged adapters."""
    rank = adapter["adapter_rank"]
    lora_a = np.reshape(adapter["adapter_a"], (2, 2, rank, 64))
    lora_b = adapter["adapter_b"]
    lora_b = np.reshape(lora_b, (2, 2, 64, rank)) * adapter["adapter_alpha"] / rank

    def apply_block(name: str, x: np.ndarray) -> np.ndarray:
        weight, bias = blocks[name]
        if "norm" in name:
            return (
                weight * (x - x.mean(1)[:, None]) / np.sqrt(x.var(1) + 1e-5)[:, None]
                + bias
            )
        return x @ weight.T + bias

    x = apply_block(
        "input.norm", embeddings + blocks["input.position"][0][: len(embeddings)]
    )
    for n, layer in enumerate(("layer1.", "layer2.")):
        q = apply_block(layer + "query", x) + x @ lora_a[n, 0].T @ lora_b[n, 0].T
        v = apply_block(layer + "value", x) + x @ lora_a[n, 1].T @ lora_b[n, 1].T
        head_outputs = []
        for qh, kh, vh in zip(
            *(np.split(m, 4, 1) for m in (q, apply_block(layer + "key", x), v))
        ):
            exp_scores = np.exp(qh @ kh.T / 4)
            head_outputs.append(exp_scores / exp_scores.sum(1)[:, None] @ vh)
        y = apply_block(
            layer + "mix_norm", x + apply_block(layer + "mix", np.hstack(head_outputs))
        )
        u = apply_block(layer + "up", y)
        gelu = u / 2 * (1 + np.tanh(np.sqrt(2 / np.pi) * (u + 0.044715 * u**3)))
        x = apply_block(layer + "down_norm", y + apply_block(layer + "down", gelu))
    dense = np.tanh(
        np.reshape(adapter["dense_weight"], (64, 64)) @ x[0] + adapter["dense_bias"]
    )
    return (
        np.reshape(adapter["head_weight"], (-1, 64)) @ dense + adapter["head_bias"]
    ).tolist()


def test_batched_transformer_scoring_matches_unbatched_reference(
    spark, supplied_folder
):
    project = ProjectTables(supplied_folder)
    tables = Tables(spark, supplied_folder)
    blocks = {
        row["block_name"]: (
            np.reshape(row["weight"], row["shape"]),
            np.array(row["bias"]),
        )
        for row in project.rows("transformer_weights")
    }
    (adapter,) = [
        r for r in project.rows("transformer_adapters") if r["model_name"] == "release"
    ]
    vectors = {
        r["piece_id"]: np.array(r["embedding"]) for r in project.rows("encoder_vectors")
    }
    expected_logits, expected_labels = [], []
    for row in project.rows("test_texts"):
        embeddings = np.array(
            [vectors[i] for i in project.vocabulary.input_ids(row["text"])]
        )
        expected_logits.append(
            (row["row_id"], compute_reference_logits(blocks, adapter, embeddings))
        )
        label = class_name(adapter["config_json"], np.argmax(expected_logits[-1][1]))
        expected_labels.append((row["row_id"], row["id"], label))
    scored_df = score(tables.read("test_texts"), tables.transformer())
    assert_same_rows(scored_df.select("row_id", "logits"), expected_logits)
    assert_same_rows(predict_with_transformer(spark, supplied_folder), expected_labels)
