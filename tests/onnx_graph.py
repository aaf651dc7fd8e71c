"""A minimal synthetic ONNX classifier, encoded directly as protobuf to avoid an extra dependency."""

from __future__ import annotations

import numpy as np

_ELEMENT_TYPES = {"float32": 1, "int64": 7}


def build_sum_model(scores: np.ndarray) -> bytes:
    """Build a serialized model whose logits are the sum of ``scores[id]`` over unmasked tokens."""
    nodes = [
        _encode_node("Gather", ["scores", "input_ids"], "per_token"),
        _encode_node("Gather", ["off_and_on", "attention_mask"], "kept"),
        _encode_node("Mul", ["per_token", "kept"], "masked"),
        _encode_node("ReduceSum", ["masked", "axis"], "summed"),
        _encode_node("Squeeze", ["summed", "axis"], "logits"),
    ]
    initializers = [
        _encode_tensor("scores", scores.astype(np.float32)),
        _encode_tensor("off_and_on", np.array([[0], [1]], np.float32)),
        _encode_tensor("axis", np.array([1], np.int64)),
    ]
    inputs = [
        _encode_value_info(name, "int64") for name in ("input_ids", "attention_mask")
    ]
    outputs = [_encode_value_info("logits", "float32")]
    graph = _encode_message(
        {1: nodes, 2: ["sum"], 5: initializers, 11: inputs, 12: outputs}
    )
    return _encode_message({1: [8], 7: [graph], 8: [_encode_message({2: [13]})]})


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message({1: inputs, 2: [output], 4: [op_type]})


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    element_type = _ELEMENT_TYPES[values.dtype.name]
    return _encode_message(
        {1: values.shape, 2: [element_type], 8: [name], 9: [values.tobytes()]}
    )


def _encode_value_info(name: str, element_type: str) -> bytes:
    tensor_type = _encode_message({1: [_ELEMENT_TYPES[element_type]]})
    return _encode_message({1: [name], 2: [_encode_message({1: [tensor_type]})]})


def _encode_message(fields: dict) -> bytes:
    return b"".join(
        _encode_field(field_number, value)
        for field_number, values in fields.items()
        for value in values
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
