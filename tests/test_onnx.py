"""Tests for ONNX classifier inference, using a tiny model that sums per-token logits."""

import json
import math

import numpy as np
import pytest

from starsift.operators import inference
from starsift.operators.sentiment import score_with_model
from starsift.validation import InvalidInputError
from tests.support import collect_in_ingest_order, texts

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Logits for the labels mixed, negative and positive. [PAD] dominates the sum unless the attention mask is applied.
LOGITS = {
    "[UNK]": (0, 0, 0),
    "[PAD]": (99, 0, 0),
    "good": (0, 0, 2),
    "bad": (0, 3, 0),
    "meh": (1, 0, 0),
}


def message(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_onnx_model():
    float32, int64 = 1, 7
    nodes = [
        ("Mul", "input_ids", "attention_mask", "unpadded"),
        ("Gather", "table", "unpadded", "per_token"),
        ("ReduceSum", "per_token", "axis", "summed"),
        ("Squeeze", "summed", "axis", "logits"),
    ]
    io_specs = [
        (11, "input_ids", int64),
        (11, "attention_mask", int64),
        (12, "logits", float32),
    ]
    logit_table = np.float32([*LOGITS.values()])
    graph = message(
        *(
            (1, message((1, left), (1, right), (2, output), (4, op_type)))
            for op_type, left, right, output in nodes
        ),
        (2, "sum of logits"),
        (
            5,
            message(
                (1, len(LOGITS)),
                (1, 3),
                (2, float32),
                (8, "table"),
                (9, logit_table.tobytes()),
            ),
        ),
        (5, message((1, 1), (2, int64), (8, "axis"), (9, np.int64([1]).tobytes()))),
        *(
            (field, message((1, name), (2, message((1, message((1, dtype)))))))
            for field, name, dtype in io_specs
        ),
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.fixture
def exported(tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_padding(pad_id=vocabulary["[PAD]"])
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_onnx_model())
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(["MIXED", "NEGATIVE", "POSITIVE"]))})
    )
    return tmp_path


def test_onnx_model_classifies_padded_batches(spark, exported):
    model = inference.read_onnx_model(spark, str(exported), batch_size=3)
    scored = score_with_model(
        texts(spark, "good", "a long and bad review", "meh", "", "good good"), model
    )
    assert collect_in_ingest_order(scored, "sentiment_label") == [
        "positive",
        "negative",
        "neutral",
        "neutral",
        "positive",
    ]
    expected_confidences = [
        math.exp(logit) / (math.exp(logit) + 2) if logit else 0
        for logit in (2, 3, 1, 0, 4)
    ]
    assert collect_in_ingest_order(scored, "confidence") == pytest.approx(
        expected_confidences
    )


def test_text_beyond_first_token_window_affects_score(spark, exported):
    model = inference.read_onnx_model(spark, str(exported))
    reviews = texts(
        spark, "good " + "word " * 1300, "good " + "word " * 1300 + "bad bad", "good"
    )
    scored = score_with_model(reviews, model, input_length=None)
    assert collect_in_ingest_order(scored, "sentiment_label") == [
        "positive",
        "negative",
        "positive",
    ]


def test_incomplete_or_oversized_export_is_rejected(spark, exported, monkeypatch):
    (exported / "tokenizer.json").unlink()
    with pytest.raises(InvalidInputError, match="tokenizer.json"):
        inference.read_onnx_model(spark, str(exported))
    monkeypatch.setattr(inference, "MAX_MODEL_BYTES", 10)
    with pytest.raises(InvalidInputError, match="too large"):
        inference.read_onnx_model(spark, str(exported))
