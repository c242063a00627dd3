"""Batch inference with classifiers that run in Python, such as a pretrained transformer exported to ONNX."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import InvalidInputError

register_pickle_by_value(__name__)

Prediction = tuple[str, float]
Predictor = Callable[[list[str]], Sequence[Prediction]]

BATCH_SIZE = 32
MAX_MODEL_BYTES = 768 * 1024 * 1024
PROBE_TEXT = "good app"

_NO_OPINION = (NEUTRAL, 0.0)
# Maximum input sequence length of the model, in tokens.
_WINDOW_TOKENS = 512
_PADDING_OPTIONS = ("direction", "pad_id", "pad_type_id", "pad_token")


class BatchModel:
    """Adapts any Python classifier to the ``SentimentModel`` interface.

    ``loader`` runs once per task and returns a function that maps each text to a ``(label, confidence)`` pair. The
    task fails if the model cannot be loaded or cannot classify the probe text; a failure on an individual review
    falls back to a neutral prediction.
    """

    def __init__(self, loader: Callable[[], Predictor], batch_size: int = BATCH_SIZE):
        self._load = loader
        self._batch_size = batch_size

    def classify(self, reviews: DataFrame, text: Column) -> DataFrame:
        """Add ``sentiment_label`` and ``confidence``."""
        loader, batch_size = self._load, self._batch_size

        @F.pandas_udf("label string, confidence double")
        def predict_sentiment(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            predict = loader()
            predict([PROBE_TEXT])
            for texts in chunks:
                yield pd.DataFrame(
                    _predict_in_batches(predict, texts, batch_size),
                    columns=["label", "confidence"],
                )

        results = {
            "sentiment_label": F.col("_prediction.label"),
            "confidence": F.col("_prediction.confidence"),
        }
        return (
            reviews.withColumn("_prediction", predict_sentiment(text))
            .withColumns(results)
            .drop("_prediction")
        )


def _predict_in_batches(
    predict: Predictor, texts: pd.Series, batch_size: int
) -> list[Prediction]:
    """Classify each distinct text once, batching texts of similar length to minimize padding."""
    unique_texts = sorted(
        (text for text in texts.dropna().unique() if text.strip()), key=len
    )
    predictions = {}
    for start in range(0, len(unique_texts), batch_size):
        batch = unique_texts[start : start + batch_size]
        predictions.update(
            zip(batch, _predict_with_bisection(predict, batch), strict=True)
        )
    return [predictions.get(text, _NO_OPINION) for text in texts]


def _predict_with_bisection(predict: Predictor, batch: list[str]) -> list[Prediction]:
    """Classify a batch, recursively bisecting it on error to isolate the failing texts."""
    try:
        return [
            (_normalize_label(label), float(confidence))
            for label, confidence in predict(batch)
        ]
    except Exception as error:
        if len(batch) == 1:
            logging.getLogger(__name__).warning(
                "a review the model failed on counts as neutral: %r", error
            )
            return [_NO_OPINION]
    middle = len(batch) // 2
    return _predict_with_bisection(predict, batch[:middle]) + _predict_with_bisection(
        predict, batch[middle:]
    )


def _normalize_label(label: str) -> str:
    return label.lower() if label.lower() in (POSITIVE, NEGATIVE) else NEUTRAL


def build_onnx_model(
    spark: SparkSession,
    network: bytes,
    tokenizer: str,
    labels: Sequence[str] = (NEGATIVE, POSITIVE),
    batch_size: int = BATCH_SIZE,
    use_gpu: bool = False,
) -> BatchModel:
    """Build a sequence classifier from an ONNX graph and its tokenizer JSON.

    The graph takes ``input_ids``, and optionally ``attention_mask`` and ``token_type_ids``, and returns one logit per
    label. Texts longer than 512 tokens are split into windows, whose logits are combined in a length-weighted average.
    The model is smoke-tested on the driver so that a broken one fails before a job starts.
    """
    _validate_model_size(len(network) + len(tokenizer))
    loader = partial(
        _load_onnx, spark.sparkContext.broadcast((network, tokenizer)), tuple(labels)
    )
    loader(use_gpu=False)([PROBE_TEXT])
    return BatchModel(partial(loader, use_gpu), batch_size)


def read_onnx_model(spark: SparkSession, folder: str, **options) -> BatchModel:
    """``onnx_model`` from a folder with ``model.onnx``, ``tokenizer.json`` and, for label names, ``config.json``."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="{model.onnx,tokenizer.json,config.json}",
    )
    _validate_model_size(files.agg(F.sum("length")).first()[0] or 0)
    content = {
        row.path.rsplit("/", 1)[-1]: bytes(row.content) for row in files.collect()
    }
    if not {"model.onnx", "tokenizer.json"} <= content.keys():
        raise InvalidInputError(f"{folder} needs both model.onnx and tokenizer.json")
    id2label = json.loads(content.get("config.json", "{}")).get("id2label")
    if id2label:
        options.setdefault(
            "labels", [id2label[str(index)] for index in range(len(id2label))]
        )
    return build_onnx_model(
        spark, content["model.onnx"], content["tokenizer.json"].decode(), **options
    )


def _validate_model_size(size: int) -> None:
    if size > MAX_MODEL_BYTES:
        raise InvalidInputError(
            f"a model of {size} bytes is too large to broadcast; give BatchModel a loader that reads it in the task"
        )


def _load_onnx(files: Broadcast, labels: tuple[str, ...], use_gpu: bool) -> Predictor:
    """Create a predictor from the broadcast model files, importing the optional dependencies lazily."""
    import onnxruntime
    from tokenizers import Tokenizer

    network, tokenizer_json = files.value
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    providers = (
        ["CUDAExecutionProvider", "CPUExecutionProvider"]
        if use_gpu
        else ["CPUExecutionProvider"]
    )
    session = onnxruntime.InferenceSession(network, options, providers)
    input_names = [graph_input.name for graph_input in session.get_inputs()]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    padding = {
        name: value
        for name, value in (tokenizer.padding or {}).items()
        if name in _PADDING_OPTIONS
    }
    tokenizer.no_padding()

    def encode_windows(text: str) -> list:
        encoded = tokenizer.encode(text, add_special_tokens=False)
        encoded.truncate(_WINDOW_TOKENS - tokenizer.num_special_tokens_to_add(False))
        processed = tokenizer.post_process(encoded)
        return [processed, *processed.overflowing]

    def compute_logits(windows: list) -> np.ndarray:
        max_length = max(map(len, windows))
        for window in windows:
            window.pad(max_length, **padding)
        inputs = {
            "input_ids": [window.ids for window in windows],
            "attention_mask": [window.attention_mask for window in windows],
            "token_type_ids": [window.type_ids for window in windows],
        }
        return session.run(
            None, {name: np.array(inputs[name], dtype=np.int64) for name in input_names}
        )[0]

    def predict(texts: list[str]) -> list[Prediction]:
        windows_per_text = [encode_windows(text) for text in texts]
        windows = [
            window for text_windows in windows_per_text for window in text_windows
        ]
        lengths = np.array([[max(len(window), 1)] for window in windows])
        batches = (
            windows[start : start + len(texts)]
            for start in range(0, len(windows), len(texts))
        )
        offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
        weighted_logits = (
            np.concatenate([compute_logits(batch) for batch in batches]) * lengths
        )
        logits = np.add.reduceat(weighted_logits, offsets) / np.add.reduceat(
            lengths, offsets
        )
        confidence = 1 / np.exp(
            logits - logits.max(axis=1, keepdims=True), dtype=np.float64
        ).sum(axis=1)
        return [
            (labels[label_id], score)
            for label_id, score in zip(logits.argmax(axis=1), confidence, strict=True)
        ]

    return predict
