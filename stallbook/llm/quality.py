"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. A dense layer embeds each
passage, gated attention pools the embeddings, and a logistic unit scores the result. The model
learns which passages matter, so a bad section of a long text is not truncated or averaged out.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_slices, with_text_columns
from stallbook.llm.corpus import labelled_sample
from stallbook.llm.passages import NUM_FEATURES, encode_passages
from stallbook.llm.text import RaggedArray, lengths_to_offsets, lengths_to_row_indices
from stallbook.session import scratch_tables

EMBEDDING, ATTENTION = 32, 16

_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class _ForwardPassResult(NamedTuple):
    """Forward pass activations. The first five fields are per passage, the rest per bag."""

    inputs: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Passage feature means and per-layer weight matrices, each with its bias in the last row."""

    centre: np.ndarray
    layers: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, rng: np.random.Generator) -> "QualityModel":
        shapes = {
            "embed": (len(centre), EMBEDDING),
            "content": (EMBEDDING, ATTENTION),
            "gate": (EMBEDDING, ATTENTION),
            "attend": (ATTENTION, 1),
        }
        layers = {
            name: rng.normal(0, n**-0.5, (n + 1, m)) for name, (n, m) in shapes.items()
        }
        return cls(centre, {**layers, "score": np.zeros((EMBEDDING + 1, 1))})

    def predict(self, texts: pa.Array) -> ColumnBatch:
        bags = encode_passages(texts)
        result = self.forward(bags)
        attention = pa.ListArray.from_arrays(bags.offsets, result.attention[:, 0])
        return {"score": result.score[:, 0], "attention": attention}

    def forward(self, bags: RaggedArray) -> _ForwardPassResult:
        bag_starts = bags.offsets[:-1]
        bag_idx = lengths_to_row_indices(bags.lengths)
        inputs = bags.values - self.centre
        embedded = np.tanh(self._through("embed", inputs))
        content = np.tanh(self._through("content", embedded))
        gate = _sigmoid(self._through("gate", embedded))
        logits = self._through("attend", content * gate)
        weights = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_idx])
        attention = weights / np.add.reduceat(weights, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention * embedded, bag_starts)
        score = _sigmoid(self._through("score", pooled))
        return _ForwardPassResult(
            inputs, embedded, content, gate, attention, pooled, score
        )

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each layer."""
        result = self.forward(bags)
        bag_idx = lengths_to_row_indices(bags.lengths)
        grads = {}

        def backprop(
            layer: str, inputs: np.ndarray, d_output: np.ndarray
        ) -> np.ndarray:
            grads[layer] = np.vstack([inputs.T @ d_output, d_output.sum(axis=0)])
            return d_output @ self.layers[layer][:-1].T

        d_pooled = backprop(
            "score", result.pooled, (result.score - labels[:, None]) / len(labels)
        )[bag_idx]
        d_attention = (d_pooled * (result.embedded - result.pooled[bag_idx])).sum(
            axis=1, keepdims=True
        )
        d_content = (
            backprop(
                "attend", result.content * result.gate, result.attention * d_attention
            )
            * result.gate
        )
        d_embedded = (
            result.attention * d_pooled
            + backprop("content", result.embedded, d_content * (1 - result.content**2))
            + backprop(
                "gate", result.embedded, d_content * result.content * (1 - result.gate)
            )
        )
        backprop("embed", result.inputs, d_embedded * (1 - result.embedded**2))
        return grads

    def _through(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[layer][:-1] + self.layers[layer][-1]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 8_000,
    sample_passages: int = 100_000,
    steps: int = 1_000,
) -> QualityModel:
    """Train on a sample of ``labels`` (columns ``doc_id`` and a binary ``label``).

    The sample is capped at ``sample_documents`` whole documents and ``sample_passages`` passages.
    It is encoded on the executors, and half a kilobyte per passage is collected to the driver for
    training. Label rows containing nulls are ignored, and conflicting labels for an id resolve
    to 1. With no labels, every score is 0.5.
    """
    with scratch_tables(docs.sparkSession) as materialise:
        sample = labelled_sample(docs, labels, sample_documents)
        schema = "doc_id long, label boolean, passages long, features binary"
        encoded = materialise(map_slices(sample, _encode, schema))
        encoded = encoded.filter(F.col("passages") <= sample_passages)
        encoded = encoded.withColumn("draw", F.xxhash64("doc_id"))
        sizes = sorted(encoded.select("draw", "passages").collect())
        over_limit = np.flatnonzero(
            np.cumsum([row.passages for row in sizes]) > sample_passages
        )
        if len(over_limit):
            encoded = encoded.filter(F.col("draw") < sizes[over_limit[0]].draw)
        rows = sorted(encoded.collect())
    bags = [
        np.frombuffer(row.features, np.float32).reshape(-1, NUM_FEATURES)
        for row in rows
    ]
    return train(bags, np.array([row.label for row in rows], float), steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

    Null or empty text is treated as one empty passage, and long texts are never truncated. Rows
    are scored on text alone, so ids may be null or duplicated. Empty input returns an empty
    DataFrame. Existing columns are preserved unless they share a name with an output column.
    """
    return with_text_columns(
        docs, model.predict, "score double, attention array<double>"
    )


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int) -> QualityModel:
    """Train with Adam on random mini-batches, using linear learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    if not bags:
        return QualityModel.untrained(np.zeros(NUM_FEATURES), rng)
    model = QualityModel.untrained(
        np.mean([bag.mean(axis=0) for bag in bags], 0, float), rng
    )
    moments = {
        name: np.zeros((2, *layer.shape)) for name, layer in model.layers.items()
    }
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(bags), size=_BAGS_PER_STEP)
        batch = [bags[i] for i in batch_idx]
        stacked = RaggedArray(
            np.vstack(batch), lengths_to_offsets([len(bag) for bag in batch])
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(stacked, labels[batch_idx]).items():
            gradient += _WEIGHT_DECAY * model.layers[name]
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            model.layers[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _encode(batch: pa.RecordBatch) -> ColumnBatch:
    bags = encode_passages(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "passages": bags.lengths,
        "features": [bags[row].tobytes() for row in range(len(bags))],
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
