"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, structure and metadata.

Each pairwise feature interaction is the inner product of two latent factor vectors. The sum over all pairs equals half
of "the square of the sum minus the sum of the squares", so the cost is linear in document length. The model has a fixed
size, and scoring is a single pass with no shuffle.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from airlens.llm.arrays import from_list_array, parent_indices
from airlens.llm.frames import (
    with_arrow_columns,
    sample_labelled_documents,
    text_column,
)
from airlens.llm.structure import NUM_INDICATORS, compute_indicators, measure_lines
from airlens.llm.texts import TextBatch, to_utf8_bytes

_WORD_BITS = 16
_METADATA_BUCKETS = 1 << 12
_NUM_FEATURES = (1 << _WORD_BITS) + _METADATA_BUCKETS + NUM_INDICATORS
_INDICATOR_VALUE = 0.3
_DOCUMENTS_PER_BATCH = 32


@dataclass(frozen=True)
class SparseRows:
    """A COO matrix of ``size`` rows: row ``rows[i]`` has ``values[i]`` for feature ``ids[i]``, with no duplicates."""

    size: int
    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.size)


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters[0]`` holds the linear weights, and the remaining rows hold the latent factors."""

    bias: float
    parameters: np.ndarray

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's probability of label 1 and its feature-weighted sum of each parameter row."""
        sums, squares = [], np.zeros(len(features.ids))
        for index, parameters in enumerate(self.parameters):
            terms = parameters[features.ids] * features.values
            sums.append(features.sums(terms))
            if index:
                squares += terms * terms
        sums = np.array(sums)
        logits = (
            self.bias
            + sums[0]
            + ((sums[1:] ** 2).sum(axis=0) - features.sums(squares)) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums

    def gradients(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the logistic loss with respect to the bias and the parameters."""
        probabilities, sums = self.predict(features)
        errors = probabilities - labels
        weighted_errors = errors[features.rows] * features.values
        n_features = self.parameters.shape[1]
        factor_grads = np.array(
            [
                np.bincount(
                    features.ids, weighted_errors * total[features.rows], n_features
                )
                for total in sums[1:]
            ]
        )
        factor_grads = factor_grads - self.parameters[1:] * np.bincount(
            features.ids, weighted_errors * features.values, n_features
        )
        return errors.sum(), np.vstack(
            [np.bincount(features.ids, weighted_errors, n_features), factor_grads]
        )


def fit_factorisation_machine(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    n_features: int,
    rank: int,
    steps: int,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.01,
) -> FactorisationMachine:
    """Fit with ``steps`` AdaGrad updates, cycling through the (features, labels) batches. Unseen features stay at 0."""
    parameters = np.zeros((1 + rank, n_features))
    rng = np.random.default_rng(0)
    bias = 0.0
    bias_sq_grad_sum = 0.1
    sq_grad_sums = np.full_like(parameters, 0.1)
    reindexed_batches = []
    for features, labels in batches:
        active_ids, local_ids = np.unique(features.ids, return_inverse=True)
        parameters[1:, active_ids] = rng.normal(0, 0.01, (rank, len(active_ids)))
        reindexed_batches.append(
            (
                active_ids,
                SparseRows(features.size, features.rows, local_ids, features.values),
                labels,
            )
        )
    for active_ids, features, labels in itertools.islice(
        itertools.cycle(reindexed_batches), steps
    ):
        active_params = parameters[:, active_ids]
        bias_grad, grads = FactorisationMachine(bias, active_params).gradients(
            features, labels
        )
        grads += l2_penalty * active_params
        sq_grad_sums[:, active_ids] = active_sq_grad_sums = (
            sq_grad_sums[:, active_ids] + grads**2
        )
        parameters[:, active_ids] = active_params - learning_rate * grads / np.sqrt(
            active_sq_grad_sums
        )
        bias_sq_grad_sum += bias_grad**2
        bias -= learning_rate * bias_grad / np.sqrt(bias_sq_grad_sum)
    return FactorisationMachine(bias, parameters.astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _build_input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text and one hash bucket per metadata column. Numbers are log-binned; null is its own category."""
    buckets = []
    for name in metadata:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        buckets.append(
            pmod(xxhash64(lit(name), value.cast("string")), lit(_METADATA_BUCKETS))
        )
    return [
        text_column(),
        array_distinct(array(*buckets).cast("array<bigint>")).alias("metadata"),
    ]


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Encode words as square-root term frequencies (unit L2 norm), and metadata and structure as indicators."""
    texts = TextBatch(to_utf8_bytes(batch["text"]))
    word_hashes = texts.word_hashes()
    row_word_keys = (parent_indices(texts.word_bounds) << _WORD_BITS) + (
        word_hashes >> (64 - _WORD_BITS)
    ).view(np.int64)
    row_word_keys, counts = np.unique(row_word_keys, return_counts=True)
    word_rows = row_word_keys >> _WORD_BITS
    word_ids = row_word_keys & ((1 << _WORD_BITS) - 1)
    buckets, bounds = from_list_array(batch["metadata"])
    structure_rows, structure_ids = np.nonzero(
        compute_indicators(measure_lines(texts, word_hashes).text_counts())
    )
    indicator_values = np.full(len(buckets) + len(structure_ids), _INDICATOR_VALUE)
    return SparseRows(
        len(batch),
        np.concatenate([word_rows, parent_indices(bounds), structure_rows]),
        np.concatenate(
            [
                word_ids,
                (1 << _WORD_BITS) + buckets.to_numpy(),
                _NUM_FEATURES - NUM_INDICATORS + structure_ids,
            ]
        ),
        np.concatenate(
            [np.sqrt(counts / texts.word_counts[word_rows]), indicator_values]
        ),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    steps: int = 600,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from the text and the ``metadata`` columns.

    The training sample is limited by ``max_documents`` and ``max_bytes``. Null and conflicting labels are ignored. With
    no labels, the model scores every document 0.5.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", *_build_input_columns(docs, metadata)),
        labels,
        max_documents,
        max_bytes,
    )
    record_batches = sample.combine_chunks().to_batches(_DOCUMENTS_PER_BATCH)
    batches = [
        (_extract_features(batch), batch["quality"].to_numpy())
        for batch in record_batches
        if len(batch)
    ]
    return QualityModel(
        fit_factorisation_machine(batches, _NUM_FEATURES, rank, steps), tuple(metadata)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the document is high quality.

    Null text is scored as empty text, and null metadata is its own category. Texts are not truncated and rows are
    scored independently, so duplicate rows get identical scores.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"score": model.machine.predict(_extract_features(batch))[0]}

    return with_arrow_columns(
        docs,
        _build_input_columns(docs, model.metadata),
        score_batch,
        "score double",
        batch_bytes=1 << 20,
    )
