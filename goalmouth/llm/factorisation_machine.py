"""A factorisation machine (Rendle, 2010) for binary labels, trained on Spark by parameter mixing.

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product
of two latent vectors. The sum over all pairs equals half of (the square of the sum minus the sum of
the squares), so a row is scored in time linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.arrays import expand_counts, counts_to_offsets, concat_ranges
from goalmouth.sources.scratch import materialize

_ROWS_PER_SHARD = 2_500
_NUM_EPOCHS = 3
_STEPS_PER_EPOCH = 80
_BATCH_SIZE = 48
_LEARNING_RATE = 0.1
# Interactions sum over many pairs, so latent factors use a lower learning rate than the weights.
_FACTOR_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored as flat feature index and value arrays, with ``counts`` entries per row."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = concat_ranges(
            counts_to_offsets(self.counts)[indices], self.counts[indices]
        )
        return SparseRows(
            self.counts[indices], self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A factorisation machine with one column of ``parameters`` per feature.

    Row 0 holds the linear weights, and each remaining row holds one latent factor.
    """

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def trained(
        self, rows: SparseRows, labels: np.ndarray, lr_scale: float, seed: list[int]
    ) -> FactorisationMachine:
        """Return a copy of the model trained with mini-batch AdaGrad on the log loss."""
        rng = np.random.default_rng(seed)
        model = FactorisationMachine(self.parameters.copy())
        learning_rates = np.full(
            (len(self.parameters), 1), lr_scale * _FACTOR_LEARNING_RATE
        )
        learning_rates[0] = lr_scale * _LEARNING_RATE
        grad_sq_sums = np.full_like(self.parameters, 1e-4)
        for _ in range(_STEPS_PER_EPOCH):
            batch_idx = rng.permutation(len(labels))[:_BATCH_SIZE]
            feature_ids, gradient = model.gradient(
                rows.take(batch_idx), labels[batch_idx]
            )
            gradient += _WEIGHT_DECAY * model.parameters[:, feature_ids]
            grad_sq_sums[:, feature_ids] += gradient**2
            model.parameters[:, feature_ids] -= (
                learning_rates * gradient / np.sqrt(grad_sq_sums[:, feature_ids])
            )
        return model

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids in ``rows`` and the gradient of the mean log loss for each."""
        probabilities, factor_sums = self._forward(rows)
        row_idx = expand_counts(rows.counts)[0]
        weight_grad = ((probabilities - labels) / len(labels))[row_idx] * rows.values
        other_sums = (
            factor_sums[:, row_idx] - self.parameters[1:, rows.features] * rows.values
        )
        feature_ids, inverse = np.unique(rows.features, return_inverse=True)
        return feature_ids, np.array(
            [
                np.bincount(inverse, grad)
                for grad in (weight_grad, *(weight_grad * other_sums))
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and its weighted feature sum for each latent factor."""
        num_rows = len(rows.counts)
        row_idx = expand_counts(rows.counts)[0]
        logits = np.bincount(
            row_idx, self.parameters[0][rows.features] * rows.values, num_rows
        )
        factor_sums = np.empty((len(self.parameters) - 1, num_rows))
        for i, factor in enumerate(self.parameters[1:]):
            terms = factor[rows.features] * rows.values
            factor_sums[i] = np.bincount(row_idx, terms, num_rows)
            logits += (
                factor_sums[i] ** 2 - np.bincount(row_idx, terms**2, num_rows)
            ) / 2
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorisation_machine(
    examples: DataFrame, num_features: int, rank: int, seed: int
) -> FactorisationMachine:
    """Fit a model on rows of ``id``, ``label``, ``features`` and ``values``.

    Feature indices must be less than ``num_features``. In each epoch, every shard trains its own
    copy of the model and the parameters are averaged. With no training examples, the model
    predicts a probability of 0.5 for every row.
    """
    examples = materialize(examples)
    num_shards = math.ceil(examples.count() / _ROWS_PER_SHARD)
    model = FactorisationMachine(np.zeros((1 + rank, num_features), np.float32))
    if num_shards:
        model.parameters[1:] = np.random.default_rng(seed).normal(
            0, 0.01, (rank, num_features)
        )
        sharded = examples.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards))
        )
        for epoch in range(_NUM_EPOCHS):
            model = _train_and_average_shards(
                model, sharded, 1 / (epoch + 1), [seed, epoch]
            )
    return model


def _train_and_average_shards(
    model: FactorisationMachine, sharded: DataFrame, lr_scale: float, seed: list[int]
) -> FactorisationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        flat_arrays = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("features", "values")
        )
        rows = SparseRows(
            pc.list_value_length(shard["features"]).to_numpy(), *flat_arrays
        )
        shard_model = model.trained(rows, shard["label"].to_numpy(), lr_scale, seed)
        return pa.table(
            {"shard": shard["shard"][:1], "model": [shard_model.parameters.tobytes()]}
        )

    shard_models = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard long, model binary")
        .collect()
    )
    mean_params = np.mean(
        [np.frombuffer(params, np.float32) for _, params in sorted(shard_models)],
        axis=0,
    )
    return FactorisationMachine(mean_params.reshape(model.parameters.shape))
