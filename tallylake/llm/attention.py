"""Gated attention over bags of instances (Ilse et al., "Attention-based Deep Multiple Instance
Learning").

Each instance is encoded independently. A per-bag softmax turns `tanh(V h) * sigmoid(U h)` into
attention weights, and the weighted sum of the encodings is scored. Only bags have labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import lengths_to_offsets, expand_ranges, slices_by_size

# Adam hyperparameters: the moment decay rates (beta1, beta2) and epsilon to avoid division by zero.
MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.999, 1e-8
INSTANCES_AT_ONCE = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and training hyperparameters."""

    encoding_width: int = 32
    attention_width: int = 16
    steps: int = 800
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 1


class Activations(NamedTuple):
    """Per-layer outputs of a forward pass over a batch of bags."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Network weights. Bags are passed as concatenated instances plus the size of each bag."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, features: int, training: TrainingConfig) -> AttentionNetwork:
        """Initialize a network with a zero output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(training.seed)
        enc_dim = training.encoding_width
        attn_dim = training.attention_width

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(shape[0])

        encoder = init_weights(features, enc_dim), np.zeros(enc_dim)
        attention = (
            init_weights(enc_dim, attn_dim),
            init_weights(enc_dim, attn_dim),
            init_weights(attn_dim),
        )
        return cls(*encoder, *attention, np.zeros(enc_dim), np.zeros(1))

    def read(self, instances: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run the forward pass. All bags must be non-empty."""
        starts = lengths_to_offsets(sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self,
        instances: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        bag_weights: np.ndarray | None = None,
    ) -> AttentionNetwork:
        """Compute cross-entropy gradients, averaged over bags or summed with `bag_weights`."""
        encoded, content, gate, attention, pooled, scores = self.read(instances, sizes)
        errors = (scores - labels) * (
            1 / len(labels) if bag_weights is None else bag_weights
        )
        attn_errors = attention * np.repeat(errors, sizes)
        d_logits = attn_errors * (
            encoded @ self.output - np.repeat(pooled @ self.output, sizes)
        )
        d_product = np.outer(d_logits, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = np.outer(attn_errors, self.output) + d_content @ self.content.T
        d_preactivation = (d_encoded + d_gate @ self.gate.T) * (1 - encoded**2)
        return AttentionNetwork(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def train(
    instances: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig,
) -> AttentionNetwork:
    """Train with Adam on mean-centred instances, then fold the centring into the encoder bias.

    Each step deduplicates the sampled bags and accumulates gradients over micro-batches, so its
    memory use scales with the largest bag rather than the total batch size.
    """
    network = AttentionNetwork.untrained(instances.shape[1], training)
    if not len(labels):
        return network
    rng = np.random.default_rng(training.seed)
    starts = lengths_to_offsets(sizes)
    feature_means = instances.mean(axis=0, dtype=np.float64)
    moments = [np.zeros((2, *weights.shape)) for weights in network]

    def compute_grads(bags: np.ndarray, counts: np.ndarray) -> AttentionNetwork:
        batch = instances[expand_ranges(starts[bags], sizes[bags])] - feature_means
        return network.gradient(
            batch, sizes[bags], labels[bags], counts / training.bags_per_step
        )

    for step in range(1, training.steps + 1):
        sampled_bags = rng.integers(len(labels), size=training.bags_per_step)
        bags, counts = np.unique(sampled_bags, return_counts=True)
        chunks = slices_by_size(sizes[bags], INSTANCES_AT_ONCE)
        grads = map(
            sum, zip(*(compute_grads(bags[chunk], counts[chunk]) for chunk in chunks))
        )
        step_size = training.learning_rate * (1 - step / (training.steps + 1))
        step_size *= np.sqrt(1 - SMOOTHING**step) / (1 - MOMENTUM**step)
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, grads, moments, strict=True
        ):
            grad = grad + training.weight_decay * weights
            exp_avg += (1 - MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - SMOOTHING) * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + EPSILON)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
