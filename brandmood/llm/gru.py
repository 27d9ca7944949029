"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Arrays are laid out as (step, direction, feature, window), so each step is vectorised over directions and windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Each direction's are stacked as reset gate, update gate and candidate state."""

    def random_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": random_weights(2, 3 * hidden_size, input_size),
        "recurrent": random_weights(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(hidden_size, 2 * hidden_size),
        "context": random_weights(hidden_size),
        "output": random_weights(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


@dataclass
class ForwardPass:
    """The ``logits`` for a batch of windows, with the activations cached for backpropagation."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardPass:
    """Run a forward pass on ``inputs`` of shape (step, window, feature). Attention skips padding (``mask`` false)."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        x_proj = weights["input"] @ inputs[[step, -1 - step]].transpose(0, 2, 1)
        x_proj += weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        h_proj_candidate = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_proj_candidate)
        if for_training:
            steps.append((state, reset, update, h_proj_candidate, candidate))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state

    states = states.reshape(seq_len, 2 * hidden_size, batch_size)
    keys = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, weights["context"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tfw,tw->fw", states, attention)
    return ForwardPass(
        inputs,
        steps,
        states,
        keys,
        attention,
        pooled,
        weights["output"] @ pooled + weights["offset"],
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` through a training pass and return the loss gradients for the weights and inputs."""
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    grads["output"], grads["offset"] = cache.pooled @ d_logits, d_logits.sum(
        keepdims=True
    )
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("tfw,fw->tw", cache.states, d_pooled)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    grads["context"] = np.einsum("tkw,tw->k", cache.keys, d_scores)
    d_keys = weights["context"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    grads["attention"] = (d_keys @ cache.states.mT).sum(axis=0)
    d_states = cache.attention[:, None] * d_pooled + weights["attention"].T @ d_keys
    d_states = d_states.reshape(len(cache.steps), 2, -1, len(d_logits))

    d_inputs, d_state = np.zeros_like(cache.inputs), 0
    for step, (prev_state, reset, update, h_proj_candidate, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states[[step, -1 - step], [0, 1]]
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * h_proj_candidate * reset * (1 - reset)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_x_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        grads["input"] += d_x_proj @ cache.inputs[[step, -1 - step]]
        grads["bias"] += d_x_proj.sum(axis=2, keepdims=True)
        grads["recurrent"] += d_h_proj @ prev_state.mT
        d_input_fwd, d_input_bwd = d_x_proj.mT @ weights["input"]
        d_inputs[step] += d_input_fwd
        d_inputs[-1 - step] += d_input_bwd
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
    return grads, d_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh, which is faster and doesn't overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one gradient update, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
