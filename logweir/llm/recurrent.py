"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016), and its gradients.

Windows are processed in batches. The batch is the last axis of every activation, which keeps numpy's inner loops long.
"""

from typing import NamedTuple

import numpy as np

from logweir.llm.calibration import sigmoid

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations from a forward pass. `inputs`, `states` and `gates` are ordered by step, then by direction."""

    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights for both directions, stacking the reset gate, update gate and candidate in that order."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def forward(
    weights: Weights, vectors: np.ndarray, mask: np.ndarray, cache_gates: bool = False
) -> ForwardCache:
    """Compute each window's logit. `vectors` has shape (steps, features, windows), and `mask` is false for padding."""
    num_steps, _, num_windows = vectors.shape
    hidden_size = weights["recurrent"].shape[-1]
    inputs = np.stack([vectors, vectors[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), vectors.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ inputs[step]
        state_proj = weights["recurrent"] @ states[step]
        input_proj += weights["bias"]
        gate_values = sigmoid(
            input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size]
        )
        reset = gate_values[:, :hidden_size]
        update = gate_values[:, hidden_size:]
        recurrent_term = state_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if cache_gates:
            gates.append((reset, update, recurrent_term, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attention, outputs)
    return ForwardCache(
        inputs,
        states,
        gates,
        outputs,
        attention,
        pooled,
        weights["output"] @ pooled + weights["output_bias"],
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients with respect to the weights and input vectors."""
    hidden_size = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = cache.attention * np.einsum(
        "hw,shw->sw", d_pooled, cache.outputs - cache.pooled
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + weights["attention"][:, None] * d_attn_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = []
    d_state_proj = []
    d_next_state = 0
    for step, (reset, update, recurrent_term, candidate) in reversed(
        list(enumerate(cache.gates))
    ):
        d_state = d_states[step] + d_next_state
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (cache.states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        )
        d_next_state = d_state * update + weights["recurrent"].mT @ d_state_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    d_inputs = weights["input"].mT @ d_input_proj
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,shw->h", d_attn_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            denominator = np.sqrt(self._square[name] / (1 - 0.99**self._steps)) + 1e-4
            self._weights[name] -= (
                learning_rates[name]
                / (1 - 0.9**self._steps)
                * self._mean[name]
                / denominator
            )
