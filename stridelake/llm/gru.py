"""A bidirectional GRU that classifies every byte of a window, implemented in NumPy.

Computation is vectorised over a batch of windows and over both directions. Shapes use G for the
gates (reset, update, candidate), D for the directions, T for the time steps, N for the batch
size, H for the hidden units and K for the classes.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Right-pads a window. Its input weights stay zero, so the backward direction keeps a zero hidden
# state across the padding, as if the window ended at its last real byte.
PADDING = 256
VOCAB_SIZE = 257

LEARNING_RATE = 0.02
GRADIENT_CLIP_THRESHOLD = 1.0


class Network(NamedTuple):
    """Weights or their gradients: [G, D * VOCAB_SIZE, H], [G, D, H, H], [D, K, H] and [K, 1]."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class StepCache(NamedTuple):
    """One time step's activations for backpropagation: gates [G, D, N, H], the rest [D, N, H]."""

    before: np.ndarray
    gates: np.ndarray
    carried: np.ndarray
    after: np.ndarray


def init_network(
    num_classes: int, hidden_units: int, rng: np.random.Generator
) -> Network:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = sample_normal(0.3, 3, 2 * VOCAB_SIZE, hidden_units)
    # Bias the update gates towards the previous state, so early gradients propagate further back.
    inputs[1] -= 0.5
    inputs[:, PADDING::VOCAB_SIZE] = 0
    scale = 0.5 * hidden_units**-0.5
    recurrent = sample_normal(scale, 3, 2, hidden_units, hidden_units)
    output = sample_normal(scale, 2, num_classes, hidden_units)
    return Network(inputs, recurrent, output, np.zeros((num_classes, 1), np.float32))


def predict_proba(
    network: Network, windows: np.ndarray, cache: list[StepCache] | None = None
) -> np.ndarray:
    """Return class probabilities [T, K, N] for windows [N, T], with zeros at padded positions.

    If `cache` is given, the activations of each time step are appended to it.
    """
    batch_size, seq_len = windows.shape
    _, num_classes, hidden_units = network.output.shape
    state = np.zeros((2, batch_size, hidden_units), network.inputs.dtype)
    direction_logits = np.empty((seq_len, 2, num_classes, batch_size), state.dtype)
    for t, input_indices in enumerate(_bidirectional_indices(windows)):
        step = _advance(network, input_indices, state)
        state = step.after
        np.matmul(network.output, state.mT, out=direction_logits[t])
        if cache is not None:
            cache.append(step)
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows.T != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    cache: list[StepCache] = []
    logit_grads = predict_proba(network, windows, cache)
    valid_mask = windows != PADDING
    logit_grads[:, labels, np.arange(len(windows))] -= valid_mask.T
    logit_grads /= int(valid_mask.sum())
    direction_grads = np.stack([logit_grads, logit_grads[::-1]], axis=1)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    input_grads = np.empty((len(cache), *cache[0].gates.shape), logit_grads.dtype)
    state_grad = np.zeros_like(cache[0].before)
    for t, step in reversed(list(enumerate(cache))):
        reset, update, candidate = step.gates
        grads.output[...] += direction_grads[t] @ step.after
        state_grad += direction_grads[t].mT @ network.output

        gate_grads = input_grads[t]
        gate_grads[2] = state_grad * update * (1 - candidate**2)
        gate_grads[1] = (
            state_grad * (candidate - step.before) * 2 * update * (1 - update)
        )
        gate_grads[0] = gate_grads[2] * step.carried * 2 * reset * (1 - reset)
        hidden_proj_grad = gate_grads.copy()
        hidden_proj_grad[2] *= reset
        grads.recurrent[...] += step.before.mT @ hidden_proj_grad
        state_grad = state_grad * (1 - update) + (
            hidden_proj_grad @ network.recurrent.mT
        ).sum(0)

    hidden_units = state_grad.shape[-1]
    flat_indices = (
        _bidirectional_indices(windows)[..., None] * hidden_units
        + np.arange(hidden_units)
    ).ravel()
    for gate, embedding_grad in enumerate(grads.inputs):
        embedding_grad.flat = np.bincount(
            flat_indices, input_grads[:, gate].ravel(), embedding_grad.size
        )
    grads.inputs[:, PADDING::VOCAB_SIZE] = 0
    return grads


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
) -> None:
    """Train the network in place with Adam on `steps` batches of (windows, labels)."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        grads = compute_gradients(network, windows, labels)
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        step_size = LEARNING_RATE * min(1.0, 2 * (steps + 1 - step) / steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad *= GRADIENT_CLIP_THRESHOLD / max(grad_norm, GRADIENT_CLIP_THRESHOLD)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices [T, D, N] into the input weights for each time step and direction."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + VOCAB_SIZE], axis=1)


def _advance(
    network: Network, input_indices: np.ndarray, state: np.ndarray
) -> StepCache:
    gates = network.inputs.take(input_indices, axis=1)
    hidden_proj = state @ network.recurrent
    reset, update, candidate = gates
    # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
    sigmoid_gates = gates[:2]
    sigmoid_gates += hidden_proj[:2]
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    next_state = candidate - state
    next_state *= update
    next_state += state
    return StepCache(state, gates, hidden_proj[2], next_state)
