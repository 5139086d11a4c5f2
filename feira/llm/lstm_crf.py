"""A bidirectional LSTM with a linear-chain CRF output layer (Huang et al. 2015) for fixed-length windows.

Arrays are time-major: the leading axes are time, direction (where applicable) and window.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = np.arange(2)[:, None]


def initialize_weights(
    num_symbols: int, num_tags: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Gate order is input, forget, output, candidate; the forget bias starts at one."""
    weights = {
        "inputs": rng.normal(0, 0.3, (2, num_symbols, 4 * hidden_size))
        + np.repeat([0, 1, 0, 0], hidden_size),
        "recurrent": rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, hidden_size, 4 * hidden_size)
        ),
        "outputs": rng.normal(0, 0.1, (2 * hidden_size, num_tags)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    weights: Weights,
    windows: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Train a copy of ``weights`` on ``windows`` and their ``tags`` using Adam with a batch size of 32."""
    weights = {name: values.copy() for name, values in weights.items()}
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(windows.shape[1], size=32)
        lr = 0.04 * min(1.0, 2.1 - 2 * step / steps)
        for name, gradient in loss_and_gradients(
            weights, windows[:, batch_indices], tags[:, batch_indices]
        )[1].items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.05 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                lr
                * exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.95**step)) + 1e-4)
            )
    return weights


def decode(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi tag sequence for each window and the marginal probability of each predicted tag."""
    emissions = (
        _concat_directions(_run_bilstm(weights, windows)[0][1:]) @ weights["outputs"]
    )
    path_scores = np.empty_like(emissions)
    path_scores[0] = emissions[0]
    for t in range(1, len(windows)):
        path_scores[t] = (
            path_scores[t - 1].T[:, :, None] + weights["transitions"][:, None, :]
        ).max(axis=0) + emissions[t]
    tags = np.empty(windows.shape, np.intp)
    tags[-1] = path_scores[-1].argmax(axis=1)
    for t in range(len(windows) - 2, -1, -1):
        tags[t] = (path_scores[t] + weights["transitions"].T[tags[t + 1]]).argmax(
            axis=1
        )
    return (
        tags,
        np.take_along_axis(
            _forward_backward(emissions, weights["transitions"])[1],
            tags[:, :, None],
            axis=2,
        )[:, :, 0],
    )


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using backpropagation through time."""
    states, cells, gates = _run_bilstm(weights, windows)
    features = _concat_directions(states[1:])
    emissions = features @ weights["outputs"]
    log_normaliser, marginals, expected_transitions = _forward_backward(
        emissions, weights["transitions"]
    )
    one_hot_tags = np.eye(len(expected_transitions), dtype=marginals.dtype)[tags]
    observed_transitions = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], ((0, 1), (0, 1))
    )
    loss = (
        log_normaliser
        - (emissions * one_hot_tags).sum()
        - (weights["transitions"] * observed_transitions).sum()
    )

    grad_emissions = marginals - one_hot_tags
    grad_forward, grad_backward = np.split(
        grad_emissions @ weights["outputs"].T, 2, axis=2
    )
    grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=3)
    tanh_cells = np.tanh(cells[1:])
    dstate_dcell = output_gate * (1 - tanh_cells**2)
    gate_derivatives = [
        candidate * input_gate * (1 - input_gate),
        cells[:-1] * forget_gate * (1 - forget_gate),
        tanh_cells * output_gate * (1 - output_gate),
    ]
    grad_gates = np.concatenate(
        [*gate_derivatives, input_gate * (1 - candidate**2)], axis=3
    )
    grad_state = grad_cell = np.zeros_like(states[0])
    for t in range(len(windows) - 1, -1, -1):
        grad_state = grad_state + grad_states[t]
        grad_cell = grad_cell + grad_state * dstate_dcell[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=2
        )
        grad_state = grad_gates[t] @ weights["recurrent"].transpose(0, 2, 1)
        grad_cell = grad_cell * forget_gate[t]

    def compute_weight_gradient(inputs: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.tensordot(
                    inputs[:, direction], grad_gates[:, direction], ((0, 1), (0, 1))
                )
                for direction in range(2)
            ]
        )

    one_hot_inputs = np.eye(weights["inputs"].shape[1], dtype=marginals.dtype)[
        np.stack([windows, windows[::-1]], axis=1)
    ]
    return float(loss), {
        "inputs": compute_weight_gradient(one_hot_inputs),
        "recurrent": compute_weight_gradient(states[:-1]),
        "outputs": np.tensordot(features, grad_emissions, ((0, 1), (0, 1))),
        "transitions": expected_transitions - observed_transitions,
    }


def _run_bilstm(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hidden and cell states, including the initial zero step, and gate activations for both directions."""
    hidden_size = weights["recurrent"].shape[1]
    gates = weights["inputs"][_DIRECTIONS, np.stack([windows, windows[::-1]], axis=1)]
    states, cells = np.zeros(
        (2, len(windows) + 1, 2, windows.shape[1], hidden_size), gates.dtype
    )
    # sigmoid(x) = 0.5 * tanh(0.5 * x) + 0.5, so a single tanh call activates all gates.
    scale = np.repeat([0.5, 0.5, 0.5, 1], hidden_size).astype(gates.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=3)
    for t in range(len(windows)):
        gates[t] = np.tanh(
            (gates[t] + states[t] @ weights["recurrent"]) * scale
        ) * scale + (1 - scale)
        cells[t + 1] = forget_gate[t] * cells[t] + input_gate[t] * candidate[t]
        states[t + 1] = output_gate[t] * np.tanh(cells[t + 1])
    return states, cells, gates


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=2)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log normalisers, tag marginals and expected transition counts."""
    max_emissions = emissions.max(axis=2, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    alpha = exp_emissions.copy()
    beta = np.ones_like(exp_emissions)
    norms = np.empty_like(max_emissions)
    for t in range(len(exp_emissions)):
        if t:
            alpha[t] *= alpha[t - 1] @ exp_transitions
        norms[t] = alpha[t].sum(axis=1, keepdims=True)
        alpha[t] /= norms[t]
    exp_emissions /= norms
    for t in range(len(exp_emissions) - 2, -1, -1):
        beta[t] = (beta[t + 1] * exp_emissions[t + 1]) @ exp_transitions.T
    expected_transitions = (
        np.tensordot(alpha[:-1], (beta * exp_emissions)[1:], ((0, 1), (0, 1)))
        * exp_transitions
    )
    return (np.log(norms) + max_emissions).sum(), alpha * beta, expected_transitions
