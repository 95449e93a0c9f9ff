"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Putting the batch axis (windows) last keeps each gate
contiguous in memory, which is key to performance for a network this small.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. The first axis of the recurrent weights is the direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    _, pooled = _attention_pool(weights, _states(weights, inputs))
    return weights["output"] @ pooled + weights["output_bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the mean cross-entropy with respect to the weights and inputs."""
    tape = []
    states = _states(weights, inputs, tape)
    attention, pooled = _attention_pool(weights, states)
    predicted = sigmoid(weights["output"] @ pooled + weights["output_bias"])
    d_logit = (predicted - targets) / len(targets)
    d_pooled = np.outer(weights["output"], d_logit)
    d_attention = np.einsum("thw,hw->tw", states, d_pooled)
    d_energy = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = (
        attention[:, None] * d_pooled
        + d_energy[:, None] * weights["attention"][:, None]
    )

    grads = {name: np.zeros_like(values) for name, values in weights.items()} | {
        "output": pooled @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
        "attention": np.einsum("thw,tw->h", states, d_energy),
    }
    d_inputs = np.zeros_like(inputs)
    d_recurrent = [0, 0]
    d_outputs = np.split(d_states, 2, axis=1)
    for direction, step, prev_state, update, reset, state_proj, candidate in reversed(
        tape
    ):
        d_state = d_outputs[direction][step] + d_recurrent[direction]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        grads["input"][direction] += d_input_proj @ inputs[step].T
        grads["state"][direction] += d_state_proj @ prev_state.T
        grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
        d_inputs[step] += weights["input"][direction].T @ d_input_proj
        d_recurrent[direction] = (
            d_state * (1 - update) + weights["state"][direction].T @ d_state_proj
        )
    return grads, d_inputs


def _states(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute all hidden states in both directions. `tape` records activations for backprop."""
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["state"].shape[-1]
    states = np.empty((n_steps, 2, hidden_size, n_windows), inputs.dtype)
    for direction, order in enumerate((range(n_steps), reversed(range(n_steps)))):
        state = np.zeros((hidden_size, n_windows), inputs.dtype)
        for step in order:
            input_proj = weights["input"][direction] @ inputs[step]
            input_proj += weights["gate_bias"][direction]
            state_proj = weights["state"][direction] @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            if tape is not None:
                tape.append(
                    (
                        direction,
                        step,
                        state,
                        update,
                        reset,
                        state_proj[-hidden_size:],
                        candidate,
                    )
                )
            state = np.add(
                state, update * (candidate - state), out=states[step, direction]
            )
    return states.reshape(n_steps, 2 * hidden_size, n_windows)


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    energy = weights["attention"] @ states
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("tw,thw->hw", attention, states)
