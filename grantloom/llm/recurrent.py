"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The batch dimension (one entry per window) is the last axis, so every time step operates on long contiguous rows. Both
directions are computed together: the axis before the features is the direction, and index 1 is the reversed sequence.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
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
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Run the forward pass on `inputs` of shape (steps, features, batch), returning the logits and a backward function.

    The backward function maps the loss gradient with respect to the logits to the weight and input gradients.
    """
    steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    cache = []
    for step in range(steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset, update = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        states[step + 1] = states[step] + update * (candidate - states[step])
        cache.append((reset, update, candidate, hidden_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    step_logits = weights["output"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_outputs = weights["output"][:, None] * grad_step_logits[:, None]
        grad_outputs += weights["attention"][:, None] * grad_scores[:, None]
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, steps, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        grad_hidden = 0
        for step in reversed(range(steps)):
            reset, update, candidate, candidate_hidden_proj = cache[step]
            grad_hidden = grad_hidden + grad_states[step]
            grad_candidate = grad_hidden * update * (1 - candidate**2)
            grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_hidden * (candidate - states[step]) * update * (1 - update)
            )
            grad_input_proj[step] = np.concatenate(
                [grad_candidate, grad_reset, grad_update], axis=1
            )
            grad_hidden_proj[step] = np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update], axis=1
            )
            grad_hidden = (
                grad_hidden * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj[step]
            )
        gradients = {
            "input": (grad_input_proj @ bidir_inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", outputs, grad_scores),
            "output": np.einsum("sfw,sw->f", outputs, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].swapaxes(1, 2) @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
