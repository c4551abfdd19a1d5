"""Forward pass of the attention network for a single batch within a task, based on Lim et al. (2021).

The encoded products and scaled totals of an order history pass through gated variable selection, an LSTM and
self-attention. Four output heads produce one logit per product and the three predictions in ``PREDICTION_TO_TARGET``.
"""

import numpy as np

from basketcast.columns import PAD_NO

OUTPUT_HEADS = ("products", "skus", "qty", "days")
ATTENTION_HEADS = 4
NORM_EPSILON = 1e-5
# Regression outputs are clipped to this lower bound.
ESTIMATE_FLOOR = 0.0

# Maps each layer name to its (output, input) dimensions.
WeightLayout = dict[str, tuple[int, int]]


def build_weight_layout(n_products: int, hidden_size: int) -> WeightLayout:
    """Return the layer shapes for the given number of products and hidden size."""
    if hidden_size % ATTENTION_HEADS:
        raise ValueError(f"the width must be a multiple of {ATTENTION_HEADS}")
    layout = {
        "embedding": (n_products, hidden_size),
        "encoder": (hidden_size, 1),
        "mix": (2, 2 * hidden_size),
    }
    layout |= {
        f"lstm.{name}": (4 * hidden_size, hidden_size) for name in ("input", "state")
    }
    layout |= {
        f"attention.{name}": (hidden_size, hidden_size)
        for name in ("query", "key", "value", "out")
    }
    for name, input_factor, inner_factor in (
        ("basket", 1, 1),
        ("amount", 1, 1),
        ("enrich", 1, 2),
        ("fuse", 2, 2),
    ):
        layout |= {
            f"{name}.fc1": (inner_factor * hidden_size, input_factor * hidden_size),
            f"{name}.fc2": (hidden_size, inner_factor * hidden_size),
        }
        layout |= {
            f"{name}.gate": (hidden_size, hidden_size),
            f"{name}.norm": (hidden_size, 1),
        }
    layout["fuse.skip"] = (hidden_size, 2 * hidden_size)
    for name in OUTPUT_HEADS:
        inner_size, n_outputs = (
            (hidden_size // 2, n_products)
            if name == "products"
            else (hidden_size // 4, 1)
        )
        layout |= {
            f"{name}.hidden": (inner_size, hidden_size),
            f"{name}.out": (n_outputs, inner_size),
        }
    return layout


def count_weights(layout: WeightLayout) -> int:
    """Return the length of the flat vector that holds all weight matrices and biases."""
    return sum(n_outputs * (n_inputs + 1) for n_outputs, n_inputs in layout.values())


def split_weights(
    flat_weights: np.ndarray, layout: WeightLayout
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views into the flat vector."""
    views, start = {}, 0
    for name, (n_outputs, n_inputs) in layout.items():
        bias_start = start + n_outputs * n_inputs
        views[name] = (
            flat_weights[start:bias_start].reshape(n_outputs, n_inputs),
            flat_weights[bias_start : bias_start + n_outputs],
        )
        start = bias_start + n_outputs
    return views


class ForwardPass:
    """Evaluates the network's layers with a given set of weights."""

    def __init__(self, flat_weights: np.ndarray, layout: WeightLayout):
        self._weights = split_weights(flat_weights, layout)

    def head_inputs(self, products: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
        """Return the activations that feed the final layer of each head in ``OUTPUT_HEADS``, one row per history."""
        states = self._lstm(self._select_inputs(products.swapaxes(0, 1), totals.T))
        fused = self._block(
            "fuse",
            np.concatenate(
                [states[-1], self._block("enrich", self._attend(states))], -1
            ),
        )
        return [
            np.maximum(self._linear(f"{name}.hidden", fused), 0)
            for name in OUTPUT_HEADS
        ]

    def outputs(self, products: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
        """Return the product logits and regression predictions for each history."""
        logits, *predictions = map(
            self._linear,
            (f"{name}.out" for name in OUTPUT_HEADS),
            self.head_inputs(products, totals),
        )
        return [logits, np.maximum(np.concatenate(predictions, -1), ESTIMATE_FLOOR)]

    def _linear(self, name: str, x: np.ndarray) -> np.ndarray:
        weight, bias = self._weights[name]
        y = x.reshape(-1, x.shape[-1]) @ weight.T
        y += bias
        return y.reshape(*x.shape[:-1], -1)

    def _block(self, name: str, x: np.ndarray) -> np.ndarray:
        """Apply a gated residual block: norm(o * sigmoid(gate(o)) + skip(x)), where o = fc2(elu(fc1(x)))."""
        hidden = self._linear(f"{name}.fc1", x)
        out = self._linear(
            f"{name}.fc2", np.maximum(hidden, np.exp(np.minimum(hidden, 0)) - 1)
        )
        residual = (
            self._linear(f"{name}.skip", x) if f"{name}.skip" in self._weights else x
        )
        pre_norm = out * _sigmoid(self._linear(f"{name}.gate", out)) + residual
        centered = pre_norm - pre_norm.mean(-1, keepdims=True)
        scale, shift = self._weights[f"{name}.norm"]
        return (
            centered
            / np.sqrt(np.square(centered).mean(-1, keepdims=True) + NORM_EPSILON)
            * scale[:, 0]
            + shift
        )

    def _select_inputs(self, products: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the basket and amount encodings for each time step.

        Histories overlap, so the steps are deduplicated to encode each order only once.
        """
        steps = np.column_stack(
            [products.reshape(totals.size, -1), totals.ravel()]
        ).astype(np.float64, order="C")
        unique_steps, inverse_indices = np.unique(
            steps.view(f"V{steps.strides[0]}"), return_inverse=True
        )
        unique_steps = unique_steps.view(np.float64).reshape(-1, steps.shape[1])
        product_indices = unique_steps[:, :-1].astype(products.dtype)

        pooled = np.einsum(
            "bs,bsw->bw",
            (product_indices != PAD_NO) / product_indices.shape[1],
            self._weights["embedding"][0][product_indices],
        )
        basket = self._block("basket", pooled)
        amount = self._block("amount", self._linear("encoder", unique_steps[:, -1:]))
        selection_weights = _softmax(
            self._linear("mix", np.concatenate([basket, amount], -1))
        )
        return (basket * selection_weights[:, :1] + amount * selection_weights[:, 1:])[
            inverse_indices.reshape(totals.shape)
        ]

    def _lstm(self, x: np.ndarray) -> np.ndarray:
        """Run an LSTM from a zero initial state and return all hidden states. The first axis is time."""
        hidden = cell = np.zeros_like(x[0])
        states = []
        for step_input in self._linear("lstm.input", x):
            input_gate, forget_gate, candidate, output_gate = np.split(
                step_input + self._linear("lstm.state", hidden), 4, axis=-1
            )
            cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = _sigmoid(output_gate) * np.tanh(cell)
            states.append(hidden)
        return np.stack(states)

    def _attend(self, states: np.ndarray) -> np.ndarray:
        """Apply multi-head attention over all steps, querying only the last because no other output is used."""
        _, n_samples, hidden_size = states.shape

        def project_heads(name: str, x: np.ndarray) -> np.ndarray:
            projected = self._linear(f"attention.{name}", x)
            return projected.reshape(
                -1, n_samples, ATTENTION_HEADS, hidden_size // ATTENTION_HEADS
            ).transpose(1, 2, 0, 3)

        attention_weights = _softmax(
            project_heads("query", states[-1:])
            @ project_heads("key", states).mT
            * (hidden_size // ATTENTION_HEADS) ** -0.5
        )
        return self._linear(
            "attention.out",
            (attention_weights @ project_heads("value", states)).reshape(
                n_samples, hidden_size
            ),
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    exp_x = np.exp(x - x.max(-1, keepdims=True))
    return exp_x / exp_x.sum(-1, keepdims=True)
