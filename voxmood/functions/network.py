"""Hyperparameters and fitted model for a softmax classifier with one hidden layer."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from voxmood.functions.arrow import to_matrix

ROWS_PER_MATMUL = 2048
_UINT_BY_ITEMSIZE = {4: np.dtype(np.uint32), 8: np.dtype(np.uint64)}


class Activation(NamedTuple):
    """An activation function with in-place forward and backward passes for training.

    ``in_place(sums, zeros)`` applies the activation to ``sums``. ``backward(errors, outputs, spare)``
    multiplies ``errors`` by the activation's derivative, and may overwrite the other two arrays.
    """

    output: Callable[[np.ndarray], np.ndarray]
    in_place: Callable[[np.ndarray, np.ndarray], None]
    backward: Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def _relu_in_place(sums: np.ndarray, zeros: np.ndarray) -> None:
    """Apply ReLU using a zero array, since NumPy does not vectorise ``maximum`` with a scalar."""
    np.maximum(sums, zeros, out=sums)


def _relu_backward(errors: np.ndarray, outputs: np.ndarray, spare: np.ndarray) -> None:
    """Apply the 0/1 ReLU derivative on integer views to avoid a slow cast from booleans."""
    uint_dtype = _UINT_BY_ITEMSIZE[errors.itemsize]
    errors = errors.view(uint_dtype)
    derivatives = outputs.view(uint_dtype)
    errors *= np.sign(derivatives, derivatives)


def _tanh_in_place(sums: np.ndarray, zeros: np.ndarray) -> None:
    np.tanh(sums, out=sums)


def _tanh_backward(errors: np.ndarray, outputs: np.ndarray, spare: np.ndarray) -> None:
    errors *= np.subtract(1, np.square(outputs, out=outputs), out=outputs)


def _logistic_in_place(sums: np.ndarray, zeros: np.ndarray) -> None:
    sums *= 0.5
    np.tanh(sums, out=sums)
    sums *= 0.5
    sums += 0.5


def _logistic_backward(
    errors: np.ndarray, outputs: np.ndarray, spare: np.ndarray
) -> None:
    errors *= np.subtract(outputs, np.square(outputs, out=spare), out=outputs)


ACTIVATIONS = {
    "relu": Activation(lambda z: np.maximum(z, 0), _relu_in_place, _relu_backward),
    "tanh": Activation(np.tanh, _tanh_in_place, _tanh_backward),
    "logistic": Activation(
        lambda z: 0.5 + 0.5 * np.tanh(0.5 * z), _logistic_in_place, _logistic_backward
    ),
}


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters. The defaults define the baseline model.

    Training stops early when the loss fails to improve by ``tolerance`` for more than ``patience``
    consecutive epochs. With the ``adaptive`` schedule, ``sgd`` first continues at progressively
    lower learning rates. ``alpha`` is the L2 regularisation strength.
    """

    hidden_units: int = 100
    activation: str = "relu"
    solver: str = "adam"
    alpha: float = 1e-4
    batch_size: int = 200
    learning_rate: float = 1e-3
    schedule: str = "constant"
    momentum: float = 0.9
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    max_epochs: int = 200
    tolerance: float = 1e-4
    patience: int = 10
    seed: int = 0

    def __post_init__(self):
        choices = {
            "activation": tuple(ACTIVATIONS),
            "solver": ("adam", "sgd"),
            "schedule": ("constant", "adaptive"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        for name in ("hidden_units", "batch_size", "learning_rate", "max_epochs"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    def effective(self) -> "NetworkSettings":
        """Return a copy with unused solver settings reset, so equivalent configs compare equal."""
        unused_fields = (
            ("schedule", "momentum") if self.solver == "adam" else ("betas", "epsilon")
        )
        return replace(
            self, **{name: getattr(NetworkSettings, name) for name in unused_fields}
        )


BASELINE_NETWORK = NetworkSettings()
FINAL_NETWORK = NetworkSettings(
    hidden_units=360, alpha=1e-3, batch_size=32, schedule="adaptive"
)


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted network with its scaler and class labels. Expects unscaled features."""

    activation: str
    classes: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @property
    def input_width(self) -> int:
        return len(self.centre)

    @property
    def size_in_bytes(self) -> int:
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    @np.errstate(all="ignore")
    def classify(self, features: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Predict each row's class (first on ties) and probability, or nulls for non-finite rows."""
        logits = np.empty((len(features), len(self.classes)))
        for start in range(0, len(features), ROWS_PER_MATMUL):
            batch_slice = slice(start, start + ROWS_PER_MATMUL)
            inputs = (features[batch_slice] - self.centre) / self.spread
            pre_activations = inputs @ self.hidden_weights + self.hidden_bias
            hidden = ACTIVATIONS[self.activation].output(pre_activations)
            logits[batch_slice] = hidden @ self.output_weights + self.output_bias
        invalid_mask = ~np.isfinite(features).all(axis=1)
        class_indices = pa.array(logits.argmax(axis=1), mask=invalid_mask)
        probability = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.array(self.classes, pa.string()).take(class_indices), pa.array(
            probability, mask=invalid_mask
        )

    def to_row(self) -> dict[str, Any]:
        """Serialise the model as a row of the models table."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_row(cls, row: dict[str, Any]) -> "Classifier":
        return cls.from_table(pa.Table.from_pylist([row]))

    @classmethod
    def from_table(cls, models: pa.Table, row_index: int = 0) -> "Classifier":
        def read_vector(column: str) -> np.ndarray:
            return np.array(models[column][row_index].values)

        def read_matrix(column: str, bias_column: str) -> np.ndarray:
            return to_matrix(
                models[column][row_index].values, len(read_vector(bias_column))
            ).copy()

        return cls(
            activation=models["activation"][row_index].as_py(),
            classes=tuple(models["classes"][row_index].as_py()),
            centre=read_vector("centre"),
            spread=read_vector("spread"),
            hidden_weights=read_matrix("hidden_weights", "hidden_bias"),
            hidden_bias=read_vector("hidden_bias"),
            output_weights=read_matrix("output_weights", "output_bias"),
            output_bias=read_vector("output_bias"),
        )
