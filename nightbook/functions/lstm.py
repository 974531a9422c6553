"""Forecasting model that runs inside Spark tasks: a single LSTM layer with a linear output.

The cell follows Hochreiter and Schmidhuber (1997), with the forget gate of Gers et al. (2000).
The optimiser is Adam (Kingma and Ba, 2015).
"""

import math
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import cycle
from typing import Any, Self

import numpy as np

from nightbook.schemas import WEIGHT_COLUMNS

_SEQUENCES_IN_CACHE = 32
_CACHE_LINE_BYTES = 64
_TILE_MULTIPLICATIONS = 1_000_000
_TILE_ROWS = 24
_TILE_TERMS = 448


class Lstm:
    """An LSTM network whose weights are views into one flat parameter vector.

    The vector holds the input, recurrent and bias rows of the gates, then the output weights and
    the output bias. Each gate row has four blocks of ``units``: input, forget, candidate, output.
    """

    def __init__(self, parameters: np.ndarray, units: int):
        self.parameters = parameters
        self.units = units
        self.gate_weights = parameters[: -units - 1].reshape(-1, 4 * units)
        self.output_weights = parameters[-units - 1 : -1]
        self.features = len(self.gate_weights) - units - 1

    @classmethod
    def random(cls, n_features: int, units: int, rng: np.random.Generator) -> Self:
        """Initialise with Glorot input/output weights, orthogonal recurrent weights, forget bias 1."""

        def glorot(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.uniform(-1, 1, fan_in * fan_out) * np.sqrt(
                6 / (fan_in + fan_out)
            )

        q, r = np.linalg.qr(rng.standard_normal((4 * units, units)))
        recurrent = (q * np.sign(np.diag(r))).T.ravel()
        bias = np.repeat([0.0, 1.0, 0.0, 0.0], units)
        parts = [
            glorot(n_features, 4 * units),
            recurrent,
            bias,
            glorot(units, 1),
            [0.0],
        ]
        return cls(np.concatenate(parts), units)

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Self:
        """Load a network from a model table row."""
        parts = [*(row[name] for name in WEIGHT_COLUMNS), [row["output_bias"]]]
        return cls(np.concatenate(parts), row["units"])

    def to_row(self) -> dict[str, Any]:
        """Serialise the network to a model table row."""
        blocks = [
            *np.split(self.gate_weights, [self.features, -1]),
            self.output_weights,
        ]
        weights = {
            name: block.ravel().tolist() for name, block in zip(WEIGHT_COLUMNS, blocks)
        }
        return {
            "units": self.units,
            **weights,
            "output_bias": float(self.parameters[-1]),
        }

    def astype(self, dtype: type) -> Self:
        """Return a copy with its parameters cast to ``dtype``."""
        parameters = _aligned_zeros(np.dtype(dtype), len(self.parameters))
        parameters[:] = self.parameters
        return type(self)(parameters, self.units)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict one value per sequence in ``x``, which has shape (sequences, steps, features)."""
        # Matrix kernels round partial blocks differently. Padding to a multiple of eight keeps each
        # output bitwise identical regardless of what else is in the batch.
        padded = np.concatenate([x, np.zeros((-len(x) % 8, *x.shape[1:]))])
        outputs = np.empty(len(padded))
        get_forward_pass = cache(partial(_ForwardPass, self))
        for start in range(0, len(x), _SEQUENCES_IN_CACHE):
            batch = padded[start : start + _SEQUENCES_IN_CACHE]
            outputs[start : start + len(batch)] = get_forward_pass(
                *batch.shape[:2]
            ).outputs(batch)
        return outputs[: len(x)]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the mean squared error gradient on ``x`` and ``y``, laid out like ``parameters``."""
        return _BackwardPass(self, *x.shape[:2]).gradient(x, y)


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so that no SIMD instruction spans two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _as_row_items(array: np.ndarray) -> np.ndarray:
    """View the last axis as a single item, which copies much faster than individual elements."""
    return array.view((np.void, array.shape[-1] * array.itemsize))[..., 0]


def _flatten_blocks(blocks: np.ndarray) -> np.ndarray:
    """View each contiguous block as a vector, which reduces per-operation overhead."""
    return blocks.reshape(len(blocks), -1)


def _runs(n_terms: int) -> Iterator[slice]:
    """Split a long sum into tile-sized slices. The last two are roughly equal in length."""
    start = 0
    while (remaining := n_terms - start) > _TILE_TERMS:
        length = min(_TILE_TERMS, math.ceil(remaining // 2 / 16) * 16)
        yield slice(start, start + length)
        start += length
    yield slice(start, n_terms)


class _ForwardPass:
    """Forward pass unrolled for a fixed batch shape, with the batch axis last in every array.

    Creating a step's arrays and slices costs as much as its arithmetic, so they are preallocated and
    reused across batches. Each step's ``states`` hold the input, output and forget gates, followed by
    the values they gate: the candidate, the tanh of the cell state and the previous cell state. This
    order lets a single operation cover adjacent blocks that need the same computation. Unless
    ``keep_states`` is set, each step overwrites the previous step's states.
    """

    def __init__(
        self, network: Lstm, count: int, steps: int, keep_states: bool = False
    ):
        self.network = network
        units = network.units
        width = len(network.gate_weights)
        zeros = partial(_aligned_zeros, network.parameters.dtype)
        self.inputs = zeros(steps + 1, width, count)
        self.inputs[:, -1] = 1
        self.hidden = self.inputs[1:, network.features : -1]
        self.states = states = zeros(steps + 1 if keep_states else 1, 6, units, count)
        self.weights = zeros(width, 4, units)
        self.written = zeros(units * count)
        preacts = states[:, :4].reshape(-1, 4 * units, count)
        cells = states[1:, 5] if keep_states else states[:, 5]
        blocks = map(_flatten_blocks, (preacts, states[:, :3], cells))
        step_views = cycle(
            zip(preacts, *blocks, (tuple(_flatten_blocks(state)) for state in states))
        )
        self.steps = list(zip(self.inputs, step_views, _flatten_blocks(self.hidden)))

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Compute the outputs for ``x`` using the network's current weights."""
        network = self.network
        weights = self.weights
        cell_update = self.written
        add = np.add
        multiply = np.multiply
        tanh = np.tanh
        half = np.array(0.5, weights.dtype)
        self.inputs[:-1, : network.features] = x.transpose(1, 2, 0)
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call covers all gates and cannot overflow.
        weights_by_gate = network.gate_weights.reshape(weights.shape)
        multiply(weights_by_gate.take([0, 3, 1, 2], 1, weights, "clip"), half, weights)
        weights[:, 3] = weights_by_gate[:, 2]
        apply_weights = weights.reshape(len(weights), -1).T.dot
        self.states[0, 5] = 0
        for inputs, (preacts, gates, sigmoids, cell, state), hidden in self.steps:
            input_gate, output_gate, forget_gate, candidate, cell_tanh, prev_cell = (
                state
            )
            apply_weights(inputs, preacts)
            tanh(gates, gates)
            add(multiply(sigmoids, half, sigmoids), half, sigmoids)
            add(
                multiply(forget_gate, prev_cell, cell),
                multiply(input_gate, candidate, cell_update),
                cell,
            )
            multiply(output_gate, tanh(cell, cell_tanh), hidden)
        weighted_hidden = network.output_weights[:, None] * self.hidden[-1]
        return weighted_hidden.sum(axis=0) + network.parameters[-1]


class _GateGradient:
    """Tiled product of ``inputs`` and ``d_preacts`` over all steps and sequences, written to ``out``.

    A single matrix multiplication would copy all of ``d_preacts`` twice and evict the network from
    the CPU cache. The tiles are small enough to be multiplied without those copies.
    """

    def __init__(self, inputs: np.ndarray, d_preacts: np.ndarray, out: np.ndarray):
        zeros, (steps, width, count) = partial(_aligned_zeros, out.dtype), inputs.shape
        padded = zeros(
            steps, count, width + -width % (_CACHE_LINE_BYTES // out.itemsize)
        )
        self.inputs = inputs.transpose(0, 2, 1)
        self.turned = padded[..., :width]
        right = padded.reshape(steps * count, -1)
        chunks = list(_runs(steps * count))
        rows = _as_row_items(d_preacts).T
        max_rows = _TILE_MULTIPLICATIONS // right[chunks[0]].size
        height = min(max_rows - max_rows % _TILE_ROWS, len(rows)) or len(rows)
        band = zeros(height, steps, count)
        products = zeros(2, height, right.shape[1])
        self.bands = []
        for start in range(0, len(rows), height):
            source = rows[start : start + height]
            target = out[:, start : start + height]
            left, (total, scratch) = band[: len(source)], products[:, : len(source)]
            first_tile, *other_tiles = [
                (_flatten_blocks(left)[:, chunk], right[chunk]) for chunk in chunks
            ]
            load_args = (_as_row_items(left), source)
            store_args = (target, total[:, :width].T)
            self.bands.append(
                (load_args, first_tile, other_tiles, total, scratch, store_args)
            )

    def compute(self) -> None:
        """Recompute the product from the current operand values, overwriting ``out``."""
        self.turned[:] = self.inputs
        for (
            load_args,
            first_tile,
            other_tiles,
            total,
            scratch,
            store_args,
        ) in self.bands:
            np.copyto(*load_args)
            np.matmul(*first_tile, total)
            for tile in other_tiles:
                total += np.matmul(*tile, scratch)
            np.copyto(*store_args)


class _BackwardPass:
    """Backpropagation through a ``_ForwardPass``, also using buffers reused across batches."""

    def __init__(self, network: Lstm, count: int, steps: int):
        self.network = network
        units = network.units
        width = len(network.gate_weights)
        self.forward = _ForwardPass(network, count, steps, keep_states=True)
        zeros = partial(_aligned_zeros, network.parameters.dtype)
        states = self.forward.states[:-1]
        self.result = zeros(len(network.parameters))
        self.carried = zeros(3, units, count)
        self.slopes = zeros(3 * units * count)
        # Once a step's gates have been used, they are overwritten by their pre-activation gradients.
        d_preacts = states[:, :4].reshape(steps, 4 * units, count)
        d_gate_weights = self.result[: -units - 1].reshape(width, -1)
        self.gate_gradient = _GateGradient(
            self.forward.inputs[:-1], d_preacts, d_gate_weights
        )
        blocks = map(
            _flatten_blocks,
            (states[:, :3], states[:, 3:], states[:, :2], states[:, 3:5]),
        )
        step_views = zip(*blocks, (tuple(_flatten_blocks(state)) for state in states))
        self.steps = list(zip(range(steps), step_views, d_preacts))[::-1]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Like ``Lstm.gradient``, but the returned buffer is overwritten by the next call."""
        network = self.network
        inputs = self.forward.inputs
        d_output = (self.forward.outputs(x) - y) * (2 / len(y))
        self._hand_back(d_output)
        self.gate_gradient.compute()
        self.result[-network.units - 1 :] = inputs[-1, network.features :] @ d_output
        return self.result

    def _hand_back(self, d_output: np.ndarray) -> None:
        """Backpropagate through time, replacing each gate with its pre-activation gradient."""
        network = self.network
        derivs = self.slopes
        one = np.ones((), self.slopes.dtype)
        add = np.add
        multiply = np.multiply
        square = np.square
        subtract = np.subtract
        d_hidden_matrix, (d_hidden, d_cell, d_cell_next) = self.carried[
            0
        ], _flatten_blocks(self.carried)
        input_deriv, output_deriv, forget_deriv = derivs.reshape(3, -1)
        apply_recurrent_weights = network.gate_weights[network.features : -1].dot
        np.outer(network.output_weights, d_output, d_hidden_matrix)
        d_cell_next.fill(0)
        for (
            step,
            (sigmoids, gated_values, io_gates, tanhs, state),
            d_preacts,
        ) in self.steps:
            forget_gate, candidate_deriv, cell_deriv = state[2:5]
            multiply(
                multiply(sigmoids, subtract(one, sigmoids, derivs), derivs),
                gated_values,
                derivs,
            )
            multiply(io_gates, subtract(one, square(tanhs, tanhs), tanhs), tanhs)
            add(d_cell_next, multiply(d_hidden, cell_deriv, cell_deriv), d_cell)
            multiply(d_cell, forget_gate, d_cell_next)
            multiply(input_deriv, d_cell, state[0])
            multiply(forget_deriv, d_cell, state[1])
            multiply(candidate_deriv, d_cell, state[2])
            multiply(output_deriv, d_hidden, state[3])
            if step:
                apply_recurrent_weights(d_preacts, d_hidden_matrix)


class RollingPredictor:
    """Daily sliding-window inference, with one network and series per row of ``parameters``.

    Each day belongs to ``steps`` overlapping sequences. They are all advanced together, so a network
    needs one matrix multiplication per day instead of one per day and sequence.
    """

    def __init__(self, parameters: np.ndarray, units: int, steps: int):
        self.gate_weights = parameters[:, : -units - 1].reshape(
            len(parameters), -1, 4 * units
        )
        self.output_weights = parameters[:, -units - 1 : -1]
        self.output_bias = parameters[:, -1]
        self.inputs = np.ones((len(parameters), steps, self.gate_weights.shape[1]))
        self.day, self.hidden, _ = np.split(self.inputs, [-units - 1, -1], axis=2)
        self.cell = np.zeros(self.hidden.shape)
        self.days_read = 0

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each network's output for its window in ``x``, which must slide one day per call."""
        steps = x.shape[1]
        for day_features in (x[:, -1:] if self.days_read else x).transpose(1, 0, 2):
            self._read(day_features, starting=self.days_read % steps)
            self.days_read += 1
        final_hidden = self.hidden[:, self.days_read % steps]
        return (final_hidden * self.output_weights).sum(axis=1) + self.output_bias

    def _read(self, day_features: np.ndarray, starting: int) -> None:
        """Reset slot ``starting`` for a new sequence, then advance all sequences by one day."""
        self.hidden[:, starting] = self.cell[:, starting] = 0
        self.day[:] = day_features[:, None]
        input_gate, forget_gate, candidate, output_gate = np.split(
            self.inputs @ self.gate_weights, 4, axis=2
        )
        input_gate, forget_gate, output_gate = (
            np.tanh(z * 0.5) * 0.5 + 0.5 for z in (input_gate, forget_gate, output_gate)
        )
        self.cell = forget_gate * self.cell + input_gate * np.tanh(candidate)
        self.hidden[:] = output_gate * np.tanh(self.cell)


class Adam:
    """Mini-batch Adam optimiser that updates a network in place."""

    def __init__(self, network: Lstm, learning_rate: float, batch_size: int):
        self.network = network
        self.learning_rate = learning_rate
        self.batch_size = batch_size
        zeros = partial(
            _aligned_zeros, network.parameters.dtype, len(network.parameters)
        )
        self.mean = zeros()
        self.square = zeros()
        self._spare = zeros()
        self.updates = 0
        self._unrolled = cache(partial(_BackwardPass, network))

    def run_epoch(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one epoch over the shuffled samples."""
        order = rng.permutation(len(y))
        for start in range(0, len(y), self.batch_size):
            batch = order[start : start + self.batch_size]
            self._update(
                self._unrolled(len(batch), x.shape[1]).gradient(x[batch], y[batch])
            )

    def _update(self, gradient: np.ndarray) -> None:
        """Apply one optimiser step, overwriting ``gradient`` as scratch space."""
        m = self.mean
        v = self.square
        scratch = self._spare
        self.updates += 1
        m += np.multiply(np.subtract(gradient, m, scratch), 0.1, scratch)
        v += np.multiply(
            np.subtract(np.square(gradient, scratch), v, scratch), 0.001, scratch
        )
        step_size = (
            self.learning_rate
            * (1 - 0.999**self.updates) ** 0.5
            / (1 - 0.9**self.updates)
        )
        divisor = np.add(np.sqrt(v, scratch), 1e-7, scratch)
        self.network.parameters -= np.divide(
            np.multiply(m, step_size, gradient), divisor, gradient
        )
