"""A gated recurrent language model with a class-factored softmax, as a task runs it in NumPy.

A symbol's probability is that of its class times its own within the class, so a token costs two
small softmaxes instead of one over the vocabulary. Many sequences advance side by side as lanes;
arrays are laid out as (step, unit, lane).
"""

from __future__ import annotations

from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from fleetlake.llm.arrays import counts_to_offsets

_SCORING_BATCH_SIZE = 8192
_ADAM_DECAYS = 0.9, 0.99
# Keeps the exponentials and their sums within single precision.
_MAX_LOGIT = 40


class ModelLayout(NamedTuple):
    """The model's width, where each class's symbols start, and the symbol that ends a document."""

    units: int
    class_bounds: np.ndarray
    end_symbol: int

    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the :class:`Weights`. The last column of a layer is its bias."""
        n_symbols = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        units = self.units
        layers = [(rows, units + 1) for rows in (3 * units, n_classes, n_symbols)]
        return [(n_symbols, units), (3 * units, units), *layers]


class Weights(NamedTuple):
    """Views of one flat vector. The gates are stacked as update, reset and candidate."""

    embedding: np.ndarray
    from_state: np.ndarray
    from_input: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """What the forward pass over a window leaves for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    after: np.ndarray


class _Softmax:
    """For each token, a softmax over the rows of ``layer`` between the two bounds around its own.

    Tokens come sorted by their ``wanted`` row. All their odds lie in one array, so that only the
    matrix products are made group by group.
    """

    def __init__(
        self,
        layer: np.ndarray,
        bounds: np.ndarray,
        states: np.ndarray,
        wanted: np.ndarray,
    ) -> None:
        self._layer = layer
        self._states = states
        self._groups = []
        firsts = np.searchsorted(wanted, bounds)
        starts = counts_to_offsets(np.repeat(np.diff(bounds), np.diff(firsts)))
        self._wanted = starts[:-1] + wanted - np.repeat(bounds[:-1], np.diff(firsts))
        self._odds = np.zeros(starts[-1], dtype=layer.dtype)
        spans = (
            starmap(slice, pairwise(at.tolist()))
            for at in (bounds, firsts, starts[firsts])
        )
        for rows, tokens, cells in zip(*spans):
            if (width := rows.stop - rows.start) > 1 and tokens.stop > tokens.start:
                odds = self._odds[cells].reshape(-1, width)
                np.matmul(states[tokens], layer[rows].T, out=odds)
                self._groups.append((rows, tokens, odds))
        np.exp(self._odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=self._odds), out=self._odds)
        self._sums = np.add.reduceat(self._odds, starts[:-1])

    def log_probabilities(self) -> np.ndarray:
        """The log probability of each token's wanted row."""
        return np.log(self._odds[self._wanted]) - np.log(self._sums)

    def backward(self, slopes: np.ndarray) -> np.ndarray:
        """Write the loss's gradient by the layer to ``slopes``; return that by the states."""
        self._odds[self._wanted] -= self._sums
        scale = (1 / self._sums)[:, None]
        scaled = self._states * scale
        by_states = np.zeros_like(self._states[:, :-1])
        for rows, tokens, errors in self._groups:
            np.matmul(errors.T, scaled[tokens], out=slopes[rows])
            np.matmul(errors, self._layer[rows, :-1], out=by_states[tokens])
        return np.multiply(by_states, scale, out=by_states)


def unpack_weights(layout: ModelLayout, vector: np.ndarray) -> Weights:
    """Name the parts of a flat vector of parameters or gradients."""
    shapes = layout.shapes()
    parts = np.split(vector, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def initial_parameters(layout: ModelLayout, frequencies: np.ndarray) -> np.ndarray:
    """Random input and recurrent weights under output layers that give just the ``frequencies``."""
    vector = np.zeros(
        sum(np.prod(shape) for shape in layout.shapes()), dtype=np.float32
    )
    weights = unpack_weights(layout, vector)
    random = np.random.default_rng(0)
    weights.embedding[:] = random.normal(0, 0.5, weights.embedding.shape)
    for layer in (weights.from_input[:, :-1], weights.from_state):
        layer[:] = random.normal(0, layout.units**-0.5, layer.shape)
    of_classes = np.add.reduceat(frequencies, layout.class_bounds[:-1])
    weights.to_class[:, -1] = np.log(of_classes / of_classes.sum())
    weights.to_symbol[:, -1] = np.log(
        frequencies / of_classes.repeat(np.diff(layout.class_bounds))
    )
    return vector


class Network:
    """The model with one set of ``parameters``, which :meth:`train` changes in place."""

    def __init__(self, layout: ModelLayout, parameters: np.ndarray) -> None:
        self.layout, self.parameters = layout, parameters
        self._weights = unpack_weights(layout, parameters)
        self._gradient = np.zeros_like(parameters)
        self._slopes = unpack_weights(layout, self._gradient)
        self._moments = np.zeros((2, len(parameters)), parameters.dtype)
        self._n_updates = 0

    def zero_state(self, n_lanes: int) -> np.ndarray:
        """The state in which every document begins."""
        return np.zeros((self.layout.units, n_lanes), dtype=self.parameters.dtype)

    def train(
        self, symbols: np.ndarray, n_lanes: int, window: int, learning_rate: float
    ) -> None:
        """Learn from documents laid end to end, by backpropagation truncated at each window.

        The stream is cut into lanes, and each lane's state is carried from window to window.
        """
        n_lanes = min(n_lanes, -(-len(symbols) // window))
        targets, inputs = (
            np.resize(stream, (n_lanes, -(-len(symbols) // n_lanes))).T.copy()
            for stream in (symbols, np.roll(symbols, 1))
        )
        state = self.zero_state(n_lanes)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            self._adam_step(gradient, learning_rate)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability of each document, its state carried from start to end."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        state, done = self.zero_state(len(lengths)), 0
        while n_lanes := np.count_nonzero(lengths > done):
            steps = np.arange(
                done, min(done + 1 + _SCORING_BATCH_SIZE // n_lanes, lengths[0])
            )[:, None]
            places = starts[:n_lanes] + steps
            after = self._forward(
                inputs.take(places, mode="clip"), state[:, :n_lanes]
            ).after
            real = np.flatnonzero(steps < lengths[:n_lanes])
            targets = symbols[places.ravel()[real]]
            order = np.argsort(targets, kind="stable")
            both = self._softmaxes(
                _flatten_with_bias(after).take(real[order], axis=0), targets[order]
            )
            logs = both[0].log_probabilities() + both[1].log_probabilities()
            totals[longest_first[:n_lanes]] += np.bincount(
                real[order] % n_lanes, logs, n_lanes
            )
            state, done = after[-1], done + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of one window's summed cross-entropy, and the state that it ends in."""
        self._gradient.fill(0)
        slopes = self._slopes
        window = self._forward(inputs, state)
        order = np.argsort(targets, axis=None, kind="stable")
        states = _flatten_with_bias(window.after).take(order, axis=0)
        of_classes, of_symbols = self._softmaxes(states, targets.ravel()[order])
        by_target = of_classes.backward(slopes.to_class) + of_symbols.backward(
            slopes.to_symbol
        )
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        by_place = by_target.take(rank, axis=0)
        from_above = by_place.reshape(*targets.shape, -1).transpose(0, 2, 1)
        self._backward(inputs, window, np.ascontiguousarray(from_above), slopes)
        return self._gradient, window.after[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights = self._weights
        units = self.layout.units
        dtype = self.parameters.dtype
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.from_input[:, :-1] @ embedded.transpose(0, 2, 1)
        gates += weights.from_input[:, -1:]
        carried = (inputs != self.layout.end_symbol).astype(dtype)
        before, after = np.empty((2, len(inputs), *state.shape), dtype=dtype)
        recurrent = np.empty_like(gates)
        for keep, old, gate, fed_back, new in zip(
            carried, before, gates, recurrent, after
        ):
            np.matmul(
                weights.from_state, np.multiply(state, keep, out=old), out=fed_back
            )
            switches = gate[: 2 * units]
            candidate = gate[2 * units :]
            switches += fed_back[: 2 * units]
            # The logistic function of twice the input, which cannot overflow in this form.
            np.tanh(switches, out=switches)
            switches += 1
            switches *= 0.5
            candidate += np.multiply(switches[units:], fed_back[2 * units :], out=new)
            np.tanh(candidate, out=candidate)
            state = np.subtract(old, candidate, out=new)
            state *= switches[:units]
            state += candidate
        return _ForwardCache(embedded, carried, before, gates, recurrent, after)

    def _backward(
        self,
        inputs: np.ndarray,
        window: _ForwardCache,
        from_above: np.ndarray,
        slopes: Weights,
    ) -> None:
        """Go back through the window, overwriting its gates and feedback with their errors."""
        weights, units = self._weights, self.layout.units
        error = np.zeros_like(from_above[0])
        for step in reversed(range(len(inputs))):
            gate = window.gates[step]
            fed_back = window.recurrent[step]
            update = gate[:units]
            reset = gate[units : 2 * units]
            candidate = gate[2 * units :]
            error += from_above[step]
            straight = error * update
            error -= straight
            of_candidate = error * (1 - candidate * candidate)
            of_feedback = of_candidate * reset
            update *= 2 * error * (window.before[step] - candidate)
            reset[:] = of_feedback * fed_back[2 * units :] * (2 - 2 * reset)
            candidate[:] = of_candidate
            fed_back[: 2 * units], fed_back[2 * units :] = (
                gate[: 2 * units],
                of_feedback,
            )
            error = (weights.from_state.T @ fed_back + straight) * window.carried[step]

        slopes.from_state[:] = (
            window.recurrent @ window.before.transpose(0, 2, 1)
        ).sum(axis=0)
        slopes.from_input[:, :-1] = (window.gates @ window.embedded).sum(axis=0)
        slopes.from_input[:, -1] = window.gates.sum(axis=0).sum(axis=1)
        of_embedded = weights.from_input[:, :-1].T @ window.gates
        symbols = inputs.astype(np.intp)
        for unit, column in enumerate(slopes.embedding.T):
            column[:] = np.bincount(
                symbols.ravel(), of_embedded[:, unit].ravel(), len(column)
            )

    def _softmaxes(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[_Softmax, _Softmax]:
        """For tokens sorted by target, the softmax over classes and those within their classes."""
        bounds = self.layout.class_bounds
        weights = self._weights
        classes = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(targets, bounds))
        )
        return (
            _Softmax(weights.to_class, np.array([0, len(bounds) - 1]), states, classes),
            _Softmax(weights.to_symbol, bounds, states, targets),
        )

    def _adam_step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._n_updates += 1
        (mean, square), (mean_decay, square_decay) = self._moments, _ADAM_DECAYS
        # The floor keeps the moments of unused weights out of the slow subnormal numbers.
        gradient += 1e-12
        mean *= mean_decay
        mean += gradient
        square *= square_decay
        square += np.square(gradient, out=gradient)
        # The moments are held as decaying sums, which these factors turn into means.
        to_mean, to_square = (
            (1 - decay) / (1 - decay**self._n_updates) for decay in _ADAM_DECAYS
        )
        step = np.sqrt(square, out=gradient)
        step += 1e-2
        np.divide(mean, step, out=step)
        step *= learning_rate * to_mean / to_square**0.5
        self.parameters -= step


def _flatten_with_bias(states: np.ndarray) -> np.ndarray:
    """One row per step and lane, with a trailing 1 for the bias."""
    n_steps, units, n_lanes = states.shape
    rows = np.ones((n_steps, n_lanes, units + 1), dtype=states.dtype)
    rows[:, :, :-1] = states.transpose(0, 2, 1)
    return rows.reshape(-1, units + 1)
