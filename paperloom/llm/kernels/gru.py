"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network reads and predicts units, numbered ``class * class_size + member``. The probability of a unit is that of
its class times that of the member within it, which costs two small softmaxes and not one large one.

Sequences are laid side by side in lanes and read a window of steps at a time. Arrays hold features before lanes, so
that gates are contiguous and softmaxes run across whole rows.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from paperloom.llm.kernels.arrays import lengths_to_offsets

# The unit that ends a text. It is also the input before a text's first unit, and clears the state.
END = 0
_SCORING_LANES = 256
_SCORING_CELLS = 8192


@dataclass(frozen=True)
class ModelShape:
    n_classes: int = 32
    class_size: int = 32
    embedding: int = 16
    hidden: int = 16

    @property
    def n_units(self) -> int:
        return self.n_classes * self.class_size


class Weights:
    """Named views of one flat ``vector``, which is what gets optimised, averaged and sent around.

    ``gates`` turns a column of the state, the input's embedding and a one into four blocks: the reset gates, the update
    gates, and the input's and the state's shares of the proposed state. One product thus does all of a step's sums.
    """

    def __init__(self, shape: ModelShape, vector: np.ndarray | None = None):
        layout = [
            (shape.n_units, shape.embedding),
            (4 * shape.hidden, shape.hidden + shape.embedding + 1),
            (shape.n_classes, shape.hidden),
            (shape.n_classes, 1),
            (shape.n_classes, shape.class_size, shape.hidden),
            (shape.n_classes, shape.class_size, 1),
        ]
        cuts = np.cumsum(list(map(math.prod, layout)))
        self.shape = shape
        self.vector = np.zeros(cuts[-1], np.float32) if vector is None else vector
        parts = map(np.reshape, np.split(self.vector, cuts[:-1]), layout)
        (
            self.embedding,
            self.gates,
            self.to_class,
            self.class_bias,
            self.to_member,
            self.member_bias,
        ) = parts

    def separate_shares(self) -> None:
        """Clear the weights from the state to the input's share of the proposal, and from the input to the state's."""
        size = self.shape.hidden
        self.gates[2 * size : 3 * size, :size] = self.gates[3 * size :, size:] = 0

    @classmethod
    def initial(cls, shape: ModelShape, frequencies: np.ndarray, seed: int) -> Self:
        """Weights that predict each unit in proportion to its frequency, whatever came before."""
        weights = cls(shape)
        random = np.random.default_rng(seed)
        weights.embedding[:] = random.normal(
            0, shape.embedding**-0.5, weights.embedding.shape
        )
        weights.gates[:, :-1] = random.normal(
            0, shape.hidden**-0.5, weights.gates[:, :-1].shape
        )
        weights.separate_shares()
        # Update gates start with memories of different lengths, from one step to about twenty.
        weights.gates[shape.hidden : 2 * shape.hidden, -1] = np.linspace(
            -1, 3, shape.hidden
        )
        by_class = frequencies.reshape(shape.n_classes, -1) + 1e-9
        weights.class_bias[:, 0] = np.log(by_class.sum(1) / by_class.sum())
        weights.member_bias[:, :, 0] = np.log(by_class / by_class.sum(1, keepdims=True))
        return weights


class _ForwardPass:
    """The forward pass over a window of inputs, with what its backward pass needs."""

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        (n_steps, n_lanes), size = inputs.shape, len(state)
        self.weights = weights
        self.inputs = inputs
        self.continues = (inputs != END).astype(state.dtype)
        self.columns = np.ones((n_steps, weights.gates.shape[1], n_lanes), state.dtype)
        self.columns[:, size:-1] = weights.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        self.gates = np.empty((n_steps, 4 * size, n_lanes), state.dtype)
        self.after = np.empty((n_steps, size, n_lanes), state.dtype)
        # The logistic function of x is (1 + tanh(x / 2)) / 2. The inner half is taken of the weights, once.
        halved = weights.gates.copy()
        halved[: 2 * size] /= 2
        one, half = np.array([1, 0.5], state.dtype)
        steps = (
            self.columns,
            self.columns[:, :size],
            self.gates,
            self.gates[:, : 2 * size],
            self.after,
            self.continues,
        )
        for column, before, gates, switches, after, continues, *blocks in zip(
            *steps, *np.hsplit(self.gates, 4)
        ):
            reset, update, proposal, recalled = blocks
            np.multiply(state, continues, out=before)
            np.dot(halved, column, out=gates)
            np.tanh(switches, out=switches)
            switches += one
            switches *= half
            proposal += np.multiply(reset, recalled, out=after)
            np.tanh(proposal, out=proposal)
            state = np.subtract(before, proposal, out=after)
            state *= update
            state += proposal

    def backward(self, d_after: np.ndarray, gradient: Weights) -> None:
        size = self.weights.shape.hidden
        transposed = self.weights.gates[:, :-1].T.copy()
        d_embedded = np.empty((self.weights.shape.embedding, *self.inputs.shape))
        d_gates, carried = np.empty_like(self.gates[0]), 0
        d_reset, d_update, d_proposal, d_recalled = np.split(d_gates, 4)
        for step in reversed(range(len(self.inputs))):
            reset, update, proposal, recalled = self.gates[step].reshape(4, size, -1)
            d_state = d_after[step] + carried
            d_kept = d_state * update
            d_state -= d_kept
            np.multiply(d_state, 1 - proposal * proposal, out=d_proposal)
            np.multiply(d_state, self.after[step] - proposal, out=d_update)
            np.multiply(d_proposal, reset, out=d_recalled)
            np.multiply(d_proposal - d_recalled, reset * recalled, out=d_reset)
            gradient.gates += d_gates @ self.columns[step].T
            d_column = transposed @ d_gates
            d_embedded[:, step] = d_column[size:]
            carried = (d_kept + d_column[:size]) * self.continues[step]
        gradient.separate_shares()
        units = self.inputs.ravel().astype(np.intp)
        for column, values in zip(gradient.embedding.T, d_embedded):
            column[:] = np.bincount(units, values.ravel(), len(column))


class _FactoredSoftmax:
    """The output layer over a window. Its cells are sorted by class, so that a class is one matrix product."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        shape = weights.shape
        self.weights = weights
        self.window_shape = targets.shape
        classes, members = np.divmod(targets.ravel(), shape.class_size)
        self.order = np.argsort(classes, kind="stable")
        self.classes, self.members = classes[self.order], members[self.order]
        self.states = (
            states.transpose(0, 2, 1).reshape(-1, shape.hidden).take(self.order, axis=0)
        )
        cuts = lengths_to_offsets(
            np.bincount(classes, minlength=shape.n_classes)
        ).tolist()
        self.cells_by_class = [
            (no, slice(a, b)) for no, (a, b) in enumerate(pairwise(cuts)) if a < b
        ]
        self.class_odds = weights.to_class @ self.states.T
        self.class_odds += weights.class_bias
        self.member_odds = np.empty((shape.class_size, targets.size), states.dtype)
        for no, cells in self.cells_by_class:
            self.member_odds[:, cells] = (
                weights.to_member[no] @ self.states[cells].T + weights.member_bias[no]
            )
        self.log_likelihoods = np.empty(targets.shape)
        self.log_likelihoods.ravel()[self.order] = _softmax(
            self.class_odds, self.classes
        ) + _softmax(self.member_odds, self.members)

    def backward(self, gradient: Weights) -> np.ndarray:
        weights = self.weights
        every_cell = np.arange(len(self.order))
        self.class_odds[self.classes, every_cell] -= 1
        self.member_odds[self.members, every_cell] -= 1
        gradient.to_class[:] = self.class_odds @ self.states
        gradient.class_bias[:, 0] = self.class_odds.sum(1)
        d_sorted = self.class_odds.T @ weights.to_class
        for no, cells in self.cells_by_class:
            errors = self.member_odds[:, cells]
            gradient.to_member[no] = errors @ self.states[cells]
            gradient.member_bias[no, :, 0] = errors.sum(1)
            d_sorted[cells] += errors.T @ weights.to_member[no]
        d_states = np.empty_like(d_sorted)
        d_states[self.order] = d_sorted
        return np.ascontiguousarray(
            d_states.reshape(*self.window_shape, -1).transpose(0, 2, 1)
        )


def window_gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """A window's mean loss, its gradient with the incoming state held fixed, and the outgoing state."""
    gradient = Weights(weights.shape, np.zeros_like(weights.vector))
    recurrence = _ForwardPass(weights, inputs, state)
    output = _FactoredSoftmax(weights, recurrence.after, targets)
    recurrence.backward(output.backward(gradient), gradient)
    return (
        -output.log_likelihoods.mean(),
        gradient.vector / targets.size,
        recurrence.after[-1],
    )


def train(
    start: Weights, units: np.ndarray, window: int, n_steps: int, learning_rate: float
) -> Weights:
    """One pass of truncated backpropagation over texts that follow each other in ``units``, in about ``n_steps``.

    The state is carried from window to window, but gradients stop at a window's start. Steps follow Adam.
    """
    weights = Weights(start.shape, start.vector.copy())
    n_lanes = math.ceil(len(units) / (window * n_steps))
    lanes = (n_lanes, math.ceil(len(units) / n_lanes))
    inputs, targets = (
        np.resize(part, lanes).T.copy() for part in (np.roll(units, 1), units)
    )
    state = np.zeros((weights.shape.hidden, n_lanes), np.float32)
    momentum, energy = np.zeros((2, len(weights.vector)), np.float32)
    for step, at in enumerate(range(0, len(inputs), window), start=1):
        _, gradient, state = window_gradient(
            weights, inputs[at : at + window], targets[at : at + window], state
        )
        momentum += 0.1 * (gradient - momentum)
        energy += 0.01 * (gradient * gradient - energy)
        rate = learning_rate * (1 - at / len(inputs)) / (1 - 0.9**step)
        # The floor under the divisor keeps a weight that few tokens touch from taking full steps on noise.
        weights.vector -= (
            rate
            * momentum
            / (np.sqrt(energy / (1 - 0.99**step)) + 1 / (window * n_lanes))
        )
    return weights


def log_likelihoods(
    weights: Weights, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log probability of each whole text, with its state carried through all its windows."""
    lengths = np.diff(offsets)
    totals = np.zeros(len(offsets) - 1)
    longest_first = np.argsort(-lengths, kind="stable")
    for texts in np.split(
        longest_first, range(_SCORING_LANES, len(lengths), _SCORING_LANES)
    ):
        state = np.zeros((weights.shape.hidden, len(texts)), weights.vector.dtype)
        done = 0
        while len(texts := texts[lengths[texts] > done]):
            steps = np.arange(
                done, min(done + _SCORING_CELLS // len(texts), lengths[texts[0]])
            )[:, None]
            at = offsets[texts] + np.minimum(steps, lengths[texts] - 1)
            states = _ForwardPass(weights, units[at - 1], state[:, : len(texts)]).after
            cells = _FactoredSoftmax(weights, states, units[at]).log_likelihoods
            totals[texts] += cells.sum(0, where=steps < lengths[texts])
            state, done = states[-1], done + len(steps)
    return totals


def _softmax(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Turn each column of log odds into probabilities, in place, and return the logarithms of the chosen ones."""
    odds -= odds.max(0)
    picked = odds[chosen, np.arange(len(chosen))]
    totals = np.exp(odds, out=odds).sum(0)
    odds /= totals
    return picked - np.log(totals)
