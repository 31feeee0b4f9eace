"""A small neural network that predicts a token from its left and right context."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from leaselake.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. `reach` tokens on each side are embedded and fed to one tanh layer.

    The output is a two-level hierarchical softmax (Goodman, 2001), over `groups` and then over the
    `members` of one group, so an exact probability needs only `groups + members` outputs.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    groups: int = 32
    members: int = 32

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, which is also the padding token ID for positions outside a text."""
        return self.groups * self.members

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each weight array in `Layers`, in field order."""
        return [
            (self.n_tokens + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.groups, self.hidden),
            (self.groups, self.members, self.hidden),
        ]


class Layers(NamedTuple):
    """Per-layer views of a flat vector. The last hidden unit is 1, so its weights act as biases."""

    embeddings: np.ndarray
    mixing: np.ndarray
    to_group: np.ndarray
    to_member: np.ndarray


class WindowNetwork:
    """Context-window network. Weights are stored in one vector so replicas are easy to average."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights

    @classmethod
    def untrained(
        cls, architecture: Architecture, token_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network to the smoothed unigram distribution of `token_counts`."""
        n_params = sum(map(math.prod, architecture.shapes))
        network = cls(architecture, np.zeros(n_params, np.float32))
        layers = network._layers(network.weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.mixing[:] = rng.normal(
            0, layers.mixing.shape[1] ** -0.5, layers.mixing.shape
        )
        smoothed = token_counts.reshape(architecture.groups, architecture.members) + 1.0
        layers.to_group[:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        layers.to_member[:, :, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token, given its row of `contexts`."""
        order = np.argsort(tokens)
        groups, members = np.divmod(tokens[order], self.architecture.members)
        _, _, group_probs, member_probs = self._forward(
            contexts[order], self._runs(groups)
        )
        idx = np.arange(len(tokens))
        log_probs = np.empty(len(tokens))
        log_probs[order] = np.log(
            group_probs[groups, idx].astype(np.float64) * member_probs[members, idx]
        )
        return log_probs

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the layout of `weights`."""
        order = np.argsort(tokens)
        idx = np.arange(len(tokens))
        groups, members = np.divmod(tokens[order], self.architecture.members)
        contexts = contexts[order]
        group_slices = self._runs(groups)
        inputs, hidden, group_errors, member_errors = self._forward(
            contexts, group_slices
        )
        group_errors[groups, idx] -= 1
        member_errors[members, idx] -= 1

        gradient = np.zeros_like(self.weights)
        layers = self._layers(self.weights)
        grads = self._layers(gradient)
        grads.to_group[:] = group_errors @ hidden.T
        hidden_errors = np.empty_like(hidden)
        for group, cols in group_slices:
            np.matmul(
                member_errors[:, cols], hidden[:, cols].T, out=grads.to_member[group]
            )
            np.matmul(
                layers.to_member[group].T,
                member_errors[:, cols],
                out=hidden_errors[:, cols],
            )
        hidden_errors += layers.to_group.T @ group_errors
        hidden_errors *= 1 - hidden * hidden
        grads.mixing[:] = hidden_errors @ inputs

        n_rows, embedding_dim = layers.embeddings.shape
        weights_by_dim = layers.mixing.reshape(
            len(hidden), -1, embedding_dim
        ).T.reshape(-1, len(hidden))
        context_ids = contexts.T.ravel()
        for dim, input_grads in enumerate(
            (weights_by_dim @ hidden_errors).reshape(embedding_dim, -1)
        ):
            grads.embeddings[:, dim] = np.bincount(context_ids, input_grads, n_rows)
        return gradient / len(tokens)

    def _layers(self, vector: np.ndarray) -> Layers:
        shapes = self.architecture.shapes
        bounds = pairwise(lengths_to_offsets([math.prod(shape) for shape in shapes]))
        return Layers(
            *(
                vector[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, shapes)
            )
        )

    def _runs(self, groups: np.ndarray) -> list[tuple[int, slice]]:
        offsets = np.searchsorted(
            groups, np.arange(self.architecture.groups + 1)
        ).tolist()
        return [
            (group, slice(start, end))
            for group, (start, end) in enumerate(pairwise(offsets))
            if start < end
        ]

    def _forward(self, contexts: np.ndarray, group_slices: list[tuple[int, slice]]):
        """Run the forward pass. Examples are columns sorted by group, for one matmul per group."""
        layers = self._layers(self.weights)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(layers.mixing @ inputs.T)
        hidden[-1] = 1
        member_logits = np.empty(
            (self.architecture.members, len(contexts)), hidden.dtype
        )
        for group, cols in group_slices:
            np.matmul(
                layers.to_member[group], hidden[:, cols], out=member_logits[:, cols]
            )
        return (
            inputs,
            hidden,
            _softmax(layers.to_group @ hidden),
            _softmax(member_logits),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits


class Trainer:
    """Trains a copy of a network with the Adam optimizer.

    The batch size grows with the number of examples seen. This reduces gradient noise like learning
    rate decay (Smith et al., 2018), without needing the total number of examples in advance.
    """

    _SMALLEST_BATCH, _LARGEST_BATCH, _SEEN_PER_BATCH = 64, 4096, 32

    def __init__(self, initial_network: WindowNetwork, learning_rate: float, seed: int):
        self.network = WindowNetwork(
            initial_network.architecture, initial_network.weights.copy()
        )
        self.n_seen = 0
        self._learning_rate = learning_rate
        self._n_steps = 0
        self._mean = np.zeros_like(initial_network.weights)
        self._square = np.zeros_like(initial_network.weights)
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, tokens: np.ndarray) -> None:
        """Train for one pass over the given examples, in shuffled mini-batches."""
        remaining = self._random.permutation(len(tokens))
        while len(remaining):
            batch_size = min(
                self._SMALLEST_BATCH + self.n_seen // self._SEEN_PER_BATCH,
                self._LARGEST_BATCH,
            )
            batch, remaining = np.split(
                remaining,
                [batch_size if len(remaining) >= 2 * batch_size else len(remaining)],
            )
            self._step(self.network.gradient(contexts[batch], tokens[batch]))
            self.n_seen += len(batch)

    def _step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        # Add an epsilon so the moment estimates of unused weights don't decay into slow subnormals.
        gradient += 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._n_steps) / (1 - 0.9**self._n_steps)
        update = (
            self._learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )
        self.network.weights -= update
