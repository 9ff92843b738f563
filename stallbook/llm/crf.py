"""A conditional random field on a graph with multiple edge types, using loopy belief propagation for inference."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SWEEPS = 5

_FORBIDDEN = np.float32(-1e4)
_PRIOR_PRECISION = 1.0
_LEARNING_RATE = 0.8
# The initial accumulator value damps rare features, which AdaGrad would otherwise update as fast as frequent ones.
_INITIAL_SQUARED_GRADIENTS = 25.0


@dataclass(frozen=True)
class Graph:
    """`features[f, node]` indexes the node weights. `edges[edge_type]` holds the source and target node indices."""

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Crf:
    """Log potentials: `node_weights[label, feature]` and `edge_weights[edge_type, source label, target label]`.

    Label 0 is the background and reference class: its node weights and its edge weight with itself are zero.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph, allowed: np.ndarray) -> np.ndarray:
        """Return each node's marginal label probabilities, constrained by the `allowed[label, node]` mask."""
        return _softmax(self._propagate(graph, allowed)[0])

    def fitted(
        self,
        graph: Graph,
        allowed: np.ndarray,
        steps: int,
        frozen_labels: Sequence[int] = (0,),
    ) -> "Crf":
        """Fit a new model to the `allowed` labellings with AdaGrad, using the current weights as a Gaussian prior.

        A node with several allowed labels is partially annotated and gives no signal for choosing between them.
        Weights that involve only `frozen_labels` are not updated.
        """
        priors = self.node_weights, self.edge_weights
        model = Crf(*(prior.copy() for prior in priors))
        squared_gradients = [
            np.full_like(prior, _INITIAL_SQUARED_GRADIENTS) for prior in priors
        ]
        is_trainable = ~np.isin(np.arange(len(allowed)), frozen_labels)[:, None]
        update_masks = is_trainable, is_trainable | is_trainable.T
        for _ in range(steps):
            observed = model._counts(graph, allowed)
            expected = model._counts(graph, np.ones_like(allowed))
            for index, weights in enumerate((model.node_weights, model.edge_weights)):
                gradient = (
                    observed[index]
                    - expected[index]
                    - _PRIOR_PRECISION * (weights - priors[index])
                )
                squared_gradients[index] += gradient**2
                weights += (
                    _LEARNING_RATE
                    * update_masks[index]
                    * gradient
                    / np.sqrt(squared_gradients[index])
                )
        return model

    def _propagate(
        self, graph: Graph, allowed: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the node log beliefs and, for each edge type, the messages to its source and target nodes.

        Each sweep updates all messages of one edge type and direction at once. Later types see the updated beliefs.
        """
        beliefs = np.where(allowed, np.float32(0), _FORBIDDEN)
        for feature in graph.features:
            beliefs += self.node_weights.take(feature, axis=1)
        messages = [
            np.zeros((2, len(beliefs), len(src)), np.float32) for src, _ in graph.edges
        ]
        for receiver in [1, 0] * SWEEPS:
            for endpoints, sent, potentials in zip(
                graph.edges, messages, np.exp(self.edge_weights)
            ):
                cavity = _softmax(
                    beliefs.take(endpoints[1 - receiver], axis=1) - sent[1 - receiver]
                )
                message = np.log(
                    np.einsum(
                        "ab,an->bn", potentials if receiver else potentials.T, cavity
                    )
                )
                message -= message[0].copy()
                for belief, delta in zip(beliefs[1:], (message - sent[receiver])[1:]):
                    np.add.at(belief, endpoints[receiver], delta)
                sent[receiver] = message
        return beliefs, messages

    def _counts(
        self, graph: Graph, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected feature counts for the node and edge weights."""
        beliefs, messages = self._propagate(graph, allowed)
        node_counts = np.zeros_like(self.node_weights)
        edge_counts = np.zeros_like(self.edge_weights)
        for counts, probabilities in zip(node_counts[1:], _softmax(beliefs)[1:]):
            for feature in graph.features:
                np.add.at(counts, feature, probabilities)
        for edge_type, (endpoints, sent, potentials) in enumerate(
            zip(graph.edges, messages, np.exp(self.edge_weights))
        ):
            src, dst = (
                _softmax(beliefs.take(endpoints[side], axis=1) - sent[side])
                for side in (0, 1)
            )
            edge_counts[edge_type] = potentials * (
                src / (src * (potentials @ dst)).sum(axis=0) @ dst.T
            )
        return node_counts, edge_counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -40))
    return exp_logits / exp_logits.sum(axis=0)
