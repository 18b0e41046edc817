"""Batched forward-backward algorithm for a linear-chain conditional random field.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

import numpy as np

from lodgemart.llm import ragged


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each label at each position, and the expected count of each transition.

    `scores` has one row of log-potentials per position in the concatenated sequences of the given `lengths`.
    `transitions[a, b]` is the log-potential of label b following label a.
    """
    # Sort by descending length so the sequences active at each step are a prefix of those active at the previous one.
    starts = ragged.lengths_to_offsets(lengths)[:-1][
        np.argsort(-lengths, kind="stable")
    ]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    positions = [starts[:count] + step for step, count in enumerate(active_counts)]
    transition_potentials = np.exp(transitions - transitions.max())

    emissions, alphas = [], []
    for position in positions:
        step_scores = np.ascontiguousarray(scores.take(position, axis=0).T, np.float64)
        emissions.append(np.exp(step_scores - step_scores.max(axis=0)))
        unscaled_alpha = (
            emissions[-1] * (transition_potentials.T @ alphas[-1][:, : len(position)])
            if alphas
            else emissions[-1]
        )
        alphas.append(unscaled_alpha / unscaled_alpha.sum(axis=0))

    marginals = np.empty_like(scores)
    expected_transitions = np.zeros_like(transition_potentials)
    backward_message = np.empty((len(transition_potentials), 0))
    for position, emission, alpha in zip(
        reversed(positions), reversed(emissions), reversed(alphas)
    ):
        continuing = slice(backward_message.shape[1])
        beta = np.ones_like(alpha)
        beta[:, continuing] = transition_potentials @ backward_message
        alpha = alpha / (alpha * beta).sum(axis=0)
        marginals[position] = (alpha * beta).T
        expected_transitions += transition_potentials * (
            alpha[:, continuing] @ backward_message.T
        )
        backward_message = emission * beta
        backward_message /= backward_message.sum(axis=0)
    return marginals, expected_transitions
