"""A character-level bidirectional LSTM with a CRF layer (BiLSTM-CRF), implemented in NumPy.

Based on Lample, Ballesteros, Subramanian, Kawakami and Dyer ("Neural architectures for named entity recognition",
2016). Tags use the BIO scheme: 0 is O (outside), and span kind k uses 2k + 1 for B (begin) and 2k + 2 for I (inside).
A batch of equal-length windows is an array with time as the first axis and the window as the last.
"""

import string
from typing import NamedTuple

import numpy as np

# Vocabulary size: one code per ASCII character, plus a final code shared by all other characters.
N_CODES = 129
_FORBIDDEN_TRANSITION_SCORE = -1e4
_BATCH_WINDOWS = 32
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 5.0


class Weights(NamedTuple):
    """Model parameters: ``embedding`` (features, codes); ``cells`` (direction, gates, features + hidden + 1);
    ``output`` (tags, 2 * hidden + 1); ``transitions`` (from, to). Gate order is input, forget, output, candidate.
    """

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


def encode(text: str) -> np.ndarray:
    """Map each character to its vocabulary code."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), N_CODES - 1
    ).astype(np.uint8)


def initial_weights(
    n_kinds: int, hidden_dim: int, rng: np.random.Generator, embed_dim: int = 7
) -> Weights:
    """Initialise random weights. Each character class shares an initial embedding, so training needs few examples."""
    embedding = rng.normal(0, 1, (embed_dim, N_CODES))
    for char_class in (
        string.ascii_lowercase + "\x80",
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ):
        embedding[:, encode(char_class)] = embedding[:, encode(char_class[0])]
    cells = rng.normal(
        0,
        (embed_dim + hidden_dim) ** -0.5,
        (2, 4 * hidden_dim, embed_dim + hidden_dim + 1),
    )
    cells[:, hidden_dim : 2 * hidden_dim, -1] = 1
    n_tags = 2 * n_kinds + 1
    output = rng.normal(0, 0.1, (n_tags, 2 * hidden_dim + 1))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embedding, cells, output, np.zeros((n_tags, n_tags)))
        )
    )


def train(
    codes: np.ndarray,
    tags: np.ndarray,
    n_kinds: int,
    hidden_dim: int,
    steps: int,
    seed: int,
) -> Weights:
    """Maximise the likelihood of the tags using Adam on mini-batches of windows."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(n_kinds, hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(codes.shape[1], size=_BATCH_WINDOWS)
        _, grads = loss_and_gradient(weights, codes[:, batch], tags[:, batch])
        clip_divisor = max(
            1.0,
            np.sqrt(sum(np.square(grad).sum() for grad in grads)) / _MAX_GRADIENT_NORM,
        )
        step_size = (
            _LEARNING_RATE
            * min(1.0, 2.1 - 2 * step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
    return weights


def decode(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window."""
    scores = tag_scores(weights, codes)
    transitions = constrain_transitions(weights.transitions)
    tags = np.zeros(codes.shape, np.uint8)
    candidates = np.flatnonzero(may_have_span(scores, transitions))
    if len(candidates):
        tags[:, candidates] = viterbi_decode(
            scores.take(candidates, axis=2), transitions
        )
    return tags


def may_have_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for windows whose best path is provably all O tags, so most windows can skip Viterbi decoding.

    A path's gain over the all-O path is at most the sum of its spans' gains, each scored with its best exit
    transition. It is therefore enough to find the highest-gain span of each kind. Transitions must be constrained.
    """
    rel_transitions = (transitions - transitions[0, 0])[..., None]
    begin = slice(1, None, 2)
    inside = slice(2, None, 2)
    continue_scores = rel_transitions[inside, inside].diagonal().T
    exit_scores = np.maximum(
        rel_transitions[:, 0],
        (rel_transitions[:, begin] - rel_transitions[0, begin]).max(axis=1),
    )
    entry_scores = (
        scores[:, begin]
        - scores[:, :1]
        + (rel_transitions[begin, inside].diagonal().T - continue_scores).clip(min=0)
    )
    gains = scores[:, inside] - scores[:, :1]
    np.maximum(gains[0], entry_scores[0], out=gains[0])
    entry_scores += rel_transitions[0, begin]
    gains[1:] += continue_scores
    for t in range(1, len(gains)):
        np.maximum(gains[t] + gains[t - 1], entry_scores[t], out=gains[t])
    best_gains = np.maximum(
        gains.max(axis=0) + np.maximum(exit_scores[begin], exit_scores[inside]),
        gains[-1],
    )
    return (best_gains > 0).any(axis=0)


def tag_scores(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Return the emission score of every tag at every character."""
    return weights.output @ _read(weights, codes)


def constrain_transitions(transitions: np.ndarray) -> np.ndarray:
    """Mask invalid BIO transitions: an I tag may only follow a B or I tag of the same kind."""
    from_tag, to_tag = np.indices(transitions.shape)
    is_inside = (to_tag > 0) & (to_tag % 2 == 0)
    return np.where(
        is_inside & (from_tag != to_tag) & (from_tag != to_tag - 1),
        _FORBIDDEN_TRANSITION_SCORE,
        transitions,
    )


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Find the highest-scoring tag sequences with the Viterbi algorithm. A window may begin and end inside a span."""
    best_scores = scores.copy()
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.uint8)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in range(len(best_scores) - 2, -1, -1):
        tags[t] = (best_scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(
            axis=0
        )
    return tags


def loss_and_gradient(
    weights: Weights, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood per window and its gradient with respect to each weight."""
    tape: list[tuple] = []
    states = _read(weights, codes, tape)
    loss, grad_scores, grad_transitions = _crf_loss_and_gradient(
        weights.output @ states, constrain_transitions(weights.transitions), tags
    )
    grad_embedding, grad_cells = _backpropagate(
        weights, codes, tape, weights.output.T @ grad_scores
    )
    grad_output = np.tensordot(grad_scores, states, axes=([0, 2], [0, 2]))
    n_windows = codes.shape[1]
    return loss / n_windows, Weights(
        *(
            grad / n_windows
            for grad in (grad_embedding, grad_cells, grad_output, grad_transitions)
        )
    )


def _read(weights: Weights, codes: np.ndarray, tape: list | None = None) -> np.ndarray:
    """Return the BiLSTM hidden states and a bias input of 1 per character. ``tape`` records activations for training."""
    (seq_len, n_windows), embed_dim, hidden_dim = (
        codes.shape,
        len(weights.embedding),
        weights.cells.shape[1] // 4,
    )
    dtype = weights.cells.dtype
    embedded = weights.embedding.take(codes, axis=1)
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all gates.
    cells = weights.cells.copy()
    cells[:, : 3 * hidden_dim] /= 2
    inputs = np.zeros((2, embed_dim + hidden_dim + 1, n_windows), dtype)
    inputs[:, -1] = 1
    cell_state = np.zeros((2, hidden_dim, n_windows), dtype)
    states = np.ones((seq_len, 2 * hidden_dim + 1, n_windows), dtype)
    gates = np.empty((2, 4 * hidden_dim, n_windows), dtype)
    scratch = np.empty_like(cell_state)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * hidden_dim]
    hidden_state = inputs[:, embed_dim:-1]
    for t in range(seq_len):
        inputs[0, :embed_dim], inputs[1, :embed_dim] = embedded[:, t], embedded[:, ~t]
        np.tanh(np.matmul(cells, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        if tape is not None:
            tape.append((inputs.copy(), gates.copy(), cell_state.copy()))
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=scratch)
        np.multiply(np.tanh(cell_state, out=scratch), output_gate, out=hidden_state)
        states[t, :hidden_dim], states[~t, hidden_dim:-1] = hidden_state
    return states


def _backpropagate(
    weights: Weights, codes: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the embedding and LSTM cell weights using backpropagation through time."""
    embed_dim = len(weights.embedding)
    hidden_dim = weights.cells.shape[1] // 4
    inputs, gates, prev_cell_state = (
        np.array(activations) for activations in zip(*tape, strict=True)
    )
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cell_tanh = np.tanh(prev_cell_state * forget_gate + input_gate * candidate)
    dh_dc = output_gate * (1 - cell_tanh**2)
    local_grads = [
        candidate * input_gate * (1 - input_gate),
        prev_cell_state * forget_gate * (1 - forget_gate),
        cell_tanh * output_gate * (1 - output_gate),
    ]
    grad_gates = np.concatenate([*local_grads, input_gate * (1 - candidate**2)], axis=2)
    grad_upstream = np.stack(
        [grad_states[:, :hidden_dim], grad_states[::-1, hidden_dim:-1]], axis=1
    )

    grad_inputs = np.empty_like(inputs)
    grad_hidden = 0.0
    grad_cell_state = 0.0
    for t in reversed(range(len(tape))):
        grad_hidden = grad_hidden + grad_upstream[t]
        grad_cell_state = grad_cell_state + grad_hidden * dh_dc[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell_state, grad_cell_state, grad_hidden, grad_cell_state], axis=1
        )
        grad_inputs[t] = weights.cells.mT @ grad_gates[t]
        grad_hidden = grad_inputs[t, :, embed_dim:-1]
        grad_cell_state = grad_cell_state * forget_gate[t]

    grad_embedded = (
        grad_inputs[:, 0, :embed_dim] + grad_inputs[::-1, 1, :embed_dim]
    ).swapaxes(0, 1)
    grad_embedding = np.array(
        [
            np.bincount(codes.ravel(), grad_feature.ravel(), N_CODES)
            for grad_feature in grad_embedded
        ]
    )
    return grad_embedding, (grad_gates @ inputs.mT).sum(axis=0)


def _crf_loss_and_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward to get the loss and the score and transition gradients (expected minus observed counts)."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    sum_axes = ([0, 2], [0, 2])
    observed_transitions = np.tensordot(observed[:-1], observed[1:], sum_axes)
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], sum_axes
    )
    loss = (
        np.log(scales).sum()
        - (observed * shifted).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - observed).astype(scores.dtype),
        expected_transitions - observed_transitions,
    )
