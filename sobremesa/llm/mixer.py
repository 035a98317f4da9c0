"""The online stage of context mixing: gated logistic mixers that are updated after every bit.

Learning is sequential only within a text, so each text gets a vector lane and many lanes advance in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sobremesa.llm.batches import Ragged

CONFIDENCE_LEVELS, STREAK_LEVELS = 4, 3
MIXER_RATE = np.float32(0.003)
REFINER_RATE = np.float32(0.01)
MAX_LOG_ODDS = 12

_UNITS_PER_NAT = 1 << 24
# These sizes keep the working arrays in the CPU cache.
_DECISIONS_AT_ONCE = 1 << 16
_LANES_AT_ONCE = 1 << 11
_BLOCK_DECISIONS = 1 << 18


def build_decision_table(
    votes: Sequence[np.ndarray],
    confidence: np.ndarray,
    context: np.ndarray,
    bit: np.ndarray,
) -> np.ndarray:
    """Build a table with one row per distinct binary decision: one ``bit`` of one byte in one context.

    A row holds each corpus predictor's vote (its log odds for that bit). The last four bytes pack the ``context``
    id that keys the per-text memory, the ``confidence`` of the last predictor, and the bit.
    """
    table = np.stack([*votes, votes[0]], axis=1, dtype=np.float32)
    table[:, -1].view(np.uint32)[:] = context << 3 | confidence << 1 | bit
    return table


def set_votes(
    rows: np.ndarray, predictor_idx: int, votes: np.ndarray, confidence: np.ndarray
) -> None:
    """Write a predictor's votes into decision table ``rows`` that were built with zeros for that predictor."""
    rows[:, predictor_idx] = votes
    if predictor_idx == rows.shape[1] - 2:
        rows[:, -1].view(np.uint32)[:] |= 2 * confidence


def init_uniform_weights(n_predictors: int) -> np.ndarray:
    """Return untrained weights: one row per gate, one column per corpus predictor and one for the memory."""
    return np.full(
        (CONFIDENCE_LEVELS * STREAK_LEVELS, n_predictors + 1),
        1 / n_predictors,
        np.float32,
    )


def iter_text_chunks(
    offsets: np.ndarray, size: int = _DECISIONS_AT_ONCE
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield ``(text slice, value slice, relative offsets)`` for chunks of whole texts with about ``size`` values."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    for start, end in pairwise([*chunk_starts, len(offsets) - 1]):
        if offsets[start] < offsets[end]:
            yield slice(start, end), slice(offsets[start], offsets[end]), offsets[
                start : end + 1
            ] - offsets[start]


def _predict_from_memory(
    metadata: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the memory's vote and the gate for every step in a chunk of texts. Neither depends on the weights.

    The memory predicts the bit that most recently followed the same context in the text, at any distance.
    """
    starts = offsets[offsets < len(metadata)]
    lengths = np.diff(offsets)
    context = metadata >> 3
    shift = int(lengths.max()).bit_length()
    # Narrow keys sort twice as fast, so positions are relative to the start of each text.
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(int(context.max()) << shift)
    )
    base_offsets = np.repeat(offsets[:-1].astype(key_dtype), lengths)
    sort_keys = np.arange(len(metadata), dtype=key_dtype) - base_offsets
    sort_keys |= context.astype(key_dtype, copy=False) << shift
    for start, end in pairwise(offsets.tolist()):
        sort_keys[start:end].sort()
    context_order = ((sort_keys & (1 << shift) - 1) + base_offsets).astype(np.intp)
    flags = metadata.astype(np.uint8)
    sorted_votes = np.empty(len(metadata), np.int8)
    sign = (flags.view(np.int8).take(context_order, mode="clip") & 1) * 2 - 1
    sorted_votes[1:] = (
        (sort_keys[1:] ^ sort_keys[:-1] < 1 << shift).view(np.int8)
        * sign[1:]
        * sign[:-1]
    )
    sorted_votes[starts] = 0
    votes = np.empty_like(sorted_votes)
    votes[context_order] = sorted_votes

    is_correct = votes == 1
    streak = np.zeros(len(votes), np.uint8)
    for span in (1, 2, 4):
        is_correct = is_correct[span:] & is_correct[:-span]
    for level in range(1, STREAK_LEVELS):
        streak[8 * level :] += is_correct[:-1].view(np.uint8)
        is_correct = is_correct[8:] & is_correct[:-8]
    streak[starts] = 0
    return votes, (flags >> 1 & 3) + CONFIDENCE_LEVELS * streak


def _encode_states(texts: Ragged, decisions: np.ndarray) -> np.ndarray:
    """Pack each step into a byte: the gate in the high bits, and the memory's vote plus one in the low two bits."""
    metadata = decisions[:, -1].view(np.uint32).copy()
    states = np.empty(len(texts.values), np.uint8)
    for _, value_slice, offsets in iter_text_chunks(texts.offsets):
        memory_votes, gate = _predict_from_memory(
            metadata.take(texts.values[value_slice], mode="clip"), offsets
        )
        states[value_slice] = 4 * gate + (memory_votes + 1).view(np.uint8)
    return states


@dataclass(frozen=True)
class _StepBlock:
    """The next ``steps`` of some ``lanes``, starting at offsets ``first``, with a row per step and a column per lane.

    The first ``whole`` lanes span the full block. For the remaining lanes, ``real`` marks the steps that are not
    padding and ``tail`` holds the offsets of those steps.
    """

    lanes: np.ndarray
    first: np.ndarray
    steps: int
    whole: int
    real: np.ndarray
    tail: np.ndarray

    def read(self, values: np.ndarray) -> np.ndarray:
        shape = len(values) - self.steps + 1, self.steps
        windows = np.ndarray(shape, values.dtype, values, strides=values.strides * 2)
        block = np.zeros((self.steps, len(self.lanes)), values.dtype)
        block[:, : self.whole] = windows[self.first[: self.whole]].T
        block[:, self.whole :][self.real] = values[self.tail]
        return block


def _iter_lockstep_blocks(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[_StepBlock]:
    """Yield blocks of steps, batching lanes of similar length. Lanes must be sorted by descending length."""
    nonempty_lanes = np.flatnonzero(lengths)
    for lanes in np.array_split(
        nonempty_lanes, len(nonempty_lanes) // _LANES_AT_ONCE + 1
    ):
        offsets, remaining = starts[lanes], lengths[lanes]
        while n_active := np.count_nonzero(remaining > 0):
            n_steps = min(remaining[0], _BLOCK_DECISIONS // n_active)
            n_full = np.count_nonzero(remaining >= n_steps)
            step = np.arange(n_steps)[:, None]
            valid = step < remaining[n_full:n_active]
            yield _StepBlock(
                lanes[:n_active],
                offsets,
                n_steps,
                n_full,
                valid,
                (offsets[n_full:n_active] + step)[valid],
            )
            offsets = offsets + n_steps
            remaining = remaining - n_steps


def _gather_inputs(decisions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather a block's decision ``rows`` into a (step, input, lane) array, transposing each chunk while in cache."""
    n_steps, n_lanes = rows.shape
    votes = np.empty((n_steps, decisions.shape[1], n_lanes), np.float32)
    stride = 4 * _LANES_AT_ONCE // n_lanes
    for step in range(0, n_steps, stride):
        votes[step : step + stride] = decisions.take(
            rows[step : step + stride], axis=0, mode="clip"
        ).swapaxes(1, 2)
    return votes


def _mix_log_odds(
    votes: np.ndarray, gate: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a block's mixed log odds, updating ``weights`` (lane, gate, input) in place as each step is learned.

    The active weights are contiguous, one column per lane, and are swapped only when a lane's ``gate`` changes.
    """
    n_lanes, n_gates, n_inputs = weights.shape
    buffer = np.concatenate(
        [weights.ravel(), weights[np.arange(n_lanes), gate[0]].T.ravel()]
    )
    stored = buffer[: weights.size].reshape(weights.shape)
    active = buffer[weights.size :].reshape(n_inputs, n_lanes)
    changes = np.flatnonzero(gate[1:] != gate[:-1])
    lane = changes % n_lanes
    swap_offsets = (
        2 * n_inputs * changes.searchsorted(n_lanes * np.arange(len(gate) + 1))
    )
    input_idx = np.arange(n_inputs)[:, None]
    old_idx, new_idx = (
        n_inputs * (n_gates * lane + gates.take(changes)) + input_idx
        for gates in (gate, gate[1:])
    )
    active_idx = weights.size + n_lanes * input_idx + lane
    sources = np.vstack([active_idx, new_idx]).T.ravel()
    targets = np.vstack([old_idx, active_idx]).T.ravel()

    log_odds = np.empty_like(votes[:, 0])
    terms = np.empty_like(active)
    first_term, second_term, *other_terms = terms
    low, high, one, rate, error = np.float32(
        [[-MAX_LOG_ODDS], [MAX_LOG_ODDS], [1], [MIXER_RATE], [0]]
    ).repeat(n_lanes, 1)
    add = np.add
    multiply = np.multiply
    divide = np.divide
    exp = np.exp
    minimum = np.minimum
    maximum = np.maximum
    for vote, mixed, (start, stop) in zip(
        votes, log_odds, pairwise(swap_offsets.tolist())
    ):
        multiply(active, vote, terms)
        add(first_term, second_term, error)
        for term in other_terms:
            add(error, term, error)
        minimum(maximum(error, low, error), high, mixed)
        terms[...] = divide(rate, add(one, exp(mixed, error), error), error)
        add(active, multiply(terms, vote, terms), active)
        if start < stop:
            buffer[targets[start:stop]] = buffer[sources[start:stop]]
    weights[...] = stored
    weights[np.arange(n_lanes), gate[-1]] = active.T
    return log_odds


def _compute_calibrated_losses(
    log_odds: np.ndarray, gain_indices: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the loss in nats per step and lane. Each step applies and updates its indexed entry of ``gains``."""
    inv_probs, (gain, scratch, one) = np.empty_like(log_odds), np.ones(
        (3, log_odds.shape[1]), np.float32
    )
    add = np.add
    subtract = np.subtract
    multiply = np.multiply
    divide = np.divide
    exp = np.exp
    take = gains.take
    for neg_log_odds, max_update, idx, inv_prob in zip(
        -log_odds, REFINER_RATE * log_odds, gain_indices, inv_probs
    ):
        take(idx, None, gain, "clip")
        add(one, exp(multiply(gain, neg_log_odds, scratch), scratch), inv_prob)
        gains[idx] = add(
            gain,
            subtract(max_update, divide(max_update, inv_prob, scratch), scratch),
            gain,
        )
    return np.log(inv_probs, inv_probs)


def mix(
    texts: Ragged, decisions: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's loss in nats and the mean adapted weights. Texts are row indices into ``decisions``.

    Each text begins with the weights ``start`` and an empty memory, so its loss is independent of the other
    texts, and learning continues to its end. A gate selects the weights by corpus confidence and the memory's streak
    of correct predictions. The refiner then calibrates the mixed log odds with a gain learned per magnitude bucket.
    """
    states = _encode_states(texts, decisions)
    longest_first = np.argsort(-texts.lengths, kind="stable")
    weights = np.tile(start, (len(texts), 1, 1))
    gains = np.ones((MAX_LOG_ODDS + 1) * len(texts), np.float32)
    scaled_losses = np.zeros(len(texts))
    for block in _iter_lockstep_blocks(
        texts.offsets[longest_first], texts.lengths[longest_first]
    ):
        state = block.read(states)
        votes = _gather_inputs(decisions, block.read(texts.values))
        votes[:, -1] = (state.view(np.int8) & 3) - 1
        votes[:, :, block.whole :] *= block.real[:, None]
        log_odds = _mix_log_odds(
            votes, state >> 2, weights[block.lanes[0] : block.lanes[-1] + 1]
        )
        losses = _compute_calibrated_losses(
            log_odds,
            np.abs(log_odds).astype(np.int32) * len(texts) + block.lanes,
            gains,
        )
        losses[:, block.whole :] *= block.real
        # Fixed-point sums are exact, so rounding does not depend on the other lanes.
        scaled_losses[longest_first[block.lanes]] += np.rint(
            losses * _UNITS_PER_NAT
        ).sum(axis=0, dtype=np.float64)
    deltas = weights - start
    adapted = (
        start
        + deltas.sum(axis=0) / np.maximum(deltas.any(axis=2).sum(axis=0), 1)[:, None]
    )
    return scaled_losses / _UNITS_PER_NAT, adapted.astype(np.float32)
