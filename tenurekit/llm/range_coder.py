"""An adaptive range coder for one block of token ids, driven by a mix of order-0, order-1 and order-2 predictions.

Arithmetic coding is serial, so a block is split into *lanes* of consecutive ids that are coded in lockstep with
vectorised operations. Each lane has its own coder state, and all lanes share one model, which is reset for every block.
The model uses integer arithmetic only, so decoding is deterministic across machines.
"""

from __future__ import annotations

import math

import numpy as np

IDS_PER_LANE = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

# Counts are updated every step, weights at a fixed interval, and the more expensive frequencies only at these steps.
_WEIGHT_UPDATE_INTERVAL = 4
_FREQUENCY_UPDATE_STEPS = frozenset((0, 1, 4, 16, 64, 128, 256, 384))

_PAIR_BITS = 18
_PAIR_HASH = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_HISTORY_BITS = 3
_HISTORY_MASK = (1 << _HISTORY_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << 3 * _HISTORY_BITS

# A coder's range has up to 63 bits. When fewer than 32 remain, it is renormalised by shifting out a 32-bit digit.
_FULL_RANGE = 1 << 63
_MIN_RANGE = 1 << 31


class ContextMixer:
    """Models the distribution of each lane's next id as a weighted sum of three predictions.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict the id that most recently followed the
    lane's last one or two ids. They are weighted by their hit rates in the same *mixer context*: the last three hits or
    misses in each order's context and in this lane, and whether both orders agree.
    """

    def __init__(self, vocabulary: int, n_lanes: int) -> None:
        self._vocabulary, self._step = vocabulary, 0
        self._counts = np.zeros(vocabulary, np.int64)
        self._outcomes = np.zeros(4 * _NUM_MIXER_CONTEXTS, np.int64)
        self._successors = np.zeros(vocabulary + (1 << _PAIR_BITS), np.int32)
        self._contexts = np.repeat([[0], [vocabulary]], n_lanes, axis=1)
        self._last, self._streak = np.zeros((2, n_lanes), np.int32)

    def predict(self) -> None:
        """Compute each lane's distribution for the next step."""
        if self._step in _FREQUENCY_UPDATE_STEPS:
            self._derive_frequencies()
        if self._step % _WEIGHT_UPDATE_INTERVAL == 0:
            self._derive_weights()
        entries = self._successors.take(self._contexts)
        self._guesses, self._records = entries >> _HISTORY_BITS, entries & _HISTORY_MASK
        histories = (
            self._streak << _HISTORY_BITS | self._records[0]
        ) << _HISTORY_BITS | self._records[1]
        self._situation = (
            histories << 1 | (self._guesses[0] == self._guesses[1])
        ).astype(np.intp)
        weights = self._weights.take(self._situation, axis=1)
        self._base_weight, self._masses = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << _FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in the cumulative distribution."""
        indices = ids.astype(np.intp)
        mass_below = self._masses * (self._guesses < ids)
        mass_at_id = self._masses * (self._guesses == ids)
        start = (
            self._base_weight * self._below.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self._base_weight * self._frequencies.take(indices)
            + mass_at_id[0]
            + mass_at_id[1]
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point, by order-0 lookup after subtracting higher-order mass."""
        if self._owners is None:
            self._owners = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            ).repeat(self._frequencies)
        offsets = point - self._base_weight * self._below.take(self._guesses)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._masses[1] * order2_is_lower
        offsets[1] -= self._masses[0] * ~order2_is_lower
        excluded_mass = np.minimum(offsets, self._masses) * (offsets > 0)
        slots = (
            (point - excluded_mass[0] - excluded_mass[1]) / self._base_weight
        ).astype(np.intp)
        return self._owners.take(slots, mode="clip").astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with this step's ids. If several lanes share a context, the last lane's id is stored."""
        hits = (self._guesses == ids).astype(np.int32)
        self._successors[self._contexts] = (
            (self._records << 1 & _HISTORY_MASK) | hits | ids << _HISTORY_BITS
        )
        np.add.at(self._outcomes, self._situation << 2 | (hits[1] << 1 | hits[0]), 1)
        pair_hash = (
            self._last.view(np.uint32) * _PAIR_HASH[0] ^ ids.view(np.uint32)
        ) * _PAIR_HASH[1]
        self._contexts[0], self._contexts[1] = (
            ids,
            (pair_hash >> 32 - _PAIR_BITS) + self._vocabulary,
        )
        np.add.at(self._counts, self._contexts[0], 1)
        self._last, self._streak, self._step = (
            ids,
            (self._streak << 1 & _HISTORY_MASK) | hits[1],
            self._step + 1,
        )

    def _derive_frequencies(self) -> None:
        """Recompute the order-0 frequencies. Each is at least one, so any id can be encoded."""
        smoothed_counts = 32 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - self._vocabulary
        self._frequencies = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._below, self._owners = (
            self._frequencies.cumsum(dtype=np.int32) - self._frequencies,
            None,
        )

    def _derive_weights(self) -> None:
        """Recompute the mixing weights. The two hit rates sum to under 100%, so order 0 keeps a nonzero weight."""
        misses, order1_only, order2_only, both = self._outcomes.reshape(-1, 4).T
        hit_rates = (np.array([order1_only, order2_only + both]) << _WEIGHT_BITS) // (
            misses + order1_only + order2_only + both + 1
        )
        self._weights = hit_rates.astype(np.int32)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, math.ceil(n_ids / IDS_PER_LANE))
    return n_lanes, math.ceil(n_ids / n_lanes)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ids as per-lane digit counts followed by each lane's digits. Trailing lanes are zero-padded."""
    if not 0 < vocabulary <= MAX_VOCABULARY or ids.max(initial=0) >= vocabulary:
        raise ValueError(
            f"Ids must lie below the size of the vocabulary, which may be at most {MAX_VOCABULARY}."
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = ContextMixer(vocabulary, n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, _FULL_RANGE, np.uint64)
    emitted: list[tuple[np.ndarray, np.ndarray]] = []

    def emit_digits(lanes: np.ndarray) -> None:
        lane_low = low.take(lanes)
        emitted.append((lanes, lane_low >> 31))
        low[lanes] = (lane_low & _MIN_RANGE - 1) << 32
        width[lanes] = width.take(lanes) << 32

    for step_ids in ids_by_step:
        model.predict()
        start, size = model.interval(step_ids)
        width >>= _TOTAL_BITS
        low += start * width
        width *= size
        emit_digits((width < _MIN_RANGE).nonzero()[0])
        model.learn(step_ids)
    for _ in range(2):
        emit_digits(np.arange(n_lanes))
    return _serialize_lanes(emitted, n_lanes)


def _serialize_lanes(
    emitted: list[tuple[np.ndarray, np.ndarray]], n_lanes: int
) -> bytes:
    """Serialize the digits by lane, propagating each digit's 33rd bit as a carry to the previous digit."""
    digit_counts = np.bincount(
        np.concatenate([lanes for lanes, _ in emitted]), minlength=n_lanes
    )
    digits = np.empty(digit_counts.sum(), np.uint64)
    cursors = digit_counts.cumsum() - digit_counts
    for lanes, lane_digits in emitted:
        positions = cursors.take(lanes)
        digits[positions], cursors[lanes] = lane_digits, positions + 1
    carry_indices = (digits > 0xFFFFFFFF).nonzero()[0]
    while len(carry_indices):
        digits[carry_indices] -= 1 << 32
        digits[carry_indices - 1] += 1
        carry_indices = carry_indices[digits[carry_indices - 1] > 0xFFFFFFFF] - 1
    return digit_counts.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


def decode(payload: bytes | memoryview, n_ids: int, vocabulary: int) -> np.ndarray:
    """Decode a payload produced by `encode` back into token ids."""
    n_lanes, n_steps = _lane_shape(n_ids)
    digit_counts = np.frombuffer(payload, "<u2", n_lanes).astype(np.intp)
    digits = np.frombuffer(payload, "<u4", offset=2 * n_lanes).astype(np.uint32)
    cursors = digit_counts.cumsum() - digit_counts + 2
    # Two digits are one bit wider than the range, so the offset into the range is stored doubled.
    offset = digits[cursors - 2].astype(np.uint64) << 32 | digits[cursors - 1]
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    model = ContextMixer(vocabulary, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        width >>= _TOTAL_BITS
        scale = width << 1
        step_ids[:] = model.id_at((offset // scale).astype(np.int32))
        start, size = model.interval(step_ids)
        offset -= start * scale
        width *= size
        lanes = (width < _MIN_RANGE).nonzero()[0]
        positions = cursors.take(lanes)
        offset[lanes] = offset.take(lanes) << 32 | digits.take(positions)
        width[lanes], cursors[lanes] = width.take(lanes) << 32, positions + 1
        model.learn(step_ids)
    return ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]
