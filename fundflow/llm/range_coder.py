"""An adaptive, context-mixing range coder for one block of token ids.

Three models predict the next id. The order-0 model tracks the frequency of every id seen so far.
The order-1 and order-2 models each predict the id that most often followed the previous one or two
ids, with a confidence level. The coder partitions its range by their weighted sum, with weights
learned per combination of confidence levels. The decoder applies the same updates as it decodes, so
no model is stored, and the model is reset for every block.

A block is split into *lanes* that share the model but each have their own range. All lanes advance
in lockstep, which lets the coder's arithmetic be vectorized.

Block layout (little-endian): the CRC-32 of the rest of the block, the id count, the CRC-32 of the
ids (32 bits each), each lane's digit count (16 bits each), and the digits (32 bits each).
"""

import struct
import zlib

import numpy as np

from fundflow.llm.arrays import lengths_to_offsets

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_DIGIT_BITS = 32
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_MIN_RANGE = 1 << 30
_FULL_RANGE = _MIN_RANGE << _DIGIT_BITS
_IDS_PER_LANE = 512
_ORDER2_TABLE_SIZE = 1 << 18
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
# Confidence deltas indexed by level: the first half applies after a miss, the second after a hit.
_CONFIDENCE_STEP = np.array(
    [0, *[-1] * (_CONFIDENCE_LEVELS - 1), *[1] * (_CONFIDENCE_LEVELS - 1), 0]
)
_HEADER, _HEADER_BYTES = "<II", 8

MAX_VOCABULARY_SIZE = 1 << (_FREQUENCY_BITS - 1)


class CorruptDataError(ValueError):
    """Raised when stored bytes do not match their checksum or expected format."""


def prepend_checksum(payload: bytes) -> bytes:
    """Return the payload prefixed with its CRC-32."""
    return zlib.crc32(payload).to_bytes(4, "little") + payload


def verify_and_strip_checksum(data: bytes) -> bytes:
    """Verify the CRC-32 added by ``prepend_checksum`` and return the payload."""
    if prepend_checksum(data[4:]) != data:
        raise CorruptDataError("A block does not match its checksum")
    return data[4:]


class _NextTokenPredictor:
    """Predicts the next id using a streaming majority vote per context."""

    def __init__(self, n_contexts: int):
        self._cells = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._read = contexts, self._cells.take(contexts).astype(
            np.int64
        )
        self.guess, self.confidence = self._read >> _CONFIDENCE_BITS, self._read & (
            _CONFIDENCE_LEVELS - 1
        )

    def learn(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        cells = self._read + _CONFIDENCE_STEP.take(
            self.confidence + _CONFIDENCE_LEVELS * is_hit
        )
        cells += (self.confidence == 0) * ((ids - self.guess) << _CONFIDENCE_BITS)
        self._cells.put(self._contexts, cells.astype(np.int32))


class _MixtureModel:
    """Models each lane's next id as integer frequencies that sum to at most ``2**_TOTAL_BITS``."""

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._outcomes = np.zeros((2 * _CONFIDENCE_LEVELS**2, 4), np.int64)
        self._order1 = _NextTokenPredictor(vocabulary_size)
        self._order2 = _NextTokenPredictor(_ORDER2_TABLE_SIZE)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._steps = 0

    def _refresh(self) -> None:
        """Recompute order-0 frequencies from the counts and mixing weights from the hit rates."""
        smoothed = 16 * self._counts + 1
        self._frequency = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        )
        self._below = lengths_to_offsets(self._frequency)
        self._id_at = None
        totals = self._outcomes.sum(axis=1, keepdims=True) + 4
        _, only1, only2, both = (self._outcomes * ((1 << _WEIGHT_BITS) - 1) // totals).T
        self._weights = (
            (1 << _WEIGHT_BITS) - only1 - only2 - both,
            (only1 + both // 2) << _FREQUENCY_BITS,
            (only2 + both - both // 2) << _FREQUENCY_BITS,
        )

    def predict(self) -> None:
        """Compute the next step's predictions, refreshing the tables when the id count doubles."""
        if self._steps.bit_count() <= 1:
            self._refresh()
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 40503 + self._last) & (_ORDER2_TABLE_SIZE - 1)
        )
        self._situation = (
            order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        ) * 2 + (order1.guess == order2.guess)
        self._mix = [weights.take(self._situation) for weights in self._weights]

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracting the mass of the two predicted ids reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequency
            )
        (weight0, mass1, mass2), pred1, pred2 = (
            self._mix,
            self._order1.guess,
            self._order2.guess,
        )
        offset1 = points - weight0 * self._below.take(pred1) - mass2 * (pred2 < pred1)
        offset2 = points - weight0 * self._below.take(pred2) - mass1 * (pred1 <= pred2)
        pred_mass = np.minimum(np.maximum(offset1, 0), mass1) + np.minimum(
            np.maximum(offset2, 0), mass2
        )
        return self._id_at.take((points - pred_mass) // weight0).astype(np.int64)

    def consume(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update all models with the ids."""
        (weight0, mass1, mass2), pred1, pred2 = (
            self._mix,
            self._order1.guess,
            self._order2.guess,
        )
        hit1 = (pred1 == ids).astype(np.int64)
        hit2 = (pred2 == ids).astype(np.int64)
        start = (
            weight0 * self._below.take(ids)
            + mass1 * (pred1 < ids)
            + mass2 * (pred2 < ids)
        )
        width = weight0 * self._frequency.take(ids) + mass1 * hit1 + mass2 * hit2
        np.add.at(self._counts, ids, 1)
        np.add.at(self._outcomes.reshape(-1), 4 * self._situation + 2 * hit2 + hit1, 1)
        self._order1.learn(ids, hit1)
        self._order2.learn(ids, hit2)
        self._before_last, self._last = self._last, ids
        self._steps += 1
        return start, width


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def _propagate_carries(
    emitted: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each lane's two-digit values at successive digit offsets and propagate the carries."""
    counts = np.bincount(np.concatenate([lanes for lanes, _ in emitted])) + 1
    digits = np.zeros(counts.sum(), np.int64)
    cursor = lengths_to_offsets(counts)
    for lanes, low in emitted:
        positions = cursor[lanes]
        digits[positions] += low >> _DIGIT_BITS
        digits[positions + 1] = low & _DIGIT_MASK
        cursor[lanes] = positions + 1
    while (carry := digits >> _DIGIT_BITS).any():
        digits &= _DIGIT_MASK
        digits[:-1] += carry[1:]
    return counts, digits


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ids less than ``vocabulary_size`` into an independently decodable block."""
    if not ids.max(initial=0) < vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"Ids must be below the vocabulary size, itself at most {MAX_VOCABULARY_SIZE}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = _MixtureModel(vocabulary_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    emitted = []
    for step_ids in np.ascontiguousarray(padded.T):
        model.predict()
        start, width = model.consume(step_ids.astype(np.int64))
        scale = range_size >> _TOTAL_BITS
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        emitted.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        range_size[renorm_lanes] <<= _DIGIT_BITS
    counts, digits = _propagate_carries([*emitted, (np.arange(n_lanes), low)])
    header = struct.pack(_HEADER, len(ids), zlib.crc32(ids.astype("<u4")))
    return prepend_checksum(
        header + counts.astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    )


def decode_block(block: bytes, vocabulary_size: int) -> np.ndarray:
    """Decode a block into its token ids.

    Raises:
        CorruptDataError: If the block's bytes or the decoded ids fail checksum verification.
    """
    payload = verify_and_strip_checksum(block)
    n_ids, checksum = struct.unpack_from(_HEADER, payload)
    n_lanes, n_steps = _lane_shape(n_ids)
    cursor = (
        lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes, _HEADER_BYTES))[:-1]
        + 1
    )
    digits = np.frombuffer(payload, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).astype(
        np.int64
    )
    model = _MixtureModel(vocabulary_size, n_lanes)
    code = digits[cursor - 1] << _DIGIT_BITS | digits[cursor]
    range_size = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        model.predict()
        scale = range_size >> _TOTAL_BITS
        ids_by_step[step] = step_ids = model.id_at(code // scale)
        start, width = model.consume(step_ids)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | digits[positions]
        range_size[renorm_lanes] <<= _DIGIT_BITS
    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptDataError("The decoded ids do not match their checksum")
    return ids
