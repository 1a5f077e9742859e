"""Adaptive context-mixing range coder for token ids, in numpy.

Ids are cut into blocks that are reset and can be decoded on their own.  All
blocks of a frame advance together, one id per step, so that each operation
works on many of them.

For each id the model looks up what followed the last two ids (order 2) and the
last id (order 1) the last time.  The chance that a prediction is right mixes
its record in the whole block with the one under the present agreement of the
two and the last outcome.  If neither is right, the id's length in bits follows,
by how common each length is (order 0), then its bits.

The coder's state is kept in doubles.  They hold whole numbers below 2**53
exactly, and numpy divides them much faster than integers.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
SLOTS = 512  # of each prediction table
TOTAL = 1 << 12  # shares that an interval is cut into
CERTAIN = 1 << 16  # a chance of 1
START = CERTAIN // 4
RATE = 5  # chances move by 2**-RATE of the way to the last outcome
RECOUNT_EVERY = 16  # steps between new shares of the lengths
WORD, WIDE, TOP = 2.0**16, 2.0**32, 2.0**48
SHARE, NARROW = 1 / TOTAL, 1 / WIDE  # exact, and quicker to multiply by than to divide by their inverses


class _Model:
    """What encoder and decoder both know after each id, for all blocks at once."""

    def __init__(self, blocks: int, longest: int):
        self.blocks, self.lanes = blocks, np.arange(blocks)
        self.tables = self.lanes * SLOTS
        self.order1 = np.zeros(blocks * SLOTS, np.uint32)
        self.order2 = np.zeros(blocks * SLOTS, np.uint32)
        self.last = np.zeros(blocks, np.uint32)
        self.before = np.zeros(blocks, np.uint32)
        self.outcome = self.lanes  # the last outcome's place in the tables by context
        # That order 2 is right, and that order 1 is if order 2 isn't: in the block, and by context.
        # Both chances stand side by side, so that one look-up finds and one store keeps them.
        self.overall = np.full((blocks, 2), START, np.int32)
        self.by_context = np.full((6 * blocks, 2), START, np.int32).view(np.int64).ravel()
        self.right, self.asked = np.zeros((blocks, 2), np.int32), np.ones((blocks, 2), np.int32)
        # After the lengths comes a row for ids that need none; it takes the whole interval.
        self.none = longest + 1
        self.counts = np.ones((longest + 2) * blocks)
        self.begins = np.zeros((longest + 2, blocks))
        self.sizes = np.full((longest + 2, blocks), float(TOTAL))
        self.recent: list[np.ndarray] = []
        self._share_out()

    def _share_out(self) -> None:
        counts = self.counts.reshape(-1, self.blocks)[:-1]
        sizes = np.floor(counts * ((TOTAL - len(counts)) / counts.sum(0))) + 1
        self.ends = np.cumsum(sizes, 0)
        self.sizes[:-1], self.begins[:-1] = sizes, self.ends - sizes
        self.ends = self.ends.astype(np.int16)

    def predict(self) -> None:
        """Sets both guesses and where their shares of the interval end."""
        one = self.last * np.uint32(0x9E3779B1)
        two = (one ^ self.before) * np.uint32(0x85EBCA6B)
        self.slot1 = self.tables + (one >> np.uint32(23))
        self.slot2 = self.tables + (two >> np.uint32(23))
        self.guess1 = self.order1.take(self.slot1)
        self.guess2 = self.order2.take(self.slot2)
        self.context = self.outcome + (self.guess1 == self.guess2) * self.blocks
        # Shifts divide by the sum of two certain chances and by TOTAL; every outcome keeps a share.
        self.found = self.by_context.take(self.context).view(np.int32).reshape(-1, 2)
        second, first = (1 + ((self.overall + self.found) * np.int32(TOTAL - 3) >> 17)).T
        self.end2 = second
        self.end1 = second + 1 + ((TOTAL - 2 - second) * first >> 12)

    def outcome_share(self, right2: np.ndarray, right1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin = np.where(right2, 0, np.where(right1, self.end2, self.end1))
        return begin, np.where(right2, self.end2, np.where(right1, self.end1, TOTAL)) - begin

    def length_share(self, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.place = length * self.blocks + self.lanes
        return self.begins.take(self.place), self.sizes.take(self.place)

    def update(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray) -> None:
        self.order1[self.slot1] = ids
        self.order2[self.slot2] = ids
        self.before, self.last = self.last, ids
        self.outcome = right2 * (4 * self.blocks) + right1 * (2 * self.blocks) + self.lanes
        # Order 1 was only asked where order 2 was wrong.
        self.right[:, 0], self.right[:, 1], self.asked[:, 1] = right2, right1, ~right2
        aim = self.right * np.int32(CERTAIN)
        self.overall += (aim - self.overall >> RATE) * self.asked
        self.found += (aim - self.found >> RATE) * self.asked
        self.by_context[self.context] = self.found.view(np.int64).ravel()
        self.recent.append(self.place)
        if len(self.recent) == RECOUNT_EVERY:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            self._share_out()


def _bits(ids: np.ndarray) -> np.ndarray:
    # The exponent field of a double; that of 0 lies far below.
    return np.maximum((ids.astype(np.float64).view(np.int64) >> 52) - 1022, 0)


# By an id's length in bits: its leading bit, and the share of one value of the bits below.
LEADING = np.append(0, 2.0 ** np.arange(32))
ONE_VALUE = np.append(1, 0.5 ** np.arange(32))


def encode(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """The coded blocks after a byte with the bits of the largest id, the bytes of each block, and the checksum of its ids."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.uint32)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS)[:, : min(BLOCK_IDS, len(ids))].T)
    longest = int(_bits(columns.max(keepdims=True))[0, 0])
    model = _Model(blocks, longest)
    low, span = np.zeros(blocks), np.full(blocks, TOP)
    words = np.zeros((blocks, 4 * len(columns) + 4), np.uint32)
    flat, at = words.ravel(), model.lanes * words.shape[1] + 1

    def put_words() -> None:
        # A word may take a 17th bit, which is carried over at the end.
        full = np.flatnonzero(span <= WIDE)
        while len(full):
            word = np.floor(low[full] * NARROW)
            flat[at[full]] = word
            at[full] += 1
            low[full] = (low[full] - word * WIDE) * WORD
            span[full] *= WORD
            full = full[span[full] <= WIDE]

    for own in columns:
        model.predict()
        right2 = own == model.guess2
        right1 = (own == model.guess1) & ~right2
        missed = ~(right1 | right2)
        length = _bits(own)
        for begin, size in (model.outcome_share(right2, right1), model.length_share(np.where(missed, length, model.none))):
            share = np.floor(span * SHARE)
            low += share * begin
            np.multiply(share, size, out=span)
        put_words()
        length *= missed
        np.floor(span * ONE_VALUE.take(length), out=span)
        low += span * (own * missed - LEADING.take(length))
        put_words()
        model.update(own, right2, right1)
    for _ in range(3):
        word = np.floor(low * NARROW)
        flat[at] = word
        at += 1
        low = (low - word * WIDE) * WORD
    over = np.flatnonzero(flat > 0xFFFF)
    while len(over):
        flat[over] -= np.uint32(1 << 16)
        flat[over - 1] += np.uint32(1)
        over = over[flat[over - 1] > 0xFFFF] - 1
    used = at - model.lanes * words.shape[1]
    packed = words.astype("<u2")
    out = [packed[b, 1 : used[b]].tobytes() for b in range(blocks)]
    sums = [zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].astype("<u4").tobytes()) for b in range(blocks)]
    return bytes([longest]) + b"".join(out), [len(o) for o in out], sums


def decode(data: bytes, sizes: list[int], checksums: list[int], n: int) -> np.ndarray:
    """The ``n`` ids of a frame; a block whose ids don't match their checksum is an error."""
    blocks = len(sizes)
    if not blocks:
        return np.zeros(0, np.uint32)
    stream = np.append(np.frombuffer(data, "<u2", offset=1), np.zeros(4, np.uint16)).astype(np.float64)
    at = (np.cumsum(sizes) - sizes) // 2
    model = _Model(blocks, data[0])
    code, span = (stream[at] * WORD + stream[at + 1]) * WORD + stream[at + 2], np.full(blocks, TOP)
    at += 3
    last = len(stream) - 1

    def take_words() -> None:
        short = np.flatnonzero(span <= WIDE)
        while len(short):
            # Only in a damaged block does the code leave its interval.
            code[short] = np.minimum(code[short], span[short]) * WORD + stream[np.minimum(at[short], last)]
            at[short] += 1
            span[short] *= WORD
            short = short[span[short] <= WIDE]

    def narrow(share: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        nonlocal code
        code -= share * begin
        np.multiply(share, size, out=span)

    columns = np.zeros((min(BLOCK_IDS, n), blocks), np.uint32)
    for k in range(len(columns)):
        model.predict()
        share = np.floor(span * SHARE)
        place = np.floor(code / share)
        right2 = place < model.end2
        right1 = (place < model.end1) & ~right2
        missed = ~(right1 | right2)
        narrow(share, *model.outcome_share(right2, right1))
        share = np.floor(span * SHARE)
        place = np.minimum(code / share, TOTAL).astype(np.int16)
        length = np.minimum((model.ends <= place).view(np.uint8).sum(0, dtype=np.uint8), data[0]).astype(np.int64)
        narrow(share, *model.length_share(np.where(missed, length, model.none)))
        take_words()
        length *= missed
        np.floor(span * ONE_VALUE.take(length), out=span)
        leading = LEADING.take(length)
        below = np.minimum(np.floor(code / span), np.maximum(leading - 1, 0))
        code -= span * below
        take_words()
        ids = np.where(missed, (leading + below).astype(np.uint32), np.where(right2, model.guess2, model.guess1))
        columns[k] = ids
        model.update(ids, right2, right1)
    ids = np.ascontiguousarray(columns.T).ravel()[:n]
    for b, expected in enumerate(checksums):
        if zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {b} of a frame of token ids is damaged")
    return ids
