"""Compression of token ids: an adaptive range coder that mixes three predictions, with blocks that advance side by side."""

from __future__ import annotations

import zlib

import numpy as np

#: Precision of the frequencies of ids and of the weights in the mix, in bits.
ID_BITS, WEIGHT_BITS = 20, 16
#: Slots in which a block remembers what followed one id, and two ids.
ONE_BITS, TWO_BITS = 10, 11
#: Speed at which the trust in a prediction follows its hits, as a power of two.
RATE = 4
U64, TOP = np.uint64, np.uint64(2**48)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**ID_BITS, none below one."""
    scaled = np.maximum(counts * (2**ID_BITS - len(counts)) // counts.sum(), 0) + 1
    scaled[np.argmax(scaled)] += 2**ID_BITS - scaled.sum()
    return scaled


class _Mix:
    """The chances of the next id of each block: what followed the last two ids, the last one, and all ids by frequency.

    Orders 2 and 1 each put their weight on the id that came last in their context; order 0 spreads the rest.  A weight is
    the order's share of hits so far, kept apart for steps where both orders agree.  Each block starts from nothing.
    """

    def __init__(self, blocks: int, freq: np.ndarray):
        self.freq, self.start = freq.astype(np.int64), np.cumsum(freq) - freq
        self.lane = np.arange(blocks)
        self.one = np.zeros((blocks, 2**ONE_BITS), np.int32)
        self.two = np.zeros((blocks, 2**TWO_BITS), np.int32)
        self.last = np.zeros(blocks, np.uint32)
        self.slot1 = np.zeros(blocks, np.int64)
        self.slot2 = np.zeros(blocks, np.int64)
        self.trust2 = np.full((2, blocks), 2 ** (WEIGHT_BITS - 2), np.int64)
        self.trust1 = np.full(blocks, 2 ** (WEIGHT_BITS - 2), np.int64)

    def expect(self, n: int) -> None:
        """Weigh the predictions for the first ``n`` blocks.  Expected ids are one more than their place; 0 is none."""
        lane = self.lane[:n]
        self.e2, self.e1 = self.two[lane, self.slot2[:n]], self.one[lane, self.slot1[:n]]
        self.agree = (self.e2 == self.e1).astype(np.int64)
        self.share2 = self.trust2[self.agree, lane]
        w2 = np.where(self.e2 > 0, self.share2, 0)
        w1 = np.where((self.e1 > 0) & (self.agree == 0), (2**WEIGHT_BITS - w2) * self.trust1[:n] >> WEIGHT_BITS, 0)
        self.w0, self.w1, self.w2 = 2**WEIGHT_BITS - w2 - w1, w1 << ID_BITS, w2 << ID_BITS

    def interval(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of an id's share of ``2**(ID_BITS + WEIGHT_BITS)``."""
        number = place + 1
        start = self.w0 * self.start[place] + self.w1 * (self.e1 < number) + self.w2 * (self.e2 < number)
        return start, self.w0 * self.freq[place] + self.w1 * (self.e1 == number) + self.w2 * (self.e2 == number)

    def find(self, point: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The place whose share holds ``point``; ``owner`` tells it for each unit of frequency."""
        rest, found = point.copy(), np.full(len(point), -1)
        for expected, weight in ((self.e1, self.w1), (self.e2, self.w2)):
            place = np.maximum(expected - 1, 0)
            start, size = self.interval(place)
            found = np.where((weight > 0) & (point >= start) & (point < start + size), place, found)
            rest -= np.where(point >= start + size, weight, 0)
        return np.where(found >= 0, found, owner[np.minimum(rest // self.w0, 2**ID_BITS - 1)])

    def learn(self, n: int, place: np.ndarray) -> None:
        """Take in the ids that came."""
        lane, top, number = self.lane[:n], 2**WEIGHT_BITS - 2**8, (place + 1).astype(np.uint32)
        hit2, hit1 = self.e2 == number, self.e1 == number
        self.trust2[self.agree, lane] = self.share2 + ((hit2 * top + 2**7 - self.share2) >> RATE)
        self.trust1[:n] += np.where(hit2, 0, (hit1 * top + 2**7 - self.trust1[:n]) >> RATE)
        self.two[lane, self.slot2[:n]] = number
        self.one[lane, self.slot1[:n]] = number
        mixed = number * np.uint32(0x9E3779B1)
        self.slot1[:n] = mixed >> np.uint32(32 - ONE_BITS)
        self.slot2[:n] = (mixed + self.last[:n] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - TWO_BITS)
        self.last[:n] = number


class _Range:
    """Intervals of all blocks; 16 bits leave a block whenever its interval is narrower than 2**48."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, U64)
        self.width = np.full(blocks, 2**64 - 1, U64)

    def narrow(self, n: int, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Narrow to a share of the interval; the blocks to be shifted."""
        step = self.width[:n] >> U64(ID_BITS + WEIGHT_BITS)
        self.low[:n] += step * start.astype(U64)
        self.width[:n] = step * size.astype(U64)
        return np.flatnonzero(self.width[:n] < TOP)

    def shift(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut intervals that straddle a multiple of 2**48, and move on; the bits that left, and the blocks still narrow."""
        low = self.low[at]
        self.width[at] = np.minimum(self.width[at], TOP - (low & (TOP - U64(1)))) << U64(16)
        self.low[at] = low << U64(16)
        return (low >> U64(48)).astype(np.uint16), at[self.width[at] < TOP]


def encode_blocks(ids: np.ndarray, freq: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Code places in the table of ids, ``block`` at a time; the 16-bit words of all blocks, and their number in each."""
    blocks = -(-len(ids) // block)
    table = np.zeros(blocks * block, np.int32)
    table[: len(ids)] = ids
    steps = np.ascontiguousarray(table.reshape(blocks, block).T)
    short = len(ids) - (blocks - 1) * block
    mix, coder = _Mix(blocks, freq), _Range(blocks)
    words, used = np.zeros((blocks, 2 * block + 8), np.uint16), np.zeros(blocks, np.int64)
    for t in range(block):
        n = blocks if t < short else blocks - 1
        if not n:
            break
        place = steps[t, :n]
        mix.expect(n)
        at = coder.narrow(n, *mix.interval(place))
        while len(at):
            if used.max() >= words.shape[1] - 4:
                words = np.pad(words, ((0, 0), (0, block + 8)))
            left, still = coder.shift(at)
            words[at, used[at]] = left
            used[at] += 1
            at = still
        mix.learn(n, place)
    coder.low += -coder.low & U64(2**32 - 1)  # whatever follows these two words stays inside the interval
    for _ in range(2):
        words[np.arange(blocks), used] = (coder.low >> U64(48)).astype(np.uint16)
        coder.low <<= U64(16)
        used += 1
    return words[np.arange(words.shape[1]) < used[:, None]], used


def decode_blocks(words: np.ndarray, used: np.ndarray, freq: np.ndarray, block: int, total: int) -> np.ndarray:
    """The places coded by ``encode_blocks``."""
    blocks = len(used)
    short = total - (blocks - 1) * block
    owner = np.repeat(np.arange(len(freq), dtype=np.int32), freq)
    words = np.append(words, np.zeros(4, np.uint16)).astype(U64)
    at = np.cumsum(used) - used
    code = words[at] << U64(48) | words[at + 1] << U64(32) | words[at + 2] << U64(16) | words[at + 3]
    at = at + 4
    mix, coder = _Mix(blocks, freq), _Range(blocks)
    steps = np.zeros((block, blocks), np.int32)
    for t in range(block):
        n = blocks if t < short else blocks - 1
        if not n:
            break
        mix.expect(n)
        point = (code[:n] - coder.low[:n]) // (coder.width[:n] >> U64(ID_BITS + WEIGHT_BITS))
        place = mix.find(np.minimum(point, U64(2 ** (ID_BITS + WEIGHT_BITS) - 1)).astype(np.int64), owner)
        moved = coder.narrow(n, *mix.interval(place))
        while len(moved):
            _, still = coder.shift(moved)
            code[moved] = code[moved] << U64(16) | words[np.minimum(at[moved], len(words) - 1)]
            at[moved] += 1
            moved = still
        steps[t, :n] = place
        mix.learn(n, place)
    return steps.T.reshape(-1)[:total]


def checksums(ids: np.ndarray, block: int) -> np.ndarray:
    """CRC-32 of each block's ids as little-endian 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return np.array([zlib.crc32(data[i : i + 4 * block]) for i in range(0, len(data), 4 * block)], np.uint32)
