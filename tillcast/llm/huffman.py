"""Canonical length-limited Huffman codes over token ids, on numpy arrays."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints of a block; decoding runs all these stretches side by side.
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits of each id's code (0: the id never occurs), at most ``max_bits``.

    Package-merge: in every round the cheapest pairs of the round before
    compete with the single ids; an id's length is how often it is chosen.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} different ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    costs, rounds = single, []
    for _ in range(max_bits - 1):
        pairs = costs[:len(costs) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([single, pairs])
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(single))
        costs = merged[order]
    chosen, own = 2 * len(single) - 2, np.zeros(len(single), np.uint8)
    for is_single in reversed(rounds):
        singles = int(is_single[:chosen].sum())
        own[:singles] += 1
        chosen = 2 * (chosen - singles)
    own[:chosen] += 1
    lengths[used] = own
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id: the lengths alone restore them."""
    codes = np.zeros(len(lengths), np.uint32)
    code = previous = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        bits = int(lengths[i])
        if bits:
            code <<= bits - previous
            codes[i], previous = code, bits
            code += 1
    return codes


def decoding_table(lengths: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next ``max_bits`` bits: the id and its code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (max_bits - lengths[order].astype(np.int64))
    fill = (1 << max_bits) - int(spans.sum())  # only a lone id leaves values unused
    ids, bits = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return np.pad(ids, (0, fill)).astype(np.uint32), np.pad(bits, (0, fill), constant_values=1).astype(np.int64)


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The packed bits, and the bit offset of every ``STRIDE``-th id (unsigned 64-bit)."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    window = codes[ids].astype(np.int64) << (32 - bits - (starts & 7))
    size = (int(ends[-1]) + 7 >> 3) if len(ids) else 0
    packed = np.zeros(size + 4)
    for k in range(4):  # codes never share bits, so sums of their bytes are exact
        packed += np.bincount((starts >> 3) + k, weights=window >> (24 - 8 * k) & 255, minlength=size + 4)
    return packed[:size].astype(np.uint8).tobytes(), starts[::STRIDE].astype("<u8").tobytes()


def decode(packed: bytes, offsets: bytes, n_ids: int, table: tuple[np.ndarray, np.ndarray], max_bits: int) -> np.ndarray:
    """The ids of a block, all stretches between checkpoints at once."""
    symbol, used = table
    data = np.frombuffer(packed + bytes(8), np.uint8).astype(np.int64)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    steps = min(STRIDE, n_ids)
    ids = np.empty((steps, len(at)), np.uint32)
    for step in range(steps):
        value = window[np.minimum(at >> 3, len(window) - 1)] >> (32 - max_bits - (at & 7)) & ((1 << max_bits) - 1)
        ids[step] = symbol[value]
        at += used[value]
    return ids.T.ravel()[:n_ids]
