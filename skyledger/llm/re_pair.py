"""Re-Pair grammar compression of one block of token ids, with random access."""

import io
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import run_start_mask, sizes_to_offsets

# Two symbols and a position in the block fit in one 64-bit sort key.
_SYMBOL_BITS = 21
MAX_IDS_PER_BLOCK = 1 << 20

# A rule costs about three integers to store and saves one per occurrence.
_MIN_PAIR_COUNT = 4
# Stop after the first round that shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """Token ids encoded as a ``sequence`` of grammar symbols.

    Symbol ``s`` is the terminal ``alphabet[s]`` if ``s < len(alphabet)``, otherwise a nonterminal
    for the pair ``rules[s - len(alphabet)]``. It expands to ``lengths[s]`` ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the four arrays in ``.npy`` format, each in its smallest unsigned dtype."""
        buffer = io.BytesIO()
        for array in (self.alphabet, self.rules, self.lengths, self.sequence):
            np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0))))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer).astype(np.int32) for _ in range(4)))

    def extract(self, start: int = 0, stop: int = MAX_IDS_PER_BLOCK) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap that range."""
        offsets = sizes_to_offsets(self.lengths[self.sequence]).astype(np.int32)
        start, stop = np.clip([start, max(start, stop)], 0, offsets[-1]).tolist()
        ids = np.empty(stop - start, np.int32)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self.lengths[symbols] > 0)
            is_rule = symbols >= len(self.alphabet)
            leaves = np.flatnonzero(in_range & ~is_rule)
            inner = np.flatnonzero(in_range & is_rule)
            ids[positions[leaves]] = self.alphabet[symbols[leaves]]
            left, right = self.rules.take(symbols[inner] - len(self.alphabet), axis=0).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[inner], positions[inner] + self.lengths[left]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress up to ``MAX_IDS_PER_BLOCK`` non-negative ids.

    Each round replaces, in one batch, the pairs that are more frequent than the pairs they overlap.
    Sequential Re-Pair, which replaces the most frequent pair at each step, would reach these first.
    """
    if len(ids) > MAX_IDS_PER_BLOCK:
        raise ValueError(f"a block holds at most {MAX_IDS_PER_BLOCK} ids")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1)[ids]
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(alphabet), np.int64)
    while len(sequence) > 1:
        positions, rule_ids, pairs = _find_replacements(sequence)
        sequence[positions] = len(lengths) + rule_ids
        sequence = np.delete(sequence, positions + 1)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if len(positions) <= _MIN_GAIN * len(sequence):
            break
    return Grammar(alphabet, rules, lengths, sequence)


def _find_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one round's replacement positions, the rule index for each, and the new rules."""
    n_pairs = len(sequence) - 1
    mask = (1 << _SYMBOL_BITS) - 1
    keys = sequence[:-1] << _SYMBOL_BITS
    keys |= sequence[1:]
    keys <<= _SYMBOL_BITS
    keys |= np.arange(n_pairs)
    keys.sort()
    positions = keys & mask
    keys >>= _SYMBOL_BITS
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=n_pairs)
    is_frequent = counts >= _MIN_PAIR_COUNT
    positions = positions[np.repeat(is_frequent, counts)]
    pairs = keys[run_starts[is_frequent]]
    counts = counts[is_frequent]

    # Rank pairs by frequency. In a run of one symbol, break ties by taking alternate positions.
    by_count = np.argsort(counts, kind="stable")
    priority = np.full(n_pairs + 2, -1, np.int32)
    priority[1:-1][positions] = np.repeat(
        2 * np.argsort(by_count).astype(np.int32), counts
    )
    priority[1::2] |= 1
    maxima = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    ranks = priority[1:-1][maxima] >> 1

    meets_min_count = np.bincount(ranks, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    pairs = pairs[by_count][meets_min_count]
    is_replaced = meets_min_count[ranks]
    rule_ids = (np.cumsum(meets_min_count) - 1)[ranks[is_replaced]]
    return (
        maxima[is_replaced],
        rule_ids,
        np.column_stack([pairs >> _SYMBOL_BITS, pairs & mask]),
    )
