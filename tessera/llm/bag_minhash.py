"""Signatures whose agreement estimates how much two bags of words overlap.

For every shingle and level of weight runs a Poisson process, the same in every document.
Level 0 covers the weight from 0 to 1, level k that from 2**(k-1) to 2**k, at a rate equal to
its width. Each point of a process falls on a random register and a random unit of weight in
the level, and counts only in documents where the shingle occurs that often. A register keeps
its earliest point, so two documents agree in a register with a probability equal to their
weighted Jaccard similarity: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import re

import numpy as np

from tessera.llm.text_features import ODD, word_hashes

REGISTERS, BANDS = 120, 24
SHINGLE_WORDS = 5
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Points are drawn until a register is empty with a chance of exp(-MARGIN) / REGISTERS.
MARGIN = 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of five words in a row, ascending, and how often each occurs.

    Case is ignored. A text of fewer words has one shingle with all of them.
    """
    hashes = word_hashes(WORD.findall(text.lower()))
    width = min(SHINGLE_WORDS, max(1, len(hashes)))
    shingles = np.zeros(max(1, len(hashes) - width + 1), np.uint64)
    for k in range(min(width, len(hashes))):
        shingles = mixed(shingles * ODD + hashes[k:k + len(shingles)])
    return np.unique(shingles, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The time of the earliest point in each register, a row per bag."""
    sizes = [len(b[0]) for b in bags]
    shingle, count = (np.concatenate([b[k] for b in bags]) for k in range(2))
    doc = np.repeat(np.arange(len(bags)), sizes)
    total = np.bincount(doc, weights=count, minlength=len(bags))
    until = REGISTERS / total * (np.log(REGISTERS) + MARGIN)
    parts, low = [], 0
    while len(shingle):
        width = max(1, low)
        parts.append((mixed(shingle ^ np.uint64(low)), doc, count, np.full(len(doc), low), np.full(len(doc), width)))
        low += width
        more = count > low
        shingle, count, doc = shingle[more], count[more], doc[more]
    seed, doc, count, low, width = (np.concatenate(c) for c in zip(*parts))
    earliest = np.full(len(bags) * REGISTERS, np.inf)
    time, drawn, block = np.zeros(len(seed)), 0, 2
    while len(seed):
        steps = (np.arange(drawn, drawn + block, dtype=np.uint64) + np.uint64(1)) * ODD
        first = mixed(seed[:, None] + steps)
        second = mixed(first ^ ODD)
        waits = -np.log(((first >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / width[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        unit = low[:, None] + 1 + ((second & np.uint64(0xFFFFFFFF)) % width[:, None].astype(np.uint64)).astype(int)
        counts = (times <= until[doc][:, None]) & (unit <= count[:, None])
        register = doc[:, None] * REGISTERS + ((second >> np.uint64(32)) % np.uint64(REGISTERS)).astype(int)
        np.minimum.at(earliest, register[counts], times[counts])
        going = times[:, -1] <= until[doc]
        seed, doc, count, low, width, time = (c[going] for c in (seed, doc, count, low, width, times[:, -1]))
        drawn, block = drawn + block, min(256, 2 * block if drawn else 2)
    return earliest.reshape(-1, REGISTERS)


def short_signature(earliest: np.ndarray) -> np.ndarray:
    """One byte per register, enough to estimate a similarity."""
    return (mixed(earliest.view(np.uint64)) & np.uint64(0xFF)).astype(np.uint8)


def band_keys(short: np.ndarray) -> np.ndarray:
    """The number of each band followed by the five bytes of its registers, as one integer."""
    registers = short.reshape(len(short), BANDS, -1).astype(np.int64)
    keys = np.broadcast_to(np.arange(BANDS), registers.shape[:2])
    for k in range(registers.shape[2]):
        keys = keys << 8 | registers[:, :, k]
    return keys


def bands_before(key: int) -> int:
    """How many bands come before the one that ``key`` belongs to."""
    return key >> 8 * (REGISTERS // BANDS)
