"""SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash

BITS = 64
SEED = 42
# Shingles whose bits are counted at once: bounds the memory of a very long text.
BLOCK = 1 << 16


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words; a shorter text is one shingle.

    Only A-Z are lower-cased, and only the six ASCII white-space characters
    separate words, which is what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a : b - 1], SEED) for a, b in zip(starts, ends[min(length, len(words)) - 1 :])]


def fingerprint(text: bytes | None, length: int) -> int:
    """The bits that over half of the shingle hashes have set; 0 without words."""
    hashes = np.array(shingle_hashes(text or b"", length), dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), BLOCK):
        part = hashes[k : k + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes))
    return int.from_bytes(bits.tobytes(), "big")
