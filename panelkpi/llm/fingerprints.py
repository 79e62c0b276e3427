"""Short fingerprints of whole texts, whose agreement estimates how many shingles two texts share.

Every shingle is hashed once and falls into one of the bins; a bin keeps its smallest hash. An empty bin copies
the first filled one in a fixed random order of its own, the same for all texts, so that short texts compare as
well as long ones. Of each bin only the lowest bits are stored. Unrelated bins agree by chance once in
``2 ** BITS`` times, which the comparison takes off again.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkpi.llm.common import split_words, text_slices
from panelkpi.llm.text_features import mix, string_keys

BINS, BITS = 256, 4
MOST_TEXTS = 4096  # texts sketched at once
WIDTH = 5  # words in a shingle
#: for every bin, all bins in a random order of its own
_ORDER = mix(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64))).reshape(BINS, BINS).argsort(axis=1)
_SALT = mix(np.arange(1, BINS + 1, dtype=np.uint64))
_EMPTY = ~np.uint64(0)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash)`` of every shingle; a text shorter than a shingle is one."""
    codes, starts, words = split_words(pc.ascii_lower(texts))
    keys, sizes = mix(string_keys(words))[codes], np.diff(starts)
    first = np.repeat(starts[:-1], np.maximum(sizes - width + 1, sizes > 0))
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - width + 1, sizes > 0))
    first = first + np.arange(len(first)) - np.searchsorted(owner, owner)
    end, hashes = starts[owner + 1], np.zeros(len(first), np.uint64)
    for n in range(width):
        word = keys[np.minimum(first + n, len(keys) - 1)]
        hashes = mix(hashes + np.where(first + n < end, word, np.uint64(n)))
    return owner, hashes


def sketches(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The low bits of all bins per text, and which texts have words at all."""
    owner, hashes = shingle_hashes(texts, width)
    lowest = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(lowest, owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    lowest = lowest.reshape(-1, BINS)
    filled = lowest != _EMPTY
    some = filled.any(axis=1)
    text, empty = np.nonzero(~filled & some[:, None])
    for turn in range(BINS):  # an empty bin asks the others in its order; most find a filled one at once
        asked = _ORDER[empty, turn]
        found = filled[text, asked]
        lowest[text[found], empty[found]] = lowest[text[found], asked[found]]
        text, empty = text[~found], empty[~found]
        if not len(text):
            break
    # mixed with the bin's number, so that copies of one hash differ and agree by chance one by one
    return (mix(lowest + _SALT) & np.uint64((1 << BITS) - 1)).astype(np.uint8), some


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as base64.

    A-Z count as small letters. A text shorter than a shingle is one shingle; a null text or one without words has
    an empty fingerprint. Equal texts have equal fingerprints.
    """
    shown = []
    slices = text_slices([pa.record_batch([texts], ["text"])], 0, 4 << 20)
    for part in (b.slice(i, MOST_TEXTS).column(0) for b in slices for i in range(0, b.num_rows, MOST_TEXTS)):
        bins, some = sketches(part)
        packed = bins[:, ::2] << BITS | bins[:, 1::2]
        shown += [base64.b64encode(p).decode() if any_words else "" for p, any_words in zip(packed, some.tolist(), strict=True)]
    return pa.array(shown, pa.string())


def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1.

    Two empty fingerprints are alike, an empty one and another are not; null with anything is null.
    """
    def bins(prints: pa.Array) -> np.ndarray:
        size = BINS * BITS // 8
        raw = b"".join(base64.b64decode(p).ljust(size, b"\0") for p in prints.to_pylist())
        packed = np.frombuffer(raw, np.uint8).reshape(-1, size)
        return np.stack([packed >> BITS, packed & ((1 << BITS) - 1)], axis=-1).reshape(len(packed), BINS)

    usable = pc.and_(pc.is_valid(left), pc.is_valid(right))
    left, right = pc.fill_null(left, ""), pc.fill_null(right, "")
    chance = 2.0 ** -BITS
    shared = np.maximum(((bins(left) == bins(right)).mean(axis=1) - chance) / (1 - chance), 0)
    one_empty = pc.xor(pc.equal(left, ""), pc.equal(right, ""))
    return pc.if_else(usable, pc.if_else(one_empty, 0.0, pa.array(shared)), None)


#: the same as column functions
fingerprint = F.arrow_udf(fingerprints, T.StringType())
likeness = F.arrow_udf(likenesses, T.DoubleType())
