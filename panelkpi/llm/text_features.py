"""Features of whole texts for the classifiers, and what both need around their fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, split_words, text_slices

BITS = 20  # features are hashed to this many bits
#: (text number, feature) pairs of a batch, each once, in order
Pairs = tuple[np.ndarray, np.ndarray]


def string_keys(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that any of their bits can be used alone."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def distinct_pairs(texts: list[np.ndarray], features: list[np.ndarray]) -> Pairs:
    low = np.int64((1 << BITS) - 1)
    keys = np.concatenate([(t << BITS) | (mix(f).view(np.int64) & low) for t, f in zip(texts, features, strict=True)])
    keys = np.unique(keys)
    return keys >> BITS, keys & low


def style_features(texts: pa.Array) -> Pairs:
    """Words, and one to three neighbouring word shapes.

    A shape keeps punctuation and writes runs of small letters, capitals and digits as one ``a``,
    ``A`` or ``0``; a word equal to the one before it has shapes of its own.
    """
    codes, starts, words = split_words(texts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    shapes = words
    for letters, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, letters, sign)
    key, shape = string_keys(pc.utf8_lower(words))[codes], string_keys(shapes)[codes] + np.uint64(1)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    shape = np.where(again, ~shape, shape)
    owners, features, run = [text, text], [key, shape], shape
    for n in (1, 2):
        run = mix(run[:-1]) + shape[n:]
        owners.append(np.where(text[n:] == text[:-n], text[n:], -1))
        features.append(run)
    pairs = distinct_pairs(owners, features)
    inside = pairs[0] >= 0
    return pairs[0][inside], pairs[1][inside]


def word_features(texts: pa.Array) -> Pairs:
    """Lower-case words without the punctuation around them."""
    codes, starts, words = split_words(texts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bare = pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return distinct_pairs([text], [string_keys(bare)[codes]])


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is kept from all fits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def sample(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of ``(doc_id, ...)`` with the smallest hash of the id, or all if there are fewer.

    The share of hashes that holds about twice as many rows is cut off first, so the sort meets few rows at any size.
    """
    share = 2 * most / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.xxhash64("doc_id") < int((share - 0.5) * 2**64))
    return kept_table(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "training-sample")


def sample_features(docs: DataFrame, picked: DataFrame, features: Callable[[pa.Array], Pairs]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The label column ``y`` of the picked documents and their features, ordered by id."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            text, found = features(batch.column(2))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.int32)))],
                ["doc_id", "y", "found"])

    joined = docs.select("doc_id", "text").join(picked.select("doc_id", "y"), "doc_id").select("doc_id", "y", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    table = joined.mapInArrow(rows, f"doc_id {kind}, y int, found array<int>").toArrow().sort_by("doc_id")
    found = table["found"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.int32()))
    flat, offsets = found.flatten().to_numpy(), found.offsets.to_numpy()
    return table["y"].to_numpy(), np.split(flat, offsets[1:-1] - offsets[0]) if len(table) else []


def score_texts(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row, the whole text at a time."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)), pa.float64())], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(rows, f"doc_id {kind}, score double")
