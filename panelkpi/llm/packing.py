"""Tokenise documents and pack them into as few fixed-size training sequences as possible.

Packing runs in rounds. Each round deals its items into groups of bounded size, packs every group
by best fit, sends off the sequences that are nearly full and passes the underfull ones on as
items of the next round, in fewer groups. Small documents fill gaps early, so only a few underfull
sequences per group climb the tree and the last round is one small group.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkpi.llm.common import kept_table, split_words, text_slices

END_ID = 1
GROUP_ITEMS = 20_000
NEARLY_FULL = 0.98
#: punctuation, letters, punctuation: what the tokenizer splits in just this way
_PLAIN = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordIds:
    """Token ids of texts, word by word, for a tokenizer that drops white space.

    No token spans two words, so a text's ids are those of its words in a row and each distinct
    word is encoded once. Words stay remembered up to ``limit``, then the memory starts afresh.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_chars = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.parts: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.parts.clear()
        self.index: dict[str, int] = {}
        self.ids, self.first, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _part(self, part: str) -> list[int]:
        if part not in self.parts:
            written = part if part.isascii() else part.translate(self.byte_chars)
            self.parts[part] = [t.id for t in self.tokenizer.model.tokenize(written)] if part else []
        return self.parts[part]

    def _encode(self, word: str) -> list[int]:
        plain = None if "<|" in word else _PLAIN(word)
        if plain:
            return self._part(plain[1]) + self._part(plain[2].lower()) + self._part(plain[3])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        encoded = [self._encode(w) for w in words]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
        self.count = np.append(self.count, counts)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, counts.sum()))
        self.index.update(zip(words, range(len(self.index), len(self.count)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``END_ID``, and where each text starts."""
        if len(self.index) > self.limit:
            self.forget()
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are written <|...|>
            texts = pc.ascii_lower(texts)  # as the tokenizer does, so that fewer words differ
        codes, starts, words = split_words(texts)
        listed = words.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in listed if w not in self.index])
        where = np.fromiter(map(self.index.__getitem__, listed), np.int64, len(listed))
        places = where[codes] if len(words) else np.zeros(0, np.int64)
        counts = self.count[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.first[places] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[starts]
        return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))


_tokenizers: dict[str, WordIds] = {}


def tokenise(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = True,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``.

    A document is its token ids and a closing 1; null counts as an empty text. Only documents
    over ``capacity`` tokens are cut, every ``capacity`` tokens. The checksum is that of the ids
    as little-endian unsigned 32-bit numbers. ``tokenizer_path`` must be readable on executors.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")],
                           *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:  # kept for later tasks of the same worker
            _tokenizers[tokenizer_path] = WordIds(tokenizer_path)
        for batch in text_slices(batches, 1, 16 << 20):
            ids, bounds = _tokenizers[tokenizer_path].encode(batch.column(1))
            sizes = np.diff(bounds)
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            first = bounds[doc] + start
            sums = [zlib.crc32(ids[a:a + b]) for a, b in zip(first.tolist(), length.tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                       pa.array(sums, pa.int64())]
            if with_ids:  # pieces cover the ids without gaps
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(doc_id, text).mapInArrow(pieces, schema)


def best_fit(items: np.ndarray, lengths: np.ndarray, capacity: int) -> pd.DataFrame:
    """Pack by best fit, longest first: ``item, bin, offset, fill``; a bin is named by its first item."""
    order = np.lexsort((items, -lengths))
    room: dict[int, list[int]] = defaultdict(list)  # bins by free space; bit f of ``free``: there is one
    free, names, fills = 0, [], []
    bins, offsets = np.empty(len(items), np.int64), np.empty(len(items), np.int64)
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            b = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space, b = capacity, len(names)
            names.append(items[i])
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += length
        if space > length:
            free |= 1 << (space - length)
            room[space - length].append(b)
    return pd.DataFrame({"item": items, "bin": np.array(names, np.int64)[bins], "offset": offsets,
                         "fill": np.array(fills, np.int64)[bins]})


def pack(pieces: DataFrame, capacity: int = 4096, group_items: int = GROUP_ITEMS, nearly_full: float = NEARLY_FULL) -> DataFrame:
    """``pieces`` (any columns and a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Offsets of a sequence run without gaps from 0. Equal rows are packed like any others; an empty
    table gives an empty result; columns named like an added one are replaced, ``item``, ``bin``,
    ``fill`` and ``at`` are reserved. Rounds end when one group holds all that is left or merging
    no longer saves sequences.
    """
    pieces = kept_table(pieces.drop("sequence_id", "offset").withColumn("item", F.monotonically_increasing_id()), "pack-pieces")
    schema = "item bigint, bin bigint, offset bigint, fill bigint"

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        return best_fit(rows["item"].to_numpy(), rows["length"].to_numpy(), capacity)

    placed = pieces.select("item", F.col("item").alias("bin"), F.lit(0).cast("bigint").alias("offset"))
    left, n = pieces.where(F.col("length") < capacity).select("item", "length"), None
    n = left.count()
    while n:
        groups = math.ceil(n / group_items)
        dealt = left.withColumn("group", F.pmod(F.xxhash64("item", F.lit(groups)), F.lit(groups)))
        packed = kept_table(dealt.groupBy("group").applyInPandas(pack_group, schema), "pack-round")
        moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("to"), F.col("offset").alias("at"))
        placed = placed.join(moved, "bin", "left").select(
            "item", F.coalesce("to", "bin").alias("bin"), (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset"))
        bins = packed.where("item = bin")
        stats = bins.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("fill") < nearly_full * capacity).alias("under")).first()
        if groups == 1 or stats["all"] > 0.99 * n:
            break
        left, n = bins.where(F.col("fill") < nearly_full * capacity).select("item", F.col("fill").alias("length")), stats["under"]
    return pieces.join(placed.withColumnRenamed("bin", "sequence_id"), "item").drop("item")
