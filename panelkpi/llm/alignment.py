"""Which tokens of two tokenizers cover the same bytes of a text.

Byte offsets where a token of both tokenizers ends cut a text into groups. No token runs over the start of a word
(a space after a visible character), so tokens and groups of a word, with the spaces before it, are worked out
once for some megabytes of text.

Very long texts are dealt over tasks as fixed ranges of bytes. A range falls into an open beginning, up to its
first word start, the closed groups after it, and an open end from its last word start on. Two neighbouring parts
make one: the open end of the first and the open beginning of the second close. Since the order of joining does not
matter, parts are joined as a tree, a few neighbours at a time, until each text is one part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, text_slices

RANGE_BYTES = 64 << 10
JOINED = 16  # neighbouring parts that become one in a round
WORDS_AT_ONCE, TEXTS_AT_ONCE = 4096, 64
WORD_START = re.compile(r"(?<=\S)(?= [\s\S])")
PLAIN_START = re.compile(rb"(?<=[!-~])(?= [\s\S])")  # the word starts that bytes alone show


def token_bytes(path: str):
    """A function from texts to their token ids, and the bytes of every id. Texts begin with a space."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        return (lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1)), spelled
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # byte-level vocabularies write every byte as one character; a printable byte stands for itself
    shown = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = {c for c in shown if ord(c) < 256}
    others = iter(sorted(set(shown) - printable))
    of_char = {(chr(b) if chr(b) in printable else next(others)): b for b in range(256)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = bytes(of_char[c] for c in token)
    return (lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), spelled


class Aligned(NamedTuple):
    """What a number of words is made of, word by word.

    ``counts`` holds four numbers a word: tokens of the first and of the second tokenizer, groups, and 1 if one of them
    does not give back its bytes. ``links`` has the linked id pairs of all words in a row (first id * 2^32 + second id,
    once for each overlap), ``sizes`` how many are each word's. ``groups`` are the groups as text.
    """

    counts: np.ndarray
    links: np.ndarray
    sizes: np.ndarray
    groups: pa.Array


class Aligner:
    """Aligns words for two tokenizer files, many at a time."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores; more threads only take memory
        self.sides = [token_bytes(first), token_bytes(second)]
        self.lengths = [np.array([len(t) for t in spelled]) for _, spelled in self.sides]
        self.shown = pa.array([str(i) for i in range(max(map(len, self.lengths)))])

    def align(self, words: pa.Array) -> Aligned:
        # what a tokenizer returns takes far more memory than the ids
        parts = [self._align(words.slice(i, WORDS_AT_ONCE).to_pylist()) for i in range(0, max(1, len(words)), WORDS_AT_ONCE)]
        counts, links, sizes, groups = zip(*parts, strict=True)
        return Aligned(np.concatenate(counts), np.concatenate(links), np.concatenate(sizes), pa.concat_arrays(groups))

    def _align(self, words: list[str]) -> Aligned:
        *tokens, valid = self.tokens(words)
        tokens = [np.array(ids, np.int64) for ids in tokens]
        # valid words stand in a row; places are bytes from the start of the first
        stops = np.cumsum(np.array([len(w.encode()) for w in words], np.int64) * np.array(valid, bool))
        ends = [np.cumsum(lengths[ids]) for ids, lengths in zip(tokens, self.lengths, strict=True)]
        both = np.sort(np.concatenate(ends), kind="stable")
        again = np.diff(both, prepend=0) == 0
        cuts, shared = both[~again], both[again]
        a, b = (ids[np.searchsorted(e, cuts)] for ids, e in zip(tokens, ends, strict=True))  # two tokens meet before every cut
        sides = [joined(self.shown.take(pa.array(ids)), np.searchsorted(e, shared, "right"), ",") for ids, e in zip(tokens, ends, strict=True)]
        n_a, n_b, n_groups, n_links = (np.searchsorted(x, stops, "right") for x in (*ends, shared, cuts))
        counts = np.diff(np.stack([n_a, n_b, n_groups, np.cumsum(~np.array(valid, bool))]), prepend=0).T
        return Aligned(counts, a << 32 | b, np.diff(n_links, prepend=0), joined(pc.binary_join_element_wise(*sides, "|"), n_groups, ";"))

    def tokens(self, words: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """Ids of all words in a row by both tokenizers, and which words they give back; the others have no ids.

        Words that stay apart when written in a row are encoded as one text, which is far quicker than one by one.
        """
        text = "".join(words)
        if len(words) < 2 or WORD_START.split(text) == words:
            first, second = (encode([text])[0] for encode, _ in self.sides)
            whole, (_, of_a), (_, of_b) = text.encode(), *self.sides
            if b"".join([of_a[i] for i in first]) == whole == b"".join([of_b[i] for i in second]):
                return first, second, [True] * len(words)
            if len(words) == 1:
                return [], [], [False]
        some = -(-len(words) // 16)
        parts = [self.tokens(words[i:i + some]) for i in range(0, len(words), some)]
        return tuple(list(chain.from_iterable(p)) for p in zip(*parts, strict=True))


def joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """One text for each end: the values from the end before up to it."""
    return pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values), separator)


@cache
def aligner(first: str, second: str) -> Aligner:
    """The worker's aligner for two tokenizer files, kept for later tasks."""
    return Aligner(first, second)


def split_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of texts as ``(codes, ends, words)``: each text's last code, and every distinct word once.

    Texts begin with a space or are empty.
    """
    found, sizes = [pa.array([], pa.string())], []
    for i in range(0, len(texts), TEXTS_AT_ONCE):  # millions of small strings would take far more memory than the texts
        parts = [WORD_START.split(t) if t else [] for t in texts[i:i + TEXTS_AT_ONCE]]
        sizes += map(len, parts)
        found.append(pa.array(list(chain.from_iterable(parts)), pa.string()))
    encoded = pa.concat_arrays(found).dictionary_encode()
    return encoded.indices.to_numpy(), np.cumsum(sizes, dtype=np.int64), encoded.dictionary


def cut_range(body: bytes) -> tuple[bytes, bytes, bytes, bool]:
    """``(opening, closed, ending, starts)`` of a range of bytes; without a word start all of it is opening."""
    found = PLAIN_START.search(body)
    if not found:
        return body, b"", b"", False
    last = body.rfind(b" ", 0, -1)
    while not 0x21 <= body[last - 1] <= 0x7E:
        last = body.rfind(b" ", 0, last)
    return body[:found.start()], body[found.start():last], body[last:], True


def batch_words(texts: list[str], words: Aligner) -> dict[str, list | np.ndarray | pa.Array]:
    """Per text its validity, counts, groups and words; for the batch its distinct words' links and id pairs."""
    codes, ends, distinct = split_texts(texts)
    counts, linked, sizes, shown = words.align(distinct)
    bounds = np.concatenate([[0], ends])

    sums = np.stack([np.diff(np.concatenate([[0], np.cumsum(c[codes])])[bounds]) for c in counts.T], axis=1)
    valid = (sums[:, 3] == 0) & (np.diff(bounds) > 0)
    listed = codes[np.repeat(valid, np.diff(bounds))]
    ends = np.cumsum(np.diff(bounds) * valid)
    groups = joined(shown.take(pa.array(listed)), ends, ";")
    times = np.bincount(listed, minlength=len(distinct))
    pairs, where = np.unique(linked, return_inverse=True)
    links = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), where.astype(np.int32))

    def once(values: pa.Array) -> pa.Array:
        """All values in the first row, none in the others."""
        return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * len(texts), pa.int32()), values)

    return {"valid": valid, "counts": sums[:, :3] * valid[:, None], "groups": groups,
            "words": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), listed.astype(np.int32)),
            "pairs": once(pa.array(pairs)), "times": once(pa.array(np.bincount(where, np.repeat(times, sizes), len(pairs)).astype(np.int64))), "links": once(links)}


BLOCK = "block bigint, words array<int>, pairs array<bigint>, times array<bigint>, links array<array<int>>"
PART = "row bigint, part bigint, opening binary, ending binary, starts boolean, valid boolean, n_a bigint, n_b bigint, n_groups bigint, groups string"


def aligned_parts(source: DataFrame, first: str, second: str, most_bytes: int) -> DataFrame:
    """Alignment of ``(doc_id, row, part, body)``, in blocks of about ``most_bytes``.

    Rows without a ``row`` are whole texts, others ranges of one. The first row of a block also holds its distinct
    id pairs with their counts, and for each distinct word the pairs it links.
    """
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("opening", pa.binary()), ("ending", pa.binary()), ("starts", pa.bool_()), ("valid", pa.bool_()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("block", pa.int64()), ("words", pa.list_(pa.int32())),
                        ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("links", pa.list_(pa.list_(pa.int32())))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, 3, most_bytes):
            if not batch.num_rows:
                continue
            block += 1
            cuts = [(b"", body, b"", True) if row is None else cut_range(body) for row, body in zip(
                batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            done = batch_words([closed.decode(errors="replace") for _, closed, _, _ in cuts], aligner(first, second))
            n = len(cuts)
            idle = np.array([row.is_valid and not cut[1] for row, cut in zip(batch.column(1), cuts, strict=True)])
            columns = [[c[0] for c in cuts], [c[2] for c in cuts], [c[3] for c in cuts], done["valid"] | idle,
                       *done["counts"].T, done["groups"], [block] * n, *(done[c] for c in ("words", "pairs", "times", "links"))]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *arrays], ["doc_id", "row", "part", *schema.names])

    return source.mapInArrow(align, f"doc_id {kind}, {PART}, {BLOCK}")


def join_parts(parts: DataFrame, first: str, second: str) -> DataFrame:
    """Whole texts from ranges ``(doc_id, PART)``, in rounds; ``closed`` lists the id pairs linked where ranges met."""
    kind = parts.schema["doc_id"].dataType.simpleString()

    def close(part: dict, text: bytes, front: bool = False) -> None:
        """Align what two ranges left open and add it behind (or before) the closed groups."""
        if text:
            counts, links, _, found = aligner(first, second).align(pa.array(WORD_START.split(text.decode(errors="replace"))))
            n_a, n_b, n_groups, wrong = counts.sum(axis=0).tolist()
            part["valid"] &= not wrong
            for name, n in (("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups)):
                part[name] += n
            shown, found = [part["groups"]] if part["groups"] else [], found.to_pylist()
            part["groups"] = ";".join(found + shown if front else shown + found)
            part["closed"] = np.concatenate([part["closed"], links]).astype(np.int64)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        whole, *others = rows.sort_values("part").to_dict("records")
        for part in others:
            if not whole["starts"]:
                part["opening"] = whole["opening"] + part["opening"]
                whole = part
            elif not part["starts"]:
                whole["ending"] += part["opening"]
            else:
                close(whole, whole["ending"] + part["opening"])
                whole["valid"] &= part["valid"]
                for name in ("n_a", "n_b", "n_groups"):
                    whole[name] += part[name]
                whole["groups"] = ";".join(filter(None, [whole["groups"], part["groups"]]))
                whole["closed"], whole["ending"] = np.concatenate([whole["closed"], part["closed"]]), part["ending"]
        whole["part"] //= JOINED
        if whole["parts"] <= JOINED:
            close(whole, whole["opening"], front=True)
            close(whole, whole["ending"])
            whole |= {"opening": b"", "ending": b"", "starts": True}  # done; longer texts may need more rounds
        whole["parts"] = -(-whole["parts"] // JOINED)
        return pd.DataFrame([whole])

    columns = ["doc_id", *[c.split()[0] for c in PART.split(", ")]]
    count = F.count(F.lit(1)).over(Window.partitionBy("row"))
    tree = parts.select(*columns, F.array().cast("array<bigint>").alias("closed"), count.alias("parts"))
    most = parts.agg(F.max("part")).first()[0] or 0
    while True:
        tree = tree.groupBy("row", F.floor(F.col("part") / JOINED).alias("of")).applyInPandas(
            join, f"doc_id {kind}, {PART}, closed array<bigint>, parts bigint")
        most //= JOINED
        if not most:
            return tree


def align_tokens(docs: DataFrame, first: str, second: str, digest: bool = False, doc_id: str = "doc_id", text: str = "text",
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a piece model; both see a space before the text.
    ``groups`` writes each group as ``a1,a2|b1``, groups joined by ``;``; with ``digest`` its SHA-256 stands there.
    Every overlap of two tokens is a link. A pair of ids counts as often as it is linked in all texts; ``count_sum``
    adds these counts over a text's links, ``n_best`` is the number of links whose first id is the commonest partner of
    the second. Texts that are null, empty or not given back by both tokenizers have no tokens and empty groups.
    Repeated rows are texts of their own. Executors must be able to read the files.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).cast("binary").alias("body"))
    long = F.coalesce(F.octet_length("body") > range_bytes, F.lit(False))
    whole = source.where(~long).select("doc_id", F.lit(None).cast("bigint").alias("row"), F.lit(0).cast("bigint").alias("part"), F.coalesce("body", F.lit(b"")).alias("body"))
    starts = F.sequence(F.lit(1), F.octet_length("body"), F.lit(range_bytes))
    ranges = source.where(long).withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", F.posexplode(
        F.transform(starts, lambda s: F.substring("body", s, F.lit(range_bytes)))).alias("part", "body")) \
        .withColumn("part", F.col("part").cast("bigint")).repartition("row", "part")
    shown = F.sha2("groups", 256) if digest else F.col("groups")
    short = kept_table(aligned_parts(whole, first, second, 4 << 20).withColumn("groups", F.when(F.col("valid"), shown).otherwise("")), "aligned-texts")
    parts = kept_table(aligned_parts(ranges, first, second, 1).withColumn("block", -F.col("block")), "aligned-ranges")
    joined = kept_table(join_parts(parts, first, second), "aligned-long-texts")

    real = parts.join(joined.where("valid").select("row"), "row", "left_semi").withColumn("groups", F.lit(""))
    blocks = short.unionByName(real)
    book = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")) \
        .select("of", "place", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    met = joined.where("valid").select("row", F.explode("closed").alias("pair"))
    totals = book.select("pair", "times").unionByName(met.select("pair", F.lit(1).cast("bigint").alias("times"))) \
        .groupBy("pair").agg(F.sum("times").alias("f"))
    partners = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = totals.withColumn("best", F.col("f") == F.max("f").over(partners))
    totals = kept_table(totals, "pair-counts")

    kept = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups"]
    kind = docs.schema[doc_id].dataType.simpleString()

    def look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over the links of a block's texts from the counts of its pairs."""
        values = np.zeros((len(counts), 2), np.int64)
        values[counts["place"].to_numpy()] = np.stack([counts["best"].cast(pa.int64()).to_numpy(), counts["f"].to_numpy()], axis=1)
        links = texts["links"].combine_chunks().flatten()

        def sums(lists: pa.ListArray, of: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(of[lists.flatten().to_numpy()], axis=0)])
            return np.diff(total[lists.offsets.to_numpy() - lists.offsets[0].as_py()], axis=0)

        found = sums(texts["words"].combine_chunks(), sums(links, values))
        return texts.select(kept).append_column("n_best", pa.array(found[:, 0])).append_column("count_sum", pa.array(found[:, 1]))

    looked = book.select("of", "place", "pair").join(totals, "pair").select("of", "place", "f", "best")
    summed = blocks.select("block", *kept, "words", "links").groupBy("block").cogroup(looked.groupBy("of")).applyInArrow(
        look_up, f"doc_id {kind}, row bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, n_best bigint, count_sum bigint")
    summed = kept_table(summed, "linked-texts")

    borders = met.join(totals, "pair").select("row", F.col("best").cast("bigint").alias("n_best"), F.col("f").alias("count_sum"))
    of_long = summed.where("row is not null").select("row", "n_best", "count_sum").unionByName(borders) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    counted = [F.when(F.col("valid"), F.col(c)).otherwise(0).alias(c) for c in ("n_a", "n_b", "n_groups")]
    long_texts = joined.join(of_long, "row", "left").select(
        "doc_id", *counted, F.when(F.col("valid"), shown).otherwise("").alias("groups"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"))
    out = summed.where("row is null").drop("row").unionByName(long_texts)
    return out.withColumn("n_links", F.col("n_a") + F.col("n_b") - F.col("n_groups")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
