"""What the corpus operators share: words, tables kept on shared storage, and rows kept whole.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return, everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.sources.storage import file_system, fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank one."""
    inner = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes the tables that steps inside the block keep, once the block is done.

    Yields the list of their paths; a table taken off it stays.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        for path in made:
            files, where = file_system(spark, path)
            files.delete(where, True)


def kept_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then start from files that outlive executors, and the planner knows their size. Zstandard
    keeps texts and token ids clearly smaller than the session's usual codec.
    """
    path = fresh_dir(df.sparkSession, purpose)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of a batch of texts as ``(codes, starts, vocabulary)``.

    ``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, each a position in
    ``vocabulary``, which holds every distinct word of the batch once. Null counts as empty.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    words = encoded.dictionary
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if len(words) and not real.all():  # an edge of white space leaves an empty part
        keep = real[codes]
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return codes, starts, words


def text_slices(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most_bytes`` of text or a single row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(size):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Only the ``used`` columns, with all others packed into ``_rest`` so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*rest).alias("_rest")] if rest else []))


def put_back(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` as they were before ``set_aside``, in their order."""
    packed = df.schema["_rest"].dataType.names if "_rest" in df.columns else []
    return df.select(*[F.col("_rest")[c].alias(c) if c in packed else F.col(f"`{c}`") for c in columns])
