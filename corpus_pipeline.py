"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage before it kept. All
but the last return the columns they were given; other columns than ``doc_id, text, lang, source``
and ``n_chars`` pass through untouched, whatever their names. Empty tables pass through as empty.

    TOKENIZER_DIR=<folder with word_bpe_49k.json>
    corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, put_back, read_documents, set_aside, working_tables
from panelkpi.llm.mixing import mix_sources
from panelkpi.llm.near_duplicates import near_duplicates
from panelkpi.llm.packing import pack, tokenise
from panelkpi.llm.quality_rules import quality_rules
from panelkpi.llm.secret_scan import find_secrets, redact


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the limits of their language and source."""
    judged = quality_rules(set_aside(docs, "doc_id", "text", "lang", "source"))
    return put_back(judged.where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group whose five-word shingles agree to 80 per cent or more: that of the smallest id.

    Every row gets a number of its own, written with it, so rows with repeated or null ids are judged one by one.
    """
    numbered = kept_table(set_aside(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    chosen = groups.join(numbered.select("row", "doc_id").hint("merge"), "row").groupBy("component_id") \
        .agg(F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("row"))
    return put_back(numbered.join(chosen.hint("merge"), "row", "left_semi"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every credential replaced by a mark and ``n_chars`` brought up to date."""
    clean = put_back(redact(find_secrets(set_aside(docs, "doc_id", "text"))), docs.columns)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it: not at all, once or repeatedly."""
    mixed = mix_sources(set_aside(docs, "doc_id", "text", "source")).where("copies > 0")
    return put_back(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents with their places in sequences of 4096 tokens."""
    return pack(tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each starting from the written result of the one before.

    Once a result is written, the working tables of its stage and the result before it are removed.
    """
    docs = read_documents(spark, data_dir)
    earlier: list[str] = []
    for name, stage in STAGES[:-1]:
        with working_tables(spark) as made:
            docs = kept_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
            result = made.pop()
            made += earlier
            earlier = [result]
    return STAGES[-1][1](spark, docs, data_dir)
