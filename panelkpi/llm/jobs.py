"""Ready-made corpus jobs taking ``(spark, data_dir)``, a folder with one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, read_documents


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, fixed base rules and the adaptive verdict for every document."""
    from panelkpi.llm.quality_rules import MEASURED, group_limits, judge, with_measures

    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    measured = kept_table(with_measures(docs).drop("text"), "quality-measures")
    return judge(measured, group_limits(measured)).select("doc_id", *MEASURED, "base_failed", "kept")


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at set weights."""
    from panelkpi.llm.mixing import mix_sources

    out = mix_sources(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in every document: counts, a digest of the base kinds, all spans."""
    from panelkpi.llm.secret_scan import BASE_RULES, MORE_RULES, find_secrets, span_list

    rules = BASE_RULES + MORE_RULES
    found = find_secrets(read_documents(spark, data_dir).select("doc_id", "text"), rules)

    def count_of(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count_of(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(span_list(base, rules), 256).alias("base_sha256"),
                        span_list(F.col("secrets"), rules).alias("spans"))


# Which crawled sites and languages a corpus takes, as (host, path, verdict).
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and deciding rule for the url of every crawled page."""
    from panelkpi.llm.url_rules import judge_urls, rule_table

    pages = read_documents(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict", "url")


def sequence_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents tokenised and placed in sequences of 4096 tokens."""
    from panelkpi.llm.packing import pack, tokenise

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenise(read_documents(spark, data_dir), path, with_ids=False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    from panelkpi.llm.vector_search import top_k

    return top_k(read_documents(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares."""
    from panelkpi.llm.licenses import find_licenses

    found = find_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "licenses", "license_sentences")


def quality_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; accepted from a score of 0.3."""
    from panelkpi.llm.quality_model import quality_scores
    from panelkpi.llm.text_features import held_out

    scores = quality_scores(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity of every document; toxic from a score of 0.5."""
    from panelkpi.llm.text_features import held_out
    from panelkpi.llm.toxicity import toxicity_scores

    scores = toxicity_scores(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent or more."""
    from panelkpi.llm.near_duplicates import near_duplicates

    return near_duplicates(read_documents(spark, data_dir), width=3, percent=85)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, with a digest of the shared groups."""
    from panelkpi.llm.alignment import align_tokens

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stand together most firmly in each language."""
    from panelkpi.llm.phrases import collocations

    return collocations(read_documents(spark, data_dir))
