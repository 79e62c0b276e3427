"""Find credentials in texts, trying each pattern only where a trigram index says it can match.

Most patterns need some fixed letters, hence fixed trigrams. The index lists, for every trigram the
patterns ask for, the documents that hold it. A pattern's trigrams form a Boolean query (any
alternative, all of its trigrams); intersecting the postings leaves the candidate documents, and
only those are searched with the pattern itself. A pattern without mandatory trigrams, such as a
bare run of hex digits, is tried on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops  # the parse tree of a pattern names its parts with these
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRINGS = 64  # alternatives followed before a pattern part counts as free text


@dataclass(frozen=True)
class SecretRule:
    """A pattern valid for Java and Python, the group that holds the secret and its least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs from its first line to its END line. Where that is missing (cut-off text), it runs through
# the headers and base64 runs that follow; line ends may be written as \n, and lines may have quote or comment marks.
_KEY_GAP = r"(?:\\[nrt]|[^A-Za-z0-9])*+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END)))*+-----END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{_KEY_GAP}(?:(?:Proc-Type|DEK-Info):\x20*[^\x00-\x20\\]++|[A-Za-z0-9+/=]{{16,}}+))*+"
    rf"""(?:{_KEY_GAP}[A-Za-z0-9+/=]{{1,15}}+(?=["'\\<]|\.\.|\x20*(?:[\r\n]|(?![\s\S]))))?+)"""
)
BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("login_url", r"://[A-Za-z0-9._-]+:[^\x00-\x20/@:]+@"),
)


def _exact(node: tuple) -> set[str] | None:
    """All lower-case strings a part of a pattern can match, if they are few."""
    op, arg = node
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is ops.SUBPATTERN:
        return _exact_run(arg[3])
    if op is ops.BRANCH:
        found = [_exact_run(x) for x in arg[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and arg[1] is not ops.MAXREPEAT and arg[1] <= 3:
        one = _exact_run(arg[2])
        return one and {s for n in range(arg[0], arg[1] + 1) for s in _joined([one] * n)}
    return None


def _joined(parts: list[set[str]]) -> set[str]:
    out = {""}
    for p in parts:
        out = {a + b for a in out for b in p}
    return out


def _exact_run(nodes) -> set[str] | None:
    parts = [_exact(n) for n in nodes]
    if None in parts:
        return None
    out = _joined(parts)
    return out if len(out) <= MAX_STRINGS else None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The pattern's Boolean query: a matching text holds all trigrams of at least one entry.

    An empty list means that no trigram is mandatory. Trigrams are lower case.
    """
    runs, run = [], {""}
    for node in [*_parser.parse(pattern), None]:
        strings = _exact(node) if node else None
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = _joined([run, strings])
            continue
        runs.append(run)
        run = strings or {""}
    runs.append(run)
    query = {frozenset()}
    for strings in runs:
        alternatives = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in alternatives:
            query = {a | b for a in query for b in alternatives}
    query = {q for q in query if not any(other < q for other in query)}
    return sorted(query - {frozenset()}, key=sorted)


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(c_id, c_kinds)``: documents and the kinds whose trigram query they satisfy."""
    entries = [(r.kind, k, grams) for r in rules for k, grams in enumerate(trigram_query(r.pattern))]
    wanted = sorted({g for _, _, grams in entries for g in grams})
    # the inverted index: one posting per trigram and document
    lowered = docs.select(F.col(doc_id).alias("c_id"), F.lower(text).alias("lowered"))
    postings = lowered.select("c_id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in wanted]))).alias("gram"))
    # each query entry numbers its trigrams; a document satisfies it when all their bits are set
    asked = F.array(*[F.struct(F.lit(g).alias("q_gram"), F.lit(kind).alias("kind"), F.lit(k).alias("entry"),
                               F.lit(1 << i).cast("bigint").alias("bit"), F.lit((1 << len(grams)) - 1).cast("bigint").alias("full"))
                      for kind, k, grams in entries for i, g in enumerate(sorted(grams))])
    queries = docs.sparkSession.range(1).select(F.inline(asked))
    met = postings.join(queries, F.col("gram") == F.col("q_gram")) \
        .groupBy("c_id", "kind", "entry", "full").agg(F.bit_or("bit").alias("bits")).where("bits = full")
    return met.groupBy("c_id").agg(F.collect_set("kind").alias("c_kinds"))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches of one rule as ``(start, order, end)`` in characters, end exclusive.

    The parts between matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(x["secret"]) >= rule.least, F.concat(a["spans"], span))
                        .otherwise(a["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step, lambda a: a["spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: spans ``(start, kind, end)`` in order; ``kind`` counts ``rules``.

    Matches of one kind never overlap; those of different kinds may. A null or empty text has no
    spans. Repeated and null ids are allowed: every text is searched by itself. A column named
    ``secrets`` is replaced; ``c_id`` and ``c_kinds`` are reserved.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = docs.join(candidates(docs, tuple(indexed), doc_id, text), F.col(doc_id).eqNullSafe(F.col("c_id")), "left")
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    spans = [F.when(F.array_contains("c_kinds", r.kind), _spans(body, r, k)).otherwise(none) if r in indexed
             else _spans(body, r, k) for k, r in enumerate(rules)]
    return found.withColumn("secrets", F.sort_array(F.concat(*spans))).drop("c_id", "c_kinds")


def span_list(spans: Column, rules: tuple[SecretRule, ...]) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(found: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mark``; overlapping spans share one."""
    body = F.col(text)
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(body, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int"))
        return F.when(s["start"] < a["end"], F.struct(F.greatest(a["end"], s["end"]).alias("end"), a["text"].alias("text"))) \
            .otherwise(F.struct(s["end"].alias("end"), F.concat(a["text"], gap, F.lit(mark)).alias("text")))

    clean = F.aggregate("secrets", start, step, lambda a: F.concat(a["text"], F.substring(body, (a["end"] + 1).cast("int"), F.length(body))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(body))
