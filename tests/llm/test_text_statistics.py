"""Token alignment, fingerprints and phrases against plain Python versions, on small rows made up here."""

import os
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from panelkpi.llm import alignment, fingerprints, phrases

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, groups string, row string, f string"


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "x", "y", "z") for k, t in enumerate(texts)], SCHEMA)


def plain_tokens(text):
    """``(ids, end offsets)`` of both tokenizers over the whole text, or None where the bytes differ."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, out = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND), []
    first.encode_special_tokens = True
    found = first.encode(" " + text, add_special_tokens=False)
    out.append((found.ids, [len((" " + text)[:e].encode()) for _, e in found.offsets]))
    ids = second.encode(text)
    shown = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if b"".join(shown) != (" " + text).encode():
        return None
    return [*out, (ids, np.cumsum([len(s) for s in shown]).tolist())]


def test_alignment_of_no_rows(spark):
    assert alignment.align_tokens(frame(spark, []), FIRST, SECOND).count() == 0


def test_aligning_takes_little_memory_beside_the_text():
    """Hardly any word of this made-up text comes twice."""
    words = alignment.aligner(FIRST, SECOND)
    rng = np.random.default_rng(3)
    texts = [" " + " ".join(f"{x:x}" for x in rng.integers(1 << 24, 1 << 28, 400)) for _ in range(300)]
    tracemalloc.start()
    found = alignment.batch_words(texts, words)
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found["valid"].all() and found["counts"][:, 0].min() >= 400
    assert most < 70 * sum(map(len, texts)) and kept < 20 * sum(map(len, texts))


def test_words_are_encoded_alike_alone_and_in_a_row():
    words = alignment.aligner(FIRST, SECOND)
    odd = [" one", " two ", "  three", " a▁b", " x\n\n", "  y", " <|endoftext|>", " é", " \n", " 漢字", "", " it's"] * 40
    together, alone = words.align(pa.array(odd)), [words.align(pa.array([w])) for w in odd]
    assert together.groups.to_pylist() == [x.groups[0].as_py() for x in alone]
    for k in range(3):
        assert together[k].tolist() == np.concatenate([x[k] for x in alone]).tolist()


def plain_collocations(rows, least, top):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found, total = {}, Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in sorted(found.items()):
        real = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in real.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in real.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return out


def test_rare_windows_lose_their_last_words():
    codes, times = np.array([[1, 1, 1, 2], [3, 3, 4, 5], [6, 7, 8, 9]]), np.array([5, 1, 1, 9])
    phrases.shorten_rare(codes, times, 3, 0)
    assert codes.tolist() == [[1, 1, 1, 2], [3, 3, 0, 5], [6, 0, 0, 9]]


def test_working_tables_go_and_results_stay(spark):
    from panelkpi.llm.common import kept_table, working_tables

    with working_tables(spark) as made:
        kept_table(spark.range(3).toDF("x"), "helper")
        result = kept_table(spark.range(5).toDF("x"), "result")
        stays, goes = made.pop(), list(made)
    assert result.count() == 5 and os.path.isdir(stays.removeprefix("file:"))
    assert goes and not any(os.path.exists(path.removeprefix("file:")) for path in goes)
