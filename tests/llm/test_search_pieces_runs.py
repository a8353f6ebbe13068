"""Lexical search, sentencepiece pieces and periodic runs against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventgate.llm import lexical_search, periodic_runs, piece_bpe, queries
from eventgate.llm.common_extension import ExtensionIndex

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LONG = " ".join(random.Random(5).choices(["tick", "tock", "Größe", "x1"], k=3000))
# Nulls, empty and odd texts, loops, one long text, repeated rows and ids.
TEXTS = [
    (1, "The cat sat on the mat."), (2, "the CAT, the dog; the 日本 bird"), (3, None), (4, ""), (5, " \t\n"), (6, "..."),
    (7, "a a a a a a b b"), (8, "tick tock " * 9 + "boom"), (9, LONG), (10, "la " * 5000), (11, "cat"), (12, "cat"),
    (11, "cat"), (None, "dog cat cat"), (13, "one  two   three▁four     five\nsix<s></s> ́J"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with extra columns named like those of results."""
    return spark.createDataFrame([(i, t, 0, 0.0, "x") for i, t in TEXTS],
                                 "doc_id long, text string, rank int, score double, runs string").repartition(3)


def terms_of(text):
    return TERM.findall((text or "").encode().lower())


def ranking(items, top):
    held = [(doc, Counter(terms_of(text))) for doc, text in TEXTS if terms_of(text)]
    total = sum(sum(terms.values()) for _, terms in held)
    frequency = Counter(term for _, terms in held for term in terms)
    for item, text in items:
        scores = []
        for doc, terms in held:
            norm = 25 + 75 * sum(terms.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 8 * norm)) for term in terms_of(text) if term in terms)
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        for place, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, place, None if doc == math.inf else doc, -score


@pytest.mark.parametrize("block", [4096, 2])
def test_ranking_matches_a_scan_of_all_documents(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(lexical_search, "SUMS_AT_ONCE", 64)
    items = [(1, "cat dog cat"), (2, "The the mat bird"), (3, None), (4, "unheard of"), (5, "tick tock x1 boom größe"), (6, "cat dog")]
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = lexical_search.rank_documents(docs, table, top=3)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(ranking(items, 3))
    assert lexical_search.rank_documents(docs.where("doc_id < 0"), table).isEmpty()
    assert lexical_search.rank_documents(docs, table.where("item_id < 0")).isEmpty()


def test_pieces_match_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, path), path).collect()
    ids = [(i, library.encode(text or "", add_bos=True, add_eos=True)) for i, text in TEXTS]
    assert sorted(str((row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"])) for row in rows) == \
        sorted(str((i, each, library.decode(each))) for i, each in ids)
    assert piece_bpe.encode_pieces(docs.where("doc_id < 0"), path).isEmpty()


def test_merge_rounds_match_the_library_on_random_texts():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_bpe.load_model(piece_bpe.read_model(path))
    rng = random.Random(3)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(3000)]
    texts += ["".join(rng.choices("ab e\n▁é한🎉", k=rng.randint(0, 40))) for _ in range(3000)] + ["a" * 999, " " * 999, "the" * 99]
    words = [model.split(text) for text in texts]
    merged = dict(zip(all_words := sorted(set().union(*words)), model.merge_words(all_words)))
    for text, each, expected in zip(texts, words, library.encode(texts)):
        assert np.frombuffer(b"".join(merged[word] for word in each), "<u4").tolist() == expected, text
    for _ in range(3000):
        ids = rng.choices(range(300), k=8)
        assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def runs_of(words):
    """Every stretch that agrees with itself some words on, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - begin + period
                if length >= max(6, 4 * period):
                    found.setdefault((begin, length), period)
                begin = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_scan_of_every_period(docs):
    expected = []
    for doc, text in TEXTS:
        words = (text or "").encode().split()
        found = runs_of(words) if len(words) < 4000 else [(0, len(words), 1)]
        gone = {at for start, length, period in found for at in range(start + period, start + length)}
        left = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        expected.append(str((doc, len(words), found, left)))
    rows = periodic_runs.periodic_runs(docs).collect()
    assert sorted(str((row[0], row[1], [tuple(run) for run in row[2]], row[3])) for row in rows) == sorted(expected)
    assert periodic_runs.periodic_runs(docs.where("doc_id < 0")).isEmpty()


def test_runs_of_random_texts_with_loops():
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        words = [rng.randrange(rng.choice([1, 2, 30])) for _ in range(rng.choice([0, 5, 50, 500]))]
        for _ in range(len(words) and rng.randrange(3)):
            begin, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 5))
            for at in range(begin + period, min(len(words), begin + rng.randint(2, 9) * period)):
                words[at] = words[at - period]
        texts.append(words)
    found = periodic_runs.find_runs(np.array(sum(texts, []), np.int32), np.array([len(words) for words in texts]))
    assert [tuple(row) for row in found.tolist()] == [(i, *run) for i, words in enumerate(texts) for run in runs_of(words)]


def test_extensions_agree_with_comparing_word_by_word():
    rng = np.random.default_rng(0)
    codes = np.tile(rng.integers(0, 3, 150), 5)
    codes[400] = 7
    codes = np.append(codes, -1)
    a, b = np.triu_indices(len(codes), 1)
    chosen = rng.choice(len(a), 5000)
    a, b = a[chosen], b[chosen]
    expected = [next(k for k in range(len(codes)) if codes[x + k] != codes[y + k]) for x, y in zip(a.tolist(), b.tolist())]
    assert ExtensionIndex(codes).extension(a, b).tolist() == expected


def test_run_report(spark):
    """The longest run, and the earlier one of two that are as long."""
    table = spark.createDataFrame([(1, "x x x x x x y y y y y y"), (2, "a b"), (3, None)], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in queries.run_report(table).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    digests = table.selectExpr("sha2('0,6,1\\n6,6,1\\n', 256)", "sha2('x y', 256)", "sha2('', 256)").first()
    assert (rows[1]["runs_sha256"], rows[1]["collapsed_sha256"]) == tuple(digests)[:2]
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == digests[2]
