"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventgate.llm import (byte_bpe, decontamination, known_licences, language_mixture, licence_scan, near_duplicates, queries,
                           suffix_dedup, token_counts, token_files, toxicity, vector_search, word_tokens)
from eventgate.llm.packed_blocks import pack, unpack
from eventgate.llm.suffix_groups import suffix_array
from eventgate.session import work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def invented(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


PASSAGE = invented(1, 80)
# Made up for the tests: nulls, empty and odd texts, exact and near copies, a shared passage, repeated rows and ids.
TEXTS = [
    (1, PASSAGE), (2, PASSAGE), (3, PASSAGE.replace(" ", " x ", 1)), (4, invented(2, 60) + " " + PASSAGE[50:300] + " end"),
    (5, None), (6, ""), (7, "   \n"), (8, "one"), (9, "One!"), (10, "Größe 日本 😀 <|endoftext|> it's DON'T.,"),
    (11, "a" * 700), (12, invented(3, 5000)), (None, invented(4, 50)), (13, invented(5, 50)), (13, invented(5, 50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with extra columns named like those of results."""
    return spark.createDataFrame([(i, t, "en", 0, 0.0) for i, t in TEXTS],
                                 "doc_id long, text string, key string, n_bytes int, score double").repartition(3)


def empty(docs):
    return docs.where("doc_id < 0")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(0)
    for _ in range(300):
        symbols = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("most_variants", [1, 4096])
def test_repeated_bytes_go(docs, most_variants):
    raw = [(i, (text or "").encode()) for i, text in TEXTS]
    seen = Counter(text[p:p + 200] for _, text in raw for p in range(len(text) - 199))
    expected = []
    for i, text in raw:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if seen[text[p:p + 200]] > 1:
                gone[p:p + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((i, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    found = suffix_dedup.remove_repeats(docs, most_variants=most_variants).collect()
    assert sorted(map(str, expected)) == sorted(str((*row[:4], bytes(row[4]))) for row in found)
    assert suffix_dedup.remove_repeats(empty(docs)).isEmpty()


def test_many_identical_rows_go(spark):
    """Work follows the number of rows, not its square; a passage that is also in other texts goes there as well."""
    row = spark.range(20_000).select(F.lit(1).alias("doc_id"), F.lit(PASSAGE).alias("text"))
    other = spark.createDataFrame([(2, f"{invented(8, 20)} {PASSAGE} {invented(9, 20)}")], "doc_id int, text string")
    found = suffix_dedup.remove_repeats(row.unionByName(other)).groupBy("doc_id", "n_removed", "n_spans").count().collect()
    assert {tuple(each) for each in found} == {(1, len(PASSAGE), 1, 20_000), (2, len(PASSAGE), 1, 1)}


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for _, text in TEXTS:
        words = words_of(text)
        sets.append({tuple(words[p:p + 5]) for p in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
              for i in range(len(sets))]
    least = [i for i, _ in TEXTS]
    for _ in sets:
        for i, others in enumerate(linked):
            least[i] = min((least[j] for j in [i, *others] if least[j] is not None), default=None)
    expected = Counter((doc, least[i], len(linked[i])) for i, (doc, _) in enumerate(TEXTS))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    assert near_duplicates.near_duplicates(empty(docs)).isEmpty()


def test_near_duplicates_compare_blocks(spark, monkeypatch):
    """A group larger than a block loses no link."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", 4)
    base = invented(9, 200).split()
    rows = [(i, " ".join([*base[:i], "z", *base[i:]])) for i in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["class_id"], row["n_links"]) for row in found} == {(0, 19)}


def test_byte_bpe_matches_ranks_and_round_trips(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    model = tiktoken.Encoding("own", pat_str=queries.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path, queries.PRE_TOKENS)
    rows = byte_bpe.decode_ids(encoded, path).collect()
    expected = sorted(str((i, model.encode_ordinary(text or ""), (text or "").encode())) for i, text in TEXTS)
    assert sorted(str((row["doc_id"], list(row["ids"]), bytes(row["decoded"]))) for row in rows) == expected
    assert byte_bpe.encode_texts(empty(docs), path, queries.PRE_TOKENS).isEmpty()


def test_contamination_matches_a_scan_of_every_window(spark, docs):
    items = [(1, " ".join(PASSAGE.split()[10:40])), (2, "ONE"), (3, None), (4, "..."), (5, PASSAGE[:120]), (6, PASSAGE[:120])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc, text in TEXTS:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            wanted = words_of(passage)
            size = min(13, len(wanted))
            for p in range(len(wanted) - size + 1) if size else []:
                for q in range(len(words) - size + 1):
                    if words[q:q + size] == wanted[p:p + size]:
                        found.add(item)
                        hit.update(range(q, q + size))
        expected.append(str((doc, len(words), len(hit), sorted(found))))
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted(str((row[0], row[1], row[2], sorted(row[3]))) for row in rows) == sorted(expected)
    assert decontamination.find_contamination(docs, benchmark.where("item_id < 0")).where("n_hit > 0").isEmpty()
    assert decontamination.find_contamination(empty(docs), benchmark).isEmpty()


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).round(1 + i % 3).tolist(), i) for i in range(300)]
    rows += [(i, rows[7][1], 0) for i in range(300, 330)]  # ties
    odd = [(400, None, 0), (401, [1.0, None] * 4, 0), (402, [float("nan")] * 8, 0), (403, [1.0], 0), (None, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 10 = 7")).collect()
    cut = {i: np.floor(256 * np.array(vector)).astype(int) for i, vector, _ in rows}
    for query in [i for i in cut if i % 10 == 7]:
        best = sorted((-int(cut[i] @ cut[query]), i) for i in cut if i != query)[:5]
        assert sorted((row["rank"], -row["score"], row["vec_id"]) for row in found if row["query_id"] == query) == \
            [(rank, *each) for rank, each in enumerate(best, 1)]
    assert vector_search.top_inner_products(vectors, vectors.where("vec_id < 0")).isEmpty()


def test_licences_by_canonical_text(spark):
    known = spark.createDataFrame([("A", "You may use this licence, and/or copy it."), ("B", "Free for all!"), ("C", "..."), ("D", None)],
                                  "name string, text string")
    rows = [(1, "COPYRIGHT 2020 Someone\nYou may use this  license and or\ncopy it"), (2, "Some text.\n  free for all\nMore."),
            (3, None), (4, ""), (None, "Free for all"), (5, "Free for all of us"), (2, "Some text.\n  free for all\nMore.")]
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert Counter((row[0], row[1], tuple(row[2])) for row in found) == Counter({
        (1, "A", ()): 1, (2, None, ("B",)): 2, (3, None, ()): 1, (4, None, ()): 1, (None, "B", ("B",)): 1, (5, None, ()): 1})


def test_licences_without_line_breaks(spark):
    flat = " ".join(known_licences.MIT.split())
    texts = ["Copyright (c) 2020 A. Writer " + flat, "MIT License Copyright (c) 2020 A. Writer " + flat,
             "MIT License\n\nCopyright 2020 A. Writer\n\n" + known_licences.MIT, "Copyright (c) 2020 A. Writer"]
    known = spark.createDataFrame(known_licences.KNOWN_LICENCES, "name string, text string")
    found = licence_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known)
    assert {row["doc_id"]: row["licence"] for row in found.collect()} == {0: "MIT", 1: "MIT", 2: "MIT", 3: None}


def test_entire_licences_are_known(spark, tmp_path):
    """Texts as the system's packages ship them, and a BSD licence and an Apache header with invented owners."""
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0",
             "CC0-1.0": "CC0-1.0"}
    texts = {name: (folder / file).read_text() for file, name in names.items() if (folder / file).exists()}
    texts["BSD-3-Clause"] = "Copyright (c) 2020, A. Writer. " + " ".join(known_licences.BSD[-3][1].split())
    rows = [(name, text) for name, text in texts.items()] + [("line", 'Licensed under the Apache License, Version 2.0 (the "License");\nx = 1')]
    spark.createDataFrame(rows, "doc_id string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in queries.document_licences(spark, str(tmp_path)).collect()}
    assert found.pop("line")["notices"] == ["Apache-2.0"]
    assert {name: row["licence"] for name, row in found.items()} == {name: name for name in texts}


def test_token_counts_and_files(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    ids = [(i, model.encode(text or "", add_special_tokens=False).ids, len((text or "").encode())) for i, text in TEXTS]
    counted = token_counts.count_tokens(docs, path, limit=100).collect()
    assert sorted(map(str, map(tuple, counted))) == sorted(str((i, n, len(each), len(each) > 100)) for i, each, n in ids)
    folder = work_dir(spark, "token-files-test")
    token_files.write_token_files(docs, path, folder, end_id=1)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row["start"])
    stored = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows]
    assert sorted(map(str, stored)) == sorted(str((i, [*each, 1])) for i, each, _ in ids)
    assert [i for i, _ in stored] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [row["start"] for row in rows] == np.cumsum([0, *(len(each) for _, each in stored)])[:-1].tolist()
    token_files.write_token_files(empty(docs), path, folder + "-empty")
    assert token_files.read_token_files(spark, folder + "-empty").isEmpty()


def test_capitals_with_combining_marks_keep_their_tokens():
    """J, H, T, W and Y compose with these marks only as small letters; A and E do so in both cases."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    data = word_tokens.read_word_tokenizer(path)
    encoder = word_tokens.WordEncoder(data, list)
    texts = ["J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "A\u0301 E\u0300", "The J\u030cAN, H\u0331. Up",
             "J\u0591\u030c", "H\u0591\u0331 W", "".join(["unbroken"] * 500), "it's 5. or.., so"]
    for text, pieces in zip(texts, encoder.encode(texts)):
        assert sum(list(pieces), []) == word_tokens.load_tokenizer(data).encode(text, add_special_tokens=False).ids


def test_word_encoder_learns_each_piece_once(monkeypatch):
    """Also in a worker's next task, and when it starts anew; the texts are made up for the test."""
    data = word_tokens.read_word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word_tokens.load_encoder.cache_clear()
    learned = []
    learn = word_tokens.WordEncoder.learn
    monkeypatch.setattr(word_tokens.WordEncoder, "learn", lambda self, new: (learned.extend(new), learn(self, new)))
    texts = ["", "so it is, so. größe. 5. .", "  <|endoftext|>  it.  ", ". , a., ., and", " \n", "So it\nis, GRÖSSE ¦ ok", ""]
    expected = [word_tokens.load_tokenizer(data).encode(text, add_special_tokens=False).ids for text in texts]
    for task in range(3):
        ids, sizes = word_tokens.load_encoder(data).token_ids(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected
        assert word_tokens.load_encoder(data).count(texts[::-1]).tolist() == [len(each) for each in expected[::-1]]
        assert len(learned) == len(set(learned))
    monkeypatch.setattr(word_tokens, "KNOWN_PIECES", 3)
    assert word_tokens.load_encoder(data).token_ids(texts)[0].tolist() == sum(expected, [])


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(0)
    wide = np.where(rng.random(3000) < 0.02, 2 ** 32 - 1, rng.integers(0, 300, 3000))
    for values in (np.zeros(0), np.array([7]), np.zeros(256), np.arange(1000), wide, rng.integers(0, 2 ** 32, 700)):
        values = values.astype("<u4")
        assert (unpack(*pack(values), len(values)) == values).all()


def test_toxicity_on_texts_not_learned_from(spark):
    """Invented insults mark the toxic texts; one in four texts is kept out of training."""
    rows = [(i, invented(i, 30) + (" Gnarfel " + invented(-i, 5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, toxic int")
    held = F.col("doc_id") % 4 == 1
    model = toxicity.fit_toxicity(table.where(~held))
    scored = table.withColumn("score", toxicity.toxicity(model, F.col("text")))
    assert scored.where(held & ((F.col("score") >= 0.3).cast("int") != F.col("toxic"))).isEmpty()
    assert scored.where("doc_id is null").first()["score"] < 0.3
    nothing = toxicity.fit_toxicity(table.where("toxic = 0"))
    assert {row[0] for row in table.select(toxicity.toxicity(nothing, F.col("text"))).collect()} == {0.0}


def test_rare_insult_is_learned_at_any_size(spark):
    """Made up for the test: an insult in 12 of 4,000 toxic texts; most of the others are copies of one text."""
    rows = [(invented(i, 30) + " Gnarfel", 1) for i in range(12)]
    rows += [(invented(i, 30), 1) for i in range(100, 1088)] + [(invented(50, 30), 1)] * 3000
    rows += [(invented(i, 30), 0) for i in range(2000, 5000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert "gnarfel" in model.toxic_words


def test_languages_and_mixtures(spark):
    rows = [(i, invented(i, 40, "abcdef" if i % 2 else "uvwxyz"), "ab" if i % 2 else "uv") for i in range(200)]
    odd = [(900, None, None), (901, "123 !", "ab"), (902, invented(1, 60, "abcdef") + " " + invented(2, 40, "uvwxyz"), None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_mixture.fit_languages(table.where("doc_id % 4 < 2"))
    found = {row["doc_id"]: row for row in language_mixture.detect_languages(table, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert (found[900]["lang_pred"], found[901]["lang_pred"]) == ("und", "und")
    assert found[902]["lang_pred"] == "ab" and set(found[902]["languages"]) == {"ab", "uv"}
    unknown = language_mixture.fit_languages(table.where("lang is null"))
    assert {row["lang_pred"] for row in language_mixture.detect_languages(table, unknown).collect()} == {"und"}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = queries.read(spark, small_dir, "documents")
    left = corpus_pipeline.run(spark, small_dir)
    assert 0 < left.count() <= docs.count()
    assert left.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()


def test_queries_give_stated_digests(spark, small_dir):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in queries.read(spark, small_dir, "documents").collect()}
    for row in queries.byte_bpe_round_trip(spark, small_dir).collect():
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]]).hexdigest()
    for row in queries.document_toxicity(spark, small_dir).collect():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
