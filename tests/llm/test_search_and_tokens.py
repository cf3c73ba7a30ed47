"""Lexical search and byte-level token ids against brute force, on small made-up rows with odd cases."""

import math
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cinetrail.llm import byte_bpe, lexical_search

WORDS = "the the the of and river Stone tiger caf\xe9 x1 don't 漢字 end. a,b".split()


def brute_force_ranks(documents, items, k=10):
    """Item position, document id and score of the best documents, scored one by one."""
    def terms(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))

    counted = [(i, c) for i, c in ((i, terms(t)) for i, t in documents) if c]
    n, length = len(counted), sum(c.total() for _, c in counted)
    frequency = Counter(term for _, c in counted for term in c)
    best = []
    for item, text in items:
        scored = []
        for doc, counts in counted:
            m = 25 + 75 * counts.total() * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t, times in terms(text).items())
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        best += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(best, key=str)


def test_search_finds_the_best_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 30))) for _ in range(300)]
    texts += [texts[5]] * 90 + [None, "", " .,", "river " * 3000, "unique"]
    documents = [(i if i % 50 else None, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 2
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "nowhere"), (23, "unique"), (None, "Tiger tiger"), (0, items[0][1])]
    documents_table = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, item int, rank int")
    items_table = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, doc_id int")
    lists = lexical_search.ranked_documents(documents_table, items_table)
    want = brute_force_ranks(documents, items)
    assert sorted([tuple(r) for r in lists.collect()], key=str) == want
    assert lexical_search.ranked_documents(documents_table.limit(0), items_table).count() == 0
    assert lexical_search.ranked_documents(documents_table, items_table.limit(0)).count() == 0


def test_small_trees_prune_without_losing_documents(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 2)
    rng = np.random.default_rng(3)
    sizes = np.array([2, 1, 3])
    terms, weights = np.array([0, 4, 2, 1, 3, 5]), np.array([3, 9, 5, 0, 7, 8])
    lists = lexical_search.ItemLists(sizes, terms, weights, 6, 4)
    scored = [[], [], []]
    for tree in range(5):
        present = rng.random((60, 6)) < 0.4
        present[10:30] = present[10]
        present[:, 5] |= ~present.any(axis=1)
        ids, factors = rng.integers(0, 50, 60), rng.integers(25, 200, 60)
        counts = rng.integers(1, 9, present.sum())
        lists.add(lexical_search.DocumentTree(ids, factors, present.sum(axis=1), np.nonzero(present)[1], counts))
        full = np.zeros((60, 6), np.int64)
        full[present] = lexical_search.saturation(counts, factors[np.nonzero(present)[0]])
        for item, (low, high) in enumerate(((0, 2), (2, 3), (3, 6))):
            scores = full[:, terms[low:high]] @ weights[low:high]
            scored[item] += [(-int(s), int(i)) for s, i in zip(scores, ids) if s]
    for item in range(3):
        assert list(zip((-lists.scores[item]).tolist(), lists.ids[item].tolist())) == sorted(scored[item])[:4]


def test_trees_start_anew_after_enough_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 10)
    sizes = [3, 4, 12, 1, 2, 25, 9, 1, 5]
    batches = [pa.record_batch({"terms": pa.array([[i] * n for i, n in enumerate(sizes)][low:high])})
               for low, high in ((0, 5), (5, 6), (6, 9))]
    groups = [[len(t) for b in held for t in b["terms"].to_pylist()] for held in lexical_search._gathered(iter(batches))]
    assert sum(groups, []) == sizes
    assert all(sum(g[:-1]) < 10 <= sum(g) for g in groups[:-1]) and len(groups) > 3


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_token_ids_equal_the_library(spark, ranks_file):
    published = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=published, mergeable_ranks=byte_bpe.read_ranks(ranks_file), special_tokens={})
    rng = random.Random(4)
    latin, every = [chr(i) for i in range(256)], [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 60))) for pool in (latin, every, list(" \n\t's'llabc1\xb2\x1c\x85_.")) * 200]
    # The control string and the long texts are made up for the test.
    texts += [None, "", "<|endoftext|>", "a\n\n\nb  ", "͸՘", "x" * 5000, "word and 12 more ’s\n" * 60_000]
    rows = [(i or None, t, b"x") for i, t in enumerate(texts)] + [(3, texts[3], b"y")]
    encoded = byte_bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), ranks_file)
    got = byte_bpe.decode_documents(encoded, ranks_file).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[row.doc_id or 0] or ""
        assert array("I", bytes(row.ids)).tolist() == library.encode_ordinary(text)
        assert bytes(row.data).decode() == text
    assert encoded.limit(0).count() == 0
