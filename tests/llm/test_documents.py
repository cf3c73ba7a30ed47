"""Text operators against brute force, exact round trips and held-out labels, on small rows with odd cases."""

import base64
import bz2
import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
import urllib.parse
import zlib

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cinetrail.llm import (decontaminate, encode, exact_dedup, jobs, packing, pseudonyms, quality, secret_scan,
                           simhash_dedup, substring_dedup, token_files)

SCHEMA = "doc_id long, text string, digest string, row int"  # the last two clash with names used inside
WORDS = [f"{a}{b}" for a in "stone river cloud amber tiger maple".split() for b in ("", "s", "let", "\xe9", "ing")]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, shared passages, nulls, blanks, repeated rows and one long text."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = _text(rng, 70)
    texts += [f"{_text(rng, 20)} {passage} {_text(rng, i)}" for i in range(12)]
    texts += [t.replace(" ", "\n ") for t in texts[:10]] + [t + " end" for t in texts[60:66]]
    texts += [None, "", " \t\r\n", "x", passage, passage, _text(rng, 20_000), "don't  \x0b stop\xa0here ."]
    rows = [(i, t, "d", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def plain(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(documents, nothing):
    rows = exact_dedup.exact_copies(documents, frequent_share=0.2).collect()
    assert len(rows) == documents.count()
    groups = {}
    for r in documents.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    want = {hashlib.sha256(t.encode()).hexdigest(): (min(g)[1], len(g)) for t, g in groups.items()}
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in rows} == {(h, *v) for h, v in want.items()}
    assert sum(r.kept for r in rows) == len(groups)  # also of repeated rows only one stays
    assert exact_dedup.exact_copies(nothing).count() == 0


def test_exact_copies_match_the_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").toPandas()
    want = duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    got = [tuple(r) for r in jobs.exact_duplicate_documents(spark, folder).collect()]
    assert len(documents) == len(got) and sorted(got) == sorted(want)


def test_near_duplicates(documents, plain, nothing):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in plain.items()}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = simhash_dedup.near_duplicates(documents).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == \
        {(i, f"{prints[i]:016x}", label[i]) for i in prints}
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_crowded_fingerprint_blocks_are_split_without_losing_links(spark):
    rng = random.Random(2)
    values = list({rng.getrandbits(6) | rng.choice([0, 0xFFFF << 40]) | 1 << rng.randrange(64) for _ in range(400)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, 16)

    def groups(pairs):
        label = {v: v for v in signed}
        changed = True
        while changed:
            changed = False
            for u, v in pairs:
                low = min(label[u], label[v])
                changed |= label[u] != low or label[v] != low
                label[u] = label[v] = low
        return label

    close = [(u, v) for u in signed for v in signed if u < v and ((u ^ v) & (1 << 64) - 1).bit_count() <= 4]
    assert groups([tuple(r) for r in links.collect()]) == groups(close)


def test_repeated_passages(documents, plain, nothing):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in plain.items()}
    first = {}
    for i in sorted(split):
        for s in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][s:s + 50]), i)
    want = set()
    for i, words in split.items():
        gone = {x for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < i for x in range(s, s + 50)}
        want.add((i, len(words), len(gone), " ".join(w for x, w in enumerate(words) if x not in gone)))
    assert {tuple(r) for r in substring_dedup.without_repeats(documents).collect()} == want
    assert any(removed for _, _, removed, _ in want)
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_benchmark_passages(spark, documents, nothing):
    rng = random.Random(9)
    item = _text(rng, 30).split()
    edited = item[:12] + ["changed"] + item[13:]      # one word in thirty: similarity under 0.8
    cut = item[:29] + ["changed"]                     # the last word: one shingle of 26
    rows = [(1000, "Intro here. " + " ".join(item).upper() + "!"), (1001, " ".join(cut)), (1002, " ".join(edited)),
            (1003, " ".join(item[:10]))]
    leaky = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.benchmark_passages(leaky, items).collect()}
    assert got == {(1000, 7): 1.0, (1001, 7): pytest.approx(25 / 27)}
    assert decontaminate.benchmark_passages(nothing, items).count() == 0
    assert decontaminate.benchmark_passages(leaky, items.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_the_tokenizer(plain, name):
    path = jobs.tokenizer_path(name)
    texts = [*plain.values(), "  a   b\n  c., \t", "a \nb \tc.", "e" + chr(0x301) + ". a", chr(0x130) + ". b", ".,",
             "a\n\n", "a\n\n\nb", "a\n\n b", "a\n\nb"]
    want = [np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode.TextEncoder(path, most_words=50).encode(texts) == want


def test_packing(documents, plain, nothing):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    rows = packing.packed_documents(documents, path, capacity=128).collect()
    tokenizer, sequences = Tokenizer.from_file(path), {}
    for r in rows:
        ids = np.array(tokenizer.encode(plain[r.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 128 + 1
    assert packing.packed_documents(nothing, path).count() == 0


def test_best_fit_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(100):
        counts = {rng.randint(1, 20): rng.randint(1, 30) for _ in range(8)}
        used = {}
        for length, _, size, first, offset in packing.best_fit_runs(counts, 20):
            for s in range(first, first + size):
                used.setdefault(s, []).append((offset, length))
        assert sum(len(p) for p in used.values()) == sum(counts.values())
        assert all(sum(n for _, n in p) <= 20 for p in used.values())


def test_token_files(documents, plain, nothing, scratch):
    path = jobs.tokenizer_path("word_bpe_49k.json")
    files = token_files.write_token_files(documents, scratch, path, length=16)
    got = {tuple(r) for r in token_files.read_token_files(files).collect()}
    tokenizer, start, want = Tokenizer.from_file(path), 0, set()
    for i in sorted(r.doc_id for r in documents.select("doc_id").collect()):
        ids = np.array(tokenizer.encode(plain[i], add_special_tokens=False).ids + [2], "<u4")
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    assert token_files.read_token_files(token_files.write_token_files(nothing, scratch, path)).count() == 0


def test_secrets_under_encodings(spark, nothing):
    # Made-up credentials, plain and wrapped.
    secret = 'api_key: "A1b2C3d4E5"'
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    texts = [secret, "see " + packed, urllib.parse.quote(packed, safe=""), "".join(f"&#{ord(c)};" for c in secret),
             "token=short=", "token=abc", "AKIA" + "A" * 16, "0" * 24, None, "", "100%% of %zz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.encoded) for s in r.secrets]
           for r in secret_scan.find_secrets(rows).collect()}
    assert got[0] == [("assign", 0, 20, False)]
    assert got[1] == [("assign", 4, 4 + len(packed), True)]
    assert [s[0] for s in got[2]] == ["assign"] and got[3] == [("assign", 0, len(texts[3]) - 5, True)]
    assert [[s[0] for s in got[i]] for i in range(4, 11)] == [["assign"], [], ["access"], ["hex"], [], [], []]
    assert secret_scan.find_secrets(nothing).count() == 0


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n  "])
def test_secrets_in_wrapped_base64(line_break):
    # Made-up settings and credential.
    rng = random.Random(3)
    settings = "".join(f"option{i} = {rng.random()}\n" for i in range(20)) + 'api_key: "A1b2C3d4E5"\n'
    for data in (zlib.compress(settings.encode()), settings.encode()):
        body = base64.b64encode(data).decode()
        for width in (64, 76):
            text = line_break.join(body[i:i + width] for i in range(0, len(body), width))
            for after in ("", "\nthen more"):
                assert ("assign", 0, len(text), True) in secret_scan.scan(text + after)


def test_secrets_in_every_kind_of_layer():
    # Made-up credential.
    secret = 'api_key: "A1b2C3d4E5"'
    data, filler = secret.encode(), b"nothing here\n" * 90
    raw = zlib.compressobj(wbits=-15)
    packed = {"second member": gzip.compress(filler) + gzip.compress(data), "bzip2": bz2.compress(filler + data),
              "raw deflate": raw.compress(filler + data) + raw.flush(), "latin-1": "caf\xe9 ".encode("latin-1") + data,
              "cut off": zlib.compress(data + filler)[:-6]}
    for name, layer in packed.items():
        text = base64.b64encode(layer).decode()
        assert secret_scan.scan(text) == [("assign", 0, len(text), True)], name
    for layer in (gzip.compress(filler + data), zlib.compress(data), bz2.compress(data)):
        text = urllib.parse.quote(layer, safe="")
        assert ("assign", 0, len(text), True) in secret_scan.scan(text)


def test_secrets_behind_much_compressed_text(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 5000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 500)
    for gap in range(4900, 5030, 7):  # made-up credentials across the edges of the pieces
        data = (b"." * gap + b'api_key: "A1b2C3d4E5"') * 5 + b"." * 7000
        text = base64.b64encode(gzip.compress(data)).decode()
        assert ("assign", 0, len(text), True) in secret_scan.scan(text)


def test_long_text_with_an_escape_takes_little_memory():
    text = "some words " * 1_900_000 + "&#97;pi_key: A1b2C3d4E5"  # made-up credential
    tracemalloc.start()
    found = secret_scan.scan(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [("assign", 20_900_000, len(text), True)] and peak < 400e6


def test_open_secrets_equal_the_plain_patterns(spark, scratch):
    # Random made-up texts from the parts of credentials.
    rng = random.Random(7)
    parts = ["password", "Secret", "api_key", "apikey", "token", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH", "0123456789ab",
             "deadbeef", "x", "\n", "\xe9", "-", "/"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    patterns = ((0, "assign", 6, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                (1, "access", 20, "()(AKIA[A-Z0-9]+)"), (2, "hex", 24, "()([0-9a-f]+)"))
    for row in jobs.document_secrets(spark, scratch).collect():
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, kind, least, pattern in patterns
                       for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[2]) >= least)
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(o == order for _, o, _ in spans) for order in range(3)]


@pytest.mark.parametrize("code", [0xA0, 0x3000, 0xFEFF, 0x200D, 0x0C, 0x00])
def test_secrets_beside_characters_that_do_not_print(code):
    # Made-up credential.
    data = f'{chr(code)} api_key: "A1b2C3d4E5"'.encode()
    for packed in (data, zlib.compress(data)):
        text = base64.b64encode(packed).decode()
        assert secret_scan.scan(text) == [("assign", 0, len(text), True)]


def test_pseudonyms_keep_formats_and_links(spark, nothing):
    # Made-up personal data.
    key = b"test key"
    text = "ann.7@mail.example.com 4111 1111 1111 1111 2024-02-29 123-45-6789 +1 (212) 555-0100 10.0.0.255 300.1.1.1"
    new, kinds = pseudonyms.replace_values(text, key)
    assert kinds == ["email", "card", "date", "social", "phone", "address"]
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "0", new)) == re.sub("[a-z]", "a", re.sub(r"\d+", "0", text))
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.replace_values(new, key, reverse=True)[0] == text
    assert sorted(pseudonyms.permute(v, 1000, key, "t") for v in range(1000)) == list(range(1000))
    rows = spark.createDataFrame([(1, text), (2, "again " + text), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymized(rows, key).collect()}
    assert got == {1: new, 2: "again " + new, 3: ""}
    assert pseudonyms.pseudonymized(nothing, key).count() == 0


@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111"])
@pytest.mark.parametrize("before, after", [("", " 12 items"), ("room 12 ", ""), ("20240229 ", ""), ("2024 ", " 7"),
                                           ("", " 2024-02-29")])
def test_card_keeps_its_pseudonym_beside_other_numbers(card, before, after):
    # Made-up card number.
    key = b"test key"
    alone = pseudonyms.replace_values(card, key)[0]
    new, kinds = pseudonyms.replace_values(before + card + after, key)
    assert new.startswith(before + alone) and kinds[0] == "card"
    assert new == before + alone + pseudonyms.replace_values(after, key)[0]
    assert pseudonyms.replace_values(new, key, reverse=True)[0] == before + card + after


def test_long_texts_take_linear_time():
    # Made-up tables of numbers and runs of letters, one megabyte each.
    rng = random.Random(5)
    numbers = " ".join(str(rng.randrange(10 ** rng.randint(1, 6))) for _ in range(230_000))
    for text in (numbers, "a" * 1_000_000 + " @", "1.2." * 250_000, "x@" * 500_000):
        start = time.process_time()
        new = pseudonyms.replace_values(text, b"test key")[0]
        assert len(new) == len(text) and time.process_time() - start < 60


def test_quality_on_held_out_labels(spark, data_root, nothing):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in jobs.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    for label in (0, 1):
        own = [r.predicted == label for r in rows if labels[r.doc_id] == label]
        assert sum(own) / len(own) > 0.97
    model = quality.fit([], np.zeros(0))
    assert model.predict([b"", b"text"]).tolist() == [0.5, 0.5]
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.scored_documents(nothing, no_labels).count() == 0


def test_few_runs_are_looked_up_where_nothing_repeats(spark):
    # Random made-up words, so that no passage repeats.
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(500)) for _ in range(600)]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    known, twice = substring_dedup.block_filter(rows, 50)
    marked = [len(substring_dedup._marked_runs(substring_dedup.word_hashes(t.encode().split()), 50, known, twice))
              for t in texts]
    assert sum(marked) < 0.03 * 451 * len(texts)


def test_lengths_ranked_in_parts_get_a_place_each(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 7)
    pieces = spark.createDataFrame([(n, 0, 10 if n % 3 else 4) for n in range(90)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces, 24).collect()
    assert sorted(r.doc_id for r in rows) == list(range(90))
    taken = [(r.sequence_id, at) for r in rows for at in range(r.offset, r.offset + r.length)]
    assert len(set(taken)) == len(taken) and max(at for _, at in taken) < 24
    assert len({r.sequence_id for r in rows}) == 30
