"""The corpus operators on small tables: brute-force versions, round trips, odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from affinity.llm import (byte_bpe, jaccard_join, language_id, licenses, line_frequency, packing,
                          permutation_index, sharding, toxicity, url_rules)

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "no id here"),
       (5, "#*$ <|endoftext|>   日本 é 😀\n\nx"), (6, "word " * 30_000)]
WORDS = "red green blue stone river cloud maple otter lantern copper violet harbor".split()


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, "en" if t else None, 0, "x") for i, t in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, score int, word string")


def test_bpe_equals_the_library_and_round_trips(spark, odd):
    import tiktoken

    raw = byte_bpe.read_rank_file()
    encoder = byte_bpe.BytePairEncoder(raw)
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={t: i for i, t in enumerate(encoder.tokens)})
    rng = random.Random(5)
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "日本", "😀", "12", "'s", "?!", "\x85", "\x1c", " "]
    for _ in range(3000):
        sample = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert encoder.encode(sample) == library.encode_ordinary(sample)
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(odd)).collect()
    want = sorted((t or "", tuple(library.encode_ordinary(t or ""))) for _, t in ODD)
    assert sorted((bytes(r.decoded).decode(), tuple(r.ids)) for r in got) == want


def test_packing_is_gapless_and_keeps_every_id(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    library.encode_special_tokens = True
    rows = packing.pack_documents(odd.repartition(5)).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    sums = Counter()
    for _, t in ODD:
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 1024 + 1
        for a, b in zip([0, *range(first, len(ids), 1024)], range(first, len(ids) + 1, 1024)):
            sums[zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter(r.ids_crc32 for r in rows) == sums
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 2


def test_packed_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    library.encode_special_tokens = True
    rng = random.Random(3)
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "日本", "😀", "12", "'s", "?!", "\x85", "\x1c",
             "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(500)]
    texts.append("x" + " \n" * 800_000 + "y")  # longer than tiktoken's matcher can take
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.tokenize(docs).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [packing.SEPARATOR]
        assert bytes(r.tokens) == np.array(ids, "<u4").tobytes()


def test_jaccard_join_equals_all_pairs(spark, odd):
    rng = random.Random(9)
    texts = [t for _, t in ODD[:4]]
    for _ in range(12):
        base = text(rng, rng.randrange(30, 200)).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard_join.jaccard_join(docs).collect()}
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(linked)
        assert all(got[j].class_id == got[i].class_id for j in linked)
    result = jaccard_join.jaccard_join(odd).collect()
    assert len(result) == len(ODD) and sum(r.n_links for r in result) == 2
    assert jaccard_join.jaccard_join(odd.limit(0)).count() == 0
    kept = jaccard_join.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 1


def test_few_texts_are_unpacked_at_a_time_to_find_near_duplicates(spark, monkeypatch):
    whole = jaccard_join.shingles

    def few(texts, width):
        assert len(texts) <= 256
        return whole(texts, width)

    monkeypatch.setattr(jaccard_join, "shingles", few)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('word ', id % 7) as text")
    prints = jaccard_join._fingerprints(docs)
    assert prints.count() == 3000
    assert prints.where("entry is null and minhash is null").count() == 429


def test_line_rules_equal_a_plain_count(spark, odd):
    for r in line_frequency.apply_line_rules(odd.where("doc_id is not null")).collect():
        t = dict(ODD)[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(twice), sum(map(len, words)))
    rng = random.Random(3)
    footer = "Read more on our partner pages today"
    rows = [(i, "h", text(rng, 80) + "\n" + footer) for i in range(60)]
    rows.append((99, "h", "\n".join([footer] * 20)))
    rows += [(100 + i, "other", text(rng, 80) + "\n" + footer) for i in range(5)]
    got = {r.doc_id: r for r in line_frequency.apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[0].kept and got[0].removed_lines == [1]
    assert not got[99].kept and got[100].removed_lines == [] and got[100].kept


def test_long_shared_lines_are_removed_from_hosts_of_any_size(spark):
    rng = random.Random(4)
    passage, short = text(rng, 60), "Read more on our partner pages"
    rows = [(i, "h", text(rng, 120) + (f"\n{passage}\n{short}" if i < 21 else "")) for i in range(600)]
    rows.append((999, "h", text(rng, 20) + "\n" + passage.upper().replace(" ", "  ")))
    got = {r.doc_id: r for r in line_frequency.apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[i].removed_lines == [1] and got[i].kept for i in range(21))
    assert got[999].removed_lines == [1] and not got[999].kept and not got[999].base_failed
    assert all(got[i].removed_lines == [] for i in range(21, 600))


def test_licenses(spark, odd):
    rows = [(1, "Used UNDER the\nMIT license. cc-by-nc cc by nc"),
            (2, "x\nThis work is licensed under the GNU General Public License, version 3."),
            (3, "This public work is general")]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (3, 1, 8)
    assert (got[1].base_labels, got[2].base_labels, got[2].labels) == ("cc-by-nc,mit", "", "gpl")
    assert (got[3].labels, got[3].score) == ("", 0.0)
    assert licenses.scan_licenses(odd).count() == len(ODD)


def test_wrapped_license_notices_are_found_wherever_they_start(spark):
    rng = random.Random(5)
    labels = ["mit", "bsd", "mpl-2", "lgpl"]
    rows = [(100 * n + before, text(rng, before) + "\n" + textwrap.fill(
        licenses.NOTICES[label], 50, initial_indent=" * ", subsequent_indent=" * ") + "\n" + text(rng, 90))
        for n, label in enumerate(labels) for before in range(0, 100, 9)]
    rows.append((999, "\n".join(licenses.NOTICES["mit"].split())))
    # The words of a notice, too far from each other to be one.
    rows.append((1000, " ".join(f"{word} {text(rng, 30)}" for word in licenses.NOTICES["bsd"].split())))
    for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        if r.doc_id == 1000:
            assert (r.labels, r.score) == ("", 0.0)
        else:
            assert (labels + ["mit"] * 9)[r.doc_id // 100] in r.labels.split(",") and r.score == 1.0


def test_shards_hold_the_mixture(spark, odd):
    rows = [(i, "big" if i % 3 else "small", str(i)) for i in range(3200)]
    got = sharding.interleave_shards(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    small = Counter(r.shard for r in got if r.doc_id % 3 == 0)
    assert max(small.values()) - min(small.values()) <= 2 and len(small) == 16
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s in range(16) for k in range(200)}
    assert sharding.interleave_shards(odd).count() == len(ODD)
    assert sharding.interleave_shards(odd.limit(0)).count() == 0


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("com", "/1", "block")]
    urls = [None, "", "no scheme", "http://A.org/x/y?q", "https://b.a.org/x/", "http://a.org", "http://aa.org/x/",
            "http://z.com/12#f", "http://com/1", "http://z.com/2", "ftp://a.org/x/yy", "http://a.org/x/y?q"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_pages(pages, rules).collect():
        m = re.search(r"(?s)://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits) if fits else (0, None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None]), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id > 9000")).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 150 and len(got) == 150


def test_copies_of_a_vector_are_found_by_smallest_id(spark):
    vectors = np.random.default_rng(6).normal(size=(4000, 16))
    vectors[1::3] = vectors[1]
    table = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = permutation_index.nearest_neighbours(table, table.where("vec_id in (4, 3001) or vec_id % 300 = 0")).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
             for q in (4, 3001, *range(0, 4000, 300))}
    assert (found.pop(4), found.pop(3001)) == ([1, *range(7, 34, 3)], list(range(1, 31, 3)))
    hits = 0
    for q, ids in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & set(ids))
    assert hits >= 0.9 * 10 * len(found)


def test_languages_and_toxicity_on_held_out_rows(spark, odd):
    rng = random.Random(1)
    other = [w[::-1] for w in WORDS]
    bad = ["vilefoo", "nastybar", "grimbaz"]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(WORDS if i % 2 else other) for _ in range(60)]
        if i % 3 == 0:
            words[5::12] = [rng.choice(bad) for _ in words[5::12]]
        rows.append((i, " ".join(words), "aa" if i % 2 else "bb"))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tags = spark.createDataFrame(labels, "doc_id long, toxic int")
    profiles = language_id.learn_languages(docs.where("doc_id < 400"))
    found = language_id.identify_language(docs.where("doc_id >= 400"), profiles).collect()
    assert np.mean([r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in found]) > 0.95
    assert {r.lang_pred for r in language_id.identify_language(odd, profiles).collect()
            if r.doc_id in (1, 2, 3)} == {"und"}
    model = toxicity.learn_toxicity(docs, tags.where("doc_id < 400"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in scored]) > 0.95
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
