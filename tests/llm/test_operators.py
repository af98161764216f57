"""Corpus operators against brute force, exact round trips and held-out labels."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm import (exact_dedup, jobs, language, licenses, line_dedup, mixture, near_dedup, perplexity, pieces,
                           quality, token_files)
from tests.conftest import tables

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, key string, kept int"


def sentence(rng, n=40):
    return " ".join(rng.choice("the of and river stone green walks over under bright quiet old new".split()) + str(rng.randrange(60))
                    for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, repeats, near copies, one very long text and columns with clashing names."""
    rng = random.Random(3)
    base = [sentence(rng) for _ in range(12)]
    near = [b.replace(b.split()[5], "changed") for b in base[:4]]
    texts = [None, "", " \n\t ", "one", "a b c", "é ▁ 日本 \U0001F600", *base, *base[:3], *near,
             "\n".join(base[:2] + near[:1]), " ".join(sentence(rng) for _ in range(1500)), "x" * 5000]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", None]), None, "clash", None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(odd_docs):
    return {r.doc_id: r.text for r in odd_docs.collect()}


def base_figures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_figures_equal_a_plain_count(odd_docs, texts):
    scores = perplexity.judge(perplexity.score(odd_docs, perplexity.fit(odd_docs), ["doc_id", "lang"]))
    rows = {r.doc_id: r for r in scores.collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        r = rows[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_figures(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_model_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([("abracadabra abba",), ("a cab, a bar",)], "text string")
    model = perplexity.fit(docs, order=3)
    from eventlake.llm.textarrays import chunks

    seen = sorted(set("abracadabra abbaa cab, a bar"))
    chunk = next(chunks(pa.array(["ab" + c for c in seen])))
    first, _ = chunk.char_grams(3)
    total = np.exp(model.log_probability(chunk, first)).sum()
    assert 0.9 < total <= 1.001


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in texts}


def test_counting_holds_only_the_ngrams_that_occur():
    texts = ["the same words, the same words", None, "", "abc", "żółw żółw"] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    tables = list(perplexity.own_counts(iter([batch, batch]), 4, 22))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    plain = Counter(t[i: i + 4] for t in 2 * texts if t for i in range(len(t) - 3))
    assert sorted(n for t in tables for n in t["n"].to_pylist()) == sorted(plain.values())
    assert peak < 120e6  # 32 MB of counts, and the tables of a chunk's powers


def test_near_groups_equal_all_pairs(odd_docs, texts):
    rows = near_dedup.near_groups(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_pairs_are_found_among_many_alike(spark):
    """Documents with one long passage in common, 73.5 percent alike; some pairs have four more words in common."""
    passage, rows, half = " ".join(f"p{i}" for i in range(204)), [], 600
    for i in range(2 * half):
        same = 4 if i % 5 == 0 else 0
        tail = [f"s{i % half}x{j}" for j in range(same)] + [f"o{i}x{j}" for j in range(36 - same)]
        rows.append((i, f"{passage} {' '.join(tail)}"))
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i % half if i % 5 == 0 else i for i in range(2 * half)}


def test_sets_of_one_size_meet_in_one_list_a_shingle(spark):
    """Two sets of 100 with 90 in common: only the first five of these leave room for 75 percent."""
    sets = spark.createDataFrame([(k, [*range(90), *range(100 * k + 100, 100 * k + 110)]) for k in (0, 1)],
                                 "key long, shingles array<long>")
    nodes = sets.select("key", F.col("key").alias("component"))
    assert [tuple(r) for r in near_dedup.rare_meetings(nodes, sets, 75).collect()] == [(0, 1)] * 5


def test_candidates_grow_with_a_group_not_with_its_pairs(spark, monkeypatch):
    """A made-up text and copies of it with 2 or 3 percent of the words changed, in a group of n and one of 2 n."""
    found = []
    join = near_dedup.rare_pairs

    def counted(*args):
        pairs = near_dedup.checkpointed(join(*args))
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "rare_pairs", counted)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    copies = [" ".join(f"x{rng.randrange(10**9)}" if rng.random() < rng.choice([0.02, 0.03]) else w for w in base)
              for _ in range(800)]
    for n in (400, 800):
        near_dedup.near_groups(spark.createDataFrame(list(enumerate([" ".join(base), *copies[:n]])), "doc_id long, text string")).count()
    assert found[1] <= 2.5 * found[0] + 50, found


def test_merged_runs_keep_one_entry_a_digest(spark):
    """Runs of several partitions, with one digest in a third of all rows, null keys and equal digests of different checks."""
    rng = random.Random(5)
    rows = [(i % 7, bytes([0 if i % 3 == 0 else rng.randrange(40)]), rng.randrange(2), None if i % 11 == 0 else rng.randrange(900), 1)
            for i in range(3000)] + [(6, b"only null", 0, None, 1)]
    runs = spark.createDataFrame(rows, "run int, digest binary, check long, keep_id long, group_size int").repartition(7, "run")
    for keep, best in (("max", max), ("min", min)):
        want = {}
        for _, digest, check, key, _ in rows:
            want.setdefault((digest, check), []).append(key)
        got = exact_dedup.merge_runs(runs, 7, keep, fan_in=2).collect()
        assert len(got) == len(want)
        assert {(bytes(r.digest), r.check): (r.keep_id, r.group_size) for r in got} == {
            k: (best((x for x in v if x is not None), default=None), len(v)) for k, v in want.items()}


def test_exact_groups(odd_docs, texts):
    rows = exact_dedup.exact_groups(odd_docs, fan_in=2).collect()
    for r in rows:
        same = [d for d, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert len(rows) == len(texts)


def one_word_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    return a == b or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or (
        len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a))))


def test_repeated_lines_equal_all_pairs(odd_docs, texts):
    lines = [(d, i, line.lower().strip(" ").split(" ")) for d, t in sorted(texts.items())
             for i, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if len(x[2]) >= 8]
    want = {(d, i) for n, (d, i, words) in enumerate(lines)
            if any(words == w or one_word_apart(words, w) for _, _, w in lines[:n])}
    found = line_dedup.repeated_lines(odd_docs)
    assert {(r.doc_id, r.line) for r in found.collect()} == want
    left = line_dedup.without_lines(odd_docs, found)
    assert left.columns == odd_docs.columns
    assert {r.doc_id for r in left.collect()} >= {0, 1, 2, 3, 6}


def test_short_equal_lines_repeat(spark):
    rows = [(1, "Subscribe to our weekly news letter\n}\n今天的天气非常好我们去公园"), (2, "今天的天气非常好我们去公园\n}"),
            (3, "subscribe to our weekly news letter\nSubscribe to our monthly news letter")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(2, 0, 1, 2, 0), (3, 0, 1, 0, 0)}


def test_one_changed_word_is_found_at_every_place(spark):
    rows, number = [], 0
    for n in (8, 9, 16, 17):
        for at in range(n):
            words = [f"w{n}x{at}x{i}" for i in range(n)]
            for changed in (words, [*words[:at], "other", *words[at + 1:]], [*words[:at], "more", *words[at:]]):
                rows.append((number, " ".join(changed)))
                number += 1
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(i, i - i % 3) for i in range(number) if i % 3}


def test_pieces_equal_the_library_and_decode(odd_docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.Pieces.load(path), SentencePieceProcessor(model_file=path)
    plain = pieces.encode(odd_docs, model, ["doc_id"], dropout=0.0)
    for r in plain.collect():
        if "▁" not in (texts[r.doc_id] or ""):
            assert r.pieces == library.encode(texts[r.doc_id] or "")
    one, other = (pieces.encode(odd_docs, model, ["doc_id"], dropout=0.3, seed=s) for s in (1, 2))
    assert one.where("not lossless").count() == 0
    assert {r.doc_id: r.text for r in pieces.decode(one, model, ["doc_id"]).collect()} == {d: t or "" for d, t in texts.items()}
    first = {r.doc_id: r.pieces for r in one.collect()}
    assert first == {r.doc_id: r.pieces for r in one.collect()}
    assert first != {r.doc_id: r.pieces for r in other.collect()}


def test_every_occurrence_draws_its_own_skips(spark):
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, "national " * 500) for i in range(2)], "doc_id long, text string")
    plain, = {tuple(r.pieces[:1]) for r in pieces.encode(docs, model, ["doc_id"], dropout=0.0).collect()}
    one, other = (r.pieces for r in pieces.encode(docs, model, ["doc_id"]).orderBy("doc_id").collect())
    assert one != other
    for ids in (one, other):
        assert 100 < ids.count(plain[0]) < 499
        assert len(set(ids)) > 10


def test_token_files_round_trip(spark, odd_docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(odd_docs, scratch + "/ids", path)
    start, library = 0, Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in token_files.document_spans(token_files.read(spark, scratch + "/ids")).collect()}
    for doc in sorted(texts):
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert tuple(rows[doc]) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [0] * 700, [2**32 - 1, 0, 7], list(range(5000)), [1, 2**20] * 400])
def test_packed_ids_unpack(ids):
    words, starts = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(words).tolist() == ids
    if len(starts) > 1:
        assert token_files.unpack(words[starts[1]:]).tolist() == ids[token_files.RUN:]


def test_shortage_goes_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1}
    assert mixture.leaf_budgets(supply, 100, weights, 1, 1.0) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}


def test_mixture_takes_the_budget(odd_docs):
    size = jobs.word_count(F.col("text"))
    chosen = mixture.mixed(odd_docs, [F.col("lang"), F.col("source")], size, share=1.5, epochs=2)
    total = odd_docs.agg(F.sum(size)).first()[0]
    taken = chosen.agg(F.sum("take_tokens")).first()[0]
    assert abs(taken - 1.5 * total) < 10
    assert chosen.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0


def test_license_sentences():
    for form in licenses.known_sentences():
        assert any(anchor in form for anchor in licenses.ANCHORS), form


def test_licenses(spark):
    mit = "\n\n".join(licenses.SENTENCES[s] for s in ("mit-grant", "mit-notice", "mit-warranty")).replace("whom the ", "whom the\n")
    rows = [(1, mit, ["MIT"]), (2, "Some text\nReleased under the MIT License.", ["MIT"]), (3, None, []),
            (4, "A license to grill.", []), (5, licenses.SENTENCES["mit-notice"], []), (6, "Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"])]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string, want array<string>"), ["doc_id", "want"])
    assert all(r.licenses == r.want for r in found.collect())


def test_licenses_that_name_someone(spark):
    """The owners and programs are made up."""
    bsd = [licenses.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    gnu = ("{} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} General Public License as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    waived = "To the extent possible under law, J. Doe Inc. has waived all copyright and related or neighboring rights to Tool."
    rows = [("\n\n".join(bsd).replace("the copyright holder", "Example Inc."), "BSD-3-Clause"),
            ("\n\n".join([*bsd[:3], "The name of the author may not be used to endorse or promote products derived from this "
                          "software without specific prior written permission."]), "BSD-3-Clause"),
            ("\n\n".join(bsd[:3]), "BSD-2-Clause"),
            (gnu.format("This library", ";", "Lesser", ";", "2.1"), "LGPL-2.1"), (gnu.format("Tool", ":", "Lesser", ",", "3"), "LGPL-3.0"),
            (gnu.format("Tool", ":", "Affero", ",", "3"), "AGPL-3.0"), (waived, "CC0-1.0"),
            ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\n"
             "which is available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
            ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
            (licenses.SENTENCES["bsl-grant"], "BSL-1.0"), (licenses.SENTENCES["zlib-grant"] + "\n\n1. The origin", "Zlib")]
    found = licenses.scan(spark.createDataFrame(rows, "text string, want string"), ["want"]).collect()
    assert [r.licenses for r in found] == [[r.want] for r in found]


def test_models_know_held_out_documents(spark):
    folder = tables("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = jobs.languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    found = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_models_on_odd_rows(spark, odd_docs, texts):
    found = language.identify(odd_docs, language.fit(odd_docs), ["doc_id"]).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2}
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score(odd_docs, quality.fit(odd_docs, labels), ["doc_id"]).collect())


def test_empty_tables(spark, odd_docs, scratch):
    none = odd_docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    token_files.write(none, scratch + "/ids", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for result in (perplexity.judge(perplexity.score(none, perplexity.fit(none), ["doc_id", "lang"])),
                   near_dedup.near_groups(none), exact_dedup.exact_groups(none), line_dedup.repeated_lines(none),
                   licenses.scan(none, ["doc_id"]), pieces.encode(none, model, ["doc_id"]),
                   mixture.mixed(none, [F.col("lang")], F.length("text")),
                   token_files.document_spans(token_files.read(spark, scratch + "/ids")),
                   language.identify(none, language.fit(none), ["doc_id"]),
                   quality.score(none, quality.fit(none, labels), ["doc_id"])):
        assert result.count() == 0
