"""Token stores, packing, length counts, language model, licence scan and page text."""

import itertools
import math
import os
import random
import textwrap
import time
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomreel.llm.html_text import extract_pages, page_text
from roomreel.llm.language_model import Model, expected_counts, log_probabilities, score_texts
from roomreel.llm.length_histogram import context_limits, length_histogram, length_quantile, tokens_under
from roomreel.llm.license_scan import NOTICES, scan_licences
from roomreel.llm.packing import Packing, best_fit, cross, evolve, pack_documents
from roomreel.llm.token_store import EliasFano, TokenShard, read_token_store, write_token_store
from roomreel.llm.tokens import text_encoder, tokenizer_path
from roomreel.session import fresh_dir
from tests.llm.corpus import clashing, frame, odd_texts, sentence

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@lru_cache
def fresh_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


def direct_ids(text):
    return fresh_tokenizer().encode(text or "", add_special_tokens=False).ids


@needs_tokenizer
def test_encoding_by_pieces_gives_the_same_ids():
    texts = [t for _, t in odd_texts()] + ["a  b", "a\n b", "a \n b", " a", "\n \n a", "it's  'a\t\tb", "<|endoftext|> x",
                                           "a <|endoftext|> x", "a<|endoftext|>", "a <|endoftext| > x",
                                           "\0 a \0 b", "a　 b  c", "日本語 の 文", "  "]
    got = text_encoder(tokenizer_path()).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [direct_ids(t) for t in texts]


@needs_tokenizer
def test_texts_of_words_marks_and_blanks_get_the_same_ids():
    rng = random.Random(6)
    parts = ["word", "It", "é", "naïve", "слово", "×", "3", "42", "'", "'s", ".", ",", "...", "(", "&&&", "\n", "\n\n", " ",
             "  ", "\t", "\r\n", "\u00a0", "\u3000", "\u2003", "“", "—", "日本", "𝄞", "\0", "\x7f", "averyveryverylongwordindeed"]
    encoder = text_encoder(tokenizer_path())
    for _ in range(3):  # pieces met before come from the table
        texts = ["".join(rng.choice(parts) + " " * (rng.random() < 0.4) for _ in range(rng.randint(0, 25)))
                 for _ in range(3000)]
        assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(texts)] == [direct_ids(t) for t in texts]


def test_elias_fano_round_trip():
    rng = random.Random(1)
    for values in ([], [0], [7], [0] * 1000, sorted(rng.choices(range(10**12), k=3000)), list(range(2000))):
        packed = EliasFano.pack(np.array(values, np.int64))
        assert packed.unpack().tolist() == values
        assert all(packed[i] == values[i] for i in range(0, len(values), 97))


@needs_tokenizer
def test_token_store_round_trip(spark):
    rows = odd_texts()
    folder = fresh_dir(spark, "token-store-test")
    write_token_store(spark, clashing(spark, rows), folder, tokenizer_path())
    got = sorted(read_token_store(spark, folder).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == [0, *itertools.accumulate(len(r.ids) // 4 for r in got)][:-1]
    stored = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert stored == sorted((str(i), [*direct_ids(t), 2]) for i, t in rows)
    shard = TokenShard(spark.read.parquet(f"{folder}/shards").orderBy("shard").first().uri)
    assert shard.document(0).tolist() == np.frombuffer(got[0].ids, "<u4").tolist()


@needs_tokenizer
def test_packing_places_every_token_once(spark):
    rows = odd_texts() + [(1000 + i, sentence(random.Random(i), i)) for i in range(1, 150)]
    got = pack_documents(spark, frame(spark, rows), tokenizer_path(), 128).collect()
    sequences, pieces = {}, {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for places in sequences.values():
        places.sort()
        ends = list(itertools.accumulate(n for _, n in places))
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= 128
    total = 0
    for doc_id, text in rows:
        ids = [*direct_ids(text), 2]
        total += len(ids)
        assert doc_id == 6 or {r.ids_crc32 for r in pieces[doc_id]} == {
            zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in pieces[doc_id]}
        assert len(ids) > 128 or all(r.length == len(ids) for r in pieces[doc_id])
    assert sum(r.length for r in got) == total
    assert len(sequences) <= 1.03 * -(-total // 128)
    assert pack_documents(spark, frame(spark, []), tokenizer_path()).collect() == []


def test_crossing_keeps_every_piece():
    rng = random.Random(3)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    mother = best_fit(Packing(), list(range(300)), sizes, 100)
    even, odd = (best_fit(Packing(), list(range(k, 300, 2)), sizes, 100) for k in (0, 1))
    father = Packing(even.bins + odd.bins, even.loads + odd.loads)
    mixed = cross(mother, father, sizes, 100, rng)
    assert mixed.loads == [sum(sizes[p] for p in members) for members in mixed.bins]
    for child in (mixed.bins, evolve(sizes, [father.bins], 100, 1)):
        assert sorted(itertools.chain(*child)) == list(range(300))
        assert all(sum(sizes[p] for p in members) <= 100 for members in child)
    assert len(evolve(sizes, [father.bins], 100, 1)) <= len(father.bins)


@needs_tokenizer
def test_length_sums_answer_every_limit(spark):
    rows = odd_texts()
    lengths = sorted(len(direct_ids(t)) for _, t in rows)
    limits = context_limits(length_histogram(clashing(spark, rows), tokenizer_path())).cache()
    for r in limits.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.whole_tokens == sum(n for n in lengths if n <= r.n_tokens)
    for limit in (0, 1, 5, 1000, 10**7):
        assert tokens_under(limits, limit).first()[0] == sum(min(n, limit) for n in lengths)
    assert length_quantile(limits, 0.5).first()[0] == lengths[math.ceil(len(lengths) / 2) - 1]
    assert context_limits(length_histogram(frame(spark, []), tokenizer_path())).collect() == []


def paths(model, symbols):
    """Probability of every state path with the sequence."""
    for states in itertools.product(range(len(model.start)), repeat=len(symbols)):
        p = model.start[states[0]] * model.emit[symbols[0], states[0]]
        for a, b, symbol in zip(states, states[1:], symbols[1:]):
            p *= model.move[a, b] * model.emit[symbol, b]
        yield states, p


def test_forward_and_backward_match_all_paths():
    rng = np.random.default_rng(1)
    one = lambda *shape, axis: (lambda x: x / x.sum(axis=axis, keepdims=True))(rng.random(shape))
    model = Model(one(3, axis=0), one(3, 3, axis=1), one(5, 3, axis=0), one(3, axis=0))
    texts = [[0, 1, 4], [2], [3, 3, 0, 1, 2]]
    symbols, bounds = np.concatenate(texts), np.array([0, 3, 4, 9])
    logs = log_probabilities(model, symbols, bounds)
    start, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, found in zip(texts, logs):
        total = sum(p for _, p in paths(model, text))
        assert math.isclose(found, math.log(total))
        for states, p in paths(model, text):
            start[states[0]] += p / total
            for a, b in zip(states, states[1:]):
                moves[a, b] += p / total
            for symbol, s in zip(text, states):
                emitted[symbol, s] += p / total
    got = expected_counts(model, symbols, bounds, np.ones(3, bool))
    assert all(np.allclose(g, e) for g, e in zip(got, (start, moves, emitted)))


def test_model_beats_word_frequencies_on_unseen_texts(spark):
    rng = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "abc"]  # three languages without common words
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=50))) for i in range(300)]
    scored = score_texts(spark, frame(spark, rows + odd_texts()[:5]), F.col("doc_id") % 5 == 1).collect()
    unseen = [r for r in scored if r.held_out and r.n_tokens == 51]
    assert len(scored) == 305 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)
    empty = [r for r in scored if r.n_tokens == 1]
    assert len(empty) == 3 and all(math.isfinite(r.score) for r in scored)
    assert score_texts(spark, frame(spark, []), F.lit(False)).collect() == []


def test_licence_notices_are_named_and_prose_is_not(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(sentence(rng, 20) for _ in range(5))) for i in range(60)]
    rows += [(100, "intro\nReleased under the MIT License."), (101, "LICENSED under the Apache License, Version 2.0."),
             (102, "x\n\nLicensed under the GNU General Public License, version 3"), (103, "the license of the driver")]
    got = scan_licences(spark, clashing(spark, rows + odd_texts())).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(100, 1, "MIT"), (101, 0, "Apache"), (102, 2, "GPL")}
    assert scan_licences(spark, frame(spark, [])).collect() == []


def test_wrapped_notices_of_every_family_are_named(spark):
    rng = random.Random(12)  # the copyright line below is made up for the test
    rows = [(i, "\n".join(sentence(rng, 20) for _ in range(5))) for i in range(60)]
    expected = set()
    for family, notices in NOTICES.items():
        lines = textwrap.wrap(max(notices, key=len), 30 if family in ("reserved", "CC0") else 40)
        for before, mark in (("intro\n\n", ""), ("/*\n * Copyright (c) 2020 Ann\n *\n", " * "), (sentence(rng, 90) + "\n", "# ")):
            rows.append((len(rows), before + "\n".join(mark + line for line in lines) + "\n" + mark + sentence(rng, 30)))
            expected.add((rows[-1][0], family))
    got = scan_licences(spark, frame(spark, rows)).collect()
    assert {(r.doc_id, r.family) for r in got} == expected


def test_related_licences_and_short_forms_are_told_apart(spark):
    rng = random.Random(12)
    header = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General "
              "Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n"
              "(at your option) any later version.")
    notices = [("GPL", header.format("program", "", "2")), ("GPL", header.format("file", "", "3")),
               ("LGPL", header.format("library", "Lesser ", "2.1")), ("MIT", "// SPDX-License-Identifier: MIT"),
               ("GPL", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("BSD", "Licensed under the BSD 2-Clause License"),
               ("LGPL", "      GNU LESSER GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n"),
               ("Apache", "     Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/\n"),
               ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without "
                       "fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear")]
    notices += [(family, text.replace("\n", " ")) for family, text in notices]
    rows = [(i, "\n".join(sentence(rng, 20) for _ in range(5))) for i in range(60)]
    rows += [(100 + i, "intro\n\n" + text) for i, (_, text) in enumerate(notices)]
    got = scan_licences(spark, frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.family) for r in got) == [(100 + i, family) for i, (family, _) in enumerate(notices)]


@pytest.mark.parametrize("html, text", [
    (None, None), ("", ""), ("a &amp; b<br>c", "a & b\nc"), ("<p>one<p>two", "one\n\ntwo"),
    ("<head><title>t</title><body>x", "x"), ("x<script>no</script><div hidden>no</div>y", "xy"),
    ("<div style='display: none'>no<p>no</div>yes", "yes"), ("<b>a</b> <i>b</i>c", "a bc"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>N<tr><td>Long name<td>3</table>", "Name       N\nLong name  3"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("</p></div>x<", "x<"),
])
def test_page_text(html, text):
    assert page_text(html) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None), (2, "v", "<b>" * 3000 + "x")],
                                  "page_id bigint, url string, html string")
    got = sorted(map(str, extract_pages(pages.withColumn("text", F.lit(1))).collect()))
    assert len(got) == 4 and sum("text='a'" in r for r in got) == 2 and any("text='x'" in r for r in got)


def test_model_scores_follow_the_contents_not_the_order_of_rows(spark):
    rng = random.Random(9)
    kinds = [[f"{k}{i}" for i in range(50)] for k in "abcd"]
    rows = [(i, " ".join(rng.choices(kinds[i * 4 // 400], k=rng.randint(0, 60)))) for i in range(400)]
    rows += [(1000, None), (1001, "never seen before a1")]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = []
    for _ in range(2):
        found.append({r.doc_id: r for r in score_texts(spark, frame(spark, rows).repartition(3), held_out).collect()})
        rng.shuffle(rows)
    training = [w for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1 for w in [*(t or "").split(), None]]
    counts = {w: training.count(w) for w in set(training)}
    norm = len(training) + 0.5 * (len(counts) + 1)
    for i, text in rows:
        tokens, r = [*(text or "").split(), None], found[0][i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (zlib.crc32(str(i).encode()) % 5 == 1, len(tokens), len(training))
        assert r.n_known == sum(w in counts for w in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts.get(w, 0) + 0.5) / norm) for w in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, found[1][i].score, rel_tol=1e-4)


def test_cells_that_span_rows_and_columns_line_up():
    page = """<table><tr><th rowspan=2>Name<th colspan="2">Both halves of a year<th>Sum</tr>
        <tr><td>first<td>second<td>all</tr><tr><td>Ann<td>1<td>2<td>3<tr><td colspan=3>total<td>3</table>"""
    assert page_text(page).split("\n") == ["Name  Both halves of a year  Sum",
                                           "      first  second          all",
                                           "Ann   1      2               3",
                                           "total                        3"]


def test_visible_parts_of_unseen_elements_and_list_starts():
    page = """<div style="visibility:hidden">no <b style="visibility: visible">yes</b> no</div>
        <div style="display:none">no <b style="visibility:visible">no</b></div><ol start=3><li>c<li>d</ol>"""
    assert page_text(page) == "yes\n\n3. c\n4. d"
    assert page_text("seen <!-- never closed <p>no") == "seen" and page_text("a < b <i>c</i>") == "a < b c"
    assert page_text("<script><!-- x </script>after") == "after"


@pytest.mark.parametrize("part", ["<!--", "<a ", "<div>", "<p>", "</b>", "<li>", "<?", "<!x", "<b", "<td>", "<", "&", "<ul><li>", "<a b='"])
def test_broken_pages_take_time_in_proportion_to_length(part):
    start = time.process_time()
    page_text("text" + part * 100_000)
    assert time.process_time() - start < 10
