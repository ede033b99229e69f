"""Small rows made up for these tests, each compared with a plain calculation."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditspark.llm import license_scan, mixing, near_duplicates, packing, token_files, tokens, url_filter, vector_search
from creditspark.llm.components import connected_components
from creditspark.llm.language_id import fit_language_model, identify_languages, in_known_languages
from creditspark.llm.license_texts import TEXT_SIGNATURES
from creditspark.llm.metric_tree import top_inner_products
from creditspark.llm.near_duplicates import (joining_links, near_duplicate_groups, parity_sketches, plausible_rows,
                                             without_near_duplicates)
from creditspark.llm.prefix_forest import nearest_by_cosine
from creditspark.llm.quality_net import fit_quality_net, of_good_quality, score_quality
from creditspark.llm.shingles import shingle_sets, super_minhash
from creditspark.llm.text_batches import text_bytes
from creditspark.llm.tokens import word_encoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "A", "\n\n", "a  b", "é la", "\u3000 x  y ", "  lead", "trail \n", "“q” — z", "it's 's a't", "a\u00a0 b",
             "tab\t x \t y", "1 2,3 <|endoftext|> b", "a<|endoftext|>b <|endoftext|>", "<|endoftext|><|endoftext|>  c", "x <|endoftext|>\n y", "日本 語", "x" * 5000, "word " * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part int"


def documents(spark, texts, lang=lambda i: "en"):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang(i), f"s{i % 3}" if i % 4 else None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def words(n, seed, size=400):
    random = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in random.integers(0, size, n))


# ------------------------------------------------------------- vector searches

def vectors(spark, n=700, length=8):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=length)]) for i in range(n)]
    rows += [(n + i, [0.5] * length) for i in range(300)]  # copies of one vector
    rows += [(5000, None), (5001, [None] * length), (5002, [float("nan")] * length), (5003, [float("inf")] * length), (5004, [0.0] * length),
             (5005, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), dict(rows[:n + 300])


@pytest.mark.parametrize("search, exact", [(top_inner_products, True), (nearest_by_cosine, False)])
def test_vector_search_against_all_rows(spark, search, exact):
    table, usable = vectors(spark)
    if exact:
        usable[5004] = [0.0] * 8
    ids, x = np.array(list(usable)), np.array([np.float32(v) for v in usable.values()], float)
    x = np.floor(256 * x) if exact else x / np.linalg.norm(x, axis=1, keepdims=True)
    want = set()
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round(x @ x[i], 12)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want |= {(ids[i], rank + 1, ids[j]) for rank, j in enumerate(order)}
    got = {(r["query_id"], r["rank"], r["vec_id"]) for r in search(table, F.col("id") % 50 == 0).collect()}
    assert got == want if exact else len({(q, v) for q, _, v in got} & {(q, v) for q, _, v in want}) >= 0.9 * len(want)
    assert search(table.limit(0), F.col("id") % 50 == 0).count() == 0
    assert search(table.where("vec_id < 3"), F.col("id") == 0).count() == 2


# ------------------------------------------------------------------ near copies

def test_near_duplicates_against_all_pairs(spark):
    base = words(200, 1).split()
    texts = [" ".join(base[:k] + [f"new{i}"] + base[k + 1:]) for i, k in enumerate(range(0, 190, 5))]  # near copies of one text
    chain = [" ".join(words(300, 2).split()[k * 20:k * 20 + 200]) for k in range(5)]
    texts += chain + [words(50, s) for s in range(20)] + ["same text here"] * 30 + ["one", "ONE", "two", None, "", "  "]
    table = documents(spark, texts)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicate_groups(table, shingle_words=2).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert all(got[i]["n_shingles"] == len(s) and got[i]["kept"] == (group[i] == i) for i, s in enumerate(sets))
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns and kept.where("text = 'same text here'").count() == 1
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_one_row_stays_of_rows_with_one_id_or_none(spark):
    table = documents(spark, [words(40, 1), words(40, 2), words(40, 2), words(40, 3), "", None])
    no_id = table.where("doc_id in (3, 4)").withColumn("doc_id", F.lit(None).cast("long"))
    rows = table.where("doc_id <> 3").union(table.where("doc_id < 2")).union(no_id).union(no_id)
    kept = without_near_duplicates(rows)
    assert kept.columns == table.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == {
        (0, words(40, 1)): 1, (1, words(40, 2)): 1, (4, ""): 1, (5, None): 1, (None, words(40, 3)): 1, (None, ""): 2}


def test_signatures_estimate_similarity():
    a, b = words(600, 5, 10**6).split(), words(600, 6, 10**6).split()
    texts = pa.array([" ".join(a), " ".join(a[:450] + b[:150])])
    text, shingle = shingle_sets(*text_bytes(texts), 1)
    signature = super_minhash(text, shingle, 2, 163)
    assert abs((signature[0] == signature[1]).mean() - 450 / 750) < 0.12


def test_sketches_rule_out_no_similar_set():
    random = np.random.default_rng(6)
    base = random.integers(0, 1 << 48, 900).astype(np.uint64)
    sets = [np.unique(np.append(base[k:k + 400], random.integers(0, 1 << 48, k % 40))) for k in range(0, 500, 10)]
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sketches = parity_sketches(text, np.concatenate(sets).astype(np.uint64), len(sets))
    table = pa.table({"sketch": pa.array(list(sketches.view(np.int64)), pa.list_(pa.int64())), "n_shingles": [len(s) for s in sets],
                      "part": list(range(len(sets)))})
    similar, left = 0, 0
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        near = 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared)
        asked, held = plausible_rows(table.slice(i, 1), table.slice(j, 1), 80)
        assert asked[0] == held[0] >= near
        similar, left = similar + near, left + asked[0]
    assert 50 < similar <= left < 300  # of 1,225 pairs


def test_ids_that_are_not_listed_need_no_join(spark, monkeypatch):
    rows = spark.range(1000).withColumn("text", F.lit("x")).union(spark.createDataFrame([(None, "x")], "id long, text string"))
    for bits, least in ((1 << 24, 901), (64, 0)):
        monkeypatch.setattr(near_duplicates, "FILTER_BITS", bits)
        listed, others = near_duplicates.may_be_listed(rows, "id", spark.range(0, 1000, 10))
        others = {r["id"] for r in others.collect()}
        assert len(others) >= least and not others & set(range(0, 1000, 10)) and listed.count() + len(others) == 1001


def test_texts_that_only_share_a_band_are_not_compared_as_whole_sets(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(near_duplicates, "_sets", lambda docs, wanted, size, whole=near_duplicates._sets:
                        compared.append(wanted.distinct().count()) or whole(docs, wanted, size))
    common = words(120, 1)
    texts = [f"{common} {words(120, s)}" for s in range(2, 42)]  # a third of two texts' shingles is shared
    got = near_duplicate_groups(documents(spark, [*texts, texts[0] + " more"]), shingle_words=2)
    assert got.where("not kept").count() == 1 and sum(compared) == 2


def test_links_in_a_block_join_the_same_parts_as_all_pairs():
    random = np.random.default_rng(5)
    sets = [np.flatnonzero(random.random(24) < 0.9) for _ in range(60)]
    table = pa.table({"shingles": pa.array(sets, pa.list_(pa.int64())), "part": [i // 2 for i in range(60)]})
    loose = table.slice(40)

    def parts(links):
        part = [i // 2 for i in range(60)]
        for a, b in links:
            part = [part[b] if p == part[a] else p for p in part]
        return {frozenset(i for i in range(60) if part[i] == p) for p in part}

    similar = [(a, b) for a in range(40, 60) for b in range(60)
               if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))]
    found = [(40 + a, b) for a, b in joining_links(loose, table, 90)]
    assert set(found) <= set(similar) and len(found) < 30 < len(similar)
    assert 1 < len(parts(found)) < 30 and parts(found) == parts(similar)
    assert joining_links(loose.slice(0, 0), table, 90) == joining_links(loose, table.slice(0, 0), 90) == []


def test_near_duplicates_that_their_first_centre_misses(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)  # many small blocks
    base, random = words(200, 1).split(), np.random.default_rng(4)
    changed = [set(random.choice(18, 8, replace=False) * 11 + 3) for _ in range(80)]  # similar where at most 2 of 8 places differ
    texts = [" ".join("x" if i in places else w for i, w in enumerate(base)) for places in changed]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 92 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = near_duplicate_groups(documents(spark, texts), shingle_words=2, percent=92)
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == group
    assert 1 < len(set(group)) < len(texts)


def test_components_of_a_path_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


# ----------------------------------------------------------------------- tokens

@pytest.fixture(scope="module")
def tokenizer():
    if not os.path.exists(TOKENIZER):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(TOKENIZER)
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer):
    ids, bounds = word_encoder(TOKENIZER).encode(*text_bytes(pa.array(ODD_TEXTS)))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer(text)
    assert (ids == 50256).sum() == 6  # <|endoftext|> in a text is the special token


def test_new_words_reach_the_tokenizer_a_few_at_a_time(tokenizer):
    encoder, calls = tokens.WordEncoder(TOKENIZER), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(sum(len(t) for t in texts))
            return real.encode_batch_fast(texts, **options)

    real, encoder._tokenizer = encoder._tokenizer, Counted()
    text = " ".join(f"w{i * 7919}x" for i in range(100_000))
    ids, _ = encoder.encode(*text_bytes(pa.array([text])))
    assert ids.tolist() == tokenizer(text)
    assert sum(calls) >= len(text) - 1 and max(calls) <= 1 << 18


def test_words_that_come_again_are_kept_when_rare_ones_go(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 100)
    encoder = tokens.WordEncoder(TOKENIZER)
    for block in range(8):
        text = "first " + " ".join(f"common{i}" for i in range(20)) + " " + " ".join(f"rare{block}x{i}" for i in range(40))
        ids, _ = encoder.encode(*text_bytes(pa.array([text])))
        assert ids.tolist() == tokenizer(text)
        assert len(encoder._words) <= 100 + 61
        assert block == 0 or b" common7" in encoder._words.to_pylist()[:61]


@pytest.mark.parametrize("ids", [[], [5], [70000, 3, 3, 3], list(range(70000)) + [1] * 9])
def test_ids_survive_coding(ids):
    assert token_files.decode_ids(*token_files.encode_ids(np.array(ids, np.uint32)), len(ids)).tolist() == ids


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, ODD_TEXTS).repartition(5), path, TOKENIZER)
    rows = (token_files.read_token_files(spark, path).join(token_files.segment_starts(spark, path), ["part", "segment"])
            .orderBy("doc_id").collect())
    start = 0
    assert len(rows) == len(ODD_TEXTS)
    for row, text in zip(rows, ODD_TEXTS):
        ids = tokenizer(text) + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["segment_start"] + row["place"] == start
        start += len(ids)


def test_packing_places_every_piece_once(spark, tokenizer):
    texts = ODD_TEXTS + [words(n, n) for n in range(5, 900, 9)]
    rows = packing.pack_documents(documents(spark, texts), TOKENIZER).collect()
    sequences: dict = {}
    for r in rows:
        ids = np.array((tokenizer(texts[r["doc_id"]]) + [0])[r["start"]:r["start"] + r["length"]], "<u4")
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = sum(len(tokenizer(t)) + 1 for t in texts)
    assert sum(r["length"] for r in rows) == total and len(sequences) <= -(-total // 2048) * 1.02 + 1
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


@pytest.mark.parametrize("pieces", [[], [7] * 10, [6, 5, 4, 5, 6, 4], [10] * 3 + [1] * 7, [9, 9, 2, 2]])
def test_configurations_cover_the_histogram(pieces):
    counts = np.bincount(np.array(pieces, np.int64), minlength=11)
    found = packing.solve_configurations(counts, 10)
    held = Counter(x for lengths, times in found for x in lengths * times)
    assert held == Counter(pieces) and all(sum(lengths) <= 10 for lengths, _ in found)


# --------------------------------------------------------------- text judgements

def test_license_phrases_and_rules(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "x All rights reserved. all RIGHTS reserved", "under the GNU General Public License, version 3.",
             "Released under the MIT License", "SPDX-License-Identifier: Apache-2.0", "cc\x01by", "accc by", None, "", "mit Licht", "ÀCC BY é"]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(len(texts))] == [
        "cc-by,cc-by-nc-4.0", "reserved", "gpl,gpl-3.0", "mit", "apache-2.0", "cc-by", "", "", "", "", ""]
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [k for k in range(len(w)) for p in license_scan.BASE_PHRASES if w[k:k + len(p.split())] == p.split()]
        assert (got[i]["n_words"], got[i]["n_base"]) == (len(w), len(places))
        assert (got[i]["first_word"], got[i]["last_word"]) == ((places[0], places[-1]) if places else (None, None))
        assert 0 <= got[i]["score"] <= 1


def test_short_license_names(spark):
    texts = {"GPLv3": "gpl-3.0", "under GPL v2.0 or": "gpl-2.0", "LGPL-2.1": "lgpl-2.1", "(Apache-2.0)": "apache-2.0", "Licensed under MIT.": "mit",
             "BSD 3-Clause License": "bsd-3-clause", "the BSD-2-Clause": "bsd-2-clause", "GNU General Public License v2.0": "gpl,gpl-2.0",
             "Mozilla Public License, v. 2.0": "mpl-2.0", "apache 20 gpl 31 mitten under": "", "Apache 2.4.1 is a server": ""}
    rows = license_scan.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert {t: r["labels"] for t, r in zip(texts, rows)} == texts


def test_license_texts_without_a_name(spark):
    texts = {
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal',
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                        "this software without specific prior written permission.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
               "above copyright notice and this permission notice appear in all copies.",
        "apache-2.0": "you may not use this file except in compliance with the License."}
    plain = [re.sub(r" ?\(\?: \\S\+\)\{\d,\d+\}", " one two", p) for *_, p in TEXT_SIGNATURES]  # each signature as a text of its own
    plain = [re.sub(r"\(\?:([^|)]*)[^)]*\)\??|(\w)\?", r"\1\2", p) for p in plain]
    rows = license_scan.scan_licenses(documents(spark, [*texts.values(), *plain])).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows[:len(texts)]] == list(texts)
    for row, (label, keyword, strength, _), text in zip(rows[len(texts):], TEXT_SIGNATURES, plain):
        assert keyword in text and any(d["label"] == label and d["strength"] == strength for d in row["detections"]), text


def test_url_rules_and_models(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1", "http://example.com/en/2", "http://notexample.com/en/", "http://x.net/es/", "http://x.net/de/",
            "http://a.com", "http://a.com?x=/", "no scheme", "", None, "http://net/fr/a#b", "x://b.com/a://c.net/es/"]
    urls += [f"http://shop{i}.com/page/{i}" for i in range(300)] + [f"http://spam{i}.net/es/win/{i}" for i in range(300)]
    urls += ["http://spam9.org/es/win/7", "http://shop9.org/page/7"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(table).collect()}
    assert [got[i]["rule"] for i in range(13)] == ["com/", "www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, None, None,
                                                   "net/fr/", "com/"]
    assert got[7]["host"] == "a.com" and got[7]["path"] == "" and got[11]["path"] == "/fr/a" and got[12]["path"] == "/a://c.net/es/"
    assert [got[len(urls) - 2]["verdict"], got[len(urls) - 1]["verdict"], got[10]["verdict"]] == ["block", "allow", "allow"]
    assert url_filter.filter_urls(table.limit(0)).count() == 0


def test_url_models_count_every_context(spark):
    random = np.random.default_rng(8)
    urls = ["http://" + "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz-_."), 50)) for _ in range(4000)]
    table = spark.createDataFrame([(i // 1500, u, i % 2 == 1) for i, u in enumerate(urls)], "block long, url string, reject boolean")
    pairs, contexts = Counter(), Counter()
    for i, u in enumerate(urls):
        for length in range(5):
            for k in range(length, len(u)):
                pairs[i % 2, u[k - length:k + 1]] += 1
                contexts[i % 2, u[k - length:k]] += 1

    def log_chance(side, url):
        total = 0
        for k in range(len(url)):
            chance = 1 / 256
            for length in range(min(k, 4) + 1):
                chance = (pairs[side, url[k - length:k + 1]] + 2 * chance) / (contexts[side, url[k - length:k]] + 2)
            total += np.log(chance)
        return total

    got = {r["url"]: r["url_score"] for r in url_filter.score_urls(table, url_filter.count_grams(table)).collect()}
    assert len(got) == len(urls)
    for url in urls[::200]:
        assert abs(got[url] - (log_chance(1, url) - log_chance(0, url)) / len(url)) < 1e-9


def test_languages_are_told_apart(spark):
    letters = {"aa": "bdgmnp", "bb": "kqvxyz"}
    text = lambda i: " ".join("".join(np.random.default_rng(i * 99 + j).choice(list(letters["aa" if i % 2 else "bb"]), 5)) for j in range(30))
    table = documents(spark, [text(i) for i in range(60)] + [None, "", "123 !", "\u0416\u0416"], lambda i: None if i % 7 == 0 else "aa" if i % 2 else "bb")
    model = fit_language_model(table.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in identify_languages(table, model).collect()}
    assert all(got[i]["lang_pred"] == ("aa" if i % 2 else "bb") and not got[i]["rejected"] for i in range(60))
    assert [got[i]["lang_pred"] for i in (60, 61, 62)] == ["und"] * 3 and got[63]["rejected"]
    kept = in_known_languages(table, model)
    assert kept.columns == table.columns and kept.count() == 60
    assert identify_languages(table, fit_language_model(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_language_fit_bears_a_very_long_text(spark):
    texts = [words(30, i).replace("w", "bdg" if i % 2 else "kqv") for i in range(40)]
    table = documents(spark, [*texts, "bdg " * 70_000], lambda i: "aa" if i % 2 or i == 40 else "bb")  # more of one n-gram than 16-bit floats hold
    model = fit_language_model(table)
    assert np.isfinite(model.centroids).all()
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table, model).collect()}
    assert all(got[i] == ("aa" if i % 2 or i == 40 else "bb") for i in range(41))


def test_texts_without_letters_do_not_switch_rejection_off(spark):
    texts = [words(30, i).replace("w", "bdg" if i % 2 else "kqv") for i in range(40)]
    odd = ["", "123 456", " !? "]
    foreign = ["\u0416\u0443\u043a \u0438 \u0436\u0430\u0431\u0430", "mmmm ssss tttt"]
    table = documents(spark, texts + odd + foreign, lambda i: "aa" if i % 2 or i >= 40 else "bb")
    rejected = {r["doc_id"]: r["rejected"] for r in identify_languages(table, fit_language_model(table.where("doc_id < 43"))).collect()}
    assert [i for i in range(45) if rejected[i]] == [40, 41, 42, 43, 44]


def test_quality_is_learned(spark):
    texts = [words(60, i) if i % 2 else " ".join(f"{w}%%%" for w in words(60, i).split()) for i in range(240)] + [None, ""]
    table = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(999, 1), (1, None)], "doc_id long, quality int")
    net = fit_quality_net(table, labels)
    got = {r["doc_id"]: r for r in score_quality(table, net).collect()}
    assert np.mean([got[i]["predicted"] == i % 2 for i in range(160, 240)]) > 0.95
    assert got[240]["score"] == got[241]["score"] and all(0 <= r["score"] <= 1 for r in got.values())
    assert of_good_quality(table, net).columns == table.columns


def test_mix_meets_its_targets(spark):
    table = documents(spark, [words(40, i) for i in range(900)], lambda i: "en" if i % 5 else "fr").withColumn(
        "source", F.when(F.col("doc_id") < 600, "big").otherwise(F.col("source")))
    rows = mixing.mix_documents(table).select("*", "mix.*").toPandas()
    assert list(rows.columns[:len(table.columns)]) == table.columns and rows["probability"].max() == 1 and len(rows) == 900
    rows["wanted"] = rows["n_tokens"] * rows["weight"]
    for margin, power in mixing.TEMPERATURES.items():
        groups = rows.fillna({"source": "(none)"}).groupby(margin)
        target = groups["n_tokens"].sum() ** power
        assert np.allclose(groups["wanted"].sum() / rows["wanted"].sum(), target / target.sum(), atol=1e-3)
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_a_rare_source_does_not_shrink_the_sample(spark):
    cells = [("hot", "en", "prose", 1_600_000_000), ("hot", "fr", "prose", 400_000_000), ("mid", "en", "table", 300_000_000), ("rare", "en", "prose", 100)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, n_tokens long")
    weights = mixing.raked_weights(table, mixing.TEMPERATURES)
    got = mixing.sampling_probabilities(weights, list(mixing.TEMPERATURES), keep=0.9).toPandas().set_index(["source", "lang"])
    assert abs((got["probability"] * got["n_tokens"]).sum() / got["n_tokens"].sum() - 0.9) < 1e-6
    assert got["probability"]["rare", "en"] > 0.999 and got["probability"].min() > 0.8 and got["probability"].max() <= 1
    alone = mixing.sampling_probabilities(mixing.raked_weights(table.limit(1), mixing.TEMPERATURES), list(mixing.TEMPERATURES), keep=0.5)
    assert alone.first()["probability"] > 0.999999


def test_tokens_of_the_mix_are_words(spark):
    texts = ["one two", "a\nb\nc\nd", "    indented  by\t\tspaces ", "x", "", None, " \n "]
    got = {r["doc_id"]: r["mix"]["n_tokens"] for r in mixing.mix_documents(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [max(1, len((t or "").split())) for t in texts]


@pytest.mark.parametrize("scale", [1, 2 ** 19])
def test_inner_products_over_several_blocks(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 400)
    random = np.random.default_rng(4)
    x = random.integers(-3, 4, (1500, 6)) * scale  # many equal scores
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_inner_products(table, F.col("id") % 50 == 0, scale=1 << 8).orderBy("query_id", "rank").collect()]
    x = x.astype(object) * 256
    want = []
    for i in range(0, 1500, 50):
        order = sorted((-int(score), j) for j, score in enumerate(x @ x[i]) if j != i)[:5]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(order)]
    assert got == want
