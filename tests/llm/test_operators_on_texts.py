"""The corpus operators against brute-force versions and round trips, on rows made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import (
    contamination,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality,
    queries,
    repeated_text,
    resharding,
    tokens,
    toxicity,
    web_archives,
)

DOCS = "doc_id long, text string, source string, id string, kept string, size int"
WORDS = "the of and ñandú x lorem ipsum dolor sit amet night river stone".split()


def table(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, None, "own", "own", 7) for i, text in rows], DOCS)


def odd_rows():
    """Made-up texts: copies, near copies, shared passages, nulls, empty, periodic and long ones."""
    rng = random.Random(3)
    passages = [" ".join(rng.choices(WORDS, k=60)) for _ in range(6)]
    rows = [(i, rng.choice(passages)[rng.randint(0, 30) :] + " ".join(rng.choices(WORDS, k=30)) + rng.choice(passages)) for i in range(60)]
    rows += [(900, "a" * 350), (901, "a" * 101), (902, None), (903, ""), (904, "ab" * 120), (905, passages[0]), (906, passages[0])]
    return [*rows, (907, " ".join(rng.choices(WORDS, k=9000))), (908, " \n "), (909, passages[1].upper())]


def brute_repeats(rows, length=100):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            if window in seen:
                gone[at : at + length] = True
            seen.add(window)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        result[doc_id] = (len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return result


@pytest.mark.parametrize("most", [2000, 2])
def test_repeated_text_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_STRETCHES", most)
    rows = odd_rows()
    cut = repeated_text.remove_repeated_text(table(spark, [*rows, rows[5]])).collect()
    expected = brute_repeats(rows)
    assert len(cut) == len(rows) + 1
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id] for r in cut)


def test_phrases_that_recur_by_chance_are_not_sorted(spark, monkeypatch):
    sorted_texts = []
    write = repeated_text.Staging.write

    def count_and_write(staging, df, *partition_by):
        staged = write(staging, df, *partition_by)
        if "kinds" in staged.columns:
            sorted_texts.append(staged.count())
        return staged

    monkeypatch.setattr(repeated_text.Staging, "write", count_and_write)
    rng = random.Random(5)
    around = [" ".join(rng.choices(WORDS, k=40)) for _ in range(40)]
    phrase = "a turn of phrase that is 40 bytes long, "
    rows = [(i, f"{before}{i}{phrase}{i}{after}") for i, (before, after) in enumerate(zip(around[::2], around[1::2], strict=True))]
    assert repeated_text.remove_repeated_text(table(spark, rows)).where("n_removed > 0").isEmpty()
    assert sorted_texts == [0]


def test_suffix_ranks_order_all_suffixes():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 50, 2000):
        text = rng.integers(1, 4, size)
        raw = bytes(text.tolist())
        assert np.argsort(repeated_text.suffix_ranks(text, size)).tolist() == sorted(range(size), key=lambda i: raw[i:])


def test_near_duplicates_equal_all_pairs(spark):
    rows = odd_rows()
    prints = {i: near_duplicates.fingerprint(text, 3) for i, text in rows}
    parent = {i: i for i in prints}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in prints:
        for b in prints:
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in prints}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] & (2**64 - 1) for r in found)


def test_links_find_every_near_pair(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(5)]
    prints = sorted({c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in centres for _ in range(12)})
    edges = near_duplicates.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2).collect()
    assert all((e.node ^ e.near).bit_count() <= 2 for e in edges)
    for vector in range(200):
        a, b = vector % 64, vector * 7 % 64
        assert any(not (m >> a & 1) and not (m >> b & 1) for m in near_duplicates.covering_masks(2))


def test_packing_keeps_all_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = [*odd_rows(), (910, "It's <|endoftext|> ÉCOLE! İ Σς 12.5% x<|ENDOFTEXT|>y")]
    pieces = packing.pack_documents(table(spark, rows), path, sequence_tokens=256, pieces_per_group=40).collect()
    places = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [p.start for p in own] == list(range(0, len(ids), 256))
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], dtype="<u4").tobytes())
            places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_words_are_learned_without_the_marks_behind_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.word_encoder(Path(path).read_text(encoding="utf-8"))
    encoder.clear()
    marks = [".", "...", ").", '!"', "***", "'", ",&&"]
    texts = [f" {word}{mark} Night" for word in ("river", "École", "stone") for mark in marks] + [None, "€. x\u0301. it's"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert len(encoder.keys() - {""}) == 4 + len(marks) + 3


def test_prepared_corpus_holds_its_token_ids(spark):
    pieces = corpus_pipeline.pack(spark, table(spark, [(1, "lorem ipsum"), (2, None)]), "").collect()
    assert {p.doc_id for p in pieces} == {1, 2}
    assert all(zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32 for p in pieces)


def test_archives_survive_marks_inside_pages(spark, scratch):
    # Made-up pages; some hold the start of a record inside their text.
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nx"
    rows = [(1, "u", inner), (2, None, None), (3, "a b\r\nc", ""), (4, "u", "WARC/1.1\r\n"), (5, "u", inner), (6, "u", "é" * 5000)]
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", "2024-01-01T00:00:00Z")
    found = {r.record_id: r for r in web_archives.read_archives(spark, f"file://{scratch}/w", part_bytes=700).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        record = found[f"<urn:page:{page_id}>"]
        revisits = {3: "<urn:page:2>", 5: "<urn:page:1>"}.get(page_id)
        assert record.refers_to == revisits
        assert bytes(record.payload) == (b"" if revisits else (html or "").encode())


def test_archives_hold_each_record_compressed_by_itself(spark, scratch):
    # Made-up pages; one hardly compresses.
    noise = random.Random(4).randbytes(3000).hex()
    rows = [(n, "u", f"<p>{n}</p>" + "lorem ipsum " * 500) for n in range(20)] + [(20, "u", noise), (21, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archives.write_archives(pages, f"{scratch}/w", "2024-01-01T00:00:00Z")
    files = sorted(Path(f"{scratch}/w").glob("*.warc.gz"))
    assert sum(file.stat().st_size for file in files) < 20_000
    plain = Path(f"{scratch}/plain")
    plain.mkdir()
    for file in files:
        (plain / file.stem).write_bytes(gzip.decompress(file.read_bytes()))
    for folder in (f"{scratch}/w", str(plain)):
        found = web_archives.read_archives(spark, folder, part_bytes=5000).collect()
        assert {r.record_id: bytes(r.payload) for r in found} == {f"<urn:page:{n}>": (html or "").encode() for n, _, html in rows}
        assert len(found) == len(rows)
    with pytest.raises(FileExistsError):
        web_archives.write_archives(pages, f"{scratch}/w", "2024-01-01T00:00:00Z")


def test_archived_pages_keep_their_own_sizes_when_ids_repeat(spark, scratch):
    # Made-up pages: two contents share an id, and both have copies.
    pages = [(1, "a\tb \u00e9", "abc"), (1, "u", "four"), (2, "u", "abc"), (3, "u", "four"), (4, "u", None)]
    schema = "page_id long, url string, html string"
    spark.createDataFrame(pages, schema).write.parquet(f"{scratch}/pages.parquet")
    found = queries.archived_pages(spark, scratch).collect()
    expected = []
    for page_id, _, html in pages:
        raw = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected.append((page_id, len(raw), digest, "revisit" if page_id in (2, 3) else "response", 1 if page_id in (2, 3) else None))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    web_archives.write_archives(spark.createDataFrame(pages, schema), f"{scratch}/w", "2024-01-01T00:00:00Z")
    assert "a%09b%20\u00e9" in {r.url for r in web_archives.read_archives(spark, f"{scratch}/w").collect()}
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{scratch}/none").collect() == []


def test_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16))
    vectors[500:] = vectors[7]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(901, None), (902, [0.0] * 16), (903, [float("nan")] * 16)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") % 20 == 0, region_rows=100).toPandas()
    hit = 0
    for query in range(0, 900, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hit += len(set(np.lexsort((np.arange(900), distance))[:10]) & set(found[found.query_id == query]["id"]))
    assert len(found) == 450 and hit >= 0.9 * 450


def test_resharding_moves_only_the_surplus(spark):
    assert resharding.minimum_cost_flow({0: 10, 1: 2}, {0: 4, 1: 4, 2: 4}) == {(0, 0): 4, (0, 1): 2, (0, 2): 4, (1, 1): 2}
    rows = [(i, "x" * (i % 50)) for i in range(3000)]
    moved = resharding.reshard(table(spark, rows), F.when(F.col("doc_id") < 2000, 0).otherwise(1), 3)
    placed = resharding.with_slots(moved.files).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and sizes.max() - sizes.min() < 100
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])


def test_licences_follow_the_longest_rule(spark):
    grant, condition, warranty = (licences.SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-warranty"))
    text = f"{grant}.\n{condition.replace(' ', chr(10), 3)}. {warranty}! Licensed under CC BY-NC 4.0."
    found = licences.find_licences(table(spark, [(1, text), (2, None), (3, "no licence")])).collect()
    assert [(r.doc_id, r.position, r.licence) for r in found] == [(1, 0, "MIT"), (1, 1, "CC-BY-NC-4.0")]


def test_wordings_and_titles_of_full_texts(spark):
    grant, condition, warranty = (licences.SENTENCES[k] for k in ("mit-grant", "mit-condition-next", "mit-warranty"))
    texts = {
        f"{grant} to deal in it.\n{condition} of it. {warranty}": "MIT",
        f"{grant} to deal in it.\n{warranty}": "MIT-0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": "LGPL-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "GPL-2.0",
    }
    found = licences.find_licences(table(spark, list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(texts.values()))


def test_common_notices_name_their_licences(spark):
    published = "as published by the Free Software Foundation"
    notices = {
        f"modify it under the terms of the GNU General Public License {published}, either version 3 of the License, or": "GPL-3.0-or-later",
        f"under the terms of the GNU General Public License version 2 {published}.": "GPL-2.0",
        f"under the terms of the GNU Lesser General Public\n * License {published}; either\n * version 2.1 of the License": "LGPL-2.1-or-later",
        "licensed under the GNU General Public License, version 3 or later": "GPL-3.0-or-later",
        "Distributed under the GNU AGPL v3.": "AGPL-3.0",
        "Licensed under the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "available under the Eclipse Public License v2.0": "EPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "released under CC0 1.0": "CC0-1.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "It went under the licence of a mit in 3 cases.": None,
    }
    found = licences.find_licences(table(spark, list(enumerate(notices)))).collect()
    assert [(r.doc_id, r.licence) for r in sorted(found, key=lambda r: r.doc_id)] == [(i, n) for i, n in enumerate(notices.values()) if n]


def test_edited_test_items_are_found(spark):
    rng = random.Random(2)
    made = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    item = made[:30]
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    docs = [(1, " ".join(made[100:150] + item + made[200:220])), (2, " ".join(made[50:90] + edited)), (3, " ".join(made[30:300])), (4, None)]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(table(spark, docs), items).collect()}
    assert set(found) == {1, 2} and found[1].score == 1 and (found[1].first_word, found[1].last_word) == (50, 79)


def test_edited_copies_are_found_however_many_there_are(spark):
    rng = random.Random(8)
    made = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    item = made[:30]
    edited = [f"changed{i}" if i % 6 == 3 else w for i, w in enumerate(item)]
    docs = [(0, " ".join(item)), *((i, " ".join([*rng.choices(made[30:], k=20), *edited])) for i in range(1, 21))]
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in contamination.find_contamination(table(spark, docs), items).collect()}
    assert found == {0: 1.0, **dict.fromkeys(range(1, 21), 0.75)}


def test_items_of_numbers_unspaced_scripts_and_few_words_are_found(spark):
    texts = {1: "3 + 14 = 17, 20 - 6 = 14", 2: "水在标准大气压下的沸点是多少度", 3: "น้ำเดือดที่กี่องศา", 4: "Photosynthesis?", 5: "Blue whale."}
    docs = [(i, f"so {text} then") for i, text in texts.items()]
    docs += [(6, "問題：水在标准大气压下的沸点是几度？答案"), (7, "a whale, blue 3 14"), (8, "今天天气很好"), (9, "“Blue whale”")]
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(table(spark, docs), items).collect()}
    assert set(found) == {*((i, i) for i in texts), (6, 2), (9, 5)}
    assert all(score == 1 for pair, score in found.items() if pair != (6, 2))


def test_classifiers_on_held_out_documents(spark):
    # Made-up stand-ins for junk and for abuse.
    rng = random.Random(4)
    rows, labels = [(2000, None), (2001, "")], []
    for i in range(600):
        words = rng.choices(WORDS, k=80)
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(80)] = "grubblesnark" + rng.choice(["", "s", "ing"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text + "."))
        labels.append((i, int(not bad), int(toxic)))
    docs, known = table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (good, toxic) for i, good, toxic in labels}
    for place, score in enumerate((quality.score_quality, toxicity.score_toxicity)):
        scored = score(docs, known, F.col("doc_id") % 3 != 0).collect()
        held_out = [r for r in scored if r.doc_id < 600 and r.doc_id % 3 == 0]
        assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
        assert np.mean([r.predicted == truth[r.doc_id][place] for r in held_out]) > 0.95


def test_toxic_and_ordinary_chances_equal_plain_kneser_ney():
    rng = random.Random(6)
    counts = {("".join(rng.choices("abé", k=rng.randint(1, 9)))).encode(): (rng.randint(0, 4), rng.randint(0, 3)) for _ in range(60)}
    counts = {word: c for word, c in counts.items() if any(c)}
    spelled = {b" " + word + b" ": c for word, c in counts.items()}
    windows = {text[max(0, end - 7) : end] for text in spelled for end in range(2, len(text) + 1)}

    def shared(gram):
        chance = 1 / 256
        for size in range(1, min(7, len(gram)) + 1):
            kinds = Counter(w[-size:] for w in {w[-size - 1 :] for w in windows if len(w) > size}) + Counter(w for w in windows if len(w) == size)
            alike = {g: n for g, n in kinds.items() if g[:-1] == gram[-size:-1]}
            chance = (kinds[gram[-size:]] - 0.75 + 0.75 * len(alike) * chance) / sum(alike.values())
        return chance

    def log_chance(text, label):
        total = 0.0
        for end in range(2, len(text) + 1):
            after = Counter()
            for other, c in spelled.items():
                if other[: end - 1] == text[: end - 1] and len(other) >= end:
                    after[other[end - 1]] += c[label]
            after = +after
            backoff = shared(text[:end])
            used = after[text[end - 1]]
            chance = (max(used - 0.75, 0) + 0.75 * len(after) * backoff) / sum(after.values()) if after else backoff
            total += np.log(chance)
        return total

    contrast = toxicity.Contrast(list(counts), np.array(list(counts.values())))
    expected = [log_chance(text, 1) - log_chance(text, 0) for text in spelled]
    assert np.allclose(contrast.of(list(counts)), expected)
    assert toxicity.Contrast([], np.zeros((0, 2))).of([b"a"]).tolist() == [0.0]


def test_toxic_stems_are_found_in_every_language(spark):
    # Made-up syllables stand for two languages, and made-up stems for abuse in each.
    rng = random.Random(11)
    syllables = {"one": "ka lo mi tu re sa".split(), "two": "ächt ung ver lich ein ßer".split()}
    stems = {"one": "grobel", "two": "lichächtver"}
    rows, labels, languages = [], [], {}
    for i in range(1200):
        own = "two" if i % 4 == 0 else "one"
        words = ["".join(rng.choices(syllables[own], k=rng.randint(1, 3))) for _ in range(rng.choice([20, 150, 800]))]
        toxic = i % 8 in (0, 1)
        words = [w for w in words if not w.startswith(stems[own])]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = stems[own] + rng.choice(syllables[own])
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
        languages[i] = own, toxic
    scored = toxicity.score_toxicity(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), F.col("doc_id") % 5 != 0)
    held_out = [(*languages[r.doc_id], r.predicted) for r in scored.collect() if r.doc_id % 5 == 0]
    for own in syllables:
        assert np.mean([p for lang, toxic, p in held_out if lang == own and toxic]) >= 0.8
    assert np.mean([p for _, toxic, p in held_out if not toxic]) < 0.03


def test_empty_tables_give_empty_results(spark, scratch):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        quality.score_quality(docs, labels),
        toxicity.score_toxicity(docs, labels),
        resharding.reshard(docs, F.lit(0), 4).files,
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        packing.pack_documents(docs, path),
        near_duplicates.near_duplicate_groups(docs),
        repeated_text.remove_repeated_text(docs),
        licences.find_licences(docs),
        contamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
