"""Filter interactions, source differences and text likelihood against brute force, on rows made up here."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import batches, filter_audit, likelihood, source_divergence

DOCS = "doc_id long, text string, lang string, source string, part string, word string, count int, id string, failed int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_rows():
    """Made-up documents (id, text, lang, source): copies, capitals, symbols, repetition, nulls, a long text, repeated ids."""
    rng = random.Random(5)
    words = "a be see ÉCOLE Éco Night rivers x-ray don't 北京 # stone,stone A|B MIX of it to and so or".split()
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(words[: rng.choice([2, 6, 10, 20])], k=rng.choice([0, 1, 30, 199, 200, 260])))
        rows.append((i, text, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "Ä", None])))
    rows += [(i + 200, rows[i % 7][1], "en", "copies") for i in range(60)]
    rows += [(5, rows[5][1], "en", "s1"), (5, "other text", "en", "s1"), (None, rows[8][1], "en", "s1"), (400, None, None, None)]
    return [*rows, (401, " ".join(rng.choices(words, k=30_000)), "de", "s1"), (402, "lone words", "fr", "only"), (403, "#", "fr", "none")]


def table(spark, rows):
    """Documents with further columns, named like those that the operators use themselves."""
    return spark.createDataFrame([(*row, "own", "own", 3, "own", 9) for row in rows], DOCS)


def test_filter_audit_equals_running_all_orders(spark):
    rows = made_up_rows()
    labels = [(i, i % 3 and 1, i % 2) for i in range(0, 300, 4)] + [(4, 0, 1), (8, None, None), (None, 1, 1)]
    found = filter_audit.audit_filters(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    marks = defaultdict(lambda: [0, 0])
    for i, quality, toxic in labels:
        if i is not None:
            marks[i] = [max(marks[i][0], quality or 0), max(marks[i][1], toxic or 0)]
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    failing = []
    for i, text, lang, _ in rows:
        text, words = text or "", (text or "").split()
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        failing.append((lang or "", {f for f, fails in checks.items() if fails}, *(marks[i] if i is not None else (0, 0))))
    expected = {}
    for part in {row[0] for row in failing}:
        own = [row[1:] for row in failing if row[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [row for row in left if f in row[0]], [row for row in left if f not in row[0]]
                shapley[f] += len(gone)
                redundant = sum(f in fails and bool(fails & set(order[: step - 1])) for fails, *_ in own)
                figures = [len(left), len(gone), redundant, sum(fails == {f} for fails, *_ in own), sum(r[1] for r in gone), sum(r[2] for r in gone)]
                expected[part, "".join(order), step] = figures
        for (p, order, step), figures in expected.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    assert {tuple(row[:3]): list(row[3:]) for row in found.collect()} == expected


def test_galloping_set_operations_equal_sets():
    rng = random.Random(1)
    for _ in range(200):
        one, other = (np.array(sorted(rng.sample(range(40), rng.randint(0, 30))), dtype=np.int64) for _ in range(2))
        left = filter_audit.without(one, other)
        assert left.tolist() == sorted(set(one.tolist()) - set(other.tolist()))
        assert filter_audit.merged(left, other).tolist() == sorted({*one.tolist(), *other.tolist()})


def test_source_divergence_equals_brute_force(spark):
    rows = made_up_rows()
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = set()
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= 10]
        sources = [s for own, s in counts if own == lang]

        def shares(count, kept=kept):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        overall = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(t, sum((own[s][w] - own[t][w]) ** 2 // (own[s][w] + own[t][w]) for w in kept)) for t in sources if t != s]
            typical = [w for w in kept if counts[lang, s][w] and own[s][w] > overall[w]]
            terms = [(w, (own[s][w] - overall[w]) ** 2 // (own[s][w] + overall[w])) for w in typical]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                ranked = sorted(found, key=lambda row: (-row[1], row[0].encode()))[:most]
                expected |= {(lang, s, part, *row, rank) for rank, row in enumerate(ranked, 1)}
    found = [tuple(row) for row in source_divergence.source_divergence(table(spark, rows)).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_words_of_many_texts_equal_those_of_each():
    texts = [None, "", " a  B\ta\n", "\x0bb\x0ca\r", "\u00c9\u00a0x \x1c", "  ", "b"]
    bounds, words, numbers = batches.split_words(pa.array(["left out", *texts])[1:])
    found = [[words[n].as_py().encode() for n in numbers[start:end]] for start, end in pairwise(bounds)]
    assert found == [(text or "").encode().lower().split() for text in texts]
    assert len(set(words.to_pylist())) == len(words) == len(set(numbers))


def segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        yield from ([word[:end], *rest] for rest in segmentations(word[end:]))


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"a ", b"b ", b"ab ", b"bab "]
    scores = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T)
    words = [b"a", b"abab", b"ba", b"babab", b"ab" * 5]
    arcs = likelihood.Lattice(pieces).arcs(words)
    weights = np.array([[1.0, 0.5]] * len(words))
    expected = np.zeros_like(scores)
    for word, total in zip(words, arcs.forward(scores)[arcs.ends], strict=True):
        ways = [[pieces.index(p) for p in way] for way in segmentations(word + b" ") if all(p in pieces for p in way)]
        chances = np.array([np.exp(scores[way].sum(axis=0)) for way in ways])
        assert np.allclose(np.exp(total), chances.sum(axis=0))
        for way, chance in zip(ways, chances / chances.sum(axis=0), strict=True):
            np.add.at(expected, way, chance * [1.0, 0.5])
    assert np.allclose(arcs.expected(scores, weights), expected)


@pytest.fixture()
def small_vocabulary(tmp_path):
    path = tmp_path / "vocabulary.json"
    pieces = ["a", "b", "a</w>", "b</w>", "st", "one</w>", "Ã", "of</w>"]
    path.write_text(json.dumps({"model": {"vocab": {p: n for n, p in enumerate(pieces)}, "end_of_word_suffix": "</w>"}}))
    return str(path)


@pytest.mark.parametrize("common_words", [3, 1000])
def test_likelihood_counts_and_base_score(spark, small_vocabulary, common_words):
    rows = made_up_rows()
    learns = F.col("doc_id") % 4 != 0
    found = likelihood.score_likelihood(table(spark, rows), small_vocabulary, learns, languages=2, common_words=common_words).collect()
    texts = [(i, tuple([*(text or "").encode().lower().split(), None])) for i, text, *_ in rows]
    seen = Counter(token for i, tokens in texts if i is not None and i % 4 for token in tokens)
    total = sum(seen.values())

    def figures(tokens):
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in tokens)
        return len(tokens), sum(seen[t] > 0 for t in tokens), total, round(base, 6)

    expected = Counter((i, i is not None and i % 4 > 0, *figures(tokens)) for i, tokens in texts)
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    new = [r for r in found if not r.learned]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_probabilities_of_all_texts_add_up(spark, small_vocabulary):
    """The chances of no word and of each single word of one or two letters stay below 1 and come close to it with the training texts."""
    texts = ["a", "b", "a", "", "ab", "a"]
    rows = [(n, text, "en", "s") for n, text in enumerate([*texts, "ba", "bb", "aa", "a b", "b a", "a a"])]
    found = likelihood.score_likelihood(table(spark, rows), small_vocabulary, F.col("doc_id") < len(texts)).collect()
    total = sum(10**score for score in {rows[r.doc_id][1]: r.score for r in found}.values())
    assert 0.5 < total < 1


def test_empty_tables(spark, small_vocabulary):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(empty, labels).count() == 0
    assert source_divergence.source_divergence(empty).count() == 0
    assert likelihood.score_likelihood(empty, small_vocabulary, F.lit(True)).count() == 0
    unlearned = likelihood.score_likelihood(table(spark, made_up_rows()[:5]), small_vocabulary, F.lit(False)).collect()
    assert [r.n_known for r in unlearned] == [0] * 5
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in unlearned)
