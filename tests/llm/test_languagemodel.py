"""The language model: exact counts, seats drawn with the right odds, and better scores for held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import languagemodel, seating


def texts_by_hand() -> list[str | None]:
    """Made-up texts in which the ending of a word decides which words may follow."""
    pick = random.Random(2)
    after = {end: ["".join(pick.choices("mnrst", k=3)) + pick.choice("aeiou") for _ in range(30)] for end in "aeiou"}
    texts = []
    for _ in range(400):
        words = ["staa"]
        while len(words) < 60:
            words.append(pick.choice(after[words[-1][-1]]))
        texts.append(" ".join(words))
    return texts + [None, "", " \n ", "UPPER upper\tUpper", "é漢 x", "never seen words"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts_by_hand())] + [(1, "twice", 0), (None, "no id", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    return rows, languagemodel.score(frame).collect()


def test_counts_and_base_scores(scored):
    rows, found = scored
    assert len(found) == len(rows)
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [" "]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    seen = Counter(w for i, t, _ in rows if not held_out(i) for w in tokens(t))
    total = sum(seen.values())
    expected = sorted(
        (str(i), held_out(i), len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total,
         round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens(t)), 6))
        for i, t, _ in rows
    )
    assert expected == sorted(
        (str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found
    )


def test_held_out_texts_are_more_probable_than_by_word_counts(scored):
    rows, found = scored
    held_out = [r for r in found if r.held_out and r.n_tokens > 50]
    tokens = sum(r.n_tokens for r in held_out)
    perplexity = 10 ** (-sum(r.score for r in held_out) / tokens)
    assert len(held_out) > 20
    # Thirty words may follow each ending, of about 150 in all.
    assert perplexity < 45
    assert 10 ** (-sum(r.base_score for r in held_out) / tokens) > 100


def test_probabilities_of_all_words_add_up_to_one():
    pick = np.random.default_rng(3)
    contexts = np.array([97 << 10 | 5, 97 << 10 | 6, 98 << 10])
    counts = pick.integers(0, 4, (20, 3)) * pick.integers(0, 40, (20, 1))
    words, kinds = np.repeat(np.arange(20), 3), 21
    model = seating.Seating(seating.Tree.of(words, np.tile(contexts, 20)), counts.ravel(), kinds)
    for _ in range(3):
        model.reseat(model.totals(), pick)
    totals = model.totals()
    known = model.probabilities(totals)[0].reshape(20, 3).sum(axis=0)
    new = seating.Seating(seating.Tree.of(np.zeros(3, int), contexts), np.zeros(3), kinds).probabilities(totals)[0]
    # The last kind stands for every word that training lacks.
    assert np.allclose(known + new, 1)


def test_table_numbers_have_their_exact_odds():
    """Held against all ways to split five customers among tables."""
    customers, others, chance = 5, 7, 0.01

    def splits(left):
        if left == 0:
            yield []
        for rest in splits(left - 1) if left else ():
            yield rest + [1]
            for i in range(len(rest)):
                yield rest[:i] + [rest[i] + 1] + rest[i + 1 :]

    odds = np.zeros(customers + 1)
    for tables in splits(customers):
        weight = math.prod(j - seating.DISCOUNT for size in tables for j in range(1, size))
        new = [(seating.STRENGTH + seating.DISCOUNT * (others + t)) * chance for t in range(len(tables))]
        odds[len(tables)] += weight * math.prod(new)
    size = 200_000
    drawn = seating.draw_tables(
        np.full(size, customers), np.full(size, others), np.full(size, chance), np.random.default_rng(1)
    )
    assert np.allclose(np.bincount(drawn) / size, odds / odds.sum(), atol=0.005)


def test_empty_table(spark):
    assert languagemodel.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
