"""Vector codes, held against plain Lloyd rounds that compare every part with every entry."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import vectorcodes


def coded_by_hand(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    rows = np.array([[int(np.floor(1024 * x)) for x in v] for v in vectors])
    cut = rows.reshape(len(rows), parts, -1)
    books = [[list(map(int, v)) for v in cut[:entries, p]] for p in range(parts)]
    for turn in range(rounds + 1):
        codes, errors = [], []
        for row in cut:
            nearest = [
                min((sum((int(a) - b) ** 2 for a, b in zip(row[p], e)), i) for i, e in enumerate(books[p])) for p in range(parts)
            ]
            codes.append([i for _, i in nearest])
            errors.append([d for d, _ in nearest])
        if turn == rounds:
            return codes, errors, books
        for p in range(parts):
            for i in range(len(books[p])):
                given = [cut[r, p] for r in range(len(cut)) if codes[r][p] == i]
                if given:
                    books[p][i] = [int(sum(map(int, c))) // len(given) for c in zip(*given)]


def test_codes_and_codebooks_equal_plain_rounds(spark):
    random = np.random.default_rng(3)
    # Few different values, so that many distances tie.
    vectors = (random.integers(-3, 4, (90, 8)) / 512).tolist()
    vectors[40] = vectors[41]
    rows = [(i, v, i % 3 or None, 0) for i, v in enumerate(vectors)]
    odd = [(200, None, 1, 0), (201, [1.0, None] * 4, 1, 0), (202, [float("nan")] * 8, 1, 0),
           (203, [float("inf")] * 8, 1, 0), (204, [], 1, 0), (205, [0.5] * 4, 1, 0)]
    frame = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<float>, label int, codes int")
    coded, books = vectorcodes.compress(frame.repartition(4), ["label"], parts=2, entries=12, rounds=3)
    codes, errors, expected = coded_by_hand(vectors, 2, 12, 3)
    assert books.astype(int).tolist() == expected
    found = {r.vec_id: r for r in coded.collect()}
    assert sorted(found) == list(range(90))
    for i in found:
        assert (found[i].codes, found[i].distances, found[i].label) == (codes[i], errors[i], i % 3 or None)


def test_fewer_vectors_than_entries(spark):
    frame = spark.createDataFrame([(5, [0.1] * 4, 1), (5, [0.1] * 4, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vectorcodes.compress(frame)
    assert books.shape == (4, 2, 1)
    assert [r.codes for r in coded.collect()] == [[0, 0, 0, 0]] * 2
    assert vectorcodes.compress(frame.limit(0))[0].count() == 0


def test_only_moved_entries_are_compared_for_parts_that_stay(monkeypatch):
    random = np.random.default_rng(4)
    rows, entries = random.integers(0, 9, (500, 3)).astype(float), random.integers(0, 9, (20, 3)).astype(float)
    assigned, distance = vectorcodes._nearest(rows, entries)
    moved = np.zeros(20, bool)
    moved[[2, 11]] = True
    entries[moved] += 1
    compared = []
    nearest = vectorcodes._nearest
    monkeypatch.setattr(vectorcodes, "_nearest", lambda r, e: compared.append(len(r) * len(e)) or nearest(r, e))
    found = vectorcodes.reassign(rows, entries, moved, assigned, distance)
    stayed = (~moved[assigned]).sum()
    assert compared == [(500 - stayed) * 20, stayed * 2]
    assert [x.tolist() for x in found] == [x.tolist() for x in nearest(rows, entries)]
