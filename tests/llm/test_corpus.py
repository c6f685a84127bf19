"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import bpe, exact, fingerprints, licenses, mixing, nearduplicates, repeats, sharding, tokencounts
from ledgerline.llm import toxicity
from ledgerline.llm.components import components
from ledgerline.llm.vocabulary import encoding, read_ranks
from ledgerline.workspace import run_folder

SCHEMA = "doc_id long, text string, source string, digest string"


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, exact and near copies, and a shared passage."""
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdefghijkl", k=pick.randint(2, 8))) for _ in range(400)]
    draw = lambda n: pick.choices(words, k=n)
    base, passage = draw(120), draw(25)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(5, 40, 5)]
    shared = [" ".join(draw(40) + passage + draw(40)) for _ in range(6)]
    odd = [None, "", " \n\t ", "a", "Don't  we'll 'tis x''s\n\n  12 é中文🙂 ", "a" * 3000, "The same", "The  same\n", "the same"]
    return odd + [" ".join(base)] * 3 + near + shared


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in enumerate(_texts())}


def test_added_shard_takes_records_only_into_itself(spark):
    rows = sharding.assign_shards(spark.range(20000), "id", [1.0, 1.0, 2.0])
    grown = sharding.assign_shards(rows, "id", [1.0, 1.0, 2.0, 1.0], "grown").collect()
    assert {r["grown"] for r in grown if r["grown"] != r["shard"]} == {3}
    assert abs(sum(r["shard"] == 2 for r in grown) / 20000 - 0.5) < 0.02


def test_numbers_have_no_gaps_even_for_equal_rows(spark):
    rows = spark.createDataFrame([("x", 1)] * 50 + [("x", 2), (None, 1), (None, 3)], "g string, v int")
    numbered = sharding.number_rows(rows, "g", "n").collect()
    assert sorted(r["n"] for r in numbered if r["g"] == "x") == list(range(51))
    assert sorted(r["n"] for r in numbered if r["g"] is None) == [0, 1]


def test_longest_copy_stays_and_later_batches_know_it(spark, documents, texts):
    index = f"{run_folder(spark, 'test-index')}/index"
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i in texts:
        groups.setdefault(bare[i], []).append(i)
    best = {b: min(ids, key=lambda i: (-len(texts[i]), i)) for b, ids in groups.items()}
    decisions = exact.deduplicate(documents, index, 4)
    for r in decisions.collect():
        b = bare[r["doc_id"]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best[b], len(groups[b]), best[b] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(b.encode()).hexdigest()
    left = exact.drop_copies(documents.union(documents), decisions)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(best.values())
    later = spark.createDataFrame([(900, "The same"), (901, "new")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in exact.deduplicate(later, index, 4).collect()} == {900: 7, 901: 901}


def test_near_duplicates_match_all_pairs(documents, texts):
    def runs(text: str) -> frozenset:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = {i: runs(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    for r in nearduplicates.group(documents).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), component[i], component[i] == i)


def test_nearly_all_links_share_a_key_and_pass_the_signature_test():
    """Pairs of made-up shingle sets at exactly the least similarity, where most links are lost."""
    random, found, pairs = np.random.default_rng(6), 0, 4000
    for _ in range(pairs):
        runs = random.integers(0, 2**63, 160, np.uint64) * np.uint64(2)
        (keys_a, bits_a), (keys_b, bits_b) = (nearduplicates.index_keys(r) for r in (runs[:140], runs[20:]))
        differing = int(np.bitwise_or.reduce(bits_a ^ bits_b).view(np.uint64)).bit_count()
        found += differing <= nearduplicates.MOST_DIFFERING and len(np.intersect1d(keys_a, keys_b)) > 0
    assert found >= pairs - 8


def test_one_of_each_group_of_near_copies_stays(documents):
    groups = {r["doc_id"]: r["component_id"] for r in nearduplicates.group(documents).collect()}
    kept = nearduplicates.drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_an_index_opened_again_keeps_its_buckets(spark):
    path = f"{run_folder(spark, 'test-index')}/index"
    batch = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    assert exact.deduplicate(batch, path, 8).where("kept").count() == 200
    again = batch.withColumn("doc_id", batch["doc_id"] + 1000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 5)
    try:
        assert exact.deduplicate(again, path).where("kept").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with pytest.raises(ValueError, match="8 buckets"):
        exact.deduplicate(again, path, 5)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95)], "a long, b long")
    assert Counter(r["component"] for r in components(links).collect()) == {0: 41, 90: 2}


def test_repeats_match_a_scan_of_all_strings(documents, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        spans = sum(p - 1 not in gone for p in gone)
        expected[i] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in repeats.remove_repeats(documents).collect()} == expected


def test_whole_copies_are_settled_without_their_bytes(spark, monkeypatch):
    # Every document is a piece of its own, so copies meet in the shards.
    pick = random.Random(6)
    texts = ["".join(pick.choices("abcdefghijkl ", k=3000)) for _ in range(3)]
    rows = spark.createDataFrame([(i, texts[i % 3]) for i in range(12)], "doc_id long, text string")
    for size in (1, repeats.PIECE_BYTES):
        monkeypatch.setattr(repeats, "PIECE_BYTES", size)
        marks = repeats.shared_runs(rows, 4).collect()
        assert {r["doc_id"] for r in marks} == set(range(3, 12))
        assert all(r["mark"] % 2 for r in marks)


def test_texts_of_one_id_lose_only_their_own_copies(spark):
    pick = random.Random(8)
    draw = lambda: "".join(pick.choices("abcdefghijkl ", k=900))
    shared, own = draw(), draw()
    rows = spark.createDataFrame([(1, shared), (2, own), (2, shared[:300])], "doc_id long, text string")
    assert {(r["doc_id"], r["start"], r["end"]) for r in repeats.find_repeats(rows, 1).collect() if r["end"] > 300} == set()


def test_long_periodic_stretches_do_not_shift_other_repeats(spark, monkeypatch):
    # Every document is a piece of its own, so all repeats meet in the one shard.
    monkeypatch.setattr(repeats, "PIECE_BYTES", 1)
    pick = random.Random(4)
    draw = lambda: "".join(pick.choices("abcdefghijkl ", k=200))
    shared = [draw() for _ in range(4)]
    stretch = (" the" * 250, "-" * 1000)
    texts = [draw().join([*shared[:2], stretch[i % 2], *shared[2:], stretch[0]]) for i in range(4)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(4)}
    for r in repeats.find_repeats(rows, shards=1).collect():
        found[r["doc_id"]].update(range(r["start"], r["end"]))
    seen: set[str] = set()
    for i, text in enumerate(texts):
        strings = [text[p : p + 50] for p in range(len(text) - 49)]
        assert found[i] == {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)


def test_ids_are_tiktokens_and_decode_to_the_text(documents, texts):
    encoder = encoding(read_ranks(None, "byte_bpe_multi_50k.tiktoken"))
    rows = bpe.decode(bpe.encode(documents)).collect()
    assert {r["doc_id"]: list(r["ids"]) for r in rows} == {i: encoder.encode_ordinary(t) for i, t in texts.items()}
    assert all(bytes(r["decoded"]).decode() == texts[r["doc_id"]] for r in rows)


def test_encoded_documents_keep_the_mixed_order(spark, monkeypatch):
    # Blocks of a few documents each.
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 100)
    rows = [(i, f"text number {i}", "abc"[i % 7 % 3]) for i in range(400)]
    mixed = mixing.in_mixed_order(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    path = f"{run_folder(spark, 'test-mix')}/documents"
    mixed.write.parquet(path)
    mixed = spark.read.parquet(path)
    encoded = corpus_pipeline.encode(spark, mixed, "").collect()
    assert [r["doc_id"] for r in encoded] == [r["doc_id"] for r in mixed.orderBy("turn", "place").collect()]
    assert [(r["turn"], r["place"]) for r in encoded] == sorted((r["turn"], r["place"]) for r in encoded)
    assert all(r["decoded_sha256"] == hashlib.sha256(rows[r["doc_id"]][1].encode()).hexdigest() for r in encoded)


@pytest.mark.parametrize("rule", tokencounts.RULES)
def test_tokens_count_in_the_line_that_the_rule_gives_them(spark, texts, rule):
    encoder = encoding(read_ranks(None, "byte_bpe_50k.tiktoken"))
    # Runs of line ends and spaces are tokens that lie in several lines.
    texts = texts | {900: "a\n\n\n\nb \n\n   \n\n\n c", 901: "\n\n\n\n\n\n\n", 902: "x\n \n \n y\r\n\r\n\r\n"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["section"]): r["n_tokens"] for r in tokencounts.count_tokens(documents, rule).collect()}
    expected = Counter({(i, 0): 0 for i in texts})
    for i, text in texts.items():
        data = text.encode()
        line = [data[:p].count(b"\n") for p in range(len(data))]
        expected.update({(i, n): 0 for n in line})
        at = 0
        for token in encoder.encode_ordinary(text):
            size = len(encoder.decode_single_token_bytes(token))
            lines = line[at : at + size]
            chosen = {"start": lines[0], "end": lines[-1], "most": max(sorted(set(lines)), key=lines.count)}[rule]
            expected[i, chosen] += 1
            at += size
    assert found == dict(expected)


def test_a_million_spaces_are_counted(spark):
    texts = [(1, " " * 1_000_000 + "a"), (2, "word " * 30_000 + "\n\n  it's é"), (3, "word " * 3)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = tokencounts.count_tokens(documents).groupBy("doc_id").sum("n_tokens").collect()
    encoder = encoding(read_ranks(None, "byte_bpe_50k.tiktoken"))
    spaces = encoding(read_ranks(None, "byte_bpe_50k.tiktoken"), r"(?s:.+)").encode_ordinary(" " * 999_999)
    assert dict(map(tuple, found)) == {1: len(spaces) + 1} | {i: len(encoder.encode_ordinary(t)) for i, t in texts[1:]}


def test_likeness_estimates_shared_words(documents, texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents).collect()}
    assert set(rows) == set(texts)
    order = sorted(texts, reverse=True)
    bag = lambda t: Counter(re.findall(r"[^\x20\x09-\x0D]+", t) or [""])
    errors = []
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = bag(texts[i]), bag(edited)
        errors.append(rows[i]["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.06
    assert rows[9]["fingerprint"] == rows[10]["fingerprint"]


def test_licences_are_found_in_other_spellings(spark):
    known = spark.createDataFrame([("N", "Licensed under the Sample License, v1."), ("M", "Use at will.")], "license_id string, text string")
    rows = [(1, "text\nLICENCED under the sample licence -- V1\nmore"), (2, "Copyright 2020 A. Person\n use\nat will"),
            (3, "used at will"), (4, None), (5, "")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {(r["doc_id"], r["license_id"], r["whole_text"]) for r in found} == {(1, "N", False), (2, "M", True)}


def test_whole_licence_files_are_found_in_their_usual_layouts(spark):
    known = licenses.known_licenses()
    longest = {name: max((t for n, t in known if n == name), key=len) for name, _ in known}
    wrap = lambda name, width=78: textwrap.fill(longest[name], width)
    # The holders are made up for the test.
    bullets = re.sub(r"(?m)^[123]\.", "*", longest["BSD-3-Clause"]).replace("the University", "Sample Works")
    isc = wrap("ISC").replace("that the above copyright", "that the above\ncopyright")
    files = {
        "MIT": "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + wrap("MIT"),
        "ISC": "ISC License\n\nCopyright Sample Works\n\n" + isc,
        "BSD-3-Clause": "BSD 3-Clause License\n\n" + bullets.replace("THE REGENTS", "THE COPYRIGHT HOLDERS"),
        "BSD-2-Clause": longest["BSD-2-Clause"],
        "Apache-2.0": longest["Apache-2.0"].partition("   END OF TERMS")[0],
        "MPL-2.0": longest["MPL-2.0"],
        "GPL-2.0-only": longest["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330"),
        "GPL-3.0-only": longest["GPL-3.0-only"],
    }
    rows = spark.createDataFrame(list(enumerate(files.values())), "doc_id long, text string")
    found = licenses.scan(rows, spark.createDataFrame(known, "license_id string, text string")).where("whole_text").collect()
    assert {r["doc_id"]: r["license_id"] for r in found} == dict(enumerate(files))


def test_sources_stay_within_a_block_of_their_shares():
    shares = [50, 30, 19, 1]
    given = [0] * 4
    for source, _, turn in mixing.turns_of_a_cycle(shares):
        given[source] += 1
        assert all(abs(n - share * (turn + 1) / 100) < 1 for n, share in zip(given, shares))


def test_labels_are_chosen_by_the_least_hashes(spark):
    labels = spark.range(3000).selectExpr("id % 2500 as doc_id", "cast(id % 2 as int) as toxic")
    chosen = toxicity.choose_labels(labels, 100).collect()
    hashed = labels.select("doc_id", mixing.F.xxhash64("doc_id")).distinct().collect()
    assert {r["doc_id"] for r in chosen} == {i for i, _ in sorted(hashed, key=lambda r: r[1])[:100]}


def test_mixing_keeps_every_row(documents):
    placed = mixing.mix(documents.select("doc_id", "source"), "source", {"a": 2, None: 1}, block_rows=2).collect()
    assert len(placed) == documents.count()
    assert all((r["turn"] is None) == (r["source"] == "b") for r in placed)
    assert mixing.in_mixed_order(documents).count() == documents.count()


def test_older_places_in_a_mix_are_replaced(documents):
    again = mixing.in_mixed_order(mixing.in_mixed_order(documents).withColumn("place", mixing.F.lit(-1)))
    assert again.columns == [*documents.columns, "turn", "place"]
    assert again.where("place < 0").isEmpty()


def test_any_number_of_sources_is_mixed(spark):
    rows = [(i, f"site{i % 1200}" if i % 3 else "large") for i in range(3000)] + [(3000, None)]
    placed = mixing.in_mixed_order(spark.createDataFrame(rows, "doc_id long, source string")).collect()
    assert sorted((r["doc_id"], r["source"]) for r in placed if r["source"]) == rows[:-1]
    assert len({(r["turn"], r["place"]) for r in placed}) == len(rows)


@pytest.mark.parametrize("turns", [16, 160, 1000])
def test_each_source_keeps_its_share_however_many_there_are(spark, turns):
    sizes = {f"site{i}": 400 if i % 2 else 100 for i in range(22)}
    rows = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    placed = mixing.mix_all(rows, "source", turns, block_rows=1).orderBy("turn", "place").collect()
    assert len({(r["turn"], r["place"]) for r in placed}) == len(placed) == sum(sizes.values())
    # Weights are 2 and 1, so of any first 660 rows a large source has about 40 and a small one 20.
    given = Counter(r["source"] for r in placed[:660])
    assert all(abs(given[s] - (40 if n == 400 else 20)) <= 4 for s, n in sizes.items()), given


def test_severity_holds_on_unseen_texts(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    # Made-up words stand for abuse; held-out texts have endings that the labelled ones lack.
    rude = lambda ending: [stem + ending for stem in ("zorkel", "quimpf")]
    text = lambda toxic, ending: " ".join(pick.choices(words, k=40) + (rude(ending) if toxic else []))
    rows = [(i, text(i % 4 == 0, "aeiou"[i % 5] if i < 400 else "xx"), i % 4 == 0) for i in range(600)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i < 400] + [(None, None)], "doc_id long, toxic int")
    scored = documents.select("doc_id", toxicity.fit(documents, labels).score("text").alias("s")).collect()
    found = {r["doc_id"]: r["s"]["toxic"] for r in scored}
    assert sum(found[i] == toxic for i, _, toxic in rows if i >= 400) >= 198
    assert not found[900]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.deduplicate(empty, f"{run_folder(spark, 'test-index')}/index", 4).isEmpty()
    assert mixing.in_mixed_order(empty).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert empty.where(toxicity.fit(empty, labels).score("text")["toxic"]).isEmpty()
    for operator in (nearduplicates.group, repeats.remove_repeats, bpe.encode, tokencounts.count_tokens, fingerprints.fingerprint_edits):
        assert operator(empty).isEmpty()


def test_parity_sketches_differ_in_no_more_bits_than_the_sets_in_shingles():
    random = np.random.default_rng(3)
    for size in (1, 40, 900):
        a = random.integers(0, 2**63, size, np.uint64) * np.uint64(2)
        for changed in (0, 1, size // 4, size):
            b = np.concatenate([a[changed:], random.integers(0, 2**63, changed, np.uint64)])
            differing = nearduplicates.parity_sketch(a) ^ nearduplicates.parity_sketch(b)
            assert sum(int(part).bit_count() for part in differing.view(np.uint64)) <= len(np.setxor1d(a, b))
