"""Fill-in-the-middle texts, held against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest

from ledgerline.llm import infilling

# Made-up texts with markers, without line ends, with accents, and longer than a window.
TEXTS = [
    None, "", "\n", "one line", "a\nb\nc", "a\n\n\nb\n", "é\nü\n漢字\n", "has <P> in it", "ends in <", "S> starts so",
    "<\n<P\n", "x" * 3000 + "\n" + "line\n" * 500, "<M", "> and more\n<S", "tab\tand\rreturn\r\n",
]


def turned_by_hand(doc_id, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, suffix_first, window", [(100, 50, 1 << 20), (60, 0, 7), (100, 100, 64)])
def test_outputs_equal_the_plain_rule_and_turn_back(spark, monkeypatch, rate, suffix_first, window):
    monkeypatch.setattr(infilling, "WINDOW", window)
    monkeypatch.setattr(infilling, "PIECE_BYTES", 4096)
    texts = TEXTS * 8
    batch = pa.array([(t or "").encode() for t in texts], pa.binary())
    for at, to, data, ends in infilling._pieces(batch):
        draws = infilling._draws(list(range(at, to)), 7)
        lines, forms, prefix, middle, out, out_ends = infilling._transform(data, ends, draws, rate, suffix_first)
        outputs = infilling._binary(out, out_ends).to_pylist()
        for i, row in enumerate(zip(lines, forms, prefix, middle, outputs)):
            expected = turned_by_hand(at + i, texts[at + i], 7, rate, suffix_first)
            assert (*row[:4], row[4].decode()) == expected
        restored = infilling._binary(*infilling._restore(out, out_ends, forms)).to_pylist()
        assert restored == batch.slice(at, to - at).to_pylist()


def test_frames_keep_every_row(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no\nid", "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = infilling.restore(infilling.fill_in_middle(documents)).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for row in found:
        n, form, prefix, middle, output = turned_by_hand(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (n, form, prefix, middle, output)
        assert row.restored == texts[row.doc_id]
    assert infilling.restore(infilling.fill_in_middle(documents.limit(0))).count() == 0
