"""Fill-in-middle transformation against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from biocatalog.llm import middle_filling as M
from tests.llm.rows import ODD, sentence, table


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Text that looks like a marker, whole and in part; signs of several bytes; line ends.
SIGNS = ["a<P>b", "<", "<P", "<S<S <M", "a\r\nb\n\n", "日本語 text é\U0001f600\U0001f600", "P>S>M>", "<<<>>>"]


@pytest.mark.parametrize("piece_bytes", [1 << 18, 7])
def test_outputs_and_restored_texts_equal_the_plain_version(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(M, "PIECE_BYTES", piece_bytes)
    texts = [*ODD, *SIGNS] if piece_bytes > 100 else [t for t in ODD if t is None or len(t) < 500] + SIGNS * 6
    texts += [sentence(i, i % 40) for i in range(40)]
    docs = table(spark, texts)
    pieces = M.output_pieces(docs)
    found = {r.doc_id: r for r in M.digests(pieces).collect()}
    whole = {r.doc_id: r for r in M.transformed(pieces).collect()}
    assert set(found) == set(whole) == set(range(len(texts)))
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = plain_version(i, text)
        row = found[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle), i
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert (whole[i].form, whole[i].text) == (form, output)
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(None, "one two"), (None, "three"), (5, "one two"), (5, "one two"), (5, "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = sorted((r.doc_id or 0, r.restored_sha256) for r in M.digests(M.output_pieces(docs)).collect())
    assert found == sorted((i or 0, hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert M.digests(M.output_pieces(docs.limit(0))).collect() == []


def test_units_of_a_text_longer_than_a_piece():
    text = ("ab1 " * 200_000 + "é").encode()
    data = np.frombuffer(text, np.uint8)
    assert M.count_units(data) == 600_001
    assert [M.unit_offset(data, k) for k in (0, 1, 599_999, 600_000, 600_001)] == [0, 2, 799_999, 800_000, 800_002]
