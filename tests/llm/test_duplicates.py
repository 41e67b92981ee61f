"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from biocatalog.llm import exact_dedup, jobs, simhash
from biocatalog.llm.components import components
from biocatalog.llm.reference_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.helpers import rows
from tests.llm.rows import ODD, SCHEMA, sentence, table


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    documents = duckdb.read_parquet(f"{root}/documents.parquet")  # named in the SQL
    assert documents.columns[0] == "doc_id"
    assert rows(jobs.exact_duplicate_groups(spark, root).collect()) == rows(duckdb.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall())


@pytest.mark.parametrize("capacity", [None, 2])
def test_exact_copies_match_brute_force(spark, capacity):
    texts = ODD + [sentence(i % 7, 5).upper() if i % 2 else sentence(i % 7, 5) for i in range(60)] + ["É", "é"]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts), capacity).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_buckets_hold_few_entries_and_every_hash_has_one(spark):
    docs = table(spark, [f"text {i}" for i in range(500)])
    index, _ = exact_dedup.build_index(docs, capacity=20)
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert None not in sizes and sum(sizes.values()) == 500 and max(sizes.values()) <= 20


@pytest.mark.parametrize("capacity", [None, 3])
def test_different_texts_with_one_hash_are_told_apart(spark, capacity):
    texts = ["aa", "ab", "AA", "b", None, "ab", "ba", "c", "aa"]
    docs = table(spark, texts)
    got = exact_dedup.exact_duplicates(docs, capacity, hashed=lambda text: F.length(text).cast("bigint")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {0: (8, 3), 1: (5, 2), 2: (8, 3), 3: (3, 1), 4: (4, 1), 5: (5, 2), 6: (6, 1), 7: (7, 1), 8: (8, 3)}


def test_the_owner_of_a_bucket_gets_all_its_texts(spark):
    docs = table(spark, [f"text {i % 90}" for i in range(400)] + ["often"] * 200)
    index, own = exact_dedup.build_index(docs, capacity=20)
    files = index.select("bucket", F.input_file_name().alias("file")).distinct().groupBy("bucket").count()
    assert files.filter("count > 1").count() == 0
    assert own.join(index, ["bucket", "key", "text_sha256"]).count() == 600


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def direct_fingerprint(text: str | None) -> int:
    words = [w for w in lower(text).replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], bits: int) -> list[int]:
    """Smallest position reachable from each, over all pairs."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(prints))]


def test_near_copies_match_brute_force(spark):
    base = [sentence(i, 60 + i) for i in range(12)]
    texts = ODD + base + [t.replace(" ", "  ", 3) for t in base] + [t + " end" for t in base] + [t.title() for t in base]
    prints = [direct_fingerprint(t) for t in texts]
    roots = groups_of(prints, 2)
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    for i in range(len(texts)):
        assert got[i].fingerprint == f"{prints[i]:016x}"
        assert got[i].component_id == roots[i]


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_reach_all_fingerprints_within_the_distance(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints)[:20]:  # chains of near values
        for _ in range(12):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 2, 3]))})
            prints.add(value)
    crowd = rng.getrandbits(64)  # very many values that share keys
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    ordered = sorted(prints, key=lambda p: p - (1 << 64) if p >> 63 else p)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in ordered]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint bigint"), bits)
    found = {r.node: r.root for r in components(links).collect()}
    roots = groups_of(ordered, bits)
    for i, (value,) in enumerate(signed):
        assert found.get(value, value) == signed[roots[i]][0]


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 10_000)
    numbers = simhash.codeword_numbers(words)
    codewords = (numbers << 11) | simhash.CHECKS[numbers]
    assert max(int(w ^ c).bit_count() for w, c in zip(words.tolist(), codewords.tolist())) <= 3


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got[i] == 0 for i in range(1, 301)) and all(got[i] == 1000 for i in range(1001, 1400))
