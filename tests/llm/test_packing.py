"""Token ids against the tokenizer, packing as an exact round trip, and mixing shares."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from biocatalog.llm import jobs, mixing, packing
from tests.llm.rows import ODD, SCHEMA, sentence, table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_ids_equal_the_tokenizers(tokenizer):
    encoder = packing.Encoder(jobs.read_vocabulary())
    parts = ["it's", " ", "  ", "\n", "\n\n", "\t", "word", "Éa", "12", "...", "'s", " ", "\r\n", "\x85", "<|endoftext|>", "😀", "don't"]
    for seed in range(3000):
        rng = random.Random(seed)
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_are_gapless_and_give_the_documents_back(spark, tokenizer):
    texts = ODD + [sentence(i, 1 + i * 7 % 90) for i in range(300)]
    got = packing.pack_documents(table(spark, texts), jobs.read_vocabulary(), 64, keep_ids=True).collect()
    sequences: dict[int, list] = {}
    documents: dict[int, list] = {}
    for r in got:
        assert 1 <= r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append(r)
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda r: r.piece)
        whole = [token for r in own for token in r.ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert all(r.length == 64 for r in own[1:])
    tokens = sum(r.length for r in got)
    assert len(sequences) <= 1.05 * tokens / 64 + 8


def test_mixing_reaches_the_target_shares(spark):
    docs = table(spark, [sentence(i, 8) for i in range(6000)])
    mixed = mixing.mix_sources(docs, {"src0": 0.5, "src1": 0.1})
    assert mixed.columns == [*docs.columns, "copy"]
    chars = {r.source: r.n for r in mixed.selectExpr("source", "length(text) n").groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()}
    total = sum(chars.values())
    whole = sum(len(sentence(i, 8)) for i in range(6000))
    assert abs(chars["src0"] / total - 0.5) < 0.03 and abs(chars["src1"] / total - 0.1) < 0.02 and abs(total / whole - 1) < 0.05
    again = mixing.mix_sources(docs.repartition(5), {"src0": 0.5, "src1": 0.1})
    assert sorted((r.doc_id, r.copy) for r in again.collect()) == sorted((r.doc_id, r.copy) for r in mixed.collect())


def test_counts_follow_the_poisson_distribution(spark):
    for mean in (0.3, 2.0, 40.0):
        n = spark.range(40_000).select(mixing.poisson_count(mean, mixing.F.col("id")).alias("n")).toPandas()["n"]
        assert abs(n.mean() / mean - 1) < 0.04 and abs(n.var() / mean - 1) < 0.05


def test_mixing_odd_and_empty_tables(spark):
    assert mixing.mix_sources(table(spark, ODD), {"src0": 0.5, "nowhere": 0.5}).count() >= 0
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), {"src0": 1.0}).count() == 0
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), jobs.read_vocabulary()).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(table(spark, ODD), {"src0": 1.5})


def test_pieces_without_an_id_are_packed_by_several_tasks(spark):
    found = spark.range(0, 4000, 1, 4).selectExpr("cast(null as bigint) as doc_id", "0 as piece", "cast(id % 60 + 1 as bigint) as length")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = packing.place_pieces(found, 64).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(placed) == 4000
    assert len({r.sequence_id >> 40 for r in placed}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
