"""Trained models: held-out accuracy, and exact laws that their numbers obey."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from biocatalog.llm import backoff_scoring, language_id, quality_classifier, quality_rules
from tests.llm.rows import ODD, SCHEMA, WORDS, sentence, table


def graded(spark):
    """Good prose and poor word salads with signs; ids divisible by 3 are poor."""
    rng = random.Random(5)
    texts = [sentence(i, 60) if i % 3 else " ".join(rng.choice(["buy", "now", "$$$", "||", "data", "free", "**"]) for _ in range(60)) for i in range(600)]
    docs = table(spark, texts)
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))


def test_quality_classifier_tells_held_out_texts_apart(spark):
    docs, labels = graded(spark)
    model = quality_classifier.fit(docs, labels.filter("doc_id < 400"))
    got = quality_classifier.score(docs.filter("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got]) > 0.98
    assert got[0].__fields__ == [*docs.columns, "score"]


def test_quality_classifier_with_odd_texts_and_few_labels(spark):
    docs = table(spark, ODD)
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, none)).collect()} == {0.5}
    one = none.withColumn("quality", F.lit(1))
    assert all(r.score > 0.99 for r in quality_classifier.score(docs, quality_classifier.fit(docs, one)).collect())


def repeat_words(words: list[str]) -> int:
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(covered)


def split(text: str) -> list[str]:
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w]


def test_rule_counts_match_brute_force(spark):
    loops = ["a b c d e f g h " * n + "x" for n in range(6)] + [sentence(1, 30) + "\n" + sentence(1, 30), "q " * 50]
    texts = ODD + loops + [sentence(i, 40) for i in range(20)]
    got = {r.doc_id: r for r in quality_rules.text_statistics(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, seen, repeated = split(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(split(line)) and line in seen
            seen.add(line)
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, repeat_words(words))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected, i


def test_rules_are_learnt_and_keep_good_texts(spark):
    docs, labels = graded(spark)
    got = quality_rules.judge(docs, labels.filter("doc_id < 400")).filter("doc_id >= 400").collect()
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in got]) > 0.95
    unlearnt = quality_rules.judge(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlearnt)
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    spoken = {"aa": "tha ther whin ould ing", "bb": "que leau éta ouil dans", "cc": "sch ung ßen über ein"}
    rows = [(i, " ".join(rng.choices(spoken[lang].split(), k=12)), lang) for i, lang in enumerate(rng.choices(list(spoken), k=300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.learn(docs.filter("doc_id < 200"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.98
    odd = {r.doc_id: r for r in language_id.identify(table(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4 and odd[3].lang_pred != "und"
    assert language_id.identify(docs, language_id.learn(docs.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_code_lengths_are_those_of_a_distribution():
    counts = np.zeros((language_id.SIZE,) * 3)
    rng = np.random.default_rng(1)
    np.add.at(counts, tuple(rng.integers(0, 20, (3, 500))), 1)
    bits = language_id.code_lengths(counts)
    assert np.allclose(np.exp2(-bits.astype(float)).sum(axis=2), 1, atol=1e-3)


def lower_tokens(text: str | None) -> list[str | None]:
    return [*split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def grams_of(own: list[str | None]) -> Counter:
    """Tokens, pairs and triples of a text that starts after an end mark (None)."""
    marked = [None, *own]
    return Counter(tuple(marked[i : i + width]) for width in (1, 2, 3) for i in range(width == 1, len(marked) - width + 1))


def chance(counts: Counter, total: int, distinct: int, history: tuple, token: str | None) -> float:
    """Probability of a token after a history of at most two, by the definition."""
    if not history:
        return (counts[(token,)] + 1) / (total + distinct + 1)
    prior = backoff_scoring.PAIR_PRIOR if len(history) == 1 else backoff_scoring.TRIPLE_PRIOR
    return (counts[(*history, token)] + prior * chance(counts, total, distinct, history[1:], token)) / (counts[history] + prior)


def test_token_scores_match_brute_force(spark):
    texts = ODD + [sentence(i, 30) for i in range(40)]
    tokens = [lower_tokens(t) for t in texts]
    each = [grams_of(own) for own in tokens]
    counts = sum((c for i, c in enumerate(each) if i % 4 != 1), Counter())
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)
    got = {r.doc_id: r for r in backoff_scoring.score(table(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[(t,)] + 1) / (total + distinct + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[(t,)] > 0 for t in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        marked = [None, *own]
        full = sum(math.log10(chance(counts, total, distinct, tuple(marked[max(0, k - 2) : k]), marked[k])) for k in range(1, len(marked)))
        assert math.isclose(got[i].score, full, rel_tol=1e-9)


def test_scores_are_a_distribution_after_every_history(spark):
    learnt = [sentence(i, 30) for i in range(60)]
    histories = ["", WORDS[0], f"{WORDS[1]} {WORDS[2]}", f"{WORDS[3]} {WORDS[3]}", "unseen words"]
    counts = sum((grams_of(lower_tokens(t)) for t in learnt), Counter())
    asked = [f"{h} {w}" for h in histories for w in WORDS] + histories
    got = {r.doc_id: r.score for r in backoff_scoring.score(table(spark, learnt + asked), F.col("doc_id") < len(learnt)).collect()}
    total, distinct = 60 * 31, len(WORDS) + 1

    def ended(text: str) -> float:
        return chance(counts, total, distinct, tuple([None, *text.split()][-2:]), None)

    for i, history in enumerate(histories):
        start = 10 ** got[len(learnt) + len(histories) * len(WORDS) + i] / ended(history)
        following = [10 ** got[len(learnt) + i * len(WORDS) + k] / ended(f"{history} {w}") / start for k, w in enumerate(WORDS)]
        assert 0.98 < sum(following) + ended(history) < 1 + 1e-9  # the rest is for unseen tokens


def test_rare_pairs_count_however_large_the_corpus(spark):
    common = [sentence(i, 50_000) for i in range(64)]
    texts = [*common, "rare pair", "rare pair", "rare pair", "pair rare"]
    got = {r.doc_id: r for r in backoff_scoring.score(table(spark, texts), F.col("doc_id") < 66).collect()}
    assert got[66].train_tokens > 3_000_000 and got[66].base_score == got[67].base_score
    assert got[66].score > got[67].score + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert backoff_scoring.score(docs, F.lit(True)).count() == 0
    assert backoff_scoring.score(table(spark, ODD), F.lit(False)).count() == len(ODD)
