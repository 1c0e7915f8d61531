"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dailyseries.llm import phrase_mining
from dailyseries.llm.batches import map_batches, scratch_folder


def expected(rows, least, top):
    counts, words, phrases = defaultdict(Counter), Counter(), []
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(own[i:i + k] for k in range(1, 6) for i in range(len(own) - k + 1))
    for lang, f in counts.items():
        kept = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and f[p[i:j]] <= a}
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        phrases += [(lang, rank, text.decode(), -a, left, right, words[lang], -score)
                    for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(phrases)


@pytest.mark.parametrize("sampled", [0.3, 1e-9])
def test_collocations_equal_a_plain_count(spark, monkeypatch, sampled):
    monkeypatch.setattr(phrase_mining, "SAMPLED", sampled)  # with an empty sample, passes alone find every phrase
    random.seed(5)
    words = ["new", "York", "city", "of", "the", "É", "été", "in", "a", "a", "b\tc", "d,", "e\n", "one two three four five six"]
    rows = [(random.choice(["en", "fr", None]), " ".join(random.choices(words, k=random.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("und", "a a a a a a"), ("de", "einmal")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(5)
    found = phrase_mining.collocations(frame, scratch_folder(spark, "test"), least=20, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20, 40)


def test_an_empty_table_has_no_phrases(spark):
    frame = spark.createDataFrame([], "lang string, text string")
    assert phrase_mining.collocations(frame, scratch_folder(spark, "test")).collect() == []


def test_only_frequent_phrases_are_stored_and_rare_parts_of_the_texts_are_searched(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "DESCRIBING", 1e-9)  # nothing is found before all texts are searched
    texts = spark.createDataFrame([(1, "red kite"), (1, "red kite flies"), (1, "blue")], "language long, text string")
    counts = phrase_mining.count_phrases(texts, 2, scratch_folder(spark, "test"))
    assert sorted((r.words, r.n) for r in counts.collect()) == [(0, 5 + 1), (1, 2), (1, 2), (2, 2)]
    assert [(r.text, r.a) for r in phrase_mining.describe_phrases(texts, counts, scratch_folder(spark, "test")).collect()] == [("red kite", 2)]


def test_a_phrase_is_written_out_a_few_times_however_many_tasks_meet_it(spark):
    texts = spark.createDataFrame([(1, "red kite")] * 4000, "language long, text string").repartition(64)
    wanted = (phrase_mining.count_phrases(texts, 2, scratch_folder(spark, "test")).where("words = 2")
              .select("phrase", F.col("n").alias("a")))
    shared = spark.sparkContext.broadcast((phrase_mining.Proposals.of(wanted), phrase_mining._magnitudes(wanted)))
    written = map_batches(texts, lambda batches: phrase_mining._describe(batches, shared, 8), phrase_mining.DESCRIBED).collect()
    assert {r.text for r in written} == {"red kite"} and len(written) < 32
