"""Phrase mining against a direct count of every phrase, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

from tickframe.llm import collocations
from tickframe.llm.staging import shared_folder


def _brute(rows, least, longest, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i:i + n])] += 1
    found = {k: c for k, c in counts.items() if c >= least and len(k[1]) > 1}
    out = []
    for (lang, words), a in found.items():
        inside = any(other == lang and len(longer) > len(words) and 100 * f >= 80 * a
                     and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                     for (other, longer), f in found.items())
        if not inside:
            score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            out.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    ranked = []
    for lang in sorted({r[0] for r in out}):
        mine = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(mine[:best])]
    return ranked


def _rows(seed):
    pick = random.Random(seed)
    words = ["New", "york", "STATE", "of", "the", "É", "é", "a-b", "x y", "hot", "dog"]
    fixed = ["new york state of", "hot dog", "of the", "É é É é"]
    rows = []
    for _ in range(150):
        parts = [pick.choice(fixed) if pick.random() < 0.4 else pick.choice(words) for _ in range(pick.randint(0, 30))]
        text = "".join(p + pick.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\x0b", " ! "]) for p in parts)
        rows.append((text, pick.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), ("hot dog " * 50, "en")] + [("the the the", "de")] * 12


def test_phrases_equal_a_direct_count(spark):
    rows = _rows(1)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    for least, best in (5, 2000), (12, 7):
        found = [tuple(r) for r in collocations.collocations(docs, least=least, best=best).sort("lang", "rank").collect()]
        assert found == _brute(rows, least, 4, best) and len(found) > 10


def test_frequent_phrases_too_many_to_send_are_joined(spark, monkeypatch):
    rows = _rows(2)
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(collocations, "SENT", 0)
    found = [tuple(r) for r in collocations.collocations(docs, least=5).sort("lang", "rank").collect()]
    assert found == _brute(rows, 5, 4, 2000)


def test_large_counts_are_exact(spark):
    big = 9_000_000_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 1, big + 2), ("en", "a b", 2, big)],
                                   "lang string, phrase string, size int, f long")
    assert collocations.scored(counts).first().score == 2_000_000 * big // (2 * big + 3)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a b. " * 40, "en", 1, "x")], "text string, lang string, piece int, phrase string")
    assert [r.phrase for r in collocations.collocations(docs).collect()] == ["a b"]
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BLOCK", 40)
    rows = _rows(3)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = [tuple(r) for r in collocations.collocations(docs, least=5).sort("lang", "rank").collect()]
    assert found == _brute(rows, 5, 4, 2000)


def _written(spark):
    folder = Path(shared_folder(spark).removeprefix("file:"))
    return sum(p.stat().st_size for p in folder.rglob("*.parquet"))


def test_only_counts_are_written_not_occurrences(spark):
    pick, before = random.Random(4), _written(spark)
    texts = [(" ".join(pick.choices("abcdef", k=5000)), "en") for _ in range(100)]
    assert collocations.collocations(spark.createDataFrame(texts, "text string, lang string")).count()
    assert _written(spark) - before < 250_000
