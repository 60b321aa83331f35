"""Resampling towards a target collection, against a plain computation of the same scores."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from ledgerline.llm import resampling
from ledgerline.llm.resampling import BUCKETS, resample, score_bracket, word_buckets

DOCS = "doc_id long, text string, score string, position int"


def plain_buckets(text: str | None) -> list[int]:
    folded = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return [crc32(word.encode()) % BUCKETS for word in re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def plain_draw(docs, target, percent, fewest):
    features = [plain_buckets(text) for _, text in docs]
    s, t = Counter(sum(features, [])), Counter(sum(map(plain_buckets, target), []))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
            for b in s}
    rows = []
    for (key, _), buckets in zip(docs, features, strict=True):
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        draw = int(sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append((key, len(buckets), weight, score))
    fit = sorted((row for row in rows if row[1] >= fewest), key=lambda r: (-r[3], r[0] is None, r[0] or 0, -r[2], -r[1]))
    drawn = fit[:len(fit) * percent // 100]
    return sorted([(*row, place) for place, row in enumerate(drawn, 1)]
                  + [(*row, None) for row in (Counter(rows) - Counter(drawn)).elements()], key=str)


def test_draw_matches_plain_computation(spark):
    random = np.random.default_rng(3)
    words = ["Alpha", "beta", "gamma-7", "DELTA", "über", "ÜBER", "x", "#"]
    docs = [(k, " ".join(random.choice(words, int(random.integers(0, 30))))) for k in range(400)]
    docs += [(1, None), (2, ""), (7, docs[7][1]), (7, docs[7][1]), (8, "beta " * 9), (None, "beta x " * 9), (None, None)]
    target = ["beta gamma", "Beta x", None]
    table = spark.createDataFrame([(*doc, "own", 0) for doc in docs], DOCS)
    for percent in (0, 10, 37, 100):
        found = resample(table, spark.createDataFrame([(x,) for x in target], "text string"), percent, fewest_words=5)
        assert sorted(map(tuple, found.collect()), key=str) == plain_draw(docs, target, percent, 5)
    empty = table.limit(0)
    assert resample(empty, empty).count() == 0


def test_bracket_holds_the_cutoff_among_ties(spark):
    scores = sorted([5] * 600 + list(range(400)), reverse=True)
    scored = spark.createDataFrame([(x,) for x in scores], "score long").repartition(4)
    for wanted in (1, 300, 394, 395, 700, 1000):
        low, high, above = score_bracket(scored, wanted, 1000, slack=1e-6)
        assert low <= scores[wanted - 1] <= high
        assert above == sum(x > high for x in scores) < wanted


def test_long_text_is_read_in_pieces(monkeypatch):
    text = ("Überall alpha-beta " * 500 + "z" * 3000 + " end").encode()
    whole = np.concatenate(list(word_buckets(text)))
    monkeypatch.setattr(resampling, "PIECE_BYTES", 100)
    pieces = list(word_buckets(text))
    assert len(pieces) > 50 and (np.concatenate(pieces) == whole).all()
    assert whole.tolist() == plain_buckets(text.decode())
