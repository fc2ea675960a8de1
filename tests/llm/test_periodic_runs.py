"""Periodic runs against a comparison of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopflow.llm import periodic_runs


def all_runs(words, least_length, least_periods):
    """Start, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words)):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = None
        for i, equal in enumerate([*same, False]):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + period
                if length >= max(least_length, least_periods * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(draw, n):
    words = [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(n)]
    begin, period = draw.randrange(n), draw.randint(1, 9)
    return [w if i < begin else words[min(n - 1, begin + (i - begin) % period)] for i, w in enumerate(words)]


@pytest.mark.parametrize(("least_length", "least_periods"), [(2, 2), (6, 3), (24, 3)])
def test_runs_match_all_periods(least_length, least_periods):
    draw = random.Random(least_length)
    for _ in range(400):
        words = looping_words(draw, draw.randint(1, 60))
        symbols = np.array([ord(w) for w in words], dtype=np.int64)
        found = periodic_runs.find_runs(symbols, least_length, least_periods)
        assert sorted(map(tuple, found.tolist())) == all_runs(words, least_length, least_periods)


def test_partners_are_looked_up_in_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LOOKED_UP", 7)
    words = list("abcabcabcabdabdabdabdxxxxxxxxxyxyxyxyxy")
    found = periodic_runs.find_runs(np.array([ord(w) for w in words]), 6, 3)
    assert sorted(map(tuple, found.tolist())) == all_runs(words, 6, 3)


def test_texts_keep_the_first_period_of_each_run(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SORTED_WORDS", 150)
    draw = random.Random(3)
    texts = [" \t".join(looping_words(draw, draw.randint(1, 80))) for _ in range(40)]
    texts += [None, "", " \n", "one", "é b " * 30, "x " * 50_000, texts[0], "a b c"]
    rows = [(i if i else None, text, "clash", 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = {row.doc_id or 0: row for row in periodic_runs.collapse_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = [(0, 50_000, 1)] if len(words) == 50_000 else all_runs(words, 24, 3)
        assert [tuple(run) for run in found[i].runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert found[i].collapsed == b" ".join(w for at, w in enumerate(words) if at not in dropped).decode()


def test_no_documents(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
