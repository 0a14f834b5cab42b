import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsight.llm.periodic_runs import collapse_runs, describe_runs, find_runs
from shelfsight.llm.recompression import common_extensions, compress

from .documents import ODD, babble, frame


def runs_by_sliding(words):
    """Every run, by comparing all words with those each period ahead."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


phrases = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 12)), max_size=6)


@settings(max_examples=150, deadline=None)
@given(st.lists(phrases, max_size=4))
def test_runs_match_sliding_comparison(texts):
    texts = [[w for phrase, times in text for w in phrase * times] for text in texts]
    got = find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts], np.int64)).tolist()
    starts = np.cumsum([0, *map(len, texts)]).tolist()
    assert got == [[s + at, n, p] for at, t in zip(starts, texts) for s, n, p in runs_by_sliding(t)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.data())
def test_extensions_match_word_by_word_comparison(middle, data):
    symbols = np.array([7, *middle, *middle, 8])
    levels, places = compress(symbols), np.arange(len(symbols))
    one, other = (a.ravel() for a in np.meshgrid(places, places))
    one, other = one[one != other], other[one != other]

    def agree(seq, i, j):
        n = 0
        while max(i, j) + n < len(seq) and seq[i + n] == seq[j + n]:
            n += 1
        return n
    assert common_extensions(levels, one, other).tolist() == [agree(symbols, i, j) for i, j in zip(one, other)]
    back = [level.mirrored() for level in levels]
    assert common_extensions(back, one, other).tolist() == [agree(symbols[::-1], i, j) for i, j in zip(one, other)]


def repetitive(seed):
    rng, out = random.Random(seed), []
    for i in range(rng.randrange(1, 5)):
        out += babble(seed * 9 + i, rng.randrange(1, 30), 30).split() + babble(seed, rng.randrange(1, 9), 30).split() * rng.randrange(1, 9)
    return rng.choice([" ", "\n", "\t \x0b"]).join(out)


def test_documents_lose_their_repeats(spark):
    texts = [*ODD, "x " * 50_000, *map(repetitive, range(150)), repetitive(3), "A a " * 9, "a\x1ca\x85" * 9]
    docs = frame(spark, texts, extra=["runs", "start", "words"])
    got = {r["doc_id"]: r for r in describe_runs(docs).collect()}
    plain = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(plain) == len(texts)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_sliding(words) if len(words) < 40_000 else [(0, len(words), 1)]
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (plain[i]["text"], [tuple(r) for r in plain[i]["runs"]]) == (kept, runs)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(got[i])[1:] == (len(runs), start, length, period, runs and 1000 * length // period or None,
                                     sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(kept))
    assert describe_runs(docs.limit(0)).count() == 0


def test_rows_with_equal_or_no_ids_are_described_each(spark):
    rows = [(1, "a " * 9), (1, "a " * 9), (1, "b"), (None, "c " * 9), (None, None)]
    got = describe_runs(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_runs").collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 0)", "(1, 1)", "(1, 1)", "(None, 0)", "(None, 1)"]
