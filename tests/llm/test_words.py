import random

import pyarrow as pa
import xxhash

from shelfsight.llm.simhash import RULE, fingerprints, plan_search, xxh64
from shelfsight.llm.words import BLANKS, LOWER, pieces, split_words, window_hashes, word_rule

from .documents import ODD, babble

TEXTS = [*ODD, *(babble(i, 5 * i) for i in range(30)), "x" * 100_000, "ab  c"]


def test_words_match_splitting_each_text():
    for column in (pa.array(TEXTS), pa.array(["zz", *TEXTS]).slice(1), pa.array(TEXTS, pa.large_string())):
        words = split_words(column, word_rule(BLANKS, lower=False))
        got = [[words.data[s:e].tobytes() for s, e in zip(words.start[a:b], words.end[a:b])]
               for a, b in zip(words.first, words.first[1:])]
        assert got == [(t or "").encode().split() for t in TEXTS]


def test_hashes_depend_on_the_compared_word_alone():
    words = split_words(pa.array(["Ab cd", "ab", "cd AB ab ba"]), word_rule(BLANKS, lower=True)).hash.tolist()
    assert words[0] == words[2] == words[4] == words[5] and len(set(words)) == 3
    runs = window_hashes(split_words(pa.array(["a b c d e x a b c d e"]), RULE).hash, 5).tolist()
    assert runs[0] == runs[6] and len(set(runs)) == 6


def test_pieces_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": TEXTS, "n": list(range(len(TEXTS)))})
    cut = list(pieces(batch, "text", 500))
    assert len(cut) > 3 and [x for p in cut for x in p.column("n").to_pylist()] == list(range(len(TEXTS)))


def test_xxh64_matches_the_library():
    rng = random.Random(7)
    raw = bytes(rng.randrange(256) for _ in range(500))
    spans = [(s, s + n) for n in range(70) for s in (0, 3, 500 - n)]
    start, end = (pa.array(x).to_numpy() for x in zip(*spans))
    import numpy as np
    assert xxh64(np.frombuffer(raw, np.uint8), start, end).tolist() == [xxhash.xxh64_intdigest(raw[s:e], 42) for s, e in spans]


def simhash(text):
    words = (text or "").encode().translate(LOWER).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_simhash():
    assert fingerprints(pa.array(TEXTS)).tolist() == [simhash(t) for t in TEXTS]


def test_search_plan_meets_the_pigeonhole_condition():
    import numpy as np
    sample = np.random.default_rng(1).integers(0, 1 << 63, 2000).astype(np.uint64)
    for total in (10, 10**5, 10**7, 10**10):
        for distance in (1, 2, 3, 4):
            plan = plan_search(sample, total, distance)
            used = [mask for mask, _ in plan]
            assert sum(bin(m).count("1") for m in used) == bin(sum(used)).count("1")
            # However the differing bits fall, some partition has no more than its threshold.
            assert sum(t + 1 for _, t in plan) > distance
