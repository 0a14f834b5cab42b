import random

import numpy as np
import pytest

from shelfsight.llm import exact_topk, mixing, sharding, toxicity, warc
from shelfsight.llm.deobfuscation import character_model, restore

from .documents import ODD, SCHEMA, babble, frame


# ---- shards

def test_differencing_is_tighter_than_greedy_dealing():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 10_000) for _ in range(800)]
    ways = sharding.difference(sizes, 16)
    sums = np.bincount(ways, sizes, 16)
    assert len(ways) == 800 and sums.max() - sums.min() < 20
    assert sharding.difference([], 4) == [] and sharding.difference([7], 4) == [0]


@pytest.mark.parametrize("limits", [{}, {"chunk": 60, "top": 300}])
def test_shards_keep_equal_texts_together_and_balance_bytes(spark, limits, monkeypatch):
    texts = [*ODD, *(babble(i, 5 + i % 90) for i in range(1500)), *(babble(1, 6) for _ in range(50))]
    whole = sharding.assign_groups
    monkeypatch.setattr(sharding, "assign_groups", lambda groups, shards: whole(groups, shards, **limits))
    rows = sharding.shard_documents(frame(spark, texts, extra=["shard", "size", "id"])).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    of = {r["doc_id"]: r for r in rows}
    homes = {}
    for i, t in enumerate(texts):
        assert of[i]["size"] == len((t or "").encode()) + 1
        assert homes.setdefault(t or "", of[i]["shard"]) == of[i]["shard"]
    sums = np.bincount([r["shard"] for r in rows], [r["size"] for r in rows], 16)
    assert len(sums) == 16 and sums.max() - sums.min() < 0.01 * sums.mean()
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(frame(spark, ["x"]).limit(0)).count() == 0


# ---- mixing

def test_targets_share_everything_within_the_limit():
    assert mixing.water_fill([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    targets = mixing.water_fill([1, 1000, 10, 0], [3, 1, 3, 1])
    assert targets == [3, 978, 30, 0] and mixing.water_fill([], []) == []


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000, 5000):
        out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(out) == list(range(size))
    assert (out != np.arange(size)).mean() > 0.9


def test_shard_draws_complete_the_totals():
    counts = mixing.draw_counts(np.array([1000, 0, 10, 500]), 7)
    assert counts.sum(axis=0).tolist() == [1000, 0, 10, 500] and counts.sum(axis=1).max() - counts.sum(axis=1).min() <= 7


def test_mix_meets_targets_and_repeats(spark):
    texts = [*ODD, *(babble(i, i * 7 % 500) for i in range(200))]
    sources = [None if i % 11 == 0 else "big" if i % 3 == 0 else f"s{i % 5}" for i in range(len(texts))]
    docs = frame(spark, texts, sources, extra=["slot", "block", "start"])
    mixed = mixing.mix_sources(docs)
    plan = {r["source_no"]: r for r in mixed.sources.collect()}
    assert [r["source"] for _, r in sorted(plan.items())] == ["big", "s0", "s1", "s2", "s3", "s4", None]
    size = {r["doc_id"]: r for r in mixed.rows.collect()}
    assert {i: r["size"] for i, r in size.items()} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    taken, by_source = {}, {}
    pieces = mixed.taken.collect()
    for r in pieces:
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["n_words"]
        by_source[r["source_no"]] = by_source.get(r["source_no"], 0) + r["n_words"]
    assert all(n <= 3 * size[i]["size"] for i, n in taken.items())
    for no, row in plan.items():
        assert abs(by_source.get(no, 0) - row["target"]) <= mixing.BLOCK_WORDS
    assert sorted(pieces) == sorted(mixing.mix_sources(docs.repartition(7)).taken.collect())


def test_mixed_documents_hold_the_words_taken(spark):
    texts = [*ODD, *(babble(i, 20 + i) for i in range(120))]
    docs = frame(spark, texts)
    taken = {r["doc_id"]: r["n"] for r in mixing.mix_sources(docs).taken.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect()}
    out = mixing.mixed_documents(docs)
    assert out.schema["text"] == docs.schema["text"] and out.columns == docs.columns
    rows = {r["doc_id"]: r for r in out.collect()}
    assert {i: len(r["text"].encode().split()) for i, r in rows.items()} == taken
    assert all(r["n_chars"] == len(r["text"]) and set(r["text"].split()) <= set(texts[i].split()) for i, r in rows.items())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_with_equal_or_no_ids_are_mixed_each_for_itself(spark):
    # Made up: ids delivered twice, with the same or another text, and rows without an id.
    texts = [babble(i, 20 + 5 * i) for i in range(40)]
    rows = [(None if i % 4 == 0 else i // 3, f"{t} mark{i}") for i, t in enumerate(texts)]
    rows += [(7, "one delivery " * 40), (7, "one delivery " * 40), (7, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    out = mixing.mixed_documents(docs).collect()
    # A single source is taken once, whole.
    assert sorted((r["doc_id"] or -1, r["text"].split()) for r in out) == sorted((i or -1, t.split()) for i, t in rows if t)
    again = mixing.mix_sources(docs.repartition(5)).taken.collect()
    assert sorted(map(str, again)) == sorted(map(str, mixing.mix_sources(docs).taken.collect()))


# ---- exact search

@pytest.mark.parametrize("tile", [4096, 16])
def test_search_matches_sorting_all_scores(spark, tile, monkeypatch):
    monkeypatch.setattr(exact_topk, "TILE", tile)
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(0, 0.2, (180, 8)).astype("float32")]
    vectors[50:90] = [vectors[0]] * 40
    vectors[3], vectors[4], vectors[5], vectors[6], vectors[7] = None, [], [0.5], [float("nan")] * 8, [None, 0.1]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, weights int")
    usable = exact_topk.integer_weights(df)
    got = {}
    for r in exact_topk.top_candidates(usable.where("vec_id % 10 = 0"), usable).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ints = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, v in enumerate(vectors) if v is not None and i not in (6, 7)}
    assert set(got) == {i for i in ints if i % 10 == 0}
    for q, best in got.items():
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        assert best == {n + 1: (i, -s) for n, (s, i) in enumerate(scores)}
    assert exact_topk.top_candidates(usable.limit(0), usable.limit(0)).count() == 0


# ---- toxicity; the insults are invented words

def toxic_corpus():
    texts, labels = [*ODD], [0] * len(ODD)
    for i in range(600):
        bad = i % 5 == 0
        words = babble(i, 30 + i % 50).split()
        if bad:
            for k in range(3):
                words.insert(7 * k, ["grumblefink", "snorfwad", "zappelix" + "abcd"[i % 4]][(i + k) % 3])
        texts.append(" ".join(words))
        labels.append(int(bad))
    return texts, labels


def test_toxicity_is_learned_and_disguises_are_seen_through(spark):
    texts, labels = toxic_corpus()
    disguised = ["bako gr0mblef1nk"[:5] + "grumblef1nk ritu", "bako g r u m b l e f i n k ritu", "bako sn0rfwad", "la grumbleeeeefink da", "bako ritu lami 4711 b4"]
    docs = frame(spark, [*texts, *disguised], extra=["score", "toxic"])
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 3] + [(10**6, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    classifier = toxicity.fit(docs, known)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, classifier).collect()}
    held = [(scores[i] >= 0.7, y) for i, y in enumerate(labels) if i % 3 == 0]
    assert all(guess == bool(y) for guess, y in held) and all(0 <= s <= 1 for s in scores.values())
    assert [scores[len(texts) + i] >= 0.7 for i in range(5)] == [True] * 4 + [False]
    kept = toxicity.drop_toxic(docs, classifier)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7}


def test_viterbi_restores_disguised_words(spark):
    texts, _ = toxic_corpus()
    model = character_model(frame(spark, texts))
    assert restore("gRumbl3f1nk", model) == "grumblefink"
    assert restore("g r u m b l e f i n k", model) == "grumblefink"
    assert restore("grummmmmblefink", model) in ("grumblefink", "grummblefink")


def test_rate_of_use_allows_for_documents_without_any():
    uses = np.random.default_rng(5).poisson(0.3, 100_000)
    having = uses[uses > 0]
    use = toxicity.Use(len(having), int(having.sum()), 200 * len(having))
    assert abs(use.rate() * 200 - 0.3) < 0.02
    assert toxicity.Use(7, 7, 700).rate() < 0.001


def test_toxicity_without_usable_labels(spark):
    docs = frame(spark, ODD)
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] < 0.01 for r in toxicity.score_documents(docs, none).collect()} == {True}
    assert toxicity.score_documents(docs.limit(0), none).count() == 0


# ---- archives; addresses and pages are invented

def arc(version, records):
    fields = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ") + "Archive-length"
    block = f"{version} 0 Somebody\n{fields}\n"
    out = f"filedesc://old.arc 0.0.0.0 19980102030405 text/plain {len(block)}\n{block}".encode()
    for url, date, mime, body in records:
        more = "" if version == 1 else "200 - - 0 old.arc "
        out += f"\n{url} 192.0.2.7 {date} {mime} {more}{len(body)}\n".encode() + body
    return out


def test_archives_survive_conversion(spark, scratch):
    import gzip
    import os
    page = lambda body: b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n" + body
    long = b"WARC/1.0 \xff\x00\r\n\r\n" * 20
    first = [("http://a/1 with space", "19970101000000", "text/html", page(long)), ("http://a/2", "1997", "text/html", page(b"")), ("dns:a", "19970101", "text/dns", b"a\nb")]
    second = [("http://b/1", "19990101000000", "text/html", page(long)), ("http://b/2", "bad", "text/html", page(b"short")), ("http://b/3", "19990101000000", "text/html", page(b"short"))]
    os.mkdir(f"{scratch}/arc")
    for name, content in (("a.arc", arc(1, first)), ("b.arc.gz", gzip.compress(arc(2, second)[:60]) + gzip.compress(arc(2, second)[60:])), ("empty.arc", b""), ("cut.arc", arc(1, first)[:-2])):
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(content)
    # Made up: archives with damaged openings, which leave the others as they are.
    for name, content in (("odd-opening.arc", b"not an archive\nat all"), ("short.arc", arc(1, first)[:70]), ("broken.arc.gz", gzip.compress(b"x" * 99)[:12] + b"??")):
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(content)
    warc.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    damaged = [r for r in warc.read_warc(spark, f"{scratch}/warc").collect() if r["type"] != "warcinfo" and not r["url"]]
    assert damaged and all(r["truncated"] for r in damaged) and b"not an archive\nat all" in {bytes(r["payload"]) for r in damaged}
    rows = [r for r in warc.read_warc(spark, f"{scratch}/warc").collect() if r["type"] != "warcinfo" and r["url"]]
    assert len(rows) == 9 and len({r["record_id"] for r in rows}) == 9
    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], []).append(r)
    stored, again = sorted(by_url["http://a/1 with space"], key=lambda r: r["type"])
    assert (stored["type"], bytes(stored["payload"]), stored["date"]) == ("response", long, "1997-01-01T00:00:00Z")
    assert [r["refers_to"] for r in (again, *by_url["http://b/1"])] == [stored["record_id"]] * 2 and again["type"] == "revisit"
    assert {r["type"] for u in ("http://b/2", "http://b/3", "http://a/2") for r in by_url[u]} == {"response"}
    assert by_url["http://b/2"][0]["date"] == "1998-01-02T03:04:05Z"
    assert sorted((bytes(r["payload"]), r["truncated"], r["type"]) for r in by_url["dns:a"]) == [(b"a", True, "resource"), (b"a\nb", False, "resource")]


def test_cut_and_damaged_warc_records_are_marked():
    record = warc.warc_record("resource", [("WARC-Record-ID", "<urn:a>"), ("WARC-Target-URI", "http://a/")], b"0123456789")
    unsized = record.replace(b"Content-Length: 10", b"Content-Length: ten")
    both = list(warc.parse_warc(unsized + b"\r\n\r\n" + record))
    assert [(bytes(r["payload"]), r["truncated"]) for r in both] == [(b"0123456789", True), (b"0123456789", False)]
    for cut in range(len(record)):
        rows = list(warc.parse_warc(record + b"\r\n\r\n" + record[:cut]))
        assert not rows[0]["truncated"] and all(r["truncated"] for r in rows[1:]) and len(rows) == 1 + (cut >= 5)
