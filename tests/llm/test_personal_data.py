"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from shelfsight.llm import personal_data
from shelfsight.sources.tables import read_table

from .documents import ODD, babble, frame

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(n) <= 255 for n in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def checked_spans(text):
    found = [(m.start(), rank, kind, m.end()) for rank, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text or "") if passes(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def spans(rows, column):
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in rows[column]]


def test_checked_spans_match_plain_regular_expressions(spark):
    rng = random.Random(4)
    bits = ["a", "é", "\U0001f600", "@", "b.c", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "007", "4111 1111 1111 1111", "4111111111111112",
            "+1 (555) 010-9999", "1.2.3.4", "x@y.zz", "_", "%", "\n"]
    texts = [*ODD, *("".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(1500)),
             "a@b.c_d@e.f 1.2.3.4.5.6.7.8 +(1)234567890123 0000000001.2.3.4", "1" * 20_000, "a" * 20_000, "(" * 20_000, ("x@y.zz " * 2_000)]
    rows = personal_data.find_personal_data(frame(spark, texts, extra=["row", "spans", "kind", "match"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert spans(r, "checked") == checked_spans(texts[r["doc_id"]]), texts[r["doc_id"]][:200]
        assert set(spans(r, "checked")) <= set(spans(r, "spans"))


def test_trees_add_spans_that_look_like_checked_ones(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = []
    for i in range(600):
        said = {0: f"call +1 {number()} now", 1: f"mail user{i}@mail.example.com now", 2: f"on 2024-{i % 12 + 1:02}-{i % 28 + 1:02} again"}[i % 3]
        texts.append(f"{babble(i, 20)} {said} {babble(i + 1, 20)}")
    texts += ["please call 1 (234) 555-6789 now", "please mail user7 (at) mail.example (dot) com now", "on 2024-05-06 again"]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert all(spans(got[i], "checked") == checked_spans(t) for i, t in enumerate(texts))
    assert [spans(got[i], "spans") for i in (600, 601, 602)] == [["phone:12:28"], ["email:12:45"], []]
    assert all(not got[i]["spans"] for i in range(2, 600, 3))


def test_rows_with_equal_or_no_ids_and_empty_tables(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (1, "x"), (None, "a@b.cd"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(str(r["doc_id"]), len(r["spans"])) for r in personal_data.find_personal_data(docs).collect()]
    assert sorted(got) == [("1", 0), ("1", 1), ("1", 1), ("None", 0), ("None", 1)]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_report_counts_and_digests(spark, tables, request):
    folder = request.getfixturevalue(tables)
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    for r in personal_data.personal_data_in_documents(spark, folder).collect():
        expected = checked_spans(texts[r["doc_id"]])
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in expected) for kind in PATTERNS]
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(r["spans"].split(","))


def test_every_span_counts_for_thresholds(spark):
    # Made-up spans: of those that look alike 24 in 25 pass, and the others all fail.
    names = [f"f_{name}" for name in personal_data._features()]
    spans = spark.range(60_000).selectExpr("id as row", "id as start", "if(id % 10 = 0, 'phone', 'ip') as kind", "id % 10 > 0 and id % 25 > 0 as passes",
                                           *[f"if(id % 10 = 0, 1D, 0D) as {name}" for name in names])
    assert set(personal_data.fit(spans).thresholds) == {"ip"}
