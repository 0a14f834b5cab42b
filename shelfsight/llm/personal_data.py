"""Finds personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Generators propose spans of each kind, generously and overlapping.  A span that passes its kind's checks (part
sizes, the Luhn checksum, the number of digits) is always reported.  Others are reported if
gradient-boosted trees find that their format and the words before them look like those of checked spans: trees
that never see what is checked learn to tell spans that pass from spans that fail.  For each kind
the lowest score is used above which at least ``PRECISION`` of held-out spans pass.  If no score reaches
that, only checked spans are reported.

The trees learn from every span but a fifth, and thresholds from all of that fifth.  Spans that look the same count as one
example with their number, so that learning depends on how many kinds of spans there are.  Everything runs as Spark SQL and Spark ML expressions, without Python on executors.

Positions are characters (code points) of the whole text, ends exclusive.  Null and empty texts hold nothing.
Repeated rows and rows without an id are each reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
#: Fewest held-out passing spans that a threshold is based on.
LEAST_SUPPORT = 20
TREES, DEPTH = 20, 4
#: Fewest spans in a leaf, so that the trees don't single out spans that only fail the checks.
LEAST_IN_LEAF = 20
CONTEXT = 24

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Generator:
    """Proposes ``pattern``'s matches with ``digits`` or more digits, in texts that ``hint`` occurs in.

    Patterns start at \\G, where the match before ended, or at the edge of a stretch, so that long stretches are read once.
    """

    kind: str
    pattern: str
    hint: str
    digits: int = 0
    checked: bool = True


GENERATORS = (
    Generator("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Generator("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++",
              r"[\[(](?i:at)[\])]", checked=False),
    Generator("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    Generator("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", digits=12),
    Generator("phone", r"\+?(?:\([0-9]|[0-9])[ ().0-9-]+[0-9]", "[0-9]", digits=7),
)

_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,match:string,before:string,passes:boolean>"
_SPANS = f"array<{_SPAN}>"

#: Words, in several languages, that announce each kind.
CUES = {"email": "mail|contact|kontakt|correo|courriel", "ip": r"\bip\b|server|host|address|adresse",
        "card": "card|karte|carte|tarjeta|visa|master", "phone": r"phone|\btel|call|fax|mobil|handy|llam"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: from the right, every second digit counts double, less 9 beyond 9."""
    back = F.reverse(digits)
    counted = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 1, F.substring(back, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(2 * d - 9 * (d > 4)) for d in range(10)]), F.substring(back, i, F.lit(1)).cast("int") + 1)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    return {"email": F.lit(True),
            "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.when(n.between(14, 19), _luhn(_digits(match))).otherwise(False),
            "phone": match.rlike(r"^\+[0-9]") & n.between(10, 15)}[kind]


def _proposed(text: Column, g: Generator) -> Column:
    """The generator's spans.  The text between matches gives their places and what stands before them."""
    pieces = F.zip_with(F.split(text, g.pattern, -1), F.regexp_extract_all(text, F.lit(g.pattern), F.lit(0)), lambda gap, match: F.struct(
        F.length(gap).cast("long").alias("skipped"), match.alias("match"), F.substring(gap, -CONTEXT, CONTEXT).alias("before")))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + piece["skipped"]
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(g.kind)).alias("rank"), end.alias("end"), F.lit(g.kind).alias("kind"), piece["match"].alias("match"),
                        piece["before"].alias("before"), (_passes(g.kind, piece["match"]) if g.checked else F.lit(False)).alias("passes")).cast(_SPAN)
        fits = piece["match"].isNotNull() & (F.length(_digits(piece["match"])) >= g.digits)
        return F.struct(end.alias("at"), F.when(fits, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(g.hint), F.aggregate(pieces, start, add, lambda found: found["spans"])).otherwise(none)


def propose(docs: DataFrame) -> DataFrame:
    """Stores, for each row, a number, its doc_id and all proposed spans."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                   F.concat(*[_proposed(F.col("text"), g) for g in GENERATORS]).alias("spans")), "proposed")


def _features() -> dict[str, Column]:
    # What the checks look at, a plain @ and a leading +, is made alike.
    match = F.regexp_replace(F.regexp_replace(F.ltrim("match", F.lit("+")), r" ?[\[(](?i:at)[\])] ?", "@"), r" ?[\[(](?i:dot)[\])] ?", ".")
    before = F.lower("before")
    count = lambda pattern: F.length(F.regexp_replace(match, f"[^{pattern}]", ""))
    return {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "length": F.length(match), "digits": count("0-9"), "letters": count("A-Za-z"), "blanks": count(" "), "dashes": count(r"\-"),
        "dots": count("."), "brackets": count("()"), "longest": F.array_max(F.transform(F.split(match, "[^0-9]"), F.length)),
        "different": F.size(F.array_distinct(F.split(_digits(match), ""))), "first": F.coalesce(F.expr("try_cast(left(regexp_replace(match, '[^0-9]', ''), 1) as int)"), F.lit(-1)),
        "after_blank": before.rlike(r"(^|\s)$"), "after_letter": before.rlike(r"\p{L}$"),
        **{f"cue_{kind}": before.rlike(cue) for kind, cue in CUES.items()},
    }


def described(proposed: DataFrame) -> DataFrame:
    """One row for each proposed span, with its format and context as numbers."""
    spans = proposed.select("row", F.inline("spans"))
    return spans.withColumns({f"f_{name}": value.cast("double") for name, value in _features().items()})


@dataclass(frozen=True)
class Redactor:
    """Boosted trees, and each kind's lowest score to report; kinds without one are left out."""

    trees: PipelineModel
    thresholds: dict[str, float]

    def scored(self, spans: DataFrame) -> DataFrame:
        return self.trees.transform(spans).withColumn("score", vector_to_array("probability")[1])


def fit(spans: DataFrame, label: str = "passes") -> Redactor | None:
    """Learns from described spans whether ``label`` holds; None without both kinds of examples."""
    names = [f"f_{name}" for name in _features()]
    held_out = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(5)) == 0
    examples = materialize(spans.where(F.col(label).isNotNull()).groupBy("kind", F.col(label).cast("double").alias("label"), *names, held_out.alias("held_out")).agg(
        F.count("*").cast("double").alias("spans")), "examples")
    learned = examples.where(~F.col("held_out"))
    counts = {r["label"]: r["n"] for r in learned.groupBy("label").agg(F.sum("spans").alias("n")).collect()}
    if len(counts) < 2:
        return None
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="spans", minWeightFractionPerNode=min(0.49, LEAST_IN_LEAF / sum(counts.values())),
                          seed=42).fit(assembler.transform(learned))
    redactor = Redactor(PipelineModel([assembler, trees]), {})
    steps = redactor.scored(examples.where("held_out")).groupBy("kind", F.floor(F.col("score") * 100).alias("percent")).agg(
        F.sum(F.col("label") * F.col("spans")).alias("passing"), F.sum("spans").alias("all")).orderBy("kind", F.desc("percent")).collect()
    for kind in KINDS:
        passing = total = 0
        for step in (s for s in steps if s["kind"] == kind):
            passing, total = passing + step["passing"], total + step["all"]
            if passing >= max(LEAST_SUPPORT, PRECISION * total):
                redactor.thresholds[kind] = step["percent"] / 100
    return redactor


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``checked`` spans and all ``spans``, each an array of (start, rank, end, kind) in that order."""
    proposed = propose(docs)
    spans = described(proposed)
    redactor = fit(spans)
    short = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    checked = F.array_sort(F.transform(F.filter("spans", lambda s: s["passes"]), short))
    rows = proposed.select("row", "doc_id", checked.alias("checked"))
    if redactor is None or not redactor.thresholds:
        return rows.select("doc_id", "checked", F.col("checked").alias("spans"))
    least = F.create_map(*[F.lit(x) for pair in redactor.thresholds.items() for x in pair])
    more = redactor.scored(spans.where(~F.col("passes") & F.col("kind").isin(*redactor.thresholds))).where(F.col("score") >= least[F.col("kind")])
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end", "kind")).alias("more"))
    every = F.when(F.col("more").isNull(), F.col("checked")).otherwise(F.array_sort(F.concat("checked", "more")))
    return rows.join(more, "row", "left").select("doc_id", "checked", every.alias("spans"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of the checked spans of every document, and all its spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(checked, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("checked"), 256).alias("base_sha256"), _written("spans").alias("spans"))
