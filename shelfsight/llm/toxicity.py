"""Scores documents for toxicity after restoring disguised words.

Suspicious words are first decoded (see ``deobfuscation``).  The classifier then
looks at whole words and their first letters, since many languages build insults
from one stem.  From labelled documents it learns how much likelier toxic text is to
have each such feature, and to use it as often as it does.  A document's evidence is its
``STRONGEST`` strongest features, each from words that the ones before leave over, so that one insult can be
enough where many labels back it, and several count together where few do.  One logistic curve reads the
strongest alone and one reads all; the higher is the document's score, from 0 to 1.  The curves
are fitted to evidence that leaves the document's own contribution out.

The classifier is fitted on at most ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` clean labelled
documents, one of each family of near copies.  The language model counts all documents.

Null and empty texts have no evidence and get the score of an unremarkable document.
Labels that are null, or whose document is missing, are ignored; without any usable
toxic and clean label every score is 0.  Repeated rows get equal scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .deobfuscation import SPACED, SUSPICIOUS, CharacterModel, character_model, restore
from .words import BLANKS, pieces, split_words, window_hashes, word_rule

MAX_TOXIC = 10_000
MAX_CLEAN = 30_000
#: Features of a document that are weighed together.
STRONGEST = 4
#: How many clean documents may be rejected to catch one more toxic document.
TOXIC_WEIGHT = 2
PREFIXES = (4, 5, 6)
THRESHOLD = 0.7
_CACHED_WORDS = 100_000
#: Features that a task counts before it passes the counts on.
_HELD_FEATURES = 200_000
#: Words of clean text by which a feature's rate there is taken to be that of toxic text.
_PRIOR_WORDS = 500
_COUNTS = ("documents", "uses", "words")
_EDGES = ".,;:!?\"'()[]{}«»“”„¿¡-%#&*|"


def features(word: str) -> list[str]:
    """The word itself, and its beginnings marked as such."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def plain_words(token: str, model: CharacterModel) -> list[str]:
    word = token.strip(_EDGES)
    return restore(word, model).split() if " " in word or SUSPICIOUS.search(word) else [word.lower()]


def tokens(text: str | None) -> set[str]:
    """A text's different words, and its stretches of single letters."""
    found = set((text or "").split())
    found.update(m[0] for m in SPACED.finditer(text or ""))
    return found


@dataclass
class Use:
    """How one label's documents use a feature: documents that have it, and how many of their different words do."""

    documents: int = 0
    uses: int = 0
    words: int = 0

    def rate(self) -> float:
        """Uses per word before leaving out documents without any: the mean of a Poisson distribution above zero.

        Most documents that have a word by chance have it once, so ``uses / words`` would be far too high.
        """
        mean = self.uses / self.documents
        expected = mean
        for _ in range(50):
            expected = mean * -math.expm1(-expected)
        return max(expected, 1e-3) * self.documents / self.words


@dataclass
class Classifier:
    """Each feature's use in clean and in toxic documents, and the logistic curves over their evidence."""

    model: CharacterModel
    uses: dict[str, tuple[Use, Use]]
    clean: int
    toxic: int
    curves: np.ndarray  # a row each: height, then the weight of each feature

    def weights(self, label: int | None = None) -> dict[str, tuple[float, float, float]]:
        """Per feature: log-odds of having it, and how often a word is it in clean and in toxic documents that have it.

        With a label, the odds are as if one document with that label had not been counted.
        """
        out = {}
        for feature, (clean, toxic) in self.uses.items():
            had = toxic.documents - (label == 1)
            odds = (math.log((had + 0.5) / (self.toxic + 1)) - math.log((max(clean.documents - (label == 0), 0) + 0.5) / (self.clean + 1)))
            if had > 0 and odds > 0:
                rate = toxic.rate()
                usual = clean.words * clean.rate() if clean.documents else 0.0
                out[feature] = odds, (usual + _PRIOR_WORDS * rate) / (clean.words + _PRIOR_WORDS), rate
        return out

    def reader(self, label: int | None = None):
        """A function from a text to the weights of its strongest features, remembering words it has met."""
        weights, known, model = self.weights(label), {}, self.model

        def look_up(token: str) -> tuple[str, ...]:
            if len(known) >= _CACHED_WORDS:
                known.clear()
            known[token] = found = tuple(f for w in plain_words(token, model) for f in features(w) if f in weights)
            return found

        def evidence(text: str | None) -> list[float]:
            words = tokens(text)
            left = [own for t in words if (own := known[t] if t in known else look_up(t))]
            uses = Counter(f for own in left for f in own)
            found = sorted(((s, f) for f, n in uses.items() if (s := _strength(n, len(words), *weights[f])) > 0), reverse=True)
            strongest: list[float] = []
            for strength, feature in found:
                rest = [own for own in left if feature not in own]
                if len(rest) < len(left):
                    strongest.append(strength)
                    left = rest
                if len(strongest) == STRONGEST or not left:
                    break
            return strongest + [0.0] * (STRONGEST - len(strongest))
        return evidence

    def scores(self, texts: list[str | None], read) -> np.ndarray:
        evidence = np.array([read(text) for text in texts]).reshape(-1, STRONGEST)
        heights = self.curves[:, 0] + evidence @ self.curves[:, 1:].T
        return 1 / (1 + np.exp(-np.clip(heights.max(axis=1), -30, 30)))


def _strength(uses: int, size: int, odds: float, clean: float, toxic: float) -> float:
    """Log-likelihood ratio of a feature that ``uses`` of ``size`` different words have.

    After the odds of having it at all, uses follow a Poisson distribution above zero.
    """
    if toxic <= clean:
        return odds
    return (odds + uses * math.log(toxic / clean) - size * (toxic - clean)
            - math.log(math.expm1(-size * toxic) / math.expm1(-size * clean)))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, toxic rows counting ``TOXIC_WEIGHT`` times."""
    x, weight = np.column_stack([np.ones(len(evidence)), evidence]), np.where(toxic, TOXIC_WEIGHT, 1.0)
    curve, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (toxic - p)) - ridge @ curve)
        curve += step
        if np.abs(step).max() < 1e-8:
            break
    return curve


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of a document's three-word runs, which near copies mostly share."""
    rule = word_rule(BLANKS, lower=True)
    for part in (p for b in batches for p in pieces(b, "text")):
        words = split_words(part.column("text"), rule)
        runs, family = window_hashes(words.hash, 3), np.zeros(part.num_rows, np.uint64)
        for i in range(part.num_rows):
            own = runs[words.first[i]: max(words.first[i], words.first[i + 1] - 2)]
            rest = words.hash[words.first[i]: words.first[i + 1]]
            family[i] = own.min() if len(own) else rest.min() if len(rest) else 0
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(family.view(np.int64))], [*part.schema.names, "family"])


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learns from ``labels`` (doc_id, toxic) and the texts of ``docs``."""
    model = character_model(docs)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    order = F.xxhash64("doc_id")
    chosen = labels.where("toxic = 1").orderBy(order, "doc_id").limit(MAX_TOXIC).unionAll(
        labels.where("toxic = 0").orderBy(order, "doc_id").limit(MAX_CLEAN))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    sample = materialize(texts.mapInArrow(_families, "doc_id long, text string, toxic int, family long"), "labelled")
    sample = sample.join(sample.groupBy("family", "toxic").agg(F.min("doc_id").alias("doc_id")), ["doc_id", "family", "toxic"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], Use] = defaultdict(Use)

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([f for f, _ in found], pa.string()), pa.array([y for _, y in found], pa.int32()),
                *(pa.array([getattr(u, c) for u in found.values()], pa.int64()) for c in _COUNTS)], ["feature", "toxic", *_COUNTS])

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = tokens(text)
                own = Counter(f for t in words for w in plain_words(t, model) for f in features(w))
                own[""] = 1  # stands for the document itself
                for feature, n in own.items():
                    use = found[feature, toxic]
                    use.documents += 1
                    use.uses += n
                    use.words += len(words)
                if len(found) > _HELD_FEATURES:
                    yield held()
                    found.clear()
        yield held()

    sums = [F.sum(F.when(F.col("toxic") == y, F.col(c)).otherwise(0)).alias(f"{c}{y}") for y in (0, 1) for c in _COUNTS]
    counts = materialize(sample.select("text", "toxic").mapInArrow(count, "feature string, toxic int, documents long, uses long, words long")
                         .groupBy("feature").agg(*sums).where("documents1 > 1 or feature = ''"), "features")
    totals = counts.where("feature = ''").first()
    clean, toxic = (totals["documents0"], totals["documents1"]) if totals else (0, 0)
    if not clean or not toxic:
        return Classifier(model, {}, clean, toxic, np.array([[-30.0] + [0.0] * STRONGEST]))
    # Features that at least five times as large a share of toxic documents has.
    strong = counts.where((F.col("feature") != "") & (F.col("documents1") * clean > 5 * toxic * F.col("documents0"))).collect()
    uses = {r["feature"]: tuple(Use(*(r[f"{c}{y}"] for c in _COUNTS)) for y in (0, 1)) for r in strong}
    classifier = Classifier(model, uses, clean, toxic, np.zeros((1, 1 + STRONGEST)))

    def leave_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [classifier.reader(0), classifier.reader(1)]
        for batch in batches:
            labels = batch.column("toxic").to_pylist()
            found = [readers[y](text) for text, y in zip(batch.column("text").to_pylist(), labels)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], ["evidence", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(leave_out, "evidence array<double>, toxic int").toPandas()
    evidence, toxic = np.array(rows["evidence"].tolist()), rows["toxic"].to_numpy(float)
    alone, together = fit_curve(evidence[:, :1], toxic), fit_curve(evidence, toxic)
    classifier.curves = np.array([np.pad(alone, (0, STRONGEST - 1)), together])
    return classifier


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Per document: doc_id and score."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = classifier.reader()
        for part in (p for b in batches for p in pieces(b, "text")):
            scores = classifier.scores(part.column("text").to_pylist(), read)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double")


def drop_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The same columns, without documents that score ``threshold`` or more."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = classifier.reader()
        for part in (p for b in batches for p in pieces(b, "text")):
            yield part.filter(pa.array(classifier.scores(part.column("text").to_pylist(), read) < threshold))
    return docs.mapInArrow(scan, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a classifier fitted on the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = score_documents(docs, fit(docs, labels.where(~held_out())))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
