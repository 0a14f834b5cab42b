"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A document's 64-bit fingerprint has each bit that more than half of its word
shingles' XXH64 hashes have.  Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form a group.

The search works on distinct fingerprints, so thousands of equal copies are one
row.  Their 64 bits are divided into partitions, correlated bits together.  If two
fingerprints differ in at most D bits, then for any thresholds t1..tm that add up
to D - m + 1 they differ in at most ti bits within some partition i.  A dynamic
program chooses the thresholds that promise the fewest candidates; -1 skips a
partition.  Each partition is then probed with every value within its threshold,
and the candidates are verified over all 64 bits inside the join.  A fingerprint has
a bounded number of neighbours within the distance, so links grow with the data,
not with the square of a group.

Null and empty texts have fingerprint 0 and are linked like any other.  Texts with
fewer words than a shingle are hashed whole.  Documents without an id get a
fingerprint but take no part in links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .components import connected_components
from .words import BLANKS, pieces, spaced_words, split_words, word_rule

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Distinct fingerprints that the choice of partitions and thresholds looks at; the search itself covers all.
PLAN_SAMPLE = 20_000

RULE = word_rule(BLANKS, lower=True)
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))  # XXH64's primes
_LANES = np.uint64(0x0101010101010101)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of many byte ranges at once; ranges of 32 bytes and more go through the library one by one."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = size.astype(np.uint64) + (np.uint64(seed) + _P5)
    for lane in range(3):
        at = np.flatnonzero((size >= 8 * lane + 8) & (size < 32))
        word = _rotate(wide[start[at] + 8 * lane] * _P2, 31) * _P1
        out[at] = _rotate(out[at] ^ word, 27) * _P1 + _P4
    done = start + (size & ~7)
    at = np.flatnonzero(size & 4)
    out[at] = _rotate(out[at] ^ ((wide[done[at]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    done += size & 4
    for i in range(3):
        at = np.flatnonzero((size & 3) > i)
        out[at] = _rotate(out[at] ^ (padded[done[at] + i].astype(np.uint64) * _P5), 11) * _P1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    out ^= out >> np.uint64(32)
    long = np.flatnonzero(size >= 32)
    if len(long):
        raw = data.tobytes()
        out[long] = [xxhash.xxh64_intdigest(raw[s:e], seed) for s, e in zip(start[long].tolist(), end[long].tolist())]
    return out


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of every text of a column."""
    words = split_words(texts, RULE)
    out, counts = np.zeros(len(texts), np.uint64), words.counts
    if not len(words.start):
        return out
    plain, start, end = spaced_words(words, RULE)
    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    width = np.minimum(counts, shingle_words)
    first = np.cumsum(shingles) - shingles
    text = np.repeat(np.arange(len(texts)), shingles)
    offset = np.arange(len(text)) - first[text]
    word = words.first[text] + offset
    hashes = xxh64(plain, start[word], end[word + width[text] - 1])
    # Eight one-byte counters to a number: groups of up to 255 hashes can't overflow them.
    groups = np.flatnonzero(offset % 255 == 0)
    owner = text[groups]
    filled = np.flatnonzero(shingles)
    starts = np.searchsorted(owner, filled)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, groups)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), starts, axis=0)
        majority = 2 * ones > shingles[filled][:, None]
        for byte in range(8):
            out[filled] |= majority[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id and its fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                fingerprints(part.column("text"), shingle_words).view(np.int64))], ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def group_bits(bits: np.ndarray, parts: int) -> list[np.ndarray]:
    """Divides bit positions into equal partitions, each grown around the bits that correlate most."""
    spread = np.cov(bits.T) if len(bits) > 1 else np.zeros((64, 64))
    scale = np.sqrt(np.outer(np.diag(spread), np.diag(spread)))
    related = np.abs(np.divide(spread, scale, out=np.zeros_like(spread), where=scale > 0))
    np.fill_diagonal(related, 0)
    free, out = list(range(64)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        taken = [max(free, key=lambda b: (related[b, free].sum(), -b))]
        free.remove(taken[0])
        while len(taken) < size:
            taken.append(max(free, key=lambda b: (related[b, taken].sum(), -b)))
            free.remove(taken[-1])
        out.append(np.array(sorted(taken)))
    return out


def _probes(width: int, threshold: int) -> int:
    """Values within ``threshold`` bits of one value of ``width`` bits."""
    return 0 if threshold < 0 else sum(accumulate(range(threshold), lambda n, i: n * (width - i) // (i + 1), initial=1))


def plan_search(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int]]:
    """Chooses (bit mask, threshold) partitions with the least estimated work for ``total`` fingerprints.

    Estimated work is the number of probes plus the candidates they meet, scaled up from the sample.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    best: tuple[float, list[tuple[int, int]]] | None = None
    for count in range(1, max_distance + 2):
        parts = group_bits(bits, count)
        budget = max_distance - count + 1
        # costs[s]: least work, and its thresholds, for the parts so far whose thresholds add up to s.
        costs: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            mask = np.uint64(sum(1 << int(b) for b in part))
            same = _equal_pairs(sample & mask)
            nearest, step = {}, {}
            for threshold in range(-1, max_distance + 1):
                # A part's value meets chance matches at 2**-width; copies add the pairs seen to be equal.
                probes = _probes(len(part), threshold)
                chance = probes * total ** 2 / 2.0 ** (len(part) + 1)
                seen = same * (total / max(1, len(sample))) ** 2 if threshold >= 0 else 0
                nearest[threshold] = probes * total + max(chance, seen)
            for so_far, (cost, chosen) in costs.items():
                for threshold, more in nearest.items():
                    if (s := so_far + threshold) not in step or cost + more < step[s][0]:
                        step[s] = (cost + more, [*chosen, threshold])
            costs = step
        cost, chosen = costs[budget]
        if best is None or cost < best[0]:
            best = (cost, [(sum(1 << int(b) for b in p), t) for p, t in zip(parts, chosen) if t >= 0])
    return best[1]


def _equal_pairs(values: np.ndarray) -> float:
    _, counts = np.unique(values, return_counts=True)
    return float((counts * (counts - 1.0)).sum() / 2)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _flips(mask: int, threshold: int) -> list[int]:
    """Every pattern of up to ``threshold`` bits of the mask, as numbers to XOR with."""
    out, last = [0], [(0, 0)]
    for _ in range(threshold):
        last = [(p | 1 << b, b + 1) for p, low in last for b in range(low, 64) if mask >> b & 1]
        out += [p for p, _ in last]
    return [_signed(p) for p in out]


def near_links(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b) of distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    total = values.count()
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    links = None
    for mask, threshold in plan_search(sample, total, max_distance):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        held = values.select(key.alias("key"), F.col("fingerprint").alias("b"))
        flips = _flips(mask, threshold)
        probe = key if threshold == 0 else F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: key.bitwiseXOR(flip)))
        found = (values.select(probe.alias("key"), F.col("fingerprint").alias("a"))
                 .join(held, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
                 .select("a", "b"))
        links = found if links is None else links.unionAll(found)
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, fingerprint, and component_id, the smallest doc_id it is linked with."""
    prints = materialize(with_fingerprints(docs, shingle_words), "fingerprints")
    values = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    roots = connected_components(near_links(values.select("fingerprint"), max_distance))
    named = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups near-duplicate documents: 3-word shingles, fingerprints at most 2 bits apart."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
