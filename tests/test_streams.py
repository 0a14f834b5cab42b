"""Streams stopped after part of the landed files and restarted equal the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsight import jobs
from shelfsight.operators.validation import parse_and_flag
from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.plans.modelling import RevenueModelling, score_raw
from shelfsight.sources.tables import read_raw
from shelfsight.streaming import jobs as streams

from .helpers import as_bag


def _split_into_files(source: str, folder: str, parts: int) -> list[str]:
    """Copies a landed table into ``parts`` files; returns their paths in landing order."""
    table = pq.read_table(source)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landed(small_dir, scratch):
    """Two landing folders: the first holds half the files, the second all of them."""
    files = _split_into_files(os.path.join(small_dir, "store_txn.parquet"), os.path.join(scratch, "all"), 4)
    first = os.path.join(scratch, "landing")
    os.makedirs(first)
    for p in files[:2]:
        os.link(p, os.path.join(first, os.path.basename(p)))
    return first, files[2:]


def _land_rest(folder, rest):
    for p in rest:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_validation_stream_resumes_without_loss_or_repeats(spark, small_dir, landed, scratch):
    folder, rest = landed
    table, ckpt = os.path.join(scratch, "validated"), os.path.join(scratch, "ckpt")
    first = streams.validate_to_table(spark, (folder, "*.parquet"), table, ckpt).count()
    _land_rest(folder, rest)
    out = streams.validate_to_table(spark, (folder, "*.parquet"), table, ckpt)
    batch = parse_and_flag(read_raw(spark, small_dir)).collect()
    assert 0 < first < len(batch)
    got = out.drop("violations").collect()
    assert as_bag(got) == as_bag(batch)
    assert all(isinstance(r["violations"], list) for r in out.select("violations").collect())


def test_daily_revenue_stream_counts_each_row_once(spark, small_dir, landed, scratch):
    folder, rest = landed
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    streams.daily_revenue(spark, (folder, "*.parquet"), table, ckpt)
    _land_rest(folder, rest)
    out = streams.daily_revenue(spark, (folder, "*.parquet"), table, ckpt).collect()
    parsed = parse_and_flag(read_raw(spark, small_dir))
    want = (parsed.where("transaction_date IS NOT NULL AND total_spent IS NOT NULL")
            .groupBy("transaction_date").agg(F.count(F.lit(1)), F.sum("total_spent")).collect())
    assert as_bag(out) == as_bag(want)


def test_scoring_stream_equals_batch_scoring(spark, small_dir, scratch):
    state = RevenueModelling(SalesCleaning(read_raw(spark, small_dir))).frozen
    files = _split_into_files(os.path.join(small_dir, "txn_arrivals.parquet"), os.path.join(scratch, "in"), 2)
    out = streams.score_to_table(spark, (os.path.join(scratch, "in"), "*.parquet"), state,
                                 os.path.join(scratch, "scored"), os.path.join(scratch, "ckpt")).collect()
    want = score_raw(read_raw(spark, small_dir, "txn_arrivals"), state).collect()
    assert len(files) == 2
    assert as_bag(out) == as_bag(want)


@pytest.fixture()
def folder_tables(small_dir, scratch):
    """Landed tables stored as folders of several files."""
    for name in ("store_txn", "txn_arrivals"):
        _split_into_files(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"), 3)
    return scratch


def test_scoring_stream_reads_tables_stored_as_folders(spark, small_dir, folder_tables):
    root = os.path.join(folder_tables, "out")
    got = jobs.score_stream(spark, folder_tables, root).collect()
    assert as_bag(got) == as_bag(jobs.score_arrivals_batch(spark, small_dir, root).collect())


def test_daily_revenue_stream_reads_tables_stored_as_folders(spark, small_dir, folder_tables):
    assert as_bag(jobs.stream_daily_revenue(spark, folder_tables).collect()) == as_bag(jobs.stream_daily_revenue(spark, small_dir).collect())


def test_validation_stream_reads_tables_stored_as_folders(spark, small_dir, folder_tables):
    got = jobs.stream_validate_raw(spark, folder_tables).drop("violations")
    assert as_bag(got.collect()) == as_bag(parse_and_flag(read_raw(spark, small_dir)).collect())
