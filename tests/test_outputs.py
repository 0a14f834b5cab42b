"""Jobs called again with the same root replace what they published or resume where they stopped."""

import os
import shutil

import pytest

from shelfsight import jobs

from .helpers import as_bag


@pytest.fixture()
def landed(small_dir, scratch):
    """A copy of the landed tables that a test may add files to."""
    folder = os.path.join(scratch, "landed")
    os.mkdir(folder)
    for name in ("store_txn", "txn_arrivals", "landing_lines", "file_manifest"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    return folder


@pytest.mark.parametrize("job", ["clean_sales", "publish_zones", "quarantine_invalid_rows", "ingest_landing_csv", "clean_landed_exports",
                                 "rescan_transformed", "upsert_clean_transactions", "incremental_file_ingest",
                                 "stream_validate_raw", "stream_daily_revenue", "stream_upsert_arrivals"])
def test_a_second_call_changes_nothing(spark, small_dir, scratch, job):
    call = getattr(jobs, job)
    once = as_bag(call(spark, small_dir, scratch).collect())
    assert once and as_bag(call(spark, small_dir, scratch).collect()) == once
