"""Hidden values against the same cleaning in SQL, and spellings that are already harmonised."""

import os

import pytest

from shelfsight import jobs
from shelfsight.operators.spellings import harmonize_spellings
from shelfsight.plans.cleaning import CLEANING_STAGES_SQL
from shelfsight.plans.repair_accuracy import HIDDEN_COLUMNS

from .helpers import as_bag
from .reference import duck, run


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_accuracy_matches_cleaning_hidden_values_in_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con, found = duck(path), {c: [] for c in HIDDEN_COLUMNS}
    con.execute("CREATE TABLE raw AS SELECT * FROM store_txn")
    place = "(CAST('0x' || md5('42:hide:' || transaction_id)[:8] AS BIGINT) + {run}) % 5"
    known = {"item": "CASE WHEN regexp_full_match(item, 'Item_\\p{Nd}+_[A-Z]+\\n?') THEN item END",
             "discount_applied": "CASE WHEN lower(discount_applied) IN ('true', 'false') THEN lower(discount_applied) END"}
    for turn in range(5):
        hidden = place.format(run=turn)
        changed = ", ".join(f"CASE WHEN {hidden} IS DISTINCT FROM {i} THEN {c} END AS {c}" for i, c in enumerate(HIDDEN_COLUMNS))
        truth = " ".join(f"WHEN {i} THEN '{c}|' || CAST({known.get(c, c)} AS VARCHAR)" for i, c in enumerate(HIDDEN_COLUMNS))
        # The hidden value travels through the cleaning SQL in the place of the file name.
        con.execute(f"CREATE OR REPLACE VIEW store_txn AS SELECT * REPLACE ({changed}, CASE {hidden} {truth} END AS source_file) FROM raw")
        for source, *now in run(con, CLEANING_STAGES_SQL + f"SELECT source_file, {', '.join(HIDDEN_COLUMNS)} FROM filled WHERE source_file IS NOT NULL"):
            column, was = source.split("|", 1)
            found[column].append((was, now[HIDDEN_COLUMNS.index(column)]))
    want = []
    for column, values in found.items():
        back = [(was, now) for was, now in values if now is not None]
        if column in HIDDEN_COLUMNS[1:4]:
            errors = [(abs(float(was) - now), abs(float(was))) for was, now in back]
            want.append((column, len(values), len(back), sum(e <= 1e-9 * size for e, size in errors),
                         sum(e for e, _ in errors) / len(errors) if errors else None))
        else:
            want.append((column, len(values), len(back), sum(was == (str(now).lower() if now in (True, False) else now) for was, now in back), None))
    assert as_bag(tuple(r) for r in jobs.imputation_accuracy(spark, path).collect()) == as_bag(want)


def test_harmonised_spellings_stay(spark, odd_dir):
    once = jobs.harmonize_spellings(spark, odd_dir)
    assert once.where("size(respelled) > 0").count() > 0
    assert harmonize_spellings(once.drop("respelled")).where("size(respelled) > 0").count() == 0
