import os

import corpus_pipeline
from shelfsight.sources.tables import read_table

from .documents import SCHEMA, babble


def test_pipeline_keeps_columns_and_deals_all_survivors(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stage-{len(seen)}-{name}")
        stage(spark, docs, small_dir).write.mode("overwrite").parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        docs = after
        seen.append(docs.count())
    assert seen[0] > seen[1] > seen[2] > seen[3] >= seen[4] > seen[0] // 3
    placed = corpus_pipeline.run(spark, small_dir)
    assert placed.count() == seen[-1] and placed.select("doc_id").distinct().count() == seen[-1]


def test_pipeline_on_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark, small_dir):
    first, second, third = (babble(i, 200) for i in range(3))
    # Made up: an id delivered twice, copies without an id, and one id for two texts.
    rows = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (3, third), (2, third), (2, babble(9, 200))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, first), (0, second), (2, third), (2, babble(9, 200))])
