"""Streaming jobs: results after a stop and restart equal the batch results; nothing is counted twice."""

import os
import re

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features
from ledgerlens.plans import models as jobs
from ledgerlens.streaming import attempts, features_stream, scoring_stream

from .compare import assert_same_rows
from .test_features_golden import LEDGER, ledger_df


def test_feature_refresh_resumes_without_double_counting(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rows = LEDGER + [LEDGER[0], LEDGER[5]]  # two lines keyed twice
    first, late = rows[:9], rows[9:]
    ledger_df(spark, first).coalesce(1).write.mode("append").parquet(landing)
    q = features_stream.start_feature_refresh(spark, landing, work, files_per_batch=1)
    scoring_stream.run_to_completion(q)
    # A line sold in January arrives after the restart.
    ledger_df(spark, late).coalesce(1).write.mode("append").parquet(landing)
    q = features_stream.start_feature_refresh(spark, landing, work, files_per_batch=1)
    scoring_stream.run_to_completion(q)
    streamed = features_stream.current_feature_table(spark, work)
    batch = features.customer_features(features.compact_lines(cleaning.clean_transactions(ledger_df(spark, rows))))
    assert_same_rows(streamed.toPandas(), batch.toPandas())
    # Running again with nothing new changes nothing.
    scoring_stream.run_to_completion(features_stream.start_feature_refresh(spark, landing, work))
    again = features_stream.current_feature_table(spark, work)
    assert_same_rows(again.toPandas(), batch.toPandas())


def test_a_batch_reads_its_own_buckets_and_merging_changes_nothing(spark, scratch, capsys):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")

    def land(rows):
        ledger_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        scoring_stream.run_to_completion(features_stream.start_feature_refresh(spark, landing, work))

    features_stream.merge_state(spark, work)
    land(LEDGER[:6])
    land(LEDGER[6:12])
    before = features_stream.current_feature_table(spark, work).toPandas()
    features_stream.merge_state(spark, work)
    assert attempts.finished_batches(spark, f"{work}/state").count() == 1
    assert_same_rows(features_stream.current_feature_table(spark, work).toPandas(), before)
    # A merged batch that is replayed, and a new one.
    features_stream.refresh_batch(ledger_df(spark, LEDGER[6:12]), 1, work)
    land(LEDGER[12:])
    batch = features.customer_features(features.compact_lines(cleaning.clean_transactions(ledger_df(spark, LEDGER))))
    assert_same_rows(features_stream.current_feature_table(spark, work).toPandas(), batch.toPandas())

    one = features_stream._compacted(spark, work).select("customer_id", "bucket").orderBy("customer_id").limit(1)
    found = features_stream._rows_of(spark, work, one)
    assert found.count() == features_stream._compacted(spark, work).join(one, "customer_id").count() > 0
    found.explain("formatted")
    assert re.search(r"PartitionFilters: .*bucket#\d+ (IN|=|INSET) \(?\d+", capsys.readouterr().out)


def test_what_if_stream_scores_each_entry_once(spark, sf01, scratch):
    model, _, _ = jobs.deployed_model(spark, sf01)
    entries = spark.read.parquet(os.path.join(sf01, "what_if_entries.parquet"))
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    ids = [r.entry_id for r in entries.select("entry_id").distinct().collect()]
    cut = sorted(ids)[len(ids) // 2]
    entries.where(F.col("entry_id") <= cut).coalesce(1).write.mode("append").parquet(landing)
    scoring_stream.run_to_completion(scoring_stream.start_what_if_scoring(spark, model, landing, work))
    # Everything again (re-logged entries) plus the rest.
    entries.coalesce(1).write.mode("append").parquet(landing)
    scoring_stream.run_to_completion(scoring_stream.start_what_if_scoring(spark, model, landing, work))
    scores = scoring_stream.what_if_scores(spark, work)
    assert scores.count() == scores.select("entry_id").distinct().count()
    from ledgerlens.operators import scoring

    batch = scoring.score_scenarios(model, scoring.resolve_what_if(entries))
    assert_same_rows(scores.toPandas(), batch.toPandas())


def test_upload_stream_does_not_rescore(spark, sf01, scratch):
    model, _, _ = jobs.deployed_model(spark, sf01)
    files = spark.read.parquet(os.path.join(sf01, "feature_uploads.parquet"))
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    files.where("upload_id <= 5").coalesce(1).write.mode("append").parquet(landing)
    scoring_stream.run_to_completion(scoring_stream.start_upload_scoring(spark, model, landing, work))
    files.coalesce(1).write.mode("append").parquet(landing)
    scoring_stream.run_to_completion(scoring_stream.start_upload_scoring(spark, model, landing, work))
    scores = scoring_stream.upload_scores(spark, work)
    keys = scores.select("upload_id", "row_no")
    assert keys.count() == keys.distinct().count()
    from ledgerlens.operators import scoring, uploads

    batch = scoring.score_customers(model, uploads.parse_uploads(files)).select(*scores.columns)
    assert_same_rows(scores.toPandas(), batch.toPandas())
    rejected = spark.read.parquet(os.path.join(work, "out", "rejected"))
    assert rejected.where(F.size("missing") > 0).count() == rejected.count()


def test_replayed_batch_counts_once(spark, scratch):
    assert features_stream.current_feature_table(spark, scratch).count() == 0
    first, second = ledger_df(spark, LEDGER[:8]), ledger_df(spark, LEDGER[8:])
    features_stream.refresh_batch(first, 0, scratch)
    features_stream.refresh_batch(second, 1, scratch)
    # Batch 1 runs again, as after a failure before Spark recorded it as done.
    features_stream.refresh_batch(second, 1, scratch)
    got = features_stream.current_feature_table(spark, scratch)
    batch = features.customer_features(features.compact_lines(cleaning.clean_transactions(ledger_df(spark, LEDGER))))
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_a_batch_updates_only_its_own_customers(spark, scratch):
    features_stream.refresh_batch(ledger_df(spark, LEDGER), 0, scratch)
    line = LEDGER[0]
    features_stream.refresh_batch(ledger_df(spark, [line]), 1, scratch)
    updated = spark.read.parquet(os.path.join(scratch, "customers")).where("updated_by = 1").collect()
    assert [row.customer_id for row in updated] == [line[4]]
    got = features_stream.current_feature_table(spark, scratch)
    batch = features.customer_features(features.compact_raw_lines(ledger_df(spark, [*LEDGER, line])))
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_unfinished_attempts_do_not_count(spark, scratch):
    root = os.path.join(scratch, "scores")
    rows = spark.range(10)
    assert attempts.read_batches(spark, root, rows.schema).count() == 0
    # A run that died half way leaves a folder with a few rows and no record.
    rows.limit(3).write.parquet(f"{root}/batch_id=0/attempt=a0")
    assert attempts.read_batches(spark, root, rows.schema).count() == 0
    attempts.write_batch(rows, root, 0)
    attempts.write_batch(rows, root, 0)
    assert sorted(r.id for r in attempts.read_batches(spark, root, rows.schema).collect()) == list(range(10))


def test_an_upload_landed_twice_at_once_is_scored_once(spark, sf01, scratch):
    model, _, _ = jobs.deployed_model(spark, sf01)
    files = spark.read.parquet(os.path.join(sf01, "feature_uploads.parquet")).where("upload_id <= 5")
    scoring_stream.score_upload_batch(model, files.union(files), 0, os.path.join(scratch, "out"))
    keys = scoring_stream.upload_scores(spark, scratch).select("upload_id", "row_no")
    assert keys.count() == keys.distinct().count() > 0
