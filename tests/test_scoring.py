"""Scoring: saved models reload identically, inputs match by name, defaults and rejections."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import scoring
from ledgerlens.plans import models as jobs
from ledgerlens.plans import scoring as score_jobs
from ledgerlens.plans.features import feature_table
from ledgerlens.schema import MODEL_INPUTS, WHAT_IF_SCHEMA
from ledgerlens.sources.model_store import load_model, save_model


@pytest.fixture(scope="module")
def model(spark, sf01):
    m, _, _ = jobs.deployed_model(spark, sf01)
    return m


def test_saved_model_scores_identically(spark, sf01, model, scratch):
    save_model(model, os.path.join(scratch, "model"))
    loaded, inputs = load_model(os.path.join(scratch, "model"))
    assert inputs == list(MODEL_INPUTS)
    feats = feature_table(spark, sf01)
    a = {r.customer_id: r.predicted_clv for r in scoring.score_customers(model, feats).collect()}
    b = {r.customer_id: r.predicted_clv for r in scoring.score_customers(loaded, feats).collect()}
    assert a == b


def test_reordered_and_extra_columns(spark, sf01, model):
    feats = feature_table(spark, sf01)
    shuffled = feats.select(*reversed(feats.columns)).withColumn("note", F.lit("x"))
    a = {r.customer_id: r.predicted_clv for r in scoring.score_customers(model, feats).collect()}
    scored = scoring.score_customers(model, shuffled)
    assert "note" in scored.columns
    assert {r.customer_id: r.predicted_clv for r in scored.collect()} == a


def test_missing_input_is_named(spark, sf01, model):
    feats = feature_table(spark, sf01).drop("recent_monetary")
    with pytest.raises(ValueError, match="recent_monetary"):
        scoring.score_customers(model, feats)


def test_null_input_gives_null_prediction(spark, sf01, model):
    feats = feature_table(spark, sf01).limit(3).withColumn("monetary", F.lit(None).cast("double"))
    assert all(r.predicted_clv is None for r in scoring.score_customers(model, feats).collect())


def test_what_if_defaults_and_rejections(spark, model):
    blank = {c: None for c in MODEL_INPUTS}
    rows = [
        dict(entry_id=1, **blank),
        dict(entry_id=1, **blank),  # logged twice
        dict(entry_id=2, **{**blank, "monetary": -1.0}),
        dict(entry_id=3, **{**blank, "frequency": 0}),
    ]
    pdf = pd.DataFrame([{**r, "entered_ts": None, "session_id": "0123456789abcdef"} for r in rows])
    df = spark.createDataFrame(pdf[[f.name for f in WHAT_IF_SCHEMA.fields]], WHAT_IF_SCHEMA)
    resolved = {r.entry_id: r for r in scoring.resolve_what_if(df).collect()}
    assert len(resolved) == 3
    assert resolved[1].status == "accepted" and resolved[1].recency_days == 10 and resolved[1].monetary == 100.0
    assert resolved[2].status == "rejected" and resolved[2].monetary is None
    assert resolved[3].frequency == 0
    scored = {r.entry_id: r.predicted_clv for r in scoring.score_scenarios(model, scoring.resolve_what_if(df)).collect()}
    assert set(scored) == {1, 3}


def test_score_customer_features_writes_file(spark, sf01, scratch):
    out = os.path.join(scratch, "scored")
    rows = score_jobs.score_customer_features(spark, sf01, out).collect()
    assert len(rows) == feature_table(spark, sf01).count()
    back = spark.read.option("header", True).csv(os.path.join(out, "predictions"))
    assert back.columns[-1] == "predicted_clv" and back.count() == len(rows)


def test_upload_prediction_files_keep_the_uploaded_text(spark, sf01, scratch):
    import glob

    out = os.path.join(scratch, "uploads")
    rows = score_jobs.score_feature_uploads(spark, sf01, out).collect()
    files = glob.glob(os.path.join(out, "predictions", "upload_id=*", "*.csv"))
    src = {r.upload_id: r.content for r in spark.read.parquet(os.path.join(sf01, "feature_uploads.parquet")).collect()}
    assert files and len(rows) > 0
    for path in files:
        uid = int(path.split("upload_id=")[1].split(os.sep)[0])
        with open(path, encoding="utf-8") as f:
            written = f.read().splitlines()
        original = [ln for ln in src[uid].replace("\r\n", "\n").split("\n") if ln != ""]
        assert len(written) == len(original)
        assert written[0] == original[0] + ",predicted_clv"
        assert all(w.startswith(o + ",") for w, o in zip(written[1:], original[1:]))
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert all(len(r.missing) > 0 for r in rejected)
    assert len(files) + len(rejected) == len(src)
