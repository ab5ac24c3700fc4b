"""Physical plan shapes: one scan, pushed filters, reused shuffles, no Python in the hot path."""

import contextlib
import io

from ledgerlens.operators import scoring, uploads
from ledgerlens.plans import features as jobs
from ledgerlens.plans import models
from ledgerlens.plans import reports
from ledgerlens.sources.invoices import read_feature_uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_invoice_totals_read_few_columns_once(spark, sf01):
    plan = plan_text(jobs.compact(spark, sf01))
    assert plan.split("\n\n")[0].count("Scan parquet") == 1
    assert "IsNotNull(invoice_date)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read and "country" not in read and "stock_code" not in read
    assert not any(node in plan for node in PYTHON_NODES)


def test_features_read_raw_lines_only_for_the_totals(spark, sf01):
    for plan in (plan_text(jobs.feature_table(spark, sf01)), plan_text(jobs.top_projected_customers(spark, sf01)), plan_text(jobs.mean_invoice_gap(spark, sf01))):
        # Subqueries are part of the text.
        assert "Scan parquet" in plan and "invoice_lines.parquet" not in plan


def test_single_features_skip_gaps_and_rates(spark, sf01):
    plan = plan_text(jobs.customer_frequency(spark, sf01))
    assert "Window" not in plan and "Join" not in plan


def test_top_k_per_export_limits_before_shuffle(spark, sf01):
    plan = plan_text(reports.top_predicted_customers(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_scoring_and_upload_parsing_do_not_shuffle(spark, sf01):
    model, _, _ = models.deployed_model(spark, sf01)
    feats = jobs.feature_table(spark, sf01)
    assert "Exchange" not in plan_text(scoring.score_customers(model, feats)).split("\n\n")[0]
    files = read_feature_uploads(spark, f"{sf01}/feature_uploads.parquet")
    parsed = plan_text(uploads.parse_uploads(files, width=16))
    assert "Exchange" not in parsed and not any(node in parsed for node in PYTHON_NODES)


def test_gap_plans_have_no_window_over_lines(spark, sf01):
    plan = plan_text(jobs.purchase_gaps(spark, sf01))
    # The only window orders a customer's active days.
    windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "windowspecdefinition" in line]
    assert windows and all("customer_id" in w and "day" in w for w in windows)


def test_flagship_top_k_avoids_a_full_sort(spark, sf01):
    plan = plan_text(jobs.top_projected_customers(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert not any(node in plan for node in PYTHON_NODES)
