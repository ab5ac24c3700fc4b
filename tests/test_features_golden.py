"""A fifteen-line ledger with hand-checked answers for every feature.

Cutoff 2011-06-01, 30-day window, margin 0.10, horizon 90 days.
"""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features, gaps, periods
from ledgerlens.schema import INVOICE_LINES_SCHEMA

# invoice_no, quantity, invoice_date, unit_price, customer_id
LEDGER = [
    ("1001", 2, "1/10/2011 10:00", 5.00, 1),  # first purchase
    ("1001", 1, "1/10/2011 10:00", 10.00, 1),  # same invoice: one invoice, a zero gap
    ("1002", 4, "3/1/2011 9:00", 7.50, 1),  # 49 whole days later, 50 calendar days
    ("1003", 1, "6/1/2011 0:00", 40.00, 1),  # exactly on the cutoff: holdout
    ("1004", 3, "11/9/2011 12:00", 10.00, 1),  # exactly on the window's edge: recent
    ("1005", 10, "5/30/2011 8:00", 2.00, 2),  # sets the snapshot; only line
    ("1006", 5, "2/15/2011 18:00", 4.00, 3),
    ("1007", 1, "12/9/2011 12:00", 60.00, 3),  # sets the latest time
    ("1008", 2, "7/1/2011 10:00", 15.00, 4),  # holdout-only customer: no feature row
    ("C1009", -2, "3/2/2011 9:00", 7.50, 1),  # cancelled
    ("1010", 6, "4/1/2011 11:00", 3.00, None),  # guest
    ("1011", 3, "5/31/2011 12:00", 0.00, 2),  # zero total, must not move the snapshot
    ("1012", -1, "4/5/2011 10:00", 4.00, 3),  # negative total
    ("1013", -2, "2/20/2011 10:00", -5.00, 3),  # two negatives: kept
    ("C1014", 1, "4/6/2011 10:00", 9.00, 2),  # dropped by the prefix alone
]

EXPECTED = {
    1: dict(recency_days=89, frequency=2, monetary=50.0, avg_order_value=25.0, heuristic_clv=12.5,
            customer_age_days=333, avg_days_between_orders=75.25, recent_frequency=1, recent_monetary=30.0,
            order_per_day=0.006006, projected_clv=13.513514),
    2: dict(recency_days=0, frequency=1, monetary=20.0, avg_order_value=20.0, heuristic_clv=10.0,
            customer_age_days=193, avg_days_between_orders=None, recent_frequency=0, recent_monetary=0.0,
            order_per_day=0.005181, projected_clv=9.326425),
    3: dict(recency_days=98, frequency=2, monetary=30.0, avg_order_value=15.0, heuristic_clv=7.5,
            customer_age_days=296, avg_days_between_orders=148.0, recent_frequency=1, recent_monetary=60.0,
            order_per_day=0.006757, projected_clv=9.121622),
}


def ledger_df(spark, rows=LEDGER):
    data = [
        (inv, "10000", "ITEM", q, d, p, c, "United Kingdom", None)
        for inv, q, d, p, c in rows
    ]
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)


@pytest.fixture(scope="module")
def feats(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    return {r.customer_id: r.asDict() for r in features.customer_features(features.compact_lines(clean)).collect()}


def test_clean_lines(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    assert clean.count() == 10
    steps = [cleaning.drop_anonymous, cleaning.drop_cancellations, cleaning.add_line_total, cleaning.keep_positive_lines]
    one_by_one = ledger_df(spark)
    for step in steps:
        one_by_one = one_by_one.transform(step)
    lines = lambda df: sorted(df.select("invoice_no", "line_total").collect())
    assert lines(one_by_one) == lines(clean)
    assert set(clean.columns) >= {"ts", "line_total"}


def test_feature_rows(feats):
    assert sorted(feats) == [1, 2, 3]
    for cid, want in EXPECTED.items():
        got = feats[cid]
        for col, value in want.items():
            if value is None:
                assert got[col] is None, (cid, col)
            else:
                assert got[col] == pytest.approx(value, abs=1e-6), (cid, col, got[col])


def test_population_rates(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    feats = features.customer_features(features.compact_lines(clean))
    r = features.population_rates(feats).collect()[0]
    assert r.customers == 3
    assert r.purchase_frequency == pytest.approx(5 / 3)
    assert r.repeat_rate == pytest.approx(2 / 3)
    assert r.churn_rate == pytest.approx(1 / 3)


def test_holdout_sets(spark):
    compact = features.compact_lines(cleaning.clean_transactions(ledger_df(spark)))
    inner = {r.customer_id: r.holdout_value for r in features.holdout_training_set(compact, how="inner").collect()}
    assert inner == {1: 70.0, 3: 60.0}
    left = {r.customer_id: r.holdout_value for r in features.holdout_training_set(compact, how="left").collect()}
    assert left == {1: 70.0, 2: 0.0, 3: 60.0}


def test_time_anchors(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    r = periods.time_anchors(clean).collect()[0]
    assert str(r.snapshot_ts) == "2011-05-30 08:00:00"
    assert str(r.max_ts) == "2011-12-09 12:00:00"


def test_purchase_gaps_multiset(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    got = [(r.customer_id, str(r.ts), r.gap_days) for r in gaps.purchase_gaps(features.compact_lines(clean)).collect()]
    assert len(got) == 10
    # customer 1: null, 0 (same invoice), 49, 91 (to 6/1 00:00), 161; customer 3: null, 4, 292
    g1 = sorted(g for c, _, g in got if c == 1 and g is not None)
    assert g1 == [0, 49, 91, 161]
    assert sum(1 for c, _, g in got if g is None) == 4  # one per customer with dated lines
    g3 = sorted(g for c, _, g in got if c == 3 and g is not None)
    assert g3 == [4, 292]


def test_calibration_only_ignores_later_lines(spark):
    base = cleaning.clean_transactions(ledger_df(spark))
    more = cleaning.clean_transactions(
        ledger_df(spark, LEDGER + [("2001", 5, "8/1/2011 10:00", 99.0, 2), ("2002", 1, "6/1/2011 0:00", 1.0, 3)])
    )
    a = features.customer_features(features.compact_lines(base), history="calibration")
    b = features.customer_features(features.compact_lines(more), history="calibration")
    assert sorted(a.collect()) == sorted(b.collect())
    row = {r.customer_id: r for r in a.collect()}[1]
    # tenure runs to the snapshot, not to the latest sale
    assert row.customer_age_days == 139


def test_repeat_rows_counts(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, 2500)], "k int, c long")
    got = {r.k: r["count"] for r in gaps.repeat_rows(df, "c", chunk=1000).groupBy("k").count().collect()}
    assert got == {2: 1, 3: 5, 4: 2500}


def test_partitioning_does_not_change_features(spark):
    clean = cleaning.clean_transactions(ledger_df(spark))
    a = features.customer_features(features.compact_lines(clean))
    b = features.customer_features(features.compact_lines(clean.repartition(7, "invoice_no").sortWithinPartitions(F.desc("ts"))))
    assert sorted(a.collect()) == sorted(b.collect())
