"""Generated ledgers with odd rows: the Spark feature jobs equal the reference SQL on every one."""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import cleaning, features, gaps
from ledgerlens.plans import reference_sql as sql
from ledgerlens.schema import INVOICE_LINES_SCHEMA

from .compare import assert_same_rows

# Sale times around the cutoff: exact midnight on it, same minutes, late evenings.
TIMES = [
    "1/3/2011 23:30", "1/4/2011 0:10", "2/1/2011 9:00", "2/1/2011 9:00", "5/31/2011 23:59",
    "6/1/2011 0:00", "6/1/2011 0:01", "11/20/2011 8:00", "12/9/2011 12:00", "12/9/2011 12:00", None,
]

line = st.tuples(
    st.sampled_from(["", "C", "c", "A"]),
    st.integers(1000, 1008),
    st.integers(-3, 5),
    st.sampled_from(TIMES),
    st.sampled_from([0.0, 0.5, 1.25, 2.0, -1.5, 10.001]),
    st.sampled_from([1, 2, 3, 4, None]),
)


def _frames(spark, rows):
    data = [(f"{p}{n}", "10000", None, q, d, price, c, "X", None) for p, n, q, d, price, c in rows]
    sdf = spark.createDataFrame(data, INVOICE_LINES_SCHEMA)
    pdf = pd.DataFrame(data, columns=[f.name for f in INVOICE_LINES_SCHEMA.fields])
    pdf["quantity"] = pdf["quantity"].astype("Int32")
    pdf["customer_id"] = pdf["customer_id"].astype("Int64")
    pdf["unit_price"] = pdf["unit_price"].astype("float64")
    pdf["received_ts"] = pd.to_datetime(pdf["received_ts"])
    return sdf, pdf


def _duck(pdf, query):
    con = duckdb.connect()
    con.register("invoice_lines", pdf)
    return con.execute(query).df()


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_feature_table_matches_reference(spark, rows):
    # A repeated line (keyed twice) in every generated ledger.
    rows = rows + rows[:1]
    sdf, pdf = _frames(spark, rows)
    compact = features.compact_raw_lines(sdf)
    got = features.customer_features(compact).toPandas()
    assert_same_rows(got, _duck(pdf, sql.EXPORT_CUSTOMER_FEATURES_SQL))
    cal = features.customer_features(compact, history="calibration").toPandas()
    assert_same_rows(cal, _duck(pdf, sql.CALIBRATION_ONLY_FEATURES_SQL))
    gap_rows = gaps.purchase_gaps(compact).toPandas()
    assert_same_rows(gap_rows, _duck(pdf, sql.PURCHASE_GAPS_SQL))
    inv = gaps.invoice_gaps(cleaning.clean_transactions(sdf)).toPandas()
    assert_same_rows(inv, _duck(pdf, sql.INVOICE_GAPS_SQL))
