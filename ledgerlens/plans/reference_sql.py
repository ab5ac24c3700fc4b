"""Reference SQL for the jobs whose results can be stated as a plain query.

Each constant is a standalone DuckDB query over the input tables registered
as views under their own names (``invoice_lines``, ``score_exports``,
``what_if_entries``, ...).  The queries are written the obvious way, line by
line with ordinary windows and distinct counts, and serve as an independent
statement of what the Spark jobs must return; the tests compare both.
Money is summed as exact decimals and cast to double at the end, as the
jobs do, so sums agree to the last bit.
"""

from __future__ import annotations

# Clean lines: known customer, not cancelled ('C' prefix, case-sensitive),
# positive quantity * unit_price; sale time parsed from M/d/yyyy H:mm text.
_CLEAN = """
clean AS (
    SELECT invoice_no, stock_code, description, quantity,
           strptime(invoice_date, '%m/%d/%Y %H:%M')::TIMESTAMP AS ts,
           unit_price, customer_id, country,
           quantity * unit_price AS line_total,
           CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,6)) AS spend
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
      AND NOT coalesce(starts_with(invoice_no, 'C'), false)
      AND quantity * unit_price > 0
),
dated AS (SELECT * FROM clean WHERE ts IS NOT NULL)"""


def _features(history: str = "all") -> str:
    """CTEs ending in ``features``: the twelve-column customer table."""
    scope = "dated" if history == "all" else "(SELECT * FROM dated WHERE ts < TIMESTAMP '2011-06-01')"
    return f"""
WITH {_CLEAN},
scope AS (SELECT * FROM {scope}),
anchors AS (
    SELECT max(ts) FILTER (WHERE ts < TIMESTAMP '2011-06-01') AS snapshot_ts, max(ts) AS max_ts FROM scope
),
per_customer AS (
    SELECT s.customer_id,
           count(DISTINCT s.invoice_no) FILTER (WHERE s.ts < TIMESTAMP '2011-06-01') AS frequency,
           sum(s.spend) FILTER (WHERE s.ts < TIMESTAMP '2011-06-01') AS calib_spend,
           max(s.ts) FILTER (WHERE s.ts < TIMESTAMP '2011-06-01') AS last_calib_ts,
           min(s.ts) AS first_ts,
           count(DISTINCT s.invoice_no) FILTER (WHERE s.ts >= a.max_ts - INTERVAL 30 DAY) AS recent_frequency,
           sum(s.spend) FILTER (WHERE s.ts >= a.max_ts - INTERVAL 30 DAY) AS recent_spend,
           sum(s.spend) FILTER (WHERE s.ts >= TIMESTAMP '2011-06-01') AS holdout_spend,
           any_value(a.snapshot_ts) AS snapshot_ts,
           any_value(a.max_ts) AS max_ts
    FROM scope s, anchors a
    GROUP BY s.customer_id
),
line_gaps AS (
    SELECT customer_id,
           date_sub('day', lag(ts) OVER (PARTITION BY customer_id ORDER BY ts), ts) AS gap
    FROM scope
),
mean_gaps AS (
    SELECT customer_id, avg(gap) AS avg_days_between_orders FROM line_gaps GROUP BY customer_id
),
staged AS (
    SELECT p.customer_id,
           date_sub('day', p.last_calib_ts, p.snapshot_ts) AS recency_days,
           p.frequency,
           p.calib_spend::DOUBLE AS monetary,
           p.calib_spend::DOUBLE / p.frequency::DOUBLE AS avg_order_value,
           date_sub('day', p.first_ts, p.max_ts) AS customer_age_days,
           g.avg_days_between_orders,
           p.recent_frequency,
           coalesce(p.recent_spend::DOUBLE, 0.0) AS recent_monetary,
           coalesce(p.holdout_spend::DOUBLE, 0.0) AS holdout_value,
           p.holdout_spend IS NOT NULL AS has_holdout
    FROM per_customer p LEFT JOIN mean_gaps g USING (customer_id)
    WHERE p.frequency > 0
),
rates AS (
    SELECT count(*) AS customers,
           sum(frequency)::DOUBLE / count(*)::DOUBLE AS purchase_frequency,
           1.0 - (count(*) FILTER (WHERE frequency > 1))::DOUBLE / count(*)::DOUBLE AS churn_rate
    FROM staged
),
features AS (
    SELECT s.customer_id, s.recency_days, s.frequency, s.monetary, s.avg_order_value,
           CASE WHEN r.churn_rate <> 0
                THEN s.avg_order_value * r.purchase_frequency * (1.0 / r.churn_rate) * 0.1 END AS heuristic_clv,
           s.customer_age_days, s.avg_days_between_orders, s.recent_frequency, s.recent_monetary,
           CASE WHEN s.customer_age_days > 0
                THEN s.frequency::DOUBLE / s.customer_age_days::DOUBLE ELSE 0.0 END AS order_per_day,
           s.holdout_value, s.has_holdout
    FROM staged s, rates r
),
valued AS (
    SELECT *, avg_order_value * order_per_day * 90.0 AS projected_clv FROM features
)"""


_FEATURE_SELECT = """customer_id, recency_days, frequency, monetary, avg_order_value, heuristic_clv,
       customer_age_days, avg_days_between_orders, recent_frequency, recent_monetary, order_per_day, projected_clv"""

CLEAN_INVOICE_LINES_SQL = f"""
WITH {_CLEAN}
SELECT invoice_no, stock_code, description, quantity, ts, unit_price, customer_id, country, line_total FROM clean
"""

QUARANTINE_INVOICE_LINES_SQL = """
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, received_ts,
       CASE WHEN customer_id IS NULL THEN 'guest'
            WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancelled'
            ELSE 'non_positive_total' END AS reason
FROM invoice_lines
WHERE customer_id IS NULL OR coalesce(starts_with(invoice_no, 'C'), false) OR NOT (quantity * unit_price > 0)
"""

PARSE_INVOICE_DATES_SQL = """
SELECT invoice_no, invoice_date, strptime(invoice_date, '%m/%d/%Y %H:%M')::TIMESTAMP AS ts FROM invoice_lines
"""

SPLIT_BY_CUTOFF_SQL = f"""
WITH {_CLEAN}
SELECT invoice_no, customer_id, ts, line_total,
       CASE WHEN ts < TIMESTAMP '2011-06-01' THEN 'calibration' ELSE 'holdout' END AS period
FROM dated
"""

TRAILING_WINDOW_LINES_SQL = f"""
WITH {_CLEAN}
SELECT invoice_no, customer_id, ts, line_total FROM dated
WHERE ts >= (SELECT max(ts) FROM dated) - INTERVAL 30 DAY
"""

TIME_ANCHORS_SQL = f"""
WITH {_CLEAN}
SELECT max(ts) FILTER (WHERE ts < TIMESTAMP '2011-06-01') AS snapshot_ts, max(ts) AS max_ts FROM dated
"""

CUSTOMER_TIMELINE_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, ts, invoice_no, line_total FROM dated ORDER BY customer_id, ts
"""

PURCHASE_GAPS_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, ts, date_sub('day', lag(ts) OVER (PARTITION BY customer_id ORDER BY ts), ts) AS gap_days
FROM dated
"""

INVOICE_GAPS_SQL = f"""
WITH {_CLEAN},
invoices AS (SELECT customer_id, invoice_no, min(ts) AS ts FROM dated GROUP BY customer_id, invoice_no)
SELECT customer_id, invoice_no, ts,
       date_sub('day', lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, invoice_no), ts) AS gap_days
FROM invoices
"""

PERIOD_SUMMARY_SQL = f"""
WITH {_CLEAN},
edge AS (SELECT max(ts) - INTERVAL 30 DAY AS start FROM dated),
tagged AS (
    SELECT 'calibration' AS period, invoice_no, customer_id, spend FROM dated WHERE ts < TIMESTAMP '2011-06-01'
    UNION ALL
    SELECT 'holdout', invoice_no, customer_id, spend FROM dated WHERE ts >= TIMESTAMP '2011-06-01'
    UNION ALL
    SELECT 'recent', invoice_no, customer_id, spend FROM dated, edge WHERE ts >= edge.start
),
periods AS (SELECT * FROM (VALUES ('calibration'), ('holdout'), ('recent')) p(period))
SELECT p.period,
       count(t.period)::BIGINT AS lines,
       count(DISTINCT t.invoice_no)::BIGINT AS invoices,
       count(DISTINCT t.customer_id)::BIGINT AS customers,
       coalesce(sum(t.spend)::DOUBLE, 0.0) AS spend
FROM periods p LEFT JOIN tagged t USING (period)
GROUP BY p.period
"""

EXPORT_CUSTOMER_FEATURES_SQL = f"""{_features()}
SELECT {_FEATURE_SELECT} FROM valued
"""

CALIBRATION_ONLY_FEATURES_SQL = f"""{_features("calibration")}
SELECT {_FEATURE_SELECT} FROM valued
"""


def _feature_subset(*cols: str) -> str:
    return f"""{_features()}
SELECT customer_id, {", ".join(cols)} FROM valued
"""


CUSTOMER_RECENCY_SQL = _feature_subset("recency_days")
CUSTOMER_FREQUENCY_SQL = _feature_subset("frequency")
CUSTOMER_MONETARY_SQL = _feature_subset("monetary")
AVG_ORDER_VALUE_SQL = _feature_subset("avg_order_value")
CUSTOMER_AGE_DAYS_SQL = _feature_subset("customer_age_days")
ORDER_PER_DAY_SQL = _feature_subset("customer_age_days", "order_per_day")
HEURISTIC_CLV_SQL = _feature_subset("heuristic_clv")
PROJECTED_CLV_SQL = _feature_subset("order_per_day", "projected_clv")
MEAN_PURCHASE_GAP_SQL = _feature_subset("avg_days_between_orders")
RECENT_FREQUENCY_SQL = _feature_subset("recent_frequency")
RECENT_MONETARY_SQL = _feature_subset("recent_monetary")

FEATURE_PREVIEW_SQL = f"""{_features()}
SELECT {_FEATURE_SELECT} FROM valued ORDER BY customer_id LIMIT 5
"""

TOP_PROJECTED_CUSTOMERS_SQL = f"""{_features()}
SELECT CAST(row_number() OVER (ORDER BY projected_clv DESC, customer_id) AS INTEGER) AS rank,
       customer_id, projected_clv
FROM valued ORDER BY projected_clv DESC, customer_id LIMIT 10
"""

BUILD_HOLDOUT_TRAINING_SET_SQL = f"""{_features()}
SELECT customer_id, recency_days, frequency, monetary, avg_order_value, heuristic_clv,
       customer_age_days, avg_days_between_orders, holdout_value
FROM valued WHERE has_holdout
"""

HOLDOUT_TRAINING_SET_WITH_ZEROS_SQL = f"""{_features()}
SELECT customer_id, recency_days, frequency, monetary, avg_order_value, heuristic_clv,
       customer_age_days, avg_days_between_orders, holdout_value
FROM valued
"""

POPULATION_RATES_SQL = f"""{_features()}
SELECT count(*)::BIGINT AS customers,
       sum(frequency)::DOUBLE / nullif(count(*), 0)::DOUBLE AS purchase_frequency,
       (count(*) FILTER (WHERE frequency > 1))::DOUBLE / nullif(count(*), 0)::DOUBLE AS repeat_rate,
       1.0 - (count(*) FILTER (WHERE frequency > 1))::DOUBLE / nullif(count(*), 0)::DOUBLE AS churn_rate
FROM valued
"""

FIRST_PURCHASE_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, min(ts) AS first_purchase_ts FROM dated GROUP BY customer_id
"""

HOLDOUT_VALUE_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, sum(spend)::DOUBLE AS holdout_value FROM dated
WHERE ts >= TIMESTAMP '2011-06-01' GROUP BY customer_id
"""

MEAN_INVOICE_GAP_SQL = f"""{_features()},
invoices AS (SELECT customer_id, invoice_no, min(ts) AS ts FROM dated GROUP BY customer_id, invoice_no),
invoice_gaps AS (
    SELECT customer_id, date_sub('day', lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, invoice_no), ts) AS gap
    FROM invoices
),
means AS (SELECT customer_id, avg(gap) AS avg_days_between_invoices FROM invoice_gaps GROUP BY customer_id)
SELECT v.customer_id, m.avg_days_between_invoices FROM valued v LEFT JOIN means m USING (customer_id)
"""

IMPUTE_MEAN_GAP_SQL = f"""{_features()}
SELECT customer_id,
       coalesce(avg_days_between_orders, (SELECT avg(avg_days_between_orders) FROM valued)) AS avg_days_between_orders
FROM valued
"""

TRAIN_TEST_SPLIT_CUSTOMERS_SQL = f"""{_features()}
SELECT customer_id,
       CASE WHEN ('0x' || substr(md5('42:' || customer_id::VARCHAR), 1, 8))::UBIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM valued
"""

STANDARDIZE_FEATURES_SQL = f"""{_features()},
split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || customer_id::VARCHAR), 1, 8))::UBIGINT % 100 < 20
                   THEN 'test' ELSE 'train' END AS split
    FROM valued
),
stats AS (
    SELECT {", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in (
        "recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days",
        "order_per_day", "recent_frequency", "recent_monetary"))}
    FROM split WHERE split = 'train'
)
SELECT customer_id, split,
       {", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c}::DOUBLE - m_{c}) / s_{c} END AS {c}" for c in (
        "recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days",
        "order_per_day", "recent_frequency", "recent_monetary"))}
FROM split, stats
"""

# -- prediction exports -------------------------------------------------------------

TOP_PREDICTED_CUSTOMERS_SQL = """
SELECT export_id, rank, customer_id, predicted_clv FROM (
    SELECT export_id, customer_id, predicted_clv,
           CAST(row_number() OVER (PARTITION BY export_id ORDER BY predicted_clv DESC, customer_id, row_no) AS INTEGER)
               AS rank
    FROM score_exports WHERE customer_id IS NOT NULL
) WHERE rank <= 10
"""

FORMAT_PREDICTED_VALUE_SQL = """
SELECT export_id, row_no, predicted_clv,
       '£' || format('{:,.2f}', round(predicted_clv::DECIMAL(38,10), 2)) AS label
FROM score_exports
"""

_RANGES = """
ranges AS (
    SELECT export_id,
           CASE WHEN min(predicted_clv) = max(predicted_clv) THEN min(predicted_clv) - 0.5 ELSE min(predicted_clv) END AS lo,
           CASE WHEN min(predicted_clv) = max(predicted_clv) THEN max(predicted_clv) + 0.5 ELSE max(predicted_clv) END AS hi
    FROM score_exports GROUP BY export_id
),
widths AS (SELECT export_id, lo, (hi - lo) / 30.0 AS width FROM ranges)"""

PREDICTED_VALUE_HISTOGRAM_SQL = f"""
WITH {_RANGES},
guess AS (
    SELECT e.export_id, e.predicted_clv AS v, w.lo, w.width,
           least(greatest(CAST(floor((e.predicted_clv - w.lo) / w.width) AS INTEGER) + 1, 1), 30) AS g
    FROM score_exports e JOIN widths w USING (export_id)
),
placed AS (
    SELECT export_id,
           CASE WHEN v < lo + (g - 1)::DOUBLE * width THEN g - 1
                WHEN g < 30 AND v >= lo + g::DOUBLE * width THEN g + 1
                ELSE g END AS bin
    FROM guess
),
counts AS (SELECT export_id, bin, count(*) AS n FROM placed GROUP BY export_id, bin),
bins AS (SELECT w.export_id, w.lo, w.width, b.bin FROM widths w, range(1, 31) b(bin))
SELECT b.export_id, CAST(b.bin AS INTEGER) AS bin,
       b.lo + (b.bin - 1)::DOUBLE * b.width AS bin_lo,
       b.lo + b.bin::DOUBLE * b.width AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins b LEFT JOIN counts c ON b.export_id = c.export_id AND b.bin = c.bin
"""

PREDICTED_VALUE_DENSITY_SQL = """
WITH stats AS (
    SELECT export_id, count(*) AS n, min(predicted_clv) AS lo, max(predicted_clv) AS hi,
           stddev_samp(predicted_clv) AS sd
    FROM score_exports GROUP BY export_id
    HAVING count(*) >= 2 AND max(predicted_clv) > min(predicted_clv)
),
params AS (
    SELECT *, sd * pow(n::DOUBLE, -0.2) AS h, (hi - lo) / 199.0 AS step FROM stats WHERE sd > 0
),
grid AS (SELECT p.*, g.point FROM params p, range(0, 200) g(point)),
sums AS (
    SELECT g.export_id, g.point,
           sum(exp(-(((g.lo + g.point::DOUBLE * g.step) - e.predicted_clv) / g.h)
                   * (((g.lo + g.point::DOUBLE * g.step) - e.predicted_clv) / g.h) / 2.0)) AS k
    FROM grid g JOIN score_exports e USING (export_id)
    GROUP BY g.export_id, g.point
)
SELECT s.export_id, CAST(s.point AS INTEGER) AS point, p.lo + s.point::DOUBLE * p.step AS x,
       s.k / (p.n::DOUBLE * p.h * sqrt(2.0 * pi())) * (p.n::DOUBLE * (p.hi - p.lo) / 30.0) AS scaled
FROM sums s JOIN params p USING (export_id)
"""

VALUE_VS_RECENCY_SQL = """
SELECT export_id, row_no, customer_id, recency_days, predicted_clv, frequency, monetary FROM score_exports
"""

EXPORT_PREDICTION_SUMMARY_SQL = """
SELECT export_id, max(model_name) AS model_name, count(*)::BIGINT AS rows,
       count(DISTINCT customer_id)::BIGINT AS customers,
       avg(predicted_clv) AS mean, stddev_samp(predicted_clv) AS std,
       min(predicted_clv) AS min, max(predicted_clv) AS max,
       avg(CASE WHEN predicted_clv < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM score_exports GROUP BY export_id
"""

EXPORT_PREDICTIONS_CSV_SQL = """
SELECT DISTINCT export_id, row_no, customer_id, recency_days, frequency, monetary, avg_order_value,
       customer_age_days, order_per_day, recent_frequency, recent_monetary, predicted_clv
FROM score_exports
"""

# -- profiles -------------------------------------------------------------------------

NUMERIC_SUMMARY_INVOICE_LINES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max
FROM invoice_lines"""
    for c in ("quantity", "unit_price", "customer_id")
)

_RAW_TYPES = (
    ("invoice_no", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "string"),
    ("unit_price", "double"),
    ("customer_id", "bigint"),
    ("country", "string"),
    ("received_ts", "timestamp_ntz"),
)

COLUMN_PROFILE_INVOICE_LINES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{c}' AS column_name, '{t}' AS data_type,
       count({c})::BIGINT AS non_null, count(*)::BIGINT AS rows
FROM invoice_lines {cond}"""
    for stage, cond in (("raw", ""), ("with_customer", "WHERE customer_id IS NOT NULL"))
    for c, t in _RAW_TYPES
)

_FEATURE_TYPES = (
    ("customer_id", "bigint"),
    ("recency_days", "bigint"),
    ("frequency", "bigint"),
    ("monetary", "double"),
    ("avg_order_value", "double"),
    ("heuristic_clv", "double"),
    ("customer_age_days", "bigint"),
    ("avg_days_between_orders", "double"),
    ("recent_frequency", "bigint"),
    ("recent_monetary", "double"),
    ("order_per_day", "double"),
    ("projected_clv", "double"),
)

COLUMN_PROFILE_CUSTOMER_FEATURES_SQL = f"""{_features()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null, count(*)::BIGINT AS rows FROM valued"
    for c, t in _FEATURE_TYPES
)

LINES_PER_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS lines FROM invoice_lines WHERE country IS NOT NULL
GROUP BY country ORDER BY lines DESC, country
"""

LINES_PER_INVOICE_SQL = """
SELECT invoice_no, count(*)::BIGINT AS lines FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY invoice_no ORDER BY lines DESC, invoice_no
"""

_CORR_COLUMNS = (
    "recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days",
    "avg_days_between_orders", "heuristic_clv", "holdout_value",
)

FEATURE_CORRELATION_MATRIX_SQL = f"""{_features()},
labelled AS (SELECT * FROM valued WHERE has_holdout),
long AS (
    {" UNION ALL ".join(f"SELECT customer_id, '{c}' AS col, {c}::DOUBLE AS v FROM labelled" for c in _CORR_COLUMNS)}
),
pairs AS (
    SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b USING (customer_id)
),
stats AS (
    SELECT col_a, col_b, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
    FROM pairs GROUP BY col_a, col_b
)
SELECT col_a, col_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS corr
FROM stats
"""

RESOLVE_WHAT_IF_ENTRIES_SQL = """
WITH unique_entries AS (SELECT DISTINCT ON (entry_id) * FROM what_if_entries ORDER BY entry_id),
filled AS (
    SELECT entry_id,
           coalesce(recency_days, 10) AS recency_days, coalesce(frequency, 10) AS frequency,
           coalesce(monetary, 100.0) AS monetary, coalesce(avg_order_value, 100.0) AS avg_order_value,
           coalesce(customer_age_days, 10) AS customer_age_days, coalesce(order_per_day, 100.0) AS order_per_day,
           coalesce(recent_frequency, 10) AS recent_frequency, coalesce(recent_monetary, 100.0) AS recent_monetary
    FROM unique_entries
),
judged AS (
    SELECT *, (recency_days < 0 OR frequency < 0 OR monetary < 0 OR avg_order_value < 0 OR customer_age_days < 0
               OR order_per_day < 0 OR recent_frequency < 0 OR recent_monetary < 0) AS negative
    FROM filled
)
SELECT entry_id, CASE WHEN negative THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN NOT negative THEN recency_days END::BIGINT AS recency_days,
       CASE WHEN NOT negative THEN frequency END::BIGINT AS frequency,
       CASE WHEN NOT negative THEN monetary END::DOUBLE AS monetary,
       CASE WHEN NOT negative THEN avg_order_value END::DOUBLE AS avg_order_value,
       CASE WHEN NOT negative THEN customer_age_days END::BIGINT AS customer_age_days,
       CASE WHEN NOT negative THEN order_per_day END::DOUBLE AS order_per_day,
       CASE WHEN NOT negative THEN recent_frequency END::BIGINT AS recent_frequency,
       CASE WHEN NOT negative THEN recent_monetary END::DOUBLE AS recent_monetary
FROM judged
"""

RFM_SEGMENTS_SQL = f"""
WITH {_CLEAN},
customers AS (
    SELECT customer_id, date_sub('day', max(ts), (SELECT max(ts) FROM dated)) AS recency_days,
           count(DISTINCT invoice_no) AS frequency, CAST(round(sum(spend), 4) AS DOUBLE) AS monetary
    FROM dated GROUP BY customer_id
),
scored AS (
    SELECT *,
           CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
    FROM customers
)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score >= 3 THEN 'Other'
               WHEN f_score >= 3 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM scored
"""

COHORT_VALUE_CURVES_SQL = f"""
WITH {_CLEAN},
starts AS (SELECT customer_id, date_trunc('month', min(ts)) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM starts GROUP BY cohort),
grid AS (
    SELECT cohort, customers, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(ts) FROM dated)) + 1)) AS INTEGER) AS month_no
    FROM sizes
),
sales AS (SELECT cohort, date_diff('month', cohort, ts) AS since, customer_id, spend FROM dated JOIN starts USING (customer_id))
SELECT CAST(g.cohort AS DATE) AS cohort, month_no, customers,
       count(DISTINCT customer_id) FILTER (WHERE since = month_no) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE since = month_no) / customers AS retention,
       coalesce(CAST(sum(spend) FILTER (WHERE since = month_no) AS DOUBLE), 0) AS spend,
       CAST(sum(spend) AS DOUBLE) / customers AS value_per_customer
FROM grid g JOIN sales s ON s.cohort = g.cohort AND s.since <= g.month_no
GROUP BY g.cohort, month_no, customers
"""

ENTRY_PRODUCT_VALUE_SQL = f"""
WITH {_CLEAN},
entries AS (
    SELECT customer_id, min(ts) AS entry FROM dated GROUP BY customer_id
    HAVING min(ts) + INTERVAL 90 DAY <= (SELECT max(ts) FROM dated)
),
followed AS (
    SELECT e.customer_id, entry, count(spend) > 0 AS again, coalesce(sum(spend), 0) AS value
    FROM entries e LEFT JOIN dated d ON d.customer_id = e.customer_id AND ts > entry AND ts < entry + INTERVAL 90 DAY
    GROUP BY e.customer_id, entry
),
bought AS (
    SELECT DISTINCT f.customer_id, stock_code, again, value
    FROM followed f JOIN dated d ON d.customer_id = f.customer_id AND d.ts = f.entry
)
SELECT stock_code, count(*) AS customers, avg(CAST(again AS INTEGER)) AS repeat_rate, CAST(sum(value) AS DOUBLE) / count(*) AS mean_later_value
FROM bought GROUP BY stock_code
"""
