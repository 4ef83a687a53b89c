"""Reference SQL (DuckDB dialect) for the deterministic jobs, used by the tests.

Each constant is one SELECT over the input tables registered as views under
their names (customer_feed, transaction_feed, deal_feed, preload_products,
preload_deals, segment_snapshot, prediction_snapshot). The statements restate
the rules of each job independently of the Spark code: cleaning with window
functions, the batch-by-batch load as a closed form over all batches (first
arrival gives the key and fixed fields, the latest batch gives updatable
fields, the earliest loaded batch gives each fact).
"""

from __future__ import annotations

from cartlens.functions.parsing import NULL_TOKENS, WHITESPACE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _title(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
        rf"regexp_extract_all({c}, '(\p{{L}}+|\P{{L}}+)', 1), lambda x: CASE WHEN regexp_matches(x, '^\p{{L}}') "
        f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END"
    )


def _date(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d')::DATE END"


def _num(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END"


def _dec(c: str, p: int, s: int) -> str:
    t = _strip(c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,12)), {s}) AS DECIMAL({p},{s})) END"


def _cents(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _round_ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero to an integer, in exact integer arithmetic."""
    return f"((CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _rate(part: str, whole: str) -> str:
    return f"({_round_ratio(f'10000 * ({part})', whole)} / 100.0)"


def _mean_cents(cents: str, n: str) -> str:
    return f"CAST({_round_ratio(cents, n)} / 100.0 AS DECIMAL(18,2))"


_C_TEXT = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country", "signup_date", "segment"]
_T_TEXT = [
    "transaction_id", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price", "discount",
    "transaction_date", "deal_id", "return_flag",
]
_D_TEXT = ["deal_id", "deal_name", "discount_percent", "start_date", "end_date", "category", "min_purchase"]


def _extract(table: str, cols: list[str]) -> str:
    return "SELECT feed_line, batch_no, " + ", ".join(f"{_nt(c)} AS {c}" for c in cols) + f" FROM {table}"


EXTRACT_CUSTOMER_FEED_SQL = _extract("customer_feed", _C_TEXT)
EXTRACT_TRANSACTION_FEED_SQL = _extract("transaction_feed", _T_TEXT)
EXTRACT_DEAL_FEED_SQL = _extract("deal_feed", _D_TEXT)

_NORMALIZED = (
    "SELECT feed_line, batch_no, customer_id, "
    + ", ".join(f"{_title(_strip(c))} AS {c}" for c in ["first_name", "last_name"])
    + f", lower({_strip('email')}) AS email, phone, "
    + ", ".join(f"{_title(_strip(c))} AS {c}" for c in ["city", "state", "country"])
    + f", {_date('signup_date')} AS signup_date, {_title(_strip('segment'))} AS segment FROM cx"
)

_RETURN_FLAG = (
    "CASE WHEN return_flag IS NULL THEN false "
    f"WHEN {_num('return_flag')} IS NOT NULL THEN {_num('return_flag')} <> 0 "
    f"WHEN lower({_strip('return_flag')}) = 'true' THEN true "
    f"WHEN lower({_strip('return_flag')}) = 'false' THEN false "
    "ELSE error('unreadable return_flag') END"
)

_COERCED = (
    "SELECT feed_line, batch_no, transaction_id, customer_id, product_id, product_name, category, "
    f"coalesce(TRY_CAST(trunc(({_num("quantity")})) AS INTEGER), 1) AS quantity, "
    f"coalesce({_num('unit_price')}, 0.0) AS unit_price, coalesce({_num('discount')}, 0.0) AS discount, "
    f"{_date('transaction_date')} AS transaction_date, deal_id, {_RETURN_FLAG} AS return_flag FROM tx"
)

_AMOUNTS = (
    "SELECT *, CAST(g AS DECIMAL(18,2)) AS gross_amount, CAST(d AS DECIMAL(18,2)) AS discount_amount, "
    "CASE WHEN return_flag THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(" + _cents("g - d") + " AS DECIMAL(18,2)) END AS net_amount "
    "FROM (SELECT *, " + _cents("g0 * discount") + " AS d FROM (SELECT *, " + _cents("quantity * unit_price") + " AS g0, "
    + _cents("quantity * unit_price") + " AS g FROM co))"
)

_DEALS_TYPED = (
    f"SELECT feed_line, batch_no, deal_id, {_strip('deal_name')} AS deal_name, "
    f"coalesce({_dec('discount_percent', 5, 2)}, 0::DECIMAL(5,2)) AS discount_percent, "
    f"{_date('start_date')} AS start_date, {_date('end_date')} AS end_date, category, "
    f"coalesce({_dec('min_purchase', 18, 2)}, 0::DECIMAL(18,2)) AS min_purchase FROM dx"
)

# Cleaning of one extract; ``{scope}`` is 'batch_no' for per-batch cleaning or a constant for the whole feeds.
_CLEAN_TEMPLATE = """
cx AS ({ec}), tx AS ({et}), dx AS ({ed}),
nc AS ({norm}),
cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {scope}, customer_id ORDER BY batch_no, feed_line) AS rn
       FROM nc WHERE customer_id IS NOT NULL AND email IS NOT NULL) WHERE rn = 1),
dt AS ({deals}),
cd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {scope}, deal_id ORDER BY batch_no, feed_line) AS rn FROM dt) WHERE rn = 1),
co AS ({coerced}),
am AS ({amounts}),
kt AS (SELECT am.* EXCLUDE (deal_id, g0, g, d), cd.deal_id AS deal_id FROM am
       LEFT JOIN cd ON cd.deal_id = am.deal_id AND cd.{scope} = am.{scope}
       WHERE am.transaction_id IS NOT NULL AND am.customer_id IS NOT NULL AND am.transaction_date IS NOT NULL
         AND EXISTS (SELECT 1 FROM cc WHERE cc.customer_id = am.customer_id AND cc.{scope} = am.{scope})),
ct AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {scope}, transaction_id ORDER BY batch_no, feed_line) AS rn FROM kt) WHERE rn = 1)
"""


def _clean(scope: str) -> str:
    return _CLEAN_TEMPLATE.format(
        ec=EXTRACT_CUSTOMER_FEED_SQL, et=EXTRACT_TRANSACTION_FEED_SQL, ed=EXTRACT_DEAL_FEED_SQL,
        norm=_NORMALIZED, deals=_DEALS_TYPED, coerced=_COERCED, amounts=_AMOUNTS, scope=scope,
    )


# Whole feeds as one extract: a constant scope column is added to every feed row.
_WHOLE = _clean("batch_no").replace("PARTITION BY batch_no,", "PARTITION BY").replace(
    "AND cd.batch_no = am.batch_no", ""
).replace("AND cc.batch_no = am.batch_no", "")
_PER_BATCH = _clean("batch_no")

_TX_COLUMNS = (
    "feed_line, batch_no, transaction_id, customer_id, product_id, product_name, category, quantity, unit_price, "
    "discount, transaction_date, deal_id, return_flag, gross_amount, discount_amount, net_amount"
)

NORMALIZE_CUSTOMERS_SQL = "WITH " + _WHOLE + " SELECT * FROM nc"
CLEAN_CUSTOMERS_SQL = (
    "WITH " + _WHOLE + " SELECT feed_line, batch_no, customer_id, first_name, last_name, email, phone, city, state, "
    "country, signup_date, segment FROM cc"
)
CLEAN_DEALS_SQL = (
    "WITH " + _WHOLE + " SELECT deal_id, deal_name, discount_percent, start_date, end_date, category, min_purchase FROM cd"
)
COERCE_TRANSACTIONS_SQL = "WITH " + _WHOLE + " SELECT * FROM co"
TRANSACTION_AMOUNTS_SQL = (
    "WITH " + _WHOLE + " SELECT feed_line, transaction_id, gross_amount, discount_amount, net_amount FROM am"
)
CLEAN_TRANSACTIONS_SQL = "WITH " + _WHOLE + f" SELECT {_TX_COLUMNS} FROM ct"

_CALENDAR = (
    "day(full_date)::INT AS day, month(full_date)::INT AS month, strftime(full_date, '%B') AS month_name, "
    "quarter(full_date)::INT AS quarter, year(full_date)::INT AS year, (isodow(full_date) - 1)::INT AS day_of_week, "
    "strftime(full_date, '%A') AS day_name, isodow(full_date) >= 6 AS is_weekend"
)

DATE_DIMENSION_SQL = (
    "WITH " + _WHOLE + ", b AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM ct), "
    "days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS full_date FROM b WHERE lo IS NOT NULL) "
    f"SELECT full_date, {_CALENDAR} FROM days"
)

PRODUCT_DIMENSION_SQL = (
    "WITH " + _WHOLE + " SELECT product_id, product_name, category, "
    "CAST(round(CAST(unit_price AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS unit_price FROM ("
    "SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no, feed_line) AS rn FROM ct "
    "WHERE product_id IS NOT NULL) WHERE rn = 1"
)

ETL_ROW_COUNTS_SQL = (
    "WITH " + _PER_BATCH + """,
c AS (SELECT batch_no, count(*) AS extracted, count(*) FILTER (WHERE customer_id IS NULL OR email IS NULL) AS mk FROM nc GROUP BY 1),
ck AS (SELECT batch_no, count(*) AS kept FROM cc GROUP BY 1),
d AS (SELECT batch_no, count(*) AS extracted FROM dx GROUP BY 1),
dk AS (SELECT batch_no, count(*) AS kept FROM cd GROUP BY 1),
t AS (SELECT batch_no, count(*) AS extracted,
             count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL) AS mk
      FROM co GROUP BY 1),
tk AS (SELECT batch_no, count(*) AS kept FROM ct GROUP BY 1)
SELECT 'customers' AS feed, c.batch_no, c.extracted, c.mk AS dropped_missing_keys,
       c.extracted - c.mk - coalesce(ck.kept, 0) AS dropped_other, coalesce(ck.kept, 0) AS kept
FROM c LEFT JOIN ck USING (batch_no)
UNION ALL
SELECT 'deals', d.batch_no, d.extracted, 0, d.extracted - coalesce(dk.kept, 0), coalesce(dk.kept, 0)
FROM d LEFT JOIN dk USING (batch_no)
UNION ALL
SELECT 'transactions', t.batch_no, t.extracted, t.mk, t.extracted - t.mk - coalesce(tk.kept, 0), coalesce(tk.kept, 0)
FROM t LEFT JOIN tk USING (batch_no)"""
)

# The warehouse after batches 1..n, as a closed form over the per-batch cleaned frames.
_WAREHOUSE = _PER_BATCH + """,
-- customers: key and fixed fields from the first arrival, names/email/tier from the latest batch
c_first AS (SELECT *, row_number() OVER (ORDER BY batch_no, feed_line) AS customer_key FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_no, feed_line) AS r FROM cc) WHERE r = 1),
c_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC) AS r FROM cc) WHERE r = 1),
dim_customers AS (SELECT f.customer_key, f.customer_id, l.first_name, l.last_name, l.email, f.phone, f.city, f.state,
    f.country, l.segment, f.signup_date FROM c_first f JOIN c_last l USING (customer_id)),
-- deals: seeds keep keys 1..m in id order; new ids follow in arrival order
d_seed AS (SELECT *, row_number() OVER (ORDER BY deal_id) AS deal_key FROM preload_deals),
d_b AS (SELECT * FROM cd WHERE deal_id IS NOT NULL),
d_new AS (SELECT *, (SELECT count(*) FROM d_seed) + row_number() OVER (ORDER BY batch_no, feed_line) AS deal_key FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY batch_no, feed_line) AS r FROM d_b
    WHERE deal_id NOT IN (SELECT deal_id FROM d_seed)) WHERE r = 1),
d_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY batch_no DESC) AS r FROM d_b) WHERE r = 1),
d_fixed AS (SELECT deal_key, deal_id, deal_name, discount_percent, start_date, end_date, category,
                   CAST(min_purchase AS DECIMAL(18,2)) AS min_purchase FROM d_seed
            UNION ALL SELECT deal_key, deal_id, deal_name, discount_percent, start_date, end_date, category, min_purchase FROM d_new),
dim_deals AS (SELECT f.deal_key, f.deal_id, coalesce(l.deal_id IS NOT NULL, false) AS seen,
    CASE WHEN l.deal_id IS NOT NULL THEN l.deal_name ELSE f.deal_name END AS deal_name,
    CASE WHEN l.deal_id IS NOT NULL THEN l.discount_percent ELSE f.discount_percent END AS discount_percent,
    f.start_date, f.end_date, f.category, f.min_purchase FROM d_fixed f LEFT JOIN d_last l USING (deal_id)),
-- products: first cleaned row per batch; seeds keep keys 1..m; the latest batch gives name, category, price
p_batch AS (SELECT * FROM (SELECT batch_no, feed_line, product_id, product_name, category,
        CAST(round(CAST(unit_price AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS unit_price,
        row_number() OVER (PARTITION BY batch_no, product_id ORDER BY feed_line) AS r
    FROM ct WHERE product_id IS NOT NULL) WHERE r = 1),
p_seed AS (SELECT *, row_number() OVER (ORDER BY product_id) AS product_key FROM preload_products),
p_new AS (SELECT *, (SELECT count(*) FROM p_seed) + row_number() OVER (ORDER BY batch_no, feed_line) AS product_key FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no, feed_line) AS r2 FROM p_batch
    WHERE product_id NOT IN (SELECT product_id FROM p_seed)) WHERE r2 = 1),
p_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no DESC) AS r3 FROM p_batch) WHERE r3 = 1),
p_keys AS (SELECT product_key, product_id, product_name, category, CAST(unit_price AS DECIMAL(18,2)) AS unit_price FROM p_seed
           UNION ALL SELECT product_key, product_id, product_name, category, unit_price FROM p_new),
dim_products AS (SELECT k.product_key, k.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.product_name ELSE k.product_name END AS product_name,
    CASE WHEN l.product_id IS NOT NULL THEN l.category ELSE k.category END AS category,
    CASE WHEN l.product_id IS NOT NULL THEN l.unit_price ELSE k.unit_price END AS unit_price
    FROM p_keys k LEFT JOIN p_last l USING (product_id)),
-- dates: each batch covers its first..last sale date; a date belongs to the first batch covering it
b_range AS (SELECT batch_no, min(transaction_date) AS lo, max(transaction_date) AS hi FROM ct GROUP BY 1),
b_days AS (SELECT batch_no, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS full_date FROM b_range),
d_first AS (SELECT full_date, min(batch_no) AS batch_no FROM b_days GROUP BY 1),
dim_dates AS (SELECT row_number() OVER (ORDER BY batch_no, full_date) AS date_key, full_date, """ + _CALENDAR + """ FROM d_first),
-- facts: the earliest batch whose cleaned row has a product
f_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no) AS r4
    FROM ct WHERE product_id IS NOT NULL) WHERE r4 = 1),
facts AS (SELECT transaction_id, customer_id, product_id, transaction_date, deal_id, quantity,
    CAST(round(CAST(unit_price AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS unit_price,
    CAST(round(CAST(discount AS DECIMAL(38,12)), 4) AS DECIMAL(5,4)) AS discount,
    gross_amount, discount_amount, net_amount, return_flag FROM f_rows),
sales AS (SELECT * FROM facts WHERE NOT return_flag),
fp AS (SELECT f.*, p.product_name AS p_name, p.category AS p_category FROM facts f JOIN dim_products p USING (product_id))
"""

WAREHOUSE_ETL_RUN_SQL = "WITH " + _WAREHOUSE + " SELECT * FROM facts"
UPSERT_CUSTOMERS_SQL = "WITH " + _WAREHOUSE + " SELECT * FROM dim_customers"
UPSERT_DEALS_SQL = "WITH " + _WAREHOUSE + " SELECT * EXCLUDE (seen) FROM dim_deals"
UPSERT_PRODUCTS_SQL = "WITH " + _WAREHOUSE + " SELECT * FROM dim_products"
APPEND_DATES_SQL = "WITH " + _WAREHOUSE + " SELECT * FROM dim_dates"

_RFM_BASE = """rb AS (SELECT s.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.segment,
    max(s.transaction_date) AS last_purchase_date, (DATE '{as_of}' - max(s.transaction_date))::INT AS recency_days,
    count(*) AS frequency, CAST(sum(s.net_amount) AS DECIMAL(18,2)) AS monetary
    FROM sales s JOIN dim_customers c USING (customer_id) GROUP BY s.customer_id, c.first_name, c.last_name, c.segment)"""

AS_OF_TEXT = "2026-07-01"


def _bucket(k: str, n: str) -> str:
    return f"CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, (5 * ({k} - 1) + {n} - 2) // ({n} - 1)) END"


_RFM_SCORES = _RFM_BASE + """,
rs AS (SELECT *, 6 - """ + _bucket("rank() OVER (ORDER BY recency_days)", "count(*) OVER ()") + """ AS r_score,
    """ + _bucket("row_number() OVER (ORDER BY frequency, customer_id)", "count(*) OVER ()") + """ AS f_score,
    """ + _bucket("row_number() OVER (ORDER BY monetary, customer_id)", "count(*) OVER ()") + """ AS m_score FROM rb),
rfm AS (SELECT *, r_score + f_score + m_score AS rfm_score FROM rs),
seg AS (SELECT *, CASE WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising' WHEN r_score >= 3 AND f_score >= 3 THEN 'Potential Loyalists'
    WHEN r_score = 2 THEN 'At Risk' WHEN r_score = 1 AND f_score >= 3 THEN 'Cannot Lose Them' WHEN r_score = 1 THEN 'Lost'
    ELSE 'Needs Attention' END AS segment_label,
    CASE WHEN recency_days > 120 OR rfm_score <= 5 THEN 'High' WHEN recency_days > 60 OR rfm_score <= 9 THEN 'Medium'
    ELSE 'Low' END AS churn_risk FROM rfm)"""


def _w(body: str) -> str:
    return "WITH " + _WAREHOUSE + ", " + body.format(as_of=AS_OF_TEXT)


RFM_BASE_SQL = _w(_RFM_BASE + " SELECT * FROM rb")
RECENCY_SCORE_SQL = _w(_RFM_SCORES + " SELECT customer_id, recency_days, r_score FROM rfm")
FREQUENCY_MONETARY_SCORES_SQL = _w(_RFM_SCORES + " SELECT customer_id, frequency, monetary, f_score, m_score FROM rfm")
RFM_SCORES_SQL = _w(_RFM_SCORES + " SELECT * FROM rfm")
SEGMENT_LABELS_SQL = _w(_RFM_SCORES + " SELECT customer_id, r_score, f_score, rfm_score, segment_label FROM seg")
CHURN_RISK_RULES_SQL = _w(_RFM_SCORES + " SELECT customer_id, recency_days, rfm_score, churn_risk FROM seg")
RFM_SEGMENT_COUNTS_SQL = _w(
    _RFM_SCORES + " SELECT segment_label, count(*) AS customer_count FROM seg GROUP BY 1 ORDER BY 2 DESC, 1"
)
RFM_SEGMENTATION_RUN_SQL = _w(
    _RFM_SCORES + " SELECT customer_id, recency_days, frequency, monetary, rfm_score, segment_label, churn_risk, "
    "TIMESTAMP '2026-07-01 00:00:00' AS computed_at FROM seg"
)

_LABELS = """lb AS (SELECT customer_id, max(transaction_date) AS last_purchase_date,
    (DATE '{as_of}' - max(transaction_date))::INT AS recency, count(*) AS frequency,
    CAST(sum(net_amount) AS DECIMAL(18,2)) AS monetary, count(DISTINCT deal_id) AS deal_count,
    CASE WHEN (DATE '{as_of}' - max(transaction_date)) > 90 THEN 1 ELSE 0 END AS churn_label
    FROM sales GROUP BY customer_id)"""

CHURN_LABELS_SQL = _w(_LABELS + " SELECT * FROM lb")
CHURN_TRAINING_SET_RUN_SQL = _w(_LABELS + " SELECT * EXCLUDE (last_purchase_date) FROM lb")
CLASS_BALANCE_SQL = _w(
    _LABELS + " SELECT count(*) AS total, count(*) FILTER (WHERE churn_label = 1) AS churned, "
    "count(*) FILTER (WHERE churn_label = 0) AS retained FROM lb"
)
FEATURE_MATRIX_SQL = _w(
    _LABELS + " SELECT customer_id, churn_label, [recency::DOUBLE, frequency::DOUBLE, monetary::DOUBLE, "
    "deal_count::DOUBLE] AS features FROM lb"
)
HOLDOUT_METRICS_SQL = _w(
    _LABELS + """, sc AS (SELECT churn_label AS y, least(1.0, greatest(0.0, recency / 180.0)) AS p FROM lb),
    pr AS (SELECT y, p, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS yhat FROM sc),
    pos AS (SELECT p FROM pr WHERE y = 1), neg AS (SELECT p FROM pr WHERE y = 0),
    a AS (SELECT (SELECT count(*) FROM pos) AS np, (SELECT count(*) FROM neg) AS nn,
        (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0 END) FROM pos, neg) AS wins)
    SELECT (SELECT count(*) FROM pr) AS rows,
        (SELECT """ + _rate("count(*) FILTER (WHERE yhat = y)", "count(*)") + """ FROM pr)::DOUBLE AS accuracy,
        CASE WHEN np > 0 AND nn > 0 THEN round(wins / (np * nn), 4) END AS roc_auc FROM a"""
)
SCORING_FEATURES_SQL = _w(
    """x AS (SELECT 1) SELECT c.customer_id,
    CASE WHEN s.last IS NULL THEN 365 ELSE greatest((DATE '{as_of}' - s.last)::INT, 0) END AS recency,
    coalesce(s.frequency, 0) AS frequency, coalesce(s.monetary, 0)::DECIMAL(18,2) AS monetary,
    coalesce(s.deal_count, 0) AS deal_count
    FROM dim_customers c LEFT JOIN (SELECT customer_id, max(transaction_date) AS last, count(*) AS frequency,
        CAST(sum(net_amount) AS DECIMAL(18,2)) AS monetary, count(DISTINCT deal_id) AS deal_count
        FROM sales GROUP BY 1) s USING (customer_id)"""
)


KPIS_LIFETIME_SQL = _w(
    """a AS (SELECT coalesce(sum(net_amount), 0) AS rev, count(*) AS n, sum(discount_amount) AS disc,
        count(*) FILTER (WHERE return_flag) AS ret, CAST(sum(net_amount * 100) AS BIGINT) AS cents FROM facts),
    l AS (SELECT customer_id, max(transaction_date) AS last FROM sales GROUP BY 1),
    b AS (SELECT count(*) AS active, count(*) FILTER (WHERE last < DATE '{as_of}' - 90) AS churned FROM l),
    r AS (SELECT CASE WHEN active > 0 THEN """ + _rate("churned", "active") + """ ELSE 0 END AS churn_rate, * FROM b)
    SELECT CAST(rev AS DECIMAL(18,2)) AS total_revenue, n AS total_orders,
        CASE WHEN n > 0 THEN """ + _mean_cents("cents", "n") + """ ELSE 0 END AS avg_order_value,
        CAST(coalesce(disc, 0) AS DECIMAL(18,2)) AS total_discounts, ret AS total_returns,
        (SELECT count(*) FROM dim_customers) AS total_customers, active AS active_customers,
        churned AS churned_customers, churn_rate::DOUBLE AS churn_rate,
        CASE WHEN active > 0 THEN 100 - churn_rate ELSE 0 END::DOUBLE AS retention_rate
    FROM a, r"""
)

DASHBOARD_KPIS_SQL = _w(
    """a AS (SELECT coalesce(sum(net_amount), 0) AS rev, count(*) AS n, sum(discount_amount) AS disc,
        CAST(sum(net_amount * 100) AS BIGINT) AS cents, count(*) FILTER (WHERE deal_id IS NOT NULL) AS with_deal FROM sales),
    rt AS (SELECT count(*) AS ret FROM facts WHERE return_flag),
    l AS (SELECT customer_id, max(transaction_date) AS last FROM sales GROUP BY 1),
    b AS (SELECT count(*) FILTER (WHERE last >= DATE '{as_of}' - 90) AS active,
                 count(*) FILTER (WHERE last < DATE '{as_of}' - 90) AS churned FROM l),
    c AS (SELECT count(*) AS total, count(*) FILTER (WHERE signup_date >= DATE '{as_of}' - 30) AS new30 FROM dim_customers),
    r AS (SELECT """ + _rate("churned", "greatest(total, 1)") + """ AS churn_rate FROM b, c)
    SELECT CAST(rev AS DECIMAL(18,2)) AS total_revenue, n AS total_orders,
        CASE WHEN n > 0 THEN """ + _mean_cents("cents", "n") + """ ELSE 0 END AS avg_order_value,
        CAST(coalesce(disc, 0) AS DECIMAL(18,2)) AS total_discounts, ret AS total_returns, total AS total_customers,
        active AS active_customers, churned AS churned_customers, churn_rate::DOUBLE AS churn_rate,
        (100 - churn_rate)::DOUBLE AS retention_rate,
        CASE WHEN n > 0 THEN """ + _rate("with_deal", "n") + """ ELSE 0 END::DOUBLE AS deal_participation,
        new30 AS new_customers_30d
    FROM a, rt, b, c, r"""
)

MONTHLY_REVENUE_SQL = _w(
    """m AS (SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
        sum(net_amount) AS revenue, count(*) AS orders FROM sales GROUP BY 1, 2)
    SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
        strftime(make_date(year, month, 1), '%B') || ' ' || year AS label,
        CAST(revenue AS DECIMAL(18,2)) AS revenue, orders FROM m ORDER BY year, month"""
)
CATEGORY_REVENUE_SQL = _w(
    """x AS (SELECT 1) SELECT p_category AS category, CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue,
    count(*) AS orders FROM fp WHERE NOT return_flag GROUP BY 1 ORDER BY revenue DESC, category ASC NULLS FIRST"""
)
TOP_PRODUCTS_SQL = _w(
    """x AS (SELECT 1) SELECT p_name AS product_name, p_category AS category, count(*) AS orders,
    CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue FROM fp WHERE NOT return_flag GROUP BY 1, 2
    ORDER BY revenue DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 10"""
)
DEAL_USAGE_SQL = _w(
    """x AS (SELECT 1) SELECT d.deal_name, count(*) AS usage_count,
    CAST(sum(f.discount_amount) AS DECIMAL(18,2)) AS discount_given
    FROM facts f JOIN dim_deals d USING (deal_id) GROUP BY 1 ORDER BY usage_count DESC, deal_name ASC NULLS FIRST"""
)

SEGMENT_DISTRIBUTION_SQL = (
    "SELECT segment_label, count(*) AS customer_count FROM segment_snapshot GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)
SEGMENT_RISK_SUMMARY_SQL = (
    "SELECT segment_label, churn_risk, count(*) AS customer_count, avg(monetary::DOUBLE) AS avg_monetary, "
    "avg(recency_days::DOUBLE) AS avg_recency, avg(frequency::DOUBLE) AS avg_frequency FROM segment_snapshot "
    "GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST"
)
CHURN_SUMMARY_SQL = (
    "SELECT risk_category, count(*) AS customer_count, 100 * avg(churn_probability::DOUBLE) AS avg_churn_pct "
    "FROM prediction_snapshot GROUP BY 1 ORDER BY CASE risk_category WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, "
    "1 NULLS FIRST"
)
RISK_DISTRIBUTION_SQL = (
    "SELECT t.risk_category, count(p.id) AS customer_count FROM (VALUES ('High', 0), ('Medium', 1), ('Low', 2)) "
    "t(risk_category, pos) LEFT JOIN prediction_snapshot p USING (risk_category) GROUP BY t.risk_category, t.pos "
    "ORDER BY t.pos"
)
RISK_TIERS_SQL = (
    "SELECT id, churn_probability, CASE WHEN churn_probability >= 0.7 THEN 'High' WHEN churn_probability >= 0.4 "
    "THEN 'Medium' ELSE 'Low' END AS tier_single, CASE WHEN round(churn_probability, 4) > 0.7 THEN 'High' "
    "WHEN round(churn_probability, 4) > 0.4 THEN 'Medium' ELSE 'Low' END AS tier_bulk FROM prediction_snapshot"
)

_NAME = "c.first_name || ' ' || c.last_name"

CUSTOMERS_BY_CITY_SQL = _w(
    "x AS (SELECT 1) SELECT customer_id, " + _NAME + " AS name, email, phone, city, state, country, signup_date, "
    "segment FROM dim_customers c ORDER BY signup_date DESC NULLS FIRST, customer_id LIMIT 50"
)
CUSTOMERS_BY_SEGMENT_SQL = _w(
    "x AS (SELECT 1) SELECT customer_id, first_name, last_name, email, city, state, segment, signup_date "
    "FROM dim_customers ORDER BY customer_key LIMIT 100"
)
_LATEST_SEG = "ls AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS q FROM segment_snapshot) WHERE q = 1)"
CUSTOMER_PROFILE_SQL = _w(
    _LATEST_SEG + ", ids AS (SELECT DISTINCT customer_id FROM (" + EXTRACT_CUSTOMER_FEED_SQL + ") WHERE customer_id IS NOT NULL) "
    "SELECT c.customer_id, " + _NAME + " AS name, c.email, c.phone, c.city, c.state, c.country, c.signup_date, "
    "c.segment, s.recency_days, s.frequency, s.monetary, s.rfm_score, s.segment_label, s.churn_risk "
    "FROM dim_customers c JOIN ids USING (customer_id) LEFT JOIN ls s USING (customer_id)"
)
CUSTOMER_HISTORY_SQL = _w(
    "ids AS (SELECT DISTINCT customer_id FROM (" + EXTRACT_CUSTOMER_FEED_SQL + ") WHERE customer_id IS NOT NULL) "
    "SELECT customer_id, transaction_id, transaction_date, p_name AS product_name, p_category AS category, quantity, "
    "net_amount, return_flag FROM fp JOIN ids USING (customer_id) ORDER BY customer_id, transaction_date DESC, transaction_id"
)
_LEDGER = (
    "lg AS (SELECT f.transaction_id, f.customer_id, " + _NAME + " AS customer_name, f.product_id, f.p_name AS product_name, "
    "f.p_category AS category, f.quantity, f.unit_price, f.discount, f.net_amount, f.gross_amount, f.transaction_date, "
    "CASE WHEN f.deal_id IS NULL THEN 'None' ELSE d.deal_name END AS deal_name FROM fp f "
    "JOIN dim_customers c USING (customer_id) LEFT JOIN dim_deals d USING (deal_id))"
)
TRANSACTION_LEDGER_SQL = _w(_LEDGER + " SELECT * FROM lg ORDER BY transaction_date DESC, transaction_id LIMIT 100")
SEARCH_TRANSACTIONS_SQL = _w(
    _LEDGER + " SELECT * FROM lg WHERE contains(lower(customer_name), 'desk') OR contains(lower(product_name), 'desk') "
    "OR contains(lower(category), 'desk')"
)
SEARCH_CUSTOMERS_SQL = _w(
    "x AS (SELECT 1) SELECT customer_id, " + _NAME + " AS name, email, city FROM dim_customers c "
    "WHERE coalesce(contains(lower(" + _NAME + "), 'an'), false) OR coalesce(contains(lower(email), 'an'), false) "
    "OR coalesce(contains(lower(city), 'an'), false)"
)
SALES_BY_CATEGORY_SQL = _w(
    "x AS (SELECT 1) SELECT transaction_id, customer_id, product_id, p_name AS product_name, p_category AS category, "
    "quantity, unit_price, net_amount, transaction_date FROM fp WHERE NOT return_flag "
    "ORDER BY transaction_date DESC, transaction_id LIMIT 200"
)
RFM_LISTING_SQL = _w(
    "x AS (SELECT 1) SELECT s.id AS snapshot_id, s.customer_id, " + _NAME + " AS name, s.recency_days, s.frequency, "
    "s.monetary, s.rfm_score, s.segment_label AS segment, s.churn_risk FROM segment_snapshot s "
    "JOIN dim_customers c USING (customer_id)"
)
SEGMENT_MEMBERS_SQL = _w(
    "x AS (SELECT 1) SELECT s.id AS snapshot_id, s.customer_id, c.first_name, c.last_name, s.segment_label, "
    "s.churn_risk, s.rfm_score, s.recency_days, s.frequency, s.monetary FROM segment_snapshot s "
    "JOIN dim_customers c USING (customer_id) ORDER BY s.rfm_score DESC, s.customer_id, s.id"
)
PREDICTION_LISTING_SQL = _w(
    "x AS (SELECT 1) SELECT p.id AS snapshot_id, p.customer_id, " + _NAME + " AS name, "
    "p.churn_probability AS churn_prob, p.churn_label, p.risk_category, p.predicted_at FROM prediction_snapshot p "
    "JOIN dim_customers c USING (customer_id) ORDER BY churn_prob DESC, p.customer_id, p.id"
)
TOP_AT_RISK_SQL = _w(
    "x AS (SELECT 1) SELECT p.id AS snapshot_id, p.customer_id, c.first_name, c.last_name, p.recency, p.frequency, "
    "p.monetary, p.churn_probability, p.churn_label, p.risk_category FROM prediction_snapshot p "
    "JOIN dim_customers c USING (customer_id) ORDER BY p.churn_probability DESC, p.customer_id, p.id LIMIT 50"
)
CUSTOMERS_WITH_RFM_SQL = _w(
    _LATEST_SEG + " SELECT c.customer_id, " + _NAME + " AS name, c.email, c.city, c.segment, s.segment_label, "
    "s.recency_days, s.frequency, s.monetary FROM dim_customers c LEFT JOIN ls s USING (customer_id)"
)

_SHARE = "(CASE WHEN {n} < 0 THEN -1 ELSE 1 END * ((2 * abs({n}) + {d}) // (2 * {d})) / 100.0)"

CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + _WAREHOUSE + """, spend AS (
    SELECT customer_id, sum(net_amount) AS net_spend FROM facts WHERE NOT return_flag GROUP BY 1),
  tenure AS (SELECT customer_id, signup_date, greatest(1, datediff('month', signup_date, DATE '2026-07-01'))
      * CASE WHEN signup_date IS NOT NULL THEN 1 END AS tenure_months, net_spend,
      (net_spend * 100)::BIGINT AS c FROM spend JOIN dim_customers USING (customer_id)),
  value AS (SELECT *, """ + _SHARE.format(n="c", d="tenure_months") + """ AS monthly_value FROM tenure)
SELECT customer_id, signup_date, tenure_months, net_spend, monthly_value,
  CASE WHEN monthly_value IS NOT NULL THEN rank() OVER (ORDER BY monthly_value DESC NULLS LAST) END AS value_rank FROM value"""

COHORT_RETENTION_SQL = "WITH " + _WAREHOUSE + """, monthly AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m, net_amount FROM facts WHERE NOT return_flag),
  cohort AS (SELECT customer_id, min(m) AS cohort_month FROM monthly GROUP BY 1),
  size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
  months AS (SELECT cohort_month, datediff('month', cohort_month, m) AS months_since, count(DISTINCT customer_id) AS buyers,
      sum(net_amount) AS revenue FROM monthly JOIN cohort USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, buyers, """ + _SHARE.format(n="(10000 * buyers)", d="cohort_size") + """ AS retention_pct, revenue
FROM months JOIN size USING (cohort_month)"""

SEGMENT_MIGRATION_SQL = "WITH new AS (" + RFM_SEGMENTATION_RUN_SQL + """), old AS (
    SELECT * FROM segment_snapshot QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY computed_at DESC, id DESC) = 1)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, o.segment_label AS old_segment, n.segment_label AS new_segment,
  o.rfm_score AS old_score, n.rfm_score AS new_score,
  CASE WHEN o.customer_id IS NULL THEN 'joined' WHEN n.customer_id IS NULL THEN 'left' WHEN n.rfm_score > o.rfm_score THEN 'up'
    WHEN n.rfm_score < o.rfm_score THEN 'down' ELSE 'same' END AS movement
FROM old o FULL JOIN new n ON o.customer_id = n.customer_id"""

DEAL_EFFECTIVENESS_SQL = "WITH " + _WAREHOUSE + """, s AS (
    SELECT f.*, f.transaction_date >= coalesce(d.start_date, DATE '0001-01-01') AND f.transaction_date <= coalesce(d.end_date, DATE '9999-12-31') AS i,
      NOT (d.category IS NULL OR lower(""" + _strip("d.category") + """) = 'all' OR coalesce(lower(""" + _strip("d.category") + """) = lower(""" + _strip("p.category") + """), false)) AS wrong,
      coalesce(f.gross_amount < d.min_purchase, false) AS below
    FROM facts f JOIN dim_deals d ON f.deal_id = d.deal_id LEFT JOIN dim_products p ON f.product_id = p.product_id WHERE NOT f.return_flag)
SELECT d.deal_id, any_value(d.deal_name) AS deal_name, count(*) FILTER (i) AS sales_inside, count(*) FILTER (NOT i) AS sales_outside,
  coalesce(sum(net_amount) FILTER (i), 0) AS revenue_inside, coalesce(sum(net_amount) FILTER (NOT i), 0) AS revenue_outside,
  coalesce(sum(discount_amount) FILTER (i), 0) AS discount_inside, coalesce(sum(discount_amount) FILTER (NOT i), 0) AS discount_outside,
  count(*) FILTER (wrong) AS wrong_category, count(*) FILTER (below) AS below_minimum
FROM dim_deals d LEFT JOIN s ON d.deal_id = s.deal_id GROUP BY d.deal_id"""


def _replaced(feed: str, column: str, rule: str, replacement: str) -> str:
    """Cells of ``column`` for which ``rule`` holds, with what cleaning makes of them."""
    return f"SELECT '{feed}' AS feed, feed_line, batch_no, '{column}' AS column_name, {column} AS original, {replacement} AS replacement FROM {feed} WHERE {rule}"


_COUNT = f"TRY_CAST(trunc(({_num("quantity")})) AS INTEGER)"
_REPLACED = [
    *[(f, c, f"{c} IS NOT NULL AND ({_date(c)}) IS NULL", "NULL")
      for f, c in (("customers", "signup_date"), ("transactions", "transaction_date"), ("deals", "start_date"), ("deals", "end_date"))],
    *[("transactions", c, f"({_num(c)}) IS NULL", "'0'") for c in ("unit_price", "discount")],
    *[("deals", c, f"({_num(c)}) IS NULL", "'0'") for c in ("discount_percent", "min_purchase")],
    ("transactions", "quantity", f"({_num('quantity')}) IS NULL", "'1'"),
    ("transactions", "quantity", f"({_num('quantity')}) <> {_COUNT}", f"{_COUNT}::VARCHAR"),
    ("transactions", "return_flag", "return_flag IS NULL", "'false'"),
    ("transactions", "deal_id", "deal_id IS NOT NULL AND (batch_no, deal_id) NOT IN (SELECT (batch_no, deal_id) FROM deals WHERE deal_id IS NOT NULL)", "NULL"),
]
REPLACED_FEED_VALUES_SQL = (
    f"WITH customers AS ({EXTRACT_CUSTOMER_FEED_SQL}), transactions AS ({EXTRACT_TRANSACTION_FEED_SQL}), deals AS ({EXTRACT_DEAL_FEED_SQL}) "
    + " UNION ALL ".join(_replaced(*r) for r in _REPLACED)
)

CUSTOMER_VERSIONS_SQL = "WITH " + _WAREHOUSE + """, states AS (
    SELECT *, row(first_name, last_name, email, city, state, country, segment, signup_date) AS s FROM cc),
  started AS (SELECT * FROM states QUALIFY lag(s) OVER (PARTITION BY customer_id ORDER BY batch_no) IS DISTINCT FROM s),
  versions AS (SELECT *, row_number() OVER w AS version_no, batch_no AS from_batch, lead(batch_no) OVER w - 1 AS to_batch
    FROM started WINDOW w AS (PARTITION BY customer_id ORDER BY batch_no))
SELECT v.customer_id, version_no, from_batch, to_batch, first_name, last_name, email, city, state, country, segment, signup_date,
  count(f.transaction_id) AS sales, coalesce(sum(f.net_amount), 0) AS revenue
FROM versions v LEFT JOIN f_rows f ON f.customer_id = v.customer_id AND NOT f.return_flag
  AND f.batch_no BETWEEN from_batch AND coalesce(to_batch, 2147483647) GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + _WAREHOUSE + """, bought AS (SELECT DISTINCT customer_id, product_id FROM sales),
  buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
  common AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
  likeness AS (SELECT c.*, common_buyers / (x.n + y.n - common_buyers) AS similarity
    FROM common c JOIN buyers x ON c.product_id = x.product_id JOIN buyers y ON c.companion_id = y.product_id)
SELECT product_id, companion_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id) AS companion_rank,
  common_buyers, similarity FROM likeness QUALIFY companion_rank <= 10"""
