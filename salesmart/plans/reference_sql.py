"""Reference SQL (DuckDB dialect) for the mart's tables and reports.

Each constant is a complete query over the raw tables registered as views
under their own names (``transactions``, ``customers``, ``products``,
``exchange_rates``, ``country_region``). The test suite runs them in DuckDB
and compares the results with the Spark jobs; they state the rules a second
time in another engine, independently of the DataFrame code.
"""

from __future__ import annotations

_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
    "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}, ' '), {_NUM}) THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def _ts(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, {_TS}) AND (length({t}) = 10 OR substr({t}, 12, 2) <= '23') "
        f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END"
    )


def _amount(expr: str) -> str:
    return _num(f"regexp_replace({expr}, '[$,€]', '', 'g')")


STAGED_CTES = f"""
WITH tok AS (
  SELECT line_no, landed_at,
         {_tok('txn_id')} AS txn_id, {_tok('customer_id')} AS customer_id,
         {_tok('product_id')} AS product_id, {_tok('ts')} AS ts, {_tok('amount')} AS amount,
         {_tok('currency')} AS currency, {_tok('status')} AS status
  FROM transactions
),
dedup AS (
  SELECT * FROM tok QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_no) = 1
),
complete AS (
  SELECT * FROM dedup
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
),
statused AS (
  SELECT * REPLACE (
    CASE WHEN status IN ('paid', 'Paid', 'PAID') THEN 'paid'
         WHEN status IN ('refunded', 'Refunded') THEN 'refunded'
         WHEN status = 'cancelled' THEN 'cancelled'
         ELSE 'unknown' END AS status)
  FROM complete
),
dated AS (
  SELECT * REPLACE ({_ts('ts')} AS ts) FROM statused
),
good_ts AS (SELECT * FROM dated WHERE ts IS NOT NULL),
amounted AS (SELECT * REPLACE ({_amount('amount')} AS amount) FROM good_ts),
good_amount AS (SELECT * FROM amounted WHERE amount IS NOT NULL),
stg_txn AS (
  SELECT g.line_no, g.landed_at, g.txn_id, g.customer_id, g.product_id, g.ts, g.amount,
         g.currency, g.status, coalesce(r.rate_to_usd, 1.0) AS rate_to_usd,
         g.amount * coalesce(r.rate_to_usd, 1.0) AS amount_usd, CAST(g.ts AS DATE) AS date
  FROM good_amount g LEFT JOIN exchange_rates r ON g.currency = r.currency
),
stg_cust AS (
  SELECT {_tok('customer_id')} AS customer_id,
         coalesce({_tok('country')}, 'Unknown') AS country,
         {_ts(_tok('signup_ts'))} AS signup_ts,
         {_tok('marketing_source')} AS marketing_source,
         CAST(date_trunc('month', {_ts(_tok('signup_ts'))}) AS DATE) AS signup_month
  FROM customers
),
stg_prod AS (
  SELECT {_tok('product_id')} AS product_id, {_tok('category')} AS category,
         {_num(_tok('price_list'))} AS price_list
  FROM products
),
region_map AS (
  SELECT CASE WHEN country IN ('', 'NULL', 'N/A', 'n/a', 'NaN') THEN NULL ELSE country END AS country,
         coalesce(CASE WHEN region IN ('', 'NULL', 'N/A', 'n/a', 'NaN') THEN NULL
                       WHEN region = 'NA' THEN 'NORTHAMERICA' ELSE region END, 'Unknown') AS region
  FROM country_region
),
fact AS (
  SELECT t.txn_id, t.ts, t.date, t.status, t.customer_id, c.country,
         coalesce(m.region, 'Unknown') AS region, c.marketing_source, c.signup_ts,
         t.product_id, p.category, p.price_list, t.amount, t.currency, t.amount_usd
  FROM stg_txn t
  LEFT JOIN stg_prod p ON t.product_id = p.product_id
  LEFT JOIN stg_cust c ON t.customer_id = c.customer_id
  LEFT JOIN region_map m ON c.country IS NOT DISTINCT FROM m.country
),
agg_daily AS (
  SELECT date, region, country, category, count(txn_id) AS n_transactions, sum(amount_usd) AS total_usd
  FROM fact
  WHERE date IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
  GROUP BY ALL
),
report AS (
  SELECT * FROM fact
  WHERE amount_usd IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL
    AND marketing_source IS NOT NULL AND country IS NOT NULL
),
classified AS (
  SELECT r.line_no, r.txn_id, r.customer_id, r.product_id, r.ts, r.amount, r.currency, r.status,
    CASE WHEN k.line_no IS NULL THEN 'duplicate'
         WHEN t.customer_id IS NULL OR t.product_id IS NULL OR t.ts IS NULL OR t.amount IS NULL THEN 'null_critical'
         WHEN {_ts('t.ts')} IS NULL THEN 'bad_ts'
         WHEN {_amount('t.amount')} IS NULL THEN 'bad_amount'
    END AS reason
  FROM transactions r
  JOIN tok t ON r.line_no = t.line_no
  LEFT JOIN dedup k ON r.line_no = k.line_no
),
daily AS (
  SELECT date, count(*) AS n, sum(amount_usd) AS total_usd FROM stg_txn GROUP BY date
),
cust_rev AS (
  SELECT customer_id, count(*) AS n, sum(amount_usd) AS total_usd,
         sum(CASE WHEN status = 'paid' THEN amount_usd ELSE 0 END) AS paid_usd,
         count(*) FILTER (WHERE status = 'refunded') AS refunded_n,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM stg_txn GROUP BY customer_id
),
weekday AS (
  SELECT p.position, p.weekday, s.total_usd
  FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
               (6, 'Saturday'), (7, 'Sunday')) p(position, weekday)
  LEFT JOIN (SELECT isodow(ts) AS position, sum(amount_usd) AS total_usd FROM report GROUP BY 1) s
    ON p.position = s.position
),
cat_summary AS (
  SELECT row_number() OVER (ORDER BY sum(amount_usd) DESC, category) AS rank, category,
         avg(amount_usd) AS mean_usd, sum(amount_usd) AS total_usd, count(amount_usd) AS n
  FROM report GROUP BY category
),
region_tot AS (SELECT region, sum(amount_usd) AS total_usd FROM report GROUP BY region),
series AS (SELECT date, sum(total_usd) AS total_usd FROM agg_daily GROUP BY date),
region_source AS (
  SELECT r.region, s.marketing_source, coalesce(t.total_usd, 0.0) AS total_usd
  FROM (SELECT DISTINCT region FROM report) r CROSS JOIN (SELECT DISTINCT marketing_source FROM report) s
  LEFT JOIN (SELECT region, marketing_source, sum(amount_usd) AS total_usd FROM report GROUP BY ALL) t
    ON t.region = r.region AND t.marketing_source = s.marketing_source
),
country_cat AS (
  SELECT c.country, k.category, coalesce(t.n, 0) AS n
  FROM (SELECT DISTINCT country FROM report) c CROSS JOIN (SELECT DISTINCT category FROM report) k
  LEFT JOIN (SELECT country, category, count(*) AS n FROM report GROUP BY ALL) t
    ON t.country = c.country AND t.category = k.category
),
top_c AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, country) AS rank, country, count(*) AS n
  FROM report GROUP BY country ORDER BY rank LIMIT 20
)
"""



def _q(sql: str) -> str:
    return STAGED_CTES + sql


STAGED_TRANSACTIONS_SQL = _q("SELECT * FROM stg_txn")
STAGED_CUSTOMERS_SQL = _q("SELECT * FROM stg_cust")
STAGED_PRODUCTS_SQL = _q("SELECT * FROM stg_prod")
REGION_MAP_SQL = _q("SELECT * FROM region_map")
FACT_TRANSACTIONS_SQL = _q("SELECT * FROM fact")
AGG_DAILY_SQL = _q("SELECT * FROM agg_daily")

DAILY_SALES_SQL = _q("SELECT * FROM daily")
SALES_LEDGER_SQL = _q("""
SELECT row_number() OVER (ORDER BY ts, line_no) AS position, line_no, ts, amount_usd,
       sum(amount_usd) OVER (ORDER BY ts, line_no) AS running_usd
FROM stg_txn
""")
SIGNUP_COHORTS_SQL = _q(
    "SELECT signup_month, count(*) AS new_customers FROM stg_cust WHERE signup_month IS NOT NULL GROUP BY 1"
)
LATEST_COHORTS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY signup_month) AS INTEGER) AS position, signup_month, new_customers
FROM (SELECT signup_month, count(*) AS new_customers FROM stg_cust WHERE signup_month IS NOT NULL
      GROUP BY 1 ORDER BY 1 DESC LIMIT 5)
""")
CURRENCY_MIX_SQL = _q("""
SELECT t.currency, count(*) AS n, sum(amount) AS local_total, sum(amount_usd) AS usd_total,
       max(t.rate_to_usd) AS rate_to_usd, bool_or(r.currency IS NOT NULL) AS has_rate
FROM stg_txn t LEFT JOIN exchange_rates r ON t.currency = r.currency
GROUP BY t.currency
""")
CATEGORY_SUMMARY_SQL = _q("SELECT CAST(rank AS INTEGER) AS rank, category, mean_usd, total_usd, n FROM cat_summary")
REGION_TOTALS_SQL = _q("SELECT * FROM region_tot")
DAILY_SERIES_SQL = _q("SELECT * FROM series")
WEEKDAY_SALES_SQL = _q("SELECT CAST(position AS INTEGER) AS position, weekday, total_usd FROM weekday")
WEEKDAY_SALES_MILLIONS_SQL = _q(
    "SELECT CAST(position AS INTEGER) AS position, weekday, total_usd / 1000000.0 AS musd FROM weekday"
)
REGION_BY_SOURCE_SQL = _q("SELECT * FROM region_source")
REGION_SOURCE_MILLIONS_SQL = _q(
    "SELECT region, marketing_source, total_usd / 1000000.0 AS musd FROM region_source"
)
COUNTRY_BY_CATEGORY_SQL = _q("SELECT * FROM country_cat")
MATRIX_SHAPE_SQL = _q(
    "SELECT count(DISTINCT country) AS countries, count(DISTINCT category) AS categories FROM report"
)
TOP_COUNTRIES_SQL = _q("SELECT CAST(rank AS INTEGER) AS rank, country, n FROM top_c")
COUNTRY_CATEGORY_HEATMAP_SQL = _q("SELECT * FROM country_cat WHERE country IN (SELECT country FROM top_c)")
TOP_CATEGORY_SQL = _q("SELECT category, total_usd FROM cat_summary WHERE rank = 1")
TOP_REGION_SQL = _q("SELECT region, total_usd FROM region_tot ORDER BY total_usd DESC, region LIMIT 1")
PEAK_DAY_SQL = _q("SELECT date, total_usd FROM series ORDER BY total_usd DESC, date LIMIT 1")
PEAK_WEEKDAY_SQL = _q(
    "SELECT weekday, total_usd FROM weekday WHERE total_usd IS NOT NULL ORDER BY total_usd DESC, position LIMIT 1"
)
REPORT_INSIGHTS_SQL = _q("""
SELECT (SELECT category FROM cat_summary WHERE rank = 1) AS top_category,
       (SELECT region FROM region_tot ORDER BY total_usd DESC, region LIMIT 1) AS top_region,
       (SELECT date FROM series ORDER BY total_usd DESC, date LIMIT 1) AS peak_day,
       (SELECT weekday FROM weekday WHERE total_usd IS NOT NULL ORDER BY total_usd DESC, position LIMIT 1)
         AS peak_weekday,
       (SELECT count(DISTINCT country) FROM report) AS countries,
       (SELECT count(DISTINCT category) FROM report) AS categories
""")
CUSTOMER_REVENUE_SQL = _q("SELECT * FROM cust_rev")
TOP_CUSTOMERS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n, total_usd
FROM cust_rev ORDER BY total_usd DESC, customer_id LIMIT 100
""")
PRODUCT_REVENUE_SQL = _q("""
SELECT product_id, count(*) AS n, sum(amount_usd) AS total_usd, sum(amount_usd) / count(*) AS avg_usd,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_n
FROM stg_txn GROUP BY product_id
""")
MARKETING_SOURCE_SUMMARY_SQL = _q("""
SELECT marketing_source, count(DISTINCT customer_id) AS customers, count(*) AS n,
       sum(amount_usd) AS total_usd, sum(amount_usd) / count(*) AS avg_usd
FROM report GROUP BY marketing_source
""")
STATUS_MIX_BY_CATEGORY_SQL = _q("""
SELECT category, status, count(*) AS n, sum(amount_usd) AS total_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM fact WHERE category IS NOT NULL GROUP BY category, status
""")
MONTHLY_SALES_BY_REGION_SQL = _q("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, region,
       CAST(sum(n_transactions) AS BIGINT) AS n_transactions, sum(total_usd) AS total_usd
FROM agg_daily GROUP BY ALL
""")
CATEGORY_MONTHLY_SHARE_SQL = _q("""
SELECT month, category, total_usd,
       CASE WHEN sum(total_usd) OVER (PARTITION BY month) <> 0
            THEN total_usd / sum(total_usd) OVER (PARTITION BY month) END AS share
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, sum(total_usd) AS total_usd
      FROM agg_daily GROUP BY ALL)
""")
HOURLY_SALES_PROFILE_SQL = _q("""
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(s.n, 0) AS n, coalesce(s.total_usd, 0.0) AS total_usd
FROM range(24) h(hour)
LEFT JOIN (SELECT hour(ts) AS hour, count(*) AS n, sum(amount_usd) AS total_usd FROM stg_txn GROUP BY 1) s
  ON h.hour = s.hour
""")
LATE_ARRIVAL_REPORT_SQL = _q("""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 24 * 3600000000) AS late_n,
       coalesce(sum(amount_usd) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 24 * 3600000000), 0.0)
         AS late_usd,
       max((epoch_us(landed_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM stg_txn GROUP BY 1
""")
DUPLICATE_TXN_COUNT_SQL = _q("""
SELECT sum(c) AS raw_rows, count(*) AS distinct_ids, sum(c) - count(*) AS duplicate_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_ids
FROM (SELECT txn_id, count(*) AS c FROM tok GROUP BY txn_id)
""")
CRITICAL_NULL_COUNTS_SQL = _q("""
SELECT CAST(position AS INTEGER) AS position, column_name, nulls FROM (
  SELECT 1 AS position, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM dedup
  UNION ALL SELECT 2, 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dedup
  UNION ALL SELECT 3, 'ts', count(*) FILTER (WHERE ts IS NULL) FROM dedup
  UNION ALL SELECT 4, 'amount', count(*) FILTER (WHERE amount IS NULL) FROM dedup)
""")
PARSE_FAILURE_COUNTS_SQL = _q("""
SELECT count(*) FILTER (WHERE reason = 'bad_ts') AS bad_dates,
       count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amounts
FROM classified
""")
STATUS_COUNTS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank, status, count(*) AS n
FROM statused GROUP BY status
""")
CUSTOMER_QUALITY_PROFILE_SQL = f"""
WITH c AS (
  SELECT {_tok('customer_id')} AS customer_id, {_tok('country')} AS country,
         {_tok('signup_ts')} AS signup_ts, {_tok('marketing_source')} AS marketing_source
  FROM customers
)
SELECT count(*) AS rows,
       (SELECT count(DISTINCT customer_id) FROM c) AS distinct_ids,
       (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS exact_repeats,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE signup_ts IS NULL) AS null_signup,
       count(*) FILTER (WHERE signup_ts IS NOT NULL AND {_ts('signup_ts')} IS NULL) AS bad_signup
FROM c
"""
AMOUNT_PROFILE_SQL = _q("""
SELECT count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.01) AS p01, quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max
FROM stg_txn
""")
AMOUNT_OUTLIERS_SQL = _q("""
SELECT q AS threshold, (SELECT count(*) FROM stg_txn WHERE amount > q) AS outliers
FROM (SELECT quantile_cont(amount, 0.999) AS q FROM stg_txn)
""")
USD_AMOUNT_PROFILE_SQL = _q("""
SELECT count(amount_usd) AS n, avg(amount_usd) AS mean, stddev_samp(amount_usd) AS std,
       min(amount_usd) AS min, quantile_cont(amount_usd, 0.25) AS p25, quantile_cont(amount_usd, 0.5) AS p50,
       quantile_cont(amount_usd, 0.75) AS p75, max(amount_usd) AS max
FROM stg_txn
""")
AMOUNT_USD_QUANTILES_SQL = _q("""
SELECT population, CAST(unnest([0.5, 0.9, 0.95, 0.99, 0.999]) AS DOUBLE) AS q, unnest(v) AS value FROM (
  SELECT 'staged' AS population, quantile_cont(amount_usd, [0.5, 0.9, 0.95, 0.99, 0.999]) AS v FROM stg_txn
  UNION ALL
  SELECT 'report', quantile_cont(amount_usd, [0.5, 0.9, 0.95, 0.99, 0.999]) FROM report)
""")
DAILY_SALES_PROFILE_SQL = _q("""
SELECT count(total_usd) AS days, avg(total_usd) AS mean, stddev_samp(total_usd) AS std, min(total_usd) AS min,
       quantile_cont(total_usd, 0.25) AS p25, quantile_cont(total_usd, 0.5) AS p50,
       quantile_cont(total_usd, 0.75) AS p75, max(total_usd) AS max
FROM daily
""")
ROW_FUNNEL_SQL = _q(""",
c AS (
  SELECT count(*) AS raw,
         count(*) FILTER (WHERE reason = 'duplicate') AS d,
         count(*) FILTER (WHERE reason = 'null_critical') AS nc,
         count(*) FILTER (WHERE reason = 'bad_ts') AS bt,
         count(*) FILTER (WHERE reason = 'bad_amount') AS ba
  FROM classified
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS step, 'raw' AS stage, raw AS rows FROM c
  UNION ALL SELECT 2, 'after_dedup', raw - d FROM c
  UNION ALL SELECT 3, 'after_nulls', raw - d - nc FROM c
  UNION ALL SELECT 4, 'after_dates', raw - d - nc - bt FROM c
  UNION ALL SELECT 5, 'after_amounts', raw - d - nc - bt - ba FROM c
  UNION ALL SELECT 6, 'fact', (SELECT count(*) FROM fact)
  UNION ALL SELECT 7, 'agg_daily', (SELECT count(*) FROM agg_daily))
""")
REJECT_QUARANTINE_SQL = _q("""
SELECT line_no, reason, txn_id, customer_id, product_id, ts, amount, currency, status
FROM classified WHERE reason IS NOT NULL
""")
UNMATCHED_REFERENCES_SQL = _q(""",
cust AS (
  SELECT c.customer_id, bool_or(m.country IS NOT NULL) AS has_region
  FROM stg_cust c LEFT JOIN (SELECT DISTINCT country FROM region_map WHERE country IS NOT NULL) m
    ON c.country = m.country
  GROUP BY c.customer_id
),
flags AS (
  SELECT t.amount_usd,
         t.product_id NOT IN (SELECT product_id FROM stg_prod WHERE product_id IS NOT NULL) AS product,
         cu.customer_id IS NULL AS customer,
         cu.customer_id IS NOT NULL AND NOT cu.has_region AS region,
         t.currency IS NULL OR t.currency NOT IN (SELECT currency FROM exchange_rates) AS currency
  FROM stg_txn t LEFT JOIN cust cu ON t.customer_id = cu.customer_id
)
SELECT 'product' AS kind, count(*) FILTER (WHERE product) AS n,
       coalesce(sum(amount_usd) FILTER (WHERE product), 0.0) AS usd_total FROM flags
UNION ALL SELECT 'customer', count(*) FILTER (WHERE customer),
       coalesce(sum(amount_usd) FILTER (WHERE customer), 0.0) FROM flags
UNION ALL SELECT 'region', count(*) FILTER (WHERE region),
       coalesce(sum(amount_usd) FILTER (WHERE region), 0.0) FROM flags
UNION ALL SELECT 'currency', count(*) FILTER (WHERE currency),
       coalesce(sum(amount_usd) FILTER (WHERE currency), 0.0) FROM flags
""")
AGG_DAILY_ROLLUP_SQL = _q("""
SELECT CASE GROUPING(date, region, country, category)
         WHEN 0 THEN 'detail' WHEN 3 THEN 'date_region' WHEN 7 THEN 'date' ELSE 'total' END AS level,
       date, region, country, category, count(txn_id) AS n_transactions, sum(amount_usd) AS total_usd
FROM fact
WHERE date IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
GROUP BY GROUPING SETS ((date, region, country, category), (date, region), (date), ())
""")
ROLLING_7DAY_SALES_SQL = _q("""
SELECT CAST(d.date AS DATE) AS date, coalesce(s.total_usd, 0.0) AS day_usd,
       sum(coalesce(s.total_usd, 0.0)) OVER (ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_usd,
       sum(coalesce(s.total_usd, 0.0)) OVER (ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
         AS avg_usd
FROM (SELECT unnest(generate_series((SELECT min(date) FROM daily), (SELECT max(date) FROM daily),
                                    INTERVAL 1 DAY)) AS date) d
LEFT JOIN daily s ON CAST(d.date AS DATE) = s.date
""")
COHORT_MONTHLY_REVENUE_SQL = _q("""
SELECT cohort, month, CAST(datediff('month', cohort, month) AS INTEGER) AS month_index,
       count(DISTINCT customer_id) AS customers, count(*) AS n, sum(amount_usd) AS total_usd
FROM (SELECT CAST(date_trunc('month', signup_ts) AS DATE) AS cohort,
             CAST(date_trunc('month', date) AS DATE) AS month, customer_id, amount_usd
      FROM fact WHERE signup_ts IS NOT NULL)
GROUP BY cohort, month
""")
SIGNUP_TO_FIRST_PURCHASE_SQL = _q("""
SELECT customer_id, min(signup_ts) AS signup_ts, min(ts) AS first_ts,
       CAST(datediff('day', CAST(min(signup_ts) AS DATE), CAST(min(ts) AS DATE)) AS INTEGER) AS lag_days
FROM fact WHERE signup_ts IS NOT NULL GROUP BY customer_id
""")
CUSTOMERS_WITHOUT_PURCHASES_SQL = _q("""
SELECT customer_id, count(*) AS rows, min(signup_month) AS signup_month
FROM stg_cust WHERE customer_id NOT IN (SELECT customer_id FROM stg_txn WHERE customer_id IS NOT NULL)
GROUP BY customer_id
""")
CUSTOMER_DIM_CONFLICTS_SQL = _q("""
SELECT customer_id, count(*) AS rows, list_sort(list_distinct(list(country))) AS countries,
       count(DISTINCT (customer_id, country, signup_ts, marketing_source, signup_month)) = 1 AS identical
FROM stg_cust GROUP BY customer_id HAVING count(*) > 1
""")
PRODUCT_DIM_CONFLICTS_SQL = _q("""
SELECT product_id, count(*) AS rows, list_sort(list_distinct(list(price_list))) AS prices,
       count(DISTINCT (product_id, category, price_list)) = 1 AS identical
FROM stg_prod GROUP BY product_id HAVING count(*) > 1
""")
TOP_PRODUCTS_BY_CATEGORY_SQL = _q("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, total_usd FROM (
  SELECT category, product_id, sum(amount_usd) AS total_usd,
         row_number() OVER (PARTITION BY category ORDER BY sum(amount_usd) DESC, product_id) AS rank
  FROM report GROUP BY category, product_id)
WHERE rank <= 5
""")
PRICE_VS_LIST_CHECK_SQL = _q("""
SELECT product_id, count(*) AS n, min(amount_usd / price_list) AS ratio_min,
       quantile_cont(amount_usd / price_list, 0.5) AS ratio_p50, max(amount_usd / price_list) AS ratio_max
FROM fact WHERE price_list > 0 GROUP BY product_id
""")
AMOUNT_HISTOGRAM_P95_SQL = _q(""",
v AS (SELECT amount_usd AS x FROM report
           WHERE amount_usd < (SELECT quantile_cont(amount_usd, 0.95) FROM report)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS cnt FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin, count(*) AS n
      FROM v, r GROUP BY 1)
SELECT CAST(k.bin AS INTEGER) AS bin, lo + (k.bin - 1) * (hi - lo) / 50 AS bin_lo, lo + k.bin * (hi - lo) / 50 AS bin_hi,
       coalesce(b.n, 0) AS n
FROM range(1, 51) k(bin) CROSS JOIN r LEFT JOIN b ON b.bin = k.bin
WHERE r.cnt > 0
""")
AMOUNT_LOG_HISTOGRAM_SQL = _q(""",
v AS (SELECT log10(amount_usd) AS x FROM report WHERE amount_usd > 0),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS cnt FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 100)) AS INTEGER) + 1, 100) AS bin, count(*) AS n
      FROM v, r GROUP BY 1)
SELECT CAST(k.bin AS INTEGER) AS bin, pow(10, lo + (k.bin - 1) * (hi - lo) / 100) AS bin_lo,
       pow(10, lo + k.bin * (hi - lo) / 100) AS bin_hi, coalesce(b.n, 0) AS n
FROM range(1, 101) k(bin) CROSS JOIN r LEFT JOIN b ON b.bin = k.bin
WHERE r.cnt > 0
""")
_BOX_CTES = """,
q AS (
  SELECT category, count(*) AS n, quantile_cont(amount_usd, 0.25) AS q1, quantile_cont(amount_usd, 0.5) AS median,
         quantile_cont(amount_usd, 0.75) AS q3
  FROM report GROUP BY category
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q),
box AS (
  SELECT f.category, f.n, f.q1, f.median, f.q3, f.iqr,
         min(r.amount_usd) FILTER (WHERE r.amount_usd >= f.flo) AS whisker_lo,
         max(r.amount_usd) FILTER (WHERE r.amount_usd <= f.fhi) AS whisker_hi,
         count(*) FILTER (WHERE r.amount_usd < f.flo OR r.amount_usd > f.fhi) AS outliers
  FROM f JOIN report r ON r.category = f.category
  GROUP BY ALL
)
"""
CATEGORY_BOX_STATS_SQL = _q(_BOX_CTES + "SELECT * FROM box")
CATEGORY_BOX_OUTLIERS_SQL = _q(
    _BOX_CTES
    + """SELECT r.category, r.txn_id, r.amount_usd FROM report r JOIN box b ON r.category = b.category
WHERE r.amount_usd < b.whisker_lo OR r.amount_usd > b.whisker_hi"""
)
AMOUNT_PARSE_AUDIT_SQL = f"""
WITH a AS (SELECT {_tok('amount')} AS amount FROM transactions),
s AS (SELECT regexp_replace(amount, '[0-9]', '9', 'g') AS shape, count(*) AS n, min(amount) AS sample
      FROM a WHERE amount IS NOT NULL GROUP BY 1)
SELECT shape, n, sample, {_amount('sample')} AS strip_value,
       {_num("replace(regexp_replace(sample, '[$€]', '', 'g'), ',', '.')")} AS decimal_value
FROM s
"""
MART_RECONCILIATION_SQL = _q("""
SELECT check_name, expected, actual,
       CASE WHEN check_name = 'agg_usd'
            THEN coalesce(abs(actual - expected) <= 1e-9 * greatest(abs(expected), 1.0),
                          expected IS NULL AND actual IS NULL)
            ELSE coalesce(actual = expected, false) END AS passed
FROM (
  SELECT 'rows_balance' AS check_name, CAST((SELECT count(*) FROM transactions) AS DOUBLE) AS expected,
         CAST((SELECT count(*) FROM classified WHERE reason IS NOT NULL) + (SELECT count(*) FROM stg_txn) AS DOUBLE)
           AS actual
  UNION ALL SELECT 'fact_coverage', (SELECT count(DISTINCT txn_id) FROM stg_txn),
         (SELECT count(DISTINCT txn_id) FROM fact)
  UNION ALL SELECT 'agg_rows',
         (SELECT count(txn_id) FROM fact WHERE date IS NOT NULL AND region IS NOT NULL
            AND country IS NOT NULL AND category IS NOT NULL),
         (SELECT sum(n_transactions) FROM agg_daily)
  UNION ALL SELECT 'agg_usd',
         (SELECT sum(amount_usd) FROM fact WHERE date IS NOT NULL AND region IS NOT NULL
            AND country IS NOT NULL AND category IS NOT NULL AND txn_id IS NOT NULL),
         (SELECT sum(total_usd) FROM agg_daily)
  UNION ALL SELECT 'fact_multiplication', (SELECT count(*) FROM stg_txn), (SELECT count(*) FROM fact))
""")

COUNTRY_CATEGORY_LIFT_SQL = _q(""",
total AS (SELECT count(*) AS rows FROM report),
per_country AS (SELECT country, count(*) AS cn FROM report GROUP BY 1),
per_category AS (SELECT category, count(*) AS gn FROM report GROUP BY 1),
pairs AS (
  SELECT m.country, m.category, m.n, cn * gn / CAST(rows AS DOUBLE) AS expected
  FROM country_cat m JOIN per_country USING (country) JOIN per_category USING (category), total
)
SELECT country, category, n, expected, n / expected AS lift, (n - expected) / sqrt(expected) AS residual FROM pairs
""")

CUSTOMER_RETENTION_CURVE_SQL = _q(""",
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(signup_ts)) AS DATE) AS cohort
  FROM stg_cust WHERE customer_id IS NOT NULL AND signup_ts IS NOT NULL GROUP BY 1
),
bought AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month FROM stg_txn),
grid AS (
  SELECT cohort, month, cohort_size
  FROM (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1), (SELECT DISTINCT month FROM bought)
  WHERE month > cohort
),
active AS (
  SELECT cohort, b.month, count(*) AS buyers,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM bought e WHERE e.customer_id = b.customer_id AND e.month < b.month)) AS returning_n
  FROM bought b JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_index, cohort_size,
       coalesce(buyers, 0) AS buyers, coalesce(returning_n, 0) AS returning,
       coalesce(returning_n, 0) / CAST(cohort_size AS DOUBLE) AS retention
FROM grid LEFT JOIN active USING (cohort, month)
""")

PRODUCT_PAIRS_SQL = _q(""",
basket AS (SELECT DISTINCT customer_id, product_id FROM stg_txn),
total AS (SELECT count(DISTINCT customer_id) AS customers FROM basket),
per AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_n
  FROM basket a JOIN basket b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, both_n, a.n AS a_n, b.n AS b_n,
       both_n * CAST(customers AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per a ON a.product_id = product_a JOIN per b ON b.product_id = product_b, total
WHERE both_n >= 0.01 * customers
""")

SALES_SPIKE_DIAGNOSIS_SQL = _q(""",
fence AS (
  SELECT quantile_cont(total_usd, 0.25) AS q1, quantile_cont(total_usd, 0.75) AS q3,
         quantile_cont(CAST(n AS DOUBLE), 0.5) AS median_n
  FROM daily
),
top AS (
  SELECT date, line_no AS top_line_no, amount_usd AS top_usd FROM stg_txn
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY abs(amount_usd) DESC, line_no) = 1
),
landing AS (
  SELECT date, max(c) AS landing_peak_n
  FROM (SELECT date, date_trunc('hour', landed_at) AS h, count(*) AS c FROM stg_txn GROUP BY 1, 2) GROUP BY 1
)
SELECT date, CASE WHEN total_usd > q3 THEN 'peak' ELSE 'drop' END AS kind, total_usd, n, median_n,
       top_line_no, top_usd, landing_peak_n
FROM daily JOIN top USING (date) JOIN landing USING (date), fence
WHERE total_usd > q3 + 1.5 * (q3 - q1) OR total_usd < q1 - 1.5 * (q3 - q1)
""")

FX_SENSITIVITY_SQL = _q(""",
unlisted AS (
  SELECT currency, count(*) AS n, sum(amount) AS local, sum(amount_usd) AS default_usd FROM stg_txn t
  WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.currency = t.currency) GROUP BY 1
)
SELECT s.scenario, u.currency, coalesce(r.rate_to_usd, 1.0) AS rate_to_usd, r.rate_to_usd IS NOT NULL AS has_rate,
       n, default_usd, local * coalesce(r.rate_to_usd, 1.0) AS scenario_usd
FROM unlisted u CROSS JOIN (SELECT DISTINCT scenario FROM rate_scenarios) s
LEFT JOIN (SELECT DISTINCT * FROM rate_scenarios) r ON r.scenario = s.scenario AND r.currency = u.currency
""")

LATE_ROW_RESTATEMENT_SQL = _q(""",
landed AS (
  SELECT t.date, r.region, c.country, p.category, t.txn_id, t.amount_usd, t.landed_at,
         t.landed_at >= CAST(t.date + 1 AS TIMESTAMP) AS late
  FROM stg_txn t LEFT JOIN stg_prod p ON p.product_id = t.product_id
  LEFT JOIN stg_cust c ON c.customer_id = t.customer_id
  LEFT JOIN region_map r ON r.country IS NOT DISTINCT FROM c.country
)
SELECT date, count(txn_id) FILTER (WHERE NOT late) AS first_n,
       coalesce(sum(amount_usd) FILTER (WHERE NOT late), 0) AS first_usd,
       count(txn_id) FILTER (WHERE late) AS late_n, coalesce(sum(amount_usd) FILTER (WHERE late), 0) AS late_usd,
       count(DISTINCT (coalesce(region, 'Unknown'), country, category)) FILTER (WHERE late) AS groups_changed,
       max(landed_at) FILTER (WHERE late) AS last_landed_at
FROM landed WHERE country IS NOT NULL AND category IS NOT NULL GROUP BY 1
""")

DAILY_STATUS_MIX_SQL = _q("""
SELECT date, status, count(*) AS n, sum(amount_usd) AS total_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM stg_txn GROUP BY date, status
""")

# Query name -> reference SQL, for the queries whose result SQL can state.
QUERIES: dict[str, str] = {
    "country_category_lift": COUNTRY_CATEGORY_LIFT_SQL,
    "customer_retention_curve": CUSTOMER_RETENTION_CURVE_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "sales_spike_diagnosis": SALES_SPIKE_DIAGNOSIS_SQL,
    "fx_sensitivity": FX_SENSITIVITY_SQL,
    "late_row_restatement": LATE_ROW_RESTATEMENT_SQL,
    "stage_transactions": STAGED_TRANSACTIONS_SQL,
    "stage_customers": STAGED_CUSTOMERS_SQL,
    "stage_products": STAGED_PRODUCTS_SQL,
    "load_region_map": REGION_MAP_SQL,
    "build_fact_transactions": FACT_TRANSACTIONS_SQL,
    "build_agg_daily": AGG_DAILY_SQL,
    "daily_mart_refresh": AGG_DAILY_SQL,
    "incremental_fact_upsert": FACT_TRANSACTIONS_SQL,
    "streaming_fact_ingest": FACT_TRANSACTIONS_SQL,
    "streaming_agg_daily": AGG_DAILY_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "sales_ledger": SALES_LEDGER_SQL,
    "signup_cohorts": SIGNUP_COHORTS_SQL,
    "latest_cohorts": LATEST_COHORTS_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "region_totals": REGION_TOTALS_SQL,
    "daily_series": DAILY_SERIES_SQL,
    "weekday_sales": WEEKDAY_SALES_SQL,
    "weekday_sales_millions": WEEKDAY_SALES_MILLIONS_SQL,
    "region_by_source": REGION_BY_SOURCE_SQL,
    "region_source_millions": REGION_SOURCE_MILLIONS_SQL,
    "country_by_category": COUNTRY_BY_CATEGORY_SQL,
    "matrix_shape": MATRIX_SHAPE_SQL,
    "top_countries": TOP_COUNTRIES_SQL,
    "country_category_heatmap": COUNTRY_CATEGORY_HEATMAP_SQL,
    "top_category": TOP_CATEGORY_SQL,
    "top_region": TOP_REGION_SQL,
    "peak_day": PEAK_DAY_SQL,
    "peak_weekday": PEAK_WEEKDAY_SQL,
    "report_insights": REPORT_INSIGHTS_SQL,
    "customer_revenue": CUSTOMER_REVENUE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "product_revenue": PRODUCT_REVENUE_SQL,
    "marketing_source_summary": MARKETING_SOURCE_SUMMARY_SQL,
    "status_mix_by_category": STATUS_MIX_BY_CATEGORY_SQL,
    "monthly_sales_by_region": MONTHLY_SALES_BY_REGION_SQL,
    "category_monthly_share": CATEGORY_MONTHLY_SHARE_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "duplicate_txn_count": DUPLICATE_TXN_COUNT_SQL,
    "critical_null_counts": CRITICAL_NULL_COUNTS_SQL,
    "parse_failure_counts": PARSE_FAILURE_COUNTS_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "customer_quality_profile": CUSTOMER_QUALITY_PROFILE_SQL,
    "amount_profile": AMOUNT_PROFILE_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "usd_amount_profile": USD_AMOUNT_PROFILE_SQL,
    "amount_usd_quantiles": AMOUNT_USD_QUANTILES_SQL,
    "daily_sales_profile": DAILY_SALES_PROFILE_SQL,
    "row_funnel": ROW_FUNNEL_SQL,
    "reject_quarantine": REJECT_QUARANTINE_SQL,
    "unmatched_references": UNMATCHED_REFERENCES_SQL,
    "agg_daily_rollup": AGG_DAILY_ROLLUP_SQL,
    "rolling_7day_sales": ROLLING_7DAY_SALES_SQL,
    "cohort_monthly_revenue": COHORT_MONTHLY_REVENUE_SQL,
    "signup_to_first_purchase": SIGNUP_TO_FIRST_PURCHASE_SQL,
    "customers_without_purchases": CUSTOMERS_WITHOUT_PURCHASES_SQL,
    "customer_dim_conflicts": CUSTOMER_DIM_CONFLICTS_SQL,
    "product_dim_conflicts": PRODUCT_DIM_CONFLICTS_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "price_vs_list_check": PRICE_VS_LIST_CHECK_SQL,
    "amount_histogram_p95": AMOUNT_HISTOGRAM_P95_SQL,
    "amount_log_histogram": AMOUNT_LOG_HISTOGRAM_SQL,
    "category_box_stats": CATEGORY_BOX_STATS_SQL,
    "category_box_outliers": CATEGORY_BOX_OUTLIERS_SQL,
    "amount_parse_audit": AMOUNT_PARSE_AUDIT_SQL,
    "mart_reconciliation": MART_RECONCILIATION_SQL,
    "daily_status_mix": DAILY_STATUS_MIX_SQL,
}
