"""Reference SQL for DuckDB: an independent statement of what each query
returns, over the raw tables registered as views under their own names.

Tests run these next to the Spark jobs and compare the results. DuckDB
divides decimals as doubles, so exact ratios are computed on integers scaled
to the last output digit and rounded once, half away from zero.
"""

from __future__ import annotations


def _int(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)" if scale else f"CAST(({expr}) AS HUGEINT)"


def _ratio(num: str, den: str, num_scale: int = 2, den_scale: int = 0, places: int = 2, factor: int = 1) -> str:
    """SQL for round(factor * num / den, places) as DECIMAL(22, places); NULL on 0."""
    shift = den_scale - num_scale + places
    a = f"({_int(num, num_scale)} * {factor * 10 ** max(shift, 0)})"
    b = f"({_int(den, den_scale)} * {10 ** max(-shift, 0)})"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = "0." + "0" * (places - 1) + "1" if places else "1"
    return f"CAST(CASE WHEN {b} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END AS DECIMAL(22,{places}))"


def _title(expr: str) -> str:
    pieces = rf"regexp_extract_all({expr}, '([\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+)', 1)"
    cased = rf"list_transform({pieces}, lambda p: CASE WHEN regexp_matches(p, '^[\p{{L}}\p{{N}}]') THEN upper(p[1]) || lower(p[2:]) ELSE p END)"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string({cased}, '') END"


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(22,2))"


CLEAN_TABLES = f"""
WITH clean_sales AS (
  SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity, unit_price,
         discount_percent, payment_method, revenue, profit, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
        FROM sales_transactions)
  WHERE rn = 1
    AND NOT coalesce(quantity <= 0 OR unit_price <= 0 OR discount_percent < 0 OR discount_percent > 1, false)
),
clean_products AS (
  SELECT * FROM products WHERE NOT coalesce(unit_price <= 0 OR cost <= 0 OR cost >= unit_price, false)
),
clean_stores AS (
  SELECT store_id, store_name, city, state, {_title("trim(region, ' ')")} AS region FROM stores
),
tidy_customers AS (
  SELECT customer_id, {_title("trim(first_name, ' ')")} AS first_name, {_title("trim(last_name, ' ')")} AS last_name,
         lower(trim(email, ' ')) AS email, gender, age, city, state, signup_date, loyalty_tier
  FROM customers
),
clean_customers AS (
  SELECT customer_id, first_name, last_name, email, gender, age, city, state, signup_date, loyalty_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY city NULLS FIRST, state NULLS FIRST,
          signup_date NULLS FIRST, loyalty_tier NULLS FIRST, gender NULLS FIRST, age NULLS FIRST,
          email NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) AS rn
        FROM tidy_customers)
  WHERE rn = 1
),
monthly AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_money("sum(revenue)")} AS revenue,
         {_money("sum(profit)")} AS profit, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM clean_sales GROUP BY 1
),
customer_totals AS (
  SELECT customer_id, count(*) AS transactions, {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit,
         min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date
  FROM clean_sales GROUP BY 1
),
product_totals AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS transactions,
         {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit
  FROM clean_sales GROUP BY 1
),
store_totals AS (
  SELECT store_id, count(*) AS transactions, {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit
  FROM clean_sales GROUP BY 1
),
rfm_metrics AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, t.last_purchase_date,
         CAST(coalesce(t.transactions, 0) AS BIGINT) AS frequency,
         CAST(coalesce(t.revenue, 0) AS DECIMAL(22,2)) AS monetary_value,
         CAST((SELECT max(transaction_date) FROM clean_sales) - t.last_purchase_date AS INTEGER) AS recency_days
  FROM clean_customers c LEFT JOIN customer_totals t USING (customer_id)
),
rfm_scores AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS recency_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY monetary_value, customer_id) AS INTEGER) AS monetary_score
  FROM rfm_metrics
),
customer_rfm AS (
  SELECT *, CASE
      WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
      WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal Customers'
      WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
      WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New or Promising'
      ELSE 'Needs Attention' END AS rfm_segment
  FROM rfm_scores
),
wide AS (
  SELECT s.*, c.first_name, c.last_name, c.email, c.gender, c.age, c.city, c.state, c.signup_date, c.loyalty_tier,
         p.product_name, p.category, p.subcategory, p.cost, st.store_name, st.region
  FROM clean_sales s
  LEFT JOIN clean_customers c USING (customer_id)
  LEFT JOIN clean_products p USING (product_id)
  LEFT JOIN clean_stores st USING (store_id)
),
slice AS (
  SELECT * FROM wide WHERE region IS NOT NULL AND category IS NOT NULL AND loyalty_tier IS NOT NULL
),
slice_customers AS (
  SELECT customer_id, first_name, last_name, loyalty_tier, count(*) AS transactions,
         {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit, max(transaction_date) AS last_purchase,
         first_name || ' ' || last_name AS customer_name,
         CAST((SELECT max(transaction_date) FROM slice) - max(transaction_date) AS INTEGER) AS recency_days
  FROM slice GROUP BY customer_id, first_name, last_name, loyalty_tier
),
slice_customers_seg AS (
  SELECT *, CASE WHEN recency_days BETWEEN 0 AND 30 THEN 'Champions'
                 WHEN recency_days BETWEEN 31 AND 90 THEN 'Loyal Customers'
                 WHEN recency_days BETWEEN 91 AND 180 THEN 'Needs Attention'
                 WHEN recency_days BETWEEN 181 AND 10000 THEN 'At Risk' END AS rfm_segment
  FROM slice_customers
)
"""

_MARGIN = _ratio("profit", "revenue", 2, 2, 2, 100)

KPI_SUMMARY = CLEAN_TABLES + f"""
SELECT {_money("sum(revenue)")} AS total_revenue, {_money("sum(profit)")} AS total_profit,
       count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {_ratio("sum(revenue)", "count(*)")} AS average_order_value,
       {_ratio("sum(profit)", "sum(revenue)", 2, 2, 2, 100)} AS profit_margin_percent
FROM clean_sales
"""

MONTHLY_REVENUE = CLEAN_TABLES + "SELECT * FROM monthly"
MONTHLY_TREND = CLEAN_TABLES + "SELECT * FROM monthly ORDER BY month"

MOM_GROWTH = CLEAN_TABLES + f"""
, g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous_month_revenue FROM monthly)
SELECT month, revenue, previous_month_revenue,
       {_ratio("revenue - previous_month_revenue", "previous_month_revenue", 2, 2, 2, 100)} AS mom_growth_percent
FROM g ORDER BY month
"""

TOP_CUSTOMERS = CLEAN_TABLES + f"""
SELECT t.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier, t.transactions, t.revenue,
       {_ratio("t.revenue", "t.transactions")} AS average_order_value
FROM customer_totals t JOIN clean_customers c USING (customer_id)
ORDER BY t.revenue DESC NULLS LAST, t.customer_id LIMIT 10
"""

TOP_PRODUCTS = CLEAN_TABLES + """
SELECT t.product_id, p.product_name, p.category, t.units_sold, t.transactions, t.revenue
FROM product_totals t JOIN clean_products p USING (product_id)
ORDER BY t.revenue DESC NULLS LAST, t.product_id LIMIT 10
"""

CATEGORY_REVENUE = CLEAN_TABLES + f"""
, g AS (
  SELECT p.category, count(DISTINCT s.product_id) AS products, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
         {_money("sum(s.revenue)")} AS revenue, {_money("sum(s.profit)")} AS profit
  FROM clean_sales s JOIN clean_products p USING (product_id) GROUP BY 1)
SELECT *, {_MARGIN} AS profit_margin_percent FROM g ORDER BY revenue DESC NULLS LAST, category
"""

REGION_REVENUE = CLEAN_TABLES + f"""
, g AS (
  SELECT st.region, count(DISTINCT s.store_id) AS stores, count(*) AS transactions,
         {_money("sum(s.revenue)")} AS revenue, {_money("sum(s.profit)")} AS profit
  FROM clean_sales s JOIN clean_stores st USING (store_id) GROUP BY 1)
SELECT *, {_ratio("revenue", "stores")} AS revenue_per_store FROM g ORDER BY revenue DESC NULLS LAST, region
"""

MONTHLY_AOV = CLEAN_TABLES + f"""
SELECT month, {_ratio("revenue", "transactions")} AS average_order_value, revenue, transactions
FROM monthly ORDER BY month
"""

REPEAT_RATE = CLEAN_TABLES + f"""
, per AS (SELECT customer_id, count(*) AS n FROM clean_sales GROUP BY 1)
, g AS (SELECT count(*) AS purchasing_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers FROM per)
SELECT *, {_ratio("repeat_customers", "purchasing_customers", 0, 0, 2, 100)} AS repeat_customer_rate FROM g
"""

LIFETIME_VALUE = CLEAN_TABLES + """
SELECT t.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier, t.first_purchase_date,
       t.last_purchase_date, t.transactions AS total_orders, t.revenue AS lifetime_value, t.profit AS lifetime_profit
FROM customer_totals t JOIN clean_customers c USING (customer_id)
ORDER BY lifetime_value DESC NULLS LAST, customer_id
"""

RFM_METRICS = CLEAN_TABLES + "SELECT * FROM rfm_metrics"
RFM_SCORES = CLEAN_TABLES + "SELECT * FROM rfm_scores"
CUSTOMER_RFM = CLEAN_TABLES + "SELECT * FROM customer_rfm"

RFM_SEGMENT_SUMMARY = CLEAN_TABLES + f"""
, g AS (SELECT rfm_segment, count(*) AS customers, sum(recency_days) AS rs, count(recency_days) AS rn,
               sum(frequency) AS fs, sum(monetary_value) AS ms FROM customer_rfm GROUP BY 1)
SELECT rfm_segment, customers, {_ratio("rs", "rn", 0, 0, 1)} AS avg_recency_days,
       {_ratio("fs", "customers", 0, 0, 1)} AS avg_frequency, {_ratio("ms", "customers")} AS avg_monetary_value
FROM g ORDER BY customers DESC, rfm_segment
"""

CHURN_RISK = CLEAN_TABLES + """
SELECT customer_id, first_name || ' ' || last_name AS customer_name, loyalty_tier, recency_days, frequency, monetary_value
FROM rfm_metrics WHERE recency_days >= 180 AND frequency >= 5
ORDER BY monetary_value DESC NULLS LAST, customer_id LIMIT 100
"""

COHORT_RETENTION = CLEAN_TABLES + """
, cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM clean_sales)
, f AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS fm FROM cm)
, o AS (SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
               CAST((year(f.m) - year(f.fm)) * 12 + month(f.m) - month(f.fm) AS INTEGER) AS months_since_first_purchase,
               f.customer_id
        FROM f JOIN clean_customers c USING (customer_id))
SELECT signup_month, months_since_first_purchase, count(DISTINCT customer_id) AS active_customers
FROM o WHERE months_since_first_purchase BETWEEN 0 AND 12
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

BEST_SELLERS = CLEAN_TABLES + """
SELECT t.product_id, p.product_name, p.category, t.units_sold, t.revenue, t.profit
FROM product_totals t JOIN clean_products p USING (product_id)
ORDER BY t.units_sold DESC NULLS LAST, t.product_id LIMIT 20
"""

TOP_MARGIN_PRODUCTS = CLEAN_TABLES + f"""
, g AS (SELECT t.product_id, p.product_name, p.category, t.revenue, t.profit, {_MARGIN} AS profit_margin_percent
        FROM product_totals t JOIN clean_products p USING (product_id) WHERE t.revenue >= 1000)
SELECT * FROM g ORDER BY profit_margin_percent DESC NULLS LAST, revenue DESC, product_id LIMIT 20
"""

_BAND = """CASE WHEN discount_percent = 0 THEN 'No discount' WHEN discount_percent <= 0.10 THEN 'Low discount'
                WHEN discount_percent <= 0.20 THEN 'Medium discount' ELSE 'High discount' END"""

DISCOUNT_BANDS = CLEAN_TABLES + f"""
, g AS (SELECT {_BAND} AS discount_band, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
               {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit FROM clean_sales GROUP BY 1)
SELECT discount_band, transactions, units_sold, {_ratio("revenue", "transactions")} AS avg_order_revenue, revenue, profit,
       {_MARGIN} AS profit_margin_percent
FROM g ORDER BY revenue DESC NULLS LAST, discount_band
"""

PAYMENT_MIX = CLEAN_TABLES + f"""
, g AS (SELECT payment_method, count(*) AS transactions, {_money("sum(revenue)")} AS revenue FROM clean_sales GROUP BY 1)
SELECT payment_method, transactions, revenue, {_ratio("revenue", "transactions")} AS average_order_value,
       {_ratio("transactions", "(SELECT count(*) FROM clean_sales)", 0, 0, 2, 100)} AS transaction_share_percent
FROM g ORDER BY revenue DESC NULLS LAST, payment_method NULLS LAST
"""

WEEKDAY_WEEKEND = CLEAN_TABLES + f"""
, g AS (SELECT CASE WHEN isodow(transaction_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
               count(*) AS transactions, {_money("sum(revenue)")} AS revenue FROM clean_sales GROUP BY 1)
SELECT day_type, transactions, revenue, {_ratio("revenue", "transactions")} AS average_order_value
FROM g ORDER BY revenue DESC NULLS LAST, day_type
"""

SEASONAL_SALES = CLEAN_TABLES + f"""
, g AS (SELECT CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter' WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
                    WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
               count(*) AS transactions, {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit
        FROM clean_sales GROUP BY 1)
SELECT season, transactions, revenue, profit, {_ratio("revenue", "transactions")} AS average_order_value
FROM g ORDER BY revenue DESC NULLS LAST, season
"""

LOYALTY_TIERS = CLEAN_TABLES + f"""
, g AS (SELECT c.loyalty_tier, count(DISTINCT c.customer_id) AS customers,
               CAST(coalesce(sum(t.transactions), 0) AS BIGINT) AS transactions,
               CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(22,2)) AS revenue
        FROM clean_customers c LEFT JOIN customer_totals t USING (customer_id) GROUP BY 1)
SELECT loyalty_tier, customers, transactions, revenue, {_ratio("revenue", "transactions")} AS average_order_value,
       {_ratio("revenue", "customers")} AS revenue_per_customer
FROM g ORDER BY revenue DESC NULLS LAST, loyalty_tier NULLS FIRST
"""

DECLINING_SPEND = CLEAN_TABLES + f"""
, cm AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, {_money("sum(revenue)")} AS rev
         FROM clean_sales GROUP BY 1, 2)
, r AS (SELECT customer_id, m, rev, lead(rev) OVER w AS prev, lead(m) OVER w AS pm, row_number() OVER w AS rn
        FROM cm WINDOW w AS (PARTITION BY customer_id ORDER BY m DESC))
, d AS (SELECT customer_id, m AS latest_active_month, rev AS latest_month_revenue, prev AS previous_month_revenue,
               {_ratio("rev - prev", "prev", 2, 2, 2, 100)} AS change_percent
        FROM r WHERE rn = 1 AND pm IS NOT NULL AND rev < prev)
SELECT * FROM d ORDER BY change_percent ASC NULLS LAST, customer_id LIMIT 100
"""

TOP_CATEGORY_BY_REGION = CLEAN_TABLES + f"""
, rc AS (SELECT st.region, p.category, {_money("sum(s.revenue)")} AS revenue
         FROM clean_sales s JOIN clean_stores st USING (store_id) JOIN clean_products p USING (product_id) GROUP BY 1, 2)
, m AS (SELECT *, max(revenue) OVER (PARTITION BY region) AS best FROM rc)
SELECT region, category, revenue FROM m WHERE revenue = best ORDER BY region, category
"""

PRODUCT_RANK = CLEAN_TABLES + """
SELECT p.category, t.product_id, p.product_name, t.revenue,
       CAST(rank() OVER (PARTITION BY p.category ORDER BY t.revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM product_totals t JOIN clean_products p USING (product_id)
ORDER BY category, revenue_rank, product_id
"""

MOVING_AVERAGE = CLEAN_TABLES + f"""
, w AS (SELECT month, revenue, sum(revenue) OVER f AS s, count(revenue) OVER f AS n FROM monthly
        WINDOW f AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT month, revenue, {_ratio("s", "n")} AS three_month_moving_avg FROM w ORDER BY month
"""

STORE_RANK = CLEAN_TABLES + """
SELECT st.region, t.store_id, st.store_name, t.transactions, t.revenue, t.profit,
       CAST(row_number() OVER (PARTITION BY st.region ORDER BY t.revenue DESC NULLS LAST, t.store_id) AS INTEGER) AS region_store_rank
FROM store_totals t JOIN clean_stores st USING (store_id)
ORDER BY region, region_store_rank
"""

RUNNING_REVENUE = CLEAN_TABLES + f"""
SELECT month, revenue, {_money("sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")}
       AS cumulative_revenue
FROM monthly ORDER BY month
"""

TRANSACTION_DETAILS = CLEAN_TABLES + """
SELECT s.transaction_id, s.transaction_date, s.customer_id, c.first_name, c.last_name, c.email, c.gender, c.age,
       c.city AS customer_city, c.state AS customer_state, c.signup_date, c.loyalty_tier, s.product_id,
       p.product_name, p.category, p.subcategory, s.store_id, st.store_name, st.city AS store_city,
       st.state AS store_state, st.region, s.quantity, s.unit_price, s.discount_percent, s.payment_method,
       s.revenue, s.profit
FROM clean_sales s JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
JOIN clean_stores st USING (store_id)
"""

ENRICH_TRANSACTIONS = CLEAN_TABLES + "SELECT * FROM wide"
CLEAN_TRANSACTIONS = CLEAN_TABLES + "SELECT * FROM clean_sales"
CLEAN_PRODUCTS = CLEAN_TABLES + "SELECT * FROM clean_products"
NORMALIZE_CUSTOMERS = CLEAN_TABLES + "SELECT * FROM clean_customers"
NORMALIZE_STORES = CLEAN_TABLES + "SELECT * FROM clean_stores"

TABLE_ROW_COUNTS = CLEAN_TABLES + """
SELECT 'customers' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'stores', count(*) FROM clean_stores
UNION ALL SELECT 'transactions', count(*) FROM clean_sales
"""

_REQUIRED = {
    "customers": ("customers", "customer_id first_name last_name email gender age city state signup_date loyalty_tier"),
    "products": ("products", "product_id product_name category subcategory unit_price cost"),
    "stores": ("stores", "store_id store_name city state region"),
    "transactions": (
        "sales_transactions",
        "transaction_id customer_id product_id store_id transaction_date quantity unit_price discount_percent "
        "payment_method revenue profit",
    ),
}

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{col}' AS rule, count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {src}"
    for name, (src, cols) in _REQUIRED.items()
    for col in cols.split()
)


def _repeats(table: str, src: str, rule: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {key} AS k, count(*) AS n FROM {src} WHERE {key} IS NOT NULL GROUP BY 1)"
    )


CHECK_UNIQUE = "\nUNION ALL\n".join(
    [
        _repeats("customers", "customers", "customer_id", "customer_id"),
        _repeats("customers", "customers", "email", "email"),
        _repeats("customers", "customers", "email_normalized", "lower(trim(email, ' '))"),
        _repeats("products", "products", "product_id", "product_id"),
        _repeats("stores", "stores", "store_id", "store_id"),
        _repeats("transactions", "sales_transactions", "transaction_id", "transaction_id"),
    ]
)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT 'transactions' AS table_name, '{key}' AS rule, count(*) AS violations FROM sales_transactions s "
    f"WHERE s.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = s.{key})"
    for key, dim in (("customer_id", "customers"), ("product_id", "products"), ("store_id", "stores"))
)

CHECK_RANGES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {src}"
    for table, src, rule, cond in (
        ("customers", "customers", "age_range", "age < 18 OR age > 100"),
        ("products", "products", "unit_price_positive", "unit_price <= 0"),
        ("products", "products", "cost_positive", "cost <= 0"),
        ("products", "products", "cost_below_price", "cost >= unit_price"),
        ("transactions", "sales_transactions", "quantity_positive", "quantity <= 0"),
        ("transactions", "sales_transactions", "unit_price_positive", "unit_price <= 0"),
        ("transactions", "sales_transactions", "discount_range", "discount_percent < 0 OR discount_percent > 1"),
        ("transactions", "sales_transactions", "revenue_nonnegative", "revenue < 0"),
    )
)

CHECK_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS rule, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({values})) AS violations FROM {src}"
    for table, src, col, values in (
        ("customers", "customers", "loyalty_tier", "'Bronze', 'Silver', 'Gold', 'Platinum'"),
        ("products", "products", "category", "'Electronics', 'Clothing', 'Beauty', 'Home', 'Grocery', 'Sports', 'Books'"),
        ("stores", "stores", "region", "'Northeast', 'South', 'Midwest', 'West'"),
        ("transactions", "sales_transactions", "payment_method", "'Credit Card', 'Debit Card', 'PayPal', 'Cash', 'Gift Card'"),
    )
)

REGION_CATEGORY_MONTH_REVENUE = CLEAN_TABLES + f"""
SELECT CAST(date_trunc('month', s.transaction_date) AS DATE) AS month, st.region, p.category, count(*) AS transactions,
       CAST(sum(s.quantity) AS BIGINT) AS units_sold, {_money("sum(s.revenue)")} AS revenue, {_money("sum(s.profit)")} AS profit
FROM clean_sales s JOIN clean_stores st USING (store_id) JOIN clean_products p USING (product_id)
GROUP BY 1, 2, 3
"""

CUSTOMER_MONTHLY_SPEND = CLEAN_TABLES + f"""
, cm AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
                {_money("sum(revenue)")} AS revenue FROM clean_sales GROUP BY 1, 2)
SELECT *, CAST((year(month) - year(min(month) OVER (PARTITION BY customer_id))) * 12
               + month(month) - month(min(month) OVER (PARTITION BY customer_id)) AS INTEGER) AS months_since_first
FROM cm
"""

STORE_DAILY_REVENUE = CLEAN_TABLES + f"""
SELECT store_id, transaction_date, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit
FROM clean_sales GROUP BY 1, 2
"""

PRODUCT_MONTHLY_UNITS = CLEAN_TABLES + f"""
SELECT product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(*) AS transactions, {_money("sum(revenue)")} AS revenue
FROM clean_sales GROUP BY 1, 2
"""

STORE_REPEAT_CUSTOMERS = CLEAN_TABLES + f"""
, v AS (SELECT DISTINCT store_id, customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM clean_sales)
, g AS (SELECT v.store_id, v.month, count(*) AS customers,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM v w WHERE w.store_id = v.store_id AND w.customer_id = v.customer_id
                                              AND w.month = CAST(v.month + INTERVAL 1 MONTH AS DATE))) AS returning_next_month
        FROM v GROUP BY 1, 2)
SELECT *, {_ratio("returning_next_month", "customers", 0, 0, 2, 100)} AS return_rate_percent FROM g
"""

CUSTOMER_CATEGORY_MIX = CLEAN_TABLES + f"""
, g AS (SELECT s.customer_id, CAST(date_trunc('month', s.transaction_date) AS DATE) AS month, p.category,
               {_money("sum(s.revenue)")} AS revenue
        FROM clean_sales s JOIN clean_products p USING (product_id) GROUP BY 1, 2, 3)
, t AS (SELECT *, sum(revenue) OVER (PARTITION BY customer_id, month) AS month_total FROM g)
SELECT customer_id, month, category, revenue, {_ratio("revenue", "month_total", 2, 2, 2, 100)} AS share_percent FROM t
"""

LATEST_TRANSACTION_VERSIONS = """
WITH v AS (SELECT transaction_id, count(DISTINCT ingested_at) AS versions, min(ingested_at) AS first_ingested_at
           FROM sales_transactions GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn FROM sales_transactions)
SELECT r.transaction_id, r.customer_id, r.product_id, r.store_id, r.transaction_date, r.quantity, r.unit_price,
       r.discount_percent, r.payment_method, r.revenue, r.profit, r.ingested_at, v.versions, v.first_ingested_at
FROM r JOIN v USING (transaction_id) WHERE r.rn = 1
"""

LATE_ARRIVAL_REPORT = """
WITH d AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_id, ingested_at,
                  CAST(DATE '1970-01-01' + CAST(epoch_us(ingested_at) // 86400000000 AS INTEGER) - transaction_date AS INTEGER) AS delay
           FROM sales_transactions),
copies AS (SELECT month, transaction_id, ingested_at, count(*) AS k FROM d GROUP BY 1, 2, 3),
resent AS (SELECT month, transaction_id FROM copies GROUP BY 1, 2 HAVING count(*) > 1)
SELECT d.month, count(*) AS arrived_rows, count(*) FILTER (WHERE delay > 2) AS late_rows, max(delay) AS max_delay_days,
       (SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) FROM copies c WHERE c.month = d.month) AS repeated_rows,
       (SELECT count(*) FROM resent r WHERE r.month = d.month) AS resent_ids
FROM d GROUP BY d.month
"""

HOLIDAY_WEIGHTS = """
WITH d AS (SELECT DISTINCT transaction_date FROM sales_transactions WHERE transaction_date IS NOT NULL),
w AS (SELECT transaction_date, CAST(CASE
        WHEN month(transaction_date) IN (11, 12) THEN 1.75
        WHEN (month(transaction_date) = 1 AND day(transaction_date) = 1) OR (month(transaction_date) = 7 AND day(transaction_date) = 4)
             OR (month(transaction_date) = 9 AND day(transaction_date) = 1) THEN 1.35
        WHEN month(transaction_date) IN (5, 6, 8) THEN 1.12
        ELSE 1.00 END AS DECIMAL(3,2)) AS weight FROM d)
SELECT transaction_date, weight, CAST(weight AS DOUBLE) / CAST(sum(weight) OVER () AS DOUBLE) AS weight_share FROM w
"""

_EXACT = "s.quantity * coalesce(s.unit_price, p.unit_price) * (1 - s.discount_percent)"

PRICE_TRANSACTIONS = f"""
WITH s AS (SELECT DISTINCT ON (transaction_id, ingested_at) * FROM sales_transactions),
r AS (SELECT s.transaction_id, s.ingested_at, s.revenue AS stored_revenue, s.profit AS stored_profit,
             CASE WHEN p.product_id IS NOT NULL THEN {_ratio(_EXACT, "1", 4, 0, 2)} END AS revenue,
             CASE WHEN p.product_id IS NOT NULL THEN {_ratio(_EXACT + " - s.quantity * p.cost", "1", 4, 0, 2)} END AS profit
      FROM s LEFT JOIN products p USING (product_id))
SELECT transaction_id, ingested_at, CAST(revenue AS DECIMAL(12,2)) AS revenue, CAST(profit AS DECIMAL(12,2)) AS profit,
       (revenue IS NOT DISTINCT FROM stored_revenue AND profit IS NOT DISTINCT FROM stored_profit) AS matches_stored
FROM r
"""

FILTER_SLICE = CLEAN_TABLES + "SELECT * FROM slice"

FILTER_OPTIONS = CLEAN_TABLES + """
SELECT 'date_min' AS facet, strftime(min(transaction_date), '%Y-%m-%d') AS value FROM wide
UNION ALL SELECT 'date_max', strftime(max(transaction_date), '%Y-%m-%d') FROM wide
UNION ALL SELECT DISTINCT 'region', region FROM wide WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM wide WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'loyalty_tier', loyalty_tier FROM wide WHERE loyalty_tier IS NOT NULL
"""

SLICE_KPIS = CLEAN_TABLES + f"""
, t AS (SELECT {_money("sum(revenue)")} AS total_revenue, {_money("sum(profit)")} AS total_profit,
               count(DISTINCT transaction_id) AS total_transactions FROM slice)
SELECT *, CASE WHEN total_transactions > 0 THEN CAST(total_revenue AS DOUBLE) / total_transactions END AS average_order_value,
       CASE WHEN total_revenue <> 0 THEN 100 * CAST(total_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS profit_margin
FROM t
"""

SLICE_MONTHLY = CLEAN_TABLES + f"""
, m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_money("sum(revenue)")} AS revenue,
               {_money("sum(profit)")} AS profit, count(*) AS transactions FROM slice GROUP BY 1)
, g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue, profit, transactions,
       CASE WHEN prev <> 0 THEN 100 * (CAST(revenue AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) END AS mom_growth_percent
FROM g ORDER BY month
"""

SLICE_CUSTOMERS = CLEAN_TABLES + "SELECT * FROM slice_customers_seg"

SLICE_SEGMENT_COUNTS = CLEAN_TABLES + """
, labels AS (SELECT * FROM (VALUES (0, 'Champions'), (1, 'Loyal Customers'), (2, 'Needs Attention'), (3, 'At Risk')) t(o, segment))
SELECT l.segment, count(c.customer_id) AS customers
FROM labels l LEFT JOIN slice_customers_seg c ON c.rfm_segment = l.segment
GROUP BY l.segment, l.o ORDER BY customers DESC, l.o
"""

SLICE_TOP_CUSTOMERS = CLEAN_TABLES + """
SELECT customer_id, customer_name, loyalty_tier, transactions, revenue, profit FROM slice_customers_seg
ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
"""

SLICE_CHURN_RISK = CLEAN_TABLES + """
SELECT customer_id, customer_name, loyalty_tier, recency_days, transactions, revenue FROM slice_customers_seg
WHERE recency_days >= 180 AND transactions >= 5 ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 20
"""

SLICE_TOP_PRODUCTS = CLEAN_TABLES + f"""
SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold, {_money("sum(revenue)")} AS revenue,
       {_money("sum(profit)")} AS profit
FROM slice GROUP BY 1, 2, 3 ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""

SLICE_CATEGORIES = CLEAN_TABLES + f"""
, g AS (SELECT category, {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit,
               CAST(sum(quantity) AS BIGINT) AS units_sold FROM slice WHERE category IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN revenue <> 0 THEN 100 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS profit_margin_percent
FROM g ORDER BY revenue DESC NULLS LAST, category
"""

SLICE_REGIONS = CLEAN_TABLES + f"""
SELECT region, {_money("sum(revenue)")} AS revenue, {_money("sum(profit)")} AS profit FROM slice GROUP BY 1
ORDER BY revenue DESC NULLS LAST, region
"""

SLICE_STORE_RANK = CLEAN_TABLES + f"""
, g AS (SELECT region, store_id, store_name, count(*) AS transactions, {_money("sum(revenue)")} AS revenue,
               {_money("sum(profit)")} AS profit FROM slice GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST, store_id) AS INTEGER) AS region_rank
FROM g ORDER BY region, region_rank LIMIT 20
"""

SLICE_RECOMMENDATIONS = CLEAN_TABLES + """
, cats AS (SELECT category, sum(revenue) AS revenue, sum(profit) AS profit FROM slice WHERE category IS NOT NULL GROUP BY 1)
, regs AS (SELECT region, sum(revenue) AS revenue FROM slice WHERE region IS NOT NULL GROUP BY 1)
SELECT (SELECT category FROM cats WHERE revenue IS NOT NULL ORDER BY revenue DESC, category LIMIT 1) AS top_category,
       (SELECT region FROM regs WHERE revenue IS NOT NULL ORDER BY revenue DESC, region LIMIT 1) AS top_region,
       (SELECT count(*) FROM slice_customers_seg WHERE rfm_segment = 'At Risk') AS at_risk_count,
       (SELECT category FROM cats WHERE revenue <> 0 ORDER BY profit / revenue DESC, category LIMIT 1) AS margin_leader
"""

DATASET_SUMMARY = CLEAN_TABLES + """
SELECT 'transactions' AS metric, CAST(count(*) AS DECIMAL(22,2)) AS value FROM wide
UNION ALL SELECT 'customers', CAST(count(DISTINCT customer_id) AS DECIMAL(22,2)) FROM wide
UNION ALL SELECT 'products', CAST(count(DISTINCT product_id) AS DECIMAL(22,2)) FROM wide
UNION ALL SELECT 'stores', CAST(count(DISTINCT store_id) AS DECIMAL(22,2)) FROM wide
UNION ALL SELECT 'revenue', CAST(sum(revenue) AS DECIMAL(22,2)) FROM wide
UNION ALL SELECT 'profit', CAST(sum(profit) AS DECIMAL(22,2)) FROM wide
"""

_HISTORY = f"""{CLEAN_TABLES},
_changes AS (
  SELECT DISTINCT customer_id, updated_at AS valid_from, lower(trim(change_type, ' ')) = 'delete' AS deleted,
         {_title("trim(first_name, ' ')")} AS first_name, {_title("trim(last_name, ' ')")} AS last_name,
         lower(trim(email, ' ')) AS email, gender, age, city, state, signup_date, loyalty_tier
  FROM customer_updates
),
_all_versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM (SELECT * FROM _changes UNION ALL BY NAME SELECT *, NULL AS valid_from, false AS deleted FROM clean_customers)
),
history AS (
  SELECT customer_id, valid_from, valid_to, first_name, last_name, email, gender, age, city, state, signup_date, loyalty_tier
  FROM _all_versions WHERE NOT deleted
)"""

CUSTOMER_HISTORY = f"{_HISTORY} SELECT * FROM history"

TIER_CHANGE_EFFECT = f"""{_HISTORY},
tiers AS (SELECT *, {_title("trim(loyalty_tier, ' ')")} AS tier FROM history),
moves AS (
  SELECT a.customer_id, b.tier AS from_tier, a.tier AS to_tier, CAST(a.valid_from AS DATE) AS day
  FROM tiers a JOIN tiers b ON a.customer_id = b.customer_id AND b.valid_to = a.valid_from AND a.tier <> b.tier
),
inside AS (
  SELECT * FROM moves WHERE day - 90 >= (SELECT min(transaction_date) FROM clean_sales)
    AND day + 89 <= (SELECT max(transaction_date) FROM clean_sales)
),
spent AS (
  SELECT m.customer_id, m.from_tier, m.to_tier, m.day,
         sum(CASE WHEN s.transaction_date < m.day THEN revenue END) AS before,
         sum(CASE WHEN s.transaction_date >= m.day THEN revenue END) AS after
  FROM (SELECT *, row_number() OVER () AS move FROM inside) m
  LEFT JOIN clean_sales s ON s.customer_id = m.customer_id AND s.transaction_date BETWEEN m.day - 90 AND m.day + 89
  GROUP BY m.move, m.customer_id, m.from_tier, m.to_tier, m.day
)
SELECT from_tier, to_tier, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       {_money("coalesce(sum(before), 0)")} AS revenue_before, {_money("coalesce(sum(after), 0)")} AS revenue_after
FROM spent GROUP BY from_tier, to_tier"""

REVENUE_AS_KNOWN = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE) AS as_of_month
  FROM sales_transactions
),
known AS (
  SELECT m.as_of_month, s.*, row_number() OVER (PARTITION BY m.as_of_month, s.transaction_id ORDER BY s.ingested_at DESC) AS rn
  FROM months m JOIN sales_transactions s ON s.ingested_at < m.as_of_month + INTERVAL 1 MONTH
)
SELECT as_of_month, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, count(*) AS transactions, {_money("sum(revenue)")} AS revenue
FROM known
WHERE rn = 1 AND NOT coalesce(quantity <= 0 OR unit_price <= 0 OR discount_percent < 0 OR discount_percent > 1, false)
GROUP BY 1, 2"""

LINKED_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE seen AS (
  SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers
  UNION SELECT customer_id, lower(trim(email, ' ')) FROM customer_updates
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM seen a JOIN seen b ON a.email = b.email AND a.email <> ''),
reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM seen
  UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a"""

STORE_BASKET_OVERLAP = f"""{CLEAN_TABLES},
bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month, category
  FROM clean_sales JOIN clean_products USING (product_id)
)
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.customer_id) AS customers
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.month = b.month AND a.category < b.category
GROUP BY 1, 2"""

QUERIES = {
    "kpi_summary": KPI_SUMMARY,
    "monthly_trend": MONTHLY_TREND,
    "mom_growth": MOM_GROWTH,
    "top_customers": TOP_CUSTOMERS,
    "top_products": TOP_PRODUCTS,
    "category_revenue": CATEGORY_REVENUE,
    "region_revenue": REGION_REVENUE,
    "monthly_aov": MONTHLY_AOV,
    "repeat_rate": REPEAT_RATE,
    "lifetime_value": LIFETIME_VALUE,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY,
    "churn_risk": CHURN_RISK,
    "cohort_retention": COHORT_RETENTION,
    "best_sellers": BEST_SELLERS,
    "top_margin_products": TOP_MARGIN_PRODUCTS,
    "discount_bands": DISCOUNT_BANDS,
    "payment_mix": PAYMENT_MIX,
    "weekday_weekend": WEEKDAY_WEEKEND,
    "seasonal_sales": SEASONAL_SALES,
    "loyalty_tiers": LOYALTY_TIERS,
    "declining_spend": DECLINING_SPEND,
    "top_category_by_region": TOP_CATEGORY_BY_REGION,
    "product_rank": PRODUCT_RANK,
    "moving_average": MOVING_AVERAGE,
    "store_rank": STORE_RANK,
    "running_revenue": RUNNING_REVENUE,
    "monthly_revenue": MONTHLY_REVENUE,
    "transaction_details": TRANSACTION_DETAILS,
    "enrich_transactions": ENRICH_TRANSACTIONS,
    "rfm_metrics": RFM_METRICS,
    "rfm_scores": RFM_SCORES,
    "customer_rfm": CUSTOMER_RFM,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "clean_products": CLEAN_PRODUCTS,
    "normalize_customers": NORMALIZE_CUSTOMERS,
    "normalize_stores": NORMALIZE_STORES,
    "table_row_counts": TABLE_ROW_COUNTS,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_ranges": CHECK_RANGES,
    "check_domains": CHECK_DOMAINS,
    "region_category_month_revenue": REGION_CATEGORY_MONTH_REVENUE,
    "customer_monthly_spend": CUSTOMER_MONTHLY_SPEND,
    "store_daily_revenue": STORE_DAILY_REVENUE,
    "product_monthly_units": PRODUCT_MONTHLY_UNITS,
    "store_repeat_customers": STORE_REPEAT_CUSTOMERS,
    "customer_category_mix": CUSTOMER_CATEGORY_MIX,
    "store_basket_overlap": STORE_BASKET_OVERLAP,
    "customer_history": CUSTOMER_HISTORY,
    "tier_change_effect": TIER_CHANGE_EFFECT,
    "revenue_as_known": REVENUE_AS_KNOWN,
    "linked_customer_accounts": LINKED_CUSTOMER_ACCOUNTS,
    "latest_transaction_versions": LATEST_TRANSACTION_VERSIONS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "holiday_weights": HOLIDAY_WEIGHTS,
    "price_transactions": PRICE_TRANSACTIONS,
    "filter_slice": FILTER_SLICE,
    "filter_options": FILTER_OPTIONS,
    "slice_kpis": SLICE_KPIS,
    "slice_monthly": SLICE_MONTHLY,
    "slice_customers": SLICE_CUSTOMERS,
    "slice_segment_counts": SLICE_SEGMENT_COUNTS,
    "slice_top_customers": SLICE_TOP_CUSTOMERS,
    "slice_churn_risk": SLICE_CHURN_RISK,
    "slice_top_products": SLICE_TOP_PRODUCTS,
    "slice_categories": SLICE_CATEGORIES,
    "slice_regions": SLICE_REGIONS,
    "slice_store_rank": SLICE_STORE_RANK,
    "slice_recommendations": SLICE_RECOMMENDATIONS,
    "dataset_summary": DATASET_SUMMARY,
}
