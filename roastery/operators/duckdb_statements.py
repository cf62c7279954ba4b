"""Independent SQL statements of what the jobs return, for DuckDB.

They read the raw tables as views named ``sale_records``,
``customer_roster``, ``product_catalog``, ``city_directory`` and
``feed_batches`` and restate each job's rules in plain SQL: window
functions instead of aggregates and joins, ``strip_accents(lower(...))``
instead of the ICU collation, and integer arithmetic for rounded ratios.
The test suite runs the Spark job and the statement over the same tables
and compares the rows.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str) -> str:
    """Exact quotient rounded half away from zero to 2 places; NULL on a zero divisor."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((200 * abs({n}) + abs({d})) // (2 * abs({d}))) END AS DECIMAL(38,2)) * 0.01 AS DECIMAL(23,2))"
    )


def name_key_sql(col: str) -> str:
    return f"strip_accents(lower({col}))"


# The stages from raw tables to the reporting view, as common table expressions.
PIPELINE_CTES = f"""
loaded_sales AS (
  SELECT sale_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
         product_id, quantity, customer_id, total_amount, rating, source_file, ingested_at
  FROM sale_records),
current_sales AS (
  SELECT sale_id, sale_date, product_id, quantity, customer_id, total_amount, rating, source_file, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
          ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, quantity DESC NULLS LAST,
          total_amount DESC NULLS LAST, rating DESC NULLS LAST, product_id DESC NULLS LAST,
          customer_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS version_rank
        FROM loaded_sales)
  WHERE version_rank = 1),
customers AS (
  SELECT customer_id, customer_name, city_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY customer_name ASC NULLS LAST, city_id ASC NULLS LAST) AS r FROM customer_roster)
  WHERE r = 1),
products AS (
  SELECT product_id, product_name, price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY product_name ASC NULLS LAST, price ASC NULLS LAST) AS r FROM product_catalog)
  WHERE r = 1),
grouped_customers AS (
  SELECT customer_id, customer_name, city_id,
         min(customer_id) OVER (PARTITION BY {name_key_sql('customer_name')}, city_id) AS keep_id,
         count(*) OVER (PARTITION BY {name_key_sql('customer_name')}, city_id) AS group_size
  FROM customers WHERE customer_name IS NOT NULL AND city_id IS NOT NULL),
merge_plan AS (
  SELECT customer_id AS old_id, keep_id, customer_name, city_id
  FROM grouped_customers WHERE group_size > 1 AND customer_id <> keep_id),
merged_customers AS (
  SELECT * FROM customers c WHERE NOT EXISTS (SELECT 1 FROM merge_plan m WHERE m.old_id = c.customer_id)),
remapped AS (
  SELECT s.sale_id, s.sale_date, s.product_id, s.quantity, coalesce(m.keep_id, s.customer_id) AS customer_id,
         s.total_amount, s.rating, s.source_file, s.ingested_at
  FROM current_sales s LEFT JOIN merge_plan m ON s.customer_id = m.old_id),
priced AS (
  SELECT r.*, p.product_name, p.price AS product_price, p.product_id IS NOT NULL AS has_product,
         CAST(p.price * r.quantity AS DECIMAL(21,2)) AS expected_total
  FROM remapped r LEFT JOIN products p ON r.product_id = p.product_id),
repaired AS (
  SELECT sale_id, sale_date, product_id, quantity, customer_id,
         CASE WHEN has_product AND total_amount <> expected_total
              THEN CAST(expected_total AS DECIMAL(12,2)) ELSE total_amount END AS total_amount,
         rating, source_file, ingested_at, total_amount AS amount_before
  FROM priced),
report_before AS (
  SELECT s.sale_id, s.sale_date, s.customer_id, c.customer_name, c.city_id, p.product_id, p.product_name,
         p.price AS product_price, s.quantity, CAST(p.price * s.quantity AS DECIMAL(21,2)) AS expected_total,
         s.total_amount, s.rating, s.amount_before
  FROM repaired s JOIN merged_customers c ON s.customer_id = c.customer_id
                  JOIN products p ON s.product_id = p.product_id),
report AS (SELECT * EXCLUDE (amount_before) FROM report_before),
city_kpis AS (
  SELECT city_id, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(quantity) AS BIGINT) AS items_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
         {ratio_sql('sum(total_amount)', 'count(*)')} AS aov,
         {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
  FROM report GROUP BY city_id),
name_groups AS (
  SELECT {name_key_sql('product_name')} AS name_key, min(product_name) AS product_name,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
         sum(rating) AS rating_sum, count(rating) AS rating_count
  FROM report GROUP BY 1),
city_name_groups AS (
  SELECT city_id, min(product_name) AS product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM report GROUP BY city_id, {name_key_sql('product_name')}),
monthly AS (
  SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS total_orders,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
         {ratio_sql('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
         {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
  FROM report WHERE sale_date IS NOT NULL GROUP BY 1)
"""


def _with(select: str) -> str:
    return f"WITH {PIPELINE_CTES}\n{select}"


NULL_PROFILE_CUSTOMERS_SQL = """
SELECT CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customer_id,
       CAST(sum(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customer_name,
       CAST(sum(CASE WHEN city_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_city_id
FROM customer_roster"""

NULL_PROFILE_PRODUCTS_SQL = """
SELECT CAST(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_product_id,
       CAST(sum(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_product_name,
       CAST(sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price
FROM product_catalog"""

NULL_PROFILE_SALES_SQL = _with(", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_{c}"
    for c in ["sale_id", "sale_date", "product_id", "quantity", "customer_id", "total_amount", "rating"]
).join(["SELECT ", " FROM loaded_sales"]))

DUPLICATE_CUSTOMER_IDS_SQL = (
    "SELECT customer_id, count(*) AS cnt FROM customer_roster GROUP BY customer_id HAVING count(*) > 1")
DUPLICATE_PRODUCT_IDS_SQL = (
    "SELECT product_id, count(*) AS cnt FROM product_catalog GROUP BY product_id HAVING count(*) > 1")
DUPLICATE_SALE_IDS_SQL = "SELECT sale_id, count(*) AS cnt FROM sale_records GROUP BY sale_id HAVING count(*) > 1"

DUPLICATE_CUSTOMERS_SQL = _with(f"""
SELECT min(customer_name) AS customer_name, city_id, count(*) AS cnt
FROM customers GROUP BY {name_key_sql('customer_name')}, city_id HAVING count(*) > 1
ORDER BY cnt DESC, customer_name ASC NULLS FIRST, city_id ASC NULLS FIRST""")

DUPLICATE_PRODUCTS_SQL = _with(f"""
SELECT min(product_name) AS product_name, price, count(*) AS cnt
FROM products GROUP BY {name_key_sql('product_name')}, price HAVING count(*) > 1
ORDER BY cnt DESC, product_name ASC NULLS FIRST, price ASC NULLS FIRST""")

DUPLICATE_SALES_SQL = _with("""
SELECT sale_date, customer_id, product_id, quantity, total_amount, count(*) AS cnt
FROM current_sales GROUP BY ALL HAVING count(*) > 1
ORDER BY cnt DESC, sale_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
         quantity ASC NULLS FIRST, total_amount ASC NULLS FIRST""")

DUPLICATE_CUSTOMER_GROUPS_SQL = _with(f"""
SELECT min(customer_name) AS customer_name, city_id,
       string_agg(CAST(customer_id AS VARCHAR), ',' ORDER BY customer_id) AS ids_in_group, count(*) AS cnt
FROM customers GROUP BY {name_key_sql('customer_name')}, city_id HAVING count(*) > 1
ORDER BY cnt DESC, customer_name ASC NULLS FIRST, city_id ASC NULLS FIRST""")

DUPLICATE_CUSTOMER_ROWS_SQL = _with("""
SELECT customer_id, customer_name, city_id FROM grouped_customers WHERE group_size > 1
ORDER BY customer_name, city_id, customer_id""")

MERGE_PLAN_SQL = _with("SELECT old_id, keep_id, customer_name, city_id FROM merge_plan ORDER BY keep_id, old_id")

MERGE_MAP_SQL = _with("SELECT old_id, keep_id FROM merge_plan")

MERGE_IMPACT_SQL = _with("""
SELECT m.keep_id, m.old_id, count(s.sale_id) AS affected_sales_rows
FROM merge_plan m LEFT JOIN current_sales s ON s.customer_id = m.old_id
GROUP BY m.keep_id, m.old_id ORDER BY m.keep_id, m.old_id""")

LOAD_CUSTOMERS_SQL = _with("SELECT * FROM customers")
LOAD_PRODUCTS_SQL = _with("SELECT * FROM products")
LOAD_SALES_SQL = _with("SELECT * FROM loaded_sales")
LOAD_CITIES_SQL = "SELECT city_id, city_name, population, estimated_rent, city_rank FROM city_directory"
UPSERT_CURRENT_SALES_SQL = _with("SELECT * FROM current_sales")
REMAP_SALES_CUSTOMERS_SQL = _with("SELECT * FROM remapped")
DROP_MERGED_CUSTOMERS_SQL = _with("SELECT * FROM merged_customers")

DUPLICATES_AFTER_MERGE_SQL = _with(f"""
SELECT min(customer_name) AS customer_name, city_id, count(*) AS cnt
FROM merged_customers WHERE customer_name IS NOT NULL AND city_id IS NOT NULL
GROUP BY {name_key_sql('customer_name')}, city_id HAVING count(*) > 1""")

MISSING_CUSTOMER_REFS_SQL = _with("""
SELECT count(*) AS missing_customer_refs FROM remapped r
WHERE NOT EXISTS (SELECT 1 FROM merged_customers c WHERE c.customer_id = r.customer_id)""")

CUSTOMERS_PER_CITY_AFTER_MERGE_SQL = _with("""
SELECT c.city_id, count(*) AS customers_before,
       count(*) FILTER (WHERE m.old_id IS NULL) AS customers_after,
       count(*) FILTER (WHERE m.old_id IS NOT NULL) AS retired
FROM customers c LEFT JOIN merge_plan m ON m.old_id = c.customer_id
GROUP BY c.city_id ORDER BY c.city_id ASC NULLS FIRST""")

CUSTOMERS_WITHOUT_SALES_SQL = _with("""
SELECT customer_id, customer_name, city_id FROM merged_customers c
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.customer_id = c.customer_id)
ORDER BY city_id ASC NULLS FIRST, customer_id""")

AMOUNT_MISMATCH_COUNT_SQL = _with(
    "SELECT count(*) AS mismatches FROM priced WHERE has_product AND total_amount <> expected_total")

AMOUNT_MISMATCH_SAMPLE_SQL = _with("""
SELECT sale_id, product_id, product_name, quantity, product_price, total_amount, expected_total,
       CAST(total_amount - expected_total AS DECIMAL(22,2)) AS diff
FROM priced WHERE has_product AND total_amount <> expected_total
ORDER BY abs(total_amount - expected_total) DESC, sale_id LIMIT 20""")

REPAIR_AMOUNTS_SQL = _with("SELECT * EXCLUDE (amount_before) FROM repaired")

MISMATCHES_AFTER_REPAIR_SQL = _with("""
SELECT count(*) AS mismatches_after_fix FROM repaired r JOIN products p ON r.product_id = p.product_id
WHERE r.total_amount <> p.price * r.quantity""")

REPAIR_IMPACT_BY_CITY_SQL = _with("""
SELECT city_id, CAST(sum(amount_before) AS DECIMAL(22,2)) AS revenue_before,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue_after,
       CAST(sum(total_amount) - sum(amount_before) AS DECIMAL(23,2)) AS difference,
       count(*) FILTER (WHERE total_amount IS DISTINCT FROM amount_before) AS repaired_rows
FROM report_before GROUP BY city_id ORDER BY city_id ASC NULLS FIRST""")

PUBLISH_CLEAN_TABLES_SQL = REPAIR_AMOUNTS_SQL

SALES_REPORT_SQL = _with("SELECT * FROM report")

REPORT_ROW_CHECK_SQL = _with(
    "SELECT (SELECT count(*) FROM repaired) AS sales_rows, (SELECT count(*) FROM report) AS view_rows")

REPORT_PREVIEW_SQL = _with("SELECT * FROM report ORDER BY sale_date ASC NULLS FIRST, sale_id LIMIT 10")

REPORT_DATE_RANGE_SQL = _with("SELECT min(sale_date) AS first_date, max(sale_date) AS last_date FROM report")

CITY_KPIS_SQL = _with("SELECT * FROM city_kpis ORDER BY revenue DESC NULLS LAST, city_id")

OVERALL_KPIS_SQL = _with(f"""
SELECT count(*) AS orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS items_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {ratio_sql('sum(total_amount)', 'count(*)')} AS aov,
       {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
FROM report""")

CITY_COMPARISON_SQL = _with("""
SELECT city_id, revenue, unique_customers, avg_rating, aov FROM city_kpis
ORDER BY revenue DESC NULLS LAST, city_id""")

CITY_SUMMARY_SQL = _with("""
SELECT city_id, unique_customers, orders AS total_orders, items_sold AS total_units_sold,
       revenue AS total_revenue, aov AS avg_order_value, avg_rating
FROM city_kpis ORDER BY revenue DESC NULLS LAST, city_id""")

EXPORT_SUMMARY_CSV_SQL = CITY_SUMMARY_SQL

TOP_CITIES_SQL = _with("""
SELECT city_id, revenue AS total_revenue, unique_customers, orders AS total_orders,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rev_rank,
       CAST(rank() OVER (ORDER BY unique_customers DESC) AS INTEGER) AS cust_rank,
       CAST(rank() OVER (ORDER BY orders DESC) AS INTEGER) AS order_rank,
       CAST(rev_rank + cust_rank + order_rank AS INTEGER) AS combined_score
FROM city_kpis ORDER BY combined_score, city_id ASC NULLS FIRST LIMIT 3""")

CITY_MARKET_PROFILE_SQL = _with(f"""
SELECT d.city_id, d.city_name, d.population, d.estimated_rent, k.revenue,
       coalesce(k.unique_customers, 0) AS unique_customers,
       {ratio_sql('k.revenue', 'd.population')} AS revenue_per_resident
FROM city_directory d LEFT JOIN city_kpis k ON k.city_id = d.city_id
ORDER BY k.revenue DESC NULLS LAST, d.city_id""")

PRODUCT_DEMAND_SQL = _with(f"""
SELECT product_id, min(product_name) AS product_name, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
FROM report GROUP BY product_id ORDER BY units_sold DESC, product_id""")

TOP_PRODUCTS_BY_UNITS_SQL = _with("""
SELECT product_name, units AS units_sold FROM name_groups
ORDER BY units DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with("""
SELECT product_name, revenue FROM name_groups
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5""")

BEST_SELLING_PRODUCTS_SQL = _with(f"""
SELECT product_name, revenue, units AS total_units, {ratio_sql('rating_sum', 'rating_count')} AS avg_rating
FROM name_groups ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5""")

TOP_RATED_PRODUCTS_SQL = _with(f"""
SELECT min(product_name) AS product_name, count(*) AS rating_count,
       {ratio_sql('sum(rating)', 'count(*)')} AS avg_rating
FROM report WHERE rating IS NOT NULL GROUP BY {name_key_sql('product_name')} HAVING count(*) >= 5
ORDER BY avg_rating DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5""")

CITY_PRODUCT_DEMAND_SQL = _with("""
SELECT city_id, product_name, units_sold, revenue FROM city_name_groups
ORDER BY city_id ASC NULLS FIRST, units_sold DESC, product_name ASC NULLS FIRST""")

TOP_PRODUCT_PER_CITY_SQL = _with("""
SELECT city_id, product_name, units_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY units_sold DESC, product_name ASC NULLS FIRST) AS r
  FROM city_name_groups) WHERE r = 1 ORDER BY city_id ASC NULLS FIRST""")

TOP_CITY_PRODUCTS_SQL = _with("""
SELECT city_id, product_name, units_sold AS total_units, revenue AS total_revenue FROM city_name_groups
ORDER BY revenue DESC NULLS LAST, city_id ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 10""")

TOP_CUSTOMERS_SQL = _with(f"""
SELECT customer_id, min(customer_name) AS customer_name, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent,
       {ratio_sql('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM report GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10""")

MONTHLY_TREND_SQL = _with("SELECT * FROM monthly ORDER BY month")

MONTHLY_GROWTH_SQL = _with(f"""
SELECT month, total_revenue AS revenue,
       {ratio_sql('(total_revenue - lag(total_revenue) OVER (ORDER BY month)) * 100',
                  'lag(total_revenue) OVER (ORDER BY month)')} AS revenue_growth_percent
FROM monthly ORDER BY month""")

MONTHLY_MOVING_AVERAGE_SQL = _with(f"""
SELECT month, total_revenue AS revenue,
       {ratio_sql('sum(total_revenue) OVER w', 'count(total_revenue) OVER w')} AS moving_avg_3m
FROM monthly WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ORDER BY month""")

REPEAT_BUYERS_BY_CITY_SQL = _with(f"""
SELECT city_id, count(*) AS buyers,
       count(*) FILTER (WHERE n = 1) AS one_time_buyers,
       count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       {ratio_sql('count(*) FILTER (WHERE n > 1) * 100', 'count(*)')} AS repeat_share_percent,
       {ratio_sql('sum(n)', 'count(*)')} AS orders_per_buyer
FROM (SELECT city_id, customer_id, count(*) AS n FROM report GROUP BY city_id, customer_id)
GROUP BY city_id ORDER BY city_id NULLS FIRST""")

MONTHLY_CITY_REVENUE_SQL = _with(f"""
SELECT month, city_id, orders, revenue,
       {ratio_sql('revenue', 'amounts')} AS avg_order_value,
       {ratio_sql('revenue * 100', 'sum(revenue) OVER (PARTITION BY month)')} AS share_of_month_percent
FROM (SELECT strftime(sale_date, '%Y-%m') AS month, city_id, count(*) AS orders,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(total_amount) AS amounts
      FROM report WHERE sale_date IS NOT NULL GROUP BY 1, 2)
ORDER BY month, city_id NULLS FIRST""")

RATING_DISTRIBUTION_BY_PRODUCT_SQL = _with(f"""
SELECT min(product_name) OVER (PARTITION BY name_key) AS product_name, rating, sales,
       {ratio_sql('sales * 100', 'sum(sales) OVER (PARTITION BY name_key)')} AS share_percent
FROM (SELECT {name_key_sql('product_name')} AS name_key, rating, count(*) AS sales,
             min(product_name) AS product_name
      FROM report GROUP BY 1, 2)
ORDER BY 1 NULLS FIRST, rating NULLS FIRST""")

RENT_PER_BUYER_BY_CITY_SQL = _with(f"""
SELECT c.city_id, c.city_name, c.estimated_rent, coalesce(k.unique_customers, 0) AS unique_customers, k.aov,
       {ratio_sql('c.estimated_rent', 'k.unique_customers')} AS rent_per_buyer
FROM city_directory c LEFT JOIN city_kpis k ON c.city_id = k.city_id
ORDER BY rent_per_buyer NULLS LAST, c.city_id""")

LATE_DELIVERY_AUDIT_SQL = _with(f"""
SELECT f.source_file, b.sender, f.rows, f.dated_rows, f.late_rows, f.max_delay_days,
       {ratio_sql('f.late_rows * 100', 'f.dated_rows')} AS late_share_percent
FROM (SELECT source_file, count(*) AS rows, count(sale_date) AS dated_rows,
             count(*) FILTER (WHERE date_diff('day', sale_date, CAST(ingested_at AS DATE)) > 30) AS late_rows,
             max(date_diff('day', sale_date, CAST(ingested_at AS DATE))) AS max_delay_days
      FROM loaded_sales GROUP BY source_file) f
LEFT JOIN feed_batches b ON f.source_file = b.source_file
ORDER BY f.late_rows DESC, f.source_file NULLS FIRST""")

FEED_FILE_RECONCILIATION_SQL = """
WITH received AS (
  SELECT source_file, count(*) AS received_rows, min(ingested_at) AS first_ingested_at
  FROM sale_records GROUP BY source_file)
SELECT coalesce(b.source_file, r.source_file) AS source_file,
       coalesce(b.delivered_at, r.first_ingested_at) AS delivered_at,
       b.declared_rows, coalesce(r.received_rows, 0) AS received_rows,
       coalesce(r.received_rows, 0) - b.declared_rows AS difference,
       CASE WHEN b.source_file IS NULL THEN 'unlisted'
            WHEN coalesce(r.received_rows, 0) = b.declared_rows THEN 'ok' ELSE 'mismatch' END AS status
FROM feed_batches b FULL OUTER JOIN received r ON b.source_file = r.source_file
ORDER BY 1"""

FEED_REJECTS_SQL = _with("""
SELECT sale_id, source_file, ingested_at, reasons FROM (
  SELECT s.sale_id, s.source_file, s.ingested_at,
         list_filter([
           CASE WHEN count(*) OVER (PARTITION BY s.sale_id) > 1 THEN 'duplicate_sale_id' END,
           CASE WHEN s.sale_date IS NULL THEN 'null_sale_date' END,
           CASE WHEN s.total_amount IS NULL THEN 'null_total_amount' END,
           CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM loaded_sales s
  LEFT JOIN customers c ON c.customer_id = s.customer_id
  LEFT JOIN products p ON p.product_id = s.product_id)
WHERE len(reasons) > 0""")

CONSTRAINT_VIOLATIONS_SQL = _with("""
SELECT * FROM (
  SELECT 'customer_roster' AS table_name, 'not_null:customer_id' AS rule,
         count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_roster
  UNION ALL SELECT 'customer_roster', 'not_null:customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customer_roster
  UNION ALL SELECT 'customer_roster', 'not_null:city_id', count(*) FILTER (WHERE city_id IS NULL) FROM customer_roster
  UNION ALL SELECT 'customer_roster', 'max_length:customer_name', count(*) FILTER (WHERE length(customer_name) > 255) FROM customer_roster
  UNION ALL SELECT 'customer_roster', 'unique:customer_id', count(customer_id) - count(DISTINCT customer_id) FROM customer_roster
  UNION ALL SELECT 'product_catalog', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'not_null:product_name', count(*) FILTER (WHERE product_name IS NULL) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'not_null:price', count(*) FILTER (WHERE price IS NULL) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'max_length:product_name', count(*) FILTER (WHERE length(product_name) > 255) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'unique:product_id', count(product_id) - count(DISTINCT product_id) FROM product_catalog
  UNION ALL SELECT 'sale_records', 'not_null:sale_id', count(*) FILTER (WHERE sale_id IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'not_null:sale_date', count(*) FILTER (WHERE sale_date IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'not_null:quantity', count(*) FILTER (WHERE quantity IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'not_null:customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'not_null:total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'unique:sale_id', count(sale_id) - count(DISTINCT sale_id) FROM loaded_sales
  UNION ALL SELECT 'sale_records', 'foreign_key:customer_id', count(*) FILTER (
      WHERE NOT EXISTS (SELECT 1 FROM customer_roster c WHERE c.customer_id = s.customer_id)) FROM loaded_sales s
  UNION ALL SELECT 'sale_records', 'foreign_key:product_id', count(*) FILTER (
      WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)) FROM loaded_sales s)""")

CUSTOMER_VALUE_SCORES_SQL = _with("""
SELECT customer_id, last_purchase, total_orders, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (SELECT customer_id, max(sale_date) AS last_purchase, count(*) AS total_orders,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent FROM report GROUP BY customer_id)""")

COHORT_RETENTION_SQL = _with(f"""
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, sale_date) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       {ratio_sql('count(DISTINCT customer_id) * 100', 'any_value(cohort_size)')} AS retention_percent,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM report JOIN (
  SELECT customer_id, date_trunc('month', min(sale_date)) AS cohort,
         count(*) OVER (PARTITION BY date_trunc('month', min(sale_date))) AS cohort_size
  FROM report WHERE sale_date IS NOT NULL GROUP BY customer_id) USING (customer_id)
WHERE sale_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, bought AS (SELECT DISTINCT customer_id, product_id FROM report),
product_buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id)
SELECT product_a, product_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
       CAST(CAST((20000 * CAST(buyers_both AS HUGEINT) * everyone + a.buyers * b.buyers) // (2 * a.buyers * b.buyers)
                 AS DECIMAL(30,4)) * 0.0001 AS DECIMAL(23,4)) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers_both
      FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2)
JOIN product_buyers a ON a.product_id = product_a JOIN product_buyers b ON b.product_id = product_b,
(SELECT count(DISTINCT customer_id) AS everyone FROM bought)
ORDER BY buyers_both DESC, product_a, product_b""")

NEXT_PRODUCT_OFFERS_SQL = _with("""
, bought AS (SELECT DISTINCT customer_id, product_id FROM report),
product_buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
alike AS (
  SELECT x.product_id AS owned, y.product_id AS other, any_value(a.buyers) + any_value(b.buyers) - count(*) AS either,
         (2000000 * count(*) + either) // (2 * either) AS likeness
  FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  JOIN product_buyers a ON a.product_id = x.product_id JOIN product_buyers b ON b.product_id = y.product_id GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER offers AS INTEGER) AS offer_rank, product_id,
       CAST(CAST(score AS DECIMAL(20,6)) * 0.000001 AS DECIMAL(20,6)) AS score
FROM (SELECT customer_id, other AS product_id, sum(likeness) AS score FROM bought JOIN alike ON owned = product_id
      GROUP BY 1, 2 HAVING sum(likeness) > 0) s
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id)
WINDOW offers AS (PARTITION BY customer_id ORDER BY score DESC, product_id)
QUALIFY offer_rank <= 5 ORDER BY customer_id, offer_rank""")

_OUTLET_SALES = """
, outlet_sales AS (
  SELECT r.*, o.outlet_id, o.opened_on FROM report r
  LEFT JOIN (SELECT DISTINCT * FROM sale_outlets) t USING (sale_id) LEFT JOIN outlet_directory o ON o.outlet_id = t.outlet_id)"""

OUTLET_PERFORMANCE_SQL = _with(f"""{_OUTLET_SALES}
SELECT outlet_id, outlet_name, city_id, orders, unique_customers, items_sold, revenue, avg_rating,
       CASE WHEN outlet_id IS NOT NULL THEN {ratio_sql('revenue * 100', 'sum(revenue) OVER city')} END AS city_share_percent,
       CASE WHEN outlet_id IS NOT NULL THEN CAST(rank() OVER (city ORDER BY revenue DESC NULLS LAST) AS INTEGER) END AS city_rank
FROM (SELECT d.outlet_id, d.outlet_name, d.city_id, count(sale_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
             CAST(sum(quantity) AS BIGINT) AS items_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
             {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
      FROM (SELECT outlet_id, outlet_name, city_id FROM outlet_directory UNION ALL SELECT NULL, NULL, NULL) d
      LEFT JOIN outlet_sales s ON s.outlet_id IS NOT DISTINCT FROM d.outlet_id GROUP BY ALL)
WINDOW city AS (PARTITION BY city_id)
ORDER BY city_id NULLS LAST, city_rank NULLS LAST, outlet_id NULLS LAST""")

LIKE_FOR_LIKE_GROWTH_SQL = _with(f"""{_OUTLET_SALES}
, dated AS (SELECT *, date_trunc('month', sale_date) AS m FROM outlet_sales WHERE outlet_id IS NOT NULL AND sale_date IS NOT NULL),
months AS (SELECT m, sum(total_amount) AS revenue, sum(total_amount) FILTER (opened_on <= m - INTERVAL 1 YEAR) AS established,
                  (SELECT sum(total_amount) FROM dated y WHERE y.m = d.m - INTERVAL 1 YEAR AND y.opened_on <= y.m) AS year_ago
           FROM dated d GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(established AS DECIMAL(22,2)) AS established_revenue, CAST(year_ago AS DECIMAL(22,2)) AS year_ago_revenue,
       {ratio_sql('(established - year_ago) * 100', 'year_ago')} AS like_for_like_percent
FROM months ORDER BY month""")

CITY_ACTION_PLAN_SQL = _with(f"""
, best AS (SELECT city_id FROM (
    SELECT city_id, rank() OVER (ORDER BY revenue DESC NULLS LAST) + rank() OVER (ORDER BY unique_customers DESC)
                    + rank() OVER (ORDER BY orders DESC) AS score FROM city_kpis) ORDER BY score, city_id NULLS FIRST LIMIT 3),
latest AS (SELECT date_trunc('month', max(sale_date)) AS m FROM report),
quarters AS (
  SELECT city_id,
         CAST(coalesce(sum(total_amount) FILTER (sale_date >= m - INTERVAL 2 MONTH), 0) AS DECIMAL(22,2)) AS quarter_revenue,
         CAST(coalesce(sum(total_amount) FILTER (sale_date >= m - INTERVAL 5 MONTH AND sale_date < m - INTERVAL 2 MONTH), 0)
              AS DECIMAL(22,2)) AS previous_revenue
  FROM report, latest GROUP BY city_id)
SELECT city_id, CASE WHEN EXISTS (SELECT 1 FROM best b WHERE b.city_id IS NOT DISTINCT FROM q.city_id) THEN 'expand'
                     WHEN quarter_revenue > previous_revenue THEN 'boost_marketing' ELSE 'loyalty_program' END AS action,
       quarter_revenue, previous_revenue,
       {ratio_sql('(quarter_revenue - previous_revenue) * 100', 'previous_revenue')} AS growth_percent
FROM quarters q ORDER BY city_id NULLS FIRST""")

MONTH_CLOSE_RESTATEMENT_SQL = _with("""
, months AS (SELECT DISTINCT date_trunc('month', sale_date) AS m FROM loaded_sales WHERE sale_date IS NOT NULL),
known AS (
  SELECT m, s.* FROM months JOIN loaded_sales s ON ingested_at < m + INTERVAL 1 MONTH + INTERVAL 10 DAY
  QUALIFY row_number() OVER (PARTITION BY m, sale_id ORDER BY
    ingested_at DESC, source_file DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
    rating DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST, sale_date DESC NULLS LAST) = 1),
at_close AS (
  SELECT strftime(m, '%Y-%m') AS month, count(*) AS orders,
         CAST(sum(CASE WHEN k.total_amount <> p.price * k.quantity THEN p.price * k.quantity ELSE k.total_amount END)
              AS DECIMAL(22,2)) AS revenue
  FROM known k JOIN products p USING (product_id) JOIN customers USING (customer_id)
  WHERE date_trunc('month', sale_date) = m GROUP BY m)
SELECT month, coalesce(c.orders, 0) AS orders_at_close, c.revenue AS revenue_at_close,
       coalesce(n.total_orders, 0) AS orders_now, n.total_revenue AS revenue_now,
       CAST(coalesce(n.total_revenue, 0) - coalesce(c.revenue, 0) AS DECIMAL(23,2)) AS revenue_change
FROM monthly n FULL JOIN at_close c USING (month) ORDER BY month""")

WITHDRAW_BAD_FILES_SQL = _with("SELECT * FROM current_sales").replace("FROM sale_records)", """FROM sale_records
  WHERE source_file NOT IN (
    SELECT source_file FROM feed_batches b
    WHERE declared_rows IS DISTINCT FROM (SELECT count(*) FROM sale_records s WHERE s.source_file = b.source_file)))""")

TRAILING_QUARTER_SPEND_SQL = _with("""
, days AS (SELECT customer_id, sale_date, count(*) AS orders, sum(total_amount) AS spent FROM report WHERE sale_date IS NOT NULL GROUP BY 1, 2),
sums AS (
  SELECT a.customer_id, a.sale_date, CAST(sum(b.orders) FILTER (b.sale_date > a.sale_date - 90) AS BIGINT) AS trailing_orders,
         CAST(coalesce(sum(b.spent) FILTER (b.sale_date > a.sale_date - 90), 0) AS DECIMAL(22,2)) AS trailing_spent,
         CAST(coalesce(sum(b.spent) FILTER (b.sale_date <= a.sale_date - 90), 0) AS DECIMAL(22,2)) AS previous_spent
  FROM days a JOIN days b ON a.customer_id = b.customer_id AND b.sale_date <= a.sale_date AND b.sale_date > a.sale_date - 180 GROUP BY 1, 2)
SELECT *, CAST(trailing_spent - previous_spent AS DECIMAL(23,2)) AS spent_change FROM sums ORDER BY customer_id, sale_date""")

SALE_HISTORY_SQL = _with("""
, moments AS (
  SELECT * FROM loaded_sales QUALIFY row_number() OVER (PARTITION BY sale_id, ingested_at ORDER BY source_file DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, rating DESC NULLS LAST, product_id DESC NULLS LAST,
    customer_id DESC NULLS LAST, sale_date DESC NULLS LAST) = 1),
compared AS (
  SELECT *, md5(concat_ws('|', coalesce(CAST(sale_date AS VARCHAR), '-'), coalesce(CAST(product_id AS VARCHAR), '-'), coalesce(CAST(quantity AS VARCHAR), '-'),
         coalesce(CAST(customer_id AS VARCHAR), '-'), coalesce(CAST(total_amount AS VARCHAR), '-'), coalesce(CAST(rating AS VARCHAR), '-'))) AS content FROM moments),
starts AS (SELECT * FROM compared QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sale_id ORDER BY ingested_at))
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version, sale_date, product_id, quantity, customer_id, total_amount, rating, source_file,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY sale_id ORDER BY ingested_at) ORDER BY sale_id, version""")

_CLEAN_TABLES = "SELECT sale_id, sale_date, product_id, quantity, customer_id, total_amount, rating FROM repaired"
PUBLISHED_VERSION_CHANGES_SQL = f"""
WITH newer AS ({_with(_CLEAN_TABLES)}),
older AS ({_with(_CLEAN_TABLES).replace("FROM sale_records)", "FROM sale_records WHERE ingested_at < (SELECT max(ingested_at) FROM sale_records) - INTERVAL 2160 HOUR)")})
SELECT coalesce(n.sale_id, o.sale_id) AS sale_id,
       CASE WHEN o.sale_id IS NULL THEN 'added' WHEN n.sale_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.sale_id IS NULL OR n.sale_id IS NULL THEN [] ELSE list_filter([
         {", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in ["sale_date", "product_id", "quantity", "customer_id", "total_amount", "rating"])}
       ], lambda x: x IS NOT NULL) END AS changed_columns,
       n.sale_date, n.product_id, n.quantity, n.customer_id, n.total_amount, n.rating
FROM newer n FULL JOIN older o ON n.sale_id = o.sale_id
WHERE n.sale_id IS NULL OR o.sale_id IS NULL OR
      (n.sale_date, n.product_id, n.quantity, n.customer_id, n.total_amount, n.rating)
      IS DISTINCT FROM (o.sale_date, o.product_id, o.quantity, o.customer_id, o.total_amount, o.rating)
ORDER BY 1"""

PRODUCT_PROMOTION_PLAN_SQL = _with(f"""
, best AS (SELECT * FROM name_groups ORDER BY units DESC NULLS LAST, product_name NULLS FIRST LIMIT 5),
here AS (SELECT city_id, {name_key_sql('product_name')} AS name_key, sum(quantity) AS units FROM report GROUP BY 1, 2),
plan AS (
  SELECT b.product_name, c.city_id, CAST(coalesce(h.units, 0) AS BIGINT) AS units_sold,
         CAST(coalesce(c.items_sold, 0) AS HUGEINT) * b.units AS share, (SELECT CAST(sum(quantity) AS HUGEINT) FROM report) AS every
  FROM best b CROSS JOIN city_kpis c
  LEFT JOIN here h ON h.city_id IS NOT DISTINCT FROM c.city_id AND h.name_key IS NOT DISTINCT FROM b.name_key)
SELECT product_name, city_id, units_sold, {ratio_sql('share', 'every')} AS expected_units,
       CAST({ratio_sql('share', 'every')} - units_sold AS DECIMAL(23,2)) AS missing_units
FROM plan WHERE units_sold * every < share
ORDER BY missing_units DESC, product_name NULLS FIRST, city_id NULLS FIRST""")

OUTLET_OPENING_EFFECT_SQL = _with(f"""{_OUTLET_SALES}
, dated AS (SELECT outlet_id, sale_date, total_amount FROM outlet_sales WHERE outlet_id IS NOT NULL AND sale_date IS NOT NULL),
openings AS (
  SELECT * FROM outlet_directory WHERE opened_on - 90 >= (SELECT min(sale_date) FROM dated) AND opened_on + 89 <= (SELECT max(sale_date) FROM dated)),
sums AS (
  SELECT o.outlet_id, o.city_id, o.opened_on,
         CAST(coalesce(sum(total_amount) FILTER (s.outlet_id = o.outlet_id AND sale_date >= o.opened_on), 0) AS DECIMAL(22,2)) AS own_revenue,
         {", ".join(f"CAST(coalesce(sum(total_amount) FILTER (s.outlet_id <> o.outlet_id AND d.opened_on <= o.opened_on - 90 "
                    f"AND d.city_id {near} o.city_id AND sale_date {side} o.opened_on), 0) AS DECIMAL(22,2)) AS {name}"
                    for name, near, side in [("neighbours_before", "=", "<"), ("neighbours_after", "=", ">="),
                                             ("others_before", "<>", "<"), ("others_after", "<>", ">=")])}
  FROM openings o LEFT JOIN dated s ON sale_date BETWEEN o.opened_on - 90 AND o.opened_on + 89 LEFT JOIN outlet_directory d ON d.outlet_id = s.outlet_id
  GROUP BY ALL),
growth AS (
  SELECT *, {ratio_sql('(neighbours_after - neighbours_before) * 100', 'neighbours_before')} AS neighbours_percent,
         {ratio_sql('(others_after - others_before) * 100', 'others_before')} AS others_percent FROM sums)
SELECT outlet_id, city_id, opened_on, own_revenue, neighbours_before, neighbours_after, neighbours_percent, others_percent,
       CAST(neighbours_percent - others_percent AS DECIMAL(24,2)) AS effect_percent FROM growth ORDER BY outlet_id""")

LAST_ERROR_BEFORE_PURCHASE_SQL = """
WITH seen AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL THEN
           last_value(CASE WHEN event_type = 'error' AND ts IS NOT NULL THEN {'id': event_id, 'ts': ts} END IGNORE NULLS) OVER (
             PARTITION BY user_id ORDER BY ts, event_id, event_type DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS error
  FROM events WHERE event_type IN ('error', 'purchase'))
SELECT event_id, user_id, ts, value, error.id AS error_id, error.ts AS error_ts,
       (epoch_us(ts) - epoch_us(error.ts)) // 1000000 AS seconds_since_error
FROM seen WHERE event_type = 'purchase'"""

# Visits to the web shop up to the newest event, those that still go on included.
USER_SESSIONS = """
WITH placed AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
begun AS (SELECT *, coalesce(ts > lag(ts) OVER each_user + INTERVAL 30 MINUTES, true) AS begins FROM placed WINDOW each_user AS (PARTITION BY user_id ORDER BY ts, event_id)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM begun)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count(*) FILTER (event_type = 'error') AS errors,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CAST(value AS DECIMAL(12,2))) FILTER (event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS spent
FROM numbered GROUP BY user_id, visit"""

# What jobs that estimate the number of buyers are held against.
CITY_BUYERS = _with("SELECT city_id, count(*) AS orders, count(DISTINCT customer_id) AS buyers FROM report GROUP BY city_id")
MONTHLY_BUYERS = _with("""SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM report WHERE sale_date IS NOT NULL GROUP BY 1""")
CUBE_WITH_ALL_BUYERS = _with(f"""
, dated AS (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM report)
SELECT month, city_id, product_id, grouping(month) = 1 AS all_months, grouping(city_id) = 1 AS all_cities, grouping(product_id) = 1 AS all_products,
       count(*) AS orders, count(DISTINCT customer_id) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS items_sold,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {ratio_sql('sum(total_amount)', 'count(*)')} AS aov,
       {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating
FROM dated GROUP BY CUBE (month, city_id, product_id) HAVING count(*) > 0""")

# Statements by job name.
STATEMENTS = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
