"""What the reports return, in plain SQL over the staged tables and features.

Each constant is named for the report that it states.  The SQL takes the direct
way, transaction by transaction, where the report counts first or reads a stored table.
"""

CUSTOMER_LIFETIME_TOTALS = """
SELECT customer_id, count(*), max(txn_timestamp) FROM stg_transactions GROUP BY customer_id
"""

ACTIVITY_WINDOW_BOUNDS = """
SELECT max(txn_timestamp), max(txn_timestamp) - INTERVAL 30 DAY FROM stg_transactions
"""

CHANNEL_PROFILE = """
SELECT channel, count(*), count_if(is_failed = 1), avg(is_failed), sum(amount)::decimal(22, 2)
FROM stg_transactions GROUP BY channel
"""

OFF_HOURS_USAGE = """
WITH used AS (
    SELECT device_id, avg((txn_hour <= 6)::int) AS night, avg((txn_day_of_week IN (0, 6))::int) AS weekend
    FROM (SELECT device_id, coalesce(txn_hour, 99) AS txn_hour, coalesce(txn_day_of_week, 99) AS txn_day_of_week FROM stg_transactions)
    GROUP BY device_id
)
SELECT avg(coalesce(night, 0)), avg(coalesce(weekend, 0)) FROM stg_devices LEFT JOIN used USING (device_id)
"""

CUSTOMER_ACTIVITY_SEGMENTS = """
WITH recent AS (
    SELECT customer_id, count(*) AS n FROM stg_transactions
    WHERE txn_timestamp >= (SELECT max(txn_timestamp) - INTERVAL 30 DAY FROM stg_transactions) GROUP BY customer_id
), named AS (
    SELECT CASE WHEN n IS NULL THEN 'No Activity' WHEN n <= 5 THEN 'Low' WHEN n <= 15 THEN 'Medium' ELSE 'High' END AS bucket
    FROM stg_customers LEFT JOIN recent USING (customer_id)
)
SELECT bucket, count(*), count(*) / (SELECT count(*) FROM named) FROM named GROUP BY bucket
"""

DEVICE_ACTIVITY_SEGMENTS = """
WITH used AS (SELECT device_id, count(*) AS n FROM stg_transactions GROUP BY device_id), named AS (
    SELECT CASE WHEN n IS NULL THEN 'Inactive' WHEN n <= 20 THEN 'Low' WHEN n <= 100 THEN 'Medium' ELSE 'High' END AS bucket
    FROM stg_devices LEFT JOIN used USING (device_id)
)
SELECT bucket, count(*), count(*) / (SELECT count(*) FROM named) FROM named GROUP BY bucket
"""

#: Merchants with their risk class and the shares of their transactions that failed or were large.
_MERCHANTS = """
WITH used AS (
    SELECT merchant_id, avg(is_failed) AS failed, avg((coalesce(amount, 0) > 50000)::int) AS large FROM stg_transactions GROUP BY merchant_id
), merchants AS (
    SELECT merchant_id, CASE lower(risk_category) WHEN 'high' THEN 'High' WHEN 'low' THEN 'Low' ELSE 'Medium' END AS risk,
        coalesce(failed, 0) AS failed, coalesce(large, 0) AS large
    FROM stg_merchants LEFT JOIN used USING (merchant_id)
)
"""

MERCHANT_RISK_DISTRIBUTION = _MERCHANTS + """
SELECT risk, count(*), count(*) / (SELECT count(*) FROM merchants) FROM merchants GROUP BY risk
"""

HIGH_VALUE_EXPOSURE = _MERCHANTS + """
SELECT risk, count(*), avg(large) FROM merchants GROUP BY risk UNION ALL SELECT 'All', count(*), avg(large) FROM merchants
"""

FAILURE_RATE_BY_RISK = _MERCHANTS + """
SELECT risk, count(*), avg(failed) FROM merchants GROUP BY risk UNION ALL SELECT 'All', count(*), avg(failed) FROM merchants
"""

HOURLY_PROFILE_BY_RISK = _MERCHANTS + """
SELECT risk, txn_hour, count(*), count_if(is_failed = 1) FROM stg_transactions LEFT JOIN merchants USING (merchant_id) GROUP BY risk, txn_hour
"""

AMOUNT_DISTRIBUTION_BY_RISK = _MERCHANTS + """
, sized AS (
    SELECT risk, CASE WHEN amount < 10000 THEN 'Low' WHEN amount <= 50000 THEN 'Medium' ELSE 'High' END AS size
    FROM stg_transactions LEFT JOIN merchants USING (merchant_id)
)
SELECT risk, size, count(*), count(*) / sum(count(*)) OVER (PARTITION BY risk) FROM sized GROUP BY risk, size
"""

POOLED_FAILURE_RATE_BY_RISK = _MERCHANTS + """
, joined AS (SELECT risk, is_failed, (coalesce(amount, 0) > 50000)::int AS big FROM stg_transactions LEFT JOIN merchants USING (merchant_id))
SELECT risk, count(*), avg(is_failed), avg(big) FROM joined GROUP BY risk UNION ALL SELECT 'All', count(*), avg(is_failed), avg(big) FROM joined
"""

MERCHANT_CONCENTRATION = _MERCHANTS + """
, ranked AS (
    SELECT merchant_id, count(*) AS n, avg(is_failed) AS rate, row_number() OVER (ORDER BY count(*) DESC, merchant_id) AS place
    FROM stg_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT place, merchant_id, merchant_name, risk, n, n / (SELECT count(*) FROM stg_transactions), rate
FROM ranked LEFT JOIN merchants USING (merchant_id) LEFT JOIN stg_merchants USING (merchant_id) WHERE place <= 10
"""
