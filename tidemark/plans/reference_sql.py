"""Reference SQL (DuckDB dialect) stating what the report, table and feature jobs return.

Each constant is a complete query over the source tables registered as views under their
own names (service_plans, customers, customer_subscriptions, service_usage, billing_events,
support_tickets). They are written independently of the Spark jobs, directly from the
definitions in the jobs' docstrings, and the test suite compares both on the test tables.
Money and data stay in decimals; ratios are computed as doubles.
"""

from __future__ import annotations


def _age(day: str) -> str:
    return (f"(year(DATE '{day}') - year(date_of_birth) - CASE WHEN month(DATE '{day}') < month(date_of_birth) "
            f"OR (month(DATE '{day}') = month(date_of_birth) AND day(DATE '{day}') < day(date_of_birth)) "
            "THEN 1 ELSE 0 END)")


def _age_group(age: str) -> str:
    return (f"CASE WHEN {age} BETWEEN 18 AND 25 THEN '18-25' WHEN {age} BETWEEN 26 AND 35 THEN '26-35' "
            f"WHEN {age} BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END")


# Capitalise the first letter of every word (after any non-letter, non-digit character).
INITCAP_GENDER = (
    "CASE WHEN gender IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(gender) + 1), "
    "lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(gender, i - 1, 1), '[\\p{L}\\p{N}]') "
    "THEN upper(substr(gender, i, 1)) ELSE lower(substr(gender, i, 1)) END), '') END")


def _clean_customer_select(day: str) -> str:
    return f"""SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
           lower(trim(email, ' ')) AS email, phone_number, date_of_birth, {INITCAP_GENDER} AS gender,
           trim(city, ' ') AS city, trim(country, ' ') AS country, registration_date,
           lower(customer_status) AS customer_status, {_age_group(_age(day))} AS age_group,
           email IS NOT NULL AS _is_valid"""


def _state(name: str, day: str) -> str:
    """Customer state at ``day``: latest row updated before the next midnight, active plans."""
    return f"""
{name}_cust AS (
    {_clean_customer_select(day)}
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS rn
          FROM customers
          WHERE customer_id IS NOT NULL
            AND (updated_at IS NULL OR updated_at < DATE '{day}' + 1)) t
    WHERE rn = 1
),
{name}_active AS (
    SELECT s.customer_id, s.start_date, p.plan_name, p.plan_tier,
           lag(p.plan_name) OVER (PARTITION BY s.customer_id ORDER BY s.start_date, s.subscription_id) AS prev_plan
    FROM customer_subscriptions s LEFT JOIN stg_service_plans p ON p.plan_id = s.plan_id
    WHERE s.subscription_id IS NOT NULL AND s.start_date <= DATE '{day}'
      AND (s.end_date IS NULL OR s.end_date >= DATE '{day}')
),
{name} AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.email, c.gender, c.city, c.country, c.age_group,
           c.registration_date, c.customer_status, a.plan_name AS current_plan_name,
           a.start_date AS plan_start_date, a.prev_plan AS previous_plan_name,
           CASE WHEN c.customer_status = 'churned' THEN 'Churned' WHEN a.plan_tier = 'Premium' THEN 'High Value'
                WHEN a.plan_tier = 'Standard' THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
    FROM {name}_cust c LEFT JOIN {name}_active a ON a.customer_id = c.customer_id
)"""


BASE_CTES = f"""
stg_customers AS (
    {_clean_customer_select('2024-07-31')}
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS rn
          FROM customers WHERE customer_id IS NOT NULL) t
    WHERE rn = 1
),
stg_service_plans AS (
    SELECT plan_id, trim(plan_name, ' ') AS plan_name, lower(plan_type) AS plan_type, monthly_fee, data_limit_gb,
           nullif(call_minutes_limit, -1) AS call_minutes_limit, nullif(sms_limit, -1) AS sms_limit,
           CASE WHEN monthly_fee < 15 THEN 'Basic' WHEN monthly_fee < 35 THEN 'Standard' ELSE 'Premium' END AS plan_tier
    FROM service_plans
),
stg_subscriptions AS (
    SELECT subscription_id, customer_id, plan_id, start_date, end_date,
           coalesce(end_date, DATE '9999-12-31') AS effective_end_date,
           lower(subscription_status) AS subscription_status,
           (end_date IS NULL OR end_date >= DATE '2024-07-31') AS is_active
    FROM customer_subscriptions WHERE subscription_id IS NOT NULL
),
stg_service_usage AS (
    SELECT DISTINCT ON (usage_id) usage_id, customer_id, subscription_id, usage_date,
           CAST(CASE WHEN data_used_gb > 0 THEN data_used_gb ELSE 0 END AS DECIMAL(8,3)) AS data_used_gb,
           CAST(CASE WHEN call_minutes_used > 0 THEN call_minutes_used ELSE 0 END AS INTEGER) AS call_minutes_used,
           CAST(CASE WHEN sms_used > 0 THEN sms_used ELSE 0 END AS INTEGER) AS sms_used,
           CAST(CASE WHEN overage_charges > 0 THEN overage_charges ELSE 0 END AS DECIMAL(10,2)) AS overage_charges
    FROM service_usage
    WHERE usage_id IS NOT NULL AND customer_id IS NOT NULL AND usage_date IS NOT NULL
),
stg_billing_events AS (
    SELECT DISTINCT ON (billing_id) billing_id, customer_id, subscription_id, billing_date,
           billing_period_start, billing_period_end,
           CAST(CASE WHEN amount_due > 0 THEN amount_due ELSE 0 END AS DECIMAL(10,2)) AS amount_due,
           CAST(CASE WHEN amount_paid > 0 THEN amount_paid ELSE 0 END AS DECIMAL(10,2)) AS amount_paid,
           CAST(CASE WHEN amount_due - amount_paid > 0 THEN amount_due - amount_paid ELSE 0 END AS DECIMAL(11,2))
               AS outstanding_balance,
           payment_date, lower(payment_status) AS payment_status, payment_method,
           CAST(payment_date - billing_date AS INTEGER) AS days_to_payment,
           (coalesce(payment_status = 'overdue', false)
            OR (payment_date IS NULL AND billing_date < DATE '2024-07-01')) AS is_overdue
    FROM billing_events WHERE billing_id IS NOT NULL
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
           rpad(dayname(d), 9, ' ') AS day_of_week, CAST(day(d) AS INTEGER) AS day_number,
           CAST(month(d) AS INTEGER) AS month_number, rpad(monthname(d), 9, ' ') AS month_name,
           'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS INTEGER) AS year,
           dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) t
),
dim_service_plan AS (
    SELECT md5(CAST(plan_id AS VARCHAR)) AS plan_key, * FROM stg_service_plans
),
{_state('state_0731', '2024-07-31')},
dim_customer AS (
    SELECT md5(customer_id || '-2024-08-01 00:00:00') AS customer_key, customer_id, first_name, last_name, email,
           gender, city, country, age_group, registration_date, customer_status, customer_segment,
           current_plan_name, plan_start_date, TIMESTAMP '2024-08-01 00:00:00' AS plan_effective_from,
           CAST(NULL AS TIMESTAMP) AS plan_effective_to, true AS is_current, previous_plan_name
    FROM state_0731
    WHERE customer_id IN (SELECT customer_id FROM state_0731 GROUP BY customer_id HAVING count(*) = 1)
),
usage_lookup AS (
    SELECT u.*, s.subscription_id AS sub_found, c.customer_key, p.plan_key, p.data_limit_gb, d.date_key
    FROM stg_service_usage u
    LEFT JOIN stg_subscriptions s ON s.subscription_id = u.subscription_id
    LEFT JOIN dim_customer c ON c.customer_id = u.customer_id
    LEFT JOIN dim_service_plan p ON p.plan_id = s.plan_id
    LEFT JOIN dim_date d ON d.full_date = u.usage_date
),
bill_lookup AS (
    SELECT b.*, s.subscription_id AS sub_found, c.customer_key, p.plan_key, d.date_key
    FROM stg_billing_events b
    LEFT JOIN stg_subscriptions s ON s.subscription_id = b.subscription_id
    LEFT JOIN dim_customer c ON c.customer_id = b.customer_id
    LEFT JOIN dim_service_plan p ON p.plan_id = s.plan_id
    LEFT JOIN dim_date d ON d.full_date = b.billing_date
),
fact_service_usage AS (
    SELECT md5(CAST(usage_id AS VARCHAR)) AS usage_key, customer_key, plan_key, date_key, data_used_gb,
           call_minutes_used, sms_used, overage_charges,
           CAST(CASE WHEN data_limit_gb > 0 THEN
                CAST((2 * CAST(data_used_gb * 1000 AS BIGINT) * 4000 + CAST(data_limit_gb * 100 AS BIGINT))
                     // (2 * CAST(data_limit_gb * 100 AS BIGINT)) AS DECIMAL(18,0)) * 0.01
                ELSE 0 END AS DECIMAL(14,2)) AS data_utilization_pct
    FROM usage_lookup
    WHERE sub_found IS NOT NULL AND customer_key IS NOT NULL AND plan_key IS NOT NULL AND date_key IS NOT NULL
),
fact_billing_events AS (
    SELECT md5(CAST(billing_id AS VARCHAR)) AS billing_key, customer_key, plan_key, date_key, amount_due,
           amount_paid, outstanding_balance, days_to_payment, is_overdue, payment_status, payment_method
    FROM bill_lookup
    WHERE sub_found IS NOT NULL AND customer_key IS NOT NULL AND plan_key IS NOT NULL AND date_key IS NOT NULL
),
churn_dates AS (
    SELECT customer_id, max(end_date) AS churn_date FROM stg_subscriptions
    WHERE subscription_status = 'cancelled' GROUP BY customer_id
),
fee_ranks AS (
    SELECT monthly_fee, dense_rank() OVER (ORDER BY monthly_fee) AS fee_rank
    FROM (SELECT DISTINCT monthly_fee FROM stg_service_plans WHERE monthly_fee IS NOT NULL) t
),
ranked_plans AS (
    SELECT p.plan_id, p.monthly_fee, r.fee_rank FROM stg_service_plans p LEFT JOIN fee_ranks r USING (monthly_fee)
),
plan_changes AS (
    SELECT x.customer_id, x.subscription_id, x.start_date AS change_date, x.from_plan_id, x.plan_id AS to_plan_id,
           f.monthly_fee AS from_fee, t.monthly_fee AS to_fee,
           CASE WHEN f.monthly_fee IS NULL OR t.monthly_fee IS NULL THEN 'unknown'
                WHEN t.monthly_fee > f.monthly_fee THEN 'upgrade'
                WHEN t.monthly_fee < f.monthly_fee THEN 'downgrade' ELSE 'none' END AS direction,
           CAST(t.fee_rank - f.fee_rank AS INTEGER) AS steps
    FROM (SELECT *, lag(plan_id) OVER w AS from_plan_id, lag(subscription_id) OVER w AS prev_id
          FROM stg_subscriptions WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)) x
    LEFT JOIN ranked_plans f ON f.plan_id = x.from_plan_id
    LEFT JOIN ranked_plans t ON t.plan_id = x.plan_id
    WHERE x.prev_id IS NOT NULL
),
last_billed_tier AS (
    SELECT l.customer_id, p.plan_tier
    FROM (SELECT customer_id, arg_max(subscription_id, (billing_date, billing_id)) AS sub
          FROM stg_billing_events GROUP BY customer_id) l
    LEFT JOIN stg_subscriptions s ON s.subscription_id = l.sub
    LEFT JOIN stg_service_plans p ON p.plan_id = s.plan_id
)"""


def _with(extra_ctes: str, select: str) -> str:
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {BASE_CTES}{extra}\n{select}"


CLEAN_CUSTOMERS_SQL = _with("", "SELECT * FROM stg_customers")
CLEAN_PLANS_SQL = _with("", "SELECT * FROM stg_service_plans")
CLEAN_SUBSCRIPTIONS_SQL = _with("", "SELECT * FROM stg_subscriptions")
CLEAN_USAGE_SQL = _with("", "SELECT * FROM stg_service_usage")
CLEAN_BILLING_SQL = _with("", "SELECT * FROM stg_billing_events")
DIM_SERVICE_PLAN_SQL = _with("", "SELECT * FROM dim_service_plan")
DIM_CUSTOMER_SQL = _with("", "SELECT * FROM dim_customer")
FACT_SERVICE_USAGE_SQL = _with("", "SELECT * FROM fact_service_usage")
FACT_BILLING_EVENTS_SQL = _with("", "SELECT * FROM fact_billing_events")
CUSTOMER_STATE_SQL = _with("", "SELECT * FROM state_0731")

FACT_REJECTS_SQL = _with("", """
SELECT 'service_usage' AS fact, usage_id AS source_id,
       CASE WHEN sub_found IS NULL THEN 'unknown_subscription' WHEN customer_key IS NULL THEN 'unknown_customer'
            WHEN plan_key IS NULL THEN 'unknown_plan' ELSE 'outside_calendar' END AS reason
FROM usage_lookup WHERE sub_found IS NULL OR customer_key IS NULL OR plan_key IS NULL OR date_key IS NULL
UNION ALL
SELECT 'billing_events', billing_id,
       CASE WHEN sub_found IS NULL THEN 'unknown_subscription' WHEN customer_key IS NULL THEN 'unknown_customer'
            WHEN plan_key IS NULL THEN 'unknown_plan' ELSE 'outside_calendar' END
FROM bill_lookup WHERE sub_found IS NULL OR customer_key IS NULL OR plan_key IS NULL OR date_key IS NULL""")

WAREHOUSE_ROW_COUNTS_SQL = _with("", """
SELECT 'stg_customers' AS table_name, count(*) AS rows FROM stg_customers
UNION ALL SELECT 'stg_service_plans', count(*) FROM stg_service_plans
UNION ALL SELECT 'stg_subscriptions', count(*) FROM stg_subscriptions
UNION ALL SELECT 'stg_service_usage', count(*) FROM stg_service_usage
UNION ALL SELECT 'stg_billing_events', count(*) FROM stg_billing_events
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_service_plan', count(*) FROM dim_service_plan
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_service_usage', count(*) FROM fact_service_usage
UNION ALL SELECT 'fact_billing_events', count(*) FROM fact_billing_events""")

PLAN_PERFORMANCE_SQL = _with("""
rows_ AS (
    SELECT p.plan_id, p.plan_name, p.plan_tier, c.customer_id, c.customer_status, f.amount_due, f.amount_paid
    FROM fact_billing_events f JOIN dim_service_plan p USING (plan_key) JOIN dim_customer c USING (customer_key)
)""", """
SELECT plan_id, plan_name, plan_tier, count(DISTINCT customer_id) AS customers,
       CAST(count(DISTINCT customer_id) AS DOUBLE) / (SELECT count(DISTINCT customer_id) FROM rows_) AS customer_share,
       count(DISTINCT CASE WHEN customer_status = 'churned' THEN customer_id END) AS churned_customers,
       CAST(count(DISTINCT CASE WHEN customer_status = 'churned' THEN customer_id END) AS DOUBLE)
           / count(DISTINCT customer_id) AS churn_rate,
       CAST(sum(amount_due) AS DECIMAL(20,2)) AS billed_revenue,
       CAST(sum(amount_paid) AS DECIMAL(20,2)) AS collected_revenue
FROM rows_ GROUP BY plan_id, plan_name, plan_tier""")

CHURN_BY_SEGMENT_SQL = _with("""
base AS (
    SELECT c.customer_id, c.age_group, c.city, t.plan_tier, coalesce(c.customer_status = 'churned', false) AS churned
    FROM stg_customers c LEFT JOIN last_billed_tier t USING (customer_id)
),
dims AS (
    SELECT 'plan_tier' AS dimension, plan_tier AS value, churned FROM base
    UNION ALL SELECT 'age_group', age_group, churned FROM base
    UNION ALL SELECT 'city', city, churned FROM base
)""", """
SELECT dimension, value, count(*) AS customers, count_if(churned) AS churned,
       CAST(count_if(churned) AS DOUBLE) / count(*) AS churn_rate
FROM dims GROUP BY dimension, value""")

_USAGE_PER_CUSTOMER = """
per_customer AS (
    SELECT c.customer_id, c.customer_status, sum(f.data_utilization_pct) AS pct_sum, count(*) AS weeks,
           bool_or(f.data_utilization_pct > 100) AS over
    FROM fact_service_usage f JOIN dim_customer c USING (customer_key)
    WHERE c.is_current
    GROUP BY c.customer_id, c.customer_status
)"""

OVERAGE_CHURN_SQL = _with(_USAGE_PER_CUSTOMER + """,
scores AS (
    SELECT customer_id, sum(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS s,
           count(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS n
    FROM support_tickets GROUP BY customer_id
)""", """
SELECT over AS has_overage, count(*) AS customers, count_if(customer_status = 'churned') AS churned,
       CAST(count_if(customer_status = 'churned') AS DOUBLE) / count(*) AS churn_rate,
       CASE WHEN sum(n) > 0 THEN CAST(sum(s) AS DOUBLE) / sum(n) END AS avg_satisfaction
FROM per_customer LEFT JOIN scores USING (customer_id)
GROUP BY over""")

USAGE_CHURN_PROFILE_SQL = _with(_USAGE_PER_CUSTOMER, """
SELECT CASE WHEN pct_sum < 50 * weeks THEN '<50' WHEN pct_sum < 80 * weeks THEN '50-80'
            WHEN pct_sum <= 100 * weeks THEN '80-100' ELSE '>100' END AS band,
       count(*) AS customers, count_if(customer_status = 'churned') AS churned,
       CAST(count_if(customer_status = 'churned') AS DOUBLE) / count(*) AS churn_rate,
       avg(CAST(pct_sum AS DOUBLE) / weeks) AS avg_utilization
FROM per_customer GROUP BY 1""")

PLAN_CHANGES_SQL = _with("", "SELECT * FROM plan_changes")

DOWNGRADE_ALERTS_SQL = _with("", """
SELECT customer_id, subscription_id, change_date, from_plan_id, to_plan_id, steps
FROM plan_changes WHERE direction = 'downgrade'""")

PLAN_CHANGE_IMPACT_SQL = _with("""
last_change AS (
    SELECT customer_id, arg_max(change_date, (change_date, subscription_id)) AS change_date,
           arg_max(direction, (change_date, subscription_id)) AS direction
    FROM plan_changes GROUP BY customer_id
),
sides AS (
    SELECT l.customer_id,
           avg(b.amount_due) FILTER (WHERE b.billing_period_start < l.change_date) AS before_,
           avg(b.amount_due) FILTER (WHERE b.billing_period_start >= l.change_date) AS after_
    FROM last_change l JOIN stg_billing_events b USING (customer_id) GROUP BY l.customer_id
),
per AS (
    SELECT l.*, s.before_, s.after_, coalesce(c.customer_status = 'churned', false) AS churned, d.churn_date
    FROM last_change l LEFT JOIN sides s USING (customer_id) LEFT JOIN stg_customers c USING (customer_id)
    LEFT JOIN churn_dates d USING (customer_id)
)""", """
SELECT direction, count(*) AS customers, avg(CAST(before_ AS DOUBLE)) AS avg_bill_before,
       avg(CAST(after_ AS DOUBLE)) AS avg_bill_after,
       CAST(count_if(churned) AS DOUBLE) / count(*) AS churn_rate,
       CAST(count_if(churned AND churn_date >= change_date AND churn_date <= change_date + 90) AS DOUBLE) / count(*)
           AS churn_90d_rate
FROM per GROUP BY direction""")

LATE_PAYMENT_RATES_SQL = _with("""
base AS (
    SELECT coalesce(b.days_to_payment > 14, false) AS late, b.is_overdue, c.age_group, p.plan_type
    FROM stg_billing_events b LEFT JOIN stg_customers c USING (customer_id)
    LEFT JOIN stg_subscriptions s ON s.subscription_id = b.subscription_id
    LEFT JOIN stg_service_plans p ON p.plan_id = s.plan_id
),
dims AS (
    SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS value, late, is_overdue FROM base
    UNION ALL SELECT 'age_group', age_group, late, is_overdue FROM base
    UNION ALL SELECT 'plan_type', plan_type, late, is_overdue FROM base
)""", """
SELECT grouping, value, count(*) AS bills, count_if(late) AS late_bills,
       CAST(count_if(late) AS DOUBLE) / count(*) AS late_rate, count_if(is_overdue) AS overdue_bills,
       CAST(count_if(is_overdue) AS DOUBLE) / count(*) AS overdue_rate
FROM dims GROUP BY grouping, value""")

PAYMENT_RISK_SEGMENTS_SQL = _with("""
per AS (
    SELECT customer_id, count(*) AS bills,
           count_if(coalesce(days_to_payment > 14, false) OR is_overdue) AS late_bills
    FROM stg_billing_events GROUP BY customer_id
)""", """
SELECT customer_id, bills, late_bills,
       CASE WHEN late_bills = 0 THEN 'Reliable' WHEN 2 * late_bills >= bills THEN 'Chronic late'
            ELSE 'Occasional late' END AS segment
FROM per""")

TICKET_CHURN_SQL = _with("""
ref AS (
    SELECT c.customer_id, coalesce(c.customer_status = 'churned', false) AS churned,
           CASE WHEN c.customer_status = 'churned' AND d.churn_date IS NOT NULL THEN d.churn_date
                ELSE DATE '2024-07-31' END AS ref_date
    FROM stg_customers c LEFT JOIN churn_dates d USING (customer_id)
),
counts AS (
    SELECT r.customer_id, r.churned,
           (SELECT count(*) FROM support_tickets t WHERE t.customer_id = r.customer_id
              AND t.created_date BETWEEN r.ref_date - 29 AND r.ref_date) AS n
    FROM ref r
)""", """
SELECT CASE WHEN n >= 3 THEN '3+' ELSE CAST(n AS VARCHAR) END AS bucket, count(*) AS customers,
       count_if(churned) AS churned, CAST(count_if(churned) AS DOUBLE) / count(*) AS churn_rate
FROM counts GROUP BY 1""")

TICKET_LEAD_TIME_SQL = _with("""
leads AS (
    SELECT c.customer_id, CAST(d.churn_date - max(t.created_date) AS INTEGER) AS lead
    FROM stg_customers c JOIN churn_dates d USING (customer_id) JOIN support_tickets t USING (customer_id)
    WHERE c.customer_status = 'churned' AND d.churn_date IS NOT NULL AND t.created_date <= d.churn_date
    GROUP BY c.customer_id, d.churn_date
)""", """
SELECT count(*) AS customers, avg(lead) AS avg_lead_days, min(lead) AS min_lead_days, max(lead) AS max_lead_days
FROM leads""")

WAREHOUSE_SUMMARY_SQL = _with("", """
SELECT (SELECT count(*) FROM stg_customers) AS customers,
       (SELECT count_if(customer_status = 'churned') FROM stg_customers) AS churned_customers,
       (SELECT count(DISTINCT customer_id) FROM plan_changes) AS plan_changers,
       (SELECT count_if(days_to_payment > 14) FROM stg_billing_events) AS late_bills,
       (SELECT count_if(is_overdue) FROM stg_billing_events) AS overdue_bills,
       (SELECT count(*) FROM fact_service_usage) AS usage_rows,
       (SELECT count(*) FROM fact_billing_events) AS bills""")

REVENUE_AT_RISK_SQL = _with("""
cohort AS (
    SELECT c.customer_id FROM stg_customers c JOIN last_billed_tier t USING (customer_id)
    WHERE c.customer_status = 'churned' AND t.plan_tier = 'Basic'
),
monthly AS (
    SELECT customer_id, avg(amount_due) AS m FROM stg_billing_events
    WHERE customer_id IN (SELECT customer_id FROM cohort) GROUP BY customer_id
)""", """
SELECT count(*) AS cohort_customers, CAST(coalesce(sum(m), 0) AS DOUBLE) * 12 AS annual_revenue,
       CAST(0.2 AS DOUBLE) AS recovery_rate,
       CAST(coalesce(sum(m), 0) AS DOUBLE) * 12 * CAST(0.2 AS DOUBLE) AS recoverable_revenue
FROM cohort LEFT JOIN monthly USING (customer_id)""")

MONTHLY_REVENUE_SQL = _with("", """
SELECT b.billing_period_start AS period_start, p.plan_tier, count(*) AS bills,
       CAST(sum(b.amount_due) AS DECIMAL(20,2)) AS billed, CAST(sum(b.amount_paid) AS DECIMAL(20,2)) AS collected,
       CAST(sum(b.outstanding_balance) AS DECIMAL(21,2)) AS outstanding
FROM stg_billing_events b LEFT JOIN stg_subscriptions s ON s.subscription_id = b.subscription_id
LEFT JOIN stg_service_plans p ON p.plan_id = s.plan_id
GROUP BY 1, 2""")

OVERDUE_CUSTOMERS_SQL = _with("", """
SELECT b.customer_id, c.email, count(*) AS overdue_bills,
       CAST(sum(b.outstanding_balance) AS DECIMAL(21,2)) AS outstanding_total, min(b.billing_date) AS oldest_billing_date
FROM stg_billing_events b LEFT JOIN stg_customers c USING (customer_id)
WHERE b.is_overdue GROUP BY b.customer_id, c.email""")

ROLLING_MONTHLY_USAGE_SQL = _with("""
monthly AS (
    SELECT customer_id, CAST(date_trunc('month', usage_date) AS DATE) AS month,
           CAST(sum(data_used_gb) AS DECIMAL(18,3)) AS data_gb
    FROM stg_service_usage GROUP BY 1, 2
)""", """
SELECT m.customer_id, m.month, m.data_gb, CAST(m.data_gb AS DOUBLE) AS avg_1m,
       (SELECT avg(CAST(x.data_gb AS DOUBLE)) FROM monthly x WHERE x.customer_id = m.customer_id
          AND x.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) AS avg_3m,
       (SELECT avg(CAST(x.data_gb AS DOUBLE)) FROM monthly x WHERE x.customer_id = m.customer_id
          AND x.month BETWEEN m.month - INTERVAL 5 MONTH AND m.month) AS avg_6m
FROM monthly m""")

PREVIOUS_PLAN_HISTORY_SQL = _with("""
ordered AS (
    SELECT customer_id, subscription_id, plan_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM stg_subscriptions
)""", """
SELECT cur.customer_id, cur.subscription_id AS current_subscription_id, cp.plan_name AS current_plan_name,
       pp.plan_name AS previous_plan_name, cur.n - 1 AS plan_changes
FROM ordered cur LEFT JOIN ordered prev ON prev.customer_id = cur.customer_id AND prev.rn = 2
LEFT JOIN stg_service_plans cp ON cp.plan_id = cur.plan_id
LEFT JOIN stg_service_plans pp ON pp.plan_id = prev.plan_id
WHERE cur.rn = 1""")

PLAN_AS_OF_USAGE_SQL = _with("""
candidates AS (
    SELECT u.usage_id, u.customer_id, u.usage_date, u.subscription_id AS recorded,
           s.subscription_id AS sid, s.plan_id, s.start_date
    FROM stg_service_usage u LEFT JOIN stg_subscriptions s
      ON s.customer_id = u.customer_id AND s.start_date <= u.usage_date AND u.usage_date <= s.effective_end_date
),
best AS (
    SELECT usage_id, any_value(customer_id) AS customer_id, any_value(usage_date) AS usage_date,
           any_value(recorded) AS recorded, arg_max(sid, (start_date, sid)) AS asof_subscription_id,
           arg_max(plan_id, (start_date, sid)) AS asof_plan_id
    FROM candidates GROUP BY usage_id
)""", """
SELECT b.usage_id, b.customer_id, b.usage_date, b.asof_subscription_id, b.asof_plan_id, p.plan_name AS asof_plan_name,
       coalesce(b.asof_subscription_id = b.recorded, false) AS matches_recorded
FROM best b LEFT JOIN stg_service_plans p ON p.plan_id = b.asof_plan_id""")

USAGE_ALERTS_SQL = _with("""
alert_rows AS (
    SELECT u.subscription_id, s.customer_id, CAST(date_trunc('month', u.usage_date) AS DATE) AS month, u.usage_id,
           u.usage_date, p.data_limit_gb,
           sum(u.data_used_gb) OVER (PARTITION BY u.subscription_id, date_trunc('month', u.usage_date)
                                     ORDER BY u.usage_date, u.usage_id ROWS UNBOUNDED PRECEDING) AS cum
    FROM stg_service_usage u JOIN stg_subscriptions s ON s.subscription_id = u.subscription_id
    JOIN stg_service_plans p ON p.plan_id = s.plan_id
    WHERE p.data_limit_gb > 0
)""", """
SELECT subscription_id, customer_id, month, arg_min(usage_id, (usage_date, usage_id)) AS usage_id,
       min(usage_date) AS usage_date, CAST(arg_min(cum, (usage_date, usage_id)) AS DECIMAL(18,3)) AS cumulative_gb,
       any_value(data_limit_gb) AS data_limit_gb
FROM alert_rows WHERE cum * 100 >= data_limit_gb * 80
GROUP BY subscription_id, customer_id, month""")

TICKET_ALERTS_SQL = _with("""
windows AS (
    SELECT t.customer_id, t.created_date AS d,
           (SELECT count(*) FROM support_tickets x WHERE x.customer_id = t.customer_id
              AND x.created_date BETWEEN t.created_date - 29 AND t.created_date) AS n
    FROM (SELECT DISTINCT customer_id, created_date FROM support_tickets) t
)""", """
SELECT customer_id, min(d) AS first_alert_date, arg_min(n, d) AS tickets_in_window
FROM windows WHERE n >= 2 GROUP BY customer_id""")

_FEATURE_CTES = """
f_usage_rows AS (
    SELECT u.customer_id, u.usage_date, u.data_used_gb,
           CASE WHEN p.data_limit_gb > 0 THEN
                CAST(CAST((2 * CAST(u.data_used_gb * 1000 AS BIGINT) * 4000 + CAST(p.data_limit_gb * 100 AS BIGINT))
                          // (2 * CAST(p.data_limit_gb * 100 AS BIGINT)) AS DECIMAL(18,0)) * 0.01 AS DOUBLE)
                ELSE 0 END AS pct
    FROM stg_service_usage u JOIN stg_subscriptions s ON s.subscription_id = u.subscription_id
    JOIN stg_service_plans p ON p.plan_id = s.plan_id
    WHERE u.usage_date BETWEEN DATE '2023-12-01' AND DATE '2024-05-31'
),
f_usage AS (
    SELECT customer_id,
           avg(pct) FILTER (WHERE usage_date >= DATE '2024-03-01') AS avg_utilization_3m,
           avg(CAST(data_used_gb AS DOUBLE)) FILTER (WHERE usage_date >= DATE '2024-05-01') AS avg_data_gb_1m,
           avg(CAST(data_used_gb AS DOUBLE)) FILTER (WHERE usage_date >= DATE '2024-03-01') AS avg_data_gb_3m,
           avg(CAST(data_used_gb AS DOUBLE)) AS avg_data_gb_6m
    FROM f_usage_rows GROUP BY customer_id
),
f_overage AS (
    SELECT customer_id, CAST(sum(overage_charges) AS DECIMAL(20,2)) AS overage_total,
           count_if(overage_charges > 0) AS overage_weeks,
           CAST(count_if(overage_charges > 0) AS DOUBLE) / count(*) AS overage_frequency
    FROM stg_service_usage WHERE usage_date <= DATE '2024-05-31' GROUP BY customer_id
),
f_tickets AS (
    SELECT customer_id, count_if(created_date >= DATE '2024-05-31' - 29) AS tickets_30d,
           CAST(DATE '2024-05-31' - max(created_date) AS INTEGER) AS days_since_last_ticket,
           lower(trim(arg_max_null(issue_type, (created_date, ticket_id)), ' ')) AS last_issue_type,
           avg(satisfaction_score) FILTER (WHERE resolved_date <= DATE '2024-05-31'
                                           AND satisfaction_score BETWEEN 1 AND 5) AS avg_score
    FROM support_tickets WHERE created_date <= DATE '2024-05-31' GROUP BY customer_id
),
f_plan_base AS (
    SELECT customer_id, arg_max(start_date, (start_date, subscription_id)) AS plan_start
    FROM stg_subscriptions WHERE start_date <= DATE '2024-05-31' GROUP BY customer_id
),
f_changes AS (
    SELECT customer_id, arg_max(direction, (change_date, subscription_id)) AS last_change_direction,
           sum(-steps) FILTER (WHERE direction = 'downgrade') AS down, max(change_date) AS last_change,
           count_if(change_date > DATE '2023-11-30') AS changes_6m
    FROM plan_changes WHERE change_date <= DATE '2024-05-31' GROUP BY customer_id
),
f_plan AS (
    SELECT b.customer_id, coalesce(c.last_change_direction, 'none') AS last_change_direction,
           CAST(coalesce(c.down, 0) AS BIGINT) AS downgrade_steps,
           CAST(DATE '2024-05-31' - c.last_change AS INTEGER) AS days_since_change,
           CAST((2024 - year(b.plan_start)) * 12 + 5 - month(b.plan_start)
                - CASE WHEN 31 < day(b.plan_start) THEN 1 ELSE 0 END AS INTEGER) AS months_on_plan,
           CAST(coalesce(c.changes_6m, 0) AS BIGINT) AS changes_6m
    FROM f_plan_base b LEFT JOIN f_changes c USING (customer_id)
),
f_payment AS (
    SELECT customer_id,
           avg(days_to_payment) FILTER (WHERE payment_date <= DATE '2024-05-31') AS avg_days_to_pay_3m,
           max(days_to_payment) FILTER (WHERE payment_date <= DATE '2024-05-31') AS max_days_to_pay_3m,
           count_if((payment_date IS NULL OR payment_date > DATE '2024-05-31')
                    AND billing_date < DATE '2024-05-01') AS overdue_count_3m
    FROM stg_billing_events WHERE billing_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
    GROUP BY customer_id
),
f_spend_monthly AS (
    SELECT customer_id, billing_period_start, sum(amount_due) AS y,
           (year(billing_period_start) - 2024) * 12 + month(billing_period_start) - 1 AS x
    FROM stg_billing_events WHERE billing_date <= DATE '2024-05-31' GROUP BY customer_id, billing_period_start
),
f_spend AS (
    SELECT customer_id, CAST(count(*) AS INTEGER) AS months_billed,
           CASE WHEN count(*) >= 2 THEN CAST(sign(count(*) * sum(x * y) - sum(x) * sum(y)) AS INTEGER) END AS spend_trend
    FROM f_spend_monthly GROUP BY customer_id
),
f_profile_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
            CASE WHEN updated_at IS NULL OR updated_at < DATE '2024-06-01' THEN 0 ELSE 1 END,
            CASE WHEN updated_at IS NULL OR updated_at < DATE '2024-06-01' THEN updated_at END DESC NULLS LAST,
            CASE WHEN updated_at IS NULL OR updated_at < DATE '2024-06-01' THEN NULL ELSE updated_at END ASC) AS rn
        FROM customers WHERE customer_id IS NOT NULL) t
    WHERE rn = 1 AND registration_date <= DATE '2024-05-31'
),
f_plan_at AS (
    SELECT customer_id, arg_max(plan_id, (start_date, subscription_id)) AS plan_id
    FROM stg_subscriptions WHERE start_date <= DATE '2024-05-31' AND DATE '2024-05-31' <= effective_end_date
    GROUP BY customer_id
),
f_profile AS (
    SELECT r.customer_id, p.plan_tier, p.monthly_fee, """ + _age_group(_age("2024-05-31")) + """ AS age_group,
           trim(r.city, ' ') AS city,
           CASE WHEN p.plan_tier = 'Premium' THEN 'High Value' WHEN p.plan_tier = 'Standard' THEN 'Medium Value'
                ELSE 'Low Value' END AS segment,
           CAST((2024 - year(r.registration_date)) * 12 + 5 - month(r.registration_date)
                - CASE WHEN 31 < day(r.registration_date) THEN 1 ELSE 0 END AS INTEGER) AS months_since_registration,
           a.customer_id IS NOT NULL AS has_plan
    FROM f_profile_rows r LEFT JOIN f_plan_at a USING (customer_id) LEFT JOIN stg_service_plans p ON p.plan_id = a.plan_id
),
f_label AS (
    SELECT c.customer_id, coalesce(c.customer_status = 'churned' AND d.churn_date > DATE '2024-05-31'
                                   AND d.churn_date <= DATE '2024-05-31' + 60, false) AS churned_within_horizon
    FROM stg_customers c LEFT JOIN churn_dates d USING (customer_id)
),
f_table AS (
    SELECT p.customer_id, coalesce(l.churned_within_horizon, false) AS churned_within_horizon,
           u.avg_utilization_3m, u.avg_data_gb_1m, u.avg_data_gb_3m, u.avg_data_gb_6m,
           o.overage_total, coalesce(o.overage_weeks, 0) AS overage_weeks, o.overage_frequency,
           coalesce(t.tickets_30d, 0) AS tickets_30d, t.days_since_last_ticket, t.last_issue_type, t.avg_score,
           coalesce(pl.last_change_direction, 'none') AS last_change_direction,
           coalesce(pl.downgrade_steps, 0) AS downgrade_steps, pl.days_since_change, pl.months_on_plan,
           coalesce(pl.changes_6m, 0) AS changes_6m,
           pa.avg_days_to_pay_3m, pa.max_days_to_pay_3m, coalesce(pa.overdue_count_3m, 0) AS overdue_count_3m,
           sp.months_billed, sp.spend_trend,
           p.plan_tier, p.monthly_fee, p.age_group, p.city, p.segment, p.months_since_registration
    FROM f_profile p LEFT JOIN f_usage u USING (customer_id) LEFT JOIN f_overage o USING (customer_id)
    LEFT JOIN f_tickets t USING (customer_id) LEFT JOIN f_plan pl USING (customer_id)
    LEFT JOIN f_payment pa USING (customer_id) LEFT JOIN f_spend sp USING (customer_id)
    LEFT JOIN f_label l USING (customer_id)
    WHERE p.has_plan
)"""

USAGE_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_usage")
OVERAGE_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_overage")
TICKET_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_tickets")
PLAN_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_plan")
PAYMENT_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_payment")
SPEND_TREND_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_spend")
PROFILE_FEATURES_SQL = _with(_FEATURE_CTES, "SELECT * EXCLUDE (has_plan) FROM f_profile")
CHURN_FEATURE_TABLE_SQL = _with(_FEATURE_CTES, "SELECT * FROM f_table")
BEHAVIOUR_SEGMENTS_SQL = _with(_FEATURE_CTES, """
SELECT customer_id,
       coalesce(avg_utilization_3m > 100, false) AS frustrated_heavy_user,
       coalesce(last_change_direction = 'downgrade' AND days_since_change <= 90, false) AS recent_downgrader,
       coalesce(tickets_30d >= 2 OR (avg_score IS NOT NULL AND avg_score <= 2), false) AS vocal_dissatisfied,
       coalesce(days_since_last_ticket IS NULL
                AND (overdue_count_3m >= 1 OR coalesce(avg_utilization_3m > 100, false)), false) AS silent_dissatisfied
FROM f_table""")

CAMPAIGN_HOLDOUT_SAMPLE_SQL = _with("""
pop AS (SELECT customer_id FROM stg_customers WHERE customer_status IS DISTINCT FROM 'churned')""", """
SELECT customer_id FROM pop
ORDER BY md5('holdout-2024-' || customer_id), customer_id
LIMIT (SELECT CAST(floor(count(*) * 0.10) AS BIGINT) FROM pop)""")

WEIGHTED_GROUP_ASSIGNMENT_SQL = _with("""
u AS (
    SELECT customer_id,
           CAST(('0x' || substr(md5('groups-2024-' || customer_id), 1, 15))::UBIGINT AS HUGEINT) AS h
    FROM stg_customers
)""", """
SELECT customer_id,
       CASE WHEN h * 10 < CAST(5 AS HUGEINT) * (CAST(1 AS HUGEINT) << 60) THEN 'control'
            WHEN h * 10 < CAST(8 AS HUGEINT) * (CAST(1 AS HUGEINT) << 60) THEN 'offer_a'
            ELSE 'offer_b' END AS group_name
FROM u""")

SUBSCRIPTION_BILLING_PERIODS_SQL = _with("""
months AS (
    SELECT CAST(m AS DATE) AS period_start FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)
),
periods AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id, m.period_start,
           CAST(last_day(m.period_start) AS DATE) AS period_end, CAST(last_day(m.period_start) AS DATE) + 1 AS billing_date
    FROM stg_subscriptions s JOIN months m
      ON m.period_start <= s.effective_end_date AND last_day(m.period_start) >= s.start_date
    WHERE s.start_date <= s.effective_end_date
)""", """
SELECT p.*, EXISTS (SELECT 1 FROM stg_billing_events b WHERE b.subscription_id = p.subscription_id
                    AND b.billing_period_start = p.period_start) AS has_bill
FROM periods p""")

USAGE_GAP_REPORT_SQL = _with("""
mondays AS (
    SELECT CAST(m AS DATE) AS week_start FROM range(DATE '2024-01-01', DATE '2024-06-25', INTERVAL 7 DAY) t(m)
)""", """
SELECT s.subscription_id, s.customer_id, w.week_start
FROM stg_subscriptions s JOIN mondays w ON w.week_start BETWEEN s.start_date AND s.effective_end_date
WHERE NOT EXISTS (SELECT 1 FROM stg_service_usage u WHERE u.subscription_id = s.subscription_id
                  AND u.usage_date BETWEEN w.week_start AND w.week_start + 6)""")

ENUMERATION_PROFILE_SQL = """
WITH v AS (
    SELECT 'service_plans' AS table_name, 'plan_type' AS column_name, plan_type AS value,
           plan_type IS NULL OR plan_type IN ('prepaid', 'postpaid') AS accepted FROM service_plans
    UNION ALL SELECT 'customers', 'gender', gender, gender IS NULL OR gender IN ('Male', 'Female', 'Other')
    FROM customers
    UNION ALL SELECT 'customers', 'customer_status', customer_status,
           customer_status IS NULL OR customer_status IN ('active', 'churned', 'suspended') FROM customers
    UNION ALL SELECT 'customer_subscriptions', 'subscription_status', subscription_status,
           subscription_status IS NULL OR subscription_status IN ('active', 'cancelled', 'upgraded', 'downgraded')
    FROM customer_subscriptions
    UNION ALL SELECT 'billing_events', 'payment_status', payment_status,
           payment_status IS NULL OR payment_status IN ('paid', 'overdue', 'pending') FROM billing_events
    UNION ALL SELECT 'billing_events', 'payment_method', payment_method,
           payment_method IS NULL OR payment_method IN ('credit_card', 'bank_transfer', 'cash') FROM billing_events
    UNION ALL SELECT 'support_tickets', 'issue_type', issue_type,
           issue_type IS NULL OR issue_type IN ('billing', 'technical', 'plan_change', 'other') FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'priority', priority,
           priority IS NULL OR priority IN ('low', 'medium', 'high') FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'status', status,
           status IS NULL OR status IN ('open', 'resolved', 'escalated') FROM support_tickets
)
SELECT table_name, column_name, value, count(*) AS rows, bool_and(accepted) AS accepted
FROM v GROUP BY table_name, column_name, value"""

CROSS_TABLE_CONSISTENCY_SQL = """
WITH u AS (SELECT DISTINCT ON (usage_id) * FROM service_usage),
b AS (SELECT DISTINCT ON (billing_id) * FROM billing_events),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS rn
                     FROM customers) t WHERE rn = 1)
SELECT 'usage_customer_mismatch' AS check_name,
       (SELECT count(*) FROM u JOIN customer_subscriptions s USING (subscription_id)
        WHERE u.customer_id IS DISTINCT FROM s.customer_id) AS offending
UNION ALL SELECT 'usage_outside_subscription',
       (SELECT count(*) FROM u JOIN customer_subscriptions s USING (subscription_id)
        WHERE u.usage_date < s.start_date OR (s.end_date IS NOT NULL AND u.usage_date > s.end_date))
UNION ALL SELECT 'bill_customer_mismatch',
       (SELECT count(*) FROM b JOIN customer_subscriptions s USING (subscription_id)
        WHERE b.customer_id IS DISTINCT FROM s.customer_id)
UNION ALL SELECT 'double_active',
       (SELECT count(*) FROM (SELECT customer_id FROM customer_subscriptions WHERE end_date IS NULL
                              GROUP BY customer_id HAVING count(*) >= 2) t)
UNION ALL SELECT 'churned_without_cancel',
       (SELECT count(*) FROM c WHERE lower(trim(customer_status, ' ')) = 'churned'
          AND customer_id NOT IN (SELECT customer_id FROM customer_subscriptions
                                  WHERE lower(subscription_status) = 'cancelled' AND customer_id IS NOT NULL))"""

CUSTOMER_LOAD_METRICS_SQL = """
SELECT count(*) AS extracted_rows, count_if(email IS NULL) AS null_emails,
       count_if(customer_status IS NULL OR customer_status NOT IN ('active', 'churned', 'suspended')) AS repaired_statuses,
       count_if(gender IS NOT NULL AND gender <> upper(substr(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'), 1, 1))
                || lower(substr(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'), 2))) AS repaired_genders
FROM customers WHERE updated_at >= TIMESTAMP '2024-07-01 00:00:00'"""

STAGING_QUALITY_GATE_SQL = """
WITH checks AS (
    SELECT 'non_empty' AS check_name, 'stg_customers' AS table_name,
           CASE WHEN (SELECT count(*) FROM customers) = 0 THEN 1 ELSE 0 END AS failures
    UNION ALL SELECT 'non_empty', 'stg_service_plans', CASE WHEN (SELECT count(*) FROM service_plans) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'stg_service_usage', CASE WHEN (SELECT count(*) FROM service_usage) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'stg_billing_events',
           CASE WHEN (SELECT count(*) FROM billing_events) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'unique_customer_id', 'stg_customers',
           (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                  GROUP BY customer_id HAVING count(*) > 1) t)
    UNION ALL SELECT 'positive_amount_due', 'stg_billing_events',
           (SELECT count(*) FROM billing_events WHERE amount_due IS NULL OR amount_due <= 0)
    UNION ALL SELECT 'usage_customer_not_null', 'stg_service_usage',
           (SELECT count(*) FROM service_usage WHERE customer_id IS NULL)
    UNION ALL SELECT 'usage_subscription_not_null', 'stg_service_usage',
           (SELECT count(*) FROM service_usage WHERE subscription_id IS NULL)
)
SELECT check_name, table_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"""

LAND_SOURCE_TABLES_SQL = """
SELECT 'stg_service_plans' AS table_name, count(*) AS rows_landed, 0 AS invalid_rows FROM service_plans
UNION ALL SELECT 'stg_customers', count(*), count_if(email IS NULL) FROM customers
UNION ALL SELECT 'stg_subscriptions', count(*), 0 FROM customer_subscriptions
UNION ALL SELECT 'stg_service_usage', count(*), 0 FROM service_usage
UNION ALL SELECT 'stg_billing_events', count(*), 0 FROM billing_events"""

PLAN_CATALOGUE_REFRESH_SQL = """
SELECT plan_id, plan_name, plan_type, monthly_fee, data_limit_gb, call_minutes_limit, sms_limit,
       TIMESTAMP '2024-07-31 00:00:00' AS _loaded_at, 'source_db' AS _source
FROM service_plans"""

SOFT_DELETE_CHURNED_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS rn
                          FROM customers) t WHERE rn = 1),
ended AS (
    SELECT customer_id FROM customer_subscriptions GROUP BY customer_id
    HAVING count_if(lower(subscription_status) = 'cancelled') > 0
       AND count_if(start_date <= DATE '2024-07-31' AND (end_date IS NULL OR end_date >= DATE '2024-07-31')) = 0
)
SELECT c.customer_id,
       CASE WHEN e.customer_id IS NOT NULL THEN 'churned' ELSE c.customer_status END AS customer_status,
       CASE WHEN e.customer_id IS NOT NULL THEN TIMESTAMP '2024-07-31 00:00:00' ELSE c.updated_at END AS updated_at,
       e.customer_id IS NOT NULL AS changed
FROM c LEFT JOIN ended e USING (customer_id)"""


def _contract_sql() -> str:
    from tidemark import schemas

    checked = {k: v for k, v in schemas.ACCEPTED_VALUES.items() if k != ("billing_events", "payment_method")}
    parts = []
    for table, pk in schemas.PRIMARY_KEYS.items():
        def count(rule: str, col: str, cond: str) -> str:
            return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
                    f"count_if({cond}) AS violations FROM {table}")
        parts.append(count("primary_key", pk, f"{pk} IS NULL OR {pk} IN (SELECT {pk} FROM {table} "
                                              f"WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1)"))
        parts += [count("not_null", c, f"{c} IS NULL") for c in schemas.NOT_NULL[table]]
        parts += [count("max_length", c, f"coalesce(length({c}) > {n}, false)")
                  for c, n in schemas.MAX_LENGTHS.get(table, {}).items()]
        for (t, c), values in checked.items():
            if t == table:
                listed = ", ".join(f"'{v}'" for v in values)
                parts.append(count("accepted_values", c, f"{c} IS NOT NULL AND {c} NOT IN ({listed})"))
        for (t, c), (lo, hi) in schemas.RANGES.items():
            if t == table:
                parts.append(count("range", c, f"{c} IS NOT NULL AND {c} NOT BETWEEN {lo} AND {hi}"))
        for child, c, parent, field in schemas.FOREIGN_KEYS:
            if child == table:
                parts.append(count("foreign_key", c, f"{c} IS NOT NULL AND {c} NOT IN "
                                                     f"(SELECT {field} FROM {parent} WHERE {field} IS NOT NULL)"))
    return "\nUNION ALL\n".join(parts)


SOURCE_CONTRACT_VALIDATION_SQL = _contract_sql()


def _test_sql(model: str, kind: str, col: str, values: tuple, parent: str | None, parent_col: str | None) -> str:
    if kind == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL "
                    f"GROUP BY {col} HAVING count(*) > 1) t)")
    elif kind == "not_null":
        failures = f"(SELECT count_if({col} IS NULL) FROM {model})"
    elif kind == "accepted_values":
        listed = ", ".join(f"'{v}'" for v in values)
        failures = f"(SELECT count(DISTINCT {col}) FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN ({listed}))"
    elif kind == "non_negative":
        failures = f"(SELECT count_if({col} < 0) FROM {model})"
    elif kind == "date_range":
        lo, hi = values
        failures = f"(SELECT count_if({col} NOT BETWEEN DATE '{lo}' AND DATE '{hi}') FROM {model})"
    else:
        failures = (f"(SELECT count(*) FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN "
                    f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL))")
    return f"SELECT '{model}' AS model, '{kind}' AS test_name, '{col}' AS column_name, {failures} AS failures"


def _tests_cte() -> str:
    from tidemark.operators.quality import warehouse_test_suite

    rows = [_test_sql(t.model, t.kind, t.column, t.values, t.parent, t.parent_column) for t in warehouse_test_suite()]
    return "test_results AS (\n" + "\nUNION ALL\n".join(rows) + "\n)"


WAREHOUSE_TESTS_SQL = _with(_tests_cte(), """
SELECT model, test_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM test_results""")

CUSTOM_DATA_TESTS_SQL = _with(_tests_cte() + """,
own_results AS (
    SELECT 'fact_billing_events' AS model, 'one_per_month' AS test_name, 'customer_key' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_billing_events WHERE customer_key IS NOT NULL
                                             GROUP BY customer_key, date_key // 100) WHERE n > 1) AS failures
    UNION ALL SELECT 'fact_billing_events', 'not_paid_before_billed', 'days_to_payment',
           (SELECT count(*) FROM fact_billing_events WHERE days_to_payment < 0)
    UNION ALL SELECT 'fact_service_usage', 'one_per_week', 'customer_key',
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_service_usage WHERE customer_key IS NOT NULL
                                             GROUP BY customer_key, date_trunc('week', strptime(CAST(date_key AS VARCHAR), '%Y%m%d'))) WHERE n > 1)
    UNION ALL SELECT 'dim_customer', 'no_plan_after_churn', 'current_plan_name',
           (SELECT count(*) FROM dim_customer WHERE customer_status = 'churned' AND current_plan_name IS NOT NULL)
)""", """
SELECT model, test_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (SELECT * FROM test_results UNION ALL SELECT * FROM own_results)""")

WAREHOUSE_BUILD_SQL = _with(_tests_cte() + """,
row_counts AS (
    SELECT 'stg_customers' AS table_name, count(*) AS rows FROM stg_customers
    UNION ALL SELECT 'stg_service_plans', count(*) FROM stg_service_plans
    UNION ALL SELECT 'stg_subscriptions', count(*) FROM stg_subscriptions
    UNION ALL SELECT 'stg_service_usage', count(*) FROM stg_service_usage
    UNION ALL SELECT 'stg_billing_events', count(*) FROM stg_billing_events
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_service_plan', count(*) FROM dim_service_plan
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'fact_service_usage', count(*) FROM fact_service_usage
    UNION ALL SELECT 'fact_billing_events', count(*) FROM fact_billing_events
)""", """
SELECT r.table_name, r.rows,
       CAST((SELECT count(*) FROM test_results t WHERE t.model = r.table_name AND t.failures > 0) AS BIGINT)
           AS failed_tests,
       (SELECT count(*) FROM test_results WHERE failures > 0) = 0 AS published
FROM row_counts r""")

_HISTORY_COLUMNS = ("customer_id, first_name, last_name, email, gender, city, country, age_group, registration_date, "
                    "customer_status, current_plan_name, plan_start_date, previous_plan_name, customer_segment")

CUSTOMER_HISTORY_SNAPSHOT_SQL = _with(_state("state_0331", "2024-03-31") + """,
run1 AS (
    SELECT * FROM state_0331
    WHERE customer_id IN (SELECT customer_id FROM state_0331 GROUP BY customer_id HAVING count(*) = 1)
),
counts2 AS (SELECT customer_id, count(*) AS n FROM state_0731 GROUP BY customer_id),
run2 AS (SELECT s.* FROM state_0731 s JOIN counts2 c USING (customer_id) WHERE c.n = 1),
changed AS (
    SELECT a.customer_id FROM run1 a JOIN run2 b USING (customer_id)
    WHERE NOT (a.customer_status IS NOT DISTINCT FROM b.customer_status AND a.city IS NOT DISTINCT FROM b.city
               AND a.email IS NOT DISTINCT FROM b.email
               AND a.current_plan_name IS NOT DISTINCT FROM b.current_plan_name)
)""", f"""
SELECT {_HISTORY_COLUMNS}, TIMESTAMP '2024-04-01 00:00:00' AS valid_from,
       CASE WHEN customer_id IN (SELECT customer_id FROM changed)
              OR customer_id NOT IN (SELECT customer_id FROM counts2)
            THEN TIMESTAMP '2024-08-01 00:00:00' END AS valid_to
FROM run1
UNION ALL
SELECT {_HISTORY_COLUMNS}, TIMESTAMP '2024-08-01 00:00:00', CAST(NULL AS TIMESTAMP)
FROM run2
WHERE customer_id NOT IN (SELECT customer_id FROM run1) OR customer_id IN (SELECT customer_id FROM changed)""")

COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_SUBSCRIPTIONS_SQL}) t WHERE effective_end_date >= start_date),
first AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month FROM s GROUP BY 1),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2024-07-02', INTERVAL 1 MONTH)),
sizes AS (SELECT cohort_month, count(*) AS customers FROM first GROUP BY 1)
SELECT *, retained / customers AS retention FROM (
SELECT z.cohort_month, CAST(datediff('month', z.cohort_month, m.month) AS INTEGER) AS months_after, z.customers,
       (SELECT count(DISTINCT f.customer_id) FROM first f JOIN s USING (customer_id)
        WHERE f.cohort_month = z.cohort_month AND last_day(m.month) BETWEEN s.start_date AND s.effective_end_date) AS retained
FROM sizes z JOIN months m ON m.month >= z.cohort_month) r"""

REVENUE_LEAKAGE_SQL = f"""
WITH b AS (SELECT subscription_id, CAST(date_trunc('month', billing_period_start) AS DATE) AS month, count(*) AS bills,
                  sum(amount_due) AS billed FROM ({CLEAN_BILLING_SQL}) t GROUP BY 1, 2),
u AS (SELECT subscription_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, sum(overage_charges) AS overage
      FROM ({CLEAN_USAGE_SQL}) t WHERE overage_charges > 0 GROUP BY 1, 2),
k AS (SELECT subscription_id, month FROM b UNION SELECT subscription_id, month FROM u)
SELECT k.subscription_id, k.month, s.customer_id, p.monthly_fee AS plan_fee,
       CAST(coalesce(u.overage, 0) AS DECIMAL(20,2)) AS overage, coalesce(b.bills, 0) AS bills,
       CAST(coalesce(b.billed, 0) AS DECIMAL(20,2)) AS billed,
       CAST(p.monthly_fee + coalesce(u.overage, 0) - coalesce(b.billed, 0) AS DECIMAL(22,2)) AS unbilled
FROM k LEFT JOIN b USING (subscription_id, month) LEFT JOIN u USING (subscription_id, month)
LEFT JOIN ({CLEAN_SUBSCRIPTIONS_SQL}) s USING (subscription_id) LEFT JOIN ({CLEAN_PLANS_SQL}) p USING (plan_id)"""

CHURN_SIGNAL_STRENGTH_SQL = f"""
WITH t AS (SELECT * REPLACE (coalesce(churned_within_horizon, false) AS churned_within_horizon) FROM ({CHURN_FEATURE_TABLE_SQL}) x),
n AS (SELECT churned_within_horizon AS churned, round(CAST(tickets_30d AS DOUBLE), 9) AS value FROM t)
SELECT 'tickets_30d' AS feature, count(*) AS customers, count(*) FILTER (churned) AS churners,
       (SELECT avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0 END)
        FROM n a, n b WHERE a.churned AND NOT b.churned AND a.value IS NOT NULL AND b.value IS NOT NULL) AS auc
FROM n WHERE value IS NOT NULL"""

CUSTOMER_TIMELINE_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL}), s AS ({CLEAN_SUBSCRIPTIONS_SQL}),
e AS (
    SELECT customer_id, registration_date AS event_date, 'registered' AS event_type, 0 AS place,
           CAST(NULL AS BIGINT) AS source_id, CAST(NULL AS VARCHAR) AS detail FROM ({CLEAN_CUSTOMERS_SQL}) t
    UNION ALL SELECT customer_id, change_date, 'plan_change', 1, subscription_id, direction FROM ({PLAN_CHANGES_SQL}) t
    UNION ALL SELECT customer_id, usage_date, 'overage', 2, usage_id, NULL FROM ({CLEAN_USAGE_SQL}) t WHERE overage_charges > 0
    UNION ALL SELECT customer_id, created_date, 'ticket', 3, ticket_id, issue_type FROM support_tickets
    UNION ALL SELECT customer_id, billing_date, 'overdue_bill', 4, billing_id, NULL FROM b WHERE is_overdue
    UNION ALL SELECT customer_id, payment_date, 'late_payment', 5, billing_id, NULL FROM b WHERE days_to_payment > 14
    UNION ALL SELECT customer_id, end_date, 'cancelled', 6, subscription_id, NULL FROM s
              WHERE subscription_status = 'cancelled' AND end_date IS NOT NULL
)
SELECT customer_id, row_number() OVER w AS event_number, event_date, event_type, source_id, detail,
       CAST(event_date - lag(event_date) OVER w AS INTEGER) AS days_since_previous
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, place, source_id)"""


LANDING_BACKFILL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, month, rows_read, rows_appended, CAST(sum(rows_appended) OVER (ORDER BY month NULLS LAST) AS BIGINT) AS rows_after
FROM (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows_read, count(DISTINCT {key}) AS rows_appended
      FROM {source} GROUP BY 1)""" for table, source, key in (
    ("stg_service_usage", "service_usage", "usage_id"), ("stg_billing_events", "billing_events", "billing_id"),
    ("stg_support_tickets", "support_tickets", "ticket_id")))


_RECONCILED = (("service_usage", "usage_id", "usage_date", "data_used_gb"), ("service_usage", "usage_id", "usage_date", "overage_charges"),
               ("billing_events", "billing_id", "billing_date", "amount_due"), ("billing_events", "billing_id", "billing_date", "amount_paid"))

WAREHOUSE_RECONCILIATION_SQL = _with(f"rejects AS ({FACT_REJECTS_SQL})", "\nUNION ALL\n".join(f"""
SELECT '{t}' AS fact, '{m}' AS measure, month, CAST(total AS DECIMAL(24,3)) AS source_total, CAST(total - single AS DECIMAL(24,3)) AS repeats,
       CAST(clean - single AS DECIMAL(24,3)) AS repairs, CAST(rejected AS DECIMAL(24,3)) AS rejected, CAST(coalesce(f.s, 0) AS DECIMAL(24,3)) AS fact_total
FROM (SELECT CAST(date_trunc('month', {d}) AS DATE) AS month, sum(coalesce({m}, 0)) AS total FROM {t} GROUP BY 1)
JOIN (SELECT CAST(date_trunc('month', {d}) AS DATE) AS month, sum(coalesce({m}, 0)) AS single FROM (SELECT DISTINCT ON ({k}) * FROM {t}) GROUP BY 1) USING (month)
JOIN (SELECT CAST(date_trunc('month', {d}) AS DATE) AS month, sum(coalesce({m}, 0)) AS clean,
             coalesce(sum({m}) FILTER ({k} IN (SELECT source_id FROM rejects WHERE fact = '{t}')), 0) AS rejected FROM stg_{t} GROUP BY 1) USING (month)
LEFT JOIN (SELECT date_key // 100 AS ym, sum({m}) AS s FROM fact_{t} GROUP BY 1) f ON f.ym = year(month) * 100 + month(month)"""
    for t, k, d, m in _RECONCILED))

RECURRING_REVENUE_MOVEMENT_SQL = _with("""
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2024-07-02', INTERVAL 1 MONTH)),
fees AS (SELECT s.*, coalesce(p.monthly_fee, 0) AS fee FROM stg_subscriptions s LEFT JOIN stg_service_plans p USING (plan_id)),
sides AS (
    SELECT month, customer_id,
           sum(fee) FILTER (month - INTERVAL 1 DAY BETWEEN start_date AND effective_end_date) AS o,
           sum(fee) FILTER (last_day(month) BETWEEN start_date AND effective_end_date) AS c
    FROM months CROSS JOIN fees GROUP BY ALL)""", """
SELECT month, count(c) AS customers, CAST(coalesce(sum(o), 0) AS DECIMAL(20,2)) AS opening,
       CAST(coalesce(sum(c) FILTER (o IS NULL), 0) AS DECIMAL(20,2)) AS gained,
       CAST(coalesce(sum(c - o) FILTER (c > o), 0) AS DECIMAL(20,2)) AS expansion,
       CAST(coalesce(sum(o - c) FILTER (c < o), 0) AS DECIMAL(20,2)) AS contraction,
       CAST(coalesce(sum(o) FILTER (c IS NULL), 0) AS DECIMAL(20,2)) AS lost, CAST(coalesce(sum(c), 0) AS DECIMAL(20,2)) AS closing
FROM months LEFT JOIN sides USING (month) GROUP BY month""")

CAMPAIGN_RESULTS_SQL = f"""
WITH people AS (SELECT customer_id, segment, churned_within_horizon IS TRUE AS gone FROM ({CHURN_FEATURE_TABLE_SQL}) t),
r AS (SELECT customer_id, sum(amount_due) AS revenue FROM ({CLEAN_BILLING_SQL}) b WHERE billing_period_start > DATE '2024-05-31' GROUP BY 1),
t AS (SELECT * FROM people JOIN ({WEIGHTED_GROUP_ASSIGNMENT_SQL}) g USING (customer_id) LEFT JOIN r USING (customer_id)),
c AS (
    SELECT segment, group_name, count(*) AS n, count(*) FILTER (gone) AS lost, count(*) FILTER (gone) / count(*) AS rate, coalesce(sum(revenue), 0)::DOUBLE / count(*) AS revenue
    FROM (SELECT * FROM t UNION ALL SELECT * REPLACE ('all' AS segment) FROM t) GROUP BY ALL)
SELECT a.segment, a.group_name, a.n AS customers, a.lost, a.rate AS loss_rate, a.revenue AS revenue_per_customer, a.rate - b.rate AS difference,
       a.rate - b.rate - 1.96 * sqrt(a.rate * (1 - a.rate) / a.n + b.rate * (1 - b.rate) / b.n) AS low,
       a.rate - b.rate + 1.96 * sqrt(a.rate * (1 - a.rate) / a.n + b.rate * (1 - b.rate) / b.n) AS high
FROM c a LEFT JOIN c b ON b.group_name = 'control' AND a.group_name <> 'control' AND a.segment IS NOT DISTINCT FROM b.segment"""

PLAN_RIGHT_SIZING_SQL = _with("""
monthly AS (
    SELECT subscription_id, date_trunc('month', usage_date) AS month, sum(data_used_gb) AS data, sum(call_minutes_used) AS minutes, sum(sms_used) AS sms,
           sum(overage_charges) AS overage
    FROM stg_service_usage WHERE usage_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' GROUP BY ALL),
peaks AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id, max(data) AS data, max(minutes) AS minutes, max(sms) AS sms,
           CAST(sum(overage) AS DECIMAL(20,8)) AS overage, count(*) AS n
    FROM stg_subscriptions s JOIN monthly USING (subscription_id)
    WHERE DATE '2024-06-30' BETWEEN s.start_date AND s.effective_end_date GROUP BY ALL),
best AS (
    SELECT DISTINCT ON (subscription_id) subscription_id, p.plan_id AS best_plan_id, p.monthly_fee AS best_fee
    FROM peaks k JOIN stg_service_plans p ON p.monthly_fee > 0 AND p.data_limit_gb > 0 AND p.data_limit_gb >= k.data
         AND (p.call_minutes_limit IS NULL OR p.call_minutes_limit >= k.minutes) AND (p.sms_limit IS NULL OR p.sms_limit >= k.sms)
    ORDER BY subscription_id, p.monthly_fee, p.plan_id),
costs AS (
    -- Exact rounding half up: whole cents of the overage, by integer division.
    SELECT k.*, CAST(p.monthly_fee + CAST((CAST(overage * 200 AS HUGEINT) + n) // (2 * n) AS DECIMAL(20,2)) / 100 AS DECIMAL(20,2)) AS monthly_cost
    FROM peaks k LEFT JOIN stg_service_plans p USING (plan_id))""", """
SELECT subscription_id, customer_id, plan_id, CAST(data AS DECIMAL(18,3)) AS peak_data_gb, CAST(minutes AS BIGINT) AS peak_call_minutes,
       CAST(sms AS BIGINT) AS peak_sms, monthly_cost, best_plan_id, CAST(monthly_cost - best_fee AS DECIMAL(20,2)) AS monthly_saving
FROM costs LEFT JOIN best USING (subscription_id)""")
