"""Reference DuckDB SQL for the feature jobs. The tests compare each job's output with its query."""

DAILY_COUNTS_CTE = """dated AS (SELECT * FROM bank_transactions WHERE user_id IS NOT NULL AND date IS NOT NULL),
daily AS (SELECT user_id, date, count(DISTINCT transaction_id) AS cnt_daily FROM dated GROUP BY 1, 2)"""

PRIOR_WEEK_CONDITION = (
    "earlier.user_id = own.user_id AND own.date - earlier.date BETWEEN 1 AND 7"
)

TRAILING_COUNT_TEMPLATE = f"""
SELECT own.*, coalesce(sum(earlier.ids), 0)::BIGINT AS total
FROM (SELECT DISTINCT transaction_id, user_id, date FROM {{table}} WHERE user_id IS NOT NULL AND date IS NOT NULL) own
LEFT JOIN (SELECT user_id, date, count(DISTINCT transaction_id) AS ids FROM {{table}} GROUP BY ALL) earlier
    ON {PRIOR_WEEK_CONDITION}
GROUP BY ALL"""

TRAILING_COUNT = TRAILING_COUNT_TEMPLATE.format(table="bank_transactions")

TRAILING_COUNT_BY_RANGE_JOIN = f"""
SELECT date, count(*) AS row_count, sum(total)::BIGINT AS sum_total, 0::BIGINT AS differing_rows
FROM ({TRAILING_COUNT}) GROUP BY 1"""

TRAILING_DISTINCT_COUNT = f"""
SELECT *, (SELECT count(DISTINCT earlier.transaction_id) FROM bank_transactions earlier WHERE {PRIOR_WEEK_CONDITION}) AS total
FROM (SELECT DISTINCT transaction_id, user_id, date FROM bank_transactions) own"""

DAILY_DISTINCT_COUNTS = """
SELECT user_id, date, count(transaction_id) AS cnt_daily
FROM (SELECT DISTINCT transaction_id, user_id, date FROM bank_transactions) GROUP BY ALL"""

TRAILING_WINDOW_DAYS = f"""
WITH {DAILY_COUNTS_CTE}
SELECT own.user_id, own.date, earlier.date AS earlier_date, (own.date - earlier.date)::INT AS days_before,
       earlier.cnt_daily
FROM daily own LEFT JOIN daily earlier ON {PRIOR_WEEK_CONDITION}"""

TRAILING_COUNT_SERIES = f"""
WITH {DAILY_COUNTS_CTE},
calendar AS (SELECT DISTINCT user_id, date + unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS date FROM daily)
SELECT user_id, date, coalesce(cnt_daily, 0) AS cnt_daily,
       (SELECT coalesce(sum(earlier.cnt_daily), 0)::BIGINT FROM daily earlier WHERE {PRIOR_WEEK_CONDITION}) AS total
FROM calendar own LEFT JOIN daily USING (user_id, date)"""

TRAILING_COUNT_SNAPSHOT = f"""
WITH {DAILY_COUNTS_CTE}
SELECT user_id, DATE '2024-07-01' AS as_of_date,
       coalesce(sum(cnt_daily) FILTER (date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'), 0)::BIGINT AS total,
       max(date) FILTER (date < DATE '2024-07-01') AS last_date
FROM (SELECT DISTINCT user_id FROM bank_users WHERE is_active AND user_id IS NOT NULL) LEFT JOIN daily USING (user_id)
GROUP BY 1"""

TRAILING_FEATURES = f"""
WITH {DAILY_COUNTS_CTE},
counts AS (
    SELECT own.user_id, own.date,
           coalesce(sum(earlier.cnt_daily) FILTER (own.date - earlier.date <= 1), 0)::BIGINT AS count_1d,
           coalesce(sum(earlier.cnt_daily) FILTER (own.date - earlier.date <= 7), 0)::BIGINT AS count_7d,
           coalesce(sum(earlier.cnt_daily) FILTER (own.date - earlier.date <= 30), 0)::BIGINT AS count_30d,
           (own.date - max(earlier.date))::INT AS days_since_previous
    FROM daily own LEFT JOIN daily earlier ON earlier.user_id = own.user_id AND earlier.date < own.date
    GROUP BY 1, 2),
week AS (
    SELECT own.user_id, own.date, coalesce(sum(transaction_amount), 0)::BIGINT AS amount_7d,
           count(*) FILTER (is_blocked) AS blocked_7d, count(DISTINCT transaction_category_id) AS categories_7d
    FROM daily own LEFT JOIN (SELECT DISTINCT * FROM dated) earlier ON {PRIOR_WEEK_CONDITION}
    GROUP BY 1, 2)
SELECT DISTINCT transaction_id, user_id, date, count_1d, count_7d, count_30d, amount_7d, blocked_7d, categories_7d,
       days_since_previous
FROM dated JOIN counts USING (user_id, date) JOIN week USING (user_id, date)"""

TRAILING_COUNT_DISAGREEMENTS = f"""
WITH {DAILY_COUNTS_CTE}
SELECT own.user_id, own.date, count(DISTINCT (earlier.transaction_id, earlier.date)) AS summed_total,
       count(DISTINCT earlier.transaction_id) AS distinct_total
FROM daily own JOIN dated earlier ON {PRIOR_WEEK_CONDITION} AND earlier.transaction_id IS NOT NULL
GROUP BY 1, 2 HAVING summed_total <> distinct_total"""

ACTIVITY_SPELLS = f"""
WITH {DAILY_COUNTS_CTE},
starts AS (
    SELECT user_id, date AS first_date FROM daily own WHERE NOT EXISTS (FROM daily earlier WHERE {PRIOR_WEEK_CONDITION}))
SELECT daily.user_id, first_date, max(date) AS last_date, count(*) AS active_days,
       sum(cnt_daily)::BIGINT AS transaction_count
FROM daily ASOF JOIN starts ON daily.user_id = starts.user_id AND date >= first_date
GROUP BY 1, 2"""
