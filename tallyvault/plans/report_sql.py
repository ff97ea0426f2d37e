"""Reference DuckDB SQL for the report jobs. Tests compare each job's output with its query."""

REPORTABLE_CTE = """counted AS (
    SELECT * FROM bank_transactions
    WHERE NOT is_blocked AND user_id IN (SELECT user_id FROM bank_users WHERE is_active))"""

LATEST_MESSAGES_CTE = """latest AS (
    SELECT * EXCLUDE (feed_id, received_at) FROM transaction_feed
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feed_id DESC) = 1)"""

REPORT_MEASURES = "sum(transaction_amount)::BIGINT AS sum_amount, count(DISTINCT user_id) AS num_users"
AMOUNT_RANK = (
    "rank() OVER (ORDER BY sum(transaction_amount) DESC NULLS FIRST) AS amount_rank"
)

CATEGORY_REPORT_TEMPLATE = f"""
SELECT transaction_category_id, {REPORT_MEASURES}, {AMOUNT_RANK} FROM {{transactions}}
WHERE NOT is_blocked AND user_id IN (SELECT user_id FROM {{users}} WHERE is_active) GROUP BY 1"""

CATEGORY_REPORT = CATEGORY_REPORT_TEMPLATE.format(
    transactions="bank_transactions", users="bank_users"
)

PUBLISH_RESULT_FILE = f"""
WITH lines AS (
    SELECT 0::BIGINT AS line_no, 'transaction_category_id,sum_amount,num_users' AS line_text
    UNION ALL
    SELECT row_number() OVER (ORDER BY amount_rank, transaction_category_id NULLS LAST),
           concat(transaction_category_id, ',', sum_amount, ',', num_users)
    FROM ({CATEGORY_REPORT}))
SELECT *, (SELECT coalesce(sum(length(line_text) + 1), 0) FROM lines WHERE line_no < own.line_no)::BIGINT AS byte_offset
FROM lines own"""

CATEGORY_REPORT_INNER_JOIN = f"""
SELECT transaction_category_id, {REPORT_MEASURES}, {AMOUNT_RANK}
FROM bank_transactions JOIN bank_users USING (user_id)
WHERE NOT is_blocked AND is_active
GROUP BY 1"""

REPORTABLE_TRANSACTIONS = f"""
WITH {REPORTABLE_CTE} SELECT transaction_id, user_id, transaction_amount, transaction_category_id FROM counted"""

MERGE_PARTIAL_REPORTS = f"""
WITH {REPORTABLE_CTE}
SELECT transaction_category_id, {REPORT_MEASURES}, count(DISTINCT coalesce(strftime(date, '%Y-%m'), 'undated')) AS batch_count
FROM counted GROUP BY 1"""

CATEGORY_REPORT_BY_MONTH = f"""
WITH {REPORTABLE_CTE},
grains AS (SELECT *, unnest(['month_category', 'month', 'category', 'all']) AS grain FROM counted)
SELECT grain,
       CASE WHEN grain LIKE 'month%' THEN date_trunc('month', date)::DATE END AS month_start,
       CASE WHEN grain LIKE '%category' THEN transaction_category_id END AS transaction_category_id,
       {REPORT_MEASURES}, count(*) AS row_count
FROM grains GROUP BY 1, 2, 3"""

TOP_USERS_BY_CATEGORY = f"""
WITH {REPORTABLE_CTE},
sums AS (
    SELECT transaction_category_id, user_id, sum(transaction_amount)::BIGINT AS sum_amount, count(*) AS row_count
    FROM counted WHERE transaction_amount IS NOT NULL GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY transaction_category_id ORDER BY sum_amount DESC) AS user_rank,
       (sum(sum_amount) OVER (PARTITION BY transaction_category_id))::BIGINT AS category_amount
FROM sums QUALIFY user_rank <= 10"""

CATEGORY_REPORT_TRAILING_WEEK = f"""
WITH {REPORTABLE_CTE},
shifted AS (SELECT *, date + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date FROM counted WHERE date IS NOT NULL)
SELECT report_date, transaction_category_id, {REPORT_MEASURES} FROM shifted GROUP BY 1, 2"""

CATEGORY_REPORT_BY_VELOCITY = f"""
WITH {REPORTABLE_CTE},
daily AS (SELECT user_id, date, count(DISTINCT transaction_id) AS ids FROM bank_transactions GROUP BY 1, 2),
paced AS (
    SELECT *, CASE WHEN date IS NOT NULL THEN (
        SELECT coalesce(sum(ids), 0)::BIGINT FROM daily
        WHERE daily.user_id = counted.user_id AND counted.date - daily.date BETWEEN 1 AND 7) END AS total
    FROM counted)
SELECT transaction_category_id, total, count(*) AS row_count, {REPORT_MEASURES} FROM paced GROUP BY 1, 2"""

CATEGORY_REPORT_POINT_IN_TIME = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT transaction_category_id, {REPORT_MEASURES}
FROM latest
WHERE NOT is_blocked AND date IS NOT NULL AND coalesce(
    (SELECT is_active FROM user_feed
     WHERE user_feed.user_id = latest.user_id AND is_active IS NOT NULL AND changed_on <= latest.date
     ORDER BY changed_on DESC, received_at DESC, feed_id DESC LIMIT 1),
    user_id IN (SELECT user_id FROM bank_users WHERE is_active))
GROUP BY 1"""
