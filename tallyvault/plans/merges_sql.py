"""Reference DuckDB SQL that fully recomputes each merge result. The tests compare each job's output with its query."""

from tallyvault.plans.features_sql import TRAILING_COUNT, TRAILING_COUNT_TEMPLATE
from tallyvault.plans.history_sql import SMOOTHED_VERSIONS_CTE
from tallyvault.plans.report_sql import LATEST_MESSAGES_CTE

MERGED_CTE = f"""{LATEST_MESSAGES_CTE},
merged AS (
    SELECT *, 'kept' AS merge_action FROM bank_transactions ANTI JOIN latest USING (transaction_id)
    UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN bank_transactions USING (transaction_id)
    UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN bank_transactions USING (transaction_id))"""

APPEND_NEW_TRANSACTIONS = """
SELECT DISTINCT *, false AS is_new FROM bank_transactions
UNION ALL
SELECT *, true FROM (SELECT * EXCLUDE (feed_id, received_at) FROM transaction_feed EXCEPT FROM bank_transactions)"""

UPSERT_TRANSACTIONS = f"WITH {MERGED_CTE} SELECT * FROM merged"

LATEST_STATUS_CTE = """deciding AS (
    SELECT * FROM user_feed WHERE user_id IS NOT NULL AND is_active IS NOT NULL AND changed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_on DESC, received_at DESC, feed_id DESC) = 1)"""

UPSERT_USERS = f"""
WITH {LATEST_STATUS_CTE},
listed AS (SELECT user_id, bool_or(is_active) AS is_active FROM bank_users WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, coalesce(deciding.is_active, listed.is_active) AS is_active,
       CASE WHEN feed_id IS NULL THEN 'kept'
            WHEN listed.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM listed FULL JOIN deciding USING (user_id)"""

REFRESH_CATEGORY_REPORT = f"""
WITH {MERGED_CTE},
sides AS (
    SELECT *, 'before' AS side FROM bank_transactions
    UNION ALL SELECT * REPLACE ('after' AS merge_action) FROM merged)
SELECT transaction_category_id,
       (sum(transaction_amount) FILTER (side = 'before'))::BIGINT AS old_sum_amount,
       count(DISTINCT user_id) FILTER (side = 'before') AS old_num_users,
       (sum(transaction_amount) FILTER (side = 'after'))::BIGINT AS sum_amount,
       count(DISTINCT user_id) FILTER (side = 'after') AS num_users
FROM sides WHERE NOT is_blocked AND user_id IN (SELECT user_id FROM bank_users WHERE is_active) GROUP BY 1"""

REFRESH_TRAILING_COUNT = f"""
WITH {MERGED_CTE},
sides AS (
    SELECT *, 'before' AS side FROM ({TRAILING_COUNT})
    UNION ALL SELECT *, 'after' FROM ({TRAILING_COUNT_TEMPLATE.format(table="merged")}))
SELECT transaction_id, user_id, date, max(total) FILTER (side = 'before') AS old_total,
       max(total) FILTER (side = 'after') AS new_total
FROM sides GROUP BY 1, 2, 3 HAVING old_total IS DISTINCT FROM new_total"""

BACKFILL_TRAILING_COUNT = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count, sum(total)::BIGINT AS sum_total,
       max(total) AS max_total
FROM ({TRAILING_COUNT}) GROUP BY 1"""

# Omits the surrogate key `sk`, whose values only need to be unique.
MERGED_AGREEMENT_VERSIONS = f"""
WITH winners AS (
    SELECT * FROM (FROM dim_dep_agreement UNION ALL BY NAME FROM agreement_feed)
    WHERE agrmnt_id IS NOT NULL AND actual_from_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agrmnt_id, actual_from_dt ORDER BY received_at DESC NULLS LAST, feed_id DESC, sk DESC) = 1),
{SMOOTHED_VERSIONS_CTE}
SELECT * FROM smoothed"""
