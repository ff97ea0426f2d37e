"""Reference DuckDB SQL for the nightly job summaries. The tests compare each job's output with its query."""

from tallyvault.plans.features_sql import TRAILING_COUNT, TRAILING_COUNT_TEMPLATE
from tallyvault.plans.history_sql import COMPACT_HISTORY
from tallyvault.plans.merges_sql import (
    MERGED_AGREEMENT_VERSIONS,
    UPSERT_TRANSACTIONS,
    UPSERT_USERS,
)
from tallyvault.plans.report_sql import CATEGORY_REPORT, CATEGORY_REPORT_TEMPLATE

CORE_JOB_TOTALS = f"""
SELECT 'category_report' AS job_name, count(*) AS row_count, coalesce(sum(sum_amount), 0)::BIGINT AS control_total
FROM ({CATEGORY_REPORT})
UNION ALL SELECT 'trailing_count', count(*), coalesce(sum(total), 0)::BIGINT FROM ({TRAILING_COUNT})
UNION ALL SELECT 'compact_history', count(*), count(*) FILTER (actual_to_dt = DATE '9999-12-31')
FROM ({COMPACT_HISTORY})"""

TABLE_CHANGES_TEMPLATE = """
SELECT '{0}' AS table_name, (SELECT count(*) FROM old_{0}) AS rows_before, (SELECT count(*) FROM new_{0}) AS rows_after,
       (SELECT count(*) FROM (FROM new_{0} EXCEPT ALL FROM old_{0})) AS rows_added,
       (SELECT count(*) FROM (FROM old_{0} EXCEPT ALL FROM new_{0})) AS rows_removed"""

WAREHOUSE_CHANGES = f"""
WITH old_transactions AS (FROM bank_transactions),
new_transactions AS (SELECT * EXCLUDE merge_action FROM ({UPSERT_TRANSACTIONS})),
old_users AS (FROM bank_users),
new_users AS (SELECT * EXCLUDE merge_action FROM ({UPSERT_USERS})),
old_agreements AS (SELECT * EXCLUDE sk FROM dim_dep_agreement),
new_agreements AS ({MERGED_AGREEMENT_VERSIONS}),
old_category_report AS ({CATEGORY_REPORT}),
new_category_report AS ({CATEGORY_REPORT_TEMPLATE.format(transactions="new_transactions", users="new_users")}),
old_trailing_count AS ({TRAILING_COUNT}),
new_trailing_count AS ({TRAILING_COUNT_TEMPLATE.format(table="new_transactions")})
""" + " UNION ALL ".join(
    map(
        TABLE_CHANGES_TEMPLATE.format,
        ["transactions", "users", "agreements", "category_report", "trailing_count"],
    )
)
