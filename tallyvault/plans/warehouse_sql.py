"""Reference DuckDB SQL for the warehouse row counts and control totals. Tests compare the job's output with it."""

from tallyvault.plans.features_sql import TRAILING_COUNT_TEMPLATE
from tallyvault.plans.history_sql import COMPACT_HISTORY
from tallyvault.plans.quality_sql import DATA_LINES

WAREHOUSE_TOTALS = f"""
WITH {DATA_LINES},
report AS (
    SELECT sum(transaction_amount) AS amount FROM file_transactions JOIN file_users USING (user_id)
    WHERE NOT is_blocked GROUP BY transaction_category_id),
totals (table_name, row_count, total) AS (
    SELECT 'users', count(*), count_if(flag) FROM data_lines WHERE source_name = 'users' AND defect IS NULL
    UNION ALL SELECT 'transactions', count(*), sum(transaction_amount) FROM file_transactions
    UNION ALL SELECT 'dim_dep_agreement', count(*), count_if(actual_to_dt = '9999-12-31') FROM dim_dep_agreement
    UNION ALL SELECT 'result', count(*), sum(amount) FROM report
    UNION ALL SELECT 'trailing_count', count(*), sum(total)
              FROM ({TRAILING_COUNT_TEMPLATE.format(table="file_transactions")})
    UNION ALL SELECT 'dim_dep_agreement_compacted', count(*), count_if(actual_to_dt = '9999-12-31')
              FROM ({COMPACT_HISTORY}))
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals"""
