"""Reference DuckDB SQL for the CSV export. The tests compare the job's output with this query."""

EXPORT_TRANSACTIONS_CSV = r"""
SELECT concat(transaction_id, ',', date, ',', user_id, ',', is_blocked, ',', transaction_amount, ',',
              transaction_category_id) AS line_text
FROM bank_transactions WHERE NOT regexp_matches(concat(transaction_id, user_id), '[,\r\n]')"""
