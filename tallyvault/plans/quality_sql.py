"""Reference DuckDB SQL for the data quality jobs. Tests compare each job's output with its query."""

from tallyvault.plans.report_sql import REPORT_MEASURES, AMOUNT_RANK

HEX_DIGITS = (
    "lower(replace(trim(regexp_replace({0}, '^urn:uuid:', ''), '{{}}'), '-', ''))"
)
AS_UUID = f"CASE WHEN regexp_full_match({HEX_DIGITS}, '[0-9a-f]{{{{32}}}}') THEN {HEX_DIGITS}::UUID::VARCHAR END"
AS_INTEGER = (
    r"try_cast(nullif(regexp_extract({0}, '^[ \t]*([+-]?\d+)[ \t]*$', 1), '') AS INT)"
)
AS_DATE = r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d?-\d\d?') AND {0} >= '0001' THEN try_cast({0} AS DATE) END"

SPLIT_LINES = r"""split_lines AS (
    SELECT *, regexp_replace(line_text, '[ \t\r\n\f\v]+$', '') AS stripped, string_split(stripped, ',') AS fields
    FROM (SELECT 'users' AS source_name, 2 AS needed, 1 AS user_place, 2 AS flag_place, * FROM user_lines
          UNION ALL SELECT 'transactions', 6, 3, 4, * FROM transaction_lines))"""

DATA_LINES = f"""{SPLIT_LINES},
typed_lines AS (
    SELECT *, {AS_UUID.format("fields[1]")} AS transaction_id, {AS_DATE.format("fields[2]")} AS date,
           {AS_UUID.format("fields[user_place]")} AS user_id, lower(fields[flag_place]) IN ('true', '1') AS flag,
           {AS_INTEGER.format("fields[5]")} AS transaction_amount,
           {AS_INTEGER.format("fields[6]")} AS transaction_category_id
    FROM split_lines WHERE line_no <> 0 AND stripped <> ''),
data_lines AS (
    SELECT *, CASE WHEN len(fields) < needed THEN 'field_count'
                   WHEN source_name = 'users' THEN CASE WHEN user_id IS NULL THEN 'user_id' END
                   WHEN transaction_id IS NULL THEN 'transaction_id'
                   WHEN user_id IS NULL THEN 'user_id'
                   WHEN transaction_amount IS NULL THEN 'transaction_amount'
                   WHEN transaction_category_id IS NULL THEN 'transaction_category_id'
                   WHEN date IS NULL THEN 'date' END AS defect,
           CASE WHEN defect = 'field_count' OR flag = (source_name = 'users') THEN defect END AS reason
    FROM typed_lines),
file_transactions AS (
    SELECT file_name, line_no, transaction_id, date, user_id, flag AS is_blocked, transaction_amount,
           transaction_category_id
    FROM data_lines WHERE source_name = 'transactions' AND defect IS NULL),
file_users AS (SELECT file_name, user_id FROM data_lines WHERE source_name = 'users' AND flag AND defect IS NULL)"""

REJECT_REASONS = f"""
WITH {DATA_LINES} SELECT source_name, file_name, line_no, reason, line_text FROM data_lines WHERE reason IS NOT NULL"""

VALIDATION_GATE = f"""
WITH {DATA_LINES}
SELECT source_name, file_name, count(line_no) AS data_lines, count(reason) AS rejected_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       first(reason ORDER BY line_no) FILTER (reason IS NOT NULL) AS first_reason, count(reason) = 0 AS passed
FROM (SELECT DISTINCT source_name, file_name FROM split_lines) LEFT JOIN data_lines USING (source_name, file_name)
GROUP BY 1, 2"""

CSV_LAYOUT_AUDIT = rf"""
WITH {SPLIT_LINES},
shapes AS (
    SELECT *, CASE WHEN line_no <> 0 AND stripped <> '' THEN len(fields) END AS width,
           translate(regexp_replace(stripped, '^\x{{FEFF}}', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               = if(source_name = 'users', 'user_id,is_active',
                    'transaction_id,date,user_id,is_blocked,transaction_amount,transaction_category_id') AS is_header
    FROM split_lines)
SELECT source_name, file_name,
       coalesce(max(if(is_header, 'expected', 'other')) FILTER (line_no = 0), 'absent') AS header_state,
       count(*) FILTER (line_no <> 0 AND stripped = '') AS blank_lines, count(*) FILTER (width < needed) AS short_lines,
       count(*) FILTER (width = needed) AS exact_lines, count(*) FILTER (width > needed) AS long_lines,
       max(width)::INT AS max_fields
FROM shapes GROUP BY 1, 2"""

FLAG_SPELLINGS = f"""
WITH {DATA_LINES}
SELECT source_name, fields[flag_place] AS flag_text, count(*) AS line_count, flag AS read_as,
       left(fields[flag_place], 1) IN ('t', 'T', '1') AS read_by_prefix
FROM data_lines WHERE len(fields) >= needed GROUP BY ALL"""

CELLS = """checked (source_name, field_name, place, turn) AS (
    VALUES ('users', 'user_id', 1, 1), ('transactions', 'transaction_id', 1, 1), ('transactions', 'date', 2, 5),
           ('transactions', 'user_id', 3, 2), ('transactions', 'transaction_amount', 5, 3),
           ('transactions', 'transaction_category_id', 6, 4)),
cells AS (
    SELECT source_name, file_name, line_no, flag, field_name, place, turn, fields[place] AS text,
           [transaction_id, date::VARCHAR, user_id, NULL, transaction_amount::VARCHAR,
            transaction_category_id::VARCHAR][place] AS canonical
    FROM checked LEFT JOIN (FROM data_lines WHERE len(fields) >= needed) USING (source_name))"""

EXPLAIN_INVALID_FIELDS = rf"""
WITH {DATA_LINES}, {CELLS}
SELECT source_name, file_name, line_no, field_name, text AS field_value,
       CASE WHEN text = '' THEN 'empty'
            WHEN place IN (1, 3) AND length({HEX_DIGITS.format("text")}) <> 32 THEN 'length'
            WHEN place = 2 AND regexp_full_match(text, '\d\d\d\d-\d\d?-\d\d?') THEN 'range'
            WHEN place > 4 AND regexp_full_match(text, '[ \t]*[+-]?\d+[ \t]*') THEN 'range'
            ELSE 'syntax' END AS cause,
       flag = (source_name = 'users')
           AND turn = min(turn) OVER (PARTITION BY source_name, file_name, line_no) AS rejects_line
FROM cells WHERE text IS NOT NULL AND canonical IS NULL"""

FIELD_ERROR_COUNTS = f"""
WITH {DATA_LINES}, {CELLS}
SELECT source_name, field_name, count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text <> '' AND canonical IS NULL) AS invalid_count,
       count(*) FILTER (text = canonical) AS canonical_count, count(*) FILTER (text <> canonical) AS respelled_count
FROM cells GROUP BY 1, 2"""

RECONCILE_FILES_WITH_TABLE = f"""
WITH {DATA_LINES},
sides AS (
    SELECT * EXCLUDE (file_name, line_no), true AS in_files FROM file_transactions
    UNION ALL SELECT *, false FROM bank_transactions WHERE date IN (SELECT date FROM file_transactions))
SELECT * EXCLUDE (in_files), count(*) FILTER (in_files) AS file_copies, count(*) FILTER (NOT in_files) AS table_copies
FROM sides GROUP BY ALL HAVING file_copies <> table_copies"""

RECONCILE_REPORTS = f"""
WITH {DATA_LINES},
counted AS (SELECT * FROM file_transactions WHERE NOT is_blocked AND user_id IN (SELECT user_id FROM file_users)),
got (category, got_sum, got_users, got_rank) AS (
    SELECT transaction_category_id, {REPORT_MEASURES}, {AMOUNT_RANK} FROM counted GROUP BY 1),
expected (category, expected_sum, expected_users, expected_rank) AS (
    SELECT transaction_category_id, {REPORT_MEASURES}, {AMOUNT_RANK} FROM bank_transactions JOIN bank_users USING (user_id)
    WHERE NOT is_blocked AND is_active AND date IN (SELECT date FROM counted) GROUP BY 1)
SELECT coalesce(got.category, expected.category) AS transaction_category_id, got_sum, got_users, got_rank,
       expected_sum, expected_users, expected_rank,
       CASE WHEN got_users IS NULL THEN 'missing' WHEN expected_users IS NULL THEN 'unexpected'
            WHEN got_sum IS DISTINCT FROM expected_sum OR got_users <> expected_users THEN 'values'
            WHEN got_rank <> expected_rank THEN 'order' ELSE 'equal' END AS verdict
FROM got FULL JOIN expected ON got.category IS NOT DISTINCT FROM expected.category"""

REPORT_EXCLUSIONS = f"""
WITH judged AS (
    SELECT *, CASE WHEN is_blocked THEN 'blocked' WHEN is_blocked IS NULL THEN 'flag_null'
                   WHEN user_id IS NULL THEN 'user_null'
                   WHEN user_id IN (SELECT user_id FROM bank_users WHERE is_active) THEN 'counted'
                   WHEN user_id IN (SELECT user_id FROM bank_users) THEN 'user_inactive'
                   ELSE 'user_unknown' END AS outcome
    FROM bank_transactions)
SELECT transaction_category_id, outcome, count(*) AS row_count, {REPORT_MEASURES} FROM judged GROUP BY 1, 2"""

UNKNOWN_USERS = """
SELECT user_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(transaction_amount) FILTER (NOT is_blocked), 0)::BIGINT AS unblocked_amount
FROM bank_transactions ANTI JOIN bank_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1"""

REPEATED_USERS = """
WITH repeated AS (
    SELECT user_id, count(*) FILTER (is_active) AS active_rows, count(*) FILTER (NOT is_active) AS inactive_rows,
           count(*) FILTER (is_active IS NULL) AS null_rows, count(DISTINCT is_active) = 2 AS conflicting
    FROM bank_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT *, (SELECT coalesce(sum(transaction_amount), 0) FROM bank_transactions
           WHERE user_id = repeated.user_id AND NOT is_blocked)::BIGINT * greatest(active_rows - 1, 0) AS excess_amount
FROM repeated"""

REPEATED_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS row_count, count(DISTINCT bank_transactions) AS variant_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT date) AS date_count,
       CASE WHEN variant_count = 1 THEN 'copy' WHEN user_count > 1 THEN 'several_users'
            WHEN date_count > 1 THEN 'several_days' ELSE 'changed_values' END AS repeat_kind
FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING row_count > 1"""

LATE_ARRIVALS = """
WITH delays AS (
    SELECT (received_at::DATE - date)::INT AS delay_days, count(*) AS delivery_count,
           count(DISTINCT feed_id) AS message_count
    FROM transaction_feed GROUP BY 1)
SELECT *, (SELECT sum(message_count) FROM delays WHERE delay_days <= own.delay_days)
          / (SELECT sum(message_count) FROM delays WHERE delay_days IS NOT NULL) AS cumulative_share
FROM delays own"""
