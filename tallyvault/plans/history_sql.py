"""Reference DuckDB SQL for the history jobs. The tests compare each job's output with its query."""

# Gaps and islands: within a run of identical versions, the row number per agreement and the row number
# per agreement and state differ by a constant.
VERSIONS_CTE = """placed AS (
    SELECT *, (client_id, product_id, interest_rate)::VARCHAR AS state,
           row_number() OVER (
               PARTITION BY agrmnt_id ORDER BY actual_from_dt, actual_to_dt, client_id, product_id, interest_rate, sk
           ) AS place
    FROM dim_dep_agreement),
versions AS (
    SELECT *, place - row_number() OVER (PARTITION BY agrmnt_id, state ORDER BY place) AS island FROM placed),
runs AS (
    SELECT agrmnt_id, state, island, client_id, product_id, interest_rate, min(place) AS place,
           count(*) AS version_count, list(sk ORDER BY place) AS keys,
           first(actual_from_dt ORDER BY place) AS actual_from_dt, last(actual_to_dt ORDER BY place) AS actual_to_dt
    FROM versions GROUP BY 1, 2, 3, 4, 5, 6)"""

NEW_SURROGATE_KEY = (
    "row_number() OVER (ORDER BY agrmnt_id, actual_from_dt, actual_to_dt, place)"
)
VALIDITY_AND_ATTRIBUTE_COLUMNS = (
    "agrmnt_id, actual_from_dt, actual_to_dt, client_id, product_id, interest_rate"
)
NEXT_VERSION_CONDITION = "own.agrmnt_id IS NOT DISTINCT FROM earlier.agrmnt_id AND own.place = earlier.place + 1"

COMPACT_HISTORY = f"WITH {VERSIONS_CTE} SELECT {NEW_SURROGATE_KEY} AS sk, {VALIDITY_AND_ATTRIBUTE_COLUMNS} FROM runs"

COMPACTION_DIFFERENCES = f"""
WITH {VERSIONS_CTE},
covers AS (
    FROM (SELECT false AS is_new, state, {VALIDITY_AND_ATTRIBUTE_COLUMNS} FROM placed
          UNION ALL SELECT true, state, {VALIDITY_AND_ATTRIBUTE_COLUMNS} FROM runs)
    WHERE agrmnt_id IS NOT NULL AND actual_from_dt <= actual_to_dt),
borders AS (
    SELECT DISTINCT agrmnt_id, state, client_id, product_id, interest_rate,
           unnest([actual_from_dt, actual_to_dt + 1]) AS day
    FROM covers),
pieces AS (
    SELECT *, lead(day) OVER by_day AS next_day, row_number() OVER by_day AS place,
           (SELECT CASE WHEN bool_and(is_new) THEN 'gained' WHEN NOT bool_or(is_new) THEN 'lost' END FROM covers
            WHERE covers.agrmnt_id = borders.agrmnt_id AND covers.state = borders.state
              AND day BETWEEN actual_from_dt AND actual_to_dt) AS difference
    FROM borders WINDOW by_day AS (PARTITION BY agrmnt_id, state ORDER BY day))
SELECT agrmnt_id, client_id, product_id, interest_rate, difference, min(day) AS first_date,
       max(next_day) - 1 AS last_date, (max(next_day) - min(day))::INT AS day_count
FROM (SELECT *, place - row_number() OVER (PARTITION BY agrmnt_id, state, difference ORDER BY day) AS island
      FROM pieces WHERE difference IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5, island"""

SURROGATE_KEY_MAP = f"""
WITH {VERSIONS_CTE} SELECT unnest(keys) AS old_sk, agrmnt_id, new_sk FROM (SELECT *, {NEW_SURROGATE_KEY} AS new_sk FROM runs)"""

COLLAPSED_RUNS = f"""
WITH {VERSIONS_CTE}
SELECT keys[1] AS first_sk, keys[-1] AS last_sk, {VALIDITY_AND_ATTRIBUTE_COLUMNS}, version_count
FROM runs WHERE version_count > 1"""

REDUNDANT_VERSIONS = f"""
WITH {VERSIONS_CTE}
SELECT own.* EXCLUDE (state, place), earlier.sk AS previous_sk
FROM placed own JOIN placed earlier ON {NEXT_VERSION_CONDITION} AND own.state = earlier.state"""

RUN_POSITION = f"""
WITH {VERSIONS_CTE}
SELECT sk, agrmnt_id, sk = first_sk AS is_run_start, sk = last_sk AS is_run_end,
       CASE WHEN first_sk = last_sk THEN 'single' WHEN sk = first_sk THEN 'first'
            WHEN sk = last_sk THEN 'last' ELSE 'interior' END AS run_position
FROM (SELECT unnest(keys) AS sk, agrmnt_id, keys[1] AS first_sk, keys[-1] AS last_sk FROM runs)"""

ATTRIBUTE_CHANGES = f"""
WITH {VERSIONS_CTE}
SELECT own.* EXCLUDE (actual_to_dt, state, place),
       earlier.client_id AS old_client_id, earlier.product_id AS old_product_id,
       earlier.interest_rate AS old_interest_rate,
       own.client_id IS DISTINCT FROM earlier.client_id AS client_changed,
       own.product_id IS DISTINCT FROM earlier.product_id AS product_changed,
       own.interest_rate IS DISTINCT FROM earlier.interest_rate AS rate_changed
FROM placed own JOIN placed earlier ON {NEXT_VERSION_CONDITION} AND own.state <> earlier.state"""

CLIENT_HOLDING_PERIODS = f"""
WITH {VERSIONS_CTE},
held AS (SELECT *, place - row_number() OVER (PARTITION BY agrmnt_id, client_id ORDER BY place) AS island FROM placed)
SELECT first(sk ORDER BY place) AS first_sk, agrmnt_id, client_id,
       first(actual_from_dt ORDER BY place) AS actual_from_dt, last(actual_to_dt ORDER BY place) AS actual_to_dt,
       count(*) AS version_count
FROM held GROUP BY agrmnt_id, client_id, island"""

IS_DISCONTINUOUS = """place > 1
    AND actual_from_dt - lag(actual_to_dt) OVER (PARTITION BY agrmnt_id ORDER BY place) IS DISTINCT FROM 1"""

VERIFY_COMPACTION = f"""
WITH {VERSIONS_CTE},
sides AS (
    SELECT agrmnt_id, false AS is_run, {IS_DISCONTINUOUS} AS is_break, true AS is_valid FROM placed
    UNION ALL
    SELECT agrmnt_id, true, {IS_DISCONTINUOUS}, coalesce(actual_from_dt <= actual_to_dt, false) FROM runs)
SELECT agrmnt_id, count(*) FILTER (NOT is_run) AS versions_before, count(*) FILTER (is_run) AS versions_after,
       count(*) FILTER (is_break AND NOT is_run) AS breaks_before,
       count(*) FILTER (is_break AND is_run) AS breaks_after,
       breaks_after = 0 AND bool_and(is_valid) AS is_smooth
FROM sides GROUP BY 1"""

AUDIT_HISTORY = """
WITH complete AS (
    SELECT *, lead(sk) OVER in_order AS next_sk, lead(actual_from_dt) OVER in_order - actual_to_dt AS distance
    FROM dim_dep_agreement
    WHERE agrmnt_id IS NOT NULL AND actual_from_dt IS NOT NULL AND actual_to_dt IS NOT NULL
    WINDOW in_order AS (PARTITION BY agrmnt_id ORDER BY actual_from_dt, actual_to_dt, sk))
SELECT sk, 'gap' AS violation, agrmnt_id, next_sk, (distance - 1)::INT AS day_count FROM complete WHERE distance > 1
UNION ALL SELECT sk, 'overlap', agrmnt_id, next_sk, (1 - distance)::INT FROM complete WHERE distance < 1
UNION ALL SELECT sk, 'inverted', agrmnt_id, NULL, (actual_from_dt - actual_to_dt)::INT
          FROM complete WHERE actual_from_dt > actual_to_dt
UNION ALL SELECT sk, 'incomplete', agrmnt_id, NULL, NULL FROM dim_dep_agreement ANTI JOIN complete USING (sk)"""

# Requires a `winners` CTE with one row per agreement and start date, with the source end date (if any) in `actual_to_dt`.
SMOOTHED_VERSIONS_CTE = """openers AS (
    SELECT *, first(CASE WHEN actual_to_dt >= actual_from_dt THEN actual_to_dt ELSE DATE '9999-12-31' END)
                  OVER (PARTITION BY agrmnt_id ORDER BY actual_from_dt DESC) AS final_end
    FROM winners
    QUALIFY (client_id, product_id, interest_rate)::VARCHAR IS DISTINCT FROM
        lag((client_id, product_id, interest_rate)::VARCHAR) OVER (PARTITION BY agrmnt_id ORDER BY actual_from_dt)),
smoothed AS (
    SELECT agrmnt_id, actual_from_dt,
           coalesce(lead(actual_from_dt) OVER (PARTITION BY agrmnt_id ORDER BY actual_from_dt) - 1, final_end)
               AS actual_to_dt,
           client_id, product_id, interest_rate
    FROM openers)"""

SMOOTH_HISTORY = f"""
WITH winners AS (
    SELECT * FROM dim_dep_agreement WHERE agrmnt_id IS NOT NULL AND actual_from_dt IS NOT NULL
    QUALIFY sk = max(sk) OVER (PARTITION BY agrmnt_id, actual_from_dt)),
{SMOOTHED_VERSIONS_CTE}
SELECT row_number() OVER (ORDER BY agrmnt_id, actual_from_dt) AS sk, * FROM smoothed"""

AGREEMENTS_AS_OF = """
SELECT *, count(*) OVER (PARTITION BY agrmnt_id) AS covering_versions
FROM dim_dep_agreement
WHERE agrmnt_id IS NOT NULL AND DATE '2023-12-31' BETWEEN actual_from_dt AND actual_to_dt
QUALIFY row_number() OVER (PARTITION BY agrmnt_id ORDER BY actual_from_dt DESC, sk DESC) = 1"""

PRODUCT_MONTH_END_REPORT = """
WITH months AS (
    SELECT last_day(unnest(generate_series(DATE '2015-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))) AS month_end),
in_force AS (
    SELECT * FROM months JOIN dim_dep_agreement ON month_end BETWEEN actual_from_dt AND actual_to_dt
    WHERE agrmnt_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_end, agrmnt_id ORDER BY actual_from_dt DESC, sk DESC) = 1)
SELECT month_end, product_id, count(*) AS num_agreements, count(DISTINCT client_id) AS num_clients,
       sum(interest_rate)::DOUBLE / count(interest_rate) AS mean_rate
FROM in_force GROUP BY 1, 2"""

USER_STATUS_HISTORY = """
WITH winners AS (
    SELECT * FROM user_feed WHERE user_id IS NOT NULL AND is_active IS NOT NULL AND changed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_on ORDER BY received_at DESC, feed_id DESC) = 1),
openers AS (
    SELECT * FROM winners
    QUALIFY is_active IS DISTINCT FROM lag(is_active) OVER (PARTITION BY user_id ORDER BY changed_on))
SELECT user_id, changed_on AS actual_from_dt,
       coalesce(lead(changed_on) OVER (PARTITION BY user_id ORDER BY changed_on) - 1, DATE '9999-12-31')
           AS actual_to_dt,
       is_active
FROM openers"""
