"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each constant is a complete query over views named after the landed logs (``atm_event_log``,
``typed_event_log``, ``ledger_log``, ``account_state_log``, ``atm_state_log``). The tests run
them in DuckDB and compare the result with the Spark query as a multiset. The SQL is a second,
independent statement of the rules, written for clarity, not speed.
"""

from __future__ import annotations

# Decoded ATM events, one row per (partition, offset); JSON types are checked exactly.
_EVENTS = """
rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM atm_event_log
),
js AS (
  SELECT partition, "offset", record_time, key, TRY_CAST(value AS JSON) AS v
  FROM rec WHERE value IS NOT NULL
),
ev AS (
  SELECT partition, "offset", record_time, key,
    CASE WHEN json_type(v, '$.account') = 'VARCHAR' THEN v->>'$.account' END AS account,
    CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.timestamp' AS BIGINT) END AS ts,
    coalesce(json_type(v, '$.withdrawn') = 'OBJECT', false) AS w_set,
    CASE WHEN json_type(v, '$.withdrawn.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v->>'$.withdrawn.amount' AS BIGINT) END AS w_amount,
    CASE WHEN json_type(v, '$.withdrawn.atm') = 'VARCHAR' THEN v->>'$.withdrawn.atm' END AS w_atm,
    coalesce(json_type(v, '$.deposit') = 'OBJECT', false) AS d_set,
    CASE WHEN json_type(v, '$.deposit.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v->>'$.deposit.amount' AS BIGINT) END AS d_amount,
    CASE WHEN json_type(v, '$.deposit.atm') = 'VARCHAR' THEN v->>'$.deposit.atm' END AS d_atm
  FROM js WHERE json_type(v) = 'OBJECT'
)"""

# Ledger legs: withdrawals (leg 0, negative) and deposits (leg 1, positive).
_LEGS = _EVENTS + """,
legs AS (
  SELECT partition, "offset", 0 AS leg, record_time, key, account, ts AS "timestamp",
         -abs(w_amount) AS amount, 'ATM-' || coalesce(upper(w_atm), '') AS atm,
         'withdrawn' AS "transaction"
  FROM ev WHERE w_set AND w_amount < 0
  UNION ALL
  SELECT partition, "offset", 1 AS leg, record_time, key, account, ts,
         abs(d_amount), 'ATM-' || coalesce(upper(d_atm), ''), 'deposit'
  FROM ev WHERE d_set AND d_amount > 0
)"""

# Current ATM master table.
_MASTER = """
mrec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM atm_state_log
),
mjs AS (
  SELECT *, TRY_CAST(value AS JSON) AS v FROM mrec
),
mdec AS (
  SELECT key, record_time, partition, "offset", value IS NULL AS is_null,
    CASE WHEN json_type(v, '$.zip') = 'VARCHAR' THEN v->>'$.zip' END AS zip,
    CASE WHEN json_type(v, '$.city') = 'VARCHAR' THEN v->>'$.city' END AS city,
    CASE WHEN json_type(v, '$.coordinate') = 'OBJECT'
          AND json_type(v, '$.coordinate.latitude') IN ('BIGINT', 'DOUBLE', 'UBIGINT')
         THEN TRY_CAST(CAST(v->>'$.coordinate.latitude' AS DOUBLE) AS DECIMAL(9,6)) END AS latitude,
    CASE WHEN json_type(v, '$.coordinate') = 'OBJECT'
          AND json_type(v, '$.coordinate.longitude') IN ('BIGINT', 'DOUBLE', 'UBIGINT')
         THEN TRY_CAST(CAST(v->>'$.coordinate.longitude' AS DOUBLE) AS DECIMAL(9,6)) END AS longitude
  FROM mjs WHERE value IS NULL OR json_type(v) = 'OBJECT'
),
mlatest AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                 "offset" DESC) AS rn
  FROM mdec
),
master AS (
  SELECT key AS id, zip, city, latitude, longitude FROM mlatest WHERE rn = 1 AND NOT is_null
)"""

ACCOUNT_BALANCES = "WITH" + _LEGS + """
SELECT account, CAST(sum(amount) AS BIGINT) AS saldo FROM legs
WHERE account IS NOT NULL GROUP BY account
"""

ACCOUNT_BALANCE_ASOF = "WITH" + _LEGS + """
SELECT account, CAST(sum(amount) AS BIGINT) AS saldo FROM legs
WHERE account IS NOT NULL AND record_time <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY account
"""

LOOKUP_BALANCE = "WITH" + _LEGS + """
SELECT account, CAST(sum(amount) AS BIGINT) AS saldo FROM legs
WHERE account = '4406120037' GROUP BY account
"""

ATM_LEDGER = "WITH" + _LEGS + """
SELECT partition, "offset", leg, record_time, key, account, "timestamp", amount, atm, "transaction"
FROM legs
"""

SPLIT_ATM_EVENTS = "WITH" + _LEGS + """
SELECT "transaction" AS branch, partition, "offset", key, account, "timestamp", abs(amount) AS amount, atm
FROM legs
"""

PROJECT_MOVEMENTS = "WITH" + _LEGS + """
SELECT partition, "offset", leg, account AS id, atm, amount FROM legs
"""

DECODE_ATM_EVENTS = "WITH" + _EVENTS + """
SELECT partition, "offset", record_time, key, account, ts AS "timestamp",
  CASE WHEN w_set THEN {'amount': w_amount, 'atm': w_atm} END AS withdrawn,
  CASE WHEN d_set THEN {'amount': d_amount, 'atm': d_atm} END AS deposit
FROM ev
"""

REKEY_BY_ATM = "WITH" + _EVENTS + """
SELECT partition, "offset",
  CASE WHEN w_set THEN w_atm WHEN d_set THEN d_atm END AS atm_key,
  key AS old_key, account, ts AS "timestamp",
  CASE WHEN w_set THEN {'amount': w_amount, 'atm': w_atm} END AS withdrawn,
  CASE WHEN d_set THEN {'amount': d_amount, 'atm': d_atm} END AS deposit
FROM ev
"""

BALANCE_CHANGELOG = "WITH" + _LEGS + """
SELECT partition, "offset", leg, account,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY record_time, partition, "offset", leg
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS saldo
FROM legs WHERE account IS NOT NULL
"""

DAILY_ACCOUNT_STATEMENT = "WITH" + _LEGS + """,
daily AS (
  SELECT account, CAST(timezone('UTC', record_time) AS DATE) AS day,
    CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS BIGINT) AS credits,
    CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS BIGINT) AS debits,
    count(*) AS legs
  FROM legs WHERE account IS NOT NULL GROUP BY ALL
)
SELECT account, day,
  CAST(coalesce(sum(credits - debits) OVER (PARTITION BY account ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening,
  credits, debits,
  CAST(coalesce(sum(credits - debits) OVER (PARTITION BY account ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS closing,
  legs
FROM daily
"""

TOP_ACCOUNTS_BY_TURNOVER = "WITH" + _LEGS + """,
t AS (
  SELECT account, CAST(sum(abs(amount)) AS BIGINT) AS turnover, count(*) AS legs
  FROM legs WHERE account IS NOT NULL GROUP BY account
)
SELECT CAST(rank AS INTEGER) AS rank, account, turnover, legs FROM (
  SELECT row_number() OVER (ORDER BY turnover DESC, account ASC) AS rank, *
  FROM t) WHERE rank <= 10
"""

WINDOWED_ACTIVITY = "WITH" + _LEGS + """
SELECT account, time_bucket(INTERVAL 5 MINUTE, record_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, record_time) + INTERVAL 5 MINUTE AS window_end,
  count(*) AS movements, CAST(sum(abs(amount)) AS BIGINT) AS total
FROM legs WHERE account IS NOT NULL GROUP BY ALL
"""

WINDOWED_ACTIVITY_NET = "WITH" + _LEGS + """
SELECT account, time_bucket(INTERVAL 5 MINUTE, record_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, record_time) + INTERVAL 5 MINUTE AS window_end,
  count(*) AS movements, CAST(sum(amount) AS BIGINT) AS total
FROM legs WHERE account IS NOT NULL GROUP BY ALL
"""

VELOCITY_ALERTS = "SELECT * FROM (" + WINDOWED_ACTIVITY + ") WHERE movements >= 2 AND total >= 100"

VELOCITY_ALERTS_NET = ("SELECT * FROM (" + WINDOWED_ACTIVITY_NET
                       + ") WHERE movements >= 2 AND total >= 100")

ATM_MASTER_CURRENT = "WITH" + _MASTER + """
SELECT id, zip, city, latitude, longitude FROM master
"""

ENRICH_TRANSACTIONS = "WITH" + _LEGS + "," + _MASTER + """
SELECT l.partition, l."offset", l.leg, l.account, l.amount,
  CASE WHEN l.amount < 0 THEN 'withdrawn' WHEN l.amount > 0 THEN 'deposit' ELSE 'unknown' END
    AS "transaction",
  l.atm, coalesce(m.zip, '') || ' ' || coalesce(m.city, '') AS city
FROM legs l LEFT JOIN master m ON l.atm = m.id
"""

ATM_DISTANCE_FROM_POINT = "WITH" + _LEGS + "," + _MASTER + """,
d AS (
  SELECT id, 2 * 6371 * asin(sqrt(least(1.0,
      pow(sin(radians(45.997129 - CAST(latitude AS DOUBLE)) / 2), 2)
      + cos(radians(CAST(latitude AS DOUBLE))) * cos(radians(45.997129))
        * pow(sin(radians(8.899271 - CAST(longitude AS DOUBLE)) / 2), 2)))) AS km
  FROM master
)
SELECT l.partition, l."offset", l.leg, l.account AS id, CAST(trunc(d.km) AS INTEGER) AS distance_km
FROM legs l JOIN d ON l.atm = d.id
"""

UNKNOWN_ATM_TRANSACTIONS = "WITH" + _LEGS + "," + _MASTER + """
SELECT atm, count(*) AS legs, count(DISTINCT account) AS accounts, CAST(sum(amount) AS BIGINT) AS total
FROM legs WHERE atm NOT IN (SELECT id FROM master) GROUP BY atm
"""

ATM_DAILY_CASH_FLOW = "WITH" + _LEGS + "," + _MASTER + """,
daily AS (
  SELECT atm, CAST(timezone('UTC', record_time) AS DATE) AS day,
    count(*) FILTER (WHERE "transaction" = 'withdrawn') AS withdrawals,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE "transaction" = 'withdrawn'), 0) AS BIGINT) AS withdrawn,
    count(*) FILTER (WHERE "transaction" = 'deposit') AS deposits,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE "transaction" = 'deposit'), 0) AS BIGINT) AS deposited
  FROM legs GROUP BY ALL
)
SELECT d.atm, d.day, m.city, withdrawals, withdrawn, deposits, deposited, deposited - withdrawn AS net
FROM daily d LEFT JOIN master m ON d.atm = m.id
"""

LATE_EVENT_REPORT = "WITH" + _EVENTS + """
SELECT partition, "offset", account, ts AS "timestamp", record_time,
  CAST(epoch_us(record_time) // 1000 - ts AS BIGINT) AS lag_ms
FROM ev WHERE ts IS NOT NULL AND epoch_us(record_time) // 1000 - ts > 60000
"""

OFFSET_GAP_REPORT = """
SELECT partition, count(DISTINCT "offset") AS records,
  count(*) - count(DISTINCT "offset") AS copies,
  min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  min(record_time) AS first_time, max(record_time) AS last_time
FROM atm_event_log GROUP BY partition
"""

DEDUPE_REPLAYED_RECORDS = """
SELECT DISTINCT partition, "offset", record_time, key, value FROM atm_event_log
"""

REPLAY_LOG_RANGE = """
SELECT DISTINCT partition, "offset", record_time, key, value FROM atm_event_log
WHERE "offset" >= 0 AND "offset" < 1000
"""

REPLAY_NEW_RECORDS = """
SELECT DISTINCT partition, "offset", record_time, key, value FROM atm_event_log
WHERE record_time >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""

COMPACT_ATM_CHANGELOG = """
SELECT partition, "offset", record_time, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                 "offset" DESC) AS rn FROM atm_state_log) WHERE rn = 1
"""

COMPACT_ACCOUNT_STATE_LOG = """
SELECT partition, "offset", record_time, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                 "offset" DESC) AS rn FROM account_state_log) WHERE rn = 1
"""

# Ledger log rows decoded, one per record.
_LEDGER_ROWS = """
lrec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM ledger_log
),
ljs AS (SELECT *, TRY_CAST(value AS JSON) AS v FROM lrec),
lrows AS (
  SELECT partition, "offset", record_time, key,
    value IS NOT NULL AND coalesce(json_type(v) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(v, '$.account') = 'VARCHAR' THEN v->>'$.account' END AS account,
    CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.timestamp' AS BIGINT) END AS ts,
    CASE WHEN json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.amount' AS BIGINT) END AS amount,
    CASE WHEN json_type(v, '$.atm') = 'VARCHAR' THEN v->>'$.atm' END AS atm,
    CASE WHEN json_type(v, '$.transaction') = 'VARCHAR' THEN v->>'$.transaction' END AS tag
  FROM ljs
)"""

LEDGER_LOG_BALANCES = "WITH" + _LEDGER_ROWS + """
SELECT account, CAST(sum(amount) AS BIGINT) AS saldo, count(*) AS "rows"
FROM lrows WHERE is_object AND account IS NOT NULL GROUP BY account
"""

CLASSIFY_TRANSACTIONS = "WITH" + _LEDGER_ROWS + """
SELECT partition, "offset", account, amount, atm, tag AS recorded,
  CASE WHEN amount < 0 THEN 'withdrawn' WHEN amount > 0 THEN 'deposit' ELSE 'unknown' END
    AS "transaction"
FROM lrows WHERE is_object
"""

VALIDATE_LEDGER_LOG = "WITH" + _LEDGER_ROWS + """,
r AS (
  SELECT partition, "offset", account, CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN account IS NULL THEN 'missing_account'
    WHEN ts IS NULL THEN 'missing_timestamp'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN coalesce(length(atm), 0) <= 4 THEN 'bad_atm'
    WHEN tag IS NULL OR tag NOT IN ('withdrawn', 'deposit') THEN 'bad_transaction'
    WHEN NOT ((tag = 'withdrawn' AND amount < 0) OR (tag = 'deposit' AND amount > 0))
      THEN 'sign_mismatch'
  END AS reason FROM lrows
)
SELECT partition, "offset", account, reason IS NULL AS valid, reason FROM r
"""

FULL_LEDGER_BALANCES = "WITH" + _LEGS + "," + _LEDGER_ROWS + """
SELECT account, CAST(sum(amount) AS BIGINT) AS saldo FROM (
  SELECT account, amount FROM legs
  UNION ALL SELECT account, amount FROM lrows WHERE is_object)
WHERE account IS NOT NULL GROUP BY account
"""

PROFILE_DISAGREEMENT_REPORT = "WITH" + _EVENTS + """,
c AS (
  SELECT partition, "offset", account,
    CAST(coalesce(CASE WHEN w_set AND w_amount < 0 THEN -abs(w_amount) END, 0)
       + coalesce(CASE WHEN d_set AND d_amount > 0 THEN abs(d_amount) END, 0) AS BIGINT) AS sql_change,
    CASE WHEN account IS NOT NULL AND ts IS NOT NULL AND (w_set OR d_set)
          AND (NOT w_set OR (w_amount IS NOT NULL AND w_atm IS NOT NULL))
          AND (NOT d_set OR (d_amount IS NOT NULL AND d_atm IS NOT NULL))
         THEN CASE WHEN d_set THEN abs(d_amount) ELSE -abs(w_amount) END END AS typed_change
  FROM ev
)
SELECT * FROM c WHERE sql_change IS DISTINCT FROM typed_change
"""

APPROX_TOP_ACCOUNTS = "WITH" + _LEGS + """,
c AS (SELECT account, count(*) AS n FROM legs WHERE account IS NOT NULL GROUP BY account)
SELECT account, CAST(n AS DOUBLE) AS legs FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

# Typed events checked against the strict model.
_TYPED = """
trec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM typed_event_log
),
tjs AS (SELECT *, TRY_CAST(value AS JSON) AS v FROM trec),
tdec AS (
  SELECT partition, "offset", record_time, key, v,
    value IS NOT NULL AND coalesce(json_type(v) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v->>'$.id' END AS id,
    CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.timestamp' AS BIGINT) END AS ts,
    coalesce(json_type(v, '$.withdrawn') NOT IN ('NULL'), false) AS w_present,
    coalesce(json_type(v, '$.deposit') NOT IN ('NULL'), false) AS d_present,
    coalesce(json_type(v, '$.withdrawn') = 'OBJECT', false) AS w_obj,
    coalesce(json_type(v, '$.deposit') = 'OBJECT', false) AS d_obj,
    CASE WHEN json_type(v, '$.withdrawn.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v->>'$.withdrawn.amount' AS BIGINT) END AS w_amount,
    CASE WHEN json_type(v, '$.withdrawn.atm') = 'VARCHAR' THEN v->>'$.withdrawn.atm' END AS w_atm,
    CASE WHEN json_type(v, '$.deposit.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v->>'$.deposit.amount' AS BIGINT) END AS d_amount,
    CASE WHEN json_type(v, '$.deposit.atm') = 'VARCHAR' THEN v->>'$.deposit.atm' END AS d_atm
  FROM tjs
),
tchk AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ('id', 'timestamp', 'withdrawn', 'deposit'))) > 0
      OR (w_obj AND len(list_filter(json_keys(v, '$.withdrawn'), lambda k: k NOT IN ('amount', 'atm'))) > 0)
      OR (d_obj AND len(list_filter(json_keys(v, '$.deposit'), lambda k: k NOT IN ('amount', 'atm'))) > 0)
      THEN 'unknown_field'
    WHEN id IS NULL THEN 'missing_id'
    WHEN ts IS NULL THEN 'missing_timestamp'
    WHEN NOT w_present AND NOT d_present THEN 'no_transaction'
    WHEN (w_present AND NOT (w_obj AND w_amount IS NOT NULL AND w_atm IS NOT NULL))
      OR (d_present AND NOT (d_obj AND d_amount IS NOT NULL AND d_atm IS NOT NULL))
      THEN 'bad_transaction'
  END AS reason FROM tdec
),
accepted AS (
  SELECT partition, "offset", record_time, key, id,
    CASE WHEN d_present THEN abs(d_amount) ELSE -abs(w_amount) END AS change
  FROM tchk WHERE reason IS NULL
)"""

VALIDATE_TYPED_EVENTS = "WITH" + _TYPED + """
SELECT partition, "offset", key, reason IS NULL AS valid, reason FROM tchk
"""

TYPED_RUNNING_BALANCE = "WITH" + _TYPED + """
SELECT partition, "offset", key, id,
  CAST(sum(change) OVER (PARTITION BY key ORDER BY record_time, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS saldo
FROM accepted WHERE key IS NOT NULL
"""

REJECTED_EVENTS_REPORT = "WITH" + _TYPED + """
SELECT CAST(timezone('UTC', record_time) AS DATE) AS day, reason, count(*) AS records
FROM tchk WHERE reason IS NOT NULL GROUP BY ALL
"""

EVENT_TIME_ASSIGNMENT = "WITH" + _TYPED + """
SELECT partition, "offset",
  CASE WHEN reason IS NULL THEN make_timestamptz(ts * 1000) ELSE record_time END AS event_time,
  CASE WHEN reason IS NULL THEN 'payload' ELSE 'record' END AS source
FROM tchk
"""

# Stored account state per key for the typed balances.
_STORED = """
srec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM account_state_log
),
sjs AS (SELECT *, TRY_CAST(value AS JSON) AS v FROM srec),
sdec AS (
  SELECT key, record_time, partition, "offset", value IS NULL AS closed,
    CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v->>'$.id' END AS id,
    CASE WHEN json_type(v, '$.saldo') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.saldo' AS BIGINT) END AS saldo
  FROM sjs
),
stored AS (
  SELECT key, id, saldo, closed FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                   "offset" DESC) AS rn
    FROM sdec WHERE closed OR (id IS NOT NULL AND saldo IS NOT NULL)) WHERE rn = 1
)"""

TYPED_BALANCES_FROM_STATE = "WITH" + _TYPED + "," + _STORED + """
SELECT a.partition, a."offset", a.key, a.id,
  CAST(coalesce(CASE WHEN s.closed THEN 0 ELSE s.saldo END, 0)
    + sum(change) OVER (PARTITION BY a.key ORDER BY a.record_time, a.partition, a."offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS saldo
FROM accepted a LEFT JOIN stored s ON a.key = s.key
WHERE a.key IS NOT NULL
"""

ACCOUNT_STATE_CURRENT = """
WITH srec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", record_time, key, value
  FROM account_state_log
),
sjs AS (SELECT *, TRY_CAST(value AS JSON) AS v FROM srec),
sdec AS (
  SELECT key, record_time, partition, "offset", value IS NULL AS closed,
    CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v->>'$.id' END AS id,
    CASE WHEN json_type(v, '$.saldo') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.saldo' AS BIGINT) END AS saldo
  FROM sjs WHERE value IS NULL OR json_type(v) = 'OBJECT'
)
SELECT key, id, saldo FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                 "offset" DESC) AS rn
  FROM sdec WHERE closed OR saldo IS NOT NULL) WHERE rn = 1 AND NOT closed
"""

SUBSCRIBE_ACCOUNT_BALANCE = ("SELECT * FROM (" + BALANCE_CHANGELOG
                             + ") WHERE account = '4406120037'")

SNAPSHOT_LIMIT = "SELECT * FROM (" + ACCOUNT_BALANCES + ") ORDER BY account LIMIT 10"

ATM_MASTER_ASOF = "WITH" + _MASTER.replace(
    "FROM mjs WHERE value IS NULL OR json_type(v) = 'OBJECT'",
    "FROM mjs WHERE (value IS NULL OR json_type(v) = 'OBJECT')"
    " AND record_time <= TIMESTAMPTZ '2026-03-16 00:00:00+00'") + """
SELECT id, zip, city, latitude, longitude FROM master
"""

ATM_MASTER_HISTORY = "WITH" + _MASTER + """,
hist AS (
  SELECT key AS id, record_time AS valid_from,
    lead(record_time) OVER (PARTITION BY key ORDER BY record_time, partition, "offset") AS valid_to,
    is_null, zip, city, latitude, longitude
  FROM mdec
)
SELECT id, valid_from, valid_to, zip, city, latitude, longitude FROM hist WHERE NOT is_null
"""

ENRICH_TRANSACTIONS_ASOF = "WITH" + _LEGS + "," + _MASTER + """,
hist AS (
  SELECT key AS id, record_time AS valid_from,
    lead(record_time) OVER (PARTITION BY key ORDER BY record_time, partition, "offset") AS valid_to,
    is_null, zip, city
  FROM mdec
)
SELECT l.partition, l."offset", l.leg, l.account, l.amount,
  CASE WHEN l.amount < 0 THEN 'withdrawn' WHEN l.amount > 0 THEN 'deposit' ELSE 'unknown' END
    AS "transaction",
  l.atm, coalesce(h.zip, '') || ' ' || coalesce(h.city, '') AS city
FROM legs l LEFT JOIN (SELECT * FROM hist WHERE NOT is_null) h
  ON l.atm = h.id AND h.valid_from <= l.record_time
  AND (h.valid_to IS NULL OR h.valid_to > l.record_time)
"""

IMPOSSIBLE_TRAVEL = "WITH" + _LEGS + "," + _MASTER + """,
located AS (
  SELECT l.partition, l."offset", l.leg, l.account, l."timestamp", l.atm,
         CAST(m.latitude AS DOUBLE) AS lat, CAST(m.longitude AS DOUBLE) AS lon
  FROM legs l JOIN master m ON l.atm = m.id
  WHERE l.account IS NOT NULL AND l."timestamp" IS NOT NULL
    AND m.latitude IS NOT NULL AND m.longitude IS NOT NULL
),
paired AS (
  SELECT *,
    lag(partition) OVER w AS prev_partition, lag("offset") OVER w AS prev_offset,
    lag(leg) OVER w AS prev_leg, lag("timestamp") OVER w AS prev_ts, lag(atm) OVER w AS prev_atm,
    lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM located
  WINDOW w AS (PARTITION BY account ORDER BY "timestamp", partition, "offset", leg)
),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1.0,
      pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat))
        * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))) AS km,
    ("timestamp" - prev_ts) / 1000.0 AS seconds
  FROM paired WHERE prev_atm IS NOT NULL AND prev_atm <> atm
)
SELECT partition, "offset", leg, account, prev_partition, prev_offset, prev_leg, km, seconds
FROM measured WHERE km > 50 AND (seconds = 0 OR km * 3600 / seconds > 900)
"""

_FROM_STATE = """,
running AS (
  SELECT a.partition, a."offset", a.record_time, a.key, a.id,
    CAST(coalesce(CASE WHEN s.closed THEN 0 ELSE s.saldo END, 0)
      + sum(change) OVER (PARTITION BY a.key ORDER BY a.record_time, a.partition, a."offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS saldo
  FROM accepted a LEFT JOIN stored s ON a.key = s.key
  WHERE a.key IS NOT NULL
)"""

OVERDRAWN_ACCOUNTS = "WITH" + _TYPED + "," + _STORED + _FROM_STATE + """
SELECT key, min(saldo) AS min_saldo, arg_min(record_time, (record_time, partition, "offset")) AS first_negative,
  count(*) AS negative_events
FROM running WHERE saldo < 0 GROUP BY key
"""

TYPED_FINAL_BALANCES = "WITH" + _TYPED + "," + _STORED + _FROM_STATE + """,
last AS (
  SELECT key, id, saldo FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_time DESC, partition DESC,
                                   "offset" DESC) AS rn FROM running) WHERE rn = 1
)
SELECT key, id, saldo FROM last
UNION ALL
SELECT key, id, saldo FROM stored WHERE NOT closed AND key NOT IN (SELECT key FROM last)
"""

REKEY_BY_ATM_TYPED = "WITH" + _TYPED + """
SELECT partition, "offset", CASE WHEN w_present THEN w_atm ELSE d_atm END AS key, id,
  ts AS "timestamp",
  CASE WHEN w_obj THEN {'amount': w_amount, 'atm': w_atm} END AS withdrawn,
  CASE WHEN d_obj THEN {'amount': d_amount, 'atm': d_atm} END AS deposit
FROM tchk WHERE reason IS NULL
"""

PRODUCER_RETRIES = """
WITH rec AS (
  SELECT DISTINCT partition, "offset", record_time, key, value FROM atm_event_log
  WHERE value IS NOT NULL
),
paired AS (
  SELECT *, lag(partition) OVER w AS prev_partition, lag("offset") OVER w AS prev_offset,
    lag(record_time) OVER w AS prev_time
  FROM rec
  WINDOW w AS (PARTITION BY coalesce(key, ''), key IS NULL, value
               ORDER BY record_time, partition, "offset")
)
SELECT partition, "offset", record_time, key, prev_partition, prev_offset,
  epoch_ms(record_time) - epoch_ms(prev_time) AS gap_ms
FROM paired
WHERE prev_offset IS NOT NULL AND epoch_ms(record_time) - epoch_ms(prev_time) <= 60000
"""

ATM_HOURLY_LOAD = "WITH" + _LEGS + """,
hourly AS (
  SELECT atm, time_bucket(INTERVAL 1 HOUR, record_time) AS hour,
    count(*) FILTER (WHERE "transaction" = 'withdrawn') AS withdrawals,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE "transaction" = 'withdrawn'), 0) AS BIGINT) AS withdrawn,
    count(*) FILTER (WHERE "transaction" = 'deposit') AS deposits,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE "transaction" = 'deposit'), 0) AS BIGINT) AS deposited
  FROM legs GROUP BY ALL
)
SELECT atm, hour, withdrawals, withdrawn, deposits, deposited,
  CASE WHEN sum(withdrawn) OVER d > 0 THEN withdrawn / sum(withdrawn) OVER d END AS share_of_day
FROM hourly
WINDOW d AS (PARTITION BY atm, CAST(timezone('UTC', hour) AS DATE))
"""

ACCOUNT_DORMANCY = "WITH" + _LEGS + """,
a AS (
  SELECT account, max(record_time) AS last_leg, CAST(sum(amount) AS BIGINT) AS saldo
  FROM legs WHERE account IS NOT NULL AND record_time <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
  GROUP BY account
)
SELECT account, last_leg, saldo,
  CAST((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(last_leg)) // 86400000000 AS BIGINT)
    AS idle_days
FROM a
WHERE epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(last_leg) > 7 * 86400000000
"""

# Closed spans of accounts: from a removal up to the next state record.
CLOSED_ACCOUNT_ACTIVITY = "WITH" + _LEGS + "," + _STORED + """,
spans AS (
  SELECT key, record_time AS closed_at, closed,
    lead(record_time) OVER (PARTITION BY key ORDER BY record_time, partition, "offset") AS until
  FROM sdec WHERE closed OR saldo IS NOT NULL
)
SELECT account, min(closed_at) AS closed_at, count(*) AS legs, CAST(sum(amount) AS BIGINT) AS total, max(record_time) AS last_leg
FROM legs JOIN spans ON account = spans.key AND closed AND record_time >= closed_at AND (until IS NULL OR record_time < until)
GROUP BY account
"""

EVENT_LOGS = "WITH" + _LEGS + """
SELECT CASE WHEN leg = 0 THEN 'withdrawals' ELSE 'deposits' END AS log, partition, "offset", key, NULL AS old_key, account, "timestamp",
  CASE WHEN leg = 0 THEN {'amount': abs(amount), 'atm': atm} END AS withdrawn,
  CASE WHEN leg = 1 THEN {'amount': abs(amount), 'atm': atm} END AS deposit
FROM legs
UNION ALL
SELECT 'by_atm', partition, "offset", CASE WHEN w_set THEN w_atm WHEN d_set THEN d_atm END, key, account, ts,
  CASE WHEN w_set THEN {'amount': w_amount, 'atm': w_atm} END, CASE WHEN d_set THEN {'amount': d_amount, 'atm': d_atm} END
FROM ev
"""

ATM_MASTER_CHANGES = "WITH" + _MASTER + """
SELECT d.partition, d."offset", d.record_time, d.key AS id, d.is_null AS removed, d.zip, d.city, d.latitude, d.longitude
FROM mdec d JOIN mjs j ON d.partition = j.partition AND d."offset" = j."offset"
WHERE d.is_null OR coalesce(json_type(j.v) = 'OBJECT', false)
"""

# A spell starts at a leg that no leg of the account follows for more than seven days.
QUIET_SPELLS = "WITH" + _LEGS + """,
times AS (
  SELECT account, record_time AS last_leg, sum(amount) AS amount FROM legs WHERE account IS NOT NULL GROUP BY ALL
),
following AS (
  SELECT account, last_leg, CAST(sum(amount) OVER w AS BIGINT) AS saldo, lead(last_leg) OVER w AS cleared_at,
    epoch_us(coalesce(lead(last_leg) OVER w, (SELECT max(record_time) FROM atm_event_log))) - epoch_us(last_leg) AS idle
  FROM times WINDOW w AS (PARTITION BY account ORDER BY last_leg)
)
SELECT account, last_leg, saldo, cleared_at, CAST(idle // 86400000000 AS BIGINT) AS idle_days
FROM following WHERE idle > 7 * 86400000000
"""
