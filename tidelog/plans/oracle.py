"""DuckDB SQL stating what the jobs return, over the same tables registered
as views under their names (gateway_messages, ods_lines, raw_commits,
consumer_offsets, market_boards).

The statements share no code with the Spark jobs: JSON is checked with
DuckDB's own strict parser, the header with RE2, and times with strptime.
Tests run both and compare the results as multisets. Jobs whose result
depends on run time (processing time, new commit ids) or that return
approximate answers have no statement here.
"""

from __future__ import annotations

# The header of a gateway log line (RE2 syntax, same groups as the jobs).
HEADER_RE = r"^\[(\d{8} \d{9,})\] \[ *([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] \[ *([^\]]*)\]"

RAW_COLS = "source_type, \"index\", agent_timestamp, source_host, topic, num, file_path, \"position\", log"

# Topic records with the decoded envelope (ok = value is one JSON object).
DECODED_TOPIC = r"""
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, value, ok,
    CASE WHEN ok THEN json_extract_string(value, '$.SOURCE_TYPE') END AS SOURCE_TYPE,
    CASE WHEN ok THEN json_extract_string(value, '$.INDEX') END AS "INDEX",
    CASE WHEN ok THEN json_extract_string(value, '$.SOURCE_HOST') END AS SOURCE_HOST,
    CASE WHEN ok THEN json_extract_string(value, '$.TOPIC') END AS TOPIC,
    CASE WHEN ok THEN json_extract_string(value, '$.FILE_PATH') END AS FILE_PATH,
    CASE WHEN ok THEN json_extract_string(value, '$.POSITION') END AS "POSITION",
    CASE WHEN ok THEN json_extract_string(value, '$.AGENT_TIMESTAMP') END AS AGENT_TIMESTAMP,
    CASE WHEN ok THEN
      CASE WHEN json_type(value, '$.NUM') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(value, '$.NUM') AS INTEGER)
           WHEN json_type(value, '$.NUM') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(value, '$.NUM'), '[+-]?[0-9]+')
             THEN try_cast(json_extract_string(value, '$.NUM') AS INTEGER)
      END
    END AS NUM,
    CASE WHEN ok THEN json_extract_string(value, '$.LOG') END AS LOG
  FROM (
    SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, value,
      coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
    FROM gateway_messages
  )
)"""

RAW_FROM_DECODED = """
  SOURCE_TYPE AS source_type, "INDEX" AS "index", AGENT_TIMESTAMP AS agent_timestamp,
  SOURCE_HOST AS source_host, TOPIC AS topic, NUM AS num, FILE_PATH AS file_path,
  "POSITION" AS "position", LOG AS log"""


def parsed(source: str, extra: str = "") -> str:
    """CTE ``parsed``: header fields, line time (epoch ms, UTC+8) and the
    payload object text (``pj``) of every row of ``source``."""
    return rf"""
h AS (
  SELECT *, regexp_extract(log, '{HEADER_RE}', 0) AS hdr0 FROM {source}
),
h2 AS (
  SELECT *,
    CASE WHEN hdr0 <> '' THEN regexp_extract(log, '{HEADER_RE}', 1) END AS time_text,
    CASE WHEN hdr0 <> '' THEN regexp_extract(log, '{HEADER_RE}', 2) END AS peer,
    CASE WHEN hdr0 <> '' THEN regexp_extract(log, '{HEADER_RE}', 3) END AS log_type,
    CASE WHEN hdr0 <> '' THEN regexp_extract(log, '{HEADER_RE}', 4) END AS function_no,
    CASE WHEN hdr0 <> '' THEN regexp_extract(log, '{HEADER_RE}', 5) END AS message_id,
    CASE WHEN hdr0 <> '' THEN nullif(regexp_extract(substr(log, length(hdr0) + 1), '(?s)\{{.*\}}', 0), '') END AS payload
  FROM h
),
parsed AS (
  SELECT *,
    epoch_ms(try_strptime(substr(time_text, 1, 18), '%Y%m%d %H%M%S%g')) - 28800000 AS time_ms,
    CASE WHEN json_valid(payload) THEN payload END AS pj
    {extra}
  FROM h2
)"""


def jstr(doc: str, key: str) -> str:
    return f"json_extract_string({doc}, '$.\"{key}\"')"


LINES_ONCE = "(SELECT DISTINCT source_host, file_path, \"position\", log FROM ods_lines)"
LINES_ONCE_NON_NULL = "(SELECT DISTINCT source_host, file_path, \"position\", log FROM ods_lines WHERE log IS NOT NULL)"


def dec(text: str, scale: int) -> str:
    """Trimmed numeric text as a decimal; anything else NULL."""
    t = f"trim({text})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN try_cast({t} AS DECIMAL(38,{scale})) END"
    )


ORDER_EVENT_SELECT = f"""
  time_ms AS "time", log_type, message_id AS qd_number, CAST(NULL AS VARCHAR) AS seat,
  CASE log_type WHEN 'recv' THEN {jstr('pj', '625')} WHEN 'pub1' THEN {jstr('pj', 'STKBD')} END AS market,
  CASE log_type WHEN 'recv' THEN {jstr('pj', '8920')}
                WHEN 'send' THEN json_extract_string(pj, '$.t1[0]."8920"')
                WHEN 'pub1' THEN {jstr('pj', 'CUACCT_CODE')} END AS cap_acc,
  CASE log_type WHEN 'send' THEN json_extract_string(pj, '$.t1[0]."9107"')
                WHEN 'pub1' THEN {jstr('pj', 'SUB_ORDER_SN')} END AS suborderno,
  CASE log_type WHEN 'send' THEN json_extract_string(pj, '$.t1[0]."66"')
                WHEN 'pub1' THEN {jstr('pj', 'ORDER_BSN')} END AS wt_pnum,
  CASE log_type WHEN 'pub1' THEN {jstr('pj', 'ORDER_ID')} END AS contract_num"""

ORDER_EVENT_FRONT = 'source_type, "index", agent_timestamp, source_host, topic, num, file_path, "position"'

ENVELOPE_DECODE_SQL = f"""
WITH {DECODED_TOPIC}
SELECT kafka_partition, kafka_offset, SOURCE_TYPE, "INDEX", SOURCE_HOST, TOPIC, FILE_PATH,
  "POSITION", AGENT_TIMESTAMP, NUM, LOG, NOT ok AS is_bad, CASE WHEN NOT ok THEN value END AS corrupt
FROM decoded"""

RAW_PROJECT_SQL = f"""
WITH {DECODED_TOPIC}
SELECT {RAW_FROM_DECODED} FROM decoded WHERE ok"""

LOG_TIME_EXTRACT_SQL = rf"""
WITH {DECODED_TOPIC}
SELECT kafka_partition, kafka_offset,
  nullif(regexp_extract(LOG, '\[(\d{{8}} \d{{9,}})', 1), '') AS log_time
FROM decoded WHERE ok"""

REFINE_LOG_TIMES_SQL = r"""
SELECT "index", nullif(regexp_extract(log, '\[(\d{8} \d{9,})', 1), '') AS log_time FROM ods_lines"""

LOG_HEADER_PARSE_SQL = f"""
WITH {parsed('ods_lines')}
SELECT "index", time_text, peer, log_type, function_no, message_id FROM parsed"""

ORDER_EVENTS_SQL = f"""
WITH {DECODED_TOPIC},
raw AS (SELECT kafka_partition, kafka_offset, {RAW_FROM_DECODED} FROM decoded WHERE ok),
{parsed('raw')}
SELECT kafka_partition, kafka_offset, {ORDER_EVENT_FRONT}, {ORDER_EVENT_SELECT} FROM parsed"""

REFINE_ORDER_EVENTS_SQL = f"""
WITH {parsed('ods_lines')}
SELECT {ORDER_EVENT_FRONT}, {ORDER_EVENT_SELECT} FROM parsed"""

PARTITIONED_APPEND_SQL = f"""
WITH {parsed('ods_lines')}
SELECT source_type, "index", agent_timestamp, source_host, num, file_path, "position",
  {ORDER_EVENT_SELECT}, topic FROM parsed"""

REFINE_AFTER_COMMIT_SQL = f"""
WITH start AS (SELECT max((committed_at, commit_id)) AS place FROM raw_commits WHERE committed_at <= TIMESTAMPTZ '2024-03-07 00:00:00+00'),
kept AS (
  SELECT * FROM ods_lines WHERE (SELECT place FROM start) IS NULL
    OR commit_id IN (SELECT commit_id FROM raw_commits WHERE (committed_at, commit_id) > (SELECT place FROM start))
),
{parsed('kept')}
SELECT {ORDER_EVENT_FRONT}, {ORDER_EVENT_SELECT}, commit_id FROM parsed"""

LAKE_REBUILD_SQL = f"""
WITH {DECODED_TOPIC},
raw AS (SELECT {RAW_FROM_DECODED} FROM decoded WHERE ok),
{parsed('raw')}
SELECT {ORDER_EVENT_FRONT}, {ORDER_EVENT_SELECT} FROM parsed"""

ACK_TIMEOUT_ALERTS_SQL = f"""
WITH events AS ({ORDER_EVENTS_SQL}),
counted AS (SELECT * FROM events WHERE "time" IS NOT NULL AND qd_number IS NOT NULL),
requests AS (
  SELECT qd_number, source_host, cap_acc, "time" AS request_ms FROM counted WHERE log_type = 'recv'
  QUALIFY row_number() OVER (PARTITION BY qd_number ORDER BY "time", kafka_partition, kafka_offset) = 1
),
acks AS (SELECT qd_number, min("time") AS ack_ms FROM counted WHERE log_type = 'send' GROUP BY 1)
SELECT r.qd_number AS message_id, source_host, cap_acc, request_ms, ack_ms
FROM requests r LEFT JOIN acks USING (qd_number)
WHERE (ack_ms IS NULL OR ack_ms > request_ms + 5000) AND request_ms + 5000 <= (SELECT max("time") FROM counted)"""

REGEX_COLUMNS_SQL = r"""
SELECT "index",
  CASE WHEN regexp_matches(log, '(\[ *)(\d+\.\d+\.\d+\.\d+)\]') THEN regexp_extract(log, '(\[ *)(\d+\.\d+\.\d+\.\d+)\]', 2) END AS peer,
  CASE WHEN regexp_matches(log, '\] \[(\d{8})\]') THEN regexp_extract(log, '\] \[(\d{8})\]', 1) END AS func_no,
  CASE WHEN regexp_matches(log, '"8920":"([^"]*)"') THEN regexp_extract(log, '"8920":"([^"]*)"', 1) END AS account,
  CASE WHEN regexp_matches(log, '\[\d{8} \d{9,}\]') THEN regexp_extract(log, '\[\d{8} \d{9,}\]', 0) END AS stamp,
  CAST(NULL AS VARCHAR) AS extra,
  CASE WHEN regexp_matches(log, '"8817":"(-)?\d') THEN nullif(regexp_extract(log, '"8817":"(-)?\d', 1), '') END AS sign
FROM ods_lines"""

SCHEMA_CONFORM_SQL = """
SELECT source_type, "index", agent_timestamp, topic, file_path, "position", source_host, log, num
FROM ods_lines"""

ODS_ALL_SQL = "SELECT * FROM ods_lines"

INGEST_SQL = RAW_PROJECT_SQL

RESUME_INGEST_SQL = f"""
WITH {DECODED_TOPIC},
latest AS (
  SELECT kafka_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS start_offset
  FROM consumer_offsets
  WHERE group_id = 'ods_loader' AND topic IN (SELECT DISTINCT topic FROM gateway_messages)
  GROUP BY kafka_partition
)
SELECT d.kafka_partition, d.kafka_offset, {RAW_FROM_DECODED}
FROM decoded d LEFT JOIN latest l ON d.kafka_partition = l.kafka_partition
WHERE ok AND (l.start_offset IS NULL OR d.kafka_offset >= l.start_offset)"""

DECODE_QUARANTINE_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value,
  CASE WHEN value IS NULL THEN 'null'
       WHEN regexp_full_match(value, '\\s*') THEN 'empty'
       WHEN NOT json_valid(value) THEN 'not_json'
       ELSE 'not_object' END AS reason
FROM gateway_messages
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"""

TOPIC_SCAN_SQL = "SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value FROM gateway_messages"

MESSAGE_DEDUP_SQL = f"""
WITH {DECODED_TOPIC},
good AS (SELECT * FROM decoded WHERE ok),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SOURCE_HOST, FILE_PATH, "POSITION"
                               ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM good WHERE SOURCE_HOST IS NOT NULL AND FILE_PATH IS NOT NULL AND "POSITION" IS NOT NULL
)
SELECT kafka_partition, kafka_offset, {RAW_FROM_DECODED} FROM ranked WHERE rn = 1
UNION ALL
SELECT kafka_partition, kafka_offset, {RAW_FROM_DECODED} FROM good
WHERE SOURCE_HOST IS NULL OR FILE_PATH IS NULL OR "POSITION" IS NULL"""

RAW_MERGE_SQL = f"""
WITH dedup AS ({MESSAGE_DEDUP_SQL})
SELECT {RAW_COLS} FROM ods_lines
UNION ALL
SELECT {RAW_COLS} FROM dedup c
WHERE c.source_host IS NULL OR c.file_path IS NULL OR c."position" IS NULL
   OR NOT EXISTS (SELECT 1 FROM ods_lines o WHERE o.source_host = c.source_host
                  AND o.file_path = c.file_path AND o."position" = c."position")"""

LOAD_RECONCILIATION_SQL = f"""
WITH dedup AS ({MESSAGE_DEDUP_SQL}),
judged AS (
  SELECT d.source_host,
    DATE '1970-01-01' + CAST((epoch_ms(m.kafka_ts) + 28800000) // 86400000 AS INTEGER) AS day,
    EXISTS (SELECT 1 FROM ods_lines o WHERE o.source_host = d.source_host AND o.file_path = d.file_path
            AND o."position" = d."position") AS held,
    EXISTS (SELECT 1 FROM ods_lines o WHERE o.source_host = d.source_host AND o.file_path = d.file_path
            AND o."position" = d."position" AND o.log IS NOT DISTINCT FROM d.log) AS same
  FROM dedup d JOIN gateway_messages m USING (kafka_partition, kafka_offset)
  WHERE d.source_host IS NOT NULL AND d.file_path IS NOT NULL AND d."position" IS NOT NULL
)
SELECT source_host, CAST(day AS DATE) AS day, count(*) AS topic_lines, count(*) FILTER (WHERE held) AS loaded_lines,
  count(*) FILTER (WHERE NOT held) AS missing_lines, count(*) FILTER (WHERE held AND NOT same) AS changed_lines
FROM judged GROUP BY ALL"""

TOPIC_PARTITION_SKEW_SQL = """
SELECT kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset,
  max(kafka_offset) AS max_offset, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
  count(DISTINCT msg_key) AS distinct_keys, count(*) FILTER (WHERE msg_key IS NULL) AS null_keys,
  count(*) / (SELECT count(*) FROM gateway_messages) AS share
FROM gateway_messages GROUP BY kafka_partition"""

HOST_SHARE_SQL = """
SELECT msg_key, records, records / (SELECT count(*) FROM gateway_messages) AS share,
  CAST(row_number() OVER (ORDER BY records DESC, msg_key ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT msg_key, count(*) AS records FROM gateway_messages GROUP BY msg_key)"""

ENVELOPE_UNKNOWN_KEYS_SQL = """
WITH objs AS (
  SELECT kafka_ts, value FROM gateway_messages
  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
),
keys AS (SELECT DISTINCT kafka_ts, value, unnest(json_keys(value)) AS envelope_key FROM objs)
SELECT envelope_key, count(*) AS records, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM keys
WHERE envelope_key NOT IN ('SOURCE_TYPE','INDEX','SOURCE_HOST','AGENT_TIMESTAMP','TOPIC','FILE_PATH','POSITION','NUM','LOG')
GROUP BY envelope_key"""

AGENT_MS = "CASE WHEN regexp_full_match(AGENT_TIMESTAMP, '[+-]?[0-9]+') THEN try_cast(AGENT_TIMESTAMP AS BIGINT) END"

LATE_MESSAGE_SQL = f"""
WITH {DECODED_TOPIC},
t AS (SELECT kafka_partition, kafka_offset, SOURCE_HOST AS source_host, {AGENT_MS} AS agent_ms,
        epoch_us(kafka_ts) // 1000 AS kafka_ms FROM decoded WHERE ok)
SELECT *, kafka_ms - agent_ms AS lag_ms FROM t
WHERE agent_ms IS NOT NULL AND kafka_ms - agent_ms > 5000"""

SILENT_HOSTS_SQL = f"""
WITH {DECODED_TOPIC},
t AS (SELECT SOURCE_HOST AS source_host, {AGENT_MS} AS ms, LOG AS log FROM decoded WHERE ok),
v AS (SELECT * FROM t WHERE source_host IS NOT NULL AND ms IS NOT NULL),
per AS (SELECT source_host, max(ms) AS last_seen_ms,
          max(ms) FILTER (WHERE log = 'heartbeat') AS last_heartbeat_ms FROM v GROUP BY source_host)
SELECT source_host, last_seen_ms, (SELECT max(ms) FROM v) - last_seen_ms AS silent_ms, last_heartbeat_ms
FROM per WHERE (SELECT max(ms) FROM v) - last_seen_ms > 1800000"""

HOST_MINUTE_COUNTS_SQL = f"""
WITH {DECODED_TOPIC},
t AS (SELECT SOURCE_HOST AS source_host, {AGENT_MS} AS ms FROM decoded WHERE ok)
SELECT source_host, make_timestamp((ms // 60000) * 60000 * 1000) AS window_start,
  make_timestamp((ms // 60000 + 1) * 60000 * 1000) AS window_end, count(*) AS records
FROM t WHERE source_host IS NOT NULL AND ms IS NOT NULL
GROUP BY source_host, ms // 60000"""

HOST_SLIDING_RATES_SQL = f"""
WITH {DECODED_TOPIC},
t AS (SELECT SOURCE_HOST AS source_host, {AGENT_MS} AS ms FROM decoded WHERE ok),
w AS (SELECT source_host, ms // 60000 - k AS start_min
      FROM t, range(0, 5) r(k) WHERE source_host IS NOT NULL AND ms IS NOT NULL)
SELECT source_host, make_timestamp(start_min * 60000 * 1000) AS window_start,
  make_timestamp((start_min + 5) * 60000 * 1000) AS window_end, count(*) AS records,
  count(*) / 300.0 AS per_second
FROM w GROUP BY source_host, start_min"""

KEYED_COUNT_STATE_SQL = f"""
WITH {DECODED_TOPIC}
SELECT SOURCE_HOST AS source_host, count(*) AS records, max({AGENT_MS}) AS last_seen_ms
FROM decoded WHERE ok GROUP BY SOURCE_HOST"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, kafka_partition,
    arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
    max(committed_at) AS last_commit_at
  FROM consumer_offsets WHERE topic IN (SELECT DISTINCT topic FROM gateway_messages)
  GROUP BY group_id, topic, kafka_partition
)
SELECT l.group_id, l.kafka_partition, l.committed_offset,
  (SELECT max(kafka_offset) + 1 FROM gateway_messages g WHERE g.topic = l.topic AND g.kafka_partition = l.kafka_partition) AS end_offset,
  (SELECT count(*) FROM gateway_messages g WHERE g.topic = l.topic AND g.kafka_partition = l.kafka_partition
     AND g.kafka_offset >= l.committed_offset) AS records_behind,
  l.last_commit_at
FROM latest l"""

OFFSET_REWINDS_SQL = """
WITH o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                         ORDER BY committed_at, committed_offset) AS previous_offset
  FROM consumer_offsets
)
SELECT group_id, topic, kafka_partition, committed_at, previous_offset, committed_offset
FROM o WHERE committed_offset < previous_offset"""

RAW_TABLE_AS_OF_SQL = """
SELECT * FROM ods_lines WHERE commit_id IN (
  SELECT commit_id FROM raw_commits WHERE committed_at <= TIMESTAMPTZ '2024-03-07 00:00:00+00')"""

TABLE_TAIL_FROM_SQL = """
WITH s AS (SELECT commit_id, committed_at FROM raw_commits ORDER BY committed_at, commit_id LIMIT 1)
SELECT * FROM ods_lines WHERE commit_id IN (
  SELECT c.commit_id FROM raw_commits c, s
  WHERE c.committed_at > s.committed_at OR (c.committed_at = s.committed_at AND c.commit_id > s.commit_id))"""

COMMIT_ANCESTRY_SQL = """
WITH RECURSIVE c AS (
  SELECT r.commit_id,
    CASE WHEN r.parent_id IN (SELECT commit_id FROM raw_commits) THEN r.parent_id END AS parent
  FROM raw_commits r
),
walk(start, cur, depth) AS (
  SELECT commit_id, commit_id, 0 FROM c
  UNION ALL
  SELECT w.start, c.parent, w.depth + 1 FROM walk w JOIN c ON c.commit_id = w.cur
  WHERE c.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM raw_commits)
),
ends AS (
  SELECT w.start, w.cur, w.depth FROM walk w JOIN c ON c.commit_id = w.cur WHERE c.parent IS NULL
)
SELECT c.commit_id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth,
  (SELECT count(*) FROM ods_lines o WHERE o.commit_id = c.commit_id) AS rows_added
FROM c LEFT JOIN ends e ON e.start = c.commit_id"""

COMMIT_FRESHNESS_SQL = """
WITH per AS (
  SELECT commit_id, count(*) AS rows_added, count(DISTINCT source_host) AS hosts,
    max(CASE WHEN regexp_full_match(agent_timestamp, '[+-]?[0-9]+') THEN try_cast(agent_timestamp AS BIGINT) END) AS newest_agent_ms
  FROM ods_lines GROUP BY commit_id)
SELECT c.commit_id, c.committed_at, coalesce(p.rows_added, 0) AS rows_added, coalesce(p.hosts, 0) AS hosts,
  p.newest_agent_ms, epoch_us(c.committed_at) // 1000 - p.newest_agent_ms AS freshness_ms
FROM raw_commits c LEFT JOIN per p USING (commit_id)"""

ACK_LATENCY_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)},
r AS (SELECT message_id, arg_min(source_host, (time_ms, source_host)) AS source_host, min(time_ms) AS request_ms
      FROM parsed WHERE log_type = 'recv' AND time_ms IS NOT NULL GROUP BY message_id),
s AS (SELECT message_id, min(time_ms) AS ack_ms FROM parsed
      WHERE log_type = 'send' AND time_ms IS NOT NULL GROUP BY message_id)
SELECT r.message_id, r.source_host, r.request_ms, s.ack_ms, s.ack_ms - r.request_ms AS latency_ms
FROM r JOIN s USING (message_id)"""

REJECTION_RATES_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)},
r AS (SELECT message_id, arg_min(source_host, (time_ms, source_host IS NULL, source_host, file_path, "position")) AS host,
        min(time_ms) AS ms
      FROM parsed WHERE log_type = 'recv' AND time_ms IS NOT NULL GROUP BY message_id),
s AS (SELECT message_id,
        arg_min(json_extract_string(pj, '$.t0[0]."8817"'), (time_ms IS NULL, time_ms, source_host, file_path, "position")) AS code
      FROM parsed WHERE log_type = 'send' GROUP BY message_id),
sany AS (SELECT DISTINCT message_id FROM parsed WHERE log_type = 'send'),
d AS (SELECT r.host AS source_host, CAST(to_timestamp((r.ms + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
        sany.message_id IS NOT NULL AS acked,
        coalesce(s.code IS NOT NULL AND trim(s.code) <> '0', false) AS rejected
      FROM r LEFT JOIN sany USING (message_id) LEFT JOIN s USING (message_id))
SELECT source_host, day, count(*) AS requests, count(*) FILTER (WHERE acked) AS acknowledged,
  count(*) FILTER (WHERE rejected) AS rejected,
  CASE WHEN count(*) FILTER (WHERE acked) > 0
       THEN (count(*) FILTER (WHERE rejected)) / (count(*) FILTER (WHERE acked)) END AS reject_rate
FROM d GROUP BY source_host, day"""

REJECTED_REQUESTS_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)}
SELECT source_host, file_path, "position", message_id, time_ms,
  json_extract_string(pj, '$.t0[0]."8817"') AS return_code,
  json_extract_string(pj, '$.t0[0]."8819"') AS message,
  CAST(coalesce(json_array_length(pj, '$.t1'), 0) AS INTEGER) AS result_rows
FROM parsed
WHERE log_type = 'send' AND json_extract_string(pj, '$.t0[0]."8817"') IS NOT NULL
  AND trim(json_extract_string(pj, '$.t0[0]."8817"')) <> '0'"""

SEND_RESULT_ROWS_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)},
rows AS (
  SELECT source_host, file_path, "position", message_id, unnest(range(CAST(json_array_length(pj, '$.t1') AS BIGINT))) AS i, pj
  FROM parsed WHERE log_type = 'send' AND pj IS NOT NULL AND json_type(pj, '$.t1') = 'ARRAY'
)
SELECT source_host, file_path, "position", message_id, CAST(i AS INTEGER) AS row_no,
  json_extract_string(pj, '$.t1[' || i || ']."9107"') AS suborderno,
  json_extract_string(pj, '$.t1[' || i || ']."66"') AS wt_pnum,
  json_extract_string(pj, '$.t1[' || i || ']."8920"') AS cap_acc
FROM rows"""

PAYLOAD_QUANTITY_SQL = f"""
WITH {parsed(LINES_ONCE)},
r AS (SELECT source_host, file_path, "position", message_id,
        CAST({dec(jstr('pj', '38'), 3)} AS DECIMAL(18,3)) AS qty,
        CAST({dec(jstr('pj', '44'), 3)} AS DECIMAL(18,3)) AS price
      FROM parsed WHERE log_type = 'recv' AND pj IS NOT NULL)
SELECT *, CAST(qty * price AS DECIMAL(38,6)) AS notional FROM r"""

FILLS_BY_ACCOUNT_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)}
SELECT {jstr('pj', 'CUACCT_CODE')} AS cap_acc, count(*) AS fills,
  CAST(sum({dec(jstr('pj', 'MATCHED_QTY'), 3)}) AS DECIMAL(38,3)) AS matched_qty,
  CAST(sum({dec(jstr('pj', 'MATCHED_AMT'), 2)}) AS DECIMAL(38,2)) AS matched_amt
FROM parsed WHERE log_type = 'pub1' AND pj IS NOT NULL AND {jstr('pj', 'CUACCT_CODE')} IS NOT NULL
GROUP BY 1"""

FILLS_BY_STOCK_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)},
f AS (SELECT trim({jstr('pj', 'STKBD')}) AS market, {jstr('pj', 'STK_CODE')} AS stk_code,
        {dec(jstr('pj', 'MATCHED_QTY'), 3)} AS q, {dec(jstr('pj', 'MATCHED_AMT'), 2)} AS a
      FROM parsed WHERE log_type = 'pub1' AND pj IS NOT NULL AND {jstr('pj', 'STK_CODE')} IS NOT NULL),
g AS (SELECT market, stk_code, count(*) AS fills, CAST(sum(q) AS DECIMAL(38,3)) AS matched_qty,
        CAST(sum(a) AS DECIMAL(38,2)) AS matched_amt FROM f GROUP BY market, stk_code)
SELECT *, CASE WHEN matched_qty <> 0 THEN CAST(matched_amt AS DOUBLE) / CAST(matched_qty AS DOUBLE) END AS vwap FROM g"""

TOP_ACCOUNTS_SQL = f"""
WITH {parsed(LINES_ONCE_NON_NULL)},
r AS (SELECT CAST(to_timestamp((time_ms + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
        {jstr('pj', '8920')} AS cap_acc, count(DISTINCT message_id) AS requests
      FROM parsed WHERE log_type = 'recv' AND time_ms IS NOT NULL AND {jstr('pj', '8920')} IS NOT NULL
      GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, cap_acc) AS rank FROM r)
SELECT day, CAST(rank AS INTEGER) AS rank, cap_acc, requests FROM k WHERE rank <= 10"""

def lifecycle_sql(requested_qty: bool = False) -> str:
    """Orders with their earliest request, earliest acknowledgement and
    fills; optionally with the request's quantity."""
    qty_field = f", qty := {dec(jstr('pj', '38'), 3)}" if requested_qty else ""
    qty_col = ", r.qty AS requested_qty" if requested_qty else ""
    return f"""
WITH {parsed(LINES_ONCE)},
recv AS (
  SELECT message_id,
    arg_min(struct_pack(ms := time_ms, acc := {jstr('pj', '8920')}, mkt := {jstr('pj', '625')}{qty_field}),
            (time_ms IS NULL, time_ms, source_host, file_path, "position")) AS r
  FROM parsed WHERE log_type = 'recv' GROUP BY message_id),
send AS (
  SELECT message_id,
    arg_min(struct_pack(ms := time_ms, rc := json_extract_string(pj, '$.t0[0]."8817"'),
                        sub := json_extract_string(pj, '$.t1[0]."9107"')),
            (time_ms IS NULL, time_ms, source_host, file_path, "position")) AS s
  FROM parsed WHERE log_type = 'send' GROUP BY message_id),
fills AS (
  SELECT {jstr('pj', 'SUB_ORDER_SN')} AS sub, count(*) AS fill_count,
    sum({dec(jstr('pj', 'MATCHED_QTY'), 3)}) AS filled_qty, min(time_ms) AS first_fill_ms, max(time_ms) AS last_fill_ms
  FROM parsed WHERE log_type = 'pub1' AND pj IS NOT NULL AND {jstr('pj', 'SUB_ORDER_SN')} IS NOT NULL
  GROUP BY 1)
SELECT recv.message_id, r.acc AS cap_acc, r.mkt AS market, r.ms AS request_ms, s.ms AS ack_ms,
  s.rc AS return_code, s.sub AS suborderno, coalesce(f.fill_count, 0) AS fill_count,
  CAST(CASE WHEN f.fill_count IS NULL THEN 0 ELSE f.filled_qty END AS DECIMAL(38,3)) AS filled_qty, f.first_fill_ms, f.last_fill_ms{qty_col}
FROM recv LEFT JOIN send USING (message_id) LEFT JOIN fills f ON f.sub = s.sub"""


ORDER_LIFECYCLE_SQL = lifecycle_sql()

ORDER_FILL_STATUS_SQL = f"""
WITH life AS ({lifecycle_sql(requested_qty=True)})
SELECT message_id, cap_acc, market, CAST(requested_qty AS DECIMAL(38,3)) AS requested_qty, filled_qty,
  CASE WHEN requested_qty > 0 THEN CAST(filled_qty AS DOUBLE) / CAST(requested_qty AS DOUBLE) END AS fill_ratio,
  first_fill_ms - ack_ms AS ack_to_first_fill_ms,
  CASE WHEN return_code IS NOT NULL AND trim(return_code) <> '0' THEN 'rejected'
       WHEN fill_count = 0 THEN 'unfilled'
       WHEN requested_qty IS NOT NULL AND filled_qty >= requested_qty THEN 'filled'
       ELSE 'partial' END AS status
FROM life"""

QUARANTINE_HOURLY_SQL = f"""
WITH q AS ({DECODE_QUARANTINE_SQL})
SELECT strftime(kafka_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour, reason, count(*) AS records
FROM q GROUP BY 1, 2"""

LOG_TYPE_HOURLY_SQL = f"""
WITH {parsed(LINES_ONCE)},
t AS (SELECT strftime(make_timestamp((time_ms + 28800000) * 1000), '%Y-%m-%d %H') AS hour, log_type
      FROM parsed WHERE time_text IS NOT NULL AND time_ms IS NOT NULL)
SELECT hour, log_type, count(*) AS lines FROM t GROUP BY hour, log_type
UNION ALL
SELECT hour, NULL, count(*) FROM t GROUP BY hour"""

CLOCK_SKEW_SQL = f"""
WITH {parsed(LINES_ONCE)},
t AS (SELECT source_host,
        CASE WHEN regexp_full_match(agent_timestamp, '[+-]?[0-9]+') THEN try_cast(agent_timestamp AS BIGINT) END - time_ms AS skew
      FROM (SELECT p.*, (SELECT min(o.agent_timestamp) FROM ods_lines o
                         WHERE o.source_host IS NOT DISTINCT FROM p.source_host AND o.file_path IS NOT DISTINCT FROM p.file_path
                           AND o."position" IS NOT DISTINCT FROM p."position" AND o.log IS NOT DISTINCT FROM p.log) AS agent_timestamp
            FROM parsed p))
SELECT source_host, count(*) AS lines, min(skew) AS min_skew_ms, max(skew) AS max_skew_ms,
  avg(skew) AS avg_skew_ms, count(*) FILTER (WHERE skew > 5000) AS late_lines
FROM t WHERE source_host IS NOT NULL AND skew IS NOT NULL GROUP BY source_host"""

LINE_TIME_PARSE_FAILURES_SQL = f"""
WITH {parsed(LINES_ONCE)}
SELECT source_host, file_path, "position", time_text,
  CASE WHEN length(time_text) > 18 THEN 'extra_digits' ELSE 'invalid_date' END AS reason
FROM parsed
WHERE time_text IS NOT NULL
  AND (length(time_text) > 18 OR try_strptime(time_text, '%Y%m%d %H%M%S%g') IS NULL)"""

RAW_ROW_VALIDATION_SQL = f"""
WITH {parsed('ods_lines')},
f AS (SELECT
  log IS NULL AS null_log,
  source_host IS NULL AS null_source_host,
  NOT coalesce(regexp_full_match(agent_timestamp, '[+-]?[0-9]+') AND try_cast(agent_timestamp AS BIGINT) IS NOT NULL, false) AS bad_agent_timestamp,
  log IS NOT NULL AND time_text IS NULL AS no_header,
  time_text IS NOT NULL AND time_ms IS NULL AS bad_time,
  coalesce(log_type IN ('recv', 'send', 'pub1'), false) AND pj IS NULL AS bad_payload
  FROM parsed),
n AS (SELECT count(*) AS total FROM f)
SELECT rule, rows, CASE WHEN total > 0 THEN rows / total ELSE 0.0 END AS share FROM (
  SELECT 'null_log' AS rule, count(*) FILTER (WHERE null_log) AS rows FROM f
  UNION ALL SELECT 'null_source_host', count(*) FILTER (WHERE null_source_host) FROM f
  UNION ALL SELECT 'bad_agent_timestamp', count(*) FILTER (WHERE bad_agent_timestamp) FROM f
  UNION ALL SELECT 'no_header', count(*) FILTER (WHERE no_header) FROM f
  UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE bad_time) FROM f
  UNION ALL SELECT 'bad_payload', count(*) FILTER (WHERE bad_payload) FROM f
), n"""

ORDER_EVENTS_BY_BOARD_SQL = f"""
WITH {parsed('ods_lines')},
e AS (SELECT log_type, trim(CASE log_type WHEN 'recv' THEN {jstr('pj', '625')} WHEN 'pub1' THEN {jstr('pj', 'STKBD')} END) AS market FROM parsed)
SELECT b.exchange, b.board_name, e.log_type, count(*) AS events
FROM e LEFT JOIN market_boards b ON b.market = e.market
GROUP BY 1, 2, 3"""

COLLECTOR_INDEX_GAPS_SQL = """
WITH v AS (SELECT DISTINCT source_host, try_cast("index" AS BIGINT) AS idx FROM ods_lines
           WHERE source_host IS NOT NULL AND regexp_full_match("index", '[0-9]+')),
p AS (SELECT source_host, lag(idx) OVER (PARTITION BY source_host ORDER BY idx) AS a, idx AS b FROM v WHERE idx IS NOT NULL)
SELECT source_host, a AS after_index, b AS next_index, b - a - 1 AS missing FROM p WHERE b - a > 1"""

FILE_POSITION_GAPS_SQL = """
WITH v AS (SELECT DISTINCT source_host, file_path, try_cast("position" AS BIGINT) AS pos, log FROM ods_lines
           WHERE source_host IS NOT NULL AND file_path IS NOT NULL AND log IS NOT NULL
             AND regexp_full_match("position", '[0-9]+')),
p AS (SELECT source_host, file_path, pos, pos + strlen(log) AS expected_next,
        lead(pos) OVER (PARTITION BY source_host, file_path ORDER BY pos, log) AS next_position
      FROM v WHERE pos IS NOT NULL)
SELECT * FROM p WHERE next_position IS NOT NULL AND next_position <> expected_next"""

HOST_ACTIVITY_SESSIONS_SQL = """
WITH t AS (SELECT source_host, try_cast(agent_timestamp AS BIGINT) AS ms FROM ods_lines
           WHERE source_host IS NOT NULL AND regexp_full_match(agent_timestamp, '[+-]?[0-9]+')),
g AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY source_host ORDER BY ms) <= 300000 THEN 0 ELSE 1 END AS new_s
      FROM t WHERE ms IS NOT NULL),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY source_host ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source_host, min(ms) AS session_start, max(ms) AS session_end, count(*) AS lines
FROM s GROUP BY source_host, sid"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT "index", agent_timestamp,
  CASE WHEN regexp_full_match(agent_timestamp, '[+-]?[0-9]+')
        AND try_cast(agent_timestamp AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
       THEN make_timestamp(try_cast(agent_timestamp AS BIGINT) * 1000) END AS agent_ts
FROM ods_lines"""

EPOCH_TO_TEXT_SQL = """
WITH t AS (
  SELECT "index", agent_timestamp,
    CASE WHEN regexp_full_match(agent_timestamp, '[+-]?[0-9]+')
          AND try_cast(agent_timestamp AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamp((try_cast(agent_timestamp AS BIGINT) + 28800000) * 1000) END AS w
  FROM ods_lines)
SELECT "index", agent_timestamp,
  strftime(w, '%Y%m%d %H%M%S%g') AS t_spaced, strftime(w, '%Y%m%d%H%M%S%g') AS t_compact,
  strftime(w, '%Y%m%d-%H%M%S%g') AS t_dash, strftime(w, '%Y-%m-%d %H:%M:%S.%g') AS t_iso,
  strftime(w, '%Y%m%d%H%M%S') AS t_seconds
FROM t"""

RUN_TIME_STAMP_SQL = """SELECT "index", '2024-03-15 15:00:00.123' AS stamped FROM ods_lines"""

TEXT_TO_EPOCH_SQL = r"""
WITH t AS (SELECT "index", nullif(regexp_extract(log, '\[(\d{8} \d{9,})', 1), '') AS log_time FROM ods_lines)
SELECT "index", log_time,
  CASE WHEN regexp_full_match(log_time, '\d{8} \d{9}')
       THEN epoch_ms(try_strptime(log_time, '%Y%m%d %H%M%S%g')) - 28800000 END AS time_ms,
  CASE WHEN regexp_full_match(log_time, '\d{8} \d{9}')
       THEN epoch_ms(try_strptime(replace(log_time, ' ', ''), '%Y%m%d%H%M%S%g')) - 28800000 END AS time_ms_compact
FROM t"""

STREAM_PREVIEW_SQL = r"""
SELECT "index", nullif(regexp_extract(log, '\[(\d{8} \d{9,})', 1), '') AS log_time FROM ods_lines
WHERE source_host = (SELECT min(source_host) FROM ods_lines)"""

ROW_PROCESS_SQL = f"""
WITH {parsed('ods_lines')}
SELECT "index", f.field, f.value FROM parsed,
  (VALUES ('time', 1), ('peer', 2), ('log_type', 3), ('function_no', 4), ('message_id', 5)) f0(field, k),
  LATERAL (SELECT f0.field AS field,
           CASE f0.k WHEN 1 THEN time_text WHEN 2 THEN peer WHEN 3 THEN log_type
                     WHEN 4 THEN function_no ELSE message_id END AS value) f
WHERE time_text IS NOT NULL"""

ORACLE_SQL: dict[str, str] = {
    "envelope_decode": ENVELOPE_DECODE_SQL,
    "raw_project": RAW_PROJECT_SQL,
    "log_time_extract": LOG_TIME_EXTRACT_SQL,
    "refine_log_times": REFINE_LOG_TIMES_SQL,
    "log_header_parse": LOG_HEADER_PARSE_SQL,
    "order_events": ORDER_EVENTS_SQL,
    "refine_order_events": REFINE_ORDER_EVENTS_SQL,
    "partitioned_append": PARTITIONED_APPEND_SQL,
    "regex_columns": REGEX_COLUMNS_SQL,
    "schema_conform": SCHEMA_CONFORM_SQL,
    "stream_sql": ODS_ALL_SQL,
    "table_tail": ODS_ALL_SQL,
    "ingest_topic_to_raw": INGEST_SQL,
    "reset_and_reload_raw": INGEST_SQL,
    "table_reset": INGEST_SQL,
    "named_source_insert": INGEST_SQL,
    "resume_ingest_after_stop": RESUME_INGEST_SQL,
    "decode_quarantine": DECODE_QUARANTINE_SQL,
    "topic_scan": TOPIC_SCAN_SQL,
    "message_dedup": MESSAGE_DEDUP_SQL,
    "raw_merge_new_messages": RAW_MERGE_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "topic_partition_skew": TOPIC_PARTITION_SKEW_SQL,
    "host_share": HOST_SHARE_SQL,
    "envelope_unknown_keys": ENVELOPE_UNKNOWN_KEYS_SQL,
    "late_message_report": LATE_MESSAGE_SQL,
    "silent_hosts": SILENT_HOSTS_SQL,
    "host_minute_counts": HOST_MINUTE_COUNTS_SQL,
    "host_sliding_rates": HOST_SLIDING_RATES_SQL,
    "keyed_count_state": KEYED_COUNT_STATE_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "offset_rewinds": OFFSET_REWINDS_SQL,
    "raw_table_as_of": RAW_TABLE_AS_OF_SQL,
    "refine_after_commit": REFINE_AFTER_COMMIT_SQL,
    "lake_rebuild": LAKE_REBUILD_SQL,
    "ack_timeout_alerts": ACK_TIMEOUT_ALERTS_SQL,
    "table_tail_from": TABLE_TAIL_FROM_SQL,
    "commit_ancestry": COMMIT_ANCESTRY_SQL,
    "commit_freshness": COMMIT_FRESHNESS_SQL,
    "ack_latency": ACK_LATENCY_SQL,
    "rejected_requests": REJECTED_REQUESTS_SQL,
    "rejection_rates": REJECTION_RATES_SQL,
    "send_result_rows": SEND_RESULT_ROWS_SQL,
    "payload_quantity_decimal": PAYLOAD_QUANTITY_SQL,
    "fills_by_account": FILLS_BY_ACCOUNT_SQL,
    "fills_by_stock": FILLS_BY_STOCK_SQL,
    "top_accounts_by_requests": TOP_ACCOUNTS_SQL,
    "order_lifecycle": ORDER_LIFECYCLE_SQL,
    "order_fill_status": ORDER_FILL_STATUS_SQL,
    "quarantine_hourly": QUARANTINE_HOURLY_SQL,
    "log_type_hourly_counts": LOG_TYPE_HOURLY_SQL,
    "clock_skew_by_host": CLOCK_SKEW_SQL,
    "line_time_parse_failures": LINE_TIME_PARSE_FAILURES_SQL,
    "raw_row_validation": RAW_ROW_VALIDATION_SQL,
    "order_events_by_board": ORDER_EVENTS_BY_BOARD_SQL,
    "collector_index_gaps": COLLECTOR_INDEX_GAPS_SQL,
    "file_position_gaps": FILE_POSITION_GAPS_SQL,
    "host_activity_sessions": HOST_ACTIVITY_SESSIONS_SQL,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP_SQL,
    "epoch_to_text": EPOCH_TO_TEXT_SQL,
    "run_time_stamp": RUN_TIME_STAMP_SQL,
    "text_to_epoch": TEXT_TO_EPOCH_SQL,
    "stream_preview": STREAM_PREVIEW_SQL,
    "row_process": ROW_PROCESS_SQL,
}
