"""Expected results stated as SQL (DuckDB dialect) for the jobs in ``queries``.

The counting COMMIT of a transaction is its first by (ts_ms, uid); rows of the request log that
are tied on both count as one that writes the keys of all.

Each constant is a self-contained query over views named after the tables
(``requests``, ``accounts`` ...).  The validators are restated as a serial loop
(a recursive CTE that judges one transaction per step and carries the last-write
index as a map), an independent model of the commit rule that the Spark jobs,
which iterate to a fixed point instead, must agree with.  Tests run both and
compare.  Jobs whose output contains minted ids have no entry here.
"""

from __future__ import annotations

CLEAN_REQUESTS = """
clean AS (
  SELECT DISTINCT * FROM requests
  WHERE type IN ('READ', 'COMMIT', 'UNKNOWN')
    AND NOT ((type = 'READ' AND writes IS NOT NULL)
          OR (type = 'COMMIT' AND read_keys IS NOT NULL)
          OR (type = 'UNKNOWN' AND (read_keys IS NOT NULL OR writes IS NOT NULL)))
    AND NOT coalesce(list_bool_or(list_transform(read_keys, lambda k: k IS NULL)), false)
    AND NOT coalesce(list_bool_or(list_transform(writes, lambda w: w.key IS NULL)), false)),
named AS (SELECT * FROM clean WHERE txn_id IS NOT NULL AND txn_id <> '')
"""

READ_REQUESTS = f"WITH {CLEAN_REQUESTS} SELECT * FROM clean"

READ_ACCOUNTS = "SELECT key, amount, version, CAST(NULL AS BIGINT) AS last_write FROM accounts"

QUARANTINE_INVALID_REQUESTS = """
SELECT * FROM (
  SELECT DISTINCT *,
    CASE
      WHEN type IS NULL OR type NOT IN ('READ', 'COMMIT', 'UNKNOWN') THEN 'bad_type'
      WHEN (type = 'READ' AND writes IS NOT NULL)
        OR (type = 'COMMIT' AND read_keys IS NOT NULL)
        OR (type = 'UNKNOWN' AND (read_keys IS NOT NULL OR writes IS NOT NULL)) THEN 'payload_mismatch'
      WHEN coalesce(list_bool_or(list_transform(read_keys, lambda k: k IS NULL)), false)
        OR coalesce(list_bool_or(list_transform(writes, lambda w: w.key IS NULL)), false) THEN 'null_key'
    END AS reason
  FROM requests) WHERE reason IS NOT NULL
"""

DEDUPE_REQUESTS = """
SELECT uid, request_uid, response_host, response_port, txn_id, type, read_keys, writes, ts_ms,
       count(*) AS copies
FROM requests GROUP BY ALL
"""

ROUTE_REQUESTS = f"""
WITH {CLEAN_REQUESTS}
SELECT uid, request_uid, txn_id, type, ts_ms,
       CASE WHEN read_keys IS NOT NULL THEN 'read' ELSE 'other' END AS route
FROM clean
"""

LATE_READS = f"""
WITH {CLEAN_REQUESTS},
first_commit AS (SELECT txn_id, min(ts_ms) AS commit_ms FROM named WHERE type = 'COMMIT' GROUP BY txn_id)
SELECT r.txn_id, r.uid, r.request_uid, r.read_keys, r.ts_ms AS read_ms, f.commit_ms
FROM named r JOIN first_commit f ON r.txn_id = f.txn_id
WHERE r.type = 'READ' AND r.ts_ms > f.commit_ms
"""

ABANDONED_TRANSACTIONS = f"""
WITH {CLEAN_REQUESTS}
SELECT txn_id,
       count(*) FILTER (WHERE type = 'READ') AS reads,
       min(ts_ms) FILTER (WHERE type = 'READ') AS first_read_ms,
       max(ts_ms) FILTER (WHERE type = 'READ') AS last_read_ms,
       coalesce(list_sort(list_distinct(flatten(
         list(read_keys) FILTER (WHERE type = 'READ' AND read_keys IS NOT NULL)))), []::VARCHAR[]) AS keys
FROM named GROUP BY txn_id
HAVING count(*) FILTER (WHERE type = 'READ') > 0 AND count(*) FILTER (WHERE type = 'COMMIT') = 0
"""

DUPLICATE_COMMITS = f"""
WITH {CLEAN_REQUESTS}
SELECT * FROM (
  SELECT txn_id, uid, request_uid, ts_ms AS commit_ms,
         first_value(ts_ms) OVER w AS first_commit_ms,
         CAST(row_number() OVER w AS INTEGER) AS position
  FROM named WHERE type = 'COMMIT'
  WINDOW w AS (PARTITION BY txn_id ORDER BY ts_ms, uid))
WHERE position >= 2
"""

DISTINCT_KEYS = f"""
WITH {CLEAN_REQUESTS},
touched AS (
  SELECT DISTINCT unnest(CASE WHEN type = 'READ' THEN read_keys
                              WHEN type = 'COMMIT' THEN list_transform(writes, lambda w: w.key) END) AS key
  FROM clean)
SELECT key, amount, version FROM accounts WHERE key IN (SELECT key FROM touched)
"""

ACCESSES = """
accesses AS (
  SELECT ts_ms, unnest(read_keys) AS key, false AS is_write FROM clean WHERE type = 'READ'
  UNION ALL
  SELECT ts_ms, unnest(list_transform(writes, lambda w: w.key)) AS key, true AS is_write
  FROM clean WHERE type = 'COMMIT')
"""

ENDPOINT_LOAD = f"""
WITH {CLEAN_REQUESTS}
SELECT response_host || ':' || CAST(response_port AS VARCHAR) AS endpoint,
       (ts_ms // 60000) * 60000 AS minute_ms,
       count(*) AS requests,
       count(*) FILTER (WHERE type = 'READ') AS reads,
       count(*) FILTER (WHERE type = 'COMMIT') AS commits,
       count(*) FILTER (WHERE type = 'UNKNOWN') AS unknown
FROM clean GROUP BY ALL
"""

HOT_KEYS = f"""
WITH {CLEAN_REQUESTS}, {ACCESSES},
per_key AS (
  SELECT key, count(*) AS accesses, count(*) FILTER (WHERE NOT is_write) AS reads,
         count(*) FILTER (WHERE is_write) AS writes
  FROM accesses GROUP BY key)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY accesses DESC, key) AS INTEGER) AS rank, key, accesses, reads, writes
  FROM per_key)
WHERE rank <= 20
"""

LAST_WRITES = "SELECT key, max(version) AS last_write FROM applied_writes GROUP BY key"

AUDIT_VERSIONS = """
WITH d AS (SELECT DISTINCT * FROM applied_writes),
x AS (SELECT *, max(version) OVER (PARTITION BY key ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM d)
SELECT seq, key, version, previous_max,
       CASE WHEN version <= 0 THEN 'non_positive' ELSE 'not_increasing' END AS kind
FROM x WHERE version <= 0 OR (previous_max IS NOT NULL AND version <= previous_max)
"""

STORE_CANDIDATES = """
candidates AS (
  SELECT key, amount, version, 0 AS prio, -9223372036854775808 AS seq FROM accounts
  UNION ALL
  SELECT key, amount, version, 1 AS prio, seq FROM (SELECT DISTINCT * FROM applied_writes))
"""

APPLY_WRITE_LOG = f"""
WITH {STORE_CANDIDATES}
SELECT key, arg_max(amount, (version, prio, seq)) AS amount, max(version) AS version,
       max(version) FILTER (WHERE prio = 1) AS last_write
FROM candidates GROUP BY key
"""

ACCOUNT_BALANCES_ASOF = f"""
WITH {STORE_CANDIDATES}
SELECT key, arg_max(amount, (version, prio, seq)) AS amount, max(version) AS version
FROM candidates WHERE version <= 1772420400000 GROUP BY key
"""

COMPACT_WRITE_LOG = """
WITH d AS (SELECT DISTINCT * FROM applied_writes),
h AS (SELECT max(version) - 3600000 AS horizon FROM d),
r AS (SELECT d.*, row_number() OVER (PARTITION BY key, version > horizon ORDER BY version DESC, seq DESC) AS place, version > horizon AS recent
      FROM d, h)
SELECT seq, key, amount, version, txn_id FROM r WHERE recent OR place = 1
"""

TRACE_TOTAL_DRIFT = """
WITH d AS (SELECT DISTINCT * FROM applied_writes),
log AS (
  SELECT seq, key, amount, version, txn_id FROM d
  UNION ALL SELECT -1, key, amount, version, NULL FROM accounts),
x AS (
  SELECT *, max({'v': version, 's': seq, 'a': amount})
              OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM log),
c AS (SELECT seq, txn_id, CASE WHEN b IS NULL THEN amount WHEN version >= b.v THEN amount - b.a ELSE 0.0 END AS change FROM x),
t AS (SELECT *, sum(change) OVER (ORDER BY seq RANGE UNBOUNDED PRECEDING) AS total FROM c)
SELECT txn_id, min(seq) AS first_seq, max(seq) AS last_seq, sum(change) AS net_change, arg_max(total, seq) AS total_after
FROM t WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING abs(sum(change)) > 1e-4
"""

CONSISTENCY_AUDIT = """
SELECT coalesce(sum(amount), 0.0) AS total_amount, count(*) AS row_count,
       abs(coalesce(sum(amount), 0.0) - 0.0) <= 1e-4 AS balanced
FROM accounts
"""

KEPT_TRANSFERS = "kept AS (SELECT DISTINCT * FROM transfers WHERE source <> target)"

TRANSFER_WRITES = f"""
WITH {KEPT_TRANSFERS}
SELECT k.txn_id, k.source, k.target,
       coalesce(a.amount, 0.0) - k.amount AS source_value,
       coalesce(b.amount, 0.0) + k.amount AS target_value
FROM kept k LEFT JOIN accounts a ON a.key = k.source LEFT JOIN accounts b ON b.key = k.target
"""

SETTLE_TRANSFER_BALANCES = f"""
WITH {KEPT_TRANSFERS},
legs AS (SELECT source AS key, -amount AS delta FROM kept UNION ALL SELECT target AS key, amount FROM kept),
moved AS (SELECT key, sum(delta) AS moved FROM legs GROUP BY key)
SELECT coalesce(a.key, m.key) AS key, coalesce(a.amount, 0.0) + coalesce(m.moved, 0.0) AS amount
FROM accounts a FULL OUTER JOIN moved m ON a.key = m.key
"""

AUDIT_SETTLED_CONSERVATION = f"""
WITH settled AS ({SETTLE_TRANSFER_BALANCES}),
o AS (SELECT coalesce(sum(amount), 0.0) AS opening_total FROM accounts),
c AS (SELECT coalesce(sum(amount), 0.0) AS closing_total FROM settled)
SELECT opening_total, closing_total, closing_total - opening_total AS difference,
       abs(closing_total - opening_total) <= 1e-4 AS balanced
FROM o, c
"""

ATTEMPT_OUTCOMES = """
outcomes AS (
  SELECT transfer_id,
         count(DISTINCT attempt) AS attempts,
         count(*) FILTER (WHERE status = 412) AS rejections,
         count(*) FILTER (WHERE status IS NULL) AS timeouts,
         coalesce(bool_or(status = 200), false) AS committed,
         arg_min(end_ms, attempt) FILTER (WHERE status = 200) AS committed_at_ms,
         arg_min(end_ms, attempt) FILTER (WHERE status = 200) - arg_min(start_ms, attempt) AS latency_ms
  FROM (SELECT DISTINCT * FROM attempts) GROUP BY transfer_id)
"""

TRANSFER_OUTCOMES = f"""
WITH {ATTEMPT_OUTCOMES}
SELECT transfer_id, attempts, rejections, timeouts, committed, latency_ms FROM outcomes
"""

DOUBLE_APPLIED_TRANSFERS = """
WITH d AS (SELECT DISTINCT * FROM attempts),
f AS (SELECT transfer_id,
             min(attempt) FILTER (WHERE status = 200) AS committed_attempt,
             max(attempt) FILTER (WHERE status = 200) AS last_ok,
             min(attempt) FILTER (WHERE status IS NULL) AS first_timeout
      FROM d GROUP BY transfer_id)
SELECT d.transfer_id,
       count(*) FILTER (WHERE d.status IS NULL AND d.attempt < f.committed_attempt) AS timed_out,
       CAST(f.committed_attempt AS INTEGER) AS committed_attempt
FROM d JOIN f ON d.transfer_id = f.transfer_id
WHERE f.first_timeout < f.last_ok
GROUP BY d.transfer_id, f.committed_attempt
"""

THROUGHPUT_STATS = """
WITH d AS (SELECT DISTINCT * FROM attempts WHERE status IN (200, 412)),
s AS (SELECT (end_ms - end_ms % 5000) - 5000 * i AS window_start, status FROM d, range(0, 6) t(i))
SELECT window_start,
       count(*) FILTER (WHERE status = 200) / 30.0::DOUBLE AS committed_per_sec,
       count(*) FILTER (WHERE status = 412) / 30.0::DOUBLE AS rejected_per_sec
FROM s GROUP BY window_start
"""


def _snapshot_quantile(q: float, name: str) -> str:
    """Snapshot-rule quantile over ranked rows (x, rn, n) of one group."""
    p = f"({q}::DOUBLE * (n + 1))"
    return f"""
       CASE WHEN {p} < 1 THEN max(x) FILTER (WHERE rn = 1)
            WHEN {p} >= n THEN max(x) FILTER (WHERE rn = n)
            ELSE max(x) FILTER (WHERE rn = CAST(floor({p}) AS BIGINT))
               + ({p} - floor({p})) * (max(x) FILTER (WHERE rn = CAST(floor({p}) AS BIGINT) + 1)
                                        - max(x) FILTER (WHERE rn = CAST(floor({p}) AS BIGINT)))
       END AS {name}"""


LATENCY_STATS = f"""
WITH {ATTEMPT_OUTCOMES},
s AS (SELECT (committed_at_ms - committed_at_ms % 5000) - 5000 * i AS window_start, latency_ms AS x
      FROM outcomes, range(0, 6) t(i) WHERE committed),
r AS (SELECT window_start, x,
             row_number() OVER (PARTITION BY window_start ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY window_start) AS n FROM s)
SELECT window_start, count(*) AS transfers, avg(x) AS latency_mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(x) END AS latency_stddev,
       {_snapshot_quantile(0.5, "latency_p50")},
       {_snapshot_quantile(0.99, "latency_p99")},
       {_snapshot_quantile(0.999, "latency_p999")}
FROM r GROUP BY window_start, n
"""

TRANSFER_LOAD_REPORT = f"""
WITH l AS ({LATENCY_STATS}), t AS ({THROUGHPUT_STATS})
SELECT coalesce(t.window_start, l.window_start) AS window_start,
       coalesce(t.committed_per_sec, 0.0) AS committed_per_sec,
       coalesce(t.rejected_per_sec, 0.0) AS rejected_per_sec,
       coalesce(l.transfers, 0) AS transfers,
       l.latency_mean, l.latency_stddev, l.latency_p50, l.latency_p99, l.latency_p999
FROM t FULL OUTER JOIN l ON t.window_start = l.window_start
"""

MATCHES = f"""
{CLEAN_REQUESTS},
sent AS (
  SELECT request_uid, ts_ms AS sent_ms, min(response_host || ':' || CAST(response_port AS VARCHAR)) AS endpoint
  FROM clean
  WHERE request_uid IS NOT NULL AND request_uid <> '' AND type IN ('READ', 'COMMIT')
  GROUP BY request_uid, ts_ms),
cand AS (
  SELECT s.*, r.arrival_ms, r.status FROM sent s LEFT JOIN received_responses r
    ON r.request_uid = s.request_uid AND r.arrival_ms BETWEEN s.sent_ms AND s.sent_ms + 20000),
matches AS (
  SELECT request_uid, sent_ms, endpoint,
         min(arrival_ms) AS response_ms,
         arg_min(status, (arrival_ms, status)) FILTER (WHERE arrival_ms IS NOT NULL) AS status,
         min(arrival_ms) - sent_ms AS latency_ms,
         min(arrival_ms) IS NULL AS timed_out
  FROM cand GROUP BY request_uid, sent_ms, endpoint)
"""

MATCH_RESPONSES = f"WITH {MATCHES} SELECT * FROM matches"

ORPHAN_RESPONSES = f"""
WITH {MATCHES},
used AS (SELECT DISTINCT request_uid, response_ms AS arrival_ms, status FROM matches WHERE NOT timed_out),
rc AS (SELECT *, row_number() OVER (PARTITION BY request_uid, arrival_ms, status ORDER BY endpoint, txn_id) AS cp
       FROM received_responses),
orphans AS (
  SELECT rc.* FROM rc LEFT JOIN used u
    ON u.request_uid = rc.request_uid AND u.arrival_ms = rc.arrival_ms AND u.status = rc.status
  WHERE NOT (u.request_uid IS NOT NULL AND rc.cp = 1))
SELECT o.request_uid, o.endpoint, o.status, o.arrival_ms,
       CASE WHEN NOT EXISTS (SELECT 1 FROM matches m WHERE m.request_uid = o.request_uid) THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM matches m WHERE m.request_uid = o.request_uid AND NOT m.timed_out
                         AND o.arrival_ms BETWEEN m.sent_ms AND m.sent_ms + 20000) THEN 'repeat'
            ELSE 'late' END AS kind
FROM orphans o
"""

RESPONSE_LATENCY_BY_ENDPOINT = f"""
WITH {MATCHES},
counts AS (SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE timed_out) AS timeouts
           FROM matches GROUP BY endpoint),
r AS (SELECT endpoint, latency_ms AS x,
             row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY endpoint) AS n
      FROM matches WHERE NOT timed_out),
q AS (SELECT endpoint,
             {_snapshot_quantile(0.5, "latency_p50")},
             {_snapshot_quantile(0.99, "latency_p99")}
      FROM r GROUP BY endpoint, n)
SELECT c.endpoint, c.requests, c.timeouts, q.latency_p50, q.latency_p99
FROM counts c LEFT JOIN q ON c.endpoint = q.endpoint
"""

ENVELOPE_TRANSACTIONS = """
env AS (SELECT DISTINCT * FROM envelopes),
counting AS (
  SELECT txn_id, min(ts_ms) AS commit_ms, arg_min(uid, (ts_ms, uid)) AS commit_uid,
         arg_min_null(key_values, (ts_ms, uid, request_uid IS NOT NULL, coalesce(request_uid, ''), key_values)) AS commit_kv
  FROM env WHERE type = 'COMMIT' GROUP BY txn_id),
read_entries AS (
  SELECT e.txn_id, unnest(e.key_values) AS kv FROM env e JOIN counting c ON e.txn_id = c.txn_id
  WHERE e.type = 'READ' AND e.ts_ms <= c.commit_ms),
reads AS (SELECT txn_id, kv.key AS key, kv.ts AS version FROM read_entries),
writes AS (SELECT DISTINCT txn_id, unnest(list_transform(commit_kv, lambda e: e.key)) AS key FROM counting),
lw AS (SELECT key, max(version) AS last_write FROM applied_writes GROUP BY key)
"""

CHECK_READS = f"""
WITH {ENVELOPE_TRANSACTIONS}
SELECT r.txn_id, r.key, r.version, lw.last_write,
       lw.last_write IS NULL OR r.version = lw.last_write AS ok
FROM (SELECT DISTINCT * FROM reads) r LEFT JOIN lw ON r.key = lw.key
"""

CHECK_WRITES = f"""
WITH {ENVELOPE_TRANSACTIONS}
SELECT w.txn_id, w.key, c.commit_ms, lw.last_write,
       lw.last_write IS NULL OR c.commit_ms > lw.last_write AS ok
FROM writes w JOIN counting c ON w.txn_id = c.txn_id LEFT JOIN lw ON w.key = lw.key
"""

VALIDATE_AGAINST_SNAPSHOT = f"""
WITH {ENVELOPE_TRANSACTIONS},
rb AS (SELECT r.txn_id, bool_or(lw.last_write IS NOT NULL AND r.version <> lw.last_write) AS bad, count(*) AS n
       FROM reads r LEFT JOIN lw ON r.key = lw.key GROUP BY r.txn_id),
wb AS (SELECT w.txn_id, bool_or(lw.last_write IS NOT NULL AND c.commit_ms <= lw.last_write) AS bad
       FROM writes w JOIN counting c ON w.txn_id = c.txn_id LEFT JOIN lw ON w.key = lw.key GROUP BY w.txn_id)
SELECT c.txn_id, c.commit_ms,
       CASE WHEN coalesce(rb.n, 0) > 0 AND NOT rb.bad AND NOT coalesce(wb.bad, false) THEN 200 ELSE 412 END AS status,
       CASE WHEN coalesce(rb.n, 0) = 0 THEN 'no_read' WHEN rb.bad THEN 'stale_read'
            WHEN coalesce(wb.bad, false) THEN 'write_conflict' END AS reason
FROM counting c LEFT JOIN rb ON c.txn_id = rb.txn_id LEFT JOIN wb ON c.txn_id = wb.txn_id
"""


def _serial_judge(ordered: str, read_ok: str, seed_map: str) -> str:
    """A recursive CTE ``sim`` judging the rows of ``ordered`` (n, txn_id, c, rd, wk,
    forced) one at a time; ``s`` maps each key to its last accepted commit time."""
    return f"""
sim(n, s, txn_id, status, reason) AS (
  SELECT 0, {seed_map}, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR
  UNION ALL
  SELECT n,
         CASE WHEN ok THEN map_concat(s, map_from_entries(list_transform(wk, lambda k: {{'key': k, 'value': c}})))
              ELSE s END,
         txn_id,
         CASE WHEN ok THEN 200 ELSE 412 END,
         CASE WHEN forced IS NOT NULL THEN forced WHEN NOT has_read THEN 'no_read'
              WHEN NOT reads_ok THEN 'stale_read' WHEN NOT writes_ok THEN 'write_conflict' END
  FROM (
    SELECT *, forced IS NULL AND has_read AND reads_ok AND writes_ok AS ok FROM (
      SELECT t.n, sim.s, t.txn_id, t.c, t.wk, t.forced,
             len(t.rd) > 0 AS has_read,
             coalesce(list_bool_and(list_transform(t.rd, lambda e: sim.s[e.key] IS NULL OR {read_ok})), true)
               AS reads_ok,
             coalesce(list_bool_and(list_transform(t.wk, lambda k: sim.s[k] IS NULL OR sim.s[k] < t.c)), true)
               AS writes_ok
      FROM sim JOIN {ordered} t ON t.n = sim.n + 1)))
"""


def _request_log_verdicts(ttl_ms: int | None, lag_ms: int = 0) -> str:
    forced = (
        f"CASE WHEN g.first_read IS NOT NULL AND g.c - g.first_read > {ttl_ms} THEN 'expired' END"
        if ttl_ms is not None
        else "NULL::VARCHAR"
    )
    return f"""
WITH RECURSIVE {CLEAN_REQUESTS},
counting AS (
  SELECT txn_id, any_value(ts_ms) AS c, any_value(uid) AS cuid, flatten(list(coalesce(writes, []))) AS w
  FROM (SELECT *, rank() OVER (PARTITION BY txn_id ORDER BY ts_ms, uid) AS place FROM named WHERE type = 'COMMIT')
  WHERE place = 1 GROUP BY txn_id),
gathered AS (
  SELECT k.txn_id, k.c, k.cuid,
         coalesce(flatten(list(list_transform(n.read_keys, lambda x: {{'key': x, 'r': n.ts_ms}}))
                  FILTER (WHERE n.type = 'READ' AND n.ts_ms <= k.c AND n.read_keys IS NOT NULL)),
                  []) AS rd,
         coalesce(list_distinct(list_transform(k.w, lambda e: e.key)), []::VARCHAR[]) AS wk,
         min(n.ts_ms) FILTER (WHERE n.type = 'READ') AS first_read
  FROM counting k JOIN named n ON n.txn_id = k.txn_id
  GROUP BY k.txn_id, k.c, k.cuid, k.w),
ordered AS (
  SELECT row_number() OVER (ORDER BY g.c, g.txn_id) AS n, g.txn_id, g.c, g.rd, g.wk, {forced} AS forced
  FROM gathered g),
{_serial_judge("ordered", f"sim.s[e.key] < e.r - {lag_ms}", "map([]::VARCHAR[], []::BIGINT[])")}
SELECT CASE WHEN c.txn_id IS NULL OR c.txn_id = '' THEN NULL ELSE c.txn_id END AS txn_id,
       c.uid, c.request_uid, c.ts_ms AS commit_ms,
       CASE WHEN c.txn_id IS NULL OR c.txn_id = '' THEN 412
            WHEN c.ts_ms = g.c AND c.uid = g.cuid THEN s.status ELSE 412 END AS status,
       CASE WHEN c.txn_id IS NULL OR c.txn_id = '' THEN 'no_read'
            WHEN c.ts_ms = g.c AND c.uid = g.cuid THEN s.reason ELSE 'duplicate_commit' END AS reason
FROM clean c LEFT JOIN gathered g ON c.txn_id = g.txn_id LEFT JOIN sim s ON s.txn_id = c.txn_id
WHERE c.type = 'COMMIT'
"""


VALIDATE_REQUEST_LOG = _request_log_verdicts(None)
VALIDATE_WITH_TTL = _request_log_verdicts(3_600_000)
VALIDATE_STREAM_WITH_TTL = VALIDATE_WITH_TTL.replace("FROM requests", "FROM busy_requests")
VALIDATE_REQUEST_LOG_LAGGED = _request_log_verdicts(None, 100).replace("FROM requests", "FROM busy_requests")

AUDIT_CLIENT_VERDICTS = f"""
WITH v AS ({VALIDATE_REQUEST_LOG}), m AS ({MATCH_RESPONSES}),
x AS (SELECT v.*, m.status AS told FROM v LEFT JOIN m ON m.request_uid = v.request_uid AND m.sent_ms = v.commit_ms
      WHERE v.request_uid <> ''),
f AS (SELECT *, CASE WHEN status = 412 AND told = 200 THEN 'false_accept' WHEN status = 200 AND told IS NULL THEN 'unconfirmed'
                     WHEN status = 200 AND told <> 200 THEN 'false_reject' END AS finding FROM x)
SELECT * FROM f WHERE finding IS NOT NULL
"""

REJECTION_REASONS = f"""
WITH v AS ({VALIDATE_REQUEST_LOG})
SELECT status, coalesce(reason, 'accepted') AS reason, count(*) AS commits,
       count(*) / (SELECT count(*) FROM v)::DOUBLE AS share
FROM v GROUP BY ALL
"""


def _envelope_verdicts(seeded: bool) -> str:
    seed = (
        "(SELECT coalesce(map_from_entries(list({'key': key, 'value': last_write})), "
        "map([]::VARCHAR[], []::BIGINT[])) FROM lw)"
        if seeded
        else "map([]::VARCHAR[], []::BIGINT[])"
    )
    return f"""
WITH RECURSIVE {ENVELOPE_TRANSACTIONS},
gathered AS (
  SELECT c.txn_id, c.commit_ms AS c, c.commit_uid AS cuid,
         coalesce((SELECT list({{'key': r.key, 'v': r.version}}) FROM reads r WHERE r.txn_id = c.txn_id), [])
           AS rd,
         coalesce((SELECT list(w.key) FROM writes w WHERE w.txn_id = c.txn_id), []::VARCHAR[]) AS wk
  FROM counting c),
ordered AS (
  SELECT row_number() OVER (ORDER BY c, txn_id) AS n, txn_id, c, rd, wk, NULL::VARCHAR AS forced FROM gathered),
{_serial_judge("ordered", "sim.s[e.key] = e.v", seed)}
SELECT e.txn_id, e.uid, e.request_uid, e.ts_ms AS commit_ms,
       CASE WHEN e.ts_ms = g.c AND e.uid = g.cuid THEN s.status ELSE 412 END AS status,
       CASE WHEN e.ts_ms = g.c AND e.uid = g.cuid THEN s.reason ELSE 'duplicate_commit' END AS reason
FROM (SELECT DISTINCT txn_id, uid, request_uid, ts_ms FROM env WHERE type = 'COMMIT') e
LEFT JOIN gathered g ON e.txn_id = g.txn_id LEFT JOIN sim s ON s.txn_id = e.txn_id
"""


VALIDATE_RECORDED_VERSIONS = _envelope_verdicts(False)
VALIDATE_NEXT_BATCH = _envelope_verdicts(True)

REPLAY_VERDICTS = f"""
{KEPT_TRANSFERS},
ordered AS (
  SELECT row_number() OVER (ORDER BY commit_ms, txn_id) AS n, txn_id, commit_ms AS c,
         [{{'key': source, 'r': read_ms}}, {{'key': target, 'r': read_ms}}] AS rd,
         [source, target] AS wk, NULL::VARCHAR AS forced
  FROM kept),
{_serial_judge("ordered", "sim.s[e.key] < e.r", "map([]::VARCHAR[], []::BIGINT[])")}
"""

REPLAY_TRANSFER_LOG = f"""
WITH RECURSIVE {REPLAY_VERDICTS},
ok AS (SELECT k.* FROM kept k JOIN sim s ON s.txn_id = k.txn_id WHERE s.status = 200),
legs AS (SELECT txn_id, commit_ms, source AS key, -amount AS delta, 'source' AS role FROM ok
         UNION ALL SELECT txn_id, commit_ms, target AS key, amount AS delta, 'target' AS role FROM ok),
run AS (SELECT l.*, coalesce(a.amount, 0.0)
                  + sum(delta) OVER (PARTITION BY l.key ORDER BY commit_ms, txn_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
        FROM legs l LEFT JOIN accounts a ON a.key = l.key)
SELECT s.txn_id, s.status,
       max(after) FILTER (WHERE role = 'source') AS source_after,
       max(after) FILTER (WHERE role = 'target') AS target_after
FROM sim s LEFT JOIN run r ON r.txn_id = s.txn_id
WHERE s.n > 0 GROUP BY s.txn_id, s.status
"""

KEY_CONTENTION_BY_MINUTE = f"""
WITH RECURSIVE {REPLAY_VERDICTS}
SELECT key, minute_ms, count(*) AS transfers, count(*) FILTER (WHERE status = 200) AS committed,
       count(*) FILTER (WHERE status = 412) AS rejected
FROM (SELECT unnest([k.source, k.target]) AS key, (k.commit_ms // 60000) * 60000 AS minute_ms, s.status
      FROM kept k JOIN sim s ON s.txn_id = k.txn_id)
GROUP BY key, minute_ms
"""

AUDIT_COVERAGE = f"""
WITH RECURSIVE {REPLAY_VERDICTS},
v AS (SELECT k.*, s.status FROM kept k JOIN sim s ON s.txn_id = k.txn_id)
SELECT (SELECT count(*) FROM v) AS transfers,
       (SELECT count(*) FROM v WHERE status = 200) AS committed,
       (SELECT count(*) FROM v WHERE status = 412) AS rejected,
       (SELECT count(DISTINCT key) FROM (SELECT unnest([source, target]) AS key FROM v WHERE status = 200))
         AS keys_written,
       (SELECT count(*) FROM (SELECT unnest([source, target]) AS key FROM v UNION SELECT key FROM accounts))
         AS keys_total
"""


def _with_state_before(select: str) -> str:
    """The request-log serial loop, exposing for each judged transaction the last-write
    map it met (``s_before``) next to its verdict."""
    body = VALIDATE_REQUEST_LOG[: VALIDATE_REQUEST_LOG.rindex("SELECT CASE WHEN c.txn_id IS NULL")]
    return (
        body
        + """, judged AS (
  SELECT o.txn_id, o.c, o.rd, o.wk, p.s AS s_before, x.status, x.reason
  FROM ordered o JOIN sim p ON p.n = o.n - 1 JOIN sim x ON x.n = o.n),
read_keys AS (
  SELECT j.txn_id, j.c, j.status, j.reason, j.wk, e.key, min(e.r) AS r, j.s_before[e.key] AS l
  FROM judged j, unnest(j.rd) AS u(e) GROUP BY ALL)
"""
        + select
    )


WRITE_SKEW_REJECTIONS = _with_state_before(
    """SELECT txn_id, c AS commit_ms, key, r AS read_ms, l AS last_write_ms FROM read_keys
WHERE reason = 'stale_read' AND l IS NOT NULL AND l >= r
  AND txn_id NOT IN (SELECT txn_id FROM read_keys
                     WHERE reason = 'stale_read' AND l IS NOT NULL AND l >= r AND list_contains(wk, key))
"""
)

CONFLICTS_BY_KEY = _with_state_before(
    """, written AS (
  SELECT j.txn_id, j.c, j.status, k.key, j.s_before[k.key] AS l
  FROM judged j, unnest(j.wk) AS k(key)),
per_access AS (
  SELECT coalesce(r.txn_id, w.txn_id) AS txn_id, coalesce(r.key, w.key) AS key,
         coalesce(r.status, w.status) AS status,
         coalesce(r.l IS NOT NULL AND r.l >= r.r, false) AS read_fail,
         coalesce(w.l IS NOT NULL AND w.l >= w.c, false) AS write_fail,
         w.txn_id IS NOT NULL AS is_write
  FROM read_keys r FULL OUTER JOIN written w ON r.txn_id = w.txn_id AND r.key = w.key),
all_keys AS (
  SELECT DISTINCT key FROM (
    SELECT e.key FROM gathered g, unnest(g.rd) AS u(e)
    UNION ALL SELECT k FROM gathered g, unnest(g.wk) AS u(k)
    UNION ALL SELECT unnest(list_transform(writes, lambda w: w.key)) FROM clean
      WHERE type = 'COMMIT' AND (txn_id IS NULL OR txn_id = '')))
SELECT a.key,
       count(p.txn_id) FILTER (WHERE p.status = 412 AND p.read_fail) AS stale_reads,
       count(p.txn_id) FILTER (WHERE p.status = 412 AND p.write_fail AND NOT p.read_fail) AS write_conflicts,
       count(p.txn_id) FILTER (WHERE p.status = 200 AND p.is_write) AS accepted_writes
FROM all_keys a LEFT JOIN per_access p ON p.key = a.key
GROUP BY a.key
"""
)
