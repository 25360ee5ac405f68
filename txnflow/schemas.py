"""Declared schemas of the transaction-log tables and the sentinels they use.

Every reader in :mod:`txnflow.sources` applies these schemas instead of
inferring them, so a file with a drifted type fails loudly at scan time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Version of a key that has never been stored (Java's Long.MIN_VALUE).
ABSENT = -9223372036854775808

# Status codes: unassigned (also the status of READ responses), accepted, rejected.
STATUS_NONE = 0
STATUS_OK = 200
STATUS_REJECTED = 412

# Request types, compared exactly (case matters).
READ = "READ"
COMMIT = "COMMIT"
UNKNOWN = "UNKNOWN"
REQUEST_TYPES = (READ, COMMIT, UNKNOWN)

# Rejection reasons, in the order the commit rule checks its clauses.
NO_READ = "no_read"
STALE_READ = "stale_read"
WRITE_CONFLICT = "write_conflict"
DUPLICATE_COMMIT = "duplicate_commit"
EXPIRED = "expired"

WRITE_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]
)
KEY_VALUE_TS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("response_host", T.StringType()),
        T.StructField("response_port", T.IntegerType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("read_keys", T.ArrayType(T.StringType())),
        T.StructField("writes", T.ArrayType(WRITE_ENTRY)),
        T.StructField("ts_ms", T.LongType()),
    ]
)
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

ENVELOPES = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("request_uid", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("key_values", T.ArrayType(KEY_VALUE_TS)),
    ]
)

RECEIVED_RESPONSES = T.StructType(
    [
        T.StructField("request_uid", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("key_values", T.ArrayType(WRITE_ENTRY)),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("version", T.LongType()),
    ]
)

APPLIED_WRITES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("txn_id", T.StringType()),
    ]
)

TRANSFERS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("read_ms", T.LongType()),
        T.StructField("commit_ms", T.LongType()),
    ]
)

ATTEMPTS = T.StructType(
    [
        T.StructField("transfer_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)

TABLES = {
    "busy_requests": REQUESTS,
    "requests": REQUESTS,
    "envelopes": ENVELOPES,
    "received_responses": RECEIVED_RESPONSES,
    "accounts": ACCOUNTS,
    "applied_writes": APPLIED_WRITES,
    "transfers": TRANSFERS,
    "attempts": ATTEMPTS,
}
