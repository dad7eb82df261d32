"""Copies of the event log that name nobody."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import attach, join_lookup

PERSONAL_COLUMNS = ("friendly_name", "user_id", "user_name", "user_or_group_name")

_BLOCK = 64


def _key_pads(secret: str) -> tuple[bytearray, bytearray]:
    """The inner and outer key block of HMAC-SHA256."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def _keyed_digest(inner: Column, outer: Column, text: str) -> Column:
    """HMAC-SHA256 of a text column as hex digits; NULL stays NULL."""
    message = F.unhex(F.sha2(F.concat(inner, F.col(text).cast("binary")), 256))
    return F.sha2(F.concat(outer, message), 256)


def pseudonymous_log(log: DataFrame, secret: str) -> DataFrame:
    """The log with ``user_key`` in place of the user's names and id, and ``group_name`` for real groups only.

    ``user_key`` is a keyed digest of ``user_name``: equal names get equal keys
    in every copy made with the same secret, and without it no one can compute
    the key of a name. A direct grant names its user in place of a group, so
    ``group_name`` is NULL where it equals any user name, case aside.

    The secret has no default, must not be empty, and reaches the tasks as
    data, so that it doesn't show in query plans or Spark's event log.
    """
    if not secret:
        raise ValueError("a secret is needed: without it, keys could be computed from guessed names")
    pads = log.sparkSession.createDataFrame([_key_pads(secret)], "_inner binary, _outer binary")
    lowered = F.lower("user_or_group_name").alias("_group")
    users = log.select(F.lower("user_name").alias("_group")).distinct()
    # Far fewer rows than users: the names that occur as a group as well.
    direct = log.select(lowered).distinct().join(users, "_group", "left_semi").withColumn("_direct", F.lit(True))
    # One group may hold every user, and so half of the log.
    dealt_by = ["hist_event_id", "created_at"]
    rows = join_lookup(attach(log, pads).withColumn("_group", lowered), direct, "_group", dealt_by, slices=128)
    return rows.select(
        *[c for c in log.columns if c not in PERSONAL_COLUMNS],
        F.when(F.col("_direct").isNull(), F.col("user_or_group_name")).alias("group_name"),
        _keyed_digest(F.col("_inner"), F.col("_outer"), "user_name").alias("user_key"),
    )
