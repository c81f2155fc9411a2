"""Small stored tables built inside tests (every row is made up for the test)."""

import datetime as dt
from decimal import Decimal

from shiftflow import schemas
from shiftflow.sources.tables import Tables

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def tables(spark, shifts=(), breaks=(), allowances=(), awards=()) -> Tables:
    return Tables(
        spark.createDataFrame(list(shifts), schemas.SHIFTS),
        spark.createDataFrame(list(breaks), schemas.BREAKS),
        spark.createDataFrame(list(allowances), schemas.ALLOWANCES),
        spark.createDataFrame(list(awards), schemas.AWARDS),
    )


def shift(sid, day, start_s, finish_s, cost=None):
    return (sid, day, ts(start_s), ts(finish_s), None if cost is None else Decimal(str(cost)))


def brk(bid, sid, start_s, finish_s, paid=None):
    return (bid, sid, ts(start_s), ts(finish_s), paid)


def allowance(aid, sid, cost, value=1.0):
    return (aid, sid, value, Decimal(str(cost)))


def award(wid, sid, day, cost, units=1.0):
    return (wid, sid, day, units, Decimal(str(cost)))
