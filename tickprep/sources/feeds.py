"""Replies of the daily-price web feed, landed as JSON text one reply per row.

Parsing is ``from_json`` on the JVM.  A body is read as the only element of a
JSON array, so text after the object, like single quotes or a cut-off end,
makes it malformed.  Such a body parses to NULL and yields no rows instead
of failing the job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.functions import strip_text, text_to_bigint, text_to_double

SERIES_KEY = "Time Series (Daily)"
NOTICE_KEYS = ("Note", "Information")
ERROR_KEY = "Error Message"

# Field names inside one day of the series, and the columns they become.
PRICE_FIELDS = {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close"}
VOLUME_FIELD = ("5. volume", "volume")

REPLY_KINDS = ("empty", "malformed", "series", "notice", "error", "other")


def _object(body: Column, kind: str) -> Column:
    """The body read as one object of the type ``kind``, or NULL when it is not exactly one."""
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(read) == 1, F.element_at(read, 1))


def _top(body: Column) -> Column:
    return _object(body, "map<string,string>")


def _series(body: Column, day: str) -> Column:
    return _object(body, f"struct<`{SERIES_KEY}`:map<string,{day}>>").getField(SERIES_KEY)


def series_map(body: Column) -> Column:
    """The series as ``map<date text, map<field, text>>``; NULL unless it is a JSON object."""
    return _series(body, "map<string,string>")


def reply_kind(body: Column) -> Column:
    """``empty``, ``malformed``, ``series``, ``notice``, ``error`` or ``other`` for one reply."""
    top = _top(body)
    has_series = top.isNotNull() & _series(body, "string").isNotNull()
    notice = F.map_contains_key(top, NOTICE_KEYS[0]) | F.map_contains_key(top, NOTICE_KEYS[1])
    return (
        F.when(body.isNull() | (strip_text(body) == ""), F.lit("empty"))
        .when(top.isNull(), F.lit("malformed"))
        .when(has_series, F.lit("series"))
        .when(notice, F.lit("notice"))
        .when(F.map_contains_key(top, ERROR_KEY), F.lit("error"))
        .otherwise(F.lit("other"))
    )


def classify_replies(payloads: DataFrame) -> DataFrame:
    """``(payload_id, symbol, requested_at, kind, days)`` per reply; ``days`` counts series dates."""
    body = F.col("body")
    kind = reply_kind(body)
    days = F.when(kind == "series", F.size(_series(body, "string"))).otherwise(0)
    return payloads.select("payload_id", "symbol", "requested_at", kind.alias("kind"), days.cast("long").alias("days"))


def explode_series(payloads: DataFrame, keep: tuple[str, ...] = ("payload_id", "symbol", "requested_at")) -> DataFrame:
    """One row per reply and date key, fields renamed and typed.

    Prices become double and volume bigint; empty or non-numeric text
    (such as ``None``) becomes NULL.  Replies without a series give no rows.
    """
    exploded = payloads.select(*keep, F.explode(series_map(F.col("body"))).alias("_day", "_f"))
    typed = [text_to_double(F.col("_f").getItem(k)).alias(v) for k, v in PRICE_FIELDS.items()]
    typed.append(text_to_bigint(F.col("_f").getItem(VOLUME_FIELD[0])).alias(VOLUME_FIELD[1]))
    date = F.to_date(F.try_to_timestamp(F.col("_day"), F.lit("yyyy-MM-dd")))
    return exploded.select(*keep, date.alias("date"), *typed)


# Decimal text with an optional exponent; casts alone would also take "NaN", "Infinity" or "1.5d".
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def judged_replies(payloads: DataFrame) -> DataFrame:
    """``(payload_id, symbol, days, reasons)`` of each reply with a non-empty series, judged as a whole.

    ``days`` holds the typed records.  ``reasons`` names what is wrong in any
    of them: ``unreadable_date``, ``missing_field``, ``unreadable_number`` or
    ``broken_price_rule``; it is empty for a flawless reply.
    """
    fields = PRICE_FIELDS | dict([VOLUME_FIELD])

    # Each step is a transform of its own, so that the next one reuses its values instead of computing them again.
    def parsed(entry: Column) -> Column:
        return F.struct(entry["key"].alias("day"), F.from_json(entry["value"], "map<string,string>").alias("text"))

    def typed(record: Column) -> Column:
        day, text = record["day"], record["text"]
        number = {name: F.when(text[key].rlike(_NUMBER), text[key].try_cast("double")) for key, name in fields.items()}
        whole = F.when(number["volume"] == F.floor(number["volume"]), F.trim(text[VOLUME_FIELD[0]]).try_cast("decimal(38,0)").try_cast("bigint"))
        date = F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))))
        absent = reduce(or_, (text[key].isNull() for key in fields))
        prices = [number[name].alias(name) for name in PRICE_FIELDS.values()]
        return F.struct(date.alias("date"), *prices, whole.alias("volume"), absent.alias("absent"))

    def judged(record: Column) -> Column:
        unreadable = reduce(or_, (record[name].isNull() for name in fields.values()))
        positive = reduce(and_, (record[name] > 0 for name in PRICE_FIELDS.values()))
        fair = positive & (record["high"] >= record["low"]) & (record["volume"] >= 0)
        reason = (
            F.when(record["date"].isNull(), "unreadable_date").when(record["absent"], "missing_field")
            .when(unreadable, "unreadable_number").when(~fair, "broken_price_rule")
        )
        return F.struct(*(record[name].alias(name) for name in ("date", *fields.values())), reason.alias("reason"))

    series = F.map_entries(_series(F.col("body"), "string"))
    read = payloads.select("payload_id", "symbol", series.alias("_s")).where(F.size("_s") > 0)
    days = F.transform(F.transform(F.transform("_s", parsed), typed), judged)
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.col("days.reason"))))
    return read.select("payload_id", "symbol", days.alias("days")).withColumn("reasons", reasons)
