"""Jobs over the landed feed replies (``feed_payloads``), with ``fallback_bars`` as backup.

The primary feed wins for a symbol as soon as any of its replies carries a
series; otherwise that symbol's bars come from the second feed.  Feeds are
never mixed within a symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null
from tickprep.operators.keys import latest_per_key
from tickprep.operators.series import source_fallback
from tickprep.operators.validate import first_broken_rule, floats_close, ohlcv_rules, validate_frame
from tickprep.plans.bars import latest_bars
from tickprep.plans.tables import table
from tickprep.session import checkpointed, shared_root, stamp
from tickprep.sources.feeds import classify_replies, explode_series, judged_replies
from tickprep.sources.storage import write_snapshot

BAR_FIELDS = ["open", "high", "low", "close", "volume"]

# Feed replies flattened in SQL: one row per reply and date key of the series object.
PAYLOAD_ROWS_SQL = """
WITH ok AS (
  SELECT payload_id, symbol, requested_at, json_extract(body, '$."Time Series (Daily)"') AS ts
  FROM feed_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'
), k AS (
  SELECT payload_id, symbol, requested_at, ts, unnest(json_keys(ts)) AS day FROM ok
), rows AS (
  SELECT payload_id, symbol, requested_at, try_strptime(day, '%Y-%m-%d')::DATE AS date,
    TRY_CAST(nullif(json_extract_string(ts, '$."' || day || '"."1. open"'), '') AS DOUBLE) AS open,
    TRY_CAST(nullif(json_extract_string(ts, '$."' || day || '"."2. high"'), '') AS DOUBLE) AS high,
    TRY_CAST(nullif(json_extract_string(ts, '$."' || day || '"."3. low"'), '') AS DOUBLE) AS low,
    TRY_CAST(nullif(json_extract_string(ts, '$."' || day || '"."4. close"'), '') AS DOUBLE) AS close,
    TRY_CAST(nullif(json_extract_string(ts, '$."' || day || '"."5. volume"'), '') AS BIGINT) AS volume
  FROM k
)"""


def primary_rows(payloads: DataFrame) -> DataFrame:
    """Every reply's series as rows of ``(payload_id, symbol, requested_at, date, open, ..., volume)``."""
    return explode_series(payloads)


def latest_primary_bars(payloads: DataFrame) -> DataFrame:
    """Per (symbol, date), the values of the reply with the latest ``requested_at``, then larger id."""
    rows = primary_rows(payloads)
    return latest_per_key(rows, ["symbol", "date"], ["requested_at", "payload_id"], BAR_FIELDS + ["payload_id"])


def parse_price_payloads(spark: SparkSession, base: str) -> DataFrame:
    """One row per reply and series date, fields renamed and typed; no deduplication."""
    return explode_series(table(spark, base, "feed_payloads"), keep=("payload_id", "symbol"))


PARSE_PRICE_PAYLOADS_SQL = PAYLOAD_ROWS_SQL + """
SELECT payload_id, symbol, date, open, high, low, close, volume FROM rows"""


def payload_reply_status(spark: SparkSession, base: str) -> DataFrame:
    """Kind of every reply (series, notice, error, malformed, empty, other) and its series days."""
    return classify_replies(table(spark, base, "feed_payloads"))


PAYLOAD_REPLY_STATUS_SQL = """
SELECT payload_id, symbol, requested_at,
  CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
       WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
       WHEN json_type(body, '$."Time Series (Daily)"') = 'OBJECT' THEN 'series'
       WHEN json_exists(body, '$."Note"') OR json_exists(body, '$."Information"') THEN 'notice'
       WHEN json_exists(body, '$."Error Message"') THEN 'error'
       ELSE 'other' END AS kind,
  CAST(CASE WHEN body IS NOT NULL AND trim(body) <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'
       THEN len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) ELSE 0 END AS BIGINT) AS days
FROM feed_payloads"""


def chosen_source(payloads: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per symbol: ``source`` (primary, fallback or none) and the distinct days it provides."""
    primary_days = primary_rows(payloads).groupBy("symbol").agg(F.count_distinct("date").alias("_pd"))
    fallback_days = fallback.groupBy("symbol").agg(F.count_distinct("bar_date").alias("_fd"))
    symbols = payloads.select("symbol").unionByName(fallback.select("symbol")).distinct()
    joined = symbols.join(primary_days, "symbol", "left").join(fallback_days, "symbol", "left")
    source = (
        F.when(F.col("_pd").isNotNull(), F.lit("primary"))
        .when(F.col("_fd").isNotNull(), F.lit("fallback"))
        .otherwise(F.lit("none"))
    )
    days = F.coalesce(F.col("_pd"), F.col("_fd"), F.lit(0)).cast("long")
    return joined.select("symbol", source.alias("source"), days.alias("days"))


def choose_bar_source(spark: SparkSession, base: str) -> DataFrame:
    """Whether each symbol's bars come from the primary feed or the fallback feed."""
    return chosen_source(table(spark, base, "feed_payloads"), table(spark, base, "fallback_bars"))


CHOOSE_BAR_SOURCE_SQL = PAYLOAD_ROWS_SQL + """, pd AS (SELECT symbol, count(DISTINCT date) AS n FROM rows GROUP BY symbol),
fd AS (SELECT symbol, count(DISTINCT bar_date) AS n FROM fallback_bars GROUP BY symbol),
s AS (SELECT symbol FROM feed_payloads UNION SELECT symbol FROM fallback_bars)
SELECT s.symbol, CASE WHEN pd.n IS NOT NULL THEN 'primary' WHEN fd.n IS NOT NULL THEN 'fallback' ELSE 'none' END AS source,
  CAST(coalesce(pd.n, fd.n, 0) AS BIGINT) AS days
FROM s LEFT JOIN pd USING (symbol) LEFT JOIN fd USING (symbol)"""


def validate_payload_frame(spark: SparkSession, base: str) -> DataFrame:
    """Report on the flattened replies: required columns, types, rows, missing counts, duplicates."""
    rows = explode_series(table(spark, base, "feed_payloads"), keep=("symbol",))
    return validate_frame(rows, ["date"] + BAR_FIELDS, numeric=BAR_FIELDS, dates=["date"])


VALIDATE_PAYLOAD_FRAME_SQL = PAYLOAD_ROWS_SQL + """, f AS (SELECT symbol, date, open, high, low, close, volume FROM rows)
SELECT 'required_column' AS "check", c AS "column", 'present' AS observed, true AS passed
  FROM (VALUES ('date'), ('open'), ('high'), ('low'), ('close'), ('volume')) t(c)
UNION ALL SELECT 'numeric_type', 'open', 'double', true UNION ALL SELECT 'numeric_type', 'high', 'double', true
UNION ALL SELECT 'numeric_type', 'low', 'double', true UNION ALL SELECT 'numeric_type', 'close', 'double', true
UNION ALL SELECT 'numeric_type', 'volume', 'bigint', true
UNION ALL SELECT 'date_type', 'date', 'date', true
UNION ALL SELECT 'non_empty', '', CAST(count(*) AS VARCHAR), count(*) > 0 FROM f
UNION ALL SELECT 'missing', 'date', CAST(count_if(date IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'missing', 'open', CAST(count_if(open IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'missing', 'high', CAST(count_if(high IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'missing', 'low', CAST(count_if(low IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'missing', 'close', CAST(count_if(close IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'missing', 'volume', CAST(count_if(volume IS NULL) AS VARCHAR), true FROM f
UNION ALL SELECT 'duplicate_rows', '', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) AS VARCHAR), true FROM f"""


def daily_bars(payloads: DataFrame, fallback: DataFrame) -> DataFrame:
    """Candidate bars per (symbol, date) with their ``source``, before validation."""
    # Read twice, for its rows and for its symbols: written once, so no reply is parsed again.
    primary = checkpointed(latest_primary_bars(payloads).select("symbol", "date", *BAR_FIELDS))
    backup = latest_bars(fallback).select("symbol", F.col("bar_date").alias("date"), *BAR_FIELDS)
    return source_fallback(primary, backup, ["symbol"])


def daily_volumes(payloads: DataFrame, fallback: DataFrame) -> DataFrame:
    """Traded volume per (symbol, date), from the primary feed or for a whole symbol from the second; negative is NULL."""
    # Read twice, for its rows and for its symbols: written once, so no reply is parsed again.
    primary = checkpointed(latest_primary_bars(payloads).where("date IS NOT NULL").select("symbol", "date", "volume"))
    clean = fallback.select("symbol", F.col("bar_date").alias("date"), "loaded_at", nan_to_null("close").alias("close"), "volume")
    backup = latest_per_key(clean, ["symbol", "date"], ["loaded_at", "close", "volume"], ["volume"])
    volume = F.when(F.col("volume") >= 0, F.col("volume"))
    return source_fallback(primary, backup, ["symbol"]).select("symbol", "date", volume.alias("volume"))


def with_broken_rule(bars: DataFrame) -> DataFrame:
    """Add ``broken_rule``: the first price rule a bar breaks, NULL for a valid bar.

    A bar without a volume breaks the volume rule, whatever its prices.
    """
    problem = first_broken_rule(ohlcv_rules())
    volume_missing = F.col("volume").isNull()
    return bars.withColumn("broken_rule", F.when(volume_missing, F.lit("volume_not_negative")).otherwise(problem))


def quarantined_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """The candidate daily bars that ingestion holds back, with the first rule each one breaks."""
    bars = daily_bars(table(spark, base, "feed_payloads"), table(spark, base, "fallback_bars"))
    return with_broken_rule(bars).where(F.col("broken_rule").isNotNull())


def ingest_daily_bars(
    spark: SparkSession,
    base: str,
    zone: str | None = None,
    snapshot_stamp: str | None = None,
    outputs: dict | None = None,
) -> DataFrame:
    """Typed, validated daily bars from the primary feed, or per symbol from the fallback feed.

    Saved under ``zone``, all with the run's stamp: invalid rows with the first
    rule they break (``daily_bars_quarantine``), a report on shape, missing
    counts and duplicates (``daily_bars_report``), and last the valid rows
    (``daily_bars``), so a snapshot is there only when the run came to its end.
    Running it again with the same stamp replaces them.  ``outputs``, when
    given, receives the quarantine, the report and the snapshot path.
    """
    bars = checkpointed(daily_bars(table(spark, base, "feed_payloads"), table(spark, base, "fallback_bars")))
    checked = with_broken_rule(bars)
    valid = checked.where(F.col("broken_rule").isNull()).drop("broken_rule")
    quarantine = checked.where(F.col("broken_rule").isNotNull())
    report = validate_frame(bars, ["symbol", "date"] + BAR_FIELDS, numeric=BAR_FIELDS, dates=["date"])
    zone, moment = zone or f"{shared_root(spark)}/tickprep/raw", snapshot_stamp or stamp()
    write_snapshot(quarantine, zone, "daily_bars_quarantine", moment, ".csv")
    write_snapshot(report, zone, "daily_bars_report", moment, ".csv")
    path = write_snapshot(valid, zone, "daily_bars", moment, ".csv")
    if outputs is not None:
        outputs.update({"quarantine": quarantine, "report": report, "snapshot": path})
    return valid


INGEST_DAILY_BARS_SQL = PAYLOAD_ROWS_SQL + """, p AS (
  SELECT symbol, date, open, high, low, close, volume, 'primary' AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) AS rn FROM rows
  ) WHERE rn = 1
), fb AS (
  SELECT symbol, bar_date AS date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, 'fallback' AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
      ORDER BY loaded_at DESC, CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) AS rn
    FROM fallback_bars) WHERE rn = 1 AND symbol NOT IN (SELECT symbol FROM p)
), b AS (SELECT * FROM p UNION ALL SELECT * FROM fb)
SELECT * FROM b
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low AND volume >= 0"""


QUARANTINED_DAILY_BARS_SQL = INGEST_DAILY_BARS_SQL[: INGEST_DAILY_BARS_SQL.index("SELECT * FROM b\nWHERE")] + """
SELECT * FROM (
  SELECT *, CASE
    WHEN volume IS NULL THEN 'volume_not_negative'
    WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'positive_prices'
    WHEN NOT coalesce(high >= low, false) THEN 'high_not_below_low'
    WHEN NOT coalesce(volume >= 0, false) THEN 'volume_not_negative'
  END AS broken_rule FROM b
) WHERE broken_rule IS NOT NULL"""


STREAM_INGEST_PAYLOADS_SQL = PAYLOAD_ROWS_SQL + """
SELECT symbol, date, open, high, low, close, volume, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) AS rn FROM rows
) WHERE rn = 1"""


def load_feed_replies_strictly(spark: SparkSession, base: str) -> DataFrame:
    """Replies loaded all or nothing: every date of a flawless reply, none of any other (see ``refused_feed_replies``)."""
    replies = judged_replies(table(spark, base, "feed_payloads"))
    # Not a filter: Spark would move it below the judging and judge every reply again for it.
    accepted = F.when(F.size("reasons") == 0, F.col("days"))
    return replies.select("payload_id", "symbol", F.inline(accepted)).select("payload_id", "symbol", "date", *BAR_FIELDS)


def refused_feed_replies(spark: SparkSession, base: str) -> DataFrame:
    """The replies that strict loading refuses, each with every kind of flaw found in it."""
    return judged_replies(table(spark, base, "feed_payloads")).where(F.size("reasons") > 0).select("payload_id", "symbol", "reasons")


LOAD_FEED_REPLIES_STRICTLY_SQL = PAYLOAD_ROWS_SQL + """
SELECT payload_id, symbol, date, open, high, low, close, volume FROM (
  SELECT *, bool_and(coalesce(date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= low AND volume >= 0, false)) OVER (PARTITION BY payload_id) AS flawless
  FROM rows
) WHERE flawless"""


def reconcile_price_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and date: which feeds have a bar, and the fields in which the two differ.

    Prices may differ by rounding; a missing value differs from a number only.
    """
    fallback = table(spark, base, "fallback_bars")
    clean = fallback.withColumns({c: nan_to_null(c) for c in BAR_FIELDS[:4]}).withColumnRenamed("bar_date", "date")
    order = ["loaded_at", "close", "open", "high", "low", "volume"]
    second = latest_per_key(clean, ["symbol", "date"], order, BAR_FIELDS)
    first = latest_primary_bars(table(spark, base, "feed_payloads"))
    both = first.select("symbol", "date", F.struct(*BAR_FIELDS).alias("p")).join(
        second.select("symbol", "date", F.struct(*BAR_FIELDS).alias("f")), ["symbol", "date"], "full"
    )
    same = {c: floats_close(F.col(f"p.{c}"), F.col(f"f.{c}")) for c in BAR_FIELDS[:4]}
    same["volume"] = F.col("p.volume").eqNullSafe(F.col("f.volume"))
    differing = F.array_compact(F.array(*[F.when(~equal, F.lit(c)) for c, equal in same.items()]))
    feeds = F.when(F.col("f").isNull(), "primary").when(F.col("p").isNull(), "fallback").otherwise("both")
    return both.select("symbol", "date", feeds.alias("feeds"), F.when(feeds == "both", differing).alias("differing"))


RECONCILE_PRICE_FEEDS_SQL = PAYLOAD_ROWS_SQL + """, p AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) = 1
), clean AS (
  SELECT symbol, bar_date AS date, loaded_at, volume, CASE WHEN NOT isnan(open) THEN open END AS open,
    CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
    CASE WHEN NOT isnan(close) THEN close END AS close
  FROM fallback_bars
), f AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, close DESC NULLS LAST,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
)
SELECT coalesce(p.symbol, f.symbol) AS symbol, coalesce(p.date, f.date) AS date,
  CASE WHEN f.symbol IS NULL THEN 'primary' WHEN p.symbol IS NULL THEN 'fallback' ELSE 'both' END AS feeds,
  CASE WHEN f.symbol IS NOT NULL AND p.symbol IS NOT NULL THEN list_filter([
    CASE WHEN coalesce(abs(p.open - f.open) > 1e-8 + 1e-5 * abs(f.open), p.open IS DISTINCT FROM f.open) THEN 'open' END,
    CASE WHEN coalesce(abs(p.high - f.high) > 1e-8 + 1e-5 * abs(f.high), p.high IS DISTINCT FROM f.high) THEN 'high' END,
    CASE WHEN coalesce(abs(p.low - f.low) > 1e-8 + 1e-5 * abs(f.low), p.low IS DISTINCT FROM f.low) THEN 'low' END,
    CASE WHEN coalesce(abs(p.close - f.close) > 1e-8 + 1e-5 * abs(f.close), p.close IS DISTINCT FROM f.close) THEN 'close' END,
    CASE WHEN p.volume IS DISTINCT FROM f.volume THEN 'volume' END], lambda x: x IS NOT NULL) END AS differing
FROM p FULL JOIN f ON p.symbol = f.symbol AND p.date = f.date"""
