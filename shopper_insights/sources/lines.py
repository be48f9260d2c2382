"""Validate raw event lines, type the good ones and set the others aside with a reason.

Each text field is trimmed and empty text means NULL. A line is valid when the
first 19 characters of its time are a real ``yyyy-MM-dd HH:mm:ss`` UTC time,
event type, product and user are present, and the price is absent or a plain
decimal number. The first failing rule names the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_plain_decimal, trimmed_or_null, utc_time_prefix

TEXT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

BAD_TIME, MISSING_FIELD, BAD_PRICE = "bad_time", "missing_field", "bad_price"


def parse_event_time(lines: DataFrame) -> DataFrame:
    """``line_id`` and the time of every line, NULL where the untrimmed text is not a time."""
    return lines.select("line_id", utc_time_prefix("event_time").alias("event_time"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Trimmed fields, the parsed time and price, and ``reason`` (NULL for a valid line)."""
    trimmed = lines.select(
        "line_id",
        "source_file",
        *[trimmed_or_null(c).alias(c) for c in TEXT_FIELDS],
    )
    parsed_time = utc_time_prefix("event_time")
    reason = (
        F.when(parsed_time.isNull(), F.lit(BAD_TIME))
        .when(
            F.col("event_type").isNull() | F.col("product_id").isNull() | F.col("user_id").isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(F.col("price").isNotNull() & ~is_plain_decimal("price"), F.lit(BAD_PRICE))
    )
    return trimmed.select(
        "line_id",
        "source_file",
        parsed_time.alias("event_time"),
        *[c for c in TEXT_FIELDS if c not in ("event_time", "price")],
        F.when(is_plain_decimal("price"), F.col("price").try_cast("double")).alias("price"),
        reason.alias("reason"),
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events, keyed by ``line_id``."""
    return (
        validate_lines(lines)
        .where(F.col("reason").isNull())
        .select(
            "line_id",
            "source_file",
            "event_time",
            "event_type",
            "product_id",
            "category_id",
            "category_code",
            "brand",
            "price",
            "user_id",
            "user_session",
        )
    )


def quarantine_event_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first rule each one breaks."""
    return validate_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason")


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each function with it.

PARSE_EVENT_TIME_SQL = """
SELECT line_id,
       CASE WHEN length(substr(event_time, 1, 19)) = 19
            THEN timezone('UTC', try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')) END AS event_time
FROM event_lines
"""

VALIDATED_LINES_SQL = """
WITH trimmed AS (
  SELECT line_id, source_file,
         nullif(regexp_replace(event_time, '^\\s+|\\s+$', '', 'g'), '') AS event_time,
         nullif(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'), '') AS event_type,
         nullif(regexp_replace(product_id, '^\\s+|\\s+$', '', 'g'), '') AS product_id,
         nullif(regexp_replace(category_id, '^\\s+|\\s+$', '', 'g'), '') AS category_id,
         nullif(regexp_replace(category_code, '^\\s+|\\s+$', '', 'g'), '') AS category_code,
         nullif(regexp_replace(brand, '^\\s+|\\s+$', '', 'g'), '') AS brand,
         nullif(regexp_replace(price, '^\\s+|\\s+$', '', 'g'), '') AS price,
         nullif(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), '') AS user_id,
         nullif(regexp_replace(user_session, '^\\s+|\\s+$', '', 'g'), '') AS user_session
  FROM event_lines
), parsed AS (
  SELECT *, CASE WHEN length(substr(event_time, 1, 19)) = 19
                 THEN timezone('UTC', try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')) END AS parsed_time
  FROM trimmed
)
SELECT line_id, source_file, parsed_time AS event_time, event_type, product_id, category_id, category_code, brand,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?') THEN price::DOUBLE END AS price,
       user_id, user_session,
       CASE WHEN parsed_time IS NULL THEN 'bad_time'
            WHEN event_type IS NULL OR product_id IS NULL OR user_id IS NULL THEN 'missing_field'
            WHEN price IS NOT NULL AND NOT regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_price'
       END AS reason
FROM parsed
"""

PARSE_EVENT_LINES_SQL = f"""
SELECT * EXCLUDE (reason) FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL
"""

QUARANTINE_EVENT_LINES_SQL = f"""
SELECT line_id, reason FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""
