"""Cleaning: missing-value profile, fills, session keys, price imputation, repeat removal, cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_mean, rows
from ..functions.text import session_number, trimmed
from ..schema import EVENT_COLUMNS

UNKNOWN = "unknown"
#: Prefix of the session given to a row that arrived without one.
FILLED_SESSION_PREFIX = "nosession-"


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of NULLs in each column (empty text and NaN are not NULL)."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def fill_unknown(df: DataFrame, columns: Sequence[str] = ("category_code", "brand"), label: str = UNKNOWN) -> DataFrame:
    """NULL category codes and brands become ``unknown``; other text, even blank, stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in columns})


#: Copies of one row that :func:`fill_sessions` writes in one go.
COPY_BLOCK = 100_000


def fill_sessions(df: DataFrame, key: str | None = None) -> DataFrame:
    """Give each session-less row a session of its own, the same on every run and partitioning.

    With ``key``, a column unique per row, the new session is that key's text
    after a prefix and no shuffle is needed. Otherwise it is a digest of the
    row's values plus its copy number among identical rows; identical rows are
    counted, not numbered one by one, so a heavily repeated row is shuffled once
    as a count.
    """
    if key is not None:
        filled = F.concat(F.lit(FILLED_SESSION_PREFIX), F.col(key).cast("string"))
        return df.withColumn("user_session", F.coalesce(F.col("user_session"), filled))
    others = [c for c in df.columns if c != "user_session"]
    present = df.where(F.col("user_session").isNotNull())
    copies = df.where(F.col("user_session").isNull()).groupBy(*others).agg(rows().alias("copies"))
    fingerprint_fields = [
        (F.unix_micros(F.col(c)) if dict(df.dtypes)[c] == "timestamp" else F.col(c)).alias(c) for c in others
    ]
    fingerprint = F.sha2(F.to_json(F.struct(*fingerprint_fields)), 256)
    # A row with very many copies is dealt out in blocks, so that no task writes them all.
    blocks = copies.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(COPY_BLOCK))))
    blocks = blocks.withColumn("fingerprint", fingerprint).repartition("fingerprint", "first")
    numbers = F.sequence(F.col("first"), F.least(F.col("copies"), F.col("first") + (COPY_BLOCK - 1)))
    filled = blocks.select(*others, "fingerprint", F.explode(numbers).alias("copy"))
    session = F.concat(F.lit(FILLED_SESSION_PREFIX), F.col("fingerprint"), F.lit("-"), F.col("copy").cast("string"))
    return present.unionByName(filled.select(*[session.alias(c) if c == "user_session" else F.col(c) for c in df.columns]))


def session_keys(df: DataFrame) -> DataFrame:
    """Each distinct session with ``session_key``, a number from the first 15 hex digits of its MD5.

    Keys can collide, so grouping stays on the session text.
    """
    return (
        df.where(F.col("user_session").isNotNull())
        .select("user_session")
        .distinct()
        .withColumn("session_key", session_number("user_session"))
    )


def with_session_key(df: DataFrame) -> DataFrame:
    """Add ``session_key`` to every row (NULL where there is no session)."""
    return df.withColumn("session_key", session_number("user_session"))


def impute_price(df: DataFrame) -> DataFrame:
    """NULL prices become the mean of all non-NULL prices (an uncorrelated scalar subquery)."""
    mean = df.select(exact_mean("price")).scalar()
    return df.withColumn("price", F.coalesce(F.col("price"), mean))


#: Rows that one task of :func:`dedupe_events` holds, which bounds its memory however large the table is.
ROWS_PER_TASK = 200_000


def dedupe_events(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, size: int | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULLs equal, text exact).

    Rows are dealt out by their values before repeats are removed: few rows repeat, so a task that collected the
    different rows of its input first would fill its memory and send nearly all of them on. They go to as many tasks
    as their number asks for. ``size`` is that number; without it the rows are counted, which for a stored table only
    reads its files' footers.
    """
    tasks = 1 + (df.count() if size is None else size) // ROWS_PER_TASK
    return df.select(*columns).repartition(tasks, *columns).distinct()


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, NULL counted as a value; ``encodable`` when more than one.

    Each column is counted in its own branch reading only that column, so the
    scans together read each column once and no branch widens the rows.
    """
    columns = list(columns or df.columns)
    branches = [
        df.select(c).distinct().agg(rows().alias("n_values")).select(F.lit(c).alias("column_name"), "n_values")
        for c in columns
    ]
    result = branches[0]
    for branch in branches[1:]:
        result = result.unionByName(branch)
    return result.withColumn("encodable", F.col("n_values") > 1)



def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` written more than one way (case or surrounding white space).

    ``normalized`` is the lower-case value without surrounding white space;
    ``variants`` lists its distinct spellings in ascending order (a handful per
    value, merged on the map side) and ``rows`` counts the rows carrying any of them.
    """
    normalized = F.lower(trimmed(column))
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(normalized.alias("normalized"))
        .agg(F.array_sort(F.collect_set(column)).alias("variants"), rows().alias("rows"))
        .where(F.size("variants") > 1)
    )


def brand_case_variants(df: DataFrame) -> DataFrame:
    """Brands written more than one way, with their spellings and rows."""
    return spelling_variants(df, "brand").withColumnRenamed("normalized", "normalized_brand")


def event_type_variants(df: DataFrame) -> DataFrame:
    """Event types written more than one way (``View``, ``purchase ``), with their spellings and rows."""
    return spelling_variants(df, "event_type").withColumnRenamed("normalized", "normalized_type")

# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (*EVENT_COLUMNS, "source_file")
) + " FROM shop_events"

FILL_UNKNOWN_SQL = """
SELECT * REPLACE (coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand)
FROM shop_events
"""

SESSION_KEYS_SQL = """
SELECT DISTINCT user_session, ('0x' || substr(md5(user_session), 1, 15))::BIGINT AS session_key
FROM shop_events WHERE user_session IS NOT NULL
"""

IMPUTE_PRICE_SQL = """
SELECT * REPLACE (coalesce(price, (SELECT sum(price::DECIMAL(28, 10))::DOUBLE / count(price)::DOUBLE
                                   FROM shop_events)) AS price)
FROM shop_events
"""

DEDUPE_EVENTS_SQL = "SELECT DISTINCT " + ", ".join(EVENT_COLUMNS) + " FROM shop_events"

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_values, count(*) > 1 AS encodable "
    f"FROM (SELECT DISTINCT {c} FROM shop_events)"
    for c in (*EVENT_COLUMNS, "source_file")
)


BRAND_CASE_VARIANTS_SQL = """
SELECT lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')) AS normalized_brand,
       list_sort(list_distinct(list(brand))) AS variants, count(*) AS rows
FROM shop_events WHERE brand IS NOT NULL GROUP BY 1 HAVING count(DISTINCT brand) > 1
"""

EVENT_TYPE_VARIANTS_SQL = """
SELECT lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS normalized_type,
       list_sort(list_distinct(list(event_type))) AS variants, count(*) AS rows
FROM shop_events WHERE event_type IS NOT NULL GROUP BY 1 HAVING count(DISTINCT event_type) > 1
"""
