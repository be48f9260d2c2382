"""Jobs that load, rank or model the whole event table and write their results."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import month_bounds, utc_period
from ..operators import clustering, products, scorecards
from ..operators.filters import with_period
from ..sources import lines as line_rules
from ..sources.history import union_events
from ..sources.sinks import kept, read_written, save_model, stored, write_predictions, write_table
from ..schema import DELIVERED_COLUMNS

TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("interest_count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def load_event_files(events: DataFrame, path: str) -> DataFrame:
    """Write the events as one table partitioned by UTC month and file, and return it as stored.

    A delivered file replaces all it brought before, in whatever months, and
    leaves the rows of other files alone. So files can be loaded together or one
    by one, and a rerun, also after a stop, leaves exactly one copy of every
    delivered row.
    """
    table = _store_deliveries(with_period(events), path, events)
    return table.select(*[c for c in DELIVERED_COLUMNS if c in table.columns], "period")


def _store_deliveries(df: DataFrame, path: str, delivered: DataFrame) -> DataFrame:
    """Store rows by month and file, replacing all earlier rows of the delivered files.

    A file's partition is named by a digest, as file names may hold any character.
    """
    delivery = F.md5("source_file")
    return stored(
        df.withColumn("delivery", delivery), path, by=["period", "delivery"], covers=delivered.select(delivery.alias("delivery"))
    )


def top_products_job(events: DataFrame, path: str, n: int = 10) -> DataFrame:
    """Each category's top ``n`` products per month, written as CSV partitioned by year and month."""
    ranked = products.top_products(events, n)
    write_table(ranked, path, fmt="csv", by=["year", "month"])
    table = read_written(events.sparkSession, path, fmt="csv", schema=TOP_PRODUCTS_SCHEMA)
    return table.select("product_id", "category_id", "month", "year", "interest_count", "rank")


def ingest_event_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Add the valid lines of delivered files to the event table and set the rejected ones aside.

    Both tables are partitioned by month and file; rejected lines have no month.
    A file delivered again, corrected or not, replaces all it brought before and
    never touches another file's rows. Returns the event table's rows of the
    delivered files.
    """
    checked = line_rules.validate_lines(lines)
    rejected = checked.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason")
    valid = with_period(line_rules.parse_event_lines(lines))
    _store_deliveries(rejected.withColumn("period", F.lit(None).cast("string")), quarantine_path, lines)
    table = _store_deliveries(valid, table_path, lines).alias("table")
    # Sent to every task, as all lines of one file would meet in a single one otherwise.
    files = F.broadcast(lines.select(F.md5("source_file").alias("delivery")).distinct()).alias("files")
    same = F.col("table.delivery").eqNullSafe(F.col("files.delivery"))
    return table.join(files, same, "left_semi").select(valid.columns)


def event_cluster_job(events: DataFrame, model_path: str, scored_path: str, k: int = 3, seed: int = 1234) -> DataFrame:
    """Train the event clustering, evaluate it on held-out rows, save the model and write scored rows.

    The model (features, k-means and cluster numbering) overwrites ``model_path``;
    the scored held-out rows, with the feature vector as JSON text, go to
    ``scored_path`` as CSV and the write fails if that path already exists.
    """
    fitted = clustering.fit_event_clusters(events, k, seed)
    _write_event_clusters(fitted, events.columns, model_path, scored_path)
    quality = clustering.held_out_silhouette(fitted)
    error = clustering.held_out_wssse(fitted).first()["wssse"]
    return events.sparkSession.createDataFrame(
        [(fitted.train.count(), fitted.test.count(), quality, float(error))],
        "train_rows bigint, test_rows bigint, silhouette double, wssse double",
    )


def cluster_events(events: DataFrame, model_path: str, scored_path: str, k: int = 3, seed: int = 1234) -> DataFrame:
    """Train and save the event clustering, write the scored held-out rows and return them with their cluster.

    Paths are treated as in :func:`event_cluster_job`.
    """
    fitted = clustering.fit_event_clusters(events, k, seed)
    _write_event_clusters(fitted, events.columns, model_path, scored_path)
    return fitted.scored.select(*events.columns, "cluster")


def _write_event_clusters(fitted: clustering.EventClustering, columns: list[str], model_path: str, scored_path: str) -> None:
    save_model(fitted.model, model_path)
    write_predictions(fitted.scored.select(*columns, "scaled_features", "cluster"), scored_path)


def refresh_monthly_figures(known: DataFrame, arrived: DataFrame, path: str) -> DataFrame:
    """Bring the stored monthly figures up to date with newly arrived events and return all of them.

    Only months with arrived events are computed again, over the ``known`` and the arrived events together; the
    others stay as stored. ``refreshed`` marks the months that the last run replaced. Where nothing is stored yet,
    the figures of the known events are written first.
    """
    months = [r[0] for r in arrived.select(utc_period("event_time")).distinct().collect()]
    figures = scorecards.monthly_kpis(known).withColumn("refreshed", F.lit(False))
    try:
        stored_figures = read_written(known.sparkSession, path, schema=figures.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored_figures = stored(figures, path)
    bounds = [month_bounds(*map(int, month.split("-"))) for month in months if month]
    touched = reduce(or_, [(F.col("event_time") >= a) & (F.col("event_time") < b) for a, b in bounds], F.lit(False))
    now = scorecards.monthly_kpis(union_events(known.where(touched), arrived.select(*known.columns).where(touched)))
    # Months that an earlier run refreshed lose their mark.
    old = kept(stored_figures.where(F.col("refreshed") & ~F.col("period").isin(months)), "refreshed_before")
    return stored(now.withColumn("refreshed", F.lit(True)).unionByName(old.withColumn("refreshed", F.lit(False))), path)


# DuckDB SQL (tables as views named after them) stating what each job returns; the tests compare the jobs with it.

LOAD_EVENT_FILES_SQL = "SELECT *, strftime(timezone('UTC', event_time), '%Y-%m') AS period FROM shop_events"

TOP_PRODUCTS_JOB_SQL = products.TOP_PRODUCTS_SQL
