"""Writing result tables.

Partitioned writes replace only the partitions they cover (dynamic partition
overwrite), so rerunning a month rewrites that month and leaves the others
alone. A covered partition without new rows is emptied. A write that is stopped
while it commits can leave covered partitions empty; a rerun fills them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_folder

#: CSV options that keep text exactly as it is (Spark's writer trims spaces unless told not to).
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("period",),
    fmt: str = "parquet",
    header: bool = True,
) -> None:
    """Write ``df`` partitioned by ``by``; each written partition replaces the old one as a whole."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    if fmt == "csv":
        writer = writer.options(**EXACT_CSV).option("header", header)
    writer.format(fmt).save(path)


def empty_partitions(path: str, covers: DataFrame, schema: T.StructType, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace every stored partition that a row of ``covers`` names by an empty one.

    ``covers`` has some or all of the text columns ``by``. Only names of partitions reach the driver.
    """
    spark = covers.sparkSession
    try:
        held = read_written(spark, path, fmt, schema).select(*by).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    covers = covers.distinct().alias("covers")
    same = [F.col(f"held.{c}").eqNullSafe(F.col(f"covers.{c}")) for c in covers.columns]
    nothing = spark.createDataFrame([], T.StructType([field for field in schema if field.name not in by]))
    for row in held.alias("held").join(covers, same, "left_semi").collect():
        names = ["__HIVE_DEFAULT_PARTITION__" if value is None else value for value in row]
        write_table(nothing, "/".join([path.rstrip("/"), *(f"{c}={name}" for c, name in zip(by, names))]), fmt)


def stored(
    df: DataFrame, path: str, by: Sequence[str] = ("period",), fmt: str = "parquet", covers: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` partitioned by ``by`` (replacing those partitions) and return it as stored.

    Partitions named by ``covers`` are replaced too where ``df`` has no rows for
    them. The table is read back with the schema it was written with, so an empty
    result reads as an empty table instead of a folder with nothing to infer from.
    """
    if covers is not None:
        empty_partitions(path, covers, df.schema, by, fmt)
    write_partitioned(df, path, by=by, fmt=fmt)
    return read_written(df.sparkSession, path, fmt=fmt, schema=df.schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", by: Sequence[str] = (), header: bool = True) -> None:
    """Write ``df`` as one dataset, replacing whatever this path held, also in sessions that overwrite by partition."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer = writer.options(**EXACT_CSV).option("header", header)
    writer.format(fmt).save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """One result table as CSV with a header."""
    write_table(df, path, fmt="csv")


def write_report(tables: Mapping[str, DataFrame], path: str, by: Sequence[str] = ("period",), fmt: str = "parquet") -> None:
    """Write a named set of tables, each as its own dataset partitioned by ``by``."""
    for name, table in tables.items():
        write_partitioned(table, f"{path.rstrip('/')}/{name}", by=by, fmt=fmt)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read from there.

    It is computed once, survives lost executors, and the planner knows its size.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return read_written(df.sparkSession, path, schema=df.schema)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read back a dataset written by this module."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def vector_as_text(column: str):
    """A vector column as JSON text that keeps a sparse vector sparse (size, indices, values)."""
    return F.regexp_extract(F.to_json(F.struct(F.col(column).alias("v"))), r'^\{"v":(.*)\}$', 1)


def write_predictions(scored: DataFrame, path: str, vector_columns: Sequence[str] = ("scaled_features",)) -> None:
    """Scored rows as CSV with a header, vectors as JSON text; fails if ``path`` already exists."""
    columns = [vector_as_text(c).alias(c) if c in vector_columns else F.col(c) for c in scored.columns]
    scored.select(*columns).write.mode("errorifexists").options(**EXACT_CSV).csv(path)


def save_model(model, path: str) -> None:
    """Persist a fitted model or pipeline, replacing an earlier save at ``path``."""
    model.write().overwrite().save(path)
