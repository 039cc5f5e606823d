"""Loading delivered comma-separated source files into typed stored tables.

Each file set has a header line, ISO dates and timestamps, money with up to two
decimals, empty fields for nulls and double-quote quoting.  Columns are never
inferred: every field is read as text and then converted to its declared type,
and a field that does not convert exactly fails the whole load, so no row is
dropped or silently nulled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.schemas import SCHEMAS
from playerpulse.session import run_dir
from playerpulse.sources.store import write_table
from playerpulse.sources.tables import conform

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Money text: optional sign, up to ten integer digits, up to two decimals.
MONEY_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # a header in another order fails the load
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


class MalformedSourceError(ValueError):
    """A delivered file holds a field that cannot be read as its type."""


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(converted value, true when a non-empty field does not convert)."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(False)
    if isinstance(dtype, T.DecimalType):
        ok = text.rlike(MONEY_PATTERN)
        value = F.when(ok, text).cast(dtype)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = text.rlike(INTEGER_PATTERN)
        value = F.when(ok, text).try_cast(dtype)
        ok = ok & value.isNotNull()
    elif isinstance(dtype, T.DateType):
        ok = text.rlike(DATE_PATTERN)
        value = F.try_to_date(F.when(ok, text), "yyyy-MM-dd")
        ok = ok & value.isNotNull()
    elif isinstance(dtype, T.TimestampType):
        value = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
        ok = value.isNotNull()
    else:
        raise TypeError(f"unsupported column type {dtype}")
    return value, text.isNotNull() & ~ok


def _fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line is not a record of its own: it opens or closes a quoted field
    that goes on in another line, or holds a carriage return before its end."""
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n")
    return not lines.where((quotes % 2 == 1) | line.rlike("\r[^\n]")).isEmpty()


def read_source_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's delivered files and convert them to the declared types.

    Next to each column is a ``_bad_<column>`` flag, true where a non-empty
    field does not convert.  Files are read in parts by many tasks, and each as a
    whole only where fields hold line breaks.
    """
    schema = SCHEMAS[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS, multiLine=_fields_span_lines(spark, path)).schema(text_schema).csv(path)
    cols, bad = [], []
    for f in schema.fields:
        value, is_bad = _typed(F.col(f.name), f.dataType)
        cols.append(value.alias(f.name))
        bad.append(is_bad.alias(f"_bad_{f.name}"))
    return raw.select(*cols, *bad)


def _check(typed: DataFrame, table: str) -> None:
    bad_cols = [c for c in typed.columns if c.startswith("_bad_")]
    counts = typed.agg(*[F.count(F.when(F.col(c), 1)).alias(c) for c in bad_cols]).first()
    problems = {c[len("_bad_"):]: counts[c] for c in bad_cols if counts[c]}
    if problems:
        raise MalformedSourceError(f"{table}: fields that are not of their declared type: {problems}")


def load_source_files(spark: SparkSession, files: dict[str, str], folder: str) -> DataFrame:
    """Load each table's delivered files (``files`` maps table name to path) into
    typed tables below ``folder``, in place of earlier loads, and report the rows
    stored.

    Files are parsed once, into a new folder that still has a validation flag for
    each column.  Tables are replaced only when none has an unreadable field,
    so a malformed file leaves all of them as they were.
    """
    parsed = {}
    for table, path in files.items():
        staged = run_dir(spark, f"parsed-{table}")
        read_source_csv(spark, path, table).write.parquet(staged)
        parsed[table] = spark.read.parquet(staged)
        _check(parsed[table], table)
    for table, typed in parsed.items():
        write_table(conform(typed, table), f"{folder}/{table}.parquet")
    counts = [
        spark.read.parquet(f"{folder}/{table}.parquet")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(table).alias("table_name"), "rows_loaded")
        for table in files
    ]
    return reduce(DataFrame.unionByName, counts)
