"""Readers for the raw marketplace tables.

Every table is read against its declared schema (``schemas.SCHEMAS``): a
missing table or column raises, extra columns are ignored, and each column is
cast to its declared type. Parquet is the default format; CSV exports are read
by header name, so the column order of a file does not matter.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from marketlens.sources.schemas import ORDERED_BY_POSITION, SCHEMAS


class SourceError(ValueError):
    """A raw table is missing or lacks a declared column."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table under ``root`` (``<root>/<name>.<fmt>``)."""
    return os.path.join(root, f"{name}.{fmt}")


def _conform(df: DataFrame, name: str, path: str) -> DataFrame:
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"table {name} at {path} lacks column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_source(spark: SparkSession, path: str, name: str, check_columns: bool = True) -> DataFrame:
    """Read one raw table stored as Parquet with its declared schema.

    With ``check_columns`` the file footers are read first and a declared
    column missing from the files raises; without it the declared schema is
    applied directly (no footer read), as a production reader does once the
    sources have been validated. A missing table raises either way, and a
    column stored with another type fails the scan.
    """
    try:
        if check_columns:
            return _conform(spark.read.parquet(path), name, path)
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as exc:
        raise SourceError(f"table {name} is missing or unreadable at {path}") from exc


def read_csv_source(
    spark: SparkSession,
    path: str,
    name: str,
    null_values: Iterable[str] = (),
) -> DataFrame:
    """Read one headed CSV export and conform it to its schema.

    Columns are matched by header name and the strings in ``null_values`` are
    read as NULL. A value that does not fit its column's type fails the job
    with the table, column and value named, so no amount is lost silently.
    Review comments hold quoted line breaks, so reviews are parsed with
    ``multiLine``; that reads each file in one task, which is why it is limited
    to that table. Tables whose export carries no position column get
    ``source_order`` from file names and the places of rows in their files.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if name == "order_reviews":
        reader = reader.option("multiLine", True)
    try:
        raw = reader.csv(path)
    except AnalysisException as exc:
        raise SourceError(f"table {name} is missing or unreadable at {path}") from exc
    if name in ORDERED_BY_POSITION and "source_order" not in raw.columns:
        raw = _with_export_order(raw)
    nulls = list(null_values)
    if nulls:
        raw = raw.select(
            *[F.when(F.col(c).isin(nulls), F.lit(None)).otherwise(F.col(c)).alias(c) for c in raw.columns]
        )
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SourceError(f"table {name} at {path} lacks column(s) {', '.join(missing)}")
    return raw.select(*[_parsed(name, f).alias(f.name) for f in schema.fields])


def _parsed(table: str, field: StructField) -> Column:
    value = F.col(field.name)
    parsed = value.try_cast(field.dataType)
    kind = field.dataType.simpleString()
    problem = F.concat(F.lit(f"table {table}, column {field.name}: not a {kind}: "), value.cast("string"))
    return F.when(value.isNull() | parsed.isNotNull(), parsed).otherwise(F.raise_error(problem))


def _with_export_order(rows: DataFrame) -> DataFrame:
    """Adds ``source_order``: by file name, then by place in the file.

    A task reads its part of a file from front to back and a part has fewer
    rows than bytes. So the byte at which a part begins, plus the number of the
    row within its task, grows along the file.
    """
    paths = list(enumerate(sorted(rows.inputFiles())))
    # one short row per file of the export, all listed here already
    files = F.broadcast(rows.sparkSession.createDataFrame(paths, "_file long, _path string"))
    placed = rows.withColumns(
        {
            "_path": F.input_file_name(),
            "_begin": F.col("_metadata.file_block_start"),
            "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1),
        }
    )
    order = F.shiftleft("_file", 44) + F.col("_begin") + F.col("_row")
    return placed.join(files, "_path", "left").withColumn("source_order", order).select(*rows.columns, "source_order")


class Sources(Mapping[str, DataFrame]):
    """The raw tables under one folder, read on first use.

    ``Sources(spark, root)`` maps each raw table name to a DataFrame with the
    declared schema; ``check_columns=True`` also verifies every declared
    column against the file footers before use. Tables can also be supplied directly (``tables=``), which is how
    tests and streaming micro-batches pass in their own frames.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "parquet",
        tables: Mapping[str, DataFrame] | None = None,
        check_columns: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.check_columns = check_columns
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._tables:
            if self.root is None:
                raise SourceError(f"table {name} was not supplied")
            path = table_path(self.root, name, self.fmt)
            if self.fmt == "parquet":
                self._tables[name] = read_parquet_source(self.spark, path, name, self.check_columns)
            elif self.fmt == "csv":
                self._tables[name] = read_csv_source(self.spark, path, name)
            else:
                raise SourceError(f"unsupported format {self.fmt}")
        return self._tables[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def replace(self, **tables: DataFrame) -> Sources:
        """A copy with some tables swapped for the given frames."""
        merged = {n: df for n, df in self._tables.items()}
        merged.update(tables)
        return Sources(self.spark, self.root, self.fmt, merged, self.check_columns)
