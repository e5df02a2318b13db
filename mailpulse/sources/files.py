"""CSV and Parquet readers and writers for job inputs and report folders.

Reports are folders of CSV part files written in overwrite mode: a rerun
replaces the whole folder, and the commit protocol only publishes a folder's
files (with its ``_SUCCESS`` marker) once every task has finished, so a
stopped run never leaves a report that looks complete.

Text is written as stored: leading and trailing spaces are kept (Spark would
trim them by default), an empty string is written quoted (``""``) and NULL
as an empty field, so the file keeps the difference between the two.

Text may hold line breaks, so that one task has to read a file from its
start to its end. A report therefore starts a new file every
``ROWS_PER_FILE`` rows: its files stay small however much a task writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailpulse.functions.expressions import strip_white_space
from mailpulse.sources.storage import is_file, listing
from mailpulse.sources.tables import read_parquet

ROWS_PER_FILE = 200_000
KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", "_committed", "_started", ".part-", "._SUCCESS")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that holds anything but Spark output.

    Overwriting replaces a report folder whole; this makes sure the folder
    given is a report folder (part files, markers, partition folders or
    leftovers of a stopped write) and not, by mistake, a folder of other
    files.
    """
    if is_file(spark, path):
        raise FileExistsError(f"{path} is a file, not a report folder")
    for name, is_folder in listing(spark, path).items():
        if not (name.startswith(_SPARK_OUTPUT_PREFIXES) or "=" in name and is_folder):
            raise FileExistsError(f"{path} holds {name!r}, which is not report output; not overwriting it")


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Read a table with a declared schema, binding columns by name (Parquet) or position (CSV).

    A field that does not fit its declared type becomes NULL. For CSV the
    first line is a header, a short row is padded with NULLs and extra fields
    are dropped. Large CSV files are read by several tasks; ``multi_line``
    allows line breaks inside quoted values, for which one task reads a file.
    """
    if fmt == "csv":
        return spark.read.schema(schema).options(header="true", mode="PERMISSIVE", multiLine=str(multi_line).lower()).csv(path)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    raise ValueError(f"unsupported input format: {fmt}")


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True, trim: bool = False
) -> DataFrame:
    """Read a CSV report folder, with a declared schema or with types inferred from the text.

    Text is read as written unless ``trim`` is set; an empty field and a quoted
    empty string both come back as NULL, as Spark's CSV reader does by default.
    """
    spaces = dict.fromkeys(KEEP_TEXT, "true") if trim else KEEP_TEXT
    reader = spark.read.options(header=str(header).lower(), multiLine="true", **spaces)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_report(
    df: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = False,
    max_records_per_file: int | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` as CSV.

    ``single_file`` gathers the rows into one partition with a shuffle, so
    the work before it stays parallel and only the final write is one task.
    ``max_records_per_file`` starts a new file after that many rows; it is
    ``ROWS_PER_FILE`` if not given, unless a single file is asked for.
    """
    check_replaceable(df.sparkSession, path)
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode("overwrite").options(header=str(header).lower(), **KEEP_TEXT)
    if not single_file:
        max_records_per_file = max_records_per_file or ROWS_PER_FILE
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)


def inferred_types(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV report to ``path`` and tell which types its columns have when inferred from all values.

    One row per column: position (from 1), column_name, declared_type,
    inferred_type and filled_values (neither NULL nor blank). A column without
    filled values comes back as text, and so does text that only partly looks like
    a time (``2024-01``).
    """
    write_report(df, path)
    back = read_report(df.sparkSession, path, trim=True)
    filled = [F.count_if(strip_white_space(F.col(f"`{c}`").cast("string")) != "").alias(f"_{i}") for i, c in enumerate(back.columns)]
    found = ["string" if i == "timestamp" != d else i for (_, d), (_, i) in zip(df.dtypes, back.dtypes)]
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.lit(declared).alias("declared_type"),
            F.lit(inferred).alias("inferred_type"), F.col(f"_{i}").alias("filled_values"),
        )
        for i, ((name, declared), inferred) in enumerate(zip(df.dtypes, found))
    ]
    return back.agg(*filled).select(F.inline(F.array(*rows)))
