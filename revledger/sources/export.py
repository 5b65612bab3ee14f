"""CSV export of the ledger and registration of named SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

# Options shared by the writer and the reader so that a round trip is exact:
# RFC 4180 quoting (inner quotes doubled), empty field for NULL, quoted
# empty field for an empty string, ISO dates, UTF-8.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, columns: list[str] = LEDGER_COLUMNS) -> None:
    """Write ``df`` as a folder of CSV files with a header and a fixed
    column order. Decimals keep their scale, so amounts have two places. The
    folder must be new, so that a failed export never harms an earlier one."""
    df.select(*columns).write.options(**_CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema=LEDGER_SCHEMA) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with its schema."""
    opts = dict(_CSV_OPTIONS)
    opts.pop("lineSep")
    # On reading, an unquoted empty field is NULL and a quoted empty field
    # the empty string: the parser reports the first as the NUL character,
    # which is then read as NULL.
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    return (
        spark.read.schema(schema)
        .options(**opts)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*[F.col(f.name) for f in schema.fields])
    )


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a session view under its name and return
    (view_name, row_count), counting what selecting everything returns."""
    counts = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        one = spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}")
        counts = one if counts is None else counts.unionByName(one)
    return counts
