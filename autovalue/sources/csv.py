"""Header CSV files: bulk-load exports and request files.

Exports are UTF-8 with CR LF line ends.  A field is quoted only when it holds
a comma, a double quote or a line break, inner quotes are doubled, an empty
string is written as ``""`` and NULL as an empty field.  Leading and trailing
blanks are kept: they are part of the text keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from autovalue.schemas import ADHOC_REQUESTS

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Marks a quoted empty field while reading, so that it can be told apart
# from an empty (NULL) field.  A control character never occurs in the text
# columns of these tables.
_EMPTY_MARK = "\u0001"


def _header_text(names: list[str]) -> str:
    out = []
    for n in names:
        out.append('"' + n.replace('"', '""') + '"' if any(ch in n for ch in ',"\r\n') else n)
    return ",".join(out)


# Field formatting of one line: quote only when needed, double inner quotes,
# "" for an empty string, nothing for NULL, blanks kept, ISO dates.
_FORMAT = {
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

#: Written and read as Spark's own text for them, which has a fraction of the second only where it isn't zero.
_TIMES = (TimestampType, TimestampNTZType)

#: Low bits of ``monotonically_increasing_id``: the row's position in its partition.
_ROW_IN_PARTITION = (1 << 33) - 1

#: Lines of an exported file at most.  A file whose values may hold line breaks is read by one task.
FILE_ROWS = 200_000


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as a header CSV file set to folder ``path``, replacing it.

    Each row becomes one line with ``to_csv`` (which leaves line breaks inside
    quoted values as they are) and the text writer ends lines with CR LF.
    Each task starts a new part file after every ``FILE_ROWS`` rows, and the
    first line of each file carries the header (the low bits of
    ``monotonically_increasing_id`` are the row's place in its partition), so
    the export scales with the data, needs no extra pass, and every file can be
    bulk-loaded on its own.  ``order_by`` sorts the rows.  A result without rows
    becomes one file with the header alone.
    """
    out = df.orderBy(*order_by) if order_by else df
    shown = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, _TIMES) else F.col(f.name) for f in out.schema]
    line = F.to_csv(F.struct(*shown), _FORMAT)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION)) % FILE_ROWS == 0
    header = _header_text(out.columns) + "\r\n"
    value = F.when(first, F.concat(F.lit(header), line)).otherwise(line).alias("value")
    written = lambda lines: lines.write.mode("overwrite").option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_ROWS).text(path)
    written(out.select(value))
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        written(spark.range(1).select(F.lit(_header_text(out.columns)).alias("value")))


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export of :func:`export_csv` back with ``schema``.

    Quoted empty strings come back as empty strings and empty fields as NULL.
    """
    options = dict(_READ_OPTIONS)
    options.update({"multiLine": "true", "emptyValue": _EMPTY_MARK, "mode": "FAILFAST"})
    read_as = [StructField(f.name, StringType()) if isinstance(f.dataType, _TIMES) else f for f in schema.fields]
    df = spark.read.schema(StructType(read_as)).options(**options).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        elif isinstance(f.dataType, _TIMES):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_requests_csv(spark: SparkSession, path: str, schema: StructType = ADHOC_REQUESTS,
                      encoding: str = "UTF-8") -> DataFrame:
    """Read valuation requests from header CSV files, matching columns by header name.

    Every field is read as text and converted with ``try_cast``, so an empty
    or unparsable field becomes NULL instead of failing the job, and the
    columns may come in any order.  Only a full ``yyyy-MM-dd`` is a date: a year
    alone is not taken for its first day.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"request file lacks columns {missing}")

    def typed(f: StructField) -> Column:
        text = F.trim(F.col(f.name))
        full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text) if isinstance(f.dataType, DateType) else text
        return full.try_cast(f.dataType).alias(f.name)

    return raw.select(*[typed(f) for f in schema.fields])
