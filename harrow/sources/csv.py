"""Headed CSV files written and read so that text survives unchanged.

Writing quotes the fields that need it: those holding the delimiter, a quote, a line
break or white space at an edge, which many programs trim, and empty texts. Quotes inside
are doubled. NULL is an empty field without quotes. Spark's CSV writer cannot quote by edge
spaces and keep NULL apart at the same time, so lines are put together here and written as
text. Reading accepts fields spanning lines; an empty field or text reads back as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What makes a field need quotes.
QUOTED = r'[,"\r\n]|^\s|\s$|^$'

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_field(value: Column) -> Column:
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(QUOTED), quoted).otherwise(text)


def csv_line(fields: list[Column]) -> Column:
    return reduce(lambda a, b: F.concat(a, F.lit(","), b), map(csv_field, fields))


def csv_write(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a new folder of headed CSV part files at ``path``.

    An existing ``path`` is an error: nothing already there is replaced. Each part file
    begins with the header; without rows there is one that holds nothing else.
    """
    header = csv_line([F.lit(c) for c in df.columns])
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(header.alias("line"))
    else:
        # Row numbers begin anew, in their low 33 bits, with each part.
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        line = csv_line([F.col(f"`{c}`") for c in df.columns])
        lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def csv_read(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads a headed CSV file or folder; types are inferred unless ``schema`` is given."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
