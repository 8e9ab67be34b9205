"""Delimited text files with local number and date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructType

NULL_WORDS = ("", "NA", "N/A", "null", "None")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";", decimal: str = ",",
                   dates: str = "dd/MM/yyyy", nulls: Sequence[str] = NULL_WORDS, encoding: str = "UTF-8") -> DataFrame:
    """Read headerless files by position into the declared columns.

    Numbers may use ``decimal`` as their point, and days are written as
    ``dates``. The words in ``nulls`` mean a missing number or date; in a text
    column they stay text; there "" is empty text and nothing at all is null. Fields in double quotes may hold separators, quotes
    (doubled) and line breaks. Fields beyond the schema are ignored. A number
    or date that cannot be read stops the job."""
    raw = StructType()
    for f in schema:
        raw = raw.add(f.name, StringType())
    text = (spark.read.schema(raw).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("encoding", encoding).option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxCharsPerColumn", -1).option("nullValue", "\u0000").csv(path))

    def typed(name: str, kind) -> Column:
        value = F.when(~F.trim(name).isin(*nulls), F.trim(name))
        if isinstance(kind, DateType):
            return F.to_date(value, dates)
        if isinstance(kind, NumericType):
            return F.translate(value, decimal, ".").cast(kind)
        return F.col(name).cast(kind)

    return text.select(*[typed(f.name, f.dataType).alias(f.name) for f in schema])
