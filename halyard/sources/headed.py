"""CSV files with a header line and no declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_WORDS = ("", "NA", "N/A", "NaN", "null", "None")
#: Types from the narrowest on, with the texts that they take.
_PATTERNS = {"bigint": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
             "boolean": r"^(?i:true|false)$"}


def read_headed_text(spark: SparkSession, path: str, sep: str = ",", nulls: Sequence[str] = NULL_WORDS,
                     line_breaks: bool = True) -> DataFrame:
    """Read all columns as text; a value that is one of ``nulls`` is null.

    Fields in double quotes may hold separators, quotes (doubled) and line
    breaks. Without ``line_breaks``, large files are split over many tasks."""
    text = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", line_breaks).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1).csv(path))
    return text.select(*[F.when(~_name(c).isin(*nulls), _name(c)).alias(c) for c in text.columns])


def _name(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def column_types(text: DataFrame) -> DataFrame:
    """The narrowest type that fits every value of each text column.

    One aggregate over all rows, so that a single late word makes a column of
    numbers text. Returns ``column_name``, ``position`` (from 1), ``data_type``
    (bigint, double, boolean or string), ``rows`` and ``nulls``; a column without
    values is text."""
    found = []
    for i, c in enumerate(text.columns):
        value = _name(c)
        fits = {t: value.rlike(p) for t, p in _PATTERNS.items()}
        # digits beyond 64 bits are a double
        fits["bigint"] = F.when(value.isNotNull(), fits["bigint"] & value.try_cast("bigint").isNotNull())
        found += [F.count(value).alias(f"n{i}"), *[F.bool_and(fits[t]).alias(f"{t}{i}") for t in _PATTERNS]]
    totals = text.agg(F.count(F.lit(1)).alias("rows"), *found)
    kinds = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                      F.coalesce(*[F.when(F.col(f"{t}{i}"), F.lit(t)) for t in _PATTERNS], F.lit("string")).alias("data_type"),
                      F.col("rows"), (F.col("rows") - F.col(f"n{i}")).alias("nulls")) for i, c in enumerate(text.columns)]
    return totals.select(F.inline(F.array(*kinds)))


def import_headed(spark: SparkSession, path: str, out: str, **options) -> DataFrame:
    """Read CSV files, write them to ``out`` as a typed table and return the
    types found, as :func:`column_types` does."""
    text = read_headed_text(spark, path, **options)
    rows = column_types(text).collect()  # one row per column
    text.select(*[_name(r["column_name"]).cast(r["data_type"]).alias(r["column_name"]) for r in rows]).write.parquet(out)
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, rows long, nulls long")
