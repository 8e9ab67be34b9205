"""News from differently laid out source files, as one labelled corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.sources.tables import SCHEMAS

#: What the label words of fact-checked statements mean: 1 is real, 0 is fake.
TRUTH_LABELS = {"true": 1, "mostly-true": 1, "half-true": 0, "barely-true": 0, "false": 0, "pants-fire": 0}


@dataclass(frozen=True)
class NewsFiles:
    """Files of one layout.

    ``columns`` names the fields of files without a header line. ``mapping`` says
    which field fills a column of the corpus where the names differ. The label is
    ``label`` for all rows, or the field of that name, as a word from ``words`` if
    there are any. ``dataset`` names the source, unless the files have that field."""
    path: str
    dataset: str | None = None
    sep: str = ","
    columns: Sequence[str] = ()
    mapping: Mapping[str, str] = field(default_factory=dict)
    label: int | None = None
    words: Mapping[str, int] = field(default_factory=dict)


def read_news_files(spark: SparkSession, files: NewsFiles) -> DataFrame:
    """One source in the columns of the corpus. Empty values and columns that
    the source lacks are null; all other text stays as it is."""
    reader = (spark.read.option("header", not files.columns).option("sep", files.sep).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1))
    if files.columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in files.columns))
    rows = reader.csv(files.path)
    fixed = {"dataset": files.dataset, "label": files.label}
    out = []
    for column in SCHEMAS["news_corpus"]:
        name = files.mapping.get(column.name, column.name)
        value = F.lit(fixed[column.name]) if fixed.get(column.name) is not None else F.col(name) if name in rows.columns else F.lit(None)
        if column.name == "label" and files.words:
            value = F.create_map(*[F.lit(x) for pair in files.words.items() for x in pair])[value]
        out.append(value.cast(column.dataType).alias(column.name))
    return rows.select(out)


def import_news(spark: SparkSession, sources: Sequence[NewsFiles], out: str) -> DataFrame:
    """Write all articles with a text to ``out`` and return them read back."""
    news = reduce(DataFrame.unionAll, [read_news_files(spark, s) for s in sources])
    news.where("text is not null").write.parquet(out)
    return spark.read.schema(SCHEMAS["news_corpus"]).parquet(out)
