"""Files in class-named folders as a labelled table.

``binaryFile`` lists and reads the files in parallel; the class is the
name of the folder right under the root, and its index is the position of
that name among the sorted class names (a list as long as the number of
classes, gathered once).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labelled_files(spark: SparkSession, root: str, as_text: bool = False) -> DataFrame:
    """(path, class_name, class_index, length, content) per file under
    root/<class>/…; content is text when ``as_text``."""
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    pattern = "^(?:file:)?" + re.escape(re.sub("^file:", "", root)) + "/([^/]+)/"
    named = files.withColumn("class_name", F.regexp_extract("path", pattern, 1))
    classes = sorted(r[0] for r in named.select("class_name").distinct().collect())
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("class_name")) - 1
    content = F.decode("content", "UTF-8") if as_text else F.col("content")
    return named.select("path", "class_name", index.cast("int").alias("class_index"),
                        "length", content.alias("content"))
