"""Title and body text of stored web pages.

Each page is parsed once by a small per-page helper inside Arrow batches
(``mapInPandas``); pages without a first-level heading, or whose markup
cannot be read, are skipped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from halyard.functions.html_text import extract_article
from halyard.sources.tables import read_table

ARTICLE_SCHEMA = "page_id bigint, url string, title string, text string, n_paragraphs int"


def extract_articles(pages: DataFrame) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = []
            for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                got = extract_article(html)
                if got is not None:
                    rows.append((int(pid), url, got[0], got[1], int(got[2])))
            yield pd.DataFrame(rows, columns=["page_id", "url", "title", "text", "n_paragraphs"])
    return pages.select("page_id", "url", "html").mapInPandas(run, ARTICLE_SCHEMA)


def article_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_articles(read_table(spark, data_dir, "pages"))
