"""Tag documents of films and recommendations from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.neighbours import nearest_neighbours
from halyard.plans.news import STOP_WORDS, count_vectors, porter_stem, top_terms
from halyard.session import stored
from halyard.sources.tables import read_table


def _names(col: str, fields: str = "name string") -> Column:
    """The records of a JSON list; null or unreadable text has none."""
    return F.coalesce(F.from_json(col, f"array<struct<{fields}>>"), F.array())


def item_tags_of(movies: DataFrame, credits: DataFrame, cast: int = 3) -> DataFrame:
    """One row per film with its tags in lower case: the words of the
    overview, genres, keywords, the first ``cast`` actors by billing and the
    first director. Spaces within a name are removed, so that it is one tag."""
    people = credits.select(
        F.col("movie_id").alias("_id"),
        F.slice(F.array_sort(_names("cast", "order int, name string")), 1, cast)["name"].alias("_cast"),
        F.slice(F.filter(_names("crew", "name string, job string"), lambda p: p["job"] == "Director"), 1, 1)["name"]
        .alias("_director"))
    joined = movies.join(people, F.col("movie_id") == F.col("_id"), "left")
    none = F.array().cast("array<string>")
    named = F.concat(_names("genres")["name"], _names("keywords")["name"],
                     F.coalesce("_cast", none), F.coalesce("_director", none))
    words = F.filter(F.split(F.coalesce("overview", F.lit("")), r"\s+"), lambda w: w != "")
    tags = F.concat(words, F.transform(F.array_compact(named), lambda n: F.regexp_replace(n, r"\s+", "")))
    return joined.select("movie_id", "title", F.lower(F.array_join(tags, " ")).alias("tags"))


def film_terms(tags: DataFrame) -> DataFrame:
    """Stemmed terms of each film's tags with their counts; single characters
    and stop words are left out."""
    pieces = tags.select("movie_id", F.explode(F.split("tags", r"[^\p{L}\p{N}]+")).alias("piece")).where("piece <> ''")
    counts = pieces.groupBy("movie_id", "piece").agg(F.count(F.lit(1)).alias("n"))
    stems = counts.select("piece").distinct().withColumn("term", porter_stem("piece"))  # each word is stemmed once
    return (counts.join(stems.where((F.length("term") > 1) & ~F.col("term").isin(*STOP_WORDS)), "piece")
            .groupBy(F.col("movie_id").alias("article_id"), "term").agg(F.sum("n").alias("count")))


def recommendations_of(movies: DataFrame, credits: DataFrame, n: int = 5, max_features: int = 5000) -> DataFrame:
    """The ``n`` most similar other films of every film by the cosine of their
    term counts. Films without credits, overview, keywords or crew are left out."""
    movies = (movies.where("overview is not null and keywords is not null")
              .join(credits.where("crew is not null").select("movie_id"), "movie_id", "left_semi"))
    counts = stored(film_terms(item_tags_of(movies, credits)), "film_terms")
    counts = counts.join(F.broadcast(top_terms(counts, max_features)), "term", "left_semi")  # at most max_features rows
    near = nearest_neighbours(count_vectors(counts), n, max_features, min_score=0.0, digits=9)
    titles = movies.select("movie_id", "title")
    return (near.select(F.col("id").alias("movie_id"), F.col("rank").cast("int"), F.col("other").alias("recommended_id"), F.col("score").alias("cosine"))
            .join(titles, "movie_id").join(titles.select(F.col("movie_id").alias("recommended_id"), F.col("title").alias("recommended_title")), "recommended_id")
            .select("movie_id", "title", "rank", "recommended_id", "recommended_title", "cosine"))


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations_of(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"))


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_tags_of(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"))
