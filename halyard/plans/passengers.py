"""Passenger records: household features, a filled-in training table and a
survival model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.evaluation import classification_report
from halyard.operators.networks import fit_network
from halyard.operators.quantiles import exact_quantiles
from halyard.operators.ranking import seeded_row_number
from halyard.session import fresh_path
from halyard.sources.tables import read_table

#: Titles as they stand in names, and the group that each belongs to.
TITLE_GROUPS = {
    "Mr": "Mr", "Miss": "Miss", "Mrs": "Mrs", "Master": "Master", "Dr": "Rare", "Rev": "Rare",
    "Col": "Rare", "Major": "Rare", "Mlle": "Miss", "Ms": "Miss", "Lady": "Rare", "Sir": "Rare",
    "Mme": "Mrs", "Don": "Rare", "Capt": "Rare", "Countess": "Rare", "Jonkheer": "Rare",
    "Dona": "Rare",
}


def household_features_of(passengers: DataFrame) -> DataFrame:
    """Adds title (unknown ones are null), family_size (self included),
    is_alone, family_band, deck and has_cabin."""
    groups = F.create_map(*[F.lit(x) for pair in TITLE_GROUPS.items() for x in pair])
    relatives = F.col("sibsp") + F.col("parch")
    return passengers.select(
        "*", F.element_at(groups, F.regexp_extract("name", r" ([A-Za-z]+)\.", 1)).alias("title"),
        (relatives + 1).cast("bigint").alias("family_size"),
        (relatives == 0).cast("int").alias("is_alone"),
        F.when(relatives == 0, "Alone").when(relatives <= 3, "Small").otherwise("Large").alias("family_band"),
        F.coalesce(F.substring("cabin", 1, 1), F.lit("Unknown")).alias("deck"),
        F.col("cabin").isNotNull().cast("int").alias("has_cabin"))


def passenger_dataset_of(passengers: DataFrame) -> DataFrame:
    """One row per passenger with gaps filled: ages by class and title, fares
    by class, ports by the most frequent one; age and fare bands."""
    p = household_features_of(passengers)
    ages = p.groupBy("pclass", "title").agg(F.median("age").alias("_age"))
    p = p.join(ages.withColumnsRenamed({"pclass": "_c", "title": "_t"}),
               (F.col("pclass") == F.col("_c")) & (F.col("title") == F.col("_t")), "left")
    p = p.withColumn("age", F.coalesce("age", "_age"))
    fares = p.groupBy(F.col("pclass").alias("_p")).agg(F.median("fare").alias("_fare"))
    p = p.join(fares, F.col("pclass") == F.col("_p"), "left").withColumn("fare", F.coalesce("fare", "_fare"))
    age = exact_quantiles(p, [], "age", [0.5], ["m"]).first()
    cuts = exact_quantiles(p, [], "fare", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    port = (p.where("embarked is not null").groupBy("embarked").count()
            .orderBy(F.col("count").desc(), "embarked").first())
    q1, q2, q3 = (F.lit(cuts[k] if cuts else None).cast("double") for k in ("q1", "q2", "q3"))
    p = p.withColumn("age", F.coalesce("age", F.lit(age["m"] if age else None).cast("double")))
    a, f = F.col("age"), F.col("fare")
    return p.select(
        "passenger_id", "survived", "pclass", "sex",
        F.coalesce("embarked", F.lit(port[0] if port else None).cast("string")).alias("embarked"),
        "title", "family_size", "is_alone", "has_cabin", "age",
        F.when((a > 0) & (a <= 12), "Child").when((a > 12) & (a <= 18), "Teen")
        .when((a > 18) & (a <= 35), "Adult").when((a > 35) & (a <= 60), "Middle")
        .when((a > 60) & (a <= 100), "Senior").alias("age_group"),
        "fare", F.when(f <= q1, "Low").when(f <= q2, "Medium").when(f <= q3, "High")
        .when(f.isNotNull(), "Very High").alias("fare_group"))


def survival_model_of(table: DataFrame, report_path: str, hidden=(512, 256, 128), seed: int = 42) -> DataFrame:
    """Fit a network on a stratified 80% of the rows, score all, and write the
    test rows' confusion counts, precision, recall and F1 to ``report_path``."""
    numbers, names = ["pclass", "family_size", "is_alone", "has_cabin"], ["sex", "embarked", "title", "age_group", "fare_group"]
    rows = seeded_row_number(table, ["survived"], ["passenger_id"], seed=seed, name="_s").withColumn(
        "split", F.when(F.col("_s") < F.round(F.col("_s_n") * 0.2), "test").otherwise("train"))
    columns = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}") for c in numbers]
    for c in names:  # a handful of levels each
        for level in sorted(r[0] for r in table.select(c).where(F.col(c).isNotNull()).distinct().collect()):
            columns.append(F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)).alias(f"_{c}_{len(columns)}"))
    wide = rows.select("passenger_id", "split", "survived", *columns).cache()
    inputs = [c for c in wide.columns if c.startswith("_")]
    train = wide.where("split = 'train'")
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]).fit(train)
    counted = train.groupBy("survived", *inputs).agg(F.count(F.lit(1)).alias("passengers"))
    probabilities = fit_network(scaling.transform(counted), "survived", "passengers", hidden, steps=60, seed=seed)
    p = probabilities("features")[1]
    scored = scaling.transform(wide).select("passenger_id", "split", "survived", p.alias("probability"),
                                          (p > 0.5).cast("int").alias("predicted"))
    classification_report(scored.where("split = 'test'").select(
        F.col("survived").alias("label"), F.col("predicted").alias("prediction"))).write.parquet(report_path)
    return scored


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_features_of(read_table(spark, data_dir, "passengers"))


def passenger_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_dataset_of(read_table(spark, data_dir, "passengers"))


def passenger_survival_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_model_of(passenger_dataset_build(spark, data_dir), fresh_path(spark, "survival_report"))


# Plain SQL statement of the training table, for the tests.
PASSENGER_DATASET_SQL = f"""WITH h AS (SELECT *, CASE regexp_extract(name, ' ([A-Za-z]+)\\.', 1)
  {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_GROUPS.items())} END AS title FROM passengers),
a AS (SELECT *, coalesce(age, CASE WHEN title IS NOT NULL THEN median(age) OVER (PARTITION BY pclass, title) END) AS a1,
  coalesce(fare, median(fare) OVER (PARTITION BY pclass)) AS f1 FROM h),
b AS (SELECT *, coalesce(a1, (SELECT median(a1) FROM a)) AS a2 FROM a),
q AS (SELECT quantile_cont(f1, 0.25) AS q1, quantile_cont(f1, 0.5) AS q2, quantile_cont(f1, 0.75) AS q3 FROM a),
e AS (SELECT embarked AS port FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT passenger_id, survived, pclass, sex, coalesce(embarked, port) AS embarked, title,
  CAST(sibsp + parch + 1 AS BIGINT) AS family_size, CAST(sibsp + parch = 0 AS INTEGER) AS is_alone,
  CAST(cabin IS NOT NULL AS INTEGER) AS has_cabin, a2 AS age,
  CASE WHEN a2 <= 0 OR a2 > 100 THEN NULL WHEN a2 <= 12 THEN 'Child' WHEN a2 <= 18 THEN 'Teen'
       WHEN a2 <= 35 THEN 'Adult' WHEN a2 <= 60 THEN 'Middle' WHEN a2 <= 100 THEN 'Senior' END AS age_group,
  f1 AS fare, CASE WHEN f1 <= q1 THEN 'Low' WHEN f1 <= q2 THEN 'Medium' WHEN f1 <= q3 THEN 'High'
       WHEN f1 IS NOT NULL THEN 'Very High' END AS fare_group
FROM b, q LEFT JOIN e ON true"""
