"""Truck-visit calendar classifier: labelled dates from a visiting rule, class
encoding, a repeatable split, a boosted-tree model for several classes and
held-out accuracy."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload


def neighborhood_rule(month: Column, day: Column) -> Column:
    """Visiting rule: January gives 1 when day % 7 = 1, else 2; February to November
    give (day - 1) % 7 + 1; December gives 8."""
    return (F.when(month == 1, F.when(day % 7 == 1, 1).otherwise(2))
            .when(month == 12, 8)
            .otherwise((day - 1) % 7 + 1)).cast("int")


def calendar_rows(order_header: DataFrame) -> DataFrame:
    """One row per distinct order date with month, day and neighborhood label."""
    d = order_header.select(F.to_date("order_ts").alias("order_date")).distinct()
    return d.select("order_date", F.month("order_date").alias("month"), F.dayofmonth("order_date").alias("day")
                    ).withColumn("neighborhood", neighborhood_rule(F.col("month"), F.col("day")))


def calendar_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the calendar training table and return it as stored."""
    return write_and_reload(calendar_rows(read_table(spark, root, "order_header")),
                            out or new_location(spark, "calendar"))


def label_encode(df: DataFrame, column: str, output: str, drop_input: bool = True) -> DataFrame:
    """Replace ``column`` by ``output`` = position of its value among the distinct
    values present, sorted ascending (numerically for numbers), from 0. The distinct
    values are ranked in a small summary table, then joined back."""
    classes = df.select(column).distinct()
    # One row per class: the global window runs over the class summary only.
    ranked = classes.select(column, (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int").alias(output))
    out = df.join(ranked, column, "left")
    return out.drop(column) if drop_input else out


def calendar_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows with the neighborhood encoded as classes 0..k-1."""
    return label_encode(calendar_rows(read_table(spark, root, "order_header")), "neighborhood", "neighborhood2").select(
        "order_date", "month", "day", "neighborhood2")


def split_by_hash(df: DataFrame, key: str, test_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of ``key``, so the same seed
    and rows give the same split whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000))
    return df.withColumn("split", F.when(bucket < int(test_share * 10_000), "test").otherwise("train"))


def calendar_split(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Encoded calendar split into about 90% training and 10% test rows; both sets are
    written (as one table partitioned by ``split``)."""
    enc = calendar_label_encode(spark, root)
    path = out or new_location(spark, "calendar_split")
    stored = write_and_reload(split_by_hash(enc, "order_date", 0.1, seed), path, partition_by=["split"])
    return stored.select("order_date", "month", "day", "neighborhood2", "split")


def fit_classifier(train: DataFrame, features: list[str], label: str, max_iter: int = 5,
                   max_depth: int = 8) -> PipelineModel:
    """Boosted trees for several classes: one gradient-boosted binary model per class
    (one-vs-rest), on the given feature columns."""
    asm = VectorAssembler(inputCols=features, outputCol="_features")
    gbt = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, maxBins=64, seed=7)
    ovr = OneVsRest(classifier=gbt, featuresCol="_features", labelCol=label, predictionCol="prediction",
                    parallelism=8)
    # Boosting reads the training rows once per tree and class: keep them cached for
    # the fit (a lost block is recomputed from the stored split table).
    data = asm.transform(train.withColumn(label, F.col(label).cast("double"))).cache()
    try:
        model = ovr.fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[asm, model])


def neighborhood_predictions(spark: SparkSession, root: str, model_path: str | None = None,
                             seed: int = 42) -> tuple[DataFrame, str]:
    """Fit on the training rows, save the model, and predict the test rows."""
    split = calendar_split(spark, root, seed)
    model = fit_classifier(split.where(F.col("split") == "train"), ["month", "day"], "neighborhood2")
    path = model_path or new_location(spark, "neighborhood_model")
    model.write().overwrite().save(path)
    test = split.where(F.col("split") == "test")
    pred = PipelineModel.load(path).transform(test.withColumn("neighborhood2", F.col("neighborhood2").cast("double")))
    out = pred.select("order_date", "month", "day", F.col("neighborhood2").cast("int"),
                      F.col("prediction").cast("int").alias("predicted"))
    return out, path


def neighborhood_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted neighborhood class for every test row."""
    return neighborhood_predictions(spark, root)[0]


def accuracy(predictions: DataFrame) -> DataFrame:
    """``(test_rows, accuracy)`` of ``predicted`` against ``neighborhood2``."""
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"),
                           F.avg((F.col("predicted") == F.col("neighborhood2")).cast("double")).alias("accuracy"))


def neighborhood_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the neighborhood classifier."""
    return accuracy(neighborhood_classifier(spark, root))


# ----------------------------------------------------- reference SQL (DuckDB)

CALENDAR_LABELS_SQL = """
WITH d AS (SELECT DISTINCT CAST(order_ts AS DATE) AS order_date FROM order_header),
m AS (SELECT order_date, CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day FROM d)
SELECT order_date, month, day,
       CAST(CASE WHEN month = 1 THEN CASE WHEN day % 7 = 1 THEN 1 ELSE 2 END WHEN month = 12 THEN 8
                 ELSE (day - 1) % 7 + 1 END AS INTEGER) AS neighborhood
FROM m
"""

CALENDAR_LABEL_ENCODE_SQL = f"""
WITH c AS ({CALENDAR_LABELS_SQL})
SELECT order_date, month, day, CAST(dense_rank() OVER (ORDER BY neighborhood) - 1 AS INTEGER) AS neighborhood2 FROM c
"""
