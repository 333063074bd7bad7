"""What makes a title successful: a linear model of log total streams on
the title's mean audio features, with features ranked by influence.

Features are standardised, so the size of a coefficient is the change in
log streams per standard deviation of the feature and coefficients compare
across features. The model is fitted on a hash split of the titles and
scored on the held-out rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.schema import AUDIO_FEATURES


def title_training_rows(charts: DataFrame, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Per non-null title with positive total streams: ln(total streams)
    and the mean of each feature."""
    g = charts.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.sum("streams").alias("streams"), *[F.avg(f).alias(f) for f in features]
    )
    return g.filter(F.col("streams") > 0).withColumn("label", F.log(F.col("streams").cast("double")))


def split_titles(rows: DataFrame, holdout_percent: int = 20, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(train, test): a title is held out when a hash of it (and ``seed``)
    falls in the first ``holdout_percent`` of 100 buckets. The split is the
    same on every run and every partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "title"), F.lit(100))
    return rows.filter(bucket >= holdout_percent), rows.filter(bucket < holdout_percent)


def success_feature_model(
    charts: DataFrame, features: Sequence[str] = AUDIO_FEATURES, seed: int = 1, holdout_percent: int = 20
) -> DataFrame:
    """(feature, coefficient, influence_rank, train_r2, test_r2, train_titles)."""
    rows = title_training_rows(charts, features)
    train, test = split_titles(rows, holdout_percent, seed)
    train = train.persist()
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal"),
        ]
    )
    fitted = pipe.fit(train)
    lr = fitted.stages[-1]
    train_r2 = float(lr.summary.r2)
    n_titles = train.count()
    train.unpersist()
    scored = fitted.transform(test)
    held_out = scored.agg(
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("ss_res"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("ss_tot"),
    ).select(F.when(F.col("ss_tot") > 0, 1.0 - F.col("ss_res") / F.col("ss_tot")).alias("r2"))
    coefs = charts.sparkSession.createDataFrame(
        [(f, float(c)) for f, c in zip(features, lr.coefficients)], "feature string, coefficient double"
    )
    w = Window.orderBy(F.desc(F.abs("coefficient")), F.asc("feature"))
    return coefs.select(
        "feature", "coefficient", F.row_number().over(w).cast("int").alias("influence_rank"),
        F.lit(train_r2).alias("train_r2"), held_out.scalar().alias("test_r2"),
        F.lit(n_titles).cast("bigint").alias("train_titles"),
    )
