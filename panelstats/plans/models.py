"""Learned models over the stored tables: forecast, classifier and profiles.

Each job builds its features with DataFrame aggregates (one row per school
or offering), then fits a Spark ML estimator. The estimators used here fit
from distributed aggregates: least squares solves its normal equations from
one pass of summed outer products, logistic regression sums gradients per
partition in every L-BFGS step, and k-means sums cluster members per
partition in every Lloyd step. Nothing is collected to the driver except
the fitted coefficients and centres, whose size is fixed by the feature
count.

Rows are split into training and held-out parts by a seeded hash of their
key, so the split is repeatable and does not depend on partitioning. The
feature table is checkpointed to the shared folder before fitting, so the
estimator's passes and the final scoring read it instead of recomputing the
load, and a lost executor does not send the job back to the raw files.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.session import durable
from panelstats.sources.tables import SCHOOL_YEARS

SPLIT_SEED = 29
# Share of keys (in tenths) that trains the model; the rest is held out.
TRAIN_TENTHS = 8
TARGET_YEAR = SCHOOL_YEARS[-1]
EARLIER_YEARS = SCHOOL_YEARS[:-1]
PROFILE_CLUSTERS = 4
CLUSTER_SEED = 7


def split_of(*keys: Column) -> Column:
    """``'train'`` or ``'test'`` from a seeded hash of the key columns."""
    bucket = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), *keys), F.lit(10))
    return F.when(bucket < TRAIN_TENTHS, F.lit("train")).otherwise(F.lit("test"))


def _per_year(measure: str, year: int) -> Column:
    return F.max(F.when(F.col("year") == year, F.col(measure))).alias(f"{measure}_{year}")


def school_panel(school_years: DataFrame, years=SCHOOL_YEARS) -> DataFrame:
    """One row per school: score and test results of every assessment year.

    The stored table has one row per school and year, so each cell is that
    year's only value. State and town come from the school's latest row.
    """
    measures = ("score", "math_score", "language_score", "standard_score")
    latest = F.max_by(F.struct("state_code", "municipality"), F.col("year"))
    return school_years.groupBy("school_id").agg(
        latest.alias("_place"),
        *[_per_year(m, y) for y in years for m in measures],
    ).select("school_id", F.col("_place.state_code").alias("state_code"),
             F.col("_place.municipality").alias("municipality"), "*").drop("_place")


def _latest_of(measure: str, years) -> Column:
    """The value of ``measure`` in the latest of ``years`` where it is present."""
    return F.coalesce(*[F.col(f"{measure}_{y}") for y in reversed(years)])


def _mean_of(cols: list[Column]) -> Column:
    """Mean of the present values among ``cols``; null when none is present."""
    n = sum(c.isNotNull().cast("int") for c in cols)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in cols)
    return F.when(n > 0, total / n)


FORECAST_FEATURES = (
    "last_earlier_score",
    "earlier_mean_score",
    "last_math_score",
    "last_language_score",
    "last_standard_score",
    "earlier_years",
    "years_since_score",
)


def school_score_forecast(school_years: DataFrame) -> DataFrame:
    """Forecast each school's latest-year score from its earlier years.

    Features are the school's most recent earlier score, the mean of its
    earlier scores, its most recent maths, language and standardised
    results, how many earlier years were scored and how many years passed
    since the last one; a missing test result takes the training mean of
    its column. A least-squares model trains on the training share of
    schools that have a latest score and at least one earlier score; every
    school with an earlier score gets a forecast. ``split`` marks training,
    held-out and unscored schools.
    """
    earlier_scores = [F.col(f"score_{y}") for y in EARLIER_YEARS]
    last_year = F.coalesce(
        *[F.when(F.col(f"score_{y}").isNotNull(), F.lit(y)) for y in reversed(EARLIER_YEARS)]
    )
    target = f"score_{TARGET_YEAR}"
    panel = school_panel(school_years).select(
        "school_id",
        "state_code",
        "municipality",
        F.col(target).alias("actual_score"),
        _latest_of("score", EARLIER_YEARS).alias("last_earlier_score"),
        _mean_of(earlier_scores).alias("earlier_mean_score"),
        _latest_of("math_score", EARLIER_YEARS).alias("last_math_score"),
        _latest_of("language_score", EARLIER_YEARS).alias("last_language_score"),
        _latest_of("standard_score", EARLIER_YEARS).alias("last_standard_score"),
        sum(c.isNotNull().cast("int") for c in earlier_scores).cast("double").alias("earlier_years"),
        (F.lit(TARGET_YEAR) - last_year).cast("double").alias("years_since_score"),
    ).where(F.col("last_earlier_score").isNotNull())
    panel = panel.withColumn(
        "split",
        F.when(F.col("actual_score").isNull(), F.lit("unscored")).otherwise(split_of(F.col("school_id"))),
    )
    panel = durable(panel)
    feats = list(FORECAST_FEATURES)
    filled = [f"_f_{c}" for c in feats]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_features"),
            LinearRegression(
                featuresCol="_features", labelCol="actual_score", predictionCol="_pred", solver="normal"
            ),
        ]
    )
    model = pipeline.fit(panel.where(F.col("split") == "train"))
    return model.transform(panel).select(
        "school_id",
        "state_code",
        "municipality",
        F.col("earlier_years").cast("int"),
        "last_earlier_score",
        "actual_score",
        F.col("_pred").alias("forecast_score"),
        "split",
    )


COMPONENT_FEATURES = ("general_std", "subject_std", "general_raw", "subject_raw", "participation")


def grade_band_classifier(course_years: DataFrame) -> DataFrame:
    """Predict each offering's grade band from its exam parts and turnout.

    Features are the standardised and raw general and subject scores and
    the share of enrolled graduates who took the exam (missing values take
    the training mean). A multinomial logistic regression on standardised
    features trains on the training share of graded offerings; every graded
    offering gets a predicted band and the probability of that band.
    """
    rows = course_years.where(F.col("grade").isNotNull()).withColumn(
        "participation",
        F.when(F.col("enrolled") > 0, F.col("participants") / F.col("enrolled")),
    )
    rows = rows.withColumn("split", split_of(F.col("institution_id"), F.col("course_name"), F.col("year")))
    rows = durable(
        rows.select(
            "institution_id", "course_name", "year", "state_code", "grade", *COMPONENT_FEATURES, "split",
            F.col("grade").cast("double").alias("_label"),
        )
    )
    feats = list(COMPONENT_FEATURES)
    filled = [f"_f_{c}" for c in feats]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_features"),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_pred",
                probabilityCol="_prob",
                family="multinomial",
                maxIter=200,
            ),
        ]
    )
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    prob = vector_to_array(F.col("_prob"))
    return scored.select(
        "institution_id",
        "course_name",
        "year",
        "state_code",
        "grade",
        F.col("_pred").cast("int").alias("predicted_grade"),
        F.get(prob, F.col("_pred").cast("int")).alias("probability"),
        "split",
    )


def school_profile_clusters(
    school_years: DataFrame, k: int = PROFILE_CLUSTERS, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Group schools into ``k`` profiles by score trajectory and test results.

    A school's features are its score in every assessment year and its mean
    maths and language results (missing values take the mean of their
    column), standardised so that no measure dominates the distance.
    k-means with a fixed seed assigns each school to a profile; the output
    also carries the plain values that describe the trajectory.
    """
    panel = school_panel(school_years)
    scores = [f"score_{y}" for y in SCHOOL_YEARS]
    maths = [F.col(f"math_score_{y}") for y in SCHOOL_YEARS]
    language = [F.col(f"language_score_{y}") for y in SCHOOL_YEARS]

    panel = panel.select(
        "school_id",
        "state_code",
        *scores,
        _mean_of(maths).alias("math_mean"),
        _mean_of(language).alias("language_mean"),
        _mean_of([F.col(c) for c in scores]).alias("score_mean"),
        sum(F.col(c).isNotNull().cast("int") for c in scores).alias("scored_years"),
        (F.coalesce(*[F.col(c) for c in reversed(scores)]) - F.coalesce(*[F.col(c) for c in scores])).alias(
            "score_change"
        ),
    ).where(F.col("scored_years") > 0)
    panel = durable(panel)
    feats = scores + ["math_mean", "language_mean"]
    filled = [f"_f_{c}" for c in feats]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=100, tol=1e-9),
        ]
    )
    model = pipeline.fit(panel)
    out = model.transform(panel)
    return out.select(
        "school_id",
        "state_code",
        F.col("_cluster").cast("int").alias("profile"),
        F.col("scored_years").cast("int"),
        "score_mean",
        "score_change",
        "math_mean",
        "language_mean",
        vector_to_array(F.col("_features")).alias("features"),
    )
