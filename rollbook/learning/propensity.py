"""Enrolment propensity model: logistic regression on hashed categorical application features."""

import posixpath

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import safe_divide
from rollbook.functions.text import blank_to_placeholder
from rollbook.operators.columns import cast_columns
from rollbook.operators.joins import null_safe_join
from rollbook.plans.applications import is_dated_before, is_registered
from rollbook.schemas import CELL_TYPES
from rollbook.sinks.publish import publishing

FEATURES = (
    "agency_code",
    "domicile_desc",
    "residence_description",
    "levl_code",
    "faculty",
    "program_code",
    "oncampus",
)
_CATEGORY_COLUMNS = [f"{feature}_category" for feature in FEATURES]
# Feature hashing fixes the model size regardless of the number of agencies and programmes.
_HASH_BUCKETS = 1 << 15
# L2 regularisation halves the effect of a category with roughly four times this many rows.
_PRIOR_STRENGTH = 10


def publish_propensities(
    applications: DataFrame, cutoff: str, output: str
) -> DataFrame:
    """Train on applications dated before `cutoff` and score those dated on or after it.

    Writes the `model`, the `scores` from that saved model, and `quality` metrics for both the model
    and a domicile-only baseline to `<output>/propensity`.
    """
    labelled = cast_columns(applications, CELL_TYPES).withColumn(
        "enrolled", is_registered()
    )
    holdout = labelled.filter(~is_dated_before(cutoff))
    outcome_counts = (
        labelled.filter(is_dated_before(cutoff)).groupBy(*FEATURES, "enrolled").count()
    )
    location = posixpath.join(output, "propensity")
    with storage.staged(outcome_counts) as train_df, publishing(
        holdout.sparkSession, location
    ) as staging_dir:
        train_propensity_model(train_df).save(posixpath.join(staging_dir, "model"))
        scored = score(
            PipelineModel.load(posixpath.join(staging_dir, "model")), holdout
        )
        scores = storage.store(
            _with_baseline(scored, train_df).select(
                "row_id", "enrolled", "probability", "baseline"
            ),
            posixpath.join(staging_dir, "scores"),
        )
        metrics = compute_roc_auc(scores, "enrolled", ["probability", "baseline"])
        metrics.write.parquet(posixpath.join(staging_dir, "quality"))
    return storage.read_materialized(scores, posixpath.join(location, "scores")).drop(
        "baseline"
    )


def train_propensity_model(train_df: DataFrame) -> PipelineModel:
    """Fit on applications grouped by `FEATURES` and `enrolled`, weighted by their `count`."""
    # Add one featureless example per class so the fit is defined even if a class is missing.
    prior = pa.table({"enrolled": [False, True], "count": [1, 1]})
    examples = (
        _with_categories(train_df)
        .unionByName(
            train_df.sparkSession.createDataFrame(prior), allowMissingColumns=True
        )
        .withColumn("label", F.col("enrolled").cast("double"))
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORY_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="count",
        probabilityCol="outcomes",
        regParam=_PRIOR_STRENGTH / examples.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=25,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Add the predicted enrolment `probability` to typed applications."""
    scored = model.transform(_with_categories(applications))
    return scored.select(
        *applications.columns, vector_to_array("outcomes")[1].alias("probability")
    )


def compute_roc_auc(
    scores: DataFrame, label_col: str, score_columns: list[str]
) -> DataFrame:
    """Compute the ROC AUC of each probability column, with scores rounded to four decimals."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy("scorer").orderBy("score")
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scores.unpivot(label_col, score_columns, "scorer", "score")
        .groupBy("scorer", F.round("score", 4).alias("score"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("wins", positives * (cumulative_negatives - negatives / 2))
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).alias("rows"),
            safe_divide(F.sum("wins"), pair_count).alias("area_under_curve"),
        )
    )


def _with_categories(applications: DataFrame) -> DataFrame:
    return applications.withColumns(
        {
            category: F.lower(blank_to_placeholder(F.col(feature).cast("string")))
            for feature, category in zip(FEATURES, _CATEGORY_COLUMNS)
        }
    )


def _with_baseline(applications: DataFrame, train_df: DataFrame) -> DataFrame:
    rate = safe_divide(
        F.sum(F.col("enrolled").cast("int") * F.col("count")), F.sum("count")
    )
    global_rate = train_df.agg(F.coalesce(rate, F.lit(0.5))).first()[0]
    domicile_rates = (
        train_df.groupBy("domicile_desc").agg(rate.alias("baseline")).dropna()
    )
    return null_safe_join(applications, domicile_rates, ["domicile_desc"]).fillna(
        {"baseline": global_rate}
    )
