"""Predict application success, so each run spends its limited applications on promising postings."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit

from jobsieve.functions.text import is_blank, normalise, or_default, null_to_empty
from jobsieve.functions.times import timestamp_literal
from jobsieve.reporting import report
from jobsieve.settings import TRAINING_CUTOFF
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, observe_metrics, output_folder

# Feature hashing fixes the model size regardless of button and proxy cardinality.
NUM_FEATURES = 4096
REGULARISATION = 0.001
MAX_ITERATIONS = 50

# Round for reproducibility: floating-point sums vary slightly with task completion order.
PROBABILITY_DIGITS = 6


def evidence() -> dict[str, Column]:
    """Return the feature columns, using only data available before an attempt is submitted."""
    unanswered = F.filter("answers", lambda field: is_blank(field["answer"]))
    return {
        "button": normalise(null_to_empty("button_text")),
        "proxy": null_to_empty("proxy_used"),
        "questions": or_default(array_size("answers"), 0),
        "unanswered": or_default(array_size(unanswered), 0),
    }


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the `evidence` features, with ``succeeded`` as the label."""
    hasher = FeatureHasher(
        inputCols=[*evidence()], outputCol="features", numFeatures=NUM_FEATURES
    )
    regression = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS)
    labelled = examples.withColumn("label", col("succeeded").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of success to rows with the `evidence` features."""
    probability = F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)
    return model.transform(examples).select(
        *examples.columns, probability.alias("probability")
    )


def application_success_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on attempts before ``cutoff``, save the model, and score the remaining attempts.

    Reports the area under the ROC curve for the scored attempts that have a label.
    """
    output_dir = output_folder(spark, out_dir)
    attempts = read_table(spark, data_dir, "apply_attempts").withColumns(evidence())
    examples = attempts.select(
        "attempt_id", "attempted_at", "succeeded", *evidence()
    ).distinct()
    is_train = col("attempted_at") < timestamp_literal(cutoff)
    is_labelled = col("succeeded").isNotNull()
    examples, metrics = observe_metrics(
        examples,
        learned_from=count_if(is_train & is_labelled),
        tested_on=count_if(~is_train & is_labelled),
    )
    examples = materialize(examples)

    scored = examples.filter(~is_train).withColumn("probability", lit(0.5))
    if metrics.get["learned_from"]:
        models = SnapshotTable(output_dir / "application_success_model")
        version = models.next_number()
        with models.part(version).publishing() as staging:
            train(examples.filter(is_train & is_labelled)).save(staging.path)
        scored = score(
            PipelineModel.load(models.part(version).path), examples.filter(~is_train)
        )

    auc = None
    if metrics.get["tested_on"]:
        test_df = scored.filter(is_labelled).withColumn(
            "label", col("succeeded").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            test_df
        )
    report(output_dir, "application_success_model", **metrics.get, area_under_roc=auc)
    return scored.select("attempt_id", "probability", "succeeded")
