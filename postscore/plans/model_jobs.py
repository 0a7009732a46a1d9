"""Training, evaluating and applying the MLlib text classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import combine_text
from ..operators import scoring as sc
from ..operators import training as tr
from ..operators.table_jobs import classify_scores_into
from ..schemas import KEY
from ..workspace import new_folder
from .common import CHECKED_TS, table, working_copy


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit on the non-held-out labels, save under the checkpoint folder and load it back."""
    model = tr.fit(table(spark, data_dir, "fake_labels"))
    path = new_folder(spark, "text-model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the saved and reloaded classifier."""
    model = trained_model(spark, data_dir)
    return tr.holdout_scores(model, table(spark, data_dir, "fake_labels"))


def evaluate_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    return tr.evaluate(tr.holdout_scores(model, table(spark, data_dir, "fake_labels")).checkpoint(eager=True))


def score_posts_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pending post with the trained classifier and write the scores back."""
    model = trained_model(spark, data_dir)
    t = working_copy(spark, data_dir, "trained-scores")
    pend = sc.pending(t.read()).withColumn("combined_text", combine_text(F.col("title"), F.col("text")))
    scored = tr.predict(model, pend.select(*KEY, "combined_text")).select(
        *KEY, F.col("prob").cast("float").alias("prob_fake"), "prediction", F.col("prob")
    ).checkpoint(eager=True)
    classify_scores_into(t, scored.select(*KEY, "prob_fake", "prediction", F.lit(CHECKED_TS).alias("last_checked")))
    return scored.select(*KEY, "prob_fake", "prediction")
