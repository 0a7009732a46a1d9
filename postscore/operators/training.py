"""A text classifier trained with MLlib, standing in for an externally fine-tuned model.

Unicode word tokens (lower case) and word bigrams, counts of those that several
texts hold, IDF weighting and a logistic regression. Everything runs as
distributed stages; the model is saved and loaded as a ``PipelineModel``.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import THRESHOLD, label
from ..functions.text import combine_text
from .sizing import deal_out

HOLDOUT_MODULUS = 5
TEXT = "combined_text"


def labelled_rows(labels: DataFrame) -> DataFrame:
    """Rows with a label, their combined text and a ``holdout`` flag (sample_id % 5 = 0)."""
    return labels.where(F.col("label").isNotNull()).select(
        "sample_id",
        F.col("label").cast("int").alias("label"),
        combine_text(F.col("title"), F.col("text")).alias(TEXT),
        (F.pmod(F.col("sample_id"), F.lit(HOLDOUT_MODULUS)) == 0).alias("holdout"),
    )


def term_stages() -> list[Transformer]:
    """Split a text into its words and bigrams, in one column ``_terms``; only bigrams hold a space."""
    words = RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern="[^\\p{L}\\p{N}_]+", gaps=True,
                           toLowercase=True, minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    return [words, bigrams, SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")]


def frequent_terms(texts: DataFrame, min_texts: int, max_terms: int) -> DataFrame:
    """The words and the bigrams that at least ``min_texts`` texts hold, one a row, as ``_terms``.

    Of each kind the ``max_terms`` that most texts hold, equal ones in the order
    of the alphabet. Where no term is in so many texts, as in a small set, all count.
    """
    held = texts.select(F.explode(F.array_distinct("_terms")).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    frequent = held.where(F.col("texts") >= min_texts).checkpoint(eager=True)
    if frequent.isEmpty():
        frequent = held
    is_bigram = F.contains("term", F.lit(" "))
    most = [frequent.where(kind).orderBy(F.desc("texts"), "term").limit(max_terms) for kind in (~is_bigram, is_bigram)]
    return most[0].union(most[1]).select(F.array("term").alias("_terms"))


def fit(labels: DataFrame, min_texts: int = 5, max_terms: int = 1 << 20, reg: float = 0.3, max_iter: int = 40) -> PipelineModel:
    """Fit word and bigram counts, IDF and L2-regularized logistic regression on the labelled rows that are not held out.

    The features are the words and the bigrams that at least ``min_texts`` texts
    hold, so their number follows from the vocabulary and no two share a place.
    ``max_terms`` of each kind, the most frequent, bound the memory of a model.

    Words and bigrams are counted into one vector. Joining two with a
    ``VectorAssembler`` would name every feature in the column's metadata, which
    goes to each task of each iteration.
    """
    train = labelled_rows(labels).where(~F.col("holdout")).select(F.col("label").cast("double").alias("label"), TEXT)
    terms = PipelineModel(term_stages())
    texts = terms.transform(deal_out(train)).select("label", "_terms")
    # Fitted on the chosen terms alone, so it keeps each of them.
    counter = CountVectorizer(inputCol="_terms", outputCol="_tf", vocabSize=2 * max_terms).fit(
        frequent_terms(texts, min_texts, max_terms)
    )
    counts = counter.transform(texts).select("label", "_tf").persist()
    try:
        idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=1).fit(counts)
        # Each block of rows adds a whole gradient, so with many features blocks should be few.
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
            standardization=False, aggregationDepth=3, maxBlockSizeInMB=16.0,
        ).fit(idf.transform(counts))
    finally:
        counts.unpersist()
    return PipelineModel([*terms.stages, counter, idf, lr])


def predict(model: PipelineModel, rows: DataFrame, text_col: str = TEXT, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prob`` (probability of fake) and ``prediction`` (Fake/True) for each row."""
    renamed = rows if text_col == TEXT else rows.withColumn(TEXT, F.col(text_col))
    out = model.transform(deal_out(renamed))
    out = out.withColumn("prob", vector_to_array(F.col("probability")).getItem(1))
    drop = [c for c in out.columns if c.startswith("_") or c in ("features", "rawPrediction", "probability")]
    # MLlib also writes a numeric "prediction"; it is replaced by the Fake/True label.
    out = out.drop(*drop, "prediction")
    return out.withColumn("prediction", label(F.col("prob"), threshold))


def holdout_scores(model: PipelineModel, labels: DataFrame) -> DataFrame:
    held = labelled_rows(labels).where(F.col("holdout"))
    return predict(model, held).select("sample_id", "label", "prob", "prediction")


def evaluate(scores: DataFrame) -> DataFrame:
    """One row: held-out rows, positives, ROC AUC (ties counted half) and accuracy."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="prob", labelCol="label_d", metricName="areaUnderROC", numBins=0
    ).evaluate(scores.withColumn("label_d", F.col("label").cast("double")))
    counts = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(F.when((F.col("prediction") == "Fake") == (F.col("label") == 1), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    return counts.select(
        F.col("rows").cast("long"), F.col("positives").cast("long"), F.lit(float(auc)).alias("auc"), "accuracy"
    )
