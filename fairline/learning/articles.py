"""Classify news articles by event type, using a model trained on hand-labelled articles."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, isnull, lit, when

from fairline.functions.text import tokenize_words
from fairline.learning.forecasts import fold

# Terms are hashed into this many features, so the model's size does not grow with the corpus.
NUM_HASH_FEATURES = 1 << 16


@dataclass(frozen=True)
class EventModel:
    """Naive Bayes classifier that predicts an event label from unigram and bigram features."""

    bayes: NaiveBayesModel | None
    labels: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``confidence`` columns based on ``headline`` and ``body``.

        Both are null if there was no training data.
        """
        if self.bayes is None:
            null_cols = (
                "string(NULL) AS predicted_label",
                "double(NULL) AS confidence",
            )
            return df.selectExpr("*", *null_cols)
        return self.bayes.transform(_with_features(df)).select(
            *df.columns,
            lit(self.labels)[col("prediction").cast("int")].alias("predicted_label"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def _with_features(df: DataFrame) -> DataFrame:
    """Add binary hashed term features. Headline terms also count as separate, prefixed terms."""
    tokenized_df = df.withColumns(
        {field + "_words": tokenize_words(field) for field in ("headline", "body")}
    )
    for field in ("headline", "body"):
        tokenized_df = NGram(
            n=2, inputCol=f"{field}_words", outputCol=f"{field}_pairs"
        ).transform(tokenized_df)
    terms = expr("""concat(
        headline_words, headline_pairs, body_words, body_pairs,
        transform(concat(headline_words, headline_pairs), term -> concat('headline:', term))
    )""")
    hashing_tf = HashingTF(numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="terms")
    return hashing_tf.setOutputCol("features").transform(
        tokenized_df.withColumn("terms", terms)
    )


def fit_event_model(articles: DataFrame) -> EventModel:
    """Fit naive Bayes to the labelled articles, deduplicated by ``article_id``."""
    labelled_df = articles.filter("event_label IS NOT NULL")
    if labelled_df.isEmpty():
        return EventModel(None, [])
    indexer = StringIndexer(
        inputCol="event_label", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled_df)
    train_df = indexer.transform(
        _with_features(labelled_df.dropDuplicates(["article_id"]))
    )
    return EventModel(NaiveBayes(smoothing=0.1).fit(train_df), indexer.labels)


def classify_articles(articles: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict every article's label, training on labelled articles published before ``cutoff``."""
    unlabelled_case = when(isnull("event_label"), "unlabelled")
    split_df = articles.withColumn(
        "fold", unlabelled_case.otherwise(fold("published_at", cutoff))
    )
    predictions = fit_event_model(split_df.filter("fold = 'train'")).transform(split_df)
    return predictions.select(
        "article_id", "fold", "event_label", "predicted_label"
    ).distinct()
