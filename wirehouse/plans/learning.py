"""Plans that train a model on the stored articles and apply it.

Supervised models train on articles published before the hot period and predict for all others.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.functions.fields import known_category
from wirehouse.functions.text import entities
from wirehouse.functions.times import timestamp_literal
from wirehouse.learning import labels, topics
from wirehouse.learning.features import article_text
from wirehouse.learning.names import NameModel, accuracy_by_form
from wirehouse.operators.ages import cutoff
from wirehouse.operators.exclusion import BloomAntiJoin
from wirehouse.operators.versions import current_articles
from wirehouse.plans.inputs import EXPORTED_AT, RETENTION, load, load_repartitioned


def learn_category(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Predict a category for recent articles and those without a valid category."""
    articles = load(spark, data_dir, "stored_articles")
    return labels.predict_categories(articles, cutoff(now, RETENTION.hot_days))


def learn_sentiment(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Predict sentiment for recent articles and those without annotator consensus."""
    return labels.predict_sentiment(
        load(spark, data_dir, "stored_articles"),
        load(spark, data_dir, "sentiment_labels"),
        cutoff(now, RETENTION.hot_days),
    )


def suggest_tags(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Suggest three tags for each recent or untagged article."""
    articles = load(spark, data_dir, "stored_articles")
    return labels.suggest_tags(articles, cutoff(now, RETENTION.hot_days))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article one of 24 topics learned from text; category is only for comparison."""
    articles = current_articles(load(spark, data_dir, "stored_articles"))
    category = known_category(F.col("category")).alias("known_category")
    return topics.discover_topics(
        articles.select("id", category, "title", "description")
    )


def learn_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored row's entities and list those that the rule-based extractor misses."""
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    text = article_text()
    return (
        NameModel.train(articles, text)
        .with_names(articles, text)
        .select(
            "id",
            "processing_timestamp",
            F.col("names").alias("entities"),
            F.array_except("names", entities(text)).alias("missed_by_rule"),
        )
    )


def entity_accuracy(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Evaluate the entity model against held-out annotations from the last week.

    The model is trained on stored articles and earlier annotations, excluding the held-out texts.
    """
    annotations = load_repartitioned(spark, data_dir, "entity_labels")
    is_recent = F.col("labelled_at") >= timestamp_literal(
        cutoff(now, RETENTION.hot_days)
    )
    held_out = annotations.filter(is_recent)
    exclude_held_out = BloomAntiJoin(held_out, "description").remaining
    train_articles = exclude_held_out(
        load_repartitioned(spark, data_dir, "stored_articles")
    )
    model = NameModel.train(
        train_articles, article_text(), exclude_held_out(annotations.filter(~is_recent))
    )
    return accuracy_by_form(model, held_out)
