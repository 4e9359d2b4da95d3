"""Unsupervised topic discovery using spherical k-means over hashed TF-IDF vectors.

News articles are short and usually cover a single subject, so clustering suits them better than
modelling each text as a mixture of topics.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.learning.features import article_words
from wirehouse.operators.ranking import top_per_group
from wirehouse.scratch import materialize, temporary_folder
from wirehouse.session import get_shuffle_partitions

MAX_TOPICS = 24
WORDS_PER_TOPIC = 10
NUM_FEATURES = 1 << 15


def _fit_feature_weighter(texts: DataFrame) -> ElementwiseProduct:
    """Fit nonzero feature weights that combine IDF with log document frequency.

    Very common and very rare words are down-weighted because neither helps cluster related texts.
    """
    idf_model = IDF(inputCol="counts").fit(texts)
    doc_freqs = np.maximum(idf_model.docFreq, 1)
    weights = (
        np.log((idf_model.numDocs + 1) / doc_freqs) ** 2 * np.log1p(doc_freqs) ** 1.5
    )
    return ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )


def _describe_topics(assignments: DataFrame) -> DataFrame:
    """Return each topic's `topic_words`: words that are common in the topic and rare elsewhere."""
    occurrences = assignments.select("topic_no", F.explode("words").alias("word"))
    counts = occurrences.groupBy("topic_no", "word").count()
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = counts.withColumn("weight", F.col("count") * topic_share**2)
    top_words = top_per_group(
        scored, ["topic_no"], [F.desc("weight"), "word"], WORDS_PER_TOPIC
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"]
    return top_words.groupBy("topic_no").agg(ranked_words.alias("topic_words"))


def discover_topics(
    articles: DataFrame,
    max_topics: int = MAX_TOPICS,
    num_features: int = NUM_FEATURES,
    seed: int = 1,
) -> DataFrame:
    """Cluster articles into topics, replacing their text columns with `topic_no` and `topic_words`.

    Articles with no words are dropped. Every word is hashed to one of `num_features` dimensions,
    and texts are deduplicated for training.
    """
    metadata_cols = articles.drop("title", "description").columns
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features, binary=True
    )
    kmeans = KMeans(
        k=max_topics, predictionCol="topic_no", distanceMeasure="cosine", seed=seed
    )
    with temporary_folder(articles.sparkSession, "topics") as folder:
        tokenized = articles.select(*metadata_cols, article_words())
        vectorized = materialize(hashing_tf.transform(tokenized), folder).filter(
            F.size("words") > 0
        )
        assignments = vectorized.withColumn("topic_no", F.lit(0))
        if not vectorized.isEmpty():
            train_df = vectorized.select("counts").distinct()
            train_df = train_df.repartition(
                get_shuffle_partitions(articles.sparkSession), "counts"
            )
            train_df = materialize(train_df, folder)
            weighter = _fit_feature_weighter(train_df)
            assignments = kmeans.fit(weighter.transform(train_df)).transform(
                weighter.transform(vectorized)
            )
        assignments = materialize(
            assignments.select(*metadata_cols, "topic_no", "words")
        )
    # Safe to broadcast: there is only one row per topic.
    with_topic_words = assignments.join(
        F.broadcast(materialize(_describe_topics(assignments))), "topic_no"
    )
    return with_topic_words.select(*metadata_cols, "topic_no", "topic_words")
