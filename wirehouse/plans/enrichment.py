"""Plans that derive entities, sentiment, topics, keywords and readability from descriptions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wirehouse.jobs.intake import enrich_and_store
from wirehouse.operators import enrichment, reports
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import (
    EXPORTED_AT,
    load,
    load_repartitioned,
    create_workspace,
)
from wirehouse.settings import EnrichmentSwitches

_VERSION_KEY_COLUMNS = ("id", "processing_timestamp")


def _with_derived_fields_sql(relation: str) -> str:
    return rf"""(
    WITH described AS (FROM {relation}),
    counted AS (
        SELECT description, term, count(*) AS occurrences
        FROM (SELECT description, unnest({sql.WORDS}) AS term
              FROM (SELECT DISTINCT description FROM described))
        GROUP BY ALL),
    sentiments AS (
        SELECT description, CAST(sum(occurrences * weight) AS BIGINT) AS weights
        FROM counted JOIN sentiment_lexicon USING (term) GROUP BY ALL),
    topic_lists AS (
        SELECT description, list(topic ORDER BY weights DESC, topic)[:3] AS best_topics,
            CAST(max(weights) AS BIGINT) AS top_score
        FROM (SELECT description, topic, sum(occurrences * weight) AS weights
              FROM counted JOIN topic_terms USING (term) GROUP BY ALL)
        WHERE weights > 0 GROUP BY description),
    rarities AS (
        SELECT term, count(*) AS texts
        FROM (SELECT unnest(list_distinct({sql.WORDS})) AS term FROM stored_articles) GROUP BY ALL),
    keyword_lists AS (
        SELECT description, list(term ORDER BY tf_idf DESC, term)[:5] AS best_words
        FROM (SELECT description, term, round(occurrences * ln(
                  ((SELECT count(description) FROM stored_articles) + 1) / (coalesce(texts, 0) + 1)
              ), 9) AS tf_idf
              FROM counted LEFT JOIN rarities USING (term))
        GROUP BY description)
    SELECT described.*, {sql.ENTITIES} AS entities,
        CASE WHEN description IS NOT NULL THEN coalesce(weights, 0) END AS score,
        CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' END
            AS sentiment,
        coalesce(best_topics, []) AS topics, top_score, coalesce(best_words, []) AS keywords,
        CAST(len({sql.WORDS}) AS INTEGER) AS word_count,
        CAST(len(regexp_extract_all(description, '[.!?]+')) AS INTEGER) AS sentence_count,
        CAST(len(regexp_extract_all(description, '[aeiouyAEIOUY]+')) AS INTEGER) AS syllable_count,
        206.835 - 1.015::DOUBLE * word_count / nullif(sentence_count, 0)
            - 84.6::DOUBLE * syllable_count / nullif(word_count, 0) AS readability_score
    FROM described LEFT JOIN sentiments USING (description)
        LEFT JOIN topic_lists USING (description) LEFT JOIN keyword_lists USING (description))"""


def _derived_fields_sql(fields: str) -> str:
    derived = _with_derived_fields_sql("stored_articles")
    return f"SELECT id, processing_timestamp, {fields} FROM {derived}"


def enriched_sql(relation: str) -> str:
    """Build DuckDB SQL for the valid rows of `relation`, with defaults and all derived fields."""
    return f"""
        SELECT * EXCLUDE (score, top_score, word_count, sentence_count, syllable_count)
            REPLACE ({sql.parse_tag_list("tags")} AS tags, {sql.PROCESSING_TIMESTAMP_OR_NOW})
        FROM {_with_derived_fields_sql(relation)} WHERE {sql.IS_VALID}"""


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the named entities from each stored row."""
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    return enrichment.with_entities(articles).select(*_VERSION_KEY_COLUMNS, "entities")


ENTITIES_SQL = (
    f"SELECT id, processing_timestamp, {sql.ENTITIES} AS entities FROM stored_articles"
)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored row's sentiment using the lexicon's term weights."""
    sentiment_weights = enrichment.sentiment_dictionary(
        load(spark, data_dir, "sentiment_lexicon")
    )
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    return enrichment.with_sentiment(articles, sentiment_weights).select(
        *_VERSION_KEY_COLUMNS, "score", "sentiment"
    )


SENTIMENT_SQL = _derived_fields_sql("score, sentiment")


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign up to three topics to each stored row using weighted topic terms."""
    topic_weights = enrichment.topic_dictionary(load(spark, data_dir, "topic_terms"))
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    return enrichment.with_topics(articles, topic_weights).select(
        *_VERSION_KEY_COLUMNS, "topics", "top_score"
    )


TOPICS_SQL = _derived_fields_sql("topics, top_score")


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored row's top five TF-IDF keywords, using the whole table as the corpus."""
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    corpus_stats = enrichment.WordStatistics.of(articles)
    return enrichment.with_keywords(articles, corpus_stats).select(
        *_VERSION_KEY_COLUMNS, "keywords"
    )


KEYWORDS_SQL = _derived_fields_sql("keywords")


def readability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored row's Flesch reading ease and its word, sentence and syllable counts."""
    articles = load_repartitioned(spark, data_dir, "stored_articles").select(
        *_VERSION_KEY_COLUMNS, "description"
    )
    return enrichment.with_readability(articles).drop("description")


READABILITY_SQL = _derived_fields_sql(
    "word_count, sentence_count, syllable_count, readability_score"
)


def load_enricher(
    spark: SparkSession,
    data_dir: str,
    settings: EnrichmentSwitches = EnrichmentSwitches(),
) -> enrichment.Enricher:
    """Build an enricher from the exported lexicons, with stored articles as the keyword corpus."""
    return enrichment.Enricher.of(
        settings,
        lexicon=load(spark, data_dir, "sentiment_lexicon"),
        topic_terms=load(spark, data_dir, "topic_terms"),
        corpus=load_repartitioned(spark, data_dir, "stored_articles"),
    )


def enrich_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Populate the enriched table from all valid stored articles and return its rows."""
    table = create_workspace(spark).enriched_articles.create()
    articles = load_repartitioned(spark, data_dir, "stored_articles")
    enrich_and_store(table, articles, load_enricher(spark, data_dir), now)
    return table.read()


ENRICHED_ARTICLES_SQL = enriched_sql("stored_articles")


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current articles' sentiment by topic and day, with a seven-day rolling average."""
    return reports.daily_topic_sentiment(
        load(spark, data_dir, "stored_articles"),
        enrichment.sentiment_dictionary(load(spark, data_dir, "sentiment_lexicon")),
        enrichment.topic_dictionary(load(spark, data_dir, "topic_terms")),
    )


TOPIC_SENTIMENT_SQL = f"""
    SELECT *, sum(positive_count - negative_count) OVER week / sum(article_count) OVER week
        AS tone_7d
    FROM (SELECT topic, {sql.utc_date("published")} AS published_day, count(*) AS article_count,
              count(*) FILTER (score > 0) AS positive_count,
              count(*) FILTER (score < 0) AS negative_count
          FROM (SELECT unnest(topics) AS topic, published, score
                FROM {_with_derived_fields_sql(sql.CURRENT)} WHERE published IS NOT NULL)
          GROUP BY ALL)
    WINDOW week AS (PARTITION BY topic ORDER BY published_day RANGE INTERVAL 6 DAYS PRECEDING)"""
