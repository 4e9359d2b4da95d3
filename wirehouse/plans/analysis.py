"""Analytics plans: publishing volumes, tags, trending entities, related articles and stories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wirehouse.operators import links, related, reports
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import EXPORTED_AT, load, load_repartitioned


def publishing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, articles and feeds by day, category and language, with subtotals."""
    return reports.publishing_rollup(load(spark, data_dir, "stored_articles"))


PUBLISHING_ROLLUP_SQL = f"""
    SELECT CAST(3 - bit_count(grouping(published_day, category, language)) AS INTEGER) AS depth,
        published_day, category, language, count(*) AS row_count,
        count(DISTINCT id) AS article_count, count(DISTINCT key) AS feed_count
    FROM (SELECT *, {sql.utc_date("published")} AS published_day FROM stored_articles)
    GROUP BY ROLLUP (published_day, category, language)"""


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return reports.top_tags(load(spark, data_dir, "stored_articles"))


TOP_TAGS_SQL = f"""
    SELECT category, tag, count(DISTINCT id) AS article_count,
        CAST(row_number() OVER (PARTITION BY category ORDER BY article_count DESC, tag)
            AS INTEGER) AS rank_no
    FROM (SELECT id, {sql.NORMALIZED_CATEGORY} AS category, unnest({sql.LOWERCASE_TAGS}) AS tag
          FROM stored_articles WHERE id IS NOT NULL)
    GROUP BY category, tag QUALIFY rank_no <= 10"""


def trending_entities(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the top 100 entities by week-over-week growth in article count."""
    return reports.trending_entities(
        load_repartitioned(spark, data_dir, "stored_articles"), now
    )


def _mentions_sql(relation: str) -> str:
    return f"SELECT *, unnest({sql.ENTITIES}) AS entity FROM {relation} WHERE id IS NOT NULL"


TRENDING_ENTITIES_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY growth DESC, recent_articles DESC, entity) AS INTEGER)
        AS rank_no, *
    FROM (SELECT entity, count(DISTINCT id) FILTER ({sql.IS_HOT}) AS recent_articles,
              count(DISTINCT id) FILTER (NOT {sql.IS_HOT}) AS earlier_articles,
              (recent_articles + 1) / (earlier_articles + 1) AS growth
          FROM ({_mentions_sql("stored_articles")})
          WHERE published >= {sql.at("2024-01-17")} AND published < {sql.NOW} GROUP BY entity)
    WHERE recent_articles > 0 QUALIFY rank_no <= 100"""


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hot store article, return up to five others that share at least two entities."""
    return related.related_articles(load_repartitioned(spark, data_dir, "hot_store"))


RELATED_ARTICLES_SQL = f"""
    WITH mentions AS ({_mentions_sql("hot_store")})
    SELECT one.id, other.id AS related_id, CAST(count(*) AS INTEGER) AS shared_entities,
        CAST(row_number() OVER (PARTITION BY one.id ORDER BY count(*) DESC, other.id) AS INTEGER)
            AS rank_no
    FROM mentions AS one JOIN mentions AS other ON one.entity = other.entity AND one.id <> other.id
    GROUP BY one.id, other.id HAVING count(*) >= 2 QUALIFY rank_no <= 5"""


def _components_sql(vertices_sql: str, edges_sql: str) -> str:
    return f"""(
    WITH RECURSIVE members AS MATERIALIZED ({vertices_sql}), edges AS MATERIALIZED ({edges_sql}),
    reached (id, root) USING KEY (id) AS (
        SELECT id, id FROM members
        UNION ALL
        SELECT edges.other, min(reached.root)
        FROM reached JOIN edges ON edges.one = reached.id
            JOIN recurring.reached AS known ON known.id = edges.other
        WHERE reached.root < known.root GROUP BY edges.other)
    SELECT * FROM members JOIN reached USING (id))"""


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same article, across URL changes and legacy IDs."""
    stored = load(spark, data_dir, "stored_articles").select("id", "url")
    legacy = load(spark, data_dir, "legacy_articles").select("id", "url")
    return links.identity_groups(stored.unionByName(legacy))


_ARTICLE_URLS_SQL = """(
    SELECT DISTINCT id, split_part(url, '?', 1) AS address
    FROM (SELECT id, url FROM stored_articles UNION ALL SELECT id, url FROM legacy_articles)
    WHERE id IS NOT NULL)"""
_SHARED_URL_EDGES_SQL = f"""
    SELECT a.id AS one, b.id AS other FROM {_ARTICLE_URLS_SQL} AS a JOIN {_ARTICLE_URLS_SQL} AS b USING (address)
    WHERE address <> '' AND NOT ends_with(address, '/')"""
IDENTITY_GROUPS_SQL = f"""
    SELECT id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
    FROM {_components_sql(f"SELECT DISTINCT id FROM {_ARTICLE_URLS_SQL}", _SHARED_URL_EDGES_SQL)}"""


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into story threads, linked transitively by shared entities within two days."""
    return links.story_threads(load(spark, data_dir, "stored_articles"))


_STORY_EDGES_SQL = f"""
    WITH mentions AS ({_mentions_sql(sql.CURRENT)})
    SELECT a.id AS one, b.id AS other FROM mentions AS a JOIN mentions AS b USING (entity)
    WHERE abs(epoch_us(a.published) - epoch_us(b.published)) <= {sql.days(2)}
    GROUP BY a.id, b.id HAVING count(*) >= 2"""
STORY_THREADS_SQL = f"""
    SELECT id, root AS thread_id, count(*) OVER thread AS thread_size,
        min(published) OVER thread AS thread_start, max(published) OVER thread AS thread_end
    FROM {_components_sql(f"SELECT id, published FROM {sql.CURRENT}", _STORY_EDGES_SQL)}
    WINDOW thread AS (PARTITION BY root)"""


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the entity co-occurrence graph."""
    return links.entity_rank(load_repartitioned(spark, data_dir, "stored_articles"))


ENTITY_RANK_SQL = f"""
    WITH RECURSIVE mentions AS MATERIALIZED ({_mentions_sql("stored_articles")}),
    links AS MATERIALIZED (
        SELECT *, weight / sum(weight) OVER (PARTITION BY entity) AS share
        FROM (SELECT a.entity, b.entity AS neighbour, count(DISTINCT id) AS weight
              FROM mentions AS a JOIN mentions AS b USING (id, description)
              WHERE a.entity <> b.entity GROUP BY ALL)),
    even AS (SELECT 1 / count(DISTINCT entity) AS score FROM links),
    scores (step, entity, neighbour_count, score) AS (
        SELECT 0, entity, count(*), (FROM even) FROM links GROUP BY entity
        UNION ALL
        SELECT step + 1, neighbour, count(*), 0.15 * (FROM even) + 0.85 * sum(score * share)
        FROM scores JOIN links USING (entity) WHERE step < 20 GROUP BY step, neighbour)
    SELECT entity, neighbour_count, score FROM scores WHERE step = 20"""
