"""Graph analysis of articles and entities: identity resolution, story threads and centrality."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.text import entities
from wirehouse.functions.times import to_micros, micros_between, time_bucket_index
from wirehouse.operators.graphs import connected_components, page_rank
from wirehouse.operators.joins import salted_join
from wirehouse.operators.versions import current_articles
from wirehouse.scratch import materialize, temporary_folder

STORY_GAP = timedelta(hours=48)


def _sorted_entities() -> Column:
    return F.sort_array(entities(F.col("description"))).alias("names")


def _explode_entity_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `names` into one row per entity pair, with columns `left` and `right`.

    The number of pairs per row depends on the length of its text, not on the size of the table.
    Callers deduplicate texts first.
    """
    following_entities = F.slice("names", F.col("place") + 2, F.size("names"))
    exploded = df.select(
        *extra_cols, "names", F.posexplode_outer("names").alias("place", "left")
    )
    return exploded.select(
        *extra_cols, "left", F.explode(following_entities).alias("right")
    )


def _aggregate_by_component(
    nodes: DataFrame, edges: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return each node's `id` with `aggregations` computed over its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "id")
    labelled = nodes.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    component_stats = labelled.groupBy("component").agg(*aggregations)
    joined = salted_join(
        labelled.select("id", "component"), component_stats, ["component"], ["id"]
    )
    return joined.drop("component")


def identity_groups(articles: DataFrame) -> DataFrame:
    """Assign each `id` to a group of ids that are transitively linked by shared URLs.

    URLs are compared without their query string. Empty URLs and front pages (ending in `/`) are
    ignored. Each id is linked only to the minimum id for its URL, which avoids all-pairs edges.
    """
    articles_with_id = articles.dropna(subset=["id"])
    base_url = F.col("address")
    article_urls = (
        articles_with_id.select("id", F.substring_index("url", "?", 1).alias("address"))
        .filter((base_url != "") & ~base_url.endswith("/"))
        .distinct()
    )
    shared_urls = (
        article_urls.groupBy("address")
        .agg(F.min("id").alias("right"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = salted_join(
        article_urls, shared_urls, ["address"], ["id"]
    ).withColumnRenamed("id", "left")
    return _aggregate_by_component(
        articles_with_id.select("id").distinct(),
        edges,
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
    )


def _aggregate_time_spans(mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return mentions.groupBy(*keys).agg(
        F.min("id").alias("first_id"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.count("*") > 1).alias("is_shared"),
    )


def _build_span_edges(
    mentions: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    shared_spans = spans.filter("is_shared").select(*keys, "first_id")
    return salted_join(mentions, shared_spans, keys, ["id"]).select("id", "first_id")


def _keep_shared_entities(articles: DataFrame) -> DataFrame:
    """Filter `names` to entities found in multiple rows, dropping rows left with none.

    `id` must be unique.
    """
    mentions = articles.withColumn("name", F.explode("names")).drop("names")
    shared_entities = mentions.groupBy("name").count().filter(F.col("count") > 1)
    shared_mentions = salted_join(
        mentions, shared_entities, ["name"], ["id"], "left_semi"
    )
    entity_names = F.sort_array(F.collect_list("name")).alias("names")
    return shared_mentions.groupBy(*articles.drop("names").columns).agg(entity_names)


def story_threads(articles: DataFrame, gap: timedelta = STORY_GAP) -> DataFrame:
    """Group articles into threads, transitively linking those that share two entities within `gap`.

    To avoid pairwise comparisons, time is split into buckets of length `gap`. All articles with the
    same entity pair in a bucket belong together, so each is linked to their minimum id. Consecutive
    buckets are linked when their closest articles are within `gap`. Articles with identical entity
    sets in a bucket are deduplicated first, and only entities that also occur in another
    deduplicated row are exploded into pairs.
    """
    current = materialize(
        current_articles(articles).select("id", "published", _sorted_entities())
    )
    published = F.col("published")
    candidates = current.filter(
        published.isNotNull() & (F.size("names") > 1)
    ).withColumns(
        {
            "slot_no": time_bucket_index(published, gap),
            "start": published,
            "end": published,
        }
    )
    entity_set_keys = ["names", "slot_no"]
    pair_keys = ["left", "right", "slot_no"]
    pair_window = Window.partitionBy("left", "right").orderBy("slot_no")
    is_within_gap = micros_between(
        F.lag("end").over(pair_window), "start"
    ) <= to_micros(gap)
    with temporary_folder(articles.sparkSession, "slots") as temp_dir:
        entity_set_spans = materialize(
            _aggregate_time_spans(candidates, entity_set_keys), temp_dir
        )
        representatives = _keep_shared_entities(
            entity_set_spans.withColumnRenamed("first_id", "id")
        )
        mentions = materialize(
            _explode_entity_pairs(representatives, "id", "slot_no", "start", "end"),
            temp_dir,
        )
        pair_spans = materialize(
            _aggregate_time_spans(mentions, pair_keys)
            .withColumn(
                "continued_id",
                F.when(is_within_gap, F.lag("first_id").over(pair_window)),
            )
            .filter(F.col("is_shared") | F.col("continued_id").isNotNull()),
            temp_dir,
        )
        edges = (
            _build_span_edges(candidates, entity_set_spans, entity_set_keys)
            .union(_build_span_edges(mentions, pair_spans, pair_keys))
            .union(pair_spans.select("first_id", "continued_id"))
        )
        return _aggregate_by_component(
            current.select("id", "published"),
            edges.toDF("left", "right"),
            F.min("id").alias("thread_id"),
            F.count("*").alias("thread_size"),
            F.min("published").alias("thread_start"),
            F.max("published").alias("thread_end"),
        )


def entity_rank(articles: DataFrame) -> DataFrame:
    """Compute PageRank over the entity co-occurrence graph, with edges weighted by article count.

    Articles with identical entity sets are aggregated before being exploded into pairs. An article
    whose versions have different entity sets is exploded separately and its pairs are deduplicated,
    so each pair counts once per article.
    """
    with temporary_folder(articles.sparkSession, "name-sets") as temp_dir:
        deduplicated = (
            articles.dropna(subset=["id"]).select("id", _sorted_entities()).distinct()
        )
        entity_sets = materialize(deduplicated, temp_dir).filter(F.size("names") > 1)
        revised_ids = entity_sets.groupBy("id").count().filter(F.col("count") > 1)
        entity_set_counts = (
            salted_join(entity_sets, revised_ids, ["id"], ["names"], "left")
            .groupBy(
                "names", F.when(F.col("count") > 1, F.col("id")).alias("revised_id")
            )
            .agg(F.count("*").alias("weight"))
        )
        pairs = _explode_entity_pairs(
            materialize(entity_set_counts, temp_dir), "revised_id", "weight"
        )
        is_revised = F.col("revised_id").isNotNull()
        cooccurrences = pairs.filter(~is_revised).union(
            pairs.filter(is_revised).distinct()
        )
        edges = cooccurrences.groupBy("left", "right").agg(
            F.sum("weight").alias("weight")
        )
        return page_rank(edges).withColumnRenamed("node", "entity")
