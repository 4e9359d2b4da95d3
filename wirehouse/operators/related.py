"""Find the articles that share the most entities with each article. Exact even under heavy skew.

A self-join on entity would pair up all articles that mention a popular entity. Two properties
avoid that. First, among all articles that share the same entity set with a given article, only
those with the smallest ids can rank in its results. So it is enough to keep the few smallest ids
(`leaders`) per entity set. Second, with entities sorted by ascending frequency, the intersection
of two articles starts at their rarest shared entity and is contained in both articles' suffixes
(`tail`) from that entity on. Suffixes that start at a frequent entity contain only even more
frequent ones, so they are short and have low cardinality.

A suffix gets the smallest ids for all its subsets by aggregation, at a cost independent of the
number of articles. Only a *long* suffix, which has far more subsets than there are suffixes with
the same first entity, is matched by counting its overlap with those suffixes instead. So the more
articles share entities, the fewer suffixes are long.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.text import entities
from wirehouse.operators.joins import salted_join
from wirehouse.operators.ranking import top_per_group
from wirehouse.scratch import materialize

MIN_SHARED_ENTITIES = 2
MAX_SMALL_SET_SIZE = 7
# A suffix is long if it has more than this many subsets per suffix with the same first entity.
SUBSETS_PER_RIVAL = 4
TAILS_PER_BLOCK = 1_000


def related_articles(
    articles: DataFrame, limit: int = 5, short_tail: int = MAX_SMALL_SET_SIZE
) -> DataFrame:
    """Return up to `limit` related articles per id, ranked by shared entities (at least two).

    Ids must be unique. `short_tail` only shifts work between two exact matching strategies.
    """
    # Keep one extra id, since an article may match itself.
    top_id_count = limit + 1
    suffixes = materialize(_build_shared_entity_sets(articles))
    distinct_suffixes = materialize(_collect_top_ids(suffixes, "tail", top_id_count))
    first_entity = F.get("tail", 0).alias("first_name")
    suffix_counts = materialize(distinct_suffixes.groupBy(first_entity).count())
    subset_count = F.pow(2, F.size("tail") - 1)
    is_long = (F.size("tail") > short_tail) & (
        subset_count > SUBSETS_PER_RIVAL * F.col("count")
    )
    classified = distinct_suffixes.select("*", first_entity).join(
        suffix_counts, "first_name"
    )
    classified = classified.withColumn("is_long", is_long)
    matches = _match_by_subsets(
        classified.filter(~F.col("is_long")), top_id_count
    ).unionByName(_match_by_overlap_count(classified))
    top_matches = (
        _best(matches, "tail_key", top_id_count)
        .groupBy("tail_key")
        .agg(F.collect_list(F.struct("related_id", "shared_entities")).alias("offers"))
    )
    probes = suffixes.select("id", _key("tail").alias("tail_key"))
    candidates = salted_join(probes, top_matches, ["tail_key"], ["id"]).select(
        "id", F.inline("offers")
    )
    return _best(candidates.filter(F.col("id") != F.col("related_id")), "id", limit)


def _key(names: str) -> Column:
    return F.unhex(F.sha2(F.array_join(names, "|"), 256))


def _build_shared_entity_sets(articles: DataFrame) -> DataFrame:
    """Return one row per `id` and entity suffix (`tail`), excluding single-article entities."""
    mentions = materialize(
        articles.select("id", F.explode(entities(F.col("description"))).alias("name"))
    )
    shared_entities = mentions.groupBy("name").count().filter(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "name")))["name"]
    size = F.size("names")
    return (
        salted_join(mentions, shared_entities, ["name"], ["id"])
        .groupBy("id")
        .agg(rarest_first.alias("names"))
        .filter(size >= MIN_SHARED_ENTITIES)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size - MIN_SHARED_ENTITIES + 1))
        )
        .select("id", F.slice("names", F.col("start"), size).alias("tail"))
    )


def _collect_top_ids(df: DataFrame, group: str, count: int) -> DataFrame:
    top_ids = top_per_group(df.select(group, "id"), [group], ["id"], count)
    return top_ids.groupBy(group).agg(F.collect_list("id").alias("leaders"))


def _subsets(suffixes: DataFrame) -> DataFrame:
    def select_subset(bitmask: Column) -> Column:
        # The lowest bit is always set, since every subset includes the suffix's first entity.
        return F.filter(
            "tail", lambda _entity, index: F.getbit(2 * bitmask + 1, index) == 1
        )

    one = F.lit(1).cast("long")
    bitmasks = F.sequence(
        one, F.call_function("shiftleft", one, F.size("tail") - 1) - 1
    )
    exploded = suffixes.withColumn("tail_key", _key("tail")).withColumn(
        "choice", F.explode(bitmasks)
    )
    return exploded.select(
        "tail_key", "leaders", select_subset(F.col("choice")).alias("subset")
    )


def _match_by_subsets(suffixes: DataFrame, top_id_count: int) -> DataFrame:
    subsets = _subsets(suffixes)
    top_ids = _collect_top_ids(
        subsets.withColumn("id", F.explode("leaders")), "subset", top_id_count
    )
    shared_subsets = materialize(top_ids.filter(F.size("leaders") > 1))
    return (
        subsets.drop("leaders")
        .join(shared_subsets, "subset")
        .withColumn("shared_entities", F.size("subset"))
        .select("tail_key", F.explode("leaders").alias("related_id"), "shared_entities")
    )


def _meetings(suffixes: DataFrame) -> DataFrame:
    """Pair `long` and `other` suffixes by first entity, with one row per additional shared entity.

    For a frequent entity pair, both join sides are split into blocks so that each pair of blocks
    can be joined in a separate task.
    """
    join_keys = ["first_name", "later_name"]
    entity_pairs = suffixes.withColumn("tail_key", _key("tail")).select(
        F.struct("tail_key", "leaders").alias("tail"),
        "is_long",
        "first_name",
        F.explode(F.slice("tail", 2, F.size("tail"))).alias("later_name"),
    )
    sizes = {"long": F.count_if("is_long"), "other": F.count("*")}
    block_counts = entity_pairs.groupBy(*join_keys).agg(
        *(
            F.ceil(size / TAILS_PER_BLOCK).alias(f"{side}_blocks")
            for side, size in sizes.items()
        )
    )
    entity_pairs = entity_pairs.join(
        materialize(block_counts.filter(F.col("long_blocks") > 0)), join_keys
    )

    def assign_blocks(df: DataFrame, side: str, opposite_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("tail.tail_key"), f"{side}_blocks")
        opposite_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{opposite_side}_blocks") - 1)
        )
        return df.select(
            *join_keys,
            F.col("tail").alias(side),
            block_id.alias(f"{side}_block"),
            opposite_block_ids.alias(f"{opposite_side}_block"),
        )

    long_df = assign_blocks(entity_pairs.filter("is_long"), "long", "other")
    other_df = assign_blocks(entity_pairs, "other", "long")
    return long_df.join(other_df, [*join_keys, "long_block", "other_block"])


def _match_by_overlap_count(suffixes: DataFrame) -> DataFrame:
    def build_match(probe_side: str, related_side: str) -> Column:
        suffix_key = F.col(probe_side)["tail_key"]
        top_ids = F.col(related_side)["leaders"]
        return F.struct(suffix_key.alias("tail_key"), top_ids.alias("leaders"))

    overlap_count = (F.count("*") + 1).cast("int").alias("shared_entities")
    symmetric_matches = F.inline(
        F.array(build_match("long", "other"), build_match("other", "long"))
    )
    return (
        _meetings(suffixes)
        .groupBy("long", "other")
        .agg(overlap_count)
        .select(symmetric_matches, "shared_entities")
        .select("tail_key", F.explode("leaders").alias("related_id"), "shared_entities")
    )


def _best(matches: DataFrame, group_key: str, limit: int) -> DataFrame:
    max_overlaps = matches.groupBy(group_key, "related_id").agg(
        F.max("shared_entities").alias("shared_entities")
    )
    return top_per_group(
        max_overlaps, [group_key], [F.desc("shared_entities"), "related_id"], limit
    )
