"""Article feature extraction and time-based splitting of training data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.text import words
from wirehouse.functions.times import timestamp_literal
from wirehouse.scratch import materialize


def article_text() -> Column:
    """Concatenate the title and description, skipping nulls."""
    return F.concat_ws("\n", "title", "description")


def article_words() -> Column:
    """Return the distinct words in the title and description, aliased as `words`."""
    return F.array_distinct(words(article_text())).alias("words")


def split_by_time(
    articles: DataFrame, label_col: str, has_label: Column, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled articles published before `train_before` and all remaining articles.

    Both DataFrames contain `id`, the label column and `words`.
    """
    is_train = F.coalesce(
        has_label & (F.col("published") < timestamp_literal(train_before)), F.lit(False)
    )
    examples = materialize(
        articles.select("id", label_col, article_words(), is_train.alias("trains"))
    )
    return examples.filter("trains").drop("trains"), examples.filter("NOT trains").drop(
        "trains"
    )
