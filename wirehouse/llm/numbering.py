"""Integer surrogate keys for documents in a corpus that may contain duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.llm.frames import broadcast_if_small, text_or_empty, unique_column_name
from wirehouse.scratch import materialize


class DocumentIdMapper:
    """Assigns a surrogate key (`number`) to each distinct pair of integer id and text.

    The key is the id itself if the id is unique, and otherwise a 64-bit hash of the id and text.
    Rows with a null id get a null key. Only the ids are shuffled to detect duplicates.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        self._id = F.col(id_column).cast("long")
        self._text = text_or_empty(text_column)
        self._number = unique_column_name(docs, "number")
        self._repeated = unique_column_name(docs, "repeated")
        id_counts = docs.groupBy(self._id.alias(self._repeated)).count().dropna()
        duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).drop("count"))
        self.has_repeats = not duplicate_ids.isEmpty()
        surrogate_key = self._id
        if self.has_repeats:
            docs = docs.join(
                broadcast_if_small(duplicate_ids),
                self._id == F.col(self._repeated),
                "left",
            )
            is_unique = F.col(self._repeated).isNull()
            surrogate_key = F.when(is_unique, self._id).otherwise(
                F.xxhash64(self._id, self._text)
            )
        self._rows = docs.withColumn(self._number, surrogate_key)

    def texts(self) -> DataFrame:
        """Return `number` and `text` for each row with a non-null id."""
        rows = self._rows.filter(self._id.isNotNull())
        return rows.select(self._number, self._text).toDF("number", "text")

    def ids(self) -> DataFrame:
        """Return the mapping from each distinct `number` to its `doc_id`."""
        rows = self._rows.filter(self._id.isNotNull())
        return rows.select(self._number, self._id).toDF("number", "doc_id").distinct()

    def documents_except(self, keys: DataFrame) -> DataFrame:
        """Return one row per document not in the materialized `keys`, plus all null-id rows."""
        excluded_keys = broadcast_if_small(keys.toDF(self._number))
        remaining = self._rows.join(excluded_keys, self._number, "left_anti")
        if self.has_repeats:
            is_unique = F.col(self._repeated).isNull()
            deduplicated = remaining.filter(~is_unique).dropDuplicates([self._number])
            remaining = remaining.filter(is_unique).unionByName(deduplicated)
        return remaining.drop(self._number, self._repeated)
