"""Row-level helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_string_array() -> Column:
    """Return an empty `array<string>` column."""
    return F.array().cast("array<string>")


def array_or_empty(column: Column | str) -> Column:
    """Replace nulls in `column` with an empty string array."""
    return F.coalesce(column, empty_string_array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so an
    expensive expression referenced there would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def summarize_runs(
    labels: Column, summary_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `summary_fn(label, start, length)` to each run of equal, non-null `labels`.

    For sorted labels, this is a linear-time GROUP BY within a row. `start` is zero-based.
    """

    def build_summaries(items: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return F.when(~item.eqNullSafe(F.get(items, index - 1)), index)

        def summarize_from_starts(run_starts: Column) -> Column:
            def summarize_run(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(run_starts, index + 1), F.size(items))
                return summary_fn(F.get(items, start), start, end - start)

            return F.transform(run_starts, summarize_run)

        return let(
            F.array_compact(F.transform(items, mark_run_start)), summarize_from_starts
        )

    return let(labels, build_summaries)


def total(numbers: Column, result_type: str = "long") -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(result_type), lambda acc, x: acc + x)


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
