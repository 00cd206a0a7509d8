"""General helpers for array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: list, data_type: str) -> Column:
    """Build a single literal from a large list.

    ``F.lit`` builds one expression per element, which takes seconds for a vocabulary. Parsing
    JSON is one expression, and the optimizer folds it into a constant before any row is read.
    """
    return F.from_json(F.lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, which may reference it repeatedly.

    Spark's subexpression elimination does not apply inside lambdas, so a tokenizer referenced
    there would be re-evaluated for every element.
    """
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def zip_with_next(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the next; the last element is combined with null."""
    return bind_once(
        items, lambda arr: F.zip_with(arr, F.slice(arr, 2, F.size(arr)), combine)
    )


def total(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def count_elements(items: Column) -> Column:
    """Count occurrences of each array element, returning an array of ``(item, n)``.

    The counts are the run lengths of the sorted array, so no shuffle is needed.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        indexed = F.transform(
            sorted_items, lambda item, i: F.struct(item.alias("item"), i.alias("at"))
        )
        run_starts = F.filter(
            indexed,
            lambda entry: ~entry["item"].eqNullSafe(
                F.get(sorted_items, entry["at"] - 1)
            ),
        )
        return zip_with_next(
            run_starts,
            lambda run, next_run: F.struct(
                run["item"].alias("item"),
                (F.coalesce(next_run["at"], F.size(sorted_items)) - run["at"])
                .cast("long")
                .alias("n"),
            ),
        )

    return bind_once(F.sort_array(items), run_length_encode)
