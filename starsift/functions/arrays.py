"""Array expressions that process a review's tokens within its row, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a column's expression into a lambda that references it. It would then be re-evaluated
    for every array element, which takes quadratic time on long reviews. Lambda arguments are never inlined.
    """
    return F.get(F.transform(F.array(value), body), 0)


def empty_string_array() -> Column:
    """An empty ``array<string>``."""
    return F.expr("cast(array() as array<string>)")


def ngrams(words: Column | str, shortest: int, longest: int) -> Column:
    """Return all space-joined n-grams of ``shortest`` to ``longest`` words, including overlapping ones."""
    if not 1 <= shortest <= longest:
        raise ValueError(
            f"n-gram lengths must satisfy 1 <= shortest <= longest, got {shortest} and {longest}"
        )

    def build_ngrams(tokens: Column, length: int) -> Column:
        if length == 1:
            return tokens
        last_words = F.slice(tokens, length, F.size(tokens))
        return F.transform(
            last_words,
            lambda last, start: F.concat_ws(
                " ", *(F.get(tokens, start + i) for i in range(length - 1)), last
            ),
        )

    return let(
        words,
        lambda tokens: F.concat(
            *(build_ngrams(tokens, n) for n in range(shortest, longest + 1))
        ),
    )


def runs(values: Column | str) -> Column:
    """Run-length encode a null-free array as ``struct<value, start, length>`` elements, with zero-based ``start``."""

    def build_run_structs(arr: Column, starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, run_index: F.struct(
                F.get(arr, start).alias("value"),
                start.alias("start"),
                (F.coalesce(F.get(starts, run_index + 1), F.size(arr)) - start).alias(
                    "length"
                ),
            ),
        )

    def encode_runs(arr: Column) -> Column:
        starts = F.transform(
            arr, lambda value, i: F.when(~F.equal_null(value, F.get(arr, i - 1)), i)
        )
        return let(
            F.array_compact(starts),
            lambda run_starts: build_run_structs(arr, run_starts),
        )

    return let(values, encode_runs)


def array_sum(values: Column | str) -> Column:
    """Return the sum of the non-null elements as a double, or 0 if there are none."""
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_by``. Use on bounded groups only."""
    entry = F.named_struct(F.lit("order"), F.struct(*order_by), F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]
