"""Column expressions shared across operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the running sums or maxima of a non-empty array of non-negative integers.

    Appending to an array copies it, so a plain fold would take quadratic time. This instead makes
    O(log n) passes, doubling the stride on each pass.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return let(array_col, scan)


def fold_by_id(n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC32 of ``doc_id``, which other systems can reproduce."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def fold_by_text(n_folds: int) -> Column:
    """Assign a zero-based fold from the text's hash, so duplicates never leak across folds."""
    return F.pmod(F.hash(sanitize_text()), F.lit(n_folds))
