"""Labels derived from the three crowd votes of a post.

Vote codes: 0 means no attack; 1 to 5 are hate categories (racist, sexist,
homophobe, religion, other). All expressions are native Spark SQL, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_CODE = 0
MAJORITY = 2
VALID_CODES = (0, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_of(votes, code: int) -> Column:
    """How many elements of a (non-null) vote array equal ``code``; null votes never count.

    Written as a size difference rather than a lambda so that it compiles into
    the generated code of the stage.
    """
    v = _col(votes)
    return F.size(v) - F.size(F.array_remove(v, F.lit(code)))


def majority_label(votes, negative_code: int = NEGATIVE_CODE, threshold: int = MAJORITY) -> Column:
    """Binary hate label: 0 when at least ``threshold`` votes equal the negative code, else 1.

    The threshold is a constant, not half the array: ``[0]`` and ``[]`` give 1.
    Null votes are not counted; a null vote array gives a null label.
    """
    v = _col(votes)
    negatives = count_of(v, negative_code)
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(negatives >= threshold, F.lit(0))
            .otherwise(F.lit(1)))


def majority_category(votes, threshold: int = MAJORITY) -> Column:
    """The vote code given by at least ``threshold`` non-null votes (smallest on a tie), else null."""
    v = _col(votes)
    codes = F.array_sort(F.array_distinct(F.filter(v, lambda x: x.isNotNull())))
    chosen = F.filter(codes, lambda c: F.size(F.filter(v, lambda x: x == c)) >= threshold)
    return F.when(F.size(chosen) > 0, F.element_at(chosen, 1))


def has_three_valid_votes(votes, low: int = VALID_CODES[0], high: int = VALID_CODES[1]) -> Column:
    """True when the array holds exactly three non-null votes, each a valid code."""
    v = _col(votes)
    return (v.isNotNull() & (F.size(v) == 3) & (F.size(F.array_compact(v)) == 3)
            & (F.array_min(v) >= low) & (F.array_max(v) <= high))


def vote_pattern(votes) -> Column:
    """Agreement of three votes: 'unanimous', 'two_one' or 'all_different'; 'other' otherwise."""
    v = _col(votes)
    three = v.isNotNull() & (F.size(v) == 3) & (F.size(F.array_compact(v)) == 3)
    distinct = F.size(F.array_distinct(v))
    return (F.when(~three | three.isNull(), F.lit("other"))
            .when(distinct == 1, F.lit("unanimous"))
            .when(distinct == 2, F.lit("two_one"))
            .otherwise(F.lit("all_different")))
