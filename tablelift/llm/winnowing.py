"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions.

Every run of `k` tokens is hashed. Of each `window` hashes in a row the smallest is selected, the
rightmost among equal ones, and kept with its position. Two texts that share `k + window - 1` tokens
in a row are sure to select a common hash inside that passage, and runs of fewer than `k` tokens
never match. About 2 / (window + 1) of the hashes are kept.

A fingerprint depends on its text alone, so nothing is shuffled and equal texts get equal ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.functions.columns import bind_once

# Patterns for a token. Long runs are cut, so that scripts without spaces have tokens too.
WORD_PATTERN = r"[^\x20\x09-\x0D]{1,32}"
CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"


def fingerprint(
    text: Column | str, k: int = 5, window: int = 8, token: str = WORD_PATTERN
) -> Column:
    """The selected `(position, hash)` pairs of a text, by ascending position.

    A position is the number of tokens before the k-gram. Case and the amount of white space do not
    matter. A text with fewer than `k` tokens is one k-gram, and one with fewer than `window` hashes
    is one window. A null text, or one without tokens, has an empty fingerprint.
    """
    if not 1 <= k < 32 or window < 1:
        raise ValueError("k must be between 1 and 31, and window at least 1")
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(token), 0)
    codes = F.transform(tokens, lambda item: F.xxhash64(item))
    hashes = bind_once(codes, lambda values: _rolling_hashes(values, k))
    return bind_once(hashes, lambda values: _select_window_minima(values, window))


def add_fingerprints(documents: DataFrame, **options: int | str) -> DataFrame:
    """Add the `fingerprint` of `text` to every row. Takes the options of `fingerprint`."""
    return documents.withColumn("fingerprint", fingerprint("text", **options))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The share of two fingerprints' different hashes that both have; 1 if both are empty."""
    shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    total = F.size(F.array_union(left["hash"], right["hash"]))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.try_divide(shared, total)
    )


def find_shared_hashes(left: Column, right: Column) -> Column:
    """Each hash that two fingerprints share, with its first `left` and `right` position."""

    def locate(hashes: Column) -> Column:
        def first(marks: Column, side: str, value: Column) -> Column:
            place = F.array_position(hashes[side], value).cast("int")
            return F.element_at(marks, place)["position"].alias(side)

        return F.transform(
            F.array_intersect(hashes["left"], hashes["right"]),
            lambda value: F.struct(
                value.alias("hash"),
                first(left, "left", value),
                first(right, "right", value),
            ),
        )

    return bind_once(
        F.struct(left["hash"].alias("left"), right["hash"].alias("right")), locate
    )


def format_fingerprint(marks: Column) -> Column:
    """A fingerprint as `position:hash` items with spaces between them; hashes are hexadecimal."""
    items = F.transform(
        marks, lambda mark: F.concat_ws(":", mark["position"], F.hex(mark["hash"]))
    )
    return F.array_join(items, " ")


def _rolling_hashes(codes: Column, k: int) -> Column:
    """The k-grams' token codes as polynomials over GF(2), rolled in by `hash << 1 ^ code`.

    These are the values of the recurrence `next = hash << 1 ^ entering ^ leaving << k`. SQL has no
    scan over an array, so all k-grams roll their first token in, then their second, and so on.
    """
    count = _count_windows(codes, k)

    def roll(hashes: Column, place: int) -> Column:
        return F.zip_with(
            hashes,
            F.slice(codes, place, count),
            lambda value, code: F.shiftleft(value, 1).bitwiseXOR(
                F.coalesce(code, F.lit(0))
            ),
        )

    return reduce(roll, range(2, k + 1), F.slice(codes, 1, count))


def _select_window_minima(hashes: Column, window: int) -> Column:
    """Winnow by doubling: a window's minimum is the lesser one of two windows that cover it."""

    def lesser(left: Column, right: Column) -> Column:
        return F.when(F.get(hashes, right) <= F.get(hashes, left), right).otherwise(
            left
        )

    def widen(minima: Column, step: int) -> Column:
        return bind_once(
            minima, lambda at: F.zip_with(at, F.slice(at, step + 1, F.size(at)), lesser)
        )

    places = F.transform(hashes, lambda _, place: place)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        places = widen(places, step)
        covered = covered + step
    return F.transform(
        F.array_distinct(F.slice(places, 1, _count_windows(hashes, window))),
        lambda place: F.struct(
            place.alias("position"), F.get(hashes, place).alias("hash")
        ),
    )


def _count_windows(items: Column, length: int) -> Column:
    """The number of runs of `length` items. Fewer items, but for none, count as one run."""
    return F.greatest(F.size(items) - length + 1, F.least(F.size(items), F.lit(1)))
