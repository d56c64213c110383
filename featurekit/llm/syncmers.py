"""Document fingerprints from closed syncmers.

A run of ``k`` words is an anchor when the smallest hash among its inner runs of
``s`` words lies at its first or last place. Whether a run is an anchor depends
on its own words alone, so an edit moves only the anchors it touches, and the
anchors of two texts can be matched by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of a text, split at white space. Scripts without spaces need another split, such as characters."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def anchors(tokens: Column, k: int = 5, s: int = 2) -> Column:
    """Array of (position, hash) of the closed syncmers of ``tokens``, in order.

    Fewer than ``k`` tokens give one anchor over all of them, none an empty array.
    """
    if not 0 < s < k - 1:
        raise ValueError("closed syncmers need 0 < s < k - 1")

    def run(values: Column, first: Column, length: int) -> Column:
        return F.xxhash64(*[F.get(values, first + j) for j in range(length)])

    def of(hashes: Column) -> Column:
        inner = F.transform(hashes, lambda _, i: run(hashes, i, s))
        return F.transform(F.array(F.struct(hashes.alias("hashes"), inner.alias("inner"))), selected)[0]

    def selected(x: Column) -> Column:
        hashes, inner = x["hashes"], x["inner"]
        last = k - s

        def anchor(smallest: Column, i: Column) -> Column:
            edge = F.least(smallest, F.get(inner, i + last))
            middle = F.least(F.get(inner, i + 1), *[F.get(inner, i + j) for j in range(1, last)])
            whole = i + k <= F.size(hashes)
            return F.when(whole & (edge <= middle), F.struct(i.alias("position"), run(hashes, i, k).alias("hash")))

        long = F.filter(F.transform(inner, anchor), lambda a: a.isNotNull())
        short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
        return F.when(F.size(hashes) >= k, long).when(F.size(hashes) > 0, short).otherwise(F.slice(short, 1, 0))

    return F.transform(F.array(F.transform(tokens, lambda w: F.xxhash64(w))), of)[0]


def sketch(anchor_array: Column) -> Column:
    """All anchors in order, each a long: the upper half of its hash, then its position."""
    return F.transform(anchor_array, lambda a: a["hash"].bitwiseAND(F.lit(-1 << 32)).bitwiseOR(a["position"].cast("long")))


def sketch_of(text: Column, k: int = 5, s: int = 2) -> Column:
    """The sketch of a text's anchors; empty for a null text or one without words."""
    return sketch(anchors(words(text), k, s))


def fingerprint(sketch_array: Column) -> Column:
    """A sketch as text: for each anchor eight hexadecimal digits of its hash and eight of its position; empty for a text without words."""
    return F.array_join(F.transform(sketch_array, lambda v: F.lpad(F.hex(v), 16, "0")), "")


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)


def _lower(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(0xFFFFFFFF))


def _first_places(sketch_array: Column, side: int) -> Column:
    """Each distinct anchor at its first position, with the side as an additional last bit."""

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: ~_hash(x).eqNullSafe(_hash(F.get(ordered, i - 1))))

    return F.transform(_held(F.array_sort(sketch_array), firsts), lambda x: x + _lower(x) + side)


def likeness(a: Column, b: Column, drift: int = 50) -> Column:
    """Share of distinct anchors, 0 to 1, that two sketches have in common at a consistent offset; two empty ones are alike.

    The offset is how much further on an anchor first occurs in ``b``. Anchors
    match together if their offsets differ by ``drift`` words at most, which
    allows for small insertions; of sections in another order only one counts.
    """

    def offsets(both: Column) -> Column:
        def offset(x: Column, i: Column) -> Column:
            before = F.get(both, i - 1)
            apart = F.shiftright(_lower(x), 1) - F.shiftright(_lower(before), 1)
            return F.when(_hash(x) == _hash(before), F.when(x.bitwiseAND(F.lit(1)) == 1, apart).otherwise(-apart))

        return F.array_sort(F.filter(F.transform(both, offset), lambda o: o.isNotNull()))

    def most_together(o: Column) -> Column:
        """Length of the longest run within the drift: a window over the ordered offsets that grows but never shrinks."""
        return F.size(o) - F.aggregate(o, F.lit(0), lambda start, x: F.when(x - F.get(o, start) > drift, start + 1).otherwise(start))

    def share(both: Column) -> Column:
        common = _held(offsets(both), most_together)
        return F.when(F.size(both) == 0, 1.0).otherwise(_held(common, lambda n: n / (F.size(both) - n)))

    return _held(F.array_sort(F.concat(_first_places(a, 0), _first_places(b, 1))), share)
