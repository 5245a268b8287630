"""Order-sensitive document fingerprints (order MinHash).

A text is a sequence of word pairs, the first one led by a start mark.  Equal pairs are
told apart by their occurrence number, so a text is a set of distinct numbered pairs.
Their hashes fall into ``BINS`` bins; each bin keeps its two smallest, puts them back
into text order and hashes that tuple.  Two texts agree in a bin only if both minimal
pairs are shared and stand in the same order, so the share of agreeing bins drops with
edit distance, also when words are only moved.

Defined cases: null and empty texts, and texts without words, have the empty
fingerprint; two empty fingerprints are alike (1.0), one empty and one not are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.text import let, windows, words

BIN_BITS = 6
BINS = 1 << BIN_BITS
#: Low bits of a sort key that hold a pair's position; the rest holds bin and hash.
POSITION_BITS = 24
#: Hex digits of one entry of a fingerprint: its bin, then its tuple's hash.
DIGITS = 8


def _numbered(hashes: Column) -> Column:
    """Hashes in which every later occurrence of a value gets a hash of its own."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def number(s: Column) -> Column:
        begins = F.filter(
            F.transform(s, lambda x, i: F.when(~F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)), i)),
            lambda i: i.isNotNull(),
        )
        occurrence = let(begins, lambda b: F.flatten(F.transform(
            b, lambda first, k: F.sequence(F.lit(0), F.coalesce(F.get(b, k + 1), F.size(s)) - first - 1))))
        pairs = F.arrays_zip(s.alias("s"), occurrence.alias("n"))
        told = lambda p: F.when(p["n"] == 0, p["s"]["h"]).otherwise(F.xxhash64(p["s"]["h"], p["n"]))
        back = F.array_sort(F.transform(pairs, lambda p: F.struct(p["s"]["i"].alias("i"), told(p).alias("h"))))
        return F.transform(back, lambda x: x["h"])

    return let(ordered, number)


def _entries(hashes: Column) -> Column:
    """One long per filled bin: the bin, then a hash of its two smallest in text order."""
    position = (1 << POSITION_BITS) - 1
    keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~position)).bitwiseOR(i.cast("long"))))
    bin_of = lambda key: F.shiftright(key, 64 - BIN_BITS)
    place = lambda key: key.bitwiseAND(F.lit(position))
    value = lambda key: F.shiftright(key, POSITION_BITS)
    same = lambda a, b: F.coalesce(bin_of(a) == bin_of(b), F.lit(False))

    def smallest(s: Column) -> Column:
        return F.filter(s, lambda key, i: ~same(F.get(s, i - 2), key))

    def tuples(s: Column) -> Column:
        def entry(key: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            joined = (
                F.when(~same(after, key), F.xxhash64(value(key)))
                .when(place(key) < place(after), F.xxhash64(value(key), value(after)))
                .otherwise(F.xxhash64(value(after), value(key)))
            )
            low = F.lit((1 << (4 * DIGITS - BIN_BITS)) - 1)
            code = F.shiftleft(bin_of(key) + BINS // 2, 4 * DIGITS - BIN_BITS).bitwiseOR(joined.bitwiseAND(low))
            return F.when(~same(F.get(s, i - 1), key), code)

        return F.filter(F.transform(s, entry), lambda code: code.isNotNull())

    return let(let(keys, smallest), tuples)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: eight hex digits per filled bin, in bin order."""
    marked = let(words(text), lambda w: F.when(F.size(w) > 0, F.concat(F.array(F.lit("")), w)).otherwise(w))
    hashes = let(marked, lambda w: windows(w, 2))
    distinct = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), h).otherwise(_numbered(h)))
    return F.array_join(F.transform(let(distinct, _entries), lambda code: F.lpad(F.lower(F.hex(code)), DIGITS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins filled in either fingerprint in which both agree (0 to 1)."""
    entries = lambda f: F.regexp_extract_all(f, F.lit(f".{{{DIGITS}}}"), F.lit(0))
    bins = lambda items: F.transform(items, lambda e: F.shiftright(F.conv(e, 16, 10).cast("long"), 4 * DIGITS - BIN_BITS))

    def compare(x: Column, y: Column) -> Column:
        filled = F.size(F.array_union(bins(x), bins(y)))
        return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / filled)

    return let(entries(a), lambda x: let(entries(b), lambda y: compare(x, y)))
