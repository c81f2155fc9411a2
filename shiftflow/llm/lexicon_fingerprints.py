"""Document fingerprints from the words of a middling frequency (I-Match).

A word counts only if its document frequency, and so its inverse document frequency, lies within a
band: common words say nothing about a text, and very rare ones are often errors. The lexicon of
such words is dealt into many random subsets. A text's sorted distinct words of one subset are hashed
together, so a change to the text changes only the hashes of the subsets that hold changed words, and
two texts are as alike as the share of their hashes that agree.

Everything runs as column expressions. The lexicon is kept as a table of bits of fixed size, indexed
by the words' hashes, so no word is joined or shuffled to look it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.0002
MOST_SHARE = 0.05
# A word outside the band passes if its hash shares a slot with a word inside, but then it does so in
# every text. There are at most (mean distinct words of a text) / LEAST_SHARE words in the band.
SLOT_BITS = 22
SUBSETS = 64
# A text with more words than this uses only every second, fourth, ... of them, chosen by their hashes.
FULL_WORDS = 32
_WHITE = "[ \\t\\n\\r\\x0B\\f]+"


def words_of(text: Column) -> Column:
    """64-bit hashes of a text's distinct words, parted by white space; capitals don't matter."""
    words = F.filter(F.split(F.lower(text), _WHITE), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _slot(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - SLOT_BITS)


def _power(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def lexicon_bits(words: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Column:
    """The words within the band as a constant: an array of 64-bit numbers with a bit for each slot.

    ``words`` has one row per text with the array ``words``. Document frequencies are exact and cover
    all rows; the band is a share of their number. The array has one size for every corpus.
    """
    total = words.count()
    counted = words.select(F.explode("words").alias("word")).groupBy("word").count()
    chosen = counted.where(F.col("count").between(total * least_share, max(1, total * most_share)))
    slot = _slot(F.col("word"))
    cells = chosen.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(_power(slot.bitwiseAND(F.lit(63)))))
    numbers = ["0"] * (1 << (SLOT_BITS - 6))
    for cell, bits in cells.collect():
        numbers[cell] = str(bits)
    return F.split(F.lit(" ".join(numbers)), " ").cast("array<bigint>")


def fingerprint(words: Column, lexicon: Column) -> Column:
    """A text's hashes, one for each subset that has words of it, as sorted numbers.

    The number of the subset is in the upper bits. Subsets are dealt anew at every level; a level
    keeps half the words of the one before. A text has the hashes of two levels, so that texts of
    somewhat different length still share one. Texts without words of the lexicon use all their words.
    """
    def listed(word):
        slot = _slot(word)
        cell = F.get(lexicon, F.shiftright(slot, 6).cast("int"))
        return F.getbit(cell, slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def subset(word):
        return F.shiftright(word, 32).bitwiseAND(F.lit(SUBSETS - 1))

    def hashes(sampled, level):
        return F.transform(F.array_distinct(F.transform(sampled, subset)), lambda k: (
            (level * SUBSETS + k) * (1 << 28)
            + F.xxhash64(F.filter(sampled, lambda word: subset(word) == k)).bitwiseAND(F.lit((1 << 28) - 1))))

    def level_hashes(kept, level):
        sampled = _once(_power(level), lambda step: F.array_sort(F.filter(kept, lambda word: F.pmod(word, step) == 0)))
        return _once(sampled, lambda words: hashes(words, level))

    def both_levels(kept):
        level = F.ceil(F.log2(F.greatest(F.size(kept), F.lit(FULL_WORDS)) / F.lit(FULL_WORDS)))
        return _once(level, lambda k: F.array_sort(F.concat(level_hashes(kept, k), level_hashes(kept, k + 1))))

    return _once(words, lambda every: _once(F.filter(every, listed), lambda kept: _once(
        F.when(F.size(kept) > 0, kept).otherwise(every), both_levels)))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that either text has words of, at the levels both have.

    Equal fingerprints give 1, also two empty ones; texts without a common level give 0.
    """
    def level(number):
        return F.shiftright(number, 28 + SUBSETS.bit_length() - 1)

    def subsets(side):
        return F.transform(side, lambda number: F.shiftright(number, 28))

    def common(side, other):
        """The numbers of ``side`` at the levels that ``other`` has, too."""
        first, last = level(F.get(other, F.lit(0))), level(F.get(other, F.size(other) - 1))
        return _once(F.struct(first.alias("first"), last.alias("last")), lambda levels: F.filter(
            side, lambda number: level(number).between(levels["first"], levels["last"])))

    def share(sides):
        return F.try_divide(F.size(F.array_intersect(sides["a"], sides["b"])),
                            F.size(F.array_union(subsets(sides["a"]), subsets(sides["b"]))))

    return F.when(left == right, 1.0).otherwise(F.coalesce(_once(
        F.struct(common(left, right).alias("a"), common(right, left).alias("b")), share), F.lit(0.0)))


def as_text(numbers: Column) -> Column:
    return F.array_join(F.transform(numbers, lambda number: F.lower(F.hex(number))), "-")


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and ``fingerprint``, to be compared with :func:`likeness`.

    NULL and empty texts have an empty one, equal texts have equal ones, and repeated rows stay.
    """
    rows = docs.select(F.col(id_col), words_of(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    return rows.select(id_col, fingerprint(F.col("words"), lexicon_bits(rows)).alias("fingerprint"))
