"""Removal of lines that repeat an earlier line, exactly or but for a few edits.

Equal lines meet by their hash. Near copies differ by few characters or, in longer lines, by few words. They are found
by segments: a line is cut into one segment more than the edits allowed, so that a near copy has one of them
unchanged, at a place that the lengths of the two lines narrow down. Every different line is indexed by its segments,
and probed with the stretches that may equal a segment of a line as long or slightly shorter. Lines that share a
segment are compared by banded edit distance until an earlier near copy is found.

Only hashes are shuffled, but for the texts of lines that share a segment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.expressions import WHITE_SPACE, let, words

MIN_CHARS = 30
MAX_EDITS = 1
HAS_WORD = r"[^\x20\x09-\x0D]"


def _segment(length: Column, number: int | Column, edits: int | Column) -> tuple[Column, Column]:
    """Start, from 0, and length of a segment of a line of this length; the last ones are one longer if need be."""
    size = F.floor(length / (edits + 1))
    longer = length - size * (edits + 1)
    first_longer = F.lit(edits + 1) - longer
    return size * number + F.greatest(F.lit(0), F.lit(number) - first_longer), size + (first_longer <= number).cast("int")


def _segment_key(line: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(number), F.substring(line, (start + 1).cast("int"), size.cast("int")))


def segment_keys(line: Column, edits: int) -> Column:
    """Keys under which a line is indexed: its length and each of its segments."""
    length = F.char_length(line)
    return F.array(*(_segment_key(line, length, i, *_segment(length, i, edits)) for i in range(edits + 1)))


def probe_keys(line: Column, edits: int) -> Column:
    """Keys under which a line that is as long as this one, or up to ``edits`` shorter, is indexed if it equals this one but for edits.

    A segment moves at most as far as the edits before it allow, and those after it must make up the rest. Keys under
    which this line is itself indexed are left out.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.char_length(line) - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                if shorter or moved:
                    keys.append(_segment_key(line, length, i, start + moved, size))
    return F.array(*keys).cast("array<bigint>")


def word_edits(count: Column) -> Column:
    """Word edits allowed in a line of so many words: 1 from 8 words on, 2 from 32, 3 from 128 and so on; -1 below 8."""
    return F.when(count >= 8, F.floor(F.length(F.bin(count)) / 2).cast("int") - 1).otherwise(-1)


def _word_key(words: Column, count: Column, number: int | Column, start: Column, size: Column) -> Column:
    return F.xxhash64(F.lit("words"), count.cast("int"), F.lit(number).cast("int"), F.slice(words, (start + 1).cast("int"), size.cast("int")))


def _for_each(low: Column | int, high: Column, use) -> Column:
    return F.transform(F.sequence(F.lit(low).cast("int"), high.cast("int")), use)


def many_word_keys(words: Column) -> Column:
    """``segments`` and ``probes`` as ``segment_keys`` and ``probe_keys`` have them, for edits of whole words in any line.

    The shorter line of a pair says how many edits are allowed.
    """
    none = F.array().cast("array<bigint>")

    def segments(count: Column, edits: Column) -> Column:
        return _for_each(0, edits, lambda i: _word_key(words, count, i, *_segment(count, i, edits)))

    def of_length(count: Column, shorter: Column, edits: Column) -> Column:
        def of_segment(i: Column) -> Column:
            places = lambda at: _for_each(F.greatest(-i, shorter - edits + i), F.least(i, shorter + edits - i), lambda moved: _word_key(words, count, i, at["start"] + moved, at["size"]))
            start, size = _segment(count, i, edits)
            return let(F.struct(start.alias("start"), size.alias("size")), places)

        return F.when(shorter <= edits, F.flatten(_for_each(0, edits, of_segment))).otherwise(none)

    def both(edits: Column) -> Column:
        count = F.size(words)
        probes = _for_each(0, edits, lambda shorter: let(word_edits(count - shorter), lambda allowed: of_length(count - shorter, shorter, allowed)))
        return F.struct(segments(count, edits).alias("segments"), F.flatten(probes).alias("probes"))

    return let(word_edits(F.size(words)), both)


def some_word_keys(words: Column, count: Column) -> Column:
    """What ``many_word_keys`` gives for lines of 32 to 511 words, which allow two or three edits, with every key written out."""
    none = F.array().cast("array<bigint>")

    def of_length(shorter: int, edits: int, own: bool) -> Column:
        keys, length = [], count - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            for moved in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                if own == (shorter == moved == 0):
                    keys.append(_word_key(words, length, i, start + moved, size))
        return F.array(*keys)

    def by_length(shorter: int, own: bool) -> Column:
        two = F.when((count - shorter).between(32, 127), of_length(shorter, 2, own)) if shorter <= 2 else F  # such lines allow two edits
        return two.when((count - shorter).between(128, 511), of_length(shorter, 3, own)).otherwise(none)

    return F.struct(by_length(0, True).alias("segments"), F.concat(*(by_length(shorter, False) for shorter in range(4))).alias("probes"))


def few_word_keys(text: Column, count: Column) -> tuple[Column, Column]:
    """What ``many_word_keys`` gives for lines of 8 to 31 words, which allow one word edit, without a loop.

    A line of 9 to 32 words may also equal one with a word less in its first or last part.
    """

    def parts(count: Column) -> Column:
        half = F.floor(count / 2).cast("int")
        words = lambda n: F.call_function("substring_index", text, F.lit(" "), n)  # the first or, if negative, the last words
        return F.array(F.xxhash64(F.lit("first words"), count, words(half)), F.xxhash64(F.lit("last words"), count, words(half - count)))

    none = F.array().cast("array<bigint>")
    return F.when(count.between(8, 31), parts(count)).otherwise(none), F.when(count.between(9, 32), parts(count - 1)).otherwise(none)


def _word_codes(line: Column, part: int) -> Column:
    """The line with one character for each word, made of 15 bits of the word's hash, for a character edit distance of words."""
    code = lambda word: F.hex(F.shiftrightunsigned(F.xxhash64(word), 15 * part).bitwiseAND(0x7FFF) + 0x1000)
    return F.decode(F.unhex(F.array_join(F.transform(words(line), code), "")), "UTF-16BE")


def _odd_blanks(line: Column) -> Column:
    """Whether words may be parted by anything but one blank; far cheaper than a pattern, and most lines have none."""
    return reduce(Column.__or__, (line.contains(blank) for blank in ("  ", "\t", "\v", "\f", "\r")))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that have a word: ``key, at, line, id``."""
    rows = docs.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.filter(F.col("line").rlike(HAS_WORD)).withColumn("id", F.xxhash64("line"))


def near_copies(docs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``id`` of the lines within the edits of a line that comes first at an earlier place.

    ``lines`` has a row for each different line: ``id, first`` (key and place), ``segments, probes``.
    """
    index = lines.select("id", F.explode("segments").alias("segment"), F.lit(True).alias("indexed"))
    probe = lines.select("id", F.explode("probes").alias("segment"), F.lit(False).alias("indexed"))
    alike = Window.partitionBy("segment")
    met = index.union(probe).withColumns({"low": F.min("id").over(alike), "high": F.max("id").over(alike), "any": F.max("indexed").over(alike)})
    met = materialize(met.filter(F.col("any") & (F.col("low") < F.col("high"))).select("id", "segment", "indexed"), "line-segments")
    places = materialize(lines.select("id", "first").join(met.select("id").distinct(), "id").select("id", "first", "first.key", "first.at"), "line-places")
    found = docs.join(places, "key").select("id", "first", F.get(F.split("text", "\n"), F.col("at")).alias("line")).filter(F.xxhash64("line") == F.col("id"))
    found = found.dropDuplicates(["id"]).withColumns({"n_words": F.size(words(F.col("line"))), **{f"words{i}": _word_codes(F.col("line"), i) for i in range(3)}})
    met = materialize(met.join(materialize(found, "line-texts"), "id"), "line-candidates")

    def later(own: DataFrame, others: DataFrame) -> DataFrame:
        """Those of ``own`` with an earlier near copy among the others; one is enough, however many there are."""
        own, others = own.alias("own"), others.alias("other")
        both = lambda name: (F.col(f"own.{name}"), F.col(f"other.{name}"))
        allowed = word_edits(F.least(*both("n_words")))
        few_words = [F.call_function("levenshtein", *both(f"words{i}"), allowed) >= 0 for i in range(3)]
        near = (F.levenshtein(*both("line"), edits) >= 0) | ((allowed >= 0) & few_words[0] & few_words[1] & few_words[2])
        return own.join(others, (F.col("own.segment") == F.col("other.segment")) & (F.col("other.first") < F.col("own.first")) & near, "left_semi").select("id")

    index, probe = met.filter("indexed"), met.filter("NOT indexed")
    return later(index, met).union(later(probe, index)).distinct()


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at these places, given in order from 0."""

    def between(lines: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(places, i - 1) + 1)
            return F.slice(lines, start + 1, F.coalesce(F.get(places, i), F.size(lines)) - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), stretch)), "\n")

    return let(F.split(text, "\n"), between)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, edits: int = MAX_EDITS) -> DataFrame:
    """The documents without the lines that repeat an earlier one, and ``n_lines, n_dropped``.

    The first place of a line, by key and place in the text, keeps it; every other place of it goes, and so do all
    places of a line that is within ``edits`` character edits, or the word edits that ``word_edits`` allows, of a line that
    comes first earlier. Lines shorter than ``min_chars`` characters have no near copies, only exact ones. Lines without a
    word stay. All columns stay; ``n_lines`` and ``n_dropped`` are replaced if they exist. A null text
    stays null and has no lines. Rows repeated with their key keep the same lines, and rows without a key keep all.
    """
    docs = docs.drop("n_lines", "n_dropped")
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
    rows = _lines(named)
    line, long = F.col("line"), F.char_length("line") >= min_chars
    blanks = F.when(_odd_blanks(line), F.regexp_replace(line, WHITE_SPACE, " ")).otherwise(line)
    rows = rows.withColumn("plain", F.when(long, F.trim(blanks)))
    rows = rows.withColumn("n_words", F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))) + 1)
    rows = rows.withColumn("words", F.when(F.col("n_words") >= 32, F.split("plain", " ")))
    count = F.col("n_words")
    few = few_word_keys(F.col("plain"), count)
    many = F.when(count >= 512, many_word_keys(F.col("words"))).when(count >= 32, some_word_keys(F.col("words"), count))
    # An edited character changes two words at most, so lines long enough for as many word edits need no keys of characters.
    by_character = long & (count < 2 ** (4 * edits + 1) + edits)
    none = F.array().cast("array<bigint>")
    of_characters = [F.when(by_character, keys).otherwise(none) for keys in (segment_keys(line, edits), probe_keys(line, edits))]
    keys = {name: F.when(long, F.concat(*both)) for name, *both in zip(("segments", "probes"), of_characters, few)}
    different = rows.select("id", F.struct("key", "at").alias("place"), many.alias("of_words"), *(column.alias(name) for name, column in keys.items()))
    lines = different.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("segments").alias("segments"), F.first("probes").alias("probes"), F.first("of_words").alias("of_words"))
    lines = lines.withColumns({name: F.when(F.col("of_words").isNull(), F.col(name)).otherwise(F.concat(name, f"of_words.{name}")) for name in ("segments", "probes")}).drop("of_words")
    lines = materialize(lines, "lines")
    near = near_copies(named, lines, edits).withColumn("near", F.lit(True))
    gone = materialize(lines.select("id", "first", "n").join(near, "id", "left").filter("n > 1 OR near").select("id", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    places = rows.select("id", "key", "at").join(gone, "id").filter(F.col("near") | (F.struct("key", "at") != F.col("first")))
    places = places.groupBy(F.col("key").alias(key)).agg(F.sort_array(F.collect_set("at")).alias("_places"))
    joined = docs.join(places, key, "left")
    cleaned = F.when(F.col("_places").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("_places")))
    return joined.select(
        *(cleaned.alias(text) if c == text else F.col(c) for c in docs.columns),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"), F.coalesce(F.size("_places"), F.lit(0)).alias("n_dropped"),
    )
