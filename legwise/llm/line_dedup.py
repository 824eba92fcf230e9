"""Removal of lines that repeat an earlier line, exactly or but for a few words.

Lines within one word of each other become equal once the right word is left
out of one or both. So lines of up to forty words are joined with others by the
hash values of their variants with one word left out. Longer lines may differ in
more words, one in twenty. Cut into one stretch more than there may be edits, they
share a whole stretch at nearly the same place, and are joined by that.

Nearly all lines have no such partner; they are set aside first, as they share
neither a half nor a stretch with another line. For the others the number of
edits is verified.

Everything here is built-in column functions. Documents are shuffled with their
texts once, to take the lines out, and a second time only if too many documents
have lines to compare for a list of them to be sent to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.texts import column, fresh_name, stored
from legwise.session import broadcast_if_small

# In shorter lines, one other word makes another line; they only go if they are equal.
MIN_WORDS = 6

# Lines may differ in one word, or in one for so many words of the shorter line, up to a highest number.
WORDS_PER_EDIT = 20
MOST_EDITS = 10

# From here on lines may differ in more than one word. A line of just this length can also meet one with a word less.
LONG_LINE = 2 * WORDS_PER_EDIT

# Long lines that share a stretch are compared in blocks of about so many words.
BLOCK_WORDS = 100_000

# Lines of nothing else are blank: they part paragraphs and always stay.
BLANKS = " \t\r\f\v"

NOT_CUT = -1


def _text_id() -> Column:
    """Tells rows with the same doc_id, or without any, apart."""
    return F.xxhash64("text")


def _place() -> Column:
    """Where a line is; documents without doc_id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id", "line_no")


def _doc_key(doc_id: Column, text_id: Column) -> Column:
    return F.concat_ws(":", text_id.cast("string"), doc_id.cast("string"))


def _line_id() -> Column:
    """96 bits that stand for the text of a line."""
    return F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b"))


def _lines(docs: DataFrame) -> DataFrame:
    """Place, content and number of words of every line that is not blank."""
    trimmed = F.trim("line")
    return (docs.select("doc_id", _text_id().alias("text_id"),
                        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select(_place().alias("place"), trimmed.alias("line"),
                    (F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1).alias("n_words"))
            .filter(F.btrim("line", F.lit(BLANKS)) != "")
            .withColumn("line_id", _line_id()))


def _halves() -> Column:
    """Hash values of the first and last half of a line, also as a line with one word less would have them.

    Null for lines that are too short for near matches.
    """
    def half(n: Column) -> list[Column]:
        return [F.xxhash64(F.call_function("substring_index", F.col("line"), F.lit(" "), n * sign), n, F.lit(sign))
                for sign in (1, -1)]

    words = F.col("n_words")
    halves = F.array(*half(F.floor(words / 2).cast("int")), *half(F.floor((words - 1) / 2).cast("int")))
    return F.when(words >= MIN_WORDS, F.array_distinct(halves))


def _stretches_for(edits: int, words: Column, n_words: Column) -> Column:
    """Stretches by which a line meets shorter ones that allow so many edits, or longer ones if it does so itself."""
    length = WORDS_PER_EDIT * edits // (edits + 1)
    shortest, most = WORDS_PER_EDIT * edits, F.lit(edits == MOST_EDITS)
    own = most | (n_words < shortest + WORDS_PER_EDIT)
    places = []
    for i in range(edits + 1):
        from_left = i <= edits // 2
        start, reach = (i * length + 1, i) if from_left else ((i - edits - 1) * length, edits - i)
        places += [F.struct(F.lit(100 * edits + i).alias("number"), F.lit(start + shift).alias("start"),
                            F.lit(shift == 0).alias("unmoved")) for shift in range(-reach, reach + 1)]

    def stretch(place: Column) -> Column:
        part = F.xxhash64(F.slice(words, place["start"], F.lit(length)), place["number"])
        return F.struct(part.alias("part"), (place["unmoved"] & own).alias("fixed"))

    reached = most | (n_words < shortest + WORDS_PER_EDIT + edits)
    return F.when((n_words >= shortest) & reached, F.transform(F.array(*places), stretch))


def _stretches(words: Column, n_words: Column) -> Column:
    """Hash values (``part``) of stretches of a long line, such that near lines share one that is ``fixed`` in either.

    If the shorter of two lines allows k edits, k + 1 stretches of it are taken
    at fixed places. At least one of them is untouched, with no more edits on
    either side of it than there are stretches. So the longer line has it within
    that many words of the same place, counted from the nearer end.
    """
    found = [_stretches_for(edits, words, n_words) for edits in range(2, MOST_EDITS + 1)]
    return F.flatten(F.array_compact(F.array(*found)))


def _parts() -> Column:
    """Halves or stretches of a line; lines that share none are not near each other."""
    split_once = F.array(F.split("line", " "))  # bound to a name, so that not every stretch splits the line again
    stretches = F.array_distinct(F.transform(split_once, lambda words: _stretches(words, F.size(words))["part"])[0])
    return (F.when(F.col("n_words") > LONG_LINE, stretches)
            .when(F.col("n_words") == LONG_LINE, F.concat(_halves(), stretches)).otherwise(_halves()))


def _of_several(rows: DataFrame, value: str, line: str) -> DataFrame:
    """The rows whose ``value`` more than one line has; they are shuffled and sorted once."""
    same = Window.partitionBy(value)
    return (rows.withColumn("low", F.min(line).over(same)).withColumn("high", F.max(line).over(same))
            .filter("low != high").drop("low", "high"))


def _with_shared_part(lines: DataFrame) -> DataFrame:
    """The first 64 bits (``a``) of the ids of distinct lines that share a half or a stretch with another one."""
    parts = lines.select(F.col("line_id.a").alias("a"), F.explode("parts").alias("part"))
    return _of_several(parts, "part", "a").select("a").distinct()


def _variants(candidates: DataFrame) -> DataFrame:
    """A row per line and word left out (``cut``; NOT_CUT: the whole line) with a hash value of what remains.

    Lines beyond LONG_LINE have none: they meet by their stretches, also if they differ in one word only.
    """
    n_words, cut = F.size("words"), F.col("cut")
    rest = F.xxhash64(F.slice("words", F.lit(1), F.greatest(cut, F.lit(0))), F.slice("words", cut + 2, n_words))
    return (candidates.filter(n_words <= LONG_LINE)
            .select("line_id", "first", "words", F.explode(F.sequence(F.lit(NOT_CUT), n_words - 1)).alias("cut"))
            .select("line_id", "first", "cut", rest.alias("rest")))


def _earlier_partners(variants: DataFrame) -> DataFrame:
    """Pairs of a line and the earliest other line that equals it after a cut.

    Lines cut at the same word differ in that word only, so each needs to meet
    just the first of them; the same holds for a whole line and the lines that
    have one word more. No pairs among the members of a group are formed.
    """
    first_of = (variants.groupBy("rest", F.col("cut").alias("other_cut"))
                .agg(F.min(F.struct("first", "line_id")).alias("other")))
    one_word = ((F.col("cut") == F.col("other_cut")) | (F.col("cut") == NOT_CUT) | (F.col("other_cut") == NOT_CUT))
    return (variants.join(first_of, "rest").filter(one_word & (F.col("other.first") < F.col("first")))
            .select("line_id", "cut", F.col("other.line_id").alias("other_id"), "other_cut").distinct())


def _within_one_word(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ids of the lines whose earlier partner is confirmed word by word."""
    def without(words: str, cut: str) -> Column:
        return F.filter(words, lambda word, i: i != F.col(cut))

    return (_with_words(pairs, candidates)
            .filter(without("words", "cut") == without("other_words", "other_cut")).select("line_id").distinct())


def _with_words(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    other = candidates.select(F.col("line_id").alias("other_id"), F.col("words").alias("other_words"))
    return pairs.join(candidates.select("line_id", "words"), "line_id").join(other, "other_id")


def _coded(candidates: DataFrame) -> DataFrame:
    """Long lines as two strings with a character for every word, which are quick to compare.

    There are 2**20 characters. Different words may get the same one, but hardly in both strings.
    """
    def as_text(seed: int) -> Column:
        code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(2**20)) + 0x10000), 8, "0")
        return F.decode(F.unhex(F.array_join(F.transform("words", code), "")), "UTF-32")

    def odd_words(part: int) -> Column:
        """64 of 256 bits; each tells whether the words that fall on it are odd in number."""
        place = lambda word: F.pmod(F.xxhash64(word), F.lit(256)).cast("int") - 64 * part
        bit = lambda word: F.when(place(word).between(0, 63), F.call_function("shiftleft", F.lit(1).cast("long"), place(word)))
        return F.aggregate("words", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(F.coalesce(bit(word), F.lit(0).cast("long"))))

    return candidates.filter(F.size("words") >= LONG_LINE).select("line_id", F.struct(
        F.size("words").alias("n_words"), as_text(1).alias("a"), as_text(2).alias("b"),
        *[odd_words(i).alias(f"odd_{i}") for i in range(4)]).alias("code"))


def _within_edits(one: Column, other: Column) -> Column:
    """Whether as few words as the shorter line allows are to be added, taken out or changed between two coded lines."""
    shorter = F.least(one["n_words"], other["n_words"])
    allowed = F.least(F.floor(shorter / WORDS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")
    # An edit changes two bits at most; they are far quicker to count.
    changed = sum(F.bit_count(one[f"odd_{i}"].bitwiseXOR(other[f"odd_{i}"])) for i in range(4))
    few = [F.call_function("levenshtein", one[c], other[c], allowed) >= 0 for c in ("a", "b")]
    return (F.abs(one["n_words"] - other["n_words"]) <= allowed) & (changed <= 2 * allowed) & few[0] & few[1]


def _near_any_earlier(open_lines: DataFrame, parts: DataFrame, coded: DataFrame) -> DataFrame:
    """Ids of the lines that are near any earlier line with which they share a stretch.

    The lines that have a stretch are gathered in blocks. A line is held against
    a block as a whole, up to the first line that is near it, so there are no
    rows for pairs of lines.
    """
    block = F.pmod(F.xxhash64("line_id"), F.col("n_blocks")).alias("block")
    member = F.struct("first", "fixed", "code")
    blocks = (parts.join(open_lines.select("part", "n_blocks").distinct(), "part").select("part", block, "line_id", "first", "fixed")
              .join(coded, "line_id").groupBy("part", "block").agg(F.collect_list(member).alias("others")))

    def near(other: Column) -> Column:
        return ((other["first"] < F.col("first")) & (other["fixed"] | F.col("fixed"))
                & _within_edits(F.col("code"), other["code"]))

    return (open_lines.join(coded, "line_id")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .join(blocks, ["part", "block"]).filter(F.exists("others", near)).select("line_id").distinct())


def _within_more_words(candidates: DataFrame) -> DataFrame:
    """Ids of long lines within the edits that their length allows of an earlier one.

    Each line first meets the earliest line of every stretch it has. That settles
    nearly all members of large groups; only the others meet all earlier lines.
    """
    n_words = F.size("words")
    coded = stored(_coded(candidates), "coded-lines")
    parts = stored(candidates.filter(n_words >= LONG_LINE)
                   .select("line_id", "first", n_words.alias("n_words"),
                           F.explode(F.array_distinct(_stretches(F.col("words"), n_words))).alias("s"))
                   .select("line_id", "first", "n_words", "s.*"), "line-stretches")
    groups = (parts.groupBy("part").agg(F.min(F.struct("first", "line_id")).alias("other"), F.bool_or("fixed").alias("any_fixed"),
                                        F.ceil(F.sum("n_words") / BLOCK_WORDS).alias("n_blocks")).filter("any_fixed"))
    later = stored(parts.join(groups, "part").filter(F.col("other.first") < F.col("first"))
                   .select("line_id", "first", "part", "fixed", "n_blocks", F.col("other.line_id").alias("other_id")),
                   "later-lines")
    other = coded.select(F.col("line_id").alias("other_id"), F.col("code").alias("other_code"))
    settled = stored(later.select("line_id", "other_id").distinct().join(coded, "line_id").join(other, "other_id")
                     .filter(_within_edits(F.col("code"), F.col("other_code"))).select("line_id").distinct(), "near-earliest")
    open_lines = stored(later.drop("other_id").join(settled, "line_id", "left_anti"), "open-lines")
    return settled.unionByName(_near_any_earlier(open_lines, parts, coded))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Numbers (from 0) of the lines to remove: doc_key and line_numbers, for documents that have any."""
    lines = stored(_lines(docs).select("place", "line_id", _parts().alias("parts")), "lines")
    distinct = stored(lines.groupBy("line_id").agg(F.min("place").alias("first"), F.count("*").alias("n"),
                                                   F.first("parts").alias("parts")), "distinct-lines")
    shared = _with_shared_part(distinct)
    wanted = (distinct.join(shared, distinct["line_id.a"] == shared["a"], "left_semi")
              .groupBy(_doc_key(F.col("first.doc_id"), F.col("first.text_id")).alias("doc_key"))
              .agg(F.collect_set("first.line_no").alias("wanted")))
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), F.trim(line).alias("line")))
    chosen = F.filter(numbered, lambda line: F.array_contains("wanted", line["line_no"]))
    candidates = (docs.select(_doc_key(F.col("doc_id"), _text_id()).alias("doc_key"), "doc_id",
                              _text_id().alias("text_id"), "text")
                  .join(broadcast_if_small(stored(wanted, "wanted-lines")), "doc_key")
                  .select("doc_id", "text_id", F.explode(chosen).alias("l")).select("doc_id", "text_id", "l.*")
                  .select(_line_id().alias("line_id"), _place().alias("first"), F.split("line", " ").alias("words"))
                  .dropDuplicates(["line_id"]))
    candidates = stored(candidates, "near-lines")
    variants = stored(_of_several(_variants(candidates), "rest", "line_id.a"), "line-variants")
    # Stored in steps, so that the shuffled files of one step can go before the next one.
    one_word = stored(_within_one_word(_earlier_partners(variants), candidates.filter(F.size("words") <= LONG_LINE)),
                      "near-but-for-one-word")
    near = stored(one_word.unionByName(_within_more_words(candidates)).distinct(), "near-earlier-lines")
    fate = (distinct.join(near.withColumn("near", F.lit(True)), "line_id", "left")
            .filter("n > 1 OR near").select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")))
    return stored(lines.select("line_id", "place").join(fate, "line_id").filter("near OR place != first")
                  .groupBy(_doc_key(F.col("place.doc_id"), F.col("place.text_id")).alias("doc_key"))
                  .agg(F.collect_set("place.line_no").alias("line_numbers")), "repeated-lines")


def without_repeated_lines(docs: DataFrame, n_lines: str = "n_lines", n_removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated lines taken out of text, and two more columns: lines before, and lines removed.

    A line goes if an earlier one (by doc_id, then by line) has the same words
    or, if both have MIN_WORDS words or more, differs by one word that is added,
    missing or another. From twice WORDS_PER_EDIT words on, one such edit for every
    WORDS_PER_EDIT words of the shorter line is allowed, MOST_EDITS at most. Lines are
    judged on the input. Words lie between single spaces, outer spaces do not
    count, and blank lines always stay. Null texts stay null and have no lines.
    Rows equal in doc_id and text count as one document; those that share only the
    doc_id, or have none, are told apart by their texts, and rows without doc_id
    come last. An empty table gives an empty result.
    """
    key, numbers = fresh_name(docs, "document_key"), fresh_name(docs, "line_numbers")
    found = repeated_lines(docs).withColumnsRenamed({"doc_key": key, "line_numbers": numbers})
    joined = docs.join(found, _doc_key(column(docs, "doc_id"), F.xxhash64(column(docs, "text"))) == found[key], "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(F.col(numbers).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                         F.coalesce(F.size(lines), F.lit(0)).alias(n_lines),
                         F.coalesce(F.size(numbers), F.lit(0)).alias(n_removed))
