"""Removing lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines of n words within one word edit (a word replaced, added or left out) share the first or
the second half of the shorter one.  So each line is cut into two segments of words, which are
indexed by the line's length; a line also asks for the segments of lines one word shorter.  Few lines
find a partner this way.  These are compared by what is left without each of their words: lines that
are equal then are near copies of each other, and all but the earliest go.  No pairs are formed, so
thousands of lines from one template cost no more than as many other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.shared import bloom_blocks, maybe_listed
from weft.operators.groups import join_groups
from weft.sources.writers import save

LINE = ["id", "check"]  # two hashes that stand for a line's text
PLACE = ["doc", "version", "place"]
REPLACED, SHORTER, WHOLE = range(3)


def segment_keys(line: Column, near_words: int) -> list[Column]:
    """Hashes of the line's two segments, and of those it asks for in lines one word shorter.

    Null where a line would have fewer than ``near_words`` words.
    """
    words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    keys = []
    for size in (words, words - 1):
        half = F.floor(size / 2).cast("int")
        for i, count in enumerate((half, half - size.cast("int"))):
            part = F.call_function("substring_index", line, F.lit(" "), count)
            keys.append(F.when(size >= near_words, F.xxhash64(size, F.lit(i), part)))
    return keys


def _without_one_word(lines: DataFrame) -> DataFrame:
    """``key, kind, id, check, first``: hashes of each line without each of its words.

    Lines that differ in a word share a key of kind ``REPLACED``.  A line of kind ``WHOLE`` shares its
    key with the lines, of kind ``SHORTER``, that are it and one word more.  ``lines`` tells by
    ``before`` and ``after`` which half of a line can hold the word in question.
    """
    own = [*LINE, "first"]
    parts = lines.select(*own, "before", "after", F.split("line", " ").alias("parts"))
    words = parts.select(*own, "before", "after", F.size("parts").alias("words"),
                         F.posexplode("parts").alias("at", "word")).withColumns(
        {"here": F.xxhash64("at", "word"), "moved": F.xxhash64(F.col("at") - 1, "word")}).drop("word")
    line = Window.partitionBy(*LINE).orderBy("at")
    upto, whole = (line.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    sums = words.withColumns({
        "all": F.bit_xor("here").over(whole), "moved_all": F.bit_xor("moved").over(whole),
        "here_upto": F.bit_xor("here").over(upto), "moved_upto": F.bit_xor("moved").over(upto)})
    others = F.col("all").bitwiseXOR(F.col("here"))
    shorter = F.col("here_upto").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("moved_all")).bitwiseXOR(F.col("moved_upto"))
    middle = F.floor((F.col("words") - 1) / 2)
    asked = (F.col("after") & (F.col("at") >= middle)) | (F.col("before") & (F.col("at") <= middle))

    def key(kind: int, when: Column, *parts: str | Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), F.xxhash64(*parts).alias("key")))

    keys = F.array(key(REPLACED, asked, "words", "at", others), key(SHORTER, asked, F.col("words") - 1, shorter),
                   key(WHOLE, F.col("at") == 0, "words", "all"))
    return sums.select(*own, F.explode(keys).alias("found")).where("found IS NOT NULL").select(*own, "found.*")


def near_lines(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, check`` of the lines within one word edit of an earlier one.

    ``distinct`` has ``id, check, first`` (place of the first copy) and ``keys``; ``docs`` has
    ``doc, version, lines``.
    """
    keyed = distinct.select(*LINE, "first", F.posexplode("keys").alias("segment", "key")).where("key IS NOT NULL")
    shared = save(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                           F.count("*").alias("rows")).where("low <> high").select("key", "rows"),
                  "shared-segments")
    total, count = (shared.agg(F.sum("rows"), F.count("*")).first()[i] or 0 for i in (0, 1))
    asked = maybe_listed(keyed, ["key"], bloom_blocks(shared, ["key"], count), count)
    second = F.col("segment") % 2 == 1  # equal in the second half, so the word is in the first
    found = save(join_groups(asked, shared, "key", "rows", total).where("rows IS NOT NULL").select(*LINE, "first.*", "segment").groupBy(
        *LINE, *PLACE).agg(F.max(second).alias("before"), F.max(~second).alias("after")), "lines-to-compare")

    count = found.count()
    texts = docs.select("doc", "version", F.posexplode("lines").alias("place", "line"))
    texts = maybe_listed(texts, PLACE, bloom_blocks(found, PLACE, count), count).alias("t")
    same = F.col("t.doc").eqNullSafe(F.col("f.doc"))
    for column in PLACE[1:]:
        same &= F.col(f"t.{column}") == F.col(f"f.{column}")
    compared = texts.join(found.alias("f"), same).select(
        *LINE, F.struct(*[F.col(f"f.{c}") for c in PLACE]).alias("first"), "before", "after", "line").dropDuplicates(LINE)

    rows = save(_without_one_word(compared), "lines-without-a-word")
    whole = F.col("kind") == WHOLE
    groups = save(rows.groupBy("key").agg(
        F.min(F.when(whole, F.col("first"))).alias("whole_first"), F.min(F.when(~whole, F.col("first"))).alias("other_first"),
        F.count("*").alias("rows")).where("rows > 1"), "near-line-groups")
    earlier = F.when(F.col("kind") == SHORTER, F.col("whole_first")).otherwise(F.col("other_first"))
    count = groups.count()
    rows = maybe_listed(rows, ["key"], bloom_blocks(groups, ["key"], count), count)
    return join_groups(rows, groups, "key", "rows", groups.agg(F.sum("rows")).first()[0] or 0).where(
        earlier < F.col("first")).select(LINE).distinct()


def dedup_lines(docs: DataFrame, near_words: int = 8, min_chars: int = 20, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    Lines are ordered by document id, then place.  A line of at least ``min_chars``
    characters goes if an earlier line is equal.  It also goes if a line first seen earlier is equal
    but for one word replaced, added or left out, and both have at least ``near_words`` words; in
    shorter lines, one word can make all the difference.  Lines below ``min_chars`` stay, even
    exact repeats: blank lines, closing brackets, list marks and one-word answers recur in texts that
    need each of them.  Words are what single blanks part.

    Columns and rows are those of ``docs``.  A text that loses all its lines becomes empty; null and
    empty texts stay as they are.  Rows without an id come first; rows equal in id and text count
    as one document.
    """
    id_, text = F.col(id_col), F.col(text_col)
    texts = docs.select(id_.alias("doc"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))
    line = F.col("line")
    names = [f"key{i}" for i in range(4)]
    lines = save(texts.select("doc", "version", F.posexplode("lines").alias("place", "line")).where(
        F.char_length(line) >= min_chars).select(
        *PLACE, F.xxhash64(line).alias("id"), F.xxhash64(F.lit(1), line).alias("check"),
        *[key.alias(name) for name, key in zip(names, segment_keys(line, near_words))]), "lines")
    distinct = save(lines.groupBy(*LINE).agg(
        F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"),
        *[F.max(name).alias(name) for name in names]).select(
        *LINE, "first", "copies", F.array(*names).alias("keys")), "distinct-lines")

    near = near_lines(distinct, texts).withColumn("near", F.lit(True))
    repeated = save(distinct.select(*LINE, "first", "copies").join(near, LINE, "left").where(
        "copies > 1 OR near").withColumn("line", F.concat_ws(" ", *LINE)), "repeated-lines")
    total, count = (repeated.agg(F.sum("copies"), F.count("*")).first()[i] or 0 for i in (0, 1))
    places = maybe_listed(lines.select(*PLACE, *LINE), LINE, bloom_blocks(repeated, LINE, count), count).select(
        *PLACE, F.concat_ws(" ", *LINE).alias("line"))
    gone = join_groups(places, repeated.drop(*LINE), "line", "copies", total).where(
        F.col("near") | (F.col("first") != F.struct(*PLACE)))
    gone = gone.groupBy("doc", "version").agg(F.array_sort(F.collect_set("place")).alias("gone"))

    others = [F.col(c) for c in docs.columns if c != text_col]
    parts = docs.select(F.struct(*others).alias("row") if others else F.lit(None).alias("row"),
                        id_.alias("own"), F.xxhash64(text).alias("own_version"),
                        F.split(text, "\n").alias("lines"))
    joined = parts.join(gone, F.col("own").eqNullSafe(F.col("doc"))
                        & (F.col("own_version") == F.col("version")), "left")
    # What stays are the stretches between the places that go.
    stays = F.transform(
        F.concat("gone", F.array(F.size("lines"))),
        lambda place, i: F.slice("lines", F.when(i == 0, 1).otherwise(F.get("gone", i - 1) + 2),
                                 place - F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1)))
    cleaned = F.when(F.col("gone").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.flatten(stays), "\n"))
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col("row")[c].alias(c)
                           for c in docs.columns])
