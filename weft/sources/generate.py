"""Seeded generators for the social, spatial and retail tables, at any size.

Every column is a pure function of ``(seed, row id, column tag)`` through
``xxhash64``, evaluated by Spark over ``spark.range``, so the same arguments
give the same rows under any number of partitions or executors, and
generating a billion rows is as parallel as the cluster.

Categorical values (nationalities, hobbies, access types, description words)
are drawn from numbered ``Values``: a short list, or all distinct values of an
existing column, however many, joined to the generated rows by number.  Names are
pronounceable letter strings built from the hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators.groups import ordered_blocks
from weft.sources.writers import save

CHUNK = 256  # values that one row of ``Values`` holds

LETTERS_CONSONANT = "bcdfghjklmnprstvwz"
LETTERS_VOWEL = "aeiou"


def _h(seed: int, key: Column, tag: str, *more) -> Column:
    return F.xxhash64(F.lit(int(seed)), key, F.lit(tag), *[F.lit(m) for m in more])


def uniform_int(seed: int, key: Column, tag: str, lo: int, hi: int) -> Column:
    """Integer in ``[lo, hi]`` (inclusive) drawn by hashing."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)).cast("bigint") + F.pmod(_h(seed, key, tag), F.lit(span).cast("bigint")))


def uniform_decimal(seed: int, key: Column, tag: str, lo: float, hi: float,
                    scale: int = 2, precision: int = 12) -> Column:
    """Decimal in ``[lo, hi]`` with ``scale`` digits after the point."""
    unit = 10 ** scale
    cents = uniform_int(seed, key, tag, round(lo * unit), round(hi * unit))
    return (cents.cast(f"decimal({precision},0)") / F.lit(unit)).cast(f"decimal({precision},{scale})")


@dataclass(frozen=True)
class Values:
    """``count`` values to draw from, numbered from 0, in ``chunks`` (``chunk, values``) of ``CHUNK``."""

    chunks: DataFrame
    count: int


def listed_values(spark: SparkSession, values: list, kind: str = "string") -> Values:
    """The values of a short list, of SQL type ``kind``."""
    rows = [(i // CHUNK, values[i:i + CHUNK]) for i in range(0, len(values), CHUNK)]
    return Values(spark.createDataFrame(rows, f"chunk long, values array<{kind}>"), len(values))


def distinct_values(df: DataFrame, column: Column) -> Values:
    """All distinct non-null values of ``column`` in ``df``, in ascending order.

    They are numbered block by block, so no task sees more than a block of them.
    """
    found = ordered_blocks(df.select(column.alias("value")).where("value IS NOT NULL").distinct(),
                           "value", job="values")
    sizes = found.groupBy("block").agg(F.count("*").alias("size"))
    starts = sizes.select("block", (F.sum("size").over(Window.orderBy("block")) - F.col("size")).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("block").orderBy("value")) - 1
    numbered = found.join(starts, "block").withColumn("place", place)
    chunks = numbered.groupBy(F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("found"))
    saved = save(chunks.select("chunk", F.transform("found", lambda v: v["value"]).alias("values")), "values")
    return Values(saved, saved.agg(F.sum(F.size("values"))).first()[0] or 0)


def with_drawn(df: DataFrame, seed: int, key: Column, tag: str, values: Values) -> DataFrame:
    """``df`` with ``tag``, one of ``values`` per row, uniformly, and the chunk it is from in ``tag + "_chunk"``."""
    place = F.pmod(_h(seed, key, tag), F.lit(max(1, values.count)).cast("bigint"))
    chunks = values.chunks.select(F.col("chunk").alias("_chunk"), F.col("values").alias(f"{tag}_chunk"))
    return df.withColumn("_chunk", F.floor(place / CHUNK)).join(chunks, "_chunk", "left").drop("_chunk").withColumn(
        tag, F.get(f"{tag}_chunk", (place % CHUNK).cast("int")))


def pseudo_word(seed: int, key: Column, tag: str, syllables_min: int = 2,
                syllables_max: int = 4) -> Column:
    """A capitalised word of consonant-vowel syllables."""
    cons = F.array(*[F.lit(c) for c in LETTERS_CONSONANT])
    vows = F.array(*[F.lit(v) for v in LETTERS_VOWEL])
    parts = []
    for i in range(syllables_max):
        c = F.element_at(cons, (F.pmod(_h(seed, key, tag, "c", i), F.lit(len(LETTERS_CONSONANT))) + 1)
                         .cast("int"))
        v = F.element_at(vows, (F.pmod(_h(seed, key, tag, "v", i), F.lit(len(LETTERS_VOWEL))) + 1)
                         .cast("int"))
        parts.append(F.concat(c, v))
    n = uniform_int(seed, key, tag + "#n", syllables_min, syllables_max).cast("int")
    word = F.array_join(F.slice(F.array(*parts), 1, n), "")
    return F.initcap(word)


def sentence(seed: int, key: Column, tag: str, words: Column, lo: int = 3, hi: int = 12) -> Column:
    """Between ``lo`` and ``hi`` entries of the array ``words``, first letter capitalised."""
    picked = F.array(*[F.get(words, F.pmod(_h(seed, key, f"{tag}#{i}"), F.size(words)).cast("int"))
                       for i in range(hi)])
    n = uniform_int(seed, key, tag + "#len", lo, hi).cast("int")
    text = F.array_join(F.slice(picked, 1, n), " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20))


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, int(n) + 1, numPartitions=partitions).withColumnRenamed("id", "_k")


def generate_social(spark: SparkSession, n_profiles: int, n_friendships: int, n_accesses: int,
                    seed: int = 1, key_range: int | None = None, max_time: int = 1_000_000,
                    nationalities: Values | None = None, hobbies: Values | None = None,
                    access_types: Values | None = None, words: Values | None = None,
                    copy_rate: float = 0.01,
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``profiles, friendships, access_log``.

    Friend and visit ids are drawn from ``1..key_range`` (default the profile
    count); a larger range leaves dangling references as real logs have.
    ``nationalities`` are structs of a name and a country code.  A description draws its
    words from one chunk of ``words``.  A share ``copy_rate`` of visits is delivered twice, as in
    a log with retries.
    """
    keys = int(key_range or n_profiles)
    nats = nationalities or listed_values(spark, [(f"Nation{i}", i) for i in range(1, 24)],
                                          "struct<nationality:string,country_code:int>")
    hob = hobbies or listed_values(spark, ["reading", "chess", "hiking", "music", "cooking"])
    kinds = access_types or listed_values(spark, ["view", "like", "comment", "share", "follow"])
    vocab = words or listed_values(spark, ["note", "trip", "work", "family", "school", "club", "team", "office"])

    k = F.col("_k")
    people = with_drawn(_ids(spark, n_profiles, partitions), seed, k, "nation", nats)
    profiles = with_drawn(people, seed, k, "hobby", hob).select(
        k.alias("id"),
        F.concat_ws(" ", pseudo_word(seed, k, "first"), pseudo_word(seed, k, "last")).alias("name"),
        F.col("nation")["nationality"].alias("nationality"),
        F.col("nation")["country_code"].cast("int").alias("country_code"), "hobby")

    since = F.format_string("%d/%d/%d", uniform_int(seed, k, "month", 1, 12),
                            uniform_int(seed, k, "day", 1, 28), uniform_int(seed, k, "year", 2000, 2020))
    friendships = with_drawn(_ids(spark, n_friendships, partitions), seed, k, "word", vocab).select(
        k.alias("rel_id"),
        uniform_int(seed, k, "person", 1, keys).alias("person_id"),
        uniform_int(seed, k, "friend", 1, keys).alias("friend_id"),
        since.alias("since"),
        sentence(seed, k, "rel", F.col("word_chunk")).alias("description"))

    copies = F.when(F.pmod(_h(seed, k, "copy"), F.lit(1_000_000)) < F.lit(int(copy_rate * 1_000_000)),
                    F.lit(2)).otherwise(F.lit(1))
    access_log = (with_drawn(_ids(spark, n_accesses, partitions), seed, k, "kind", kinds)
                  .withColumn("_c", F.explode(F.sequence(F.lit(1), copies)))
                  .select(k.alias("access_id"),
                          uniform_int(seed, k, "who", 1, keys).alias("by_who"),
                          uniform_int(seed, k, "page", 1, keys).alias("what_page"),
                          F.col("kind").alias("access_type"),
                          uniform_int(seed, k, "time", 1, max_time).alias("access_time")))
    return profiles, friendships, access_log


def generate_spatial(spark: SparkSession, n_points: int, n_rects: int, seed: int = 1,
                     extent: int = 10000, max_side: int | None = None,
                     partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Uniform integer ``points(x, y)`` in ``[0, extent]²`` and valid rectangles.

    A rectangle has a corner drawn uniformly and sides in ``[1, max_side]``
    (default a twentieth of the extent), clipped to the extent, so
    ``1 <= x1 < x2 <= extent`` always holds, and the same for y.
    """
    side = int(max_side or max(1, extent // 20))
    k = F.col("_k")
    points = _ids(spark, n_points, partitions).select(
        uniform_int(seed, k, "x", 0, extent).alias("x"),
        uniform_int(seed, k, "y", 0, extent).alias("y"))
    x1 = uniform_int(seed, k, "x1", 1, extent - 1)
    y1 = uniform_int(seed, k, "y1", 1, extent - 1)
    rects = _ids(spark, n_rects, partitions).select(
        F.concat(F.lit("r"), k.cast("string")).alias("rect_id"),
        x1.alias("x1"), y1.alias("y1"),
        F.least(x1 + uniform_int(seed, k, "w", 1, side), F.lit(extent).cast("bigint")).alias("x2"),
        F.least(y1 + uniform_int(seed, k, "h", 1, side), F.lit(extent).cast("bigint")).alias("y2"))
    return points, rects


def generate_retail(spark: SparkSession, n_customers: int, n_transactions: int, seed: int = 1,
                    ages: tuple = (10, 70), countries: tuple = (1, 10),
                    salary: tuple = (100.0, 10000.0), total: tuple = (10.0, 1000.0),
                    items: tuple = (1, 10), words: Values | None = None,
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``customers`` and ``transactions`` whose customer ids all exist."""
    vocab = words or listed_values(spark, ["store", "order", "gift", "weekend", "express", "refund", "voucher"])
    k = F.col("_k")
    customers = _ids(spark, n_customers, partitions).select(
        k.alias("id"),
        F.concat_ws(" ", pseudo_word(seed, k, "first"), pseudo_word(seed, k, "last")).alias("name"),
        uniform_int(seed, k, "age", *ages).cast("int").alias("age"),
        uniform_int(seed, k, "country", *countries).cast("int").alias("country_code"),
        uniform_decimal(seed, k, "salary", *salary).alias("salary"))
    transactions = with_drawn(_ids(spark, n_transactions, partitions), seed, k, "word", vocab).select(
        k.alias("trans_id"),
        uniform_int(seed, k, "cust", 1, n_customers).alias("cust_id"),
        uniform_decimal(seed, k, "total", *total).alias("total"),
        uniform_int(seed, k, "items", *items).cast("int").alias("num_items"),
        sentence(seed, k, "desc", F.col("word_chunk"), 2, 8).alias("description"))
    return customers, transactions
