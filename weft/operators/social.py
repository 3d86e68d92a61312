"""Social-network queries over profiles, friendships and the access log.

Every operator aggregates the large fact table (friendships or access_log)
*before* joining it to profiles, so the join sees at most one row per key on
each side and hot keys (a page everybody visits, a person everybody lists)
are folded by map-side partial aggregation instead of landing in one task.
Joins to profiles carry no broadcast hint: adaptive execution broadcasts
profiles only when its measured size is under the threshold and otherwise
keeps a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import normalise_access_type
from weft.operators.groups import join_groups
from weft.sources.writers import save


def unique_visits(log: DataFrame) -> DataFrame:
    """One row per ``access_id``: re-delivered copies of a visit count once.

    Copies are whole-row equal, so keeping any one of them is exact.  The
    shuffle is keyed on ``access_id``, which is uniformly spread.
    """
    return log.dropDuplicates(["access_id"])


def _with_zero_counts(profiles: DataFrame, counts: DataFrame, count_cols: list[str],
                      keep_zero: bool) -> DataFrame:
    """Attach per-id counts to ``profiles(id, name)``; absent ids get 0 or are dropped."""
    people = profiles.select("id", "name")
    if keep_zero:
        joined = people.join(counts, "id", "left")
        return joined.select("id", "name",
                             *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                               for c in count_cols])
    return people.join(counts, "id", "inner").select("id", "name", *count_cols)


def _folded(text: Column) -> Column:
    """Lower case, with the letters that differ from their simple case folding mapped to it."""
    return F.translate(F.lower(text), "ſµς", "sμσ")


def profiles_by_nationality(profiles: DataFrame, value: str = "Belvan",
                            case_sensitive: bool = False) -> DataFrame:
    """``name, hobby`` of every profile whose nationality equals ``value``.

    Without ``case_sensitive`` both sides are case-folded; blanks stay
    significant and NULL never matches.  Filter then project, one pass.
    """
    nat = F.col("nationality")
    if case_sensitive:
        cond = nat == F.lit(value)
    else:
        cond = _folded(nat) == _folded(F.lit(value))
    return profiles.where(cond).select("name", "hobby")


def nationality_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per exact nationality value (NULL is one group)."""
    return profiles.groupBy("nationality").agg(F.count(F.lit(1)).alias("n"))


def page_visit_counts(log: DataFrame) -> DataFrame:
    """``(id, n_accesses)``: visits per page, copies counted once."""
    return (unique_visits(log).groupBy(F.col("what_page").alias("id"))
            .agg(F.count(F.lit(1)).alias("n_accesses")))


def top_pages(profiles: DataFrame, log: DataFrame, k: int = 10,
              keep_zero: bool = True) -> DataFrame:
    """The ``k`` most visited pages that belong to a profile.

    Visits are counted per page first (partial aggregation absorbs the hot
    page), pages without a profile fall away in the join, and the ranking is
    a ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only
    ``k`` rows per task reach the final merge.  Ties go to the smaller id.
    """
    ranked = _with_zero_counts(profiles, page_visit_counts(log), ["n_accesses"], keep_zero)
    return ranked.orderBy(F.desc("n_accesses"), F.asc("id")).limit(k)


def friend_counts(profiles: DataFrame, friendships: DataFrame,
                  keep_zero: bool = True) -> DataFrame:
    """How many friendship rows list each profile as friend (repeats count)."""
    counts = (friendships.groupBy(F.col("friend_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("n_listed")))
    return _with_zero_counts(profiles, counts, ["n_listed"], keep_zero)


def access_stats(profiles: DataFrame, log: DataFrame, keep_zero: bool = True) -> DataFrame:
    """Visits made and distinct pages visited, per profile.

    Exact distinct count in two aggregation levels: first per
    ``(visitor, page)``, then per visitor, so a heavy visitor is split across
    tasks by page before its rows are summed.
    """
    per_page = (unique_visits(log).groupBy("by_who", "what_page")
                .agg(F.count(F.lit(1)).alias("c")))
    per_user = (per_page.groupBy(F.col("by_who").alias("id"))
                .agg(F.sum("c").alias("n_accesses"), F.count(F.lit(1)).alias("n_pages")))
    return _with_zero_counts(profiles, per_user, ["n_accesses", "n_pages"], keep_zero)


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """Distinct ``(person_id, friend_id)`` pairs."""
    return friendships.select("person_id", "friend_id").distinct()


def visit_pairs(log: DataFrame) -> DataFrame:
    """Distinct ``(by_who, what_page)`` pairs (copies need no separate dedup)."""
    return log.select("by_who", "what_page").distinct()


def visited_friends(friendships: DataFrame, log: DataFrame) -> DataFrame:
    """Friend pairs whose page the person also visited: a set intersection."""
    visits = visit_pairs(log).select(F.col("by_who").alias("person_id"),
                                     F.col("what_page").alias("friend_id"))
    return friend_pairs(friendships).join(visits, ["person_id", "friend_id"], "left_semi")


def unvisited_friends(profiles: DataFrame, friendships: DataFrame, log: DataFrame,
                      keep_zero: bool = True) -> DataFrame:
    """Distinct listed friends whose page the person never opened, per profile.

    A set difference on distinct pairs (anti-join keyed on both columns, so
    a hot person or page is spread by the other column), counted per person.
    """
    visits = visit_pairs(log).select(F.col("by_who").alias("person_id"),
                                     F.col("what_page").alias("friend_id"))
    missing = friend_pairs(friendships).join(visits, ["person_id", "friend_id"], "left_anti")
    counts = (missing.groupBy(F.col("person_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("n_unvisited")))
    return _with_zero_counts(profiles, counts, ["n_unvisited"], keep_zero)


def short_lived_users(profiles: DataFrame, log: DataFrame, threshold: int = 20000) -> DataFrame:
    """Profiles whose last visit came less than ``threshold`` after the first.

    People who never visited have span 0 and qualify for a positive
    threshold.  Min and max ignore copies, so no dedup is needed.
    """
    spans = (log.groupBy(F.col("by_who").alias("id"))
             .agg((F.max("access_time") - F.min("access_time")).alias("span")))
    joined = _with_zero_counts(profiles, spans, ["span"], keep_zero=True)
    return joined.where(F.col("span") < F.lit(threshold))


def _above_average_degree(friendships: DataFrame, key: str) -> DataFrame:
    degrees = (friendships.groupBy(F.col(key).alias("id"))
               .agg(F.count(F.lit(1)).alias("degree")))
    # The mean over distinct ids is a one-row aggregate, evaluated once as a
    # scalar subquery: no cross join, no driver round trip.
    mean = degrees.agg((F.sum("degree").cast("double") / F.count(F.lit(1))).alias("m"))
    avg_col = mean.scalar()
    return (degrees.where(F.col("degree").cast("double") > avg_col)
            .select("id", "degree", avg_col.alias("avg_degree")))


def popular_users(friendships: DataFrame) -> DataFrame:
    """Ids listed as friend more often than the mean over ids listed at all."""
    return _above_average_degree(friendships, "friend_id")


def sociable_users(friendships: DataFrame) -> DataFrame:
    """Ids that list more friends than the mean over ids that list any."""
    return _above_average_degree(friendships, "person_id")


def distinct_visits(profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct ``(visitor, page)`` pairs of visitors with a profile, with the name."""
    pairs = visit_pairs(log).select(F.col("by_who").alias("id"), "what_page")
    return pairs.join(profiles.select("id", "name"), "id", "inner").select("id", "name", "what_page")


def mutual_friendships(friendships: DataFrame) -> DataFrame:
    """Unordered pairs of distinct ids that list each other.

    Each edge is keyed by its unordered pair and tagged with its direction;
    a pair is mutual when both directions occur.  One shuffle on the pair key
    with partial aggregation, and no self-join of the edge table.
    """
    edges = friendships.where(F.col("person_id") != F.col("friend_id"))
    low = F.least("person_id", "friend_id")
    high = F.greatest("person_id", "friend_id")
    forward = F.col("person_id") < F.col("friend_id")
    return (edges.groupBy(low.alias("id_low"), high.alias("id_high"))
            .agg(F.max(forward).alias("f"), F.min(forward).alias("b"))
            .where(F.col("f") & ~F.col("b"))
            .select("id_low", "id_high"))


def friend_reciprocity(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """``id, name, n_friends, n_mutual, reciprocity`` for every profile.

    ``n_friends`` counts the distinct other ids a profile lists, ``n_mutual``
    those that list it back, and ``reciprocity`` is their ratio (NULL when it
    lists nobody).  Mutual pairs come from ``mutual_friendships`` (one shuffle
    on the unordered pair); each pair credits both ends, so no join fans out
    around a person with many friends.
    """
    listed = (friendships.where(F.col("person_id") != F.col("friend_id"))
              .select("person_id", "friend_id").distinct()
              .groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("n_friends")))
    pairs = mutual_friendships(friendships)
    ends = (pairs.select(F.col("id_low").alias("id"))
            .unionByName(pairs.select(F.col("id_high").alias("id"))))
    mutual = ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_mutual"))
    out = profiles.select("id", "name").join(listed, "id", "left").join(mutual, "id", "left")
    n_friends = F.coalesce(F.col("n_friends"), F.lit(0).cast("bigint"))
    n_mutual = F.coalesce(F.col("n_mutual"), F.lit(0).cast("bigint"))
    return out.select("id", "name", n_friends.alias("n_friends"), n_mutual.alias("n_mutual"),
                      F.when(n_friends > 0, n_mutual.cast("double") / n_friends.cast("double"))
                      .alias("reciprocity"))


def in_degree_distribution(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """How many profiles are listed as friend exactly ``d`` times, per ``d``."""
    degrees = friend_counts(profiles, friendships, keep_zero=True)
    return (degrees.groupBy(F.col("n_listed").alias("degree"))
            .agg(F.count(F.lit(1)).alias("n_profiles")))


def user_engagement_summary(profiles: DataFrame, friendships: DataFrame,
                            log: DataFrame) -> DataFrame:
    """One row per profile with lists, times listed, visits, distinct pages and span."""
    lists = (friendships.groupBy(F.col("person_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("n_lists")))
    listed = (friendships.groupBy(F.col("friend_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("n_listed")))
    per_page = (unique_visits(log).groupBy("by_who", "what_page")
                .agg(F.count(F.lit(1)).alias("c"), F.min("access_time").alias("t0"),
                     F.max("access_time").alias("t1")))
    visits = (per_page.groupBy(F.col("by_who").alias("id"))
              .agg(F.sum("c").alias("n_accesses"), F.count(F.lit(1)).alias("n_pages"),
                   (F.max("t1") - F.min("t0")).alias("span")))
    out = profiles.select("id", "name")
    for part in (lists, listed, visits):
        out = out.join(part, "id", "left")
    cols = ["n_lists", "n_listed", "n_accesses", "n_pages", "span"]
    return out.select("id", "name", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                                      for c in cols])


def access_type_counts(log: DataFrame) -> DataFrame:
    """Visits per trimmed, lower-cased access type (NULL is one group)."""
    return (unique_visits(log).groupBy(normalise_access_type(F.col("access_type")).alias("access_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def _approx_distinct(log: DataFrame, key: str, column: str, name: str, rsd: float) -> DataFrame:
    """HyperLogLog estimate of distinct values of ``column`` per ``key``, with a relative error of ``rsd``.

    A sketch starts as a short list and grows with what it has seen, so millions of small
    groups need little memory.  Sketches merge: a large group is partially aggregated on every task.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))
    return log.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).cast("double").alias(name))


def approx_distinct_pages_per_user(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimate of distinct pages per visitor; small counts are exact."""
    return _approx_distinct(log, "by_who", "what_page", "n_pages_est", rsd)


def approx_distinct_visitors_per_page(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimate of distinct visitors per page."""
    return _approx_distinct(log, "what_page", "by_who", "n_visitors_est", rsd)


def approx_visit_count_quantiles(log: DataFrame, quantiles: tuple = (0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of visits per visitor (rank error about 1/accuracy)."""
    per_user = unique_visits(log).groupBy("by_who").agg(F.count(F.lit(1)).alias("c"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = per_user.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    return (values.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint")))


def flag_known(log: DataFrame, profiles: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``log[column]`` is a profile id."""
    known = profiles.select(F.col("id").alias(column), F.lit(True).alias(flag))
    return (log.join(known, column, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_visits(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per ``access_id`` with the access type normalised and boolean
    ``_kv`` / ``_kp``: whether visitor and page are known profiles."""
    visits = unique_visits(log).withColumn("access_type",
                                           normalise_access_type(F.col("access_type")))
    return flag_known(flag_known(visits, profiles, "by_who", "_kv"), profiles, "what_page", "_kp")


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean visits and quarantined ones (with ``reason``) from ``flag_visits``."""
    cols = ["access_id", "by_who", "what_page", "access_type", "access_time"]
    clean = flagged.where(F.col("_kv") & F.col("_kp")).select(*cols)
    reason = F.when(~F.col("_kv"), F.lit("unknown visitor")).otherwise(F.lit("unknown page"))
    quarantine = (flagged.where(~(F.col("_kv") & F.col("_kp")))
                  .select(*cols, reason.alias("reason")))
    return clean, quarantine


def clean_access_log(log: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into clean visits and quarantined ones.

    Clean visits: one row per ``access_id``, access type trimmed and
    lower-cased, both visitor and page known profiles.  Quarantined visits
    carry ``reason`` 'unknown visitor' (checked first) or 'unknown page'.
    """
    return split_flagged(flag_visits(log, profiles))


def merge_new_visits(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``access_id`` is not in ``existing`` (one per id).

    Appending these to the table is an insert-only merge: present visits stay
    unchanged and merging the same batch again adds nothing.
    """
    return unique_visits(batch).join(existing.select("access_id"), "access_id", "left_anti")


def is_true(cond: Column) -> Column:
    """NULL-safe predicate: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def repair_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with one spelling and one country code per nationality, and whether they changed.

    Nationalities are the same if they differ only in case and in blanks around them.  Each takes
    its most frequent spelling and code, ties to the smallest.  A profile without a nationality gets
    the one with its country code; of several, the one with most profiles, then the smallest spelling.
    Repairing the result again changes nothing.
    """
    text = F.nullif(F.trim("nationality"), F.lit(""))
    rows = profiles.select("id", "name", "nationality", "country_code", "hobby", F.coalesce(
        F.concat(F.lit("name "), F.lower(text)), F.concat(F.lit("code "), F.col("country_code"))).alias("_match"))
    known = save(rows.where(text.isNotNull()).groupBy("_match", text.alias("text"), "country_code").agg(
        F.count(F.lit(1)).alias("n")), "nationality-spellings")

    def usual(column: str) -> DataFrame:
        counts = known.where(F.col(column).isNotNull()).groupBy("_match", column).agg(F.sum("n").alias("n"))
        return counts.groupBy("_match").agg(F.min(F.struct(-F.col("n"), column))[column].alias(f"usual_{column}"),
                                            F.sum("n").alias(f"n_{column}"))

    named = save(usual("text").join(usual("country_code"), "_match", "left").select(
        "_match", "usual_text", "usual_country_code", F.col("n_text").alias("n")), "nationalities")
    blank = rows.where(text.isNull()).groupBy("_match").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), "usual_text"))["usual_text"]
    coded = named.where("usual_country_code IS NOT NULL").groupBy("usual_country_code").agg(
        first.alias("usual_text")).withColumn("_match", F.concat(F.lit("code "), F.col("usual_country_code")))
    lookup = named.union(coded.join(blank, "_match").select(named.columns))
    found = join_groups(rows, lookup, "_match", "n", rows.count())
    code = F.when(text.isNull(), F.col("country_code")).otherwise(F.col("usual_country_code"))
    same = F.col("usual_text").eqNullSafe(F.col("nationality")) & code.eqNullSafe(F.col("country_code"))
    return found.select("id", "name", F.col("usual_text").alias("nationality"), code.alias("country_code"), "hobby",
                        (~same).alias("changed"))
