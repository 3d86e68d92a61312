"""Nested person documents: loading, queries, aggregations and updates.

Documents are rows with struct and array columns.  Queries are filters with
higher-order functions (``exists``, ``filter``, ``transform``) evaluated per
row; updates return a new snapshot DataFrame that touches every matching row
in one pass.  Collection-wide values a query needs (the first document in id
order, the seed of a search) are one-row aggregates used as scalar
subqueries, so nothing is pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.documents import id_order_key, is_bad_year, is_true, typed_awards, utc_year
from weft.functions.order import with_position
from weft.functions.text import words


class DuplicateIdError(ValueError):
    """Raised when an operation would leave two documents with the same id."""


def load_people(raw: DataFrame) -> DataFrame:
    """Typed documents: every field copied, award years converted to integers."""
    return raw.select("id", "name", "title", "birth", "death", "contribs",
                      typed_awards(F.col("awards")).alias("awards"))


def bad_award_years(raw: DataFrame) -> DataFrame:
    """``id, year``: stored award years that are not numbers (NULL years excluded)."""
    elems = raw.select("id", F.explode("awards").alias("a"))
    return (elems.where(is_bad_year(F.col("a.year")))
            .select("id", F.col("a.year").alias("year")))


def duplicate_ids(docs: DataFrame) -> DataFrame:
    """Ids that occur more than once, with their count."""
    return (docs.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def assert_unique_ids(docs: DataFrame) -> None:
    """Fail when an id occurs twice (one aggregation, at most one row fetched)."""
    dup = duplicate_ids(docs).limit(1).collect()
    if dup:
        raise DuplicateIdError(f"id {dup[0]['id']!r} occurs {dup[0]['n']} times")


def first_by_id(docs: DataFrame, cond: Column | None = None) -> DataFrame:
    """One-row DataFrame: the first document (in id order) meeting ``cond``."""
    kept = docs if cond is None else docs.where(is_true(cond))
    return kept.agg(F.min_by(F.struct(*[F.col(c) for c in docs.columns]),
                             id_order_key(F.col("id"))).alias("d")).select("d.*")


def find_equal(docs: DataFrame, first: str | None = None, last: str | None = None,
               aka: str | None = None, use_first_document: bool = False) -> DataFrame:
    """Documents whose whole name equals ``(first, aka, last)``, NULL matching NULL.

    With ``use_first_document`` the first and last name come from the first
    document in id order that has a name (a scalar subquery).
    """
    if use_first_document:
        seed = first_by_id(docs.select("id", "name"), F.col("name").isNotNull())
        first_col = seed.select("name.first").scalar()
        last_col = seed.select("name.last").scalar()
    else:
        first_col, last_col = F.lit(first), F.lit(last)
    name = F.col("name")
    cond = (name.isNotNull() & name["first"].eqNullSafe(first_col)
            & name["last"].eqNullSafe(last_col) & name["aka"].eqNullSafe(F.lit(aka)))
    return docs.where(cond)


def _field_type(docs: DataFrame, path: str):
    return docs.select(F.col(path).alias("v")).schema["v"].dataType


def find_path_equal(docs: DataFrame, path: str, value, first: bool = False) -> DataFrame:
    """Documents whose dotted ``path`` equals ``value``.

    A ``dict`` value matches a whole embedded document: every field of the
    struct at ``path`` must equal the dict's entry, and a field the dict does
    not name must be NULL (missing); a dict naming a field the struct lacks
    matches nothing.  Other values compare directly.  NULL never matches.
    With ``first`` only the first match in id order is returned.
    """
    col = F.col(path)
    if isinstance(value, dict):
        kind = _field_type(docs, path)
        names = [f.name for f in kind.fields] if isinstance(kind, T.StructType) else []
        if set(value) - set(names) or not names:
            cond = F.lit(False)
        else:
            cond = col.isNotNull()
            for name in names:
                cond = cond & col[name].eqNullSafe(F.lit(value.get(name)))
    else:
        cond = col == F.lit(value)
    if first:
        return first_by_id(docs, cond)
    return docs.where(is_true(cond))


def find_in(docs: DataFrame, column: str, values) -> DataFrame:
    """Documents whose ``column`` is one of ``values`` (NULL never matches).

    ``values`` is a list, or a one-column DataFrame of any size, matched with
    a left-semi join so no value list passes through the driver.
    """
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[0]).alias("_v")).where(F.col("_v").isNotNull())
        return docs.join(wanted, F.col(column) == F.col("_v"), "left_semi")
    return docs.where(F.col(column).isin(list(values)))


def find_element_match(docs: DataFrame, array: str, predicate) -> DataFrame:
    """Documents with one element of ``array`` meeting ``predicate(element)``."""
    return docs.where(is_true(F.exists(array, predicate)))


def find_award_after(docs: DataFrame, award: str = "Gold Medal of Computing",
                     after: int = 1960) -> DataFrame:
    """Documents holding one award element with this name and a later year."""
    return find_element_match(docs, "awards",
                              lambda a: (a["award"] == F.lit(award)) & (a["year"] > F.lit(after)))


def find_array_longer(docs: DataFrame, array: str = "contribs", n: int = 2) -> DataFrame:
    """Documents whose array has more than ``n`` elements (NULL never matches)."""
    return docs.where(F.array_size(array) > n)


def find_array_contains(docs: DataFrame, array: str, value) -> DataFrame:
    """Documents whose array holds an element equal to ``value``."""
    return docs.where(is_true(F.array_contains(array, F.lit(value))))


def find_regex_sorted(docs: DataFrame, pattern: str = "Jo*", path: str = "name.first",
                      order_by: str = "name.last") -> DataFrame:
    """Documents whose ``path`` matches ``pattern`` anywhere, numbered by
    ``order_by`` (NULLs first) and then id order, as ``pos`` from 1."""
    matched = docs.where(is_true(F.col(path).rlike(pattern)))
    order = [F.col(order_by).asc_nulls_first(), id_order_key(F.col("id")).asc()]
    return with_position(matched, order, "pos")


def search_text(docs: DataFrame, query: str, mode: str = "terms", array: str = "awards",
                field: str = "award") -> DataFrame:
    """Word search over one text field of an array of documents.

    Texts and the query are lower-cased and cut into words at non-letter,
    non-digit characters.  ``terms``: any query word is a word of some
    element.  ``phrases``: the query words occur consecutively in one element.
    No stemming.
    """
    q = words(F.lit(query))
    if mode == "terms":
        pred = lambda a: F.arrays_overlap(words(a[field]), q)
    elif mode == "phrases":
        phrase = F.concat(F.lit(" "), F.array_join(q, " "), F.lit(" "))
        pred = lambda a: (F.size(q) > 0) & F.concat(
            F.lit(" "), F.array_join(words(a[field]), " "), F.lit(" ")).contains(phrase)
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    return docs.where(is_true(F.exists(array, pred)))


def shared_elements(docs: DataFrame, seed_id: str | None = None,
                    array: str = "contribs") -> DataFrame:
    """``contrib, id``: for each distinct element of the seed's array, every
    document whose array holds it (the seed included, once per document).

    The seed defaults to the first document in id order with a non-empty
    array.  The seed's elements are one document's list, so that side of the
    semi-join is small by construction and is broadcast.
    """
    if seed_id is None:
        seed = first_by_id(docs.select("id", array), F.array_size(array) > 0).select("id")
        seed_col = seed.scalar()
    else:
        seed_col = F.lit(seed_id)
    elems = docs.select("id", F.explode(F.array_distinct(array)).alias("contrib"))
    seed_elems = elems.where(F.col("id") == seed_col).select("contrib").distinct()
    return elems.join(F.broadcast(seed_elems), "contrib", "left_semi").select("contrib", "id")


def unwind_collect(docs: DataFrame, array: str = "awards", key: str = "award",
                   value: str = "year") -> DataFrame:
    """``key, values``: every element's value per key, sorted, NULLs first, repeats kept.

    A missing or empty array adds nothing.  Equal ``(key, value)`` pairs are
    counted first (map-side partial aggregation), so a key shared by a large
    part of the collection gathers only its distinct values with their
    counts, and the repeats are laid out again by ``array_repeat``.
    ``unwind_rows`` gives the same pairs without gathering.
    """
    counted = (unwind_rows(docs, array, key, value).groupBy(key, value)
               .agg(F.count(F.lit(1)).cast("int").alias("_n")))
    gathered = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_v"))
    values = F.flatten(F.transform("_v", lambda s: F.array_repeat(s[value], s["_n"])))
    return gathered.select(key, values.alias(value + "s"))


def unwind_rows(docs: DataFrame, array: str = "awards", key: str = "award",
                value: str = "year") -> DataFrame:
    """``key, value``: one row per array element."""
    return docs.select(F.explode(array).alias("_e")).select(
        F.col("_e")[key].alias(key), F.col("_e")[value].alias(value))


def count_by_year(docs: DataFrame, path: str = "birth") -> DataFrame:
    """Documents per calendar year of ``path`` in UTC; NULL is one group."""
    return (docs.groupBy(utc_year(F.col(path)).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def count_documents(docs: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row ``n``: documents for which the predicate is true."""
    kept = docs if predicate is None else docs.where(is_true(predicate))
    return kept.agg(F.count(F.lit(1)).alias("n"))


def extreme_documents(docs: DataFrame) -> DataFrame:
    """``which, id``: the first ('min') and last ('max') document in id order."""
    key = id_order_key(F.col("id"))
    ends = docs.agg(F.min_by("id", key).alias("lo"), F.max_by("id", key).alias("hi"))
    return ends.select(F.inline(F.array(
        F.struct(F.lit("min").alias("which"), F.col("lo").alias("id")),
        F.struct(F.lit("max").alias("which"), F.col("hi").alias("id")))))


def insert_documents(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Append ``new`` (missing fields NULL); fails if an id would repeat.

    The check runs before anything is returned, so a failed insert changes
    nothing.
    """
    clash = new.select("id").join(docs.select("id"), "id", "left_semi").limit(1).collect()
    if clash:
        raise DuplicateIdError(f"id {clash[0]['id']!r} already exists")
    assert_unique_ids(new.select("id"))
    return docs.unionByName(new, allowMissingColumns=True)


def only_first(docs: DataFrame, predicate: Column) -> Column:
    """``predicate`` narrowed to the first matching document in id order.

    The first id is a one-row aggregate used as a scalar subquery, so the
    narrowing costs one extra pass and nothing reaches the driver.
    """
    first_id = first_by_id(docs.select("id"), predicate).select("id").scalar()
    return is_true(predicate) & (F.col("id") == first_id)


def delete_documents(docs: DataFrame, predicate: Column, first: bool = False) -> DataFrame:
    """Documents for which the predicate is false or NULL (with ``first``, all
    but the first match in id order)."""
    if first:
        predicate = only_first(docs, predicate)
    return docs.where(~is_true(predicate))


def rekey_documents(docs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ids through ``mapping(old, new)``; adds ``old_id``; fails on a repeated id."""
    m = mapping.select(F.col("old").alias("id"), F.col("new").alias("_new"))
    out = (docs.join(m, "id", "left")
           .withColumn("old_id", F.col("id"))
           .withColumn("id", F.coalesce(F.col("_new"), F.col("id"))).drop("_new"))
    assert_unique_ids(out.select("id"))
    return out


def push_element(docs: DataFrame, predicate: Column, array: str, value,
                 first: bool = False) -> DataFrame:
    """Append ``value`` to ``array`` where the predicate holds (with ``first``,
    only in the first match in id order); a NULL list becomes ``[value]``."""
    if first:
        predicate = only_first(docs, predicate)
    appended = F.array_append(F.coalesce(F.col(array), F.array().cast(docs.schema[array].dataType)),
                              F.lit(value))
    return docs.withColumn(array, F.when(is_true(predicate), appended).otherwise(F.col(array)))


def set_field(docs: DataFrame, predicate: Column, field: str, value: Column,
              first: bool = False) -> DataFrame:
    """Set ``field`` to ``value`` where the predicate holds (with ``first``, only
    in the first match in id order), NULL (or unchanged) elsewhere.

    ``field`` may be a path into embedded documents, such as ``name.aka``.  Its last
    part has to exist; an embedded document that is NULL gets NULL in its other fields.
    """
    if first:
        predicate = only_first(docs, predicate)
    field, *path = field.split(".")
    if path:
        value = _with_value(F.col(field), docs.schema[field].dataType, path, value)
    current = F.col(field) if field in docs.columns else F.lit(None).cast(
        value_type(docs, value))
    return docs.withColumn(field, F.when(is_true(predicate), value).otherwise(current))


def _with_value(document: Column, type_: T.DataType, path: list[str], value: Column) -> Column:
    """``document`` with the field at ``path`` replaced."""
    if not path:
        return value.cast(type_)
    if not isinstance(type_, T.StructType) or path[0] not in type_.names:
        raise ValueError(f"no field {path[0]!r} in {type_.simpleString()}")
    return F.struct(*[
        (_with_value(document[f.name], f.dataType, path[1:], value) if f.name == path[0]
         else document[f.name]).alias(f.name) for f in type_.fields])


def value_type(docs: DataFrame, value: Column):
    return docs.limit(0).select(value.alias("v")).schema["v"].dataType


def update_first_element(docs: DataFrame, array: str, match, field: str, value,
                         predicate: Column | None = None) -> DataFrame:
    """Set ``field`` in the first element of ``array`` meeting ``match`` only, in all documents
    or in those for which ``predicate`` holds."""
    idx = F.array_position(F.transform(array, lambda e: is_true(match(e))), F.lit(True))
    updated = F.transform(array, lambda e, i: F.when(i + 1 == idx, e.withField(field, F.lit(value)))
                          .otherwise(e))
    if predicate is not None:
        updated = F.when(is_true(predicate), updated).otherwise(F.col(array))
    return docs.withColumn(array, updated)


def copy_elements(docs: DataFrame, pairs: DataFrame, array: str = "contribs") -> DataFrame:
    """Append each source document's array to its target's, in order.

    ``pairs(source, target)``; a NULL list counts as empty.  With several
    sources for one target, lists are appended in the sources' id order.
    """
    src = docs.select(F.col("id").alias("source"), F.col(array).alias("_src"))
    adds = (pairs.join(src, "source")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct(id_order_key(F.col("source")).alias("k"),
                                                      F.col("_src").alias("v")))).alias("_adds")))
    empty = F.array().cast(docs.schema[array].dataType)
    extra = F.flatten(F.transform("_adds", lambda s: F.coalesce(s["v"], empty)))
    joined = docs.join(adds, "id", "left")
    merged = F.when(F.col("_adds").isNotNull(), F.concat(F.coalesce(F.col(array), empty), extra)) \
        .otherwise(F.col(array))
    return joined.withColumn(array, merged).drop("_adds")


def derive_year(docs: DataFrame, source: str = "birth", target: str = "birth_year") -> DataFrame:
    """Backfill ``target`` with the UTC calendar year of ``source`` (NULL stays NULL)."""
    return docs.withColumn(target, utc_year(F.col(source)).cast("int"))


def upsert_documents(docs: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace documents by the batch row with the same id and insert new ids.

    An anti-join keeps the documents the batch does not touch; merging the
    same batch again gives the same collection.
    """
    assert_unique_ids(batch.select("id"))
    kept = docs.join(batch.select("id"), "id", "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def validate_documents(raw: DataFrame) -> DataFrame:
    """``id, problem, detail`` rows for documents that break basic rules.

    bad_award_year (detail: the stored text), missing_year, death_before_birth,
    missing_name; one row per distinct detail.
    """
    elems = raw.select("id", F.explode("awards").alias("a"))
    year = F.col("a.year")
    award_rows = elems.select(
        "id",
        F.when(year.isNull(), F.lit("missing_year"))
        .when(is_bad_year(year), F.lit("bad_award_year")).alias("problem"),
        F.when(is_bad_year(year), year).alias("detail"))
    doc_rows = raw.select("id", F.explode(F.array(
        F.when(F.col("death") < F.col("birth"), F.lit("death_before_birth")),
        F.when(F.col("name").isNull(), F.lit("missing_name")))).alias("problem"),
        F.lit(None).cast("string").alias("detail"))
    return (award_rows.unionByName(doc_rows).where(F.col("problem").isNotNull())
            .distinct())


def relational_tables(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Person documents as flat tables: persons, contributions and awards.

    List elements carry their position ``pos`` from 1, and nothing in them is changed.  The
    persons table keeps the length of each list (NULL for a NULL list) and, in ``null_awards``,
    the positions of awards that are NULL themselves.
    """
    sizes = [F.when(F.col(name).isNotNull(), F.size(name)).alias(f"n_{name}")
             for name in ("contribs", "awards")]
    absent = F.filter(F.transform("awards", lambda a, i: F.when(a.isNull(), i + 1)),
                      lambda i: i.isNotNull())
    persons = docs.select("id", "name.*", *[c for c in docs.columns
                                            if c not in ("id", "name", "contribs", "awards")],
                          F.col("name").isNotNull().alias("has_name"), *sizes,
                          absent.alias("null_awards"))
    contributions = docs.select("id", F.posexplode("contribs").alias("pos", "contrib")).withColumn(
        "pos", F.col("pos") + 1)
    awards = docs.select("id", F.posexplode("awards").alias("pos", "a")).select(
        "id", (F.col("pos") + 1).alias("pos"), "a.award", "a.year", "a.by")
    return persons, contributions, awards


def documents_from_tables(persons: DataFrame, contributions: DataFrame,
                          awards: DataFrame) -> DataFrame:
    """The person documents that ``relational_tables`` made its tables from."""
    lists = contributions.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("pos", "contrib"))).alias("c"))
    given = awards.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("pos", F.struct("award", "year", "by").alias("a")))).alias("a"))
    rows = persons.join(lists, "id", "left").join(given, "id", "left")
    contribs = F.when(F.col("n_contribs") > 0, F.transform("c", lambda e: e["contrib"])).when(
        F.col("n_contribs") == 0, F.array().cast("array<string>"))
    kept = F.transform("a", lambda e: F.when(~F.array_contains("null_awards", e["pos"]), e["a"]))
    year = awards.schema["year"].dataType.simpleString()
    no_awards = F.array().cast(f"array<struct<award:string,year:{year},by:string>>")
    name_fields = persons.columns[1:persons.columns.index("title")]
    return rows.select(
        "id", F.when(F.col("has_name"), F.struct(*name_fields)).alias("name"), "title", "birth",
        "death", contribs.alias("contribs"),
        F.when(F.col("n_awards") > 0, kept).when(F.col("n_awards") == 0, no_awards).alias("awards"))
