"""Person-document jobs over the people table.

The stored table keeps award years as text; ``load`` types them with the
award-year rule before any query that compares years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import documents as docs_ops
from weft.plans.common import RunFolder, load
from weft.sources.writers import write_table

# DuckDB forms of the shared rules: the id sort key and the award-year rule.
_KEY = ("CASE WHEN regexp_full_match(id, '[0-9]+') THEN 0 ELSE 1 END, "
        "CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END, id")
_KEY_DESC = ("CASE WHEN regexp_full_match(id, '[0-9]+') THEN 0 ELSE 1 END DESC, "
             "CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END "
             "DESC, id DESC")


def _year(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({text}), '[0-9]+') "
            f"THEN TRY_CAST(trim({text}) AS INTEGER) END")


def _words(text: str) -> str:
    return f"list_filter(string_split_regex(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> '')"


_TYPED = f"""(SELECT id, name, title, birth, death, contribs,
  list_transform(awards, lambda a: {{'award': a.award, 'year': {_year('a.year')}, 'by': a.by}})
    AS awards
FROM people)"""


def people(spark: SparkSession, folder: str) -> DataFrame:
    """The people table with typed award years."""
    (raw,) = load(spark, folder, "people")
    return docs_ops.load_people(raw)


LOAD_PEOPLE_SQL = f"SELECT * FROM {_TYPED} t"


def run_load_people(spark: SparkSession, folder: str, out: RunFolder | None = None) -> DataFrame:
    """Load person documents with typed fields.

    Reads with the declared nested schema (timestamps are instants, shown in
    the session time zone), reports award years that are not numbers with
    the document id, writes the typed documents as a table and fails if an id
    occurs twice.
    """
    (raw,) = load(spark, folder, "people")
    out = out or RunFolder(spark, "load_people")
    write_table(docs_ops.bad_award_years(raw), out.path("bad_award_years"))
    typed = write_table(docs_ops.load_people(raw), out.path("people"))
    docs_ops.assert_unique_ids(typed.select("id"))
    return typed


FIND_EQUAL_SQL = f"""
WITH s AS (SELECT name FROM people WHERE name IS NOT NULL ORDER BY {_KEY} LIMIT 1)
SELECT p.id FROM people p, s
WHERE p.name IS NOT NULL AND p.name.first IS NOT DISTINCT FROM s.name.first
  AND p.name.last IS NOT DISTINCT FROM s.name.last AND p.name.aka IS NULL
"""


def run_find_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose whole name equals that of the first named document (no aka)."""
    return docs_ops.find_equal(people(spark, folder), use_first_document=True).select("id")


FIND_IN_SQL = """
SELECT id, title FROM people WHERE title IN ('Professor', 'Lecturer')
"""


def run_find_in(spark: SparkSession, folder: str, titles=("Professor", "Lecturer")) -> DataFrame:
    """Documents whose title is one of ``titles``."""
    return docs_ops.find_in(people(spark, folder), "title", list(titles)).select("id", "title")


FIND_AWARD_AFTER_SQL = f"""
SELECT id FROM people
WHERE len(list_filter(awards, lambda a: a.award = 'Gold Medal of Computing'
                                   AND {_year('a.year')} > 1960)) > 0
"""


def run_find_award_after(spark: SparkSession, folder: str,
                         award: str = "Gold Medal of Computing", after: int = 1960) -> DataFrame:
    """Documents with one award element of this name and a later year."""
    return docs_ops.find_award_after(people(spark, folder), award, after).select("id")


FIND_ARRAY_LONGER_SQL = """
SELECT id, CAST(len(contribs) AS INTEGER) AS n_contribs FROM people WHERE len(contribs) > 2
"""


def run_find_array_longer(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Documents with more than ``n`` contributions."""
    found = docs_ops.find_array_longer(people(spark, folder), "contribs", n)
    return found.select("id", F.array_size("contribs").cast("int").alias("n_contribs"))


FIND_ARRAY_CONTAINS_SQL = """
SELECT id FROM people WHERE list_contains(contribs, 'Query Algebra')
"""


def run_find_array_contains(spark: SparkSession, folder: str,
                            value: str = "Query Algebra") -> DataFrame:
    """Documents whose contributions contain ``value``."""
    return docs_ops.find_array_contains(people(spark, folder), "contribs", value).select("id")


FIND_REGEX_SORTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name.last NULLS FIRST, {_KEY}) AS INTEGER) AS pos,
       id, name.first AS first, name.last AS last
FROM people WHERE regexp_matches(name.first, 'Jo*')
"""


def run_find_regex_sorted(spark: SparkSession, folder: str, pattern: str = "Jo*") -> DataFrame:
    """Documents whose first name matches ``pattern``, numbered by last name."""
    found = docs_ops.find_regex_sorted(people(spark, folder), pattern)
    return found.select("pos", "id", F.col("name.first").alias("first"),
                        F.col("name.last").alias("last"))


SEARCH_AWARD_TEXT_SQL = f"""
SELECT id FROM people
WHERE len(list_filter(awards, lambda a: len(list_intersect({_words('a.award')},
                                                      {_words("'National Medal'")})) > 0)) > 0
"""


def run_search_award_text(spark: SparkSession, folder: str, query: str = "National Medal",
                          mode: str = "terms") -> DataFrame:
    """Award-name word search ('terms' or 'phrases')."""
    return docs_ops.search_text(people(spark, folder), query, mode).select("id")


SHARED_CONTRIBUTIONS_SQL = f"""
WITH s AS (SELECT contribs FROM people WHERE len(contribs) > 0 ORDER BY {_KEY} LIMIT 1),
e AS (SELECT DISTINCT unnest(contribs) AS contrib FROM s)
SELECT DISTINCT e.contrib, p.id FROM people p, e WHERE list_contains(p.contribs, e.contrib)
"""


def run_shared_contributions(spark: SparkSession, folder: str,
                             seed: str | None = None) -> DataFrame:
    """For each contribution of the seed person, everyone who shares it."""
    return docs_ops.shared_elements(people(spark, folder), seed)


AWARD_YEARS_SQL = f"""
SELECT award, list(y ORDER BY y ASC NULLS FIRST) AS years
FROM (SELECT a.award AS award, {_year('a.year')} AS y
      FROM (SELECT unnest(awards) AS a FROM people) u) t
GROUP BY award
"""


def run_award_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years each award was given, sorted with NULLs first, repeats kept."""
    return docs_ops.unwind_collect(people(spark, folder), "awards", "award", "year")


COUNT_BY_BIRTH_YEAR_SQL = """
SELECT CAST(year(birth) AS INTEGER) AS year, count(*) AS n FROM people GROUP BY 1
"""


def run_count_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """People per birth year (UTC), NULL births in one group."""
    return docs_ops.count_by_year(people(spark, folder), "birth")


COUNT_DOCUMENTS_SQL = """
SELECT count(*) AS n FROM people WHERE title IS NOT NULL
"""


def run_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a title."""
    return docs_ops.count_documents(people(spark, folder), F.col("title").isNotNull())


EXTREME_DOCUMENTS_SQL = f"""
(SELECT 'min' AS which, id FROM people ORDER BY {_KEY} LIMIT 1)
UNION ALL
(SELECT 'max' AS which, id FROM people ORDER BY {_KEY_DESC} LIMIT 1)
"""


def run_extreme_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with the smallest and the largest id."""
    return docs_ops.extreme_documents(people(spark, folder))


DELETE_DOCUMENTS_SQL = """
SELECT id FROM people WHERE death IS NULL
"""


def run_delete_documents(spark: SparkSession, folder: str,
                         out: RunFolder | None = None) -> DataFrame:
    """Remove documents of people who died; writes the new snapshot."""
    out = out or RunFolder(spark, "delete_documents")
    kept = docs_ops.delete_documents(people(spark, folder), F.col("death").isNotNull())
    return write_table(kept, out.path("people")).select("id")


DERIVE_BIRTH_YEAR_SQL = """
SELECT id, CAST(year(birth) AS INTEGER) AS birth_year FROM people
"""


def run_derive_birth_year(spark: SparkSession, folder: str,
                          out: RunFolder | None = None) -> DataFrame:
    """Backfill birth_year for every document; writes the new snapshot."""
    out = out or RunFolder(spark, "derive_birth_year")
    derived = docs_ops.derive_year(people(spark, folder), "birth", "birth_year")
    return write_table(derived, out.path("people")).select("id", "birth_year")


PUSH_CONTRIB_SQL = """
SELECT id, CASE WHEN title = 'Professor'
                THEN list_append(coalesce(contribs, []::VARCHAR[]), 'Dataflow')
                ELSE contribs END AS contribs
FROM people
"""


def run_push_contrib(spark: SparkSession, folder: str, value: str = "Dataflow") -> DataFrame:
    """Append ``value`` to the contributions of every professor."""
    pushed = docs_ops.push_element(people(spark, folder), F.col("title") == "Professor",
                                   "contribs", value)
    return pushed.select("id", "contribs")


SET_COMMENTS_SQL = """
SELECT id, CASE WHEN title = 'Lecturer' THEN ['reviewed', 'needs photo'] END AS comments
FROM people
"""


def run_set_comments(spark: SparkSession, folder: str,
                     comments=("reviewed", "needs photo")) -> DataFrame:
    """Set a comments list on every lecturer's document."""
    value = F.array(*[F.lit(c) for c in comments])
    updated = docs_ops.set_field(people(spark, folder), F.col("title") == "Lecturer",
                                 "comments", value)
    return updated.select("id", "comments")


UPDATE_FIRST_AWARD_SQL = f"""
WITH t AS (SELECT id, list_transform(awards, lambda a: {{'award': a.award, 'year': {_year('a.year')},
                                                  'by': a.by}}) AS aw FROM people)
SELECT id, list_transform(aw, lambda a, i:
         CASE WHEN i = list_position(list_transform(aw, lambda b: coalesce(b.by = 'Guild of Computing',
                                                                      false)), true)
              THEN {{'award': a.award, 'year': 1965, 'by': a.by}} ELSE a END) AS awards
FROM t
"""


def run_update_first_award(spark: SparkSession, folder: str, by: str = "Guild of Computing",
                           year: int = 1965) -> DataFrame:
    """Set the year of the first award given by ``by`` in every document."""
    updated = docs_ops.update_first_element(people(spark, folder), "awards",
                                            lambda a: a["by"] == F.lit(by), "year", year)
    return updated.select("id", "awards")


SET_NESTED_FIELD_SQL = """
SELECT id, CASE WHEN title = 'Lecturer' THEN {'first': name.first, 'aka': 'Lex', 'last': name.last}
                ELSE name END AS name
FROM people
"""


def run_set_nested_field(spark: SparkSession, folder: str, path: str = "name.aka",
                         value: str = "Lex", out: RunFolder | None = None) -> DataFrame:
    """Set the alias in the name of every lecturer; writes the new collection."""
    out = out or RunFolder(spark, "set_nested_field")
    updated = docs_ops.set_field(people(spark, folder), F.col("title") == "Lecturer", path,
                                 F.lit(value))
    return write_table(updated, out.path("people")).select("id", "name")


UPDATE_AWARD_OF_DOCUMENT_SQL = f"""
WITH t AS (SELECT id, title, list_transform(awards, lambda a: {{'award': a.award,
             'year': {_year('a.year')}, 'by': a.by}}) AS aw FROM people)
SELECT id, CASE WHEN title = 'Professor' THEN list_transform(aw, lambda a, i:
         CASE WHEN i = list_position(list_transform(aw, lambda b: coalesce(b.by = 'Guild of Computing',
                                                                      false)), true)
              THEN {{'award': a.award, 'year': 1965, 'by': a.by}} ELSE a END) ELSE aw END AS awards
FROM t
"""


def run_update_award_of_document(spark: SparkSession, folder: str, by: str = "Guild of Computing",
                                 year: int = 1965, out: RunFolder | None = None) -> DataFrame:
    """Correct the year of professors' first award given by ``by``; writes the new collection."""
    out = out or RunFolder(spark, "update_award_of_document")
    updated = docs_ops.update_first_element(
        people(spark, folder), "awards", lambda a: a["by"] == F.lit(by), "year", year,
        predicate=F.col("title") == "Professor")
    return write_table(updated, out.path("people")).select("id", "awards")


VALIDATE_PEOPLE_DOCUMENTS_SQL = f"""
SELECT DISTINCT id, problem, detail FROM (
  SELECT id, CASE WHEN a.year IS NULL THEN 'missing_year' ELSE 'bad_award_year' END AS problem,
         a.year AS detail
  FROM (SELECT id, unnest(awards) AS a FROM people) u
  WHERE a.year IS NULL OR NOT regexp_full_match(trim(a.year), '[0-9]+')
  UNION ALL SELECT id, 'death_before_birth', NULL FROM people WHERE death < birth
  UNION ALL SELECT id, 'missing_name', NULL FROM people WHERE name IS NULL) p
"""


def run_validate_people_documents(spark: SparkSession, folder: str,
                                  out: RunFolder | None = None) -> DataFrame:
    """Problem report for person documents, written beside the loaded collection."""
    (raw,) = load(spark, folder, "people")
    out = out or RunFolder(spark, "validate_people_documents")
    write_table(docs_ops.load_people(raw), out.path("people"))
    return write_table(docs_ops.validate_documents(raw), out.path("problems"))


def upsert_into(folder: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the versioned collection at ``folder`` by id.

    The merged collection is committed as a new snapshot; an interrupted
    merge leaves the previous snapshot current, and rerunning it commits the
    same collection.
    """
    from weft.sources.snapshots import commit_snapshot, read_current
    spark = batch.sparkSession
    return commit_snapshot(docs_ops.upsert_documents(read_current(spark, folder), batch), folder)


PEOPLE_RELATIONAL_EXPORT_SQL = """
WITH e AS (SELECT id, unnest(awards) AS a, generate_subscripts(awards, 1) AS pos FROM people)
SELECT id, pos, a.award, a.year, a.by FROM e
"""


def run_people_relational_export(spark: SparkSession, folder: str,
                                 out: RunFolder | None = None) -> DataFrame:
    """Person documents as flat tables of persons, contributions and awards; returns the awards."""
    (people_table,) = load(spark, folder, "people")
    out = out or RunFolder(spark, "people_relational_export")
    persons, contributions, awards = docs_ops.relational_tables(people_table)
    write_table(persons, out.path("persons"))
    write_table(contributions, out.path("contributions"))
    return write_table(awards, out.path("awards"))
