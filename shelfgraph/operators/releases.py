"""What changed between two releases: of the catalog, and of the statements behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.operators.catalog import CATALOG_COLUMNS

VALUE_COLUMNS = sorted(c for c in CATALOG_COLUMNS if c != "id")
STATEMENT_COLUMNS = ["subject", "predicate", "object", "is_literal", "lang", "datatype"]


def fingerprint(records: DataFrame, columns: list[str] | None = None) -> Column:
    """A hash of the values of a record (by default of all catalog columns it has but the id)."""
    own = columns or [c for c in VALUE_COLUMNS if c in records.columns]
    return F.md5(F.to_json(F.struct(*own)))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change, changed_columns) for each book that only one catalog has or whose records differ.

    ``change`` is 'added', 'removed' or 'changed'.  Only the ids and a fingerprint of each column are
    shuffled, so long descriptions stay where they are.
    """
    def prints(catalog: DataFrame, side: str) -> DataFrame:
        return catalog.select("id", F.array(*[fingerprint(catalog, [c]) for c in VALUE_COLUMNS]).alias(side))

    both = prints(old, "old").join(prints(new, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(F.col("old")[i] != F.col("new")[i], F.lit(c)) for i, c in enumerate(VALUE_COLUMNS)]))
    return both.select("id", change.alias("change"), differing.alias("changed_columns"))


def diff_statements(old: DataFrame, new: DataFrame) -> DataFrame:
    """(change, subject, predicate, object, is_literal, lang, datatype) for statements that only one side has.

    ``change`` is 'removed' or 'added'.  Repeated statements count once.  Grouping instead of joining
    treats nulls as equal and lets each task drop its own repeats before the shuffle.
    """
    sides = old.select(*STATEMENT_COLUMNS, F.lit(1).alias("side")).unionByName(new.select(*STATEMENT_COLUMNS, F.lit(2).alias("side")))
    found = sides.groupBy(*STATEMENT_COLUMNS).agg(F.bit_or("side").alias("sides")).where("sides < 3")
    return found.select(F.when(F.col("sides") == 1, "removed").otherwise("added").alias("change"), *STATEMENT_COLUMNS)


# Reference SQL (DuckDB) over the views ``old_catalog`` and ``new_catalog``, outputs of BOOK_CATALOG_SQL.
CATALOG_DIFF_SQL = """
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.id IS NULL OR n.id IS NULL THEN []::VARCHAR[] ELSE list_filter([{flags}], lambda x: x IS NOT NULL) END
           AS changed_columns
FROM old_catalog o FULL JOIN new_catalog n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR {differs}
""".format(flags=", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in VALUE_COLUMNS),
           differs=reduce("{} OR {}".format, (f"o.{c} IS DISTINCT FROM n.{c}" for c in VALUE_COLUMNS)))

# Over the views ``old_triples`` and ``new_triples``.
STATEMENT_DIFF_SQL = """
WITH o AS (SELECT DISTINCT {c} FROM old_triples), n AS (SELECT DISTINCT {c} FROM new_triples)
SELECT 'removed' AS change, * FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL SELECT 'added', * FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
""".format(c=", ".join(STATEMENT_COLUMNS))
