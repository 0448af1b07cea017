"""The raw dump: reading lines, validating them, and parsing them into triples.

A statement is ``subject predicate object .`` with the parts separated by spaces or
tabs.  One regular expression validates a line and captures its six parts at once;
the captures are packed into one string with line feeds between them (a dump line
never holds a line feed) and split, so every line is matched a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgraph import schemas, storage
from shelfgraph.functions.text import compact_iri, decode_literal

# Groups: subject, predicate, IRI or blank object, literal text, language tag, datatype.
STATEMENT = (
    r"(?s)^(<[^>]*>|_:\S+)[ \t]+<([^>]*)>[ \t]+"
    r'(?:(<[^>]*>|_:\S+)|"(.*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>]*)>)?)'
    r"[ \t]*\.[ \t]*\z"
)
# Empty, white-space-only and comment lines are skipped.
SKIPPED = r"(?s)^\s*(?:#.*)?$"

# A namespace table larger than this is not a namespace table.
MAX_PREFIXES = 10_000

TRIPLE_COLUMNS = ["line_no", "subject", "predicate", "object", "is_literal", "lang", "datatype"]
REJECT_COLUMNS = ["line_no", "file_name", "line"]


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines (line_no, file_name, file_mtime, line), read with the declared schema.

    A dump that arrives in fewer input splits than the cluster has cores (one large
    or compressed file) is spread round-robin first, since parsing is the CPU-heavy
    step; a dump of many files is parsed where it is read.
    """
    lines = spark.read.schema(schemas.DUMP_LINES).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def read_text_lines(spark: SparkSession, text_path: str) -> DataFrame:
    """The lines of text files (plain or compressed, a file, folder or glob) with their places.

    Columns: file_name, file_mtime, line, position (in its file, from 1) and line_no (over all files, from 1, files in
    the order of their paths).  A line ends at a line feed, a carriage return or both.  Files in folders named
    ``file_name=...`` have that name.  Spark reads a large file in blocks; each block's first number
    follows from the sizes of those before it.
    """
    meta = {"file_path": "file_path", "file_mtime": "file_modification_time", "block": "file_block_start"}
    read = spark.read.text(text_path)
    name = F.col("file_name").cast("string") if "file_name" in read.columns else F.col("_metadata.file_name")
    read = read.select(F.col("value").alias("line"), name.alias("file_name"), *[F.col(f"_metadata.{c}").alias(n) for n, c in meta.items()])
    staged = storage.run_dir(spark, "text-dump")
    read.withColumn("at", F.monotonically_increasing_id()).write.parquet(staged)
    lines = spark.read.parquet(staged)
    # One row per block of a file, not per line.
    sizes = lines.groupBy("file_path", "block").agg(F.count("*").alias("n"), F.min("at").alias("first_at"))
    before_all = F.sum("n").over(Window.orderBy("file_path", "block")) - F.col("n")
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block")) - F.col("n")
    numbered = lines.join(sizes.select("file_path", "block", "first_at", before.alias("before"), before_all.alias("before_all")), ["file_path", "block"])
    in_block = F.col("at") - F.col("first_at") + 1
    return numbered.select("file_name", "file_mtime", "line", (F.col("before") + in_block).alias("position"),
                           (F.col("before_all") + in_block).alias("line_no"))


def import_text_dump(spark: SparkSession, text_path: str, table_path: str) -> DataFrame:
    """Write text files of statements as a table of dump lines (see :func:`read_text_lines`)."""
    read_text_lines(spark, text_path).select("line_no", "file_name", "file_mtime", "line").write.parquet(table_path)
    return read_dump_lines(spark, table_path)


def write_text_dump(lines: DataFrame, path: str) -> None:
    """Write dump lines as text files whose names follow the order of ``line_no``; replaces an earlier run's."""
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select("line").write.mode("overwrite").text(path)


def statement_line(bases: list[str]) -> Column:
    """A triple as a line of a dump, from which parsing gives the same triple back.

    A compacted IRI no longer tells which of ``bases`` it had; it is written with the first that no other one extends.
    """
    namespace = next((b for b in bases if not any(o != b and o.startswith(b) for o in bases)), "")
    whole = r"^[A-Za-z][A-Za-z0-9+.-]*://"

    def iri(name: Column) -> Column:
        based = F.lit(False)
        for base in bases:
            based = based | name.startswith(base)
        return F.concat(F.lit("<"), F.when(name.rlike(whole) & ~based, "").otherwise(namespace), name, F.lit(">"))

    def node(name: Column) -> Column:
        return F.when(name.startswith("_:"), name).otherwise(iri(name))

    text = F.col("object")
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    mark = F.when(F.col("lang").isNotNull(), F.concat(F.lit("@"), "lang")).when(
        F.col("datatype").isNotNull(), F.concat(F.lit("^^"), iri(F.col("datatype")))).otherwise("")
    literal = F.concat(F.lit('"'), text, F.lit('"'), mark)
    return F.concat_ws("\t", node(F.col("subject")), iri(F.col("predicate")), F.when(F.col("is_literal"), literal).otherwise(node(F.col("object"))), F.lit("."))


def read_prefix_bases(spark: SparkSession, path: str) -> list[str]:
    """The IRI bases of a namespace table, checked to be a small fixed-size table."""
    rows = spark.read.schema(schemas.IRI_PREFIXES).parquet(path).select("iri").limit(MAX_PREFIXES + 1).collect()
    if len(rows) > MAX_PREFIXES:
        raise ValueError(f"namespace table {path} has more than {MAX_PREFIXES} rows")
    return [r.iri for r in rows if r.iri]


def classify_lines(lines: DataFrame, bases: list[str]) -> DataFrame:
    """Every line with a ``kind`` ('statement', 'skipped', 'rejected') and its parsed parts.

    Columns: line_no, file_name, file_mtime, line, kind, subject, predicate, object,
    is_literal, lang, datatype (NULL unless kind is 'statement').
    """
    packed = F.regexp_replace(F.col("line"), STATEMENT, "$1\n$2\n$3\n$4\n$5\n$6")
    parts = F.split(packed, "\n")
    staged = lines.select(
        "line_no", "file_name", "file_mtime", "line",
        F.when(F.col("line").rlike(SKIPPED), F.lit(None)).otherwise(parts).alias("_p"),
    ).select(
        "*",
        F.when(F.col("_p").isNull(), F.lit("skipped"))
        .when(F.size("_p") == 6, F.lit("statement"))
        .otherwise(F.lit("rejected")).alias("kind"),
    )
    ok = F.col("kind") == "statement"
    subj = F.get(F.col("_p"), 0)
    pred = F.get(F.col("_p"), 1)
    iri_obj = F.get(F.col("_p"), 2)
    lit = F.get(F.col("_p"), 3)
    tag = F.get(F.col("_p"), 4)
    dtype = F.get(F.col("_p"), 5)

    def compacted(t: Column) -> Column:
        return F.when(t.startswith("<"), compact_iri(t.substr(F.lit(2), F.length(t) - 2), bases)).otherwise(t)

    is_literal = iri_obj == ""
    return staged.select(
        "line_no", "file_name", "file_mtime", "line", "kind",
        F.when(ok, compacted(subj)).alias("subject"),
        F.when(ok, compact_iri(pred, bases)).alias("predicate"),
        F.when(ok, F.when(is_literal, decode_literal(lit)).otherwise(compacted(iri_obj))).alias("object"),
        F.when(ok, is_literal).alias("is_literal"),
        F.when(ok, F.nullif(tag, F.lit(""))).alias("lang"),
        F.when(ok & (dtype != ""), compact_iri(dtype, bases)).alias("datatype"),
    )


def triples_of(classified: DataFrame) -> DataFrame:
    """The statement rows of classified lines, as ``triples``."""
    return classified.where(F.col("kind") == "statement").select(*TRIPLE_COLUMNS)


def rejects_of(classified: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor statements, exactly as stored."""
    return classified.where(F.col("kind") == "rejected").select(*REJECT_COLUMNS)


def parse_triples(lines: DataFrame, bases: list[str]) -> tuple[DataFrame, DataFrame]:
    """Parse dump lines into (triples, rejects); blank and comment lines are dropped."""
    classified = classify_lines(lines, bases)
    return triples_of(classified), rejects_of(classified)


def read_triples(spark: SparkSession, dump_path: str, prefixes_path: str) -> DataFrame:
    """Parse a dump into triples (line_no, subject, predicate, object, is_literal, lang, datatype)."""
    bases = read_prefix_bases(spark, prefixes_path)
    return triples_of(classify_lines(read_dump_lines(spark, dump_path), bases))


def read_rejects(spark: SparkSession, dump_path: str, prefixes_path: str) -> DataFrame:
    """Dump lines that do not parse (line_no, file_name, line)."""
    bases = read_prefix_bases(spark, prefixes_path)
    return rejects_of(classify_lines(read_dump_lines(spark, dump_path), bases))


def stage_dump(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str,
               mode: str = "errorifexists") -> tuple[str, str]:
    """Parse the dump once and write triples and rejects side by side.

    One scan writes a table partitioned by ``kind``; its ``kind=statement`` folder is
    the triples table and its ``kind=rejected`` folder the rejects table.  Returns
    their paths.  With ``mode="overwrite"`` (jobs, for their own folder) a rerun
    replaces both.
    """
    bases = read_prefix_bases(spark, prefixes_path)
    classified = classify_lines(read_dump_lines(spark, dump_path), bases)
    out = classified.where(F.col("kind") != "skipped").select(
        "kind", *TRIPLE_COLUMNS[1:], "line_no",
        F.when(F.col("kind") == "rejected", F.col("file_name")).alias("file_name"),
        F.when(F.col("kind") == "rejected", F.col("line")).alias("line"),
    )
    out.write.mode(mode).partitionBy("kind").parquet(out_dir)
    return f"{out_dir}/kind=statement", f"{out_dir}/kind=rejected"


def read_staged_triples(spark: SparkSession, path: str) -> DataFrame:
    """Triples written by :func:`stage_dump` (empty when the dump had no statement)."""
    return _read_or_empty(spark, path, schemas.TRIPLES)


def read_staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejects written by :func:`stage_dump` (empty when every line parsed)."""
    return _read_or_empty(spark, path, schemas.REJECTS)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    from shelfgraph import storage

    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
