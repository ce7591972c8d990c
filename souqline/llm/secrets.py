"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns find candidates; the corpus decides what they are.  A value that many
unrelated owners carry is an example from a manual, one that stays with an owner
looks live.  Only candidates are shuffled, first reduced to distinct (value,
repository, owner), so an example that a third of all documents quote costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.session import shared_dir
from souqline.sources.tables import read_table

ASSIGNMENT = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
# Kinds in listed order: name, pattern, number of the group that holds the value.
# A run that is too short cannot hide a longer match of these classes, so the
# least length is part of the pattern; assignments are filtered afterwards, as a
# dropped one still uses up its characters.
BASE_KINDS = (
    ("assign", ASSIGNMENT, 1),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
)
ASSIGNED_LENGTH = 6
# Long runs of mixed letters and digits; reported only when the corpus says live.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
# Owners that may share a value that still counts as live.
LIVE_OWNERS = 2


def _matches(text: Column, place: int, pattern: str) -> Column:
    """All matches in order, each with the number of code points since the one before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    rows = F.zip_with(gaps, found, lambda gap, match: F.struct(F.lit(place).alias("place"), F.char_length(gap).cast("long").alias("gap"), match.alias("match")))
    return F.when(F.size(found) > 0, rows).otherwise(F.array().cast("array<struct<place:int,gap:long,match:string>>"))


def _listed(spans: Column) -> Column:
    """kind:start:end of the spans by start, then kind as listed, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, owner: str | Column, repository: str | Column,
                 live_owners: int = LIVE_OWNERS) -> DataFrame:
    """Credential spans of every document, with the verdict of the corpus.

    ``documents`` needs doc_id and text (null: empty); ``owner`` and
    ``repository`` name columns or are expressions, where null is one unknown
    owner.  Returns one row per input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the spans of these three kinds), spans (those and the
    opaque values held by at most ``live_owners`` owners), n_live and n_copied
    (spans with a value held by few or many owners), most_repositories (of the
    document's most widely copied value; 0 without any).  Texts without a match
    have empty spans.
    """
    shared_dir(documents.sparkSession)
    as_column = lambda c: F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
    kinds = [*((name, pattern) for name, pattern, _ in BASE_KINDS), ("opaque", OPAQUE)]
    found = (documents.select("doc_id", as_column(owner).alias("owner"), as_column(repository).alias("repository"),
                              F.concat(*[_matches(F.col("text"), place, pattern) for place, (_, pattern) in enumerate(kinds)]).alias("matches"))
             .withColumn("row", F.monotonically_increasing_id())
             .checkpoint())
    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("row", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("match")
    value = F.when(F.col("place") == 0, F.regexp_extract("match", ASSIGNMENT, 1)).otherwise(F.col("match"))
    opaque = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("^(?:[0-9a-f]+|AKIA[A-Z0-9]+)$")
    candidates = (found.select("row", "owner", "repository", F.posexplode("matches").alias("number", "found"))
                  .select("row", "owner", "repository", "number", "found.*")
                  .withColumn("end", F.sum(F.col("gap") + length).over(so_far))
                  .filter(F.when(F.col("place") == 0, F.char_length(value) >= ASSIGNED_LENGTH)
                          .when(F.col("place") == len(BASE_KINDS), opaque).otherwise(True))
                  .select("row", "owner", "repository", F.sha2(value, 256).alias("value"),
                          F.struct((F.col("end") - length).alias("start"), "place", "end",
                                   F.get(F.array(*[F.lit(name) for name, _ in kinds]), "place").alias("kind")).alias("span")).checkpoint())
    spread = (candidates.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") <= live_owners
    place = F.col("span.place")
    base = place < len(BASE_KINDS)
    judged = (candidates.join(spread, "value").groupBy("row").agg(
        *[F.count_if(place == number).alias(f"n_{name}") for number, (name, _, _) in enumerate(BASE_KINDS)],
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max("repositories").alias("most_repositories"),
        F.sha2(_listed(F.collect_list(F.when(base, F.col("span")))), 256).alias("base_sha256"),
        _listed(F.collect_list(F.when(base | live, F.col("span")))).alias("spans")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", *[number(f"n_{name}") for name, _, _ in BASE_KINDS],
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        *map(number, ("n_live", "n_copied", "most_repositories")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all rows of ``documents``; a source is an owner, its languages are repositories."""
    documents = read_table(spark, root, "documents")
    return find_secrets(documents, "source", F.concat_ws("/", "source", "lang"))
