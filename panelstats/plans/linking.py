"""Linking rows that describe the same institution or school.

Release files spell the same name in several ways (case, accents, quotes,
spacing) and repeat a school under a changed name, network or place. These
jobs fold such variants together without ever merging two different codes:
names are compared by a folded key, codes by their trimmed digits, and a row
without a code joins an identity only when its folded profile belongs to
exactly one code. All steps are grouped aggregates and equi-joins on keys,
so a code or name held by a large share of the rows is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.parsing import canonical_code, is_missing

# Accented letters of Latin-1 text and the plain letters they fold to, in
# the same order.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"
# Quote marks dropped from names: straight, typographic and accent-like.
QUOTES = "\"'`´‘’“”«»"


def name_key(c: Column | str) -> Column:
    """Folded name: accents and quotes removed, spaces collapsed, upper case."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.translate(F.translate(c, ACCENTED, PLAIN), QUOTES, "")
    return F.upper(F.trim(F.regexp_replace(folded, r"\s+", " ")))


def code_key(c: Column | str) -> Column:
    """Trimmed code without leading zeros (an all-zero code stays ``0``)."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(F.trim(c), r"^0+(?=.)", "")
    return F.when(F.trim(c) == "", None).otherwise(stripped)


def _name_rows(course_rows: DataFrame, aligned_lines: DataFrame | None) -> DataFrame:
    cols = [F.col("institution_code").alias("code"), F.col("institution_name").alias("name")]
    rows = course_rows.select(*cols)
    if aligned_lines is not None:
        rows = rows.unionByName(aligned_lines.select(*cols))
    return rows.where(~is_missing("name")).withColumn("code", F.when(~is_missing("code"), code_key("code")))


def institution_name_grouping(course_rows: DataFrame, aligned_lines: DataFrame | None = None) -> DataFrame:
    """One row per institution code and folded name, with its spellings.

    ``canonical_name`` is the spelling seen most often (ties: the smallest).
    Rows without a code count towards the code whose folded name they share
    when exactly one code has that name; otherwise they stay without a code.
    """
    rows = _name_rows(course_rows, aligned_lines).withColumn("name_key", name_key("name"))
    owners = (
        rows.where(F.col("code").isNotNull())
        .groupBy("name_key")
        .agg(F.count_distinct("code").alias("_codes"), F.min("code").alias("_owner"))
        .where(F.col("_codes") == 1)
        .select("name_key", "_owner")
    )
    coded = rows.where(F.col("code").isNotNull()).withColumn("linked_rows", F.lit(0))
    uncoded = (
        rows.where(F.col("code").isNull())
        .join(owners, "name_key", "left")
        .select(F.col("_owner").alias("code"), "name", "name_key", F.lit(1).alias("linked_rows"))
    )
    spellings = (
        coded.unionByName(uncoded)
        .groupBy("code", "name_key", "name")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("linked_rows").alias("_linked"))
    )
    return spellings.groupBy("code", "name_key").agg(
        F.min_by("name", F.struct(-F.col("_rows"), F.col("name"))).alias("canonical_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_linked").cast("bigint").alias("linked_rows"),
    ).select(
        F.col("code").alias("institution_code"), "name_key", "canonical_name",
        F.col("spellings").cast("bigint"), "rows", "linked_rows",
    )


def school_identity_linking(school_lines: DataFrame) -> DataFrame:
    """Every school line with the identity of the school it describes.

    Lines with a code belong to the identity of their code key, whatever
    their name, network or place. A line without a code takes the identity
    of the only code whose lines share its folded name, state and town;
    otherwise its identity stays NULL. ``linked_by`` says which rule applied.
    Per identity the line count and the numbers of distinct names, networks
    and places are attached, so a reader sees how much each school varied.
    """
    lines = school_lines.select(
        "row_id", "source_file", "line_no", "school_code", "school_name", "network", "state_code", "municipality",
        F.when(~is_missing("school_code"), code_key("school_code")).alias("_code"),
        F.when(
            ~is_missing("school_name") & ~is_missing("state_code") & ~is_missing("municipality"),
            F.concat_ws("|", name_key("school_name"), canonical_code(F.col("state_code")), name_key("municipality")),
        ).alias("_profile"),
    )
    owners = (
        lines.where(F.col("_code").isNotNull() & F.col("_profile").isNotNull())
        .groupBy("_profile")
        .agg(F.count_distinct("_code").alias("_codes"), F.min("_code").alias("_owner"))
        .where(F.col("_codes") == 1)
        .select("_profile", "_owner")
    )
    coded = lines.where(F.col("_code").isNotNull()).select(
        "*", F.col("_code").alias("identity"), F.lit("code").alias("linked_by")
    )
    uncoded = (
        lines.where(F.col("_code").isNull())
        .join(owners, "_profile", "left")
        .select(
            *lines.columns,
            F.col("_owner").alias("identity"),
            F.when(F.col("_owner").isNotNull(), F.lit("profile")).alias("linked_by"),
        )
    )
    linked = coded.unionByName(uncoded)
    place = F.concat_ws("|", canonical_code(F.col("state_code")), F.col("municipality"))
    summary = (
        linked.where(F.col("identity").isNotNull())
        .groupBy("identity")
        .agg(
            F.count(F.lit(1)).alias("identity_lines"),
            F.count_distinct(name_key("school_name")).alias("identity_names"),
            F.count_distinct("network").alias("identity_networks"),
            F.count_distinct(place).alias("identity_places"),
        )
    )
    # Lines without an identity have nothing to look up; as one null key they would meet in one task.
    known = linked.where(F.col("identity").isNotNull()).join(summary, "identity")
    alone = linked.where(F.col("identity").isNull())
    return known.unionByName(alone, allowMissingColumns=True).select(
        "row_id", "source_file", "line_no", "school_code", "school_name", "network", "state_code", "municipality",
        "identity", "linked_by",
        F.col("identity_lines").cast("bigint"),
        F.col("identity_names").cast("bigint"),
        F.col("identity_networks").cast("bigint"),
        F.col("identity_places").cast("bigint"),
    )
