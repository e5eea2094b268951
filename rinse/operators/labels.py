"""One spelling for labels that differ only in case or outer white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinse.functions.columns import column
from rinse.functions.text import strip_spaces
from rinse.operators.dictionary import fits_broadcast
from rinse.operators.relational import require
from rinse.session import materialize


def respellings(df: DataFrame, name: str) -> DataFrame:
    """``(spelling, preferred)`` for each stripped label of ``name`` that isn't its group's most frequent spelling.

    Labels that are equal in Unicode lower case form a group; ties go to the
    spelling that is first in code point order.
    """
    counts = df.where(column(name).isNotNull()).groupBy(strip_spaces(column(name)).alias("spelling")).count()
    counts = materialize(counts.withColumn("folded", F.lower("spelling")))
    best = counts.groupBy("folded").agg(F.min(F.struct(-F.col("count"), F.col("spelling"))).alias("best"))
    found = counts.join(best, "folded").select("spelling", F.col("best.spelling").alias("preferred"))
    return found.where("spelling != preferred")


def merge_spellings(df: DataFrame, names: list[str]) -> DataFrame:
    """Give each label of the named text columns its group's most frequent spelling, without outer white space.

    NULL stays NULL and a label of white space only becomes an empty text. All
    other columns are unchanged, and a second run changes nothing.
    """
    require(df, *names)
    columns = df.columns
    merged = {}
    for k, name in enumerate(names):
        changes = materialize(respellings(df, name).select(F.col("spelling").alias(f"__from{k}"), F.col("preferred").alias(f"__to{k}")))
        size = changes.agg(F.count("*"), F.max(F.octet_length(f"__from{k}"))).first()
        # A spelling takes at most its longest label's bytes on each side.
        small = fits_broadcast(changes, size[0]) and fits_broadcast(changes, size[0] * (size[1] or 0) // 32)
        label = strip_spaces(column(name))
        df = df.join(F.broadcast(changes) if small else changes, label == F.col(f"__from{k}"), "left")
        merged[name] = F.coalesce(F.col(f"__to{k}"), label).alias(name)
    return df.select(*[merged.get(c, column(c)) for c in columns])
