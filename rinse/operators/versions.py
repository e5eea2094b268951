"""What changed between a dataset's uploads, and what all uploads say about a molecule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinse.functions.columns import column, is_float, present
from rinse.functions.text import strip_spaces
from rinse.session import materialize

PAIR = ["user_name", "dataset"]
#: Kinds of probes whose signals can be compared.
PROBE_KINDS = ("acyl_map", "methyl_map", "hydroxyl_map", "kethoxal_map")


def previous_uploads(uploads: DataFrame) -> DataFrame:
    """``upload_id, previous_upload_id`` and the pair of every upload, in order of time and then of id; NULL for the first.

    Uploads are put in order within each day; what earlier days add is carried over from one row
    per dataset and day, so that a dataset with very many uploads is shared by many tasks.
    """
    dated = uploads.select(*PAIR, "upload_id", "uploaded_at", F.to_date("uploaded_at").alias("day"))
    ends = dated.groupBy(*PAIR, "day").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("end"))
    earlier = ends.select(*PAIR, "day", F.lag("end.upload_id").over(Window.partitionBy(*PAIR).orderBy("day")).alias("carried"))
    same_day = F.lag("upload_id").over(Window.partitionBy(*PAIR, "day").orderBy("uploaded_at", "upload_id"))
    return dated.withColumn("same_day", same_day).join(earlier, [*PAIR, "day"]).select(*PAIR, "upload_id", F.coalesce("same_day", "carried").alias("previous_upload_id"))


def change_log(reads: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per upload and sequence_id that the upload before it lacks, has alone or has with other values.

    ``change`` is added, removed or changed. ``changed_columns`` lists, for changed ids, the columns whose
    sets of values differ. Repeated rows count once, NULL equals NULL and NaN equals NaN. Rows without
    sequence_id are left out.
    """
    values = [c for c in reads.columns if c not in ("upload_id", "sequence_id")]
    order = previous_uploads(uploads).where("previous_upload_id IS NOT NULL")
    # Every version of an id is held against the upload's predecessor and against its successor.
    sides = order.select("upload_id", F.explode(F.array(*[F.struct(F.col(c).alias("source"), F.lit(n).alias("new")) for c, n in (("upload_id", 1), ("previous_upload_id", 0))])).alias("side"))
    sides = sides.select(F.col("upload_id").alias("later"), "side.*")
    distinct = reads.where("sequence_id IS NOT NULL").distinct()
    held = distinct.join(sides, distinct["upload_id"] == sides["source"]).drop("upload_id", "source")

    def differing(rows: DataFrame, *keys: str) -> DataFrame:
        """Rows by ``keys``, with whether the later and the earlier upload have them."""
        return rows.groupBy("later", "sequence_id", *[column(k) for k in keys]).agg(F.max("new").alias("in_new"), F.max(1 - F.col("new")).alias("in_old"))

    versions = materialize(differing(held, *values))
    ids = versions.groupBy("later", "sequence_id").agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"), F.max(F.col("in_new") != F.col("in_old")).alias("differs"))
    changes = ids.where("differs").select("later", "sequence_id", F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "removed").otherwise("changed").alias("change"))
    changes = materialize(changes)

    texts = [(column(c) + F.lit(0.0) if is_float(reads.schema[c].dataType) else column(c)).cast("string") for c in values]
    cells = F.array(*[F.struct(F.lit(i).alias("place"), t.alias("value")) for i, t in enumerate(texts)])
    changed = versions.join(changes.where("change = 'changed'"), ["later", "sequence_id"], "left_semi")
    one_side = changed.select("later", "sequence_id", F.explode(F.array(F.when(F.col("in_new") == 1, 1), F.when(F.col("in_old") == 1, 0))).alias("new"), *[column(v) for v in values])
    cells = one_side.where("new IS NOT NULL").select("later", "sequence_id", "new", F.inline(cells))
    places = differing(cells, "place", "value").where("in_new != in_old").groupBy("later", "sequence_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    names = F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda p: F.element_at(F.array(*map(F.lit, values)), p + 1))
    named = changes.join(places, ["later", "sequence_id"], "left").withColumn("changed_columns", F.when(F.col("change") == "changed", names))
    return named.join(order, named["later"] == order["upload_id"]).select(*PAIR, "upload_id", "previous_upload_id", "sequence_id", "change", "changed_columns")


def signals_by_probe(reads: DataFrame, kinds: tuple[str, ...] = PROBE_KINDS) -> DataFrame:
    """One row per molecule: its sequence_ids and its greatest signal_to_noise under each kind of probe.

    Sequences that are equal in upper case with U for T are one molecule. Rows without a sequence are left
    out; signals that are NULL or NaN don't count. Rows are added up per id first, so a molecule with
    very many rows costs no more than its ids.
    """
    letters = "abcdefghijklmnopqrsuvwxyz"
    sequence = F.translate("sequence", letters + "tT", letters.upper() + "UU")
    kind, signal = F.lower(strip_spaces(F.col("experiment_type"))), present(F.col("signal_to_noise"), reads.schema["signal_to_noise"].dataType)
    rows = reads.where("sequence != ''").select(sequence.alias("sequence"), "sequence_id", *[F.when(kind == k, signal).alias(k) for k in kinds])
    best = [F.max(k).alias(k) for k in kinds]
    per_id = rows.groupBy("sequence", "sequence_id").agg(*best)
    return per_id.groupBy("sequence").agg(F.array_sort(F.collect_list("sequence_id")).alias("sequence_ids"), *best)
