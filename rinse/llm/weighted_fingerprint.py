"""Document fingerprints by consistent weighted sampling, in DataFrame expressions only.

A text is a set of words weighted by how often they occur. Weights are cut into
parts of one occurrence each, so that a frequent word counts in as many places as it should:
the smaller weights of two texts, and the larger ones, add up to the same over the
parts. Every part falls into one of 128 bins by its hash and draws a gamma-based
sample there that depends on the part and its weight alone; each bin keeps the part
with the smallest one. Two texts keep the same sample in a bin with a probability
equal to the generalised Jaccard similarity (sum of smaller weights over sum of larger
ones) of the parts in it, so the share of equal bins estimates that of the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINS = 128
#: Occurrences of a word that are sampled together. Larger parts cost less, but then bins with rare words count too much.
PART = 1
_WORDS = BINS // 8
_LOW_BITS = 0x0101010101010101


def gamma_sample(word: Column, weight: Column) -> Column:
    """The sample of a hashed word: smaller is better; the lowest byte names the word and its level, and is never 0."""
    uniform = [(F.shiftrightunsigned(F.xxhash64(word, F.lit(k)), 11).cast("double") + 0.5) / 2.0**53 for k in range(5)]
    r, c, beta = -F.log(uniform[0] * uniform[1]), -F.log(uniform[2] * uniform[3]), uniform[4]
    level = F.floor(F.log(weight.cast("double")) / r + beta)
    rank = F.log(c) - r * (level - beta) - r
    name = F.pmod(F.xxhash64(word, level), F.lit(255)) + 1
    # Ranks lie between about -800 and 10, so 40 binary places leave room for the name.
    return F.floor((rank + 1024) * 2.0**40) * 256 + name


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``prints``, the bins of each text as 16 numbers of eight bytes; texts without words give no row.

    ``keys`` must name each row. If the rows are already dealt out by some of the
    keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(text), r"\s+")).alias("word")).where("word != ''")
    counted = words.withColumn("word", F.xxhash64("word")).groupBy(*keys, "word").agg(F.count("*").alias("weight"))
    parts = counted.withColumn("part", F.explode(F.expr(f"sequence(0, (weight - 1) div {PART})")))
    counted = parts.select(*keys, F.xxhash64("word", "part").alias("word"), F.least(F.col("weight") - PART * F.col("part"), F.lit(PART)).alias("weight"))
    sampled = counted.select(*keys, F.pmod("word", F.lit(BINS)).cast("int").alias("bin"), gamma_sample(F.col("word"), F.col("weight")).alias("sample"))
    kept = sampled.groupBy(*keys, "bin").agg(F.min("sample").alias("sample"))
    byte = F.expr("shiftleft(sample & 255, 8 * (bin % 8))")
    numbers = [F.bit_or(F.when(F.floor(F.col("bin") / 8) == k, byte).otherwise(F.lit(0).cast("bigint"))).alias(f"p{k}") for k in range(_WORDS)]
    packed = kept.groupBy(*keys).agg(*numbers)
    return packed.select(*keys, F.array(*[f"p{k}" for k in range(_WORDS)]).alias("prints"))


def _bytes_set(number: Column) -> Column:
    """How many of a number's eight bytes aren't 0."""
    for step in (4, 2, 1):
        number = number.bitwiseOR(F.shiftrightunsigned(number, step))
    return F.bit_count(number.bitwiseAND(F.lit(_LOW_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either text fills, from 0 to 1; two texts without words are alike."""
    pairs = [(a[k], b[k]) for k in range(_WORDS)]
    filled = reduce(Column.__add__, [_bytes_set(x.bitwiseOR(y)) for x, y in pairs])
    differ = reduce(Column.__add__, [_bytes_set(x.bitwiseXOR(y)) for x, y in pairs])
    return F.when(filled == 0, 1.0).otherwise((filled - differ) / F.greatest(filled, F.lit(1)))


def printed(prints: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(prints[k]), 16, "0") for k in range(_WORDS)]))


def _stretches(docs: DataFrame, stretch_bytes: int) -> tuple[Column, DataFrame]:
    """A number for each ``doc_id`` that rises with it, and the (doc_id, hash) of each stretch's first document.

    Sixty-four quantiles of the ids are cut evenly, so that a stretch holds about
    ``stretch_bytes`` of text.
    """
    spark = docs.sparkSession
    marks = F.percentile_approx("doc_id", [k / 64 for k in range(65)], 10_000)
    found = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), marks.alias("marks")).first()
    marks = sorted(set(found["marks"] or [0]))
    wanted = max((found["bytes"] or 0) // stretch_bytes, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = max(wanted // 64, 1)
    values = F.array(*[F.lit(m).cast("bigint") for m in marks])
    id_ = F.col("doc_id")
    at = F.greatest(F.size(F.filter(values, lambda m: m <= id_)), F.lit(1))
    low, high = F.element_at(values, at), F.element_at(values, F.least(at + 1, F.lit(len(marks))))
    share = (id_.cast("double") - low) / F.greatest(high.cast("double") - low, F.lit(1.0))
    stretch = at.cast("bigint") * cuts + F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(0.999999)) * cuts)
    stretch = F.coalesce(stretch, F.lit(-1).cast("bigint"))
    first = docs.select(stretch.alias("stretch"), "doc_id", "hash").groupBy("stretch").agg(F.min(F.struct("doc_id", "hash")).alias("first"))
    return stretch, first


def with_next_text(docs: DataFrame, stretch_bytes: int = 256 << 20) -> DataFrame:
    """(stretch, place, guest, doc_id, text, next_text): each text beside that of the next document by ascending id.

    The last document is followed by the first. NULL ids come first, NULL texts
    are empty, and rows with the same id are ordered by a hash of their texts.
    Every stretch of ids is laid out by itself; it also gets the next stretch's
    first document, marked as ``guest``. Rows are dealt out by ``stretch``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("hash"))
    stretch, first = _stretches(docs, stretch_bytes)
    # One row for each stretch, of at least a sixty-fourth of the text or 256 MB: small at any size of the corpus.
    order = Window.orderBy("stretch")
    previous = F.coalesce(F.lag("stretch").over(order), F.max("stretch").over(Window.partitionBy()))
    to = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.hash").alias("first_hash"), previous.alias("guest_of"))
    here = docs.withColumn("stretch", stretch)
    guests = (
        here.join(F.broadcast(to), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left")
        .withColumn("seat", F.explode(F.array(F.struct("stretch", F.lit(False).alias("guest")), F.struct(F.col("guest_of").alias("stretch"), F.lit(True).alias("guest")))))
        .where("seat.stretch is not null")
        .select("seat.stretch", "seat.guest", "doc_id", "hash", "text")
    )
    by_id = Window.partitionBy("stretch").orderBy("guest", "doc_id", "hash")
    return guests.select("*", F.row_number().over(by_id).alias("place"), F.lead("text").over(by_id).alias("next_text"))


def edited_fingerprints(docs: DataFrame, stretch_bytes: int = 256 << 20) -> DataFrame:
    """Fingerprints of every text and of the text with its end replaced by the next document's beginning.

    Returns doc_id, text_chars, edited_sha256, prints, edited_prints and
    next_prints. Half the code points, rounded down, are replaced by as many of
    the next document (or all it has). Repeated rows each give a row; other
    columns are not read.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    own = F.expr("left(text, length(text) - int(floor(length(text) / 2)))")
    laid = with_next_text(docs, stretch_bytes).withColumn("edited", F.concat(own, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
    both = laid.select("stretch", "place", F.explode(F.array(F.struct(F.lit(0).alias("kind"), "text"), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))).alias("of"))
    prints = fingerprints(both.select("stretch", "place", "of.kind", "of.text"), ["stretch", "place", "kind"], "text")
    empty = F.array(*[F.lit(0).cast("bigint")] * _WORDS)
    sides = prints.groupBy("stretch", "place").agg(
        F.first(F.when(F.col("kind") == 0, F.col("prints")), True).alias("prints"), F.first(F.when(F.col("kind") == 1, F.col("prints")), True).alias("edited_prints")
    )
    rows = laid.select("stretch", "place", "guest", "doc_id", F.length("text").alias("text_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    rows = rows.join(sides, ["stretch", "place"], "left").withColumns({c: F.coalesce(c, empty) for c in ("prints", "edited_prints")})
    following = F.lead("prints").over(Window.partitionBy("stretch").orderBy("place"))
    return rows.withColumn("next_prints", following).where(~F.col("guest")).drop("stretch", "place", "guest")
