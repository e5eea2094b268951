"""Feature transforms: z-scores, encodings, logs, outlier counts and scalers.

Each transform gathers the statistics it needs for all its columns in one
aggregate, fetches those scalars, and then adds its columns in one projection,
which stays inside whole-stage code generation. An output column that already
exists is replaced in place, never duplicated.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinse.functions.columns import column, field_type, is_numeric, is_string, present
from rinse.operators.dictionary import DEFAULT_BROADCAST_BYTES, join_index, rank_labels
from rinse.operators.errors import RuleError
from rinse.operators.profile import fences, label_counts
from rinse.operators.quantiles import DEFAULT_MAX_CANDIDATES, exact_quantiles
from rinse.operators.relational import require


def _put(df: DataFrame, additions: list[tuple[str, Column]]) -> DataFrame:
    """Append columns, replacing same-named existing ones in place."""
    names = dict(additions)
    cols = [names.pop(c).alias(c) if c in names else column(c) for c in df.columns]
    cols += [expr.alias(n) for n, expr in additions if n in names]
    return df.select(*cols)


def _numeric(df: DataFrame, name: str) -> T.DataType:
    require(df, name)
    dtype = field_type(df, name)
    if not is_numeric(dtype) and not is_string(dtype):
        raise RuleError(f"column {name!r} is not numeric")
    return dtype


def _value(df: DataFrame, name: str) -> Column:
    """Present values as doubles. In a text column, as files without values have, text that is no number is missing."""
    dtype = field_type(df, name)
    if is_string(dtype):
        return present(column(name).try_cast("double"), T.DoubleType())
    return present(column(name), dtype).cast("double")


def mean_and_stddev(df: DataFrame, name: str) -> tuple[float | None, float | None]:
    x = _value(df, name)
    row = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    return row["m"], row["s"]


def mean_normalization(df: DataFrame, name: str) -> DataFrame:
    """Append ``<name>_normalized`` = (x - mean) / sample deviation.

    No column is added when the deviation is 0; with fewer than two values the
    deviation is undefined and the column is all NULL. Missing values give NULL.
    """
    _numeric(df, name)
    m, s = mean_and_stddev(df, name)
    if s is not None and s == 0:
        return df
    if s is None:
        z = F.lit(None).cast("double")
    else:
        z = (_value(df, name) - F.lit(m)) / F.lit(s)
    return _put(df, [(f"{name}_normalized", z)])


def zscore_in_place(df: DataFrame, name: str) -> DataFrame:
    """Replace ``name`` by its z-score; a constant or single-value column keeps its values as doubles."""
    _numeric(df, name)
    m, s = mean_and_stddev(df, name)
    x = _value(df, name)
    z = x if (s is None or s == 0) else (x - F.lit(m)) / F.lit(s)
    return _put(df, [(name, z)])


def zscore_values(df: DataFrame, name: str) -> DataFrame:
    """Only the z-scores of ``name``, one per row; all NULL when the deviation is 0 or undefined."""
    _numeric(df, name)
    m, s = mean_and_stddev(df, name)
    if s is None or s == 0:
        return df.select(F.lit(None).cast("double").alias(name))
    return df.select(((_value(df, name) - F.lit(m)) / F.lit(s)).alias(name))


def normalize_fixed(df: DataFrame, name: str, std_dev) -> DataFrame:
    """Append ``<name>_normalized`` = (x - mean) / ``std_dev`` for a supplied deviation."""
    _numeric(df, name)
    try:
        divisor = float(std_dev)
    except (TypeError, ValueError):
        raise RuleError(f"std_dev must be a number, got {std_dev!r}") from None
    if divisor == 0:
        raise RuleError("std_dev must not be 0")
    m = df.agg(F.avg(_value(df, name))).first()[0]
    z = (_value(df, name) - F.lit(m)) / F.lit(divisor) if m is not None else F.lit(None).cast("double")
    return _put(df, [(f"{name}_normalized", z)])


def standard_scale(df: DataFrame, name: str) -> DataFrame:
    """Replace ``name`` by (x - mean) / population deviation; 0.0 when that deviation is 0."""
    _numeric(df, name)
    x = _value(df, name)
    row = df.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("p")).first()
    m, p = row["m"], row["p"]
    if p is None:
        z = F.lit(None).cast("double")
    elif p == 0:
        z = F.when(x.isNotNull(), F.lit(0.0))
    else:
        z = (x - F.lit(m)) / F.lit(p)
    return _put(df, [(name, z)])


def min_max_scale(df: DataFrame, name: str) -> DataFrame:
    """Append ``<name>_scaled`` in [0, 1]; 0.5 for every present value of a constant column."""
    _numeric(df, name)
    x = _value(df, name)
    row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        scaled = F.lit(None).cast("double")
    elif hi == lo:
        scaled = F.when(x.isNotNull(), F.lit(0.5))
    else:
        scaled = (x - F.lit(lo)) / F.lit(hi - lo)
    return _put(df, [(f"{name}_scaled", scaled)])


def log_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The columns among ``names`` whose smallest present value is strictly positive."""
    if not names:
        return []
    row = df.agg(*[F.min(_value(df, n)).alias(f"m{i}") for i, n in enumerate(names)]).first()
    return [n for i, n in enumerate(names) if row[f"m{i}"] is not None and row[f"m{i}"] > 0]


def log_transformation(df: DataFrame, names: list[str]) -> DataFrame:
    """Append ``<c>_log`` = ln(x + 1) for each column whose minimum is positive; skip the others."""
    for n in names:
        _numeric(df, n)
    keep = log_columns(df, names)
    return _put(df, [(f"{n}_log", F.log(_value(df, n) + F.lit(1.0))) for n in keep])


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegerType)]


def outlier_count(values: dict[str, Column], bounds: dict[str, tuple]) -> Column:
    """How many of the row's values lie strictly outside their fences (missing counts 0)."""
    terms = []
    for n, x in values.items():
        lo, hi = bounds.get(n, (None, None))
        if lo is None or hi is None:
            continue
        terms.append(F.when((x < F.lit(lo)) | (x > F.lit(hi)), 1).otherwise(0))
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("int")


def detect_outliers(df: DataFrame, names: list[str] | None = None, *, max_candidates: int = DEFAULT_MAX_CANDIDATES) -> DataFrame:
    """Append ``total_outliers``: how many of the named values lie outside 1.5 x IQR fences.

    Quartiles are exact (rank ``ceil(p * n)``, no interpolation). With no names,
    every 32-bit integer column is used.
    """
    names = list(names) if names else integer_columns(df)
    for n in names:
        _numeric(df, n)
    values = {n: _value(df, n) for n in names}
    quart, _, _ = exact_quantiles(df, values, [0.25, 0.75], max_candidates=max_candidates)
    bounds = {}
    for n in names:
        f = fences(*quart[n])
        bounds[n] = (f[3], f[4])
    return _put(df, [("total_outliers", outlier_count(values, bounds))])


def categorical_encoding(
    df: DataFrame, names: list[str] | str, *, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Append ``<c>_index``, the label's frequency rank from 0.0; NULL labels get NULL."""
    if isinstance(names, str):
        names = [names]
    require(df, *names)
    keys = {n: column(n).cast("string") for n in names}
    return encode(df, keys, broadcast_bytes=broadcast_bytes)


def encode(
    df: DataFrame,
    keys: dict[str, Column],
    *,
    counts: DataFrame | None = None,
    sizes: dict[int, tuple[int, float]] | None = None,
    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join each key's dictionary index as ``<name>_index``.

    ``counts`` and ``sizes`` may come from an earlier profile of the same rows
    (cid = position in ``keys``), which saves a scan.
    """
    if not keys:
        return df
    if counts is None:
        counts = label_counts(df, keys)
    if sizes is None:
        # The plan choice needs only the dictionaries' size, so one scan with
        # HyperLogLog estimates (plus a margin) decides it.
        aggs = []
        for i, key in enumerate(keys.values()):
            aggs += [F.approx_count_distinct(key, 0.05).alias(f"d{i}"), F.avg(F.length(key)).alias(f"l{i}")]
        row = df.agg(*aggs).first()
        sizes = {}
        for i in range(len(keys)):
            d = int((row[f"d{i}"] or 0) * 1.1) + 1
            sizes[i] = (d, d * float(row[f"l{i}"] or 0))
    cids = list(range(len(keys)))
    for c in cids:
        sizes.setdefault(c, (0, 0.0))
    ranked = rank_labels(counts, cids, sizes, broadcast_bytes)
    out = df
    for cid, (name, key) in enumerate(keys.items()):
        dictionary, small = ranked[cid]
        out = join_index(out, key, dictionary, f"{name}_index", small)
    return out


#: Columns that :func:`one_hot` may add to a table.
MAX_LABEL_COLUMNS = 5_000


def one_hot(df: DataFrame, name: str, *, sparse: bool = False) -> DataFrame:
    """Append one 0/1 column ``<name>_<position>_<label>`` per label, in label order.

    NULL gives zeros in every column. Positions keep names apart that differ
    only in case, which most tables can't store side by side. A column with more than
    ``MAX_LABEL_COLUMNS`` labels is refused; use :func:`one_hot_vectors`, or ``sparse``, which
    appends a single map from the row's label to 1 instead (empty for NULL).
    """
    require(df, name)
    c = column(name).cast("string")
    if sparse:
        return _put(df, [(f"{name}_labels", F.when(c.isNotNull(), F.create_map(c, F.lit(1))).otherwise(F.create_map().cast("map<string,int>")))])
    labels = [r[0] for r in df.select(c.alias("l")).where(F.col("l").isNotNull()).distinct().limit(MAX_LABEL_COLUMNS + 1).collect()]
    if len(labels) > MAX_LABEL_COLUMNS:
        raise RuleError(f"column {name!r} has more than {MAX_LABEL_COLUMNS} labels")
    labels.sort(key=lambda s: s.encode("utf-8"))
    return _put(df, [(f"{name}_{k}_{label}", F.when(c == F.lit(label), 1).otherwise(0)) for k, label in enumerate(labels)])


def one_hot_vectors(df: DataFrame, name: str, *, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Append ``<name>_index`` as :func:`categorical_encoding` does, and ``<name>_vector`` with a 1 in that place.

    Vectors are sparse Spark ML vectors as long as there are labels; NULL gives all zeros. Labels stay
    in their dictionary table, so any number of them works.
    """
    encoded, index = categorical_encoding(df, name, broadcast_bytes=broadcast_bytes), f"{name}_index"
    labels = int(df.agg(F.count_distinct(column(name).cast("string"))).first()[0])
    # NULL takes the place after the last label, which the encoder leaves out.
    place = F.coalesce(column(index), F.lit(float(labels))).alias("__place", metadata={"ml_attr": {"type": "nominal", "num_vals": labels + 1}})
    placed = encoded.select(*[column(c) for c in encoded.columns if c != f"{name}_vector"], place)
    return OneHotEncoder(inputCol="__place", outputCol=f"{name}_vector", dropLast=True).fit(placed).transform(placed).drop("__place")


def assemble_features(df: DataFrame, names: list[str], output: str = "features", *, vector: bool = False, missing: float = 0.0) -> DataFrame:
    """Append ``output``: the named values as a list of doubles; NULL or NaN give NULL elements.

    With ``vector`` it is a Spark ML vector, in which missing values, which vectors can't hold, are ``missing``.
    """
    for n in names:
        _numeric(df, n)
    if vector:
        return _put(df, [(output, array_to_vector(F.array(*[F.coalesce(_value(df, n), F.lit(float(missing))) for n in names])))])
    return _put(df, [(output, F.array(*[_value(df, n) for n in names]))])
