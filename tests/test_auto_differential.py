"""Automatic cleaning and the log rule agree with DuckDB on the real tables.

Which derived columns exist depends on the data, so the test first measures
the deciding statistics in DuckDB, then builds the SQL for exactly those
columns and compares every row.
"""

from __future__ import annotations

import duckdb
import pytest

from rinse.plans import table_jobs as jobs

from .compare import assert_same_rows


def _con(root: str, table: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _present(c: str, dtype: str) -> str:
    if dtype in ("DOUBLE", "FLOAT"):
        return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'
    return f'"{c}"::DOUBLE'


def auto_sql(con, outliers: bool = True) -> tuple[str, list[str]]:
    cols = con.execute("DESCRIBE t").fetchall()
    text = [c for c, t, *_ in cols if t == "VARCHAR"]
    numeric = {c: t for c, t, *_ in cols if t in ("INTEGER", "BIGINT", "DOUBLE", "FLOAT", "SMALLINT")}
    n = con.execute("SELECT count(*) FROM t").fetchone()[0]
    categorical = []
    for c in text:
        length, distinct = con.execute(
            f"SELECT avg(length(coalesce(\"{c}\", 'UNKNOWN'))), count(DISTINCT coalesce(\"{c}\", 'UNKNOWN')) FROM t"
        ).fetchone()
        if length is not None and length <= 50 and distinct <= 0.9 * n:
            categorical.append(c)
    means = {c: con.execute(f"SELECT avg({_present(c, t)}) FROM t").fetchone()[0] for c, t in numeric.items()}

    def filled(c):
        t, m = numeric[c], means[c]
        if m is None:
            return _present(c, t)
        fill = f"trunc({m!r})" if t in ("INTEGER", "BIGINT", "SMALLINT") else repr(m)
        return f"coalesce({_present(c, t)}, {fill})::DOUBLE"

    select = [f'coalesce("{c}", \'UNKNOWN\') AS "{c}"' if c in text else (
        f'coalesce("{c}", trunc({means[c]!r})::{numeric[c]}) AS "{c}"' if c in numeric and numeric[c] != "DOUBLE" and means[c] is not None
        else (f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN {means[c]!r} ELSE "{c}" END AS "{c}"' if c in numeric and means[c] is not None else f'"{c}"')
    ) for c, *_ in cols]
    joins = []
    for i, c in enumerate(categorical):
        select.append(f"d{i}.idx AS \"{c}_index\"")
        joins.append(
            f"LEFT JOIN (SELECT l, (row_number() OVER (ORDER BY count(*) DESC, encode(l)) - 1)::DOUBLE AS idx FROM "
            f"(SELECT coalesce(\"{c}\", 'UNKNOWN') AS l FROM t) GROUP BY l) d{i} ON coalesce(t.\"{c}\", 'UNKNOWN') = d{i}.l"
        )
    if outliers:
        terms = []
        for c in numeric:
            q = con.execute(
                f"SELECT max(CASE WHEN rn = ceil(0.25 * k) THEN v END), max(CASE WHEN rn = ceil(0.75 * k) THEN v END) FROM "
                f"(SELECT v, row_number() OVER (ORDER BY v) rn, count(*) OVER () k FROM (SELECT {filled(c)} AS v FROM t) WHERE v IS NOT NULL)"
            ).fetchone()
            if q[0] is None:
                continue
            lo, hi = q[0] - 1.5 * (q[1] - q[0]), q[1] + 1.5 * (q[1] - q[0])
            terms.append(f"CASE WHEN {filled(c)} < {lo!r} OR {filled(c)} > {hi!r} THEN 1 ELSE 0 END")
        select.append(f"({' + '.join(terms) or '0'})::INTEGER AS total_outliers")
    for c in numeric:
        s = con.execute(f"SELECT stddev_samp({filled(c)}) FROM t").fetchone()[0]
        if s is not None and s == 0:
            continue
        z = "NULL::DOUBLE" if s is None or means[c] is None else f"({filled(c)} - {means[c]!r}) / {s!r}"
        select.append(f'{z} AS "{c}_normalized"')
    sql = f"SELECT {', '.join(select)} FROM t {' '.join(joins)}"
    return sql, [d[0] for d in con.execute(f"DESCRIBE {sql}").fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table,job,outliers",
    [
        ("seq_reads", jobs.reads_auto_clean, True),
        ("seq_reads", jobs.reads_auto_basic_clean, False),
        ("plate_wells", jobs.plate_wells_auto_clean, True),
    ],
)
def test_auto_matches_duckdb(spark, data_dir, scale, table, job, outliers):
    root = f"{data_dir}/{scale}"
    con = _con(root, table)
    sql, columns = auto_sql(con, outliers)
    got = job(spark, root)
    assert got.columns == columns
    assert_same_rows(got.collect(), con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_transformation_matches_duckdb(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = _con(root, "plate_wells")
    extra = []
    for c in ("temperature_c", "absorbance", "cell_count"):
        low = con.execute(f"SELECT min({_present(c, 'DOUBLE' if c != 'cell_count' else 'INTEGER')}) FROM t").fetchone()[0]
        if low is not None and low > 0:
            p = _present(c, "DOUBLE" if c != "cell_count" else "INTEGER")
            extra.append(f'ln({p} + 1) AS "{c}_log"')
    sql = "SELECT * " + ("," + ", ".join(extra) if extra else "") + " FROM t"
    got = jobs.plate_wells_log_transformation(spark, root)
    assert got.columns == [d[0] for d in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert_same_rows(got.collect(), con.execute(sql).fetchall())
