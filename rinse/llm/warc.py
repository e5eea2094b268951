"""Web archives (WARC) of crawled pages, and the index of their captures in global order.

Archives are written and read where their rows are. Reading one gives a run of
captures sorted by address and time; for every range of addresses, a loser tree
merges the runs into capture histories.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.operators.dictionary import broadcast_limit
from rinse.session import materialize

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, file string, offset bigint"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    # 40 bits at a time: ten hexadecimal digits are eight digits of base 32.
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str | None) -> str:
    """Sort key of an address: host parts from the last to the first, then path and query."""
    host, mark, rest = re.match(r"(?s)([^/?#]*)([/?]?)([^#]*)", (url or "").partition("://")[2]).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + mark + rest


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value. White space is escaped."""
    for blank in "\t\n\r ":
        value = F.replace(value, F.lit(blank), F.lit(f"%{ord(blank):02X}"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str, file_bytes: int = 16 << 20) -> None:
    """Write one WARC/1.1 record for each row of ``pages`` (page_id, url, html) as files below ``path``.

    Of equal payloads, the one with the smallest ``page_id`` becomes a response
    and the others revisit it. A NULL page has an empty payload; rows with a NULL
    id revisit an equal payload that has one. Files hold about ``file_bytes``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    by_digest = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"), F.sum(F.octet_length("payload")).alias("bytes"))
    by_digest = materialize(by_digest)
    size = by_digest.agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("rows"), F.count_if(F.col("copies") > 1).alias("repeated")).first()
    repeated = by_digest.where("copies > 1").select("digest", "first_id")
    # 60 bytes for each repeated payload; beyond the session's limit Spark shuffles both sides.
    limit = broadcast_limit(spark)
    rows = rows.join(F.broadcast(repeated) if size["repeated"] * 60 <= limit else repeated, "digest", "left")

    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(_HTTP), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _header("WARC-Profile", F.when(revisit, _PROFILE)),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    mean = (size["bytes"] or 0) // max(size["rows"] or 0, 1) + 600
    # The text writer ends every row with the two line breaks that end a record.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(file_bytes // mean, 1)).text(path)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of every record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start, size = end + 4, int(headers["Content-Length"])
        yield at, headers, archive[start : start + size]
        at = start + size + 4


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _capture(file: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{file}: the record at {offset} doesn't have the digest it states")
    url = headers.get("WARC-Target-URI")
    return (
        url_key(url), headers["WARC-Date"], _page_id(headers["WARC-Record-ID"]), url, headers["WARC-Type"], _page_id(headers.get("WARC-Refers-To")),
        digest, int(http.rpartition(b": ")[2]), file, offset,
    )


def _order(capture: tuple) -> tuple:
    return (capture[0], capture[1], capture[2] is None, capture[2] or 0, capture[8], capture[9])


def merge_runs(runs: Iterable[Iterable[tuple]], order=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the top."""
    sources = [iter(r) for r in runs]
    k = len(sources)
    if not k:
        return
    heads = [next(s, None) for s in sources]
    keys = [None if h is None else order(h) for h in heads]

    def before(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or keys[a] < keys[b])

    winner, loser = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if before(a, b) else (b, a)
    top = winner[1]
    while heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        keys[top] = None if heads[top] is None else order(heads[top])
        node = (top + k) // 2
        while node:
            if before(loser[node], top):
                top, loser[node] = loser[node], top
            node //= 2


def capture_histories(spark: SparkSession, path: str, range_rows: int = 50_000) -> DataFrame:
    """Every capture in the archives below ``path``, in order of ``stretch`` and ``place``: by address, then time, then id.

    Stretches of about ``range_rows`` captures are bounded by a sample of the
    captures, ids included, so that an address with very many captures is merged
    by several tasks. Payloads are checked against their digests.
    """
    names = [f.split()[0] for f in CAPTURE.split(", ")]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for file, archive in zip(files["path"], files["content"]):
                run = sorted((_capture(file, *record) for record in read_records(archive)), key=_order)
                yield pd.DataFrame(run, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    captures = materialize(archives.mapInPandas(runs, CAPTURE))
    count = captures.count()
    step = max(range_rows // 50, 1)
    sample = captures.where(F.pmod(F.xxhash64("file", "offset"), F.lit(step)) == 0).select(*names)
    marks = sorted(_order(tuple(r)) for r in sample.collect()) if count > range_rows else []
    bounds = marks[50::50]

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            captures = rows.astype({"page_id": object, "refers_to": object}).where(rows.notna(), None)
            yield rows.assign(stretch=[bisect_right(bounds, _order(c)) for c in captures.itertuples(index=False, name=None)])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows[names].astype({"page_id": object, "refers_to": object}).where(rows[names].notna(), None)
        # The shuffle may have mixed a run's rows; sorting one that is in order takes a single pass.
        runs = [sorted(run.itertuples(index=False, name=None), key=_order) for _, run in whole.groupby("file", sort=False)]
        merged = pd.DataFrame(list(merge_runs(runs)), columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
        return merged.assign(stretch=rows["stretch"].iloc[0], place=range(len(merged)))

    placed = captures.mapInPandas(stretches, f"{CAPTURE}, stretch bigint")
    return placed.groupBy("stretch").applyInPandas(merge, f"{CAPTURE}, stretch bigint, place bigint")
