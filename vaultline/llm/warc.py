"""Web archives: WARC files, and an index of their captures in global order."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.shared_files import memory_mapped, write_file
from vaultline.session import materialize, scratch_path

#: Smaller payloads are stored each time they occur.
LEAST_SHARED = 1000
#: Compressed bytes after which a task starts a new archive, and index entries that one task merges.
FILE_BYTES, MERGED_ROWS = 32_000_000, 500_000
RECORD = "<urn:x-capture:{}>"
ENTRY = "url_key string, captured_at string, id long, path string, offset long, length long"
ARROW = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("id", pa.int64()), ("path", pa.string()),
                   ("offset", pa.int64()), ("length", pa.int64())])
FOUND = pa.schema([("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("url_key", pa.string()),
                   ("captured_at", pa.string()), ("position", pa.int64())])


def url_key(url: str | None) -> str:
    """A URL as a sort key: host labels from the top domain down, then path and query; no scheme, ``www`` or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL by the rules, such as an unclosed bracket
        return quote(url, safe="/:?=&%")
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{','.join(reversed(labels))}{port})" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def warc_record(key: int, url: str | None, captured_at: str, payload: bytes, digest: str, original: int | None) -> bytes:
    """One gzip member holding a response, or a revisit without payload that points at ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {RECORD.format(key)}",
        f"WARC-Date: {captured_at}", f"WARC-Target-URI: {quote(url or '', safe='/:?=&%#+,;@!$()*~[]')}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {RECORD.format(original)}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers of a record, the length of the payload it stands for, and the payload it holds."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there, so the next entry is found by replaying one path from leaf to root:
    one comparison per level.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    n = len(sources)

    def before(a: int, b: int) -> bool:
        """An ended run loses against every other."""
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + n) // 2
        while node:
            if before(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str,
                   captured_at: dt.datetime | None = None) -> DataFrame:
    """Write a record per page; returns the index entries, each archive's in order of URL key, time and id.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the page with the largest id holds the payload.
    """
    stamp = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    shared = materialize(
        rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "shared",
    )
    marked = rows.join(shared, "digest", "left").select(
        "id", "url", "payload", "digest", F.expr("nullif(original, id)").alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, entries, size = [], [], 0

        def close() -> pa.RecordBatch:
            path = write_file(folder, "capture", *records)
            run = [dict(zip(ARROW.names, (*e[:3], path, *e[3:]))) for e in sorted(entries)]
            return pa.RecordBatch.from_pylist(run, ARROW)

        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                key, url, content, digest, original = page
                records.append(warc_record(key, url, stamp, content, digest, original))
                entries.append((url_key(url), stamp, key, size, len(records[-1])))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield close()
                    records, entries, size = [], [], 0
        if entries:
            yield close()

    return materialize(marked.mapInArrow(write, ENTRY), "index")


def merge_index(entries: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and id, with a ``position`` that ascends in this order.

    Ranges of the order are dealt over the cluster, by all three columns, so a URL captured very often is split too.
    Each task merges the parts of all archives' runs that fall into its range.
    """
    tasks = max(1, -(-entries.count() // MERGED_ROWS))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(entry[3], []).append(entry)
        for run in runs.values():
            run.sort()  # a shuffle may deliver pieces of a run out of turn
        rows = list(merge_runs(list(runs.values())))
        for start in range(0, len(rows), 10_000):
            columns = zip(*rows[start : start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ARROW.types)], schema=ARROW)

    merged = entries.repartitionByRange(tasks, "url_key", "captured_at", "id").mapInArrow(merge, ENTRY)
    return materialize(merged.withColumn("position", F.monotonically_increasing_id()), "captures")


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record from its archive; each archive is read once, from front to back."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, data = None, memoryview(b"")
        for batch in batches:
            rows = []
            for key, at, _, path, offset, length, position in zip(*(column.to_pylist() for column in batch.columns)):
                if path != opened:
                    opened, data = path, memory_mapped(folder, path)
                headers, size, payload = read_record(data[offset : offset + length])
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                own, other = (re.search(r"-?\d+", headers.get(h, "")) for h in ("WARC-Record-ID", "WARC-Refers-To"))
                rows.append((int(own[0]), size, digest, headers["WARC-Type"], int(other[0]) if other else None, key, at, position))
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in rows], FOUND)

    schema = ("id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, "
              "captured_at string, position long")
    return index.repartition("path").sortWithinPartitions("path", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  captured_at: dt.datetime | None = None, folder: str | None = None) -> DataFrame:
    """Archive every page, index the captures in global order, and read them back through the index.

    ``captured_at`` defaults to the time of the call, ``folder`` to a new one in the shared scratch folder.  A NULL
    page has an empty payload, a NULL URL an empty target; rows with a NULL id are left out; rows with equal ids are
    archived one by one; other columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, payload_bytes, payload_digest`` (SHA-1)``, record_type`` (response or revisit)``, refers_to``
    (the page that holds a revisit's payload)``, url_key, captured_at, position`` (ascends with URL key, time and id).
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    index = merge_index(write_archives(pages, folder, id_col, url_col, html_col, captured_at))
    return read_captures(index, folder).withColumnRenamed("id", id_col)
