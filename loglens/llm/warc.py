"""Web archives with deduplicated payloads, and one index over all of them in URL order."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hash_arrays import file_system
from loglens.llm.storage import stored
from loglens.sources.workspace import run_dir

INDEX = "url_key string, captured string, page_id long, run string, place int, file string, offset long, length long"
KEY = ["url_key", "captured", "page_id", "run", "place"]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that the pages of a domain sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
    except ValueError:  # a broken address sorts as it is
        return (url or "").strip().lower()
    host = ",".join(reversed((parts.netloc.removeprefix("www.")).split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One gzip member: a response, or a revisit that has the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = refers_to is not None
    block = http if again else http + payload
    target = "".join(c for c in url or "" if c.isprintable())
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": captured,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-Id": "" if page_id is None else page_id,
    }
    if again:
        fields |= {"WARC-Profile": PROFILE, "Refers-To-Page-Id": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, bytes and digest of its full payload, record type, and the page it refers to."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id = int(fields["Page-Id"]) if fields["Page-Id"] else None
    if fields["WARC-Type"] == "response":
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    full = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return page_id, full, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", int(fields["Refers-To-Page-Id"])


def first_captures(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload one with a smaller id has, too."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    digests = stored(digests, "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first.drop("n"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _stamp(micros: int) -> str:
    """Microseconds since 1970 as a UTC time; all have one length, so they sort as text."""
    return (datetime(1970, 1, 1) + timedelta(microseconds=micros)).isoformat(timespec="microseconds") + "Z"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, time_column: str | None = None) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC files and return their index.

    Each task writes one file to ``folder``, which all executors must reach, and the
    index of its captures sorted by URL key, time and page: a run.  Of pages with equal
    payloads of at least ``min_bytes``, that with the smallest ``page_id`` is a response and
    the others revisit it.  NULL payloads are empty; pages without an id are responses.
    ``time_column`` names the timestamps of capture; without one, or where it is NULL, the
    time of writing counts.
    """
    again = first_captures(pages, min_bytes)
    same = (F.col("p.page_id") == F.col("a.page_id")) & (F.sha2("p.html", 256) == F.col("a.digest"))
    now = int(datetime.now(timezone.utc).timestamp()) * 1_000_000
    micros = F.coalesce(F.unix_micros(F.col(f"p.`{time_column}`").cast("timestamp")), F.lit(now)) if time_column else F.lit(now)
    captures = pages.alias("p").join(again.alias("a"), same, "left").select("p.page_id", "p.url", "p.html", "a.refers_to", micros.alias("micros"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = file_system(folder)
        fs.create_dir(path, recursive=True)
        run, rows, offset = uuid.uuid4().hex, [], 0
        name = f"{path}/{run}.warc.gz"  # new for every attempt, so a lost task leaves no half-written one in use
        with fs.open_output_stream(name, compression=None) as out:
            for b in batches:
                for page_id, url, html, refers_to, micros in zip(b["page_id"], b["url"], b["html"], b["refers_to"], b["micros"]):
                    captured = _stamp(int(micros))
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    data = _record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, captured)
                    out.write(data)
                    rows.append((url_key(url), captured, page_id, name, offset, len(data)))
                    offset += len(data)
        rows.sort(key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
        index = pd.DataFrame(rows, columns=["url_key", "captured", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        index.insert(3, "run", run)
        index.insert(4, "place", range(len(index)))
        yield index

    return stored(captures.mapInPandas(write, INDEX), "capture-runs")


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node holds the run that lost there, so that after the winner has moved on,
    only the nodes between its leaf and the root are played again.
    """
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    k = len(sources)
    wins = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """The runs of all archives as one index in the order of URL key, time and page.

    Every task gets one range of keys, also of a single URL with many captures, and merges
    the parts of the runs that lie in it.
    """
    ranges = runs.repartitionByRange(*KEY).sortWithinPartitions("run", "place")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=[c.split()[0] for c in INDEX.split(", ")]), *batches])
        rows["page_id"] = rows["page_id"].astype("Float64").astype("Int64") if rows["page_id"].isna().any() else rows["page_id"]
        key = lambda r: (r.url_key, r.captured, not pd.isna(r.page_id), 0 if pd.isna(r.page_id) else r.page_id, r.run, r.place)
        parts = [((key(r), r) for r in part.itertuples(index=False)) for _, part in rows.groupby("run", sort=False)]
        merged = [r for _, r in merge_runs(parts)]
        yield pd.DataFrame(merged, columns=rows.columns)

    return ranges.mapInPandas(merge, INDEX)


def read_captures(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` points to: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for b in batches:
            rows = []
            for name, part in b.groupby("file"):
                fs, path = file_system(name)
                with fs.open_input_file(path) as archive:
                    for offset, length in zip(part["offset"], part["length"]):
                        archive.seek(offset)
                        rows.append(read_record(archive.read(length)))
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.sortWithinPartitions("file", "offset").select("file", "offset", "length").mapInPandas(read, schema)


def archive_pages(pages: DataFrame, min_bytes: int = 100, time_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Archive ``pages`` in the shared folder; return the merged index and the records read back."""
    folder = run_dir(pages.sparkSession, "warc")
    index = stored(merge_index(write_archives(pages, folder, min_bytes, time_column)), "capture-index")
    return index, read_captures(index)
