"""Web pages as deduplicated WARC archives: a page whose payload an earlier page has becomes a revisit record.

Only headers (id, digest, size) are shuffled to find the first page of every
payload.  Records are written by Spark's text writer, with the blank lines that
end a WARC record as line separator, so archives go wherever Spark can write,
and a lost task's files are replaced.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.session import new_work_dir, ship_package

LEAST_BYTES = 100  # smaller payloads are stored again rather than referred to
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column, digest: Column) -> Column:
    """A record's name: a UUID made from the page's id and payload."""
    name = F.sha2(F.concat_ws("/", page.cast("string"), digest), 256)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(``page_id``, ``url``, ``payload``, ``digest``, ``bytes``, ``original``): the page that a revisit refers to, or null.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is the original; rows that repeat its id and payload are
    originals as well, and so are rows with a null id.  A null payload is empty.
    """
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
            .withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload").cast("long")}))
    headers = rows.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that the join with the payloads knows how many revisits there are.
    path = new_work_dir(pages.sparkSession, "revisits")
    headers.join(firsts, "digest").where("page_id != original").select("page_id", "digest", "original").distinct().write.parquet(path)
    return rows.join(pages.sparkSession.read.parquet(path), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, **columns) -> None:
    """Write a response or revisit record for every page into compressed archives below ``path``."""
    rows = with_revisits(pages, **columns)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    again = F.col("original").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("digest")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Refers-To": F.when(again, _record_id(F.col("original"), F.col("digest"))),
        "WARC-Profile": F.when(again, PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null, and so left out, without a value
    (rows.withColumn("block", block)
     .select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "block").alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, compressed or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


COLUMNS = {"page_id": "WARC-Page-ID", "record_type": "WARC-Type", "record_id": "WARC-Record-ID",
           "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI", "stated_digest": "WARC-Payload-Digest"}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for fields, block in records(archive.as_py()):
                payload = block.partition(b"\r\n\r\n")[2]
                rows.append([*map(fields.get, COLUMNS.values()), len(payload), hashlib.sha256(payload).hexdigest()])
            names = [*COLUMNS, "bytes", "digest"]
            kinds = [pa.string()] * len(COLUMNS) + [pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, revisits resolved to the response they refer to.

    Returns ``page_id`` (as text), ``url``, ``record_type``, ``refers_to`` (the
    response's page id, null for responses), and ``payload_bytes`` and
    ``payload_digest`` of the full payload, recomputed from the stored bytes.
    """
    ship_package(spark)
    found = (spark.read.format("binaryFile").load(path).select("content")
             .mapInArrow(_read, ", ".join(f"{c} string" for c in COLUMNS) + ", bytes long, digest string"))
    responses = found.where("record_type = 'response'")
    own = responses.select("page_id", "url", "record_type", F.lit(None).cast("string").alias("refers_to"),
                           F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    originals = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"),
                                 F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest")).dropDuplicates(["refers_to"])
    revisits = (found.where("record_type = 'revisit'").select("page_id", "url", "record_type", "refers_to")
                .join(originals, "refers_to", "left"))
    return own.unionByName(revisits.select("page_id", "url", "record_type", F.col("original").alias("refers_to"),
                                           "payload_bytes", "payload_digest"))
