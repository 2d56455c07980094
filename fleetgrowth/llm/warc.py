"""Web archives: writing pages as WARC records, normalising whole-file gzip, reading by offset.

Spark's text writer gives archives that are one gzip stream each, as many
crawlers leave them: to read one record, all before it must be inflated.  The
normaliser inflates such a stream once, writes every record as a gzip member of
its own, and leaves an index of offsets beside the archive, so that any record
can then be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrowth.session import new_run_folder

BREAK = "\r\n"
RECORD_END = 2 * BREAK
READ_BYTES = 1 << 20
INDEX = "archive string, offset long, length long, record_id string, record_type string"
PAGE_RECORDS = "page_id {kind}, payload_bytes long, payload_digest string, record_type string, refers_to {kind}"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers give it: twenty bits are five hex and four base-32 digits."""
    digest = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, least_bytes: int = 0, html: str = "html", key: str = "page_id") -> DataFrame:
    """``key``, ``url``, ``payload`` and ``first``: of pages with equal payloads, the smallest key.

    Payloads below ``least_bytes`` are not looked up; their ``first`` is their own key.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long_enough = F.octet_length("payload") >= least_bytes
    several = rows.where(long_enough).groupBy("digest").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(several.select("digest", "least"), "digest", "left")
    return joined.select("key", "url", "payload", F.coalesce("least", "key").alias("first"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``with_first_copies`` to ``folder``: a response, or a revisit of its first copy.

    A revisit carries the headers of its response and no payload.
    """
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    size = F.octet_length("payload").cast("string")
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    revisit = ~F.col("key").eqNullSafe(F.col("first"))
    http = text("HTTP/1.1 200 OK", BREAK, "Content-Type: text/html; charset=utf-8", BREAK, "Content-Length: ", size, RECORD_END)
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20]", "")
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = text(
        *("WARC/1.1", BREAK, "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), BREAK),
        *("WARC-Record-ID: <urn:page:", name("key"), ">", BREAK, "WARC-Date: ", date, BREAK),
        F.when(url.isNull(), "").otherwise(text("WARC-Target-URI: ", url, BREAK)),
        F.when(revisit, text("WARC-Refers-To: <urn:page:", name("first"), ">", BREAK)).otherwise(""),
        *("WARC-Payload-Digest: sha1:", base32_sha1(F.col("payload")), BREAK),
        *("Content-Type: application/http; msgtype=response", BREAK),
        *("Content-Length: ", F.octet_length("block").cast("string"), RECORD_END, F.col("block")),
    )
    records = pages.withColumn("block", block).select(record.alias("record"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the line before them."""
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines)}


def records_in(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a WARC file from its compressed bytes, in one gzip stream or several."""
    inflater, rest, end = zlib.decompressobj(31), bytearray(), RECORD_END.encode()
    wanted = 0
    for chunk in chunks:
        while chunk:
            rest += inflater.decompress(chunk)
            chunk = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
            while len(rest) >= max(wanted, 1):
                if not wanted:
                    head = rest.find(end)
                    if head < 0:
                        break
                    wanted = head + 2 * len(end) + int(headers_of(bytes(rest[:head]))["content-length"])
                    continue
                yield bytes(rest[:wanted])
                del rest[:wanted]
                wanted = 0
    if rest:
        raise ValueError("the archive ends inside a record")


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def archive_names(spark: SparkSession, folder: str) -> DataFrame:
    """``name`` of every ``.gz`` archive in ``folder``, each in a partition of its own, as short names would else share one."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    names = files.select(F.element_at(F.split("path", "/"), -1).alias("name"))
    return names.repartitionByRange(max(names.count(), 1), "name")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every ``.gz`` archive below ``source`` into ``target`` with a gzip member per record.

    Returns the index of all records: ``archive``, ``offset``, ``length``,
    ``record_id`` and ``record_type``.  It is also written beside each archive,
    as JSON lines in a file named like it with ``.index`` behind.  An archive is
    read and written as a stream.  It appears under its name only when it is
    whole, so a task that is run again does no harm.
    """
    names = archive_names(spark, source)

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (store, origin), (_, goal) = _store(source), _store(target)
        for name in (n for frame in frames for n in frame["name"]):
            attempt = f"{goal}/.{name}-{uuid.uuid4().hex}"
            lines, offset = [], 0
            with store.open_input_stream(f"{origin}/{name}", compression=None) as old, store.open_output_stream(attempt, compression=None) as new:
                for record in records_in(iter(lambda: old.read(READ_BYTES), b"")):
                    fields = headers_of(record[: record.find(RECORD_END.encode())])
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    new.write(member)
                    entry = {"archive": name, "offset": offset, "length": len(member)}
                    lines.append(json.dumps(entry | {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"]}))
                    offset += len(member)
            with store.open_output_stream(f"{attempt}.index", compression=None) as index:
                index.write("".join(line + "\n" for line in lines).encode())
            store.move(attempt, f"{goal}/{name}")
            store.move(f"{attempt}.index", f"{goal}/{name}.index")
            yield pd.DataFrame({"records": [len(lines)]})

    store, goal = _store(target)
    store.create_dir(goal, recursive=True)
    if not names.mapInPandas(rewrite, "records long").agg(F.sum("records")).first()[0]:
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index").json(target)


def read_records(index: DataFrame, folder: str, kind: str = "long") -> DataFrame:
    """The pages of the records that ``index`` lists, each read at its offset.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  The digest of a stored payload is worked out again and
    must be the recorded one; a revisit has the size and digest of its response.
    """

    def pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _store(folder)
        number = lambda field: field.removeprefix("<urn:page:").removesuffix(">") or None
        for frame in frames:
            out = []
            for name, own in frame.groupby("archive"):
                with store.open_input_file(f"{place}/{name}") as archive:
                    for offset, length in zip(own["offset"].tolist(), own["length"].tolist()):
                        archive.seek(offset)
                        record = zlib.decompress(archive.read(length), 31)
                        head, _, rest = record.partition(RECORD_END.encode())
                        http, _, payload = rest.partition(RECORD_END.encode())
                        fields, size = headers_of(head), int(headers_of(http)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response":
                            if base64.b32encode(hashlib.sha1(payload[:size]).digest()).decode() != digest:
                                raise ValueError(f"record {fields['warc-record-id']} is damaged")
                        out.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"], number(fields.get("warc-refers-to", ""))))
            yield pd.DataFrame(out, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = index.mapInPandas(pages, PAGE_RECORDS.format(kind="string"))
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def archived_pages(pages: DataFrame, least_bytes: int = 0, html: str = "html", key: str = "page_id") -> DataFrame:
    """Write ``pages`` as archives, normalise them, and read every record back.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest key is a response and the others revisit it.  Null html is an
    empty payload, a null url is left out, rows that repeat the smallest key are
    all responses, and a null key stays null.
    """
    spark = pages.sparkSession
    raw, whole = new_run_folder(spark, "archives"), new_run_folder(spark, "archives")
    write_archives(with_first_copies(pages, least_bytes, html, key), raw)
    return read_records(normalise_archives(spark, raw, whole), whole, pages.schema[key].dataType.simpleString())
