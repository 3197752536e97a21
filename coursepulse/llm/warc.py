"""Write pages as WARC archives and read them back, long records cut into segments and put together again.

A page becomes a ``response`` record that holds the HTTP answer in chunked
transfer coding. Blocks longer than a segment go on in ``continuation``
records. A page whose payload another page has already is a ``revisit`` record
that refers to the first of them and carries no payload.

Reading collects the segments of a record by the id of its first one, orders
them by number, checks that none is missing and that their lengths add up, and
decodes the chunks. Records in one piece, nearly all, are never shuffled.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.frames import bound_batches, utf8

CHUNK_BYTES = 16 << 10
SEGMENT_BYTES = 64 << 10
RECORDS_PER_FILE = 1000
"""With segments of 64 KB, an archive holds at most 64 MB before compression."""
END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC digests are written."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: str, size: int) -> str:
    """SQL for the array of runs of ``size`` bytes of ``data``; no bytes make no runs."""
    return (f"transform(filter(sequence(0, octet_length({data}), {size}), i -> i < octet_length({data})),"
            f" i -> substring({data}, i + 1, {size}))")


def _fields(**fields: Column) -> Column:
    """Header lines of a record; those with a null value are left out."""
    return F.concat_ws("", *[F.concat(F.lit(k.replace("_", "-") + ": "), v.cast("string"), F.lit(END)) for k, v in fields.items()])


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               min_revisit_bytes: int = 0) -> None:
    """Write one record for each page to gzip-compressed archives in the new folder ``path``.

    A null payload is empty. Of pages with equal payloads of ``min_revisit_bytes``
    or more, the one with the least id is the response and the others revisit it.
    Rows equal in id and payload are one page. A page without an id is always a
    response of its own payload, and no page refers to it. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
                        utf8(html_col).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).dropDuplicates(["id", "digest"])
    short = pages.select(F.col(id_col).alias("of"), utf8(html_col).alias("payload")).where(
        F.col("of").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes)
    ).select("of", base32_sha1(F.col("payload")).alias("sha"))
    firsts = short.groupBy(F.col("sha").alias("shared")).agg(F.min("of").alias("first"), F.max("of").alias("last"))
    repeats = short.join(firsts.where("first < last"), F.col("sha") == F.col("shared")).where("of > first").select(
        "of", "sha", "first").distinct()
    told = rows.join(repeats, (F.col("id") == F.col("of")) & (F.col("digest") == F.col("sha")), "left")

    name = lambda page, digest: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))
    crlf, ends = F.lit(END).cast("binary"), F.lit(f"0{END}{END}").cast("binary")
    revisit = F.col("first").isNotNull()
    chunked = F.expr(f"transform({_pieces('payload', CHUNK_BYTES)}, c -> concat(cast(concat(hex(octet_length(c)), '\\r\\n') as binary), c, cast('\\r\\n' as binary)))")
    answer = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}")
    told = told.withColumn("chunks", F.when(revisit, F.array().cast("array<binary>")).otherwise(F.array_append(chunked, ends)))
    told = told.select(
        "id", "url", "digest", "first", name(F.col("id"), F.col("digest")).alias("name"),
        F.concat(
            F.when(revisit, F.concat(answer, F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END)))
            .otherwise(F.concat(answer, F.lit(f"Transfer-Encoding: chunked{END}"))).cast("binary"),
            crlf, F.array_join(F.col("chunks").cast("array<string>"), "").cast("binary"),
        ).alias("block"),
    )
    parts = told.select("*", F.posexplode(F.expr(_pieces("block", SEGMENT_BYTES))).alias("at", "part"),
                        F.octet_length("block").alias("total"))
    first, many, last = F.col("at") == 0, F.col("total") > SEGMENT_BYTES, (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    head = F.concat(F.lit(f"WARC/1.1{END}"), _fields(
        WARC_Type=F.when(~first, "continuation").when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=F.when(first, F.col("name")).otherwise(F.concat(F.expr("rtrim('>', name)"), F.lit("#"), F.col("at") + 1, F.lit(">"))),
        WARC_Date=F.lit("1970-01-01T00:00:00Z"),
        WARC_Target_URI=F.col("url"),
        WARC_Page=F.when(first, F.col("id")),
        WARC_Payload_Digest=F.when(first, F.concat(F.lit("sha1:"), F.col("digest"))),
        WARC_Refers_To=F.when(first & revisit, name(F.col("first"), F.col("digest"))),
        WARC_Profile=F.when(first & revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Segment_Number=F.when(many, F.col("at") + 1),
        WARC_Segment_Origin_ID=F.when(~first, F.col("name")),
        WARC_Segment_Total_Length=F.when(many & last, F.col("total")),
        Content_Type=F.when(first, F.lit("application/http; msgtype=response")),
        Content_Length=F.octet_length("part"),
    ), F.lit(END))
    parts.select(F.concat(head.cast("binary"), "part").cast("string").alias("value")).write.option(
        "lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def header_fields(lines: list[str]) -> dict[str, str]:
    """Header lines by name in lower case; names are written in any letter case, with or without space after the colon."""
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split(END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = header_fields(lines[1:])
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4 : at]
        at += 4


def decode_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
        if len(out[-1]) != size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is cut short")


def read_answer(parts: list[bytes], numbers: list[int], total: int | None) -> tuple[bytes | None, int | None]:
    """Payload of a record's segments, and its length; None for both if a segment is missing or the body is cut short."""
    block = b"".join(parts)
    if numbers != list(range(1, len(numbers) + 1)) or total is not None and total != len(block) or len(parts) > 1 and total is None:
        return None, None
    head, _, body = block.partition(b"\r\n\r\n")
    fields = header_fields(head.decode("utf-8", "replace").split(END)[1:])
    if fields.get("transfer-encoding", "").lower() == "chunked":
        try:
            body = decode_chunks(body)
        except ValueError:
            return None, None
        return body, len(body)
    return body, int(fields.get("content-length", len(body)))


SEGMENTS = ("name string, number int, total long, type string, page string, refers string, digest string, url string,"
            " part binary")


def _segments(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for contents in files:
        for packed in contents["content"]:
            rows = []
            for f, block in parse_records(gzip.decompress(packed)):
                rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 0)),
                             int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
                             f["warc-type"].lower(), f.get("warc-page"), f.get("warc-refers-to"), f.get("warc-payload-digest"),
                             f.get("warc-target-uri"), block))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")]).astype({"total": "Int64"})


def _answers(parts: pd.Series, numbers: pd.Series, totals: pd.Series) -> pd.DataFrame:
    read = [read_answer(list(p), list(n), None if pd.isna(t) else int(t)) for p, n, t in zip(parts, numbers, totals)]
    return pd.DataFrame({"payload": [r[0] for r in read], "length": pd.array([r[1] for r in read], "Int64")})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``page, url, payload, payload_bytes, payload_digest, record_type, refers_to`` for each record under ``path``.

    ``page`` and ``refers_to`` are page ids as text. Length and digest are those
    of the whole payload; a revisit has no payload of its own and takes them
    from its headers. They are null for a record that misses a segment or
    whose chunks are cut short.
    """
    bound_batches(spark)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInPandas(
        _segments, SEGMENTS)
    kept = ["type", "page", "refers", "digest", "url"]
    whole = found.where("number = 0").select(*kept, F.array("part").alias("parts"), F.array(F.lit(1)).alias("numbers"), "total")
    joined = found.where("number > 0").groupBy("name").agg(
        *[F.min(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in kept],
        F.array_sort(F.collect_list(F.struct("number", "part"))).alias("all"), F.max("total").alias("total"),
    ).select(*kept, F.col("all.part").alias("parts"), F.col("all.number").alias("numbers"), "total")
    answer = F.pandas_udf(_answers, "payload binary, length long")
    read = whole.unionByName(joined).withColumn("answer", answer("parts", "numbers", "total"))
    revisit = F.col("type") == "revisit"
    return read.select(
        "page", "url", F.when(~revisit, F.col("answer.payload")).alias("payload"),
        F.col("answer.length").alias("payload_bytes"),
        F.when(revisit, F.expr("substring(digest, 6)")).otherwise(base32_sha1(F.col("answer.payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"), F.regexp_extract("refers", "<urn:page:(.*):", 1).alias("refers_to"),
    )
