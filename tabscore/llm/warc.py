"""WARC archives of web pages: writing with revisits, and reading that trusts no magic word.

Archives are plain WARC/1.1 files that Spark reads in splits. A reader that starts in the
middle of a file can only look for the text that opens a record, and a page may hold that
text too (a page about archives does). So every place that looks like a record is a
candidate, and its Content-Length says where the next record must start. Only candidates
on the chain of these links from the start of the file are records:

* where every candidate of a file links to the next one, the chain is complete as it is;
* in the other files, links are followed by pointer jumping: each round doubles the length
  of the links, so a million records take twenty rounds.

Candidates off the chain are part of the payload that holds them, and go back into it.

Defined results: a null payload is written as an empty one. Control characters are removed
from URLs; a null or empty URL is replaced by the record's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.sources.tables import read_table

# Opens every record. Splits are cut at this text and not at the blank line before it too:
# a separator that can overlap itself gets lost where it lies across two splits.
_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1: five hexadecimal digits at a time are four digits in base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *_HEX_BASE32)


def first_copies(pages: DataFrame, id_col: str, payload_col: str, at_least: int = 0) -> DataFrame:
    """``(id, refers_to)`` of the pages whose payload a page with a smaller id has too."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digests = (pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"),
                            F.octet_length(payload).alias("n")).filter(F.col("n") >= at_least))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return (digests.select("id", "digest").join(first.filter("n > 1").drop("n"), "digest")
            .filter("id <> refers_to").select("id", "refers_to"))


def _record_id(id_column: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), id_column.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", at_least: int = 0) -> None:
    """Write one record per page to WARC files in the new folder ``path``, a file per task.

    Of equal payloads of ``at_least`` bytes the page with the smallest id is a response
    record, the others are revisit records that refer to it and hold no payload.
    """
    scratch = Scratch(pages.sparkSession, "first_copies")
    revisits = scratch.save(first_copies(pages, id_col, payload_col, at_least), "revisits")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
            .join(revisits, "id", "left"))
    revisit = F.col("refers_to").isNotNull()
    stored = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    body = F.concat(F.lit(_HTTP + _END), stored)
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    fields = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(url != "", url).otherwise(F.concat(F.lit("urn:page:"), F.col("id").cast("string")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("payload").cast("binary")))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null fields are left out
    record = F.concat(F.lit(_VERSION), F.concat_ws("\r\n", *lines), F.lit(_END), body)
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each place that looks like the start of a record, in file order.

    A file's first row is what stands before its first record: nothing.
    """
    text = spark.read.option("lineSep", _VERSION).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       F.monotonically_increasing_id().alias("no"), "value")


def _placed(candidates: DataFrame, length: Column) -> DataFrame:
    """Add ``start``, the place in the file, by adding up lengths before and within each split."""
    length = length + F.lit(len(_VERSION))
    splits = candidates.groupBy("file", "split").agg(F.sum(length).alias("all"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, 0)
    bases = splits.select("file", "split", (F.sum("all").over(before) - F.col("all")).alias("base"))
    inside = Window.partitionBy("file", "split").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    return candidates.join(bases, ["file", "split"]).withColumn(
        "start", F.col("base") + F.sum(length).over(inside) - length).drop("base")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _parsed(candidates: DataFrame) -> DataFrame:
    """Replace ``value`` by header fields, payload size and digest, and ``step``: how far
    behind this candidate's start the next record starts, if this is a record."""
    split = candidates.withColumn("head", F.substring_index("value", _END, 1)).withColumn(
        "http", F.substring_index(F.expr(f"substring(value, char_length(head) + {len(_END) + 1})"), _END, 1))
    body_at = F.octet_length("head") + len(_END)
    payload_at = body_at + F.octet_length("http") + len(_END)
    length = _field("Content-Length").try_cast("bigint")
    payload = F.substring(F.col("value").cast("binary"), payload_at + 1, (body_at + length - payload_at).cast("int"))
    return split.select(
        *[c for c in candidates.columns if c != "value"], F.octet_length("value").alias("bytes"),
        (body_at + length + len(_END + _VERSION)).alias("step"), _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Type").alias("record_type"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Refers-To").alias("refers_to"), _field("WARC-Payload-Digest").alias("stated_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), payload_digest(payload).alias("digest"))


def _reachable(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(file, start)`` of the candidates on the chain from each file's start, by pointer jumping."""
    reached = links.filter(F.col("start") == len(_VERSION)).select("file", "start")
    links = links.filter("next is not null").select("file", "start", "next")
    before, count = 0, reached.count()
    while count > before:
        reached = scratch.save(
            reached.unionByName(reached.join(links, ["file", "start"]).select("file", F.col("next").alias("start")))
            .distinct(), "reached")
        further = links.select("file", F.col("start").alias("next"), F.col("next").alias("end"))
        links = scratch.save(links.join(further, ["file", "next"]).select(
            "file", "start", F.col("end").alias("next")), "links")
        before, count = count, reached.count()
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``: ``record_id, record_type, url,
    refers_to, stated_digest``, and ``payload_bytes`` and ``digest`` of the payload found."""
    scratch = Scratch(spark, "read_archives")
    found = scratch.save(_parsed(_candidates(spark, path)), "candidates")
    fields = found.columns[found.columns.index("record_id"):]
    # In a complete chain, all but the empty first row link to what follows them.
    follows = F.coalesce(F.col("step") == F.col("bytes") + len(_VERSION), F.lit(False))
    broken = scratch.save(
        found.groupBy("file").agg(F.count_if(~follows).alias("others"),
                                  F.min_by("bytes", F.struct("split", "no")).alias("first"))
        .filter("others <> 1 or first <> 0").select("file"), "broken")
    if broken.isEmpty():
        return found.filter("bytes > 0").select(*fields)

    loose = _placed(found.join(broken, "file"), F.col("bytes")).withColumn("next", F.col("start") + F.col("step"))
    loose = scratch.save(loose, "loose")
    records = scratch.save(loose.join(_reachable(loose, scratch), ["file", "start"]), "records")
    # Records whose payload looked like further records: put their parts together again.
    torn = F.col("step") > F.col("bytes") + len(_VERSION)
    to_here = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    whole = (_placed(_candidates(spark, path).join(broken, "file"), F.octet_length("value"))
             .join(records.select("file", "start", F.col("start").alias("own"), torn.alias("torn")),
                   ["file", "start"], "left")
             .withColumn("torn", F.last("torn", ignorenulls=True).over(to_here))
             .withColumn("own", F.last("own", ignorenulls=True).over(to_here)).filter("torn")
             .groupBy("file", "own").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
             .select(F.array_join("parts.value", _VERSION).alias("value")))
    return (found.filter("bytes > 0").join(broken, "file", "left_anti").select(*fields)
            .unionByName(records.filter(~torn).select(*fields)).unionByName(_parsed(whole).select(*fields)))


def archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back, and report each page's record."""
    path = Scratch(spark, "warc").path("archives")
    write_archives(read_table(spark, table_dir, "pages"), path)
    page = r":(-?\d+)>$"
    records = read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("bigint").alias("page_id"), "payload_bytes", "digest",
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"))
    # A revisit's payload is the one of the response that it refers to.
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "digest")
    revisits = (records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
                .join(payloads, "refers_to", "left"))
    return responses.unionByName(revisits.select(*responses.columns)).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
