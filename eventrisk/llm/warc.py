"""Web archives: writing pages as WARC records and reading back only what are true records.

Archives are uncompressed WARC files written and read by Spark's text format, so
they live in any store Spark reaches and large files are scanned in parts by many
tasks.  A scan finds the magic line of a record wherever it stands, also inside the
payload of another record.  Each find is therefore only a candidate with the offset
at which its successor must start.  Starting from the first byte of a file, pointer
jumping along successors marks the records that the chain reaches; the rest is
payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.session import run_dir
from eventrisk.sources.tables import read_table

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n"
_GAP = BREAK * 2  # ends a header, and a record
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def digest32(data: Column) -> Column:
    """Bare upper-case base32 SHA-1: five hexadecimal digits make four base32 digits."""
    sha = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files under ``path``.

    A null html is an empty payload.  Of rows with equal payloads of at least ``smallest_revisit`` bytes,
    those with the smallest ``page_id`` are written in full and the others as revisits of it; rows without
    an id are always written in full.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), "[\r\n]+", " ").alias("url"),
        payload.alias("html"),
        F.octet_length(payload).alias("bytes"),
        digest32(payload).alias("digest"),
    )
    large = rows.where(F.col("bytes") >= smallest_revisit)
    copies = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that the planner knows its size: few copies are sent to the pages, many are joined by shuffle.
    copies = stored(copies.select("digest", "first"), "page-copies")
    told = rows.join(copies, "digest", "left")
    revisit = (F.col("page_id") > F.col("first")) & (F.col("bytes") >= smallest_revisit)
    body = F.when(revisit, "").otherwise(F.col("html"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, name("first")),
        "WARC-Profile": F.when(revisit, _REVISIT),
        "Payload-Length": F.col("bytes").cast("string"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    header = F.concat_ws(BREAK, *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    told.select(F.concat(F.lit(MAGIC), header, F.lit(_GAP), body).alias("value")).write.option("lineSep", _GAP).text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic line, with the file, the scanned part of it and the order there."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("n"),
        F.col("value"),
    )


def _placed(chunks: DataFrame) -> DataFrame:
    """Adds ``start``, the offset of each chunk's magic line; the text before the first one is left out."""
    taken = F.col("size") + len(MAGIC)
    parts = chunks.groupBy("file", "part").agg(F.sum(taken).alias("taken"))
    before = F.coalesce(F.sum("taken").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum(taken).over(Window.partitionBy("file", "part").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = chunks.withColumn("within", within).join(parts.select("file", "part", before.alias("before")), ["file", "part"])
    return placed.withColumn("start", F.col("before") + F.col("within") - len(MAGIC)).where("start >= 0").drop("before", "within")


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place that looks like a record, with its header fields and the offset of its successor.

    ``next`` is null where no length is stated.  ``found_digest`` is the payload's own, null where a magic
    line inside the payload has cut it.
    """
    head = F.substring_index("value", _GAP, 1)
    field = lambda name: F.nullif(F.regexp_extract(F.concat(F.lit(BREAK), "head"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
    length = F.nullif(F.regexp_extract(F.concat(F.lit(BREAK), "head"), r"(?i)\r\nContent-Length: *(\d{1,18})(?=\r\n|$)", 1), F.lit("")).cast("long")
    read = _chunks(spark, path).withColumn("head", head).withColumn("length", length)
    read = read.withColumn("size", F.octet_length("value").cast("long")).withColumn("body", F.octet_length("head") + len(_GAP))
    whole = F.col("size") == F.col("body") + F.col("length") + len(_GAP)
    payload = F.substring(F.col("value").cast("binary"), F.col("body") + 1, F.col("length").cast("int"))
    told = read.select(
        "file", "part", "n", "size", "length", "body",
        field("WARC-Type").alias("record_type"),
        page("WARC-Record-ID").alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), r"^sha1:([A-Z2-7]{32})$", 1).alias("stated_digest"),
        field("Payload-Length").alias("stated_bytes"),
        F.when(whole, digest32(payload)).alias("found_digest"),
    )
    told = _placed(stored(told, "archive-chunks"))
    return told.withColumn("next", F.col("start") + len(MAGIC) + F.col("body") + F.col("length") + len(_GAP))


def reachable(found: DataFrame) -> DataFrame:
    """The candidates that the chain of successors from the start of their file reaches.

    Candidates that simply follow each other form runs; a run begins where the one before does not lead to
    it or something else does.  Only runs take part in the jumping, so its rounds grow with the logarithm of
    the magic lines inside payloads, not of the records.
    """
    in_file = Window.partitionBy("file").orderBy("start")
    found = found.withColumn("follower", F.lead("start").over(in_file))
    jumped = F.col("next").isNotNull() & ~F.col("next").eqNullSafe(F.col("follower"))
    targets = found.where(jumped).select("file", F.col("next").alias("start")).distinct().withColumn("target", F.lit(True))
    known = found.join(targets, ["file", "start"], "left")
    head = F.col("target").isNotNull() | ~F.coalesce(F.lag("next").over(in_file) == F.col("start"), F.lit(False))
    known = known.withColumn("head", F.when(head, F.col("start")))
    known = stored(known.withColumn("run", F.last("head", ignorenulls=True).over(in_file)).drop("head", "target", "follower"), "archive-runs")
    jumps = known.groupBy("file", "run").agg(F.max_by("next", "start").alias("exit"))
    jumps = stored(jumps, "archive-jumps")
    reached = jumps.where("run = 0").select("file", "run")
    while True:
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("exit").alias("run")).join(jumps.select("file", "run"), ["file", "run"])
        new = stored(further.join(reached, ["file", "run"], "left_anti").distinct(), "archive-reached")
        if new.isEmpty():
            return known.join(reached, ["file", "run"], "left_semi")
        reached = reached.unionAll(new)
        onward = jumps.select("file", F.col("run").alias("exit"), F.col("exit").alias("after"))
        jumps = stored(jumps.join(onward, ["file", "exit"], "left").select("file", "run", F.coalesce("after", "exit").alias("exit")), "archive-jumps")


def _rejoined(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Digests of payloads that hold magic lines, from the pieces that the scan made of them."""
    cut = records.where("found_digest is null").select("file", F.col("start").alias("record"), "next", "body", "length")
    cut = stored(cut, "archive-cuts")
    if cut.isEmpty():
        return records
    chunks = _chunks(spark, path).join(cut.select("file").distinct(), "file", "left_semi")
    pieces = _placed(chunks.withColumn("size", F.octet_length("value").cast("long"))).select("file", "start", "value")
    marks = cut.select("file", F.col("record").alias("start"), "next", "body", "length")
    latest = Window.partitionBy("file").orderBy("start")
    owned = pieces.join(marks, ["file", "start"], "left").select(
        "file", "start", "value", F.last(F.when(F.col("next").isNotNull(), F.struct("start", "next", "body", "length")), ignorenulls=True).over(latest).alias("of")
    ).where("start < of.next")
    whole = owned.groupBy("file", "of").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
    payload = F.substring(F.col("value").cast("binary"), F.col("of.body") + 1, F.col("of.length").cast("int"))
    digests = whole.select("file", F.col("of.start").alias("start"), digest32(payload).alias("rejoined"))
    return records.join(digests, ["file", "start"], "left").withColumn("found_digest", F.coalesce("found_digest", "rejoined")).drop("rejoined")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    and the file and offset it starts at.

    Bytes and digest are those of the full payload: measured on responses, as stated on revisits.
    """
    records = _rejoined(spark, path, reachable(candidates(spark, path)))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        F.when(revisit, F.col("stated_bytes").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("found_digest")).alias("payload_digest"),
        "record_type", "refers_to", "file", F.col("start").alias("offset"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to archives in the shared folder and reads them back."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
