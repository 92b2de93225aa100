"""Read and write WARC archives and deduplicate their payloads.

Only headers are shuffled, by payload digest, to select the canonical response. The duplicates are
then grouped by archive, and each archive is rewritten by a single streaming task. Payloads are
never shuffled during deduplication.
"""

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, struct, when

from cartwise.llm import warc_format
from cartwise.llm.columns import to_utf8_bytes
from cartwise.llm.tasks import map_partitions
from cartwise.llm.warc_format import (
    Record,
    format_digest_field,
    read_archive,
    record_id,
    write_archive,
)
from cartwise.operators.joins import selective_semi_join, lookup_join
from cartwise.session import shuffle_partitions
from cartwise.sources import folders
from cartwise.sources.scratch import materialize

# Below this payload size, replacing a response with a revisit record saves little space.
MIN_PAYLOAD_BYTES = 1_000

HEADER_SCHEMA = (
    "archive string, position long, record_id string, record_type string, url string, "
    "captured_at string, page_id long, refers_to_id string, payload_digest string, "
    "payload_bytes long"
)
_WRITE_RESULT_SCHEMA = "archive string, n_records long"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def _list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the archives in a directory, partitioned by file size, without reading them."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(archive_dir).select(col("_metadata.file_path").alias("archive"))


def _prepare_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory and return its URI. Raise if it already contains archives."""
    file_system, path = folders.resolve(spark, output_dir)
    file_system.mkdirs(path)
    if not _list_archives(spark, output_dir).isEmpty():
        raise FileExistsError(f"{output_dir} already holds archives")
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_pages(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write each row's ``html`` as a response, one archive per partition, and return the file list.

    ``page_id`` is stored in ``WARC-Page-ID``, which is omitted for null ids. Null html becomes an
    empty payload, and a null or empty ``url`` becomes ``about:blank``. Duplicate rows each get a
    record, empty input writes no files, and other columns are ignored.
    """
    target = _prepare_output_folder(pages.sparkSession, output_dir)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple[str, int]]:
        archive = f"{target}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        records = (
            _build_response_record(record_id(archive, n), date, **row)
            for n, row in enumerate(rows)
        )
        yield archive, write_archive(archive, records)

    encoded_pages = pages.select(
        "page_id",
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    return materialize(
        map_partitions(encoded_pages, write_partition, _WRITE_RESULT_SCHEMA).filter(
            "n_records > 0"
        )
    )


def _build_response_record(
    new_record_id: str, date: str, page_id: int | None, url: bytes, payload: bytes
) -> Record:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": new_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": format_digest_field(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    return Record([], b"").with_fields(fields, _HTTP_HEAD % len(payload) + payload)


def read_records(
    spark: SparkSession, archive_dir: str, payloads: bool = False
) -> DataFrame:
    """Read one `HEADER_SCHEMA` row per archive record, adding ``payload`` if ``payloads`` is set.

    Response digests are computed from the payload. Revisits use their declared digest and have a
    null size and payload until `resolve_revisits` fills them in.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            for position, record in enumerate(read_archive(row["archive"])):
                *header, payload = _extract_record_metadata(record)
                yield row["archive"], position, *header, *[payload] * payloads

    return map_partitions(
        _list_archives(spark, archive_dir),
        read_partition,
        HEADER_SCHEMA + ", payload binary" * payloads,
    )


def _extract_record_metadata(record: Record) -> tuple:
    fields = record.by_name()
    header_values = [
        fields.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "date")
    ]
    page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
    if fields.get("warc-type") == "revisit":
        payload_info = (
            warc_format.parse_sha1_digest(fields.get("warc-payload-digest")),
            None,
            None,
        )
    else:
        payload = record.block[len(record.http_head()) :]
        payload_info = hashlib.sha1(payload).hexdigest(), len(payload), payload
    return *header_values, page_id, fields.get("warc-refers-to"), *payload_info


def deduplicate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_payload_bytes: int = MIN_PAYLOAD_BYTES,
) -> DataFrame:
    """Copy archives to ``output_dir``, replacing duplicates with revisits. Return the file list.

    Among responses sharing a payload of at least ``min_payload_bytes``, the one with the largest
    page id is kept. Null ids rank lowest, and ties go to the last record by file and position.
    Existing revisits are redirected to that response too. Each new revisit gets a new id, length
    and block digest. Other records keep their ids, so external references remain valid.
    """
    folders.require_no_overlap(spark, output_dir, input_dir)
    target = _prepare_output_folder(spark, output_dir)
    headers = materialize(read_records(spark, input_dir))
    is_large_response = (col("record_type") == "response") & (
        col("payload_bytes") >= min_payload_bytes
    )
    candidates = headers.filter(is_large_response | (col("record_type") == "revisit"))
    sort_key = struct(
        "page_id", "archive", "position", "record_id", "url", "captured_at"
    )
    groups = candidates.groupBy("payload_digest").agg(
        F.max(when(is_large_response, sort_key)).alias("original"),
        count("*").alias("n_records"),
    )
    originals = groups.filter("n_records > 1 AND original IS NOT NULL")
    duplicates = lookup_join(candidates, originals, ["payload_digest"]).filter(
        "archive != original.archive OR position != original.position"
    )

    # Each collected list is bounded by the number of records in a single archive.
    reference = struct(
        "position", "original.record_id", "original.url", "original.captured_at"
    )
    plans = _list_archives(spark, input_dir).unionByName(
        duplicates.select("archive", reference.alias("referral")),
        allowMissingColumns=True,
    )
    plans = plans.repartition(shuffle_partitions(spark), "archive").groupBy("archive")
    jobs = plans.agg(collect_list("referral").alias("referrals"))
    return materialize(
        map_partitions(
            jobs, partial(_rewrite_archives, target=target), _WRITE_RESULT_SCHEMA
        )
    )


def _rewrite_archives(jobs: Iterator[dict], target: str) -> Iterator[tuple[str, int]]:
    for job in jobs:
        name = job["archive"].rpartition("/")[2]
        archive = (
            f"{target}/{name}" if name.endswith(".gz") else f"{target}/{name}.warc.gz"
        )
        references = {
            reference["position"]: reference for reference in job["referrals"]
        }
        records = (
            (
                _build_revisit_record(record, record_id(archive, n), references[n])
                if n in references
                else record
            )
            for n, record in enumerate(read_archive(job["archive"]))
        )
        yield archive, write_archive(archive, records)


def _build_revisit_record(record: Record, new_record_id: str, original: dict) -> Record:
    """Convert a record to a revisit, dropping its payload and preserving its HTTP headers."""
    http_headers = record.http_head()
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": new_record_id,
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Truncated": "length",
    }
    if record.by_name()["warc-type"] == "response":
        fields["WARC-Payload-Digest"] = format_digest_field(
            record.block[len(http_headers) :]
        )
    return record.with_fields(fields, http_headers)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's size, optional ``payload`` and ``refers_to`` page id from its response.

    Uses the referenced response if the digests match, and otherwise falls back to the response
    with the same digest and the largest page id. Unmatched revisits have nulls in these columns
    and ``resolved`` set to false.
    """
    records = materialize(records)
    revisits = records.filter("record_type = 'revisit'")
    responses = records.filter("record_type = 'response'")
    candidates = materialize(
        selective_semi_join(responses, revisits, ["payload_digest"])
    )

    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    best_match = F.max(struct("page_id", *payload_cols))
    reference_keys = ["payload_digest", col("record_id").alias("refers_to_id")]
    by_reference = candidates.groupBy(*reference_keys).agg(best_match.alias("named"))
    by_digest = candidates.groupBy("payload_digest").agg(best_match.alias("alike"))
    joined = lookup_join(
        revisits, by_reference, ["payload_digest", "refers_to_id"], "left"
    )
    joined = lookup_join(
        joined, by_digest, ["payload_digest"], "left", typical=revisits
    )

    original = coalesce("named", "alike")
    result_cols = {"refers_to": original["page_id"], "resolved": original.isNotNull()}
    resolved = joined.withColumns(
        {**{name: original[name] for name in payload_cols}, **result_cols}
    )
    non_revisits = records.filter("NOT record_type <=> 'revisit'").withColumn(
        "resolved", lit(True)
    )
    return non_revisits.unionByName(
        resolved.drop("named", "alike"), allowMissingColumns=True
    )
