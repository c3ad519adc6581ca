"""Split CSV files into records, each paired with its file's header, in a single pass over the data.

A small file is read whole, so its header and records come from the same read. For a large file, one short task reads
the header, and then the lines are read with one task per input split.
"""

import re
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    lead,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from skerry.functions.aggregates import collect_ordered
from skerry.operators.execution import evaluate_once
from skerry.operators.reshape import literal_table
from skerry.session import meanwhile
from skerry.sources.inventory import Folder

WHOLE_FILE_BYTES = 4 * 2**20
# Maximum number of lines in a large file that can be reassembled into one record.
MAX_RECORD_LINES = 1000
LINES_PER_BLOCK = 2**20
UNSPLIT_BYTES = 2**40
BYTE_ORDER_MARK = "\ufeff"
# File extensions that Spark treats as compressed.
COMPRESSED_FILE_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
JOB_FAILURES = (Py4JJavaError, PySparkException)
# Number of file groups checked concurrently when searching for corrupt files.
SEARCHED_GROUPS = 16

# Fields must be fully quoted or unquoted. Only such records may span lines, so a truncated one cannot consume others.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?"


def is_large_file() -> Column:
    """Return whether a file's ``size`` exceeds the threshold for reading it in splits."""
    return col("size") > WHOLE_FILE_BYTES


def has_valid_quoting(text: Column) -> Column:
    """Return whether every quote in ``text`` opens a field, closes one, or is escaped by doubling."""
    return ~text.contains('"') | text.rlike(rf"\A{_RECORD_PATTERN}\z")


def strip_carriage_return(text: Column) -> Column:
    """Remove a trailing carriage return from a line."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def ends_with_newline(line_bytes: Column) -> Column:
    """Return whether a ``file`` ends with a newline, given the total bytes of its lines, each counted with a terminator.

    If so, the total equals its ``size``, apart from any byte-order mark. A readable compressed file counts as terminated.
    """
    return col("file").rlike(COMPRESSED_FILE_PATTERN) | (col("size") - line_bytes).isin(
        0, len(BYTE_ORDER_MARK.encode())
    )


def read_small_files(folder: Folder, only: DataFrame | None) -> DataFrame:
    """Return one row per readable small file, with all its ``records`` and the first of them as ``heading``."""
    text = regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", "")
    files = evaluate_once(folder.texts(only, ~is_large_file()), "content", text)
    content = col("content")
    terminated_content = when(content.endswith("\n"), content).otherwise(
        concat(content, lit("\n"))
    )
    pattern = when(content.contains('"'), rf"({_RECORD_PATTERN}|[^\n]*+)\n").otherwise(
        r"([^\n]*+)\n"
    )
    files = evaluate_once(
        files, "records", regexp_extract_all(terminated_content, pattern)
    )
    return files.select(
        "file",
        "size",
        "records",
        strip_carriage_return(get("records", 0)).alias("heading"),
    )


def _with_unsplit_session(folder: Folder) -> Folder:
    """Bind the folder to a new session that has the same file system settings and reads each file in a single task."""
    session = folder.spark.newSession()
    fs_settings = {
        name: value
        for name, value in folder.spark.conf.getAll.items()
        if not name.startswith("spark.")
    }
    scan_settings = {
        "maxPartitionBytes": UNSPLIT_BYTES,
        "openCostInBytes": UNSPLIT_BYTES,
        "ignoreCorruptFiles": True,
    }
    for name, value in (
        fs_settings
        | {f"spark.sql.files.{name}": value for name, value in scan_settings.items()}
    ).items():
        session.conf.set(name, value)
    return Folder(session, folder.path, UNSPLIT_BYTES)


def _read_first_records(lines: DataFrame, max_lines: int) -> dict[str, str]:
    """Return the first record of each file by URI, reading at most ``max_lines`` lines per file.

    The limit stops each task after that many rows, while an observation upstream of it collects rows from all tasks.
    """
    observation, records = Observation(), {}
    sorted_lines = sort_array(
        collect_list(when(col("split") == 0, struct("uri", "place", "text")))
    )
    lines.observe(observation, sorted_lines.alias("lines")).limit(
        max_lines
    ).write.format("noop").mode("overwrite").save()
    for uri, _, text in observation.get["lines"]:
        if uri not in records:
            records[uri] = text
        elif records[uri].count('"') % 2:
            records[uri] += f"\n{text}"
    return records


def is_decompression_error(error: Exception) -> bool:
    """Return whether a job failed in a compression codec, rather than in the underlying file system or elsewhere."""
    codec_error_pattern = r"Caused by: java\.io\.(?:EOF|IO)Exception.*\n\s*at org\.apache\.hadoop\.io\.compress\."
    return re.search(codec_error_pattern, str(error)) is not None


def find_corrupt_files(folder: Folder, uris: Sequence[str]) -> list[str]:
    """Return the URIs of the compressed files that cannot be fully decompressed.

    Spark can skip the rest of a corrupt file, but silently keeps the lines read before the error. Groups of files are
    therefore read concurrently in fail-fast mode, and only a failing group is subdivided and searched recursively.
    """

    def search_group(group: Sequence[str]) -> Sequence[str]:
        try:
            folder.lines(where=col("uri").isin(*group)).count()
        except JOB_FAILURES as error:
            if not is_decompression_error(error):
                raise
            return group if len(group) == 1 else find_corrupt_files(folder, group)
        return []

    groups = (uris[i::SEARCHED_GROUPS] for i in range(min(SEARCHED_GROUPS, len(uris))))
    with meanwhile(
        folder.spark, *(partial(search_group, group) for group in groups)
    ) as futures:
        return [uri for future in futures for uri in future.result()]


def read_large_file_headers(folder: Folder) -> DataFrame:
    """Return one row per large file with its first record as ``heading``, without scanning the rest of the file."""
    unsplit_folder = _with_unsplit_session(folder)
    headers = _read_first_records(unsplit_folder.lines(where=is_large_file()), 1)
    if unclosed_quote_uris := [
        uri for uri, header in headers.items() if header.count('"') % 2
    ]:
        headers |= _read_first_records(
            unsplit_folder.lines(where=col("uri").isin(unclosed_quote_uris)),
            MAX_RECORD_LINES,
        )
    headers_df = literal_table(
        folder.spark, "uri STRING, heading STRING", headers.items()
    )
    return headers_df.withColumns(
        {
            "file": folder.name_of("uri"),
            "heading": strip_carriage_return(col("heading")),
        }
    )


def reassemble_multiline_records(leftovers: DataFrame) -> DataFrame:
    """Reassemble records that a line-based scan split at quoted line breaks, given the numbered rejected lines.

    Such a record runs from a line with an odd number of quotes (``first``) to the next such line (``last``). These are
    paired within overlapping blocks of lines, so that no file has to be processed by a single task.
    """
    line_no = col("line_no")
    first = col("first")
    last = col("last")
    blocks = array_distinct(
        array(
            *(
                floor((line_no - offset) / LINES_PER_BLOCK)
                for offset in (0, MAX_RECORD_LINES)
            )
        )
    )
    line_ranges = (
        leftovers.filter(regexp_count("text", lit('"')) % 2 == 1)
        .select("uri", line_no.alias("first"), explode(blocks).alias("block"))
        .withColumn(
            "last", lead(first).over(Window.partitionBy("uri", "block").orderBy(first))
        )
        .filter(
            (floor(first / LINES_PER_BLOCK) == col("block"))
            & (last - first < MAX_RECORD_LINES)
        )
    )
    return (
        line_ranges.withColumn("line_no", explode(sequence(first, last)))
        .join(leftovers.select("line_no", "size", "text"), "line_no")
        .groupBy("uri", "size", first, last)
        .agg(
            array_join(collect_ordered("line_no", "text"), "\n").alias("text"),
            count("*").alias("lines"),
        )
        .filter((col("lines") == last - first + 1) & has_valid_quoting(col("text")))
    )
