"""Read many CSV files into one typed table, tolerating inconsistent headers and malformed lines.

The data is read once. Every record is either parsed or rejected, and every file is either read or flagged with a fault.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    nullifzero,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from skerry.functions.instants import parse_instant
from skerry.functions.text import non_empty
from skerry.operators.execution import broadcast_if_small
from skerry.operators.numbering import number_lines_by_position
from skerry.operators.reshape import union_by_name
from skerry.session import cached, materialize
from skerry.sources.csv_records import (
    JOB_FAILURES,
    COMPRESSED_FILE_PATTERN,
    find_corrupt_files,
    ends_with_newline,
    is_decompression_error,
    is_large_file,
    read_large_file_headers,
    read_small_files,
    reassemble_multiline_records,
    has_valid_quoting,
    strip_carriage_return,
)
from skerry.sources.documents import csv_fields
from skerry.sources.inventory import Folder
from skerry.sources.sinks import report, save_table

# Maps each column to its accepted header names, in order of preference.
Headers = Mapping[str, Sequence[str]]

HEADER, RECORD = "header", "record"


def with_aliases(defaults: Headers, aliases: Headers) -> Headers:
    """Return the default headers overridden by ``aliases``, raising on an unknown column."""
    if unknown_columns := sorted(aliases.keys() - defaults.keys()):
        raise ValueError(
            f"There is no column {', '.join(unknown_columns)}; choose from {', '.join(defaults)}"
        )
    return {**defaults, **aliases}


@dataclass(frozen=True)
class Layout:
    """The schema, header mapping and validation rules applied to each file.

    Each ``schema`` column is matched by its ``headers`` entry, defaulting to its own name, and is null where empty or
    missing. A file must have all ``required`` columns and at least one schema column. A record must satisfy
    ``condition``, which can reference the columns and ``file``. If ``further`` is set, non-empty fields outside the
    schema are kept as well.
    """

    schema: str
    headers: Headers = field(default_factory=dict)
    required: Sequence[str] = ()
    condition: Callable[[], Column] | None = None
    further: bool = False

    @classmethod
    def of_texts(cls, headers: Headers, **options) -> "Layout":
        """Create a layout in which every column is a string."""
        return cls(
            ", ".join(f"`{name}` STRING" for name in headers), headers, **options
        )

    @property
    def columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def spellings(self, column: str) -> Sequence[str]:
        """Return the accepted header names for a column."""
        return self.headers.get(column, [column])


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning CSV files.

    ``records`` holds the valid rows: ``file``, the layout's columns and, if requested, the extra fields in ``further``
    as ``field`` and ``text`` pairs. ``misfits`` holds the rejected records: ``file``, the raw ``line`` and its
    ``fault`` (quotes, short, overlong, value or invalid). ``files`` has one row per ``file``: its ``size`` and
    ``header``, its missing (``absent``) and extra (``further``) columns, its ``records`` and ``misfits`` counts, whether
    its last line is known to be terminated (``ended``), and its ``fault`` (empty, unreadable, no_header or null). A file
    with a fault contributes neither valid nor rejected records.
    """

    layout: Layout
    files: DataFrame
    records: DataFrame
    misfits: DataFrame

    def require_headers(self) -> None:
        """Raise ``ValueError`` if any file lacks a required column or has no recognized column at all."""
        invalid_files = self.files.filter(col("fault") == "no_header")
        if example := invalid_files.orderBy("file").first():
            missing_headers = [
                "/".join(self.layout.spellings(name))
                for name in example.absent
                if name in self.layout.required
            ]
            other_count = invalid_files.count() - 1
            raise ValueError(
                f"{example.file} and {other_count} other files have no header {' or '.join(missing_headers)}".rstrip()
            )

    def faulty_files(self) -> DataFrame:
        """Return the ``file``, ``size`` and ``fault`` of each file that could not be loaded."""
        return self.files.filter("fault IS NOT NULL").select("file", "size", "fault")

    def set_aside(self, out_dir: str, name: str) -> None:
        """Report the faulty files as ``unreadable_<name>`` and quarantine the rejected records as ``<name>``."""
        report(self.faulty_files(), out_dir, f"unreadable_{name}")
        save_table(self.misfits, out_dir, f"quarantine/{name}")


def _fields(line: Column) -> Column:
    return when(line.contains('"'), csv_fields(line)).otherwise(split(line, ","))


def _with_column_positions(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse each file's ``header`` once, adding column indexes (``places``), missing and extra columns, and ``usable``."""
    header = col("header")
    column_names = layout.columns.names

    def find_column_index(column: str) -> Column:
        positions = (
            nullifzero(array_position(header, name))
            for name in layout.spellings(column)
        )
        return (coalesce(*positions) - 1).cast("int")

    indexed_files = files.withColumn("header", _fields(col("heading"))).withColumn(
        "places", array(*map(find_column_index, column_names))
    )
    missing_columns = F.filter(
        lit(column_names), lambda _, i: get("places", i).isNull()
    )
    is_missing_required = arrays_overlap(
        missing_columns, lit(list(layout.required)).cast("ARRAY<STRING>")
    )
    return indexed_files.withColumns(
        {
            "absent": missing_columns,
            "others": array_except(transform(header, lambda _, i: i), "places"),
            "usable": ~is_missing_required
            & (size(missing_columns) < len(column_names)),
        }
    )


def _cast_field(text: Column, column: StructField) -> Column:
    return (
        parse_instant(text)
        if column.dataType == TimestampType()
        else text.try_cast(column.dataType)
    )


def _classify_lines(
    lines: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Set each line's ``kind``: header, record (parsed into ``row``) or a fault. ``text`` is nulled for records only."""
    line = col("line")
    fields = col("fields")
    columns = layout.columns
    raw_values = [non_empty(get(fields, get("places", i))) for i in range(len(columns))]
    row_values = [
        _cast_field(text, column).alias(column.name)
        for text, column in zip(raw_values, columns, strict=True)
    ]
    if layout.further:
        extra_indexes = F.filter("others", lambda i: get(fields, i) != "")
        extra_fields = transform(
            extra_indexes,
            lambda i: struct(
                get("header", i).alias("field"), get(fields, i).alias("text")
            ),
        )
        row_values.append(extra_fields.alias("further"))
    cast_failures = [
        text.isNotNull() & col("row")[name].isNull()
        for text, name in zip(raw_values, columns.names, strict=True)
    ]
    kind = (
        when(line == col("heading"), HEADER)
        .when(~has_valid_quoting(line), "quotes")
        .when(size(fields) < size("header"), "short")
        .when(size(fields) > size("header"), "overlong")
        .when(greatest(lit(False), *cast_failures), "value")
        .otherwise(RECORD)
    )
    classified = (
        lines.withColumn("line", strip_carriage_return(col("text")))
        .filter(col("usable") | (line == col("heading")))
        .withColumn("fields", _fields(line))
        .withColumn("row", struct(*row_values))
        .select(
            "file",
            "row.*",
            struct(
                "size", "text", "row", kind.alias("kind"), *passthrough_columns
            ).alias("_read"),
        )
    )
    parsed = col("_read")
    is_valid = layout.condition().eqNullSafe(True) if layout.condition else lit(True)
    kind = when((parsed["kind"] == RECORD) & ~is_valid, "invalid").otherwise(
        parsed["kind"]
    )
    return classified.select(
        "file",
        *(parsed[name].alias(name) for name in ("size", "row", *passthrough_columns)),
        kind.alias("kind"),
        when(kind != RECORD, parsed["text"]).alias("text"),
        (octet_length(parsed["text"]) + 1).alias("bytes"),
    )


def _merge_multiline_records(
    lines: DataFrame, headers: DataFrame, layout: Layout
) -> DataFrame:
    """Replace the classified lines that make up a multiline record in a large file with the reassembled record."""
    is_candidate = col("uri").isNotNull() & ~col("kind").isin(HEADER, RECORD)
    if lines.filter(is_candidate & (col("kind") == "quotes")).isEmpty():
        return lines
    candidates = materialize(
        number_lines_by_position(lines.filter("uri IS NOT NULL"), "line_no").filter(
            is_candidate
        )
    )
    reassembled = _classify_lines(
        reassemble_multiline_records(candidates).join(headers, "uri"),
        layout,
        "first",
        "last",
    )
    reassembled = materialize(reassembled.filter(col("kind").isin(HEADER, RECORD)))
    reassembled = reassembled.join(
        reassembled.select(col("last").alias("first")), "first", "left_anti"
    )
    merged_line_numbers = reassembled.select(
        explode(sequence("first", "last")).alias("line_no")
    )
    return union_by_name(
        [
            lines.filter(~is_candidate),
            candidates.join(merged_line_numbers, "line_no", "left_anti"),
            reassembled,
        ]
    ).select(*lines.columns)


def _summarize_files(listed: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    kind = col("kind")
    # Aggregating a string would force a sort of all lines, so the header line is a grouping key until few rows remain.
    partial_stats = lines.groupBy(
        "file", when(kind == HEADER, col("text")).alias("heading")
    ).agg(
        F.max("size").alias("read_size"),
        count_if(kind == RECORD).alias("records"),
        count_if(~kind.isin(HEADER, RECORD)).alias("misfits"),
        F.sum("bytes").alias("bytes"),
    )
    file_stats = partial_stats.groupBy("file").agg(
        F.max("read_size").alias("read_size"),
        strip_carriage_return(F.max("heading")).alias("heading"),
        *(F.sum(name).alias(name) for name in ("records", "misfits", "bytes")),
    )
    files = _with_column_positions(
        listed.join(file_stats, "file", "full").withColumn(
            "size", coalesce("read_size", "size")
        ),
        layout,
    )
    fault = (
        when(col("size") == 0, "empty")
        .when(col("heading").isNull(), "unreadable")
        .when(~col("usable"), "no_header")
    )
    return files.fillna(0, ["records", "misfits"]).select(
        "file",
        "size",
        "header",
        "absent",
        transform("others", lambda i: get("header", i)).alias("further"),
        "records",
        "misfits",
        ends_with_newline(col("bytes")).alias("ended"),
        fault.alias("fault"),
    )


@contextmanager
def _open_scan(
    folder: Folder,
    layout: Layout,
    listed: DataFrame,
    only: DataFrame | None,
    damaged: Sequence[str] = (),
) -> Iterator[CsvScan]:
    large_file_filter = (
        is_large_file() & ~col("uri").isin(*damaged) if damaged else is_large_file()
    )
    headers = None
    large_file_dfs = []
    if not listed.filter(large_file_filter).isEmpty():
        headers = broadcast_if_small(
            _with_column_positions(read_large_file_headers(folder), layout)
        )
        large_file_lines = (
            folder.lines(only, large_file_filter).drop("file").join(headers, "uri")
        )
        large_file_dfs.append(
            _classify_lines(large_file_lines, layout, "uri", "split", "place")
        )
    small_file_records = _with_column_positions(
        read_small_files(folder, only), layout
    ).withColumn("text", explode("records"))
    with cached(
        union_by_name([*large_file_dfs, _classify_lines(small_file_records, layout)])
    ) as lines:
        lines = (
            lines
            if headers is None
            else _merge_multiline_records(lines, headers, layout)
        )
        rejected = lines.filter(~col("kind").isin(HEADER, RECORD))
        yield CsvScan(
            layout,
            materialize(_summarize_files(listed, lines, layout)),
            lines.filter(col("kind") == RECORD).select("file", "row.*"),
            rejected.select(
                "file",
                strip_carriage_return(col("text")).alias("line"),
                col("kind").alias("fault"),
            ),
        )


@contextmanager
def scan_csv(
    folder: Folder, layout: Layout, only: DataFrame | None = None
) -> Iterator[CsvScan]:
    """Scan a folder's CSV files, or ``only`` a subset of its ``files``, and cache the result within the ``with`` block.

    Files may be compressed, start with a byte-order mark, and repeat their header. Timestamps must include a UTC offset.
    A truncated compressed file is reported as unreadable; if it is large, it takes a separate search to identify, and
    the other files are read again. Quoted fields may contain line breaks, but in a large file an embedded line that is
    a valid record on its own is parsed as one, and the surrounding lines are rejected.
    """
    listed = folder.files() if only is None else only
    with ExitStack() as stack:
        try:
            scan = stack.enter_context(_open_scan(folder, layout, listed, only))
        except JOB_FAILURES as error:
            if not is_decompression_error(error):
                raise
            large_compressed_files = listed.filter(
                is_large_file() & col("file").rlike(COMPRESSED_FILE_PATTERN)
            ).select("uri")
            corrupt_uris = find_corrupt_files(
                folder, [uri for (uri,) in large_compressed_files.collect()]
            )
            scan = stack.enter_context(
                _open_scan(folder, layout, listed, only, corrupt_uris)
            )
        yield scan
