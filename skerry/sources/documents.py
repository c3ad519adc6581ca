"""Parse whole JSON, XML and CSV documents stored in a text column on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    from_xml,
    get,
    length,
    lit,
    locate,
    map_keys,
    map_values,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skerry.functions.numbers import parse_integer, parse_number
from skerry.operators.execution import evaluate_once, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for well-formed XML: sections where "<" does not open a tag, a namespace prefix, and a tag's attributes.
XML_OPAQUE = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
XML_PREFIX = r"(?:[^\s<>/:]++:)?"
XML_ATTRIBUTES = r"""(?:\s(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+)?"""

# Patterns for the BOM and XML declaration, the root element name, and what may follow that name in its closing tag.
_XML_DECLARATION = r"\A\uFEFF?(?:<\?xml[^>]*+>)?"
_XML_ROOT = r"(?s)\A(?:<!--.*?-->|<[?!]|[^<]++)*+<([^\s/>]++)"
_XML_ENDING = r"(?s)\A\s*+>(?:\s++|<!--.*?-->|<\?.*?\?>)*+\z"

# A record ends at an unquoted line break. A field is either quoted, with inner quotes doubled, or contains no commas.
_CSV_RECORD = r'((?:"[^"]*+"|[^"\r\n]++|")++)'
_CSV_FIELD = r'((?:"[^"]*+")++|[^,]*+),'


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Return a struct with the ``document`` if the text is exactly one JSON value matching the schema, otherwise null.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an envelope whose last
    key is the text's own hash, which the input cannot forge. The parsed envelope must have exactly the two expected
    keys.
    """
    sentinel_key = F.hex(xxhash64(text))
    envelope = concat(
        lit('{"envelope":{"document":'), text, lit(',"'), sentinel_key, lit('":null}}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["_corrupt_record"].isNull() & (
            map_keys(parsed["envelope"]) == array(lit("document"), sentinel_key)
        )
        return when(
            is_valid, struct(map_values(parsed["envelope"])[0].alias("document"))
        )

    return let(
        from_json(
            envelope,
            f"envelope MAP<STRING, {schema}>, _corrupt_record STRING",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def _parse_lenient_json(text: Column, data_type: DataType) -> Column:
    """Parse well-formed JSON one level at a time as strings, so a type mismatch nulls only the affected value."""
    match data_type:
        case StructType(fields=fields):
            raw_fields = from_json(
                text,
                StructType([StructField(field.name, StringType()) for field in fields]),
            )
            typed = let(
                raw_fields,
                lambda row: struct(
                    *(
                        _parse_lenient_json(row[f.name], f.dataType).alias(f.name)
                        for f in fields
                    )
                ),
            )
            return when(text.rlike(r"\A\s*\{"), typed)
        case MapType():
            return when(text.rlike(r"\A\s*\{"), from_json(text, data_type))
        case ArrayType(elementType=element_type):
            typed = transform(
                from_json(text, "ARRAY<STRING>"),
                lambda item: _parse_lenient_json(item, element_type),
            )
            return when(text.rlike(r"\A\s*\["), typed)
        case IntegralType():
            return parse_integer(
                regexp_replace(text, r"\.0+\z", ""), data_type.simpleString()
            )
        case DoubleType():
            return parse_number(text)
        case BooleanType():
            return when(text.isin("true", "false"), text == "true")
    return text.try_cast(data_type)


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add the JSON ``document`` parsed with the given schema, and a ``well_formed`` flag.

    Spark reports both type mismatches and syntax errors as corrupt records. Only those records are parsed again: once
    to check the syntax regardless of the schema, and once to recover the valid values. Unparseable values become null.
    """
    document = _parse_lenient_json(text, DataType.fromDDL(schema)).alias("document")
    fallback = when(_parse_strict_json(text, "STRING").isNotNull(), struct(document))
    parsed_df = evaluate_once(
        df, "_read", coalesce(_parse_strict_json(text, schema), fallback)
    )
    return parsed_df.select(
        *df.columns, "_read.document", col("_read").isNotNull().alias("well_formed")
    )


def _ends_with_root(text: Column, root: Column) -> Column:
    """Check that only comments follow the root element, since Spark's parser ignores trailing content.

    Usually the first closing tag with the root's name ends the text. Otherwise it is parsed again inside an envelope.
    """
    after_root = get(split(text, concat(lit(r"\Q</"), root), 2), 1)
    envelope = concat(
        lit("<envelope>"),
        regexp_replace(text, _XML_DECLARATION, ""),
        lit("</envelope>"),
    )
    contents = from_xml(envelope, "xs_any ARRAY<STRING>, _VALUE STRING")
    has_only_root = (array_size(contents["xs_any"]) == 1) & contents["_VALUE"].isNull()
    return (after_root.rlike(_XML_ENDING) | has_only_root).eqNullSafe(True)


def with_parsed_xml(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add the root element's content as ``document``, its local name as ``root``, and a ``well_formed`` flag.

    Elements match by local name, and attributes are ignored.
    """
    options = {"ignoreNamespace": "true", "excludeAttribute": "true"}
    parsed_df = evaluate_once(
        df, "_xml", from_xml(text, f"{schema}, _corrupt_record STRING", options)
    )
    parsed_df = evaluate_once(parsed_df, "_root", regexp_extract(text, _XML_ROOT, 1))
    is_parsed = text.isNotNull() & col("_xml._corrupt_record").isNull()
    return evaluate_once(
        parsed_df, "well_formed", is_parsed & _ends_with_root(text, col("_root"))
    ).select(
        *df.columns,
        col("_xml").dropFields("_corrupt_record").alias("document"),
        substring_index("_root", ":", -1).alias("root"),
        "well_formed",
    )


def strip_opaque_sections(xml: Column) -> Column:
    """Remove comments, CDATA and processing instructions, whose text can look like tags, from well-formed XML."""
    has_opaque = xml.contains("<!") | (locate("<?", xml, 2) > 0)
    return when(has_opaque, regexp_replace(xml, f"(?s){XML_OPAQUE}", "")).otherwise(xml)


def count_elements(xml: Column, local_name: str) -> Column:
    """Count the elements with the given local name at any depth of a well-formed XML document."""
    return regexp_count(
        strip_opaque_sections(xml), lit(rf"<{XML_PREFIX}{local_name}[\s/>]")
    )


def csv_fields(record: Column) -> Column:
    """Split one CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD)), unquote
    )


def split_csv_document(text: Column) -> Column:
    """Split a CSV document into records and fields. Unlike ``from_csv``, this needs no fixed column count."""
    return transform(
        regexp_extract_all(regexp_replace(text, r"\A\uFEFF", ""), lit(_CSV_RECORD)),
        csv_fields,
    )


def explode_csv_records(
    documents_df: DataFrame, columns: Sequence[str], position_column: str | None = None
) -> DataFrame:
    """Explode each CSV ``body`` into one row per record, with ``columns`` as strings plus the other input columns.

    Columns are resolved against each document's own header, and missing ones are null. If ``position_column`` is
    given, a column of that name holds the record's index within its document.
    """
    passthrough_columns = [
        column for column in documents_df.columns if column != "body"
    ]
    split_df = evaluate_once(documents_df, "_lines", split_csv_document(col("body")))
    records = posexplode(F.slice("_lines", 2, array_size("_lines"))).alias(
        "_position", "_fields"
    )
    field_columns = [
        get("_fields", (array_position("_header", name) - 1).cast("int")).alias(name)
        for name in columns
    ]
    records_df = evaluate_once(split_df, "_header", get("_lines", 0)).select(
        *passthrough_columns, "_header", records
    )
    return records_df.select(
        *passthrough_columns,
        *field_columns,
        *([col("_position").alias(position_column)] if position_column else []),
    )
