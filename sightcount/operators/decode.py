"""Decode message bytes and parse JSON payloads into typed captures. Supports batch and streaming."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    from_json,
    inline_outer,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_extract_all,
    replace,
    schema_of_variant,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sightcount.functions.binding import let
from sightcount.functions.times import (
    epoch_to_date,
    is_valid_epoch_seconds,
    parse_seconds,
)

# Payload statuses, in order of precedence.
BLANK = "blank"
MALFORMED = "malformed"
NULL_HEADER = "null_header"
BAD_ARRAY = "bad_array"
READABLE = "readable"

# Defect codes for a face without an ID array.
NULL_FACE = "null_face"
NO_IDS = "no_vids"
IDS_NOT_ARRAY = "not_array"

# Defaults for missing header fields.
DEFAULT_DEVICE = ""
DEFAULT_TIME = "0"
DEFAULT_ORGS = ""

_CORRUPT_RECORD_COLUMN = "_misfit"
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_SURROGATE = "\\uD"
_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
_BLANK_TEXT = r"\A[ \t\r\n]*+(null[ \t\r\n]*+)?\z"


@dataclass(frozen=True)
class PayloadFields:
    """Case-sensitive JSON field names used in device payloads."""

    device: str = "cameraId"
    time: str = "captureTime"
    orgs: str = "orgIds"
    faces: str = "captureFaces"
    ids: str = "vids"


CAPTURE_FIELDS = PayloadFields()


class _HeaderField(NamedTuple):
    column: str
    name: str
    default: str


def decode_bytes(raw_df: DataFrame) -> DataFrame:
    """Decode ``key_bytes`` and ``payload_bytes`` as UTF-8 into ``msg_key`` and ``payload``.

    Invalid byte sequences are replaced with U+FFFD and the row is flagged as ``damaged``.
    """
    key = col("key_bytes").cast("string")
    payload = col("payload_bytes").cast("string")
    is_valid = is_valid_utf8(key) & is_valid_utf8(payload)
    decoded_columns = {
        "msg_key": make_valid_utf8(key),
        "payload": make_valid_utf8(payload),
        "damaged": coalesce(~is_valid, lit(False)),
    }
    return raw_df.withColumns(decoded_columns).drop("key_bytes", "payload_bytes")


def decode(
    messages_df: DataFrame,
    with_orgs: bool = False,
    fields: PayloadFields = CAPTURE_FIELDS,
) -> DataFrame:
    """Parse ``payload``, keeping every row and column, and add:

    ``status``
        One of the payload statuses defined above.
    ``device_id``, ``event_time``, ``org_text``
        Header values as strings: the default if a field is missing, null if it is JSON null or the
        payload is not a JSON object. Organisations account for a quarter of the parsing time, so
        they are parsed only when ``with_orgs`` is set.
    ``event_seconds``
        ``event_time`` as epoch seconds, null if it isn't numeric.
    ``is_object``, ``has_time``, ``faces_ok``
        Whether the payload is a JSON object, has the time field, and has parseable faces or none.
    ``faces``, ``face_defects``
        The ID array and defect code of each face. Both are null if the payload has no face list.
    """
    # Predicate pushdown through a projection inlines the projected expressions, which would repeat
    # the parse for each condition. Catalyst can't push a filter on generator output below the generator.
    return messages_df.select(
        "*", inline_outer(array(_parse_capture(fields, with_orgs)))
    )


def parse_json_fields(json_text: Column) -> Column:
    """Parse a JSON object into a string map, keeping duplicate keys. Return null for other input."""
    return from_json(json_text, "map<string, string>", _JSON_OPTIONS)


def parse_organisations(fields: PayloadFields = CAPTURE_FIELDS) -> Column:
    """Parse a decoded message's distinct organisations from a JSON array or comma-separated string."""
    text = col("org_text")
    # Reparse the payload, since org_text can't distinguish an array from a string that looks like one.
    schema = StructType([StructField(fields.orgs, ArrayType(StringType()))])
    org_array = from_json("payload", schema, _JSON_OPTIONS)[fields.orgs]
    org_ids = coalesce(when(text.startswith("["), org_array), split(text, ","))
    return array_except(org_ids, array(lit(""), lit(None)))


def extract_face_json(fields: PayloadFields = CAPTURE_FIELDS) -> Column:
    """Extract each face of a readable ``payload`` as compact JSON, with all of its fields."""

    def parse_face_array(faces: Column) -> Column:
        wrapped = when(faces.rlike(r"\A\s*\{"), concat(lit("["), faces, lit("]")))
        return from_json(coalesce(wrapped, faces), "array<string>", _JSON_OPTIONS)

    face_json = let(
        _last_value(map_entries(parse_json_fields(col("payload"))), fields.faces),
        parse_face_array,
    )
    return transform(face_json, _unescape_surrogate_pairs)


def payload_digest() -> Column:
    """Return the payload's SHA-256 digest, used in place of the full text to compare payloads."""
    return unhex(sha2("payload", 256))


def is_readable() -> Column:
    return col("status") == READABLE


def filter_readable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(is_readable())


def with_capture_date(decoded_df: DataFrame) -> DataFrame:
    """Add ``capture_time`` and its UTC ``capture_date``.

    Both are null unless the row is readable and its epoch seconds fall in the years 2000 to 2099.
    """
    seconds = col("event_seconds")
    capture_time = when(is_readable() & is_valid_epoch_seconds(seconds), seconds)
    return decoded_df.withColumns(
        {"capture_time": capture_time, "capture_date": epoch_to_date(capture_time)}
    )


def filter_valid_dates(decoded_df: DataFrame) -> DataFrame:
    """Add ``capture_time`` and ``capture_date``, keeping only rows with a valid date."""
    return with_capture_date(decoded_df).filter(col("capture_time").isNotNull())


@cache
def _parse_capture(fields: PayloadFields, with_orgs: bool) -> Column:
    """Build a struct of the columns that ``decode`` adds.

    Most payloads match a typed schema and are parsed once. This fast path can't distinguish missing
    fields from nulls or identify the mismatch, so other payloads fall back to a second, field-by-field
    parse. The few payloads with surrogate pairs to unescape also use the fallback.
    """
    header = [
        _HeaderField("device_id", fields.device, DEFAULT_DEVICE),
        _HeaderField("event_time", fields.time, DEFAULT_TIME),
    ]
    if with_orgs:
        header.append(_HeaderField("org_text", fields.orgs, DEFAULT_ORGS))
    schema = StructType([StructField(field.name, StringType()) for field in header])
    schema.add(fields.faces, _faces_type(fields, ArrayType(StringType())))
    schema.add(_CORRUPT_RECORD_COLUMN, StringType())

    def unescape_entry(entry: Column) -> Column:
        return entry.withField("value", _unescape_surrogate_pairs(entry["value"]))

    def build_capture(parsed: Column) -> Column:
        ids = flatten(array_compact(parsed[fields.faces][fields.ids]))
        combined_text = concat_ws("", *(parsed[field.name] for field in header), ids)
        use_fast_path = parsed[
            _CORRUPT_RECORD_COLUMN
        ].isNull() & ~combined_text.contains(_SURROGATE)
        for field in header:
            use_fast_path &= parsed[field.name].isNotNull()
        unescaped_entries = transform(
            map_entries(parse_json_fields(col("payload"))), unescape_entry
        )
        return when(
            use_fast_path, _capture_from_typed(parsed, header, fields)
        ).otherwise(
            let(
                unescaped_entries,
                lambda entries: _capture_from_field_map(entries, header, fields),
            )
        )

    return let(from_json("payload", schema, _JSON_OPTIONS), build_capture)


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Unescape characters above U+FFFF in a JSON array or object serialized by Spark.

    Sequences that are double-escaped in the payload are literal string content and are left as is.
    """

    def unescape_token(token: Column) -> Column:
        is_literal = col("payload").contains(replace(token, lit("\\"), lit("\\\\")))
        character = F.decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(_SURROGATE_PAIR) & ~is_literal, character).otherwise(
            token
        )

    tokens = regexp_extract_all(text, lit(rf"(?s){_SURROGATE_PAIR}|\\.?|[^\\]++"), 0)
    needs_unescaping = text.contains(_SURROGATE) & (
        text.startswith("[") | text.startswith("{")
    )
    return when(
        needs_unescaping, array_join(transform(tokens, unescape_token), "")
    ).otherwise(text)


def _capture_from_typed(
    parsed: Column, header: list[_HeaderField], fields: PayloadFields
) -> Column:
    """Build the capture struct for a payload that matches the schema and has every header field."""

    def get_defect(face: Column) -> Column:
        return when(face.isNull(), NULL_FACE).when(face[fields.ids].isNull(), NO_IDS)

    return struct(
        *(parsed[field.name].alias(field.column) for field in header),
        *(lit(True).alias(flag) for flag in ("is_object", "has_time", "faces_ok")),
        parsed[fields.faces][fields.ids].alias("faces"),
        transform(parsed[fields.faces], get_defect).alias("face_defects"),
        parse_seconds(parsed[fields.time]).alias("event_seconds"),
        lit(READABLE).alias("status"),
    )


def _capture_from_field_map(
    entries: Column, header: list[_HeaderField], fields: PayloadFields
) -> Column:
    """Build the capture struct on the fallback path, from the map entries of ``parse_json_fields``."""
    faces_text = _last_value(entries, fields.faces)

    def build_struct(faces: Column) -> Column:
        return struct(
            *(
                _last_value(entries, name, default).alias(column)
                for column, name, default in header
            ),
            entries.isNotNull().alias("is_object"),
            array_contains(entries["key"], fields.time).alias("has_time"),
            (faces.isNotNull() | faces_text.isNull()).alias("faces_ok"),
            faces["ids"].alias("faces"),
            faces["defect"].alias("face_defects"),
        )

    def add_derived_fields(capture: Column) -> Column:
        seconds = parse_seconds(capture["event_time"])
        return capture.withField("event_seconds", seconds).withField(
            "status", _decode_status(capture)
        )

    return let(let(_parse_faces(faces_text, fields), build_struct), add_derived_fields)


def _parse_faces(faces_text: Column, fields: PayloadFields) -> Column:
    """Return each face's ``ids`` or ``defect``, or null if the input is not a face or face array.

    IDs are parsed as an array, a string and a variant. The last two distinguish a wrong type from a
    missing value, even when a face has duplicate keys and only an earlier value is an array.
    Spark tolerates malformed JSON in fields it parses, so an empty schema is used to check the syntax.
    """

    def validate_face(parsed: Column) -> Column:
        face = parsed["list"]
        text = parsed["text"][fields.ids]
        is_string = schema_of_variant(parsed["variant"][fields.ids]).eqNullSafe(
            "STRING"
        )
        ids = when(text.startswith("[") & ~is_string, face[fields.ids])
        defect = (
            when(face.isNull(), NULL_FACE)
            .when(text.isNull(), NO_IDS)
            .when(ids.isNull(), IDS_NOT_ARRAY)
        )
        unescaped_ids = transform(ids, _unescape_surrogate_pairs)
        return struct(unescaped_ids.alias("ids"), defect.alias("defect"))

    ids_types = {
        "list": ArrayType(StringType()),
        "text": StringType(),
        "variant": VariantType(),
    }
    parsed_arrays = (
        from_json(faces_text, _faces_type(fields, ids_type), _JSON_OPTIONS).alias(name)
        for name, ids_type in ids_types.items()
    )
    is_well_formed = from_json(
        faces_text, ArrayType(StructType()), _JSON_OPTIONS
    ).isNotNull()
    return when(is_well_formed, transform(arrays_zip(*parsed_arrays), validate_face))


def _faces_type(fields: PayloadFields, ids_type: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(fields.ids, ids_type)]))


def _last_value(entries: Column, field: str, default: str | None = None) -> Column:
    """Return a field's last value. With duplicate keys, a map lookup would return the first."""
    values = F.filter(entries, lambda entry: entry["key"] == field)["value"]
    return element_at(concat(array(lit(default)), values), -1)


def _decode_status(capture: Column) -> Column:
    is_blank = col("payload").isNull() | col("payload").rlike(_BLANK_TEXT)
    return (
        when(~capture["is_object"], when(is_blank, BLANK).otherwise(MALFORMED))
        .when(
            capture["device_id"].isNull() | capture["event_time"].isNull(), NULL_HEADER
        )
        .when(~capture["faces_ok"], BAD_ARRAY)
        .otherwise(READABLE)
    )
