"""Classify raw feed lines and parse statuses into typed columns.

Parsing directly into typed columns is too permissive: it coerces numbers to strings, "NaN" to a number and
dates to timestamps, and ignores anything after the first object. Known fields are therefore parsed as variants,
which preserve their JSON types, and validated against ``STATUS_FIELDS`` before casting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.text import is_blank
from postlens.operators.records import with_window

STATUS = "status"
BLANK = "blank"
NOTICE = "notice"
MALFORMED = "malformed"


@dataclass(frozen=True)
class FieldSpec:
    """A status field's path, its expected JSON type, and whether it may be missing or null."""

    path: str
    json_type: str
    optional: bool = True


STATUS_FIELDS = (
    FieldSpec("id", "integer", optional=False),
    FieldSpec("user.id", "integer", optional=False),
    FieldSpec("text", "string"),
    FieldSpec("geoLocation", "object"),
    FieldSpec("geoLocation.latitude", "number"),
    FieldSpec("geoLocation.longitude", "number"),
    FieldSpec("mediaEntities", "array"),
    FieldSpec("ts", "string"),
)
CONTROL_MESSAGE_FIELDS = ("delete", "limit")
DELETED_ID_PATH = "delete.status.id"

# Type names returned by schema_of_variant for each JSON scalar. Integers beyond 64 bits are decimals or doubles.
_VARIANT_SCALAR_TYPES = {
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
}
# Only an object or an array can be cast to these types, and casting is cheaper than inferring the nested schema.
_VARIANT_CONTAINER_TYPES = {"object": "struct<>", "array": "array<variant>"}

# ISO 8601 date and time with a zone, in the extended or the basic format.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def _parse_with_checksum(payload_col: str) -> Column:
    """Parse the top-level fields, appending a checksum object to verify that the line is exactly one JSON value.

    The checksum is a hash of the whole line, so trailing text in the line cannot spoof it.
    """
    names = {field.path.partition(".")[0] for field in STATUS_FIELDS} | set(
        CONTROL_MESSAGE_FIELDS
    )
    schema = f"array<struct<{', '.join(f'`{name}`: variant' for name in sorted(names))}, ``: variant>>"
    wrapped = F.concat(
        F.lit("["),
        payload_col,
        F.lit(',{"":'),
        F.xxhash64(payload_col).cast("string"),
        F.lit("}]"),
    )
    return F.from_json(
        wrapped,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def _extract_verified_fields(parsed_col: str, payload_col: str) -> Column:
    checksum = F.try_variant_get(F.get(parsed_col, 1)[""], "$", "bigint")
    return F.when(checksum == F.xxhash64(payload_col), F.get(parsed_col, 0))


def _get_field(path: str) -> Column:
    root_key, _, nested_path = path.partition(".")
    field = F.col("_fields")[root_key]
    return (
        F.try_variant_get(field, f"$.{nested_path}", "variant")
        if nested_path
        else field
    )


def _matches_json_type(value: Column, json_type: str, optional: bool = True) -> Column:
    if json_type in _VARIANT_CONTAINER_TYPES:
        has_type = F.try_variant_get(
            value, "$", _VARIANT_CONTAINER_TYPES[json_type]
        ).isNotNull()
    else:
        has_type = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
            _VARIANT_SCALAR_TYPES[json_type]
        )
    return (
        has_type | value.isNull() | F.is_variant_null(value)
        if optional
        else F.coalesce(has_type, F.lit(False))
    )


def _cast_field(path: str, sql_type: str) -> Column:
    return F.try_variant_get(_get_field(path), "$", sql_type)


def _parse_timestamp(raw_ts: Column) -> Column:
    # Default missing seconds to 00; they appear as ":." after the regex replacement.
    normalised = F.replace(
        F.regexp_replace(raw_ts, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8"),
        F.lit(":."),
        F.lit(":00."),
    )
    return F.when(
        raw_ts.rlike(_ISO_TIMESTAMP_PATTERN), normalised.try_cast("timestamp")
    )


def _is_media_entity(entry: Column) -> Column:
    return _matches_json_type(entry, "object") & _matches_json_type(
        F.try_variant_get(entry, "$.id", "variant"), "integer"
    )


def _first_validation_error() -> Column:
    """Return 'bad <field>' for the first field that fails status validation, or null if all pass."""
    checks = [
        (
            field.path,
            _matches_json_type(_get_field(field.path), field.json_type, field.optional),
        )
        for field in STATUS_FIELDS
    ]
    checks.append(
        (
            "mediaEntities",
            F.forall(_cast_field("mediaEntities", "array<variant>"), _is_media_entity),
        )
    )
    checks.append(
        ("ts", _cast_field("ts", "string").isNull() | F.col("ts").isNotNull())
    )
    return F.coalesce(*(F.when(~is_valid, f"bad {path}") for path, is_valid in checks))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the parsed status columns, which are meaningful only for valid statuses.

    The verdict is 'status', 'blank', 'notice', 'malformed' (not a single JSON object) or 'bad <field>'. For delete
    notices, ``withdrawn_id`` holds the id of the deleted status.

    As a side effect, this enables duplicate variant keys for the session. The setting is read at execution time,
    and without it a single duplicated unknown key would invalidate the entire enclosing object.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Exploding a one-element array blocks predicate pushdown, which would repeat the parse in downstream filters.
    fields = F.explode(F.array(_extract_verified_fields("_parsed", "payload")))
    parsed = lines.withColumn("_parsed", _parse_with_checksum("payload")).withColumn(
        "_fields", fields
    )
    validated = parsed.withColumn(
        "ts", _parse_timestamp(_cast_field("ts", "string"))
    ).withColumn("_fault", _first_validation_error())
    verdict = (
        F.when(is_blank("payload"), BLANK)
        .when(F.col("_fields").isNull(), MALFORMED)
        .when(F.col("_fault").isNull(), STATUS)
        .when(F.coalesce(*map(_get_field, CONTROL_MESSAGE_FIELDS)).isNotNull(), NOTICE)
        .otherwise(F.col("_fault"))
    )
    is_delete_candidate = F.col("_fault").isNotNull() & _matches_json_type(
        _get_field(DELETED_ID_PATH), "integer"
    )
    return validated.select(
        *lines.columns,
        verdict.alias("verdict"),
        F.when(is_delete_candidate, _cast_field(DELETED_ID_PATH, "bigint")).alias(
            "withdrawn_id"
        ),
        _cast_field("id", "bigint").alias("id"),
        _cast_field("user.id", "bigint").alias("user_id"),
        _cast_field("text", "string").alias("text"),
        _cast_field("geoLocation", schemas.POINT).alias("geo_location"),
        _cast_field("mediaEntities", "array<struct<id: bigint>>").alias(
            "media_entities"
        ),
        "ts",
    )


def select_valid_statuses(classified: DataFrame) -> DataFrame:
    """Return the valid statuses with their ``line_id`` and status columns."""
    return classified.filter(F.col("verdict") == STATUS).select(
        "line_id", *schemas.STATUS_COLUMNS
    )


def select_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return non-status lines with their raw payload, rejection ``reason`` and, for text input, ``source_file``."""
    source_file = (
        F.col("source_file")
        if "source_file" in classified.columns
        else F.lit(None).cast("string")
    )
    return classified.filter(F.col("verdict") != STATUS).select(
        "line_id",
        "received_at",
        "payload",
        F.col("verdict").alias("reason"),
        source_file.alias("source_file"),
    )


def select_statuses_and_deletions(classified: DataFrame) -> DataFrame:
    """Union valid statuses with delete notices, which are flagged ``deleted`` and have only ids and an arrival time."""
    notices = classified.filter(F.col("withdrawn_id").isNotNull())
    deletions = notices.selectExpr(
        "line_id", "withdrawn_id AS id", "received_at", "true AS deleted"
    )
    return (
        select_valid_statuses(classified)
        .withColumn("deleted", F.lit(False))
        .unionByName(deletions, allowMissingColumns=True)
    )


def health_by_window(lines: DataFrame) -> DataFrame:
    """Count statuses, keep-alives, notices and invalid lines per arrival window."""
    verdict = F.col("verdict")
    return (
        with_window(classify_lines(lines))
        .groupBy("window_end_ms")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(verdict == STATUS).alias("n_status"),
            F.count_if(verdict == BLANK).alias("n_blank"),
            F.count_if(verdict == NOTICE).alias("n_notice"),
            F.count_if(~verdict.isin(STATUS, BLANK, NOTICE)).alias("n_broken"),
        )
    )
