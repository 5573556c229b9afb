"""Reading typed fields out of JSON request payloads held as VARIANT.

Payloads are parsed once with ``try_parse_json``; fields are then read with
``variant_get`` and their JSON type tested with ``schema_of_variant``, so a
number and a numeric string stay distinguishable (``try_variant_get`` alone
would turn the string ``"1"`` into the number 1).
"""

from pyspark.sql import Column, SparkSession, functions as F

from stockledger.functions.text import trim_ws


def parse(col) -> Column:
    """VARIANT of a text that is exactly one JSON value, else null.

    The parser alone stops after the first value.  Inside a list and inside an
    object nothing but a single value parses.  Of repeated keys the last counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """The VARIANT at ``$.name`` (null when absent)."""
    return F.try_variant_get(v, _path(name), "variant")


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL.

    Null when the VARIANT itself is null (the key was absent).
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("OBJECT"))
        .when(s.startswith("ARRAY"), F.lit("ARRAY"))
        .when(s == "STRING", F.lit("STRING"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .when(s == "VOID", F.lit("NULL"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | s.startswith("DECIMAL"), F.lit("NUMBER"))
        .otherwise(s)
    )


def is_integral_type(v: Column) -> Column:
    """True when the VARIANT holds a JSON number without a fraction part."""
    s = F.schema_of_variant(v)
    return s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        s.startswith("DECIMAL") & s.endswith(",0)")
    )


def as_string(v: Column) -> Column:
    """The value when a JSON string, else null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def object_keys(v: Column) -> Column:
    """Keys of a JSON object as array<string>, in text order; null for non-objects."""
    return F.map_keys(as_variant_map(v))


def as_variant_map(v: Column) -> Column:
    """A JSON object as map<string, variant>; null for non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_variant_array(v: Column) -> Column:
    """A JSON array as array<variant>; null for non-arrays."""
    return F.try_variant_get(v, "$", "array<variant>")


def payload_rows(v: Column) -> Column:
    """``values`` as array<variant>: one object as a one-element array, an array as is."""
    return F.coalesce(as_variant_array(v), F.when(as_variant_map(v).isNotNull(), F.array(v)))


def payload_maps(v: Column) -> Column:
    """``values`` as array<map<string, variant>>; what is no object in the array is null."""
    one = as_variant_map(v)
    return F.coalesce(F.try_variant_get(v, "$", "array<map<string,variant>>"), F.when(one.isNotNull(), F.array(one)))


def exact_cast(text: Column, sql_type: str, scale: int) -> Column:
    """Numeric text as ``sql_type``, or null where its ``scale`` decimals would not hold it exactly."""
    plain = text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    finer = text.rlike(r"\.[0-9]{%d}[0-9]*[1-9]" % scale)
    rounded = F.round(text.try_cast("decimal(38,10)"), scale)
    exact = F.when(plain, ~finer).otherwise(text.try_cast("decimal(38,18)") == rounded)
    return F.when(exact, rounded.try_cast(sql_type))


def exact_number(v: Column, sql_type: str, scale: int) -> Column:
    """Cast a JSON number or numeric text exactly, else null.

    ``sql_type`` is the target column type and ``scale`` its number of
    decimals (0 for integers).  A value that would need rounding, or that
    is not a number or numeric text, gives null; the caller tells that
    apart from an explicit JSON null with :func:`json_type`.
    """
    return F.when(json_type(v).isin("NUMBER", "STRING"),
                  exact_cast(trim_ws(F.try_variant_get(v, "$", "string")), sql_type, scale))


# ISO 8601 date, or date and time, with an optional zone.
_ISO_TIME = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
             r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z")


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 text as a timestamp, else null; a bare time of day has no date to take."""
    return F.when(trim_ws(text).rlike(_ISO_TIME), trim_ws(text).try_cast("timestamp"))
