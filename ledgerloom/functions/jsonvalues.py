"""Type checks on JSON text, parsed once into Spark's VARIANT type.

from_json coerces and silently nulls mistyped fields, so request bodies and
stored carts are parsed with try_parse_json and inspected by the JSON type
of each value: absent (SQL null), explicit null, string, number, array or
object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|INTEGER|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse(text: Column) -> Column:
    """VARIANT of `text`; null when it is null or not one valid JSON value.

    The JSON parser ignores what follows a complete value. Inside an array and
    inside an object, anything that follows the text's value is an error in
    at least one of the two, or a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & keyed.isNotNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """The value under key `name` as VARIANT; SQL null when absent or `v` is not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_numeric_text(v: Column) -> Column:
    """A JSON string holding a number."""
    return is_string(v) & F.coalesce(F.try_variant_get(v, "$", "string").rlike(_NUMBER_TEXT), F.lit(False))


def exact_decimal(v: Column, path: str) -> Column:
    """The number at `path` as decimal(38,9), further digits cut off.

    Unlike rounding, cutting leaves the result of a later rounding to cents or thousandths as it is.
    """
    fine = F.try_variant_get(v, path, "decimal(38,20)")
    cut = F.when(fine >= 0, F.floor(fine, F.lit(9))).otherwise(F.ceil(fine, F.lit(9))).cast("decimal(38,9)")
    return F.coalesce(cut, F.try_variant_get(v, path, "decimal(38,9)"))


def is_whole_number(v: Column) -> Column:
    """An integer, a float with no fraction, or a string holding an integer, within bigint."""
    as_dec = F.try_variant_get(v, "$", "decimal(38,9)")
    whole = as_dec.isNotNull() & (as_dec == F.floor(as_dec)) & F.try_variant_get(v, "$", "bigint").isNotNull()
    return (is_number(v) | is_string(v)) & F.coalesce(whole, F.lit(False))


def element_count(v: Column) -> Column:
    """Number of elements of a JSON array (null for other values)."""
    return F.when(is_array(v), F.size(F.try_variant_get(v, "$", "array<variant>")))


def is_empty_value(v: Column) -> Column:
    """An empty array, empty object or empty string."""
    t = json_type(v)
    return (
        (t.startswith("ARRAY") & (element_count(v) == 0))
        | (t == F.lit("OBJECT<>"))
        | ((t == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit("")))
    )
