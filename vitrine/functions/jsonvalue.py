"""Reading JSON member values the way the Python services read them.

Members arrive as variants (``try_parse_json``). The helpers keep apart an
absent member, a JSON null and the different JSON kinds, which a plain string
extraction would merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """The body as a variant when it is a JSON object, else an empty object.

    A missing body, broken JSON or any non-object value reads as ``{}``.
    """
    empty = F.parse_json(F.lit("{}"))
    # bound once through a lambda variable, so the body is parsed a single time
    return F.element_at(
        F.transform(
            F.array(F.try_parse_json(text)),
            lambda v: F.when(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), v).otherwise(empty),
        ),
        1,
    )


def member(obj: Column, name: str) -> Column:
    """The member as a variant; SQL null when absent, variant null for JSON null."""
    path = f"$.{name}" if _simple(name) else f"$['{name}']"
    return F.variant_get(obj, path, "variant")


def _simple(name: str) -> bool:
    return name.replace("_", "").isalnum()


def kind(v: Column) -> Column:
    """JSON kind of a variant: absent, null, boolean, integer, number, string, array, object."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(s == "STRING", F.lit("string"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def python_text(v: Column, absent: str) -> Column:
    """``str()`` of a member as the service stored it.

    Strings as they are, JSON null as ``None``, booleans as ``True`` / ``False``,
    numbers and containers in their JSON spelling; ``absent`` when missing.
    """
    k = kind(v)
    return (
        F.when(k == "absent", F.lit(absent))
        .when(k == "null", F.lit("None"))
        .when(k == "string", F.variant_get(v, "$", "string"))
        .when(k == "boolean", F.when(F.variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(v))
    )


def integer_like(v: Column, booleans: bool = False) -> tuple[Column, Column]:
    """``int(value)`` as the services apply it to a count or rating.

    Returns ``(ok, value)``: a JSON number is truncated toward zero, a string
    holding an integer is read as that integer; anything else is not ok. With
    ``booleans``, true counts as 1 and false as 0.
    Values are capped to the long range only for comparison purposes by
    returning them as ``decimal(38,0)``.
    """
    k = kind(v)
    num = F.try_variant_get(v, "$", "double")
    truncated_num = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).cast("decimal(38,0)")
    text = F.try_variant_get(v, "$", "string")
    int_text = F.regexp_extract(text, r"^[\t\n\x0b\x0c\r ]*([+-]?[0-9]+)[\t\n\x0b\x0c\r ]*$", 1)
    from_text = int_text.try_cast("decimal(38,0)")
    ok = (k.isin("integer", "number") & truncated_num.isNotNull()) | ((k == "string") & (int_text != "") & from_text.isNotNull())
    value = F.when(k.isin("integer", "number"), truncated_num).when(k == "string", from_text)
    if booleans:
        bit = F.when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("int").cast("decimal(38,0)"))
        ok, value = ok | bit.isNotNull(), F.coalesce(bit, value)
    return ok, F.when(ok, value)


def value_text(raw: Column) -> Column:
    """A tag or field value given as JSON text, read as text.

    JSON strings lose their quotes and escapes; other values stay as written.
    """
    t = F.trim(raw)
    return F.when(t.startswith('"'), F.try_variant_get(F.try_parse_json(t), "$", "string")).otherwise(t)


_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def truthy(raw: Column) -> Column:
    """Python truthiness of a value given as JSON text.

    Falsy: missing, null, false, any numeric zero, an empty string, list or
    object. Everything else is truthy, including the string ``"false"``.
    """
    t = F.trim(raw)
    squeezed = F.regexp_replace(t, r"\s", "")
    is_zero = t.rlike(_NUMBER) & (t.try_cast("double") == 0)
    falsy = t.isNull() | t.isin("null", "false", '""') | squeezed.isin("[]", "{}") | is_zero
    return ~falsy
