"""Exact-type JSON field access, evaluated inside the JVM.

Payloads are parsed once with ``from_json`` into a struct whose fields are VARIANT values. A
VARIANT keeps the JSON type of each value, so a field can be read strictly: an integer field
accepts only a JSON integer (not ``"200"`` and not ``-50.5``), a string field only a JSON string,
and a struct field only a JSON object. Unknown fields are skipped by the parser and never built.
Values that are not a JSON object (cut off, arrays, scalars) give NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "end of text"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON text into ``struct<field variant, ...>``; NULL for any text that is not one object.

    A parser stops at the end of the first value and never sees what follows. So the text is put
    into an array before a closing element: anything after the object breaks the array or adds to it.
    """
    element = ", ".join(f"`{name}`: variant" for name in fields) + f", `{END}`: int"
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{END}":0}}]')), f"array<struct<{element}>>", STRICT)
    # the filter's variable stands for the parsed array, so the text is parsed once for all checks
    whole = F.filter(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[END] == 0))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_object_parse(parsed: Column) -> Column:
    """True when the parsed text was a JSON object."""
    return parsed.isNotNull()


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT as Spark names it: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", v.cast("string"))


def as_integer(v: Column) -> Column:
    """The value when it is a JSON integer within the bigint range, else NULL."""
    return F.when(json_type(v) == "BIGINT", v.cast("bigint"))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")


def as_decimal(v: Column, precision: int = 9, scale: int = 6) -> Column:
    """A JSON number as ``decimal(precision, scale)``; NULL for other types or when it does not fit."""
    return F.when(is_number(v), v.try_cast(f"decimal({precision},{scale})"))


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT<")


def member(v: Column, name: str) -> Column:
    """Field ``name`` of a VARIANT object as a VARIANT (NULL when absent or not an object)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def members(v: Column, names: Iterable[str] | None = None) -> Column:
    """The fields of a VARIANT object as VARIANTs: those in ``names`` as a struct, else all as a map.

    NULL when the value is absent, JSON null or not an object.
    """
    wanted = "map<string,variant>" if names is None else f"struct<{', '.join(f'`{n}`: variant' for n in names)}>"
    return F.try_variant_get(v, "$", wanted)


def txn_struct(fields: Column) -> Column:
    """The ``members`` of a JSON ``{"amount": int, "atm": string}`` object as ``struct<amount bigint, atm string>``.

    NULL when there is no object; inside, a wrongly typed or missing field is NULL.
    """
    return F.when(
        fields.isNotNull(),
        F.struct(as_integer(fields["amount"]).alias("amount"),
                 as_string(fields["atm"]).alias("atm")),
    )
