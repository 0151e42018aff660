"""Type-strict access to JSON payloads through Spark's VARIANT type.

Crawled payloads are parsed once with ``try_parse_json``.  A field is read only
when its JSON type is the expected one: a number where text is expected, or text
where a number is expected, reads as null instead of being coerced.  The type
test uses ``schema_of_variant`` on the single field, which only walks that field.

The helpers build SQL expression text over a VARIANT expression ``v`` (a column
name or any SQL expression).  Each field becomes one expression parsed and
resolved inside the JVM, which keeps large record projections cheap to plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expr(sql: str) -> Column:
    return F.expr(sql)


def parse(body: str) -> str:
    """Parse JSON text into a VARIANT; text that does not parse gives null."""
    return f"try_parse_json({body})"


def is_object_text(body: str) -> str:
    """True when the text starts, after white space, with ``{``.

    Combined with a successful parse this means the document is a JSON object,
    without computing the schema of a large document.
    """
    return f"({body} RLIKE '^\\\\s*\\\\{{')"


def field(v: str, name: str) -> str:
    """The raw VARIANT value under ``name`` (null when absent)."""
    return f"try_variant_get({v}, '$.{name}', 'variant')"


def _tag(x: str) -> str:
    return f"schema_of_variant({x})"


def text(v: str, name: str) -> str:
    """A JSON string field, exactly as given; any other type gives null."""
    x = field(v, name)
    return f"CASE WHEN {_tag(x)} = 'STRING' THEN try_variant_get({x}, '$', 'string') END"


def integer(v: str, name: str, spark_type: str = "bigint") -> str:
    """A JSON integer field; fractions, text and values out of range give null."""
    x = field(v, name)
    return f"CASE WHEN {_tag(x)} = 'BIGINT' THEN try_variant_get({x}, '$', '{spark_type}') END"


def integer_or_digits(v: str, name: str, spark_type: str = "bigint") -> str:
    """A JSON integer, or a JSON string of an optional minus and digits."""
    x = field(v, name)
    s = f"try_variant_get({x}, '$', 'string')"
    return (f"CASE WHEN {_tag(x)} = 'BIGINT' THEN try_variant_get({x}, '$', '{spark_type}') "
            f"WHEN {_tag(x)} = 'STRING' AND {s} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({s} AS {spark_type}) END")


def number(v: str, name: str) -> str:
    """A JSON number as a double; integers are accepted, text is not."""
    x = field(v, name)
    return (f"CASE WHEN {_tag(x)} IN ('BIGINT', 'DOUBLE') OR startswith({_tag(x)}, 'DECIMAL') "
            f"THEN try_variant_get({x}, '$', 'double') END")


def array(v: str, name: str) -> str:
    """A JSON array field as ``array<variant>``; other types give null."""
    return f"try_variant_get({v}, '$.{name}', 'array<variant>')"


def integer_items(v: str, name: str) -> str:
    """The integer items of a JSON array, in order with repeats; other items dropped."""
    items = array(v, name)
    ints = (f"transform(filter({items}, x -> schema_of_variant(x) = 'BIGINT'), "
            f"x -> try_variant_get(x, '$', 'int'))")
    return f"filter({ints}, x -> x IS NOT NULL)"
