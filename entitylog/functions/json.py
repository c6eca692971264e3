"""Column functions over JSON payload text.

Payloads are stored as text. Every function here is a built-in Spark SQL
expression (JSON tokenizer, VARIANT parser, regex), so they stay inside
whole-stage code generation and never leave the JVM.

Each helper exists twice: as SQL text (``*_sql``), used when a catalog view is
defined by SQL, and as a ``Column`` for the DataFrame API. The Column form is
built from the SQL text so both paths compute exactly the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitylog.constants import KEY_PATTERN


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_single_value_sql(text: str) -> str:
    """Whether ``text`` is one JSON value with nothing behind it (read by the streaming tokenizer)."""
    return f"json_array_length(concat('[', {text}, ',0]')) = 2"


def strict_variant_sql(text: str) -> str:
    """VARIANT of ``text`` when it is strict JSON, else NULL.

    ``try_parse_json`` rejects NaN/Infinity, repeated keys and raw control
    characters but ignores anything after the first value. Wrapping the text
    in brackets with a second element behind it, and asking for exactly two elements, rejects
    trailing content (also a bracket that closes the array early) and empty text.
    """
    return (
        f"CASE WHEN {is_single_value_sql(text)} "
        f"THEN try_parse_json({text}) END"
    )


def strict_object_sql(text: str) -> str:
    """``map<string, variant>`` of a strict JSON object, NULL for anything else."""
    return f"try_cast({strict_variant_sql(text)} AS map<string, variant>)"


def variant_key_sql(variant: str, key: str) -> str:
    """Value of one top-level key of a VARIANT column, in a form that Parquet scans answer from that key's own column."""
    if "'" in key and '"' in key:  # no path can name such a key
        return f"element_at(try_cast({variant} AS map<string, variant>), {sql_string(key)})"
    quote = '"' if "'" in key else "'"
    path = f"$[{quote}{key}{quote}]"
    return f"variant_get({variant}, {sql_string(path)}, 'variant')"


def scalar_text_sql(value: str) -> str:
    """Text of one JSON value held as VARIANT.

    Strings give their unescaped text, booleans ``true``/``false``, numbers a
    text of equal numeric value. JSON null, objects, arrays and a missing
    value give NULL.
    """
    return (
        f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN NULL "
        f"WHEN schema_of_variant({value}) LIKE 'OBJECT%' "
        f"OR schema_of_variant({value}) LIKE 'ARRAY%' THEN NULL "
        f"ELSE try_cast({value} AS string) END"
    )


def value_kind_sql(value: str) -> str:
    """JSON kind of a VARIANT value: string, number, boolean, null, object or array."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN is_variant_null({value}) THEN 'null' "
        f"WHEN schema_of_variant({value}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean' "
        f"WHEN schema_of_variant({value}) LIKE 'OBJECT%' THEN 'object' "
        f"WHEN schema_of_variant({value}) LIKE 'ARRAY%' THEN 'array' "
        f"ELSE 'number' END"
    )


def key_count_sql(text: str) -> str:
    """Number of ``"key":`` occurrences in the text, at any depth; NULL text counts 0."""
    return f"regexp_count(coalesce({text}, ''), {sql_string(KEY_PATTERN)})"


def lenient_keys_sql(text: str) -> str:
    """Top-level keys of a JSON object in document order, each listed once.

    NaN, Infinity and repeated keys are accepted. NULL when the text is not a
    JSON object, or has single-quoted strings or anything behind the object.
    """
    options = "map('allowNonNumericNumbers', 'true', 'allowSingleQuotes', 'false', 'mode', 'PERMISSIVE')"
    single = f"size(from_json(concat('[', {text}, ',0]'), 'array<string>', {options})) = 2"
    return f"CASE WHEN {single} THEN array_distinct(map_keys(from_json({text}, 'map<string, string>', {options}))) END"


# Column forms -------------------------------------------------------------


def _col_sql(c: str | Column) -> str:
    if isinstance(c, str):
        return sql_ident(c)
    raise TypeError("pass a column name; Column objects have no stable SQL text")


def strict_variant(col: str) -> Column:
    return F.expr(strict_variant_sql(_col_sql(col)))


def strict_object(col: str) -> Column:
    return F.expr(strict_object_sql(_col_sql(col)))


def scalar_text(col: str) -> Column:
    """Text of a VARIANT column (see :func:`scalar_text_sql`)."""
    return F.expr(scalar_text_sql(_col_sql(col)))


def value_kind(col: str) -> Column:
    return F.expr(value_kind_sql(_col_sql(col)))


def key_count(col: str) -> Column:
    return F.expr(key_count_sql(_col_sql(col))).cast("int")


def lenient_keys(col: str) -> Column:
    return F.expr(lenient_keys_sql(_col_sql(col)))


def is_strict_json(col: str) -> Column:
    return strict_variant(col).isNotNull()


def string_field(fields_col: str, key: str) -> Column:
    """Text of one top-level key of a ``map<string, variant>`` column if it is a JSON string, else NULL."""
    value = f"element_at({sql_ident(fields_col)}, {sql_string(key)})"
    return F.expr(f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_cast({value} AS string) END")


def number_field(fields_col: str, key: str) -> Column:
    """Number under one top-level key: a JSON number, or a string of plain decimal digits; else NULL."""
    value = f"element_at({sql_ident(fields_col)}, {sql_string(key)})"
    text = f"try_cast({value} AS string)"
    return F.expr(
        f"CASE WHEN {value} IS NULL OR schema_of_variant({value}) RLIKE '^(VOID|BOOLEAN|OBJECT|ARRAY)' THEN NULL "
        f"WHEN schema_of_variant({value}) <> 'STRING' THEN try_cast({value} AS double) "
        f"WHEN {text} RLIKE '^-?[0-9]+([.][0-9]+)?\\\\z' THEN try_cast({text} AS double) END"
    )


def field_text(fields_col: str, key: str) -> Column:
    """Text of one top-level key taken from a ``map<string, variant>`` column.

    The key is a literal: a dotted key such as ``sla.hours`` is one key, not a path.
    """
    value = f"element_at({sql_ident(fields_col)}, {sql_string(key)})"
    return F.expr(scalar_text_sql(value))


# For each column type: the conversion of a JSON value of the fitting kind, and of a fitting text.
TYPED_VALUES = {
    "STRING": (None, "{text}"),
    "BIGINT": ("^(TINYINT|SMALLINT|INT|BIGINT)$", "CASE WHEN {text} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({text} AS bigint) END"),
    "DOUBLE": ("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$",
               "CASE WHEN {text} RLIKE '^-?[0-9]+([.][0-9]+)?\\\\z' THEN try_cast({text} AS double) END"),
    "BOOLEAN": ("^BOOLEAN$", None),
    "DATE": (None, "CASE WHEN {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_cast({text} AS date) END"),
}


def typed_field(fields_col: str, key: str, data_type: str) -> Column:
    """Value of one top-level key as ``data_type`` (a key of ``TYPED_VALUES``); NULL if it does not fit."""
    value = f"element_at({sql_ident(fields_col)}, {sql_string(key)})"
    kind, text = TYPED_VALUES[data_type]
    found = text.format(text=f"try_cast({value} AS string)") if text else "NULL"
    other = f"WHEN schema_of_variant({value}) RLIKE '{kind}' THEN try_cast({value} AS {data_type}) " if kind else ""
    return F.expr(f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {found} {other}END").cast(data_type)


def has_value(fields_col: str, key: str) -> Column:
    """Whether one top-level key holds anything but JSON null."""
    value = f"element_at({sql_ident(fields_col)}, {sql_string(key)})"
    return F.expr(f"{value} IS NOT NULL AND NOT is_variant_null({value})")
