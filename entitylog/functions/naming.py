"""Catalog names for entity views and their columns.

Views are named ``brv_<type>`` when the type is already a safe name
(``[a-z0-9_]+``). Any other type text (``ad-stat``, ``Ad_stat``, ``заказ``,
``odd type``) is lowered and sanitized, then given a hash suffix of the exact
type text, so different texts always get different, stable names.

View columns are the three fixed envelope columns followed by one column per
payload key. A key that equals a fixed column (ignoring case) is prefixed
with ``entity_``; a name that still clashes, ignoring case, with a fixed
column or an earlier name gets the smallest free ``_2``, ``_3``, ... suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitylog.constants import FIXED_COLUMNS, STORE_TABLE_PREFIX, VIEW_PREFIX
from entitylog.functions.json import sql_ident


def view_name_sql(type_sql: str) -> str:
    return (
        f"CASE WHEN {type_sql} RLIKE '^[a-z0-9_]+\\\\z' THEN concat('{VIEW_PREFIX}', {type_sql}) "
        f"ELSE concat('{VIEW_PREFIX}', "
        f"coalesce(concat(nullif(trim(BOTH '_' FROM regexp_replace(lower({type_sql}), '[^a-z0-9_]+', '_')), ''), '_'), ''), "
        f"'h', substr(sha2({type_sql}, 256), 1, 16)) END"
    )


def view_name(col: str) -> Column:
    """Safe, distinct and stable catalog view name of an entity type column."""
    return F.expr(view_name_sql(sql_ident(col)))


def view_name_of(entity_type: str) -> str:
    """Python twin of :func:`view_name` for one type, used when registering views."""
    import hashlib
    import re

    if re.fullmatch(r"[a-z0-9_]+", entity_type):
        return VIEW_PREFIX + entity_type
    cleaned = re.sub(r"[^a-z0-9_]+", "_", entity_type.lower()).strip("_")
    digest = hashlib.sha256(entity_type.encode("utf-8")).hexdigest()[:16]
    return VIEW_PREFIX + (cleaned + "_" if cleaned else "") + "h" + digest


def list_view_name_of(entity_type: str, key: str) -> str:
    """Name of the view over one list key of a type; the hash keeps keys apart that differ only in case or marks."""
    import hashlib
    import re

    cleaned = re.sub(r"[^a-z0-9_]+", "_", key.lower()).strip("_")
    digest = hashlib.sha256(f"{entity_type}\0{key}".encode()).hexdigest()[:16]
    return f"{view_name_of(entity_type)}__{cleaned}_{digest}"


def column_names_sql(keys_sql: str) -> str:
    """Array of view column names for an array of payload keys, same order."""
    fixed = "array(" + ", ".join(f"'{c}'" for c in FIXED_COLUMNS) + ")"
    base = (
        f"CASE WHEN lower(k) IN ({', '.join(repr(c) for c in FIXED_COLUMNS)}) "
        f"THEN concat('entity_', k) ELSE k END"
    )
    # Names taken so far are kept in lower case; numbers are tried only for names that clash.
    # Only names that start with the clashing one and a line can take its numbers.
    rivals = f"size(filter(acc.taken, t -> startswith(t, concat(lower({base}), '_'))))"
    numbered = f"transform(sequence(2, {rivals} + 2), n -> concat(({base}), '_', n))"
    pick = (
        f"CASE WHEN NOT array_contains(acc.taken, lower({base})) THEN ({base}) "
        f"ELSE element_at(filter({numbered}, c -> NOT array_contains(acc.taken, lower(c))), 1) END"
    )
    return (
        f"aggregate({keys_sql}, named_struct('names', cast(array() AS array<string>), 'taken', {fixed}), "
        f"(acc, k) -> element_at(transform(array({pick}), p -> named_struct("
        f"'names', concat(acc.names, array(p)), 'taken', concat(acc.taken, array(lower(p))))), 1), acc -> acc.names)"
    )


def column_names(keys_col: str) -> Column:
    """View column names for an ``array<string>`` column of payload keys."""
    return F.expr(column_names_sql(sql_ident(keys_col)))
