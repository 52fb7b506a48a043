"""JSON helpers shared by the topics. Each message holds one JSON object, which may be malformed."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Searching a payload for more terms than this takes about as long as parsing it.
MAX_PREFILTER_TERMS = 16

_CORRUPT_RECORD_COLUMN = "_damage"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}

# Capture the text before the next number that is not a plain integer, then that number. Each match
# starts where the last one ended and skips whole strings, so string contents are never modified.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_DECIMAL_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!-0)-?\d++(?![.eE]))*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
# Matches the end of any such number. This precheck costs a third as much as the full pattern.
_DECIMAL_END_PATTERN = r"[.eE+-]\d++\s*+[,}\]]"


def quote_decimals(payload: Column) -> Column:
    """Quote decimal literals so that parsing preserves their exact text.

    Spark's JSON reader parses them as doubles, which turns ``395.90`` into ``395.9`` and
    loses cent precision on very large amounts.
    """
    quoted = F.regexp_replace(payload, _DECIMAL_PATTERN, '$1"$2"')
    return F.when(payload.rlike(_DECIMAL_END_PATTERN), quoted).otherwise(payload)


def with_parsed_json(
    messages: DataFrame, schema: str, json_text: Column | str = "payload"
) -> DataFrame:
    """Parse ``json_text`` once per message and add the result as ``doc``.

    The single-element explode stops the optimizer from inlining the parse into each downstream
    predicate. Filters on the original message columns are still pushed down to the scan.
    """
    document = F.from_json(
        json_text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _JSON_OPTIONS
    )
    return messages.select("*", F.explode(F.array(document)).alias("doc"))


def is_malformed() -> Column:
    """True where ``doc`` is null or was flagged as a corrupt record."""
    return F.expr(f"doc IS NULL OR doc.{_CORRUPT_RECORD_COLUMN} IS NOT NULL")


def fault(is_incomplete: Column) -> Column:
    """Return the rejection reason (``empty``, ``malformed``, ``incomplete``), or null if valid."""
    parse_error = F.expr("if(trim(payload) != '', 'malformed', 'empty')")
    return (
        F.when(is_malformed(), parse_error)
        .when(is_incomplete, "incomplete")
        .alias("fault")
    )


def may_contain_text(*terms: str) -> Column:
    """Build a cheap prefilter that matches payloads containing any of the ASCII ``terms``.

    This avoids parsing most other messages. Payloads with a Unicode escape that could encode
    part of a term always pass.
    """
    return reduce(or_, map(F.col("payload").contains, [*terms, "\\u00"]))


def may_contain_json_string(*terms: str) -> Column:
    """Build a :func:`may_contain_text` prefilter for whole JSON strings or keys.

    Always true if there are too many terms, or any contains non-ASCII or non-word characters.
    """
    is_plain = all(re.fullmatch(r"\w*", term, re.ASCII) for term in terms)
    if not is_plain or len(terms) > MAX_PREFILTER_TERMS:
        return F.lit(True)
    return may_contain_text(*[f'"{term}"' for term in terms])


def _strip_braces(json_text: Column) -> Column:
    return F.nullif(F.substring(json_text, 2, F.length(json_text) - 2), F.lit(""))


def drop_json_members(
    json_text: Column, drop_keys: Sequence[str], reserved_keys: Sequence[str] = ()
) -> Column:
    """Return a JSON object's members as text, excluding ``drop_keys``, or null if none remain.

    Keys matching ``reserved_keys``, ignoring leading underscores, are escaped with an extra one.
    """

    def serialize_member(entry: Column) -> Column:
        escaped_key = F.regexp_replace(
            entry.key, rf"^_*(?:{'|'.join(reserved_keys)})\z", "_$0"
        )
        return _strip_braces(
            F.to_json(
                F.create_map(escaped_key if reserved_keys else entry.key, entry.value)
            )
        )

    entries = F.map_entries(F.from_json(json_text, "map<string,variant>"))
    retained_entries = F.filter(entries, lambda entry: ~entry.key.isin(*drop_keys))
    return F.nullif(
        F.array_join(F.transform(retained_entries, serialize_member), ","), F.lit("")
    )


def drop_compact_json_members(
    json_text: Column, drop_keys: Sequence[str], reserved_keys: Sequence[str]
) -> Column:
    """Apply :func:`drop_json_members` to Spark-serialized JSON, parsing only when necessary."""
    # A member just before the final brace is top-level, so it can be removed without parsing.
    trimmed = F.regexp_replace(
        json_text, rf',"(?:{"|".join(drop_keys)})":\d++}}\z', "}"
    )
    json_text = trimmed if drop_keys else json_text
    needs_rewrite = json_text.rlike(
        f'"_*(?:{"|".join([*drop_keys, *reserved_keys])})":'
    )
    rewritten = drop_json_members(json_text, drop_keys, reserved_keys)
    return F.when(needs_rewrite, rewritten).otherwise(_strip_braces(json_text))


def json_object(*members: Column, **values: Column) -> Column:
    """Build a JSON object from already serialized ``values`` and ``members``, omitting nulls."""
    pairs = [
        F.concat(F.lit(f'"{name}":'), value.cast("string"))
        for name, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs, *members), F.lit("}"))
