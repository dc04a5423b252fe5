"""Strict (RFC 8259) JSON parsing on top of ``from_json``.

``from_json`` stops after the first value, so it accepts ``{"a": 1} junk``. This module wraps the text in an envelope,
``{"<opening>": <text>, "<closing>": null}``, which has exactly those two keys only if the text is exactly one
value. The keys are random, so that input cannot close the envelope early and inject its own.

The parser has limits that are not configurable. It rejects member names over 50,000 characters, can skip but not copy
values nested over 1,000 levels deep, and normalises the numbers it copies. The few affected inputs are reparsed.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import evaluated_once

STRING_TAG = "s"

_OPENING, _CLOSING, _NUMBER_MARK, _LONG_NAME = (secrets.token_hex(8) for _ in range(4))
_UNLIMITED = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}

# Input shorter than this cannot exceed any parser limit.
_ALWAYS_PARSEABLE_BYTES = 2_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,20000}+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NON_KEY_TOKEN = rf'[^"]++|{_STRING}(?!\s*+:)'
_REWRITTEN_NUMBER = r'^(?:0|"-?Infinity"|-?\d+\.\d+(?:E-?\d+)?)$'


def object_type(names: Sequence[str], member_type: str = "string") -> str:
    """Return a struct DDL type that reads only the named members of an object. Missing members are null."""
    return f"struct<{', '.join(f'`{name}`: {member_type}' for name in names)}>"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_with_envelope(text: str, data_type: str) -> str:
    envelope = (
        f"""concat('{{"members":{{"{_OPENING}":', {text}, ',"{_CLOSING}":null}}}}')"""
    )
    options = ", ".join(f"'{option}', '{value}'" for option, value in _OPTIONS.items())
    return f"from_json({envelope}, 'members map<string, {data_type}>, corrupt string', map({options}))"


def _unwrap_envelope(envelope: str) -> str:
    is_valid = f"{envelope}.corrupt IS NULL AND map_keys({envelope}.members) = array('{_OPENING}', '{_CLOSING}')"
    return f"IF({is_valid}, {envelope}.members['{_OPENING}'], NULL)"


def parse_strict(text: str, data_type: str) -> str:
    """Return SQL that parses the SQL expression ``text``; null unless it is exactly one JSON value of the given type.

    For string-typed fields, a JSON string yields its content and any other value its compact JSON text. Maps
    preserve all members in source order, including duplicate keys.
    """
    return _let(
        "envelope", _parse_with_envelope(text, data_type), _unwrap_envelope("envelope")
    )


def with_parsed(
    df: DataFrame, output_column: str, text: Column, data_type: str
) -> DataFrame:
    """Add the ``parse_strict`` result for ``text`` as ``output_column``, evaluated once per row."""
    envelope = evaluated_once(F.expr(_parse_with_envelope("_text", data_type))).alias(
        "_envelope"
    )
    envelope_df = df.withColumn("_text", text).select("*", envelope)
    return envelope_df.selectExpr(
        "* EXCEPT (_text, _envelope)",
        f"{_unwrap_envelope('_envelope')} AS {output_column}",
    )


def is_single_json_value(text: str) -> str:
    """Return SQL that checks whether ``text`` is exactly one JSON value, of any nesting depth.

    Only a single value is valid both as an object member's value and as the contents of an array.
    """
    as_member, as_element = (
        f"""concat('{{"":{left}', {text}, '{right}}}')"""
        for left, right in (("", ""), "[]")
    )
    return f"{parse_strict(as_member, object_type(()))} IS NOT NULL AND {parse_strict(as_element, object_type(()))} IS NOT NULL"


def may_exceed_limits(text: Column) -> Column:
    """Check whether the text is long enough that it could fail to parse despite being valid JSON."""
    return F.octet_length(text) > _ALWAYS_PARSEABLE_BYTES


def shorten_long_keys(text: Column) -> Column:
    """Replace very long member names with a short placeholder, without changing whether the JSON is valid."""
    return F.regexp_replace(
        text,
        rf"\G((?:{_NON_KEY_TOKEN}|{_SHORT_STRING})*+){_VALID_STRING}",
        f'$1"{_LONG_NAME}"',
    )


def _extract_raw_members(text: str, members: Sequence[str]) -> str:
    """Return SQL that extracts members of a valid object in one pass, or separately if any is too deep to copy."""
    # Wrap numbers in marked strings so that the parser does not normalise them.
    number_pattern = rf'\G((?:[^"\d-]++|{_STRING})*+)([-+.\deE]++)'
    marked = f"""regexp_replace({text}, r'{number_pattern}', '$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"')"""
    unmarked = f"""IF(contains(value, '{_LONG_NAME}'), NULL, regexp_replace(value, '"?{_NUMBER_MARK}"?', ''))"""

    def extract_member(member: str) -> str:
        value = f"IF(at_once IS NULL, {parse_strict('marked', object_type([member]))}.`{member}`, at_once.`{member}`)"
        return f"{_let('value', value, unmarked)} AS `{member}`"

    fields = f"struct({', '.join(map(extract_member, members))})"
    return _let(
        "marked",
        marked,
        _let("at_once", parse_strict("marked", object_type(members)), fields),
    )


def with_members(
    df: DataFrame,
    output_column: str,
    text: Column,
    members: Sequence[str],
    exact: Sequence[str],
) -> DataFrame:
    """Add ``output_column``, a struct of ``members`` as strings; null unless ``text`` is exactly one JSON object.

    Validity does not depend on which members are requested. Members in ``exact`` keep their original number
    formatting. A member that exceeds the parser's limits is null and does not affect the others.
    """
    rewrite_check_template = (
        "left({0}, 1) IN ('[', '{{') OR octet_length({0}) < 30 AND {0} RLIKE r'{1}'"
    )
    maybe_rewritten = " OR ".join(
        rewrite_check_template.format(f"_first.`{member}`", _REWRITTEN_NUMBER)
        for member in exact
    )
    needs_reparse = F.when(F.isnull("_first"), may_exceed_limits(text)).otherwise(
        F.expr(maybe_rewritten or "false")
    )
    reparse_sql = f"IF({parse_strict('again', object_type(()))} IS NULL, NULL, {_extract_raw_members('again', members)})"
    result = F.expr(
        _let("again", "_again", f"IF(again IS NULL, _first, {reparse_sql})")
    )
    first_pass_df = with_parsed(df, "_first", text, object_type(members))
    reparse_input_df = first_pass_df.withColumn(
        "_again", F.when(needs_reparse, shorten_long_keys(text))
    )
    return reparse_input_df.select(
        "*", evaluated_once(result).alias(output_column)
    ).drop("_first", "_again")


def trim_whitespace(text: Column) -> Column:
    """Trim the whitespace that JSON allows around a value."""
    return F.btrim(text, F.lit(" \t\r\n"))


def tag_strings(text: Column) -> Column:
    """Prefix every string in a JSON text with ``STRING_TAG``, including member names.

    Parsed as strings, ``"5"`` and ``5`` are identical. After tagging, a value's first character identifies its type.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{STRING_TAG}$1')


def extract_value_initials(tagged_text: Column) -> Column:
    """Replace each member value in tagged JSON with its first character. The full value follows under an empty key."""
    return F.regexp_replace(
        tagged_text,
        rf'\G((?:{_NON_KEY_TOKEN})*+{_STRING}\s*+:)(?=\s*+"?+(.))',
        '$1"$2","":',
    )


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a value parsed from tagged text, given the value or just its first character."""
    return (
        F.when(value.isNull() | (value == "n"), "null")
        .when(value.startswith(STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false", "t", "f"), "boolean")
        .otherwise("number")
    )
