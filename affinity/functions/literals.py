"""Decode Python-literal list cells (lists of dicts) into Spark nested columns.

Catalogue, keyword and credit cells hold Python literals such as
``[{'id': 18, 'name': 'Drama', 'note': None}]``.  They are treated as data,
never executed: two JVM-side regular-expression rewrites turn the literal into
JSON (``None``/``True``/``False`` outside strings become JSON keywords and
``\\xHH`` escapes become ``\\u00HH``), then ``from_json`` parses it with
single quotes and any backslash escape allowed.  A cell that is NULL, is not a
list, or does not parse decodes to NULL; callers turn that into an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

# A Python keyword outside any quoted string: the prefix group consumes text and
# whole string literals, so a keyword inside a string is never matched.
_KEYWORD_OUTSIDE_STRINGS = (
    r"""\G((?:[^'"{first}]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+){word}"""
)
# A \xHH escape that is not itself escaped (preceded by an even run of backslashes).
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

# An escape that Python does not know stands for itself, with its backslash.
_PLAIN_ESCAPE = r"""(?<!\\)((?:\\\\)*)\\([^\\'"abfnrtvxuUN0-7\n])"""
# An escape of eight hexadecimal digits that names a character, any other escape, or plain text.
_LONG_ESCAPE = r"\\U(?:000[0-9a-fA-F]|0010)(?!(?<=0000)[dD][89a-fA-F])[0-9a-fA-F]{4}"
_TEXT_PIECES = rf"(?s){_LONG_ESCAPE}|\\.|[^\\]++|\\"
# A comma outside any quoted string that closes a list or a dict.
_LAST_COMMA = (r"""\G((?:[^'",]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|,(?!\s*+[\]}]))*+),""")

_TEXT = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""


def _items(item: str, close: str) -> str:
    """Items between commas up to the closing bracket; a comma after the last is allowed."""
    return rf"(?:\s*+{item}\s*+(?:,|(?={close})))*+\s*+{close}"


def _dict(value: str) -> str:
    return r"\{" + _items(rf"{_TEXT}\s*+:\s*+{value}", r"\}")


def _value(depth: int) -> str:
    """A text, keyword or number, or a list or dict of such values up to ``depth`` levels deep."""
    plain = rf"{_TEXT}|None|True|False|[-+]?+[0-9.]++(?:[eE][-+]?+[0-9]++)?+"
    if depth == 0:
        return f"(?:{plain})"
    inner = _value(depth - 1)
    return rf"(?:{plain}|\[{_items(inner, chr(92) + ']')}|{_dict(inner)})"


# A whole cell: a list of dicts, whose values may be nested two levels deep.
_DICT_LIST = rf"(?s)^[ \t]*+\[{_items(_dict(_value(2)), chr(92) + ']')}\s*+$"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}

NAME_RECORD = StructType([StructField("name", StringType())])
CREW_RECORD = StructType([StructField("name", StringType()), StructField("job", StringType())])
# Cast records are decoded as maps, so that a missing 'character' key (dropped)
# differs from a None value (kept).
CAST_RECORD = MapType(StringType(), StringType())


def _long_escapes(cell: Column) -> Column:
    """Replace each escape of the form ``\\U0001F600`` by its character."""
    pieces = F.regexp_extract_all(cell, F.lit(_TEXT_PIECES), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(
        p.rlike(f"^{_LONG_ESCAPE}$"), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"))
        .otherwise(p)), "")


def literal_to_json(cell: Column) -> Column:
    """Rewrite Python-literal text into JSON text, leaving string contents alone."""
    out = cell
    for word, json_word in (("None", "null"), ("True", "true"), ("False", "false")):
        pattern = _KEYWORD_OUTSIDE_STRINGS.format(first=word[0], word=word)
        out = F.regexp_replace(out, pattern, "$1" + json_word)
    out = F.regexp_replace(out, _PLAIN_ESCAPE, r"$1\\\\$2")
    out = F.when(cell.rlike(r",\s*[\]}]"), F.regexp_replace(out, _LAST_COMMA, "$1")).otherwise(out)
    out = F.when(cell.contains("\\U"), _long_escapes(out)).otherwise(out)
    return F.regexp_replace(out, _HEX_ESCAPE, r"$1\\u00$2")


def decode_literal_list(cell: Column, element_type: DataType) -> Column:
    """Parse a Python-literal list cell as ``array<element_type>``; NULL unless a list."""
    is_list = cell.rlike(_DICT_LIST)
    parsed = F.from_json(literal_to_json(cell), ArrayType(element_type), _JSON_OPTIONS)
    return F.when(is_list, parsed)


def decode_nested(df: DataFrame, column: str, element_type: DataType, alias: str | None = None) -> DataFrame:
    """Replace a literal-text column by its decoded nested form (NULL when not a list)."""
    return df.withColumn(alias or column, decode_literal_list(F.col(column), element_type))


def record_names(records: Column) -> Column:
    """The 'name' of each decoded record in order; records without one add nothing."""
    names = F.transform(records, lambda r: r["name"])
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def extract_names(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Replace a literal list-of-dicts column by the list of its records' names."""
    return df.withColumn(alias or column, literal_names(F.col(column)))


def literal_names(cell: Column) -> Column:
    """Names of a Python-literal list-of-dicts cell; a non-list or bad cell gives []."""
    return record_names(decode_literal_list(cell, NAME_RECORD))
