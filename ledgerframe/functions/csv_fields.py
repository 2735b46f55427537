"""CSV dialect of the export drops, as regular expressions over whole lines and records.

Records end at LF outside double quotes. Fields split at commas; spaces after a comma outside
quotes are skipped. Inside quotes, commas and LF are literal, a backslash-quote is a quote and a
double backslash is a backslash. All patterns use possessive quantifiers so that long quoted
text never makes the JVM regex engine backtrack or recurse per character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a quoted field: runs of ordinary characters or a backslash pair.
_QUOTED_BODY = r'(?:[^"\\]++|\\.)*+'
# A stretch of text that starts and ends outside quotes.
_BALANCED = r'(?:[^"]++|"' + _QUOTED_BODY + r'")*+'
# A line that, read from outside quotes, ends outside quotes.
ENDS_OUTSIDE_FROM_OUTSIDE = r'(?s)^' + _BALANCED + r'$'
# A line that, read from inside quotes, closes them and ends outside quotes.
ENDS_OUTSIDE_FROM_INSIDE = r'(?s)^' + _QUOTED_BODY + r'"' + _BALANCED + r'$'

# Every field is preceded by a separator: the record is prefixed with NUL so that an empty first
# field is still a non-empty match. Spaces are skipped only after a real comma.
# Text between a closing quote and the next comma belongs to the field.
_FIELD = r'(?s)(?:\x00|,[ ]*+)("' + _QUOTED_BODY + r'"[^,]*+|[^,]*+)'
_QUOTED_START = r'(?s)^"(' + _QUOTED_BODY + r')"'
_ESCAPE = r'\\(["\\])'
# Stands for a quoted field without text where a reader tells it from a field with nothing in it.
QUOTED_EMPTY = "\x00"


def line_end_states(line: Column) -> tuple[Column, Column]:
    """(state after the line if it starts outside quotes, if it starts inside); 1 = inside.

    Without a backslash every quote toggles the state, so the parity of the quote count
    decides; only lines holding a backslash, which may escape a quote, need the patterns.
    """
    text = F.coalesce(line, F.lit(""))
    odd = ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2).cast("int")
    escapes = text.contains("\\")
    from_out = F.when(escapes, F.when(text.rlike(ENDS_OUTSIDE_FROM_OUTSIDE), 0).otherwise(1)) \
        .otherwise(odd)
    from_in = F.when(escapes, F.when(text.rlike(ENDS_OUTSIDE_FROM_INSIDE), 0).otherwise(1)) \
        .otherwise(1 - odd)
    return from_out, from_in


def unquote(field: Column) -> Column:
    """Remove the quotes that a field starts with and resolve ``\\"`` and ``\\\\`` inside them."""
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    plain = (field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
             & ~body.contains('"') & ~body.contains("\\"))
    inside = F.regexp_replace(F.regexp_extract(field, _QUOTED_START, 1), _ESCAPE, "$1")
    return (F.when(~field.startswith('"'), field).when(plain, body)
            .when(field.rlike(_QUOTED_START),
                  F.concat(inside, F.regexp_replace(field, _QUOTED_START, ""))).otherwise(field))


def split_fields(record: Column, mark_quoted_empty: bool = False) -> Column:
    """The record's field texts, quotes removed and escapes resolved; empty fields are ''.

    With ``mark_quoted_empty``, a field written as ``""`` comes as :data:`QUOTED_EMPTY`.

    Most records have no quotes, or quotes around every field and nowhere else. These are split at
    their separators; only the others need the pattern of a field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit("\x00"), record), F.lit(_FIELD), 1)
    inner = F.substring(record, F.lit(2), F.length(record) - 2)
    # Every quote inside belongs to a separator.
    all_quoted = (record.startswith('"') & record.endswith('"') & (F.length(record) >= 2)
                  & ~record.contains("\\") & ~F.replace(inner, F.lit('","'), F.lit("")).contains('"'))
    if mark_quoted_empty:
        all_quoted &= ~record.contains('""')
        fields = F.transform(raw, lambda f: F.when(f == '""', QUOTED_EMPTY).otherwise(unquote(f)))
    else:
        fields = F.transform(raw, unquote)
    return (F.when(~record.contains('"'), F.split(record, ",[ ]*+", -1))
            .when(all_quoted, F.split(inner, '","', -1)).otherwise(fields))


def quote_field(field: Column) -> Column:
    """Quote a field and escape its backslashes and quotes, the inverse of :func:`unquote`."""
    escaped = F.replace(F.replace(field, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))
