"""Parse CSV text into records and fields with Spark's regular expression functions.

Spark's CSV reader applies one column order to all files and cannot detect a record that was truncated
inside quotes. These expressions handle both cases and run entirely in the JVM. A quote opens a quoted
field only at the start of the field. All quantifiers are possessive, so matching takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?=[^\n]))*+'

RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
LINE_END_PATTERN = r"\r?\n"

_BLANK_LINES_PATTERN = rf"(?:{LINE_END_PATTERN}|\r\z)*+"
_COMPLETE_RECORD_PATTERN = rf"{RECORD_PATTERN}(?!,)"


def extract_first_record(text: Column | str) -> Column:
    """Return the first record, or null if there is none or it has an unclosed quote."""
    return F.nullif(
        F.regexp_extract(
            text, rf"\A{_BLANK_LINES_PATTERN}({_COMPLETE_RECORD_PATTERN})", 1
        ),
        F.lit(""),
    )


def extract_first_line(text: Column | str) -> Column:
    """Return the text through its first unquoted line ending, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A{RECORD_PATTERN}{LINE_END_PATTERN}", 0)


def is_blank(text: Column | str) -> Column:
    """Check whether the text contains no records."""
    return F.regexp_like(text, F.lit(rf"\A{_BLANK_LINES_PATTERN}\z"))


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether a block of complete lines has an unclosed quote."""
    return ~lines.rlike(rf"\A(?:{RECORD_PATTERN}{LINE_END_PATTERN})*+\z")


def records(text: Column | str) -> Column:
    """Split text into records, skipping blank lines. An unclosed quote makes the remainder a single record."""
    matches = F.regexp_extract_all(
        text, F.lit(rf"{_BLANK_LINES_PATTERN}({_COMPLETE_RECORD_PATTERN}|(?s:.++))"), 1
    )
    return F.array_remove(matches, "")


def pieces(text: Column | str, records_per_chunk: int) -> Column:
    """Split text at record boundaries into the header line and chunks of at most ``records_per_chunk`` records."""
    line_pattern = rf"{_BLANK_LINES_PATTERN}{RECORD_PATTERN}{LINE_END_PATTERN}"
    return F.regexp_extract_all(
        text,
        F.lit(
            rf"\A{line_pattern}|(?:{line_pattern}){{1,{records_per_chunk}}}+|(?s:.++)"
        ),
        0,
    )


def fields(record: Column | str) -> Column:
    """Split a record into raw fields with their quotes intact, stopping at any unclosed quote."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD_PATTERN})"), 1
    )


def is_complete_record(record: Column | str, raw_fields: Column | str) -> Column:
    """Check whether the fields cover the entire record, which means that all quotes are closed."""
    return F.octet_length(F.array_join(raw_fields, ",")) == F.octet_length(record)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null."""
    unescaped = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
