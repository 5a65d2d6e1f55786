"""Text column expressions: ids from file names, line and word splitting, posting texts.

Two word rules are in use, and they differ on purpose:

* *words* (``words``): maximal runs of characters other than space, tab,
  LF, CR and form feed.  No empty word is produced; a vertical tab belongs
  to a word.
* *fields* (``split_fields``): the pieces between runs of space, tab, LF,
  vertical tab, form feed and CR.  A line that starts with whitespace yields
  an empty first field, an empty line yields one empty field, a
  whitespace-only line yields none and trailing whitespace adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, LF, CR, form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# Characters that separate fields: space, tab, LF, vertical tab, form feed, CR.
FIELD_SEPARATOR = r"[ \t\n\x0B\f\r]+"
FIELD_TEXT = r"[^ \t\n\x0B\f\r]"
# Tokens separated by any Unicode whitespace.
UNICODE_TOKEN = r"(?U)\S+"
# Line terminators: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def doc_id_from_name(name: Column) -> Column:
    """All ASCII digits of a file name joined and read as BIGINT; NULL if none or too big."""
    return F.regexp_replace(name, "[^0-9]", "").try_cast("bigint")


def words(text: Column) -> Column:
    """Array of the words of a text (see module docstring)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def unicode_tokens(line: Column) -> Column:
    """Array of the tokens of a line split at runs of Unicode whitespace."""
    return F.regexp_extract_all(line, F.lit(UNICODE_TOKEN), 0)


def split_fields(line: Column) -> Column:
    """Array of the whitespace-separated fields of a line (see module docstring)."""
    parts = F.split(line, FIELD_SEPARATOR, -1)
    has_text = line.rlike(FIELD_TEXT)
    kept = F.filter(parts, lambda x, i: (x != F.lit("")) | ((i == 0) & has_text))
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def split_lines(body: Column) -> Column:
    """Array of the lines of a text split at CRLF, CR or LF.

    A final terminator starts no extra line and an empty text has no lines.
    """
    parts = F.split(body, LINE_BREAK, -1)
    ends_with_break = body.rlike(r"[\r\n]\z")
    return (
        F.when(body == F.lit(""), F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def postings_text(doc_ids: Column) -> Column:
    """``{2, 10}`` from an array of document ids."""
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(doc_ids, lambda d: d.cast("string")), ", "),
        F.lit("}"),
    )


def postings_from_text(text: Column) -> Column:
    """The document ids of a ``{2, 10}`` text; a text of any other form stops the query."""
    ids = F.split(F.substring(text, 2, F.length(text) - 2), ", ").try_cast("array<bigint>")
    wrong = F.raise_error(F.concat(F.lit("not a list of document ids: "), F.substring(text, 1, 100)))
    return F.when(postings_text(ids) == text, ids).otherwise(wrong.cast("array<bigint>"))


def positional_postings_text(postings: Column) -> Column:
    """``{(0,1), (2,3)}`` from an array of (doc_id, pos) structs."""
    items = F.transform(
        postings,
        lambda p: F.concat(
            F.lit("("), p["doc_id"].cast("string"), F.lit(","),
            p["pos"].cast("string"), F.lit(")"),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
