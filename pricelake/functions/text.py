"""Text cleaning of scraped cells: tags, comment markers, no-break spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "


def strip_tags(col: Column) -> Column:
    """Remove markup tags and comments such as ``<!-- -->``."""
    return F.regexp_replace(F.regexp_replace(col, r"(?s)<!--.*?-->", ""), r"<[^>]*>", "")


def trim_space(col: Column) -> Column:
    """Trim surrounding white space; no-break spaces are kept."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_cell(col: Column) -> Column:
    """Tags and comments removed, no-break spaces made plain, white space collapsed, trimmed."""
    text = F.regexp_replace(strip_tags(col), NBSP, " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def cell_text(col: Column) -> Column:
    """Inner text of a cell: tags removed, surrounding white space trimmed."""
    return trim_space(strip_tags(col))


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def pick_session(col: Column, part: str) -> Column:
    """Part of an ``AM / PM`` cell: 'am' (before the first slash), 'pm' (after it) or 'last'.

    Without a slash, 'am' and 'last' are the whole text and 'pm' is null.
    Empty parts are null.
    """
    has_slash = F.instr(col, "/") > 0
    if part == "am":
        out = F.substring_index(col, "/", 1)
    elif part == "pm":
        out = F.when(has_slash, F.substring(col, F.instr(col, "/") + 1, F.length(col)))
    elif part == "last":
        out = F.substring_index(col, "/", -1)
    else:
        raise ValueError("part must be am, pm or last")
    return empty_to_null(F.trim(out))


def chunk_tokens(tokens: Column, width: int) -> Column:
    """Regroup an array into consecutive records of ``width``; an incomplete tail is dropped."""
    n_groups = F.floor(F.size(tokens) / width).cast("int")
    starts = F.sequence(F.lit(0), n_groups - 1)
    groups = F.transform(starts, lambda g: F.slice(tokens, g * width + 1, width))
    return F.when(n_groups > 0, groups).otherwise(F.array().cast("array<array<string>>"))
