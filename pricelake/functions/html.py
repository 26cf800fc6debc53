"""Markup extraction: JVM regular expressions for flat layouts, a tag scanner for nested ones.

The feeds' own pages carry flat tables and ``div`` grids.  Their rows and
cells are found with ``regexp_extract_all``, without Python; only complete
elements count, so a body cut off mid-row yields the rows before the cut.
:func:`elements`, :func:`child_elements` and :func:`nested_tables` read any
page, elements inside elements of their own tag included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pricelake.functions import markup_tree
from pricelake.functions.text import cell_text

PAGES_AT_ONCE = 64

TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table>|\z)"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
TD = r"(?is)<td\b[^>]*>(.*?)</td>"


def _class_attr(css_class: str) -> str:
    """A class attribute, in double or single quotes, whose white-space separated list holds the class."""
    return (rf"\bclass\s*=\s*(?:\"(?:[^\"]*\s)?{css_class}(?:\s[^\"]*)?\""
            rf"|'(?:[^']*\s)?{css_class}(?:\s[^']*)?')")


def tables(body: Column) -> Column:
    """Inner markup of every table, in document order."""
    return F.regexp_extract_all(body, F.lit(TABLE), 1)


def rows(table: Column) -> Column:
    """Inner markup of every complete row of a table."""
    return F.regexp_extract_all(table, F.lit(ROW), 1)


def cells(row: Column) -> Column:
    """Text of every complete td or th cell of a row."""
    return F.transform(F.regexp_extract_all(row, F.lit(CELL), 1), cell_text)


def raw_cells(row: Column, pattern: str = CELL) -> Column:
    return F.regexp_extract_all(row, F.lit(pattern), 1)


def first_element_text(body: Column, tag: str, css_class: str) -> Column:
    """Inner markup of the first element with the class, up to its closing tag."""
    pattern = (rf"(?is)<{tag}\b[^>]*{_class_attr(css_class)}[^>]*>"
               rf"(.*?)</{tag}>")
    return F.nullif(F.regexp_extract(body, pattern, 1), F.lit(""))


def element_text(body: Column, tag: str, css_class: str) -> Column:
    """Text of the first element with the class: tags and comments removed, trimmed."""
    inner = first_element_text(body, tag, css_class)
    return F.trim(F.regexp_replace(F.regexp_replace(inner, r"(?s)<!--.*?-->", ""), r"<[^>]*>", ""))


def first_table_rows(body: Column) -> Column:
    """Cell texts of every complete row of the first table: ``array<array<string>>``."""
    first = F.try_element_at(tables(body), F.lit(1))
    return F.transform(rows(first), lambda r: cells(r))


# Content of a div that holds no other div: text, comments and non-div tags.
_FLAT_DIV = r"<div\b[^>]*>((?:[^<]++|<(?!/?div\b))*+)</div>"
_FLAT_DIV_SKIP = r"<div\b[^>]*>(?:[^<]++|<(?!/?div\b))*+</div>"
GRID_ROW = (r"(?is)<div\b[^>]*\bclass\s*=\s*\"(?:[^\"]*\s)?grid(?:\s[^\"]*)?\"[^>]*>"
            r"((?:\s*+" + _FLAT_DIV_SKIP + r")*+)\s*</div>")


def grid_rows(body: Column) -> Column:
    """Inner markup of every complete grid row: a ``div.grid`` whose children are flat divs."""
    return F.regexp_extract_all(body, F.lit(GRID_ROW), 1)


def grid_cells(row: Column) -> Column:
    """Raw inner markup of each child div of a grid row."""
    return F.regexp_extract_all(row, F.lit("(?is)" + _FLAT_DIV), 1)


def elements(body: Column, tag: str, css_class: str) -> Column:
    """Whole markup of every complete element with the tag and class, in document order, at any depth."""
    @pandas_udf("array<string>")
    def run(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda markup: list(markup_tree.of_class(markup or "", tag.lower(), css_class)))

    return run(body)


def nested_tables(body: Column) -> Column:
    """Cell texts of every row of every table, with rows and cells complete even if cells hold tables."""
    @pandas_udf("array<array<array<string>>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The cells of a page take many times its size, so only those of a few pages are held at once.
        for bodies in batches:
            for first in range(0, len(bodies), PAGES_AT_ONCE):
                yield bodies.iloc[first:first + PAGES_AT_ONCE].map(lambda markup: markup_tree.tables(markup or ""))

    return F.transform(run(body), lambda table: F.transform(table, lambda row: F.transform(row, cell_text)))


def markup_text(markup: Column) -> Column:
    """Concatenated text of markup: comments and tags removed, surrounding white space trimmed."""
    no_comments = F.regexp_replace(markup, r"(?s)<!--.*?-->", "")
    return F.regexp_replace(F.regexp_replace(no_comments, r"<[^>]*>", ""), r"^\s+|\s+$", "")


def child_elements(markup: Column) -> Column:
    """Markup of each direct child element of an element."""
    @pandas_udf("array<string>")
    def run(elements_: pd.Series) -> pd.Series:
        return elements_.map(lambda element: list(markup_tree.children(element or "")))

    return run(markup)


def element_attribute(markup: Column, name: str) -> Column:
    """Value of attribute ``name`` on the opening tag of an element's markup, or null."""
    pattern = rf"(?is)^<[a-z][a-z0-9]*\b[^>]*?\s{name}\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
    return F.coalesce(F.nullif(F.regexp_extract(markup, pattern, 1), F.lit("")),
                      F.nullif(F.regexp_extract(markup, pattern, 2), F.lit("")))
