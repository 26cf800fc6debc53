"""Block trees of HTML pages, their outlines, and simple tree matching."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose content is never text of the page.
_SILENT = "template|noscript|iframe|svg|select|textarea|title|object|canvas|audio|video"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)"
    # One that closes itself has no content; one that is never closed is passed over like any other tag.
    rf"|<(?P<silent>{_SILENT})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?</(?P=silent)\s*>)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)
_WORDS = re.compile(r"[a-z]+")

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table
tbody tfoot thead tr ul""".split())
SPACES = frozenset("br td th wbr img input".split())
VOID = frozenset("hr".split())
MAIN = frozenset("article main".split())
# Elements, and words of class, id or role names, that hold the page's furniture.
FURNITURE = frozenset("nav footer aside form menu dialog button fieldset".split())
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
cookies consent gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead
comment comments disqus replies related recommended share sharing social newsletter subscribe signup login popup modal overlay
widget pagination pager toolbar""".split())
# Words that may stand beside those in a name. With any other word ("share-price") the name says something else.
PLAIN_NAMES = frozenset("""js site page main top bottom left right upper lower first last primary secondary global local mobile desktop
box bar block blocks row col column columns wrap wrapper container inner outer area section region zone slot unit item items list group
link links icon icons button buttons form text title image content body post posts article articles story stories entry entries user
users policy has with is no fixed sticky""".split())
# Furniture that never wraps the page's content.
NO_WRAPPERS = frozenset("nav footer header aside menu dialog button".split())
# Opening one of these ends an open element of the second list.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}
MAX_DEPTH = 60        # deeper elements count as neighbours of the one at this depth


class Block(NamedTuple):
    node: int         # place of its element in the outline, in page order
    text: str
    furniture: bool
    main: bool


class _Element:
    __slots__ = ("tag", "label", "parent", "children", "named", "hidden", "furniture", "main", "chars", "holds", "outline", "place")

    def __init__(self, tag: str, label: str, parent: _Element | None, named: bool, hidden: bool, main: bool):
        self.tag, self.label, self.parent, self.named, self.hidden, self.main = tag, label, parent, named, hidden, main
        self.children, self.chars, self.holds = [], 0, {tag}


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names = " ".join(filter(None, (part for found in _NAMES.findall(attributes) for part in found))).lower() if attributes else ""
    words = _WORDS.findall(names)
    # The header of an article is its title.
    known = FURNITURE_NAMES - {"header"} if parent.main else FURNITURE_NAMES
    named = (tag in FURNITURE or (tag == "header" and not parent.main)
             or (tag not in ("html", "body") and not known.isdisjoint(words) and any(_is_furniture(n, known) for n in names.split())))
    label = ".".join([tag, *words])
    return _Element(tag, label, parent, named, bool(attributes and _HIDDEN.search(attributes)), parent.main or tag in MAIN or "main" in words)


def _is_furniture(name: str, known: frozenset[str]) -> bool:
    words = set(_WORDS.findall(name))
    return not known.isdisjoint(words) and words <= known | PLAIN_NAMES


def _inherit(elements: list[_Element]) -> None:
    for e in elements:
        e.furniture = e.named or e.hidden or (e.parent is not None and e.parent.furniture)


def _mark_furniture(elements: list[_Element], found: list[tuple[_Element, str]]) -> None:
    """Tell furniture from elements that are named like it but wrap the page's content.

    A layout wrapper may be called "has-sidebar", and a form may enclose the
    whole page.  ``elements`` has parents before their children.
    """
    _inherit(elements)
    if not any(e.named for e in elements):
        return
    for e, text in found:
        e.chars += len(text)
    total = sum(e.chars for e in elements)
    outside = sum(e.chars for e in elements if not e.furniture)
    for e in reversed(elements):
        # By now ``chars`` and ``holds`` include what is below the element, without the furniture there.
        if e.named and e.chars and e.tag not in NO_WRAPPERS:
            content = e.tag == "form" or not e.holds.isdisjoint(("article", "h1")) or (not outside and 2 * e.chars > total)
            e.named = not ("main" in e.holds or (content and e.chars > outside))
        if e.parent is not None and e.chars and not (e.named or e.hidden):
            e.parent.chars += e.chars
            e.parent.holds |= e.holds
    _inherit(elements)


def read_page(html: str) -> tuple[str, list[Block]]:
    """The page's outline and its blocks of text in page order.

    The outline names the block elements with their classes; neighbours with
    equal outlines (paragraphs, list items) count as one element.
    """
    root = _Element("", "", None, False, False, False)
    stack, elements, pieces, found = [("", root)], [root], [], []
    opened: Counter[str] = Counter()

    def pop(depth: int) -> None:
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                found.append((stack[-1][1], text))
            pieces.clear()

    at, in_head = 0, False
    for token in _TOKEN.finditer(html):
        if token.start() > at and not in_head:
            pieces.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "head":
            in_head = not token["close"]
        elif tag == "body":
            in_head = False
        if tag in SPACES:
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            if token["close"]:
                if opened[tag]:
                    pop(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
                continue
            if stack[-1][0] == "p":
                pop(-1)
            if stack[-1][0] in ENDS.get(tag, ()):
                pop(-1)
            around = stack[-1][1]
            parent = stack[MAX_DEPTH - 2][1] if len(stack) >= MAX_DEPTH else around
            element = _opened(tag, token["attributes"], parent)
            if around is not parent:
                element.named, element.hidden = element.named or around.named, element.hidden or around.hidden
            if tag not in VOID:
                parent.children.append(element)
                stack.append((tag, element))
                opened[tag] += 1
                elements.append(element)
    if at < len(html) and not in_head:
        pieces.append(html[at:])
    flush()
    _mark_furniture(elements, found)
    _outline(root)
    _place(root, 0)
    return root.outline, [Block(e.place, text, e.furniture, e.main) for e, text in found]


def _outline(element: _Element) -> str:
    parts: list[str] = []
    for child in element.children:
        part = _outline(child)
        if not parts or parts[-1] != part:
            parts.append(part)
    element.outline = f"{element.label}({''.join(parts)})"
    return element.outline


def _place(element: _Element, place: int) -> int:
    """Number the elements as they stand in the outline; returns the next free number."""
    element.place = place
    here = following = place + 1
    previous = None
    for child in element.children:
        if child.outline != previous:
            here, previous = following, child.outline
        following = _place(child, here)
    return following


def _parse(outline: str) -> tuple:
    """(label, place, children) of an outline, places as ``read_page`` numbers them."""
    stack: list[tuple] = [("", -1, [])]
    place = 0
    for found in re.finditer(r"([^()]*)\(|\)", outline):
        if found[0] == ")":
            stack.pop()
        else:
            node = (found[1], place, [])
            place += 1
            stack[-1][2].append(node)
            stack.append(node)
    return stack[0][2][0]


@lru_cache(maxsize=4096)
def align(outline: str, reference: str) -> dict[int, int]:
    """Places of an outline and the places of the reference they match.

    Simple tree matching: two elements match if their labels are equal, and
    their children are matched in order so that most elements match overall.
    """
    if outline == reference:
        return {k: k for k in range(outline.count("("))}
    return dict(_match(_parse(outline), _parse(reference)))


def _match(a: tuple, b: tuple) -> list[tuple[int, int]]:
    if a[0] != b[0]:
        return []
    above: list[list[tuple[int, int]]] = [[] for _ in range(len(b[2]) + 1)]   # best matches of the children so far
    for x in a[2]:
        row: list[list[tuple[int, int]]] = [[]]
        for j, y in enumerate(b[2]):
            best = max(above[j + 1], row[j], key=len)
            if x[0] == y[0]:
                both = above[j] + _match(x, y)
                best = both if len(both) > len(best) else best
            row.append(best)
        above = row
    return [(a[1], b[1])] + above[-1]
