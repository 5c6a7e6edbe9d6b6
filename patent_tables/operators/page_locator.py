"""Locate the raw strings of captured patent pages in one Arrow pass.

This is the only Python step of page extraction. The standard library's
``html.parser`` streams each page's tags past a set of selectors, which note
only the elements that the extraction rules need, and text only while an
element whose text is wanted is open. All cleaning (stripping, sanitising,
counting, exploding citation rows) happens afterwards in Spark column
expressions.

Rules (those of a forgiving HTML tree builder):

* an end tag closes the nearest open element of that name, or is ignored;
  nothing is closed implicitly except void elements such as ``br``;
* element text joins descendant text with entities decoded, leaving out
  comments and anything inside ``script``, ``style``, ``template`` or ruby
  annotations (``rt``, ``rp``);
* a text node of only ASCII white space becomes one newline if it holds
  one, else one space, except inside ``pre`` or ``textarea``;
* a one-word class matches any class token, a multi-word class must equal
  the whole class list in order;
* "after" means document order from an element's start tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never hold content and close as soon as they open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose white-space-only text is kept as it is.
PRESERVE_WHITESPACE = frozenset({"pre", "textarea"})
# Elements whose strings do not count as element text.
HIDDEN_TEXT = frozenset({"script", "style", "template", "rt", "rp"})
_ASCII_SPACES = " \t\n\r\x0c"
_SPECIAL = VOID_ELEMENTS | PRESERVE_WHITESPACE | HIDDEN_TEXT
_PIECES = ("nl_claim_pieces", "nl_description_pieces")

ABSTRACT_CLASS = "abstract style-scope patent-text"
STATUS_CLASS = "legal-status style-scope application-timeline"
STATUS_TITLE_CLASS = "title-text style-scope application-timeline"
ENGLISH_CLASS = "notranslate style-scope patent-text"


def _with_id(*ids):
    return lambda attrs: attrs.get("id") in ids


def _any(attrs):
    return True


def _words(attrs) -> list[str]:
    return (attrs.get("class") or "").split()


# Elements that some rule asks for, besides those of ENGLISH_CLASS: by name,
# which of them, and the field that needs their text ("" for one always read,
# None where only the element counts).
_SELECTORS = {
    "title": [(_any, "")],
    "h1": [(_with_id("title"), "")],
    "h3": [(_any, "")],
    "a": [(lambda attrs: attrs.get("href") in ("#citedBy", "#patentCitations"), "")],
    "section": [(_with_id("claims"), None)],
    "claim": [(_any, None)],
    "description": [(_any, None)],
    "p": [(_any, None)],
    "patent-text": [
        (lambda attrs: attrs.get("name") == "claims", "us_claims"),
        (lambda attrs: attrs.get("name") == "description", "us_description"),
    ],
    "span": [(lambda attrs: "td" in _words(attrs) or " ".join(_words(attrs)) == STATUS_TITLE_CLASS, "")],
    "div": [
        (lambda attrs: " ".join(_words(attrs)) == ABSTRACT_CLASS, "abstract_text"),
        (lambda attrs: "tr" in _words(attrs) or " ".join(_words(attrs)) == STATUS_CLASS, ""),
        (lambda attrs: "responsive-table" in _words(attrs), None),
    ],
}
_BY_OTHER_ATTRIBUTES = frozenset({"h1", "a", "section", "patent-text"})
# Texts that can be left out, as no page's outcome depends on them.
OPTIONAL_TEXTS = ("abstract_text", "us_claims", "us_description", "nl_claim_pieces", "nl_description_pieces")


class _Element:
    """A noted element: its attributes, and where its inner elements and texts end."""

    __slots__ = ("name", "attrs", "classes", "order", "end", "tstart", "tend", "direct", "reads")

    def __init__(self, name, attrs, classes, order, tstart, reads, direct):
        self.name = name
        self.attrs = attrs
        self.classes = classes
        self.order = order
        self.end = None
        self.tstart = tstart
        self.tend = None
        self.direct = direct
        self.reads = reads


class _Selection(HTMLParser):
    """The noted elements of a page in document order, and the texts within them."""

    def __init__(self, texts: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.wanted = texts
        self.matches: dict = {}  # of elements told apart by name and class alone
        self.elements: list[_Element] = []
        self.texts: list[str] = []
        self.names: list[str] = []  # of all open elements
        self.open: list[_Element | None] = []  # the same, if noted
        self.data: list[str] = []
        self.handle_data = self.data.append
        self.has_footer = False
        self.reading = 0  # open elements whose text is wanted
        self.hidden = 0
        self.preserve = 0

    def _flush(self, comment: bool = False) -> None:
        top = self.open[-1] if self.open else None
        direct = top is not None and top.direct is not None
        if direct or self.reading:
            s = "".join(self.data)
            if not s.strip(_ASCII_SPACES) and not self.preserve:
                s = "\n" if "\n" in s else " "
            if direct:
                top.direct.append(s)
            if self.reading and not comment and not self.hidden:
                self.texts.append(s)
        self.data.clear()

    def updatepos(self, i, j):
        """No line numbers are needed."""
        return j

    def _match(self, tag: str, attrs: dict) -> tuple[bool, bool, bool, list[str]]:
        """Whether a selector matches, whether its text is wanted, whether it is English, and the classes."""
        classes = _words(attrs)
        english = " ".join(classes) == ENGLISH_CLASS
        fields = [field for matches, field in _SELECTORS.get(tag, ()) if matches(attrs)]
        reads = any(field == "" or field in self.wanted for field in fields)
        return bool(fields) or english, reads, english and not self.wanted.isdisjoint(_PIECES), classes

    def _note(self, tag: str, attrs: dict) -> _Element | None:
        """The element, if a selector matches it."""
        if tag in _BY_OTHER_ATTRIBUTES:
            found = self._match(tag, attrs)
        else:
            key = tag, attrs.get("class")
            found = self.matches.get(key)
            if found is None:
                found = self.matches[key] = self._match(tag, attrs)
        noted, reads, direct, classes = found
        if classes and not self.has_footer:
            self.has_footer = "footer" in classes
        if not noted:
            return None
        self.reading += reads
        element = _Element(tag, attrs, classes, len(self.elements), len(self.texts), reads, [] if direct else None)
        self.elements.append(element)
        return element

    def handle_starttag(self, tag, attrs, close_void=True):
        if self.data:
            self._flush()
        self.names.append(tag)
        self.open.append(self._note(tag, dict(attrs)) if attrs or tag in _SELECTORS else None)
        if tag in _SPECIAL:
            self.hidden += tag in HIDDEN_TEXT
            self.preserve += tag in PRESERVE_WHITESPACE
            if close_void and tag in VOID_ELEMENTS:
                self._close_from(len(self.names) - 1)

    def _close_from(self, i: int) -> None:
        while len(self.names) > i:
            name, element = self.names.pop(), self.open.pop()
            if element is not None:
                element.end = len(self.elements)
                element.tend = len(self.texts)
                self.reading -= element.reads
            if name in _SPECIAL:
                self.hidden -= name in HIDDEN_TEXT
                self.preserve -= name in PRESERVE_WHITESPACE

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, close_void=False)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.data:
            self._flush()
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] == tag:
                self._close_from(i)
                return

    def handle_comment(self, data):
        if self.data:
            self._flush()
        if data:
            self.data.append(data)
            self._flush(comment=True)

    def unknown_decl(self, data):
        if self.data:
            self._flush()
        if data.upper().startswith("CDATA[") and len(data) > 6:
            self.data.append(data[len("CDATA["):])
            self._flush()

    def handle_decl(self, decl):
        if self.data:
            self._flush()

    def handle_pi(self, data):
        if self.data:
            self._flush()

    def finish(self) -> None:
        self.close()
        if self.data:
            self._flush()
        self._close_from(0)

    # queries -------------------------------------------------------------

    def text(self, el: _Element) -> str:
        return "".join(self.texts[el.tstart:el.tend])

    def first(self, pred, after: int = -1, before: int | None = None):
        stop = len(self.elements) if before is None else before
        for i in range(after + 1, stop):
            el = self.elements[i]
            if pred(el):
                return el
        return None

    def descendants(self, el: _Element, pred):
        return [d for d in self.elements[el.order + 1:el.end] if pred(d)]

    def direct_text(self, el: _Element) -> str:
        return "".join(el.direct or ())


def _class_is(el: _Element, value: str) -> bool:
    return " ".join(el.classes) == value


def _named(tag: str, **attrs):
    def pred(el: _Element) -> bool:
        if el.name != tag:
            return False
        for k, v in attrs.items():
            if el.attrs.get(k) != v:
                return False
        return True

    return pred


def _table_rows(tree: _Selection, heading_id: str):
    """(heading found, rows) for the first h3 with this id.

    rows is NULL when the heading has no table after it; each row is the
    text of a ``div.tr`` of the first ``div.responsive-table`` after the
    heading, with the texts of its ``span.td`` cells.
    """
    h3 = tree.first(_named("h3", id=heading_id))
    if h3 is None:
        return False, None
    table = tree.first(
        lambda e: e.name == "div" and "responsive-table" in e.classes, after=h3.order
    )
    if table is None:
        return True, None
    rows = []
    for tr in tree.descendants(table, lambda e: e.name == "div" and "tr" in e.classes):
        cells = [
            tree.text(td)
            for td in tree.descendants(tr, lambda e: e.name == "span" and "td" in e.classes)
        ]
        rows.append({"text": tree.text(tr), "cells": cells})
    return True, rows


def _english_pieces(tree: _Selection, containers) -> list:
    """Direct text of each container's first English span; NULL without one."""
    pieces = []
    for c in containers:
        span = tree.first(lambda e: _class_is(e, ENGLISH_CLASS), after=c.order, before=c.end)
        pieces.append(None if span is None else tree.direct_text(span))
    return pieces


def locate_page(html: str | None, country: str | None, texts: frozenset[str] = frozenset(OPTIONAL_TEXTS)) -> dict:
    """Raw strings of one page; every value is NULL when there is no page.

    ``texts`` names the optional texts to read; the others are NULL.
    """
    out = {k: None for k in RAW_FIELDS}
    out["has_footer"] = False
    out["parse_failed"] = False
    if html is None:
        return out
    tree = _Selection(texts)
    try:
        tree.feed(html)
        tree.finish()
    except Exception:  # a page the tokenizer cannot read is a parse error
        out["parse_failed"] = True
        return out

    title = tree.first(lambda e: e.name == "title")
    out["doc_title"] = None if title is None else tree.text(title)
    out["has_footer"] = tree.has_footer

    h1 = tree.first(_named("h1", id="title"))
    out["h1_title"] = None if h1 is None else tree.text(h1)
    for key, href in (("cited_by_link", "#citedBy"), ("citations_link", "#patentCitations")):
        a = tree.first(_named("a", href=href))
        out[key] = None if a is None else tree.text(a)

    abstract = tree.first(lambda e: e.name == "div" and _class_is(e, ABSTRACT_CLASS))
    out["abstract_text"] = None if abstract is None else tree.text(abstract)

    status = tree.first(
        lambda e: e.name == "div" and _class_is(e, STATUS_CLASS) and tree.text(e) == "Status"
    )
    out["status_div"] = status is not None
    if status is not None:
        span = tree.first(
            lambda e: e.name == "span" and _class_is(e, STATUS_TITLE_CLASS), after=status.order
        )
        out["status_text"] = None if span is None else tree.text(span)

    section = tree.first(_named("section", id="claims"))
    out["claims_section"] = section is not None
    if country == "US":
        if section is not None:
            h3 = tree.first(lambda e: e.name == "h3", after=section.order, before=section.end)
            out["claims_heading"] = None if h3 is None else tree.text(h3)
        for key, name in (("us_claims", "claims"), ("us_description", "description")):
            el = tree.first(_named("patent-text", name=name))
            out[key] = None if el is None else tree.text(el)
            out[f"{key}_found"] = el is not None
    elif country == "NL":
        if section is not None:
            claims = tree.descendants(section, lambda e: e.name == "claim")
            out["nl_claim_pieces"] = _english_pieces(tree, claims)
        desc = tree.first(lambda e: e.name == "description")
        if desc is not None:
            paras = tree.descendants(desc, lambda e: e.name == "p")
            out["nl_description_pieces"] = _english_pieces(tree, paras)

    out["backward_heading"], out["backward_rows"] = _table_rows(tree, "patentCitations")
    out["forward_heading"], out["forward_rows"] = _table_rows(tree, "citedBy")
    out["npl_heading"], npl = _table_rows(tree, "nplCitations")
    out["npl_rows"] = None if npl is None else [r["text"] for r in npl]
    for name in OPTIONAL_TEXTS:
        if name not in texts:
            out[name] = None
    return out


_ROW = pa.struct([("text", pa.string()), ("cells", pa.list_(pa.string()))])
RAW_ARROW_FIELDS = [
    ("parse_failed", pa.bool_()),
    ("doc_title", pa.string()),
    ("has_footer", pa.bool_()),
    ("h1_title", pa.string()),
    ("cited_by_link", pa.string()),
    ("citations_link", pa.string()),
    ("abstract_text", pa.string()),
    ("status_div", pa.bool_()),
    ("status_text", pa.string()),
    ("claims_section", pa.bool_()),
    ("claims_heading", pa.string()),
    ("us_claims", pa.string()),
    ("us_description", pa.string()),
    ("us_claims_found", pa.bool_()),
    ("us_description_found", pa.bool_()),
    ("nl_claim_pieces", pa.list_(pa.string())),
    ("nl_description_pieces", pa.list_(pa.string())),
    ("backward_heading", pa.bool_()),
    ("backward_rows", pa.list_(_ROW)),
    ("forward_heading", pa.bool_()),
    ("forward_rows", pa.list_(_ROW)),
    ("npl_heading", pa.bool_()),
    ("npl_rows", pa.list_(pa.string())),
]
RAW_FIELDS = [name for name, _ in RAW_ARROW_FIELDS]

# The same fields as a Spark DDL fragment, for the mapInArrow output schema.
RAW_DDL = (
    "parse_failed BOOLEAN, doc_title STRING, has_footer BOOLEAN, h1_title STRING, "
    "cited_by_link STRING, citations_link STRING, abstract_text STRING, "
    "status_div BOOLEAN, status_text STRING, claims_section BOOLEAN, "
    "claims_heading STRING, us_claims STRING, us_description STRING, "
    "us_claims_found BOOLEAN, us_description_found BOOLEAN, "
    "nl_claim_pieces ARRAY<STRING>, nl_description_pieces ARRAY<STRING>, "
    "backward_heading BOOLEAN, backward_rows ARRAY<STRUCT<text: STRING, cells: ARRAY<STRING>>>, "
    "forward_heading BOOLEAN, forward_rows ARRAY<STRUCT<text: STRING, cells: ARRAY<STRING>>>, "
    "npl_heading BOOLEAN, npl_rows ARRAY<STRING>"
)


def locate_batches(
    batches: Iterator[pa.RecordBatch], passthrough: list[str], texts: frozenset[str], part_chars: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: keep the pass-through columns, add the located fields.

    Pages are read one by one, and what was located is handed on after every
    ``part_chars`` characters of pages, so that a task needs little more memory
    than the batch it was given, however many pages that holds.
    """
    for batch in batches:
        kept, located, held = batch.select(passthrough), [], 0
        for done, (html, key) in enumerate(zip(batch.column("html"), batch.column("publication_number")), 1):
            page, country = html.as_py(), (key.as_py() or "")[:2]
            located.append(locate_page(page, country, texts))
            held += len(page or "")
            if held >= part_chars or done == batch.num_rows:
                arrays = [pa.array([row[name] for row in located], type=typ) for name, typ in RAW_ARROW_FIELDS]
                part = kept.slice(done - len(located), len(located))
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=[*passthrough, *RAW_FIELDS])
                located, held = [], 0
