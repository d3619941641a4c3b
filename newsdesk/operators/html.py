"""Field extraction from stored portal pages.

Pages are parsed on the executors, one Arrow batch at a time, with the
standard library's ``html.parser`` and a small element tree that tolerates
unclosed tags (an end tag closes everything opened after its start tag; a
stray end tag is ignored).  Only the raw fields leave Python; cleaning them is
done with built-in column expressions afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd

# Elements that never hold content.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})
# Elements whose content is code, not page text.
CODE_TAGS = frozenset({"script", "style", "template"})


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self, skip=lambda el: False) -> Iterator["Element"]:
        """Descendant elements in document order, without the subtrees for
        which ``skip`` is true.  Pages may nest deeper than Python's own stack."""
        waiting = [iter(self.children)]
        while waiting:
            child = next(waiting[-1], None)
            if child is None:
                waiting.pop()
            elif isinstance(child, Element) and not skip(child):
                yield child
                waiting.append(iter(child.children))

    def find(self, tag: str, cls: str | None = None, ident: str | None = None) -> "Element | None":
        for el in self.iter():
            if el.tag != tag:
                continue
            if cls is not None and cls not in el.classes():
                continue
            if ident is not None and el.attrs.get("id") != ident:
                continue
            return el
        return None

    def text(self, skip=lambda el: False) -> str:
        """Concatenated text below this element, leaving out code and any
        subtree for which ``skip`` is true."""
        parts: list[str] = []
        waiting = [iter(self.children)]
        while waiting:
            child = next(waiting[-1], None)
            if child is None:
                waiting.pop()
            elif isinstance(child, str):
                parts.append(child)
            elif child.tag not in CODE_TAGS and not skip(child):
                waiting.append(iter(child.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def article_parts(html: str) -> dict | None:
    """Raw fields of an article page, or None if a required element is missing.

    ``body`` is the stripped text of ``div#newsct_article`` without image
    captions (``em.img_desc``) and table cells; ``link_text`` the text of the
    container's first remaining link.
    """
    doc = parse_html(html)
    body = doc.find("div", ident="newsct_article")
    title = doc.find("h2")
    press = doc.find("p", cls="c_text")
    stamp = doc.find("span", cls="media_end_head_info_datestamp_time")
    if body is None or title is None or press is None or stamp is None:
        return None

    def removed(el: Element) -> bool:
        return el.tag == "td" or (el.tag == "em" and "img_desc" in el.classes())

    link = next((el for el in body.iter(removed) if el.tag == "a"), None)
    return {
        "title": title.text().strip(),
        "body": body.text(removed).strip(),
        "link_text": link.text(removed) if link is not None else None,
        "press_raw": press.text(),
        "date_raw": stamp.text(),
    }


def listing_links(html: str) -> list[str]:
    """Hrefs of the first link of every class-less ``dt`` inside ``div.list_body``."""
    container = parse_html(html).find("div", cls="list_body")
    if container is None:
        return []
    out = []
    for el in container.iter():
        if el.tag == "dt" and "class" not in el.attrs:
            a = el.find("a")
            if a is not None and "href" in a.attrs:
                out.append(a.attrs["href"])
    return out


def pager_last_page(html: str) -> int | None:
    """The integer in the first ``strong`` of ``div.paging``, if any."""
    pager = parse_html(html).find("div", cls="paging")
    if pager is None:
        return None
    strong = pager.find("strong")
    if strong is None:
        return None
    try:
        return int(strong.text().strip())
    except ValueError:
        return None


# ---------------------------------------------------------------- Arrow batch functions

ARTICLE_PARTS_SCHEMA = ("page_id long, url string, title string, body string, link_text string, "
                        "press_raw string, date_raw string")
LINKS_SCHEMA = "page_id long, position int, article_url string"
PAGER_SCHEMA = "page_id long, url string, last_page int"


def article_parts_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            parts = article_parts(html)
            if parts is not None:
                rows.append({"page_id": page_id, "url": url, **parts})
        yield pd.DataFrame(rows, columns=["page_id", "url", "title", "body", "link_text",
                                          "press_raw", "date_raw"])


def link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, href in enumerate(listing_links(html), start=1):
                rows.append((page_id, pos, href))
        yield pd.DataFrame(rows, columns=["page_id", "position", "article_url"])


def pager_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            last = pager_last_page(html)
            if last is not None:
                rows.append((page_id, url, last))
        yield pd.DataFrame(rows, columns=["page_id", "url", "last_page"])
