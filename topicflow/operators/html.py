"""Per-page HTML helpers for the crawl: topic anchors and opening-post fields.

Stored pages are real-world HTML (unclosed tags, scripts holding "</p>", bodies cut
short), which Spark's XML functions reject. These helpers parse one page with the
standard library's ``html.parser`` and an element stack, and answer the fixed selector
paths of the forum layout. They run inside Arrow-batched pandas UDFs, so Spark still
partitions, filters and joins the pages; Python only sees the columns it parses.

Selector paths, with the ids and classes of ``Layout`` (each step is "descendant of";
attribute tests are whole-string equality):

- links: every ``a`` with ``class="cCatTopic"``, its ``href``;
- title: direct text nodes of ``h3`` under ``table class=main`` under ``div id=topic``;
- posts: every ``table class=messagetable`` under ``div id=topic``, the first being the opening post;
- date: first direct text node of ``span class=topic_posted`` in a post's table;
- message: direct text nodes of every ``div`` inside ``div class=post_content`` of that
  same table, in document order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)

@dataclass(frozen=True)
class Layout:
    """Element ids and classes of a forum's pages; the defaults are those of the forum's layout."""

    # Class of topic anchors on listing pages; None for all anchors.
    link_class: str | None = "cCatTopic"
    # Id of the div holding a topic page's thread.
    topic_id: str = "topic"
    # Class of the table holding the heading (h3).
    main_class: str = "main"
    # Class of each message table; the first one is the opening post.
    message_table_class: str = "messagetable"
    # Class of the span holding the display date.
    date_class: str = "topic_posted"
    # Class of the div holding the post's text divs.
    post_class: str = "post_content"


DEFAULT_LAYOUT = Layout()

_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")

# A named reference without its closing ";" (for example "&gt" where a body was cut, or
# "&copy=2" in a query string) is text, not an entity; its "&" is escaped before parsing.
_OPEN_NAMED_REF = re.compile(r"&(?=[A-Za-z][A-Za-z0-9]*(?![A-Za-z0-9;]))")


class _Element:
    __slots__ = ("tag", "in_topic", "in_main", "title_h3", "posts", "contents", "date_of", "text_of")

    def __init__(self, tag):
        self.tag = tag
        self.in_topic = False
        self.in_main = False
        self.title_h3 = False
        # Numbers of the posts whose table this element lies in, whose text part it lies in, whose date and whose text it holds.
        self.posts = self.contents = self.date_of = self.text_of = ()


class _PageParser(HTMLParser):
    def __init__(self, want_links: bool, want_topic: bool, layout: Layout = DEFAULT_LAYOUT):
        super().__init__(convert_charrefs=True)
        self.layout = layout
        self.want_links = want_links
        self.want_topic = want_topic
        self.stack: list[_Element] = [_Element("#root")]
        self.text: list[str] = []
        self.hrefs: list[str] = []
        self.has_topic_div = False
        self.titles: list[str] = []
        self.dates: list[list[str]] = []
        self.messages: list[list[str]] = []

    # Text between two tags is one text node, however the parser splits it.
    def handle_data(self, data):
        self.text.append(data)

    def _flush(self):
        if not self.text:
            return
        node = "".join(self.text)
        self.text = []
        if not self.want_topic:
            return
        top = self.stack[-1]
        if top.title_h3:
            self.titles.append(node)
        for post in top.date_of:
            self.dates[post].append(node)
        for post in top.text_of:
            self.messages[post].append(node)

    def handle_starttag(self, tag, attrs):
        self._flush()
        first = {}
        for k, v in attrs:
            if k not in first:
                first[k] = "" if v is None else v
        lay = self.layout
        if self.want_links and tag == "a" and lay.link_class in (None, first.get("class")) and "href" in first:
            self.hrefs.append(first["href"])
        parent = self.stack[-1]
        if tag in CLOSES_P and parent.tag == "p":
            self.stack.pop()
            parent = self.stack[-1]
        elif tag == "li" and parent.tag == "li":
            self.stack.pop()
            parent = self.stack[-1]
        elif tag in ("td", "th") and parent.tag in ("td", "th"):
            self.stack.pop()
            parent = self.stack[-1]
        if tag in VOID_ELEMENTS:
            return
        el = _Element(tag)
        cls = first.get("class")
        is_topic_div = tag == "div" and first.get("id") == lay.topic_id
        el.in_topic = parent.in_topic or is_topic_div
        if is_topic_div:
            self.has_topic_div = True
        el.in_main = parent.in_main or (el.in_topic and tag == "table" and cls == lay.main_class)
        el.title_h3 = tag == "h3" and el.in_main
        el.posts = parent.posts
        if tag == "table" and cls == lay.message_table_class and el.in_topic:
            el.posts = (*parent.posts, len(self.dates))
            self.dates.append([])
            self.messages.append([])
        el.date_of = el.posts if tag == "span" and cls == lay.date_class else ()
        el.contents = el.posts if tag == "div" and cls == lay.post_class else parent.contents
        el.text_of = parent.contents if tag == "div" else ()
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def finish(self, html: str):
        self.feed(_OPEN_NAMED_REF.sub("&amp;", _TRUNCATED_TAG.sub("", html)))
        self.close()
        self._flush()


def page_links(
    page_url: str | None, html: str | None, layout: Layout = DEFAULT_LAYOUT
) -> list[tuple[int, str, str | None]]:
    """(pos, href, resolved URL) of each topic anchor, in document order (pos from 1)."""
    if not html:
        return []
    p = _PageParser(want_links=True, want_topic=False, layout=layout)
    p.finish(html)
    return _resolved(page_url, p)


def _resolved(page_url: str | None, p: _PageParser) -> list[tuple[int, str, str | None]]:
    out = []
    for i, href in enumerate(p.hrefs, start=1):
        try:
            resolved = urljoin(page_url or "", href)
        except ValueError:
            resolved = None
        out.append((i, href, resolved))
    return out


def topic_fields(html: str | None, layout: Layout = DEFAULT_LAYOUT) -> dict:
    """Title, date and message text nodes of a topic page, and whether it has the topic div."""
    if not html:
        return {"has_topic_div": False, "title": [], "dates": [], "message": []}
    p = _PageParser(want_links=False, want_topic=True, layout=layout)
    p.finish(html)
    return _fields(p)


def _fields(p: _PageParser) -> dict:
    dates, message = (p.dates[0], p.messages[0]) if p.dates else ([], [])
    return {"has_topic_div": p.has_topic_div, "title": p.titles, "dates": dates, "message": message}


def thread_posts(html: str | None, layout: Layout = DEFAULT_LAYOUT) -> list[dict]:
    """Date (or None) and message text nodes of every post of a topic page, in document order."""
    p = _PageParser(want_links=False, want_topic=True, layout=layout)
    p.finish(html or "")
    return [{"date": dates[0] if dates else None, "message": message} for dates, message in zip(p.dates, p.messages)]


def links_and_fields(page_url: str, html: str, layout: Layout = DEFAULT_LAYOUT) -> tuple[list[str], dict]:
    """Resolved URLs of all anchors, whatever their class, and the opening post's fields, from one parse."""
    p = _PageParser(want_links=True, want_topic=True, layout=replace(layout, link_class=None))
    p.finish(html)
    return [url for _, _, url in _resolved(page_url, p) if url], _fields(p)
