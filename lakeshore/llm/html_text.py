"""Main text of web pages by composite text density.

The density of an element is its characters per tag, lowered by the share of text in links. Elements whose children have the highest
sum of densities hold the article. The least density on the way from there to the body tells
which of their neighbours belong to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Parts of a text, never the whole of it.
PARTS = HEADINGS | {"p", "li", "dt", "dd", "blockquote", "pre"}
#: Never part of an article's text.
DROPPED = frozenset("script style noscript template head title nav footer aside button select textarea input option iframe svg canvas object embed dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids that speak for a page part around the article. Layouts have them too, so a part that wraps the article stays.
AROUND = re.compile(
    r"(?:^|[^a-z])(?<!has-)(?<!with-)(?<!no-)(?<!has_)(?<!with_)(?<!no_)(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promo(?:tion|s)?|banner|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|masthead|footer"
    r"|comments?|comment-?list|disqus|respond|cookies?|consent|gdpr|notice|notification|popup|modal|overlay|newsletter|subscribe|signup|share|sharing|social|related|recommended"
    r"|widget|pagination|pager|toolbar|skip-?link)(?:$|[^a-z])")
#: Characters outside of links that an article has at least, where a page part with a telling name could be taken for it.
LEAST_ARTICLE = 140
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|comment-?list|disqus|repl(?:y|ies))(?:$|[^a-z])")
#: An open element that a new one of the key's kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(4096)
def _names(value: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()


class Element:
    __slots__ = ("tag", "parent", "content", "around", "chars", "tags", "link_chars", "link_tags", "density", "total", "holds_article", "doubtful")

    def __init__(self, tag: str, parent: Element | None, around: bool, doubtful: bool = False):
        self.tag, self.parent, self.around, self.doubtful = tag, parent, around, doubtful
        self.content: list[Element | str] = []
        self.holds_article = False


#: A comment, a tag with its attributes, or other markup. Anything else that starts with "<" is text. A quote opens a value only after "=".
MARKUP = re.compile(r"""<(?:!--(?s:.*?)-->|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[!?/][^>]*+>)""")
#: One attribute after the other, so that words in a value are not taken for a name.
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
TELLING = re.compile(r"(?i)class|id|role|style|hidden")
#: Elements whose content is no markup.
RAW = frozenset(["script", "style", "textarea", "title", "noscript", "iframe"])


def _judge(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is no part of the article by its tag, role or style, and whether its class or id speaks against it."""
    found: dict[str, str] = {}
    if TELLING.search(attributes):
        for name, value in ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), value.strip("\"'"))
    return _verdict(tag, found.get("class", ""), found.get("id", ""), found.get("role", ""), found.get("style", ""), "hidden" in found)


@lru_cache(4096)
def _verdict(tag: str, classes: str, name: str, role: str, style: str, hidden: bool) -> tuple[bool, bool]:
    names = _names(f"{classes} {name}")
    around = tag in DROPPED or hidden or role.lower() in DROPPED_ROLES or bool(re.search(r"(?i)display\s*:\s*none", style))
    return around, tag not in HEADINGS and bool((COMMENTS if tag in ARTICLES else AROUND).search(names))


class Page:
    """Elements in the order in which they start; a parent comes before its children."""

    def __init__(self, html: str):
        self.top = Element("body", None, False)
        self.elements, self.path, self.opened = [self.top], [self.top], Counter()
        at = 0
        while m := MARKUP.search(html, at):
            if m.start() > at:
                self._text(html[at:m.start()])
            at = m.end()
            if tag := (m[2] or "").lower():
                if m[1]:
                    if self.opened[tag]:
                        self._end(tag)
                elif tag in RAW:
                    end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self._start(tag, m[3])
        if at < len(html):
            self._text(html[at:])

    def _text(self, text: str) -> None:
        self.path[-1].content.append(unescape(text) if "&" in text else text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.path[-1].content.append(" ")
            return
        if tag not in INLINE and self.opened["p"]:
            self._end("p")
        for other in ENDS.get(tag, ()):
            if self.opened[other]:
                self._end(other, within=("ul", "ol", "dl", "table", "select"))
        element = Element(tag, self.path[-1], *_judge(tag, attributes))
        self.path[-1].content.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.path.append(element)
            self.opened[tag] += 1

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        at = len(self.path) - 1
        while self.path[at].tag != tag:
            if self.path[at].tag in within:
                return
            at -= 1
        for element in self.path[at:]:
            self.opened[element.tag] -= 1
        del self.path[at:]


def _whole(html: str) -> str:
    """Without a comment or tag that the end of a cut-off page leaves open."""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0:
        html = html[:comment]
    last = html.rfind("<")
    return html[:last] if last >= 0 and html.find(">", last) < 0 and re.match(r"<(?:[/!?]?[a-zA-Z]|/?$|!)", html[last:last + 3]) else html


def _spare_wrapper(elements: list[Element]) -> None:
    """Clears the doubt about an element that wraps the story, as a layout named after its sidebar does.

    That is the one with the most text outside of links, if the rest of the page has less. It must also have the page's main heading or an
    article's tag, or else next to nothing like an article may be left without it.
    """
    unread, sizes, titled = {id(None): False}, Counter(), set()
    for e in elements:
        unread[id(e)] = e.around or e.tag == "a" or unread[id(e.parent)]
    for e in reversed(elements):
        if not unread[id(e)]:
            sizes[id(e)] += sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str))
            if e.tag == "h1" or e.tag in ARTICLES:
                titled.add(id(e))
            if not e.doubtful and e.parent:
                sizes[id(e.parent)] += sizes[id(e)]
                titled |= {id(e.parent)} if id(e) in titled else set()
    wrapper = max((e for e in elements if e.doubtful), key=lambda e: (id(e) in titled, sizes[id(e)]))
    body, left = id(elements[0]), sizes[id(elements[0])]
    if left < sizes[id(wrapper)] and (id(wrapper) in titled or left < LEAST_ARTICLE and body not in titled):
        while wrapper:
            wrapper.doubtful, wrapper = False, wrapper.parent


def _measure(elements: list[Element]) -> None:
    """Counts and densities, children before parents. Parts around the article count for nothing, unless they hold it."""
    for e in elements:
        e.chars = e.link_chars = e.link_tags = 0
        e.tags, e.total = 1, 0.0
    for e in reversed(elements):
        if not e.doubtful and (e.tag in ARTICLES and not e.around or e.holds_article):
            e.around = e.around and not e.holds_article
            if e.parent:
                e.parent.holds_article = True
    for e in elements:
        e.around = e.around or e.doubtful or bool(e.parent and e.parent.around)
    for e in reversed(elements):
        if e.around:
            continue
        own = sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str))
        e.chars += own
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags
        if e.parent:
            p = e.parent
            p.chars, p.tags, p.link_chars, p.link_tags = p.chars + e.chars, p.tags + e.tags, p.link_chars + e.link_chars, p.link_tags + e.link_tags
    body = elements[0]
    share = body.link_chars / max(body.chars, 1)
    for e in reversed(elements):
        if e.around:
            continue
        other = max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / other * e.link_chars + share * e.chars + math.e)
        reach = e.chars / max(e.link_chars, 1) * e.tags / max(e.link_tags, 1)
        e.density = e.chars / e.tags * max(0.0, math.log(max(reach, 1.0), max(base, 1.0001)) if e.chars else 0.0)
        e.total += sum(len(c) for c in e.content if isinstance(c, str) and not c.isspace())
        if e.parent:
            e.parent.total += e.density


def _text(roots: list[Element]) -> str:
    """The text below ``roots`` in page order, blocks apart, each run of white space one space."""
    found, left = [], [iter(roots)]
    ends: list[str] = [""]
    while left:
        for item in left[-1]:
            if isinstance(item, str):
                found.append(item)
            elif not item.around:
                gap = "" if item.tag in INLINE else " "
                found.append(gap)
                left.append(iter(item.content))
                ends.append(gap)
                break
        else:
            left.pop()
            found.append(ends.pop())
    return " ".join("".join(found).split())


def main_text(html: str | None) -> str:
    """The article of a page. Empty if the page has no text beside its menus, notices and the like."""
    elements = Page(_whole(html or "")).elements
    if any(e.doubtful for e in elements):
        _spare_wrapper(elements)
    _measure(elements)
    best = max((e for e in elements if not e.around), key=lambda e: e.total)
    while best.parent and (best.tag in PARTS or best.tag in INLINE):
        best = best.parent
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(e.density for e in way)
    # An article tag around the densest part vouches for what else is in it, such as short paragraphs.
    held = next((i for i, e in enumerate(way) if e.tag in ARTICLES), 0)
    beside = {id(e) for e in way[held + 1:]}
    for e in elements:
        if e.parent and id(e.parent) in beside and e is not way[held] and id(e) not in beside and not e.around:
            e.around = e.density < threshold and e.tag not in HEADINGS and not _in_line(e)
    return _text([elements[0]])


def _in_line(element: Element) -> bool:
    """Whether an element is part of a line of text, as a word in bold is."""
    return element.tag in INLINE and any(isinstance(c, str) and not c.isspace() for c in element.parent.content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page.

    Null and empty pages have an empty text. Pages that end too early are read as far as they go. Each row is
    read by itself, so repeated rows have equal results. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
