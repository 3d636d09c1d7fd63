"""Main text of web pages, without what a site repeats around its articles.

Every element of a page stands for a subtree of markup and text.  Spark counts, for each host,
in how many different articles' pages a subtree occurs; subtrees that recur across a good share
of them are the site's template and are deleted.  Elements that are never content (menus, forms,
scripts and so on, by tag or by their classes, id or role) go too, unless the article stands in them.

The main text is that of ``article`` or ``main`` elements if a page has any, else of its body.
Inside them a repeated paragraph is content; only containers can be template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.shared import joined_by_size, saved_table

# A tag up to its end.  A quote only counts after an equals sign; one that never closes is an ordinary character.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S++))")
NAMING = frozenset(("class", "id", "role"))
# Elements whose content is skipped up to their end tag.
SKIPPED = {t: re.compile(rf"</{t}(?![a-z0-9:-])[^>]*+(?:>|\Z)", re.I)
           for t in "script style textarea title noscript template iframe svg".split()}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_CONTENT = frozenset("nav header footer aside form button select dialog menu object canvas head".split())
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related respond "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split())
# Last words of a name that only say what form an element has: an ad-slot is an ad, a comment-list holds comments.
FORM_WORDS = frozenset("area articles bar block body box buttons container content group inner item items links list outer panel posts "
                       "region section slot unit wrap wrapper".split())
# First words of names that tell how an element with a sidebar or header is laid out.
LAYOUT_WORDS = frozenset("has no with without is fixed sticky".split())
CONTAINERS = frozenset("div section ul ol dl table figure details fieldset center".split())
BLOCKS = CONTAINERS | NOT_CONTENT | frozenset(
    "address article blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li main p pre summary tbody td tfoot th thead tr".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li".split())
MAIN = frozenset(("article", "main"))
WHOLE = MAIN | {"html", "body"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote".split())
# Elements whose own text can be the article of a page without article and main.
HOLDERS = WHOLE | frozenset("div section td fieldset center form header footer aside".split())
# A template's subtree stands beside this share of a host's different articles, and beside so many at least.
SHARE, MANY = 0.1, 5


@dataclass(eq=False)
class Element:
    """An element with its text blocks and child elements, in page order."""

    tag: str
    parent: Element | None = None
    dropped: bool = False
    inside: bool = False  # an article or main element stands above or here
    parts: list = field(default_factory=list)  # text pieces, None for a block's end, and elements
    value: int = 0  # a hash of the subtree
    length: int = 0  # characters of text in the subtree

    def path(self) -> Iterator[Element]:
        """This element and all that it stands in."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


@dataclass
class Page:
    """All elements of a page in page order, so parents come first; read backwards, children do."""

    elements: list[Element]
    article: Element  # the element with most of the article's text

    def shown(self) -> Iterator[Element]:
        """The elements below the root that neither are dropped nor stand in a dropped one."""
        hidden = set()
        for e in self.elements[1:]:
            if e.dropped or e.parent in hidden:
                hidden.add(e)
            else:
                yield e


def not_content(name: str) -> bool:
    """Whether a class, id or role names something that is never content.

    The last word of a name says what an element is: ``user-comments``, but not ``share-price``.
    """
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    while len(words) > 1 and words[-1] in FORM_WORDS:
        words.pop()
    return bool(words) and words[-1] in NOT_CONTENT_WORDS and words[0] not in LAYOUT_WORDS


def _names(attributes: str) -> list[str]:
    return [n for a, *values in ATTRIBUTE.findall(attributes) if a.lower() in NAMING for n in "".join(values).split()]


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, tag, rest)``: text (kind empty), start tags (``<``) and end tags (``/``).  Reads each character a few times at most."""
    at, unclosed = 0, set()
    while at < len(page):
        mark = page.find("<", at)
        if mark != at:
            yield "", "", page[at:mark if mark > 0 else len(page)]
            if mark < 0:
                return
        if m := TAG.match(page, mark):
            at, tag = m.end(), m[2].lower()
            if m[1]:
                yield "/", tag, ""
            elif tag not in SKIPPED:
                yield "<", tag, m[3]
            elif not m[3].endswith("/") and tag not in unclosed:
                if end := SKIPPED[tag].search(page, at):
                    at = end.end()
                elif tag in ("script", "style", "textarea", "title", "iframe"):
                    return
                else:
                    unclosed.add(tag)
        elif m := COMMENT.match(page, mark):
            at = m.end()
        else:
            yield "", "", "<"
            at = mark + 1


def parse(page: str) -> Page:
    """The tree of a page's block elements; inline elements only add their text."""
    root = Element("html")
    elements, stack = [root], [root]
    places: dict[str, list[int]] = {}  # where elements of each tag stand in the stack
    # For each place in the stack, the last one up to it that ends no text block, and that is a block.
    walls = [(0, 0)]

    def close(size: int) -> None:
        while len(stack) > size:
            places[stack.pop().tag].pop()
            walls.pop()

    for kind, tag, attributes in _tokens(page):
        if not kind:
            stack[-1].parts.append(attributes)
            continue
        if tag == "br":
            stack[-1].parts.append("\n")
            continue
        if kind == "/":
            if places.get(tag):
                place = places[tag][-1]
                if place > (walls[-1][0] if tag in TEXT_BLOCKS else -1 if tag in BLOCKS else walls[-1][1]):
                    close(place)
            continue
        names = _names(attributes) if attributes else []
        if tag in VOID and tag != "hr" or tag not in BLOCKS and not names:
            continue
        if tag in BLOCKS:
            # A new block ends an open paragraph; list items and the like end their own kind.
            while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag == tag and tag in TEXT_BLOCKS or stack[-1].tag not in BLOCKS):
                close(len(stack) - 1)
        if tag == "hr":
            stack[-1].parts.append(None)
            continue
        dropped = tag in NOT_CONTENT or tag not in MAIN and tag != "body" and any(map(not_content, names))
        element = Element(tag, stack[-1], dropped, stack[-1].inside or tag in MAIN)
        if tag in HEADINGS and stack[-1].tag == "header" and stack[-1].inside:
            stack[-1].dropped = False  # an article's own header holds its title
        stack[-1].parts.append(element)
        elements.append(element)
        places.setdefault(tag, []).append(len(stack))
        walls.append((walls[-1][0] if tag in TEXT_BLOCKS else len(stack), len(stack) if tag in BLOCKS else walls[-1][1]))
        stack.append(element)
    return Page(elements, _article(elements))


def _fullest(elements: list[Element], tags: frozenset[str]) -> Element | None:
    """The element of these tags with the most text, or None if none has text.

    Text in dropped elements and in others of these tags doesn't count, text in paragraphs counts three times.
    """
    weights: dict[Element, int] = {}
    for e in elements:
        weights[e] = 3 if e.tag in PARAGRAPHS else weights.get(e.parent, 1)
    most, found, own = 1, None, dict.fromkeys(elements, 0)
    for e in reversed(elements):
        own[e] += weights[e] * sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.tag in tags:
            if own[e] >= most:
                most, found = own[e], e
        elif not e.dropped and e.parent in own:
            own[e.parent] += own[e]
    return found


def _article(elements: list[Element]) -> Element:
    """The element that holds most of the page's article; none that the article stands in stays dropped.

    Comments and teasers can be article elements too, but the longest is the page's own.  On a page
    without article and main, an element is kept if it also holds most of the page's text.
    """
    marked = _fullest(elements, MAIN)
    if marked:
        for e in marked.path():
            e.dropped = False
        below = {marked}
        for e in elements:
            if e.parent in below:
                below.add(e)
        return _fullest([e for e in elements if e in below], HOLDERS) or marked
    for e in reversed(elements):
        e.length += sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.parent:
            e.parent.length += e.length
    body = _fullest(elements, HOLDERS) or elements[0]
    for e in body.path():
        e.dropped = e.dropped and 2 * e.length <= elements[0].length
    return body


def set_hashes(page: Page) -> None:
    """Give each element the hash of its subtree, from its tags and text."""
    for e in reversed(page.elements):
        state = xxhash.xxh64(e.tag.encode())
        for part in e.parts:
            state.update(part.encode("utf-8", "surrogatepass") if isinstance(part, str) else b"\0" if part is None
                         else part.value.to_bytes(8, "little"))
        e.value = state.intdigest() >> 1


def _mains(page: Page) -> list[Element]:
    """The outermost article and main elements that aren't dropped."""
    return [e for e in page.shown() if e.tag in MAIN and not e.parent.inside]


def subtrees(html_text: str | None) -> tuple[int, set[int]]:
    """A hash of the page's article without its title or surroundings, and the hashes of the subtrees that could be template."""
    page = parse(html_text or "")
    set_hashes(page)
    return page.article.value, {e.value for e in page.shown()
                                if e.tag in CONTAINERS or not e.inside and e.tag in BLOCKS and e.tag not in WHOLE}


def _blocks(top: Element, template: frozenset[int]) -> list[list[str]]:
    """The pieces of text of each block, in page order."""
    out: list[list[str]] = [[]]
    # What is still to be read, the next part last.
    rest = top.parts[::-1]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out[-1].append(part)
        elif part is None:
            out.append([])
        elif not part.dropped and part.value not in template:
            if part.tag in BLOCKS:
                out.append([])
                rest.append(None)
            rest.extend(reversed(part.parts))
    return out


def main_text(html_text: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text: blocks in page order with an empty line between, white space in each as one space."""
    page = parse(html_text or "")
    if template:
        set_hashes(page)
    blocks = (b for top in _mains(page) or page.elements[:1] for b in _blocks(top, template) if b)
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def templates(pages: DataFrame, host: str, page: str = "html", many: int = MANY, share: float = SHARE) -> DataFrame:
    """``(host, template)``: for each host the subtrees that stand on pages of many different articles.

    That is ``share`` of the host's articles and ``many`` at least, so a host's list doesn't grow with its pages.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The row without a subtree counts the host's articles.
            found = [(h, s, article) for h, p in zip(batch["host"], batch["page"], strict=True)
                     for article, ss in [subtrees(p)] for s in (None, *ss)]
            yield pd.DataFrame({"host": [f[0] for f in found], "subtree": pd.array([f[1] for f in found], "Int64"),
                                "article": [f[2] for f in found]})

    # Copies of one article count once.
    counts = saved_table(pages.select(F.col(host).alias("host"), F.col(page).alias("page"))
                         .mapInPandas(run, "host string, subtree long, article long").distinct()
                         .groupBy("host", "subtree").count().where((F.col("count") >= many) | F.col("subtree").isNull()))
    articles = counts.where("subtree IS NULL").select("host", F.col("count").alias("articles"))
    return (joined_by_size(counts.where("subtree IS NOT NULL"), articles, "host")
            .where(F.col("count") >= share * F.col("articles"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def extract(pages: DataFrame, host: str, page: str = "html", many: int = MANY) -> DataFrame:
    """``pages`` with ``main_text`` in place of the column ``page``; a null page has an empty text."""

    @F.pandas_udf("string")
    def text(values: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(v, frozenset(t.tolist()) if t is not None else frozenset())
                          for v, t in zip(values, template, strict=True)], dtype=object)

    found = saved_table(templates(pages, host, page, many).withColumnRenamed("host", host))
    return (joined_by_size(pages, found, host, "left").withColumn("main_text", text(page, "template")).drop("template", page))
