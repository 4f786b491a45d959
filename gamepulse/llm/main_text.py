"""Main text of web pages: page furniture is removed by markup and by how it recurs on a site."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gamepulse.llm.tables import read, small, store

#: Elements without a closing tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose text runs on with the text around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements that never hold article text.
FURNITURE = {"aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
             "object", "script", "select", "style", "svg", "template", "textarea", "title"}
#: First or last words of a class, id or role that hint at menus, notices, adverts and the like.
FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
                   "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr", "masthead", "menu", "modal",
                   "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pagination", "popup", "promo", "search", "share",
                   "sharing", "sidebar", "social", "sponsor", "subscribe", "widget"}
#: The same for parts that hold articles or texts of others.
OTHERS_WORDS = {"comment", "comments", "disqus", "promoted", "related", "sponsored"}
#: First words that tell what an element has around or inside it, not what it is.
ABOUT_WORDS = {"has", "is", "no", "with", "without"}
#: Elements that an opening tag of the same group ends, up to the nearest listed container.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
#: Fewest words of a block that can stand for an article in place of a longer, recurring one.
ARTICLE_WORDS = 5
WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


class Element:
    __slots__ = ("tag", "skipped", "hinted", "article", "parts", "hash")

    def __init__(self, tag: str, skipped: bool, hinted: bool, article: bool):
        self.tag, self.skipped, self.hinted, self.article, self.hash = tag, skipped, hinted, article, 0
        self.parts: list[Element | str] = []


def hints(attrs: list[tuple[str, str | None]], words: set[str]) -> bool:
    """Whether a class, id or role of an element begins or ends with one of ``words``."""
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            for name in value.split():
                parts = [w.lower() for w in WORDS.findall(name)]
                if parts and parts[0] not in ABOUT_WORDS and (parts[0] in words or parts[-1] in words):
                    return True
    return False


class PageTree(HTMLParser):
    """Element tree of a page; unclosed elements end with the element around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False, False, False)
        self.stack = [self.root]
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end({"p"}, {"article", "body", "div", "li", "main", "section", "td", "th"})
        if tag in SIBLINGS:
            self._end(*SIBLINGS[tag])
        around = self.stack[-1]
        marked = tag in ("article", "main")
        skipped, hinted = tag in FURNITURE or (tag == "header" and not around.article), False
        if not skipped and tag not in ("html", "body"):
            skipped, hinted = hints(attrs, OTHERS_WORDS), not marked and hints(attrs, FURNITURE_WORDS)
        if marked and not skipped:
            # What holds the article is no furniture, whatever it is called.
            for element in reversed(self.stack):
                if element.skipped or element.article:
                    break
                element.hinted = False
        element = Element(tag, skipped, hinted, around.article or marked)
        around.parts.append(element)
        if tag not in VOID:
            self.stack.append(element)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, {"article", "aside", "body", "footer", "nav", "table"} if tag in INLINE or tag in ("p", "div", "li") else set())

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, if no element of ``within`` is open inside it."""
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.open.subtract(element.tag for element in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in within:
                return

    def handle_data(self, data):
        self.stack[-1].parts.append(data)


def blocks(root: Element, removed: frozenset[int] = frozenset()) -> list[tuple[str, bool]]:
    """Text blocks in page order with whether each is inside an article, without furniture."""
    found: list[tuple[str, bool]] = []
    line: list[str] = []

    def end(article: bool) -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append((text, article))

    pending = [(root, iter(root.parts))]
    while pending:
        element, parts = pending[-1]
        part = next(parts, None)
        if part is None:
            pending.pop()
            if element.tag not in INLINE:
                end(element.article)
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.skipped and not part.hinted:
            if part.tag not in INLINE:
                end(element.article)
                if part.hash in removed:
                    continue
            pending.append((part, iter(part.parts)))
    return found


def hash_subtrees(root: Element) -> None:
    """Set the ``hash`` of every element from its tag, its text and the hashes of its elements, white space apart."""
    pending = [(root, False)]
    while pending:
        element, inner_done = pending.pop()
        if inner_done:
            pieces = [" ".join(p.split()) if isinstance(p, str) else f"<{p.hash}>" for p in element.parts]
            element.hash = xxh3_64_intdigest(" ".join([element.tag, *filter(None, pieces)])) - (1 << 63)
        else:
            pending.append((element, True))
            pending.extend((p, False) for p in element.parts if isinstance(p, Element))


def subtrees(root: Element) -> set[int]:
    """Hashes of the block elements that markup keeps, each once."""
    pending, seen = [root], set()
    while pending:
        for part in pending.pop().parts:
            if isinstance(part, Element) and not part.skipped and not part.hinted and part.tag not in VOID:
                pending.append(part)
                if part.tag not in INLINE:
                    seen.add(part.hash)
    return seen


def main_text(html: str, removed: frozenset[int] = frozenset()) -> str:
    """Blocks of the page's marked articles, one per line.

    All blocks count where none is marked, or where what is marked holds less than a third of the text.
    """
    root = PageTree(html).root
    if removed:
        hash_subtrees(root)
    found = blocks(root, removed)
    inside = [text for text, article in found if article]
    return "\n".join(inside if 3 * sum(map(len, inside)) >= sum(len(text) for text, _ in found) else [text for text, _ in found])


def site_templates(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """Per ``host``, hashes of the subtrees on at least ``min_pages`` and ``min_share`` of its pages.

    Pages of a host with the same article count once, so that an article under many addresses
    isn't taken for a template. The longest block stands for the article. Blocks on as many
    pages as a template are passed over for it, unless no other block has ``ARTICLE_WORDS``
    words. As every page has few elements, so has a host few templates.
    """

    def hashes(frames):
        code = lambda text: xxh3_64_intdigest(text) - (1 << 63)
        for frame in frames:
            rows = []
            for host, html in zip(frame["host"], frame["html"]):
                root = PageTree(html).root
                hash_subtrees(root)
                texts = sorted({t for t, _ in blocks(root)}, key=lambda t: (-len(t), t))
                rows.append((host, code(texts[0] if texts else ""), [code(t) for t in texts if len(t.split()) >= ARTICLE_WORDS],
                             [0, *subtrees(root)]))
            yield pd.DataFrame(rows, columns=["host", "longest", "blocks", "subtrees"])

    parsed = store(pages.where("host != '' and html is not null").select("host", "html").mapInPandas(
        hashes, "host string, longest long, blocks array<long>, subtrees array<long>"))
    common = store(parsed.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").count()
                   .where(F.col("count") >= min_pages).join(parsed.groupBy("host").agg(F.count("*").alias("pages")), "host")
                   .where(F.col("count") >= F.col("pages") * min_share)
                   .groupBy("host").agg(F.collect_list("block").alias("common")))
    own = F.array_except("blocks", F.coalesce("common", F.expr("cast(array() as array<long>)")))
    rows = (parsed.join(small(common, 100_000), "host", "left")
            .select("host", F.coalesce(F.get(own, F.lit(0)), "longest").alias("article"), F.explode("subtrees").alias("subtree"))
            .distinct())
    counts = store(rows.groupBy("host", "subtree").count())
    sizes = counts.where("subtree = 0").select("host", F.col("count").alias("pages"))
    return (counts.where((F.col("subtree") != 0) & (F.col("count") >= min_pages)).join(sizes, "host")
            .where(F.col("count") >= F.col("pages") * min_share)
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def extracted(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages`` (with ``url`` and ``html``).

    Character references are decoded and white space inside a block becomes one space. Null
    pages have an empty text. Pages without a host in their address lose furniture by markup
    only.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.withColumn("host", host)
    templates = store(site_templates(named, min_pages, min_share))

    def extract(frames):
        for frame in frames:
            frame["text"] = [main_text(html or "", frozenset(() if removed is None else removed))
                             for html, removed in zip(frame["html"], frame["templates"])]
            yield frame[["page_id", "url", "text"]]

    return (named.select("page_id", "url", "host", "html").join(small(templates, 100_000), "host", "left")
            .mapInPandas(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extracted(read(spark, root, "pages"))
