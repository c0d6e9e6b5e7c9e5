"""The main text of web pages by composite text density.

Every element gets its characters per tag, lowered where they stand in links.  The element whose
children have the largest sum of densities is the heart of the page.  The smallest density on its
way up to the body is the threshold that elements beside this way need to be text as well.  Inside
an article or main element every part stays that is not mostly links, however short it is.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments that say what they
are, by tag, role, class or id, are taken out first.  A class or id alone takes out neither a main
element, nor the leading article, nor what holds the title.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fluxcast.llm.shingles import text_blocks
from fluxcast.llm.tables import read

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*+)>|<[!?/][^>]*+>""", re.DOTALL)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is no markup, and only that of xmp is shown as text.
RAW = frozenset("script style textarea title noscript iframe template svg xmp noembed noframes annotation annotation-xml".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr ruby rt rp math maction menclose merror mfenced mfrac mi mmultiscripts "
                   "mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
                   "munder munderover none semantics".split())
#: An opening tag ends an open element of these tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "body": {"head"}}
#: An element of these holds such elements in; no opening tag inside ends one outside.
SCOPES = frozenset("ul ol table dl select article section div body main aside".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button select dialog menu head header".split())
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer header banner sidebar complementary contentinfo search ad ads advert "
    "adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert newsletter "
    "subscribe subscription signup login share sharing social related recommended popup modal overlay toolbar pagination pager widget "
    "comment comments disqus respond reply replies discussion".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())


class Page:
    """The elements of a page, parents before children, and its pieces of text in order."""

    def __init__(self, source: str):
        self.tags, self.parents, self.barred, self.names = ["#page"], [-1], [False], [frozenset()]
        self.texts: list[tuple[int, int, str]] = []
        open_elements, block, at, last = [0], 0, 0, source.rfind(">") + 1
        #: Where in ``open_elements`` each tag is open.
        places: dict[str, list[int]] = {}

        def close(place: int) -> None:
            for element in open_elements[place:]:
                places[self.tags[element]].pop()
            del open_elements[place:]

        def innermost(tags) -> int:
            return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

        while match := _MARKUP.search(source, at, last):
            if match.start() > at:
                self.texts.append((open_elements[-1], block, source[at:match.start()]))
            at = match.end()
            tag = (match["tag"] or match["tag2"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE and (tag not in RAW or tag == "xmp"):
                block += 1
            elif tag == "br":
                self.texts.append((open_elements[-1], block, " "))
            if match["end"] or match["end2"]:
                if place := innermost((tag,)):
                    close(place)
                continue
            rest = match["rest"] or match["rest2"] or ""
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
                if tag == "xmp":
                    self.texts.append((open_elements[-1], block, html.escape(source[at:end.start() if end else len(source)])))
                    block += 1
                at = end.end() if end else len(source)
                continue
            ended = innermost(ENDS.get(tag) or (() if tag in INLINE else {"p"}))
            if ended > innermost(SCOPES):
                close(ended)
            self.tags.append(tag)
            self.parents.append(open_elements[-1])
            self.barred.append(tag in BOILERPLATE_TAGS or _HIDDEN.search(rest) is not None)
            self.names.append(self._boilerplate_names(rest))
            if tag not in VOID and not rest.endswith("/"):
                places.setdefault(tag, []).append(len(open_elements))
                open_elements.append(len(self.tags) - 1)
        if at < len(source):
            self.texts.append((open_elements[-1], block, source[at:]))

    @staticmethod
    def _boilerplate_names(rest: str) -> frozenset[str]:
        return BOILERPLATE_NAMES.intersection(w.lower() for m in _NAMED.finditer(rest) for w in _WORD.findall(m[2] or m[3] or m[4] or ""))

    def main_text(self) -> str:
        """The blocks of the article, one per line."""
        count, parents, tags = len(self.tags), self.parents, self.tags
        linked = [False] * count
        own = [0] * count
        for k in range(1, count):
            linked[k] = tags[k] == "a" or linked[parents[k]]
        for node, _, text in self.texts:
            own[node] += len(text) - text.count(" ") - text.count("\n")
        dropped = self._boilerplate(own)
        chars = [0 if dropped[k] else own[k] for k in range(count)]
        link_chars = [chars[k] if linked[k] else 0 for k in range(count)]
        inner = [0 if dropped[k] else 1 for k in range(count)]
        links = [int(tags[k] == "a" and not dropped[k]) for k in range(count)]
        for k in range(count - 1, 0, -1):
            for values in (chars, link_chars, inner, links):
                values[parents[k]] += values[k]
        if not chars[0]:
            return ""
        page_links = link_chars[0] / chars[0]
        density = [self._density(chars[k], link_chars[k], inner[k], links[k], page_links) if chars[k] else 0.0 for k in range(count)]
        sums = [0.0] * count
        for k in range(1, count):
            sums[parents[k]] += density[k]
        heart = max(range(count), key=lambda k: (sums[k], chars[k]))
        way, node = {heart}, heart
        while node:
            node = parents[node]
            way.add(node)
        least = min(density[k] for k in way)
        kept, article = [False] * count, [False] * count
        for k in range(count):
            parent = parents[k]
            article[k] = k > 0 and article[parent] or tags[k] in ("article", "main")
            if k == heart or k and kept[parent] and parent not in way - {heart}:
                kept[k] = True
            elif k in way:
                kept[k] = True
            elif kept[parent]:
                text = article[parent] or tags[k] in TEXT_TAGS
                kept[k] = density[k] >= least or tags[k] in INLINE or text and 2 * link_chars[k] <= chars[k]
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.texts:
            if kept[node] and not dropped[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    def _boilerplate(self, own: list[int]) -> list[bool]:
        """Elements inside boilerplate.  What holds the article or its heading is none, whatever its name."""
        tags, parents, count = self.tags, self.parents, len(self.tags)
        marked = [barred or bool(names) for barred, names in zip(self.barred, self.names)]
        spared = self._spared(own)
        holds = [k in spared or tags[k] in ("article", "main") and not marked[k] for k in range(count)]
        for k in range(count - 1, 0, -1):
            if holds[k]:
                holds[parents[k]] = True
        article, dropped = [False] * count, [False] * count
        for k in range(1, count):
            article[k] = article[parents[k]] or tags[k] in ("article", "main")
            heading = tags[k] == "header" and article[parents[k]]
            dropped[k] = dropped[parents[k]] or marked[k] and not holds[k] and not heading and tags[k] not in ("body", "html")
        if sum(own) and not any(n for n, out in zip(own, dropped) if not out):
            wrapped = [tags[k] in ("form", "dialog") for k in range(count)]
            for k in range(1, count):
                dropped[k] = dropped[parents[k]] or marked[k] and not wrapped[k]
        return dropped

    def _spared(self, own: list[int]) -> set[int]:
        """Main elements, articles and titles that stay whatever they or the elements around them are called.

        Of the outermost articles the leading one stays: the first with a title, else the first without
        such a name, else the first that is longer than all text outside articles.  Those beside it stay
        if their names say no more than its own does, so reader comments go and further posts stay.
        """
        tags, parents, names, count = self.tags, self.parents, self.names, len(self.tags)
        article, place, nested, barred, named = [0] * count, [0] * count, [False] * count, [False] * count, [False] * count
        titles: dict[int, int] = {}
        lengths, outside = [0] * count, 0
        for k in range(1, count):
            parent, tag = parents[k], tags[k]
            article[k] = article[parent] or k * (tag == "article")
            place[k] = article[k] or place[parent] or k * (tag == "main")
            nested[k] = nested[parent] or tag == "article" and article[k] != k
            barred[k] = barred[parent] or self.barred[k] and tag != "form" and not (tag == "header" and place[parent])
            named[k] = tag not in ("html", "body", "main") and (named[parent] or bool(names[k]))
            if tag == "h1" and not barred[k] and not nested[k]:
                titles.setdefault(place[k], k)
            if article[k]:
                lengths[article[k]] += own[k]
            elif not barred[k] and not named[k]:
                outside += own[k]
        if len(titles) > 1:
            titles.pop(0, None)
        outer = [k for k in range(1, count) if article[k] == k and not barred[k]]
        lead = next((k for wanted in (lambda k: k in titles, lambda k: not names[k], lambda k: lengths[k] > outside)
                     for k in outer if wanted(k)), None)
        alike = {k for k in outer if lead is not None and (k in titles or names[k] <= names[lead])}
        return alike | set(titles.values()) | {k for k in range(1, count) if tags[k] == "main" and not barred[k]}

    @staticmethod
    def _density(chars: int, link_chars: int, inner: int, links: int, page_links: float) -> float:
        """Characters per tag, on a logarithm whose base grows with the share of links."""
        base = 1 + math.log(chars / max(chars - link_chars, 1) * link_chars + page_links * chars + math.e)
        return chars / inner * math.log(1 + chars / max(link_chars, 1) * inner / max(links, 1), base)


def extract(source: str | None) -> str:
    """The main text of one page; a null or an empty page has none."""
    return Page(source).main_text() if source else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by line feeds in page order, white space inside a block is one space.  A
    page without an article has an empty text.  Repeated rows stay; other columns are ignored.
    """
    def run(batches):
        for batch in text_blocks(batches, "html"):
            texts = [extract(x) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a crawl."""
    return extract_text(read(spark, folder, "pages"))
