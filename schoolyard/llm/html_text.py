"""Main text of web pages, by deducing each host's page template.

Pages of one host come from a few templates. Text that stands in a container whenever the
container occurs has the same occurrence vector as the container, so it belongs to the
template; text that differs between pages fills a slot. The article of a page is all that its
``article`` or ``main`` containers hold. On pages without these it is all that the innermost
container around every slot holds, lists, tables and inner sections included: nothing but
template text, links and furniture is left outside.

Equal vectors are told by the least and greatest hash of a container's texts, so a host with a
third of all pages is combined before the shuffle like any other. Containers on fewer than a
tenth of a host's pages are no part of a template, which bounds a template's size. Repeated
pages can make an article look like template text, so the chosen container always holds at
least a quarter of the page's text. Template text inside the article is left out too: a container
that stands on more than half of the host's pages (three at least) with the same text on each, as
long as all of these together hold less text than the rest of the article.

Menus, headers, footers, side bars, notices, adverts, forms and reader comments are left out
wherever they stand, by their element or by a word of its class, id or role ("siteFooter" has the words
site and footer). On paragraphs, list items and text within a line such a name always counts, except
that "header" and "banner" say nothing there; within a line it holds to the line's end at most. On containers, class names such as "with-sidebar" also
stand on what encloses the article. So a class name drops no ``html``, ``body``, ``main`` or
``article``, and no container that encloses the article: one that holds a ``main`` or more than
half of the page's text, and does not stand beside the page's only ``article``. The majority of
the host's pages that have the container decides, or the page if it is no part of the template.
Character references are decoded, white
space within a block becomes one space, and blocks are joined by line breaks.

A NULL or empty page has an empty text. Pages with a NULL url share one (empty) host.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store
from schoolyard.llm.url_reputation import host_of

# Elements whose content is no text of the page.
RAW = frozenset(("script", "style", "noscript", "template", "svg", "iframe", "textarea", "title"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements that enclose parts of a page, and those that each hold one block of text.
CONTAINERS = frozenset((
    "html", "head", "body", "main", "article", "section", "header", "footer", "nav", "aside", "div", "form", "ul", "ol",
    "dl", "table", "figure", "details", "dialog", "menu", "fieldset"))
BLOCKS = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote",
                    "figcaption", "address", "summary", "caption", "hr"))
DROPPED = frozenset(("head", "nav", "header", "footer", "aside", "menu", "dialog", "button", "select"))
# Class or id words that mark page furniture, and the elements they say nothing about.
FURNITURE = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "disclaimer", "disqus", "footer", "header", "menu", "modal", "nav", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "respond", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget"))
# Those that mark furniture on less than a container too.
LINE_FURNITURE = FURNITURE - {"banner", "header"}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
ENCLOSING = CONTAINERS | BLOCKS | DROPPED | {""}
# Elements that end where one of the others begins, without an end tag.
ENDED_BY = {
    "p": CONTAINERS | BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
ARTICLE = ("article", "main")
WHOLE = ("html", "body", *ARTICLE)

MIN_SUPPORT = 0.1
MIN_SHARE = 0.25
TEMPLATE = ("fixed", "furniture", "wrappers", "shared")
# Containers nested deeper count as part of the one around them, or as furniture if their names say so.
MAX_DEPTH = 64

# A quoted value ends at the next tag at the latest, so a missing quote costs no more than one tag.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^<>])*+)>)""", re.S)
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _names(attributes: str) -> list[str]:
    """The words of an element's class, id and role; words joined by capitals whole and apart."""
    found = [w for m in _ROLE.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or "")]
    return list(dict.fromkeys(part.lower() for word in found for part in (word, *_PART.findall(word))))


def _runs(html: str) -> Iterator[tuple[str, bool, bool, str]]:
    """Pieces of a page in order: container path, whether its element is furniture, whether in a link, text.

    A piece with the text "\\n" begins a new block (line breaks of the source are spaces); one with an
    empty text opens its container.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    at, links = 0, 0
    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at: tag.start() if tag else len(html)]
        path, dropped = stack[-1][1:]
        if text:
            yield path, dropped, links > 0, text.replace("\n", " ")
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in CONTAINERS or name in BLOCKS:
            yield path, dropped, False, "\n"
            # What is open within a line ends with it.
            while stack[-1][0] not in ENCLOSING:
                stack.pop()
        elif name == "br":
            yield path, dropped, links > 0, " "
        while not tag[1] and name in ENDED_BY.get(stack[-1][0], ()):
            stack.pop()
        path, dropped = stack[-1][1:]
        if tag[1]:
            if name == "a":
                links = max(0, links - 1)
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name in CONTAINERS or name in DROPPED:
            words = _names(tag[3])
            dropped = dropped or name in DROPPED
            if path.count("/") < MAX_DEPTH:
                path = f"{path}/{name}" + "".join(f".{w}" for w in words)
            else:
                dropped = dropped or name not in WHOLE and not FURNITURE.isdisjoint(words)
            stack.append((name, path, dropped))
            links = 0
            yield path, dropped, False, ""
        elif name not in VOID:
            if name == "a":
                links = 1
            # Only what is furniture, or inside it, has to be followed to its end.
            if dropped or name not in HEADINGS and not LINE_FURNITURE.isdisjoint(_names(tag[3])):
                stack.append((name, path, True))


def containers(html: str) -> list[tuple[str, int, int, int | None]]:
    """Per container path: length and hash of the unlinked text directly in it, and if its name marks it as
    furniture whether it encloses the article all the same."""
    found: dict[str, tuple[int, int]] = {"": (0, 0)}
    articles = []
    for path, dropped, linked, text in _runs(html):
        if not dropped:
            size, mark = found.get(path, (0, 0))
            if not text and _is_article(path):
                articles.append(path)
            elif not linked and not text.isspace():
                size, mark = size + len(text), crc32(text.encode(), mark)
            found[path] = size, mark
    inside = _inside({path: size for path, (size, _) in found.items()})
    return [(path, *entry, int(_encloses(path, inside, articles)) if _is_marked(path) else None) for path, entry in found.items()]


def _encloses(path: str, inside: dict[str, int], articles: list[str]) -> bool:
    """Whether a container encloses the page's article, given its article elements."""
    held = [a for a in articles if a.startswith(f"{path}/")]
    if any(_element(a) == "main" for a in held):
        return True
    return 2 * inside[path] > inside[""] and (len(articles) != 1 or len(held) == 1)


def _inside(sizes: dict[str, int]) -> dict[str, int]:
    """The text in each container and in all those within it."""
    total: dict[str, int] = defaultdict(int)
    for path, size in sizes.items():
        total[""] += size
        while path:
            total[path] += size
            path = path.rpartition("/")[0]
    return total


def _article(runs: list[tuple[str, bool, str]], fixed: Collection[str]) -> tuple[str, ...]:
    """The containers that hold the page's article."""
    sizes: dict[str, int] = defaultdict(int)
    opened = set()
    for path, linked, text in runs:
        if not text:
            opened.add(path)
        elif not linked and not text.isspace():
            sizes[path] += len(text)
    inside = _inside(sizes)
    slots = [p for p in sizes if p not in fixed] or list(sizes) or [""]
    articles = [p for p in opened if _is_article(p) and inside[p]]
    outer = [p for p in articles if not any(p.startswith(f"{q}/") for q in articles)]
    # Article elements with less than half of the text may be teasers or comments beside the article.
    if outer and (any(_element(p) == "main" for p in outer) or 2 * sum(inside[p] for p in outer) >= sum(sizes[p] for p in slots)):
        return tuple(outer)
    around = slots[0]
    while around and (inside[around] < MIN_SHARE * inside[""] or not all(f"{p}/".startswith(f"{around}/") for p in slots)):
        around = around.rpartition("/")[0]
    return (around,)


def _furniture(html: str, furniture: Collection[str], wrappers: Collection[str]) -> tuple[str, ...]:
    """The containers that their names mark as furniture and that do not enclose the article."""
    return tuple(f"{path}/" for path, _, _, encloses in containers(html)
                 if encloses is not None and path not in wrappers and (path in furniture or not encloses))


def _without_shared(runs: list[tuple[str, bool, str]], shared: Collection[str]) -> list[tuple[str, bool, str]]:
    """The article's pieces without the template's text, unless that is most of it."""
    rest = [run for run in runs if run[0] not in shared or run[2] == "\n"]
    size = lambda some: sum(len(text) for _, _, text in some if not text.isspace())
    return rest if 2 * size(rest) > size(runs) else runs


def main_text(html: str, fixed: Collection[str] = (), furniture: Collection[str] = (), wrappers: Collection[str] = (),
              shared: Collection[str] = ()) -> str:
    """The page's article, furniture left out.

    The host's template gives ``fixed``, the containers whose own text is the template's, and of those
    with a name of furniture the ones that are ``furniture`` and the ``wrappers`` that enclose the article.
    ``shared`` are the fixed ones that most pages have.
    """
    runs = [(path, linked, text) for path, dropped, linked, text in _runs(html) if not dropped]
    if gone := _furniture(html, furniture, wrappers):
        runs = [run for run in runs if not f"{run[0]}/".startswith(gone)]
    inside = tuple(f"{p}/" for p in _article(runs, fixed))
    runs = _without_shared([run for run in runs if f"{run[0]}/".startswith(inside)], frozenset(shared))
    text = "".join(text for _, _, text in runs)
    blocks = (" ".join(unescape(b).split()) for b in text.split("\n"))
    return "\n".join(b for b in blocks if b)


def _element(path: str) -> str:
    return path.rpartition("/")[2].split(".")[0]


def _is_article(path: str) -> bool:
    return _element(path) in ARTICLE


def _is_marked(path: str) -> bool:
    name, *words = path.rpartition("/")[2].split(".")
    return name == "form" or name not in WHOLE and not FURNITURE.isdisjoint(words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host, *entry)
                for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html")))
                for entry in containers(html or "")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.string()] * 2 + [pa.int64()] * 3)],
            ["host", "path", "size", "mark", "encloses"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "", *(paths.as_py() or () for paths in template))
                 for html, *template in zip(*(batch.column(c) for c in ("html", *TEMPLATE)))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, furniture, wrappers, shared) from ``pages`` (host, html): the template's containers as ``main_text`` takes them."""
    seen = pages.mapInArrow(_count, "host string, path string, size long, mark long, encloses long")
    text = F.struct("size", "mark")
    tokens = store(seen.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.min(text).alias("least"), F.max(text).alias("most"),
        (F.avg("encloses") > 0.5).alias("wraps")))
    sizes = tokens.groupBy("host").agg(F.max("pages").alias("most_pages"))
    frequent = tokens.join(sizes, "host").filter((F.col("pages") >= MIN_SUPPORT * F.col("most_pages")) & (F.col("pages") > 1))
    same = F.expr("least = most and least.size > 0")
    kinds = (same, ~F.col("wraps"), F.col("wraps"), same & (2 * F.col("pages") > F.col("most_pages")) & (F.col("pages") >= 3))
    return frequent.groupBy("host").agg(*[
        F.sort_array(F.collect_set(F.when(kind, F.col("path")))).alias(name) for name, kind in zip(TEMPLATE, kinds)])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` (all but ``html`` by default) plus ``text``, the main text.

    A column named ``text`` is replaced.
    """
    names = [c for c in (keep or pages.columns) if c not in ("text", html)]
    rows = pages.select(F.struct(*[f"`{c}`" for c in names]).alias("row"), host_of(F.col(f"`{url}`")).alias("host"),
                        F.col(f"`{html}`").alias("html"))
    found = store(templates(rows.select("host", "html")))
    joined = rows.join(found, "host", "left").select("row", "html", *TEMPLATE)
    return joined.mapInArrow(_extract, joined.select("row").schema.add("text", "string")).select("row.*", "text")
