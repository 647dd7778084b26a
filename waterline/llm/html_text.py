"""Main text of web pages, without what a site repeats around it.

Elements that never hold an article's text (menus, forms, adverts and the like)
go by their name, role or class. Site templates go by repetition: every element
is hashed with all it contains, Spark counts on how many different pages of a
host each hash occurs, and elements that recur are deleted. Inside an article only
boxes go (``div``, ``section``, lists and the like): a heading or paragraph may well
stand in several articles. Sites publish the same article more than once, so pages or articles with the same
text count once, and an article is never deleted as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import bounded, stored

MIN_PAGES = 5

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style title textarea noscript template iframe".split())
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul caption".split())
CELLS = set("dd dt li td th tr".split())
NEVER = RAW | set("head nav aside form button select input dialog menu svg canvas object audio video footer".split())
BOXES = set("div section ul ol dl table figure details fieldset blockquote".split())
NEVER_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())
NEVER_CLASSES = set("ad ads advert adverts advertisement sponsored promo cookie cookies consent notice popup modal newsletter subscribe "
                    "sidebar menu nav navbar navigation breadcrumb breadcrumbs respond related share social "
                    "ad-slot ad-container ad-banner cookie-banner cookie-notice cookie-consent newsletter-signup site-sidebar widget-area nav-menu main-nav "
                    "site-nav related-posts related-articles share-buttons social-links social-share".split())
# Names of reader comments, such as comment-body or disqus_thread, but not of a page that merely has them.
COMMENTS = re.compile(r"(?:^|-)(?:comments?|disqus)(?:area|body|box|form|list|section|thread|wrap(?:per)?)?(?:-|$)")
STATES = re.compile(r"(?:^|-)(?:with|has|have|no|hide|show|open|closed|enabled|disabled)(?:-|$)")
WHOLE = {"html", "body", "main", "article"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_MAIN_PARTS = re.compile(r"<(?:(/form)|article|main|h1)\b", re.I)
_SAID = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    """An open element: whether it is dropped, its scope (1 in an article or the main part, else 0), what it holds.

    ``inline`` has the elements inside it that are deleted only if no text stands beside them.
    """

    name: str
    dropped: bool
    scope: int
    first: int
    seen: int
    content: list[bytes] = field(default_factory=list)
    inline: list[tuple[int, int, int]] = field(default_factory=list)
    says: bool = False
    whole: bool = False


@dataclass
class Page:
    """Text pieces, the hashed elements with the pieces they span and the text they stand in, and the articles' spans."""

    pieces: list[str | None] = field(default_factory=list)
    elements: list[tuple[int, int, int]] = field(default_factory=list)
    contexts: list[int] = field(default_factory=list)
    articles: list[tuple[int, int]] = field(default_factory=list)


def hashed(parts: Iterable[bytes]) -> int:
    return int.from_bytes(blake2b(b"\0".join(parts), digest_size=8).digest(), "big", signed=True)


def unwanted(name: str, attributes: str, scope: int) -> bool:
    """Whether an element never holds an article's text, by its name, its role or a whole class name.

    Names such as ``with-sidebar`` tell of a page's layout. Elements that hold all
    of a page or article stay whatever their class.
    """
    if name in NEVER or (name == "header" and not scope):
        return True
    if "=" in attributes:
        for key, *values in _SAID.findall(attributes):
            words = set("".join(values).lower().replace("_", "-").split())
            if key.lower() == "role":
                if words & NEVER_ROLES:
                    return True
            elif name not in WHOLE and (words & NEVER_CLASSES or any(COMMENTS.search(w) and not STATES.search(w) for w in words)):
                return True
    return False


def parse(html: str) -> Page:
    """Read a page once, closing what it leaves open as browsers do."""
    page, at, final = Page(), 0, max(html.rfind(">"), html.rfind("<!--"))
    stack, open_names = [Element("", False, 0, 0, 0)], Counter()
    waiting: list[int] = []
    part = _MAIN_PARTS.search(html)

    def wraps_page() -> bool:
        """Whether a form that starts here holds an article, the main part or the first heading."""
        nonlocal part
        if part and part.start() < at:
            part = _MAIN_PARTS.search(html, at)
        return part is not None and not part[1]

    def say(text: str) -> None:
        top = stack[-1]
        if text and not top.dropped:
            page.pieces.append(text)
        if text.strip():
            top.says = True
            top.content.append(text.strip().encode())

    def place(done: Element) -> None:
        """Give the elements seen since ``done`` opened, and in no article of their own, its text as context."""
        waiting.extend(range(len(page.contexts), len(page.elements)))
        page.contexts += [0] * (len(page.elements) - len(page.contexts))
        if waiting and waiting[-1] >= done.seen:
            context = hashed(" ".join(p.split()).encode() for p in page.pieces[done.first:] if p and p.strip())
            while waiting and waiting[-1] >= done.seen:
                page.contexts[waiting.pop()] = context

    def close() -> None:
        done = stack.pop()
        open_names[done.name] -= 1
        above, block = stack[-1], done.name in BLOCKS
        inline = [] if done.says else done.inline
        if done.content:
            key = hashed([done.name.encode(), *done.content])
            above.content.append(key.to_bytes(8, "big", signed=True))
            template = done.name in BOXES if done.scope else done.name not in CELLS
            if template and not done.dropped and not done.whole and done.name != "article":
                (page.elements if block else inline).append((key, done.first, len(page.pieces)))
        (page.elements if block else above.inline).extend(inline)
        if done.name == "article" and not done.dropped:
            place(done)
            page.articles.append((done.first, len(page.pieces)))
        above.whole |= done.whole or (done.name == "article" and not done.dropped)
        if block:
            page.pieces.append(None)

    while at <= final and (token := _TOKEN.search(html, at)):
        say(html[at:token.start()])
        at = token.end()
        closing, name, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if closing:
            while open_names[name] > 0:
                last = stack[-1].name
                close()
                if last == name:
                    break
            continue
        if name in ("br", "td", "th"):
            say(" ")
        if name in BLOCKS:
            if open_names["p"] > 0 and stack[-1].name not in BLOCKS - {"p"}:
                while stack[-1].name not in BLOCKS:
                    close()
                if stack[-1].name == "p":
                    close()
            page.pieces.append(None)
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        top = stack[-1]
        scope = max(top.scope, int(name in ("article", "main")))
        dropped = top.dropped or (unwanted(name, attributes, top.scope) and not (name == "form" and wraps_page()))
        stack.append(Element(name, dropped, scope, len(page.pieces), len(page.elements)))
        open_names[name] += 1
    say(html[at:])
    while len(stack) > 1:
        close()
    if not stack[0].says:
        page.elements += stack[0].inline
    place(stack[0])
    return page


def main_text(page: Page, templates: set[int]) -> str:
    """The blocks without template elements, one per line. An article of which nothing would be left stays whole."""
    gone = bytearray(len(page.pieces))
    for key, start, end in page.elements:
        if key in templates:
            gone[start:end] = b"\1" * (end - start)
    for start, end in page.articles if templates else ():
        if all(g for text, g in zip(page.pieces[start:end], gone[start:end]) if text and text.strip()):
            gone[start:end] = bytes(end - start)
    blocks, block = [], []
    for text, g in [*zip(page.pieces, gone), (None, 0)]:
        if text is None:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif not g:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_key() -> Column:
    """Equal for equal pages of one host."""
    return F.xxhash64(host(F.col("url")), "html")


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["html"]):
        keys, contexts = [], []
        for html in batch.column("html").to_pylist():
            page = parse(html or "")
            found = sorted({(key, context) for (key, _, _), context in zip(page.elements, page.contexts)})
            keys.append([key for key, _ in found])
            contexts.append([context for _, context in found])
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("site"), batch.column("page"), pa.array(keys, longs), pa.array(contexts, longs)],
                                         ["site", "page", "keys", "contexts"])


def site_templates(pages: DataFrame) -> DataFrame:
    """The hashes of the template elements on each page that has some: (page, templates).

    An element is a template if it stands in at least MIN_PAGES different texts of
    its host: those of articles, or of pages for elements outside articles.
    """
    hashes = stored(pages.select(F.xxhash64(host(F.col("url"))).alias("site"), page_key().alias("page"), "html")
                    .mapInArrow(_hashes, "site long, page long, keys array<long>, contexts array<long>").dropDuplicates(["page"]), "elements")
    found = hashes.select("site", "page", F.explode(F.arrays_zip("keys", "contexts")).alias("e")).select("site", "page", "e.keys", "e.contexts")
    often = (found.select("site", "keys", "contexts").distinct().groupBy("site", "keys").agg(F.count("*").alias("n"))
             .where(F.col("n") >= MIN_PAGES).select("site", "keys"))
    return found.join(often, ["site", "keys"]).groupBy("page").agg(F.collect_set("keys").alias("templates"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["html"]):
        texts = [main_text(parse(h or ""), set(t or ())) for h, t in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    NULL or empty html gives an empty text. Pages with a NULL or odd url count as
    one host. Repeated rows give repeated results; an empty table gives none.
    """
    pages = pages.select("page_id", "url", "html")
    templates = stored(site_templates(pages), "templates").withColumnRenamed("page", "_page")
    return (pages.join(templates, page_key() == F.col("_page"), "left").select("page_id", "url", "html", "templates")
            .mapInArrow(_extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
