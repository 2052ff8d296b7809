"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of styles: a node is a path of elements with
their roles (semantic tag, class and id words), and counts on how many pages it occurs and
which texts it holds there. Two things make a branch important: presentation, whether its
elements mark content or page furniture; and content, the entropy of its texts over the
host's pages: a branch that says the same everywhere tells nothing. Words such as "notice" on a
paragraph of an article are only a first guess, which varied text outweighs. Branches of low
importance are removed from every page. A branch is judged as a whole, so a passage that recurs
inside articles stays with them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.llm.text import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")
#: Elements whose text is never shown; without a closing tag, the first ones hide the rest of the page.
RAW = frozenset("script style title textarea".split())
HIDDEN = RAW | frozenset("noscript template select svg iframe object annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img
    math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup mover munder
    munderover mtable mtr mtd""".split())
FURNITURE_TAGS = frozenset("nav aside footer header form button menu dialog".split())
#: Class, id or role words of page furniture.
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright discussion disqus footer form
    header masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo
    promoted recommended related replies reply respond search share sharing sidebar signup social sponsor
    sponsored subscribe subscription teaser toolbar tracking widget widgets""".split())
#: Those of them that a text element inside an article may bear for another reason.
DOUBTFUL_WORDS = frozenset("""banner complementary copyright discussion footer notice notices recommended related
    reply respond search teaser""".split())
CLOSES_P = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header
    hr main nav ol p pre section table ul""".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: Elements of running text; without class, id or role they are prose wherever an article holds them.
PROSE = frozenset("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th
    caption figure figcaption div section article main body html address hr""".split())
#: Elements that hold text itself; their ids, and those of sections, are anchors and no roles.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
#: Content importance under which a branch goes, given enough pages of the host.
MIN_IMPORTANCE = 0.2
MIN_PAGES = 5
#: Most branches that are sent to every executor; more are joined by a shuffle of the pages.
MAX_BROADCAST_BRANCHES = 50_000


def blocks(page: str) -> Iterator[tuple[str, str, str]]:
    """(style path, part, text) of every visible block, in page order.

    The part is ``furniture``, ``prose`` (plain elements of an article), ``article`` (other
    styles inside one), ``doubtful`` (text inside one that is marked like furniture) or ``page``. Unclosed elements end with their parent; a closing tag
    without its element is passed over.
    """
    stack = [("", "", "page")]  # tag, path, part
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, str, str]]:
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if joined:
            yield stack[-1][1], stack[-1][2], joined

    while m := TOKEN.match(page, at):
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if not m[0].startswith(("<!", "<?")):
                text.append(m[0])
            continue
        if tag not in INLINE | HIDDEN:
            yield from flush()
        elif tag == "br":
            text.append(" ")
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if tag in INLINE and stack[depth][2] != stack[depth - 1][2]:
                    yield from flush()
                del stack[depth:]
        elif tag in HIDDEN:
            if tag in RAW or not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in RAW else at
        elif tag not in VOID:
            if tag in CLOSES_P or tag == "li":
                _close_open(stack, "li" if tag == "li" else "p")
            roles = _roles(tag, m[3])
            part = _part(tag, roles, stack[-1][2])
            if tag in INLINE and part != stack[-1][2]:
                yield from flush()
            path = stack[-1][1] if tag in INLINE and part == stack[-1][2] else f"{stack[-1][1]}/{'.'.join([tag, *roles])}"
            stack.append((tag, path, part))
    yield from flush()


def _close_open(stack: list[tuple[str, str, str]], tag: str) -> None:
    """Ends the open ``tag`` that a new block implicitly closes, if only inline elements are inside it."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] == tag:
            del stack[i:]
            return
        if stack[i][0] not in INLINE:
            return


def _roles(tag: str, attributes: str) -> list[str]:
    """The words of an element's class, id and role. An article or main element only has its whole
    class names: "has-sidebar" there says nothing about the element itself."""
    anchor = tag == "section" or tag in TEXT_TAGS
    apart = r"\s+" if tag in CONTENT_TAGS else r"[^a-z]+"
    return sorted({w for a in ATTRIBUTE.finditer(attributes) if not (anchor and a[1].lower() == "id")
                   for w in re.split(apart, (a[2] or a[3] or a[4] or "").lower()) if w})


def _part(tag: str, roles: list[str], outer: str) -> str:
    """Which part of the page an element belongs to, from its own style and its parent's part."""
    inside = outer in ("prose", "article", "doubtful")
    if outer == "furniture":
        return outer
    if tag not in ("html", "body"):
        words = FURNITURE_WORDS - {"header"} if inside else FURNITURE_WORDS
        marked = words.intersection(roles)
        if inside and tag in TEXT_TAGS and marked and marked <= DOUBTFUL_WORDS:
            return "doubtful"
        if tag in FURNITURE_TAGS - ({"header"} if inside else set()) or marked:
            return "furniture"
    if tag in CONTENT_TAGS:
        return outer if inside else "prose"
    if outer == "prose" and roles and tag not in INLINE or inside and tag not in PROSE | INLINE | {"header"}:
        return "article"
    return outer


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and the blocks of each page."""
    schema = "page_id long, url string, host string, blocks array<struct<path: string, part: string, text: string>>"

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["blocks"] = [[dict(zip(("path", "part", "text"), b)) for b in blocks(page or "")]
                               for page in frame.pop("html")]
            yield frame

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInPandas(parse, schema)


def style_importance(parsed: DataFrame) -> DataFrame:
    """(host, path, part, importance) for every branch of each host's style tree.

    Furniture has importance 0 and an article's prose 1. Any other branch has one minus the
    mean normalised entropy of its texts over the pages that show it: 0 when every page says
    the same, 1 when no text recurs. Where the host shows it on too few pages to tell, a
    doubtful branch has 0 and the others 1.
    """
    seen = F.expr("""array_distinct(concat(
        transform(blocks, b -> struct(b.path, b.part, xxhash64(b.text) as text)),
        transform(blocks, b -> struct(b.path, b.part, cast(null as long) as text))))""")
    counts = (parsed.select("host", F.explode(seen).alias("s"))
              .groupBy("host", "s.path", "s.part", "s.text").agg(F.count(F.lit(1)).alias("n")))
    tree = counts.groupBy("host", "path", "part").agg(
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("pages"),
        F.avg(F.when(F.col("text").isNotNull(), F.log("n"))).alias("spread"))
    entropy = F.when(F.col("pages") >= MIN_PAGES, F.col("spread") / F.log("pages")).otherwise(
        (F.col("part") == "doubtful").cast("double"))
    return tree.select("host", "path", "part", F.when(F.col("part") == "furniture", F.lit(0.0)).when(
        F.col("part") == "prose", F.lit(1.0)).otherwise(1 - entropy).alias("importance"))


def main_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(page_id, url, text): the important blocks of each page, joined by line feeds.

    Where a page marks an article that holds at least half of its important text, only blocks
    inside it count. A null, empty or furniture-only
    page gives an empty text; a null url belongs to the host without a name. Repeated rows are
    pages of their own. Other columns of ``pages`` are not read.
    """
    parsed = stored(parsed_pages(pages), "parsed-pages")
    branches = stored(style_importance(parsed).filter(F.col("importance") < min_importance), "low-branches")
    low = branches.groupBy("host").agg(F.collect_set(F.struct("path", "part")).alias("low"))
    if branches.count() <= MAX_BROADCAST_BRANCHES:
        low = F.broadcast(low)
    kept = F.expr("filter(blocks, b -> low is null or not array_contains(low, struct(b.path, b.part)))")
    inside = F.expr("filter(kept, b -> b.part <> 'page')")
    chars = "aggregate({}, 0L, (n, b) -> n + length(b.text))"
    mainly_inside = F.expr(f"2 * {chars.format('inside')} >= {chars.format('kept')}")
    return (parsed.join(low, "host", "left").withColumn("kept", kept).withColumn("inside", inside)
            .withColumn("kept", F.when(mainly_inside, F.col("inside")).otherwise(F.col("kept")))
            .select("page_id", "url", F.expr("array_join(kept.text, '\n')").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
