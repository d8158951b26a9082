"""Main text of web pages through the template that pages of one host share.

A page is read as tokens: its elements, each told apart by its place in the page, and the texts inside them. Tokens of a
host with the same occurrence vector, page by page, form an equivalence class. Classes that most pages have, whose members
keep their order and that nest in one another are the host's template. What the template leaves open are its slots: the
slot with the host's running text is the article, slots filled with links are menus and boxes, and texts that share the
class of their own element are labels and notices.

A host's pages never meet in one task: an occurrence vector is a sum of hashes of (page, count), which Spark adds up in
parts, and so are the characters in each slot. Only the template is joined back to the pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .url_rules import url_host

#: A token belongs to the template if it is on this share of the host's pages and keeps its place on nearly all of them.
TEMPLATE_SHARE, IN_PLACE = 0.5, 0.9
#: A host's pages are compared only if they hold so many different articles; copies of one article tell nothing.
DIFFERENT_ARTICLES = 5
#: The article's slot is the innermost one with this share of the running text that the template leaves open.
ARTICLE_SHARE = 0.7
#: Templates with up to this number of tokens in all (about 50 bytes each) are sent to all executors; more are joined by shuffle.
BROADCAST_TOKENS = 1_000_000

#: Elements whose text is never part of an article, and words in a class, id or role that say the same of any element.
NEVER = {"head", "script", "style", "noscript", "template", "nav", "aside", "footer", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "menu"}
NOT_ARTICLE = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal",
               "newsletter", "subscribe", "sidebar", "aside", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "comment",
               "comments", "replies", "disqus", "share", "social", "related", "pagination", "contentinfo", "complementary", "search"}
#: Of these words, those that also mark an ``article`` element as something else than the page's article.
ASIDE_ARTICLE = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "comment", "comments", "replies", "related"}
#: Of these words, those that are common in the names of an article's own sections.
OWN_SECTION = {"header", "search", "banner"}
#: A form around one of these is the whole page's form, not a part to fill in.
PAGE_PARTS = {"article", "main", "header", "nav", "footer", "aside"}
#: Elements that continue a line; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that can hold parts of a page; paragraphs and the like are text, not template.
PARTS = {"article", "main", "section", "div", "header", "table", "ul", "ol", "dl", "body"} | NEVER

#: Each alternative matches up to the end of the page at the latest and never tries a run twice, so a cut-off page takes linear time.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_WORDS = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Class names that tell what lies inside or beside an element, such as ``has-sidebar``, say nothing of the element itself.
_LAYOUT = re.compile(r"(?<!\S)(?:has|with|without|no|is)[-_]\S+", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def element_name(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role, digits left out: ``div.ad``, ``div.box.comment`` for ``commentBox``."""
    words = sorted({w.lower() for m in _NAMES.finditer(attributes) for w in _WORDS.findall(_LAYOUT.sub("", m[1] or m[2] or m[3] or ""))}) if attributes else []
    return ".".join([tag, *words])


def is_boilerplate(name: str, in_article: bool) -> bool:
    """Whether an element's tag or words rule it out as text; a header within the article holds its title and stays."""
    tag, *words = name.split(".")
    if tag in ("body", "html", "main"):
        return False
    if tag == "article":
        return not ASIDE_ARTICLE.isdisjoint(words)
    if in_article:
        words = [w for w in words if w not in OWN_SECTION]
    return tag in NEVER or (tag == "header" and not in_article) or not NOT_ARTICLE.isdisjoint(words)


def walk(page: str) -> Iterator[tuple[str, str]]:
    """``(kind, value)`` of a page in order: ``open`` and ``close`` with an element, ``break``, ``text`` as written, and
    ``link`` where one starts (``a``) or ends (empty).

    Elements left open are closed by the end of the one around them; end tags without a start are only a break.
    """
    at, stack, held = 0, [], Counter()
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield "text", page[at:m.start()]
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            yield "link", "" if m[2] else tag
        elif tag not in INLINE:
            yield "break", ""
        if tag in VOID or tag not in PARTS:
            continue
        if not m[2]:
            stack.append((tag, element_name(tag, m[4])))
            held[tag] += 1
            yield "open", stack[-1][1]
        elif held[tag]:
            while stack:
                t, name = stack.pop()
                held[t] -= 1
                yield "close", name
                if t == tag:
                    break
    if at < len(page):
        yield "text", page[at:]
    while stack:
        yield "close", stack.pop()[1]


def _code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_tokens(page: str) -> list[tuple[str, str, int]]:
    """The steps of ``walk``, each with its token.

    An element's token is its name and place among its like, within the element around it; ``article`` and ``main`` are
    known by their name alone, wherever they lie. A text that is a whole block has the text within its element as token.
    Texts directly inside an ``article`` or ``main`` are never template and have the token 0, as has all else.
    """
    steps, path, nth, block = [], [(0, False)], Counter(), []

    def end_block() -> None:
        if len(block) == 1 and not path[-1][1]:
            text = steps[block[0]][1]
            steps[block[0]] = "text", text, _code(f"{path[-1][0]}#{text.strip()}")
        block.clear()

    for kind, value in walk(page):
        token = 0
        if kind in ("open", "close", "break"):
            end_block()
        if kind == "open":
            article, around = value.split(".")[0] in ("article", "main"), path[-1][0]
            nth[around, value] += 1
            token = _code(value if article else f"{around}/{value}/{nth[around, value]}")
            path.append((token, article))
        elif kind == "close":
            token = path.pop()[0]
        elif kind == "text" and value.strip():
            block.append(len(steps))
        steps.append((kind, value, token))
    end_block()
    return steps


def token_counts(page: str) -> Iterator[tuple[int, str, int, int, int]]:
    """``(token, name, around, at, times)`` of a page's tokens: the element's name (``#`` for texts), the element around it,
    its first position, and how often it occurs. The page itself is token 0; its articles' text is one named ``=``."""
    times, first, path, articles, own = Counter(), {}, [0], 0, []
    for at, (kind, value, token) in enumerate(page_tokens(page)):
        if kind == "open":
            times[token] += 1
            first.setdefault(token, (value, path[-1], at))
            articles += value.split(".")[0] in ("article", "main")
            path.append(token)
        elif kind == "close":
            path.pop()
            articles -= value.split(".")[0] in ("article", "main")
        elif kind == "text":
            if articles:
                own.append(value)
            if token:
                times[token] += 1
                first.setdefault(token, ("#", path[-1], at))
    yield 0, "page", 0, -1, 1
    yield _code("=" + "".join(own or [page])), "=", 0, 0, 1
    for token, about in first.items():
        yield token, *about, times[token]


def slot_sizes(page: str, template: dict[int, tuple[str, int, int]]) -> list[tuple[int, str, int, int, int, int]]:
    """``(token, name, depth, plain, linked, misplaced)`` of the template's tokens on a page.

    ``template`` has each token's name, class and place in the class. ``plain`` and ``linked`` are the characters that the
    template leaves open inside an element, outside and inside links. A token is misplaced if it comes before one that it
    follows elsewhere, or if its class ends outside the gap of another class in which it began.
    """
    steps = page_tokens(page)
    last = {template[token][1]: at for at, (kind, _, token) in enumerate(steps) if token in template and kind != "close"}
    rows, sums, skipped, linked = [], [[0, 0]], [False], False
    reached, classes, torn = {}, [], set()
    for at, (kind, value, token) in enumerate(steps):
        if kind == "link":
            linked = bool(value)
        elif kind == "close":
            inner, _ = sums.pop(), skipped.pop()
            sums[-1] = [a + b for a, b in zip(sums[-1], inner)]
            if token in template:
                rows.append((token, len(sums), *inner))
            linked = False
        elif kind == "open":
            sums.append([0, 0])
            skipped.append(skipped[-1] or not value.startswith("form") and is_boilerplate(value, False))  # a form may hold the whole page
            linked = False
        elif kind == "text" and token in template:
            rows.append((token, len(sums), 0, 0))
        elif kind == "text" and not skipped[-1]:
            sums[-1][linked] += len(value.strip())
        if token in template and kind != "close":
            _, group, place = template[token]
            if place < reached.get(group, place):
                torn.add(token)
            reached[group] = max(place, reached.get(group, place))
            while classes and classes[-1] != group and (last[classes[-1]] < at or group in classes):
                if last[classes[-1]] > at:
                    torn.add(classes[-1])
                classes.pop()
            if not classes or classes[-1] != group:
                classes.append(group)
    found = [(token, template[token][0], depth, plain, links, int(token in torn or template[token][1] in torn)) for token, depth, plain, links in rows]
    return [(0, "page", 0, *sums[0], 0), *found]


def host_tokens(pages: DataFrame) -> DataFrame:
    """``host, token, name, around, vector, pages, most, place`` of every token of each host. ``pages``: ``id, host, html``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *row) for i, page in enumerate(batch.column("html")) if page.is_valid for row in token_counts(page.as_py())]
            i, token, name, *numbers = zip(*rows) if rows else [[]] * 6
            at = pa.array(i, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(at), batch.column("id").take(at), pa.array(token, pa.int64()), pa.array(name, pa.string()),
                 *(pa.array(x, pa.int64()) for x in numbers)], names=["host", "id", "token", "name", "around", "at", "times"])

    id_type = pages.schema["id"].dataType.simpleString()
    tokens = pages.mapInArrow(count, f"host string, id {id_type}, token long, name string, around long, at long, times long")
    return tokens.groupBy("host", "token", "name").agg(
        F.sum(F.xxhash64("id", "times").cast("decimal(20,0)")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("times").alias("most"),
        F.min(F.struct("id", "at")).alias("first"), F.min("around").alias("around")).withColumn("place", F.col("first.at")).drop("first")


def template_classes(tokens: DataFrame) -> DataFrame:
    """``host, template``: the tokens that may form each host's template, with name, class and place in the class.

    Elements need enough pages. Texts must also have the occurrence vector of the element around them. Hosts with too few
    different articles to compare have only their ``article`` and ``main`` elements as template.
    """
    hosts = tokens.groupBy("host").agg(F.max(F.when(F.col("name") == "page", F.col("pages"))).alias("of"),
                                       F.count(F.when(F.col("name") == "=", 1)).alias("articles"))
    marked = F.substring_index("name", ".", 1).isin("article", "main")
    common = tokens.where("most = 1 and name not in ('=', 'page')").join(hosts, "host").where(
        (F.col("pages") >= TEMPLATE_SHARE * F.col("of")) & (marked | (F.col("articles") >= DIFFERENT_ARTICLES)))
    elements = common.where("name != '#'")
    texts = common.where("name = '#'").join(
        elements.select("host", F.col("token").alias("around"), "vector"), ["host", "around", "vector"], "left_semi")
    return elements.unionByName(texts).groupBy("host").agg(
        F.collect_list(F.struct("token", "name", F.xxhash64("vector").alias("group"), "place")).alias("template"))


def host_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """``host, article, fixed``: the token of the element that holds each host's articles, and the tokens inside it that are
    not text: labels that never change, and boxes of links on hosts that do not mark their articles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *row) for i, (page, template) in enumerate(zip(batch.column("html"), batch.column("template"))) if page.is_valid
                    for row in slot_sizes(page.as_py(), {t["token"]: (t["name"], t["group"], t["place"]) for t in template.as_py() or ()})]
            i, token, name, *numbers = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(pa.array(i, pa.int64())), pa.array(token, pa.int64()), pa.array(name, pa.string()),
                 *(pa.array(x, pa.int64()) for x in numbers)], names=["host", "token", "name", "depth", "plain", "linked", "misplaced"])

    sizes = pages.join(classes, "host").select("host", "html", "template").mapInArrow(
        measure, "host string, token long, name string, depth long, plain long, linked long, misplaced long")
    slots = sizes.groupBy("host", "token", "name").agg(
        F.max("depth").alias("depth"), F.sum("plain").alias("plain"), F.sum("linked").alias("linked"),
        (F.sum("misplaced") <= (1 - IN_PLACE) * F.count(F.lit(1))).alias("valid")).where("valid")
    slots = slots.withColumn("whole", F.max(F.when(F.col("name") == "page", F.col("plain"))).over(Window.partitionBy("host")))
    tag = F.substring_index("name", ".", 1)
    marked = tag.isin("article", "main") & ~F.arrays_overlap(F.split("name", r"\."), F.array(*map(F.lit, sorted(ASIDE_ARTICLE))))
    running = ~tag.isin("page", "#") & (F.col("plain") > 0) & (F.col("plain") >= ARTICLE_SHARE * F.col("whole"))
    labels, links = F.collect_list(F.when(F.col("name") == "#", F.col("token"))), F.collect_list(
        F.when(~tag.isin("page", "#", "body") & (F.col("linked") > F.col("plain")), F.col("token")))
    found = slots.groupBy("host").agg(
        F.max_by("token", F.when(marked, F.struct(tag == "article", "plain", "token"))).alias("marked"),
        F.max_by("token", F.when(running, F.struct("depth", "plain", "token"))).alias("running"), labels.alias("labels"), links.alias("links"))
    return found.select("host", F.coalesce("marked", "running").alias("article"),
                        F.when(F.col("marked").isNull(), F.concat("labels", "links")).otherwise(F.col("labels")).alias("fixed"))


def forms_around_pages(steps: list[tuple[str, str, int]]) -> set[int]:
    """Positions of the forms that hold whole parts of the page, as some site builders put one around everything."""
    found, forms = set(), []
    for at, (kind, value, _) in enumerate(steps):
        tag = value.split(".")[0] if kind in ("open", "close") else ""
        if kind == "open" and tag in PAGE_PARTS:
            found.update(forms)
            forms = [None] * len(forms)
        if tag == "form":
            forms = [*forms, at] if kind == "open" else forms[:-1]
    return found - {None}


def extract(page: str, article: int | None, fixed: set[int]) -> str:
    """Text of a page inside its article, without the parts that are not article and the tokens in ``fixed``.

    A page's own ``article`` or ``main`` goes before another element that holds the articles of its host; a page with
    neither is read whole. Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one.
    """
    steps = page_tokens(page)
    names = {token: value for kind, value, token in steps if kind == "open"}
    own = sorted((n for n in set(names.values()) if n.split(".")[0] in ("article", "main") and not is_boilerplate(n, False)),
                 key=lambda n: (not n.startswith("article"), n))
    if article not in names or own and names[article] not in own:
        article = _code(own[0]) if own else None
    inside, dropped, open_, out, page_forms = int(article is None), 0, [], [], forms_around_pages(steps)
    for at, (kind, value, token) in enumerate(steps):
        if kind == "open":
            open_.append((inside, dropped))
            if token == article:  # what lies around the article cannot remove it
                inside, dropped = inside + 1, 0
            elif at not in page_forms:
                dropped += token in fixed or is_boilerplate(value, inside > 0 and article is not None)
        elif kind == "close":
            inside, dropped = open_.pop()
        elif inside and not dropped and kind != "link" and token not in fixed:
            out.append(" " if kind == "break" else html.unescape(value))
    return " ".join("".join(out).split())


def main_texts(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars``: the article of every page.

    Null and empty pages have an empty text. Pages whose URL names no host share the template of the empty host. Rows that
    repeat an id are extracted one by one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host"))
    folder = run_dir(spark, "templates")
    tokens = materialize(spark, host_tokens(rows.select("id", "host", "html")), f"{folder}/tokens")
    classes = materialize(spark, template_classes(tokens), f"{folder}/classes")
    few = (classes.agg(F.sum(F.size("template") + 1)).first()[0] or 0) <= BROADCAST_TOKENS
    templates = materialize(spark, host_templates(rows, F.broadcast(classes) if few else classes), f"{folder}/hosts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, 256) for a in range(0, batch.num_rows, 256)):
                texts = [extract(page or "", article, set(fixed or ())) for page, article, fixed in zip(
                    *(part.column(c).to_pylist() for c in ("html", "article", "fixed")))]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], names=[id_col, url_col, "text", "n_chars"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.join(F.broadcast(templates) if few else templates, "host", "left").select("id", "url", "html", "article", "fixed").mapInArrow(
        read, f"`{id_col}` {id_type}, `{url_col}` string, text string, n_chars long")
