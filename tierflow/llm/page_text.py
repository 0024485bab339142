"""Main text of web pages, by wrappers induced from the pages of each host.

The pages of a host share a template. Each page's tree of elements is aligned with the host's
most common tree by simple tree matching. Text that fills the same place on most pages belongs
to the template; places whose text varies hold content, unless their element is navigation,
a notice, an advert, a form or reader comments.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.storage import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that are never part of an article, and whole class names that such parts usually have.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|global|primary|secondary|left|right|post|article|entry|user|cookie|social|google|mobile)[_-]?)?"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|respond|cookies?|consent|disqus|footer|header|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget)"
    r"(?:[_-]?(?:area|bar|banner|block|box|buttons?|container|form|icons|inner|items?|links?|list|menu|notice|posts?|section|slot|thread|unit"
    r"|wrapper|wrap|[0-9]+))?", re.I,
)
# Opening one of these ends an open element of the same set, as browsers do.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})


def read_page(page: str) -> tuple[str, list[tuple[int, str]]]:
    """The page's tree, and its blocks of text with the number of the node that holds each.

    The tree is written as one line per node, ``depth label``, where equal siblings count as one
    node. Labels begin with ``+`` for an article, ``-`` for an element that is none, ``~`` for one with the
    name of such parts, and ``=`` for an article with such a name.
    """
    nodes: list[str] = []
    children: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int]] = []  # open elements: tag, node
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    at = 0

    def flush():
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            blocks.append((stack[-1][1] if stack else -1, line))

    for m in MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if tag in INLINE or not tag:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if m.group(2):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        for group in SIBLINGS:
            if tag in group and stack and stack[-1][0] in group:
                stack.pop()
        if tag in EMPTY:
            continue
        names = " ".join(x.strip("\"'") for x in NAMES.findall(m.group(4)))
        named = tag not in ("html", "body") and any(map(ASIDE_NAME.fullmatch, names.split()))
        if tag in ("article", "main"):
            sign = "=" if named else "+"
        else:
            sign = "-" if tag in ASIDE else "~" if named else ""
        parent, label = stack[-1][1] if stack else -1, f"{sign}{tag} {names}".strip()
        if (parent, label) not in children:
            children[parent, label] = len(nodes)
            nodes.append(f"{parent} {label}")
        stack.append((tag, children[parent, label]))
    text.append(page[at:])
    flush()
    return "\n".join(nodes), blocks


@lru_cache(maxsize=4096)
def align(tree: str, template: str) -> tuple[int, ...]:
    """For each node of ``tree`` the matching node of ``template``, or -1.

    Simple tree matching: roots match if their labels are equal, and their children are
    aligned in order so that the number of matched nodes is as large as can be.
    """
    if tree == template:
        return tuple(range(tree.count("\n") + 1))

    def read(lines):
        below, labels = {}, []
        for i, line in enumerate(lines.split("\n") if lines else []):
            parent, label = line.split(" ", 1)
            below.setdefault(int(parent), []).append(i)
            labels.append(label)
        return below, labels

    (below_a, labels_a), (below_b, labels_b) = read(tree), read(template)
    done: dict[tuple[int, int], tuple[int, list]] = {}

    def forest(a: int, b: int) -> tuple[int, list]:
        left, right = below_a.get(a, []), below_b.get(b, [])
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                both = done[x, y][0] + 1 if (x, y) in done else 0
                best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + both)
        i, j, pairs = len(left), len(right), []
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        return best[-1][-1], pairs

    # Children have larger numbers than their parents, so they are matched first.
    for a in range(len(labels_a) - 1, -1, -1):
        for b in range(len(labels_b) - 1, -1, -1):
            if labels_a[a] == labels_b[b]:
                done[a, b] = forest(a, b)
    found, todo = [-1] * len(labels_a), list(forest(-1, -1)[1])
    while todo:
        a, b = todo.pop()
        found[a] = b
        todo += done[a, b][1]
    return tuple(found)


@lru_cache(maxsize=4096)
def content_nodes(tree: str) -> tuple[bool, ...]:
    """Which nodes may hold content: inside the article, if there is one, and in no aside part.

    A header inside the article belongs to the page's furniture as well. Teasers and comments may be
    articles too, so an article in an aside part counts only if there is no other; then the parts that
    hold it are no asides, whatever they are called. Without an article the same holds for the main
    heading, but only a name or a form around the page can be overruled.
    """
    rows = [line.split(" ", 1) for line in tree.split("\n")] if tree else []
    up, labels = [int(parent) for parent, _ in rows], [label for _, label in rows]

    def around(wanted) -> set[int]:
        found = set()
        for i in (i for i, label in enumerate(labels) if wanted(label)):
            while i >= 0 and i not in found:
                found.add(i)
                i = up[i]
        return found

    def opened(excused: set[int]) -> tuple[list[bool], bool]:
        inside, shut = [], []
        for i, label in enumerate(labels):
            shut.append((label[0] in "-~=" and i not in excused) or (up[i] >= 0 and shut[up[i]]))
            inside.append(label[0] in "+=" or (up[i] >= 0 and inside[up[i]]))
        within = any(i and not s for i, s in zip(inside, shut, strict=True))
        return [not s and (i or not within) for i, s in zip(inside, shut, strict=True)], within

    found, within = opened(set())
    articles = around(lambda label: label[0] == "+") or around(lambda label: label[0] == "=")
    if articles and not within:
        found, _ = opened(articles)
    elif not articles:
        heading = around(lambda label: label.split(" ", 1)[0] == "h1")
        found, _ = opened({i for i in heading if labels[i][0] == "~" or labels[i].startswith("-form")})
    return tuple(found)


def _hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - 2**63


def _body(tree: str, blocks: list[tuple[int, str]]) -> int:
    """Hash of all text in places that may hold content."""
    content = content_nodes(tree)
    return _hash("\n".join(line for n, line in blocks if n >= 0 and content[n]))


def induce_wrappers(pages: DataFrame, least_share: float = 0.8, least_pages: int = 8) -> DataFrame:
    """Per host: ``template``, its most common tree, and ``fixed``, the texts of its template.

    ``pages`` has ``host`` and ``html``. A text is fixed if it fills the same node on at least
    ``least_share`` of the host's pages; hosts with fewer than ``least_pages`` have none. Pages
    with the same article count as one here, so that an article with many copies is no template.
    """

    def read(frames):
        for frame in frames:
            rows = []
            for host, page in frame[["host", "html"]].itertuples(index=False):
                tree, blocks = read_page(page)
                rows += [(host, tree, None), (host, None, _body(tree, blocks))]
            yield pd.DataFrame(rows, columns=["host", "tree", "body"]).astype({"body": "Int64"})

    # Trees and bodies are counted in rows of their own, as few trees but many bodies differ.
    counts = pages.mapInPandas(read, "host string, tree string, body long").groupBy("host", "tree", "body").count()
    tree = F.when(F.col("tree").isNotNull(), F.struct("count", "tree"))
    templates = stored(
        counts.groupBy("host").agg(F.max(tree)["tree"].alias("template"), F.count("body").alias("pages")), "templates",
    )

    def place(frames):
        for frame in frames:
            rows = []
            for host, page, template in frame[["host", "html", "template"]].itertuples(index=False):
                tree, blocks = read_page(page)
                nodes, body = align(tree, template), _body(tree, blocks)
                rows += [(host, node, text, body) for node, text in {
                    (nodes[n], _hash(line)) for n, line in blocks if n >= 0 and nodes[n] >= 0
                }]
            yield pd.DataFrame(rows, columns=["host", "node", "text", "body"])

    shared = pages.join(templates.where(F.col("pages") >= least_pages), "host").select("host", "html", "template")
    fixed = (
        shared.mapInPandas(place, "host string, node int, text long, body long").distinct()
        .groupBy("host", "node", "text").count()
        .join(templates, "host").where(F.col("count") >= least_share * F.col("pages"))
        .groupBy("host").agg(F.collect_list(F.struct("node", "text")).alias("fixed"))
    )
    return templates.join(fixed, "host", "left").select("host", "template", "fixed")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article's blocks joined by line feeds, of every page.

    Character references are decoded and white space inside a block becomes one space. A page
    without content, or null html, gives an empty text. Pages without a url form one host.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = stored(induce_wrappers(pages), "wrappers")

    def extract(frames):
        for frame in frames:
            texts = []
            for page, template, fixed in frame[["html", "template", "fixed"]].itertuples(index=False):
                tree, blocks = read_page(page)
                content, nodes = content_nodes(tree), align(tree, template or "")
                known = {(x["node"], x["text"]) for x in fixed} if fixed is not None else ()
                whole = not re.search(r"^-?\d+ [+=]", tree, re.M)  # without an article, text outside of all elements counts
                texts.append("\n".join(
                    line for n, line in blocks
                    if (whole if n < 0 else content[n] and not (known and (nodes[n], _hash(line)) in known))
                ))
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts})

    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "template", "fixed").mapInPandas(
        extract, "page_id long, url string, text string"
    )
