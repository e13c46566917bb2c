"""Main text of web pages, from containers that the pages of a host agree on."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body main article section div td center figure blockquote table tbody tr".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre th thead tfoot caption figcaption address details summary hr".split())
#: Elements that never hold main text.
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
_WORDS = (r"ads?|advert[a-z0-9]*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|"
          r"newsletter|notice|pagination|popup|promo[a-z0-9]*|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor[a-z0-9]*|subscribe|toolbar|widget")
_PLACES = (r"area|bar|block|bottom|box|buttons?|container|entry|form|left|links|list|main|reader|right|section|site|slot|thread|top|user|wrap|wrapper|[0-9]+|"
           r"(?:articles?|pages?|posts?)(?!\S*head)")  # an article's header holds its title
#: Names in a class, id or role that mark an element as something beside the main text. A name must
#: say nothing else: has-sidebar stands on what is beside a sidebar.
_ASIDE = re.compile(rf"(?<!\S)(?:(?:{_PLACES})[_-]+)*(?:{_WORDS})(?:[_-]+(?:{_WORDS}|{_PLACES}))*(?!\S)", re.I)
#: Those that can hold more sentences than the main text does.
_REPLIES = re.compile(r"(?<!\S)(?:comments?|disqus|replies|respond)(?![^\s_-])", re.I)
_SENTENCE = re.compile(r"[.!?,;:。]")


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page: path of its containers, text, and how much of the text is links.

    A path step is a tag with its class, digits left out, so that pages of one template agree.
    Elements beside the main text are skipped whole, unless one holds most of the page's text, as
    a form around the whole page does, and the page's heading is not elsewhere. Markup may be unclosed or cut off.
    """
    sizes: dict[int, float] = {}
    found = list(_blocks(page, frozenset(), sizes))
    main = frozenset(at for at, size in sizes.items() if 2 * size > sizes[-1])
    return list(_blocks(page, main, {})) if main else found


def _said(text: str) -> float:
    """Length of a text, half if it has no sentence."""
    return len(text.strip()) * (1.0 if _SENTENCE.search(text) else 0.5)


def _blocks(page: str, main: frozenset[int], sizes: dict[int, float]) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The blocks outside skipped elements; those that start at a position in ``main`` are not skipped.

    ``sizes`` receives the length of the text without links in each skipped element, by its position, and in the page as -1.
    """
    open_: list[tuple[str, str | None, bool]] = []  # tag, path step of a container, beside the main text
    text: list[str] = []
    links = at = beside = said = 0
    inside: list[tuple[int, int, float, bool]] = []  # depth, position and text before each skipped element, and whether it has replies
    heading, titled = -1, False  # last heading, and whether one is outside skipped elements

    def flush() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            yield tuple(step for _, step, _ in open_ if step), joined, links
        text.clear()
        links = 0

    def leave(depth: int) -> None:
        while inside and inside[-1][0] >= depth:
            _, position, before, replies = inside.pop()
            if heading > position or not titled and not replies:
                sizes[position] = said - before

    for token in _TOKEN.finditer(page):
        piece = page[at:token.start()]
        if piece:
            linked = "a" in [tag for tag, _, _ in open_[-3:]]
            if not linked:
                said += _said(piece)
            if not beside:
                text.append(piece)
                links += linked * len(piece)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS or tag in _ASIDE_TAGS:
            yield from flush()
        elif tag == "br" and not beside:
            text.append(" ")
        if tag in _VOID:
            continue
        if token[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None and (tag in _CONTAINERS or tag in _ASIDE_TAGS or not any(t in _CONTAINERS for t, _, _ in open_[depth + 1:])):
                beside -= sum(b for _, _, b in open_[depth:])
                leave(depth)
                del open_[depth:]
            continue
        names = " ".join("".join(m) for m in _NAME.findall(token[4] or ""))
        own_header = tag == "header" and any(t == "article" for t, _, _ in open_)  # holds the article's title and lead
        aside = tag in _ASIDE_TAGS and not own_header or tag not in ("html", "body", "article", "main") and bool(names and _ASIDE.search(names))
        if tag == "h1":
            heading, titled = token.start(), titled or not beside
        if aside := aside and token.start() not in main:
            inside.append((len(open_), token.start(), said, bool(_REPLIES.search(names))))
        step = f"{tag}.{re.sub(r'[0-9]+', '', names)}" if tag in _CONTAINERS else None
        open_.append((tag, step, aside))
        beside += aside
    said += _said(page[at:])
    leave(0)
    sizes[-1] = said
    if not beside:
        text.append(page[at:])
    yield from flush()


def _ballot(page: str) -> list[dict]:
    """What a page says of each of its container paths: whether it is the best one, whether it is mostly links, and a digest of its text.

    The best path has most text that is no link, whole sentences counting more and parents less.
    """
    score: dict[str, float] = defaultdict(float)
    linked: dict[str, int] = defaultdict(int)
    digest: dict[str, int] = defaultdict(int)
    for path, text, links in blocks(page):
        worth = max(0, len(text) - 2 * links) * (1.0 if _SENTENCE.search(text) else 0.5)
        for up in range(len(path)):
            name = "/".join(path[:len(path) - up])
            score[name] += worth * 0.9 ** up
            linked[name] += 2 * links - len(text)
            digest[name] = zlib.crc32(text.encode("utf-8", "replace"), digest[name])
    best = max(score.items(), key=lambda x: (x[1], x[0]))[0] if score else None
    return [{"path": name, "best": int(name == best), "linked": int(linked[name] > 0), "digest": digest[name]} for name in score]


def _widened(root: tuple[str, ...], found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The outermost container up to an article that adds no text to ``root`` but what belongs to it, such as title and lead."""
    while len(root) > 1 and root[-1].split(".")[0] not in ("article", "main"):
        added = [(len(text), links) for path, text, links in found if path[:len(root) - 1] == root[:-1] and path[:len(root)] != root]
        if 2 * sum(links for _, links in added) > sum(size for size, _ in added):
            break
        root = root[:-1]
    return root


def _text(page: str, paths: list[str], beside: list[str]) -> str:
    found = blocks(page)
    out = {tuple(p.split("/")) for p in beside}
    for root in (tuple(p.split("/")) for p in paths):  # the host's best path that this page has
        if any(path[:len(root)] == root for path, _, _ in found):
            left = [b for b in found if not any(b[0][:n] in out and b[0][:n] != root[:n] for n in range(1, len(b[0]) + 1))]
            root = _widened(root, left)
            return "\n".join(text for path, text, _ in left if path[:len(root)] == root)
    return "\n".join(text for _, text, _ in found)


def extract(pages: DataFrame, votes: int = 3) -> DataFrame:
    """Add ``text``, the main text of ``html``, one block to a line.

    Takes ``url`` and ``html``. Every page votes for its best container path, and each host's
    ``votes`` paths with the most votes are tried in turn on all its pages, with what their parents
    add unless that is mostly links. Pages also vote on the ``div`` and ``section`` paths around and
    inside the best one: those that on most pages are links, or repeat their text from page to page at
    least twice as often as the best path does, are left out. That takes three pages, and one in a
    hundred of the host's, so the list stays short for a host of any size. A page that has none of the
    paths gives all text outside menus, forms and the like. Votes are summed before they meet, so a
    host of any size is counted in parallel. A null page has an empty text; pages without a host
    form one host of their own. Columns named ``text`` are replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host).withColumn("_html", F.coalesce(F.col("html").cast("string"), F.lit("")))

    @F.pandas_udf("array<struct<path string, best int, linked int, digest long>>")
    def ballot(page: pd.Series) -> pd.Series:
        return page.map(_ballot)

    tally = stored(pages.select("_host", F.explode(ballot("_html")).alias("v")).groupBy("_host", F.col("v.path").alias("_path")).agg(
        F.sum("v.best").alias("best"), F.sum("v.linked").alias("linked"), F.count(F.lit(1)).alias("pages"),
        F.approx_count_distinct("v.digest").alias("texts")), "host-votes")
    order = Window.partitionBy("_host").orderBy(F.desc("best"), "_path")
    won = tally.where("best > 0").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= votes)
    won = won.groupBy("_host").agg(F.sort_array(F.collect_list(F.struct("_rank", "_path")))["_path"].alias("_paths"),
                                   F.min_by(F.col("texts") / F.col("pages"), "_rank").alias("fresh"))
    hosts = tally.groupBy("_host").agg(F.sum("best").alias("host_pages"))
    common = tally.where("pages >= 3").where(F.regexp_extract("_path", r"([a-z]+)[^/]*$", 1).isin("div", "section"))
    beside = common.join(hosts, "_host").join(won, "_host").where("100 * pages >= host_pages and not array_contains(_paths, _path)").where(
        "2 * linked > pages or 2 * texts / pages <= fresh")
    won = stored(won.drop("fresh").join(beside.groupBy("_host").agg(F.collect_list("_path").alias("_beside")), "_host", "left"), "host-paths")

    @F.pandas_udf("string")
    def main(page: pd.Series, paths: pd.Series, beside: pd.Series) -> pd.Series:
        lists = ([[] if x is None else list(x) for x in column] for column in (paths, beside))
        return pd.Series([_text(*row) for row in zip(page, *lists)], dtype=object)

    return pages.join(won, "_host", "left").withColumn("text", main("_html", "_paths", "_beside")).drop("_host", "_html", "_paths", "_beside")
