"""Main text of web pages, from the container that a host's pages agree on.

Every page finds where most of its running text stands and names the article around
it, or else the smallest container with all of its running text; the hosts' pages vote on the container's generalised path, and the winning path is then used
to extract each of them. A page without that container uses its own choice.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAGS = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)(?:>|\Z)""",
                  re.DOTALL)
ATTRIBUTES = re.compile(r"""(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
# Elements whose content is raw text up to their end tag, and never part of a page's text.
RAW = frozenset("script style noscript template textarea title iframe svg math xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are not article text, wherever they stand.
LEFT_OUT = frozenset("nav footer aside button select menu dialog head".split())
# Elements that are left out unless they hold the page's running text.
WRAPPERS = frozenset(["form"])
# Words of class names, ids and roles that mark menus, notices, adverts and reader comments.
MARKS = frozenset("""ad ads adbox advert advertisement advertising banner sponsored sponsor promo promotion cookie
    cookies consent notice alert popup modal overlay newsletter subscribe signup paywall sidebar menu navbar navigation
    nav breadcrumb breadcrumbs footer masthead pagination pager comments comment commentlist disqus replies respond
    related recommended share sharing social toolbar login search widget skip""".split())
# Marks that no wrapper of a page's text is named after.
NEVER_TEXT = frozenset("""sidebar cookie cookies consent newsletter advertisement advertising breadcrumb breadcrumbs
    pagination pager navbar""".split())
COMMENTS = frozenset("comments comment commentlist disqus replies respond".split())
# Words that say where or how a marked element stands. Any other word makes a name speak of something else, as in ``has-sidebar``.
PLACES = frozenset("""a site page global top bottom left right upper lower primary secondary list item items box bar area
    section block slot unit wrap wrapper container inner outer holder zone panel button buttons link links form text icons
    post posts article articles entry header title content google user users reader readers visitor story stories news more""".split())
CONTAINERS = frozenset("article main section div td body".split())
# Elements that keep the surrounding line of text together.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
# Over how many join keys the pages of one host are dealt.
COPIES = 64
WORD_MARKS = re.compile(r"[a-z]+")


def _marked(names: str) -> frozenset[str]:
    """The marks in class names, ids and roles that say nothing but a mark and its place."""
    found: set[str] = set()
    for name in names.split():
        words = set(WORD_MARKS.findall(name))
        if words <= MARKS | PLACES:
            found |= words & MARKS
    return frozenset(found)


def _left_out(marked: list[tuple[int, bool]], letters: list[int], landmarks: list[int]) -> list[bool]:
    """Which marked elements, given as (enclosing one, whether it is never text), are no part of the page's text.

    ``letters`` are each one's own letters outside links, and ``landmarks`` the marked elements around
    each article or main element; element 0 is the page. A name can also stand on a wrapper of the whole text: an
    element with most of the letters stays unless the page's article lies elsewhere. Reader comments, sidebars and notices never stay.
    """
    never = [False] * len(marked)
    for i in range(1, len(marked)):
        never[i] = never[marked[i][0]] or marked[i][1]
    held = [0 if c else n for n, c in zip(letters, never, strict=True)]
    for i in range(len(marked) - 1, 0, -1):
        held[marked[i][0]] += held[i]
    # Several articles in a row are teasers; one alone, outside all marked elements, is the page's text.
    elsewhere = landmarks.count(0) == 1
    out = [False] * len(marked)
    for i in range(1, len(marked)):
        out[i] = out[marked[i][0]] or never[i] or elsewhere or 2 * held[i] <= held[0]
    return out


def _parse(page: str) -> tuple[list[str], list[tuple[int, int, int]], list[tuple[int, str]]]:
    """The pieces of a page's text, and its containers.

    Returns the pieces (a blank stands for a block's edge), for each piece its
    container, the number of letters and those inside links, and the containers as
    (parent, path); container 0 is the page itself. Text of elements that are left out has no piece.
    """
    pieces: list[str] = []
    facts: list[tuple[int, int, int]] = []
    containers: list[tuple[int, str]] = [(0, "")]
    # Elements that their names mark, and for each piece the one around it.
    marked: list[tuple[int, bool]] = [(0, False)]
    letters = [0]
    around: list[int] = []
    landmarks: list[int] = []
    # Open elements: name, container, whether it is left out, whether it is within a link, marked element.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    at = 0

    def text(end: int) -> None:
        if end > at:
            _, inside, out, link, mark = stack[-1]
            if not out:
                piece = html.unescape(page[at:end])
                pieces.append(piece)
                n = len(piece.strip())
                facts.append((inside, n, n if link else 0))
                around.append(mark)
                letters[mark] += 0 if link else n

    while m := TAGS.search(page, at):
        text(m.start())
        at = m.end()
        closing, name = m.group(1), (m.group(2) or "").lower()
        if not name:
            continue
        if name not in INLINE and not stack[-1][2]:
            pieces.append(" ")
            facts.append((stack[-1][1], 0, 0))
            around.append(stack[-1][4])
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not m.group(3).endswith("/"):
            _, inside, out, link, mark = stack[-1]
            attributes = ATTRIBUTES.findall(m.group(3)) if m.group(3) else []
            marks = " ".join("".join(a[1:]) for a in attributes).lower()
            if name in CONTAINERS:
                words = sorted({w for w in WORD_MARKS.findall(marks) if len(w) > 1})
                containers.append((inside, ".".join([name, *words])))
                inside = len(containers) - 1
            out = (out or name in LEFT_OUT or (name == "header" and not any(s[0] in ("article", "main") for s in stack))
                   or (name not in ("html", "body") and any(a[0].lower() == "hidden" for a in attributes)))
            if name in ("article", "main"):
                if not out and not any(s[0] in ("article", "main") for s in stack):
                    landmarks.append(mark)
            elif name not in ("html", "body") and not out:
                found = _marked(marks) if marks else frozenset()
                if found or name in WRAPPERS:
                    marked.append((mark, not found.isdisjoint(COMMENTS | NEVER_TEXT)))
                    letters.append(0)
                    mark = len(marked) - 1
            # A new paragraph or list item ends an open one.
            if name in ("p", "li") and stack[-1][0] == name:
                stack.pop()
            stack.append((name, inside, out, link or name == "a", mark))
    text(len(page))
    if len(marked) > 1:
        gone = _left_out(marked, letters, landmarks)
        pieces = [p for p, m in zip(pieces, around, strict=True) if not gone[m]]
        facts = [f for f, m in zip(facts, around, strict=True) if not gone[m]]
    return pieces, facts, containers


def _path(containers: list[tuple[int, str]], i: int) -> str:
    names = []
    while i:
        names.append(containers[i][1])
        i = containers[i][0]
    return "/".join(reversed(names))


def _places(facts: list[tuple[int, int, int]], containers: list[tuple[int, str]]) -> tuple[int, int, set[int]]:
    """The page's main container, the letters that speak for it, and the containers that are menus.

    The deepest container with most of the text, where text in links counts against it, shows where the article
    is. Titles and leads often stand beside it, so the main container is the outermost article or main element around
    it, or without one the smallest container with all text outside menus. A menu is a container of several links and little else,
    outside any article and the deepest container.
    """
    own = [0] * len(containers)
    plain = [0] * len(containers)
    links = [0] * len(containers)
    for inside, n, linked in facts:
        own[inside] += n - 2 * linked
        plain[inside] += n - linked
        links[inside] += linked > 0
    weight = own.copy()
    for i in range(len(containers) - 1, 0, -1):
        weight[containers[i][0]] += max(0, weight[i])
    dense = 0
    for i in range(1, len(containers)):
        # Containers are listed parents first, so the last that still holds most of the text is the deepest.
        if weight[i] > 0 and weight[i] >= 0.8 * weight[0]:
            dense = i
    whole, i = 0, dense
    while i:
        if containers[i][1].split(".")[0] in ("article", "main"):
            whole = i
        i = containers[i][0]
    # Containers that belong to an article or to the dense container are never menus.
    text = [dense == 0]
    for i in range(1, len(containers)):
        text.append(text[containers[i][0]] or i == dense or containers[i][1].split(".")[0] == "article")
    menus: set[int] = set()
    for i in range(1, len(containers)):
        if not text[i] and (containers[i][0] in menus or (weight[i] < 0 and links[i] > 1)):
            menus.add(i)
    if not whole:
        held = [0 if i in menus else n for i, n in enumerate(plain)]
        for i in range(len(containers) - 1, 0, -1):
            held[containers[i][0]] += held[i]
        whole = max(i for i in range(len(containers)) if held[i] == held[0])
    return whole, weight[dense], menus


def main_container(page: str) -> tuple[str, int]:
    """The generalised path of the container with the page's whole article, and the letters that speak for it.

    A page without text has no path and no vote.
    """
    _, facts, containers = _parse(page)
    whole, letters, _ = _places(facts, containers)
    return (_path(containers, whole), letters) if letters > 0 else ("", 0)


def extract(page: str, path: str | None) -> str:
    """The text below every container with this path, or below the page's own main container if none has text there.

    Menus are left out.
    """
    pieces, facts, containers = _parse(page)
    whole, letters, menus = _places(facts, containers)

    def below(wanted: str) -> str:
        inside = [not wanted]
        paths = [""]
        for parent, name in containers[1:]:
            paths.append(f"{paths[parent]}/{name}" if paths[parent] else name)
            inside.append(inside[parent] or paths[-1] == wanted)
        return " ".join("".join(p for p, f in zip(pieces, facts, strict=True) if inside[f[0]] and f[0] not in menus).split())

    return (path and below(path)) or below(_path(containers, whole) if letters > 0 else "")


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (``page_id``, ``url``, ``text``, ``container``) per page with its main text.

    Character references are decoded, white space becomes single blanks, and
    blocks follow in page order. Null or empty pages have an empty text. Pages with a
    null address or none with a host vote together. ``container`` is the path the
    host agreed on, null if it has no page with text.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [main_container(h or "") for h in b["html"]]
            yield pd.DataFrame({"host": b["host"], "path": [f[0] for f in found], "letters": [f[1] for f in found]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "container": b["container"],
                                "text": [extract(h or "", c) for h, c in zip(b["html"], b["container"], strict=True)]})

    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"))
    votes = (rows.select("host", "html").mapInPandas(vote, "host string, path string, letters bigint")
             .where("letters > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("letters").alias("letters")))
    agreed = votes.groupBy("host").agg(F.max_by("path", F.struct("n", "letters", "path")).alias("container"))
    kind = dict(pages.dtypes)[id_col]
    # A host may have a large share of all pages, so its one row is copied and its pages are dealt over the copies.
    salted = rows.withColumn("copy", F.pmod(F.xxhash64("page_id", "url"), F.lit(COPIES)).cast("int"))
    agreed = agreed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return (salted.join(agreed, ["host", "copy"], "left").select("page_id", "url", "html", "container")
            .mapInPandas(read, f"page_id {kind}, url string, container string, text string")
            .select("page_id", "url", "text", "container"))
