"""The main text of web pages, found with a tree of how each site builds its pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PAGES = 10
MIN_IMPORTANCE = 0.3
MAX_DEPTH = 256
"""Elements nested deeper than this stand beside each other instead, as browsers have it; their text stays."""
_PARTS_OF_ALL = 1000
"""Sites with more than this part of all pages are split, so that no task gets more."""

# Elements that never hold main text, whatever the site.
ASIDE = frozenset("head nav footer aside form button select menu dialog object".split())
# Roles that say the same, and words in class or id that say it of elements without most of the article.
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
BESIDE_WORDS = frozenset(
    "articles bar block box button buttons container count form icon icons inner items link links list news posts section "
    "slot stories title unit wrap wrapper".split()
)
"""Inside an article, a class name says aside only if it has no other words than those above and these."""
COMMENTS = frozenset(("comment", "comments", "disqus", "disqus_thread"))
"""Whole class names or ids of readers' comments, which can be longer than the article."""
MAIN = frozenset(("article", "main"))
_WHOLE = frozenset(("html", "body"))
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msup msub msubsup mover munder "
    "munderover mmultiscripts mpadded mphantom menclose merror".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Pictures, players and a formula's source, whose text readers do not see; the first ones end themselves with a slash.
_DRAWN = frozenset(("svg", "annotation", "annotation-xml"))
_UNSEEN = _DRAWN | frozenset(("canvas", "video", "audio"))

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.I | re.S,
)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class _Element:
    tag: str
    node: int
    """Names the branch of the site's tree: this element and those around it, without inline ones."""
    aside: bool
    main: int
    """Numbers the innermost article around, or 0."""
    named: tuple[int, ...]
    """Numbers the elements around whose class or id has a word for what is aside."""
    nodes: tuple[int, ...] = ()
    """The branches that this element belongs to, from the outermost."""
    unseen: bool = False
    children: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Block:
    text: str
    nodes: tuple[int, ...]
    aside: bool
    main: bool
    named: bool
    """Some class or id around has a word for what is aside, though it holds most of the article."""


def blocks(page: str) -> tuple[list[Block], dict[int, set[int]]]:
    """Blocks of text in page order, and the ways in which each branch is laid out."""
    stack = [_Element("", 0, False, 0, ())]
    found: list[tuple[str, tuple[int, ...], _Element]] = []
    layouts: dict[int, set[int]] = {}
    text: list[str] = []

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            found.append((words, stack[-1].nodes, stack[-1]))

    def close(at: int) -> None:
        for element in stack[at:]:
            if element.tag not in INLINE:
                layouts.setdefault(element.node, set()).add(_name("|".join(element.children)))
        del stack[at:]

    last = 0
    for part in _PARTS.finditer(page):
        if not stack[-1].unseen:
            text.append(page[last : part.start()])
        last = part.end()
        tag = (part[3] or part[6] or "").lower()
        if not tag or tag in _DRAWN and part[0].endswith("/>"):
            continue
        if tag in EMPTY:
            text.append(" ")
            continue
        if part[2] or part[5]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                if any(e.tag not in INLINE and e.tag not in _UNSEEN for e in stack[at:]):
                    end_block()
                close(at)
            continue
        marks = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _MARKS.finditer(part[4] or part[7] or "")}
        within = tag in INLINE or tag in _UNSEEN
        if not within:
            end_block()
            close(_implied_end(stack, tag))
        if len(stack) > MAX_DEPTH:
            end_block()
            close(MAX_DEPTH)
        inside = stack[-1]
        names = f"{marks.get('class', '')} {marks.get('id', '')}"
        words = set(_WORDS.findall(names))
        if inside.main:
            words = {word for name in names.split() if (of := set(_WORDS.findall(name))) <= ASIDE_WORDS | BESIDE_WORDS for word in of}
        aside = (
            inside.aside
            or tag in ASIDE
            or marks.get("role") in ASIDE_ROLES
            or tag not in _WHOLE and not COMMENTS.isdisjoint(names.split())
            or tag in MAIN and "comment" in _WORDS.findall(names)
            or tag == "header" and not inside.main
        )
        says_aside = tag not in _WHOLE and tag not in MAIN and (bool(words & ASIDE_WORDS) or "header" in words and not inside.main)
        style = f"{tag}.{marks.get('class', '')}"
        if not within:
            inside.children.append(style)
        node = inside.node if within else _name(f"{inside.node}>{style}")
        nodes = inside.nodes if within or tag in _WHOLE else (*inside.nodes, node)
        main = part.end() if tag in MAIN or marks.get("role") == "main" else inside.main
        stack.append(_Element(tag, node, aside, main, (*inside.named, part.end()) if says_aside else inside.named, nodes, inside.unseen or tag in _UNSEEN))
    if not stack[-1].unseen:
        text.append(page[last:])
    end_block()
    close(1)
    aside = _named_aside(found)
    return [Block(t, nodes, e.aside or not aside.isdisjoint(e.named), e.main > 0, bool(e.named)) for t, nodes, e in found], layouts


def _named_aside(found: list[tuple[str, tuple[int, ...], _Element]]) -> set[int]:
    """Of the elements whose class or id says aside, those without most of the longest article, or of a page without one."""
    articles: Counter[int] = Counter()
    inside: Counter[tuple[int, int]] = Counter()
    for text, _, element in found:
        if not element.aside:
            articles[element.main] += len(text)
            for name in element.named:
                inside[name, element.main] += len(text)
    longest = max((a for a in articles if a), key=articles.__getitem__, default=0)
    return {n for _, _, e in found for n in e.named if 2 * inside[n, longest] <= articles[longest]}


def _implied_end(stack: list[_Element], tag: str) -> int:
    """Where the elements begin that a new block ends: an open paragraph, or an item or cell before its next."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == "p" or stack[i].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            return i
        if stack[i].tag not in INLINE:
            break
    return len(stack)


def _name(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def main_texts(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The main text of every page: page_id, url, text.

    `pages` needs page_id, url and html; other columns are ignored. Blocks are joined
    by one line break. A page that marks its article gives what is in it, another one
    all its text, in both cases without elements that are never main text. Branches of
    little importance on their site go too, in a marked article only those whose class or id
    says that they are aside: its headings may be the same on all pages. A null or empty
    page has an empty text, and repeated pages have a row each.
    """
    rows = pages.select("page_id", "url", "html", _host().alias("host"))
    sizes = rows.groupBy("host").agg(F.count("*").alias("pages"))
    share = F.ceil(F.col("pages") * _PARTS_OF_ALL / F.lit(max(rows.count(), 1))).cast("int")
    large = F.broadcast(sizes.select("host", share.alias("parts")).where("parts > 1"))
    low = (
        branch_importance(rows)
        .where(F.col("importance") < min_importance)
        .groupBy("host")
        .agg(F.collect_list("node").alias("low"))
        .join(large, "host", "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .drop("parts")
    )
    salted = rows.join(large, "host", "left").withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page or "", frozenset(low or ()))
                for page, low in zip(batch["html"].to_pylist(), batch["low"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return (
        salted.join(low, ["host", "salt"], "left")
        .select("page_id", "url", "html", "low")
        .mapInArrow(run, f"page_id {id_type}, url string, text string")
    )


def main_text(page: str, low: frozenset[int] = frozenset()) -> str:
    """One page's main text without the branches in `low`, unless nothing would be left."""
    found = [b for b in blocks(page)[0] if not b.aside]
    if any(b.main for b in found):
        found = [b for b in found if b.main]
    important = [b for b in found if b.main and not b.named or low.isdisjoint(b.nodes)]
    return "\n".join(b.text for b in important or found)


def _host() -> Column:
    """A hash of the host's name, which is shorter than most names."""
    return F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/]*//([^/?#]*)", 1)))


def branch_importance(rows: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, node, importance) for the branches of each site's merged pages, from 0 to 1.

    A branch is as important as its layouts and texts vary between pages: one that is
    the same on all of the site's pages counts 0, one seen on a single page 1, by the
    entropy of its spread over pages, and the branch has the mean. Sites with fewer than `min_pages` pages say too little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                found, layouts = blocks(page or "")
                seen = {(node, _name(b.text)) for b in found if not b.aside for node in b.nodes}
                used = {node for node, _ in seen}
                seen |= {(node, way) for node in used for way in layouts.get(node, ())}
                for node, what in [*seen, (-1, -1)]:
                    out[0].append(host)
                    out[1].append(node)
                    out[2].append(what)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["host", "node", "what"])

    seen = rows.select("host", "html").mapInArrow(run, "host long, node long, what long")
    counts = seen.groupBy("host", "node", "what").agg(F.count("*").alias("pages"))
    sites = counts.where("node = -1").select("host", F.col("pages").alias("all_pages")).where(F.col("all_pages") >= min_pages)
    return (
        counts.where("node != -1")
        .join(sites, "host")
        .groupBy("host", "node")
        .agg(F.avg(1 - F.log("pages") / F.log("all_pages")).alias("importance"))
    )
