"""Main-text extraction from web pages by minimum cut.

A page becomes a row of text blocks.  A classifier gives each block a cost for
being called content and one for being called boilerplate: these are its
capacities to the two terminals of a graph.  Neighbouring blocks, and blocks
close to each other in the element tree, are tied by edges that cost something
to cut.  The minimum cut is the cheapest labelling of all blocks together, so a
doubtful block goes with its surroundings.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, corpus, map_batches, text_sample, texts_of
from ledgerline.llm.linear import Sparse, fit_logistic

# Elements whose content is never text to read; a page without their end tag is skipped to its end.
SKIPPED = "script|style|template|noscript|textarea|title|iframe|object|svg|math|canvas|select|datalist"
# Quantifiers are possessive (*+), so malformed tags cannot make the search backtrack.
MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({SKIPPED})\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|itemprop|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that end a block of text, and those without an end tag.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p
    pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = BLOCKS - {"button", "td", "th", "tr", "caption"}

# Element names and roles that mark what surrounds an article; in a class or id the same words only hint at it.
AROUND = frozenset("nav footer aside form button menu dialog".split())
AROUND_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo promoted promotion recommended related replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget""".split())
# A class or id that begins with one of these holds what readers wrote; one with a layout word describes the page.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
LAYOUT_NAMES = frozenset("has layout no with without".split())
ARTICLE = frozenset(["article", "main"])
ARTICLE_TAG, FORM_TAG = re.compile(r"<(?:article|main)\b", re.I), re.compile(r"</?form\b", re.I)
ARTICLE_NAMES = frozenset(["articlebody", "main"])

CERTAIN = 50.0  # cost of calling a block the opposite of what its markup says
OUTSIDE = 4.5   # against text outside the article of a page that marks one: only text between two parts of it can win
NAMED = 5.0     # against text in an element whose whole class or id speaks of surroundings; less if only a part does
INSIDE = 2.0    # for such text if it stands in an article
TIE = 1.0       # cost of separating neighbours within one element
SAMPLE_PAGES = 1000


@dataclass
class Element:
    name: str
    inside: bool = False  # an article
    around: bool = False  # what surrounds one
    named: float = 0.0    # share of a class or id that speaks of surroundings
    link: bool = False


@dataclass
class Block:
    """Text between two block-level tags, and where it stood."""

    path: tuple[int, ...]
    name: str
    inside: bool
    around: bool
    named: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def blocks_of(page: str) -> list[Block]:
    """Blocks of ``page`` in order, white space reduced and character references decoded; blank ones are left out."""
    stack, path, blocks, current, count = [Element("")], [0], [], None, 0

    def close(depth: int) -> None:
        nonlocal current
        if any(element.name in BLOCKS for element in stack[depth:]):
            current = None
        del stack[depth:], path[depth:]

    def say(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            top = next((e for e in reversed(stack) if e.name in BLOCKS), stack[0])
            current = Block(tuple(path), top.name, stack[-1].inside, stack[-1].around, stack[-1].named)
            blocks.append(current)
        if (stack[-1].around and not current.around) or stack[-1].named == 1 > current.named:
            return  # an inline advert or button in a sentence
        current.parts.append(text)
        if stack[-1].link:
            current.linked += len(text)

    at, page = 0, page + ">"  # ends a tag that the page leaves open
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            say(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                close(depth)
            continue
        if name in ENDS_PARAGRAPH:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in BLOCKS), 0)
            if depth and stack[depth].name == "p":
                close(depth)
        if name in BLOCKS:
            current = None
        if name == "br":
            say(" ") if current else None
        if name == "form" and _holds_page(page, at):
            name = "div"
        if name not in EMPTY:
            count += 1
            stack.append(_element(name, tag[4], stack[-1]))
            path.append(count)
    say(page[at:-1])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text]


def _holds_page(page: str, start: int) -> bool:
    """Whether a form that opens at ``start`` wraps an article or most of the page, up to the next form tag."""
    after = FORM_TAG.search(page, start)
    end = after.start() if after else len(page)
    return 2 * (end - start) > len(page) or ARTICLE_TAG.search(page, start, end) is not None


def _element(name: str, attributes: str, parent: Element) -> Element:
    names: set[str] = set()
    share, hidden, role, comments = 0.0, False, False, False
    heading = parent.inside and name[:1] == "h" and name[1:].isdigit()
    if attributes.strip():
        for key, *values in ATTRIBUTE.findall(attributes):
            value, key = "".join(values), key.lower()
            hidden |= key == "hidden" or (key == "aria-hidden" and value.lower() == "true")
            if key == "itemprop":
                names.add(value.lower())
            for token in value.split() if key in ("class", "id", "role") else ():
                parts = [part.lower() for part in NAME_PARTS.findall(token)]
                names.update(parts)
                role |= key == "role" and token.lower() in AROUND_NAMES
                comments |= parts[:1] != [] and parts[0] in COMMENT_NAMES and not LAYOUT_NAMES & set(parts)
                if parts and not LAYOUT_NAMES & set(parts) and not (heading and key == "id"):  # a heading's id repeats its words
                    share = max(share, sum(part in AROUND_NAMES for part in parts) / len(parts))
    inside = parent.inside or name in ARTICLE or bool(names & ARTICLE_NAMES)
    page_level = name in ("html", "body") or name in ARTICLE  # their names describe the page, not the text
    around = parent.around or hidden or name in AROUND or (name == "header" and not parent.inside) or (role and not page_level)
    around |= comments and not heading and name not in ("html", "body")
    return Element(name, inside, around, parent.named if page_level else max(parent.named, share), parent.link or name == "a")


def block_features(block: Block) -> list[float]:
    """What a block looks like, apart from the markup around it."""
    words = block.text.split()
    size = len(block.text)
    return [1.0, min(1.0, len(words) / 50), min(1.0, block.linked / size), float(block.name[:1] == "h" and block.name[1:].isdigit()),
            float(block.name == "li"), float(block.text[-1] in ".!?:;\"”…"), min(1.0, sum(map(block.text.count, ".,;")) * 10 / size)]


# In use where no page marks its article: longer, punctuated text with few links is content.
UNTRAINED = np.array([-1.0, 3.0, -4.0, 1.0, -1.0, 1.0, 1.0])


def train_blocks(pages: list[str]) -> np.ndarray:
    """Weights of ``block_features``, learned from pages that mark their article and its surroundings."""
    blocks = [block for page in pages for block in blocks_of(page) if block.around or (block.inside and not block.named)]
    content = np.array([float(not block.around) for block in blocks])
    if not 0 < content.sum() < len(content):
        return UNTRAINED
    nothing = np.empty(0, dtype=np.int64)
    features = np.array([block_features(block) for block in blocks])
    return fit_logistic(Sparse(len(blocks), nothing, nothing, np.empty(0)), features, content, 1)[1]


def leanings(blocks: list[Block], weights: np.ndarray) -> np.ndarray:
    """Log odds that each block is content: positive ones are the cost of calling it boilerplate, negative of content."""
    if not blocks:
        return np.empty(0)
    odds = np.clip(np.array([block_features(block) for block in blocks]) @ weights, -4, 4)
    inside, around, named = (np.array([getattr(block, name) for block in blocks]) for name in ("inside", "around", "named"))
    marked = (inside & ~around).any()
    doubtful = np.where(inside, np.clip(odds, -1, 1) + INSIDE, odds - OUTSIDE * marked) - NAMED * named
    return np.where(around, -CERTAIN, np.where(inside & (named == 0), CERTAIN, doubtful))


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between a block and the last one under the same parent; weaker the further apart in the tree."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        near = {i - 1} if i else set()
        near |= {last[block.path[:-1]]} if block.path[:-1] in last else set()
        for j in near:
            other = blocks[j].path
            shared = sum(a == b for a, b in zip(block.path, other))
            edges.append((j, i, TIE / max(1, len(block.path) + len(other) - 2 * shared)))
        last[block.path[:-1]] = i
    return edges


def minimum_cut(leaning: np.ndarray, edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks stay on the content side of the cheapest cut (shortest augmenting paths)."""
    source, sink = len(leaning), len(leaning) + 1
    capacity: list[dict[int, float]] = [{} for _ in range(len(leaning) + 2)]
    for i, odds in enumerate(leaning.tolist()):
        a, b = (source, i) if odds > 0 else (i, sink)
        capacity[a][b], capacity[b][a] = abs(odds), 0.0
    for i, j, weight in edges:
        capacity[i][j] = capacity[i].get(j, 0.0) + weight
        capacity[j][i] = capacity[j].get(i, 0.0) + weight
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            node = queue.popleft()
            for near, room in capacity[node].items():
                if room > 1e-9 and near not in before:
                    before[near] = node
                    queue.append(near)
        if sink not in before:
            return [i in before for i in range(len(leaning))]
        way = [sink]
        while way[-1] != source:
            way.append(before[way[-1]])
        steps = list(zip(way[1:], way))
        flow = min(capacity[a][b] for a, b in steps)
        for a, b in steps:
            capacity[a][b] -= flow
            capacity[b][a] += flow


def main_text(page: str, weights: np.ndarray = UNTRAINED) -> str:
    """The article of ``page``: its blocks joined by an empty line; empty if there is none."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    content = minimum_cut(leanings(blocks, weights), ties(blocks))
    return "\n\n".join(block.text for block, kept in zip(blocks, content) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """The columns ``keep`` with ``text`` and ``n_chars`` for every row; NULL or empty pages give an empty text.

    The block classifier is trained on the ``sample_pages`` pages with the smallest hashes.
    """
    source = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    weights = train_blocks(text_sample(pages.select(source.alias("text")), sample_pages))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = [main_text(page, weights) for page in texts_of(batch.column("page"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)
    return map_batches(pages.select(*keep, source.alias("page")), run, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(corpus(spark, folder, "pages"))
