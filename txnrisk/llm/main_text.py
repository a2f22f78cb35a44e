"""The main text of web pages, by classifying flat blocks of text.

Markup cuts a page into blocks.  A block is described by its number of words and the share of
them in links, the same of the blocks before and after it, whether it is a heading, and whether it
stands inside an element that is marked as article or as page furniture (Kohlschuetter, Fankhauser and Nejdl,
"Boilerplate detection using shallow text features", 2010).  A decision tree trained on a few
labelled pages decides which blocks make up the text.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.labelled_pages import LABELLED_PAGES
from txnrisk.llm.words import byte_slices, text_buffer

SLICE_BYTES = 2 << 20

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no text of the page.  Markup means nothing in the raw ones, which last to
# the end of the page if they are not closed.
_RAW = frozenset("script style title textarea iframe".split())
_SKIPPED = _RAW | frozenset("noscript template svg object select button canvas audio video annotation annotation-xml".split())
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
    sub sup time tt u var wbr maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot
    mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_FURNITURE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promotion recommended related reply respond search share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_HEADER_NAMES = frozenset(["banner", "header", "masthead"])
_COMMENT_NAMES = frozenset("comment comments disqus reply respond".split())


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_share: float
    in_article: bool
    in_furniture: bool
    heading: bool


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    role: str
    words: int = 0
    end: int = 0  # number of the first element after it and all inside it
    in_article: bool = False
    in_furniture: bool = False
    fixed: bool = False  # hidden or comments, where articles are marked too


@functools.lru_cache(maxsize=10_000)
def _role(tag: str, attributes: str) -> str:
    """What an element is marked as: hidden, comments, furniture, header, article or nothing."""
    if tag in ("html", "body"):
        return ""
    if _HIDDEN.search(attributes):
        return "hidden"
    values = _NAMES.findall(attributes)
    names = {part.lower() for value in values for part in _NAME_PARTS.findall(value)}
    whole = {name.lower() for value in values for name in value.strip("\"'").split()}
    if tag == "main" or tag == "article" and whole & _ARTICLE_NAMES:
        return "article"
    if names & _COMMENT_NAMES:
        return "comments"
    if tag in _FURNITURE_TAGS or names & (_FURNITURE_NAMES - _HEADER_NAMES):
        return "furniture"
    if tag in _ARTICLE_TAGS or names & _ARTICLE_NAMES:
        return "article"
    return "header" if tag == "header" or names & _HEADER_NAMES else ""


def _place_elements(elements: list[_Element]) -> None:
    """Decide which elements stand in an article and which in furniture.

    A name or tag that means furniture is often that of a wrapper around the article too.  So it does
    not count for an element with most of the page's text, unless an article stands beside it, and
    it ends at a main element and at articles that are not much shorter than the longest.
    """
    for i in range(len(elements) - 1, 0, -1):
        element = elements[i]
        element.end = max(element.end, i + 1)
        parent = elements[element.parent]
        parent.words += element.words
        parent.end = max(parent.end, element.end)
    marked = [False]
    for element in elements[1:]:
        marked.append(marked[element.parent] or element.role in ("hidden", "comments", "furniture"))
    articles = [i for i, element in enumerate(elements) if element.role == "article" and element.words and not marked[i]]
    first_end = min((elements[i].end for i in articles), default=len(elements))
    last_start = max(articles, default=0)
    longest = max((e.words for e in elements if e.tag == "article" and e.role == "article"), default=0)
    for i, element in enumerate(elements[1:], 1):
        parent, role = elements[element.parent], element.role
        if role == "furniture" and 2 * element.words > elements[0].words and first_end > i and last_start < element.end:
            role = "article" if element.tag == "article" else ""
        element.fixed = parent.fixed or role in ("hidden", "comments")
        element.in_article = parent.in_article or role == "article"
        element.in_furniture = parent.in_furniture or role in ("hidden", "comments", "furniture") or role == "header" and not parent.in_article
        if role == "article" and not parent.fixed and (element.tag == "main" or element.tag == "article" and 2 * element.words >= longest):
            element.in_furniture = False


def _closed_elements(page: str, tag: str) -> dict[int, int]:
    """Where each element of this kind begins and ends, without those that are empty or never closed."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    for found in re.finditer(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", page, re.IGNORECASE):
        if not found[1]:
            if tag != "svg" or not found[0].endswith("/>"):
                starts.append(found.start())
        elif starts:
            ends[starts.pop()] = found.end()
    return ends


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without empty ones; cut-off markup is no text."""
    blocks: list[Block] = []
    owners: list[int] = []
    pieces: list[tuple[str, bool]] = []
    elements = [_Element("", 0, "")]
    open_elements = [0]
    closed: dict[str, dict[int, int]] = {}
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(piece for piece, _ in pieces)).split())
        if text:
            linked = len("".join(piece for piece, link in pieces if link).split())
            words = text.count(" ") + 1
            blocks.append(Block(text, words, min(linked / words, 1.0), False, False, elements[open_elements[-1]].tag in _HEADING_TAGS))
            owners.append(open_elements[-1])
            elements[open_elements[-1]].words += words
        pieces.clear()

    position, found = 0, _MARKUP.search(page)
    while found:
        if found.start() > position:
            pieces.append((page[position : found.start()], in_link))
        position = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        tag = (tag or "").lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
        elif tag in _SKIPPED and not closing:
            if tag not in closed:
                closed[tag] = _closed_elements(page, tag)
            position = max(position, closed[tag].get(found.start(), 0))
        elif tag == "br":
            pieces.append((" ", False))
        elif tag == "a":
            in_link = not closing
        if tag and tag not in _SKIPPED and tag not in _VOID:
            role = _role(tag, attributes) if not closing else ""
            apart = tag not in _INLINE or role in ("hidden", "comments", "furniture")
            if apart:
                end_block()
            if closing:
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if elements[open_elements[i]].tag == tag), 0)
                if depth:
                    if tag in _INLINE:
                        end_block()
                    del open_elements[depth:]
            elif apart:
                if tag in ("p", "li") and elements[open_elements[-1]].tag == tag:
                    open_elements.pop()  # these end where the next one begins
                elements.append(_Element(tag, open_elements[-1], role))
                open_elements.append(len(elements) - 1)
        elif tag == "hr":
            end_block()
        found = _MARKUP.search(page, position)
    pieces.append((page[position:], in_link))
    end_block()
    _place_elements(elements)
    for block, owner in zip(blocks, owners, strict=True):
        block.in_article, block.in_furniture = elements[owner].in_article, elements[owner].in_furniture
    return blocks


def describe_blocks(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Features of each block; its place is 1 in an article, -1 outside one, 0 if the page marks none."""
    outside = -float(any(b.in_article for b in blocks))
    shallow = [(0.0, 0.0), *((float(b.words), b.link_share) for b in blocks), (0.0, 0.0)]
    return [
        (*shallow[i + 1], *shallow[i], *shallow[i + 2], 1.0 if b.in_article else outside, float(b.in_furniture), float(b.heading))
        for i, b in enumerate(blocks)
    ]


def _labelled_blocks() -> Iterator[tuple[float, tuple[float, ...]]]:
    for page in LABELLED_PAGES:
        blocks = text_blocks(re.sub(r"([+-])(\d+)", lambda m: m[1] + " ".join(["word"] * int(m[2])), page))
        for block, features in zip(blocks, describe_blocks(blocks), strict=True):
            yield float(block.text[0] == "+"), features


def _read_node(node) -> tuple | bool:
    """A Spark tree node as (feature, threshold, left, right), a leaf as whether it means text."""
    if node.subtreeDepth() == 0:
        return node.prediction() == 1.0
    split = node.split()
    return split.featureIndex(), split.threshold(), _read_node(node.leftChild()), _read_node(node.rightChild())


def train_tree(spark: SparkSession) -> tuple | bool:
    """Train the decision tree on the labelled pages."""
    rows = [(label, Vectors.dense(features)) for label, features in _labelled_blocks()]
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
    return _read_node(model._call_java("rootNode"))


def _is_text(tree: tuple | bool, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree


def main_text(page: str, tree: tuple | bool) -> str:
    """The page's text blocks, with an empty line between them."""
    blocks = text_blocks(page)
    return "\n\n".join(b.text for b, f in zip(blocks, describe_blocks(blocks), strict=True) if _is_text(tree, f))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, from its whole html.

    Character references are decoded and white space inside a block is one space.  A null or empty
    page, or one without an article, has an empty text.  Repeated rows give repeated results, other
    columns are ignored, and an empty table gives no rows.
    """
    tree = train_tree(pages.sparkSession)
    names = ["page_id", "url", "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column("html"))
            for a, b in byte_slices(offsets, SLICE_BYTES):
                part = batch.slice(a, b - a)
                texts = [main_text(page or "", tree) for page in part.column("html").to_pylist()]
                lengths = pa.array(map(len, texts), pa.int64())
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), lengths], names)

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string, n_chars long")
