"""Extract the main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on the small
table of labelled blocks below, says which blocks belong to the article. It sees
the words and link density of a block and its neighbours, and what kind of
element the block lies in.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from noctua.sources.landing import read_table

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_furniture")

#: Labelled blocks: the features in order, then 1 for article text. Typical
#: headlines, paragraphs, captions and lists, and the furniture around them.
LABELLED_BLOCKS = [
    # headline and paragraphs inside an article element
    (9, 0.0, 6, 1.0, 80, 0.0, 1, 0, 1), (80, 0.0, 9, 0.0, 64, 0.05, 1, 0, 1),
    (64, 0.05, 80, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 64, 0.05, 45, 0.0, 1, 0, 1),
    (3, 0.0, 20, 0.0, 30, 0.0, 1, 0, 1), (12, 1.0, 40, 0.0, 60, 0.0, 1, 0, 1),
    (2, 0.0, 5, 1.0, 1, 0.0, 1, 0, 1), (30, 0.4, 50, 0.1, 8, 0.5, 1, 0, 1),
    (150, 0.0, 1, 0.0, 12, 0.0, 1, 0, 1), (1, 0.0, 12, 0.0, 12, 0.0, 1, 0, 1),
    # the same in pages without an article element
    (70, 0.0, 8, 0.0, 55, 0.0, 0, 0, 1), (55, 0.1, 70, 0.0, 90, 0.0, 0, 0, 1),
    (90, 0.0, 55, 0.1, 4, 1.0, 0, 0, 1), (25, 0.0, 60, 0.0, 30, 0.0, 0, 0, 1),
    (30, 0.2, 25, 0.0, 3, 1.0, 0, 0, 1), (8, 0.0, 4, 1.0, 75, 0.0, 0, 0, 1),
    (6, 0.0, 2, 1.0, 40, 0.0, 0, 0, 1), (2, 0.0, 30, 0.0, 45, 0.0, 0, 0, 1),
    # menus and link lists that no element marks as such
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0), (12, 0.9, 60, 0.0, 11, 0.9, 0, 0, 0),
    (20, 0.8, 12, 0.9, 2, 1.0, 0, 0, 0), (6, 1.0, 90, 0.0, 0, 0.0, 0, 0, 0),
    # navigation, adverts, notices, side bars, forms, comments and footers
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 1, 0), (8, 0.0, 3, 1.0, 9, 0.0, 0, 1, 0),
    (40, 0.0, 70, 0.0, 35, 0.0, 0, 1, 0), (35, 0.0, 40, 0.0, 50, 0.0, 0, 1, 0),
    (12, 0.2, 80, 0.0, 0, 0.0, 0, 1, 0), (25, 0.0, 5, 0.0, 3, 0.0, 0, 1, 0),
    (15, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0), (60, 0.0, 70, 0.0, 20, 0.0, 1, 1, 0),
    (3, 1.0, 9, 0.0, 80, 0.0, 1, 1, 0), (1, 0.0, 60, 0.0, 1, 0.0, 1, 1, 0),
]

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>", re.I | re.S)
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small "
              "span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may be left open, so their end says nothing about what they hold.
_LOOSE = set("p li dt dd tr td th thead tbody tfoot option".split())
_ARTICLE = {"article", "main"}
#: The first of each shows where a page has its article, so names around it are layout.
_LANDMARKS = {"article", "main", "h1"}
_FURNITURE = set("nav header footer aside button menu dialog".split())
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|header|footer|masthead|side-?bar|widget|related|recommend\w*|"
    r"share|sharing|social|subscribe|newsletter|login|search|comments?|replies|disqus)"
    r"(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_furniture(tag: str, in_article: bool) -> bool:
    # An article's own header has its headline.
    return tag in _FURNITURE and not (tag == "header" and in_article)


def _may_be_furniture(tag: str, attributes: str) -> bool:
    """Whether an element is a form or has a telling name. If the article is in it, it's
    layout after all: some sites put whole pages into a form."""
    if tag == "form":
        return True
    if tag in _FURNITURE or tag in ("html", "body"):
        return False
    return any(_FURNITURE_NAME.search("".join(m)) for m in _NAMES.findall(attributes))


def _spare_largest(elements: list[list], blocks: list[tuple[str, float, int]]) -> None:
    """In a page without landmarks, what holds most of the text is layout, whatever its name."""
    words = [0] * len(elements)
    for text, _, at in blocks:
        words[at] += 0 if elements[at][2] else len(text.split())
    for at in range(len(elements) - 1, 0, -1):
        words[elements[at][0]] += words[at]
    for element, n in zip(elements, words):
        element[3] = element[3] and 2 * n <= words[0]


def text_blocks(page: str | None) -> list[tuple[str, float, bool, bool]]:
    """Blocks of a page in order: text, link density, in an article, in furniture."""
    blocks, parts, open_tags = [], [], [("", 0)]  # open_tags: (tag, place in elements)
    # Each with its parent, in an article, in a furniture element, may be furniture itself.
    elements, landmarks = [[0, False, False, False]], set(_LANDMARKS)
    linked, position, page = False, 0, page or ""

    def close_block() -> None:
        text = " ".join("".join(p for p, _ in parts).split())
        if text:
            links = len(" ".join("".join(p for p, is_link in parts if is_link).split()))
            blocks.append((text, links / len(text), open_tags[-1][1]))
        parts.clear()

    for token in _TOKEN.finditer(page):
        parts.append((html.unescape(page[position:token.start()]), linked))
        position = token.end()
        end, tag, attributes = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            linked = not end
        if tag in _INLINE and not _NAMES.search(attributes) and not end:
            continue
        if tag not in _INLINE:
            close_block()
            linked = False
        if tag in _VOID or tag in _LOOSE or tag in _INLINE:
            continue
        if not end:
            parent = open_tags[-1][1]
            _, article, furniture, _ = elements[parent]
            furniture, named = (furniture or _is_furniture(tag, article),
                                _may_be_furniture(tag, attributes))
            open_tags.append((tag, len(elements)))
            elements.append([parent, article or tag in _ARTICLE, furniture, named])
            if tag in landmarks and not furniture and not named:
                landmarks.remove(tag)
                while parent:
                    elements[parent][3] = False
                    parent = elements[parent][0]
        elif any(tag == t for t, _ in open_tags):
            while open_tags.pop()[0] != tag:
                pass
    parts.append((html.unescape(page[position:]), linked))
    close_block()
    if landmarks == _LANDMARKS:
        _spare_largest(elements, blocks)
    inside = [False]
    for parent, _, furniture, named in elements[1:]:
        inside.append(furniture or named or inside[parent])
    return [(text, links, elements[at][1], inside[at]) for text, links, at in blocks]


def train_tree(spark: SparkSession):
    """Train on the labelled blocks; returns the tree as nested tuples."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED_BLOCKS],
                                  [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=5, seed=1).fit(rows.coalesce(1))

    def branch(node):
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        return (node.split().featureIndex(), node.split().threshold(),
                branch(node.leftChild()), branch(node.rightChild()))

    return branch(model._java_obj.rootNode())


def main_text(page: str | None, tree) -> str:
    """Article blocks of a page, joined by spaces; empty if there are none."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *[(len(text.split()), links) for text, links, _, _ in blocks], (0, 0.0)]
    kept = []
    for i, (text, _, article, furniture) in enumerate(blocks):
        features = (*sizes[i + 1], *sizes[i], *sizes[i + 2], article, furniture)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each whole page: ``page_id, url, text, n_chars``.

    A null page gives an empty text. Repeated rows are extracted alike; other
    columns are left out.
    """
    tree = train_tree(pages.sparkSession)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(page, tree) for page in frame.pop("html")]
            frame["n_chars"] = frame["text"].str.len()
            yield frame

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of a data folder."""
    return extract_text(read_table(spark, root, "pages"))
