"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into a flat list of text blocks. Each block is described by its word count, its
link density, the same figures of its neighbours, and the kind of element that holds it. A
decision tree, trained on a small labelled table of blocks, tells article text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table, slices

# What the elements around a block say: an article, nothing, a name such as "comments" in class, id
# or role, or an element such as nav.
ARTICLE, OTHER, NAMED, BOILERPLATE = 1, 0, -1, -2

# Labelled blocks of made-up but typical pages, in page order:
# (kind of the element that holds the block, words, words in links, whether it is main text).
LABELLED_PAGES = [
    # A news page with a marked article.
    [(BOILERPLATE, 1, 1, 0), (BOILERPLATE, 2, 2, 0), (BOILERPLATE, 1, 1, 0), (NAMED, 9, 0, 0),
     (ARTICLE, 8, 0, 1), (ARTICLE, 64, 2, 1), (ARTICLE, 120, 0, 1), (ARTICLE, 3, 0, 1), (ARTICLE, 1, 0, 1),
     (ARTICLE, 45, 45, 1), (ARTICLE, 80, 0, 1), (BOILERPLATE, 14, 0, 0), (BOILERPLATE, 60, 0, 0)],
    # Articles with nothing around them, the shortest of one word.
    [(ARTICLE, 5, 0, 1), (ARTICLE, 75, 1, 1), (ARTICLE, 40, 0, 1)],
    [(ARTICLE, 1, 0, 1)], [(ARTICLE, 30, 0, 1)], [(ARTICLE, 2, 2, 1), (ARTICLE, 160, 0, 1), (ARTICLE, 2, 0, 1)],
    # A short notice and an article of one line.
    [(NAMED, 35, 1, 0), (ARTICLE, 1, 0, 1), (ARTICLE, 2, 0, 1), (BOILERPLATE, 6, 0, 0)],
    [(BOILERPLATE, 5, 5, 0), (ARTICLE, 2, 2, 1), (NAMED, 110, 3, 0), (NAMED, 2, 0, 0)],
    # An article with an advert and reader comments inside.
    [(OTHER, 1, 1, 0), (ARTICLE, 10, 0, 1), (ARTICLE, 90, 4, 1), (NAMED, 20, 0, 0), (ARTICLE, 70, 0, 1),
     (ARTICLE, 4, 0, 1), (NAMED, 40, 0, 0), (NAMED, 85, 0, 0), (BOILERPLATE, 12, 1, 0)],
    # Long reader comments and a long cookie notice around a short article.
    [(NAMED, 240, 0, 0), (NAMED, 130, 4, 0), (ARTICLE, 12, 0, 1), (ARTICLE, 31, 0, 1),
     (NAMED, 150, 0, 0), (NAMED, 320, 1, 0), (BOILERPLATE, 18, 0, 0), (BOILERPLATE, 260, 0, 0)],
    [(BOILERPLATE, 180, 0, 0), (OTHER, 9, 0, 1), (OTHER, 210, 2, 1), (OTHER, 60, 0, 1), (NAMED, 125, 0, 0),
     (NAMED, 22, 0, 0), (NAMED, 400, 0, 0), (BOILERPLATE, 45, 0, 0)],
    # Blogs without any telling elements: a menu, a headline, paragraphs, link lists, a last line.
    [(OTHER, 1, 1, 0), (OTHER, 2, 2, 0), (OTHER, 1, 1, 0), (OTHER, 7, 0, 1), (OTHER, 55, 1, 1), (OTHER, 140, 6, 1),
     (OTHER, 6, 0, 1), (OTHER, 75, 0, 1), (OTHER, 8, 8, 0), (OTHER, 6, 6, 0), (OTHER, 5, 3, 0)],
    [(OTHER, 3, 3, 0), (OTHER, 2, 2, 0), (OTHER, 6, 0, 1), (OTHER, 40, 0, 1), (OTHER, 33, 2, 1), (OTHER, 18, 0, 1),
     (OTHER, 95, 3, 1), (OTHER, 30, 29, 0), (OTHER, 4, 4, 0), (OTHER, 4, 0, 0)],
    [(OTHER, 2, 2, 0), (OTHER, 25, 0, 1), (OTHER, 28, 1, 1), (OTHER, 3, 0, 0), (OTHER, 2, 2, 0), (OTHER, 3, 0, 0)],
    # Short titles and subheadings, which the text after them tells from the last line.
    [(OTHER, 2, 2, 0), (OTHER, 60, 0, 1), (OTHER, 2, 0, 1), (OTHER, 80, 0, 1), (OTHER, 3, 0, 1), (OTHER, 50, 0, 1), (OTHER, 3, 0, 0)],
    [(OTHER, 1, 1, 0), (OTHER, 4, 0, 1), (OTHER, 90, 0, 1), (OTHER, 1, 0, 1), (OTHER, 40, 1, 1), (OTHER, 2, 0, 0)],
    [(OTHER, 3, 3, 0), (OTHER, 1, 0, 1), (OTHER, 35, 0, 1), (OTHER, 2, 0, 1), (OTHER, 120, 2, 1), (OTHER, 1, 0, 0), (OTHER, 2, 2, 0)],
    # The same with a very short last line, or ending with the text.
    [(OTHER, 2, 2, 0), (OTHER, 70, 0, 1), (OTHER, 1, 0, 0)], [(OTHER, 45, 1, 1), (OTHER, 2, 0, 0)], [(OTHER, 22, 0, 1)],
    [(OTHER, 3, 3, 0), (OTHER, 150, 2, 1), (OTHER, 2, 0, 0), (OTHER, 1, 1, 0)], [(OTHER, 1, 1, 0), (OTHER, 24, 0, 1), (OTHER, 110, 0, 1)],
]

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "textarea",
          "annotation", "annotation-xml"}
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "br"}
# Elements of formulas.
INLINE |= {"math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mfrac", "msqrt", "mroot", "msub", "msup",
           "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd", "mspace", "mstyle", "mpadded"}
# Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
                  "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main",
                  "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul", "li", "dd", "dt"}
# Elements that end one of their own kind before them, and where the search for it stops.
ENDS_SIBLING = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
                "option": ({"option"}, {"select"})}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ARTICLE_TAGS = {"article", "main"}
# Words in class, id or role that mark what is around an article. In names such as "no-sidebar" or
# "has-comments" they tell of the layout around it instead.
BOILERPLATE_NAMES = re.compile(
    r"(?i)(?:^|[\s\"'])(?!(?:no|has|with|without|hide|show)[-_])(?:[^\s\"']*[^\s\"'a-z])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget|complementary|contentinfo|search)(?![a-z])")

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""",
    re.DOTALL)
NAMES = re.compile(r"""(?i)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")


def _kind(tag: str, attributes: str, outer: int) -> int:
    """What an element holds, given what the element around it holds.

    An article inside an element with a telling name is an article all the same, unless it has such
    a name itself, as reader comments do.
    """
    if outer == BOILERPLATE or tag in BOILERPLATE_TAGS or tag == "header" and outer != ARTICLE:
        return BOILERPLATE
    if "=" in attributes and tag not in ("html", "body") and any(
            BOILERPLATE_NAMES.search(x) for x in NAMES.findall(attributes)):
        return NAMED
    return ARTICLE if tag in ARTICLE_TAGS else outer


def text_blocks(html: str) -> list[tuple[int, int, int, str]]:
    """The page's visible text blocks in order: kind, words, words in links, text."""
    blocks, parts = [], []
    open_tags: list[tuple[str, int]] = []
    counts: Counter = Counter()
    kind, linked, at = OTHER, 0, 0

    def flush():
        nonlocal parts, linked
        if text := " ".join("".join(parts).split()):
            blocks.append((kind, text.count(" ") + 1, linked, text))
        parts, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text and not counts["hidden"]:
            parts.append(text := unescape(text) if "&" in text else text)
            linked += len(text.split()) if counts["a"] else 0

    def close(names: set[str], within: set[str] = frozenset()):
        """End the innermost open element with one of the names, and all inside it."""
        nonlocal kind
        last = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in names or open_tags[i][0] in within), None)
        if last is not None and open_tags[last][0] in names:
            while len(open_tags) > last:
                name, kind = open_tags.pop()
                counts[name] -= 1
                counts["hidden"] -= name in HIDDEN

    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        if not (tag := found[2]):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if not found[1]:
            if counts["p"] and tag in ENDS_PARAGRAPH:
                close({"p"}, {"table", "td", "th", "button", "object"})
            if tag in ENDS_SIBLING and any(counts[name] for name in ENDS_SIBLING[tag][0]):
                close(*ENDS_SIBLING[tag])
        if found[1]:
            if counts[tag]:
                close({tag})
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag == "body":
                counts["hidden"] = 0
            open_tags.append((tag, kind))
            counts[tag] += 1
            counts["hidden"] += tag in HIDDEN
            if tag not in ("b", "i", "em", "strong"):
                inner = _kind(tag, found[3], kind)
                if inner != kind:
                    flush()
                kind = inner
    add(html[at:])
    flush()
    return blocks


def block_features(blocks: list[tuple]) -> list[tuple[float, ...]]:
    """Kind, word count and link density of each block, and the last two of both neighbours."""
    own = [(0, 0.0), *((words, min(1.0, linked / words)) for _, words, linked, *_ in blocks), (0, 0.0)]
    return [(block[0], *own[i + 1], *own[i], *own[i + 2]) for i, block in enumerate(blocks)]


def train_tree(spark: SparkSession, pages: list[list[tuple]] = LABELLED_PAGES):
    """Fit the tree on labelled pages; returns nested (feature, threshold, low, high) or a leaf's label."""
    rows = [(float(block[3]), Vectors.dense(x)) for page in pages for block, x in zip(page, block_features(page))]
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1))

    def read(node):
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        return (node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(model._java_obj.rootNode())


def is_main(tree, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(html: str | None, tree) -> str:
    blocks = text_blocks(html or "")
    return " ".join(block[3] for block, x in zip(blocks, block_features(blocks)) if is_main(tree, x))


def extract_main_text(pages: DataFrame, tree=None) -> DataFrame:
    """page_id, url, text and n_chars of each page, from its whole html.

    Blocks are joined in page order by one space; white space inside a block becomes one
    space. A page that is null, empty or has no article gives an empty text. Broken markup is
    read as browsers do: an element ends with the one around it. Repeated pages give repeated
    results, and very long ones are read whole. Other columns are ignored.
    """
    tree = train_tree(pages.sparkSession) if tree is None else tree

    def run(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(html.decode("utf-8", "replace") if html else None, tree)
                     for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    source = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    return source.mapInArrow(run, source.select("page_id", "url").schema.add("text", "string").add("n_chars", "long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
