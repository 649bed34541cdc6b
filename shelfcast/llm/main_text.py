"""Main text of web pages, by classifying flat text blocks.

A page is cut into blocks at every tag that starts a new line; what stands in scripts,
styles and the like is no text.  Each block is described by its word count and link density,
those of the blocks before and after it, and what the elements around it say
of themselves (an article, a menu, a comment section).  A decision tree trained on a
small table of labelled blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.textops import pick
from shelfcast.session import join_path, ship_by_value

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|title|textarea|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
SPACE = re.compile(r"\s+")

#: Tags that stand inside a line; every other tag ends the block.
INLINE = frozenset("a abbr b bdi bdo br cite code del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that close themselves when another begins, and so never hold others.
LEAVES = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu fieldset label legend".split())
#: Words in class, id and role names of elements that are not main text.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside complementary footer masthead contentinfo cookie cookies "
    "consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup "
    "login comment comments commentlist respond disqus discussion reply replies related recommended share sharing "
    "social toolbar widget pagination pager search form disclaimer copyright".split())
MAIN_NAMES = frozenset("article main content post entry story".split())

#: Labelled blocks: ``+12`` is a block of 12 words of main text, ``-3`` one of 3 words that is not.
LABELLED = (
    "<nav><a>-1</a><ul><li><a>-1</a><li><a>-2</a></ul></nav><div class=ad>-9</div><article><h1>+8</h1><p>+40<p>+1<p>+90</article><footer>-7</footer>",
    "<header><h2>-3</h2><a>-2</a></header><main><h1>+6</h1><p>+55</p><p>+2</p><ul><li>+4<li>+7</ul><p>+31</p></main><aside><h3>-2</h3><p>-25</p></aside><footer><a>-2</a>-5</footer>",
    "<div class=cookie-notice>-22 <button>-1</button></div><article><header><h1>+9</h1></header><p>+60</p><div class=promo>-12</div><p>+33</p><p><a>+4</a></p></article><section id=comments><h3>-2</h3><p>-41</p><p>-18</p></section>",
    "<div id=menu><a>-1</a> <a>-1</a> <a>-2</a></div><div class=content><h1>+5</h1><p>+70</p><p>+3</p><blockquote>+20</blockquote></div><div class=sidebar><p>-30</p><a>-4</a></div><form>-6<label>-2</label></form>",
    # Nothing here tells by its name; menus may be long, paragraphs short, and a short line that leads to links is a footer.
    "<div><a>-2</a> <a>-1</a> <a>-1</a></div><div><h1>+7</h1><p>+45</p><p>+2</p><p>+12</p><p>+66</p></div><div>-4</div><div><a>-3</a> <a>-2</a></div>",
    "<table><tr><td><a>-1</a><td><a>-2</a><td><a>-1</a></table><p>+38</p><p>+1</p><p>+3</p><p>+24</p><div>-3</div><div><a>-2</a></div><div><a>-1</a></div>",
    "<div><a>-3</a></div><h2>+6</h2><p>+80</p><p>+15 <a>+2</a> 9</p><p>+4</p><p>+44</p><div>-5</div><div><a>-1</a></div><div><a>-2</a></div>",
    "<div><a>-9</a> <a>-7</a> <a>-12</a></div><div>+5</div><div>+31</div><div>+3</div><div>+1</div><div>+58</div><div><a>-14</a></div><div><a>-8</a></div>",
    "<ul><li><a>-4</a><li><a>-6</a><li><a>-2</a></ul><h1>+3</h1><p>+110</p><ul><li>+3<li>+2<li>+5</ul><p>+9 <a>+4</a></p><p>+21</p><ul><li><a>-11</a><li><a>-3</a></ul>",
    "<p>+19</p><p>+3</p><p>+2</p><p>+27 <a>+6</a></p>",
    "<p>+4</p><p>+2</p>",
    "<h1>+3</h1><p>+64</p><p>+1</p><div>-6</div><div><a>-2</a></div>",
    "<div><a>-22</a></div><p>+1</p><p>+5</p><div>-2 <a>-6</a></div>",
    "<article><h1>+4</h1><p>+1</p><p>+2</p></article><article class=comment><p>-35</p></article><aside>-50</aside><footer>-30</footer>",
    "<h3><a>-3</a></h3><article><p>+30</p><p>+6</p><p><a>+3</a></p><ul><li><a>+2</a><li><a>+1</a></ul></article>",
    "<nav><a>-1</a></nav><div class=post><h1><a>+7</a></h1><p>+1</p><p>+14</p><p>+3</p></div>",
    "<main><h1>+2</h1><p>+9</p></main>",
    "<article><p>+26</p></article><aside><a>-2</a><p>-60</p></aside>",
    "<form><main><p>+20</p><p>+5</p><p>+62</p></main></form><div class=newsletter><p>-28</p></div><div class=related><a>-6</a><p>-19</p></div>",
)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    hint: int  # 1 inside main text, -1 inside something else, 0 nothing known


def _hint(tag: str, attributes: str, around: int, in_form: bool) -> int:
    """What an element says of its content, given what the elements around it say."""
    names = {w for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()
             if not re.match(r"(?:has|with|no|without)[-_]", name) for w in re.split(r"[-_]+", name)}
    aside = tag in ASIDE_TAGS or bool(names & ASIDE_NAMES) or bool(HIDDEN.search(attributes))
    main = tag in ("article", "main") or bool(names & MAIN_NAMES)
    if tag in ("html", "body"):
        return around
    if around < 0 and not (in_form and tag in ("article", "main")):
        return -1
    if aside and not (tag in ("article", "main") and not names & ASIDE_NAMES) or (tag == "header" or "header" in names) and around <= 0:
        return -1
    return 1 if main else around


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order; references decoded, white space folded."""
    blocks: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_: list[tuple[str, int]] = []
    in_link, at = False, 0

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            linked = len(html.unescape(" ".join(links)).split()) if links else 0
            blocks.append(Block(text, len(text.split()), linked, open_[-1][1] if open_ else 0))
        parts.clear()
        links.clear()

    def take(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                links.append(text)

    for m in TOKEN.finditer(page):
        take(page[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                take(" ")
        elif tag:
            close()
            if m[2]:
                in_link = False
                place = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
                if place is not None:
                    del open_[place:]
            elif tag not in VOID:
                while tag in LEAVES and open_ and open_[-1][0] in LEAVES:
                    open_.pop()
                around = open_[-1][1] if open_ else 0
                in_form = around < 0 and next(t for t, h in open_ if h < 0) == "form"
                open_.append((tag, around if tag in LEAVES and not m[4] else _hint(tag, m[4], around, in_form)))
        elif m[1]:
            take(" ")
    take(page[at:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: hint, then word count and link density of itself, the one before and the one after."""
    if not blocks:
        return np.zeros((0, 7))
    own = np.array([[b.words, b.linked / b.words] for b in blocks], float)
    edge = np.zeros((1, 2))
    hint = np.array([[b.hint] for b in blocks], float)
    return np.hstack([hint, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | bool:
    """A binary decision tree: (feature, limit, tree up to the limit, tree above it), or a verdict."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)

    def impurity(limit: float, feature: int) -> float:
        low = x[:, feature] <= limit
        return sum(part.sum() * (1 - y[part].mean()) * y[part].mean() for part in (low, ~low))

    splits = [(impurity(limit, f), f, limit) for f in range(x.shape[1])
              for limit in (lambda v: (v[1:] + v[:-1]) / 2)(np.unique(x[:, f]))]
    if not splits:
        return bool(y.mean() >= 0.5)
    _, feature, limit = min(splits)
    low = x[:, feature] <= limit
    return feature, limit, fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def classify(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def labelled_tree(pages: tuple[str, ...] = LABELLED) -> tuple | bool:
    """The tree fitted to the table of labelled blocks."""
    features, labels = [], []
    for page in pages:
        blocks = text_blocks(re.sub(r"([+-])(\d+)", lambda m: m[1] + " ".join(["w"] * int(m[2])), page))
        features.append(block_features(blocks))
        labels += [b.text[0] == "+" for b in blocks]
    return fit_tree(np.vstack(features), np.array(labels))


def main_text(page: str, tree: tuple | bool) -> str:
    blocks = text_blocks(page)
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if classify(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks are joined by one newline.  A NULL or empty ``html``, or one without main text, gives an
    empty text; repeated rows are read one by one; an empty table gives no rows; other columns
    are ignored.
    """
    ship_by_value("shelfcast.llm")
    tree = labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pick(pages, "page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(join_path(tables_dir, "pages.parquet")))
