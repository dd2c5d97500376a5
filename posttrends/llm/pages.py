"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams over a page and gives lines of text, one
for each block element, with the number of tags around them. Lines inside
menus, footers, forms and the like, or in elements whose class or id names such
a part, are left out. The logarithms of the ratios of text to tags are smoothed
with a Gaussian kernel and split into two clusters; without logarithms, short
paragraphs would be set against long ones. The upper cluster shows where the
content lies. If most of it is in ``article`` or ``main`` elements, the main text
is all of those that hold content; otherwise it is the smallest element around
all content. Either way all lines in there count, also short ones. Null and
empty pages and pages without text give an empty text. Broken markup is read as
HTML reads it and never raises. An existing column with the output's name is
replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.store import read

# Elements that never hold main text, and elements that begin a line.
ASIDE = set("aside button canvas dialog footer form head iframe math menu nav noscript object script select style "
            "svg template textarea title".split())
BLOCK = set("address article blockquote body caption dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
            "hr li main ol p pre section table tbody td tfoot th thead tr ul".split()) | ASIDE
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = {"html", "body", "article", "main", "section", "div", "td", "blockquote"}
# Words in a class or id that name a part beside the main text.
PARTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|"
                   r"navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*|"
                   r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
ADVERTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo|sponsor\w*)(?:$|[\s_-])", re.I)  # also inside a line
# End tags that may be missing: what starts ends an open paragraph, or an open
# element of the first set unless one of the second lies between.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TABLE_PARTS = {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
SCOPES = {"button", "caption", "object", "table", "td", "template", "th"}
ENDS_PARAGRAPH = BLOCK - TABLE_PARTS - set("body button canvas head iframe math noscript object script select style svg "
                                           "template textarea title".split())
ENDS_OTHERS = {
    "li": ({"li"}, SCOPES | {"ol", "ul"}), "dt": ({"dt", "dd"}, SCOPES | {"dl"}), "dd": ({"dt", "dd"}, SCOPES | {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"}), "body": ({"head"}, set()),
}
# A form hides its fields and labels, but not an article in it.
SHOWN, FORM, HIDDEN = range(3)
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2)


class Lines(HTMLParser):
    """Lines of text with the number of tags before them, the region they stand
    in and the outermost ``article`` or ``main`` element around them, or 0.

    Regions are numbered as they open, so those inside region ``r`` have the
    numbers from ``r`` to ``last[r]``; ``outer[r]`` is the region around it. An
    element without an end tag ends where HTML ends it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, int, int]] = [("", 0, SHOWN, 0)]  # name, region, SHOWN to HIDDEN, article
        self.names: Counter[str] = Counter()
        self.outer, self.last = [0], [0]
        self.text: list[str] = []
        self.tags, self.skipped = 0, False

    def close(self) -> None:
        super().close()
        self.end_line()
        self.end_elements(1)
        self.last[0] = len(self.last) - 1

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, region, _, article = self.open[-1]
            self.lines.append((text, max(1, self.tags), region, article))
        if text or self.skipped:
            self.tags = 0
        self.text, self.skipped = [], False

    def end_elements(self, at: int) -> None:
        while len(self.open) > at:
            name, region, _, _ = self.open.pop()
            self.names[name] -= 1
            if region > self.open[-1][1]:
                self.last[region] = len(self.last) - 1

    def end_nearest(self, names: set[str], within: set[str]) -> None:
        """End the innermost of the open elements ``names``, and all in it,
        unless an element of ``within`` lies between."""
        if any(self.names[name] > 0 for name in names):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in names:
                    return self.end_elements(at)
                if self.open[at][0] in within:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.end_nearest({"p"}, SCOPES)
        if tag in ENDS_OTHERS:
            self.end_nearest(*ENDS_OTHERS[tag])
        _, region, hidden, article = self.open[-1]
        parts = PARTS if tag in BLOCK else ADVERTS
        named = any(value and parts.search(value) for name, value in attrs if name in ("class", "id", "role"))
        if tag in ("article", "main"):
            hidden = SHOWN if hidden == FORM else hidden
        elif tag == "form":
            hidden = max(hidden, HIDDEN if named else FORM)
        elif tag in ASIDE or tag == "header" and not article or named and tag not in ("html", "body"):
            hidden = HIDDEN
        if tag in REGIONS:
            self.outer.append(region)
            self.last.append(0)
            region = len(self.last) - 1
        self.open.append((tag, region, hidden, article or (region if tag in ("article", "main") else 0)))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        if tag in HEADINGS:
            self.end_nearest(HEADINGS, SCOPES)
        elif tag not in ("html", "body"):  # what follows them still belongs to the page
            self.end_nearest({tag}, {"table"} if tag in TABLE_PARTS else SCOPES if tag in BLOCK else BLOCK)

    def handle_data(self, data: str) -> None:
        if self.open[-1][2] == SHOWN:
            self.text.append(data)
        elif data.strip():
            self.skipped = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...>`` is a comment in HTML, whatever it holds."""
        return self.parse_bogus_comment(i, report)


def threshold(values: np.ndarray) -> float:
    """The middle between the centres of two clusters."""
    low, high = values.min(), values.max()
    while low < high:
        upper = values > (low + high) / 2
        centres = values[~upper].mean(), values[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    return (low + high) / 2


def main_text(html: str | None) -> str:
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    ratio = np.log1p([len(text) / tags for text, tags, _, _ in parser.lines])
    weight = np.convolve(np.ones(len(ratio)), KERNEL)[2:-2]
    smooth = np.convolve(ratio, KERNEL)[2:-2] / weight
    content = [line for line, upper in zip(parser.lines, smooth >= threshold(smooth)) if upper]
    articles = {article for _, _, _, article in content if article}
    if 2 * sum(len(text) for text, _, _, article in content if article) >= sum(len(text) for text, _, _, _ in content):
        return "\n".join(text for text, _, _, article in parser.lines if article in articles)
    around, end = min(region for _, _, region, _ in content), max(region for _, _, region, _ in content)
    while parser.last[around] < end:
        around = parser.outer[around]
    return "\n".join(text for text, _, region, _ in parser.lines if around <= region <= parser.last[around])


def extracted(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with a column of each page's main text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(text_col, extract(F.coalesce(html_col, F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extracted(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
