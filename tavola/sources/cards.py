"""Extraction of listing cards from stored search-result pages.

Pages are parsed inside Spark tasks with the standard library's HTML parser
(``mapInPandas`` over Arrow batches of ``page_id, html``), so the work is
spread over the cluster like any other scan.  The parser keeps a stack of
open elements and closes every element still open inside a closing tag, which
makes unclosed ``<p>`` tags harmless; text inside ``<script>`` and ``<style>``
is ignored; markup outside a card never creates or alters a card.

The row function is built by a factory so it carries no reference to this
package and workers need nothing but the standard library and pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import bound_batches
from tavola.sources.publish import log_version, new_version, read_every, version_path

# Class of the element that marks one rental card.
CARD_CLASS = "listing-search-item--for-rent"
# Output field -> class of the element whose text it takes (the first such element in the card).
FIELD_CLASSES = {
    "title": "listing-search-item__link--title",
    "zipcode": "listing-search-item__sub-title",
    "price": "listing-search-item__price",
    "area": "illustrated-features__item--surface-area",
    "room": "illustrated-features__item--number-of-rooms",
    "interior": "illustrated-features__item--interior",
}
# interior keeps its raw text and has this default when the card has no such element.
INTERIOR_DEFAULT = "Not Mentioned"

CARD_SCHEMA = (
    "page_id bigint, card_pos int, title string, zipcode string, price string, "
    "area string, room string, interior string"
)


def card_extractor(card_tag: str = "section", card_class: str = CARD_CLASS, fields: dict | None = None,
                   raw_fields: tuple = ("interior",), defaults: dict | None = None):
    """Build the ``mapInPandas`` function turning (page_id, html) batches into card rows."""
    fields = dict(fields or FIELD_CLASSES)
    defaults = dict(defaults or {"interior": INTERIOR_DEFAULT})
    raw_fields = tuple(raw_fields)

    def extract(batches):
        from html.parser import HTMLParser

        import pandas as pd

        void = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                "source", "track", "wbr"}
        names = list(fields)

        class Cards(HTMLParser):
            def __init__(self):
                super().__init__(convert_charrefs=True)
                self.stack = []      # open element tags
                self.cards = []      # finished cards (dicts)
                self.card = None     # fields of the open card
                self.card_depth = None
                self.open_fields = {}  # field -> stack depth of its element
                self.parts = {}

            def handle_starttag(self, tag, attrs):
                classes = set()
                for k, v in attrs:
                    if k == "class" and v:
                        classes.update(v.split())
                if tag in void:
                    return
                starts_card = tag == card_tag and card_class in classes
                if starts_card and self.card is not None:
                    self._close_from(self.card_depth)
                elif tag == "li":
                    lists = [i for i, open_tag in enumerate(self.stack) if open_tag in ("li", "ul", "ol")]
                    if lists and self.stack[lists[-1]] == "li":
                        self._close_from(lists[-1] + 1)
                self.stack.append(tag)
                depth = len(self.stack)
                if self.card is None:
                    if starts_card:
                        self.card, self.card_depth = {}, depth
                        self.open_fields, self.parts = {}, {}
                    return
                for name in names:
                    if fields[name] in classes and name not in self.card and name not in self.open_fields:
                        self.open_fields[name] = depth
                        self.parts[name] = []

            def handle_startendtag(self, tag, attrs):
                if tag not in void:
                    self.handle_starttag(tag, attrs)
                    self.handle_endtag(tag)

            def handle_endtag(self, tag):
                if tag not in self.stack:
                    return
                while self.stack:
                    top = self.stack.pop()
                    self._closed(len(self.stack) + 1)
                    if top == tag:
                        break

            def _close_from(self, depth):
                """End the open element at ``depth`` and all within it, whose end tags are missing."""
                while len(self.stack) >= depth:
                    self.stack.pop()
                    self._closed(len(self.stack) + 1)

            def _closed(self, depth):
                if self.card is None:
                    return
                for name, d in list(self.open_fields.items()):
                    if d == depth:
                        self.card[name] = "".join(self.parts.pop(name))
                        del self.open_fields[name]
                if depth == self.card_depth:
                    self.cards.append(self.card)
                    self.card, self.card_depth, self.open_fields, self.parts = None, None, {}, {}

            def handle_data(self, data):
                if self.card is None or not self.open_fields:
                    return
                if self.stack and self.stack[-1] in ("script", "style"):
                    return
                for name in self.open_fields:
                    self.parts[name].append(data)

            def finish(self):
                self.close()
                while self.stack:
                    self.stack.pop()
                    self._closed(len(self.stack) + 1)
                return self.cards

        for batch in batches:
            out = {"page_id": [], "card_pos": [], **{n: [] for n in names}}
            for page_id, html in zip(batch["page_id"], batch["html"]):
                if html is None:
                    continue
                parser = Cards()
                parser.feed(html)
                for pos, card in enumerate(parser.finish(), start=1):
                    out["page_id"].append(int(page_id))
                    out["card_pos"].append(pos)
                    for n in names:
                        v = card.get(n)
                        if v is None:
                            v = defaults.get(n)
                        elif n not in raw_fields:
                            v = v.strip()
                        out[n].append(v)
            if out["page_id"]:
                yield pd.DataFrame(out, columns=["page_id", "card_pos", *names])

    return extract


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per listing card of ``pages`` (``page_id``, ``html``), in document order.

    Parsing is the costly step, so pages stored in fewer partitions than the
    cluster has cores (one large file, say) are spread out first.  Tasks hold a
    few megabytes of pages at a time.
    """
    bound_batches(pages)
    src = pages.select("page_id", "html")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        src = src.repartition(cores, "page_id")
    return src.mapInPandas(card_extractor(), CARD_SCHEMA)


def parsed_cards(pages: DataFrame, location: str) -> DataFrame:
    """The cards of ``pages``, a table of files, each of which is parsed once.

    ``location`` keeps the cards and a record of the pages behind them.  A run
    parses only files that are new or have changed since, without reading the
    others' pages; then it logs its cards.  What a stopped run leaves is not
    logged and is parsed again.  Cards of pages that are gone are not returned.
    """
    spark = pages.sparkSession
    key = ["page_id", "file", "modified"]
    stored = pages.select("page_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    files = stored.select("file", "modified").distinct()
    record = read_every(spark, location, "pages")
    if record is not None:
        files = files.join(record.select("file", "modified").distinct(), ["file", "modified"], "left_anti")
    # One row for each new file; Spark lists the table's files in the driver anyway.
    new = [row["file"] for row in files.collect()]
    if new:
        version = new_version()
        folder = version_path(location, version)
        stored.filter(F.col("file").isin(new)).write.parquet(f"{folder}/pages")
        extract_cards(pages.filter(F.col("_metadata.file_path").isin(new))).write.parquet(f"{folder}/cards")
        log_version(spark, location, version)
        record = read_every(spark, location, "pages")
    if record is None:
        return extract_cards(pages)
    # Two runs at a time may both have parsed a page; the first one's cards count.
    current = record.groupBy(*key).agg(F.min("v").alias("v")).join(stored, key, "left_semi").select("page_id", "v")
    return read_every(spark, location, "cards").join(current, ["page_id", "v"], "left_semi").drop("v")
