"""Captured HTML pages -> one row per element, through ``mapInArrow``.

Each page is parsed leniently by the standard library's ``html.parser`` (tags and attribute
names lower-cased, entities decoded, void and unclosed tags tolerated). Every element becomes a
row with its document position, the position of its last descendant, the positions and tags of
its ancestors and its full decoded text, so that everything else (containment, siblings, first
match inside a list) is ordinary DataFrame work keyed by ``(url, pos)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

ELEMENT_SCHEMA = (
    "url STRING, fetched_at TIMESTAMP, pos INT, end_pos INT, parent_pos INT, path ARRAY<INT>, "
    "path_tags ARRAY<STRING>, tag STRING, attrs MAP<STRING, STRING>, text STRING"
)

# Elements that never have content (HTML void elements).
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"])
# An open element of the key's kind is closed implicitly when one of the listed tags starts.
IMPLIED_END = {"li": {"li"}, "p": {"p", "ul", "ol", "table", "div", "h1", "h2", "h3", "h4", "h5", "h6"},
               "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Containers that stop the implicit closing search.
SCOPE_TAGS = frozenset(["ul", "ol", "table", "div", "body", "html"])

_ARROW_SCHEMA = pa.schema([
    ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("pos", pa.int32()),
    ("end_pos", pa.int32()), ("parent_pos", pa.int32()), ("path", pa.list_(pa.int32())),
    ("path_tags", pa.list_(pa.string())), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
])


class _ElementCollector(HTMLParser):
    """Tracks open elements on a stack and records each element when it closes."""

    def __init__(self, keep: frozenset | None, with_attr: str | None = None):
        super().__init__(convert_charrefs=True)
        self.keep = keep
        self.with_attr = with_attr
        self.stack: list[dict] = []
        self.chunks: list[str] = []
        self.done: list[dict] = []
        self.count = 0

    def _open(self, tag, attrs):
        el = {"pos": self.count, "tag": tag, "attrs": [(k, v) for k, v in attrs],
              "path": [e["pos"] for e in self.stack], "path_tags": [e["tag"] for e in self.stack],
              "text_start": len(self.chunks)}
        self.count += 1
        return el

    def _close(self, el):
        el["end_pos"] = self.count - 1
        wanted = self.keep is None or el["tag"] in self.keep
        if wanted and self.with_attr is not None:
            wanted = any(k == self.with_attr for k, _ in el["attrs"])
        if wanted:
            el["text"] = "".join(self.chunks[el["text_start"]:])
            self.done.append(el)

    def _implied_close(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i]["tag"]
            if tag in IMPLIED_END.get(open_tag, ()):
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return
            if open_tag in SCOPE_TAGS:
                return

    def handle_starttag(self, tag, attrs):
        self._implied_close(tag)
        el = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close(el)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._implied_close(tag)
        self._close(self._open(tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        self.chunks.append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        self.done.sort(key=lambda e: e["pos"])
        return self.done


def _first_of_each(attrs: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for k, v in attrs:
        if k is not None and k not in seen:
            seen.add(k)
            out.append((k, v))
    return out


def parse_page(html: str, keep: frozenset | None = None, with_attr: str | None = None) -> list[dict]:
    """Elements of one page in document order (only tags in ``keep``, and only elements carrying
    the attribute ``with_attr``, when given)."""
    collector = _ElementCollector(keep, with_attr)
    collector.feed(html)
    return collector.finish()


def _elements_of_batches(batches: Iterator[pa.RecordBatch], keep: frozenset | None,
                         flush_rows: int, with_attr: str | None = None) -> Iterator[pa.RecordBatch]:
    cols = {name: [] for name in _ARROW_SCHEMA.names}

    def flush():
        arrays = [pa.array(cols[f.name], type=f.type) for f in _ARROW_SCHEMA]
        for v in cols.values():
            v.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)

    for batch in batches:
        data = batch.to_pydict()
        for url, fetched_at, html in zip(data["url"], data["fetched_at"], data["html"]):
            if html is None:
                continue
            for el in parse_page(html, keep, with_attr):
                cols["url"].append(url)
                cols["fetched_at"].append(fetched_at)
                cols["pos"].append(el["pos"])
                cols["end_pos"].append(el["end_pos"])
                cols["parent_pos"].append(el["path"][-1] if el["path"] else None)
                cols["path"].append(el["path"])
                cols["path_tags"].append(el["path_tags"])
                cols["tag"].append(el["tag"])
                cols["attrs"].append(_first_of_each(el["attrs"]))
                cols["text"].append(el["text"])
            if len(cols["url"]) >= flush_rows:
                yield flush()
    if cols["url"]:
        yield flush()


def page_elements(pages: DataFrame, tags: list[str] | None = None, flush_rows: int = 4096,
                  with_attr: str | None = None) -> DataFrame:
    """``pages(url, fetched_at, html)`` -> element rows (all tags, or only ``tags``; only elements
    carrying ``with_attr`` when given).

    Positions and ancestor paths always count every element, so they agree between calls with
    different filters. Attribute values are entity-decoded; a repeated attribute keeps the first.
    """
    keep = frozenset(tags) if tags else None

    def run(batches):
        return _elements_of_batches(batches, keep, flush_rows, with_attr)

    return pages.select("url", "fetched_at", "html").mapInArrow(run, ELEMENT_SCHEMA)
