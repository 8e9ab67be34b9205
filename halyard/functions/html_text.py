"""Title and paragraph text of a stored web page.

A per-page helper over the standard library's HTML tokenizer, with the
HTML standard's rules that decide which element a text node falls in: a
``p`` is closed by the start of a block-level element or another ``p``
and by the end of an element that contains it, void elements have no
content, script, style and comment content is never text, and character
references are decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr", "param", "keygen"}
# start tags that close an open p element
CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
            "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
            "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p",
            "pre", "section", "summary", "table", "ul", "li", "dd", "dt", "plaintext",
            "listing", "xmp"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
RAW = {"script", "style", "template", "noscript", "textarea", "title"}


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []  # [tag, id]
        self.next_id = 0
        self.first_h1 = None
        self.first_article = None
        self.paragraphs: list[dict] = []  # {"id", "in_article", "texts"}
        self.by_id: dict[int, dict] = {}
        self.title: list[str] = []

    def _open(self, tag):
        self.next_id += 1
        self.stack.append([tag, self.next_id])
        return self.next_id

    def _has(self, tag):
        return any(t == tag for t, _ in self.stack)

    def _close_p(self):
        while self._has("p"):
            t, _ = self.stack.pop()
            if t == "p":
                break

    def _pop_until(self, tag):
        while self.stack:
            t, _ = self.stack.pop()
            if t == tag:
                break

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack and self.stack[-1][0] in HEADINGS:
            self.stack.pop()
        if tag == "li":
            self._close_item({"li"})
        if tag in ("dd", "dt"):
            self._close_item({"dd", "dt"})
        if tag in VOID:
            return
        k = self._open(tag)
        if tag == "h1" and self.first_h1 is None:
            self.first_h1 = k
        if tag == "article" and self.first_article is None:
            self.first_article = k
        if tag == "p":
            in_article = self.first_article is not None and any(
                i == self.first_article for _, i in self.stack)
            p = {"id": k, "in_article": in_article, "texts": []}
            self.paragraphs.append(p)
            self.by_id[k] = p

    def _close_item(self, tags):
        """Close the open list item, unless it lies outside another block."""
        for tag, _ in reversed(self.stack):
            if tag in tags:
                self._pop_until(tag)
            if tag in tags or tag in CLOSES_P - {"address", "div", "p"}:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag == "p" and not self._has("p"):
            # a stray </p> makes an empty paragraph
            k = self._open("p")
            p = {"id": k, "in_article": False, "texts": []}
            self.paragraphs.append(p)
            self.by_id[k] = p
        if tag == "li":
            self._close_item({"li"})
        elif self._has(tag):
            inner = [t for t, _ in self.stack[::-1]]
            # an inline element ends without the blocks inside it
            if tag in CLOSES_P or not CLOSES_P & set(inner[:inner.index(tag)]):
                self._pop_until(tag)

    def handle_data(self, data):
        if any(t in RAW for t, _ in self.stack):
            return
        text = data.strip()
        if not text:
            return
        ids = [i for _, i in self.stack]
        if self.first_h1 is not None and self.first_h1 in ids:
            self.title.append(text)
        for t, i in reversed(self.stack):
            if t == "p":
                self.by_id[i]["texts"].append(text)
                break


def extract_article(html: str | None) -> tuple[str, str, int] | None:
    """(title, text, paragraphs) of a page, or None when it has no h1 or
    cannot be read."""
    if html is None:
        return None
    page = _Page()
    try:
        page.feed(html)
        page.close()
    except Exception:  # unreadable markup: the page is skipped
        return None
    if page.first_h1 is None:
        return None
    scope = ([p for p in page.paragraphs if p["in_article"]]
             if page.first_article is not None else page.paragraphs)
    paras = ["".join(p["texts"]) for p in scope]
    paras = [p for p in paras if p]
    return "".join(page.title), " ".join(paras), len(paras)
