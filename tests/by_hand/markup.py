"""A minimal DOM built on the standard library's HTML parser, with brute-force CSS selection."""

import re
from html.parser import HTMLParser

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, name, attributes, parent):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    def descendants(self):
        for child in self.children():
            yield child
            yield from child.descendants()

    def pieces(self):
        texts_per_node = [
            [node.strip()] if isinstance(node, str) else node.pieces()
            for node in self.content
        ]
        return [text for texts in texts_per_node for text in texts if text]

    def select(self, selector):
        tokens = selector.split()
        return [element for element in self.descendants() if element.matches(tokens)]

    def first(self, selector):
        return next(iter(self.select(selector)), None)

    def text_at(self, selector):
        element = self.first(selector)
        return element and "".join(element.pieces())

    def matches(self, tokens):
        *ancestor_tokens, compound_selector = tokens
        if self.parent is None or not all(
            map(self._has, re.findall(r"\[.*?\]|[.#:]?[^.#:\[]+", compound_selector))
        ):
            return False
        if not ancestor_tokens:
            return True
        if ancestor_tokens[-1] == ">":
            return self.parent.matches(ancestor_tokens[:-1])
        ancestor = self.parent
        while ancestor and not ancestor.matches(ancestor_tokens):
            ancestor = ancestor.parent
        return ancestor is not None

    def _has(self, selector):
        if selector.startswith("."):
            return selector[1:] in self.attributes.get("class", "").split()
        if selector.startswith("#"):
            return selector[1:] == self.attributes.get("id")
        if selector.startswith(":"):
            return f":nth-child({self.parent.children().index(self) + 1})" == selector
        if selector.startswith("["):
            name, equals, value = selector[1:-1].partition("=")
            return (
                self.attributes.get(name) == value.strip("'")
                if equals
                else name in self.attributes
            )
        return selector in (self.name, "*")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element(None, {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.open
        )
        self.open.content.append(element)
        if tag not in VOID_ELEMENTS:
            self.open = element

    def handle_endtag(self, tag):
        element = self.open
        while element and element.name != tag:
            element = element.parent
        if element:
            self.open = element.parent
        self.open.content.append("")

    def handle_comment(self, data):
        self.open.content.append("")

    def handle_data(self, data):
        if self.open.name in ("script", "style"):
            return
        if self.open.content and isinstance(self.open.content[-1], str):
            data = self.open.content.pop() + data
        self.open.content.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
