"""Lenient HTML tokenizer and selector matcher; the only per-row Python in the daily pipeline.

An end tag closes the nearest open element with the same name and all of its open descendants.
Unmatched end tags are ignored, start tags never close an element implicitly, and the contents of
comments, scripts and styles yield no elements or text.
"""

import re
from collections import defaultdict
from functools import cached_property
from html import unescape

from leaselake.functions.text import WHITESPACE_CHARS

# The HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
# Splitting on this puts text at even indices. Odd indices hold a tag, or None for a comment, a
# declaration or a truncated tag. A script or style element is consumed as a single token.
_MARKUP = re.compile(
    rf"""<(?:(?=(/?[a-z]{_TAG_BODY_PATTERN})>)
             (?:script(?=[\s>/]).*?(?:</script\s*>|\Z) | style(?=[\s>/]).*?(?:</style\s*>|\Z) | \1>)
           |!--.*?(?:-->|\Z)
           |/?[a-z].*
           |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"(/?)([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_WORD = re.compile(r"[\w-]+")

_CONDITION = re.compile(
    r"""(?P<name>[\w-]+|\*) | \.(?P<class_name>[\w-]+) | \#(?P<id>[\w-]+)
        | \[(?P<attribute>[\w-]+)(?:=(?P<quote>['"]?)(?P<value>.*?)(?P=quote))?\]
        | :nth-child\((?P<nth>[0-9]+)\) | (?P<combinator>\s*>\s*|\s+) | (?P<unsupported>.)""",
    re.VERBOSE,
)

# Sites repeat the same few tags, so short ones are parsed once and cached. Total length is capped
# because each page adds unique tags, such as links, and a tag takes many times its length in memory.
_TAG_CACHE_MAX_TOTAL_LENGTH = 400_000
_MAX_CACHED_TAG_LENGTH = 500


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits; they aren't valid code points anyway.
    return unescape(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))


class Tag:
    """A parsed start or end tag. `traits` holds every feature that a selector can match on."""

    def __init__(self, source: str):
        name_match = _TAG_NAME.match(source)
        self.is_end = bool(name_match[1])
        self.name = name_match[2].lower()
        self.attributes = {}
        for name, *values in _ATTRIBUTE.findall(source, name_match.end()):
            # Decode only terminated entities, or '?a=1&copy=2' would lose its second parameter.
            value = _ENTITY.sub(
                lambda entity: _decode_entities(entity[0]), "".join(values)
            )
            self.attributes.setdefault(name.lower(), value)
        is_self_closing = self.attributes.pop("/", None) is not None
        self.is_empty = (
            is_self_closing
            or self.name in VOID_ELEMENTS
            or self.name in ("script", "style")
        )
        self.classes = _CLASS_NAME.findall(self.attributes.get("class", ""))
        self.traits = {"*", self.name, *self.attributes.items()}
        self.traits.update(f".{name}" for name in self.classes)
        self.traits.update((name, None) for name in self.attributes)

    @cached_property
    def step(self) -> str:
        """A compound selector for this tag, using its id or else its classes and data attributes."""
        name = self.name if _WORD.fullmatch(self.name) else "*"
        if _WORD.fullmatch(self.attributes.get("id", "")):
            return f"{name}#{self.attributes['id']}"
        qualifiers = [
            f".{class_name}"
            for class_name in self.classes
            if _WORD.fullmatch(class_name)
        ]
        qualifiers += [
            f"[{key}='{value}']"
            for key, value in self.attributes.items()
            if key.startswith("data-") and _WORD.fullmatch(key + value)
        ]
        return name + "".join(qualifiers)


def _parse_selector(selector: str) -> list[dict]:
    """Parse a selector into steps, one per compound selector, outermost first."""
    steps = [{"traits": set(), "nth": None, "is_child": False}]
    for part in _CONDITION.finditer(selector.strip()):
        if part["unsupported"]:
            raise ValueError(f"unsupported syntax {part[0]!r} in selector {selector!r}")
        if part["combinator"]:
            steps.append({"traits": set(), "nth": None, "is_child": ">" in part[0]})
        elif part["nth"]:
            steps[-1]["nth"] = int(part["nth"])
        elif part["attribute"]:
            steps[-1]["traits"].add((part["attribute"].lower(), part["value"]))
        elif part["id"]:
            steps[-1]["traits"].add(("id", part["id"]))
        else:
            steps[-1]["traits"].add(part[0] if part["class_name"] else part[0].lower())
    if any(not step["traits"] and step["nth"] is None for step in steps):
        raise ValueError(f"incomplete selector {selector!r}")
    return steps


class SelectorMatcher:
    """Match multiple selectors in a single pass over a page.

    Each selector step is assigned a bit. Each open element holds a bitmask of the steps its children
    may match, so an element costs a few integer operations regardless of the number of selectors.
    Selectors in `first_only` are disabled after their first match.
    """

    def __init__(self, selectors, first_only=()):
        self.steps, self.selector_ending_at = {}, {}
        self.first_steps = self.at_any_depth = 0
        self.at_position = defaultdict(int)
        self.known_tags, self.known_length = {}, 0
        selectors = dict.fromkeys(selectors, True)
        self.finds_every_element = selectors.pop("*", False)
        for selector in selectors:
            first_bit = 1 << len(self.steps)
            self.first_steps |= first_bit
            for step in _parse_selector(selector):
                bit = 1 << len(self.steps)
                self.steps[bit] = step["traits"]
                self.at_any_depth |= 0 if step["is_child"] else bit
                self.at_position[step["nth"]] |= bit
            disable_mask = 2 * bit - first_bit if selector in first_only else 0
            self.selector_ending_at[bit] = selector, ~disable_mask
        self.at_any_position = self.at_position.pop(None, 0)
        self.last_steps = sum(self.selector_ending_at)

    def _learn(self, source: str) -> tuple[Tag, str, int]:
        if self.known_length >= _TAG_CACHE_MAX_TOTAL_LENGTH:
            self.known_tags.clear()
            self.known_length = 0
        tag = Tag(source)
        tag_mask = sum(
            bit for bit, traits in self.steps.items() if traits <= tag.traits
        )
        if len(source) <= _MAX_CACHED_TAG_LENGTH:
            self.known_tags[source] = tag, tag.name, tag_mask
            self.known_length += len(source)
        return tag, tag.name, tag_mask

    def find(self, html: str) -> tuple[list, dict[str, list]]:
        """Return the page's tokens and each selector's matches in document order.

        A match is [start token index, end token index, tag, position among its siblings].
        """
        tokens = _MARKUP.split(html)
        matches_by_selector = defaultdict(list)
        get_cached_tag = self.known_tags.get
        descendant_mask = self.at_any_depth
        all_elements = matches_by_selector["*"] if self.finds_every_element else None
        active_mask = -1
        stack, open_counts = [], defaultdict(int)
        # State of the innermost open element; `stack` holds the same four values for its ancestors.
        current_name = None
        allowed_mask = self.first_steps
        child_count = 0
        match = None
        for index in range(1, len(tokens), 2):
            if not (source := tokens[index]):
                continue
            tag, name, tag_mask = get_cached_tag(source) or self._learn(source)
            if tag.is_end:
                closed_name = None if open_counts[name] else name
                while closed_name != name:
                    closed_name = current_name
                    open_counts[closed_name] -= 1
                    if match:
                        match[1] = index
                    current_name, allowed_mask, child_count, match = stack.pop()
                continue
            child_count += 1
            element = None
            if matched_mask := tag_mask & active_mask & allowed_mask:
                matched_mask &= self.at_any_position | self.at_position.get(
                    child_count, 0
                )
                element = [
                    index,
                    index if tag.is_empty else len(tokens),
                    tag,
                    child_count,
                ]
                completed_mask = matched_mask & self.last_steps
                while completed_mask:
                    selector, keep_mask = self.selector_ending_at[
                        completed_mask & -completed_mask
                    ]
                    matches_by_selector[selector].append(element)
                    active_mask &= keep_mask
                    completed_mask &= completed_mask - 1
            if all_elements is not None:
                element = element or [
                    index,
                    index if tag.is_empty else len(tokens),
                    tag,
                    child_count,
                ]
                all_elements.append(element)
            if not tag.is_empty:
                stack.append((current_name, allowed_mask, child_count, match))
                open_counts[name] += 1
                current_name = name
                child_count = 0
                match = element
                allowed_mask = (allowed_mask & descendant_mask) | (matched_mask << 1)
        return tokens, matches_by_selector


def extract_text_runs(tokens: list) -> list[str]:
    """Return all of a page's text runs, including empty ones, entity-decoded and stripped."""
    return _normalize_text_runs(tokens[::2])


def extract_text_fragments(tokens: list, match: list) -> list[str]:
    """Return the non-empty text runs inside a match, entity-decoded and stripped."""
    runs = filter(None, tokens[match[0] + 1 : match[1] : 2])
    return list(filter(None, _normalize_text_runs(runs)))


def _normalize_text_runs(runs) -> list[str]:
    return [
        (_decode_entities(run) if "&" in run else run).strip(WHITESPACE_CHARS)
        for run in runs
    ]
