"""Generate element locators that generalize to other pages with the same layout.

A locator resembles a CSS selector, such as `div.card ol > li:nth-child(3)`. It may also reference
the text preceding the element, as in `td after 'Street'`, which is robust to missing table rows.
A locator resolves to the first matching element on a page.
"""

import re
import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle

from leaselake.operators import markup
from leaselake.operators.page_columns import Extractor

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limits keep the work per element constant regardless of nesting depth.
_MAX_SCOPES_PER_ELEMENT = 8
_MAX_SELECTORS_PER_TAG = 6
# An element with more text fragments is a page section; the value is in one of its descendants.
_MAX_FRAGMENTS_PER_VALUE = 32
_MAX_LABEL_LENGTH = 30

_QUALIFIER_PATTERN = re.compile(r"[\w#-]{1,40}")
_DOCUMENT_TAGS = ("html", "head", "body")
_GENERIC_CONTAINER_TAGS = ("div", "span")
_STRING_LIST_TYPE = pa.list_(pa.string())


class LocatorExtractor(Extractor):
    """Extract each element's text fragments (`pieces`), `src` and the `locators` resolving to it.

    The CSS selectors in `default_selectors` also count as locators. Elements inside matches of
    `skip_selector` are excluded. If `allowed_locators` is given, generated locators are restricted
    to that set, and elements left without a locator are dropped.
    """

    arrow_type = pa.list_(
        pa.struct(
            {
                "pieces": _STRING_LIST_TYPE,
                "src": pa.string(),
                "locators": _STRING_LIST_TYPE,
            }
        )
    )

    def __init__(
        self,
        default_selectors: list[str],
        skip_selector: str,
        allowed_locators: set[str] | None = None,
    ):
        super().__init__("*")
        self.usual = default_selectors
        self.skip = skip_selector
        self.only = allowed_locators
        self.selectors += [*default_selectors, skip_selector]

    def take(self, matches, tokens, matches_by_selector):
        elements = [
            (
                markup.extract_text_fragments(tokens, first_match),
                first_match[2].attributes.get("src"),
                [selector],
            )
            for selector in self.usual
            for first_match in matches_by_selector[selector][:1]
        ]
        text_runs = markup.extract_text_runs(tokens)
        fragments = list(filter(None, text_runs))
        fragment_offsets = list(accumulate(map(bool, text_runs)))
        skipped_ranges = {
            start: end for start, end, _, _ in matches_by_selector[self.skip]
        }
        seen_locators, resume_at = set(self.usual), 0
        # Stack of open elements: (end token, parent selectors for children, scopes for descendants).
        stack = [(len(tokens), ["body"], [])]
        for start, end, tag, position in matches:
            resume_at = max(resume_at, skipped_ranges.get(start, 0))
            if start < resume_at or tag.name in _DOCUMENT_TAGS:
                continue
            while stack[-1][0] < start:
                stack.pop()
            _, parent_selectors, scopes = stack[-1]
            text_start, text_end, tag_selectors = (
                fragment_offsets[start // 2],
                fragment_offsets[end // 2],
                _tag_selectors(tag),
            )

            candidates = tag_selectors + [
                f"{parent} > {tag.name}:nth-child({position})"
                for parent in parent_selectors
            ]
            if text_start and len(fragments[text_start - 1]) <= _MAX_LABEL_LENGTH:
                candidates.append(f"{tag.name} after '{fragments[text_start - 1]}'")
            locators = {
                f"{scope} {candidate}" for scope in scopes for candidate in candidates
            }.union(candidates) - seen_locators
            if self.only is not None:
                locators &= self.only
            seen_locators |= locators
            if locators and text_end - text_start <= _MAX_FRAGMENTS_PER_VALUE:
                elements.append(
                    (
                        fragments[text_start:text_end],
                        tag.attributes.get("src"),
                        sorted(locators),
                    )
                )

            new_scopes = [
                selector
                for selector in tag_selectors
                if selector not in _GENERIC_CONTAINER_TAGS
            ]
            child_scopes = list(dict.fromkeys(new_scopes + scopes))[
                :_MAX_SCOPES_PER_ELEMENT
            ]
            stack.append(
                (end, [tag.name, f"{tag.name}:nth-child({position})"], child_scopes)
            )
        return elements


def _tag_selectors(tag: markup.Tag) -> list[str]:
    """Return the tag name alone and with each single qualifier, as any may vary between pages."""
    qualifiers = ["", *(f".{name}" for name in sorted(tag.classes))]
    qualifiers += [
        f"#{value}" if key == "id" else f"[{key}='{value}']"
        for key, value in tag.attributes.items()
        if key != "class" and _QUALIFIER_PATTERN.fullmatch(value)
    ]
    return [tag.name + qualifier for qualifier in qualifiers[:_MAX_SELECTORS_PER_TAG]]
