"""Extract columns from an HTML column using CSS selectors.

Selectors may use tag names, `.class`, `#id`, `[attribute]`, `[attribute='value']`,
`:nth-child(n)` and the descendant and child combinators. Python only finds the elements; casting,
flattening and all downstream processing use native Spark expressions.
"""

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from leaselake.functions.conversion import DECIMAL_PATTERN
from leaselake.operators import markup

# Pickle these two modules by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START_KEY = itemgetter(0)
_CONTENT_FIELDS = {"pieces": pa.list_(pa.string()), "src": pa.string()}
_DIGITS = re.compile("[0-9]+")
_DECIMAL = re.compile(DECIMAL_PATTERN)
# Caps an Arrow batch at 5 MB of HTML with Spark's default batch size of 10,000 rows.
_CHUNK_BYTES = 512
# A session may send far larger batches, and pages take several times their size once deserialized.
_CHUNKS_PER_BATCH = 2_000


class Extractor:
    """Base class for extracting a value from the elements that match a selector."""

    arrow_type: pa.DataType
    # Pass-through columns whose values for the page are passed to `take` as extra arguments.
    inputs: Sequence[str] = ()
    needs_all_matches = True

    def __init__(self, selector: str):
        self.selector = selector
        self.selectors = [selector]

    def take(self, matches: list, tokens: list, matches_by_selector: dict):
        """Return the extracted value, given the selector's matches and the page's tokens."""
        raise NotImplementedError


class CountExtractor(Extractor):
    """Count the matches."""

    arrow_type = pa.int64()

    def take(self, matches, tokens, matches_by_selector):
        return len(matches)


class TextExtractor(Extractor):
    """Extract the text fragments of the first match, or null if there is no match."""

    arrow_type = pa.list_(pa.string())

    def take(self, matches, tokens, matches_by_selector):
        return markup.extract_text_fragments(tokens, matches[0]) if matches else None


class AttributeExtractor(Extractor):
    """Extract an attribute from every match, with null where it is missing."""

    arrow_type = pa.list_(pa.string())

    def __init__(self, selector: str, attribute: str):
        super().__init__(selector)
        self.attribute = attribute

    def take(self, matches, tokens, matches_by_selector):
        return [tag.attributes.get(self.attribute) for _, _, tag, _ in matches]


class NestedExtractor(Extractor):
    """Extract one struct per match by applying child extractors to its descendants."""

    def __init__(self, selector: str, **extractors: Extractor):
        super().__init__(selector)
        self.picks = list(extractors.values())
        self.selectors += [
            child_selector
            for extractor in self.picks
            for child_selector in extractor.selectors
        ]
        self.arrow_type = pa.list_(
            pa.struct({name: e.arrow_type for name, e in extractors.items()})
        )

    def take(self, matches, tokens, matches_by_selector):
        def extract_within(extractor, start, end):
            all_matches = matches_by_selector[extractor.selector]
            lo = bisect_right(all_matches, start, key=_START_KEY)
            hi = bisect_right(all_matches, end, key=_START_KEY)
            return extractor.take(all_matches[lo:hi], tokens, matches_by_selector)

        return [
            tuple(extract_within(extractor, start, end) for extractor in self.picks)
            for start, end, _, _ in matches
        ]


class FirstMatchExtractor(Extractor):
    """Extract each selector's first match into deduplicated `elements` with `pieces` and `src`.

    `at` holds each selector's index into `elements`, or null if it has no match.
    """

    arrow_type = pa.struct(
        {"elements": pa.list_(pa.struct(_CONTENT_FIELDS)), "at": pa.list_(pa.int32())}
    )
    needs_all_matches = False

    def __init__(self, selectors: Sequence[str]):
        super().__init__(selectors[0])
        self.selectors = list(selectors)

    def take(self, matches, tokens, matches_by_selector):
        elements, index_by_start = [], {}
        first_matches = [
            selector_matches[0] if selector_matches else None
            for selector_matches in map(matches_by_selector.get, self.selectors)
        ]
        for match in first_matches:
            if match and match[0] not in index_by_start:
                index_by_start[match[0]] = len(elements)
                elements.append(
                    (
                        markup.extract_text_fragments(tokens, match),
                        match[2].attributes.get("src"),
                    )
                )
        return elements, [match and index_by_start[match[0]] for match in first_matches]


class CandidateExtractor(Extractor):
    """Extract elements that may hold a target value, with direct text `pieces`, `src` and selectors.

    The `texts` and `numbers` columns list each page's target values. An element is a candidate if it
    has a `src`, if its direct text equals a target, or if its digits parse to a target number.

    Its `selectors` match it on its own, by position, and under its anchor: the nearest ancestor with
    an id, a class or a data attribute. `ancestors` holds the distinct selectors of its ancestors.
    """

    arrow_type = pa.list_(
        pa.struct(
            _CONTENT_FIELDS
            | dict.fromkeys(["selectors", "ancestors"], pa.list_(pa.string()))
        )
    )

    def __init__(self, texts: str, numbers: str):
        super().__init__("*")
        self.inputs = texts, numbers

    def take(self, matches, tokens, matches_by_selector, texts=(), numbers=()):
        texts = set(texts)
        numbers = set(numbers)
        text_runs = markup.extract_text_runs(tokens)
        end_by_start = {start: end for start, end, _, _ in matches}
        candidates = []
        stack = [(len(tokens), None, None, ())]
        for start, end, tag, position in matches:
            while stack[-1][0] < start:
                stack.pop()
            _, parent, anchor, ancestors = stack[-1]
            fragments = self._own_pieces(text_runs, start, end_by_start)
            src = tag.attributes.get("src")
            if src or fragments and self._may_show(fragments, texts, numbers):
                selectors = self._ways_to(tag.step, position, parent, anchor)
                candidates.append((fragments, src, selectors, ancestors))
            if end > start + 2:
                step = tag.step
                ancestors += () if step in ancestors else (step,)
                stack.append(
                    (end, step, anchor if step == tag.name else step, ancestors)
                )
        return candidates

    @staticmethod
    def _own_pieces(
        text_runs: list[str], start: int, end_by_start: dict[int, int]
    ) -> list[str]:
        fragments = []
        index = start
        end = end_by_start[start]
        while index < end:
            if run := text_runs[index // 2 + 1]:
                fragments.append(run)
            index = end_by_start.get(index + 2, index + 2)
        return fragments

    @staticmethod
    def _may_show(fragments: list[str], texts: set[str], numbers: set[float]) -> bool:
        text = "".join(fragments)
        if text in texts:
            return True
        if not (numeric_strings := _DIGITS.findall(text)):
            return False
        if len(fragments) > 1:
            numeric_strings += _DIGITS.findall(" ".join(fragments))
        if _DECIMAL.fullmatch(text):
            numeric_strings.append(text)
        return not numbers.isdisjoint(map(float, numeric_strings))

    @staticmethod
    def _ways_to(
        step: str, position: int, parent: str | None, anchor: str | None
    ) -> list[str]:
        nth_child = f"{parent} > {step}:nth-child({position})"
        selectors = [step, nth_child] if parent else [step]
        if anchor:
            selectors.append(f"{anchor} {step}")
        if anchor and anchor != parent:
            selectors.append(f"{anchor} {nth_child}")
        return selectors


def _build_matcher(extractors: Sequence[Extractor]) -> markup.SelectorMatcher:
    selectors = [
        selector for extractor in extractors for selector in extractor.selectors
    ]
    match_all_selectors = {
        selector
        for extractor in extractors
        if extractor.needs_all_matches
        for selector in extractor.selectors
    }
    return markup.SelectorMatcher(selectors, set(selectors) - match_all_selectors)


def extract_columns(
    pages: DataFrame, keep_cols: Sequence[str], extractors: dict[str, Extractor]
) -> DataFrame:
    """Return one row per page with `keep_cols` and one column per extractor.

    Null `html` is treated as an empty page. Each page is parsed once, in full, and its HTML is never
    shuffled. Regardless of the session's batch size, a Python worker deserializes 1 MB of HTML at a
    time, or one page if that is larger. Also supports streaming DataFrames.
    """
    matcher = _build_matcher(list(extractors.values()))
    input_cols = {
        column for extractor in extractors.values() for column in extractor.inputs
    }
    chunked_df = _split_into_chunks(pages, keep_cols)
    extracted_fields = [
        StructField(name, from_arrow_type(extractor.arrow_type))
        for name, extractor in extractors.items()
    ]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result, html_pages in _reassemble_pages(_slice_batches(batches)):
            values = {name: [] for name in extractors}
            input_values = {column: result[column].to_pylist() for column in input_cols}
            for row_index, html in enumerate(html_pages):
                tokens, matches_by_selector = matcher.find(html)
                for name, extractor in extractors.items():
                    extra_args = [
                        input_values[column][row_index] for column in extractor.inputs
                    ]
                    values[name].append(
                        extractor.take(
                            matches_by_selector[extractor.selector],
                            tokens,
                            matches_by_selector,
                            *extra_args,
                        )
                    )
            for name, extractor in extractors.items():
                result = result.append_column(
                    name, pa.array(values.pop(name), extractor.arrow_type)
                )
            yield result

    return chunked_df.mapInArrow(
        extract_batches, StructType(chunked_df.schema.fields[:-1] + extracted_fields)
    )


def _split_into_chunks(pages: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Split each page into one row per `html` chunk, then a terminator row with only `keep_cols`.

    Arrow batch sizes come from the session config, which suits small rows. A batch of that many
    whole pages, plus their extracted values, would take hundreds of megabytes in every worker.
    """

    def split_html(html: Column) -> Column:
        offsets = sequence(lit(1), length(html) + 1, lit(_CHUNK_BYTES))
        return transform(offsets, lambda offset: substring(html, offset, _CHUNK_BYTES))

    # Binding the page to a lambda argument casts it once rather than once per chunk.
    content = array(coalesce("html", lit("")).cast("binary"))
    chunks = concat(transform(content, split_html)[0], array(lit(None)))
    exploded_df = pages.select(*keep_cols, explode(chunks).alias("html"))
    passthrough_cols = (
        when(isnull("html"), col(name)).alias(name) for name in keep_cols
    )
    return exploded_df.select(*passthrough_cols, "html")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most `_CHUNKS_PER_BATCH` rows."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            yield batch.slice(start, _CHUNKS_PER_BATCH)


def _reassemble_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield the pass-through columns and full HTML of the pages that end in each batch of chunks."""
    chunks = []
    for batch in batches:
        html_pages = []
        for chunk in batch["html"].to_pylist():
            if chunk is None:
                # A page truncated mid-character must not fail the whole batch.
                html_pages.append(b"".join(chunks).decode("utf-8", "replace"))
                chunks.clear()
            else:
                chunks.append(chunk)
        if html_pages:
            yield batch.filter(batch["html"].is_null()).drop_columns("html"), html_pages
