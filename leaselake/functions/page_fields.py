"""Parsers that convert scraped page text into typed listing fields.

`text_nodes` is the array of an HTML element's text nodes. It is null if the element is missing and
empty if the element has no text; several parsers distinguish the two cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    try_element_at,
    try_to_date,
    when,
)

from leaselake.functions.conversion import format_compact_date, to_number
from leaselake.functions.text import (
    SPACE_PATTERN,
    empty_to_null,
    extract_first_group,
    extract_last_word,
)

# Patterns that locate each number on a property page by its surrounding text.
BUILT_PATTERN = rf"Built in{SPACE_PATTERN}+([0-9]+)"
UNITS_PATTERN = rf"([0-9]+){SPACE_PATTERN}+units"
STORIES_PATTERN = rf"([0-9]+){SPACE_PATTERN}+stories"
REVIEWS_PATTERN = rf"([0-9]+){SPACE_PATTERN}+Renter Reviews"
BEDS_PATTERN = rf"([0-9]+(?:\.[0-9]+)?){SPACE_PATTERN}+Bed"
BATHS_PATTERN = rf"([0-9]+(?:\.[0-9]+)?){SPACE_PATTERN}+Bath"
MONTH_DAY_PATTERN = rf"\A([A-Za-z]{{3}}){SPACE_PATTERN}+([0-9]{{1,2}})\z"
AVAILABLE_NOW = "Now"


def _extract_int(text: Column, pattern: str) -> Column:
    return extract_first_group(text, pattern).try_cast("int")


def _parse_int_ignoring_chars(text: Column, ignored_chars: str) -> Column:
    return _extract_int(translate(text, ignored_chars, ""), r"\A([0-9]+)\z")


def _second_to_last(text: Column | str, separator: str) -> Column:
    return try_element_at(split(text, separator), lit(-2))


def element_text(text_nodes: Column | str) -> Column:
    """Concatenate an element's text nodes without a separator."""
    return array_join(text_nodes, "")


def parse_property_id(url: Column | str) -> Column:
    """Extract the property ID from a URL ending in `/<id>/`."""
    return _second_to_last(url, "/")


def parse_page_count(text_nodes: Column | str) -> Column:
    """Parse the page count from the end of a pagination label ('Page 1 of 12'), defaulting to 1."""
    count = _extract_int(
        extract_last_word(element_text(text_nodes)), r"\A([0-9]{1,4})\z"
    )
    return coalesce(count, lit(1))


def parse_building_facts(text_nodes: Column | str) -> dict[str, Column]:
    """Parse `built`, `units` and `stories`. A number and its label must be in the same text node."""
    facts = array_join(text_nodes, "|")
    return {
        "built": _extract_int(facts, BUILT_PATTERN),
        "units": _extract_int(facts, UNITS_PATTERN),
        "stories": _extract_int(facts, STORIES_PATTERN),
    }


def parse_management_name(logo_url: Column | str) -> Column:
    """Extract the company name from a logo URL: 'oak hill' for `.../oak-hill-logo.png`."""
    words = translate(_second_to_last(logo_url, "[/.]"), "-", " ")
    return regexp_extract(words, r"(?s)\A(.*) ", 1)


def parse_rating(text_nodes: Column | str) -> Column:
    """Parse the average review score."""
    return to_number(element_text(text_nodes))


def parse_review_count(text_nodes: Column | str) -> Column:
    """Parse the number of reviews."""
    return _extract_int(element_text(text_nodes), REVIEWS_PATTERN)


def parse_beds(text_nodes: Column | str) -> Column:
    """Parse the bedroom count: 0 if there is no number (e.g. a studio), null if it is fractional."""
    beds_text = empty_to_null(regexp_extract(element_text(text_nodes), BEDS_PATTERN, 1))
    return coalesce(beds_text, lit("0")).try_cast("int")


def parse_baths(text_nodes: Column | str) -> Column:
    """Parse the bathroom count: 0 if the element is missing, null if it has no number ('Shared')."""
    baths_text = regexp_extract(element_text(text_nodes), BATHS_PATTERN, 1)
    return coalesce(baths_text, lit("0")).try_cast("double")


def parse_price(text_nodes: Column | str, fallback: Column | str) -> Column:
    """Parse the rent in whole dollars, using `fallback` only if the primary element is missing."""
    return _parse_int_ignoring_chars(element_text(coalesce(text_nodes, fallback)), "$,")


def parse_sqft(text_nodes: Column | str) -> Column:
    """Parse the floor area in whole square feet."""
    return _parse_int_ignoring_chars(element_text(text_nodes), ",")


def parse_availability(text_nodes: Column | str, scrape_date: Column) -> Column:
    """Parse the move-in date as yyyyMMdd. Pages omit the year, so it comes from `scrape_date`."""
    date_text = try_element_at(text_nodes, lit(-1))
    date_with_year = concat(
        regexp_replace(date_text, MONTH_DAY_PATTERN, "$1 $2 "),
        date_format(scrape_date, "yyyy"),
    )
    return format_compact_date(
        when(extract_last_word(date_text) == AVAILABLE_NOW, scrape_date).when(
            date_text.rlike(MONTH_DAY_PATTERN),
            try_to_date(date_with_year, "MMM d yyyy"),
        )
    )
