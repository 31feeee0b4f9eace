"""Reference implementation for extracting links, properties, floor plans and units from pages."""

import re
from datetime import datetime

from leaselake.operators.selectors import DEFAULT_SELECTORS
from tests.by_hand.markup import parse_html
from tests.by_hand.snapshots import parse_number


def _parse_int32(text):
    return (
        int(text)
        if text and re.fullmatch("[0-9]+", text) and int(text) < 2**31
        else None
    )


def _find_first_match(pattern, texts):
    return next(
        (match[1] for text in texts if text and (match := re.search(pattern, text))),
        None,
    )


def extract_hrefs(page):
    anchors = parse_html(page["html"]).select(DEFAULT_SELECTORS.property_link)
    return {anchor.attributes.get("href") for anchor in anchors} - {None, ""}


def get_expected_result_pages(search_pages):
    """Yield each result page implied by the pagination label, with its URL and latest fetch, if any."""
    latest_fetches = {
        (p["snapshot_date"], p["url"]): p
        for p in sorted(search_pages, key=lambda p: p["fetch_id"])
    }
    for (day, url), page in latest_fetches.items():
        if re.search(r"/[0-9]+\Z", url):
            continue
        page_count_str = (
            parse_html(page["html"]).text_at(DEFAULT_SELECTORS.results_label) or ""
        ).split(" ")[-1]
        for page_no in range(
            1,
            1
            + (
                int(page_count_str) if re.fullmatch("[0-9]{1,4}", page_count_str) else 1
            ),
        ):
            page_url = f"{url.rstrip('/')}/{page_no}"
            row = {"snapshot_date": day, "search_url": url, "page_no": page_no}
            yield row, page_url, latest_fetches.get((day, page_url))


def links(search_pages):
    return [
        {**row, "href": href}
        for row, _, page in get_expected_result_pages(search_pages)
        if page
        for href in extract_hrefs(page)
    ]


def extract_property(page):
    root = parse_html(page["html"])
    url = page["url"].strip()
    text_fields = ("name", "tel", "address", "city", "state", "zip", "neighborhood")
    return {
        "id": url.split("/")[-2] if "/" in url else None,
        "url": url,
        **{
            field: root.text_at(getattr(DEFAULT_SELECTORS, field))
            for field in text_fields
        },
    }


def extract_property_facts(page):
    root = parse_html(page["html"])
    facts = root.first(DEFAULT_SELECTORS.facts)
    logo = root.first(DEFAULT_SELECTORS.logo)
    fact_texts = facts.pieces() if facts else []
    src_parts = re.split("[/.]", logo.attributes.get("src", "")) if logo else []
    return {
        "built": _parse_int32(_find_first_match(r"Built in\s+([0-9]+)", fact_texts)),
        "units": _parse_int32(_find_first_match(r"([0-9]+)\s+units", fact_texts)),
        "stories": _parse_int32(_find_first_match(r"([0-9]+)\s+stories", fact_texts)),
        "management": (
            src_parts[-2].replace("-", " ").rpartition(" ")[0]
            if len(src_parts) > 1
            else None
        ),
        "rating": parse_number(root.text_at(DEFAULT_SELECTORS.rating)),
        "num_ratings": _parse_int32(
            _find_first_match(
                r"([0-9]+)\s+Renter Reviews",
                [root.text_at(DEFAULT_SELECTORS.num_ratings)],
            )
        ),
    }


def extract_floor_plans(page):
    """Yield the fields and unit elements of each floor plan."""
    for plan_no, plan in enumerate(
        parse_html(page["html"]).select(DEFAULT_SELECTORS.plan), 1
    ):
        beds = _find_first_match(
            r"([0-9]+(\.[0-9]+)?)\s+Bed", [plan.text_at(DEFAULT_SELECTORS.beds)]
        )
        baths = _find_first_match(
            r"([0-9]+(\.[0-9]+)?)\s+Bath", [plan.text_at(DEFAULT_SELECTORS.baths)]
        )
        fields = {
            "fetch_id": page["fetch_id"],
            "plan_no": plan_no,
            "unit_beds": _parse_int32(beds or "0"),
            "unit_baths": (
                parse_number(baths) if plan.first(DEFAULT_SELECTORS.baths) else 0.0
            ),
        }
        yield fields, plan.select(DEFAULT_SELECTORS.unit)


def _parse_move_in_date(element, snapshot_date):
    text = ["", *(element.pieces() if element else [])][-1]
    if text.split(" ")[-1] == "Now":
        return f"{snapshot_date:%Y%m%d}"
    try:
        return f"{datetime.strptime(f'{text} {snapshot_date.year}', '%b %d %Y'):%Y%m%d}"
    except ValueError:
        return None


def units_of(page):
    property_fields = {
        "snapshot_date": page["snapshot_date"],
        **extract_property(page),
        **extract_property_facts(page),
    }
    for plan_fields, units in extract_floor_plans(page):
        for unit_pos, unit in enumerate(units, 1):
            price = unit.text_at(
                DEFAULT_SELECTORS.price
                if unit.first(DEFAULT_SELECTORS.price)
                else DEFAULT_SELECTORS.fallback_price
            )
            yield property_fields | plan_fields | {
                "unit_pos": unit_pos,
                "unit_no": unit.text_at(DEFAULT_SELECTORS.unit_no),
                "unit_price": _parse_int32(re.sub("[$,]", "", price or "")),
                "unit_sqft": _parse_int32(
                    (unit.text_at(DEFAULT_SELECTORS.unit_sqft) or "").replace(",", "")
                ),
                "unit_avail": _parse_move_in_date(
                    unit.first(DEFAULT_SELECTORS.unit_avail), page["snapshot_date"]
                ),
            }
