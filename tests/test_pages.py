"""Test extraction, link discovery and crawl audits against a plain-Python reference parser."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

from leaselake.operators import extraction
from leaselake.operators.crawl_audit import PAGE_SELECTORS, find_conflicting_fetches
from leaselake.operators.selectors import DEFAULT_SELECTORS
from leaselake.queries import pages
from leaselake.schema import PAGE_SCHEMA, PAGE_POSITION_SCHEMA
from tests.by_hand import pages as by_hand
from tests.by_hand.markup import parse_html
from tests.support import assert_same_rows, read_input_rows, table, values


def test_search_page_urls(spark, data_dir):
    expected = [
        {**row, "page_url": url, "is_stored": page is not None}
        for row, url, page in by_hand.get_expected_result_pages(
            read_input_rows(data_dir, "search_pages")
        )
    ]
    assert_same_rows(pages.search_page_urls(spark, data_dir), expected)


def test_listing_links(spark, data_dir):
    expected = by_hand.links(read_input_rows(data_dir, "search_pages"))
    assert expected
    assert_same_rows(pages.discover_listing_links(spark, data_dir), expected)


def test_properties(spark, data_dir):
    expected = []
    for page in read_input_rows(data_dir, "listing_pages"):
        fields = by_hand.extract_property(page)
        error = (
            "no_html"
            if not page["html"]
            else "no_name" if fields["name"] is None else None
        )
        fetch_metadata = {
            "fetch_id": page["fetch_id"],
            "snapshot_date": page["snapshot_date"],
        }
        expected.append({**fetch_metadata, **fields, "page_error": error})
    assert_same_rows(pages.extract_properties(spark, data_dir), expected)


def test_property_facts(spark, data_dir):
    listing_pages = read_input_rows(data_dir, "listing_pages")
    expected = [
        {"fetch_id": page["fetch_id"], **by_hand.extract_property_facts(page)}
        for page in listing_pages
    ]
    assert_same_rows(pages.extract_property_facts(spark, data_dir), expected)


def test_floor_plans(spark, data_dir):
    expected = [
        {**plan, "n_units": len(units)}
        for page in read_input_rows(data_dir, "listing_pages")
        for plan, units in by_hand.extract_floor_plans(page)
    ]
    assert_same_rows(pages.extract_floor_plans(spark, data_dir), expected)


def test_unit_offers_and_raw_csv_round_trip(spark, data_dir):
    units = [
        unit
        for page in read_input_rows(data_dir, "listing_pages")
        for unit in by_hand.units_of(page)
    ]
    columns = [
        *PAGE_POSITION_SCHEMA,
        "unit_no",
        "unit_price",
        "unit_sqft",
        "unit_avail",
    ]
    expected_offers = [{column: unit[column] for column in columns} for unit in units]
    assert_same_rows(pages.extract_unit_offers(spark, data_dir), expected_offers)

    expected_raw_rows = [
        {column: None if value == "" else value for column, value in unit.items()}
        for unit in units
    ]
    assert_same_rows(pages.scrape_units_to_raw(spark, data_dir), expected_raw_rows)


def test_custom_selectors(spark, data_dir):
    expected = []
    for page in read_input_rows(data_dir, "pages"):
        root = parse_html(page["html"])
        for name, selector in pages.ARTICLE_SELECTORS.items():
            matches = root.select(selector)
            expected.append(
                {
                    "page_id": page["page_id"],
                    "selector_name": name,
                    "n_matches": len(matches),
                    "first_text": root.text_at(selector),
                    "first_href": (
                        matches[0].attributes.get("href") if matches else None
                    ),
                }
            )
    assert_same_rows(pages.extract_custom_selectors(spark, data_dir), expected)


def test_selector_health(spark, data_dir):
    roots_by_day = defaultdict(list)
    for page in read_input_rows(data_dir, "listing_pages"):
        if page["html"]:
            roots_by_day[page["snapshot_date"]].append(parse_html(page["html"]))
    expected = []
    for name in PAGE_SELECTORS:
        share = None
        for day, roots in sorted(roots_by_day.items()):
            match_counts = [
                len(root.select(getattr(DEFAULT_SELECTORS, name))) for root in roots
            ]
            n_matched = sum(count > 0 for count in match_counts)
            share, prev_share = n_matched / len(roots), share
            expected.append(
                {
                    "snapshot_date": day,
                    "selector_name": name,
                    "n_pages": len(roots),
                    "n_matched": n_matched,
                    "n_multiple": sum(count > 1 for count in match_counts),
                    "match_share": share,
                    "prev_share": prev_share,
                }
            )
    assert_same_rows(pages.selector_health(spark, data_dir), expected)


def _extract_stripped_hrefs(page):
    return {href.strip() for href in by_hand.extract_hrefs(page)} - {""}


def test_crawl_coverage(spark, data_dir):
    link_counts = Counter()
    fetch_counts = Counter()
    usable_counts = Counter()
    for page in read_input_rows(data_dir, "search_pages"):
        link_counts.update(
            (page["snapshot_date"], url) for url in _extract_stripped_hrefs(page)
        )
    for page in read_input_rows(data_dir, "listing_pages"):
        if url := page["url"].strip():
            fetch_counts[page["snapshot_date"], url] += 1
            usable_counts[page["snapshot_date"], url] += bool(
                parse_html(page["html"]).select(DEFAULT_SELECTORS.name)
            )
    expected = []
    for key in {*link_counts, *fetch_counts}:
        coverage_checks = [
            ("missed", fetch_counts),
            ("failed", usable_counts),
            ("unlinked", link_counts),
        ]
        expected.append(
            {
                "snapshot_date": key[0],
                "url": key[1],
                "n_linking": link_counts[key],
                "n_fetches": fetch_counts[key],
                "n_usable": usable_counts[key],
                "coverage": next(
                    (status for status, counts in coverage_checks if not counts[key]),
                    "ok",
                ),
            }
        )
    assert_same_rows(pages.crawl_coverage(spark, data_dir), expected)


def test_refetch_conflicts(spark, data_dir):
    observations_by_key = defaultdict(list)
    for page in sorted(
        read_input_rows(data_dir, "listing_pages"), key=lambda page: page["fetch_id"]
    ):
        for unit in by_hand.units_of(page):
            key = unit["snapshot_date"], unit["id"], unit["unit_no"]
            if None not in (*key, unit["unit_price"]):
                observations_by_key[key].append((unit["fetch_id"], unit["unit_price"]))
    expected = []
    for key, observations in observations_by_key.items():
        fetch_ids, rents = zip(*observations)
        if (
            len(
                {
                    frozenset(r for f, r in observations if f == fetch_id)
                    for fetch_id in fetch_ids
                }
            )
            > 1
        ):
            expected.append(
                (*key, len(set(fetch_ids)), min(rents), max(rents), rents[-1])
            )
    conflicts_df = pages.refetch_conflicts(spark, data_dir)
    assert values(conflicts_df, *conflicts_df.columns) == sorted(expected)


def test_link_depth(spark, data_dir):
    outlinks = defaultdict(set)
    for page in read_input_rows(data_dir, "listing_pages"):
        outlinks[page["url"].strip()] |= _extract_stripped_hrefs(page)
    hops = {
        url: 0
        for page in read_input_rows(data_dir, "search_pages")
        for url in _extract_stripped_hrefs(page)
    }
    queue = list(hops)
    for url in queue:
        for target in outlinks.get(url, set()).difference(hops):
            hops[target] = hops[url] + 1
            queue.append(target)
    urls = set(hops).union(outlinks, *outlinks.values()) - {""}
    expected = [
        {"url": url, "hops": hops.get(url), "is_fetched": url in outlinks}
        for url in urls
    ]
    assert_same_rows(pages.crawl_link_depth(spark, data_dir), expected)


def test_single_selector_can_be_overridden(spark):
    page = {
        "fetch_id": 1,
        "url": "https://rentals.example/a/b/",
        "html": "<h2 id=title>Oak</h2>",
    }
    extracted_df = extraction.properties(
        table(spark, [page], PAGE_SCHEMA), replace(DEFAULT_SELECTORS, name="h2#title")
    )
    assert values(extracted_df, "id", "name", "page_error") == [("b", "Oak", None)]


def test_duplicate_unit_with_same_prices_across_fetches_is_not_a_conflict(spark):
    selectors = replace(DEFAULT_SELECTORS, plan="ul", unit="li", unit_no="b", price="i")
    listings = [
        ("same", 900, 1200),
        ("same", 1200, 900),
        ("moved", 900, 1200),
        ("moved", 900, 900),
    ]
    fetches = [
        {
            "fetch_id": fetch_id,
            "snapshot_date": date(2025, 1, 1),
            "url": f"/{name}/",
            "html": "<ul>"
            + "".join(f"<li><b>110</b><i>${rent}</i></li>" for rent in rents),
        }
        for fetch_id, (name, *rents) in enumerate(listings)
    ]
    conflicts_df = find_conflicting_fetches(
        table(spark, fetches, PAGE_SCHEMA), selectors
    )
    assert values(conflicts_df, "id", "n_fetches", "max_price", "last_price") == [
        ("moved", 2, 1200, 900)
    ]
