"""Test recovery of snapshot days affected by a site layout change."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from leaselake import cli
from leaselake.models.redesign import learn_repairs, extract_units_with_repairs
from leaselake.models.selector_repair import SELECTOR_NAME_BY_FIELD
from leaselake.operators.calendar import Calendar
from leaselake.operators.extraction import PROPERTY_TEXT_FIELDS, extract_units
from leaselake.plans.load import bootstrap_lake
from leaselake.plans.recover import recover_days
from leaselake.schema import PAGE_SCHEMA
from leaselake.sources.tables import read_history, read_for_parsing
from tests.by_hand.markup import parse_html
from tests.by_hand.pages import units_of
from tests.listings import day, history
from tests.support import (
    assert_same_rows,
    read_input_rows,
    records,
    get_sample_dir,
    table,
    values,
    write_tables,
)

FLOOR_PLAN_HTML = """<div class="tab-section active"><div class="pricingGridItem multiFamily hasUnitGrid">
<li class="unitContainer js-unitContainerV3"></li></div></div>"""
OLD_LAYOUT_HTML = """<h1 class=propertyName>{name}</h1><div class=phoneNumber><span>{tel}</span></div>
<div class=propertyAddressContainer><span class=delivery-address><span></span></span>
<span>{city}</span><span class=stateZipContainer><span></span><span></span></span></div>"""
CARD_LAYOUT_HTML = """<div class=card><h2>Next Door</h2><i class=x>Elsewhere</i></div>
<main id=v{id}><div class=card><h2>{name}</h2><i class=x>{city}</i></div></main>"""
TABLE_LAYOUT_HTML = """<h1 class=propertyName>Find a home</h1><strong>{name}</strong>
<table>{banner}<tr><th>Town</th><td>{city}</td></tr></table>"""


def building(n: int) -> dict:
    # Names and phone numbers are synthetic test data.
    return {
        "id": f"p{n}",
        "name": f"House {n}",
        "city": f"City {n}",
        "tel": f"000-555-01{n:02}",
    }


def make_page(n: int, layout: str, day_no: int = 3, **overrides) -> dict:
    fields = building(n) | {"banner": "<tr><td>Offer</td></tr>" * (n % 4)} | overrides
    html = layout.format(**fields) + FLOOR_PLAN_HTML
    return {
        "fetch_id": 100 * day_no + n,
        "snapshot_date": day(day_no),
        "url": f"/p{n}/",
        "html": html,
    }


@pytest.fixture(scope="module")
def known(spark):
    return history(spark, *map(building, range(24)))


def test_repairs_extract_page_values_from_mixed_layouts(spark, known):
    rows = [
        make_page(n, (OLD_LAYOUT_HTML, CARD_LAYOUT_HTML, TABLE_LAYOUT_HTML)[n % 3])
        for n in range(30)
    ]
    rows[1] = make_page(1, CARD_LAYOUT_HTML, name="Renamed")
    rows += [
        make_page(40, OLD_LAYOUT_HTML) | {"html": None},
        make_page(2, "<b>" * 3000) | {"fetch_id": 1},
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    repairs = learn_repairs(pages_df, known)
    assert {repair.field_name for repair in repairs if repair.is_repaired} == {
        "name",
        "city",
    }

    expected = [building(n) | ({"tel": None} if n % 3 else {}) for n in range(30)]
    expected[1]["name"] = "Renamed"
    expected.append({"id": "p2", "name": None, "city": None, "tel": None})
    assert_same_rows(
        extract_units_with_repairs(pages_df, repairs).select(*building(0)), expected
    )


def test_uses_default_selectors_without_known_properties(spark, known):
    pages_df = table(
        spark,
        [make_page(50, OLD_LAYOUT_HTML), make_page(51, TABLE_LAYOUT_HTML)],
        PAGE_SCHEMA,
    )
    assert learn_repairs(pages_df, known) == []
    assert_same_rows(extract_units_with_repairs(pages_df, []), extract_units(pages_df))


def test_rerun_overwrites_data_and_report_for_requested_days_only(
    spark, known, lake, tmp_path
):
    bootstrap_lake(lake, history=known)
    redesigned_pages = [
        make_page(n, TABLE_LAYOUT_HTML, day_no) for n in range(8) for day_no in (3, 4)
    ]
    input_dir = write_tables(tmp_path, {"redesigned_pages": redesigned_pages})
    command = ["recover", "--inputs", input_dir, "--root", lake.root, "--days"]
    assert cli.main([*command, "20250103", "20250104"]) == 0
    assert cli.main([*command, "20250105"]) == cli.EXIT_SKIPPED

    old_layout_df = table(
        spark,
        [make_page(0, OLD_LAYOUT_HTML, 3), make_page(0, OLD_LAYOUT_HTML, 4)],
        PAGE_SCHEMA,
    )
    assert recover_days(old_layout_df, known, lake, [day(4)]) == [day(4)]
    assert values(lake.raw.read(), "snapshot_date", "name") == [
        *((day(3), f"House {n}") for n in range(8)),
        (day(4), "House 0"),
    ]
    repaired_df = lake.field_repairs.read().filter("is_repaired")
    assert values(repaired_df, "snapshot_date", "field_name") == [
        (day(3), "city"),
        (day(3), "name"),
    ]


def page_contains_value(field: str, value, texts: set[str], html: str) -> bool:
    """Return whether the value appears in the page's element texts or HTML in the field's usual format."""
    if field in (*PROPERTY_TEXT_FIELDS, "rating"):
        return str(value) in texts
    if field == "management":
        return f"/{value.replace(' ', '-')}-logo." in html
    template = {"built": "Built in {}", "num_ratings": "{} Renter Reviews"}.get(
        field, "{} " + field
    )
    return any(
        f" {template.format(value)}" in f" {text}".replace("/", " ") for text in texts
    )


def test_recovers_properties_held_out_of_history(spark, lake):
    sample_dir = get_sample_dir("sf0.01")
    latest_by_id = defaultdict(dict)
    for row in sorted(
        read_input_rows(sample_dir, "unit_history"), key=lambda row: row["ingested_at"]
    ):
        row["rating"] = row["rating"] and float(row["rating"])
        latest_by_id[row["id"]] |= {
            field: row[field] for field in SELECTOR_NAME_BY_FIELD if row[field]
        }
    holdout_ids = sorted(latest_by_id)[::3]
    pages_df = read_for_parsing(spark, sample_dir, "redesigned_pages")
    train_df = read_history(spark, sample_dir).filter(~col("id").isin(holdout_ids))
    recover_days(pages_df, train_df, lake, Calendar.of(pages_df, "snapshot_date").days)

    broken_fields = set(
        values(lake.field_repairs.read(), "snapshot_date", "field_name")
    )
    raw_by_position = {
        (r["fetch_id"], r["plan_no"], r["unit_pos"]): r
        for r in records(lake.raw.read())
    }
    outcomes = defaultdict(dict)
    for page in read_input_rows(sample_dir, "redesigned_pages"):
        texts = {
            "".join(element.pieces())
            for element in parse_html(page["html"]).descendants()
        }
        for baseline in units_of(page):
            row = raw_by_position.pop(
                (baseline["fetch_id"], baseline["plan_no"], baseline["unit_pos"])
            )
            for field, value in baseline.items():
                key = (row["snapshot_date"], field)
                expected = latest_by_id[row["id"]].get(field)
                if key not in broken_fields:
                    assert row[field] == (None if value == "" else value)
                elif (
                    row["id"] in holdout_ids
                    and expected
                    and page_contains_value(field, expected, texts, page["html"])
                ):
                    outcomes[key][row["fetch_id"]] = row[field] == expected
    assert not raw_by_position and len(outcomes) > len(SELECTOR_NAME_BY_FIELD)
    for key, is_correct_by_fetch in outcomes.items():
        assert sum(is_correct_by_fetch.values()) >= 0.85 * len(is_correct_by_fetch), key
