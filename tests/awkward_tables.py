"""Generate small random input tables with nulls, ties, duplicates, a hot key and malformed values.

All names, phone numbers, addresses and malformed pages are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from html import escape

from leaselake.schema import FIELDS, REVIEW_FIELDS, UPDATE_PAYLOAD_SCHEMA, VALUE_FIELDS

NAMES = [
    "Oak Court",
    "oak court",
    "Oak Courts",
    "The Oak Court",
    "Ångby",
    "Bravo",
    "el Sol",
    "Fenwick",
    'Say "Hi", Ltd',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    " padded ",
    "N/A",
    "",
    "ab",
    "🏠 Home",
    "10 Main",
    "9 Main",
    "Riverside Garden Lofts",
    "Riverside Gardens Lofts",
    None,
]
NEIGHBORHOODS = [
    "Café Row",
    "CAFE ROW",
    "cafe row",
    "Cafe  Row",
    "Hill",
    "Hill ",
    "",
    "Ünter",
    "Zed",
    None,
]
COMPANIES = ["acme", "Acme", "acme ", "birch", "", "zeta", "😀 homes", "ｚ homes", None]
PHONES = [
    "000-555-0100",
    "(000) 555 0100",
    "000-555-0101",
    "555-0102",
    "55501",
    "",
    None,
]
ADDRESSES = [
    "1 Sample St",
    "1 SAMPLE ST.",
    "2 Sample St",
    "3 Sample St",
    "--",
    "",
    None,
]
HISTORY_DAYS = [
    date(2024, 2, 20) + timedelta(n) for n in (0, 1, 2, 4, 5, 8, 9, 10, 11, 13, 17, 18)
]
CLEANED_DAYS = [
    date(2024, 2, 23),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 13),
]
RAW_DAYS = [date(2024, 3, 10), date(2024, 3, 11), date(2024, 3, 15)]
CRAWL_DAYS = [date(2024, 3, 12), date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    search_pages, listing_pages = generator.crawl()
    return {
        "unit_history": generator.history(),
        "cleaned_units": generator.cleaned(),
        "raw_units": generator.raw_units(),
        "raw_files": generator.raw_files(),
        "unit_state": generator.state(),
        "unit_updates": generator.updates(),
        "search_requests": generator.search_requests(),
        "run_requests": generator.run_requests(),
        "search_pages": search_pages,
        "listing_pages": listing_pages,
        "pages": generator.articles(),
    }


def _to_decimals(*texts):
    return [text and Decimal(text) for text in texts]


def _noon_utc(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


class _TableGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        property_ids = ["hot", "HOT", "", "p 1", *(f"p{n}" for n in range(16))]
        self.properties = [self.building(property_id) for property_id in property_ids]
        self.units = [
            {**building, "unit_no": unit_no, **self.offer()}
            for building in self.properties
            for unit_no in self.sample(
                ["1", "01", "2", "B-2", "b-2", "", "7", "8"], self.randint(1, 8)
            )
        ]
        self.units += [
            {**self.units[0], "unit_no": f"h{n}", **self.offer()} for n in range(25)
        ]

    def building(self, property_id: str) -> dict:
        include_phone = self.random() < 0.6
        return {
            "id": property_id,
            "url": f"https://rentals.example/x/{property_id}/",
            "name": self.choice(NAMES),
            "tel": self.choice(PHONES) if include_phone else None,
            "address": self.choice(ADDRESSES),
            "city": self.choice(["Ash", "Ash", "Ash", "Ash", "ash", "", None]),
            "state": self.choice(["AA", "BB", None]),
            "zip": self.choice(["00130", "130.0", "20240229", "2024-02-29", "", None]),
            "neighborhood": self.choice(NEIGHBORHOODS[:1] * 12 + NEIGHBORHOODS),
            "built": self.choice([1900, 1999, 2020, None]),
            "units": self.choice([10, 250, 0, -3, None]),
            "stories": self.choice([1, 3, 12, 0, None]),
            "management": self.choice(COMPANIES),
            "rating": self.choice(
                _to_decimals("4.00", "4.25", "4.99", "1.01", "99.99", "-1.50", None)
            ),
            "num_ratings": self.choice([0, 1, 10, 30, -9, 2_000_000_000, None]),
        }

    def offer(self) -> dict:
        rents = [
            "800",
            "1000",
            "1000",
            "999.99",
            "1000.01",
            "1200",
            "1500",
            "2500",
            "2500.50",
            "25000",
        ]
        areas = [
            "500",
            "500",
            "640",
            "700",
            "800",
            "800.50",
            "900",
            "1000",
            "3",
            "0",
            "-5",
            None,
        ]
        return {
            "unit_beds": self.choice(
                _to_decimals(
                    "2", "2", "2", "0", "1", "2.5", "5", "6", "-0.5", "-2", None
                )
            ),
            "unit_baths": self.choice(
                _to_decimals("1", "1", "1.5", "2", "3", "3.5", "0.5", None)
            ),
            "unit_price": self.choice(_to_decimals(*rents, "0", "-100", "1", None)),
            "unit_sqft": self.choice(_to_decimals(*areas)),
            "unit_avail": self.choice(
                [
                    date(2024, 2, 29),
                    date(2024, 3, 9),
                    date(2024, 3, 11),
                    date(2024, 1, 5),
                    date(2022, 6, 1),
                    date(2024, 12, 30),
                    None,
                ]
            ),
        }

    def snapshot(self) -> list[dict]:
        """Generate a daily snapshot covering most units, some with one field changed.

        About a third of the rows share a single hot key.
        """
        excluded_ids = self.sample(
            [building["id"] for building in self.properties], self.choice([1, 2, 14])
        )
        listed_units = [
            unit
            for unit in self.units
            if unit["id"] not in excluded_ids and self.random() < 0.85
        ]
        listed_units += self.choices(self.units, k=6)
        listed_units += [self.units[0]] * (len(listed_units) // 2)
        self.shuffle(listed_units)
        rows = []
        for unit in listed_units:
            new_values = {**self.building("x"), **self.offer()}
            field = self.choice([*VALUE_FIELDS, *["unit_price"] * 8])
            rows.append(
                {**unit, field: new_values[field]}
                if self.random() < 0.2
                else dict(unit)
            )
        return rows

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.sample(range(-50, 5 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def history(self) -> list[dict]:
        rows = [
            {**row, "ingested_at": day}
            for day in HISTORY_DAYS
            for row in self.snapshot()
        ]
        return self.numbered(rows, "unit_id")

    def cleaned_row(self, row: dict, edge_case_rate: float = 0.15) -> dict:
        row = dict(row)
        for fields, target_type in (
            (("rating", "unit_baths", "unit_price"), float),
            (("unit_beds", "unit_sqft"), int),
        ):
            row |= {
                field: target_type(row[field])
                for field in fields
                if row[field] is not None
            }
        edge_cases = [
            ("id", None),
            ("unit_no", None),
            ("name", "é" * 256),
            ("name", "😀" * 255),
            ("city", " " * 300),
            ("rating", math.nan),
            ("rating", 99.995),
            ("rating", 1.005),
            ("unit_baths", 1.25),
            ("unit_baths", 99.95),
            ("unit_price", math.nan),
            ("unit_price", 1e8),
            ("unit_price", 1000.004),
            ("unit_price", -math.inf),
            ("unit_beds", 100),
            ("unit_sqft", 100_000_000),
        ]
        while self.random() < edge_case_rate:
            row.update([self.choice(edge_cases)])
        return row

    def cleaned(self) -> list[dict]:
        rows = [
            {**self.cleaned_row(row), "snapshot_date": day}
            for day in CLEANED_DAYS
            for row in self.snapshot()
        ]
        return self.numbered(rows, "row_id")

    def raw_row(self, row: dict) -> dict:
        row = {**row, "unit_avail": row["unit_avail"] and f"{row['unit_avail']:%Y%m%d}"}
        row = {
            field: None if value is None else str(value) for field, value in row.items()
        }
        dirty_values = [
            "12d",
            "1,450",
            "inf",
            "1e999",
            ".5",
            "5.",
            "1.45e3",
            "+7",
            "4.5",
            " 12\xa0",
            "3000000000",
            "nan",
            "NULL",
            " NA",
            "1.#IND",
            "20240230",
            "20240229.0",
            " 20240301\n",
            "2024031",
            "١٢",
            "1210.125",
            "0x10",
        ]
        while self.random() < 0.4:
            row[self.choice(FIELDS)] = self.choice(dirty_values)
        return row

    def raw_units(self) -> list[dict]:
        rows = [
            {**self.raw_row(row), "snapshot_date": day, "landed_at": _noon_utc(day)}
            for day in RAW_DAYS
            for row in self.snapshot()
        ]
        return self.numbered(rows, "row_id")

    def csv_file(self) -> str:
        header = (
            [f for f in FIELDS if f not in REVIEW_FIELDS]
            if self.random() < 0.4
            else list(FIELDS)
        )
        header += self.choice([[], ["channel"], ["Name"]])
        if self.random() < 0.5:
            self.shuffle(header)
        line_ending = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        buffer.write(
            self.choice(
                ["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}" + line_ending]
            )
        )
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for row in self.snapshot()[: self.choice([0, 8, 20, 20])]:
            cells = list(map(self.raw_row(row).get, header))
            writer.writerow(
                self.choice(
                    [cells] * 8 + [cells[:4], [*cells, "extra"], [*cells, ""], [""]]
                )
            )
            buffer.write(self.choice(["", "", "", line_ending]))
        return buffer.getvalue().removesuffix(self.choice(["", line_ending]))

    def raw_files(self) -> list[dict]:
        days = ["20240301", "20240302", "20240304", "20240305"] * 3 + [
            "20240231",
            "2024-03-01",
        ]
        files = [
            (f"raw/{day}/area{self.randint(0, 1)}/result.csv", self.csv_file())
            for day in days
        ]
        files += [
            ("result.csv", self.csv_file()),
            ("raw/20240306/area0/result.csv", ""),
        ]
        self.shuffle(files)
        # This date's only file is superseded by an upload whose only record has too many fields.
        files.insert(0, ("raw/20240303/area0/result.csv", "id,unit_no\nhot,1\n"))
        files.append(("raw/20240303/area0/result.csv", "id,unit_no\nhot,1,2\n"))
        return [
            {
                "file_id": 3 * n,
                "file_path": path,
                "landed_at": _noon_utc(RAW_DAYS[0]),
                "csv_text": text,
            }
            for n, (path, text) in enumerate(files)
        ]

    def state(self) -> list[dict]:
        rows = [self.cleaned_row(unit) for unit in self.units if self.random() < 0.7]
        return [row for row in rows if None not in (row["id"], row["unit_no"])]

    def updates(self) -> list[dict]:
        rows = []
        for batch_no in (-1, 2, 7):
            for row in map(self.cleaned_row, self.snapshot()):
                date_str = row["unit_avail"] and f"{row['unit_avail']:%Y%m%d}"
                row["unit_avail"] = self.choice(
                    [date_str] * 8
                    + [f" {date_str}\xa0", f"{date_str}.0", "Now", "20240231"]
                )
                if row["name"] and self.random() < 0.2:
                    row["name"] += "\xa0"
                rows.append(
                    {f: row[f] for f in UPDATE_PAYLOAD_SCHEMA}
                    | {"batch_no": batch_no, "snapshot_date": RAW_DAYS[batch_no % 3]}
                )
        return self.numbered(rows, "row_id")

    def search_requests(self) -> list[dict]:
        rent_bounds = [
            None,
            None,
            None,
            0,
            1,
            800,
            999,
            1000,
            1001,
            1500,
            2500,
            -100,
            2**31 - 1,
            -(2**31),
        ]
        rows = [
            {
                "request_id": n,
                "requested_at": _noon_utc(HISTORY_DAYS[0])
                + timedelta(hours=self.randint(-15, 170) * 3),
                "city": self.choice(["Ash", "Ash", "ash", "", "Nowhere", None, None]),
                "beds": self.choice(
                    ["X", "X", "0", "1", "2", "2", "5+", "5", "two", "", None]
                ),
                "baths": self.choice(["X", "X", "1", "2", "3+", "3", "0", None]),
                "min_rent": self.choice(rent_bounds),
                "max_rent": self.choice(rent_bounds),
                "last_edited": self.choice(["min", "max", "MAX", None]),
                "sort_column": self.choice(
                    [
                        "unit_price",
                        "unit_sqft",
                        "unit_avail",
                        "built",
                        "name",
                        "zip",
                        None,
                    ]
                ),
                "sort_dir": self.choice(["asc", "desc", "desc", "DESC", None]),
            }
            for n in range(400)
        ]
        return rows + self.choices(rows, k=40)

    def run_requests(self) -> list[dict]:
        days = [
            f"{day:%Y%m%d}" for day in (*RAW_DAYS[:2], *CLEANED_DAYS, HISTORY_DAYS[1])
        ]
        days += ["2024-03-15", "20240230", " 20240315", "20240315.0", "", None]
        requests = [
            (mode, day) for mode in ("daily", "replay", "Replay") for day in days
        ]
        return [
            {
                "run_id": n,
                "run_mode": mode,
                "date_str": day,
                "triggered_at": _noon_utc(RAW_DAYS[0]),
            }
            for n, (mode, day) in enumerate(requests + self.choices(requests, k=8))
        ]

    def maybe(self, markup: str) -> str:
        return self.choice([markup] * 7 + [""])

    def links(self, urls: list[str]) -> str:
        templates = ['<a class="property-link" href="{}">x</a>'] * 6 + [
            "<A CLASS='big property-link' HREF=' {} '>x</A>",
            '<a class="property-link">{}</a>',
            '<a class="property-link" href="">{}</a>',
            '<a class="property-link" href="{}?a=1&amp;b=2">x</a>',
            '<!-- <a class="property-link" href="{}"> -->',
        ]
        return "".join(self.choice(templates).format(url) for url in urls)

    def unit_markup(self) -> str:
        def render_column(css_class, *texts):
            return self.maybe(
                f'<div class="{css_class} column"><span>label</span>'
                f"<span>{self.choice(texts)}</span></div>"
            )

        button = '<div class="rent-estimate-button js-view-rent-estimate"><span>$900</span></div>'
        availability = self.choice(
            [
                "Now",
                "Available Now",
                "now",
                "Jan 5",
                "FEB&nbsp; 29",
                "Sep. 5",
                "Jan 5, 2026",
                "Abc 1",
                "",
            ]
        )
        return (
            '<li class="unitContainer js-unitContainerV3">'
            + render_column("unitColumn", "01", "1", "2", "B-<b>2</b>", "N/A", "")
            + render_column(
                "pricingColumn",
                "$1,450",
                " $1,000&nbsp;",
                "$1,450.50",
                "Call",
                "",
                "$99999999999",
                "$100000000",
            )
            + self.choice(["", f'<div class="pricingColumn column">{button}</div>'])
            + render_column("sqftColumn", "1,050", "500", "700 sq ft", "$5", "0")
            + self.maybe(
                '<div class="availableColumn column"><div class="availableColumnInnerContainer">'
                f"<span><i>move in</i> {availability} </span></div></div>"
            )
            + self.maybe("</li>")
        )

    def plan_markup(self) -> str:
        beds = self.choice(
            ["2 Beds", "1&nbsp;Bed", "Studio", "1.5 Beds", "2 beds", "99999999999 Beds"]
        )
        baths = self.choice(["1.5 Baths", "2 Bath", "Shared", ""])
        return (
            '<div class="hasUnitGrid pricingGridItem  multiFamily">'
            + self.maybe(
                f'<span class="detailsTextWrapper"><span>{beds}</span>, <span>{baths}</span></span>'
            )
            + f"<ul>{''.join(self.unit_markup() for _ in range(self.randint(0, 3)))}</ul>"
            + self.maybe("</div>")
        )

    def listing_markup(self, building: dict, nearby_urls: list[str]) -> str | None:
        escaped = {field: escape(str(value or "")) for field, value in building.items()}
        facts = self.choice(
            [
                "Built in 1998<br>120 units/4 stories",
                "1,200 units/1 story",
                "Built in<b>1990</b> 7 <i>units",
            ]
        )
        logo_attr = self.choice(
            [
                ' src="/m/oak-hill-logo.png"',
                " src=/m/birch-logo.png",
                ' src="/logo.png"',
                ' src="nodots"',
                "",
            ]
        )
        plans = "".join(self.plan_markup() for _ in range(self.randint(0, 3)))
        parts = [
            "<script>var h = \"<h1 class='propertyName'>Loading</h1>\";</script>",
            f"<H1 CLASS=propertyName> {escaped['name']} </h1>",
            f'<div class="phoneNumber"><a><span>{escaped["tel"]}</span></a></div></span>',
            '<div class="propertyAddressContainer"><h2>'
            + self.maybe(
                f'<span class="delivery-address"><span>{escaped["address"]}</span>,</span>'
            )
            + f'<span>{escaped["city"]}</span>'
            + f'<span class="stateZipContainer"><span>{escaped["state"]}</span>'
            + f" <span>{escaped['zip']}</span></span></h2></div>",
            "<div id=breadcrumbs-container>"
            f"<a data-type='neighborhood' title='a > b'>{escaped['neighborhood']}</a></div>",
            f'<img class="logo"{logo_attr}>',
            f'<div class="tab-section active">{plans}</div>',
            f'<div class="tab-section">{plans}</div>',
            '<section class="feesSection feesSectionV2">'
            f'<div id="profileV2FeesWrapper">{facts}</div></section>',
            '<section id="reviewsSection">'
            f'<div class="averageRating">{self.choice(["4.5", " 3 ", "New", "nan"])}</div>'
            '<div class="ratingReviewsWrapper"><p class="renterReviewsLabel">'
            + self.choice(
                ["12 Renter Reviews", "1 Renter Review", "1,234 Renter Reviews"]
            )
            + "</section>",
            self.links(nearby_urls),
        ]
        page = "".join(map(self.maybe, parts))
        truncated = page[: page.rfind(">", 0, len(page) * 2 // 3) + 1]
        return self.choice(
            [page] * 12
            + [None, "", "<h1>Access denied</h1>"]
            + [truncated] * truncated.endswith("n>")
        )

    def crawl(self) -> tuple[list[dict], list[dict]]:
        urls = [building["url"] for building in self.properties]
        search_pages, listing_pages = [], []
        for day in CRAWL_DAYS:
            for search_url in (
                "https://rentals.example/s/a/",
                "https://rentals.example/s/a",
                "https://rentals.example/s/7/",
            ):
                for _ in range(self.randint(1, 2)):
                    label = self.choice(
                        [
                            "Page 1 of 3",
                            "Page 1 of <b>2</b>",
                            "of 02",
                            "of 0",
                            "of many",
                            "of 12345",
                        ]
                    )
                    search_pages.append(
                        (
                            day,
                            search_url,
                            self.maybe(f'<p class="searchResults"><span>{label}</span>')
                            or None,
                        )
                    )
                for page_no in self.choices(
                    range(1, 4), k=3 if day != CRAWL_DAYS[2] else 0
                ):
                    search_pages.append(
                        (
                            day,
                            f"{search_url.rstrip('/')}/{page_no}",
                            self.links(self.choices(urls[:12], k=9)),
                        )
                    )
            for n in [*range(len(urls)), *[0] * 8]:
                url = self.choice(
                    [urls[n]] * 8 + [f" {urls[n]}\n", urls[n][:-1], "no-slash", " "]
                )
                listing_pages.append(
                    (
                        day,
                        url,
                        self.listing_markup(
                            self.properties[n], urls[n - 1 : min(n + 2, 18)]
                        ),
                    )
                )

        def build_fetch_rows(pages):
            rows = [
                {
                    "snapshot_date": day,
                    "url": url,
                    "html": html,
                    "fetched_at": _noon_utc(day)
                    + timedelta(minutes=self.randint(0, 40)),
                }
                for day, url, html in pages
            ]
            return self.numbered(rows, "fetch_id")

        return build_fetch_rows(search_pages), build_fetch_rows(listing_pages)

    def articles(self) -> list[dict]:
        fragments = [
            "<article>",
            "</article>",
            "<h1>",
            "</h1>",
            "<p>",
            "</p>",
            "<nav><ul>",
            "</ul>",
            "<li>",
            "</li>",
            "<li></li>",
            '<a href="/x?a&amp;b">',
            "<a>",
            "</a>",
            '<div class="ad x">',
            "</div>",
            "<footer>",
            "<br>",
            " text ",
            "&copy;",
            "<!-- <p> -->",
            "<style>p {}</style>",
            "1 < 2",
        ]
        pages = [
            f'<html lang="{self.choice(["en", "fr"])}">'
            + "".join(self.choices(fragments, k=60))
            + "<hr>"
            for _ in range(40)
        ]
        return [
            {"page_id": n, "url": None, "html": html}
            for n, html in enumerate([*pages, None, ""])
        ]
