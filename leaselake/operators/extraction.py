"""Extract properties, floor plans and unit listings from stored property pages.

Unparseable values become null and the row is kept, so one malformed field never drops a property's
units. Each fetch is processed independently; nothing is deduplicated here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from leaselake.functions import page_fields as fields
from leaselake.functions.text import strip
from leaselake.operators.page_columns import (
    AttributeExtractor,
    CountExtractor,
    NestedExtractor,
    Extractor,
    TextExtractor,
    extract_columns,
)
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.schema import FIELDS, PAGE_POSITION_SCHEMA

PROPERTY_TEXT_FIELDS = (
    "name",
    "tel",
    "address",
    "city",
    "state",
    "zip",
    "neighborhood",
)


def is_blank_page() -> Column:
    """Return whether the page's `html` is null or empty."""
    return coalesce(octet_length("html"), lit(0)) == 0


def properties(pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Extract each page's identity, contact and location, with `page_error` set if parsing fails."""
    extracted_df = extract_columns(
        pages.withColumn("is_blank", is_blank_page()),
        ["fetch_id", "snapshot_date", "url", "is_blank"],
        _pieces(selectors, *PROPERTY_TEXT_FIELDS),
    )
    error = when(col("is_blank"), "no_html").when(isnull("name"), "no_name")
    return extracted_df.select(
        "fetch_id", "snapshot_date", *_identity_columns(), error.alias("page_error")
    )


def parse_property_facts(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract each page's building facts, management company, rating and review count."""
    return extract_columns(pages, ["fetch_id"], _fact_extractors(selectors)).select(
        "fetch_id", *_fact_columns()
    )


def parse_floor_plans(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract each floor plan in the active tab, with its bed, bath and listed unit counts."""
    plan_extractor = NestedExtractor(
        selectors.plan,
        **_room_extractors(selectors),
        n_units=CountExtractor(selectors.unit),
    )
    plans_df = _explode_with_position(
        extract_columns(pages, ["fetch_id"], {"plans": plan_extractor}),
        "plans",
        "plan_no",
    )
    return plans_df.select("fetch_id", "plan_no", *_room_columns(), "n_units")


def parse_unit_offers(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract each listed unit's number, rent, square footage and move-in date."""
    plan_extractor = NestedExtractor(selectors.plan, offers=_offer_extractor(selectors))
    extracted_df = extract_columns(
        pages, ["fetch_id", "snapshot_date"], {"plans": plan_extractor}
    )
    offers_df = _explode_with_position(
        _explode_with_position(extracted_df, "plans", "plan_no"), "offers", "unit_pos"
    )
    return offers_df.select(*PAGE_POSITION_SCHEMA, *_offer_columns())


def extract_units(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Return one row per listed unit with all listing fields, parsing each page only once."""
    return explode_units(extract_page_rows(pages, selectors))


def extract_page_rows(
    pages: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    **extra_extractors: Extractor,
) -> DataFrame:
    """Return one row per page with its property fields, raw `plans` and any extra columns."""
    plan_extractor = NestedExtractor(
        selectors.plan,
        **_room_extractors(selectors),
        offers=_offer_extractor(selectors),
    )
    extractors = (
        _pieces(selectors, *PROPERTY_TEXT_FIELDS)
        | _fact_extractors(selectors)
        | {"plans": plan_extractor}
    )
    extracted_df = extract_columns(
        pages, ["fetch_id", "snapshot_date", "url"], extractors | extra_extractors
    )
    return extracted_df.select(
        "fetch_id",
        "snapshot_date",
        *_identity_columns(),
        *_fact_columns(),
        "plans",
        *extra_extractors,
    )


def explode_units(page_rows_df: DataFrame) -> DataFrame:
    """Explode the output of `extract_page_rows` into one row per unit with all listing fields."""
    plans_df = _explode_with_position(page_rows_df, "plans", "plan_no").select(
        "*", *_room_columns()
    )
    units_df = _explode_with_position(plans_df, "offers", "unit_pos")
    typed_df = units_df.select(
        *plans_df.drop("offers").columns, "unit_pos", *_offer_columns()
    )
    return typed_df.select(*PAGE_POSITION_SCHEMA, "snapshot_date", *FIELDS)


def extract_selector_values(
    pages: DataFrame, selectors: dict[str, str], key_col: str = "page_id"
) -> DataFrame:
    """Return the match count and the first match's text and href per page and named selector."""
    extractors, result_structs = {}, []
    for i, (name, selector) in enumerate(selectors.items()):
        extractors |= {
            f"count_{i}": CountExtractor(selector),
            f"pieces_{i}": TextExtractor(selector),
            f"hrefs_{i}": AttributeExtractor(selector, "href"),
        }
        result_structs.append(
            struct(
                lit(name).alias("selector_name"),
                col(f"count_{i}").alias("n_matches"),
                fields.element_text(f"pieces_{i}").alias("first_text"),
                get(f"hrefs_{i}", 0).alias("first_href"),
            )
        )
    return extract_columns(pages, [key_col], extractors).select(
        key_col, inline(array(*result_structs))
    )


def _explode_with_position(
    df: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array of structs, flattening their fields and adding a 1-based `position_col`."""
    other_cols = df.drop(array_col).columns
    exploded_df = df.select(*other_cols, posexplode(array_col))
    return exploded_df.select(
        *other_cols, (col("pos") + 1).alias(position_col), "col.*"
    )


def _pieces(selectors: Selectors, *names: str) -> dict[str, Extractor]:
    return {name: TextExtractor(getattr(selectors, name)) for name in names}


def _identity_columns() -> list[Column]:
    url = strip("url")
    text_cols = [fields.element_text(name).alias(name) for name in PROPERTY_TEXT_FIELDS]
    return [fields.parse_property_id(url).alias("id"), url.alias("url"), *text_cols]


def _fact_extractors(selectors: Selectors) -> dict[str, Extractor]:
    logo_extractor = AttributeExtractor(selectors.logo, "src")
    return _pieces(selectors, "facts", "rating", "num_ratings") | {
        "logos": logo_extractor
    }


def _fact_columns() -> list[Column]:
    return [
        *(
            fact.alias(name)
            for name, fact in fields.parse_building_facts("facts").items()
        ),
        fields.parse_management_name(get("logos", 0)).alias("management"),
        fields.parse_rating("rating").alias("rating"),
        fields.parse_review_count("num_ratings").alias("num_ratings"),
    ]


def _room_extractors(selectors: Selectors) -> dict[str, Extractor]:
    return _pieces(selectors, "beds", "baths")


def _room_columns() -> list[Column]:
    return [
        fields.parse_beds("beds").alias("unit_beds"),
        fields.parse_baths("baths").alias("unit_baths"),
    ]


def _offer_extractor(selectors: Selectors) -> Extractor:
    extractors = _pieces(
        selectors, "unit_no", "price", "fallback_price", "unit_sqft", "unit_avail"
    )
    return NestedExtractor(selectors.unit, **extractors)


def _offer_columns() -> list[Column]:
    return [
        fields.element_text("unit_no").alias("unit_no"),
        fields.parse_price("price", "fallback_price").alias("unit_price"),
        fields.parse_sqft("unit_sqft").alias("unit_sqft"),
        fields.parse_availability("unit_avail", col("snapshot_date")).alias(
            "unit_avail"
        ),
    ]
