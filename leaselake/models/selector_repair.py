"""Suggest selectors for a changed site layout by locating known values on its pages.

The history provides each property's known field values. When a page element parses to a field's
known value, a few candidate selectors are generated from the element's path. Frequent candidates
are then evaluated on all pages, exactly as extraction would apply them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from leaselake.analytics.properties import get_latest_details
from leaselake.functions import page_fields
from leaselake.functions.text import empty_to_null, strip
from leaselake.operators.extraction import PROPERTY_TEXT_FIELDS
from leaselake.operators.keyed import top_k_per_key, null_safe_join
from leaselake.operators.page_columns import (
    FirstMatchExtractor,
    CandidateExtractor,
    extract_columns,
)
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.schema import CLEANED_SCHEMA
from leaselake.workspace import materialize, create_local_df

# Maps each property field to the name of the selector that extracts it.
SELECTOR_NAME_BY_FIELD = {
    **{field: field for field in (*PROPERTY_TEXT_FIELDS, "rating", "num_ratings")},
    **dict.fromkeys(("built", "units", "stories"), "facts"),
    "management": "logo",
}

_FIELD_KEY = ("field_name", "selector_name", "current_selector")
_NUMBER_FIELDS = [
    field for field in SELECTOR_NAME_BY_FIELD if CLEANED_SCHEMA[field] != "string"
]


def suggest_selectors(
    pages: DataFrame,
    history: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    k: int = 3,
    min_support: float = 0.05,
) -> DataFrame:
    """Return the top `k` alternative selectors per property field that are mostly correct.

    Of the `n_known` pages with a known value in the history, the current selector fails to return
    it on `n_broken`, and on `n_unrecovered` of those no candidate returns it either. A suggestion
    returns the known value on `n_agreeing` pages, including `n_recovered` broken ones, and a
    different value on `n_differing`. Healthy fields get fallback suggestions; a broken field with
    no fix gets a row with a null suggestion. Fields that share a selector get the same suggestions.

    To exclude page-specific selectors, a candidate must be generated by at least `min_support` of
    either a field's broken pages or its healthy pages. This also keeps the candidate set small.
    """
    pages = pages.withColumn("id", page_fields.parse_property_id(strip("url")))
    known_values = materialize(get_latest_known_values(history), "known")

    candidates = {
        name: [getattr(selectors, name)] for name in SELECTOR_NAME_BY_FIELD.values()
    }
    for name, selector in sorted(
        _propose_frequent_selectors(
            pages, known_values, candidates, min_support
        ).collect()
    ):
        if selector not in candidates[name]:
            candidates[name].append(selector)
    results = materialize(
        _evaluate_selectors(pages, known_values, candidates), "trials"
    )

    gain = col("n_agreeing") - col("n_differing")
    selector = col("suggested_selector")
    selector_window = Window.partitionBy("selector_name", selector)
    score = struct(
        F.sum("n_recovered").over(selector_window), F.sum(gain).over(selector_window)
    )
    # Break ties in favor of selectors with an id or class, which tend to be more stable than tags.
    order_by = [desc("merit"), ~selector.rlike(r"[.#\[]"), length(selector), selector]
    is_current = selector == col("current_selector")
    scored = results.withColumns(
        {"merit": score, "least_gain": F.min(gain).over(selector_window)}
    )
    eligible = scored.filter(~is_current & (col("least_gain") > 0))
    suggestion_cols = ["suggested_selector", "n_agreeing", "n_recovered", "n_differing"]
    top_suggestions = top_k_per_key(eligible, ["field_name"], order_by, k)
    return (
        results.filter(is_current)
        .drop(*suggestion_cols)
        .join(
            top_suggestions.select("field_name", "place", *suggestion_cols),
            "field_name",
            "left",
        )
        .filter(isnotnull("place") | (col("n_broken") > 0))
        .select(
            "field_name", coalesce("place", lit(1)).alias("place"), *results.columns[1:]
        )
    )


def get_latest_known_values(history: DataFrame) -> DataFrame:
    """Return a `known` struct per `id` with each property field's latest value as a string."""
    # Cast to the cleaned type first, because pages show a rating as '3.9' rather than '3.90'.
    texts = (
        col(field).cast(CLEANED_SCHEMA[field]).cast("string")
        for field in SELECTOR_NAME_BY_FIELD
    )
    values = (
        empty_to_null(strip(text)).alias(field)
        for field, text in zip(SELECTOR_NAME_BY_FIELD, texts)
    )
    return get_latest_details(history, list(SELECTOR_NAME_BY_FIELD)).select(
        "id", struct(*values).alias("known")
    )


def parse_field(field: str, element: Column) -> Column:
    """Parse a field from an element's `pieces` and `src` the same way extraction does."""
    pieces = element["pieces"]
    parsed = page_fields.parse_building_facts(pieces) | {
        "management": page_fields.parse_management_name(element["src"]),
        "rating": page_fields.parse_rating(pieces),
        "num_ratings": page_fields.parse_review_count(pieces),
    }
    return parsed.get(field, page_fields.element_text(pieces))


def _read(field: str, element: Column) -> Column:
    return parse_field(field, element).cast("string")


def _first_match_extractors(
    selectors_by_name: dict[str, list[str]],
) -> dict[str, FirstMatchExtractor]:
    return {
        name: FirstMatchExtractor(selectors)
        for name, selectors in selectors_by_name.items()
    }


def _with_candidate_elements(
    pages: DataFrame, known_values: DataFrame, current_selectors: dict[str, list[str]]
) -> DataFrame:
    """Return known pages with each selector's match and the candidate elements (`places`).

    Known values are joined first, so the many elements that can't contain one are never extracted
    or parsed.
    """
    values = array(*(col("known")[field] for field in SELECTOR_NAME_BY_FIELD))
    search_values = {
        "texts": values,
        "numbers": array(*map(_known_number, _NUMBER_FIELDS)),
    }
    return extract_columns(
        null_safe_join(pages.select("id", "html"), known_values, ["id"]).withColumns(
            search_values
        ),
        ["known", *search_values],
        _first_match_extractors(current_selectors)
        | {"places": CandidateExtractor(*search_values)},
    )


def _known_number(field: str) -> Column:
    return col("known")[field].cast("double")


def _propose_frequent_selectors(
    pages: DataFrame,
    known_values: DataFrame,
    current_selectors: dict[str, list[str]],
    min_support: float,
) -> DataFrame:
    """Return the distinct (`selector_name`, `selector`) candidates that meet `min_support`."""

    def build_proposal(field: str, selector_name: str) -> Column:
        known_value = col("known")[field]
        matches = F.filter(
            "places", lambda element: _read(field, element) == known_value
        )
        proposed = flatten(matches["selectors"])
        if selector_name == "facts":
            # Building facts span several elements, so they are read from a common ancestor.
            proposed = concat(proposed, flatten(matches["ancestors"]))
        return struct(
            lit(field).alias("field_name"),
            lit(selector_name).alias("selector_name"),
            _read(field, get(col(selector_name)["elements"], 0))
            .eqNullSafe(known_value)
            .alias("is_sound"),
            array_distinct(proposed).alias("proposed"),
        )

    group_cols = ["field_name", "selector_name", "is_sound"]
    counts = materialize(
        _with_candidate_elements(pages, known_values, current_selectors)
        .select(
            inline(
                array(
                    *(build_proposal(*item) for item in SELECTOR_NAME_BY_FIELD.items())
                )
            )
        )
        .select(*group_cols, posexplode("proposed").alias("at", "selector"))
        .groupBy(*group_cols, "selector")
        .agg(count("*").alias("n_pages"), count_if(col("at") == 0).alias("n_firsts")),
        "proposals",
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n_firsts").alias("n_proposing"))
    is_frequent = col("n_pages") >= col("n_proposing") * min_support
    frequent_selectors = null_safe_join(counts, totals, group_cols).filter(is_frequent)
    return frequent_selectors.select("selector_name", "selector").distinct()


def _evaluate_selectors(
    pages: DataFrame, known_values: DataFrame, candidates: dict[str, list[str]]
) -> DataFrame:
    """Count page outcomes per field and candidate. Each list starts with the current selector."""

    def parse_matches(field: str, selector_name: str) -> Column:
        values = transform(
            col(selector_name)["elements"], lambda element: _read(field, element)
        )
        return struct(
            values.alias("shown"), col(selector_name)["at"].alias("at")
        ).alias(field)

    def compare_to_known(field: str) -> Column:
        known_value = col("known")[field]
        parsed = col(field)
        return struct(
            lit(field).alias("field_name"),
            known_value.isNotNull().alias("is_known"),
            transform(
                parsed["at"], lambda index: get(parsed["shown"], index) == known_value
            ).alias("agrees"),
        )

    page_matches = extract_columns(pages, ["id"], _first_match_extractors(candidates))
    page_matches = page_matches.select(
        "id", *(parse_matches(*item) for item in SELECTOR_NAME_BY_FIELD.items())
    )
    # Pre-aggregate pages with identical outcomes before exploding to one row per selector.
    outcomes = (
        null_safe_join(page_matches, known_values, ["id"])
        .select(inline(array(*map(compare_to_known, SELECTOR_NAME_BY_FIELD))))
        .filter("is_known")
        .groupBy("field_name", "agrees")
        .count()
    )
    selector_lookup = create_local_df(
        pages.sparkSession,
        [
            (field, name, candidates[name][0], candidates[name])
            for field, name in SELECTOR_NAME_BY_FIELD.items()
        ],
        dict.fromkeys(_FIELD_KEY, "string") | {"suggested_selector": "array<string>"},
    )

    def count_pages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    agrees = col("agrees")
    is_broken = col("is_broken")
    return (
        outcomes.join(broadcast(selector_lookup), "field_name")
        .select(
            *_FIELD_KEY,
            "count",
            (~agrees[0].eqNullSafe(True)).alias("is_broken"),
            (array_position(agrees, True) == 0).alias("is_lost"),
            inline(arrays_zip("suggested_selector", "agrees")),
        )
        .groupBy(*_FIELD_KEY, "suggested_selector")
        .agg(
            F.sum("count").alias("n_known"),
            count_pages_if(is_broken).alias("n_broken"),
            count_pages_if(col("is_lost")).alias("n_unrecovered"),
            count_pages_if(agrees).alias("n_agreeing"),
            count_pages_if(agrees & is_broken).alias("n_recovered"),
            count_pages_if(~agrees).alias("n_differing"),
        )
    )
