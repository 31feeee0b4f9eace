"""Extract property fields from redesigned pages using locator rules learned per day.

The history is only used to locate a field, by finding the locators that return the known values of
known properties. Values are always read from the page, so new properties and changed values are
extracted correctly. A day may mix layouts, so a rule is an ordered list of locators and the first
one present on a page is used. Pages that still have the old layout get separate rules, since an old
selector can be correct on them but match a different element on redesigned pages.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from leaselake.functions.page_fields import parse_property_id
from leaselake.functions.text import strip
from leaselake.models.selector_repair import (
    SELECTOR_NAME_BY_FIELD,
    get_latest_known_values,
    parse_field,
)
from leaselake.operators.extraction import extract_page_rows, explode_units
from leaselake.operators.keyed import top_k_per_key, null_safe_join
from leaselake.operators.locators import LocatorExtractor
from leaselake.operators.page_columns import extract_columns
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.workspace import materialize, create_local_df

_LAYOUT_FIELDS = {"snapshot_date": "date", "looks_old": "boolean"}
_RULE_FIELDS = _LAYOUT_FIELDS | {"field_name": "string"}
_REPAIR_KEY_SCHEMA = {"snapshot_date": "date", "field_name": "string"}
# Locators that reach this fraction of the best gain differ only by noise, so syntax breaks the tie.
_NEAR_BEST_RATIO = 0.95
_QUALIFIER_SUFFIX_PATTERN = r"(\]|[.#][\w-]+)\z"


class RepairThresholds(NamedTuple):
    """Thresholds for detecting a broken field and accepting a replacement locator.

    A field is healthy if its selector returns the known value on at least `min_sound` of the day's
    pages that contain that value. A locator must return it on `min_support` of a layout's known
    pages, to avoid overfitting to individual pages, and on `min_precision` of the pages it applies
    to, to rule out chance matches. The precision threshold is low because values do change,
    especially review counts.
    """

    min_sound: float = 0.5
    min_support: float = 0.02
    min_precision: float = 0.25


class FieldRepair(NamedTuple):
    """A broken field on one day, with the locators that extract it from new and old layouts.

    Of the `n_known` pages with a known value in the history, `n_shown` contain it anywhere,
    `n_sound` at the configured selector and `n_recovered` at the learned locators. `is_repaired` is
    true if the locators outperform the configured selector.
    """

    snapshot_date: date
    field_name: str
    is_repaired: bool
    n_known: int
    n_shown: int
    n_sound: int
    n_recovered: int
    locators: list[str]
    old_locators: list[str]


def learn_repairs(
    pages: DataFrame,
    history: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    thresholds: RepairThresholds = RepairThresholds(),
) -> list[FieldRepair]:
    """Learn one repair per day and broken field. Fields without known values count as healthy."""
    evidence = materialize(
        _build_locator_evidence(pages, history, selectors), "evidence"
    )
    field_health = (
        _explode_fields(evidence)
        .groupBy(*_REPAIR_KEY_SCHEMA)
        .agg(
            count_if("is_known").alias("n_known"),
            count_if(size("right") > 0).alias("n_shown"),
            count_if(array_contains("right", col("usual"))).alias("n_sound"),
        )
    )
    n_sound = col("n_sound")
    is_broken = (n_sound == 0) | (n_sound < thresholds.min_sound * col("n_shown"))
    broken_fields = sorted(
        field_health.filter(is_broken & (col("n_known") > 0)).collect()
    )
    if not broken_fields:
        return []

    repair_keys = create_local_df(
        pages.sparkSession, [row[:2] for row in broken_fields], _REPAIR_KEY_SCHEMA
    )
    trials = _build_locator_trials(evidence, repair_keys, thresholds)
    rules = defaultdict(list)
    n_recovered = defaultdict(int)
    for day, is_old_layout, field, locator, n_correct in _select_locators_greedily(
        materialize(trials, "trials"), thresholds
    ):
        rules[day, field, is_old_layout].append(locator)
        n_recovered[day, field] += n_correct
    return [
        FieldRepair(
            *(day, field, n_recovered[day, field] > n_sound),
            *(n_known, n_shown, n_sound, n_recovered[day, field]),
            *(rules[day, field, False], rules[day, field, True]),
        )
        for day, field, n_known, n_shown, n_sound in broken_fields
    ]


def extract_units_with_repairs(
    pages: DataFrame,
    repairs: Sequence[FieldRepair],
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Like `extract_units`, but read broken fields with their locators (null if none matches)."""
    rules = defaultdict(lambda: dict.fromkeys(SELECTOR_NAME_BY_FIELD))
    for repair in repairs:
        rules[repair.snapshot_date, False][repair.field_name] = repair.locators
        rules[repair.snapshot_date, True][repair.field_name] = repair.old_locators
    rule_schema = _LAYOUT_FIELDS | {
        f"rule_{field}": "array<string>" for field in SELECTOR_NAME_BY_FIELD
    }
    rule_rows = [(*key, *by_field.values()) for key, by_field in rules.items()]

    def find_elements(locator: Column) -> Column:
        return F.filter(
            "elements", lambda element: array_contains(element["locators"], locator)
        )

    def resolve_field(field: str) -> Column:
        rule = col(f"rule_{field}")
        element = get(flatten(transform(rule, find_elements)), 0)
        return when(rule.isNull(), col(field)).otherwise(parse_field(field, element))

    used_locators = {
        locator
        for repair in repairs
        for locator in repair.locators + repair.old_locators
    }
    return explode_units(
        extract_page_rows(
            pages,
            selectors,
            elements=LocatorExtractor(
                _configured_selectors(selectors), selectors.plan, used_locators
            ),
        )
        .withColumn(
            "looks_old", _is_old_layout(flatten("elements.locators"), selectors)
        )
        .join(
            broadcast(create_local_df(pages.sparkSession, rule_rows, rule_schema)),
            list(_LAYOUT_FIELDS),
            "left",
        )
        .withColumns({field: resolve_field(field) for field in SELECTOR_NAME_BY_FIELD})
    )


def _configured_selectors(selectors: Selectors) -> list[str]:
    return sorted(
        {getattr(selectors, name) for name in SELECTOR_NAME_BY_FIELD.values()}
    )


def _is_old_layout(page_locators: Column, selectors: Selectors) -> Column:
    """Check whether more than half of the configured selectors match on the page."""
    configured = _configured_selectors(selectors)
    return 2 * size(array_intersect(page_locators, lit(configured))) > len(configured)


def _build_locator_evidence(
    pages: DataFrame, history: DataFrame, selectors: Selectors
) -> DataFrame:
    """List each known page's locators (`present`) and the correct ones per field (`right`)."""

    def build_field_evidence(field: str, selector_name: str) -> Column:
        known_value = col("known")[field]
        matches = F.filter(
            "elements",
            lambda element: parse_field(field, element).cast("string") == known_value,
        )
        return struct(
            lit(field).alias("field_name"),
            lit(getattr(selectors, selector_name)).alias("usual"),
            known_value.isNotNull().alias("is_known"),
            flatten(matches["locators"]).alias("right"),
        )

    pages = pages.withColumn("id", parse_property_id(strip("url")))
    extractors = {
        "elements": LocatorExtractor(_configured_selectors(selectors), selectors.plan)
    }
    known_values = materialize(get_latest_known_values(history), "known")
    page_locators = flatten("elements.locators")
    return null_safe_join(
        extract_columns(pages, ["id", "snapshot_date"], extractors),
        known_values,
        ["id"],
    ).select(
        "snapshot_date",
        _is_old_layout(page_locators, selectors).alias("looks_old"),
        page_locators.alias("present"),
        array(
            *(build_field_evidence(*item) for item in SELECTOR_NAME_BY_FIELD.items())
        ).alias("fields"),
    )


def _explode_fields(evidence: DataFrame) -> DataFrame:
    return evidence.select(*_LAYOUT_FIELDS, "present", inline("fields"))


def _build_locator_trials(
    evidence: DataFrame, repair_keys: DataFrame, thresholds: RepairThresholds
) -> DataFrame:
    """Return evidence per page and broken field for the locators with `min_right` support."""
    field_evidence = _explode_fields(evidence).join(
        broadcast(repair_keys), list(_REPAIR_KEY_SCHEMA)
    )
    min_correct = (count_if("is_known") * thresholds.min_support).alias("min_right")
    counts = (
        field_evidence.withColumn("locator", explode("right"))
        .groupBy(*_RULE_FIELDS, "locator")
        .count()
    )
    frequent_locators = materialize(
        null_safe_join(
            counts,
            field_evidence.groupBy(*_RULE_FIELDS).agg(min_correct),
            list(_RULE_FIELDS),
        )
        .filter(col("count") >= col("min_right"))
        .groupBy(*_RULE_FIELDS, "min_right")
        .agg(collect_list("locator").alias("regular")),
        "locators",
    )
    # Prune each page's large locator array once, before exploding to one row per field.
    layout_locators = array_distinct(flatten(collect_list("regular"))).alias("regular")
    candidates = array_intersect("present", "regular").alias("present")
    pruned = null_safe_join(
        evidence,
        frequent_locators.groupBy(*_LAYOUT_FIELDS).agg(layout_locators),
        list(_LAYOUT_FIELDS),
    )
    pruned = _explode_fields(pruned.select(*_LAYOUT_FIELDS, candidates, "fields"))
    return null_safe_join(pruned, frequent_locators, list(_RULE_FIELDS)).select(
        *_RULE_FIELDS, "min_right", "usual", "right", candidates
    )


def _select_locators_greedily(
    remaining_trials: DataFrame, thresholds: RepairThresholds
) -> list[tuple]:
    """Return each rule's locators in order, repeatedly picking the best for the uncovered pages.

    Each iteration covers at least `min_support` of a rule's pages, which bounds their number.
    """
    selected = []
    while best := _best_locators(remaining_trials, thresholds).collect():
        selected += best
        schema = _RULE_FIELDS | {"locator": "string", "n_right": "bigint"}
        remaining_trials = (
            remaining_trials.join(
                broadcast(create_local_df(remaining_trials.sparkSession, best, schema)),
                [*_RULE_FIELDS],
            )
            .filter(~array_contains("present", col("locator")))
            .drop("locator", "n_right")
        )
    return selected


def _best_locators(trials: DataFrame, thresholds: RepairThresholds) -> DataFrame:
    locator = col("locator")
    n_correct = col("n_right")
    is_correct = array_contains("right", locator)
    scores = (
        trials.withColumn("locator", explode("present"))
        .groupBy(*_RULE_FIELDS, "min_right", "usual", "locator")
        .agg(
            count("*").alias("n_decided"),
            count_if(is_correct).alias("n_right"),
            count_if(~is_correct & (size("right") > 0)).alias("n_missed"),
        )
    )
    gain = n_correct - col("n_missed")
    min_correct = greatest("min_right", thresholds.min_precision * col("n_decided"))
    candidates = (
        scores.filter((gain > 0) & (n_correct >= min_correct))
        .withColumn("best_gain", F.max(gain).over(Window.partitionBy(*_RULE_FIELDS)))
        .filter(gain >= _NEAR_BEST_RATIO * col("best_gain"))
    )
    # If a page lacks the field, a bare tag or positional locator matches a neighboring element.
    # Prefer locators with an id, class, attribute or label, which match nothing in that case.
    syntax_order = [
        locator != col("usual"),
        ~locator.rlike(_QUALIFIER_SUFFIX_PATTERN),
        ~locator.endswith("'"),
    ]
    order_by = [*syntax_order, gain.desc(), "n_decided", length(locator), locator]
    return top_k_per_key(candidates, list(_RULE_FIELDS), order_by, 1).select(
        *_RULE_FIELDS, locator, n_correct
    )
