"""CSS selectors for extracting fields from the listing site."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Selectors:
    """The site's CSS selectors. After a layout change, override only the affected ones."""

    # Search page selectors; property links also appear on property pages.
    results_label: str = "p.searchResults > span"
    property_link: str = "a.property-link"

    # Property page selectors.
    name: str = "h1.propertyName"
    tel: str = "div.phoneNumber span"
    address: str = (
        "div.propertyAddressContainer span.delivery-address > span:nth-child(1)"
    )
    city: str = "div.propertyAddressContainer span:nth-child(2)"
    state: str = (
        "div.propertyAddressContainer span.stateZipContainer > span:nth-child(1)"
    )
    zip: str = "div.propertyAddressContainer span.stateZipContainer > span:nth-child(2)"
    neighborhood: str = "div#breadcrumbs-container a[data-type='neighborhood']"
    facts: str = "section.feesSection.feesSectionV2 div#profileV2FeesWrapper"
    logo: str = "img.logo"
    rating: str = "section#reviewsSection div.averageRating"
    num_ratings: str = (
        "section#reviewsSection div.ratingReviewsWrapper > p.renterReviewsLabel"
    )
    plan: str = "div.tab-section.active div.pricingGridItem.multiFamily.hasUnitGrid"

    # Relative to a floor plan element.
    beds: str = "span.detailsTextWrapper > span:nth-child(1)"
    baths: str = "span.detailsTextWrapper > span:nth-child(2)"
    unit: str = "li.unitContainer.js-unitContainerV3"

    # Relative to a unit element.
    unit_no: str = "div.unitColumn.column span:nth-child(2)"
    price: str = "div.pricingColumn.column span:nth-child(2)"
    fallback_price: str = (
        "div.pricingColumn.column div.rent-estimate-button.js-view-rent-estimate > span"
    )
    unit_sqft: str = "div.sqftColumn.column span:nth-child(2)"
    unit_avail: str = (
        "div.availableColumn.column div.availableColumnInnerContainer span:nth-child(1)"
    )


DEFAULT_SELECTORS = Selectors()
