"""Report settings.

Every literal the pricing report depends on lives here, so a deployment can
change a state code, a coupon prefix or the look-back horizon without touching
operator code. ``ReportConfig()`` gives the settings of the Peruvian report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Competitor:
    """One competitor whose scraped shelf prices are compared with ours.

    name         label used in curated links and match candidates ('Alfa')
    site         value of ``competitor_scrapes.site`` for its pages ('alfa')
    column       prefix of its price columns in wide tables ('alfa')
    link_suffix  text a curated link adds after the scraped page address
    url_marker   text that identifies its pages in a match candidate's url
    """

    name: str
    site: str
    column: str
    link_suffix: str = ""
    url_marker: str | None = None


# The two competitors of the report: Alfa pages carry 'alfamarket' in their
# address; Beta is everything else, and its curated links end in an extra '/'.
DEFAULT_COMPETITORS = (
    Competitor(name="Alfa", site="alfa", column="alfa", link_suffix="", url_marker="alfamarket"),
    Competitor(name="Beta", site="beta", column="beta", link_suffix="/", url_marker=None),
)


@dataclass(frozen=True)
class ReportConfig:
    # Order-line scope.
    country: str = "PE"
    facility: str = "LIMA"
    cancelled_status: str = "CANCEL"
    lines_since: dt.date = dt.date(2021, 11, 1)
    report_from: dt.date = dt.date(2022, 1, 1)

    # Promotion feeds: the primary feed is limited to these states and loses
    # placeholder SKUs whose lower-cased text contains one of the markers.
    primary_feed: str = "primary"
    secondary_feed: str = "secondary"
    promo_states: tuple[str, ...] = ("LIMA", "TJL")
    placeholder_markers: tuple[str, ...] = ("nuevo", "crear")
    no_promo_label: str = "sin_promo"
    # Scale of the secondary feed's regular price; None keeps it as stored.
    secondary_price_scale: int | None = None

    # Coupons of staff and partners: their lines count at net value.
    net_coupon_prefixes: tuple[str, ...] = ("POC-MAY-", "MAY-", "POC-FAV-", "FAV-")

    # Customer segment from the reseller's monthly tier.
    wholesale_prefix: str = "mayorista"
    wholesale_label: str = "Mayorista"
    retail_label: str = "No Mayorista"

    # Implicit price factor of the net unit price (an informative valuation).
    implicit_factor: str = "0.92"

    # Cost log.
    cost_facility: str = "LIMA"
    cost_floor: dt.date = dt.date(2021, 1, 1)
    as_of: dt.date = dt.date(2022, 11, 1)

    # Competitor prices.
    competitors: tuple[Competitor, ...] = DEFAULT_COMPETITORS
    default_competitor: str = "Beta"
    plausible_low: str = "0.5"
    plausible_high: str = "2"
    use_matches: bool = True
    # Copy the first competitor's card price into the second's column.
    copy_first_card_price: bool = False

    # Look-back of prices and costs.
    lookback_days: int = 7
    lookback_months: int = 1
    lookback_horizon_days: int = 60
    # Take one look-back value per series instead of one per day.
    lookback_per_series: bool = False

    # Discount measured against the unallocated net unit price.
    discount_against_net: bool = False

    # In-app search demand.
    search_event: str = "search"
    cart_event: str = "add_to_cart"
    event_window_days: int = 31
    app_platforms: tuple[str, ...] = ("IOS", "ANDROID")
    app_group: str = "APP"
    web_platform: str = "WEB"
    home_country: str = "Peru"
    region_facilities: tuple[tuple[str, int], ...] = (("La Libertad", 6),)
    default_facility_id: int = 2
    facility_states: tuple[tuple[int, str], ...] = ((6, "TRJ"),)
    default_facility_state: str = "LIMA"
    catalog_company: str = "CASAPE"
    pareto_threshold: str = "0.8"
    share_scale: int = 4

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    @property
    def as_written(self) -> "ReportConfig":
        """Settings that reproduce the legacy report's literal figures."""
        return replace(
            self,
            secondary_price_scale=0,
            copy_first_card_price=True,
            lookback_per_series=True,
            discount_against_net=True,
        )


DEFAULT = ReportConfig()
