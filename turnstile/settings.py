"""Defaults of the ticketing back office the jobs run against.

Every job takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as dt

# The online sales channels whose catalogs are synchronized, in the order
# their feeds are applied. Order matters: where two tenants supply the same
# image path, the later tenant wins.
CATALOG_TENANTS: tuple[str, ...] = ("WS-7C1F", "WS-2B90", "WS-4E3A", "WS-9D05", "WS-5A6C")

# Processing day the daily jobs default to: the last day of the landed data.
DEFAULT_AS_OF = dt.date(2024, 2, 15)

# Locale codes of the two catalog languages, and the short language names
# used in image paths.
LOCALE_EN = "en-US"
LOCALE_FR = "fr-FR"
IMAGE_LANGUAGES: tuple[tuple[str, str], ...] = (("en", LOCALE_EN), ("fr", LOCALE_FR))

# Attribute codes (objtype) of the localized attribute bags.
OBJTYPE_PRODUCT_NAME = "536"
OBJTYPE_PRODUCT_DETAILS = "537"
OBJTYPE_EVENT_TITLE = "538"
OBJTYPE_EVENT_PHOTO = "539"

# Operations whose pages must all be usable before a tenant's catalog
# snapshot may be merged (image and event-detail pages are not gated).
GATED_OPERATIONS: tuple[str, ...] = (
    "FindAllProducts",
    "FindAllStatisticalGroup",
    "FindAllProductByStatGroup",
    "FindAllEvents",
    "SearchEvent",
)

# Day-search horizon of a catalog run, in days from the run date.
CALENDAR_DAYS = 100

# Key prefixes used when normalizing a requested refresh scope.
TENANT_PREFIX = "WS-"
EVENT_PREFIX = "EVT"

# Campaign rules of the daily visit messages: position, date basis, day
# offset from the processing day, audience segment, sender, subject and
# content URL. Pre-visit rules look at tomorrow's performances, post-visit
# rules at yesterday's gate scans.
CAMPAIGN_RULES: tuple[tuple[int, str, int, str, str, str, str], ...] = (
    (0, "performance", 1, "public", "info@example.com", "Before", "https://example.com/pre"),
    (1, "performance", 1, "member", "members@example.com", "Before", "https://example.com/pre"),
    (2, "usage", -1, "public", "info@example.com", "After", "https://example.com/post"),
    (3, "usage", -1, "member", "members@example.com", "After", "https://example.com/post-members"),
)

# Audience segments: a segment holds the categories linked to a channel whose
# username starts with the segment name.
SEGMENTS: tuple[str, ...] = ("public", "member")

# Home-region postal prefixes: a normalized postal code starting with one of
# these characters is inside the region.
HOME_REGION_POSTAL_CLASS = "^[ML|]"

# Spacing between two sends, in seconds, to respect the mail server's rate.
SEND_GAP_SECONDS = 3
