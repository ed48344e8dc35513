"""The group's reporting vocabularies, as ordered rule sets.

Each list is the business's own mapping, written in the order it is
applied.  Jobs build their ``CASE`` chains from these lists through
``paceworks.functions.rules.classify``.
"""

from __future__ import annotations

from paceworks.functions.rules import Rule, equals_rules

# Numeric web-shop order channel to its display label; other codes give NULL.
ORDER_CHANNEL_LABELS = equals_rules([
    (1, "Online Website"),
    (2, "Online App"),
    (3, "Online Chatbot"),
    (4, "Offline Website"),
    (10, "Booking Theme Park"),
    (11, "Theme Park App"),
])

# Sale-channel key (exact text) to its display label; other text gives NULL.
SALE_CHANNEL_LABELS = equals_rules([
    ("online", "Online"),
    ("corporation", "Công ty"),
    ("customerservice", "Chăm sóc khách hàng"),
    ("property", "Cơ sở"),
    ("internal", "Nội bộ"),
    ("travelagent", "Đại lý"),
    ("b2b", "B2B"),
])

# Loyalty programme token, matched case-insensitively, and the non-member bucket.
MEMBERSHIP_TOKEN = "pearl"
NON_MEMBER = "NON PEARL"

# Basket type from the comma-joined item types of an order, first match on
# substrings: hotel and flight together make a bundle.
BASKET_RULES = [
    Rule("all_contain", ("4", "3"), "BUNDLE"),
    Rule("contains", "5", "THEME_PARK"),
    Rule("contains", "4", "HOTEL"),
    Rule("contains", "3", "FLIGHT"),
    Rule("contains", "2", "TOUR"),
    Rule("contains", "1", "VOUCHER"),
    Rule("contains", "7", "THEME_PARK_TOUR"),
]
# The digits the basket rules test, so they can be aggregated per item.
BASKET_DIGITS = ("1", "2", "3", "4", "5", "7")

# Reporting channel of a reservation row, from its distribution channel.
RESERVATION_CHANNEL_RULES = [
    Rule("in", ("WEB", "MOBILE APP", "ECOM - B2B"), "WEBSITE/APP"),
    Rule("startswith", "OTA", "OTAs"),
    Rule("equals", "WHOLESALE - KITE TOURS", "OTAs"),
    Rule("equals", "GDS", "GDS"),
    Rule("equals", "CALL CENTER", "CALL CENTER"),
]
RESERVATION_CHANNEL_DEFAULT = "TA"

# The channel dimension's own rule set, which differs from the row-level one.
DIMENSION_CHANNEL_RULES = [
    Rule("in", ("WEB", "MOBILE APP"), "WEBSITE/APP"),
    Rule("equals", "ECOM - B2B", "BTB"),
    Rule("startswith", "OTA", "OTAs"),
    Rule("equals", "GDS", "GDS"),
    Rule("equals", "CALL CENTER", "CALL CENTER"),
    Rule("equals", "CHANNEL CONNECT", "CHANNEL MANAGER"),
]
DIMENSION_CHANNEL_DEFAULT = "TA"

# Partner brands left out of the reservation reports.
PARTNER_ORGANISATION = "Northwind"
PARTNER_PROPERTY_PATTERN = "[Nn]orthwind|NORTHWIND"
# Pseudo room types that are not rooms.
PSEUDO_ROOM_TYPES = ("PM", "PF")

# Property name spelling to canonical property code: case-sensitive
# regular expressions found anywhere in the name, first match wins.
CANONICAL_PROPERTY_RULES = [
    Rule("regex", "Lotus Bay Resort", "LBR"),
    Rule("regex", "Lotus Bay +Villas", "LBV"),
    Rule("regex", "Coral Cape", "CCH"),
    Rule("regex", "Sage Garden", "SGR"),
    Rule("regex", "Sage Golf", "SGG"),
    Rule("regex", "Amber Dunes", "AMB"),
    Rule("regex", "Amber City", "AMC"),
    Rule("regex", "Moonwater Island", "MWI"),
    Rule("regex", "Moonwater Safari +Lodge", "MWS"),
    Rule("regex", "Teal Harbou?r Hotel", "TLH"),
    Rule("regex", "^Teal Harbour Express", "TLX"),
]

# Property name to destination: case-sensitive substrings, accents matter.
DESTINATION_RULES = [
    Rule("contains", "Hải Lam", "Hải Lam"),
    Rule("contains", "Sơn Thủy", "Sơn Thủy"),
    Rule("contains", "Đồi Cát", "Đồi Cát"),
    Rule("contains", "Bến Mây", "Bến Mây"),
]

# Property name to sales region: case-sensitive regular expressions.
REGION_RULES = [
    Rule("regex", "Lotus|Coral", "Region 1"),
    Rule("regex", "Sage|Amber", "Region 2"),
    Rule("regex", "Moonwater|Teal", "Region 3"),
]

# Room class from a normalised room-type name, after the villa tests.
ROOM_CLASS_KEYWORDS = [
    Rule("contains", "PENTHOUSE", "PENTHOUSE"),
    Rule("contains", "SUITE", "SUITE"),
    Rule("contains", "BUNGALOW", "BUNGALOW"),
    Rule("contains", "FAMILY", "FAMILY"),
    Rule("contains", "STUDIO", "STUDIO"),
    Rule("contains", "TWIN", "DELUXE TWIN"),
]
ROOM_CLASS_DEFAULT = "DELUXE"
# A villa's bedroom count: a digit followed by '-BEDROOM' or ' BEDROOM'.
VILLA_BEDROOMS_PATTERN = "([0-9])[- ]BEDROOM"

# Meal plan of a rate plan, read from the upper-cased rate plan name; the
# Local-language nationality codes recoded to the country code.
NATIONALITY_RECODES = {"vi": "VN", "VI": "VN"}

# Market group for bookings whose market code has no group.
DEFAULT_MARKET_GROUP = "11. Khách khác - Others"

# Revenue classes the pace report leaves out of actual revenue.
EXCLUDED_REVENUE_DESCRIPTIONS = ("00.Non revenue", "", "99.Other", "08.Golf")
EXCLUDED_SUB_REVENUE_CLASSES = (
    "RC0205", "RC0206", "RC0207", "RC0208", "RC0902",
    "RC0502", "RC0702", "RC1002", "RC0302", "RC0402",
)

# Defaults when a profile has no sales owner mapping.
NO_ACCOUNT = "NO PROFILE"
NO_SALES_GROUP = "NO SIC"
NO_SALESPERSON = "NO-SIC"

# Sales departments the pace report covers, and the resort reported under another.
PACE_DEPARTMENTS = ("SALES NORTH", "SALES SOUTH")
RESORT_MERGES = {"LBV": "LBR"}

# Payment status of a paid order.
PAID_STATUS = 2

# Time zone of the group's local business day.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"

# Reservation status that is not live.
CANCELLED_STATUS = "Cancelled"

# Reservations that count as sold.
LIVE_STATUSES = ("Confirmed", "Reserved", "Checked In", "Checked Out")

# Countries by nationality code or name to blocs, and blocs to the markets of the package report.
COUNTRY_BLOCS = {"VN": "Vietnam", "KR": "South Korea", "Korea": "South Korea", "US": "US-Canada", "CA": "US-Canada",
                 "AU": "Australia"}
BLOC_MARKETS = {"Vietnam": "Vietnam", "South Korea": "South Korea", "US-Canada": "USA-Canada-Aus",
                "Australia": "USA-Canada-Aus"}
OTHER_COUNTRIES = "Others"
