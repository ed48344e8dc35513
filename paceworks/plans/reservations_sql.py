"""Reference SQL (DuckDB dialect) stating what the reservation jobs return."""

from __future__ import annotations

from paceworks.plans.links_sql import RESERVATION_ORDER_LINK_SQL

_IN_SCOPE = """NOT contains(organization, 'Northwind')
  AND room_type_codes NOT IN ('PM', 'PF')
  AND NOT regexp_matches(property_name, '[Nn]orthwind|NORTHWIND')"""

RESERVATIONS_IN_SCOPE_SQL = f"""
SELECT id, organization, status, property_code, property_name, room_type_codes,
       distribution_channel, arrival_date, departure_date, Total
FROM crs_reservations
WHERE {_IN_SCOPE}
"""

RESERVATION_CHANNEL_CASE = """CASE WHEN distribution_channel IN ('WEB', 'MOBILE APP', 'ECOM - B2B') THEN 'WEBSITE/APP'
       WHEN starts_with(distribution_channel, 'OTA') THEN 'OTAs'
       WHEN distribution_channel = 'WHOLESALE - KITE TOURS' THEN 'OTAs'
       WHEN distribution_channel = 'GDS' THEN 'GDS'
       WHEN distribution_channel = 'CALL CENTER' THEN 'CALL CENTER'
       ELSE 'TA' END"""

RESERVATION_CHANNEL_GROUP_SQL = f"""
SELECT distribution_channel,
  {RESERVATION_CHANNEL_CASE} AS channels
FROM (SELECT DISTINCT distribution_channel FROM crs_reservations)
"""

CHANNEL_DIMENSION_SQL = """
SELECT DISTINCT
  CASE WHEN distribution_channel IN ('WEB', 'MOBILE APP') THEN 'WEBSITE/APP'
       WHEN distribution_channel = 'ECOM - B2B' THEN 'BTB'
       WHEN starts_with(distribution_channel, 'OTA') THEN 'OTAs'
       WHEN distribution_channel = 'GDS' THEN 'GDS'
       WHEN distribution_channel = 'CALL CENTER' THEN 'CALL CENTER'
       WHEN distribution_channel = 'CHANNEL CONNECT' THEN 'CHANNEL MANAGER'
       ELSE 'TA' END AS Channels
FROM crs_reservations WHERE NOT contains(organization, 'Northwind')
"""

_CANONICAL = """CASE WHEN regexp_matches(property_name, 'Lotus Bay Resort') THEN 'LBR'
       WHEN regexp_matches(property_name, 'Lotus Bay +Villas') THEN 'LBV'
       WHEN regexp_matches(property_name, 'Coral Cape') THEN 'CCH'
       WHEN regexp_matches(property_name, 'Sage Garden') THEN 'SGR'
       WHEN regexp_matches(property_name, 'Sage Golf') THEN 'SGG'
       WHEN regexp_matches(property_name, 'Amber Dunes') THEN 'AMB'
       WHEN regexp_matches(property_name, 'Amber City') THEN 'AMC'
       WHEN regexp_matches(property_name, 'Moonwater Island') THEN 'MWI'
       WHEN regexp_matches(property_name, 'Moonwater Safari +Lodge') THEN 'MWS'
       WHEN regexp_matches(property_name, 'Teal Harbou?r Hotel') THEN 'TLH'
       WHEN regexp_matches(property_name, '^Teal Harbour Express') THEN 'TLX' END"""

CANONICAL_PROPERTY_SQL = f"""
SELECT property_name,
  {_CANONICAL} AS canonical_code
FROM (SELECT DISTINCT property_name FROM crs_reservations)
"""

PROPERTY_DIMENSION_SQL = """
SELECT full_name AS propertyname,
  CASE WHEN contains(full_name, 'Hải Lam') THEN 'Hải Lam'
       WHEN contains(full_name, 'Sơn Thủy') THEN 'Sơn Thủy'
       WHEN contains(full_name, 'Đồi Cát') THEN 'Đồi Cát'
       WHEN contains(full_name, 'Bến Mây') THEN 'Bến Mây' END AS destination,
  CASE WHEN regexp_matches(full_name, 'Lotus|Coral') THEN 'Region 1'
       WHEN regexp_matches(full_name, 'Sage|Amber') THEN 'Region 2'
       WHEN regexp_matches(full_name, 'Moonwater|Teal') THEN 'Region 3' END AS Region
FROM (SELECT DISTINCT full_name FROM property_map WHERE full_name IS NOT NULL)
"""

RESERVATION_STAY_DATES_SQL = """
SELECT id, CAST((booking_date AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS booking_local_date,
       CAST(arrival_date AT TIME ZONE 'UTC' AS DATE) AS arrival,
       CAST(departure_date AT TIME ZONE 'UTC' AS DATE) AS departure,
       CAST(CAST(departure_date AT TIME ZONE 'UTC' AS DATE)
            - CAST(arrival_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS nights
FROM crs_reservations
"""

RESERVATION_NATIONALITY_COUNTS_SQL = """
SELECT CASE WHEN Nationality IN ('vi', 'VI') THEN 'VN' ELSE Nationality END AS nation_code,
       count(DISTINCT id) AS reservations
FROM crs_reservations GROUP BY 1
"""

RESERVATION_QUARANTINE_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN arrival_date IS NULL OR departure_date IS NULL THEN 'missing dates'
              WHEN departure_date < arrival_date THEN 'departure before arrival'
              WHEN property_code IS NULL THEN 'missing property'
              ELSE 'valid' END AS reason
  FROM crs_reservations) GROUP BY reason
"""

_DESTINATION = """CASE WHEN contains({c}, 'Hải Lam') THEN 'Hải Lam'
       WHEN contains({c}, 'Sơn Thủy') THEN 'Sơn Thủy'
       WHEN contains({c}, 'Đồi Cát') THEN 'Đồi Cát'
       WHEN contains({c}, 'Bến Mây') THEN 'Bến Mây' END"""

# The package of a rate plan, at any property and at each: only where all rows of the sheet agree.
_PACKAGES = f"""
plans AS (SELECT rate_plan_code, room_package, {_CANONICAL} AS property FROM mapping_sheets WHERE room_package IS NOT NULL),
anywhere AS (SELECT rate_plan_code, min(room_package) AS package FROM plans GROUP BY 1 HAVING count(DISTINCT room_package) = 1),
here AS (SELECT rate_plan_code, property, min(room_package) AS package FROM plans GROUP BY 1, 2
         HAVING count(DISTINCT room_package) = 1)"""

RESERVATION_REPORT_SQL = f"""
WITH {_PACKAGES},
names AS (
  SELECT property_code AS code, min(full_name) AS name FROM property_map
  WHERE property_code IS NOT NULL AND full_name IS NOT NULL GROUP BY 1),
scoped AS (
  SELECT *, {_CANONICAL} AS property, CASE WHEN Nationality IN ('vi', 'VI') THEN 'VN' ELSE Nationality END AS nation
  FROM crs_reservations WHERE {_IN_SCOPE})
SELECT DISTINCT
  CAST((booking_date AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS booking_date,
  CAST(arrival_date AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
  CAST(departure_date AT TIME ZONE 'UTC' AS DATE) AS departure_date,
  status, property_code, itinerary_number, room_confirmation_number, cancellation_number,
  distribution_channel, room_type_codes, room_type_names, rate_plan_codes, rate_plan_names,
  source_code, market_code, number_of_adults, number_of_other_occupancies, MainGuest, GuestEmail,
  GuestPhone, Address, TravelAgent, IncludePackage, BookablePackage, BookablePackageAmount, Booker,
  BookerEmail, BookerPhone,
  CAST(CAST(departure_date AT TIME ZONE 'UTC' AS DATE)
       - CAST(arrival_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS room_nights,
  Notes, Total, CancelPenaltyAmount, CancelPenaltyPercent,
  {RESERVATION_CHANNEL_CASE} AS channel_group,
  {_DESTINATION.format(c="n.name")} AS destination,
  coalesce(a.package, h.package) AS room_package,
  s.property, n.name AS property_name, lower(room_type_names) AS room_type,
  s.nation AS nationality, t.nationality AS nationality_name, t.nation_group, l.order_code, g.group_code AS programme
FROM scoped s LEFT JOIN names n ON s.property = n.code
LEFT JOIN anywhere a ON a.rate_plan_code = s.rate_plan_codes
LEFT JOIN here h ON h.rate_plan_code = s.rate_plan_codes AND h.property = s.property
LEFT JOIN (SELECT DISTINCT nation_code, nationality, nation_group FROM mapping_sheets) t ON t.nation_code = s.nation
LEFT JOIN (SELECT DISTINCT rate_plan_code, group_code FROM mapping_sheets) g ON g.rate_plan_code = s.rate_plan_codes
LEFT JOIN ({RESERVATION_ORDER_LINK_SQL}) l ON l.id = s.id
WHERE s.property IS NOT NULL
"""

ROOM_PACKAGES_SEEN_SQL = f"SELECT DISTINCT room_package FROM ({RESERVATION_REPORT_SQL})"

PACKAGE_MIX_BY_MARKET_SQL = f"""
WITH {_PACKAGES},
stays AS (
  SELECT DISTINCT ON (id) *, {_CANONICAL} AS property FROM crs_reservations
  WHERE {_IN_SCOPE} AND status IN ('Confirmed', 'Reserved', 'Checked In', 'Checked Out')),
mix AS (
  SELECT CASE WHEN Nationality IN ('VN', 'vi', 'VI') THEN 'Vietnam' WHEN Nationality IN ('KR', 'Korea') THEN 'South Korea'
              WHEN Nationality IN ('US', 'CA', 'AU') THEN 'USA-Canada-Aus' ELSE 'Others' END AS market,
         s.property AS propertyname, c.room_class, coalesce(a.package, h.package) AS roompackage, count(*) AS reservations,
         CAST(sum(greatest(coalesce(CAST(departure_date AT TIME ZONE 'UTC' AS DATE)
                                    - CAST(arrival_date AT TIME ZONE 'UTC' AS DATE), 0), 0)) AS BIGINT) AS room_nights,
         CAST(coalesce(sum(Total), 0) AS DECIMAL(38, 4)) AS revenue
  FROM stays s JOIN room_classes c ON c.room_type_names IS NOT DISTINCT FROM s.room_type_names
  LEFT JOIN anywhere a ON a.rate_plan_code = s.rate_plan_codes
  LEFT JOIN here h ON h.rate_plan_code = s.rate_plan_codes AND h.property = s.property
  WHERE s.property IS NOT NULL GROUP BY ALL)
SELECT *, reservations / sum(reservations) OVER (PARTITION BY market, propertyname, room_class) AS share,
  share / (sum(reservations) OVER (PARTITION BY propertyname, room_class, roompackage)
           / sum(reservations) OVER (PARTITION BY propertyname, room_class)) AS lift
FROM mix
"""
