"""Central-reservation-system bookings: scope, channels, properties, rooms.

Room reservations come from the CRS with free-text property and room-type
names in several spellings.  The builders keep the reservations the reports
cover, group channels, map spellings to canonical properties, classify room
types and publish the small dimensions that go with them.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.dates import local_date, utc_date
from paceworks.functions.rules import classify
from paceworks.functions.text import normalize_label
from paceworks.operators.lookups import agreed_values, all_values, with_overrides
from paceworks.operators.quality import split_quarantine
from paceworks.plans.links import read_links
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_table
from paceworks.sources.tables import read_table

IN_SCOPE_COLUMNS = ["id", "organization", "status", "property_code", "property_name",
                    "room_type_codes", "distribution_channel", "arrival_date", "departure_date",
                    "Total"]


def not_partner_organisation(c: Column) -> Column:
    """True for organisations outside the partner brand; NULL for NULL."""
    return ~c.contains(labels.PARTNER_ORGANISATION)


def build_in_scope(reservations: DataFrame) -> DataFrame:
    """Reservations of every status, less partner organisations, pseudo room
    types and partner-named properties.  A NULL in any tested column drops
    the row."""
    keep = (not_partner_organisation(F.col("organization"))
            & ~F.col("room_type_codes").isin(list(labels.PSEUDO_ROOM_TYPES))
            & ~F.col("property_name").rlike(labels.PARTNER_PROPERTY_PATTERN))
    return reservations.filter(F.coalesce(keep, F.lit(False)))


def reservation_channel(c: Column) -> Column:
    return classify(c, labels.RESERVATION_CHANNEL_RULES, labels.RESERVATION_CHANNEL_DEFAULT)


def dimension_channel(c: Column) -> Column:
    return classify(c, labels.DIMENSION_CHANNEL_RULES, labels.DIMENSION_CHANNEL_DEFAULT)


def canonical_property(c: Column) -> Column:
    return classify(c, labels.CANONICAL_PROPERTY_RULES)


def destination(c: Column) -> Column:
    return classify(c, labels.DESTINATION_RULES)


def region(c: Column) -> Column:
    return classify(c, labels.REGION_RULES)


def room_class(normalized: Column) -> Column:
    """Room class from a normalised room-type name: villas by bedroom
    count, then keywords, else the default (also for NULL)."""
    bedrooms = F.regexp_extract(normalized, labels.VILLA_BEDROOMS_PATTERN, 1)
    is_villa = normalized.contains("VILLA")
    keyword = classify(normalized, labels.ROOM_CLASS_KEYWORDS, labels.ROOM_CLASS_DEFAULT)
    return (F.when(is_villa & normalized.rlike(labels.VILLA_BEDROOMS_PATTERN),
                   F.concat(F.lit("VILLA "), bedrooms, F.lit(" BED")))
            .when(is_villa, F.lit("VILLA"))
            .otherwise(keyword))


def with_room_package(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """``rows`` with the ``room_package`` that ``sheets`` list for ``rate_plan_codes``.

    If a code has different packages, the one listed for the row's own
    property (``_property``) counts.  Without one, or with several, the package
    is unknown and NULL.
    """
    plans = sheets.select(F.col("rate_plan_code").alias("rate_plan_codes"), "room_package",
                          canonical_property(F.col("property_name")).alias("_property"))
    anywhere = agreed_values(plans, ["rate_plan_codes"], "room_package").select(
        "rate_plan_codes", F.col("room_package").alias("_package"))
    here = agreed_values(plans, ["rate_plan_codes", "_property"], "room_package").drop("conflicting")
    return (rows.join(anywhere, "rate_plan_codes", "left").join(here, ["rate_plan_codes", "_property"], "left")
            .withColumn("room_package", F.coalesce("_package", "room_package")).drop("_package"))


def _mapped(c: Column, table: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(text) for pair in table.items() for text in pair]), c)


def country_market(country: Column) -> Column:
    """The market of a country: its bloc, then the bloc's market; NULL if either step knows none."""
    return _mapped(_mapped(country, labels.COUNTRY_BLOCS), labels.BLOC_MARKETS)


def build_channel_dimension(reservations: DataFrame) -> DataFrame:
    """Channel groups seen in non-partner reservations (dimension rules)."""
    rows = reservations.filter(F.coalesce(not_partner_organisation(F.col("organization")), F.lit(False)))
    return rows.select(dimension_channel(F.col("distribution_channel")).alias("Channels")).distinct()


def build_property_dimension(property_map: DataFrame) -> DataFrame:
    """Each known property name with destination and sales region."""
    names = property_map.filter(F.col("full_name").isNotNull()).select("full_name").distinct()
    return names.select(F.col("full_name").alias("propertyname"),
                        destination(F.col("full_name")).alias("destination"),
                        region(F.col("full_name")).alias("Region"))


def build_stay_dates(reservations: DataFrame) -> DataFrame:
    """Local booking date, UTC arrival and departure dates, and nights."""
    arrival = utc_date(F.col("arrival_date"))
    departure = utc_date(F.col("departure_date"))
    return reservations.select(
        "id", local_date(F.col("booking_date"), labels.LOCAL_ZONE).alias("booking_local_date"),
        arrival.alias("arrival"), departure.alias("departure"),
        F.datediff(departure, arrival).cast("int").alias("nights"))


def nation_code(c: Column) -> Column:
    expr = None
    for source, target in labels.NATIONALITY_RECODES.items():
        expr = F.when(c == source, F.lit(target)) if expr is None else expr.when(c == source, F.lit(target))
    return expr.otherwise(c)


def build_nationality_counts(reservations: DataFrame) -> DataFrame:
    """Distinct reservations per recoded nationality."""
    return (reservations.select(nation_code(F.col("Nationality")).alias("nation_code"), "id")
            .groupBy("nation_code").agg(F.count_distinct("id").alias("reservations")))


def distinct_labels(reservations: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values across text columns, in one column ``label``."""
    values = F.explode(F.array(*[F.col(c) for c in columns]))
    return (reservations.select(values.alias("label"))
            .filter(F.col("label").isNotNull()).distinct())


def build_normalized_labels(reservations: DataFrame) -> DataFrame:
    """Property and room-type labels with their normalised form.

    Spark de-duplicates the labels first, so the Python normaliser runs once
    per distinct spelling.
    """
    names = distinct_labels(reservations, ["property_name", "room_type_names"])
    return names.select("label", normalize_label(F.col("label")).alias("normalized"))


def build_room_type_classes(reservations: DataFrame) -> DataFrame:
    """Room class of each distinct room-type name."""
    names = reservations.select("room_type_names").distinct()
    return names.select("room_type_names",
                        room_class(normalize_label(F.col("room_type_names"))).alias("room_class"))


def build_lead_time_quantiles(reservations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of booking lead days per
    property, over reservations not cancelled.

    ``percentile_approx`` keeps a bounded sketch per property and merges
    sketches map-side, so a property holding a third of the rows is never
    collected in one task; its rank error is at most 1/accuracy of the count.
    """
    lead = F.datediff(utc_date(F.col("arrival_date")), utc_date(F.col("booking_date")))
    live = reservations.filter((F.col("status") != labels.CANCELLED_STATUS)
                               & F.col("property_code").isNotNull()
                               & F.col("booking_date").isNotNull()
                               & F.col("arrival_date").isNotNull())
    quantiles = F.percentile_approx(lead, [0.5, 0.9], accuracy)
    return (live.groupBy("property_code")
            .agg(F.count(F.lit(1)).alias("reservations"), quantiles.alias("_q"))
            .select("property_code", "reservations", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# Reservation fields the report carries unchanged, in published order.
REPORT_FIELDS = ["status", "property_code", "itinerary_number", "room_confirmation_number",
                 "cancellation_number", "distribution_channel", "room_type_codes", "room_type_names",
                 "rate_plan_codes", "rate_plan_names", "source_code", "market_code", "number_of_adults",
                 "number_of_other_occupancies", "MainGuest", "GuestEmail", "GuestPhone", "Address",
                 "TravelAgent", "IncludePackage", "BookablePackage", "BookablePackageAmount", "Booker",
                 "BookerEmail", "BookerPhone"]
REPORT_AMOUNTS = ["Notes", "Total", "CancelPenaltyAmount", "CancelPenaltyPercent"]


def canonical_names(property_map: DataFrame) -> DataFrame:
    """One display name per property code: the first in sort order when the
    sheet lists a code under several names."""
    return (property_map.filter(F.col("property_code").isNotNull() & F.col("full_name").isNotNull())
            .groupBy(F.col("property_code").alias("_code"))
            .agg(F.min("full_name").alias("_name")))


def build_reservation_report(reservations: DataFrame, property_map: DataFrame, sheets: DataFrame, links: DataFrame,
                             campaigns: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """The enriched reservation report: in-scope reservations of a known
    property with local booking date, stay dates and nights, channel group,
    canonical property with its name and destination, room package, room
    type, recoded nationality with its name and nation group, shop order
    and programme or campaign, without repeated rows.

    A reservation has a row for each different shop order (``links``), name
    of its nation, and programme of its rate plan; without any, these columns
    are NULL.  Divide sums accordingly, or sum over distinct reservations.
    ``campaigns`` overrides the programme of single rate plans, but only of
    those that the sheet lists.  Reservations whose property spelling matches
    no canonical rule are left out.  All sheets have a fixed size, and Spark
    broadcasts them by its size check.
    """
    scoped = (build_in_scope(reservations)
              .withColumn("_property", canonical_property(F.col("property_name")))
              .filter(F.col("_property").isNotNull()))
    names = canonical_names(property_map)
    nations = all_values(sheets, {"nation_code": "_nation", "nation_group": "nation_group", "nationality": "nationality_name"},
                         "nation_code")
    programmes = all_values(sheets, {"rate_plan_code": "_plan", "group_code": "_group"}, "rate_plan_code")
    orders = links.select(F.col("id").alias("_linked"), "order_code").distinct()
    rows = with_room_package(scoped.withColumn("Nationality", nation_code(F.col("Nationality"))), sheets)
    rows = (rows.join(names, rows["_property"] == names["_code"], "left")
            .join(nations, F.col("Nationality") == nations["_nation"], "left")
            .join(programmes, F.col("rate_plan_codes") == programmes["_plan"], "left")
            .join(orders, F.col("id") == orders["_linked"], "left"))
    arrival = utc_date(F.col("arrival_date"))
    departure = utc_date(F.col("departure_date"))
    return rows.select(
        local_date(F.col("booking_date"), labels.LOCAL_ZONE).alias("booking_date"),
        arrival.alias("arrival_date"), departure.alias("departure_date"),
        *REPORT_FIELDS,
        F.datediff(departure, arrival).cast("int").alias("room_nights"),
        *REPORT_AMOUNTS,
        reservation_channel(F.col("distribution_channel")).alias("channel_group"),
        destination(F.col("_name")).alias("destination"),
        "room_package",
        F.col("_property").alias("property"), F.col("_name").alias("property_name"),
        F.lower(F.col("room_type_names")).alias("room_type"),
        F.col("Nationality").alias("nationality"), "nationality_name", "nation_group", "order_code",
        with_overrides(F.col("_plan"), F.col("_group"), campaigns).alias("programme")).distinct()


def build_package_mix(reservations: DataFrame, sheets: DataFrame) -> DataFrame:
    """How the guests of each market choose among room packages, per property and room class.

    ``share`` is a package's part of a market's reservations, and ``lift`` how
    that compares with its part among all guests of the property and class.
    """
    live = (build_in_scope(reservations).where(F.col("status").isin(*labels.LIVE_STATUSES)).dropDuplicates(["id"])
            .withColumn("_property", canonical_property(F.col("property_name"))).where(F.col("_property").isNotNull()))
    classes = build_room_type_classes(live).select(F.col("room_type_names").alias("_name"), "room_class")
    rows = with_room_package(live, sheets)
    rows = rows.join(classes, rows["room_type_names"].eqNullSafe(classes["_name"]), "left")
    nights = F.datediff(utc_date(F.col("departure_date")), utc_date(F.col("arrival_date")))
    place = ["propertyname", "room_class"]
    mix = rows.select(
        F.coalesce(country_market(nation_code(F.col("Nationality"))), F.lit(labels.OTHER_COUNTRIES)).alias("market"),
        F.col("_property").alias("propertyname"), "room_class", F.col("room_package").alias("roompackage"),
        F.greatest(nights, F.lit(0)).alias("nights"), "Total").groupBy("market", *place, "roompackage").agg(
            F.count("*").alias("reservations"), F.coalesce(F.sum("nights"), F.lit(0)).alias("room_nights"),
            F.coalesce(F.sum("Total"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    among = {name: F.sum("reservations").over(Window.partitionBy(*keys)) for name, keys in (
        ("_market", ["market", *place]), ("_package", [*place, "roompackage"]), ("_all", place))}
    share = F.col("reservations") / F.col("_market")
    return mix.withColumns(among).select(*mix.columns, share.alias("share"),
                                         (share / (F.col("_package") / F.col("_all"))).alias("lift"))


def build_room_packages(report: DataFrame) -> DataFrame:
    """Each rate plan and room type of the reservation report with its room package.

    A plan whose name changed its package has a row for each.
    """
    return report.select("rate_plan_codes", "room_type_codes", F.col("room_package").alias("roompackage")).distinct()


def build_room_packages_seen(report: DataFrame) -> DataFrame:
    """Room packages that occur in the reservation report, NULL included."""
    return report.select("room_package").distinct()


def _crs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "crs_reservations")


def reservations_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservations the reports cover, every status included."""
    return build_in_scope(_crs(spark, source_dir)).select(*IN_SCOPE_COLUMNS)


def reservation_channel_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting channel of each distribution channel seen."""
    channels = _crs(spark, source_dir).select("distribution_channel").distinct()
    return channels.select("distribution_channel",
                           reservation_channel(F.col("distribution_channel")).alias("channels"))


def channel_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Channel groups of non-partner reservations, stored whole."""
    return overwrite_table(build_channel_dimension(_crs(spark, source_dir)),
                           target or job_dir(spark, "channel_dimension"))


def canonical_property_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical property code of each property name spelling seen."""
    names = _crs(spark, source_dir).select("property_name").distinct()
    return names.select("property_name", canonical_property(F.col("property_name")).alias("canonical_code"))


def property_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Known property names with destination and region, stored whole."""
    return overwrite_table(build_property_dimension(read_table(spark, source_dir, "property_map")),
                           target or job_dir(spark, "property_dimension"))


def reservation_stay_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking, arrival and departure dates and nights of every reservation row."""
    return build_stay_dates(_crs(spark, source_dir))


def reservation_nationality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservations per recoded guest nationality."""
    return build_nationality_counts(_crs(spark, source_dir))


def normalize_text_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised forms of property and room-type labels."""
    return build_normalized_labels(_crs(spark, source_dir))


def room_type_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Room class of each room-type name seen."""
    return build_room_type_classes(_crs(spark, source_dir))


def room_package_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate plans and room types of the reservation report with their package."""
    return build_room_packages(reservation_report(spark, source_dir))


def booking_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile booking lead time per property."""
    return build_lead_time_quantiles(_crs(spark, source_dir))


def reservation_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load reservations, quarantining unusable stay dates or no property."""
    target = target or job_dir(spark, "reservation_quarantine")
    checks = [
        ("missing dates", F.col("arrival_date").isNull() | F.col("departure_date").isNull()),
        ("departure before arrival", F.col("departure_date") < F.col("arrival_date")),
        ("missing property", F.col("property_code").isNull()),
    ]
    return split_quarantine(_crs(spark, source_dir), checks, target)


def reservation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched in-scope reservations with channel, property, package and nationality."""
    return build_reservation_report(_crs(spark, source_dir), read_table(spark, source_dir, "property_map"),
                                    read_table(spark, source_dir, "mapping_sheets"), read_links(spark, source_dir))


def package_mix_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Room packages that guests of each market prefer."""
    return build_package_mix(_crs(spark, source_dir), read_table(spark, source_dir, "mapping_sheets"))


def room_packages_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """The room packages of the reservation report, one row each."""
    return build_room_packages_seen(reservation_report(spark, source_dir))
