"""Declared schemas of the source tables.

Every column is nullable.  Money is ``decimal(20,4)``, credit ratios are
``decimal(7,6)`` and timestamps are UTC instants.  Readers apply these
schemas instead of inferring them, so a renamed or missing column fails the
load rather than silently reading NULL.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BinaryType, BooleanType, DataType, DateType, DecimalType,
                               DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = "decimal(20,4)"
RATIO = "decimal(7,6)"

_DDL = {
    "booked_snapshots": f"""
        business_date date, considered_date date, resort string, market_code string,
        rate_code string, agent_id bigint, company_id bigint, stay_rooms bigint,
        total_revenue {MONEY}""",
    "stay_stats": """
        reservation_date date, resort string, market_group string, rate_code string,
        agent_id bigint, company_id bigint, room_class_group string, stay_rooms bigint""",
    "ledger_postings": f"""
        trx_date date, resort string, market_code string, rate_code string,
        agent_id bigint, company_id bigint, rev_class string, rev_class_desc string,
        sub_rev_class string, net_amount {MONEY}""",
    "crs_reservations": f"""
        id string, organization string, booking_date timestamp, arrival_date timestamp,
        departure_date timestamp, status string, property_code string, property_name string,
        itinerary_number string, room_confirmation_number string, cancellation_number string,
        distribution_channel string, room_type_codes string, room_type_names string,
        rate_plan_codes string, rate_plan_names string, source_code string, market_code string,
        number_of_adults bigint, number_of_other_occupancies bigint, MainGuest string,
        GuestEmail string, GuestPhone string, Address string, Nationality string,
        TravelAgent string, IncludePackage string, BookablePackage string,
        BookablePackageAmount {MONEY}, Booker string, BookerEmail string, BookerPhone string,
        Notes string, Total {MONEY}, CancelPenaltyAmount {MONEY}, CancelPenaltyPercent double""",
    "raw_reservations": f"""
        Id binary, updatedTime timestamp, processed_date timestamp, CreatedTime timestamp,
        HotelId string, CrsReservationId string, CrsRoomConfirmationNumber string,
        ArrivalDate timestamp, DepartureDate timestamp, Total {MONEY}, Profiles string,
        Roomrates string, RoomOccupancy string, CustomPriceInfo string""",
    "raw_orders": f"""
        Id string, modifiedDate timestamp, processed_date timestamp, CreatedDate timestamp,
        OrderCode string, TransactionId string, PaymentType bigint, PaymentStatus bigint,
        Status bigint, SaleChannel string, Channel bigint, firstName string, lastName string,
        PhoneNumber string, Email string, MembershipCode string, PromotionName string,
        CouponCode string, CouponValue {MONEY}, SubTotal {MONEY}, TotalPayment {MONEY},
        Note string, AgentId string, AccountantStatus bigint, LanguageCode string""",
    "raw_order_items": f"""
        Id string, OrderId string, ProductVariantId string, OrderItemType bigint,
        DiscountValue {MONEY}, CreatedDate timestamp, modifiedDate timestamp,
        processed_date timestamp""",
    "market_segments": "market_code string, market_group string",
    "rate_commissions": "rate_code string, commission string",
    "property_map": """
        property_code string, opera_server string, pkd string, region string,
        new_region string, brand string, full_name string, short_name string""",
    "profile_owners": f"""
        server string, profile_id bigint, segment string, master_account string,
        sg1 string, sic1 string, r1 {RATIO}, sg2 string, sic2 string, r2 {RATIO},
        sg1_mg string, sic1_mg string, r1_mg {RATIO}, sg2_mg string, sic2_mg string,
        r2_mg {RATIO}""",
    "budget_sheet": """
        resort_1 string, stay_y_1 bigint, stay_m_1 bigint, sell_y_1 bigint, sell_m_1 bigint,
        account_1 string, sales_group_1 string, sic_1 string, rns_1 decimal(20,4),
        trev_mil_1 decimal(20,4),
        resort_2 string, stay_y_2 bigint, stay_m_2 bigint, sell_y_2 bigint, sell_m_2 bigint,
        account_2 string, sales_group_2 string, sic_2 string, rns_2 decimal(20,4),
        trev_mil_2 decimal(20,4)""",
    "booking_links": """
        id string, reservation_reference_id string, reservation_id string,
        opera_confirmation_number string, system_id string, valid_nationality string""",
    "sales_lines": """
        OrderCode string, CreatedDate timestamp, SaleChannel string, Channel bigint, MembershipCode string,
        TotalAmount decimal(20,4), CouponValue decimal(20,4), PaymentStatus bigint, OrderItemType bigint,
        surcharge decimal(20,4), totalchangeratecode decimal(20,4), groupname string, skuname string,
        ticketcode string, ticketprice decimal(20,4), checkcode string, leg_no bigint, rateplanname string,
        hotelname string, startpoint string, endpoint string""",
    "mapping_sheets": """
        nation_code string, nationality string, nation_group_code string, nation_group string,
        short_nation string, rate_plan_code string, group_code string, property_name string,
        room_package string, hotel_id string, hotel_source string, hotel_name string, updated_time timestamp,
        processed_date timestamp, target_month date, target_property string, room_nights bigint,
        revenue decimal(20,4), month date, region string, destination string, hotel string, module string,
        kpi decimal(20,4)""",
    "tickets": """
        ticket_id bigint, Code string, IsAvailable bigint, CreatedDate timestamp, ModifiedDate timestamp,
        property_name string, name_created timestamp""",
}

_SIMPLE = {
    "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "binary": BinaryType(),
}


def column_type(text: str) -> DataType:
    """A flat column type written as in Spark DDL."""
    text = text.strip().lower()
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE[text]


def ddl_schema(ddl: str) -> StructType:
    """Schema from ``name type, ...`` text with flat column types."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", " ".join(ddl.split())):
        name, type_text = part.strip().split(" ", 1)
        fields.append(StructField(name, column_type(type_text), True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: ddl_schema(ddl) for name, ddl in _DDL.items()}
