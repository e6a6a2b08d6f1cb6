"""Classify bookings and tickets by segment, route, brand, owner, business unit and responsible party."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lead,
    lit,
    lower,
    regexp_extract,
    replace,
    sort_array,
    struct,
    when,
)

from lossbook.config import CUSTOMER_SOURCES, EXTERNAL_SOURCES, Company
from lossbook.tables import Source, read_table

__all__ = [
    "booking_classes",
    "ticket_labels",
    "ticket_owner_team",
    "complaint_source_remap",
    "routed_complaints",
]

# Valid causes for a compensation logged by a modification team.
MODIFICATION_CAUSES = (
    "Incorrect booking data",
    "Autocancel",
    "API-integration",
    "Duplicate booking",
)


class ComplaintRoute(NamedTuple):
    """A routing rule that assigns matching complaints to `party`. A subtype or source of None is a wildcard."""

    ticket_type: str
    subtype: str | None
    source: str | None
    causes: tuple[str, ...]
    party: str


# Placeholder that resolves to Guest for consumer brands and to Partner otherwise.
CUSTOMER = "Customer"

# The ticket system's complaint types, subtypes, sources and causes, mapped to the responsible party.
SERVICE = "Service complaint"
PRODUCT = "Product complaint"
REQUEST = "Request"
INCIDENT = "Incident"
HELPDESK = "Client service (phone/mail/chat)"
CLIENT = "Client processes"
SUPPORT = "OPS Support"
THIRD_PARTY = "3rd parties (tpp, hotel, etc)"
SUPPORT_MISTAKES = (
    "Tone of voice mistake",
    "SLA violation",
    "Delay in refund",
    "Long resolution (support)",
    "Workflow process mistake",
    "Support algorithm mistake",
    "Parent ticket reopened",
    "Forwarded to AM",
    "Other",
)
COMPLAINT_ROUTES = (
    ComplaintRoute(
        SERVICE,
        REQUEST,
        CLIENT,
        (
            "Wrong CES/NPS mark",
            "Guest instigator",
            "No response",
            "Unsatisfied with outcome",
            "Check-in instructions missed",
            "Other",
        ),
        CUSTOMER,
    ),
    ComplaintRoute(SERVICE, REQUEST, SUPPORT, SUPPORT_MISTAKES, "Workflow"),
    ComplaintRoute(
        SERVICE,
        REQUEST,
        THIRD_PARTY,
        (
            "Long resolution (TPP/hotel)",
            "Delay in refund (TPP/hotel)",
            "Unsatisfied with outcome",
            "Other",
        ),
        CUSTOMER,
    ),
    ComplaintRoute(
        SERVICE,
        INCIDENT,
        CLIENT,
        ("Wrong CES/NPS mark", "Guest instigator", "No response", "Other"),
        CUSTOMER,
    ),
    ComplaintRoute(
        SERVICE,
        INCIDENT,
        CLIENT,
        (
            "Not enough compensation",
            "Unsatisfied with alternative",
            "Unsatisfied with compensation and alternative",
            "Negative experience with accommodation",
        ),
        "TPP",
    ),
    ComplaintRoute(SERVICE, INCIDENT, SUPPORT, SUPPORT_MISTAKES, "Workflow"),
    ComplaintRoute(
        SERVICE,
        INCIDENT,
        THIRD_PARTY,
        ("Long resolution (TPP/hotel)", "Delay in refund (TPP/hotel)"),
        "TPP",
    ),
    ComplaintRoute(SERVICE, INCIDENT, THIRD_PARTY, ("Other",), CUSTOMER),
    ComplaintRoute(
        SERVICE, HELPDESK, CLIENT, ("Wrong CSI mark", "No response", "Other"), CUSTOMER
    ),
    ComplaintRoute(
        SERVICE,
        HELPDESK,
        SUPPORT,
        (
            "Tone of voice mistake",
            "SLA violation",
            "Workflow process mistake",
            "Support algorithm mistake",
            "Check-in instructions missed",
            "Other",
        ),
        "Workflow",
    ),
    ComplaintRoute(SERVICE, HELPDESK, THIRD_PARTY, ("Other",), CUSTOMER),
    ComplaintRoute(
        PRODUCT,
        None,
        None,
        (
            "No requested service",
            "Advice about mobile app work",
            "No best rate guarantee",
            "Spam mailing complaint",
            "Advice about web-site work",
            "Requested impossible documents",
            "Don't like mobile app work",
            "Don't like web-site work",
            "Change promo conditions",
            "B2B loyalty program",
            "Other",
        ),
        CUSTOMER,
    ),
    ComplaintRoute(PRODUCT, None, None, ("Guest mistake",), "Guest"),
    ComplaintRoute(
        PRODUCT,
        None,
        None,
        ("Technical problems", "Process problem", "Disinformation from our side"),
        "Product",
    ),
    ComplaintRoute(
        PRODUCT,
        None,
        None,
        ("Funds block (failed booking)", "Review problem"),
        "Supply",
    ),
)


def booking_classes(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Classify each booking by how it was bought and sold, which determines the rules that apply to its tickets."""
    bookings = read_table(spark, source, "bookings")
    return label_bookings(bookings, company).select(
        col("order_item_id").alias("item_id"),
        "segment",
        "hotel_side",
        "route",
        "brand",
        "channel",
        "brand_label",
    )


def ticket_labels(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Label each ticket with the business unit that bears its loss, the responsible party and modification flags."""
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")
    return (
        tickets.join(label_bookings(bookings, company), "order_item_id")
        .withColumns(audit_labels(company))
        .select(
            "ticket_id",
            "business_unit",
            "is_mod",
            "mod_log_ok",
            responsible_party().alias("responsible_party"),
        )
    )


def ticket_owner_team(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's owner and the owner's team as of the ticket's creation time."""
    tickets = read_table(spark, source, "tickets")
    team_history = read_table(spark, source, "team_history")
    return with_owner(tickets, team_history).select(
        "ticket_id", "owner", "team_name", "started_at"
    )


def complaint_source_remap(
    spark: SparkSession,
    source: Source,
    *,
    routes: Sequence[ComplaintRoute] = COMPLAINT_ROUTES,
    company: Company = Company(),
) -> DataFrame:
    """Remap each complaint's source to the responsible party, keeping the logged source if no route matches."""
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")
    return (
        tickets.filter(col("category") == "Complaint")
        .join(label_bookings(bookings, company), "order_item_id", "left")
        .withColumn("problem_source", problem_source(routes))
        .withColumn("remapped", ~col("problem_source").eqNullSafe(col("source")))
        .select(
            "ticket_id",
            "ticket_type",
            "subtype",
            "source",
            "cause",
            "brand",
            "problem_source",
            "remapped",
        )
    )


def routed_complaints(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Assign a reporting source to each feedback desk complaint using the desk's routing table.

    A route's null subtype or source is a wildcard, and the lowest matching `route_id` takes precedence. Unmatched
    complaints keep their logged source and have a null `route_id`. Unknown brands are treated as non-consumer.
    """
    complaints = read_table(spark, source, "complaint_intake")
    routes = read_table(spark, source, "complaint_routes")
    bookings = read_table(spark, source, "bookings")

    def matches_route(route: Column) -> Column:
        subtype_matches = route.subtype.isNull() | (route.subtype == col("subtype"))
        return subtype_matches & (
            route.source.isNull() | (route.source == col("source"))
        )

    # Each cause has few routes, so collect them into one row to avoid join fan-out and a subsequent ranking step.
    route = struct("route_id", "subtype", "source", "b2c_source", "other_source")
    routes_by_cause = routes.groupBy("ticket_type", "cause").agg(
        sort_array(collect_list(route)).alias("routes")
    )
    brands = label_bookings(bookings, company).select(
        "order_item_id", "brand", "brand_unit"
    )
    routed_source = when(col("brand_unit") == "B2C", col("route.b2c_source")).otherwise(
        col("route.other_source")
    )
    return (
        complaints.join(brands, "order_item_id", "left")
        .join(routes_by_cause, ["ticket_type", "cause"], "left")
        .withColumn("route", get(F.filter("routes", matches_route), 0))
        .withColumn("problem_source", coalesce(routed_source, "source"))
        .select(
            "ticket_id",
            "ticket_type",
            "subtype",
            "source",
            "cause",
            "brand",
            "route.route_id",
            "problem_source",
        )
    )


def label_bookings(bookings: DataFrame, company: Company) -> DataFrame:
    """Add classification labels to bookings and rename columns for joining to tickets on `order_item_id`.

    - `segment`: DIRECT from a hotel, SWITCH through a chain's platform, or TPP from a third-party supplier.
    - `hotel_side`: the perimeter responsible for hotels in the booking's country.
    - `route`: selling side to buying side, where r is home and i is international. The buying side defaults to
      the selling side if the supplier, or the country of a directly contracted hotel, is unknown.
    - `brand`, with the white label mapped to its parent, its `brand_unit`, and the reporting `brand_label`.
    - `channel`, and the referring `metasearch_site`, if any.
    - `external_id`: the order number in the other perimeter, for cross-perimeter bookings.
    """
    supplier = col("supplier_id")
    perimeter = col("perimeter")
    segment = (
        when(contains_any("supplier_id", company.direct_suppliers), "DIRECT")
        .when(col("supplier_kind").isin("Chain", "Switch"), "SWITCH")
        .otherwise("TPP")
    )
    is_home_hotel = col("country").isin(*company.home_countries)
    is_foreign_sale = perimeter == company.foreign_perimeter
    is_home_purchase = (
        when(supplier == company.cross_supplier, is_foreign_sale)
        .when(supplier.isin(*company.direct_suppliers), is_home_hotel)
        .otherwise(supplier.isin(*company.home_suppliers))
    )
    route = when(is_foreign_sale, when(is_home_purchase, "i2r").otherwise("i2i")).when(
        perimeter == company.home_perimeter,
        when(~is_home_purchase, "r2i").otherwise("r2r"),
    )

    raw_brand = col("brand_name")
    brand = when(
        raw_brand == company.white_label, company.white_label_parent
    ).otherwise(raw_brand)
    unit = when(brand.isin(*company.brands), brand.substr(1, 3))
    is_api = lower("booking_source").contains("api")
    # Agency brands are reported by channel.
    agency_label = concat(brand, when(is_api, " API").when(~is_api, " Retail"))
    site_matches = [
        when(col("level_3").contains(site), site) for site in company.metasearch_sites
    ]
    order_number = regexp_extract("external_id", r"\A([0-9]{1,18})\z", 1).try_cast(
        "long"
    )
    return bookings.withColumns(
        {
            "segment": segment,
            "hotel_side": when(is_home_hotel, company.home_perimeter).otherwise(
                company.foreign_perimeter
            ),
            "route": route,
            "brand": brand,
            "brand_unit": unit,
            "brand_label": coalesce(
                when(unit == "B2A", agency_label).when(unit != "B2A", brand),
                lit("Other"),
            ),
            "channel": when(is_api, "api").when(~is_api, "retail"),
            "metasearch_site": when(
                col("level_2").contains("metasearch"),
                coalesce(*site_matches, lit("other")),
            ),
            "external_id": when(supplier == company.cross_supplier, order_number),
        }
    ).withColumnsRenamed({"item_id": "order_item_id", "status": "booking_status"})


def with_owner(tickets: DataFrame, team_history: DataFrame) -> DataFrame:
    """Add `owner` and `team_name` using a point-in-time join to the team history at ticket creation."""
    memberships = team_history.withColumnRenamed("system_name", "owner").withColumn(
        "ended_at",
        lead("started_at").over(Window.partitionBy("user_id").orderBy("started_at")),
    )
    created_at = col("created_dt")
    is_active = (created_at >= col("started_at")) & (
        col("ended_at").isNull() | (created_at < col("ended_at"))
    )
    return tickets.join(
        memberships, (col("owner_id") == col("user_id")) & is_active, "left"
    ).drop("user_id", "ended_at")


def audit_labels(company: Company) -> dict[str, Column]:
    """Return the `business_unit`, modification flag and modification logging check for tickets joined to bookings.

    The audit assigns losses from external faults on direct bookings to the wholesaler.
    """
    source = col("source")
    is_modification = contains_any("owner_team", company.modification_teams)
    is_logged_correctly = (
        (col("ticket_type") == "Rate discrepancy")
        & (col("subtype") == "Payment discrepancy")
        & source.isin(*CUSTOMER_SOURCES)
        & col("cause").isin(*MODIFICATION_CAUSES)
    )
    return {
        "business_unit": business_unit(
            source, source.isin(*EXTERNAL_SOURCES) & (col("segment") == "DIRECT")
        ),
        "is_mod": is_modification,
        "mod_log_ok": is_modification & is_logged_correctly.eqNullSafe(True),
    }


def business_unit(source: Column, wholesale: Column) -> Column:
    """Return the unit that bears the loss: the wholesaler, the brand unit for customer faults, or the consolidator."""
    return (
        when(wholesale, "Wholesaler")
        .when(source.isin(*CUSTOMER_SOURCES), coalesce("brand_unit", lit("unknown")))
        .otherwise("Consolidator")
    )


def responsible_party(external_sources: Sequence[str] = EXTERNAL_SOURCES) -> Column:
    """Return the party to claim from: the booking's `metasearch_site` or supplier, or null for an internal source."""
    source = col("source")
    party = when(source == "Metasearch", col("metasearch_site")).otherwise(
        col("supplier_id")
    )
    return when(source.isin(*external_sources), lower(party))


def problem_source(routes: Sequence[ComplaintRoute] = COMPLAINT_ROUTES) -> Column:
    """Return '<party> (Complaint)' for a complaint that matches a route, or the logged source for any other ticket.

    Requires the ticket's classification columns and its booking's `brand_unit`.
    """
    ticket_type, subtype, source, cause = map(
        col, ("ticket_type", "subtype", "source", "cause")
    )
    customer_label = when(col("brand_unit") == "B2C", "Guest (Complaint)").otherwise(
        "Partner (Complaint)"
    )
    labels = []
    for route in routes:
        matches = (ticket_type == route.ticket_type) & cause.isin(*route.causes)
        if route.subtype is not None:
            matches &= subtype == route.subtype
        if route.source is not None:
            matches &= source == route.source
        labels.append(
            when(
                matches,
                (
                    customer_label
                    if route.party == CUSTOMER
                    else f"{route.party} (Complaint)"
                ),
            )
        )
    return when(col("category") == "Complaint", coalesce(*labels, source)).otherwise(
        source
    )


def ticket_link(company: Company) -> Column:
    """Build the URL of a ticket in its perimeter's ticket system."""
    base_url = replace(lit(company.site_template), lit("{perimeter}"), col("db_type"))
    return concat(base_url, lit("tickets/"), "ticket_id")


def contains_any(text: str, phrases: Iterable[str]) -> Column:
    """Check whether a text column contains any of the phrases, ignoring case. Null text yields false."""
    lowercase_text = lower(text)
    conditions = [lowercase_text.contains(phrase.lower()) for phrase in phrases]
    return (
        reduce(operator.or_, conditions).eqNullSafe(True) if conditions else lit(False)
    )
