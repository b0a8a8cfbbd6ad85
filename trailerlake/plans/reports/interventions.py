"""Intervention report: workshop orders with their status history, components and field notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    size,
    sort_array,
    transform,
)

from trailerlake.functions.lists import (
    Value,
    empty_if_null,
    null_if_empty,
    nulls_last_key,
    project_fields,
    make_struct,
)
from trailerlake.functions.text import format_iso_timestamp
from trailerlake.plans.register.vehicles import device_names, devices
from trailerlake.plans.reports.report import Report, ReportData
from trailerlake.plans.reports.requests import join_to_requests

CANCELLED = 3

# Request ranges have second precision, but updates have millisecond precision. Shifting the
# bounds makes a range include the whole of its final second.
_REST_OF_SECOND = "INTERVAL 999 MILLISECONDS"

OVERVIEW_COLUMNS = (
    "request_id",
    "intervention_id",
    "device_name",
    "vehicle_id",
    "intervention_type",
    "provider_id",
    "provider_name",
    "customer_external_id",
    "last_update",
    "external_ids",
    "history",
    "components",
    "field_notes",
)


def history() -> Column:
    """Return an order's status changes sorted by update time, then status."""
    keyed_changes = transform(
        "status_history",
        lambda change: make_struct(
            order=nulls_last_key(change["updated_at"], change["status"]), change=change
        ),
    )
    return sort_array(keyed_changes)["change"]


def components() -> Column:
    """Count an order's work items by category and action, excluding cancelled items."""

    def is_countable(item: Column) -> Column:
        has_required_fields = item["category"].isNotNull() & item["action"].isNotNull()
        return has_required_fields & (item["item_status"] != CANCELLED)

    group_keys = project_fields(
        F.filter("work_items", is_countable), "category", "action"
    )

    def with_quantity(key: Column) -> Column:
        return key.withField(
            "quantity", size(F.filter(group_keys, lambda other: other == key))
        )

    return transform(sort_array(array_distinct(group_keys)), with_quantity)


def field_notes() -> Column:
    """Return key-value entries for the mileage (if value and unit are set), then each remark."""
    mileage = expr("""IF(mileage_value IS NULL OR mileage_unit IS NULL, array(), array(
            struct('MILEAGE_VALUE' AS key, string(mileage_value) AS value),
            struct('MILEAGE_UNIT' AS key, mileage_unit AS value)))""")
    remarks = transform(
        "remarks", lambda text: make_struct(key=lit("COMMENT"), value=text)
    )
    return concat(mileage, empty_if_null(remarks))


def _reportable_vehicles(requests: DataFrame, data: ReportData) -> DataFrame:
    """Return the requesting partners' vehicles that have an external ID and a known customer."""
    customers = data.source.table("fleet_customers")
    names = transform(device_names(devices()), lambda name: coalesce(name, lit("")))
    return (
        data.requested_vehicles(requests)
        .filter("size(external_ids) > 0")
        .join(customers, "customer_id")
        .select(
            "vehicle_id",
            "partner_id",
            "external_ids",
            col("external_id").alias("customer_external_id"),
            array_distinct(names).alias("device_names"),
        )
    )


def _build(requests: DataFrame, data: ReportData) -> DataFrame:
    """Match only IDs and timestamps to the requests, then join back the large text columns."""
    orders = data.source.table("interventions")
    orders = orders.join(_reportable_vehicles(requests, data), "vehicle_id")
    updates = orders.selectExpr(
        "intervention_id",
        "partner_id",
        "explode(status_history.updated_at) AS reported_time",
    )
    shifted_requests = requests.withColumns(
        {
            bound: expr(f"{bound} + {_REST_OF_SECOND}")
            for bound in ("date_from", "date_to")
        }
    )
    last_updates = (
        join_to_requests(updates, shifted_requests)
        .groupBy("request_id", "intervention_id")
        .agg(F.max("reported_time").alias("last_update"))
    )
    enriched_orders = orders.fillna(
        {"provider_id": 0, "provider_name": ""}
    ).withColumns(
        {
            "history": history(),
            "components": null_if_empty(components()),
            "field_notes": null_if_empty(field_notes()),
        }
    )
    return (
        enriched_orders.join(last_updates, "intervention_id")
        .withColumn("device_name", explode("device_names"))
        .selectExpr(
            *OVERVIEW_COLUMNS, "provider_external_id", "last_update AS reported_time"
        )
    )


def _document_fields() -> dict[str, Value]:
    def format_status_change(change: Column) -> Column:
        return make_struct(
            status=change["status"],
            updateDateTime=format_iso_timestamp(change["updated_at"]),
        )

    return {
        "identifierIntervention": "intervention_id",
        "vehicleExternalIdList": project_fields("external_ids", "id", "name"),
        "ROName": "device_name",
        "identifierInstallationCompany": "provider_id",
        "installationCompanyName": "provider_name",
        "externalInstallationCompanyId": "provider_external_id",
        "interventionStatusList": transform("history", format_status_change),
        "identifierInterventionType": "intervention_type",
        "installationComponents": project_fields(
            "components",
            componentType="category",
            componentAction="action",
            componentQuantity="quantity",
        ),
        "customerExternalId": "customer_external_id",
        "onFieldInformation": "field_notes",
    }


INTERVENTION_REPORT = Report(
    "INTERVENTION",
    _build,
    OVERVIEW_COLUMNS,
    _document_fields,
    {"file_format": "json", "compression": "gzip"},
    empty_mark="date_to",
)
