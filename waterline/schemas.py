"""Declared schemas of the input tables and the stored output tables.

Inputs are read with these schemas (never inferred) and bound by name.
Identifiers stay strings because leading zeros matter; times are zone-less.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[name]


def _struct(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (no session needed)."""
    fields = re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", spec)
    return T.StructType([T.StructField(n, _type(t), True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "feed_a": _struct(
        "meter_id string, transponder_id string, transponder_port string, customer_id bigint, "
        "reading_value decimal(18,3), unit_of_measure string, reading_datetime timestamp_ntz, "
        "timezone string, battery_voltage string, ingest_watermark string"),
    "feed_b": _struct(
        "meter_id string, miu_serial_number string, account_id bigint, reading decimal(18,3), "
        "read_date_time timestamp_ntz, ingest_watermark string"),
    "locations": _struct("functionallocation string"),
    "installations": _struct(
        "utilitiespremise string, utilitiesinstallation bigint, division string"),
    "devices": _struct(
        "equipmentnumber string, installation bigint, register string, logicalregisternumber string, "
        "devicelocation string, devicevaliditystartdate date, devicevalidityenddate date, "
        "registervaliditystartdate date, registervalidityenddate date"),
    "contracts": _struct(
        "equipmentnumber string, register string, businesspartnernumber string, contractaccount bigint, "
        "utilitiescontract bigint, regionalstructuregrouping string, devicelocation string, "
        "devicevaliditystartdate date, devicevalidityenddate date, utilitiesmoveindate date, "
        "utilitiesmoveoutdate date"),
    "meters": _struct(
        "meter_id string, installation bigint, register string, business_partner_number string, "
        "connection_contract_number string, isactive string, region string, district string, "
        "end_point_type_1 string"),
    "billing_reads": _struct(
        "meter_id string, installation bigint, register string, meter_reading_time timestamp_ntz, "
        "meter_reading_reason string, meter_reading_unit string, consumption_gl decimal(18,3)"),
    "endpoint_types": _struct("id string, endpoint_group string"),
    "read_schedule": _struct("meterreadingunit string, scheduledmeterreadingdate date"),
    "connection_contracts": _struct(
        "business_partner_number string, connection_contract_number string, premise_id string"),
    "alerts_audit": _struct(
        "source_hostname string, event_type string, event_result string, event_result_info1 string, "
        "event_extra_info1 string, event_extra_info2 string, event_extra_info3 string, "
        "businesspartnernumber string, contractaccount string, equipmentnumber string, "
        "last_read_time timestamp_ntz, sum_consumption decimal(18,2), current_usage decimal(18,2), "
        "high_usage_limit decimal(18,2), created_at timestamp_ntz"),
}

# Columns of the stored hourly and daily read tables, in order.
READS_COLUMNS = [
    "headend_meter_id", "functionallocation", "reading_datetime", "timezone", "reading_value",
    "unit_of_measure", "consumption", "read_interval", "equipmentnumber", "installation", "register",
    "logicalregisternumber", "businesspartnernumber", "contractaccount", "utilitiescontract",
    "regionalstructuregrouping", "utilities_premise", "feed",
]

READS_SCHEMA = _struct(
    "headend_meter_id string, functionallocation string, reading_datetime timestamp_ntz, "
    "timezone string, reading_value decimal(18,3), unit_of_measure string, consumption decimal(18,2), "
    "read_interval int, equipmentnumber string, installation bigint, register string, "
    "logicalregisternumber string, businesspartnernumber string, contractaccount bigint, "
    "utilitiescontract bigint, regionalstructuregrouping string, utilities_premise string, feed string")

UNIFIED_READS_SCHEMA = _struct(
    "read_interval_type string, headend_meter_id string, functionallocation string, "
    "reading_datetime timestamp_ntz, timezone string, reading_value decimal(18,3), "
    "unit_of_measure string, consumption decimal(18,2), read_interval int, equipmentnumber string, "
    "installation string, register string, logicalregisternumber string, "
    "businesspartnernumber string, contractaccount string, contract string, district string")

NEXT_READ_SCHEMA = _struct("meter_reading_unit string, next_read_date date")

PROJECTION_SCHEMA = _struct(
    "business_partner_number string, premise_id string, connection_contract_number string, "
    "meter_id string, service_period_start date, service_period_end date, "
    "curr_read_consumption decimal(18,2), curr_read_date date, per_day_consumption decimal(18,2), "
    "days_to_next_read int, projected_consumption decimal(18,2)")

AUDIT_SCHEMA = INPUT_SCHEMAS["alerts_audit"]

AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]
