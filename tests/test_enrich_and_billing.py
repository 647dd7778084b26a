"""Point-in-time validity, premise rules, baselines, projections and alerts on hand-built rows."""

import datetime as dt

from tests.helpers import dec, ts
from waterline.functions.exprs import strip_leading_zeros
from waterline.operators import billing as bl
from waterline.operators import detect, enrich

TODAY = dt.date(2024, 3, 1)
DEVICES = ("equipmentnumber string, installation bigint, register string, logicalregisternumber string, "
           "devicelocation string, devicevaliditystartdate date, devicevalidityenddate date, "
           "registervaliditystartdate date, registervalidityenddate date")


def test_validity_bounds(spark):
    d0 = dt.date(2020, 1, 1)
    rows = [("e1", 1, "001", "l", "L", d0, TODAY, d0, None), ("e2", 1, "001", "l", "L", d0, dt.date(2024, 2, 29), d0, d0),
            ("e3", 1, "001", "l", "L", d0, None, d0, d0)]
    out = enrich.valid_devices(spark.createDataFrame(rows, DEVICES), TODAY).collect()
    assert [(r.equipmentnumber, r.register_valid) for r in out] == [("e1", False)]


def test_sewer_and_null_divisions_are_left_out(spark):
    inst = spark.createDataFrame([("P1", 1, "WA"), ("P2", 2, "SW"), ("P3", 3, None)],
                                 "utilitiespremise string, utilitiesinstallation bigint, division string")
    d0, end = dt.date(2020, 1, 1), dt.date(9999, 12, 31)
    devs = spark.createDataFrame([(f"e{i}", i, "001", "l", "L", d0, end, d0, end) for i in (1, 2, 3)], DEVICES)
    cons = spark.createDataFrame(
        [(f"e{i}", "001", f"BP{i}", i, i, "G", "L", d0, end, d0, end) for i in (1, 2, 3)],
        "equipmentnumber string, register string, businesspartnernumber string, contractaccount bigint, "
        "utilitiescontract bigint, regionalstructuregrouping string, devicelocation string, "
        "devicevaliditystartdate date, devicevalidityenddate date, utilitiesmoveindate date, "
        "utilitiesmoveoutdate date")
    dim = enrich.premise_dimension(inst, devs, cons, TODAY).collect()
    assert [r.utilities_premise for r in dim] == ["P1"]


def test_keys_strip_only_zeros(spark):
    df = spark.createDataFrame([("00120",), ("000",), (" 01",)], "e string")
    assert [r[0] for r in df.select(strip_leading_zeros("e")).collect()] == ["120", "", " 01"]


ELIGIBLE = ("meter_id string, register string, business_partner_number string, "
            "connection_contract_number string, meter_reading_time timestamp_ntz, "
            "meter_reading_unit string, consumption_gl decimal(18,3)")


def baseline(spark, bills):
    eligible = spark.createDataFrame([("m", "001", "BP", "1", t, "R1", dec(c)) for t, c in bills], ELIGIBLE)
    nxt = spark.createDataFrame([("R1", dt.date(2024, 2, 10))], "meter_reading_unit string, next_read_date date")
    return bl.usage_baseline(eligible, nxt, dt.datetime(2024, 1, 31))


def test_limit_from_unrounded_mean_and_deviation(spark):
    b = baseline(spark, [(ts("2023-11-01 00:00"), "1000"), (ts("2023-12-01 00:00"), "3000")]).first()
    assert (b.avg_consumption, b.std_dev_consumption, b.high_usage_limit) == (dec("2000.00"), dec("1000.00"),
                                                                             dec("4500.00"))
    usage = spark.createDataFrame([("m", "BP", "1", ts("2023-12-01 00:00"), dec(u), ts("2024-01-30 23:00"))
                                   for u in ("4500.00", "4500.01")],
                                  "meter_id string, business_partner_number string, "
                                  "connection_contract_number string, last_read_time timestamp_ntz, "
                                  "usage decimal(38,2), last_reading_datetime timestamp_ntz")
    alerts = bl.high_usage_alerts(usage, baseline(spark, [(ts("2023-11-01 00:00"), "1000"),
                                                          (ts("2023-12-01 00:00"), "3000")])).collect()
    assert [a.current_usage for a in alerts] == [dec("4500.01")]


def test_projection_uses_unrounded_rate_and_zero_span_gives_null(spark):
    b = baseline(spark, [(ts("2023-12-01 00:00"), "1000"), (ts("2023-12-31 00:00"), "1000")])
    usage = spark.createDataFrame([("m", "BP", "1", ts("2023-12-31 00:00"), dec("500"), ts("2024-01-30 23:00"))],
                                  "meter_id string, business_partner_number string, "
                                  "connection_contract_number string, last_read_time timestamp_ntz, "
                                  "usage decimal(38,2), last_reading_datetime timestamp_ntz")
    premises = spark.createDataFrame([("BP", "1", "P")], "business_partner_number string, "
                                     "connection_contract_number string, premise_id string")
    p = bl.usage_projection(usage, b, premises).first()
    assert (p.per_day_consumption, p.days_to_next_read, p.projected_consumption) == (dec("66.67"), 10,
                                                                                    dec("1166.67"))
    single = baseline(spark, [(ts("2023-12-01 00:00"), "1000")])
    q = bl.usage_projection(usage, single, premises).first()
    assert q.per_day_consumption is None and q.projected_consumption is None


def test_leak_pools_meters_and_any_low_row_clears(spark):
    rows = [("BP1", 1, ts("2024-01-30 12:00"), dec(c)) for c in ("6", "7")] + \
           [("BP2", 2, ts("2024-01-30 12:00"), dec(c)) for c in ("6", "5")] + \
           [("BP3", 3, ts("2024-01-30 12:00"), dec("6")), ("BP3", 3, ts("2024-01-30 00:00"), dec("0"))]
    df = spark.createDataFrame(rows, "businesspartnernumber string, contractaccount bigint, "
                               "reading_datetime timestamp_ntz, consumption decimal(18,2)")
    got = sorted(r.businesspartnernumber for r in detect.leak_alerts(df, dt.datetime(2024, 1, 31)).collect())
    assert got == ["BP1", "BP3"]
