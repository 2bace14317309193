"""Hand-worked cases for the business rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ticketledger.functions.calendar import fiscal_month, fiscal_quarter_label, fiscal_year_label
from ticketledger.functions.parse import flag_is_set, lenient_decimal, lenient_int, parse_timestamp, version_number
from ticketledger.operators.maintenance import assign_keys
from ticketledger.plans import bookings as bk
from ticketledger.plans import rates as fx
from ticketledger.plans import staging as stg
from ticketledger.plans.sql_text import FEED_COLUMNS


def feed_rows(spark, rows):
    """Raw export rows made up for the test: every column text except insert_date; unspecified columns are NULL."""
    full = []
    for r in rows:
        rec = {c: None for c in FEED_COLUMNS}
        rec["insert_date"] = dt.datetime(2025, 1, 1)
        rec["file_name"] = "f.csv"
        rec.update(r)
        full.append(tuple(rec[c] for c in FEED_COLUMNS))
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'insert_date' else 'string'}" for c in FEED_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_flags(spark):
    vals = ["0", "False", "", None, "1", "True", " 2 ", "true", "-3", "00", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select("v", flag_is_set("v").alias("f"))
    got = {r["v"]: r["f"] for r in df.collect()}
    assert got == {"0": False, "False": False, "": False, None: False, "1": True, "True": True, " 2 ": True,
                   "true": True, "-3": True, "00": False, "x": False}


def test_lenient_numbers_and_times(spark):
    df = spark.createDataFrame([("N/A",), ("1,234.00",), (" 12.5 ",), ("1e2",), ("99999999999",), ("-4",)], "v string")
    out = df.select("v", lenient_decimal("v").alias("d"), lenient_int("v").alias("i"),
                    version_number("v").alias("n")).collect()
    got = {r["v"]: (r["d"], r["i"], r["n"]) for r in out}
    assert got["N/A"] == (None, None, None)
    assert got["1,234.00"] == (None, None, None)
    assert got[" 12.5 "] == (Decimal("12.5000"), None, 12.5)
    assert got["1e2"] == (None, None, None)
    assert got["99999999999"][1] is None
    assert got["-4"] == (Decimal("-4.0000"), -4, -4.0)
    ts = spark.createDataFrame([("2024-02-29 10:00:00",), ("2023-02-29 10:00:00",), ("not a time",)], "v string")
    parsed = [r[0] for r in ts.select(parse_timestamp("v")).collect()]
    assert parsed == [dt.datetime(2024, 2, 29, 10), None, None]


def _latest(spark, versions):
    rows = [{"transaction_id": "T1", "last_modified_at": m, "transaction_version": v, "is_replaced": d,
             "insert_date": dt.datetime(2025, 1, 1, i)} for i, (m, v, d) in enumerate(versions)]
    top = stg.latest_version(feed_rows(spark, rows), ["transaction_version", "last_modified_at"]).collect()
    assert len(top) == 1
    return top[0]["last_modified_at"], top[0]["transaction_version"]


def test_latest_version_cases(spark):
    t10, t11 = "2025-01-01 10:00:00", "2025-01-01 11:00:00"
    assert _latest(spark, [(t10, "2", "0"), (t11, "1", "0")]) == (t11, "1")
    assert _latest(spark, [(t10, "9", "0"), (t10, "10", "0")]) == (t10, "10")
    assert _latest(spark, [(t10, None, "0"), (t10, "0.5", "0")]) == (t10, None)
    assert _latest(spark, [("garbage", "5", "0"), (t10, "1", "0")]) == (t10, "1")
    assert _latest(spark, [(t10, "1", "0"), (t11, "2", "1")]) == (t10, "1")


def test_latest_version_identical_rows_yield_one(spark):
    row = {"transaction_id": " T1 ", "last_modified_at": "2025-01-01 10:00:00", "transaction_version": "1"}
    top = stg.latest_version(feed_rows(spark, [row, row])).collect()
    assert [(r["transaction_id"], r["n_versions"]) for r in top] == [("T1", 2)]


def test_late_older_version_never_wins(spark):
    first = feed_rows(spark, [{"transaction_id": "T1", "order_id": "O1", "last_modified_at": "2025-01-01 11:00:00",
                               "transaction_version": "2", "sale_price": "10"}])
    late = feed_rows(spark, [{"transaction_id": "T1", "order_id": "O1", "last_modified_at": "2025-01-01 10:00:00",
                              "transaction_version": "1", "sale_price": "99",
                              "insert_date": dt.datetime(2025, 2, 1)}])
    staged = stg.stage_transactions(first).staged
    merged = stg.merge_staged(stg.mark_processed(staged), stg.stage_batch(late)).collect()
    assert [(r["version"], r["sale_price"], r["is_pending"]) for r in merged] == [("2", Decimal("10.0000"), False)]


def test_newer_version_updates_only_mutable_columns(spark):
    first = feed_rows(spark, [{"transaction_id": "T1", "order_id": "O1", "last_modified_at": "2025-01-01 10:00:00",
                               "transaction_version": "1", "sale_price": "10", "product_type_title": "Old"}])
    newer = feed_rows(spark, [{"transaction_id": "T1", "order_id": "O1", "last_modified_at": "2025-01-02 10:00:00",
                               "transaction_version": "2", "sale_price": "11", "product_type_title": "New"}])
    staged = stg.stage_transactions(first).staged
    r = stg.merge_staged(stg.mark_processed(staged), stg.stage_batch(newer)).collect()[0]
    assert (r["version"], r["sale_price"], r["product_title"], r["is_pending"]) == ("2", Decimal("11.0000"), "Old", True)


def test_booking_status_truth_table(spark):
    cases = [(1, 0, "Confirmed"), (2, 1, "Confirmed"), (1, 1, "Cancelled"), (0, 1, "Cancelled"), (1, 2, "NA"),
             (0, 0, "NA")]
    rows = []
    for i, (c, r, _) in enumerate(cases):
        rows += [(f"O{i}", 1, "Confirmed")] * c + [(f"O{i}", 1, "Refunded")] * r
        if c == r == 0:
            rows.append((f"O{i}", 1, "confirmed"))
    df = spark.createDataFrame(rows, "order_id string, product_id int, invoice_status string")
    got = {r["order_id"]: (r["status"], r["status_id"]) for r in bk.booking_status(df).collect()}
    ids = {"Confirmed": 2640, "Cancelled": 2660, "NA": 2661}
    assert got == {f"O{i}": (s, ids[s]) for i, (_, _, s) in enumerate(cases)}


def test_assign_keys_dense_and_continuing(spark):
    df = spark.range(0, 500).select(F.format_string("K%04d", (F.col("id") * 7919) % 500).alias("k")).repartition(7)
    keys = assign_keys(df, ["k"], "key", start_after=10).orderBy("k").collect()
    assert [r["key"] for r in keys] == list(range(11, 511))
    assert [r["k"] for r in keys] == sorted(r["k"] for r in keys)


def test_fiscal_calendar_cases(spark):
    days = [dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2024, 2, 29), dt.date(2021, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        fiscal_year_label("d").alias("fy"), fiscal_month("d").alias("fm"), fiscal_quarter_label("d").alias("fq"),
        F.weekofyear("d").alias("wk"))
    assert [tuple(r) for r in df.collect()] == [("FY2024/2025", 12, "FQ4", 44), ("FY2025/2026", 1, "FQ1", 44),
                                                ("FY2023/2024", 4, "FQ2", 9), ("FY2020/2021", 3, "FQ1", 53)]


def test_rate_precedence_cases(spark):
    d = dt.date
    rates = spark.createDataFrame([
        ("USD", "Budget", d(2025, 1, 1), d(2025, 12, 31), None, "0.80", "0.78", "0.76", None, None, None, None),
        ("USD", "Actual", d(2025, 3, 1), d(2025, 3, 31), "0.79", None, None, None, None, None, None, None),
        ("USD", "Override", d(2025, 1, 1), None, "0.75", None, None, None, "7", None, d(2025, 12, 1), d(2025, 12, 31)),
    ], "currency string, rate_type string, valid_from date, valid_to date, rate string, rate_ty string, "
       "rate_ny string, rate_fy string, product_ids string, agent_ids string, travel_start date, travel_end date")
    fx_list = rates.select(
        F.monotonically_increasing_id().alias("rate_id"), "currency", "valid_from", "valid_to", "rate_type",
        *[F.col(c).cast("decimal(19,6)").alias(c) for c in ("rate", "rate_ty", "rate_ny", "rate_fy")],
        "product_ids", "agent_ids", "travel_start", "travel_end", F.lit(None).cast("date").alias("booking_start"),
        F.lit(None).cast("date").alias("booking_end"), F.lit("test").alias("source"), F.lit(True).alias("is_active"),
        F.lit(None).cast("timestamp_ntz").alias("inserted_at"))
    spot = spark.createDataFrame([("USD", d(2025, 1, 10), Decimal("0.81"))], "currency string, rate_date date, rate decimal(19,6)")
    index = fx.index_rates(fx.consolidate_rates(fx_list, spot.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))))
    cases = [
        ("GBP(T)", d(2025, 1, 10), d(2025, 7, 1), 1, "GBP", "100.0000"),
        ("USD", d(2025, 1, 10), d(2025, 6, 15), 1, "Budget", "80.0000"),
        ("USD", d(2025, 1, 10), d(2026, 2, 1), 1, "Budget", "78.0000"),
        ("USD", d(2025, 1, 10), d(2027, 2, 1), 1, "Budget", "76.0000"),
        ("USD", d(2025, 1, 10), d(2025, 3, 31), 1, "Actual", "79.0000"),
        ("USD", d(2025, 1, 10), d(2025, 4, 1), 1, "BOE_Spot", "81.0000"),
        ("USD", d(2025, 1, 11), d(2025, 4, 1), 1, None, "100.0000"),
        ("USD", d(2025, 1, 10), d(2025, 12, 5), 7, "Override", "75.0000"),
        ("USD", d(2022, 1, 10), d(2022, 8, 1), 1, "Historical_Hardcode", "127.0000"),
    ]
    lines = spark.createDataFrame(
        [(str(i), c, cd, dd, p, 5, Decimal("100"), None, None) for i, (c, cd, dd, p, _, _) in enumerate(cases)],
        "transaction_code string, currency string, created_date date, departure_date date, product_id int, "
        "distributor_id int, amount decimal(19,4), cost decimal(19,4), supplier_currency string")
    out = fx.base_amounts(fx.attach_rates(
        fx.attach_rates(lines, index, d(2025, 6, 15)), index, d(2025, 6, 15), "supplier_currency", "supplier_rate",
        "supplier_rate_type"))
    got = {r["transaction_code"]: (r["rate_type"], str(r["revenue_bc"])) for r in out.collect()}
    assert got == {str(i): (t, v) for i, (_, _, _, _, t, v) in enumerate(cases)}


def test_overlapping_periods_become_disjoint_with_the_greatest_rate(spark):
    d = dt.date
    rows = [("USD", d(2025, 1, 1), d(2025, 1, 31), 3, None), ("USD", d(2025, 1, 10), None, 2, 7), ("USD", d(2025, 1, 15), d(2025, 1, 20), 5, 6),
            ("USD", d(2025, 3, 1), d(2025, 2, 1), 9, 9), ("EUR", d(2025, 1, 1), d(2025, 1, 1), 1, 1)]
    rules = spark.createDataFrame(rows, "currency string, valid_from date, valid_to date, rate int, rate_ty int")
    rules = rules.withColumns({"is_active": F.lit(True), "rate_type": F.lit("Actual")})
    periods = fx.rate_periods(rules, "Actual", "rate", "rate_ty").collect()
    for currency in ("USD", "EUR"):
        for at in range(500):
            day = d(2024, 12, 1) + dt.timedelta(at)
            found = [(p["rate"], p["rate_ty"]) for p in periods if p["currency"] == currency and p["starts"] <= day < p["ends"]]
            valid = [r for r in rows if r[0] == currency and r[1] <= day and (r[2] is None or day <= r[2])]
            best = [tuple(max((r[i] for r in valid if r[i] is not None), default=None) for i in (3, 4))] if valid else []
            assert found == best, (currency, day)


def test_keep_ties_and_survival_rules(spark):
    from ticketledger.operators.aggregates import survive_attribute

    t10 = "2025-01-01 10:00:00"
    rows = [{"transaction_id": "T1", "last_modified_at": t10, "transaction_version": "2", "order_id": o}
            for o in ("A", "B")] + [{"transaction_id": "T1", "last_modified_at": t10, "transaction_version": "1"}]
    ties = stg.latest_versions_with_ties(feed_rows(spark, rows)).collect()
    assert sorted(r["order_id"] for r in ties) == ["A", "B"]
    names = spark.createDataFrame([(1, "Zoo"), (1, "aquarium park"), (1, None)], "k int, name string")
    got = {rule: survive_attribute(names, ["k"], "name", rule).first()["name"] for rule in ("min", "max", "longest")}
    assert got == {"min": "Zoo", "max": "aquarium park", "longest": "aquarium park"}


def test_status_seed_and_mapping(spark):
    from ticketledger.functions.mapping import map_codes, override_attributes
    from ticketledger.plans.lines import invoice_status_seed

    seed = invoice_status_seed(spark)
    assert seed.count() == 7
    assert seed.filter("invoice_type = 'Refunds'").first()["marker"] == "C"
    df = spark.createDataFrame([("Adult", None), ("Senior", "x")], "t string, c string")
    out = df.select(map_codes("t", {"Adult": "Adult", "Child": "Child"}, "Other").alias("p"),
                    override_attributes("c", F.lit(None).cast("string"), "Unknown").alias("o")).collect()
    assert [tuple(r) for r in out] == [("Adult", "Unknown"), ("Other", "x")]


def test_rate_lookups_carry_a_line_as_one_value(spark):
    lines = spark.range(1).selectExpr("'USD' currency", "'EUR' supplier_currency", "1 product_id", "2 distributor_id", "date'2025-01-02' created_date",
                                      "date'2025-02-03' departure_date", "cast(10 as decimal(19,4)) amount", "cast(5 as decimal(19,4)) cost", "cast(id as string) note")
    listed = [("USD", "1.5"), ("EUR", "2")]
    spot = spark.createDataFrame(listed, "currency string, rate string").selectExpr("currency", "date'2025-01-02' rate_date", "rate")
    curated = spark.createDataFrame([], "currency string, rate_type string, valid_from date, valid_to date, rate string, rate_ty string, rate_ny string, rate_fy string, "
                                        "product_ids string, agent_ids string, travel_start date, travel_end date, booking_start date, booking_end date, is_active boolean")
    found = fx.convert_lines(lines, None, fx.consolidate_rates(curated, spot), dt.date(2025, 6, 15))
    assert found.columns == [*lines.columns, "rate", "rate_type", "supplier_rate", "supplier_rate_type", "revenue_bc", "cost_bc"]
    row = found.first()
    assert (row["note"], row["rate_type"], row["revenue_bc"], row["cost_bc"]) == ("0", "BOE_Spot", Decimal("15.0000"), Decimal("10.0000"))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Join" in step for step in plan) >= 14 and sum("note#" in step for step in plan) <= 3
