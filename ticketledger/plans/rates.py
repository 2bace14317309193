"""Currency conversion: one effective-dated rate table and the resolution of a
rate per invoice line.

The small rate table is first cut so that every question has at most one answer:
overlapping periods become disjoint ones that hold the greatest rate, and
overrides are indexed by currency, product and agent.  Lines then look their
rates up in place, without being grouped or shuffled.  Precedence, first match
wins: base currency, historical pin, override, budget (future departures) or
actual (past departures), spot on the creation date, none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.literals import date_literal
from ticketledger.functions.text import trim_spaces

RATE_COLUMNS = (
    "currency", "rate_type", "valid_from", "valid_to", "rate", "rate_ty", "rate_ny", "rate_fy",
    "product_ids", "agent_ids", "travel_start", "travel_end", "booking_start", "booking_end", "is_active",
)
RATE_TYPE = "decimal(19,6)"


def parse_id_list(c) -> Column:
    """Comma-separated ID text as an int array: items trimmed, non-integers dropped; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    items = F.transform(F.split(col, ","), lambda x: F.when(trim_spaces(x).rlike(r"^[+-]?[0-9]+$"),
                                                             trim_spaces(x).try_cast("int")))
    return F.when(col.isNotNull(), F.filter(items, lambda x: x.isNotNull()))


def consolidate_rates(fx_rate_list: DataFrame, spot_rates: DataFrame) -> DataFrame:
    """Curated budget, actual and override rates plus daily spot rates in one table."""
    curated = fx_rate_list.select(
        trim_spaces("currency").alias("currency"), "rate_type", "valid_from", "valid_to",
        F.col("rate").cast(RATE_TYPE).alias("rate"), F.col("rate_ty").cast(RATE_TYPE).alias("rate_ty"),
        F.col("rate_ny").cast(RATE_TYPE).alias("rate_ny"), F.col("rate_fy").cast(RATE_TYPE).alias("rate_fy"),
        parse_id_list("product_ids").alias("product_ids"), parse_id_list("agent_ids").alias("agent_ids"),
        "travel_start", "travel_end", "booking_start", "booking_end", "is_active",
    )
    no_date = F.lit(None).cast("date")
    no_rate = F.lit(None).cast(RATE_TYPE)
    no_ids = F.lit(None).cast("array<int>")
    spot = spot_rates.select(
        trim_spaces("currency").alias("currency"), "rate_date", F.col("rate").cast(RATE_TYPE).alias("rate")
    ).distinct().select(
        "currency", F.lit("BOE_Spot").alias("rate_type"), F.col("rate_date").alias("valid_from"),
        F.col("rate_date").alias("valid_to"), "rate", no_rate.alias("rate_ty"), no_rate.alias("rate_ny"),
        no_rate.alias("rate_fy"), no_ids.alias("product_ids"), no_ids.alias("agent_ids"),
        no_date.alias("travel_start"), no_date.alias("travel_end"), no_date.alias("booking_start"),
        no_date.alias("booking_end"), F.lit(True).alias("is_active"),
    )
    return curated.unionByName(spot)


def _within(x: Column, lo: Column, hi: Column) -> Column:
    """``lo <= x <= hi`` with NULL bounds unbounded."""
    return (lo.isNull() | (x >= lo)) & (hi.isNull() | (x <= hi))


def _active(rates: DataFrame, rate_type: str) -> DataFrame:
    return rates.filter(F.col("is_active") & (F.col("rate_type") == rate_type))


def rate_periods(rates: DataFrame, rate_type: str, *columns: str) -> DataFrame:
    """Disjoint periods (``starts`` up to, but without, ``ends``) per currency with the greatest
    value of each rate column in force.  Days without a rate are in no period."""
    rules = _active(rates, rate_type).select(
        F.col("currency").alias("r_currency"), F.coalesce("valid_from", F.lit("0001-01-01").cast("date")).alias("r_from"),
        F.coalesce(F.date_add("valid_to", 1), F.lit("9999-12-31").cast("date")).alias("r_to"), *columns)
    cuts = rules.select(F.col("r_currency").alias("currency"), F.explode(F.array("r_from", "r_to")).alias("starts")).distinct()
    cuts = cuts.withColumn("ends", F.lead("starts").over(Window.partitionBy("currency").orderBy("starts")))
    covered = (F.col("currency") == F.col("r_currency")) & (F.col("r_from") <= F.col("starts")) & (F.col("r_to") > F.col("starts"))
    return cuts.join(rules, covered).groupBy("currency", "starts", "ends").agg(*[F.max(c).alias(c) for c in columns])


#: What an override can be limited to, beside its currency.
OVERRIDE_SCOPES = (("product_id", "distributor_id"), ("product_id",), ("distributor_id",), ())


def override_index(rates: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Overrides by the products and agents that they name: ``rules`` for each combination, one table per scope."""
    window = F.struct("travel_start", "travel_end", "booking_start", "booking_end", "rate")
    rules = _active(rates, "Override").select("currency", "product_ids", "agent_ids", window.alias("rule"))
    lists = {"product_id": "product_ids", "distributor_id": "agent_ids"}
    index = {}
    for scope in OVERRIDE_SCOPES:
        named = rules
        for column, ids in lists.items():
            if column in scope:
                named = named.withColumn(column, F.explode(F.array_distinct(ids)))
            else:
                named = named.filter(F.col(ids).isNull())
        index[scope] = named.groupBy("currency", *scope).agg(F.collect_list("rule").alias("rules"))
    return index


@dataclass(frozen=True)
class RateIndex:
    """The rate table, cut so that a line finds at most one row for each kind of rate."""

    overrides: dict[tuple[str, ...], DataFrame]
    budget: DataFrame
    actual: DataFrame
    spot: DataFrame


def index_rates(rates: DataFrame) -> RateIndex:
    """All parts of the index; they are broadcast if a bounded count proves the rate table small."""
    send = F.broadcast if rate_table_is_small(rates) else lambda table: table
    spot = _active(rates, "BOE_Spot").groupBy("currency", F.col("valid_from").alias("created_date")).agg(F.max("rate").alias("spot_rate"))
    return RateIndex(
        {scope: send(rules) for scope, rules in override_index(rates).items()},
        send(rate_periods(rates, "Budget", "rate_ty", "rate_ny", "rate_fy")),
        send(rate_periods(rates, "Actual", "rate").withColumnRenamed("rate", "actual_rate")),
        send(spot),
    )


def rate_table_is_small(rates: DataFrame, max_rows: int = 200_000) -> bool:
    """One bounded count proves whether slices of the rate table may be broadcast."""
    return rates.limit(max_rows + 1).count() <= max_rows


CANDIDATES = ("override_rate", "budget_rate", "actual_rate", "spot_rate")


def with_rate_candidates(lines: DataFrame, index: RateIndex, currency_col: str = "currency") -> DataFrame:
    """Lines (with ``created_date`` and ``departure_date``) with the rate of each kind for ``currency_col``.

    Every join finds at most one row, so lines are neither repeated nor grouped."""
    found = lines.withColumn("_currency", trim_spaces(currency_col))

    def look_up(found: DataFrame, table: DataFrame, on: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
        table = table.select(*[F.col(c).alias(f"_r_{c}") if c in ("currency", "starts", "ends", *on) else F.col(c) for c in table.columns])
        matches = F.col("_currency") == F.col("_r_currency")
        for c in on:
            matches &= F.col(c) == F.col(f"_r_{c}")
        if day:
            matches &= (F.col(day) >= F.col("_r_starts")) & (F.col(day) < F.col("_r_ends"))
        return found.join(table, matches, "left").drop(*[c for c in table.columns if c.startswith("_r_")])

    def in_force(rule: Column) -> Column:
        return _within(F.col("departure_date"), rule["travel_start"], rule["travel_end"]) & _within(
            F.col("created_date"), rule["booking_start"], rule["booking_end"])

    best = []
    for at, (scope, rules) in enumerate(index.overrides.items()):
        found = look_up(found, rules.withColumnRenamed("rules", f"_rules_{at}"), scope)
        best.append(F.array_max(F.transform(F.filter(f"_rules_{at}", in_force), lambda rule: rule["rate"])))
    found = found.withColumn("override_rate", F.greatest(*best)).drop(*[f"_rules_{at}" for at in range(len(best))])
    found = look_up(found, index.budget, day="created_date")
    gap = F.year("departure_date") - F.year("created_date")
    found = found.withColumn("budget_rate", F.when(gap == 0, F.col("rate_ty")).when(gap == 1, F.col("rate_ny")).otherwise(F.col("rate_fy")))
    found = look_up(found.drop("rate_ty", "rate_ny", "rate_fy"), index.actual, day="departure_date")
    return look_up(found, index.spot, ("created_date",))


def is_base(config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    return F.col("_currency").isin(*config.base_currencies)


def is_pinned(as_of, config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    pin = config.historical_pin
    return (F.col("_currency") == pin.currency) & (F.year("departure_date") == pin.departure_year) & (
        F.col("departure_date") <= date_literal(as_of))


def takes_budget(as_of) -> Column:
    """Departures on or after ``as_of`` take the budget rate in force on the creation date."""
    return F.col("departure_date") >= date_literal(as_of)


def takes_actual(as_of, config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """Past departures after the cut-off year take the actual rate in force on the departure date."""
    return (F.col("departure_date") < date_literal(as_of)) & (F.year("departure_date") > config.actual_rate_after_year)


def attach_rates(lines: DataFrame, index: RateIndex, as_of, currency_col: str = "currency", rate_col: str = "rate",
                 type_col: str = "rate_type", config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines with a resolved rate for ``currency_col``; lines without any get NULL rate and type."""
    pin = config.historical_pin
    ranked = (
        (is_base(config), F.lit(1), config.base_rate_type),
        (is_pinned(as_of, config), F.lit(pin.rate), pin.rate_type),
        (F.col("override_rate").isNotNull(), F.col("override_rate"), "Override"),
        (takes_budget(as_of) & F.col("budget_rate").isNotNull(), F.col("budget_rate"), "Budget"),
        (takes_actual(as_of, config) & F.col("actual_rate").isNotNull(), F.col("actual_rate"), "Actual"),
        (F.col("spot_rate").isNotNull(), F.col("spot_rate"), "BOE_Spot"),
    )
    first = F.coalesce(*[F.when(applies, F.struct(rate.cast(RATE_TYPE).alias("rate"), F.lit(kind).alias("kind"))) for applies, rate, kind in ranked])
    found = with_rate_candidates(lines, index, currency_col).withColumn("_found", first)
    return found.withColumns({rate_col: F.col("_found.rate"), type_col: F.col("_found.kind")}).drop("_found", "_currency", *CANDIDATES)


def lines_with_dates(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Lines with their booking's creation date and departure date."""
    b = bookings.select("order_id", "product_id", F.to_date("created_at").alias("created_date"), "departure_date")
    return lines.join(b, ["order_id", "product_id"], "left")


def base_amounts(lines: DataFrame) -> DataFrame:
    """revenue_bc = amount x rate (x 1 without a rate), and so list_price_bc where lines
    have a list price; cost_bc = cost x supplier rate, else x rate, else x 1.  Exact
    products, rounded half up to 4 places."""
    one = F.lit(1).cast("decimal(18,6)")
    rate = F.coalesce(F.col("rate").cast("decimal(18,6)"), one)
    cost_rate = F.coalesce(F.col("supplier_rate").cast("decimal(18,6)"), F.col("rate").cast("decimal(18,6)"), one)
    listed = {"list_price_bc": F.round(F.col("list_price") * rate, 4).cast("decimal(19,4)")} if "list_price" in lines.columns else {}
    return lines.withColumns({
        **listed,
        "revenue_bc": F.round(F.col("amount") * rate, 4).cast("decimal(19,4)"),
        "cost_bc": F.round(F.col("cost") * cost_rate, 4).cast("decimal(19,4)"),
    })


#: What a line's rates depend on, and what they add to it.
LOOKUP_COLUMNS = ("currency", "supplier_currency", "product_id", "distributor_id", "created_date", "departure_date")
RESOLVED_COLUMNS = ("rate", "rate_type", "supplier_rate", "supplier_rate_type")


def convert_lines(lines: DataFrame, bookings: DataFrame, rates: DataFrame, as_of,
                  config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines with sales and supplier rates resolved and base-currency amounts.

    The look-ups carry each line as one value: copying all its columns through every join costs most of the time."""
    dated = lines_with_dates(lines, bookings) if "created_date" not in lines.columns else lines
    index = index_rates(rates)
    out = dated.select(*LOOKUP_COLUMNS, F.struct(*dated.columns).alias("_line"))
    out = attach_rates(out, index, as_of, "currency", "rate", "rate_type", config)
    out = attach_rates(out, index, as_of, "supplier_currency", "supplier_rate", "supplier_rate_type", config)
    return base_amounts(out.select("_line.*", *RESOLVED_COLUMNS))
