"""Table layouts of the price warehouse.

The staging layout is the feed's 51 columns in delivery order; CSV files are
loaded by position, so the order here is the order of fields in a line.
Dimension specs list each dimension's attributes, their length limits in
characters and, for surrogate-key dimensions, the attributes the fact uses to
look the id up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 5)

# (column, Spark type) of the staging table, in the feed's field order.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("key", T.StringType()),
    ("terminated", T.BooleanType()),
    ("series_name", T.StringType()),
    ("launch_date", T.DateType()),
    ("commodity_id", T.StringType()),
    ("commodity", T.StringType()),
    ("commodity_p1_id", T.StringType()),
    ("commodity_p1", T.StringType()),
    ("commodity_p2_id", T.StringType()),
    ("commodity_p2", T.StringType()),
    ("location_id", T.StringType()),
    ("location", T.StringType()),
    ("location_type", T.StringType()),
    ("currency_code", T.StringType()),
    ("currency", T.StringType()),
    ("currency_symbol", T.StringType()),
    ("measure_unit", T.StringType()),
    ("measure_unit_symbol", T.StringType()),
    ("frequency", T.StringType()),
    ("trade_terms", T.StringType()),
    ("trade_terms_description", T.StringType()),
    ("transaction_type", T.StringType()),
    ("quote_approach", T.StringType()),
    ("quote_measurement_style", T.StringType()),
    ("factory", T.StringType()),
    ("transport", T.StringType()),
    ("transport_type", T.StringType()),
    ("originator", T.StringType()),
    ("delivery_timeframe", T.StringType()),
    ("assessment_high_precision", T.StringType()),
    ("assessment_high_delta_precision", T.StringType()),
    ("assessment_low_precision", T.StringType()),
    ("assessment_low_delta_precision", T.StringType()),
    ("mid_precision", T.StringType()),
    ("mid_delta_precision", T.StringType()),
    ("series_key", T.StringType()),
    ("publish_status", T.StringType()),
    ("created_for", T.DateType()),
    ("released_on", T.TimestampNTZType()),
    ("price_item_type", T.StringType()),
    ("assessment_low", PRICE_TYPE),
    ("assessment_low_delta", PRICE_TYPE),
    ("assessment_mid", PRICE_TYPE),
    ("assessment_mid_delta", PRICE_TYPE),
    ("assessment_high", PRICE_TYPE),
    ("assessment_high_delta", PRICE_TYPE),
    ("delta_type", T.StringType()),
    ("contract_period", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("is_estimated", T.StringType()),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]

STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

# Semi-structured columns: JSON text of a small number or boolean, carried as-is.
SEMI_STRUCTURED = [
    "assessment_high_precision",
    "assessment_high_delta_precision",
    "assessment_low_precision",
    "assessment_low_delta_precision",
    "mid_precision",
    "mid_delta_precision",
    "is_estimated",
]

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("series_key", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("spec_version", T.IntegerType()),
    ]
    + [
        T.StructField(n, T.StringType())
        for n in [
            "series_name", "originator", "price_item_type", "frequency",
            "commodity_id", "commodity", "commodity_p1_id", "commodity_p1",
            "commodity_p2_id", "commodity_p2", "location_id", "location",
            "location_type", "currency_code", "measure_unit", "trade_terms",
            "transaction_type", "contract_period",
        ]
    ]
    + [
        T.StructField("launch_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("terminated", T.BooleanType()),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension of the star.

    ``columns`` are (output name, staging column) pairs in output order.
    ``limits`` maps output names to their length limit in characters.
    ``id_column`` is set for surrogate-key dimensions, whose ids the fact
    looks up by ``lookup`` (output names) with plain equality.
    """

    name: str
    columns: list[tuple[str, str]]
    limits: dict[str, int] = field(default_factory=dict)
    id_column: str | None = None
    lookup: list[str] = field(default_factory=list)

    @property
    def attributes(self) -> list[str]:
        return [out for out, _ in self.columns]

    @property
    def output_columns(self) -> list[str]:
        return ([self.id_column] if self.id_column else []) + self.attributes


DIM_SERIES = DimensionSpec(
    "dim_series",
    [(c, c) for c in [
        "series_key", "originator", "series_name", "price_item_type", "publish_status",
        "launch_date", "start_date", "end_date", "terminated", "frequency",
    ]],
    {"series_key": 50, "originator": 25, "price_item_type": 30, "publish_status": 30,
     "frequency": 20},
)

DIM_COMMODITY = DimensionSpec(
    "dim_commodity",
    [("commodity_id", "commodity_id"), ("commodity_", "commodity"),
     ("commodity_p1_id", "commodity_p1_id"), ("commodity_p1", "commodity_p1"),
     ("commodity_p2_id", "commodity_p2_id"), ("commodity_p2", "commodity_p2")],
    {"commodity_id": 60, "commodity_": 60, "commodity_p1_id": 60, "commodity_p1": 60,
     "commodity_p2_id": 60, "commodity_p2": 60},
)

DIM_LOCATION = DimensionSpec(
    "dim_location",
    [(c, c) for c in ["location_id", "location", "location_type"]],
)

DIM_LOGISTIC = DimensionSpec(
    "dim_logistic",
    [(c, c) for c in ["factory", "transport", "transport_type"]],
    {"factory": 200, "transport": 100, "transport_type": 100},
    id_column="logistic_id",
    lookup=["factory", "transport", "transport_type"],
)

DIM_TRADE = DimensionSpec(
    "dim_trade",
    [(c, c) for c in [
        "trade_terms", "trade_terms_description", "transaction_type", "quote_approach",
        "quote_measurement_style", "delivery_timeframe", "contract_period", "delta_type",
    ]],
    {"trade_terms": 50, "trade_terms_description": 200, "transaction_type": 100,
     "quote_approach": 200, "quote_measurement_style": 200, "delivery_timeframe": 150,
     "contract_period": 50, "delta_type": 200},
    id_column="trade_id",
    lookup=[
        "trade_terms", "trade_terms_description", "transaction_type", "quote_approach",
        "quote_measurement_style", "delivery_timeframe", "contract_period", "delta_type",
    ],
)

# The currency lookup leaves out the currency name, so two names for one
# code, symbol and unit match twice and double the fact row.
DIM_METRICS = DimensionSpec(
    "dim_metrics",
    [(c, c) for c in [
        "currency", "currency_code", "currency_symbol", "measure_unit", "measure_unit_symbol",
    ]],
    {"currency": 100, "currency_code": 20, "currency_symbol": 20, "measure_unit": 50,
     "measure_unit_symbol": 20},
    id_column="currency_id",
    lookup=["currency_code", "measure_unit", "currency_symbol", "measure_unit_symbol"],
)

NATURAL_DIMENSIONS = [DIM_SERIES, DIM_COMMODITY, DIM_LOCATION]
SURROGATE_DIMENSIONS = [DIM_LOGISTIC, DIM_TRADE, DIM_METRICS]

# Length limits of the warehouse columns each staging column feeds, plus the
# fact's key column.
STAGING_LENGTH_LIMITS: dict[str, int] = {
    "series_key": 50, "originator": 25, "price_item_type": 30, "publish_status": 30,
    "frequency": 20,
    "commodity_id": 60, "commodity": 60, "commodity_p1_id": 60, "commodity_p1": 60,
    "commodity_p2_id": 60, "commodity_p2": 60,
    "factory": 200, "transport": 100, "transport_type": 100,
    "trade_terms": 50, "trade_terms_description": 200, "transaction_type": 100,
    "quote_approach": 200, "quote_measurement_style": 200, "delivery_timeframe": 150,
    "contract_period": 50, "delta_type": 200,
    "currency": 100, "currency_code": 20, "currency_symbol": 20, "measure_unit": 50,
    "measure_unit_symbol": 20,
    "key": 50,
}

FACT_COLUMNS = [
    "key", "series_key", "time_id", "created_for", "released_on", "commodity_id",
    "location_id", "logistic_id", "trade_id", "currency_id", "is_estimated",
    "assessment_high_precision", "assessment_high_delta_precision",
    "assessment_low_precision", "assessment_low_delta_precision", "mid_precision",
    "mid_delta_precision", "assessment_low", "assessment_low_delta", "assessment_mid",
    "assessment_mid_delta", "assessment_high", "assessment_high_delta", "rn_in_series",
    "prev_mid", "mid_change",
]
