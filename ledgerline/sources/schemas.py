"""Declared schemas of the raw input tables.

Jobs read with these schemas instead of inferring types, so a file with a drifted
type fails at read time rather than changing a result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# The 26 columns both ticket tables share, in stored order, through judgment_amount.
TICKET_COMMON = [
    ("ticket_id", LongType()),
    ("agency_name", StringType()),
    ("inspector_name", StringType()),
    ("violator_name", StringType()),
    ("violation_street_number", DoubleType()),
    ("violation_street_name", StringType()),
    ("violation_zip_code", StringType()),
    ("mailing_address_str_number", StringType()),
    ("mailing_address_str_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("non_us_str_code", StringType()),
    ("country", StringType()),
    ("ticket_issued_date", StringType()),
    ("hearing_date", StringType()),
    ("violation_code", StringType()),
    ("violation_description", StringType()),
    ("disposition", StringType()),
    ("fine_amount", DoubleType()),
    ("admin_fee", DoubleType()),
    ("state_fee", DoubleType()),
    ("late_fee", DoubleType()),
    ("discount_amount", DoubleType()),
    ("clean_up_cost", DoubleType()),
    ("judgment_amount", DoubleType()),
]

# Columns known only after a case closes; present in the labelled table alone.
TICKET_OUTCOME = [
    ("payment_amount", DoubleType()),
    ("balance_due", DoubleType()),
    ("payment_date", StringType()),
    ("payment_status", StringType()),
    ("collection_status", StringType()),
    ("grafitti_status", StringType()),
    ("compliance_detail", StringType()),
    ("compliance", IntegerType()),
]

TICKETS_TRAIN = _fields(TICKET_COMMON + TICKET_OUTCOME)
TICKETS_SCORE = _fields(TICKET_COMMON + [("grafitti_status", StringType())])

TICKET_ADDRESSES = _fields([("ticket_id", LongType()), ("address", StringType())])
ADDRESS_COORDS = _fields([
    ("address", StringType()), ("lat", DoubleType()), ("lon", DoubleType())])

# Ten nucleus measurements, each as a mean, a standard error and a worst value.
TUMOUR_MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness",
    "compactness", "concavity", "concave_points", "symmetry", "fractal_dimension",
]
TUMOUR_FEATURES = (
    [f"mean_{m}" for m in TUMOUR_MEASURES]
    + [f"{m}_error" for m in TUMOUR_MEASURES]
    + [f"worst_{m}" for m in TUMOUR_MEASURES]
)
TUMOUR_SAMPLES = _fields(
    [("sample_id", LongType())]
    + [(c, DoubleType()) for c in TUMOUR_FEATURES]
    + [("target", IntegerType())])

# The 22 one-letter mushroom attributes, in stored order after the class column.
FUNGI_ATTRIBUTES = [
    "cap_shape", "cap_surface", "cap_color", "bruises", "odor", "gill_attachment",
    "gill_spacing", "gill_size", "gill_color", "stalk_shape", "stalk_root",
    "stalk_surface_above_ring", "stalk_surface_below_ring", "stalk_color_above_ring",
    "stalk_color_below_ring", "veil_type", "veil_color", "ring_number", "ring_type",
    "spore_print_color", "population", "habitat",
]
FUNGI = _fields(
    [("specimen_id", LongType()), ("class", StringType())]
    + [(c, StringType()) for c in FUNGI_ATTRIBUTES])

CARD_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
CARD_TXNS = _fields(
    [("txn_id", LongType())]
    + [(c, DoubleType()) for c in CARD_FEATURES]
    + [("Class", IntegerType())])

CURVE_POINTS = _fields([
    ("point_id", LongType()), ("x", DoubleType()), ("y", DoubleType())])

SCHEMAS: dict[str, StructType] = {
    "tickets_train": TICKETS_TRAIN,
    "tickets_score": TICKETS_SCORE,
    "ticket_addresses": TICKET_ADDRESSES,
    "address_coords": ADDRESS_COORDS,
    "tumour_samples": TUMOUR_SAMPLES,
    "fungi": FUNGI,
    "card_txns": CARD_TXNS,
    "curve_points": CURVE_POINTS,
}
