"""Source table schemas. Sources enforce no constraints, so every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(12, 2)


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


BOOKINGS = StructType(
    _fields(
        booking_id=_STRING,
        property_id=_STRING,
        guest_id=_STRING,
        channel=_STRING,
        status=_STRING,
        check_in=_DATE,
        check_out=_DATE,
        gross_amount=_AMOUNT,
        currency=_STRING,
        created_at=_TIMESTAMP,
        updated_at=_TIMESTAMP,
    )
)
PROPERTIES = StructType(
    _fields(
        property_id=_STRING,
        name=_STRING,
        status=_STRING,
        nightly_rate=_AMOUNT,
        city=_STRING,
        bedrooms=IntegerType(),
        created_at=_TIMESTAMP,
        updated_at=_TIMESTAMP,
    )
)
GUESTS = StructType(
    _fields(
        guest_id=_STRING,
        full_name=_STRING,
        email=_STRING,
        country=_STRING,
        created_at=_TIMESTAMP,
    )
)
CHANNELS = StructType(_fields(channel_code=_STRING, channel_name=_STRING))
FEE_RATES = StructType(_fields(channel_code=_STRING, fee_rate=DecimalType(5, 4)))
PROPERTY_CAPTURES = StructType(PROPERTIES.fields + _fields(captured_at=_TIMESTAMP))
BOOKING_FEED = StructType(
    _fields(message_id=LongType(), received_at=_TIMESTAMP) + BOOKINGS.fields
)
EXPORT_LINES = StructType(
    _fields(
        line_id=LongType(), file_name=_STRING, line_no=IntegerType(), line_text=_STRING
    )
)

SCHEMAS_BY_TABLE = {
    "raw_bookings": BOOKINGS,
    "prior_bookings": BOOKINGS,
    "booking_feed": BOOKING_FEED,
    "booking_export_lines": EXPORT_LINES,
    "property_captures": PROPERTY_CAPTURES,
    "raw_guests": GUESTS,
    "prior_guests": GUESTS,
    "raw_channels": CHANNELS,
    "channel_fee_rates": FEE_RATES,
}
