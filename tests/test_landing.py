import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lodgemart.sources import landing, schemas
from lodgemart.sources.quarantine import quarantine_table
from lodgemart.sources.warehouse import Warehouse
from tests.odd_sources import VALID_CSV_LINE
from tests.support import assert_rows, make_df, values


def make_export_df(*lines):
    return make_df(
        schemas.EXPORT_LINES,
        [(n, "export.csv", n + 1, line) for n, line in enumerate(["header", *lines])],
    )


# The lines are corrupted on purpose.
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (VALID_CSV_LINE, None),
        ("," * 10, None),
        ("", "field_count"),
        ('"b1,' + VALID_CSV_LINE, "quoting"),
        (
            VALID_CSV_LINE.replace("2026-03-01", "2026-02-29").replace("300.00", "n/a"),
            "check_in",
        ),
        (VALID_CSV_LINE.replace("300.00", "9999999999.995"), "gross_amount"),
        (VALID_CSV_LINE.replace("00:30:00", "24:00:00"), "updated_at"),
    ],
)
def test_rejection_reason_is_first_failed_rule(text, reason):
    assert values(landing.parse_lines(make_export_df(text)), "reason") == [(reason,)]


def test_parses_large_quoted_field_without_truncation():
    booking_id = 'say "hi", ' * 100_000
    quoted_id = '"' + booking_id.replace('"', '""') + '"'
    parsed_df = landing.parse_lines(
        make_export_df(
            VALID_CSV_LINE.replace("b1", quoted_id).replace("300.00", "-1.005")
        )
    )
    assert values(parsed_df, "booking_id", "gross_amount", "reason") == [
        (booking_id, "-1.01", None)
    ]


def test_reload_overwrites_bookings_without_duplicating_quarantined_lines(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    landing.land_bookings(
        warehouse, make_export_df("cut short", VALID_CSV_LINE.replace("b1", "b0"))
    )
    landed_df = landing.land_bookings(
        warehouse, make_export_df("cut short", VALID_CSV_LINE, VALID_CSV_LINE)
    )
    assert_rows(landed_df, "line_id booking_id", [(2, "b1"), (3, "b1")])
    rejected_df = warehouse.read(quarantine_table(landing.REJECTED_LINES))
    assert_rows(
        rejected_df, "line_no line_text reason", [(2, "cut short", "field_count")]
    )


def test_fee_seed_preserves_channel_codes_verbatim(spark, tmp_path):
    seed_path = tmp_path / "fees.csv"
    lines = [
        "007,0.15",
        " Mixed Case ,1",
        '"a,""b""\\",0.0001',
        '"",0',
        '"two\nlines",0.5',
        "#x,0",
    ]
    seed_path.write_text("\n".join(["channel_code,fee_rate", *lines]))
    expected = [
        ("007", "0.1500"),
        (" Mixed Case ", "1.0000"),
        ('a,"b"\\', "0.0001"),
        ("", "0.0000"),
        ("two\nlines", "0.5000"),
        ("#x", "0.0000"),
    ]
    fee_rates_df = landing.load_fee_rates(
        Warehouse(spark, tmp_path / "warehouse"), seed_path
    )
    assert_rows(fee_rates_df, "channel_code fee_rate", expected)


@pytest.mark.parametrize(
    "text",
    [
        "channel_code,fee_rate\nportal,high\n",
        "channel_code,fee_rate\nportal,0.1,extra\n",
        "channel_code,fee_rate\nportal\n",
        "channel_code,fee_rate\nportal,15.0\n",
        "code,rate\nportal,0.1\n",
        "channel_code,fee_rate\nportal,0.1\nportal,0.2\n",
    ],
)
def test_invalid_fee_seed_raises_and_preserves_existing_rates(spark, tmp_path, text):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    seed_path = tmp_path / "fees.csv"
    seed_path.write_text("channel_code,fee_rate\ndirect,0\n")
    landing.load_fee_rates(warehouse, seed_path)
    seed_path.write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError, ValueError)):
        landing.load_fee_rates(warehouse, seed_path)
    assert values(warehouse.read(landing.FEE_SEED)) == [("direct", "0.0000")]
