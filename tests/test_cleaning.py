import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.dates import parse_iso_date
from pricelens.functions.text import DECIMAL_NUMERAL, INTEGER_NUMERAL, parse_decimal, parse_long
from pricelens.operators import cleaning
from pricelens.sources import snapshots
from tests.conftest import data_dir
from tests.helpers import obs, raw_rows


def test_labels_are_trimmed_of_spaces_only(spark):
    raw = raw_rows(
        spark,
        [
            {"Product_Category": " Phone", "Platform": "\tNorthmart", "Sale_Event": "  "},
            {"Product_Category": "phone", "Platform": "", "Sale_Event": None},
            {"Product_Category": "Phone ", "Platform": " Kart zone ", "Sale_Event": "No Event"},
        ],
    )
    rows = cleaning.clean_labels(raw).collect()
    assert [r.Product_Category for r in rows] == ["Phone", "phone", "Phone"]
    assert [r.Platform for r in rows] == ["\tNorthmart", None, "Kart zone"]
    assert [r.Sale_Event for r in rows] == [None, None, "No Event"]


def test_missing_events_become_the_no_event_label(spark):
    raw = raw_rows(spark, [{"Sale_Event": v} for v in (None, "", "  ", "None", "No Event", " Black Friday")])
    events = [r.Sale_Event for r in cleaning.default_sale_event(cleaning.clean_labels(raw)).collect()]
    assert events == ["None", "None", "None", "None", "No Event", "Black Friday"]


def test_parse_keeps_every_row_and_nulls_unusable_values(spark):
    # Dirty captures made up for the test.
    rows = [
        obs(" 2024-01-05 ", "Phone", "P1", "A", "New", None, "In Stock", " 1299.00 ", "n/a", "21.2456",
            Rating="100", Reviews_Count="1.2k"),
        obs("2024-02-30", "Phone", "P1", "A", "New", "None", "In Stock", "1,299", "", "21.5",
            Rating="4.55", Reviews_Count="12.0"),
        obs("2025", None, None, None, None, None, None, "1e3", None, "N/A", Rating="4.5", Reviews_Count="+42"),
        obs("15/03/2024", "Phone", "P1", "A", "New", "None", "In Stock", "-0.005", "0.005", ".5"),
        obs("2024-01-15 junk", "Phone", "P1", "A", "New", "None", "In Stock", "5.", "7", "19.99999"),
    ]
    snap = cleaning.parse_snapshots(raw_rows(spark, rows)).collect()
    assert len(snap) == 5
    assert [r.snapshot_date and r.snapshot_date.isoformat() for r in snap] == ["2024-01-05", None, None, None, None]
    assert [r.launch_price_usd for r in snap][0] == Decimal("1299.00")
    assert [r.launch_price_usd for r in snap][1:] == [None, None, Decimal("-0.01"), None]
    assert [str(r.discount_pct) for r in snap] == ["21.2456", "21.5000", "None", "None", "20.0000"]
    assert [r.rating for r in snap][:3] == [None, Decimal("4.55"), Decimal("4.50")]
    assert [r.reviews_count for r in snap][:3] == [None, None, 42]
    assert [r.sale_event for r in snap][:3] == ["None", "None", "None"]


_numeral_chars = st.text(alphabet="0123456789+-.eE ,١\t\n", min_size=0, max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(_numeral_chars, min_size=1, max_size=40))
def test_numeral_parsing_matches_the_plain_numeral_pattern(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [
        (r.d, r.n)
        for r in df.select(
            F.col("v"),
            parse_decimal("v", 18, 2).alias("d"),
            parse_long("v").alias("n"),
        ).collect()
    ]
    for v, (d, n) in zip(values, got):
        t = v.strip(" ")
        if re.fullmatch(DECIMAL_NUMERAL.strip("^$"), t):
            want = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert d == (want if abs(want) < Decimal(10) ** 16 else None), v
        else:
            assert d is None, v
        if re.fullmatch(INTEGER_NUMERAL.strip("^$"), t) and abs(int(t)) < 2**63:
            assert n == int(t), v
        else:
            assert n is None, v


_date_chars = st.text(alphabet="0123456789-/ +T:\t\n", min_size=0, max_size=12)
_near_dates = st.tuples(
    st.dates().map(lambda d: d.isoformat()), st.integers(7, 10), st.sampled_from(["", "T", "\t", "\n", " ", "T0"])
).map(lambda x: x[0][: x[1]] + x[2])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(_date_chars, _near_dates, st.dates().map(lambda d: d.isoformat())), min_size=1, max_size=40))
def test_date_parsing_accepts_only_real_iso_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_iso_date("v").alias("d")).collect()]
    for v, d in zip(values, got):
        t = v.strip(" ")
        want = None
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            try:
                want = dt.date.fromisoformat(t)
            except ValueError:
                want = None
        assert d == want, v


def test_near_misses_of_dates_and_numerals_are_null(spark):
    dates = spark.createDataFrame([("2024-05-1T",), ("2024-05-1\t",), ("2024-05-01",)], "v string")
    assert [r.d for r in dates.select(parse_iso_date("v").alias("d")).collect()] == [None, None, dt.date(2024, 5, 1)]
    numbers = spark.createDataFrame([("\t12.5",), ("12.5\n",), (" 12.5 ",)], "v string")
    assert [r.d for r in numbers.select(parse_decimal("v", 10, 2).alias("d")).collect()] == [None, None, Decimal("12.50")]


def test_extra_date_formats(spark):
    raw = raw_rows(spark, [{"Date": v} for v in ("2024-03-15", "15/03/2024", "31/02/2024", "2025")])
    default = [r.snapshot_date for r in cleaning.parse_snapshots(raw).collect()]
    assert default == [dt.date(2024, 3, 15), None, None, None]
    both = [r.snapshot_date for r in cleaning.parse_snapshots(raw, date_formats=("yyyy-MM-dd", "dd/MM/yyyy")).collect()]
    assert both == [dt.date(2024, 3, 15), dt.date(2024, 3, 15), None, None]


def test_typed_sources_are_read_by_type(spark):
    text = raw_rows(spark, [
        obs("2024-01-05", "Phone", "P1", "A", "New", "None", "In Stock", "12345678.50", "950.00", "21.2456",
            Rating="4.55", Reviews_Count="120"),
        obs("2024-01-06", "Phone", "P1", "A", "New", "None", "In Stock", "1000", "950.125", "20",
            Rating="100", Reviews_Count="7"),
    ])
    typed = text.select(
        F.to_date("Date").alias("Date"),
        *[c for c in text.columns[1:7]],
        F.col("Launch_Price_USD").cast("double").alias("Launch_Price_USD"),
        F.col("Launch_Price_INR"),
        F.col("Current_Price_USD").cast("decimal(20,3)").alias("Current_Price_USD"),
        F.col("Current_Price_INR"),
        F.col("Discount_Pct").cast("decimal(12,4)").alias("Discount_Pct"),
        F.col("Rating").cast("double").alias("Rating"),
        F.col("Reviews_Count").cast("int").alias("Reviews_Count"),
    )
    assert [tuple(r) for r in cleaning.parse_snapshots(typed).collect()] == [
        tuple(r) for r in cleaning.parse_snapshots(text).collect()
    ]


def test_parsing_stays_small_enough_to_be_compiled(spark, capsys):
    # Java interprets a method of more than 8000 bytes, which makes every row several times slower.
    parsed = cleaning.parse_snapshots(snapshots.read_snapshots(spark, snapshots.snapshots_path(data_dir("sf0.001"))))
    parsed.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
