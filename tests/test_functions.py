"""Test column expressions against plain Python equivalents."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql.functions import col

from camtally.functions import epoch
from camtally.functions.arithmetic import fraction_sort_key
from camtally.functions.labels import normalized_label
from tests.support import NEW_YEAR_MS, create_df


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    timestamps = [
        -epoch.DAY_MS - 1,
        -1,
        0,
        NEW_YEAR_MS - 1,
        NEW_YEAR_MS,
        2_021_000_000_000,
    ]
    result = create_df(spark, [(ts,) for ts in timestamps], "t bigint").select(
        "t",
        epoch.utc_date("t"),
        epoch.week_start(epoch.utc_date("t")),
        epoch.day_of_week("t"),
        epoch.hour_of_day("t"),
        epoch.part_of_day("t"),
    )
    for ts, *actual in result.collect():
        dt = datetime(1970, 1, 1) + timedelta(milliseconds=ts)
        monday = dt.date() - timedelta(days=dt.weekday())
        assert actual == [dt.date(), monday, dt.isoweekday(), dt.hour, dt.hour // 6]


def test_labels_normalize_case_whitespace_and_unicode_form_but_keep_accents(spark):
    # Synthetic edge-case spellings.
    labels = {
        None: "",
        " \t\r\n": "",
        "  Traffic \t\n CONE ": "traffic cone",
        "CAFE\u0301": "caf\u00e9",
        "cafe": "cafe",
        "\u00a0van": "\u00a0van",
        "\uff36an": "\uff56an",
        "\u039f\u0394\u039f\u03a3": "\u03bf\u03b4\u03bf\u03c2",
        "I\u0130": "ii\u0307",
    }
    items = create_df(spark, [(item,) for item in labels], "item string")
    assert dict(items.select("item", normalized_label("item")).collect()) == labels


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**17
    fractions = [
        (big, 3 * big + 1),
        (big, 3 * big - 1),
        (big + 1, 3 * big + 4),
        (1, 3),
        (0, 5),
    ]
    fractions += [(big, big), (big - 1, big), (big - 2, big - 1)]
    df = create_df(spark, fractions, "part bigint, whole bigint")
    ordered = df.orderBy(fraction_sort_key(col("part"), col("whole"))).collect()
    assert list(map(tuple, ordered)) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
