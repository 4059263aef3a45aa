"""Column expressions on small rows built here, including odd ones.

All values are made up for the tests, some of them deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse.functions import actions as A
from adpulse.functions import naming as N
from adpulse.functions import parsing as P

AS_OF = dt.date(2025, 12, 31)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_numbers(spark):
    df = one_col(spark, ["12.5", "abc", None, "", "nan", "1_000", "1e3", " 7 ", "-3.25", "12.34565"])
    assert column(df, P.parse_decimal(F.col("s"))) == [
        Decimal("12.5000"), None, None, None, None, None, Decimal("1000.0000"), Decimal("7.0000"),
        Decimal("-3.2500"), Decimal("12.3457"),
    ]
    assert column(df, P.parse_double(F.col("s")))[:3] == [12.5, None, None]


def test_counts_are_integers_only(spark):
    df = one_col(spark, ["2", "3.0", "x", None, " +4 ", "-1"])
    assert column(df, P.parse_count(F.col("s"))) == [2, None, None, None, 4, -1]


def test_day_of_start_date(spark):
    df = one_col(spark, ["2025-03-01T08:00", "2025-02-30", "", "2025-7-1", None])
    assert column(df, P.parse_day(F.col("s"))) == [dt.date(2025, 3, 1), None, None, dt.date(2025, 7, 1), None]


def test_creation_time_grammar(spark):
    df = one_col(spark, [
        "2025-12-01T23:30:00-08:00", "2025-12-31", "2026-01-01", "junk", "", "2025", "N/A",
        "11/12/2025 04:09", "2024-08-07 22:10:55", "2024-11-27T21:48:32+0000", "2025-01-01T00:00:00Z", None,
        "2025-06-30T23:59:59.123456789012-01:00", "2025-06-30T12:00:00.", "2025-06-30T12:00:00123",
    ])
    days = column(df, P.utc_date(P.parse_created_time(F.col("s"))))
    assert days == [
        dt.date(2025, 12, 2), dt.date(2025, 12, 31), dt.date(2026, 1, 1), None, None, None, None,
        None, dt.date(2024, 8, 7), dt.date(2024, 11, 27), dt.date(2025, 1, 1), None,
        dt.date(2025, 7, 1), None, None,
    ]


def test_campaign_taxonomy(spark):
    df = one_col(spark, ["US > Cold-1 > Video", "US-Warm", "Solo", None, " AU>Kalt "])
    got = df.select(N.campaign_type(F.col("s")), N.campaign_format(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        (" Cold-1 ", " Video"), ("Warm", None), (None, None), (None, None), ("Kalt", None),
    ]


def fields(spark, name):
    df = one_col(spark, [name])
    cols = {c: N.name_field(F.col("s"), c) for c in N.FIELD_ORDER}
    cols.update({
        "iteration": N.iteration_tag(F.col("s")),
        "type": N.creative_type(F.col("s")),
        "editor": N.editor_tag(F.col("s")),
        "product": N.product_tag(F.col("s")),
        "strategist": N.strategist(F.col("s")),
        "launch": N.launch_date(F.col("s"), AS_OF),
    })
    row = df.select(*[e.alias(k) for k, e in cols.items()]).first()
    return {k: v for k, v in row.asDict().items() if v is not None}


def test_new_style_name(spark):
    got = fields(spark, "B101 - H2 - IT - B090 - Pain - V - Sam - NA - Kim - WK 10 - Aware - THS")
    assert got == {
        "Brief_Number": "B101", "Hook": "H2", "Parent_Brief_Id": "B090", "Angle": "Pain", "Copywriter": "Sam",
        "NA_Col": "NA", "Week_Tag": "WK 10", "Awareness": "Aware", "iteration": "IT", "type": "B", "editor": "B",
        "product": "THS", "launch": dt.date(2025, 3, 5),
    }


def test_legacy_name(spark):
    got = fields(spark, "C7_x1_IT_Sun_t4_Pain_Sam_t7_Act_Scr_Mech_SS1_HT1_Root")
    assert got == {
        "Brief_Number": "C7", "SubAngle": "Sun", "Angle": "Pain", "Copywriter": "Sam", "Actor": "Act",
        "Script": "Scr", "Mechanism": "Mech", "ScrollStopper_3sec_vid_ID": "SS1", "Hook_text_3secs_ID": "HT1",
        "RootCause": "Root", "iteration": "NN", "type": "X", "editor": "A", "strategist": "Pain",
    }


def test_odd_names(spark):
    assert fields(spark, "B1234_welcome") == {
        "Brief_Number": "B1234_welcome", "NA_Col": "NA", "iteration": "NN", "type": "B", "editor": "B",
        "strategist": "strategist_a",
    }
    assert fields(spark, "b101 - it - promotion") == {
        "Brief_Number": "b101 - it - promotion", "iteration": "IT", "editor": "B", "product": "IO",
    }
    assert fields(spark, None) == {"iteration": "NN"}
    assert fields(spark, "") == {"Brief_Number": "", "iteration": "NN"}
    assert fields(spark, "B001 - x - WK0")["launch"] == dt.date(2024, 12, 25)
    assert "launch" not in fields(spark, "B001 - wk 3")


def actions_df(spark, rows):
    ddl = ("acts array<struct<action_type:string,value:string>>, vals array<struct<action_type:string,value:string>>,"
           " costs array<struct<action_type:string,value:string>>")
    return spark.createDataFrame(rows, ddl)


def test_first_count_takes_first_entry_only(spark):
    df = actions_df(spark, [
        ([("purchase", "2"), ("purchase", "9")], None, None),
        ([("purchase", "3.0"), ("purchase", "9")], None, None),
        (None, None, None),
    ])
    assert column(df, A.first_count(F.col("acts"), "purchase")) == [2, 0, 0]


def test_checkout_priority(spark):
    df = actions_df(spark, [([("omni_initiated_checkout", "0"),
                              ("offsite_conversion.fb_pixel_initiate_checkout", "4"), ("initiations", "7")], None, None)])
    types = ("omni_initiated_checkout", "offsite_conversion.fb_pixel_initiate_checkout", "initiations")
    assert column(df, A.first_nonzero_count(F.col("acts"), types)) == [4]


def test_conversion_values(spark):
    df = actions_df(spark, [
        ([], [("omni_purchase", "80"), ("purchase", "50")], []),
        ([("purchase", "3")], [("purchase", "0"), ("omni_purchase", "x")], [("purchase", "4.5")]),
        ([], None, [("purchase", "4.5")]),
        ([("purchase", "1")], None, [("purchase", "2.675")]),
        ([("purchase", "2")], None, [("purchase", None), ("purchase", "x"), ("omni_purchase", "1.5")]),
    ])
    count = A.first_count(F.col("acts"), "purchase")
    expr = A.conversion_value(F.col("vals"), F.col("costs"), count, ("purchase", "omni_purchase"))
    assert column(df, expr) == [Decimal("80.0000"), Decimal("13.5000"), Decimal("0.0000"), Decimal("2.6800"),
                                Decimal("3.0000")]


def test_video_sums(spark):
    df = actions_df(spark, [
        ([("video_view", "3"), ("other", "9"), ("video_view", "4")], [("a", "1500"), ("b", "500")], None),
        ([("video_view", "x")], [("a", "bad")], None),
        (None, None, None),
    ])
    assert column(df, A.summed_count(F.col("acts"), "video_view")) == [7, 0, 0]
    assert column(df, A.summed_value(F.col("vals")) / 1000) == [2.0, 0.0, 0.0]


def test_cost_fallback_can_be_switched_off(spark):
    df = actions_df(spark, [([("purchase", "3")], [("purchase", "0")], [("purchase", "4.5")]),
                            ([], [("omni_purchase", "80")], [])])
    count = A.first_count(F.col("acts"), "purchase")
    expr = A.conversion_value(F.col("vals"), F.col("costs"), count, ("purchase", "omni_purchase"), cost_fallback=False)
    assert column(df, expr) == [Decimal("0.0000"), Decimal("80.0000")]
