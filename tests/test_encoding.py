"""Encoders on the hand-derived cases: encoder choice, labels, levels, rare codes."""

import pytest
from pyspark.sql import functions as F

from featurekit.operators.encoding import (
    BINARY,
    FREQUENCY,
    ONE_HOT,
    UNCHANGED,
    apply_categories,
    fit_categories,
)


def table(spark, values, name="c"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} string")


def test_encoder_choice_by_level_count(spark):
    rows = [("x", f"t{i % 2}", f"l{i % 3}", f"l{i % 5}", f"l{i % 6}") for i in range(30)]
    df = spark.createDataFrame(rows, "u string, two string, three string, five string, six string")
    st = fit_categories(df, df.columns)
    assert st.encoders == {"u": UNCHANGED, "two": BINARY, "three": ONE_HOT, "five": ONE_HOT, "six": FREQUENCY}


def test_binary_smaller_label_is_zero(spark):
    df = table(spark, ["Y", "N", "Y"])
    st = fit_categories(df, ["c"])
    out = apply_categories(df, st, all_seen=True).orderBy("id")
    assert [r["c"] for r in out.collect()] == [1, 0, 1]


def test_one_hot_names_order_and_removal(spark):
    df = table(spark, ["z", "a b", "x.y"])
    st = fit_categories(df, ["c"])
    out = apply_categories(df, st, all_seen=True)
    assert out.columns == ["id", "c_a b", "c_x.y", "c_z"]
    rows = out.orderBy("id").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 1), (1, 0, 0), (0, 1, 0)]


def rare_case():
    return ["a"] * 50 + ["b"] * 30 + ["c"] * 10 + ["d"] * 6 + ["e"] * 2 + ["f"] + ["g"]


def test_rare_collapse_and_frequency_codes(spark):
    df = table(spark, rare_case())
    st = fit_categories(df, ["c"])
    assert st.encoders["c"] == FREQUENCY
    codes = {r["category"]: (r["is_rare"], r["frequency"]) for r in st.encodings.collect()}
    assert {k for k, (rare, _) in codes.items() if rare} == {"f", "g"}
    assert codes["e"] == (False, 0.02)
    assert codes["f"][1] == pytest.approx(0.02) and codes["g"][1] == pytest.approx(0.02)
    out = apply_categories(df, st, all_seen=True)
    got = {v: f for v, f in zip(rare_case(), [r["c"] for r in out.orderBy("id").collect()])}
    assert got == pytest.approx({"a": 0.5, "b": 0.3, "c": 0.1, "d": 0.06, "e": 0.02, "f": 0.02, "g": 0.02})


def test_holdout_unseen_level_is_missing_rare_gets_bucket(spark):
    st = fit_categories(table(spark, rare_case()), ["c"])
    hold = table(spark, ["a", "f", "z"])
    out = [r["c"] for r in apply_categories(hold, st, all_seen=False).orderBy("id").collect()]
    assert out[0] == 0.5 and out[1] == pytest.approx(0.02) and out[2] is None


def test_holdout_with_joined_rare_table(spark):
    st = fit_categories(table(spark, rare_case()), ["c"])
    hold = table(spark, ["a", "f", "z", "g"])
    out = [r["c"] for r in apply_categories(hold, st, all_seen=False).orderBy("id").collect()]
    assert out[0] == 0.5 and out[1] == pytest.approx(0.02) and out[2] is None and out[3] == pytest.approx(0.02)


def test_literal_rare_value_merges_with_bucket(spark):
    df = table(spark, ["a"] * 60 + ["b"] * 20 + ["c"] * 10 + ["d"] * 5 + ["RARE"] * 3 + ["e", "f"])
    st = fit_categories(df, ["c"])
    codes = {r["category"]: r["frequency"] for r in st.encodings.collect()}
    assert codes["RARE"] == pytest.approx(0.05) and codes["e"] == pytest.approx(0.05)


def test_mode_fill_before_counting(spark):
    df = table(spark, ["b", "b", "a", "a", None])
    st = fit_categories(df, ["c"])
    assert st.modes["c"] == "a" and st.level_counts["c"] == 2
    out = apply_categories(df, st, all_seen=True).orderBy("id")
    assert [r["c"] for r in out.collect()] == [1, 1, 0, 0, 0]


def test_all_missing_text_column_is_an_error(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, c string")
    with pytest.raises(ValueError, match="c"):
        fit_categories(df, ["c"])


def test_case_and_spaces_make_levels_distinct(spark):
    df = table(spark, ["Healthcare", "healthcare ", "Healthcare"])
    st = fit_categories(df, ["c"])
    assert st.levels["c"] == ["Healthcare", "healthcare "]
    assert F is not None


@pytest.mark.parametrize("rows", [[("a", 1), ("A", 2), ("b", 3)], [("x", 1), ("y", 2), ("z", 3)]])
def test_one_hot_names_that_clash_are_an_error(spark, rows):
    """Levels that differ by case only, and an indicator named like an existing column."""
    df = spark.createDataFrame(rows, "c string, c_x long")
    with pytest.raises(ValueError, match="c_a|c_x"):
        fit_categories(df, ["c"])


def test_long_holdout_codes_from_stored_table(spark):
    from featurekit.plans.encoders import apply_encodings_long

    st = fit_categories(table(spark, rare_case()), ["c"])
    hold = spark.createDataFrame([(1, "a"), (2, "f"), (3, "z"), (4, "RARE")], "sk_id_curr long, c string")
    out = {r["sk_id_curr"]: r["frequency"] for r in apply_encodings_long(hold, st.encodings, ["c"]).collect()}
    assert out[1] == 0.5 and out[2] == pytest.approx(0.02) and out[3] is None and out[4] == pytest.approx(0.02)
