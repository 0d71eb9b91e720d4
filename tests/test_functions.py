import csv
import io
import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.fields import parse_strictly, split_record, unquote
from orderloom.functions.numbers import (
    sum_money,
    parse_finite_double,
    format_two_decimals,
)
from orderloom.functions.slots import forecast_key, is_valid_slot
from orderloom.schemas import BIGINT, DATE, INT, STORE_MONEY
from tests.support import collect_rows, table


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in table(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é\t😀', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['say "hi", ' * 20_000, "x" * 100_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    parsed = evaluate(
        spark,
        F.transform(split_record(F.col("x"), 3), unquote),
        "string",
        buffer.getvalue().splitlines(),
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_split_record_returns_null_for_invalid_quoting_or_field_count(spark):
    # Synthetic lines that are deliberately malformed.
    lines = ["a", "a,b,c", '"a,b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', 'a,"b""', ""]
    assert evaluate(spark, split_record(F.col("x"), 2), "string", lines) == [
        None
    ] * len(lines)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            BIGINT,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["-1", "+1", " 1", "1\n", "1.0", "9" * 19, "١"],
        ),
        (INT, {"-0": 0, "-999999999": -999_999_999}, ["1" * 10, "+1", "1e3", "", "-"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-01", "2025-01-01 ", "0000-01-01", "2025"],
        ),
        (
            STORE_MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "9" * 16 + ".994": Decimal("9" * 16 + ".99"),
            },
            ["9" * 16 + ".995", "1e3", "NaN", "1,5", "+1", "9" * 60],
        ),
    ],
)
def test_parse_strictly_accepts_only_exact_format(spark, kind, accepted, refused):
    parsed = evaluate(
        spark, parse_strictly(F.col("x"), kind), "string", [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_format_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(2)
    values = [2.675, 0.125, 0.375, 4.0, 2 / 3, 0.5, 123456789012.345]
    values += [rng.randrange(10**6) / 1000 for _ in range(2000)]
    assert evaluate(spark, format_two_decimals(F.col("x")), "double", values) == [
        str(round(value, 2)) for value in values
    ]


def test_parse_finite_double_accepts_only_finite_numbers(spark):
    texts = ["4.0", "-12", "n/a", "", "NaN", "Infinity", None]
    assert evaluate(spark, parse_finite_double(F.col("x")), "string", texts) == [
        4.0,
        -12.0,
        *[None] * 5,
    ]


def test_sum_money_does_not_depend_on_partitioning(spark):
    cents = [random.Random(seed).randrange(-(10**5), 10**7) for seed in range(3000)]
    amounts_df = table(spark, "x double", [(amount / 100,) for amount in cents])
    totals = {
        amounts_df.repartition(num_partitions).agg(sum_money(F.col("x"))).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {sum(cents) / 100}


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([None], 0.0),
        ([0.001, 0.002], 0.003),
        ([math.inf, 1.0], math.inf),
        ([math.nan], math.nan),
    ],
)
def test_sum_money_handles_null_sub_cent_and_non_finite_values(spark, values, total):
    assert evaluate(spark, sum_money(F.col("x")), "double", values) == [
        pytest.approx(total, nan_ok=True)
    ]


def test_slot_validation_and_forecast_key_format(spark):
    requests = [
        (0, 9, "hen_eggs"),
        (7, 0, "a:b"),
        (6, 24, ""),
        (None, 1, "x"),
        (6, 23, None),
    ]
    requests_df = table(
        spark, "day_of_week int, hour_of_day int, category string", requests
    )
    assert collect_rows(requests_df.select(is_valid_slot(), forecast_key())) == [
        (True, "0:9:hen_eggs"),
        (False, "7:0:a:b"),
        (False, "6:24:"),
        (False, None),
        (True, None),
    ]
