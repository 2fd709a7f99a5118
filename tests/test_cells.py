import math
import re
import sys
from random import Random

import pytest

from hoopmart.functions.cells import WHITESPACE
from hoopmart.model import ResultSet
from hoopmart.operators.conform import cast_and_validate
from tests.building import frame

NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"

# Synthetic inputs, each mapped to its expected value or error code.
COMMON_INTEGER_CASES = {
    **dict.fromkeys(
        [
            "12",
            " 12 ",
            "\xa012\n",
            "+12",
            "0012",
            "12.",
            "12.0",
            "12.9",
            "1.2e1",
            "120E-1",
        ],
        12,
    ),
    **{
        "-12.9": -12,
        ".5": 0,
        "-0": 0,
        "1e3": 1000,
        "0.99999999999999999999": 1,
        "": None,
        None: None,
    },
    **dict.fromkeys(
        [
            " ",
            "N/A",
            "1,204",
            "12d",
            "12f",
            "0x1p3",
            "1_000",
            "١٢",
            "\x0112",
            "nan",
            "inf",
            ".",
        ],
        NOT_A_NUMBER,
    ),
    "1e400": OUT_OF_RANGE,
}
CAST_CASES = {
    "int": {
        **COMMON_INTEGER_CASES,
        **{
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "999999999.99999999999": 10**9,
        },
        **dict.fromkeys(
            ["2147483648", "3000000000", "-2147483649", "3.0e9"], OUT_OF_RANGE
        ),
    },
    "bigint": {
        **COMMON_INTEGER_CASES,
        **{
            "9007199254740993": 2**53 + 1,
            "9007199254740993.0": 2**53,
            "9223372036854775807": 2**63 - 1,
        },
        **{"-9223372036854775808": -(2**63), "-9223372036854775808.0": -(2**63)},
        **dict.fromkeys(
            ["9223372036854775808", "9223372036854775807.0", "-9223372036854775809"],
            OUT_OF_RANGE,
        ),
    },
    "double": {
        **{"12": 12.0, " 12.5": 12.5, ".5": 0.5, "1.20e1": 12.0, "": None, None: None},
        **{
            "INF": math.inf,
            "+infinity": math.inf,
            "-Inf": -math.inf,
            "1e400": math.inf,
            "-nan": math.nan,
        },
        **dict.fromkeys([" ", "12d", "0x1p3", "45%", "infinit", "1e"], NOT_A_NUMBER),
    },
    "text": {
        f"{WHITESPACE}A  é{WHITESPACE}": "A  é",
        WHITESPACE: None,
        "": None,
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    },
    "code": {
        "0": "00",
        " 7 ": "07",
        "00": "00",
        "123": "123",
        "A": "A",
        "٣": "٣",
        " ": None,
        None: None,
    },
}


def read(spark, cell_type, cells, key=()):
    raw_df = frame(spark, "raw string, cell string", [(cell, cell) for cell in cells])
    typed_rows = cast_and_validate(
        raw_df, ResultSet("any", "any", {"cell": cell_type}, key)
    ).collect()
    assert all(
        row.cell is None and row.faults[0].raw_value == row.raw
        for row in typed_rows
        if row.faults
    )
    return {
        row.raw: row.faults[0].code if row.faults else row.cell for row in typed_rows
    }


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", CAST_CASES)
def test_cast_returns_expected_value_or_error_code(spark, kind, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    actual = read(session, kind, CAST_CASES[kind])
    assert {cell: repr(actual[cell]) for cell in actual} == {
        cell: repr(value) for cell, value in CAST_CASES[kind].items()
    }


@pytest.mark.parametrize(("kind", "bits"), [("int", 32), ("bigint", 64)])
def test_integer_cast_matches_python_on_random_strings(spark, kind, bits):
    rng = Random(bits)
    fragments = [
        "0",
        "1",
        "9",
        "99999",
        "2147483647",
        "922337203685477580",
        ".",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        ",",
        "\n",
    ]
    cells = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(20_000)
    }

    def parse_integer(text):
        if not re.fullmatch(
            r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text
        ):
            return NOT_A_NUMBER
        number = int(text) if text.lstrip("+-").isdigit() else float(text)
        in_range = abs(number) != math.inf and -(2 ** (bits - 1)) <= int(
            number
        ) < 2 ** (bits - 1)
        return int(number) if in_range else OUT_OF_RANGE

    assert read(spark, kind, cells) == {
        cell: parse_integer(cell.strip()) for cell in cells
    }


def test_key_columns_are_required(spark):
    assert read(spark, "bigint", [None, "", " "], key=("cell",)) == {
        None: "required",
        "": "required",
        " ": NOT_A_NUMBER,
    }
    assert set(read(spark, "code", [None, "", " "], key=("cell",)).values()) == {
        "required"
    }


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
