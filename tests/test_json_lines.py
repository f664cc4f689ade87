"""Compare the JVM-side JSON parser with Python's on synthetic lines, both valid and malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from webtally.functions import json_lines
from webtally.session import create_local_dataframe

LINES = [
    '{"time":1709251200000,"data":{"uid":"00c0ffee","aid":7,"vip":true,"ip":null,"q":""}}',
    ' { "data" : { "a" : 1.50 , "b" : 1E+3 , "c" : -0 , "d" : 12345678901234567890 } , "time" : "17" }\t',
    '{"time":1,"data":{"screen":{ "w" : 1.0, "tags" : ["a:", ":b", 2, null, {}] },"none":[ ]}}',
    r'{"time":1,"data":{"q":"\"hi\" \\ \/ é 😀 \n","uid":"x","a:":":1.5","":"1:"}}',
    '{"time":1,"time":2,"data":{"a":1,"b":2,"a":3,"b":null}}',
    '{"time":1,"data":{"screen":{"a":1,"a":2}}}',
    '{"time":1,"data":{"screen":["😀","é"]}}',
    r'{"time":1,"data":{"s":[{"a":{},"b":[true,null,[]],"a":{"}":"b","}":1.50}},{"a":[]}]}}',
    r'{"time":1,"data":{"s":[{"a":"\\😀\"\n","😀":"\\uD83D\\uDE00"}]}}',
    '{"time":1,"data":{"a":1},"data":{"b":2}}',
    '{"time":1,"data":{"a":1},"data":5}',
    '{"time":1,"data":[],"data":{"a":1}}',
    '{"time":1,"time":null,"data":{"a":1},"data":null}',
    r'{"time":[1],"data":"{\"a\":1}"}',
    '{"time":1,"data":""}',
    '{"Time":1,"DATA":{"a":1},"mark":1,"broken":2,"items":[]}',
    '{"time":1,"data":{"a":NaN}}',
    '{"time":01,"data":{}}',
    '{"time":1,"data":{"a":1.5,}}',
    '{"time":1,"data":{1.5:2}}',
    '{"time":1,"data":{"a":"raw\ttab"}}',
    "{'time':1,'data':{}}",
    '{"time":1,"data":{}} {"time":2}',
    '{"time":1,"data":{}},{"time":2}',
    '{"time":1,"data":{}}]}',
    '[{"time":1,"data":{}}]',
    '"text"',
    "null",
    "{}",
    "",
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def parse_in_python(line):
    try:
        event = json.loads(
            line, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    if not isinstance(event, dict):
        return None
    data = event.get("data")
    fields = (
        {name: to_text(value) for name, value in data.items()}
        if isinstance(data, dict)
        else None
    )
    return to_text(event.get("time")), fields


def generate_corrupted_lines(count):
    rng = random.Random(0)
    for _ in range(count):
        line = rng.choice(LINES[:3])
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ -.0e'])
                + line[pos + rng.randrange(2) :]
            )
        yield line


@pytest.mark.parametrize("parser", [json_lines.parse, json_lines.parse_typed])
def test_matches_strict_python_parser(spark, parser):
    lines_df = create_local_dataframe(
        spark,
        [(line,) for line in [*LINES, *generate_corrupted_lines(3_000)]],
        "line string",
    )
    parsed = lines_df.select("line", parser(F.col("line"))).collect()
    actual = {line: event and (event.time, event.data) for line, event in parsed}
    assert {
        line: result
        for line, result in actual.items()
        if result != parse_in_python(line)
    } == {}


def test_parse_typed_returns_type_of_each_field(spark):
    line = '{"data":{"a":"7","b":7,"c":"true","d":true,"e":"{}","f":{},"g":[],"h":"null","i":null}}'
    (event,) = spark.range(1).select(json_lines.parse_typed(F.lit(line))).first()
    assert event.types == [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "nested",
        "nested",
        "string",
        "null",
    ]


def test_long_values_are_not_truncated(spark):
    trace = 'at "frame" \\ 1.5\n' * 50_000
    lines_df = create_local_dataframe(
        spark,
        [(json.dumps({"time": 1, "data": {"stack": trace, "dur": 0.5}}),)],
        "line string",
    )
    assert lines_df.select(json_lines.parse(F.col("line"))["data"]).first()[0] == {
        "stack": trace,
        "dur": "0.5",
    }
