"""JSON bodies, exact casts and sheet numbers on small made-up rows."""

import pytest
from pyspark.sql import functions as F, types as T

from stockledger.functions import payload
from stockledger.operators.requests import token_requests
from stockledger.schemas import TABLES


@pytest.mark.parametrize("text, value", [
    ('{"a":1}', '{"a":1}'), (' [1, 2] ', "[1,2]"), ('{"a":1,"a":2}', '{"a":2}'), ("null", "null"),
    ('{"a":1} junk', None), ('{"a":1}{"a":2}', None), ('1,"x":2', None), ("1,2", None), ('{"a":1}]', None),
    ('{"a":1}}', None), ("", None), (None, None)])
def test_only_a_single_json_value_parses(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.to_json(payload.parse(F.col("t")))).first()[0] == value


def test_token_requests_decode_each_body_once(spark, capsys):
    raw = spark.createDataFrame([(1, None, "POST", True, None, '{"token": "made-up", "op": "x"}')], TABLES["gateway_requests"])
    token_requests(raw).explain()
    # one decoding reads the body three times: in a list, in an object and alone
    assert 0 < capsys.readouterr().out.count("parseJson(") <= 3
