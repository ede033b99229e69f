"""Scoring requests as raw JSON: ``{"features": {name: number, ...}}``.

Each request is parsed on its own; a bad one gets an error code and a NULL
feature map and never fails the batch or stream it arrives in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_FEATURES = "missing_features"
INVALID_VALUE = "invalid_value"

# A JSON number, or a string holding a plain decimal number such as "484650.0".
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def parse_request_body(body: Column) -> tuple[Column, Column]:
    """(features map<string,double>, error) for a JSON request body.

    Objects are read as ``map<string,string>``: nested values keep their raw
    JSON text and numbers their literal text, so the value checks see exactly
    what was sent; accepted values are then cast to double.
    """
    # Inside an object of two keys, the body can neither lack an end nor have text behind it.
    framed = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "map<string,string>")
    whole = F.coalesce(F.map_keys(framed) == F.array(F.lit("body"), F.lit("end")), F.lit(False)) & F.startswith(
        F.ltrim(body), F.lit("{"))
    feats = F.from_json(body, "features map<string,string>")["features"]
    bad_value = F.exists(F.map_values(feats), lambda v: v.isNull() | ~v.rlike(PLAIN_NUMBER))
    error = (F.when(~F.coalesce(whole, F.lit(False)), F.lit(MALFORMED_JSON))
             .when(feats.isNull(), F.lit(MISSING_FEATURES))
             .when(bad_value, F.lit(INVALID_VALUE)))
    values = F.transform_values(feats, lambda k, v: v.cast("double"))
    return F.when(error.isNull(), values), error


def parse_requests(requests: DataFrame, body_col: str = "body",
                   keep: tuple[str, ...] = ("request_id", "SK_ID_CURR", "sent_at")) -> DataFrame:
    """Every request row with its parsed ``features`` and ``error`` (NULL when valid)."""
    feats, err = parse_request_body(F.col(body_col))
    return requests.select(*[c for c in keep if c in requests.columns], feats.alias("features"), err.alias("error"))
