"""Schemas of the landing tables, the API response documents and the fact table.

Every leaf of the response schema is a string so that a metric sent as ``12``
and one sent as ``"12"`` both survive decoding; typing happens afterwards,
with an explicit rule per column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 11 metrics, under the names the reporting API uses.
COUNT_METRICS = [
    "clicks",
    "clickConversions",
    "engagements",
    "videoStarts",
    "videoQ1Playbacks",
    "videoQ2Playbacks",
    "videoQ3Playbacks",
    "videoCompletions",
    "impressions",
]
DOUBLE_METRICS = ["frequency", "cost"]
METRICS = COUNT_METRICS + DOUBLE_METRICS

DIMENSIONS = [
    "ad_id",
    "ad_name",
    "date",
    "campaign_id",
    "campaign_name",
    "campaign_group_id",
    "campaign_group_name",
    "goalType",
]
KEY = ["ad_id", "date"]

# The 19 data columns of an ad-day fact, in stored order.
FACT_DATA_COLUMNS = DIMENSIONS + METRICS
LOAD_COLUMNS = ["_loaded_at", "_source"]
ADVERTISER_COLUMNS = ["advertiser_id", "advertiser_name"]
# All 23 columns of the staging and history tables, in stored order.
FACT_COLUMNS = FACT_DATA_COLUMNS + LOAD_COLUMNS + ADVERTISER_COLUMNS
# Everything but the key: what a matched merge overwrites.
NON_KEY_COLUMNS = [c for c in FACT_COLUMNS if c not in KEY]

DEFAULT_SOURCE = "ads_graphql_api"


def _field_type(name: str) -> T.DataType:
    if name == "date":
        return T.DateType()
    if name in COUNT_METRICS:
        return T.LongType()
    if name in DOUBLE_METRICS:
        return T.DoubleType()
    if name == "_loaded_at":
        return T.TimestampType()
    return S


FACT_SCHEMA = T.StructType([T.StructField(c, _field_type(c), True) for c in FACT_COLUMNS])

INSIGHT_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S, True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("advertiser_ids", T.ArrayType(S, True), True),
        T.StructField("date_from", T.DateType(), True),
        T.StructField("date_to", T.DateType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", S, True),
    ]
)

ROSTER_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S, True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", S, True),
    ]
)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


_GOALS = _struct(edges=T.ArrayType(_struct(node=_strings("goalType"))))
_GROUP = _struct(id=S, name=S, advertiser=_strings("id", "name"))
_CAMPAIGN = _struct(
    id=S,
    name=S,
    goalType=S,
    campaignGoal=_struct(goalsConnection=_GOALS),
    campaignGroup=_GROUP,
)
_AD = _struct(id=S, name=S, campaign=_CAMPAIGN)
RECORD_NODE_SCHEMA = _struct(
    attributes=_struct(date=S, ad=_AD),
    metrics=_strings(*METRICS),
)

# One insight response document; ``errors`` keeps the raw JSON of the member.
INSIGHT_RESPONSE_SCHEMA = _struct(
    data=_struct(
        campaignGroupInsight=_struct(
            records=_struct(edges=T.ArrayType(_struct(node=RECORD_NODE_SCHEMA)))
        )
    ),
    errors=S,
)

ROSTER_RESPONSE_SCHEMA = _struct(
    data=_struct(advertisers=_struct(edges=T.ArrayType(_struct(node=_strings("id", "name"))))),
    errors=S,
)
