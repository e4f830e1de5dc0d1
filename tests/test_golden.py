"""Small hand-built cases: report arithmetic, merge rules and response edge cases.

All ids, names and bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adledger.operators import reports
from adledger.operators.merge import plan_upsert, upsert_inserted, upsert_matched
from adledger.operators.responses import flatten_records, record_rejects, response_status
from adledger.schema import FACT_COLUMNS, FACT_SCHEMA, INSIGHT_LANDING_SCHEMA

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 3, 6, 0, 0)


def fact(ad, day, clicks=None, **kw):
    row = {c: None for c in FACT_COLUMNS}
    row.update(ad_id=ad, date=day, clicks=clicks, _loaded_at=T0, _source="test")
    row.update(kw)
    return tuple(row[c] for c in FACT_COLUMNS)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture(scope="module")
def report_facts(spark):
    rows = [
        fact("a1", D2, 10, campaign_id="c1", campaign_name="Spring", campaign_group_id="g1",
             campaign_group_name="Brand", impressions=1000, clickConversions=1, cost=2500.0),
        fact("a2", D2, 30, campaign_id="c2", campaign_name="Spring", campaign_group_id="g1",
             campaign_group_name="Brand", impressions=3000, clickConversions=None, cost=1500.0),
        fact("a3", D2, 0, campaign_id="c3", campaign_name="Video", campaign_group_id="g1",
             campaign_group_name="Brand", impressions=500, clickConversions=0, cost=700.0),
        fact("a4", D2, 0, campaign_id="c4", campaign_name="Paused", campaign_group_id="g2",
             campaign_group_name="Retail", impressions=0, clickConversions=0, cost=None),
        fact("a1", D1, None, campaign_id="c1", campaign_name="Spring", campaign_group_id="g1",
             campaign_group_name="Brand", impressions=2000, clickConversions=2, cost=9000.0),
    ]
    return facts(spark, rows)


def test_performance_summary_golden(report_facts):
    got = [tuple(r) for r in reports.performance_summary(report_facts).collect()]
    assert got == [
        (D2, "Brand", "Spring", 2, 4000, 40, 4000.0, 40.0, 0.01, 1.0, 10.0),
        (D2, "Brand", "Video", 1, 500, 0, 700.0, 7.0, 0.0, None, 14.0),
        (D2, "Retail", "Paused", 1, 0, 0, None, None, None, None, None),
        (D1, "Brand", "Spring", 1, 2000, None, 9000.0, 90.0, None, None, 45.0),
    ]


def test_batch_totals_and_coverage_golden(report_facts):
    assert tuple(reports.batch_totals(report_facts).first()) == (13700.0, 137.0, 6500, 40, 3)
    assert tuple(reports.formatted_batch_totals(report_facts).first()) == ("13,700", "137.00", "6,500", "40", "3")
    assert tuple(reports.coverage_profile(report_facts).first()) == (D1, D2, 2, 5, 2, 4, 4)


def test_batch_totals_of_empty_table_is_zeros(spark):
    assert tuple(reports.batch_totals(facts(spark, [])).first()) == (0.0, 0.0, 0, 0, 0)


def test_sample_record_orders_nulls_last(spark):
    rows = [fact(None, D1, 1), fact("b", D2, 2), fact("a", D2, 3), fact("z", None, 4)]
    got = reports.sample_record(facts(spark, rows)).first()
    assert got["ad_id"] is None and got["date"] == D1
    got = reports.sample_record(facts(spark, rows[1:])).first()
    assert (got["ad_id"], got["date"]) == ("a", D2)


@pytest.fixture(scope="module")
def upsert_case(spark):
    history = facts(spark, [
        fact("a1", D1, 5), fact("a9", D1, 7), fact(None, D2, 2), fact("dup", D1, 1), fact("dup", D1, 2),
    ])
    staging = facts(spark, [
        fact("a1", D1, None), fact("a2", D2, 30), fact(None, D2, 3), fact("dup", D1, 9),
        fact("new", dt.date(2024, 1, 3), 1), fact("new", dt.date(2024, 1, 3), 2),
    ])
    return history, staging


def test_upsert_golden(upsert_case):
    history, staging = upsert_case
    merged = plan_upsert(history, staging)
    got = sorted(((r["ad_id"], r["date"], r["clicks"]) for r in merged.collect()), key=str)
    assert got == sorted([
        ("a1", D1, None), ("a9", D1, 7), ("a2", D2, 30), (None, D2, 2), (None, D2, 3),
        ("dup", D1, 9), ("dup", D1, 9), ("new", dt.date(2024, 1, 3), 1), ("new", dt.date(2024, 1, 3), 2),
    ], key=str)
    assert merged.where("_conflict").count() == 0


def test_upsert_conflict_is_flagged_and_blocks_matched(spark, upsert_case):
    history, staging = upsert_case
    twice = staging.unionByName(facts(spark, [fact("a1", D1, 8)]))
    assert plan_upsert(history, twice).where("_conflict").count() == 1
    with pytest.raises(Exception, match="two or more staged rows"):
        upsert_matched(twice, history).collect()
    assert upsert_matched(staging, history).count() == 3


def test_upsert_inserted_lists_null_keys_and_copies(upsert_case):
    history, staging = upsert_case
    got = sorted(((r["ad_id"], r["clicks"]) for r in upsert_inserted(staging, history).collect()), key=str)
    assert got == sorted([("a2", 30), (None, 3), ("new", 1), ("new", 2)], key=str)


# Made-up API response bodies covering the documented shapes.
RECORD = {
    "node": {
        "attributes": {
            "date": "2024-01-02",
            "ad": {
                "id": "a1", "name": "Banner",
                "campaign": {
                    "id": "c1", "name": "Spring", "goalType": "CPC",
                    "campaignGoal": {"goalsConnection": {"edges": [{"node": {"goalType": "CTR"}}]}},
                    "campaignGroup": {"id": "g1", "name": "Brand", "advertiser": {"id": "v1", "name": "Acme"}},
                },
            },
        },
        "metrics": {"impressions": "1000", "clicks": 10, "clickConversions": 1, "cost": "2500",
                    "frequency": 1.25, "videoStarts": None},
    }
}


def body(edges, **extra):
    return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}, **extra})


def landing(spark, bodies):
    rows = [
        (f"r{i}", 1, ["v1"], D1, dt.date(2024, 1, 31), T0, b) for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, INSIGHT_LANDING_SCHEMA)


def with_node(**changes):
    rec = json.loads(json.dumps(RECORD))
    for path, value in changes.items():
        target = rec["node"]
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[k]
        if value is KeyError:
            target.pop(keys[-1])
        else:
            target[keys[-1]] = value
    return rec


def test_response_status_edge_cases(spark):
    bodies = [
        None, "<html>502</html>", body([RECORD])[:40], "{}", json.dumps({"data": None, "errors": [{"m": 1}]}),
        json.dumps({"data": {"campaignGroupInsight": {}}}), body(None), body([]),
        body([RECORD], errors=[{"message": "partial"}]),
    ]
    got = {r["request_id"]: (r["status"], r["record_count"], r["has_errors"])
           for r in response_status(landing(spark, bodies)).collect()}
    assert got == {
        "r0": ("failed", None, None), "r1": ("failed", None, None), "r2": ("failed", None, None),
        "r3": ("invalid", None, False), "r4": ("invalid", None, True), "r5": ("invalid", None, False),
        "r6": ("invalid", None, False), "r7": ("empty", 0, False), "r8": ("ok", 1, True),
    }


def test_flatten_one_record(spark):
    row = flatten_records(landing(spark, [body([RECORD])])).first().asDict()
    assert row["ad_id"] == "a1" and row["date"] == D2 and row["goalType"] == "CPC"
    assert (row["impressions"], row["clicks"], row["clickConversions"], row["cost"], row["frequency"]) == (
        1000, 10, 1, 2500.0, 1.25
    )
    assert row["videoStarts"] is None and row["engagements"] is None


def test_record_reasons_and_typing(spark):
    edges = [
        with_node(attributes__ad__id=None),
        with_node(attributes__date="2025-13-45"),
        with_node(attributes__date=None),
        with_node(attributes__ad__campaign=None),
        with_node(metrics=None),
        with_node(metrics__cost="n/a"),
        with_node(attributes__ad__name=KeyError, metrics__clicks="12.5", metrics__impressions="-2.5"),
    ]
    df = landing(spark, [body(edges)])
    reasons = {r["position"]: r["reason"] for r in record_rejects(df).collect()}
    assert reasons == {0: "null_ad_id", 1: "bad_date", 2: "bad_date", 3: "null_campaign", 4: "null_metrics",
                       5: "bad_metric"}
    valid = flatten_records(df).collect()
    assert len(valid) == 1
    assert valid[0]["ad_name"] is None
    assert (valid[0]["clicks"], valid[0]["impressions"]) == (13, -3)


def test_copies_of_a_landed_file_count_once(spark):
    df = landing(spark, [body([RECORD, RECORD])])
    assert flatten_records(df.unionByName(df)).count() == 2
    assert response_status(df.unionByName(df)).count() == 1


def test_nest_then_flatten_is_identity(spark, sf0001, tmp_path):
    """Facts nested into API-shaped bodies (one per advertiser) flatten back to themselves."""
    hist = spark.read.parquet(f"{sf0001}/ad_history.parquet").where(
        F.col("ad_id").isNotNull() & F.col("date").isNotNull() & F.col("campaign_id").isNotNull()
    )
    node = F.struct(
        F.struct(
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            F.struct(
                F.col("ad_id").alias("id"), F.col("ad_name").alias("name"),
                F.struct(
                    F.col("campaign_id").alias("id"), F.col("campaign_name").alias("name"), F.col("goalType"),
                    F.struct(
                        F.col("campaign_group_id").alias("id"), F.col("campaign_group_name").alias("name"),
                        F.struct(F.col("advertiser_id").alias("id"), F.col("advertiser_name").alias("name")).alias(
                            "advertiser"),
                    ).alias("campaignGroup"),
                ).alias("campaign"),
            ).alias("ad"),
        ).alias("attributes"),
        F.struct(*[F.col(c) for c in [
            "clicks", "clickConversions", "engagements", "videoStarts", "videoQ1Playbacks", "videoQ2Playbacks",
            "videoQ3Playbacks", "videoCompletions", "impressions", "frequency", "cost"]]).alias("metrics"),
    )
    bodies = hist.groupBy("advertiser_id").agg(
        F.to_json(F.struct(F.struct(F.struct(F.struct(
            F.collect_list(F.struct(node.alias("node"))).alias("edges")).alias("records")).alias(
            "campaignGroupInsight")).alias("data")), {"ignoreNullFields": "false"}).alias("body")
    )
    landed = bodies.select(
        F.concat(F.lit("req-"), F.coalesce("advertiser_id", F.lit("none"))).alias("request_id"),
        F.lit(1).cast("bigint").alias("run_id"), F.array("advertiser_id").alias("advertiser_ids"),
        F.lit(dt.date(2000, 1, 1)).alias("date_from"), F.lit(dt.date(2100, 1, 1)).alias("date_to"),
        F.lit(T0).alias("fetched_at"), "body",
    )
    landed.write.parquet(str(tmp_path / "landing"))
    cols = [c for c in FACT_COLUMNS if c not in ("_loaded_at", "_source", "advertiser_id", "advertiser_name")]
    back = flatten_records(spark.read.schema(INSIGHT_LANDING_SCHEMA).parquet(str(tmp_path / "landing"))).select(*cols)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted((tuple(r) for r in hist.select(*cols).collect()), key=str)
    assert len(got) > 100
    assert got == want


def test_formatted_totals_round_ties_to_even(spark):
    rows = [fact("a1", D1, 1, cost=12.5, impressions=1234567, clickConversions=0)]
    got = tuple(reports.formatted_batch_totals(facts(spark, rows)).first())
    assert got == ("12", "0.12", "1,234,567", "1", "0")
