import datetime
import glob
import os

from adpath.plans.job import run_report_job
from adpath.sources.csv import read_csv, read_purchases_csv, write_csv
from adpath.sources.feed import quarantine_purchase_feed, type_purchase_feed
from adpath.sources.schemas import PURCHASE_FEED_SCHEMA, TOP_CAMPAIGNS_SCHEMA, TOP_CHANNELS_SCHEMA


def test_feed_typing_and_quarantine(spark):
    rows = [
        ("p1", "2025-10-01 12:00:00", "12.50", "true"),
        ("p2", "2025-10-01 1:02:03", "abc", "yes"),
        (" p3 ", "2025-10-01T12:00:00", " 1,234.5 ", "TRUE"),
        ("p4", "01/10/2025 12:00", "n/a", " false"),
        ("p5", "2025-02-30 12:00:00", " 7 ", "False"),
        ("p6", None, "", None),
        ("purchaseId", "purchaseTime", "billingCost", "isConfirmed"),
        (None, "", "-3.", "1"),
    ]
    feed = spark.createDataFrame(rows, PURCHASE_FEED_SCHEMA)
    typed = [tuple(r) for r in type_purchase_feed(feed).collect()]
    assert typed == [
        ("p1", datetime.datetime(2025, 10, 1, 12, 0), 12.5, True),
        ("p2", None, None, None),
        (" p3 ", None, None, True),
        ("p4", None, None, None),
        ("p5", None, 7.0, False),
        ("p6", None, None, None),
        (None, None, None, None),
    ]
    quarantined = sorted(r.purchaseId or "" for r in quarantine_purchase_feed(feed).collect())
    assert quarantined == ["", " p3 ", "p2", "p4", "p5"]


def test_report_csv_round_trip(spark, scratch_dir):
    # Made-up ids holding quotes, commas and spaces.
    df = spark.createDataFrame([('a"b', 1.5), ("c,d", 2.0), (" e ", None), ("", 3.0)], TOP_CAMPAIGNS_SCHEMA)
    folder = os.path.join(scratch_dir, "report")
    write_csv(df, folder)
    write_csv(df, folder)
    assert len(glob.glob(os.path.join(folder, "part-*"))) == 1
    first = open(glob.glob(os.path.join(folder, "part-*"))[0]).readline().strip()
    assert first.replace('"', "") == "campaignId,revenue"
    back = [tuple(r) for r in read_csv(spark, folder, TOP_CAMPAIGNS_SCHEMA).collect()]
    assert back == [('a"b', 1.5), ("c,d", 2.0), (" e ", None), (None, 3.0)]


CLICKSTREAM_CSV = '''userId,eventId,eventTime,eventType,attributes
u1,e01,2024-03-01 09:00:00,app_open,"{{""campaign_id"": ""spring"", ""channel_id"": ""mail""}}"
u1,e02,2024-03-01 09:01:00,view,
u1,e03,2024-03-01 09:02:00,purchase,"{{“purchase_id”: “p1”}}"
u1,e04,2024-03-01 09:03:00,app_close,
u1,e05,2024-03-01 09:04:00,purchase,"{{""purchase_id"": ""p2""}}"
u2,e06,2024-03-01 08:00:00,purchase,"{{""purchase_id"": ""p3""}}"
u2,e07,2024-03-01 10:00:00,purchase,"{{""purchase_id"": ""p4""}}"
u2,e08,2024-03-01 10:00:00,app_open,"{{""campaign_id"": ""autumn"", ""channel_id"": ""video""}}"
u2,e09,2024-03-01 10:05:00,purchase,"{{""purchase_id"": ""p5""}}"
u3,e10,2024-03-01 11:00:00,app_open,"{{""campaign_id"": ""autumn"", ""channel_id"": ""search""}}"
u4,e11,2024-03-01 12:00:00,app_open,"{{""campaign_id"": ""spring""}}"
u4,e12,2024-03-01 12:01:00,purchase,"{{""purchase_id"": ""p404""}}"
'''

PURCHASES_CSV = '''purchaseId,purchaseTime,billingCost,isConfirmed
p1,2024-03-01 09:02:00,10.5,true
p2,2024-03-01 09:04:00,20.0,TRUE
p3,2024-03-01 08:00:00,7.25,true
p4,2024-03-01 10:00:00,30.5,true
p5,2024-03-01 10:05:00,99.0,false
p6,2024-03-01 13:00:00,500.0,true
p7,2020-01-01 1:02:03,abc,yes
'''


def test_report_job_end_to_end(spark, scratch_dir):
    clicks = os.path.join(scratch_dir, "clickstream.csv")
    ledger = os.path.join(scratch_dir, "purchases.csv")
    open(clicks, "w").write(CLICKSTREAM_CSV)
    open(ledger, "w").write(PURCHASES_CSV)
    typed = {r.purchaseId: tuple(r)[1:] for r in read_purchases_csv(spark, ledger).collect()}
    assert typed["p2"][2] is True and typed["p7"] == (None, None, None)
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        run_report_job(spark, clicks, ledger, out)
    top = [tuple(r) for r in read_csv(spark, os.path.join(out, "topTenCampaigns"), TOP_CAMPAIGNS_SCHEMA).collect()]
    assert top == [("autumn", 30.5), ("spring", 30.5), (None, 7.25)]
    channels = sorted(
        (tuple(r) for r in read_csv(spark, os.path.join(out, "topChannels"), TOP_CHANNELS_SCHEMA).collect()), key=repr
    )
    assert channels == sorted([("autumn", "search"), ("spring", "mail"), (None, None)], key=repr)
    for folder in ("topTenCampaigns", "topChannels"):
        assert len(glob.glob(os.path.join(out, folder, "part-*"))) == 1


def test_ingest_writes_typed_table_and_quarantine(spark, tmp_path):
    from adpath.sources.feed import ingest_purchase_feed

    # Rows made up for the test; the second has a cost that is no number.
    rows = [("p1", "2024-01-02 03:04:05", "7.5", "TRUE"), ("p2", "", "seven", "false")]
    feed = spark.createDataFrame(rows, "purchaseId string, purchaseTime string, billingCost string, isConfirmed string")
    typed, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    ingest_purchase_feed(feed, typed, quarantine)
    costs = {r["purchaseId"]: r["billingCost"] for r in spark.read.parquet(typed).collect()}
    assert costs == {"p1": 7.5, "p2": None}
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [rows[1]]
