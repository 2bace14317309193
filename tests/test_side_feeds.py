"""Side feeds land every row once, however their extracts overlap."""

import datetime as dt
from collections import Counter

from ticketledger.session import new_work_dir
from ticketledger.sources.side_feeds import FeedLanding


def _at(day):
    return dt.datetime(2025, 1, day)


def test_extracts_may_overlap_repeat_and_come_late(spark):
    landing = FeedLanding(spark, new_work_dir(spark, "t-feeds"))
    # Made up for the test: a row without a time, and rows that differ only in blanks or NULL.
    loads = [
        [("a", None, _at(5)), ("a", None, _at(5)), ("b", "x", _at(9)), ("n", "x", None)],
        [("late", "x", _at(2)), ("a", None, _at(5)), ("a", "", _at(5)), ("n", "x", None), ("c", "x", _at(12))],
        [],
        [("c", "x", _at(12)), ("c ", "x", _at(12)), ("a", None, _at(5))],
    ]
    for rows in loads:
        landing.land("contacts", spark.createDataFrame(rows, "name string, note string, seen timestamp_ntz"), "seen")
    log = [(r["load"], r["delivered"], r["added"], r["repeated"], r["cursor"]) for r in landing.log().orderBy("load").collect()]
    assert log == [(1, 4, 3, 1, _at(9)), (2, 5, 3, 2, _at(12)), (3, 0, 0, 0, _at(12)), (4, 3, 1, 2, _at(12))]
    landed = Counter(tuple(r) for r in landing.landed("contacts").collect())
    assert landed == Counter({row for rows in loads for row in rows})


def test_whole_lists_replace_what_was_landed(spark):
    landing = FeedLanding(spark, new_work_dir(spark, "t-lists"))
    for rows in ([("old",), ("kept",)], [("kept",), ("new",)]):
        landing.replace("agents", spark.createDataFrame(rows, "name string"))
    assert sorted(r[0] for r in landing.landed("agents").collect()) == ["kept", "new"]


def test_dimension_members_vanish_and_return(spark):
    from ticketledger.plans.dimensions import publish_agent_dimension, publish_plain_dimension

    members = {name: spark.createDataFrame([(i, k, k.upper()) for i, k in enumerate(name)], "channel_key long, channel_id string, channel_name string") for name in ("ab", "a", "abc")}
    dim = publish_plain_dimension(members["ab"], "channel_id")
    gone = publish_plain_dimension(members["a"], "channel_id", dim)
    back = publish_plain_dimension(members["abc"], "channel_id", gone)
    flags = [{r["channel_id"]: (r["channel_name"], r["is_active"]) for r in d.collect()} for d in (dim, gone, back)]
    assert flags[0] == {"a": ("A", True), "b": ("B", True)}
    assert flags[1] == {"a": ("A", True), "b": ("B", False)}
    assert flags[2] == {"a": ("A", True), "b": ("B", True), "c": ("C", True)}

    agents = spark.createDataFrame([(1, 7, "Agent", True, False, "Standard", None)], "agent_key long, distributor_id int, agent_name string, is_trade boolean, is_net boolean, agent_type string, markup decimal(19,4)")
    master = "distributor_id long, agent_name string, is_trade boolean, is_net boolean, agent_type string, markup decimal(19,4), channel string, agent_group string, account_manager string, region string, contact_email string, recognition_days int, use_feed_name boolean, external_id string, trade_body_no string"
    published = None
    for region, external in (("North", "X1"), ("South", "X2")):
        curated = spark.createDataFrame([(7, "Agent", True, False, "Standard", None, "web", None, None, region, None, 56, True, external, "T1")], master)
        published = publish_agent_dimension(agents, curated, published)
    agent = published.first()
    assert (agent["region"], agent["external_id"]) == ("South", "X1")
