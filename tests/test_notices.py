"""Breach notices over different batch cuts and after a restart."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same_rows
from tests.streams import split_table
from tidewater.plans import streams, topic
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming.notices import send_notices


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_notices_as_sql(spark, data_root, folder):
    assert_same_rows(streams.breach_notices(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}",
                     topic.NOTICES_HALF_AN_HOUR_APART_SQL)


def test_each_notice_is_sent_once_across_a_failure(spark, sf0001, tmp_path):
    limits, out = read_table(spark, sf0001, "metric_defs"), f"{tmp_path}/out"
    root = split_table(sf0001, "metric_messages", "broker_time, partition_no, msg_offset", 4)
    sent = {}

    def send(messages, number):
        if number == 2 and "failed" not in sent:
            sent["failed"] = []
            raise RuntimeError("the receiver is away")
        sent[number] = [json.loads(r["value"]) for r in messages.collect()]

    def run():
        send_notices(read_table_stream(spark, root, "metric_messages", 1), limits, out, f"{tmp_path}/checkpoint", send=send)

    with pytest.raises(Exception, match="the receiver is away"):
        run()
    run()
    notices = spark.read.parquet(f"{out}/notices").drop("batch_id")
    assert_same_rows(notices, sf0001, topic.NOTICES_HALF_AN_HOUR_APART_SQL)
    positions = [(m["partition_no"], m["msg_offset"]) for batch in sent.values() for m in batch]
    assert sorted(positions) == sorted((r["partition_no"], r["msg_offset"]) for r in notices.collect())
