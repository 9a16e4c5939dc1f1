"""The site board over different batch cuts, before the day ends and after a restart."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.streams import split_table
from tidewater.plans import streams, topic
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming.board import keep_board, read_board


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_totals_as_sql(spark, data_root, folder):
    assert_same_rows(streams.site_day_board(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}",
                     topic.SITE_DAY_TOTALS_PER_HOUR_SQL)


def test_runs_until_stopped_and_goes_on_after_a_restart(spark, sf0001, tmp_path):
    catalog, out = read_table(spark, sf0001, "host_catalog"), f"{tmp_path}/out"
    # Cut by offset, so each file has messages of both days and all hours come late once.
    root = split_table(sf0001, "metric_messages", "msg_offset % 7, broker_time", 3, last=2)

    def run():
        query = keep_board(read_table_stream(spark, root, "metric_messages", 1), catalog, out, f"{tmp_path}/checkpoint",
                           trigger={"processingTime": "1 second"})
        query.processAllAvailable()
        assert query.isActive
        early = read_board(spark, out).count()
        query.stop()
        return early

    assert run() > 0
    split_table(sf0001, "metric_messages", "msg_offset % 7, broker_time", 3, root=root, first=2)
    run()
    assert_same_rows(read_board(spark, out), sf0001, topic.SITE_DAY_TOTALS_PER_HOUR_SQL)
