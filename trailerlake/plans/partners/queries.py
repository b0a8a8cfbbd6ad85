"""Queries on partner delivery notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from trailerlake.periods import DayRange
from trailerlake.plans.partners.jobs import last_delivered_table, merge_notices
from trailerlake.plans.partners.notices import notices
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def partner_last_position_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's high-water mark, so reports can skip data the partner already has.

    Notices are merged in two batches of whole days. An older notice never lowers the mark.
    """
    messages = Dataset(spark, data_dir).table("partner_messages")
    store = Store.scratch(spark)
    valid_notices = notices(messages)
    for days in DayRange.spanning(messages, to_date("received_at")).halves():
        merge_notices(store, valid_notices, days)
    return last_delivered_table(store).read()
