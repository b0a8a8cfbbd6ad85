"""Queries for the final state of the warehouse feeds after all insert days are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.periods import SNAPSHOT_MONTH, SNAPSHOT_TIME
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store
