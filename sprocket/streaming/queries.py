"""The streaming jobs run over a source folder until caught up, returning the
resulting table. Each run keeps its output and progress in a fresh folder
below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from sprocket.plans.loads import given_bronze, new_warehouse
from sprocket.settings import fresh_dir
from sprocket.streaming import jobs
