"""Answering forecast requests as they and their responses arrive.

A request is answered once usable pollution and weather responses for it have landed.
Until then it waits, and when its deadline passes it is answered with what there is.
Requests in an unknown place need no responses.

The job's state is a table of what waits: requests with their deadlines, and responses
that came before their request. It lies in one store with the answers and changes in the
same commit. So a batch that is run again after a failure, and a request that is
delivered again, find the answer and add none.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import materialize
from airshed.plans.serve import REQUEST, ServeRun, geocode
from airshed.session import run_id
from airshed.sources import responses
from airshed.sources.snapshots import BUCKET, Snapshots
from airshed.sources.tables import read_table
from airshed.streaming import tables

FORECAST_COLUMNS = [REQUEST, "horizon", "time", "pm25", "aqi", "category"]

#: How long a request waits for its responses.
WAIT = _dt.timedelta(minutes=10)

#: A day's answers are rewritten once they lie in more folders than this.
MOST_WRITES = 50

ARRIVAL = f"{REQUEST} long, address string, requested_at timestamp, pollution boolean, weather boolean"
WAITING = f"{ARRIVAL}, deadline timestamp"
STATUS = f"{REQUEST} long, status string"
FORECAST = f"{REQUEST} long, horizon int, time timestamp_ntz, pm25 double, aqi int, category string"


def arrivals(requests: DataFrame | None = None, pollution: DataFrame | None = None, weather: DataFrame | None = None) -> DataFrame:
    """Requests and usable responses, streamed or not, as rows of one table that says
    what has arrived for which request."""
    no, yes = F.lit(False), F.lit(True)
    none = [F.lit(None).cast("string").alias("address"), F.lit(None).cast("timestamp").alias("requested_at")]
    parts = []
    if requests is not None:
        parts.append(requests.select(REQUEST, "address", "requested_at", no.alias("pollution"), no.alias("weather")))
    if pollution is not None:
        parts.append(responses.parse_pollution(pollution).select(REQUEST, *none, yes.alias("pollution"), no.alias("weather")))
    if weather is not None:
        usable = responses.parse_weather(weather.where(F.col("feed") == "forecast"))
        parts.append(usable.select(REQUEST, *none, no.alias("pollution"), yes.alias("weather")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def day(time: F.Column) -> F.Column:
    """Answers are stored by the day they were asked for, which a request that is
    delivered again shares with the first delivery."""
    return F.date_format(time, "yyyyMMdd").cast("int").alias(BUCKET)


class ForecastStream:
    """The streaming serve job with its store under ``base``. The gazetteer and the
    responses are read from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: str, artifacts: str | None = None, wait: _dt.timedelta = WAIT):
        self.spark = spark
        self.root = root
        self.base = base.rstrip("/")
        self.artifacts = artifacts
        self.wait = wait
        self.store = Snapshots(spark, f"{self.base}/answers")

    def handle(self, batch: DataFrame, batch_id: int, now: _dt.datetime | None = None) -> None:
        """Take up the ``arrivals`` of one micro-batch and answer what need not wait."""
        now = now or _dt.datetime.now(_dt.timezone.utc)
        batch = batch.persist()
        try:
            state = materialize(self._state(batch, now), "requests")
            is_request = F.col("requested_at").isNotNull()
            due = F.col("deadline") <= F.lit(now)
            ready = state.where(is_request & (due | (F.col("pollution") & F.col("weather"))))
            waiting = state.where(~due).join(ready.select(REQUEST), REQUEST, "left_anti")
            changes = [self.store.write("waiting", waiting.withColumn(BUCKET, F.lit(0)), [0])]
            if not ready.isEmpty():
                run = ServeRun(self.spark, self.root, out_dir=f"{self.base}/_work/{run_id()}", requests=ready.select(REQUEST, "address", "requested_at"))
                days = ready.select(REQUEST, day(F.col("requested_at")))
                changes.append(self.store.write("status", run.status.join(days, REQUEST)))
                changes.append(self.store.write("forecast", run.forecast(self.artifacts).join(days, REQUEST)))
            self.store.commit(*changes, note=f"batch {int(batch_id)}")
            merged = [change for table in ("status", "forecast") for change in self.store.merged(table, MOST_WRITES)]
            if merged:
                self.store.commit(*merged, note="merged")
            self.store.remove_unused(keep=2)
        finally:
            batch.unpersist()

    def _state(self, batch: DataFrame, now: _dt.datetime) -> DataFrame:
        """What waits after a batch: one row for each request that is not answered yet."""
        asked = batch.where("requested_at is not null")
        unknown = geocode(asked, read_table(self.spark, self.root, "gazetteer")).where("not matched").select(REQUEST)
        needless = unknown.select(REQUEST, *[F.lit(None).cast(t).alias(c) for c, t in (("address", "string"), ("requested_at", "timestamp"))], F.lit(True).alias("pollution"), F.lit(True).alias("weather"))
        new = batch.unionByName(needless).withColumn("deadline", F.lit(now + self.wait))
        rows = self.store.read("waiting", WAITING).drop(BUCKET).unionByName(new)
        # The first delivery of a request sets its deadline; a response only until then.
        of_request = F.when(F.col("requested_at").isNotNull(), F.col("deadline"))
        state = rows.where(F.col(REQUEST).isNotNull()).groupBy(REQUEST).agg(
            F.max("address").alias("address"),
            F.min("requested_at").alias("requested_at"),
            F.bool_or("pollution").alias("pollution"),
            F.bool_or("weather").alias("weather"),
            F.coalesce(F.min(of_request), F.max("deadline")).alias("deadline"),
        )
        days = [r[0] for r in state.where("requested_at is not null").select(day(F.col("requested_at"))).distinct().collect()]
        return state.join(self.store.read("status", STATUS, days).select(REQUEST), REQUEST, "left_anti")

    def expire(self, now: _dt.datetime | None = None) -> None:
        """Answer the requests whose deadline has passed by ``now``. To be called from
        time to time, as a batch without arrivals does not come by itself."""
        self.handle(self.spark.createDataFrame([], ARRIVAL), -1, now)

    def run(self, stream: DataFrame, checkpoint: str):
        """Take up everything that has landed in ``stream`` (of ``arrivals``), then stop."""
        return tables.run_available(stream, self.handle, checkpoint)

    def forecasts(self) -> DataFrame:
        return self.store.read("forecast", FORECAST).select(*FORECAST_COLUMNS)

    def status(self) -> DataFrame:
        return self.store.read("status", STATUS).select(REQUEST, "status")
