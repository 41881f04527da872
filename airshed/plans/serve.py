"""The serve job: forecast requests to 24 hourly PM2.5 predictions with AQI
and health category.

All requests are answered in one batch plan keyed by request id: geocode
the address, lay the latest pollution response on 48 hourly slots, fill
gaps, keep the last 24 hours, add forecast-feed weather and calendar
channels, and predict. Requests that miss an input get a status and no
forecast.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import coord_key, normalize_address
from airshed.models import linear, recurrent
from airshed.operators import features, series
from airshed.operators.joins import join_small
from airshed.session import apply_job_conf, job_dir
from airshed.sources import responses
from airshed.sources.store import load_artifacts, load_meta, save_table
from airshed.sources.tables import read_table

REQUEST = "request_id"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return requests.dropDuplicates([REQUEST])


def geocode(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Map each request's address to coordinates by exact lookup of the
    normalised text; of several entries the smallest place id wins."""
    places = gazetteer.groupBy(normalize_address(F.col("address")).alias("_key")).agg(
        F.min(F.struct("place_id", "lat", "lon")).alias("_p")
    )
    req = distinct_requests(requests).select(REQUEST, normalize_address(F.col("address")).alias("_key"))
    hit = join_small(req, places, "_key", "left", name="gazetteer")
    return hit.select(
        REQUEST,
        F.col("_p").isNotNull().alias("matched"),
        F.col("_p.place_id").alias("place_id"),
        F.col("_p.lat").alias("lat"),
        F.col("_p.lon").alias("lon"),
    )


def recent_pollution(pollution: DataFrame, requests: DataFrame, hours: int = config.RECENT_HOURS) -> DataFrame:
    """Records from the ``hours`` before each request up to its moment, both ends inclusive."""
    req = distinct_requests(requests).select(
        REQUEST, F.unix_micros("requested_at").alias("_asked_us")
    )
    rows = pollution.join(req, REQUEST)
    dt_us = F.col("dt") * F.lit(1_000_000)
    window_us = hours * 3_600_000_000
    return rows.where(dt_us.between(F.col("_asked_us") - F.lit(window_us), F.col("_asked_us"))).select(
        REQUEST, "position", "dt", "local_time", "pm25"
    )


def pollution_grid(recent: DataFrame, hours: int = config.RECENT_HOURS) -> DataFrame:
    """48 hourly slots per request ending at its latest record."""
    return series.hourly_grid(recent, REQUEST, "local_time", "pm25", order=["dt", "position"], hours=hours)


def request_status(geo: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """'not_found', 'no_pollution', 'no_weather' or 'ok' per request."""
    has_grid = grid.select(REQUEST).distinct().withColumn("_grid", F.lit(True))
    has_wx = weather.select(REQUEST).distinct().withColumn("_wx", F.lit(True))
    s = geo.select(REQUEST, "matched").join(has_grid, REQUEST, "left").join(has_wx, REQUEST, "left")
    return s.select(
        REQUEST,
        F.when(~F.col("matched"), "not_found")
        .when(F.col("_grid").isNull(), "no_pollution")
        .when(F.col("_wx").isNull(), "no_weather")
        .otherwise("ok")
        .alias("status"),
    )


def serving_features(last: DataFrame, geo: DataFrame, weather: DataFrame, scaler: dict) -> DataFrame:
    """Scaled 24-channel rows for each request's last hours with forecast weather.

    Channels follow the training feature table; after scaling, every
    channel is filled per request the same way pollution gaps are.
    """
    with_wx = last.join(weather.select(REQUEST).distinct(), REQUEST, "left_semi")
    point = geo.select(REQUEST, coord_key(F.col("lat")).alias("aq_lat"), coord_key(F.col("lon")).alias("aq_lon"))
    rows = with_wx.select(REQUEST, "time", F.col("pm25").alias("value")).join(point, REQUEST, "left")
    rows = rows.join(weather, [REQUEST, "time"], "left")
    rows = features.coord_offsets_and_distance(rows)
    cal = features.calendar_columns(F.col("time"), F.col("wind_direction_10m"))
    plain = {c: F.col(c) for c in config.CHANNELS if c not in cal}
    chans = rows.select(REQUEST, "time", *[(cal.get(c, plain.get(c))).cast("double").alias(c) for c in config.CHANNELS])
    scaled = features.apply_scaler(chans, scaler)
    return series.interpolate(scaled, REQUEST, "time", list(config.CHANNELS))


def latest_window(feats: DataFrame) -> DataFrame:
    """Pack each request's rows into one model input, oldest first."""
    packed = feats.groupBy(REQUEST).agg(
        F.max("time").alias("last_time"),
        F.array_sort(F.collect_list(F.struct("time", F.array(*config.CHANNELS).alias("v")))).alias("_rows"),
    )
    return packed.select(REQUEST, "last_time", F.transform("_rows", lambda r: r["v"]).alias("x"))


def persistence_forecast(last: DataFrame, horizons: DataFrame) -> DataFrame:
    """Every horizon predicts the request's latest filled value."""
    latest = last.groupBy(REQUEST).agg(F.max_by("pm25", "time").alias("pm25"))
    return horizons.join(latest, REQUEST, "left")


def model_forecast(
    window: DataFrame, horizons: DataFrame, meta: dict, weights: DataFrame, value_mean: float, value_scale: float
) -> DataFrame:
    """Predict with a saved model, linear or LSTM as ``meta`` says, and return
    PM2.5 per horizon in µg/m³. An input that holds a null gets nulls."""
    if meta["model"] == "lstm":
        settings = recurrent.Settings.from_json(meta["params"])
        scored = recurrent.predict(window, recurrent.load_weights(weights, settings), settings, keys=[REQUEST])
    else:
        scored = linear.predict(window, weights, keys=[REQUEST])
    z = F.get("y_hat", F.col("horizon") - 1)
    return horizons.join(scored, REQUEST, "left").select(
        REQUEST, "horizon", "time", features.invert_scaler(z, value_mean, value_scale).alias("pm25")
    )


def _json_value(c: F.Column) -> F.Column:
    """A value as JSON text; null becomes null."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def export_forecast(forecast: DataFrame) -> DataFrame:
    """One JSON object per request mapping hour text to [aqi, category], in time order."""
    member = F.concat(
        _json_value(F.col("time").cast("string")),
        F.lit(":["),
        _json_value(F.col("aqi")),
        F.lit(","),
        _json_value(F.col("category")),
        F.lit("]"),
    )
    grouped = forecast.groupBy(REQUEST).agg(
        F.array_sort(F.collect_list(F.struct("time", member.alias("m")))).alias("_ms")
    )
    return grouped.select(
        REQUEST,
        F.concat(F.lit("{"), F.array_join(F.transform("_ms", lambda s: s["m"]), ","), F.lit("}")).alias("forecast"),
    )


class ServeRun:
    """One batch of the serve job over the landed tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        out_dir: str | None = None,
        scaler: dict | None = None,
        requests: DataFrame | None = None,
    ):
        """``requests`` answers only those requests (a micro-batch, say);
        the response tables are then cut to their request ids before parsing."""
        apply_job_conf(spark)
        self.spark = spark
        self.root = root
        self.out_dir = out_dir or job_dir(spark, "serve")
        self._scaler = scaler
        self._requests = requests

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self._requests is not None and name in ("pollution_responses", "weather_responses"):
            ids = self._requests.select(REQUEST).distinct()
            df = df.join(ids, REQUEST, "left_semi")
        return df

    @cached_property
    def requests(self) -> DataFrame:
        return self._requests if self._requests is not None else self.table("forecast_requests")

    @cached_property
    def geo(self) -> DataFrame:
        return geocode(self.requests, self.table("gazetteer"))

    @cached_property
    def pollution(self) -> DataFrame:
        return responses.pollution_hourly(self.table("pollution_responses"))

    @cached_property
    def recent(self) -> DataFrame:
        return recent_pollution(self.pollution, self.requests)

    @cached_property
    def grid(self) -> DataFrame:
        return pollution_grid(self.recent)

    @cached_property
    def filled(self) -> DataFrame:
        return series.interpolate(self.grid, REQUEST, "slot", ["pm25"])

    @cached_property
    def last(self) -> DataFrame:
        return self.filled.where(F.col("slot") >= config.RECENT_HOURS - config.SERVE_HOURS)

    @cached_property
    def weather(self) -> DataFrame:
        return responses.forecast_weather_hourly(self.table("weather_responses"))

    @cached_property
    def status(self) -> DataFrame:
        return save_table(request_status(self.geo, self.grid, self.weather), f"{self.out_dir}/request_status")

    @cached_property
    def horizons(self) -> DataFrame:
        return series.horizon_times(self.last, REQUEST, "time", config.HORIZON)

    def scaler(self) -> dict:
        if self._scaler is None:
            from airshed.plans.prepare import PrepareRun

            self._scaler = PrepareRun(self.spark, self.root, out_dir=f"{self.out_dir}/prepare").scaler_stats
        return self._scaler

    def features(self) -> DataFrame:
        return serving_features(self.last, self.geo, self.weather, self.scaler())

    def forecast(self, artifacts: str | None = None) -> DataFrame:
        """Forecast rows for answered requests, written to the job folder.

        With ``artifacts`` (a saved model version) the model and its scaler
        are loaded once; without, the persistence forecaster stands in.
        """
        ok = self.status.where(F.col("status") == "ok").select(REQUEST)
        if artifacts is None:
            pred = persistence_forecast(self.last, self.horizons)
        else:
            loaded = load_artifacts(self.spark, artifacts, ["weights", "scaler"])
            self._scaler = features.scaler_values(loaded["scaler"])
            mean, scale = self._scaler[config.TARGET]
            meta = load_meta(self.spark, artifacts)
            pred = model_forecast(latest_window(self.features()), self.horizons, meta, loaded["weights"], mean or 0.0, scale)
        pred = pred.join(ok, REQUEST, "left_semi")
        out = series.with_aqi(pred, "pm25").select(REQUEST, "horizon", "time", "pm25", "aqi", "category")
        return save_table(out, f"{self.out_dir}/forecast")


def write_forecast_json(forecast: DataFrame, path: str) -> DataFrame:
    """Write one JSON text line per request and return the rendered rows."""
    rendered = export_forecast(forecast)
    rendered.select("forecast").write.mode("overwrite").text(path)
    return rendered


def parse_export(text: str) -> dict:
    """Parse one exported line back into its mapping (used by readers and tests)."""
    return json.loads(text)


# What geocode_requests returns, in DuckDB SQL over ``forecast_requests`` and
# ``gazetteer`` views. White space is Unicode's White_Space set, listed by code
# point (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000), plus the separators U+001C-U+001F.
_WS_CLASS = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
GEOCODE_REQUESTS_SQL = f"""
WITH requests AS (
    SELECT request_id, any_value(address) AS address FROM forecast_requests GROUP BY request_id
),
keyed_requests AS (
    SELECT request_id, trim(regexp_replace(lower(address), '{_WS_CLASS}+', ' ', 'g'), ' ') AS key FROM requests
),
places AS (
    SELECT trim(regexp_replace(lower(address), '{_WS_CLASS}+', ' ', 'g'), ' ') AS key,
           min({{'place_id': place_id, 'lat': lat, 'lon': lon}}) AS p
    FROM gazetteer
    GROUP BY 1
)
SELECT r.request_id, p.p IS NOT NULL AS matched, p.p.place_id AS place_id, p.p.lat AS lat, p.p.lon AS lon
FROM keyed_requests r LEFT JOIN places p ON p.key = r.key
"""
