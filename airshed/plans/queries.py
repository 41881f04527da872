"""Named queries over the landed tables under a root folder.

Each query takes ``(spark, root)`` and returns a DataFrame. Queries that are
stages of a job run the job's earlier stages first, the same way the job
does, and write what the job writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config
from airshed.operators import audits, cleaning, features, series, spatial, windows
from airshed.models import evaluate, linear, skill
from airshed.plans import serve
from airshed.plans.prepare import PrepareRun, trailing_months as _trailing_months
from airshed.plans.serve import ServeRun
from airshed.plans.train import TrainRun
from airshed.session import apply_job_conf, job_dir, run_id
from airshed.sources import archive, catalog, responses
from airshed.sources.store import save_table
from airshed.sources.tables import read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return archive.current_rows(read_table(spark, root, "readings"))


def _clean_current(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_pm25_rows(_current(spark, root))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_current(spark, root)
    return cleaning.coordinate_keys(clean, cleaning.station_centroids(clean))


def _hourly_current(spark: SparkSession, root: str) -> DataFrame:
    local = cleaning.pacific_offsets(cleaning.first_per_time_coord(_keyed(spark, root)))
    return cleaning.nearest_to_hour(local)


def _station_hourly(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.station_hourly(_clean_current(spark, root))


# Archive, catalog and cleaning -------------------------------------------


def trailing_months(spark: SparkSession, root: str) -> DataFrame:
    return _trailing_months(_current(spark, root))


def clean_pm25_rows(spark: SparkSession, root: str) -> DataFrame:
    return _clean_current(spark, root)


def station_centroids(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.station_centroids(_clean_current(spark, root))


def coordinate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(spark, root)


def first_per_time_coord(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.first_per_time_coord(_keyed(spark, root))


def pacific_offsets(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.pacific_offsets(cleaning.first_per_time_coord(_keyed(spark, root)))


def nearest_to_hour(spark: SparkSession, root: str) -> DataFrame:
    return _hourly_current(spark, root)


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.canonical_names(_hourly_current(spark, root))


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.name_conflicts(_hourly_current(spark, root))


def catalog_stations(spark: SparkSession, root: str) -> DataFrame:
    return PrepareRun(spark, root, out_dir=job_dir(spark, "catalog_stations")).catalog


def catalog_parameter_counts(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return catalog.catalog_parameter_counts(read_table(spark, root, "stations"))


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    return PrepareRun(spark, root, out_dir=job_dir(spark, "archive_scan")).scanned


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    return PrepareRun(spark, root, out_dir=job_dir(spark, "ingest_status")).status


def stage_readings(spark: SparkSession, root: str) -> DataFrame:
    return PrepareRun(spark, root, out_dir=job_dir(spark, "stage_readings")).staged


def hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    return PrepareRun(spark, root, out_dir=job_dir(spark, "hourly_readings")).hourly


# Weather, features and windows -------------------------------------------


def _prep(spark: SparkSession, root: str, name: str) -> PrepareRun:
    return PrepareRun(spark, root, out_dir=job_dir(spark, name))


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "weather_hourly").weather


def weather_points(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "weather_points").points


def nearest_grid_point(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "nearest_grid_point").matches


def readings_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "readings_with_weather").with_weather


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "series_coverage").coverage


def near_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "near_weather_rows").near


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(_prep(spark, root, "calendar_features").near)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "feature_table").features


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "fit_scaler").scaler


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "scaled_features").scaled


def weather_match_rate(spark: SparkSession, root: str) -> DataFrame:
    run = _prep(spark, root, "weather_match_rate")
    return features.weather_match_rate(run.with_weather, run.matches)


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.gap_report(_prep(spark, root, "gap_report").with_weather)


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    rww = _prep(spark, root, "latest_reading").with_weather
    return series.latest_reading(rww, ["aq_lat", "aq_lon"], "datetime", "value")


def step_hours(spark: SparkSession, root: str) -> DataFrame:
    return windows.step_hours(_prep(spark, root, "step_hours").features)


def valid_anchors(spark: SparkSession, root: str) -> DataFrame:
    return windows.valid_anchors(_prep(spark, root, "valid_anchors").scaled)


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "training_windows").windows


def window_yield(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_yield(_prep(spark, root, "window_yield").scaled)


def prepare_training_set(spark: SparkSession, root: str) -> DataFrame:
    return _prep(spark, root, "prepare_training_set").windows


# Station reports ----------------------------------------------------------


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _station_hourly(spark, root)


def pm25_to_aqi(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.filter_parameter(_current(spark, root))
    return series.with_aqi(rows.select("location_id", "sensors_id", "datetime", "value"), "value")


def station_last24_aqi(spark: SparkSession, root: str) -> DataFrame:
    hourly = _station_hourly(spark, root)
    last = series.filled_last_hours(hourly, "location_id", "datetime", "value", order=["datetime"])
    return series.with_aqi(last.select("location_id", "time", "value"), "value")


# Serving -----------------------------------------------------------------


def _serve(spark: SparkSession, root: str, name: str) -> ServeRun:
    return ServeRun(spark, root, out_dir=job_dir(spark, name))


def geocode_requests(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "geocode_requests").geo


def pollution_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "pollution_hourly").pollution


def recent_pollution(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "recent_pollution").recent


def hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "hourly_grid").grid


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "interpolate_gaps").filled


def last_n_hours(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "last_n_hours").last


def forecast_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "forecast_weather_hourly").weather


def request_status(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "request_status").status


def horizon_times(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "horizon_times").horizons


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "serving_features").features()


def latest_window(spark: SparkSession, root: str) -> DataFrame:
    return serve.latest_window(_serve(spark, root, "latest_window").features())


def forecast_aqi(spark: SparkSession, root: str) -> DataFrame:
    return _serve(spark, root, "forecast_aqi").forecast()


def export_forecast(spark: SparkSession, root: str) -> DataFrame:
    run = _serve(spark, root, "export_forecast")
    return serve.write_forecast_json(run.forecast(), f"{run.out_dir}/forecast_json")


# Training and evaluation --------------------------------------------------


def _train(spark: SparkSession, root: str, name: str) -> TrainRun:
    return TrainRun(spark, root, out_dir=job_dir(spark, name))


def split_windows(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "split_windows").split


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "chronological_split").chronological()


def fit_linear_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "fit_linear_forecaster").weights


def predict_windows(spark: SparkSession, root: str) -> DataFrame:
    run = _train(spark, root, "predict_windows")
    return linear.predict(run.windows, run.weights)


def forecast_rmse(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "forecast_rmse").rmse()


def rmse_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "rmse_by_horizon").rmse_by_horizon()


def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "persistence_baseline").persistence_rmse()


def backtest_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "backtest_monthly").backtest()


def train_only_scaler(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "train_only_scaler").train_only_scaler()


def search_trials(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "search_trials").trials


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.best_trial(_train(spark, root, "best_trial").trials)


def fit_sequence_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "fit_sequence_forecaster").fit_sequence()[1]


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "train_and_evaluate").train_and_evaluate()


def serve_trained_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trains and saves the sequence model, then answers all requests with that
    version. Without training windows there is no model and no forecast."""
    run = _train(spark, root, "serve_trained_forecast")
    version = run.evaluated[1]
    forecast = ServeRun(spark, root, out_dir=f"{run.out_dir}/serve").forecast(version)
    return forecast if version else forecast.limit(0)


def forecast_skill_by_station(spark: SparkSession, root: str) -> DataFrame:
    run = _train(spark, root, "forecast_skill_by_station")
    return skill.forecast_skill(run.windows, run.target_scale[1])


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    run = _train(spark, root, "feature_ablation")
    return skill.feature_ablation(run.windows, run.target_scale[1])


# Audits and agreement between sources ----------------------------------------


def weather_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return audits.weather_fetch_failures(read_table(spark, root, "weather_responses"), read_table(spark, root, "weather_topups"))


def superseded_file_versions(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return audits.superseded_file_versions(read_table(spark, root, "readings").unionByName(read_table(spark, root, "late_landings")))
