"""The train job: split windows, fit and score forecasters, report hold-out
error in µg/m³, and save the model with its scaler as a versioned artifact.

Windows are read from the prepare job's table and never shuffled; splits
are a pure function of the window key, so no join is needed to attach
them. Only model weights and summed statistics reach the driver.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config
from airshed.models import evaluate, linear, recurrent
from airshed.operators import features
from airshed.plans.prepare import PrepareRun, value_scaler
from airshed.session import job_dir
from airshed.sources.store import save_artifacts, save_table

log = logging.getLogger(__name__)

# Defaults of the evaluation modes.
DEFAULT_SEED = 42
DEFAULT_L2 = 1.0
CHRONO_CUTS = ("2024-03-01 00:00:00", "2024-05-01 00:00:00")
# Trials trained at the same time, each as its own chain of Spark jobs.
CONCURRENT_TRIALS = 4
BACKTEST_MONTHS = ("2024-01", "2024-06")


class TrainRun:
    """One run of the train job on top of a prepare run."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        out_dir: str | None = None,
        seed: int = DEFAULT_SEED,
        l2: float = DEFAULT_L2,
        prepare: PrepareRun | None = None,
    ):
        self.spark = spark
        self.out_dir = out_dir or job_dir(spark, "train")
        self.prep = prepare or PrepareRun(spark, root, out_dir=f"{self.out_dir}/prepare")
        self.seed = seed
        self.l2 = l2

    @cached_property
    def windows(self) -> DataFrame:
        return self.prep.windows

    @cached_property
    def target_scale(self) -> tuple[float, float]:
        return value_scaler(self.prep.scaler_stats)

    @cached_property
    def split(self) -> DataFrame:
        return evaluate.split_windows(self.windows, self.seed)

    def part(self, name: str) -> DataFrame:
        return self.windows.where(evaluate.split_column(self.seed) == name)

    @cached_property
    def linear_fit(self) -> tuple[DataFrame, dict]:
        weights, counts = linear.fit(self.part("train"), self.l2)
        weights = save_table(weights, f"{self.out_dir}/linear_weights")
        log.info("linear forecaster: %(n_used)d windows used, %(n_left_out)d left out for nulls", counts)
        self.spark.createDataFrame([(counts["n_used"], counts["n_left_out"])], "n_used long, n_left_out long").write.mode(
            "overwrite"
        ).parquet(f"{self.out_dir}/linear_fit_counts")
        version = save_artifacts(
            self.spark,
            f"{self.out_dir}/artifacts",
            {"weights": weights, "scaler": self.prep.scaler},
            {"model": "linear", "l2": self.l2, "seed": self.seed, **counts},
        )
        counts["version"] = version
        return weights, counts

    @cached_property
    def weights(self) -> DataFrame:
        return self.linear_fit[0]

    def scored(self, part: str = "test") -> DataFrame:
        windows = self.part(part) if part else self.windows
        return linear.predict(windows, self.weights, carry=("y",))

    def persistence_scored(self, part: str = "test") -> DataFrame:
        return self.part(part).select(*evaluate.WINDOW_KEY, "y", evaluate.persistence().alias("y_hat"))

    def rmse(self) -> DataFrame:
        mean, scale = self.target_scale
        out = evaluate.pooled_rmse(self.scored("test"), mean, scale)
        return save_table(out, f"{self.out_dir}/metrics_linear")

    def rmse_by_horizon(self) -> DataFrame:
        mean, scale = self.target_scale
        return evaluate.rmse_by_horizon(self.scored("test"), mean, scale)

    def persistence_rmse(self) -> DataFrame:
        mean, scale = self.target_scale
        return evaluate.pooled_rmse(self.persistence_scored("test"), mean, scale)

    def backtest(self, first: str = BACKTEST_MONTHS[0], last: str = BACKTEST_MONTHS[1]) -> DataFrame:
        mean, scale = self.target_scale
        months = evaluate.month_starts(first, last)
        return evaluate.backtest_monthly(self.windows, months, self.l2, mean, scale)

    def chronological(self, c1: str = CHRONO_CUTS[0], c2: str = CHRONO_CUTS[1]) -> DataFrame:
        return evaluate.chronological_split(self.windows, c1, c2)

    def train_only_scaler(self, c1: str = CHRONO_CUTS[0], c2: str = CHRONO_CUTS[1]) -> DataFrame:
        """Scaler fitted on the feature rows that training windows use."""
        train = self.chronological(c1, c2).where(F.col("split") == "train")
        used = evaluate.rows_in_windows(self.prep.features, train)
        return features.fit_scaler(used, config.CHANNELS)


    # Sequence forecaster ------------------------------------------------

    @cached_property
    def split_counts(self) -> dict[str, int]:
        """Complete windows per split, and windows left out for nulls."""
        rows = (
            self.windows.select(
                F.when(linear.complete(), evaluate.split_column(self.seed)).otherwise("dropped").alias("part")
            )
            .groupBy("part")
            .count()
            .collect()
        )
        counts = {"train": 0, "validation": 0, "test": 0, "dropped": 0}
        counts.update({r["part"]: int(r["count"]) for r in rows})
        return counts

    def _complete_part(self, name: str) -> DataFrame:
        """Complete windows of one split, packed for training and written once."""
        windows = self.part(name).where(linear.complete())
        return save_table(recurrent.pack_windows(windows, self.split_counts[name]), f"{self.out_dir}/complete_{name}")

    @cached_property
    def seq_train(self) -> DataFrame:
        return self._complete_part("train")

    @cached_property
    def seq_validation(self) -> DataFrame:
        return self._complete_part("validation")

    def search_trials(
        self,
        n_trials: int = config.SEARCH_TRIALS,
        repeats: int = config.SEARCH_REPEATS,
        epochs: int = config.SEARCH_EPOCHS,
    ) -> DataFrame:
        """Score seeded settings, each trained ``repeats`` times for ``epochs``
        and scored by final validation loss; writes the trials table. Without
        windows to train on, all losses are null."""
        settings = recurrent.sample_settings(n_trials, self.seed)
        train, val = self.seq_train, self.seq_validation
        runs = [(t, r) for t in range(1, n_trials + 1) for r in range(1, repeats + 1)]

        def one(run):
            t, r = run
            if not self.split_counts["train"]:
                return (t, r, settings[t - 1].to_json(), None)
            res = recurrent.fit(
                train, val, settings[t - 1], epochs=epochs, patience=None, seed=self.seed * 1000 + t * 10 + r
            )
            loss = res.history[-1][2] if res.history else None
            if loss is not None and not math.isfinite(loss):
                loss = None
            return (t, r, settings[t - 1].to_json(), loss)

        with ThreadPoolExecutor(max_workers=CONCURRENT_TRIALS) as pool:
            rows = list(pool.map(one, runs))
        df = self.spark.createDataFrame(rows, "trial int, repeat int, params string, val_loss double")
        return save_table(df, f"{self.out_dir}/trials")

    @cached_property
    def trials(self) -> DataFrame:
        return self.search_trials()

    def fit_sequence(self, settings: recurrent.Settings | None = None) -> tuple[recurrent.FitResult, DataFrame]:
        """Refit with early stopping on validation loss; returns the fit and
        its per-epoch history table."""
        s = settings or recurrent.Settings()
        res = recurrent.fit(self.seq_train, self.seq_validation, s, seed=self.seed)
        hist = self.spark.createDataFrame(
            [(e, float(a), float(b), e == res.best_epoch) for e, a, b in res.history],
            "epoch int, train_loss double, val_loss double, best boolean",
        )
        return res, save_table(hist, f"{self.out_dir}/sequence_history")

    @cached_property
    def evaluated(self) -> tuple[DataFrame, str | None]:
        """The metrics row and the saved version. Without windows to train or
        validate on there is no model: no version, and null errors."""
        counts = self.split_counts
        best = evaluate.best_trial(self.trials).first()
        mean, scale = self.target_scale
        test = self.part("test").where(linear.complete())
        base = test.select(*evaluate.WINDOW_KEY, "y", evaluate.persistence().alias("y_hat"))
        tables, test_rmse = {}, None
        if best is not None:
            settings = recurrent.Settings.from_json(best["params"])
            res, hist = self.fit_sequence(settings)
            scored = recurrent.predict(test, res.weights, settings, keys=evaluate.WINDOW_KEY, carry=("y",))
            test_rmse = evaluate.pooled_rmse(scored, mean, scale).first()["rmse"]
            tables = {"weights": recurrent.weights_table(self.spark, res), "history": hist}
        sizes = [counts[part] for part in ("train", "validation", "test", "dropped")]
        row = (*sizes, best and best["trial"], test_rmse, evaluate.pooled_rmse(base, mean, scale).first()["rmse"])
        metrics = self.spark.createDataFrame(
            [row],
            "n_train long, n_validation long, n_test long, n_dropped long, best_trial int, "
            "test_rmse double, baseline_rmse double",
        )
        if best is None:
            return save_table(metrics, f"{self.out_dir}/metrics_without_model"), None
        version = save_artifacts(
            self.spark,
            f"{self.out_dir}/artifacts",
            {**tables, "scaler": self.prep.scaler, "trials": self.trials, "metrics": metrics},
            {"model": "lstm", "params": best["params"], "best_epoch": res.best_epoch, "seed": self.seed},
        )
        log.info("sequence forecaster saved as %s", version)
        return self.spark.read.parquet(f"{version}/metrics"), version

    def train_and_evaluate(self) -> DataFrame:
        """Split, search, refit the best settings, score the test windows and
        save weights, scaler and metrics as one new artifact version."""
        return self.evaluated[0]
