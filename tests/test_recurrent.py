import json
import math

import numpy as np
from pyspark.sql import functions as F

from airshed.models import evaluate, recurrent


def test_lstm_gradients_match_finite_differences():
    s = recurrent.Settings((5, 4), (0.0, 0.0), 1e-3)
    chans, horizon, steps = 3, 2, 6
    params = recurrent.init_params(s, chans, horizon, 1)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4, steps, chans))
    y = rng.normal(size=(4, horizon))
    y_hat, cache = recurrent.forward(params, s, x)
    _, d = recurrent.mse_grad(y_hat, y)
    grads = recurrent.flatten(recurrent.backward(params, s, cache, d), s, chans, horizon)
    vec = recurrent.flatten(params, s, chans, horizon)

    def loss(v):
        p = recurrent.unflatten(v, s, chans, horizon)
        return recurrent.mse_grad(recurrent.forward(p, s, x)[0], y)[0]

    eps = 1e-6
    for i in rng.choice(len(vec), 40, replace=False):
        up, down = vec.copy(), vec.copy()
        up[i] += eps
        down[i] -= eps
        num = (loss(up) - loss(down)) / (2 * eps)
        assert abs(num - grads[i]) <= 1e-5 * max(1.0, abs(num))


def test_dropout_masks_scale_kept_units():
    s = recurrent.Settings((8,), (0.5,), 1e-3)
    params = recurrent.init_params(s, 2, 1, 0)
    x = np.ones((200, 3, 2))
    _, (_, caches, _) = recurrent.forward(params, s, x, np.random.default_rng(1))
    keep = caches[0][1]
    assert set(np.unique(keep)) == {0.0, 2.0}
    assert 0.4 < (keep > 0).mean() < 0.6


def _sine_windows(spark, n, hours=6, horizon=3, seed=0):
    """Windows over a made-up daily sine series with one channel."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        start = rng.integers(0, 24)
        t = np.arange(start, start + hours + horizon)
        v = np.sin(2 * np.pi * t / 24.0)
        x = [[float(a)] for a in v[:hours]]
        rows.append((float(i), 0.0, x, [float(a) for a in v[hours:]]))
    df = spark.createDataFrame(rows, "key_lat double, key_lon double, x array<array<double>>, y array<double>")
    return df.withColumn("anchor_time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_data_parallel_training_lowers_loss_and_beats_persistence(spark):
    shape = recurrent.Shape(hours=6, channels=1, horizon=3)
    train = recurrent.pack_windows(_sine_windows(spark, 400, seed=1), 400, shape, size=130)
    val = _sine_windows(spark, 100, seed=2)
    s = recurrent.Settings((16,), (0.0,), 1e-2)
    res = recurrent.fit(train, recurrent.pack_windows(val, 100, shape), s, epochs=25, patience=5, seed=3, shape=shape)
    losses = [h[2] for h in res.history]
    assert losses[-1] < losses[0] / 3
    assert res.best_epoch == 1 + int(np.argmin(losses))
    scored = recurrent.predict(val, res.weights, s, carry=("y",), shape=shape)
    model = evaluate.pooled_rmse(scored, 0.0, 1.0).first()["rmse"]
    last = val.select("key_lat", "key_lon", "anchor_time", "y", F.array_repeat(F.element_at("x", -1)[0], 3).alias("y_hat"))
    base = evaluate.pooled_rmse(last, 0.0, 1.0).first()["rmse"]
    assert model < base


def test_weights_do_not_depend_on_partitions(spark):
    shape = recurrent.Shape(hours=6, channels=1, horizon=3)
    windows = _sine_windows(spark, 300, seed=4)
    s = recurrent.Settings((4,), (0.2,), 1e-2)
    fits = []
    for parts in (1, 5):
        train = recurrent.pack_windows(windows.repartition(parts), 300, shape, size=60).coalesce(parts)
        fits.append(recurrent.fit(train, train, s, epochs=3, patience=None, seed=7, shape=shape))
    assert np.allclose(fits[0].weights, fits[1].weights, atol=1e-6)
    assert np.allclose(fits[0].history, fits[1].history, atol=1e-6)
    saved = recurrent.load_weights(recurrent.weights_table(spark, fits[0], shape), s, shape)
    assert np.array_equal(saved, fits[0].weights)


def test_sampled_settings_stay_in_the_search_space():
    settings = recurrent.sample_settings(15, 42)
    assert len(set(settings)) == 15
    for s in settings:
        d = json.loads(s.to_json())
        assert 1 <= d["layers"] <= 3 and len(d["units"]) == len(d["dropout"]) == d["layers"]
        assert set(d["units"]) <= {32, 64, 96, 128}
        assert all(p in (0.0, 0.1, 0.2, 0.3, 0.4, 0.5) for p in d["dropout"])
        assert d["learning_rate"] in (0.01, 0.001, 0.0001)
        assert recurrent.Settings.from_json(s.to_json()) == s


def test_best_trial_averages_repeats_ignores_nulls_and_breaks_ties(spark):
    trials = spark.createDataFrame(
        [
            (1, 1, "a", 0.5), (1, 2, "a", 0.3),
            (2, 1, "b", None), (2, 2, "b", 0.4),
            (3, 1, "c", None), (3, 2, "c", None),
            (4, 1, "d", 0.2), (4, 2, "d", 0.6),
        ],
        "trial int, repeat int, params string, val_loss double",
    )
    best = evaluate.best_trial(trials).collect()
    assert [(r["trial"], r["params"]) for r in best] == [(1, "a")]
    assert math.isclose(best[0]["mean_val_loss"], 0.4)
    only_null = trials.where("trial = 3")
    assert evaluate.best_trial(only_null).count() == 0
