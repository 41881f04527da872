"""Stacked LSTM forecaster trained data-parallel across the cluster.

The network maps a window of 24 hours x 24 channels through 1 to 3 LSTM
layers (tanh cells, sigmoid gates, each layer followed by dropout) and a
dense head to the next 24 scaled PM2.5 values, under squared error with
Adam.

Training never gathers windows. They are packed once into shards of about
``SHARD_WINDOWS`` windows. Every epoch is one Spark job: the current weights and
optimiser state are broadcast, each shard runs shuffled mini-batches from there
inside a ``mapInArrow`` task, and the resulting states are averaged weighted by
the windows of their shards (summed per chunk of the state vector by a grouped
aggregation, so no single task sees all partial states). Shards depend on the
windows alone, so the fitted weights do not change with the number of cores.
Only the state vector, whose size depends on the layer sizes and never on the
data, reaches the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config
from airshed.models.arrays import list_matrix, matrix_list

STATE_CHUNK = 8192

# Windows per shard, about: a multiple of the mini-batch, and 2.5 MB as packed.
SHARD_WINDOWS = 1024


@dataclass(frozen=True)
class Settings:
    """Layer sizes, dropout per layer and Adam learning rate."""

    units: tuple[int, ...] = (64,)
    dropout: tuple[float, ...] = (0.1,)
    learning_rate: float = 1e-3

    def __post_init__(self):
        if not self.units or len(self.units) != len(self.dropout):
            raise ValueError("units and dropout need one value per layer")

    def to_json(self) -> str:
        return json.dumps(
            {
                "layers": len(self.units),
                "units": list(self.units),
                "dropout": list(self.dropout),
                "learning_rate": self.learning_rate,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Settings":
        d = json.loads(text)
        return Settings(tuple(int(u) for u in d["units"]), tuple(float(p) for p in d["dropout"]), float(d["learning_rate"]))


# Parameters -----------------------------------------------------------------


def param_shapes(s: Settings, channels: int, horizon: int) -> list[tuple[str, tuple[int, int]]]:
    """Names and shapes of every weight, in state-vector order."""
    shapes = []
    width = channels
    for i, u in enumerate(s.units):
        shapes.append((f"lstm{i}_kernel", (width + u, 4 * u)))
        shapes.append((f"lstm{i}_bias", (1, 4 * u)))
        width = u
    shapes.append(("dense_kernel", (width, horizon)))
    shapes.append(("dense_bias", (1, horizon)))
    return shapes


def init_params(s: Settings, channels: int, horizon: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, zero biases, forget-gate bias 1."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, (r, c) in param_shapes(s, channels, horizon):
        if name.endswith("bias"):
            b = np.zeros((r, c))
            if name.startswith("lstm"):
                u = c // 4
                b[0, u : 2 * u] = 1.0
            out[name] = b
        else:
            lim = math.sqrt(6.0 / (r + c))
            out[name] = rng.uniform(-lim, lim, size=(r, c))
    return out


def flatten(params: dict[str, np.ndarray], s: Settings, channels: int, horizon: int) -> np.ndarray:
    return np.concatenate([params[n].reshape(-1) for n, _ in param_shapes(s, channels, horizon)])


def unflatten(vec: np.ndarray, s: Settings, channels: int, horizon: int) -> dict[str, np.ndarray]:
    out = {}
    pos = 0
    for name, (r, c) in param_shapes(s, channels, horizon):
        out[name] = vec[pos : pos + r * c].reshape(r, c)
        pos += r * c
    return out


# Forward and backward -------------------------------------------------------


def _gate_form(u: int, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets that turn one tanh over all gates into sigmoids
    (input, forget and output gate) and a tanh (cell candidate)."""
    factor = np.full(4 * u, 0.5, dtype)
    factor[2 * u : 3 * u] = 1.0
    return factor, 1 - factor


def forward(params, s: Settings, x: np.ndarray, rng: np.random.Generator | None = None):
    """Predictions for x of shape (batch, hours, channels), with the cache
    backward needs. Dropout is applied only when ``rng`` is given.

    Inside, hours come first, and each layer's input is multiplied for all hours
    at once. Results have the precision of ``x`` and the weights.
    """
    n, steps, _ = x.shape
    seq = np.ascontiguousarray(x.transpose(1, 0, 2))
    caches = []
    for i, u in enumerate(s.units):
        w = params[f"lstm{i}_kernel"]
        width = w.shape[0] - u
        gates = seq @ w[:width] + params[f"lstm{i}_bias"]
        factor, offset = _gate_form(u, w.dtype)
        hs = np.zeros((steps + 1, n, u), w.dtype)
        cs = np.zeros((steps + 1, n, u), w.dtype)
        tcs = np.empty((steps, n, u), w.dtype)
        for t in range(steps):
            g = gates[t]
            g += hs[t] @ w[width:]
            g *= factor
            np.tanh(g, out=g)
            g *= factor
            g += offset
            cs[t + 1] = g[:, u : 2 * u] * cs[t] + g[:, :u] * g[:, 2 * u : 3 * u]
            np.tanh(cs[t + 1], out=tcs[t])
            np.multiply(g[:, 3 * u :], tcs[t], out=hs[t + 1])
        keep = None
        p = s.dropout[i]
        out = hs[-1] if i == len(s.units) - 1 else hs[1:]
        if rng is not None and p > 0:
            keep = ((rng.random(out.shape) >= p) / (1.0 - p)).astype(w.dtype)
            out = out * keep
        caches.append(((seq, gates, hs, cs, tcs), keep))
        seq = out
    y_hat = seq @ params["dense_kernel"] + params["dense_bias"]
    return y_hat, (x, caches, seq)


def backward(params, s: Settings, cache, d_yhat: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of a loss with respect to every weight, given d loss / d y_hat."""
    _, caches, top = cache
    grads = {"dense_kernel": top.T @ d_yhat, "dense_bias": d_yhat.sum(axis=0, keepdims=True)}
    d_out = d_yhat @ params["dense_kernel"].T
    for i in range(len(s.units) - 1, -1, -1):
        u = s.units[i]
        (seq, gates, hs, cs, tcs), keep = caches[i]
        if keep is not None:
            d_out = d_out * keep
        w = params[f"lstm{i}_kernel"]
        width = w.shape[0] - u
        back = np.ascontiguousarray(w[width:].T)
        last_layer = i == len(s.units) - 1
        dz = np.empty_like(gates)
        dh = d_out if last_layer else d_out[-1]
        dc = np.zeros_like(dh)
        for t in range(len(gates) - 1, -1, -1):
            ig, fg, gg, og = (gates[t][:, k * u : (k + 1) * u] for k in range(4))
            tc = tcs[t]
            dc = dc + dh * og * (1 - tc * tc)
            dz[t, :, :u] = dc * gg * ig * (1 - ig)
            dz[t, :, u : 2 * u] = dc * cs[t] * fg * (1 - fg)
            dz[t, :, 2 * u : 3 * u] = dc * ig * (1 - gg * gg)
            dz[t, :, 3 * u :] = dh * tc * og * (1 - og)
            dc = dc * fg
            dh = dz[t] @ back
            if t and not last_layer:
                dh += d_out[t - 1]
        flat = dz.reshape(-1, 4 * u)
        grads[f"lstm{i}_kernel"] = np.concatenate([seq.reshape(-1, width).T @ flat, hs[:-1].reshape(-1, u).T @ flat])
        grads[f"lstm{i}_bias"] = flat.sum(axis=0, keepdims=True)
        if i:
            d_out = dz @ w[:width].T
    return grads


def mse_grad(y_hat: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    diff = y_hat - y
    return float(np.mean(diff * diff)), 2.0 * diff / diff.size


# Adam -------------------------------------------------------------------------

ADAM_B1 = 0.9
ADAM_B2 = 0.999
ADAM_EPS = 1e-7


@dataclass
class TrainState:
    """Weights, Adam moments and step count as one flat vector each."""

    weights: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: float = 0.0

    def pack(self) -> np.ndarray:
        return np.concatenate([self.weights, self.m, self.v, [self.step]])

    @staticmethod
    def unpack(vec: np.ndarray) -> "TrainState":
        k = (len(vec) - 1) // 3
        return TrainState(vec[:k].copy(), vec[k : 2 * k].copy(), vec[2 * k : 3 * k].copy(), float(vec[-1]))


def adam_step(state: TrainState, grad: np.ndarray, lr: float) -> None:
    state.step += 1
    state.m = ADAM_B1 * state.m + (1 - ADAM_B1) * grad
    state.v = ADAM_B2 * state.v + (1 - ADAM_B2) * grad * grad
    m_hat = state.m / (1 - ADAM_B1**state.step)
    v_hat = state.v / (1 - ADAM_B2**state.step)
    state.weights = state.weights - lr * m_hat / (np.sqrt(v_hat) + ADAM_EPS)


# Distributed passes -------------------------------------------------------------


@dataclass(frozen=True)
class Shape:
    hours: int = config.HISTORY
    channels: int = len(config.CHANNELS)
    horizon: int = config.HORIZON


def pack_windows(windows: DataFrame, n: int, shape: Shape = Shape(), size: int = SHARD_WINDOWS) -> DataFrame:
    """``n`` windows as one row per shard: x and y of its complete windows in
    single precision, as bytes, in the order of the window key."""
    shards = max(1, math.ceil(n / size))
    key = ["key_lat", "key_lon", "anchor_time"]
    shard = F.pmod(F.xxhash64("key_lat", "key_lon", F.col("anchor_time").cast("string")), F.lit(shards)).cast("int")

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(k, "ascending") for k in key]).combine_chunks()
        x, okx = list_matrix(group.column("x").chunk(0), shape.hours * shape.channels)
        y, oky = list_matrix(group.column("y").chunk(0), shape.horizon)
        packed = [[a[okx & oky].astype(np.float32).tobytes()] for a in (x, y)]
        return pa.table({"shard": group.column("shard")[:1], "x": packed[0], "y": packed[1]})

    rows = windows.select(shard.alias("shard"), *key, "x", "y").groupBy("shard").applyInArrow(pack, "shard int, x binary, y binary")
    return rows.repartitionByRange(shards, "shard")


# Partial results of an epoch job: kind 0 rows carry chunks of a trained
# state weighted by the windows used; kind 1 rows carry validation sums.
_TRAINED = 0
_VALIDATED = 1
_PARTIAL_SCHEMA = "kind int, chunk int, n double, vals array<double>"

def _partial_rows(kind: int, vec: np.ndarray, n: int) -> pa.RecordBatch:
    """A vector summed over ``n`` windows as (kind, chunk, n, vals) rows."""
    chunks = range(0, len(vec), STATE_CHUNK)
    vals = pa.ListArray.from_arrays(pa.array([*chunks, len(vec)], pa.int32()), pa.array(vec))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(chunks), kind, dtype=np.int32)),
            pa.array(np.arange(len(chunks), dtype=np.int32)),
            pa.array(np.full(len(chunks), float(n))),
            vals,
        ],
        names=["kind", "chunk", "n", "vals"],
    )


def _sum_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["vals"].to_numpy()), axis=0)
    return pd.DataFrame(
        {"kind": [pdf["kind"].iloc[0]], "chunk": [pdf["chunk"].iloc[0]], "n": [float(pdf["n"].sum())], "vals": [total]}
    )


def _sse(params, s: Settings, x: np.ndarray, y: np.ndarray, rows: int = 256) -> float:
    total = 0.0
    for start in range(0, len(x), rows):
        d = forward(params, s, x[start : start + rows])[0] - y[start : start + rows]
        total += float(np.sum(d * d, dtype=np.float64))
    return total


def _train_shard(
    state: TrainState, s: Settings, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, batch_size: int, shape: Shape
) -> np.ndarray:
    """One epoch over a shard's windows: the packed state, then the sum of the
    mini-batch losses and their number."""
    order = rng.permutation(len(x))
    starts = range(0, len(order), batch_size)
    loss_sum = 0.0
    for start in starts:
        idx = order[start : start + batch_size]
        params = unflatten(state.weights, s, shape.channels, shape.horizon)
        y_hat, cache = forward(params, s, x[idx], rng)
        loss, d = mse_grad(y_hat, y[idx])
        adam_step(state, flatten(backward(params, s, cache, d), s, shape.channels, shape.horizon), s.learning_rate)
        loss_sum += loss
    return np.concatenate([state.pack().astype(np.float64), [loss_sum / len(x), len(starts) / len(x)]])


def epoch_job(
    train: DataFrame | None,
    validation: DataFrame,
    state: TrainState,
    s: Settings,
    seed: int,
    batch_size: int = config.BATCH_SIZE,
    shape: Shape = Shape(),
) -> tuple[TrainState | None, float, float, int]:
    """One Spark job that trains an epoch on ``train`` from ``state`` and,
    in the same pass, scores ``state`` on ``validation`` (both packed).

    Returns (averaged trained state, mean mini-batch training loss, mean
    squared validation error of the incoming state, training windows).
    Without ``train`` it only scores.
    """
    packed = validation.sparkSession.sparkContext.broadcast(state.pack())
    rows = validation.withColumn("kind", F.lit(_VALIDATED))
    if train is not None:
        rows = rows.unionByName(train.withColumn("kind", F.lit(_TRAINED)))

    def run(batches):
        start = packed.value.astype(np.float32)
        sums: dict[int, tuple[np.ndarray, int]] = {}
        for b in batches:
            for kind, shard, xs, ys in zip(*(b.column(c).to_pylist() for c in ("kind", "shard", "x", "y"))):
                x = np.frombuffer(xs, np.float32).reshape(-1, shape.hours, shape.channels)
                y = np.frombuffer(ys, np.float32).reshape(-1, shape.horizon)
                if not len(x):
                    continue
                local = TrainState.unpack(start)
                if kind == _TRAINED:
                    vec = len(x) * _train_shard(local, s, x, y, np.random.default_rng([seed, shard]), batch_size, shape)
                else:
                    vec = np.array([_sse(unflatten(local.weights, s, shape.channels, shape.horizon), s, x, y), float(y.size)])
                total, n = sums.get(kind, (0.0, 0))
                sums[kind] = (total + vec, n + len(x))
        for kind, (total, n) in sums.items():
            yield _partial_rows(kind, total, n)

    partials = rows.select("kind", "shard", "x", "y").mapInArrow(run, _PARTIAL_SCHEMA)
    summed = partials.groupBy("kind", "chunk").applyInPandas(_sum_chunk, _PARTIAL_SCHEMA).collect()
    packed.unpersist()
    trained = sorted((r for r in summed if r["kind"] == _TRAINED), key=lambda r: r["chunk"])
    validated = [r for r in summed if r["kind"] == _VALIDATED]
    val_loss = validated[0]["vals"][0] / validated[0]["vals"][1] if validated else float("nan")
    if train is None:
        return None, float("nan"), val_loss, 0
    if not trained:
        raise ValueError("no complete windows to train on")
    n = trained[0]["n"]
    vec = np.concatenate([np.asarray(r["vals"], dtype=float) for r in trained]) / n
    return TrainState.unpack(vec[:-2]), float(vec[-2] / vec[-1]), val_loss, int(round(n))


@dataclass
class FitResult:
    weights: np.ndarray
    history: list[tuple[int, float, float]]
    best_epoch: int
    settings: Settings


def fit(
    train: DataFrame,
    validation: DataFrame,
    s: Settings,
    epochs: int = config.FINAL_EPOCHS,
    batch_size: int = config.BATCH_SIZE,
    patience: int | None = config.PATIENCE,
    seed: int = 0,
    shape: Shape = Shape(),
) -> FitResult:
    """Train on packed windows for up to ``epochs``; with ``patience``, stop when validation
    loss has not improved for that many epochs and keep the best weights.

    The validation loss of epoch e's weights is computed in the same Spark
    job that trains epoch e + 1, so each epoch costs one job.
    """
    weights = flatten(init_params(s, shape.channels, shape.horizon, seed), s, shape.channels, shape.horizon)
    state = TrainState(weights, np.zeros_like(weights), np.zeros_like(weights))
    history = []
    best = (math.inf, 0, weights)
    pending = None  # (epoch, train loss, weights) waiting for its validation loss
    epoch = 0
    while True:
        more = epoch < epochs
        job_seed = seed * 100003 + epoch + 1
        new, train_loss, val_loss, _ = epoch_job(train if more else None, validation, state, s, job_seed, batch_size, shape)
        stop = False
        if pending is not None:
            e, tl, w = pending
            history.append((e, tl, val_loss))
            if val_loss < best[0]:
                best = (val_loss, e, w)
            elif patience is not None and e - best[1] >= patience:
                stop = True
        if not more or stop:
            break
        epoch += 1
        state = new
        pending = (epoch, train_loss, state.weights.copy())
    if patience is None:
        return FitResult(state.weights, history, epoch, s)
    return FitResult(best[2], history, best[1], s)


def predict(
    windows: DataFrame,
    weights: np.ndarray,
    s: Settings,
    keys=("key_lat", "key_lon", "anchor_time"),
    carry=(),
    shape: Shape = Shape(),
) -> DataFrame:
    """y_hat for every window; a window with a null in x gets a null y_hat."""
    spark = windows.sparkSession
    bw = spark.sparkContext.broadcast(weights)
    keep = list(keys) + list(carry)
    schema = T.StructType([windows.schema[c] for c in keep] + [T.StructField("y_hat", T.ArrayType(T.DoubleType()))])

    def run(batches):
        params = unflatten(bw.value, s, shape.channels, shape.horizon)
        for b in batches:
            x, ok = list_matrix(b.column("x"), shape.hours * shape.channels)
            y_hat = np.full((len(ok), shape.horizon), np.nan)
            if ok.any():
                y_hat[ok] = forward(params, s, x[ok].reshape(-1, shape.hours, shape.channels))[0]
            cols = [b.column(c) for c in keep] + [matrix_list(y_hat, ok)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["y_hat"])

    return windows.select(*keep, "x").mapInArrow(run, schema)


def weights_table(spark, result: FitResult, shape: Shape = Shape()) -> DataFrame:
    """One row per weight tensor: name, rows, columns and values."""
    params = unflatten(result.weights, result.settings, shape.channels, shape.horizon)
    rows = [(n, int(a.shape[0]), int(a.shape[1]), a.reshape(-1).tolist()) for n, a in params.items()]
    return spark.createDataFrame(rows, "name string, n_rows int, n_cols int, values array<double>")


def load_weights(table: DataFrame, s: Settings, shape: Shape = Shape()) -> np.ndarray:
    """The weight vector that ``weights_table`` saved."""
    saved = {r["name"]: np.array(r["values"]).reshape(r["n_rows"], r["n_cols"]) for r in table.collect()}
    return flatten(saved, s, shape.channels, shape.horizon)


# Settings search ----------------------------------------------------------------


def sample_settings(n: int, seed: int) -> list[Settings]:
    """``n`` distinct settings drawn with a seeded generator from the search
    space: 1-3 layers, units and dropout per layer, one learning rate."""
    rng = np.random.default_rng(seed)
    out: list[Settings] = []
    seen = set()
    while len(out) < n:
        layers = int(rng.choice(config.SEARCH_LAYERS))
        units = tuple(int(rng.choice(config.SEARCH_UNITS)) for _ in range(layers))
        dropout = tuple(float(rng.choice(config.SEARCH_DROPOUT)) for _ in range(layers))
        lr = float(rng.choice(config.SEARCH_LEARNING_RATES))
        s = Settings(units, dropout, lr)
        if s not in seen:
            seen.add(s)
            out.append(s)
    return out
