"""Jobs that score, check and refine the stored networks.

Inputs are the supervised frame and two small tables: ``model_layers`` (one
row per layer) and ``model_inputs`` (each model's input order and min-max
scaler). Scaling and un-scaling are column expressions; only the network
itself runs in Python, batch by batch, with broadcast weights. All models
are scored in the same pass over the frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.functions.columns import LAG_FEATURES
from barcast.functions import metrics as mt
from barcast.functions.metrics import regression_metrics
from barcast.operators import network as nn
from barcast.operators import splits as sp
from barcast.operators.scaling import scaled, unscaled
from barcast.plans.frames import frame
from barcast.sources.sql_parts import FRAME_CTE
from barcast.sources.tables import read_table


class StoredModel:
    """A stored network with its input order and scalers, loaded once."""

    def __init__(self, model_id: int, net: nn.Network, inputs: list, target):
        self.model_id = model_id
        self.net = net
        self.inputs = inputs  # rows (position, column_name, col_min, col_max), by position
        self.target = target  # row (column_name, col_min, col_max)

    def scaled_inputs(self) -> Column:
        return F.array(*[scaled(F.col(r["column_name"]), F.lit(r["col_min"]), F.lit(r["col_max"]))
                         for r in self.inputs])

    def unscale(self, z: Column) -> Column:
        return unscaled(z, F.lit(self.target["col_min"]), F.lit(self.target["col_max"]))

    def prediction(self, spark: SparkSession) -> Column:
        """Price-unit prediction: scale inputs, run the network, unscale the output."""
        return self.unscale(nn.predict_column(spark, self.net, self.scaled_inputs()))


def load_models(spark: SparkSession, root: str, model_ids: Sequence[int] | None = None) -> dict[int, StoredModel]:
    nets = nn.load_networks(read_table(spark, root, "model_layers"), model_ids)
    io = read_table(spark, root, "model_inputs").where(F.col("model_id").isin(list(nets))).collect()
    models = {}
    for mid, net in nets.items():
        feats = sorted((r for r in io if r["model_id"] == mid and r["role"] == "feature"), key=lambda r: r["position"])
        target = next(r for r in io if r["model_id"] == mid and r["role"] == "target")
        models[mid] = StoredModel(mid, net, feats, target)
    return models


# ----------------------------------------------------------------- inventory


def model_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per stored network: layers, parameters, inputs, outputs and a shape check.

    A model is valid when every layer's arrays match its declared shape,
    layers are numbered 1, 2, 3 ... and chain (n_in = previous n_out), the
    last layer is linear, and its input list has positions 0 .. n_inputs-1
    and exactly one target.
    """
    layers = read_table(spark, root, "model_layers").dropDuplicates(["model_id", "layer"])
    prev_out = F.lag("n_out").over(Window.partitionBy("model_id").orderBy("layer"))
    checked = layers.select(
        "model_id", "layer", "activation", "n_in", "n_out",
        ((F.size("weights") == F.col("n_in") * F.col("n_out")) & (F.size("bias") == F.col("n_out"))).alias("sized"),
        (prev_out.isNull() | (prev_out == F.col("n_in"))).alias("chained"),
        (F.size("weights") + F.size("bias")).alias("params"),
    )
    per_model = checked.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("layers"),
        F.sum("params").cast("long").alias("parameters"),
        F.min_by("n_in", "layer").alias("n_inputs"),
        F.max_by("n_out", "layer").alias("n_outputs"),
        F.bool_and("sized").alias("_sized"),
        F.bool_and("chained").alias("_chained"),
        (F.min("layer") == 1).alias("_first"),
        (F.max("layer") == F.count(F.lit(1))).alias("_dense"),
        (F.max_by("activation", "layer") == "linear").alias("_linear"),
    )
    io = read_table(spark, root, "model_inputs").dropDuplicates(["model_id", "position", "role"])
    inputs = io.groupBy("model_id").agg(
        F.count_if(F.col("role") == "feature").alias("_features"),
        F.min(F.when(F.col("role") == "feature", F.col("position"))).alias("_pmin"),
        F.max(F.when(F.col("role") == "feature", F.col("position"))).alias("_pmax"),
        F.count_distinct(F.when(F.col("role") == "feature", F.col("position"))).alias("_pdistinct"),
        F.count_if(F.col("role") == "target").alias("_targets"),
    )
    j = per_model.join(inputs, "model_id", "left")
    inputs_ok = (
        (F.col("_features") == F.col("n_inputs")) & (F.col("_pmin") == 0) & (F.col("_pmax") == F.col("n_inputs") - 1)
        & (F.col("_pdistinct") == F.col("n_inputs")) & (F.col("_targets") == 1)
    )
    valid = F.coalesce(
        F.col("_sized") & F.col("_chained") & F.col("_first") & F.col("_dense") & F.col("_linear") & inputs_ok,
        F.lit(False),
    )
    return j.select("model_id", "layers", "parameters", "n_inputs", "n_outputs", valid.alias("valid"))


MODEL_INVENTORY_SQL = """
WITH layers AS (
  SELECT DISTINCT ON (model_id, layer) * FROM model_layers
),
checked AS (
  SELECT *, len(weights) = n_in * n_out AND len(bias) = n_out AS sized,
         coalesce(lag(n_out) OVER (PARTITION BY model_id ORDER BY layer) = n_in, true) AS chained,
         len(weights) + len(bias) AS params
  FROM layers
),
per_model AS (
  SELECT model_id, count(*)::INTEGER AS layers, sum(params)::BIGINT AS parameters,
         arg_min(n_in, layer) AS n_inputs, arg_max(n_out, layer) AS n_outputs,
         bool_and(sized) AND bool_and(chained) AND min(layer) = 1 AND max(layer) = count(*)
           AND arg_max(activation, layer) = 'linear' AS shape_ok
  FROM checked GROUP BY model_id
),
io AS (SELECT DISTINCT ON (model_id, position, role) * FROM model_inputs),
inputs AS (
  SELECT model_id, count(*) FILTER (WHERE role = 'feature') AS features,
         min(position) FILTER (WHERE role = 'feature') AS pmin, max(position) FILTER (WHERE role = 'feature') AS pmax,
         count(DISTINCT position) FILTER (WHERE role = 'feature') AS pdistinct,
         count(*) FILTER (WHERE role = 'target') AS targets
  FROM io GROUP BY model_id
)
SELECT p.model_id, p.layers, p.parameters, p.n_inputs, p.n_outputs,
       coalesce(p.shape_ok AND i.features = p.n_inputs AND i.pmin = 0 AND i.pmax = p.n_inputs - 1
                AND i.pdistinct = p.n_inputs AND i.targets = 1, false) AS valid
FROM per_model p LEFT JOIN inputs i USING (model_id)
"""

# ------------------------------------------------------------------- scoring


def scored_frame(spark: SparkSession, root: str, model_ids: Sequence[int] = (1,)) -> DataFrame:
    """The supervised frame with one ``pred_<model_id>`` column per model."""
    models = load_models(spark, root, model_ids)
    f = frame(spark, root)
    return f.withColumns({f"pred_{mid}": m.prediction(spark) for mid, m in sorted(models.items())})


def network_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored network's price-unit prediction for every frame row.

    All models score in one pass over the frame; the per-model columns are
    then unpivoted into (model_id, row) pairs.
    """
    ids = sorted(r["model_id"] for r in read_table(spark, root, "model_layers").select("model_id").distinct().collect())
    scored = scored_frame(spark, root, ids)
    pairs = F.array(*[F.struct(F.lit(mid).cast("long").alias("model_id"), F.col(f"pred_{mid}").alias("prediction"))
                      for mid in ids])
    return scored.select("instrument_id", "date", F.inline(pairs)).select(
        "model_id", "instrument_id", "date", "prediction")


def _forward_sql(models: str) -> str:
    """Reference SQL for scoring frame rows with stored networks by joins and sums."""
    cols = ", ".join(f'"{c}"' for c in ("close",) + LAG_FEATURES)
    layer_ctes = []
    for layer in range(1, 5):
        src = f"h{layer - 1}"
        layer_ctes.append(f"""h{layer} AS (
  SELECT h.instrument_id, h.date, h.model_id, w.j,
         CASE WHEN any_value(w.activation) = 'relu' THEN greatest(sum(h.v * w.w) + any_value(b.b), 0)
              ELSE sum(h.v * w.w) + any_value(b.b) END AS v
  FROM {src} h JOIN w ON w.model_id = h.model_id AND w.layer = {layer} AND w.i = h.j
  JOIN b ON b.model_id = w.model_id AND b.layer = {layer} AND b.j = w.j
  GROUP BY h.instrument_id, h.date, h.model_id, w.j
)""")
    return (
        "WITH " + FRAME_CTE + f""",
long AS (UNPIVOT (SELECT instrument_id, date, {cols} FROM frame) ON {cols} INTO NAME column_name VALUE x),
h0 AS (
  SELECT l.instrument_id, l.date, mi.model_id, mi.position AS j, (l.x - mi.col_min) / (mi.col_max - mi.col_min) AS v
  FROM long l JOIN model_inputs mi ON mi.column_name = l.column_name AND mi.role = 'feature'
  WHERE mi.model_id IN ({models})
),
w AS (
  SELECT model_id, layer, activation, k // n_out AS i, k % n_out AS j, wt AS w
  FROM (SELECT model_id, layer, activation, n_out, unnest(range(len(weights))) AS k, unnest(weights) AS wt
        FROM model_layers)
),
b AS (SELECT model_id, layer, unnest(range(len(bias))) AS j, unnest(bias) AS b FROM model_layers),
""" + ",\n".join(layer_ctes) + """,
pred AS (
  SELECT h.model_id, h.instrument_id, h.date, h.v * (t.col_max - t.col_min) + t.col_min AS prediction
  FROM h4 h JOIN model_inputs t ON t.model_id = h.model_id AND t.role = 'target'
),
scored AS (SELECT f.*, p.model_id, p.prediction FROM frame f JOIN pred p USING (instrument_id, date))"""
    )


NETWORK_PREDICTIONS_SQL = _forward_sql("1, 2") + "\nSELECT model_id, instrument_id, date, prediction FROM scored"


def model_errors_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Stored model 1 per instrument: rows, RMSE, MAE, R squared, and the last-close RMSE."""
    s = scored_frame(spark, root, [1])
    return s.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("rows"),
        mt.rmse("close", "pred_1").alias("rmse"),
        mt.mae("close", "pred_1").alias("mae"),
        mt.r2("close", "pred_1").alias("r2"),
        mt.rmse("close", "Lag_close").alias("baseline_rmse"),
    )


_R2 = "CASE WHEN var_pop(close) > 0 THEN 1 - avg((close - prediction) ^ 2) / var_pop(close) END"

MODEL_ERRORS_BY_INSTRUMENT_SQL = _forward_sql("1") + f"""
SELECT instrument_id, count(*)::BIGINT AS rows, sqrt(avg((close - prediction) ^ 2)) AS rmse,
       avg(abs(close - prediction)) AS mae, {_R2} AS r2, sqrt(avg((close - Lag_close) ^ 2)) AS baseline_rmse
FROM scored GROUP BY instrument_id"""


def model_errors_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Stored model 1 on the 80/20 time split: rows, RMSE and R squared, 4 decimals."""
    s = sp.split_ordered(scored_frame(spark, root, [1]))
    m = regression_metrics(s, "close", "pred_1", by=["split"], metrics=["rows", "rmse", "r2"])
    return m.select("split", "rows", F.round("rmse", 4).alias("rmse"), F.round("r2", 4).alias("r2"))


MODEL_ERRORS_BY_SPLIT_SQL = _forward_sql("1") + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY instrument_id) AS n FROM scored
)
SELECT CASE WHEN pos <= (8 * n) // 10 THEN 'train' ELSE 'test' END AS split, count(*)::BIGINT AS rows,
       round(sqrt(avg((close - prediction) ^ 2)), 4) AS rmse, round({_R2}, 4) AS r2
FROM ranked GROUP BY 1"""


def held_out_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Stored model 1 on the last 20% of each instrument's rows: rows, RMSE, R squared."""
    s = sp.split_ordered(scored_frame(spark, root, [1])).where(F.col("split") == "test")
    return regression_metrics(s, "close", "pred_1", metrics=["rows", "rmse", "r2"])


HELD_OUT_EVALUATION_SQL = _forward_sql("1") + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY instrument_id) AS n FROM scored
)
SELECT count(*)::BIGINT AS rows, sqrt(avg((close - prediction) ^ 2)) AS rmse, {_R2} AS r2
FROM ranked WHERE pos > (8 * n) // 10"""


# ---------------------------------------------------------------- refinement


def adam_refinement(spark: SparkSession, root: str, steps: int = 10, lr: float = 0.001) -> DataFrame:
    """Full-batch Adam on stored model 1, starting from its stored weights.

    Inputs and label are scaled with the model's own scalers. Each step is
    one distributed pass that sums the squared error and its gradient over
    every frame row; the loss is reported after 0 .. ``steps`` updates.
    """
    model = load_models(spark, root, [1])[1]
    data = frame(spark, root).select(
        model.scaled_inputs().alias("x"),
        scaled(F.col("close"), F.lit(model.target["col_min"]), F.lit(model.target["col_max"])).alias("y"),
    ).persist()
    try:
        net, state, losses = model.net, nn.AdamState.zeros(model.net.n_parameters), []
        for step in range(steps + 1):
            sse, grad, rows = nn.full_gradient(spark, data, net)
            losses.append((step, sse / rows))
            if step < steps:
                net = net.with_flat(nn.adam_step(net.flat(), grad / rows, state, lr))
    finally:
        data.unpersist()
    return spark.createDataFrame(losses, "step int, loss double")
