"""Find the weights with which four models' scores, blended, rank users best, and score the test users with them.

The models differ in kind and in what they know of a user. Each train user is scored by models that were fitted without
them, so that a blend is not chosen for what its models remember. Scores are whole thousandths: a blend then has at most
10,001 different values, and the AUC of all blends follows from counts whose number does not grow with the users.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import ACTION_TYPES, USER
from tripseq.operators.cross import profile_label_encode
from tripseq.operators.history import action_profile
from tripseq.operators.orders import comment_rating_totals, last_order_columns, type_mix_columns
from tripseq.operators.recent import recent_gaps
from tripseq.plans import training as TR
from tripseq.session import work_root
from tripseq.sources import store

FOLDS, FOLD_SEED = 5, 7
TENTHS = 10
UNIT = 1000
TABLE = "blended_scores"
#: Every way to share ten tenths among four models, the first model's larger shares first.
BLENDS = sorted((w for w in product(range(TENTHS + 1), repeat=4) if sum(w) == TENTHS), reverse=True)


def estimators() -> list:
    """One classifier for each of the four feature vectors of `model_users`."""
    forest = {"numTrees": 40, "maxDepth": 5, "minInstancesPerNode": 10, "seed": 7}
    return [TR.BoostParams(rounds=20).classifier().setFeaturesCol("history"),
            LogisticRegression(featuresCol="habits", regParam=0.01, maxIter=50),
            RandomForestClassifier(featuresCol="records", **forest),
            RandomForestClassifier(featuresCol="external", **forest)]


def model_users(actions: DataFrame, orders: DataFrame, reviews: DataFrame, profiles: DataFrame, future: DataFrame,
                external: DataFrame) -> DataFrame:
    """(userid, split, label, fold, history, habits, records, external) for train users with a label and test users."""
    users = TR.external_model_frame(future, external).where("split = 'test' OR label IS NOT NULL")
    users = users.withColumn("fold", F.when(F.col("split") == "train", TR.fold_column(FOLDS, FOLD_SEED)))
    keep, past = ["split", "label", "fold"], action_profile(actions)
    habits = past.select(USER, *(F.log1p(F.col(f"type{k}_count")).alias(f"habit{k}") for k in ACTION_TYPES))
    records = orders.groupBy(USER).agg(*type_mix_columns(), *last_order_columns()).drop("last_id")
    sources = {"history": [past, recent_gaps(actions)], "habits": [habits],
               "records": [records, comment_rating_totals(reviews), profile_label_encode(profiles)]}
    users = TR.assemble(users, TR.EXTERNAL_FEATURES).withColumnRenamed("features", "external")
    for name, tables in sources.items():
        known = users.columns
        for table in tables:
            users = users.join(table, USER, "left")
        columns = [c for c in users.columns if c not in known]
        if name == "habits":  # a linear model has no use for a mark far below all values
            users = users.fillna(0, columns)
        users = TR.assemble(users, columns).withColumnRenamed("features", name)
    return users.select(USER, *keep, *sources, "external")


def held_out_scores(users: DataFrame) -> DataFrame:
    """(userid, split, label, scores): four scores in thousandths, from models that were fitted without the user.

    A test user gets the mean of all folds' models. Where the users to learn from are all buyers or all not, or there are
    none, everyone gets their share of buyers (0 for none).
    """
    work_root(users.sparkSession)
    data = TR.in_fixed_order(users).checkpoint()
    train, models = data.where("split = 'train'"), estimators()
    sizes = {r.fold: (r.n, r.buyers) for r in train.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("buyers")).collect()}

    def scored(fold: int) -> DataFrame:
        total, buyers = (sum(size[i] for f, size in sizes.items() if f != fold) for i in (0, 1))
        part = data.where((F.col("fold") == fold) | (F.col("split") == "test"))
        if buyers in (0, total):
            return part.select(USER, "split", "label", F.array(*[F.lit(buyers / max(total, 1))] * len(models)).alias("p"))
        for i, model in enumerate(models):
            fitted = model.fit(train.where(F.col("fold") != fold))
            part = fitted.setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setPredictionCol(f"_c{i}").transform(part)
        return part.select(USER, "split", "label", F.array(*(vector_to_array(f"_p{i}")[1] for i in range(len(models)))).alias("p"))

    parts = TR._map_parallel(scored, range(1, FOLDS + 1), FOLDS)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    means = [F.round(UNIT * F.avg(F.col("p")[i])).cast("int") for i in range(len(models))]
    return union.groupBy(USER, "split", "label").agg(F.array(*means).alias("scores"))


def _blended(weights) -> F.Column:
    return sum(F.col("scores")[i] * weights[i] for i in range(4))


def blend_aucs(scores: DataFrame) -> DataFrame:
    """(blend, auc): how well each of BLENDS, by its place there, separates the users with label 1 from the others.

    `scores` has label and scores. The AUC is exact, ties counting one half; it is NULL if a class is missing.
    """
    values = F.transform(F.lit([list(w) for w in BLENDS]), _blended)
    counts = (scores.select("label", F.posexplode(values).alias("blend", "value"))
              .groupBy("blend", "value").agg(F.sum("label").alias("buyers"), F.sum(1 - F.col("label")).alias("others")))
    below = F.sum("others").over(Window.partitionBy("blend").orderBy("value")) - F.col("others") / 2
    pairs = F.sum("buyers") * F.sum("others")
    return (counts.withColumn("below", below).groupBy("blend")
            .agg(F.when(pairs > 0, F.sum(F.col("buyers") * F.col("below")) / pairs).alias("auc")))


def blend_search(actions: DataFrame, orders: DataFrame, reviews: DataFrame, profiles: DataFrame, future: DataFrame,
                 external: DataFrame, base: str) -> DataFrame:
    """(w1, w2, w3, w4, auc, best) for each blend; writes every test user's blended score as a table in `base`.

    Weights are in tenths. Of blends with the highest AUC, the one with the largest first weights is best. If no AUC is known,
    none is, and test users get the first model's scores.
    """
    spark = actions.sparkSession
    scores = held_out_scores(model_users(actions, orders, reviews, profiles, future, external)).checkpoint()
    aucs = {r.blend: r.auc for r in blend_aucs(scores.where("split = 'train'")).collect()}  # one for each blend
    best = max((i for i in aucs if aucs[i] is not None), key=lambda i: (aucs[i], BLENDS[i]), default=None)
    value = _blended(BLENDS[best or 0]) / (TENTHS * UNIT)
    store.write_table(scores.where("split = 'test'").select(USER, value.alias("orderType")), base, TABLE)
    rows = [(*weights, aucs.get(i), i == best) for i, weights in enumerate(BLENDS)]
    return spark.createDataFrame(rows, "w1 int, w2 int, w3 int, w4 int, auc double, best boolean")
